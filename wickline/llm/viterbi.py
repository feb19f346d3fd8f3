"""Streaming Viterbi segmentation of text into vocabulary pieces.

A sliding window holds the boundaries since the last commit, each with the last piece of its best
path as a backpointer. A future piece can start at most the maximum piece length back. Once the
paths from all those boundaries converge, the ids up to that point are final and the window advances.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks, so
summing them is meaningless. Instead, a segmentation equals the BPE output if and only if BPE leaves
every pair of adjacent pieces unchanged (van Antwerpen and Neubeck, "So many tokens, so little
time", 2024). Each BPE transition is therefore either zero-cost or invalid, leaving a single path.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise
from math import inf

UNKNOWN_PENALTY = 10.0

# The last piece of the best path to a boundary, and that path's score.
_Step = tuple[str, float]


class Segmenter:
    """Encodes normalised text. ``fallback`` returns the ids for an out-of-vocabulary character."""

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Mapping[str, float],
        fallback: Callable[[str], Sequence[int]],
        by_merging: bool,
    ):
        self._ids = ids
        self._scores = scores
        self._fallback = fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in ids for end in range(1, len(piece))
        }
        self._longest = max(map(len, ids))
        self._best_step = self._only_possible_step if by_merging else self._highest_step
        self._read = lru_cache(2**17)(self._lattice_column)
        self._may_follow = lru_cache(2**18)(self._survives_merging)

    def _lattice_column(self, tail: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix that is a proper prefix of a piece, and the pieces ending here."""
        suffixes = [tail[start:] for start in range(len(tail))]
        partial_piece = next(
            (suffix for suffix in suffixes if suffix in self._beginnings), ""
        )
        return partial_piece, tuple(
            suffix for suffix in suffixes if suffix in self._ids or len(suffix) == 1
        )

    def _survives_merging(self, left: str, right: str) -> bool:
        symbols = list(left + right)
        while ranks := [self._scores.get(a + b, -inf) for a, b in pairwise(symbols)]:
            if (best := max(ranks)) == -inf:
                break
            i = ranks.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols[-1] == right

    def _only_possible_step(self, window: list[_Step], pieces: Sequence[str]) -> _Step:
        for piece in pieces[:-1]:
            if self._may_follow(window[-len(piece)][0], piece):
                return piece, 0.0
        return pieces[-1], 0.0

    def _highest_step(self, window: list[_Step], pieces: Sequence[str]) -> _Step:
        get_score = self._scores.get
        steps = (
            (p, window[-len(p)][1] + get_score(p, self._unknown_score)) for p in pieces
        )
        return max(steps, key=lambda step: step[1])

    @staticmethod
    def _meeting_point(window: list[_Step], lookback: int) -> int:
        """Return the latest boundary shared by all best paths ending within ``lookback`` of the end."""
        heads = set(range(len(window) - 1 - lookback, len(window)))
        while len(heads) > 1:
            heads.remove(head := max(heads))
            heads.add(head - len(window[head][0]))
        return heads.pop()

    def _ids_up_to(self, window: list[_Step], boundary: int) -> Iterator[int]:
        reversed_ids = []
        while boundary:
            piece = window[boundary][0]
            if piece in self._ids:
                reversed_ids.append(self._ids[piece])
            else:
                reversed_ids += reversed(self._fallback(piece))
            boundary -= len(piece)
        return reversed(reversed_ids)

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield token ids incrementally. Score ties are broken in favour of the longer last piece."""
        window = [("", 0.0)]
        partial_piece = ""
        flush_threshold = self._longest
        get_lattice_column = self._read
        best_step = self._best_step
        for character in characters:
            partial_piece, pieces = get_lattice_column(partial_piece + character)
            window.append(best_step(window, pieces))
            if len(window) > flush_threshold:
                commit_point = self._meeting_point(window, len(partial_piece))
                yield from self._ids_up_to(window, commit_point)
                del window[:commit_point]
                # Back off exponentially while paths have not converged, to keep the runtime linear.
                flush_threshold = max(self._longest, 2 * len(window))
        yield from self._ids_up_to(window, len(window) - 1)
