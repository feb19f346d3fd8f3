"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Collection, Container, Sequence
from itertools import accumulate, product

Pair = tuple[int, int]

# A run of at least this many inserted words incurs a gap penalty worth this many matched words.
# This keeps incidental matches in the surrounding text from extending an alignment.
MAX_INSERTED_WORDS = 4


def _find_unique_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, int]:
    counts = Counter(words[start:end])
    return {words[pos]: pos for pos in range(start, end) if counts[words[pos]] == 1}


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def align(
    template: Sequence[str], text: Sequence[str], fallback_anchor: Pair | None = None
) -> list[Pair]:
    """Return the (template, text) positions of matching words, increasing in both sequences.

    Words that are unique in both sequences are anchors, and their longest increasing subsequence is
    kept. Matching words adjacent to an anchor are paired too. The remaining gaps are aligned the
    same way, since globally common words are often unique within a gap. If there are no initial
    anchors, e.g. when the template appears twice in a row, ``fallback_anchor`` is used as the first.
    """
    pairs = []
    gaps = [(0, len(template), 0, len(text))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while 0 < a < a_end and b < b_end and template[a] == text[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while (
            a < a_end < len(template)
            and b < b_end
            and template[a_end - 1] == text[b_end - 1]
        ):
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        template_index, text_index = _find_unique_positions(
            template, a, a_end
        ), _find_unique_positions(text, b, b_end)
        anchors = [
            (pos, text_index[word])
            for word, pos in template_index.items()
            if word in text_index
        ]
        if fallback_anchor and not anchors and not pairs:
            anchors = [fallback_anchor]
        for anchor in longest_increasing_subsequence(anchors):
            pairs.append(anchor)
            gaps.append((a, anchor[0], b, anchor[1]))
            a, b = anchor[0] + 1, anchor[1] + 1
        if anchors:
            gaps.append((a, a_end, b, b_end))
    return sorted(pairs)


class AlignmentChainer:
    """Extends an alignment outward from an anchor, matching both repeated and unique words.

    A chain omits at most ``max_omitted`` template positions on each side, never omits a
    ``required`` position, and skips at most ``max_gap`` consecutive words of the text. After two
    long insertions on a side, further gap penalties must be offset by matched words. Otherwise any
    long unordered run of template words would form a chain.
    """

    def __init__(
        self,
        template: Sequence[str],
        required: Collection[int],
        max_omitted: int,
        max_gap: int,
    ):
        self._template = template
        self._required = required
        self._spare, self._max_gap = max_omitted, max_gap
        self._places: dict[str, list[int]] = {}
        for pos, word in enumerate(template):
            self._places.setdefault(word, []).append(pos)

    def through(
        self, text: Sequence[str], anchor: Pair, text_vocab: Container[str]
    ) -> list[list[Pair]]:
        """Return the longest chain through the anchor, plus shorter ones that reach the template ends.

        ``text_vocab`` contains the words in the text and avoids searching for absent words.
        """
        extensions = (self._side(text, anchor, text_vocab, step) for step in (-1, 1))
        return [[*left[::-1], anchor, *right] for left, right in product(*extensions)]

    def _side(
        self, text: Sequence[str], anchor: Pair, text_vocab: Container[str], step: int
    ) -> list[tuple[Pair, ...]]:
        """Return the chains on one side of the anchor. Depth is the template distance from it."""
        origin, b = anchor
        words = self._template[origin::step][1:]
        matchable_after = list(
            accumulate((word in text_vocab for word in words[::-1]), initial=0)
        )[::-1]
        required_depths = [0, *((pos - origin) * step for pos in self._required)]
        best = ()
        complete_chains = []
        frontier = deque([(b, 0, (), 2 * MAX_INSERTED_WORDS)])
        while len(best) < matchable_after[0] and 0 <= (b := b + step) < len(text):
            while frontier and abs(b - frontier[0][0]) - 1 > self._max_gap:
                frontier.popleft()
            if not frontier:
                break
            new_states = []
            for a in self._places.get(text[b], ()):
                if (depth := (a - origin) * step) <= 0:
                    continue
                min_depth = max(d for d in required_depths if d < depth)
                predecessors = []
                for pos, prev_depth, chain, score in frontier:
                    if min_depth <= prev_depth < depth:
                        penalty = (
                            MAX_INSERTED_WORDS
                            if abs(b - pos) - (depth - prev_depth) >= MAX_INSERTED_WORDS
                            else 0
                        )
                        if score >= penalty:
                            predecessors.append(
                                (len(chain), score - penalty + 1, chain)
                            )
                if not predecessors:
                    continue
                _, score, chain = max(predecessors)
                chain = (*chain, (a, b))
                if depth - len(chain) <= self._spare and len(chain) + matchable_after[
                    depth
                ] > len(best):
                    new_states.append((b, depth, chain, score))
                    if len(chain) > len(best) and depth >= max(required_depths):
                        best = chain
                        if not matchable_after[depth]:
                            complete_chains.append(chain)
            frontier.extend(new_states)
        return complete_chains if best in complete_chains else [*complete_chains, best]
