"""Licence notice detection by patience alignment with templates, in one pass without a shuffle.

Each template has seeds: enough of its rarest words that every notice contains at least one. Texts
are prefiltered for seeds in the JVM, and each seed occurrence is aligned with the template.
Alignment starts in a window around the seed, where words that repeat in a long text are still
unique. If any template words remain unmatched, the alignment is extended from the seed for as long
as matches can be chained.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    get,
    lit,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wickline.llm.batches import apply_in_slices
from wickline.llm.license_templates import TEMPLATES, TERMS, Template
from wickline.llm.patience import MAX_INSERTED_WORDS, AlignmentChainer, Pair, align

_WORD = re.compile(r"[^\W_]+")
_NOTICES_SCHEMA = (
    "array<struct<start:int,end:int,license:string,terms:string,coverage:double>>"
)


class LicenseNotice(NamedTuple):
    """A detected licence notice, with its span and the fraction of template words matched."""

    start: int
    end: int
    license: str
    terms: str
    coverage: float


def _tokenize(text: str) -> list[str]:
    return [word.lower().replace("licenc", "licens") for word in _WORD.findall(text)]


class _CompiledTemplate:
    """A template prepared for matching. ``word_frequencies`` counts words across all templates."""

    def __init__(
        self, template: Template, min_coverage: float, word_frequencies: Counter
    ):
        self.template = template
        self.words = _tokenize(template.wording)
        self._marks = set(_tokenize(template.marks))
        if not self.words or not self._marks.issubset(self.words):
            raise ValueError(
                f"the marks of {template.license} must be words of its wording"
            )
        self._counts, n_words = Counter(self.words), len(self.words)
        self._needed = 1 + sum(
            count / n_words < min_coverage for count in range(1, n_words + 1)
        )
        max_missing = n_words - self._needed
        required = {
            self.words.index(word) for word in self._marks if self._counts[word] == 1
        }
        self._chainer = AlignmentChainer(
            self.words, required, max_missing, max_gap=n_words
        )

        def frequency_key(position: int) -> tuple[bool, int, int]:
            word = self.words[position]
            is_common = word.isdigit() or (len(word) < 5 and word not in self._marks)
            return is_common, word_frequencies[word], -len(word)

        # A notice omits at most ``max_missing`` words, so it has one of any ``max_missing + 1``.
        # Required keywords are never omitted, so one of those is enough as a seed.
        rarest = sorted(range(n_words), key=frequency_key)[: max_missing + 1]
        self.seeds = [position for position in rarest if position in required][
            :1
        ] or rarest

    def could_be_in(self, counts: Counter) -> bool:
        """Check that a text has all required keywords and enough template words, in any order."""
        return (
            self._marks <= counts.keys()
            and (self._counts & counts).total() >= self._needed
        )

    def alignments(
        self, words: list[str], counts: Counter, seed: Pair
    ) -> list[tuple[int, list[Pair]]]:
        """Return ``(score, pairs)`` for each alignment around a seed that qualifies as a notice."""
        template_pos, text_pos = seed
        start = max(text_pos - template_pos * 3 // 2 - 2, 0)
        window = words[start : text_pos + (len(self.words) - template_pos) * 3 // 2 + 2]
        pairs = [
            (a, start + b)
            for a, b in align(self.words, window, (template_pos, text_pos - start))
        ]
        matches = list(self._good_parts(pairs))
        if seed not in pairs or all(score < len(self.words) for score, _ in matches):
            for chain in self._chainer.through(words, seed, counts):
                matches += self._good_parts(chain)
        return matches

    def _good_parts(self, pairs: list[Pair]) -> Iterator[tuple[int, list[Pair]]]:
        """Yield ``(score, pairs)`` for each part of an alignment that qualifies as a notice.

        Parts are bounded by long insertions or the alignment's ends, so the whole is also checked.
        """
        if len(pairs) < self._needed:
            return
        inserted = [
            (right[1] - left[1]) - (right[0] - left[0])
            for left, right in pairwise(pairs)
        ]
        boundaries = [
            0,
            *(i for i, count in enumerate(inserted, 1) if count >= MAX_INSERTED_WORDS),
            len(pairs),
        ]
        for first, last in combinations(range(len(boundaries)), 2):
            part = pairs[boundaries[first] : boundaries[last]]
            if (
                len(part) >= self._needed
                and self._marks <= {self.words[a] for a, _ in part}
                and all(
                    right[1] - left[1] - 1 <= len(self.words)
                    for left, right in pairwise(part)
                )
            ):
                yield len(part) - MAX_INSERTED_WORDS * (last - first - 1), part


class _LicenseMatcher:
    def __init__(self, templates: Sequence[Template], min_coverage: float):
        word_frequencies = Counter(
            word for template in templates for word in _tokenize(template.wording)
        )
        self.by_seed = defaultdict(list)
        for template in templates:
            compiled = _CompiledTemplate(template, min_coverage, word_frequencies)
            for position in compiled.seeds:
                self.by_seed[compiled.words[position]].append((compiled, position))

    def _alignments(
        self, words: list[str]
    ) -> Iterator[tuple[int, float, range, Template]]:
        """Yield the score, coverage, word span and template of each qualifying alignment."""
        counts = Counter(words)
        is_candidate = {}
        aligned = defaultdict(set)
        for text_pos, word in enumerate(words):
            for compiled, template_pos in self.by_seed.get(word, ()):
                if compiled not in is_candidate:
                    is_candidate[compiled] = compiled.could_be_in(counts)
                if (
                    not is_candidate[compiled]
                    or (template_pos, text_pos) in aligned[compiled]
                ):
                    continue
                if matches := compiled.alignments(
                    words, counts, (template_pos, text_pos)
                ):
                    aligned[compiled] = set(max(matches)[1])
                for score, pairs in matches:
                    span = range(pairs[0][1], pairs[-1][1] + 1)
                    yield score, len(pairs) / len(
                        compiled.words
                    ), span, compiled.template

    def notices(self, text: str) -> list[LicenseNotice]:
        words = _tokenize(text)
        used_positions = set()
        notices = []
        ranked = sorted(
            self._alignments(words), key=lambda a: (-a[0], -a[1], len(a[2]))
        )
        word_offsets = (
            [match.span() for match in _WORD.finditer(text)] if ranked else []
        )
        for _, coverage, span, template in ranked:
            if used_positions.isdisjoint(span):
                used_positions.update(span)
                start = word_offsets[span[0]][0]
                end = word_offsets[span[-1]][1]
                notices.append(
                    LicenseNotice(
                        start, end, template.license, template.terms, coverage
                    )
                )
        return sorted(notices)


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add each text's ``notices``, and the ``license`` and ``terms`` of its governing notice.

    Matching ignores case, punctuation and line breaks. Offsets are zero-based code points with an
    exclusive end. A notice contains at least ``min_coverage`` of its template's words in order,
    including all required keywords (``marks``). It may be of any length, but ends at a gap longer
    than the template, or where matches become sparse between longer insertions.

    Overlapping notices are resolved by score: the number of aligned words, minus four for each
    insertion of four or more words. Ties go to higher coverage, then the shorter notice, then the
    earlier one. The most restrictive grant governs, with ties going to the first. An
    all-rights-reserved notice governs only if there is no grant.

    Null or empty text has no notices and a null licence, and very long text is scanned in full.
    Rows are scanned independently, so null ids and duplicates have no effect. Other columns pass
    through unless an added column has the same name. Empty input returns no rows.
    """
    matcher = _LicenseMatcher(templates, min_coverage)
    arrow_type = to_arrow_type(DataType.fromDDL(_NOTICES_SCHEMA))

    def find_notices(texts: pa.Array) -> pa.Array:
        return pa.array(
            [matcher.notices(t) if t else [] for t in texts.to_pylist()], arrow_type
        )

    seed_regex = "|".join(
        seed.replace("licens", "licen[cs]") for seed in sorted(matcher.by_seed)
    )
    has_seed = col("text").rlike(f"(?iu)(?<![a-z0-9])(?:{seed_regex})(?![a-z0-9])")
    notices = apply_in_slices(
        find_notices, when(has_seed, col("text")), _NOTICES_SCHEMA
    )
    grant_terms = lit(list(TERMS[:-1]))
    ranks = transform(
        "notices", lambda notice: array_position(grant_terms, notice.terms)
    )
    governing = get(
        "notices", (array_position(ranks, array_max(ranks)) - 1).cast("int")
    )
    return docs_df.withColumn("notices", notices).withColumns(
        {"license": governing.license, "terms": governing.terms}
    )
