"""Detect and redact credentials using a trigram index. All processing runs in the JVM.

Each rule's pattern is compiled to a Boolean trigram query. The corpus is indexed on those trigrams,
and a pattern is evaluated only on documents that satisfy its query. A rule with no required
trigrams falls back to a full scan.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    col,
    concat,
    decode,
    encode,
    flatten,
    inline,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from wickline.llm import trigrams
from wickline.llm.expressions import let, running_sums, text_or_empty
from wickline.session import materialize

_SPANS_SCHEMA = "array<struct<start:int,rule:int,end:int>>"


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. The regex must behave the same in Java and Python.

    Capture group ``group`` holds the secret and must end where the match ends. Matches are leftmost
    and non-overlapping; secrets shorter than ``min_length`` are filtered out after matching.
    A span covers only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", group=1),
)


def _find_rule_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the spans for one rule. End offsets are cumulative sums of gap and match lengths."""

    def extract_group(group: int) -> Column:
        return regexp_extract_all(text, lit(rule.pattern), group)

    def build_span(hit: Column, end: Column) -> Column:
        start = end - length(hit.match if rule.whole_match else hit.secret)
        is_long_enough = length(hit.secret) >= rule.min_length
        return when(is_long_enough, struct(start, lit(rule_index), end))

    def build_spans(matches: Column) -> Column:
        gaps = split(text, rule.pattern)
        deltas = zip_with(
            gaps, matches.match, lambda gap, match: length(gap) + length(match)
        )
        return F.filter(
            zip_with(matches, let(deltas, running_sums), build_span), isnotnull
        )

    matches = zip_with(
        extract_group(0),
        extract_group(rule.group),
        lambda match, secret: struct(match.alias("match"), secret.alias("secret")),
    )
    return when(text.rlike(rule.pattern), let(matches, build_spans).cast(_SPANS_SCHEMA))


def _find_spans(
    rules: Sequence[SecretRule], applies: Callable[[SecretRule], Column]
) -> Column:
    """Return the spans in ``text`` for the row's applicable rules, sorted by start, then rule."""
    rule_spans = (
        when(applies(rule), _find_rule_spans(col("text"), rule, rule_index))
        for rule_index, rule in enumerate(rules)
    )
    kinds = lit([rule.kind for rule in rules])
    return transform(
        sort_array(flatten(array_compact(array(*rule_spans)))),
        lambda s: struct(
            kinds[s.rule].alias("kind"), s.start.alias("start"), s.end.alias("end")
        ),
    )


def _scan_documents(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each input row as a ``document`` struct alongside its detected ``spans``."""
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("there must be rules, each of its own kind")
    queries = {rule.kind: trigrams.build_trigram_query(rule.pattern) for rule in rules}
    queries = {
        kind: query for kind, query in queries.items() if query != trigrams.MATCH_ALL
    }
    query_trigrams = {
        trigram for query in queries.values() for clause in query for trigram in clause
    }
    index = materialize(trigrams.build_postings(docs, query_trigrams))
    candidates = materialize(trigrams.candidates(index, queries)).toDF(
        "candidate", "names"
    )

    def is_unindexed(rule: SecretRule) -> Column:
        return lit(rule.kind not in queries)

    def is_candidate(rule: SecretRule) -> Column:
        return is_unindexed(rule) | array_contains("names", rule.kind)

    # Every candidate contains one of the rarest trigrams, so all other rows can skip the join.
    rarest = trigrams.select_rarest_trigrams(index, queries.values())
    needs_join = (
        col("text").rlike(trigrams.build_trigram_pattern(rarest))
        if rarest
        else lit(False)
    )
    rows = docs.select(
        struct("*").alias("document"), "doc_id", text_or_empty().alias("text")
    )
    verified = (
        rows.filter(needs_join)
        .join(candidates, col("doc_id").eqNullSafe(col("candidate")), "left")
        .select("document", _find_spans(rules, is_candidate).alias("spans"))
    )
    return verified.union(
        rows.filter(~needs_join).select("document", _find_spans(rules, is_unindexed))
    )


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return each row's ``doc_id`` and its secret ``spans`` (``kind``, ``start``, ``end``).

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start and
    then by rule order. Spans from different rules may overlap.

    Null or empty text yields no spans, and long text is never truncated. Rows with null or
    duplicate ids each get the spans of their own text. Other columns are ignored, and empty input
    returns no rows.
    """
    return _scan_documents(docs.select("doc_id", "text"), rules).select(
        "document.doc_id", "spans"
    )


def _redact_spans(text: Column, spans: Column, mark: str) -> Column:
    """Replace each run of overlapping or adjacent spans with ``mark``.

    With starts and ends sorted independently, the gap between one end and the next start is outside
    every span. UTF-32 is fixed-width, so each gap can be sliced without rescanning the text.
    """
    starts = array_append(spans.start, length(text))
    ends = array_prepend(sort_array(spans.end), 0)
    gaps = zip_with(ends, starts, lambda a, b: struct(a.alias("start"), b.alias("end")))
    segments = F.filter(
        gaps, lambda gap, i: (gap.end > gap.start) | (i == 0) | (i == size(spans))
    )

    def join_segments(utf32_text: Column) -> Column:
        def extract_segment(segment: Column) -> Column:
            chunk = substring(
                utf32_text, 4 * segment.start + 1, 4 * (segment.end - segment.start)
            )
            return decode(concat(lit("\ufeff".encode("utf-32-be")), chunk), "UTF-32")

        return array_join(transform(segments, extract_segment), mark)

    return let(encode(text, "UTF-32"), join_segments)


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mark: str = "[REDACTED]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``mark``, preserving all rows and columns.

    If ``n_chars`` is present, it is recomputed for redacted rows. Rows without secrets, including
    those with null text, are unchanged.
    """
    document = col("document")

    def replace_text(text: Column) -> Column:
        updated = document.withField("text", text)
        if "n_chars" not in docs.columns:
            return updated
        return updated.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )

    def redact_document(spans: Column) -> Column:
        redacted = let(_redact_spans(document.text, spans, mark), replace_text)
        return when(size(spans) > 0, redacted).otherwise(document)

    return _scan_documents(docs, rules).select(
        inline(array(let(col("spans"), redact_document)))
    )
