"""Rule-based quality filtering with failures recorded as a bitmask. Runs entirely in the JVM.

A single pass with no shuffle computes metrics for each text and sets one bit per failed rule. A
policy is a mask of the rules that reject a document. Once the results are stored, applying a new
policy or running a rule ablation does not require rereading the texts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wickline.llm.expressions import collection_literal, let, text_or_empty

SPACE = r"\x20\x09-\x0D"
SYMBOL = "[#*$%&|<>]"
WINDOW_WORDS = 5

# Failure predicate for each rule, given the text metrics. A rule's position determines its bit in
# stored results, so append new rules at the end and never change existing ones.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m.n_words < 10,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "many_symbols": lambda m: 100 * m.n_symbols > 20 * m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "shouting": lambda m: 100 * m.n_capitals > 50 * m.n_letters,
    "few_letters": lambda m: 100 * m.n_letters < 40 * m.word_chars,
    "short_words": lambda m: m.word_chars < 2 * m.n_words,
    "long_words": lambda m: m.word_chars > 20 * m.n_words,
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    def violations(self, failed_rules: Column) -> Column:
        """Return the failure bitmask restricted to this policy's rules."""
        return failed_rules.bitwiseAND(sum(RULE_BITS[name] for name in set(self.rules)))

    def keeps(self, failed_rules: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        return self.violations(failed_rules) == 0


BASE_POLICY = Policy(1, ("few_words", "repeated_passages"))
CURRENT_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "shouting",
        "few_letters",
        "short_words",
        "long_words",
    ),
)


def _repeated_window_starts(windows: Column) -> Column:
    """Return the sorted start positions of duplicate windows. The input must be sorted by text."""

    def is_duplicate(window: Column, i: Column) -> Column:
        return window.text.isin(get(windows, i - 1).text, get(windows, i + 1).text)

    return sort_array(F.filter(windows, is_duplicate).start)


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS))
    )
    return aggregate(increments, lit(0), lambda acc, n_words: acc + n_words)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. A hash check skips the sort for most texts."""
    n_windows = size(words) - WINDOW_WORDS + 1
    starts = sequence(lit(0), n_windows - 1)

    def get_window_words(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def build_window_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_window_words(start)).alias("text"), start.alias("start")
        )

    hashes = transform(starts, lambda start: xxhash64(*get_window_words(start)))
    duplicate_starts = let(
        sort_array(transform(starts, build_window_struct)), _repeated_window_starts
    )
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(let(duplicate_starts, _count_covered_words))
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts. Words are split on ASCII whitespace and blank lines are ignored."""

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_letters": length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(f"[^{SPACE}]+"), 0)
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return let(
        all_words,
        lambda words: let(nonblank_lines, lambda lines: build_metrics(words, lines)),
    )


def _failure_bitmask(metrics: Column) -> Column:
    return sum(
        predicate(metrics).cast("long") * RULE_BITS[name]
        for name, predicate in RULES.items()
    )


def evaluate_text(text: Column) -> Column:
    """Return a struct with the text's metrics and its ``failed_rules`` bitmask."""
    return let(
        compute_text_metrics(text),
        lambda m: m.withField("failed_rules", _failure_bitmask(m)),
    )


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, metrics and ``failed_rules`` for each row. Other columns are ignored.

    Null or empty text has all-zero metrics and fails only ``few_words``. Long texts are not
    truncated, and a value exactly at a rule's threshold passes. Rows with null or duplicate ids are
    preserved, and empty input yields no rows.
    """
    return docs.select("doc_id", inline(array(evaluate_text(text_or_empty()))))


def apply_policy(rule_results: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it."""
    passes_policy = policy.keeps(col("failed_rules"))
    return rule_results.withColumns(
        {"kept": passes_policy, "policy_version": lit(policy.version)}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Null and empty texts fail ``few_words``."""
    return docs.filter(policy.keeps(evaluate_text(text_or_empty()).failed_rules))


def compute_ablations(
    rule_results: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """For each policy rule, count its failures and the documents and words recovered by removing it.

    ``always_with`` and ``ever_with`` are the bitwise AND and OR of the violation masks of the
    documents that fail the rule. Empty input yields no rows.
    """
    violation_counts = rule_results.groupBy(
        policy.violations(col("failed_rules")).alias("failed")
    ).agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))
    rule_bits = collection_literal(
        {name: RULE_BITS[name] for name in policy.rules}, "map<string,long>"
    )
    return (
        violation_counts.select("*", explode(rule_bits).alias("rule", "bit"))
        .groupBy("rule", "bit")
        .agg(
            expr("sum(if(failed & bit != 0, documents, 0)) AS failing_documents"),
            expr("sum(if(failed = bit, documents, 0)) AS regained_documents"),
            expr("sum(if(failed = bit, words, 0)) AS regained_words"),
            expr("sum(if(failed & ~bit = 0, documents, 0)) AS kept_without"),
            expr("bit_and(failed) FILTER (WHERE failed & bit != 0) AS always_with"),
            expr("bit_or(failed) FILTER (WHERE failed & bit != 0) AS ever_with"),
        )
    )
