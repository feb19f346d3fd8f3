import random
import re
from collections import Counter

import duckdb
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    generate_fuzz_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from wickline.llm import queries
from wickline.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    Policy,
    compute_ablations,
    apply_policy,
    filter_by_policy,
    evaluate_rules,
)
from wickline.plain_sql import build_statement

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_metrics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.mark.parametrize(
    "job", [queries.quality_verdicts, queries.quality_rule_ablations]
)
def test_corpus_results_match_reference_sql(spark, corpus, job):
    conn = duckdb.connect()
    conn.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
    result_df = job(spark, corpus)
    expected = conn.sql(build_statement(job.__name__))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=n % 40)) for n in range(400)
    ]
    texts = EDGE_CASE_TEXTS + generate_fuzz_texts(400) + repetitive_texts
    rule_results_df = evaluate_rules(with_conflicting_columns(documents(spark, texts)))
    expected = [(i, *reference_metrics(text or "")) for i, text in enumerate(texts)]
    assert collect_sorted_rows(rule_results_df, "doc_id", *METRIC_COLUMNS) == expected


def test_each_rule_sets_its_bit_just_past_threshold(spark):
    words = [f"word{a}{b}" for a in "abcde" for b in "abcdefghij"]
    # Synthetic rule violations and boundary cases.
    cases = [
        (words[:10], None),
        (words[:9], "few_words"),
        ([], "few_words"),
        (words[:45] + words[:5], None),
        (words[:44] + words[:5], "repeated_passages"),
        ([*words[:9], "#&"], None),
        ([*words[:9], "#&*"], "many_symbols"),
        ([*words, "\nab" * 3], None),
        ([*words, "\nab" * 4], "repeated_lines"),
        ([word.upper() for word in words], "shouting"),
        ([str(number) for number in range(100, 150)], "few_letters"),
        (list("abcdefghijklm"), "short_words"),
        ([word * 4 for word in words], "long_words"),
    ]
    rule_results_df = evaluate_rules(
        documents(spark, [" ".join(tokens) for tokens, _ in cases])
    )
    expected = [(i, RULE_BITS.get(rule, 0)) for i, (_, rule) in enumerate(cases)]
    assert collect_sorted_rows(rule_results_df, "doc_id", "failed_rules") == expected


def test_policies_and_ablations_require_only_rule_results(spark):
    rows = [(0, 50, 0), (1, 3, 1), (2, 4, 5), (3, 60, 4), (4, 70, 4), (5, 80, 16)]
    rule_results_df = spark.createDataFrame(
        rows, "doc_id long, n_words long, failed_rules long"
    )
    assert collect_sorted_rows(
        apply_policy(rule_results_df, BASE_POLICY).filter("NOT kept"), "doc_id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        apply_policy(rule_results_df).filter("kept"), "doc_id", "policy_version"
    ) == [(0, 2)]
    assert collect_sorted_rows(
        compute_ablations(
            rule_results_df, Policy(9, ("few_words", "many_symbols", "long_words"))
        )
    ) == [
        ("few_words", 1, 2, 1, 3, 3, 1, 5),
        ("long_words", 128, 0, 0, 0, 2, None, None),
        ("many_symbols", 4, 3, 2, 130, 4, 4, 5),
    ]


def test_filter_preserves_duplicate_rows_and_input_columns(spark):
    text = generate_prose(random.Random(0), 60)
    docs = with_conflicting_columns(
        documents(spark, [text, text, text, None], [1, 1, None, 2])
    )
    passing_rows = collect_sorted_rows(filter_by_policy(docs), "doc_id", "failed_rules")
    assert passing_rows == [(1, "mine"), (1, "mine"), (None, "mine")]
    assert compute_ablations(evaluate_rules(documents(spark, []))).collect() == []


def test_text_is_split_once_in_jvm_without_shuffle(spark, corpus):
    docs = queries.read_corpus_table(spark, corpus)
    for df in (
        filter_by_policy(docs),
        apply_policy(evaluate_rules(docs)).filter("kept"),
    ):
        plan = get_physical_plan(df)
        assert plan.count("regexp_extract_all(coalesce(text") == 3
        assert not re.search("Exchange|Python|Arrow", plan)
