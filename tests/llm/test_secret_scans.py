"""Tests for secret scanning and redaction. All credentials in this module are fake."""

import hashlib
import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    load_texts,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows
from wickline.llm.queries import secret_spans
from wickline.llm.secret_scans import (
    BASE_RULES,
    RULES,
    SecretRule,
    redact_secrets,
    scan_secrets,
)
from wickline.llm.trigrams import (
    MATCH_ALL,
    candidates,
    build_postings,
    build_trigram_query,
)

HEX = "0123456789abcdef" * 2
EXAMPLES = {
    "assign": "API_key' := 'x PassWD: hunter22",
    "access": "AKIA" + "EXAMPLE0" * 2,
    "hex": HEX,
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "0" * 10,
    "stripe": "sk_live_" + "x" * 16,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJxxxxxxxx.eyJyyyyyyyy.zzzzzzzz",
    "url_password": "ftp://someone:madeup@example.org",
}


def reference_spans(text, rules=RULES, whole=()):
    matches = (
        (
            match.start(0 if rule in whole else rule.group),
            rule_index,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [
        (rules[rule_index].kind, start, end)
        for start, rule_index, end in sorted(matches)
    ]


def listed(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


def generate_texts_with_secrets(count):
    rng = random.Random(0)
    fragments = [
        *EXAMPLES.values(),
        "token",
        "Secret",
        "AKIA",
        "toKen",
        HEX[:23],
        *"=:'\" \n😀é\ufeffx",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)]


def test_corpus_scan_matches_full_scan_without_python_udfs(
    spark, corpus, written_plans
):
    expected = []
    for doc_id, text in sorted(load_texts(corpus).items()):
        base_spans = reference_spans(text, BASE_RULES, whole=BASE_RULES)
        counts = (
            sum(kind == rule.kind for kind, _, _ in base_spans) for rule in BASE_RULES
        )
        digest = hashlib.sha256(listed(base_spans).encode()).hexdigest()
        expected.append(
            (doc_id, *counts, digest, listed(reference_spans(text, whole=BASE_RULES)))
        )
    result_df = secret_spans(spark, corpus)
    assert collect_sorted_rows(result_df) == expected and any(
        row[-1] for row in expected
    )
    assert not re.search(
        "Python|Arrow|RDD", "".join([*written_plans, get_physical_plan(result_df)])
    )


def test_assignment_span_starts_at_keyword_and_requires_min_value_length(spark, data):
    texts = [f"😀 Token = '{HEX}'", "password=short apikey:abcdef", None]
    documents(spark, texts).write.parquet(f"{data}/documents.parquet")
    expected = [
        (0, 1, 0, 1, "assign:2:43,hex:11:43"),
        (1, 1, 0, 0, "assign:15:28"),
        (2, 0, 0, 0, ""),
    ]
    assert collect_sorted_rows(secret_spans(spark, data)) == [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in expected
    ]


def test_spans_match_full_scan_for_edge_cases_and_texts_with_secrets(spark):
    assert all(reference_spans(text)[0][0] == kind for kind, text in EXAMPLES.items())
    texts = [
        *EDGE_CASE_TEXTS,
        "token: token: abcdefgh",
        "😀 token=abcdef " * 20_000,
        *generate_texts_with_secrets(1500),
    ]
    actual = collect_sorted_rows(
        scan_secrets(with_conflicting_columns(documents(spark, texts)))
    )
    assert actual == [
        (doc_id, reference_spans(text)) for doc_id, text in enumerate(texts)
    ]


def test_rows_with_null_or_duplicate_ids_are_scanned_independently(spark):
    docs = documents(
        spark, [*["token=abcdef"] * 2, "token", "passwd=123456"], [1, 1, 1, None]
    )
    spans = [[], [("assign", 6, 12)], [("assign", 6, 12)], [("assign", 7, 13)]]
    assert collect_sorted_rows(scan_secrets(docs, BASE_RULES)) == list(
        zip([1, 1, 1, None], spans)
    )


def test_handles_rules_without_trigrams_and_empty_input(spark):
    rules = [SecretRule("pin", r"\d{4}")]
    assert collect_sorted_rows(scan_secrets(documents(spark, ["a 1234"]), rules)) == [
        (0, [("pin", 2, 6)])
    ]
    assert scan_secrets(documents(spark, []), BASE_RULES).collect() == []


def test_redaction_merges_contiguous_secrets_and_preserves_other_text(spark):
    def reference_redact(text):
        secret_positions = {
            pos for _, start, end in reference_spans(text) for pos in range(start, end)
        }
        masked_chars = (
            "█" if pos in secret_positions else char for pos, char in enumerate(text)
        )
        return re.sub("█+", "█", "".join(masked_chars))

    texts = EDGE_CASE_TEXTS + generate_texts_with_secrets(500)
    docs = with_conflicting_columns(documents(spark, texts))
    result_df = redact_secrets(docs, mark="█")
    assert result_df.columns == docs.columns
    expected = [
        (i, text and reference_redact(text), "mine") for i, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result_df, "doc_id", "text", "spans") == expected


@pytest.mark.parametrize(
    "pattern, alternatives",
    [
        ("AKIA[A-Z0-9]+", ["aki kia"]),
        ("api_?key", ["api pik ike key", "api pi_ i_k _ke key"]),
        ("(abc|xyz).*end", ["abc end", "xyz end"]),
        ("a[bB]c(def)?", ["abc"]),
        ("(ab){2,}", ["aba bab"]),
        ("[0-9a-f]{24,}", [""]),
        ("abc|x", [""]),
        ("(?!abc)a[^b]c", [""]),
    ],
)
def test_trigram_query_contains_required_trigrams(pattern, alternatives):
    assert build_trigram_query(pattern) == {
        frozenset(alternative.split()) for alternative in alternatives
    }


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(0)

    def generate_pattern(depth):
        if not depth:
            return rng.choice(
                ["a", "B", "c", "ab", "abc", "[ab]", "[^a]", ".", r"\b", "(?=a)"]
            )
        template = rng.choice(
            ["{}{}"] * 5 + ["({}|{})", "({})?{}", "{}({}){{1,2}}", "({}){{2}}{}"]
        )
        return template.format(
            generate_pattern(depth - 1), generate_pattern(rng.randrange(depth))
        )

    texts = [
        "".join(rng.choices(["a", "b", "B", "c", "abc", " "], k=8)) for _ in range(200)
    ]
    for regex in (generate_pattern(3) for _ in range(500)):
        query = build_trigram_query(regex)
        for text in filter(re.compile(regex).search, texts):
            assert any(
                all(trigram in text.lower() for trigram in alternative)
                for alternative in query
            ), regex


def test_candidates_contain_all_trigrams_of_an_alternative(spark):
    docs = documents(spark, ["ABCD", "abc", "bcd, abc", "xyz", "abcd xyz", None])
    queries = {
        "first": build_trigram_query("abcd"),
        "second": build_trigram_query("xyz|qqq"),
    }
    candidate_rows = candidates(
        build_postings(docs, ["abc", "bcd", "xyz", "qqq"]), queries
    ).collect()
    assert {doc_id: sorted(names) for doc_id, names in candidate_rows} == {
        0: ["first"],
        2: ["first"],
        3: ["second"],
        4: ["first", "second"],
    }
