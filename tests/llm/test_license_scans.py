import random
from itertools import combinations, pairwise

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    load_texts,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows
from wickline import cli
from wickline.llm import queries
from wickline.llm.license_scans import scan_licenses
from wickline.llm.license_templates import TEMPLATES, Template
from wickline.llm.patience import align, longest_increasing_subsequence


def detect_licenses(spark, texts):
    scanned_df = scan_licenses(documents(spark, texts))
    return [
        license_id
        for _, license_id in collect_sorted_rows(scanned_df, "doc_id", "license")
    ]


def test_corpus_notices_match_substring_search(spark, corpus):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    result_df = queries.license_notices(spark, corpus)
    actual = {
        row.doc_id: {notice.license for notice in row.notices}
        for row in result_df.collect()
    }
    assert any(actual.values()) and actual == {
        doc_id: {
            license_id
            for phrase, license_id in license_by_phrase.items()
            if phrase in text
        }
        for doc_id, text in load_texts(corpus).items()
    }
    assert "Exchange" not in get_physical_plan(result_df)


def test_scan_runs_from_cli(spark, corpus, out):
    cli.main(["license_notices", corpus, "--save", out], cli.discover_jobs([queries]))
    assert spark.read.parquet(out).count() == len(load_texts(corpus))


def test_identifies_each_template_embedded_in_prose(spark):
    padding = "😀 " + generate_prose(random.Random(0), 200) + "\n"
    texts = [
        f"{padding}{template.wording.upper()}\n{padding}" for template in TEMPLATES
    ]
    rows = collect_sorted_rows(
        scan_licenses(documents(spark, texts)), "doc_id", "notices"
    )
    for (_, notices), template in zip(rows, TEMPLATES, strict=True):
        end = len(padding) + len(template.wording.rstrip("."))
        assert notices == [(len(padding), end, template.license, template.terms, 1.0)]


def test_detects_edited_notices_without_false_positives(spark):
    words = max((t.wording for t in TEMPLATES if t.license == "MIT"), key=len).split()
    # These notices are deliberately corrupted for the test.
    cases = {
        " ".join("//" if i % 9 == 0 else word for i, word in enumerate(words)): "MIT",
        "This program is licenced under the terms of the MIT licence": "MIT",
        "Available under the Apache License (version 2.0)": "Apache-2.0",
        " ".join(random.Random(0).sample(words, len(words))): None,
        " ".join(words[:50]): None,
        "Released under the Acme License": None,
        "They studied at MIT under the dean, and have a license": None,
        "Licensed under the GNU General Public License, version 7": None,
        "All seats are reserved": None,
    }
    assert detect_licenses(spark, list(cases)) == list(cases.values())


def get_longest_template_text(license_id):
    return max((t.wording for t in TEMPLATES if t.license == license_id), key=len)


def test_full_text_match_tolerates_any_single_missing_word(spark):
    # These notices are deliberately corrupted for the test.
    cases = {
        "All rights reserved. "
        + get_longest_template_text("MIT").replace("sublicense", variant): "MIT"
        for variant in ("sub license", "sub-license")
    }
    for license_id in ("MIT", "ISC", "BSD-2-Clause", "Unlicense"):
        words = get_longest_template_text(license_id).split()
        cases |= {
            " ".join(words[:i] + words[i + 1 :]): license_id for i in range(len(words))
        }
    assert detect_licenses(spark, list(cases)) == list(cases.values())


def test_tolerates_missing_rare_words_within_coverage_threshold(spark):
    # A synthetic license and notices with words removed.
    words = [f"clause{i}" for i in range(10)]
    texts = [
        " ".join(subset) for size in (8, 7) for subset in combinations(words, size)
    ]
    template = Template("Acme", "permissive", "", " ".join(words))
    rows = collect_sorted_rows(
        scan_licenses(documents(spark, texts), [template]), "doc_id", "license"
    )
    assert [license_id for _, license_id in rows] == ["Acme"] * 45 + [None] * 120


def test_requires_only_words_that_distinguish_license_variants(spark):
    # Synthetic notices.
    cases = {
        "Licensed under the General Public License, version 2": "GPL-2.0",
        "Licensed under the Lesser General Public License, version 3": "LGPL-3.0",
        "Distributed with the MIT License": "MIT",
        "Licensed under CC BY-NC 4": "CC-BY-NC-4.0",
        "Licensed under CC BY-NC 2.0": None,
    }
    assert detect_licenses(spark, list(cases)) == list(cases.values())


def test_notice_span_extends_across_inserted_words(spark):
    # Notices padded with synthetic filler words.
    texts = [
        "Licensed under the terms and conditions of the MIT License",
        get_longest_template_text("MIT").replace("\n", " aside" * 60 + " ").rstrip("."),
    ]
    rows = collect_sorted_rows(
        scan_licenses(documents(spark, texts)), "doc_id", "notices"
    )
    assert [notices for _, notices in rows] == [
        [(0, len(t), "MIT", "permissive", 1)] for t in texts
    ]


def test_match_excludes_adjacent_notices_and_distant_words(spark):
    # Synthetic texts.
    cases = {
        "Released under the MIT License. Art under CC BY-NC-SA 4.0": [
            "MIT",
            "CC-BY-NC-SA-4.0",
        ],
        "Released under the MIT License. See CC BY-NC-SA 4.0": ["MIT"],
        "All guests know their rights, and some of the seats are reserved": [],
        " ".join(
            random.Random(0).choices(get_longest_template_text("MIT").split(), k=3000)
        ): [],
    }
    rows = collect_sorted_rows(
        scan_licenses(documents(spark, list(cases))), "doc_id", "notices"
    )
    assert [[notice.license for notice in notices] for _, notices in rows] == list(
        cases.values()
    )


def test_most_restrictive_license_grant_takes_precedence(spark):
    mit = "Released under the MIT License. "
    isc = "Released under the ISC License. "
    texts = [
        f"All rights reserved. {mit}",
        f"{mit}Licensed under CC BY-NC-SA 4.0",
        isc + mit,
    ]
    assert detect_licenses(spark, texts) == ["MIT", "CC-BY-NC-SA-4.0", "ISC"]


def test_handles_edge_case_texts_duplicates_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, *["Released under the MIT License.\n" * 2000] * 2]
    docs = with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    counts = collect_sorted_rows(
        scan_licenses(docs).selectExpr("size(notices) AS n", "license", "spans")
    )
    assert (
        counts
        == [(0, None, "mine")] * len(EDGE_CASE_TEXTS) + [(2000, "MIT", "mine")] * 2
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_longest_increasing_subsequence_matches_brute_force():
    rng = random.Random(0)
    for size in [*range(9)] * 10:
        pairs = list(enumerate(rng.sample(range(size), size)))
        subsequences = (
            list(seq) for n in range(size + 1) for seq in combinations(pairs, n)
        )
        increasing = [
            seq for seq in subsequences if all(a[1] < b[1] for a, b in pairwise(seq))
        ]
        assert longest_increasing_subsequence(pairs) in [
            s for s in increasing if len(s) == len(increasing[-1])
        ]


def test_aligns_gaps_on_locally_unique_words():
    template = "A x the y B z the w C".split()
    text = "C A p the q B r the s".split()
    assert align(template, text) == [(0, 1), (2, 3), (4, 5), (6, 7)]
