import random
from array import array
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from wickline.session import materialize

CLEAN_TEXTS = [generate_prose(random.Random(seed), 400) for seed in range(40)]
# Synthetic test data: low-quality texts, a repetitive text, a near-duplicate and a fake credential.
JUNK_TEXTS = [text.replace(" ", "### ") for text in CLEAN_TEXTS[:20]]
ECHO, COPY, LEAK = 60, 61, 62
TEXT_WITH_SECRET = generate_prose(random.Random(LEAK), 400) + " token = 'abcdefgh' end"
TEXTS = [
    *CLEAN_TEXTS,
    *JUNK_TEXTS,
    CLEAN_TEXTS[0] + " " + CLEAN_TEXTS[0][:900],
    CLEAN_TEXTS[1] + " ",
    TEXT_WITH_SECRET,
]


def as_documents(df):
    return df.withColumns(
        {"lang": lit(None).cast("string"), "n_chars": lit(0).cast("long")}
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    as_documents(documents(spark, TEXTS)).write.parquet(f"{path}/documents.parquet")
    labels_df = spark.range(60).selectExpr("id AS doc_id", "int(id < 40) AS quality")
    labels_df.write.parquet(f"{path}/labels.parquet")
    return path


def run_stages(spark, docs, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        yield docs


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, folder, encode):
    docs = with_conflicting_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    *stage_dfs, packed_df = run_stages(spark, docs, folder)
    assert all(stage_df.dtypes == docs.dtypes for stage_df in stage_dfs)
    for stage_df, extra_ids in zip(
        stage_dfs, ([ECHO, COPY, LEAK], [COPY, LEAK], [LEAK], [LEAK])
    ):
        assert collect_sorted_rows(stage_df, "doc_id", "score") == [
            (i, "mine") for i in [*range(40), *extra_ids]
        ]
    final_texts = {
        **dict(enumerate(CLEAN_TEXTS)),
        LEAK: TEXT_WITH_SECRET.replace("abcdefgh", "[REDACTED]"),
    }
    expected = [
        (i, text, len(text) if i == LEAK else 0) for i, text in final_texts.items()
    ]
    assert collect_sorted_rows(stage_dfs[-1], "doc_id", "text", "n_chars") == expected
    assert collect_sorted_rows(packed_df, "doc_id", "length") == [
        (i, len(encode(t)) + 1) for i, t in final_texts.items()
    ]
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_rows(packed_df)


def test_sequences_contain_tokens_of_redacted_texts(spark, folder, encode):
    docs = as_documents(documents(spark, [*CLEAN_TEXTS[:6], TEXT_WITH_SECRET]))
    for _, stage in corpus_pipeline.STAGES[-2:]:
        docs = materialize(stage(spark, docs, folder))
    tokens_by_doc = {}
    for _, pieces in groupby(docs.collect(), lambda piece: piece.sequence_id):
        sequence = array("I")
        for piece in pieces:
            assert piece.offset == len(sequence)
            sequence.frombytes(piece.ids)
            tokens_by_doc[piece.doc_id] = sequence[piece.offset :].tolist()
        assert len(sequence) <= 2048
    texts = [*CLEAN_TEXTS[:6], TEXT_WITH_SECRET.replace("abcdefgh", "[REDACTED]")]
    assert tokens_by_doc == {
        doc_id: [*encode(text), 0] for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]
    docs = as_documents(
        documents(
            spark,
            [*EDGE_CASE_TEXTS, CLEAN_TEXTS[0], CLEAN_TEXTS[0], CLEAN_TEXTS[1]],
            doc_ids,
        )
    )
    output_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(stage(spark, docs, folder), "doc_id")
    ]
    assert output_ids[-3:] == [50, 50, None]
    if name in ("secret_scans", "best_fit_packing"):
        assert set(output_ids) == set(doc_ids)
    assert materialize(stage(spark, materialize(docs.limit(0)), folder)).collect() == []
