import random
import zlib

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from wickline.llm import quality_classifier
from wickline.llm.boosting import fit_trees
from wickline.llm.quality_classifier import fit_quality_model, predict_quality
from wickline.llm.queries import read_corpus_table, quality_scores


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def score_documents(model, docs):
    scored_df = docs.select(
        "doc_id", predict_quality(model, col("text")).alias("score")
    )
    return [score for _, score in collect_sorted_rows(scored_df)]


def test_predicts_held_out_labels_without_leakage(spark, corpus, data):
    rows = collect_sorted_rows(quality_scores(spark, corpus))
    assert all(
        held_out == is_held_out(i) and pred == (score >= 0.5)
        for i, held_out, score, pred in rows
    )
    predictions = {doc_id: pred for doc_id, held_out, _, pred in rows if held_out}
    labels = pq.read_table(f"{corpus}/labels.parquet").to_pandas()
    held_out_mask = labels.doc_id.map(is_held_out)
    for quality, group in labels[held_out_mask].groupby("quality"):
        assert np.mean(group.doc_id.map(predictions) == quality) >= 0.9

    labels.loc[held_out_mask, "quality"] ^= 1
    spark.createDataFrame(labels).write.parquet(f"{data}/labels.parquet")
    texts_df = read_corpus_table(spark, corpus).select("doc_id", "text")
    texts_df.repartition(3).write.parquet(f"{data}/documents.parquet")
    assert collect_sorted_rows(quality_scores(spark, data)) == rows


def test_trees_learn_xor_and_vectorized_traversal_matches_reference():
    features = np.random.default_rng(0).random((4000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    model = fit_trees(features[:3000], labels[:3000])
    probabilities = model.probabilities(features)
    assert np.mean((probabilities[3000:] >= 0.5) == labels[3000:]) > 0.98
    for row, probability in zip(features[:20], probabilities):
        margin = model.prior
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            margin += leaf[node - len(feature)]
        assert np.isclose(probability, 1 / (1 + np.exp(-margin)))


def test_handles_edge_case_texts_and_labels(spark):
    rng = random.Random(0)
    clean_texts = [generate_prose(rng, 80) for _ in range(20)]
    # The low-quality texts are synthetic.
    texts = [
        *clean_texts,
        *(text.replace(" ", "$$$ ") for text in clean_texts),
        *EDGE_CASE_TEXTS,
    ]
    labels = [(i, int(i < 20)) for i in range(1, 39)] + [
        (1, 1),
        (40, None),
        (None, 1),
        (999, 0),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    model = fit_quality_model(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    scores = score_documents(model, docs)
    assert [score >= 0.5 for score in scores[:40]] == [True] * 20 + [False] * 20
    assert all(0 <= score <= 1 for score in scores)
    assert scores[40] == scores[41] and scores[45] == scores[46]


def test_score_defaults_to_one_half_without_labels(spark):
    empty_labels_df = spark.createDataFrame([], "doc_id long, quality int")
    model = fit_quality_model(documents(spark, []), empty_labels_df)
    assert score_documents(model, documents(spark, ["text", None], [None, None])) == [
        0.5,
        0.5,
    ]
    assert score_documents(model, documents(spark, [])) == []


def test_respects_max_training_rows_with_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "fit_trees", lambda features, labels: len(features)
    )
    docs = documents(spark, ["text"] * 60, [i % 20 for i in range(60)])
    labels_df = spark.range(100).selectExpr("id AS doc_id", "1 AS quality")
    assert fit_quality_model(docs, labels_df, max_training_rows=7) == 7
