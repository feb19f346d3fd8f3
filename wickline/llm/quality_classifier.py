"""Score document quality with boosted trees, using only text statistics as features.

Features are computed on the executors. The model is trained on a bounded sample of labelled rows
and serialized with the tasks as a few small arrays, so scoring is a single pass with no shuffle.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from wickline.llm.batches import apply_in_slices
from wickline.llm.boosting import BoostedTrees, fit_trees
from wickline.llm.expressions import text_or_empty

# Each class defines one feature: the fraction of the text's bytes that belong to it.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}
FEATURE_NAMES = (
    "words",
    "bytes_per_word",
    "longest_word",
    "words_per_line",
    "repeated_words",
    "repeated_word_pairs",
    "doubled_words",
    "repeated_lines",
    *BYTE_CLASSES,
)

_BYTE_CLASS_MASKS = np.array(
    [[byte in members for byte in range(256)] for members in BYTE_CLASSES.values()]
)


def _compute_features(text: bytes) -> list[float]:
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    bigrams = list(zip(words, words[1:]))
    class_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )

    def duplicate_ratio(items: list) -> float:
        return (len(items) - len(set(items))) / max(len(items), 1)

    return [
        len(words),
        len(text) / max(len(words), 1),
        max(map(len, words), default=0),
        len(words) / max(len(lines), 1),
        duplicate_ratio(words),
        duplicate_ratio(bigrams),
        sum(map(bytes.__eq__, words, words[1:])) / max(len(bigrams), 1),
        duplicate_ratio(lines),
        *class_counts / max(len(text), 1),
    ]


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    rows = [
        _compute_features(text or b"") for text in texts.cast(pa.binary()).to_pylist()
    ]
    return np.array(rows, np.float64).reshape(-1, len(FEATURE_NAMES))


def extract_text_features(text: Column) -> Column:
    """Return the feature array in ``FEATURE_NAMES`` order. Null or empty text yields all zeros."""
    return apply_in_slices(
        lambda texts: pa.array(
            list(_build_feature_matrix(texts)), pa.list_(pa.float64())
        ),
        text,
        "array<double>",
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 50_000
) -> BoostedTrees:
    """Train a classifier on the ``quality`` column (0 or 1) of ``labels``, joined on ``doc_id``.

    Samples at most ``max_training_rows`` labelled documents by the hash of their ids. Null labels
    and labels with no matching document are ignored, and conflicting labels resolve to the minimum.
    With no training examples, e.g. from empty input, the model scores every text 0.5.
    """
    sort_keys = (xxhash64("doc_id"), "doc_id")
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_training_rows)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "quality",
            extract_text_features(text_or_empty()).alias("statistics"),
        )
        .orderBy(*sort_keys, "statistics")
        .limit(max_training_rows)
        .toArrow()
    )
    features = examples["statistics"].combine_chunks().flatten().to_numpy()
    return fit_trees(
        features.reshape(-1, len(FEATURE_NAMES)), examples["quality"].to_numpy()
    )


def predict_quality(model: BoostedTrees, text: Column) -> Column:
    """Predict the probability that a text is high quality, without truncating it.

    Null is treated as empty text. No other column is read, so identical texts get the same score.
    """
    return apply_in_slices(
        lambda texts: pa.array(model.probabilities(_build_feature_matrix(texts))),
        text,
        "double",
    )
