"""Build packed training sequences from raw documents: filter, deduplicate, redact and pack.

Each stage consumes the full output of the previous one. Every stage except the last preserves its
input columns, regardless of their names. Null text is treated as an empty string, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from wickline.llm.expressions import text_or_empty
from wickline.llm.packing import pack_token_pieces, tokenize_into_pieces
from wickline.llm.pretokens import get_tokenizer_path
from wickline.llm.quality_classifier import predict_quality
from wickline.llm.quality_rules import filter_by_policy
from wickline.llm.queries import BYTE_BPE_FILE, read_corpus_table, train_quality_model
from wickline.llm.secret_scans import redact_secrets
from wickline.llm.simhash import drop_near_duplicates
from wickline.session import materialize


def keep_classified_good(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop rows scoring below 0.5.

    All rows are kept if there are no labels.
    """
    return docs.filter(
        predict_quality(train_quality_model(spark, sf_dir), text_or_empty()) >= 0.5
    )


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the current quality policy, including those with null or empty text."""
    return filter_by_policy(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of near-duplicates.

    Rows that share an ID are kept or dropped together.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any rows. Rows with no secrets are unchanged."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of up to 2048 tokens.

    Returns one row per piece with its position and token ``ids``. The pieces of a sequence are
    contiguous and sorted by offset, so concatenating their ``ids`` reconstructs the sequence.
    """
    pieces_df = tokenize_into_pieces(docs, get_tokenizer_path(BYTE_BPE_FILE))
    packed_df = pack_token_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")))
    return packed_df.repartition("sequence_id").sortWithinPartitions(
        "sequence_id", "offset"
    )


STAGES = [
    ("quality_classifier", keep_classified_good),
    ("quality_rules", keep_within_rules),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scans", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
