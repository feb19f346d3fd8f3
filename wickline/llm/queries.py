"""Corpus processing jobs. Each applies one operator to a full table in the data directory."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from wickline.llm import quality_rules, secret_scans
from wickline.llm.boosting import BoostedTrees
from wickline.llm.embedding_dedup import group_similar_embeddings
from wickline.llm.expressions import text_or_empty
from wickline.llm.license_scans import scan_licenses
from wickline.llm.packing import pack_best_fit, tokenize_into_pieces
from wickline.llm.pretokens import get_tokenizer_path
from wickline.llm.quality_classifier import fit_quality_model, predict_quality
from wickline.llm.sentence_pieces import encode_and_decode
from wickline.llm.sharding import assign_shards, document_size
from wickline.llm.simhash import group_by_simhash
from wickline.llm.token_counts import count_tokens
from wickline.session import materialize

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and keeping identical texts adjacent."""
    digests_df = materialize(
        read_corpus_table(spark, data_dir).select(
            "doc_id",
            document_size().alias("size"),
            crc32(text_or_empty().cast("binary")).alias("text_crc32"),
            xxhash64(text_or_empty()).alias("key"),
        )
    )
    sharded_df = assign_shards(
        digests_df, shards, col("key"), col("doc_id"), col("size")
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def compute_piece_placements(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's placement in 2048-token sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    return pack_best_fit(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences by best fit, returning one row per piece."""
    return compute_piece_placements(read_corpus_table(spark, data_dir), tokenizer_dir)


def embedding_duplicates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.93
) -> DataFrame:
    """Return each vector's same-label similarity links, its group, and whether it is the one kept."""
    groups_df = group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )
    return groups_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count UTF-8 bytes and tokens per document, and flag documents over the token limit."""
    path = get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    return count_tokens(read_corpus_table(spark, data_dir), path).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the quality model on the ``labels`` table, holding out a third of the labels."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_corpus_table(spark, data_dir), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality and whether it was held out from training."""
    score = predict_quality(train_quality_model(spark, data_dir), text_or_empty())
    return (
        read_corpus_table(spark, data_dir)
        .select("doc_id", _is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and base and current policy outcomes."""
    rule_results = materialize(
        quality_rules.evaluate_rules(read_corpus_table(spark, data_dir))
    )
    return quality_rules.apply_policy(rule_results).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE_POLICY.keeps(col("failed_rules"))).alias("base_failed"),
        "kept",
        "failed_rules",
        "policy_version",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents each quality rule rejects, and those rejected by that rule alone."""
    return quality_rules.compute_ablations(
        quality_rules.evaluate_rules(read_corpus_table(spark, data_dir))
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    path = get_tokenizer_path(SENTENCE_PIECE_FILE, tokenizer_dir)
    return (
        read_corpus_table(spark, data_dir)
        .select(
            "doc_id", "text", encode_and_decode(text_or_empty(), path).alias("coded")
        )
        .select(
            "doc_id",
            "coded.ids",
            size("coded.ids").cast("long").alias("n_tokens"),
            (col("coded.decoded") == text_or_empty()).alias("round_trip"),
        )
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices and its effective license and terms."""
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir))
    return scanned_df.select("doc_id", "license", "terms", "notices")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over 3-word shingles and group within Hamming distance 2."""
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return group_by_simhash(read_corpus_table(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest for the base kinds.

    Spans for base kinds cover the full match, so an assignment's span starts at the keyword.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    base_kinds = [rule.kind for rule in secret_scans.BASE_RULES]
    rules = [
        replace(rule, whole_match=rule.kind in base_kinds)
        for rule in secret_scans.RULES
    ]
    return secret_scans.scan_secrets(read_corpus_table(spark, data_dir), rules).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
