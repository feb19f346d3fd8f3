import random
import struct
from itertools import cycle, islice

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    load_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from wickline.llm.pretokens import get_tokenizer_path
from wickline.llm.queries import SENTENCE_PIECE_FILE, sentence_piece_ids
from wickline.llm.sentence_pieces import decode_pieces, encode_and_decode, encode_pieces
from wickline.llm.viterbi import Segmenter


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(SENTENCE_PIECE_FILE)


@pytest.fixture(scope="module")
def model(path):
    return SentencePieceProcessor(model_file=path)


def test_corpus_encoding_matches_sentencepiece_and_round_trips(spark, corpus, model):
    assert collect_sorted_rows(sentence_piece_ids(spark, corpus)) == [
        (doc_id, ids := model.encode(text), len(ids), True)
        for doc_id, text in sorted(load_texts(corpus).items())
    ]


def test_edge_case_encoding_and_decoding_match_sentencepiece(spark, path, model):
    runs = [char * length for char in " -=a" for length in range(1, 70)]
    texts = [*EDGE_CASE_TEXTS, "<s> ▁x <0x41> <unk>", *runs, *generate_fuzz_texts(3000)]
    docs = with_conflicting_columns(documents(spark, texts))
    encoded_df = docs.withColumn("ids", encode_pieces(col("text"), path))
    assert collect_sorted_rows(
        encoded_df.select("doc_id", "ids", decode_pieces(col("ids"), path).alias("t"))
    ) == [
        (doc_id, ids := model.encode(text or ""), model.decode(ids))
        for doc_id, text in enumerate(texts)
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, path, model):
    rng = random.Random(0)
    id_pool = [0, 1, 2, 35, 261, 28705, 229, 153, 132, 198, 172, 243, 500]
    id_lists = [rng.choices(id_pool, k=rng.randrange(8)) for _ in range(2000)]
    edge_cases = [None, [None, -1, 99999]]
    df = spark.createDataFrame(
        enumerate(id_lists + edge_cases), "n int, ids array<int>"
    )
    decoded = collect_sorted_rows(
        df.select("n", decode_pieces(col("ids"), path).alias("text"))
    )
    assert decoded == list(enumerate(map(model.decode, [*id_lists, [], [0, 0, 0]])))


def test_handles_duplicate_rows_and_empty_input(spark, path):
    ids = encode_pieces(col("text"), path).alias("ids")
    assert collect_sorted_rows(
        documents(spark, ["a", "a"], [None, None]).select(ids)
    ) == [([264],), ([264],)]
    assert documents(spark, []).select(decode_pieces(ids, path)).collect() == []


def build_model_proto(model_type, byte_fallback, rng):
    """Build a serialized SentencePiece model protobuf with a small synthetic vocabulary."""

    def encode_field(field_number, payload):
        length_prefix = (
            [len(payload)] if len(payload) < 128 else [len(payload) | 128, 1]
        )
        return bytes([field_number << 3 | 2, *length_prefix]) + payload

    def serialize_piece(piece, piece_type, score=0.0):
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_type),
        )

    normal, unknown, user_defined, byte = 1, 2, 4, 6
    random_pieces = {
        "".join(rng.choices("ab▁", k=rng.randint(2, 4))) for _ in range(40)
    }
    normal_pieces = sorted(random_pieces | set("ab▁<x>"))
    serialized_pieces = [
        serialize_piece("<unk>", unknown),
        *(serialize_piece(piece, user_defined) for piece in ("x" * 130, "<x>", "ab<")),
        *(
            serialize_piece(f"<0x{value:02X}>", byte)
            for value in range(256 * byte_fallback)
        ),
        *(
            serialize_piece(piece, normal, -rng.randrange(1024, 9000) / 1024)
            for piece in normal_pieces
        ),
    ]
    return b"".join(serialized_pieces) + encode_field(
        2, bytes([24, model_type, 152, 2, byte_fallback])
    )


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize("byte_fallback", [False, True])
def test_synthetic_models_match_sentencepiece(
    spark, tmp_path, model_type, byte_fallback
):
    rng = random.Random(2)
    path = tmp_path / "small.model"
    path.write_bytes(build_model_proto(model_type, byte_fallback, rng))
    model = SentencePieceProcessor(model_file=str(path))
    fragments = [*"aabb  ?漢", "<x>"]
    texts = [
        "x" * 300,
        *("".join(rng.choices(fragments, k=length % 40)) for length in range(1000)),
    ]
    encoded_df = documents(spark, texts).withColumn(
        "coded", encode_and_decode(col("text"), str(path))
    )
    assert collect_sorted_rows(encoded_df.select("doc_id", "coded.*")) == [
        (doc_id, ids := model.encode(text), model.decode(ids))
        for doc_id, text in enumerate(texts)
    ]


def unigram(scores):
    return Segmenter(
        {p: i for i, p in enumerate(scores)}, scores, lambda _: [-1], by_merging=False
    )


def test_streaming_unigram_score_matches_full_text_viterbi():
    rng = random.Random(1)
    for _ in range(50):
        random_pieces = (
            "".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(15)
        )
        scores = {piece: -rng.uniform(1, 9) for piece in ["a", "b", *random_pieces]}
        text, best_scores = "".join(rng.choices("ab", k=200)), [0.0]
        for end in range(1, len(text) + 1):
            best_scores.append(
                max(
                    best_scores[-len(p)] + scores[p]
                    for p in scores
                    if text.endswith(p, 0, end)
                )
            )
        pieces = [list(scores)[i] for i in unigram(scores).stream(text)]
        assert "".join(pieces) == text
        assert sum(map(scores.get, pieces)) == pytest.approx(best_scores[-1])


def test_emits_ids_incrementally_on_unbounded_input():
    segmenter = unigram({"a": -3.0, "b": -3.0, "ab": -1.0})
    assert list(islice(segmenter.stream(cycle("ab?")), 4)) == [2, -1, 2, -1]
