import random
import zlib
from array import array
from bisect import bisect_left, insort
from collections import Counter
from unittest.mock import Mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    load_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from wickline.llm.packing import (
    pack_best_fit,
    build_packed_sequences,
    tokenize_into_pieces,
)
from wickline.llm.pretokens import ByteLevelEncoder, read_byte_level_tokenizer
from wickline.llm.queries import packed_pieces


def cut(ids, capacity):
    """Split token IDs into (start, ids) pieces of ``capacity`` tokens, with any remainder first."""
    ends = list(range(len(ids), 0, -capacity))[::-1]
    return [(start, ids[start:end]) for start, end in zip([0, *ends], ends)]


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def create_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, piece int, length long")


def test_corpus_packing_efficiency_matches_sequential_best_fit(spark, corpus, encode):
    rows = packed_pieces(spark, corpus).collect()
    assert sorted(row[:5] for row in rows) == [
        (doc_id, piece, start, len(ids), zlib.crc32(array("I", ids)))
        for doc_id, text in sorted(load_texts(corpus).items())
        for piece, (start, ids) in enumerate(cut([*encode(text), 0], 2048))
    ]
    assert (
        count_sequences(rows, 2048)
        <= sequential_best_fit([r.length for r in rows], 2048) + 1
    )


def test_edge_case_pieces_match_reference_tokenizer(spark, bpe_path, encode):
    texts = EDGE_CASE_TEXTS + generate_fuzz_texts(3000)
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, texts)), bpe_path, 16, end_id=9
    )
    assert collect_sorted_rows(pieces_df) == [
        (doc_id, piece, start, len(ids), array("I", ids).tobytes())
        for doc_id, text in enumerate(texts)
        for piece, (start, ids) in enumerate(cut([*encode(text), 9], 16))
    ]


def test_encoder_caches_bpe_merges_and_does_not_repeat_pretokenization(
    bpe_path, encode
):
    text = "Straße ÉTÉ 漢字 слово fourteenletter fourteenletters fourteenletterz слово"
    encoder = ByteLevelEncoder(read_byte_level_tokenizer(bpe_path))
    tokenizer_spy = encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    for _ in range(2):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            array("I", encode(text)).tobytes()
        ]
    assert [name for name, _, _ in tokenizer_spy.mock_calls] == ["model.tokenize"] * 7


def test_encoder_matches_added_token_inside_word(bpe_path):
    tokenizer = Tokenizer.from_file(bpe_path)
    text = "one preqzqfix"
    tokenizer.add_tokens(["qzq"])
    expected = array(
        "I", tokenizer.encode(text, add_special_tokens=False).ids
    ).tobytes()
    assert ByteLevelEncoder(tokenizer.to_str()).encode(
        pa.array([text])
    ).to_pylist() == [expected]


@pytest.mark.parametrize("hot_length", [1, 70])
def test_multi_range_packing_approximates_sequential_best_fit(spark, hot_length):
    rng = random.Random(hot_length)
    lengths = [min(int(rng.lognormvariate(3.8, 0.9)) + 1, 256) for _ in range(8000)]
    lengths += [hot_length] * 4000
    rows = pack_best_fit(
        create_pieces_df(spark, lengths), 256, sequences_per_range=64
    ).collect()
    assert sorted((row.doc_id, row.length) for row in rows) == list(enumerate(lengths))
    assert count_sequences(rows, 256) <= 1.005 * sequential_best_fit(lengths, 256)


def test_selects_tightest_fit_regardless_of_partitioning(spark):
    pieces_df = create_pieces_df(spark, [6, 7, 3, 4, 3, 7])
    placements = collect_sorted_rows(
        pack_best_fit(pieces_df, 10, 1), "doc_id", "offset", "sequence_id"
    )
    assert [row[1] for row in placements] == [0, 0, 7, 6, 7, 0]
    seq_ids = [row[2] for row in placements]
    assert seq_ids[3] == seq_ids[0] and {seq_ids[2], seq_ids[4]} == {
        seq_ids[1],
        seq_ids[5],
    }
    repacked_df = pack_best_fit(pieces_df.repartition(4), 10, 1)
    assert (
        collect_sorted_rows(repacked_df, "doc_id", "offset", "sequence_id")
        == placements
    )


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_best_fit(create_pieces_df(spark, [3, length]), 10)


def test_packs_each_row_once_with_null_and_duplicate_ids(spark, bpe_path, encode):
    texts = ["one two three", "one two three", None, "four five"]
    doc_ids = [1, 1, 2, None]
    actual = []
    for sequence in build_packed_sequences(
        documents(spark, texts, doc_ids), bpe_path, 6
    ).collect():
        tokens = array("I", sequence.ids).tolist()
        actual += [
            (p.doc_id, *tokens[p.offset : p.offset + p.length]) for p in sequence.pieces
        ]
    assert Counter(actual) == Counter(
        (i, *encode(text), 0) for i, text in zip(doc_ids, texts)
    )


def test_empty_input_produces_no_sequences(spark, bpe_path):
    assert build_packed_sequences(documents(spark, []), bpe_path).collect() == []
