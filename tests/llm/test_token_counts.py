import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    load_texts,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows
from wickline.llm import batches
from wickline.llm.pretokens import (
    ByteLevelEncoder,
    read_byte_level_tokenizer,
    get_tokenizer_path,
)
from wickline.llm.queries import document_token_counts
from wickline.llm.token_counts import TokenCountTable, count_tokens


def test_corpus_counts_match_tokenizer_without_shuffle(spark, corpus, encode):
    counts_df = document_token_counts(spark, corpus)
    assert collect_sorted_rows(counts_df) == [
        (doc_id, len(text.encode()), num_tokens := len(encode(text)), num_tokens > 1024)
        for doc_id, text in sorted(load_texts(corpus).items())
    ]
    assert "Exchange" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("table_entries", [0, 50, 100_000])
def test_edge_case_counts_are_independent_of_lookup_table_size(
    spark, bpe_path, encode, table_entries
):
    texts = EDGE_CASE_TEXTS + generate_fuzz_texts(3000, table_entries)
    docs = with_conflicting_columns(documents(spark, texts))
    counts_df = count_tokens(docs, bpe_path, table_entries=table_entries)
    expected = [
        (doc_id, len(encode(text)), "mine") for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens", "ids") == expected


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, bpe_path):
    docs = documents(spark, ["a b", "a b", None], [1, 1, None])
    assert collect_sorted_rows(count_tokens(docs, bpe_path), "doc_id", "n_tokens") == [
        (1, 2),
        (1, 2),
        (None, 0),
    ]
    assert count_tokens(documents(spark, []), bpe_path).collect() == []


def test_lookup_table_requires_exact_byte_match():
    table = TokenCountTable(pa.array([b"fifteen letters"]), np.array([3]))
    lookup_keys = [
        b"fifteen letters",
        b"fifteen letterz",
        b"fifteen letters!",
        b"fifteen letter",
        b"\0",
    ]
    assert table.counts(*batches.to_byte_buffers(pa.array(lookup_keys))).tolist() == [
        3,
        0,
        0,
        0,
        0,
    ]


def test_cache_eviction_does_not_change_token_ids(bpe_path, encode, monkeypatch):
    monkeypatch.setattr(batches, "CACHED_SEGMENTS", 20)
    encoder = ByteLevelEncoder(read_byte_level_tokenizer(bpe_path))
    for text in generate_fuzz_texts(500):
        ids = encoder.encode(pa.array([text]))[0].as_py()
        assert np.frombuffer(ids, "<u4").tolist() == encode(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_byte_level_tokenizer(get_tokenizer_path("word_bpe_49k.json"))
