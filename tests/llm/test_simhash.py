import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    generate_prose,
    load_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from wickline.llm.queries import simhash_duplicates
from wickline.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_links,
    group_by_simhash,
)


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance=2):
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def test_corpus_groups_match_brute_force(spark, corpus):
    fingerprints = {
        doc_id: plain_fingerprint(text) for doc_id, text in load_texts(corpus).items()
    }
    component_ids = brute_force_components(fingerprints)
    assert len(set(component_ids.values())) < len(fingerprints)
    expected = [
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in sorted(fingerprints.items())
    ]
    assert collect_sorted_rows(simhash_duplicates(spark, corpus)) == expected


@pytest.mark.parametrize("distance, segments", [(1, 4), (2, 16), (2, 32), (3, 8)])
def test_components_match_brute_force_with_skewed_buckets(spark, distance, segments):
    rng = random.Random(segments)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(900):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        parent = rng.choice([values[2], *rng.sample(values, 2)])
        values.append(parent ^ sum(2**bit for bit in flipped_bits))
    fingerprints = dict(enumerate(set(values)))
    signed_rows = [(i, bits - 2**64 * (bits >> 63)) for i, bits in fingerprints.items()]
    fingerprints_df = spark.createDataFrame(signed_rows, "id long, fingerprint long")
    edges = find_fingerprint_links(
        fingerprints_df, distance, segments, block_rows=8
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == brute_force_components(fingerprints, distance)


def test_fingerprints_and_groups_edge_case_texts(spark):
    fingerprints = dict(enumerate(map(plain_fingerprint, EDGE_CASE_TEXTS)))
    groups = collect_sorted_rows(
        group_by_simhash(with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)))
    )
    assert [bits % 2**64 for _, bits, _ in groups] == list(fingerprints.values())
    assert [component_id for _, _, component_id in groups] == [
        0,
        0,
        0,
        0,
        4,
        5,
        5,
        7,
        8,
        9,
        10,
        11,
    ]


def test_deduplication_keeps_all_min_id_rows_and_preserves_columns(spark):
    text, other_text = (generate_prose(random.Random(seed), 3000) for seed in (1, 2))
    texts = [text, text, text.upper(), text + " more", other_text, other_text]
    docs = with_conflicting_columns(documents(spark, texts, [5, 5, 6, 7, 8, None]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "fingerprint") == [
        (i, "mine") for i in (5, 5, 8, None)
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_by_simhash(documents(spark, [])).collect() == []
