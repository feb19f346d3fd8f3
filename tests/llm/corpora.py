"""Small test corpora. All texts in this module are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "word",
    "two words",
    "two words",
    "Straße  café\u00a0 ÉTÉ\u2003x 漢字 😀😀 \x00 nul\x1c\x85 end ",
    "it's they'll 'd I'M a.'s 12ab3 ...\n\nNew\x0b\x0cline  \n ",
    "a  <|endoftext|>  b<|endoftext|><|endoftext|>'s <|endoftext",
    "again and " * 30_000,
    "x" * 50_000,
]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "id size key range shard slot row item ids length score fingerprint component_id names spans "
    "document candidate notices n_tokens failed_rules quality vector weight scope a.b"
).split()

_FRAGMENTS = [
    *"aZz09'.,<|>- \t\n\r\x0b\x1f\x7f\x85\u00a0\u1680\u2028\u3000éßñ×٣²漢😀\u0301",
    *("'s", "'ll", "  ", " the", "ing", "<|endoftext|>"),
]


def generate_fuzz_texts(count: int, seed: int = 0) -> list[str]:
    """Generate random texts that exercise the boundaries between character classes."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_FRAGMENTS, k=rng.randrange(40))) for _ in range(count)]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    syllables = "ka lo mi ne ru sa ti vo ber dan fel gor".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([".\n", ","] + [""] * 14) for word in words)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def load_texts(corpus_dir: str) -> dict[int, str]:
    columns = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    return {
        doc_id: text or "" for doc_id, text in zip(columns["doc_id"], columns["text"])
    }


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
