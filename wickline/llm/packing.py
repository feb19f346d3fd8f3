"""Pack documents into training sequences with bulk-synchronous best-fit bin packing.

Documents are split only when they exceed the sequence length, following Ding et al., "Fewer
Truncations Improve Language Modeling" (2024). The resulting pieces are packed in supersteps:

1. Pending pieces and gaps (the free space in open sequences) are range-partitioned, sorted and
   ranked within each size.
2. The pieces, longest first, are divided into ranges. Each range is allocated the smallest gaps
   that fit its pieces. When ranges compete for gaps of the same size, they are assigned by rank.
3. Tasks process the ranges, placing each piece in the smallest gap that fits.
4. The remaining gaps and unplaced pieces become the input of the next superstep.

Outside the first range, only the longest pending pieces may open new sequences, so shorter ones are
deferred to fill the resulting gaps. Every superstep is materialized to shared storage, and only
counts by size are collected to the driver.
"""

import math
from collections import Counter, defaultdict
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
)

from wickline.llm.batches import apply_in_slices, cache_per_worker
from wickline.llm.pretokens import ID_BYTES, ByteLevelEncoder, read_byte_level_tokenizer
from wickline.session import materialize

_PENDING_COLUMNS = ("is_gap", "size", "sequence_id", "item")
_ALLOCATION_SCHEMA = (
    "is_gap boolean, size long, first long, last long, tokens_before long, step long"
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32 token
    ids). Long texts are never truncated: the first piece holds the remainder and the rest are full
    length. A null or empty text yields one piece containing only ``end_id``. Rows with a null or
    duplicate ``doc_id`` are processed normally, and empty input yields no rows. Other columns are
    ignored.
    """
    get_encoder = cache_per_worker(
        ByteLevelEncoder, read_byte_level_tokenizer(tokenizer_path)
    )
    encoded = apply_in_slices(
        lambda texts: get_encoder().encode(texts), col("text"), "binary"
    )
    ids = concat(encoded, lit(end_id.to_bytes(ID_BYTES, "little")))
    n_tokens = (F.length("ids") / ID_BYTES).cast("long")
    end_offsets = sequence(
        (n_tokens - 1) % capacity + 1, n_tokens, lit(capacity).cast("long")
    )
    length = least("end", lit(capacity))
    start = col("end") - length
    return (
        docs.select("doc_id", ids.alias("ids"))
        .select("*", posexplode(end_offsets).alias("piece", "end"))
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            length.alias("length"),
            substring("ids", start * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
        )
    )


def _create_broadcast_df(
    reference_df: DataFrame, rows: list[tuple], schema: str
) -> DataFrame:
    table = pa.table(
        list(map(list, zip(*rows))), [field.split()[0] for field in schema.split(",")]
    )
    return broadcast(reference_df.sparkSession.createDataFrame(table, schema))


def _rank_pending(pending_df: DataFrame) -> tuple[DataFrame, Counter]:
    """Sort the rows and add a ``rank`` within each (is_gap, size) group. Also return group counts."""
    sort_keys = ("is_gap", desc("size"), "sequence_id", "item.doc_id", "item.piece")
    sorted_df = materialize(
        pending_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"part": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )
    # Safe to collect: the rows are sorted, so there are fewer runs than partitions plus groups.
    runs = (
        sorted_df.groupBy("is_gap", "size", "part")
        .agg(F.min("row"), count("*"))
        .collect()
    )
    counts, shifts = Counter(), []
    for is_gap, size, partition_id, first_row, n_rows in sorted(runs):
        shifts.append((is_gap, size, partition_id, counts[is_gap, size] - first_row))
        counts[is_gap, size] += n_rows
    shifts_df = _create_broadcast_df(
        sorted_df, shifts, "is_gap boolean, size long, part long, shift long"
    )
    rank = (col("row") + col("shift")).alias("rank")
    return (
        sorted_df.join(shifts_df, ["is_gap", "size", "part"]).select(
            *_PENDING_COLUMNS, rank
        ),
        counts,
    )


def _plan_allocations(counts: Counter) -> list[tuple]:
    """Assign token positions to pieces, longest first, and to the gaps allocated to them.

    Each gap gets the position of the first piece it could hold. An allocation maps the ranks
    ``[first, last)`` of an (is_gap, size) group to positions ``step`` tokens apart.
    """
    allocations, free_gaps, token_offset = [], [], 0
    for is_gap, size in sorted(counts, key=lambda key: key[::-1], reverse=True):
        if is_gap:
            free_gaps.append((size, 0))
            continue
        n_pieces, n_assigned = counts[False, size], 0
        allocations.append((False, size, 0, n_pieces, token_offset, size))
        while free_gaps and n_assigned < n_pieces:
            gap, first = free_gaps.pop()
            pieces_per_gap = gap // size
            last = min(
                counts[True, gap],
                first + math.ceil((n_pieces - n_assigned) / pieces_per_gap),
            )
            allocations.append(
                (
                    True,
                    gap,
                    first,
                    last,
                    token_offset + n_assigned * size,
                    pieces_per_gap * size,
                )
            )
            n_assigned += (last - first) * pieces_per_gap
            if last < counts[True, gap]:
                free_gaps.append((gap, last))
        token_offset += n_pieces * size
    return allocations


def _pack_range(
    rows: pa.Table, capacity: int, opens_above: int, first_id: int
) -> pa.Table:
    """Pack one range by best fit. Return its pieces, placed or not, and the remaining gaps."""
    rows = rows.sort_by("position")
    gaps = rows.filter(rows["is_gap"])
    pieces = rows.filter(pc.invert(rows["is_gap"]))
    is_first_range = rows["range"][0].as_py() == 0
    sequences_by_gap = defaultdict(list)
    gap_size_mask = 0
    for gap, seq_id in zip(gaps["size"].to_pylist(), gaps["sequence_id"].to_pylist()):
        sequences_by_gap[gap].append(seq_id)
        gap_size_mask |= 1 << gap
    lengths = pieces["size"].to_pylist()
    seq_ids = []
    offsets = []
    for length, position in zip(lengths, pieces["position"].to_pylist()):
        if candidate_mask := gap_size_mask >> length:
            gap = length + (candidate_mask & -candidate_mask).bit_length() - 1
            seq_id = sequences_by_gap[gap].pop()
            if not sequences_by_gap[gap]:
                gap_size_mask ^= 1 << gap
        elif length > opens_above or is_first_range:
            gap, seq_id = capacity, first_id + position
        else:
            seq_ids.append(None)
            offsets.append(None)
            continue
        seq_ids.append(seq_id)
        offsets.append(capacity - gap)
        sequences_by_gap[gap - length].append(seq_id)
        gap_size_mask |= 1 << (gap - length)
    remaining_gaps = [
        (gap, seq_id) for gap, ids in sequences_by_gap.items() if gap for seq_id in ids
    ]
    return pa.table(
        {
            "is_gap": [False] * len(lengths) + [True] * len(remaining_gaps),
            "size": lengths + [gap for gap, _ in remaining_gaps],
            "sequence_id": pa.array(
                seq_ids + [seq_id for _, seq_id in remaining_gaps], pa.int64()
            ),
            "item": pieces["item"].take(
                pa.array(
                    [*range(len(lengths)), *[None] * len(remaining_gaps)], pa.int64()
                )
            ),
            "offset": pa.array(offsets + [None] * len(remaining_gaps), pa.int64()),
        }
    )


def _run_superstep(
    pending_df: DataFrame, capacity: int, tokens_per_range: int, first_id: int
) -> tuple[DataFrame, int]:
    """Run one packing superstep. Return all pieces and usable gaps, and the next sequence id."""
    ranked_df, counts = _rank_pending(pending_df)
    length_counts = {
        size: n_rows for (is_gap, size), n_rows in counts.items() if not is_gap
    }
    if not 0 < min(length_counts) <= max(length_counts) <= capacity:
        raise ValueError(f"every length must be from 1 to {capacity}")
    allocations_df = _create_broadcast_df(
        ranked_df, _plan_allocations(counts), _ALLOCATION_SCHEMA
    )
    join_condition = (
        (ranked_df["is_gap"] == allocations_df["is_gap"])
        & (ranked_df["size"] == allocations_df["size"])
        & expr("rank >= first AND rank < last")
    )
    position = expr("tokens_before + (rank - first) * step").alias("position")
    ranges_df = (
        ranked_df.join(allocations_df, join_condition, "left")
        .select(*(ranked_df[name] for name in _PENDING_COLUMNS), position)
        .withColumn("range", expr(f"position div {tokens_per_range}"))
    )
    unallocated_df = ranges_df.filter("range IS NULL").selectExpr(
        *_PENDING_COLUMNS, "bigint(NULL) AS offset"
    )
    # If a sequence holds k of the longest pieces, defer pieces short enough for about 4k/3 to fit.
    opens_above = capacity // math.ceil(capacity // max(length_counts) * 4 / 3)
    pack_range = partial(
        _pack_range, capacity=capacity, opens_above=opens_above, first_id=first_id
    )
    packed_df = (
        ranges_df.filter("range IS NOT NULL")
        .groupBy("range")
        .applyInArrow(lambda rows: pack_range(rows), unallocated_df.schema.toNullable())
    )
    state_df = packed_df.unionByName(unallocated_df).filter(
        col("size") >= min(length_counts)
    )
    return materialize(state_df), first_id + sum(
        size * n_rows for size, n_rows in length_counts.items()
    )


def pack_best_fit(
    pieces: DataFrame, capacity: int = 2048, sequences_per_range: int = 512
) -> DataFrame:
    """Pack pieces by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    Ties in length are broken by ``doc_id`` and ``piece``, nulls first, so the result does not
    depend on partitioning. Duplicate rows are placed separately. Raises ValueError if a length is
    null or outside ``[1, capacity]``. Each task holds one range, with enough tokens to fill
    ``sequences_per_range`` sequences. All input columns are shuffled, so keep rows narrow. Existing
    ``sequence_id`` and ``offset`` columns are overwritten. Empty input yields no rows.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    state_df = pieces.selectExpr(
        "false AS is_gap",
        "bigint(zeroifnull(length)) AS size",
        "bigint(NULL) AS sequence_id",
        "struct(*) AS item",
        "bigint(NULL) AS offset",
    )
    state_dfs, first_id = [state_df], 0
    while not state_df.filter("sequence_id IS NULL").isEmpty():
        pending_df = state_df.filter("offset IS NULL").select(*_PENDING_COLUMNS)
        state_df, first_id = _run_superstep(
            pending_df, capacity, capacity * sequences_per_range, first_id
        )
        state_dfs.append(state_df)
    placed_df = reduce(DataFrame.unionByName, state_dfs).filter("offset IS NOT NULL")
    return placed_df.select("item.*", "sequence_id", "offset")


def pack_token_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Apply :func:`pack_best_fit` to pieces that have an ``ids`` column.

    The token ids are dropped during the supersteps and joined back onto the placements afterwards.
    """
    pieces = materialize(pieces.withColumn("row", monotonically_increasing_id()))
    placements_df = pack_best_fit(pieces.drop("ids"), capacity)
    return placements_df.join(pieces.select("row", "ids"), "row").drop("row")


def build_packed_sequences(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its packed ``ids`` and source ``pieces``, in offset order."""
    placed_df = pack_token_pieces(
        tokenize_into_pieces(docs, tokenizer_path, capacity, end_id), capacity
    )
    parts = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "length", "ids"))
    )
    return (
        placed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
