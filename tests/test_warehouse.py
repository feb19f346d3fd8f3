from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from tests.support import land, stopped_at_publication, collect_sorted_rows
from wickline.plans.upkeep import consolidate_table, read_table
from wickline.session import get_shared_folder
from wickline.sources import warehouse
from wickline.sources.warehouse import ConcurrentModificationError, Warehouse


def ids(spark, folder: str, table: str) -> list[int]:
    return [
        row_id
        for (row_id,) in collect_sorted_rows(read_table(spark, folder, table), "id")
    ]


def test_interrupted_publish_leaves_tables_unchanged(spark, data, out):
    store = Warehouse(spark, data, out)
    with store.publish() as txn:
        txn.replace("first", spark.range(1))
    with stopped_at_publication(), store.publish() as txn:
        txn.replace("first", spark.range(5))
        txn.append("second", spark.range(5))
    assert ids(spark, out, "first") == [0]
    with pytest.raises(FileNotFoundError, match="second"):
        read_table(spark, out, "second")


def test_concurrent_writes_conflict_only_on_same_table(spark, data, out):
    store_a, store_b, store_c = (Warehouse(spark, data, out) for _ in range(3))
    with store_a.publish() as txn:
        txn.append("first", spark.range(1))
    with store_b.publish() as txn:
        txn.append("second", spark.range(2))
    with pytest.raises(ConcurrentModificationError), store_c.publish() as txn:
        txn.append("first", spark.range(3))
    assert (ids(spark, out, "first"), ids(spark, out, "second")) == ([0], [0, 1])


def test_replace_partitions_overwrites_only_written_and_covered_partitions(
    spark, data, out
):
    store = Warehouse(spark, data, out)
    partition_expr = expr("id div 10")
    with store.publish() as txn:
        txn.replace_partitions("table", spark.range(0, 30, 5), partition_expr)
    with store.publish() as txn:
        txn.replace_partitions(
            "table", spark.range(11, 12), partition_expr, covering=[2]
        )
    assert ids(spark, out, "table") == [0, 5, 11]
    assert collect_sorted_rows(store.read("table", [1, 7])) == [(11,)]
    assert collect_sorted_rows(store.read("table", [])) == []


def test_output_folder_inherits_input_tables_and_can_be_branched(
    spark, data, out, tmp_path
):
    land(data, watchlist=[{"stock_code": "A"}])
    branch = str(tmp_path / "branch")
    for source, target in ((data, out), (out, branch)):
        with Warehouse(spark, source, target).publish() as txn:
            txn.append("table", spark.range(1))
    assert (ids(spark, out, "table"), ids(spark, branch, "table")) == ([0], [0, 0])
    assert collect_sorted_rows(read_table(spark, branch, "watchlist")) == [("A", None)]


def test_compaction_preserves_rows_metadata_and_old_files(spark, data, out):
    for last_id in range(3):
        with Warehouse(spark, data, out).publish() as txn:
            txn.append("table", spark.range(last_id, last_id + 1), last_id=last_id)
    files_before = set(Path(out).rglob("*.parquet"))
    assert len(consolidate_table(spark, out, "table").inputFiles()) == 1
    assert ids(spark, out, "table") == [0, 1, 2]
    assert Warehouse(spark, out).last_id("table") == 2
    assert files_before < set(Path(out).rglob("*.parquet"))


def test_repeated_appends_are_compacted_automatically(spark, data, out, monkeypatch):
    monkeypatch.setattr(warehouse, "FOLDERS_PER_MERGE", 3)
    store = Warehouse(spark, data, out)
    for row_id in range(12):
        with store.publish() as txn:
            txn.append("table", spark.range(row_id, row_id + 1, numPartitions=1))
        assert sum(map(len, store.table("table").folders.values())) <= 2
    assert ids(spark, out, "table") == list(range(12))


def test_late_arriving_files_are_read_after_table_overwrite(spark, tmp_path, out):
    data_dir = str(tmp_path / "odd name 100%")
    for code in "ABC":
        land(data_dir, watchlist=[{"stock_code": code}])
        store = Warehouse(spark, data_dir, out)
        filled_df = store.read("watchlist").fillna({"stock_name": code})
        land(data_dir, watchlist=[{"stock_code": code.lower()}])
        with store.publish() as txn:
            txn.replace("watchlist", filled_df)
    assert collect_sorted_rows(read_table(spark, out, "watchlist")) == [
        *zip("ABCabc", [*"ABCBC", None])
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        get_shared_folder(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
