"""Maintenance jobs for the tables in an output folder."""

from pyspark.sql import DataFrame, SparkSession

from wickline.sources.warehouse import Warehouse


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read any table in a data or output folder, such as a job's rejected rows."""
    return Warehouse(spark, data_dir).read(table)


def consolidate_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Compact an appended table into one folder. Appends only merge folders of similar size."""
    store = Warehouse(spark, data_dir, data_dir)
    df = store.read(table)
    if any(store.partitions(table)):
        raise ValueError(f"{table} is written by partition")
    with store.publish() as changes:
        return changes.replace(table, df.hint("rebalance"), **store.facts(table))
