"""Manifest-based table storage with atomic commits.

Parquet files are immutable, and a job that fails while overwriting a folder leaves it unreadable.
Jobs therefore only write new folders, then commit by adding a small manifest that lists each
table's current folders. Readers see the previous snapshot until the commit, which is atomic across
all tables in a publication. Nothing is overwritten or deleted.

Input tables receive new files continuously. A job that rewrites an input table records which files
it ingested, and reads union the remaining files with the published data.
"""

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType

from wickline.session import cached, new_run_folder, repartition_small_scan
from wickline.sources.files import Folder
from wickline.sources.schemas import APPENDED_ID_RANGE, ID_COLUMNS, SCHEMAS

# Number of similarly sized folders in a partition that triggers compaction.
FOLDERS_PER_MERGE = 16

_PARTITION_COLUMN = "part"
_APPEND_SUFFIX = "_more"
_UNPARTITIONED = ""
_PUBLISH_LOCK = threading.Lock()


class ConcurrentModificationError(RuntimeError):
    """Another job committed to a table this job was modifying. It is safe to retry."""


@dataclass
class TableSnapshot:
    """A table version: its folders by partition and its snapshot-specific metadata (``facts``).

    For an input table, ``absorbed`` is the path to a list of the source files already ingested into
    the folders, or an empty string if there are none.
    """

    folders: dict[str, list[str]] = field(default_factory=dict)
    schema: dict[str, Any] | None = None
    facts: dict[str, Any] = field(default_factory=dict)
    absorbed: str | None = None


def _get_schema(name: str, snapshot: TableSnapshot) -> StructType | str:
    return SCHEMAS.get(name) or StructType.fromJson(snapshot.schema)


@dataclass
class Manifest:
    """An output folder's table snapshots, job progress and input table location."""

    inputs: str
    version: int = 0
    tables: dict[str, TableSnapshot] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)

    @staticmethod
    def file_name(version: int) -> str:
        return f"_manifests/{version:010d}.json"

    @classmethod
    def newest(cls, folder: Folder) -> Self | None:
        """Load the latest manifest, if any. Versions are contiguous from 1, so no listing is needed."""
        version, step = 0, 1
        while step:
            if folder.has(cls.file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if not version:
            return None
        data = json.loads(folder.read_text(cls.file_name(version)))
        tables = {
            name: TableSnapshot(**snapshot)
            for name, snapshot in data.pop("tables").items()
        }
        return cls(tables=tables, **data)


class Warehouse:
    """The tables in a data folder, overlaid with those published to an output folder.

    ``data_dir`` contains each table as ``<name>.parquet``, either a file or a folder. It can also
    be the output folder of earlier jobs, which exposes both their results and their inputs. A new
    output folder then branches from that snapshot.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        source = Folder(spark, data_dir)
        self._origin = replace(
            Manifest.newest(source) or Manifest(source.path), version=0
        )
        self._inputs = Folder(spark, self._origin.inputs)
        self._output_dir = output_dir
        self._manifest = self._latest() if output_dir else self._origin
        self._snapshots: dict[str, DataFrame | None] = {}

    @cached_property
    def output(self) -> Folder:
        """The output folder, defaulting to a new one under the cluster's shared folder."""
        return Folder(self.spark, self._output_dir or new_run_folder(self.spark))

    def _latest(self) -> Manifest:
        return Manifest.newest(self.output) or self._origin

    def _snapshot(self, name: str) -> DataFrame | None:
        """Read an input table, caching its file listing until the next commit."""
        if name not in self._snapshots:
            basename = f"{name}.parquet"
            reader = self.spark.read.schema(SCHEMAS[name])
            path = f"{self._inputs.path}/{basename}"
            self._snapshots[name] = (
                reader.parquet(path) if self._inputs.has(basename) else None
            )
        return self._snapshots[name]

    def table(self, name: str) -> TableSnapshot | None:
        """Return the table's current snapshot, or None if the table does not exist."""
        if name in self._manifest.tables:
            return self._manifest.tables[name]
        if name in SCHEMAS and self._snapshot(name) is not None:
            return TableSnapshot(absorbed="")
        return None

    def landed(self, name: str) -> DataFrame | None:
        """Read the input table's files that are not yet ingested, or return None if there are none."""
        file_list_path = (self.table(name) or TableSnapshot()).absorbed
        if file_list_path is None or (df := self._snapshot(name)) is None:
            return None
        if not file_list_path:
            return df
        ingested_files = json.loads(
            Folder(self.spark, file_list_path).read_text("files.json")
        )
        new_files = sorted(
            map(unquote, set(df.inputFiles()).difference(ingested_files))
        )
        return (
            self.spark.read.schema(df.schema).parquet(*new_files) if new_files else None
        )

    def absorb(self, name: str) -> str | None:
        """Save the list of input table files this job has read and return its folder path."""
        if name not in SCHEMAS:
            return None
        df = self._snapshot(name)
        folder = Folder(self.spark, self.new_path("_absorbed"))
        folder.create_text(
            "files.json", json.dumps([] if df is None else df.inputFiles())
        )
        return folder.path

    def find(
        self, name: str, partitions: Iterable[Any] | None = None
    ) -> DataFrame | None:
        """Read a table or selected partitions, returning None if the table does not exist."""
        snapshot = self.table(name)
        if snapshot is None:
            return None
        selected = (
            {_UNPARTITIONED, *snapshot.folders}
            if partitions is None
            else {*map(str, partitions)}
        )
        paths = [
            path
            for partition in sorted(selected)
            for path in snapshot.folders.get(partition, [])
        ]
        pending = self.landed(name) if _UNPARTITIONED in selected else None
        if pending is not None and not paths:
            return pending
        published = self.spark.read.schema(_get_schema(name, snapshot)).parquet(*paths)
        return published if pending is None else published.union(pending)

    def read(self, name: str, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read a table or selected partitions, raising if the table does not exist."""
        df = self.find(name, partitions)
        if df is None:
            raise FileNotFoundError(f"no table {name} in {self._inputs.path}")
        return df

    def read_where(
        self, name: str, partition_by: Column, values: Sequence[Any]
    ) -> DataFrame:
        """Read the given partitions, including matching rows that are not yet partitioned."""
        return self.read(name, [_UNPARTITIONED, *values]).filter(
            partition_by.isin(values)
        )

    def documents(self, name: str) -> DataFrame:
        """Read a table of payloads or pages, repartitioning small scans for parallel parsing."""
        return repartition_small_scan(self.read(name))

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a file stream."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        basename = f"{name}.parquet"
        # The file source requires a folder or a glob, so match a single file with a glob.
        pattern = f"{{{basename}}}" if self._inputs.has_file(basename) else basename
        return reader.parquet(f"{self._inputs.path}/{pattern}")

    def partitions(self, name: str) -> list[str]:
        """Return the table's partition names in sorted order."""
        return sorted((self.table(name) or TableSnapshot()).folders)

    def facts(self, name: str) -> dict[str, Any]:
        """Return the last write's metadata, or an empty dict if files have landed since a rewrite."""
        snapshot = self.table(name) or TableSnapshot()
        return (
            {}
            if snapshot.absorbed and self.landed(name) is not None
            else snapshot.facts
        )

    def last_id(self, name: str, ids: range = APPENDED_ID_RANGE) -> int:
        """Return the table's highest ID in a range, using metadata to avoid a scan if possible."""
        if (
            ids is APPENDED_ID_RANGE
            and (recorded_id := self.facts(name).get("last_id")) is not None
        ):
            return recorded_id
        if (df := self.find(name)) is None:
            return ids.start
        row_id = col(ID_COLUMNS[name])
        in_range = df.filter(row_id.between(ids[0], ids[-1]))
        return in_range.agg(F.max(row_id)).first()[0] or ids.start

    def progress(self, job: str) -> Any:
        """Return the job's last committed progress, or None."""
        return self._manifest.progress.get(job)

    def new_path(self, name: str) -> str:
        """Generate a unique path in the output folder."""
        return f"{self.output.path}/{name}/{uuid.uuid4().hex}"

    @contextmanager
    def publish(self) -> Iterator["Publication"]:
        """Stage table changes and commit them atomically when the block exits."""
        base_manifest = self._manifest
        publication = Publication(self)
        yield publication
        with _PUBLISH_LOCK:
            while True:
                latest = self._latest()
                for name in publication.tables:
                    if latest.tables.get(name) != base_manifest.tables.get(name):
                        raise ConcurrentModificationError(f"another job changed {name}")
                manifest = Manifest(
                    latest.inputs,
                    latest.version + 1,
                    latest.tables | publication.tables,
                    latest.progress | publication.progress,
                )
                content = json.dumps(asdict(manifest))
                if self.output.create_text(
                    Manifest.file_name(manifest.version), content
                ):
                    self._manifest = manifest
                    self._snapshots.clear()
                    return


class Publication:
    """Staged table changes that are written but not yet committed.

    Write methods return the rows read back from the new files, so downstream steps avoid
    recomputing them. Extra keyword arguments are stored as the table's metadata (``facts``).
    """

    def __init__(self, store: Warehouse):
        self.store = store
        self.tables: dict[str, TableSnapshot] = {}
        self.progress: dict[str, Any] = {}

    def clear(self, name: str) -> None:
        """Truncate a table so that it contains only subsequent writes."""
        self.tables[name] = TableSnapshot(absorbed=self.store.absorb(name))

    def replace(
        self,
        name: str,
        df: DataFrame,
        also_append_to: str | None = None,
        **metadata: Any,
    ) -> DataFrame:
        """Overwrite a table, optionally appending the same files to a second table."""
        self.clear(name)
        return self.append(name, df, also_append_to, **metadata)

    def append(
        self,
        name: str,
        df: DataFrame,
        also_append_to: str | None = None,
        **metadata: Any,
    ) -> DataFrame:
        """Append rows to a table, optionally appending the same files to a second table."""
        path = self.store.new_path(name)
        df.write.parquet(path)
        for target in filter(None, (name, also_append_to)):
            self._add_folder(
                target, self._next_state(target, df, metadata), _UNPARTITIONED, path
            )
        return self._read_back(df, path)

    def note(self, name: str, **metadata: Any) -> None:
        """Update a staged table with metadata that is only known after the write."""
        self.tables[name].facts = self.tables[name].facts | metadata

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Column,
        covering: Iterable[Any] = (),
        sort_by: Sequence[str] = (),
        replace_where: Column | None = None,
        **metadata: Any,
    ) -> DataFrame:
        """Overwrite the partitions present in ``df``. Partition values must be numbers or dates.

        Partitions in ``covering`` are overwritten even if ``df`` has no rows for them. The same
        write moves unpartitioned (landed or appended) rows into the remaining partitions. If the
        table can have such rows, ``covering`` must list all overwritten partitions or be empty.
        ``replace_where`` is the equivalent row predicate, in a form that supports Parquet pushdown.
        """
        covering = list(map(str, covering))
        partition = partition_by.cast("string")
        has_new_files = name not in self.tables and self.store.landed(name) is not None
        snapshot = self._next_state(name, df, metadata)
        output_df = df.withColumn(_PARTITION_COLUMN, partition)
        if snapshot.folders.pop(_UNPARTITIONED, None) or has_new_files:
            unpartitioned = self.store.read(name, [_UNPARTITIONED]).withColumn(
                _PARTITION_COLUMN, partition
            )
            if covering and replace_where is not None:
                retained = unpartitioned.filter(~replace_where)
            elif covering:
                retained = unpartitioned.filter(~col(_PARTITION_COLUMN).isin(covering))
            else:
                retained = unpartitioned.join(
                    output_df.select(_PARTITION_COLUMN).distinct(),
                    _PARTITION_COLUMN,
                    "left_anti",
                )
            output_df = output_df.unionByName(
                retained.withColumn(
                    _PARTITION_COLUMN, concat(_PARTITION_COLUMN, lit(_APPEND_SUFFIX))
                )
            )
            snapshot.absorbed = self.store.absorb(name)
        path = self.store.new_path(name)
        replacement_paths = []
        output_df.sortWithinPartitions(_PARTITION_COLUMN, *sort_by).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(path)
        for value in covering:
            snapshot.folders.pop(value, None)
        for child in Folder(self.store.spark, path).names_in("."):
            value = child.removeprefix(f"{_PARTITION_COLUMN}=")
            folder = f"{path}/{child}"
            if value.endswith(_APPEND_SUFFIX):
                self._add_folder(
                    name, snapshot, value.removesuffix(_APPEND_SUFFIX), folder
                )
            elif value != child:
                snapshot.folders[value] = [folder]
                replacement_paths.append(folder)
        return self._read_back(df, *replacement_paths)

    def fold_in(
        self,
        name: str,
        updates: DataFrame,
        partition_by: Column,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        sort_by: Sequence[str] = (),
        range_filter: Callable[[Sequence[Any]], Column] | None = None,
    ) -> None:
        """Upsert by overwriting the affected partitions with ``merge_fn(updates, existing)``.

        No other partition is read or rewritten. ``partition_by`` must be a time period to keep the
        partition count low. ``range_filter(periods)`` expresses ``partition_by.isin(periods)`` as
        range predicates on a stored column. With it, an unpartitioned file is read only once unless
        it contains both affected and unaffected periods.
        """
        if self.store.table(name) is None:
            self.replace_partitions(name, updates, partition_by)
            return
        with cached(updates):
            affected = [
                partition
                for (partition,) in updates.select(partition_by).distinct().collect()
            ]
            existing, is_affected = (
                self.store.read_where(name, partition_by, affected),
                None,
            )
            if range_filter:
                is_affected = range_filter(affected)
                existing = existing.filter(is_affected)
            merged = merge_fn(updates, existing).select(*updates.columns)
            self.replace_partitions(
                name, merged, partition_by, affected, sort_by, is_affected
            )

    def _next_state(
        self, name: str, df: DataFrame, metadata: dict[str, Any]
    ) -> TableSnapshot:
        """Stage and return a copy of the table's snapshot for this publication to modify."""
        empty = TableSnapshot(absorbed="" if name in SCHEMAS else None)
        current = self.tables.get(name) or self.store.table(name) or empty
        staged = TableSnapshot(
            dict(current.folders), df.schema.jsonValue(), metadata, current.absorbed
        )
        self.tables[name] = staged
        return staged

    def _add_folder(
        self, name: str, snapshot: TableSnapshot, partition: str, path: str
    ) -> None:
        """Add a folder. Size-tiered compaction keeps folder count and write amplification logarithmic."""
        paths, size_tiers = [*snapshot.folders.get(partition, []), path], defaultdict(
            list
        )
        if len(paths) >= FOLDERS_PER_MERGE:
            for folder in paths:
                size_tiers[
                    Folder(self.store.spark, folder).size().bit_length() // 4
                ].append(folder)
        for tier in size_tiers.values():
            if len(tier) >= FOLDERS_PER_MERGE:
                reader = self.store.spark.read.schema(_get_schema(name, snapshot))
                paths = [
                    *(folder for folder in paths if folder not in tier),
                    self.store.new_path(name),
                ]
                reader.parquet(*tier).hint("rebalance").write.parquet(paths[-1])
        snapshot.folders[partition] = paths

    @staticmethod
    def _read_back(df: DataFrame, *paths: str) -> DataFrame:
        return df.sparkSession.read.schema(df.schema).parquet(*paths)
