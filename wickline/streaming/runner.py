"""Run a stream in size-limited batches, in ID order, with exactly-once semantics."""

import math
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    collect_set,
    count,
    floor,
    size,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from wickline.operators.id_ranges import (
    SAMPLES_PER_RANGE,
    sample_ids,
    repartition_by_id_range,
)
from wickline.sources.files import Folder
from wickline.sources.schemas import SCHEMAS
from wickline.sources.warehouse import Publication, Warehouse

BatchHandler = Callable[[DataFrame, Publication], None]

ROWS_PER_CORE = 250_000

# Salting cannot fix skew from duplicate rows, so deduplicate first above this rows-per-ID ratio.
_DUPLICATE_RATIO_THRESHOLD = 1.2
_POLL_INTERVAL_SECONDS = 0.1


@dataclass(frozen=True)
class Schedule:
    """Check for new files every ``interval_seconds`` and stop after ``run_seconds``.

    If ``run_seconds`` is None, the stream processes all available data and stops. Batch size is
    approximately limited by both ``rows_per_batch`` (default: ``ROWS_PER_CORE`` per core) and the
    number of rows in ``files_per_batch`` input files.
    """

    interval_seconds: float = 10
    run_seconds: float | None = 60
    files_per_batch: int | None = None
    rows_per_batch: int | None = None


UNTIL_CAUGHT_UP = Schedule(run_seconds=None)


def _await_current_batch(query: StreamingQuery) -> None:
    """Wait for the batch in progress, or for the first one if the stream is still starting."""

    def get_last_progress_timestamp() -> str | None:
        return (query.lastProgress or {}).get("timestamp")

    def is_busy() -> bool:
        status = query.status
        return status["isTriggerActive"] or status["message"].startswith("Initializing")

    initial_timestamp = get_last_progress_timestamp()
    while (
        query.isActive
        and is_busy()
        and get_last_progress_timestamp() == initial_timestamp
    ):
        query.awaitTermination(_POLL_INTERVAL_SECONDS)


def _stage_backlog(
    backlog_df: DataFrame,
    row_count: int,
    id_sample: list[int],
    num_batches: int,
    path: str,
) -> list[str]:
    """Write a backlog range-partitioned by ID (its first column) and return batch paths in order.

    If the sample is large enough, each batch gets one file per core to avoid repartitioning later.
    """
    num_cores = backlog_df.sparkSession.sparkContext.defaultParallelism
    max_ranges_per_batch = len(id_sample) // (SAMPLES_PER_RANGE * num_batches)
    tasks_per_batch = max(
        math.ceil(row_count / num_batches / ROWS_PER_CORE),
        min(num_cores, max_ranges_per_batch),
        1,
    )
    num_tasks = num_batches * tasks_per_batch
    id_col = backlog_df.columns[0]
    if len(id_sample) >= SAMPLES_PER_RANGE * num_tasks:
        partitioned_df = repartition_by_id_range(
            backlog_df, id_col, id_sample, num_tasks
        )
    else:
        # Batches this small need a finer sample, which costs another scan.
        partitioned_df = backlog_df.repartitionByRange(num_tasks, id_col)
    batched_df = partitioned_df.withColumn(
        "batch", floor(spark_partition_id() / tasks_per_batch)
    )
    batched_df.write.partitionBy("batch").parquet(path)
    written_names = set(Folder(backlog_df.sparkSession, path).names_in("."))
    return [
        f"{path}/batch={n}" for n in range(num_batches) if f"batch={n}" in written_names
    ]


class _BatchProcessor:
    """Split each trigger's input into batches and publish each with the list of pending batches."""

    def __init__(
        self,
        warehouse: Warehouse,
        job: str,
        source: str,
        handler: BatchHandler,
        schedule: Schedule,
    ):
        self._store = warehouse
        self._job = job
        self._handle = handler
        self._schedule = schedule
        self._reader = warehouse.spark.read.schema(SCHEMAS[source])
        self._deadline = time.monotonic() + (schedule.run_seconds or math.inf)
        self.checkpoint = f"{warehouse.output.path}/_streams/{job}"
        if (saved_checkpoint := self._progress()["checkpoint"]) != self.checkpoint:
            raise ValueError(
                f"{job} can only go on in the output folder of {saved_checkpoint}"
            )

    def _progress(self) -> dict:
        defaults = {"checkpoint": self.checkpoint, "batch": -1, "pending": []}
        return defaults | (self._store.progress(self._job) or {})

    def seconds_left(self) -> float:
        return self._deadline - time.monotonic()

    def publish(self, batch_df: DataFrame, **progress: int | list[str]) -> None:
        with self._store.publish() as changes:
            self._handle(batch_df, changes)
            changes.progress[self._job] = self._progress() | progress

    def work_off(self) -> None:
        """Process pending batches until the deadline. The next run resumes any that remain."""
        while (
            pending_paths := self._progress()["pending"]
        ) and self.seconds_left() > 0:
            self.publish(
                self._reader.parquet(pending_paths[0]), pending=pending_paths[1:]
            )

    def take(self, input_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self._progress()["batch"]:
            return
        backlog_df = input_df.drop("_file")
        schedule = self._schedule
        row_count, distinct_id_count, file_count, id_sample = input_df.agg(
            count("*"),
            approx_count_distinct(input_df[0]),
            size(collect_set("_file")),
            sample_ids(input_df.columns[0]),
        ).first()
        if row_count > _DUPLICATE_RATIO_THRESHOLD * distinct_id_count:
            backlog_df = backlog_df.distinct()
        num_cores = self._store.spark.sparkContext.defaultParallelism
        batches_by_rows = row_count / (
            schedule.rows_per_batch or ROWS_PER_CORE * num_cores
        )
        num_batches = math.ceil(
            max(batches_by_rows, file_count / (schedule.files_per_batch or math.inf), 1)
        )
        pending_paths = self._progress()["pending"]
        if num_batches > 1 or pending_paths:
            staged_paths = _stage_backlog(
                backlog_df,
                row_count,
                id_sample,
                num_batches,
                self._store.new_path("_backlogs"),
            )
            first_path, *pending_paths = *pending_paths, *staged_paths
            backlog_df = self._reader.parquet(first_path)
        self.publish(backlog_df, batch=batch_id, pending=pending_paths)
        self.work_off()


def run_stream(
    warehouse: Warehouse,
    job: str,
    source: str,
    handler: BatchHandler,
    schedule: Schedule,
) -> None:
    """Stream new rows from the ``source`` table to ``handler`` and publish its output.

    A backlog that exceeds one batch is first staged by ID range, so it does not matter which
    file holds which rows. A batch's results, the state for the next batch and the stream's
    progress are published atomically. A batch that Spark replays after a restart therefore either
    had no effect the first time or is skipped.
    """
    processor = _BatchProcessor(warehouse, job, source, handler, schedule)
    processor.work_off()
    stream_df = warehouse.stream(source).withColumn(
        "_file", xxhash64("_metadata.file_path")
    )
    writer = stream_df.writeStream.foreachBatch(processor.take)
    if schedule.run_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{schedule.interval_seconds} seconds")
    query = writer.start(checkpointLocation=processor.checkpoint)
    try:
        query.awaitTermination(
            schedule.run_seconds
            and max(processor.seconds_left(), _POLL_INTERVAL_SECONDS)
        )
        _await_current_batch(query)
    finally:
        query.stop()
    if warehouse.progress(job) is None:
        # No data has arrived yet. An empty batch creates the job's tables for downstream readers.
        processor.publish(warehouse.read(source).limit(0))
