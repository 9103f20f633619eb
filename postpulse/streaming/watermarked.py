"""Streaming jobs that finalize results with a watermark, and support for processing backlogs in event-time order."""

import math
import time
import uuid
from abc import abstractmethod
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size, unix_micros
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from postpulse.functions.times import DAY, to_interval_string, shift_time
from postpulse.schemas import TIMESTAMP
from postpulse.session import PARQUET_TIMESTAMP_CONF, unless_set
from postpulse.sources import scratch
from postpulse.sources.dataset import ALL_FILES, get_max_batch_bytes, stream_files
from postpulse.sources.files import Location
from postpulse.streaming.runner import LIVE_BATCH, StreamJob, start

ALLOWED_LATENESS = timedelta(seconds=10)
# Approximate size of a state store row, used to convert the batch byte limit into a row limit.
STATE_BYTES_PER_ROW = 256

# Spark's initial watermark is the epoch and drops rows at or before it, so the stream shifts event times forward.
_EVENT_TIME_SHIFT = 800_000 * DAY
# Live jobs restart after an hour of deliveries so that their input directory can be cleaned up.
_DELIVERIES_PER_START = 360


class TimeOrder:
    """Rebatches a stream into slices of bounded size, ordered by `created`.

    Sources split a backlog by file or offset, so one batch can advance the watermark past rows in the next. To avoid
    this, all available rows are drained to `inbox`, split by event time in `backlog`, and moved to `ready` one slice
    at a time. Each step commits with a single rename, so an interruption never loses or duplicates rows. Processed
    files are left in `spent` for the folder's owner to clean up. `prefilter` selects the backlog rows to emit.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        prefilter: Callable[[DataFrame], DataFrame],
    ):
        self.folder = folder
        self.schema = schema
        self.needed = prefilter
        self.spark = folder.spark

    def stream(self) -> DataFrame:
        """Return a stream that reads one slice per batch."""
        ready_dir = (self.folder / "ready").make_folder()
        return stream_files(
            self.spark, f"{ready_dir.pattern}/*", self.schema, files_per_batch=ALL_FILES
        )

    def deliver(self, source: DataFrame, process_slice: Callable[[], None]) -> None:
        """Emit any interrupted backlog, then all new rows in `source`, calling `process_slice` after each slice."""
        self._release_backlog(process_slice)
        timestamped_rows = source.select(*self.schema.names).filter(
            col("created").isNotNull()
        )
        start(
            timestamped_rows.writeStream.foreachBatch(self._receive),
            self.folder / "progress",
            live=False,
        ).awaitTermination()
        if (inbox_dir := self.folder / "inbox").exists():
            inbox_dir.move_to(self.folder / "backlog")
            self._release_backlog(process_slice)

    def clear_ready(self) -> None:
        """Remove all slices from `ready`. The query must have processed them all and be stopped."""
        for slice_dir in self.folder.glob("ready/*"):
            self._spend(slice_dir)

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        target_dir = self.folder / "inbox" / f"batch-{batch_id}"
        if not target_dir.exists():
            self._write(batch_df, target_dir)

    def _release_backlog(self, process_slice: Callable[[], None]) -> None:
        backlog_dir = self.folder / "backlog"
        if not backlog_dir.exists():
            return
        slices_root = backlog_dir / "slices"
        if not slices_root.exists():
            rows = self.spark.read.schema(self.schema).parquet(
                *(batch_dir.pattern for batch_dir in backlog_dir.glob("batch-*"))
            )
            self._write(self.needed(self._sliced(rows)), slices_root, "slice")
        for slice_dir in sorted(
            slices_root.glob("slice=*"), key=lambda folder: int(folder.value)
        ):
            slice_dir.move_to(self.folder / "ready" / uuid.uuid4().hex)
            process_slice()
        self._spend(backlog_dir)

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Assign each row a slice number by event-time quantile. Rows with the same timestamp share a slice."""
        row_count = rows.count()
        event_micros = unix_micros("created")
        num_slices = min(
            row_count,
            math.ceil(
                row_count * STATE_BYTES_PER_ROW / get_max_batch_bytes(self.spark)
            ),
        )
        if num_slices <= 1:
            return rows.withColumn("slice", lit(0))
        quantiles = [i / num_slices for i in range(1, num_slices)]
        (upper_bounds,) = rows.select(
            percentile_approx(event_micros, quantiles, 100 * num_slices)
        ).first()
        return rows.withColumn(
            "slice",
            size(F.filter(lit(upper_bounds), lambda bound: bound < event_micros)),
        )

    def _write(self, rows: DataFrame, target_dir: Location, *partitions: str) -> None:
        staging_dir = self.folder / "unfinished" / uuid.uuid4().hex
        with unless_set(rows.sparkSession, PARQUET_TIMESTAMP_CONF):
            rows.write.partitionBy(*partitions).parquet(staging_dir.path)
        staging_dir.move_to(target_dir)

    def _spend(self, processed_dir: Location) -> None:
        if not scratch.discard(processed_dir):
            processed_dir.move_to(self.folder / "spent" / uuid.uuid4().hex)


class AppendOnlyJob(StreamJob):
    """A job whose rows are final once emitted. Spark's file sink appends each row exactly once.

    `follow` and `catch_up` process a backlog of any size in event-time order, so none of its rows are late. `start`
    processes the stream in arrival order. Do not mix the two modes in the same folder.
    """

    # The input schema, which must include `created`, and the output schema.
    reads: StructType
    schema: StructType

    def __init__(
        self, spark: SparkSession, folder: str, lateness: timedelta = ALLOWED_LATENESS
    ):
        super().__init__(spark, folder)
        self.lateness = lateness

    @abstractmethod
    def rows(self, stream: DataFrame) -> DataFrame:
        """Transform a stream watermarked on `created` into the final output rows."""

    def needed(self, backlog: DataFrame) -> DataFrame:
        """Return the backlog rows that can affect the result. The latest row must be kept, as it sets the watermark."""
        return backlog

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        shifted = stream.select(*self.reads.names).withColumn(
            "created", shift_time("created", _EVENT_TIME_SHIFT)
        )
        result = self.rows(
            shifted.filter(col("created").isNotNull()).withWatermark(
                "created", to_interval_string(self.lateness)
            )
        )
        restored_times = {
            field.name: shift_time(field.name, -_EVENT_TIME_SHIFT)
            for field in self.schema
            if field.dataType == TIMESTAMP
        }
        rows = result.select(*self.schema.names).withColumns(restored_times)
        return (
            rows.writeStream.outputMode("append")
            .format("parquet")
            .option("path", (self.folder / "result").path)
        )

    def follow(self, stream: DataFrame, live: bool = False) -> None:
        slicer = TimeOrder(self.folder / "input", self.reads, self.needed)
        self._run(slicer, stream, deliveries=1, poll=timedelta(0))
        while live:
            self._run(slicer, stream, _DELIVERIES_PER_START, poll=LIVE_BATCH / 10)

    def _run(
        self, slicer: TimeOrder, stream: DataFrame, deliveries: int, poll: timedelta
    ) -> None:
        """Run the query with trigger interval `poll`, draining the source `deliveries` times at `LIVE_BATCH` intervals."""
        query = self.start(slicer.stream(), live=True, every=poll)

        def process_available() -> None:
            query.processAllAvailable()
            if not query.isActive:
                raise InterruptedError("the job's query was stopped")

        try:
            # Process any slice left by an interrupted run in its own batch.
            process_available()
            next_delivery_time = time.monotonic()
            for _ in range(deliveries):
                time.sleep(max(0.0, next_delivery_time - time.monotonic()))
                next_delivery_time = time.monotonic() + LIVE_BATCH.total_seconds()
                slicer.deliver(stream, process_available)
                process_available()
        finally:
            query.stop()
        slicer.clear_ready()

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            (self.folder / "result").make_folder().path
        )
