"""Sessionizing the timer command stream incrementally, surviving restarts.

Commands arrive in arrival order, up to the allowed lateness behind the
newest command time. Each micro-batch (``foreachBatch``) works on plain
DataFrames:

1. read the previous state version: each worker's open entry, the commands
   still waiting for the watermark, and the high-water marks;
2. commands behind the previous watermark were already finalised: they
   go to the ``late`` side output (late arrivals and resent copies alike);
3. the watermark moves to the newest command time minus the lateness; waiting
   and new commands behind it are sessionized together with the open entries,
   by the same distributed operator as the batch job;
4. closed entries are appended, and the new state is written as version
   ``batch_id``.

Every write of batch ``n`` goes to a folder keyed by ``n``, which appears whole
or not at all, and batch ``n`` only reads state version ``n - 1``. Spark replays an
unfinished batch with the same id and input after a failure or restart, so
the replay finds what is there and adds what is missing: nothing is lost or
emitted twice.

At the end of an input (a backfill, or a shutdown), :func:`drain` applies the
commands still waiting as if the watermark had passed them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from jobledger.functions import times as T
from jobledger.operators.timers import sessionize_timer_commands
from jobledger.sources.schemas import TIMER_COMMANDS

COMMAND_COLUMNS = ["id", "worker_id", "job_id", "action", "ts", "received_at"]

OPEN_SCHEMA = StructType(
    [
        StructField("worker_id", LongType()),
        StructField("job_id", LongType()),
        StructField("start_cmd_id", LongType()),
        StructField("start_time", TimestampType()),
    ]
)
# High-water marks in epoch microseconds: newest command time seen, and the watermark.
META_SCHEMA = StructType([StructField("max_us", LongType()), StructField("watermark_us", LongType())])


def _hadoop_path(spark: SparkSession, path: str):
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the cluster uses."""
    jvm_path, fs = _hadoop_path(spark, path)
    return bool(fs.exists(jvm_path))


def versions(spark: SparkSession, path: str, column: str) -> list[int]:
    """The ``column=<n>`` sub-folders of ``path``, ascending; each is complete."""
    jvm_path, fs = _hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        return []
    found = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if name.startswith(f"{column}="):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def write_once(df: DataFrame, path: str, column: str, value: int) -> None:
    """Write ``df`` to ``<path>/<column>=<value>`` unless it is already there.

    The rows are written to a hidden folder, which is then renamed: the target
    exists only with all its rows. This needs a file system that renames folders
    in one step, as HDFS and local disks do.

    Outputs of a batch are a function of its id and input, so a replayed batch
    finds its earlier complete writes and leaves them untouched: downstream
    readers never see the same rows under new file names.
    """
    target = f"{path}/{column}={value}"
    spark = df.sparkSession
    if path_exists(spark, target):
        return
    part = f"{path}/_writing-{uuid.uuid4().hex}"
    df.write.parquet(part)
    source, fs = _hadoop_path(spark, part)
    if not fs.rename(source, _hadoop_path(spark, target)[0]):
        raise OSError(f"cannot move {part} to {target}")


def read_version(spark: SparkSession, path: str, column: str, value: int, schema: StructType) -> DataFrame:
    """One version folder of a versioned table, or an empty frame when it does not exist."""
    target = f"{path}/{column}={value}"
    if value < 0 or not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target)


def _as_starts(entries: DataFrame) -> DataFrame:
    """Open entries as the commands that started them."""
    return entries.select(
        F.col("start_cmd_id").alias("id"),
        "worker_id",
        "job_id",
        F.lit("start").alias("action"),
        F.col("start_time").alias("ts"),
        F.col("start_time").alias("received_at"),
    )


class TimerStream:
    """Folders of one timer stream under ``root``: entries, late commands, state and checkpoints."""

    def __init__(self, root: str, lateness: str = "3 days"):
        self.root = root.rstrip("/")
        self.lateness_us = _interval_micros(lateness)

    @property
    def entries(self) -> str:
        return f"{self.root}/entries"

    @property
    def late(self) -> str:
        return f"{self.root}/late_commands"

    def state(self, part: str) -> str:
        return f"{self.root}/state/{part}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoints/commands"

    @property
    def drained_marker(self) -> str:
        return f"{self.root}/state/drained"

    # ------------------------------------------------------------ batches

    def process_batch(self, batch: DataFrame, batch_id: int, final: bool = False) -> None:
        spark = batch.sparkSession
        if not final and path_exists(spark, f"{self.drained_marker}/_SUCCESS"):
            raise RuntimeError(f"the timer stream under {self.root} was drained; start a new one for new input")
        prev = batch_id - 1
        open_prev = read_version(spark, self.state("open"), "version", prev, OPEN_SCHEMA)
        pending_prev = read_version(spark, self.state("pending"), "version", prev, TIMER_COMMANDS)
        meta_rows = read_version(spark, self.state("meta"), "version", prev, META_SCHEMA).collect()
        prev_max = meta_rows[0]["max_us"] if meta_rows else None
        prev_mark = meta_rows[0]["watermark_us"] if meta_rows else None

        batch = batch.select(*COMMAND_COLUMNS).persist()
        ts_us = F.unix_micros(F.col("ts"))
        if prev_mark is not None:
            late = batch.where(ts_us < prev_mark)
            fresh = batch.where(ts_us >= prev_mark)
        else:
            late = batch.limit(0)
            fresh = batch
        newest = batch.agg(F.max(ts_us)).first()[0]
        seen = [t for t in (prev_max, newest) if t is not None]
        max_us = max(seen) if seen else None
        # A resent copy has its original's time, so both leave together, and the operator drops it.
        waiting = pending_prev.unionByName(fresh)
        if final or max_us is None:
            ready, pending = waiting, waiting.limit(0)
            watermark = prev_mark if max_us is None else max(max_us, prev_mark or max_us)
        else:
            watermark = max(max_us - self.lateness_us, prev_mark if prev_mark is not None else max_us - self.lateness_us)
            ready = waiting.where(ts_us < watermark)
            pending = waiting.where(ts_us >= watermark)

        # Both the closed and the open entries are written from one run of the operator.
        entries = sessionize_timer_commands(_as_starts(open_prev).unionByName(ready)).persist()
        closed = entries.where(F.col("end_time").isNotNull())
        still_open = entries.where(F.col("end_time").isNull()).select(*OPEN_SCHEMA.fieldNames())

        write_once(closed, self.entries, "batch_id", batch_id)
        write_once(late, self.late, "batch_id", batch_id)
        write_once(still_open, self.state("open"), "version", batch_id)
        write_once(pending, self.state("pending"), "version", batch_id)
        meta = spark.createDataFrame([(max_us, watermark)], META_SCHEMA)
        write_once(meta, self.state("meta"), "version", batch_id)
        for df in (entries, batch):
            df.unpersist()

    def last_version(self, spark: SparkSession) -> int:
        """The newest complete state version (its meta row is written last), or -1."""
        done = versions(spark, self.state("meta"), "version")
        return done[-1] if done else -1

    # ------------------------------------------------------------ running

    def run(self, source: DataFrame, available_now: bool = True, processing_time: str | None = None):
        """Start the stream over a streaming DataFrame of commands; block until done when ``available_now``."""
        writer = source.writeStream.foreachBatch(lambda df, bid: self.process_batch(df, bid)).option(
            "checkpointLocation", self.checkpoint
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    def drain(self, spark: SparkSession) -> None:
        """Apply every waiting command, as at the end of the input.

        Draining ends the stream: its state then describes the whole input, and
        later batches are refused rather than applied on top of it.
        """
        if path_exists(spark, f"{self.drained_marker}/_SUCCESS"):
            return
        last = self.last_version(spark)
        empty = spark.createDataFrame([], TIMER_COMMANDS)
        self.process_batch(empty, last + 1, final=True)
        spark.createDataFrame([(last + 1,)], "version long").write.parquet(self.drained_marker)

    # ------------------------------------------------------------ reading

    def closed_entries(self, spark: SparkSession) -> DataFrame:
        """All entries emitted so far (each once)."""
        schema = StructType(
            [
                StructField("start_cmd_id", LongType()),
                StructField("worker_id", LongType()),
                StructField("job_id", LongType()),
                StructField("start_time", TimestampType()),
                StructField("end_time", TimestampType()),
                StructField("end_cmd_id", LongType()),
                StructField("entry_type", StringType()),
                StructField("batch_id", LongType()),
            ]
        )
        return spark.read.schema(schema).parquet(self.entries).drop("batch_id")

    def active_timers(self, spark: SparkSession) -> DataFrame:
        """The live table of running timers, as of the newest command that has arrived.

        The open entries of the newest state with the commands that still wait
        for the watermark applied to them.
        """
        last = self.last_version(spark)
        started = _as_starts(read_version(spark, self.state("open"), "version", last, OPEN_SCHEMA))
        waiting = read_version(spark, self.state("pending"), "version", last, TIMER_COMMANDS)
        entries = sessionize_timer_commands(started.unionByName(waiting.select(*started.columns)))
        return entries.where(F.col("end_time").isNull()).select("worker_id", "job_id", "start_cmd_id", "start_time")

    def late_commands(self, spark: SparkSession) -> DataFrame:
        schema = StructType(TIMER_COMMANDS.fields + [StructField("batch_id", LongType())])
        return spark.read.schema(schema).parquet(self.late)


def command_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Timer commands arriving as Parquet files in a folder, read as a stream with the declared schema."""
    reader = spark.readStream.schema(TIMER_COMMANDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def daily_job_hours_stream(spark: SparkSession, timers: TimerStream, out_dir: str, available_now: bool = True):
    """Running totals of closed timer hours per job and UTC day, kept as a stateful streaming aggregate.

    Reads the closed-entry table of a timer stream as a stream; each trigger's
    updated totals are written as version ``batch_id`` of ``<out_dir>/updates``,
    and the table's current value is the newest version per (job, day).
    """
    schema = StructType(
        [
            StructField("start_cmd_id", LongType()),
            StructField("worker_id", LongType()),
            StructField("job_id", LongType()),
            StructField("start_time", TimestampType()),
            StructField("end_time", TimestampType()),
            StructField("end_cmd_id", LongType()),
            StructField("entry_type", StringType()),
            StructField("batch_id", LongType()),
        ]
    )
    entries = spark.readStream.schema(schema).parquet(timers.entries)
    totals = (
        entries.withColumn("day", T.utc_date(F.col("start_time")))
        .withColumn("us", F.unix_micros(F.col("end_time")) - F.unix_micros(F.col("start_time")))
        .groupBy("job_id", "day")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum("us").alias("total_us"))
    )
    target = f"{out_dir.rstrip('/')}/updates"

    def upsert(df: DataFrame, batch_id: int) -> None:
        write_once(df, target, "version", batch_id)

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def daily_job_hours_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals per (job, day): the newest written version of each key."""
    updates = spark.read.parquet(f"{out_dir.rstrip('/')}/updates")
    latest = updates.groupBy("job_id", "day").agg(F.max_by(F.struct("entries", "total_us"), F.col("version")).alias("t"))
    return latest.select(
        "job_id", "day", F.col("t.entries").alias("entries"), T.micros_to_hours(F.col("t.total_us")).alias("hours")
    )


def _interval_micros(text: str) -> int:
    """``"3 days"``, ``"12 hours"``, ``"30 minutes"`` or ``"45 seconds"`` as microseconds."""
    amount, unit = text.split()
    unit = unit.rstrip("s")
    scale = {"day": T.MICROS_PER_DAY, "hour": T.MICROS_PER_HOUR, "minute": T.MICROS_PER_MINUTE, "second": T.MICROS_PER_SECOND}
    return int(float(amount) * scale[unit])
