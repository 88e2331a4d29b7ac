"""Structured Streaming jobs over the rating feed.

The feed lands as files with the raw-line schema (``delivery_id``,
``file_name``, ``line_no``, ``line``, ``received_at``) in a landing folder;
the jobs read it with the file stream source, newest files last.

Every job checkpoints its progress and state in a folder the caller names
(under the shared ``spark.checkpoint.dir`` on a cluster), so a stopped job
resumes where it left off.  Sinks are idempotent per micro-batch: batch ``N``
always writes (and on a replay overwrites) ``<output>/batch_id=N``, so a batch
replayed after a failure is never counted twice.

* ``latest_ratings``: a stateful aggregation keyed by title keeps the latest
  valid value (greatest business date, then line number).  A late file with
  older dates cannot override a newer value because the key order, not
  arrival order, decides.
* ``distinct_counts``: a streaming de-duplication on identity columns,
  followed per micro-batch by counting the new identities per report key.
  The de-duplication state guarantees each identity is counted once, however
  often a line is repeated or a file redelivered, so summing the per-batch
  counts gives exact distinct counts.  Late files simply add to the days or
  files they belong to.
* ``store_numbers``: every micro-batch stores the numbers it met as bitmaps,
  which are united when they are counted.  It suits identities that are
  numbers, such as the lines of a file, and needs no state at all.
* ``feed_daily_volume`` and ``feed_quality`` are composed of these.

On a cluster, set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider so de-duplication state lives on local disk, not the heap,
and give the reports a ``horizon`` to bound that state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.plans.feed import classify_lines
from reelspark.schemas import RATINGS_FEED


def feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The landing folder's feed files as a stream of raw lines.

    A micro-batch takes so many files or, better where deliveries are many and
    small, so many bytes: every batch costs a round over the whole state.
    """
    reader = spark.readStream.schema(RATINGS_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(landing_dir)


def _batch_writer(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")
    return write


def _run(stream_writer, available_now: bool, timeout_s: float | None) -> None:
    if available_now:
        query = stream_writer.trigger(availableNow=True).start()
        query.awaitTermination(timeout_s)
        if query.isActive:
            query.stop()
            raise TimeoutError("streaming job did not finish in time")
        if query.exception() is not None:
            raise query.exception()
    else:
        stream_writer.start()


def latest_ratings(stream: DataFrame, checkpoint_dir: str, output_dir: str,
                   available_now: bool = True, timeout_s: float | None = None) -> None:
    """Keep the latest valid feed value of every title; emits changed titles per batch."""
    valid = classify_lines(stream, dedupe=False).where(F.col("reason").isNull())
    best = F.max_by(F.struct("averageRating", "numVotes", "business_date", "line_no"),
                    F.struct("business_date", "line_no"))
    latest = valid.groupBy("tconst").agg(best.alias("v"))
    writer = (latest.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_batch_writer(output_dir)))
    _run(writer, available_now, timeout_s)


def read_latest_ratings(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current table: each title's most recent emission.

    Each micro-batch folder holds only the titles that changed in it, so this
    reads every batch folder; a long-running job should periodically store
    this result as a snapshot and read batches newer than the snapshot.
    """
    emitted = spark.read.parquet(output_dir)
    cur = F.max_by("v", "batch_id")
    return emitted.groupBy("tconst").agg(cur.alias("v")).select(
        "tconst", "v.averageRating", "v.numVotes", "v.business_date")


def distinct_counts(rows: DataFrame, identity: Sequence[str], report_keys: Sequence[str],
                    checkpoint_dir: str, output_dir: str, available_now: bool = True,
                    timeout_s: float | None = None, horizon: str | None = None) -> None:
    """Count distinct ``identity`` values per ``report_keys``, exactly once, as a stream.

    ``report_keys`` must be determined by ``identity`` (so every copy of an
    identity reports to the same key).  Without ``horizon`` every identity
    seen is kept in state.  With a ``horizon`` such as ``"30 days"``, state is
    bounded by a watermark on ``received_at``: an identity is forgotten once
    arrivals have moved that far past its first arrival, so copies arriving
    later than that would count again.  Late files are not affected: their
    lines carry their own, recent arrival times.
    """
    if horizon is None:
        fresh = rows.dropDuplicates(list(identity))
    else:
        fresh = rows.withWatermark("received_at", horizon).dropDuplicatesWithinWatermark(list(identity))

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*report_keys).agg(F.count(F.lit(1)).alias("n"))
        counts.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    writer = (fresh.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(write))
    _run(writer, available_now, timeout_s)


def read_counts(spark: SparkSession, output_dir: str, report_keys: Sequence[str]) -> DataFrame:
    """The running totals of a ``distinct_counts`` job."""
    return spark.read.parquet(output_dir).groupBy(*report_keys).agg(F.sum("n").alias("n"))


def store_numbers(rows: DataFrame, keys: Sequence[str], number: str, checkpoint_dir: str, output_dir: str) -> None:
    """Store, as a stream, which values of the column ``number`` occur for each of ``keys``.

    A micro-batch adds one bitmap for each key and block of 32,768 numbers.
    :func:`count_numbers` unites those of all batches, so repeats and replays
    never count twice and the stream has no state that grows with its lines.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        held = (batch.groupBy(*keys, F.bitmap_bucket_number(number).alias("block"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("held")))
        held.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    _run(rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir).foreachBatch(write), True, None)


def count_numbers(spark: SparkSession, output_dir: str, keys: Sequence[str], report_keys: Sequence[str]) -> DataFrame:
    """How many different numbers a ``store_numbers`` job has met: ``(*report_keys, n)``."""
    held = spark.read.parquet(output_dir).groupBy(*keys, "block").agg(F.bitmap_or_agg("held").alias("held"))
    return held.groupBy(*report_keys).agg(F.sum(F.bitmap_count("held")).alias("n"))


def feed_daily_volume(spark: SparkSession, landing_dir: str, work_dir: str, max_files_per_trigger: int | None = None,
                      horizon: str | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Per business day: distinct valid lines (``updates``) and distinct titles.

    Two streams over the landing folder store the line numbers of each file
    and the title numbers of each day.  Neither keeps state, so there is
    nothing for ``horizon`` to bound.
    """
    line_keys, title_keys = ["file_name", "business_date"], ["business_date", "digits", "lead"]
    valid = classify_lines(feed_stream(spark, landing_dir, max_files_per_trigger, max_bytes_per_trigger), dedupe=False) \
        .where(F.col("reason").isNull())
    store_numbers(valid, line_keys, "line_no", f"{work_dir}/cp_updates", f"{work_dir}/updates")
    # The id of a valid line is "tt" and digits: their count, those before the last nine, and these as a number.
    valid = classify_lines(feed_stream(spark, landing_dir, max_files_per_trigger, max_bytes_per_trigger), dedupe=False) \
        .where(F.col("reason").isNull()).selectExpr(
            "business_date", "length(tconst) - 2 AS digits", "substring(tconst, 3, greatest(length(tconst) - 11, 0)) AS lead",
            "CAST(right(substring(tconst, 3), 9) AS BIGINT) AS number")
    store_numbers(valid, title_keys, "number", f"{work_dir}/cp_titles", f"{work_dir}/titles")
    updates = count_numbers(spark, f"{work_dir}/updates", line_keys, ["business_date"]).withColumnRenamed("n", "updates")
    titles = count_numbers(spark, f"{work_dir}/titles", title_keys, ["business_date"]).withColumnRenamed("n", "titles")
    return updates.join(titles, "business_date").select(
        "business_date", F.col("updates").cast("long"), F.col("titles").cast("long"))


def feed_quality(spark: SparkSession, landing_dir: str, work_dir: str, max_files_per_trigger: int | None = None,
                 horizon: str | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Per delivered file: distinct valid and invalid data lines, and distinct deliveries.

    Only deliveries are kept as state, which ``horizon`` bounds.
    """
    data = classify_lines(feed_stream(spark, landing_dir, max_files_per_trigger, max_bytes_per_trigger), dedupe=False) \
        .select("file_name", "line_no", F.col("reason").isNull().alias("valid"))
    store_numbers(data, ["file_name", "valid"], "line_no", f"{work_dir}/cp_lines", f"{work_dir}/lines")
    raw = feed_stream(spark, landing_dir, max_files_per_trigger, max_bytes_per_trigger).select(
        "file_name", "delivery_id", "received_at")
    distinct_counts(raw, ["file_name", "delivery_id"], ["file_name"],
                    f"{work_dir}/cp_deliveries", f"{work_dir}/deliveries", horizon=horizon)
    lines = count_numbers(spark, f"{work_dir}/lines", ["file_name", "valid"], ["file_name", "valid"]).groupBy("file_name").agg(
        F.sum(F.when(F.col("valid"), F.col("n")).otherwise(0)).cast("long").alias("valid_lines"),
        F.sum(F.when(~F.col("valid"), F.col("n")).otherwise(0)).cast("long").alias("invalid_lines"))
    deliveries = read_counts(spark, f"{work_dir}/deliveries", ["file_name"]) \
        .select("file_name", F.col("n").cast("long").alias("deliveries"))
    return deliveries.join(lines, "file_name", "left").select(
        "file_name", F.coalesce("valid_lines", F.lit(0)).alias("valid_lines"),
        F.coalesce("invalid_lines", F.lit(0)).alias("invalid_lines"), "deliveries")


def ratings_latest(spark: SparkSession, landing_dir: str, work_dir: str, max_files_per_trigger: int | None = None,
                   max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Run the latest-rating stream over the landing folder and return the current table."""
    latest_ratings(feed_stream(spark, landing_dir, max_files_per_trigger, max_bytes_per_trigger),
                   f"{work_dir}/cp_latest", f"{work_dir}/latest")
    return read_latest_ratings(spark, f"{work_dir}/latest")
