"""Structured Streaming over the landing check-in log.

* ``clean_checkins_stream``: stateless cleaning appended to a Parquet table by
  the file sink, whose commit log makes every micro-batch land exactly once.
* ``member_activity_stream``: running per-member totals kept in Spark's state
  store (no watermark, so a row however late still updates its member); each
  micro-batch's changed members are upserted into an activity log keyed by
  batch id, so a replayed batch overwrites its own output instead of adding to
  it. The current table is the latest row per member.
* ``daily_checkins_stream``: per-day on-time and late counts, kept the same way,
  plus a table that receives each day's on-time count once, as soon as landing
  progress shows no more on-time rows can arrive for that day.
* ``visit_periods_stream``: first and last check-in per member and period of 21
  days, kept the same way. No absence of 21 days fits inside such a period, so
  ``absences`` finds all of them from these few rows, however late a check-in lands.

Progress (processed files, state) lives in the checkpoint folder, so a restart
neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import ChurnConfig
from ..functions.times import ts_lit
from ..operators.cleaning import clean_attendance
from ..sources.tables import CHECKINS_SCHEMA

ON_TIME_DAYS = 7


def checkin_stream(spark: SparkSession, source_dir: str, pattern: str = "checkins*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Check-in files landing in ``source_dir`` as a stream, with the declared schema.

    What matches ``pattern`` may be a file or a folder of part files.
    """
    reader = spark.readStream.schema(CHECKINS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir}/{pattern}")


def clean_stream(stream: DataFrame, config: ChurnConfig) -> DataFrame:
    return clean_attendance(stream, config, carry=("source_file", "ingested_at"))


def _run(writer, available_now: bool):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def clean_checkins_stream(stream: DataFrame, config: ChurnConfig, table: str, checkpoint: str, available_now: bool = True):
    """Append cleaned rows (with landing file and time) to the Parquet table ``table``."""
    writer = (
        clean_stream(stream, config)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
    )
    return _run(writer, available_now)


def _upsert_log(log_path: str):
    """foreachBatch sink: write the batch's changed keys under its batch id,
    replacing that batch's earlier output on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(log_path)

    return write


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath))


def latest_per_key(spark: SparkSession, log_path: str, key: str, cols: list[str], schema: str | None = None) -> DataFrame:
    """The current table behind an upsert log: each key's row from its latest batch.

    An empty stream never writes the log; then the table is empty (``schema``
    gives its columns).
    """
    if not _exists(spark, log_path):
        return spark.createDataFrame([], schema or ", ".join([f"{key} string", *[f"{c} string" for c in cols]]))
    log = spark.read.parquet(log_path)
    return log.groupBy(key).agg(F.max(F.struct("batch_id", *cols)).alias("r")).select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


MEMBER_ACTIVITY_COLUMNS = ["checkins", "first_checkin", "last_checkin", "last_ingested_at"]
MEMBER_ACTIVITY_SCHEMA = (
    "member_id string, checkins bigint, first_checkin timestamp_ntz, last_checkin timestamp_ntz, last_ingested_at timestamp_ntz"
)


def member_activity_stream(stream: DataFrame, config: ChurnConfig, log_path: str, checkpoint: str, available_now: bool = True):
    totals = clean_stream(stream, config).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("checkins"),
        F.min("class_ts").alias("first_checkin"),
        F.max("class_ts").alias("last_checkin"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    writer = (
        totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_upsert_log(log_path))
    )
    return _run(writer, available_now)


DAILY_COLUMNS = ["on_time", "late", "max_ingested_at"]
DAILY_SCHEMA = "checkin_date date, on_time bigint, late bigint, max_ingested_at timestamp_ntz"


def _final_by(progress: dt.datetime):
    """A day D is final once landing has passed D + 1 day + the on-time delay."""
    return F.date_add(F.col("checkin_date"), ON_TIME_DAYS + 1).cast("timestamp_ntz") <= ts_lit(progress)


def _daily_sink(spark: SparkSession, log_path: str, final_path: str):
    """Upsert changed days; then append days whose on-time count just became final."""
    upsert = _upsert_log(log_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        before = None
        if _exists(spark, log_path):
            before = (
                spark.read.parquet(log_path).filter(F.col("batch_id") < batch_id).agg(F.max("max_ingested_at")).first()[0]
            )
        upsert(batch, batch_id)
        after = spark.read.parquet(log_path).filter(F.col("batch_id") <= batch_id).agg(F.max("max_ingested_at")).first()[0]
        if after is None:
            return
        current = latest_per_key(spark, log_path, "checkin_date", DAILY_COLUMNS, DAILY_SCHEMA)
        newly = current.filter(_final_by(after))
        if before is not None:
            newly = newly.filter(~_final_by(before))
        newly.select("checkin_date", "on_time").withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(final_path)

    return write


def daily_checkins_stream(
    spark: SparkSession, stream: DataFrame, config: ChurnConfig, log_path: str, final_path: str, checkpoint: str, available_now: bool = True
):
    clean = clean_stream(stream, config)
    on_time = F.col("ingested_at") <= F.timestamp_add("DAY", F.lit(ON_TIME_DAYS), F.col("class_ts"))
    counts = clean.groupBy(F.to_date("class_ts").alias("checkin_date")).agg(
        F.count_if(on_time).alias("on_time"),
        F.count_if(~on_time).alias("late"),
        F.max("ingested_at").alias("max_ingested_at"),
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_daily_sink(spark, log_path, final_path))
    )
    return _run(writer, available_now)


ABSENT_DAYS = 21
PERIOD_COLUMNS = ["first_checkin", "last_checkin"]
PERIOD_SCHEMA = "visits struct<member_id: string, period: int>, first_checkin timestamp_ntz, last_checkin timestamp_ntz"


def visit_periods_stream(stream: DataFrame, config: ChurnConfig, log_path: str, checkpoint: str, available_now: bool = True):
    period = F.floor(F.datediff(F.to_date("class_ts"), F.lit("1970-01-01").cast("date")) / ABSENT_DAYS).cast("int")
    visits = clean_stream(stream, config).groupBy(F.struct("member_id", period.alias("period")).alias("visits")).agg(
        F.min("class_ts").alias("first_checkin"), F.max("class_ts").alias("last_checkin")
    )
    writer = visits.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_upsert_log(log_path))
    return _run(writer, available_now)


def absences(periods: DataFrame, now: dt.datetime) -> DataFrame:
    """Every absence of 21 days or more known at ``now``, also of members who are still away.

    ``returned_at`` is null until the member comes back.
    """
    back = F.lead("first_checkin").over(Window.partitionBy("visits.member_id").orderBy("visits.period"))
    rows = periods.select("visits.member_id", "last_checkin", F.timestamp_add("DAY", F.lit(ABSENT_DAYS), "last_checkin").alias("alert_at"), back.alias("returned_at"))
    return rows.filter(F.col("alert_at") <= F.coalesce("returned_at", ts_lit(now)))
