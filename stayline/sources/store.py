"""The snapshot store: outputs by kind and snapshot date, replaced by commits.

Every write goes into a folder of its own, and a small record then names the dates
it replaces. Readers take, for each date, the newest record that covers it. So
jobs that run side by side never touch each other's files, a stopped job leaves
no trace in the results, a reader keeps the version it started with, and a date
that no longer has rows stops showing the old ones:

    <kind>/<format>/run=<time and random text>/snapshot_date=<date>/...
    <kind>/<format>/_commits/<the same name>.json

Tables without dates work alike. Replaced versions stay until someone removes the
folders that ``superseded`` lists.

The store root comes from the session: ``stayline.store.dir`` when set, else a
``stayline`` folder under ``spark.sql.warehouse.dir``. Scratch state that only
cuts lineage goes under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORE_CONF = "stayline.store.dir"
# Stands for the date of tables that have none.
WHOLE = "whole"
RECORD = "run string, dates array<string>, filled array<string>, inputs map<string, string>, schema string"
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def store_root(spark: SparkSession) -> str:
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/stayline"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names, falling back to the store."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = store_root(spark) + "/_checkpoints"
    return root.rstrip("/")


def date_text(value: dt.date | dt.datetime) -> str:
    return value.strftime("%Y-%m-%d")


def own_copy(df: DataFrame) -> DataFrame:
    """``df`` read back from a reliable checkpoint: a copy that no other job replaces."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def _located(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as that system takes it."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), located


def path_exists(spark: SparkSession, path: str) -> bool:
    files, located = _located(spark, path)
    return bool(files.exists(located))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none where it doesn't exist."""
    files, located = _located(spark, path)
    return sorted(status.getPath().getName() for status in files.listStatus(located)) if files.exists(located) else []


def inputs_tag(spark: SparkSession, data_dir: str, settings: object, tables: tuple[str, ...] = ("checkins", "members")) -> str:
    """A short hash of the input tables' size and time of change and of the settings.

    Stored outputs are reused only under the tag they were built with.
    """
    state = [repr(settings)]
    for table in tables:
        files, path = _located(spark, f"{data_dir}/{table}.parquet")
        if files.exists(path):
            summary = files.getContentSummary(path)
            state.append(f"{table} {summary.getLength()} {summary.getFileCount()} {files.getFileStatus(path).getModificationTime()}")
    return hashlib.sha1("\n".join(state).encode("utf-8")).hexdigest()[:12]


@dataclass(frozen=True)
class Version:
    """The current version of one date: its folder (None when it has no rows), what it was built from, and its schema."""

    path: str | None
    inputs: str | None
    schema: T.StructType | None


class SnapshotStore:
    """Tables of snapshot outputs, by kind and format."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_root(spark)).rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, data_dir: str) -> "SnapshotStore":
        """The store of one landed dataset: outputs built from different source
        folders never mix, so "newest snapshot" always means newest of that data."""
        name = data_dir.rstrip("/").rsplit("/", 1)[-1] or "root"
        tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:8]
        safe = re.sub(r"[^A-Za-z0-9_.-]", "_", name)
        return cls(spark, f"{store_root(spark)}/{safe}-{tag}")

    def path(self, kind: str, fmt: str = "parquet") -> str:
        return f"{self.root}/{kind}/{fmt}"

    def new_run(self, kind: str, fmt: str = "parquet") -> str:
        """A new folder for one write; its name sorts by time."""
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.path(kind, fmt)}/run={now}-{uuid.uuid4().hex[:8]}"

    def commit(self, run: str, dates: list[str], inputs: str | dict[str, str] | None = None, schema: T.StructType | None = None) -> None:
        """Make ``run`` the current version of ``dates``, also of those it has no rows for.

        ``inputs`` tells what all dates, or each of them, were built from.
        """
        folder, name = run.rsplit("/", 1)
        filled = [WHOLE] if dates == [WHOLE] else [n.removeprefix("snapshot_date=") for n in folder_names(self.spark, run) if n.startswith("snapshot_date=")]
        if not isinstance(inputs, dict):
            inputs = dict.fromkeys(dates, inputs)
        record = {"run": name, "dates": dates, "filled": filled, "inputs": inputs, "schema": schema and schema.json()}
        files, target = _located(self.spark, f"{folder}/_commits/{name}.json")
        _, draft = _located(self.spark, f"{folder}/_commits/.{name}")
        out = files.create(draft)
        out.write(bytearray(json.dumps(record).encode("utf-8")))
        out.close()
        if not files.rename(draft, target):
            raise OSError(f"could not commit {run}")

    def _records(self, kind: str, fmt: str) -> DataFrame | None:
        if not folder_names(self.spark, f"{self.path(kind, fmt)}/_commits"):
            return None
        return self.spark.read.schema(RECORD).json(f"{self.path(kind, fmt)}/_commits")

    def versions(self, kind: str, fmt: str = "parquet") -> dict[str, Version]:
        """The current version of every date that was ever written, by ``yyyy-MM-dd``."""
        records = self._records(kind, fmt)
        if records is None:
            return {}
        by_date = records.select(F.explode("dates").alias("date"), F.struct("run", "filled", "inputs", "schema").alias("v"))
        found = {}
        for date, v in by_date.groupBy("date").agg(F.max_by("v", "v.run")).orderBy("date").collect():
            folder = f"{self.path(kind, fmt)}/{v.run}"
            path = (folder if date == WHOLE else f"{folder}/snapshot_date={date}") if date in v.filled else None
            found[date] = Version(path, (v.inputs or {}).get(date), v.schema and T.StructType.fromJson(json.loads(v.schema)))
        return found

    def superseded(self, kind: str, fmt: str = "parquet") -> list[str]:
        """Folders of finished writes that no date's current version needs any more."""
        used = {(v.path or "").split("/snapshot_date=")[0] for v in self.versions(kind, fmt).values()}
        names = {name.removesuffix(".json") for name in folder_names(self.spark, f"{self.path(kind, fmt)}/_commits")}
        runs = [name for name in folder_names(self.spark, self.path(kind, fmt)) if name in names]
        return [path for name in runs if (path := f"{self.path(kind, fmt)}/{name}") not in used]

    def _save(self, df: DataFrame, target: str, fmt: str, partition_by: str | None = None) -> None:
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        if fmt == "csv":
            writer.options(**CSV_OPTIONS).csv(target)
        elif fmt == "json":
            writer.json(target)
        else:
            writer.parquet(target)

    def write(
        self,
        kind: str,
        df: DataFrame,
        snapshot_date: dt.date | dt.datetime,
        fmt: str = "parquet",
        sort_by: list[str] | None = None,
        single_file: bool = False,
        inputs: str | None = None,
    ) -> str:
        """Write ``df`` as the new version of one date and return its folder."""
        if single_file:
            # Only for outputs of bounded size (a shortlist, a month-by-month table).
            df = (df.orderBy(*sort_by) if sort_by else df).coalesce(1)
        elif sort_by:
            df = df.sortWithinPartitions(*sort_by)
        run, date = self.new_run(kind, fmt), date_text(snapshot_date)
        self._save(df, f"{run}/snapshot_date={date}", fmt)
        self.commit(run, [date], inputs, df.schema)
        return f"{run}/snapshot_date={date}"

    def write_dates(self, kind: str, df: DataFrame, date: Column, dates: list[dt.date | dt.datetime], inputs: str | dict[str, str] | None = None) -> None:
        """Write many dates in one job; those of ``dates`` without a row in ``df`` become empty."""
        run = self.new_run(kind)
        self._save(df.withColumn("snapshot_date", F.date_format(date, "yyyy-MM-dd")), run, "parquet", "snapshot_date")
        self.commit(run, [date_text(d) for d in dates], inputs, df.schema)

    def publish(self, kind: str, df: DataFrame, snapshot_date: dt.date | dt.datetime, fmt: str = "parquet", **options) -> DataFrame:
        """Write ``df`` under its date and return the job's own copy of the rows."""
        if fmt == "parquet":
            return self.spark.read.schema(df.schema).parquet(self.write(kind, df, snapshot_date, fmt, **options))
        copy = own_copy(df)
        self.write(kind, copy, snapshot_date, fmt, **options)
        return copy

    def replace_table(self, name: str, df: DataFrame, partition_by: str | None = None, inputs: str | None = None) -> DataFrame:
        """Write a table without dates as its new version and return the rows written."""
        run = self.new_run(name)
        self._save(df, run, "parquet", partition_by)
        self.commit(run, [WHOLE], inputs, df.schema)
        return self.spark.read.schema(df.schema).parquet(run)

    def read(self, kind: str, fmt: str = "parquet", dates: list[str] | None = None) -> DataFrame:
        """The current rows of ``dates`` (default: all), with their ``snapshot_date`` as text."""
        versions = {date: v for date, v in self.versions(kind, fmt).items() if dates is None or date in dates}
        if not versions:
            raise FileNotFoundError(f"nothing stored as {kind} ({fmt}) for {dates or 'any date'}")
        # Files may lack columns that later versions have, so the newest schema counts.
        schema = [v.schema for v in versions.values()][-1]
        paths = [v.path for v in versions.values() if v.path]
        if WHOLE in versions:
            return self.spark.read.schema(schema).parquet(*paths)
        schema = T.StructType([*schema.fields, T.StructField("snapshot_date", T.StringType())])
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path(kind, fmt))
        rows = reader.options(**CSV_OPTIONS).csv(paths) if fmt == "csv" else reader.json(paths) if fmt == "json" else reader.parquet(*paths)
        return rows.select(*schema.names)

    def read_date(self, kind: str, snapshot_date: dt.date | dt.datetime, fmt: str = "parquet") -> DataFrame:
        """One date's current rows."""
        return self.read(kind, fmt, [date_text(snapshot_date)]).drop("snapshot_date")

    def read_latest(self, kind: str) -> DataFrame:
        """Rows of the newest snapshot by its date, whatever the order of writing.

        CSV copies count only where the store has no Parquet snapshot at all.
        """
        for fmt in ("parquet", "csv"):
            if dates := self.versions(kind, fmt):
                return self.read(kind, fmt, [max(dates)]).drop("snapshot_date")
        raise FileNotFoundError(f"no {kind} snapshot is stored")
