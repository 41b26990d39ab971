"""Raw CSV export files, in a folder or landed line by line (``file_name``, ``line_no``, ``line``).

Every file carries its own header, so column positions differ per file. The
header lines (one per file) are resolved to target positions by a small
Arrow-batched Python helper; the data lines, which hold nearly all the volume,
are split by Spark's own CSV parser (``from_csv``) and picked by position in
the JVM, after an equi-join with the resolved headers on ``file_name``.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import missing_to_null, strip_ws

# Attendance header aliases: target and the names that map onto it.
ATTENDANCE_TARGETS = ("member_id", "class_ts", "class_type")
ATTENDANCE_ALIASES = {
    "member_id": "member_id",
    "memberid": "member_id",
    "member": "member_id",
    "class_ts": "class_ts",
    "datetime": "class_ts",
    "checkin_time": "class_ts",
    "check_in_time": "class_ts",
    "class_type": "class_type",
}
ATTENDANCE_REQUIRED = ("member_id", "class_ts")

# Roster header aliases: targets in processing order, each with its aliases in
# priority order; then late fallbacks for the two plan dates.
ROSTER_ALIASES = (
    ("member_id", ("memberid", "id")),
    ("status", ("membership_status",)),
    ("plan", ("plan_name", "membership_type")),
    ("member_since", ("membersince", "first_checkin", "first_seen")),
    ("plan_cancel_date", ("cancel_date", "plan_end_date")),
    ("plan_end_date", ("membership_end_date", "end_date")),
    ("first_name", ("firstname", "first")),
    ("last_name", ("lastname", "last")),
)
ROSTER_FALLBACKS = (("plan_cancel_date", "plancanceldate"), ("plan_end_date", "planenddate"))
ROSTER_TARGETS = tuple(t for t, _ in ROSTER_ALIASES)

CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def normalize_header(name: str | None) -> str:
    """'-', space and '/' become '_', one left-to-right '__' -> '_' pass, strip, lower-case."""
    s = name or ""
    for ch in ("-", " ", "/"):
        s = s.replace(ch, "_")
    return s.replace("__", "_").strip().lower()


def resolve_attendance_header(names: list[str]) -> dict:
    """0-based positions of the three targets, and the reason a file is rejected."""
    found: dict[str, list[int]] = {}
    for i, raw in enumerate(names):
        target = ATTENDANCE_ALIASES.get(normalize_header(raw))
        if target:
            found.setdefault(target, []).append(i)
    problems = [f"missing {t}" for t in ATTENDANCE_REQUIRED if t not in found]
    problems += [f"colliding {t}" for t, idx in found.items() if len(idx) > 1]
    out = {t: (found[t][0] if t in found and len(found[t]) == 1 else None) for t in ATTENDANCE_TARGETS}
    out["problem"] = "; ".join(problems) or None
    return out


def resolve_roster_header(names: list[str]) -> dict:
    """0-based positions of the eight roster targets by ordered alias lists."""
    present: dict[str, int] = {}
    for i, raw in enumerate(names):
        present.setdefault(normalize_header(raw), i)
    chosen: dict[str, int] = {}
    for target, aliases in ROSTER_ALIASES:
        if target in present:
            chosen[target] = present.pop(target)
            continue
        for alias in aliases:
            if alias in present:
                chosen[target] = present.pop(alias)
                break
    for target, alias in ROSTER_FALLBACKS:
        if target not in chosen and alias in present:
            chosen[target] = present.pop(alias)
    out = {t: chosen.get(t) for t in ROSTER_TARGETS}
    out["problem"] = None if "member_id" in chosen else "missing member_id"
    return out


def _resolver_udf(resolve, targets: tuple[str, ...]):
    # Ship this module's resolvers by value, so executors need not have the
    # package installed to run the header helper.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = T.StructType([T.StructField(t, T.IntegerType()) for t in targets] + [T.StructField("problem", T.StringType())])

    @F.pandas_udf(schema)
    def resolve_headers(headers: pd.Series) -> pd.DataFrame:
        rows = [resolve(list(h) if h is not None else []) for h in headers]
        frame = pd.DataFrame(rows, columns=[*targets, "problem"])
        for t in targets:
            frame[t] = frame[t].astype("Int32")
        return frame

    return resolve_headers


def _fields(line: Column, width: int) -> Column:
    """The line's CSV fields as an array of ``width`` strings (missing ones null)."""
    schema = ", ".join(f"f{i} string" for i in range(width))
    parsed = F.from_csv(line, schema, CSV_OPTIONS)
    return F.array(*[parsed[f"f{i}"] for i in range(width)])


def conform(headers: DataFrame, data: DataFrame, resolve, targets: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Rows of the accepted files with the targets as verbatim text, and the
    rejected files with their reasons.

    Both tables have ``file_name``, ``line_no`` and ``line``; ``headers`` has one line
    per file, which ``data`` may repeat under the same number.
    """
    width = headers.select(F.max(F.size(F.split(F.coalesce(F.col("line"), F.lit("")), ",", -1)))).first()[0] or 1
    resolved = headers.select(
        "file_name", F.col("line_no").alias("header_no"), _resolver_udf(resolve, targets)(_fields(F.col("line"), width)).alias("h")
    ).select("file_name", "header_no", "h.*")
    rejected = resolved.filter(F.col("problem").isNotNull()).select("file_name", "problem")
    accepted = resolved.filter(F.col("problem").isNull()).drop("problem")
    filled = data.filter(strip_ws(F.coalesce(F.col("line"), F.lit(""))) != "")
    parts = filled.select("file_name", "line_no", _fields(F.col("line"), width).alias("fields")).join(accepted, "file_name")
    picked = [
        missing_to_null(F.when(F.col(t).isNotNull(), F.element_at("fields", F.col(t) + 1))).alias(t) for t in targets
    ]
    rows = parts.filter(F.col("line_no") != F.col("header_no"))
    return rows.select("file_name", F.col("line_no").cast("bigint"), *picked), rejected


def conform_exports(lines: DataFrame, prefix: str, resolve, targets: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """``conform`` for landed lines: line 1 of each file is its header."""
    files = lines.filter(F.col("file_name").startswith(prefix))
    return conform(files.filter(F.col("line_no") == 1), files, resolve, targets)


def folder_lines(spark: SparkSession, folder: str, names: str) -> tuple[DataFrame, DataFrame]:
    """Header lines and all lines of the text files in ``folder`` whose names match the pattern ``names``.

    ``line_no`` only tells lines apart and puts a file's header first: large files
    are read in blocks, side by side.
    """
    lines = spark.read.option("pathGlobFilter", names).text(folder).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
    first = lines.filter("block = 0").groupBy("file_name").agg(F.min(F.struct("line_no", "line")).alias("first"))
    return first.select("file_name", "first.*"), lines.drop("block")


def conform_folder(
    spark: SparkSession, folder: str, attendance_names: str = "attendance_*", roster_names: str = "members_*"
) -> tuple[tuple[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]:
    """``conform`` for a folder of CSV files: the attendance files' result and the roster files'."""
    return (
        conform(*folder_lines(spark, folder, attendance_names), resolve_attendance_header, ATTENDANCE_TARGETS),
        conform(*folder_lines(spark, folder, roster_names), resolve_roster_header, ROSTER_TARGETS),
    )


def conform_attendance_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    return conform_exports(lines, "attendance_", resolve_attendance_header, ATTENDANCE_TARGETS)


def conform_roster_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    return conform_exports(lines, "members_", resolve_roster_header, ROSTER_TARGETS)
