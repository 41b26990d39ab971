"""Small helpers shared by the corpus operators: reading, Arrow batches, checkpoints."""

from __future__ import annotations

import os
import tempfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of text that one numpy step works on; longer single texts form their own step.
STEP_BYTES = 1 << 20
# Bits of a map of hashed values.
MAP_BITS = 1 << 26
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file, by default in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def texts_of(column: pa.Array) -> list[str]:
    """The texts of an Arrow column; null counts as empty."""
    return ["" if x is None else x for x in column.to_pylist()]


def steps(column: pa.Array, most: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold at most ``most`` bytes each, or one row."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and held + size > most:
            yield start, i
            start, held = i, 0
        held += size
    if len(sizes) > start:
        yield start, len(sizes)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the n + 1 offsets of the texts."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def held_out(id_column: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold: crc32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds == fold, F.lit(False))


def in_fold(ids: pa.Array, folds: int, fold: int) -> list[bool]:
    """``held_out`` for ids that are already in a Python worker."""
    return [x is not None and zlib.crc32(str(x).encode()) % folds == fold for x in ids.to_pylist()]


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share: the one the session names in ``spark.checkpoint.dir``.

    Only a local session may do without one and gets a temporary folder.
    """
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not named and not context.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
    if not context.getCheckpointDir():
        context.setCheckpointDir(named or tempfile.mkdtemp())
    return (named or context.getCheckpointDir()).rstrip("/")


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made and run inside leave no shuffle files behind; otherwise these stay until the driver collects garbage."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` read back from a reliable checkpoint, so lost executors cost no recomputation and its shuffles can go."""
    shared_folder(df.sparkSession)
    with freed_shuffles(df.sparkSession):
        return df.select("*").checkpoint()


class HashMap:
    """A bitmap of hashed values: false hits happen, misses don't."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __contains__(self, place: int) -> bool:
        return bool(self.bits[place >> 3] >> (place & 7) & 1)

    def has(self, places: np.ndarray) -> np.ndarray:
        return (self.bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def hash_map(places: DataFrame) -> Broadcast:
    """The broadcast ``HashMap`` of a table's ``place`` column, numbers below ``MAP_BITS``; its size doesn't depend on their count."""
    at = F.col("place") + 1
    parts = places.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    with freed_shuffles(places.sparkSession):
        rows = parts.select("*").collect()
    for part, own in rows:
        bits[(part - 1) * len(own) : part * len(own)] = np.frombuffer(own, np.uint8)
    return places.sparkSession.sparkContext.broadcast(HashMap(bits))


def bounded_sample(rows: DataFrame, limit: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``limit`` rows, the first in the order of their ids' hashes: the same ones in every run."""
    return rows.orderBy(F.xxhash64(id_col), id_col).limit(limit)
