"""Best-fit packing of whole documents into windows.

Only documents longer than a window are cut. How the pieces go together depends
on their lengths alone, and there are at most as many lengths as a window has
tokens. So Spark counts the pieces of every length, the plan is made for these
counts at once over the whole corpus, and each piece then finds its place by its
length and its number among the pieces of that length.

The plan first matches the pieces longer than a third of a window, of which two
at most share one: the longest left takes the longest that still fits beside it.
Shorter pieces then go, longest first, into the smallest gap that holds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .batches import cut_lineage
from .packing import token_pieces

WINDOW = 2048
END_ID = 0
# Pieces that one task numbers.
PIECES_PER_BUCKET = 200_000
# Piece numbers of one length stay below 2 to this power.
NUMBER_BITS = 48


class WindowPlan:
    """Places for counted lengths: runs of pieces of one length that go into neighbouring windows.

    A run is ``(length, first piece, first window, pieces per window, offset)``.
    """

    def __init__(self, counts: dict[int, int], window: int):
        self.window = window
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.n_windows = 0
        # By the size of the gap at their end: runs of windows as (first, number).
        self.gaps: list[list[tuple[int, int]]] = [[] for _ in range(window + 1)]
        self.placed = dict.fromkeys(counts, 0)
        left = dict(counts)
        self._match_long(left)
        for length in sorted((k for k in left if 3 * k <= window), reverse=True):
            self._fill_gaps(length, left[length])

    def _put(self, length: int, first: int, windows: int, each: int, offset: int) -> None:
        self.runs.append((length, self.placed[length], first, each, offset))
        self.placed[length] += windows * each
        self.gaps[self.window - offset - each * length].append((first, windows))

    def _open(self, windows: int) -> int:
        first = self.n_windows
        self.n_windows += windows
        return first

    def _match_long(self, left: dict[int, int]) -> None:
        long = sorted((k for k in left if 3 * k > self.window), reverse=True)
        for i, length in enumerate(long):
            for other in long[i:]:
                if not left[length]:
                    break
                if length + other > self.window:
                    continue
                pairs = left[length] // 2 if other == length else min(left[length], left[other])
                if not pairs:
                    continue
                first = self._open(pairs)
                if other == length:
                    self._put(length, first, pairs, 2, 0)
                else:
                    self._put(length, first, pairs, 1, 0)
                    self.gaps[self.window - length].pop()
                    self._put(other, first, pairs, 1, length)
                    left[other] -= pairs
                left[length] -= pairs * (1 + (other == length))
            if left[length]:
                self._put(length, self._open(left[length]), left[length], 1, 0)
                left[length] = 0

    def _fill_gaps(self, length: int, left: int) -> None:
        gap = length
        while left:
            while gap < self.window and not self.gaps[gap]:
                gap += 1
            if not self.gaps[gap]:
                new = -(-left // (self.window // length))
                self.gaps[self.window].append((self._open(new), new))
            first, windows = self.gaps[gap].pop()
            # The gap that a piece leaves is the smallest one again, as long as it holds another.
            each = min(gap // length, left)
            full = min(windows, left // each)
            if full < windows:
                self.gaps[gap].append((first + full, windows - full))
            self._put(length, first, full, each, self.window - gap)
            left -= full * each


def numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``number``, from 0 among those of equal length; no task holds all pieces of a length."""
    buckets = -(-pieces.count() // PIECES_PER_BUCKET) or 1
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64(*pieces.columns), F.lit(buckets)))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    sizes = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # Pieces equal in all columns may change places when a task is repeated.
    own = Window.partitionBy("length", "bucket").orderBy(*pieces.columns)
    number = (F.col("before") + F.row_number().over(own) - 1).alias("number")
    return dealt.join(sizes, ["length", "bucket"]).select(*pieces.columns, number)


def pack_best_fit(
    docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where each document lies in as few windows of ``window`` tokens as best fit finds.

    One row per piece: the id, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length``, ``ids_crc32`` (of its little-endian 32-bit ids),
    ``sequence_id`` and ``offset`` (its place there). Every document ends with
    ``end_id``, so null and empty texts give one piece of one id; an empty table
    gives no rows. Repeated rows are packed as often as they occur; other columns
    are not read.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer_file, window, end_id, id_col, text_col).drop("doc_tokens"))
    # One row per length, so ``window`` at most.
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = np.array(sorted(WindowPlan(counts, window).runs), np.int64).reshape(-1, 5)
    runs_of_all = docs.sparkSession.sparkContext.broadcast(((runs[:, 0] << NUMBER_BITS) + runs[:, 1], runs))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, runs = runs_of_all.value
        for batch in batches:
            length, number = (batch.column(name).to_numpy() for name in ("length", "number"))
            own = runs[np.searchsorted(keys, (length << NUMBER_BITS) + number, side="right") - 1]
            windows, within = np.divmod(number - own[:, 1], own[:, 3])
            piece = (batch.column("start").to_numpy() // window).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(piece), *batch.columns[1:4], pa.array(own[:, 2] + windows), pa.array(own[:, 4] + within * length)],
                names=[id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered(pieces).mapInArrow(place, schema)
