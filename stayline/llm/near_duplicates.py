"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Documents with equal shingle sets form one class. A class is posted under
coordinate-value pairs of its signature: a pair of classes that agrees in a least
number of the ``COORDINATES`` must share one of the rarest few values of each, so
only this prefix is posted. Classes that posting lists connect form a
family. Within a family, collisions are counted in blocks of bounded size, pairs
that are already connected are skipped, and pairs that collide in enough
coordinates are confirmed on their full shingle sets. A block returns at most one
link per class, so a large group of near copies is never expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import cut_lineage, steps, text_buffer
from .components import connected_components
from .word_arrays import mix, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
COORDINATES = 64
# Share of the pairs just at the asked similarity that may agree in too few coordinates to be compared.
MISSED = 5e-6
FACTORS = np.random.default_rng(3).integers(0, 1 << 63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)
# The lowest bits of a signature value name its coordinate.
COORDINATE_BITS = np.uint64(COORDINATES - 1)
# A family is compared in blocks of about so many classes and shingles at most.
BLOCK_CLASSES = 512
BLOCK_SHINGLES = 1 << 20


def least_matches(similarity: float, coordinates: int = COORDINATES) -> int:
    """In how many coordinates two sets of this similarity agree, but for a share of ``MISSED``."""
    missed, matches = 0.0, 0
    while matches < coordinates:
        missed += comb(coordinates, matches) * similarity**matches * (1 - similarity) ** (coordinates - matches)
        if missed > MISSED:
            break
        matches += 1
    return max(matches, 1)


def _distinct(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, and each text's offsets."""
    values, offsets = shingle_hashes(*word_hashes(*text_buffer(column)), SHINGLE_WORDS)
    sets = [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.r_[0, np.cumsum([len(s) for s in sets])].astype(np.int64)


def signatures_of(values: np.ndarray, starts: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """The least value of every coordinate's hash over each set, with the coordinate's number in the lowest bits."""
    signatures = np.zeros((len(starts), coordinates), np.uint64)
    if len(starts):
        for i, factor in enumerate(FACTORS[:coordinates]):
            signatures[:, i] = np.minimum.reduceat(values * factor, starts) & ~COORDINATE_BITS | np.uint64(i)
    return signatures.view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """Set size, a 128-bit key of the shingle set and the MinHash signature of every text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in steps(batch.column(1)):
                values, offsets = _distinct(batch.column(1).slice(start, end - start))
                sizes = np.diff(offsets)
                full = np.flatnonzero(sizes)
                keys = np.zeros((2, len(sizes)), np.uint64)
                if len(full):
                    keys[0, full] = np.add.reduceat(values, offsets[:-1][full])
                    keys[1, full] = np.add.reduceat(mix(values + np.uint64(1)), offsets[:-1][full])
                ends = np.r_[0, np.cumsum(np.where(sizes > 0, COORDINATES, 0))].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, end - start),
                        pa.array(sizes, pa.int64()),
                        pa.array(keys[0].view(np.int64)),
                        pa.array(keys[1].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(signatures_of(values, offsets[:-1][full]).ravel())),
                    ],
                    names=["doc_id", "n_shingles", "key_a", "key_b", "signature"],
                )

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, key_a long, key_b long, signature array<long>")


def prefix_postings(classes: DataFrame, matches: int) -> DataFrame:
    """Classes under the rarest of their signature values that others share.

    With s shared values, a class can agree with another in ``matches``
    coordinates only if both have one of its s - ``matches`` + 1 rarest.
    """
    values = classes.select("doc", F.explode("signature").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1")
    ranked = values.join(shared, "value").groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("values"))
    prefix = F.slice("values", 1, F.size("values") - matches + 1)
    return ranked.filter(F.size("values") >= matches).select("doc", F.explode(prefix).alias("p")).select("doc", "p.value")


def families(classes: DataFrame, matches: int) -> DataFrame:
    """Classes that posting lists connect: ``doc``, ``family``, its number of ``blocks`` and the class's ``block``."""
    postings = cut_lineage(prefix_postings(classes, matches))
    first = postings.groupBy("value").agg(F.min("doc").alias("first"))
    joined = connected_components(postings.join(first, "value").select(F.col("doc").alias("a"), F.col("first").alias("b")))
    members = joined.select(F.col("node").alias("doc"), F.col("component").alias("family")).join(classes.select("doc", "n_shingles"), "doc")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_CLASSES, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    members = members.join(members.groupBy("family").agg(blocks.alias("blocks")), "family")
    return members.select("doc", "family", "blocks", F.pmod(F.xxhash64("doc"), "blocks").cast("int").alias("block")).distinct()


def family_sets(docs: DataFrame) -> DataFrame:
    """The full shingle set of every text, beside its place in a family."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in steps(batch.column(1)):
                rows = batch.slice(start, end - start)
                values, offsets = _distinct(rows.column(1))
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([rows.column(0), *rows.columns[2:], lists], names=["doc", "family", "blocks", "block", "shingles"])

    return docs.select("doc_id", "text", "family", "blocks", "block").mapInArrow(sets, "doc long, family long, blocks int, block int, shingles array<long>")


def block_links(docs: np.ndarray, blocks: np.ndarray, values: np.ndarray, offsets: np.ndarray, percent: int, matches: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of one block, or of two blocks with each other.

    Each set counts its collisions with all later ones at once; only those that
    collide often enough and aren't connected with it yet are compared in full.
    """
    sizes, signatures = np.diff(offsets), signatures_of(values, offsets[:-1])
    names = np.unique(values, return_inverse=True)[1]
    marked = np.zeros(len(values), bool)
    component, links = np.arange(len(docs)), []
    across = blocks.min() != blocks.max()
    for i in range(len(docs) - 1):
        later = slice(i + 1, None)
        open_ = component[later] != component[i]
        open_ &= 100 * np.minimum(sizes[i], sizes[later]) >= percent * np.maximum(sizes[i], sizes[later])
        if across:
            open_ &= blocks[later] != blocks[i]
        others = np.flatnonzero(open_) + i + 1
        others = others[(signatures[others] == signatures[i]).sum(axis=1) >= matches]
        if not len(others):
            continue
        own = names[offsets[i] : offsets[i + 1]]
        marked[own] = True
        starts = np.r_[0, np.cumsum(sizes[others])[:-1]]
        both = np.add.reduceat(marked[np.concatenate([names[offsets[k] : offsets[k + 1]] for k in others])].astype(np.int64), starts)
        marked[own] = False
        for k in others[100 * both >= percent * (sizes[i] + sizes[others] - both)]:
            if component[k] != component[i]:
                component[component == component[k]] = component[i]
                links.append((int(docs[i]), int(docs[k])))
    return links


def confirmed_links(docs: DataFrame, members: DataFrame, percent: int, matches: int) -> DataFrame:
    """Links between similar classes, enough to connect each group; every pair of a family's blocks is one task's work."""

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        sets = rows["shingles"].combine_chunks()
        sets = pa.concat_arrays(sets.chunks) if isinstance(sets, pa.ChunkedArray) else sets
        offsets = np.r_[0, np.cumsum(sets.value_lengths().to_numpy())].astype(np.int64)
        values = sets.flatten().to_numpy().view(np.uint64)
        links = block_links(rows["doc"].to_numpy(), rows["block"].to_numpy(), values, offsets, percent, matches)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    sets = family_sets(docs.join(members.withColumnRenamed("doc", "doc_id"), "doc_id")).filter("size(shingles) > 0")
    met = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    return met.select("doc", "block", "shingles", "family", "low", "high").groupBy("family", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The near-duplicate group of every document.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more; texts with fewer words have one
    shingle. One row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept`` (the document is that
    smallest one). Null, empty and blank texts are linked with nothing and kept;
    rows with a null id are left as they are; rows that repeat an id share its
    group. Only ``doc_id`` and ``text`` are read.
    """
    matches = least_matches(percent / 100)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = cut_lineage(sketches(docs))
    with_words = rows.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = cut_lineage(
        with_words.groupBy("key_a", "key_b").agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first"))
        .select("key_a", "key_b", F.col("first.doc_id").alias("doc"), "first.n_shingles", "first.signature")
    )
    labels = connected_components(cut_lineage(confirmed_links(docs, cut_lineage(families(classes, matches)), percent, matches)))
    groups = classes.select("key_a", "key_b", "doc").join(labels.withColumnRenamed("node", "doc"), "doc", "left")
    groups = groups.select("key_a", "key_b", F.coalesce("component", "doc").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component"))
    return (
        rows.select("doc_id", "n_shingles", "key_a", "key_b").join(groups, ["key_a", "key_b"], "left")
        .select("doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def keep_one_per_group(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps at this similarity, with all their columns."""
    dropped = near_duplicates(docs, percent).filter("NOT kept").select(F.col("doc_id").alias("__dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col("__dropped"), "left_anti")
