"""Text quality by the votes of the most similar labelled documents.

A document's terms are the shapes of its words (runs of small letters, capitals,
digits and punctuation) and its word repetitions. Latent semantic analysis of a
bounded labelled sample turns term counts into short vectors. The labelled
vectors are sent to every task, which computes the exact cosine with each of
them in blocks and weights the nearest labels by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import bounded_sample, held_out, in_fold, steps, text_buffer
from .word_arrays import BLANKS, word_hashes

TERMS = 512
LATENT = 48
NEIGHBOURS = 25
TRAINING_DOCUMENTS = 6_000
BLOCK = 1024
# A word repeats if it occurred among so many words before it.
REPEAT_WITHIN = (1, 2, 32)

_shape = np.arange(256, dtype=np.uint8)
_shape[[byte for byte in range(256) if byte >= 128 or chr(byte).islower()]] = ord("a")
_shape[[byte for byte in range(128) if chr(byte).isupper()]] = ord("u")
_shape[[byte for byte in range(128) if chr(byte).isdigit()]] = ord("0")


def term_counts(column: pa.Array) -> np.ndarray:
    """Texts by terms: the square root of each term's share of the text's words."""
    data, offsets = text_buffer(column)
    words, ends = word_hashes(data, offsets)
    shapes = _shape[data]
    turns = np.r_[True, shapes[1:] != shapes[:-1]][: len(data)] | BLANKS[data]
    turns[offsets[:-1][offsets[:-1] < len(data)]] = True
    shape_words, _ = word_hashes(shapes[turns], np.r_[0, np.cumsum(turns)][offsets])
    n = len(ends) - 1
    text = np.repeat(np.arange(n), np.diff(ends))
    first_terms = len(REPEAT_WITHIN)
    cells = text * TERMS + first_terms + (shape_words % np.uint64(TERMS - first_terms)).astype(np.int64)
    counts = np.bincount(cells, minlength=n * TERMS).reshape(n, TERMS).astype(np.float32)
    order = np.lexsort((np.arange(len(words)), words, text))
    same = (words[order][1:] == words[order][:-1]) & (text[order][1:] == text[order][:-1])
    distance = np.diff(order)
    for term, within in enumerate(REPEAT_WITHIN):
        counts[:, term] = np.bincount(text[order][1:][same & (distance <= within)], minlength=n)
    return np.sqrt(counts / np.maximum(np.diff(ends), 1)[:, None]).astype(np.float32)


@dataclass
class Neighbours:
    """Term projection, unit vectors of the labelled documents, and their labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        latent = counts @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, weighted by cosine."""
        scores = np.full(len(counts), self.labels.mean() if len(self.labels) else 0.5)
        k = min(NEIGHBOURS, len(self.labels))
        for start in range(0, len(counts) if k else 0, BLOCK):
            cosines = self.project(counts[start : start + BLOCK]) @ self.vectors.T
            nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosines, nearest, 1), 0).astype(np.float64) ** 4
            total = weight.sum(axis=1)
            votes = (weight * self.labels[nearest]).sum(axis=1)
            block = scores[start : start + BLOCK]
            block[total > 0] = np.clip(votes[total > 0] / total[total > 0], 0, 1)
        return scores


def fit(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Neighbours:
    """Latent vectors of at most ``limit`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (null: not used). The sample's term
    counts (2 KB each) are the only rows that come to the driver.
    """
    chosen = bounded_sample(labels.filter("quality IS NOT NULL").select(F.col("doc_id").alias("id"), "quality"), limit, "id")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in steps(batch.column(2)):
                part = batch.slice(start, end - start)
                rows = [row.tobytes() for row in term_counts(part.column(2))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(rows, pa.binary())], names=["id", "quality", "counts"])

    found = sample.select("id", F.col("quality").cast("int").alias("quality"), "text").mapInArrow(count, "id long, quality int, counts binary")
    rows = sorted(found.collect())
    counts = np.frombuffer(b"".join(row.counts for row in rows), np.float32).reshape(-1, TERMS)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0)))[:, None] + 1
    weighted = counts * idf.T
    _, axes = np.linalg.eigh(weighted.T.astype(np.float64) @ weighted)
    model = Neighbours((idf * axes[:, -LATENT:]).astype(np.float32), np.zeros((0, LATENT), np.float32), np.array([row.quality for row in rows]))
    model.vectors = model.project(counts)
    return model


def text_scores(column: pa.Array, model: Neighbours) -> np.ndarray:
    scores = [model.score(term_counts(column.slice(start, end - start))) for start, end in steps(column)]
    return np.concatenate([*scores, np.zeros(0)])


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, threshold: float = 0.3) -> DataFrame:
    """Quality of every whole text.

    One row per input row: ``doc_id``, ``held_out`` (crc32 of the id modulo
    ``folds`` is ``fold``; such labels are not learned), ``score`` from 0 to 1 and
    ``predicted`` (1 from ``threshold`` on). Null and empty texts have no terms and
    get the share of label 1 in the sample; repeated rows score alike; other
    columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels.filter(~held_out(F.col("doc_id"), folds, fold))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = text_scores(batch.column(1), model.value)
            columns = [batch.column(0), pa.array(in_fold(batch.column(0), folds, fold)), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def drop_low_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more, with all their columns.

    The model learns from the texts of ``labelled``.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(labelled, labels))
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(text_scores(batch.column(text), model.value) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
