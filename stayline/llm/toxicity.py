"""Toxicity scores by logistic regression over hashed words, word pairs and skip-grams.

The weights are learned by FTRL-proximal: every coordinate has its own learning
rate, and the L1 penalty leaves most weights at zero, so the model stays small
enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import bounded_sample, held_out, in_fold, steps, text_buffer
from .word_arrays import MARKS, PLACES, mix, word_hashes

SLOTS = 1 << 20
# Letters by which inflected forms of a word are recognized.
STEM_LETTERS = (5, 6, 7, 8)
TRAINING_DOCUMENTS = 8_000
EPOCHS = 4
# Slots in fewer documents of the sample are not learned: they would only recall single texts.
LEAST_DOCUMENTS = 5
ALPHA, BETA, L1, L2 = 2.0, 1.0, 3.0, 0.0


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of every text's words, stems, word pairs and pairs around one word, with the text of each."""
    data, offsets = text_buffer(column)
    words, ends = word_hashes(data, offsets, MARKS)
    stems = [word_hashes(data, offsets, MARKS, letters)[0] + PLACES[1] for letters in STEM_LETTERS]
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    kinds, texts = [words, *stems], [text] * (1 + len(stems))
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        kinds.append((words[:-gap] * PLACES[2] + words[gap:] * PLACES[2 + gap])[same])
        texts.append(text[gap:][same])
    slots = (mix(np.concatenate(kinds)) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    return slots, np.concatenate(texts)


class Ftrl:
    """FTRL-proximal over binary features; slot 0 is the intercept."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros(SLOTS), np.zeros(SLOTS)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)

    def learn(self, slots: np.ndarray, label: int) -> None:
        weights, n = self.weights(slots), self.n[slots]
        gradient = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        self.n[slots] = n + gradient**2
        self.z[slots] += gradient - (np.sqrt(self.n[slots]) - np.sqrt(n)) / ALPHA * weights


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights by slot, learned from at most ``limit`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (null: not used). The bounded sample
    is learned in one task, in the order of hashed ids; only weights that are
    not zero come back. Without labels all weights are zero.
    """
    chosen = bounded_sample(labels.filter("toxic IS NOT NULL").select(F.col("doc_id").alias("id"), "toxic"), limit, "id")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in steps(batch.column(2)):
                part = batch.slice(start, end - start)
                found, text = features(part.column(2))
                order = np.argsort(text, kind="stable")
                borders = np.searchsorted(text[order], np.arange(1, len(part)))
                own = [np.unique(slots).astype(np.int32) for slots in np.split(found[order], borders)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(own, pa.list_(pa.int32()))], names=["id", "toxic", "slots"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # All slots lie in one array: much smaller than an array for each document.
        parts = [(b.column(0).to_pylist(), b.column(1)) for b in batches]
        marks = [label for own, _ in parts for label in own]
        slots = np.concatenate([column.flatten().to_numpy() for _, column in parts] or [np.zeros(0, np.int32)])
        lengths = np.concatenate([np.diff(column.offsets.to_numpy()) for _, column in parts] or [np.zeros(0, np.int32)])
        del parts
        known = np.bincount(slots, minlength=SLOTS)[slots] >= LEAST_DOCUMENTS
        ends = np.r_[0, np.cumsum(known)][np.r_[0, np.cumsum(lengths)]]
        slots = slots[known]
        model = Ftrl()
        for _ in range(EPOCHS):
            for start, end, label in zip(ends[:-1], ends[1:], marks):
                model.learn(np.r_[0, slots[start:end]], label)
        weights = model.weights()
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], names=["slot", "weight"])

    rows = sample.select("id", F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(slots, "id long, toxic int, slots array<int>")
    rows = rows.repartition(1).sortWithinPartitions(F.xxhash64("id"), "id").select("toxic", "slots")
    weights = np.zeros(SLOTS, np.float32)
    for slot, weight in rows.mapInArrow(learn, "slot long, weight double").collect():
        weights[slot] = weight
    return weights


def text_scores(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability that each text is toxic."""
    scores = np.full(len(column), float(weights[0]))
    for start, end in steps(column):
        slots, text = features(column.slice(start, end - start))
        telling = weights[slots] != 0
        each = np.unique(text[telling] * SLOTS + slots[telling])
        scores[start:end] += np.bincount(each // SLOTS, weights[each % SLOTS], end - start)
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every whole text.

    One row per input row: ``doc_id``, ``held_out`` (crc32 of the id modulo
    ``folds`` is ``fold``; such labels are not learned), ``score`` from 0 to 1 and
    ``predicted`` (1 from ``threshold`` on). Null and empty texts get the score of
    a text without words; repeated rows score alike; other columns are not read.
    """
    weights = docs.sparkSession.sparkContext.broadcast(train(docs, labels.filter(~held_out(F.col("doc_id"), folds, fold))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = text_scores(batch.column(1), weights.value)
            columns = [batch.column(0), pa.array(in_fold(batch.column(0), folds, fold)), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, labelled: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns.

    The model learns from the texts of ``labelled``.
    """
    weights = docs.sparkSession.sparkContext.broadcast(train(labelled, labels))
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(text_scores(batch.column(text), weights.value) < threshold))

    return docs.mapInArrow(keep, docs.schema)
