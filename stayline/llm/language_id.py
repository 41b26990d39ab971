"""Language of texts by hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound
into one vector: the product of their letter vectors, each rotated by its place.
A document is the sum of its three-letter vectors, a language the sum of its
documents; a document belongs to the language with the highest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import bounded_sample, held_out, in_fold, steps, texts_of

DIMENSIONS = 1024
LETTERS = 3
TRAINING_DOCUMENTS = 8_000
UNKNOWN = "und"
STEP_BYTES = 1 << 20
# So many texts are counted and so many different letter groups bound at once; this bounds the memory of any text.
BLOCK_TEXTS = 512
BLOCK_GRAMS = 4096


def letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS).astype(np.int8) * 2 - 1


def bound_letters(grams: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Vector of every group of letters; a group is a number whose digits are places in ``letters``."""
    bound = np.ones((len(grams), DIMENSIONS), np.int8)
    for i in range(LETTERS):
        bound *= np.roll(letters[grams // len(letters) ** (LETTERS - 1 - i) % len(letters)], LETTERS - 1 - i, axis=1)
    return bound.astype(np.float32)


def document_vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Unit vector of every text, and whether it has a letter; words are set off by one blank."""
    if len(texts) > BLOCK_TEXTS:
        parts = [document_vectors(texts[i : i + BLOCK_TEXTS]) for i in range(0, len(texts), BLOCK_TEXTS)]
        return np.concatenate([vectors for vectors, _ in parts]), np.concatenate([letters for _, letters in parts])
    lowered = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(x) for x in lowered])
    alphabet, code = np.unique(codes, return_inverse=True) if len(codes) else (codes, codes)
    is_letter = np.array([chr(c).isalpha() for c in alphabet.tolist()], bool)
    symbols = np.where(is_letter, np.cumsum(is_letter), 0)[code]
    keep = (symbols > 0) | np.r_[True, symbols[:-1] > 0] | np.r_[True, text[1:] != text[:-1]]
    symbols, text = symbols[keep], text[keep]
    has_letter = np.bincount(text[symbols > 0], minlength=len(texts)) > 0
    size = int(is_letter.sum()) + 1
    letters = np.stack([letter_vector(c) for c in [32, *alphabet[is_letter].tolist()]])
    same = text[LETTERS - 1 :] == text[: 1 - LETTERS]
    grams = sum(symbols[i : len(symbols) - LETTERS + 1 + i].astype(np.int64) * size ** (LETTERS - 1 - i) for i in range(LETTERS))[same]
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], text[LETTERS - 1 :][same][order]
    distinct, starts = np.unique(grams, return_index=True)
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    for first in range(0, len(distinct), BLOCK_GRAMS):
        block = distinct[first : first + BLOCK_GRAMS]
        own = slice(starts[first], starts[first + BLOCK_GRAMS] if first + BLOCK_GRAMS < len(distinct) else None)
        counts = np.bincount(owner[own] * len(block) + np.searchsorted(block, grams[own]), minlength=len(texts) * len(block))
        vectors += counts.reshape(len(texts), -1).astype(np.float32) @ bound_letters(block, letters)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9), has_letter


def language_prototypes(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """Unit vector of every language, from at most ``limit`` documents with a language.

    Each batch bundles its documents by language before anything is sent.
    """
    known = docs.filter("lang IS NOT NULL").select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    sample = docs.select("doc_id", "text").join(F.broadcast(bounded_sample(known, limit, "id")), F.col("doc_id") == F.col("id"))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for start, end in steps(batch.column(1), STEP_BYTES):
                vectors, _ = document_vectors(texts_of(batch.column(1).slice(start, end - start)))
                for label, vector in zip(batch.column(0).slice(start, end - start).to_pylist(), vectors):
                    sums[label] = sums.get(label, 0) + vector
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], names=["label", "bundle"])

    total: dict[str, np.ndarray] = {}
    for label, vector in sorted(sample.select("label", "text").mapInArrow(bundle, "label string, bundle binary").collect()):
        total[label] = total.get(label, 0) + np.frombuffer(vector, np.float32)
    return {label: vector / max(np.linalg.norm(vector), 1e-9) for label, vector in total.items()}


def identify_languages(docs: DataFrame, folds: int = 4, fold: int = 2) -> DataFrame:
    """Language of every whole text.

    One row per input row: ``doc_id``, ``held_out`` (crc32 of the id modulo
    ``folds`` is ``fold``; such documents are not learned), ``lang_pred`` and
    ``score`` (cosine with that language, at least 0). Texts that are null or have
    no letter are ``und`` with score 0, and so is every text where no document
    names a language. Repeated rows get the same language.
    """
    prototypes = language_prototypes(docs.filter(~held_out(F.col("doc_id"), folds, fold)))
    shared = docs.sparkSession.sparkContext.broadcast(prototypes)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*shared.value, UNKNOWN]
        profiles = np.stack([*shared.value.values(), np.zeros(DIMENSIONS, np.float32)], axis=1)
        for batch in batches:
            for start, end in steps(batch.column(1), STEP_BYTES):
                vectors, has_letter = document_vectors(texts_of(batch.column(1).slice(start, end - start)))
                cosines = vectors @ profiles
                cosines[:, -1] = np.where(has_letter & (len(names) > 1), -2, 2)
                best = cosines.argmax(axis=1)
                scores = np.where(best == len(names) - 1, 0, np.clip(cosines.max(axis=1), 0, 1)).astype(np.float64)
                ids = batch.column(0).slice(start, end - start)
                columns = [ids, pa.array(in_fold(ids, folds, fold)), pa.array([names[i] for i in best], pa.string()), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, held_out boolean, lang_pred string, score double")
