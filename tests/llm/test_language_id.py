"""Language profiles: bounded memory, and the same vectors as a plain version."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from stayline.llm import language_id

PICK = random.Random(3)
# Made-up texts: very many short ones, and a long one with 3,000 different letters.
MANY = ["".join(PICK.choices("abcdefghijklmnopqrstuvwxyzäöüß", k=90)) for _ in range(10_000)]
VARIED = ["".join(chr(0x4E00 + PICK.randrange(3_000)) for _ in range(350_000))]


@pytest.mark.parametrize("texts", [MANY, VARIED], ids=["many texts", "many letters"])
def test_memory_stays_bounded(texts):
    tracemalloc.start()
    vectors, has_letter = language_id.document_vectors(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert vectors.shape == (len(texts), language_id.DIMENSIONS) and has_letter.all()
    assert peak < 500e6


def test_vectors_bundle_bound_letters(monkeypatch):
    monkeypatch.setattr(language_id, "BLOCK_GRAMS", 3)
    monkeypatch.setattr(language_id, "BLOCK_TEXTS", 2)
    texts = ["Ab, abab", "", "12 -", "ça va", "x"]
    vectors, has_letter = language_id.document_vectors(texts)
    assert has_letter.tolist() == [True, False, False, True, True]
    for text, vector in zip(["ab abab", "", "", "ça va", "x"], vectors):
        padded, total = f" {text} ", np.zeros(language_id.DIMENSIONS)
        for i in range(len(padded) - 2 if text else 0):
            total += np.prod([np.roll(language_id.letter_vector(ord(c)), 2 - k) for k, c in enumerate(padded[i : i + 3])], axis=0)
        assert np.allclose(vector, total / max(np.linalg.norm(total), 1e-9), atol=1e-6)
