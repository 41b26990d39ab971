"""Best-fit packing: every token in one place, and no more windows than first fit needs."""

from __future__ import annotations

import collections
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_rows import data_dir
from stayline.llm import best_fit_packing
from stayline.llm.batches import tokenizer_file


def first_fit(lengths, window):
    """Windows that first fit uses for falling lengths, one piece after the other."""
    windows = []
    for length in sorted(lengths, reverse=True):
        at = next((i for i, held in enumerate(windows) if held + length <= window), None)
        if at is None:
            windows.append(length)
        else:
            windows[at] += length
    return len(windows)


def check_windows(places, window):
    """``places``: (window, offset, length) of every piece; returns the number of windows."""
    held = collections.defaultdict(list)
    for own, offset, length in places:
        held[own].append((offset, length))
    for spans in held.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= window
    return len(held)


@pytest.mark.parametrize("window", [10, 100, 2048])
def test_plan_needs_no_more_windows_than_first_fit(window):
    rng = random.Random(window)
    for power in (1, 3) * 150:
        lengths = [max(1, int(window * rng.random() ** power)) for _ in range(rng.randint(0, 60))]
        counts = collections.Counter(lengths)
        places = []
        plan = best_fit_packing.WindowPlan(counts, window)
        for length, first, start, each, offset in plan.runs:
            following = min([r[1] for r in plan.runs if r[0] == length and r[1] > first], default=counts[length])
            for i in range(following - first):
                places.append((start + i // each, offset + i % each * length, length))
        assert sorted(p[2] for p in places) == sorted(lengths)
        assert check_windows(places, window) == plan.n_windows <= first_fit(lengths, window)


@pytest.mark.parametrize("bucket", [best_fit_packing.PIECES_PER_BUCKET, 3])
def test_every_token_has_one_place(spark, odd_docs, monkeypatch, bucket):
    monkeypatch.setattr(best_fit_packing, "PIECES_PER_BUCKET", bucket)
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    table = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet"))
    docs = odd_docs.select("doc_id", "text").union(table.selectExpr("doc_id + 1000", "text"))
    texts = docs.collect()
    pieces = best_fit_packing.pack_best_fit(docs, tokenizer_file("word_bpe_49k.json")).collect()
    want = collections.Counter()
    for doc, text in texts:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for start in range(0, len(ids), 2048):
            own = ids[start : start + 2048]
            want[doc, start // 2048, start, len(own), zlib.crc32(own.tobytes())] += 1
    assert collections.Counter(tuple(p[:5]) for p in pieces) == want
    assert check_windows([(p.sequence_id, p.offset, p.length) for p in pieces], 2048) <= first_fit([p.length for p in pieces], 2048)
    assert best_fit_packing.pack_best_fit(docs.filter("doc_id < 0"), tokenizer_file("word_bpe_49k.json")).count() == 0
