"""Spelling variants against a brute-force version, with whole words and with small groups."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from stayline.llm import spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(rows):
    counts = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc is None else doc}:{run}".encode())
            if h % 97 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    forms, near = {}, {}
    for w, n in counts.items():
        near[w] = [v for v in counts if one_apart(w, v)]
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best is not None and counts[best] >= 2 * n else None
    out = {}
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, n, len(near[w]), counts[forms[w]] if forms[w] else None)
    return out


def made_up_rows():
    """Made-up words: a few stems with many misspellings, long runs of one letter and accents."""
    rng = random.Random(3)
    stems = ["garden", "gardens", "aaaaaa", "Éclairé", "abcabcabc", "x" * 300, "naïvetés"]
    rows = [(0, None), (1, ""), (None, "garden garden gardn"), (2, "garden" * 400), (2, "garden" * 400), (3, "garden" * 400)]
    for doc in range(4, 900):
        words = []
        for _ in range(rng.randint(1, 30)):
            word = rng.choice(stems[: rng.randint(1, len(stems))])
            for _ in range(rng.choice((0, 0, 1, 1, 2))):
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(("", "a", "b", "é", word[at] * 2)) + word[at + rng.randint(0, 1) :]
            words.append(word)
        rows.append((doc, rng.choice((" ", ", ", "1", "\n")).join(words)))
    return rows


@pytest.mark.parametrize("most", [spelling_variants.GROUP_LETTERS, 400])
def test_variants_match_brute_force(spark, most):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], "doc_id long, text string, word string, n int")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants.group_variants(docs, most=most).collect()}
    assert got == expected(rows)
    assert len(got) > 100 and any(form and root != form for form, root, *_ in got.values())


def test_odd_rows_and_empty_tables(odd_docs):
    got = {r.word: r for r in spelling_variants.group_variants(odd_docs).collect()}
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert {w: (r.form, r.root, r.n, r.n_near, r.form_n) for w, r in got.items()} == expected(rows)
    assert spelling_variants.group_variants(odd_docs.filter("doc_id > 99")).count() == 0
