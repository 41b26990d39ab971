"""Collocations against a brute-force version, also where the trie bursts and spills all the time."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from stayline.llm import collocations


def expected(rows, least, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for phrase, c in f.items() if len(phrase) == 1)
        candidates = {phrase: c for phrase, c in f.items() if len(phrase) > 1 and c >= least}
        inside = Counter()
        for phrase, c in candidates.items():
            for i in range(len(phrase)):
                for j in range(i + 2, len(phrase) + 1):
                    if j - i < len(phrase):
                        inside[phrase[i:j]] = max(inside[phrase[i:j]], c)
        found = []
        for phrase, a in candidates.items():
            if 100 * inside[phrase] >= 100 * a:
                continue
            score, _, left, right = min((1000 * a * n // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def made_up_rows():
    """Made-up sentences with fixed phrases, rare words and every kind of border."""
    rng = random.Random(5)
    vocabulary = ["The", "cat", "of", "É", "été", "day", "a\xa0b", "x\x00y", "日本"]
    fixed = ["New York City hall", "as well as", "a cat a cat a cat"]
    rows = [(None, None), ("en", ""), ("en", " \t\n"), (None, "as well as, as well as")]
    for i in range(1500):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(vocabulary[: rng.randint(1, 9)]) if rng.random() < 0.9 else f"w{rng.randrange(3000)}" for _ in range(rng.randint(1, 30))]
        rows.append((rng.choice(("en", "en", "fr", None)), "".join(p + rng.choice((" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "!? ")) for p in parts)))
    return rows


@pytest.mark.parametrize("held,burst", [(collocations.HELD_PHRASES, collocations.BURST), (50, 5)])
def test_collocations_match_brute_force(spark, monkeypatch, held, burst):
    for name, value in (("HELD_PHRASES", held), ("HELD_WORDS", 10 * held), ("BURST", burst), ("RANKED_ROWS", burst)):
        monkeypatch.setattr(collocations, name, value)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n int, phrase string").repartition(3)
    got = sorted(tuple(r) for r in collocations.find_collocations(docs, least=30, top=40).collect())
    assert got == expected(rows, 30, 40)
    assert {r[0] for r in got} == {"en", "fr", "und"} and any(r[2].count(" ") > 2 for r in got)


def test_scores_are_exact_beyond_64_bits(spark):
    score = spark.sql(f"SELECT {collocations.SCORE} AS s FROM VALUES (123456789012345L, 98765432109876543L, 223456789012345L, 323456789012347L) t(a, n, l, r)")
    assert score.first().s == 1000 * 123456789012345 * 98765432109876543 // (223456789012345 * 323456789012347)


def test_odd_rows_and_empty_tables(odd_docs):
    rows = [(r.lang, r.text) for r in odd_docs.collect()]
    got = sorted(tuple(r) for r in collocations.find_collocations(odd_docs).collect())
    assert got == expected(rows, 100, 2000)
    assert collocations.find_collocations(odd_docs.filter("doc_id > 99")).count() == 0
