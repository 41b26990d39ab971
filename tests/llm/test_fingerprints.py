"""Fingerprints: unchanged by where a text starts, in every script, and as a plain version computes them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stayline.llm import fingerprints

# Made-up texts: words in capitals, digits without and with blanks, scripts without blanks, and one endless word.
PICK = random.Random(5)
TEXTS = {
    "capitals": " ".join("".join(PICK.choices("ABCDEFGHIKLMNOPRSTUVW", k=PICK.randint(2, 9))) for _ in range(800)),
    "digits": "".join(PICK.choices("0123456789", k=4000)),
    "numbers": " ".join(str(PICK.randint(10, 99999)) for _ in range(800)),
    "kana": "".join(chr(PICK.randint(0x3041, 0x3096)) for _ in range(2000)),
    "han": "".join(chr(PICK.randint(0x4E00, 0x9F00)) for _ in range(2000)),
    "cyrillic": " ".join("".join(chr(PICK.randint(0x430, 0x44F)) for _ in range(6)) for _ in range(800)),
    "endless": "".join(PICK.choices("abcdefghij", k=4000)),
}


def likenesses(spark, pairs):
    rows = spark.createDataFrame(pairs, "name string, a string, b string")
    signed = rows.select("name", fingerprints.signature(F.col("a")).alias("a"), fingerprints.signature(F.col("b")).alias("b"))
    return {r.name: r.near for r in signed.select("name", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()}


def test_one_character_at_the_start_changes_little(spark):
    found = likenesses(spark, [(name, text, text[5] + text) for name, text in TEXTS.items()])
    assert min(found.values()) >= 0.8, found


def test_likeness_falls_with_the_edited_share(spark):
    text = TEXTS["capitals"].split(" ")
    edited = {share: " ".join([*text[: len(text) * (100 - share) // 100], *(w[::-1] + "X" for w in text[len(text) * (100 - share) // 100 :])]) for share in (0, 10, 50, 100)}
    swapped = " ".join([*text[400:], *text[:400]])
    found = likenesses(spark, [*((str(share), " ".join(text), other) for share, other in edited.items()), ("swapped", " ".join(text), swapped)])
    assert found["0"] == 1 > found["10"] > found["50"] > found["100"] == 0
    # The same k-mers in another order: about half of the pairs are turned round.
    assert 0.2 < found["swapped"] < 0.8


def test_values_choose_among_all_kmers(spark):
    texts = ["a b c d e f g", "x y " * 50, "one", "", " \n", "a a a a a a b", TEXTS["capitals"]]
    kmer = F.transform(F.col("words"), lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in range(1, fingerprints.KMER))))
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("words", F.regexp_extract_all("text", F.lit(fingerprints.WORD), F.lit(0)))
    again = lambda x, n: spark.range(1).select(F.xxhash64(F.lit(x), F.lit(n))).first()[0]
    for r in rows.select("id", kmer.alias("kmers"), fingerprints.signature(F.col("text")).alias("signature")).filter("id <> 1").collect():
        seen, kmers = {}, []
        for place, x in enumerate(r.kmers):
            x >>= fingerprints.PLACE_BITS
            n = seen[x] = seen.get(x, -1) + 1
            kmers.append((again(x, n) >> fingerprints.PLACE_BITS if n else x, place))
        values = []
        for start in fingerprints.STARTS:
            order = sorted(kmers, key=lambda k: (((k[0] << fingerprints.PLACE_BITS | k[1]) - start) % 2**64))
            chosen = (order * 2)[: fingerprints.ORDERED] if order else []
            values.append([x for x, _ in sorted(chosen, key=lambda k: k[1])])
        hashed = spark.createDataFrame([(values,)], "v array<array<bigint>>").select(F.transform("v", lambda x: F.hash(x))).first()[0]
        assert hashed == r.signature or not order, r.id
    assert len(rows.select(fingerprints.signature(F.col("text"))).filter("id in (3, 4)").distinct().collect()) == 1


@pytest.mark.parametrize("run_rows", [2_000, 3])
def test_every_row_meets_the_next_one(spark, monkeypatch, run_rows):
    monkeypatch.setattr(fingerprints, "RUN_ROWS", run_rows)
    ids = [i * i for i in range(40)]
    rows = fingerprints.with_next(spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string"), ["text"]).collect()
    assert {r.doc_id: r.next.text for r in rows} == {i: f"t{j}" for i, j in zip(ids, [*ids[1:], 0])}
