"""Each corpus operator on odd rows, and against its library, a brute-force version or held-out labels."""

from __future__ import annotations

import collections
import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from corpus_rows import data_dir
from stayline.llm import byte_bpe, fingerprints, language_id, line_dedup, near_duplicates, packing, quality_classifier, quality_rules, token_counts, toxicity
from stayline.llm.batches import cut_lineage, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet"))


OPERATORS = {
    "tokens": lambda d, y: token_counts.count_tokens(d, tokenizer_file("piece_bpe_32k.model")),
    "rules": lambda d, y: quality_rules.apply_quality_rules(d),
    "near": lambda d, y: near_duplicates.near_duplicates(d),
    "bpe": lambda d, y: byte_bpe.encode_texts(d, tokenizer_file("byte_bpe_50k.json")),
    "quality": quality_classifier.score_quality,
    "toxicity": toxicity.score_toxicity,
    "lines": lambda d, y: line_dedup.report_repeated_lines(d),
    "language": lambda d, y: language_id.identify_languages(d),
    "fingerprints": lambda d, y: fingerprints.fingerprint_edits(d),
    "not toxic": lambda d, y: toxicity.drop_toxic(d, d, y, threshold=2.0),
    "good": lambda d, y: quality_classifier.drop_low_quality(d, d, y, threshold=-1.0),
    "fewer lines": lambda d, y: line_dedup.drop_repeated_lines(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(odd_docs, labels, name):
    out = OPERATORS[name](odd_docs, labels)
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in out.select("doc_id").collect()) == [-1, 0, 1, 2, 3, 4, 4, *range(5, 12)]
    assert OPERATORS[name](odd_docs.filter("doc_id > 99"), labels.filter("doc_id > 99")).count() == 0


def test_token_counts_match_the_library(odd_docs, docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    rows = odd_docs.select("doc_id", "text").union(docs.select(F.col("doc_id") + 1000, "text")).distinct()
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(rows, tokenizer_file("piece_bpe_32k.model")).collect()}
    for r in rows.collect():
        assert got[r.doc_id] == (len((r.text or "").encode()), len(library.encode(r.text or ""))), r.doc_id


def test_byte_bpe_matches_the_library_and_round_trips(odd_docs, docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = odd_docs.select("doc_id", "text").union(docs.select(F.col("doc_id") + 1000, "text")).distinct()
    texts = {r.doc_id: r.text or "" for r in rows.collect()}
    for r in byte_bpe.encode_texts(rows, tokenizer_file("byte_bpe_50k.json")).collect():
        assert r.token_ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.decoded == texts[r.doc_id]


def test_packing_places_every_token_once(odd_docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    docs = odd_docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    lengths = {r.doc_id: len(library.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).collect()
    by_doc, by_window = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, p.length))
        by_window[p.sequence_id].append((p.offset, p.length))
    for spans, total in [*((sorted(v), lengths[k]) for k, v in by_doc.items()), *((sorted(v), None) for v in by_window.values())]:
        at = 0
        for start, length in spans:
            assert start == at
            at += length
        assert at == total or total is None and at <= packing.WINDOW
    assert by_doc.keys() == lengths.keys()
    assert packing.pack_documents(docs.filter("doc_id > 99"), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_near_duplicates_match_brute_force(docs):
    sets = {}
    for r in docs.collect():
        own = words(r.text)
        sets[r.doc_id] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    parent = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(parent[a], parent[b])
            changed |= parent[a] != low or parent[b] != low
            parent[a] = parent[b] = low
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), parent[i], parent[i] == i) for i in sets}
    assert near_duplicates.keep_one_per_group(docs).count() == sum(parent[i] == i for i in sets)


@pytest.mark.parametrize("block", [512, 7])
def test_a_chain_of_copies_is_one_group(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", block)
    texts = [" ".join(f"w{j if j >= 2 * i else f'{j}x'}" for j in range(200)) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {0}


def test_repeated_lines(odd_docs):
    found = {r.doc_id: r.repeats for r in line_dedup.report_repeated_lines(odd_docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).collect()}
    # The second copy, the later lines of one text, one changed word, and one word more.
    assert {k: v for k, v in found.items() if v} == {5: [0], 6: [1, 2], 7: [0], 11: [0]}


@pytest.mark.parametrize("block", [512, 2])
def test_long_lines_repeat_with_one_changed_word_in_20(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", block)

    def line(name, n, changed=(), taken=()):
        return " ".join(f"{name}{i}{'x' if i in changed else ''}" for i in range(n) if i not in taken)

    # Made-up words. Three edits are allowed in 60 words and two in 40, also where the other line has 38.
    texts = [line("a", 60), line("a", 60, (9, 30), (50,)), line("a", 60, (5, 20, 35, 55)), line("b", 40), line("b", 40, (), (3, 20)), line("c", 39), line("c", 39, (7, 30))]
    found = line_dedup.report_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id for r in found.collect() if r.repeats} == {1, 4}


def test_only_short_lines_may_repeat(spark):
    # Made-up lines: two words, a passage in a script without blanks, and two that are too short.
    text = "Read more\n" + "今日は庭で赤い球を見た" * 5 + "\nyes\nの球"
    found = line_dedup.report_repeated_lines(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string"))
    assert {r.doc_id: r.repeats for r in found.collect()} == {1: [], 2: [0, 1]}


def test_texts_with_the_same_id_lose_only_their_own_repeats(spark):
    # Made-up lines. Both texts of id 2 have a second line, but only one of them repeats the text of id 1.
    rows = [(1, "a line that comes again"), (2, "the first of two\na line that comes again"), (2, "the other one\na line of its own"), (3, "given twice"), (3, "given twice")]
    left = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in left.collect()) == sorted([rows[0], (2, "the first of two"), *rows[2:]])


def test_rules_count_repeated_words_and_lines(odd_docs):
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(odd_docs).collect()}
    assert (got[6].n_words, got[6].n_dup_lines, got[6].n_repeat_words, got[6].base_failed) == (63, 2, 63, True)
    assert (got[7].n_words, got[7].n_repeat_words, got[7].kept) == (21, 0, True)
    assert (got[0].n_words, got[0].kept, got[8].n_symbols) == (0, False, 4)


def test_fingerprints_follow_edits(docs):
    rows = fingerprints.fingerprint_edits(docs).collect()
    texts = [r.text or "" for r in docs.orderBy("doc_id").collect()]
    prints = {}
    for r, text in zip(sorted(rows), texts):
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint and r.n_chars == len(text)
    assert sum(r.near_edited for r in rows) > 5 * sum(r.near_next for r in rows)


def test_models_on_held_out_labels(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    quality = quality_classifier.score_quality(docs, labels).filter("held_out").join(labels, "doc_id")
    assert quality.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.98
    toxic = toxicity.score_toxicity(docs, labels).filter("held_out").join(labels, "doc_id")
    rate = {r.toxic: r.rate for r in toxic.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rate[0] < 0.01 and rate[1] > 0.7
    languages = language_id.identify_languages(docs).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.99


def test_toxic_texts_are_found_in_every_language(spark):
    docs, labels = (spark.read.parquet(os.path.join(data_dir("sf0.1"), f"{name}.parquet")) for name in ("documents", "labels"))
    toxic = toxicity.score_toxicity(docs, labels).filter("held_out").join(labels.filter("toxic = 1"), "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    found = {r.lang: r.rate for r in toxic.groupBy("lang").agg(F.avg("predicted").alias("rate")).collect()}
    assert len(found) == 4 and min(found.values()) >= 0.5, found


def test_long_lines_within_the_edit_bound_share_an_anchor():
    rng = np.random.default_rng(1)
    for n in (*range(38, 130, 3), 700):
        words = rng.integers(0, 1 << 63, n, np.uint64)
        edits = max(n, 40) // 20
        for changed in (np.linspace(0, n, edits + 2)[1:-1].astype(int), rng.choice(n, edits, replace=False)):
            other = words.copy()
            other[changed] += np.uint64(1)
            for copy in (other, np.delete(words, changed)):
                if len(copy) >= line_dedup.MIN_WORDS_LONG:
                    values, line = line_dedup.anchors(np.r_[words, copy], np.array([0, n, n + len(copy)]))
                    assert set(values[line == 0]) & set(values[line == 1]), n


def test_checkpoint_frees_its_shuffles(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffle_files = lambda: {name for name in str(blocks.getAllFiles().mkString("\n")).split("\n") if "/shuffle_" in name}
    before = shuffle_files()
    counts = cut_lineage(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    # Spark removes the files in the background.
    deadline = time.monotonic() + 20
    while (left := shuffle_files() - before) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not left
    assert counts.agg(F.sum("count")).first()[0] == 1000
