"""Collocations: phrases whose words come together more often than chance has it.

Phrases are counted in three passes over the texts: single words, pairs of
frequent words, and longer phrases made of frequent pairs only, as a phrase is never
more frequent than its parts. Which words and pairs are frequent reaches the tasks as
a hashed bitmap of fixed size; a false hit costs a row that the final counts drop.

A task counts in a burst trie: a shallow trie over word numbers whose leaves are
hash tables of the words that follow. A table that grows too large bursts into one
table per next word. When the trie is full, its largest subtrees leave it as sorted,
compressed runs. Spark brings the runs together by the phrases' first words, where they
are merged.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .batches import MAP_BITS, HashMap, cut_lineage, hash_map, steps, texts_of

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
NO_LANG = "und"
# Ends a piece of text; no UTF-8 text holds this byte.
BREAK = b"\xff"
_lower = bytes(range(256)).translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))
PIECES = _lower.translate(bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", BREAK * 10 + b" "))
# Phrases, and different words, that a task holds before it hands counts on.
HELD_PHRASES = 600_000
HELD_WORDS = 400_000
# Entries of one hash table before it bursts, and how many words deep the trie may grow.
BURST = 4096
DEPTH = 2
# Parts that each language's phrases are merged in, for every partition of the input.
PARTS = 4
# A word's phrases go to so many parts, by their second word, as some words start very many phrases.
PARTS_OF_WORD = 16
# Phrases that a merging task gathers before it sums them.
MERGED_PHRASES = 1_000_000
# Candidates of one language that one task ranks.
RANKED_ROWS = 200_000
RUNS = "lang string, part long, size long, bytes long, run binary"
# Decimals of 38 digits hold these products exactly.
SCORE = """CAST(a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(19, 0)) * 1000
    DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))"""


def split_words(texts: Iterable[str]) -> list[bytes]:
    """The words of all texts, A-Z as a-z, with ``BREAK`` between pieces and texts."""
    data = BREAK.join(text.encode() for text in texts).translate(PIECES)
    return data.replace(BREAK, b" \xff ").split()


def _by_lang(batch: pa.RecordBatch) -> Iterator[tuple[str, list[str]]]:
    for first, last in steps(batch.column(1)):
        texts: dict[str, list[str]] = {}
        for lang, text in zip(batch.column(0).slice(first, last - first).to_pylist(), texts_of(batch.column(1).slice(first, last - first))):
            texts.setdefault(lang, []).append(text)
        yield from texts.items()


def packed_runs(lang: str, parts: np.ndarray, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    """One compressed run of sorted phrases and their counts for every part."""
    order = np.lexsort((pc.rank(phrases).to_numpy(), parts))
    parts, phrases, counts = parts[order], phrases.take(pa.array(order)), counts[order]
    starts = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]]) if len(parts) else parts
    lists = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(parts)].astype(np.int32)), phrases)
    texts = [text.as_buffer().to_pybytes() for text in pc.binary_join(lists, "\n")]
    data = [n.astype("<i8").tobytes() + text for n, text in zip(np.split(counts, starts[1:]), texts)]
    runs = [pa.compress(own, "zstd", asbytes=True) for own in data]
    sizes = pa.array(np.diff(np.r_[starts, len(parts)]))
    columns = [pa.array([lang] * len(runs), pa.string()), pa.array(parts[starts]), sizes, pa.array(map(len, data), pa.int64()), pa.array(runs, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "part", "size", "bytes", "run"])


def merged(runs: DataFrame, least: int) -> DataFrame:
    """Whole counts of the phrases in ``runs``, where they reach ``least``."""

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        held = pa.table({"phrase": pa.array([], pa.string()), "f": pa.array([], pa.int64())})
        new = [held]
        for size, length, run in zip(*(rows[name].to_pylist() for name in ("size", "bytes", "run"))):
            data = pa.decompress(run, length, "zstd", asbytes=True)
            phrases = pc.split_pattern(pa.scalar(data[8 * size :].decode()), "\n").values
            new.append(pa.table({"phrase": phrases, "f": np.frombuffer(data, "<i8", size)}))
            if sum(map(len, new[1:])) > max(MERGED_PHRASES, len(new[0])):
                new = [_summed(new)]
        held = _summed(new)
        held = held.filter(pc.greater_equal(held["f"], least))
        return held.add_column(0, "lang", pa.array([key[0].as_py()] * len(held), pa.string()))

    return cut_lineage(runs.groupBy("lang", "part").applyInArrow(merge, "lang string, phrase string, f long"))


def _summed(tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables).group_by("phrase").aggregate([("f", "sum")]).rename_columns(["phrase", "f"])


def count_words(texts: DataFrame, parts: int) -> DataFrame:
    """Runs of counted single words; the empty phrase counts all words of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter[bytes]] = {}

        def spill() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                del counts[BREAK]
                counts[b""] = counts.total()
                dealt = np.fromiter((word_code(lang, word) % parts for word in counts), np.int64, len(counts))
                yield packed_runs(lang, dealt, pa.array(counts, pa.binary()).cast(pa.string()), np.fromiter(counts.values(), np.int64, len(counts)))
            held.clear()

        for batch in batches:
            for lang, own in _by_lang(batch):
                held.setdefault(lang, Counter()).update(split_words(own))
                if sum(map(len, held.values())) > HELD_WORDS:
                    yield from spill()
        yield from spill()

    return texts.mapInArrow(count, RUNS)


def word_code(lang: str, word: bytes) -> int:
    return zlib.crc32(word, zlib.crc32(lang.encode())) % MAP_BITS


def pair_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * 0x9E3779B1 + second * 0x85EBCA77 >> 7) % MAP_BITS


def map_of(frequent: DataFrame, pairs: bool) -> Broadcast:
    """The broadcast ``HashMap`` of frequent words, or of pairs; its size doesn't depend on their number."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [[word_code(lang, word.encode()) for word in phrase.split(" ")] for lang, phrase in zip(*(c.to_pylist() for c in batch.columns))]
            codes = np.array(words, np.int64).reshape(len(words), 1 + pairs)
            yield pa.RecordBatch.from_arrays([pa.array(pair_codes(*codes.T) if pairs else codes[:, 0])], names=["place"])

    return hash_map(frequent.select("lang", "phrase").mapInArrow(places, "place long"))


class Node(dict):
    """A trie node: a child for every next word, another node or a hash table of counts."""


WORD_BYTES = 4


class PhraseTrie:
    """Counts of phrases, each given as the bytes of its word numbers."""

    def __init__(self) -> None:
        self.root = Node()
        self.held = 0

    def add(self, phrases: Iterable[bytes]) -> None:
        root, held = self.root, self.held
        for phrase in phrases:
            node, at = root, WORD_BYTES
            below = node.get(phrase[:at])
            while type(below) is Node:
                node, at = below, at + WORD_BYTES
                below = node.get(phrase[at - WORD_BYTES : at])
            if below is None:
                below = node[phrase[at - WORD_BYTES : at]] = {}
            rest = phrase[at:]
            n = below.get(rest)
            if n:
                below[rest] = n + 1
                continue
            below[rest] = 1
            held += 1
            if len(below) > BURST and at < DEPTH * WORD_BYTES:
                node[phrase[at - WORD_BYTES : at]] = self._burst(below)
        self.held = held

    @staticmethod
    def _burst(table: dict[bytes, int]) -> Node:
        node = Node()
        for rest, n in table.items():
            node.setdefault(rest[:WORD_BYTES], {})[rest[WORD_BYTES:]] = n
        return node

    def take(self, least: int) -> tuple[list[bytes], list[int]]:
        """Remove the largest subtrees until ``least`` phrases are gone; return those phrases and their counts."""
        phrases: list[bytes] = []
        counts: list[int] = []
        for first in sorted(self.root, key=lambda word: -self._size(self.root[word])):
            if len(phrases) >= least:
                break
            self._collect(first, self.root.pop(first), phrases, counts)
        self.held -= len(phrases)
        return phrases, counts

    def _size(self, below: dict) -> int:
        return sum(map(len, below.values())) if type(below) is Node else len(below)

    def _collect(self, path: bytes, below: dict, phrases: list[bytes], counts: list[int]) -> None:
        if type(below) is Node:
            for word, further in below.items():
                self._collect(path + word, further, phrases, counts)
        else:
            phrases.extend(path + rest for rest in below)
            counts.extend(below.values())


class LangCounter:
    """The trie of one language, with numbers for its frequent words; 0 stands for all others."""

    def __init__(self, lang: str, parts: int, words: HashMap, pairs: HashMap | None):
        self.lang, self.parts, self.frequent, self.pairs, self.trie = lang, parts, words, pairs, PhraseTrie()
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[bytes, int] = {BREAK: 0}
        self.words, self.codes = [b""], [0]

    def _number(self, word: bytes) -> int:
        code = word_code(self.lang, word)
        if code not in self.frequent:
            return 0
        self.words.append(word)
        self.codes.append(code)
        return len(self.words) - 1

    def add(self, words: list[bytes], sizes: Iterable[int]) -> None:
        known = self.numbers
        for word in set(words).difference(known):
            known[word] = self._number(word)
        numbers = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        together = (numbers[:-1] > 0) & (numbers[1:] > 0)
        if self.pairs is not None:
            at = np.flatnonzero(together)
            codes = np.array(self.codes, np.int64)
            together[at] = self.pairs.has(pair_codes(codes[numbers[at]], codes[numbers[at + 1]]))
        numbers = numbers.astype(">u4")
        for size in sizes:
            if len(words) < size:
                break
            open_ = np.lib.stride_tricks.sliding_window_view(together, size - 1).all(axis=1)
            data = numbers[np.flatnonzero(open_)[:, None] + np.arange(size)].tobytes()
            width = size * WORD_BYTES
            self.trie.add(data[i : i + width] for i in range(0, len(data), width))

    def spill(self, least: int) -> Iterator[pa.RecordBatch]:
        """At least ``least`` phrases as sorted runs."""
        phrases, counts = self.trie.take(least)
        if phrases:
            words, codes = pa.array(self.words, pa.binary()).cast(pa.string()), np.array(self.codes, np.int64)
            ends = np.cumsum([len(phrase) for phrase in phrases]) // WORD_BYTES
            numbers = np.frombuffer(b"".join(phrases), ">u4").astype(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), words.take(pa.array(numbers)))
            starts = np.r_[0, ends[:-1]]
            dealt = (codes[numbers[starts]] + codes[numbers[starts + 1]] % PARTS_OF_WORD) % self.parts
            yield packed_runs(self.lang, dealt, pc.binary_join(lists, " "), np.array(counts, np.int64))
        if not self.trie.held:
            self._forget()


def count_phrases(texts: DataFrame, parts: int, sizes: tuple[int, ...], words: Broadcast, pairs: Broadcast | None = None) -> DataFrame:
    """Runs of counted phrases of ``sizes`` words whose words, and pairs where given, may be frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, LangCounter] = {}
        for batch in batches:
            for lang, own in _by_lang(batch):
                if lang not in counters:
                    counters[lang] = LangCounter(lang, parts, words.value, pairs and pairs.value)
                counter = counters[lang]
                counter.add(split_words(own), sizes)
                if len(counter.numbers) > HELD_WORDS:
                    yield from counter.spill(counter.trie.held)
                while sum(c.trie.held for c in counters.values()) > HELD_PHRASES:
                    yield from max(counters.values(), key=lambda c: c.trie.held).spill(HELD_PHRASES // 2)
        for counter in counters.values():
            yield from counter.spill(counter.trie.held)

    return texts.mapInArrow(count, RUNS)


def frequent_phrases(texts: DataFrame, least: int, longest: int) -> DataFrame:
    """``lang``, ``phrase``, its number of words ``size`` and its count ``f``, for all phrases that reach ``least``.

    The empty phrase stands for all words of a language.
    """
    parts = PARTS * texts.rdd.getNumPartitions()
    singles = merged(count_words(texts, parts), least)
    words = map_of(singles.filter("phrase != ''"), pairs=False)
    found = merged(count_phrases(texts, parts, (2,), words), least)
    longer = merged(count_phrases(texts, parts, tuple(range(3, longest + 1)), words, map_of(found, pairs=True)), least)
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return singles.union(found).union(longer).withColumn("size", size)


def words_of(phrase: str, n: Column) -> Column:
    """The first ``n`` words of a phrase column, or the last ones for a negative ``n``."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), n)


def best_by_lang(rows: DataFrame, top: int) -> DataFrame:
    """The first ``top`` rows of every language with their ``rank``, chosen within each ``part`` of it first."""
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    for keys in (("lang", "part"), ("lang",)):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= top)
    return rows


def find_collocations(
    docs: DataFrame, least: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The ``top`` phrases of every language by how much more often they occur than their parts suggest.

    A candidate has 2 to ``longest`` words within one piece of text and occurs ``a``
    >= ``least`` times. Cut in two, its parts occur ``l`` and ``r`` times among ``n``
    words; ``score`` is floor(1000 a n / (l r)) at the cut where that is lowest (the first of equals).
    A candidate that never occurs outside a longer one is dropped. ``rank`` counts from 1
    by falling score, falling ``a`` and rising phrase. Null and empty texts have no
    words, documents without a language count as language ``und``, repeated rows count
    as often as they occur, and an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(NO_LANG)).alias("lang"), F.col(text_col).alias("text"))
    phrases = frequent_phrases(texts, least, longest)
    size = F.col("size")
    # A phrase that only occurs in a longer one also only occurs in one with a single word more.
    inner = F.explode(F.array(words_of("phrase", size - 1), words_of("phrase", 1 - size)))
    around = phrases.filter("size > 2").select("lang", inner.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    kept = phrases.filter("size > 1").join(around, ["lang", "phrase"], "left").filter("around IS NULL OR around < f").drop("around")
    kept = cut_lineage(kept)
    # Most phrases may be of one language, so each language's are dealt to several parts.
    parts = -(-kept.count() // RANKED_ROWS) or 1
    kept = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
    total = phrases.filter("size = 0").select("lang", F.col("f").alias("n"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    cuts = kept.join(total, ["lang", "part"]).withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumn("first", words_of("phrase", F.col("cut"))).withColumn("rest", words_of("phrase", F.col("cut") - size))
    left = phrases.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    cuts = cuts.withColumnRenamed("f", "a").join(left, ["lang", "first"]).join(right, ["lang", "rest"])
    lowest = cuts.withColumn("score", F.expr(SCORE)).groupBy("lang", "part", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    scored = lowest.select("lang", "part", "phrase", "a", "at.l", "at.r", "n", "at.score")
    return best_by_lang(scored, top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
