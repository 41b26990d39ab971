"""Removal of lines that repeat an earlier line exactly or but for about one word in 20.

Near repeats of short lines, which may differ in one word, are found by a
deletion-neighbourhood join: a line is posted under
the hash of every variant with one word taken out, together with the place of
that word, and under its own hash with every place where a word could be put in.
Lines that meet under one key differ by one word at most, so each only needs to
be compared with the earliest line there. Only lines that share their first or
last half with another line can have such a partner, and only they are posted.

Long lines may differ in more words. Their few edits always leave a run of at least
``COMMON_RUN`` words as it is, so lines that share no chosen shingle with another line
are out at once. The others are put into families by MinHash
signatures of their three-word shingles, as near-duplicate documents are, and the
edit distance of whole lines decides among those of a family that are about as long.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import near_duplicates
from .batches import MAP_BITS, cut_lineage, hash_map, steps, text_buffer
from .near_duplicates import families, least_matches, signatures_of
from .word_arrays import BACK, BLANKS, PLACES, STEP, mix, powers, shingle_hashes, word_hashes

# Lines that have neither so many words nor so many characters are too common to be called repeats of each other.
MIN_WORDS = 3
MIN_CHARS = 5
# One changed word in fewer words than this may change what a line says.
MIN_WORDS_NEAR = 10
# A line may differ from an earlier one in one word for each so many words.
WORDS_PER_EDIT = 20
# The shortest line that a line with room for two edits can be compared with.
MIN_WORDS_LONG = 2 * WORDS_PER_EDIT - 2
SHINGLE_WORDS = 3
COORDINATES = 24
# Each edit changes three shingles at most, so about three in 20 are lost on both sides.
MATCHES = least_matches((1 - SHINGLE_WORDS / WORDS_PER_EDIT) / (1 + SHINGLE_WORDS / WORDS_PER_EDIT) - 0.02, COORDINATES)
LINE_BREAK = 10
ANCHOR_WORDS = 5
# Lines within the edit bound lie in one band of lengths or in two that follow each other:
# the longer has at most 20 / 19 as many words.
BAND = 1.06
# What names a task that compares long lines, and about how many lines one call compares.
TASK = ("family", "band", "low", "high")
LINES_PER_CALL = 2048


def _lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, the n + 1 offsets of their lines, and the row and number of each line."""
    data, offsets = text_buffer(column)
    breaks = np.flatnonzero(data == LINE_BREAK) + 1
    starts = np.sort(np.r_[offsets[:-1], breaks])
    row = np.sort(np.r_[np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks - 1, side="right") - 1])
    return data, np.r_[starts, len(data)], row, np.arange(len(row)) - np.searchsorted(row, row)


def _places_in_corpus(texts: pa.Array, row: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Line numbers below the numbers of their texts, which tell texts with the same id apart."""
    return (texts.to_numpy()[row] << 32) + number


def _sums(words: np.ndarray) -> np.ndarray:
    """Running sums of words times their place's power, for hashes of any run of words."""
    return np.r_[np.uint64(0), np.cumsum(words * powers(STEP, len(words) + 1)[:-1])]


def _run(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (sums[end] - sums[start]) * powers(BACK, len(sums))[start]


def _whole(words: np.ndarray, ends: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """A hash of every line."""
    return mix(_run(sums, ends[:-1], ends[1:]) + np.diff(ends).astype(np.uint64))


def common_run(edits: int) -> int:
    """The longest run of words that two lines surely share if so many edits turn one into the other.

    The longer line has ``WORDS_PER_EDIT`` words or more for each edit; those left lie in one run more than edits.
    """
    return -(-(WORDS_PER_EDIT - 1) * edits // (edits + 1))


def anchors(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of chosen shingles of long lines, and the line of each.

    The least hash of every window of shingles is chosen, so that lines with a
    common run of words that fills the window have one in common. Longer lines may
    have more edits, but also longer common runs, and so wider windows. What is least
    in a wide window is so in a narrower one, so lines of different lengths meet too.
    """
    least, borders = shingle_hashes(words, ends, ANCHOR_WORDS)
    size = np.diff(ends)
    line = np.repeat(np.arange(len(size)), np.diff(borders))
    wanted = np.where(size >= MIN_WORDS_LONG, np.array([common_run(max(edits, 2)) for edits in range(7)])[np.minimum(size // WORDS_PER_EDIT, 6)], 0)
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    window = 1
    for run in np.unique(wanted[wanted > 0]):
        while window < run - ANCHOR_WORDS + 1:
            step = min(window, run - ANCHOR_WORDS + 1 - window)
            least, window = np.minimum(least[:-step], least[step:]), window + step
        first, last = line[: len(least)], line[len(line) - len(least) :]
        new = np.r_[True, (least[1:] != least[:-1]) | (first[1:] != first[:-1])]
        chosen = np.flatnonzero((first == last) & new & (wanted[first] == run))
        found.append((least[chosen], first[chosen]))
    values, lines = zip(*found)
    return np.concatenate(values), np.concatenate(lines)


def _places(values: np.ndarray) -> np.ndarray:
    """Three places of every hash in a ``HashMap``: only a value that hits all of them counts."""
    again = mix(values + np.uint64(1))
    return (np.stack([values, again, again >> np.uint64(32)]) % np.uint64(MAP_BITS)).astype(np.int64)


def shared_anchors(docs: DataFrame) -> Broadcast:
    """The map of anchors that different long lines have in common."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in steps(batch.column(0)):
                words, ends = word_hashes(*_lines(batch.column(0).slice(first, last - first))[:2])
                values, line = anchors(words, ends)
                whole = _whole(words, ends, _sums(words))[line].astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(whole)], names=["value", "line"])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_places(batch.column(0).to_numpy().view(np.uint64)).ravel())], names=["place"])

    found = docs.select("text").mapInArrow(find, "value long, line int")
    shared = found.groupBy("value").agg(F.min("line").alias("a"), F.max("line").alias("b")).filter("a != b").select("value")
    return hash_map(shared.mapInArrow(places, "place long"))


def line_table(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """Hash of every line that isn't too short to be a repeat, half-line keys of short ones, and signatures of long ones with a ``shared`` anchor."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in steps(batch.column(1)):
                data, borders, row, number = _lines(batch.column(1).slice(first, last - first))
                words, ends = word_hashes(data, borders)
                # The later bytes of a character are 0x80 to 0xBF.
                chars = np.diff(np.r_[0, np.cumsum(~BLANKS[data] & (data & 0xC0 != 0x80))][borders])
                place = _places_in_corpus(batch.column(2), first + row, number)
                size = np.diff(ends)
                own = np.flatnonzero((size >= MIN_WORDS) | (chars >= MIN_CHARS))
                start, end, size, sums = ends[:-1][own], ends[1:][own], size[own], _sums(words)
                keys = np.zeros((len(own), 4), np.uint64)
                for i, (shorter, at_end) in enumerate(((0, False), (0, True), (1, False), (1, True))):
                    half = (size - shorter) // 2
                    run = _run(sums, end - half, end) if at_end else _run(sums, start, start + half)
                    keys[:, i] = mix(run + PLACES[int(at_end)] * (size - shorter).astype(np.uint64))
                near = (size >= MIN_WORDS_NEAR) & (size < 2 * WORDS_PER_EDIT)
                offsets = np.r_[0, np.cumsum(4 * near)].astype(np.int32)
                values, line = anchors(words, ends)
                long = np.isin(own, line[shared.value.has(_places(values)).all(axis=0)])
                shingles, borders = shingle_hashes(words, ends, SHINGLE_WORDS)
                counts = np.diff(borders)
                wanted = np.zeros(len(counts), bool)
                wanted[own[long]] = True
                signatures = signatures_of(shingles[np.repeat(wanted, counts)], np.r_[0, np.cumsum(counts[wanted])][:-1], COORDINATES)
                signed = np.r_[0, np.cumsum(COORDINATES * long)].astype(np.int32)
                columns = [
                    batch.column(0).take(pa.array(first + row[own])),
                    pa.array(place[own]),
                    pa.array(_whole(words, ends, sums)[own].view(np.int64)),
                    pa.array(size.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[near].ravel().view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(signed), pa.array(signatures.ravel())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "line", "hash", "n_words", "halves", "signature"])

    return docs.mapInArrow(lines, "doc_id long, line long, hash long, n_words int, halves array<long>, signature array<long>")


def line_texts(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``chosen`` lines (``doc_id``, ``line`` and more columns) with their texts; a map of them keeps most others out of the shuffle."""

    def spots(ids: np.ndarray, lines: np.ndarray) -> np.ndarray:
        return _places(mix(ids.view(np.uint64) * PLACES[0] + lines.view(np.uint64) * PLACES[1]))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(spots(batch.column(0).to_numpy(), batch.column(1).to_numpy()).ravel())], names=["place"])

    held = hash_map(chosen.select("doc_id", "line").mapInArrow(places, "place long"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in steps(batch.column(1)):
                data, borders, row, number = _lines(batch.column(1).slice(first, last - first))
                place = _places_in_corpus(batch.column(2), first + row, number)
                at = np.flatnonzero(held.value.has(spots(batch.column(0).to_numpy()[first + row], place)).all(axis=0))
                own = pa.LargeStringArray.from_buffers(len(row), pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(data)).take(pa.array(at))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first + row[at])), pa.array(place[at]), own.cast(pa.string())], names=["doc_id", "line", "text"])

    return docs.mapInArrow(texts, "doc_id long, line long, text string").join(chosen, ["doc_id", "line"])


def line_variants(lines: DataFrame) -> DataFrame:
    """Hash, variant keys and words of the short ones among lines with ``doc_id``, ``line`` and ``text``."""

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in steps(batch.column(2), 1 << 18):
                words, ends = word_hashes(*text_buffer(batch.column(2).slice(first, last - first)))
                sums, found, own = _sums(words), [], []
                short = np.flatnonzero(np.diff(ends) < 2 * WORDS_PER_EDIT)
                for start, end in zip(ends[short].tolist(), ends[short + 1].tolist()):
                    places = np.arange(end - start + 1, dtype=np.uint64)
                    at = np.arange(start, end)
                    whole = _run(sums, np.array([start]), np.array([end]))
                    step = powers(STEP, end - start + 1)
                    without = _run(sums, np.full(len(at), start), at) + _run(sums, at + 1, np.full(len(at), end)) * step[at - start]
                    found.append(mix(np.r_[without + places[:-1] * PLACES[2], whole + places * PLACES[2]]).view(np.int64))
                    own.append(words[start:end].view(np.int64))
                rows = pa.array(first + short)
                columns = [
                    batch.column(0).take(rows),
                    batch.column(1).take(rows),
                    pa.array(_whole(words, ends, sums)[short].view(np.int64)),
                    pa.array(found, pa.list_(pa.int64())),
                    pa.array(own, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "line", "hash", "keys", "words"])

    return lines.select("doc_id", "line", "text").mapInArrow(variants, "doc_id long, line long, hash long, keys array<long>, words array<long>")


def one_word_apart(a: Column, b: Column) -> Column:
    """Whether two word lists are equal but for one word put in, taken out or replaced."""
    shorter = F.least(F.size(a), F.size(b))
    places = F.sequence(F.lit(1), shorter)
    same_start = F.coalesce(F.get(F.filter(places, lambda i: F.element_at(a, i) != F.element_at(b, i)), F.lit(0)) - 1, shorter)
    same_end = F.coalesce(F.get(F.filter(places, lambda i: F.element_at(a, -i) != F.element_at(b, -i)), F.lit(0)) - 1, shorter)
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (same_start + same_end >= F.greatest(F.size(a), F.size(b)) - 1)


def within_edits(a: list[int], b: list[int], most: int) -> bool:
    """Whether ``most`` words put in, taken out or replaced are enough to turn one word list into the other.

    After each edit, only the furthest place reached in ``a`` is kept for every
    shift between the lists, so the work grows with the edits, not with the square
    of the length.
    """
    if abs(len(a) - len(b)) > most:
        return False
    reached: dict[int, int] = {}
    for edits in range(most + 1):
        now = {}
        for shift in range(-edits, edits + 1):
            at = max(reached.get(shift, -2) + 1, reached.get(shift + 1, -2) + 1, reached.get(shift - 1, -2)) if edits else 0
            at = min(at, len(a), len(b) - shift)
            if at < 0 or at + shift < 0:
                continue
            while at < len(a) and at + shift < len(b) and a[at] == b[at + shift]:
                at += 1
            if at == len(a) and at + shift == len(b):
                return True
            now[shift] = at
        reached = now
    return False


def repeats_in_block(words: list[np.ndarray], signatures: np.ndarray, blocks: np.ndarray) -> list[int]:
    """Which lines, given in the order of their places, have an earlier near copy in the block (or in the other of two)."""
    sizes = np.array([len(own) for own in words])
    lists = [own.tolist() for own in words]
    across, found = blocks.min() != blocks.max(), []
    for i in range(1, len(words)):
        most = np.maximum(sizes[:i], sizes[i]) // WORDS_PER_EDIT
        alike = (signatures[:i] == signatures[i]).sum(axis=1)
        open_ = (alike >= MATCHES) & (np.abs(sizes[:i] - sizes[i]) <= most)
        if across:
            open_ &= blocks[:i] != blocks[i]
        others = np.flatnonzero(open_)
        # The most similar line is the likeliest to decide.
        if any(within_edits(lists[i], lists[k], int(most[k])) for k in others[np.argsort(-alike[others], kind="stable")]):
            found.append(i)
    return found


def comparisons(members: DataFrame) -> DataFrame:
    """The ``tasks`` that compare each long line, given by ``doc_id``, ``line``, ``n_words`` and ``family``.

    Every two bands of lengths that follow each other are compared in blocks of
    bounded size. Lines that are alone there have no task and no row.
    """
    band = F.floor(F.log("n_words") / log(BAND)).cast("int")
    own = cut_lineage(members.withColumn("band", F.explode(F.array(band, band - 1))))
    blocks = F.ceil(F.greatest(F.count("*") / near_duplicates.BLOCK_CLASSES, F.sum("n_words") / near_duplicates.BLOCK_SHINGLES)).cast("int")
    sizes = own.groupBy("family", "band").agg(F.count("*").alias("n"), blocks.alias("blocks")).filter("n > 1")
    own = own.join(sizes, ["family", "band"]).withColumn("block", F.pmod(F.xxhash64("doc_id", "line"), "blocks").cast("int"))
    own = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = F.struct("family", "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block")
    return own.groupBy("doc_id", "line").agg(F.collect_list(task).alias("tasks"))


def long_repeats(lines: DataFrame) -> DataFrame:
    """Hashes of the lines that have an earlier near copy, by the ``tasks`` that compare them."""

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in (*TASK, "doc_id", "line")]).combine_chunks()
        words, ends = word_hashes(*text_buffer(rows["text"].combine_chunks()))
        shingles, borders = shingle_hashes(words, ends, SHINGLE_WORDS)
        signatures = signatures_of(shingles, borders[:-1], COORDINATES)
        own, blocks = np.split(words, ends[1:-1]), rows["block"].to_numpy()
        changes = np.any([np.diff(rows[name].to_numpy()) != 0 for name in TASK], axis=0)
        starts = np.r_[0, np.flatnonzero(changes) + 1, len(own)].tolist()
        found = [a + i for a, b in zip(starts[:-1], starts[1:]) for i in repeats_in_block(own[a:b], signatures[a:b], blocks[a:b])]
        return pa.table({"hash": pa.array(_whole(words, ends, _sums(words))[np.array(found, int)].view(np.int64))})

    met = lines.select("doc_id", "line", "text", F.explode("tasks").alias("task")).select("doc_id", "line", "text", "task.*")
    # Most tasks have a few lines only, so each call takes a share of all tasks.
    shares = met.count() // LINES_PER_CALL + 1
    return met.groupBy(F.pmod(F.xxhash64(*TASK), F.lit(shares))).applyInArrow(compare, "hash long")


def near_repeats(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Hashes of the lines that have an earlier near copy."""
    short = lines.filter("size(halves) > 0").groupBy("hash").agg(F.min(F.struct("doc_id", "line", "halves")).alias("m"))
    halves = short.select("m.doc_id", "m.line", F.explode("m.halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1").select("half")
    chosen = halves.join(shared, "half", "left_semi").select("doc_id", "line")
    # Lines with one hash have the same number of words and signature.
    long = lines.filter("size(signature) > 0").groupBy(F.col("hash").alias("doc")).agg(
        F.min(F.struct("doc_id", "line")).alias("place"), F.any_value("n_words").alias("n_shingles"), F.any_value("signature").alias("signature")
    )
    members = families(long.select("doc", "n_shingles", "signature"), MATCHES).select("doc", "family")
    members = members.join(long.select("doc", "place", F.col("n_shingles").alias("n_words")), "doc")
    tasks = comparisons(members.select("place.doc_id", "place.line", "n_words", "family"))
    chosen = cut_lineage(chosen.distinct().join(tasks, ["doc_id", "line"], "full"))
    texts = cut_lineage(line_texts(docs, chosen))
    words = cut_lineage(line_variants(texts)).withColumn("place", F.struct("doc_id", "line"))
    keys = words.select("place", F.explode("keys").alias("key"))
    # Read back, so that a key of very many lines can be split between tasks.
    earliest = cut_lineage(keys.groupBy("key").agg(F.min("place").alias("earlier"), F.count("*").alias("n")).filter("n > 1").select("key", "earlier"))
    pairs = keys.join(earliest, "key").filter("earlier < place").select("place", "earlier").distinct()
    pairs = pairs.join(words.select("place", "hash", "words"), "place").join(words.select(F.col("place").alias("earlier"), F.col("words").alias("earlier_words")), "earlier")
    near = pairs.filter(one_word_apart(F.col("words"), F.col("earlier_words"))).select("hash")
    return near.union(long_repeats(texts.filter("tasks IS NOT NULL"))).distinct()


def text_number() -> Column:
    """31 bits of a text's hash, to tell texts with the same id apart."""
    return F.shiftrightunsigned(F.xxhash64("text"), 33)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The line numbers to remove, by text.

    A line of ``MIN_WORDS`` words or ``MIN_CHARS`` characters goes when an earlier
    one (by ``doc_id``, then line) has the same words; one of ``MIN_WORDS_NEAR`` or more also when an
    earlier one has the same words but for one put in, taken out or replaced, or
    for one in ``WORDS_PER_EDIT`` of the longer line's words if that is more.
    Case of A-Z and blanks between words don't count. One row per text that
    has such lines: ``doc_id``, ``text_number`` and ``repeats``, an ascending array.
    Null and empty texts and rows without an id have none. Different texts with the
    same id are told apart and follow each other in no set order; rows equal in id
    and text count as one.
    """
    docs = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_number().alias("text_number"))
    lines = cut_lineage(line_table(docs, shared_anchors(docs)))
    near = near_repeats(docs, lines).withColumn("near", F.lit(True))
    first = lines.groupBy("hash").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    # Read back, so that a very common line can be split between tasks.
    verdict = cut_lineage(first.select("hash", "first").join(near, "hash", "full"))
    gone = lines.select("doc_id", "line", "hash").join(verdict, "hash").filter("near OR first != struct(doc_id, line)")
    number = F.col("line").bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
    return gone.groupBy("doc_id", F.shiftright("line", 32).alias("text_number")).agg(F.sort_array(F.collect_set(number)).alias("repeats"))


def report_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every document with its number of lines and the numbers (from 0) of those that repeat earlier ones."""
    n_lines = F.when(F.length("text") > 0, F.size(F.split("text", "\n"))).otherwise(0)
    counted = docs.select("doc_id", n_lines.alias("n_lines"), text_number().alias("text_number"))
    joined = counted.join(repeated_lines(docs), ["doc_id", "text_number"], "left")
    return joined.select("doc_id", "n_lines", F.coalesce("repeats", F.array().cast("array<int>")).alias("repeats"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` names.

    All rows and columns stay; ``n_chars``, where there is one, follows the new
    text. A document whose every line is a repeat keeps its row with an empty text.
    """
    repeats = repeated_lines(docs).select(F.col("doc_id").alias("__doc"), F.col("text_number").alias("__text"), F.col("repeats").alias("__repeats"))
    joined = docs.join(repeats, (docs["doc_id"] == F.col("__doc")) & (text_number() == F.col("__text")), "left")
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("__repeats", i))
    text = F.when(F.col("__repeats").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    changed = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("__repeats").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        changed = changed.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)
