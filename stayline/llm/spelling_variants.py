"""Groups of spelling variants: words that are one letter apart from a more frequent one.

The words to compare lie in a bit-sliced index: one bitset over all of them for
every place and letter. A word is looked up by walking through its letters while
three bitsets keep the words that agree so far, that agree but for one replaced
letter, and that agree but for one letter more (read one place further on). Each
step serves 64 words per machine instruction.

Comparing all words with all would not scale, so they are compared in groups of
words of about equal length that agree outside a span of letters. The first span is the
whole word. A group with too many letters is cut: one edit leaves the first or the
second half of the span as it is, so the group is dealt anew by either half, and the
other half becomes the span. No pair is lost, and at a span of one letter no
group can be large.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import cut_lineage

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 5
MIN_COUNT = 3
# One word in so many (by a hash of document and word) has lost a letter.
LOST_LETTER_RATE = 97
# A word's form must be so many times as frequent.
FORM_FACTOR = 2
# Different words that a task counts before it hands them on.
COUNTED_WORDS = 400_000
# Letters of one group, and of the words that one task compares.
GROUP_LETTERS = 1 << 18
# Words looked up at once.
LOOKUPS = 256
SPAN = ("letters", "start", "end", "rest")


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` of every word with ``MIN_LETTERS`` letters and ``MIN_COUNT`` occurrences.

    A word is a run of Latin letters, A-Z taken as a-z. Where the crc32 of
    ``<id>:<run>`` is a multiple of ``LOST_LETTER_RATE``, the letter at that number
    modulo the run's length is left out first.
    """
    runs = re.compile(f"[{LETTERS}]{{{MIN_LETTERS},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for own_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = runs.findall((text.as_py() or "").encode().lower().decode())
                total.update(words)
                seed = zlib.crc32(f"{'' if own_id is None else own_id}:".encode())
                changed = [(word, code) for word in set(words) if not (code := zlib.crc32(word.encode(), seed)) % LOST_LETTER_RATE]
                own = Counter(words) if changed else {}
                for word, code in changed:
                    at = code % len(word)
                    total[word] -= own[word]
                    total[word[:at] + word[at + 1 :]] += own[word]
                if len(total) > COUNTED_WORDS:
                    yield _counts(total)
                    total.clear()
        yield _counts(total)

    counted = docs.select(id_col, text_col).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


def _counts(total: Counter[str]) -> pa.RecordBatch:
    kept = [(word, n) for word, n in total.items() if n and len(word) >= MIN_LETTERS]
    words, numbers = zip(*kept) if kept else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(numbers, pa.int64())], names=["word", "n"])


def grouped_by_span(words: DataFrame, most: int) -> DataFrame:
    """``words`` posted in groups that hold every pair one letter apart, each of ``most`` letters or a span of one.

    ``letters`` is the length of a group's shorter words; those with one letter more
    are its longer ones. ``start`` and ``end`` bound the span in a shorter word, and
    ``rest`` is what all words of the group have around it.
    """

    def posted(rows: DataFrame) -> DataFrame:
        after = F.col("end") + F.length("word") - F.col("letters")
        rest = F.concat(F.substring("word", F.lit(1), F.col("start")), F.substring("word", after + 1, F.length("word")))
        return rows.withColumn("rest", rest)

    size = F.length("word")
    open_ = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("letters")).filter(F.col("letters") >= MIN_LETTERS)
    open_ = posted(open_.select("*", F.lit(0).alias("start"), F.col("letters").alias("end")))
    done = []
    while True:
        groups = open_.groupBy(*SPAN).agg(F.sum(F.col("end") - F.col("start")).alias("held"))
        large = cut_lineage(groups.filter((F.col("held") > most) & (F.col("end") - F.col("start") > 1)).select(*SPAN, F.lit(True).alias("large")))
        if large.isEmpty():
            break
        marked = cut_lineage(open_.join(large, list(SPAN), "left"))
        done.append(marked.filter("large IS NULL").select(*open_.columns))
        middle = F.floor((F.col("start") + F.col("end")) / 2).cast("int")
        halves = F.array(F.struct(F.col("start"), middle.alias("end")), F.struct(middle.alias("start"), F.col("end")))
        cut = marked.filter("large").select("word", "n", "letters", F.explode(halves).alias("span"))
        open_ = posted(cut.select("word", "n", "letters", "span.start", "span.end"))
    for rows in done:
        open_ = open_.unionByName(rows)
    return open_


class LetterIndex:
    """Bitsets over ``texts`` for every place and letter; letters have codes below 256."""

    def __init__(self, texts: list[str]):
        self.n = len(texts)
        letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.array([len(text) for text in texts])
        word = np.repeat(np.arange(self.n), sizes)
        place = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.keys, slice_ = np.unique(place * 256 + letters, return_inverse=True)
        bits = np.zeros((len(self.keys) + 1, -(-self.n // 64) * 64), bool)  # the last one stays empty
        bits[slice_, word] = True
        self.slices = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)

    def having(self, place: int, letters: np.ndarray) -> np.ndarray:
        """Rows of ``slices``: the words with each of ``letters`` at ``place``."""
        wanted = place * 256 + letters
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, at, len(self.keys))

    def one_apart(self, letters: np.ndarray, among: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Bitsets of the words that have one other letter, and one letter more, than each row of ``letters``.

        ``among`` are the bitsets to search; all cover the columns ``first`` to ``last`` of the slices.
        """
        same = among
        replaced, more = np.zeros_like(same), np.zeros_like(same)
        for i in range(letters.shape[1]):
            here = self.slices[self.having(i, letters[:, i]), first:last]
            further = self.slices[self.having(i + 1, letters[:, i]), first:last]
            more = (more | same) & further
            replaced = (replaced & here) | (same & ~here)
            same = same & here
        return replaced, more | same


def _set_bits(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row, column = np.nonzero(bitsets)
    bits = np.unpackbits(bitsets[row, column].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, bit = np.nonzero(bits)
    return row[at], column[at] * 64 + bit


def near_pairs(group: np.ndarray, longer: np.ndarray, spans: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows one letter apart whose groups agree: every such pair in both orders, but those of two longer ones.

    Rows are sorted by group; spans have one length, and the ``longer`` ones a letter more.
    """
    index, found = LetterIndex(spans), []
    size = min(map(len, spans))
    lookups = np.flatnonzero(~longer)
    letters = np.frombuffer("".join(spans[i] for i in lookups).encode("utf-32-le"), np.uint32).astype(np.int64).reshape(-1, size)
    starts, ends = np.searchsorted(group, group), np.searchsorted(group, group, side="right")
    for at in range(0, len(lookups), LOOKUPS):
        own = lookups[at : at + LOOKUPS]
        # Groups lie side by side, so only their part of the bitsets is read.
        first, last = starts[own[0]] // 64, -(-ends[own[-1]] // 64)
        columns = np.arange(first * 64, last * 64)
        kinds = np.r_[longer, np.zeros(-len(longer) % 64, bool)][columns]
        among = (columns >= starts[own][:, None]) & (columns < ends[own][:, None])
        replaced, more = index.one_apart(letters[at : at + LOOKUPS], np.packbits(among, axis=1, bitorder="little").view(np.uint64), first, last)
        kind = np.packbits(kinds, bitorder="little").view(np.uint64)
        for bitsets, both in ((replaced & ~kind, False), (more & kind, True)):
            row, word = _set_bits(bitsets)
            row, word = own[row], word + first * 64
            found.append((row, word))
            if both:
                found.append((word, row))
    rows, others = zip(*found) if found else ((np.zeros(0, np.int64),), (np.zeros(0, np.int64),))
    return np.concatenate(rows), np.concatenate(others)


def near_words(words: DataFrame, most: int = GROUP_LETTERS) -> DataFrame:
    """``word``, ``near`` and its count ``near_n`` for all words one inserted, deleted or replaced letter apart.

    A pair may come up more than once.
    """

    def compare(rows: pa.Table) -> pa.Table:
        out = []
        rows = rows.sort_by([("size", "ascending"), ("group", "ascending")])
        sizes = rows["size"].to_numpy()
        for first, last in zip(*(np.searchsorted(sizes, np.unique(sizes), side=side) for side in ("left", "right"))):
            own = rows.slice(first, last - first)
            longer = own["longer"].to_numpy()
            if longer.all():
                continue
            group = own["group"].combine_chunks().dictionary_encode().indices.to_numpy()
            row, other = near_pairs(group, longer, own["span"].to_pylist())
            out.append(pa.table({"word": own["word"].take(pa.array(row)), "near": own["word"].take(pa.array(other)), "near_n": own["n"].take(pa.array(other))}))
        return pa.concat_tables(out) if out else pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})

    posted = cut_lineage(grouped_by_span(words, most))
    size = F.col("end") - F.col("start")
    tasks = -(-(posted.agg(F.sum(size)).first()[0] or 0) // most) or 1
    more = F.length("word") - F.col("letters")
    dealt = posted.select(
        F.pmod(F.xxhash64(*SPAN), F.lit(tasks)).alias("task"),
        F.concat_ws("|", *SPAN).alias("group"),
        size.alias("size"),
        (more == 1).alias("longer"),
        F.substring("word", F.col("start") + 1, size + more).alias("span"),
        "word",
        "n",
    )
    return dealt.groupBy("task").applyInArrow(compare, "word string, near string, near_n long")


def follow(forms: DataFrame) -> DataFrame:
    """The last form that every ``word`` leads to through its ``form``: rows of ``word``, ``root``.

    Each round doubles the steps taken, and counts at least double with every step,
    so a few rounds reach the end.
    """
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left")
        moved = cut_lineage(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def group_variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = GROUP_LETTERS) -> DataFrame:
    """Every word of ``count_words`` with the more frequent spelling it may be a variant of.

    ``form`` is the most frequent word one letter apart (of equals the first in
    code-point order), if it is ``FORM_FACTOR`` times as frequent, else null;
    ``root`` is the last word that forms lead to, or the word itself. ``n`` counts
    the word, ``n_near`` the words one letter apart, and ``form_n`` the form. Null
    and empty texts have no words, a null id counts as an empty one, and repeated
    rows count as often as they occur.
    """
    words = cut_lineage(count_words(docs, id_col, text_col))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(words, most).groupBy("word").agg(F.count_distinct("near").alias("n_near"), best.alias("best"))
    fits = -F.col("best.rank") >= FORM_FACTOR * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(fits, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, -F.col("best.rank")).alias("form_n"),
    )
    found = cut_lineage(found)
    roots = follow(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
