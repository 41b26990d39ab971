"""Document fingerprints by order MinHash, in Spark's own functions.

A text's k-mers are runs of ``KMER`` words, one from every word on; a repeated
k-mer counts again with its occurrence number. Each of the fingerprint's values
takes the ``ORDERED`` smallest of all of them under its own order, puts these
back into text order and hashes the tuple. So two fingerprints agree where texts
share k-mers in the same order, which follows edit distance rather than set
overlap.

The k-mers' hashes lie on a ring, and every value has its own starting point
there: its smallest k-mers are the first ones from that point on. One sorted list
thus serves all values, and each still chooses among all k-mers.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .quality_rules import with_let

# Letters of scripts that set words without blanks: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF"
LETTER = rf"[\p{{L}}\p{{M}}&&[^{UNSPACED}]]"
# A word has up to 24 letters. Every other character but blanks, and every letter of a longer run, stands for
# itself, so that an edit moves no border but those next to it.
WORD = rf"{LETTER}{{1,24}}+(?!{LETTER})|\S"
KMER = 4
ORDERED = 2
VALUES = 32
# The lowest bits of a k-mer's number are its place in the text; all ones mark a value's starting point.
PLACE_BITS = 28
PLACES = (1 << PLACE_BITS) - 1
STARTS = [-(1 << 63) + k * ((1 << 64) // VALUES) | PLACES for k in range(VALUES)]
# Least rows in one run of neighbouring ids; runs grow as the square root of the table, and so does their number.
RUN_ROWS = 2_000


def numbered(kmers: Column) -> Column:
    """Sorted k-mers, of which the later occurrences of one hash in their number."""

    def number(kmers: Column) -> Column:
        size = F.size(kmers)
        own = lambda i: F.shiftright(F.get(kmers, i), PLACE_BITS)
        starts = F.filter(F.sequence(F.lit(0), size - 1), lambda i: (i == 0) | (own(i) != own(F.greatest(i - 1, F.lit(0)))))

        def runs(starts: Column) -> Column:
            def run(start: Column, k: Column) -> Column:
                places = F.sequence(start, F.coalesce(F.get(starts, k + 1), size) - 1)
                again = lambda i: F.xxhash64(own(start), i - start).bitwiseAND(~PLACES).bitwiseOR(F.get(kmers, i).bitwiseAND(PLACES))
                return F.transform(places, lambda i: F.when(i == start, F.get(kmers, i)).otherwise(again(i)))

            return F.sort_array(F.flatten(F.transform(starts, run)))

        return with_let(starts, runs)

    distinct = F.size(F.array_distinct(F.transform(kmers, lambda x: F.shiftright(x, PLACE_BITS))))
    return F.when(distinct == F.size(kmers), kmers).otherwise(number(kmers))


def signature(text: Column) -> Column:
    """``VALUES`` numbers for a text."""

    def kmers(words: Column) -> Column:
        kmer = lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, KMER)))
        return F.sort_array(F.transform(words, lambda word, i: kmer(word, i).bitwiseAND(~PLACES).bitwiseOR(i.cast("long"))))

    def values(ring: Column) -> Column:
        size = F.size(ring)
        merged = F.array_sort(F.concat(ring, F.lit(STARTS)))
        # Among the sorted k-mers and starting points, those before the k-th point are k points and the rest k-mers.
        points = F.array_compact(F.transform(merged, lambda x, i: F.when(x.bitwiseAND(PLACES) == PLACES, i)))

        def value(point: Column, k: Column) -> Column:
            chosen = F.transform(F.sequence(F.lit(0), F.lit(ORDERED - 1)), lambda j: F.get(ring, F.try_mod(point - k + j, size)))
            in_order = F.sort_array(F.transform(chosen, lambda x: F.struct(x.bitwiseAND(PLACES).alias("place"), F.shiftright(x, PLACE_BITS).alias("kmer"))))
            return F.hash(in_order["kmer"])

        return F.transform(points, value)

    return with_let(with_let(with_let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), kmers), numbered), values)


def as_text(values: Column) -> Column:
    """A signature as hex digits, eight for each value."""
    return F.array_join(F.transform(values, lambda x: F.lower(F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))), "")


def likeness(one: Column, other: Column) -> Column:
    """Share of values in which two signatures agree."""
    same = F.filter(F.arrays_zip(one.alias("a"), other.alias("b")), lambda x: x["a"] == x["b"])
    return F.size(same) / F.lit(float(VALUES))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Every row with ``columns`` of the next row by ``doc_id`` as ``next``; the last row gets the first.

    Ids are cut into runs at approximate quantiles, and each run is ordered by
    itself. A run's first row also joins the run before it, so that every row
    meets its successor and no task orders all ids.
    """
    count = docs.count()
    runs = max(1, count // max(RUN_ROWS, isqrt(count)))
    found = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", [i / runs for i in range(runs)], 20 * runs)).first()
    cuts = sorted({found[0], *found[1]}) if found[0] is not None else [0]
    # Two short searches instead of a long one: for the block of cuts, then for the place in it.
    width = max(1, int(len(cuts) ** 0.5))
    blocks = F.lit([cuts[i : i + width] for i in range(0, len(cuts), width)])
    doc = F.coalesce("doc_id", F.lit(cuts[0]))
    block = F.size(F.filter(blocks, lambda own: F.get(own, F.lit(0)) <= doc)) - 1
    place = F.size(F.filter(F.get(blocks, block), lambda cut: cut <= doc)) - 1
    run = block * width + place
    starts = F.get(F.get(blocks, block), place) == doc
    before = F.when(run > 0, run - 1).otherwise(len(cuts) - 1)
    dealt = F.array_compact(F.array(F.struct(run.alias("run"), F.lit(False).alias("guest")), F.when(starts, F.struct(before.alias("run"), F.lit(True).alias("guest")))))
    rows = docs.withColumn("__dealt", F.explode(dealt))
    order = Window.partitionBy("__dealt.run").orderBy("__dealt.guest", "doc_id", F.xxhash64(*columns))
    return rows.withColumn("next", F.lead(F.struct(*columns)).over(order)).filter("NOT __dealt.guest").drop("__dealt")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of an edited copy, and how alike they are.

    The edited copy swaps the last quarter of the text for the beginning of the
    next document's. One row per input row: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (likeness to the edited copy and to the next document, 0 to 1).
    Null texts count as empty; equal texts have equal fingerprints; the next of
    the last document is the first, and a single document is its own next. Other
    columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    signed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("signature", signature(F.col("text")))
    rows = with_next(signed, ["text", "signature"]).withColumn("n_chars", F.length("text").cast("long"))
    swapped = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - swapped), F.substring("next.text", F.lit(1), swapped))
    rows = rows.select("doc_id", "n_chars", "signature", F.col("next.signature").alias("next_signature"), edited.alias("edited"))
    rows = rows.withColumn("edited_signature", signature(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("signature")).alias("fingerprint"), as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next_signature")).alias("near_next"),
    )
