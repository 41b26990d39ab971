"""Packing of tokenized documents into windows of equal length.

Documents are cut into pieces of at most one window. The pieces are dealt to
groups of bounded size, and each group is spread over windows by multiway
Karmarkar-Karp differencing: partial partitions are merged so that the fullest
windows of one meet the emptiest of the other. If a window still holds more than
its capacity, the group gets one window more.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import cut_lineage, steps, texts_of
from .byte_bpe import byte_letters

WINDOW = 2048
END_ID = 1
GROUP_PIECES = 1024
REMEMBERED_WORDS = 200_000
# Ends a word of letters, which cannot hold it.
MARK = "\x01"
# A full stop or comma that ends a word: a token border, so the word can be looked up without it.
STOP = re.compile(r"(?<=[a-z])([.,])(?= |$)")
PIECES = "start long, length long, ids_crc32 long, doc_tokens long"


class WordIds:
    """Little-endian ids of texts, for tokenizers that ignore case and white space.

    Such a tokenizer never joins words, so each word is tokenized once and remembered.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters_only, self.ids, self.ends_word = self._fast_merger(json.loads(definition)["model"])
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [self._words(text) for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list(set().union(*words).difference(self.known))
        plain = [word for word in new if word.isalpha() and word == word.lower() and unicodedata.is_normalized("NFC", word)]
        tokens = np.array(self.letters_only.encode_ordinary("".join(word + MARK for word in plain)), np.int64)
        ids, start = self.ids[tokens].tobytes(), 0
        for word, end in zip(plain, (4 * np.flatnonzero(self.ends_word[tokens]) + 4).tolist()):
            self.known[word] = ids[start:end]
            start = end
        for word in new:
            if word not in self.known:
                self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, own)) for own in words]

    def _words(self, text: str) -> list[str]:
        if "<|" not in text:  # special strings are matched with their case
            text = text.encode().lower().decode()
        return STOP.sub(r" \1", text.replace("\n", " ")).split(" ")

    @staticmethod
    def _fast_merger(model: dict) -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray]:
        """The same merges in a faster library, the ids of its tokens, and which of them end a word.

        The byte MARK takes the place of the word-end suffix; it joins the last
        byte before anything else merges.
        """
        letters, vocab, suffix = byte_letters(), model["vocab"], model["end_of_word_suffix"]
        byte_of = {letter: bytes([byte]) for byte, letter in enumerate(letters)}
        ids = {bytes([byte]): vocab[letter] for byte, letter in enumerate(letters)}
        ids |= {bytes([byte]) + MARK.encode(): vocab[letter + suffix] for byte, letter in enumerate(letters)}
        for merge in model["merges"]:
            token = "".join(merge.split(" ") if isinstance(merge, str) else merge)
            end = MARK.encode() if token.endswith(suffix) else b""
            ids[b"".join(map(byte_of.__getitem__, token.removesuffix(suffix))) + end] = vocab[token]
        ranks = {token: rank for rank, token in enumerate(ids)}
        encoding = tiktoken.Encoding("words", pat_str=f"[^{MARK}]*{MARK}", mergeable_ranks=ranks, special_tokens={})
        return encoding, np.array([*ids.values()], "<u4"), np.array([token.endswith(MARK.encode()) for token in ids])


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, window: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Pieces of every document's ids, of ``window`` ids each but for the last."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_ids(definition.value)
        for batch in batches:
            for first, last in steps(batch.column(1)):
                rows = []
                for i, ids in enumerate(tokenizer.encode(texts_of(batch.column(1).slice(first, last - first))), first):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        piece = ids[4 * start : 4 * (start + window)]
                        rows.append((i, start, len(piece) // 4, zlib.crc32(piece), total))
                at, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), *(pa.array(c, pa.int64()) for c in columns)],
                    names=[id_col, "start", "length", "ids_crc32", "doc_tokens"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(cut, f"`{id_col}` {kind}, {PIECES}")


def difference(lengths: list[int], n_windows: int) -> np.ndarray:
    """A window for every piece, by Karmarkar-Karp differencing over ``n_windows`` sums."""
    nodes: list[tuple] = []
    queue = []
    for i, length in enumerate(lengths):
        sums = np.zeros(n_windows, np.int64)
        sums[0] = length
        nodes.append((i, None, None))
        queue.append((-length, i, sums))
    heapq.heapify(queue)
    while len(queue) > 1:
        _, one, a = heapq.heappop(queue)
        _, other, b = heapq.heappop(queue)
        sums = a + b[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heappush(queue, (int(sums[-1] - sums[0]), len(nodes), sums))
        nodes.append((one, other, order.astype(np.int32)))
    windows = np.zeros(len(lengths), np.int64)
    places = {len(nodes) - 1: np.arange(n_windows, dtype=np.int32)}
    for i in range(len(nodes) - 1, -1, -1):
        one, other, order = nodes[i]
        own = places.pop(i)
        if other is None:
            windows[i] = own[0]
        else:
            place = np.empty_like(own)
            place[order] = own
            places[one], places[other] = place, place[::-1]
    return windows


def fill_windows(lengths: np.ndarray, window: int) -> np.ndarray:
    """A window number for every piece; no window gets more than ``window`` ids."""
    windows = np.zeros(len(lengths), np.int64)
    part = np.flatnonzero(lengths < window)
    n = -(-int(lengths[part].sum()) // window)
    while len(part):
        windows[part] = difference(lengths[part].tolist(), n)
        if np.bincount(windows[part], lengths[part]).max() <= window:
            break
        n += 1
    whole = lengths >= window
    windows[whole] = n + np.arange(whole.sum())
    return windows


def pack_documents(
    docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where each piece of each document lies in windows of ``window`` tokens.

    One row per piece: the id, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (of its little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place there). Every document ends with
    ``end_id``, so null and empty texts give one piece of one id; an empty table
    gives no rows. Repeated rows are packed as often as they occur. Pieces are
    dealt to groups by hash, so neither a large document nor a large source
    meets in one task.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer_file, window, end_id, id_col, text_col))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "ids_crc32", "start"], ascending=False, kind="stable", ignore_index=True)
        windows = fill_windows(rows["length"].to_numpy(), window)
        rows["sequence_id"] = (key[0] << 32) + windows
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows.drop(columns="__group")

    kind = docs.schema[id_col].dataType.simpleString()
    dealt = pieces.withColumn("__group", F.pmod(F.xxhash64(id_col, "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("__group").applyInPandas(pack, f"`{id_col}` {kind}, {PIECES}, sequence_id long, offset long")
