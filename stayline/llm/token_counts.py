"""Token counts of whole texts under a sentencepiece BPE model.

Merging is rank-synchronous: many words are held as one ragged numpy array of
symbols, and in every step each word merges its lowest-rank pair at the same
time. Words of earlier texts are remembered, so only new words are merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .batches import steps, texts_of

SPACE = "▁"
NEVER = np.iinfo(np.int32).max
# A word is a run of spaces with the text up to the next space or line break: no piece spans two words.
WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
REMEMBERED_WORDS = 600_000


class MergeTable:
    """Vocabulary pieces as symbol numbers, with the rank and result of every mergeable pair."""

    def __init__(self, pieces: list[str], scores: list[float]):
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in pieces):
            raise ValueError("the vocabulary has pieces that span words")
        self.symbols = {piece: i for i, piece in enumerate(pieces)}
        for piece in pieces:
            for char in piece:
                self.symbols.setdefault(char, len(self.symbols))
        self.n_pieces, self.size = len(pieces), len(self.symbols)
        # Equal scores share a rank; the leftmost pair then goes first.
        ranks = np.unique(-np.asarray(scores), return_inverse=True)[1]
        pairs = {}
        for i, piece in enumerate(pieces):
            for cut in range(1, len(piece)):
                left, right = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = (ranks[i], i)
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k][0] for k in self.keys.tolist()] + [NEVER], np.int32)
        self.results = np.array([pairs[k][1] for k in self.keys.tolist()] + [-1], np.int32)
        self.known: dict[str, int] = {}
        self.of_char = np.full(0x110000, -1, np.int32)
        for symbol, i in self.symbols.items():
            if len(symbol) == 1:
                self.of_char[ord(symbol)] = i

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair in ``ranks`` and ``results``; the last entry where none merges."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.keys, wanted)
        at[at == len(self.keys)] = 0
        found = (left >= 0) & (right >= 0)
        if len(self.keys):
            found &= self.keys[at] == wanted
        return np.where(found, at, len(self.keys))

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of every word; a character outside the vocabulary costs its UTF-8 bytes."""
        counts = np.zeros(len(words), np.int64)
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbols = self.of_char[chars]
        n_bytes = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
        cost = np.where((symbols >= 0) & (symbols < self.n_pieces), 1, n_bytes)
        pair = self._pairs(symbols, word)
        while len(symbols):
            rank = self.ranks[pair]
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(word)])
            lowest = np.minimum.reduceat(rank, starts)
            if (done := lowest == NEVER).any():
                over = np.repeat(done, lengths)
                counts += np.bincount(word[over], cost[over], len(words)).astype(np.int64)
                symbols, word, pair, cost, rank = (x[~over] for x in (symbols, word, pair, cost, rank))
                if not len(symbols):
                    break
                lowest, lengths = lowest[~done], lengths[~done]
            at = self._apart(np.flatnonzero(rank == np.repeat(lowest, lengths)), symbols, word, pair, rank)
            symbols[at] = self.results[pair[at]]
            cost[at] = 1
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            merged = np.zeros(len(symbols), bool)
            merged[at] = True
            symbols, word, pair, cost, merged = (x[keep] for x in (symbols, word, pair, cost, merged))
            merged[:-1] |= merged[1:]
            changed = np.flatnonzero(merged)
            pair[changed] = self._pairs(symbols, word, changed)
        return counts

    def _pairs(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        at = np.arange(len(symbols)) if at is None else at
        following = np.minimum(at + 1, len(symbols) - 1)
        right = np.where((word[following] == word[at]) & (following > at), symbols[following], -1)
        return self.find(symbols[at], right)

    def _apart(self, at, symbols, word, pair, rank) -> np.ndarray:
        """The lowest pairs that may merge in one step as if merged one by one from the left.

        Every word merges its leftmost one. Its further ones join in where they
        don't overlap and no merge makes a new pair that would come first.
        """
        first = np.r_[True, word[at[1:]] != word[at[:-1]]]
        if first.all():
            return at
        run = np.flatnonzero(np.r_[True, (at[1:] != at[:-1] + 1) | first[1:]])
        in_run = np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))
        at, first = at[in_run % 2 == 0], first[in_run % 2 == 0]
        made = self.results[pair[at]]
        last = len(symbols) - 1
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, last)
        left = np.where((at > 0) & (word[before] == word[at]), symbols[before], -1)
        follows = np.r_[False, at[1:] == at[:-1] + 2] & ~first
        left[follows] = made[np.flatnonzero(follows) - 1]
        right = np.where((at + 2 <= last) & (word[after] == word[at]), symbols[after], -1)
        sooner = np.minimum(self.ranks[self.find(left, made)], self.ranks[self.find(made, right)]) <= rank[at]
        return at[first | ~np.isin(word[at], word[at[sooner]])]


@lru_cache(maxsize=2)
def merge_table(model: bytes) -> MergeTable:
    """The table of a serialized sentencepiece model."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    special = (processor.is_control, processor.is_unknown, processor.is_byte, processor.is_unused)
    ids = [i for i in range(processor.get_piece_size()) if not any(kind(i) for kind in special)]
    return MergeTable([processor.id_to_piece(i) for i in ids], [processor.get_score(i) for i in ids])


def count_texts(texts: list[str], table: MergeTable) -> list[int]:
    """Tokens of every text; the table remembers the counts of words seen before."""
    words = [WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
    known = table.known
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    new = list(set().union(*words).difference(known))
    known.update(zip(new, table.count(new).tolist()))
    return [sum(map(known.__getitem__, own)) for own in words]


def count_tokens(docs: DataFrame, model_file: str, over: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every whole text, without begin or end tokens.

    One row per input row: the id, ``n_bytes``, ``n_tokens`` and ``over_limit``
    (more than ``over`` tokens). Null and empty texts have none; repeated rows
    and null ids are kept; other columns are not read. ``model_file`` is a
    sentencepiece BPE model with identity normalization; it is read once and
    sent to the tasks (its size is that of a vocabulary).
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merge_table(model.value)
        for batch in batches:
            for start, end in steps(batch.column(1)):
                texts = texts_of(batch.column(1).slice(start, end - start))
                tokens = np.array(count_texts(texts, table), np.int64)
                sizes = [len(text.encode()) for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(sizes, pa.int64()), pa.array(tokens), pa.array(tokens > over)],
                    names=[id_col, "n_bytes", "n_tokens", "over_limit"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
