"""Byte-level BPE: encode texts to token ids and decode ids back to text.

A word's bytes form a doubly linked list of symbols. A priority queue holds its
mergeable pairs by merge rank; entries whose symbols have changed meanwhile are
stale and skipped. Decoding concatenates the vocabulary strings of the ids.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .batches import steps, texts_of

# How byte-level vocabularies split a text into words before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED_WORDS = 400_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary strings.

    Printable Latin-1 bytes stand for themselves; the others take the letters
    from code point 256 on, in byte order.
    """
    letters, extra = [], 256
    for byte in range(256):
        printable = 0x21 <= byte <= 0x7E or 0xA1 <= byte <= 0xFF and byte != 0xAD
        letters.append(chr(byte if printable else extra))
        extra += not printable
    return letters


class ByteBpe:
    """Vocabulary, merge ranks and special strings of a tokenizer definition in JSON."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocab = parts["model"]["vocab"]
        letters = byte_letters()
        byte_of = {letter: byte for byte, letter in enumerate(letters)}
        self.of_byte = [vocab[letter] for letter in letters]
        # Pairs of ids are keyed as one number, left * base + right.
        self.base = max(vocab.values()) + 1
        self.merges = {}
        for rank, merge in enumerate(parts["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocab[left] * self.base + vocab[right]] = (rank, vocab[left + right])
        self.strings = {i: bytes(byte_of[letter] for letter in token) for token, i in vocab.items() if all(x in byte_of for x in token)}
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.strings.update({i: token.encode() for token, i in self.special.items()})
        longest_first = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.special_pattern = regex.compile(f"({'|'.join(longest_first)})") if longest_first else None
        self.decimals = {i: str(i) for i in self.strings}
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        """Token ids; special strings inside the text become their own ids."""
        ids: list[int] = []
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        for i, part in enumerate(parts):
            if i % 2:
                ids.append(self.special[part])
                continue
            for word in WORD.findall(part):
                own = self.known.get(word)
                if own is None:
                    if len(self.known) >= REMEMBERED_WORDS:
                        self.known.clear()
                    own = self.known[word] = tuple(self.merge(word.encode()))
                ids += own
        return ids

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        size, base, merges = len(word), self.base, self.merges
        symbols = [self.of_byte[byte] for byte in word]
        before, after = list(range(-1, size - 1)), [*range(1, size), -1]
        # An entry is rank * size + place of the left symbol: lowest rank first, then leftmost.
        queue = [
            merges[pair][0] * size + i
            for i, pair in enumerate(left * base + right for left, right in zip(symbols, symbols[1:]))
            if pair in merges
        ]
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), size)
            j = after[i]
            merge = merges.get(symbols[i] * base + symbols[j]) if j >= 0 and symbols[i] >= 0 else None
            if merge is None or merge[0] != rank:
                continue  # stale: one of its symbols has merged with another
            symbols[i], symbols[j] = merge[1], -1
            after[i] = following = after[j]
            if following >= 0:
                before[following] = i
                if new := merges.get(merge[1] * base + symbols[following]):
                    heapq.heappush(queue, new[0] * size + i)
            if (previous := before[i]) >= 0 and (new := merges.get(symbols[previous] * base + merge[1])):
                heapq.heappush(queue, new[0] * size + previous)
        return [symbol for symbol in symbols if symbol >= 0]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_bpe(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encode_texts(docs: DataFrame, tokenizer_file: str, with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text and the text that they decode to.

    One row per input row: the id, ``n_tokens``, ``ids_sha256`` (of the decimal
    ids joined by commas), ``decoded_sha256`` and, unless ``with_ids`` is false,
    ``token_ids`` and ``decoded``. Null and empty texts have no ids; repeated
    rows and null ids are kept; other columns are not read. ``tokenizer_file`` is
    a byte-level BPE definition in JSON, sent to the tasks as text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256", *["token_ids", "decoded"] * with_ids]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(definition.value)
        for batch in batches:
            for start, end in steps(batch.column(1)):
                columns: list[list] = [[], [], [], [], []]
                for text in texts_of(batch.column(1).slice(start, end - start)):
                    ids = bpe.encode(text)
                    decoded = bpe.decode(ids)
                    row = (len(ids), _digest(",".join(map(bpe.decimals.__getitem__, ids))), _digest(decoded), ids, decoded)
                    for column, value in zip(columns, row if with_ids else row[:3]):
                        column.append(value)
                kinds = (pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), *(pa.array(c, kind) for c, kind in zip(columns, kinds))][: len(names)], names=names
                )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>, decoded string" * with_ids
    return docs.select(id_col, text_col).mapInArrow(encode, schema)
