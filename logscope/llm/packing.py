"""Pack tokenized documents into training sequences of a fixed length.

Online best-fit with bounded space: each task keeps a fixed number of open
sequences and puts every piece into the one whose free space it fills best.
The free spaces in use are the bits of one integer, so the best fit is its
lowest bit above the piece's length. When a new sequence is needed and all
places are taken, the fullest one closes.

Documents are tokenized and packed in the same pass over their partition, so
nothing is shuffled and memory doesn't depend on the input's size.
"""

from __future__ import annotations

import base64
import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE vocabularies of this kind split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose tokens a worker remembers.
REMEMBERED = 400_000
#: Documents whose pieces are placed together, the longest first.
BATCH = 1000

PIECES = (
    "doc_id long, piece int, start long, length long, tokens binary, sequence_id long, offset long"
)


class _OddSpace(Exception):
    """White space that may be one token with its neighbours."""


class _Words(dict):
    """Tokens of words, as unsigned 32-bit little-endian integers."""

    def __init__(self, encoding: tiktoken.Encoding, lead: str):
        self._encoding, self._lead = encoding, lead

    def __missing__(self, word: str) -> bytes:
        if not word or word != word.strip():
            raise _OddSpace
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = tokens = _packed(self._encoding.encode_ordinary(self._lead + word))
        return tokens


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class TextEncoder:
    """Encodes texts with a byte-level BPE vocabulary given as token ranks.

    A single space or line break between two words always starts a token, so
    each word is encoded once and looked up from then on. ``special`` maps texts
    that are one token by themselves to their ids.
    """

    def __init__(self, ranks: bytes, special: dict[str, int] | None = None):
        self._special = {text: _packed([token]) for text, token in (special or {}).items()}
        longest_first = sorted(map(re.escape, self._special), key=len, reverse=True)
        self._marks = re.compile(f"({'|'.join(longest_first)})") if self._special else None
        pairs = (line.split() for line in ranks.splitlines() if line)
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
            special_tokens={},
        )
        self._first, self._later = _Words(self._encoding, ""), _Words(self._encoding, " ")
        self._break = _packed(self._encoding.encode_ordinary("\n"))

    def encode(self, text: str) -> bytes:
        if self._marks and self._marks.search(text):
            parts = self._marks.split(text)
            return b"".join([self._special.get(part) or self._plain(part) for part in parts if part])
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        try:
            return self._break.join([self._line(line.split(" ")) for line in text.split("\n")])
        except _OddSpace:
            return _packed(self._encoding.encode_ordinary(text))

    def _line(self, words: list[str]) -> bytes:
        return self._first[words[0]] + b"".join(map(self._later.__getitem__, words[1:]))


@lru_cache(maxsize=1)
def _encoder(ranks: bytes, special: tuple[tuple[str, int], ...]) -> TextEncoder:
    """Kept by a worker from one task to the next."""
    return TextEncoder(ranks, dict(special))


def special_tokens(tokenizer_path: str) -> dict[str, int]:
    """The texts that a tokenizer's JSON file lists as tokens of their own, with their ids."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class OpenSequences:
    """A bounded number of open sequences, found by their free space."""

    def __init__(self, length: int, places: int):
        self._length, self._places = length, places
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self._free, self._open, self._next = 0, 0, 0

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``size`` tokens."""
        fitting = self._free >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self._length, self._next
            self._next += 1
            if self._open == self._places:
                self._take((self._free & -self._free).bit_length() - 1)
        if free > size:
            self._by_free[free - size].append(sequence)
            self._free |= 1 << (free - size)
            self._open += 1
        return sequence, self._length - free

    def _take(self, free: int) -> int:
        held = self._by_free[free]
        sequence = held.pop()
        self._open -= 1
        if not held:
            self._free ^= 1 << free
        return sequence


def pieces_of(size: int, length: int) -> Iterator[tuple[int, int]]:
    """Start and length of the pieces of a document of ``size`` tokens.

    Only a document longer than a sequence is cut, and only its first piece
    is shorter than one, so that a single piece is left to fit in.
    """
    start, end = 0, size % length or min(size, length)
    while start < size:
        yield start, end - start
        start, end = end, end + length


def pack_documents(
    docs: DataFrame,
    ranks_path: str,
    length: int = 2048,
    end_id: int = 0,
    open_sequences: int = 2048,
    special: dict[str, int] | None = None,
) -> DataFrame:
    """One row per piece of a document, with its tokens and its place.

    ``ranks_path`` is a vocabulary file of token ranks, read here and sent to
    the tasks. ``special`` has the ids of texts that are one token wherever they
    stand, as from :func:`special_tokens`; without it they are ordinary text.
    Each document's tokens are followed by ``end_id``. ``tokens``
    holds unsigned 32-bit little-endian integers. A NULL or empty text is a
    document of ``end_id`` alone, repeated rows are packed each on its own, and
    an empty table gives no pieces. Sequence numbers are unique, not dense.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    end, marks = _packed([end_id]), tuple((special or {}).items())
    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
         ("tokens", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequences = _encoder(ranks, marks), OpenSequences(length, open_sequences)
        first_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                pieces = []
                part = batch.slice(at, BATCH)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    tokens = encoder.encode((text.as_py() or b"").decode("utf-8", "replace")) + end
                    for piece, (start, size) in enumerate(pieces_of(len(tokens) // 4, length)):
                        pieces.append((doc_id, piece, start, size, tokens[start * 4 : (start + size) * 4]))
                pieces.sort(key=lambda piece: -piece[3])
                places = [sequences.place(piece[3]) for piece in pieces]
                rows = [(*piece, first_id + place[0], place[1]) for piece, place in zip(pieces, places)]
                columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(pack, PIECES)
