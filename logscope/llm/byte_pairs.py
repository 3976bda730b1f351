"""Byte-level BPE tokens of whole texts, and texts from tokens.

A vocabulary gives each token a rank. A text is split into words; in each word
the neighbouring tokens whose union has the lowest rank merge, the leftmost
first, until no union is a token.

New words of ordinary length merge side by side, thousands at a time: each step
makes one union in every word that still has any.

Longer ones merge together. Their tokens form a linked list over the words' bytes.
Each rank has a bucket with the positions of unions that wait for it, and two
levels of bitmaps tell the lowest rank in use. So a word of any length, such as a
long run of encoded data, takes time in proportion to it.
"""

from __future__ import annotations

import base64
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How vocabularies of this kind split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of ASCII characters alone, which the standard library splits faster.
ASCII_WORDS = r"""'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""
#: After this many words a worker forgets those it hasn't met among the last as
#: many; longer words than this many characters aren't kept at all.
REMEMBERED, LONGEST = 400_000, 100
#: Words that are looked up, and merge if they are new, in one go.
TOGETHER = 500_000
#: Characters of a text from which its words are split off one by one.
LONG_TEXT = 1 << 20
#: Words of up to so many bytes merge side by side, so many at a time.
SHORT, SIDE_BY_SIDE = 128, 4000
#: Bits of a rank that the lower bitmaps tell apart.
LOW_BITS = 8
#: Instead of a rank where two tokens have no union; above all ranks.
NO_UNION = 1 << 40


class RankQueue:
    """Positions in buckets by rank; the bucket of the lowest rank comes first."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[int]] = {}
        self._low, self._high = {}, 0

    def open(self, rank: int, positions: list[int]) -> None:
        """Start the bucket of a rank that has none."""
        self.buckets[rank] = positions
        high = rank >> LOW_BITS
        self._low[high] = self._low.get(high, 0) | 1 << (rank & (1 << LOW_BITS) - 1)
        self._high |= 1 << high

    def pop(self) -> tuple[int, list[int]] | None:
        """The lowest rank and its positions in order; None when all are gone."""
        if not self._high:
            return None
        high = (self._high & -self._high).bit_length() - 1
        low = self._low[high]
        rank = high << LOW_BITS | (low & -low).bit_length() - 1
        self._low[high] = low = low & low - 1
        if not low:
            self._high &= self._high - 1
        positions = self.buckets.pop(rank)
        positions.sort()
        return rank, positions


def _byte_unions(data: bytes, gaps: bytearray, ranks: dict[bytes, int]) -> np.ndarray:
    """The rank of each byte's union with the next one; -1 if there is none."""
    table = np.full(1 << 16, -1)
    for token, rank in ranks.items():
        if len(token) == 2:
            table[token[0] << 8 | token[1]] = rank
    codes, gap = np.frombuffer(data, np.uint8).astype(np.int64), np.frombuffer(gaps, bool)
    return np.append(np.where(gap[:-1] | gap[1:], -1, table[codes[:-1] << 8 | codes[1:]]), -1)


def merged(words: list[bytes], ranks: dict[bytes, int]) -> Iterator[list[int]]:
    """The tokens of each word, all merged together.

    Before, between and after the words lies one position that is in no union.
    ``union`` has the rank of each token's union with the next one, or -1. A
    position in the queue whose union has changed since is out of date.
    """
    data = b"\0" + b"\0".join(words) + b"\0"
    gaps = bytearray(len(data))
    at = 0
    for word in words:
        gaps[at] = 1
        at += len(word) + 1
    gaps[at] = 1
    after, before = list(range(1, len(data) + 1)), list(range(-1, len(data) - 1))
    union = _byte_unions(data, gaps, ranks)
    waiting = RankQueue()
    order = np.argsort(union, kind="stable")
    found, starts = np.unique(union[order], return_index=True)
    for rank, positions in zip(found.tolist(), np.split(order, starts[1:])):
        if rank >= 0:
            waiting.open(rank, positions.tolist())
    union, buckets, find = union.tolist(), waiting.buckets, ranks.get
    while lowest := waiting.pop():
        rank, positions = lowest
        for done, left in enumerate(positions, 1):
            if union[left] != rank:
                continue
            right = after[left]
            after[left] = end = after[right]
            before[end] = left
            union[right] = union[left] = -1
            start = before[left]
            lower = False
            if not gaps[end]:
                new = find(data[left : after[end]])
                if new is not None:
                    union[left] = new
                    if new in buckets:
                        buckets[new].append(left)
                    else:
                        waiting.open(new, [left])
                        lower = new < rank
            if not gaps[start]:
                new = find(data[start:end])
                if new is None:
                    union[start] = -1
                else:
                    union[start] = new
                    if new in buckets:
                        buckets[new].append(start)
                    else:
                        waiting.open(new, [start])
                        lower |= new < rank
            if lower:  # it goes first; only the lowest rank's bucket can be in hand
                waiting.open(rank, positions[done:])
                break
    at = 1
    for word in words:
        end, tokens = at + len(word), []
        while at < end:
            tokens.append(ranks[data[at : after[at]]])
            at = after[at]
        yield tokens
        at = end + 1


class Unions:
    """The union of any two tokens, by their numbers, which are their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        # Bytes that are no tokens have numbers above these, as they may be part of one.
        self._tokens = max(ranks.values(), default=-1) + 1
        numbers = {bytes([byte]): self._tokens + byte for byte in range(256)} | ranks
        self._bytes = np.array([numbers[bytes([byte])] for byte in range(256)])
        self._nothing = self._tokens + 256
        unions = {}
        for token, rank in ranks.items():
            for at in range(1, len(token)):
                left, right = numbers.get(token[:at]), numbers.get(token[at:])
                if left is not None and right is not None:
                    unions[self._pair(left, right)] = rank
        self._pairs = pd.Index(np.fromiter(unions, np.int64, len(unions)))
        # The last one is for pairs that aren't found.
        self._ranks = np.array([*unions.values(), NO_UNION])

    def _pair(self, left, right):
        return left * (self._nothing + 1) + right

    def _of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(self._pair(left, right))]

    def merged(self, words: Sequence[bytes]) -> list[bytes]:
        """The tokens of each word as unsigned 32-bit little-endian integers.

        Each word is a column with a row per byte and an empty last row. A token
        stands in the row of its first byte; ``after`` and ``before`` have the
        rows of its neighbours. ``union`` has the rank of its union with the next
        token and, as the lower digit, its row: the least is the next to merge.
        """
        count, lengths = len(words), np.array([len(word) for word in words])
        rows = int(lengths.max()) + 1
        row = np.arange(rows)[:, None]
        letters = np.array(words, f"S{rows}").view(np.uint8).reshape(count, rows).T
        token = np.where(row < lengths, self._bytes[letters], self._nothing).ravel()
        union = self._of(token, np.append(token[count:], token[-count:])) * rows + np.repeat(row, count)
        after, before = np.repeat(row + 1, count), np.repeat((row - 1) % rows, count)
        columns = np.arange(count)
        while len(columns):
            least = union.reshape(rows, count).take(columns, axis=1).min(axis=0)
            open_ = least < NO_UNION
            columns = columns[open_]
            rank, left_row = np.divmod(least[open_], rows)
            left = left_row * count + columns
            right = after[left] * count + columns
            end_row, start_row = after[right], before[left]
            end, start = end_row * count + columns, start_row * count + columns
            token[left], token[right], union[right] = rank, self._nothing, NO_UNION * rows
            after[left], before[end] = end_row, left_row
            union[left] = self._of(rank, token[end]) * rows + left_row
            union[start] = self._of(token[start], rank) * rows + start_row
        by_word = token.reshape(rows, count).T
        kept = by_word != self._nothing
        tokens = by_word[kept]
        if (tokens >= self._tokens).any():
            raise KeyError("a byte that is no token")
        found, ends = tokens.astype("<u4").tobytes(), (4 * kept.sum(axis=1).cumsum()).tolist()
        return [found[start:end] for start, end in zip([0, *ends], ends)]


class Vocabulary:
    """A vocabulary given as lines of a token in base 64 and its rank."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._texts = np.full(max(self.ranks.values(), default=-1) + 1, None)
        for token, rank in self.ranks.items():
            self._texts[rank] = token
        self._split, self._split_ascii = regex.compile(WORDS), re.compile(ASCII_WORDS)
        # Tokens of words as unsigned 32-bit little-endian integers.
        self._known: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}

    @cached_property
    def _unions(self) -> Unions:
        """Only encoding needs them."""
        return Unions(self.ranks)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's tokens as unsigned 32-bit little-endian integers."""
        found: list[list[bytes]] = [[] for _ in texts]
        held: list[tuple[int, list[str]]] = []
        size = 0
        for i, text in enumerate(texts):
            for words in self._words(text):
                held.append((i, words))
                size += len(words)
                if size >= TOGETHER:
                    self._look_up(held, found)
                    held, size = [], 0
        self._look_up(held, found)
        return [b"".join(parts) for parts in found]

    def _words(self, text: str) -> Iterator[list[str]]:
        split = self._split_ascii if text.isascii() else self._split
        if len(text) < LONG_TEXT:
            yield split.findall(text)
            return
        words = (match[0] for match in split.finditer(text))
        while part := list(islice(words, TOGETHER)):
            yield part

    def _look_up(self, held: list[tuple[int, list[str]]], found: list[list[bytes]]) -> None:
        if len(self._known) > REMEMBERED:
            self._earlier, self._known = self._known, {}
        looked_up, missing = [], set()
        for i, words in held:
            parts = list(map(self._known.get, words))
            gaps = [at for at, part in enumerate(parts) if part is None]
            missing.update([words[at] for at in gaps])
            looked_up.append((i, words, parts, gaps))
        met = missing.intersection(self._earlier)
        self._known.update((word, self._earlier[word]) for word in met)
        new = list(missing - met)
        texts = [word.encode() for word in new]
        rest = []
        for word, text in zip(new, texts):
            if text in self.ranks:  # a whole token never splits
                self._known[word] = array("I", [self.ranks[text]]).tobytes()
            else:
                rest.append((word, text))
        rest.sort(key=lambda pair: len(pair[1]))
        short = bisect_right(rest, SHORT, key=lambda pair: len(pair[1]))
        for at in range(0, short, SIDE_BY_SIDE):
            own, data = zip(*rest[at : min(at + SIDE_BY_SIDE, short)])
            self._known.update(zip(own, self._unions.merged(data)))
        for (word, _), tokens in zip(rest[short:], merged([text for _, text in rest[short:]], self.ranks)):
            self._known[word] = array("I", tokens).tobytes()
        for i, words, parts, gaps in looked_up:
            for at in gaps:
                parts[at] = self._known[words[at]]
            found[i].append(b"".join(parts))
        for word in new:
            if len(word) > LONGEST:
                del self._known[word]

    def decode(self, tokens: bytes) -> bytes:
        return b"".join(self._texts[np.frombuffer(tokens, "<u4")].tolist())


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> Vocabulary:
    """Kept by a worker from one task to the next."""
    return Vocabulary(ranks)


def _encoded(texts: pa.Array, own: Vocabulary) -> pa.Array:
    found = []
    for at in range(0, len(texts), 1000):
        part = [(text.as_py() or b"").decode("utf-8", "replace") for text in texts[at : at + 1000]]
        found += own.encode(part)
    return pa.array(found, pa.binary())


def _decoded(tokens: pa.Array, own: Vocabulary) -> pa.Array:
    return pa.array([own.decode(part.as_py() or b"") for part in tokens], pa.binary())


def encode(text: Column, ranks: bytes) -> Column:
    """Tokens of ``text`` as unsigned 32-bit little-endian integers, in a binary.

    ``ranks`` is the content of a vocabulary file. NULL and empty texts have no
    tokens (an empty binary). No string stands for a special token. Bytes that
    aren't UTF-8 count as replacement characters.
    """

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return _encoded(texts, _vocabulary(ranks))

    return encoded(text.cast("binary"))


def decode(tokens: Column, ranks: bytes) -> Column:
    """The UTF-8 bytes that :func:`encode` made ``tokens`` from; NULL gives none.

    An integer that is no token of the vocabulary is an error.
    """

    @F.arrow_udf("binary")
    def decoded(tokens: pa.Array) -> pa.Array:
        return _decoded(tokens, _vocabulary(ranks))

    return decoded(tokens)


def encode_and_decode(text: Column, ranks: bytes) -> Column:
    """A struct of the ``tokens`` of :func:`encode` and what :func:`decode` makes of them, ``decoded``.

    Spark would encode each text twice for the two functions one after the other.
    """

    @F.arrow_udf("tokens binary, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        own = _vocabulary(ranks)
        tokens = _encoded(texts, own)
        return pa.StructArray.from_arrays([tokens, _decoded(tokens, own)], ["tokens", "decoded"])

    return both(text.cast("binary"))
