"""Find phrases: words that stand together more often than chance would have it.

Texts are cut where their own words say so: after certain pairs of words, a new
chunk starts, whatever comes before. Repeated passages therefore give the same
chunks wherever they stand. Neighbouring chunks overlap by one word less than
the longest phrase, and a phrase belongs to the chunk in which it starts before
that overlap, so it is counted once. Chunks go into a dictionary with their
frequencies, and phrases are counted inside distinct chunks only.

Most phrases are rare, and their text is never shuffled. Hashes are counted
first: those of words, then those of pairs of frequent words, and so on, as a
phrase can't be more frequent than its parts. Each length leaves a table of bits
that tells which phrases may be frequent. Only these are counted by their text,
which makes the counts exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.frames import stored
from logscope.llm.shares import PACKS, SHARES, packed, unpacked

#: Words between two cuts, on average.
CHUNK = 32
#: Bytes of chunks whose phrases are counted in one go.
BLOCK = 1 << 24
#: Bits of the table that tells frequent phrases (its size is 2 ** BITS). More phrases let more others pass.
BITS = 26
#: Copies of a frequent word's count, so that its many phrases are shared among tasks.
COPIES = 16

_STOP = b". "
_STOPS = re.compile(rb"[.,;:!?\n-\r][.,;:!?\n-\r ]*")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t", b"abcdefghijklmnopqrstuvwxyz ")
_PRIME = np.uint64(0x9E3779B97F4A7C15)
#: A number for each byte.
_VALUES = np.arange(1, 257, dtype=np.uint64) ** np.uint64(9) * _PRIME


def _joined(hashes: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases from those of their words."""
    joined = np.full(len(hashes[0]), 1, np.uint64)
    for word in hashes:
        joined = (joined ^ word) * _PRIME
        joined ^= joined >> np.uint64(32)
    return joined


def _places(text: bytes) -> np.ndarray:
    """Where each word of ``text`` starts, and where the last one ends.

    A space follows every word and counts as part of it.
    """
    return np.append(0, np.flatnonzero(np.frombuffer(text, np.uint8) == 32) + 1)


def _powers(factor: int, length: int) -> np.ndarray:
    return np.full(length, factor, np.uint64).cumprod()


def _hashes(text: bytes, places: np.ndarray) -> np.ndarray:
    """A hash of each word: the sum of its letters' values times rising powers of a prime."""
    letters = np.frombuffer(text, np.uint8)
    hashes = np.empty(len(places) - 1, np.uint64)
    rising = falling = _powers(1, 0)
    for at in range(0, len(hashes), 1 << 14):
        own = places[at : at + (1 << 14) + 1]
        start, end = int(own[0]), int(own[-1])
        if end - start > len(rising):
            rising, falling = _powers(int(_PRIME), end - start), _powers(pow(int(_PRIME), -1, 1 << 64), end - start)
        sums = np.append(np.uint64(0), (_VALUES[letters[start:end]] * rising[: end - start]).cumsum())[own - start]
        hashes[at : at + (1 << 14)] = (sums[1:] - sums[:-1]) * falling[own[:-1] - start]
    return hashes ^ (hashes >> np.uint64(32))


def _spaced(text: bytes, end: bytes) -> bytes:
    """Lower-case words and full stops, with one space between them."""
    text = _STOPS.sub(b" . ", text.translate(_LOWER)).strip(b" ")
    if b"  " in text:
        text = b" ".join(text.split())
    return text + b" " + end if text else end


def _chunks(texts: list[bytes], overlap: int) -> tuple[np.ndarray, list[bytes]]:
    """Overlapping chunks, and the number of the text that each is from.

    A chunk has words and full stops, separated by spaces.
    """
    spaced = [_spaced(text, _STOP * overlap) for text in texts]
    joined = b"".join(spaced)
    places = _places(joined)
    hashes = _hashes(joined, places)
    ends = np.fromiter((text.count(b" ") for text in spaced), np.int64, len(spaced)).cumsum()
    windows = _joined([hashes[i : len(hashes) - overlap + 1 + i] for i in range(overlap)])
    cut = np.zeros(len(places), bool)
    cut[: len(windows)] = (windows >> np.uint64(20)) % np.uint64(CHUNK) == 0
    for i in range(overlap):
        cut[ends - i] = False
    last = np.zeros(len(cut), bool)
    last[ends - overlap] = True
    cut |= last
    cut[np.append(0, ends)] = True
    cuts = np.flatnonzero(cut)
    own = ~last[cuts[:-1]]
    starts, stops = cuts[:-1][own], cuts[1:][own]
    slices = zip(places[starts].tolist(), (places[stops + overlap] - 1).tolist())
    return np.searchsorted(ends, starts, "right"), [joined[a:b] for a, b in slices]


def chunk_dictionary(docs: DataFrame, group: Column, longest: int) -> DataFrame:
    """``group, chunk, copies``: the distinct chunks of each group's texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                owners, chunks = _chunks([text or b"" for text in part.column(1).to_pylist()], longest - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owners)), pa.array(chunks, pa.binary())], names=["group", "chunk"]
                )

    texts = docs.select(group.cast("string").alias("group"), F.col("text").cast("binary").alias("text")).where("group is not null")
    chunks = texts.mapInArrow(cut, "group string, chunk binary")
    return chunks.groupBy("group", "chunk").agg(F.count("*").alias("copies"))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each different key, in order of the keys, and the sum of its counts."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
    return order[new], np.add.reduceat(counts[order], new) if len(new) else np.zeros(0, np.int64)


def _test(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the table holds each key. Each byte's first bit is its lowest."""
    keys = keys >> np.uint64(64 - BITS)
    return bits[(keys >> np.uint64(3)).astype(np.int64)] >> (keys & np.uint64(7)).astype(np.uint8) & 1 == 1


class _Phrases:
    """The phrases of one group's chunks that start before the chunks' overlaps."""

    def __init__(self, group: str, chunks: list[bytes], copies: np.ndarray, overlap: int):
        self.text = b" ".join([*chunks, b""])
        self.ends = _places(self.text)
        self.hashes = _hashes(self.text, self.ends) ^ np.uint64(xxhash.xxh64_intdigest(group.encode(), 7))
        lengths = np.fromiter((chunk.count(b" ") + 1 for chunk in chunks), np.int64, len(chunks))
        self.copies = np.repeat(copies, lengths)
        self.word = np.frombuffer(self.text, np.uint8)[self.ends[:-1]] != _STOP[0]
        start = self.word.copy()
        for i in range(1, overlap + 1):
            start[lengths.cumsum() - i] = False
        self.starts = np.flatnonzero(start)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """The number of each word, and the different words."""
        buffers = [None, pa.py_buffer(self.ends), pa.py_buffer(self.text)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.word), buffers).dictionary_encode()
        return words.indices.to_numpy().astype(np.int64), words.dictionary.cast(pa.binary())

    def places(self, size: int) -> np.ndarray:
        at = self.starts
        for i in range(1, size):
            at = at[self.word[at + i]]
        return at

    def keys(self, at: np.ndarray, size: int) -> np.ndarray:
        return _joined([self.hashes[at + i] for i in range(size)])

    def hashed(self, size: int, shorter: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes and counts of the phrases whose parts of one word less may be frequent."""
        at = self.places(size)
        if shorter is not None:
            for shift in (0, 1):
                at = at[_test(shorter, self.keys(at + shift, size - 1))]
        keys = self.keys(at, size)
        first, counts = _summed(keys, self.copies[at])
        return keys[first], counts

    def counted(self, tables: list[np.ndarray]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Texts and counts of the phrases that may be frequent, for each size."""
        ids, words = self.numbered()
        for size, frequent in enumerate(tables, 1):
            at = self.places(size)
            at = at[_test(frequent, self.keys(at, size))]
            keys = ids[at]
            for i in range(1, size):
                if i > 1:
                    keys = np.unique(keys, return_inverse=True)[1]
                keys = keys * len(words) + ids[at + i]
            first, counts = _summed(keys, self.copies[at])
            parts = [words.take(pa.array(ids[at[first] + i])) for i in range(size)]
            yield pc.binary_slice(pc.binary_join_element_wise(*parts, b""), 0, -1), counts


def _phrases(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[str, _Phrases]]:
    for block in _blocks(batches):
        for name in block.column(0).unique().to_pylist():
            own = block.filter(pc.equal(block.column(0), name))
            yield name, _Phrases(name, own.column(1).to_pylist(), own.column(2).to_numpy(), longest - 1)


def frequent_phrases(chunks: DataFrame, size: int, longest: int, least: int, shorter: np.ndarray | None) -> np.ndarray:
    """Table of bits in which every phrase of ``size`` words found ``least`` times sets its own.

    ``shorter`` is the table of the phrases one word shorter, or None for single
    words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, phrases in _phrases(batches, longest):
            yield packed(*phrases.hashed(size, shorter))

    def mark(share: pa.Table) -> pa.Table:
        keys, counts = unpacked(share)
        first, counts = _summed(keys, counts)
        bits = np.zeros(1 << (BITS - SHARES), bool)
        bits[(keys[first[counts >= least]] >> np.uint64(64 - BITS)).astype(np.int64) % len(bits)] = True
        part = np.packbits(bits, bitorder="little").tobytes()
        return pa.table({"share": share["share"][:1].combine_chunks(), "bits": pa.array([part], pa.binary())})

    # Each share has its own part of the table.
    shares = chunks.mapInArrow(count, PACKS).groupBy("share").applyInArrow(mark, "share int, bits binary").collect()
    table = np.zeros((1 << SHARES, 1 << (BITS - SHARES - 3)), np.uint8)
    for share, bits in shares:
        table[share] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def phrase_counts(chunks: DataFrame, longest: int, least: int) -> DataFrame:
    """``group, size, phrase, count`` of phrases of up to ``longest`` words found ``least`` times.

    The count of all words comes with them as that of an empty phrase of size 0.
    """
    tables: list[np.ndarray] = []
    for size in range(1, longest + 1):
        tables.append(frequent_phrases(chunks, size, longest, least, tables[-1] if tables else None))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, phrases in _phrases(batches, longest):
            total = phrases.copies[phrases.starts].sum()
            found = [(pa.array([b""], pa.binary()), np.array([total], np.int64))]
            for size, (texts, counts) in enumerate(chain(found, phrases.counted(tables))):
                same = [pa.repeat(pa.scalar(name, pa.string()), len(counts)), pa.repeat(pa.scalar(size, pa.int32()), len(counts))]
                yield pa.RecordBatch.from_arrays([*same, texts, pa.array(counts)], names=["group", "size", "phrase", "count"])

    found = chunks.mapInArrow(count, "group string, size int, phrase binary, count long")
    total = found.groupBy("group", "size", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    return stored(total.withColumn("phrase", F.col("phrase").cast("string")), "phrases")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until they hold ``BLOCK`` bytes."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held).combine_chunks()


def collocations(
    docs: DataFrame, group: Column, longest: int = 3, least: int = 10, top: int = 2000, absorbed: int = 50
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each group's texts.

    ``docs`` has ``text``. A-Z count as a-z, and a phrase doesn't reach over a
    line break or any of ``.,;:!?``. A phrase found ``a`` times is cut in two
    where that gives the lowest score, ``1000000 * a * a / (l * r)`` with the
    counts of both parts, rounded down (the first such cut). Phrases found less
    than ``least`` times are left out, and so are those that lie in a longer one
    with at least ``absorbed`` percent of their count.

    Columns: ``group, rank, phrase, a, l, r, n, score``; ``n`` is the number of
    all words in the group. Equal scores are ordered by ``a``, then by phrase. A
    NULL text is empty, texts without a group take no part, repeated rows count
    each, and an empty table gives an empty result. Scores are exact for counts
    up to 10 ** 15.
    """
    chunks = stored(chunk_dictionary(docs, group, longest), "chunks")
    counted = phrase_counts(chunks, longest, least)
    phrases = counted.where("size > 1")

    # The hash comes first in the keys, as rows are sorted by it faster than by text.
    def key(phrase: str, copy: Column) -> Column:
        return F.xxhash64("group", phrase, copy)

    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("size") == 1, COPIES - 1).otherwise(0)))
    parts = counted.where("size > 0").select("group", "phrase", "count", copy.alias("copy"))

    def counts_of(part: str, count: str) -> DataFrame:
        return parts.select(
            key("phrase", F.col("copy")).alias(f"{count}_key"), "group", F.col("phrase").alias(part), F.col("count").alias(count)
        )

    def own_copy(words: Column) -> Column:
        return F.when(words == 1, F.pmod(F.xxhash64("phrase"), F.lit(COPIES)).cast("int")).otherwise(0)

    cuts = phrases.select(
        "group", "phrase", "size", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    ).select(
        "*",
        F.expr("substring_index(phrase, ' ', cut)").alias("first"),
        F.expr("substring_index(phrase, ' ', cut - size)").alias("rest"),
    ).select(
        "*",
        key("first", own_copy(F.col("cut"))).alias("l_key"),
        key("rest", own_copy(F.col("size") - F.col("cut"))).alias("r_key"),
    )

    def scored_cut(cut: int) -> Column:
        score = F.expr(f"(cast(a AS decimal(38, 0)) * a * 1000000) div (cast(l{cut} AS decimal(38, 0)) * r{cut})")
        found = F.struct(score.alias("score"), F.lit(cut).alias("cut"), F.col(f"l{cut}").alias("l"), F.col(f"r{cut}").alias("r"))
        return F.when(F.col(f"l{cut}").isNotNull(), found)

    sizes = range(1, longest)
    scored = (
        cuts.join(counts_of("first", "l"), ["l_key", "group", "first"])
        .join(counts_of("rest", "r"), ["r_key", "group", "rest"])
        .groupBy("group", "phrase", "a")
        .agg(*[F.max(F.when(F.col("cut") == cut, F.col(side))).alias(f"{side}{cut}") for cut in sizes for side in "lr"])
        .select("group", "phrase", "a", F.array_min(F.array(*map(scored_cut, sizes))).alias("best"))
    )

    def within(size: int) -> Column:
        """All phrases of ``size`` words inside a longer one."""
        starts = F.sequence(F.lit(1), F.col("size") - size + 1)
        inside = F.transform(starts, lambda at: F.array_join(F.slice(F.split("phrase", " "), at, size), " "))
        return F.when(F.col("size") > size, inside).otherwise(F.expr("cast(array() AS array<string>)"))

    if longest > 2:
        inside = F.explode(F.concat(*[within(size) for size in range(2, longest)]))
        longer = phrases.select("group", "count", inside.alias("phrase")).groupBy("group", "phrase").agg(F.max("count").alias("longer"))
        scored = scored.join(longer, ["group", "phrase"], "left").where(
            F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed)
        )
    order = Window.partitionBy("group").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counted.where("size = 0").select("group", F.col("count").alias("n"))
    return ranked.join(totals, "group").select("group", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")
