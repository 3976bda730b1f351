"""Remove lines that repeat, exactly or nearly, across a corpus.

Every line gets a MinHash signature of its character shingles. Lines that share
a band of it are candidates; their whole shingle sets are then compared, band by
band, and union-find joins the similar ones into groups, of which one line stays.
Several bands often hold the same lines, which are then compared once. Shingles
are compared as hashes of 64 bits.

Bands are shuffled in packs, and only lines with candidates, sorted out by a
Bloom filter, travel with their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.bloom import BlockedBloom
from logscope.llm.components import connected_components
from logscope.llm.frames import document_key, stored, whole_row
from logscope.llm.shares import PACKS, packed, unpacked

#: Characters of a shingle, and the similarity from which lines are the same.
#: Shorter lines have no shingle to compare, so they are no duplicates.
SHINGLE, SIMILARITY = 8, 0.8
#: At a similarity of 0.8, these bands find 99.5 % of pairs.
BANDS, ROWS = 10, 4
#: Lines of one band that are compared in one go.
BLOCK = 1000
#: Bits of the outline by which most lines that differ are told apart.
OUTLINE = 2048

_LINE = "key_id long, key_hash long, line_no int, line long, bands array<long>"
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_PRIME = 0x9E3779B97F4A7C15


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle, and the number of the line that it is from."""
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    hashes = np.frombuffer("".join(lines).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    width = 1
    while width < SHINGLE:  # a hash of twice the width from two neighbours
        hashes = hashes[:-width] * np.uint64(pow(_PRIME, width, 1 << 64)) + hashes[width:]
        width *= 2
    line = np.repeat(np.arange(len(lines)), sizes)
    inside = line[: len(hashes)] == line[SHINGLE - 1 :]
    return _mixed(hashes[inside]), line[: len(hashes)][inside]


def line_bands(lines: list[str]) -> np.ndarray:
    """``BANDS`` hashes for each line (of ``SHINGLE`` characters or more).

    Each shingle is hashed once and falls into one of the signature's places,
    which keeps the smallest. Empty places take the value of the next full one.
    """
    hashes, line = _shingle_hashes(lines)
    places = BANDS * ROWS
    signature = np.full(len(lines) * places, _EMPTY)
    place = (hashes >> np.uint64(40)).astype(np.uint32) % np.uint32(places)  # faster than with 64 bits
    np.minimum.at(signature, line * places + place, hashes)
    signature = signature.reshape(-1, places)
    full = signature.copy()
    for step in range(1, places):
        empty = full == _EMPTY
        if not empty.any():
            break
        full[empty] = np.roll(signature, -step, axis=1)[empty]
    bands = np.full((len(lines), BANDS), np.arange(BANDS), np.uint64)
    for row in range(ROWS):
        bands = _mixed(bands * np.uint64(_PRIME) + full[:, row::ROWS])
    return bands.view(np.int64)


def _signed(docs: DataFrame) -> DataFrame:
    """Place, hash and bands of every line of at least ``SHINGLE`` characters."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                owners, numbers, hashes, texts = [], [], [], {}
                for row, text in enumerate(part.column(2)):
                    text = text.as_py() or b""
                    decoded = text.decode("utf-8", "replace").split("\n")
                    for number, (line, letters) in enumerate(zip(text.split(b"\n"), decoded)):
                        if len(letters) >= SHINGLE:
                            owners.append(row)
                            numbers.append(number)
                            hashes.append(xxhash.xxh64_intdigest(line, 42))
                            texts.setdefault(hashes[-1], letters)
                if not owners:
                    continue
                place = dict(zip(texts, range(len(texts))))
                bands = line_bands(list(texts.values()))
                bands = bands[[place[value] for value in hashes]]
                starts = np.arange(0, bands.size + 1, BANDS, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(owners)),
                        part.column(1).take(pa.array(owners)),
                        pa.array(numbers, pa.int32()),
                        pa.array(np.array(hashes, np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(starts, bands.ravel()),
                    ],
                    names=["key_id", "key_hash", "line_no", "line", "bands"],
                )

    keyed = docs.select(*document_key(docs["doc_id"], docs["text"]), docs["text"].cast("binary").alias("text"))
    return keyed.mapInArrow(sign, _LINE)


def _packed_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bands and their lines, each line once a batch."""
    for batch in batches:
        line, first = np.unique(batch.column(0).to_numpy(), return_index=True)
        bands = batch.column(1).flatten().to_numpy().view(np.uint64).reshape(-1, BANDS)[first].ravel()
        order = np.argsort(bands)
        yield packed(bands[order], np.repeat(line, BANDS)[order])


def _shared_bands(share: pa.Table) -> pa.Table:
    """``line, band`` of the bands that several lines have."""
    band, line = unpacked(share)
    order = np.lexsort((line, band))
    band, line = band[order], line[order]
    new = np.append(True, (band[1:] != band[:-1]) | (line[1:] != line[:-1]))
    band, line = band[new], line[new]
    same = band[1:] == band[:-1]
    several = np.append(same, False) | np.append(False, same)
    return pa.table({"line": line[several], "band": band[several].view(np.int64)})


def _candidates(lines: DataFrame) -> DataFrame:
    """``line, band, members``: lines that share a band with others, and how many they are."""
    bands = lines.select("line", "bands").mapInArrow(_packed_bands, PACKS)
    held = stored(bands.groupBy("share").applyInArrow(_shared_bands, "line long, band long"), "lines-of-bands")
    sets = held.groupBy("band").agg(
        F.count("*").alias("members"), F.bit_xor(F.xxhash64("line")).alias("mix"), F.min("line").alias("first"), F.max("line").alias("last")
    )
    once = sets.groupBy("members", "mix", "first", "last").agg(F.min("band").alias("band")).select("band", "members")
    return stored(held.join(stored(once, "distinct-bands"), "band"), "line-candidates")


class _Line(NamedTuple):
    """A line's different shingles, sorted, and the bits that they set in its outline."""

    node: int
    shingles: np.ndarray
    outline: int


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between lines that connect all similar ones of each block.

    The rows come sorted by block, so only one block is held at a time.
    """
    rows = chain.from_iterable(map(_with_shingles, batches))
    links: list[tuple[int, int]] = []
    for _, block in groupby(rows, key=itemgetter(0)):
        links += _block_links([line for _, line in block])
        if len(links) > 10_000:
            yield pd.DataFrame(links, columns=["a", "b"])
            links = []
    yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _with_shingles(rows: pd.DataFrame) -> Iterator[tuple[tuple, _Line]]:
    """The block and the shingles of each row."""
    for at in range(0, len(rows), 100):
        part = rows.iloc[at : at + 100]
        hashes, owner = _shingle_hashes(part["text"].tolist())
        for own in np.split(hashes, np.searchsorted(owner, np.arange(1, len(part)))):
            own.sort()
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))
        hashes, owner = hashes[new], owner[new]
        bits = np.zeros((len(part), OUTLINE), bool)
        bits[owner, (hashes % np.uint64(OUTLINE)).astype(np.int64)] = True
        outlines = [int.from_bytes(row.tobytes()) for row in np.packbits(bits, axis=1)]
        shingles = np.split(hashes, np.searchsorted(owner, np.arange(1, len(part))))
        blocks = zip(part["band"].tolist(), part["low"].tolist(), part["high"].tolist())
        yield from zip(blocks, map(_Line, part["line"].tolist(), shingles, outlines))


def _block_links(lines: list[_Line]) -> list[tuple[int, int]]:
    groups: list[list[_Line]] = []
    for own in lines:
        apart, joined = [], [own]
        for group in groups:
            if any(_same(own, other) for other in group):
                joined += group
            else:
                apart.append(group)
        groups = [*apart, joined]
    return [(line.node, group[0].node) for group in groups for line in group[1:]]


def _same(one: _Line, other: _Line) -> bool:
    total = len(one.shingles) + len(other.shingles)
    # Each bit that only one outline has stands for a shingle that only one line has.
    most = min(len(one.shingles), len(other.shingles), (total - (one.outline ^ other.outline).bit_count()) // 2)
    if most < SIMILARITY * (total - most):
        return False
    both = np.concatenate((one.shingles, other.shingles))
    both.sort()
    common = np.count_nonzero(both[1:] == both[:-1])
    return common >= SIMILARITY * (total - common)


def similar_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``node, component`` for all lines that are similar to another one."""
    candidates = _candidates(lines)
    text = docs.select(F.explode(F.split("text", "\n")).alias("text")).withColumn("line", F.xxhash64("text"))
    likely = text.where(BlockedBloom.of(candidates.select("line").distinct()).may_contain(F.col("line")))
    texts = likely.groupBy("line").agg(F.min("text").alias("text"))
    # The lines of a crowded band are compared block by block, every two blocks
    # in a group of their own.
    blocks = F.ceil(F.col("members") / BLOCK)
    dealt = (
        candidates.withColumn("block", F.pmod(F.xxhash64("line"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("line", "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    block = ["band", "low", "high"]
    compared = dealt.join(texts, "line").select(*block, "line", "text")
    # With a number, Spark keeps the tasks: their work isn't in proportion to their size.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_blocks = compared.repartition(tasks, *block).sortWithinPartitions(*block)
    return connected_components(sorted_blocks.mapInPandas(_similar, "a long, b long"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that repeat an earlier one, with all their columns.

    Of each group of equal or similar lines, the one in the document with the
    smallest id stays (documents without an id come first, then by position).
    Lines of fewer than ``SHINGLE`` characters, such as blank ones between
    paragraphs, stay. A document that loses all its lines stays with an empty
    text, a NULL text stays NULL, and rows with equal id and text count as one
    document and keep the same lines.
    """
    lines = stored(_signed(docs), "lines")
    similar = stored(similar_lines(docs, lines), "similar-lines")
    place = F.struct("key_id", "key_hash", "line_no").alias("place")
    placed = lines.join(similar, F.col("line") == F.col("node"), "left").select(
        place, F.coalesce("component", "line").alias("group")
    )
    first = placed.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    first = stored(first.where("lines > 1").drop("lines"), "first-lines")
    repeated = placed.join(first, "group").where("place != first").select("place.*")
    dropped = repeated.groupBy("key_id", "key_hash").agg(F.collect_set("line_no").alias("dropped"))

    keyed = docs.select(whole_row(docs), *document_key(docs["doc_id"], docs["text"]))
    # A column of its own, so that each text is split once and not for every line.
    split = F.when(F.col("dropped").isNotNull(), F.split("row.text", "\n"))
    joined = keyed.join(dropped, ["key_id", "key_hash"], "left").withColumn("lines", split)
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    left = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    shortened = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(left)
    return joined.select(
        *[shortened.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    )
