"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint takes, for each of 64 bits, the majority over the
hashes of its word shingles. Two documents are linked when their fingerprints
differ in few bits, and groups are the connected components of the links.

All pairs within that distance are found exactly. A vantage-point tree splits
the fingerprints by their distance to chosen fingerprints. By the triangle
inequality only those near a boundary can have partners on both sides, so they
go to both. The top of the tree is grown from a bounded sample and deals the
fingerprints out to shards; each shard grows the rest of its tree itself and
compares all pairs only in the leaves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.components import connected_components
from logscope.llm.frames import document_key, stored, whole_row

#: The top of the tree is grown from about this many fingerprints.
SAMPLE = 1 << 16
#: Fingerprints that a shard should hold.
SHARD = 20_000
#: In leaves of this size all pairs are compared.
LEAF = 1024

_NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz     ")
_SPACES = re.compile(b"  +")


def simhash(text: Column, words: int = 3) -> Column:
    """64-bit fingerprint of ``text`` over its shingles of ``words`` words.

    A-Z count as a-z. A text with fewer words is one shingle; one without
    words, or NULL, has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(text.as_py(), words) for text in texts], pa.int64())

    return fingerprints(text.cast("binary"))


def _fingerprint(text: bytes | None, words: int) -> int:
    text = (text or b"").translate(_NORMAL).strip(b" ")
    if not text:
        return 0
    if b"  " in text:
        text = _SPACES.sub(b" ", text)
    gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(text)]))
    last = max(1, len(starts) - words + 1)
    starts, ends = starts[:last], ends[-last:]
    ones = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        cuts = map(slice, starts[at : at + (1 << 16)].tolist(), ends[at : at + (1 << 16)].tolist())
        hashes = b"".join(map(xxhash.xxh64_digest, map(text.__getitem__, cuts), repeat(42)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > last).tobytes(), "big", signed=True)


def _best_split(prints: np.ndarray, max_bits: int) -> tuple[int, int] | None:
    """A fingerprint and distance that leave the fewest pairs to compare.

    None when no split saves much, as in a dense group of near copies.
    """
    best, least = None, 0.9 * len(prints) ** 2
    for vantage in prints[:: max(1, len(prints) // 4)][:4]:
        upto = np.bincount(np.bitwise_count(prints ^ vantage), minlength=65).cumsum()
        below = np.concatenate((np.zeros(max_bits, int), upto))[: len(upto)]
        work = upto.astype(float) ** 2 + (len(prints) - below).astype(float) ** 2
        if work.min() < least:
            best, least = (int(vantage), int(work.argmin())), work.min()
    return best


def _sides(prints: np.ndarray, split: tuple[int, int], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the inner and outer side; inner ones near the boundary are in both."""
    distance = np.bitwise_count(prints ^ np.uint64(split[0]))
    return distance <= split[1], distance.astype(int) > split[1] - max_bits


def grow_tree(sample: np.ndarray, max_bits: int, leaf: float) -> list:
    """Nodes ``(split, inner, outer)``, or None for a leaf; the root comes first."""
    nodes: list = []

    def grow(prints: np.ndarray) -> int:
        at = len(nodes)
        nodes.append(None)
        split = _best_split(prints, max_bits) if len(prints) > max(leaf, 16) else None
        if split:
            nodes[at] = (split, *[grow(prints[side]) for side in _sides(prints, split, max_bits)])
        return at

    grow(sample)
    return nodes


def _leaves(prints: np.ndarray, nodes: list, max_bits: int, at: int = 0) -> Iterator[tuple[int, np.ndarray]]:
    if nodes[at] is None:
        yield at, prints
        return
    split, *below = nodes[at]
    for child, side in zip(below, _sides(prints, split, max_bits)):
        if side.any():
            yield from _leaves(prints[side], nodes, max_bits, child)


def _leaf_links(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the position of the first one of its group."""
    groups = np.arange(len(prints))
    rows = max(1, LEAF * LEAF // max(len(prints), 1))  # so that memory is bounded
    while True:
        found = groups.copy()
        for at in range(0, len(prints), rows):
            near = np.bitwise_count(prints[at : at + rows, None] ^ prints) <= max_bits
            linked = np.flatnonzero(near.sum(axis=1) > 1)
            if len(linked):
                found[at + linked] = np.where(near[linked], groups, len(prints)).min(axis=1)
        found = found[found]
        if (found == groups).all():
            return groups
        groups = found


def shard_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of ``prints`` that differ by at most ``max_bits``."""
    split = _best_split(prints, max_bits) if len(prints) > LEAF else None
    if split:
        for side in _sides(prints, split, max_bits):
            yield from shard_links(prints[side], max_bits)
        return
    groups = _leaf_links(prints, max_bits)
    linked = groups != np.arange(len(prints))
    yield prints[linked], prints[groups[linked]]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits``.

    ``prints`` has the distinct fingerprints in column ``fingerprint``. Of
    them, about a tenth, but no more than about ``SAMPLE``, come to the driver.
    """
    total = prints.count()
    chosen = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(max(total, 1))) < min(SAMPLE, total // 10))
    sample = np.array([row[0] for row in chosen.collect()], np.int64).view(np.uint64)
    nodes = grow_tree(np.sort(sample), max_bits, SHARD * len(sample) / max(total, 1))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = list(_leaves(batch["fingerprint"].to_numpy().view(np.uint64), nodes, max_bits))
            shards = np.repeat([shard for shard, _ in held], [len(prints) for _, prints in held])
            yield pd.DataFrame({"shard": shards, "fingerprint": np.concatenate([p for _, p in held]).view(np.int64)})

    def compare(held: pd.DataFrame) -> pd.DataFrame:
        found = list(shard_links(held["fingerprint"].to_numpy().view(np.uint64), max_bits))
        ends = [np.concatenate(x).view(np.int64) for x in zip(*found)] if found else [[], []]
        return pd.DataFrame({"a": ends[0], "b": ends[1]})

    dealt = prints.select("fingerprint").mapInPandas(deal, "shard long, fingerprint long")
    return dealt.groupBy("shard").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document with its fingerprint and group.

    Columns: ``doc_id, key_id, key_hash, fingerprint, first``. ``first`` names
    the group by its document with the smallest id (``first.doc_id``; a NULL
    id comes last). Texts without words share fingerprint 0 and are linked
    like any others, equal rows are in one group, and an empty table gives an
    empty result.
    """
    prints = stored(
        docs.select(
            "doc_id", *document_key(docs["doc_id"], docs["text"]), simhash(docs["text"], words).alias("fingerprint")
        ),
        "fingerprints",
    )
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key_id", "key_hash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(order).alias("first")), "distinct-fingerprints")
    components = connected_components(fingerprint_links(distinct, max_bits))
    labelled = distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    labelled = stored(labelled, "fingerprint-groups")
    firsts = labelled.groupBy("component").agg(F.min("first").alias("first"))
    groups = labelled.drop("first").join(firsts, "component").drop("component")
    return prints.join(groups, "fingerprint")


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near duplicates.

    The one with the smallest id stays, once, with all its columns.
    """
    found = near_duplicates(docs, words, max_bits)
    kept = found.select("first.key_id", "first.key_hash").distinct()
    keyed = docs.select(whole_row(docs), *document_key(docs["doc_id"], docs["text"]))
    chosen = keyed.join(kept, ["key_id", "key_hash"], "left_semi")
    return chosen.dropDuplicates(["key_id", "key_hash"]).select("row.*")
