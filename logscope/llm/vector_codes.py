"""Compress vectors into short codes, one byte for each part of a vector.

Vectors are cut into equal parts. Each part has a codebook of a few entries,
fitted in rounds: every part goes to its nearest entry, which then moves to the
mean of its parts. Components are scaled to integers, so results are exact and
don't depend on how Spark deals the rows out.

A task sorts the distinct parts of its vectors into a trie over their
components and goes through it depth first. The distances of a common beginning
to all entries are summed once for all parts that share it. Only the sums per
entry leave a task, so no vector is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.frames import stored
from logscope.llm.search import finite_vector

#: Subtrees of up to this many leaves are taken one level, not one node, at a time.
SUBTREE = 1024
#: Scaled components of this size or more aren't exact in sums of squares.
LARGEST = float(1 << 26)
#: A label is frequent if more than one in this many vectors has it.
FREQUENT = 1000


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (the first of equal ones) and squared distance for each part.

    ``parts`` are distinct rows in lexicographic order.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def descend(parts: np.ndarray, at: int, reached: np.ndarray) -> None:
        """``parts`` share their first ``at`` components, whose distances are ``reached``."""
        if len(parts) > SUBTREE and at < parts.shape[1]:
            values, starts = np.unique(parts[:, at], return_index=True)
            for value, below in zip(values, np.split(parts, starts[1:])):
                descend(below, at + 1, reached + (value - entries[:, at]) ** 2)
            return
        distances, node = reached[None], np.zeros(len(parts), np.int64)
        new = np.arange(len(parts)) == 0
        for depth in range(at, parts.shape[1]):
            new[1:] |= parts[1:, depth] != parts[:-1, depth]
            first = np.flatnonzero(new)
            distances = distances[node[first]] + (parts[first, depth, None] - entries[:, depth]) ** 2
            node = new.cumsum() - 1
        nearest = distances.argmin(axis=1)
        found.append((nearest[node], distances[np.arange(len(distances)), nearest][node]))

    descend(parts, 0, np.zeros(len(entries), np.int64))
    codes, errors = zip(*found)
    return np.concatenate(codes), np.concatenate(errors)


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, and for each row its place among them."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.ones(len(parts), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    place = np.empty(len(parts), np.int64)
    place[order] = new.cumsum() - 1
    return ordered[new], place


def _scaled(vectors: pa.Array, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Scaled integer components of usable vectors, and the mask of those."""
    usable = pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False).to_numpy(zero_copy_only=False)
    values = vectors.filter(pa.array(usable)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = np.floor(values.reshape(-1, width) * scale)
    finite = (np.abs(values) < LARGEST).all(axis=1)
    usable[usable] = finite
    return values[finite].astype(np.int64), usable


def fit_codebooks(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> list[np.ndarray]:
    """One codebook for each part of a vector: ``entries`` rows of integers.

    ``vectors`` has ``vec_id`` and ``vector``. The codebooks start as the parts
    of the vectors with the smallest ids (those without an id come last, equal
    ids by their components). An entry that no part is nearest to stays.

    Left out are vectors that are NULL or hold a component that is NULL, not
    finite or, scaled, 2**26 or more, and those of another length than the
    first. If the length isn't a multiple of ``parts``, the first parts are one
    longer. With fewer vectors than ``entries``, codebooks are as short. An
    empty table gives no codebooks.
    """
    size = F.abs(F.floor(F.col("x").cast("double") * scale))
    usable = finite_vector(F.col("vector")) & (F.size("vector") > 0) & F.forall(
        "vector", lambda x: F.abs(x.cast("double") * scale) < LARGEST - 1
    )
    first = vectors.where(usable).orderBy(F.col("vec_id").isNull(), "vec_id", "vector")
    width = first.select(F.size("vector")).first()
    if width is None:
        return []
    first = first.where(F.size("vector") == width[0]).select("vector").limit(entries).collect()
    start = np.floor(np.array([row[0] for row in first], float) * scale).astype(np.int64)
    codebooks = np.array_split(start, parts, axis=1)
    for _ in range(rounds):
        codebooks = _moved(vectors, codebooks, scale)
    return codebooks


def _moved(vectors: DataFrame, codebooks: list[np.ndarray], scale: int) -> list[np.ndarray]:
    """Each entry at the mean of the parts that are nearest to it."""
    cuts = np.cumsum([book.shape[1] for book in codebooks])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the parts of an entry.
        sums = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
        for batch in batches:
            values, _ = _scaled(batch.column(0), cuts[-1], scale)
            if len(values):
                for total, book, own in zip(sums, codebooks, np.split(values, cuts[:-1], axis=1)):
                    distinct, place = _distinct(own)
                    weights = np.bincount(place)[:, None]
                    np.add.at(total, nearest_entries(distinct, book)[0], np.hstack([distinct * weights, weights]))
        flat = np.concatenate([total.ravel() for total in sums])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["place", "total"])

    totals = vectors.select("vector").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total"))
    # As many rows as the codebooks have numbers, however many vectors there are.
    flat = np.array([row[1] for row in totals.orderBy("place").collect()], np.int64)
    moved, at = [], 0
    for book in codebooks:
        rows, columns = book.shape
        total = flat[at : at + rows * (columns + 1)].reshape(rows, columns + 1)
        at += total.size
        count = total[:, -1:]
        moved.append(np.where(count > 0, total[:, :-1] // np.maximum(count, 1), book))
    return moved


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all numbers of the codebooks, in order and joined by commas."""
    numbers = [str(x) for book in codebooks for x in book.ravel().tolist()]
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, codebooks: list[np.ndarray], scale: int = 256) -> DataFrame:
    """``vec_id, label, code, error`` for every vector that codebooks can be fitted to.

    ``code`` has a byte for each part, the number of its nearest entry, and
    ``error`` is the sum of the squared distances. ``vectors`` has ``vec_id``,
    ``label`` and ``vector``; repeated rows are encoded each on their own.
    """
    cuts = np.cumsum([book.shape[1] for book in codebooks])
    kind = vectors.schema["label"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not codebooks:
                continue
            values, usable = _scaled(batch.column(2), cuts[-1], scale)
            if not len(values):
                continue
            codes, errors = np.empty((len(values), len(codebooks)), np.uint8), np.zeros(len(values), np.int64)
            for i, (book, own) in enumerate(zip(codebooks, np.split(values, cuts[:-1], axis=1))):
                distinct, place = _distinct(own)
                nearest, distance = nearest_entries(distinct, book)
                codes[:, i] = nearest[place]
                errors += distance[place]
            kept = pa.array(usable)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(kept), batch.column(1).filter(kept),
                 pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(errors)],
                names=["vec_id", "label", "code", "error"],
            )

    return vectors.select(F.col("vec_id").cast("long"), "label", "vector").mapInArrow(
        encode, f"vec_id long, label {kind}, code binary, error long"
    )


def with_label_errors(encoded: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over the rows with an equal label.

    Rows without a label count as one group. Frequent labels, of which there
    can't be many, are joined by broadcast, so none of them meets in one task.
    """
    encoded = stored(encoded, "vector-codes")
    label = F.struct("label").alias("own_label")  # a struct is never NULL
    sums = encoded.groupBy(label).agg(F.sum("error").alias("label_error"), F.count("*").alias("vectors"))
    sums = stored(sums, "label-errors")
    frequent = F.col("vectors") * FREQUENT > encoded.count()
    keyed = encoded.select("*", label)
    common = F.broadcast(sums.where(frequent).drop("vectors"))
    return (
        keyed.join(common, "own_label")
        .unionByName(keyed.join(common, "own_label", "left_anti").join(sums.where(~frequent).drop("vectors"), "own_label"))
        .drop("own_label")
    )
