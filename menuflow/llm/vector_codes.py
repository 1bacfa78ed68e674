"""Vectors compressed to one byte per part, with codebooks learned by ball k-means.

A vector is cut into equal consecutive parts, and every part is replaced by the nearest
entry of its position's codebook. The parts that an entry holds form a ball around it.
With ``d`` the distance from a part to its own entry, only entries within ``2 d`` of that
entry can be nearer to the part, which saves most comparisons without changing a result:

* a ball's radius decides which entries are its neighbours at all;
* parts in the ball's stable core, nearer to the entry than half the way to its nearest
  neighbour, keep their entry without any comparison;
* all others lie in rings, and a ring's parts are compared with as many of the nearest
  neighbours as the ring allows.

Components are integers, so sums and distances are exact and do not depend on the order or
the partitions of the rows. Tasks return sums per entry; only codebooks reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menuflow.session import checkpoint_root

SCALE = 1024  # a component x is stored as floor(SCALE * x)
LARGEST = 1 << 25  # whole components below this keep squared distances within 64 bits
FAR = np.iinfo(np.int64).max
PAIRS = 1 << 17  # distances computed at a time


@dataclass
class Balls:
    """The codebook of one part position, and who can be whose neighbour."""

    entries: np.ndarray  # entry x component
    order: np.ndarray  # per entry, its neighbours from the nearest on; the entry itself comes first
    apart: np.ndarray  # their squared distances, FAR where the list has ended

    @classmethod
    def around(cls, entries: np.ndarray, radius: np.ndarray) -> Balls:
        """``radius``: no part is farther from its entry than this."""
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        apart[np.arange(len(entries)), np.arange(len(entries))] = -1  # first, even before equal entries
        order = np.argsort(apart, axis=1, kind="stable")
        apart = np.take_along_axis(apart, order, axis=1)
        neighbours = np.sqrt(np.maximum(apart, 0)) <= 2 * radius[:, None] * (1 + 1e-9) + 1e-6
        width = int(neighbours.sum(axis=1).max(initial=1))
        return cls(entries, order[:, :width], np.where(neighbours, apart, FAR)[:, :width])

    def assign(self, parts: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the lowest of equally near ones, and its squared distance.

        ``held`` is the entry that holds the part so far.
        """
        nearest, distance = held.copy(), ((parts - self.entries[held]) ** 2).sum(axis=1)
        rings = (self.apart[held] <= 4 * distance[:, None]).sum(axis=1)
        moving = np.flatnonzero(rings > 1)  # the others lie in stable cores
        cuts = np.flatnonzero(np.diff(np.cumsum(rings[moving]) // PAIRS)) + 1
        for some in np.split(moving, cuts):
            if not len(some):
                continue
            sizes = rings[some]
            starts = np.cumsum(sizes) - sizes
            place = np.arange(sizes.sum()) - np.repeat(starts, sizes)
            rivals = self.order[np.repeat(held[some], sizes), place]
            away = ((np.repeat(parts[some], sizes, axis=0) - self.entries[rivals]) ** 2).sum(axis=1)
            least = np.minimum.reduceat(away, starts)
            first = np.where(away == np.repeat(least, sizes), rivals, len(self.entries))
            nearest[some], distance[some] = np.minimum.reduceat(first, starts), least
        return nearest, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def _assigned(vectors: DataFrame, codebooks: list[Balls]) -> DataFrame:
    """``vectors`` (row, vector, entries, distances) with every part at its nearest entry."""
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            balls = shared.value
            parts = np.split(_matrix(batch["vector"], sum(b.entries.shape[1] for b in balls)), len(balls), axis=1)
            held = _matrix(batch["entries"], len(balls))
            found = [b.assign(part, held[:, i]) for i, (b, part) in enumerate(zip(balls, parts))]
            entries, distances = (np.stack(x, axis=1).ravel() for x in zip(*found))
            ends = pa.array(np.arange(0, len(entries) + 1, len(balls)), pa.int32())
            columns = [batch["row"], batch["vector"], pa.ListArray.from_arrays(ends, pa.array(entries, pa.int32())),
                       pa.ListArray.from_arrays(ends, pa.array(distances, pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "vector", "entries", "distances"])

    return vectors.mapInArrow(assign, vectors.schema)


def _moved(assigned: DataFrame, codebooks: list[Balls]) -> list[Balls]:
    """Every entry at the whole mean of its parts; entries without parts stay."""
    parts, (size, width) = len(codebooks), codebooks[0].entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros((parts * size, width), np.int64), np.zeros(parts * size, np.int64)
        farthest = np.zeros(parts * size, np.int64)
        for batch in batches:
            held = (_matrix(batch["entries"], parts) + np.arange(parts) * size).ravel()
            np.add.at(sums, held, _matrix(batch["vector"], parts * width).reshape(-1, width))
            np.add.at(members, held, 1)
            np.maximum.at(farthest, held, _matrix(batch["distances"], parts).ravel())
        used = np.flatnonzero(members)
        ends = pa.array(np.arange(0, len(used) * width + 1, width), pa.int32())
        columns = [pa.array(used), pa.array(members[used]), pa.array(farthest[used]), pa.ListArray.from_arrays(ends, pa.array(sums[used].ravel()))]
        yield pa.RecordBatch.from_arrays(columns, names=["entry", "members", "farthest", "sums"])

    partial = assigned.select("vector", "entries", "distances").mapInArrow(add_up, "entry long, members long, farthest long, sums array<long>")
    totals = [F.sum(F.col("sums")[i]).alias(f"sum_{i}") for i in range(width)]
    entries = np.concatenate([b.entries for b in codebooks])
    radius = np.zeros(len(entries))
    for row in partial.groupBy("entry").agg(F.sum("members").alias("members"), F.max("farthest").alias("farthest"), *totals).collect():
        at = row["entry"]
        mean = np.array([row[f"sum_{i}"] // row["members"] for i in range(width)])
        # Parts stay within the old radius plus the way that the entry has moved.
        radius[at] = np.sqrt(row["farthest"]) + np.sqrt(((mean - entries[at]) ** 2).sum())
        entries[at] = mean
    return [Balls.around(e, r) for e, r in zip(np.split(entries, parts), np.split(radius, parts))]


def whole_components(vector: Column) -> Column:
    """The vector in whole numbers; null if it is null or empty, or has a component that is null, not finite or too large."""
    numbers = F.transform(vector, lambda x: x.cast("double") * SCALE)
    fits = F.forall(numbers, lambda x: F.coalesce((F.abs(x) < LARGEST) & ~F.isnan(x), F.lit(False)))
    return F.when(fits & (F.size(vector) > 0), F.transform(numbers, lambda x: F.floor(x).cast("int")))


def compress(
    vectors: DataFrame, vector: str, order_by: str, parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, list[np.ndarray]]:
    """(row, code, error) for every vector, and the codebooks: one array of entries per part position.

    ``row`` holds the other columns of ``vectors`` as a struct, so their names and types are free;
    ``code`` lists the entry of each part and ``error`` is the squared distance between the
    vector and its code in whole components. Codebooks start from the vectors with the smallest
    values of ``order_by`` (nulls last, equal ones by their vectors), fewer if there are fewer.

    Left out are vectors that are null, empty, or have a component that is null, not finite or
    of 2^15 or more, and those whose length differs from that of the first vector. Repeated rows
    are kept. Without any vector the result is empty and there are no codebooks.
    """
    checkpoint_root(vectors.sparkSession)
    rest = F.struct(*(F.col(f"`{c}`") for c in vectors.columns if c != vector))
    whole = vectors.select(rest.alias("row"), whole_components(F.col(vector)).alias("vector")).where("vector IS NOT NULL")
    first = whole.orderBy(F.col("row")[order_by].asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()["vector"].to_pylist()
    width = len(first[0]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    start = np.array([v for v in first if len(v) == width], np.int64).reshape(-1, width)
    state = whole.where(F.size("vector") == width).select(
        "row", "vector", F.array_repeat(F.lit(0), parts).alias("entries"), F.array_repeat(F.lit(0).cast("long"), parts).alias("distances")
    )
    books = []
    if first:
        books = [Balls.around(e, np.full(len(start), np.inf)) for e in np.split(start, parts, axis=1)]
        for _ in range(rounds):
            state = _assigned(state, books).checkpoint()
            books = _moved(state, books)
        state = _assigned(state, books)
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d)
    return state.select("row", F.col("entries").alias("code"), error.alias("error")), [b.entries for b in books]


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, joined by commas, by part, entry and place."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
