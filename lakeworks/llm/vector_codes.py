"""Vectors as short codes: each part of a vector is replaced by the nearest entry of a codebook.

The nearest entry is found by slices. Along each coordinate the entries are sorted, and every place
in that order holds a 64-bit mask of the entries before it. The distance to one entry bounds the
search: along each coordinate it leaves one range of entries, whose mask is the difference of two
prefix masks, and only entries in the masks of all coordinates are measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTRIES = 64      # one bit of a mask each
SCALE = 256       # a component x is the integer floor(256 * x) from here on
LARGEST = 1 << 26  # integers end here on both sides, so that no sum of squares overflows


class Codebook:
    """Up to 64 entries for one part of the vectors, as rows of integers."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.places = np.take_along_axis(entries, order, axis=0)
        self.order = order
        before = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0)
        self.masks = np.vstack([np.zeros((1, entries.shape[1]), np.uint64), before])

    def _distance(self, points: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return np.square(points - self.entries[entry]).sum(axis=1)

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """For each point a mask of entries, among them all that are nearest."""
        count, width = self.entries.shape
        found = np.full(len(points), (1 << count) - 1, np.uint64)
        if not width:
            return found
        near = [self.order[np.minimum(np.searchsorted(self.places[:, j], points[:, j]), count - 1), j] for j in range(width)]
        radius = np.sqrt(np.min([self._distance(points, e) for e in near], axis=0) * (1 + 1e-12)).astype(np.int64)
        for j in range(width):
            low = np.searchsorted(self.places[:, j], points[:, j] - radius, "left")
            high = np.searchsorted(self.places[:, j], points[:, j] + radius, "right")
            found &= self.masks[high, j] ^ self.masks[low, j]
        return found

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, the lowest one among equals, and its squared distance."""
        mask = self.candidates(points)
        best, least = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        left = np.arange(len(points))
        while len(left):
            bit = mask[left] & (~mask[left] + np.uint64(1))
            entry = np.log2(bit.astype(np.float64)).astype(np.int64)
            distance = self._distance(points[left], entry)
            closer = distance < least[left]
            best[left[closer]], least[left[closer]] = entry[closer], distance[closer]
            mask[left] ^= bit
            left = left[mask[left] != 0]
        return best, least


def integers(vectors: pa.Array, width: int) -> np.ndarray:
    """One row of integers for each vector of that many components."""
    flat = np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), np.float64)
    return np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), width)


def usable(vector: str) -> Column:
    """Whether a vector and all its components are there and finite."""
    infinite = float("inf")
    finite = F.forall(F.col(f"`{vector}`"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return F.coalesce(finite, F.lit(False))


def _moved(vectors: DataFrame, books: list[Codebook], bounds: list[int]) -> list[Codebook]:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them."""
    shared, width = vectors.sparkSession.sparkContext.broadcast(books), bounds[-1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros_like(b.entries) for b in shared.value]
        counts = [np.zeros(len(b.entries), np.int64) for b in shared.value]
        for batch in batches:
            points = integers(batch.column(0), width)
            for n, book in enumerate(shared.value):
                part = points[:, bounds[n]:bounds[n + 1]]
                entry, _ = book.nearest(part)
                np.add.at(total[n], entry, part)
                counts[n] += np.bincount(entry, minlength=len(counts[n]))
        rows = [(n, e, int(counts[n][e]), total[n][e].tolist()) for n in range(len(counts)) for e in np.flatnonzero(counts[n])]
        names = ["part", "entry", "rows", "sums"]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    # One row for each entry and task, then one for each entry: a fixed number for the driver.
    found = vectors.mapInArrow(sums, "part int, entry int, rows long, sums array<long>").select(
        "part", "entry", "rows", F.posexplode_outer("sums").alias("place", "value"))
    entries = [b.entries.copy() for b in books]
    for r in found.groupBy("part", "entry", "place").agg(F.sum("rows").alias("rows"), F.sum("value").alias("value")).collect():
        if r["place"] is not None:
            entries[r["part"]][r["entry"], r["place"]] = r["value"] // r["rows"]
    return [Codebook(e) for e in entries]


def learn(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", parts: int = 16, rounds: int = 2) -> list[Codebook]:
    """A codebook for each of the equal parts of the vectors, learned from all of them.

    The entries begin as the vectors of the 64 smallest ids and then move ``rounds`` times to the
    mean of what is nearest to them. Vectors that are null or have a null or non-finite component
    don't count, nor do those of another length than the vector of the smallest id has. Null ids
    come last; equal ids are told apart by their vectors. Without any vector there is no codebook.
    """
    kept = vectors.filter(usable(vector)).select(F.col(f"`{id}`").alias("id"), F.col(f"`{vector}`").alias("vector"))
    order = [F.col("id").asc_nulls_last(), "vector"]
    first = kept.orderBy(*order).select(F.size("vector").alias("width")).first()
    if first is None:
        return []
    width = first["width"]
    kept = kept.filter(F.size("vector") == width)
    start = integers(pa.array([r["vector"] for r in kept.orderBy(*order).limit(ENTRIES).collect()], pa.list_(pa.float64())), width)
    bounds = [i * width // parts for i in range(parts + 1)]
    books = [Codebook(start[:, a:b]) for a, b in zip(bounds, bounds[1:])]
    for _ in range(rounds):
        books = _moved(kept.select("vector"), books, bounds)
    return books


def encoded(vector: str, books: list[Codebook]) -> Column:
    """Struct of ``code`` (binary, one byte a part) and ``error`` (squared distance, in integers).

    Both are null for a vector that the codebooks don't fit: one that is null, has a null or
    non-finite component, or another length.
    """
    bounds = np.cumsum([0, *(b.entries.shape[1] for b in books)]).tolist()

    @F.arrow_udf("code binary, error long")
    def code(vectors: pa.Array) -> pa.Array:
        points = integers(vectors, bounds[-1])
        found = [book.nearest(points[:, bounds[n]:bounds[n + 1]]) for n, book in enumerate(books)]
        codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        return pa.StructArray.from_arrays(
            [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(d for _, d in found), pa.int64())], ["code", "error"])

    if not books:
        return F.lit(None).cast("struct<code: binary, error: bigint>")
    fits = usable(vector) & (F.size(F.col(f"`{vector}`")) == bounds[-1])
    # The function sees every row: one that doesn't fit is shown a vector of zeros instead.
    zeros = F.array_repeat(F.lit(0.0), bounds[-1])
    return F.when(fits, code(F.when(fits, F.col(f"`{vector}`").cast("array<double>")).otherwise(zeros)))
