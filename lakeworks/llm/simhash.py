"""Near duplicates by SimHash, compared with bit slices.

Cut into r + k bands, fingerprints that differ in at most r bits agree on k bands or more, so each
choice of k bands gives buckets in which all close pairs meet. The more fingerprints there are, the
more bands must agree, which keeps the buckets small. A bucket's fingerprints are stored vertically, one
integer per bit position: a single XOR then compares a bit of all rows with the rows a given
distance ahead, and bitwise counters add up every distance at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.buckets import in_buckets, join_clusters, whole_buckets
from lakeworks.llm.components import connected

BITS = 64
SEED = 42
BLOCK = 2_048      # fingerprints of a bucket that are compared at once, against as many others
SMALL = 16         # buckets of up to this size share one set of bit planes
ENTRY = 500        # comparisons that cost as much as entering a fingerprint in one more bucket, about
COUNTED = 1 << 16  # shingle hashes whose bits are counted at once


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of the ``width``-word shingles of a UTF-8 text, A-Z lower-cased; 0 without a word."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in spans), np.uint64, len(words) - width + 1)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), COUNTED):
        octets = hashes[i:i + COUNTED].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", width: int = 4) -> DataFrame:
    """Add ``fingerprint`` (long, the 64 bits as they are); a null text counts as empty."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t or b"", width) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))
    return docs.withColumn("fingerprint", simhash(F.col(f"`{text}`").cast("binary")))


def _planes(prints: np.ndarray) -> list[int]:
    """For each bit position, one integer that holds this bit of every fingerprint."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    return [int.from_bytes(row.tobytes(), "little") for row in packed]


def _as_int(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def close_pairs(prints: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows of the same (sorted) group that differ in at most ``radius`` bits."""
    planes, size = _planes(prints), radius.bit_length()
    start = (1 << size) - 1 - radius  # counters begin here, so that a carry out means a larger distance
    for step in range(1, len(prints)):
        alive = _as_int(group[step:] == group[:-step])
        if not alive:
            return
        counter = [alive if start >> k & 1 else 0 for k in range(size)]
        for plane in planes:
            carry = (plane ^ (plane >> step)) & alive
            for k in range(size):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            alive &= ~carry
            if not alive:
                break  # every distance of this block is beyond the radius
        else:
            octets = np.frombuffer(alive.to_bytes(len(prints) // 8 + 1, "little"), np.uint8)
            first = np.flatnonzero(np.unpackbits(octets, bitorder="little"))
            yield first, first + step


def _forest(prints: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same rows as all close pairs do: each row with the first of its cluster."""
    root = np.arange(len(prints))
    for a, b in close_pairs(prints, group, radius):
        join_clusters(root, a, b)
    moved = np.flatnonzero(root != np.arange(len(prints)))
    return prints[moved], prints[root[moved]]


def _compare(radius: int):
    """Links within each bucket, from rows that arrive sorted by bucket."""
    def links(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            prints = rows.fingerprint.to_numpy(np.int64).view(np.uint64)
            key = rows.bucket.to_numpy()
            edges = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
            sizes = np.diff(edges)
            group = np.repeat(np.arange(len(sizes)), sizes)
            small = (sizes > 1) & (sizes <= SMALL)
            together = np.flatnonzero(small[group])
            for i in [together, *(np.arange(edges[g], edges[g + 1]) for g in np.flatnonzero(sizes > SMALL))]:
                if len(i):
                    a, b = _forest(prints[i], group[i], radius)
                    yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})
        for rows in whole_buckets(parts):
            yield from found(rows)
    return links


def agreeing_bands(count: int, radius: int) -> int:
    """How many bands should agree, for the least work with ``count`` different fingerprints."""
    def work(agree: int) -> float:
        return comb(radius + agree, agree) * (ENTRY + count / 2 ** (BITS * agree / (radius + agree)))
    return min(range(2, 6), key=work)


def linked(prints: DataFrame, radius: int) -> DataFrame:
    """Component of each distinct ``fingerprint`` with a link: (``fingerprint``, ``component``).

    Two fingerprints are linked if at most ``radius`` bits differ; no such link is missed. A bucket
    of any size is cut into blocks, and each pair of blocks is a piece of work of its own. Only
    links that join clusters leave a block, never all pairs.
    """
    distinct = prints.select("fingerprint").filter("fingerprint is not null").distinct().checkpoint()
    agree = agreeing_bands(distinct.count(), radius)
    bands = radius + agree
    bounds = [round(i * BITS / bands) for i in range(bands + 1)]
    masks = [sum(((1 << bounds[i + 1]) - (1 << bounds[i])) for i in some) for some in combinations(range(bands), agree)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    rows = distinct.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("bands", "key"))
    edges = in_buckets(rows, ["bands", "key"], "fingerprint", BLOCK).select("bucket", "fingerprint").mapInPandas(
        _compare(radius), "a long, b long")
    return connected(edges).withColumnRenamed("node", "fingerprint")


def clusters(rows: DataFrame, id: str, radius: int = 4) -> DataFrame:
    """Add ``component``: the smallest ``id`` among the rows that links of ``fingerprint`` reach.

    ``rows`` should be stored, as it is read several times. Ids that are null do not count; a
    cluster without any other id has a null component.
    """
    found = linked(rows, radius)
    lowest = (rows.groupBy("fingerprint").agg(F.min(id).alias("low")).join(found, "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    named = lowest.groupBy("component").agg(F.min("low").alias("first"))
    names = lowest.join(named, "component").select("fingerprint", F.col("first").alias("component"))
    return rows.drop("component").join(names, "fingerprint")
