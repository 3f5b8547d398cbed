"""Near-duplicate embeddings by counting collisions of projections.

Projected on a line, close vectors fall close together. Each vector is entered on the pairs of
random lines that it points along most, where it meets nearly all its neighbours and few others.
For the pairs that meet, the collisions within a window around one of them are counted over many
further lines, and only pairs with enough collisions are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.buckets import in_buckets, join_clusters, whole_buckets
from lakeworks.llm.components import connected
from lakeworks.session import stored

TABLES = 24        # pairs of frames; two vectors of cosine 0.9 in 64 dimensions miss each other in 0.3 % of cases
PROJECTIONS = 32   # lines on which collisions are counted
WINDOW = 2.0       # half the window, in standard deviations of the difference at the least cosine
COLLISIONS = 24    # least count; at the least cosine, 99.9 % of pairs or more reach it
BLOCK = 1_024      # vectors of a bucket that are compared at once, against as many others
BATCH = 2_000
SEED = 29


def _frames(size: int) -> np.ndarray:
    """Random orthogonal frames, two for each table."""
    rng = np.random.default_rng([SEED, size])
    return np.linalg.qr(rng.normal(size=(2 * TABLES, size, size)))[0]


def _units(packed: pd.Series, kind: str) -> np.ndarray:
    """Vectors of one length in double precision, scaled to norm 1."""
    found = np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1).astype(np.float64)
    found /= np.abs(found).max(axis=1, keepdims=True)  # squares of very large or small numbers are lost
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _packed(kind: str):
    """Vectors as bytes; null for those that have no direction."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [None if v is None else np.asarray(v, np.float64) for v in batch["vector"]]
            usable = [v is not None and len(v) > 0 and bool(np.isfinite(v).all() and v.any()) for v in found]
            yield batch.assign(vector=[v.astype(kind).tobytes() if ok else None for v, ok in zip(found, usable)])
    return pack


def _enter(kind: str):
    """One row per vector and table, with the cell of the two lines it points along most."""
    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].map(len)):
                for i in range(0, len(same), BATCH):
                    rows = same.iloc[i:i + BATCH]
                    units = _units(rows["vector"], kind)
                    size = units.shape[1]
                    cells = np.empty((len(rows), TABLES), "<i4")
                    for table, pair in enumerate(_frames(size).reshape(TABLES, 2, size, size)):
                        lines = []
                        for frame in pair:
                            value = units @ frame
                            most = np.abs(value).argmax(axis=1)
                            lines.append(2 * most + (value[np.arange(len(rows)), most] > 0))
                        cells[:, table] = lines[0] * 2 * size + lines[1]
                    packed = [c.tobytes() for c in cells]
                    for table in range(TABLES):
                        yield rows.assign(place=table, cell=cells[:, table], size=size, cells=packed)
    return enter


def _compare(kind: str, least: float):
    """Per bucket: the links of each vector that were found there first, and the cluster they form."""
    def links(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_buckets(parts):
            key = rows["bucket"].to_numpy()
            alone = np.concatenate(([True], key[1:] != key[:-1], [True]))
            rows = rows[~(alone[1:] & alone[:-1])]
            for _, same in rows.groupby(rows["vector"].map(len)):
                yield found(same)

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        units = _units(rows["vector"], kind)
        size = units.shape[1]
        lines = np.random.default_rng([SEED, size, 1]).normal(size=(size, PROJECTIONS))
        places = (units @ (lines / np.linalg.norm(lines, axis=0))).astype(np.float32)
        reach = WINDOW * np.sqrt((2 - 2 * least) / size)
        cells = np.frombuffer(b"".join(rows["cells"]), "<i4").reshape(-1, TABLES)
        bucket, block, home, table, copies, number = (
            rows[c].to_numpy() for c in ("bucket", "block", "home", "place", "copies", "number"))
        links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for step in range(1, len(rows)):
            a = np.flatnonzero(bucket[step:] == bucket[:-step])
            if not len(a):
                break
            b = a + step
            a, b = (x[(block[a] != block[b]) | (home[a] & home[b])] for x in (a, b))
            earlier = (cells[a] == cells[b]) & (np.arange(TABLES) < table[a, None])
            a, b = (x[~earlier.any(axis=1)] for x in (a, b))
            near = (np.abs(places[a] - places[b]) <= reach).sum(axis=1) >= COLLISIONS
            a, b = a[near], b[near]
            true = np.einsum("ij,ij->i", units[a], units[b]) >= least
            a, b = a[true], b[true]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            join_clusters(root, a, b)
        some = links > 0
        return pd.DataFrame({"number": number[some], "links": links[some], "root": number[root[some]]})
    return links


def link_embeddings(vectors: DataFrame, id: str = "vec_id", embedding: str = "embedding", least: float = 0.9) -> DataFrame:
    """Links between all vectors with a cosine of ``least`` or more, in double precision.

    Returns the id column, ``n_links`` (other vectors linked directly) and ``component`` (smallest id
    that links lead to, its own included), one row per row of ``vectors``. No pair below ``least`` is
    linked. A pair at a cosine of just 0.9 is found with a probability of about 99 % at 64 dimensions,
    98 % at 256, 96 % at 768 and 94 % at 1,536; closer ones more surely. Equal vectors are compared as one and count each. Vectors that are null, empty or zero,
    or hold a null or a number that is not finite, have no links, nor have vectors of different length.
    """
    kind = "<f4" if vectors.schema[embedding].dataType.elementType.typeName() == "float" else "<f8"
    ids = dict(vectors.dtypes)[id]
    rows = stored(vectors.select(F.col(f"`{id}`").alias("id"), F.col(f"`{embedding}`").cast("array<double>").alias("vector"))
                  .mapInPandas(_packed(kind), f"id {ids}, vector binary"), "vectors")
    distinct = stored(rows.filter("vector is not null").groupBy("vector")
                      .agg(F.min("id").alias("low"), F.count("*").alias("copies"))
                      .withColumn("number", F.monotonically_increasing_id()), "distinct-vectors")
    entered = distinct.select("number", "copies", "vector").mapInPandas(
        _enter(kind), "number long, copies long, vector binary, place int, cell int, size int, cells binary")
    entered = entered.withColumn("table", F.col("place"))
    found = stored(in_buckets(entered, ["table", "cell", "size"], "number", BLOCK)
                   .mapInPandas(_compare(kind, least), "number long, links long, root long"), "links")
    parts = connected(found.select(F.col("number").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "number")
    known = (distinct.join(found.groupBy("number").agg(F.sum("links").alias("links")), "number", "left")
             .join(parts, "number", "left").withColumn("part", F.coalesce("component", "number")).drop("component"))
    known = known.join(known.groupBy("part").agg(F.min("low").alias("component")), "part").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component")
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
