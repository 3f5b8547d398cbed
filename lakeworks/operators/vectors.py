"""Exact nearest-neighbour search by cosine similarity, distributed in blocks.

Queries and candidates are packed into blocks. A task scores each block of queries with its
share of the candidate blocks by dense matrix products and emits only the best ``k`` per query;
a per-query window merges the tasks. No pair is ever materialised as a row.

``topk_cosine`` scores all pairs. ``topk_clustered`` gives the same answer and leaves out groups of
candidates that cannot hold one of a query's best: it pays where vectors form clusters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.session import ship_by_value, stored

TOPK_SCHEMA = "query_id long, vec_id long, score double"

ship_by_value(__name__)


def usable(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Rows with a non-empty vector of non-null elements and non-zero norm, as (id, vec, dim)."""
    v = F.col(vec_col)
    ok = (v.isNotNull() & (F.size(v) > 0) & ~F.exists(v, lambda x: x.isNull() | F.isnan(x))
          & (F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")) > 0))
    return df.filter(ok).select(F.col(id_col).cast("long").alias("id"),
                                F.transform(v, lambda x: x.cast("double")).alias("vec"),
                                F.size(v).alias("dim"))


def _score_block(k: int, exclude_self: bool):
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        q = pdf[pdf["role"] == 0]
        c = pdf[pdf["role"] == 1]
        if q.empty or c.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        qm = np.stack(q["vec"].to_numpy()).astype(np.float64)
        cm = np.stack(c["vec"].to_numpy()).astype(np.float64)
        qm /= np.linalg.norm(qm, axis=1, keepdims=True)
        cm /= np.linalg.norm(cm, axis=1, keepdims=True)
        s = qm @ cm.T
        qids = q["id"].to_numpy()
        cids = c["id"].to_numpy()
        if exclude_self:
            s[qids[:, None] == cids[None, :]] = -np.inf
        ids = np.broadcast_to(cids, s.shape)
        order = np.lexsort((ids, -s), axis=1)[:, :k]
        top_scores = np.take_along_axis(s, order, axis=1)
        out = pd.DataFrame({"query_id": np.repeat(qids, order.shape[1]),
                            "vec_id": cids[order].ravel(), "score": top_scores.ravel()})
        return out[np.isfinite(out["score"])]
    return score


CANDIDATE_ROWS = 4_096  # candidates that a block of queries meets at once
PART_BYTES = 64 << 20   # packed candidates that one task holds


def _packed(rows: DataFrame, block_rows: int) -> DataFrame:
    """Unit vectors in blocks, one row each, sorted by id within the block: (``block``, ``dim``, ``ids``, ``vecs``)."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def block(dim: int, ids: np.ndarray, vecs: np.ndarray) -> pd.DataFrame:
            order = np.argsort(ids, kind="stable")
            return pd.DataFrame({"dim": [dim], "ids": [ids[order].tobytes()], "vecs": [vecs[order].tobytes()]})
        for batch in batches:
            for dim, part in batch.groupby("dim"):
                vecs = np.stack(part["vec"].to_numpy()).astype(np.float64)
                vecs /= np.linalg.norm(vecs, axis=1, keepdims=True)
                finite = np.isfinite(vecs).all(axis=1)
                ids, vecs = part["id"].to_numpy(np.int64)[finite], vecs[finite]
                if dim in held:
                    ids, vecs = np.concatenate([held[dim][0], ids]), np.concatenate([held[dim][1], vecs])
                while len(ids) >= block_rows:
                    yield block(dim, ids[:block_rows], vecs[:block_rows])
                    ids, vecs = ids[block_rows:], vecs[block_rows:]
                held[dim] = ids, vecs
        for dim, (ids, vecs) in held.items():
            if len(ids):
                yield block(dim, ids, vecs)
    packed = rows.select("id", "vec", "dim").mapInPandas(pack, "dim int, ids binary, vecs binary")
    return stored(packed.select(F.monotonically_increasing_id().alias("block"), "*"), "vector-blocks")


def _best_of_blocks(k: int, exclude_self: bool):
    """For each block of queries, the best ``k`` among all candidates that it meets in a task."""
    def best(scores: np.ndarray, cids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # The first of equal scores has the smallest id, as candidates are sorted.
        rows, ids, top = np.arange(len(scores)), [], []
        for _ in range(min(k, scores.shape[1])):
            at = scores.argmax(axis=1)
            ids.append(cids[at])
            top.append(scores[rows, at])
            scores[rows, at] = -np.inf
        return np.stack(ids, axis=1), np.stack(top, axis=1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for block, dim, qids, qvecs, cdim, cids, cvecs in batch.itertuples(index=False, name=None):
                if dim != cdim:
                    continue
                qids, cids = np.frombuffer(qids, np.int64), np.frombuffer(cids, np.int64)
                scores = np.frombuffer(qvecs).reshape(-1, dim) @ np.frombuffer(cvecs).reshape(-1, dim).T
                if exclude_self:
                    low, high = np.searchsorted(cids, qids), np.searchsorted(cids, qids, "right")
                    for i in np.flatnonzero(low < high):
                        scores[i, low[i]:high[i]] = -np.inf
                if block not in found:
                    found[block] = qids.copy(), np.zeros((len(qids), k), np.int64), np.full((len(qids), k), -np.inf)
                _, ids, top = found[block]
                better = np.flatnonzero(scores.max(axis=1) >= top[:, -1])
                if len(better):
                    more_ids, more = best(scores[better], cids)
                    more_ids, more = np.hstack([ids[better], more_ids]), np.hstack([top[better], more])
                    order = np.lexsort((more_ids, -more), axis=1)[:, :k]
                    ids[better], top[better] = np.take_along_axis(more_ids, order, 1), np.take_along_axis(more, order, 1)
        for qids, ids, top in found.values():
            out = pd.DataFrame({"query_id": np.repeat(qids, k), "vec_id": ids.ravel(), "score": top.ravel()})
            yield out[np.isfinite(out["score"])]
    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id"))
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def _all_pairs(queries: DataFrame, candidates: DataFrame, k: int, block_rows: int, exclude_self: bool) -> DataFrame:
    """Every block of queries meets every block of candidates; the blocks are read where they are needed, not shuffled."""
    asked, there = _packed(queries, block_rows), _packed(candidates, max(block_rows, CANDIDATE_ROWS))
    size = there.agg(F.coalesce(F.sum(F.octet_length("vecs")), F.lit(0))).first()[0]
    there = there.select(F.col("dim").alias("cdim"), F.col("ids").alias("cids"), F.col("vecs").alias("cvecs"))
    there = there.repartition(max(math.ceil(size / PART_BYTES), 1))
    asked = asked.repartition(queries.sparkSession.sparkContext.defaultParallelism)
    found = asked.crossJoin(there).mapInPandas(_best_of_blocks(k, exclude_self), TOPK_SCHEMA)
    return _ranked(found, k)


def topk_cosine(queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = 1024,
                exclude_self: bool = False) -> DataFrame:
    """Best ``k`` candidates per query by cosine similarity (ties by smaller candidate id).

    Both inputs are (id, vec, dim) as returned by ``usable``; only vectors of equal length meet.
    """
    return _all_pairs(queries, candidates, k, block_rows, exclude_self)


CENTRES = 1_024  # clusters of the candidates, at most: their centres are broadcast
PROBES = 500     # queries that are tried first
MOST_OPEN = 8    # other clusters that a query may need, on average, for clusters to pay


def _near_centres(centres: np.ndarray, radii: np.ndarray | None = None):
    """Angles to the centres: the nearest centre and its angle, or all centres that may hold a better candidate."""
    def angles(vectors: pd.Series) -> np.ndarray:
        rows = np.stack(vectors.to_numpy()).astype(np.float64)
        return np.arccos(np.clip(rows / np.linalg.norm(rows, axis=1, keepdims=True) @ centres.T, -1, 1))

    @F.pandas_udf("centre int, angle double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        found = angles(vectors)
        return pd.DataFrame({"centre": found.argmin(axis=1).astype(np.int32), "angle": found.min(axis=1)})

    @F.pandas_udf("array<int>")
    def others(vectors: pd.Series, own: pd.Series, worst: pd.Series) -> pd.Series:
        # A candidate is at least as far from the query as the centre is, less the cluster's radius.
        reach = np.arccos(np.clip(worst.to_numpy(np.float64), -1, 1)) + 1e-6
        open_ = angles(vectors) - radii <= reach[:, None]
        open_[np.arange(len(own)), own.to_numpy(np.int64)] = False
        return pd.Series([np.flatnonzero(row).astype(np.int32) for row in open_])
    return nearest if radii is None else others


def topk_clustered(queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = 1024,
                   exclude_self: bool = False) -> DataFrame:
    """The result of ``topk_cosine`` for vectors of one length, by way of clusters of candidates.

    Some candidates serve as centres, and every vector belongs to the nearest one. A query first meets
    the cluster at its own centre. The worst of the ``k`` found there bounds how far a better one can be,
    and only clusters within that distance are searched as well. A large cluster is cut into blocks.
    Vectors that form no clusters are compared in all pairs.
    """
    queries, candidates = stored(queries, "queries"), stored(candidates, "candidates")
    count, asked_rows = candidates.count(), max(queries.count(), 1)
    rows = candidates.orderBy(F.xxhash64("id"), "id").limit(min(CENTRES, math.ceil(count / block_rows))).collect()
    if not rows:
        return topk_cosine(queries, candidates, k, block_rows, exclude_self)
    centres = np.array([r["vec"] for r in rows])
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    nearest = _near_centres(centres)
    members = stored(candidates.select("id", "vec", nearest("vec").alias("near")).select("id", "vec", "near.*"), "clusters")
    sizes = {r["centre"]: r for r in members.groupBy("centre").agg(F.max("angle").alias("radius"), F.count("*").alias("n")).collect()}
    radii = np.array([sizes[c]["radius"] if c in sizes else -np.inf for c in range(len(centres))])
    blocks = F.array(*[F.lit(math.ceil(sizes[c]["n"] / block_rows) if c in sizes else 0) for c in range(len(centres))])

    def search(asked: DataFrame) -> DataFrame:
        """The best of each (query, centre) in ``asked``: every block of the centre meets the queries, block by block."""
        of = F.get(blocks, F.col("centre"))
        asked = asked.withColumn("block", F.explode(F.sequence(F.lit(1), of))).filter("block > 0")
        share = F.pmod(F.xxhash64("id"), F.lit(max(1, math.ceil(asked_rows / block_rows))))
        asked = asked.select("centre", "block", share.alias("part"), F.lit(0).alias("role"), "id", "vec")
        parts = asked.select("centre", "block", "part").distinct()
        there = members.withColumn("block", (F.pmod(F.xxhash64("id"), of) + 1).cast("int")).join(parts, ["centre", "block"])
        both = asked.unionByName(there.select("centre", "block", "part", F.lit(1).alias("role"), "id", "vec"))
        return both.groupBy("centre", "block", "part").applyInPandas(_score_block(k, exclude_self), TOPK_SCHEMA)

    further = _near_centres(centres, radii)

    def still_open(asked: DataFrame, hits: DataFrame) -> DataFrame:
        """The other centres that may hold a better candidate than the ``hits`` of each query."""
        worst = _ranked(hits, k).groupBy(F.col("query_id").alias("id")).agg(
            F.when(F.count("*") == k, F.min("score")).otherwise(-1.0).alias("worst"))
        return asked.join(worst, "id", "left").select("id", "vec", F.explode(
            further("vec", "centre", F.coalesce("worst", F.lit(-1.0)))).alias("centre"))

    homes = stored(queries.select("id", "vec", nearest("vec")["centre"].alias("centre")), "query-centres")
    # Some queries tell whether clusters leave much out. If not, meeting all candidates costs less than sending each query to many clusters.
    some = homes.filter(F.pmod(F.xxhash64("id"), F.lit(math.ceil(asked_rows / PROBES))) == 0)
    if still_open(some, search(some)).count() > max(MOST_OPEN, len(centres) / 64) * some.count():
        return _all_pairs(queries, candidates, k, block_rows, exclude_self)
    first = stored(search(homes), "first-hits")
    return _ranked(first.unionByName(search(still_open(homes, first))), k)


FEW_BLOCKS = 8  # with fewer blocks of candidates there is little to leave out


def topk(queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = 1024, exclude_self: bool = False) -> DataFrame:
    """Best ``k`` candidates per query: by clusters if there are many queries and candidates of one length, else all pairs."""
    same = queries is candidates
    candidates = stored(candidates, "candidates")
    queries = candidates if same else stored(queries, "queries")
    size = candidates.agg(F.count("*").alias("rows"), F.min("dim").alias("low"), F.max("dim").alias("high")).first()
    # Finding each candidate's cluster costs as much as comparing it with that many queries.
    centres = min(CENTRES, math.ceil(size["rows"] / block_rows))
    many = size["rows"] > FEW_BLOCKS * block_rows and size["low"] == size["high"] and queries.count() > centres
    queries = queries.filter(F.col("dim") == size["low"]) if many else queries
    return (topk_clustered if many else topk_cosine)(queries, candidates, k, block_rows, exclude_self)
