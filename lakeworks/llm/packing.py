"""Documents packed into training sequences by best fit, longest piece first."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from lakeworks.llm.word_encoding import WordEncoder
from lakeworks.session import stored

GROUP_TOKENS = 3_000_000  # tokens that are packed together, about: some 700 sequences of 4,096
SLICE = 300               # documents encoded at once


class OpenBins:
    """Open bins by remaining capacity, under a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)  # whether any bin is open below a node
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _mark(self, remaining: int, value: bool) -> None:
        node = remaining + self.leaves
        self.filled[node] = value
        while node > 1:
            node //= 2
            value = self.filled[2 * node] or self.filled[2 * node + 1]
            if self.filled[node] == value:
                return
            self.filled[node] = value

    def add(self, remaining: int, number: int) -> None:
        if not self.bins[remaining]:
            self._mark(remaining, True)
        self.bins[remaining].append(number)

    def take(self, length: int) -> tuple[int, int] | None:
        """Close and return the bin with the least capacity of ``length`` or more: (capacity, bin)."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        remaining = node - self.leaves
        number = self.bins[remaining].pop()
        if not self.bins[remaining]:
            self._mark(remaining, False)
        return remaining, number


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each length, none of them over the capacity, placed in the given order."""
    open_bins, bins, offsets, used = OpenBins(capacity), [], [], 0
    for length in lengths:
        remaining, number = open_bins.take(length) or (capacity, used)
        used += number == used
        bins.append(number)
        offsets.append(capacity - remaining)
        if remaining > length:
            open_bins.add(remaining - length, number)
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer_file: str, text: str = "text", capacity: int = 4096, end: int = 1) -> DataFrame:
    """Each document's ids and the id ``end``, cut into pieces: (``row``, ``piece``, ``start``, ``length``, ``ids``).

    ``row`` holds the document's other columns, if it has any; ``ids`` are little-endian unsigned 32-bit. Only texts
    longer than ``capacity`` are cut. A null text counts as empty and still has its end.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(WordEncoder(tokenizer_file))
    closing, step = end.to_bytes(4, "little"), 4 * capacity

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for i in range(0, len(part), SLICE):
                some = part.iloc[i:i + SLICE]
                ids = [x + closing for x in encoder.value.ids(some["text"].tolist())]
                pieces = [(n, x[s:s + step]) for x in ids for n, s in enumerate(range(0, len(x), step))]
                counts = [-(-len(x) // step) for x in ids]
                out = some.drop(columns="text").loc[some.index.repeat(counts)].reset_index(drop=True)
                out["piece"] = [n for n, _ in pieces]
                out["start"] = out["piece"] * capacity
                out["ids"] = [x for _, x in pieces]
                yield out

    columns = [c for c in docs.schema.fields if c.name != text]
    rows = docs.select(*[F.col(f"`{c.name}`").alias(f"c{i}") for i, c in enumerate(columns)],
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("text"))
    schema = StructType([*[StructField(f"c{i}", c.dataType) for i, c in enumerate(columns)],
                         StructField("piece", LongType()), StructField("start", LongType()), StructField("ids", BinaryType())])
    row = F.struct(*[F.col(f"c{i}").alias(c.name) for i, c in enumerate(columns)])
    return rows.mapInPandas(cut, schema).select(
        *[row.alias("row")] * bool(columns), "piece", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"), "ids")


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Pack pieces of a ``length`` up to ``capacity`` into sequences; other columns are handed on.

    Adds ``sequence_id`` and ``offset``, the piece's place there. Repeated rows are packed each; an
    empty table gives no rows. All columns go through a shuffle: leave out token ids that only the
    caller's next step needs, or replace them by a number.

    Pieces are dealt evenly into groups by a hash of their number, copies like others, and each
    group is packed on its own, longest piece first: a task's memory stays bounded, at the price of
    one part-filled sequence a group.
    """
    pieces = stored(pieces, "pieces")
    groups = max(1, math.ceil((pieces.agg(F.sum("length")).first()[0] or 0) / GROUP_TOKENS))
    # Stored pieces keep their number, which tells repeated rows apart.
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("length", ascending=False, kind="stable")
        bins, offsets = best_fit(group["length"].tolist(), capacity)
        group["sequence_id"] = group["group"] * 2**32 + bins
        group["offset"] = offsets
        return group

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return pieces.groupBy("group").applyInPandas(fit, schema).drop("group")
