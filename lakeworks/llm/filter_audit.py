"""What each filter of a corpus removes, in every order in which the filters can be applied.

Filters that look at one text give one bit each. Whether a text repeats one with a smaller id is
found with compressed tries: texts are dealt by ranges of their beginnings, the whole texts of a
range go into one trie, and each text's last node holds the smallest id. Every document then is one
small mask of the filters that it fails, and only counts of masks are needed to compare the orders.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.session import stored

RANGE_BYTES = 32 << 20  # text in one trie, about
SAMPLED = 16            # texts for each range whose order decides where the ranges begin
DEALT_BY = 256          # bytes of a text by which the sample is dealt
SENT = 4 << 20          # bytes of text in one batch, about

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUED = bytes(range(0x80, 0xC0))  # UTF-8 bytes that don't begin a character
MARKS = re.compile(rb"[#$%&*|]")


def text_failures(text: bytes) -> int:
    """One bit for each check that a UTF-8 text fails: short, repetitive, capitals, marks."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < 50) | (100 * len(set(words)) < 65 * len(words)) << 1
            | (100 * capitals > 5 * len(text.translate(None, CONTINUED))) << 2 | (MARKS.search(text) is not None) << 3)


class Node:
    __slots__ = ("label", "children", "held")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, Node] = {}
        self.held: tuple | None = None


def shared_length(a: bytes, b: bytes) -> int:
    """How many bytes two texts have in common at their beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


class TextTrie:
    """Whole texts in a compressed trie; where a text ends stand its smallest id and the rows that have it."""

    def __init__(self):
        self.root = Node(b"")

    def _end(self, text: bytes) -> Node:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                return child
            if not text.startswith(child.label, at):
                shared = shared_length(child.label, text[at:at + len(child.label)])
                fork = node.children[text[at]] = Node(child.label[:shared])
                child.label = child.label[shared:]
                fork.children[child.label[0]] = child
                child = fork
            node, at = child, at + len(child.label)
        return node

    def add(self, text: bytes, id, part: str, mask: int, rows: int) -> list[tuple]:
        """Insert a text and return what is now known to repeat a smaller id: (id, part, mask, rows)."""
        node = self._end(text)
        if node.held is None or id < node.held[0]:
            beaten, node.held = node.held, (id, mask, Counter({part: rows}))
            return [(beaten[0], p, beaten[1], n) for p, n in beaten[2].items()] if beaten else []
        if id > node.held[0]:
            return [(id, part, mask, rows)]
        node.held[2][part] += rows
        return []

    def firsts(self) -> Iterator[tuple[bytes, tuple]]:
        """Every text with the row (id, part, mask, rows) of its smallest id, one for each part."""
        left = [(b"", self.root)]
        while left:
            before, node = left.pop()
            text = before + node.label
            if node.held:
                yield from ((text, (node.held[0], p, node.held[1], n)) for p, n in node.held[2].items())
            left.extend((text, child) for child in node.children.values())


class Batches:
    """Collects rows until they fill an Arrow batch."""

    def __init__(self, kinds: dict[str, pa.DataType]):
        self.schema = pa.schema(list(kinds.items()))
        self.rows: list[tuple] = []
        self.size = 0

    def add(self, row: tuple, size: int = 0) -> Iterator[pa.RecordBatch]:
        self.rows.append(row)
        self.size += size + 64
        if self.size > SENT:
            yield self.rest()

    def rest(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [[]] * len(self.schema)
        done = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, self.schema)], schema=self.schema)
        self.rows, self.size = [], 0
        return done


def range_starts(texts: DataFrame, ranges: int, size: int) -> list[bytes]:
    """Beginnings of texts that cut the corpus (column ``text``, ``size`` bytes) into about equal ranges.

    Each is just long enough to tell two neighbouring texts of a sample apart; where texts share a
    long passage, the shortest beginning nearby is taken. The sample decides how the work is dealt,
    never about results.
    """
    def cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, near, found = None, [], []
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if last is not None:
                    near.append(text[:shared_length(last, text) + 1])
                if len(near) == SAMPLED:
                    found.append(min(near, key=len))
                    near = []
                last = text
        yield pa.RecordBatch.from_arrays([pa.array(found + [min(near, key=len)] if near else found, pa.binary())], ["start"])

    if ranges < 2:
        return []
    # Long texts are drawn more often, as they fill a range sooner; copies are drawn together and count once.
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.octet_length("text") * (SAMPLED * ranges / size * (1 << 40))
    # Spark sends a part of what it ranges by to the driver, so that must be short.
    drawn = texts.filter(drawn).distinct().repartitionByRange(F.substring("text", 1, DEALT_BY)).sortWithinPartitions("text")
    starts = drawn.mapInArrow(cuts, "start binary").toArrow()
    return sorted(set(starts["start"].to_pylist()))


def failed_filters(docs: DataFrame, id: str = "doc_id", text: str = "text", part: str = "source",
                   checks: Callable[[bytes], int] = text_failures, copy: int = 16) -> DataFrame:
    """The filters that each document fails: (``id``, ``part``, ``mask``, ``rows``).

    ``checks`` gives the bits of a UTF-8 text; the bit ``copy`` is set if a smaller id has the same
    text. A null text counts as empty and a null part as "". A null id is neither smaller nor larger
    than others. Rows with the same id, part and text are counted in ``rows``, null ids by task.

    Copies that meet in a task are settled there, so that of a text with very many copies only one
    row a task is dealt to the range of the text.
    """
    texts = docs.select(F.col(f"`{id}`").alias("id"), F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    starts = docs.sparkSession.sparkContext.broadcast(range_starts(texts.select("text"), math.ceil(size / RANGE_BYTES), size))
    ranges = len(starts.value) + 1
    kinds = {"part": pa.string(), "mask": pa.int32(), "rows": pa.int64()}

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, trie, filled, unnamed = None, TextTrie(), 0, Counter()

        def sent() -> Iterator[pa.RecordBatch]:
            for value, row in trie.firsts():
                yield from out.add((*row, value, bisect_right(starts.value, value)), len(value))

        for batch in batches:
            out = out or Batches({"id": batch.schema.field("id").type, **kinds, "text": pa.binary(), "range": pa.int32()})
            for name, source, value in zip(*(batch.column(c).to_pylist() for c in ("id", "part", "text"))):
                mask = checks(value)
                if name is None:
                    unnamed[source, mask] += 1
                    continue
                for row in trie.add(value, name, source, mask, 1):
                    yield from out.add((row[0], row[1], row[2] | copy, row[3], None, hash(row[0]) % ranges))
                filled += len(value)
                if filled > RANGE_BYTES:
                    yield from sent()
                    trie, filled = TextTrie(), 0
        if out:
            yield from sent()
            for (source, mask), n in unnamed.items():
                yield from out.add((None, source, mask, n, None, 0))
            yield out.rest()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, trie = None, TextTrie()
        for batch in batches:
            out = out or Batches({"id": batch.schema.field("id").type, **kinds})
            for *row, value in zip(*(batch.column(c).to_pylist() for c in ("id", "part", "mask", "rows", "text"))):
                if value is None:
                    yield from out.add(tuple(row))
                else:
                    for name, source, mask, n in trie.add(value, *row):
                        yield from out.add((name, source, mask | copy, n))
        if out:
            for _, row in trie.firsts():
                yield from out.add(row)
            yield out.rest()

    kind = dict(texts.dtypes)["id"]
    settled = texts.mapInArrow(settle, f"id {kind}, part string, mask int, rows long, text binary, range int")
    return settled.repartitionById(ranges, F.col("range")).mapInArrow(merge, f"id {kind}, part string, mask int, rows long")


def interactions(counts: DataFrame, letters: str, totals: list[str]) -> DataFrame:
    """What each filter removes at each place of every order, from counts of masks.

    ``counts`` has ``part``, ``mask`` (bit i: fails the filter ``letters[i]``), ``rows`` and the long
    columns ``totals``; it may have several rows for a mask. Returns for each part, ``filter_order``
    and ``step`` (from 1) the rows ``kept`` after the step, ``removed`` by it, ``redundant`` (failing
    its filter, but removed before), ``unique_fails`` (failing its filter alone), the sum of each
    total over the removed rows, and ``shapley``: what the filter removes over all orders.
    """
    sums = ["rows", *totals]
    masks = counts.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in sums]).groupBy("part").agg(
        F.collect_list(F.struct("mask", *sums)).alias("masks"))
    orders = ",".join("".join(order) for order in permutations(letters))
    steps = masks.withColumn("filter_order", F.explode(F.split(F.lit(orders), ","))).select(
        "*", F.posexplode(F.split("filter_order", "")).alias("step", "letter"))
    bit = lambda letter: F.expr("shiftleft(1, {} - 1)".format(f"instr('{letters}', {letter})"))
    steps = steps.withColumn("own", bit("letter")).withColumn("before", F.expr(
        f"aggregate(slice(split(filter_order, ''), 1, step), 0, (all, x) -> all | shiftleft(1, instr('{letters}', x) - 1))"))

    def total(column: str, condition: Callable[[Column, Column, Column], Column]) -> Column:
        chosen = F.filter("masks", lambda m: condition(m["mask"], F.col("own"), F.col("before")))
        return F.aggregate(chosen, F.lit(0).cast("long"), lambda all, m: all + m[column])

    fails = lambda mask, filters: mask.bitwiseAND(filters) != 0
    removed = lambda mask, own, before: fails(mask, own) & ~fails(mask, before)
    # A row that fails k filters is removed by each of them in one k-th of all orders.
    share = F.aggregate(F.filter("masks", lambda m: fails(m["mask"], F.col("own"))), F.lit(0).cast("long"),
                        lambda all, m: all + m["rows"] * F.floor(F.lit(math.factorial(len(letters))) / F.bit_count(m["mask"])))
    return steps.select(
        "part", "filter_order", (F.col("step") + 1).alias("step"),
        total("rows", lambda mask, own, before: ~fails(mask, own) & ~fails(mask, before)).alias("kept"),
        total("rows", removed).alias("removed"),
        total("rows", lambda mask, own, before: fails(mask, own) & fails(mask, before)).alias("redundant"),
        total("rows", lambda mask, own, before: mask == own).alias("unique_fails"),
        *[total(c, removed).alias(c) for c in totals], share.alias("shapley"))


def audit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Interactions of five filters over a corpus, by part of it.

    A: under 50 words; B: fewer than 65 different words in 100; C: more than 5 capitals A-Z in 100
    characters; D: any of the marks #$%&*|; E: the text of a smaller id. ``labels`` has the id column,
    ``quality`` and ``toxic``; a document counts as good or toxic if any of its labels says 1. An
    empty table gives no rows.
    """
    failed = stored(failed_filters(docs, id, text, part), "failed-filters")
    known = labels.groupBy(F.col(f"`{id}`").alias("id")).agg(
        *[F.max(F.coalesce((F.col(c) == 1).cast("int"), F.lit(0))).alias(c) for c in ("quality", "toxic")])
    counts = failed.join(known, "id", "left").select(
        "part", "mask", "rows", *[(F.col("rows") * F.coalesce(F.col(c), F.lit(0))).alias(name)
                                  for c, name in (("quality", "good_lost"), ("toxic", "toxic_lost"))])
    return interactions(counts, "ABCDE", ["good_lost", "toxic_lost"])
