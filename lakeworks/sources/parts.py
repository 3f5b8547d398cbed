"""Tables in parts, whose changes rewrite only the parts that they touch."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeworks.sources.files import _fs, exists, point_to, pointed_to


class PartedTable:
    """A Parquet table with one folder for each value of ``column``.

    The table's pointer names the current folder of every part. A merge writes the touched parts to
    new folders and then moves the pointer, so readers see the table before or after it, never in
    between, and parts without a change keep their files. One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.spark, self.path, self.column = spark, path.rstrip("/"), column

    def _state(self) -> dict:
        if not exists(self.spark, f"{self.path}/_current"):
            return {"folders": {}, "merges": 0, "done": {}}
        return json.loads(pointed_to(self.spark, self.path))

    def _names(self, folder: str) -> list[str]:
        """Names of the part folders in ``folder``, such as ``zone=12``."""
        jpath, fs = _fs(self.spark, folder)
        names = [s.getPath().getName() for s in fs.listStatus(jpath)]
        return [n for n in names if n.startswith(f"{self.column}=")]

    def _read(self, schema: T.StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(*[f"{self.path}/{f}" for f in folders])
        return rows.select(*schema.fieldNames())

    def folders(self) -> dict[str, str]:
        """The current folder of each part, below the table's path."""
        return self._state()["folders"]

    def read(self) -> DataFrame:
        """All current rows. Filters on the part column leave the other parts' files unread."""
        state = self._state()
        return self._read(T.StructType.fromJson(state["schema"]), sorted(state["folders"].values()))

    def done(self, source: str) -> int:
        """The highest step of ``source`` that was merged, or -1."""
        return self._state()["done"].get(source, -1)

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
              step: tuple[str, int] | None = None, order: list[str] | None = None, as_they_come: bool = False) -> None:
        """Replace the parts that ``rows`` touch by ``combine(their rows so far, rows)``, or else by ``rows``.

        ``combine`` must keep rows in their part. A ``step`` (source, number) is merged once: one
        that is not above the last of its source, as after a restart, changes nothing. Written rows
        are sorted by ``order`` over the files of a part, and a large part gets several files.
        Rows that replace parts can also be written ``as_they_come``, without moving them first.
        """
        state = self._state()
        if step and step[1] <= state["done"].get(step[0], -1):
            return
        number = state["merges"] + 1
        if as_they_come:
            if combine or order:
                raise ValueError("rows that are combined or ordered can't be written as they come")
            folder = f"version={number}"
            rows.write.mode("overwrite").option("maxRecordsPerFile", 1_000_000).partitionBy(self.column).parquet(f"{self.path}/{folder}")
            state["folders"].update({n: f"{folder}/{n}" for n in self._names(f"{self.path}/{folder}")})
            self._point(state, number, rows, step)
            return
        # The changes are stored by part as well, which tells the touched parts and computes them once.
        changes, target = f"changes={number}", f"version={number}"
        place = [self.column, *(order or [])]  # by range, so that a task writes few parts and a large part has several tasks
        rows.repartitionByRange(*place).write.mode("overwrite").partitionBy(self.column).parquet(f"{self.path}/{changes}")
        touched = self._names(f"{self.path}/{changes}")
        if touched:
            new = self._read(rows.schema, [f"{changes}/{n}" for n in touched])
            if combine:
                new = combine(self._read(rows.schema, [state["folders"][n] for n in touched if n in state["folders"]]), new)
            (new.select(*rows.columns).repartitionByRange(*place).sortWithinPartitions(*place)
             .write.mode("overwrite").option("maxRecordsPerFile", 1_000_000).partitionBy(self.column).parquet(f"{self.path}/{target}"))
            for name in touched:
                state["folders"].pop(name, None)
            state["folders"].update({n: f"{target}/{n}" for n in self._names(f"{self.path}/{target}")})
        self._point(state, number, rows, step)

    def _point(self, state: dict, number: int, rows: DataFrame, step: tuple[str, int] | None) -> None:
        state.update(merges=number, schema=json.loads(rows.schema.json()))
        if step:
            state["done"][step[0]] = step[1]
        point_to(self.spark, self.path, json.dumps(state))
