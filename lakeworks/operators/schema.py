"""Table schema changes expressed as one projection: add, backfill, drop, rename and retype columns,
and generated columns that are computed when absent and checked when supplied."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.sources.files import append_with_schema, pointed_to, publish_load, read_published


class GeneratedColumnMismatch(Exception):
    """A supplied value of a generated column disagrees with its expression."""


@dataclass
class Migration:
    add: dict[str, Column] = field(default_factory=dict)      # new column -> backfill expression
    drop: list[str] = field(default_factory=list)
    rename: dict[str, str] = field(default_factory=dict)      # old -> new
    retype: dict[str, str] = field(default_factory=dict)      # column -> SQL type
    convert: dict[str, Column] = field(default_factory=dict)  # column -> expression of its new values

    def is_applied(self, columns: list[str]) -> bool:
        """Whether a table with these columns went through this migration already."""
        return not set(columns) & {*self.drop, *self.rename} and {*self.add, *self.rename.values()} <= set(columns)


def migrate(df: DataFrame, m: Migration) -> DataFrame:
    """Apply a migration in a single projection; the caller writes the result as the new table."""
    cols = []
    for c in df.columns:
        if c in m.drop:
            continue
        expr = m.convert.get(c, F.col(c))
        expr = expr.cast(m.retype[c]) if c in m.retype else expr
        cols.append(expr.alias(m.rename.get(c, c)))
    cols += [e.alias(n) for n, e in m.add.items()]
    return df.select(*cols)


def with_generated(df: DataFrame, generated: dict[str, Column]) -> DataFrame:
    """Fill generated columns; when a column is supplied, every non-NULL value must equal its expression."""
    out = df
    for name, expr in generated.items():
        if name in out.columns:
            bad = out.filter(F.col(name).isNotNull() & ~F.col(name).eqNullSafe(expr)).limit(1).count()
            if bad:
                raise GeneratedColumnMismatch(f"supplied {name} disagrees with its generating expression")
            out = out.withColumn(name, F.coalesce(F.col(name), expr))
        else:
            out = out.withColumn(name, expr)
    return out


def migrate_table(spark: SparkSession, table_dir: str, m: Migration) -> None:
    """Migrate a published table where it is stored; one that is migrated already stays as it is.

    The new rows are written beside the old ones, and the table points to them only when they are complete.
    """
    table = read_published(spark, table_dir)
    if not m.is_applied(table.columns):
        publish_load(spark, migrate(table, m), table_dir)


def append_generated(spark: SparkSession, rows: DataFrame, table_dir: str, generated: dict[str, Column]) -> None:
    """Append to a published table with its generated columns filled; one contradicting row refuses them all."""
    append_with_schema(spark, with_generated(rows, generated), pointed_to(spark, table_dir))
