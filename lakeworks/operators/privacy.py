"""Privacy transforms: salted pseudonyms, partial masks, redaction, row filters and age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeworks.functions.time import whole_years_between

DEFAULT_SALT = "BEANS"

# Age bands: lower bound (inclusive) and label, in increasing order.
AGE_BANDS = [
    (18, "18-25"), (25, "25-35"), (35, "35-45"), (45, "45-55"),
    (55, "55-65"), (65, "65-75"), (75, "75-85"), (85, "85-95"), (95, "95+"),
]


def pseudonym(id_col, salt: str = DEFAULT_SALT) -> Column:
    """Lower-case hex SHA-256 of the id's decimal text followed by the salt."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.sha2(F.concat(c.cast("string"), F.lit(salt)), 256)


def mask_all_but_last(col, keep: int = 2) -> Column:
    """Replace every character but the last ``keep`` by '*'; short values stay as they are."""
    c = F.col(col) if isinstance(col, str) else col
    n = F.length(c)
    return F.when(n <= keep, c).otherwise(F.concat(F.repeat(F.lit("*"), n - keep), F.right(c, F.lit(keep))))


def age_band(dob, as_of) -> Column:
    age = whole_years_between(dob, as_of)
    expr = F.when(F.col(dob).isNull() if isinstance(dob, str) else dob.isNull(), F.lit("invalid age"))
    expr = expr.when(age < 18, F.lit("under 18"))
    bounds = AGE_BANDS
    for (lo, label), nxt in zip(bounds, bounds[1:] + [(None, None)]):
        hi = nxt[0]
        expr = expr.when(age < hi, F.lit(label)) if hi is not None else expr.otherwise(F.lit(label))
    return expr


MASK_FUNCTION = "mask_all_but_last_two"


def register_sql_functions(spark) -> None:
    """Register the masking rule as a SQL function, so views and SQL reports can call it."""
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {MASK_FUNCTION}(x STRING) RETURNS STRING
                  RETURN CASE WHEN length(x) <= 2 THEN x
                              ELSE concat(repeat('*', length(x) - 2), right(x, 2)) END""")
