"""Quality rules for documents: fixed limits first, then robust multivariate outliers.

Every text is described by a few statistics. Within each language and source, the minimum
covariance determinant estimate finds the centre and spread of the most concentrated part of
the documents, so junk does not widen its own tolerance. Documents far from that centre by
Mahalanobis distance are rejected. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.session import stored

WHITE = " \t\n\x0b\f\r"
WINDOW = 5

# Feature: the smallest standard deviation that is believed. Most documents of a group hold no
# symbols or repeats at all; without a floor, the first symbol would be infinitely far away.
FEATURES = {"word_length": 0.1, "symbols": 0.04, "capitals": 0.08, "repeats": 0.1, "line_repeats": 0.12}

CORE_SHARE = 0.75     # part of a group that its estimate rests on
STEPS = 12            # concentration steps at most; they end when no group's estimate tightens any more
SETTLED = 0.01        # least fall of a covariance's log determinant, halved, that is worth another step
PRIOR_ROWS = 30       # weight of the pooled estimate in each group's own
REJECT_BEYOND = 0.999999  # chi-square probability of the distance


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Wilson and Hilferty's approximation."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(probability) * spread ** 0.5) ** 3


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``stats``, a struct of counts over the whole text; a null text counts as empty.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the words that lie in a
    window of five words found twice or more in the text, ``n_dup_lines`` the lines with a word
    that equal an earlier line.
    """
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                      F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    row = row.withColumn("trimmed", F.btrim("text", F.lit(WHITE)))
    row = row.select(
        "row", "text",
        F.when(F.col("trimmed") == "", F.array().cast("array<string>"))
        .otherwise(F.split("trimmed", r"[\x20\x09-\x0D]+")).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "").alias("lines"))
    word = F.col("words")
    windows = F.when(F.size(word) > WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(word) - WINDOW),
        lambda i: F.xxhash64(*[F.get(word, i + k) for k in range(WINDOW)])))
    row = row.withColumn("windows", F.coalesce(windows, F.array().cast("array<bigint>")))
    # Only texts with a repeated window pay for sorting windows together with their places.
    placed = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    row = row.withColumn("placed", placed)
    near = F.col("placed")
    same = lambda e, j: (F.coalesce(F.get(near, j - 1)["h"] == e["h"], F.lit(False))
                         | F.coalesce(F.get(near, j + 1)["h"] == e["h"], F.lit(False)))
    row = row.withColumn("starts", F.sort_array(F.transform(F.filter(near, same), lambda e: e["i"])))
    start = F.col("starts")
    covered = F.aggregate(
        F.transform(start, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(start, j + 1) - x, F.lit(WINDOW)))),
        F.lit(0).cast("bigint"), lambda total, x: total + x)
    stats = F.struct(
        F.size(word).cast("bigint").alias("n_words"),
        F.length(F.array_join(word, "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("bigint").alias("n_capitals"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).alias("n_repeat_words"))
    return row.select("row", stats.alias("stats"))


def base_failed(stats: Column) -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return (stats["n_words"] < 10) | (100 * stats["n_repeat_words"] > 20 * stats["n_words"])


def _features(stats: Column) -> Column:
    """Shares, by square root and logarithm brought closer to a normal shape."""
    share = lambda n, of: F.sqrt(stats[n] / (stats[of] + 1))
    return F.array(F.log((stats["word_chars"] + 1) / (stats["n_words"] + 1)), share("n_symbols", "word_chars"),
                   share("n_capitals", "word_chars"), share("n_repeat_words", "n_words"),
                   share("n_dup_lines", "n_lines"))


def _distance(x: Column, centre: Column, root: Column) -> Column:
    """Squared Mahalanobis distance, by the rows of the inverse Cholesky factor."""
    p = len(FEATURES)
    parts = [reduce(add, [root[i * p + j] * (x[j] - centre[j]) for j in range(i + 1)]) for i in range(p)]
    return reduce(add, [part * part for part in parts])


def _estimate(core: DataFrame, group: list[str]) -> DataFrame:
    """Per group, which includes ``start``: the centre, and the inverse Cholesky factor of the covariance, of the given rows."""
    p, x = len(FEATURES), F.col("x")
    pairs = [(i, j) for i in range(p) for j in range(i + 1)]
    sums = [F.sum(x[i]).alias(f"s{i}") for i in range(p)] + [F.sum(x[i] * x[j]).alias(f"q{i}{j}") for i, j in pairs]
    own = core.groupBy(*group).agg(F.count("*").cast("double").alias("n"), *sums)
    names = ["n", *[f"s{i}" for i in range(p)], *[f"q{i}{j}" for i, j in pairs]]
    pool = own.groupBy("start").agg(*[F.sum(c).alias(f"all_{c}") for c in names])
    both = own.join(F.broadcast(pool), "start")  # one row for each start
    weigh = lambda c: F.col(c) + PRIOR_ROWS * F.col(f"all_{c}") / F.col("all_n")
    both = both.select(*group, *[(weigh(c) / (F.col("n") + PRIOR_ROWS)).alias(c) for c in names[1:]])
    floors = list(FEATURES.values())
    for i, j in pairs:  # Cholesky factor of the covariance, column by column
        value = F.col(f"q{i}{j}") - F.col(f"s{i}") * F.col(f"s{j}") + (floors[i] ** 2 if i == j else 0.0)
        value = reduce(lambda v, k: v - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), value)
        both = both.withColumn(f"l{i}{j}", F.sqrt(F.greatest(value, F.lit(1e-12))) if i == j else value / F.col(f"l{j}{j}"))
    for i, j in sorted(pairs, key=lambda ij: ij[0] - ij[1]):  # its inverse
        value = F.lit(1.0) if i == j else -reduce(add, [F.col(f"l{i}{k}") * F.col(f"r{k}{j}") for k in range(j, i)])
        both = both.withColumn(f"r{i}{j}", value / F.col(f"l{i}{i}"))
    root = [F.col(f"r{i}{j}") if j <= i else F.lit(0.0) for i in range(p) for j in range(p)]
    return both.select(*group, F.array(*[F.col(f"s{i}") for i in range(p)]).alias("centre"), F.array(*root).alias("root"))


def estimates(rows: DataFrame, group: list[str]) -> DataFrame:
    """Minimum-covariance-determinant estimates of ``x`` per group, with the distances' ``scale``.

    There are two starts: medians with quartile distances, which know no correlation, and the covariance
    after far rows are drawn towards the medians. Each concentrates: a step keeps the nearest part of a
    group and estimates again from it, until the determinants no longer fall. The start with the least
    determinant wins. Quantiles and moments are merged map-side, so the size of a group does not matter.
    """
    p, x = len(FEATURES), F.col("x")
    quartiles = rows.groupBy(*group).agg(*[F.percentile_approx(x[i], [0.25, 0.5, 0.75]).alias(f"p{i}") for i in range(p)])
    spread = [F.greatest((F.col(f"p{i}")[2] - F.col(f"p{i}")[0]) / 1.349, F.lit(floor))
              for i, floor in enumerate(FEATURES.values())]
    diagonal = [1 / spread[i] if i == j else F.lit(0.0) for i in range(p) for j in range(p)]
    centre, root, keys = F.col("centre"), F.col("root"), [*group, "start"]
    # A step's few rows are stored, so that they are broadcast and the next step does not repeat all steps before it.
    first = stored(quartiles.select(*group, F.lit(0).alias("start"), F.array(*[F.col(f"p{i}")[1] for i in range(p)]).alias("centre"),
                                    F.array(*diagonal).alias("root")), "estimates")
    beyond = F.sqrt(F.greatest(_distance(x, centre, root) / p, F.lit(1.0)))
    drawn = rows.join(first, group).select(*group, F.lit(1).alias("start"), F.array(
        *[centre[i] + (x[i] - centre[i]) / beyond for i in range(p)]).alias("x"))
    found, size = first.unionByName(_estimate(drawn, keys)), -reduce(add, [F.log(root[i * p + i]) for i in range(p)])
    last = None
    for step in range(STEPS):
        found = stored(found.select(*keys, "centre", "root", size.alias("size")), "estimates")
        if step > 1:
            fall = found.join(last.select(*keys, F.col("size").alias("before")), keys).agg(F.max(F.col("before") - F.col("size"))).first()[0]
            if fall is None or fall < SETTLED:
                break
        far = rows.join(found, group).withColumn("d", _distance(x, centre, root))
        cut = stored(far.groupBy(*keys).agg(F.percentile_approx("d", CORE_SHARE).alias("cut")), "cuts")
        last, found = found, _estimate(far.join(cut, keys).filter("d <= cut"), keys)
    best = found.groupBy(*group).agg(F.min_by(F.struct("centre", "root"), size).alias("best"))
    found = stored(best.select(*group, "best.*"), "estimates")
    far = rows.join(found, group).withColumn("d", _distance(x, F.col("centre"), F.col("root")))
    middle = far.groupBy(*group).agg(F.percentile_approx("d", 0.5).alias("middle"))
    # A core is narrower than its group; the median distance puts that right.
    scale = F.greatest(F.col("middle") / chi_square_quantile(0.5, p), F.lit(1.0))
    return stored(found.join(middle, group).withColumn("scale", scale).drop("middle"), "estimates")


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
          carry: list[str] | None = None) -> DataFrame:
    """The input's columns as struct ``row``, with ``stats``, ``base_failed``, ``distance`` and ``kept``.

    ``carry`` names the columns to return, if not all: what is carried is stored once on the way.

    ``distance`` is the squared Mahalanobis distance within the row's language and source (null
    counts as a value of its own), divided by the group's scale. Rows that break a fixed limit are
    rejected and do not take part in the estimates. Repeated rows are judged alike; an empty table
    gives no rows.
    """
    key = lambda c: F.to_json(F.struct(F.col(f"row.`{c}`").cast("string").alias("v")))
    row = F.struct(*[F.col(f"row.`{c}`") for c in (docs.columns if carry is None else carry)])
    rows, group = stored(with_statistics(docs, text).select(
        row.alias("row"), "stats", base_failed(F.col("stats")).alias("base_failed"), key(lang).alias("language"),
        key(source).alias("origin"), _features(F.col("stats")).alias("x")), "text-statistics"), ["language", "origin"]
    found = estimates(rows.filter("not base_failed").select(*group, "x"), group)
    limit = chi_square_quantile(REJECT_BEYOND, len(FEATURES))
    distance = _distance(F.col("x"), F.col("centre"), F.col("root")) / F.col("scale")
    return (rows.join(found, group, "left").withColumn("distance", distance)
            .select("row", "stats", "base_failed", "distance",
                    (~F.col("base_failed") & (F.col("distance") <= limit)).alias("kept")))
