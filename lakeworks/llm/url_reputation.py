"""URL filter: fixed host rules, and the reputation of hosts that no rule covers.

A host with few labelled pages says little by itself. Its share of good pages is therefore
shrunk towards that of its registered domain, the domain's towards that of its suffix, and the
suffix's towards the overall share, each through a beta prior whose weight the data give.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ["ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn",
                 "com.mx", "com.tr", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.uk"]

DEVIATIONS = 2.0   # width of the posterior bound
LEAST_GOOD = 0.5   # a host is blocked if even the upper bound of its good share lies below this


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits a URL, and its verdict; nulls if there is none.

    A rule such as ``example.org/docs/`` fits the host, its subdomains, and paths that begin so.
    """
    rule = verdict = F.lit(None).cast("string")
    for name, decision in sorted(rules, key=lambda r: len(r[0])):
        own, slash, start = name.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _parents(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host, without its port."""
    labels = F.split(F.regexp_replace(host, ":[0-9]*$", ""), r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    long = last(2).isin(LONG_SUFFIXES)
    return F.when(long, last(3)).otherwise(last(2)), F.when(long, last(2)).otherwise(last(1))


def _shrunk(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Posterior ``a`` and ``b`` of each child's good share, from its own counts and its parent's mean.

    The prior's weight follows from how much the children differ beyond chance.
    """
    joined = children.join(parents.select(key, (F.col("a") / (F.col("a") + F.col("b"))).alias("mean")), key)
    chance, n = F.col("mean") * (1 - F.col("mean")), F.col("n")
    spread = joined.filter("n > 0").agg(
        F.sum((F.col("good") - n * F.col("mean")) ** 2 / n).alias("seen"), F.sum(chance).alias("expected"),
        F.sum((n - 1) * chance).alias("room"))
    alike = F.greatest((F.col("seen") - F.col("expected")) / F.greatest("room", F.lit(1e-9)), F.lit(0.001))
    weight = spread.select(F.coalesce(1 / F.least(alike, F.lit(0.5)) - 1, F.lit(1.0)).alias("weight"))
    return (joined.crossJoin(F.broadcast(weight))  # one row
            .withColumn("a", F.col("good") + F.col("weight") * F.col("mean"))
            .withColumn("b", n - F.col("good") + F.col("weight") * (1 - F.col("mean"))).drop("mean", "weight"))


def reputations(outcomes: DataFrame) -> DataFrame:
    """Per ``host``: the beta posterior (``a``, ``b``) of its share of good pages.

    ``outcomes`` has one row per page with ``host`` and ``good`` (null if the page has no label).
    """
    domain, suffix = _parents(F.col("host"))
    hosts = (outcomes.groupBy("host").agg(F.count("good").alias("n"), F.count_if("good").alias("good"))
             .withColumns({"domain": domain, "suffix": suffix}))
    total = lambda rows, *keys: rows.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    domains = total(hosts, "domain", "suffix")
    suffixes = total(domains, "suffix").withColumn("top", F.lit(1))
    # One good and one bad page as a start keep the overall share off 0 and 1.
    overall = total(suffixes, "top").select("top", (F.col("good") + 1).alias("a"), (F.col("n") - F.col("good") + 1).alias("b"))
    return _shrunk(hosts, _shrunk(domains, _shrunk(suffixes, overall, "top"), "suffix"), "domain").select("host", "a", "b")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url", good: str = "good") -> DataFrame:
    """Allow or block every page by its URL.

    ``rules`` are (rule, verdict) pairs; ``good`` says how a page turned out, null where unknown.
    Returns the input's columns as struct ``row``, with ``host``, ``path``, ``rule`` (null if none
    fits), ``good_share`` (the host's expected share of good pages) and ``verdict``. A URL that is
    null or has no ``://`` has an empty host, which is judged like any other. Repeated pages count
    each; an empty table gives no rows.
    """
    host, path = host_and_path(F.coalesce(F.col(f"`{url}`"), F.lit("")))
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"), host.alias("host"),
                        path.alias("path"), F.col(f"`{good}`").cast("boolean").alias("good"))
    known = reputations(rows.select("host", "good"))
    a, b = F.col("a"), F.col("b")
    share = a / (a + b)
    bound = share + DEVIATIONS * F.sqrt(share * (1 - share) / (a + b + 1))
    rule, decided = fitting_rule(F.col("host"), F.col("path"), rules)
    return rows.join(known, "host").select(
        "row", "host", "path", rule.alias("rule"), share.alias("good_share"),
        F.coalesce(decided, F.when(bound < LEAST_GOOD, "block").otherwise("allow")).alias("verdict"))
