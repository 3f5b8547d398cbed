"""Customer change-feed jobs: validation, SCD 1/2 tables and a day-versioned history kept as data.

The feed is unordered and dirty. Rows are validated with expectations, folded by their
sequence timestamp, and versioned one version per day so that as-of reads, change feeds,
restores, retention and copies are ordinary queries over the history table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import cdc, history as hist
from lakeworks.operators.merge import merge_changed_only, merge_upsert
from lakeworks.operators.quality import Rule, append_rule_counts, apply_expectations, new_run_id, rule_counts
from lakeworks.session import scratch_path
from lakeworks.sources.files import exists
from lakeworks.sources.tables import read_table
from lakeworks.streaming.runner import run_available

KEYS = ["customer_id"]
VALUE_COLS = ["name", "email", "address", "city", "state", "zip_code", "timestamp"]
HISTORY_COLS = ["customer_id", *hist.META_COLS, *VALUE_COLS]
# Start of the version clock: version v holds the changes with timestamp < HISTORY_EPOCH + (v + 1) days.
HISTORY_EPOCH = 1714608000
DAY = 86_400

EMAIL_PATTERN = r"^([a-zA-Z0-9_\-\.]+)@([a-zA-Z0-9_\-\.]+)\.([a-zA-Z]{2,5})$"
CDC_RULES = [
    Rule("valid_id", "customer_id IS NOT NULL", "drop"),
    Rule("valid_operation", "operation IS NOT NULL", "drop"),
    Rule("valid_email", f"rlike(email, r'{EMAIL_PATTERN}') OR operation = 'DELETE'", "drop"),
    Rule("valid_name", "name IS NOT NULL OR operation = 'DELETE'", "warn"),
    Rule("valid_address", "(address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL "
                          "AND zip_code IS NOT NULL) OR operation = 'DELETE'", "warn"),
]
GATE_RULE = Rule("valid_id", "customer_id IS NOT NULL", "fail")


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "customer_cdc")


def clean_feed(feed: DataFrame) -> DataFrame:
    return apply_expectations(feed, CDC_RULES)


def feed_rule_counts(feed: DataFrame) -> DataFrame:
    return rule_counts(feed, CDC_RULES)


def current_rows(clean: DataFrame) -> DataFrame:
    cur = cdc.scd1(clean, KEYS, ["timestamp"], F.col("operation") == "DELETE")
    return cur.select(*KEYS, *VALUE_COLS)


def version_of(ts_col: str = "timestamp") -> F.Column:
    return F.greatest(F.lit(0), F.floor((F.col(ts_col) - F.lit(HISTORY_EPOCH)) / DAY)).cast("long")


def commit_time(version_col: str = "__v") -> F.Column:
    return F.timestamp_seconds(F.lit(HISTORY_EPOCH) + (F.col(version_col) + 1) * DAY)


def history_rows(clean: DataFrame) -> DataFrame:
    """One change row per customer and daily version in which the customer's row changed."""
    return hist.history_from_events(clean, KEYS, "timestamp", version_of(), commit_time(),
                                    F.col("operation") == "DELETE", VALUE_COLS)


def later_history_rows(clean: DataFrame, stored: DataFrame, restores: list[int]) -> DataFrame:
    """Change rows of the feed's days after those in a stored history, as changes to its latest state.

    Each restore has taken a version number, so the days after it are numbered higher by one. A change
    that arrives after its day was stored doesn't enter the history any more.
    """
    latest = hist.last_version(stored)
    fed = hist.last_version(stored.filter(~F.col("_commit_version").isin(restores)))
    last_day, shift = fed - sum(r < fed for r in restores), len(restores)
    state = hist.snapshot_as_of(stored, KEYS, latest).select(*KEYS, *VALUE_COLS, F.lit("NEW").alias("operation"), F.lit(latest).alias("version"))
    days = clean.filter(version_of() > last_day).select(*KEYS, *VALUE_COLS, "operation", (version_of() + shift).alias("version"))
    rows = hist.history_from_events(state.unionByName(days), KEYS, "timestamp", F.col("version"), commit_time(),
                                    F.col("operation") == "DELETE", VALUE_COLS)
    return rows.filter(F.col("_commit_version") > latest).withColumn(
        "_commit_timestamp", F.col("_commit_timestamp") - F.make_dt_interval(days=F.lit(shift)))


def _history(spark: SparkSession, base: str) -> DataFrame:
    return history_rows(clean_feed(_feed(spark, base)))


def snapshot(spark: SparkSession, base: str, version: int) -> DataFrame:
    return hist.snapshot_as_of(_history(spark, base), KEYS, version).select(*KEYS, *VALUE_COLS)


# ---------------------------------------------------------------- jobs

def customer_cdc_clean(spark: SparkSession, base: str, run_log: str | None = None) -> DataFrame:
    """Changes passing the drop rules; every rule's passed and failed counts are appended to the run log."""
    feed = _feed(spark, base)
    append_rule_counts(feed_rule_counts(feed), run_log or scratch_path(spark, "run_log"), new_run_id(),
                       "customer_cdc_clean", ["customer_cdc"])
    return clean_feed(feed)


def customer_cdc_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Change rows that break a dropping rule, kept aside with the names of the rules they break."""
    from lakeworks.operators.quality import failed_rule_names, keep_passing
    drop_rules = [r for r in CDC_RULES if r.action == "drop"]
    feed = _feed(spark, base)
    passing = F.coalesce(keep_passing(drop_rules), F.lit(False))
    return feed.filter(~passing).withColumn("failed_rules", failed_rule_names(drop_rules))


def expect_fail_gate(spark: SparkSession, base: str) -> DataFrame:
    """Violation report of the gate rule; ``load_customers_gated`` raises when it is positive."""
    counts = rule_counts(_feed(spark, base), [GATE_RULE])
    return counts.select("rule", F.col("failed_records").alias("failed_rows"))


def load_customers_gated(spark: SparkSession, base: str, target: str) -> None:
    """Write the current customer table, refusing to write anything when a change lacks an id."""
    feed = apply_expectations(_feed(spark, base), [GATE_RULE] + CDC_RULES)
    current_rows(feed).write.mode("overwrite").parquet(target)


def customers_scd1(spark: SparkSession, base: str, log_dir: str | None = None) -> DataFrame:
    """Current customers, applied per micro-batch: latest change per customer wins; deletes remove.

    Validated changes are appended to a change log per micro-batch and folded by sequence,
    so delete markers remain and an older change that arrives later cannot revive a row.
    """
    from lakeworks.streaming.pipelines import apply_changes_stream, current_from_log
    from lakeworks.streaming.runner import table_stream
    log_dir = log_dir or scratch_path(spark, "customer_changes")
    apply_changes_stream(spark, clean_feed(table_stream(spark, base, "customer_cdc")),
                         f"{log_dir}/changes", f"{log_dir}/_ckpt")
    cur = current_from_log(spark, f"{log_dir}/changes", KEYS, ["timestamp"], F.col("operation") == "DELETE")
    return cur.select(*KEYS, *VALUE_COLS)


def customers_scd2(spark: SparkSession, base: str) -> DataFrame:
    """Customer history, one row per non-delete change, with [valid_from, valid_to)."""
    clean = clean_feed(_feed(spark, base)).dropDuplicates()
    rows = cdc.scd2(clean, KEYS, "timestamp", F.col("operation") == "DELETE",
                    bucket=F.floor(F.col("timestamp") / DAY))  # spreads a busy customer over days
    return rows.select(*KEYS, "name", "email", "address", "city", "state", "zip_code",
                       F.col("valid_from").cast("long").alias("valid_from"),
                       F.col("valid_to").cast("long").alias("valid_to"))


def store_versions(clean: DataFrame, path: str, restores: list[int] | None = None) -> None:
    """Append the versions of a validated feed that the history table at ``path`` does not have yet.

    ``restores`` are the version numbers that were given to restores and not to a day of the feed.
    """
    spark = clean.sparkSession
    if exists(spark, f"{path}/_SUCCESS"):
        history = later_history_rows(clean, spark.read.parquet(path), restores or [])
    else:
        history = history_rows(clean)
    history.write.mode("append").partitionBy("_commit_version").parquet(path)


def customer_history(spark: SparkSession, base: str, history_dir: str | None = None) -> DataFrame:
    """Change rows of the customer table, one version per day of the feed, written by one job
    into a history table partitioned by version and read back."""
    history_dir = history_dir or scratch_path(spark, "customer_history")
    store_versions(clean_feed(_feed(spark, base)), history_dir)
    stored = spark.read.parquet(history_dir)
    return stored.withColumn("_commit_version", F.col("_commit_version").cast("long")).select(*HISTORY_COLS)


def snapshot_as_of(spark: SparkSession, base: str, version: int = 45) -> DataFrame:
    """The customer table as of a version."""
    return snapshot(spark, base, version)


def change_feed(spark: SparkSession, base: str, start: int = 30, end: int = 60) -> DataFrame:
    """Inserts, deletes and update images between two versions."""
    h = _history(spark, base)
    a = hist.snapshot_as_of(h, KEYS, start).select(*KEYS, *VALUE_COLS)
    b = hist.snapshot_as_of(h, KEYS, end).select(*KEYS, *VALUE_COLS)
    return hist.diff_snapshots(a, b, KEYS, end, images=True)


def change_audit(spark: SparkSession, base: str) -> DataFrame:
    """Old and new email for every customer whose email changed between consecutive versions."""
    return hist.email_audit(_history(spark, base), KEYS, "email")


def history_summary(spark: SparkSession, base: str) -> DataFrame:
    """Inserted, updated and deleted rows per version, and the row count after it."""
    return hist.summarize(_history(spark, base))


def history_retention(spark: SparkSession, base: str, retention_days: int = 7, dry_run: bool = False) -> DataFrame:
    """History with superseded rows older than the retention horizon purged (or, dry, the rows to purge)."""
    h = _history(spark, base)
    horizon = hist.last_version(h) - retention_days
    return hist.retain(h, KEYS, horizon, dry_run)


def snapshot_restore(spark: SparkSession, base: str, version: int = 30, history_dir: str | None = None) -> DataFrame:
    """Restore the table to ``version`` by appending a RESTORE version to the stored history.

    Days of the feed that arrive later follow that version and change the restored table.
    """
    history_dir = history_dir or scratch_path(spark, "customer_history")
    bring_up_to_date(spark, base, history_dir)
    stored = spark.read.parquet(f"{history_dir}/changes")
    latest = hist.last_version(stored)
    now = hist.snapshot_as_of(stored, KEYS, latest).select(*KEYS, *VALUE_COLS)
    then = hist.snapshot_as_of(stored, KEYS, version).select(*KEYS, *VALUE_COLS)
    restore = (hist.diff_snapshots(now, then, KEYS, latest + 1, images=False)
               .withColumn("_commit_timestamp", F.current_timestamp()))
    spark.createDataFrame([(latest + 1, "RESTORE", f"restored to version {version}")],
                          "version BIGINT, operation STRING, note STRING") \
        .write.mode("append").parquet(f"{history_dir}/commits")
    restore.select(*stored.columns).write.mode("append").partitionBy("_commit_version").parquet(f"{history_dir}/changes")
    after = spark.read.parquet(f"{history_dir}/changes")
    return hist.snapshot_as_of(after, KEYS, latest + 1).select(*KEYS, *VALUE_COLS)


def bring_up_to_date(spark: SparkSession, base: str, history_dir: str) -> DataFrame:
    """Add the feed's new days to a stored history that may have restores, and return the current table."""
    commits = f"{history_dir}/commits"
    restores = [r["version"] for r in spark.read.parquet(commits).distinct().collect()] if exists(spark, commits) else []
    store_versions(clean_feed(_feed(spark, base)), f"{history_dir}/changes", sorted(set(restores)))
    stored = spark.read.parquet(f"{history_dir}/changes")
    return hist.snapshot_as_of(stored, KEYS, hist.last_version(stored)).select(*KEYS, *VALUE_COLS)


def table_sync(spark: SparkSession, base: str, start: int = 30, copy_dir: str | None = None) -> DataFrame:
    """Independent copy brought up to date by applying history since the copy's recorded version."""
    copy_dir = copy_dir or scratch_path(spark, "customer_copy")
    h = _history(spark, base)
    if not exists(spark, f"{copy_dir}/_state"):
        hist.snapshot_as_of(h, KEYS, start).select(*KEYS, *VALUE_COLS).write.mode("overwrite").parquet(f"{copy_dir}/v{start}")
        hist.write_sync_state(spark, f"{copy_dir}/_state", start)
    for _ in range(2):  # a second run finds nothing new and leaves the copy unchanged
        synced = hist.read_sync_state(spark, f"{copy_dir}/_state")
        latest = hist.last_version(h)
        if latest <= synced:
            break
        copy = spark.read.parquet(f"{copy_dir}/v{synced}")
        changes = h.filter(F.col("_commit_version") > synced)
        hist.apply_changes(copy, changes, KEYS).write.mode("overwrite").parquet(f"{copy_dir}/v{latest}")
        hist.write_sync_state(spark, f"{copy_dir}/_state", latest)
    return spark.read.parquet(f"{copy_dir}/v{hist.read_sync_state(spark, f'{copy_dir}/_state')}")


def customer_changed_only_merge(spark: SparkSession, base: str, target_version: int = 30,
                                source_version: int = 60) -> DataFrame:
    """Rows written by merging a newer snapshot, updating only customers whose values changed."""
    h = _history(spark, base)
    t = hist.snapshot_as_of(h, KEYS, target_version).select(*KEYS, *VALUE_COLS)
    s = hist.snapshot_as_of(h, KEYS, source_version).select(*KEYS, *VALUE_COLS)
    return merge_changed_only(t, s, KEYS).select("customer_id", "action", *VALUE_COLS)


def customer_upsert(spark: SparkSession, base: str, target_version: int = 30,
                    source_version: int = 60) -> DataFrame:
    """The table after upserting a newer snapshot by key (source keys checked unique first)."""
    h = _history(spark, base)
    t = hist.snapshot_as_of(h, KEYS, target_version).select(*KEYS, *VALUE_COLS)
    s = hist.snapshot_as_of(h, KEYS, source_version).select(*KEYS, *VALUE_COLS)
    return merge_upsert(t, s, KEYS)


def customer_safe_extract(spark: SparkSession, base: str, allowed_states: list[str] | None = None,
                          principal_groups: set[str] | None = None) -> DataFrame:
    """Customer extract for a non-privileged principal: masked emails, redacted addresses, allowed states.

    The mask is the SQL function registered by ``register_sql_functions``; a member of the
    privileged group sees every row unmasked.
    """
    from lakeworks.operators.privacy import MASK_FUNCTION, register_sql_functions
    register_sql_functions(spark)
    cur = current_rows(clean_feed(_feed(spark, base)))
    if "admins" in (principal_groups or set()):
        return cur.select("customer_id", "name", F.col("email").alias("email_masked"), "address", "city", "state")
    allowed = ["QA"] if allowed_states is None else allowed_states
    return (cur.filter(F.col("state").isin(allowed))
            .select("customer_id", "name", F.expr(f"{MASK_FUNCTION}(email)").alias("email_masked"),
                    F.lit("REDACTED").alias("address"), "city", "state"))


def customer_change_stream(spark: SparkSession, base: str, start_version: int = 40,
                           history_dir: str | None = None) -> DataFrame:
    """Stream the stored history from a starting version into a sink; a restart continues where it stopped."""
    history_dir = history_dir or scratch_path(spark, "customer_history_stream")
    store_versions(clean_feed(_feed(spark, base)), f"{history_dir}/changes")
    schema = spark.read.parquet(f"{history_dir}/changes").schema
    stream = (spark.readStream.schema(schema).parquet(f"{history_dir}/changes")
              .filter(F.col("_commit_version") >= start_version))
    run_available(stream, f"{history_dir}/ckpt", fmt="parquet", path=f"{history_dir}/consumed")
    consumed = spark.read.schema(schema).parquet(f"{history_dir}/consumed")
    return consumed.withColumn("_commit_version", F.col("_commit_version").cast("long")).select(*HISTORY_COLS)


# Operation codes of a database transaction log: delete, insert, before and after image of an update.
DB_LOG_OPERATIONS = {1: "DELETE", 2: "NEW", 3: None, 4: "UPDATE"}


def changes_from_db_log(log: DataFrame, lsn_times: DataFrame, lsn: str = "start_lsn",
                        op: str = "operation_code", commit_time: str = "tran_end_time") -> DataFrame:
    """A change feed from a transaction log: commit times joined through the log sequence number.

    Before-images of updates carry no new state and are dropped; the commit time (then the
    sequence number) orders the changes.
    """
    codes = F.create_map(*[x for k, v in DB_LOG_OPERATIONS.items() if v for x in (F.lit(k), F.lit(v))])
    joined = log.join(lsn_times.select(lsn, commit_time), lsn)
    return (joined.withColumn("operation", codes[F.col(op)])
            .filter(F.col("operation").isNotNull())
            .withColumn("timestamp", F.unix_seconds(F.col(commit_time))))


def apply_db_log(log: DataFrame, lsn_times: DataFrame) -> DataFrame:
    """Current customer table after applying a transaction log's changes in commit order."""
    feed = changes_from_db_log(log, lsn_times)
    cur = cdc.scd1(feed, KEYS, ["timestamp", "start_lsn"], F.col("operation") == "DELETE")
    return cur.select(*KEYS, *VALUE_COLS)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Stated literally: a snapshot per version, then differences between consecutive snapshots.

_CLEAN = f"""
  SELECT * FROM customer_cdc WHERE customer_id IS NOT NULL AND operation IS NOT NULL
  AND (regexp_matches(email, '{EMAIL_PATTERN}') OR operation = 'DELETE')"""

_COLS = "customer_id, name, email, address, city, state, zip_code, timestamp"


def _snapshot_sql(version: int) -> str:
    return f"""
  SELECT {_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY timestamp DESC) AS rn
                        FROM ({_CLEAN}) WHERE timestamp < {HISTORY_EPOCH} + ({version} + 1) * {DAY})
  WHERE rn = 1 AND operation <> 'DELETE'"""


_SNAPS = f"""
  c AS ({_CLEAN}),
  vmax AS (SELECT CAST(greatest(0, floor((max(timestamp) - {HISTORY_EPOCH}) / {DAY})) AS BIGINT) AS m FROM c),
  v AS (SELECT range AS v FROM range(0, (SELECT m FROM vmax) + 1)),
  e AS (SELECT v.v, c.* FROM v JOIN c ON c.timestamp < {HISTORY_EPOCH} + (v.v + 1) * {DAY}),
  snap AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY v, customer_id ORDER BY timestamp DESC)
                                        AS rn FROM e) WHERE rn = 1 AND operation <> 'DELETE'),
  diff AS (SELECT coalesce(a.v, b.v + 1) AS v, coalesce(a.customer_id, b.customer_id) AS customer_id,
                  a.customer_id IS NOT NULL AS now, b.customer_id IS NOT NULL AS was,
                  (a.name IS DISTINCT FROM b.name OR a.email IS DISTINCT FROM b.email
                   OR a.address IS DISTINCT FROM b.address OR a.city IS DISTINCT FROM b.city
                   OR a.state IS DISTINCT FROM b.state OR a.zip_code IS DISTINCT FROM b.zip_code
                   OR a.timestamp IS DISTINCT FROM b.timestamp) AS changed,
                  a.name AS an, a.email AS ae, a.address AS aa, a.city AS ac, a.state AS ast, a.zip_code AS az,
                  a.timestamp AS ats, b.name AS bn, b.email AS be, b.address AS ba, b.city AS bc, b.state AS bst,
                  b.zip_code AS bz, b.timestamp AS bts
           FROM snap a FULL JOIN snap b ON a.customer_id = b.customer_id AND a.v = b.v + 1),
  hist AS (SELECT customer_id, CAST(v AS BIGINT) AS _commit_version,
                  CASE WHEN now AND NOT was THEN 'insert' WHEN was AND NOT now THEN 'delete' ELSE 'update' END
                    AS _change_type,
                  make_timestamp(({HISTORY_EPOCH} + (v + 1) * {DAY}) * 1000000) AS _commit_timestamp,
                  CASE WHEN now THEN an ELSE bn END AS name, CASE WHEN now THEN ae ELSE be END AS email,
                  CASE WHEN now THEN aa ELSE ba END AS address, CASE WHEN now THEN ac ELSE bc END AS city,
                  CASE WHEN now THEN ast ELSE bst END AS state, CASE WHEN now THEN az ELSE bz END AS zip_code,
                  CASE WHEN now THEN ats ELSE bts END AS timestamp
           FROM diff WHERE v <= (SELECT m FROM vmax) AND (now <> was OR (now AND changed)))"""

CUSTOMER_CDC_CLEAN_SQL = _CLEAN

EXPECT_FAIL_GATE_SQL = """
  SELECT 'valid_id' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS failed_rows FROM customer_cdc"""

CUSTOMERS_SCD1_SQL = f"""
  SELECT {_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY timestamp DESC) AS rn
                        FROM ({_CLEAN})) WHERE rn = 1 AND operation <> 'DELETE'"""

CUSTOMERS_SCD2_SQL = f"""
  WITH c AS (SELECT DISTINCT * FROM ({_CLEAN})),
  one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, timestamp ORDER BY operation) AS rn
                         FROM c) WHERE rn = 1),
  n AS (SELECT *, lead(timestamp) OVER (PARTITION BY customer_id ORDER BY timestamp) AS valid_to FROM one)
  SELECT customer_id, name, email, address, city, state, zip_code, timestamp AS valid_from, valid_to
  FROM n WHERE operation <> 'DELETE'"""

CUSTOMER_HISTORY_SQL = f"WITH {_SNAPS} SELECT * FROM hist"

SNAPSHOT_AS_OF_SQL = _snapshot_sql(45)

CHANGE_FEED_SQL = f"""
  WITH a AS ({_snapshot_sql(30)}), b AS ({_snapshot_sql(60)}),
  j AS (SELECT a.customer_id AS ak, b.customer_id AS bk, a AS ar, b AS br FROM a FULL JOIN b ON a.customer_id = b.customer_id)
  SELECT bk AS customer_id, 'insert' AS _change_type, CAST(60 AS BIGINT) AS _commit_version, br.name, br.email,
         br.address, br.city, br.state, br.zip_code, br.timestamp FROM j WHERE ak IS NULL
  UNION ALL
  SELECT ak, 'delete', 60, ar.name, ar.email, ar.address, ar.city, ar.state, ar.zip_code, ar.timestamp
  FROM j WHERE bk IS NULL
  UNION ALL
  SELECT ak, 'update_preimage', 60, ar.name, ar.email, ar.address, ar.city, ar.state, ar.zip_code, ar.timestamp
  FROM j WHERE ak IS NOT NULL AND bk IS NOT NULL AND ar IS DISTINCT FROM br
  UNION ALL
  SELECT bk, 'update_postimage', 60, br.name, br.email, br.address, br.city, br.state, br.zip_code, br.timestamp
  FROM j WHERE ak IS NOT NULL AND bk IS NOT NULL AND ar IS DISTINCT FROM br"""

CHANGE_AUDIT_SQL = f"""
  WITH {_SNAPS}
  SELECT a.customer_id, CAST(a.v AS BIGINT) AS _commit_version, b.email AS old_email, a.email AS new_email
  FROM snap a JOIN snap b ON a.customer_id = b.customer_id AND a.v = b.v + 1
  WHERE a.email IS DISTINCT FROM b.email"""

HISTORY_SUMMARY_SQL = f"""
  WITH {_SNAPS}
  SELECT h._commit_version, count(*) FILTER (WHERE _change_type = 'insert') AS inserted,
         count(*) FILTER (WHERE _change_type = 'update') AS updated,
         count(*) FILTER (WHERE _change_type = 'delete') AS deleted,
         (SELECT count(*) FROM snap s WHERE s.v = h._commit_version) AS rows_after
  FROM hist h GROUP BY h._commit_version"""

HISTORY_RETENTION_SQL = f"""
  WITH {_SNAPS}, hz AS (SELECT m - 7 AS h FROM vmax),
  last_old AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _commit_version DESC) AS rn
                              FROM hist WHERE _commit_version <= (SELECT h FROM hz)) WHERE rn = 1)
  SELECT * EXCLUDE (rn) FROM last_old WHERE _change_type <> 'delete'
  UNION ALL SELECT * FROM hist WHERE _commit_version > (SELECT h FROM hz)"""

SNAPSHOT_RESTORE_SQL = _snapshot_sql(30)

TABLE_SYNC_SQL = CUSTOMERS_SCD1_SQL

CUSTOMER_CHANGED_ONLY_MERGE_SQL = f"""
  WITH a AS ({_snapshot_sql(30)}), b AS ({_snapshot_sql(60)})
  SELECT b.customer_id, CASE WHEN a.customer_id IS NULL THEN 'insert' ELSE 'update' END AS action,
         b.name, b.email, b.address, b.city, b.state, b.zip_code, b.timestamp
  FROM b LEFT JOIN a ON a.customer_id = b.customer_id
  WHERE a.customer_id IS NULL OR (a.name, a.email, a.address, a.city, a.state, a.zip_code, a.timestamp)
        IS DISTINCT FROM (b.name, b.email, b.address, b.city, b.state, b.zip_code, b.timestamp)"""

CUSTOMER_UPSERT_SQL = f"""
  WITH a AS ({_snapshot_sql(30)}), b AS ({_snapshot_sql(60)})
  SELECT * FROM b UNION ALL SELECT * FROM a WHERE customer_id NOT IN (SELECT customer_id FROM b)"""

CUSTOMER_SAFE_EXTRACT_SQL = f"""
  SELECT customer_id, name,
         CASE WHEN length(email) <= 2 THEN email ELSE repeat('*', length(email) - 2) || right(email, 2) END
           AS email_masked, 'REDACTED' AS address, city, state
  FROM ({CUSTOMERS_SCD1_SQL}) WHERE state IN ('QA')"""

CUSTOMER_CHANGE_STREAM_SQL = f"WITH {_SNAPS} SELECT * FROM hist WHERE _commit_version >= 40"

CUSTOMER_CDC_QUARANTINE_SQL = f"""
  SELECT *, list_filter(['valid_email', 'valid_id', 'valid_operation'],
                        lambda x, i: NOT coalesce([regexp_matches(email, '{EMAIL_PATTERN}') OR operation = 'DELETE',
                                                   customer_id IS NOT NULL, operation IS NOT NULL][i], false))
           AS failed_rules
  FROM customer_cdc
  WHERE NOT coalesce(customer_id IS NOT NULL AND operation IS NOT NULL
                     AND (regexp_matches(email, '{EMAIL_PATTERN}') OR operation = 'DELETE'), false)"""
