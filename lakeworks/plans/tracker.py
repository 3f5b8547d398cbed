"""Fitness-tracker jobs over the multiplexed message log.

The log carries several JSON topics in one binary envelope. Jobs here split it into
typed per-topic tables, validate and deduplicate heart-rate readings, pair workout
start and stop messages into sessions, attach readings to sessions, fold profile
changes into current and historical tables, and handle pseudonyms and erasure.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.time import (
    parse_date_exact,
    parse_utc_timestamp,
    seconds_to_timestamp,
    utc_date,
    utc_date_from_millis,
)
from lakeworks.operators import cdc
from lakeworks.operators.joins import asof_join_bucketed, interval_join
from lakeworks.operators.privacy import DEFAULT_SALT, age_band, pseudonym
from lakeworks.operators.quality import Rule, all_pass, failed_rule_names, keep_passing, rule_counts
from lakeworks.session import scratch_path, stored
from lakeworks.sources.files import exists
from lakeworks.sources.tables import read_table, spread_for_cpu
from lakeworks.streaming.runner import run_available, table_stream

# Topic-to-schema configuration of the message bodies: field name and type, in order.
# Epoch seconds are read as decimals so they keep every digit until they are truncated
# to microseconds; nested objects are parsed with their declared struct type.
TOPIC_FIELDS = {
    "bpm": [("device_id", "bigint"), ("time", "string"), ("heartrate", "double")],
    "workout": [("user_id", "bigint"), ("workout_id", "bigint"), ("timestamp", "decimal(38,12)"),
                ("action", "string"), ("session_id", "bigint")],
    "user_info": [("user_id", "bigint"), ("update_type", "string"), ("timestamp", "decimal(38,12)"),
                  ("dob", "string"), ("sex", "string"), ("gender", "string"), ("first_name", "string"),
                  ("last_name", "string"),
                  ("address", "struct<street_address: string, city: string, state: string, zip: int>")],
}

# Validity rules of each topic, stored as data (name, condition, tag, topic).
TRACKER_RULES = [
    ("device_id_not_null", "device_id IS NOT NULL", "validity", "bpm"),
    ("device_id_valid_range", "device_id > 110000", "validity", "bpm"),
    ("heartrate_not_null", "heartrate IS NOT NULL", "validity", "bpm"),
    ("user_id_not_null", "user_id IS NOT NULL", "validity", "workout"),
    ("workout_id_not_null", "workout_id IS NOT NULL", "validity", "workout"),
    ("action_not_null", "action IS NOT NULL", "validity", "workout"),
    ("user_id_not_null", "user_id IS NOT NULL", "validity", "user_info"),
    ("update_type_not_null", "update_type IS NOT NULL", "validity", "user_info"),
]

BPM_RULES = [Rule(n, c) for n, c, _, t in TRACKER_RULES if t == "bpm"]
PROFILE_FIELDS = ["dob", "sex", "gender", "first_name", "last_name",
                  "street_address", "city", "state", "zip"]
DEFAULT_AS_OF = _dt.date(2024, 9, 1)
ERASURE_DAYS = 30


# ---------------------------------------------------------------- demultiplexing

def topic_body(log: DataFrame, topic: str) -> DataFrame:
    """Rows of one topic with the configured fields of the JSON body as typed columns in ``v``.

    The body is tokenised once per row (``json_tuple`` is a generator, so later filters on
    the fields cannot be pushed below it and re-parse the text). Values that are missing,
    JSON null or not parsable as the declared type become NULL.
    """
    fields = TOPIC_FIELDS[topic]
    names = [n for n, _ in fields]
    raw = [f"__j_{n}" for n in names]
    rows = log.filter(F.col("topic") == topic)
    keep = [c for c in rows.columns if c not in ("value",)]
    # json_tuple rounds numbers to doubles, so decimals are read from the body itself.
    exact = ", ".join(f"{n} {t}" for n, t in fields if t.startswith("decimal"))
    if exact:
        rows = rows.withColumn("__exact", F.from_json(F.col("value").cast("string"), exact))
    tupled = rows.select(*keep, *(["__exact"] if exact else []), F.json_tuple(F.col("value").cast("string"), *names).alias(*raw))
    typed = []
    for (name, dtype), r in zip(fields, raw):
        if dtype.startswith("struct"):
            typed.append(F.from_json(F.col(r), dtype).alias(name))
        elif dtype == "string":
            typed.append(F.col(r).alias(name))
        elif dtype.startswith("decimal"):
            typed.append(F.coalesce(F.col("__exact")[name], F.col(r).try_cast(dtype)).alias(name))
        else:
            typed.append(F.col(r).try_cast(dtype).alias(name))
    return tupled.select(*keep, F.struct(*typed).alias("v"))


def bpm_rows(log: DataFrame) -> DataFrame:
    return topic_body(log, "bpm").select(
        F.col("v.device_id").alias("device_id"),
        parse_utc_timestamp(F.col("v.time")).alias("time"),
        F.col("v.heartrate").alias("heartrate"),
        "partition", "offset",
        F.timestamp_millis(F.col("timestamp")).alias("arrival_ts"))


def workout_rows(log: DataFrame) -> DataFrame:
    return topic_body(log, "workout").select(
        F.col("v.user_id").alias("user_id"),
        F.col("v.workout_id").alias("workout_id"),
        F.col("v.session_id").alias("session_id"),
        F.col("v.action").alias("action"),
        seconds_to_timestamp(F.col("v.timestamp")).alias("time"),
        "partition", "offset")


def user_info_rows(log: DataFrame, with_partition: bool = False) -> DataFrame:
    extra = ["partition"] if with_partition else []
    return topic_body(log, "user_info").select(
        F.col("v.user_id").alias("user_id"),
        F.col("v.update_type").alias("update_type"),
        seconds_to_timestamp(F.col("v.timestamp")).alias("time"),
        parse_date_exact(F.col("v.dob"), "MM/dd/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$").alias("dob"),
        F.col("v.sex").alias("sex"), F.col("v.gender").alias("gender"),
        F.col("v.first_name").alias("first_name"), F.col("v.last_name").alias("last_name"),
        F.col("v.address.street_address").alias("street_address"),
        F.col("v.address.city").alias("city"), F.col("v.address.state").alias("state"),
        F.col("v.address.zip").alias("zip"),
        *extra, "offset")


def bronze_rows(log: DataFrame, calendar: DataFrame) -> DataFrame:
    """Envelope plus UTC date and ISO week part; the calendar (one row per day) is broadcast
    after its size is checked."""
    cal = calendar.select(F.col("date").alias("__cal_date"), "week_part")
    dated = log.withColumn("date", utc_date_from_millis("timestamp"))
    return (dated.join(cal, dated["date"] == cal["__cal_date"], "left")
            .select("key", "value", "topic", "partition", "offset", "timestamp", "date", "week_part"))


# ---------------------------------------------------------------- heart rate

def bpm_valid(bpm: DataFrame) -> DataFrame:
    """Rows passing every heart-rate rule, flagged, before deduplication."""
    return (bpm.filter(keep_passing(BPM_RULES))
            .withColumn("bpm_check", F.when(F.col("heartrate") <= 0, F.lit("Negative BPM")).otherwise(F.lit("OK"))))


def bpm_silver_rows(bpm: DataFrame, watermark: str = "30 seconds") -> DataFrame:
    """Valid readings, one per (device_id, time). A stream bounds the dedup state by a watermark."""
    valid = bpm_valid(bpm)
    if valid.isStreaming:
        valid = valid.withWatermark("time", watermark)
    return valid.dropDuplicates(["device_id", "time"]).select("device_id", "time", "heartrate", "bpm_check")


def bpm_quarantine_rows(bpm: DataFrame) -> DataFrame:
    return (bpm.filter(~all_pass(BPM_RULES))
            .select("device_id", "time", "heartrate", "partition", "offset"))


def bpm_rule_counts(bpm: DataFrame) -> DataFrame:
    return rule_counts(bpm, BPM_RULES)


def clean_readings(bpm: DataFrame) -> DataFrame:
    return (bpm.filter((F.col("device_id") > 110000) & (F.col("heartrate") > 0))
            .select("device_id", "time", "heartrate").distinct())


def device_owners(registry: DataFrame) -> DataFrame:
    return registry.select("device_id", "user_id").distinct()


# ---------------------------------------------------------------- workouts

def sessions(workouts: DataFrame) -> DataFrame:
    """Pair start and stop messages per (user_id, session_id) in one aggregation."""
    w = workouts.filter(F.col("user_id").isNotNull() & F.col("session_id").isNotNull()
                        & F.col("time").isNotNull() & F.col("action").isin("start", "stop"))
    is_start = F.col("action") == "start"
    agg = (w.groupBy("user_id", "session_id")
           .agg(F.min(F.when(is_start, F.struct("time", F.col("workout_id").isNull().alias("unknown"), "workout_id"))).alias("s"),
                F.min(F.when(~is_start, F.col("time"))).alias("end_time")))
    return (agg.filter(F.col("s").isNotNull())
            .select("user_id", "session_id", F.col("s.workout_id").alias("workout_id"),
                    F.col("s.time").alias("start_time"), "end_time",
                    F.col("end_time").isNull().alias("in_progress")))


def readings_in_sessions(readings: DataFrame, owners: DataFrame, sess: DataFrame) -> DataFrame:
    """Readings of a device's owner that fall inside one of the owner's completed sessions."""
    owned = readings.join(owners, "device_id")
    done = sess.filter(~F.col("in_progress")).select("user_id", "workout_id", "session_id",
                                                     "start_time", "end_time")
    joined = interval_join(owned, done, "user_id", "time", "start_time", "end_time")
    return joined.select(F.col("p.user_id").alias("user_id"), F.col("i.workout_id").alias("workout_id"),
                         F.col("i.session_id").alias("session_id"), F.col("p.device_id").alias("device_id"),
                         F.col("p.time").alias("time"), F.col("p.heartrate").alias("heartrate"))


# ---------------------------------------------------------------- profiles

def profile_events(users: DataFrame) -> DataFrame:
    return users.filter(F.col("user_id").isNotNull() & F.col("time").isNotNull()
                        & F.col("update_type").isin("new", "update", "delete"))


def users_current(users: DataFrame) -> DataFrame:
    ev = profile_events(users)
    cur = cdc.scd1(ev, ["user_id"], ["time", "offset"], F.col("update_type") == "delete")
    return cur.select("user_id", *PROFILE_FIELDS, F.col("time").alias("updated"))


def users_history(users: DataFrame) -> DataFrame:
    ev = profile_events(users)
    day = F.floor(F.unix_micros("time") / F.lit(86_400_000_000))  # spreads a busy user over days
    hist = cdc.scd2(ev, ["user_id"], "time", F.col("update_type") == "delete", tie_order=["offset"], bucket=day)
    return hist.select("user_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
                       *PROFILE_FIELDS, "update_type")


def pii_lookup(registry: DataFrame, salt: str = DEFAULT_SALT) -> DataFrame:
    return (registry.groupBy("device_id", "mac_address", "user_id")
            .agg(F.min("registration_timestamp").alias("reg"))
            .select(pseudonym("user_id", salt).alias("alt_id"), "device_id", "mac_address", "user_id",
                    F.timestamp_seconds(F.col("reg")).alias("registered")))


def erasure_request_rows(users: DataFrame, salt: str = DEFAULT_SALT) -> DataFrame:
    dels = users.filter((F.col("update_type") == "delete") & F.col("user_id").isNotNull()
                        & F.col("time").isNotNull())
    first = dels.groupBy("user_id").agg(F.min("time").alias("requested"))
    return first.select(pseudonym("user_id", salt).alias("alt_id"), "requested",
                        F.date_add(utc_date("requested"), ERASURE_DAYS).alias("deadline"),
                        F.lit("requested").alias("status"))


def subjects_of(requests: DataFrame, candidates: DataFrame, salt: str = DEFAULT_SALT) -> DataFrame:
    """Resolve request pseudonyms to user ids by hashing every candidate id (no lookup row needed)."""
    ids = candidates.select("user_id").distinct().withColumn("alt_id", pseudonym("user_id", salt))
    return ids.join(requests.select("alt_id"), "alt_id", "left_semi").select("user_id")


def erase_subjects(tables: dict[str, DataFrame], subjects: DataFrame, subject_devices: DataFrame) -> dict[str, DataFrame]:
    """Remove subject rows from every table: by user_id, and by device_id where a table has one."""
    out = {}
    for name, df in tables.items():
        kept = df
        if "user_id" in df.columns:
            kept = kept.join(subjects, "user_id", "left_anti")
        if "device_id" in df.columns:
            kept = kept.join(subject_devices, "device_id", "left_anti")
        out[name] = kept
    return out


def close_requests(requests: DataFrame, processed: DataFrame) -> DataFrame:
    """Merge the processed pseudonyms into the request table: matched requests become 'deleted'."""
    from lakeworks.operators.merge import Clause, merge_clauses
    done = processed.select("alt_id").distinct()
    return merge_clauses(requests, done, ["alt_id"],
                         [Clause("matched", "update", None, {"status": F.lit("deleted")})])


# ---------------------------------------------------------------- jobs

def _log(spark: SparkSession, base: str) -> DataFrame:
    return spread_for_cpu(read_table(spark, base, "tracker_log"))


def bpm_topic_parse(spark: SparkSession, base: str) -> DataFrame:
    """Heart-rate messages split out of the log into a typed table."""
    return bpm_rows(_log(spark, base))


def workout_topic_parse(spark: SparkSession, base: str) -> DataFrame:
    """Workout start/stop messages split out of the log into a typed table."""
    return workout_rows(_log(spark, base)).select(
        "user_id", "workout_id", "session_id", "action", "time", "partition", "offset")


def user_info_topic_parse(spark: SparkSession, base: str) -> DataFrame:
    """Profile change messages split out of the log, flattened, text kept as sent."""
    return user_info_rows(_log(spark, base))


def device_heartrate_average(spark: SparkSession, base: str) -> DataFrame:
    """Average heart rate and reading count per device over all parsed readings (the benchmark aggregate)."""
    bpm = bpm_rows(_log(spark, base)).filter(F.col("device_id").isNotNull() & F.col("heartrate").isNotNull())
    return bpm.groupBy("device_id").agg(F.avg("heartrate").alias("avg_heartrate"),
                                        F.count(F.lit(1)).alias("readings"))


def bpm_silver(spark: SparkSession, base: str, run_log: str | None = None, target: str | None = None) -> DataFrame:
    """Validated, flagged readings streamed into a table, one per (device_id, time); a 30-second watermark
    bounds the state. Rule counts go to the run log."""
    from lakeworks.operators.quality import append_rule_counts, new_run_id
    bpm = bpm_rows(_log(spark, base))
    append_rule_counts(bpm_rule_counts(bpm), run_log or scratch_path(spark, "run_log"), new_run_id(),
                       "bpm_silver", ["tracker_log"], action="append")
    target = target or scratch_path(spark, "bpm_silver")
    silver = bpm_silver_rows(bpm_rows(table_stream(spark, base, "tracker_log")))
    run_available(silver, f"{target}_ckpt", path=target)
    return spark.read.schema(silver.schema).parquet(target)


def bpm_quarantine(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Heart-rate messages failing any rule, repeats kept, written to their own table apart from silver."""
    target = target or scratch_path(spark, "bpm_quarantine")
    bpm_quarantine_rows(bpm_rows(_log(spark, base))).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def rule_table(spark: SparkSession, path: str) -> DataFrame:
    """The rules stored at ``path``, which begins with the usual ones if there is no table yet."""
    if not exists(spark, path):
        rules = spark.createDataFrame(TRACKER_RULES, "name STRING, condition STRING, tag STRING, topic STRING")
        rules.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def tracker_rule_quarantine(spark: SparkSession, base: str, rules_dir: str | None = None) -> DataFrame:
    """Every parsed row of the three topics with the names of the rules it breaks, read from the rule table."""
    from lakeworks.operators.quality import rules_from_table
    log = _log(spark, base)
    rules = rule_table(spark, rules_dir or scratch_path(spark, "tracker_rules"))
    parts = []
    for topic, rows in (("bpm", bpm_rows(log)), ("workout", workout_rows(log)),
                        ("user_info", user_info_rows(log, with_partition=True))):
        topic_rules = rules_from_table(rules, topic, "validity")
        failed = failed_rule_names(topic_rules)
        parts.append(rows.select(F.lit(topic).alias("topic"), "partition", "offset", failed.alias("failed_rules")))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    flagged = out.withColumn("is_quarantined", F.size("failed_rules") > 0)
    target = scratch_path(spark, "tracker_flagged")
    flagged.write.mode("overwrite").partitionBy("is_quarantined").parquet(target)  # one write, split by flag
    stored = spark.read.parquet(target)
    return stored.select("topic", "partition", "offset", "failed_rules",
                         F.col("is_quarantined").cast("boolean").alias("is_quarantined"))


def workout_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Workout sessions from paired start/stop messages; in_progress when no stop has arrived."""
    return sessions(workout_rows(_log(spark, base)))


def workout_bpm_batch(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of ``workout_bpm`` over the whole log."""
    log = _log(spark, base)
    readings = clean_readings(bpm_rows(log))
    owners = device_owners(read_table(spark, base, "device_registry"))
    return readings_in_sessions(readings, owners, sessions(workout_rows(log)))


def workout_bpm(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Clean readings inside the completed sessions of the device's owner.

    Readings are streamed into a table as they land and matched when the result is asked for, as a
    session may be completed, and a reading sent again, long after a reading has arrived.
    """
    out_dir = out_dir or scratch_path(spark, "workout_bpm")
    readings = bpm_rows(table_stream(spark, base, "tracker_log")).select("device_id", "time", "heartrate")
    run_available(readings, f"{out_dir}/_ckpt", fmt="parquet", path=f"{out_dir}/readings")
    landed = spark.read.schema(readings.schema).parquet(f"{out_dir}/readings")
    return readings_in_sessions(clean_readings(landed), device_owners(read_table(spark, base, "device_registry")),
                                sessions(workout_rows(_log(spark, base))))


def bpm_daily_avg(spark: SparkSession, base: str) -> DataFrame:
    """Mean heart rate and reading count per user and UTC day."""
    readings = clean_readings(bpm_rows(_log(spark, base)))
    owned = readings.join(device_owners(read_table(spark, base, "device_registry")), "device_id")
    return (owned.groupBy("user_id", utc_date("time").alias("date"))
            .agg(F.avg("heartrate").alias("avg_heartrate"), F.count(F.lit(1)).alias("readings")))


def tracker_users_scd1(spark: SparkSession, base: str, log_dir: str | None = None) -> DataFrame:
    """Current profile per user, applied per micro-batch; a user whose last event is a delete has no row."""
    from lakeworks.streaming.pipelines import apply_changes_stream, current_from_log
    from lakeworks.streaming.runner import table_stream
    log_dir = log_dir or scratch_path(spark, "tracker_profile_changes")
    events = profile_events(user_info_rows(table_stream(spark, base, "tracker_log")))
    apply_changes_stream(spark, events, f"{log_dir}/changes", f"{log_dir}/_ckpt")
    cur = current_from_log(spark, f"{log_dir}/changes", ["user_id"], ["time", "offset"],
                           F.col("update_type") == "delete")
    return cur.select("user_id", *PROFILE_FIELDS, F.col("time").alias("updated"))


def tracker_users_scd2(spark: SparkSession, base: str) -> DataFrame:
    """Profile history with half-open validity intervals."""
    return users_history(user_info_rows(_log(spark, base)))


def user_pii_lookup(spark: SparkSession, base: str, salt: str = DEFAULT_SALT,
                    restricted_dir: str | None = None) -> DataFrame:
    """Salted pseudonym per registered device owner, written to a restricted location apart from
    the analytic tables (grant access to that folder only to those who may re-identify users)."""
    restricted_dir = restricted_dir or scratch_path(spark, "restricted/user_lookup")
    pii_lookup(read_table(spark, base, "device_registry"), salt).write.mode("overwrite").parquet(restricted_dir)
    return spark.read.parquet(restricted_dir)


def user_age_bins(spark: SparkSession, base: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Current profiles generalised to age bands."""
    cur = users_current(user_info_rows(_log(spark, base)))
    return cur.select("user_id", age_band("dob", F.lit(as_of)).alias("age_band"), "gender", "city", "state")


def erasure_requests(spark: SparkSession, base: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """One pseudonymous erasure request per deleted user, due 30 days after the first delete."""
    return erasure_request_rows(user_info_rows(_log(spark, base)), salt)


def erasure_dependents(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    log = _log(spark, base)
    users = user_info_rows(log)
    registry = read_table(spark, base, "device_registry")
    sess = sessions(workout_rows(log))
    readings = clean_readings(bpm_rows(log))
    owners = device_owners(registry)
    owned = readings.join(owners, "device_id")
    return {
        "tracker_users_scd1": users_current(users),
        "tracker_users_scd2": users_history(users),
        "user_pii_lookup": pii_lookup(registry),
        "workout_sessions": sess,
        "workout_bpm": readings_in_sessions(readings, owners, sess),
        "bpm_daily_avg": owned.groupBy("user_id", utc_date("time").alias("date"))
        .agg(F.avg("heartrate").alias("avg_heartrate"), F.count(F.lit(1)).alias("readings")),
    }


def erasure_propagate(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Erase requested subjects from every dependent table, then close the requests.

    The dependent tables are stored first, as they stand before erasure; pseudonyms are
    resolved against every user id those tables hold before any lookup row is removed,
    and the cleaned tables, history included, are written to ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "erased")
    stored_dir = scratch_path(spark, "erasure_inputs")
    # Read for resolving and for closing them, so the log is searched for deletes only once.
    requests = stored(erasure_request_rows(user_info_rows(_log(spark, base))), "erasure_requests")
    tables = {}
    for name, df in erasure_dependents(spark, base).items():
        df.write.mode("overwrite").parquet(f"{stored_dir}/{name}")
        tables[name] = spark.read.parquet(f"{stored_dir}/{name}")
    candidates = None
    for df in tables.values():
        ids = df.select("user_id")
        candidates = ids if candidates is None else candidates.unionByName(ids)
    # Resolved once, before any lookup row is removed.
    subjects = stored(subjects_of(requests, candidates), "erasure_subjects")
    devices = stored(tables["user_pii_lookup"].join(subjects, "user_id", "left_semi").select("device_id").distinct(), "erasure_devices")
    for name, df in erase_subjects(tables, subjects, devices).items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    # Also those whose subject no table held.
    return close_requests(requests, requests)


def user_info_payload_dedup(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """One envelope per distinct profile payload: the earliest delivery (timestamp, offset, partition).

    Messages are read as a stream whose state holds every payload seen. Each micro-batch adds the
    payloads that it changes to the target; of those written several times the earliest counts.
    """
    from lakeworks.streaming.joins import earliest_deliveries
    from lakeworks.streaming.pipelines import change_log_sink, read_batches
    target = target or scratch_path(spark, "user_info_payloads")
    messages = table_stream(spark, base, "tracker_log").filter(F.col("topic") == "user_info")
    run_available(earliest_deliveries(messages), f"{target}_ckpt", change_log_sink(target), output_mode="update")
    return earliest_deliveries(read_batches(spark, target)).select(*messages.columns)


def stream_progress_report(spark: SparkSession, base: str, target: str | None = None, interval: str = "1 second") -> DataFrame:
    """Progress of the bronze ingest per micro-batch, started at a fixed interval until all messages are read."""
    from lakeworks.streaming.pipelines import ingest_log_timed
    target = target or scratch_path(spark, "tracker_bronze_timed")
    return ingest_log_timed(spark, base, "tracker_log", read_table(spark, base, "calendar_parts"), target, interval)


def workout_device_enrich(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Streamed workout messages joined to every device registered to the user; the registry
    is read again for each micro-batch and unmatched messages are not retried."""
    from lakeworks.streaming.pipelines import fresh_dimension_sink, read_batches
    out_dir = out_dir or scratch_path(spark, "workout_devices")

    def registry(s: SparkSession) -> DataFrame:
        return read_table(s, base, "device_registry").select("device_id", "mac_address", "user_id").distinct()

    def enrich(batch: DataFrame, devices: DataFrame) -> DataFrame:
        return (batch.join(devices, "user_id")
                .select("user_id", "session_id", "action", "time", "offset", "device_id", "mac_address"))
    w = workout_rows(table_stream(spark, base, "tracker_log")).filter(F.col("user_id").isNotNull())
    run_available(w, f"{out_dir}/_ckpt", fresh_dimension_sink(registry, enrich, f"{out_dir}/rows"))
    return read_batches(spark, f"{out_dir}/rows").select(
        "user_id", "session_id", "action", "time", "offset", "device_id", "mac_address")


def profile_as_of_workout(spark: SparkSession, base: str) -> DataFrame:
    """Each session with the profile valid at its start (as-of join on user and time)."""
    log = _log(spark, base)
    sess = sessions(workout_rows(log)).select("user_id", "session_id", "start_time")
    hist = users_history(user_info_rows(log))
    joined = asof_join_bucketed(sess, hist, "user_id", "start_time", "valid_from",
                                ["valid_from", "valid_to", "gender", "city", "state", "dob"])
    ok = F.col("valid_to").isNull() | (F.col("start_time") < F.col("valid_to"))
    return joined.select("user_id", "session_id", "start_time",
                         *[F.when(ok, F.col(c)).alias(c) for c in ["gender", "city", "state", "dob"]])


def tracker_bronze_ingest(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Landed log files streamed into the bronze table (partitioned by topic and week) and read back."""
    from lakeworks.streaming.pipelines import ingest_log, read_bronze
    target = target or scratch_path(spark, "tracker_bronze")
    ingest_log(spark, base, "tracker_log", read_table(spark, base, "calendar_parts"), target, f"{target}_ckpt")
    return read_bronze(spark, target)


WORKOUT_RULES = [Rule("valid_user_id", "user_id IS NOT NULL"), Rule("valid_workout_id", "workout_id IS NOT NULL")]


def workouts_silver_rows(workouts: DataFrame, watermark: str = "30 seconds") -> DataFrame:
    """Valid workout messages, one per (user_id, time); a stream bounds the dedup state by a watermark."""
    valid = workouts.filter(keep_passing(WORKOUT_RULES))
    if valid.isStreaming:
        valid = valid.withWatermark("time", watermark)
    return valid.dropDuplicates(["user_id", "time"]).select("user_id", "workout_id", "time", "action", "session_id")


def workouts_silver(spark: SparkSession, base: str) -> DataFrame:
    """Workout messages with a user and workout id, deduplicated on user and time."""
    return workouts_silver_rows(workout_rows(_log(spark, base)))


def workouts_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Workout messages breaking a validity rule, kept aside with the names of the rules they break."""
    w = workout_rows(_log(spark, base))
    return (w.filter(~all_pass(WORKOUT_RULES))
            .select("user_id", "workout_id", "session_id", "action", "time", "partition", "offset",
                    failed_rule_names(WORKOUT_RULES).alias("failed_rules")))


def workout_bpm_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per completed session: readings, mean, minimum and maximum heart rate, and duration in minutes."""
    log = _log(spark, base)
    sess = sessions(workout_rows(log)).filter(~F.col("in_progress"))
    readings = readings_in_sessions(clean_readings(bpm_rows(log)),
                                    device_owners(read_table(spark, base, "device_registry")), sess)
    agg = (readings.groupBy("user_id", "session_id")
           .agg(F.count(F.lit(1)).alias("readings"), F.avg("heartrate").alias("avg_heartrate"),
                F.min("heartrate").alias("min_heartrate"), F.max("heartrate").alias("max_heartrate")))
    dur = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(60_000_000.0)
    return (sess.join(agg, ["user_id", "session_id"])
            .select("user_id", "session_id", "workout_id", "start_time", "end_time", dur.alias("duration_min"),
                    "readings", "avg_heartrate", "min_heartrate", "max_heartrate"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Independent statements of what the jobs above return, over the tables as views.

_BPM_ROWS = """
  SELECT TRY_CAST(json_extract(decode(value), '$.device_id') AS BIGINT) AS device_id,
         TRY_STRPTIME(json_extract_string(decode(value), '$.time'), '%Y-%m-%d %H:%M:%S') AS time,
         TRY_CAST(json_extract(decode(value), '$.heartrate') AS DOUBLE) AS heartrate,
         "partition", "offset", make_timestamp(timestamp * 1000) AS arrival_ts
  FROM tracker_log WHERE topic = 'bpm'"""

_WORKOUT_ROWS = """
  SELECT TRY_CAST(json_extract(decode(value), '$.user_id') AS BIGINT) AS user_id,
         TRY_CAST(json_extract(decode(value), '$.workout_id') AS BIGINT) AS workout_id,
         TRY_CAST(json_extract(decode(value), '$.session_id') AS BIGINT) AS session_id,
         json_extract_string(decode(value), '$.action') AS action,
         make_timestamp(CAST(floor(TRY_CAST(json_extract_string(decode(value), '$.timestamp') AS DECIMAL(38,12))
                                   * 1000000) AS BIGINT)) AS time,
         "partition", "offset"
  FROM tracker_log WHERE topic = 'workout'"""

_USER_ROWS = """
  SELECT TRY_CAST(json_extract(v, '$.user_id') AS BIGINT) AS user_id,
         json_extract_string(v, '$.update_type') AS update_type,
         make_timestamp(CAST(floor(TRY_CAST(json_extract_string(v, '$.timestamp') AS DECIMAL(38,12))
                                   * 1000000) AS BIGINT)) AS time,
         CASE WHEN regexp_full_match(json_extract_string(v, '$.dob'), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN CAST(TRY_STRPTIME(json_extract_string(v, '$.dob'), '%m/%d/%Y') AS DATE) END AS dob,
         json_extract_string(v, '$.sex') AS sex, json_extract_string(v, '$.gender') AS gender,
         json_extract_string(v, '$.first_name') AS first_name, json_extract_string(v, '$.last_name') AS last_name,
         json_extract_string(v, '$.address.street_address') AS street_address,
         json_extract_string(v, '$.address.city') AS city, json_extract_string(v, '$.address.state') AS state,
         TRY_CAST(json_extract(v, '$.address.zip') AS INTEGER) AS zip, "partition", "offset"
  FROM (SELECT decode(value) AS v, "partition", "offset" FROM tracker_log WHERE topic = 'user_info')"""

BPM_TOPIC_PARSE_SQL = _BPM_ROWS

WORKOUT_TOPIC_PARSE_SQL = _WORKOUT_ROWS

USER_INFO_TOPIC_PARSE_SQL = f'SELECT * EXCLUDE ("partition") FROM ({_USER_ROWS})'

DEVICE_HEARTRATE_AVERAGE_SQL = f"""
  SELECT device_id, avg(heartrate) AS avg_heartrate, count(*) AS readings
  FROM ({_BPM_ROWS}) WHERE device_id IS NOT NULL AND heartrate IS NOT NULL GROUP BY device_id"""

BPM_QUARANTINE_SQL = f"""
  SELECT device_id, time, heartrate, "partition", "offset" FROM ({_BPM_ROWS})
  WHERE NOT coalesce(heartrate IS NOT NULL AND device_id IS NOT NULL AND device_id > 110000, false)"""

BPM_SILVER_KEYS_SQL = f"""
  SELECT DISTINCT device_id, time FROM ({_BPM_ROWS})
  WHERE heartrate IS NOT NULL AND device_id IS NOT NULL AND device_id > 110000"""

_SESSIONS = f"""
  WITH f AS (SELECT * FROM ({_WORKOUT_ROWS}) WHERE user_id IS NOT NULL AND session_id IS NOT NULL
             AND time IS NOT NULL AND action IN ('start', 'stop')),
  starts AS (SELECT user_id, session_id, min(time) AS st FROM f WHERE action = 'start' GROUP BY ALL),
  wid AS (SELECT f.user_id, f.session_id, min(f.workout_id) AS wid FROM f JOIN starts
          ON f.user_id = starts.user_id AND f.session_id = starts.session_id AND f.time = starts.st
          WHERE f.action = 'start' GROUP BY ALL),
  stops AS (SELECT user_id, session_id, min(time) AS et FROM f WHERE action = 'stop' GROUP BY ALL)
  SELECT s.user_id, s.session_id, w.wid AS workout_id, s.st AS start_time, p.et AS end_time,
         p.et IS NULL AS in_progress
  FROM starts s JOIN wid w ON s.user_id = w.user_id AND s.session_id = w.session_id
  LEFT JOIN stops p ON s.user_id = p.user_id AND s.session_id = p.session_id"""

WORKOUT_SESSIONS_SQL = _SESSIONS

_READINGS = f"""
  SELECT DISTINCT device_id, time, heartrate FROM ({_BPM_ROWS}) WHERE device_id > 110000 AND heartrate > 0"""

WORKOUT_BPM_SQL = f"""
  WITH r AS ({_READINGS}), o AS (SELECT DISTINCT device_id, user_id FROM device_registry),
  s AS (SELECT * FROM ({_SESSIONS}) WHERE NOT in_progress)
  SELECT s.user_id, s.workout_id, s.session_id, r.device_id, r.time, r.heartrate
  FROM r JOIN o ON r.device_id = o.device_id
  JOIN s ON s.user_id = o.user_id AND r.time BETWEEN s.start_time AND s.end_time"""

BPM_DAILY_AVG_SQL = f"""
  WITH r AS ({_READINGS}), o AS (SELECT DISTINCT device_id, user_id FROM device_registry)
  SELECT o.user_id, CAST(r.time AS DATE) AS date, avg(heartrate) AS avg_heartrate, count(*) AS readings
  FROM r JOIN o ON r.device_id = o.device_id GROUP BY ALL"""

_EVENTS = f"""
  SELECT * FROM ({_USER_ROWS}) WHERE user_id IS NOT NULL AND time IS NOT NULL
  AND update_type IN ('new', 'update', 'delete')"""

_CURRENT = f"""
  SELECT user_id, dob, sex, gender, first_name, last_name, street_address, city, state, zip, time AS updated
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time DESC, "offset" DESC) AS rn
        FROM ({_EVENTS})) WHERE rn = 1 AND update_type <> 'delete'"""

TRACKER_USERS_SCD1_SQL = _CURRENT

TRACKER_USERS_SCD2_SQL = f"""
  WITH one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, time ORDER BY "offset" DESC) AS rn
                              FROM ({_EVENTS})) WHERE rn = 1),
  nxt AS (SELECT *, lead(time) OVER (PARTITION BY user_id ORDER BY time) AS valid_to FROM one)
  SELECT user_id, time AS valid_from, valid_to, valid_to IS NULL AS is_current, dob, sex, gender, first_name,
         last_name, street_address, city, state, zip, update_type
  FROM nxt WHERE update_type <> 'delete'"""

USER_PII_LOOKUP_SQL = """
  SELECT sha256(CAST(user_id AS VARCHAR) || 'BEANS') AS alt_id, device_id, mac_address, user_id,
         make_timestamp(CAST(min(registration_timestamp) * 1000000 AS BIGINT)) AS registered
  FROM device_registry GROUP BY device_id, mac_address, user_id"""

USER_AGE_BINS_SQL = f"""
  WITH c AS ({_CURRENT}),
  a AS (SELECT *, year(DATE '2024-09-01') - year(dob)
                  - CASE WHEN (9 < month(dob)) OR (9 = month(dob) AND 1 < day(dob)) THEN 1 ELSE 0 END AS age FROM c)
  SELECT user_id, CASE WHEN dob IS NULL THEN 'invalid age' WHEN age < 18 THEN 'under 18'
                       WHEN age < 25 THEN '18-25' WHEN age < 35 THEN '25-35' WHEN age < 45 THEN '35-45'
                       WHEN age < 55 THEN '45-55' WHEN age < 65 THEN '55-65' WHEN age < 75 THEN '65-75'
                       WHEN age < 85 THEN '75-85' WHEN age < 95 THEN '85-95' ELSE '95+' END AS age_band,
         gender, city, state FROM a"""

ERASURE_REQUESTS_SQL = f"""
  SELECT sha256(CAST(user_id AS VARCHAR) || 'BEANS') AS alt_id, min(time) AS requested,
         CAST(CAST(min(time) AS DATE) + INTERVAL 30 DAY AS DATE) AS deadline, 'requested' AS status
  FROM ({_USER_ROWS}) WHERE update_type = 'delete' AND user_id IS NOT NULL AND time IS NOT NULL
  GROUP BY user_id"""

USER_INFO_PAYLOAD_DEDUP_SQL = """
  SELECT key, value, topic, "partition", "offset", timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY value ORDER BY timestamp, "offset", "partition") AS rn
    FROM tracker_log WHERE topic = 'user_info') WHERE rn = 1"""

WORKOUT_DEVICE_ENRICH_SQL = f"""
  SELECT w.user_id, w.session_id, w.action, w.time, w."offset", d.device_id, d.mac_address
  FROM ({_WORKOUT_ROWS}) w JOIN (SELECT DISTINCT device_id, mac_address, user_id FROM device_registry) d
  ON w.user_id = d.user_id"""

PROFILE_AS_OF_WORKOUT_SQL = f"""
  WITH s AS ({_SESSIONS}), h AS ({TRACKER_USERS_SCD2_SQL})
  SELECT s.user_id, s.session_id, s.start_time, h.gender, h.city, h.state, h.dob
  FROM s LEFT JOIN h ON s.user_id = h.user_id AND h.valid_from <= s.start_time
   AND (h.valid_to IS NULL OR s.start_time < h.valid_to)"""

TRACKER_BRONZE_INGEST_SQL = """
  SELECT t.key, t.value, t.topic, t."partition", t."offset", t.timestamp,
         CAST(make_timestamp(t.timestamp * 1000) AS DATE) AS date, c.week_part
  FROM tracker_log t LEFT JOIN calendar_parts c ON CAST(make_timestamp(t.timestamp * 1000) AS DATE) = c.date"""

TRACKER_RULE_QUARANTINE_SQL = f"""
  WITH b AS (SELECT 'bpm' AS topic, "partition", "offset",
               list_filter(['device_id_not_null', 'device_id_valid_range', 'heartrate_not_null'],
                 lambda x, i: NOT coalesce([device_id IS NOT NULL, device_id > 110000, heartrate IS NOT NULL][i], false))
               AS failed_rules FROM ({_BPM_ROWS})),
  w AS (SELECT 'workout' AS topic, "partition", "offset",
               list_filter(['action_not_null', 'user_id_not_null', 'workout_id_not_null'],
                 lambda x, i: NOT [action IS NOT NULL, user_id IS NOT NULL, workout_id IS NOT NULL][i]) AS failed_rules
        FROM ({_WORKOUT_ROWS})),
  u AS (SELECT 'user_info' AS topic, "partition", "offset",
               list_filter(['update_type_not_null', 'user_id_not_null'],
                 lambda x, i: NOT [update_type IS NOT NULL, user_id IS NOT NULL][i]) AS failed_rules
        FROM ({_USER_ROWS}))
  SELECT *, len(failed_rules) > 0 AS is_quarantined FROM (SELECT * FROM b UNION ALL SELECT * FROM w UNION ALL SELECT * FROM u)"""

WORKOUTS_SILVER_KEYS_SQL = f"""
  SELECT DISTINCT user_id, time FROM ({_WORKOUT_ROWS}) WHERE user_id IS NOT NULL AND workout_id IS NOT NULL"""

WORKOUTS_QUARANTINE_SQL = f"""
  SELECT user_id, workout_id, session_id, action, time, "partition", "offset",
         list_filter(['valid_user_id', 'valid_workout_id'],
                     lambda x, i: NOT [user_id IS NOT NULL, workout_id IS NOT NULL][i]) AS failed_rules
  FROM ({_WORKOUT_ROWS}) WHERE user_id IS NULL OR workout_id IS NULL"""

WORKOUT_BPM_SUMMARY_SQL = f"""
  WITH s AS (SELECT * FROM ({_SESSIONS}) WHERE NOT in_progress), r AS ({WORKOUT_BPM_SQL})
  SELECT s.user_id, s.session_id, s.workout_id, s.start_time, s.end_time,
         (epoch_us(s.end_time) - epoch_us(s.start_time)) / 60000000.0 AS duration_min,
         count(*) AS readings, avg(r.heartrate) AS avg_heartrate, min(r.heartrate) AS min_heartrate,
         max(r.heartrate) AS max_heartrate
  FROM s JOIN r ON s.user_id = r.user_id AND s.session_id = r.session_id
  GROUP BY s.user_id, s.session_id, s.workout_id, s.start_time, s.end_time"""
