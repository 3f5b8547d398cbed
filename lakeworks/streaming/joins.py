"""Joins and deduplication between streams, with watermarks that bound the state kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_sessions_stream(workouts: DataFrame, how: str = "inner", max_session: str = "1 day",
                         watermark: str = "1 hour") -> DataFrame:
    """Pair streamed start and stop messages of a (user, session) into sessions.

    Both sides are watermarked and the stop must fall within ``max_session`` after the
    start, so each side's state is dropped once the watermark passes that bound. With
    ``how='left'`` a start without a stop is emitted, with a NULL end, once the watermark
    has passed its bound.
    """
    w = workouts.filter(F.col("user_id").isNotNull() & F.col("session_id").isNotNull() & F.col("time").isNotNull())
    starts = (w.filter(F.col("action") == "start")
              .select(F.col("user_id").alias("s_user"), F.col("session_id").alias("s_session"), "workout_id",
                      F.col("time").alias("start_time"))
              .withWatermark("start_time", watermark))
    stops = (w.filter(F.col("action") == "stop")
             .select(F.col("user_id").alias("e_user"), F.col("session_id").alias("e_session"),
                     F.col("time").alias("end_time"))
             .withWatermark("end_time", watermark))
    cond = ((F.col("s_user") == F.col("e_user")) & (F.col("s_session") == F.col("e_session"))
            & (F.col("end_time") >= F.col("start_time"))
            & (F.col("end_time") <= F.col("start_time") + F.expr(f"INTERVAL {max_session}")))
    joined = starts.join(stops, cond, "left_outer" if how == "left" else "inner")
    return joined.select(F.col("s_user").alias("user_id"), F.col("s_session").alias("session_id"), "workout_id",
                         "start_time", "end_time", F.col("end_time").isNull().alias("in_progress"))


def earliest_deliveries(messages: DataFrame, payload: str = "value", order: tuple[str, ...] = ("timestamp", "offset", "partition")) -> DataFrame:
    """One message per distinct payload: the first by ``order``, whenever it arrives.

    On a stream the state holds one message for every payload ever seen, and an earlier delivery that
    arrives later replaces it. Run it in update mode: the latest row of a payload then is the right one.
    """
    first = messages.groupBy(payload).agg(F.min_by(F.struct(*messages.columns), F.struct(*order)).alias("first"))
    return first.select("first.*")
