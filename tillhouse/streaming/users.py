"""Streaming jobs that upsert user profiles and sessionize user activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import day_of, epoch_micros
from tillhouse.operators.newest import max_row_by
from tillhouse.operators.skew import lookup_join
from tillhouse.schema import BATCH_DATE, TIMESTAMP, USER_FEED, Table
from tillhouse.sources.warehouse import WriteTransaction
from tillhouse.streaming.job import EVENT_DATE, Partials, StreamJob, first_seen
from tillhouse.transforms.users import (
    PROFILE_COLUMNS,
    filter_timestamped_updates,
    update_order,
)

_SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def _get_latest_profiles(rows: DataFrame) -> DataFrame:
    latest_profile = max_row_by(
        update_order(), [*PROFILE_COLUMNS, "gendername", "updatedtime", BATCH_DATE]
    )
    users_df = rows.groupBy("userid").agg(
        latest_profile.alias("newest"), F.sum("rows_seen").alias("rows_seen")
    )
    return users_df.select("userid", "newest.*", "rows_seen")


class ProfileUpserts(StreamJob):
    """Tracks each user's latest update and update count, considering only updates with a known gender code."""

    PROFILES = Partials(
        Table.plain(
            "profiles",
            **USER_FEED.staged.types,
            gendername="string",
            rows_seen="bigint",
        ),
        _get_latest_profiles,
    )

    def __init__(self, spark: SparkSession, path: str, gender_codes: DataFrame):
        super().__init__(spark, path)
        self.gender_codes = gender_codes

    def absorb(self, write_txn: WriteTransaction, rows: DataFrame) -> None:
        decoded_df = lookup_join(
            filter_timestamped_updates(rows), self.gender_codes, "gender"
        )
        self.PROFILES.upsert(
            write_txn,
            _get_latest_profiles(decoded_df.withColumn("rows_seen", F.lit(1))),
        )

    def result(self) -> DataFrame:
        profiles_df = self.PROFILES.read(self.tables.snapshot())
        return profiles_df.withColumn("gender", F.col("gendername")).drop("gendername")


def _merge_sessions(stretches: DataFrame) -> DataFrame:
    """Merge each user's activity intervals that overlap or are separated by at most the session gap."""
    start = epoch_micros(F.col("session_start"))
    end = epoch_micros(F.col("session_end"))
    user_window = Window.partitionBy("userid").orderBy("session_start")
    max_previous_end = F.max(end).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stretches.withColumn(
            "opens",
            F.coalesce(start > max_previous_end + _SESSION_GAP_MICROS, F.lit(True)),
        )
        .withColumn("session_no", F.count_if("opens").over(user_window))
        .groupBy("userid", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("session_no")
    )


class Sessions(StreamJob):
    """Groups each user's transactions into sessions, split by more than 30 minutes of inactivity.

    A late event can extend a session or bridge two, because existing sessions are merged like any other interval.
    """

    EVENTS = Table.plain(
        "events",
        transid="string",
        userid="bigint",
        transactiontime=TIMESTAMP,
        event_date="date",
    )
    SESSIONS = Partials(
        Table.plain(
            "sessions",
            userid="bigint",
            session_start=TIMESTAMP,
            session_end=TIMESTAMP,
            event_count="bigint",
        ),
        _merge_sessions,
    )

    def absorb(self, write_txn: WriteTransaction, rows: DataFrame) -> None:
        event_time = F.col("transactiontime")
        events_df = rows.select(
            "transid", "userid", event_time, day_of(event_time).alias(EVENT_DATE)
        ).dropna()
        # Events in the same 30-minute bucket always share a session. Pre-aggregating by bucket leaves
        # at most 48 rows per user per day to sort.
        event_micros = epoch_micros(event_time)
        bucket_start = (
            event_micros - F.pmod(event_micros, F.lit(_SESSION_GAP_MICROS))
        ).alias("half_hour")
        intervals_df = (
            first_seen(write_txn, self.EVENTS, events_df)
            .groupBy("userid", bucket_start)
            .agg(
                F.min(event_time).alias("session_start"),
                F.max(event_time).alias("session_end"),
                F.count("*").alias("event_count"),
            )
        )
        self.SESSIONS.upsert(write_txn, _merge_sessions(intervals_df))

    def result(self) -> DataFrame:
        return self.SESSIONS.read(self.tables.snapshot())
