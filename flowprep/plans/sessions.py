"""Web-session jobs: de-duplication, versions, routing, numbering, marks, writes and loads.

The session log is the largest table and arrives in landing order with
late rows, exact re-deliveries and reused session ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprep.functions import lit_timestamp_utc
from flowprep.operators import recipes
from flowprep.operators.usercode import longest_runs
from flowprep.operators.windows import distinct_on, number_rows
from flowprep.sources import incremental, io
from flowprep.sources.datasets import DECLARED_SCHEMAS, dataset_path, read_dataset
from flowprep.storage import new_run_dir
from flowprep.streaming.totals import read_totals, update_totals

SESSION_COLUMNS = ["session_id", "user_id", "session_date", "page_views", "duration_seconds", "device_type",
                   "browser", "referrer_url", "is_converted", "loaded_at"]
SESSION_SCHEMA = DECLARED_SCHEMAS["web_sessions"]
MARK = "2026-12-01T00:00:00Z"


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "web_sessions")


def latest_versions(sessions: DataFrame) -> DataFrame:
    """The last landed version of each session; ties go to the first row by the other
    columns in table order (ascending, NULLs first); exact copies collapse."""
    others = [c for c in sessions.columns if c not in ("session_id", "loaded_at")]
    order = [F.col("loaded_at").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in others]
    return distinct_on(sessions, ["session_id"], order)


def user_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known user: active days, longest run of consecutive active days and its start."""
    return longest_runs(_sessions(spark, data_dir), "user_id", "session_date")


def distinct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row de-duplicated session log."""
    return recipes.distinct(_sessions(spark, data_dir))


def latest_session_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session id: its last landed version."""
    return latest_versions(_sessions(spark, data_dir))


def sessions_from_events(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user: a pause of ``gap_minutes`` or more starts a new one.

    ``session_window`` merges a user's events to sessions before the shuffle and
    again after it, so a very active user is as many rows as it has sessions.
    """
    used = events.filter("user_id is not null and ts is not null").select("user_id", "event_id", "ts").distinct()
    # A session window takes in events that come exactly at its gap, which here begin a session.
    window = F.session_window("ts", f"{gap_minutes * 60_000_000 - 1} microseconds")
    return used.groupBy("user_id", window).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count_distinct("event_id").alias("events")).select(
        "user_id", "session_start", "session_end", F.to_date("session_start").alias("session_date"), "events",
        F.floor(F.timestamp_diff("MICROSECOND", "session_start", "session_end") / 1_000_000).alias("duration_seconds"))


def events_sessionized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions derived from the raw events."""
    return sessions_from_events(spark.read.parquet(f"{data_dir}/events.parquet"))


TRAFFIC_KEYS = ["session_date", "device_type"]
TRAFFIC_SCHEMA = ("session_date date, device_type string, sessions bigint, visitors bigint, page_views bigint, "
                  "conversions bigint")


def update_daily_traffic(landed: DataFrame, target: str) -> None:
    """Add newly landed sessions, a stream, to the daily traffic totals at ``target``.

    Each row is counted as a session, which whole-row copies repeat, and as a
    visit of its user, which all of the user's sessions of that day and device
    repeat.
    """
    row = F.struct(*[F.xxhash64(F.lit(salt), *landed.columns, F.array(*[F.col(c).isNull() for c in landed.columns]))
                     for salt in (1, 2)])
    items = landed.select(*TRAFFIC_KEYS, F.explode(F.array(
        F.struct(row.alias("row"), F.lit(None).cast("long").alias("visitor"), F.col("page_views"), F.col("is_converted")),
        F.struct(F.lit(None).cast(landed.select(row).schema[0].dataType).alias("row"), F.col("user_id").alias("visitor"),
                 F.lit(0).alias("page_views"), F.lit(False).alias("is_converted")))).alias("item")).select(*TRAFFIC_KEYS, "item.*")
    totals = [F.count("row").alias("sessions"), F.count("visitor").alias("visitors"),
              F.coalesce(F.sum("page_views"), F.lit(0)).alias("page_views"),
              F.count_if(F.coalesce("is_converted", F.lit(False))).alias("conversions")]
    update_totals(items, TRAFFIC_KEYS, ["row", "visitor"], totals, target)


def daily_web_traffic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sessions, visitors, page views and conversions per day and device, from the session log read as a stream."""
    target = new_run_dir(spark, "daily_web_traffic", out_dir)
    # Streams take a single file only by a pattern.
    landed = spark.readStream.schema(SESSION_SCHEMA).parquet(dataset_path(data_dir, "web_sessions") + "*")
    update_daily_traffic(landed, target)
    return read_totals(spark, target, TRAFFIC_KEYS, TRAFFIC_SCHEMA)


def session_routes() -> list:
    """Routes in order: bots, anonymous sessions, converted sessions."""
    return [
        ("bot", F.col("device_type") == "bot"),
        ("anonymous", F.col("user_id").isNull()),
        ("converted", F.col("is_converted")),
    ]


def split_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route every session to the first matching output and write one output per route."""
    routed = recipes.split_rows(_sessions(spark, data_dir), session_routes(), "other")
    path = new_run_dir(spark, "session_routes", out_dir)
    back = io.write_partitioned(routed, path, ["route"])
    return back.select(*SESSION_COLUMNS, "route")


def rownum_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session numbered 1..n by landing time, id, then the other columns."""
    s = _sessions(spark, data_dir)
    order = ["loaded_at", "session_id"] + [c for c in s.columns if c not in ("loaded_at", "session_id")]
    return number_rows(s, order, out="rn")


def sessions_since_mark(spark: SparkSession, data_dir: str, mark: str = MARK) -> DataFrame:
    """Sessions landed strictly after the mark."""
    return incremental.incremental_read(_sessions(spark, data_dir), "loaded_at", lit_timestamp_utc(mark))


def write_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write sessions as headered CSV twice by overwrite and read them back with the declared schema."""
    sessions = _sessions(spark, data_dir)
    path = new_run_dir(spark, "sessions_csv", out_dir)
    io.write_csv(sessions, path)
    io.write_csv(sessions, path)
    return io.read_csv(spark, path, schema=SESSION_SCHEMA)


def write_sessions_partitioned(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sessions as a table partitioned by session date, read back."""
    path = new_run_dir(spark, "sessions_by_date", out_dir)
    back = io.write_partitioned(_sessions(spark, data_dir), path, ["session_date"])
    return back.select(*SESSION_COLUMNS)


def migrate_sessions(source: DataFrame, target: str) -> int:
    """One run of the incremental session move: rows above the stored mark are
    appended, counted back and the mark advanced. Returns rows moved."""
    return incremental.incremental_load(source, target, "loaded_at")


def migrate_sessions_upsert(source: DataFrame, target: str) -> int:
    """One run of the keyed session load: newest version per session id above the mark."""
    return incremental.incremental_load(source, target, "loaded_at", keys=["session_id"])


def read_migrated_sessions(spark: SparkSession, target: str, keyed: bool = False) -> DataFrame:
    """The committed session target; keyed targets resolve the newest version per id."""
    return incremental.read_target(spark, target, SESSION_SCHEMA, "loaded_at",
                                   keys=["session_id"] if keyed else None)


def compact_sessions_table(spark: SparkSession, target: str) -> DataFrame:
    """Merge the small files that many loads left in the session target, and read it."""
    incremental.compact_target(spark, target, SESSION_SCHEMA, "loaded_at")
    return read_migrated_sessions(spark, target)


def migrate_sessions_incremental(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Move the session log to a new target by high-water mark; a second run finds nothing new."""
    target = new_run_dir(spark, "sessions_target", out_dir)
    source = _sessions(spark, data_dir)
    migrate_sessions(source, target)
    migrate_sessions(source, target)
    return read_migrated_sessions(spark, target)


def migrate_sessions_keyed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load sessions by mark and upsert by session id into a new target."""
    target = new_run_dir(spark, "sessions_keyed_target", out_dir)
    source = _sessions(spark, data_dir)
    migrate_sessions_upsert(source, target)
    migrate_sessions_upsert(source, target)
    return read_migrated_sessions(spark, target, keyed=True)


# --- DuckDB SQL stating the same results (tables registered as views by name) ---------

USER_ACTIVITY_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT user_id, session_date FROM web_sessions WHERE user_id IS NOT NULL),
i AS (SELECT user_id, session_date,
             session_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY session_date) AS INT) AS g
      FROM d),
r AS (SELECT user_id, g, COUNT(*) AS len, MIN(session_date) AS start FROM i GROUP BY user_id, g),
b AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY len DESC, start) AS k,
             SUM(len) OVER (PARTITION BY user_id) AS days
      FROM r)
SELECT user_id, CAST(days AS INT) AS active_days, CAST(len AS INT) AS longest_streak, start AS streak_start
FROM b WHERE k = 1
"""

DISTINCT_SESSIONS_SQL = "SELECT DISTINCT * FROM web_sessions"

LATEST_SESSION_VERSION_SQL = """
SELECT session_id, user_id, session_date, page_views, duration_seconds, device_type, browser, referrer_url,
       is_converted, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC, user_id NULLS FIRST,
        session_date NULLS FIRST, page_views NULLS FIRST, duration_seconds NULLS FIRST, device_type NULLS FIRST,
        browser NULLS FIRST, referrer_url NULLS FIRST, is_converted NULLS FIRST) AS rn
    FROM web_sessions) WHERE rn = 1
"""

SPLIT_ROWS_SQL = """
SELECT *, CASE WHEN device_type = 'bot' THEN 'bot' WHEN user_id IS NULL THEN 'anonymous'
               WHEN is_converted THEN 'converted' ELSE 'other' END AS route
FROM web_sessions
"""

ROWNUM_GLOBAL_SQL = """
SELECT *, row_number() OVER (ORDER BY loaded_at NULLS FIRST, session_id NULLS FIRST, user_id NULLS FIRST,
    session_date NULLS FIRST, page_views NULLS FIRST, duration_seconds NULLS FIRST, device_type NULLS FIRST,
    browser NULLS FIRST, referrer_url NULLS FIRST, is_converted NULLS FIRST) AS rn
FROM web_sessions
"""

SESSIONS_SINCE_MARK_SQL = "SELECT * FROM web_sessions WHERE loaded_at > TIMESTAMPTZ '2026-12-01 00:00:00+00'"

ALL_SESSIONS_SQL = "SELECT * FROM web_sessions"

EVENTS_SESSIONIZED_SQL = """
WITH e AS (
    SELECT user_id, ts, event_id, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) < INTERVAL 30 MINUTE
                                       THEN 0 ELSE 1 END AS fresh
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, SUM(fresh) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS k FROM e)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, CAST(MIN(ts) AS DATE) AS session_date,
       COUNT(DISTINCT event_id) AS events,
       CAST(floor(epoch_us(MAX(ts)) / 1000000.0 - epoch_us(MIN(ts)) / 1000000.0) AS BIGINT) AS duration_seconds
FROM s GROUP BY user_id, k
"""

DAILY_WEB_TRAFFIC_SQL = """
SELECT session_date, device_type, COUNT(*) AS sessions, COUNT(DISTINCT user_id) AS visitors,
       CAST(COALESCE(SUM(page_views), 0) AS BIGINT) AS page_views, COUNT(*) FILTER (is_converted) AS conversions
FROM (SELECT DISTINCT * FROM web_sessions) GROUP BY ALL
"""

DUCKDB_SQL = {
    "daily_web_traffic": (daily_web_traffic, DAILY_WEB_TRAFFIC_SQL),
    "events_sessionized": (events_sessionized, EVENTS_SESSIONIZED_SQL),
    "user_activity_streaks": (user_activity_streaks, USER_ACTIVITY_STREAKS_SQL),
    "distinct_sessions": (distinct_sessions, DISTINCT_SESSIONS_SQL),
    "latest_session_version": (latest_session_version, LATEST_SESSION_VERSION_SQL),
    "split_rows": (split_rows, SPLIT_ROWS_SQL),
    "rownum_global": (rownum_global, ROWNUM_GLOBAL_SQL),
    "sessions_since_mark": (sessions_since_mark, SESSIONS_SINCE_MARK_SQL),
    "write_csv_roundtrip": (write_csv_roundtrip, ALL_SESSIONS_SQL),
    "write_sessions_partitioned": (write_sessions_partitioned, ALL_SESSIONS_SQL),
    "migrate_sessions_incremental": (migrate_sessions_incremental, ALL_SESSIONS_SQL),
    "migrate_sessions_keyed": (migrate_sessions_keyed, LATEST_SESSION_VERSION_SQL),
}
