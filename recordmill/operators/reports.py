"""Reports over the usage log and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .accounts import distinct_requests, resolve_api_keys


def daily_usage_by_user(usage_logs: DataFrame) -> DataFrame:
    return usage_logs.groupBy("user_id", F.to_date("created_at").alias("day"), "endpoint").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.coalesce(F.sum("credits_used"), F.lit(0)).cast("bigint").alias("credits"),
        F.coalesce(F.sum("records_returned"), F.lit(0)).cast("bigint").alias("records"),
        F.avg("response_time_ms").alias("avg_response_ms"))


def top_spenders_by_day(usage_logs: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` users by credits per UTC day; the row_number filter lets
    Spark keep a partial top-n per day before the shuffle."""
    per = (usage_logs.where(F.col("created_at").isNotNull())
           .groupBy(F.to_date("created_at").alias("day"), "user_id")
           .agg(F.coalesce(F.sum("credits_used"), F.lit(0)).cast("bigint").alias("credits")))
    w = Window.partitionBy("day").orderBy(F.col("credits").desc(), F.col("user_id").asc_nulls_last())
    top = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    emails = users.select(F.col("id").alias("user_id"), "email")
    return top.join(emails, "user_id", "left").select(
        "day", F.col("rank").cast("int"), "user_id", "email", "credits")


def credits_vs_rows_returned(usage_logs: DataFrame) -> DataFrame:
    q = usage_logs.where(F.col("endpoint") == "/query")
    rows = F.coalesce(F.col("records_returned"), F.lit(0))
    by_rows = F.greatest(F.lit(1), F.ceil(rows / F.lit(100)))
    out = q.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("searches"),
        F.coalesce(F.sum("credits_used"), F.lit(0)).cast("bigint").alias("credits"),
        F.coalesce(F.sum(rows), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(by_rows), F.lit(0)).cast("bigint").alias("credits_if_by_rows"))
    return out.withColumn("overcharge", (F.col("credits") - F.col("credits_if_by_rows")).cast("bigint"))


def latency_percentiles(usage_logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 per endpoint and day (rank error 1/accuracy)."""
    q = F.percentile_approx("response_time_ms", [0.5, 0.9, 0.99], accuracy)
    return (usage_logs.where(F.col("response_time_ms").isNotNull())
            .groupBy("endpoint", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("p"))
            .select("endpoint", "day", "n", F.col("p")[0].cast("bigint").alias("p50"),
                    F.col("p")[1].cast("bigint").alias("p90"), F.col("p")[2].cast("bigint").alias("p99")))


def late_requests(requests: DataFrame) -> DataFrame:
    per_id = requests.groupBy("request_id").agg(
        F.first("ts").alias("ts"), F.first("logged_at").alias("logged_at"), F.count(F.lit(1)).alias("copies"))
    delay = F.unix_micros("logged_at") - F.unix_micros("ts")
    return per_id.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.sum(F.when(delay > F.lit(3600 * 1000000), 1).otherwise(0)).cast("bigint").alias("late"),
        F.max(F.floor(delay / F.lit(1000000))).cast("bigint").alias("max_delay_s"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("copies"))


def search_term_popularity(requests: DataFrame, api_keys: DataFrame, users: DataFrame, n: int = 20) -> DataFrame:
    r = distinct_requests(requests).where(F.col("endpoint") == "/query")
    who = resolve_api_keys(requests, api_keys, users).select("request_id", "user_id")
    r = r.join(who, "request_id", "left")
    terms = r.select("request_id", "user_id", F.explode(F.array(
        F.struct(F.lit("name_like").alias("filter"), F.col("name_like").alias("value")),
        F.struct(F.lit("email_like").alias("filter"), F.col("email_like").alias("value")))).alias("t")).select(
        "request_id", "user_id", "t.*").where(F.col("value").isNotNull() & (F.col("value") != ""))
    agg = terms.groupBy("filter", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        (F.count_distinct("user_id") + F.max(F.when(F.col("user_id").isNull(), 1).otherwise(0)))
        .cast("bigint").alias("users"))
    w = Window.partitionBy("filter").orderBy(F.col("requests").desc(), F.col("value").asc())
    return agg.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        "filter", "rank", "value", "requests", "users")


def stream_window_counts(requests: DataFrame) -> DataFrame:
    """Batch form of the hourly per-key window counts (see the streaming job)."""
    r = requests.dropDuplicates(["request_id"])
    start = F.date_trunc("hour", F.col("ts"))
    on_time = F.col("logged_at") < start + F.expr("INTERVAL 3 HOURS")
    return r.groupBy("api_key", start.alias("window_start")).agg(
        F.sum(F.when(on_time, 1).otherwise(0)).cast("bigint").alias("requests"),
        F.sum(F.when(on_time & (F.col("endpoint") == "/query"), 1).otherwise(0)).cast("bigint").alias("searches"),
        F.sum(F.when(~on_time, 1).otherwise(0)).cast("bigint").alias("dropped")).where(F.col("requests") > 0)


# Reference SQL (DuckDB dialect, tables as views of the same names) for the
# reports above; tests compare the Spark jobs with them.
DAILY_USAGE_BY_USER_SQL = """
SELECT user_id, CAST(created_at AS DATE) AS day, endpoint,
       COUNT(*) AS requests,
       COALESCE(SUM(credits_used), 0) AS credits,
       COALESCE(SUM(records_returned), 0) AS records,
       AVG(response_time_ms) AS avg_response_ms
FROM usage_logs GROUP BY 1, 2, 3
"""

TOP_SPENDERS_BY_DAY_SQL = """
WITH per AS (
  SELECT CAST(created_at AS DATE) AS day, user_id, COALESCE(SUM(credits_used), 0) AS credits
  FROM usage_logs WHERE created_at IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY day ORDER BY credits DESC, user_id ASC NULLS LAST) AS rank FROM per)
SELECT r.day, CAST(r.rank AS INTEGER) AS rank, r.user_id, u.email, r.credits
FROM ranked r LEFT JOIN users u ON u.id = r.user_id WHERE r.rank <= 10
"""

CREDITS_VS_ROWS_RETURNED_SQL = """
SELECT user_id, COUNT(*) AS searches,
       COALESCE(SUM(credits_used), 0) AS credits,
       COALESCE(SUM(COALESCE(records_returned, 0)), 0) AS rows,
       SUM(GREATEST(1, CAST(CEIL(COALESCE(records_returned, 0) / 100.0) AS BIGINT))) AS credits_if_by_rows,
       COALESCE(SUM(credits_used), 0)
         - SUM(GREATEST(1, CAST(CEIL(COALESCE(records_returned, 0) / 100.0) AS BIGINT))) AS overcharge
FROM usage_logs WHERE endpoint = '/query' GROUP BY user_id
"""

LATE_REQUEST_REPORT_SQL = """
WITH per_id AS (
  SELECT request_id, MIN(ts) AS ts, MIN(logged_at) AS logged_at, COUNT(*) AS copies
  FROM requests GROUP BY request_id)
SELECT CAST(ts AS DATE) AS day, COUNT(*) AS requests,
       SUM(CASE WHEN logged_at > ts + INTERVAL 1 HOUR THEN 1 ELSE 0 END) AS late,
       MAX(CAST(FLOOR((epoch_us(logged_at) - epoch_us(ts)) / 1000000.0) AS BIGINT)) AS max_delay_s,
       SUM(copies - 1) AS copies
FROM per_id GROUP BY 1
"""

SEARCH_TERM_POPULARITY_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests WHERE endpoint = '/query'),
owners AS (
  SELECT k.api_key AS key_hash, arg_min(k.user_id, k.id) AS user_id
  FROM api_keys k WHERE k.user_id IN (SELECT id FROM users) GROUP BY k.api_key),
who AS (
  SELECT r.request_id, r.name_like, r.email_like, o.user_id FROM r
  LEFT JOIN owners o ON o.key_hash = CASE WHEN r.api_key IS NULL OR r.api_key = '' THEN NULL
                                          ELSE sha256(r.api_key) END),
terms AS (
  SELECT 'name_like' AS filter, name_like AS value, user_id FROM who WHERE name_like IS NOT NULL AND name_like <> ''
  UNION ALL
  SELECT 'email_like', email_like, user_id FROM who WHERE email_like IS NOT NULL AND email_like <> ''),
agg AS (
  SELECT filter, value, COUNT(*) AS requests,
         COUNT(DISTINCT user_id) + MAX(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS users
  FROM terms GROUP BY 1, 2),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY filter ORDER BY requests DESC, value ASC) AS rank FROM agg)
SELECT filter, CAST(rank AS INTEGER) AS rank, value, requests, users FROM ranked WHERE rank <= 20
"""
