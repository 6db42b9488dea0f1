"""Accounts: key resolution, pricing, balances, signups and top-ups.

The service handled these one HTTP request at a time; here each is a job
over a table of requests.  Errors become values in a ``status`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.identity import sha256_hex
from ..functions.pricing import (LOOKUP_ENDPOINT, SEARCH_ENDPOINT, SIGNUP_CREDITS, clamped_limit, credits_for_limit,
                                 effective_offset, search_is_valid)
from .ordinal import ordinals


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (copies of a request are identical)."""
    return requests.dropDuplicates(["request_id"])


def price_requests(requests: DataFrame) -> DataFrame:
    """``request_id, endpoint, valid, limit_used, offset_used, credits``."""
    r = distinct_requests(requests)
    search = F.col("endpoint") == F.lit(SEARCH_ENDPOINT)
    valid = F.when(search, search_is_valid(F.col("page_limit"), F.col("page_offset"))).otherwise(F.lit(True))
    limit_used = F.when(search, clamped_limit(F.col("page_limit"))).otherwise(F.lit(1))
    offset_used = F.when(search, effective_offset(F.col("page_offset"))).otherwise(F.lit(0))
    return r.select(
        "request_id", "endpoint", valid.alias("valid"),
        F.when(valid, limit_used).cast("int").alias("limit_used"),
        F.when(valid, offset_used).cast("int").alias("offset_used"),
        F.when(valid, F.when(search, credits_for_limit(limit_used)).otherwise(F.lit(1))).cast("bigint")
        .alias("credits"))


def key_owners(api_keys: DataFrame, users: DataFrame) -> DataFrame:
    """``key_hash, user_id, key_id``: one row per stored hash whose user
    exists; the smallest key id wins when a hash repeats."""
    live = api_keys.join(users.select(F.col("id").alias("user_id")).distinct(), "user_id", "left_semi")
    return live.groupBy(F.col("api_key").alias("key_hash")).agg(
        F.min_by("user_id", "id").alias("user_id"), F.min("id").alias("key_id"))


def resolve_api_keys(requests: DataFrame, api_keys: DataFrame, users: DataFrame) -> DataFrame:
    """``request_id, key_status, user_id, key_id``; the plain key is dropped."""
    r = distinct_requests(requests).select(
        "request_id", F.when(F.col("api_key").isNull() | (F.col("api_key") == ""), F.lit(None))
        .otherwise(sha256_hex(F.col("api_key"))).alias("key_hash"))
    owners = key_owners(api_keys, users)
    j = r.join(owners, "key_hash", "left")
    status = (F.when(F.col("key_hash").isNull(), F.lit("missing"))
              .when(F.col("user_id").isNotNull(), F.lit("ok")).otherwise(F.lit("invalid")))
    return j.select("request_id", status.alias("key_status"), "user_id", "key_id")


def balance_lookup(users: DataFrame, credits: DataFrame) -> DataFrame:
    """``user_id, balance``: 0 without a credits row or with a NULL balance."""
    return users.select(F.col("id").alias("user_id")).join(
        credits.select("user_id", "credits_balance"), "user_id", "left").select(
        "user_id", F.coalesce("credits_balance", F.lit(0)).cast("bigint").alias("balance"))


def balance_report(users: DataFrame, credits: DataFrame) -> DataFrame:
    """``id, email, credits_balance`` for every user; NULL without a credits row."""
    c = credits.select(F.col("user_id").alias("id"), "credits_balance")
    return users.select("id", "email").join(c, "id", "left")


def recent_usage_report(usage_logs: DataFrame, users: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest usage rows of existing users, with their email."""
    u = users.select(F.col("id").alias("user_id"), "email")
    return (usage_logs.join(u, "user_id")
            .orderBy(F.col("created_at").desc(), F.col("id").desc()).limit(n)
            .select("id", "email", "endpoint", "credits_used", "created_at"))


def user_by_email(users: DataFrame) -> DataFrame:
    """``email, user_id``: exact email to the smallest user id holding it."""
    return users.groupBy("email").agg(F.min("id").alias("user_id"))


def topup_events(topups: DataFrame, users: DataFrame) -> DataFrame:
    """Top-ups matched to users: ``request_id, ts, user_id, amount`` (NULL user if unknown)."""
    return topups.join(user_by_email(users).withColumnRenamed("email", "user_email"), "user_email", "left").select(
        "request_id", "ts", "user_id", "amount", "user_email")


def apply_topups(topups: DataFrame, users: DataFrame, credits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(credits snapshot after all top-ups, top-ups with unknown emails)."""
    ev = topup_events(topups, users)
    applied = ev.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum("amount").alias("added"), F.max("ts").alias("last_ts"))
    snap = credits.join(applied, "user_id", "full").select(
        "user_id",
        F.when(F.col("added").isNull(), F.col("credits_balance"))
        .otherwise(F.coalesce(F.col("credits_balance"), F.lit(0)) + F.col("added")).cast("bigint")
        .alias("credits_balance"),
        F.coalesce(F.col("last_ts"), F.col("updated_at")).alias("updated_at"))
    unknown = ev.where(F.col("user_id").isNull()).select("request_id", "ts", "user_email", "amount")
    return snap, unknown


def register_signups(signups: DataFrame, users: DataFrame) -> DataFrame:
    """``request_id, status, user_id, email, api_key, credits_balance, ts, name``.

    The first valid signup of an email not already taken is accepted; ids
    continue from the largest user id in (ts, request_id) order.
    """
    taken = users.select("email").distinct().withColumn("_taken", F.lit(True))
    s = signups.join(taken, "email", "left")
    valid = F.col("name").isNotNull() & F.col("email").isNotNull()
    s = s.withColumn("_valid", valid)
    firsts = (s.where(F.col("_valid") & F.col("_taken").isNull())
              .groupBy("email").agg(F.min(F.struct("ts", "request_id")).alias("_first"))
              .select(F.col("_first.request_id").alias("request_id"), F.lit(True).alias("_accepted")))
    s = s.join(firsts, "request_id", "left")
    status = (F.when(~F.col("_valid"), F.lit("invalid"))
              .when(F.col("_accepted"), F.lit("accepted")).otherwise(F.lit("duplicate")))
    s = s.withColumn("status", status)
    max_id = users.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max_id")).withColumn("_one", F.lit(1))
    acc = ordinals(s.where(F.col("status") == "accepted").select("request_id", "ts"), ["ts", "request_id"], "_ord")
    acc = acc.withColumn("_one", F.lit(1)).join(max_id, "_one").select(
        "request_id", (F.col("_max_id") + F.col("_ord")).cast("bigint").alias("user_id"))
    out = s.join(acc, "request_id", "left")
    ok = F.col("status") == "accepted"
    return out.select(
        "request_id", "status", "user_id", "email",
        F.when(ok, F.col("key_hash")).alias("api_key"),
        F.when(ok, F.lit(SIGNUP_CREDITS)).cast("bigint").alias("credits_balance"),
        "ts", "name")


def signup_snapshots(signups: DataFrame, users: DataFrame, api_keys: DataFrame, credits: DataFrame):
    """(users, api_keys, credits, rejected) after applying the signups."""
    reg = register_signups(signups, users)
    acc = reg.where(F.col("status") == "accepted")
    new_users = users.unionByName(acc.select(
        F.col("user_id").alias("id"), "name", "email", F.lit(False).alias("is_admin"), F.col("ts").alias("created_at")))
    max_key = api_keys.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_mk")).withColumn("_one", F.lit(1))
    keyed = ordinals(acc.select("request_id", "ts", "user_id", "api_key"), ["ts", "request_id"], "_ord").withColumn("_one", F.lit(1)).join(max_key, "_one")
    new_keys = api_keys.unionByName(keyed.select(
        (F.col("_mk") + F.col("_ord")).cast("bigint").alias("id"), "user_id", "api_key",
        F.col("ts").alias("created_at")))
    new_credits = credits.unionByName(acc.select("user_id", "credits_balance", F.col("ts").alias("updated_at")))
    rejected = reg.where(F.col("status") != "accepted").select("request_id", "status", "email")
    return new_users, new_keys, new_credits, rejected


def cascade_delete(users: DataFrame, api_keys: DataFrame, credits: DataFrame, usage_logs: DataFrame,
                   deleted: DataFrame):
    """New snapshots without the deleted user ids and their dependants.

    ``deleted`` has one column ``id``.  Returns a dict of snapshots and the
    summary rows ``table_name, rows_before, rows_removed, rows_after``.
    """
    d = deleted.select(F.col("id").alias("_del")).distinct()
    snaps = {
        "users": users.join(d, users["id"] == d["_del"], "left_anti"),
        "api_keys": api_keys.join(d, api_keys["user_id"] == d["_del"], "left_anti"),
        "credits": credits.join(d, credits["user_id"] == d["_del"], "left_anti"),
        "usage_logs": usage_logs.join(d, usage_logs["user_id"] == d["_del"], "left_anti"),
    }
    before = {"users": users, "api_keys": api_keys, "credits": credits, "usage_logs": usage_logs}
    rows = None
    for name in ["users", "api_keys", "credits", "usage_logs"]:
        part = before[name].agg(F.count(F.lit(1)).alias("rows_before")).withColumn("_one", F.lit(1)).join(
            snaps[name].agg(F.count(F.lit(1)).alias("rows_after")).withColumn("_one", F.lit(1)), "_one").select(
            F.lit(name).alias("table_name"), F.col("rows_before").cast("bigint"),
            (F.col("rows_before") - F.col("rows_after")).cast("bigint").alias("rows_removed"),
            F.col("rows_after").cast("bigint"))
        rows = part if rows is None else rows.unionByName(part)
    return snaps, rows


def constraint_audit(users: DataFrame, api_keys: DataFrame, credits: DataFrame, usage_logs: DataFrame) -> DataFrame:
    """One row per breach: ``table_name, column_name, rule, value, rows``."""
    def dup(df, table, col):
        return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1)
                .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                        F.lit("duplicate").alias("rule"), F.col(col).cast("string").alias("value"),
                        F.col("rows").cast("bigint")))

    def rowwise(df, table, col, rule, cond, id_col="id"):
        return df.where(cond).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
            F.col(id_col).cast("string").alias("value"), F.lit(1).cast("bigint").alias("rows"))

    def orphan(df, table, col):
        ids = users.select(F.col("id").alias("_uid")).distinct()
        return (df.where(F.col(col).isNotNull()).join(ids, F.col(col) == F.col("_uid"), "left_anti")
                .groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                        F.lit("orphan").alias("rule"), F.col(col).cast("string").alias("value"),
                        F.col("rows").cast("bigint")))

    parts = [
        dup(users, "users", "id"), dup(api_keys, "api_keys", "id"), dup(usage_logs, "usage_logs", "id"),
        dup(credits, "credits", "user_id"), dup(users, "users", "email"), dup(api_keys, "api_keys", "api_key"),
        rowwise(users, "users", "name", "null", F.col("name").isNull()),
        rowwise(users, "users", "email", "null", F.col("email").isNull()),
        rowwise(users, "users", "is_admin", "null", F.col("is_admin").isNull()),
        rowwise(api_keys, "api_keys", "api_key", "null", F.col("api_key").isNull()),
        rowwise(users, "users", "name", "length", F.length("name") > 255),
        rowwise(users, "users", "email", "length", F.length("email") > 255),
        rowwise(api_keys, "api_keys", "api_key", "length", F.length("api_key") != 64),
        orphan(api_keys, "api_keys", "user_id"), orphan(credits, "credits", "user_id"),
        orphan(usage_logs, "usage_logs", "user_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_account_updates(users: DataFrame, credits: DataFrame, updates: DataFrame):
    """Promote users to admin by exact email and set balances by user id.

    ``updates`` has ``request_id, ts, kind ('promote' | 'set_balance'),
    user_email, user_id, credits_balance``. Returns the new users and credits
    and, per update, ``request_id, kind, user_id, status``: 'applied',
    'superseded' by a later update of the same balance, or 'unknown user'.
    """
    promoted = updates.where("kind = 'promote'").join(
        users.select(F.col("email").alias("user_email"), F.col("id").alias("found")), "user_email", "left")
    new_users = users.join(promoted.select(F.col("found").alias("id")).distinct().withColumn("promoted", F.lit(True)), "id", "left") \
        .withColumn("is_admin", F.col("is_admin") | F.coalesce("promoted", F.lit(False))).select(*users.columns)
    balances = updates.where("kind = 'set_balance'").join(users.select(F.col("id").alias("found")), F.col("user_id") == F.col("found"), "left")
    last = balances.where("found IS NOT NULL").groupBy("user_id").agg(
        F.max(F.struct("ts", "request_id", "credits_balance")).alias("last"))
    new_credits = credits.join(last, "user_id", "full").select(
        "user_id", F.when(F.col("last").isNotNull(), F.col("last.credits_balance")).otherwise(F.col("credits_balance")).alias("credits_balance"),
        F.coalesce("last.ts", "updated_at").alias("updated_at"))
    judged = balances.join(last, "user_id", "left").select(
        "request_id", "kind", "user_id", F.when(F.col("found").isNull(), "unknown user").when(
            F.col("request_id") == F.col("last.request_id"), "applied").otherwise("superseded").alias("status"))
    outcomes = promoted.groupBy("request_id", "kind").agg(F.min("found").alias("user_id")).withColumn(
        "status", F.when(F.col("user_id").isNull(), "unknown user").otherwise("applied")).unionByName(judged)
    return new_users, new_credits, outcomes


# Reference SQL (DuckDB dialect) for the account jobs; tests compare with it.
PRICE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests),
p AS (
  SELECT request_id, endpoint,
         CASE WHEN endpoint = '/query'
              THEN COALESCE(page_limit, 100) >= 1 AND COALESCE(page_offset, 0) >= 0 ELSE TRUE END AS valid,
         CASE WHEN endpoint = '/query' THEN LEAST(COALESCE(page_limit, 100), 1000) ELSE 1 END AS lim,
         CASE WHEN endpoint = '/query' THEN COALESCE(page_offset, 0) ELSE 0 END AS off
  FROM r)
SELECT request_id, endpoint, valid,
       CASE WHEN valid THEN CAST(lim AS INTEGER) END AS limit_used,
       CASE WHEN valid THEN CAST(off AS INTEGER) END AS offset_used,
       CASE WHEN NOT valid THEN NULL WHEN endpoint = '/query'
            THEN CAST(GREATEST(1, (lim + 99) // 100) AS BIGINT) ELSE 1 END AS credits
FROM p
"""

RESOLVE_API_KEYS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, api_key FROM requests),
owners AS (
  SELECT api_key AS key_hash, arg_min(user_id, id) AS user_id, MIN(id) AS key_id
  FROM api_keys WHERE user_id IN (SELECT id FROM users) GROUP BY api_key),
h AS (SELECT request_id, CASE WHEN api_key IS NULL OR api_key = '' THEN NULL ELSE sha256(api_key) END AS key_hash
      FROM r)
SELECT h.request_id,
       CASE WHEN h.key_hash IS NULL THEN 'missing' WHEN o.user_id IS NOT NULL THEN 'ok' ELSE 'invalid' END
         AS key_status,
       o.user_id, o.key_id
FROM h LEFT JOIN owners o ON o.key_hash = h.key_hash
"""

BALANCE_LOOKUP_SQL = """
SELECT u.id AS user_id, COALESCE(c.credits_balance, 0) AS balance
FROM users u LEFT JOIN credits c ON c.user_id = u.id
"""

BALANCE_REPORT_SQL = """
SELECT u.id, u.email, c.credits_balance FROM users u LEFT JOIN credits c ON c.user_id = u.id
"""

RECENT_USAGE_REPORT_SQL = """
SELECT l.id, u.email, l.endpoint, l.credits_used, l.created_at
FROM usage_logs l JOIN users u ON u.id = l.user_id
ORDER BY l.created_at DESC, l.id DESC LIMIT 50
"""

REGISTER_SIGNUPS_SQL = """
WITH s AS (
  SELECT s.*, (s.name IS NOT NULL AND s.email IS NOT NULL) AS ok,
         s.email IN (SELECT email FROM users WHERE email IS NOT NULL) AS taken
  FROM signups s),
firsts AS (
  SELECT arg_min(request_id, (ts, request_id)) AS request_id FROM s WHERE ok AND NOT taken GROUP BY email),
st AS (
  SELECT s.*, CASE WHEN NOT ok THEN 'invalid' WHEN request_id IN (SELECT request_id FROM firsts)
                   THEN 'accepted' ELSE 'duplicate' END AS status FROM s),
ids AS (
  SELECT request_id, (SELECT COALESCE(MAX(id), 0) FROM users)
           + ROW_NUMBER() OVER (ORDER BY ts, request_id) AS user_id
  FROM st WHERE status = 'accepted')
SELECT st.request_id, st.status, ids.user_id, st.email,
       CASE WHEN st.status = 'accepted' THEN st.key_hash END AS api_key,
       CASE WHEN st.status = 'accepted' THEN 100 END AS credits_balance
FROM st LEFT JOIN ids USING (request_id)
"""

APPLY_TOPUPS_SQL = """
WITH owner AS (SELECT email, MIN(id) AS user_id FROM users GROUP BY email),
applied AS (
  SELECT o.user_id, SUM(t.amount) AS added, MAX(t.ts) AS last_ts
  FROM topups t JOIN owner o ON o.email = t.user_email GROUP BY o.user_id)
SELECT COALESCE(c.user_id, a.user_id) AS user_id,
       CASE WHEN a.added IS NULL THEN c.credits_balance ELSE COALESCE(c.credits_balance, 0) + a.added END
         AS credits_balance,
       COALESCE(a.last_ts, c.updated_at) AS updated_at
FROM credits c FULL OUTER JOIN applied a ON a.user_id = c.user_id
"""

CONSTRAINT_AUDIT_SQL = """
WITH ids AS (SELECT DISTINCT id FROM users)
SELECT 'users' AS table_name, 'id' AS column_name, 'duplicate' AS rule, CAST(id AS VARCHAR) AS value,
       COUNT(*) AS rows FROM users WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'api_keys', 'id', 'duplicate', CAST(id AS VARCHAR), COUNT(*) FROM api_keys
  WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'usage_logs', 'id', 'duplicate', CAST(id AS VARCHAR), COUNT(*) FROM usage_logs
  WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'credits', 'user_id', 'duplicate', CAST(user_id AS VARCHAR), COUNT(*) FROM credits
  WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL SELECT 'users', 'email', 'duplicate', email, COUNT(*) FROM users
  WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
UNION ALL SELECT 'api_keys', 'api_key', 'duplicate', api_key, COUNT(*) FROM api_keys
  WHERE api_key IS NOT NULL GROUP BY api_key HAVING COUNT(*) > 1
UNION ALL SELECT 'users', 'name', 'null', CAST(id AS VARCHAR), 1 FROM users WHERE name IS NULL
UNION ALL SELECT 'users', 'email', 'null', CAST(id AS VARCHAR), 1 FROM users WHERE email IS NULL
UNION ALL SELECT 'users', 'is_admin', 'null', CAST(id AS VARCHAR), 1 FROM users WHERE is_admin IS NULL
UNION ALL SELECT 'api_keys', 'api_key', 'null', CAST(id AS VARCHAR), 1 FROM api_keys WHERE api_key IS NULL
UNION ALL SELECT 'users', 'name', 'length', CAST(id AS VARCHAR), 1 FROM users WHERE length(name) > 255
UNION ALL SELECT 'users', 'email', 'length', CAST(id AS VARCHAR), 1 FROM users WHERE length(email) > 255
UNION ALL SELECT 'api_keys', 'api_key', 'length', CAST(id AS VARCHAR), 1 FROM api_keys WHERE length(api_key) <> 64
UNION ALL SELECT 'api_keys', 'user_id', 'orphan', CAST(user_id AS VARCHAR), COUNT(*) FROM api_keys
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM ids WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL SELECT 'credits', 'user_id', 'orphan', CAST(user_id AS VARCHAR), COUNT(*) FROM credits
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM ids WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL SELECT 'usage_logs', 'user_id', 'orphan', CAST(user_id AS VARCHAR), COUNT(*) FROM usage_logs
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM ids WHERE id IS NOT NULL) GROUP BY user_id
"""

CASCADE_DELETE_USERS_SQL = """
WITH d AS (SELECT id FROM users WHERE created_at < TIMESTAMPTZ '2024-02-01 00:00:00+00')
SELECT 'users' AS table_name, COUNT(*) AS rows_before, COUNT(*) FILTER (WHERE id IN (SELECT id FROM d))
       AS rows_removed, COUNT(*) FILTER (WHERE id IS NULL OR id NOT IN (SELECT id FROM d)) AS rows_after FROM users
UNION ALL SELECT 'api_keys', COUNT(*), COUNT(*) FILTER (WHERE user_id IN (SELECT id FROM d)),
       COUNT(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM d)) FROM api_keys
UNION ALL SELECT 'credits', COUNT(*), COUNT(*) FILTER (WHERE user_id IN (SELECT id FROM d)),
       COUNT(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM d)) FROM credits
UNION ALL SELECT 'usage_logs', COUNT(*), COUNT(*) FILTER (WHERE user_id IN (SELECT id FROM d)),
       COUNT(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM d)) FROM usage_logs
"""
