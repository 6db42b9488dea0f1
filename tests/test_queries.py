"""Jobs over the given tables, compared with their reference SQL (DuckDB)
or with brute-force Python, at the smallest scales and on the odd copy."""

import os
import re

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from recordmill import jobs
from recordmill.operators import accounts, master, reports

ORACLES = {
    "daily_usage_by_user": reports.DAILY_USAGE_BY_USER_SQL,
    "top_spenders_by_day": reports.TOP_SPENDERS_BY_DAY_SQL,
    "credits_vs_rows_returned": reports.CREDITS_VS_ROWS_RETURNED_SQL,
    "late_request_report": reports.LATE_REQUEST_REPORT_SQL,
    "search_term_popularity": reports.SEARCH_TERM_POPULARITY_SQL,
    "price_requests": accounts.PRICE_REQUESTS_SQL,
    "resolve_api_keys": accounts.RESOLVE_API_KEYS_SQL,
    "balance_lookup": accounts.BALANCE_LOOKUP_SQL,
    "balance_report": accounts.BALANCE_REPORT_SQL,
    "recent_usage_report": accounts.RECENT_USAGE_REPORT_SQL,
    "register_signups": accounts.REGISTER_SIGNUPS_SQL,
    "apply_topups": accounts.APPLY_TOPUPS_SQL,
    "constraint_audit": accounts.CONSTRAINT_AUDIT_SQL,
    "cascade_delete_users": accounts.CASCADE_DELETE_USERS_SQL,
    "master_duplicate_keys": master.MASTER_DUPLICATE_KEYS_SQL,
    "email_domain_profile": master.EMAIL_DOMAIN_PROFILE_SQL,
    "read_master_evolved": master.READ_MASTER_EVOLVED_SQL,
    "compact_master_latest": master.COMPACT_MASTER_LATEST_SQL,
}


def _norm(df):
    def cell(v):
        if v is None or (not isinstance(v, (list, tuple, dict)) and pd.isna(v)):
            return None
        if isinstance(v, float):
            return str(int(v)) if v.is_integer() else str(round(v, 6))
        if isinstance(v, pd.Timestamp):
            v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return str(v).removesuffix(" 00:00:00")
    rows = [tuple(cell(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            c.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return c


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, folder, con, name):
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = con.execute(ORACLES[name]).df()
    assert list(want.columns) == [c for c in got.columns if c in want.columns]
    assert _norm(got[list(want.columns)]) == _norm(want)


def _like(value, term):
    if value is None:
        return False
    rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in term)
    return re.search(rx, value, re.S) is not None


def test_ignore_case_counts_brute_force(spark, folder):
    reqs = pd.read_parquet(f"{folder}/requests.parquet")
    m = pd.read_parquet(f"{folder}/master_records.parquet")
    got = {(r["name_like"], r["email_like"]): r["total_records"]
           for r in jobs.ignore_case_search_counts(spark, folder).collect()}
    q = reqs[reqs.endpoint == "/query"][["name_like", "email_like"]].drop_duplicates()
    for nl, el in list(q.itertuples(index=False))[:60]:
        nl = None if pd.isna(nl) else nl
        el = None if pd.isna(el) else el
        want = sum(1 for n, e in zip(m["name"], m["email"])
                   if (not nl or _like(None if n is None else n.lower(), nl.lower()))
                   and (not el or _like(None if e is None else e.lower(), el.lower())))
        assert got[(nl, el)] == want, (nl, el)


def test_metered_batch_reconciles(spark, folder):
    rec = jobs.reconcile_balances(spark, folder)
    assert rec.where(F.col("difference") != 0).count() == 0
    out = jobs.metered_request_batch(spark, folder)
    assert out.count() == out.select("request_id").distinct().count()
    statuses = {r[0] for r in out.select("status").distinct().collect()}
    assert statuses <= {"accepted", "rejected", "invalid", "unauthorized", "error"}


def test_components_are_closed(spark, folder):
    comp = {r["canonical_key"]: r["cluster_key"] for r in jobs.link_records_by_shared_contact(spark, folder).collect()}
    m = pd.read_parquet(f"{folder}/master_records.parquet")
    for col in ("email", "phone"):
        for _, keys in m[m[col].fillna("") != ""].groupby(col)["canonical_key"]:
            assert len({comp[k] for k in keys}) == 1
    assert all(comp[c] <= k for k, c in comp.items())


def test_latency_percentiles_within_rank_error(spark, folder):
    u = pd.read_parquet(f"{folder}/usage_logs.parquet")
    u = u[u.response_time_ms.notna()]
    u["day"] = pd.to_datetime(u.created_at, utc=True).dt.date
    got = {(r["endpoint"], r["day"]): r for r in jobs.usage_latency_percentiles(spark, folder).collect()}
    for (ep, day), g in u.groupby(["endpoint", "day"]):
        vals = sorted(g.response_time_ms)
        r = got[(ep, day)]
        assert r["n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(1 for v in vals if v < r[col])
            hi = sum(1 for v in vals if v <= r[col])
            assert lo - 0.01 * len(vals) - 1 <= q * len(vals) <= hi + 0.01 * len(vals) + 1


def test_stream_windows_equal_batch(spark, folder):
    from recordmill.streaming.usage_windows import run_usage_windows, window_counts
    got = {tuple(r) for r in run_usage_windows(spark, folder).collect()}
    want = {tuple(r) for r in window_counts(spark.read.parquet(f"{folder}/requests.parquet"))
            .where("requests > 0").collect()}
    assert got == want
