"""Landing files that are ordinary but rarely seen: reserved names, dump clauses, XML entities, bare headers."""

import shutil
from datetime import datetime

import pandas as pd

from recordmill.operators import master
from recordmill.plans import landing_jobs
from recordmill.plans.consolidate import LandingScan, consolidate, union_by_name
from recordmill.streaming.usage_windows import run_usage_windows, window_counts
from tests.conftest import landing_tables

AS_OF = datetime(2026, 9, 2)


def test_source_fields_with_reserved_names_stay(spark):
    files, lines = landing_tables(spark, {1: ("a.csv", [b"name,ingest_timestamp,canonical_key,canonical_key_2,file_id", b"Ann,then,k,k2,7"])})
    scan = LandingScan(files, lines)
    row = master.cast_for_storage(consolidate(scan, AS_OF), AS_OF).first()
    assert (row["ingest_timestamp_2"], row["canonical_key_3"], row["canonical_key_2"], row["file_id"]) == ("then", "k", "k2", "7")
    assert row["ingest_timestamp"] == AS_OF and len(row["canonical_key"]) == 64
    row = union_by_name(scan).first()
    assert (row["file_id"], row["file_id_2"], row["ingest_timestamp"]) == (1, "7", "then")


def test_only_the_value_list_of_an_insert_gives_records(spark):
    files, lines = landing_tables(spark, {1: ("a.sql", [
        b"INSERT INTO t (name) VALUES ('ann'),('bob') ON DUPLICATE KEY UPDATE name=VALUES(name);",
        b"INSERT INTO t (name) VALUES ('cy') ON CONFLICT (name) DO NOTHING;",
        b"INSERT INTO t (name) SELECT (name) FROM u;", b"INSERT INTO t (name) VALUES ('dee');"])})
    got = landing_jobs.sql_records(LandingScan(files, lines)).collect()
    assert sorted((r["record_no"], r["value"]) for r in got) == [(1, "ann"), (2, "bob"), (3, "cy"), (4, "dee")]
    assert {r["name"] for r in consolidate(LandingScan(files, lines), AS_OF).collect()} == {"ann", "bob", "cy", "dee"}


def test_xml_file_with_its_own_entities(spark):
    files, lines = landing_tables(spark, {1: ("a.xml", [
        b'<!DOCTYPE list [', b'<!ENTITY co "Acme &amp; Sons">', b']>', b"<list><c><name>Ann</name><company>&co;</company></c></list>"]),
        2: ("b.xml", [b"<list><c><name>&co;</name></c></list>"])})
    scan = LandingScan(files, lines)
    assert {r["file_id"]: r["status"] for r in scan.triage.collect()} == {1: "ok", 2: "rejected"}
    assert [(r["name"], r["company"]) for r in consolidate(scan, AS_OF).collect()] == [("ann", "Acme & Sons")]


def test_header_without_records_has_aliases(spark):
    files, lines = landing_tables(spark, {1: ("a.csv", [b"fname,E-Mail"])})
    got = {(r["field"], r["resolved"]) for r in landing_jobs.column_aliases(LandingScan(files, lines)).collect()}
    assert got == {("fname", "first_name"), ("e_mail", "email")}


def test_replaced_request_file_counts_anew(spark, data_root, tmp_path):
    requests = pd.read_parquet(f"{data_root}/sf0.001/requests.parquet")
    path = tmp_path / "requests.parquet"
    for rows in (requests[:200], requests, requests[50:300]):
        rows.to_parquet(tmp_path / "new.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
        shutil.move(tmp_path / "new.parquet", path)
        want = {tuple(r) for r in window_counts(spark.read.parquet(str(path))).where("requests > 0").collect()}
        assert {tuple(r) for r in run_usage_windows(spark, str(tmp_path)).collect()} == want
