"""Profiles, disclosed records, estimated counts and the landing stream against plain Python."""

import re
import uuid
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest

from recordmill import jobs
from recordmill.functions.names import CORE_COLUMNS
from recordmill.operators.people import person_profiles
from recordmill.streaming.landing_stream import consolidate_arrivals

ROW = "canonical_key string, name string, first_name string, last_name string, email string, phone string, dob string, ingest_timestamp timestamp"


def like(value, term):
    if not term:
        return True
    pattern = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in term)
    return re.search(pattern, value, re.S) is not None


def test_profiles_take_the_newest_value(spark):
    t = [datetime(2026, 1, d) for d in (1, 2, 3)]
    old = [("k2", "ann", "", "", "a@x", "1", "", t[2]), ("k2", "ann b", "", "", "", "1", "x", t[0]), ("k3", "", "", "", "b@x", "1", "", t[1]),
           ("k9", "zoe", "", "", "", "", "", t[0]), ("k9", "zoe", "", "", "", "", "", t[0])]
    new = [("k1", "", "", "", "b@x", "2", "", t[0]), ("k4", "ab", "", "", "b@x", "", "", t[0]), ("k5", "aa", "", "", "b@x", "", "", t[0])]
    got = {r["person_key"]: r for r in person_profiles(spark.createDataFrame(old, ROW), spark.createDataFrame(new, ROW)).collect()}
    assert tuple(got["k1"]) == ("k1", 5, 6, "aa", "", "", "b@x", "2", "x", ["b@x", "a@x"], ["2", "1"])
    assert tuple(got["k9"]) == ("k9", 1, 2, "zoe", "", "", "", "", "", [], []) and len(got) == 2


def test_registered_profiles(spark, data_root):
    folder = f"{data_root}/sf0.001"
    loaded = jobs.load_master_append(spark, folder)
    got = jobs.merge_person_profiles(spark, folder).toPandas()
    assert got["rows"].sum() == loaded.count() and got["keys"].sum() == loaded.select("canonical_key").distinct().count()
    assert (got["email"] == [e[0] if len(e) else "" for e in got["emails"]]).all()


def test_landing_stream_does_not_depend_on_the_split(spark, data_root, tmp_path):
    for name in ("landing_lines", "master_records"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_root}/sf0.001/{name}.parquet")
    files = pq.read_table(f"{data_root}/sf0.001/landing_files.parquet").sort_by([("modified_at", "ascending"), ("path", "ascending")])
    folder, run = tmp_path / "landing_files.parquet", uuid.uuid4().hex
    folder.mkdir()
    half = len(files) // 2
    for i, part in enumerate([files.slice(0, half), files.slice(half - 1)]):  # one file is listed twice
        pq.write_table(part, folder / f"part-{i}.parquet")
        got = consolidate_arrivals(spark, str(tmp_path), f"split-{run}").select("canonical_key", *CORE_COLUMNS, "ingest_timestamp", "file_id").collect()
    source = f"{data_root}/sf0.001"
    rows = jobs.union_sources_by_name(spark, source).toPandas().merge(files.to_pandas()[["file_id", "modified_at", "path"]], on="file_id")
    known = set(pd.read_parquet(f"{source}/master_records.parquet")["canonical_key"])
    rows = rows[~rows["canonical_key"].isin(known)].sort_values(["modified_at", "path", "record_no"]).drop_duplicates("canonical_key")
    want = {(r.canonical_key, r.name_, r.email, r.phone, r.file_id) for r in rows.rename(columns={"name": "name_"}).itertuples()}
    assert {(r["canonical_key"], r["name"], r["email"], r["phone"], r["file_id"]) for r in got} == want and len(got) == len(want) > 20
