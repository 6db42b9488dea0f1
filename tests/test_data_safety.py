"""No input is lost: evolving tables, new files, late files, long chains and odd records."""

import json
from datetime import datetime

import pandas as pd

from recordmill import jobs
from recordmill.functions import jsonrec
from recordmill.functions.names import dedupe_names
from recordmill.operators import master
from recordmill.operators.alike_names import misspelt_people
from recordmill.plans.consolidate import LandingScan, consolidate
from recordmill.streaming.usage_windows import run_usage_windows, window_counts
from tests.conftest import landing_tables


def test_master_files_with_different_columns(spark, tmp_path):
    path = f"{tmp_path}/master_records.parquet"
    core = "'k1' canonical_key, 'a' name, '' first_name, '' last_name, '' email, '' phone, '' dob, now() ingest_timestamp"
    spark.sql(f"SELECT {core}, 'x' city").write.parquet(path)
    spark.sql(f"SELECT {core}, 'y' notes").write.mode("append").parquet(path)
    rows = jobs.read_master_evolved(spark, str(tmp_path)).collect()
    assert sorted((r["city"], r["notes"]) for r in rows) == [("", "y"), ("x", "")]


def test_landing_files_added_between_calls(spark, tmp_path):
    for n in (1, 2):
        files, lines = landing_tables(spark, {i: (f"f{i}.csv", [b"name", b"a"]) for i in range(1, n + 1)})
        files.write.mode("overwrite").parquet(f"{tmp_path}/landing_files.parquet")
        lines.write.mode("overwrite").parquet(f"{tmp_path}/landing_lines.parquet")
        assert jobs.discover_landing_files(spark, str(tmp_path)).count() == n


def test_long_chain_is_one_component(spark):
    # Record i shares its email with the next record and its phone with the one before.
    rows = [(f"k{i:03}", f"e{i // 2}", f"p{(i + 1) // 2}") for i in range(150)] + [("z", "", None)]
    got = master.link_components(spark.createDataFrame(rows, "canonical_key string, email string, phone string")).collect()
    assert {(r["cluster_key"], r["cluster_size"]) for r in got} == {("k000", 150), ("z", 1)}
    assert len(got) == 151


def test_links_are_followed_by_number(spark, monkeypatch):
    # Long text keys would be moved again in every round.
    types, found = [], master.connected_components
    monkeypatch.setattr(master, "connected_components", lambda links: types.extend(t for _, t in links.dtypes) or found(links))
    rows = [("k1", "ann", "", "", "e", "", ""), ("k2", "bob", "", "", "e", "", ""), (None, "", "", "", "e", "", "")]
    rows = spark.createDataFrame(rows, "canonical_key string, name string, first_name string, last_name string, email string, phone string, dob string")
    assert {tuple(r) for r in master.link_components(rows).collect()} == {("k1", "k1", 2), ("k2", "k1", 2)}
    assert {tuple(r) for r in misspelt_people(rows).collect()} == {("k1", "k1", 2), ("k2", "k1", 2)}
    assert types == ["bigint"] * 4


def test_stream_does_not_depend_on_file_order(spark, data_root, tmp_path):
    requests = pd.read_parquet(f"{data_root}/sf0.001/requests.parquet").sort_values("ts", ascending=False)
    folder = tmp_path / "requests.parquet"
    folder.mkdir()
    size = len(requests) // 4
    for i in range(5):
        requests[i * size:(i + 1) * size if i < 4 else None].to_parquet(
            folder / f"part-{i}.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
    want = {tuple(r) for r in window_counts(spark.read.parquet(str(folder))).where("requests > 0").collect()}
    assert {tuple(r) for r in run_usage_windows(spark, str(tmp_path), 1).collect()} == want
    # A second run has no new files and gives the same rows.
    assert {tuple(r) for r in run_usage_windows(spark, str(tmp_path), 1).collect()} == want


def test_clashing_and_cut_names():
    assert jsonrec.flatten(jsonrec.loads('{"a":{"b":1},"a_b":2}')) == {"a_b": "2"}
    assert jsonrec.flatten(jsonrec.loads('{"a_b":2,"a":{"b":1}}')) == {"a_b": "1"}
    # Half of a character pair, as a cut emoji leaves it.
    assert jsonrec.parse_record('{"name":"A \\ud83d"}')[1] == [{"field": "name", "value": "A �"}]
    assert jsonrec.parse_record(json.dumps({"name": "\U0001f600"}))[1][0]["value"] == "\U0001f600"


def test_odd_records_do_not_stop_consolidation(spark):
    names = spark.sql("SELECT array('a', 'a', 'a_2', 'a') n").select(dedupe_names("n")).first()[0]
    assert names == ["a", "a_3", "a_2", "a_4"]
    files, lines = landing_tables(spark, {
        1: ("a.csv", [b"name,name,name_2,email", b"Ann,x,y,ann@x.example"]),
        2: ("b.xml", [b"<r><c><Name>Bo</Name><name>Bob</name></c><c><Name>Cy</Name></c></r>"]),
        3: ("c.jsonl", [b'{"name":"D \\ud83d"}', b'{"name":"Eve"}'])})
    rows = consolidate(LandingScan(files, lines), datetime(2026, 9, 2)).collect()
    assert {r["name"] for r in rows} >= {"ann", "cy", "eve"}
    assert len(rows) == 5


def test_numbers_keep_their_text_in_storage(spark):
    df = spark.sql("SELECT 1.5D a, 2.0D b, double('NaN') c, 1e300D d, CAST(NULL AS string) e")
    row = master.cast_for_storage(df, datetime(2026, 9, 1)).first()
    assert row[:5] == ("1.5", "2", "", "1.0E300", "")
