"""Misspelt people, file contributions and erasure against plain Python."""

import json
import random
import re
import unicodedata
from collections import defaultdict

import pandas as pd
import pytest

from recordmill import jobs
from recordmill.operators import erasure
from recordmill.operators.alike_names import misspelt_people

ROW = "canonical_key string, name string, first_name string, last_name string, email string, phone string, dob string"


def one_slip(a, b):
    """Whether one added, dropped or replaced letter, or one swap of neighbours, makes the names equal at most."""
    if a == b:
        return True
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1:] == b[i + 1:] or a[i:] == b[i + 1:] or a[i + 1:] == b[i:] or (
        a[i:i + 2] == b[i:i + 2][::-1] and a[i + 2:] == b[i + 2:])


def clusters(rows, linked):
    root = {r[0]: r[0] for r in rows}
    for i, a in enumerate(rows):
        for b in rows[:i]:
            x, y = root[a[0]], root[b[0]]
            if x != y and linked(a, b):
                root = {k: min(x, y) if v in (x, y) else v for k, v in root.items()}
    return root


def test_misspelt_people_match_all_pairs(spark):
    def parts(r):
        name = (r[1] or " ".join(x or "" for x in r[2:4])).lower()
        dob = re.findall("[0-9]+", r[6] or "")
        phone = re.sub("[^0-9]", "", r[5] or "")
        return ("".join(c for c in name if unicodedata.category(c)[0] == "L"), sorted(map(int, dob)) if len(dob) == 3 else None,
                phone if len(phone) >= 7 else None)

    def linked(a, b):
        if a[4] and a[4] == b[4] or a[5] and a[5] == b[5]:
            return True
        (m, d, p), (n, e, q) = parts(a), parts(b)
        return bool(m and n) and one_slip(m, n) and (d is not None and d == e or p is not None and p == q)

    # The names, phones and dates are made up for the test.
    rng = random.Random(4)
    rows = [("k0", None, None, None, None, None, None), ("k1", "", "", "", "", "", ""), ("k2", "Ann", "", "", "", "12", "1-2")]
    for i in range(150):
        name = list(rng.choice(["Zoé Li", "anna", "Ab", "q", "Otto O'Hara"]))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name[at:at + rng.randrange(3)] = rng.choice(["", "x", "n", "ab", "ba"])
        name = "".join(name)
        dob = rng.choice(["05-11-1990", "1990/11/05", "1990/5/11", "1991-11-05", "5 11", "", "notadate"])
        phone = rng.choice(["", "", "555-12%02d" % rng.randrange(20), "(55)512%02d" % rng.randrange(20), "1234"[:rng.randrange(3)]])
        split = rng.random() < 0.2
        rows.append((f"n{i}" if i % 9 else "n1", "" if split else name, name if split else "", "", "", phone, dob))
    got = misspelt_people(spark.createDataFrame(rows, ROW)).toPandas()
    want = clusters(rows, linked)
    assert dict(zip(got["canonical_key"], got["person_key"])) == want and 5 < len(set(want.values())) < len(want) - 20
    assert (got["keys"] == got["person_key"].map(pd.Series(want).value_counts())).all()


def test_file_contributions(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = jobs.source_contribution_report(spark, folder).toPandas().set_index("file_id")
    _, _, rows = jobs._old_and_new(spark, folder, jobs.DEFAULT_AS_OF)
    person = {r[0]: r[1] for r in jobs.people.person_keys(rows).collect()}
    known = {person[k] for k in pd.read_parquet(f"{folder}/master_records.parquet")["canonical_key"]}
    files = pd.read_parquet(f"{folder}/landing_files.parquet").sort_values(["modified_at", "path", "file_id"])
    held = defaultdict(set)
    for file, key in jobs.union_sources_by_name(spark, folder).select("file_id", "canonical_key").collect():
        held[file].add(person[key])
    seen, want = set(), {}
    for file in files["file_id"]:
        if file in held:
            people, others = held[file], set().union(*[p for f, p in held.items() if f != file])
            want[file] = (len(people), len(people & known), len((people & seen) - known), len(people - seen - known),
                          len(people - others - known))
            seen |= people
    assert {f: tuple(r) for f, r in got[["people", "known", "repeated", "new", "only_here"]].iterrows()} == want
    assert got["new"].sum() == len(set(person.values()) - known) > 0


def test_erased_people_stay_away(spark, data_root):
    folder = f"{data_root}/sf0.001"
    master, logs = (pd.read_parquet(f"{folder}/{n}.parquet") for n in ("master_records", "usage_logs"))
    looked_up = set(logs["query_params"].dropna().map(lambda q: json.loads(q).get("key"))) & set(master["canonical_key"])
    asked = master[master["canonical_key"].isin(looked_up) & (master["email"] != "")]["email"].head(5)
    emails = spark.createDataFrame([(e,) for e in asked], "email string")
    report = jobs.erase_people(spark, folder, emails=emails)
    erased = report.toPandas()
    keys = set(erased["canonical_key"])
    profiles = jobs.merge_person_profiles(spark, folder).toPandas()
    people = profiles[profiles["emails"].map(lambda e: not set(asked).isdisjoint(e))]
    assert set(erased["person_key"]) == set(people["person_key"]) and len(keys) == people["keys"].sum()
    assert erased["master_rows"].sum() == master["canonical_key"].isin(keys).sum() > 0 < erased["log_rows"].sum()
    published = jobs._publication(spark, folder, "erasure", "master_records")
    left = published.latest("master_records").toPandas()
    assert len(left) == len(master) - erased["master_rows"].sum() and not left["canonical_key"].isin(keys).any()
    params = published.latest("usage_logs").toPandas().set_index("id")["query_params"]
    for i, before in logs.set_index("id")["query_params"].items():
        old = json.loads(before) if before else {}
        if old.get("key") in keys:
            assert json.loads(params[i]) == old | {"key": ""}
        else:
            assert params[i] == before
    loaded = jobs.load_master_append(spark, folder, erased=report)
    assert loaded.where(loaded["canonical_key"].isin([k for k, n in zip(erased["canonical_key"], erased["master_rows"]) if not n])).count() == 0


@pytest.mark.parametrize("params", ['{"key": "k1"}', '{"limit":5,"key" : "k1"}'])
def test_odd_log_rows(spark, params):
    logs = spark.createDataFrame([(1, params), (2, None), (3, '{"name":"k1"}'), (4, "no json"), (4, '{"key":"K1"}')], "id long, query_params string")
    cleaned, counts = erasure.erase_from_log(logs, spark.createDataFrame([("k1", "k0")], "canonical_key string, person_key string"))
    assert [tuple(r) for r in counts.collect()] == [("k1", 1)]
    assert sorted(map(str, cleaned.collect())) == sorted(map(str, logs.replace(params, params.replace("k1", "")).collect()))


def test_profiles_are_joined_by_numbers(spark, capsys):
    # The people are made up for the test. The null key and the null time come from no load.
    rows = spark.createDataFrame([
        ("k1", "Ann", "", "", "a@x.example", "", "", 5), ("k2", "Anna", "", "", "a@x.example", "1", "", None), ("k2", "", "", "", "", "2", "", 7),
        ("k3", "Bo", None, "", "", "", "", 1), (None, "Cy", "", "", "a@x.example", "", "", 1)], f"{ROW}, at long")
    rows = rows.selectExpr("* except (at)", "timestamp_seconds(at) AS ingest_timestamp")
    profiles = jobs.people.person_profiles(rows, rows.where("name = 'Ann'"))
    profiles.explain()
    plan = capsys.readouterr().out
    assert "Exchange" in plan and "hashpartitioning(canonical_key" not in plan
    assert sorted(map(tuple, profiles.collect())) == [
        ("k1", 2, 4, "Ann", "", "", "a@x.example", "1", "", ["a@x.example"], ["1", "2"]), ("k3", 1, 1, "Bo", "", "", "", "", "", [], [])]


def test_csv_records_stay_whole(spark, data_root):
    """Their values need no grouping, as each line is one record."""
    scan = jobs.landing_scan(spark, f"{data_root}/sf0.001")
    csv = scan.files.where("format = 'csv'").select("file_id")
    assert scan.wide.join(csv, "file_id").count() == scan.csv_records.select("file_id", "record_no").distinct().count() > 0
    assert scan.other_records.join(csv, "file_id").isEmpty()


def stored(monkeypatch):
    """What the people's operators write between their steps."""
    found, write = [], jobs.people.materialize
    monkeypatch.setattr(jobs.people, "materialize", lambda df: found.append(write(df)) or found[-1])
    return found


def test_contributions_tell_people_apart_by_number(spark, data_root, monkeypatch):
    found = stored(monkeypatch)
    assert jobs.source_contribution_report(spark, f"{data_root}/sf0.001").count() > 0
    assert found and "string" not in {t for df in found for _, t in df.dtypes}


def test_erasure_lists_only_keys_of_those_who_ask(spark, data_root, monkeypatch):
    found = stored(monkeypatch)
    assert jobs.erase_people(spark, f"{data_root}/sf0.001", emails=spark.createDataFrame([("nobody@x.example",)], "email string")).count() == 0
    assert found and sum(df.count() for df in found if "canonical_key" in df.columns) == 0
