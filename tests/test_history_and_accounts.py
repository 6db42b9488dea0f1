"""Change history, birth dates and administrative updates, with results worked out by hand."""

from datetime import date, datetime

from recordmill.operators import accounts
from recordmill.operators.birth_dates import parse_birth_dates
from recordmill.operators.history import change_history


def day(n):
    return datetime(2026, 6, n)


def test_change_history(spark):
    rows = [("a", "x", None, day(1)), ("a", "x", "", day(2)), ("a", "x", "c", day(3)), ("a", "x", "c", day(3)),
            ("a", "x", "", day(4)), ("b", "2", "d", day(1)), ("b", "1", "e", day(1)), ("b", "1", "e", day(5))]
    master = spark.createDataFrame(rows, "canonical_key string, name string, city string, ingest_timestamp timestamp")
    got = sorted(tuple(r) for r in change_history(master).collect())
    assert got == [("a", day(1), day(3), []), ("a", day(3), day(4), ["city"]), ("a", day(4), None, ["city"]),
                   ("b", day(1), None, [])]


def test_birth_dates(spark):
    values = {1: ["25-03-1990", "03-04-1990", "05-05-1991", " 1990/02/03 ", "1990-02-30", "", "notadate", None],
              2: ["03-04-1990"], 3: ["25-03-1990", "03-25-1990", "03-04-1990"], 4: ["12-31-1980", "01-02-1980"]}
    rows = [(f, i, "dob" if v is not None else "name", v or "") for f, vs in values.items() for i, v in enumerate(vs)]
    records = spark.createDataFrame([*rows, (5, 1, "name", "x")], "file_id long, record_no int, field string, value string")
    got = {(r["file_id"], r["record_no"]): (r["birth_date"], r["status"]) for r in parse_birth_dates(records).collect()}
    ok = lambda *d: (date(*d), "ok")
    assert got == {
        (1, 0): ok(1990, 3, 25), (1, 1): ok(1990, 4, 3), (1, 2): ok(1991, 5, 5), (1, 3): ok(1990, 2, 3),
        (1, 4): (None, "invalid"), (1, 5): (None, "empty"), (1, 6): (None, "invalid"), (1, 7): (None, "empty"),
        (2, 0): (None, "ambiguous"), (3, 0): ok(1990, 3, 25), (3, 1): ok(1990, 3, 25), (3, 2): (None, "ambiguous"),
        (4, 0): ok(1980, 12, 31), (4, 1): ok(1980, 1, 2)}


def test_account_updates(spark):
    users = spark.createDataFrame([(1, "a", "a@x.example", False), (2, "b", "b@x.example", False)],
                                  "id long, name string, email string, is_admin boolean")
    credits = spark.createDataFrame([(1, 5, day(1))], "user_id long, credits_balance long, updated_at timestamp")
    updates = spark.createDataFrame(
        [(10, day(2), "promote", "b@x.example", None, None), (11, day(2), "promote", "B@x.example", None, None),
         (12, day(2), "set_balance", None, 1, 7), (13, day(3), "set_balance", None, 1, 9),
         (14, day(3), "set_balance", None, 2, 4), (15, day(3), "set_balance", None, 99, 4)],
        "request_id long, ts timestamp, kind string, user_email string, user_id long, credits_balance long")
    new_users, new_credits, outcomes = accounts.apply_account_updates(users, credits, updates)
    assert {r["id"]: r["is_admin"] for r in new_users.collect()} == {1: False, 2: True}
    assert {tuple(r) for r in new_credits.collect()} == {(1, 9, day(3)), (2, 4, day(3))}
    assert {r["request_id"]: r["status"] for r in outcomes.collect()} == {
        10: "applied", 11: "unknown user", 12: "superseded", 13: "applied", 14: "applied", 15: "unknown user"}
