"""Landing-file readers on small hand-made folders, checked against values
worked out by hand.  All names, emails and numbers are made up for the test."""

import hashlib

from recordmill.plans.consolidate import LandingScan, consolidate, ingestion_report
from recordmill.plans import landing_jobs as lj

from .conftest import landing_tables

CSV_COMMA = [b"name,email,phone,dob", b"John Doe,JOHN@example.com,0123,1998-05-10", b"", b"Ann,ann@x.example,5"]
CSV_SEMI = [b"name;email;phone;dob", b"John Doe;JOHN@example.com;0123;1998-05-10", b"Ann;ann@x.example;5;x;extra"]
CSV_TAB = [b"\xef\xbb\xbfname\temail\tphone\tdob", b"john doe\tjohn@example.com\t0123\t1998-05-10"]
CSV_BAD = [b"contact export", b"a,b"]
JSONL = [b'{"full_name": "Jos\xc3\xa9", "email_address": "j@x.example", "phone": 9991112222}', b"",
         b'{"full_name": "cut', b'[1, 2]', b'{"user": {"name": "A", "contact": {"email": "e"}}, "o": [{"k": 1}]}']
JSON_DOC_ONE = [b'[{"name": "A", "email": "a@x"}, 5, {"name": "B", "email": "b@x"}]']
JSON_DOC_MANY = [b"[", b'  {"name": "A",', b'   "email": "a@x"},', b"  5,", b'  {"name": "B", "email": "b@x"}', b"]"]
LATIN = [b"name,email", b"Jos\xe9,j@x.example"]
XML = [b'<?xml version="1.0"?>', b"<r>", b'  <p id="1"><n>A</n><c><e>x</e></c><t>1</t><t>2</t></p>',
       b"  <p/>", b"  <p>", b"    <n>B</n>", b"  </p>", b"</r>"]
XML_CUT = [b"<r>", b"  <p><n>A</n></p>", b"  <p><n>B"]
SQL = [b"-- dump", b"DROP TABLE IF EXISTS t;", b"CREATE TABLE t (a varchar(5), b varchar(5));",
       b"INSERT INTO `t` (A, b) VALUES ('x, y',NULL),('z');", b"insert into t (a,b) VALUES",
       b"  ('it''s', 'q'),", b"  ('m', 'n', 'extra');"]


def folder(spark):
    return landing_tables(spark, {
        1: ("landing/a.csv", CSV_COMMA), 2: ("landing/b.CSV", CSV_SEMI), 3: ("landing/c.csv", CSV_TAB),
        4: ("landing/d.csv", CSV_BAD), 5: ("landing/e.jsonl", JSONL), 6: ("landing/f.json", JSON_DOC_ONE),
        7: ("landing/g.json", JSON_DOC_MANY), 8: ("landing/h.csv", LATIN), 9: ("landing/i.xml", XML),
        10: ("landing/j.XML", XML_CUT), 11: ("landing/k.sql", SQL), 12: ("landing/l.pdf", []),
        13: ("landing/m.xls", []), 14: ("landing/noext", [b"x"]),
    })


def records(df):
    out = {}
    for r in df.collect():
        out.setdefault((r["file_id"], r["record_no"]), {})[r["field"]] = r["value"]
    return out


def test_readers(spark):
    scan = LandingScan(*folder(spark))
    tri = {r["file_id"]: (r["status"], r["reason"]) for r in scan.triage.collect()}
    assert tri[4] == ("rejected", "no delimiter") and tri[10] == ("rejected", "malformed xml")
    assert tri[12] == ("skipped", "unknown format") and tri[13][0] == "unsupported" and tri[14][0] == "skipped"
    enc = {r["file_id"]: (r["encoding"], r["has_bom"]) for r in scan.encodings.collect()}
    assert enc[8] == ("ISO-8859-1", False) and enc[3] == ("UTF-8", True)

    csv = records(scan.csv_records)
    assert csv[(1, 2)] == {"name": "John Doe", "email": "JOHN@example.com", "phone": "0123", "dob": "1998-05-10"}
    assert csv[(1, 4)]["dob"] == "" and (1, 3) not in csv
    assert csv[(2, 2)] == csv[(1, 2)] and csv[(2, 3)]["dob"] == "x"
    assert csv[(3, 2)]["name"] == "john doe" and csv[(8, 2)]["name"] == "José"
    ragged = {(r["file_id"], r["line_no"]) for r in scan.csv_ragged.collect()}
    assert ragged == {(1, 4), (2, 3)}

    jl = records(scan.json_line_records)
    assert jl[(5, 1)] == {"full_name": "José", "email_address": "j@x.example", "phone": "9991112222"}
    assert jl[(5, 5)] == {"user_name": "A", "user_contact_email": "e", "o_k": "1"}
    bad = {(r["file_id"], r["line_no"]) for r in scan.json_corrupt.collect()}
    assert bad == {(5, 3), (5, 4)}
    docs = records(scan.json_document_records)
    assert docs[(6, 1)] == docs[(7, 1)] == {"name": "A", "email": "a@x"}
    assert docs[(6, 3)] == docs[(7, 3)] and (6, 2) not in docs

    xml = records(scan.xml_records)
    assert xml == {(9, 1): {"n": "A", "e": "x", "t": '["1","2"]'}, (9, 3): {"n": "B"}}

    sql = records(scan.sql_records)
    assert sql == {(11, 1): {"a": "x, y", "b": ""}, (11, 2): {"a": "z", "b": ""},
                   (11, 3): {"a": "it's", "b": "q"}, (11, 4): {"a": "m", "b": "n"}}


def test_consolidation_and_report(spark):
    scan = LandingScan(*folder(spark))
    c = consolidate(scan, "2026-10-01 00:00:00")
    rows = c.collect()
    assert len(rows) == len({r["canonical_key"] for r in rows})
    john = [r for r in rows if r["email"] == "john@example.com"]
    # The same person from three CSV files (comma, semicolon, tab) collapses to one key.
    assert len(john) == 1 and john[0]["name"] == "john doe" and john[0]["phone"] == "0123"
    want = hashlib.sha256("john doe||john@example.com||0123||1998-05-10".encode()).hexdigest()
    assert john[0]["canonical_key"] == want
    assert all(v is not None for r in rows for v in r.asDict().values())
    rep = {r["path"]: r for r in ingestion_report(scan, c).collect()}
    assert rep["landing/e.jsonl"]["rows_corrupt"] == 2 and rep["landing/e.jsonl"]["rows_good"] == 2
    total = rep["TOTAL"]
    assert total["after_dedupe"] == len(rows)
    assert total["duplicates_removed"] == total["before_dedupe"] - total["after_dedupe"]
    again = consolidate(LandingScan(*folder(spark)), "2026-10-01 00:00:00")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_recovery_jobs(spark):
    scan = LandingScan(*folder(spark))
    rep = {(r["file_id"], r["line_no"]): r["repaired"] for r in lj.repaired_json(scan).collect()}
    assert rep[(5, 3)] is None  # cut inside a string: not repairable
    rec = {(r["file_id"], r["line_no"], r["field"]): r["value"] for r in lj.recovered_csv(scan).collect()}
    assert rec[(2, 3, "col_4")] == "extra"
    req = {(r["file_id"], r["record_no"]): (r["is_valid"], r["missing"])
           for r in lj.required_fields(scan, ["name", "email"]).collect()}
    assert req[(1, 4)] == (True, []) and req[(11, 1)] == (False, ["name", "email"])


def test_sql_quotes_that_do_not_close(spark):
    """The dumps are deliberately damaged for the test."""
    escaped = [rb"INSERT INTO t (a, b) VALUES ('O\'Brien', 'D\'Arcy'),", rb"  ('C:\', 'it''s'),", rb"  ('a\''b', 'Jo\'s');",
               b"INSERT INTO t (a) VALUES ('two", b"lines');"]
    stray = [b"INSERT INTO t (a) VALUES ('x');", b"SET note = it's;", b"INSERT INTO t (a) VALUES ('y');", b"INSERT INTO t (a) VALUES ('z');"]
    got = records(LandingScan(*landing_tables(spark, {1: ("a.sql", escaped), 2: ("b.sql", stray)})).sql_records)
    assert got == {(1, 1): {"a": "O'Brien", "b": "D'Arcy"}, (1, 2): {"a": "C:\\", "b": "it's"}, (1, 3): {"a": "a\\'b", "b": "Jo's"},
                   (1, 4): {"a": "two\nlines"}, (2, 1): {"a": "x"}, (2, 2): {"a": "y"}, (2, 3): {"a": "z"}}
