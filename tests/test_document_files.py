"""JSON, XML and SQL files whose values, tags and comments run over line ends,
or that are broken in one place.  All records are made up for the test."""

from recordmill.plans.consolidate import LandingScan, consolidate

from .conftest import landing_tables
from .test_landing import records


def scan(spark, files):
    return LandingScan(*landing_tables(spark, {i: f for i, f in enumerate(files, start=1)}))


def test_json_documents(spark):
    s = scan(spark, [
        ("a.json", [b'[{"a":1"}]']),                                   # stray quote
        ("b.json", [b'{"a":{"b":1},', b' "a_b":2}']),                  # two members give one name
        ("c.json", [b"\t", b' [ {"x": "[,{",', b'   "y": [1,', b'  2]} , {"x": "\\""}', b" ] "]),
        ("d.json", [b'[{"x":1},]']), ("e.json", [b"[]"]), ("f.json", [b'[{"x":1}', b'{"x":2}]']),
        ("g.json", [b'[{"x":1}]', b'[{"x":2}]']),
        ("h.jsonl", [b'{"name":"A \\ud83d"}', b'{"name":"B"}']),       # half of a character pair
    ])
    assert records(s.json_document_records) == {
        (2, 1): {"a_b": "2"}, (3, 1): {"x": "[,{", "y": "[1,2]"}, (3, 2): {"x": '"'}}
    assert records(s.json_line_records)[(8, 2)] == {"name": "B"}
    assert all(r["status"] == "ok" for r in s.triage.collect())
    assert consolidate(s, "2026-10-01 00:00:00").where("name = 'b'").count() == 1


def test_xml_over_lines(spark):
    s = scan(spark, [
        ("a.xml", [b'<?xml version="1.0"', b"?>", b'<c:r xmlns:c="urn:x"', b'  note="a > b">', b"<!-- <p><n>no</n></p>",
                   b"<p><n>no</n></p> -->", b"<c:p", b" id='1'><c:n>A</c:n><t><![CDATA[x <", b"y]]></t></c:p>",
                   b"<p><Name>B</Name><name>C</name></p>", b"</c:r>"]),
        ("b.xml", [b"<r><p><n>A</n></p>", b"<!-- never ends", b"<p><n>B</n></p>", b"</r>"]),
        ("c.xml", [b"<!DOCTYPE r [", b"<!ELEMENT r ANY>", b"]>", b"<r><name>A</name><Name>B</Name></r>"]),
    ])
    assert {r["file_id"]: r["status"] for r in s.triage.collect()} == {1: "ok", 2: "rejected", 3: "ok"}
    assert records(s.xml_records) == {
        (1, 1): {"n": "A", "t": "x <\ny"}, (1, 2): {"name": '["B","C"]'}, (3, 1): {"name": '["A","B"]'}}
    assert consolidate(s, "2026-10-01 00:00:00").count() == 3


def test_sql_over_lines(spark):
    s = scan(spark, [
        ("a.sql", [b"/* INSERT INTO t (a)", b"it's VALUES ('no'); */ INSERT INTO t (a, b) VALUES ('x, y", b"", b"z','q'),",
                   b"('c\\dir', 'it''s');", b"-- don't", b"insert into t (Name, name) values ('1', '2');"]),
        ("b.sql", [b"INSERT INTO t (a) VALUES ('1');", b"INSERT INTO t (a) VALUES ('never ends", b"('2');"]),
    ])
    got = records(s.sql_records)
    assert {k: v for k, v in got.items() if k[0] == 1} == {
        (1, 1): {"a": "x, y\n\nz", "b": "q"}, (1, 2): {"a": "c\\dir", "b": "it's"}, (1, 3): {"name": "2"}}
    assert got[(2, 1)] == {"a": "1"}
    assert consolidate(s, "2026-10-01 00:00:00").count() > 0
