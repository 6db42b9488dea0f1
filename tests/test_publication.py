"""Published runs, and workbooks as a source. The workbooks are made up for the test."""

import io
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape

import pytest

from recordmill import jobs
from recordmill.functions import xlsx
from recordmill.plans import consolidate as plan
from recordmill.sinks.publication import Publication
from tests.conftest import landing_tables

AS_OF = datetime(2026, 9, 2)


def workbook(sheets, date1904=False):
    """Bytes of a workbook; cells are texts, numbers, booleans, ('date', day number) or None."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        names = "".join(f'<sheet name="s{i}" r:id="r{i}"/>' for i in range(len(sheets)))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="m" xmlns:r="o"><workbookPr date1904="{int(date1904)}"/><sheets>{names}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", "<Relationships>" + "".join(
            f'<Relationship Id="r{i}" Target="worksheets/p{i}.xml"/>' for i in range(len(sheets))) + "</Relationships>")
        z.writestr("xl/styles.xml", '<styleSheet><numFmts><numFmt numFmtId="170" formatCode="[Red]dd/mm/yyyy"/></numFmts>'
                                    '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", "<sst><si><r><t>Full </t></r><r><t>Name</t></r></si></sst>")
        for i, rows in enumerate(sheets):
            xml = ""
            for r, row in enumerate(rows, start=1):
                cells = ""
                for c, v in enumerate(row):
                    ref = f'r="{chr(65 + c)}{r}"'
                    if v == "Full Name":
                        cells += f'<c {ref} t="s"><v>0</v></c>'
                    elif isinstance(v, tuple):
                        cells += f'<c {ref} s="1"><v>{v[1]}</v></c>'
                    elif isinstance(v, bool):
                        cells += f'<c {ref} t="b"><v>{int(v)}</v></c>'
                    elif isinstance(v, str):
                        cells += f'<c {ref} t="inlineStr"><is><t>{escape(v)}</t></is></c>'
                    elif v is not None:
                        cells += f"<c {ref}><v>{v}</v></c>"
                xml += f'<row r="{r}">{cells}</row>'
            z.writestr(f"xl/worksheets/p{i}.xml", f"<worksheet><sheetData>{xml}</sheetData></worksheet>")
    return out.getvalue()


def test_cells():
    book = workbook([[["Full Name", "n"], ["é & <b>", 9.991112222e9, True, None, ("date", 33003.5)], [None], ["x"]], []])
    assert list(xlsx.read_rows(book)) == [(1, 1, ["Full Name", "n"]),
                                          (1, 2, ["é & <b>", "9991112222.0", "true", "", "1990-05-10 12:00:00"]), (1, 4, ["x"])]
    early, huge = [["d"], [("date", 1)], [("date", 61)], [("date", 10**9)], ["t"]], "1000000000"
    assert [r[2][0] for r in xlsx.read_rows(workbook([early]))][1:4] == ["1900-01-01", "1900-03-01", huge]
    assert [r[2][0] for r in xlsx.read_rows(workbook([early], True))][1] == "1904-01-02"


def scan(spark, lines, books):
    files, text = landing_tables(spark, lines)
    return plan.LandingScan(files, text, spark.createDataFrame([(i, bytearray(b)) for i, b in books], "file_id long, content binary"))


def test_workbooks_only_add_people(spark, tmp_path):
    lines = {1: ("a.csv", [b"name,email", b"Ann,ann@x.example"]), 2: ("b.jsonl", [b'{"name":"Bo"}', b'{"name":']), 3: ("c.xls", [])}
    book = workbook([[["Full Name", "E-Mail", "", "Team"], ["ANN", "ann@x.example", "lost", "red"], ["Cy", "cy@x.example"]],
                     [["Full Name"], ["Dee"]], [["Phone"]]])
    books = [(3, b"\xd0\xcf old"), (90, book), (91, book[:200]), (80, book)]
    publication = Publication(spark, f"{tmp_path}/out")
    got = {r["name"]: r for r in plan.publish_consolidated(scan(spark, lines, books), AS_OF, publication).collect()}
    assert got.keys() == {"ann", "bo", "cy", "dee"} and (got["ann"]["team"], got["dee"]["team"]) == ("", "")
    report = {r["path"]: r for r in publication.latest("report").collect()}
    assert {p: r["status"] for p, r in report.items()} == {
        "a.csv": "read", "b.jsonl": "read", "c.xls": "unsupported", "workbook 80": "read", "workbook 90": "read",
        "workbook 91": "rejected", "TOTAL": None}
    assert (report["workbook 90"]["rows_good"], report["TOTAL"]["before_dedupe"], report["TOTAL"]["after_dedupe"]) == (3, 8, 4)
    held = {(r["file_id"], r["line_no"]) for r in publication.latest("quarantine").collect()}
    assert held == {(2, 2), (3, None), (91, None)}


def test_nothing_readable_keeps_the_run_before(spark, tmp_path):
    publication = Publication(spark, f"{tmp_path}/out")
    bad = {1: ("a.csv", [b"no delimiter"])}
    assert plan.publish_consolidated(scan(spark, bad, []), AS_OF, publication) is None and publication.runs() == []
    good = {1: ("a.csv", [b"name,city", b"Ann,Rome"])}
    first = plan.publish_consolidated(scan(spark, good, []), AS_OF, publication).collect()
    assert plan.publish_consolidated(scan(spark, bad, []), AS_OF, publication).collect() == first
    assert len(publication.runs()) == 1


def test_failed_run_shows_nothing(spark, tmp_path):
    publication = Publication(spark, f"{tmp_path}/out")
    publication.publish({"a": spark.range(1), "b": spark.range(2)}, "one")
    with pytest.raises(Exception, match="stopped"):
        publication.publish({"a": spark.range(9), "b": spark.range(1).selectExpr("raise_error('stopped') x")})
    assert publication.latest("a").count() == 1 and publication.latest("b").count() == 2
    publication.publish({"a": spark.range(3), "b": spark.range(4)}, "two")
    assert publication.latest("a").count() == 3
    assert sorted(r["label"] for r in publication.every("a").collect()) == ["one", "two", "two", "two"]


def test_registered_publication(spark, data_root):
    folder = f"{data_root}/sf0.001"
    text = {tuple(r[c] for c in ("canonical_key", "name", "email", "phone", "dob")) for r in jobs.consolidate_landing(spark, folder).collect()}
    both = jobs.publish_contact_dataset(spark, folder).collect()
    assert text < {tuple(r[c] for c in ("canonical_key", "name", "email", "phone", "dob")) for r in both}
    assert len({r["canonical_key"] for r in both}) == len(both)
