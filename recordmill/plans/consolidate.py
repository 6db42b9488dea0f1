"""Consolidation of the landing folder into one deduplicated contact dataset."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import CORE_COLUMNS, resolve_aliases
from ..functions.text import cap_length
from ..operators import records as rec
from ..session import materialize
from ..sinks.publication import Publication
from ..sources import csv as csv_src
from ..sources import json as json_src
from ..sources import landing
from ..sources import sql as sql_src
from ..sources import workbooks as book_src
from ..sources import xml as xml_src

SCANNED_FORMATS = ["csv", "json", "xml", "sql"]


class LandingScan:
    """All readers over one landing folder, built lazily and shared.

    Each property is a DataFrame (a plan, nothing is computed until an action).
    With ``landing_workbooks`` (``file_id, content``) their records count as well,
    after those of all other files.
    """

    def __init__(self, landing_files: DataFrame, landing_lines: DataFrame, landing_workbooks: DataFrame | None = None):
        self.landing_files = landing_files
        self.landing_lines = landing_lines
        self.landing_workbooks = landing_workbooks

    @staticmethod
    def _keep(df: DataFrame) -> DataFrame:
        """Checkpoint a frame that several readers share (see ``materialize``)."""
        return materialize(df)

    @cached_property
    def files(self) -> DataFrame:
        return self._keep(landing.discover_files(self.landing_files))

    @cached_property
    def encodings(self) -> DataFrame:
        return landing.detect_encodings(self.landing_lines)

    @cached_property
    def decoded(self) -> DataFrame:
        return self._keep(landing.decode_lines(self.landing_lines, self.encodings).join(
            self.files.select("file_id", "format"), "file_id"))

    @cached_property
    def xml_layout(self):
        frags, files = xml_src.xml_fragments(self.decoded.where(F.col("format") == "xml"))
        return self._keep(frags), self._keep(files)

    @cached_property
    def triage(self) -> DataFrame:
        _, xml_files = self.xml_layout
        return self._keep(landing.triage_files(self.landing_files, self.decoded,
                                               xml_files.where(~F.col("well_formed")).select("file_id")))

    def accepted(self, fmt: str) -> DataFrame:
        return landing.accepted_lines(self.decoded, self.triage, fmt)

    @cached_property
    def xml_records(self) -> DataFrame:
        frags, files = self.xml_layout
        return xml_src.records_from_fragments(frags, files)

    @cached_property
    def csv_headers(self) -> DataFrame:
        return self._keep(csv_src.csv_headers(self.accepted("csv")))

    @cached_property
    def csv_records(self) -> DataFrame:
        return self._keep(csv_src.scan_csv(self.accepted("csv"), self.csv_headers))

    @cached_property
    def csv_ragged(self) -> DataFrame:
        return csv_src.ragged_lines(self.accepted("csv"), self.csv_headers)

    @cached_property
    def json_parsed(self) -> DataFrame:
        return self._keep(json_src.parsed_json(self.accepted("json")))

    @cached_property
    def json_line_records(self) -> DataFrame:
        return json_src.scan_json_lines(self.json_parsed)

    @cached_property
    def json_document_records(self) -> DataFrame:
        return json_src.scan_json_documents(self.json_parsed)

    @cached_property
    def json_corrupt(self) -> DataFrame:
        return json_src.corrupt_json_lines(self.accepted("json"), self.json_parsed)


    @cached_property
    def sql_records(self) -> DataFrame:
        return self._keep(sql_src.scan_sql(self.accepted("sql")))

    @cached_property
    def workbook_rows(self) -> DataFrame:
        return self._keep(book_src.workbook_rows(self.landing_workbooks))

    @cached_property
    def records(self) -> DataFrame:
        """Union of all readers: ``file_id, record_no, field, value``."""
        return self.csv_records.unionByName(self.other_records)

    @cached_property
    def other_records(self) -> DataFrame:
        """The same without CSV files, whose records are whole lines."""
        cols = ["file_id", "record_no", "field", "value"]
        books = [book_src.scan_workbooks(self.workbook_rows)] if self.landing_workbooks is not None else []
        return self._keep(reduce(DataFrame.unionByName, books, self.json_line_records.select(*cols)
                .unionByName(self.json_document_records.select(*cols))
                .unionByName(self.xml_records.select(*cols))
                .unionByName(self.sql_records.select(*cols))))

    def _aliases(self, records: DataFrame) -> DataFrame:
        """Resolved field names per file; a workbook has those of all its sheets."""
        fields = records.select("file_id", "field")
        if self.landing_workbooks is not None:
            fields = fields.unionByName(book_src.workbook_fields(self.workbook_rows))
        return rec.alias_map(fields)

    @cached_property
    def resolved(self) -> DataFrame:
        return rec.resolve_records(self.records, self._aliases(self.records))

    @cached_property
    def normalized(self) -> DataFrame:
        return rec.normalize_values(self.resolved)

    @cached_property
    def wide(self) -> DataFrame:
        files = self.files.select("file_id", "format", "source_rank")
        if self.landing_workbooks is not None:
            files = files.where("format != 'excel'").unionByName(self.landing_workbooks.select(
                "file_id", F.lit("excel").alias("format"), F.lit(None).cast("int").alias("source_rank")))
        headers = self.csv_headers.withColumn("fields", resolve_aliases(F.col("fields")))
        lines = rec.wide_rows(csv_src.csv_rows(self.accepted("csv"), headers), files)
        others = rec.normalize_values(rec.resolve_records(self.other_records, self._aliases(self.other_records)))
        return self._keep(lines.unionByName(rec.wide_records(others, files)))

    @cached_property
    def names(self) -> list[str]:
        return rec.field_names(self.wide)


def union_by_name(scan: LandingScan) -> DataFrame:
    """Every record as one wide row, columns matched by name only."""
    return rec.widen(scan.wide, scan.names, ["file_id", "record_no", "source_rank", "canonical_key"])


def dedupe(scan: LandingScan) -> DataFrame:
    """``canonical_key, file_id, record_no, dup_count``: the surviving record per key."""
    return rec.survivors(scan.wide).select("canonical_key", "file_id", "record_no", "dup_count")


def consolidate(scan: LandingScan, as_of: datetime | str) -> DataFrame:
    """One row per canonical_key: the key, the core text columns, the run's
    ``ingest_timestamp`` and one '' -filled string column per other field."""
    best = rec.survivors(scan.wide)
    wide = rec.widen(best, scan.names, ["canonical_key"], ("ingest_timestamp",))
    extras = [c for c in wide.columns if c not in ["canonical_key", *CORE_COLUMNS]]
    return wide.select("canonical_key", *CORE_COLUMNS,
                       F.lit(as_of).cast("timestamp").alias("ingest_timestamp"), *extras)


def ingestion_report(scan: LandingScan, consolidated: DataFrame) -> DataFrame:
    """Per-file and total counts of rows read, corrupt, good and deduplicated."""
    read_counts = scan.records.select("file_id", "record_no").distinct().groupBy("file_id").agg(
        F.count(F.lit(1)).alias("good"))
    corrupt = scan.json_corrupt.groupBy("file_id").agg(F.count(F.lit(1)).alias("corrupt"))
    files = scan.files.select("file_id", "path", "ext", "format").join(
        scan.triage.select("file_id", "status"), "file_id")
    handled = F.col("format").isin(*SCANNED_FORMATS)
    if scan.landing_workbooks is not None:
        # Workbooks of the landing folder, and others, which have no path there.
        problems = book_src.workbook_problems(scan.workbook_rows).select("file_id", F.lit("rejected").alias("found"))
        books = scan.landing_workbooks.select("file_id").join(problems, "file_id", "left").select(
            "file_id", F.coalesce("found", F.lit("ok")).alias("found"))
        files = files.join(books, "file_id", "full").select(
            "file_id", F.coalesce("path", F.concat(F.lit("workbook "), "file_id")).alias("path"), "ext",
            F.coalesce("format", F.lit("excel")).alias("format"), F.coalesce("found", "status").alias("status"))
        handled = handled | (F.col("format") == "excel")
    f = files.join(read_counts, "file_id", "left").join(corrupt, "file_id", "left")
    status = (F.when(F.col("ext") == "xls", F.lit("unsupported"))
              .when(F.col("status") == "rejected", F.lit("rejected"))
              .when((F.col("status") == "ok") & handled, F.lit("read"))
              .otherwise(F.lit("skipped")))
    per_file = f.select(
        "file_id", "path", status.alias("status"),
        F.coalesce(F.col("good"), F.lit(0)).cast("bigint").alias("good"),
        F.coalesce(F.col("corrupt"), F.lit(0)).cast("bigint").alias("corrupt"),
    ).select(
        "file_id", "path", "status",
        F.when(F.col("status") == "read", F.col("good") + F.col("corrupt")).otherwise(F.lit(0)).cast("bigint")
        .alias("rows_read"),
        F.when(F.col("status") == "read", F.col("corrupt")).otherwise(F.lit(0)).cast("bigint").alias("rows_corrupt"),
        F.when(F.col("status") == "read", F.col("good")).otherwise(F.lit(0)).cast("bigint").alias("rows_good"),
        F.lit(None).cast("bigint").alias("before_dedupe"),
        F.lit(None).cast("bigint").alias("after_dedupe"),
        F.lit(None).cast("bigint").alias("duplicates_removed"),
    )
    totals = per_file.agg(F.sum("rows_read").alias("rows_read"), F.sum("rows_corrupt").alias("rows_corrupt"),
                          F.sum("rows_good").alias("rows_good"))
    after = consolidated.agg(F.count(F.lit(1)).alias("after_dedupe")).withColumn("_one", F.lit(1))
    total = totals.withColumn("_one", F.lit(1)).join(after, "_one").select(
        F.lit(None).cast("bigint").alias("file_id"), F.lit("TOTAL").alias("path"), F.lit(None).cast("string")
        .alias("status"),
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce("rows_corrupt", F.lit(0)).cast("bigint").alias("rows_corrupt"),
        F.coalesce("rows_good", F.lit(0)).cast("bigint").alias("rows_good"),
        F.coalesce("rows_good", F.lit(0)).cast("bigint").alias("before_dedupe"),
        F.col("after_dedupe").cast("bigint"),
        (F.coalesce("rows_good", F.lit(0)) - F.col("after_dedupe")).cast("bigint").alias("duplicates_removed"))
    return per_file.unionByName(total)


def capped_values(scan: LandingScan) -> DataFrame:
    """Every scanned value capped at 10,000 characters, then stripped."""
    return scan.records.select(
        "file_id", "record_no", "field", cap_length(F.col("value")).alias("value"),
        (F.length(F.coalesce("value", F.lit(""))) > 10000).alias("truncated"))


def quarantine(scan: LandingScan) -> DataFrame:
    """What was not read, and why: ``file_id, line_no, reason, text``.

    Corrupt JSON lines have their number and text; rejected and unsupported files,
    unreadable workbooks included, have neither.
    """
    nothing = [F.lit(None).cast("int").alias("line_no"), "reason", F.lit(None).cast("string").alias("text")]
    lines = scan.json_corrupt.select("file_id", F.col("line_no").cast("int"), F.lit("corrupt json").alias("reason"), "text")
    files = scan.triage.where(F.col("status").isin("rejected", "unsupported")).select("file_id", *nothing)
    if scan.landing_workbooks is not None:
        problems = book_src.workbook_problems(scan.workbook_rows).withColumnRenamed("problem", "reason")
        files = files.join(problems, "file_id", "left_anti").unionByName(problems.select("file_id", *nothing))
    return lines.unionByName(files)


def publish_consolidated(scan: LandingScan, as_of: datetime | str, publication: Publication) -> DataFrame | None:
    """Publish ``dataset``, ``quarantine`` and ``report`` of a consolidation together; return the published dataset.

    If no file is readable nothing is published, and the dataset of the run before
    is returned (None without one). So it stays in place if this run fails.
    """
    rows = materialize(consolidate(scan, as_of))
    report = materialize(ingestion_report(scan, rows))
    if report.where("status = 'read'").limit(1).count():
        publication.publish({"dataset": rows, "quarantine": quarantine(scan), "report": report})
    return publication.latest("dataset")
