"""JSON files: JSON Lines, whole documents, corrupt-line quarantine.

A json file is a *document* when its lines joined with newlines form one
JSON array or object; otherwise each line is a record.  A JSON string never
runs over a line end, so a running bracket depth over the lines tells where
each line stands in its document.  Lines are cut at the document's members and
each member is parsed on its own; a document never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsonrec import cut_json_line, parse_json_record
from ..functions.names import normalize_field_name
from ..functions.text import is_blank
from ..operators.running import running_sums
from ..session import materialize

STRING = '"[^"\\\\]*+(?:\\\\.[^"\\\\]*+)*+"'


def _line_depths(json_lines: DataFrame) -> DataFrame:
    """Per line: bracket delta outside strings and the depth before the line."""
    bare = F.regexp_replace(F.col("text"), STRING, '""')
    opens = F.length(F.regexp_replace(bare, "[^{\\[]", ""))
    closes = F.length(F.regexp_replace(bare, "[^}\\]]", ""))
    lines = json_lines.withColumn("delta", opens - closes).withColumn("blank", is_blank(F.col("text")))
    return running_sums(lines, ["file_id"], ["line_no"], {"depth_before": F.col("delta")}, inclusive=False)


def _document_candidates(depths: DataFrame) -> DataFrame:
    """Files whose line structure allows one top-level value: ``file_id``."""
    stats = depths.groupBy("file_id").agg(
        F.sum(F.when(~F.col("blank") & (F.col("depth_before") == 0), 1).otherwise(0)).alias("starts"),
        F.sum("delta").alias("final"),
        F.min(F.col("depth_before") + F.col("delta")).alias("lowest"),
    )
    return stats.where((F.col("starts") == 1) & (F.col("final") == 0) & (F.col("lowest") >= 0)).select("file_id")


def json_layout(json_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed members of document files, ``file_id, brackets`` of document files).

    A member is one array element (its 0-based ``member`` gives the record
    position) or one key and value of an object.
    """
    depths = materialize(_line_depths(json_lines))
    lines = depths.join(_document_candidates(depths), "file_id", "left_semi").select(
        "file_id", "line_no", cut_json_line("text", "depth_before").alias("cut"))
    lines = materialize(running_sums(lines, ["file_id"], ["line_no"], {"before": F.size("cut.members") - 1},
                                     inclusive=False))
    outside = F.when(F.col("cut.outside") != "", F.struct("line_no", "cut.outside"))
    files = lines.groupBy("file_id").agg(
        F.array_join(F.array_sort(F.collect_list(outside))["outside"], "").alias("brackets"),
        (F.sum(F.size("cut.members") - 1) + 1).alias("n_members"))
    files = files.where(F.col("brackets").isin("[]", "{}"))
    pieces = lines.select("file_id", "line_no", "before", F.posexplode("cut.members").alias("pos", "text")).where(
        ~F.col("text").rlike("^[ \\t\\r]*$"))
    members = pieces.groupBy("file_id", (F.col("before") + F.col("pos")).alias("member")).agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("line_no", "text")))["text"], "\n").alias("text"))
    members = members.join(files.select("file_id", "brackets"), "file_id")
    is_object = F.col("brackets") == "{}"
    members = materialize(members.select("file_id", "brackets", "member", parse_json_record(
        F.when(is_object, F.concat(F.lit("{"), F.col("text"), F.lit("}"))).otherwise(F.col("text"))).alias("parsed")))
    found = members.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_found"),
                                           F.bool_or(F.col("parsed.kind") == "invalid").alias("invalid"))
    well_formed = F.when(F.col("n_found").isNull(), F.col("n_members") == 1).otherwise(
        ~F.col("invalid") & (F.col("n_found") == F.col("n_members")))
    documents = files.join(found, "file_id", "left").where(well_formed).select("file_id", "brackets")
    return members.join(documents.select("file_id"), "file_id", "left_semi"), documents


def _explode_fields(df: DataFrame, which: str) -> DataFrame:
    return df.select("file_id", "record_no", "order", F.posexplode(F.col(f"parsed.{which}")).alias("fpos", "f")) \
        .select("file_id", "record_no", F.struct("order", "fpos").alias("order"),
                F.col("f.field").alias("raw_field"), F.col("f.value").alias("value"))


def _latest_per_field(df: DataFrame) -> DataFrame:
    """Normalise names; when two raw names meet, the later one wins."""
    df = df.withColumn("field", normalize_field_name(F.col("raw_field")))
    return df.groupBy("file_id", "record_no", "field").agg(F.max_by("value", "order").alias("value"))


def parsed_json(json_lines: DataFrame) -> DataFrame:
    """Parsed records of all json files with their origin.

    Columns: ``file_id, record_no, line_no, source ('lines'|'document'),
    parsed`` where ``parsed`` is the struct of :func:`parse_json_record`.
    Blank lines of JSON Lines files are left out.
    """
    members, docs = json_layout(json_lines)
    doc_records = members.select(
        "file_id",
        F.when(F.col("brackets") == "[]", F.col("member") + 1).otherwise(F.lit(1)).cast("int").alias("record_no"),
        F.lit(None).cast("int").alias("line_no"), F.lit("document").alias("source"),
        F.col("member").alias("order"), "parsed")
    doc_records = doc_records.where((F.col("parsed.kind") == "object"))
    line_records = (json_lines.join(docs.select("file_id"), "file_id", "left_anti")
                    .where(~is_blank(F.col("text")))
                    .select("file_id", F.col("line_no").cast("int").alias("record_no"),
                            F.col("line_no").cast("int").alias("line_no"), F.lit("lines").alias("source"),
                            F.lit(0).cast("long").alias("order"), parse_json_record(F.col("text")).alias("parsed")))
    return doc_records.unionByName(line_records)


def _records(parsed: DataFrame, which: str) -> DataFrame:
    good = parsed.where(F.col("parsed.kind") == "object")
    return _latest_per_field(_explode_fields(good, which))


def scan_json_lines(parsed: DataFrame) -> DataFrame:
    """Flattened long-form records of JSON Lines files."""
    return _records(parsed.where(F.col("source") == "lines"), "flat")


def scan_json_documents(parsed: DataFrame) -> DataFrame:
    """Flattened long-form records of JSON document files."""
    return _records(parsed.where(F.col("source") == "document"), "flat")


def stringify_json(parsed: DataFrame) -> DataFrame:
    """Top-level fields of every JSON record, nested values as compact JSON."""
    return _records(parsed, "top")


def raw_flat_fields(parsed: DataFrame) -> DataFrame:
    """Flattened fields before name normalisation: ``file_id, record_no, raw_field, value``.

    An object document arrives as one part per member, so two of them may give one name; the later one counts.
    """
    good = parsed.where(F.col("parsed.kind") == "object")
    return _explode_fields(good, "flat").groupBy("file_id", "record_no", "raw_field").agg(
        F.max_by("value", "order").alias("value"))


def corrupt_json_lines(json_lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Non-blank lines of JSON Lines files that are not exactly one object."""
    bad = parsed.where((F.col("source") == "lines") & (F.col("parsed.kind") != "object")).select(
        "file_id", "line_no")
    return json_lines.join(bad, ["file_id", "line_no"]).select("file_id", F.col("line_no").cast("int"), "text")
