"""File discovery, encoding detection, decoding and triage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_blank

# Extension -> format; everything else is skipped.
FORMAT_BY_EXTENSION = {
    "csv": "csv",
    "json": "json",
    "jsonl": "json",
    "xml": "xml",
    "xlsx": "excel",
    "xls": "excel",
    "sql": "sql",
    "dump": "sql",
    "parquet": "parquet",
}
TEXT_FORMATS = ["csv", "json", "xml", "sql"]
UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"
BOM = b"\xef\xbb\xbf"


def extension(path: Column) -> Column:
    """Lower-cased text after the last '.' of the file name; NULL without one."""
    name = F.try_element_at(F.split(path, "/"), F.lit(-1))
    return F.when(name.contains("."), F.lower(F.try_element_at(F.split(name, "\\."), F.lit(-1))))


def classify_format(ext: Column) -> Column:
    expr = F.lit("skip")
    for e, fmt in reversed(list(FORMAT_BY_EXTENSION.items())):
        expr = F.when(ext == F.lit(e), F.lit(fmt)).otherwise(expr)
    return expr


def discover_files(landing_files: DataFrame) -> DataFrame:
    """One row per file: ``file_id, path, ext, format, source_rank``.

    ``source_rank`` is the position in byte order of the path.  The manifest
    holds one row per file, not per record, so one ordered window is cheap.
    """
    ext = extension(F.col("path"))
    return (landing_files
            .select("file_id", "path", ext.alias("ext"))
            .withColumn("format", classify_format(F.col("ext")))
            .withColumn("source_rank", F.row_number().over(Window.orderBy("path", "file_id")).cast("int")))


def _has_bom(raw: Column) -> Column:
    return F.substring(raw, 1, 3) == F.lit(bytearray(BOM))


def detect_encodings(landing_lines: DataFrame) -> DataFrame:
    """Per file with lines: ``file_id, encoding, has_bom, decoded_lines, invalid_lines``.

    A BOM on line 1 means UTF-8; otherwise UTF-8 when every line is valid
    UTF-8, else ISO-8859-1.  The whole file decides (a partial aggregate per
    file, so a very large file is still summed in parallel).
    """
    valid = F.expr("is_valid_utf8(cast(raw as string))")
    per_file = landing_lines.groupBy("file_id").agg(
        F.max(F.when(F.col("line_no") == 1, _has_bom(F.col("raw")))).alias("has_bom"),
        F.count(F.lit(1)).alias("decoded_lines"),
        F.sum(F.when(valid, 0).otherwise(1)).alias("bad"),
    )
    is_utf8 = F.coalesce(F.col("has_bom"), F.lit(False)) | (F.col("bad") == 0)
    return per_file.select(
        "file_id",
        F.when(is_utf8, F.lit(UTF8)).otherwise(F.lit(LATIN1)).alias("encoding"),
        F.coalesce(F.col("has_bom"), F.lit(False)).alias("has_bom"),
        F.col("decoded_lines").cast("bigint"),
        F.when(is_utf8, F.lit(0)).otherwise(F.col("bad")).cast("bigint").alias("invalid_lines"),
    )


def decode_lines(landing_lines: DataFrame, encodings: DataFrame) -> DataFrame:
    """``file_id, line_no, text``: each line decoded by its file's encoding.

    The BOM is removed from line 1.  Decoding never fails: stray invalid
    bytes in a BOM-marked file become U+FFFD.
    """
    lines = landing_lines.join(encodings.select("file_id", "encoding", "has_bom"), "file_id")
    raw = F.when((F.col("line_no") == 1) & F.col("has_bom"), F.expr("substring(raw, 4)")).otherwise(F.col("raw"))
    utf8 = F.expr("make_valid_utf8(cast(_raw as string))")
    latin = F.expr(f"decode(_raw, '{LATIN1}')")
    return (lines.withColumn("_raw", raw)
            .select("file_id", "line_no",
                    F.when(F.col("encoding") == F.lit(UTF8), utf8).otherwise(latin).alias("text")))


def _first_line_stats(decoded: DataFrame) -> DataFrame:
    """Per file: line 1's text and the first non-blank line's text."""
    return decoded.groupBy("file_id").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("text"))).alias("line1"),
        F.min_by(F.col("text"), F.when(~is_blank(F.col("text")), F.col("line_no"))).alias("first_text"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def triage_files(landing_files: DataFrame, decoded: DataFrame, malformed_xml: DataFrame) -> DataFrame:
    """``file_id, format, status, reason`` for every landing file.

    ``decoded`` holds the decoded lines with their file's ``format``; ``malformed_xml`` lists
    the ``file_id`` of XML files that are not one well-formed document.
    """
    files = discover_files(landing_files).select("file_id", "ext", "format")
    stats = _first_line_stats(decoded)
    bad_xml = malformed_xml.select("file_id").distinct().withColumn("_bad_xml", F.lit(True))
    f = files.join(stats, "file_id", "left").join(bad_xml, "file_id", "left")
    line1 = F.col("line1")
    first_json = F.ltrim(F.regexp_replace(F.col("first_text"), "^(?U)\\s+", ""))
    reason = (
        F.when(F.col("format") == "skip", F.lit("unknown format"))
        .when(F.col("ext") == "xls", F.lit("xls is not supported"))
        .when((F.col("format") == "csv") & F.col("n_lines").isNull(), F.lit("no lines"))
        .when((F.col("format") == "csv") & (line1.isNull() | (line1 == F.lit(""))), F.lit("empty header"))
        .when((F.col("format") == "csv") & ~line1.rlike("[,;\\t]"), F.lit("no delimiter"))
        .when((F.col("format") == "json") & F.col("first_text").isNotNull()
              & ~(first_json.startswith("{") | first_json.startswith("[")), F.lit("not json"))
        .when((F.col("format") == "xml") & (F.coalesce(F.col("_bad_xml"), F.lit(False)) | F.col("n_lines").isNull()),
              F.lit("malformed xml"))
    )
    status = (F.when(F.col("format") == "skip", F.lit("skipped"))
              .when(F.col("ext") == "xls", F.lit("unsupported"))
              .when(reason.isNotNull(), F.lit("rejected"))
              .otherwise(F.lit("ok")))
    return f.select("file_id", "format", status.alias("status"), reason.alias("reason"))


def accepted_lines(decoded: DataFrame, triage: DataFrame, fmt: str) -> DataFrame:
    """Decoded lines of accepted files of one format."""
    ok = triage.where((F.col("status") == "ok") & (F.col("format") == fmt)).select("file_id")
    return decoded.where(F.col("format") == fmt).join(ok, "file_id", "left_semi")
