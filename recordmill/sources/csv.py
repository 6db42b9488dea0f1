"""CSV files: delimiter choice, quote-aware field split, long-form records.

Every line is parsed on its own, so the work spreads over all lines of all
files; each file's header reaches its lines through a join on ``file_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import dedupe_names, normalize_field_name

DELIMITERS = [",", ";", "\t"]


def _count_outside_quotes(text: Column, delim: str) -> Column:
    unquoted = F.regexp_replace(text, '"[^"]*"', "")
    return F.size(F.split(unquoted, delim.replace("\t", "\\t"), -1)) - F.lit(1)


def delimiter_of(header: Column) -> Column:
    """The candidate seen most often outside quotes; ties go comma, semicolon, tab."""
    c, s, t = (_count_outside_quotes(header, d) for d in DELIMITERS)
    return (F.when((c >= s) & (c >= t), F.lit(","))
            .when(s >= t, F.lit(";"))
            .otherwise(F.lit("\t")))


def _field_regex(delim: str) -> str:
    d = "\\t" if delim == "\t" else delim
    # A field starts at the line start or right after a delimiter; a quoted
    # field must end at a delimiter or the line end, anything else is read
    # up to the next delimiter.  Loops are unrolled and possessive so long
    # values do not recurse once per character.
    return f'(?:^|(?<={d}))("[^"]*+(?:""[^"]*+)*+"(?={d}|$)|[^{d}]*)(?:{d}|$)'


def split_fields(text: Column, delim: Column) -> Column:
    """Array of raw fields (quotes still on) of one line, honouring quotes."""
    expr = None
    for d in DELIMITERS:
        part = F.regexp_extract_all(text, F.lit(_field_regex(d)), 1)
        expr = F.when(delim == F.lit(d), part) if expr is None else expr.when(delim == F.lit(d), part)
    return expr


def unquote(field: Column) -> Column:
    """Remove wrapping double quotes; a doubled quote inside becomes one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field, '^"|"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def csv_headers(csv_lines: DataFrame) -> DataFrame:
    """Per accepted CSV file: ``file_id, delimiter, raw_names, fields, header_fields``."""
    header = csv_lines.where(F.col("line_no") == 1).select("file_id", F.col("text").alias("header"))
    header = header.withColumn("delimiter", delimiter_of(F.col("header")))
    raw = F.transform(split_fields(F.col("header"), F.col("delimiter")), unquote)
    return header.select(
        "file_id", "delimiter",
        raw.alias("raw_names"),
        dedupe_names(F.transform(raw, normalize_field_name)).alias("fields"),
        F.size(raw).cast("int").alias("header_fields"),
    )


def csv_data_lines(csv_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Non-empty data lines with their parsed values and their header."""
    data = csv_lines.where((F.col("line_no") > 1) & (F.col("text") != F.lit("")))
    data = data.join(headers.select("file_id", "delimiter", "fields"), "file_id")
    return data.withColumn("values", F.transform(split_fields(F.col("text"), F.col("delimiter")), unquote))


def csv_rows(csv_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Records of accepted CSV files, one row each: ``file_id, record_no, entries`` (an array of field and value).

    Short rows get '' for the missing fields and extra values are dropped. Values are kept exactly as written.
    """
    value = lambda i: F.coalesce(F.get("values", i), F.lit(""))
    return csv_data_lines(csv_lines, headers).select(
        "file_id", F.col("line_no").cast("int").alias("record_no"),
        F.transform("fields", lambda f, i: F.struct(f.alias("field"), value(i).alias("value"))).alias("entries"))


def scan_csv(csv_lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Long-form records of accepted CSV files.

    One row per (record, header field); short rows get '' for the missing
    fields and extra values are dropped.  Values are kept exactly as written.
    """
    headers = headers if headers is not None else csv_headers(csv_lines)
    return csv_rows(csv_lines, headers).select("file_id", "record_no", F.inline("entries"))


def ragged_lines(csv_lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data lines whose field count differs from the header's: ``file_id, line_no, text``."""
    headers = headers if headers is not None else csv_headers(csv_lines)
    data = csv_data_lines(csv_lines, headers)
    return data.where(F.size("values") != F.size("fields")).select("file_id", "line_no", "text")
