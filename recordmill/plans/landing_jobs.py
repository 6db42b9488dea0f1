"""Jobs over the landing folder, one per published result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsonrec import parse_json_record
from ..functions.names import normalize_field_name
from ..functions.text import clean_text, strip_white_space
from ..operators import records as rec
from ..sources import json as json_src
from ..sources import sql as sql_src
from ..sources import xml as xml_src
from .consolidate import LandingScan


def file_formats(scan: LandingScan) -> DataFrame:
    return scan.files.select("file_id", "path", "ext", "format", "source_rank")


def file_encodings(scan: LandingScan) -> DataFrame:
    return scan.encodings


def csv_delimiters(scan: LandingScan) -> DataFrame:
    return scan.csv_headers.select("file_id", "delimiter", "header_fields")


def json_lines_records(scan: LandingScan) -> DataFrame:
    return scan.json_line_records.select("file_id", "record_no", "field", "value")


def json_document_records(scan: LandingScan) -> DataFrame:
    return scan.json_document_records.select("file_id", "record_no", "field", "value")


def stringified_json(scan: LandingScan) -> DataFrame:
    return json_src.stringify_json(scan.json_parsed).select("file_id", "record_no", "field", "value")


def flattened_json(scan: LandingScan) -> DataFrame:
    """Flattened fields before name normalisation; the later value wins a clash."""
    raw = json_src.raw_flat_fields(scan.json_parsed)
    return raw.select("file_id", "record_no", F.col("raw_field").alias("field"), "value")


def raw_field_names(scan: LandingScan) -> DataFrame:
    """``raw_name, normalized, n_files`` over every raw field name seen."""
    csv_names = scan.csv_headers.select("file_id", F.explode("raw_names").alias("raw_name"))
    json_names = json_src.raw_flat_fields(scan.json_parsed).select("file_id", F.col("raw_field").alias("raw_name"))
    frags, files = scan.xml_layout
    xml_names = (frags.join(files.where("well_formed").select("file_id"), "file_id", "left_semi")
                 .select("file_id", F.explode("parsed.fields.field").alias("raw_name")))
    sql_names = sql_src.raw_sql_columns(scan.accepted("sql")).select("file_id", F.col("raw_field").alias("raw_name"))
    allnames = csv_names.unionByName(json_names).unionByName(xml_names).unionByName(sql_names).distinct()
    return allnames.groupBy("raw_name").agg(F.count(F.lit(1)).cast("bigint").alias("n_files")).select(
        "raw_name", normalize_field_name(F.col("raw_name")).alias("normalized"), "n_files")


def column_aliases(scan: LandingScan) -> DataFrame:
    """Every file's fields and their resolved names; those of a CSV file without records come from its header."""
    headers = scan.csv_headers.select("file_id", F.explode("fields").alias("field"))
    return rec.alias_map(scan.records.select("file_id", "field").unionByName(headers))


def identity_values(scan: LandingScan) -> DataFrame:
    return scan.normalized.where(F.col("field").isin("name", "first_name", "last_name", "email", "phone")).select(
        "file_id", "record_no", "field", "value")


def cleaned_lines(scan: LandingScan) -> DataFrame:
    return scan.decoded.select("file_id", F.col("line_no").cast("int"), clean_text(F.col("text")).alias("cleaned"))


def repair_json_text(text):
    """Close missing braces, then brackets, counted as raw characters."""
    t = strip_white_space(text)
    b = F.length(t) - F.length(F.regexp_replace(t, "\\{", "")) - (
        F.length(t) - F.length(F.regexp_replace(t, "\\}", "")))
    s = F.length(t) - F.length(F.regexp_replace(t, "\\[", "")) - (
        F.length(t) - F.length(F.regexp_replace(t, "\\]", "")))
    return F.concat(t, F.repeat(F.lit("}"), F.greatest(b, F.lit(0))), F.repeat(F.lit("]"), F.greatest(s, F.lit(0))))


def repaired_json(scan: LandingScan) -> DataFrame:
    c = scan.json_corrupt.withColumn("_r", repair_json_text(F.col("text")))
    c = c.withColumn("_p", parse_json_record(F.col("_r")))
    return c.select("file_id", "line_no", F.when(F.col("_p.kind") != "invalid", F.col("_r")).alias("repaired"))


def recovered_json(scan: LandingScan) -> DataFrame:
    c = scan.json_corrupt.withColumn("_r", repair_json_text(clean_text(F.col("text"))))
    c = c.select("file_id", F.col("line_no").alias("record_no"), parse_json_record(F.col("_r")).alias("parsed"))
    good = c.where(F.col("parsed.kind") == "object")
    fields = good.select("file_id", "record_no", F.posexplode("parsed.flat").alias("pos", "f")).select(
        "file_id", "record_no", "pos", normalize_field_name(F.col("f.field")).alias("field"),
        F.col("f.value").alias("value"))
    return fields.groupBy("file_id", "record_no", "field").agg(F.max_by("value", "pos").alias("value"))


def recovered_csv(scan: LandingScan) -> DataFrame:
    """Ragged CSV lines split on their first delimiter, ignoring quotes."""
    r = scan.csv_ragged
    t = F.col("text")
    delim = (F.when(t.contains(","), F.lit(","))
             .when(t.contains(";"), F.lit(";"))
             .when(t.contains("\t"), F.lit("\t"))
             .when(t.contains("|"), F.lit("|")))
    parts = F.when(delim == ",", F.split(t, ",", -1)).when(delim == ";", F.split(t, ";", -1)).when(
        delim == "\t", F.split(t, "\t", -1)).when(delim == "|", F.split(t, "\\|", -1))
    r = r.where(F.trim(t) != "").withColumn("_parts", parts).where(F.col("_parts").isNotNull())
    return r.select("file_id", F.col("line_no").cast("int"), F.posexplode("_parts").alias("pos", "part")).select(
        "file_id", "line_no", F.concat(F.lit("col_"), F.col("pos").cast("string")).alias("field"),
        clean_text(F.col("part")).alias("value"))


def required_fields(scan: LandingScan, required: list[str]) -> DataFrame:
    per = scan.resolved.groupBy("file_id", "record_no").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("m"))
    req = F.array(*[F.lit(r) for r in required]) if required else F.array().cast("array<string>")
    missing = F.filter(req, lambda f: F.coalesce(F.try_element_at("m", f), F.lit("")) == F.lit(""))
    return per.select("file_id", F.col("record_no").cast("int"), (F.size(missing) == 0).alias("is_valid"),
                      missing.alias("missing"))


def canonical_keys(scan: LandingScan) -> DataFrame:
    return scan.wide.select("file_id", "record_no", "canonical_key", "key_fields")


def value_classes(scan: LandingScan) -> DataFrame:
    r = scan.resolved.where(F.col("field").isin("name", "email", "phone", "dob"))
    v = F.trim(F.coalesce(F.col("value"), F.lit("")))
    has_letter = v.rlike("\\p{L}")
    classes = {
        "name": [("upper", has_letter & (v == F.upper(v))), ("lower", has_letter & (v == F.lower(v))),
                 ("no_space", (v != "") & ~v.contains(" ")), ("jr_suffix", F.lower(v).endswith("jr."))],
        "email": [("empty", v == ""), ("double_dot", v.contains("..")), ("space_after_at", v.contains("@ ")),
                  ("upper", v.rlike("\\p{Lu}"))],
        "phone": [("empty", v == ""), ("letters", has_letter), ("digits_7", v.rlike("^[0-9]{7}$")),
                  ("digits_10", v.rlike("^[0-9]{10}$")), ("digits_13", v.rlike("^[0-9]{13}$")),
                  ("leading_zero", v.startswith("0"))],
    }
    iso, slash, dashed = v.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), v.rlike("^[0-9]{4}/[0-9]{2}/[0-9]{2}$"), \
        v.rlike("^[0-9]{2}-[0-9]{2}-[0-9]{4}$")
    classes["dob"] = [("empty", v == ""), ("iso", iso), ("slash", slash), ("dashed", dashed),
                      ("other", (v != "") & ~iso & ~slash & ~dashed)]
    hits = F.lit(None).cast("array<string>")
    for field, cls in classes.items():
        arr = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in cls]), lambda x: x.isNotNull())
        hits = F.when(F.col("field") == field, arr).otherwise(hits)
    return (r.select("field", F.explode(hits).alias("class"))
            .groupBy("field", "class").agg(F.count(F.lit(1)).cast("bigint").alias("records")))


def distinct_people_estimate(scan: LandingScan, rsd: float = 0.005) -> DataFrame:
    w = scan.wide.where(F.col("format").isin("csv", "json", "xml", "sql"))
    return w.rollup("format").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.approx_count_distinct("canonical_key", rsd).cast("double").alias("distinct_estimate")).select(
        F.coalesce(F.col("format"), F.lit("all")).alias("format"), "records", "distinct_estimate")


def xml_records(scan: LandingScan) -> DataFrame:
    return scan.xml_records.select("file_id", "record_no", "field", "value")


def sql_records(scan: LandingScan) -> DataFrame:
    return scan.sql_records.select("file_id", "record_no", "field", "value")


def csv_records(scan: LandingScan) -> DataFrame:
    return scan.csv_records.select("file_id", "record_no", "field", "value")


def corrupt_lines(scan: LandingScan) -> DataFrame:
    return scan.json_corrupt.select("file_id", "line_no", "text")
