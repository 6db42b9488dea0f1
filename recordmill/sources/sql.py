"""SQL dump files: rows of ``INSERT INTO name (cols) VALUES (...), (...);``.

Lines are tokenised with one quote-aware regular expression, after lines that
a quoted value or comment runs across have been joined; statement ends,
parenthesis depth and value separators are then counted in reading order with
running sums, so statements may span lines and a very large statement is never
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import normalize_field_name
from ..functions.text import cap_length
from ..operators.running import running_sums
from ..operators.split_lines import join_split_lines
from ..session import materialize

# Comments, and values and names in quotes; a doubled quote stands for one, a backslash for itself.
# But where a value cannot end, because no separator follows, a quote after a backslash is part of it.
ESCAPED = "(?<=\\\\)'(?!'|\\s*(?:[,);]|--|/\\*|$))"
QUOTED = f"(?s)--[^\\n]*+|/\\*.*?\\*/|'[^']*+(?:(?:''|{ESCAPED})[^']*+)*+'|\"[^\"]*+(?:\"\"[^\"]*+)*+\"|`[^`]*+`"
# The same, punctuation, and bare words.
TOKEN = QUOTED + "|[(),;]|[^\\s(),;'\"`]+"
OPENERS = ["'", '"', "`", "/*"]


def _open_after(text: Column) -> Column:
    """Which of ``OPENERS`` is open after the text (from 1), or 0."""
    first = F.regexp_extract(F.regexp_replace(text, QUOTED, " "), "['\"`]|/\\*", 0)
    return F.array_position(F.array(*[F.lit(o) for o in OPENERS]), first).cast("int")


def _unquote_name(tok):
    return F.regexp_replace(F.regexp_replace(tok, '^[`"]|[`"]$', ""), '""', '"')


def _value_text(tok):
    inner = F.substring(tok, F.lit(2), F.length(tok) - 2)
    return (F.when(tok.startswith("'"), F.regexp_replace(inner, "\\\\'(?!')|''", "'"))
            .when(tok.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
            .when(F.upper(tok) == "NULL", F.lit(""))
            .otherwise(tok))


def sql_tokens(sql_lines: DataFrame) -> DataFrame:
    toks = materialize(join_split_lines(sql_lines, _open_after, OPENERS, alone=3)).select(
        "file_id", "line_no",
        F.posexplode(F.regexp_extract_all(F.col("text"), F.lit(TOKEN), 0)).alias("pos", "tok"))
    toks = toks.where(~F.col("tok").startswith("--") & ~F.col("tok").startswith("/*"))
    toks = materialize(running_sums(toks, ["file_id"], ["line_no", "pos"], {
        "stmt": F.when(F.col("tok") == ";", 1).otherwise(0),
        "ordinal": F.lit(1),
        "depth_all": F.when(F.col("tok") == "(", 1).when(F.col("tok") == ")", -1).otherwise(0),
    }, inclusive=False))
    # Token position inside its statement.
    starts = toks.groupBy("file_id", "stmt").agg(F.min("ordinal").alias("stmt_start"))
    toks = toks.join(starts, ["file_id", "stmt"]).withColumn("idx", F.col("ordinal") - F.col("stmt_start"))
    heads = toks.where(F.col("idx") < 4).groupBy("file_id", "stmt").agg(
        F.max(F.when(F.col("idx") == 0, F.upper("tok"))).alias("t0"),
        F.max(F.when(F.col("idx") == 1, F.upper("tok"))).alias("t1"),
        F.max(F.when(F.col("idx") == 3, F.col("tok"))).alias("t3"))
    inserts = heads.where((F.col("t0") == "INSERT") & (F.col("t1") == "INTO") & (F.col("t3") == "(")).select(
        "file_id", "stmt")
    depth0 = toks.groupBy("file_id", "stmt").agg(F.min_by("depth_all", "ordinal").alias("depth_at_start"))
    toks = (toks.join(inserts, ["file_id", "stmt"], "left_semi").join(depth0, ["file_id", "stmt"])
            .withColumn("depth", F.col("depth_all") - F.col("depth_at_start")))
    toks = toks.withColumn("group_open", (F.col("tok") == "(") & (F.col("depth") == 0))
    # The value list ends at the next word: what follows ON CONFLICT, AS or SELECT is no tuple.
    outside = (F.col("depth") == 0) & (F.col("idx") > 3) & ~F.col("tok").isin("(", ")", ",", ";")
    ends = toks.where(outside & (F.upper("tok") != "VALUES")).groupBy("file_id", "stmt").agg(F.min("idx").alias("list_end"))
    toks = toks.join(ends, ["file_id", "stmt"], "left").withColumn(
        "is_tuple", F.col("group_open") & (F.col("idx") > 3) & (F.col("idx") < F.coalesce("list_end", F.col("idx") + 1)))
    toks = running_sums(toks, ["file_id"], ["line_no", "pos"], {
        "grp": F.when(F.col("group_open"), 1).otherwise(0),
        "tuple_no": F.when(F.col("is_tuple"), 1).otherwise(0),
        "commas": F.when((F.col("tok") == ",") & (F.col("depth") == 1), 1).otherwise(0),
    }, inclusive=True)
    return toks


def scan_sql(sql_lines: DataFrame) -> DataFrame:
    """Long-form records of SQL dump files.

    record_no is the tuple's ordinal in the file across all INSERT
    statements; a short tuple leaves '' in its last columns, extra values are
    dropped, unquoted NULL gives '', values are capped at 10,000 characters.
    Of columns with one normalised name the last counts.
    """
    toks = materialize(sql_tokens(sql_lines))
    in_group = toks.where((F.col("depth") == 1) & ~F.col("tok").isin(",", "(", ")"))
    group_start = toks.where(F.col("group_open")).select(
        "file_id", "grp", "stmt", F.col("idx").alias("open_idx"), "is_tuple", "tuple_no",
        F.col("commas").alias("commas_at_open"))
    vals = in_group.join(group_start.select("file_id", "grp", "commas_at_open"), ["file_id", "grp"]).withColumn(
        "slot", F.col("commas") - F.col("commas_at_open"))
    columns = (vals.join(group_start.where(F.col("open_idx") == 3).select("file_id", "grp"), ["file_id", "grp"],
                         "left_semi")
               .groupBy("file_id", "stmt", normalize_field_name(_unquote_name(F.col("tok"))).alias("field"))
               .agg(F.max("slot").alias("slot")))
    tuples = group_start.where("is_tuple").select("file_id", "stmt", "grp", "tuple_no")
    values = (vals.join(tuples.select("file_id", "grp"), ["file_id", "grp"], "left_semi")
              .groupBy("file_id", "grp", "slot").agg(F.min_by("tok", F.struct("line_no", "pos")).alias("tok")))
    cells = tuples.join(columns, ["file_id", "stmt"]).join(values, ["file_id", "grp", "slot"], "left")
    return cells.select("file_id", F.col("tuple_no").cast("int").alias("record_no"), "field",
                        cap_length(F.coalesce(_value_text(F.col("tok")), F.lit(""))).alias("value"))


def raw_sql_columns(sql_lines: DataFrame) -> DataFrame:
    """``file_id, raw_field`` of every dump column name (quotes removed)."""
    toks = sql_tokens(sql_lines)
    opens = toks.where(F.col("group_open") & (F.col("idx") == 3)).select("file_id", "grp")
    return (toks.where((F.col("depth") == 1) & ~F.col("tok").isin(",", "(", ")"))
            .join(opens, ["file_id", "grp"], "left_semi")
            .select("file_id", _unquote_name(F.col("tok")).alias("raw_field")))
