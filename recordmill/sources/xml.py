"""XML files whose root's children are contact records, whatever their tag.

Lines that a tag, comment or CDATA section runs across are joined first. Tags
are then counted in reading order with a running depth, so each child of
the root becomes its own small fragment; only fragments are parsed, never
a whole file.  A file is well formed when its depth returns to zero exactly
once at the end, it has one root whose closing tag matches, nothing but
white space sits outside the root, and every fragment parses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import normalize_field_name
from ..functions.xmlrec import parse_xml_fragment
from ..operators.running import running_sums
from ..operators.split_lines import join_split_lines
from ..session import materialize

MARKUP = ("(?s)<!--.*?-->|<!\\[CDATA\\[.*?\\]\\]>|<\\?.*?\\?>|<!DOCTYPE[^\\[>]*+(?:\\[.*?\\]\\s*+)?>"
          "|<(?!!--|!\\[CDATA\\[|\\?|!DOCTYPE)[^>\"']*+(?:(?:\"[^\"]*+\"|'[^']*+')[^>\"']*+)*+>")
TOKEN = MARKUP + "|[^<]+|<"
# Texts that leave a construct open: comment, CDATA, instruction, document type, tag, and tag in either quote.
OPENERS = ["<!--", "<![CDATA[", "<?", "<!DOCTYPE[", "<x ", '<x "', "<x '"]


def _open_after(text: Column) -> Column:
    """Which of ``OPENERS`` is open after the text (from 1), or 0."""
    rest = F.regexp_extract(F.regexp_replace(text, MARKUP, ""), "(?s)<.*", 0)
    quote = F.regexp_extract(F.regexp_replace(rest, "\"[^\"]*+\"|'[^']*+'", ""), "[\"']", 0)
    return (F.when(rest == "", 0).when(rest.startswith("<!--"), 1).when(rest.startswith("<![CDATA["), 2)
            .when(rest.startswith("<?"), 3).when(rest.rlike("^<!DOCTYPE[^\\[]*\\["), 4)
            .when(quote == '"', 6).when(quote == "'", 7).otherwise(5))


def _tokens(xml_lines: DataFrame) -> DataFrame:
    toks = materialize(join_split_lines(xml_lines, _open_after, OPENERS)).select(
        "file_id", "line_no",
        F.posexplode(F.regexp_extract_all(F.concat(F.col("text"), F.lit("\n")), F.lit(TOKEN), 0)).alias("pos", "tok"))
    is_tag = F.col("tok").startswith("<") & ~F.col("tok").startswith("<!") & ~F.col("tok").startswith("<?")
    closing = is_tag & F.col("tok").startswith("</")
    self_closing = is_tag & F.col("tok").endswith("/>")
    opening = is_tag & ~closing & ~self_closing
    toks = toks.withColumns({
        "opening": opening, "closing": closing, "element": opening | self_closing,
        "tag": F.when(is_tag, F.regexp_extract("tok", "^</?([^\\s/>]+)", 1)),
    })
    toks = running_sums(toks, ["file_id"], ["line_no", "pos"], {
        "depth": F.when(F.col("opening"), 1).when(F.col("closing"), -1).otherwise(0)}, inclusive=False)
    # record = number of root children started so far (children open at depth 1)
    return running_sums(toks, ["file_id"], ["line_no", "pos"], {
        "record": F.when(F.col("element") & (F.col("depth") == 1), 1).otherwise(0)}, inclusive=True)


def xml_fragments(xml_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed record fragments, per-file well-formedness).

    Fragments: ``file_id, record_no, parsed``.  Files: ``file_id, well_formed``.
    """
    toks = materialize(_tokens(xml_lines))
    inside = toks.where((F.col("depth") >= 2) | ((F.col("depth") == 1) & F.col("element")))
    frags = inside.groupBy("file_id", "record").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "pos", "tok"))),
                                 lambda s: s["tok"]), "").alias("text"))
    # Each fragment is parsed behind the entities that its file declares.
    declared = toks.where((F.col("depth") == 0) & F.col("tok").startswith("<!DOCTYPE") & F.col("tok").contains("<!ENTITY"))
    declared = declared.groupBy("file_id").agg(F.min("tok").alias("declared"))
    frags = frags.join(declared, "file_id", "left").withColumn("text", F.concat(F.coalesce("declared", F.lit("")), "text"))
    frags = frags.select("file_id", F.col("record").cast("int").alias("record_no"),
                         parse_xml_fragment(F.col("text")).alias("parsed"))
    top = toks.where(F.col("depth") == 0)
    stats = toks.groupBy("file_id").agg(
        F.sum(F.when(F.col("opening") | F.col("closing"), F.when(F.col("opening"), 1).otherwise(-1))
              .otherwise(0)).alias("final"),
        F.min(F.col("depth") + F.when(F.col("opening"), 1).when(F.col("closing"), -1).otherwise(0)).alias("lowest"),
    )
    root = top.groupBy("file_id").agg(
        F.sum(F.when(F.col("element"), 1).otherwise(0)).alias("n_roots"),
        F.sum(F.when(~F.col("element") & ~F.col("tok").startswith("<")
                     & (F.regexp_replace("tok", "(?U)\\s", "") != ""), 1).otherwise(0)).alias("stray_text"),
        F.min_by("tag", F.when(F.col("element"), F.struct("line_no", "pos"))).alias("root_tag"),
    )
    root_close = toks.where(F.col("closing") & (F.col("depth") == 1)).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_root_close"), F.first("tag").alias("close_tag"))
    bad_frags = frags.groupBy("file_id").agg(F.sum(F.when(F.col("parsed.ok"), 0).otherwise(1)).alias("bad"))
    files = (stats.join(root, "file_id", "left").join(root_close, "file_id", "left")
             .join(bad_frags, "file_id", "left"))
    well = ((F.col("final") == 0) & (F.col("lowest") >= 0) & (F.col("n_roots") == 1) & (F.col("stray_text") == 0)
            & (F.col("n_root_close") == 1) & (F.col("close_tag") == F.col("root_tag"))
            & (F.coalesce(F.col("bad"), F.lit(0)) == 0))
    return frags, files.select("file_id", F.coalesce(well, F.lit(False)).alias("well_formed"))


def records_from_fragments(frags: DataFrame, files: DataFrame) -> DataFrame:
    """Long-form records from parsed fragments of well-formed files.

    A root whose children are all leaves with distinct tags is one record. The
    texts of a tag that a record repeats become one JSON array.
    """
    frags = frags.join(files.where("well_formed").select("file_id"), "file_id", "left_semi")
    shape = frags.groupBy("file_id").agg(
        F.bool_and("parsed.is_leaf").alias("all_leaves"),
        F.count(F.lit(1)).alias("n"), F.count_distinct("parsed.tag").alias("n_tags"))
    flat_root = shape.where(F.col("all_leaves") & (F.col("n") == F.col("n_tags"))).select(
        "file_id", F.lit(True).alias("flat_root"))
    frags = frags.join(flat_root, "file_id", "left")
    fields = frags.select(
        "file_id", F.when(F.col("flat_root"), F.lit(1)).otherwise(F.col("record_no")).cast("int").alias("record_no"),
        F.col("record_no").alias("part"), F.posexplode("parsed.fields").alias("pos", "f"))
    texts = F.transform(F.array_sort(F.collect_list(F.struct("part", "pos", "f.value"))), lambda s: s["value"])
    return (fields.groupBy("file_id", "record_no", normalize_field_name(F.col("f.field")).alias("field"))
            .agg(texts.alias("texts"))
            .select("file_id", "record_no", "field",
                    F.when(F.size("texts") == 1, F.get("texts", F.lit(0))).otherwise(F.to_json("texts")).alias("value")))
