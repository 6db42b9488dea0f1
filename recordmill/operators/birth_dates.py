"""Birth dates in mixed formats, with the order of day and month worked out file by file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR_FIRST = "^([0-9]{4})([-/])([0-9]{2})\\2([0-9]{2})$"
YEAR_LAST = "^([0-9]{2})-([0-9]{2})-([0-9]{4})$"


def _date(year: Column, month: Column, day: Column) -> Column:
    """The date, or NULL if the calendar has no such day."""
    return F.try_to_timestamp(F.concat_ws("-", year, month, day), F.lit("yyyy-MM-dd")).cast("date")


def parse_birth_dates(records: DataFrame) -> DataFrame:
    """``file_id, record_no, dob, birth_date, status`` for the records of every file that has a ``dob`` field.

    ``records`` are long-form records with resolved field names. A date such as
    03-04-1990 takes the order that the file's other dates prove; without proof,
    or with proof of both orders, it is ambiguous.
    """
    dob = F.when(F.col("field") == "dob", F.coalesce("value", F.lit("")))
    rows = records.groupBy("file_id", "record_no").agg(F.max(dob).alias("dob"))
    text = F.regexp_replace("dob", "(?U)^\\s+|\\s+$", "")
    part = lambda i: F.regexp_extract("text", YEAR_LAST, i)
    read = rows.withColumn("text", text).select(
        "file_id", "record_no", "dob", "text",
        _date(F.regexp_extract("text", YEAR_FIRST, 1), F.regexp_extract("text", YEAR_FIRST, 3),
              F.regexp_extract("text", YEAR_FIRST, 4)).alias("plain"),
        _date(part(3), part(2), part(1)).alias("day_first"), _date(part(3), part(1), part(2)).alias("month_first"))
    only_day = F.col("day_first").isNotNull() & F.col("month_first").isNull()
    only_month = F.col("month_first").isNotNull() & F.col("day_first").isNull()
    files = read.groupBy("file_id").agg(F.count("dob").alias("n"), F.max(F.coalesce(only_day, F.lit(False))).alias("has_day"),
                                        F.max(F.coalesce(only_month, F.lit(False))).alias("has_month")).where("n > 0").drop("n")
    both = F.col("day_first").isNotNull() & F.col("month_first").isNotNull() & (F.col("day_first") != F.col("month_first"))
    settled = F.when(F.col("has_day") & ~F.col("has_month"), F.col("day_first")).when(
        F.col("has_month") & ~F.col("has_day"), F.col("month_first"))
    date = F.when(both, settled).otherwise(F.coalesce("plain", "day_first", "month_first"))
    status = (F.when(F.coalesce("text", F.lit("")) == "", "empty").when(F.col("birth_date").isNotNull(), "ok")
              .when(both, "ambiguous").otherwise("invalid"))
    return read.join(files, "file_id").withColumn("birth_date", date).select(
        "file_id", "record_no", F.coalesce("dob", F.lit("")).alias("dob"), "birth_date", status.alias("status"))
