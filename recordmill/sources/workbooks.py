"""Spreadsheet workbooks: every sheet's rows as records, aligned by header name."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import xlsx
from ..functions.names import dedupe_names, normalize_field_name

for _module in (sys.modules[__name__], xlsx):
    cloudpickle.register_pickle_by_value(_module)

ROWS_PER_BATCH = 10_000


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file_id", "sheet", "row", "header", "cells", "problem"]
    for batch in batches:
        for file_id, content in zip(batch["file_id"], batch["content"]):
            out, header, sheet = [], None, None
            try:
                for sheet_no, row, cells in xlsx.read_rows(content):
                    if sheet_no != sheet:
                        sheet, header = sheet_no, cells
                        out.append((file_id, sheet, row, header, None, None))
                    else:
                        out.append((file_id, sheet, row, header, cells, None))
                    if len(out) >= ROWS_PER_BATCH:
                        yield pd.DataFrame(out, columns=columns)
                        out = []
            except Exception as error:  # whatever is wrong with a file, the others are read
                out.append((file_id, None, None, None, None, f"{type(error).__name__}: {error}"[:200]))
            yield pd.DataFrame(out, columns=columns)


def workbook_rows(workbooks: DataFrame) -> DataFrame:
    """``file_id, sheet, row, header, cells, problem`` for every non-blank row of ``workbooks`` (``file_id, content``).

    A sheet's first row is its header and has no ``cells``. A file that cannot be
    read, such as one in the old binary format or one that is cut off, has a row
    with its ``problem``; rows read before it was met do not count.
    """
    return workbooks.select("file_id", "content").mapInPandas(
        _read, "file_id long, sheet int, row int, header array<string>, cells array<string>, problem string")


def workbook_problems(rows: DataFrame) -> DataFrame:
    """``file_id, problem`` of every unreadable workbook."""
    return rows.where(F.col("problem").isNotNull()).select("file_id", "problem")


def scan_workbooks(rows: DataFrame) -> DataFrame:
    """Long-form records of readable workbooks: ``file_id, record_no, field, value``.

    ``record_no`` numbers a workbook's records sheet by sheet, in tab order. Names
    are normalised, repeated ones numbered; cells without a header are dropped, and
    short rows get ''.
    """
    good = rows.join(workbook_problems(rows), "file_id", "left_anti")
    records = good.where(F.col("cells").isNotNull())
    sheets = records.groupBy("file_id", "sheet").agg(F.max("row").alias("last")).groupBy("file_id").agg(
        F.map_from_entries(F.collect_list(F.struct("sheet", "last"))).alias("last"))
    # Row numbers are unique within a sheet, so the rows of the sheets before shift them; no workbook is sorted.
    before = F.aggregate(F.filter(F.map_entries("last"), lambda e: e["key"] < F.col("sheet")), F.lit(0), lambda total, e: total + e["value"])
    return _named(records.join(sheets, "file_id").withColumn("record_no", (F.col("row") + before).cast("int"))).select(
        "file_id", "record_no", "field", F.coalesce(F.get("cells", F.col("pos")), F.lit("")).alias("value"))


def workbook_fields(rows: DataFrame) -> DataFrame:
    """``file_id, field`` of every header cell, also of sheets without records."""
    good = rows.join(workbook_problems(rows), "file_id", "left_anti")
    return _named(good.where(F.col("cells").isNull())).select("file_id", "field")


def _named(rows: DataFrame) -> DataFrame:
    """One row per header cell with a name: its place ``pos`` and its ``field``."""
    names = F.transform("header", normalize_field_name)
    fields = F.arrays_zip(names.alias("name"), dedupe_names(names).alias("field"))
    return rows.select("*", F.posexplode(fields).alias("pos", "named")).where("named.name != ''").select("*", "named.field")
