"""Erasing people from the stored tables, under every key they have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

KEY_ENTRY = r'("key"\s*:\s*)"(?:[^"\\]|\\.)*"'


def without_keys(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """The rows of master data or of a new load that belong to nobody in ``erased``."""
    return rows.join(erased.select("canonical_key"), "canonical_key", "left_anti").select(*rows.columns)


def erase_from_log(logs: DataFrame, erased: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The usage log with erased keys blanked in ``query_params``, and ``canonical_key, log_rows`` of those found.

    No row is dropped, since all were charged.
    """
    # Searches look up no key. They get different stand-ins, or one task would join them all.
    key = F.coalesce(F.get_json_object("query_params", "$.key"), F.concat(F.lit("none "), F.xxhash64("id")))
    found = materialize(logs.withColumn("_key", key).join(
        erased.select(F.col("canonical_key").alias("_key"), F.lit(True).alias("_erased")), "_key", "left"))
    counts = found.where("_erased").groupBy(F.col("_key").alias("canonical_key")).agg(F.count("*").alias("log_rows"))
    blanked = F.when(F.col("_erased"), F.regexp_replace("query_params", KEY_ENTRY, '$1""')).otherwise(F.col("query_params"))
    return found.withColumn("query_params", blanked).select(*logs.columns), counts


def erasure_report(erased: DataFrame, master: DataFrame, new_rows: DataFrame, log_counts: DataFrame) -> DataFrame:
    """What each erased key had: its rows in the master table, whether the landing files hold it, and its rows in the log."""
    stored = master.groupBy("canonical_key").agg(F.count("*").alias("master_rows"))
    landing = new_rows.select("canonical_key", F.lit(True).alias("in_landing")).distinct()
    joined = erased
    for part in (stored, landing, log_counts):
        joined = joined.join(part, "canonical_key", "left")
    return joined.select("canonical_key", "person_key", F.coalesce("master_rows", F.lit(0)).alias("master_rows"),
                         F.coalesce("in_landing", F.lit(False)).alias("in_landing"), F.coalesce("log_rows", F.lit(0)).alias("log_rows"))
