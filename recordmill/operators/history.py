"""The history of every master record: its versions, when each held, and what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def change_history(master: DataFrame) -> DataFrame:
    """One row per change of a record: ``canonical_key, valid_from, valid_to, changed``.

    A key's state at one ``ingest_timestamp`` is a version; of differing rows
    with the same time the lowest counts, column by column, NULL first. A version
    like the one before it is no change; NULL and '' are alike. ``valid_to`` is
    NULL for the current version, and ``changed`` is empty for the first.
    """
    columns = [c for c in master.columns if c not in ("canonical_key", "ingest_timestamp")]
    # Copies of a version are reduced before the shuffle, so repeated loads of one key add little.
    versions = master.groupBy("canonical_key", "ingest_timestamp").agg(
        F.min(F.struct(*columns)).alias("state")).withColumn(
        "state", F.struct(*[F.coalesce(F.col(f"state.{c}").cast("string"), F.lit("")).alias(c) for c in columns]))
    by_time = Window.partitionBy("canonical_key").orderBy("ingest_timestamp")
    compared = versions.withColumn("before", F.lag("state").over(by_time))
    differing = F.filter(F.array(*[F.when(F.col(f"state.{c}") != F.col(f"before.{c}"), F.lit(c)) for c in sorted(columns)]),
                         lambda c: c.isNotNull())
    changes = compared.select("canonical_key", F.col("ingest_timestamp").alias("valid_from"), F.col("before").isNull().alias("first"),
                              F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(differing).alias("changed"))
    changes = changes.where(F.col("first") | (F.size("changed") > 0))
    next_change = F.lead("valid_from").over(Window.partitionBy("canonical_key").orderBy("valid_from"))
    return changes.select("canonical_key", "valid_from", next_change.alias("valid_to"), "changed")
