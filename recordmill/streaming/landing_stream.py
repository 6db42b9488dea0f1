"""Consolidating landing files as they arrive, adding only people that are not known yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import records as rec
from ..operators.master import MASTER_CORE
from ..plans.consolidate import LandingScan, quarantine
from ..session import job_folder, materialize
from ..sinks.publication import Publication
from ..tables import Tables


def new_records(scan: LandingScan, known: DataFrame) -> DataFrame:
    """The first record of every key that is not in ``known``, with the time its file arrived and its ``file_id``.

    Files count in the order (modified_at, path), records of a file by their number.
    """
    arrived = scan.landing_files.select("file_id", F.col("modified_at").alias("ingest_timestamp"), "path")
    order = F.struct("ingest_timestamp", "path", "file_id", "record_no")
    first = scan.wide.join(arrived, "file_id").groupBy("canonical_key").agg(
        F.min_by(F.struct("ingest_timestamp", F.col("file_id").alias("source_file"), "values"), order).alias("r"))
    first = first.join(known, "canonical_key", "left_anti").select("canonical_key", "r.*")
    rows = rec.widen(first, scan.names, ["canonical_key", "ingest_timestamp", "source_file"], ("file_id",))
    return rows.withColumnRenamed("source_file", "file_id")


def consolidate_arrivals(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Read the files listed in ``landing_files`` since the last run; return all rows appended so far.

    Each micro-batch publishes its new rows, its quarantine and its files under its
    own number, so a batch that Spark repeats after a stop is recognised. A file that
    is listed again is skipped. Rows keep every field of their files; earlier rows
    read NULL for fields that came later. Progress is kept under ``name`` below the
    session's checkpoint folder.
    """
    t = Tables(spark, folder)
    publication = Publication(spark, job_folder(spark, "recordmill", "streams", name, "appended"))
    path = f"{folder.rstrip('/')}/landing_files.parquet"

    def append(batch: DataFrame, number: int) -> None:
        if any(r["number"] == number + 1 for r in publication.runs()):
            return
        known, done = t.master_records.select("canonical_key"), publication.every("files")
        if done is not None:
            batch = batch.join(done.select("file_id"), "file_id", "left_anti")
            known = known.unionByName(publication.every("rows").select("canonical_key"))
        files = materialize(batch)
        lines = t.landing_lines.join(files.select("file_id"), "file_id", "left_semi")
        scan = LandingScan(files, lines)
        publication.publish({"rows": new_records(scan, known), "quarantine": quarantine(scan), "files": files}, str(number), number + 1)

    # As a pattern the path may name a single file; a plain path must be a folder.
    query = (spark.readStream.schema(t.landing_files.schema).option("maxFilesPerTrigger", max_files_per_trigger)
             .parquet(f"{path[:-1]}[t]").writeStream.foreachBatch(append).trigger(availableNow=True)
             .option("checkpointLocation", job_folder(spark, "recordmill", "streams", name, "progress")).start())
    query.awaitTermination()
    rows = publication.every("rows")
    if rows is None:
        text = [F.lit("").alias(c) for c in MASTER_CORE if c != "ingest_timestamp"]
        return spark.range(0).select(*text, F.current_timestamp().alias("ingest_timestamp"), F.col("id").alias("file_id"))
    return rows.drop("label")
