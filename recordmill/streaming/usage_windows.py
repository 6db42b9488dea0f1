"""Hourly request counts per API key from the request stream.

A row counts in its clock hour of ``ts`` only if it arrived (``logged_at``)
before the hour's end plus two hours; later rows are counted as dropped. The
test is applied per row, so neither the order of the files nor their split into
micro-batches changes the result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_folder

LATENESS = "2 hours"


def window_counts(requests: DataFrame) -> DataFrame:
    """The counts for a table of requests; copies of a request_id count once."""
    start = F.date_trunc("hour", F.col("ts"))
    on_time = F.col("logged_at") < start + F.expr(f"INTERVAL 1 HOUR + INTERVAL {LATENESS}")
    return requests.dropDuplicates(["request_id"]).groupBy("api_key", start.alias("window_start")).agg(
        F.sum(F.when(on_time, 1).otherwise(0)).cast("bigint").alias("requests"),
        F.sum(F.when(on_time & (F.col("endpoint") == "/query"), 1).otherwise(0)).cast("bigint").alias("searches"),
        F.sum(F.when(~on_time, 1).otherwise(0)).cast("bigint").alias("dropped"))


def run_usage_windows(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Take in the request files that have arrived and return the counts over all of them.

    ``requests.parquet`` may be one file or a folder that grows. Each
    micro-batch adds its rows to a store below the session's checkpoint folder,
    by day. Progress is kept under a name that depends on ``folder`` only, so a
    later or restarted run reads new files alone; a batch that is written twice
    after a failure changes nothing, because copies count once. The stream takes a
    path once, so a file that was replaced since is read again afterwards, and only
    the rows of its present version count.
    """
    path = f"{folder.rstrip('/')}/requests.parquet"
    name = f"usage-windows-{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    store = job_folder(spark, "recordmill", "streams", name, "rows")
    columns = ["request_id", "api_key", "endpoint", "ts", "logged_at"]

    version = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("changed")]

    def add(batch: DataFrame, _: int) -> None:
        (batch.select(*columns, "file", "changed", F.to_date("ts").alias("day")).dropDuplicates(["request_id", "file", "changed"])
         .write.mode("append").partitionBy("day").parquet(store))

    schema = spark.read.parquet(path).schema
    # As a pattern the path may name a single file; a plain path must be a folder.
    query = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(f"{path[:-1]}[t]")
             .select(*columns, *version)
             .writeStream.foreachBatch(add).trigger(availableNow=True)
             .option("checkpointLocation", job_folder(spark, "recordmill", "streams", name, "progress")).start())
    query.awaitTermination()
    present = spark.read.parquet(path)
    files = present.select(*version).distinct()
    taken = spark.read.parquet(store).select("file", "changed").distinct()
    replaced = [r["file"] for r in files.join(taken, ["file", "changed"], "left_anti").join(taken, "file", "left_semi").collect()]
    if replaced:
        add(present.select(*columns, *version).where(F.col("file").isin(replaced)), -1)
    stored = spark.read.parquet(store)
    outdated = stored.select("file", "changed").distinct().join(files.withColumnRenamed("changed", "now"), "file").where(
        "changed != now").select("file", "changed")
    return window_counts(stored.join(outdated, ["file", "changed"], "left_anti").select(*columns)).where(F.col("requests") > 0)
