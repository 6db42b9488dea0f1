"""Publishing the tables of a run together.

A run writes its tables below a folder of its own. They become visible when one
small file is added to the list of runs, so a reader sees all of them or none, and
a run that fails leaves the runs before it in place. Nothing is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN = "number long, folder string, label string, published_at timestamp"


class Publication:
    """The published runs below one folder, written by one job at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def runs(self) -> list:
        """The list of runs (``number, folder, label``), oldest first. It has one small row for each run."""
        try:
            listed = self.spark.read.schema(RUN).parquet(f"{self.root}/runs")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        # Of two runs that took the same number, the one listed first counts.
        first = F.row_number().over(Window.partitionBy("number").orderBy("published_at", "folder"))
        return listed.withColumn("place", first).where("place = 1").orderBy("number").collect()

    def publish(self, tables: dict[str, DataFrame], label: str = "", number: int | None = None) -> str:
        """Write the tables, then list the run; return its folder."""
        folder = f"{self.root}/tables/{uuid.uuid4().hex}"
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}")
        if number is None:
            number = max((r["number"] for r in self.runs()), default=0) + 1
        entry = self.spark.range(1, numPartitions=1).select(
            F.lit(number).cast("long").alias("number"), F.lit(folder).alias("folder"), F.lit(label).alias("label"),
            F.current_timestamp().alias("published_at"))
        entry.write.mode("append").parquet(f"{self.root}/runs")
        return folder

    def latest(self, name: str) -> DataFrame | None:
        """A table of the newest run; None before the first."""
        runs = self.runs()
        return self.spark.read.parquet(f"{runs[-1]['folder']}/{name}") if runs else None

    def every(self, name: str) -> DataFrame | None:
        """A table over all runs, with the columns of any and the ``label`` of each row's run; None before the first."""
        runs = self.runs()
        if not runs:
            return None
        labels = F.create_map(*[F.lit(x) for r in runs for x in (r["folder"].rpartition("/")[2], r["label"])])
        run = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -3)
        tables = self.spark.read.option("mergeSchema", "true").parquet(*[f"{r['folder']}/{name}" for r in runs])
        return tables.withColumn("label", F.element_at(labels, run))
