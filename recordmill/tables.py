"""Reading the service's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_FILES = "landing_files"
LANDING_LINES = "landing_lines"
MASTER_RECORDS = "master_records"
USERS = "users"
API_KEYS = "api_keys"
CREDITS = "credits"
USAGE_LOGS = "usage_logs"
REQUESTS = "requests"
SIGNUPS = "signups"
TOPUPS = "topups"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_evolving_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The same for a table that gained columns over time: all columns that any part file has."""
    return spark.read.option("mergeSchema", "true").parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the tables of one folder.

    The tables hold UTC instants, so the session's dates and hours are set to UTC.
    """

    def __init__(self, spark: SparkSession, folder: str):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        read = read_evolving_table if name == MASTER_RECORDS else read_table
        return read(self.spark, self.folder, name)
