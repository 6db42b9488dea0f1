"""Metering the request log as a stream, with balances that carry over from batch to batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import metering as met
from ..plans.settlement import settle, settled_requests
from ..session import job_folder, materialize
from ..sinks.publication import Publication
from ..tables import Tables

BEGINNING = f"{0:020d}|{0:020d}"


def meter_requests(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Settle the request files that have arrived since the last run; return all settled requests.

    A user's requests apply in the order they arrived (``logged_at, request_id``),
    signups and top-ups at their own time. Each micro-batch publishes its outcomes
    and balances under its own number, so a batch that Spark repeats after a stop is
    recognised, and charges nobody twice. A copy of a request arrives with the same
    ``logged_at``, so only batches that reach that time are searched for it. Progress
    and balances are kept under ``name`` below the session's checkpoint folder.
    """
    t = Tables(spark, folder)
    acc = met.AccountTables(t.users, t.api_keys, t.credits, t.signups, t.topups)
    publication = Publication(spark, job_folder(spark, "recordmill", "streams", name, "settled"))
    incoming = materialize(met.incoming_events(acc))
    path = f"{folder.rstrip('/')}/requests.parquet"

    def meter(batch: DataFrame, number: int) -> None:
        runs = publication.runs()
        if any(r["number"] == number + 1 for r in runs):
            return
        first = batch.agg(F.min("logged_at")).first()[0]
        if first is None:
            return
        taken = publication.every("arrived")
        if taken is not None:
            batch = batch.join(taken.where(F.col("logged_at") >= F.lit(first)).select("request_id"), "request_id", "left_anti")
        resolved = materialize(met.resolve_with_signups(batch, acc))
        since = max((r["label"] for r in runs), default=BEGINNING)
        last = resolved.agg(F.max(F.struct(F.unix_micros("logged_at"), "request_id"))).first()[0]
        until = max(since, f"{last[0]:020d}|{last[1]:020d}") if last else since
        new = incoming.where(_after(since) & ~_after(until))
        publication.publish({"ledger": settle(resolved, new, acc, publication.latest("ledger"), "logged_at"),
                             "arrived": resolved.select("request_id", "logged_at")}, until, number + 1)

    # As a pattern the path may name a single file; a plain path must be a folder.
    query = (spark.readStream.schema(t.requests.schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(f"{path[:-1]}[t]")
             .writeStream.foreachBatch(meter).trigger(availableNow=True)
             .option("checkpointLocation", job_folder(spark, "recordmill", "streams", name, "progress")).start())
    query.awaitTermination()
    return settled_requests(publication, spark)


def _after(mark: str) -> Column:
    """Whether an event comes later than a place in the log, written as 'microseconds since 1970|request id'."""
    at, request = (F.lit(int(x)).cast("long") for x in mark.split("|"))
    time = F.unix_micros("ts")
    return (time > at) | ((time == at) & (F.col("request_id") > request))
