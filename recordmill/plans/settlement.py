"""Settling the request log bit by bit, so that a stop charges nobody twice.

Every batch publishes its settled requests together with the balances it leaves,
and the next batch starts from those. What was published is never settled again, so
a restart goes on where the last complete batch ended.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ledger
from ..session import materialize
from ..sinks.publication import Publication
from . import metering as met

SETTLED = "request_id long, user_id long, status string, credits_charged long, balance_after long, label string"


def settle(resolved: DataFrame, incoming: DataFrame, acc: met.AccountTables, balances: DataFrame | None,
           order_col: str = "ts") -> DataFrame:
    """Ledger rows of one batch: every request with its status, and every user's closing balance.

    ``resolved`` holds the batch's requests with their user and price, ``incoming``
    the signups and top-ups that fall into it. ``balances`` are the ledger rows of
    the batch before; the first batch opens with the credits table.
    """
    credits = acc.credits if balances is None else ledger.closing_balances(balances)
    events = ledger.opening_events(credits).unionByName(incoming).unionByName(met.debit_events(resolved, order_col))
    refused = resolved.where(F.col("user_id").isNull() | ~F.col("valid")).select(
        F.col("user_id").cast("long"), F.col("request_id").cast("long"), F.lit(ledger.DEBIT).alias("kind"),
        F.when(F.col("user_id").isNull(), "unauthorized").otherwise("invalid").alias("status"))
    return ledger.fold_events(events).unionByName(refused, allowMissingColumns=True)


def settled_requests(publication: Publication, spark: SparkSession) -> DataFrame:
    """All settled requests (``SETTLED``), with the ``label`` of their batch."""
    rows = publication.every("ledger")
    if rows is None:
        return spark.createDataFrame([], SETTLED)
    return rows.where(F.col("kind") == ledger.DEBIT).select(
        "request_id", "user_id", "status",
        F.when(F.col("status") == "accepted", F.col("amount")).otherwise(0).cast("long").alias("credits_charged"),
        "balance_after", "label")


def settle_days(requests: DataFrame, acc: met.AccountTables, publication: Publication,
                max_batches: int | None = None) -> DataFrame:
    """Settle what is not settled yet, one batch for each UTC day of arrival; return all settled requests.

    A batch takes its requests in the order they were made, and the signups and
    top-ups up to the end of its day. Requests that turn up later for a day already
    settled form another batch of that day. ``max_batches`` stops early; the next
    call goes on from there.
    """
    spark = requests.sparkSession
    known = settled_requests(publication, spark).select("request_id")
    waiting = materialize(met.resolve_with_signups(requests, acc).join(known, "request_id", "left_anti")
                          .withColumn("batch_day", F.to_date("logged_at")))
    incoming = materialize(met.incoming_events(acc).withColumn("day", F.to_date("ts")))
    days = [r[0] for r in waiting.select("batch_day").distinct().orderBy("batch_day").collect()]
    runs, balances = publication.runs(), publication.latest("ledger")
    reached = max((date.fromisoformat(r["label"]) for r in runs), default=date(1900, 1, 1))
    number = max((r["number"] for r in runs), default=0)
    for day in days[:max_batches]:
        new = incoming.where((F.col("day") > F.lit(reached)) & (F.col("day") <= F.lit(day))).drop("day")
        rows = settle(waiting.where(F.col("batch_day") == F.lit(day)), new, acc, balances)
        number += 1
        folder = publication.publish({"ledger": rows}, str(day), number)
        balances = spark.read.schema(rows.schema).parquet(f"{folder}/ledger")
        reached = max(reached, day)
    return settled_requests(publication, spark)


def log_settled(requests: DataFrame, acc: met.AccountTables, master: DataFrame, usage_logs: DataFrame,
                settled: Publication, logs: Publication) -> DataFrame:
    """Append the usage rows of all batches settled since the last call; return the rows appended so far.

    One published set of rows covers whole batches, so each charged request is logged once.
    """
    spark, done = requests.sparkSession, max((int(r["label"]) for r in logs.runs()), default=0)
    runs = [r for r in settled.runs() if r["number"] > done]
    if runs:
        charged = spark.read.parquet(*[f"{r['folder']}/ledger" for r in runs]).where("status = 'accepted'").select(
            "request_id", "status", "balance_after")
        known = logs.every("usage_logs")
        before = usage_logs.select("id") if known is None else usage_logs.select("id").unionByName(known.select("id"))
        rows = materialize(met.resolve_with_signups(requests, acc).join(charged, "request_id"))
        logs.publish({"usage_logs": met.usage_log_rows(met.with_counts(rows, master), before)}, str(runs[-1]["number"]))
    rows = logs.every("usage_logs")
    return usage_logs.limit(0) if rows is None else rows.drop("label")
