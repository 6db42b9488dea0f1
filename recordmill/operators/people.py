"""One profile per person, whose records may be stored under several keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import CORE_COLUMNS
from ..session import materialize
from .components import connected_components
from .master import contact_links, contact_values, contacts_of, link_components, numbered_keys


# How much newer the rows of a new load count, in microseconds: more than any two timestamps are apart.
NEWER = 1 << 62


def person_profiles(master: DataFrame, new_rows: DataFrame) -> DataFrame:
    """``person_key, keys, rows``, the core columns, ``emails`` and ``phones`` of every person.

    Records belong to one person if their keys are linked by shared emails or phones.
    Each core value is the newest that is not empty; of equally new ones the smallest.
    ``new_rows`` count as newer than all of ``master``. ``emails`` and ``phones`` list
    all distinct values in the same order. NULL counts as empty.
    """
    age = F.coalesce(-F.unix_micros("ingest_timestamp"), F.lit(-NEWER // 2))
    columns = ["canonical_key", *[F.coalesce(c, F.lit("")).alias(c) for c in CORE_COLUMNS]]
    new_rows = materialize(new_rows.select(*columns, (age - NEWER).alias("age")))
    rows = master.select(*columns, age.alias("age")).unionByName(new_rows).where("canonical_key IS NOT NULL")
    _, node = numbered_keys(rows)
    rows = rows.withColumn("node", node)
    # All rows with one contact value are one person's, so each value needs to find its person only once.
    values = materialize(contact_values(contacts_of(rows, "age"), F.min("age").alias("age")))
    person = _persons(contact_links(rows, values))

    def newest(column: str) -> Column:
        return F.min(F.when(F.col(column) != "", F.struct("age", F.col(column).alias("value")))).alias(column)

    def listed(kind: str, name: str) -> Column:
        found = F.collect_list(F.when(F.col("kind") == kind, F.struct("age", "value")))
        return F.transform(F.array_sort(found), lambda v: v["value"]).alias(name)

    # Reduced by key first, so that neither a key nor a person with very many rows weighs on one task.
    single = [c for c in CORE_COLUMNS if c not in ("email", "phone")]
    by_key = rows.groupBy("node").agg(F.min("canonical_key").alias("key"), F.count("*").alias("rows"), *[newest(c) for c in single])
    profiles = _with_person(by_key, person).groupBy("person").agg(
        F.min("key").alias("person_key"), F.count("*").alias("keys"), F.sum("rows").alias("rows"), *[F.min(c).alias(c) for c in single])
    lists = _with_person(values.withColumnRenamed("lowest", "node"), person).groupBy("person").agg(listed("e", "emails"), listed("p", "phones"))
    none = F.array().cast("array<string>")
    chosen = {c: F.col(c)["value"] for c in single} | {"email": F.get("emails", F.lit(0)), "phone": F.get("phones", F.lit(0))}
    return profiles.join(lists, "person", "left").select(
        "person_key", "keys", "rows", *[F.coalesce(chosen[c], F.lit("")).alias(c) for c in CORE_COLUMNS],
        F.coalesce("emails", none).alias("emails"), F.coalesce("phones", none).alias("phones"))


def _persons(links: DataFrame) -> DataFrame:
    """``node, component`` of every key that shares a contact with another."""
    return materialize(connected_components(links))


def _with_person(rows: DataFrame, person: DataFrame) -> DataFrame:
    """``rows`` with a number for the ``person`` of each ``node``; a key without links is a person of its own."""
    return rows.join(person, "node", "left").withColumn("person", F.coalesce("component", "node")).drop("component")


def person_keys(rows: DataFrame) -> DataFrame:
    """``canonical_key, person_key`` of every key in ``rows``, by the rule of ``person_profiles``."""
    return materialize(link_components(rows).select("canonical_key", F.col("cluster_key").alias("person_key")))


def keys_of_people(rows: DataFrame, emails: DataFrame) -> DataFrame:
    """``canonical_key, person_key`` for all keys of every person with one of the ``emails``, compared exactly."""
    keys, node = numbered_keys(rows)
    rows = rows.where("canonical_key IS NOT NULL").select(node.alias("node"), "email", "phone")
    person = _persons(contact_links(rows))
    asking = rows.join(emails.select("email").distinct(), "email", "left_semi").select("node").distinct()
    asking = _with_person(asking, person).select("person").distinct()
    found = materialize(_with_person(keys, person).join(asking, "person", "left_semi"))
    names = found.groupBy("person").agg(F.min("canonical_key").alias("person_key"))
    return materialize(found.join(names, "person").select("canonical_key", "person_key"))


def source_contributions(files: DataFrame, records: DataFrame, master: DataFrame, rows: DataFrame) -> DataFrame:
    """Per file with records: how many people it holds, and how many of them were known, repeated, new or only there.

    ``records`` has ``file_id`` and ``canonical_key``; ``rows`` are all old and new rows,
    which tell people apart. Files arrive by (modified_at, path, file_id). A person with a
    row in ``master`` is known; one whom an earlier file holds is repeated.
    """
    _, node = numbered_keys(rows)
    person = _persons(contact_links(rows.where("canonical_key IS NOT NULL").select(node.alias("node"), "email", "phone")))

    def people(found: DataFrame, *columns: str) -> DataFrame:
        found = found.where("canonical_key IS NOT NULL").select(*columns, node.alias("node")).distinct()
        return _with_person(found, person).select(*columns, "person").distinct()

    # The manifest has one row per file, so one ordered window is cheap.
    arrived = files.groupBy("file_id").agg(F.min(F.struct("modified_at", "path")).alias("first")).select(
        "file_id", "first.path", F.row_number().over(Window.orderBy("first", "file_id")).alias("arrival"))
    known = people(master).withColumn("known", F.lit(True))
    held = materialize(people(records, "file_id").join(known, "person", "left").select(
        "file_id", "person", F.coalesce("known", F.lit(False)).alias("known")).join(arrived.drop("path"), "file_id"))
    per_file = held.groupBy("arrival").agg(F.count("*").alias("people"), F.count_if("known").alias("known"))
    # Only the first file of each person can have brought someone new, so people need not be joined with their files again.
    first = held.where(~F.col("known")).groupBy("person").agg(F.min("arrival").alias("arrival"), F.count("*").alias("files"))
    brought = first.groupBy("arrival").agg(F.count("*").alias("new"), F.count_if(F.col("files") == 1).alias("only_here"))
    new = F.coalesce("new", F.lit(0))
    return arrived.join(per_file, "arrival").join(brought, "arrival", "left").select(
        "file_id", "path", "people", "known", (F.col("people") - F.col("known") - new).alias("repeated"), new.alias("new"),
        F.coalesce("only_here", F.lit(0)).alias("only_here"))
