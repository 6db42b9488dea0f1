"""Linking people whose names differ by one slip and who share a phone or a birth date, however it is written.

Two names are alike if one change at most makes them equal: a letter added,
dropped or replaced, or two neighbours swapped. Rather than comparing pairs, every
name is listed under what stays when one letter, or the order of two, is left out.
Names that meet there are alike by construction, so all of this is grouping and equal joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import CORE_COLUMNS
from ..session import materialize
from .master import contact_links, named_components, numbered_keys

MIN_PHONE_DIGITS = 7


def letters(name: Column) -> Column:
    """The letters of a name in lower case."""
    return F.regexp_replace(F.lower(name), r"\P{L}", "")


def date_numbers(dob: Column) -> Column:
    """The three numbers of a date in a fixed order, without leading zeros; null if there are not three."""
    runs = F.regexp_extract_all(dob, F.lit("[0-9]+"), F.lit(0))
    numbers = F.transform(runs, lambda n: F.regexp_replace(n, "^0+(?=[0-9])", ""))
    return F.when(F.size(runs) == 3, F.array_join(F.array_sort(numbers), " "))


def phone_digits(phone: Column) -> Column:
    """The digits of a phone number; null if they are too few to tell people apart."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def alike_name_links(rows: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between the nodes of alike names that agree in dob or phone.

    ``rows`` has ``node`` and the core columns. Not every pair has a link of its own,
    but a chain of links joins it. NULL counts as empty.
    """
    full = F.when(F.coalesce("name", F.lit("")) != "", F.col("name")).otherwise(
        F.concat_ws(" ", "first_name", "last_name"))
    named = materialize(rows.select("node", letters(full).alias("name"), F.inline(F.array(
        F.struct(F.lit("d").alias("kind"), date_numbers(F.col("dob")).alias("value")),
        F.struct(F.lit("p").alias("kind"), phone_digits(F.col("phone")).alias("value"))))).where("name != '' AND value IS NOT NULL"))
    # One node stands for all with the same name and contact.
    people = materialize(named.groupBy("kind", "value", "name").agg(F.min("node").alias("key"), F.max("node").alias("last")))
    same = named.join(people.where("key < last"), ["kind", "value", "name"]).where("node != key").select(
        F.col("node").alias("a"), F.col("key").alias("b"))
    # Most contacts have one name only and need no comparison. The others are numbered, as each name is listed many times.
    several = people.groupBy("kind", "value").agg(F.count("*").alias("names")).where("names > 1").drop("names")
    several = materialize(several.withColumn("contact", F.monotonically_increasing_id()))
    people = materialize(people.join(several, ["kind", "value"]).select("contact", "name", "key"))

    def part(start: Column | int, length: Column | int | None = None) -> Column:
        length = F.length("name") if length is None else length
        return F.substring("name", F.lit(start) if isinstance(start, int) else start,
                           F.lit(length) if isinstance(length, int) else length)

    at = F.col("at")
    placed = people.select("*", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at"))
    shorter = F.concat(part(1, at - 1), part(at + 1))
    neighbours = F.array_join(F.array_sort(F.array(part(at, 1), part(at + 1, 1))), "")
    swapped = F.concat(part(1, at - 1), neighbours, part(at + 2))
    # A place above 0 has its letter left out; one below 0 has the order of its letter and the next left out.
    slips = placed.select("contact", "key", F.inline(F.array(
        F.struct(at.alias("at"), shorter.alias("rest")),
        F.struct((-at).alias("at"), F.when(at < F.length("name"), swapped).alias("rest"))))).where("rest IS NOT NULL")
    # As many names can meet here as the alphabet has letters.
    meeting = Window.partitionBy("contact", "at", "rest")
    met = slips.select(F.col("key").alias("a"), F.min("key").over(meeting).alias("b")).where("a != b")
    dropped = placed.select("contact", F.col("key").alias("a"), shorter.alias("name")).join(
        people.withColumnRenamed("key", "b"), ["contact", "name"]).where("a != b").select("a", "b")
    return same.unionByName(met).unionByName(dropped)


def misspelt_people(rows: DataFrame) -> DataFrame:
    """``canonical_key, person_key, keys``: keys linked by exact contacts or by alike names, over any chain of links.

    ``person_key`` is the smallest key of the person and ``keys`` counts them.
    """
    keys, node = numbered_keys(rows)
    rows = materialize(rows.where("canonical_key IS NOT NULL").select(node.alias("node"), *CORE_COLUMNS))
    person = named_components(keys, contact_links(rows).unionByName(alike_name_links(rows)))
    return person.select("canonical_key", F.col("cluster_key").alias("person_key"), F.col("cluster_size").alias("keys"))
