"""Operations on the master table of contact records."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import CORE_COLUMNS
from ..session import materialize
from .components import connected_components
from .search import latest_by_key

MASTER_CORE = ["canonical_key", *CORE_COLUMNS, "ingest_timestamp"]


def read_evolved(master: DataFrame) -> DataFrame:
    """Every column as text ('' for NULL, absent columns included) except
    ``ingest_timestamp``, which is kept as stored."""
    return master.select(*[
        F.col(c) if c == "ingest_timestamp" else F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
        for c in master.columns])


def with_core_columns(master: DataFrame) -> DataFrame:
    """Add any missing core column ('' text, NULL timestamp)."""
    out = master
    for c in MASTER_CORE:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("timestamp") if c == "ingest_timestamp" else F.lit(""))
    return out.select(*MASTER_CORE, *[c for c in out.columns if c not in MASTER_CORE])


def compact_latest(master: DataFrame) -> DataFrame:
    """One row per key: the newest load, ties broken by the other columns."""
    return latest_by_key(master).select(*master.columns)


def duplicate_keys(master: DataFrame) -> DataFrame:
    """Keys stored more than once, with row, distinct-row and version counts."""
    full = F.struct(*[F.col(c) for c in master.columns])
    return (master.groupBy("canonical_key").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(full).alias("distinct_rows"),
        F.count_distinct("ingest_timestamp").alias("versions"),
        F.min("ingest_timestamp").alias("first_ingest"), F.max("ingest_timestamp").alias("last_ingest"))
        .where(F.col("rows") > 1)
        .select("canonical_key", F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
                F.col("versions").cast("bigint"), "first_ingest", "last_ingest"))


def email_domains(master: DataFrame) -> DataFrame:
    """Rows and distinct keys per email domain (text after the last '@')."""
    after = F.trim(F.substring_index(F.col("email"), "@", -1))
    domain = F.when(F.col("email").contains("@") & (after != F.lit("")), after)
    return master.groupBy(domain.alias("domain")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.count_distinct("canonical_key").cast("bigint").alias("keys"))


def storage_name(name: str) -> str:
    """Column name used in the master table: spaces and hyphens become '_'."""
    return name.replace(" ", "_").replace("-", "_")


def evolved_schema(master: DataFrame, incoming: DataFrame) -> DataFrame:
    """``column_name, data_type, is_new`` after adding ``incoming``'s columns."""
    spark = master.sparkSession
    existing = list(master.columns)
    rows = [(c, "timestamp" if c == "ingest_timestamp" else "string", False) for c in existing]
    seen = set(existing)
    for c in incoming.columns:
        n = storage_name(c)
        if n not in seen:
            seen.add(n)
            rows.append((n, "timestamp" if n == "ingest_timestamp" else "string", True))
    if "ingest_timestamp" not in seen:
        rows.append(("ingest_timestamp", "timestamp", True))
    return spark.createDataFrame(rows, "column_name string, data_type string, is_new boolean")


def cast_for_storage(df: DataFrame, as_of) -> DataFrame:
    """Every column text ('' for NULL and NaN) except ``ingest_timestamp``,
    which is parsed leniently and cut to whole seconds (``as_of`` when absent)."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name == "ingest_timestamp":
            ts = c if f.dataType.typeName() in ("timestamp", "timestamp_ntz") else F.try_to_timestamp(c.cast("string"))
            cols.append(F.date_trunc("second", ts).cast("timestamp").alias(f.name))
            continue
        t = f.dataType.typeName()
        if t in ("float", "double"):
            whole = (c == F.rint(c)) & (F.abs(c) < 1e18)
            text = F.when(F.isnan(c), F.lit("")).when(whole, c.cast("bigint").cast("string")).otherwise(c.cast("string"))
        elif t in ("struct", "array", "map"):
            text = F.to_json(c)
        else:
            text = c.cast("string")
        cols.append(F.coalesce(text, F.lit("")).alias(f.name))
    out = df.select(*cols)
    if "ingest_timestamp" not in out.columns:
        out = out.withColumn("ingest_timestamp", F.date_trunc("second", F.lit(as_of).cast("timestamp")))
    return out


def append_rows(master: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Old rows unchanged plus new rows; new columns are strings, old rows
    read NULL for them, new rows read '' for old extra columns."""
    renamed = new_rows.toDF(*[storage_name(c) for c in new_rows.columns])
    for c in master.columns:
        if c not in renamed.columns:
            renamed = renamed.withColumn(c, F.lit(None).cast("timestamp") if c == "ingest_timestamp" else F.lit(""))
    return with_core_columns(master).unionByName(renamed, allowMissingColumns=True)


def numbered_keys(rows: DataFrame) -> tuple[DataFrame, Column]:
    """``canonical_key, node`` of every distinct key, and the column that gives a row with any of these keys its node.

    Links between keys are followed over many rounds, where a number takes an eighth of the room.
    The numbers are hashes, so no row has to meet the list of keys to get its own; another
    hash is taken if two keys have one number.
    """
    keys = rows.select("canonical_key").where("canonical_key IS NOT NULL").distinct()
    for seed in count():
        node = F.xxhash64(F.lit(seed), "canonical_key")
        numbered = materialize(keys.withColumn("node", node))
        if numbered.groupBy("node").count().where("count > 1").isEmpty():
            return numbered, node


def contacts_of(rows: DataFrame, *columns: str) -> DataFrame:
    """``node, kind, value`` and ``columns`` of every non-empty email (``e``) and phone (``p``) in ``rows``."""
    return rows.select("node", *columns, F.inline(F.array(
        F.struct(F.lit("e").alias("kind"), F.col("email").alias("value")),
        F.struct(F.lit("p").alias("kind"), F.col("phone").alias("value"))))).where(F.col("value") != "")


def contact_values(contacts: DataFrame, *totals: Column) -> DataFrame:
    """Every distinct contact value with its ``lowest`` and ``highest`` node and ``totals``."""
    return contacts.groupBy("kind", "value").agg(F.min("node").alias("lowest"), F.max("node").alias("highest"), *totals)


def contact_links(rows: DataFrame, values: DataFrame | None = None) -> DataFrame:
    """Links (``a``, ``b``) between the nodes in ``rows`` (``node, email, phone``) that share a non-empty email or phone.

    Every contact value links its nodes to the smallest of them, so a value
    shared by any number of nodes adds one link per node and never pairs.
    ``values`` are the ``contact_values`` of the rows, if they are known.
    """
    contacts = contacts_of(rows)
    shared = (contact_values(contacts) if values is None else values).where("lowest < highest").select("kind", "value", "lowest")
    return contacts.join(shared, ["kind", "value"]).where("node > lowest").select(F.col("node").alias("a"), F.col("lowest").alias("b"))


def named_components(keys: DataFrame, links: DataFrame) -> DataFrame:
    """``canonical_key, cluster_key, cluster_size`` of the ``numbered_keys``, joined by any chain of ``links``.

    ``cluster_key`` is the smallest key of the cluster; a key without links is one of its own.
    """
    labels = keys.join(materialize(connected_components(links)), "node", "left")
    alone = labels.where("component IS NULL").select(
        "canonical_key", F.col("canonical_key").alias("cluster_key"), F.lit(1).cast("long").alias("cluster_size"))
    linked = labels.where("component IS NOT NULL").select("canonical_key", "component")
    clusters = linked.groupBy("component").agg(F.min("canonical_key").alias("cluster_key"), F.count("*").alias("cluster_size"))
    return alone.unionByName(linked.join(clusters, "component").drop("component"))


def link_components(master: DataFrame) -> DataFrame:
    """Connected components of keys linked by a shared non-empty email or phone."""
    keys, node = numbered_keys(master)
    return named_components(keys, contact_links(master.where("canonical_key IS NOT NULL").select(node.alias("node"), "email", "phone")))


# Reference SQL (DuckDB dialect) for the master-table jobs; tests compare with it.
MASTER_DUPLICATE_KEYS_SQL = """
SELECT canonical_key, COUNT(*) AS rows, COUNT(DISTINCT m) AS distinct_rows,
       COUNT(DISTINCT ingest_timestamp) AS versions,
       MIN(ingest_timestamp) AS first_ingest, MAX(ingest_timestamp) AS last_ingest
FROM master_records m GROUP BY canonical_key HAVING COUNT(*) > 1
"""

EMAIL_DOMAIN_PROFILE_SQL = """
WITH d AS (
  SELECT canonical_key,
         CASE WHEN position('@' IN email) > 0
                   AND trim(split_part(email, '@', -1)) <> '' THEN trim(split_part(email, '@', -1)) END AS domain
  FROM master_records)
SELECT domain, COUNT(*) AS rows, COUNT(DISTINCT canonical_key) AS keys FROM d GROUP BY domain
"""

READ_MASTER_EVOLVED_SQL = """
SELECT COALESCE(canonical_key, '') AS canonical_key, COALESCE(name, '') AS name,
       COALESCE(first_name, '') AS first_name, COALESCE(last_name, '') AS last_name,
       COALESCE(email, '') AS email, COALESCE(phone, '') AS phone, COALESCE(dob, '') AS dob,
       ingest_timestamp, COALESCE(city, '') AS city, COALESCE(mobile, '') AS mobile,
       COALESCE(company_name, '') AS company_name, COALESCE(notes, '') AS notes
FROM master_records
"""

COMPACT_MASTER_LATEST_SQL = """
SELECT canonical_key, name, first_name, last_name, email, phone, dob, ingest_timestamp, city, mobile,
       company_name, notes
FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY canonical_key ORDER BY ingest_timestamp DESC, name ASC NULLS FIRST,
      first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, email ASC NULLS FIRST, phone ASC NULLS FIRST,
      dob ASC NULLS FIRST, city ASC NULLS FIRST, mobile ASC NULLS FIRST, company_name ASC NULLS FIRST,
      notes ASC NULLS FIRST) AS rn
  FROM master_records)
WHERE rn = 1
"""
