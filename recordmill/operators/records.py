"""Record-level steps shared by consolidation: aliases, identity values,
canonical keys, wide records and deduplication.

Records travel in long form (``file_id, record_no, field, value``) until they
are folded into one map per record, which bounds every group by the size of
one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.identity import key_field_list, key_text, sha256_hex
from ..functions.names import CORE_COLUMNS, IDENTITY_COLUMNS, KEY_FIELDS, resolve_aliases
from ..functions.text import normalize_identity


def file_fields(records: DataFrame) -> DataFrame:
    """Per file, its distinct field names: ``file_id, fields`` (sorted)."""
    return records.groupBy("file_id").agg(F.array_sort(F.collect_set("field")).alias("fields"))


def alias_map(records: DataFrame) -> DataFrame:
    """``file_id, field, resolved`` for every field a file has."""
    per_file = file_fields(records).withColumn("resolved", resolve_aliases(F.col("fields")))
    return per_file.select("file_id", F.explode(F.arrays_zip("fields", "resolved")).alias("z")).select(
        "file_id", F.col("z.fields").alias("field"), F.col("z.resolved").alias("resolved"))


def resolve_records(records: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """Records with fields renamed by the alias rules (``field`` holds the result).

    ``mapping`` is an ``alias_map``; by default that of the fields that the records have.
    """
    mapping = alias_map(records) if mapping is None else mapping
    return (records.join(mapping, ["file_id", "field"])
            .drop("field").withColumnRenamed("resolved", "field"))


def _normalized(field: Column, value: Column) -> Column:
    return F.when(field.isin(*IDENTITY_COLUMNS), normalize_identity(value)).otherwise(value)


def normalize_values(records: DataFrame) -> DataFrame:
    """Lower-case and trim the identity fields; other fields pass unchanged."""
    return records.withColumn("value", _normalized(F.col("field"), F.col("value")))


def key_fields_per_file(resolved: DataFrame) -> DataFrame:
    """``file_id, key_fields`` (array of the key fields the file has)."""
    return (resolved.where(F.col("field").isin(*KEY_FIELDS))
            .groupBy("file_id").agg(F.collect_set("field").alias("key_fields")))


def wide_records(normalized: DataFrame, files: DataFrame) -> DataFrame:
    """One row per record: ``file_id, record_no, format, source_rank, values
    (map), canonical_key, key_fields``.

    ``files`` carries ``file_id, format, source_rank``.  Every file of
    ``files`` that produced records appears; a file without any key field
    hashes 'no_key'.
    """
    maps = normalized.groupBy("file_id", "record_no").agg(F.collect_list(F.struct("field", "value")).alias("entries"))
    return _keyed(maps.join(key_fields_per_file(normalized), "file_id", "left"), files)


def wide_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The same for records that are whole already: ``file_id, record_no, entries``.

    ``entries`` is an array of resolved field and value, with all fields that the file has.
    """
    values = F.transform("entries", lambda e: F.struct(e["field"].alias("field"), _normalized(e["field"], e["value"]).alias("value")))
    return _keyed(rows.select("file_id", "record_no", values.alias("entries"), F.col("entries.field").alias("key_fields")), files)


def _keyed(records: DataFrame, files: DataFrame) -> DataFrame:
    records = records.withColumn("entries", F.array_sort("entries"))
    # Two spellings of a field (such as XML tags in another case) may meet in one name; the greatest value stays.
    last = F.filter("entries", lambda e, i: ~F.coalesce(F.get("entries", i + 1)["field"] == e["field"], F.lit(False)))
    rec = records.withColumn("values", F.map_from_entries(last)).join(files.select("file_id", "format", "source_rank"), "file_id")
    present = F.coalesce(F.col("key_fields"), F.array().cast("array<string>"))
    return rec.select(
        "file_id", F.col("record_no").cast("int"), "format", "source_rank", "values",
        sha256_hex(key_text(present, F.col("values"))).alias("canonical_key"),
        key_field_list(present).alias("key_fields"))


def field_names(wide: DataFrame) -> list[str]:
    """All resolved field names seen (schema-level metadata, small)."""
    names = [r[0] for r in wide.select(F.explode(F.map_keys("values"))).distinct().collect()]
    return sorted(n for n in names if n is not None)


def column_names(names: list[str], reserved: list[str]) -> dict[str, str]:
    """The column of every source field outside the core: its own name, or with '_2', '_3', ... if that is reserved."""
    columns, taken = {}, {*names, *reserved, *CORE_COLUMNS}
    for name in names:
        if name in CORE_COLUMNS or name == "":
            continue
        columns[name] = name if name not in reserved else next(
            n for n in (f"{name}_{i}" for i in range(2, len(taken) + 3)) if n not in taken)
        taken.add(columns[name])
    return columns


def widen(wide: DataFrame, names: list[str], keep: list[str], reserved: tuple[str, ...] = ()) -> DataFrame:
    """Project the value map to one string column per name, '' when absent.

    The core contact columns always exist. Source fields named like a column in
    ``keep`` or ``reserved`` get a number, see ``column_names``.
    """
    columns = {n: n for n in CORE_COLUMNS} | column_names(names, [*keep, *reserved])
    return wide.select(*keep, *[F.coalesce(F.try_element_at("values", F.lit(n)), F.lit("")).alias(c) for n, c in columns.items()])


def survivors(wide: DataFrame) -> DataFrame:
    """One row per canonical_key: the record with the lowest (source_rank,
    record_no), plus ``dup_count``. Records without a source_rank come last, by
    (file_id, record_no).

    A min-by aggregate combines map-side, so a key shared by a third of all
    records (for example every keyless record) is reduced before the shuffle.
    """
    unranked = F.col("source_rank").isNull()
    order = F.struct(unranked, "source_rank", F.when(unranked, F.col("file_id")), "record_no", "file_id")
    return wide.groupBy("canonical_key").agg(
        F.min_by(F.struct("file_id", "record_no", "source_rank", "format", "values"), order).alias("s"),
        F.count(F.lit(1)).alias("dup_count"),
    ).select("canonical_key", "s.*", "dup_count")
