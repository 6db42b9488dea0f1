"""Order rows along a Hilbert curve through their metadata and cut the order into shards.

Rows that lie near each other on the curve have similar values in every
dimension, so each shard (and each file or row group in it) covers a narrow
range of all of them and readers can skip most files whichever they filter on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from recordmill.llm.common import small_side, stored
from recordmill.tables import read_table

BITS = 4
ROWS_PER_RUN = 50_000
QUANTILE_ACCURACY = 10_000


def text_borders(df: DataFrame, value: Column, share: list[float], name: str) -> DataFrame:
    """One row with the array ``name``: the smallest strings that these shares of the rows do not exceed; null counts as ''.

    Only distinct strings are sorted, in ranges whose totals are then added up.
    """
    counts = df.groupBy(F.coalesce(value, F.lit("")).alias("value")).agg(F.count("*").alias("n"))
    placed = stored(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()), "text-values")
    ranges = placed.groupBy("range").agg(F.sum("n").alias("range_n"))  # a row for each partition
    ranges = ranges.select("range", (F.sum("range_n").over(Window.orderBy("range")) - F.col("range_n")).alias("before"),
                           F.sum("range_n").over(Window.partitionBy()).alias("total"))
    summed = placed.join(F.broadcast(ranges), "range").select(
        "value", "total", (F.col("before") + F.sum("n").over(Window.partitionBy("range").orderBy("value"))).alias("upto"))
    return summed.agg(F.array(*[F.min(F.when(F.col("upto") >= s * F.col("total"), F.col("value"))) for s in share]).alias(name))


def with_curve(cells: DataFrame, coordinates: list[str], bits: int) -> DataFrame:
    """Add ``curve``, the position on the Hilbert curve of the cell with these coordinates of ``bits`` bits each.

    Works from the highest bit down: lower bits are inverted or exchanged with
    the first dimension as the curve turns. Then the coordinates are Gray-coded
    and their bits interleaved.
    """
    n = len(coordinates)
    steps = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("dim"))
                      for b in range(bits - 1, 0, -1) for i in range(n)])

    def turn(x: Column, step: Column) -> Column:
        low, own = step["bit"] - 1, F.get(x, step["dim"])
        swapped = F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        return F.transform(x, lambda v, i: F.when(
            own.bitwiseAND(step["bit"]) != 0, F.when(i == 0, v.bitwiseXOR(low)).otherwise(v))
            .when((step["dim"] != 0) & ((i == 0) | (i == step["dim"])), v.bitwiseXOR(swapped)).otherwise(v))

    out = cells.withColumn("_x", F.aggregate(steps, F.array(*[F.col(c).cast("int") for c in coordinates]), turn))
    # Gray code: each coordinate is combined with all before it.
    out = out.withColumn("_x", F.transform("_x", lambda v, i: F.aggregate(
        F.slice("_x", F.lit(1), i + 1), F.lit(0), lambda a, b: a.bitwiseXOR(b))))
    out = out.withColumn("_flips", F.aggregate(
        F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)]), F.lit(0),
        lambda t, q: F.when(F.element_at("_x", -1).bitwiseAND(q) != 0, t.bitwiseXOR(q - 1)).otherwise(t)))
    curve = F.lit(0).cast("bigint")
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            digit = F.get("_x", F.lit(i)).bitwiseXOR(F.col("_flips")).bitwiseAND(F.lit(1 << b)) != 0
            curve = curve + F.when(digit, F.lit(1 << (b * n + n - 1 - i)).cast("bigint")).otherwise(0)
    return out.withColumn("curve", curve).drop("_x", "_flips")


def quantise(df: DataFrame, dimensions: dict[str, Column], bits: int) -> DataFrame:
    """Add one column per dimension with the number of quantile borders below the row's value (0 to 2**bits - 1).

    Dimensions are numbers or strings.
    """
    share = [i / (1 << bits) for i in range(1, 1 << bits)]
    texts = {f.name for f in df.select(*[v.alias(name) for name, v in dimensions.items()]).schema if f.dataType == StringType()}
    out = df.crossJoin(F.broadcast(df.agg(F.lit(0).alias("borders"), *[  # one row, as the others
        F.percentile_approx(v, share, QUANTILE_ACCURACY).alias(f"borders_{name}")
        for name, v in dimensions.items() if name not in texts])))
    for name in texts:
        out = out.crossJoin(F.broadcast(text_borders(df, dimensions[name], share, f"borders_{name}")))

    def cell(name: str, value: Column) -> Column:
        below = F.size(F.filter(F.array_distinct(f"borders_{name}"), lambda border: border < value))
        return F.greatest(F.coalesce(below, F.lit(0)), F.lit(0)).alias(f"cell_{name}")

    return out.select(*df.columns, *[cell(name, value) for name, value in dimensions.items()])


def shard_by_curve(df: DataFrame, dimensions: dict[str, Column], shards: int, tie: list[str],
                   bits: int = BITS, rows_per_run: int = ROWS_PER_RUN) -> DataFrame:
    """Add ``curve`` (Hilbert index), ``shard`` and ``slot`` (place in the shard, from 0) to every row.

    Shards are consecutive runs of the curve order whose row counts differ by
    one at most. Rows of one cell are ordered by a hash of the ``tie`` columns,
    which may repeat or be null. A cell may hold any share of the rows: it is
    numbered in runs of about ``rows_per_run`` by that hash. An empty table
    gives an empty result. Columns of ``df`` with the names of new ones are replaced.
    """
    df = df.drop("curve", "shard", "slot")
    cells, names = quantise(df, dimensions, bits), [f"cell_{d}" for d in dimensions]
    curve = with_curve(cells.select(*names).distinct(), names, bits)  # at most 2 ** (bits * dimensions) rows
    placed = stored(cells.join(F.broadcast(curve), names).drop(*names).withColumn("_order", F.xxhash64(*tie)), "curve-order")
    total = placed.count()
    runs = max(1, total // rows_per_run)
    # Equal slices of the hash range, in hash order.
    run = F.floor((F.col("_order") / F.lit(2.0 ** 64) + 0.5) * runs)
    placed = placed.withColumn("_run", F.least(run, F.lit(runs - 1)))
    counts = placed.groupBy("curve", "_run").agg(F.count("*").alias("n"))
    by_cell = counts.groupBy("curve").agg(F.sum("n").alias("cell_n"))
    # At most 2 ** (bits * dimensions) cells.
    cell_start = by_cell.select("curve", (F.sum("cell_n").over(Window.orderBy("curve")) - F.col("cell_n"))
                                .alias("cell_start"))
    within = Window.partitionBy("curve").orderBy("_run")
    starts = stored(counts.withColumn("run_start", F.sum("n").over(within) - F.col("n")).join(cell_start, "curve")
                    .select("curve", "_run", (F.col("cell_start") + F.col("run_start")).alias("_start")), "run-starts")
    numbered = placed.withColumn("_at", F.row_number().over(
        Window.partitionBy("curve", "_run").orderBy("_order", *tie)) - 1)
    rank = F.col("_start") + F.col("_at")
    ranked = numbered.join(small_side(starts, 1_000_000), ["curve", "_run"]).withColumn("_rank", rank.cast("bigint"))
    # Shard k starts at rank floor(k * total / shards).
    bounds = F.array(*[F.lit(k * total // shards).cast("bigint") for k in range(shards)])
    shard = (F.size(F.filter(bounds, lambda b: b <= F.col("_rank"))) - 1).cast("int")
    return (ranked.withColumn("shard", shard)
            .withColumn("slot", F.col("_rank") - F.get(bounds, F.col("shard")))
            .drop("_order", "_run", "_start", "_at", "_rank"))


def write_shards(df: DataFrame, path: str) -> None:
    """Write one folder per shard, rows in curve order, so that file statistics prune on every dimension."""
    df.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Place every document in one of ``shards`` shards by language, source and size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source")
    dimensions = {name: F.col(name) for name in ("lang", "source", "size")}
    placed = shard_by_curve(rows, dimensions, shards, ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")
