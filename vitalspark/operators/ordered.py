"""Order-dependent building blocks that stay parallel inside one large group.

A per-case window puts a whole case in one task. One case may hold a large
share of all rows, so ordered work is split into chunks of a time-like column:
each chunk is processed locally, and a small table with one row per chunk
carries what crosses chunk borders (row counts, last and next values). Only
that chunk table is ordered per case, and it has one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task puts in order, with all windows over them: about 400 MB.
ROWS_PER_PARTITION = 500_000
# Rows that one task sorts only to write them; fewer would mean more and smaller files.
ROWS_PER_FILE = 1_000_000

def shuffle_partitions(df: DataFrame) -> int:
    """The session's configured shuffle parallelism.

    Repartitions that feed CPU-heavy ordered work (windows, per-chunk models)
    use it as an explicit count: adaptive execution would otherwise merge
    partitions that are small in bytes but expensive to process.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_partitions(df: DataFrame, rows_each: int = ROWS_PER_PARTITION) -> int:
    """The configured shuffle parallelism, or more where a partition would hold over ``rows_each`` rows of ``df``.

    Sorting holds a partition's rows in memory, so their number must not grow
    with the table. Counts ``df``, which for a stored table reads no values.
    """
    return max(shuffle_partitions(df), -(-df.count() // rows_each))


def chunk_of(c: Column, width: float) -> Column:
    """Chunk number of a numeric ordering column."""
    return F.floor(c / F.lit(float(width))).cast("long")


def ordered_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    chunk: Column,
    name: str = "position",
) -> DataFrame:
    """Add a 1-based position within each group in the given order.

    ``chunk`` must be non-decreasing in that order within a group (for example
    the hour of the timestamp that leads the ordering).
    """
    g = list(group_cols)
    work = df.withColumn("_chunk", chunk)
    local = Window.partitionBy(*g, "_chunk").orderBy(*order_cols)
    work = work.withColumn("_local", F.row_number().over(local))
    sizes = work.groupBy(*g, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*g).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = work.join(offsets, on=[*g, "_chunk"], how="inner")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop("_chunk", "_local", "_offset")


def global_positions(
    df: DataFrame, lead_col: str, order_cols: Sequence[Column], buckets: int = 64, name: str = "position"
) -> DataFrame:
    """Add a 1-based position over the whole table in the given order.

    The first ordering column ``lead_col`` (numeric, ascending, nulls first)
    is cut at approximate quantiles into buckets, each bucket is numbered
    locally, and bucket sizes give the offsets. No step sees all rows at once.
    """
    qs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(F.col(lead_col).cast("double"), qs, 10000).alias("_b"))
    lead = F.col(lead_col).cast("double")
    bucket = F.when(lead.isNull(), F.lit(-1)).otherwise(
        F.size(F.filter(F.col("_b"), lambda b: b < lead))
    )
    work = df.crossJoin(F.broadcast(bounds)).withColumn("_bucket", bucket).drop("_b")
    local = Window.partitionBy("_bucket").orderBy(*order_cols)
    work = work.withColumn("_local", F.row_number().over(local))
    sizes = work.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = work.join(F.broadcast(offsets), on="_bucket", how="inner")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop("_bucket", "_local", "_offset")


def exact_percentile(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    q: float,
    accuracy: int = 2000,
    name: str = "p",
) -> DataFrame:
    """Exact linearly interpolated percentile per group, without holding a group in memory.

    With the group's non-null values sorted as v1 <= ... <= vn and
    h = 1 + q (n - 1), the result is v[floor(h)] + (h - floor(h)) (v[floor(h)+1] - v[floor(h)]).

    An approximate quantile sketch (rank error at most n / accuracy) brackets
    the two needed ranks; only distinct values inside the bracket are ranked.
    A coarse sketch is best: one task merges a group's sketches from all
    partitions, which costs more than ranking a few thousandths of its values. A group
    whose bracket check fails falls back to ranking all its values, so the
    answer is always exact. Returns the group columns, ``n`` and ``name``.
    """
    g = list(group_cols)
    v = F.col(value_col)
    vals = df.select(*g, v.alias("_v")).where(F.col("_v").isNotNull())
    margin = 3.0 / accuracy
    lo_q, hi_q = max(0.0, q - margin), min(1.0, q + margin)
    stats = vals.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [lo_q, hi_q], accuracy).alias("_br"),
    )
    h = F.lit(1.0) + F.lit(q) * (F.col("n") - 1)
    stats = stats.withColumns(
        {
            "_k": F.floor(h).cast("long"),
            "_frac": h - F.floor(h),
            "_a": F.col("_br")[0],
            "_b": F.col("_br")[1],
        }
    ).drop("_br")
    # Verify the bracket: fewer than k values below a, and at least k + 1 (or n) values up to b.
    def attach(rows: DataFrame, table: DataFrame) -> DataFrame:
        # Without groups the statistics are one row, broadcast to every value.
        return rows.join(table, on=g, how="inner") if g else rows.crossJoin(F.broadcast(table))

    joined = attach(vals, stats)
    check = joined.groupBy(*g).agg(
        F.count_if(F.col("_v") < F.col("_a")).alias("_below"),
        F.count_if(F.col("_v") <= F.col("_b")).alias("_upto"),
    )
    stats = attach(stats, check)
    ok = (F.col("_below") < F.col("_k")) & (F.col("_upto") >= F.least(F.col("_k") + 1, F.col("n")))
    stats = stats.withColumns(
        {
            "_a": F.when(ok, F.col("_a")),
            "_b": F.when(ok, F.col("_b")),
            "_below": F.when(ok, F.col("_below")).otherwise(F.lit(0)),
        }
    ).drop("_upto")
    inside = attach(vals, stats).where(
        (F.col("_a").isNull() | (F.col("_v") >= F.col("_a"))) & (F.col("_b").isNull() | (F.col("_v") <= F.col("_b")))
    )
    # Equal values are counted before they are shuffled and ranked as one, so ties cannot fill a task.
    part = [F.col(c) for c in g] if g else [F.lit(0)]
    counted = inside.groupBy(*g, "_v", "_k", "_frac", "n", "_below").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*part).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("_last", F.sum("_c").over(running) + F.col("_below"))
    picked = ranked.groupBy(*g).agg(
        F.min(F.when(F.col("_last") >= F.col("_k"), F.col("_v"))).alias("_vk"),
        F.min(F.when(F.col("_last") >= F.col("_k") + 1, F.col("_v"))).alias("_vk1"),
        F.first("_frac").alias("_frac"),
        F.first("n").alias("n"),
    )
    p = F.when(F.col("_vk1").isNull() | (F.col("_frac") == 0), F.col("_vk")).otherwise(
        F.col("_vk") + F.col("_frac") * (F.col("_vk1") - F.col("_vk"))
    )
    return picked.select(*g, "n", p.alias(name))
