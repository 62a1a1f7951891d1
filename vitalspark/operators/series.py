"""Series queries and summaries over the gold, bronze and silver layers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions import micros_between
from vitalspark.operators.ordered import global_positions, ordered_positions
from vitalspark.operators.rules import hypotension_flag, shock_flag, shock_index
from vitalspark.schema import CATALOG_DEPARTMENT_DEFAULT, KEY_OF_COLUMN, SENSOR_NAME, TRACKS, VALUE_COLS

# Windows of the downsampled series start at multiples of the width from this origin.
WINDOW_ORIGIN = "2000-01-01 00:00:00"
POSITION_CHUNK_SECONDS = 3600


def _hour_chunk(ts: str = "ts"):
    return F.floor(micros_between(F.lit(WINDOW_ORIGIN).cast("timestamp_ntz"), F.col(ts)) / F.lit(POSITION_CHUNK_SECONDS * 1_000_000))


def gold_scan(samples: DataFrame) -> DataFrame:
    """Samples in time order with a 1-based position per case.

    Samples sharing case and time are ordered by hr, spo2, sbp, dbp, mbp ascending, nulls first.
    """
    order = [F.col("ts")] + [F.col(c).asc_nulls_first() for c in VALUE_COLS]
    df = samples.select("case_id", "ts", *VALUE_COLS)
    ranked = ordered_positions(df, ["case_id"], order, _hour_chunk("ts"))
    return ranked.select("case_id", "ts", "position", *VALUE_COLS)


def case_series(samples: DataFrame, tracks: Sequence[str] | None = None) -> DataFrame:
    """case_id, timestamp and one column per requested raw track, named by its gold key.

    A track that gold lacks is an all-null column. No tracks means all five.
    """
    by_key = {v: k for k, v in KEY_OF_COLUMN.items()}
    keys = [t.replace("/", "_") for t in tracks] if tracks else [t.key for t in TRACKS]
    cols = [
        (F.col(by_key[k]) if k in by_key else F.lit(None).cast("double")).alias(k) for k in keys
    ]
    return samples.select("case_id", F.col("ts").alias("timestamp"), *cols)


def gold_documents(samples: DataFrame) -> DataFrame:
    """Samples as documents: timestamp, nested metadata, and a map of the non-null metrics."""
    pairs = []
    for c in VALUE_COLS:
        pairs += [F.lit(KEY_OF_COLUMN[c]), F.col(c)]
    metrics = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())
    meta = F.struct("case_id", "sensor_name", "department", "age", "sex")
    has_value = F.coalesce(*[F.col(c) for c in VALUE_COLS]).isNotNull()
    return samples.where(has_value).select(
        F.col("ts").alias("timestamp"), meta.alias("metadata"), metrics.alias("metrics")
    )


def case_catalog(samples: DataFrame, registry: DataFrame, default: str = CATALOG_DEPARTMENT_DEFAULT) -> DataFrame:
    """Registry rows with department, age and sex from the case's earliest sample."""
    first_ts = samples.groupBy("case_id").agg(F.min("ts").alias("ts"))
    first = samples.join(first_ts, on=["case_id", "ts"], how="left_semi").groupBy("case_id").agg(
        F.min("department").alias("department"), F.min("age").alias("age"), F.min("sex").alias("sex")
    )
    j = registry.select("case_id", "record_count", "schema_version").join(first, on="case_id", how="left")
    dept = F.when(F.col("department").isNull() | (F.col("department") == ""), F.lit(default)).otherwise(
        F.col("department")
    )
    return j.select("case_id", "record_count", "schema_version", dept.alias("department"), "age", "sex")


def list_cases(registry: DataFrame) -> DataFrame:
    """The registry in case order, numbered 1..n, with its lineage fields."""
    flat = registry.select(
        "case_id",
        "record_count",
        "schema_version",
        F.col("provenance.step").alias("step"),
        F.col("provenance.timestamp").alias("loaded_at"),
    )
    order = [F.col(c).asc_nulls_first() for c in ("case_id", "loaded_at", "record_count", "schema_version", "step")]
    ranked = global_positions(flat, "case_id", order)
    return ranked.select("position", "case_id", "record_count", "schema_version", "step", "loaded_at")


def case_search(registry: DataFrame, query: str | None) -> DataFrame:
    """Distinct registered case ids whose decimal text contains the trimmed query."""
    q = (query or "").strip()
    ids = registry.select("case_id").where(F.col("case_id").isNotNull()).distinct()
    if not q:
        return ids
    return ids.where(F.instr(F.col("case_id").cast("string"), q) > 0)


def points_by_case(samples: DataFrame) -> DataFrame:
    return samples.groupBy("case_id").agg(F.count(F.lit(1)).cast("long").alias("n_points"))


def summary_stats(samples: DataFrame) -> DataFrame:
    """Per case and track: n_rows, n_values, mean, min, max, std_pop."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in VALUE_COLS:
        aggs += [
            F.count(c).alias(f"{c}_n"),
            F.avg(c).alias(f"{c}_mean"),
            F.min(c).alias(f"{c}_min"),
            F.max(c).alias(f"{c}_max"),
            F.stddev_pop(c).alias(f"{c}_std"),
        ]
    wide = samples.groupBy("case_id").agg(*aggs)
    rows = [
        F.struct(
            F.lit(KEY_OF_COLUMN[c]).alias("track"),
            F.col(f"{c}_n").cast("long").alias("n_values"),
            F.col(f"{c}_mean").alias("mean"),
            F.col(f"{c}_min").alias("min"),
            F.col(f"{c}_max").alias("max"),
            F.col(f"{c}_std").alias("std_pop"),
        )
        for c in VALUE_COLS
    ]
    out = wide.select("case_id", F.col("n_rows").cast("long"), F.explode(F.array(*rows)).alias("_r"))
    return out.select("case_id", "_r.track", "n_rows", "_r.n_values", "_r.mean", "_r.min", "_r.max", "_r.std_pop")


def window_start(ts: str, width_seconds: int) -> F.Column:
    """Start of the fixed window of ``width_seconds`` holding ``ts``, counted from 2000-01-01."""
    origin = F.lit(WINDOW_ORIGIN).cast("timestamp_ntz")
    w = int(width_seconds) * 1_000_000
    start = F.floor(micros_between(origin, F.col(ts)) / F.lit(w)) * F.lit(w)
    return F.timestamp_add("MICROSECOND", start, origin)


def downsample(samples: DataFrame, width_seconds: int | None = 60) -> DataFrame:
    """Mean of each track per fixed window per case; empty windows are omitted.

    A width of 0 or None returns the raw samples; a negative width is refused.
    """
    if width_seconds is not None and width_seconds < 0:
        raise ValueError("window width must not be negative")
    if not width_seconds:
        return samples.select("case_id", F.col("ts").alias("window_start"), *VALUE_COLS)
    return samples.groupBy("case_id", window_start("ts", width_seconds).alias("window_start")).agg(
        *[F.avg(c).alias(c) for c in VALUE_COLS]
    )


def case_kpis(series: DataFrame, registry: DataFrame) -> DataFrame:
    """Per case of the series: record count, window count, mean of window means of hr and spo2."""
    per_case = series.groupBy("case_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_windows"),
        F.round(F.avg("hr"), 1).alias("mean_hr"),
        F.round(F.avg("spo2"), 1).alias("mean_spo2"),
    )
    counts = registry.groupBy("case_id").agg(F.max("record_count").alias("record_count"))
    return per_case.join(counts, on="case_id", how="left").select(
        "case_id", F.col("record_count").cast("long"), "n_windows", "mean_hr", "mean_spo2"
    )


def case_mean(samples: DataFrame, col: str = "hr") -> DataFrame:
    return samples.groupBy("case_id").agg(F.avg(col).alias(f"mean_{col}"))


def threshold_count(bronze: DataFrame, col: str = "hr", threshold: float = 80.0) -> DataFrame:
    """Number of rows whose ``col`` is greater than ``threshold``."""
    return bronze.where(F.col(col) > F.lit(threshold)).agg(F.count(F.lit(1)).cast("long").alias("n"))


def null_cells(cols: Sequence[str]) -> F.Column:
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).isNull().cast("int")
    return total


def count_nulls(rows: DataFrame, time_col: str) -> DataFrame:
    """One row with the number of rows and of null cells among the time column and the five tracks."""
    nulls = F.coalesce(F.sum(null_cells([time_col, *VALUE_COLS])), F.lit(0))
    return rows.agg(F.count(F.lit(1)).alias("n_rows"), nulls.cast("long").alias("null_cells"))


def count_grid_nulls(winners: DataFrame) -> DataFrame:
    """``count_nulls`` of the bronze grid, worked out from the ticks that hold a reading.

    A case's grid has a row for each tick up to its last one; what its tracks do not fill is null.
    """
    filled = [F.count(c).alias(f"n_{c}") for c in VALUE_COLS]
    cases = winners.groupBy("case_id").agg((F.max("tick") + 1).alias("ticks"), *filled)
    cases = cases.where(F.least(*[F.col(f"n_{c}") for c in VALUE_COLS]) > 0)
    empty = F.lit(len(VALUE_COLS)) * F.col("ticks") - sum((F.col(f"n_{c}") for c in VALUE_COLS), F.lit(0))
    return cases.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for c, n in (("ticks", "n_rows"), (empty, "null_cells"))])


def null_rate(counts: dict[str, DataFrame]) -> DataFrame:
    """The ``count_nulls`` of each named layer as one table, with the share of null cells in percent."""
    layers = [count.select(F.lit(name).alias("layer"), "n_rows", "null_cells") for name, count in counts.items()]
    cells = F.lit(float(1 + len(VALUE_COLS))) * F.col("n_rows")
    pct = F.when(F.col("n_rows") > 0, F.lit(100.0) * F.col("null_cells") / cells).otherwise(0.0)
    return reduce(DataFrame.unionByName, layers).withColumn("null_pct", pct)


def before_after(bronze: DataFrame, silver: DataFrame, first: int = 500, last: int = 799) -> DataFrame:
    """Heart rate at bronze positions first..last per case, with the silver value at the same time.

    Bronze holds one row for every tick from 0, so the zero-based position of a
    row is its tick and the slice is a range filter.
    """
    b = bronze.where((F.col("t_sec") >= first) & (F.col("t_sec") <= last)).select(
        "case_id", F.col("t_sec").cast("int").alias("position"), "t_sec", F.col("hr").alias("hr_bronze")
    )
    s = silver.select("case_id", "t_sec", F.col("hr").alias("hr_silver"))
    return b.join(s, on=["case_id", "t_sec"], how="left").select("case_id", "position", "t_sec", "hr_bronze", "hr_silver")


def case_quality_profile(bronze: DataFrame, silver: DataFrame, dimension: DataFrame, default: str = "UNKNOWN") -> DataFrame:
    b = bronze.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.sum(null_cells(VALUE_COLS)).alias("bronze_null_cells")
    )
    flags = F.lit(False)
    for c in VALUE_COLS:
        flags = flags | F.col(f"{c}_outlier")
    s = silver.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.sum(null_cells(VALUE_COLS)).alias("silver_null_cells"),
        F.count_if(flags).alias("outlier_rows"),
    )
    dept = dimension.select(F.col("caseid").alias("case_id"), F.col("department").alias("_d"))
    j = b.join(s, on="case_id", how="left").join(dept, on="case_id", how="left")

    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return j.select(
        "case_id",
        F.coalesce(F.col("_d"), F.lit(default)).alias("department"),
        z("bronze_rows"),
        z("silver_rows"),
        z("bronze_null_cells"),
        z("silver_null_cells"),
        z("outlier_rows"),
    )


def out_of_range_by_track(samples: DataFrame, catalog: DataFrame, sensor: str = SENSOR_NAME) -> DataFrame:
    """Per case and matched catalog entry: values, values below min and above max."""
    names = {t.short: t.column for t in TRACKS}
    entries = catalog.where((F.col("sensor_name") == sensor) & F.col("track_name").isin(list(names)))
    long = samples.select(
        "case_id",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("track_name"), F.col(c).alias("v")) for n, c in names.items()])
        ).alias("_t"),
    ).select("case_id", "_t.track_name", "_t.v")
    j = long.join(F.broadcast(entries.select("track_name", "expected_range")), on="track_name", how="inner")
    return j.groupBy("case_id", "track_name").agg(
        F.count("v").cast("long").alias("n_values"),
        F.count_if(F.col("v") < F.col("expected_range.min")).cast("long").alias("n_below"),
        F.count_if(F.col("v") > F.col("expected_range.max")).cast("long").alias("n_above"),
    )


def silver_outlier_counts(silver: DataFrame) -> DataFrame:
    """Per department and track: non-null values and outliers; five rows per department."""
    aggs = []
    for c in VALUE_COLS:
        aggs += [F.count(c).alias(f"{c}_n"), F.count_if(F.col(f"{c}_outlier")).alias(f"{c}_o")]
    wide = silver.groupBy("department").agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("track"), F.col(f"{c}_n").cast("long").alias("n_values"), F.col(f"{c}_o").cast("long").alias("n_outliers"))
        for c in VALUE_COLS
    ]
    return wide.select("department", F.explode(F.array(*rows)).alias("_r")).select("department", "_r.*")


def department_rule_counts(silver: DataFrame) -> DataFrame:
    """Per department: samples and samples breaking the shock-index or hypotension rule."""
    s, h = shock_flag(), hypotension_flag()
    return silver.groupBy("department").agg(
        F.count(F.lit(1)).cast("long").alias("n_samples"),
        F.count_if(s).cast("long").alias("n_shock_index"),
        F.count_if(h).cast("long").alias("n_severe_hypotension"),
        F.count_if(s | h).cast("long").alias("n_either"),
    )


def shock_index_scores(samples: DataFrame) -> DataFrame:
    return samples.select("case_id", "ts", shock_index().alias("shock_index"))
