"""Anomaly history: the current run per case, and the views the dashboard builds on it.

The anomaly log keeps every detection run. The current anomalies of a case
are those of its latest run (greatest ``detected_at``, then greatest
``run_id``), one row per timestamp with the union of its methods in canonical
order. The latest run per case is a grouped maximum, so no case is ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions import canonical_methods, format_number, round3, timestamp_text
from vitalspark.operators.ordered import ordered_positions
from vitalspark.operators.rules import shock_index
from vitalspark.schema import METHODS, VALUE_COLS

HIGH_SEVERITY = "high_severity"
ALL = "all"
# Anomaly positions are numbered per chunk of this many seconds of sample time.
POSITION_CHUNK_SECONDS = 3600


def latest_runs(log: DataFrame) -> DataFrame:
    """case_id, run_id and detected_at of each case's latest run."""
    best = log.groupBy("case_id").agg(F.max(F.struct("detected_at", "run_id")).alias("_w"))
    return best.select("case_id", F.col("_w.run_id").alias("run_id"), F.col("_w.detected_at").alias("detected_at"))


def merge_methods(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key with the union of ``methods`` in canonical order."""
    return rows.groupBy(*keys).agg(canonical_methods(F.flatten(F.collect_set("methods"))).alias("methods"))


def current_anomalies(log: DataFrame) -> DataFrame:
    """Columns: case_id, timestamp, methods, run_id, detected_at."""
    latest = latest_runs(log)
    rows = log.join(latest.select("case_id", "run_id"), on=["case_id", "run_id"], how="left_semi")
    merged = merge_methods(rows, ["case_id", "timestamp"])
    return merged.join(latest, on="case_id", how="inner").select(
        "case_id", "timestamp", "methods", "run_id", "detected_at"
    )


def filter_anomalies(current: DataFrame, method: str = ALL) -> DataFrame:
    """Keep all anomalies, those whose methods contain ``method``, or those with 3+ methods."""
    if method == ALL:
        return current
    if method == HIGH_SEVERITY:
        return current.where(F.size("methods") >= 3)
    return current.where(F.array_contains("methods", method))


def severity_tier(current: DataFrame) -> DataFrame:
    """n_methods and tier: high for 3+, medium for 2, moderate for 1."""
    n = F.size("methods")
    tier = F.when(n >= 3, "high").when(n == 2, "medium").otherwise("moderate")
    return current.select("case_id", "timestamp", n.cast("int").alias("n_methods"), tier.alias("tier"))


def anomaly_page(current: DataFrame, method: str = ALL, limit: int | None = 50) -> DataFrame:
    """The first ``limit`` filtered anomalies per case in time order, with counts.

    Columns: case_id, position, timestamp, methods, shown, filtered, total.
    """
    totals = current.groupBy("case_id").agg(F.count(F.lit(1)).alias("total"))
    kept = filter_anomalies(current, method).select("case_id", "timestamp", "methods")
    hour = F.floor(F.unix_micros(F.col("timestamp").cast("timestamp")) / F.lit(POSITION_CHUNK_SECONDS * 1_000_000))
    ranked = ordered_positions(kept, ["case_id"], [F.col("timestamp")], hour)
    filtered = ranked.groupBy("case_id").agg(F.count(F.lit(1)).alias("filtered"))
    page = ranked if limit is None else ranked.where(F.col("position") <= int(limit))
    page = page.join(filtered, on="case_id").join(totals, on="case_id")
    shown = F.col("filtered") if limit is None else F.least(F.lit(int(limit)).cast("long"), F.col("filtered"))
    return page.select(
        "case_id",
        F.col("position").cast("int"),
        "timestamp",
        "methods",
        shown.cast("long").alias("shown"),
        F.col("filtered").cast("long"),
        F.col("total").cast("long"),
    )


def method_summary(current: DataFrame, methods=METHODS) -> DataFrame:
    """Per case: anomalies per method and the number of anomalous rows."""
    return current.groupBy("case_id").agg(
        *[F.count_if(F.array_contains("methods", m)).cast("long").alias(m) for m in methods],
        F.count(F.lit(1)).cast("long").alias("n_anomalous"),
    )


def sample_values(samples: DataFrame) -> DataFrame:
    """One row per (case_id, ts) with the sample's values; several distinct samples give nulls."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.first(c, ignorenulls=False).alias(c) for c in VALUE_COLS]
    # first() is only used when the group holds exactly one sample.
    vals = samples.groupBy("case_id", "ts").agg(*aggs)
    return vals.select(
        "case_id", "ts", *[F.when(F.col("_n") == 1, F.col(c)).alias(c) for c in VALUE_COLS]
    )


def with_values(anoms: DataFrame, samples: DataFrame) -> DataFrame:
    """Attach the sample values at each anomaly's timestamp (null when none or ambiguous)."""
    # Anomalies are few: only the samples at their times are grouped.
    times = anoms.select("case_id", F.col("timestamp").alias("ts"))
    vals = sample_values(samples.join(times, ["case_id", "ts"], "left_semi")).withColumnRenamed("ts", "timestamp")
    return anoms.join(vals, on=["case_id", "timestamp"], how="left")


def anomaly_overlay(samples: DataFrame, current: DataFrame) -> DataFrame:
    """Each sample with hr and sbp markers where its timestamp is a current anomaly."""
    hits = current.select("case_id", F.col("timestamp").alias("ts"), F.lit(True).alias("_hit"))
    j = samples.join(hits, on=["case_id", "ts"], how="left")
    return j.select(
        "case_id",
        "ts",
        "hr",
        "sbp",
        F.when(F.col("_hit"), F.col("hr")).alias("hr_marker"),
        F.when(F.col("_hit"), F.col("sbp")).alias("sbp_marker"),
    )


def downsampled_overlay(series: DataFrame, current: DataFrame) -> DataFrame:
    """Window means with markers where an anomaly falls exactly on the window start."""
    hits = current.select("case_id", F.col("timestamp").alias("window_start"), F.lit(True).alias("_hit"))
    j = series.join(hits, on=["case_id", "window_start"], how="left")
    return j.select(
        "case_id",
        "window_start",
        "hr",
        "sbp",
        F.when(F.col("_hit"), F.col("hr")).alias("hr_marker"),
        F.when(F.col("_hit"), F.col("sbp")).alias("sbp_marker"),
    )


def rounded_shock_index() -> F.Column:
    return round3(shock_index())


def anomaly_detail(current: DataFrame, samples: DataFrame) -> DataFrame:
    """Report rows: vitals, shock index to three decimals, critical mark, pressure text."""
    j = with_values(current, samples)
    si = rounded_shock_index()
    pressure = F.concat(format_number("sbp"), F.lit("/"), format_number("dbp"), F.lit(" ("), format_number("mbp"), F.lit(")"))
    return j.select(
        "case_id",
        "timestamp",
        "methods",
        *VALUE_COLS,
        si.alias("shock_index"),
        F.coalesce(si > 0.9, F.lit(False)).alias("critical"),
        pressure.alias("pressure"),
    )


def anomaly_diagnosis(current: DataFrame) -> DataFrame:
    """Findings: high_shock_index, hypotension_desaturation, multivariate (either model)."""
    m = F.col("methods")
    findings = F.array_compact(
        F.array(
            F.when(F.array_contains(m, "shock_index"), F.lit("high_shock_index")),
            F.when(F.array_contains(m, "severe_hypotension"), F.lit("hypotension_desaturation")),
            F.when(
                F.array_contains(m, "isolation_forest") | F.array_contains(m, "autoencoder"), F.lit("multivariate")
            ),
        )
    )
    return current.select("case_id", "timestamp", "methods", findings.alias("findings"))


def anomaly_rate_by_department(samples: DataFrame, current: DataFrame, default: str = "UNKNOWN") -> DataFrame:
    """Share of samples flagged by the latest runs, per stored department."""
    hits = current.select("case_id", F.col("timestamp").alias("ts"), F.size("methods").alias("_nm"))
    j = samples.select("case_id", "ts", "department").join(hits, on=["case_id", "ts"], how="left")
    out = j.groupBy(F.coalesce(F.col("department"), F.lit(default)).alias("department")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(F.col("_nm").isNotNull()).alias("n_anomalous"),
        F.count_if(F.col("_nm") >= 3).alias("n_high"),
    )
    return out.select(
        "department",
        F.col("n_samples").cast("long"),
        F.col("n_anomalous").cast("long"),
        F.col("n_high").cast("long"),
        (F.col("n_anomalous") / F.col("n_samples")).alias("rate"),
    )


def anomaly_run_compare(log: DataFrame) -> DataFrame:
    """Compare each case's latest run with the run before it."""
    runs = log.groupBy("case_id", "run_id").agg(F.max("detected_at").alias("detected_at"))
    latest = runs.groupBy("case_id").agg(F.max(F.struct("detected_at", "run_id")).alias("_w")).select(
        "case_id", F.col("_w.run_id").alias("latest_run")
    )
    older = runs.join(latest, on="case_id").where(F.col("run_id") != F.col("latest_run"))
    previous = older.groupBy("case_id").agg(F.max(F.struct("detected_at", "run_id")).alias("_w")).select(
        "case_id", F.col("_w.run_id").alias("previous_run")
    )
    pair = latest.join(previous, on="case_id", how="inner")
    sets = merge_methods(log, ["case_id", "run_id", "timestamp"]).withColumn("methods", F.array_sort("methods"))
    a = sets.join(pair.select("case_id", F.col("latest_run").alias("run_id")), on=["case_id", "run_id"], how="left_semi")
    b = sets.join(pair.select("case_id", F.col("previous_run").alias("run_id")), on=["case_id", "run_id"], how="left_semi")
    a = a.select("case_id", "timestamp", F.col("methods").alias("_ma"))
    b = b.select("case_id", "timestamp", F.col("methods").alias("_mb"))
    both = a.join(b, on=["case_id", "timestamp"], how="full_outer")
    counts = both.groupBy("case_id").agg(
        F.count_if(F.col("_ma").isNotNull()).alias("n_latest"),
        F.count_if(F.col("_mb").isNotNull()).alias("n_previous"),
        F.count_if(F.col("_ma").isNotNull() & F.col("_mb").isNotNull()).alias("n_both"),
        F.count_if(F.col("_ma").isNotNull() & F.col("_mb").isNull()).alias("n_new"),
        F.count_if(F.col("_ma").isNull() & F.col("_mb").isNotNull()).alias("n_gone"),
        F.count_if(F.col("_ma").isNotNull() & F.col("_mb").isNotNull() & (F.col("_ma") != F.col("_mb"))).alias("n_changed"),
    )
    out = pair.join(counts, on="case_id", how="left")
    cnt = ["n_latest", "n_previous", "n_both", "n_new", "n_gone", "n_changed"]
    return out.select(
        "case_id", "latest_run", "previous_run", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cnt]
    )


CSV_HEADER = ("Timestamp", "HR_bpm", "SpO2_pct", "SBP_mmHg", "DBP_mmHg", "MBP_mmHg", "ShockIndex", "Metodi")


def anomaly_csv_rows(current: DataFrame, samples: DataFrame, method: str = ALL) -> DataFrame:
    """The CSV fields of each exported anomaly, as text (empty text stands for null)."""
    j = with_values(filter_anomalies(current, method), samples)
    fields = [
        timestamp_text("timestamp"),
        *[format_number(c) for c in VALUE_COLS],
        format_number(rounded_shock_index()),
        F.array_join("methods", ";"),
    ]
    return j.select(
        "case_id", *[F.coalesce(f, F.lit("")).alias(name) for f, name in zip(fields, CSV_HEADER)]
    )


def detection_documents(current: DataFrame, samples: DataFrame, methods=METHODS) -> DataFrame:
    """One JSON summary per case: counts per method and the anomalous samples in time order."""
    j = with_values(current, samples)
    item = F.struct(
        F.col("timestamp").alias("_order"),
        timestamp_text("timestamp").alias("timestamp"),
        F.col("methods").alias("methods"),
        *[F.col(c).alias(c) for c in VALUE_COLS],
        round3(shock_index()).alias("shock_index"),
    )
    per_case = j.groupBy("case_id").agg(
        F.count(F.lit(1)).cast("long").alias("anomaly_count"),
        *[F.count_if(F.array_contains("methods", m)).cast("long").alias(f"_c_{m}") for m in methods],
        F.array_sort(F.collect_list(item)).alias("_items"),
    )
    items = F.transform("_items", lambda s: s.dropFields("_order"))
    doc = F.struct(
        F.col("case_id"),
        F.col("anomaly_count"),
        F.struct(*[F.col(f"_c_{m}").alias(m) for m in methods]).alias("summary_by_method"),
        items.alias("anomalies"),
    )
    return per_case.select("case_id", "anomaly_count", F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))
