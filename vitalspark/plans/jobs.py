"""Named jobs. Each reads the tables under ``tables_dir`` and returns a DataFrame.

Parameters keep the defaults the dashboard and the batch scripts use; every
job also has a lower-level operator in ``vitalspark.operators`` that takes
DataFrames, for use inside other pipelines.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.operators import anomalies as A
from vitalspark.operators import clean as C
from vitalspark.operators import cohort as CH
from vitalspark.operators import courses as CO
from vitalspark.operators import gold as G
from vitalspark.operators import governance as GV
from vitalspark.operators import ingest as I
from vitalspark.operators import rules as R
from vitalspark.operators import series as SR
from vitalspark.operators import stats as ST
from vitalspark.operators import detection as DT
from vitalspark.operators.ordered import ROWS_PER_FILE, row_partitions
from vitalspark.operators import models as MD
from vitalspark.operators import percentiles as PC
from vitalspark.plans import layers as L
from vitalspark.schema import TRACKS, VALUE_COLS
from vitalspark.functions import metric_key
from vitalspark.session import materialize, scratch_path
from vitalspark.sources import storage as SG
from vitalspark.sources.tables import Tables, read_gold
from vitalspark.streaming import bronze as SB

LOG = logging.getLogger(__name__)

# Load time stamped on registry rows and anomaly runs by the named jobs.
LOAD_TIME = dt.datetime(2024, 6, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# ---------------------------------------------------------------- bronze


def cases_with_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases whose accepted readings cover all five vital tracks."""
    return I.cases_with_tracks(L.tables(spark, tables_dir).readings())


def first_cases(spark: SparkSession, tables_dir: str, n: int | None = 50) -> DataFrame:
    """The first ``n`` qualifying cases by ascending id, the cap applied before landing."""
    return I.first_cases(cases_with_tracks(spark, tables_dir), n)


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings on one fixed one-second grid per qualifying case."""
    return L.bronze(L.tables(spark, tables_dir))


def reading_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings that ingestion rejects, with the first failing reason."""
    return I.reading_quarantine(L.tables(spark, tables_dir).readings())


def threshold_count(spark: SparkSession, tables_dir: str, threshold: float = 80.0) -> DataFrame:
    """Bronze samples with heart rate above ``threshold`` over all cases."""
    # Grid ticks without a reading have a null hr and never count, so the count runs on the heart rate's winners.
    readings = L.tables(spark, tables_dir).readings()
    heart_rate = [(track.raw, track.column) for track in TRACKS if track.column == "hr"]
    winners = I.tick_winners(readings, heart_rate).join(I.cases_with_tracks(readings), "case_id", "left_semi")
    return SR.threshold_count(winners, "hr", threshold)


# ---------------------------------------------------------------- silver


def interpolate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows without empty rows, short gaps filled by position."""
    return C.interpolate_gaps(L.value_rows(L.tables(spark, tables_dir))).drop("_chunk")


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows of every bronze case with outlier flags and department."""
    return L.silver(L.tables(spark, tables_dir))


def department_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department, cleaned samples breaking a clinical rule."""
    return SR.department_rule_counts(bronze_to_silver(spark, tables_dir))


def silver_outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-range silver values per department and track."""
    return SR.silver_outlier_counts(bronze_to_silver(spark, tables_dir))


def clinical_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clinical record as one row per case (latest version)."""
    return L.dimension(L.tables(spark, tables_dir))


def before_after(spark: SparkSession, tables_dir: str, first: int = 500, last: int = 799) -> DataFrame:
    """Bronze heart rate at positions first..last with the silver value at the same time."""
    t = L.tables(spark, tables_dir)
    bronze, silver = L.bronze_and_silver(t)
    return SR.before_after(bronze, silver, first, last)


def case_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case: rows and empty cells before and after cleaning, and outlier rows."""
    t = L.tables(spark, tables_dir)
    bronze, silver = L.bronze_and_silver(t)
    return SR.case_quality_profile(bronze, silver, L.dimension(t))


def null_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of empty cells in the bronze, silver and gold layers."""
    t = L.tables(spark, tables_dir)
    return SR.null_rate(
        {
            "bronze": SR.count_grid_nulls(I.tick_winners(t.readings())),
            "silver": SR.count_nulls(L.silver(t), "t_sec"),
            "gold": SR.count_nulls(L.samples(t), "ts"),
        }
    )


# ---------------------------------------------------------------- gold


def unloaded_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver cases the next gold load would pick up."""
    t = L.tables(spark, tables_dir)
    # Filling gaps neither adds nor drops rows, so the rows are counted before it.
    return G.unloaded_cases(L.value_rows(t, unloaded=True), t.registry())


def silver_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows the next load appends (unregistered silver cases, with metadata)."""
    t = L.tables(spark, tables_dir)
    return G.gold_rows(L.silver(t, unloaded=True), L.dimension(t), t.registry())


def gold_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold as readers should see it: distinct rows of registered cases."""
    return L.samples(L.tables(spark, tables_dir))


def registry_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows violating a required field or the one-row-per-case rule."""
    reg = L.tables(spark, tables_dir).registry()
    GV.check_registry_schema(reg)
    return GV.registry_audit(reg)


def track_catalog_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The track catalog after applying the pending changes."""
    t = L.tables(spark, tables_dir)
    return GV.track_catalog_upsert(t.catalog(), t.catalog_changes())


def gold_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered samples in time order with a position per case."""
    return SR.gold_scan(L.samples(L.tables(spark, tables_dir)))


def case_series(spark: SparkSession, tables_dir: str, tracks: Sequence[str] | None = ("Solar8000/HR", "Solar8000/PLETH_SPO2", "Vent7/ETCO2")) -> DataFrame:
    """Each registered case's series for the chosen tracks."""
    return SR.case_series(L.samples(L.tables(spark, tables_dir)), tracks)


def gold_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples as documents with nested metadata and a sparse metrics map."""
    return SR.gold_documents(L.samples(L.tables(spark, tables_dir)))


def case_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered cases with department, age and sex from their gold samples."""
    t = L.tables(spark, tables_dir)
    return SR.case_catalog(L.samples(t), t.registry())


def list_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load registry in case order with its lineage fields."""
    return SR.list_cases(L.tables(spark, tables_dir).registry())


def case_search(spark: SparkSession, tables_dir: str, query: str | None = " 13 ") -> DataFrame:
    """Registered case ids containing the typed fragment."""
    return SR.case_search(L.tables(spark, tables_dir).registry(), query)


def points_by_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of samples of each registered case."""
    return SR.points_by_case(L.samples(L.tables(spark, tables_dir)))


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case and track: rows, values, mean, min, max and population deviation."""
    return SR.summary_stats(L.samples(L.tables(spark, tables_dir)))


def downsample(spark: SparkSession, tables_dir: str, width_seconds: int | None = 60) -> DataFrame:
    """Per-window track means of every registered case."""
    return SR.downsample(L.samples(L.tables(spark, tables_dir)), width_seconds)


def case_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case: registered record count and mean of the one-minute window means of hr and spo2."""
    t = L.tables(spark, tables_dir)
    return SR.case_kpis(SR.downsample(L.samples(t), 60), t.registry())


def case_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean heart rate of each registered case."""
    return SR.case_mean(L.samples(L.tables(spark, tables_dir)), "hr")


def out_of_range_by_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case and catalog track: values, values below and values above the expected range."""
    t = L.tables(spark, tables_dir)
    return SR.out_of_range_by_track(L.samples(t), t.catalog())


# ---------------------------------------------------------------- rules and statistics


def clinical_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shock-index and severe-hypotension flags of every sample and their OR, the evaluation label."""
    s = L.samples(L.tables(spark, tables_dir)).select("case_id", "ts", "hr", "spo2", "sbp", "mbp")
    return R.clinical_rules(s)


def _zscore(spark: SparkSession, tables_dir: str, scope: str, threshold: float = 3.0) -> DataFrame:
    s = L.samples(L.tables(spark, tables_dir)).select("case_id", "ts", *VALUE_COLS)
    return ST.zscore_flags(s, VALUE_COLS, threshold, scope)


def zscore_flags(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Per-track z-score flags with the case's sample deviation and their OR."""
    return _zscore(spark, tables_dir, "case", threshold)


def zscore_flags_pooled(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Per-track z-score flags with deviations over all registered samples and their OR."""
    return _zscore(spark, tables_dir, "pooled", threshold)


def mean_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples with missing values replaced by their case mean."""
    s = L.samples(L.tables(spark, tables_dir)).select("case_id", "ts", *VALUE_COLS)
    return ST.mean_impute(s)


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples scaled per case to zero mean and unit population deviation after imputation."""
    s = L.samples(L.tables(spark, tables_dir)).select("case_id", "ts", *VALUE_COLS)
    return ST.standardize(s)


def percentile_flag(spark: SparkSession, tables_dir: str, q: float = 0.95) -> DataFrame:
    """Shock index flagged strictly above its case's interpolated 95th percentile."""
    scores = SR.shock_index_scores(L.samples(L.tables(spark, tables_dir)))
    return ST.percentile_flag(scores, "shock_index", q, "case").select("case_id", "ts", "shock_index", "p95", "flagged")


def pooled_percentile_flag_approx(spark: SparkSession, tables_dir: str, q: float = 0.95) -> DataFrame:
    """Approximate pooled 95th percentile of the shock index with exact counts above it."""
    scores = SR.shock_index_scores(L.samples(L.tables(spark, tables_dir)))
    return ST.approx_percentile_count(scores, "shock_index", q)


def shock_index_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Pooled shock index in equal-width bins with the rule's cut."""
    scores = SR.shock_index_scores(L.samples(L.tables(spark, tables_dir)))
    return ST.histogram(scores, "shock_index", bins, threshold=R.SHOCK_INDEX_THRESHOLD)


def _rules_and_z(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = L.samples(L.tables(spark, tables_dir)).select("case_id", "ts", *VALUE_COLS)
    return R.clinical_rules(ST.zscore_flags(s, VALUE_COLS, 3.0, "case"))


def flag_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of the two rule flags and the z-score flag as a pair table."""
    df = _rules_and_z(spark, tables_dir)
    return ST.flag_correlation(
        df,
        {
            "shock_index": F.col("shock_index_anomaly"),
            "severe_hypotension": F.col("severe_hypotension_anomaly"),
            "statistical": F.col("statistical_anomaly"),
        },
    )


def rules_vs_zscore_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification report of the per-case z-score detector against the clinical-rule label."""
    df = _rules_and_z(spark, tables_dir)
    return ST.classification_report(df, F.col("label"), F.col("statistical_anomaly"))


# ---------------------------------------------------------------- anomaly history


def current_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case's latest detection run, one row per anomalous timestamp with its methods."""
    return L.current(L.tables(spark, tables_dir))


def filter_anomalies(spark: SparkSession, tables_dir: str, method: str = A.HIGH_SEVERITY) -> DataFrame:
    """Current anomalies kept by a method name, all, or high severity (three or more methods)."""
    kept = A.filter_anomalies(current_anomalies(spark, tables_dir), method)
    return kept.select("case_id", "timestamp", "methods", F.size("methods").cast("int").alias("n_methods"))


def severity_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current anomaly graded high, medium or moderate by how many methods agree."""
    return A.severity_tier(current_anomalies(spark, tables_dir))


def anomaly_page(spark: SparkSession, tables_dir: str, method: str = A.ALL, limit: int | None = 50) -> DataFrame:
    """The first ``limit`` filtered anomalies of each case in time order, with shown, filtered and total counts."""
    return A.anomaly_page(current_anomalies(spark, tables_dir), method, limit)


def method_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case: current anomalies per method and the number of anomalous rows."""
    return A.method_summary(current_anomalies(spark, tables_dir))


def anomaly_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sample with heart-rate and systolic markers where a current anomaly falls on it."""
    t = L.tables(spark, tables_dir)
    return A.anomaly_overlay(L.samples(t), L.current(t))


def downsampled_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute window means with markers where an anomaly falls exactly on a window start."""
    t = L.tables(spark, tables_dir)
    return A.downsampled_overlay(SR.downsample(L.samples(t), 60), L.current(t))


def anomaly_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report row per current anomaly: vitals, rounded shock index, critical mark, pressure text."""
    t = L.tables(spark, tables_dir)
    return A.anomaly_detail(L.current(t), L.samples(t))


def anomaly_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings shown to clinicians for each current anomaly's methods."""
    return A.anomaly_diagnosis(current_anomalies(spark, tables_dir))


def anomaly_rate_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of samples flagged by the latest detection runs, per stored department."""
    t = L.tables(spark, tables_dir)
    return A.anomaly_rate_by_department(L.samples(t), L.current(t))


def anomaly_run_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case's latest detection run against the run before it: added, gone and changed anomalies."""
    return A.anomaly_run_compare(L.tables(spark, tables_dir).anomaly_log())


def anomaly_csv_export(spark: SparkSession, tables_dir: str, method: str = A.ALL) -> DataFrame:
    """CSV fields of each case's current anomalies with their vitals (write with exports.write_anomaly_csv)."""
    t = L.tables(spark, tables_dir)
    return A.anomaly_csv_rows(L.current(t), L.samples(t), method)


def detection_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON detection summary per case from its latest run."""
    t = L.tables(spark, tables_dir)
    return A.detection_documents(L.current(t), L.samples(t))


def series_json_export(spark: SparkSession, tables_dir: str, width_seconds: int | None = None) -> DataFrame:
    """Every registered case's series as JSON records, raw or windowed (write with exports.write_series_json)."""
    from vitalspark.plans.exports import series_documents

    return series_documents(L.samples(L.tables(spark, tables_dir)), width_seconds)



# ---------------------------------------------------------------- models


def _features(spark: SparkSession, tables_dir: str, cols: Sequence[str] = VALUE_COLS) -> DataFrame:
    return L.samples(L.tables(spark, tables_dir)).select("case_id", "ts", *cols)


def isolation_forest(spark: SparkSession, tables_dir: str, contamination: float = 0.05) -> DataFrame:
    """Per case: isolation-forest score of every sample, flagged above the case's 95th percentile."""
    return MD.isolation_forest(_features(spark, tables_dir), scope="case", contamination=contamination)


def isolation_forest_pooled(spark: SparkSession, tables_dir: str, contamination: float = 0.05) -> DataFrame:
    """One forest over all registered samples, flagged above the pooled 95th percentile."""
    return MD.isolation_forest(_features(spark, tables_dir), scope="pooled", contamination=contamination)


def autoencoder(spark: SparkSession, tables_dir: str, percentile: float = 95.0, max_epochs: int = 500) -> DataFrame:
    """Per case: reconstruction error of every sample, flagged above the case's 95th percentile."""
    return MD.autoencoder(_features(spark, tables_dir), scope="case", percentile=percentile, max_epochs=max_epochs)


def autoencoder_pooled(spark: SparkSession, tables_dir: str, percentile: float = 95.0, max_epochs: int = 500) -> DataFrame:
    """One reconstruction network over all registered samples, flagged above the pooled 95th percentile."""
    return MD.autoencoder(_features(spark, tables_dir), scope="pooled", percentile=percentile, max_epochs=max_epochs)


def detect_by_method(
    spark: SparkSession,
    tables_dir: str,
    method: str = "statistical",
    features: Sequence[str] = ("hr", "sbp"),
    threshold: float = 2.5,
) -> DataFrame:
    """One named detector on the chosen features with its threshold parameter."""
    return DT.detect_by_method(_features(spark, tables_dir), method, features, threshold)


def detection_run(
    spark: SparkSession,
    tables_dir: str,
    anomaly_dir: str | None = None,
    run_id: str | None = None,
    detected_at: dt.datetime | None = None,
    case_ids: Sequence[int] | None = None,
    z_threshold: float = 3.0,
    contamination: float = 0.05,
    percentile: float = 95.0,
) -> DataFrame:
    """All five detectors on every registered case, or on ``case_ids``; returns the scored samples.

    The anomalous ones are persisted as one run under ``anomaly_dir`` (by
    default a new scratch folder), and their count is logged.
    """
    samples = _features(spark, tables_dir)
    if case_ids is not None:
        chosen = spark.createDataFrame([(int(i),) for i in case_ids], "case_id long")
        samples = samples.join(chosen, "case_id", "left_semi")
    scored = _persisted_run(samples, anomaly_dir, run_id, detected_at, z_threshold, contamination, percentile)
    return scored.drop("score", "reconstruction_error")


def _persisted_run(
    samples: DataFrame,
    anomaly_dir: str | None,
    run_id: str | None,
    detected_at: dt.datetime | None,
    z_threshold: float,
    contamination: float,
    percentile: float,
) -> DataFrame:
    scored = materialize(DT.detection_run(samples, "case", z_threshold, contamination, percentile))
    folder = anomaly_dir or scratch_path(samples.sparkSession, "anomalies")
    run = run_id or DT.new_run_id()
    count = DT.persist_run(scored, folder, run, detected_at or dt.datetime.now(dt.timezone.utc))
    LOG.info("detection run %s: %d anomaly rows written to %s", run, count, folder)
    return scored


def detect_chosen_cases(
    spark: SparkSession,
    tables_dir: str,
    case_ids: Sequence[int] | None = None,
    z_threshold: float = 2.5,
    contamination: float = 0.02,
    percentile: float = 99.0,
    anomaly_dir: str | None = None,
) -> DataFrame:
    """All five detectors on chosen loaded cases, by default those that no earlier run covers.

    Stricter model cuts and a lower z threshold suit a first look at new cases.
    Returns the samples with their flags and both model scores, and persists
    the anomalous ones as one run.
    """
    samples = _features(spark, tables_dir)
    if case_ids is None:
        samples = samples.join(L.tables(spark, tables_dir).anomaly_log().select("case_id"), "case_id", "left_anti")
    else:
        samples = samples.join(spark.createDataFrame([(int(i),) for i in case_ids], "case_id long"), "case_id", "left_semi")
    scored = _persisted_run(samples, anomaly_dir, None, None, z_threshold, contamination, percentile)
    return scored.select(
        "case_id",
        "ts",
        *VALUE_COLS,
        "shock_index_anomaly",
        "severe_hypotension_anomaly",
        "statistical_anomaly",
        F.col("score").alias("isolation_score"),
        "isolation_forest_anomaly",
        "reconstruction_error",
        "autoencoder_anomaly",
    )


def evaluate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification reports of the pooled forest and network against the clinical-rule label."""
    return DT.evaluate_models(_features(spark, tables_dir)).report


# ---------------------------------------------------------------- streaming


def _run_reading_stream(spark: SparkSession, tables_dir: str, out_dir: str | None) -> str:
    out = out_dir or scratch_path(spark, "reading-stream")
    folder, file_glob = SB.stream_source(spark, Tables(spark, tables_dir).path("vital_readings"))
    query = SB.start_bronze_stream(SB.readings_stream(spark, folder, file_glob), out, f"{out}/_checkpoint")
    query.awaitTermination()
    return out


def stream_bronze_grid(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the readings into the winners log, then read the bronze grid it keeps."""
    out = _run_reading_stream(spark, tables_dir, out_dir)
    log = SB.winners_log(spark, out)
    return SB.bronze_from_winners(SB.merged_winners(spark, out, log), log)


def stream_vital_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the readings into the winners log, then read the shock and hypotension alerts."""
    out = _run_reading_stream(spark, tables_dir, out_dir)
    return SB.alerts_from_winners(SB.merged_winners(spark, out))


# ---------------------------------------------------------------- steps and sinks


def drop_empty_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows that hold at least one track value (empty rows are dropped before filling)."""
    return C.drop_empty_rows(bronze_ingest(spark, tables_dir))


def range_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with one out-of-range flag per track, values unchanged."""
    return C.range_flags(bronze_ingest(spark, tables_dir))


def department_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department of every bronze case from its latest clinical record, UNKNOWN when missing."""
    t = L.tables(spark, tables_dir)
    cases = I.cases_with_tracks(t.readings()).select("case_id")
    return C.add_department(cases, L.dimension(t))


def case_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata copied into each gold row of a case: sensor, department, age (whole years), sex."""
    return G.case_metadata(L.dimension(L.tables(spark, tables_dir)))


def metric_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track names of the feed with their gold keys and reading counts."""
    readings = L.tables(spark, tables_dir).readings()
    return readings.groupBy("track").agg(F.count(F.lit(1)).alias("n_readings")).select(
        "track", metric_key("track").alias("metric_key"), "n_readings"
    )


def registry_entries(spark: SparkSession, tables_dir: str, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Registry rows the next gold load writes: one per case with its gold row count."""
    entries = G.registry_entries(silver_to_gold(spark, tables_dir), loaded_at)
    return entries.select(
        "case_id",
        "record_count",
        "schema_version",
        F.col("provenance.step").alias("step"),
        F.col("provenance.timestamp").alias("loaded_at"),
    )


def _sink_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or scratch_path(spark, name)


def _sorting_tasks(spark: SparkSession, tables_dir: str) -> int:
    """Tasks that sort a layer's rows when it is written, by the number of readings."""
    return row_partitions(L.tables(spark, tables_dir).readings(), ROWS_PER_FILE)


def bronze_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write bronze partitioned by case and read it back."""
    path = _sink_dir(spark, out_dir, "bronze")
    SG.write_bronze(bronze_ingest(spark, tables_dir), path, _sorting_tasks(spark, tables_dir))
    return spark.read.parquet(path).select("case_id", "t_sec", *VALUE_COLS)


def silver_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write silver partitioned by department and read it back."""
    path = _sink_dir(spark, out_dir, "silver")
    silver = bronze_to_silver(spark, tables_dir)
    SG.write_silver(silver, path, _sorting_tasks(spark, tables_dir))
    return SG.read_silver(spark, path).select(*silver.columns)


def skipped_cases(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write silver of all cases that can be cleaned, and return the others with their readings and the reason."""
    path = _sink_dir(spark, out_dir, "silver")
    t = L.tables(spark, tables_dir)
    SG.write_silver(L.silver(t), path, _sorting_tasks(spark, tables_dir))
    return SG.skipped_cases(I.missing_tracks(t.readings()), SG.read_silver(spark, path))


def gold_write(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, loaded_at: dt.datetime = LOAD_TIME
) -> DataFrame:
    """Load unregistered silver cases into a gold folder with its registry, and read the new gold rows back.

    The registry of ``tables_dir`` is copied into the new registry folder first,
    so the load skips the cases registered there.
    """
    root = _sink_dir(spark, out_dir, "gold")
    t = L.tables(spark, tables_dir)
    registry_path = f"{root}/registry"
    t.registry().write.parquet(f"{registry_path}/load_id=existing")
    silver, tasks = L.silver(t, unloaded=True), _sorting_tasks(spark, tables_dir)
    load = SG.load_gold(silver, L.dimension(t), f"{root}/gold", registry_path, loaded_at, partitions=tasks)
    return read_gold(spark, f"{root}/gold/load_id={load.load_id}")


def anomaly_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all detectors, persist the anomalous samples as one run and read that run back."""
    path = _sink_dir(spark, out_dir, "anomalies")
    run_id = DT.new_run_id()
    detection_run(spark, tables_dir, anomaly_dir=path, run_id=run_id, detected_at=LOAD_TIME)
    return spark.read.parquet(path).where(F.col("run_id") == run_id).select(
        "run_id", "case_id", "timestamp", "methods", "detected_at"
    )


def quarantine_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected readings counted per reason, the ingest report beside the quarantine table."""
    return I.quarantine_counts(reading_quarantine(spark, tables_dir)).select("reason", F.col("n_rows").cast("long"))


def cases_without_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases present in the readings that land no bronze rows, with their reading counts."""
    readings = L.tables(spark, tables_dir).readings()
    return SG.cases_without_rows(readings, I.cases_with_tracks(readings))


def model_error_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation side table: 50-bin histogram of the pooled network's reconstruction errors with its threshold."""
    return DT.evaluate_models(_features(spark, tables_dir)).error_histogram


def model_flag_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation side table: Pearson pair table of both rule flags and both pooled model flags."""
    return DT.evaluate_models(_features(spark, tables_dir)).correlation


# ---------------------------------------------------------------- reports across cases and runs


def detection_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every persisted detection run of each case in time order with its anomaly counts."""
    return CH.detection_run_history(L.tables(spark, tables_dir).anomaly_log())


def track_trends(
    spark: SparkSession,
    tables_dir: str,
    tracks: Sequence[str] | None = ("Solar8000/NIBP_MBP", "Solar8000/PLETH_SPO2", "Vent7/ETCO2"),
    width_seconds: int = 300,
) -> DataFrame:
    """Chosen tracks per five-minute window of every loaded case: values, mean, range and spread."""
    return CH.track_trends(L.samples(L.tables(spark, tables_dir)), tracks, width_seconds)


def instability_episodes(spark: SparkSession, tables_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Episodes of samples that break a clinical rule, with their length and worst values."""
    return CH.instability_episodes(L.samples(L.tables(spark, tables_dir)), gap_seconds)


def gold_metadata_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write gold with today's department, age and sex as a new snapshot, log the changed cases' count, and read it back."""
    t = L.tables(spark, tables_dir)
    samples = L.samples(t)
    path = f"{_sink_dir(spark, out_dir, 'gold-metadata')}/samples"
    SG.write_gold_snapshot(CH.refreshed_metadata(samples, L.dimension(t)), path)
    fresh = spark.read.parquet(path)
    CH.outdated_cases(samples, L.dimension(t)).write.mode("errorifexists").parquet(f"{path}-changed-cases")
    LOG.info("metadata refresh: %d cases changed", spark.read.parquet(f"{path}-changed-cases").count())
    return fresh


def case_research_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per loaded case with its clinical record, vital-sign summary and anomaly burden."""
    t = L.tables(spark, tables_dir)
    return CH.case_research_table(L.samples(t), t.clinical(), L.current(t))


def clinical_record_at_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detection run with the clinical record as it stood then, and whether it was corrected since."""
    t = L.tables(spark, tables_dir)
    return CH.clinical_record_at_run(t.anomaly_log(), t.clinical())


def low_oxygen_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes of instability that coincide with low oxygen, for how long, and which began first."""
    return CH.low_oxygen_overlap(L.samples(L.tables(spark, tables_dir)))


def time_to_instability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated share of cases per department that are still stable after a time."""
    t = L.tables(spark, tables_dir)
    return CH.time_to_instability(L.samples(t), L.dimension(t))


def period_percentiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly percentiles of the raw readings, from hourly summaries written to ``out_dir`` first.

    Writing an hour again replaces its summaries only, so new hours leave earlier ones as they are.
    """
    path = _sink_dir(spark, out_dir, "hourly-summaries")
    SG.write_summaries(PC.hourly_summaries(L.tables(spark, tables_dir).readings()), path)
    week = F.date_trunc("week", "hour").cast("date").alias("week_start")
    return PC.period_percentiles(SG.read_summaries(spark, path), week)


def level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments at which a vital sign of a loaded case moves to another level and stays there."""
    return CO.level_shifts(L.samples(L.tables(spark, tables_dir)))


def similar_cases(spark: SparkSession, tables_dir: str, given_case: int | None = None, k: int = 10) -> DataFrame:
    """The loaded cases whose heart rate ran most like that of a given case."""
    return CO.similar_cases(L.samples(L.tables(spark, tables_dir)), given_case, k)


def unusual_stretches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every five minutes of a case's heart rate with their distance to the most similar other five."""
    return CO.unusual_stretches(L.samples(L.tables(spark, tables_dir)))
