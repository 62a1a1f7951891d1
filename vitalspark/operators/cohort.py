"""Reports across cases and runs: run history, track trends, instability episodes and the research table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions import micros_between, nan_to_null
from vitalspark.operators.clean import add_department, clinical_dimension
from vitalspark.operators.gold import case_metadata
from vitalspark.operators.rules import clinical_rules
from vitalspark.operators.series import WINDOW_ORIGIN, window_start
from vitalspark.operators.temporal import overlapping_periods, with_record_as_of
from vitalspark.schema import KEY_OF_COLUMN, METHODS, TRACKS, VALUE_COLS


def detection_run_history(log: DataFrame) -> DataFrame:
    """Each case's persisted runs in time order, with distinct anomalous timestamps in all and per method.

    ``change`` is the number of anomalies less that of the case's run before.
    """
    moments = log.groupBy("case_id", "run_id", "timestamp").agg(
        F.max("detected_at").alias("detected_at"),
        *[F.max(F.array_contains("methods", m)).alias(m) for m in METHODS],
    )
    runs = moments.groupBy("case_id", "run_id").agg(
        F.max("detected_at").alias("detected_at"),
        *[F.count_if(m).alias(m) for m in METHODS],
        F.count(F.lit(1)).alias("n_anomalous"),
    )
    in_time = Window.partitionBy("case_id").orderBy("detected_at", "run_id")
    return runs.select(
        "case_id",
        F.row_number().over(in_time).cast("long").alias("run_no"),
        "run_id",
        "detected_at",
        *METHODS,
        "n_anomalous",
        (F.col("n_anomalous") - F.lag("n_anomalous").over(in_time)).alias("change"),
    )


def track_trends(samples: DataFrame, tracks: Sequence[str] | None = None, width_seconds: int = 300) -> DataFrame:
    """Per case, fixed window and chosen track: rows, values, mean, range and population deviation.

    A track that gold lacks has no values; no tracks means all five.
    """
    by_key = {key: column for column, key in KEY_OF_COLUMN.items()}
    keys = list(dict.fromkeys(t.replace("/", "_") for t in tracks)) if tracks else [t.key for t in TRACKS]
    present = [by_key[k] for k in keys if k in by_key]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in present:
        summary = (F.count(c).alias("n_values"), F.avg(c).alias("mean"), F.min(c).alias("min"), F.max(c).alias("max"))
        aggs.append(F.struct(*summary, F.stddev_pop(c).alias("std_pop")).alias(c))
    windows = samples.groupBy("case_id", window_start("ts", width_seconds).alias("window_start")).agg(*aggs)
    kind = "struct<n_values:bigint,mean:double,min:double,max:double,std_pop:double>"
    nothing = F.struct(F.lit(0), *[F.lit(None)] * 4).cast(kind)
    summaries = {k: F.col(by_key[k]) if k in by_key else nothing for k in keys}
    values = [F.struct(F.lit(k).alias("track"), s.cast(kind).alias("s")) for k, s in summaries.items()]
    return windows.select("case_id", "window_start", "n_rows", F.explode(F.array(*values)).alias("t")).select(
        "case_id", "window_start", "t.track", "n_rows", "t.s.*"
    )


def episodes(rows: DataFrame, gap_seconds: int, worst: dict[str, tuple[Callable[[str], Column], str]]) -> DataFrame:
    """Rows joined into numbered episodes per case with at most ``gap_seconds`` between neighbours.

    Rows in one stretch of ``gap_seconds`` always belong together, so each
    stretch is summed up first and only stretches are put in order per case.
    ``worst`` maps further columns to a minimum or maximum and its column.
    """
    micros = micros_between(F.lit(WINDOW_ORIGIN).cast("timestamp_ntz"), F.col("ts"))
    stretches = rows.groupBy("case_id", F.floor(micros / F.lit(gap_seconds * 1_000_000)).alias("stretch")).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("n_samples"),
        *[pick(column).alias(name) for name, (pick, column) in worst.items()],
    )
    in_time = Window.partitionBy("case_id").orderBy("stretch")
    pause = micros_between(F.lag("ended_at").over(in_time), F.col("started_at"))
    opens = F.coalesce(pause > F.lit(gap_seconds * 1_000_000), F.lit(True)).cast("long")
    numbered = stretches.withColumn("opens", opens).withColumn("episode", F.sum("opens").over(in_time))
    return numbered.groupBy("case_id", "episode").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_samples").alias("n_samples"),
        *[pick(name).alias(name) for name, (pick, _) in worst.items()],
    )


def instability_episodes(samples: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Samples that break a clinical rule, joined into episodes with at most ``gap_seconds`` between them."""
    worst = {"max_shock_index": (F.max, "shock_index"), "min_mbp": (F.min, "mbp"), "min_spo2": (F.min, "spo2")}
    found = episodes(clinical_rules(samples).where("label"), gap_seconds, worst)
    duration = micros_between(F.col("started_at"), F.col("ended_at")) / F.lit(1_000_000.0)
    return found.select(
        "case_id", "episode", "started_at", "ended_at", duration.alias("duration_sec"), "n_samples", *worst
    )


def low_oxygen_overlap(samples: DataFrame, gap_seconds: int = 300, oxygen_gap_seconds: int = 60) -> DataFrame:
    """Pairs of an instability and a low-oxygen episode of the same case that share time, and which began first.

    Low oxygen is a saturation from 50 to under 90 percent; lower values are invalid.
    ``lead_sec`` is how long low oxygen went on before instability, negative if instability came first.
    """
    low = episodes(samples.where((F.col("spo2") >= 50) & (F.col("spo2") < 90)), oxygen_gap_seconds, {})
    unstable, low = (e.withColumnRenamed("episode", "period") for e in (instability_episodes(samples, gap_seconds), low))
    seconds = lambda start, end: micros_between(F.col(start), F.col(end)) / F.lit(1_000_000.0)
    return overlapping_periods(unstable, low, "case_id").select(
        "case_id",
        F.col("one.period").alias("episode"),
        F.col("other.period").alias("low_oxygen_episode"),
        "overlap_start",
        "overlap_end",
        seconds("overlap_start", "overlap_end").alias("overlap_sec"),
        seconds("other.started_at", "one.started_at").alias("lead_sec"),
    )


def clinical_record_at_run(log: DataFrame, clinical: DataFrame) -> DataFrame:
    """Every detection run with the clinical record as it stood then.

    ``corrected_since`` tells whether a later record changed the department,
    age or sex, or is the first one of the case.
    """
    runs = log.groupBy("case_id", "run_id").agg(F.max("detected_at").alias("detected_at"))
    told = ("department", "age", "sex")
    versions = clinical.select(F.col("caseid").alias("case_id"), "updated_at", "file_pos", *told[:1], nan_to_null("age").alias("age"), "sex")
    known = with_record_as_of(runs, versions, "case_id", "detected_at", "updated_at", "file_pos")
    latest = clinical_dimension(clinical).select(
        F.col("caseid").alias("case_id"), F.struct("updated_at", *told).alias("latest")
    )
    differs = reduce(or_, (~F.col(f"record.{c}").eqNullSafe(F.col(f"latest.{c}")) for c in told), F.col("record").isNull())
    later = F.col("latest.updated_at") > F.col("detected_at")
    return known.join(latest, "case_id", "left").select(
        "case_id",
        "run_id",
        "detected_at",
        F.col("record.updated_at").alias("recorded_at"),
        *[F.col(f"record.{c}").alias(c) for c in told],
        F.coalesce(later & differs, F.lit(False)).alias("corrected_since"),
    )


def time_to_instability(samples: DataFrame, dimension: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per department of how long cases stay stable.

    A case counts from its first sample to its first one that breaks a clinical
    rule; without one it is censored at its last sample. One row per department
    and time at which a case turns unstable, and one at 0. Equal times are
    counted before they are ordered, so a department's window holds distinct times only.
    """
    cases = clinical_rules(samples).groupBy("case_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.min(F.when(F.col("label"), F.col("ts"))).alias("unstable")
    )
    time = micros_between(F.col("first"), F.coalesce("unstable", "last")) / F.lit(1_000_000.0)
    timed = add_department(cases, dimension).select("department", time.alias("time_sec"), F.col("unstable").isNotNull().alias("event"))
    counted = timed.groupBy("department", "time_sec").agg(F.count(F.lit(1)).alias("n"), F.count_if("event").alias("n_events"))
    start = counted.select("department", F.lit(0.0).alias("time_sec"), *[F.lit(0).cast("long").alias(c) for c in ("n", "n_events")]).distinct()
    times = counted.unionByName(start).groupBy("department", "time_sec").agg(*[F.sum(c).alias(c) for c in ("n", "n_events")])
    later = Window.partitionBy("department").orderBy(F.desc("time_sec")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy("department").orderBy("time_sec").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = times.withColumn("n_at_risk", F.sum("n").over(later)).where("n_events > 0 or time_sec = 0")
    nobody_left = F.max(F.col("n_events") == F.col("n_at_risk")).over(so_far)
    stable = F.exp(F.sum(F.when(F.col("n_events") < F.col("n_at_risk"), F.log1p(-F.col("n_events") / F.col("n_at_risk")))).over(so_far))
    survival = F.when(nobody_left, 0.0).otherwise(stable).alias("survival")
    return at_risk.select("department", "time_sec", "n_at_risk", "n_events", survival)


def refreshed_metadata(samples: DataFrame, dimension: DataFrame) -> DataFrame:
    """Samples with the department, age and sex that a load would copy today, one row per distinct result.

    Cases without a clinical record keep what their samples have stored.
    """
    copied = ("department", "age", "sex")
    today = case_metadata(dimension).select("case_id", F.struct(*copied).alias("today"))
    joined = samples.join(today, on="case_id", how="left")
    fresh = {c: F.when(F.col("today").isNotNull(), F.col("today")[c]).otherwise(F.col(c)) for c in copied}
    return joined.withColumns(fresh).select("case_id", "ts", "sensor_name", *copied, *VALUE_COLS).distinct()


def outdated_cases(samples: DataFrame, dimension: DataFrame) -> DataFrame:
    """Cases with at least one sample whose stored department, age or sex differs from today's clinical record."""
    today = case_metadata(dimension).select("case_id", F.struct("department", "age", "sex").alias("today"))
    stored = samples.select("case_id", F.struct("department", "age", "sex").alias("stored")).distinct()
    return stored.join(today, "case_id").where(~F.col("stored").eqNullSafe(F.col("today"))).select("case_id").distinct()


def case_research_table(samples: DataFrame, clinical: DataFrame, current: DataFrame) -> DataFrame:
    """One row per case with samples: its clinical record, vital-sign summary and anomaly burden.

    Means and the lowest pressure use values inside the valid ranges; the count
    of unstable samples uses all values. Anomaly counts are null for a case
    that no detection run covers.
    """
    recorded = ("subjectid", "department", "optype", "asa", "emergency", "age", "sex")
    versions = clinical.withColumn("age", nan_to_null("age"))
    record = (
        versions.groupBy(F.col("caseid").alias("case_id"))
        .agg(F.max_by(F.struct(*recorded), F.struct("updated_at", "file_pos")).alias("r"))
        .select("case_id", "r.*")
    )
    valid = {t.column: F.when(F.col(t.column).between(t.lo, t.hi), F.col(t.column)) for t in TRACKS}
    vitals = clinical_rules(samples).groupBy("case_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        *[F.avg(valid[c]).alias(f"mean_{c}") for c in ("hr", "spo2", "mbp")],
        F.min(valid["mbp"]).alias("min_mbp"),
        F.count_if("label").alias("n_unstable"),
    )
    burden = current.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("n_anomalous"), F.count_if(F.size("methods") >= 3).alias("n_high")
    )
    return vitals.join(record, "case_id", "left").join(burden, "case_id", "left").select(
        "case_id",
        *recorded,
        *("n_samples", "mean_hr", "mean_spo2", "mean_mbp", "min_mbp", "n_unstable", "n_anomalous", "n_high"),
    )
