"""Bronze grid, gap filling, outlier flags and department lookup on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.compare import spark_rows
from vitalspark.operators import clean as C
from vitalspark.operators import ingest as I
from vitalspark.operators import ordered
from vitalspark.schema import BRONZE_SCHEMA, CLINICAL_SCHEMA, READINGS_SCHEMA, TRACKS

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def bronze(spark, rows):
    """rows: (case_id, t_sec, hr, spo2, sbp, dbp, mbp)."""
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def filled(spark, rows, col="hr"):
    out = C.interpolate_gaps(C.drop_empty_rows(bronze(spark, rows)))
    return [r[col] for r in out.orderBy("case_id", "t_sec").collect()]


def series(values, case_id=1, spo2=98.0):
    return [(case_id, float(i), v, spo2, None, None, None) for i, v in enumerate(values)]


def test_single_gap_is_interpolated_and_outliers_flagged(spark):
    rows = [
        (1, 0.0, 70.0, 98.0, 120.0, None, None),
        (1, 1.0, None, 98.0, 120.0, None, None),
        (1, 2.0, 80.0, 98.0, 120.0, None, None),
        (1, 3.0, 15.0, 40.0, 120.0, None, None),
        (1, 4.0, 300.0, 98.0, 120.0, None, None),
    ]
    out = C.range_flags(C.interpolate_gaps(C.drop_empty_rows(bronze(spark, rows)))).orderBy("t_sec").collect()
    assert out[1]["hr"] == 75.0
    assert out[3]["hr_outlier"] and out[3]["spo2_outlier"]
    assert out[4]["hr_outlier"] and not out[4]["spo2_outlier"]
    assert not any(r["dbp_outlier"] for r in out)


def test_leading_gap_stays_null(spark):
    assert filled(spark, series([None, None, 10.0, 20.0])) == [None, None, 10.0, 20.0]


def test_long_gap_fills_first_five_on_the_whole_slope(spark):
    vals = [0.0] + [None] * 7 + [80.0]
    assert filled(spark, series(vals)) == [0.0, 10.0, 20.0, 30.0, 40.0, 50.0, None, None, 80.0]


def test_trailing_gap_repeats_last_value_five_times(spark):
    vals = [10.0] + [None] * 7
    assert filled(spark, series(vals)) == [10.0] * 6 + [None, None]


def test_position_not_time(spark):
    rows = [(1, 0.0, 70.0, 98.0, None, None, None), (1, 1.0, None, 98.0, None, None, None), (1, 100.0, 80.0, 98.0, None, None, None)]
    assert filled(spark, rows) == [70.0, 75.0, 80.0]


def test_gaps_never_cross_cases(spark):
    rows = series([5.0, 10.0], case_id=1) + series([None, 20.0], case_id=2)
    assert filled(spark, rows) == [5.0, 10.0, None, 20.0]


def test_empty_rows_are_dropped_before_filling(spark):
    rows = [
        (1, 0.0, 10.0, None, None, None, None),
        (1, 1.0, None, None, None, None, None),
        (1, 2.0, None, 90.0, None, None, None),
        (1, 3.0, 30.0, None, None, None, None),
    ]
    out = C.interpolate_gaps(C.drop_empty_rows(bronze(spark, rows))).orderBy("t_sec").collect()
    assert [r["t_sec"] for r in out] == [0.0, 2.0, 3.0]
    assert out[1]["hr"] == 20.0


def test_gap_across_chunk_borders(spark):
    """A case longer than one chunk is filled exactly as one sequence."""
    n = 3 * I.GRID_CHUNK_TICKS + 10
    vals = [float(i) if i % 3 == 0 else None for i in range(n)]
    assert filled(spark, series(vals)) == [float(i) for i in range(n)]


def test_no_unbounded_following_frame(spark):
    rows = series([float(i) if i % 3 == 0 else None for i in range(50)])
    plan = C.interpolate_gaps(C.drop_empty_rows(bronze(spark, rows)))._jdf.queryExecution().executedPlan().toString()
    assert "unboundedfollowing" not in plan.lower()


def pandas_fill(values, limit=5):
    s = pd.Series(values, dtype="float64")
    return s.interpolate(method="linear", limit=limit, limit_area=None, limit_direction="forward").where(
        s.notna().cumsum() > 0
    )


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-100, max_value=300, allow_nan=False)), min_size=1, max_size=40))
def test_filling_matches_positional_linear_interpolation(spark, values):
    got = filled(spark, series(values))
    want = pandas_fill(values)
    for g, w in zip(got, want):
        if w is None or (isinstance(w, float) and math.isnan(w)):
            assert g is None
        else:
            assert g is not None and abs(g - w) < 1e-9


def test_range_flag_bounds_are_valid(spark):
    rows = [(1, 0.0, 20.0, None, None, 190.0, None), (1, 1.0, 250.0, None, None, 180.0, None), (1, 2.0, None, None, None, None, None)]
    out = C.range_flags(bronze(spark, rows)).orderBy("t_sec").collect()
    assert [r["hr_outlier"] for r in out] == [False, False, False]
    assert [r["dbp_outlier"] for r in out] == [True, False, False]


def clinical(spark, rows):
    """Clinical rows made up for the test: (caseid, department, age, hours after T0 of the update)."""
    full = []
    for i, (caseid, dept, age, updated) in enumerate(rows):
        full.append(
            Row(
                caseid=caseid, subjectid=caseid, casestart=T0, caseend=T0, department=dept, optype="x", opname="y",
                age=age, sex="F", height=None, weight=None, asa=None, emergency=None,
                updated_at=T0 + dt.timedelta(hours=updated),
            )
        )
    df = spark.createDataFrame(full, CLINICAL_SCHEMA)
    from pyspark.sql import functions as F

    return df.withColumn("file_pos", F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))


def test_department_lookup_defaults_to_unknown(spark):
    dim = C.clinical_dimension(clinical(spark, [(1, "General Surgery", 50.0, 0), (2, "Cardiac Surgery", 60.0, 0)]))
    rows = bronze(spark, [(1, 0.0, 70.0, None, None, None, None), (99, 0.0, 70.0, None, None, None, None)])
    out = {r["case_id"]: r["department"] for r in C.add_department(rows, dim).collect()}
    assert out == {1: "General Surgery", 99: "UNKNOWN"}


def test_latest_clinical_version_wins(spark):
    dim = C.clinical_dimension(clinical(spark, [(1, "Old", 64.9, 0), (1, "New", 65.5, 5), (2, None, None, 0)]))
    got = {r["caseid"]: (r["department"], r["age"], r["n_versions"]) for r in dim.collect()}
    assert got == {1: ("New", 65.5, 2), 2: (None, None, 1)}


def readings(spark, rows):
    return spark.createDataFrame(
        [(c, tr, t, v, T0 + dt.timedelta(seconds=s)) for c, tr, t, v, s in rows], READINGS_SCHEMA
    )


def test_bronze_grid_winner_and_rejections(spark):
    tracks = ["Solar8000/HR", "Solar8000/PLETH_SPO2", "Solar8000/NIBP_SBP", "Solar8000/NIBP_DBP", "Solar8000/NIBP_MBP"]
    rows = [(1, t, 0.0, 50.0, 0) for t in tracks]
    rows += [
        (1, "Solar8000/HR", 2.2, 60.0, 1),
        (1, "Solar8000/HR", 2.7, 61.0, 1),  # greatest t_sec in tick 2 wins
        (1, "Solar8000/HR", 2.7, 59.0, 0),  # same t_sec, earlier arrival loses
        (1, "Solar8000/HR ", 3.0, 99.0, 0),  # misspelt track: ignored
        (1, "Solar8000/HR", -1.0, 99.0, 0),  # negative time: ignored
        (1, "Solar8000/HR", 3.5, float("nan"), 0),  # NaN: ignored
        (2, "Solar8000/HR", 0.0, 70.0, 0),  # case without the other tracks: not landed
    ]
    out = I.bronze_grid(readings(spark, rows)).orderBy("t_sec").collect()
    assert [r["t_sec"] for r in out] == [0.0, 1.0, 2.0]
    assert [r["hr"] for r in out] == [50.0, None, 61.0]
    assert {r["case_id"] for r in out} == {1}
    q = {r["reason"] for r in I.reading_quarantine(readings(spark, rows)).collect()}
    assert q == {"unknown_track", "negative_time", "missing_value"}


def test_case_metadata_truncates_age_and_keeps_missing(spark):
    from vitalspark.operators.gold import case_metadata

    dim = C.clinical_dimension(
        clinical(spark, [(1, "A", 64.9, 0), (2, "B", float("nan"), 0), (3, "Old", 30.0, 0), (3, "New", 31.5, 2)])
    )
    got = {r["case_id"]: (r["department"], r["age"], r["sensor_name"]) for r in case_metadata(dim).collect()}
    assert got == {1: ("A", 64, "Solar8000"), 2: ("B", None, "Solar8000"), 3: ("New", 31, "Solar8000")}


def test_case_search_is_a_plain_substring(spark):
    from vitalspark.operators.series import case_search
    from vitalspark.schema import REGISTRY_SCHEMA

    reg = spark.createDataFrame([(4100000000137, None, None, None), (4100000000137, None, None, None), (99, None, None, None)], REGISTRY_SCHEMA)
    assert sorted(r["case_id"] for r in case_search(reg, " 137 ").collect()) == [4100000000137]
    assert case_search(reg, "%").count() == 0 and case_search(reg, "_").count() == 0
    assert case_search(reg, "   ").count() == 2


def test_dropping_empty_rows_keeps_the_grid_distributed(spark, scratch, capsys):
    path = f"{scratch}/readings"
    readings(spark, [(1, raw, 5.0, 70.0, 0) for raw in I.RAW_NAMES]).write.parquet(path)
    out = C.drop_empty_rows(I.bronze_grid(spark.read.schema(READINGS_SCHEMA).parquet(path)))
    assert [r["t_sec"] for r in out.collect()] == [5.0]
    capsys.readouterr()
    out.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_more_readings_are_sorted_by_more_tasks(spark, monkeypatch):
    rows = readings(spark, [(c, raw, 5.0, 70.0, 0) for c in range(40) for raw in I.RAW_NAMES])
    monkeypatch.setattr(I, "row_partitions", lambda df: ordered.row_partitions(df, rows_each=10))
    winners = I.tick_winners(rows)
    assert winners.select(F.spark_partition_id()).distinct().count() > ordered.shuffle_partitions(rows)
    assert winners.count() == 40


def test_tasks_order_half_a_million_rows_at_most(spark):
    assert ordered.row_partitions(spark.range(20_000_000)) >= 40


def test_readings_of_one_crowded_hour_are_shared_out(spark):
    # Made-up readings: two monitors send 50 values a second for the same minute of one case.
    seconds = (F.col("id") % 60 + F.col("id") / 6000).alias("t_sec")
    tracks = F.element_at(F.array(*[F.lit(t.raw) for t in TRACKS]), (F.col("id") % 5 + 1).cast("int")).alias("track")
    at = F.timestamp_seconds("id").alias("received_at")
    rows = spark.range(3000).select((F.col("id") % 1 + 1).alias("case_id"), tracks, seconds, F.col("id").cast("double").alias("value"), at)
    winners = I.tick_winners(rows, partitions=8)
    assert winners.select(F.spark_partition_id()).distinct().count() > 1
    ordered = I.ordered_winners(rows)
    assert ordered.select(F.spark_partition_id()).distinct().count() == 1
    assert ordered.count() == winners.count() == 60


def test_readings_are_reduced_to_their_winners_once(spark):
    # Reading the made-up values is counted: once for their number, once for all steps of the cleaning.
    passes = spark.sparkContext.accumulator(0)

    def count(batches):
        passes.add(1)
        yield from batches

    rows = readings(spark, [(1, raw, float(i), 70.0 + i, 0) for raw in I.RAW_NAMES for i in range(3)]).coalesce(1)
    winners = I.ordered_winners(rows.mapInPandas(count, rows.schema)).withColumn("t_sec", F.col("tick").cast("double"))
    assert C.interpolate_gaps(winners).count() == 3
    assert passes.value == 2


def test_bronze_and_cleaning_share_their_winners(spark):
    # Made-up readings with an exact repeat, a case without all tracks and readings without a case.
    passes = spark.sparkContext.accumulator(0)

    def count(batches):
        passes.add(1)
        yield from batches

    rows = [(c, raw, t, 70.0 + t, 0) for c in (1, None) for raw in I.RAW_NAMES for t in (0.0, 0.0, 2.5)] + [(2, "Solar8000/HR", 1.0, 70.0, 0)]
    plain = readings(spark, rows).coalesce(1)
    counted = plain.mapInPandas(count, plain.schema)
    winners = I.kept_winners(counted)
    grid, ordered = I.bronze_grid(counted, winners=winners), I.ordered_winners(counted, winners)
    assert spark_rows(grid) == spark_rows(I.bronze_grid(plain)) and grid.count() == 6
    assert spark_rows(ordered) == spark_rows(I.ordered_winners(plain)) and ordered.count() == 2
    assert passes.value == 2


def test_gap_filling_shuffles_its_rows_once(spark, capsys):
    # Made-up readings with an exact repeat and readings without a case, which cleaning leaves out.
    rows = [(c, raw, t, 70.0 + t, 0) for c in (1, None) for raw in I.RAW_NAMES for t in (0.0, 0.0, 2.5)]
    out = C.interpolate_gaps(I.ordered_winners(readings(spark, rows)).withColumn("t_sec", F.col("tick").cast("double")))
    assert sorted((r["case_id"], r["t_sec"], r["hr"]) for r in out.collect()) == [(1, 0.0, 70.0), (1, 2.0, 72.5)]
    capsys.readouterr()
    out.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    by_chunk = [line for line in plan.splitlines() if "Exchange hashpartitioning(case_id" in line and "REPARTITION_BY_NUM" in line]
    assert sum("ReusedExchange" not in line for line in by_chunk) == 1


def test_gap_filling_leaves_out_rows_without_a_case_or_time(spark):
    rows = [(1, 0.0, 70.0, None, None, None, None), (None, 0.0, 71.0, None, None, None, None), (1, None, 72.0, None, None, None, None)]
    assert filled(spark, rows) == [70.0]
