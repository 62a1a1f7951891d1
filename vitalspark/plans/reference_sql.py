"""Reference SQL (DuckDB dialect) stating what the jobs in ``jobs.py`` return.

Each constant is a plain SQL statement over the tables registered as views
under their own names. The test suite runs them with DuckDB on small data and
compares the results with the Spark jobs. Shared steps are kept as CTE text
and combined below, so every constant is self-contained.
"""

from __future__ import annotations

from vitalspark.schema import TRACKS

# The five vital track names, exact text, in canonical order.
_VITAL_TRACKS = "'Solar8000/HR','Solar8000/PLETH_SPO2','Solar8000/NIBP_SBP','Solar8000/NIBP_DBP','Solar8000/NIBP_MBP'"

_ACCEPTED = f"""
acc AS (
  SELECT case_id, track, t_sec, value, received_at FROM vital_readings
  WHERE track IN ({_VITAL_TRACKS}) AND t_sec >= 0 AND value IS NOT NULL AND NOT isnan(value)
)"""

_BRONZE = _ACCEPTED + """,
qual AS (
  SELECT case_id, CAST(max(floor(t_sec)) AS BIGINT) AS last_tick FROM acc
  GROUP BY case_id HAVING count(DISTINCT track) = 5
),
ranked AS (
  SELECT case_id, CAST(floor(t_sec) AS BIGINT) AS tick, track, value,
         row_number() OVER (PARTITION BY case_id, CAST(floor(t_sec) AS BIGINT), track
                            ORDER BY t_sec DESC, received_at DESC, value DESC) AS rn
  FROM acc
),
win AS (
  SELECT case_id, tick,
    max(CASE WHEN track = 'Solar8000/HR' THEN value END) AS hr,
    max(CASE WHEN track = 'Solar8000/PLETH_SPO2' THEN value END) AS spo2,
    max(CASE WHEN track = 'Solar8000/NIBP_SBP' THEN value END) AS sbp,
    max(CASE WHEN track = 'Solar8000/NIBP_DBP' THEN value END) AS dbp,
    max(CASE WHEN track = 'Solar8000/NIBP_MBP' THEN value END) AS mbp
  FROM ranked WHERE rn = 1 GROUP BY case_id, tick
),
grid AS (SELECT case_id, unnest(range(0, last_tick + 1)) AS tick FROM qual),
bronze AS (
  SELECT g.case_id, CAST(g.tick AS DOUBLE) AS t_sec, w.hr, w.spo2, w.sbp, w.dbp, w.mbp
  FROM grid g LEFT JOIN win w ON g.case_id = w.case_id AND g.tick = w.tick
)"""


def _fill(c: str) -> str:
    return f"""CASE WHEN {c} IS NOT NULL THEN {c}
      WHEN p_{c} IS NOT NULL AND pos - p_{c} <= 5 THEN
        CASE WHEN n_{c} IS NULL THEN pv_{c} ELSE pv_{c} + (nv_{c} - pv_{c}) * (pos - p_{c}) / (n_{c} - p_{c}) END
    END AS {c}"""


def _nb(c: str) -> str:
    return f"""
    max(CASE WHEN {c} IS NOT NULL THEN pos END) OVER (PARTITION BY case_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_{c},
    last_value({c} IGNORE NULLS) OVER (PARTITION BY case_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_{c},
    min(CASE WHEN {c} IS NOT NULL THEN pos END) OVER (PARTITION BY case_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_{c},
    first_value({c} IGNORE NULLS) OVER (PARTITION BY case_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_{c}"""


_COLS = ("hr", "spo2", "sbp", "dbp", "mbp")

_FILLED = _BRONZE + """,
kept AS (
  SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY t_sec) AS pos FROM bronze
  WHERE NOT (hr IS NULL AND spo2 IS NULL AND sbp IS NULL AND dbp IS NULL AND mbp IS NULL)
),
nb AS (SELECT case_id, t_sec, pos, hr, spo2, sbp, dbp, mbp, """ + ",".join(_nb(c) for c in _COLS) + """ FROM kept),
filled AS (SELECT case_id, t_sec, """ + ",\n".join(_fill(c) for c in _COLS) + """ FROM nb)"""

_DIMENSION = """
clin AS (SELECT *, row_number() OVER () AS file_pos FROM clinical_cases),
dim AS (
  SELECT caseid, department, CASE WHEN isnan(age) THEN NULL ELSE age END AS age, sex, updated_at, n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY caseid ORDER BY updated_at DESC, file_pos DESC) AS rn,
           count(*) OVER (PARTITION BY caseid) AS n_versions
    FROM clin) WHERE rn = 1
)"""

_SILVER = _FILLED + "," + _DIMENSION + """,
silver AS (
  SELECT f.case_id, f.t_sec, f.hr, f.spo2, f.sbp, f.dbp, f.mbp,
    coalesce(NOT (f.hr BETWEEN 20 AND 250), false) AS hr_outlier,
    coalesce(NOT (f.spo2 BETWEEN 50 AND 100), false) AS spo2_outlier,
    coalesce(NOT (f.sbp BETWEEN 40 AND 250), false) AS sbp_outlier,
    coalesce(NOT (f.dbp BETWEEN 10 AND 180), false) AS dbp_outlier,
    coalesce(NOT (f.mbp BETWEEN 20 AND 220), false) AS mbp_outlier,
    coalesce(d.department, 'UNKNOWN') AS department
  FROM filled f LEFT JOIN dim d ON d.caseid = f.case_id
)"""

_SAMPLES = """
samples AS (
  SELECT DISTINCT case_id, ts, sensor_name, department, age, sex, hr, spo2, sbp, dbp, mbp FROM vital_signals
  WHERE case_id IN (SELECT case_id FROM load_registry WHERE case_id IS NOT NULL)
)"""

_CURRENT = """
latest AS (
  SELECT case_id, arg_max(run_id, (detected_at, run_id)) AS run_id, max(detected_at) AS detected_at
  FROM anomaly_log GROUP BY case_id
),
cur_rows AS (
  SELECT l.case_id, l.timestamp, unnest(l.methods) AS m, l.run_id, l.detected_at FROM anomaly_log l
  JOIN latest USING (case_id, run_id)
),
current AS (
  SELECT case_id, timestamp,
    list(DISTINCT m ORDER BY CASE m WHEN 'shock_index' THEN 0 WHEN 'severe_hypotension' THEN 1 WHEN 'statistical' THEN 2
      WHEN 'isolation_forest' THEN 3 WHEN 'autoencoder' THEN 4 ELSE 5 END, m) AS methods,
    any_value(run_id) AS run_id, any_value(detected_at) AS detected_at
  FROM cur_rows GROUP BY case_id, timestamp
)"""

_SHOCK = "CASE WHEN sbp <> 0 THEN hr / sbp END"
_SHOCK_FLAG = f"coalesce(({_SHOCK}) > 0.9 OR (sbp = 0 AND hr > 0), false)"
_HYPO_FLAG = "coalesce(mbp < 65 AND spo2 < 90, false)"

CASES_WITH_TRACKS_SQL = "WITH " + _ACCEPTED + """
SELECT case_id, count(*) AS n_readings, max(t_sec) AS last_t_sec FROM acc
GROUP BY case_id HAVING count(DISTINCT track) = 5"""

FIRST_CASES_SQL = "WITH " + _ACCEPTED + """,
q AS (SELECT case_id FROM acc GROUP BY case_id HAVING count(DISTINCT track) = 5)
SELECT case_id, CAST(row_number() OVER (ORDER BY case_id) AS INTEGER) AS position FROM q
QUALIFY row_number() OVER (ORDER BY case_id) <= 50"""

BRONZE_GRID_SQL = "WITH " + _BRONZE + "\nSELECT * FROM bronze"

THRESHOLD_COUNT_SQL = "WITH " + _BRONZE + "\nSELECT count(*) AS n FROM bronze WHERE hr > 80"

READING_QUARANTINE_SQL = f"""
WITH t AS (
  SELECT case_id, track, t_sec, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, received_at,
    CASE WHEN track NOT IN ({_VITAL_TRACKS}, 'Vent7/ETCO2', 'Therm2/BT') THEN 'unknown_track'
         WHEN t_sec < 0 THEN 'negative_time'
         WHEN value IS NULL OR isnan(value) THEN 'missing_value' END AS reason
  FROM vital_readings
)
SELECT case_id, track, t_sec, value, received_at, reason FROM t WHERE reason IS NOT NULL
UNION ALL
SELECT case_id, track, t_sec, value, received_at, 'duplicate' FROM (
  SELECT *, row_number() OVER (PARTITION BY case_id, track, t_sec, value, received_at) AS k FROM t WHERE reason IS NULL
) WHERE k > 1"""

INTERPOLATED_BRONZE_SQL = "WITH " + _FILLED + "\nSELECT * FROM filled"

SILVER_ROWS_SQL = "WITH " + _SILVER + "\nSELECT * FROM silver"

DEPARTMENT_RULE_COUNTS_SQL = "WITH " + _SILVER + f"""
SELECT department, count(*) AS n_samples, count(*) FILTER (WHERE {_SHOCK_FLAG}) AS n_shock_index,
  count(*) FILTER (WHERE {_HYPO_FLAG}) AS n_severe_hypotension,
  count(*) FILTER (WHERE {_SHOCK_FLAG} OR {_HYPO_FLAG}) AS n_either
FROM silver GROUP BY department"""

SILVER_OUTLIER_COUNTS_SQL = "WITH " + _SILVER + "\n" + "\nUNION ALL\n".join(
    f"SELECT department, '{c}' AS track, count({c}) AS n_values, count(*) FILTER (WHERE {c}_outlier) AS n_outliers FROM silver GROUP BY department"
    for c in _COLS
)

CLINICAL_SNAPSHOT_SQL = "WITH " + _DIMENSION + "\nSELECT caseid, department, age, sex, updated_at, n_versions FROM dim"

BEFORE_AFTER_SQL = "WITH " + _SILVER + """
SELECT b.case_id, CAST(b.t_sec AS INTEGER) AS position, b.t_sec, b.hr AS hr_bronze, s.hr AS hr_silver
FROM bronze b LEFT JOIN silver s ON s.case_id = b.case_id AND s.t_sec = b.t_sec
WHERE b.t_sec BETWEEN 500 AND 799"""

_NULLS5 = "(CAST(hr IS NULL AS INT) + CAST(spo2 IS NULL AS INT) + CAST(sbp IS NULL AS INT) + CAST(dbp IS NULL AS INT) + CAST(mbp IS NULL AS INT))"

CASE_QUALITY_PROFILE_SQL = "WITH " + _SILVER + f""",
b AS (SELECT case_id, count(*) AS bronze_rows, sum({_NULLS5}) AS bronze_null_cells FROM bronze GROUP BY case_id),
s AS (SELECT case_id, count(*) AS silver_rows, sum({_NULLS5}) AS silver_null_cells,
      count(*) FILTER (WHERE hr_outlier OR spo2_outlier OR sbp_outlier OR dbp_outlier OR mbp_outlier) AS outlier_rows
      FROM silver GROUP BY case_id)
SELECT b.case_id, coalesce(d.department, 'UNKNOWN') AS department, b.bronze_rows,
  coalesce(s.silver_rows, 0) AS silver_rows, CAST(b.bronze_null_cells AS BIGINT) AS bronze_null_cells,
  CAST(coalesce(s.silver_null_cells, 0) AS BIGINT) AS silver_null_cells, coalesce(s.outlier_rows, 0) AS outlier_rows
FROM b LEFT JOIN s USING (case_id) LEFT JOIN dim d ON d.caseid = b.case_id"""

NULL_RATE_SQL = "WITH " + _SILVER + "," + _SAMPLES + f"""
SELECT layer, n_rows, null_cells, CASE WHEN n_rows > 0 THEN 100.0 * null_cells / (6.0 * n_rows) ELSE 0.0 END AS null_pct
FROM (
  SELECT 'bronze' AS layer, count(*) AS n_rows, CAST(coalesce(sum({_NULLS5}), 0) AS BIGINT) AS null_cells FROM bronze
  UNION ALL SELECT 'silver', count(*), CAST(coalesce(sum({_NULLS5}), 0) AS BIGINT) FROM silver
  UNION ALL SELECT 'gold', count(*), CAST(coalesce(sum({_NULLS5} + CAST(ts IS NULL AS INT)), 0) AS BIGINT) FROM samples
)"""

UNLOADED_CASES_SQL = "WITH " + _SILVER + """
SELECT case_id, count(*) AS silver_rows,
  count(*) FILTER (WHERE coalesce(hr, spo2, sbp, dbp, mbp) IS NOT NULL) AS loadable_rows
FROM silver WHERE case_id NOT IN (SELECT case_id FROM load_registry WHERE case_id IS NOT NULL)
GROUP BY case_id"""

GOLD_LOAD_ROWS_SQL = "WITH " + _SILVER + """
SELECT s.case_id, TIMESTAMP '2020-01-01 00:00:00' + to_microseconds(CAST(s.t_sec * 1000000 AS BIGINT)) AS ts,
  'Solar8000' AS sensor_name, d.department, CAST(trunc(d.age) AS INTEGER) AS age, d.sex,
  s.hr, s.spo2, s.sbp, s.dbp, s.mbp
FROM silver s LEFT JOIN dim d ON d.caseid = s.case_id
WHERE s.case_id NOT IN (SELECT case_id FROM load_registry WHERE case_id IS NOT NULL)
  AND coalesce(s.hr, s.spo2, s.sbp, s.dbp, s.mbp) IS NOT NULL"""

REGISTERED_SAMPLES_SQL = "WITH " + _SAMPLES + "\nSELECT * FROM samples"

REGISTRY_AUDIT_SQL = """
WITH r AS (SELECT *, count(*) OVER (PARTITION BY case_id) AS n FROM load_registry),
v AS (
  SELECT case_id, schema_version, provenance.step AS step,
    list_filter([
      CASE WHEN schema_version IS NULL THEN 'missing_schema_version' END,
      CASE WHEN provenance IS NULL THEN 'missing_provenance' END,
      CASE WHEN provenance IS NOT NULL AND provenance.step IS NULL THEN 'missing_step' END,
      CASE WHEN provenance IS NOT NULL AND provenance.timestamp IS NULL THEN 'missing_timestamp' END,
      CASE WHEN n > 1 THEN 'duplicate_case_id' END], lambda x: x IS NOT NULL) AS violations
  FROM r
)
SELECT * FROM v WHERE len(violations) > 0"""

TRACK_CATALOG_UPSERT_SQL = """
WITH w AS (
  SELECT * FROM track_catalog_changes
  QUALIFY row_number() OVER (PARTITION BY track_name ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT track_name, sensor_name, schema_version, unit_of_measure, expected_range FROM track_catalog
WHERE track_name NOT IN (SELECT track_name FROM w)
UNION ALL
SELECT track_name, sensor_name, schema_version, unit_of_measure, expected_range FROM w"""

GOLD_SCAN_SQL = "WITH " + _SAMPLES + """
SELECT case_id, ts, row_number() OVER (PARTITION BY case_id ORDER BY ts, hr NULLS FIRST, spo2 NULLS FIRST,
  sbp NULLS FIRST, dbp NULLS FIRST, mbp NULLS FIRST) AS position, hr, spo2, sbp, dbp, mbp FROM samples"""

CASE_SERIES_SQL = "WITH " + _SAMPLES + """
SELECT case_id, ts AS timestamp, hr AS Solar8000_HR, spo2 AS Solar8000_PLETH_SPO2, CAST(NULL AS DOUBLE) AS Vent7_ETCO2
FROM samples"""

CASE_CATALOG_SQL = "WITH " + _SAMPLES + """,
f AS (
  SELECT case_id, min(department) AS department, min(age) AS age, min(sex) AS sex FROM samples s
  WHERE ts = (SELECT min(ts) FROM samples s2 WHERE s2.case_id = s.case_id) GROUP BY case_id
)
SELECT r.case_id, r.record_count, r.schema_version,
  CASE WHEN f.department IS NULL OR f.department = '' THEN 'Chirurgia Generale' ELSE f.department END AS department,
  f.age, f.sex
FROM load_registry r LEFT JOIN f USING (case_id)"""

LIST_CASES_SQL = """
SELECT row_number() OVER (ORDER BY case_id NULLS FIRST, provenance.timestamp NULLS FIRST, record_count NULLS FIRST,
    schema_version NULLS FIRST, provenance.step NULLS FIRST) AS position,
  case_id, record_count, schema_version, provenance.step AS step, provenance.timestamp AS loaded_at
FROM load_registry"""

CASE_SEARCH_SQL = """
SELECT DISTINCT case_id FROM load_registry WHERE case_id IS NOT NULL AND contains(CAST(case_id AS VARCHAR), '13')"""

POINTS_BY_CASE_SQL = "WITH " + _SAMPLES + "\nSELECT case_id, count(*) AS n_points FROM samples GROUP BY case_id"

SUMMARY_STATS_SQL = "WITH " + _SAMPLES + "\n" + "\nUNION ALL\n".join(
    f"SELECT case_id, '{k}' AS track, count(*) AS n_rows, count({c}) AS n_values, avg({c}) AS mean, min({c}) AS min, "
    f"max({c}) AS max, stddev_pop({c}) AS std_pop FROM samples GROUP BY case_id"
    for c, k in zip(
        _COLS,
        ("Solar8000_HR", "Solar8000_PLETH_SPO2", "Solar8000_NIBP_SBP", "Solar8000_NIBP_DBP", "Solar8000_NIBP_MBP"),
    )
)

_WINDOW60 = """
win60 AS (
  SELECT case_id,
    TIMESTAMP '2000-01-01 00:00:00' + to_microseconds(
      CAST(floor(date_diff('microsecond', TIMESTAMP '2000-01-01 00:00:00', ts) / 60000000) AS BIGINT) * 60000000) AS window_start,
    avg(hr) AS hr, avg(spo2) AS spo2, avg(sbp) AS sbp, avg(dbp) AS dbp, avg(mbp) AS mbp
  FROM samples GROUP BY ALL
)"""

DOWNSAMPLE_SQL = "WITH " + _SAMPLES + "," + _WINDOW60 + "\nSELECT * FROM win60"

CASE_KPIS_SQL = "WITH " + _SAMPLES + "," + _WINDOW60 + """
SELECT w.case_id, r.record_count, count(*) AS n_windows, round(avg(w.hr), 1) AS mean_hr, round(avg(w.spo2), 1) AS mean_spo2
FROM win60 w LEFT JOIN (SELECT case_id, max(record_count) AS record_count FROM load_registry GROUP BY case_id) r USING (case_id)
GROUP BY w.case_id, r.record_count"""

CASE_MEAN_SQL = "WITH " + _SAMPLES + "\nSELECT case_id, avg(hr) AS mean_hr FROM samples GROUP BY case_id"

OUT_OF_RANGE_BY_TRACK_SQL = "WITH " + _SAMPLES + """,
long AS (
  SELECT case_id, 'HR' AS track_name, hr AS v FROM samples
  UNION ALL SELECT case_id, 'PLETH_SPO2', spo2 FROM samples
  UNION ALL SELECT case_id, 'NIBP_SBP', sbp FROM samples
  UNION ALL SELECT case_id, 'NIBP_DBP', dbp FROM samples
  UNION ALL SELECT case_id, 'NIBP_MBP', mbp FROM samples
)
SELECT l.case_id, l.track_name, count(v) AS n_values,
  count(*) FILTER (WHERE v < c.expected_range.min) AS n_below, count(*) FILTER (WHERE v > c.expected_range.max) AS n_above
FROM long l JOIN track_catalog c ON c.track_name = l.track_name AND c.sensor_name = 'Solar8000'
GROUP BY l.case_id, l.track_name"""

CLINICAL_RULES_SQL = "WITH " + _SAMPLES + f"""
SELECT case_id, ts, hr, spo2, sbp, mbp, {_SHOCK} AS shock_index, {_SHOCK_FLAG} AS shock_index_anomaly,
  {_HYPO_FLAG} AS severe_hypotension_anomaly, ({_SHOCK_FLAG}) OR ({_HYPO_FLAG}) AS label
FROM samples"""


def _z(scope: str, threshold: str = "3") -> str:
    part = "PARTITION BY case_id" if scope == "case" else ""
    flags = ",\n".join(
        f"coalesce(CASE WHEN stddev_samp({c}) OVER ({part}) <> 0 THEN abs({c} - avg({c}) OVER ({part})) / stddev_samp({c}) OVER ({part}) > {threshold} END, false) AS {c}_z"
        for c in _COLS
    )
    return (
        "WITH " + _SAMPLES + ",\nz AS (SELECT case_id, ts, hr, spo2, sbp, dbp, mbp,\n" + flags + " FROM samples)\n"
        "SELECT *, hr_z OR spo2_z OR sbp_z OR dbp_z OR mbp_z AS statistical_anomaly FROM z"
    )


ZSCORE_FLAGS_SQL = _z("case")
ZSCORE_FLAGS_POOLED_SQL = _z("pooled")

MEAN_IMPUTE_SQL = "WITH " + _SAMPLES + "\nSELECT case_id, ts, " + ", ".join(
    f"coalesce({c}, avg({c}) OVER (PARTITION BY case_id)) AS {c}" for c in _COLS
) + " FROM samples"

STANDARDIZE_SQL = "WITH " + _SAMPLES + ",\nimp AS (SELECT case_id, ts, " + ", ".join(
    f"coalesce({c}, avg({c}) OVER (PARTITION BY case_id)) AS {c}" for c in _COLS
) + " FROM samples)\nSELECT case_id, ts, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER (PARTITION BY case_id) = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER (PARTITION BY case_id)) / stddev_pop({c}) OVER (PARTITION BY case_id) END AS {c}"
    for c in _COLS
) + " FROM imp"

PERCENTILE_FLAG_SQL = "WITH " + _SAMPLES + f""",
s AS (SELECT case_id, ts, {_SHOCK} AS shock_index FROM samples),
p AS (SELECT case_id, quantile_cont(shock_index, 0.95) AS p95 FROM s WHERE shock_index IS NOT NULL GROUP BY case_id)
SELECT s.case_id, s.ts, s.shock_index, p.p95, s.shock_index > p.p95 AS flagged
FROM s JOIN p USING (case_id) WHERE s.shock_index IS NOT NULL"""

SHOCK_INDEX_HISTOGRAM_SQL = "WITH " + _SAMPLES + f""",
s AS (SELECT {_SHOCK} AS x FROM samples WHERE {_SHOCK} IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM s HAVING count(*) > 0),
b AS (SELECT LEAST(CAST(floor((x - lo) / ((hi - lo) / 50)) AS INTEGER) + 1, 50) AS bin FROM s, r)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * ((hi - lo) / 50) AS bin_start, lo + g.bin * ((hi - lo) / 50) AS bin_end,
  (SELECT count(*) FROM b WHERE b.bin = g.bin) AS n, CAST(0.9 AS DOUBLE) AS threshold
FROM r, (SELECT unnest(range(1, 51)) AS bin) g"""

_RULES_Z = _z("case")[len("WITH ") :].replace(
    "SELECT *, hr_z OR spo2_z OR sbp_z OR dbp_z OR mbp_z AS statistical_anomaly FROM z",
    "",
)
_FLAGS = (
    "WITH "
    + _RULES_Z
    + f""",
f AS (SELECT CAST({_SHOCK_FLAG} AS DOUBLE) AS shock_index, CAST({_HYPO_FLAG} AS DOUBLE) AS severe_hypotension,
      CAST(hr_z OR spo2_z OR sbp_z OR dbp_z OR mbp_z AS DOUBLE) AS statistical FROM z)"""
)

FLAG_CORRELATION_SQL = _FLAGS + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS flag_a, '{b}' AS flag_b, CASE WHEN stddev_pop({a}) * stddev_pop({b}) <> 0 "
    f"THEN covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})) END AS corr FROM f"
    for a in ("shock_index", "severe_hypotension", "statistical")
    for b in ("shock_index", "severe_hypotension", "statistical")
)

RULES_VS_ZSCORE_REPORT_SQL = _FLAGS + """,
c AS (SELECT
  count(*) FILTER (WHERE (shock_index = 1 OR severe_hypotension = 1) AND statistical = 1) AS tp,
  count(*) FILTER (WHERE NOT (shock_index = 1 OR severe_hypotension = 1) AND statistical = 1) AS fp,
  count(*) FILTER (WHERE (shock_index = 1 OR severe_hypotension = 1) AND statistical = 0) AS fn,
  count(*) FILTER (WHERE NOT (shock_index = 1 OR severe_hypotension = 1) AND statistical = 0) AS tn FROM f),
m AS (SELECT *,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
  CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
  tp + fn AS s1, tn + fp AS s0, tp + fp + fn + tn AS n FROM c),
m2 AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
  CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0 FROM m)
SELECT '0' AS label, CAST(p0 AS DOUBLE) AS precision, CAST(r0 AS DOUBLE) AS recall, CAST(f0 AS DOUBLE) AS f1_score, s0 AS support FROM m2
UNION ALL SELECT '1', p1, r1, f1, s1 FROM m2
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END, n FROM m2
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM m2
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM m2"""

CURRENT_ANOMALIES_SQL = "WITH " + _CURRENT + "\nSELECT case_id, timestamp, methods, run_id, detected_at FROM current"

HIGH_SEVERITY_ANOMALIES_SQL = "WITH " + _CURRENT + """
SELECT case_id, timestamp, methods, CAST(len(methods) AS INTEGER) AS n_methods FROM current WHERE len(methods) >= 3"""

SEVERITY_TIER_SQL = "WITH " + _CURRENT + """
SELECT case_id, timestamp, CAST(len(methods) AS INTEGER) AS n_methods,
  CASE WHEN len(methods) >= 3 THEN 'high' WHEN len(methods) = 2 THEN 'medium' ELSE 'moderate' END AS tier FROM current"""

ANOMALY_PAGE_SQL = "WITH " + _CURRENT + """,
r AS (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY timestamp) AS position,
  count(*) OVER (PARTITION BY case_id) AS n FROM current)
SELECT case_id, CAST(position AS INTEGER) AS position, timestamp, methods, LEAST(50, n) AS shown, n AS filtered, n AS total
FROM r WHERE position <= 50"""

METHOD_SUMMARY_SQL = "WITH " + _CURRENT + """
SELECT case_id,
  count(*) FILTER (WHERE list_contains(methods, 'shock_index')) AS shock_index,
  count(*) FILTER (WHERE list_contains(methods, 'severe_hypotension')) AS severe_hypotension,
  count(*) FILTER (WHERE list_contains(methods, 'statistical')) AS statistical,
  count(*) FILTER (WHERE list_contains(methods, 'isolation_forest')) AS isolation_forest,
  count(*) FILTER (WHERE list_contains(methods, 'autoencoder')) AS autoencoder,
  count(*) AS n_anomalous
FROM current GROUP BY case_id"""

ANOMALY_OVERLAY_SQL = "WITH " + _CURRENT + "," + _SAMPLES + """
SELECT s.case_id, s.ts, s.hr, s.sbp, CASE WHEN c.case_id IS NOT NULL THEN s.hr END AS hr_marker,
  CASE WHEN c.case_id IS NOT NULL THEN s.sbp END AS sbp_marker
FROM samples s LEFT JOIN current c ON c.case_id = s.case_id AND c.timestamp = s.ts"""

DOWNSAMPLED_OVERLAY_SQL = "WITH " + _CURRENT + "," + _SAMPLES + "," + _WINDOW60 + """
SELECT w.case_id, w.window_start, w.hr, w.sbp, CASE WHEN c.case_id IS NOT NULL THEN w.hr END AS hr_marker,
  CASE WHEN c.case_id IS NOT NULL THEN w.sbp END AS sbp_marker
FROM win60 w LEFT JOIN current c ON c.case_id = w.case_id AND c.timestamp = w.window_start"""

_VALUES = """
vals AS (
  SELECT case_id, ts, CASE WHEN count(*) = 1 THEN any_value(hr) END AS hr, CASE WHEN count(*) = 1 THEN any_value(spo2) END AS spo2,
    CASE WHEN count(*) = 1 THEN any_value(sbp) END AS sbp, CASE WHEN count(*) = 1 THEN any_value(dbp) END AS dbp,
    CASE WHEN count(*) = 1 THEN any_value(mbp) END AS mbp
  FROM samples GROUP BY case_id, ts
)"""


def _fmt(c: str) -> str:
    return f"regexp_replace(CAST({c} AS VARCHAR), '\\.0$', '')"


ANOMALY_DETAIL_SQL = "WITH " + _CURRENT + "," + _SAMPLES + "," + _VALUES + f""",
j AS (SELECT c.case_id, c.timestamp, c.methods, v.hr, v.spo2, v.sbp, v.dbp, v.mbp,
  round_even(({_SHOCK}) * 1000, 0) / 1000 AS shock_index
  FROM current c LEFT JOIN vals v ON v.case_id = c.case_id AND v.ts = c.timestamp)
SELECT *, coalesce(shock_index > 0.9, false) AS critical,
  {_fmt('sbp')} || '/' || {_fmt('dbp')} || ' (' || {_fmt('mbp')} || ')' AS pressure
FROM j"""

ANOMALY_DIAGNOSIS_SQL = "WITH " + _CURRENT + """
SELECT case_id, timestamp, methods, list_filter([
  CASE WHEN list_contains(methods, 'shock_index') THEN 'high_shock_index' END,
  CASE WHEN list_contains(methods, 'severe_hypotension') THEN 'hypotension_desaturation' END,
  CASE WHEN list_contains(methods, 'isolation_forest') OR list_contains(methods, 'autoencoder') THEN 'multivariate' END],
  lambda x: x IS NOT NULL) AS findings
FROM current"""

ANOMALY_RATE_BY_DEPARTMENT_SQL = "WITH " + _CURRENT + "," + _SAMPLES + """
SELECT coalesce(s.department, 'UNKNOWN') AS department, count(*) AS n_samples, count(c.case_id) AS n_anomalous,
  count(*) FILTER (WHERE len(c.methods) >= 3) AS n_high, count(c.case_id) / count(*) AS rate
FROM samples s LEFT JOIN current c ON c.case_id = s.case_id AND c.timestamp = s.ts
GROUP BY ALL"""

ANOMALY_RUN_COMPARE_SQL = """
WITH runs AS (SELECT case_id, run_id, max(detected_at) AS d FROM anomaly_log GROUP BY ALL),
ord AS (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY d DESC, run_id DESC) AS k FROM runs),
pair AS (SELECT a.case_id, a.run_id AS latest_run, b.run_id AS previous_run FROM ord a JOIN ord b ON a.case_id = b.case_id AND a.k = 1 AND b.k = 2),
sets AS (SELECT case_id, run_id, timestamp, list_sort(list_distinct(flatten(list(methods)))) AS m FROM anomaly_log GROUP BY ALL),
a AS (SELECT s.case_id, s.timestamp, s.m FROM sets s JOIN pair p ON s.case_id = p.case_id AND s.run_id = p.latest_run),
b AS (SELECT s.case_id, s.timestamp, s.m FROM sets s JOIN pair p ON s.case_id = p.case_id AND s.run_id = p.previous_run),
fo AS (SELECT coalesce(a.case_id, b.case_id) AS case_id, a.m AS ma, b.m AS mb FROM a FULL OUTER JOIN b ON a.case_id = b.case_id AND a.timestamp = b.timestamp)
SELECT p.case_id, p.latest_run, p.previous_run,
  count(ma) AS n_latest, count(mb) AS n_previous, count(*) FILTER (WHERE ma IS NOT NULL AND mb IS NOT NULL) AS n_both,
  count(*) FILTER (WHERE ma IS NOT NULL AND mb IS NULL) AS n_new, count(*) FILTER (WHERE ma IS NULL AND mb IS NOT NULL) AS n_gone,
  count(*) FILTER (WHERE ma IS NOT NULL AND mb IS NOT NULL AND ma <> mb) AS n_changed
FROM pair p LEFT JOIN fo USING (case_id) GROUP BY ALL"""

ANOMALY_CSV_ROWS_SQL = "WITH " + _CURRENT + "," + _SAMPLES + "," + _VALUES + f"""
SELECT c.case_id, strftime(c.timestamp, '%Y-%m-%d %H:%M:%S') AS Timestamp,
  coalesce({_fmt('v.hr')}, '') AS HR_bpm, coalesce({_fmt('v.spo2')}, '') AS SpO2_pct, coalesce({_fmt('v.sbp')}, '') AS SBP_mmHg,
  coalesce({_fmt('v.dbp')}, '') AS DBP_mmHg, coalesce({_fmt('v.mbp')}, '') AS MBP_mmHg,
  coalesce({_fmt('round_even((CASE WHEN v.sbp <> 0 THEN v.hr / v.sbp END) * 1000, 0) / 1000')}, '') AS ShockIndex,
  array_to_string(c.methods, ';') AS Metodi
FROM current c LEFT JOIN vals v ON v.case_id = c.case_id AND v.ts = c.timestamp"""

# The method switch with the statistical detector on heart rate and systolic pressure at z = 2.5.
DETECT_BY_METHOD_STATISTICAL_SQL = "WITH " + _SAMPLES + ",\nz AS (SELECT case_id, ts, hr, sbp,\n" + " OR\n".join(
    f"coalesce(CASE WHEN stddev_samp({c}) OVER (PARTITION BY case_id) <> 0 THEN abs({c} - avg({c}) OVER (PARTITION BY case_id))"
    f" / stddev_samp({c}) OVER (PARTITION BY case_id) > 2.5 END, false)"
    for c in ("hr", "sbp")
) + " AS statistical_anomaly FROM samples)\nSELECT * FROM z"

# Alerts from the reading feed: each track's value is its winner at the latest tick within the last 300.
VITAL_ALERTS_SQL = "WITH " + _BRONZE + ",\ncur AS (\n  SELECT case_id, tick,\n" + ",\n".join(
    f"    last_value({c} IGNORE NULLS) OVER (PARTITION BY case_id ORDER BY tick RANGE BETWEEN 300 PRECEDING AND CURRENT ROW) AS {c}"
    for c in ("hr", "spo2", "sbp", "mbp")
) + f"""
  FROM win
),
flagged AS (
  SELECT case_id, CAST(tick AS DOUBLE) AS t_sec, hr, spo2, sbp, mbp,
         {_SHOCK_FLAG} AS shock_alert, {_HYPO_FLAG} AS hypotension_alert
  FROM cur
)
SELECT * FROM flagged WHERE shock_alert OR hypotension_alert"""

# Bronze rows with at least one track value, before any filling.
NON_EMPTY_BRONZE_SQL = "WITH " + _BRONZE + """
SELECT * FROM bronze
WHERE NOT (hr IS NULL AND spo2 IS NULL AND sbp IS NULL AND dbp IS NULL AND mbp IS NULL)"""

# Bronze rows with the five range flags, values unchanged and no filling.
BRONZE_RANGE_FLAGS_SQL = "WITH " + _BRONZE + """
SELECT *,
  coalesce(NOT (hr BETWEEN 20 AND 250), false) AS hr_outlier,
  coalesce(NOT (spo2 BETWEEN 50 AND 100), false) AS spo2_outlier,
  coalesce(NOT (sbp BETWEEN 40 AND 250), false) AS sbp_outlier,
  coalesce(NOT (dbp BETWEEN 10 AND 180), false) AS dbp_outlier,
  coalesce(NOT (mbp BETWEEN 20 AND 220), false) AS mbp_outlier
FROM bronze"""

# The department of every bronze case, UNKNOWN without a clinical record or department.
DEPARTMENT_LOOKUP_SQL = "WITH " + _BRONZE + "," + _DIMENSION + """
SELECT q.case_id, coalesce(d.department, 'UNKNOWN') AS department
FROM qual q LEFT JOIN dim d ON d.caseid = q.case_id"""

# Case metadata copied into gold rows: sensor, department, age truncated to an integer, sex.
CASE_METADATA_SQL = "WITH " + _DIMENSION + """
SELECT caseid AS case_id, 'Solar8000' AS sensor_name, department, CAST(trunc(age) AS INTEGER) AS age, sex FROM dim"""

# Track names of the feed with their gold keys.
METRIC_KEYS_SQL = """
SELECT track, replace(track, '/', '_') AS metric_key, count(*) AS n_readings
FROM vital_readings GROUP BY track"""

# Registry rows the next gold load writes: one per loaded case, counted from its gold rows.
REGISTRY_ENTRIES_SQL = """
SELECT case_id, count(*) AS record_count, '1.0' AS schema_version, 'silver_to_gold' AS step,
       TIMESTAMPTZ '2024-06-01 00:00:00+00' AS loaded_at
FROM (""" + GOLD_LOAD_ROWS_SQL + """) AS rows GROUP BY case_id"""

# Rejected readings counted per reason.
QUARANTINE_COUNTS_SQL = "SELECT reason, count(*) AS n_rows FROM (" + READING_QUARANTINE_SQL + ") AS q GROUP BY reason"

# Cases present in the readings that land no bronze rows, with their reading counts.
CASES_WITHOUT_ROWS_SQL = "WITH " + _ACCEPTED + """,
landed AS (SELECT case_id FROM acc GROUP BY case_id HAVING count(DISTINCT track) = 5)
SELECT case_id, count(*) AS n_readings FROM vital_readings
WHERE case_id NOT IN (SELECT case_id FROM landed)
GROUP BY case_id"""

DETECTION_RUN_HISTORY_SQL = """
WITH moments AS (
  SELECT case_id, run_id, timestamp, max(detected_at) AS detected_at, flatten(list(methods)) AS methods
  FROM anomaly_log GROUP BY ALL
), runs AS (
  SELECT case_id, run_id, max(detected_at) AS detected_at,
""" + ",\n".join(
    f"    count(*) FILTER (list_contains(methods, '{m}')) AS {m}"
    for m in ("shock_index", "severe_hypotension", "statistical", "isolation_forest", "autoencoder")
) + """,
    count(*) AS n_anomalous
  FROM moments GROUP BY case_id, run_id
)
SELECT *, row_number() OVER w AS run_no, n_anomalous - lag(n_anomalous) OVER w AS change
FROM runs WINDOW w AS (PARTITION BY case_id ORDER BY detected_at, run_id)"""

TRACK_TRENDS_SQL = "WITH " + _SAMPLES + ",\nlong AS (" + "\nUNION ALL\n".join(
    f"SELECT case_id, ts, '{track}' AS track, {value} AS v FROM samples"
    for track, value in (
        ("Solar8000_NIBP_MBP", "mbp"), ("Solar8000_PLETH_SPO2", "spo2"), ("Vent7_ETCO2", "CAST(NULL AS DOUBLE)")
    )
) + """)
SELECT case_id, time_bucket(INTERVAL 300 SECOND, ts, TIMESTAMP '2000-01-01') AS window_start, track,
  count(*) AS n_rows, count(v) AS n_values, avg(v) AS mean, min(v) AS min, max(v) AS max, stddev_pop(v) AS std_pop
FROM long GROUP BY ALL"""

INSTABILITY_EPISODES_SQL = "WITH " + _SAMPLES + f""",
unstable AS (SELECT *, {_SHOCK} AS si FROM samples WHERE {_SHOCK_FLAG} OR {_HYPO_FLAG}),
opened AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY case_id ORDER BY ts) > INTERVAL 300 SECOND, true) AS opens
  FROM unstable
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY case_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS episode FROM opened
)
SELECT case_id, episode::BIGINT AS episode, min(ts) AS started_at, max(ts) AS ended_at,
  (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_sec, count(*) AS n_samples,
  max(si) AS max_shock_index, min(mbp) AS min_mbp, min(spo2) AS min_spo2
FROM numbered GROUP BY case_id, episode"""

CASE_RESEARCH_TABLE_SQL = "WITH " + _SAMPLES + "," + _CURRENT + f""",
clin AS (SELECT *, row_number() OVER () AS file_pos FROM clinical_cases),
record AS (
  SELECT * FROM clin QUALIFY row_number() OVER (PARTITION BY caseid ORDER BY updated_at DESC, file_pos DESC) = 1
), vitals AS (
  SELECT case_id, count(*) AS n_samples, avg(hr) FILTER (hr BETWEEN 20 AND 250) AS mean_hr,
    avg(spo2) FILTER (spo2 BETWEEN 50 AND 100) AS mean_spo2, avg(mbp) FILTER (mbp BETWEEN 20 AND 220) AS mean_mbp,
    min(mbp) FILTER (mbp BETWEEN 20 AND 220) AS min_mbp, count(*) FILTER ({_SHOCK_FLAG} OR {_HYPO_FLAG}) AS n_unstable
  FROM samples GROUP BY case_id
), burden AS (
  SELECT case_id, count(*) AS n_anomalous, count(*) FILTER (len(methods) >= 3) AS n_high FROM current GROUP BY case_id
)
SELECT v.*, subjectid, department, optype, asa, emergency, CASE WHEN NOT isnan(age) THEN age END AS age, sex,
  n_anomalous, n_high
FROM vitals v LEFT JOIN record r ON r.caseid = v.case_id LEFT JOIN burden b ON b.case_id = v.case_id"""

CLINICAL_RECORD_AT_RUN_SQL = "WITH " + _DIMENSION + """,
runs AS (SELECT case_id, run_id, max(detected_at) AS detected_at FROM anomaly_log GROUP BY case_id, run_id),
known AS (
  SELECT r.*, c.updated_at AS recorded_at, c.department, CASE WHEN NOT isnan(c.age) THEN c.age END AS age, c.sex
  FROM runs r LEFT JOIN clin c ON c.caseid = r.case_id AND c.updated_at <= r.detected_at
  QUALIFY row_number() OVER (PARTITION BY r.case_id, r.run_id ORDER BY c.updated_at DESC NULLS LAST, c.file_pos DESC) = 1
)
SELECT k.*, coalesce(d.updated_at > k.detected_at AND (k.recorded_at IS NULL OR k.department IS DISTINCT FROM d.department
  OR k.age IS DISTINCT FROM d.age OR k.sex IS DISTINCT FROM d.sex), false) AS corrected_since
FROM known k LEFT JOIN dim d ON d.caseid = k.case_id"""

LOW_OXYGEN_OVERLAP_SQL = "WITH episodes AS (" + INSTABILITY_EPISODES_SQL + "), " + _SAMPLES + """,
opened AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY case_id ORDER BY ts) > INTERVAL 60 SECOND, true) AS opens
  FROM samples WHERE spo2 >= 50 AND spo2 < 90
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY case_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS episode FROM opened
), low AS (SELECT case_id, episode, min(ts) AS started_at, max(ts) AS ended_at FROM numbered GROUP BY case_id, episode)
SELECT e.case_id, e.episode, l.episode::BIGINT AS low_oxygen_episode, greatest(e.started_at, l.started_at) AS overlap_start,
  least(e.ended_at, l.ended_at) AS overlap_end,
  (epoch_us(least(e.ended_at, l.ended_at)) - epoch_us(greatest(e.started_at, l.started_at))) / 1e6 AS overlap_sec,
  (epoch_us(e.started_at) - epoch_us(l.started_at)) / 1e6 AS lead_sec
FROM episodes e JOIN low l ON e.case_id = l.case_id AND e.started_at <= l.ended_at AND l.started_at <= e.ended_at"""

TIME_TO_INSTABILITY_SQL = "WITH " + _SAMPLES + "," + _DIMENSION + f""",
spans AS (
  SELECT case_id, min(ts) AS a, max(ts) AS z, min(ts) FILTER ({_SHOCK_FLAG} OR {_HYPO_FLAG}) AS u FROM samples GROUP BY case_id
), cases AS (
  SELECT coalesce(department, 'UNKNOWN') AS department, (epoch_us(coalesce(u, z)) - epoch_us(a)) / 1e6 AS time_sec, u IS NOT NULL AS event
  FROM spans LEFT JOIN dim ON caseid = case_id
), times AS (
  SELECT DISTINCT department, time_sec FROM cases WHERE event UNION SELECT DISTINCT department, 0.0 FROM cases
), counted AS (
  SELECT t.department, t.time_sec, count(*) FILTER (c.time_sec >= t.time_sec) AS n_at_risk,
    count(*) FILTER (c.time_sec = t.time_sec AND c.event) AS n_events
  FROM times t JOIN cases c USING (department) GROUP BY t.department, t.time_sec
)
SELECT *, product(1 - n_events / n_at_risk) OVER (PARTITION BY department ORDER BY time_sec) AS survival FROM counted"""

PATIENT_ERASURE_SQL = """
WITH patients AS (
  SELECT subjectid FROM clinical_cases WHERE subjectid IS NOT NULL GROUP BY subjectid HAVING count(DISTINCT caseid) > 1
),
erased AS (SELECT DISTINCT caseid FROM clinical_cases WHERE subjectid IN (SELECT subjectid FROM patients)),
stored AS (
  """ + "\n  UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {case} AS case_id FROM {table}"
    for table, case in (
        ("clinical_cases", "caseid"),
        ("vital_readings", "case_id"),
        ("live_readings", "case_id"),
        ("vital_signals", "case_id"),
        ("load_registry", "case_id"),
        ("anomaly_log", "case_id"),
    )
) + """
)
SELECT table_name, count(*) AS rows_before, count(caseid) AS rows_removed, count(*) - count(caseid) AS rows_kept,
  count(DISTINCT caseid) AS cases_removed
FROM stored LEFT JOIN erased ON caseid = case_id GROUP BY table_name"""

_EQUAL_VALUES = " AND ".join(
    f"(f.{c} IS NOT DISTINCT FROM s.{c} OR coalesce(abs(f.{c} - s.{c}) <= 1e-9 * greatest(abs(f.{c}), abs(s.{c})), false))"
    for c in _COLS
)
RELOAD_CHANGED_CASES_SQL = "WITH " + _SILVER + f""",
fresh AS (
  SELECT case_id, TIMESTAMP '2020-01-01 00:00:00' + to_microseconds(CAST(t_sec * 1000000 AS BIGINT)) AS ts,
    hr, spo2, sbp, dbp, mbp
  FROM silver WHERE coalesce(hr, spo2, sbp, dbp, mbp) IS NOT NULL
),
stored AS (
  SELECT DISTINCT case_id, ts, hr, spo2, sbp, dbp, mbp FROM vital_signals
  WHERE case_id IN (SELECT case_id FROM load_registry)
),
f AS (
  SELECT f.case_id, EXISTS (SELECT 1 FROM stored s WHERE s.case_id = f.case_id AND s.ts = f.ts AND {_EQUAL_VALUES}) AS same,
    EXISTS (SELECT 1 FROM stored s WHERE s.case_id = f.case_id AND s.ts = f.ts) AS known
  FROM fresh f
),
s AS (
  SELECT s.case_id, EXISTS (SELECT 1 FROM fresh f WHERE s.case_id = f.case_id AND s.ts = f.ts AND {_EQUAL_VALUES}) AS same,
    EXISTS (SELECT 1 FROM fresh f WHERE s.case_id = f.case_id AND s.ts = f.ts) AS known
  FROM stored s
),
fc AS (
  SELECT case_id, count(*) AS n_fresh, count(*) FILTER (WHERE same) AS n_same,
    count(*) FILTER (WHERE known AND NOT same) AS n_changed, count(*) FILTER (WHERE NOT known) AS n_new
  FROM f GROUP BY case_id
),
sc AS (
  SELECT case_id, count(*) AS n_stored, count(*) FILTER (WHERE NOT known) AS n_gone, count(*) FILTER (WHERE NOT same) AS n_other
  FROM s GROUP BY case_id
)
SELECT case_id, n_fresh, n_stored, n_same, n_changed, n_new, n_gone, n_same < n_fresh OR n_other > 0 AS reload
FROM fc JOIN sc USING (case_id)"""

_LEVEL_VALUES = "\nUNION ALL ".join(
    f"SELECT case_id, '{t.column}' AS track, date_trunc('minute', ts) AS w, avg({t.column}) AS v FROM samples "
    f"WHERE {t.column} BETWEEN {t.lo} AND {t.hi} GROUP BY ALL"
    for t in TRACKS
)

# ``best[k + 1]`` is the least total of the first k values and ``cut[k]`` where the last level of that cutting begins.
LEVEL_SHIFTS_SQL = "WITH RECURSIVE " + _SAMPLES + f""",
vals AS ({_LEVEL_VALUES}),
centred AS (SELECT *, avg(v) OVER (PARTITION BY case_id, track) AS m FROM vals),
sums AS (
  SELECT *, sum(v - m) OVER o AS s, sum((v - m) ** 2) OVER o AS q FROM centred WINDOW o AS (PARTITION BY case_id, track ORDER BY w)
), series AS (
  SELECT case_id, track, any_value(m) AS m, list(w ORDER BY w) AS w, [0.0::DOUBLE] || list(s ORDER BY w) AS s,
    [0.0::DOUBLE] || list(q ORDER BY w) AS q FROM sums GROUP BY case_id, track
), totals AS (
  SELECT case_id, track, s, q, 0::BIGINT AS k, [0.0::DOUBLE] AS best, []::BIGINT[] AS cut FROM series
  UNION ALL
  SELECT case_id, track, s, q, k + 1, list_append(best, list_min(c)), list_append(cut, list_position(c, list_min(c)) - 1)
  FROM (
    SELECT *, list_transform(range(0, k + 1),
      lambda j: best[j + 1] + q[k + 2] - q[j + 1] - (s[k + 2] - s[j + 1]) ** 2 / (k + 1 - j) + 500) AS c
    FROM totals WHERE k + 1 < len(s)
  )
), levels AS (
  SELECT case_id, track, cut, cut[k] AS a, k AS z FROM totals WHERE k + 1 = len(s)
  UNION ALL
  SELECT case_id, track, cut, cut[a], a FROM levels WHERE a > 0
), means AS (
  SELECT case_id, track, a, w[a + 1] AS shifted_at, z - a AS n_windows, m + (s[z + 1] - s[a + 1]) / (z - a) AS mean_after
  FROM levels JOIN series USING (case_id, track)
), steps AS (
  SELECT *, lag(mean_after) OVER (PARTITION BY case_id, track ORDER BY a) AS mean_before FROM means
)
SELECT case_id, track, shifted_at, n_windows, mean_before, mean_after FROM steps WHERE a > 0"""
