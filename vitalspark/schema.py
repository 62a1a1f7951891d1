"""Track definitions, method names and table schemas shared by every module."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Track:
    raw: str  # monitor track name, device/TRACK
    column: str  # short column name used in bronze, silver and gold
    lo: float  # valid range used by the silver outlier flags, inclusive
    hi: float

    @property
    def key(self) -> str:
        """Gold metric key: the raw name with '/' replaced by '_'."""
        return self.raw.replace("/", "_")

    @property
    def short(self) -> str:
        """Catalog track name, the part after the device."""
        return self.raw.split("/", 1)[1]


# The five vital tracks, in their canonical order, with the silver valid ranges.
TRACKS: tuple[Track, ...] = (
    Track("Solar8000/HR", "hr", 20.0, 250.0),
    Track("Solar8000/PLETH_SPO2", "spo2", 50.0, 100.0),
    Track("Solar8000/NIBP_SBP", "sbp", 40.0, 250.0),
    Track("Solar8000/NIBP_DBP", "dbp", 10.0, 180.0),
    Track("Solar8000/NIBP_MBP", "mbp", 20.0, 220.0),
)
VALUE_COLS: tuple[str, ...] = tuple(t.column for t in TRACKS)
RAW_NAMES: tuple[str, ...] = tuple(t.raw for t in TRACKS)
KEY_OF_COLUMN: dict[str, str] = {t.column: t.key for t in TRACKS}

# Other tracks the monitors send; they are valid readings but not vital tracks.
OTHER_KNOWN_TRACKS: tuple[str, ...] = ("Vent7/ETCO2", "Therm2/BT")

SENSOR_NAME = "Solar8000"
SCHEMA_VERSION = "1.0"
LOAD_STEP = "silver_to_gold"
# Gold sample times start at this wall-clock instant for every case.
CASE_EPOCH = "2020-01-01 00:00:00"
# Department defaults: silver, and the case list.
SILVER_DEPARTMENT_DEFAULT = "UNKNOWN"
CATALOG_DEPARTMENT_DEFAULT = "Chirurgia Generale"

# Detector names in the canonical order used by method arrays.
METHODS: tuple[str, ...] = (
    "shock_index",
    "severe_hypotension",
    "statistical",
    "isolation_forest",
    "autoencoder",
)

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("track", T.StringType()),
        T.StructField("t_sec", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CLINICAL_SCHEMA = T.StructType(
    [
        T.StructField("caseid", T.LongType()),
        T.StructField("subjectid", T.LongType()),
        T.StructField("casestart", T.TimestampType()),
        T.StructField("caseend", T.TimestampType()),
        T.StructField("department", T.StringType()),
        T.StructField("optype", T.StringType()),
        T.StructField("opname", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("sex", T.StringType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("asa", T.IntegerType()),
        T.StructField("emergency", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("sensor_name", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("sex", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in VALUE_COLS]
)

PROVENANCE_TYPE = T.StructType(
    [T.StructField("step", T.StringType()), T.StructField("timestamp", T.TimestampType())]
)
REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("schema_version", T.StringType()),
        T.StructField("provenance", PROVENANCE_TYPE),
    ]
)

ANOMALY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("case_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("methods", T.ArrayType(T.StringType())),
        T.StructField("detected_at", T.TimestampType()),
    ]
)

RANGE_TYPE = T.StructType(
    [T.StructField("min", T.DoubleType()), T.StructField("max", T.DoubleType())]
)
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("track_name", T.StringType()),
        T.StructField("sensor_name", T.StringType()),
        T.StructField("schema_version", T.StringType()),
        T.StructField("unit_of_measure", T.StringType()),
        T.StructField("expected_range", RANGE_TYPE),
    ]
)
CATALOG_CHANGES_SCHEMA = T.StructType(
    [T.StructField("change_id", T.LongType())]
    + list(CATALOG_SCHEMA.fields)
    + [T.StructField("changed_at", T.TimestampType())]
)

BRONZE_SCHEMA = T.StructType(
    [T.StructField("case_id", T.LongType()), T.StructField("t_sec", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in VALUE_COLS]
)
