"""Silver cleaning: drop empty rows, fill short gaps, flag outliers, add the department.

Gap filling follows linear interpolation by row position with a limit of five
filled rows after each observed value:

* empty rows (all five tracks null) are dropped first, and positions count the
  surviving rows of a case, not seconds;
* a null at position i whose previous value pv sits at position p with
  i - p <= 5 becomes pv + (nv - pv) * (i - p) / (n - p), where nv at n is the
  next value, or pv when there is none;
* leading nulls and nulls more than five rows after a value stay null.

The previous and next values are found per chunk of ticks with running frames
(ascending and descending), and a one-row-per-chunk table carries values
across chunk borders, so no task needs a whole case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.operators.ingest import GRID_CHUNK_TICKS
from vitalspark.operators.ordered import chunk_of
from vitalspark.schema import SILVER_DEPARTMENT_DEFAULT, TRACKS, VALUE_COLS

GAP_LIMIT = 5


def drop_empty_rows(df: DataFrame, cols: Sequence[str] = VALUE_COLS) -> DataFrame:
    """Drop rows in which every track is null."""
    return df.dropna(how="all", subset=list(cols))


def interpolate_gaps(
    df: DataFrame,
    cols: Sequence[str] = VALUE_COLS,
    limit: int = GAP_LIMIT,
    group_col: str = "case_id",
    order_col: str = "t_sec",
    chunk_width: float = GRID_CHUNK_TICKS,
) -> DataFrame:
    """Fill gaps of each track by surviving-row position; see the module notes.

    Expects empty rows to be dropped already. Returns the same columns.
    """
    cols = list(cols)
    out_cols = df.columns
    g, o = group_col, order_col
    # A ``_chunk`` column already present (bronze_grid_chunked) is reused with its partitioning.
    w = df if "_chunk" in df.columns else df.withColumn("_chunk", chunk_of(F.col(o), chunk_width))
    # The join with the summary drops rows without a key. Dropped before it, they let both its sides read one shuffle.
    w = w.where(F.col(g).isNotNull() & F.col("_chunk").isNotNull())
    asc = Window.partitionBy(g, "_chunk").orderBy(F.col(o).asc())
    run_asc = asc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_desc = Window.partitionBy(g, "_chunk").orderBy(F.col(o).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    w = w.withColumn("_lp", F.row_number().over(asc))

    def obs(c: str):
        return F.when(F.col(c).isNotNull(), F.struct(F.col("_lp").alias("p"), F.col(c).alias("v")))

    w = w.withColumns({f"_pi_{c}": F.last(obs(c), ignorenulls=True).over(run_asc) for c in cols})
    w = w.withColumns({f"_ni_{c}": F.last(obs(c), ignorenulls=True).over(run_desc) for c in cols})

    # One row per chunk: its size and its first and last observation of each track.
    summary = w.groupBy(g, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max(obs(c)).alias(f"_last_{c}") for c in cols],
        *[F.min(obs(c)).alias(f"_first_{c}") for c in cols],
    )
    prior = Window.partitionBy(g).orderBy(F.col("_chunk").asc()).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(g).orderBy(F.col("_chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_off", F.coalesce(F.sum("_n").over(prior), F.lit(0)).cast("long"))

    def shifted(s: str):
        return F.when(
            F.col(s).isNotNull(),
            F.struct((F.col(s)["p"] + F.col("_off")).alias("p"), F.col(s)["v"].alias("v")),
        )

    summary = summary.withColumns({f"_glast_{c}": shifted(f"_last_{c}") for c in cols})
    summary = summary.withColumns({f"_gfirst_{c}": shifted(f"_first_{c}") for c in cols})
    summary = summary.select(
        g,
        "_chunk",
        "_off",
        *[F.last(f"_glast_{c}", ignorenulls=True).over(prior).alias(f"_pc_{c}") for c in cols],
        *[F.last(f"_gfirst_{c}", ignorenulls=True).over(later).alias(f"_nc_{c}") for c in cols],
    )

    j = w.join(summary, on=[g, "_chunk"], how="inner")
    i = F.col("_lp") + F.col("_off")
    filled = {}
    for c in cols:
        pi, ni = F.col(f"_pi_{c}"), F.col(f"_ni_{c}")
        p = F.coalesce(pi["p"] + F.col("_off"), F.col(f"_pc_{c}")["p"])
        pv = F.coalesce(pi["v"], F.col(f"_pc_{c}")["v"])
        n = F.coalesce(ni["p"] + F.col("_off"), F.col(f"_nc_{c}")["p"])
        nv = F.coalesce(ni["v"], F.col(f"_nc_{c}")["v"])
        interp = F.when(n.isNull(), pv).otherwise(pv + (nv - pv) * (i - p) / (n - p))
        filled[c] = F.when(F.col(c).isNotNull(), F.col(c)).when(
            p.isNotNull() & ((i - p) <= F.lit(limit)), interp
        )
    return j.withColumns(filled).select(*[c for c in out_cols])


def range_flags(df: DataFrame, tracks=TRACKS, suffix: str = "_outlier") -> DataFrame:
    """One flag per track: true when the value is present and outside its valid range."""
    return df.withColumns(
        {
            f"{t.column}{suffix}": F.coalesce(~F.col(t.column).between(t.lo, t.hi), F.lit(False))
            for t in tracks
        }
    )


def clinical_dimension(clinical: DataFrame, id_col: str = "caseid") -> DataFrame:
    """One row per case from its latest clinical record.

    The row with the latest ``updated_at`` wins and a later file position
    breaks ties. Columns: caseid, department, age, sex, updated_at, n_versions.
    """
    order = F.struct(
        F.col("updated_at"),
        F.col("file_pos"),
        F.col("department"),
        F.col("age"),
        F.col("sex"),
    )
    latest = clinical.groupBy(F.col(id_col).alias("caseid")).agg(
        F.max(order).alias("_r"), F.count(F.lit(1)).alias("n_versions")
    )
    return latest.select(
        "caseid",
        F.col("_r.department").alias("department"),
        F.col("_r.age").alias("age"),
        F.col("_r.sex").alias("sex"),
        F.col("_r.updated_at").alias("updated_at"),
        "n_versions",
    )


def add_department(df: DataFrame, dimension: DataFrame, default: str = SILVER_DEPARTMENT_DEFAULT) -> DataFrame:
    """Left-join the case's department; a missing case or null department gives ``default``."""
    dim = dimension.select(F.col("caseid").alias("case_id"), F.col("department").alias("_dept"))
    return (
        df.join(dim, on="case_id", how="left")
        .withColumn("department", F.coalesce(F.col("_dept"), F.lit(default)))
        .drop("_dept")
    )


def bronze_to_silver(bronze: DataFrame, dimension: DataFrame) -> DataFrame:
    """Clean bronze rows: drop empty rows, fill gaps, flag outliers, add the department.

    A ``_chunk`` column on ``bronze`` is used for the gap filling and dropped.
    """
    silver = range_flags(interpolate_gaps(drop_empty_rows(bronze)))
    return add_department(silver, dimension).drop("_chunk")
