"""Statistics over a scope: each case, or all samples pooled.

Per-case statistics are grouped aggregates joined back on ``case_id`` (the
aggregate has one row per case and is broadcast at run time when small);
pooled statistics are a one-row aggregate broadcast to every row. No window
spans a whole case or the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.operators.ordered import exact_percentile
from vitalspark.schema import VALUE_COLS

SCOPES = ("case", "pooled")


def _check_scope(scope: str) -> None:
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}, got {scope!r}")


def with_scope_stats(df: DataFrame, aggs: Sequence[Column], scope: str = "case", key: str = "case_id") -> DataFrame:
    """Attach scope-level aggregate columns to every row."""
    _check_scope(scope)
    if scope == "case":
        stats = df.groupBy(key).agg(*aggs)
        return df.join(stats, on=key, how="left")
    stats = df.agg(*aggs)
    return df.crossJoin(F.broadcast(stats))


def zscore_flags(
    df: DataFrame,
    cols: Sequence[str] = VALUE_COLS,
    threshold: float = 3.0,
    scope: str = "case",
    suffix: str = "_z",
    out: str = "statistical_anomaly",
) -> DataFrame:
    """Per column, |x - mean| / sd > threshold with the sample deviation; their OR.

    A null value, fewer than two values (null sd) or sd = 0 gives false.
    """
    cols = list(cols)
    aggs = [F.avg(c).alias(f"_m_{c}") for c in cols] + [F.stddev_samp(c).alias(f"_s_{c}") for c in cols]
    w = with_scope_stats(df, aggs, scope)
    flags = {}
    for c in cols:
        s = F.col(f"_s_{c}")
        z = F.abs(F.col(c) - F.col(f"_m_{c}")) / s
        flags[f"{c}{suffix}"] = F.coalesce(F.when(s != 0, z > F.lit(float(threshold))), F.lit(False))
    w = w.withColumns(flags)
    any_flag = F.lit(False)
    for c in cols:
        any_flag = any_flag | F.col(f"{c}{suffix}")
    w = w.withColumn(out, any_flag)
    return w.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def mean_impute(df: DataFrame, cols: Sequence[str] = VALUE_COLS, scope: str = "case") -> DataFrame:
    """Replace nulls by the scope mean of their column; an all-null column stays null."""
    cols = list(cols)
    w = with_scope_stats(df, [F.avg(c).alias(f"_m_{c}") for c in cols], scope)
    w = w.withColumns({c: F.coalesce(F.col(c), F.col(f"_m_{c}")) for c in cols})
    return w.drop(*[f"_m_{c}" for c in cols])


def standardize(df: DataFrame, cols: Sequence[str] = VALUE_COLS, scope: str = "case", impute: bool = True) -> DataFrame:
    """(x - mean) / population sd over the scope, after mean imputation.

    A constant column becomes 0; a column with no value stays null.
    """
    cols = list(cols)
    # Imputed means keep the mean and scale the variance by the share of rows with a value, so one
    # aggregate of the stored values gives both, and a constant column has a deviation of exactly 0.
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        share = F.count(c) / F.count(F.lit(1)) if impute else F.lit(1.0)
        aggs += [F.avg(c).alias(f"_m_{c}"), F.sqrt(F.var_pop(c) * share).alias(f"_s_{c}")]
    w = with_scope_stats(df, aggs, scope)
    scaled = {}
    for c in cols:
        m, s = F.col(f"_m_{c}"), F.col(f"_s_{c}")
        filled = F.coalesce(F.col(c), m) if impute else F.col(c)
        scaled[c] = F.when(filled.isNull(), None).when(s == 0, F.lit(0.0)).otherwise((filled - m) / s)
    w = w.withColumns(scaled)
    return w.drop("_n", *[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def percentile_flag(
    df: DataFrame, score: str, q: float = 0.95, scope: str = "case", p_col: str = "p95", flag: str = "flagged"
) -> DataFrame:
    """Rows with a score, their scope's exact interpolated percentile and score > percentile."""
    _check_scope(scope)
    scored = df.where(F.col(score).isNotNull())
    if scope == "case":
        cut = exact_percentile(scored, ["case_id"], score, q, name=p_col).drop("n")
        out = scored.join(cut, on="case_id", how="inner")
    else:
        cut = exact_percentile(scored, [], score, q, name=p_col).drop("n")
        out = scored.crossJoin(F.broadcast(cut))
    return out.withColumn(flag, F.col(score) > F.col(p_col))


def approx_percentile_count(df: DataFrame, score: str, q: float = 0.95, accuracy: int = 10000) -> DataFrame:
    """Pooled approximate percentile, with exact counts of scores and of scores above it.

    Columns: n_scored, threshold, n_flagged. No scores gives a null threshold and zero counts.
    """
    scored = df.select(F.col(score).alias("_s")).where(F.col("_s").isNotNull())
    cut = scored.agg(F.percentile_approx("_s", q, accuracy).alias("threshold"))
    counted = scored.crossJoin(F.broadcast(cut)).agg(
        F.count(F.lit(1)).alias("n_scored"), F.count_if(F.col("_s") > F.col("threshold")).alias("n_flagged")
    )
    return counted.crossJoin(F.broadcast(cut)).select(
        F.col("n_scored").cast("long"), "threshold", F.col("n_flagged").cast("long")
    )


def histogram(df: DataFrame, score: str, bins: int = 50, threshold: float | None = None) -> DataFrame:
    """Equal-width histogram of a score; every bin 1..bins is returned, empty ones with n = 0.

    lo and hi are the minimum and maximum (widened by 0.5 each way when equal);
    x falls in bin floor((x - lo) / width) + 1, capped at ``bins``.
    No scores gives no rows.
    """
    spark = df.sparkSession
    s = df.select(F.col(score).alias("_x")).where(F.col("_x").isNotNull())
    rng = s.agg(F.min("_x").alias("_lo0"), F.max("_x").alias("_hi0"), F.count(F.lit(1)).alias("_cnt"))
    rng = rng.where(F.col("_cnt") > 0).select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    b = F.least(F.floor((F.col("_x") - F.col("lo")) / F.col("width")).cast("int") + 1, F.lit(bins))
    counts = s.crossJoin(F.broadcast(rng)).select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    out = all_bins.join(counts, on="bin", how="left").select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_start"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_end"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
    if threshold is not None:
        out = out.withColumn("threshold", F.lit(float(threshold)))
    return out


def flag_correlation(df: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """Pearson correlation of 0/1 flags for every ordered pair, in one aggregate.

    Population covariance over the product of population deviations; null when
    either flag is constant.
    """
    names = list(flags)
    x = df.select(*[flags[n].cast("int").cast("double").alias(n) for n in names])
    aggs = []
    for a in names:
        for b in names:
            cov = F.covar_pop(a, b)
            den = F.stddev_pop(a) * F.stddev_pop(b)
            aggs.append(F.when(den != 0, cov / den).alias(f"{a}|{b}"))
    wide = x.agg(*aggs)
    pairs = [F.struct(F.lit(a).alias("flag_a"), F.lit(b).alias("flag_b"), F.col(f"`{a}|{b}`").alias("corr")) for a in names for b in names]
    return wide.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.flag_a", "_p.flag_b", "_p.corr")


def classification_report(df: DataFrame, y_true: Column, y_pred: Column) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages.

    An undefined ratio is 0. The accuracy row carries the accuracy as f1_score,
    with null precision and recall. Columns: label, precision, recall, f1_score, support.
    """
    t, p = y_true.cast("boolean"), y_pred.cast("boolean")
    c = df.agg(
        F.count_if(t & p).alias("tp"),
        F.count_if(~t & p).alias("fp"),
        F.count_if(t & ~p).alias("fn"),
        F.count_if(~t & ~p).alias("tn"),
    )

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(k).cast("double") for k in ("tp", "fp", "fn", "tn"))
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    c = c.select(
        "*",
        p1.alias("p1"),
        r1.alias("r1"),
        p0.alias("p0"),
        r0.alias("r0"),
        (F.col("tp") + F.col("fn")).alias("s1"),
        (F.col("tn") + F.col("fp")).alias("s0"),
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n"),
    )
    c = c.withColumns(
        {
            "f1": ratio(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")),
            "f0": ratio(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")),
        }
    )
    n = F.col("n").cast("double")
    w0, w1 = ratio(F.col("s0").cast("double"), n), ratio(F.col("s1").cast("double"), n)
    rows = [
        ("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        ("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        ("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), ratio(tp + tn, n), F.col("n")),
        (
            "macro avg",
            (F.col("p0") + F.col("p1")) / 2,
            (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2,
            F.col("n"),
        ),
        (
            "weighted avg",
            F.col("p0") * w0 + F.col("p1") * w1,
            F.col("r0") * w0 + F.col("r1") * w1,
            F.col("f0") * w0 + F.col("f1") * w1,
            F.col("n"),
        ),
    ]
    structs = [
        F.struct(
            F.lit(lab).alias("label"),
            pr.cast("double").alias("precision"),
            rc.cast("double").alias("recall"),
            f.cast("double").alias("f1_score"),
            s.cast("long").alias("support"),
        )
        for lab, pr, rc, f, s in rows
    ]
    return c.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")
