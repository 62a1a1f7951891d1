"""Joins in time that stay parallel inside one large group: the latest record as of a moment, and overlapping periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions import micros_between
from vitalspark.operators.series import WINDOW_ORIGIN

CHUNK_SECONDS = 86_400


def with_record_as_of(
    events: DataFrame, records: DataFrame, by: str, at: str, since: str, *ties: str, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """Add ``record``, the latest record of the event's group whose ``since`` is not after the event's ``at``.

    ``at`` and ``since`` are timestamps; an equal one is not after. Of records
    with the same ``since``, the one with the greatest ``ties`` counts.
    ``record`` is a struct of the record's columns, null if there is none yet.

    Events and records are put in one time order per group and chunk of
    ``chunk_seconds``, and a table with one row per chunk brings along the
    latest record from before it. So no group meets in one task, and no event
    is compared with more than one record.
    """
    others = [c for c in records.columns if c not in (by, since, *ties)]
    record = F.struct(since, *ties, *others)
    kind = records.select(record.alias("record")).schema["record"].dataType
    one = events.select(by, F.col(at).alias("_at"), F.struct(*events.columns).alias("_event"), F.lit(None).cast(kind).alias("record"))
    other = records.select(by, F.col(since).alias("_at"), F.lit(None).cast(one.schema["_event"].dataType).alias("_event"), record.alias("record"))
    chunk = F.floor(F.unix_micros("_at") / F.lit(chunk_seconds * 1_000_000))
    both = one.unionByName(other).withColumn("_chunk", chunk)
    until_now = Window.partitionBy(by, "_chunk").orderBy("_at", F.col("_event").isNotNull())
    until_now = until_now.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = both.withColumn("record", F.max("record").over(until_now)).where("_event is not null")
    before = Window.partitionBy(by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = both.groupBy(by, "_chunk").agg(F.max("record").alias("_last"))
    earlier = chunks.select(by, "_chunk", F.max("_last").over(before).alias("_earlier"))
    joined = known.join(earlier, [by, "_chunk"], "left")
    return joined.select("_event.*", F.coalesce("record", "_earlier").alias("record"))


def overlapping_periods(one: DataFrame, other: DataFrame, by: str, bucket_seconds: int = 3_600) -> DataFrame:
    """Pairs of periods of the same group that share at least one moment, ends included.

    Both tables have ``by``, ``period``, ``started_at`` and ``ended_at``
    (timestamps without zone). Columns of the result: ``by``, ``one`` and ``other``
    (structs of the other three), ``overlap_start`` and ``overlap_end``.

    Periods are joined by the time buckets that they touch, and a pair counts
    in the first bucket that both touch, so only near periods are compared.
    """

    def bucket(ts: str) -> F.Column:
        micros = micros_between(F.lit(WINDOW_ORIGIN).cast("timestamp_ntz"), F.col(ts))
        return F.floor(micros / F.lit(bucket_seconds * 1_000_000))

    def touched(periods: DataFrame, name: str) -> DataFrame:
        first = bucket("started_at")
        own = F.struct("period", "started_at", "ended_at").alias(name)
        return periods.select(by, own, first.alias(f"_{name}"), F.explode(F.sequence(first, bucket("ended_at"))).alias("_bucket"))

    pairs = touched(one, "one").join(touched(other, "other"), [by, "_bucket"])
    start, end = F.greatest("one.started_at", "other.started_at"), F.least("one.ended_at", "other.ended_at")
    pairs = pairs.where((F.col("_bucket") == F.greatest("_one", "_other")) & (start <= end))
    return pairs.select(by, "one", "other", start.alias("overlap_start"), end.alias("overlap_end"))
