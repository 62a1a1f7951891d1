"""Scalar column expressions shared by the operators.

All of them are built from Spark's own functions so that they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalspark.schema import CASE_EPOCH, METHODS


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that comparisons and casts behave as for missing data."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def metric_key(track: Column | str) -> Column:
    """Gold metric key of a raw track name: '/' becomes '_'."""
    track = F.col(track) if isinstance(track, str) else track
    return F.translate(track, "/", "_")


def event_time(t_sec: Column | str, epoch: str = CASE_EPOCH) -> Column:
    """The case epoch plus ``t_sec`` seconds, as a wall-clock timestamp."""
    t_sec = F.col(t_sec) if isinstance(t_sec, str) else t_sec
    return F.lit(epoch).cast("timestamp_ntz") + F.make_dt_interval(secs=t_sec.cast("decimal(18,6)"))


def micros_between(start: Column, end: Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` (both wall-clock timestamps)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def timestamp_text(ts: Column | str) -> Column:
    """Text form YYYY-MM-DD HH:MM:SS."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def round3(x: Column) -> Column:
    """Round to three decimals, ties to even on the scaled value."""
    return F.rint(x * F.lit(1000.0)) / F.lit(1000.0)


def format_number(x: Column | str) -> Column:
    """Shortest decimal text of a double without a trailing '.0' (72, 72.5).

    Whole numbers print as integers; other values use Spark's shortest
    round-trip text, expanded to plain notation where Spark would use an
    exponent. Null stays null.
    """
    x = F.col(x) if isinstance(x, str) else x
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(1e15))
    text = x.cast("string")
    plain = F.when(
        F.instr(text, "E") > 0,
        F.regexp_replace(
            F.regexp_replace(x.cast("decimal(38,18)").cast("string"), "0+$", ""), "\\.$", ""
        ),
    ).otherwise(text)
    return F.when(x.isNull(), F.lit(None).cast("string")).when(
        whole, x.cast("long").cast("string")
    ).otherwise(plain)


def _method_rank(name: Column) -> Column:
    rank = F.lit(len(METHODS))
    for i in reversed(range(len(METHODS))):
        rank = F.when(name == F.lit(METHODS[i]), F.lit(i)).otherwise(rank)
    return rank


def canonical_methods(arr: Column) -> Column:
    """Distinct method names in canonical order, unknown names after them by text."""
    keyed = F.transform(F.array_distinct(arr), lambda m: F.struct(_method_rank(m).alias("r"), m.alias("m")))
    return F.transform(F.array_sort(keyed), lambda s: s["m"])


def methods_from_flags(flags: Mapping[str, Column] | Sequence[tuple[str, Column]]) -> Column:
    """Array of the names whose flag is true, in the given order."""
    items = list(flags.items()) if isinstance(flags, Mapping) else list(flags)
    return F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in items]))
