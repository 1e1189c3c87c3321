"""Comparisons used by the upserts: version order and null-safe metric equality."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def newer_version(src: dict, tgt: dict) -> Column:
    """True when the source version is strictly newer than the target's.

    ``src`` and ``tgt`` map ``kafka_timestamp``, ``offset`` and ``partition``
    to columns. Order is lexicographic: log time, then offset, then partition.
    A null anywhere makes the result null, which callers treat as not newer.
    """
    ts_s, ts_t = src["kafka_timestamp"], tgt["kafka_timestamp"]
    off_s, off_t = src["offset"], tgt["offset"]
    part_s, part_t = src["partition"], tgt["partition"]
    return (ts_s > ts_t) | ((ts_s == ts_t) & (off_s > off_t)) | (
        (ts_s == ts_t) & (off_s == off_t) & (part_s > part_t))


def null_safe_same(a: Column, b: Column) -> Column:
    """Null-safe equality: null equals null, NaN equals NaN."""
    return a.eqNullSafe(b)


# Means that differ by less than this share are the same mean, summed up in another order.
MEAN_TOLERANCE = 1e-12


def _same_metric(name: str, a: Column, b: Column) -> Column:
    if not name.startswith("avg_"):
        return null_safe_same(a, b)
    return null_safe_same(a, b) | F.coalesce(F.abs(a - b) < MEAN_TOLERANCE * F.abs(b), F.lit(False))


def metrics_differ(src: dict, tgt: dict, metrics: list) -> Column:
    """True when any of ``metrics`` differs null-safely between two rows; means
    may differ in their last bits."""
    return ~reduce(lambda acc, m: acc & m, [_same_metric(m, src[m], tgt[m]) for m in metrics])


def changed_metric_names(src: dict, tgt: dict, metrics: list) -> Column:
    """The names of the metrics that differ as in :func:`metrics_differ`, in ``metrics`` order."""
    flagged = [F.when(~_same_metric(m, src[m], tgt[m]), F.lit(m)) for m in metrics]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())
