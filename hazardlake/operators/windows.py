"""Ordered running aggregates that stay parallel when one key holds most rows.

A plain ``Window.partitionBy(station).orderBy(ts)`` sends every row of a station to one
task, and an unpartitioned running maximum sends the whole table to one task. These
operators first collapse rows to distinct instants (a burst of rows at one instant
becomes one weighted point), then cut the order into time buckets: the running value
inside a bucket comes from a window over that bucket's instants alone, and the carry
from earlier buckets comes from a small table of per-bucket totals (one row per key and
bucket). Results per instant are joined back to the rows, where adaptive execution
splits a hot instant.

The bucket tables are joined without a hint: adaptive execution measures them once
their shuffle has run and broadcasts them only when they are below its threshold. The
carry windows run over those tables alone, whose size grows with the time span covered
(one row per key and bucket), never with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.functions.timeutil import MICROS_PER_MINUTE, floor_div

# Default bucket widths. A window task holds one key's rows of one bucket (or all rows
# of one bucket for the unkeyed running maximum), so buckets must be narrow enough for
# the hottest key at full scale; the carry tables grow only with the time span.
KEYED_BUCKET_MICROS = 5 * MICROS_PER_MINUTE
GLOBAL_BUCKET_MICROS = MICROS_PER_MINUTE

_NULL_SAFE_SUFFIX = "_s"


def _point(at: Column, weight: Column, kind: int) -> Column:
    """One point of the ordered count: its time, how many rows it counts, and its kind."""
    return F.struct(at.alias("_t"), weight.cast("bigint").alias("_w"), F.lit(kind).alias("_kind"))


def trailing_count(
    events: DataFrame,
    key: str,
    ts: str,
    span_micros: int,
    id_columns: list[str],
    bucket_micros: int = KEYED_BUCKET_MICROS,
    result: str = "trailing_count",
) -> DataFrame:
    """For each row, the rows of the same key with time in ``(ts - span, ts]``.

    The row itself and rows at the same instant count; NULL keys match each other.
    Computed as C(ts) - C(ts - span), where C(x) counts the key's rows at or before x:

    1. rows collapse to distinct (key, instant) with their multiplicity, so any number
       of rows at one instant becomes one point (partial aggregation absorbs it);
    2. each instant becomes three points (itself, a probe at ts and a probe at
       ts - span); a running count inside each (key, time bucket) plus the carry from
       the key's earlier buckets gives C at every probe, and a bucket holds at most the
       distinct instants of its width;
    3. the count per (key, instant) is joined back to the rows.

    ``id_columns`` are carried to the result with ``key`` and the count.
    """
    base = events.select(*dict.fromkeys([*id_columns, key]), F.unix_micros(F.col(ts)).alias("_t"))
    instants = base.groupBy(F.col(key).alias("_k"), "_t").agg(F.count(F.lit(1)).alias("_n"))
    points = instants.select(
        "_k",
        F.col("_t").alias("_origin"),
        F.explode(
            F.array(
                _point(F.col("_t"), F.col("_n"), 0),
                _point(F.col("_t"), F.lit(0), 1),
                _point(F.col("_t") - F.lit(span_micros), F.lit(0), 2),
            )
        ).alias("_p"),
    ).select("_k", "_origin", "_p.*")
    points = points.withColumn("_b", floor_div(F.col("_t"), bucket_micros))

    # Rows at the same instant: data first, so a probe counts every row at its instant.
    local = Window.partitionBy("_k", "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    points = points.withColumn("_local", F.sum("_w").over(local))

    totals = points.groupBy("_k", "_b").agg(F.sum("_w").alias("_sum"))
    carry = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        F.col("_k").alias("_k" + _NULL_SAFE_SUFFIX),
        F.col("_b").alias("_b" + _NULL_SAFE_SUFFIX),
        F.coalesce(F.sum("_sum").over(carry), F.lit(0)).alias("_carry"),
    )
    probes = points.where(F.col("_kind") > 0)
    joined = probes.join(
        totals,
        probes["_k"].eqNullSafe(totals["_k" + _NULL_SAFE_SUFFIX]) & (probes["_b"] == totals["_b" + _NULL_SAFE_SUFFIX]),
        "inner",
    )
    at = joined.select("_k", "_origin", "_kind", (F.col("_carry") + F.col("_local")).alias("_c"))
    upper_t = F.max(F.when(F.col("_kind") == 1, F.col("_c")))
    lower_t = F.max(F.when(F.col("_kind") == 2, F.col("_c")))
    per_instant = at.groupBy("_k", "_origin").agg((upper_t - lower_t).cast("bigint").alias(result))
    back = base.join(
        per_instant,
        base[key].eqNullSafe(per_instant["_k"]) & (base["_t"] == per_instant["_origin"]),
        "inner",
    )
    return back.select(*dict.fromkeys([*id_columns, key]), result)


def prior_running_max(
    rows: DataFrame,
    order_ts: str,
    value_ts: str,
    result: str,
    bucket_micros: int = GLOBAL_BUCKET_MICROS,
) -> DataFrame:
    """Add, to every row, the largest ``value_ts`` among rows with a strictly earlier ``order_ts``.

    NULL when no row is earlier. Rows first collapse to distinct ``order_ts`` instants
    (keeping each instant's largest value), so a burst at one instant is one point;
    buckets of instants keep each window task to one slice of time, holding at most the
    distinct instants of the bucket's width; the carry from earlier buckets is a prefix
    maximum over the small table of bucket maxima. The result per instant is joined back
    to the rows.
    """
    keyed = rows.withColumn("_o", F.unix_micros(F.col(order_ts))).withColumn("_v", F.unix_micros(F.col(value_ts)))
    instants = keyed.groupBy("_o").agg(F.max("_v").alias("_m")).withColumn("_b", floor_div(F.col("_o"), bucket_micros))
    inside = Window.partitionBy("_b").orderBy("_o").rowsBetween(Window.unboundedPreceding, -1)
    instants = instants.withColumn("_local", F.max("_m").over(inside))

    maxima = instants.groupBy("_b").agg(F.max("_m").alias("_bm"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = maxima.select(F.col("_b").alias("_b_c"), F.max("_bm").over(earlier).alias("_carry"))
    prior = instants.join(carry, instants["_b"] == carry["_b_c"], "left").select(
        F.col("_o").alias("_o_i"), F.greatest(F.col("_local"), F.col("_carry")).alias("_prior")
    )
    joined = keyed.join(prior, keyed["_o"] == prior["_o_i"], "left")
    return joined.withColumn(result, F.timestamp_micros(F.col("_prior"))).drop("_o", "_v", "_o_i", "_prior")
