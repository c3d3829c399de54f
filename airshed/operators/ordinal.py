"""Row numbers and exact order statistics without funnelling a group into one task.

A window ``row_number`` sorts each group inside one task, so a group holding
a third of the table would run on one core. Here the rows are instead range
partitioned on (group, order), which spreads a large group over many tasks,
and each row's number is its position inside its partition plus the number of
rows of its group in earlier partitions. Only a table with one row per
(partition, group) is aggregated, so no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.ordering import null_safe_on
from airshed.session import shared_folder


# Rows of a table that may be broadcast: a few megabytes.
SMALL_ROWS = 50_000


def _small(df: DataFrame) -> DataFrame:
    """``df``, broadcast in joins if it has at most SMALL_ROWS rows, so that the ranked rows stay where they are."""
    return F.broadcast(df) if df.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS else df


def _range_partition(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Range partitions ``df`` on ``order``.

    Without an explicit count, adaptive execution sizes the partitions from the
    data; merging adjacent ranges keeps them in order, which is all the
    numbering needs.
    """
    if partitions:
        return df.repartitionByRange(partitions, *order)
    return df.repartitionByRange(*order)


def with_ordinal(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    name: str = "ordinal",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1..n within each ``group`` following ``order``.

    Rows equal in group and order get distinct numbers in an unspecified
    order. The range-partitioned rows are checkpointed once to the shared
    checkpoint folder, so both passes see the same partitioning and lineage
    stays short.
    """
    shared_folder(df.sparkSession)
    group_order = [F.col(c).asc_nulls_first() for c in group]
    # Rows equal in group and order are interchangeable; a last sort key unique
    # per row lets the range partitioner split even a mass of identical rows.
    salted = df.withColumn("_tie", F.monotonically_increasing_id())
    full_order = [*group_order, *order, F.col("_tie").asc()]
    ranged = (
        _range_partition(salted, full_order, partitions)
        .sortWithinPartitions(*full_order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .drop("_tie")
        .checkpoint(eager=True)
    )
    stats = ranged.groupBy("_part", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    stats = stats.select(
        F.col("_part").alias("_s_part"),
        *[F.col(c).alias(f"_s_{c}") for c in group],
        "_before",
        "_first",
    )
    cond = ranged["_part"] == stats["_s_part"]
    for c in group:
        cond = cond & ranged[c].eqNullSafe(stats[f"_s_{c}"])
    numbered = ranged.join(_small(stats), cond).withColumn(
        name, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("long")
    )
    return numbered.drop("_part", "_pos", "_s_part", "_before", "_first", *[f"_s_{c}" for c in group])


def with_running_total(
    df: DataFrame,
    order: Sequence[Column],
    weight: str,
    group: Sequence[str] = (),
    name: str = "running_total",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the rows of the group up to and including this row.

    Like :func:`with_ordinal`, rows are range partitioned on (group, order)
    and checkpointed; the sum within a partition comes from a window over
    (partition, group), and earlier partitions add their group totals.
    """
    shared_folder(df.sparkSession)
    group_order = [F.col(c).asc_nulls_first() for c in group]
    ranged = (
        _range_partition(df, [*group_order, *order], partitions)
        .sortWithinPartitions(*group_order, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_part", *group).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("_run", F.sum(weight).over(within))
    stats = ranged.groupBy("_part", *group).agg(F.sum(weight).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select(
        F.col("_part").alias("_s_part"), *[F.col(c).alias(f"_s_{c}") for c in group], "_before"
    )
    cond = ranged["_part"] == stats["_s_part"]
    for c in group:
        cond = cond & ranged[c].eqNullSafe(stats[f"_s_{c}"])
    totals = ranged.join(_small(stats), cond).withColumn(name, (F.col("_before") + F.col("_run")).cast("long"))
    return totals.drop("_part", "_pos", "_run", "_s_part", "_before", *[f"_s_{c}" for c in group])


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group: Sequence[str] = (),
    method: str = "linear",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group, NULL and NaN ignored.

    ``linear`` interpolates at 0-based position (n - 1) * p (the usual sample
    quantile); ``hazen`` at 1-based rank n * p + 0.5 clamped to [1, n].
    Values are first counted per (group, value), partially combined before
    the shuffle, so only distinct values are ranked; each one covers the
    ranks from its running total minus its count, plus one, to its running
    total. Returns the group columns, ``n`` and one column per probability.
    """
    if method not in ("linear", "hazen"):
        raise ValueError(f"unknown quantile method {method!r}")
    names = list(names or [f"q{i}" for i in range(len(probs))])
    if not group:
        # One group holding every row; ranking still spreads it over partitions.
        whole = exact_quantiles(df.withColumn("_all", F.lit(0)), value, probs, ["_all"], method, names)
        return whole.drop("_all")
    usable = df.where(F.col(value).isNotNull() & ~F.isnan(value)).select(
        *group, F.col(value).cast("double").alias("_v")
    )
    distinct = usable.groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_w"))
    ranked = with_running_total(distinct, [F.col("_v").asc()], "_w", group, name="_end")
    # Ranked distinct values feed both the counts and the lookups: store them once.
    ranked = ranked.withColumn("_start", F.col("_end") - F.col("_w") + 1).checkpoint(eager=True)
    counts = ranked.groupBy(*group).agg(F.max("_end").alias("n"))
    pos_cols = []
    for i, p in enumerate(probs):
        if method == "linear":
            h = (F.col("n") - 1) * F.lit(float(p)) + 1
        else:
            h = F.least(F.greatest(F.col("n") * F.lit(float(p)) + 0.5, F.lit(1.0)), F.col("n").cast("double"))
        lo = F.floor(h).cast("long")
        pos_cols += [
            lo.alias(f"_lo{i}"),
            F.least(lo + 1, F.col("n")).alias(f"_hi{i}"),
            (h - F.floor(h)).alias(f"_fr{i}"),
        ]
    positions = counts.select(*group, "n", *pos_cols)
    wanted = positions.select(
        *[F.col(c).alias(f"_w_{c}") for c in group],
        F.explode(F.array(*[F.col(f"_{k}{i}") for i in range(len(probs)) for k in ("lo", "hi")])).alias("_r"),
    ).distinct()
    cond = (ranked["_start"] <= wanted["_r"]) & (wanted["_r"] <= ranked["_end"])
    for c in group:
        cond = cond & ranked[c].eqNullSafe(wanted[f"_w_{c}"])
    picked = ranked.join(_small(wanted), cond).select(*group, "_r", "_v")
    at_rank = picked.groupBy(*group).agg(
        F.map_from_entries(F.collect_list(F.struct("_r", "_v"))).alias("_at")
    )
    joined = positions.join(at_rank, null_safe_on(positions, at_rank, group), "left")
    out = []
    for i, nm in enumerate(names):
        x_lo = F.element_at(F.col("_at"), F.col(f"_lo{i}"))
        x_hi = F.element_at(F.col("_at"), F.col(f"_hi{i}"))
        out.append(
            F.when(F.col(f"_fr{i}") == 0, x_lo).otherwise(x_lo + F.col(f"_fr{i}") * (x_hi - x_lo)).alias(nm)
        )
    return joined.select(*[positions[c] for c in group], positions["n"], *out)
