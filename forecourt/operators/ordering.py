"""Row numbers, ranks and running totals that do not need a whole group in a single task.

A plain window function sends each group to one task. These operators instead range-partition the
rows into roughly equal parts, so a large group spans many partitions and only per-partition totals
are combined. Range boundaries come from sampling, so the partitions are checkpointed before use.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.functions.columns import ROW_ID, ROW_INDEX, any_of
from forecourt.operators.joins import join_null_safe
from forecourt.runtime import materialize, compute_task_count

Order = Sequence[Column | str]

_SLICE = "_slice"


def head(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in source order. Only the id column is fully scanned."""
    first_ids = df.select(ROW_ID).orderBy(ROW_ID).limit(n).collect()
    return (
        df.filter(F.col(ROW_ID) <= max(first_ids, default=[None])[0])
        .orderBy(ROW_ID)
        .limit(n)
    )


def renumber_rows(
    df: DataFrame,
    order_by: Order = (ROW_ID,),
    name: str = ROW_INDEX,
    start: int = 0,
    rows: int = 0,
) -> DataFrame:
    """Assign consecutive row numbers with a single shuffle. ``order_by`` must be unique.

    Pass an estimated row count as ``rows`` to bound the size of each task's sort, regardless of
    the session's shuffle partition count.
    """
    num_tasks = compute_task_count(df.sparkSession, rows)
    ordered = materialize(
        df.repartitionByRange(*([num_tasks] if num_tasks > 1 else []), *order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {_SLICE: F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
    )
    partition_stats = ordered.groupBy(_SLICE).agg(F.min(name), F.count("*")).collect()
    offsets, next_row_number = {}, start
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    offset = F.get(F.expr(f"array({offsets_sql})"), F.col(_SLICE))
    return ordered.withColumn(name, F.col(name) + offset).drop(_SLICE)


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Order,
    weight: Column,
    levels: Collection[float] | None = None,
) -> DataFrame:
    """Add per-group sums of ``weight``: ``before`` over preceding rows and ``total`` over all rows.

    Pass quantile ``levels`` if only the positions level * (total - 1) will be looked up. Partitions
    of a large group that contain none of these positions then skip the sort and second shuffle, and
    every row in such a partition gets the ``before`` value of its first row.
    """
    ranged = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(_SLICE, F.spark_partition_id())
    )
    num_partitions = ranged.rdd.getNumPartitions()
    keys = [_SLICE, *by]
    window = Window.partitionBy(*keys).orderBy(*order_by)

    def add_local_totals(rows: DataFrame) -> DataFrame:
        # Give each range partition its own task. Hash partitioning could put several in one task.
        return rows.repartitionById(max(num_partitions, 1), _SLICE).select(
            "*",
            F.zeroifnull(F.sum(weight).over(_preceding_frame(window))).alias("before"),
            F.sum(weight).over(_unbounded_frame(window)).alias("total"),
        )

    if num_partitions <= 1:
        return add_local_totals(ranged).drop(_SLICE)

    offsets = _slice_offsets(ranged, by, weight)
    local_totals = add_local_totals(ranged)
    if levels is not None:
        offsets = materialize(offsets)
        skip_keys = F.broadcast(
            offsets.filter(~any_of(map(_contains_quantile, levels))).select(*keys)
        )
        to_sort, skipped = (
            join_null_safe(ranged, skip_keys, keys, how) for how in ("anti", "semi")
        )
        local_totals = add_local_totals(to_sort).unionByName(
            skipped, allowMissingColumns=True
        )
    return join_null_safe(local_totals, F.broadcast(offsets), keys, "left").select(
        *df.columns,
        (F.zeroifnull("_carried") + F.zeroifnull("before")).alias("before"),
        F.coalesce("_total", "total").alias("total"),
    )


def _slice_offsets(df: DataFrame, by: Sequence[str], weight: Column) -> DataFrame:
    """For groups that span partitions, sum the weight before each partition, in it, and overall.

    Only a partition's first and last groups can cross a boundary, so each yields at most two rows.
    """
    window = Window.partitionBy(*by).orderBy(_SLICE)
    return (
        df.groupBy(_SLICE, *by)
        .agg(F.sum(weight).alias("_held"))
        .select(
            "*",
            F.zeroifnull(F.sum("_held").over(_preceding_frame(window))).alias(
                "_carried"
            ),
            F.sum("_held").over(_unbounded_frame(window)).alias("_total"),
            F.count("*").over(_unbounded_frame(window)).alias("_slices"),
        )
        .filter(F.col("_slices") > 1)
    )


def _contains_quantile(level: float) -> Column:
    position = (F.col("_total") - 1) * level
    start = F.col("_carried")
    return (start <= F.ceil(position)) & (F.floor(position) < start + F.col("_held"))


def rank_within(
    df: DataFrame, by: Sequence[str], order_by: Order, name: str
) -> DataFrame:
    """Number the rows of each group from 1. ``order_by`` must be unique within a group."""
    with_totals = running_totals(df, by, order_by, F.lit(1))
    return with_totals.select(*df.columns, (F.col("before") + 1).alias(name))


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, k: int, name: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    For ``k`` up to 1,000, Spark also applies the limit before the shuffle, so each input partition
    shuffles at most ``k`` rows per group, regardless of group size.
    """
    if not by:
        # Spark warns about unpartitioned windows, but this one processes at most k rows.
        df = df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= k)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
