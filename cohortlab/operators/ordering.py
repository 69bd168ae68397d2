"""Running totals in a global order without funnelling rows into one task.

A window with no ``partitionBy`` moves every row to a single partition. That
is only done here for inputs whose row count has been checked to be small
(``SMALL_ORDER_ROWS``). Larger inputs are range-partitioned on the sort key,
running totals are taken inside each range, and each range adds the totals
of all ranges before it (a table with one row per range). The input, and the
partition assignment, are checkpointed so that every pass sees the same rows
and ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.sources.workspace import checkpoint_root


# Inputs up to this many rows are ordered by a single window task.
SMALL_ORDER_ROWS = 1_000_000


def _default_parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_totals(
    df: DataFrame,
    order: list[Column],
    sum_cols: list[str],
    group_cols: list[str] | None = None,
    num_partitions: int | None = None,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over all rows of the same group up to and
    including this one in ``order``. The order must be total within a group
    (aggregate ties away first)."""
    group_cols = list(group_cols or [])
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or _default_parts(df)
    full_order = [F.col(c).asc() for c in group_cols] + list(order)

    df = df.checkpoint(eager=True)
    if df.count() <= SMALL_ORDER_ROWS:
        w = Window.partitionBy(*group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
        return df.select("*", *[F.sum(c).over(w).alias(f"{prefix}{c}") for c in sum_cols])

    ranged = (
        df.repartitionByRange(n, *full_order)
        .sortWithinPartitions(*full_order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    within = Window.partitionBy("_range").orderBy(*full_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.select("*", *[F.sum(c).over(within).alias(f"_local_{c}") for c in sum_cols])

    # One row per range: totals of all earlier ranges (bounded by n).
    per_range = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols]
    )
    out = local.join(F.broadcast(offsets), "_range").select(
        *df.columns, *[(F.col(f"_local_{c}") + F.col(f"_off_{c}")).alias(f"_g_{c}") for c in sum_cols]
    )
    if group_cols:
        # Subtract the global total reached just before each group starts.
        starts = out.groupBy(*group_cols).agg(
            *[F.min(F.col(f"_g_{c}") - F.col(c)).alias(f"_start_{c}") for c in sum_cols]
        )
        out = out.join(starts, group_cols).select(
            *df.columns, *[(F.col(f"_g_{c}") - F.col(f"_start_{c}")).alias(f"{prefix}{c}") for c in sum_cols]
        )
    else:
        out = out.select(*df.columns, *[F.col(f"_g_{c}").alias(f"{prefix}{c}") for c in sum_cols])
    return out


def dense_ids(df: DataFrame, column: str, id_col: str = "idx", num_partitions: int | None = None) -> DataFrame:
    """Number the distinct values of ``column`` from 0 in ascending (binary)
    order."""
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct().withColumn("_one", F.lit(1))
    ranked = running_totals(distinct, [F.col(column).asc()], ["_one"], num_partitions=num_partitions)
    return ranked.select((F.col("cum__one") - 1).cast("int").alias(id_col), column)
