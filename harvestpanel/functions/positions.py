"""Row positions within ordered groups, computed without one task per group.

``row_number()`` over ``Window.partitionBy(group)`` sends each whole group to a
single task, which stalls a job when one group holds a large share of the rows.
Here rows are instead range-partitioned on (group, order, tiebreak), so a large
group spreads over many tasks.  Each task numbers its rows in sorted order, a
small table of per-(group, partition) counts gives each partition's offset
within its group, and a join adds that offset back.

The numbered rows are read twice (for the counts and for the join), and a range
shuffle that ran twice could pick different bounds.  They are therefore
checkpointed to the shared folder once, which also survives a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestpanel.session import ensure_checkpoint_dir


def ordered_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    name: str = "position",
) -> DataFrame:
    """Add ``name``: the 0-based place of each row within its group, in order.

    Rows tied in every order column get distinct consecutive positions in an
    arbitrary but fixed order.  With no group columns the position is global.
    """
    group_cols = list(group_cols)
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    # A per-row tiebreak lets a run of identical keys span several partitions.
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    sort_keys = [*(F.col(c) for c in group_cols), *order_exprs, F.col("_tie")]
    ranged = (
        tagged.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .drop("_tie")
    )
    ensure_checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    renamed = [F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)]
    spans = ranged.groupBy(*renamed, F.col("_part").alias("_gpart")).agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_count")
    )
    span_keys = [f"_g{i}" for i in range(len(group_cols))]
    span_order = (
        Window.partitionBy(*span_keys).orderBy("_gpart") if span_keys else Window.orderBy("_gpart")
    )
    spans = spans.withColumn("_offset", F.sum("_count").over(span_order) - F.col("_count"))
    # Null-safe equality: a NULL group value is a group of its own.
    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(group_cols, span_keys)]
    cond.append(F.col("_part") == F.col("_gpart"))
    joined = ranged.join(spans, cond, "inner")
    keep = [c for c in ranged.columns if c not in ("_part", "_seq")]
    return joined.select(
        *keep,
        (F.col("_seq") - F.col("_first") + F.col("_offset")).cast("int").alias(name),
    )
