"""Running totals and ranks within groups of any size.

A regular window processes each group in a single task. This module samples the sort keys to split
large groups into ranges ("shards"), runs the window per shard, and applies an offset aggregated
from the group's other shards. Shard boundaries are literals in the query plan, so shard assignment
is deterministic across task retries. Results do not depend on the choice of boundaries.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    rand,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tabwarden.runtime import (
    checkpointed,
    target_rows_per_task,
    get_shard_rows,
    create_small_dataframe,
)

SAMPLES_PER_SHARD = 16
# Maximum number of shard boundaries. Beyond this, the shard size increases instead.
MAX_CUTS = 100_000
# JSON encoding of the sort key whose fields are all null.
_LOWEST_KEY = "{}"

# Spark applies per-group rank limits up to this threshold map-side, before the shuffle.
_PRUNED_RANK_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of ``expression`` over the preceding rows in a group, or the whole group."""

    function: str
    expression: str
    whole_group: bool = False

    @property
    def aggregate(self) -> Column:
        return F.expr(f"{self.function}({self.expression})")


def sum_before(expression: str) -> WindowAggregate:
    """Define a sum over the preceding rows in the group; 0 for the first row."""
    return WindowAggregate("sum", expression)


def max_before(expression: str) -> WindowAggregate:
    """Define a maximum over the preceding rows in the group; null for the first row."""
    return WindowAggregate("max", expression)


def group_sum(expression: str) -> WindowAggregate:
    """Define a sum over all rows in the group."""
    return WindowAggregate("sum", expression, whole_group=True)


def is_large(*dfs: DataFrame) -> bool:
    """Return whether the combined row count allows for a group too large for one task."""
    union_df = reduce(lambda acc, df: acc.union(df), (df.select() for df in dfs))
    return union_df.count() > get_shard_rows(union_df.sparkSession)


def find_large_groups(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sample ``df`` to find the groups that ``with_window_aggregates`` might shard.

    All other groups are small enough for a regular window.
    """
    min_shard_size = _target_shard_size(df.sparkSession, 1)
    sample_df = df.select(*by).sample(
        fraction=min(1.0, SAMPLES_PER_SHARD / min_shard_size), seed=0
    )
    counts_df = sample_df.groupBy(*by).agg(F.expr("count(*) AS _sampled"))
    return counts_df.filter(f"_sampled >= {SAMPLES_PER_SHARD}").drop("_sampled")


def with_window_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, WindowAggregate],
    large: bool = True,
    always_cut: bool = False,
) -> DataFrame:
    """Add ``aggregates`` over a window partitioned by ``by`` and sorted ascending by ``order``.

    The ``order`` expressions must uniquely identify each row in a group. Pass ``large=False`` to
    use a regular window when all groups are known to be small, by construction or from
    ``is_large`` on the source table. Inputs of up to ``get_shard_rows`` rows also use a regular
    window, unless ``always_cut`` is set.
    """
    if not large:
        return df.withColumns(_build_window_columns(by, order, aggregates))

    # Checkpoint to avoid computing the input three times: for the sample, offsets and windows.
    df = checkpointed(df)
    sharded_df = _with_shard(df, by, order, always_cut)
    if sharded_df is None:
        return df.withColumns(_build_window_columns(by, order, aggregates))
    shard_keys = [*by, "_shard"]
    offsets_df = _compute_shard_offsets(sharded_df, by, aggregates)
    join_condition = [col(key).eqNullSafe(col(f"_of_{key}")) for key in shard_keys]
    return (
        sharded_df.withColumns(_build_window_columns(shard_keys, order, aggregates))
        .join(broadcast(offsets_df), join_condition, "left")
        .withColumns(
            {name: _apply_shard_offset(name, agg) for name, agg in aggregates.items()}
        )
        .drop("_shard", *offsets_df.columns)
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[str], large: bool = True
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, and ``group_size``."""
    aggregates = {"place": sum_before("1"), "group_size": group_sum("1")}
    return with_window_aggregates(df, by, order, aggregates, large).withColumn(
        "place", col("place") + 1
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number as ``place``."""
    if n < 1:
        raise ValueError(f"The number of top rows must be at least 1, not {n}")
    if n <= int(df.sparkSession.conf.get(_PRUNED_RANK_SETTING)):
        window = Window.partitionBy(*by).orderBy(*map(F.expr, order))
        return df.withColumn("place", row_number().over(window)).filter(f"place <= {n}")
    top_n_df = with_row_number(df, by, order).filter(f"place <= {n}")
    return top_n_df.withColumn("place", col("place").cast("int")).drop("group_size")


def repartition_by_shard(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, DataFrame] | None:
    """Repartition by group and ``_shard``, about one shard per task. Ties in ``order`` are allowed.

    Returns the repartitioned rows and, separately and unshuffled, the rows of hot sort keys that
    would fill a shard on their own. Each hot key lies on a shard boundary. Returns None if
    aggregating by sort key would more than halve the row count, since it is then cheaper to
    pre-aggregate and use ``with_window_aggregates``.
    """
    spark = df.sparkSession
    keyed_df = _with_sort_key(df, by, order)
    # Sample rows at random and distinct keys by hash, at the same rate and in a single scan.
    sample_interval = max(1, int(_target_shard_size(spark, 1) / SAMPLES_PER_SHARD))
    flagged_df = keyed_df.select(
        *by,
        "_sort_key",
        (rand(seed=1) < 1 / sample_interval).alias("_row_drawn"),
        (xxhash64(*map(F.expr, [*by, *order])) % sample_interval == 0).alias(
            "_key_drawn"
        ),
    )
    sample_df = checkpointed(flagged_df.filter("_row_drawn OR _key_drawn"))
    n_rows, n_keys = sample_df.selectExpr(
        "count_if(_row_drawn)",
        "approx_count_distinct(_sort_key) FILTER (WHERE _key_drawn)",
    ).first()
    if not 0 < n_rows <= 2 * n_keys:
        return None

    sampled_rows_per_shard = (
        _target_shard_size(spark, n_rows * sample_interval) / sample_interval
    )
    boundaries = [
        _LOWEST_KEY,
        *_sample_shard_boundaries(
            sample_df.filter("_row_drawn"), by, sampled_rows_per_shard
        ),
    ]
    repeated_boundaries = [
        [boundary] for boundary, count in Counter(boundaries).items() if count > 1
    ]
    sort_key = from_json("cut", keyed_df.schema["_sort_key"].dataType).alias(
        "_sort_key"
    )
    hot_keys_df = broadcast(
        create_small_dataframe(spark, repeated_boundaries, "cut string").select(
            sort_key
        )
    )
    hot_rows_df = keyed_df.join(hot_keys_df, "_sort_key", "left_semi").drop("_sort_key")
    sharded_df = _assign_shards(
        keyed_df.join(hot_keys_df, "_sort_key", "left_anti"), boundaries
    )
    return (
        sharded_df.repartition(
            math.ceil(n_rows / sampled_rows_per_shard), *by, "_shard"
        ),
        hot_rows_df,
    )


def _build_window_columns(
    by: Sequence[str], order: Sequence[str], aggregates: Mapping[str, WindowAggregate]
) -> dict[str, Column]:
    window = Window.partitionBy(*by).orderBy(*map(F.expr, order))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {}
    for name, agg in aggregates.items():
        value = agg.aggregate.over(full_window if agg.whole_group else preceding_window)
        columns[name] = coalesce(value, lit(0)) if agg.function == "sum" else value
    return columns


def _compute_shard_offsets(
    sharded_df: DataFrame, by: Sequence[str], aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    """Compute per-shard aggregate offsets for groups that span multiple shards.

    Each boundary splits at most one group, so the result has at most ``2 * MAX_CUTS`` rows.
    """
    partial_aggs = (
        agg.aggregate.alias(f"_own_{name}") for name, agg in aggregates.items()
    )
    offset_aggs = {
        f"_carry_{name}": replace(agg, expression=f"_own_{name}")
        for name, agg in aggregates.items()
    }
    return (
        sharded_df.groupBy(*by, "_shard")
        .agg(*partial_aggs)
        .withColumns(
            _build_window_columns(
                by, ["_shard"], {**offset_aggs, "_pieces": group_sum("1")}
            )
        )
        .filter("_pieces > 1")
        .select(
            *(col(key).alias(f"_of_{key}") for key in (*by, "_shard")), *offset_aggs
        )
    )


def _apply_shard_offset(name: str, aggregate: WindowAggregate) -> Column:
    offset = col(f"_carry_{name}")
    partial = col(name)
    if aggregate.whole_group:
        return coalesce(offset, partial)
    return (
        coalesce(offset + partial, partial)
        if aggregate.function == "sum"
        else greatest(offset, partial)
    )


def _target_shard_size(spark: SparkSession, count: int) -> float:
    return max(
        min(get_shard_rows(spark), target_rows_per_task(spark, count) / 4),
        2 * count / MAX_CUTS,
    )


def _with_shard(
    df: DataFrame, by: Sequence[str], order: Sequence[str], always_cut: bool
) -> DataFrame | None:
    """Add ``_shard``, the number of boundaries at or below each row's sort key.

    Returns None if no group needs sharding.
    """
    count = df.count()
    if count <= (0 if always_cut else get_shard_rows(df.sparkSession)):
        return None
    keyed_df = _with_sort_key(df, by, order)
    boundaries = _sample_shard_boundaries(
        keyed_df, by, _target_shard_size(df.sparkSession, count)
    )
    return _assign_shards(keyed_df, boundaries) if boundaries else None


def _with_sort_key(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    sort_key = struct(
        *(F.expr(expr).alias(f"part_{i}") for i, expr in enumerate([*by, *order]))
    )
    return df.withColumn("_sort_key", sort_key)


def _sample_shard_boundaries(
    keyed_df: DataFrame, by: Sequence[str], shard_size: float
) -> list[str]:
    """Return ascending JSON-encoded sort keys, about ``shard_size`` rows apart within each group."""
    boundaries_df = (
        keyed_df.sample(fraction=min(1.0, SAMPLES_PER_SHARD / shard_size), seed=0)
        .withColumn(
            "_no", row_number().over(Window.partitionBy(*by).orderBy("_sort_key"))
        )
        .filter(f"_no % {SAMPLES_PER_SHARD} = 0")
        .orderBy("_sort_key")
        .select(to_json("_sort_key"))
    )
    return [boundary for (boundary,) in boundaries_df.take(MAX_CUTS)]


def _assign_shards(keyed_df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    # Binary search with one projection per level. JSON-encoded boundaries support any key type.
    boundaries_schema = ArrayType(keyed_df.schema["_sort_key"].dataType)
    sharded_df = keyed_df.withColumn("_shard", lit(0))
    for step in (2**power for power in reversed(range(len(boundaries).bit_length()))):
        pivots = from_json(
            lit(f"[{','.join(boundaries[step - 1 :: 2 * step])}]"), boundaries_schema
        )
        shard_bit = when(get(pivots, col("_shard")) <= col("_sort_key"), 1).otherwise(0)
        sharded_df = sharded_df.withColumn("_shard", 2 * col("_shard") + shard_bit)
    return sharded_df.drop("_sort_key")
