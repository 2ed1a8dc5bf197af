"""Joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from tabwarden.functions.sql import quote
from tabwarden.operators.columns import get_fields, require_choice
from tabwarden.operators.ordered import max_before, with_window_aggregates
from tabwarden.runtime import (
    get_max_broadcast_rows,
    target_rows_per_task,
    get_shard_rows,
    create_small_dataframe,
)

SAMPLES_PER_FAIR_SHARE = 256
MAX_PUSHED_VALUES = 200


def find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> dict[int, int]:
    """Return the number of salt buckets for each hot key, indexed by key hash.

    A key is hot if it exceeds the target rows per task, so hot keys never outnumber tasks.
    """
    row_count = df.count()
    if row_count <= get_shard_rows(df.sparkSession):
        return {}
    rows_per_task = target_rows_per_task(df.sparkSession, row_count)
    fraction = min(1.0, SAMPLES_PER_FAIR_SHARE / rows_per_task)
    hot_keys_df = (
        df.sample(fraction=fraction, seed=0)
        .groupBy(expr(_key_hash_expr(df, join_keys)))
        .agg(expr("count(*) AS sampled"))
        .filter(col("sampled") > max(1.0, rows_per_task * fraction))
    )
    return {
        key_hash: math.ceil(4 * n_sampled / fraction / rows_per_task)
        for key_hash, n_sampled in hot_keys_df.collect()
    }


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` with a lookup table that has one row per join key.

    Spark decides whether to broadcast ``lookup_df``. In case it does not, hot keys are salted by
    source partition ID, and only their lookup rows are replicated. Adaptive query execution alone
    would not split the skewed partitions if ``lookup_df`` is an aggregate.
    """
    require_choice("join type", how, ("left", "inner", "left_semi", "left_anti"))
    hot_keys = find_hot_keys(df, join_keys)
    if not hot_keys:
        return df.join(lookup_df, list(join_keys), how)
    salt_counts_df = broadcast(
        create_small_dataframe(
            df.sparkSession, hot_keys.items(), "_hot bigint, _salts int"
        )
    )

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = side_df.join(
            salt_counts_df, expr(f"{_key_hash_expr(df, join_keys)} = _hot"), "left"
        )
        return joined_df.withColumn("_salt", expr(salt_expr)).drop("_hot", "_salts")

    salted_df = add_salt(df, "spark_partition_id() % coalesce(_salts, 1)")
    replicated_lookup_df = add_salt(
        lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return salted_df.join(replicated_lookup_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def small_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Broadcast join a narrow lookup table, falling back to ``lookup_join`` if it has too many rows.

    Spark only learns the size of a filtered or aggregated side after it starts shuffling both
    sides. Pass the row count as ``lookup_rows``, if known, to skip the count.
    """
    lookup_rows = lookup_df.count() if lookup_rows is None else lookup_rows
    if lookup_rows <= get_max_broadcast_rows(df.sparkSession):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return lookup_join(df, lookup_df, join_keys, how)


def build_pushdown_filter(values_df: DataFrame, column: str) -> Column:
    """Build an IN filter for predicate pushdown from the values of ``column`` in ``values_df``.

    The filter matches every row if there are too many distinct values or any of them is null.
    """
    values = [
        value
        for (value,) in values_df.select(column).distinct().take(MAX_PUSHED_VALUES + 1)
    ]
    if len(values) > MAX_PUSHED_VALUES or None in values:
        return lit(True)
    return col(column).isin(values)


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    row_id: str,
    as_of: str,
    event_order: Sequence[str],
    large: bool = True,
) -> DataFrame:
    """Add ``event``: the latest event for each row's key at or before the time expression ``as_of``.

    ``event_order`` lists the event time column followed by tie-breakers. Within a key, these must
    uniquely identify each event, and ``row_id`` must uniquely identify each row. Rows and events
    are unioned into one timeline to avoid a many-to-many join. With ``large=False``, both inputs
    are read only once and may contain duplicates; duplicate rows get the same event.
    """
    event_columns = [
        *event_order,
        *(name for name in events_df.columns if name not in (key, *event_order)),
    ]
    event_time = event_order[0]
    keyed_events_df = events_df.dropna(subset=[key, event_time]).selectExpr(
        f"{quote(key)} AS _key",
        f"{quote(event_time)} AS _at",
        f"struct({', '.join(map(quote, event_columns))}) AS _event",
    )
    keyed_rows_df = df.selectExpr(
        f"{quote(key)} AS _key",
        f"{as_of} AS _at",
        f"{quote(row_id)} AS _id",
        "struct(*) AS _row",
    )
    timeline_df = keyed_events_df.unionByName(keyed_rows_df, allowMissingColumns=True)
    order = ["_at", "_event IS NULL", "_event", "_id"]
    aggregates = {"event": max_before("_event")}
    matched_df = with_window_aggregates(
        timeline_df, ["_key"], order, aggregates, large, always_cut=True
    )
    return matched_df.filter("_event IS NULL").select("_row.*", "event")


def _key_hash_expr(df: DataFrame, join_keys: Sequence[str]) -> str:
    """Return SQL that hashes the join keys, cast to their types in ``df`` so both sides match."""
    cast_exprs = (
        f"try_cast({quote(field.name)} AS {field.dataType.simpleString()})"
        for field in get_fields(df, join_keys)
    )
    return f"xxhash64({', '.join(cast_exprs)})"
