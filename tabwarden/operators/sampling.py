"""Exact-size random splits and samples that are independent of input order and partitioning.

``randomSplit`` and ``sampleBy`` use Bernoulli sampling, so their sizes vary and their results
depend on partitioning. Here each row gets a uniform random draw by hashing the seed, its key and
its copy index. Each stratum gets a quota by the largest remainder method and fills it with its
smallest draws. The per-stratum limits are computed from the keys alone: with ``selection`` when
there are few enough strata to collect to the driver, and with a distributed ranking otherwise.
Both methods produce the same limits.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tabwarden.functions.hashing import seeded_uniform
from tabwarden.functions.sql import array_of, as_category, literal, quote
from tabwarden.operators.columns import get_fields, select_columns
from tabwarden.operators.joins import small_lookup_join
from tabwarden.operators.ordered import (
    group_sum,
    sum_before,
    with_row_number,
    with_window_aggregates,
)
from tabwarden.operators.selection import histogram, values_at_ranks
from tabwarden.runtime import cached, checkpointed, get_shuffle_partitions

COPY_NO, CONTENT = "_copy_no", "_content"
IS_TRAIN = "side = 'train'"
IS_TEST = "side = 'test'"

MAX_LISTED_STRATA = 256
# Up to this many copies of a row are processed in the same task.
COPIES_PER_BLOCK = 1024

_FIRST_PASS_PIECES = 64
_ATTEMPTS = 20

SampleSizeFn = Callable[[int], int]
StratumHistograms = Mapping[str | None, Sequence[Mapping]]


@dataclass(frozen=True)
class SampleSelection:
    """A sample of ``n_chosen`` out of ``n_rows``: the rows whose draw is at or below a limit.

    ``limits`` holds the limit per stratum, as a mapping or as a DataFrame with the columns
    ``_stratum`` and ``_limit``.
    """

    key: Sequence[str]
    stratum: str | None
    n_rows: int
    n_chosen: int
    most_copies: int
    draw: str
    limits: Mapping[str | None, float] | DataFrame

    @classmethod
    def make(
        cls,
        df: DataFrame,
        key: Sequence[str],
        stratum: str | None,
        size: SampleSizeFn,
        seed: int,
    ) -> SampleSelection:
        """Select ``size(n)`` of n rows, retrying with new draws if there is a tie at a limit."""
        projected_df = select_columns(
            df, dict.fromkeys([*key, stratum] if stratum else key)
        )
        with cached(_collapse_copies(projected_df)) as keys_df:
            n_rows, max_copies = keys_df.selectExpr(
                "nvl(sum(_copies), 0)", "nvl(max(_copies), 0)"
            ).first()
            n_chosen = min(size(n_rows), n_rows)
            blocks_df = (
                _split_into_blocks(keys_df, key, None)
                if max_copies > COPIES_PER_BLOCK
                else keys_df
            )
            indexed_df = _explode_copies(blocks_df)
            label = _stratum_expr(projected_df, stratum)
            for attempt in range(_ATTEMPTS):
                draw_expr = seeded_uniform(f"{seed}/{attempt}", [*key, COPY_NO])
                draws_df = indexed_df.selectExpr(
                    f"{label} AS stratum", f"{draw_expr} AS value"
                )
                if (
                    limits := _compute_stratum_limits(draws_df, n_rows, n_chosen)
                ) is not None:
                    return cls(
                        key, stratum, n_rows, n_chosen, max_copies, draw_expr, limits
                    )
        raise ValueError(f"The columns {', '.join(key)} do not tell the rows apart")

    def mark(self, df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Add the copy index and a ``_chosen`` flag, partitioning as ``with_copy_index`` does."""
        indexed_df = with_copy_index(
            df, self.key, self.most_copies, num_partitions, self.stratum
        )
        label = _stratum_expr(df, self.stratum)
        columns = list(map(quote, indexed_df.columns))
        if isinstance(self.limits, DataFrame):
            labelled_df = indexed_df.selectExpr("*", f"array({label}) AS _stratum")
            indexed_df = small_lookup_join(labelled_df, self.limits, ["_stratum"])
            limit_expr = "_limit"
        else:
            limits_array = array_of(map(literal, self.limits.values()), "double")
            limit_expr = (
                f"get({limits_array}, {_stratum_index_expr(label, list(self.limits))})"
            )
        return indexed_df.selectExpr(
            *columns, f"{self.draw} <= {limit_expr} AS _chosen"
        )

    def with_side(self, df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Apply ``mark`` and replace its flag with ``side``: 'test' if selected, else 'train'."""
        flagged_df = self.mark(df, num_partitions)
        return flagged_df.selectExpr("*", "if(_chosen, 'test', 'train') AS side").drop(
            "_chosen"
        )


def select_test_rows(
    df: DataFrame,
    key: Sequence[str],
    stratum: str | None,
    test_fraction: float,
    seed: int,
) -> SampleSelection:
    """Return the test set selection used by ``split``."""
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test fraction must lie between 0 and 1, not {test_fraction}"
        )
    exact_fraction = Fraction(str(test_fraction))
    return SampleSelection.make(
        df, key, stratum, lambda n: math.ceil(n * exact_fraction), seed
    )


def split(
    df: DataFrame,
    key: Sequence[str],
    stratum: str | None,
    test_fraction: float,
    seed: int,
) -> DataFrame:
    """Add ``side``: 'test' for ``test_fraction`` of the rows, rounded up, and 'train' for the rest.

    Each stratum, including null, is sampled proportionally to within one row. Rows with the same
    ``key`` should be exact duplicates; if the table has no key, pass all of its columns.
    """
    return (
        select_test_rows(df, key, stratum, test_fraction, seed)
        .with_side(df)
        .drop(COPY_NO)
    )


def sample_exact(
    df: DataFrame, key: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample ``fraction`` of the rows without replacement, rounded down but at least one row."""
    flagged_df = SampleSelection.make(
        df, key, None, make_sample_size_fn(fraction), seed
    ).mark(df)
    return select_columns(flagged_df.filter("_chosen"), df.columns)


def make_sample_size_fn(fraction: float) -> SampleSizeFn:
    """Return a function that maps a row count to a sample size, rounded down but at least one."""
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1, not {fraction}")
    return lambda n: max(1, math.floor(n * Fraction(str(fraction))))


def build_sample_conditions(
    df: DataFrame, unique_key: Sequence[str], fractions: Mapping[str, float]
) -> dict[str, str]:
    """Build a SQL predicate per seed in ``fractions`` that samples exactly that fraction of rows.

    ``unique_key`` must uniquely identify each row. All samples share the same few scans of those
    columns.
    """
    size_fns = {
        seed: make_sample_size_fn(fraction) for seed, fraction in fractions.items()
    }
    for attempt in range(_ATTEMPTS):
        draw_exprs = {
            seed: seeded_uniform(f"{seed}/{attempt}", unique_key) for seed in size_fns
        }
        structs = (
            f"struct({literal(seed)}, {expr})" for seed, expr in draw_exprs.items()
        )
        draws_array = array_of(structs, "struct<stratum: string, value: double>")
        draws_df = df.selectExpr(f"inline({draws_array})")
        histograms = _collect_stratum_histograms(draws_df, len(draw_exprs))
        quotas = [
            size_fns[seed](size)
            for seed, size in zip(histograms, _stratum_sizes(histograms))
        ]
        if (
            limits := _find_limits_by_selection(draws_df, histograms, quotas)
        ) is not None:
            return {
                seed: f"({draw_exprs[seed]} <= {literal(limits.get(seed))})"
                for seed in draw_exprs
            }
    raise ValueError(f"The columns {', '.join(unique_key)} do not tell the rows apart")


def apportion(sizes: Sequence[int], total: int) -> list[int]:
    """Allocate ``total`` in proportion to ``sizes`` using the largest remainder method."""
    population = sum(sizes)
    quotas = [size * total // population for size in sizes]
    by_remainder = sorted(
        range(len(sizes)), key=lambda i: -(sizes[i] * total % population)
    )
    for i in by_remainder[: total - sum(quotas)]:
        quotas[i] += 1
    return quotas


def count_rows_and_max_copies(df: DataFrame, key: Sequence[str]) -> tuple[int, int]:
    """Return the total row count and the maximum number of rows per key."""
    keys_df = _collapse_copies(select_columns(df, key))
    return tuple(
        keys_df.selectExpr("nvl(sum(_copies), 0)", "nvl(max(_copies), 0)").first()
    )


def with_content_hash(df: DataFrame) -> DataFrame:
    """Add the hash that orders rows within a key, so columns can be dropped before sorting."""
    return df.withColumn(CONTENT, xxhash64(*map(quote, df.columns)))


def with_copy_index(
    df: DataFrame,
    key: Sequence[str],
    max_copies: int,
    num_partitions: int | None = None,
    stratum: str | None = None,
) -> DataFrame:
    """Add a zero-based index over each row's copies, and partition and sort the rows by key.

    This takes one shuffle. If a skewed key has more than ``COPIES_PER_BLOCK`` copies, duplicates
    are first collapsed and then exploded again across multiple tasks.
    """
    group_columns = list(map(quote, dict.fromkeys([*key, stratum] if stratum else key)))
    content_hash = (
        col(CONTENT) if CONTENT in df.columns else xxhash64(*map(quote, df.columns))
    )
    if max_copies <= COPIES_PER_BLOCK:
        partitioned_df = df.repartition(
            num_partitions or get_shuffle_partitions(df.sparkSession), *map(quote, key)
        )
        row_number = F.row_number().over(
            Window.partitionBy(*group_columns).orderBy(content_hash)
        )
        return partitioned_df.withColumn(COPY_NO, row_number.cast("bigint") - 1)
    blocks_df = _split_into_blocks(_collapse_copies(df), key, num_partitions)
    return _explode_copies(
        blocks_df.sortWithinPartitions(*group_columns, content_hash, "_start")
    )


def restore_partitioning(
    indexed_df: DataFrame,
    key: Sequence[str],
    max_copies: int,
    num_partitions: int,
    stratum: str,
) -> DataFrame:
    """Restore the partitioning and sort order of ``with_copy_index`` after a join."""
    partition_exprs = [col(quote(name)) for name in key]
    if max_copies > COPIES_PER_BLOCK:
        partition_exprs.append(F.expr(f"{COPY_NO} - {COPY_NO} % {COPIES_PER_BLOCK}"))
    sort_keys = map(quote, [*key, stratum, COPY_NO])
    return indexed_df.repartition(
        num_partitions, *partition_exprs
    ).sortWithinPartitions(*sort_keys)


def _stratum_expr(df: DataFrame, stratum: str | None) -> str:
    return as_category(*get_fields(df, [stratum])) if stratum else "string(NULL)"


def _collapse_copies(df: DataFrame) -> DataFrame:
    """Collapse duplicates into one row covering the copy index range ``[_start, _copies)``."""
    counts_df = df.groupBy(*map(quote, df.columns)).agg(F.expr("count(*) AS _copies"))
    return counts_df.selectExpr("*", "0L AS _start")


def _split_into_blocks(
    collapsed_df: DataFrame, key: Sequence[str], num_partitions: int | None
) -> DataFrame:
    num_partitions = num_partitions or get_shuffle_partitions(collapsed_df.sparkSession)
    block_starts = F.expr(f"explode(sequence(0L, _copies - 1, {COPIES_PER_BLOCK}L))")
    return (
        collapsed_df.withColumn("_start", block_starts)
        .withColumn("_copies", F.expr(f"least(_start + {COPIES_PER_BLOCK}, _copies)"))
        .repartition(num_partitions, *map(quote, key), "_start")
    )


def _explode_copies(collapsed_df: DataFrame) -> DataFrame:
    copy_index_expr = f"explode(sequence(_start, _copies - 1)) AS {COPY_NO}"
    return collapsed_df.selectExpr("*", copy_index_expr).drop("_start", "_copies")


def _compute_stratum_limits(
    draws_df: DataFrame, n_rows: int, n_chosen: int
) -> Mapping[str | None, float] | DataFrame | None:
    """Return the largest selected draw per stratum, or None if a tie prevents an exact size."""
    histograms = _collect_stratum_histograms(draws_df, MAX_LISTED_STRATA)
    if len(histograms) > MAX_LISTED_STRATA:
        return _find_limits_by_ranking(draws_df, n_rows, n_chosen)
    return _find_limits_by_selection(
        draws_df, histograms, apportion(_stratum_sizes(histograms), n_chosen)
    )


def _collect_stratum_histograms(
    draws_df: DataFrame, max_strata: int
) -> StratumHistograms:
    """Collect histograms sorted by stratum. The result may be truncated beyond ``max_strata``."""
    bucket_rows = (
        draws_df.groupBy("stratum", F.expr(f"floor(value * {_FIRST_PASS_PIECES})"))
        .agg(
            *map(
                F.expr, ("min(value) AS low", "max(value) AS high", "count(*) AS count")
            )
        )
        .take(max_strata * _FIRST_PASS_PIECES + 1)
    )
    histograms = defaultdict(list)
    for bucket in bucket_rows:
        histograms[bucket["stratum"]].append(bucket)
    return {
        name: histograms[name]
        for name in sorted(histograms, key=lambda name: (name is None, name))
    }


def _stratum_sizes(histograms: StratumHistograms) -> list[int]:
    return [
        sum(bucket["count"] for bucket in buckets) for buckets in histograms.values()
    ]


def _find_limits_by_selection(
    draws_df: DataFrame, histograms: StratumHistograms, quotas: Sequence[int]
) -> dict[str | None, float] | None:
    cells_df = draws_df.selectExpr(
        f"{_stratum_index_expr('stratum', list(histograms))} AS slot",
        "value",
        "1L AS n",
    )
    values = values_at_ranks(
        lambda slots: cells_df,
        dict(enumerate(map(histogram, histograms.values()))),
        {
            slot: [rank for rank in (quota - 1, quota) if 0 <= rank < size]
            for slot, (quota, size) in enumerate(
                zip(quotas, _stratum_sizes(histograms))
            )
        },
    )
    limits = [values.get((slot, quota - 1), -1.0) for slot, quota in enumerate(quotas)]
    if any(
        limits[slot] == values.get((slot, quota)) for slot, quota in enumerate(quotas)
    ):
        return None
    return dict(zip(histograms, limits))


def _find_limits_by_ranking(
    draws_df: DataFrame, n_rows: int, n_chosen: int
) -> DataFrame | None:
    """Compute quotas as in ``apportion`` and their limits, keeping the strata in a DataFrame."""
    draws_df = draws_df.selectExpr("array(stratum) AS _stratum", "value")
    numerator = f"CAST(count AS decimal(18, 0)) * {n_chosen}L"
    base_quotas_df = (
        draws_df.groupBy("_stratum")
        .count()
        .selectExpr(
            "_stratum",
            f"{numerator} div {n_rows}L AS whole",
            f"{numerator} % {n_rows}L AS rest",
        )
    )
    sort_keys = ["0 - bigint(rest)", "_stratum[0] IS NULL", "_stratum[0]"]
    window_aggs = {"ahead": sum_before("1"), "given": group_sum("whole")}
    ranked_strata_df = with_window_aggregates(
        base_quotas_df, [], sort_keys, window_aggs
    )
    quotas_df = ranked_strata_df.selectExpr(
        "_stratum", f"whole + int(ahead < {n_chosen}L - given) AS quota"
    )
    ranked_draws_df = checkpointed(with_row_number(draws_df, ["_stratum"], ["value"]))
    limits_df = checkpointed(
        small_lookup_join(ranked_draws_df, checkpointed(quotas_df), ["_stratum"])
        .groupBy("_stratum")
        .agg(
            F.expr("max(if(place <= quota, value, -1)) AS _limit"),
            F.expr("min(if(place > quota, value, NULL)) AS _next"),
        )
    )
    return (
        limits_df.drop("_next")
        if limits_df.filter("_limit = _next").isEmpty()
        else None
    )


def _stratum_index_expr(label: str, strata: Sequence[str | None]) -> str:
    """Return SQL for the index of a row's stratum in ``strata``. Null, if present, must be last."""
    position = f"array_position({array_of(map(literal, strata), 'string')}, {label})"
    return f"int(coalesce({position}, {len(strata)}) - 1)"
