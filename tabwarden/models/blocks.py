"""Training examples as cached blocks of arrays, for iterative fitting on large datasets.

Blocks are built from ``Preprocessor``'s compact features, which have one value per raw column. Each
pass reduces a task's blocks to sums whose size depends on the model, not on the row count.
"""

from __future__ import annotations

import gc
import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 65_536
# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_ROWS = 4096
MIN_TASK_ROWS = 110_000
MAX_TASK_ROWS = 1_500_000

_MANY_OBJECTS = 20_000
_LARGE_ARRAY_BYTES = 30_000_000


class BlockModel:
    """Base class for models that score compact features. Instance attributes are saved as arrays.

    ``widths`` holds the number of one-hot indicators for each categorical column.
    """

    widths: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of the feature matrix."""
        raise NotImplementedError

    def column(self, func: Callable[[np.ndarray], np.ndarray]) -> Column:
        """Return a column expression that expands ``features`` and applies ``func`` to them."""
        widths = self.widths

        def apply(numbers: pa.Array, codes: pa.Array) -> pa.Array:
            numbers, codes, results = (
                lists_to_matrix(numbers),
                lists_to_matrix(codes),
                np.empty(len(numbers)),
            )
            for rows in iter_row_slices(len(results)):
                results[rows] = func(
                    expand_features(numbers[rows], codes[rows], widths)
                )
            return pa.array(results)

        # Mark the UDF nondeterministic so Spark does not rerun it for every filter on the result.
        apply_udf = arrow_udf(apply, "double").asNondeterministic()
        return apply_udf("features.numbers", "features.codes")


def build_block_rdd(
    examples: DataFrame, n_rows: int, pack: Callable[..., tuple], light: bool = False
) -> RDD:
    """Build an RDD of ``pack(numbers, codes, labels, block_id)`` for each block of examples.

    Blocks and their IDs depend only on the input partitions, so sampling seeded by ``block_id`` is
    independent of how blocks are assigned to tasks. Set ``light`` for passes that do little work
    per row and need more rows per task to justify the overhead.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, batch in enumerate(_rebatch(batches)):
            numbers = lists_to_matrix(batch["numbers"])
            codes = lists_to_matrix(batch["codes"])
            if not np.isfinite(numbers).all():
                raise ValueError("Features must not be infinite")
            block_id = (batch["partition"][0].as_py(), block_index)
            block = pack(numbers, codes, batch["label"].to_numpy(), block_id)
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / MAX_TASK_ROWS / n_cores)
    n_tasks = min(
        math.ceil(n_rows / MIN_TASK_ROWS / (3 if light else 1)), n_waves * n_cores
    )
    columns = (
        "features.*",
        "tinyint(label) AS label",
        "spark_partition_id() AS partition",
    )
    blocks_df = (
        examples.selectExpr(*columns)
        .mapInArrow(pack_partition, "block binary")
        .coalesce(n_tasks)
    )
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


def settle_worker() -> None:
    """Reduce GC and page-fault overhead, which can dominate short passes on a reused Python worker.

    After every task, the garbage collector scans all objects that are not frozen, including those
    of imported modules. The allocator also returns large arrays' pages to the OS and faults them
    back in, until allocating and freeing a larger array raises its threshold.
    """
    if len(gc.get_objects()) > _MANY_OBJECTS:
        gc.collect()
        gc.freeze()
    np.empty(_LARGE_ARRAY_BYTES, np.uint8)


def sum_task_arrays(rdd: RDD) -> np.ndarray:
    """Sum one array per task, pre-aggregating on executors when there are many partitions."""
    return rdd.reduce(add) if rdd.getNumPartitions() <= 256 else rdd.treeReduce(add)


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    values = lists.flatten().to_numpy()
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def expand_features(
    numbers: np.ndarray, codes: np.ndarray, widths: Sequence[int]
) -> np.ndarray:
    """Return the numeric features followed by one-hot indicators, dropping each first category."""
    features = np.zeros(
        (len(numbers), numbers.shape[1] + int(sum(widths))), numbers.dtype
    )
    offsets = numbers.shape[1] + np.cumsum([0, *widths])[:-1] - 1
    # Codes without an indicator write to column 0, which is overwritten below.
    positions = (codes + offsets) * (codes > 0)
    features.ravel()[
        positions + np.arange(len(numbers))[:, None] * features.shape[1]
    ] = 1
    if numbers.shape[1]:
        features[:, : numbers.shape[1]] = numbers
    else:
        features[:, 0] = codes[:, np.flatnonzero(widths)[0]] == 1
    return features


def iter_row_slices(n_rows: int, size: int = SLICE_ROWS) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, n_rows, size))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def log_loss(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the log loss of each row, using the natural logarithm."""
    errors = log_odds * (1 - 2 * labels)
    return np.maximum(errors, 0) + np.log1p(np.exp(-np.abs(errors)))


def _rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``BLOCK_ROWS``, regardless of the session's Arrow batch size."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= BLOCK_ROWS:
            combined = pa.concat_batches(buffer)
            buffer = [combined[BLOCK_ROWS:]]
            yield combined[:BLOCK_ROWS]
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer)
