"""Test that large tables are encoded with codegen before the shuffle, with identical results."""

from unittest.mock import patch

import pytest
from pyspark.ml.functions import vector_to_array

from tabwarden.models import training
from tabwarden.spec import DatasetSpec
from tests.support import settings

SPEC = DatasetSpec("rows", "y", ("x",), ("c",), positive_value=True, key=("id",))
BLOCK_FIT_CONF = {"spark.tabwarden.vectorFitRows": "0"}
CATEGORY_JOIN_CONF = {
    "spark.tabwarden.listedCategories": "0",
    "spark.tabwarden.broadcastRows": "0",
}


@pytest.fixture
def rows(spark):
    """Return differing rows with duplicate or null keys, and missing values in both features."""
    return spark.range(3000, numPartitions=3).selectExpr(
        "nullif(id % 700, 5) AS id",
        "if(id % 11 = 0, double('NaN'), nullif(id % 97, 3)) AS x",
        "string(nullif(id % 9, 4)) AS c",
        "id % 3 = 0 AS y",
    )


def test_encodes_before_shuffle_without_higher_order_functions(spark, rows):
    with patch.object(
        training, "checkpointed", wraps=training.checkpointed
    ) as checkpoint_spy:
        with settings(spark, BLOCK_FIT_CONF):
            training.split_for_training(rows, SPEC)
    plan = (
        checkpoint_spy.call_args.args[0]
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    post_shuffle, pre_shuffle = plan.split("RepartitionByExpression")
    assert " AS features#" in pre_shuffle and " AS features#" not in post_shuffle
    assert "transform(" not in plan and "zip_with(" not in plan


@pytest.mark.parametrize("more", [{}, CATEGORY_JOIN_CONF])
def test_pre_shuffle_encoding_preserves_split_partition_and_row_order(
    spark, rows, more
):
    def collect_examples():
        data = training.split_for_training(rows, SPEC)
        vectors = data.preparation.with_vectors(data.examples)
        with_partition_id = vectors.selectExpr("*", "spark_partition_id()")
        return with_partition_id.withColumn(
            "features", vector_to_array("features")
        ).collect()

    with settings(spark, BLOCK_FIT_CONF | more):
        actual = collect_examples()
    assert len(actual) == 3000 and actual == collect_examples()
