import os
from pathlib import Path

import pytest

from tabwarden.attrition import SUITE
from tabwarden.plans.serving import fit_release_model
from tabwarden.runtime import create_small_dataframe
from tabwarden.sources.tables import SCHEMAS
from tests import made_up
from tests.support import (
    LARGE_SCALE_CONF,
    append_parquet_file,
    create_local_session,
    settings,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def table(spark):
    """Return a DataFrame factory taking a schema and rows. Single-column rows may be bare values."""

    def create_df(schema, rows):
        return create_small_dataframe(
            spark, [row if type(row) is tuple else [row] for row in rows], schema
        )

    return create_df


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def learnable_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("learnable")
    for name, rows in made_up.make_learnable_tables().items():
        append_parquet_file(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def model_path(spark, learnable_dir, tmp_path_factory):
    """Fit the release model on the data in ``learnable_dir``, save it, and return its path."""
    path = str(tmp_path_factory.mktemp("released") / "model")
    fit_release_model(spark, learnable_dir, SUITE).save(spark, path)
    return path


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return a directory of the synthetic ``made_up`` tables, each split into three Parquet files."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in made_up.make_tables().items():
        for part in range(3):
            append_parquet_file(data_dir, name, rows[part::3])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        append_parquet_file(data_dir, name, [])
    return str(data_dir)
