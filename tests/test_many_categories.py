"""Test a feature with too many categories to inline in a query plan, using default settings."""

import pytest

from tabwarden.attrition import STAFF
from tabwarden.models.training import all_for_training
from tabwarden.plans import features
from tabwarden.sources.tables import read_dataset
from tests.support import append_parquet_file

N_ROLES = 10_050


def role(index):
    return f"role {index:05d}"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write tables with one employee per role, except the last, which has all the positive rows."""
    input_dir = tmp_path_factory.mktemp("roles")
    staff = [
        {
            "employee_number": i,
            "job_role": role(min(i, N_ROLES - 1)),
            "attrition": "Yes" if i >= N_ROLES - 1 else "No",
        }
        for i in range(N_ROLES + 450)
    ]
    live_roles = [role(0), role(7000), role(N_ROLES - 1), None, "unheard of"]
    append_parquet_file(input_dir, "staff", staff)
    requests = [
        {"request_id": i, "job_role": job_role} for i, job_role in enumerate(live_roles)
    ]
    append_parquet_file(input_dir, "live_rows", requests)
    return str(input_dir)


def test_training_table_encodes_every_role(spark, data_dir):
    examples = features.prepare_training_table(spark, data_dir)
    indicators = f"slice(features, 17, {N_ROLES})"
    is_correctly_encoded = (
        f"size(features) = 16 + {N_ROLES - 1} "
        f"AND array_position({indicators}, 1D) = least(employee_number, {N_ROLES - 1})"
    )
    assert examples.filter(is_correctly_encoded).count() == N_ROLES + 450


def test_live_rows_are_encoded_from_saved_category_table(spark, data_dir):
    encoded = sorted(features.prepare_live_rows(spark, data_dir).collect())
    active_indices = [
        [i for i, value in enumerate(row.features[16:], start=1) if value]
        for row in encoded
    ]
    assert active_indices == [[], [7000], [N_ROLES - 1], [N_ROLES - 1], []]
    assert [row.n_unseen for row in encoded] == [0, 0, 0, 0, 1]


def test_feature_vectors_stay_sparse(spark, data_dir):
    data = all_for_training(read_dataset(spark, data_dir, STAFF), STAFF)
    vector = data.train.filter("employee_number = 9").first().features
    assert (vector.size, list(vector.indices[16:])) == (16 + N_ROLES - 1, [16 + 8])
