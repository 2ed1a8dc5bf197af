"""Quality checks for the default settings on a 10,000-row dataset."""

from pathlib import Path

import pytest

from tabwarden.attrition import SIMULATED_SHIFTS
from tabwarden.plans import monitoring


@pytest.fixture(scope="module")
def data_dir(small_dir):
    return str(Path(small_dir).with_name("sf0.01"))


def test_simulated_drift_is_detected(spark, data_dir):
    drift_results = monitoring.monitor_holdout_drift(spark, data_dir).collect()
    drifted_features = {row.feature for row in drift_results if row.drifted}
    assert drifted_features >= set(SIMULATED_SHIFTS) and len(drifted_features) <= 13
