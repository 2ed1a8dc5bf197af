import json
from collections import Counter
from dataclasses import replace

import pytest

from tabwarden.attrition import SUITE
from tabwarden.models.suite import merge_settings
from tabwarden.plans import history
from tests.support import SMALL_SUITE, column


def test_merge_settings_applies_overrides_per_key():
    merged = merge_settings(
        {"a": 1, "m": {"x": 1, "y": 1}}, {"m": {"y": None}}, {"a": [2]}
    )
    assert merged == {"a": [2], "m": {"x": 1, "y": None}}


def test_filters_select_trials():
    model_type_counts = Counter(
        trial.model_type for trial in SUITE.trials("comparison")
    )
    assert model_type_counts == {"RF": 6, "LR": 5, "GB": 5}
    (trial,) = SUITE.trials("comparison", "GB", "subsampled")
    assert (trial.settings["n_estimators"], trial.settings["max_depth"]) == (150, 3)
    for filters in [
        ("nightly",),
        ("release", "RF"),
        ("comparison", "LR", "deep_trees"),
    ]:
        with pytest.raises(ValueError):
            SUITE.trials(*filters)


def test_trial_resolves_config_not_in_any_scenario():
    assert SMALL_SUITE.trial("LR", "l1_sparse").settings["l1_ratio"] == 1
