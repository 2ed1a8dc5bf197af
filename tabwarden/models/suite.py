"""Experiment suites: named training configurations, grouped into scenarios."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from tabwarden.operators.columns import require_choice
from tabwarden.spec import DatasetSpec

Settings = Mapping[str, Any]


def merge_settings(*layers: Settings) -> dict[str, Any]:
    """Deep-merge settings, with later layers overriding earlier ones."""
    merged = {}
    for key in dict.fromkeys(key for layer in layers for key in layer):
        values = [layer[key] for layer in layers if key in layer]
        is_nested = all(isinstance(value, Mapping) for value in values)
        merged[key] = merge_settings(*values) if is_nested else values[-1]
    return merged


@dataclass(frozen=True)
class Trial:
    """The experiment name, configuration name and resolved settings for one training run."""

    experiment: str
    configuration: str
    settings: Settings

    @property
    def model_type(self) -> str:
        return self.settings["model_type"]

    @property
    def run_name(self) -> str:
        return self.settings.get("title", f"{self.model_type} {self.configuration}")

    @property
    def dataset(self) -> DatasetSpec:
        """The dataset spec with all features. Trials with equal specs can share training data."""
        return DatasetSpec.from_settings(self.settings)

    @property
    def spec(self) -> DatasetSpec:
        """The dataset spec without the features this trial drops."""
        return self.dataset.without(self.extra_drops)

    @property
    def extra_drops(self) -> tuple[str, ...]:
        """Features this trial drops in addition to those the dataset always excludes."""
        return tuple(self.settings.get("additional_features_to_drop", ()))

    @property
    def thresholds(self) -> Mapping[str, float | None]:
        return self.settings.get("metrics", {})

    @property
    def settings_digest(self) -> str:
        """A hash of the experiment, configuration and settings, identifying equivalent trials."""
        serialized = json.dumps(
            [self.experiment, self.configuration, self.settings], sort_keys=True
        )
        return hashlib.sha256(serialized.encode()).hexdigest()

    def renamed(self, experiment: str, configuration: str) -> Trial:
        return replace(self, experiment=experiment, configuration=configuration)

    def with_settings(self, **overrides: Any) -> Trial:
        """Return a copy with ``overrides`` merged into its settings."""
        return replace(self, settings=merge_settings(self.settings, overrides))

    def reporting(self, *metrics: str) -> Trial:
        """Return a copy that also reports ``metrics``, preserving existing thresholds."""
        return self.with_settings(
            metrics={name: self.thresholds.get(name) for name in metrics}
        )


@dataclass(frozen=True)
class Suite:
    """Suite configuration as plain mappings, which can be loaded from JSON or YAML.

    ``dataset`` holds the fields of a ``DatasetSpec``. ``models`` maps each model type to its
    ``defaults`` and named ``configurations``. Each scenario has a ``title``, ``defaults`` and
    ``models``, which lists the configurations to run per model type. An empty list selects all.
    """

    dataset: Settings
    models: Mapping[str, Settings]
    scenarios: Mapping[str, Settings]

    @classmethod
    def from_settings(cls, settings: Settings) -> Suite:
        return cls(**settings)

    def on_table(self, table: str | None) -> Suite:
        """Return the suite with ``table`` as its source, if given. The columns must match."""
        return (
            replace(self, dataset={**self.dataset, "table": table}) if table else self
        )

    def title(self, scenario: str) -> str:
        """Return the experiment name that a scenario's runs are logged under."""
        require_choice("scenario", scenario, self.scenarios)
        return self.scenarios[scenario].get("title", scenario)

    def trials(
        self,
        scenario: str | None = None,
        model_type: str | None = None,
        configuration: str | None = None,
    ) -> list[Trial]:
        """Return the trials that match all given filters, in definition order."""
        if scenario is not None:
            require_choice("scenario", scenario, self.scenarios)
        matching_trials = [
            self._trial(scenario_name, type_name, config_name)
            for scenario_name, scenario_settings in self.scenarios.items()
            for type_name, config_names in scenario_settings["models"].items()
            for config_name in config_names or self._configurations(type_name)
            if scenario in (None, scenario_name)
            and model_type in (None, type_name)
            and configuration in (None, config_name)
        ]
        if not matching_trials:
            raise ValueError(
                f"The suite has no trial with {scenario=}, {model_type=} and {configuration=}"
            )
        return matching_trials

    def trial(self, model_type: str, configuration: str) -> Trial:
        """Build a trial for any configuration, using the first scenario's defaults."""
        return self._trial(next(iter(self.scenarios)), model_type, configuration)

    def _configurations(self, model_type: str) -> Mapping[str, Settings]:
        require_choice("model type", model_type, self.models)
        return self.models[model_type]["configurations"]

    def _trial(self, scenario: str, model_type: str, configuration: str) -> Trial:
        require_choice("configuration", configuration, self._configurations(model_type))
        settings = merge_settings(
            self.dataset,
            self.scenarios[scenario].get("defaults", {}),
            {"model_type": model_type},
            self.models[model_type].get("defaults", {}),
            self._configurations(model_type)[configuration],
        )
        return Trial(self.title(scenario), configuration, settings)
