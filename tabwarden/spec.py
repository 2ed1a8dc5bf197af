"""Specification of a labelled dataset: its column roles and train/test split."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, fields, replace
from typing import Any


@dataclass(frozen=True)
class DatasetSpec:
    """Specification of a binary classification dataset.

    ``table`` is a table name or a file name within the data folder. Columns are numeric or
    categorical by declaration, not by type: an integer-encoded column may be categorical. Rows with
    the same ``key`` are duplicates; the key is optional. With ``strict_target``, training rejects
    target values other than the positive and the usual negative value; otherwise it treats them as
    negative and reports this. The last three fields define the validation rules for incoming
    data.
    """

    table: str
    target: str
    numeric_columns: tuple[str, ...]
    categorical_columns: tuple[str, ...]
    positive_value: str | int = "Yes"
    key: tuple[str, ...] = ()
    features_to_drop: tuple[str, ...] = ()
    test_size: float = 0.2
    random_state: int = 75
    strict_target: bool = False
    expected_columns: tuple[str, ...] = ()
    target_values: tuple[str, ...] = ()
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict, hash=False)

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> DatasetSpec:
        """Build a spec from a run's settings, ignoring unrelated keys."""
        kwargs = {f.name: settings[f.name] for f in fields(cls) if f.name in settings}
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in kwargs.items()}
        )

    def settings(self) -> dict[str, Any]:
        return asdict(self)

    @property
    def numeric(self) -> list[str]:
        """The numeric feature columns, excluding dropped features."""
        return [
            name for name in self.numeric_columns if name not in self.features_to_drop
        ]

    @property
    def categorical(self) -> list[str]:
        """The categorical feature columns, excluding dropped features."""
        return [
            name
            for name in self.categorical_columns
            if name not in self.features_to_drop
        ]

    @property
    def features(self) -> list[str]:
        return self.numeric + self.categorical

    def without(self, feature_names: Iterable[str]) -> DatasetSpec:
        """Return a copy of this spec that also drops the given features."""
        dropped = dict.fromkeys([*self.features_to_drop, *feature_names])
        return replace(self, features_to_drop=tuple(dropped))
