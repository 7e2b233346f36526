"""Validated settings for all jobs."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields
from datetime import date, datetime, time
from pathlib import Path

# The longest indicator window is 200 bars; serving reads 15 more as a safety margin.
WARM_UP_BARS = 200
SPARE_BARS = 15

_POSITIVE_FIELDS = (
    "history_years",
    "sequence_length",
    "n_trials",
    "epochs",
    "patience",
    "learning_rate",
    "mape_max",
)
_NON_NEGATIVE_FIELDS = ("seed", "evaluation_lag_days")
_FRACTION_FIELDS = ("train_share", "correlation_threshold", "direction_min")


@dataclass(frozen=True)
class Settings:
    """User-configurable job settings. Jobs never read the system clock, so every run is reproducible."""

    # The business date and start time together identify a run. The default date matches the
    # sample tables; the CLI passes the actual date.
    today: date = date(2025, 3, 13)
    start_time: time = time(2, 0)

    # Ingest and features.
    history_years: int = 3
    correlation_threshold: float = 0.9
    sequence_length: int = 30
    train_share: float = 0.8

    # Tuning and training.
    seed: int = 42
    n_trials: int = 30
    epochs: int = 50
    patience: int = 5
    learning_rate: float = 0.01

    # Monitoring and promotion.
    evaluation_lag_days: int = 1
    mape_max: float = 0.10
    direction_min: float = 0.55
    promotion_metric: str = "final_avg_mape_test"
    higher_is_better: bool = False

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            expected_type = type(field.default)
            if type(value) is not expected_type and not (
                expected_type is float and type(value) is int
            ):
                raise ValueError(
                    f"{field.name} must be of type {expected_type.__name__}, not {value!r}"
                )
        values = vars(self)
        errors = [
            f"{name} must be positive"
            for name in _POSITIVE_FIELDS
            if not values[name] > 0
        ]
        errors += [
            f"{name} must not be negative"
            for name in _NON_NEGATIVE_FIELDS
            if values[name] < 0
        ]
        errors += [
            f"{name} must lie in [0, 1]"
            for name in _FRACTION_FIELDS
            if not 0 <= values[name] <= 1
        ]
        if not self.promotion_metric:
            errors.append("promotion_metric must not be empty")
        if errors:
            raise ValueError("; ".join(errors))

    @classmethod
    def from_toml(cls, path: str, **fallbacks: object) -> Settings:
        """Load settings from a flat TOML file, using ``fallbacks`` for missing keys."""
        values = fallbacks | tomllib.loads(Path(path).read_text(encoding="utf-8"))
        unknown_keys = values.keys() - {field.name for field in fields(cls)}
        if unknown_keys:
            raise ValueError(
                f"unknown settings in {path}: {', '.join(sorted(unknown_keys))}"
            )
        return cls(**values)

    @property
    def run_time(self) -> datetime:
        return datetime.combine(self.today, self.start_time)

    @property
    def run_id(self) -> str:
        """The ID under which a run's datasets and models are stored."""
        return self.run_time.strftime("%Y%m%d_%H%M%S")

    @property
    def serving_bars(self) -> int:
        """The number of most recent bars per ticker used to compute a prediction."""
        return self.sequence_length + WARM_UP_BARS + SPARE_BARS


DEFAULTS = Settings()
