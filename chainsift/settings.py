"""Job settings, their defaults and the TOML settings loader."""

from __future__ import annotations

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, is_dataclass, replace
from datetime import date
from pathlib import Path
from typing import get_type_hints

from chainsift.errors import InvalidSettingsError

# Common score thresholds, keyed by the name shown in reports.
THRESHOLD_PRESETS = {"loose": 0.5, "default": 0.8, "production": 0.85}

_COMPATIBLE_TYPES = {float: int | float, tuple[str, ...]: list | tuple}


@dataclass(frozen=True)
class ScoringSettings:
    """Criteria for flagging transactions and qualifying wallets. Amounts are in ETH."""

    threshold: float = 0.8
    min_volume: float = 10_000
    min_success_rate: float = 0.75
    min_transactions: int = 10
    min_balance: float = 100
    whale_balance: float = 1_000
    window_days: int = 7
    # Inclusive bounds, as dates or UTC timestamps. Defaults to the window ending on the latest date.
    start: date | None = None
    end: date | None = None
    # If true, treat empty calldata ("0x") as a plain transfer rather than a contract interaction.
    strict_calldata: bool = False
    # "centroid" labels each cluster by its distinguishing feature; "index" labels it by cluster index.
    cluster_naming: str = "centroid"


@dataclass(frozen=True)
class ValidationSettings:
    """Data quality thresholds for stored transactions."""

    max_gas_price_gwei: int = 1_000
    min_value: float = 0.001
    max_block_gap_seconds: int = 300


@dataclass(frozen=True)
class AlertingSettings:
    """Monitoring thresholds, the rate limit and the block explorer URL used in emails."""

    large_transaction: float = 100
    unusual_gas_gwei: float = 500
    high_confidence: float = 0.9
    cooldown_seconds: int = 3_600
    latency_goal_ms: int = 5_000
    explorer_url: str = "https://etherscan.io"
    # Enable if only the scoring job publishes to the two feeds. Their alert types are then disjoint, so no alert is buffered.
    feeds_from_scoring: bool = False


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for classifier preprocessing, training and comparison."""

    seed: int = 42
    feature_count: int = 15
    excluded_features: tuple[str, ...] = ()
    folds: int = 5
    forest_trees: int = 200
    forest_depth: int = 10
    forest_leaf_rows: int = 2
    boosting_iterations: int = 150
    boosting_depth: int = 8
    learning_rate: float = 0.1
    logistic_iterations: int = 1_000
    # Maximum wallets per fit, using stratified sampling. Evaluation and prediction are never downsampled.
    max_labelled_rows: int = 2_000_000
    # Like the seed, this affects which rows the trees sample.
    tasks_per_fit: int = 8


@dataclass(frozen=True)
class StreamingSettings:
    """Stream triggers and rate limits. Without a trigger interval, a stream processes its backlog and stops."""

    trigger_seconds: int | None = None
    # For a file topic this counts commit records, each of which is an entire published batch.
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None
    starting_offsets: str = "earliest"
    start_block: int | None = None
    # If true, also print every published message.
    echo: bool = False
    # If false, alerts still waiting for the other feed at the end of a backlog stay buffered for the next run.
    backlog_is_complete: bool = True


@dataclass(frozen=True)
class LocationSettings:
    """Input and table locations used by the CLI."""

    chain: str = "ethereum"
    warehouse: str | None = None
    blocks: str | None = None
    receipts: str | None = None
    landing_format: str = "parquet"
    balances: str | None = None
    prices: str | None = None
    lending_transactions: str | None = None
    lending_markets: str | None = None
    watchlist: str | None = None
    recipients: str | None = None
    transaction_topic: str | None = None
    alert_topic: str | None = None
    wallet_topic: str | None = None

    def require(self, name: str) -> str:
        """Return the named location, or raise `InvalidSettingsError` if it is not set."""
        location = getattr(self, name)
        if not location:
            raise InvalidSettingsError(f"this job needs the setting locations.{name}")
        return location


@dataclass(frozen=True)
class Settings:
    """Top-level settings. Each section maps to a table in the TOML file."""

    scoring: ScoringSettings = ScoringSettings()
    validation: ValidationSettings = ValidationSettings()
    alerting: AlertingSettings = AlertingSettings()
    training: TrainingSettings = TrainingSettings()
    streaming: StreamingSettings = StreamingSettings()
    locations: LocationSettings = LocationSettings()

    @classmethod
    def load(
        cls, path: str | Path | None = None, overrides: Sequence[str] = ()
    ) -> Settings:
        """Load a TOML file, then apply single-line TOML overrides. Unspecified settings keep their defaults."""
        settings = cls()
        for toml_text in [Path(path).read_text() if path else "", *overrides]:
            try:
                settings = settings.updated(tomllib.loads(toml_text))
            except tomllib.TOMLDecodeError as exc:
                raise InvalidSettingsError(
                    f"the settings are not valid TOML: {exc}"
                ) from exc
        return settings

    def updated(self, sections: dict[str, dict]) -> Settings:
        """Return a copy with the given overrides. Unknown names and invalid types raise `InvalidSettingsError`."""
        return _apply_overrides(self, sections, prefix="")


def _apply_overrides[T](section: T, overrides: dict, prefix: str) -> T:
    field_types = get_type_hints(type(section))
    if unknown_keys := sorted(set(overrides) - set(field_types)):
        raise InvalidSettingsError(
            "unknown settings: " + ", ".join(prefix + name for name in unknown_keys)
        )
    changes = {}
    for name, value in overrides.items():
        current = getattr(section, name)
        if is_dataclass(current) and isinstance(value, dict):
            changes[name] = _apply_overrides(current, value, prefix=f"{name}.")
        elif isinstance(
            value, _COMPATIBLE_TYPES.get(field_types[name], field_types[name])
        ):
            changes[name] = tuple(value) if isinstance(value, list) else value
        else:
            raise InvalidSettingsError(f"{prefix}{name} cannot be {value!r}")
    return replace(section, **changes)
