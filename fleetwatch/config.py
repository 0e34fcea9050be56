"""Defaults shared by every job: the key, the features and the label rule."""

from __future__ import annotations

from dataclasses import dataclass

# The aircraft-day key that every grouping and join uses.
KEY: tuple[str, str] = ("aircraftid", "timeid")

# Model inputs, in the order the feature vector packs them.
FEATURES: tuple[str, str, str, str] = ("flighthours", "flightcycles", "delays", "avg_sensor_val")

# Label values of the training set.
POSITIVE_LABEL = "Maintenance"
NEGATIVE_LABEL = "NonMaintenance"

# Verdicts given to scored aircraft-days.
VERDICT_MAINTENANCE = "maintenance_expected"
VERDICT_NONE = "no_maintenance_expected"

# Coverage statuses of a scoring request, in the order they are tested.
STATUS_NO_SENSOR = "no_sensor_data"
STATUS_NO_UTILIZATION = "no_utilization_data"
STATUS_INVALID = "invalid_features"
STATUS_OK = "ok"


@dataclass(frozen=True)
class LabelRule:
    """Which interruptions make an aircraft-day positive.

    An event qualifies when its start time is known, its ATA subsystem is
    exactly ``subsystem`` and its kind is exactly one of ``kinds`` (case and
    blanks matter). Day ``d`` is positive when the aircraft has a qualifying
    event dated in ``[d, d + horizon_days]``: both ends included, so the
    default seven-day horizon spans eight calendar days.
    """

    subsystem: str = "3453"
    kinds: tuple[str, ...] = ("Safety", "Delay", "AircraftOnGround")
    horizon_days: int = 7


@dataclass(frozen=True)
class SplitRule:
    """Reproducible train/validation split by a hash of the key.

    A row goes to training when the first four hex digits of
    ``md5(aircraftid || '|' || timeid || '|' || seed)`` sort below
    ``bound``; ``b333`` is 70% of ``0x10000``. The side depends on the key
    only, never on partitioning or the run.
    """

    seed: int = 42
    bound: str = "b333"


@dataclass(frozen=True)
class TreeParams:
    """Decision-tree settings: MLlib's defaults, with a fixed seed."""

    max_depth: int = 5
    max_bins: int = 32
    min_instances_per_node: int = 1
    min_info_gain: float = 0.0
    impurity: str = "gini"
    seed: int = 42
