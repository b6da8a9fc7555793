"""Tunable parameters of detection and attribution."""

from __future__ import annotations

from dataclasses import dataclass, field

# KPI columns of the fact table, in their canonical order.
KPI_TYPES = ("revenue", "profit", "margin")

# Driver types in their canonical order; "pricing" stands for a repriced product.
DRIVER_TYPES = ("store", "product", "region", "pricing")

# Sensitivity names and the z-score each one must exceed.
SENSITIVITY_THRESHOLDS = {"low": 3.0, "medium": 2.5, "high": 2.0}

# Severity floors on abs(z), inclusive; anything below the last is "low".
SEVERITY_FLOORS = (("critical", 4.0), ("high", 3.0), ("medium", 2.0))

# Triage states an anomaly may be in.
STATUSES = ("new", "investigating", "resolved", "false_positive")


@dataclass(frozen=True)
class DetectionConfig:
    """Parameters of a monitoring run.

    window / min_periods: the rolling baseline counts points (days that have
    facts), the scored point included.  lookback_days: calendar days before an
    anomaly that form the attribution baseline.  period_days: how far back a
    monitoring run reads facts.
    """

    sensitivity: str = "medium"
    window: int = 28
    min_periods: int = 7
    lookback_days: int = 28
    min_contribution: float = 2.0
    top_n: int = 5
    period_days: int = 90
    kpis: tuple = field(default=KPI_TYPES)

    @property
    def threshold(self) -> float:
        # An unknown sensitivity name falls back to the medium threshold.
        return SENSITIVITY_THRESHOLDS.get(self.sensitivity, SENSITIVITY_THRESHOLDS["medium"])
