"""kpiwatch: retail KPI monitoring on Spark.

Rolls a sales fact feed up into daily revenue, profit and margin series,
flags unusual days against a rolling baseline, explains each flagged day by
the stores, products and regions behind it, keeps the findings in an anomaly
log with a triage workflow, and serves reporting views, price-change analysis
and data-quality checks -- all as DataFrame transformations.
"""

from kpiwatch.config import DetectionConfig

__all__ = ["DetectionConfig"]
