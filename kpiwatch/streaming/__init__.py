"""Continuous versions of the fact ingest and the daily totals."""

from kpiwatch.streaming.ingest import stream_daily_kpi_totals, stream_ingest_facts

__all__ = ["stream_ingest_facts", "stream_daily_kpi_totals"]
