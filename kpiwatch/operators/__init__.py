"""DataFrame -> DataFrame operators of the KPI monitor."""
