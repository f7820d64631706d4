"""DataFrame -> DataFrame operators of the KPI build."""
