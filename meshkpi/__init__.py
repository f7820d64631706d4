"""meshkpi: Spark-native KPIs for mesh Wi-Fi channel optimisation.

An upstream optimiser answers, per home network, with the network's current
topology and a proposed one.  This package ingests those JSON responses into a
slot-partitioned staging table, compares current and proposed topology radio
by radio, keeps one KPI row per optimisation run and arrival hour, reconciles
those rows with topology-change outcomes and maintains the dashboard selection
and filter tables.  Everything is expressed with the DataFrame API so that
Catalyst plans the work and executors do it.
"""

from meshkpi.config import KpiConfig, DEFAULT_CONFIG

__all__ = ["KpiConfig", "DEFAULT_CONFIG"]
