"""Run-time constants of the KPI build, kept in one frozen object.

Every value here defines a KPI (a band label, a channel list, the wildcard
text), so changing one changes the dashboards.  Paths and dates are never
stored here; they are arguments of the jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

# Radar-shared (DFS) 5 GHz channels, as the text the optimiser writes:
# 52 to 64 and 100 to 144, in steps of 4.
DFS_CHANNELS = (
    "52", "56", "60", "64",
    "100", "104", "108", "112", "116", "120", "124", "128", "132", "136", "140", "144",
)

# Band labels of the per-band KPI columns, as (column suffix, freqBand text).
# The 2.4 GHz dormant column tests the label "24G" while the channel-change and
# backhaul columns test "2.4G"; both spellings occur in optimiser output.
DORMANT_BANDS = (("5g", "5G"), ("5gl", "5GL"), ("5gu", "5GU"), ("6g", "6G"), ("24g", "24G"))
CHANGE_BANDS = (("5g", "5G"), ("5gl", "5GL"), ("5gu", "5GU"), ("6g", "6G"), ("24g", "2.4G"))
BACKHAUL_BANDS = (("5g", "5G"), ("5gu", "5GU"), ("5gl", "5GL"), ("6g", "6G"), ("24g", "2.4G"))


@dataclass(frozen=True)
class KpiConfig:
    """Constants shared by the KPI operators.

    vendor: lower-case substring of the models of the operator's own pods.
        Such a node never acts as gateway and is never a gateway model.
    wildcard: the selection value meaning "any value".
    home_vap: VAP type of a home-facing (fronthaul) virtual access point.
    nol_uncleared_state: radar state of a DFS channel that is not cleared yet.
    slots_per_hour: quarter-hour slots an arrival hour needs to be complete.
    lookback_days: outcome lookback of the reconciliation.
    retention_days: days of staging slots kept by retention.
    """

    vendor: str = "acme"
    wildcard: str = "All"
    home_vap: str = "home"
    nol_uncleared_state: str = "not_started"
    outcome_source: str = "MESH"
    outcome_success: str = "succeeded"
    slots_per_hour: int = 4
    lookback_days: int = 1
    retention_days: int = 7
    dfs_channels: tuple = DFS_CHANNELS
    dormant_bands: tuple = DORMANT_BANDS
    change_bands: tuple = CHANGE_BANDS
    backhaul_bands: tuple = BACKHAUL_BANDS


DEFAULT_CONFIG = KpiConfig()
