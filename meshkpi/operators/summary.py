"""Per-run KPI aggregation: one row per run key and arrival hour.

A response holds all of its radio pairs, so its KPIs are worked out inside its row,
and what is shuffled is one row per response instead of one per radio.  The responses of
a run and arrival hour are brought together once; two aggregations follow there:

1. equal responses -> one row with their number, so that a run delivered a million times
   in one hour takes no more memory than one delivered once;
2. the different responses of a run key and arrival hour -> one row.

Most responses differ, so combining them before the shuffle would save nothing and hold
all responses of a file in memory.

Most runs have one response an hour, but KPIs over all radios of a group need them
together: ``bandcount`` (each pair counts the pairs sharing its node and band, so k
pairs add k*k) and ``islanded_nodes`` (nodes acting as extender with no uplink on any
radio).  A row therefore carries the node, band and role of each of its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshkpi.config import DEFAULT_CONFIG, KpiConfig
from meshkpi.functions.slots import arrival_hour
from meshkpi.operators.topology import radio_pair_array, run_columns
from meshkpi.schema import KPI_COLUMNS, RUN_KEY, SUMMARY_COLUMNS

#: KPIs over all radios of a group.
RADIO_COLUMNS = ["nodemac", "bandcount", "islanded_nodes"]


def _where(pairs: Column, flag: str) -> Column:
    return F.filter(pairs, lambda p: p.getField(flag) == 1)


def _counts(cfg: KpiConfig) -> dict[str, Column]:
    """KPIs of one response that add up over responses."""

    def on_band(bands, label):
        return F.array_size(F.filter(bands, lambda band: band == F.lit(label)))

    vaps = F.array_compact(F.col("_pairs").getField("fhvaps"))
    out = {"dormantall": F.array_size("_idle"), "bhrecomm": F.array_size(F.filter("_uplinks", lambda band: F.length(band) > 0))}
    out |= {f"dormant{s}": on_band("_idle", label) for s, label in cfg.dormant_bands}
    out |= {f"bhrecomm{s}": on_band("_uplinks", label) for s, label in cfg.backhaul_bands}
    return out | {
        "dfsbadrecomm": F.array_size(_where(F.col("_pairs"), "dfs_bad_rec")),
        "bhmismatch": F.array_size(_where(F.col("_pairs"), "bhmismatch")),
        "fhvaps": F.when(F.array_size(vaps) > 0, F.aggregate(vaps, F.lit(0), lambda total, n: total + n)),
    }


def _changes(cfg: KpiConfig) -> dict[str, Column]:
    """Flags of one response that hold for a group if they hold for any response."""
    out = {f"channelchange{s}": F.array_contains("_changed", label) for s, label in cfg.change_bands}
    return {n: c.cast("int") for n, c in {**out, "channelchangeall": F.array_size("_changed") > 0}.items()}


def _sets() -> dict[str, Column]:
    """Distinct values of one response's radios."""
    pairs = F.col("_pairs")
    values = {
        "device_firmwareversion": pairs.getField("firmware"), "gateway_model": pairs.getField("gateway_model"),
        "extender_model": pairs.getField("extender_model"), "bhtype": F.col("_uplinks"),
    }
    return {n: F.array_sort(F.array_distinct(F.array_compact(c))) for n, c in values.items()}


def _radios(pairs: Column) -> Column:
    """Node, band and role of each pair of one response."""
    return F.transform(pairs, lambda p: F.struct(*[p.getField(n).alias(n) for n in ("node", "band", "extends", "uplinked")]))


def _sum_of_squares(cells: Column) -> Column:
    """Sum over the nodes and bands of the squared number of their pairs, from (node, band, pairs)."""

    def add(total, cell):
        same = (total.getField("node") == cell.getField("node")) & (total.getField("band") == cell.getField("band"))
        pairs = total.getField("pairs")
        return F.struct(
            cell.getField("node").alias("node"),
            cell.getField("band").alias("band"),
            F.when(same, pairs + cell.getField("pairs")).otherwise(cell.getField("pairs")).alias("pairs"),
            F.when(same, total.getField("done")).otherwise(total.getField("done") + pairs * pairs).alias("done"),
        )

    none = F.struct(F.lit(None).cast("string").alias("node"), F.lit(None).cast("string").alias("band"), F.lit(0).cast("long").alias("pairs"), F.lit(0).cast("long").alias("done"))
    return F.aggregate(F.array_sort(cells), none, add, lambda total: total.getField("done") + total.getField("pairs") * total.getField("pairs"))


def _over_radios(responses: Column) -> dict[str, Column]:
    """The KPIs that need all radios of a group, from its different responses."""
    radios = F.flatten(responses.getField("radios"))

    def nodes(role):
        return _where(radios, role).getField("node")

    def cells(response):
        copies = response.getField("copies")
        return F.transform(response.getField("radios"), lambda r: F.struct(r.getField("node").alias("node"), r.getField("band").alias("band"), copies.alias("pairs")))

    return {
        "nodemac": F.array_sort(F.array_distinct(radios.getField("node"))),
        "bandcount": _sum_of_squares(F.flatten(F.transform(responses, cells))),
        "islanded_nodes": F.array_size(F.array_except(nodes("extends"), nodes("uplinked"))).cast("bigint"),
    }


def aggregate_responses(staging: DataFrame, keys: dict[str, Column], columns: list[str], cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row of KPI ``columns`` per value of ``keys`` with a radio pair (see module doc).

    The keys include optimizationid and arrival_hour.
    """
    pairs = F.col("_pairs")
    counts, changes, sets = ({n: c for n, c in kpis.items() if n in columns} for kpis in (_counts(cfg), _changes(cfg), _sets()))
    of_radios = [c for c in RADIO_COLUMNS if c in columns]
    # Without a KPI over all radios, that there are any is all to know about them.
    radios = _radios(pairs) if of_radios else F.array_size(pairs) > 0
    own = {f"_{n}": c for n, c in {**counts, **changes, **sets, "radios": radios}.items()}
    rows = staging.select(*[c.alias(n) for n, c in keys.items()], radio_pair_array(cfg).alias("_pairs"))
    bands = {"_idle": "dormant", "_uplinks": "uplinked", "_changed": "changed"}
    rows = rows.withColumns({n: _where(pairs, flag).getField("band") for n, flag in bands.items()})
    # A fixed number of parts: coalesced ones would be small to read, but not to hold.
    parts = int(staging.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = rows.select(*keys, *[c.alias(n) for n, c in own.items()]).repartition(parts, "optimizationid", "arrival_hour")
    responses = together.groupBy(*keys, *own).agg(F.count(F.lit(1)).alias("_copies"))

    paired = F.array_size("_radios") > 0 if of_radios else F.col("_radios")
    kept = F.struct(*[F.col(f"_{n}").alias(n) for n in [*sets, "radios", "copies"]])
    groups = responses.groupBy(*keys).agg(
        *[F.sum(F.col(f"_{n}") * F.col("_copies")).alias(n) for n in counts],
        *[F.max(f"_{n}").alias(n) for n in changes],
        F.collect_list(F.when(paired, kept)).alias("_responses"),
    ).where(F.array_size("_responses") > 0)
    merged = {n: F.array_sort(F.array_distinct(F.flatten(F.col("_responses").getField(n)))) for n in sets}
    if of_radios:
        merged |= {n: c for n, c in _over_radios(F.col("_responses")).items() if n in columns}
    return groups.select(*keys, *[merged[c].alias(c) if c in merged else F.col(c) for c in columns])


def run_summary(staging: DataFrame, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """The run summary: the 13-column run key, the arrival hour and all KPIs.

    A response without any radio pair (no proposal, malformed line) gives no
    row.  Identical responses in one hour fall into one group and count again
    in the sums, except ``islanded_nodes``.  Both outcome flags start at 0.
    """
    keys = dict(zip([*RUN_KEY, "arrival_hour"], run_columns(staging)))
    outcome = ["topology_change_succeeded", "topology_change_failed"]
    kpis = aggregate_responses(staging, keys, [c for c in KPI_COLUMNS if c not in outcome], cfg)
    return kpis.withColumns({c: F.lit(0) for c in outcome}).select(*SUMMARY_COLUMNS)


def run_level(staging: DataFrame, columns: list[str], cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """KPI columns per (optimizationid, arrival_hour) over the run's pairs."""
    return aggregate_responses(staging, {"optimizationid": F.col("id"), "arrival_hour": arrival_hour()}, columns, cfg)


def node_band_cells(pairs: DataFrame) -> DataFrame:
    """Pairs counted per (arrival hour, run, node, band), with the node's uplink flag.

    This is the pre-aggregated form of the per-node window columns: it is
    small, combines map-side, and expands back to one row per pair.
    """
    return pairs.groupBy("optimizationid", "arrival_hour", "nodemac", "band").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.max("withparent_flag").alias("band_withparent"),
    )
