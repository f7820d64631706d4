"""Reports on rollouts and on what a proposal does to a home network.

Which radios spoil rollouts, whether a rollout calms a network, whether a proposal
makes access points share fewer channels, and which access points others depend on.
Repeated deliveries and repeated reports change nothing, except in critical_relays,
which looks at every response by itself.  Each report has a DuckDB statement of the
same result over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meshkpi.config import DEFAULT_CONFIG, KpiConfig
from meshkpi.functions.slots import arrival_hour
from meshkpi.operators import graph as G
from meshkpi.plans.insights import STAGING, utc_instant
from meshkpi.sources.storage import read_table


def radio_rollout_failures(spark: SparkSession, tables_dir: str, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per radio: changes in rollouts, how many it failed to apply, and failures that were its alone.

    A radio's latest report in a rollout counts; of several at that time, one that
    applied the change is enough.
    """
    rollouts = (
        read_table(spark, tables_dir, "change_outcomes").where((F.col("source_type") == cfg.outcome_source) & F.col("change_id").isNotNull())
        .groupBy("change_id").agg((~F.max(F.coalesce(F.col("topology_change_status") == cfg.outcome_success, F.lit(False)))).alias("rollout_failed"))
    )
    applied = F.coalesce(F.lower("radio_status") == "applied", F.lit(False))
    changes = (
        read_table(spark, tables_dir, "radio_changes").select("change_id", F.lower("node_id").alias("nodemac"), F.col("freq_band").alias("band"), F.struct("reported_at", applied.alias("applied")).alias("report"))
        .dropna(subset=["change_id", "nodemac", "band"])
        .groupBy("change_id", "nodemac", "band").agg((~F.max("report")["applied"]).alias("failed"))
        .join(rollouts, "change_id")
        .withColumn("failures", F.count_if("failed").over(Window.partitionBy("change_id")))
    )
    return changes.groupBy("nodemac", "band").agg(
        F.count("*").alias("changes"),
        F.count_if("failed").alias("failed_changes"),
        F.count_if("rollout_failed").alias("failed_rollouts"),
        F.count_if(F.col("failed") & F.col("rollout_failed") & (F.col("failures") == 1)).alias("sole_failures"),
    )


RADIO_ROLLOUT_FAILURES = """
WITH rollouts AS (
    SELECT change_id, NOT bool_or(coalesce(topology_change_status = 'succeeded', false)) AS bad
    FROM change_outcomes WHERE source_type = 'MESH' GROUP BY change_id
), reports AS (
    SELECT change_id, lower(node_id) AS node, freq_band AS band, coalesce(lower(radio_status) = 'applied', false) AS applied,
           rank() OVER (PARTITION BY change_id, lower(node_id), freq_band ORDER BY reported_at DESC NULLS LAST) AS age
    FROM radio_changes WHERE node_id IS NOT NULL AND freq_band IS NOT NULL
), changes AS (
    SELECT change_id, node, band, bad, NOT bool_or(applied) AS failed
    FROM reports JOIN rollouts USING (change_id) WHERE age = 1 GROUP BY ALL
)
SELECT node AS nodemac, band, count(*) AS changes, count(*) FILTER (failed) AS failed_changes, count(*) FILTER (bad) AS failed_rollouts,
       count(*) FILTER (failed AND bad AND NOT EXISTS (
           FROM changes o WHERE o.change_id = c.change_id AND o.failed AND (o.node, o.band) <> (c.node, c.band))) AS sole_failures
FROM changes c GROUP BY node, band
"""


def rollout_effect(spark: SparkSession, tables_dir: str, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """How often home networks are optimised in the 24 hours before and after a rollout.

    Rollouts whose 48 hours the responses do not cover are left out, and the run that was
    rolled out is not counted.  Runs and rollouts are ordered together per network and
    day, each run also under the days next to it, so a busy network is spread over tasks.
    """
    responses = read_table(spark, tables_dir, STAGING).where("locationId IS NOT NULL AND id IS NOT NULL")
    runs = responses.groupBy("locationId", "id").agg(F.min(utc_instant(F.col("createdAt"))).alias("ts")).checkpoint()
    first, last = (F.lit(text).cast("timestamp_ntz") for text in runs.agg(F.min("ts").cast("string"), F.max("ts").cast("string")).first())
    day, one_day = F.to_date("at"), F.expr("INTERVAL 24 HOURS")
    homes = runs.groupBy(F.col("id").alias("optimizationid")).agg(F.min(F.struct("locationId", "ts")).alias("run"))
    status = F.when(F.col("topology_change_status") == cfg.outcome_success, "succeeded").otherwise("failed")
    rollouts = (
        read_table(spark, tables_dir, "change_outcomes").where((F.col("source_type") == cfg.outcome_source) & F.col("completed_at").isNotNull())
        .dropDuplicates(["change_id"]).withColumn("at", F.col("completed_at").cast("timestamp_ntz"))
        .where((F.col("at") - one_day >= first) & (F.col("at") + one_day <= last))
        .join(homes, "optimizationid")
        .select("run.locationId", "at", day.alias("day"), F.struct(status.alias("cc_status"), F.col("run.ts").alias("own")).alias("rollout"))
    )
    near = runs.where("ts IS NOT NULL").withColumnRenamed("ts", "at").select(
        "locationId", "at", F.explode(F.array(F.date_sub(day, 1), day, F.date_add(day, 1))).alias("day"), F.lit(None).cast(rollouts.schema["rollout"].dataType).alias("rollout")
    )
    # Counts from the start of the day's order: each is kept up while the rows pass, where a
    # frame of 24 hours would be counted anew for every row.
    until = "count_if(rollout IS NULL) OVER (PARTITION BY locationId, day ORDER BY at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '{}' DAY TO SECOND {})"
    day_before, rollout_at, day_after = (F.expr(until.format(*x)) for x in (("1 00:00:00.000001", "PRECEDING"), ("0 00:00:00.000001", "PRECEDING"), ("0 23:59:59.999999", "FOLLOWING")))
    before, after = rollout_at - day_before, day_after - rollout_at
    own = F.col("rollout.own")
    own_before = F.coalesce((own >= F.col("at") - one_day) & (own < F.col("at")), F.lit(False)).cast("long")
    own_after = F.coalesce((own >= F.col("at")) & (own < F.col("at") + one_day), F.lit(False)).cast("long")
    effect = rollouts.union(near).withColumns({"before": before, "after": after}).where("rollout IS NOT NULL").select(
        "day", "rollout.cc_status", (F.col("before") - own_before).alias("before"), (F.col("after") - own_after).alias("after")
    )
    return effect.groupBy("day", "cc_status").agg(
        F.count("*").alias("rollouts"), F.sum("before").alias("runs_before"), F.sum("after").alias("runs_after"),
        F.count_if(F.col("after") < F.col("before")).alias("calmer"), F.count_if(F.col("after") > F.col("before")).alias("busier"),
    )


ROLLOUT_EFFECT = r"""
WITH runs AS (
    SELECT locationId AS home, id, min(CASE WHEN regexp_matches(createdAt, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|\+00:00)$')
           THEN try_cast(regexp_replace(createdAt, '(Z|\+00:00)$', '') AS TIMESTAMP) END) AS ts
    FROM solver_responses WHERE locationId IS NOT NULL AND id IS NOT NULL GROUP BY ALL
), rollouts AS (
    SELECT DISTINCT change_id, completed_at AS done, optimizationid AS id,
           CASE WHEN topology_change_status = 'succeeded' THEN 'succeeded' ELSE 'failed' END AS cc_status,
           (SELECT min(home) FROM runs WHERE runs.id = optimizationid) AS home
    FROM change_outcomes WHERE source_type = 'MESH'
      AND completed_at - INTERVAL 24 HOUR >= (SELECT min(ts) FROM runs) AND completed_at + INTERVAL 24 HOUR <= (SELECT max(ts) FROM runs)
), effect AS (
    SELECT o.change_id, done, cc_status, count(*) FILTER (ts < done) AS b, count(*) FILTER (ts >= done) AS a
    FROM rollouts o LEFT JOIN runs r ON r.home = o.home AND r.id <> o.id AND ts >= done - INTERVAL 24 HOUR AND ts < done + INTERVAL 24 HOUR
    WHERE o.home IS NOT NULL GROUP BY ALL
)
SELECT CAST(done AS DATE) AS day, cc_status, count(*) AS rollouts, CAST(sum(b) AS BIGINT) AS runs_before, CAST(sum(a) AS BIGINT) AS runs_after,
       count(*) FILTER (a < b) AS calmer, count(*) FILTER (a > b) AS busier
FROM effect GROUP BY ALL
"""


def channel_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of access points that share a channel without a link, now and as proposed.

    Pairs are not listed: n access points on a channel make n(n-1)/2 of them, and the
    linked ones are taken off.
    """

    def side(topology: str, proposed: int):
        radios = lambda n: F.transform(n["wifiConfig"], lambda r: F.struct(r["freqBand"].alias("band"), r["channel"].alias("channel"), r["parentId"].alias("parent")))
        nodes = F.transform(topology, lambda n: F.struct(F.lit(proposed).alias("proposed"), n["id"].alias("node"), radios(n).alias("radios")))
        return F.coalesce(nodes, F.array())

    # A run is shuffled once, before its nodes and radios become rows.
    runs = read_table(spark, tables_dir, STAGING).where("id IS NOT NULL").select(F.col("id").alias("optimizationid"), F.concat(side("topology", 0), side("optimizedTopology", 1)).alias("nodes"))
    nodes = runs.repartition("optimizationid").select("optimizationid", F.inline("nodes"))
    radios = (
        nodes.where("node IS NOT NULL").select("optimizationid", "node", "proposed", F.explode_outer("radios").alias("r"))
        .groupBy("optimizationid", "node").agg(F.collect_set(F.struct("proposed", "r.*")).alias("radios"), F.min("proposed").alias("a"), F.max("proposed").alias("b"))
        .where("a < b").select("optimizationid", "node", F.inline("radios")).where("band IS NOT NULL AND channel IS NOT NULL")
    )
    link = F.when(F.col("parent") != F.col("node"), F.array_sort(F.array("node", "parent")))
    channels = radios.groupBy("optimizationid", "band", "channel", "proposed").agg(F.collect_set("node").alias("nodes"), F.collect_set(link).alias("links"))
    count = F.size("nodes").cast("long")
    linked = F.size(F.filter("links", lambda pair: F.forall(pair, lambda node: F.array_contains("nodes", node))))
    clashes = channels.withColumn("clashes", F.floor(count * (count - 1) / 2) - linked)
    per_side = [F.sum(F.when(F.col("proposed") == k, F.col("clashes")).otherwise(0)).alias(name) for k, name in enumerate(("current_clashes", "proposed_clashes"))]
    return clashes.groupBy("optimizationid", "band").agg(*per_side).where("current_clashes + proposed_clashes > 0")


CHANNEL_CLASHES = """
WITH nodes AS (
    SELECT id AS run, 0 AS side, n.id AS node, [{'b': r.freqBand, 'c': r.channel, 'p': r.parentId} FOR r IN n.wifiConfig] AS radios
    FROM (SELECT id, unnest(topology) AS n FROM solver_responses WHERE id IS NOT NULL)
    UNION ALL
    SELECT id, 1, n.id, [{'b': r.freqBand, 'c': r.channel, 'p': r.parentId} FOR r IN n.wifiConfig]
    FROM (SELECT id, unnest(optimizedTopology) AS n FROM solver_responses WHERE id IS NOT NULL)
), radios AS (
    SELECT DISTINCT run, side, node, r.b AS band, r.c AS channel, r.p AS parent FROM (SELECT run, side, node, unnest(radios) AS r FROM nodes)
    WHERE r.b IS NOT NULL AND r.c IS NOT NULL AND (run, node) IN (SELECT (run, node) FROM nodes WHERE node IS NOT NULL GROUP BY run, node HAVING count(DISTINCT side) = 2)
), pairs AS (
    SELECT run, side, band, channel, x.node AS a, y.node AS b, bool_or(coalesce(x.parent = y.node, false) OR coalesce(y.parent = x.node, false)) AS linked
    FROM radios x JOIN radios y USING (run, side, band, channel) WHERE x.node < y.node GROUP BY ALL
)
SELECT run AS optimizationid, band, count(*) FILTER (side = 0) AS current_clashes, count(*) FILTER (side = 1) AS proposed_clashes
FROM pairs WHERE NOT linked GROUP BY run, band
"""


def critical_relays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed access points whose failure would cut others off from every gateway."""
    responses = read_table(spark, tables_dir, STAGING).where(F.array_size("optimizedTopology") > 1)
    relays = G.with_dependants(responses.select(F.col("id").alias("optimizationid"), arrival_hour().alias("arrival_hour"), "optimizedTopology"))
    return relays.select("optimizationid", "arrival_hour", F.explode_outer("dependants").alias("d")).where("d.dependants > 0").select(
        "optimizationid", "arrival_hour", F.col("d.id").alias("nodemac"), "d.is_gateway", "d.dependants"
    )


CRITICAL_RELAYS = """
WITH RECURSIVE proposals AS (
    SELECT row_number() OVER () AS k, id, year || '-' || month || '-' || day || ' ' || hour AS arrival_hour, optimizedTopology AS t FROM solver_responses
), items AS (SELECT k, unnest(t) AS n FROM proposals),
nodes AS (SELECT k, n.id AS node, bool_or(coalesce(n.isGateway, false)) AS gateway FROM items WHERE n.id IS NOT NULL GROUP BY ALL),
edges AS (
    SELECT DISTINCT e.k, e.node, e.parent FROM (SELECT k, n.id AS node, unnest(n.wifiConfig).parentId AS parent FROM items) e
    JOIN nodes p ON p.k = e.k AND p.node = e.parent WHERE e.node IS NOT NULL AND e.parent <> ''
), removals AS (SELECT k, node AS gone FROM nodes UNION ALL SELECT DISTINCT k, NULL FROM nodes),
connected AS (
    SELECT k, gone, node FROM removals JOIN nodes USING (k) WHERE gateway AND node IS DISTINCT FROM gone
    UNION
    SELECT c.k, c.gone, e.node FROM connected c JOIN edges e ON e.k = c.k AND e.parent = c.node WHERE e.node IS DISTINCT FROM c.gone
)
SELECT p.id AS optimizationid, p.arrival_hour, x.node AS nodemac, x.gateway AS is_gateway, count(*) AS dependants
FROM nodes x JOIN proposals p USING (k) JOIN connected y ON y.k = x.k AND y.gone IS NULL AND y.node <> x.node
WHERE NOT EXISTS (FROM connected c WHERE c.k = x.k AND c.gone = x.node AND c.node = y.node)
GROUP BY x.k, p.id, p.arrival_hour, x.node, x.gateway
"""
