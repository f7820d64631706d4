"""Reachability inside one proposed topology.

A proposal is a small graph stored in one row: node a has an edge to node b
when a radio of a names b's id as its parent.  Hop depth and loops are
computed in the row with higher-order functions, so no shuffle or self-join
is needed however many runs there are.  Ids are first turned into item
positions once, so every round works on small integer arrays: hop depth is a
bounded relaxation (at most one round per node), and loops come from a
transitive closure by repeated squaring (about log2(nodes) rounds).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parents(node: Column) -> Column:
    """Distinct non-empty parent ids named by a node's radios."""
    ids = F.transform(node.getField("wifiConfig"), lambda r: r.getField("parentId"))
    return F.coalesce(F.array_distinct(F.filter(ids, lambda p: F.length(p) > 0)), F.array().cast("array<string>"))


def _positions(n: Column) -> Column:
    """1 .. n, or an empty array when n is 0."""
    return F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda j: j <= n)


def parent_positions(proposed: Column) -> Column:
    """For every proposed item, the positions (from 1) of the items its radios name as parent."""
    n = F.coalesce(F.array_size(proposed), F.lit(0))
    ids = F.transform(proposed, lambda x: x.getField("id"))
    return F.transform(
        proposed,
        lambda x: F.filter(_positions(n), lambda j: F.array_contains(_parents(x), F.try_element_at(ids, j))),
    )


def gateway_flags(proposed: Column) -> Column:
    """Per proposed item, whether it is flagged gateway (NULL counts as no)."""
    return F.transform(proposed, lambda x: F.coalesce(x.getField("isGateway"), F.lit(False)))


def hop_depths(proposed: Column, parent_pos: Column | None = None, is_gw: Column | None = None) -> Column:
    """Per proposed node (same order), the fewest edges to a gateway node.

    0 for a node flagged gateway; NULL when no gateway is reachable.  Pass
    ``parent_pos`` and ``is_gw`` as already computed columns (see
    with_hop_depths) so that the relaxation rounds do not recompute them.
    """
    parent_pos = parent_positions(proposed) if parent_pos is None else parent_pos
    is_gw = gateway_flags(proposed) if is_gw is None else is_gw
    n = F.coalesce(F.array_size(parent_pos), F.lit(0))
    init = F.transform(is_gw, lambda g: F.when(g, F.lit(0)))

    def relax(depth, _):
        return F.transform(
            parent_pos,
            lambda ps, i: F.when(F.try_element_at(is_gw, i + 1), F.lit(0)).otherwise(
                F.least(F.try_element_at(depth, i + 1), F.array_min(F.transform(ps, lambda j: F.try_element_at(depth, j) + 1)))
            ),
        )

    return F.aggregate(_positions(n), init, relax)


def with_hop_depths(df, proposed: str = "optimizedTopology", out: str = "depths"):
    """Add the hop depth array of each row's proposal as column ``out``.

    The edge positions and gateway flags are computed in a projection of
    their own first, so each relaxation round only reads them.
    """
    staged = df.withColumns({"_parent_pos": parent_positions(F.col(proposed)), "_is_gw": gateway_flags(F.col(proposed))})
    return staged.withColumn(out, hop_depths(F.col(proposed), F.col("_parent_pos"), F.col("_is_gw"))).drop("_parent_pos", "_is_gw")


def _edges_by_id(proposed: Column) -> tuple[Column, Column]:
    """Distinct node ids, and per id the positions (from 1) of its parents among them.

    Items with the same id are one node with the edges of all.
    """
    ids = F.transform(proposed, lambda x: x.getField("id"))
    present = F.array_distinct(F.filter(ids, lambda i: i.isNotNull()))
    parent_ids = F.transform(
        present,
        lambda v: F.array_distinct(F.flatten(F.transform(F.filter(proposed, lambda x: x.getField("id") == v), lambda x: _parents(x)))),
    )
    edges = F.transform(
        parent_ids,
        lambda ps: F.array_distinct(
            F.filter(F.transform(ps, lambda p: F.array_position(present, p).cast("int")), lambda k: k > 0)
        ),
    )
    return present, edges


def cycle_nodes(proposed: Column) -> Column:
    """Sorted distinct ids of nodes that can follow parent edges back to themselves."""
    present, edges = _edges_by_id(proposed)
    m = F.coalesce(F.array_size(present), F.lit(0))
    rounds = F.ceil(F.log2(F.greatest(m, F.lit(1)) + 1)).cast("int") + 1

    def square(reach, _):
        return F.transform(
            reach,
            lambda r: F.array_distinct(F.concat(r, F.flatten(F.transform(r, lambda k: F.try_element_at(reach, k))))),
        )

    reach = F.aggregate(F.sequence(F.lit(1), rounds), edges, square)
    on_loop = F.filter(_positions(m), lambda j: F.array_contains(F.try_element_at(reach, j), j))
    return F.array_sort(F.transform(on_loop, lambda j: F.try_element_at(present, j)))


def with_dependants(df, proposed: str = "optimizedTopology", out: str = "dependants"):
    """Add per proposed node its id, is_gateway and the number of nodes that depend on it.

    A node depends on those that lie on all of its ways to a gateway.  They are what the
    nodes of all its parents have in common, and itself; starting from "everything",
    repeated intersection settles after at most one round per node.  Position 0 stands for
    "no gateway found": only nodes that reach one lose it.
    """
    present, edges = _edges_by_id(F.col(proposed))
    gateway = lambda v: F.exists(proposed, lambda x: x.getField("id").eqNullSafe(v) & F.coalesce(x.getField("isGateway"), F.lit(False)))
    nodes = df.withColumns({"_ids": present, "_parents": edges}).withColumn("_gateways", F.transform("_ids", gateway))
    everything = F.sequence(F.lit(0), F.size("_ids"))

    def narrow(on_all_ways, _):
        def node(parents, i):
            shared = F.aggregate(parents, F.col("_all"), lambda common, p: F.array_intersect(common, F.try_element_at(on_all_ways, p)))
            return F.when(F.try_element_at("_gateways", i + 1), F.array(i + 1)).otherwise(F.array_union(shared, F.array(i + 1)))

        return F.transform("_parents", node)

    ways = F.aggregate("_ids", F.transform("_ids", lambda _: F.col("_all")), narrow)
    nodes = nodes.withColumn("_all", everything).withColumn("_ways", F.filter(ways, lambda w: ~F.array_contains(w, 0)))
    depend = lambda i: F.size(F.filter("_ways", lambda w: F.array_contains(w, i + 1))).cast("long")
    # A connected node is on its own ways too.
    connected = lambda i: F.exists("_ways", lambda w: F.array_contains(w, i + 1)).cast("long")
    found = F.transform("_ids", lambda v, i: F.struct(v.alias("id"), F.try_element_at("_gateways", i + 1).alias("is_gateway"), (depend(i) - connected(i)).alias("dependants")))
    return nodes.withColumn(out, found).drop("_ids", "_parents", "_gateways", "_all", "_ways")
