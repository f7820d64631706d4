"""Slots, selections, outcomes and in-row graph operators on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import deque

import pytest
from pyspark.sql import functions as F

from meshkpi.operators import graph as G
from meshkpi.sources.storage import read_table

SLOT = "year string, month string, day string, hour string, minute string"


def _brute_cube(tuples, dims):
    """Every combination a tuple offers, by plain Python."""
    out = set()
    for t in tuples:
        choices = []
        for d in dims:
            v = t[d]
            if isinstance(v, list) or v is None and d in ("gateway_model", "extender_model", "trigger_type", "device_firmware_version", "bhtype"):
                if v is None:
                    choices = None
                    break
                choices.append(list(v) + ["All"])
            else:
                choices.append([None if v is None else str(v), "All"])
        if choices is not None:
            out.update(itertools.product(*choices))
    return out


def _bfs_depths(nodes):
    ids = [n["id"] for n in nodes]
    parents = [{r["parentId"] for r in (n["wifiConfig"] or []) if r and r["parentId"]} for n in nodes]
    depth = [0 if n["isGateway"] else None for n in nodes]
    queue = deque(i for i, d in enumerate(depth) if d == 0)
    while queue:
        j = queue.popleft()
        for i in range(len(nodes)):
            if depth[i] is None and ids[j] is not None and ids[j] in parents[i]:
                depth[i] = depth[j] + 1
                queue.append(i)
    return depth


def _brute_cycles(nodes):
    ids = {n["id"] for n in nodes if n["id"] is not None}
    edges = {}
    for n in nodes:
        if n["id"] is None:
            continue
        edges.setdefault(n["id"], set()).update(
            r["parentId"] for r in (n["wifiConfig"] or []) if r and r["parentId"] and r["parentId"] in ids
        )
    on_loop = set()
    for start in ids:
        seen, stack = set(), list(edges.get(start, ()))
        while stack:
            v = stack.pop()
            if v == start:
                on_loop.add(start)
                break
            if v not in seen:
                seen.add(v)
                stack.extend(edges.get(v, ()))
    return sorted(on_loop)


def test_graph_matches_brute_force(spark, odd_dir):
    df = read_table(spark, odd_dir, "solver_responses").where(F.array_size("optimizedTopology") > 0)
    rows = df.select(
        F.col("optimizedTopology").alias("t"), G.hop_depths(F.col("optimizedTopology")).alias("d"),
        G.cycle_nodes(F.col("optimizedTopology")).alias("c"),
    ).collect()
    assert rows
    for r in rows:
        nodes = [n.asDict(recursive=True) if n is not None else {"id": None, "isGateway": None, "wifiConfig": None} for n in r.t]
        assert list(r.d) == _bfs_depths(nodes)
        assert list(r.c) == _brute_cycles(nodes)


def test_loops_and_depths_on_a_built_proposal(spark):
    from builders import opt_node, opt_radio, response, staging

    # Made-up proposal: a and b uplink to each other, c hangs off a, d names
    # itself, e reaches the gateway g in two hops through f.
    proposal = [
        opt_node("g", [opt_radio("5G", "36", "80", "", [])], is_gateway=True),
        opt_node("a", [opt_radio("5G", "36", "80", "b", [])]),
        opt_node("b", [opt_radio("5G", "36", "80", "a", []), opt_radio("2.4G", "6", "20", "", [])]),
        opt_node("c", [opt_radio("5G", "36", "80", "a", [])]),
        opt_node("d", [opt_radio("5G", "36", "80", "d", [])]),
        opt_node("f", [opt_radio("5G", "36", "80", "g", [])]),
        opt_node("e", [opt_radio("5G", "36", "80", "f", [])]),
    ]
    df = staging(spark, [response(proposal=proposal)])
    [r] = df.select(G.hop_depths(F.col("optimizedTopology")).alias("d"), G.cycle_nodes(F.col("optimizedTopology")).alias("c")).collect()
    assert list(r.c) == ["a", "b", "d"]
    assert list(r.d) == [0, None, None, None, None, 1, 2]
