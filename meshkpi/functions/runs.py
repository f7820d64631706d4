"""Run-level columns derived from one optimiser response.

All of these stay inside one row: no shuffle, no Python.  Clusters are struct
fields of ``info`` rather than array items, so the functions that look across
clusters take the cluster names found in the DataFrame's schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshkpi.schema import CLUSTER_NAMES


def cluster_names(df: DataFrame, info: str = "info") -> list[str]:
    """Names of the ``cluster*`` fields of ``info``, in schema order."""
    try:
        dtype = df.schema[info].dataType
    except KeyError:
        return list(CLUSTER_NAMES)
    if not isinstance(dtype, T.StructType):
        return []
    return [f.name for f in dtype.fields if f.name.startswith("cluster")]


def node_count(nodes: Column) -> Column:
    """Entries of the ``nodes`` map; NULL for a NULL map, 0 for an empty one."""
    return F.when(nodes.isNotNull(), F.size(nodes))


def event_hour(created_at: Column) -> Column:
    """``createdAt`` cut to its hour as text: 'T' becomes a space, 13 characters kept.

    The text is not parsed, so an offset suffix is ignored and no zone shift
    happens, which keeps the label equal to what the optimiser wrote.
    """
    return F.substring(F.replace(created_at, F.lit("T"), F.lit(" ")), 1, 13)


def ap_count(info: Column, cluster: str) -> Column:
    """Items of a cluster's ``ap_list``; NULL when the cluster or its list is NULL."""
    return F.array_size(info.getField(cluster).getField("ap_list"))


def dominant_cluster_field(info: Column, clusters: list[str], field: str) -> Column:
    """``field`` of the cluster with the most access points.

    Clusters without a list are ignored, an empty list counts as 0 and can win,
    and the lowest cluster number wins a tie.  NULL when no cluster has a list.
    """
    if not clusters:
        return F.lit(None).cast("string")
    sizes = F.array(*[ap_count(info, c) for c in clusters])
    values = F.array(*[info.getField(c).getField(field) for c in clusters])
    first_largest = F.array_position(sizes, F.array_max(sizes))
    return F.try_element_at(values, first_largest.cast("int"))


def decimal_number(text: Column) -> Column:
    """A decimal number (sign, fraction and exponent allowed) as a double, else NULL.

    A plain cast would also take NaN, Infinity and type suffixes like 12d.
    """
    return F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), text.try_cast("double"))


def solver_runtime(info: Column, clusters: list[str]) -> Column:
    """Sum of the last ``solver_runtime`` item of every cluster.

    A NULL cluster, a NULL or empty list, or a last item that is not a number
    adds 0, so the result is never NULL.
    """
    total = F.lit(0.0)
    for c in clusters:
        last = F.try_element_at(info.getField(c).getField("solver_runtime"), F.lit(-1))
        total = total + F.coalesce(decimal_number(last), F.lit(0.0))
    return total


def e2e_runtime(info: Column) -> Column:
    """The optimiser's end-to-end runtime as a double; NULL when not a number."""
    return decimal_number(info.getField("optimizer_e2e_runtime"))
