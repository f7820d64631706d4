"""Schemas of the optimiser response, the staging table and the KPI tables.

The response schema is fixed on read: JSON keys are matched case-sensitively,
unknown keys are dropped and a value of the wrong type becomes NULL.  The
current and the proposed topology order their node and radio fields
differently, so fields are always accessed by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
B = T.BooleanType()


def _strings(*names):
    return [T.StructField(n, S) for n in names]


def _array(t):
    return T.ArrayType(t)


CLUSTER = T.StructType(
    _strings("app_version")
    + [
        T.StructField("solver_mipgap", _array(S)),
        T.StructField("solver_status", _array(S)),
        T.StructField("ap_list", _array(S)),
        T.StructField("solver_version", S),
        T.StructField("solver_objvalue", _array(S)),
        T.StructField("solver_runtime", _array(S)),
        T.StructField("timestamp", S),
    ]
)

CLUSTER_NAMES = tuple(f"cluster_{i}" for i in range(10))

INFO = T.StructType(
    [T.StructField(n, CLUSTER) for n in CLUSTER_NAMES]
    + _strings("baseline", "optimization_time_since_created", "optimizer_e2e_runtime")
)

PROPOSED_RADIO = T.StructType(
    _strings("channel", "channelWidth", "freqBand", "parentId")
    + [T.StructField("vaps", _array(S))]
    + _strings("parentVapType", "region")
)

PROPOSED_NODE = T.StructType(
    _strings("id", "model", "nickname")
    + [T.StructField("wifiConfig", _array(PROPOSED_RADIO))]
    + _strings("connectionState", "firmwareVersion")
    + [T.StructField("isGateway", B)]
)

CURRENT_RADIO = T.StructType(
    _strings("channel", "channelWidth", "freqBand", "parentId", "parentVapType", "region")
    + [T.StructField("vaps", _array(S))]
)

CURRENT_NODE = T.StructType(
    _strings("connectionState", "firmwareVersion", "id")
    + [T.StructField("isGateway", B)]
    + _strings("model")
    + [T.StructField("wifiConfig", _array(CURRENT_RADIO))]
)

FEATURES = T.StructType(
    _strings("configuredDfsMode", "dfsMode")
    + [
        T.StructField("excludeChannel13", B),
        T.StructField("hasSplitSsid", B),
        T.StructField("hopPenalty", S),
        T.StructField("nonDfsClientPresent", B),
        T.StructField("partnerId", S),
        T.StructField(
            "powerManagement",
            T.StructType(
                [T.StructField("mode", S), T.StructField("nodes", _array(S)), T.StructField("targetMode", S)]
            ),
        ),
        T.StructField("prefer160Mhz", B),
        T.StructField("preferMultiple5gHomeVaps", B),
    ]
)

LOCATION_PROFILE = T.StructType(
    [T.StructField("features", FEATURES)] + _strings("profile", "region")
)

NOL_ENTRY = T.StructType(
    _strings(
        "cacFailureCount", "channel", "freqBand", "nodeId", "radarRateUpdatedAt",
        "radarsPerHour", "radarsPerHourDecayed", "state",
    )
)

# The eleven payload fields kept in staging, in staging order.
PAYLOAD_FIELDS = [
    T.StructField("id", S),
    T.StructField("createdAt", S),
    T.StructField("status", S),
    T.StructField("nodes", T.MapType(S, S)),
    T.StructField("topology", _array(CURRENT_NODE)),
    T.StructField("optimizationType", S),
    T.StructField("optimizedTopology", _array(PROPOSED_NODE)),
    T.StructField("locationProfile", LOCATION_PROFILE),
    T.StructField("triggers", _array(S)),
    T.StructField("info", INFO),
    T.StructField("nol", _array(NOL_ENTRY)),
]
PAYLOAD_COLUMNS = [f.name for f in PAYLOAD_FIELDS]

# Fields of a response that staging does not keep.  Objects held here are kept
# as their JSON text.
EXTRA_FIELDS = (
    [T.StructField("gatewayNodes", _array(S)), T.StructField("wifiConfig", _array(CURRENT_RADIO))]
    + _strings(
        "chaingains", "chanUtilizations", "channelGainsOut", "cliDlRates", "edgesFixed",
        "estimatedPhyRate", "locationId", "observedPhyrate", "model", "nickname",
        "origRequest", "orphanNodes", "planGain", "predictions", "solverProgress", "stats",
        "temporaryTopology", "topologyRelDiff",
    )
)

SLOT_COLUMNS = ["year", "month", "day", "hour", "minute"]
LINEAGE_COLUMNS = SLOT_COLUMNS + ["filename"]

# A raw response line, as read from a slot folder.  The slot columns come from
# the folder names and are declared as strings so that '03' stays '03'.
RESPONSE_SCHEMA = T.StructType(
    PAYLOAD_FIELDS + EXTRA_FIELDS + [T.StructField(c, S) for c in SLOT_COLUMNS]
)
RESPONSE_FILE_SCHEMA = T.StructType(PAYLOAD_FIELDS + EXTRA_FIELDS)

STAGING_SCHEMA = T.StructType(PAYLOAD_FIELDS + [T.StructField(c, S) for c in LINEAGE_COLUMNS])
STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]

# Columns rendered as JSON text when a nested staging row is shown or compared.
NESTED_PAYLOAD_COLUMNS = ["nodes", "topology", "optimizedTopology", "locationProfile", "info", "nol"]

# The thirteen columns that identify one run summary row within an arrival hour.
RUN_KEY = [
    "optimizationid", "node_count", "timewindow", "status", "optimizationtype", "partnerid",
    "dfsstate", "Regulatory_domain", "triggers", "solver_version", "app_version",
    "solver_runtime", "optimizer_e2e_runtime",
]

KPI_COLUMNS = [
    "topology_change_succeeded", "topology_change_failed",
    "device_firmwareversion", "gateway_model", "extender_model", "bhtype",
    "channelchange5g", "channelchange5gl", "channelchange5gu", "channelchange6g",
    "channelchange24g", "channelchangeall",
    "dormantall", "dormant5g", "dormant5gl", "dormant5gu", "dormant6g", "dormant24g",
    "bhrecomm5g", "bhrecomm5gu", "bhrecomm5gl", "bhrecomm6g", "bhrecomm24g", "bhrecomm",
    "islanded_nodes", "dfsbadrecomm", "bhmismatch", "bandcount", "fhvaps", "nodemac",
]

SUMMARY_COLUMNS = RUN_KEY + KPI_COLUMNS + ["arrival_hour"]

# The thirteen dashboard selection dimensions, in table order.
SELECTION_COLUMNS = [
    "gateway_model", "extender_model", "node_count", "optimizationtype", "partnerid", "dfsstate",
    "Regulatory_domain", "trigger_type", "device_firmware_version", "app_version",
    "solver_version", "bhtype", "status",
]

# Summary column behind each selection dimension; arrays give one value per item.
SELECTION_SOURCES = {
    "gateway_model": ("gateway_model", True),
    "extender_model": ("extender_model", True),
    "node_count": ("node_count", False),
    "optimizationtype": ("optimizationtype", False),
    "partnerid": ("partnerid", False),
    "dfsstate": ("dfsstate", False),
    "Regulatory_domain": ("Regulatory_domain", False),
    "trigger_type": ("triggers", True),
    "device_firmware_version": ("device_firmwareversion", True),
    "app_version": ("app_version", False),
    "solver_version": ("solver_version", False),
    "bhtype": ("bhtype", True),
    "status": ("status", False),
}

SELECTION_SCHEMA = T.StructType([T.StructField(c, S) for c in SELECTION_COLUMNS])

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_AS = T.ArrayType(S)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("optimizationid", S),
        T.StructField("node_count", _I),
        *[T.StructField(c, S) for c in ["timewindow", "status", "optimizationtype", "partnerid", "dfsstate", "Regulatory_domain"]],
        T.StructField("triggers", _AS),
        T.StructField("solver_version", S),
        T.StructField("app_version", S),
        T.StructField("solver_runtime", _D),
        T.StructField("optimizer_e2e_runtime", _D),
        T.StructField("topology_change_succeeded", _I),
        T.StructField("topology_change_failed", _I),
        *[T.StructField(c, _AS) for c in ["device_firmwareversion", "gateway_model", "extender_model", "bhtype"]],
        *[T.StructField(f"channelchange{s}", _I) for s in ["5g", "5gl", "5gu", "6g", "24g", "all"]],
        *[T.StructField(f"dormant{s}", _L) for s in ["all", "5g", "5gl", "5gu", "6g", "24g"]],
        *[T.StructField(f"bhrecomm{s}", _L) for s in ["5g", "5gu", "5gl", "6g", "24g", ""]],
        *[T.StructField(c, _L) for c in ["islanded_nodes", "dfsbadrecomm", "bhmismatch", "bandcount", "fhvaps"]],
        T.StructField("nodemac", _AS),
        T.StructField("arrival_hour", S),
    ]
)
assert [f.name for f in SUMMARY_SCHEMA.fields] == SUMMARY_COLUMNS

# The staging table as stored: payload, file name, then the slot partition columns.
STAGING_READ_SCHEMA = T.StructType(
    PAYLOAD_FIELDS + [T.StructField("filename", S)] + [T.StructField(c, S) for c in SLOT_COLUMNS]
)
