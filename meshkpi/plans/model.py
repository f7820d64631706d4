"""Predicting whether a proposed topology change will succeed.

Reconciled summary rows (one outcome flag set) are the labelled examples.
Features are the run's KPIs and attributes, hashed into one sparse vector
(FeatureHasher treats strings as categories and numbers as values), and a
logistic regression is trained on the rows before a cut-off event hour and
scores the rows from it on.  Training and scoring are Spark ML jobs, so they
scale with the summary table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshkpi.operators import outcomes as OC
from meshkpi.operators.summary import run_summary
from meshkpi.sources.storage import read_table, stored

CATEGORICAL = ["status", "optimizationtype", "partnerid", "dfsstate", "Regulatory_domain", "solver_version", "app_version"]
NUMERIC = [
    "node_count", "solver_runtime", "optimizer_e2e_runtime", "channelchangeall", "channelchange5g", "channelchange5gl",
    "channelchange5gu", "channelchange6g", "channelchange24g", "dormantall", "bhrecomm", "islanded_nodes",
    "dfsbadrecomm", "bhmismatch", "bandcount", "fhvaps",
]


def features(summary: DataFrame) -> DataFrame:
    """Model inputs of summary rows: numbers as doubles, NULL as 0; text as is."""
    cols = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC}
    cols.update(
        {
            "n_triggers": F.coalesce(F.array_size("triggers"), F.lit(0)).cast("double"),
            "n_nodes": F.coalesce(F.array_size("nodemac"), F.lit(0)).cast("double"),
            "n_uplink_bands": F.coalesce(F.array_size("bhtype"), F.lit(0)).cast("double"),
        }
    )
    return summary.withColumns({f"f_{k}": v for k, v in cols.items()})


def success_pipeline(num_features: int = 1 << 12, reg: float = 0.01) -> Pipeline:
    inputs = CATEGORICAL + [f"f_{c}" for c in NUMERIC] + ["f_n_triggers", "f_n_nodes", "f_n_uplink_bands"]
    hasher = FeatureHasher(inputCols=inputs, outputCol="features", numFeatures=num_features, categoricalCols=CATEGORICAL)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=reg, elasticNetParam=0.0)
    return Pipeline(stages=[hasher, model])


def outcome_success_model(
    spark: SparkSession, tables_dir: str, as_of: str = "2026-03-31", lookback_days: int = 31, split_hour: str = "2026-03-22"
) -> DataFrame:
    """Train on reconciled runs before ``split_hour`` and score the later ones."""
    summary = stored(run_summary(read_table(spark, tables_dir, "solver_responses")), "run_summary")
    recent = OC.recent_outcomes(read_table(spark, tables_dir, "change_outcomes"), as_of, lookback_days)
    labelled = (
        OC.outcome_update(summary, recent)
        .where((F.col("topology_change_succeeded") + F.col("topology_change_failed")) == 1)
        .withColumn("label", F.col("topology_change_succeeded").cast("double"))
    )
    data = stored(features(labelled), "labelled_runs")
    train = data.where(F.col("timewindow") < split_hour)
    test = data.where(F.col("timewindow") >= split_hour)
    fitted = success_pipeline().fit(train)
    scored = fitted.transform(test)
    return scored.select(
        "optimizationid", "arrival_hour", "timewindow", vector_to_array("probability")[1].alias("p_success")
    )
