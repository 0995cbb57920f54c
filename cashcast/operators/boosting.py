"""Gradient boosting that watches rows it is not fitted on and stops when they no longer gain."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.operators import evaluation as ev
from cashcast.operators.models import FEATURES, PREDICTION, FittedModel, ModelSettings, assemble
from cashcast.storage import cut_lineage

STEP = 0.3
DEPTH = 5
#: Errors above this weigh less, so that the rounds lower the absolute error.
HUBER_WIDTH = 0.05
#: Rounds after which the running predictions are stored, so that a lost executor repeats few of them.
ROUNDS_PER_TABLE = 10


def should_stop(errors: list[float], tolerance: float, patience: int) -> bool:
    """Whether the last ``patience`` errors are no better than the best before them by the part ``tolerance``."""
    return len(errors) > patience and min(errors[-patience:]) > (1 - tolerance) * min(errors[:-patience])


def boost(
    fitted: DataFrame, watched: DataFrame, s: ModelSettings, patience: int = 3, max_rounds: int = 100
) -> tuple[FittedModel | None, list[tuple[int, int, int, float, float]]]:
    """Grow one tree a round on ``fitted`` until the weighted absolute error on ``watched`` stops falling.

    Returns the model of the round with the lowest watched error, the earliest on ties, and
    (round, fitted_rows, watched_rows, fitted_mae, watched_mae) of every round. The watched rows are only
    ever predicted. Without rows in both parts there is no model and no round.
    """
    label, weight = F.col(s.response), F.col(s.weight_column)
    base = fitted.agg(F.try_divide(F.sum(label * weight), F.sum(weight))).first()[0]
    if base is None or watched.isEmpty():
        return None, []
    x, features = assemble(fitted, s.predictors)
    both = x.withColumn("watched", F.lit(False)).unionByName(features.transform(watched).withColumn("watched", F.lit(True)))
    # Rows alike in features and response stay alike in every round, so one of their summed weight stands for them.
    both = both.groupBy("watched", FEATURES, s.response).agg(F.sum(weight).alias(s.weight_column), F.count(F.lit(1)).alias("alike"))
    both = cut_lineage(both.withColumn("total", F.lit(float(base))), "boosting").persist(StorageLevel.MEMORY_AND_DISK)
    counts = {r["watched"]: r["rows"] for r in both.groupBy("watched").agg(F.sum("alike").alias("rows")).collect()}
    trees, rounds = [], []
    while len(rounds) < max_rounds and not should_stop([r[4] for r in rounds], s.stopping_tolerance, patience):
        name, error = f"_f_tree_{len(trees)}", label - F.col("total")
        rows = both.filter("not watched").withColumns({"error": error, "pull": weight * F.least(F.lit(1.0), F.try_divide(F.lit(HUBER_WIDTH), F.abs(error)))})
        tree = DecisionTreeRegressor(featuresCol=FEATURES, labelCol="error", weightCol="pull", predictionCol=name, maxDepth=DEPTH, seed=s.seed)
        trees.append(tree.fit(rows))
        grown = trees[-1].transform(both).withColumn("total", F.col("total") + STEP * F.col(name)).drop(name)
        if len(trees) % ROUNDS_PER_TABLE == 0:
            grown = cut_lineage(grown, "boosting")
        grown = grown.persist(StorageLevel.MEMORY_AND_DISK)
        found = {r["watched"]: r for r in ev.regression_metrics(grown, s.response, "total", s.weight_column, by=["watched"]).collect()}
        both.unpersist()
        both = grown
        rounds.append((len(trees), counts[False], counts[True], found[False]["mae"], found[True]["mae"]))
    both.unpersist()
    kept = min(rounds, key=lambda r: (r[4], r[0]))[0]
    total = " + ".join([repr(float(base)), *[f"{STEP} * _f_tree_{n}" for n in range(kept)]])
    summed = SQLTransformer(statement=f"SELECT *, CAST({total} AS DOUBLE) AS {PREDICTION} FROM __THIS__")
    return FittedModel(PipelineModel([*features.stages, *trees[:kept], summed]), "gradient_boosting", s), rounds
