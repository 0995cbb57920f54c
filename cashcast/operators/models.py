"""Collection-rate models on MLlib: feature assembly, weighted candidate fits, selection, persistence.

Every fit is an MLlib estimator, so the work is distributed: gradient and
tree statistics are combined with tree aggregates across executors and only
model coefficients or split statistics reach the driver. The assembled
training rows are persisted once (memory, spilling to disk) because each
candidate iterates over them many times; a lost executor's blocks are
recomputed from the parquet table they derive from.
"""

from __future__ import annotations

import functools
import json
from dataclasses import asdict, dataclass, field, replace

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cashcast.operators import evaluation as ev
from cashcast.operators.joins import with_scalars
from cashcast.storage import cut_lineage

# Predictor columns that are categories; every other predictor is numeric.
CATEGORICAL = {"currency"}
# Columns that identify rows; they are carried as text and never become model inputs.
ID_COLUMNS = ["invoice_id", "company_id", "customer_id"]
FEATURES = "features"
PREDICTION = "prediction"
BLEND_FEATURES = "_blend_features"
BLEND_PREDICTION = "_blend_prediction"


@dataclass(frozen=True)
class ModelSettings:
    """What to fit and how to choose among the candidates."""

    predictors: tuple[str, ...] = ("due_per_month",)
    response: str = "collected_per_month"
    distribution: str = "huber"  # huber, gaussian or poisson
    sort_metric: str = "mae"  # mae, rmse, rmsle or r2 (r2 is maximised)
    max_runtime_secs: int = 60
    stacking: bool = False
    nfolds: int = 0
    stopping_tolerance: float = 0.01
    weight_column: str = "inv_company_weight"
    seed: int = 42
    algorithms: tuple[str, ...] = field(default=("ridge", "generalized_linear", "random_forest", "gradient_boosting"))

    @property
    def target(self) -> str:
        """'rate' when the response is a monthly rate, 'month' when it is a month count."""
        return "month" if self.response == "month_collected" else "rate"

    def params(self) -> dict:
        return {
            "nfolds": int(self.nfolds),
            "max_runtime_secs": int(self.max_runtime_secs),
            "stacking": bool(self.stacking),
            "stopping_tolerance": float(self.stopping_tolerance),
            "sort_metric": self.sort_metric,
        }


@dataclass
class FittedModel:
    """A fitted pipeline (feature stages and regressor) with what it predicts."""

    pipeline: PipelineModel
    algorithm: str
    settings: ModelSettings

    def predict(self, rows: DataFrame, column: str = "predicted_rate") -> DataFrame:
        """``rows`` with the model's prediction added as ``column`` (null where it is not a number)."""
        out = self.pipeline.transform(rows)
        p = F.col(PREDICTION)
        out = out.withColumn(column, F.when(~F.isnan(p), p))
        return out.drop(*[c for c in out.columns if c.startswith("_f_")], FEATURES, PREDICTION)

    def predicted_month(self, column: str = "predicted_rate") -> F.Column:
        return ev.rate_to_month(F.col(column), self.settings.target)


@dataclass
class BlendedModel:
    """A stacked ensemble: base models' predictions combined by a weighted linear model."""

    bases: dict[str, FittedModel]
    blender: LinearRegressionModel
    settings: ModelSettings
    algorithm: str = "stacked_ensemble"

    def predict(self, rows: DataFrame, column: str = "predicted_rate") -> DataFrame:
        return self.combined(with_base_predictions(rows, self.bases), column)

    def combined(self, rows: DataFrame, column: str = "predicted_rate") -> DataFrame:
        """As :meth:`predict`, for rows that have the base models' predictions already."""
        p = F.col(BLEND_PREDICTION)
        scored = self.blender.transform(_blend_input(rows, self.bases)).withColumn(column, F.when(~F.isnan(p), p))
        return scored.drop(*map(base_column, self.bases), BLEND_FEATURES, BLEND_PREDICTION)

    def predicted_month(self, column: str = "predicted_rate") -> F.Column:
        return ev.rate_to_month(F.col(column), self.settings.target)


def base_column(name: str) -> str:
    """Column of a base model's prediction."""
    return f"_b_{name}"


def with_base_predictions(rows: DataFrame, bases: dict[str, FittedModel]) -> DataFrame:
    for name, fm in bases.items():
        rows = fm.predict(rows, base_column(name))
    return rows


def _blend_input(rows: DataFrame, names) -> DataFrame:
    cols = list(map(base_column, names))
    return VectorAssembler(inputCols=cols, outputCol=BLEND_FEATURES).transform(rows.fillna(0.0, subset=cols))


def fit_blend(bases: dict[str, FittedModel], predicted: DataFrame, s: ModelSettings, penalty: float = 0.001) -> BlendedModel:
    """Fit the weighted linear blend of base models on rows with their predictions, see :func:`with_base_predictions`."""
    blender = LinearRegression(
        featuresCol=BLEND_FEATURES,
        labelCol=s.response,
        weightCol=s.weight_column,
        predictionCol=BLEND_PREDICTION,
        regParam=penalty,
        solver="normal",
    ).fit(_blend_input(predicted, bases))
    return BlendedModel(dict(bases), blender, s)


def feature_stages(predictors: list[str] | tuple[str, ...]) -> list:
    """Stages turning predictor columns into one feature vector.

    The stages are part of the saved model, so scoring needs only the raw
    predictor columns. Numeric predictors get their training mean where null; categories are
    indexed by frequency and one-hot encoded, unseen or null levels going to
    an extra slot, so scoring never drops a row.
    """
    numeric = [p for p in predictors if p not in CATEGORICAL]
    categorical = [p for p in predictors if p in CATEGORICAL]
    stages: list = []
    inputs: list[str] = []
    if numeric:
        cast = [f"_f_{c}" for c in numeric]
        casts = ", ".join(f"CAST(`{c}` AS DOUBLE) AS `_f_{c}`" for c in numeric)
        stages.append(SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__"))
        stages.append(Imputer(inputCols=cast, outputCols=[f"_f_{c}_i" for c in numeric], strategy="mean"))
        inputs += [f"_f_{c}_i" for c in numeric]
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"_f_{c}_idx", handleInvalid="keep", stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCol=f"_f_{c}_idx", outputCol=f"_f_{c}_vec", handleInvalid="keep"))
        inputs.append(f"_f_{c}_vec")
    stages.append(VectorAssembler(inputCols=inputs, outputCol=FEATURES, handleInvalid="keep"))
    return stages


def assemble(rows: DataFrame, predictors, fitted: PipelineModel | None = None) -> tuple[DataFrame, PipelineModel]:
    """Rows with their feature vector; the feature stages are fitted on ``rows`` unless given."""
    if fitted is None:
        fitted = Pipeline(stages=feature_stages(predictors)).fit(rows)
    return fitted.transform(rows), fitted


def input_names(assembled: DataFrame, predictors) -> list[str]:
    """Names of the feature vector's slots: the predictor, or ``predictor=level`` for a category."""
    meta = assembled.schema[FEATURES].metadata.get("ml_attr", {})
    attrs = [a for group in meta.get("attrs", {}).values() for a in group]
    names = [""] * meta.get("num_attrs", len(attrs))
    for a in attrs:
        raw = a.get("name", "")
        name = raw
        for p in predictors:
            if raw == f"_f_{p}_i":
                name = p
            elif raw.startswith(f"_f_{p}_vec_"):
                name = f"{p}={raw[len(f'_f_{p}_vec_'):]}"
        names[a["idx"]] = name
    return names


def estimator(algorithm: str, s: ModelSettings):
    """The weighted MLlib regressor for one candidate family under the given loss."""
    common = dict(featuresCol=FEATURES, labelCol=s.response, predictionCol=PREDICTION, weightCol=s.weight_column)
    if algorithm == "ridge":
        if s.distribution == "huber":
            return LinearRegression(loss="huber", regParam=0.01, elasticNetParam=0.0, tol=s.stopping_tolerance * 1e-3, **common)
        return LinearRegression(regParam=0.01, elasticNetParam=0.0, tol=s.stopping_tolerance * 1e-3, **common)
    if algorithm == "generalized_linear":
        family = "poisson" if s.distribution == "poisson" else "gaussian"
        return GeneralizedLinearRegression(family=family, regParam=0.001, maxIter=50, tol=s.stopping_tolerance * 1e-3, **common)
    if algorithm == "random_forest":
        return RandomForestRegressor(numTrees=30, maxDepth=8, subsamplingRate=0.8, seed=s.seed, **common)
    if algorithm == "gradient_boosting":
        loss = "absolute" if s.distribution == "huber" else "squared"
        return GBTRegressor(lossType=loss, maxIter=40, maxDepth=5, stepSize=0.1, seed=s.seed, **common)
    raise ValueError(f"unknown algorithm {algorithm!r}")


def _metric_key(metrics_row, sort_metric: str) -> float:
    value = metrics_row[sort_metric]
    if value is None:
        return float("inf")
    return -value if sort_metric == "r2" else value


@dataclass
class Selection:
    kept: FittedModel
    candidates: list[tuple[str, float]]  # (algorithm, test sort metric) in the order fitted


def distinct_examples(rows: DataFrame, s: ModelSettings) -> DataFrame:
    """Assembled rows that are alike in features and response as one row of their summed weight."""
    return rows.groupBy(FEATURES, s.response).agg(F.sum(s.weight_column).alias(s.weight_column))


#: Tables of up to this many rows are fitted row by row.
FITTED_SINGLY = 2_000_000
#: Parts in which larger tables sum the rows of one example, at most.
PARTS_PER_EXAMPLE = 1_000


def fitted_rows(rows: DataFrame, s: ModelSettings, singly: int = FITTED_SINGLY, parts: int = PARTS_PER_EXAMPLE) -> DataFrame:
    """The features, response and weight of assembled rows, in large tables with rows of the same example summed in parts.

    Every row counts with its whole weight, so the loss that a fit minimises stays the same, while what it holds and
    passes over again and again grows with the examples. A forest draws rows anew for each tree, and linear fits scale
    inputs by a deviation that depends on single rows: for these an example stays in many parts, dealt by a hash of the weight.
    """
    rows = rows.select(FEATURES, s.response, s.weight_column)
    if rows.count() <= singly:
        return rows
    part = F.pmod(F.xxhash64(s.weight_column), F.lit(parts)).alias("_part")
    return rows.groupBy(FEATURES, s.response, part).agg(F.sum(s.weight_column).alias(s.weight_column)).drop("_part")


def fit_assembled(rows: DataFrame, algorithms, s: ModelSettings) -> dict:
    """A model of each listed family fitted on assembled rows.

    Only :func:`fitted_rows` are held. Boosted trees are the same over distinct examples; the other families see those rows.
    """
    rows = fitted_rows(rows, s).persist(StorageLevel.MEMORY_AND_DISK)
    examples = distinct_examples(rows, s).persist(StorageLevel.MEMORY_AND_DISK)
    models = {}
    try:
        for algorithm in algorithms:
            models[algorithm] = estimator(algorithm, s).fit(examples if algorithm == "gradient_boosting" else rows)
    finally:
        examples.unpersist()
        rows.unpersist()
    return models


def fit_families(train: DataFrame, s: ModelSettings) -> dict[str, FittedModel]:
    """Every listed family fitted on ``train``, however long it takes; the time budget is only recorded with the run."""
    train_x, features = assemble(train, s.predictors)
    models = fit_assembled(train_x, s.algorithms, s)
    return {name: FittedModel(PipelineModel(stages=[*features.stages, model]), name, s) for name, model in models.items()}


def fit_candidates(train: DataFrame, test: DataFrame, s: ModelSettings) -> tuple[Selection, dict[str, FittedModel]]:
    """Fit each candidate family on ``train``, rank them by the weighted sort metric on ``test``.

    Ties keep the earlier candidate, so the same rows and settings always keep the same model.
    """
    fitted = fit_families(train, s)
    scores: list[tuple[str, float]] = []
    for name, fm in fitted.items():
        row = ev.regression_metrics(fm.pipeline.transform(test), s.response, PREDICTION, s.weight_column).first()
        scores.append((name, _metric_key(row, s.sort_metric)))
    best = min(range(len(scores)), key=lambda i: (scores[i][1], i))
    return Selection(fitted[scores[best][0]], scores), fitted


def fit_one(train: DataFrame, algorithm: str, s: ModelSettings) -> FittedModel:
    """Fit a single candidate family on ``train``."""
    return fit_families(train, replace(s, algorithms=(algorithm,)))[algorithm]


def save_model(fm: FittedModel | BlendedModel, path: str) -> str:
    """Write a model and a one-line description of what it predicts under ``path``."""
    spark = SparkSession.getActiveSession()
    info = {"algorithm": fm.algorithm, "settings": asdict(fm.settings)}
    if isinstance(fm, BlendedModel):
        for name, base in fm.bases.items():
            save_model(base, f"{path}/base/{name}")
        fm.blender.write().save(f"{path}/blender")
        info.update(kind="blend", bases=list(fm.bases))
    else:
        fm.pipeline.write().save(f"{path}/pipeline")
    spark.createDataFrame([(json.dumps(info),)], "info string").coalesce(1).write.text(f"{path}/info")
    return path


def load_model(spark: SparkSession, path: str) -> FittedModel | BlendedModel:
    """Restore a model written by :func:`save_model`."""
    info = json.loads(spark.read.text(f"{path}/info").first()[0])
    raw = info["settings"]
    raw["predictors"] = tuple(raw["predictors"])
    raw["algorithms"] = tuple(raw["algorithms"])
    settings = ModelSettings(**raw)
    if info.get("kind") == "blend":
        bases = {name: load_model(spark, f"{path}/base/{name}") for name in info["bases"]}
        return BlendedModel(bases, LinearRegressionModel.load(f"{path}/blender"), settings)
    return FittedModel(PipelineModel.load(f"{path}/pipeline"), info["algorithm"], settings)


def importance(fm: FittedModel, train: DataFrame) -> list[tuple[str, float]]:
    """Relative importance of each model input.

    Tree models report their own importances; for linear models it is the
    absolute coefficient times the input's standard deviation over ``train``.
    """
    assembled = fm.pipeline.transform(train)
    names = input_names(assembled, fm.settings.predictors)
    model = fm.pipeline.stages[-1]
    if isinstance(model, (RandomForestRegressionModel, GBTRegressionModel)):
        values = model.featureImportances.toArray().tolist()
    elif isinstance(model, (LinearRegressionModel, GeneralizedLinearRegressionModel)):
        std = assembled.select(Summarizer.std(F.col(FEATURES)).alias("s")).first()["s"].toArray()
        values = [abs(c) * float(d) for c, d in zip(model.coefficients.toArray(), std)]
    else:
        raise TypeError(f"no importance for {type(model).__name__}")
    return list(zip(names, [float(v) for v in values]))


#: Rows among which a predictor's values are dealt out anew, about.
MIXED_TOGETHER = 10_000


def mixed_importance(fm: FittedModel | BlendedModel, rows: DataFrame, seed: int = 42) -> DataFrame:
    """How much the weighted mean absolute error on ``rows`` grows when one predictor's values are mixed up.

    Within groups drawn by a hash of the invoice id, each row takes the value of the next one in another hash order, so every
    value, null included, is used once and no group grows with the data. Works for any model, stacked ones too,
    and trains nothing. Returns (predictor, test_error, mixed_error, importance, importance_rank).
    """
    s = fm.settings
    groups = F.lit(max(1, -(-rows.count() // MIXED_TOGETHER)))
    rows = rows.withColumn("_group", F.pmod(F.xxhash64(F.lit(seed), "invoice_id"), groups))
    whole = Window.partitionBy("_group")

    def mixed(predictor: str) -> F.Column:
        order = whole.orderBy(F.xxhash64(F.lit(seed), F.lit(predictor), "invoice_id"), "invoice_id")
        is_last = F.row_number().over(order) == F.count(F.lit(1)).over(whole)
        return F.when(is_last, F.first(predictor).over(order)).otherwise(F.lead(predictor).over(order))

    rows = cut_lineage(rows.withColumns({f"_mixed_{p}": mixed(p) for p in s.predictors}), "mixed-predictors")
    parts = [fm.predict(rows, "_p").withColumn("predictor", F.lit(None).cast("string"))]
    parts += [fm.predict(rows.withColumn(p, F.col(f"_mixed_{p}")), "_p").withColumn("predictor", F.lit(p)) for p in s.predictors]
    scored = functools.reduce(lambda a, b: a.unionByName(b), [part.select("predictor", "_p", s.response, s.weight_column) for part in parts])
    errors = ev.regression_metrics(scored, s.response, "_p", s.weight_column, by=["predictor"]).select("predictor", F.col("mae").alias("mixed_error"))
    errors = cut_lineage(errors, "mixed-errors")
    found = with_scalars(errors.filter("predictor is not null"), errors.filter("predictor is null").agg(F.max("mixed_error").alias("test_error")))
    found = found.withColumn("importance", F.col("mixed_error") - F.col("test_error"))
    # One row per predictor.
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "predictor"))
    return found.select("predictor", "test_error", "mixed_error", "importance", rank.alias("importance_rank"))


def importance_table(spark: SparkSession, pairs: list[tuple[str, float]]) -> DataFrame:
    """Relative, scaled (by the maximum) and percentage (by the sum) importance, one row per input."""
    rows = spark.createDataFrame(pairs, T.StructType([
        T.StructField("variable", T.StringType()), T.StructField("relative_importance", T.DoubleType())
    ]))
    totals = rows.agg(F.max("relative_importance").alias("_max"), F.sum("relative_importance").alias("_sum"))
    out = with_scalars(rows, totals)
    return out.select(
        "variable",
        "relative_importance",
        F.try_divide(F.col("relative_importance"), F.col("_max")).alias("scaled_importance"),
        F.try_divide(F.col("relative_importance"), F.col("_sum")).alias("percentage"),
    )
