"""Supervised tracks: lifetime-value regression and inactivity classification.

Preparation is learned on training rows only and packed with the estimator
into one PipelineModel. Candidates are fitted one after another on a
persisted, prepared training set; each fit is a distributed job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import CUSTOMER_KEY, ModelConfig
from ledgerlens.operators.prep import IndicatorModel, check_inputs, fit_levels, fit_median_fill, fit_mode_fill, fit_standardize
from ledgerlens.operators.trees import TreesModel, fit_boosting, fit_forest

#: More features than any model has.
ALL_FEATURES = 10**6


@dataclass
class Preparation:
    """Fitted preparation stages and the names of the assembled features, in order."""

    stages: list[Transformer]
    feature_names: list[str]

    def transform(self, df: DataFrame) -> DataFrame:
        for s in self.stages:
            df = s.transform(df)
        return df

    def without_last_levels(self) -> Preparation:
        """The same preparation without the last indicator of each category, which the others and an intercept imply."""
        stages = [s.without_last() if isinstance(s, IndicatorModel) else s for s in self.stages[:-1]]
        dropped = {n for s in self.stages if isinstance(s, IndicatorModel) for n in s.output_names()[-1:]}
        names = [n for n in self.feature_names if n not in dropped]
        return Preparation([*stages, self.stages[-1].copy().setInputCols(names)], names)


def fit_preparation(
    train: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    forbidden: Sequence[str] = (),
    drop_last_level: bool = False,
    output: str = "features",
) -> Preparation:
    """Median fill and population standardisation of numbers; mode fill and indicators for categories."""
    check_inputs([*numeric, *categorical], forbidden)
    fill = fit_median_fill(train, numeric)
    filled = fill.transform(train)
    std = fit_standardize(filled, numeric)
    stages: list[Transformer] = [fill, std]
    names = list(numeric)
    if categorical:
        mode = fit_mode_fill(train, categorical)
        stages.append(mode)
        moded = mode.transform(train)
        for c in categorical:
            ind = fit_levels(moded, c, drop_last=drop_last_level)
            stages.append(ind)
            names += ind.output_names()
    stages.append(VectorAssembler(inputCols=names, outputCol=output, handleInvalid="keep"))
    return Preparation(stages, names)


@dataclass(frozen=True)
class Forest:
    """A forest of deep trees; `tried` features are considered at each split (None: the root of their number)."""

    label: str
    trees: int
    depth: int
    seed: int
    tried: int | None = None
    weight: str | None = None
    binary: bool = False

    def fit(self, prepared: DataFrame) -> TreesModel:
        trees, edges, importances = fit_forest(prepared, self.label, self.weight, self.trees, self.depth, self.tried, self.seed)
        return TreesModel.of(trees, edges, self.binary, importances)


@dataclass(frozen=True)
class MeanBoosting:
    """Gradient boosting on squared loss that starts from the mean label and adds every tree at the learning rate."""

    label: str
    trees: int
    depth: int
    rate: float
    seed: int

    def fit(self, prepared: DataFrame) -> TreesModel:
        return TreesModel.of(*fit_boosting(prepared, self.label, self.trees, self.depth, self.rate, self.seed))


def regressors(cfg: ModelConfig, label: str = "cltv") -> dict:
    """The three lifetime-value candidates, in tie-breaking order."""
    return {
        "linear": LinearRegression(labelCol=label, regParam=0.0, elasticNetParam=0.0, solver="normal"),
        "random_forest": Forest(label, cfg.trees, cfg.max_depth, cfg.seed, tried=ALL_FEATURES),
        "gradient_boosting": MeanBoosting(label, cfg.gbt_iter, cfg.gbt_depth, cfg.gbt_step, cfg.seed),
    }


def classifiers(cfg: ModelConfig, weight_sum: float, label: str = "churn_risk", weight: str = "w") -> dict:
    """The two inactivity candidates, in tie-breaking order.

    The logistic penalty C = 1 applies to the summed weighted log-loss;
    MLlib penalises the weighted mean loss, so regParam = 1 / (C * sum of weights).
    """
    return {
        "logistic": LogisticRegression(
            labelCol=label,
            weightCol=weight,
            maxIter=1000,
            regParam=1.0 / weight_sum,
            elasticNetParam=0.0,
            standardization=False,
            family="binomial",
            tol=1e-8,
        ),
        "random_forest": Forest(label, cfg.trees, cfg.max_depth, cfg.seed, weight=weight, binary=True),
    }


def fit_candidate(train: DataFrame, prep: Preparation, estimator) -> PipelineModel:
    """Fit one estimator on prepared training rows and pack it with its preparation."""
    prepared = prep.transform(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = estimator.fit(prepared)
    finally:
        prepared.unpersist()
    return PipelineModel(stages=[*prep.stages, model])


def predict_regression(model: PipelineModel, test: DataFrame, label: str = "cltv") -> DataFrame:
    return model.transform(test).select(CUSTOMER_KEY, F.col(label).alias("actual"), F.col("prediction").alias("pred"))


def predict_proba(model: PipelineModel, test: DataFrame, label: str = "churn_risk") -> DataFrame:
    return model.transform(test).select(
        CUSTOMER_KEY,
        F.col(label).cast("int").alias("churn_actual"),
        vector_to_array("probability")[1].alias("churn_proba"),
    )


def feature_importance(model: PipelineModel, names: Sequence[str], top: int = 10) -> list[tuple[int, str, float]]:
    """Largest impurity importances of a fitted forest, ties by name; rank 1 is the largest."""
    imp = model.stages[-1].featureImportances.toArray()
    rows = sorted(zip(names, imp), key=lambda t: (-t[1], t[0]))[:top]
    return [(i + 1, n, float(v)) for i, (n, v) in enumerate(rows)]


def coefficient_extremes(model: PipelineModel, names: Sequence[str], n: int = 5) -> list[tuple[str, int, str, float]]:
    """The n lowest and n highest logistic coefficients with feature names; rank 1 is the most extreme."""
    coef = model.stages[-1].coefficients.toArray()
    pairs = list(zip(names, coef))
    low = sorted(pairs, key=lambda t: (t[1], t[0]))[:n]
    high = sorted(pairs, key=lambda t: (-t[1], t[0]))[:n]
    return [("lower", i + 1, a, float(b)) for i, (a, b) in enumerate(low)] + [
        ("higher", i + 1, a, float(b)) for i, (a, b) in enumerate(high)
    ]
