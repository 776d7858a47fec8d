"""A logistic regression model that stores its feature references, for offline training and offline or online scoring."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    lit,
    signum,
    when,
)

from everthen.functions.columns import all_not_null
from everthen.session import scratch
from everthen.sources.entities import records_to_df
from everthen.sources.exports import export

_MODEL_SCHEMA = (
    "references array<string>, valid_range array<double>, fallbacks array<double>, "
    "intercept double, weights array<double>, training_rows bigint, positive_rows bigint"
)
# Clip the log odds so the probability does not round to 1 in double precision.
_MAX_LOG_ODDS = 30.0
_TOLERANCE = 1e-12
_MAX_PASSES = 500
_LABEL = "_label"


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression weights for the features in `references`. Input columns use unqualified feature names.

    Attributes:
        valid_range: the bounds for feature values. Out-of-range, null and NaN values are invalid.
        fallbacks: the value to impute for each feature when it is invalid. If None, such rows are not scored.
    """

    references: list[str]
    valid_range: list[float]
    fallbacks: list[float] | None
    intercept: float
    weights: list[float]
    training_rows: int
    positive_rows: int

    @property
    def feature_names(self) -> list[str]:
        return _bare_names(self.references)

    @property
    def saw_both_labels(self) -> bool:
        """Whether the training data had both classes. If not, the model is unfitted and predicts the smoothed positive rate."""
        return 0 < self.positive_rows < self.training_rows

    def probability(self) -> Column:
        """Return the predicted probability as a native Spark expression, strictly between 0 and 1."""
        values = [
            _null_if_out_of_range(name, self.valid_range) for name in self.feature_names
        ]
        if self.fallbacks is not None:
            values = [
                coalesce(value, lit(fallback))
                for value, fallback in zip(values, self.fallbacks)
            ]
        log_odds = sum(
            (value * weight for value, weight in zip(values, self.weights)),
            lit(self.intercept),
        )
        clipped = when(
            F.abs(log_odds) > _MAX_LOG_ODDS, signum(log_odds) * _MAX_LOG_ODDS
        ).otherwise(log_odds)
        return 1 / (1 + exp(-clipped))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the intercept and feature weights as rows. The result is empty if the model could not be fitted."""
        terms = zip(["intercept", *self.feature_names], [self.intercept, *self.weights])
        fitted_terms = terms if self.saw_both_labels else []
        records = [
            {"term": term, "weight": weight, "training_rows": self.training_rows}
            for term, weight in fitted_terms
        ]
        return records_to_df(
            spark, records, "term string, weight double, training_rows bigint"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        export(records_to_df(spark, [asdict(self)], _MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        return cls(**spark.read.parquet(path).first().asDict())


def fit_logistic(
    df: DataFrame,
    references: Sequence[str],
    label: str,
    *,
    valid_range: Sequence[float],
    impute: bool = False,
    ridge: float = 0.0,
) -> LogisticModel:
    """Fit a model on unscaled features, minimizing the mean log loss plus `ridge` times the sum of squared weights.

    Args:
        label: a boolean column. Rows with a null label are dropped.
        impute: replace invalid values with the feature's training mean instead of dropping their rows.
    """
    feature_names = _bare_names(references)
    training_df = df.filter(isnotnull(label)).select(
        col(label).cast("double").alias(_LABEL),
        *(
            _null_if_out_of_range(name, valid_range).alias(name)
            for name in feature_names
        ),
    )
    # Fitting takes several passes, so materialize the training data to run the upstream retrieval only once.
    with scratch(df.sparkSession, "fit") as checkpoint:
        training_df = checkpoint(
            training_df if impute else training_df.filter(all_not_null(feature_names))
        )
        means = [coalesce(avg(name), lit(0.0)) for name in feature_names]
        num_rows, num_positives, *means = training_df.agg(
            count("*"), count_if(col(_LABEL) == 1), *means
        ).first()

        coefficients = [
            math.log((num_positives + 1) / (num_rows - num_positives + 1))
        ] + [0.0] * len(feature_names)
        if 0 < num_positives < num_rows:
            inputs = array(
                *(coalesce(name, lit(mean)) for name, mean in zip(feature_names, means))
            )
            coefficients = _minimize_loss(training_df, inputs, ridge)
    return LogisticModel(
        references=list(references),
        valid_range=[float(bound) for bound in valid_range],
        fallbacks=means if impute else None,
        intercept=coefficients[0],
        weights=coefficients[1:],
        training_rows=num_rows,
        positive_rows=num_positives,
    )


def _minimize_loss(training_df: DataFrame, inputs: Column, ridge: float) -> list[float]:
    """Fit a Spark ML logistic regression and return the intercept followed by the weights."""
    estimator = LogisticRegression(
        regParam=2 * ridge, standardization=False, tol=_TOLERANCE, maxIter=_MAX_PASSES
    )
    model = estimator.fit(
        training_df.select(
            col(_LABEL).alias("label"), array_to_vector(inputs).alias("features")
        )
    )
    if model.summary.totalIterations >= _MAX_PASSES:
        raise ArithmeticError(
            f"the logistic fit has not converged after {_MAX_PASSES} passes; try a larger ridge"
        )
    return [model.intercept, *model.coefficients.toArray().tolist()]


def _bare_names(references: Sequence[str]) -> list[str]:
    return [reference.partition(":")[2] for reference in references]


def _null_if_out_of_range(name: str, valid_range: Sequence[float]) -> Column:
    value = col(name).cast("double")
    return when(value.between(*valid_range), value)
