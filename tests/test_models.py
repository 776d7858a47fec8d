from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import DataFrame

from everthen.plans import models
from everthen.plans.models import LogisticModel, fit_logistic
from everthen.rides import sql, training
from tests.compare import assert_rows_equal, connect_duckdb
from tests.small_view import make_df

SCHEMA = "label boolean, a double, b double"
REFERENCES = ["stats:a", "stats:b"]
RATES_SQL = ", ".join(
    f"CASE WHEN f.{name} BETWEEN 0 AND 1 THEN f.{name}::DOUBLE END AS {alias}"
    for alias, name in {"a": "conv_rate", "b": "acc_rate"}.items()
)
REQUESTS_SQL = f"(SELECT e.event_timestamp, e.completed AS label, {RATES_SQL} FROM ride_requests e {sql.join_as_of()})"
TRAINING_ROWS_SQL = f"SELECT label, a, b FROM {REQUESTS_SQL} WHERE label NOTNULL AND a NOTNULL AND b NOTNULL"


@pytest.fixture(params=["service", "odd"])
def data_dir(request, data_root, odd_dir) -> str:
    return str(data_root / "sf0.01") if request.param == "service" else odd_dir


def _duckdb_query_to_df(spark, data_dir: str, query: str) -> DataFrame:
    with connect_duckdb(data_dir) as connection:
        return spark.createDataFrame(connection.sql(query).to_arrow_table())


def _fit_newton_coefficients(df: DataFrame, ridge: float = 0.0) -> list[float]:
    """Fit the intercept and weights with Newton's method in NumPy, as a reference implementation."""
    labels, *features = df.select("label", "a", "b").toPandas().to_numpy(float).T
    inputs = np.column_stack([np.ones(len(labels)), *features])
    coefficients = np.zeros(3)
    penalty = np.diag([0, 2, 2]) * ridge
    for _ in range(30):
        probabilities = _predict_probability(coefficients, *features)
        hessian = (inputs.T * probabilities * (1 - probabilities)) @ inputs / len(
            labels
        ) + penalty
        coefficients -= np.linalg.solve(
            hessian,
            inputs.T @ (probabilities - labels) / len(labels) + penalty @ coefficients,
        )
    return coefficients.tolist()


def _predict_probability(coefficients: list[float], a, b):
    return 1 / (
        1 + np.exp(-(coefficients[0] + coefficients[1] * a + coefficients[2] * b))
    )


def _log_loss(labels, probabilities) -> float:
    return -np.mean(
        np.log(np.where(labels.astype(bool), probabilities, 1 - probabilities))
    )


def test_fitted_weights_match_reference_solver(spark, data_dir):
    train_df = _duckdb_query_to_df(spark, data_dir, TRAINING_ROWS_SQL)
    weight_rows = training.fit_completion_weights(spark, data_dir).collect()
    assert [row.term for row in weight_rows] == ["intercept", "conv_rate", "acc_rate"]
    assert [row.weight for row in weight_rows] == pytest.approx(
        _fit_newton_coefficients(train_df, ridge=0.0005), abs=1e-5
    )
    assert {row.training_rows for row in weight_rows} == {train_df.count()}


def test_holdout_log_loss_is_no_worse_than_baseline_regression(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    train_df, holdout_df = (
        _duckdb_query_to_df(
            spark,
            data_dir,
            f"SELECT label, a, b FROM {REQUESTS_SQL} WHERE label NOTNULL AND {predicate}",
        )
        for predicate in (
            f"event_timestamp < {sql.QUARTER_START}",
            f"event_timestamp >= {sql.QUARTER_START}",
        )
    )
    means = train_df.toPandas()[["a", "b"]].mean().to_dict()
    holdout_pdf = holdout_df.fillna(means).toPandas()
    baseline_probabilities = _predict_probability(
        _fit_newton_coefficients(train_df.fillna(means)), holdout_pdf.a, holdout_pdf.b
    )

    scored_pdf = (
        training.train_completion_model(spark, data_dir)
        .dropna(subset="completed")
        .toPandas()
    )
    loss = _log_loss(scored_pdf.completed, scored_pdf.probability)
    assert len(scored_pdf) == len(holdout_pdf) > 1000
    assert loss <= 1.001 * _log_loss(holdout_pdf.label, baseline_probabilities)
    assert loss < _log_loss(holdout_pdf.label, holdout_pdf.label.mean())


def test_every_holdout_request_gets_valid_probability(spark, odd_dir):
    scored_df = training.train_completion_model(spark, odd_dir)
    holdout_query = f"SELECT request_id, driver_id FROM ride_requests WHERE event_timestamp >= {sql.QUARTER_START}"
    valid_df = scored_df.where("probability > 0 AND probability < 1")
    assert_rows_equal(
        valid_df.select("request_id", "driver_id"),
        _duckdb_query_to_df(spark, odd_dir, holdout_query),
    )


def test_lookups_are_scored_only_when_online_rates_are_valid(spark, data_dir):
    coefficients = _fit_newton_coefficients(
        _duckdb_query_to_df(spark, data_dir, TRAINING_ROWS_SQL)
    )
    online_query = f"SELECT lookup_id, pos, {RATES_SQL} FROM online_lookups LEFT JOIN online_drivers f USING (driver_id)"
    expected = {
        (lookup_id, pos): (
            None
            if None in (a, b)
            else pytest.approx(_predict_probability(coefficients, a, b), abs=1e-5)
        )
        for lookup_id, pos, a, b in _duckdb_query_to_df(
            spark, data_dir, online_query
        ).collect()
    }
    scored_rows = training.score_online_lookups(spark, data_dir).collect()
    assert (
        len(scored_rows) == len(expected)
        and {row[:2]: row.probability for row in scored_rows} == expected
    )


@pytest.mark.parametrize(
    "job",
    [
        training.fit_completion_weights,
        training.train_completion_model,
        training.score_online_lookups,
    ],
)
def test_empty_tables_produce_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_single_class_training_data_produces_no_coefficients(spark):
    train_df = make_df(
        spark,
        [(True, 0.1, 0.2), (True, 0.3, 0.4), (False, math.nan, 0.5), (None, 0.5, 0.5)],
        SCHEMA,
    )
    model = fit_logistic(train_df, REFERENCES, "label", valid_range=(0, 1))
    assert (
        not model.saw_both_labels
        and model.training_rows == 2
        and model.terms(spark).count() == 0
    )


def test_fits_and_saves_model_with_separable_labels_and_constant_feature(
    spark, tmp_path
):
    train_df = make_df(
        spark, [(a > 0.5, a, 0.5) for a in (0.0, 0.2, 0.4, 0.6, 1.0)], SCHEMA
    )
    model = fit_logistic(train_df, REFERENCES, "label", valid_range=(0, 1), impute=True)
    model.save(spark, str(tmp_path / "model"))
    assert (
        LogisticModel.load(spark, str(tmp_path / "model")) == model
        and model.references == REFERENCES
    )
    for label, probability in train_df.select("label", model.probability()).collect():
        assert 0 < probability < 1 and probability == pytest.approx(
            float(label), abs=1e-6
        )


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(models, "_MAX_PASSES", 1)
    train_df = make_df(
        spark,
        [(0.1, False), (0.4, True), (0.6, False), (0.9, True)],
        "rate double, done boolean",
    )
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_logistic(train_df, ["stats:rate"], "done", valid_range=(0, 1))
