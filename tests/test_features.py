"""Tests for feature assembly and model input preprocessing."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.plans.features.assembly import (
    FORECAST_FEATURES,
    held_out_features,
    get_or_build_features,
    training_features,
)
from riskframe.plans.features.daily_rates import lagged_airport_rates
from riskframe.plans.features.rotations import previous_flight_delay
from riskframe.plans.modelling.inputs import MODEL_INPUTS, model_input
from riskframe.plans.reports.feature_checks import (
    CORRELATION_COLUMNS,
    feature_correlations,
)
from riskframe.plans.run import Run
from riskframe.statements import statement
from tests.awkward import generate_edge_case_tables, make_flight, write_tables
from tests.comparing import assert_matches_sql, run_reference_sql


@pytest.fixture(scope="module", params=["awkward", "sample"])
def folders(request):
    return request.getfixturevalue(request.param), request.getfixturevalue(
        f"{request.param}_output"
    )


@pytest.fixture(scope="module")
def features(spark, folders):
    return (
        get_or_build_features(Run(spark, *folders))
        .toPandas()
        .set_index("flight_key")
        .sort_index()
    )


def assert_prepared_from(prepared_pdf, input_pdf, train_pdf):
    """Assert that ``prepared_pdf`` is ``input_pdf`` imputed, encoded and scaled using ``train_pdf`` statistics."""
    numeric_columns = list(MODEL_INPUTS.numeric)
    carriers = sorted(
        set(train_pdf.op_carrier),
        key=lambda code: (-(train_pdf.op_carrier == code).sum(), code.encode()),
    )

    def impute_and_encode(flights_pdf):
        imputed_pdf = (
            flights_pdf[numeric_columns]
            .fillna(train_pdf[list(MODEL_INPUTS.mean_filled)].mean())
            .fillna(0)
        )
        return np.column_stack(
            [imputed_pdf, *(flights_pdf.op_carrier == code for code in carriers)]
        )

    stddevs = impute_and_encode(train_pdf).std(axis=0, ddof=1)
    expected = impute_and_encode(input_pdf) / np.where(stddevs > 1e-12, stddevs, np.inf)
    prepared_pdf = prepared_pdf.set_index("flight_key").sort_index()
    assert (
        prepared_pdf.index.equals(input_pdf.index)
        and (prepared_pdf.label == input_pdf.dep_del15).all()
    )
    assert np.allclose(
        np.column_stack(
            [prepared_pdf[numeric_columns], np.vstack(prepared_pdf.carrier_vec)]
        ),
        expected,
        1e-9,
        1e-12,
    )


def test_features_match_reference_sql(spark, folders):
    masked_forecasts = {
        name: F.when(F.col(name).isNotNull(), 0.0) for name in FORECAST_FEATURES
    }
    columns = run_reference_sql("exact_features", folders[0]).columns
    features_df = (
        get_or_build_features(Run(spark, *folders))
        .withColumns(masked_forecasts)
        .select(*columns)
    )
    assert_matches_sql(features_df, statement("exact_features"), folders[0])


@pytest.mark.parametrize("end", ["origin", "dest"])
def test_origin_and_dest_join_matching_airport_forecast(spark, folders, features, end):
    forecasts_pdf = spark.read.parquet(
        f"{folders[1]}/airport_delay_forecast"
    ).toPandas()
    expected = features.merge(
        forecasts_pdf, "left", left_on=[end, "flight_date"], right_on=["airport", "ds"]
    )
    actual = features[[f"{end}_forecast_trend", f"{end}_forecast_pred"]]
    assert np.allclose(actual, expected[["trend", "yhat"]], equal_nan=True)


def test_model_input_is_fitted_on_training_set(spark, folders, features):
    prepared_pdf = model_input(spark, folders[0], output_dir=folders[1]).toPandas()
    assert_prepared_from(prepared_pdf, features, features[features.split == "train"])


def test_feature_correlations_cover_complete_training_rows(spark, folders, features):
    complete_pdf = features.loc[
        features.split == "train", list(CORRELATION_COLUMNS)
    ].dropna()
    expected = complete_pdf.corr()
    pairs = feature_correlations(spark, folders[0], output_dir=folders[1]).collect()
    assert len(pairs) == 351
    for a, b, rows_used, *values in pairs:
        expected_corr = (
            None if pd.isna(expected[a][b]) else pytest.approx(expected[a][b], abs=1e-9)
        )
        assert a < b and rows_used == len(complete_pdf)
        assert values == (
            [None, expected_corr] if "forecast" in a + b else [expected_corr, None]
        )


def test_origins_unseen_in_training_are_dropped_unless_requested(
    spark, awkward, tmp_path
):
    split_counts = run_reference_sql("split_flights", awkward).groupby("split").size()
    assert (
        training_features(spark, awkward, output_dir=tmp_path).count()
        == split_counts["train"]
    )
    assert (
        held_out_features(spark, awkward, output_dir=tmp_path)
        .where("origin = 'NEW'")
        .isEmpty()
    )
    unfiltered_df = held_out_features(
        spark, awkward, output_dir=tmp_path, keep_unranked_origins=True
    )
    assert (
        unfiltered_df.count() == split_counts["test"]
        and unfiltered_df.where("origin = 'NEW'").first().pagerank_score is None
    )


def test_delay_propagates_only_within_recovery_time(spark, tmp_path):
    # The previous flight is due at 12:00. Each case is (its label, dest, arr_delay, next departure, expected flag).
    cases = [
        (1.0, "NYC", 30.0, 1400, 1),
        (1.0, "NYC", 29.9, 1400, 0),
        (1.0, "NYC", None, 1300, 1),
        (1.0, "NYC", 500.0, 1100, 0),
        (1.0, "NYC", -80.0, 1200, 1),
        (1.0, "SJU", 500.0, 1400, 0),
        (0.0, "NYC", 500.0, 1400, 0),
    ]
    flights = []
    for tail_num, (label, dest, arr_delay, departure, _) in enumerate(cases):
        outcome = {"dep_del15": label, "arr_delay": arr_delay}
        flights.append(
            make_flight(
                "2019-06-01", tail_num, "NYC", dest, tail_num=str(tail_num), **outcome
            )
        )
        flights.append(
            make_flight(
                "2019-06-01",
                tail_num,
                "NYC",
                "CHI",
                tail_num=str(tail_num),
                crs_dep_time=departure,
            )
        )
    flags = previous_flight_delay(
        spark,
        write_tables(tmp_path, {**generate_edge_case_tables(), "flights": flights}),
    )
    flags = [row.prev_flight_delayed for row in flags.orderBy("flight_key").collect()]
    assert flags[::2] == [0] * len(cases) and flags[1::2] == [
        case[-1] for case in cases
    ]


def test_lag_and_excluded_date_are_configurable(spark, tmp_path):
    labels_by_day = {
        "2019-06-01": [1, 0, 0, 0],
        "2019-06-02": [1, 1],
        "2019-06-03": [0],
        "2019-06-04": [0],
    }
    flights = [
        make_flight(day, n, "A", "B", dep_del15=label)
        for day in labels_by_day
        for n, label in enumerate(labels_by_day[day])
    ]
    input_dir = write_tables(tmp_path, {"flights": flights})

    def get_delay_rates(**settings):
        rows = lagged_airport_rates(spark, input_dir, **settings).collect()
        return {row.flight_date.day: row.origin_percent_delayed for row in rows}

    assert get_delay_rates() == {1: None, 2: None, 3: 0.25, 4: 1.0}
    assert get_delay_rates(lag_days=1, excluded_date=None) == {
        1: None,
        2: 0.25,
        3: 1.0,
        4: 0.0,
    }
    assert get_delay_rates(lag_days=1, excluded_date=date(2019, 6, 3)) == {
        1: None,
        2: 0.25,
        3: None,
        4: 0.0,
    }
