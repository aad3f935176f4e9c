"""Model tests: output rows, accuracy on held-out data and absence of data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecourt.models import anomalies, costs, fitting, forecast, next_visit, segments
from forecourt.models.effects import station_week_effects
from forecourt.observations import read_observations
from forecourt.schema import VISIT_KEYS
from forecourt.statements import expand_statement_refs
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    make_typed_df,
    make_observation,
)

# A Monday inside the held-out period.
CUTOFF_DATE = date(2022, 3, 7)


@pytest.fixture(scope="module")
def observations(spark, data_dir):
    return read_observations(spark, data_dir)


@pytest.fixture(scope="module")
def ask(data_dir):
    db = connect_duckdb(data_dir)
    return lambda sql: collect_rows(db.sql(expand_statement_refs(sql)))


def loss(predicted: pd.Series, actual: pd.Series, power: int) -> float:
    assert np.isfinite(predicted).all() and (predicted > 0).all()
    return ((predicted / actual - 1).abs().clip(upper=0.2) ** power).mean()


def assert_reported_metrics(spark, folder, **metrics) -> None:
    report = spark.read.parquet(f"{folder}/report").first()
    assert {name: report[name] for name in metrics} == pytest.approx(metrics, rel=1e-3)


def increase_price_from(observations, column: str, start_date: date):
    """Increase the price in `column` by one third for rows on or after `start_date`."""
    factor = F.when(F.col("collected_on") >= start_date, 4 / 3).otherwise(1)
    return observations.withColumn(column, F.col(column) * factor)


def test_next_price_model_beats_last_price_baseline(spark, observations, ask, tmp_path):
    result_df = next_visit.backtest_prices(observations, str(tmp_path))
    expected = ask("""
        SELECT station_id, product, collected_on, sale_price, prev_sale_price FROM {{daily_prices}}
        WHERE year(collected_on) >= 2022 AND prev_sale_price IS NOT NULL""")
    assert_same_rows(result_df.drop("predicted_price"), expected)
    pdf = result_df.toPandas()
    model_loss = loss(pdf.predicted_price, pdf.sale_price, 2)
    baseline_loss = loss(pdf.prev_sale_price, pdf.sale_price, 2)
    assert model_loss <= 0.85 * baseline_loss
    assert_reported_metrics(
        spark, tmp_path, loss=model_loss, baseline_loss=baseline_loss
    )


def test_change_classifier_meets_auc_threshold(spark, observations, ask, tmp_path):
    result_df = next_visit.backtest_changes(observations, str(tmp_path))
    expected = ask(
        """
        SELECT station_id, product, collected_on, collected_on - prev_collected_on,
               sale_price <> prev_sale_price
        FROM {{daily_prices}} WHERE year(collected_on) >= 2022 AND prev_sale_price IS NOT NULL"""
    )
    assert_same_rows(result_df.drop("change_probability"), expected)
    pdf = result_df.toPandas()
    assert pdf.change_probability.between(0, 1).all()
    mean_rank = pdf.change_probability.rank()[pdf.changed].mean()
    auc = (mean_rank - (pdf.changed.sum() + 1) / 2) / (~pdf.changed).sum()
    assert auc >= 0.64
    assert_reported_metrics(spark, tmp_path, auc=auc)


def test_visit_features_do_not_leak_same_day_or_future_prices(observations):
    def build_features(df):
        visits_df = next_visit.build_visit_features(df).where(
            F.col("collected_on") <= CUTOFF_DATE
        )
        feature_cols = [*next_visit.PRICE_FEATURES, *next_visit.CHANGE_FEATURES]
        return visits_df.select(*VISIT_KEYS, "anchor", *feature_cols)

    perturbed_df = increase_price_from(observations, "sale_price", CUTOFF_DATE)
    assert_same_rows(build_features(perturbed_df), build_features(observations))


def test_cost_model_beats_constant_ratio_baseline_without_leakage(
    spark, observations, ask, tmp_path
):
    result_df = costs.backtest_costs(observations, f"{tmp_path}/first")
    visits_sql = """
        SELECT station_id, product, collected_on, min(sale_price) AS sale,
               min(purchase_price) FILTER (purchase_price > 0) AS cost
        FROM {{priced_rows}} WHERE station_id IS NOT NULL GROUP BY ALL"""
    expected = ask(f"FROM ({visits_sql}) WHERE year(collected_on) >= 2022")
    assert_same_rows(result_df.drop("estimated_purchase"), expected)
    [(ratio,)] = ask(
        f"SELECT median(cost / sale) FROM ({visits_sql}) WHERE year(collected_on) < 2022"
    )
    pdf = result_df.toPandas()
    model_loss = loss(pdf.estimated_purchase, pdf.purchase_price, 1)
    baseline_loss = loss(pdf.sale_price * ratio, pdf.purchase_price, 1)
    assert model_loss <= 0.9 * baseline_loss
    assert_reported_metrics(
        spark, tmp_path / "first", loss=model_loss, baseline_loss=baseline_loss
    )

    perturbed_df = increase_price_from(observations, "purchase_price", date(2022, 1, 1))
    rerun_df = costs.backtest_costs(perturbed_df, f"{tmp_path}/second")
    assert_same_rows(rerun_df.drop("purchase_price"), result_df.drop("purchase_price"))


def test_forecast_beats_naive_baseline_without_leakage(
    spark, observations, ask, tmp_path
):
    result_df = forecast.backtest_weekly_forecast(observations, f"{tmp_path}/first")
    expected = ask("""
        WITH weeks AS (
            SELECT state, product, week_start, median(sale_price) AS price
            FROM {{priced_rows}} WHERE state IS NOT NULL GROUP BY ALL)
        FROM weeks LEFT JOIN (SELECT * REPLACE (week_start - 7 AS week_start) FROM weeks)
        USING (state, product, week_start) WHERE week_start >= DATE '2022-01-03'""")
    assert_same_rows(result_df.drop("forecast_next"), expected)
    pdf = result_df.toPandas()
    model_loss = loss(pdf.forecast_next, pdf.actual_next, 2)
    baseline_loss = loss(pdf.current_price, pdf.actual_next, 2)
    assert model_loss <= 0.98 * baseline_loss
    assert_reported_metrics(
        spark, tmp_path / "first", loss=model_loss, baseline_loss=baseline_loss
    )

    perturbed_df = increase_price_from(observations, "sale_price", CUTOFF_DATE)
    rerun_df = forecast.backtest_weekly_forecast(perturbed_df, f"{tmp_path}/second")
    before_cutoff = F.col("week_start") < CUTOFF_DATE
    assert_same_rows(
        *(df.where(before_cutoff).drop("actual_next") for df in (rerun_df, result_df))
    )


@pytest.mark.parametrize(
    "backtest",
    [
        next_visit.backtest_prices,
        next_visit.backtest_changes,
        costs.backtest_costs,
        forecast.backtest_weekly_forecast,
    ],
)
def test_models_return_valid_predictions_without_training_data(
    spark, tmp_path, backtest
):
    rows = [
        make_observation("03/01/2022"),
        make_observation("10/01/2022", "45"),
        make_observation("17/01/2022"),
        make_observation(None, "0"),
    ]
    predictions = [
        row[-1]
        for row in collect_rows(backtest(make_typed_df(spark, *rows), str(tmp_path)))
    ]
    assert predictions and all(0 < prediction < 100 for prediction in predictions)


def test_station_week_effects(spark, rough_dir, rough_db):
    weekly_min_sql = """
        SELECT station_id, product, week_start, ln(min(sale_price)) AS y
        FROM {{daily_prices}} GROUP BY ALL"""
    pdf = rough_db.sql(expand_statement_refs(weekly_min_sql)).df()
    week_keys = [pdf["product"], pdf.week_start]
    series_keys = [pdf.station_id, pdf["product"]]
    station_effect = 0
    for _ in range(10):
        week_effect = (pdf.y - station_effect).groupby(week_keys).transform("mean")
        station_effect = (pdf.y - week_effect).groupby(series_keys).transform("mean")
    expected = (
        np.exp(station_effect).groupby(series_keys).agg(["size", "first"]).reset_index()
    )
    assert_same_rows(
        station_week_effects(spark, rough_dir), expected.itertuples(index=False)
    )


def test_segments_have_low_inertia_and_match_saved_centroids(
    spark, observations, ask, tmp_path
):
    result_df = segments.segment_stations(
        segments.station_traits(observations), str(tmp_path)
    )
    assert_same_rows(result_df.drop("segment"), ask("{{station_traits}}"))
    pdf = result_df.toPandas()
    features = pdf[list(segments.SEGMENT_FEATURES)]
    scaled = ((features - features.mean()) / features.std(ddof=0)).add_prefix("scaled_")
    residuals = scaled - scaled.groupby(pdf.segment).transform("mean")
    assert set(pdf.segment) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= 0.55 * (scaled**2).to_numpy().sum()

    centroids = (
        spark.read.parquet(f"{tmp_path}/centres").toPandas().set_index("segment")
    )
    nearest_segment = scaled.apply(
        lambda point: ((centroids - point) ** 2).sum(axis=1).idxmin(), axis=1
    )
    assert (nearest_segment == pdf.segment).all()


def test_fewer_stations_than_segments(spark, tmp_path):
    features_df = spark.createDataFrame(
        [("1", 1.0, 0.5, 0.0)], ["station_id", *segments.SEGMENT_FEATURES]
    )
    assert collect_rows(segments.segment_stations(features_df, str(tmp_path))) == [
        ("1", 1.0, 0.5, 0.0, 0)
    ]


def test_injected_typos_rank_above_consistently_expensive_station(spark):
    rng, rows = np.random.default_rng(3), []
    typo_factors = {
        ("2", "GASOLINA", 5): 10,
        ("4", "ETANOL", 0): 0.1,
        ("7", "GNV", 11): 1.2,
    }
    for station, product, week in pd.MultiIndex.from_product(
        [list("0123456789"), ["GASOLINA", "ETANOL", "GNV"], range(20)]
    ):
        base_price = (6 if station == "0" else 4) * 1.01**week * rng.normal(1, 0.005)
        price = f"{base_price * typo_factors.get((station, product, week), 1):.3f}"
        day = f"{CUTOFF_DATE + timedelta(weeks=week):%d/%m/%Y}"
        rows.append(make_observation(day, price, station_id=station, product=product))
    isolated_row = make_observation(
        "01/01/2020", "4", station_id="alone", city=None, state=None
    )
    deviations_df = anomalies.compute_price_deviations(
        make_typed_df(spark, *rows, isolated_row, isolated_row, make_observation(None))
    )
    ranked_df = anomalies.rank_anomalies(
        deviations_df, anomalies.fit_tail_distributions(deviations_df)
    )
    top_df = ranked_df.where("review_rank <= 3").select(*VISIT_KEYS)
    assert_same_rows(
        top_df, [(s, p, CUTOFF_DATE + timedelta(weeks=w)) for s, p, w in typo_factors]
    )


def test_anomaly_scores_cover_all_prices_and_rank_tenfold_errors_first(
    spark, data_dir, ask
):
    pdf = anomalies.price_anomaly_scores(spark, data_dir).toPandas()
    [(valid_count,)] = ask("SELECT count(station_id) FROM {{priced_rows}}")
    assert pdf.row_count.sum() == valid_count
    assert list(pdf.review_rank) == list(
        pdf.anomaly_score.rank(method="min", ascending=False)
    )
    assert (pdf.review_rank[pdf.sale_price > 20] <= len(pdf) / 100).all()


def test_fitting_uses_only_input_rows_and_handles_empty_or_single_class_data(spark):
    df = spark.range(1, 4).toDF("x")
    label = 2 * F.col("x") + 10
    model = fitting.fit_regression(df, ["x"], label)
    assert (model.coefficients[0], model.intercept) == pytest.approx((2, 10), rel=1e-4)
    for class_label in (False, True):
        model = fitting.fit_classifier(df, ["x"], F.lit(class_label))
        assert fitting.predict(model, df, ["x"]).first().probability[1] == class_label
    assert fitting.fit_regression(df.limit(0), ["x"], label) is None
    assert fitting.predict(None, df, ["x"]).first().prediction == 0


def test_roc_auc_distinguishes_close_probabilities(spark):
    rows = [(0.5, False), (0.5 + 1e-9, True), (0.9, True), (0.9, False)]
    predictions_df = spark.createDataFrame(
        rows, "change_probability double, changed boolean"
    )
    assert collect_rows(next_visit.compute_roc_auc(predictions_df)) == [(4, 2.5 / 4)]
