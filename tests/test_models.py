"""Tests for ML model scoring coverage, holdout accuracy and data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.models.anomalies import score_anomalies
from ledgerloom.models.clusters import cluster_companies
from ledgerloom.models.liquidity import estimate_current_ratio, ratio_features
from ledgerloom.models.losses import score_loss_risk
from ledgerloom.models.revenue import forecast_revenue
from ledgerloom.models.sql import (
    CLUSTER_FEATURES,
    HELD_OUT_LOSSES,
    HELD_OUT_REVENUES,
    REPORTED_CURRENT_RATIOS,
)
from ledgerloom.schemas import BALANCE_SHEET, MEASURES, PERIOD_KEY
from ledgerloom.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    make_fact_rows,
    add_row_ids,
    collect_sorted_rows,
    run_sql,
    year_end,
)


@pytest.fixture(params=["small_dir", "large_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def facts_in(spark):
    return lambda tables_dir: read_table(spark, tables_dir, "financial_statements")


def median_abs_log_error(estimates, actuals):
    return np.median(np.abs(np.log(estimates / actuals)))


def auc(scores, labels):
    pairwise_diffs = scores[labels].to_numpy(float)[:, None] - scores[~labels].to_numpy(
        float
    )
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def test_revenue_forecast_outperforms_naive_baseline(facts_in, tables_dir):
    result = forecast_revenue(facts_in(tables_dir))
    scores_pdf = result.rows.toPandas()
    model_error = median_abs_log_error(
        scores_pdf.predicted_revenue, scores_pdf.actual_revenue
    )
    assert model_error <= 0.85 * median_abs_log_error(
        scores_pdf.previous_revenue, scores_pdf.actual_revenue
    )
    assert result.quality["model_error"] == pytest.approx(model_error, rel=0.05)


def test_loss_risk_outperforms_previous_outcome_and_constant_baselines(
    facts_in, tables_dir
):
    result = score_loss_risk(facts_in(tables_dir))
    scores_pdf = result.rows.toPandas()
    model_auc = auc(scores_pdf.loss_probability, scores_pdf.is_loss)
    assert model_auc > auc(scores_pdf.previous_loss, scores_pdf.is_loss)
    assert (
        (scores_pdf.loss_probability - scores_pdf.is_loss) ** 2
    ).mean() < scores_pdf.is_loss.var(ddof=0)
    assert result.quality["model_auc"] == pytest.approx(model_auc, abs=1e-3)


def test_ratio_estimates_halve_median_baseline_error(facts_in, tables_dir):
    labeled_pdf = estimate_current_ratio(facts_in(tables_dir)).rows.toPandas().dropna()
    baseline_error = median_abs_log_error(
        labeled_pdf.actual_ratio.median(), labeled_pdf.actual_ratio
    )
    assert (
        median_abs_log_error(labeled_pdf.estimated_ratio, labeled_pdf.actual_ratio)
        <= baseline_error / 2
    )


@pytest.mark.parametrize(
    "model, output, highest, sql",
    [
        (forecast_revenue, "predicted_revenue", 1e300, HELD_OUT_REVENUES),
        (score_loss_risk, "loss_probability", 1, HELD_OUT_LOSSES),
        (estimate_current_ratio, "estimated_ratio", 1e300, REPORTED_CURRENT_RATIOS),
    ],
    ids=["revenue", "losses", "liquidity"],
)
def test_model_scores_are_finite_on_edge_case_facts(
    facts_in, awkward_dir, model, output, highest, sql
):
    scores_df = model(facts_in(awkward_dir)).rows
    assert_matches_sql(scores_df.drop(output), sql, awkward_dir)
    assert all(
        0 < value <= highest for (value,) in collect_sorted_rows(scores_df, output)
    )


@pytest.mark.parametrize(
    "model, output",
    [(forecast_revenue, "predicted_revenue"), (score_loss_risk, "loss_probability")],
)
def test_scores_are_independent_of_holdout_values_and_row_order(
    facts_in, small_dir, model, output
):
    facts_df = facts_in(small_dir)
    scores_df = model(facts_df).rows
    holdout_df = scores_df.select(*PERIOD_KEY, F.lit(True).alias("held_out"))
    value = F.col("metric_value")
    factor = F.when(F.col("metric_name") == MEASURES["total_revenue"], 3).otherwise(-2)
    perturbed_df = facts_df.join(holdout_df, PERIOD_KEY, "left").withColumn(
        "metric_value", F.when(F.col("held_out"), value * factor).otherwise(value)
    )
    rescored_df = model(perturbed_df.repartition(5)).rows
    assert collect_sorted_rows(
        rescored_df, "company_id", output
    ) == collect_sorted_rows(scores_df, "company_id", output)


def test_ratio_features_exclude_target_period(table):
    ratios = {2021: 1, 2022: 500, 2023: 4}
    rows = [
        row
        for year, ratio in ratios.items()
        for row in make_fact_rows(
            1, year, BALANCE_SHEET, totalCurrentAssets=ratio, totalCurrentLiabilities=1
        )
    ]
    features_df = ratio_features(table("financial_statements", add_row_ids(rows)))
    (log_ratios,) = collect_sorted_rows(
        features_df.where("actual_ratio = 500"), "before", "after", "usual"
    )
    assert np.exp(log_ratios) == pytest.approx([1, 4, 2])


def test_models_handle_constant_metrics(table):
    metrics = dict.fromkeys(MEASURES.values(), 10)
    rows = [
        row
        for company_id in (1, 2)
        for year in range(2020, 2025)
        for statement in ("INCOME_STATEMENT", BALANCE_SHEET)
        for row in make_fact_rows(company_id, year, statement, **metrics)
    ]
    facts_df = table("financial_statements", add_row_ids(rows))
    assert set(
        collect_sorted_rows(forecast_revenue(facts_df).rows, "predicted_revenue")
    ) == {(10.0,)}
    assert set(
        collect_sorted_rows(score_loss_risk(facts_df).rows, "loss_probability")
    ) == {(0.0,)}
    assert set(
        collect_sorted_rows(estimate_current_ratio(facts_df).rows, "estimated_ratio")
    ) == {(1.0,)}
    assert collect_sorted_rows(cluster_companies(facts_df).members, "cluster_id") == [
        (0,),
        (0,),
    ]


def test_clustering_converges_with_low_within_cluster_variance(facts_in, tables_dir):
    clustering = cluster_companies(facts_in(tables_dir))
    members = collect_sorted_rows(clustering.members)
    features = collect_sorted_rows(run_sql(CLUSTER_FEATURES, tables_dir))
    assert [row[:2] for row in members] == [row[:2] for row in features]

    points = np.array([row[2:] for row in features])
    labels = np.array([row[2] for row in members])
    assert np.bincount(labels).tolist() == clustering.sizes
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    assert clustering.centres == pytest.approx(centroids)
    nearest_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.25 * (
        (points - points.mean(0)) ** 2
    ).sum()


def test_clustering_is_independent_of_partitioning(facts_in, small_dir):
    facts_df = facts_in(small_dir)
    original_df, repartitioned_df = (
        cluster_companies(df).members for df in (facts_df, facts_df.repartition(7))
    )
    assert collect_sorted_rows(original_df) == collect_sorted_rows(repartitioned_df)


def test_only_injected_anomalies_are_flagged_for_review(table):
    # Generate synthetic companies with stable metrics and inject a bad 2022 value into three.
    rng = np.random.default_rng(0)
    anomaly_factors = {
        (1, "totalRevenue"): 1_000,
        (2, "totalRevenue"): -1,
        (3, "costOfSales"): 0,
    }
    rows = []
    for company_id in range(1, 101):
        base_revenue = 10 ** rng.uniform(6, 11)
        for year in range(2019, 2025):
            revenue_ratios = {
                "totalRevenue": 1,
                "costOfSales": 0.6,
                "netIncome": rng.normal(0.04, 0.04),
            }
            for metric, ratio in revenue_ratios.items():
                factor = (
                    anomaly_factors.get((company_id, metric), 1) if year == 2022 else 1
                )
                value = int(base_revenue * ratio * factor * rng.uniform(0.9, 1.1))
                rows += make_fact_rows(company_id, year, **{metric: value})
    scores_df = score_anomalies(table("financial_statements", add_row_ids(rows)))
    assert scores_df.count() == 600
    flagged_rows = collect_sorted_rows(
        scores_df.where("needs_review"), *PERIOD_KEY, "metric_name"
    )
    assert flagged_rows == [
        (company_id, year_end(2022), metric) for company_id, metric in anomaly_factors
    ]


def test_anomaly_scores_are_finite_on_edge_case_facts(facts_in, awkward_dir):
    scores = np.array(
        collect_sorted_rows(score_anomalies(facts_in(awkward_dir)), "anomaly_score"),
        dtype=float,
    )
    assert scores.size and np.isfinite(scores).all()
