"""Test estimators against NumPy reference solutions, defining equations or known parameters."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fareloom.errors import ConvergenceError
from fareloom.operators.choice_math import invert_shares, rebatch_by_market
from fareloom.operators.fixed_effects import fit_two_way_effects
from fareloom.operators.mixed_logit import estimate_demand, discretize_standard_normal
from fareloom.plans.demand import estimation, fare_models, shares
from fareloom.plans.demand.sql import DEMAND_SHARES_SQL, RIVAL_INSTRUMENTS_SQL
from fareloom.plans.panel.fares import MARKET_QUARTER, PRODUCT_KEY, filter_fare_rows
from fareloom.plans.panel.hubs import build_hub_table
from fareloom.plans.panel.sql import (
    FARE_PANEL_SQL,
    FARE_ROWS_SQL,
    HUB_ROUTES_SQL,
    PRODUCT_KEY_SQL,
)
from fareloom.plans.supporting.sql import FUEL_QUARTERLY_SQL
from fareloom.sources.tables import literal_table
from tests.building import make_df
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples


@pytest.fixture(scope="module")
def products(data_dir):
    query = f"""
        FROM ({DEMAND_SHARES_SQL}) JOIN ({FARE_PANEL_SQL}) USING ({PRODUCT_KEY_SQL})
        JOIN ({RIVAL_INSTRUMENTS_SQL}) USING ({PRODUCT_KEY_SQL})
        LEFT JOIN ({FUEL_QUARTERLY_SQL}) USING (year, quarter)
    """
    return run_sql(data_dir, query).to_pandas()


@pytest.fixture(scope="module")
def complete(products):
    return products.dropna(subset=["mean_utility", "jet_fuel_qtr_avg", "mkt_distance"])


def predicted_shares(delta, mu, market_ids):
    exp_utilities = pd.DataFrame(np.exp(np.asarray(delta)[:, None] + mu))
    return (
        exp_utilities
        / (1 + exp_utilities.groupby(np.asarray(market_ids)).transform("sum"))
    ).mean(axis=1)


def test_hub_premium(spark, data_dir):
    query = f"""
        SELECT year, trips.passengers, ln(market_fare), 1 AS intercept,
               ln(nonstop_miles) AS ln_miles, n_connections, origin_is_hub, dest_is_hub,
               op_carrier IN ('WN', 'NK', 'F9', 'G4', 'SY', 'B6') AS is_lcc
        FROM ({FARE_ROWS_SQL}) AS trips
        JOIN ({HUB_ROUTES_SQL}) USING (year, quarter, op_carrier, origin, dest)
        WHERE nonstop_miles > 0 AND NOT isnan(nonstop_miles)
    """
    expected = []
    for year, trips in run_sql(data_dir, query).to_pandas().groupby("year"):
        weighted = trips.iloc[:, 2:].to_numpy(float) * np.sqrt(
            trips[["passengers"]].to_numpy()
        )
        coefficients, _, rank, _ = np.linalg.lstsq(weighted[:, 1:], weighted[:, 0])
        for term, coefficient in zip(
            trips.columns[3:], coefficients.tolist(), strict=True
        ):
            expected.append(
                (year, term, coefficient if rank == 6 else None, len(trips))
            )
    assert_same_rows(
        fare_models.run_hub_premium_regression(spark, data_dir), expected, 1e-7
    )


def test_collinear_regressors_yield_null_coefficients(spark):
    # Every trip starts at a hub, so origin_is_hub is collinear with the intercept.
    trips = [
        {
            "operating_carrier": carrier,
            "origin": "DEN",
            "dest": dest,
            "num_changes": n % 2,
        }
        | {"nonstop_miles": 100.0 + n**2, "market_fare": 50.0 + n}
        for n, (carrier, dest) in enumerate(
            [("UA", "ORD"), ("WN", "ORD"), ("WN", "DAL")] * 4
        )
    ]
    fares_df = filter_fare_rows(make_df(spark, "survey_markets", *trips))
    fit = fare_models.estimate_hub_premium(fares_df, build_hub_table(spark))
    assert to_sorted_tuples(fit.select("coefficient", "n_rows")) == [(None, 12)] * 6


def fit_two_stage_least_squares(sample, extra_regressors, extra_instruments):
    regressors = pd.DataFrame(
        {
            "intercept": 1.0,
            "price": sample.wtd_median_fare / 100,
            "n_connections": sample.n_connections,
            "distance": sample.mkt_distance / 1000,
            "is_lcc": sample.is_lcc,
        }
    )
    exogenous = regressors.assign(price=sample.jet_fuel_qtr_avg * sample.mkt_distance)
    instruments = exogenous.join(sample[extra_instruments]).to_numpy()
    regressors = regressors.assign(**extra_regressors)
    projected = instruments @ np.linalg.lstsq(instruments, regressors)[0]
    beta = np.linalg.lstsq(projected, sample.mean_utility)[0]
    variance = ((sample.mean_utility - regressors @ beta) ** 2).sum() / (
        len(sample) - len(beta)
    )
    std_errors = np.sqrt(variance * np.diag(np.linalg.inv(projected.T @ projected)))
    return [
        (*row, len(sample))
        for row in zip(regressors, beta.tolist(), std_errors.tolist(), strict=True)
    ]


def test_logit_demand(spark, data_dir, complete):
    expected = fit_two_stage_least_squares(complete, {}, [])
    assert_same_rows(estimation.run_logit_demand_iv(spark, data_dir), expected, 1e-7)

    small_sample_df = spark.createDataFrame(complete.head(5).assign(fuel_cost_iv=1.0))
    assert (
        to_sorted_tuples(estimation.fit_logit_demand(small_sample_df).drop("term"))
        == [(None, None, 5)] * 5
    )


def test_nested_logit_demand(spark, data_dir, complete):
    nesting_term = {"ln_within_share": np.log(complete.within_share)}
    count_instruments = ["n_own_other", "n_rival", "n_rival_nonstop", "n_rival_lcc"]
    expected = fit_two_stage_least_squares(complete, nesting_term, count_instruments)
    assert_same_rows(
        estimation.run_nested_logit_demand(spark, data_dir), expected, 1e-7
    )


def test_fixed_effects_match_dummy_regression_on_disconnected_design(spark):
    rng = np.random.default_rng(2)
    groups = rng.integers([0, 0], [12, 4], (50, 2)).tolist()
    groups += [[20, 8], [20, 9], [21, 9], [30, 10]]
    outcomes = rng.normal(size=len(groups))
    dummies = pd.get_dummies(pd.DataFrame(groups).astype(str)).to_numpy(float)
    fitted = dummies @ np.linalg.lstsq(dummies, outcomes)[0]
    rows = [(n, *groups[n], outcomes[n]) for n in range(len(groups))]
    input_df = literal_table(spark, rows, "id int, a int, b int, y double")
    fit = fit_two_way_effects(input_df, "y", ["a"], ["b"])
    assert_same_rows(fit.select("id", "fitted"), enumerate(fitted), 1e-6)
    with pytest.raises(ConvergenceError):
        fit_two_way_effects(input_df, "y", ["a"], ["b"], max_iterations=0)


def test_fare_residuals_have_zero_mean_per_group(spark, data_dir):
    fit = fare_models.run_fare_fixed_effects(spark, data_dir)
    expected = run_sql(
        data_dir,
        f"SELECT {PRODUCT_KEY_SQL}, ln(wtd_median_fare) FROM ({FARE_PANEL_SQL})",
    )
    assert_same_rows(fit.drop("fitted"), expected)
    pdf = fit.toArrow().to_pandas().eval("residual = ln_fare - fitted")
    for group_cols in (["market_id"], ["op_carrier", "year", "quarter"]):
        assert pdf.groupby(group_cols).residual.mean().abs().max() < 1e-8


def test_mean_utilities_reproduce_observed_shares(spark, data_dir, products):
    utilities = shares.run_mean_utility_inversion(spark, data_dir).toArrow().to_pandas()
    pdf = products.query("outside_share > 0").merge(
        utilities, "outer", list(PRODUCT_KEY)
    )
    mu = np.outer(pdf.wtd_median_fare, 0.002 * np.arange(-2, 3))
    market_ids = pdf.groupby(list(MARKET_QUARTER)).ngroup()
    np.testing.assert_allclose(
        predicted_shares(pdf.delta, mu, market_ids), pdf.share_x, 1e-10
    )


def test_unconverged_markets_are_logged(spark, products, caplog):
    input_df = spark.createDataFrame(
        products.query("outside_share > 0").nlargest(3, "share")
    )
    assert (
        to_sorted_tuples(shares.invert_mean_utilities(input_df, 0).select("delta"))
        == [(None,)] * 3
    )
    assert "3 products did not converge" in caplog.text


@pytest.mark.parametrize("outside_share", [0.9, 1e-3, 1e-9])
@pytest.mark.parametrize("spread", [0, 0.002, 0.02])
def test_inversion_handles_near_zero_outside_share_and_extreme_fares(
    outside_share, spread
):
    observed = np.array([0.7, 0.299, 0.001, 1.0]) * (1 - outside_share)
    mu = np.outer([20, 5000, 300, 5000], spread * np.arange(-2, 3))
    result = invert_shares(observed, mu, np.array([0, 3]))
    assert result.converged.all()
    np.testing.assert_allclose(
        predicted_shares(result.delta, mu, [0, 0, 0, 1]), observed, 1e-9
    )


def test_rebatching_keeps_each_market_in_one_batch():
    batches = [
        pd.DataFrame({"m": market_ids})
        for market_ids in ([1, 1, 2], [2], [2, 3, 4], [4])
    ]
    rebatched = [
        (batch.m.tolist(), offsets.tolist())
        for batch, offsets in rebatch_by_market(batches, ["m"])
    ]
    assert rebatched == [([1, 1], [0]), ([2, 2, 2, 3], [0, 3]), ([4, 4], [0])]


def test_demand_parameters_are_recovered_from_simulated_markets(spark):
    rng = np.random.default_rng(11)
    market_ids = np.repeat(np.arange(1500), 4)
    cost = rng.uniform(0, 3, len(market_ids))
    quality = rng.normal(0, 0.2, len(market_ids))
    price = 1 + cost + quality
    true_params = [1.0, -1.5, 0.6]
    mu = np.outer(price, true_params[2] * discretize_standard_normal(7))
    pdf = pd.DataFrame(
        {"market": market_ids, "intercept": 1.0, "price": price, "cost": cost}
    )
    pdf["share"] = predicted_shares(
        true_params[0] + true_params[1] * price + quality, mu, market_ids
    )
    pdf["cost_squared"] = cost**2
    pdf["rival_cost"] = pdf.groupby("market").cost.transform("sum") - cost
    nullable_rivals_expr = "CASE WHEN market > 0 THEN rival_cost END AS rivals"
    input_df = spark.createDataFrame(pa.Table.from_pandas(pdf)).selectExpr(
        "*", nullable_rivals_expr
    )

    regressors = ["intercept", "price"]
    instruments = ["intercept", "cost", "cost_squared", "rivals"]
    fit = estimate_demand(
        input_df, ["market"], regressors, instruments, first_range=0.1
    )
    assert fit.converged
    assert fit.n_rows == len(pdf) - 4
    assert max(fit.std_errors) < 0.05
    assert (
        np.abs(np.subtract(fit.coefficients, true_params))
        < 3 * np.array(fit.std_errors)
    ).all()
    assert estimate_demand(input_df, ["market"], regressors, instruments[:2]) is None
    single_pass_fit = estimate_demand(
        input_df, ["market"], regressors, instruments, 0.1, max_passes=1
    )
    assert (single_pass_fit.converged, single_pass_fit.coefficients[-1]) == (False, 0.1)


def test_random_coefficients_demand_uses_all_complete_cases(spark, data_dir, complete):
    estimates = (
        estimation.run_random_coefficients_demand(spark, data_dir).toArrow().to_pandas()
    )
    assert set(estimates.n_rows) == {len(complete)}
    assert np.isfinite(estimates.coefficient).all()
    assert (estimates.query("term != 'price_sd'").std_error > 0).all()
    is_significant = estimates.coefficient.abs() > 1.96 * estimates.std_error
    assert estimates.identified.tolist() == is_significant.tolist()
