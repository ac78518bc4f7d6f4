"""Validate models and sketches against brute-force results, optimality conditions or held-out data."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from pricewright.functions.sql import with_columns
from pricewright.models import (
    attribute_prices,
    bootstrap,
    controls,
    customers,
    forecast,
    optimum,
    robust,
)
from pricewright.operators.cleaning import clean_products
from pricewright.operators.sales import weighted_sales
from pricewright.operators.spelling import (
    _generate_match_patterns,
    category_spelling_fixes,
)
from pricewright.queries import elasticity, inputs, market, modelling, reports
from pricewright.queries.definitions import build_sql_definition
from pricewright.settings import DEFAULTS
from tests import by_hand
from tests.awkward_tables import awkward_tables, write_tables
from tests.support import (
    assert_matches_sql,
    feed,
    frame,
    collect_as_dict,
    collect_rows,
    make_sales_df,
    connect_duckdb,
)

DEMAND_SCHEMA = (
    "product_id string, category string, current_price double, current_units bigint, "
    "elasticity double, cliff_price double"
)
CROSS_EFFECTS_SCHEMA = (
    "product_id string, other_product_id string, cross_elasticity double"
)


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables())


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def run_sql_definition(folder: str, name: str) -> pd.DataFrame:
    result = connect_duckdb(folder).execute(build_sql_definition(name))
    return pd.DataFrame(
        result.fetchall(), columns=[column[0] for column in result.description]
    )


def assert_near_rank(estimate: float, values: pd.Series, quantile: float) -> None:
    ordered = np.sort(values)
    low = max(1, math.floor((quantile - 0.01) * len(ordered)))
    high = math.ceil((quantile + 0.01) * len(ordered))
    assert np.isclose(ordered[low - 1 : high], estimate, rtol=1e-12).any()


def test_approximate_price_bounds_are_within_one_percentile(spark, folder):
    prices = run_sql_definition(folder, "master_view").groupby("product_id").price
    rows = collect_rows(elasticity.approx_price_bounds(spark, folder))
    assert {row[0]: row[1] for row in rows} == prices.size().to_dict()
    for product, _, *estimates in rows:
        for estimate, quantile in zip(estimates, (0.05, 0.5, 0.95), strict=True):
            assert_near_rank(estimate, prices.get_group(product), quantile)


def test_approximate_market_quartiles_are_within_one_percentile(spark, folder):
    prices = (
        pd.read_parquet(f"{folder}/competitor_pricing.parquet")
        .query("0 < price < inf")
        .dropna(subset="ts")
    )
    means = prices.groupby(
        [prices.ts.dt.strftime("%Y-%m-01"), "competitor_product_id"], dropna=False
    ).price.mean()
    rows = collect_rows(market.approx_market_quartiles(spark, folder))
    assert {str(row[0]): row[1] for row in rows} == means.groupby(
        level=0
    ).size().to_dict()
    for month, _, *estimates in rows:
        for estimate, quantile in zip(estimates, (0.25, 0.5, 0.75), strict=True):
            assert_near_rank(estimate, means[str(month)], quantile)


def test_distinct_counts_from_merged_sketches_are_within_tolerance(spark, folder):
    sales = run_sql_definition(folder, "master_view").dropna(subset="order_ts")
    monthly_sales = sales.groupby(
        ["category", sales.order_ts.dt.to_period("M").dt.start_time.dt.date]
    )
    groups = {("total", None, None): sales}
    groups |= {
        ("category", category, None): rows
        for category, rows in sales.groupby("category")
    }
    groups |= {("month", *key): rows for key, rows in monthly_sales}
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(reports.approx_distinct_customers(spark, folder))
    }
    assert estimates.keys() == groups.keys()
    for key, rows in groups.items():
        assert estimates[key][0] == len(rows)
        assert estimates[key][1:] == pytest.approx(
            (rows.user_id.nunique(), rows.order_id.nunique()), rel=0.04, abs=1
        )


def test_spelling_fixes_match_all_pairs_comparison(spark, tmp_path):
    rng = random.Random(4)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", "a", "B", "é", "\U0001f600"])
                + text[index + rng.randrange(2) :]
            )
        return text

    lengths = (1, 3, 8, 40, 41, 42, 300)
    originals = ["".join(rng.choices("ab c", k=length)) for length in lengths]
    catalogue = [
        {"product_id": str(i), "category": add_typos(rng.choice(originals))}
        for i in range(200)
    ]
    folder = write_tables(tmp_path, {"product_metadata": catalogue})
    fixes = category_spelling_fixes(inputs.load_clean_tables(spark, folder).products)
    assert_matches_sql(fixes, connect_duckdb(folder), "category_spelling_fixes")


def test_pattern_count_scales_near_linearly_with_long_common_prefix(spark):
    def count_patterns(num_labels: int) -> int:
        path = "concat(repeat('food > snacks > ', 20), left(md5(string(id)), 12))"
        df = spark.range(num_labels).selectExpr(
            f"{path} AS category", f"{path} AS text", "1 products", "1 standing"
        )
        return _generate_match_patterns(df).count()

    assert count_patterns(4000) < min(5.5 * count_patterns(1000), 4000 * 150)


def test_robust_regression_converges_to_zero_huber_loss_gradient(
    spark, awkward, either_plan
):
    sales = run_sql_definition(awkward, "trim_price_outliers").groupby("product_id")
    fits = modelling.robust_demand_curve(spark, awkward).collect()
    eligible_products = {
        product
        for product, rows in sales
        if len(rows) >= 18 and rows.price.nunique() > 1
    }
    assert {fit.product_id for fit in fits} == eligible_products
    for fit in fits:
        x, y = np.log(
            sales.get_group(fit.product_id)[["price", "quantity"]].to_numpy(float).T
        )
        residual = y - fit.intercept - fit.elasticity * x
        clipped_residual = np.clip(residual, -0.5, 0.5)
        assert fit.sale_rows == len(x)
        assert fit.total_loss == pytest.approx(
            np.sum(clipped_residual * (residual - clipped_residual / 2))
        )
        assert (
            abs(clipped_residual.mean()) < 1e-4
            and abs(np.mean(clipped_residual * (x - x.mean()) / x.std())) < 1e-4
        )


def test_robust_regression_resists_bulk_order_outliers(spark):
    inliers = [(price, 64 // price) for price in (1, 2, 4, 8)] * 20
    fits = robust.robust_demand_curve(
        make_sales_df(spark, exact=inliers, bulk=[*inliers, *[(8, 5000)] * 3])
    )
    slopes = collect_as_dict(fits, "product_id", "elasticity")
    assert slopes == {"exact": pytest.approx(-1), "bulk": pytest.approx(-1, abs=0.05)}
    assert collect_as_dict(fits, "product_id", "total_loss")["exact"] == 0


def test_seasonal_elasticity_matches_dummy_variable_regression(spark, folder):
    bounds = run_sql_definition(folder, "trimmed_sales")[
        ["product_id", "category", "p5", "p95"]
    ].drop_duplicates()
    weekly = (
        run_sql_definition(folder, "weekly_product_demand")
        .merge(bounds)
        .query("p5 <= median_price <= p95")
    )
    expected = {}
    for category, rows in weekly.groupby("category"):
        dummies = pd.get_dummies(
            rows[["product_id", "week_start"]].astype(str)
        ).to_numpy(float)
        log_values = np.log(rows[["median_price", "units"]].to_numpy(float))
        x, y = (log_values - dummies @ np.linalg.lstsq(dummies, log_values)[0]).T
        slope = pytest.approx(x @ y / (x @ x), abs=1e-6) if x @ x >= 0.01 else None
        expected[category] = (rows.product_id.nunique(), len(rows), slope)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert {
        row[0]: row[1:]
        for row in collect_rows(modelling.seasonal_category_elasticity(session, folder))
    } == expected


def generate_random_sales(rng: np.random.Generator, size: int) -> np.ndarray:
    """Return (price, quantity) pairs sorted by price, with many tied prices and a few bulk orders."""
    price = np.sort(rng.choice([7.0, 8.5, 9.0, 10.0, 10.0, 10.0, 12.0, 14.0], size))
    bulk_multiplier = rng.choice([1, 20], size, p=[0.99, 0.01])
    return np.column_stack([price, (1 + rng.poisson(25 / price)) * bulk_multiplier])


def test_resamples_draw_from_observed_sales_and_match_reference_estimates(spark):
    rng = np.random.default_rng(0)
    products = {
        f"p{size}": generate_random_sales(rng, size)
        for size in (18, 23, 60, 400, 50_000)
    }
    sales = make_sales_df(
        spark,
        **{
            name: [(p, int(q)) for p, q in rows.tolist()]
            for name, rows in products.items()
        },
    )
    # Give one sale a weight large enough to span several slices.
    sales = with_columns(sales, weight="if(order_id = 'p400-0000200', 5000L, 1L)")
    products["p400"] = np.repeat(
        products["p400"], np.where(np.arange(400) == 200, 5000, 1), axis=0
    )
    seeds = dict(
        collect_rows(bootstrap._build_slices(sales, 0, DEFAULTS), "product_id", "seed")
    )

    expected = {}
    for name, rows in products.items():
        slice_indices = range(math.ceil(len(rows) / bootstrap.SALES_PER_SLICE))
        counts = np.hstack(
            [
                bootstrap.resample_slice(seeds[name], len(rows), i, 100).counts
                for i in slice_indices
            ]
        )
        assert (
            counts.sum(axis=1) == len(rows)
        ).all() and counts.var() == pytest.approx(1, abs=0.15)
        expected |= {
            (name, n): by_hand.elasticity(np.repeat(rows, row, axis=0))
            for n, row in enumerate(counts)
        }
    estimates = collect_rows(
        bootstrap.resampled_estimates(sales, 100, 0),
        "product_id",
        "resample",
        "elasticity",
    )
    expected = {key: value for key, value in expected.items() if value is not None}
    assert {row[:2]: row[2] for row in estimates} == pytest.approx(expected, abs=1.1e-4)


def test_intervals_match_reference_bootstrap_and_are_deterministic(spark, either_plan):
    rng = np.random.default_rng(0)
    products = {
        f"p{size}": generate_random_sales(rng, size)
        for size in (10, 25, 90, 700, 8 * bootstrap.SALES_PER_SLICE)
    }
    sales = make_sales_df(
        spark,
        **{
            name: [(p, int(q)) for p, q in rows.tolist()]
            for name, rows in products.items()
        },
    )
    intervals = sorted(bootstrap.elasticity_intervals(sales).collect())
    assert intervals == sorted(
        bootstrap.elasticity_intervals(sales.repartition(3)).collect()
    )
    assert len(intervals) == len(products) - 1
    for interval in intervals:
        rows = products[interval.product_id]
        draws = (
            by_hand.elasticity(rows[np.sort(rng.integers(len(rows), size=len(rows)))])
            for _ in range(1000)
        )
        limits = np.quantile(
            [draw for draw in draws if draw is not None], [0.01, 0.12, 0.88, 0.99]
        )
        assert (
            limits[0] <= interval.lower_bound <= limits[1]
            and limits[2] <= interval.upper_bound <= limits[3]
        )
        classes = np.digitize(
            abs(np.linspace(interval.lower_bound, interval.upper_bound, 500)),
            DEFAULTS.class_cuts,
        )
        assert interval.class_stable == (len(set(classes)) == 1)


def solve_prices_by_bisection(products: pd.DataFrame) -> pd.Series:
    """Compute the optimal prices for one category by bisection on its shadow price."""
    price = products.current_price
    units = products.current_units
    slope = products.elasticity

    def compute_price_changes(shadow_price: float) -> pd.Series:
        unconstrained = -(1 + slope) / (2 * slope) - shadow_price / (2 * price)
        upper_bound = (0.88 * products.cliff_price / price - 1).clip(0, 0.2)
        return np.minimum(np.maximum(unconstrained, -0.2), upper_bound).where(
            (slope < 0) & (price > 0), 0
        )

    target = np.clip(
        units * slope @ compute_price_changes(0),
        -0.05 * units.sum(),
        0.05 * units.sum(),
    )
    low, high = -1e7, 1e7
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if units * slope @ compute_price_changes(mid) < target
            else (low, mid)
        )
    return price * (1 + compute_price_changes(high))


def test_constrained_optimum_matches_shadow_price_bisection(spark, either_plan):
    rng = random.Random(6)
    slopes = {
        "cut": (-3, -1.5),
        "raise": (-0.9, -0.3),
        "balanced": (-1.02, -0.98),
        "mixed": (-3, 1),
        "fixed": (0, 1),
    }
    rows = [
        ("free", "mixed", 0.0, 50, -2.0, 0.0),
        ("numb", "mixed", 9.0, 50, -0.0001, 18.0),
    ]
    # This category meets its volume limit exactly when every product is at a price bound.
    rows += [
        ("up", "edge", 10.0, 700, -0.5, 99.0),
        ("down", "edge", 30.0, 50, -2.0, 99.0),
    ]
    rows += [("still", "edge", 5.0, 250, 0.0, 99.0)]
    for i in range(300):
        category = rng.choice(list(slopes))
        price = rng.choice([9.99, rng.uniform(1, 300)])
        units = rng.randint(1, 900)
        slope = rng.uniform(*slopes[category])
        rows.append(
            (str(i), category, price, units, slope, price * rng.uniform(0.9, 2))
        )
    demand = frame(spark, DEMAND_SCHEMA, rows)
    categories = demand.toPandas().set_index("product_id").groupby("category")
    expected = pd.concat(
        solve_prices_by_bisection(products) for _, products in categories
    ).to_dict()
    prices = collect_as_dict(
        optimum.constrained_price_optimum(demand), "product_id", "optimal_price"
    )
    assert prices == pytest.approx(expected, rel=1e-9)


def test_joint_prices_match_or_outperform_grid_search(spark):
    demand = [
        ("a", "", 10.0, 100, -1.3, 50.0),
        ("b", "", 12.0, 80, -1.2, 15.0),
        ("c", "", 8.0, 90, -1.4, 50.0),
    ]
    demand += [
        ("rising", "", 5.0, 70, 0.4, 50.0),
        ("unaffected", "", 5.0, 70, -1.25, 50.0),
    ]
    effects = {
        ("a", "b"): 0.3,
        ("b", "a"): 0.2,
        ("b", "c"): 0.25,
        ("c", "b"): -0.6,
        ("rising", "a"): 0.2,
    }
    names = [row[0] for row in demand]
    result = optimum.joint_assortment_prices(
        frame(spark, DEMAND_SCHEMA, demand),
        frame(
            spark,
            "product_id string, group_id string, group_size bigint",
            [(name, "a", 5) for name in names],
        ),
        frame(
            spark,
            CROSS_EFFECTS_SCHEMA,
            [(*pair, effect) for pair, effect in effects.items()],
        ),
    )
    solution = result.toPandas().set_index("product_id").loc[names]

    price, units, slope = (
        np.array([row[column] for row in demand]) for column in (2, 3, 4)
    )
    elasticity_matrix = np.diag(slope) + np.array(
        [[max(0, effects.get((a, b), 0)) for b in names] for a in names]
    )

    def compute_revenue(price_changes: np.ndarray) -> np.ndarray:
        return (
            price
            * (1 + price_changes)
            * units
            * (1 + price_changes @ elasticity_matrix.T)
        ).sum(axis=-1)

    axes = [np.linspace(-0.2, upper_bound, 61) for upper_bound in (0.2, 0.1, 0.2)]
    grid = np.stack(np.meshgrid(*axes, [0], [-0.1]), axis=-1).reshape(-1, 5)
    changes = solution.joint_price.to_numpy() / price - 1
    assert solution.expected_revenue.sum() == pytest.approx(compute_revenue(changes))
    assert (
        compute_revenue(changes)
        >= compute_revenue(grid).max()
        > compute_revenue(solution.standalone_price.to_numpy() / price - 1)
    )
    assert (changes >= -0.2).all() and (
        changes <= np.array([0.2, 0.1, 0.2, 0, 0.2]) + 1e-12
    ).all()


def test_joint_prices_respect_guardrails_without_reducing_group_revenue(spark, folder):
    solution = modelling.joint_assortment_prices(spark, folder).toPandas()
    assert (
        set(solution.product_id)
        == set(run_sql_definition(folder, "substitute_product_groups").product_id)
        != set()
    )
    rows = solution.merge(
        run_sql_definition(folder, "pricing_signals")[["product_id", "cliff_price"]]
    )
    ceiling = (0.88 * rows.cliff_price).clip(
        rows.current_price, 1.2 * rows.current_price
    )
    assert rows.joint_price.between(
        0.8 * rows.current_price - 1e-9, ceiling + 1e-9
    ).all()
    gains = (
        (rows.expected_revenue - rows.current_price * rows.current_units)
        .groupby(rows.group_id)
        .sum()
    )
    assert (gains >= -1e-6).all()


def test_attribute_price_model_halves_baseline_error_without_target_leakage(
    spark, sample
):
    rows = (
        modelling.attribute_price_model(spark, sample)
        .toPandas()
        .set_index("product_id")
        .sort_index()
    )
    train, test = (
        np.log(rows[rows.data_split == split].iloc[:, 1:])
        for split in ("train", "test")
    )
    assert len(test) >= 50 and (rows.predicted_price > 0).all()
    baseline_error = abs(test.median_price - train.median_price.mean()).mean()
    assert abs(test.median_price - test.predicted_price).mean() < 0.5 * baseline_error

    tables = inputs.load_clean_tables(spark, sample)
    perturbed = with_columns(
        weighted_sales(tables), price="price * if(product_id RLIKE '[05]$', 2, 1)"
    )
    refit = collect_as_dict(
        attribute_prices.attribute_price_model(perturbed, tables.products),
        "product_id",
        "predicted_price",
    )
    assert refit == pytest.approx(rows.predicted_price.to_dict(), rel=1e-9)


def test_attribute_price_model_retains_predictive_features_among_noise_features(spark):
    noise_tags = ",".join(f"filler{i}" for i in range(4200))
    catalogue = [
        {"product_id": f"p{n}", "ingredient_tags": f"kind{n // 10}"} for n in range(300)
    ]
    catalogue += [
        {"product_id": f"long{n}x", "ingredient_tags": noise_tags} for n in range(12)
    ]
    sales = make_sales_df(
        spark,
        **{row["product_id"]: [(5 + n // 10, 1)] for n, row in enumerate(catalogue)},
    )
    products = clean_products(feed(spark, "product_metadata", catalogue))
    test = (
        attribute_prices.attribute_price_model(sales, products)
        .where("data_split = 'test'")
        .toPandas()
    )
    actual = np.log(test.median_price)
    predicted = np.log(test.predicted_price)
    assert (
        len(test) == 60
        and abs(actual - predicted).mean() < 0.2 * abs(actual - actual.mean()).mean()
    )


def test_regional_controls_satisfy_optimality_conditions(spark, folder):
    sales = run_sql_definition(folder, "master_view").dropna(
        subset=["order_ts", "state"]
    )
    sales = sales.assign(
        state=sales.state.str.lower().str.replace("\t", ""),
        week=sales.order_ts.dt.to_period("W"),
    )
    fits = dict(
        list(
            modelling.regional_test_controls(spark, folder)
            .toPandas()
            .groupby(["category", "test_state"])
        )
    )
    assert fits
    for category, rows in sales.query("state != ''").groupby("category"):
        units = rows.pivot_table("quantity", "week", "state", "sum", fill_value=0)
        normalized_units = (units / units.mean()).loc[:, (units > 0).sum() >= 18]
        for state in normalized_units if normalized_units.shape[1] > 1 else ():
            fit = fits.pop((category, state)).set_index("control_state").sort_index()
            differences = normalized_units.drop(columns=state).sub(
                normalized_units[state], axis=0
            )
            gradient = (
                differences.T @ (differences @ fit.weight) / len(differences)
                + 0.01 * fit.weight
            )
            assert fit.weight.min() >= 0 and fit.weight.sum() == pytest.approx(1)
            assert [*fit.fit_loss.unique(), gradient.min()] == pytest.approx(
                [gradient @ fit.weight] * 2
            )
    assert not fits


def test_control_weights_cancel_opposite_errors_and_exclude_poorly_matched_state():
    weights, loss = controls.solve_control_weights(
        np.array([[1.0, -1], [-1, 1], [30, 30]]), ridge=1e-6
    )
    assert weights == pytest.approx([0.5, 0.5, 0], abs=1e-6) and loss == pytest.approx(
        0.5e-6
    )


def test_persona_model_outperforms_majority_class_baseline_without_data_leakage(
    spark, sample
):
    rows = modelling.predict_persona(spark, sample).toPandas().set_index("user_id")
    train, test = (rows[rows.data_split == split] for split in ("train", "test"))
    baseline_accuracy = (test.known_persona == train.known_persona.mode()[0]).mean()
    assert len(test) >= 200 and set(rows.predicted_persona) <= set(train.known_persona)
    assert (
        test.known_persona == test.predicted_persona
    ).mean() > baseline_accuracy + 0.3

    tables = inputs.load_clean_tables(spark, sample)
    relabelled = tables.consumers.selectExpr(
        "user_id", "if(user_id RLIKE '[05]$', 'other', persona) AS persona"
    )
    refit = customers.predict_persona(tables.transactions, tables.products, relabelled)
    assert (
        collect_as_dict(refit, "user_id", "predicted_persona")
        == rows.predicted_persona.to_dict()
    )

    perturbed = with_columns(
        tables.transactions, price="price * if(user_id RLIKE '[05]$', 3, 1)"
    )
    non_test = customers.predict_persona(
        perturbed, tables.products, tables.consumers
    ).where("user_id NOT RLIKE '[05]$'")
    assert (
        collect_as_dict(non_test, "user_id", "predicted_persona").items()
        <= rows.predicted_persona.to_dict().items()
    )


def test_predictions_exist_for_edge_case_rows(spark, awkward):
    prices = modelling.attribute_price_model(spark, awkward).toPandas()
    assert (
        len(prices) == len(awkward_tables()["product_metadata"])
        and prices.predicted_price.between(1e-9, 1e9).all()
    )
    personas = collect_as_dict(
        modelling.predict_persona(spark, awkward), "user_id", "predicted_persona"
    )
    assert personas.keys() == set(
        run_sql_definition(awkward, "clean_transactions").user_id.dropna()
    ) and all(personas.values())


def test_products_with_identical_attributes_get_mean_log_price(spark):
    catalogue = clean_products(
        feed(
            spark,
            "product_metadata",
            [{"product_id": name} for name in ("a", "b", "unsold")],
        )
    )
    predicted = attribute_prices.attribute_price_model(
        make_sales_df(spark, a=[(2, 1)], b=[(8, 1)]), catalogue
    )
    assert [row.predicted_price for row in predicted.collect()] == pytest.approx(
        [4, 4, 4]
    )


def test_segments_are_compact_clusters_of_expected_features(spark, folder):
    sales = run_sql_definition(folder, "trimmed_sales")
    sales["relative"] = sales.price / sales.groupby("product_id").price.transform(
        "mean"
    )
    expected = sales.groupby("user_id").agg(
        {"price": "size", "quantity": "mean", "relative": "mean"}
    )
    rows = (
        modelling.customer_price_segments(spark, folder)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    assert list(rows.index) == list(expected.index)
    assert rows.iloc[:, :3].to_numpy() == pytest.approx(expected.to_numpy())

    features = np.column_stack(
        [np.log(rows.sale_rows), np.log(rows.avg_quantity), rows.price_index]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(rows.segment_no) == set(range(5))
    centroids = np.array(
        [features[rows.segment_no == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == rows.segment_no
    ).mean() >= 0.95
    assert ((features - centroids[rows.segment_no]) ** 2).sum() <= 0.55 * (
        features**2
    ).sum()


def test_forecast_outperforms_naive_last_week_baseline(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = modelling.weekly_demand_forecast(spark, folder).toPandas()
    weekly = run_sql_definition(folder, "weekly_product_demand")
    history = weekly[weekly.week_start < modelling.FIRST_FORECAST_WEEK]
    last_week = (
        history[history.week_start == history.week_start.max()]
        .set_index("product_id")
        .units
    )
    assert rows.groupby("product_id").size().to_dict() == dict.fromkeys(
        history.product_id, 8
    )
    assert (rows.merge(weekly, how="left").units.fillna(0) == rows.actual_units).all()
    assert rows.forecast_units.sum() == pytest.approx(rows.actual_units.sum(), rel=0.2)
    naive = rows.product_id.map(last_week).fillna(0)
    assert ((rows.forecast_units - rows.actual_units) ** 2).mean() < (
        (naive - rows.actual_units) ** 2
    ).mean()


def test_forecast_applies_prior_year_seasonality_and_ignores_future_data(spark):
    start = date(2025, 11, 3)
    weeks = [
        ("steady", week, 30 if -54 <= week < -45 else 10) for week in range(-120, 0)
    ]
    weeks += [
        ("new", -1, 6),
        ("retired", -100, 9),
        ("steady", 0, 10**6),
        ("future", 1, 5),
    ]
    rows = [
        (product, start + timedelta(weeks=week), units)
        for product, week, units in weeks
    ]
    weekly = frame(spark, "product_id string, week_start date, units bigint", rows)
    products = weekly.selectExpr("product_id", "'Bars' AS category").distinct()
    result = forecast.weekly_demand_forecast(weekly, products, start, horizon=1)
    forecasts = collect_as_dict(result, "product_id", "forecast_units")
    assert (
        forecasts.keys() == {"steady", "new", "retired"} and forecasts["retired"] == 0
    )
    assert 20 < forecasts["steady"] < 30 and forecasts["new"] == pytest.approx(
        0.6 * forecasts["steady"]
    )
