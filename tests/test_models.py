"""Tests for the models, evaluated on holdout data."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tallyhouse.models.demand import demand_forecast
from tallyhouse.models.disputes import dispute_risk, payment_drift
from tallyhouse.models.recommendations import product_recommendations
from tallyhouse.models.segments import buyer_segments
from tests.support import assert_same_rows, write_input_file, collect_rows, run_sql

CUTOFF = datetime(2024, 4, 15)
START_DATE = CUTOFF.date()
HOLDOUT_CAPTURES_SQL = (
    "FROM payments WHERE payment_kind = 'capture' AND paid_at >= '2024-04-15'"
)
PURCHASES_SQL = """
    SELECT DISTINCT account_id, product_id, placed_at < '2024-04-15'
    FROM checkouts JOIN checkout_lines USING (checkout_id)
    WHERE quantity > 0 AND account_id IS NOT NULL AND product_id IS NOT NULL"""
DAILY_UNITS_SQL = """
    SELECT product_id, placed_at::DATE, sum(quantity)::BIGINT
    FROM checkouts JOIN (SELECT DISTINCT * FROM checkout_lines) USING (checkout_id)
    WHERE quantity > 0 AND product_id IS NOT NULL GROUP BY ALL"""
BUYERS_SQL = """
    SELECT account_id, count(*), (SELECT max(placed_at)::DATE FROM checkouts) - max(placed_at)::DATE,
           coalesce(sum(units), 0)::BIGINT
    FROM checkouts
    LEFT JOIN (
        SELECT checkout_id, sum(quantity) AS units FROM (SELECT DISTINCT * FROM checkout_lines)
        WHERE quantity > 0 GROUP BY checkout_id
    ) USING (checkout_id)
    WHERE account_id IS NOT NULL GROUP BY account_id"""


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.65), ("sf0.1", 0.78)])
def test_dispute_risk_auc_and_calibration_on_holdout(spark, samples, scale, least_area):
    data_dir = str(samples / scale)
    risks = {
        payment_id: risk
        for payment_id, _, risk in collect_rows(dispute_risk(spark, data_dir))
    }
    labels = dict(
        collect_rows(
            run_sql(f"SELECT payment_id, disputed {HOLDOUT_CAPTURES_SQL}", data_dir)
        )
    )
    assert set(risks) == set(labels)
    negatives, positives = (
        np.array([risks[key] for key in labels if labels[key] == label])
        for label in (0, 1)
    )
    assert (positives[:, None] > negatives).mean() >= least_area
    labelled_scores = np.concatenate([negatives, positives])
    assert labelled_scores.mean() == pytest.approx(
        len(positives) / len(labelled_scores), abs=0.05
    )


def test_dispute_risk_scores_all_edge_case_captures_without_label_leakage(
    spark, awkward, awkward_rows, tmp_path
):
    scores = collect_rows(dispute_risk(spark, awkward, tmp_path / "store"))
    holdout = run_sql(
        f"SELECT DISTINCT payment_id, paid_at {HOLDOUT_CAPTURES_SQL}", awkward
    )
    assert_same_rows([row[:2] for row in scores], holdout)
    assert all(0 <= risk <= 1 for *_, risk in scores)
    assert list(tmp_path.glob("store/model-*/metadata"))
    relabelled = [
        row | {"disputed": 1} if row["paid_at"] >= CUTOFF else row
        for row in awkward_rows["payments"]
    ]
    new_scores = collect_rows(
        dispute_risk(spark, write_input_file(tmp_path, "payments", relabelled))
    )
    assert [row[2] for row in sorted(new_scores)] == pytest.approx(
        [row[2] for row in sorted(scores)], abs=1e-4
    )


@pytest.mark.parametrize(("label", "risk"), [(0, 0.0), (1, 1.0), (None, 0.0)])
def test_dispute_risk_falls_back_to_base_rate_without_both_classes(
    spark, tmp_path, label, risk
):
    capture = {
        "payment_kind": "capture",
        "paid_at": datetime(2024, 4, 1),
        "disputed": label,
    }
    train_rows = [capture | {"payment_id": n} for n in range(3)]
    write_input_file(
        tmp_path,
        "payments",
        [*train_rows, {"payment_id": 9, "payment_kind": "capture", "paid_at": CUTOFF}],
    )
    assert collect_rows(dispute_risk(spark, str(tmp_path))) == [(9, CUTOFF, risk)]


def test_payment_drift_flags_only_the_shifted_feature(spark, tmp_path):
    def make_capture(n):
        paid_at, factor = (CUTOFF, 8) if n % 2 else (datetime(2024, 4, 1), 1)
        return {
            "payment_id": n,
            "payment_kind": "capture",
            "paid_at": paid_at,
            "amount_cents": n // 2 * factor,
        }

    drift_df = payment_drift(
        spark, write_input_file(tmp_path, "payments", map(make_capture, range(400)))
    )
    psi_by_feature = dict(
        collect_rows(drift_df.select("input_name", "stability_index"))
    )
    assert psi_by_feature.pop("amount_cents") > 1
    assert list(psi_by_feature.values()) == pytest.approx([0] * 5)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_converge_with_low_inertia(spark, samples, scale):
    data_dir = str(samples / scale)
    rows = collect_rows(buyer_segments(spark, data_dir))
    assert_same_rows([row[:4] for row in rows], run_sql(BUYERS_SQL, data_dir))
    points, segments = np.log1p([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(5))
    distances = (
        (points[:, None] - [points[segments == n].mean(axis=0) for n in range(5)]) ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert distances[np.arange(len(rows)), segments].sum() <= 0.35 * (points**2).sum()


def test_segment_features_match_sql_on_edge_cases(spark, awkward):
    assert_same_rows(
        buyer_segments(spark, awkward).drop("segment_no"), run_sql(BUYERS_SQL, awkward)
    )


@pytest.mark.parametrize("n_kinds", [1, 3, 5, 6])
def test_segment_count_equals_distinct_buyer_profiles_up_to_k(spark, tmp_path, n_kinds):
    accounts = [
        account for account in range(3 * n_kinds) for _ in range(1 + account % n_kinds)
    ]
    checkouts = [
        {"checkout_id": n, "account_id": account, "placed_at": CUTOFF}
        for n, account in enumerate(accounts)
    ]
    write_input_file(tmp_path, "checkouts", checkouts)
    rows = collect_rows(
        buyer_segments(spark, write_input_file(tmp_path, "checkout_lines", []))
    )
    assert len({(row[1], row[4]) for row in rows}) == n_kinds
    assert {row[4] for row in rows} == set(range(min(n_kinds, 5)))


def get_validated_recommendations(spark, data_dir):
    """Return each buyer's recommendations, training purchases and holdout purchases.

    Asserts that each list is complete, consecutively ranked and excludes products the buyer already purchased.
    """
    train = defaultdict(set)
    holdout = defaultdict(set)
    recs = defaultdict(list)
    for account, product, is_train in collect_rows(run_sql(PURCHASES_SQL, data_dir)):
        (train if is_train else holdout)[account].add(product)
    for account, rank, product in sorted(
        collect_rows(product_recommendations(spark, data_dir))
    ):
        recs[account].append(product)
        assert rank == len(recs[account])
    sold_products = set().union(*train.values())
    assert set(recs) <= set(train)
    for account, purchased in train.items():
        assert set(recs[account]) <= sold_products - purchased
        assert (
            len(set(recs[account]))
            == len(recs[account])
            == min(5, len(sold_products - purchased))
        )
    return recs, train, holdout


@pytest.mark.parametrize(("scale", "least_gain"), [("sf0.01", 0.9), ("sf0.1", 1.1)])
def test_recommendation_hit_rate_against_popularity_baseline(
    spark, samples, scale, least_gain
):
    recs, train, holdout = get_validated_recommendations(spark, str(samples / scale))
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        account: [p for p in best_sellers if p not in purchased][:5]
        for account, purchased in train.items()
    }
    hits, baseline_hits = (
        sum(not holdout[a].isdisjoint(predicted[a]) for a in train)
        for predicted in (recs, baseline)
    )
    assert hits >= least_gain * baseline_hits


def test_recommendations_are_independent_of_holdout_and_partitioning(
    spark, awkward, awkward_rows, tmp_path, request
):
    recs, *_ = get_validated_recommendations(spark, awkward)
    write_input_file(
        tmp_path,
        "checkouts",
        [row for row in awkward_rows["checkouts"] if row["placed_at"] < CUTOFF],
    )
    request.getfixturevalue("as_if_large")
    assert (
        get_validated_recommendations(
            spark,
            write_input_file(
                tmp_path, "checkout_lines", awkward_rows["checkout_lines"]
            ),
        )[0]
        == recs
    )


def test_co_purchases_are_counted_regardless_of_product_id_distance(spark, tmp_path):
    # Two groups buy 30 products each, with interleaved ids. The last account of each lacks its group's last product.
    purchases = {
        account: [p for p in range(60) if p % 2 == account % 2] for account in range(12)
    }
    purchases |= {account: purchases[account][:-1] for account in (10, 11)} | {
        12: [1],
        13: [58],
    }
    placed_at = datetime(2024, 4, 1)
    write_input_file(
        tmp_path,
        "checkouts",
        [
            {"checkout_id": a, "account_id": a, "placed_at": placed_at}
            for a in purchases
        ],
    )
    lines = [
        {"checkout_id": a, "line_no": p, "product_id": p, "quantity": 1}
        for a in purchases
        for p in purchases[a]
    ]
    recs, *_ = get_validated_recommendations(
        spark, write_input_file(tmp_path, "checkout_lines", lines)
    )
    assert (recs[10][0], recs[11][0]) == (58, 59)
    assert [product % 2 for product in recs[12] + recs[13]] == [1] * 5 + [0] * 5


def test_recommends_remaining_products_when_almost_all_are_purchased(spark, tmp_path):
    purchases = {1: range(58), 2: range(60), 3: [0], 4: range(1, 58)}
    placed_at = datetime(2024, 4, 1)
    write_input_file(
        tmp_path,
        "checkouts",
        [
            {"checkout_id": a, "account_id": a, "placed_at": placed_at}
            for a in purchases
        ],
    )
    lines = [
        {"checkout_id": a, "line_no": p, "product_id": p, "quantity": 1}
        for a in purchases
        for p in purchases[a]
    ]
    recs, *_ = get_validated_recommendations(
        spark, write_input_file(tmp_path, "checkout_lines", lines)
    )
    assert (sorted(recs[1]), recs[2], sorted(recs[4])) == ([58, 59], [], [0, 58, 59])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, samples, scale):
    data_dir = str(samples / scale)
    actuals = Counter(
        {
            (product, day): units
            for product, day, units in collect_rows(run_sql(DAILY_UNITS_SQL, data_dir))
        }
    )
    forecast = {
        (product, day): units
        for product, day, units in collect_rows(
            demand_forecast(spark, data_dir, START_DATE)
        )
    }
    error = sum((units - actuals[key]) ** 2 for key, units in forecast.items())
    naive_error = sum(
        (actuals[product, day - timedelta(days=7)] - actuals[product, day]) ** 2
        for product, day in forecast
    )
    assert error < 0.75 * naive_error
    assert sum(forecast.values()) == pytest.approx(
        sum(actuals[key] for key in forecast), rel=0.2
    )


def test_forecast_tracks_weekly_seasonality_and_level_shift(spark, tmp_path):
    weekly_pattern = [1, 1, 1, 1, 2, 5, 0]
    checkouts = [
        {"checkout_id": n, "placed_at": CUTOFF + timedelta(days=n)}
        for n in range(-56, 7)
    ]
    # Product 1 has stable demand. Product 3 replaced product 2 three weeks before the cutoff.
    lines = [
        {
            "checkout_id": n,
            "line_no": product,
            "product_id": product,
            "quantity": 10 * weekly_pattern[n % 7],
        }
        for n in range(-56, 7)
        for product in (1, 2 if n < -21 else 3)
    ]
    write_input_file(tmp_path, "checkouts", checkouts)
    rows = collect_rows(
        demand_forecast(
            spark,
            write_input_file(tmp_path, "checkout_lines", lines + lines[:9]),
            START_DATE,
        )
    )
    assert len(rows) == 21
    for product, day, units in rows:
        assert units == pytest.approx(
            0 if product == 2 else 10 * weekly_pattern[(day - START_DATE).days], abs=0.5
        )


def test_forecast_is_independent_of_holdout_and_partitioning(
    spark, awkward, awkward_rows, tmp_path, request
):
    forecast = collect_rows(demand_forecast(spark, awkward, START_DATE))
    sold_products = {
        product
        for product, day, _ in collect_rows(run_sql(DAILY_UNITS_SQL, awkward))
        if day < START_DATE
    }
    assert Counter(product for product, *_ in forecast) == dict.fromkeys(
        sold_products, 7
    )
    write_input_file(
        tmp_path,
        "checkouts",
        [row for row in awkward_rows["checkouts"] if row["placed_at"] < CUTOFF],
    )
    write_input_file(tmp_path, "checkout_lines", awkward_rows["checkout_lines"])
    request.getfixturevalue("as_if_large")
    assert_same_rows(demand_forecast(spark, str(tmp_path), START_DATE), forecast)


def test_forecast_defaults_to_week_after_last_checkout_for_all_sold_products(
    spark, awkward
):
    [(last_day,)] = collect_rows(
        run_sql("SELECT max(placed_at)::DATE FROM checkouts", awkward)
    )
    sold_products = {
        product for product, *_ in collect_rows(run_sql(DAILY_UNITS_SQL, awkward))
    }
    expected = [
        (product, last_day + timedelta(days=n))
        for product in sold_products
        for n in range(1, 8)
    ]
    assert_same_rows(demand_forecast(spark, awkward).drop("expected_units"), expected)


def test_forecast_for_new_product_is_close_to_actual_sales_rate(spark, tmp_path):
    # Product 0 has sold 10 units a day for five days, product 1 10 a day for eight weeks, and the others 5 a day.
    write_input_file(
        tmp_path,
        "checkouts",
        [
            {"checkout_id": n, "placed_at": CUTOFF + timedelta(days=n)}
            for n in range(-56, 0)
        ],
    )
    lines = [
        {
            "checkout_id": n,
            "line_no": product,
            "product_id": product,
            "quantity": 10 if product < 2 else 5,
        }
        for n in range(-56, 0)
        for product in range(0 if n >= -5 else 1, 40)
    ]
    forecast = collect_rows(
        demand_forecast(spark, write_input_file(tmp_path, "checkout_lines", lines))
    )
    assert [units for product, _, units in forecast if product < 2] == pytest.approx(
        [10] * 14, abs=1
    )
