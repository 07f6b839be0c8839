"""Test that models beat simple baselines on holdout data, avoid data leakage, and handle edge-case inputs."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderloom.models import DEFAULT_CUTOFF, linear
from orderloom.models.delivery import (
    delivery_days_estimate,
    late_delivery_risk,
    build_purchase_facts,
)
from orderloom.models.demand import category_demand_forecast, forecast_demand
from orderloom.models.features import point_in_time_features
from orderloom.models.freight import fit_freight_rates
from orderloom.models.recommendations import product_recommendations, recommend
from orderloom.models.segments import RFM_COLUMNS, customer_segments, with_segments
from orderloom.models.sentiment import review_text_low_score
from orderloom.models.topics import review_complaint_topics
from orderloom.plans.tables import open_tables
from tests.comparing import assert_same_rows, fetch_rows, get_shuffle_write_metric
from tests.made_up import generate_edge_case_tables, write_tables

PREDICTIONS = {
    late_delivery_risk: ("late_probability", 1),
    delivery_days_estimate: ("predicted_days", math.inf),
    review_text_low_score: ("low_probability", 1),
    category_demand_forecast: ("forecast_items", math.inf),
    customer_segments: ("segment", 4),
    product_recommendations: ("rank", 10),
    review_complaint_topics: ("month_share", 1),
}


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_late_delivery_risk_ranks_late_orders_higher_and_is_calibrated(
    spark, large_sample_dir
):
    labeled = late_delivery_risk(spark, large_sample_dir).dropna().toPandas()
    assert compute_roc_auc(labeled.is_late, labeled.late_probability) > 0.78
    assert labeled.late_probability.mean() == pytest.approx(
        labeled.is_late.mean(), abs=0.02
    )


def test_delivery_days_estimate_beats_median_baseline(spark, large_sample_dir):
    labeled = delivery_days_estimate(spark, large_sample_dir).dropna().toPandas()
    median_query = f"SELECT median(delivery_days) FROM silver_orders WHERE purchase_date < '{DEFAULT_CUTOFF}'"
    [(median,)] = fetch_rows(large_sample_dir, median_query)
    assert (labeled.predicted_days - labeled.delivery_days).abs().mean() < 0.8 * (
        median - labeled.delivery_days
    ).abs().mean()


def test_review_text_predicts_low_scores(spark, large_sample_dir):
    labeled = (
        review_text_low_score(spark, large_sample_dir)
        .dropna(subset="is_low")
        .toPandas()
    )
    assert compute_roc_auc(labeled.is_low, labeled.low_probability) > 0.88


def test_forecast_beats_eight_week_mean_baseline(spark, large_sample_dir):
    forecast = category_demand_forecast(spark, large_sample_dir).toPandas()
    mean_query = "SELECT category_english, count(*) / 8 FROM gold_fact_order_items"
    mean_query += (
        " WHERE purchase_date BETWEEN '2024-08-05' AND '2024-09-29' GROUP BY ALL"
    )
    baseline = forecast.category_english.map(
        dict(fetch_rows(large_sample_dir, mean_query))
    ).fillna(0)
    assert (forecast.forecast_items - forecast.actual_items).abs().sum() < (
        baseline - forecast.actual_items
    ).abs().sum()


def test_segments_are_compact_and_converged(spark, large_sample_dir):
    customers = customer_segments(spark, large_sample_dir).toPandas()
    log_rfm = np.log1p(customers[list(RFM_COLUMNS)].clip(lower=0).astype(float))
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.revenue.is_monotonic_increasing
    )
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() > 0.98
    assert (
        squared_distances[customers.index, customers.segment].sum()
        < 0.35 * (features.to_numpy() ** 2).sum()
    )


def test_recommendations_exclude_past_purchases_and_beat_best_sellers(
    spark, large_sample_dir
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, purchase_date in fetch_rows(
        large_sample_dir,
        "SELECT customer_unique_id, product_id, purchase_date FROM gold_fact_order_items "
        "JOIN silver_customers USING (customer_id)",
    ):
        if customer and product and purchase_date:
            (train if purchase_date < DEFAULT_CUTOFF else holdout)[customer].add(
                product
            )
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommended = defaultdict(set)
    for customer, _, product in product_recommendations(
        spark, large_sample_dir
    ).collect():
        recommended[customer].add(product)

    assert recommended.keys() == train.keys()
    assert all(
        len(items - train[customer]) == 10 and items <= buyer_counts.keys()
        for customer, items in recommended.items()
    )
    hits = baseline_hits = 0
    for customer in train.keys() & holdout.keys():
        baseline = [
            product
            for product in best_sellers[: len(train[customer]) + 10]
            if product not in train[customer]
        ]
        hits += bool(recommended[customer] & holdout[customer])
        baseline_hits += bool(holdout[customer].intersection(baseline[:10]))
    assert hits > 1.5 * baseline_hits


def test_recommends_all_unpurchased_products_when_few_remain(spark):
    rows = [("collector", f"o{n}", f"p{n:02}") for n in range(30)] + [
        ("fan", f"f{n}", f"p{n:02}") for n in range(25)
    ]
    rows += [("other", "x", "p30"), ("other", "y", "p31")]
    purchases = spark.createDataFrame(
        rows, "customer_unique_id string, order_id string, product_id string"
    )
    result = recommend(
        purchases.withColumn(
            "category_english", F.when(F.col("product_id") < "p05", "books")
        )
    )
    recommended = defaultdict(list)
    for customer, _, product in sorted(result.collect()):
        recommended[customer].append(int(product[1:]))
    assert recommended == {
        "collector": [30, 31],
        "fan": [*range(25, 32)],
        "other": [*range(10)],
    }


def test_topics_are_phrases_unique_to_complaints(spark, tmp_path):
    # Synthetic review comments.
    scored_texts = {
        "A caixa chegou aberta": "1",
        "O prazo ESTOUROU": "2",
        "o prazo estourou e a caixa chegou aberta": "1",
    }
    scored_texts |= {
        "Sem mais": "1",
        "Tudo certo, sem mais": "5",
        "O produto é ótimo sem mais": "5",
    }
    reviews = [
        {"review_id": str(i), "review_score": score, "review_comment_message": text}
        | {"review_creation_date": datetime(2024, 1 + i % 2, 1)}
        for text, score in scored_texts.items()
        for i in range(6)
    ]
    result = review_complaint_topics(
        spark, write_tables(tmp_path, {"raw_reviews": reviews})
    )
    topics = [
        ("caixa chegou aberta", 6, 1.0, 12, 0.5),
        ("prazo estourou", 6, 1.5, 12, 0.5),
        (None, 3, 1.0, 12, 0.25),
    ]
    assert_same_rows(
        result,
        [(month, *topic) for month in ("2024-01", "2024-02") for topic in topics],
    )


def test_rare_topic_is_detected_with_negation_preserved(spark, tmp_path):
    # Synthetic review comments.
    scored_texts = (
        [("A peça não encaixa", "1")] * 3
        + [("Ruim, a tampa não encaixa", "1")] * 3
        + [("Não veio", "1")] * 900
    )
    scored_texts += [("A peça é boa, a tampa também. Veio logo", "5")] * 300
    reviews = [
        {"review_id": str(i), "review_score": score, "review_comment_message": text}
        for i, (text, score) in enumerate(scored_texts)
    ]
    result = review_complaint_topics(
        spark, write_tables(tmp_path, {"raw_reviews": reviews})
    )
    assert_same_rows(
        result.select("theme", "reviews"), [("nao encaixa", 6), ("nao veio", 900)]
    )


@pytest.mark.parametrize("length", [9, 12, 300])
def test_long_complaint_yields_one_topic_regardless_of_surrounding_words(
    spark, tmp_path, length
):
    # Synthetic review comments. Every fourth word of the complaint is too short to begin or end a phrase.
    words = [
        "de" if i % 4 == 2 else f"que{chr(97 + i % 26)}{chr(97 + i // 26)}"
        for i in range(length)
    ]
    complaint = " ".join(words)
    scored_texts = [(complaint, "1")] * 12 + [
        (f"olha {complaint}", "1"),
        (f"{complaint} mesmo", "2"),
    ] * 5
    scored_texts += [("olha mesmo que bom", "5")] * 20
    reviews = [
        {"review_id": str(i), "review_score": score, "review_comment_message": text}
        for i, (text, score) in enumerate(scored_texts)
    ]
    result = review_complaint_topics(
        spark, write_tables(tmp_path, {"raw_reviews": reviews})
    )
    assert_same_rows(result.select("theme", "reviews"), [(complaint, 22)])


def test_features_use_only_events_strictly_before_purchase(spark, tmp_path):
    purchase_times = {
        "a": "01-01",
        "b": "01-10",
        "twin": "01-10",
        "c": "04-09",
        "d": "04-09 00:00:01",
    }
    orders = [
        {
            "order_id": order_id,
            "customer_id": order_id,
            "order_purchase_timestamp": f"2024-{purchased_at}",
        }
        for order_id, purchased_at in purchase_times.items()
    ]
    orders[0] |= {
        "order_delivered_customer_date": "2024-01-10",
        "order_estimated_delivery_date": "2024-01-10",
    }
    # The second review is older than the first, and the third has no score.
    reviews = [
        ("5", 5, datetime(2024, 1, 6)),
        ("1", 4, datetime(2024, 1, 7)),
        (None, 8, datetime(2024, 4, 9)),
    ]
    tables = {
        "raw_orders": orders,
        "raw_order_items": [
            {"order_id": order_id, "seller_id": "s"}
            for order_id in [*purchase_times, "a"]
        ],
        "raw_customers": [
            {"customer_id": key, "customer_unique_id": "u"}
            for key in ("a", "b", "twin", "c")
        ],
        "raw_reviews": [
            {
                "order_id": "a",
                "review_score": score,
                "review_answer_timestamp": answered_at,
            }
            | {"review_creation_date": datetime(2024, 1, day)}
            for score, day, answered_at in reviews
        ],
    }
    assert_same_rows(
        point_in_time_features(spark, write_tables(tmp_path, tables)).drop(
            "seller_id", "purchased_at"
        ),
        [
            ("a", 0, 0, None, None, 0),
            ("b", 1, 0, None, 5.0, 1),
            ("twin", 1, 0, None, 5.0, 1),
            ("c", 3, 1, 100.0, 5.0, 3),
            ("d", 4, 0, None, None, None),
        ],
    )


def test_recommendations_match_brute_force_ranking(spark, configured):
    rng = random.Random(3)
    baskets = {
        f"o{n}": (f"u{n % 150}", {0, *rng.sample(range(1, 60), 3)}) for n in range(400)
    }
    category = {product: [None, "a", "b"][product % 3] for product in range(60)}
    products_by_customer = defaultdict(set)
    for customer, products in baskets.values():
        products_by_customer[customer] |= products
    buyer_counts = Counter(
        product for products in products_by_customer.values() for product in products
    )
    category_totals = {
        name: sum(buyer_counts[p] for p in buyer_counts if category[p] == name)
        for name in "ab"
    }
    cooccurrences = Counter(
        (p, q) for _, products in baskets.values() for p in products for q in products
    )
    assert sum(cooccurrences[0, q] >= 2 for q in buyer_counts) > 40

    def score_candidate(source, candidate):
        terms = [12 * buyer_counts[candidate] / buyer_counts.total()]
        terms += [cooccurrences[source, candidate] / (buyer_counts[source] + 10)] * (
            cooccurrences[source, candidate] >= 2
        )
        if category[source] and category[source] == category[candidate]:
            terms.append(buyer_counts[candidate] / category_totals[category[candidate]])
        return sum(math.ceil(1e6 * term) for term in terms)

    expected = []
    for customer, purchased in products_by_customer.items():
        ranked = sorted(
            buyer_counts.keys() - purchased,
            key=lambda q: (
                -max(score_candidate(p, q) for p in purchased),
                -buyer_counts[q],
                q,
            ),
        )
        expected += [
            (customer, rank, f"p{product:02}")
            for rank, product in enumerate(ranked[:10], 1)
        ]
    rows = [
        (customer, order, f"p{p:02}", category[p])
        for order, (customer, products) in baskets.items()
        for p in products
    ]
    schema = "customer_unique_id string, order_id string, product_id string, category_english string"
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(recommend(spark.createDataFrame(rows, schema)), expected)


def make_sample_purchases(spark):
    """Return purchases for 300 customers, each buying one to five of 40 products."""
    rng = random.Random(4)
    purchases = [
        (customer, product)
        for customer in range(300)
        for product in rng.sample(range(40), 1 + customer % 5)
    ]
    rows = [
        (f"u{customer}", f"o{customer}", f"p{product}", [None, "a", "b"][product % 3])
        for customer, product in purchases
    ]
    schema = "customer_unique_id string, order_id string, product_id string, category_english string"
    return spark.createDataFrame(rows, schema)


def test_recommend_does_not_shuffle_one_row_per_candidate(spark):
    assert (
        get_shuffle_write_metric(recommend(make_sample_purchases(spark)), "Records")
        < 2 * 300 * 10
    )


def test_recommendations_are_unchanged_when_purchase_history_exceeds_per_row_limit(
    spark, monkeypatch
):
    expected = recommend(make_sample_purchases(spark)).collect()
    monkeypatch.setattr("orderloom.models.recommendations.MAX_OWNED_IN_ONE_ROW", 3)
    assert_same_rows(recommend(make_sample_purchases(spark)), expected)


def test_purchases_after_cutoff_do_not_affect_recommendations(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    before_dir = write_tables(tmp_path / "before", tables)
    for i, order in enumerate(tables["raw_orders"][:40]):
        tables["raw_orders"].append(
            order | {"order_id": f"later{i}", "order_purchase_timestamp": "2024-09-01"}
        )
        tables["raw_order_items"] += [
            item | {"order_id": f"later{i}"} for item in tables["raw_order_items"][:3]
        ]
    after_dir = write_tables(tmp_path / "after", tables)
    assert_same_rows(
        *(
            product_recommendations(spark, data_dir)
            for data_dir in (before_dir, after_dir)
        )
    )


def test_rarest_of_seventy_states_still_affects_prediction(spark, tmp_path):
    orders = [
        {
            "order_id": f"{state}-{n}",
            "customer_id": str(state),
            "order_purchase_timestamp": "2024-01-01",
        }
        | {
            "order_delivered_customer_date": (
                "2024-01-30" if state == 69 else f"2024-01-{3 + state % 7:02}"
            )
        }
        for state in range(70)
        for n in range(6 if state == 69 else 10)
    ]
    for state in ("68", "69"):
        orders.append(
            {
                "order_id": state,
                "customer_id": state,
                "order_purchase_timestamp": "2024-07-01",
            }
        )
    customers = [
        {"customer_id": str(state), "customer_state": f"s{state}"}
        for state in range(70)
    ]
    result = delivery_days_estimate(
        spark,
        write_tables(tmp_path, {"raw_orders": orders, "raw_customers": customers}),
    )
    predicted_days = {row.order_id: row.predicted_days for row in result.collect()}
    assert predicted_days["69"] > predicted_days["68"]


def test_purchase_facts_ignore_carrier_handovers_on_or_after_cutoff(spark, tmp_path):
    handover_times = {"early": datetime(2024, 5, 31, 12), "late": datetime(2024, 6, 1)}
    orders = [
        {
            "order_id": order_id,
            "order_purchase_timestamp": "2024-05-30",
            "order_approved_at": datetime(2024, 5, 30, 12),
        }
        | {"order_delivered_carrier_date": handover_time}
        for order_id, handover_time in handover_times.items()
    ]
    facts = build_purchase_facts(
        open_tables(spark, write_tables(tmp_path, {"raw_orders": orders})),
        DEFAULT_CUTOFF,
    )
    assert_same_rows(
        facts.select("order_id", "handling"), [("early", math.log(2)), ("late", None)]
    )


@pytest.mark.parametrize("job", PREDICTIONS, ids=lambda job: job.__name__)
def test_predictions_are_in_range_for_edge_cases_and_empty_for_empty_input(
    spark, awkward_dir, empty_dir, job
):
    column, upper_bound = PREDICTIONS[job]
    values = [row[column] for row in job(spark, awkward_dir).collect()]
    assert values and all(
        math.isfinite(value) and 0 <= value <= upper_bound for value in values
    )
    assert job(spark, empty_dir).count() == 0


@pytest.mark.parametrize(
    "job", [late_delivery_risk, delivery_days_estimate, review_text_low_score]
)
def test_outcomes_after_cutoff_do_not_affect_predictions(spark, tmp_path, job):
    tables = generate_edge_case_tables(seed=2)
    tables["raw_orders"] = list(
        {row.get("order_id"): row for row in tables["raw_orders"]}.values()
    )
    before_dir = write_tables(tmp_path / "before", tables)
    for order in tables["raw_orders"]:
        if (order.get("order_purchase_timestamp") or "").strip() >= str(DEFAULT_CUTOFF):
            order.update(
                order_status="canceled", order_delivered_customer_date="2030-01-01"
            )
            order.update(
                order_approved_at=datetime(2025, 1, 1),
                order_delivered_carrier_date=datetime(2029, 1, 1),
            )
    for review in tables["raw_reviews"]:
        if (
            review.get("review_creation_date") or datetime.min
        ).date() >= DEFAULT_CUTOFF:
            review.update(review_score="1")
    after_dir = write_tables(tmp_path / "after", tables)
    assert_same_rows(
        *(
            job(spark, data_dir).select("order_id", PREDICTIONS[job][0])
            for data_dir in (before_dir, after_dir)
        )
    )


def test_forecast_ignores_outlier_week_and_future_data(spark):
    days = [
        date.fromordinal(date(2024, 9, 29).toordinal() - 7 * week) for week in range(8)
    ]
    rows = [(day, "books") for day in days * 3 + days[:1] * 40] + [
        (date(2024, 10, 7), "books")
    ] * 9
    rows += [(date(2024, 9, 30), "new"), (None, "books"), (date(2024, 9, 1), None)]
    result = forecast_demand(
        spark.createDataFrame(rows, "purchase_date date, category_english string"),
        date(2024, 9, 30),
        2,
    )
    assert_same_rows(
        result,
        [("books", date(2024, 9, 30), 0, 3.0), ("books", date(2024, 10, 7), 9, 3.0)],
    )


def test_similar_customers_share_a_segment(spark):
    customers = spark.createDataFrame(
        [(0, 1, -5.0), (0, 1, 0.0), (0, 1, 80.0)], RFM_COLUMNS
    )
    assert [row.segment for row in with_segments(customers).collect()] == [0, 0, 1]


def test_linear_fit_imputes_nulls_and_does_not_extrapolate(spark):
    train_df = spark.range(2000).select(
        (F.col("id") % 11).alias("x"), F.lit(7).alias("constant")
    )
    prediction = linear.fit(
        train_df, [F.col("x"), F.col("constant")], 1 + 2 * F.col("x"), "gaussian"
    )
    test_df = spark.createDataFrame(
        [(3, 0), (None, 7), (1000, 7)], "x long, constant int"
    )
    assert [row[0] for row in test_df.select(prediction).collect()] == pytest.approx(
        [7, 11, 21], abs=0.05
    )


def test_freight_rates_are_recovered_unless_distance_and_weight_are_collinear(spark):
    points = [(float(km), float(km * 7 % 5)) for km in range(30)]
    rows = [("exact", 5 + 0.5 * km + 2 * kg, km, kg) for km, kg in points]
    rows += [("few", 1.0, km, kg) for km, kg in points[1:]]
    rows += [("tied", kg, km, 2 * km) for km, kg in points] + [
        ("flat", kg, km, 0.1) for km, kg in points
    ]
    result = fit_freight_rates(
        spark.createDataFrame(
            rows, "seller_state string, freight_value double, km double, kg double"
        )
    )
    singular_fits = [(state, 30, None, None, None, None) for state in ("tied", "flat")]
    assert_same_rows(
        result.withColumn("rmse", F.round("rmse", 5)),
        [("exact", 30, 5.0, 0.5, 2.0, 0.0), *singular_fits],
    )
