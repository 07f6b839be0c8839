"""Test reports against hand-calculated expected values for four synthetic orders."""

from datetime import date, datetime, timedelta

import pytest

from orderloom.analytics.customers import cohort_retention, customer_rfm
from orderloom.analytics.delivery import open_order_backlog
from orderloom.analytics.payments import seller_payment_split
from orderloom.analytics.sales import monthly_sales_kpis, revenue_cube
from orderloom.changes.as_of import monthly_figures_as_of
from orderloom.quality.spellings import (
    category_translation_suggestions,
    city_spelling_corrections,
)
from orderloom.quality.volume import order_volume_anomalies
from tests.comparing import assert_same_rows
from tests.made_up import write_tables

ORDER_COLUMNS = (
    "order_id customer_id order_status order_purchase_timestamp order_delivered_customer_date "
    "order_estimated_delivery_date"
)


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    march_1 = datetime(2024, 3, 1)
    march_2 = datetime(2024, 3, 2)
    tables = {
        "raw_orders": table(
            ORDER_COLUMNS,
            ("o1", "c1", "delivered", "2023-12-30", "2024-01-01", "2023-12-31"),
            ("o2", "c3", "canceled", "2023-12-31"),
            ("o3", "c2", "shipped", "2024-02-01", None, "2024-02-02"),
            ("o4", "c4", "delivered", "2024-02-03", "2024-02-03", "2024-02-10"),
        ),
        "raw_order_items": table(
            "order_id seller_id product_id price freight_value",
            ("o1", "s1", "p1", "10", "0"),
            ("o1", "s2", "p1", "10", "0"),
            ("o1", "s3", "p2", "10", "0"),
            ("o2", "s1", "p1", "20", "5"),
            ("o3", "s1", "p1", "30", "0"),
            ("o3", "s2", "p1", "10", "0"),
        ),
        "raw_payments": table(
            "order_id payment_value", ("o1", "1.00"), ("o3", "-0.05"), ("o4", "9")
        ),
        "raw_customers": table(
            "customer_id customer_unique_id customer_state customer_city",
            ("c1", "u1", "SP", "são paulo"),
            ("c2", "u1", "PR", "sao paulo"),
            ("c3", "u2", "SP", "são paulo"),
            ("c4", "u3", "RJ", "niterói"),
        ),
        "raw_sellers": table(
            "seller_id seller_state seller_city", ("s1", "sp", " SAO  PAULO")
        ),
        "raw_products": table(
            "product_id product_category_name",
            ("p1", "livros"),
            ("p2", "Lívros "),
            ("p3", "velas"),
        ),
        "raw_category_translation": table(
            "product_category_name product_category_name_english", ("livros", "books")
        ),
        # The second update arrives out of order: it is older than the first but received later.
        "raw_order_updates": table(
            f"update_id changed_at received_at is_deleted {ORDER_COLUMNS}",
            (
                1,
                march_1,
                march_1,
                False,
                "o3",
                "c2",
                "delivered",
                "2024-02-01",
                "2024-02-05",
                "2024-02-02",
            ),
            (
                2,
                datetime(2024, 2, 2),
                march_2,
                False,
                "o3",
                "c2",
                "shipped",
                "2023-11-01",
            ),
            (3, march_2, march_2, True, "o2", "c3", "canceled", "2023-12-31"),
        ),
    }
    return write_tables(tmp_path_factory.mktemp("shop"), tables)


def test_payment_split_allocates_cents_by_largest_remainder(spark, shop):
    o1_shares = [("o1", "s1", 1000, 34), ("o1", "s2", 1000, 33), ("o1", "s3", 1000, 33)]
    assert_same_rows(
        seller_payment_split(spark, shop),
        [*o1_shares, ("o3", "s1", 3000, -4), ("o3", "s2", 1000, -1)],
    )


def test_rfm_aggregates_by_customer_unique_id(spark, shop):
    expected = [
        ("u1", 2, 2, 70.0, 2, 4, 4),
        ("u2", 34, 1, 20.0, 1, 1, 2),
        ("u3", 0, 1, 0.0, 4, 1, 1),
    ]
    assert_same_rows(customer_rfm(spark, shop), expected)


def test_cohort_retention_counts_returning_customers_by_month_offset(spark, shop):
    expected = [
        ("2023-12", 0, 2, 2, 1.0, 50.0),
        ("2023-12", 2, 2, 1, 0.5, 40.0),
        ("2024-02", 0, 1, 1, 1.0, 0.0),
    ]
    assert_same_rows(cohort_retention(spark, shop), expected)


def test_cube_subtotals_count_multi_category_orders_once(spark, shop):
    assert_same_rows(
        revenue_cube(spark, shop).filter("rolled_up IN (3, 5, 6, 7)"),
        [
            (3, 2023, None, None, 50.0, 5.0, 4, 2),
            (3, 2024, None, None, 40.0, 0.0, 2, 1),
            (5, None, "books", None, 80.0, 5.0, 5, 3),
            (5, None, "unknown", None, 10.0, 0.0, 1, 1),
            (6, None, None, "SP", 50.0, 5.0, 4, 2),
            (6, None, None, "PR", 40.0, 0.0, 2, 1),
            (7, None, None, None, 90.0, 5.0, 6, 3),
        ],
    )


def test_monthly_kpis_include_empty_months_and_reset_ytd(spark, shop):
    assert_same_rows(
        monthly_sales_kpis(spark, shop),
        [
            ("2023-12", 2, 50.0, 25.0, 2, 2, None, None, 50.0),
            ("2024-01", 0, 0.0, None, 0, 0, 0.0, None, 0.0),
            ("2024-02", 2, 40.0, 40.0, 2, 1, None, None, 40.0),
        ],
    )


def test_backlog_includes_orders_through_day_before_delivery(spark, shop):
    delivered = [(date(2023, 12, 30), "SP", 1, 0), (date(2023, 12, 31), "SP", 1, 1)]
    undelivered = [
        (date(2024, 2, day), "PR", 1, overdue)
        for day, overdue in ((1, 0), (2, 1), (3, 1))
    ]
    assert_same_rows(open_order_backlog(spark, shop), delivered + undelivered)


def test_as_of_metrics_reflect_updates_received_by_each_date(spark, shop):
    february = [
        (date(2024, 3, day), "2024-02", 2, 40.0, 2, 2.0, 50.0) for day in (1, 2)
    ]
    december = [
        (date(2024, 3, day), "2023-12", *sales, 1, 2.0, 0.0)
        for day, sales in ((1, (2, 50.0)), (2, (1, 30.0)))
    ]
    assert_same_rows(monthly_figures_as_of(spark, shop), february + december)


def test_city_variant_maps_to_canonical_spelling_within_state(spark, shop):
    assert_same_rows(
        city_spelling_corrections(spark, shop),
        [("sp", " SAO  PAULO", 1, "SP", "são paulo", 3)],
    )


def test_category_variant_uses_translation_of_canonical_name(spark, shop):
    expected = [("Lívros ", 1, "livros", "books"), ("velas", 1, None, None)]
    assert_same_rows(category_translation_suggestions(spark, shop), expected)


def test_flags_only_statistically_significant_volume_anomalies(spark, tmp_path):
    start = date(2024, 1, 1)
    count_overrides = {10: 0, 29: 0, 30: 10, 31: 70, 32: 44}
    order_dates = [
        start + timedelta(day)
        for day in range(35)
        for _ in range(count_overrides.get(day, 30))
    ]
    orders = table(
        "order_id order_purchase_timestamp",
        *((str(i), str(day)) for i, day in enumerate(order_dates)),
    )
    assert_same_rows(
        order_volume_anomalies(spark, write_tables(tmp_path, {"raw_orders": orders})),
        [
            (date(2024, 1, 30), 0, 30.0, "no_orders"),
            (date(2024, 1, 31), 10, 30.0, "drop"),
            (date(2024, 2, 1), 70, 30.0, "spike"),
        ],
    )
