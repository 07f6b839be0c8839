"""Access the model's 24 tables by name, reading stored tables and deriving the rest from the upstream layer."""

from collections.abc import Callable, Collection, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import day_number, year_month
from orderloom.functions.parsing import parse_columns
from orderloom.operators.joins import lookup
from orderloom.operators.keys import isin_null_safe
from orderloom.plans import gold, silver
from orderloom.sources.raw import COLUMNS, EXPORT_SOURCES, read_raw
from orderloom.sources.warehouse import Warehouse, list_stored_tables

BRONZE_TABLES = tuple(f"bronze_{source}" for source in EXPORT_SOURCES)

SILVER_BUILDERS = {
    "silver_orders": lambda tables: silver.clean_orders(tables["bronze_orders"]),
    "silver_order_items": lambda tables: silver.clean_items(
        tables["bronze_order_items"]
    ),
    "silver_products": lambda tables: silver.clean_products(
        tables["bronze_products"], tables["bronze_category_translation"]
    ),
    "silver_customers": lambda tables: silver.clean_customers(
        tables["bronze_customers"]
    ),
    "silver_sellers": lambda tables: silver.clean_sellers(tables["bronze_sellers"]),
    "silver_payments": lambda tables: silver.payments_per_order(
        tables["bronze_payments"]
    ),
    "silver_reviews": lambda tables: silver.latest_review_scores(
        tables["bronze_reviews"]
    ),
}

STAR_SCHEMA_BUILDERS = {
    "gold_fact_order_items": lambda tables: tables.item_fact(*gold.ITEM_FACT_COLUMNS),
    "gold_orders_enriched": lambda tables: tables.order_fact(*gold.ORDER_FACT_COLUMNS),
    "gold_dim_date": lambda tables: gold.build_date_dimension(tables.purchases()),
    "gold_dim_product": lambda tables: tables["silver_products"],
    "gold_dim_customer": lambda tables: tables["silver_customers"],
    "gold_dim_seller": lambda tables: tables["silver_sellers"],
}

MART_BUILDERS = {
    "gold_revenue_by_category_month": lambda tables: gold.revenue_by_category_month(
        tables.order_lines()
    ),
    "gold_seller_performance": lambda tables: gold.seller_performance(
        tables["silver_order_items"], tables["silver_sellers"]
    ),
}

# Fact table -> the silver table that defines its grain.
FACT_SOURCES = {
    "gold_fact_order_items": "silver_order_items",
    "gold_orders_enriched": "silver_orders",
}

GOLD_BUILDERS = STAR_SCHEMA_BUILDERS | MART_BUILDERS
TABLE_BUILDERS = SILVER_BUILDERS | GOLD_BUILDERS


class Tables:
    """Resolve ``tables[name]`` with ``read_table(name)`` for bronze and ``stored`` tables, or else as a lazy plan."""

    def __init__(
        self, read_table: Callable[[str], DataFrame], stored: Collection[str] = ()
    ):
        self._read = read_table
        self._stored = {*BRONZE_TABLES, *stored}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._stored:
            return TABLE_BUILDERS[name](self)
        # A fact table's year_month partition column is a storage detail, not part of the model.
        return (
            self._read(name).drop("year_month")
            if name in FACT_SOURCES
            else self._read(name)
        )

    def of_month(self, fact_name: str, month: str) -> DataFrame:
        """Return all columns of a fact table for one ``yyyy-MM`` month."""
        columns = (
            gold.ITEM_FACT_COLUMNS
            if fact_name == "gold_fact_order_items"
            else gold.ORDER_FACT_COLUMNS
        )
        return self.of_months(fact_name, [month], *columns).drop("year_month")

    def of_months(
        self, fact_name: str, months: Collection[str | None], *columns: str
    ) -> DataFrame:
        """Return ``year_month`` and ``columns`` of a fact table for the given months. None matches undated rows.

        Partition pruning applies if the table is partitioned by month. If it is not stored, only required joins run.
        """
        build_fact = (
            self.item_fact if fact_name == "gold_fact_order_items" else self.order_fact
        )
        df = (
            self._read(fact_name)
            if fact_name in self._stored
            else build_fact(*dict.fromkeys(("purchase_date", *columns)))
        )
        return (
            gold.with_month(df)
            .filter(isin_null_safe("year_month", months))
            .select("year_month", *columns)
        )

    def recipes(self, names: Iterable[str]) -> dict[str, Callable[[], DataFrame]]:
        """Return a zero-argument builder for each named silver or gold table."""
        return {name: partial(TABLE_BUILDERS[name], self) for name in names}

    def raw(self, source: str) -> DataFrame:
        """Return a raw source with its declared schema, without lineage columns."""
        schema = COLUMNS[f"raw_{source}"]
        return parse_columns(self[f"bronze_{source}"].select(*schema), schema)

    def purchases(self) -> DataFrame:
        """Return the silver orders for callers that need no timestamps other than the purchase timestamp."""
        if "silver_orders" in self._stored:
            return self["silver_orders"]
        return silver.clean_purchases(self["bronze_orders"])

    def item_fact(self, *columns: str) -> DataFrame:
        """Select ``columns`` from the item fact. If it is not stored, derive it using only the required joins."""
        if "gold_fact_order_items" in self._stored:
            return self["gold_fact_order_items"].select(*columns)
        needs_order = {"purchase_date", "customer_id", "customer_state"}.intersection(
            columns
        )
        return gold.item_fact(
            self["silver_order_items"],
            orders=self.purchases() if needs_order else None,
            products=self._needed("silver_products", columns, "category_english"),
            customers=self._needed("silver_customers", columns, "customer_state"),
            sellers=self._needed("silver_sellers", columns, "seller_state"),
        ).select(*columns)

    def order_fact(self, *columns: str) -> DataFrame:
        """Select ``columns`` from the order fact. If it is not stored, derive it using only the required joins."""
        if "gold_orders_enriched" in self._stored:
            return self["gold_orders_enriched"].select(*columns)
        needs_delivery = {"delivery_days", "on_time_flag"}.intersection(columns)
        return gold.order_fact(
            self["silver_orders"] if needs_delivery else self.purchases(),
            items=self._needed(
                "silver_order_items",
                columns,
                "order_revenue",
                "order_freight",
                "item_count",
            ),
            payments=self._needed(
                "silver_payments", columns, "payment_value", "payment_type_count"
            ),
            reviews=self._needed("silver_reviews", columns, "review_score"),
            customers=self._needed("silver_customers", columns, "customer_state"),
        ).select(*columns)

    def order_lines(self, *order_columns: str) -> DataFrame:
        """Aggregate the item fact by order and category, with ``purchase_date``, ``year_month`` and ``order_columns``."""
        columns = ("purchase_date", *order_columns)
        if "gold_fact_order_items" in self._stored:
            lines = gold.order_lines(self["gold_fact_order_items"], *columns)
        else:
            # Pre-aggregate the items so that large orders do not skew the join.
            item_totals = gold.order_lines(
                self.item_fact("order_id", "category_english", "price", "freight_value")
            )
            lines = item_totals.join(
                self.order_fact("order_id", *columns), "order_id", "left"
            )
        return lines.withColumn("year_month", year_month("purchase_date"))

    def with_customer(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join silver customer columns on ``customer_id``. They are null for unmatched customers."""
        return lookup(df, self["silver_customers"], "customer_id", *columns)

    def calendar_ends(self) -> tuple[Column, Column]:
        """Return the first and last day of the calendar as day numbers, computed by a scalar subquery."""
        purchase_day = day_number("purchase_date")
        bounds = (
            self.purchases()
            .agg(F.array(F.min(purchase_day), F.max(purchase_day)))
            .scalar()
        )
        return bounds[0], bounds[1]

    def _needed(
        self, name: str, requested_columns: Collection[str], *provided_columns: str
    ) -> DataFrame | None:
        return (
            self[name]
            if set(provided_columns).intersection(requested_columns)
            else None
        )


def open_tables(
    spark: SparkSession, data_dir: str, ignoring: Collection[str] = ()
) -> Tables:
    """Open the tables in ``data_dir``: either raw Parquet tables named ``raw_<source>.parquet`` or a warehouse.

    Every job takes such a directory. Given a refreshed warehouse, it reads the stored fact tables through the
    catalog instead of cleaning the data again. Jobs that rebuild tables list them in ``ignoring``.
    """
    stored = set(list_stored_tables(spark, data_dir)).difference(ignoring)
    warehouse = Warehouse.at(spark, data_dir) if stored else None

    def read_table(name: str) -> DataFrame:
        if name in stored:
            return warehouse.attach(name)
        return read_raw(spark, data_dir, name.replace("bronze_", "raw_"))

    return Tables(read_table, stored)
