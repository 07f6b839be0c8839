"""Verify that surrogate keys are stable across loads and that inner joins to dimensions preserve all fact rows."""

import re

import pytest
from pyspark.sql import functions as F

from orderloom.operators.ordered import MIN_SLICE_ROWS_SETTING
from orderloom.plans.keyed_star import (
    DIMENSION_ATTRIBUTES,
    FACT_TABLE,
    ReferentialIntegrityError,
    load_star,
    get_member_sales,
    get_dimension_members,
)
from orderloom.plans.tables import open_tables
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, get_physical_plan

SELLER_SCHEMA = "seller_id string, seller_state string, seller_city string"


def make_sales_df(spark, *seller_ids):
    df = spark.createDataFrame(
        [(seller_id, 10.0) for seller_id in seller_ids],
        "seller_id string, price double",
    )
    null_columns = (
        "order_id",
        "order_item_id",
        "purchase_date",
        "product_id",
        "customer_id",
        "freight_value",
    )
    return df.withColumns(dict.fromkeys(null_columns, F.lit(None).cast("string")))


def get_seller_sales(warehouse):
    return get_member_sales(warehouse).filter("dimension = 'seller'").drop("dimension")


def test_updates_inferred_members_in_place_and_retains_members_missing_from_source(
    spark, warehouse
):
    initial_sellers_df = spark.createDataFrame(
        [("n", "XA", None), (None, "VB", None)], SELLER_SCHEMA
    )
    load_star(
        warehouse, make_sales_df(spark, "m", "m", None), {"seller": initial_sellers_df}
    )
    reopened = Warehouse.at(spark, warehouse.location)
    updated_sellers_df = spark.createDataFrame(
        [("m", "VB", None), ("m", "ZZ", None), ("b", None, None)], SELLER_SCHEMA
    )
    for _ in range(2):
        row_counts = load_star(
            reopened,
            make_sales_df(spark, "m", "M", None),
            {"seller": updated_sellers_df},
        )
        assert_same_rows(
            get_seller_sales(reopened),
            [
                (None, 0, True, None, 1, 10.0),
                ("m", 1, False, "VB", 1, 10.0),
                ("n", 2, False, "XA", 0, None),
                ("M", 3, True, None, 1, 10.0),
                ("b", 4, False, None, 0, None),
            ],
        )
    assert row_counts == {
        "star_dim_product": 1,
        "star_dim_customer": 1,
        "star_dim_seller": 5,
        FACT_TABLE: 3,
    }


def test_fact_is_not_published_when_dimension_has_duplicate_surrogate_keys(
    spark, warehouse
):
    load_star(warehouse, make_sales_df(spark, "a", "b"), {})
    warehouse.replace(
        "star_dim_seller",
        warehouse.table("star_dim_seller").replace(2, 1, "seller_key"),
    )
    with pytest.raises(ReferentialIntegrityError, match="seller_key 1"):
        load_star(warehouse, make_sales_df(spark, "a"), {})
    assert warehouse.table(FACT_TABLE).count() == 2


def test_inner_joins_preserve_all_fact_rows_with_large_dimensions(
    spark, warehouse, configured, awkward_dir
):
    tables = open_tables(spark, awkward_dir)
    items_df = materialize(tables["gold_fact_order_items"])
    with configured(
        {MIN_SLICE_ROWS_SETTING: "5", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        load_star(
            warehouse,
            items_df,
            {name: tables[f"gold_dim_{name}"] for name in DIMENSION_ATTRIBUTES},
        )
    joins = " ".join(
        f"JOIN star_dim_{name} USING ({name}_key)" for name in DIMENSION_ATTRIBUTES
    )
    assert_same_rows(
        warehouse.sql(f"SELECT * FROM {FACT_TABLE} {joins}").select(items_df.columns),
        items_df,
    )
    for _, keys in (
        get_dimension_members(warehouse)
        .groupBy("dimension")
        .agg(F.collect_list("member_key"))
        .collect()
    ):
        assert sorted(keys) == list(range(len(keys)))


def test_natural_key_is_not_shuffled_after_its_dimension_join(
    spark, warehouse, configured, monkeypatch
):
    written_dfs = {}
    original_replace = warehouse.replace

    def record_replace(name, df, *args, **kwargs):
        written_dfs[name] = df
        return original_replace(name, df, *args, **kwargs)

    monkeypatch.setattr(warehouse, "replace", record_replace)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        load_star(warehouse, make_sales_df(spark, "a", "b", None), {})
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*price.*)",
            get_physical_plan(written_dfs[FACT_TABLE]),
        )
    assert (
        len(shuffle_inputs) == 3
        and sum("product_id" in columns for columns in shuffle_inputs) == 1
    )
