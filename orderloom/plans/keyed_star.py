"""A star schema with integer surrogate keys that are stable across loads, for dashboard tools that use inner joins.

Every ID in a load's fact or dimension rows becomes a dimension member. A late-arriving member gets a placeholder row,
which is updated under the same key once its dimension row arrives. The null ID always maps to the placeholder with
key 0. Every fact row therefore matches exactly one row in each dimension.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.functions.money import zero_if_null, total
from orderloom.operators.dedupe import deduplicate_by_min
from orderloom.operators.frames import union_by_name
from orderloom.operators.ordered import build_ordered_groups
from orderloom.operators.star import Dimension, star_join
from orderloom.sources.scratch import working_space
from orderloom.sources.warehouse import Warehouse

FACT_TABLE = "star_fact_order_items"
NULL_KEY = 0

# The attributes of each dimension and their types. The first attribute is the member's label in reports.
DIMENSION_ATTRIBUTES = {
    "product": {
        "category_english": "string",
        "product_category_name": "string",
        "product_weight_g": "double",
    },
    "customer": {
        "customer_state": "string",
        "customer_city": "string",
        "customer_unique_id": "string",
    },
    "seller": {"seller_state": "string", "seller_city": "string"},
}
_DEGENERATE_DIMENSIONS = ("order_id", "order_item_id", "purchase_date")
_MEASURES = ("price", "freight_value")
# The columns that a load reads from the item fact table.
ITEM_COLUMNS = (
    *_DEGENERATE_DIMENSIONS,
    *(f"{dimension}_id" for dimension in DIMENSION_ATTRIBUTES),
    *_MEASURES,
)


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact row matches no member, or multiple members, of a dimension."""


def load_star(
    warehouse: Warehouse, items: DataFrame, dimensions: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Upsert each ``star_dim_<dimension>``, overwrite the keyed fact table with ``items``, and return the row counts.

    ``items`` holds item fact rows, and ``dimensions`` holds the rows of the dimensions included in this load. Members
    absent from a load keep their keys and attributes. The load is idempotent.

    Members are never deleted, and the fact table is written last. A load that fails at any point therefore preserves
    referential integrity and can be rerun.
    """
    with working_space(warehouse.spark) as store:
        sales = store(items.select(*ITEM_COLUMNS))
        row_counts = warehouse.replace_all(
            {
                _table(name): partial(
                    _upsert_dimension, warehouse, name, sales, dimensions.get(name)
                )
                for name in DIMENSION_ATTRIBUTES
            }
        )
        key_lookups = [
            Dimension(
                warehouse.table(_table(name)).select(f"{name}_id", f"{name}_key"),
                f"{name}_id",
            )
            for name in DIMENSION_ATTRIBUTES
        ]
        # Flag null IDs up front, so that each ID column can be pruned right after its own join.
        flagged_df = sales.withColumns(
            {f"_no_{name}": F.isnull(f"{name}_id") for name in DIMENSION_ATTRIBUTES}
        )
        surrogate_key_exprs = (
            f"if(_no_{name}, {NULL_KEY}, {name}_key) AS {name}_key"
            for name in DIMENSION_ATTRIBUTES
        )
        fact = star_join(flagged_df, key_lookups).selectExpr(
            *_DEGENERATE_DIMENSIONS, *surrogate_key_exprs, *_MEASURES
        )
        return row_counts | {
            FACT_TABLE: warehouse.replace(
                FACT_TABLE, fact, check=partial(check_keys, warehouse)
            )
        }


def check_keys(warehouse: Warehouse, fact: DataFrame) -> None:
    """Raise unless every row of a keyed fact table matches exactly one member in each stored dimension."""

    def check_dimension(name: str) -> None:
        key = f"{name}_key"
        unique_keys = (
            warehouse.table(_table(name))
            .groupBy(key)
            .count()
            .filter(F.col("count") == 1)
        )
        if (
            invalid_row := fact.select(key)
            .distinct()
            .join(unique_keys, key, "left_anti")
            .first()
        ):
            raise ReferentialIntegrityError(
                f"{key} {invalid_row[0]} does not belong to exactly one member."
            )

    run_concurrently(warehouse.spark, DIMENSION_ATTRIBUTES, check_dimension)


def get_dimension_members(warehouse: Warehouse) -> DataFrame:
    """Return the members of all three stored dimensions, with their surrogate keys and labels."""
    return union_by_name(
        warehouse.table(_table(name)).select(
            F.lit(name).alias("dimension"),
            F.col(f"{name}_id").alias("member_id"),
            F.col(f"{name}_key").alias("member_key"),
            "is_placeholder",
            F.col(label).alias("label"),
        )
        for name, (label, *_) in DIMENSION_ATTRIBUTES.items()
    )


def get_member_sales(warehouse: Warehouse) -> DataFrame:
    """Return :func:`get_dimension_members` with each member's ``items`` and ``revenue`` from the stored fact table."""
    keys = F.create_map(
        *(
            expr
            for name in DIMENSION_ATTRIBUTES
            for expr in (F.lit(name), F.col(f"{name}_key"))
        )
    )
    exploded_df = warehouse.table(FACT_TABLE).select(
        F.explode(keys).alias("dimension", "member_key"), "price"
    )
    sales = exploded_df.groupBy("dimension", "member_key").agg(
        F.count("*").alias("items"), total("price").alias("revenue")
    )
    members = get_dimension_members(warehouse)
    joined_df = members.join(sales, ["dimension", "member_key"], "left")
    return joined_df.select(
        *members.columns, zero_if_null("items").alias("items"), "revenue"
    )


def _upsert_dimension(
    warehouse: Warehouse, name: str, sales: DataFrame, delivered: DataFrame | None
) -> DataFrame:
    """Return the upserted dimension. New members get surrogate keys in ID order, starting after the current maximum."""
    member_id = f"{name}_id"
    key = f"{name}_key"
    attributes = DIMENSION_ATTRIBUTES[name]
    if warehouse.entry(_table(name)):
        existing_members = warehouse.attach(_table(name))
    else:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {column}"
            for column, dtype in {member_id: "string", **attributes}.items()
        )
        existing_members = warehouse.spark.range(1).selectExpr(
            f"{NULL_KEY}L AS {key}", "true AS is_placeholder", *null_exprs
        )
    delivered = (existing_members.limit(0) if delivered is None else delivered).select(
        member_id, *attributes
    )
    updates = deduplicate_by_min(delivered.dropna(subset=member_id), member_id)

    incoming_ids = (
        sales.select(member_id).union(delivered.select(member_id)).dropna().distinct()
    )
    ordered_new_ids = build_ordered_groups(
        incoming_ids.join(existing_members, member_id, "left_anti"), [], [member_id]
    )
    numbered_df = ordered_new_ids.with_running_sum(key, F.lit(1)).to_frame()
    new_members = numbered_df.withColumn(
        key, F.col(key) + existing_members.agg(F.max(key)).scalar()
    )
    all_members = union_by_name(
        [existing_members, new_members.withColumn("is_placeholder", F.lit(True))]
    )

    update = F.col("delivered")
    joined_df = all_members.join(
        updates.select(member_id, F.struct(*attributes).alias("delivered")),
        member_id,
        "left",
    )
    merged_columns = (
        F.when(update.isNull(), F.col(column)).otherwise(update[column]).alias(column)
        for column in attributes
    )
    return joined_df.select(
        key,
        member_id,
        (F.col("is_placeholder") & update.isNull()).alias("is_placeholder"),
        *merged_columns,
    )


def _table(dimension: str) -> str:
    return f"star_dim_{dimension}"
