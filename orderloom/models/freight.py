"""Freight pricing model per seller state: a base fee, a rate per kilometre and a rate per kilogram."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.analytics.geography import LocationLookup
from orderloom.operators.joins import lookup
from orderloom.plans.tables import open_tables

MIN_ITEMS = 30
# Above this squared correlation, distance and weight are too collinear to estimate separate rates.
MAX_SQUARED_CORRELATION = 0.9999


def fit_freight_rates(items: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ``freight_value`` on ``km`` and ``kg`` per seller state, with its ``rmse``.

    Means and covariances are sufficient statistics for the fit, so a single groupBy with map-side partial
    aggregation covers all states. The two normal equations are then solved per state.
    """
    moments = (
        items.dropna(subset=["seller_state", "freight_value", "km", "kg"])
        .groupBy("seller_state")
        .agg(
            F.count("*").alias("items"),
            ((F.min("km") < F.max("km")) & (F.min("kg") < F.max("kg"))).alias(
                "both_vary"
            ),
            *(
                F.avg(name).alias(f"mean_{name}")
                for name in ("km", "kg", "freight_value")
            ),
            *(
                F.var_pop(name).alias(f"var_{name}")
                for name in ("km", "kg", "freight_value")
            ),
            *(
                F.covar_pop(name, "freight_value").alias(f"freight_by_{name}")
                for name in ("km", "kg")
            ),
            F.covar_pop("km", "kg").alias("km_by_kg"),
        )
        .filter(F.col("items") >= MIN_ITEMS)
    )
    var_product = F.col("var_km") * F.col("var_kg")
    cov_squared = F.col("km_by_kg") * F.col("km_by_kg")
    determinant = F.when(
        F.col("both_vary") & (cov_squared <= MAX_SQUARED_CORRELATION * var_product),
        var_product - cov_squared,
    )
    cov_freight_km = F.col("freight_by_km")
    cov_freight_kg = F.col("freight_by_kg")
    per_km = F.try_divide(
        cov_freight_km * F.col("var_kg") - cov_freight_kg * F.col("km_by_kg"),
        determinant,
    )
    per_kg = F.try_divide(
        cov_freight_kg * F.col("var_km") - cov_freight_km * F.col("km_by_kg"),
        determinant,
    )
    residual_variance = (
        F.col("var_freight_value") - per_km * cov_freight_km - per_kg * cov_freight_kg
    )
    return moments.select(
        "seller_state",
        "items",
        (
            F.col("mean_freight_value")
            - per_km * F.col("mean_km")
            - per_kg * F.col("mean_kg")
        ).alias("base_fee"),
        per_km.alias("per_km"),
        per_kg.alias("per_kg"),
        F.sqrt(F.when(residual_variance < 0, 0).otherwise(residual_variance)).alias(
            "rmse"
        ),
    )


def freight_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight rates per seller state, for quoting freight and auditing charges."""
    tables = open_tables(spark, data_dir)
    items = tables.item_fact(
        "order_id", "product_id", "seller_id", "seller_state", "freight_value"
    )
    weights = tables["silver_products"].withColumn(
        "kg", F.col("product_weight_g") / 1000
    )
    return fit_freight_rates(
        LocationLookup(tables).with_distance(
            lookup(items, weights, "product_id", "kg"), tables.purchases()
        )
    )
