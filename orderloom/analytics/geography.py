"""Geocode customers and sellers by zip prefix and compute the distances between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.geo import great_circle_km, pad_zip_prefix
from orderloom.functions.money import zero_if_null
from orderloom.operators.joins import lookup
from orderloom.operators.nearby import summarize_nearby_sites
from orderloom.operators.quantiles import exact_quantiles
from orderloom.plans.tables import Tables, open_tables
from orderloom.sources.scratch import materialize

BAND_KM = 100
COVERAGE_RADIUS_KM = 50


def compute_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Compute each zip prefix's centroid from its distinct valid points, using medians for robustness to outliers."""
    lat = F.col("geolocation_lat")
    lng = F.col("geolocation_lng")
    points = (
        geolocation.filter(
            lat.between(-90, 90) & lng.between(-180, 180) & ((lat != 0) | (lng != 0))
        )
        .select(pad_zip_prefix(F.col("geolocation_zip_code_prefix")), lat, lng)
        .toDF("zip_prefix", "lat", "lng")
        .dropna()
        .distinct()
    )
    coordinates = points.unpivot("zip_prefix", ["lat", "lng"], "axis", "degrees")
    return (
        exact_quantiles(coordinates, ["zip_prefix", "axis"], "degrees", {"median": 0.5})
        .groupBy("zip_prefix")
        .agg(
            F.max("value_count").alias("point_count"),
            *(
                F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis)
                for axis in ("lat", "lng")
            ),
        )
    )


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one outlier-resistant centroid per zip prefix."""
    return compute_zip_centroids(open_tables(spark, data_dir).raw("geolocation"))


class LocationLookup:
    """Geocodes each ``customer`` or ``seller`` to the centroid of the smallest zip prefix recorded for its id."""

    def __init__(self, tables: Tables):
        self._tables = tables
        self._centroids = materialize(compute_zip_centroids(tables.raw("geolocation")))

    def per_prefix(self, entity: str) -> DataFrame:
        """Return the geocoded zip prefixes with ``lat``, ``lng`` and the entity count as ``members``."""
        prefix_counts = (
            self._prefixes(entity)
            .groupBy("zip_prefix")
            .agg(F.count("*").alias("members"))
        )
        return prefix_counts.join(self._centroids, "zip_prefix")

    def with_place(self, df: DataFrame, entity: str) -> DataFrame:
        """Add ``<entity>_lat`` and ``<entity>_lng`` to order rows by ``<entity>_id``; null for unknown locations."""
        renames = {"lat": f"{entity}_lat", "lng": f"{entity}_lng"}
        key = f"{entity}_id"
        geocoded = lookup(
            self._prefixes(entity),
            self._centroids,
            "zip_prefix",
            *renames,
            how="inner",
            spread_by=key,
        )
        return lookup(
            df,
            geocoded.withColumnsRenamed(renames),
            key,
            *renames.values(),
            spread_by="order_id",
        )

    def with_distance(
        self, items: DataFrame, orders: DataFrame, *order_columns: str
    ) -> DataFrame:
        """Add ``order_columns`` and the seller-to-customer distance ``km`` to each item."""
        origins = self.with_place(items, "seller")
        destinations = self.with_place(orders, "customer")
        columns = ("customer_lat", "customer_lng", *order_columns)
        item_key = F.struct(
            *(name for name in ("seller_id", "order_item_id") if name in items.columns)
        )
        joined = lookup(
            origins,
            destinations,
            "order_id",
            *columns,
            spread_by=item_key,
            keys_from=items,
        )
        return joined.withColumn(
            "km",
            great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"),
        )

    def _prefixes(self, entity: str) -> DataFrame:
        entities = self._tables.raw(f"{entity}s").dropna(subset=f"{entity}_id")
        min_prefix = F.min(pad_zip_prefix(F.col(f"{entity}_zip_code_prefix")))
        return entities.groupBy(f"{entity}_id").agg(min_prefix.alias("zip_prefix"))


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean item freight and delivery time per 100 km shipping distance band (null if distance is unknown)."""
    tables = open_tables(spark, data_dir)
    items = LocationLookup(tables).with_distance(
        tables["silver_order_items"], tables["silver_orders"], "delivery_days"
    )
    band = (F.floor(F.col("km") / BAND_KM) * BAND_KM).cast("int")
    return items.groupBy(band.alias("band_km")).agg(
        F.count("*").alias("items"),
        F.avg("km").alias("avg_km"),
        F.avg("freight_value").alias("avg_freight"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )


def seller_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find underserved areas: per customer zip prefix, the seller count within 50 km and distance to the nearest."""
    locations = LocationLookup(open_tables(spark, data_dir))
    areas = materialize(
        locations.per_prefix("customer").withColumnRenamed("zip_prefix", "place")
    )
    sellers = locations.per_prefix("seller").withColumnRenamed("members", "weight")
    return areas.join(
        summarize_nearby_sites(areas, sellers, COVERAGE_RADIUS_KM), "place", "left"
    ).select(
        F.col("place").alias("zip_prefix"),
        F.col("members").alias("customers"),
        zero_if_null("within").alias(f"sellers_within_{COVERAGE_RADIUS_KM}km"),
        F.col("nearest_km").alias("nearest_seller_km"),
    )
