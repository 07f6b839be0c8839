"""Detect names that differ only in case, accents or spacing and therefore split one report group into several.

The model matches strings exactly and does not correct them. These jobs suggest corrections to the source owners.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import normalize_text
from orderloom.operators.frames import union_by_name
from orderloom.operators.joins import lookup
from orderloom.plans import silver
from orderloom.plans.tables import open_tables


def normalize_name(col_name: str) -> Column:
    """Lowercase a column's values, strip accents, collapse repeated spaces and trim."""
    return F.trim(
        F.regexp_replace(normalize_text(F.col(col_name), keep_accents=False), " +", " ")
    )


def suggest_spelling_corrections(locations: DataFrame) -> DataFrame:
    """Map each ``state`` and ``city`` spelling variant to the most frequent spelling of that location."""
    # Aggregate first so that normalization runs once per distinct spelling rather than once per row.
    counts = locations.dropna().groupBy("state", "city").agg(F.count("*").alias("rows"))
    normalized = counts.withColumn(
        "place",
        F.struct(normalize_name("state").alias("a"), normalize_name("city").alias("b")),
    )
    most_frequent = F.min(F.struct(F.negative("rows"), "state", "city"))
    canonical = normalized.groupBy("place").agg(
        most_frequent.state.alias("usual_state"),
        most_frequent.city.alias("usual_city"),
        F.sum("rows").alias("place_rows"),
    )
    return (
        lookup(
            normalized,
            canonical,
            "place",
            "usual_state",
            "usual_city",
            "place_rows",
            how="inner",
        )
        .filter(
            (F.col("state") != F.col("usual_state"))
            | (F.col("city") != F.col("usual_city"))
        )
        .drop("place")
    )


def city_spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map city spelling variants in the customer, seller and geolocation sources to their most frequent spellings."""
    tables = open_tables(spark, data_dir)
    prefixes = {
        "customers": "customer",
        "sellers": "seller",
        "geolocation": "geolocation",
    }
    return suggest_spelling_corrections(
        union_by_name(
            tables.raw(source)
            .select(f"{prefix}_state", f"{prefix}_city")
            .toDF("state", "city")
            for source, prefix in prefixes.items()
        )
    )


def suggest_translations(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Return each untranslated category with its product count and any translation matching its normalized name."""
    translated = silver.clean_translations(translations).dropna()
    product_counts = (
        products.groupBy("product_category_name")
        .agg(F.count("*").alias("products"))
        .dropna()
    )
    missing = product_counts.join(translated, "product_category_name", "left_anti")
    first_match = F.min(F.struct("product_category_name", "category_english"))
    candidates = translated.groupBy(
        normalize_name("product_category_name").alias("plain")
    ).agg(
        first_match.product_category_name.alias("variant_of"),
        first_match.category_english.alias("suggested_english"),
    )
    return (
        missing.withColumn("plain", normalize_name("product_category_name"))
        .join(candidates, "plain", "left")
        .drop("plain")
    )


def category_translation_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report categories missing from the translation table, with a suggested translation where one matches."""
    tables = open_tables(spark, data_dir)
    return suggest_translations(
        tables["silver_products"], tables.raw("category_translation")
    )
