"""Export the gold tables as CSV for dashboard tools that cannot connect to the warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.operators.frames import column, union_by_name
from orderloom.plans.tables import GOLD_BUILDERS, Tables, open_tables
from orderloom.sources.csv_files import read_csv_text, write_csv
from orderloom.sources.warehouse import Warehouse, get_or_create_warehouse

EXPORTS_DIR = "exports"


def export_gold(spark: SparkSession, tables: Tables, out_dir: str) -> DataFrame:
    """Overwrite the ``export_<table>`` directory of each gold table, then read the files back and profile them.

    The profile has one row per export and column, with the row count, non-null count and, for strings, character count.
    These match the source table unless the export lost or altered data.
    """

    def export_table(name: str) -> DataFrame:
        df = tables[name]
        export_name = f"export_{name}"
        write_csv(df, f"{out_dir}/{export_name}")
        return _describe_export(
            export_name,
            read_csv_text(spark, f"{out_dir}/{export_name}"),
            dict(df.dtypes),
        )

    return union_by_name(run_concurrently(spark, GOLD_BUILDERS, export_table).values())


def gold_csv_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the eight gold tables as CSV to the warehouse's ``exports`` directory, and verify them."""
    return export_gold(
        spark,
        open_tables(spark, data_dir),
        get_or_create_warehouse(spark, warehouse).path(EXPORTS_DIR),
    )


def _describe_export(
    export_name: str, csv_df: DataFrame, table_types: dict[str, str]
) -> DataFrame:
    def build_column_stats(position: int, name: str) -> Column:
        char_count = F.coalesce(F.sum(F.length(column(name))), F.lit(0))
        return F.struct(
            F.lit(export_name).alias("export_name"),
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.count("*").alias("row_count"),
            F.count(column(name)).alias("filled_count"),
            (
                char_count
                if table_types[name] == "string"
                else F.lit(None).cast("bigint")
            ).alias("char_count"),
        )

    stats = F.array(
        *(
            build_column_stats(position, name)
            for position, name in enumerate(csv_df.columns, start=1)
        )
    )
    return csv_df.agg(stats.alias("columns")).select(F.inline("columns"))
