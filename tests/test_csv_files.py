"""Test reading and writing CSV files. All content is synthetic, and some is deliberately malformed."""

import csv
import random
from os.path import getsize

import pytest
from pyspark.sql import functions as F

from orderloom.plans.bronze import (
    DECLARED_MANIFEST,
    LINEAGE_COLUMNS,
    Source,
    ingest,
    read_source,
)
from orderloom.sources.csv_files import read_csv_text, write_csv
from orderloom.sources.raw import COLUMNS, EXPORT_SOURCES, read_raw
from tests.comparing import assert_same_rows, recorded_scans

SMALL_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "1500"}


def write_random_file(path, alphabet, line_end):
    """Write a random CSV file and return the expected parsed rows. One field spans several blocks."""
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(3)]
        for _ in range(400)
    ]
    rows[200][1] = alphabet * 1000
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [["a", "b.c", "d"], *rows, [], ["short"], [*"long"]]
        )
    return [[field or None for field in row] for row in rows] + [
        ["short", None, None],
        ["l", "o", "n"],
    ]


@pytest.mark.parametrize("settings", [{}, SMALL_PARTITIONS_CONF])
def test_round_trip_preserves_text_and_overwrites_previous_export(
    spark, configured, awkward_dir, tmp_path, settings
):
    comments_df = read_raw(spark, awkward_dir, "raw_reviews").select(
        "review_comment_title", "review_comment_message"
    )
    write_csv(spark.range(5), f"{tmp_path}/texts")
    write_csv(comments_df.repartition(2), f"{tmp_path}/texts")
    expected_df = comments_df.select(
        *(F.nullif(name, F.lit("")) for name in comments_df.columns)
    )
    with configured(settings):
        assert_same_rows(read_csv_text(spark, f"{tmp_path}/texts"), expected_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("alphabet", ['ab,"é\\\n\n', 'ab,"é\\'])
def test_multi_block_read_matches_single_block_read(
    spark, configured, tmp_path, alphabet, line_end
):
    path = tmp_path / "large.csv"
    expected = write_random_file(path, alphabet, line_end)
    assert_same_rows(read_csv_text(spark, str(path)), expected)
    with configured(SMALL_PARTITIONS_CONF):
        df = read_csv_text(spark, str(path))
        assert df.columns == ["a", "b.c", "d"]
        assert_same_rows(df, expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_file_with_one_record_per_line_is_split_into_partitions(
    spark, configured, tmp_path, line_end
):
    path = tmp_path / "large.csv"
    expected = write_random_file(path, 'ab,"é\\', line_end)
    with configured(SMALL_PARTITIONS_CONF):
        df = read_csv_text(spark, str(path), one_record_per_line=True)
        assert_same_rows(df, expected)
        assert df.rdd.getNumPartitions() > 1


@pytest.mark.parametrize(
    "parts, expected",
    [
        (['\na,b\n1,"x\ny"\n2,z\n'], [("1", "x\ny"), ("2", "z")]),
        (["a,b\r\n1,x\r\n", 'a,b\n2,"r\r\ns"\n'], [("1", "x"), ("2", "r\r\ns")]),
        (["a,b\n1,x\n   \n2,y\n"], [("1", "x"), ("   ", None), ("2", "y")]),
        (["a,b\n1,x\ry\n2,z\n"], [("1", "x\ry"), ("2", "z")]),
        (["a,b\n1,x\r\n2,z\r\n"], [("1", "x\r"), ("2", "z\r")]),
        (
            ['a,b\n0,"two\nlines"\n1,12" wide\n'],
            [("0", "two\nlines"), ("1", '12" wide')],
        ),
    ],
)
@pytest.mark.parametrize("block_bytes", ["4", "128m"])
def test_irregular_files_parse_identically_at_any_block_size(
    spark, configured, tmp_path, parts, expected, block_bytes
):
    for i, text in enumerate(parts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    with configured({"spark.sql.files.maxPartitionBytes": block_bytes}):
        assert_same_rows(read_csv_text(spark, str(tmp_path)), expected)


def test_source_with_declared_types_is_read_lazily(spark, configured, tmp_path):
    (tmp_path / "prices.csv").write_text("zip,price\n" + "01310,2.5\n01310,n/d\n" * 500)
    spark.sparkContext.setJobGroup("declared", "")
    with configured(SMALL_PARTITIONS_CONF):
        df = read_source(
            spark,
            str(tmp_path),
            "prices.csv",
            Source("prices", {"price": "double"}, True),
        )
        # The only Spark job so far is the header read.
        assert (
            len(spark.sparkContext.statusTracker().getJobIdsForGroup("declared")) == 1
        )
        assert df.rdd.getNumPartitions() > 1
        assert_same_rows(
            df.groupBy("zip", "price").count(),
            [("01310", 2.5, 500), ("01310", None, 500)],
        )


def test_declared_manifest_scans_each_file_once_and_preserves_values(
    spark, warehouse, awkward_dir, tmp_path
):
    expected_tables = {}
    for source in EXPORT_SOURCES:
        df = read_raw(spark, awkward_dir, f"raw_{source}")
        string_columns = [
            name for name, data_type in df.dtypes if data_type == "string"
        ]
        line_breaks = "" if source == "reviews" else "\r\n"
        df = df.withColumns(
            {
                name: F.nullif(F.translate(name, line_breaks, "  "), F.lit(""))
                for name in string_columns
            }
        )
        expected_tables[f"bronze_{source}"] = (
            df.limit(0) if source == "products" else df
        )
        write_csv(expected_tables[f"bronze_{source}"], f"{tmp_path}/{source}.csv")
    with recorded_scans(spark) as scans:
        row_counts = ingest(warehouse, str(tmp_path), DECLARED_MANIFEST)
    assert sorted(scan.rows for scan in scans) == sorted(row_counts.values())
    for name, df in expected_tables.items():
        assert warehouse.table(name).dtypes[:-2] == list(
            COLUMNS[name.replace("bronze", "raw")].items()
        )
        assert (
            warehouse.table(name).drop(*LINEAGE_COLUMNS).exceptAll(df).isEmpty()
            and row_counts[name] == df.count()
        )


@pytest.mark.parametrize("one_record_per_line", [True, False])
def test_strict_source_rejects_schema_mismatches_and_leaves_table_unchanged(
    warehouse, tmp_path, one_record_per_line
):
    manifest = {
        "prices.csv": Source(
            "prices",
            {"zip": "string", "price": "double"},
            one_record_per_line,
            strict=True,
        )
    }
    (tmp_path / "prices.csv").write_text("zip,price\n01310, 2.5\n")
    ingest(warehouse, str(tmp_path), manifest)
    headers = ["price,zip", "zip,cost", "zip,Price", "zip", "zip,price,more"]
    error_cases = {f"{header}\n1,2\n": "header" for header in headers} | {
        "": "header",
        "zip,price\n1,12d\n": "holds 12d",
    }
    for text, error_pattern in error_cases.items():
        (tmp_path / "prices.csv").write_text(text)
        with pytest.raises(Exception, match=error_pattern):
            ingest(warehouse, str(tmp_path), manifest)
    assert warehouse.table("prices").drop(*LINEAGE_COLUMNS).collect() == [
        ("01310", 2.5)
    ]


def test_unnamed_column_gets_default_name(spark, tmp_path):
    (tmp_path / "one.csv").write_text(",a,b\n0,1,2\n")
    assert read_csv_text(spark, f"{tmp_path}/one.csv").first().asDict() == {
        "_c0": "0",
        "a": "1",
        "b": "2",
    }


@pytest.mark.parametrize("settings", [{}, SMALL_PARTITIONS_CONF])
def test_rejects_part_files_with_mismatched_headers(
    spark, configured, tmp_path, settings
):
    for name, text in {"1.csv": 'a,b\n1,"two\nlines"\n', "2.csv": "b,a\n2,1\n"}.items():
        (tmp_path / name).write_text(text)
    with configured(settings), pytest.raises(Exception, match="header"):
        read_csv_text(spark, str(tmp_path)).collect()


def test_compression_halves_file_size_and_preserves_rows(spark, tmp_path):
    df = spark.range(3000, numPartitions=2).select(
        F.md5(F.col("id").cast("string")).alias("order_id")
    )
    df = df.withColumn("text", F.lit(' "quoted",\nin two lines\\'))
    write_csv(df, f"{tmp_path}/plain")
    write_csv(df, f"{tmp_path}/compressed", compressed=True)
    uncompressed_size, compressed_size = (
        sum(map(getsize, tmp_path.glob(f"{name}/part-*")))
        for name in ("plain", "compressed")
    )
    assert compressed_size < uncompressed_size / 2
    assert_same_rows(read_csv_text(spark, f"{tmp_path}/compressed"), df)
