"""Tests for parsing and rounding. All input strings are synthetic, and many are intentionally malformed."""

import csv
import io
import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderloom.functions import csv_text
from orderloom.functions.money import round_money, to_cents, total
from orderloom.functions.parsing import TIMESTAMP_TYPE, infer_narrowest_type, parse_as
from orderloom.functions.text import normalize_text, extract_words
from tests.made_up import INVALID_NUMBERS, INVALID_TIMESTAMPS


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "data_type, readable, unreadable",
    [
        (
            "double",
            {" 12.90 ": 12.9, "-3": -3.0, "1.5e2": 150.0, "+.5": 0.5, "5.": 5.0},
            INVALID_NUMBERS,
        ),
        (
            "int",
            {" 5": 5, "+007": 7, "-2147483648": -(2**31)},
            ["4.0", "4/5", "2147483648", "5\n", "٥"],
        ),
        (
            TIMESTAMP_TYPE,
            {
                "2024-02-29": datetime(2024, 2, 29),
                " 2023-10-01T00:30:00 ": datetime(2023, 10, 1, 0, 30),
                "2024-03-05 10:00:00.1234567": datetime(2024, 3, 5, 10, 0, 0, 123456),
            },
            [
                *INVALID_TIMESTAMPS,
                "0000-00-00 00:00:00",
                "2024-03-05 10:00:60",
                "2024-03-05 10:00:00Z",
            ],
        ),
    ],
)
def test_parse_as_accepts_only_supported_formats(
    spark, configured, ansi, data_type, readable, unreadable
):
    with configured({"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(
            spark,
            lambda value: parse_as(value, data_type),
            [*readable, *unreadable, None],
        )
    assert actual == [*readable.values()] + [None] * (len(unreadable) + 1)


def test_single_incompatible_value_widens_inferred_type(spark):
    values_by_type = {
        "int": ["007", " -1 ", None],
        "bigint": ["1", "2147483648"],
        "double": ["1", "9223372036854775808"],
        TIMESTAMP_TYPE: ["2024-01-01", "2024-01-01 10:00:00"],
        "string": ["1", "2024-01-01"],
    }
    rows = [
        (name, value) for name, values in values_by_type.items() for value in values
    ]
    actual_df = (
        spark.createDataFrame(rows, "name string, value string")
        .groupBy("name")
        .agg(infer_narrowest_type(F.col("value")))
    )
    assert dict(actual_df.collect()) == {name: name for name in values_by_type}


def test_money_rounds_half_away_from_zero_despite_floating_point_error(spark):
    amounts = [1.005, 0.5 + 0.505, 0.1 + 0.2 + 0.705, -1.005, 1.0049]
    assert evaluate(spark, round_money, amounts, "double") == [
        1.01,
        1.01,
        1.01,
        -1.01,
        1.0,
    ]
    assert evaluate(spark, to_cents, amounts, "double") == [101, 101, 101, -101, 100]


def test_total_is_exact_in_any_order_and_preserves_fractional_cents(spark):
    amounts_df = spark.range(300_000).select(
        (F.col("id") % 3 * 100 + 0.1).alias("amount")
    )
    assert amounts_df.agg(F.sum("amount")).first()[0] != 30_030_000
    for num_partitions in (1, 7):
        assert (
            amounts_df.repartition(num_partitions).agg(total("amount")).first()[0]
            == 30_030_000
        )
    assert evaluate(spark, total, [0.125, 0.0001, None], "double") == pytest.approx(
        [0.1251], rel=1e-12
    )
    assert evaluate(spark, total, [1.0, math.inf], "double") == [math.inf]
    assert evaluate(spark, total, [None], "double") == [None]


def test_tokenization_normalizes_case_and_unicode_form(spark):
    texts = ["NÃO veio, na\u0303o_é 3x🙁boa", None]
    assert evaluate(
        spark, lambda text: extract_words(normalize_text(text), 3), texts
    ) == [["não", "veio", "não", "boa"], None]
    assert evaluate(
        spark, lambda text: normalize_text(text, keep_accents=False), ["NÃO"]
    ) == ["nao"]


def parsed(content):
    text = csv_text.normalize_csv_text(content)
    return F.when(
        csv_text.is_well_formed(text),
        F.transform(csv_text.records(text), csv_text.fields),
    )


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(1)
    files, expected = [], []
    for _ in range(200):
        rows = [
            [
                "".join(rng.choices('a ,"\n\\é', k=rng.randrange(5)))
                for _ in range(rng.randint(1, 4))
            ]
            for _ in range(rng.randrange(5))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_terminator = rng.choice(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
            rows
        )
        files.append(buffer.getvalue())
        expected.append([[field or None for field in row] for row in rows])
    assert evaluate(spark, parsed, files) == expected


def test_csv_with_misplaced_or_unclosed_quotes_is_malformed(spark):
    assert (
        evaluate(spark, parsed, ['a,b"c', 'a,"b', 'a,"b"c', 'a, "b"', 'a,"b""'])
        == [None] * 5
    )


def test_large_files_and_long_fields_are_not_truncated(spark):
    field = 'line "quoted",\n' * 100_000
    content = "a,b\n" * 200_000 + '"' + field.replace('"', '""') + '"'
    summary = evaluate(
        spark,
        lambda text: F.struct(F.size(parsed(text)), F.element_at(parsed(text), -1)),
        [content],
    )
    assert summary == [(200_001, [field])]
