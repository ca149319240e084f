"""Column expressions, checked against Python's text handling on fuzzed synthetic input."""

import json
import random
import re
import uuid
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrays_zip, col, inline, lit

from casetide.functions import dates, documents, numbers, scores, text


def evaluate_expression(spark, expression, values):
    df = spark.createDataFrame(pa.table({"value": values}))
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def fuzz_strings(seeds, alphabet, n=6000):
    """Generate ``n`` strings by replacing, inserting or deleting up to three characters of a seed."""
    rng = random.Random(1)
    results = []
    for _ in range(n):
        value = rng.choice(seeds)
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(value))
            value = (
                value[:pos]
                + rng.choice([*alphabet, ""])
                + value[pos + rng.randint(0, 1) :]
            )
        results.append(value)
    return results


def test_strip_and_split_lines_match_python(spark):
    values = fuzz_strings(
        ["", "a", "a\r\nb\n", " é\n\n"], " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0"
    )
    assert evaluate_expression(spark, text.split_lines, values) == [
        v.splitlines() for v in values
    ]
    values.append("\N{IDEOGRAPHIC SPACE}a\N{ZERO WIDTH SPACE}\N{LINE SEPARATOR}")
    assert evaluate_expression(spark, text.strip, values) == [v.strip() for v in values]


def test_iso_date_accepts_only_valid_yyyy_mm_dd_dates(spark):
    def parse_with_python(value):
        try:
            return (
                date.fromisoformat(value)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", value)
                else None
            )
        except ValueError:
            return None

    seeds = ["2024-02-29", "0001-01-01", "0000-01-01", "9999-12-31", "2024-3-9"]
    values = fuzz_strings(seeds, "0129-+ T\n\x7f:٣", n=30_000)
    assert evaluate_expression(spark, dates.iso_date, values) == list(
        map(parse_with_python, values)
    )


def test_count_or_zero_matches_python_int(spark):
    def parse_with_python(value):
        try:
            return int(value) if -(2**63) <= int(value) < 2**63 else 0
        except ValueError:
            return 0

    values = fuzz_strings(
        ["", "7", "1_000", str(2**63 - 1), str(-(2**63))], "0189+-_,. \xa0eN"
    )
    assert evaluate_expression(spark, numbers.count_or_zero, values) == list(
        map(parse_with_python, values)
    )


def test_parses_and_classifies_count_fields(spark):
    expected = {
        "-": (0, "none"),
        "+007": (7, "number"),
        "-1,204": (-1204, "grouped"),
        "NP": (None, "withheld"),
    }
    for field in ("", "n", "1.5", "1_0", "12,04", "1234,567", "9" * 19):
        expected[field] = (None, "unreadable")
    counts = evaluate_expression(spark, numbers.printed_figure, list(expected))
    kinds = evaluate_expression(spark, numbers.figure_kind, list(expected))
    assert list(zip(counts, kinds)) == list(expected.values())


def test_standard_json_matches_strict_parser(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def validate_with_python(value):
        try:
            json.loads(value, parse_constant=reject_constant)
        except ValueError:
            return None
        return value

    seeds = [
        '{"a": [1, -2.5e3, null], "b": "x\\n"}',
        "[true]",
        '"s"',
        "10",
        "NaN",
        "{}",
        "",
    ]
    values = fuzz_strings(seeds, "{}[]\",:'\\ \t\n0.e-/u", n=20_000)
    assert evaluate_expression(spark, documents.standard_json, values) == list(
        map(validate_with_python, values)
    )


def test_week_end_returns_saturday_on_or_after_date(spark):
    days = [date(2024, 3, 2) + timedelta(days=n) for n in range(8)]
    assert evaluate_expression(spark, dates.week_end, days) == [days[0]] + [days[7]] * 7


def test_utc_timestamp_converts_timezone_aware_datetime(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, tzinfo=timezone(timedelta(hours=-5)))
    assert spark.range(1).select(dates.utc_timestamp(timestamp)).first()[0].hour == 7


def test_name_uuid_returns_deterministic_v3_uuid(spark):
    uuid_a, uuid_a_repeated, uuid_b = map(
        uuid.UUID, evaluate_expression(spark, text.name_uuid, ["a", "a", "b"])
    )
    assert uuid_a == uuid_a_repeated != uuid_b
    assert uuid_a.version == 3


@pytest.mark.parametrize(
    ("actual", "predicted", "expected"),
    [
        ([1, 3], [2.0, 5.0], (2.5, 1.5, -1.5)),
        ([4, 4], [4.0, 4.0], (0.0, 0.0, 1.0)),
        ([4, 4], [4.0, 6.0], (2.0, 1.0, 0.0)),
        ([4], [1.0], (9.0, 3.0, None)),
    ],
)
def test_regression_metrics_over_arrays_and_rows(spark, actual, predicted, expected):
    arrays_df = spark.range(1).select(lit(actual).alias("a"), lit(predicted).alias("p"))
    columns = col("a"), col("p")
    array_metrics = (scores.array_mse, scores.array_mae, scores.array_r2)
    assert (
        arrays_df.select(*(metric(*columns) for metric in array_metrics)).first()
        == expected
    )
    exploded_df = arrays_df.select(inline(arrays_zip("a", "p")))
    assert (
        exploded_df.agg(
            scores.mse(*columns), scores.mae(*columns), scores.r2(*columns)
        ).first()
        == expected
    )


def test_variance_of_constant_is_zero_across_partitions(spark):
    df = spark.range(0, 49_000, numPartitions=7).select(
        (col("id") % 1000 / 7).alias("value")
    )
    variances = df.groupBy("value").agg(scores.variance(col("value")).alias("variance"))
    assert variances.filter("variance != 0").isEmpty()
