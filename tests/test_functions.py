"""Tests for column expressions on hand-picked values. Malformed strings are synthetic."""

import csv
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from crisper.functions import dates, numbers, risk, text
from tests.odd_rows import BAD_DATES, EDGE_CASE_TEXTS, csv_text


def evaluate_cases(spark, expression, cases, schema="value string"):
    """Evaluate the expression and return a mapping from each input case to its result."""
    df = spark.createDataFrame(
        [c if isinstance(c, tuple) else (c,) for c in cases], schema
    )
    return dict(zip(cases, (row[0] for row in df.select(expression).collect())))


def assert_expression_results(spark, expression, expected, schema="value string"):
    assert evaluate_cases(spark, expression, expected, schema) == expected


def test_parse_date_accepts_only_complete_valid_dates(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "8/6/2024": date(2024, 8, 6),
        "08/06/2024": date(2024, 8, 6),
        "1582-10-10": date(1582, 10, 10),
        "0001-01-01": date(1, 1, 1),
        "12/31/9999": date(9999, 12, 31),
        **dict.fromkeys(
            [*BAD_DATES, "0000-01-01", "1/1/0000", "2024-02-1T", "+024-01-01"]
        ),
    }
    assert_expression_results(spark, dates.parse_date(F.col("value")), expected)


def test_weather_risk_requires_both_readings_strictly_above_thresholds(spark):
    expected = {
        (26.0, 81.0): "High",
        (25.0, 81.0): "Medium",
        (26.0, 80.0): "Medium",
        (20.0, 90.0): "Low",
        (30.0, 70.0): "Low",
        (None, 90.0): "Low",
    }
    assert_expression_results(
        spark,
        risk.weather_risk(),
        expected,
        "weather_temp double, weather_humidity double",
    )


def test_stock_risk_is_high_when_out_of_stock(spark):
    expected = {-1: "High", 0: "High", 4: "High", 5: "Low", None: "Low"}
    assert_expression_results(spark, risk.stock_risk(), expected, "stock_quantity long")


def test_units_to_cover_rounds_up_ignoring_floating_point_error(spark):
    expected = {2.5: 3, 0.0: 0, -6.0: 0, 3.0000000000004: 3, 3.00000001: 4, None: None}
    assert_expression_results(
        spark, numbers.units_to_cover(F.col("value")), expected, "value double"
    )


def test_means_round_half_to_even_exactly(spark):
    cases = [(amount, count) for amount in range(-30, 31) for count in (3, 8, 200)]
    cases += [(5 * 10**15 + 1, 10**18), (5 * 10**15, 10**18)]
    expected = {case: float(round(Fraction(*case), 2)) for case in cases} | {
        (None, 0): None
    }
    assert_expression_results(
        spark,
        numbers.mean_to_hundredths(F.col("a"), F.col("n")),
        expected,
        "a long, n long",
    )


def test_parse_price_strips_currency_symbols_and_separators(spark):
    expected = {
        "$1,149.00": Decimal("1149"),
        " $4.5 ": Decimal("4.5"),
        **dict.fromkeys(["ask", "$1.234", "$.5", "-2", "1" * 13, "4\n", None]),
    }
    assert_expression_results(spark, numbers.parse_price(F.col("value")), expected)


def test_parse_count_accepts_zero_fractional_part(spark):
    expected = {"12": 12, "12.0": 12, "1.2E1": 12, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(["12.5", "few", str(2**63), "1e400", None])
    assert_expression_results(spark, numbers.parse_count(F.col("value")), expected)


def test_parse_plain_number_rejects_malformed_and_out_of_range_values(spark):
    expected = {"-07": -7, **dict.fromkeys(["5.0", "+5", " 5", "1e1", str(2**31)])}
    assert_expression_results(
        spark, numbers.parse_plain_number(F.col("value"), "int"), expected
    )


def test_csv_fields_matches_python_csv_module(spark):
    lines = [
        "a,,b,",
        '"a,b","say ""hi""",""',
        'in"side,x',
        '"open,ended',
        '"a"b,c',
        '"""',
        ",",
    ]
    lines += [" a ", 'x,"' + 'very ""long"", ' * 20_000 + '",y']
    assert_expression_results(
        spark,
        text.csv_fields(F.col("value")),
        {line: _parse_csv_row(line) for line in lines},
    )


def test_quoted_line_breaks_do_not_split_csv_records(spark):
    records = [["id", value] for value in EDGE_CASE_TEXTS]
    records_col = F.transform(text.split_csv_records(F.col("value")), text.csv_fields)
    assert_expression_results(
        spark,
        records_col,
        {
            csv_text(records[0], records[1:], newline): records
            for newline in ("\n", "\r\n")
        },
    )


def test_parse_json_object_accepts_only_single_complete_object(spark):
    invalid_inputs = [
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1},{"a":1}',
        '[{"a":1}]',
        "{'a':1}",
        '{"a":1',
        "null",
    ]
    expected = {
        ' {"a":1}\n': True,
        "{}": True,
        **dict.fromkeys([*invalid_inputs, "", None], False),
    }
    assert_expression_results(
        spark, text.parse_json_object(F.col("value"), "a int").isNotNull(), expected
    )


def test_bare_nan_to_null_preserves_nan_inside_strings(spark):
    expected = {
        r'{"a":NaN,"NaN":"\": NaN","c":[NaN]}': r'{"a":null,"NaN":"\": NaN","c":[null]}'
    }
    assert_expression_results(spark, text.bare_nan_to_null(F.col("value")), expected)


def _parse_csv_row(line):
    previous_limit = csv.field_size_limit(len(line) + 1)
    try:
        return next(csv.reader([line]))
    finally:
        csv.field_size_limit(previous_limit)
