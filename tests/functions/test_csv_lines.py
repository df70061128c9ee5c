"""Test strict CSV parsing, covering every short combination of commas, quotes and a letter."""

from itertools import product

from pyspark.sql import functions as F

from ebbtide.functions import csv_lines
from tests.comparison import collect_as_dict
from tests.samples import format_csv_line, make_df


def make_lines_df(spark, lines):
    return make_df(spark, "line string", [(line,) for line in lines])


def parse_values_by_line(spark, lines, field_count):
    values = F.transform(csv_lines.split_fields(F.col("line")), csv_lines.unquote_field)
    valid_df = make_lines_df(spark, lines).filter(
        csv_lines.has_field_count(F.col("line"), field_count)
    )
    return collect_as_dict(valid_df.withColumn("values", values), "line", "values")


def generate_csv_strings(max_length):
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product('a,"', repeat=n)
    ]


def test_valid_lines_round_trip_and_malformed_lines_are_rejected(spark):
    values_by_encoded_field = {
        format_csv_line([value], quote_all): value
        for value in [None, *generate_csv_strings(6)]
        for quote_all in (False, True)
    }
    short_fields = [field for field in values_by_encoded_field if len(field) <= 6]
    expected = {
        f"{left},{right}": [
            values_by_encoded_field[left],
            values_by_encoded_field[right],
        ]
        for left, right in product(short_fields, repeat=2)
        if len(left + right) <= 6
    }
    assert parse_values_by_line(spark, generate_csv_strings(7), 2) == expected


def test_long_fields_are_not_truncated(spark):
    values = ['x",' * 200_000, "y" * 500_000, "\r\n\\"]
    valid_line = format_csv_line(values)
    unclosed_quote_line = format_csv_line(values) + ',"'
    assert parse_values_by_line(spark, [valid_line, unclosed_quote_line], 3) == {
        valid_line: values
    }


def test_header_match_is_order_and_case_sensitive_but_ignores_quoting(spark):
    valid_headers = ["id,age", '"id",age', '"id","age"']
    invalid_headers = [
        "age,id",
        "ID,age",
        "id, age",
        "id,age,",
        "id,age\n",
        '"id,age"',
        "id",
        "",
    ]
    is_header = csv_lines.is_header(F.col("line"), ["id", "age"])
    headers_df = make_lines_df(spark, valid_headers + invalid_headers).filter(is_header)
    assert {row.line for row in headers_df.collect()} == set(valid_headers)
