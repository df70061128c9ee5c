"""Test the parsers against Python reference implementations. Malformed inputs are synthetic."""

import re
from datetime import date
from itertools import product

import pytest

from ebbtide.functions import parsing
from tests.comparison import collect_as_dict
from tests.messy_data import EDGE_CASE_DATES, EDGE_CASE_NUMBERS
from tests.samples import make_df

SHORT_TEXTS = [
    "".join(chars) for n in range(5) for chars in product("019+-. \t\x7f٣", repeat=n)
]
INTEGER_BOUNDARIES = [
    str(sign * 2**bits + offset)
    for sign in (1, -1)
    for bits in (15, 31)
    for offset in (-1, 0)
]
NUMBER_INPUTS = {
    *SHORT_TEXTS,
    *INTEGER_BOUNDARIES,
    *EDGE_CASE_NUMBERS,
    "0" * 40 + "7",
    "1000000000\n",
    "\x001000000000",
}


def apply_parser(spark, inputs, parse):
    df = make_df(spark, "text string", [(text,) for text in inputs])
    return collect_as_dict(df.withColumn("value", parse("text")), "text", "value")


def parse_number_in_range(text, pattern, low, high):
    if text is not None and re.fullmatch(pattern, text) and low <= int(text) <= high:
        return int(text)
    return None


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"], autouse=True)
def either_cast_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


@pytest.mark.parametrize(("sql_type", "limit"), [("smallint", 2**15), ("int", 2**31)])
def test_parse_integer_accepts_only_digits_with_optional_sign_and_spaces(
    spark, sql_type, limit
):
    expected = {
        text: parse_number_in_range(text, " *[+-]?[0-9]+ *", -limit, limit - 1)
        for text in NUMBER_INPUTS
    }
    assert (
        apply_parser(
            spark, NUMBER_INPUTS, lambda column: parsing.parse_integer(column, sql_type)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("parse", "low", "high"),
    [(parsing.parse_code, 0, 32767), (parsing.parse_age, 1, 100)],
)
def test_code_and_age_parsers_accept_only_unsigned_integers_in_range(
    spark, parse, low, high
):
    expected = {
        text: parse_number_in_range(text, "[0-9]+", low, high) for text in NUMBER_INPUTS
    }
    assert apply_parser(spark, NUMBER_INPUTS, parse) == expected


def test_parse_compact_date_accepts_only_valid_yyyymmdd_dates(spark):
    def parse_expected_date(text):
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch("[0-9]{8}", text or "")
                else None
            )
        except ValueError:
            return None

    years = (0, 1, 999, 1582, 1900, 2000, 2015, 2016, 9999)
    date_parts = product(years, [*range(14), 99], [*range(34), 60, 99])
    inputs = {f"{year:04}{month:02}{day:02}" for year, month, day in date_parts}
    inputs |= {
        *EDGE_CASE_DATES,
        *INTEGER_BOUNDARIES,
        "020160101",
        "20160101 ",
        "-0010101",
        "\t0160101",
    }
    assert apply_parser(spark, inputs, parsing.parse_compact_date) == {
        text: parse_expected_date(text) for text in inputs
    }


def test_parse_flag_and_empty_to_null_do_not_trim_whitespace(spark):
    inputs = ["1", "1 ", "0", "", " ", None]
    expected_flags = [True, False, False, False, False, None]
    assert apply_parser(spark, inputs, parsing.parse_flag) == dict(
        zip(inputs, expected_flags)
    )
    assert apply_parser(spark, inputs, parsing.empty_to_null) == {
        text: text or None for text in inputs
    }
