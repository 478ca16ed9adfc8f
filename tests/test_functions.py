"""Test column expressions against pure-Python references. All malformed inputs are synthetic."""

from fractions import Fraction
from itertools import product

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from couponworks.functions import dates, offers, ratios, text
from tests import brute_force, made_up
from tests.compare import collect_rows

hypothesis_settings = hypothesis.settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def results(spark, values, *expressions):
    """Load the values into string column ``v`` and return each with its expression results."""
    df = made_up.table(spark, [(value,) for value in values], "v string")
    return collect_rows(df.repartition(2).select("v", *expressions))


def enumerate_strings(alphabet, max_length):
    return [
        "".join(t) for n in range(max_length + 1) for t in product(alphabet, repeat=n)
    ]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, settings):
    with settings({"spark.sql.ansi.enabled": request.param}):
        yield


def test_number_and_integer_parsing(spark, either_mode):
    values = enumerate_strings("09.e+- d\t\n", 4) + made_up.OFFERS + made_up.DISTANCES
    values += [
        "1e308",
        "1e309",
        "1e-999",
        "9" * 308,
        "9" * 309,
        "1f",
        "0x1p3",
        "inf",
        "-Infinity",
    ]
    for value, number, integer in results(
        spark, values, text.to_number("v"), text.to_integer("v")
    ):
        assert number == brute_force.parse_number(value), repr(value)
        expected = brute_force.integer(value)
        assert integer == (
            expected if expected is None or abs(expected) < 10**18 else None
        ), repr(value)


def test_offer_parsing(spark, either_mode):
    values = enumerate_strings("05.:- x", 5) + made_up.OFFERS
    actual = results(spark, values, offers.face_value("v"), offers.fraction_saved("v"))
    for value, face_value, fraction_saved in actual:
        assert face_value == brute_force.parse_discount(value), repr(value)
        assert fraction_saved == brute_force.parse_discount(value, calendar=True), repr(
            value
        )


def test_offer_types(spark, either_mode):
    expected = {
        (None, 0, 0),
        ("null", 0, 0),
        ("", 1, 0),
        ("fixed", 1, 1),
        ("0.9", 1, 1),
        ("60：6", 1, 1),
        ("20:", 1, 2),
        ("150:20", 1, 2),
        ("100:10:x", 2, 2),
        ("::", 2, 2),
        ("1:2:3:4", None, None),
    }
    values = [row[0] for row in expected]
    actual = results(
        spark, values, offers.type_by_form("v"), offers.type_by_meaning("v")
    )
    assert set(actual) == expected


def test_date_parsing_and_digit_extraction(spark, either_mode):
    years = (0, 1, 4, 100, 1582, 1900, 2000, 2023, 2024, 9999)
    values = [
        f"{y:04}{m:02}{d:02}"
        for y in years
        for m in range(15)
        for d in (*range(34), 99)
    ]
    values += [f"{year:04}0229" for year in range(10_000)]
    values += made_up.DATES + [
        "20240105\n",
        "2024010\n",
        "\t2024010",
        "-2024010",
        "2024.105",
    ]
    values += [f"2{middle}1" for middle in enumerate_strings("01 -T", 6)] + [
        "2024011 ",
        "1000101\x7f",
    ]
    parsers = (dates.to_day("v"), dates.month_digits("v"), dates.day_digits("v"))
    for value, day, month, day_digits in results(spark, values, *parsers):
        assert day == brute_force.day(value), repr(value)
        if brute_force.has_eight_digits(value):
            assert (month, day_digits) == (int(value[4:6]), int(value[6:])), repr(value)
        else:
            assert (month, day_digits) == (None, None), repr(value)


def test_day_of_month_ignores_year_and_month_characters(spark, either_mode):
    values = [f"yyyyé-{suffix}" for suffix in enumerate_strings("05 +-.x\t", 2)]
    for value, day in results(spark, values, dates.day_of_month("v")):
        assert day == brute_force.integer(value[6:8]), repr(value)


def assert_gaps_match(spark, pairs):
    df = made_up.table(spark, pairs, "a string, b string").repartition(2)
    for start, end, within in collect_rows(
        df.select("*", text.integer_gap_within("a", "b", 15))
    ):
        assert within is bool(brute_force.label(start, end)), (start, end)


def test_integer_gap_at_numeric_boundaries(spark, either_mode):
    bases = [
        sign * m * 10**e
        for sign in (1, -1)
        for m in (0, 1, 37)
        for e in (8, 18, 19, 38, 60)
    ]
    numbers = [
        base + offset
        for base in bases + [2**63, -(2**63)]
        for offset in (-16, -8, -1, 0, 7, 15)
    ]
    values = (
        [str(n) for n in set(numbers)]
        + [f" {n:+030} " for n in numbers[::7]]
        + made_up.DATES
    )
    values += ["1" + "9" * 12 + "0" * 9, "1" + "0" * 21, "2" + "0" * 21, "1" + "9" * 21]
    values += ["1.0", "1\t"]
    assert_gaps_match(spark, list(product(values, repeat=2)))


@hypothesis_settings
@hypothesis.given(
    st.lists(
        st.tuples(st.integers(-(10**45), 10**45), st.integers(-20, 20)), min_size=50
    )
)
def test_integer_gap_with_random_offsets(spark, cases):
    assert_gaps_match(spark, [(str(start), str(start + gap)) for start, gap in cases])


def test_integer_gap_rejects_out_of_range_limit(spark):
    with pytest.raises(ValueError, match="limit"):
        text.integer_gap_within("a", "b", 10**9)


def test_rounded_share_rounds_half_away_from_zero(spark, either_mode):
    pairs = [
        (part, whole) for whole in (3, 32, 800, 1600) for part in range(-60, whole + 1)
    ]
    pairs += [(57 * 10**11, 800 * 10**11), (57 * 10**11 - 1, 800 * 10**11), (0, 0)]
    df = made_up.table(spark, pairs, "part bigint, whole bigint")
    share = ratios.rounded_share(F.col("part"), F.col("whole"))
    for part, whole, actual in collect_rows(df.select("*", share)):
        if whole == 0:
            assert actual is None
        else:
            basis_points = int(Fraction(abs(part) * 10_000, whole) + Fraction(1, 2))
            assert actual == (basis_points if part >= 0 else -basis_points) / 10_000


def test_wilson_lower_bound_favors_larger_samples(spark):
    df = made_up.table(
        spark, [(2, 2), (81, 263), (0, 20), (95, 100)], "k bigint, n bigint"
    )
    bound = ratios.wilson_lower_bound(F.col("k"), F.col("n"))
    actual = [row[0] for row in collect_rows(df.select(bound))]
    assert actual == pytest.approx([0.3424, 0.2553, 0.0, 0.8882], abs=1e-4)
