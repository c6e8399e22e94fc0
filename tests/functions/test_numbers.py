from math import inf

from pyspark.sql.functions import isnotnull

from tapewright.functions import numbers

INVALID_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "1,200",
    "1.5d",
    "0x1p3",
    "1e",
    "--",
    "1 2",
    "\t1",
    "١",
]


def test_safe_double_parses_decimals_and_defaults_invalid_input(applied):
    expected = {
        " 1.5 ": 1.5,
        "1e3": 1000.0,
        "-.5": -0.5,
        "+7.": 7.0,
        "1e999": 0.0,
    } | dict.fromkeys(INVALID_NUMBERS, 0.0)
    assert applied(numbers.safe_double, expected) == expected


def test_safe_integer_rounds_half_away_from_zero(applied):
    expected = {
        "1200.0": 1200,
        "2.5": 3,
        "-2.5": -3,
        "0.5": 1,
        "2.49999999999999999999": 2,
        "1e3": 1000,
    }
    expected |= dict.fromkeys(INVALID_NUMBERS, 0)
    assert applied(numbers.safe_integer, expected) == expected


def test_parse_integer_is_exact_up_to_64_bits(applied):
    expected = {str(value): value for value in (2**53 + 1, 2**63 - 1, -(2**63))}
    expected |= {
        str(2**63): None,
        f"{2**63 - 1}.5": None,
        "1e999999999": None,
        "1e-999999999": 0,
    }
    assert applied(numbers.parse_integer, expected) == expected


def test_safe_double_accepts_null_default(applied):
    assert applied(lambda text: numbers.safe_double(text, None), ["0", "n/a"]) == {
        "0": 0.0,
        "n/a": None,
    }


def test_nearest_integer(applied):
    expected = {
        2.5: 3,
        -2.5: -3,
        0.49999999999999994: 0,
        2.0**52 + 1: 2**52 + 1,
        2.0**63: None,
        -inf: None,
        None: None,
    }
    assert applied(numbers.nearest_integer, expected, "double") == expected


def test_finite_or_null_returns_null_for_nan_and_infinity(applied):
    def is_finite(text):
        return isnotnull(numbers.finite_or_null(text.cast("double")))

    expected = {"NaN": False, "Infinity": False, "-Infinity": False, "1e308": True}
    assert applied(is_finite, expected) == expected
