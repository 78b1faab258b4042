"""Strict number syntax for the text tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal: optional minus, digits, optional point with up to 16 digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]{0,16})?\z"
# Decimal number: optional sign, digits, optional fraction, optional exponent.
FLOAT_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
UNSIGNED_INT = r"^[0-9]+\z"
SIGNED_INT = r"^-?[0-9]+\z"


def _matches(text: Column, pattern: str) -> Column:
    return F.coalesce(text.rlike(pattern), F.lit(False))


def exact_price(text: Column) -> Column:
    """decimal(38,16) of a plain decimal field, NULL if malformed or too large."""
    return F.when(_matches(text, PLAIN_DECIMAL), text.try_cast("decimal(38,16)"))


def unsigned_long(text: Column) -> Column:
    """bigint of a digits-only field within 64 bits, else NULL."""
    return F.when(_matches(text, UNSIGNED_INT), text.try_cast("bigint"))


def signed_long(text: Column) -> Column:
    """bigint of an optionally negative integer field within 64 bits, else NULL."""
    return F.when(_matches(text, SIGNED_INT), text.try_cast("bigint"))


def number_double(text: Column) -> Column:
    """Nearest double of a decimal number field (possibly infinite); NULL if malformed."""
    return F.when(_matches(text, FLOAT_NUMBER), text.try_cast("double"))


def finite(value: Column) -> Column:
    """``value`` when it is a finite double, else NULL."""
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def finite_double(text: Column) -> Column:
    """Nearest double of a decimal number field; NULL if malformed or not finite."""
    return finite(number_double(text))
