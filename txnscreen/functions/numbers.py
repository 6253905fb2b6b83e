"""Predicates and canonical string formatting for double columns."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    format_string,
    lit,
    lower,
    map_from_arrays,
    overlay,
    regexp_replace,
    replace,
    split,
    substring,
    try_divide,
    try_element_at,
    when,
)

INFINITY = float("inf")


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null."""
    return F.abs(value) < INFINITY


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return try_divide(part.cast("double") * 100, total)


def format_shortest_decimal(value: Column) -> Column:
    """Format `value` as the shortest round-trip string: 12.5, 10000000.0, 1.2e-05, 1e+16, inf or nan.

    The output is tokenized for embeddings, so it must not depend on the JVM. A plain cast is correct from
    0.001 up to ten million. Outside that range it switches notation, and at extremes it may emit extra digits.
    """
    magnitude = F.abs(value)
    cast_text = value.cast("string")
    positional = value.try_cast("decimal(38,21)").cast("string")
    scientific = concat(
        when(value < 0, "-").otherwise(""), _format_shortest_scientific(magnitude)
    )
    padded = when((magnitude >= 1e-4) & (magnitude < 1e16), positional).otherwise(
        scientific
    )
    return (
        when((magnitude >= 1e-3) & (magnitude < 1e7), cast_text)
        .when(
            (magnitude > 0) & (magnitude < INFINITY),
            regexp_replace(padded, r"(\.\d+?)0*$|\.?0*(?=e)", "$1"),
        )
        .otherwise(coalesce(replace(lower(cast_text), lit("inity")), lit("nan")))
    )


def _format_shortest_scientific(magnitude: Column) -> Column:
    """Format `magnitude` in scientific notation, e.g. 1.20e-05, at the first precision that round-trips.

    Values that need fewer than 15 digits are zero-padded to 15. Few rows reach this expression, but it must
    stay small: codegen repeats a subexpression at every use, and the JVM does not compile very long methods.
    """

    def format_scientific(precision: int) -> Column:
        return format_string(f"%.{precision - 1}e", magnitude)

    def round_trips(text: Column) -> Column:
        return text.try_cast("double").eqNullSafe(magnitude)

    # The JVM double-rounds the last digits of some large integers, so take their digits from a decimal.
    exact_integer = floor(magnitude * 2.0**-60).try_cast(
        "decimal(18)"
    ) * 2**60 + floor(magnitude % 2**60)
    jvm_digits = overlay(substring(format_scientific(18), 1, 19), lit(""), 2, 1)
    digits = when(
        (magnitude >= 1e16) & (magnitude < 1e35), exact_integer.cast("string")
    ).otherwise(jvm_digits)

    truncated = overlay(format_scientific(18), lit(""), 18, 2)
    rounding_pos = when(
        round_trips(format_scientific(16)) | round_trips(truncated), 17
    ).otherwise(18)
    rounded_digits = (
        overlay(digits, lit("."), rounding_pos, 0)
        .try_cast("decimal(17)")
        .cast("string")
    )
    high_precision = concat(
        overlay(rounded_digits, lit("."), 2, 0), substring(format_scientific(17), 19, 5)
    )

    special_cases = split(lit(" ".join(_special_case_reprs())), " ")
    return coalesce(
        try_element_at(
            map_from_arrays(special_cases.cast("array<double>"), special_cases),
            magnitude,
        ),
        when(round_trips(format_scientific(15)), format_scientific(15)).otherwise(
            high_precision
        ),
    )


def _special_case_reprs() -> list[str]:
    """List the shortest reprs that are not the nearest decimal of their length, or are shorter than the JVM's.

    These occur at powers of two, below which doubles are more densely spaced, and at the smallest subnormals.
    """
    powers = [2.0**exponent for exponent in range(-1074, 1024)]
    magnitudes = {
        *(
            power
            for power in powers
            if float(f"{power:.15e}") != power and repr(power).find("e") == 17
        ),
        *(power for power in powers if power < sys.float_info.min),
        *(
            float(f"{digit}e{exponent}")
            for digit in range(1, 10)
            for exponent in (-323, -322)
        ),
    }
    return [repr(magnitude) for magnitude in sorted(magnitudes)]
