"""Score formatting for the report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Non-zero magnitudes outside this range use scientific notation.
_FIXED_NOTATION_LOWER_BOUND = 1e-4
_FIXED_NOTATION_UPPER_BOUND = 1e16


def format_score(score: Column) -> Column:
    """Format a finite double with the fewest round-trip digits: 0.0001, 10000000.0, 2.5e-07."""
    return format_double(score, _to_shortest_decimal(score))


def format_double(value: Column, shortest_repr: Column) -> Column:
    """Format like ``format_score``, taking the digits from ``shortest_repr`` in Java notation."""
    magnitude = F.abs(value)

    padded = shortest_repr.cast("decimal(38,21)").cast("string")
    fixed_repr = F.regexp_replace(padded, r"(\.\d+?)0*$", "$1")

    one_digit_repr = F.format_string("%.0e", value)
    mantissa = F.substring_index(shortest_repr, "E", 1)
    exponent = F.substring_index(shortest_repr, "E", -1).cast("int")

    return (
        F.when(magnitude == 0, shortest_repr)
        .when(
            (magnitude >= _FIXED_NOTATION_LOWER_BOUND)
            & (magnitude < _FIXED_NOTATION_UPPER_BOUND),
            fixed_repr,
        )
        .when(one_digit_repr.cast("double") == value, one_digit_repr)
        .otherwise(F.format_string("%se%+03d", mantissa, exponent))
    )


def _to_shortest_decimal(value: Column) -> Column:
    """Format a double in Java notation, such as 1.0E-5, using Spark's bundled Jackson library.

    Casting to string is not enough: before Java 19 it formats 2e23 as 1.9999999999999998E23.
    """
    use_shortest_writer = F.lit(True)
    return F.java_method(
        F.lit("com.fasterxml.jackson.core.io.NumberOutput"),
        F.lit("toString"),
        value,
        use_shortest_writer,
    )
