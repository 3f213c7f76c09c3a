"""Column rules for clinical values: unit conversions, fraction cleaning,
score parsing and numeric recovery from free text. All are built-in
expressions, evaluated inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POUNDS_PER_KG = 2.205
# A plain decimal number: optional sign, digits with at most one point,
# optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# First unsigned number in a text: digits, optionally a point and digits.
FIRST_NUMBER = r"([0-9]+(\.[0-9]+)?)"


def round_half_away(v: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero, on its
    binary value scaled by ``10^digits`` (``round(x * 10^d) / 10^d``).

    Spark's ``round`` on a double rounds the shortest decimal text of the
    value, so 1.035 (binary 1.03499999...) would become 1.04; scaling first
    rounds the value actually stored, giving 1.03.
    """
    scale = F.lit(float(10 ** digits))
    return F.round(v * scale, 0) / scale


def fahrenheit_to_celsius(f: Column) -> Column:
    """``round((f - 32) * 5 / 9, 1)``, halves away from zero."""
    return round_half_away((f - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0), 1)


def pounds_to_kg(lb: Column) -> Column:
    return round_half_away(lb / F.lit(POUNDS_PER_KG), 1)


def normalize_fraction(v: Column) -> Column:
    """FiO2 as a fraction: [20, 100] is a percentage (divided by 100), (0.2, 1]
    is kept, anything else is null."""
    return (F.when((v >= 20) & (v <= 100), v / F.lit(100.0))
            .when((v > 0.2) & (v <= 1), v))


def leading_score(text: Column, width: int = 3) -> Column:
    """The first ``width`` characters of a label read as a signed number; null if they are anything else."""
    start = F.trim(F.substring(text, 1, width))
    return F.when(start.rlike(DECIMAL_NUMBER), start.try_cast("double"))


def recover_number_from_comment(comment: Column) -> Column:
    """Numeric result stated in a lab comment.

    The first unsigned number of the comment; null when the lower-cased
    comment says ``not done`` or ``unable`` -- unless it mentions both ``ptt``
    and ``unable`` (the PTT bound stated after an inability note stands).
    """
    low = F.lower(comment)
    number = F.regexp_extract(comment, FIRST_NUMBER, 1)
    value = F.when(number != "", number.try_cast("double"))
    ptt_bound = low.contains("ptt") & low.contains("unable")
    refused = low.contains("not done") | low.contains("unable")
    return F.when(comment.isNull(), F.lit(None).cast("double")) \
        .when(ptt_bound, value) \
        .when(refused, F.lit(None).cast("double")) \
        .otherwise(value)


def is_decimal_text(text: Column) -> Column:
    """Text that reads as a decimal number after trimming spaces."""
    return F.coalesce(F.trim(text).rlike(DECIMAL_NUMBER), F.lit(False))


def format_number(v: Column) -> Column:
    """A double as text the way results are written: ``5.0``, ``0.25``."""
    return v.cast("string")


def exact_mean(c: Column, digits: int | None = None) -> Column:
    """Mean of a double column summed in exact decimal arithmetic.

    A floating-point sum depends on the order partial sums are combined, so a
    rounded mean could change with the partitioning; the decimal sum does not.
    The exact mean is converted to the nearest double, then optionally rounded.
    """
    mean = F.avg(c.cast("decimal(38,10)")).cast("double")
    return round_half_away(mean, digits) if digits is not None else mean
