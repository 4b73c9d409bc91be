"""Column expressions that read the network's locale-formatted text.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrolake.registry import ROUTES

#: A reading's number: optional minus, digits, optional decimal comma and digits.
#: Patterns end in ``\z``; ``$`` would let a carriage return through.
DECIMAL_COMMA_NUMBER = r"^-?[0-9]+(,[0-9]+)?\z"
#: A station id in a data line: digits only.
DIGITS = r"^[0-9]+\z"
#: Day, month, year (2 or 4 digits), hour and minute of a reading time.
READING_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{2}|[0-9]{4}) ([0-9]{2}):([0-9]{2})\z"
#: Tokens that stand for "no value" in a landed file.
NULL_TOKENS = ("n/d", "")


def null_token(c: Column) -> Column:
    """NULL for the file's no-value tokens (``n/d`` or an empty field)."""
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def decimal_comma(c: Column) -> Column:
    """Text with a decimal comma (``12,5``, ``-3``) as a double; NULL if it is no number.

    The check is a strict pattern, so ``1.234,5``, ``NaN`` or a leading space
    are not numbers.
    """
    return F.when(c.rlike(DECIMAL_COMMA_NUMBER),
                  F.regexp_replace(c, ",", ".").cast("double"))


def loose_decimal_comma(c: Column) -> Column:
    """Station sheet coordinates: the text with ',' read as the decimal point.

    Accepts anything Spark reads as a finite double after the swap (integers,
    decimals, exponents); other text, NaN and infinities give NULL.
    """
    parsed = F.regexp_replace(c, ",", ".").try_cast("double")
    return F.when(~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf"))), parsed)


def decimal_point(c: Column) -> Column:
    """Text with a decimal point (map coordinates) as a finite double, else NULL."""
    parsed = F.trim(c).try_cast("double")
    return F.when(~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf"))), parsed)


def reading_time(text: Column, year_digits: Column) -> Column:
    """``dd/MM/yy HH:mm`` (meaning 20yy) or ``dd/MM/yyyy HH:mm`` as TIMESTAMP_NTZ.

    ``year_digits`` (2 or 4) picks the accepted width; the other width, an
    impossible date (31/02) or time (24:00) gives NULL. Minutes are kept.
    One pattern check fixes every field's position, so the parts are taken
    by position.
    """
    ok = text.rlike(READING_TIME) & (F.length(text) == year_digits + 12)

    def part(pos, length) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    year = part(F.lit(7), year_digits)
    year = F.when(year_digits == 2, year + 2000).otherwise(year)
    return F.when(ok, F.try_make_timestamp_ntz(
        year, part(F.lit(4), F.lit(2)), part(F.lit(1), F.lit(2)),
        part(year_digits + 8, F.lit(2)), part(year_digits + 11, F.lit(2)), F.lit(0)))


def sensor_route(sensor_id: Column) -> Column:
    """Metric of a sensor id: its 4th character, or ``M`` + 5th-6th; NULL if not loaded.

    Case-sensitive; short or malformed ids route nowhere.
    """
    kind = F.substring(sensor_id, 4, 1)
    code = F.when(kind == "M", F.concat(kind, F.substring(sensor_id, 5, 2))).otherwise(kind)
    routes = F.create_map(*[F.lit(x) for pair in sorted(ROUTES.items()) for x in pair])
    return F.try_element_at(routes, code)


def file_sensor(file_name: Column) -> Column:
    """The sensor id field of a landed file name (second ``_``-separated field)."""
    return F.split_part(file_name, F.lit("_"), F.lit(2))


def file_route(file_name: Column) -> Column:
    """Metric a landed file loads into, from the sensor field of its name."""
    return sensor_route(file_sensor(file_name))
