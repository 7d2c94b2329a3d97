"""Render rows as audit lines: ``<marker>: +I{name=value, ...}``.

Pairs appear in the order given and a pair whose value is null is left out.
Integers print as plain decimals, text as is, and doubles as the shortest
decimal that reads back as the same double, in plain notation with at least
one digit after the point (``15.25``, ``169946138.22``, ``100.0``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field orders of the row taps. They follow the order in which the job's log
# lines print their fields (the order of a Java HashMap for these names).
INPUT_TAP_FIELDS = ["attr31", "distance", "sourceType", "eventTime", "vin", "source", "speed", "attr21", "attr32"]
OUTPUT_TAP_FIELDS = [
    "attr31", "distance", "sourceType", "windowStart", "eventTime", "cnt", "vin", "source", "speed", "attr21", "attr32",
]

# Tap markers: rows entering the window stage, rows leaving it, rows emitted
# by the window function, and the per-window size line.
INPUT_MARKER = "watermarkedStream"
OUTPUT_MARKER = "windowed_value"
WINDOW_ROW_MARKER = "ProcessWindowFunction"
WINDOW_SIZE_MARKER = "ProcessWindowFunctionTreeMap"


def _plain_at_scale(c: Column, scale: int) -> Column:
    dec = c.try_cast(T.DecimalType(38, scale)).cast("string")
    trimmed = F.rtrim(dec, F.lit("0"))
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def plain_double(c: Column) -> Column:
    """Shortest round-trip decimal of a double, in plain notation.

    The decimal cast keeps the digits of the shortest representation and
    writes them without an exponent; trailing zeros are then trimmed, keeping
    one digit after the point. Magnitudes below 0.01 use a finer decimal
    scale so no significant digit is cut; those beyond any decimal have their
    digits and exponent written out. NaN and infinities keep Spark's own text.
    Values of at most two decimals, as odometers give, are written from their
    whole hundredths, which costs a fraction of the casts.
    """
    # A lambda keeps the many cases out of the code generated for the row, which is too large to be compiled with them.
    return F.when(_has_two_decimals(c), _from_hundredths(c)).otherwise(F.get(F.transform(F.array(c), _any_double), F.lit(0)))


def _any_double(c: Column) -> Column:
    text = c.cast("string")
    small = (F.abs(c) < 0.01) & (c != 0)
    plain = F.when(small, _plain_at_scale(c, 37)).otherwise(_plain_at_scale(c, 20))
    fits = (F.abs(c) < 1e18) & ((F.abs(c) >= 1e-20) | (c == 0))
    return (
        F.when(c.isNull(), F.lit(None))
        .when(~fits & text.contains("E"), _written_out(text))
        .when(~fits | c.isNaN() | (text == "-0.0"), text)
        .otherwise(plain)
    )


def _hundredths(c: Column) -> Column:
    return F.rint(F.abs(c) * 100).try_cast("bigint")


def _has_two_decimals(c: Column) -> Column:
    """Whether the double nearest to a whole number of hundredths is ``c``; with up to 15 digits no shorter text reads back as it."""
    return (F.abs(c) >= 0.01) & (F.abs(c) < 1e13) & (_hundredths(c).cast("double") / F.lit(100.0) == F.abs(c))


def _from_hundredths(c: Column) -> Column:
    n = _hundredths(c)
    whole, tenth = F.call_function("div", n, F.lit(100)), F.call_function("div", n % 100, F.lit(10))
    last = F.when(n % 10 == 0, "").otherwise((n % 10).cast("string"))
    return F.concat(F.when(c < 0, "-").otherwise(""), whole.cast("string"), F.lit("."), tenth.cast("string"), last)


def _written_out(text: Column) -> Column:
    """``1.5E20`` and ``-2.5E-21`` in plain notation, for exponents beyond all digits."""
    digit, rest, exponent = (F.regexp_extract(text, r"([0-9])\.([0-9]+)E(-?[0-9]+)", i) for i in (1, 2, 3))
    digits, power = F.concat(digit, F.when(rest == "0", "").otherwise(rest)), exponent.try_cast("int")
    large = F.concat(digits, F.repeat(F.lit("0"), power + 1 - F.length(digits)), F.lit(".0"))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.concat(F.when(text.startswith("-"), "-").otherwise(""), F.when(power > 0, large).otherwise(small))


def value_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return plain_double(c)
    return c.cast("string")


def row_text(df: DataFrame, fields: list[str]) -> Column:
    """``+I{a=1, b=x}`` over the non-null ``fields`` of each row."""
    pairs = [F.concat(F.lit(f"{f}="), value_text(df, f)) for f in fields if f in df.columns]
    return F.concat(F.lit("+I{"), F.concat_ws(", ", *pairs), F.lit("}"))


def tap_message(df: DataFrame, marker: str, fields: list[str]) -> Column:
    """``marker: +I{a=1, b=x}`` over the non-null ``fields`` of each row."""
    return F.concat(F.lit(f"{marker}: "), row_text(df, fields))
