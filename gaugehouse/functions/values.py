"""Convert between typed sample values and their stored string representation."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugehouse.functions.clock import iso_seconds

# The names of type ids 1 to 15, as stored in ``data_type``.
TYPE_NAMES = (
    "Boolean",
    "SByte",
    "Byte",
    "Int16",
    "UInt16",
    "Int32",
    "UInt32",
    "Int64",
    "UInt64",
    "Single",
    "Double",
    "String",
    "DateTime",
    "Guid",
    "Byte[]",
)
TYPE_IDS = {name: type_id for type_id, name in enumerate(TYPE_NAMES, start=1)}

# Stored type tags by category. ``Integer`` is used by cleanup audit rows.
INTEGER_TAGS = (
    "SByte",
    "Byte",
    "Int16",
    "UInt16",
    "Int32",
    "UInt32",
    "Int64",
    "UInt64",
    "Integer",
)
COUNTER_TAGS = ("UInt16", "UInt32", "UInt64")
FLOAT_TAGS = ("Single", "Double")
TEXT_TAGS = ("String", "Guid")

# Placeholders stored for a missing name or type, and for a missing value.
UNKNOWN = "Unknown"
NULL_TEXT = "null"

# Significant digits preserved in stored values.
SINGLE_DIGITS = 7
DOUBLE_DIGITS = 15

# Doubles just above a power of two are spaced twice as far apart as those below. For a few such powers the shortest
# representation therefore ends in 5 (a rounding tie), while Java's nearest representation of that length ends in 4.
_ROUNDING_EDGE_CASES = [
    power
    for power in (
        2.0**exponent
        for exponent in range(sys.float_info.min_exp, sys.float_info.max_exp)
    )
    if repr(power)
    == f"{power:.{DOUBLE_DIGITS}e}".replace("4e", "5e")
    != f"{power:.{DOUBLE_DIGITS}e}"
]

# Regex patterns for validating stored values.
_INTEGER_PATTERN = r"-?[0-9]{1,20}"
_COUNTER_PATTERN = r"[0-9]{1,20}"
_FLOAT_PATTERN = r"NaN|-?Infinity|-?[0-9]+(\.[0-9]+)?(E[+-][0-9]{2,3})?"
_FINITE_FLOAT_PATTERN = r"-?[0-9]{1,20}(\.[0-9]+)?(E[+-][0-9]{2})?"
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def has_known_type() -> Column:
    return F.col("type_id").between(1, len(TYPE_NAMES))


def type_name() -> Column:
    """Return a sample's type tag, such as ``Double`` or ``Int32[]``."""
    name = F.element_at(F.lit(list(TYPE_NAMES)), F.col("type_id"))
    array_suffix = F.when(F.col("is_array"), "[]").otherwise("")
    return F.when(has_known_type(), F.concat(name, array_suffix)).otherwise(UNKNOWN)


def format_value() -> Column:
    """A sample's value as stored text. Arrays keep only their type, as in ``System.Int32[]``."""
    type_id = F.col("type_id")
    is_array = has_known_type() & (F.col("is_array") | (type_id == TYPE_IDS["Byte[]"]))
    # Both float types share one branch. Separate branches make the generated code too large for the JVM to compile.
    digits = F.when(type_id == TYPE_IDS["Single"], SINGLE_DIGITS).otherwise(
        DOUBLE_DIGITS
    )
    formatted = (
        F.when(type_id.isNull(), NULL_TEXT)
        .when(is_array, F.concat(F.lit("System."), type_name()))
        .when(
            type_id == TYPE_IDS["Boolean"],
            F.when(F.col("v_bool"), "True").when(~F.col("v_bool"), "False"),
        )
        .when(
            type_id.between(TYPE_IDS["SByte"], TYPE_IDS["UInt64"]),
            F.col("v_int").cast("string"),
        )
        .when(
            type_id.between(TYPE_IDS["Single"], TYPE_IDS["Double"]),
            format_double(F.col("v_double"), digits),
        )
        .when(type_id == TYPE_IDS["DateTime"], iso_seconds("v_time"))
    )
    return F.coalesce(formatted, F.col("v_text"), F.lit(NULL_TEXT))


def format_double(value: Column, digits: Column) -> Column:
    """Format a double with at most ``digits`` significant digits: ``100``, ``0.3``, ``1.5E-05``, ``2E+15``, ``NaN``.

    Rounds the shortest decimal representation, with ties away from zero. Most sensor values are short enough to
    need no rounding, so they bypass the formatter, which is far more expensive than a cast.
    """
    as_string = value.cast("string")
    is_integral = (F.abs(value) < F.pow(10.0, digits)) & (value == F.rint(value))
    fits_precision = ~as_string.contains("E") & (F.length(as_string) <= digits + 1)
    formatted = _format_with_precision(
        _nudge_rounding_ties(value, digits), _precision(value, digits), "G"
    )
    return (
        F.when(
            value.isNull() | F.isnan(value) | (F.abs(value) == float("inf")), as_string
        )
        .when(is_integral, value.try_cast("bigint").cast("string"))
        .when(fits_precision, as_string)
        .otherwise(
            F.regexp_replace(formatted, r"(?:\.|(\.[0-9]*[1-9]))0*(?=E|$)", "$1")
        )
    )


def _format_with_precision(value: Column, precision: Column, conversion: str) -> Column:
    return F.printf(
        F.concat(F.lit("%."), precision.cast("string"), F.lit(conversion)), value
    )


def _precision(value: Column, digits: Column) -> Column:
    """Cap the precision for subnormals, which can have fewer than ``digits`` digits; Java may print an extra one."""
    reduced_digits = F.instr(F.abs(value).cast("string"), "E") - 3
    round_trips = (
        _format_with_precision(value, reduced_digits, "G").try_cast("double") == value
    )
    return F.least(
        F.when(F.abs(value) < sys.float_info.min, F.when(round_trips, reduced_digits)),
        digits,
    )


def _nudge_rounding_ties(value: Column, digits: Column) -> Column:
    """Shift a value slightly away from zero if its shortest representation is a rounding tie.

    Before Java 19 the formatter may start from a longer representation ending in 4999, which would round down.
    Those versions also double-round large integers, which can turn a trailing 448 into a false tie.
    """
    scientific = _format_with_precision(value, digits, "e")
    is_double_rounded = F.substring(
        F.abs(value).try_cast("bigint").cast("string"), digits + 1, 2
    ).eqNullSafe("44")
    is_tie = (
        scientific.contains("5e")
        & (scientific.try_cast("double") == value)
        & ~is_double_rounded
    )
    nudged = F.replace(scientific, F.lit("5e"), F.lit("8e")).try_cast("double")
    clamped = F.signum(value) * F.least(F.abs(nudged), F.lit(sys.float_info.max))
    next_double = value * (1 + sys.float_info.epsilon)
    return (
        F.when(is_tie, clamped)
        .when(F.abs(value).isin(_ROUNDING_EDGE_CASES), next_double)
        .otherwise(value)
    )


def parse_typed_columns() -> dict[str, Column]:
    """Parse a stored value by its type tag. At most one column is non-null; all are null for malformed values."""
    return {
        "v_bool": parse_boolean(),
        "v_int": _parse_value(INTEGER_TAGS, _INTEGER_PATTERN, "decimal(20,0)"),
        "v_double": _parse_value(FLOAT_TAGS, _FLOAT_PATTERN, "double"),
        "v_time": _parse_value(("DateTime",), _TIMESTAMP_PATTERN, "timestamp_ntz"),
        "v_text": F.when(F.col("data_type").isin(*TEXT_TAGS), F.col("value")),
    }


def parse_boolean() -> Column:
    return F.when(is_boolean_reading(), F.col("value") == "True")


def is_boolean_reading() -> Column:
    """Check whether a stored reading is a valid boolean."""
    return (F.col("data_type") == "Boolean") & F.col("value").isin("True", "False")


def is_counter_reading() -> Column:
    """Check whether a stored reading is a well-formed unsigned counter value."""
    return _matches_format(COUNTER_TAGS, _COUNTER_PATTERN)


def is_finite_float_reading() -> Column:
    """Check whether a stored reading is a finite float that is safe to use in arithmetic."""
    return _matches_format(FLOAT_TAGS, _FINITE_FLOAT_PATTERN)


def _matches_format(tags: tuple[str, ...], pattern: str) -> Column:
    return F.col("data_type").isin(*tags) & F.col("value").rlike(rf"\A(?:{pattern})\z")


def _parse_value(tags: tuple[str, ...], pattern: str, sql_type: str) -> Column:
    return F.when(_matches_format(tags, pattern), F.col("value").try_cast(sql_type))
