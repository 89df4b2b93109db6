"""Strict parsers for timestamps, booleans and numbers stored as strings.

Spark's casts are too permissive for raw exports: they accept `t` as true and `2024` as a date. Each
parser therefore validates the format first. Malformed values never fail a job.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    nanvl,
    regexp_extract_all,
    regexp_replace,
    when,
)

from keepsight.functions.names import named

WHITE_SPACE = r"\p{IsWhite_Space}"

# Accepted boolean strings (case-insensitive). Unrecognised values parse as false.
TRUE_VALUES = ("true", "1", "yes")
FALSE_VALUES = ("false", "0", "no")

_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?"
# Maps each time format token to its regex.
_TIME_TOKEN_PATTERNS = {
    "YYYY": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "DD": r"\d\d",
    "hh": r"\d\d",
    "mm": r"\d\d",
    "ss": r"\d\d(?:\.\d{1,6})?",
}
_TIME_TYPES = ("date", "timestamp", "timestamp_ntz")

_INTEGER_PATTERN = r"[+-]?\d++"
_FLOAT_PATTERN = rf"{_INTEGER_PATTERN}(?:\.\d++)?(?:[eE]{_INTEGER_PATTERN})?"

ColumnParser = Callable[[Column, str], Column]


def _full_match_pattern(pattern: str) -> str:
    return rf"\A{WHITE_SPACE}*+({pattern}){WHITE_SPACE}*+\z"


def is_spelled(text: Column, accepted_values: Iterable[str]) -> Column:
    """Check whether `text` matches one of `accepted_values`, ignoring case and surrounding whitespace."""
    return text.rlike("(?i)" + _full_match_pattern("|".join(accepted_values)))


def parse_timestamp(text: Column, time_format: str) -> Column:
    """The real time that a text writes in a format such as `DD.MM.YYYY hh:mm`; otherwise null.

    Each letter of `YYYY`, `MM`, `DD`, `hh`, `mm` and `ss` is one digit, and all else stands for itself.
    Seconds may have up to six decimals. Outer white space is ignored, and no time zone is involved.
    """
    parts = re.split(f"({'|'.join(_TIME_TOKEN_PATTERNS)})", time_format)
    tokens = parts[1::2]
    if len(set(tokens)) < len(tokens) or not {"YYYY", "MM", "DD"} <= set(tokens):
        raise ValueError(
            f"The time format {time_format!r} needs YYYY, MM and DD, and no part twice."
        )
    pattern = _full_match_pattern(
        "".join(
            (
                f"(?<{part}>{_TIME_TOKEN_PATTERNS[part]})"
                if part in tokens
                else re.escape(part)
            )
            for part in parts
        )
    )
    replacements = {
        token: f"${{{token}}}" if token in tokens else "00"
        for token in _TIME_TOKEN_PATTERNS
    }
    normalized = regexp_replace(
        text, pattern, "{YYYY}-{MM}-{DD} {hh}:{mm}:{ss}".format_map(replacements)
    )
    return when(text.rlike(pattern), normalized).try_cast("timestamp_ntz")


def to_time(
    value: Column, dtype: str = "string", formats: Sequence[str] = ()
) -> Column:
    """Convert to `timestamp_ntz` using the first matching format in `formats`, or null if none matches.

    Without formats, accepts only `YYYY-MM-DD`, optionally followed by a space or `T` and `hh:mm:ss` in whole seconds.
    """
    if dtype in _TIME_TYPES:
        return value.cast("timestamp_ntz")
    if formats:
        return coalesce(
            *(
                parse_timestamp(value.cast("string"), time_format)
                for time_format in formats
            )
        )
    # Most values need only the cheap first check. Null out malformed ones to avoid costly exceptions in the cast.
    trimmed = get(
        regexp_extract_all(value, lit(_full_match_pattern(_TIME_PATTERN)), 1), 0
    )
    validated = when(
        value.rlike(rf"\A{_TIME_PATTERN}\z"), value.cast("string")
    ).otherwise(trimmed)
    return validated.try_cast("timestamp_ntz")


def to_flag(value: Column, dtype: str = "string") -> Column:
    """Convert to boolean: true for `TRUE_VALUES` and false for everything else, including null."""
    if dtype == "boolean":
        return coalesce(value, lit(False))

    def matches_common_casing(literals: Sequence[str]) -> Column:
        variants = {
            variant
            for literal in literals
            for variant in (literal, literal.title(), literal.upper())
        }
        return value.cast("string").isin(sorted(variants))

    # Most values need only an equality check, which is much cheaper than the regex.
    fast_path = when(matches_common_casing(FALSE_VALUES), False).when(
        matches_common_casing(TRUE_VALUES), True
    )
    return coalesce(fast_path, is_spelled(value, TRUE_VALUES), lit(False))


def to_integer(value: Column, dtype: str = "string") -> Column:
    """Parse an optionally signed integer as a bigint, returning null if it is malformed or overflows 64 bits."""
    number = value.try_cast("bigint")
    return (
        when(value.rlike(rf"\A{_INTEGER_PATTERN}\z"), number)
        if dtype == "string"
        else number
    )


def to_real(value: Column, dtype: str = "string") -> Column:
    """Parse a decimal number with an optional exponent as a double. Malformed values and NaN become null."""
    number = value.try_cast("double")
    if dtype == "string":
        return when(value.rlike(rf"\A{_FLOAT_PATTERN}\z"), number)
    return nanvl(number, lit(None))


def coerce_columns(frame: DataFrame, parsers: dict[str, ColumnParser]) -> DataFrame:
    """Apply each parser to its column, skipping columns missing from the DataFrame."""
    return frame.withColumns(
        {
            name: parsers[name](named(name), dtype)
            for name, dtype in frame.dtypes
            if name in parsers
        }
    )


def coerce_timestamps(
    frame: DataFrame, columns: Iterable[str], formats: Sequence[str] = ()
) -> DataFrame:
    """Convert `columns` to timestamps with `to_time`, skipping missing columns. Invalid values become null."""
    return coerce_columns(
        frame, dict.fromkeys(columns, partial(to_time, formats=formats))
    )


def coerce_booleans(frame: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert `columns` to non-null booleans, skipping missing columns."""
    return coerce_columns(frame, dict.fromkeys(columns, to_flag))
