"""Column functions for cleaning strings and parsing integers, booleans and product codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space, in code point order.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Boolean literals used by the warehouse system, in lowercase.
TRUE_VALUES = ("true", "1", "yes")
FALSE_VALUES = ("false", "0", "no")

# Placeholder for null in a surrogate key, so that keys match those generated by dbt_utils.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"

_INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def strip(text: Column | str) -> Column:
    """Remove surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def blank_to_null(text: Column | str) -> Column:
    """Strip surrounding whitespace, returning null if the result is empty."""
    return empty_to_null(strip(text))


def squeeze_white_space(text: Column | str) -> Column:
    """Collapse consecutive whitespace into one space and trim, returning null if the result is empty."""
    return empty_to_null(F.trim(F.regexp_replace(text, f"[{WHITESPACE_CHARS}]+", " ")))


def fill_default(value: Column | str, default: object) -> Column:
    """Replace nulls with ``default``."""
    return F.coalesce(value, F.lit(default))


def normalize_sku(code: Column | str) -> Column:
    """Normalize a product code to the join key shared by both systems: remove hyphens, trim and uppercase."""
    return F.upper(F.trim(F.replace(code, F.lit("-"))))


def parse_integer(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a bigint, ignoring surrounding ASCII whitespace; null on failure."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_bool(text: Column | str) -> Column:
    """Parse the known boolean literals case-insensitively; return null for anything else, including ``y``."""
    normalized = F.lower(strip(text))
    return F.when(normalized.isin(*TRUE_VALUES), True).when(
        normalized.isin(*FALSE_VALUES), False
    )


def keyword_flag(text: Column | str, keyword: str) -> Column:
    """Return whether the text contains ``keyword`` as a case-insensitive substring, or null for null input."""
    return F.lower(text).contains(keyword.lower())


def surrogate_key(*columns: Column | str) -> Column:
    """Build a deterministic key from the MD5 hash of the hyphen-separated column values."""
    string_columns = [
        fill_default(as_column(column).cast("string"), NULL_KEY_PLACEHOLDER)
        for column in columns
    ]
    return F.md5(F.concat_ws("-", *string_columns))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    return F.array_compact(
        F.array(*[F.when(conditions[name], name) for name in sorted(conditions)])
    )
