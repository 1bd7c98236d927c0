"""Feed schema definitions, and validation and parsing of text records."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions import (
    blank_to_null,
    empty_to_null,
    normalize_date,
    parse_bool,
    parse_integer,
)

_PARSERS = {"string": F.col, "bigint": parse_integer, "boolean": parse_bool}


class SchemaError(ValueError):
    """Raised when a table or file doesn't have the columns or types that its feed declares."""


@dataclass(frozen=True)
class Rule:
    """A validation rule. ``is_broken`` takes a field's cleaned text and parsed value; a null result passes."""

    name: str
    is_broken: Callable[[Column, Column], Column]


REQUIRED = Rule("required", lambda text, value: text.isNull())
INTEGER = Rule("integer", lambda text, value: value.isNull())
POSITIVE = Rule("positive", lambda text, value: value <= 0)
DATE_FORMAT = Rule(
    "date_format", lambda text, value: text.isNotNull() & normalize_date(text).isNull()
)


def pattern(regex: str) -> Rule:
    """Return a rule requiring the entire text to match ``regex``."""
    return Rule("pattern", lambda text, value: ~text.rlike(rf"\A(?:{regex})\z"))


def domain(*allowed: str) -> Rule:
    """Return a rule requiring the text to be one of ``allowed`` (case-sensitive)."""
    return Rule("domain", lambda text, value: ~text.isin(*allowed))


@dataclass(frozen=True)
class Field:
    """A column of a feed. Its rules are evaluated in order, and the first failure is reported."""

    name: str
    type: str = "string"
    nullable: bool = True
    stripped: bool = True
    rules: tuple[Rule, ...] = ()
    may_be_absent: bool = False

    def cleaned(self) -> Column:
        """Return the text passed to rules and parsers: trimmed if ``stripped`` is set, and null if empty."""
        return blank_to_null(self.name) if self.stripped else empty_to_null(self.name)


@dataclass(frozen=True)
class Feed:
    """A source system's export. ``key`` names the field that identifies a record."""

    name: str
    key: str
    fields: tuple[Field, ...]
    warns_of_repeats: bool = False

    @property
    def columns(self) -> list[str]:
        """All column names, in raw table order."""
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        """The column names that must appear in a file's header."""
        return [field.name for field in self.fields if not field.may_be_absent]

    @property
    def table(self) -> str:
        """The name of the feed's raw table."""
        return f"raw.{self.name}"

    @property
    def schema(self) -> str:
        """The DDL schema of the raw table."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def text_schema(self) -> str:
        """The all-string DDL schema of unparsed records."""
        return ", ".join(f"{name} string" for name in self.columns)


def validate(df: DataFrame, feed: Feed) -> DataFrame:
    """Validate and parse text records without a shuffle. Keeps all input columns and adds two.

    ``typed`` is a struct of the raw table's columns. ``violations`` is an array of
    ``(column_name, rule_name, bad_value)``, one per failing column and empty for a valid record.
    """
    cleaned_cols = {f"_text_{field.name}": field.cleaned() for field in feed.fields}
    parsed_cols = {
        f"_value_{field.name}": _PARSERS[field.type](f"_text_{field.name}")
        for field in feed.fields
    }
    failed_rule_cols = {
        f"_broken_{field.name}": _first_failed_rule(field)
        for field in feed.fields
        if field.rules
    }
    typed_sql = ", ".join(f"_value_{name} AS {name}" for name in feed.columns)
    violations = _violations_sql([field.name for field in feed.fields if field.rules])
    # The single-element explode blocks predicate pushdown. Without it, Spark would push a filter on
    # the violations below these projections, then clean and parse each field again for every rule.
    return (
        df.withColumns(cleaned_cols)
        .withColumns(parsed_cols)
        .withColumns(failed_rule_cols)
        .selectExpr(
            *df.columns,
            f"struct({typed_sql}) AS typed",
            f"explode(array({violations})) AS violations",
        )
    )


def _first_failed_rule(field: Field) -> Column:
    text = F.col(f"_text_{field.name}")
    value = F.col(f"_value_{field.name}")
    return F.coalesce(
        *[F.when(rule.is_broken(text, value), rule.name) for rule in field.rules]
    )


def _violations_sql(columns: list[str]) -> str:
    """Build the SQL for the violations array, with one entry for each of ``columns`` that fails a rule."""
    empty_array = "CAST(array() AS array<struct<column_name: string, rule_name: string, bad_value: string>>)"
    column_violations = [
        f"""if(_broken_{name} IS NULL, {empty_array},
               array(struct('{name}' AS column_name, _broken_{name} AS rule_name, {name} AS bad_value)))"""
        for name in columns
    ]
    all_valid = " AND ".join(["true", *[f"_broken_{name} IS NULL" for name in columns]])
    return f"if({all_valid}, {empty_array}, concat({', '.join([empty_array, *column_violations])}))"


def get_valid_records(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the records from :func:`validate` that pass every rule, in the schema of the feed's raw table."""
    return enforce_schema(
        validated_df.filter("size(violations) = 0").select("typed.*"), feed
    )


def bad_records(validated_df: DataFrame) -> DataFrame:
    """Return the records from :func:`validate` that fail a rule, with their original values and violations."""
    return validated_df.filter("size(violations) > 0").drop("typed")


def enforce_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Enforce the feed's exact column set, data types and not-null constraints on typed rows.

    Mismatched columns or types raise :class:`SchemaError` immediately. A null in a non-nullable
    column fails the job that reads or writes it, so the check needs no extra pass over the data.
    """
    expected = {(field.name, field.type) for field in feed.fields}
    actual = set(df.dtypes)
    if actual != expected:
        raise SchemaError(
            f"{feed.table} lacks {sorted(expected - actual)} and must not have {sorted(actual - expected)}"
        )

    def build_not_null_check(field: Field) -> str:
        error_expr = f"raise_error('{feed.table}.{field.name} must not be null')"
        return f"coalesce(`{field.name}`, {error_expr}) AS `{field.name}`"

    return df.selectExpr(
        *[
            field.name if field.nullable else build_not_null_check(field)
            for field in feed.fields
        ]
    )
