"""Column functions. Each expands to built-in Spark expressions and takes a column or its name."""

from tallydock.functions.dates import (
    day_band,
    month_start,
    normalize_date,
    parse_iso_date,
    require_iso_date,
    utc_date,
    utc_hour,
    week_start,
)
from tallydock.functions.metrics import (
    capped_ratio,
    distinct_sketch,
    fill_qty,
    overfill_flag,
    row_fill_rate,
    sum_if,
)
from tallydock.functions.text import (
    blank_to_null,
    empty_to_null,
    fill_default,
    keyword_flag,
    names_where,
    normalize_sku,
    parse_bool,
    parse_integer,
    squeeze_white_space,
    strip,
    surrogate_key,
)

__all__ = [
    "blank_to_null",
    "capped_ratio",
    "day_band",
    "distinct_sketch",
    "empty_to_null",
    "fill_default",
    "fill_qty",
    "keyword_flag",
    "month_start",
    "names_where",
    "normalize_date",
    "normalize_sku",
    "overfill_flag",
    "parse_bool",
    "parse_integer",
    "parse_iso_date",
    "require_iso_date",
    "row_fill_rate",
    "squeeze_white_space",
    "strip",
    "sum_if",
    "surrogate_key",
    "utc_date",
    "utc_hour",
    "week_start",
]
