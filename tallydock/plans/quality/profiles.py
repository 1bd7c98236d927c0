"""Data profiling for the raw tables. Each profile runs in a single pass using fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions import distinct_sketch, normalize_sku
from tallydock.operators.joins import union_by_name
from tallydock.plans.models.layers import read_raw_tables
from tallydock.sources.tables import read_table


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the exact ``row_count`` and ``null_count`` and a ``distinct_estimate`` for each column."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.hll_sketch_estimate(distinct_sketch(name)).alias("distinct_estimate"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(profiles).alias("profiles")).select(
        F.inline_outer("profiles")
    )


def find_frequent_values(df: DataFrame, share: float) -> DataFrame:
    """Find heavy hitters per string column: all values in at least ``share`` of the rows, and none below half that."""
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows. These sizes keep that
    # under 0.1 * share, so a threshold of 0.75 * share avoids both false negatives and false positives.
    top_k = math.ceil(2 / share)
    num_counters = math.ceil(40 / share)
    sketch_exprs = [
        f"struct('{name}' AS column_name, approx_top_k(`{name}`, {top_k}, {num_counters}) AS top)"
        for name in df.columns
    ]
    return (
        df.selectExpr(
            "count(*) AS total_rows", f"array({', '.join(sketch_exprs)}) AS sketches"
        )
        .selectExpr("total_rows", "inline(sketches)")
        .selectExpr(
            "column_name", "inline(top) AS (frequent_value, row_estimate)", "total_rows"
        )
        .filter(
            f"frequent_value IS NOT NULL AND row_estimate >= {0.75 * share} * total_rows"
        )
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for every column of both raw tables."""
    profiles = [
        profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in read_raw_tables(spark, data_dir).items()
    ]
    return union_by_name(*profiles)


def approx_dominant_values(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Estimate the most frequent products and accounts in the shipment feed."""
    raw = read_table(spark, data_dir, "raw_fulfillment")
    return find_frequent_values(
        raw.select(normalize_sku("sku").alias("canonical_sku"), "account_id"), share
    )
