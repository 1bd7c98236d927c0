"""Predict shortfall risk and lead time from features available when an order is placed."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.operators.joins import lookup_join, anti_join
from tallydock.plans.models.matching import read_order_linkage
from tallydock.plans.reports.orders import fill_status
from tallydock.session import checkpoint

# Number of feature hashing buckets. Hashing keeps every feature, however rare.
_N_FEATURES = 1 << 16
# L2 regularization strength, in units of one order's loss. It noticeably affects only rare features.
_SHRINKAGE = 3.0

_KNOWN_AT_ORDER_TIME = (
    "order_id",
    "canonical_sku",
    "region",
    "ordered_qty",
    "order_date",
    "requested_ship_date",
)


def _build_order_features() -> Column:
    """Build ``name=value`` tokens for product family, region, quantity bucket and requested lead time bucket."""
    requested_lead_days = F.datediff("requested_ship_date", "order_date")
    features = {
        "family": F.regexp_extract("canonical_sku", r"\p{L}+", 0),
        "region": F.col("region"),
        "size": F.floor(F.log2("ordered_qty")),
        "notice": F.floor(3 * F.log2(requested_lead_days + 1)),
    }
    return F.array(
        *[F.concat_ws("=", F.lit(name), value) for name, value in features.items()]
    )


def predict_order_outcome(
    orders: DataFrame, outcome: Column, cutoff: date, default: float
) -> DataFrame:
    """Train on orders before ``cutoff`` and return those from ``cutoff`` on with a ``prediction`` column.

    Uses logistic regression for a boolean outcome and linear regression for a numeric one. Orders with
    identical features are aggregated into weighted rows to shrink the training set. If there is no
    training data, the prediction is ``default``.
    """
    orders = orders.withColumns({"traits": _build_order_features(), "outcome": outcome})
    is_training = F.col("order_date") < F.lit(cutoff)
    is_boolean = dict(orders.dtypes)["outcome"] == "boolean"
    training_set = (
        orders.filter(is_training & F.isnotnull("outcome"))
        .groupBy("traits", *["outcome"] * is_boolean)
        .agg(F.expr("avg(double(outcome)) AS label"), F.count("*").alias("orders"))
    )
    encoder = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_N_FEATURES
    )
    training_set = checkpoint(encoder.transform(training_set))
    scoring_set = encoder.transform(orders.filter(~is_training))
    n_orders = training_set.agg(F.sum("orders")).first()[0]
    if not n_orders:
        return scoring_set.withColumn("prediction", F.lit(default))

    params = {
        "weightCol": "orders",
        "regParam": _SHRINKAGE / n_orders,
        "standardization": False,
        "maxIter": 15,
    }
    estimator = (
        LogisticRegression(family="binomial", **params)
        if is_boolean
        else LinearRegression(**params)
    )
    model = estimator.fit(training_set)
    # Clear the training summary: it would be sent to executors with the model, and its session isn't serializable.
    model._java_obj.setSummary(orders.sparkSession._jvm.scala.Option.empty())
    scored = model.transform(scoring_set)
    return (
        scored.withColumn("prediction", vector_to_array("probability")[1])
        if is_boolean
        else scored
    )


def predict_shortfall_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict the probability that each order from ``cutoff`` on does not ship in full."""
    linkage = read_order_linkage(spark, data_dir)
    orders = anti_join(
        fill_status(linkage), linkage.ledger.filter("order_rows > 1").select("order_id")
    )
    orders = orders.selectExpr(*_KNOWN_AT_ORDER_TIME, "shortfall_qty > 0 AS is_short")
    scored = predict_order_outcome(checkpoint(orders), F.col("is_short"), cutoff, 0.5)
    return scored.selectExpr("order_id", "is_short", "round(prediction, 6) AS risk")


def predict_lead_time(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict the days until the first directly linked shipment for each order from ``cutoff`` on.

    The target is log-transformed, so the model predicts a typical lead time rather than the mean of
    a long-tailed distribution.
    """
    linkage = read_order_linkage(spark, data_dir)
    orders = lookup_join(
        linkage.orders,
        linkage.ledger.filter("order_rows = 1"),
        ["order_id"],
        "inner",
        hint="merge",
    )
    orders = orders.selectExpr(
        *_KNOWN_AT_ORDER_TIME, "datediff(first_ship_date, order_date) AS actual_days"
    )
    log_days = F.expr("log1p(if(actual_days < 0, 0, actual_days))")
    scored = predict_order_outcome(checkpoint(orders), log_days, cutoff, 0.0)
    return scored.selectExpr(
        "order_id", "actual_days", "round(expm1(prediction), 3) AS predicted_days"
    )
