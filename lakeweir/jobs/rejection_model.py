"""A logistic regression model that predicts the probability that a payment attempt is rejected."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    struct,
    when,
    zeroifnull,
)

from lakeweir.functions.text import parse_amount
from lakeweir.operators.joins import skew_aware_join
from lakeweir.session import cached
from lakeweir.shop import PAID, REJECTED
from lakeweir.sources.layout import Layout
from lakeweir.sources.table import LakeTable

NEW_ACCOUNT_DAYS = 30
MIN_PROBABILITY = 1e-6

# Task completion order is nondeterministic and affects the weights' last digits, so they are rounded before saving.
WEIGHT_DECIMALS = 4


def build_payment_examples(
    payments: DataFrame, purchases: DataFrame, users: DataFrame
) -> DataFrame:
    """Label paid and rejected attempts and join the purchase and buyer attributes known before each attempt."""
    attempts = payments.filter(col("status").isin(PAID, REJECTED)).select(
        col("id").alias("payment_id"),
        "compra_id",
        (col("status") == REJECTED).alias("rejected"),
    )
    dated_purchases = purchases.filter(col("created_at").isNotNull()).select(
        col("id").alias("compra_id"),
        "usuario_id",
        "valor",
        "metodo_pagamento",
        "created_at",
    )
    buyers = users.select(
        col("id").alias("usuario_id"), "idade", col("created_at").alias("joined_at")
    )
    enriched_df = skew_aware_join(
        dated_purchases, buyers, ["usuario_id"], "left", spread_by=["compra_id"]
    )
    return skew_aware_join(
        attempts, enriched_df, ["compra_id"], "inner", spread_by=["payment_id"]
    ).drop("compra_id", "usuario_id")


def open_model(spark: SparkSession, location: str) -> LakeTable:
    """Open the model table of rejection log odds per payment method. The weights are in its `notes` metadata."""
    return LakeTable(
        spark,
        location,
        Layout({"method": "struct<metodo_pagamento: string>", "method_odds": "double"}),
    )


def fit_model(model: LakeTable, examples: DataFrame) -> None:
    """Fit the model to labelled examples and overwrite the previously saved model."""
    rejected_count = count_if("rejected")
    total_count = count("*")
    log_odds = log((rejected_count + 1) / (total_count - rejected_count + 1))
    overall_log_odds, num_rejected, num_examples = examples.select(
        log_odds, rejected_count, total_count
    ).first()
    weights, intercept = {}, overall_log_odds
    with cached(
        examples.groupBy(_method_join_key().alias("method")).agg(
            log_odds.alias("method_odds")
        )
    ) as method_odds:
        if 0 < num_rejected < num_examples:
            features = _feature_columns(overall_log_odds)
            training_df = _with_method_odds(examples, method_odds).select(
                col("rejected").cast("double").alias("label"),
                array_to_vector(array(*features.values())).alias("features"),
            )
            lr_model = LogisticRegression(
                regParam=1 / num_examples, maxIter=30, tol=1e-5
            ).fit(training_df)
            weights, intercept = (
                dict(zip(features, lr_model.coefficients.toArray())),
                lr_model.intercept,
            )
        metadata = {
            "overall_odds": overall_log_odds,
            "intercept": round(intercept, WEIGHT_DECIMALS),
            "weights": {
                name: round(float(weight), WEIGHT_DECIMALS)
                for name, weight in weights.items()
            },
        }
        model.overwrite(method_odds, metadata)


def predict(model: LakeTable, examples: DataFrame) -> DataFrame:
    """Add a `probability` column with the predicted rejection probability, strictly between 0 and 1."""
    metadata = model.version.notes
    features = _feature_columns(metadata["overall_odds"])
    margin = sum(
        (features[name] * weight for name, weight in metadata["weights"].items()),
        lit(metadata["intercept"]),
    )
    max_margin = lit(math.log(1 / MIN_PROBABILITY))
    probability = 1 / (1 + exp(-greatest(least(margin, max_margin), -max_margin)))
    return _with_method_odds(examples, model.read()).select(
        *examples.columns, probability.alias("probability")
    )


def _method_join_key() -> Column:
    """Wrap the payment method in a struct to make a null-safe join key."""
    return struct("metodo_pagamento")


def _with_method_odds(examples: DataFrame, method_odds: DataFrame) -> DataFrame:
    return skew_aware_join(
        examples.withColumn("method", _method_join_key()),
        method_odds,
        ["method"],
        "left",
        spread_by=["payment_id"],
    )


def _feature_columns(overall_log_odds: float) -> dict[str, Column]:
    amount = parse_amount(col("valor"))
    log_amount = when(amount > 0, log1p(amount))
    age = when(col("idade").between(0, 110), col("idade") / 100)
    features = {
        "method_odds": coalesce("method_odds", lit(overall_log_odds)),
        "log_amount": log_amount,
        "no_amount": log_amount.isNull(),
        "age": age,
        "no_age": age.isNull(),
        "at_night": hour("created_at") < 6,
        "new_account": datediff("created_at", "joined_at") < NEW_ACCOUNT_DAYS,
        "no_account": col("joined_at").isNull(),
    }
    return {
        name: zeroifnull(feature.cast("double")) for name, feature in features.items()
    }
