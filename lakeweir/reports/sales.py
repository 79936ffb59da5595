"""Data marts and reports over users, addresses, purchases and payments.

Child tables are pre-aggregated to one row per join key before every join, which avoids both fan-out and
skew from buyers with many purchases.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    lit,
    lower,
    nullif,
    row_number,
    trim,
    upper,
    when,
    zeroifnull,
)

from lakeweir.functions.text import parse_amount
from lakeweir.functions.time import timestamp_literal
from lakeweir.operators.merge import get_latest_per_key
from lakeweir.shop import PAID, PENDING, REJECTED


def _is_paid() -> Column:
    return col("status_pagamento") == PAID


def _sum_amounts(amounts: Column) -> Column:
    return zeroifnull(F.sum(amounts)).cast("decimal(28,2)")


def _get_latest_addresses(addresses: DataFrame) -> DataFrame:
    projected = addresses.select("usuario_id", "cidade", "estado", "updated_at", "id")
    return get_latest_per_key(
        projected, ["usuario_id"], ["updated_at", "id"], addresses=count("*")
    ).drop("updated_at", "id")


def _with_payment_counts(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    counts = {
        "payments": count("*"),
        "paid_payments": count_if(col("status") == PAID),
        "rejected_payments": count_if(col("status") == REJECTED),
    }
    payment_counts = payments.groupBy(col("compra_id").alias("id")).agg(
        *(n.alias(name) for name, n in counts.items())
    )
    return purchases.join(payment_counts, "id", "left").fillna(0, list(counts))


def build_user_profiles(
    users: DataFrame, addresses: DataFrame, purchases: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build one profile row per user, with address, purchase and payment metrics.

    The city and state come from the most recently updated address. Unparseable amounts are excluded from totals.
    """
    spending = (
        _with_payment_counts(purchases, payments)
        .groupBy("usuario_id")
        .agg(
            count("*").alias("purchases"),
            F.max("created_at").alias("last_purchase_at"),
            _sum_amounts(when(_is_paid(), parse_amount(col("valor")))).alias(
                "paid_total"
            ),
            F.sum("payments").alias("payments"),
            F.sum("rejected_payments").alias("rejected_payments"),
        )
    )
    joined = (
        users.select(col("id").alias("usuario_id"), "email")
        .join(_get_latest_addresses(addresses), "usuario_id", "left")
        .join(spending, "usuario_id", "left")
    )
    profiles = joined.selectExpr(
        "usuario_id AS id",
        "email",
        "addresses",
        "cidade",
        "estado",
        *spending.columns[1:]
    )
    return profiles.fillna(
        0, ["addresses", "purchases", "paid_total", "payments", "rejected_payments"]
    )


def compute_monthly_revenue(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases and paid revenue by month and payment method, with monthly subtotals and a grand total.

    Payment methods are trimmed and lowercased. A missing month or method is reported as `unknown`, so null marks a
    subtotal.
    """
    month = date_format(col("created_at").cast("date"), "yyyy-MM")
    method = nullif(lower(trim("metodo_pagamento")), lit(""))
    normalized = purchases.select(
        coalesce(month, lit("unknown")).alias("purchase_month"),
        coalesce(method, lit("unknown")).alias("payment_method"),
        "usuario_id",
        parse_amount(col("valor")).alias("amount"),
        _is_paid().alias("paid"),
    )
    measures = {
        "purchases": count("*"),
        "unreadable_values": count_if(col("amount").isNull()),
        "paid_purchases": count_if("paid"),
        "paid_total": _sum_amounts(when(col("paid"), col("amount"))),
        "buyers": count_distinct("usuario_id"),
    }
    group_by = ("purchase_month", "payment_method")
    aggregates = [expr.alias(name) for name, expr in measures.items()]
    # A rollup of empty input has no grand total, so add a zero row. Deduplication keeps the real total if there is one.
    totals = (
        normalized.rollup(*group_by)
        .agg(*aggregates)
        .unionByName(normalized.limit(0).agg(*aggregates), True)
    )
    grain = when(col("purchase_month").isNull(), "total").when(
        col("payment_method").isNull(), "month"
    )
    return get_latest_per_key(totals, group_by, ["purchases"]).select(
        grain.otherwise("method").alias("grain"), "*"
    )


def rank_top_buyers(
    users: DataFrame, addresses: DataFrame, purchases: DataFrame, top_n: int
) -> DataFrame:
    """Return each state's `top_n` buyers by paid total. Each task applies the limit before the ranking shuffle."""
    amounts = purchases.filter(_is_paid()).select(
        "usuario_id", parse_amount(col("valor")).alias("amount")
    )
    paid_totals = amounts.groupBy("usuario_id").agg(
        count("amount").alias("paid_purchases"),
        _sum_amounts(col("amount")).alias("paid_total"),
    )
    states = _get_latest_addresses(addresses).select(
        "usuario_id", upper(trim("estado")).alias("estado")
    )
    buyers = (
        paid_totals.filter("paid_purchases > 0")
        .join(states.filter(col("estado") != ""), "usuario_id")
        .join(users.select(col("id").alias("usuario_id"), "nome"), "usuario_id")
    )
    rank = row_number().over(
        Window.partitionBy("estado").orderBy(desc("paid_total"), "usuario_id")
    )
    ranked = buyers.select(
        "estado",
        rank.alias("buyer_rank"),
        "usuario_id",
        "nome",
        "paid_purchases",
        "paid_total",
    )
    return ranked.filter(col("buyer_rank") <= top_n)


def find_payment_mismatches(
    purchases: DataFrame, payments: DataFrame, report_time: datetime
) -> DataFrame:
    """Find purchases whose payment status is inconsistent with their payments or their expiry time."""
    paid_payments = col("paid_payments")
    problem = (
        when(paid_payments > 1, "paid_twice")
        .when(_is_paid() & (paid_payments == 0), "payment_missing")
        .when(
            (paid_payments == 1) & ~col("status_pagamento").eqNullSafe(PAID),
            "status_stale",
        )
        .when(
            (col("status_pagamento") == PENDING)
            & (col("expira_em") < timestamp_literal(report_time)),
            "overdue",
        )
    )
    checked = _with_payment_counts(purchases, payments).select(
        col("id").alias("purchase_id"),
        "status_pagamento",
        "payments",
        "paid_payments",
        problem.alias("problem"),
    )
    return checked.filter(col("problem").isNotNull())
