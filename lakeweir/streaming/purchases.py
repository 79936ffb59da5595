"""Streaming jobs that enrich purchases, match them with payments and maintain their totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, explode, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from lakeweir.functions.text import parse_amount
from lakeweir.functions.time import MILLIS_PER_DAY, epoch_micros
from lakeweir.jobs.lake import drop_deletes
from lakeweir.operators.capture import extract_log_changes
from lakeweir.operators.envelope import CHANGE_ORDER, decode_table_changes
from lakeweir.operators.joins import skew_aware_join
from lakeweir.operators.merge import (
    merge_partial_aggregates,
    commit_upserts,
    unseen_rows,
    winning_rows,
)
from lakeweir.session import side_by_side
from lakeweir.shop import CREATE, PAYMENTS, PURCHASES, SourceTable
from lakeweir.sources.layout import Layout
from lakeweir.sources.table import BatchId, LakeTable
from lakeweir.streaming.ingest import CHANGE_COLUMNS
from lakeweir.streaming.runner import Schedule, start_foreach_batch

BUYER_COLUMNS = ("nome", "sobrenome", "email")


def _extract_inserts(log_df: DataFrame, table: SourceTable) -> DataFrame:
    inserts = extract_log_changes(log_df, table).filter(col("op") == CREATE)
    return inserts.withColumn("commit_date", col("commit_ts").cast("date"))


def _open_by_commit_date(
    spark: SparkSession, location: str, key: tuple[str, ...], **columns: str
) -> LakeTable:
    layout = Layout(
        {**columns, "commit_date": "date"}, key, partition_by=("commit_date",)
    )
    return LakeTable(spark, location, layout)


def open_enriched_purchases(spark: SparkSession, location: str) -> LakeTable:
    """Open the table of new purchases with buyer details, partitioned by commit date."""
    return _open_by_commit_date(
        spark,
        location,
        ("lsn",),
        lsn="bigint",
        purchase_id="string",
        commit_ts="timestamp_ntz",
        usuario_id="string",
        amount="decimal(18,2)",
        **dict.fromkeys(BUYER_COLUMNS, "string"),
        user_found="boolean",
    )


def enrich_purchases(
    log_df: DataFrame, users: DataFrame, target: LakeTable, schedule: Schedule
) -> StreamingQuery:
    """Append each new purchase in the database log exactly once, with the buyer's name and email address."""
    buyers = users.select(
        col("id").alias("usuario_id"), *BUYER_COLUMNS, lit(True).alias("user_found")
    )
    purchases = _extract_inserts(log_df, PURCHASES).select(
        "lsn",
        col("id").alias("purchase_id"),
        "commit_ts",
        "commit_date",
        "usuario_id",
        parse_amount(col("valor")).alias("amount"),
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with unseen_rows(target, batch_df) as new_purchases:
            joined = skew_aware_join(
                new_purchases, buyers, ["usuario_id"], "left", spread_by=["lsn"]
            )
            target.append(
                joined.withColumn("user_found", col("user_found").isNotNull()), batch_id
            )

    return start_foreach_batch(purchases, process_batch, schedule)


class PaymentMatcher:
    """Joins new purchases to the payment attempts committed up to 24 hours after them.

    Both sides are stored in tables partitioned by commit date, so either may arrive first with no limit on
    lateness, and a batch reads only its own and adjacent date partitions.
    """

    def __init__(self, spark: SparkSession, location: str):
        purchase_columns = {"purchase_lsn": "bigint", "purchase_id": "string"}
        payment_columns = {
            "payment_lsn": "bigint",
            "purchase_id": "string",
            "payment_id": "string",
            "status": "string",
        }
        self.purchases = _open_by_commit_date(
            spark,
            f"{location}/purchases",
            ("purchase_lsn",),
            **purchase_columns,
            bought_micros="bigint",
        )
        self.payments = _open_by_commit_date(
            spark,
            f"{location}/payments",
            ("payment_lsn",),
            **payment_columns,
            paid_micros="bigint",
        )
        self.pairs = _open_by_commit_date(
            spark,
            f"{location}/pairs",
            (),
            purchase_lsn="bigint",
            **payment_columns,
            wait_micros="bigint",
        )

    def start(self, log_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        inserts = log_df.filter(
            (col("schema_name") == PURCHASES.schema_name) & (col("op") == CREATE)
        )
        return start_foreach_batch(
            inserts.drop("new_usuario", "new_endereco"), self._handle, schedule
        )

    def result(self) -> DataFrame:
        """Return all matched pairs, plus the purchases that have no matching payment yet."""
        pairs = self.pairs.read().drop("commit_date")
        purchases = self.purchases.read().select("purchase_lsn", "purchase_id")
        unmatched = purchases.join(
            pairs.select("purchase_lsn").distinct(), "purchase_lsn", "left_anti"
        )
        return pairs.unionByName(unmatched, allowMissingColumns=True)

    def _handle(self, log_df: DataFrame, batch_id: BatchId) -> None:
        commit_micros = epoch_micros(col("commit_ts"))
        purchases = _extract_inserts(log_df, PURCHASES).withColumnsRenamed(
            {"lsn": "purchase_lsn", "id": "purchase_id"}
        )
        purchases = purchases.withColumn("bought_micros", commit_micros).select(
            *self.purchases.layout.columns
        )
        payments = _extract_inserts(log_df, PAYMENTS).withColumnsRenamed(
            {"lsn": "payment_lsn", "id": "payment_id", "compra_id": "purchase_id"}
        )
        payments = payments.withColumn("paid_micros", commit_micros).select(
            *self.payments.layout.columns
        )

        with (
            unseen_rows(self.purchases, purchases) as new_purchases,
            unseen_rows(self.payments, payments) as new_payments,
        ):
            stored_purchases = self.purchases.read_near(
                _explode_commit_dates(new_payments, -1)
            )
            stored_payments = self.payments.read_near(
                _explode_commit_dates(new_purchases, 1)
            )
            new_payment_pairs = _match_payments_to_purchases(
                new_payments, stored_purchases.unionByName(new_purchases)
            )
            # Commit the pairs first, so a replay that finds either side already stored cannot lose any matches.
            self.pairs.append(
                new_payment_pairs.unionByName(
                    _match_payments_to_purchases(stored_payments, new_purchases)
                ),
                batch_id,
            )
            with side_by_side(self.pairs.spark) as submit:
                submit(self.purchases.append, new_purchases, batch_id)
                submit(self.payments.append, new_payments, batch_id)


def _explode_commit_dates(df: DataFrame, offset_days: int) -> DataFrame:
    return df.withColumn(
        "commit_date",
        explode(array("commit_date", date_add("commit_date", offset_days))),
    )


def _match_payments_to_purchases(
    payments: DataFrame, purchases: DataFrame
) -> DataFrame:
    join_keys = ["purchase_id", "commit_date"]
    joined = skew_aware_join(
        payments,
        _explode_commit_dates(purchases, 1),
        join_keys,
        "inner",
        spread_by=["payment_lsn"],
    )
    candidates = joined.withColumn(
        "wait_micros", col("paid_micros") - col("bought_micros")
    )
    return candidates.filter(col("wait_micros").between(0, MILLIS_PER_DAY * 1000))


class PurchaseTotals:
    """Incrementally maintains purchase counts and sums by payment method and status, handling updates and deletes.

    Each change retracts the purchase's stored row from the totals and adds the new one, so a batch never
    re-aggregates unchanged purchases.
    """

    GROUP = ("metodo_pagamento", "status_pagamento")

    def __init__(self, spark: SparkSession, location: str, buckets: int = 1):
        group_columns = dict.fromkeys(self.GROUP, "string")
        current_columns = {
            "id": "string",
            **group_columns,
            "amount": "decimal(18,2)",
            **CHANGE_COLUMNS,
        }
        totals_columns = {
            **group_columns,
            "purchases": "bigint",
            "total_amount": "decimal(28,2)",
        }
        self.current = LakeTable(
            spark,
            f"{location}/current",
            Layout(current_columns, ("id",), CHANGE_ORDER, buckets=buckets),
        )
        self.totals = LakeTable(
            spark, f"{location}/totals", Layout(totals_columns, self.GROUP)
        )

    def start(self, records: DataFrame, schedule: Schedule) -> StreamingQuery:
        changes = decode_table_changes(records, PURCHASES).withColumn(
            "amount", zeroifnull(parse_amount(col("valor")))
        )
        return start_foreach_batch(
            changes.select(*self.current.layout.columns), self._handle, schedule
        )

    def _handle(self, changes: DataFrame, batch_id: BatchId) -> None:
        with winning_rows(
            self.current, changes, remember=[*self.GROUP, "amount", "op"]
        ) as upserts:
            additions = drop_deletes(upserts).selectExpr(
                *self.GROUP, "1 AS purchases", "amount AS total_amount"
            )
            replaced = drop_deletes(upserts.select("replaced.*"))
            retractions = replaced.selectExpr(
                *self.GROUP, "-1 AS purchases", "-amount AS total_amount"
            )
            # Commit the totals first, while the stored rows still hold the values to retract.
            merge_partial_aggregates(
                self.totals, additions.unionByName(retractions), self._combine, batch_id
            )
            commit_upserts(self.current, upserts, batch_id)

    def _combine(self, totals: DataFrame) -> DataFrame:
        sums = totals.groupBy(*self.GROUP).agg(
            *(F.sum(name).alias(name) for name in ("purchases", "total_amount"))
        )
        return sums.filter("purchases <> 0 OR total_amount <> 0")
