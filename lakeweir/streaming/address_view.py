"""A materialized view joining addresses to users, maintained incrementally as either table changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lakeweir.jobs.lake import drop_deletes
from lakeweir.jobs.replicas import apply_log, open_replica, seed_replica
from lakeweir.operators.capture import extract_log_changes
from lakeweir.operators.joins import skew_aware_join
from lakeweir.operators.merge import append_unseen, read_candidate_rows, replace_keys
from lakeweir.session import cached, side_by_side
from lakeweir.shop import ADDRESSES, USERS
from lakeweir.sources.layout import Layout
from lakeweir.sources.table import BatchId, LakeTable
from lakeweir.streaming.runner import Schedule, start_foreach_batch

ADDRESS_COLUMNS = ("usuario_id", "rua_logradouro", "numero", "cidade", "estado")
USER_COLUMNS = ("nome", "sobrenome", "email")


class AddressView:
    """Maintains replicas of both tables and the view. Each batch recomputes the join only for affected addresses.

    `residences` is a secondary index of every address a user has ever had, clustered by user, so that the addresses
    of changed users can be looked up without a full table scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        extract_time: datetime,
        buckets: int = 1,
    ):
        columns = {
            "address_id": "string",
            **{name: ADDRESSES.columns[name] for name in ADDRESS_COLUMNS},
            **{name: USERS.columns[name] for name in USER_COLUMNS},
        }
        self.users = open_replica(spark, f"{location}/users", USERS, buckets)
        self.addresses = open_replica(
            spark, f"{location}/addresses", ADDRESSES, buckets
        )
        index_layout = Layout(
            {"usuario_id": "string", "id": "string"},
            ("usuario_id", "id"),
            buckets=buckets,
        )
        self.residences = LakeTable(spark, f"{location}/residences", index_layout)
        self.view = LakeTable(
            spark, f"{location}/view", Layout(columns, ("address_id",), buckets=buckets)
        )
        self.extract_time = extract_time

    def seed(self, users: DataFrame, addresses: DataFrame) -> None:
        """Run the initial load from the extracts, skipping tables that are already seeded."""
        with side_by_side(self.view.spark) as submit:
            submit(seed_replica, self.users, users)
            submit(seed_replica, self.addresses, addresses)
            if not self.residences.version.number:
                submit(self.residences.append, _select_user_address_keys(addresses))
        if not self.view.version.number:
            self.view.append(self._joined(self.addresses.read()))

    def start(self, log: DataFrame, schedule: Schedule) -> StreamingQuery:
        filtered_log = log.filter(col("schema_name") == USERS.schema_name).drop(
            "new_compras", "new_pagamento"
        )
        return start_foreach_batch(filtered_log, self._handle, schedule)

    def _handle(self, log: DataFrame, batch: BatchId) -> None:
        with side_by_side(self.view.spark) as submit:
            submit(apply_log, self.users, USERS, log, self.extract_time, batch)
            submit(apply_log, self.addresses, ADDRESSES, log, self.extract_time, batch)
            submit(
                append_unseen,
                self.residences,
                _select_user_address_keys(
                    extract_log_changes(log, ADDRESSES, self.extract_time)
                ),
                batch,
            )
        with (
            cached(
                extract_log_changes(log, USERS, self.extract_time)
                .selectExpr("id AS usuario_id")
                .distinct()
            ) as user_ids,
            cached(self._affected_ids(log, user_ids)) as address_ids,
            cached(
                read_candidate_rows(self.addresses, address_ids).join(
                    address_ids, "id", "left_semi"
                )
            ) as affected,
        ):
            replace_keys(
                self.view, address_ids.toDF("address_id"), self._joined(affected), batch
            )

    def _affected_ids(self, log: DataFrame, user_ids: DataFrame) -> DataFrame:
        """Return the ids of changed addresses and of the current and former addresses of changed users."""
        residences = read_candidate_rows(self.residences, user_ids)
        user_addresses = skew_aware_join(
            residences, user_ids, ["usuario_id"], "left_semi", spread_by=["id"]
        )
        return (
            extract_log_changes(log, ADDRESSES, self.extract_time)
            .select("id")
            .union(user_addresses.select("id"))
            .distinct()
        )

    def _joined(self, addresses: DataFrame) -> DataFrame:
        active_addresses = drop_deletes(addresses).select(
            col("id").alias("address_id"), *ADDRESS_COLUMNS
        )
        users = drop_deletes(
            read_candidate_rows(
                self.users, active_addresses.select(col("usuario_id").alias("id"))
            )
        )
        user_details = users.select(col("id").alias("usuario_id"), *USER_COLUMNS)
        return skew_aware_join(
            active_addresses,
            user_details,
            ["usuario_id"],
            "inner",
            spread_by=["address_id"],
        )


def _select_user_address_keys(addresses: DataFrame) -> DataFrame:
    return addresses.select("usuario_id", "id").dropna()
