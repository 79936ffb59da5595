"""User history reports, built from user versions: the union of lake rows and CDC events from the topic."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    date_sub,
    explode,
    inline,
    lag,
    lead,
    lit,
    lower,
    max_by,
    nullif,
    regexp_replace,
    sequence,
    struct,
    trim,
    unix_date,
    when,
)

from lakeweir.functions.time import epoch_millis, millis_of, timestamp_literal, utc_date
from lakeweir.jobs.lake import partition_date
from lakeweir.operators.capture import derive_net_operation
from lakeweir.operators.components import connected_components
from lakeweir.operators.envelope import CHANGE_ORDER, deduplicate_changes, row_image
from lakeweir.operators.joins import skew_aware_join
from lakeweir.operators.merge import get_latest_per_key
from lakeweir.operators.ordered import (
    preceding_sum,
    next_non_null,
    previous_non_null,
    scan_in_order,
    apply_scan_steps,
)
from lakeweir.session import materialize
from lakeweir.shop import DELETE, UPDATE, USERS

DETAIL_COLUMNS = ("nome", "sobrenome", "idade", "telefone", "email")

# When capture times tie, lake rows sort first, by partition date, followed by CDC events, by LSN.
VERSION_ORDER = ("ts_ms", "tier", "position")
_LAKE_TIER, _CHANGE_TIER, _READER_TIER = range(3)


def build_user_versions(lake_rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Union lake rows and flattened CDC events into one DataFrame with the `VERSION_ORDER` columns."""
    columns = [*USERS.columns, "op", "ts_ms"]
    lake_versions = lake_rows.select(
        *columns,
        lit(_LAKE_TIER).alias("tier"),
        unix_date(partition_date()).alias("position"),
    )
    cdc_versions = changes.select(
        *columns, lit(_CHANGE_TIER).alias("tier"), col("lsn").alias("position")
    )
    return lake_versions.unionByName(cdc_versions)


def get_latest_versions(versions: DataFrame, *columns: str) -> DataFrame:
    """Return each user's latest version, including deletes, with the given columns."""
    return get_latest_per_key(
        versions.select("id", "op", *columns, *VERSION_ORDER), ["id"], VERSION_ORDER
    )


def find_deleted_users(versions: DataFrame) -> DataFrame:
    """Return the `id` and deletion `ts_ms` of each user whose latest version is a delete."""
    return (
        get_latest_versions(versions).filter(col("op") == DELETE).select("id", "ts_ms")
    )


def _values_unless_deleted(columns: Sequence[str]) -> Column:
    """Return the given columns as a struct, or null for a delete."""
    return when(col("op") != DELETE, struct(*columns))


def _get_states_as_of(versions: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return each user's latest `values` and `ts_ms` as of each timestamp, in columns `state_0`, `state_1`, etc."""
    state = struct(_values_unless_deleted(USERS.value_columns).alias("values"), "ts_ms")
    states = (
        max_by(
            state, when(col("ts_ms") <= millis_of(as_of), struct(*VERSION_ORDER))
        ).alias(f"state_{index}")
        for index, as_of in enumerate(timestamps)
    )
    return (
        versions.filter(col("ts_ms") <= max(map(millis_of, timestamps)))
        .groupBy("id")
        .agg(*states)
    )


def get_users_as_of(versions: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return a point-in-time snapshot of the users table for each timestamp, using a single aggregation."""
    timestamps = list(dict.fromkeys(timestamps))
    states = (
        struct(
            timestamp_literal(as_of).alias("as_of"),
            col(f"state_{index}").alias("state"),
        )
        for index, as_of in enumerate(timestamps)
    )
    snapshots = _get_states_as_of(versions, timestamps).select(
        "id", inline(array(*states))
    )
    return snapshots.filter(col("state.values").isNotNull()).select(
        "as_of", "id", "state.values.*", "state.ts_ms"
    )


def compute_net_changes(
    versions: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute the net change to each user between `start` and `end`.

    Updates that cancel out, and users both created and deleted within the interval, produce no row.
    """
    net_op = derive_net_operation(col("state_0.values"), col("state_1.values")).alias(
        "net_op"
    )
    changes = _get_states_as_of(versions, [start, end]).select(
        "id", "state_1.values.*", net_op, "state_1.ts_ms"
    )
    return changes.filter(col("net_op").isNotNull())


def build_scd2_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per user and validity period. `versions` must be deduplicated.

    A period's end is exclusive and falls at the next delete or change to `DETAIL_COLUMNS`. The row's audit
    timestamps are not tracked, so changing only those does not start a new period.
    """
    states = versions.select(
        "id", *VERSION_ORDER, _values_unless_deleted(DETAIL_COLUMNS).alias("details")
    )
    return apply_scan_steps(states, ["id"], _build_validity_periods)


def _build_validity_periods(
    states: DataFrame, scan: Callable[..., DataFrame]
) -> DataFrame:
    with_previous = scan(
        states, ["id"], VERSION_ORDER, before=previous_non_null(struct("details"))
    )
    transitions = with_previous.filter(
        ~col("details").eqNullSafe(col("before.details"))
    ).drop("before")
    starts_period = col("details").isNotNull()
    periods = scan(
        transitions,
        ["id"],
        VERSION_ORDER,
        earlier=preceding_sum(starts_period.cast("int")),
        valid_to_ms=next_non_null(col("ts_ms")),
    )
    return periods.filter(starts_period).select(
        "id",
        (col("earlier") + 1).alias("period_no"),
        "details.*",
        col("ts_ms").alias("valid_from_ms"),
        "valid_to_ms",
        col("valid_to_ms").isNull().alias("is_current"),
    )


def find_field_changes(changes: DataFrame) -> DataFrame:
    """Return the old and new value of each detail column that an update changed, relative to the previous event."""
    states = deduplicate_changes(
        changes.select(
            "id",
            *CHANGE_ORDER,
            "op",
            _values_unless_deleted(DETAIL_COLUMNS).alias("details"),
        )
    )
    with_previous = scan_in_order(
        states, ["id"], CHANGE_ORDER, before=previous_non_null(struct("details"))
    )
    updates = with_previous.filter(
        (col("op") == UPDATE) & col("before.details").isNotNull()
    )
    fields = (
        struct(
            lit(name).alias("column_name"),
            col(f"before.details.{name}").cast("string").alias("old_value"),
            col(f"details.{name}").cast("string").alias("new_value"),
        )
        for name in DETAIL_COLUMNS
    )
    return updates.select("id", *CHANGE_ORDER, inline(array(*fields))).filter(
        "NOT old_value <=> new_value"
    )


def compute_daily_population(versions: DataFrame) -> DataFrame:
    """Count existing, added and removed users at the end of each day, including days with no changes."""
    by_user_day = versions.groupBy("id", utc_date(col("ts_ms")).alias("date"))
    daily_states = by_user_day.agg(
        max_by((col("op") != DELETE).cast("int"), struct(*VERSION_ORDER)).alias("live")
    )
    # Both the per-user window and the global window see at most one row per day, so the date range bounds their size.
    delta = col("live") - lag("live", default=0).over(
        Window.partitionBy("id").orderBy("date")
    )
    change_counts = count_if(col("step") > 0).alias("added"), count_if(
        col("step") < 0
    ).alias("removed")
    active_days = (
        daily_states.withColumn("step", delta).groupBy("date").agg(*change_counts)
    )

    by_date = Window.orderBy("date")
    date_ranges = active_days.withColumns(
        {
            "live_users": F.sum(col("added") - col("removed")).over(by_date),
            "last_quiet_day": coalesce(date_sub(lead("date").over(by_date), 1), "date"),
        }
    )
    calendar = date_ranges.withColumn(
        "calendar_date", explode(sequence("date", "last_quiet_day"))
    )
    is_active = col("calendar_date") == col("date")
    return calendar.select(
        "calendar_date",
        "live_users",
        when(is_active, col("added")).otherwise(0).alias("added_users"),
        when(is_active, col("removed")).otherwise(0).alias("removed_users"),
    )


def join_buyers_as_of_purchase(purchases: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join each purchase to its buyer's version at purchase time. `versions` must be deduplicated.

    Purchases and versions are unioned and sorted, and each purchase takes the preceding version, avoiding a range join.
    """
    states = versions.select(
        "id",
        *VERSION_ORDER,
        struct("ts_ms", _values_unless_deleted(DETAIL_COLUMNS).alias("details")).alias(
            "state"
        ),
    )
    purchase_events = purchases.select(
        col("usuario_id").alias("id"),
        epoch_millis(col("created_at")).alias("ts_ms"),
        lit(_READER_TIER).alias("tier"),
        col("id").alias("purchase_id"),
        "created_at",
    )
    timeline = states.unionByName(purchase_events, allowMissingColumns=True)
    matched = scan_in_order(
        timeline,
        ["id"],
        [*VERSION_ORDER, "purchase_id"],
        known=previous_non_null(col("state")),
    )
    user_state = (
        when(col("known").isNull(), "unknown")
        .when(col("known.details").isNull(), "deleted")
        .otherwise("live")
    )
    return matched.filter(col("tier") == _READER_TIER).select(
        "purchase_id",
        col("id").alias("usuario_id"),
        "created_at",
        user_state.alias("user_state"),
        col("known.ts_ms").alias("version_ts_ms"),
        "known.details.*",
    )


def reconcile(versions: DataFrame, users: DataFrame) -> DataFrame:
    """Compare each user's latest version with the source table and list the columns that differ."""
    columns = USERS.value_columns
    replica = get_latest_versions(versions, *columns).select(
        "id", _values_unless_deleted(columns).alias("replica"), "ts_ms"
    )
    source = users.select("id", row_image(USERS).dropFields("id").alias("source"))
    match_status = (
        when(col("replica").isNull(), "only_source")
        .when(col("source").isNull(), "only_replica")
        .when(col("source") == col("replica"), "equal")
        .otherwise("different")
    )
    mismatches = (
        when(~col(f"source.{name}").eqNullSafe(col(f"replica.{name}")), name)
        for name in columns
    )
    joined = replica.join(source, "id", "full").filter(
        col("replica").isNotNull() | col("source").isNotNull()
    )
    return joined.select(
        "id",
        match_status.alias("verdict"),
        when(col("source") != col("replica"), concat_ws(",", *mismatches)).alias(
            "differing_columns"
        ),
        col("ts_ms").alias("replica_ts_ms"),
    )


def find_duplicate_groups(users: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by shared phone numbers or email addresses.

    Groups are the connected components of a graph whose nodes are contacts. Each user is one edge, from their
    phone to their email, so the edge count grows linearly, not quadratically, with the users sharing a contact.
    """

    def make_node_id(prefix: str, value: Column) -> Column:
        return concat(lit(prefix), nullif(value, lit("")))

    phone = make_node_id("p", regexp_replace("telefone", "[^0-9]", ""))
    email = make_node_id("m", lower(trim("email")))
    contacts = users.select("id", phone.alias("a"), email.alias("b"))
    components = connected_components(contacts.select("a", "b").dropna().distinct())

    nodes = contacts.select(
        "id", coalesce("a", "b", concat(lit("u"), "id")).alias("node")
    )
    labelled = skew_aware_join(nodes, components, ["node"], "left", spread_by=["id"])
    members = materialize(
        labelled.select("id", coalesce("component", "node").alias("component")),
        "user-groups",
    )
    groups = members.groupBy("component").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    return skew_aware_join(
        members, groups, ["component"], "inner", spread_by=["id"]
    ).drop("component")
