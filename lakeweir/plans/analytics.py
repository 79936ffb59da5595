"""SQL queries over the registered tables, and the shop's data marts and reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeweir.functions.time import timestamp_literal
from lakeweir.jobs import rejection_model, sql_access
from lakeweir.plans.inputs import EXTRACT_TIME, prepare_workspace
from lakeweir.reports import sales
from lakeweir.reports.users import find_duplicate_groups
from lakeweir.session import materialize, new_scratch_path
from lakeweir.sources.datasets import read_dataset

LAKE_PARTITIONS_SQL = """
    SELECT year, month, day, count(*) AS row_count,
           count_if(op = 'r') AS snapshots, count_if(op = 'c') AS creates,
           count_if(op = 'u') AS updates, count_if(op = 'd') AS deletes,
           min(ts_ms) AS min_ts_ms, max(ts_ms) AS max_ts_ms
    FROM {table}
    GROUP BY year, month, day
"""

# Pre-aggregate each level before joining it to its parent, to avoid join skew on order, customer or nation.
REGIONAL_REVENUE_SQL = """
    WITH by_order AS (
        SELECT l_orderkey, count(*) AS lines,
               sum(l_extendedprice * (1 - l_discount))
                   FILTER (WHERE abs(l_extendedprice) < double('inf') AND abs(l_discount) < double('inf')) AS revenue
        FROM {schema}.lineitem
        GROUP BY l_orderkey
    ), by_customer AS (
        SELECT o_custkey, year(o_orderdate) AS order_year, count(*) AS orders, sum(lines) AS lines,
               sum(revenue) AS revenue
        FROM by_order JOIN {schema}.orders ON l_orderkey = o_orderkey
        GROUP BY ALL
    ), by_nation AS (
        SELECT c_nationkey, order_year, sum(orders) AS orders, sum(lines) AS lines, sum(revenue) AS revenue
        FROM by_customer JOIN {schema}.customer ON o_custkey = c_custkey
        GROUP BY ALL
    )
    SELECT r_name, n_name, order_year, sum(orders) AS order_count, sum(lines) AS line_count,
           coalesce(sum(revenue), 0) AS revenue
    FROM by_nation
    JOIN {schema}.nation ON c_nationkey = n_nationkey
    JOIN {schema}.region ON n_regionkey = r_regionkey
    GROUP BY r_name, n_name, order_year
"""

# Per-state counts of users, users present in the lake, purchases and payments.
STATE_ACTIVITY_SQL = """
    WITH attempts AS (
        SELECT compra_id, count(*) AS payments FROM pagamento GROUP BY compra_id
    ), bought AS (
        SELECT usuario_id, count(*) AS purchases, sum(payments) AS payments
        FROM compras LEFT JOIN attempts ON compra_id = compras.id
        GROUP BY usuario_id
    ), homes AS (
        SELECT usuario_id, min(upper(trim(estado))) AS estado FROM endereco GROUP BY usuario_id
    ), captured AS (
        SELECT id, count(*) AS lake_rows FROM lake_usuarios GROUP BY id
    )
    SELECT estado, count(*) AS users, count(lake_rows) AS users_in_lake,
           CAST(coalesce(sum(purchases), 0) AS BIGINT) AS purchases,
           CAST(coalesce(sum(payments), 0) AS BIGINT) AS payments
    FROM usuario
    LEFT JOIN homes ON homes.usuario_id = usuario.id
    LEFT JOIN bought ON bought.usuario_id = usuario.id
    LEFT JOIN captured ON captured.id = usuario.id
    GROUP BY estado
"""


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_dataset(spark, data_dir, name) for name in names]


def publish_lake_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lake as a partitioned external table, and summarize its partitions in SQL."""
    suffix, location = prepare_workspace(spark, data_dir, ["lake_usuarios"], "lake")
    table = f"lake{suffix}.{sql_access.LAKE_TABLE}"
    if not spark.catalog.tableExists(table):
        table_dir = new_scratch_path(spark, sql_access.LAKE_TABLE)
        sql_access.write_lake_folder(
            read_dataset(spark, data_dir, "lake_usuarios"), table_dir
        )
        sql_access.publish_lake_folder(spark, f"lake{suffix}", location, table_dir)
    return spark.sql(LAKE_PARTITIONS_SQL.format(table=table))


def sql_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and query a SQL view of each user's current row in the lake."""
    schema = (
        "reporting"
        + prepare_workspace(spark, data_dir, ["lake_usuarios"], "reporting")[0]
    )
    table = f"{schema}.{sql_access.LAKE_TABLE}"
    view = f"{schema}.current_users"
    sql_access.register_dataset(spark, data_dir, "lake_usuarios", table)
    sql_access.create_current_users_view(spark, view, table)
    return spark.sql(f"SELECT * FROM {view}")


def sql_benchmark_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by region, nation and order year from the TPC-H tables stored alongside the lake."""
    datasets = ("lineitem", "orders", "customer", "nation", "region")
    schema = "warehouse" + prepare_workspace(spark, data_dir, datasets, "warehouse")[0]
    for name in datasets:
        sql_access.register_dataset(spark, data_dir, name, f"{schema}.{name}")
    return spark.sql(REGIONAL_REVENUE_SQL.format(schema=schema))


def sql_ad_hoc(
    spark: SparkSession, data_dir: str, statement: str = STATE_ACTIVITY_SQL
) -> DataFrame:
    """Run a SQL statement over the datasets. The default counts users, purchases and payments by state."""
    return sql_access.run_sql(spark, data_dir, statement)


def user_profile_mart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Materialize a data mart with one row per user, covering their latest address, purchases and payments."""
    profiles = sales.build_user_profiles(
        *_read(spark, data_dir, "usuario", "endereco", "compras", "pagamento")
    )
    return materialize(profiles, "user-profiles", location)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, buyers and paid revenue by month and payment method, with subtotals."""
    return sales.compute_monthly_revenue(read_dataset(spark, data_dir, "compras"))


def top_buyers_by_state(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank the top buyers in each state by amount paid."""
    return sales.rank_top_buyers(
        *_read(spark, data_dir, "usuario", "endereco", "compras"), places
    )


def payment_mismatches(
    spark: SparkSession, data_dir: str, report_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Find purchases that were paid twice, have an incorrect status or are overdue."""
    return sales.find_payment_mismatches(
        *_read(spark, data_dir, "compras", "pagamento"), report_time
    )


def link_duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts linked by shared phone numbers and email addresses."""
    return find_duplicate_groups(read_dataset(spark, data_dir, "usuario"))


def predict_payment_rejection(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 2, 15)
) -> DataFrame:
    """Train on payment attempts for purchases before `cutoff`, and predict the rejection probability of later ones."""
    examples = rejection_model.build_payment_examples(
        *_read(spark, data_dir, "pagamento", "compras", "usuario")
    )
    examples = materialize(examples, "payment-examples")
    is_training = col("created_at") < timestamp_literal(cutoff)
    model = rejection_model.open_model(
        spark, new_scratch_path(spark, "rejection-model")
    )
    rejection_model.fit_model(model, examples.filter(is_training))
    return rejection_model.predict(model, examples.filter(~is_training)).select(
        "payment_id", "rejected", "probability"
    )
