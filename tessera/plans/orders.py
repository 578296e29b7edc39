"""Jobs over the orders CSV, read with its header and every column as text."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import to_double_or_null
from tessera.operators import relational as rel
from tessera.session import read_table, run_dir
from tessera.sources.csv import read_csv_header

ORDER_COLUMNS = ["order_id", "customer_id", "employee_id", "order_date", "ship_country"]

_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$'"

# The report answered over a session view: orders of one employee to one country.
ORDER_REPORT_QUERY = """
SELECT order_id, customer_id, employee_id, order_date, ship_country
FROM order_rows
WHERE try_cast(regexp_replace(employee_id, '^[\\\\x00-\\\\x20]+|[\\\\x00-\\\\x20]+$', '') AS DOUBLE) = :employee
  AND regexp_replace(employee_id, '^[\\\\x00-\\\\x20]+|[\\\\x00-\\\\x20]+$', '') RLIKE '^[-+.0-9eE]+$'
  AND ship_country = :country
"""

# DuckDB reference: employee 5 to the USA.
ORDER_REPORT_SQL = f"""
SELECT * FROM order_rows
WHERE TRY_CAST(regexp_replace(employee_id, {_TRIM}, '', 'g') AS DOUBLE) = 5 AND ship_country = 'USA'
"""

# DuckDB reference: identifier projection.
SELECT_ORDER_IDS_SQL = "SELECT order_id, customer_id FROM order_rows"

# DuckDB reference: numeric order id plus one.
ORDER_ID_PLUS_ONE_SQL = f"""
SELECT TRY_CAST(regexp_replace(order_id, {_TRIM}, '', 'g') AS DOUBLE) + 1 AS order_id_plus_one, customer_id
FROM order_rows
"""

# DuckDB reference: employee number below 5.
ORDERS_EMPLOYEE_BELOW_5_SQL = f"""
SELECT * FROM order_rows WHERE TRY_CAST(regexp_replace(employee_id, {_TRIM}, '', 'g') AS DOUBLE) < 5
"""

_ORDER_BY = f"""
  CASE WHEN regexp_full_match(regexp_replace(order_id, {_TRIM}, '', 'g'), '[+-]?[0-9]+') THEN 0 ELSE 1 END,
  CASE WHEN regexp_full_match(regexp_replace(order_id, {_TRIM}, '', 'g'), '[+-]?[0-9]+')
       THEN TRY_CAST(regexp_replace(order_id, {_TRIM}, '', 'g') AS BIGINT) END,
  order_id NULLS FIRST, customer_id NULLS FIRST, employee_id NULLS FIRST, order_date NULLS FIRST,
  ship_country NULLS FIRST
"""

# DuckDB reference: first 20 rows.
ORDERS_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_ORDER_BY}) AS INTEGER) AS position, *
FROM order_rows ORDER BY position LIMIT 20
"""

# DuckDB reference: total order.
ORDERS_SORTED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_ORDER_BY}) AS BIGINT) AS position, * FROM order_rows
"""

# DuckDB reference: distinct orders per country and month.
ORDERS_BY_COUNTRY_MONTH_SQL = """
SELECT ship_country, strftime(try_strptime(order_date, '%m/%d/%y'), '%Y-%m') AS month,
       count(DISTINCT order_id) AS orders
FROM order_rows GROUP BY ALL
"""

# DuckDB reference: customers by first month and months since then, empty months included.
CUSTOMER_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', try_strptime(order_date, '%m/%d/%y')) AS month
    FROM order_rows WHERE customer_id IS NOT NULL AND try_strptime(order_date, '%m/%d/%y') IS NOT NULL
), firsts AS (SELECT customer_id, min(month) AS first FROM active GROUP BY customer_id),
sizes AS (SELECT first, count(*) AS cohort_size FROM firsts GROUP BY first),
months AS (SELECT unnest(generate_series((SELECT min(month) FROM active), (SELECT max(month) FROM active), INTERVAL 1 MONTH)) AS month)
SELECT strftime(s.first, '%Y-%m') AS cohort, CAST(date_diff('month', s.first, m.month) AS INTEGER) AS months_later,
       cohort_size, count(a.customer_id) AS customers, count(a.customer_id) / cohort_size AS share
FROM sizes s JOIN months m ON m.month >= s.first
LEFT JOIN (active JOIN firsts USING (customer_id)) a ON a.first = s.first AND a.month = m.month
GROUP BY s.first, m.month, cohort_size
"""

# DuckDB reference: one row per order id.
ORDERS_DEDUP_SQL = "SELECT DISTINCT * FROM order_rows"


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_rows").select(*ORDER_COLUMNS)


def order_report(spark: SparkSession, base: str, employee: int = 5, country: str = "USA") -> DataFrame:
    """Orders that one employee shipped to one country, answered with SQL over a cached view."""
    orders = _orders(spark, base).persist(StorageLevel.MEMORY_AND_DISK)
    return rel.sql_over_view(spark, orders, "order_rows", ORDER_REPORT_QUERY,
                             {"employee": float(employee), "country": country})


def order_report_csv(spark: SparkSession, path: str, employee: int = 5, country: str = "USA",
                     null_value: str | None = None) -> DataFrame:
    """The order report over an orders CSV folder: read with its header, every column
    as text, cached for several queries, registered as a session view and queried with SQL."""
    orders = read_csv_header(spark, path, null_value).select(*ORDER_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    return rel.sql_over_view(spark, orders, "order_rows", ORDER_REPORT_QUERY,
                             {"employee": float(employee), "country": country})


def select_order_ids(spark: SparkSession, base: str) -> DataFrame:
    """Order and customer ids of every row."""
    return _orders(spark, base).select("order_id", "customer_id")


def order_id_plus_one(spark: SparkSession, base: str) -> DataFrame:
    """Numeric value of the order id plus one (NULL for non-numbers)."""
    return _orders(spark, base).select((to_double_or_null("order_id") + 1).alias("order_id_plus_one"), "customer_id")


def orders_employee_below_5(spark: SparkSession, base: str, limit: float = 5) -> DataFrame:
    """Orders whose employee number, read from text, is below ``limit``."""
    return rel.numeric_text_filter(_orders(spark, base), "employee_id", "<", limit)


def orders_preview(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The first ``n`` orders by numeric order id, numbered from 1."""
    return rel.preview(_orders(spark, base), "order_id", n)


def orders_sorted(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """All orders with their position in total order, written sorted by position."""
    output = output or run_dir(spark, "orders_sorted")
    ordered = rel.total_order(_orders(spark, base), "order_id")
    ordered.orderBy("position").write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def orders_by_country_month(spark: SparkSession, base: str) -> DataFrame:
    """Distinct orders per ship country (as stored) and month ``yyyy-MM`` of the order date."""
    d = F.try_to_timestamp(F.col("order_date"), F.lit("M/d/yy"))
    return (
        _orders(spark, base)
        .select("ship_country", F.date_format(d, "yyyy-MM").alias("month"), "order_id")
        .groupBy("ship_country", "month")
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many customers of each first month order again in the months after it.

    Orders without a customer or a readable date don't count. Every month up to the last one with
    an order has a row, also where nobody ordered. Only the customers' months are shuffled, once.
    """
    day = F.try_to_timestamp(F.col("order_date"), F.lit("M/d/yy"))
    active = _orders(spark, base).select("customer_id", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
    customers = active.where("customer_id IS NOT NULL AND month IS NOT NULL").groupBy("customer_id").agg(
        F.min("month").alias("first"), F.collect_set("month").alias("months"))
    seen = customers.select("first", F.explode("months").alias("month")).groupBy("first", "month").agg(
        F.count("*").alias("customers"))
    # From here on there is one row per pair of months.
    last = seen.withColumn("last", F.max("month").over(Window.partitionBy()))
    cohorts = last.where("month = first").select(
        "first", F.col("customers").alias("cohort_size"), F.explode(F.sequence("first", "last")).alias("month"))
    found = F.coalesce("customers", F.lit(0).cast("long"))
    return cohorts.join(seen, ["first", "month"], "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
        (F.col("month") - F.col("first")).alias("months_later"), "cohort_size",
        found.alias("customers"), (found / F.col("cohort_size")).alias("share"),
    )


def orders_dedup(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """One row per order id (rows sharing an id are copies), written as a table."""
    output = output or run_dir(spark, "orders_dedup")
    _orders(spark, base).dropDuplicates(["order_id"]).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)
