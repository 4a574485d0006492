"""Sales analyses beyond the ten reports: ratios, shares, fee readings,
trend labels, movers, gaps, calendar-month and year-over-year views,
scorecards and per-day figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.measures import (
    exact_mean,
    fee_as_rate,
    month_start,
    net_revenue,
    normalized_text,
)
from ledgerlens.operators.ranking import global_rank, rank_within
from ledgerlens.operators.trends import (
    fill_month_gaps,
    missing_months,
    previous_row_change,
    running_total,
    same_period_last_year,
    trend_labels,
)
from ledgerlens.plans.sales_reports import (
    monthly_revenue_trend_rows,
    rounded_mean_sql,
    wholesale_monthly_cells,
)
from ledgerlens.session import checkpointed

SERIES = ["warehouse", "product_line"]


def best_worst_ratio(sales: DataFrame, by: str = "product_line") -> DataFrame:
    """Best and worst group by net revenue, and best divided by worst.

    Groups with a NULL key or NULL revenue are left out.  One aggregation over
    the grouped rows finds both ends with ``min_by``; ties go to the smallest
    name, so the answer is deterministic.
    """
    groups = (
        sales.groupBy(by)
        .agg(net_revenue().alias("net_revenue"))
        .where(F.col(by).isNotNull() & F.col("net_revenue").isNotNull())
    )
    ends = groups.agg(
        F.min_by(by, F.struct(-F.col("net_revenue"), F.col(by))).alias("best"),
        F.max("net_revenue").alias("best_value"),
        F.min_by(by, F.struct(F.col("net_revenue"), F.col(by))).alias("worst"),
        F.min("net_revenue").alias("worst_value"),
        F.count(F.lit(1)).alias("_n"),
    )
    ratio = F.when(
        F.col("worst_value") != 0,
        F.col("best_value").cast("double") / F.col("worst_value").cast("double"),
    )
    return ends.where(F.col("_n") > 0).select(
        "best", "best_value", "worst", "worst_value", ratio.alias("ratio")
    )


def peak_wholesale_month(sales: DataFrame) -> DataFrame:
    """The wholesale product line, month and warehouse cells with the highest revenue.

    The top value is one scalar from an aggregate over the report's cells;
    every cell holding it is kept, so ties all appear.
    """
    cells = wholesale_monthly_cells(sales).where(F.col("net_revenue").isNotNull())
    top = cells.agg(F.max("net_revenue").alias("top")).first()["top"]
    if top is None:
        return cells.limit(0)
    return cells.where(F.col("net_revenue") == F.lit(top))


def order_share(sales: DataFrame, group: str = "client_type", category: str = "payment") -> DataFrame:
    """Each category's share of orders within its group and overall; flags the leader."""
    n_all = sales.count()
    counts = sales.groupBy(group, category).agg(F.count(F.lit(1)).alias("n_orders"))
    wg = Window.partitionBy(group)
    return counts.select(
        group,
        category,
        "n_orders",
        (F.col("n_orders") / F.sum("n_orders").over(wg)).alias("group_share"),
        (F.col("n_orders") / F.lit(n_all)).alias("total_share"),
        (F.col("n_orders") == F.max("n_orders").over(wg)).alias("is_top"),
    )


def fees_by_payment(sales: DataFrame) -> DataFrame:
    """Fees per payment method, read as an amount and as a rate of the total."""
    return sales.groupBy("payment").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("payment_fee").alias("fee_as_amount"),
        fee_as_rate().alias("fee_as_rate"),
    )


def trend_summary(sales: DataFrame) -> DataFrame:
    """Label each warehouse and product line monthly series by its changes."""
    rows = monthly_revenue_trend_rows(sales)
    labels = trend_labels(rows, SERIES, "month_number", "change_trend", "net_revenue", "month")
    return labels.withColumnRenamed("peak_label", "peak_month")


def biggest_mover(sales: DataFrame) -> DataFrame:
    """Product lines with the largest month-on-month change per warehouse and month."""
    rows = monthly_revenue_trend_rows(sales).where(F.col("change_trend").isNotNull())
    w = Window.partitionBy("warehouse", "month").orderBy(F.desc("change_trend"))
    return (
        rows.withColumn("_r", F.rank().over(w))
        .where(F.col("_r") == 1)
        .select("warehouse", "month", "product_line", "change_trend")
    )


def missing_periods(sales: DataFrame) -> DataFrame:
    """Calendar months in which a known series had no dated sales."""
    return missing_months(sales, SERIES, "date", "month_start")


def volume_vs_revenue(sales: DataFrame) -> DataFrame:
    """Each product line's unit rank beside its revenue rank and mean price."""
    per_line = sales.groupBy("product_line").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        net_revenue().alias("net_revenue"),
        exact_mean("unit_price").alias("average_price"),
    )
    per_line = checkpointed(per_line)  # one row per product line, ranked twice
    ranked = global_rank(per_line, "total_quantity", True, "quantity_rank")
    return global_rank(ranked, "net_revenue", True, "revenue_rank")


def wholesale_monthly_revenue_calendar(sales: DataFrame, client_type: str = "Wholesale") -> DataFrame:
    """Wholesale net revenue per product line, calendar month and warehouse."""
    return (
        sales.where(F.col("client_type") == client_type)
        .groupBy("product_line", month_start("date").alias("month_start"), "warehouse")
        .agg(net_revenue().alias("net_revenue"))
    )


def monthly_revenue_calendar(sales: DataFrame) -> DataFrame:
    """Net revenue per series and calendar month, dated rows only."""
    return (
        sales.where(F.col("date").isNotNull())
        .groupBy(*SERIES, month_start("date").alias("month_start"))
        .agg(net_revenue().alias("net_revenue"))
    )


def monthly_revenue_trend_calendar(sales: DataFrame) -> DataFrame:
    """Calendar-month revenue per series with gaps filled (0.00), previous month and change."""
    filled = fill_month_gaps(monthly_revenue_calendar(sales), SERIES, "month_start", "net_revenue")
    return previous_row_change(
        filled, SERIES, "month_start", "net_revenue", "prev_revenue", "change_trend"
    )


def year_over_year_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Monthly revenue per series compared with the same month a year earlier."""
    monthly = (
        sales.where(F.col("date").isNotNull())
        .groupBy(*SERIES, F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(net_revenue().alias("net_revenue"))
    )
    return same_period_last_year(
        monthly, SERIES, "year", "month", "net_revenue", "prev_year_revenue", "yoy_change"
    )


def daily_warehouse_revenue(sales: DataFrame) -> DataFrame:
    """Orders, units and net revenue per warehouse per day."""
    return (
        sales.where(F.col("date").isNotNull())
        .groupBy("warehouse", "date")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            net_revenue().alias("net_revenue"),
        )
    )


def cumulative_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Calendar-month revenue per warehouse with the running total since its first month."""
    monthly = (
        sales.where(F.col("date").isNotNull())
        .groupBy("warehouse", month_start("date").alias("month_start"))
        .agg(net_revenue().alias("net_revenue"))
    )
    return running_total(monthly, ["warehouse"], "month_start", "net_revenue", "cumulative_revenue")


def average_order_value(sales: DataFrame) -> DataFrame:
    """Order count, units and exact mean order total per warehouse and client type."""
    return sales.groupBy("warehouse", "client_type").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        exact_mean("total").alias("avg_total"),
    )


def client_mix_by_month(sales: DataFrame) -> DataFrame:
    """Orders per calendar month and client type, with the type's share of the month."""
    counts = (
        sales.where(F.col("date").isNotNull())
        .groupBy(month_start("date").alias("month_start"), "client_type")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )
    w = Window.partitionBy("month_start")
    return counts.withColumn("month_share", F.col("n_orders") / F.sum("n_orders").over(w))


def net_revenue_fee_rate(sales: DataFrame) -> DataFrame:
    """Net revenue per warehouse reading the fee as a rate of the order total."""
    per = sales.groupBy("warehouse").agg(
        F.sum("total").alias("gross_revenue"),
        F.coalesce(fee_as_rate(), F.lit(0).cast("decimal(23,4)")).alias("fees"),
    )
    return per.withColumn("net_revenue", F.col("gross_revenue") - F.col("fees"))


def warehouse_revenue_normalized(sales: DataFrame) -> DataFrame:
    """Net revenue per warehouse after folding case and surrounding blanks.

    Orders are added up per stored spelling first, so names are folded once a
    spelling and not once an order.
    """
    spellings = sales.groupBy("warehouse").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total").alias("_t"), F.sum("payment_fee").alias("_f")
    )
    net = (F.sum("_t") - F.sum("_f")).cast("decimal(17,2)")
    return spellings.groupBy(normalized_text("warehouse").alias("warehouse")).agg(
        F.sum("n").cast("bigint").alias("n_orders"), net.alias("net_revenue")
    )


def seasonal_revenue_index(sales: DataFrame) -> DataFrame:
    """How each product line sells in each month of the year, against its own average.

    Every product line has a revenue for every calendar month of the table: 0
    where it has no dated rows, and none where its revenue is NULL. A month
    number's mean is divided by the plain mean over the product line's month
    numbers, so a line's indexes average 1; NULL when that mean is 0.
    """
    dated = sales.where(F.col("date").isNotNull())
    sold = dated.groupBy("product_line", month_start().alias("month_start")).agg(net_revenue().alias("net_revenue"))
    unsold = missing_months(dated, ["product_line"]).withColumn("net_revenue", F.lit(0).cast("decimal(17,2)"))
    by_month = (
        sold.unionByName(unsold)
        .where(F.col("net_revenue").isNotNull())
        .groupBy("product_line", F.month("month_start").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_years"),
            (F.sum("net_revenue").cast("double") / F.count(F.lit(1))).alias("avg_net_revenue"),
        )
    )
    typical = F.avg("avg_net_revenue").over(Window.partitionBy("product_line"))
    return by_month.withColumn("seasonal_index", F.try_divide(F.col("avg_net_revenue"), typical))


def warehouse_product_scorecard(sales: DataFrame) -> DataFrame:
    """Orders, units, revenue, share of the warehouse's revenue and rank per cell.

    The warehouse total is the same two-sum measure over all its rows; with
    both sums carried per cell, it is the sum of the cell sums, taken with a
    window over the aggregated cells instead of a second pass over the data.
    """
    cells = sales.groupBy("warehouse", "product_line").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("total").alias("_t"),
        F.sum("payment_fee").alias("_f"),
    )
    w = Window.partitionBy("warehouse")
    wh_total = F.sum("_t").over(w) - F.sum("_f").over(w)
    scored = cells.withColumn("net_revenue", F.col("_t") - F.col("_f")).withColumn(
        "_wh", wh_total
    )
    share = F.when(
        F.col("_wh") != 0, F.col("net_revenue").cast("double") / F.col("_wh").cast("double")
    )
    scored = scored.withColumn("revenue_share", share)
    ranked = rank_within(scored, ["warehouse"], "net_revenue", True, "revenue_rank")
    return ranked.select(
        "warehouse",
        "product_line",
        "n_orders",
        "total_quantity",
        "net_revenue",
        "revenue_share",
        "revenue_rank",
    )


# Equivalent SQL over a ``part_sales`` view (DuckDB dialect).

NET = "SUM(total) - SUM(payment_fee)"

BEST_WORST_RATIO_SQL = f"""
WITH g AS (SELECT product_line, {NET} AS net_revenue FROM part_sales GROUP BY product_line),
q AS (SELECT * FROM g WHERE product_line IS NOT NULL AND net_revenue IS NOT NULL),
b AS (SELECT product_line AS best, net_revenue AS best_value FROM q
      ORDER BY net_revenue DESC, product_line ASC LIMIT 1),
w AS (SELECT product_line AS worst, net_revenue AS worst_value FROM q
      ORDER BY net_revenue ASC, product_line ASC LIMIT 1)
SELECT best, best_value, worst, worst_value,
       CASE WHEN worst_value <> 0 THEN CAST(best_value AS DOUBLE) / CAST(worst_value AS DOUBLE) END AS ratio
FROM b, w
"""

PEAK_WHOLESALE_MONTH_SQL = f"""
WITH c AS (
  SELECT product_line,
         CASE WHEN month(date) = 6 THEN 'June' WHEN month(date) = 7 THEN 'July' ELSE 'August' END AS month,
         warehouse, {NET} AS net_revenue
  FROM part_sales WHERE client_type = 'Wholesale' GROUP BY ALL)
SELECT * FROM c WHERE net_revenue = (SELECT max(net_revenue) FROM c)
"""

ORDER_SHARE_SQL = """
WITH c AS (SELECT client_type, payment, COUNT(*) AS n_orders FROM part_sales GROUP BY ALL)
SELECT client_type, payment, n_orders,
       n_orders / SUM(n_orders) OVER (PARTITION BY client_type) AS group_share,
       n_orders / (SELECT COUNT(*) FROM part_sales) AS total_share,
       n_orders = MAX(n_orders) OVER (PARTITION BY client_type) AS is_top
FROM c
"""

FEES_BY_PAYMENT_SQL = """
SELECT payment, COUNT(*) AS n_orders, SUM(payment_fee) AS fee_as_amount,
       SUM(total * payment_fee) AS fee_as_rate
FROM part_sales GROUP BY payment
"""

_MONTHLY_TREND_CTE = f"""
m AS (
  SELECT warehouse, product_line, month(date) AS month_number,
         rpad(strftime(date, '%B'), 9, ' ') AS month, {NET} AS net_revenue
  FROM part_sales GROUP BY ALL),
t AS (
  SELECT *, net_revenue - LAG(net_revenue) OVER (
              PARTITION BY warehouse, product_line ORDER BY month_number ASC NULLS LAST) AS change_trend,
         coalesce(month_number, 13) AS ord
  FROM m)
"""

TREND_SUMMARY_SQL = f"""
WITH {_MONTHLY_TREND_CTE},
s AS (
  SELECT warehouse, product_line,
         COUNT(change_trend) AS n, count_if(change_trend < 0) AS neg, count_if(change_trend > 0) AS pos,
         arg_max(change_trend, ord) FILTER (WHERE change_trend IS NOT NULL) AS last_change
  FROM t GROUP BY warehouse, product_line),
p AS (
  SELECT warehouse, product_line, month AS peak_month FROM t WHERE net_revenue IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY warehouse, product_line ORDER BY net_revenue DESC, ord ASC) = 1)
SELECT s.warehouse, s.product_line,
       CASE WHEN n = 0 THEN 'single' WHEN neg = n THEN 'declining' WHEN pos = n THEN 'growing'
            WHEN last_change > 0 AND neg > 0 THEN 'rebound' ELSE 'mixed' END AS trend,
       last_change, p.peak_month
FROM s LEFT JOIN p
  ON s.warehouse IS NOT DISTINCT FROM p.warehouse AND s.product_line IS NOT DISTINCT FROM p.product_line
"""

BIGGEST_MOVER_SQL = f"""
WITH {_MONTHLY_TREND_CTE}
SELECT warehouse, month, product_line, change_trend
FROM t WHERE change_trend IS NOT NULL
QUALIFY RANK() OVER (PARTITION BY warehouse, month ORDER BY change_trend DESC) = 1
"""

MISSING_PERIODS_SQL = """
WITH d AS (SELECT * FROM part_sales WHERE date IS NOT NULL),
b AS (SELECT date_trunc('month', min(date)) AS lo, date_trunc('month', max(date)) AS hi FROM d),
cal AS (SELECT CAST(range AS DATE) AS month_start FROM b, range(b.lo, b.hi + INTERVAL 1 MONTH, INTERVAL 1 MONTH)),
s AS (SELECT DISTINCT warehouse, product_line FROM d),
p AS (SELECT DISTINCT warehouse, product_line, CAST(date_trunc('month', date) AS DATE) AS month_start FROM d)
SELECT s.warehouse, s.product_line, cal.month_start
FROM s CROSS JOIN cal
WHERE NOT EXISTS (
  SELECT 1 FROM p WHERE p.warehouse IS NOT DISTINCT FROM s.warehouse
    AND p.product_line IS NOT DISTINCT FROM s.product_line AND p.month_start = cal.month_start)
"""

VOLUME_VS_REVENUE_SQL = f"""
WITH g AS (
  SELECT product_line, CAST(SUM(quantity) AS BIGINT) AS total_quantity, {NET} AS net_revenue,
         {rounded_mean_sql('unit_price')} AS average_price
  FROM part_sales GROUP BY product_line)
SELECT *, RANK() OVER (ORDER BY total_quantity DESC NULLS FIRST) AS quantity_rank,
          RANK() OVER (ORDER BY net_revenue DESC NULLS FIRST) AS revenue_rank
FROM g
"""

WHOLESALE_MONTHLY_REVENUE_CALENDAR_SQL = f"""
SELECT product_line, CAST(date_trunc('month', date) AS DATE) AS month_start, warehouse, {NET} AS net_revenue
FROM part_sales WHERE client_type = 'Wholesale' GROUP BY ALL
"""

MONTHLY_REVENUE_TREND_CALENDAR_SQL = f"""
WITH m AS (
  SELECT warehouse, product_line, CAST(date_trunc('month', date) AS DATE) AS month_start, {NET} AS net_revenue
  FROM part_sales WHERE date IS NOT NULL GROUP BY ALL),
sp AS (SELECT warehouse, product_line, min(month_start) AS lo, max(month_start) AS hi FROM m GROUP BY ALL),
cal AS (
  SELECT warehouse, product_line, CAST(unnest(range(lo, hi + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS month_start
  FROM sp),
f AS (
  SELECT c.warehouse, c.product_line, c.month_start,
         CASE WHEN m.month_start IS NULL THEN CAST(0 AS DECIMAL(17,2)) ELSE m.net_revenue END AS net_revenue
  FROM cal c LEFT JOIN m
    ON c.warehouse IS NOT DISTINCT FROM m.warehouse AND c.product_line IS NOT DISTINCT FROM m.product_line
   AND c.month_start = m.month_start)
SELECT *, LAG(net_revenue) OVER w AS prev_revenue, net_revenue - LAG(net_revenue) OVER w AS change_trend
FROM f WINDOW w AS (PARTITION BY warehouse, product_line ORDER BY month_start)
"""

YEAR_OVER_YEAR_MONTHLY_REVENUE_SQL = f"""
WITH m AS (
  SELECT warehouse, product_line, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
         {NET} AS net_revenue
  FROM part_sales WHERE date IS NOT NULL GROUP BY ALL)
SELECT a.*, b.net_revenue AS prev_year_revenue, a.net_revenue - b.net_revenue AS yoy_change
FROM m a LEFT JOIN m b
  ON a.warehouse IS NOT DISTINCT FROM b.warehouse AND a.product_line IS NOT DISTINCT FROM b.product_line
 AND b.year = a.year - 1 AND b.month = a.month
"""

DAILY_WAREHOUSE_REVENUE_SQL = f"""
SELECT warehouse, date, COUNT(*) AS n_orders, CAST(SUM(quantity) AS BIGINT) AS total_quantity, {NET} AS net_revenue
FROM part_sales WHERE date IS NOT NULL GROUP BY warehouse, date
"""

CUMULATIVE_MONTHLY_REVENUE_SQL = f"""
WITH m AS (
  SELECT warehouse, CAST(date_trunc('month', date) AS DATE) AS month_start, {NET} AS net_revenue
  FROM part_sales WHERE date IS NOT NULL GROUP BY ALL)
SELECT *, SUM(net_revenue) OVER (PARTITION BY warehouse ORDER BY month_start
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM m
"""

AVERAGE_ORDER_VALUE_SQL = f"""
SELECT warehouse, client_type, COUNT(*) AS n_orders, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       {rounded_mean_sql('total')} AS avg_total
FROM part_sales GROUP BY warehouse, client_type
"""

CLIENT_MIX_BY_MONTH_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, client_type, COUNT(*) AS n_orders
  FROM part_sales WHERE date IS NOT NULL GROUP BY ALL)
SELECT *, n_orders / SUM(n_orders) OVER (PARTITION BY month_start) AS month_share FROM c
"""

NET_REVENUE_FEE_RATE_SQL = """
SELECT warehouse, SUM(total) AS gross_revenue,
       coalesce(SUM(total * payment_fee), 0) AS fees,
       SUM(total) - coalesce(SUM(total * payment_fee), 0) AS net_revenue
FROM part_sales GROUP BY warehouse
"""

WAREHOUSE_REVENUE_NORMALIZED_SQL = rf"""
SELECT nullif(lower(regexp_replace(warehouse, '^\s+|\s+$', '', 'g')), '') AS warehouse,
       COUNT(*) AS n_orders, {NET} AS net_revenue
FROM part_sales GROUP BY 1
"""

WAREHOUSE_PRODUCT_SCORECARD_SQL = f"""
WITH c AS (
  SELECT warehouse, product_line, COUNT(*) AS n_orders, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
         {NET} AS net_revenue
  FROM part_sales GROUP BY ALL),
w AS (SELECT warehouse, {NET} AS wh FROM part_sales GROUP BY warehouse)
SELECT c.warehouse, c.product_line, n_orders, total_quantity, net_revenue,
       CASE WHEN wh <> 0 THEN CAST(net_revenue AS DOUBLE) / CAST(wh AS DOUBLE) END AS revenue_share,
       RANK() OVER (PARTITION BY c.warehouse ORDER BY net_revenue DESC NULLS FIRST) AS revenue_rank
FROM c JOIN w ON c.warehouse IS NOT DISTINCT FROM w.warehouse
"""

SEASONAL_REVENUE_INDEX_SQL = """
WITH sold AS (
  SELECT product_line, date_trunc('month', date) AS m, SUM(total) - SUM(payment_fee) AS net
  FROM part_sales WHERE date IS NOT NULL GROUP BY ALL),
calendar AS (
  SELECT unnest(generate_series((SELECT min(m) FROM sold)::TIMESTAMP, (SELECT max(m) FROM sold)::TIMESTAMP, INTERVAL 1 MONTH)) AS m),
filled AS (
  SELECT p.product_line, c.m, CASE WHEN s.m IS NULL THEN 0 ELSE s.net END AS net
  FROM (SELECT DISTINCT product_line FROM sold) p CROSS JOIN calendar c
  LEFT JOIN sold s ON s.product_line IS NOT DISTINCT FROM p.product_line AND s.m = c.m),
by_month AS (
  SELECT product_line, CAST(month(m) AS INT) AS month, COUNT(*) AS n_years, CAST(SUM(net) AS DOUBLE) / COUNT(*) AS avg_net_revenue
  FROM filled WHERE net IS NOT NULL GROUP BY ALL)
SELECT *, avg_net_revenue / NULLIF(AVG(avg_net_revenue) OVER (PARTITION BY product_line), 0) AS seasonal_index
FROM by_month
"""
