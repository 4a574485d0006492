"""Named jobs: each reads the tables under ``data_dir`` and returns a result.

These are the entry points a scheduler or notebook calls; the report logic
lives in the modules they import, as functions of DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import customer_orders as co
from ledgerlens.plans import frequent_values as fv
from ledgerlens.plans import landing as ld
from ledgerlens.plans import matched_students as ms
from ledgerlens.plans import models as md
from ledgerlens.plans import order_sketches as sk
from ledgerlens.plans import order_versions as ov
from ledgerlens.plans import report_runs as rr
from ledgerlens.plans import revenue_levels as rl
from ledgerlens.plans import sales_analyses as sa
from ledgerlens.plans import sales_quality as sq
from ledgerlens.plans import sales_reports as sr
from ledgerlens.plans import score_intervals as si
from ledgerlens.plans import student_analyses as st
from ledgerlens.plans import student_reports as stu
from ledgerlens.session import output_dir
from ledgerlens.sources.tables import read_landing, read_sales, read_students, table_path

# ---- sales reports ---------------------------------------------------------


def wholesale_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.wholesale_monthly_revenue(read_sales(spark, data_dir))


def warehouse_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.warehouse_revenue(read_sales(spark, data_dir))


def top_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.top_product_lines(read_sales(spark, data_dir))


def bottom_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.bottom_product_lines(read_sales(spark, data_dir))


def product_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.product_line_revenue(read_sales(spark, data_dir))


def quantity_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.quantity_extremes(read_sales(spark, data_dir))


def most_ordered_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.most_ordered_product_line(read_sales(spark, data_dir))


def client_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.client_distribution(read_sales(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.payment_mix(read_sales(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.monthly_revenue_trend(read_sales(spark, data_dir))


# ---- sales analyses --------------------------------------------------------


def best_worst_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.best_worst_ratio(read_sales(spark, data_dir))


def peak_wholesale_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.peak_wholesale_month(read_sales(spark, data_dir))


def order_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.order_share(read_sales(spark, data_dir))


def fees_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.fees_by_payment(read_sales(spark, data_dir))


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.trend_summary(read_sales(spark, data_dir))


def biggest_mover(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.biggest_mover(read_sales(spark, data_dir))


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.missing_periods(read_sales(spark, data_dir))


def volume_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.volume_vs_revenue(read_sales(spark, data_dir))


def wholesale_monthly_revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.wholesale_monthly_revenue_calendar(read_sales(spark, data_dir))


def monthly_revenue_trend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.monthly_revenue_trend_calendar(read_sales(spark, data_dir))


def year_over_year_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.year_over_year_monthly_revenue(read_sales(spark, data_dir))


def daily_warehouse_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.daily_warehouse_revenue(read_sales(spark, data_dir))


def cumulative_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.cumulative_monthly_revenue(read_sales(spark, data_dir))


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.average_order_value(read_sales(spark, data_dir))


def client_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.client_mix_by_month(read_sales(spark, data_dir))


def net_revenue_fee_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.net_revenue_fee_rate(read_sales(spark, data_dir))


def warehouse_revenue_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.warehouse_revenue_normalized(read_sales(spark, data_dir))


def seasonal_revenue_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.seasonal_revenue_index(read_sales(spark, data_dir))


def warehouse_product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.warehouse_product_scorecard(read_sales(spark, data_dir))


def revenue_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return rl.revenue_change_points(read_sales(spark, data_dir))


# ---- customers' orders -----------------------------------------------------


def parts_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.parts_bought_together(spark.read.parquet(table_path(data_dir, "lineitem")))


def customer_activity_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.customer_activity_survival(spark.read.parquet(table_path(data_dir, "orders")))


# ---- sales checks and distributions ---------------------------------------


def sales_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sq.sales_column_profile(read_sales(spark, data_dir))


def text_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sq.text_variant_report(read_sales(spark, data_dir))


def payment_fee_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return sq.payment_fee_anomalies(read_sales(spark, data_dir))


def price_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return sq.price_consistency_check(read_sales(spark, data_dir))


def order_total_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sq.order_total_percentiles(read_sales(spark, data_dir))


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sq.approx_order_total_quantiles(read_sales(spark, data_dir))


# ---- student reports and analyses -----------------------------------------


def load_student_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_students(spark, data_dir)


def score_by_study_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return stu.score_by_study_hours(read_students(spark, data_dir))


def score_by_study_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return stu.score_by_study_band(read_students(spark, data_dir))


def exam_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return stu.exam_leaderboard(read_students(spark, data_dir))


def score_by_tutoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return stu.score_by_tutoring(read_students(spark, data_dir))


def student_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return stu.student_dense_rank(read_students(spark, data_dir))


def score_by_study_hours_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return stu.score_by_study_hours_all(read_students(spark, data_dir))


def score_by_teacher_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return stu.score_by_teacher_quality(read_students(spark, data_dir))


def exam_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return stu.exam_score_distribution(read_students(spark, data_dir))


def top_cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return stu.top_cohort_profile(read_students(spark, data_dir))


def score_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.score_by_factor(read_students(spark, data_dir))


def score_by_factor_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.score_by_factor_pair(read_students(spark, data_dir))


def factor_association(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.factor_association(read_students(spark, data_dir))


def student_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.student_score_percentiles(read_students(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.approx_score_quantiles(read_students(spark, data_dir))


def student_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.student_constraint_violations(read_students(spark, data_dir))


def student_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.student_duplicate_rows(read_students(spark, data_dir))


def exam_score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.exam_score_regression(read_students(spark, data_dir))


def matched_tutoring_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.matched_tutoring_effect(read_students(spark, data_dir))


# ---- delivered files --------------------------------------------------------


def _written_load(spark: SparkSession, data_dir: str, result: str, merged: bool = False) -> DataFrame:
    """Write one load of the delivered lines to a fresh folder and read a part of it."""
    folder = output_dir(spark, "sales_load")
    ld.write_load(read_landing(spark, data_dir), read_sales(spark, data_dir), folder, merged)
    return spark.read.parquet(f"{folder}/{result}")


def load_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted orders and quarantined lines; returns the orders."""
    return _written_load(spark, data_dir, "orders")


def quarantine_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted orders and quarantined lines; returns the lines."""
    return _written_load(spark, data_dir, "quarantine")


def sales_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ld.sales_constraint_violations(read_landing(spark, data_dir), read_sales(spark, data_dir))


def append_sales_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order table with accepted orders added, and quarantined lines; returns the table."""
    return _written_load(spark, data_dir, "orders", merged=True)


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it from there."""
    folder = output_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def sales_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each delivered order; returns the history."""
    return _written(ld.sales_order_history(read_landing(spark, data_dir), read_sales(spark, data_dir)), "order_history")


def revenue_as_known_on(spark: SparkSession, data_dir: str) -> DataFrame:
    return ov.revenue_as_known_on(read_landing(spark, data_dir), read_sales(spark, data_dir))


def withdraw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order table without the last delivered file; returns the orders that changes."""
    return ov.withdraw_delivery(read_landing(spark, data_dir), read_sales(spark, data_dir), output_dir(spark, "sales_withdrawal"))


def sales_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged order table, its reports and the quarantine; returns the months that changed."""
    return rr.sales_refresh_run(read_landing(spark, data_dir), read_sales(spark, data_dir), output_dir(spark, "sales_refresh"))


def standardize_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order table with one spelling per category value; returns the table."""
    return _written(sq.standardize_sales_table(read_sales(spark, data_dir)), "standard_sales")


def landing_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ld.landing_file_summary(read_landing(spark, data_dir), read_sales(spark, data_dir))


def duplicate_landing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ld.duplicate_landing_keys(read_landing(spark, data_dir), read_sales(spark, data_dir))


def approx_distinct_landing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ld.approx_distinct_landing_orders(read_landing(spark, data_dir))


def distinct_orders_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch of each landing day's orders; returns distinct orders of the last 1, 7, 30 and 90 days up to each."""
    sketches = _written(sk.daily_order_sketches(read_landing(spark, data_dir)), "order_sketches")
    return sk.distinct_orders_in_periods(sketches, sk.trailing_periods(sketches))


def frequent_event_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties that at least 1% of an event type's events carry."""
    return fv.frequent_values(spark.read.parquet(table_path(data_dir, "events")), "event_type", "props")


# ---- exports ---------------------------------------------------------------


def sales_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten sales reports to a fresh output folder; one row per report."""
    return rr.sales_report_run(read_sales(spark, data_dir), output_dir(spark, "sales_reports"))


def student_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four student reports to a fresh output folder; one row per report."""
    return rr.student_report_run(read_students(spark, data_dir), output_dir(spark, "student_reports"))


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse revenue CSV and return its numbered lines."""
    sales = read_sales(spark, data_dir)
    rr.write_export_report_csv(spark, sales, output_dir(spark, "warehouse_revenue_csv"))
    return rr.export_report_csv(sales)


def study_band_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return si.study_band_intervals(read_students(spark, data_dir))


# ---- models ----------------------------------------------------------------


def exam_score_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.exam_score_predictions(read_students(spark, data_dir))


def high_achiever_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.high_achiever_classifier(read_students(spark, data_dir))


def student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.student_segments(read_students(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.revenue_forecast(read_sales(spark, data_dir))


def late_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ld.late_delivery_profile(read_landing(spark, data_dir), read_sales(spark, data_dir))
