"""Declared schemas of the three tables and their text-column widths."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(6, 2)

# Order table: order_number VARCHAR(10) PRIMARY KEY, text VARCHAR(10/20/255),
# money NUMERIC(6,2).
SALES_SCHEMA = T.StructType(
    [
        T.StructField("order_number", T.StringType(), False),
        T.StructField("date", T.DateType(), True),
        T.StructField("warehouse", T.StringType(), True),
        T.StructField("client_type", T.StringType(), True),
        T.StructField("product_line", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("unit_price", MONEY, True),
        T.StructField("total", MONEY, True),
        T.StructField("payment", T.StringType(), True),
        T.StructField("payment_fee", MONEY, True),
    ]
)

SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]

# Declared VARCHAR widths of the order table's text columns.
SALES_TEXT_WIDTHS = {
    "order_number": 10,
    "warehouse": 10,
    "client_type": 20,
    "product_line": 255,
    "payment": 20,
}

# Largest absolute value a NUMERIC(6,2) column holds.
MONEY_LIMIT = "9999.99"

SALES_MONEY_COLUMNS = ["unit_price", "total", "payment_fee"]
SALES_CATEGORY_COLUMNS = ["warehouse", "client_type", "product_line", "payment"]

# Raw delivered CSV lines, one row per physical line of a delivered file.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
    ]
)

# Header line of every delivered sales export file.
LANDING_HEADER = (
    "order_number,date,warehouse,client_type,product_line,"
    "quantity,unit_price,total,payment,payment_fee"
)

# Student outcome table in declared order, names folded to lower case.
STUDENT_SCHEMA = T.StructType(
    [
        T.StructField("hours_studied", T.IntegerType(), True),
        T.StructField("attendance", T.DoubleType(), True),
        T.StructField("parental_involvement", T.StringType(), True),
        T.StructField("access_to_resources", T.StringType(), True),
        T.StructField("extracurricular_activities", T.StringType(), True),
        T.StructField("sleep_hours", T.DoubleType(), True),
        T.StructField("previous_scores", T.DoubleType(), True),
        T.StructField("motivation_level", T.StringType(), True),
        T.StructField("internet_access", T.StringType(), True),
        T.StructField("tutoring_sessions", T.IntegerType(), True),
        T.StructField("family_income", T.StringType(), True),
        T.StructField("teacher_quality", T.StringType(), True),
        T.StructField("school_type", T.StringType(), True),
        T.StructField("peer_influence", T.StringType(), True),
        T.StructField("physical_activity", T.IntegerType(), True),
        T.StructField("learning_disabilities", T.StringType(), True),
        T.StructField("parental_education_level", T.StringType(), True),
        T.StructField("distance_from_home", T.StringType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("exam_score", T.DoubleType(), True),
    ]
)

STUDENT_COLUMNS = [f.name for f in STUDENT_SCHEMA.fields]

# Declared VARCHAR widths of the student table's text columns.
STUDENT_TEXT_WIDTHS = {
    "parental_involvement": 20,
    "access_to_resources": 20,
    "extracurricular_activities": 10,
    "motivation_level": 20,
    "internet_access": 20,
    "family_income": 20,
    "teacher_quality": 20,
    "school_type": 20,
    "peer_influence": 10,
    "learning_disabilities": 10,
    "parental_education_level": 50,
    "distance_from_home": 20,
    "gender": 10,
}

STUDENT_TEXT_COLUMNS = [
    f.name for f in STUDENT_SCHEMA.fields if isinstance(f.dataType, T.StringType)
]

# Numeric student factors used by the association and regression jobs.
STUDENT_NUMERIC_FACTORS = [
    "hours_studied",
    "attendance",
    "sleep_hours",
    "previous_scores",
    "tutoring_sessions",
    "physical_activity",
]
