"""Readers for the order, delivery and student tables.

Tables live as ``<name>.parquet`` under a data directory.  Readers select the
declared columns in declared order so that Parquet column pruning and
predicate pushdown apply to every report built on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.csv_fields import raw_fields, unquote, well_formed
from ledgerlens.sources.schemas import (
    LANDING_SCHEMA,
    SALES_SCHEMA,
    STUDENT_COLUMNS,
    STUDENT_SCHEMA,
)

SALES_TABLE = "part_sales"
LANDING_TABLE = "sales_landing"
STUDENT_TABLE = "student_records"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Select the declared columns in order, failing on a missing or mistyped one.

    Column names are matched case-insensitively, since the declared names fold
    to lower case; the result carries the lower-case names.
    """
    by_lower = {}
    for field in df.schema.fields:
        by_lower.setdefault(field.name.lower(), field)
    problems = []
    for field in declared.fields:
        found = by_lower.get(field.name)
        if found is None:
            problems.append(f"missing column {field.name}")
        elif found.dataType != field.dataType:
            problems.append(
                f"column {field.name} is {found.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[df[by_lower[f.name].name].alias(f.name) for f in declared.fields])


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed order table, one row per order."""
    return check_schema(spark.read.parquet(table_path(data_dir, SALES_TABLE)), SALES_SCHEMA)


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered CSV lines with their file, line number and arrival time."""
    return check_schema(
        spark.read.parquet(table_path(data_dir, LANDING_TABLE)), LANDING_SCHEMA
    )


def read_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student outcome table under its declared 20-column schema."""
    return check_schema(
        spark.read.parquet(table_path(data_dir, STUDENT_TABLE)), STUDENT_SCHEMA
    )


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read order CSV files with a header under the declared schema.

    ``FAILFAST`` turns any unparsable or overflowing value into an error
    instead of a silent NULL, and ``enforceSchema=False`` checks the header's
    column names against the schema rather than reading by position.
    """
    return (
        spark.read.schema(SALES_SCHEMA)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


# A CSV record with its line end: line feeds inside quotes don't end it. What
# follows an unclosed quote is one record, whose fields then don't fit.
CSV_RECORD = r'([^"\n]*+(?:"[^"]*+"[^"\n]*+)*+\n|[\s\S]++)'


def read_students_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read student CSV files in the reports' export dialect under the declared schema.

    Each file starts with a header. The bare word NULL is NULL; quoted text is
    kept exactly, "NULL", empty text and line breaks included. Reading fails on
    a header with other names or another order, on a record with another number
    of fields, and on a number that doesn't fit its column. A task reads a whole
    file, since quoted line breaks keep it from being split; deliver large
    tables as several files.
    """
    records = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.regexp_extract_all("value", F.lit(CSV_RECORD), F.lit(1))).alias("_at", "_record")
    )
    # Conditions can't move below a generator, so a record is split once, not again in each of them.
    split = raw_fields(F.regexp_replace("_record", r"\r?\n\z", ""))
    lines = records.select(F.inline(F.array(F.struct("_at", split.alias("_raw")))))
    names = F.lower(F.concat_ws(",", F.transform("_raw", unquote)))
    fits = (F.size("_raw") == len(STUDENT_COLUMNS)) & well_formed(F.col("_raw"))
    fits = fits & ((F.col("_at") > 0) | (names == ",".join(STUDENT_COLUMNS)))
    problem = F.concat(F.lit("header or number of fields doesn't fit in record "), (F.col("_at") + 1).cast("string"))
    lines = lines.where(F.when(fits, F.col("_at") > 0).otherwise(F.raise_error(problem)))
    # All fields of a type share one expression: twenty of them compile to a method too long for the JVM to optimise.
    fields: dict[T.DataType, list[str]] = {}
    for declared in STUDENT_SCHEMA.fields:
        fields.setdefault(declared.dataType, []).append(declared.name)
    typed = [_student_values(kind, names).alias(f"_{kind.typeName()}") for kind, names in fields.items()]
    places = {name: F.get(f"_{kind.typeName()}", F.lit(i)).alias(name) for kind, names in fields.items() for i, name in enumerate(names)}
    return lines.select(*typed).select(*[places[c] for c in STUDENT_COLUMNS])


def _student_values(kind: T.DataType, names: list[str]) -> Column:
    """The named fields of a well-formed record as an array of ``kind``."""
    def value(raw: Column, i: Column) -> Column:
        if isinstance(kind, T.StringType):
            inner = F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
            read = F.when(raw.startswith('"'), inner).when(raw != "", raw)
        else:
            read = F.coalesce(raw.try_cast(kind), F.raise_error(F.concat(F.get(F.lit(names), i), F.lit(" can't be "), raw)).cast(kind))
        return F.when(raw != "NULL", read)

    return F.transform(F.array(*[F.get("_raw", F.lit(STUDENT_COLUMNS.index(name))) for name in names]), value)
