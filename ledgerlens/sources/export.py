"""CSV export in the reports' dialect.

The dialect: a header of double-quoted column names; text double-quoted with
inner quotes doubled and blanks kept; numbers bare (decimals keep their
scale, so 17.50 stays 17.50); NULL written as the bare word NULL.  Spark's
CSV writer cannot produce it exactly (``quoteAll`` also quotes numbers and
NULL), so each line is built from column expressions and written as text.

A report is written as one file with its rows in the report's order.  Each
row of the sorted result takes ``monotonically_increasing_id``, which grows
with the sort order (partition index first, then position); the header gets a
smaller key, and the lines are moved to one partition and sorted by the key
there.  Reports are aggregates, so this single writing task handles few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _field(df: DataFrame, name: str) -> Column:
    col = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        text = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
    elif isinstance(dtype, T.BooleanType):
        text = F.when(col, "true").otherwise("false")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit("NULL"))


def header_line(columns: list[str]) -> str:
    """The header: every column name double-quoted."""
    return ",".join('"' + c.replace('"', '""') + '"' for c in columns)


def csv_line(df: DataFrame) -> Column:
    """Expression rendering a row of ``df`` in the export dialect."""
    return F.concat_ws(",", *[_field(df, c) for c in df.columns])


def numbered_csv_lines(df: DataFrame) -> DataFrame:
    """``(line_no, line)``: the header as line 1, then the rows of ``df`` in order.

    The numbering window runs over the report's rows, which are aggregates.
    """
    w = Window.orderBy("_k")
    return ordered_lines(df).select(
        F.row_number().over(w).cast("int").alias("line_no"), "line"
    )


def ordered_lines(df: DataFrame) -> DataFrame:
    """``(_k, line)``: header then rows of ``df`` (already sorted), keyed in order."""
    spark = df.sparkSession
    header = spark.createDataFrame([(-1, header_line(df.columns))], "_k long, line string")
    body = df.select(F.monotonically_increasing_id().alias("_k"), csv_line(df).alias("line"))
    return header.unionByName(body)


def write_report_csv(df: DataFrame, path: str, line_sep: str = "\n") -> int:
    """Write ``df`` (already in report order) as one CSV file under ``path``.

    ``path`` must not exist yet; nothing already there is replaced.  Returns
    the number of data lines written, counted by reading the file back with
    Spark, so it works on any file system the session can reach.
    """
    lines = ordered_lines(df).repartition(1).sortWithinPartitions("_k").select("line")
    lines.write.mode("errorifexists").option("lineSep", line_sep).text(path)
    return df.sparkSession.read.text(path).count() - 1
