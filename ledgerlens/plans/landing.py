"""Loading delivered sales CSV lines into the typed order table.

Deliveries arrive as raw lines (one row per physical line of a file, with the
file's name and arrival time).  The load:

1. drops one trailing CR, empty lines and header lines;
2. splits each data line into fields and checks it against the declared
   schema, giving each rejected line the first rule it breaks;
3. rejects keys already in the order table;
4. keeps, per order number, the valid line with the latest arrival (then the
   greatest file name, then the greatest line number) and marks the others
   superseded.

Step 4 is a partial aggregation of ``max(struct(landed_at, file_name,
line_no, ...))`` per order number, so an order delivered in thousands of
versions costs one row per task before the shuffle.  Winners are matched back
to their lines on ``(file_name, line_no)``, a unique key, so that join is never
skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.csv_fields import (
    first_field,
    parse_date,
    parse_int,
    parse_money,
    raw_fields,
    strip_one_cr,
    unquote,
    well_formed,
)
from ledgerlens.session import checkpointed
from ledgerlens.sources.schemas import (
    LANDING_HEADER,
    MONEY_LIMIT,
    SALES_COLUMNS,
    SALES_MONEY_COLUMNS,
    SALES_TEXT_WIDTHS,
)

N_FIELDS = len(SALES_COLUMNS)

# Rejection reasons, in the order they are checked.
REASONS = [
    "field_count",
    "missing_key",
    "too_long",
    "bad_date",
    "bad_quantity",
    "bad_number",
    "overflow",
    "existing_key",
    "superseded",
]

_TEXT_COLUMNS = ["order_number", "warehouse", "client_type", "product_line", "payment"]


def landing_date(ts: str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int"))


def data_lines(landing: DataFrame) -> DataFrame:
    """Non-empty, non-header lines with their CR-stripped text and raw fields."""
    text = strip_one_cr(F.col("line"))
    return (
        landing.withColumn("_text", text)
        .where((F.col("_text") != "") & (F.col("_text") != LANDING_HEADER))
        .withColumn("_raw", raw_fields(F.col("_text")))
    )


def evaluated_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, behind a one-element ``inline`` generator.

    The optimizer pushes filters through projections by substituting the
    projected expressions into the filter; for the parsed fields that would
    repeat the line split in every condition that mentions a field.  Filters
    cannot move below a generator, so everything projected underneath is
    computed once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def parse_lines(landing: DataFrame) -> DataFrame:
    """Data lines split into named fields, typed values and a first reason.

    ``reason`` covers the rules that need only the line itself; it is NULL
    for a valid line.  ``_f_<column>`` holds each field's text (unquoted,
    NULL for an unquoted empty field) and ``_t_<column>`` the typed date,
    quantity and money values.
    """
    lines = data_lines(landing)
    raw = F.col("_raw")
    fields = {c: unquote(F.get(raw, i)) for i, c in enumerate(SALES_COLUMNS)}
    shape_ok = (F.size(raw) == N_FIELDS) & well_formed(raw)
    f = {c: F.col(f"_f_{c}") for c in SALES_COLUMNS}
    typed = {
        "date": parse_date(f["date"]),
        "quantity": parse_int(f["quantity"]),
        **{m: parse_money(f[m]) for m in SALES_MONEY_COLUMNS},
    }
    t = {c: F.col(f"_t_{c}") for c in typed}
    key = f["order_number"]
    too_long = None
    for c in _TEXT_COLUMNS:
        cond = F.coalesce(F.length(f[c]) > SALES_TEXT_WIDTHS[c], F.lit(False))
        too_long = cond if too_long is None else too_long | cond
    bad_number = None
    overflow = None
    limit = F.lit(MONEY_LIMIT).cast("decimal(6,2)")
    for m in SALES_MONEY_COLUMNS:
        bad = f[m].isNotNull() & t[m].isNull()
        over = F.coalesce(F.abs(t[m]) > limit, F.lit(False))
        bad_number = bad if bad_number is None else bad_number | bad
        overflow = over if overflow is None else overflow | over
    reason = (
        F.when(~F.col("_shape_ok"), "field_count")
        .when(key.isNull() | (key == ""), "missing_key")
        .when(too_long, "too_long")
        .when(f["date"].isNotNull() & t["date"].isNull(), "bad_date")
        .when(f["quantity"].isNotNull() & t["quantity"].isNull(), "bad_quantity")
        .when(bad_number, "bad_number")
        .when(overflow, "overflow")
    )
    parsed = (
        lines.select(
            *[c for c in lines.columns if c != "_raw"],
            shape_ok.alias("_shape_ok"),
            *[e.alias(f"_f_{c}") for c, e in fields.items()],
        )
        .select("*", *[e.alias(f"_t_{c}") for c, e in typed.items()])
        .withColumn("reason", reason)
    )
    return evaluated_once(parsed)


def existing_keys(keys: DataFrame, sales: DataFrame) -> DataFrame:
    """The order numbers of ``keys`` that the order table already holds, flagged.

    The delivered keys are de-duplicated first (a partial aggregation), then
    the table's key column is semi-joined against them.  A delivery is
    usually far smaller than the table, so adaptive execution can broadcast
    the delivered keys and the table's keys are scanned but never shuffled.
    """
    distinct = keys.select("order_number").distinct()
    return (
        sales.select("order_number")
        .join(distinct, "order_number", "left_semi")
        .select("order_number", F.lit(True).alias("_in_table"))
    )


def order_values() -> list[Column]:
    """The ten typed order columns of parsed lines."""
    values = []
    for c in SALES_COLUMNS:
        if c in SALES_MONEY_COLUMNS:
            values.append(F.col(f"_t_{c}").try_cast("decimal(6,2)").alias(c))
        else:
            values.append(F.col(f"_t_{c}" if c in ("date", "quantity") else f"_f_{c}").alias(c))
    return values


def checked_lines(landing: DataFrame, sales: DataFrame) -> DataFrame:
    """Every data line with its first broken rule and its order's typed values.

    Lines are parsed once and written to the shared checkpoint folder.
    ``reason`` is NULL for a line that the load may accept; the ten order
    columns are NULL where the line doesn't hold them.
    """
    parsed = checkpointed(parse_lines(landing).select("file_name", "line_no", "line", "landed_at", "reason", *order_values()))
    known = existing_keys(parsed.where(F.col("reason").isNull()), sales)
    return parsed.join(known, "order_number", "left").select(
        "file_name", "line_no", "line", "landed_at", F.coalesce("reason", F.when(F.col("_in_table"), "existing_key")).alias("reason"), *SALES_COLUMNS
    )


def winning_versions(lines: DataFrame) -> DataFrame:
    """One row per order number: its winning valid line, as a typed order
    plus the line's ``file_name``, ``line_no`` and ``landed_at``."""
    version = F.struct("landed_at", "file_name", "line_no", *SALES_COLUMNS)
    best = lines.where(F.col("reason").isNull()).groupBy("order_number").agg(F.max(version).alias("_w"))
    return best.select("_w.*")


def quarantined(lines: DataFrame, winners: DataFrame) -> DataFrame:
    """Every data line that is not the winning line of an accepted order."""
    won = winners.select("file_name", "line_no", F.lit(True).alias("_won"))
    return (
        lines.join(won, ["file_name", "line_no"], "left")
        .where(F.col("_won").isNull())
        .select("file_name", "line_no", "line", F.coalesce("reason", F.lit("superseded")).alias("reason"))
    )


class LandingLoad:
    """The pieces of one load of delivered lines against one order table.

    Build once and take ``accepted``, ``quarantine``, ``file_summary`` from
    it; they share the parsed lines.
    """

    def __init__(self, landing: DataFrame, sales: DataFrame):
        self.landing = landing
        self.lines = checked_lines(landing, sales)
        self.winners = winning_versions(self.lines)

    @property
    def accepted(self) -> DataFrame:
        """Typed orders, one per order number."""
        return self.winners.select(*SALES_COLUMNS)

    @property
    def quarantine(self) -> DataFrame:
        """Every rejected data line with the first rule it breaks."""
        return quarantined(self.lines, self.winners)

    @property
    def file_summary(self) -> DataFrame:
        """Per delivered file: lines, data lines, accepted, rejected, max delay."""
        text = strip_one_cr(F.col("line"))
        is_data = (text != "") & (text != LANDING_HEADER)
        per_file = self.landing.groupBy("file_name").agg(
            F.max("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(is_data).alias("n_data_lines"),
        )
        delay = F.datediff(landing_date("landed_at"), F.col("date"))
        accepted = self.winners.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("_acc"), F.max(delay).alias("max_delay_days")
        )
        out = per_file.join(accepted, "file_name", "left")
        n_acc = F.coalesce(F.col("_acc"), F.lit(0)).cast("bigint")
        return out.select(
            "file_name",
            "landed_at",
            "n_lines",
            "n_data_lines",
            n_acc.alias("n_accepted"),
            (F.col("n_data_lines") - n_acc).alias("n_rejected"),
            F.col("max_delay_days").cast("int").alias("max_delay_days"),
        )


def load_sales_files(landing: DataFrame, sales: DataFrame) -> DataFrame:
    """Typed orders accepted from the delivered lines, one per order number."""
    return LandingLoad(landing, sales).accepted


def quarantine_sales_lines(landing: DataFrame, sales: DataFrame) -> DataFrame:
    """Every rejected data line with the first rule it breaks."""
    return LandingLoad(landing, sales).quarantine


def landing_file_summary(landing: DataFrame, sales: DataFrame) -> DataFrame:
    """Per delivered file: counts of lines, accepted orders, rejects and delay."""
    return LandingLoad(landing, sales).file_summary


def append_sales_batch(landing: DataFrame, sales: DataFrame) -> DataFrame:
    """The order table plus the accepted delivered orders.

    Accepted keys are never in the table already, so existing rows stay as
    they are and a second run with the same lines adds nothing.
    """
    return sales.select(*SALES_COLUMNS).unionByName(load_sales_files(landing, sales))


def sales_order_history(landing: DataFrame, sales: DataFrame) -> DataFrame:
    """Every version of each delivered order, with the time it was valid.

    An order's valid lines follow each other by arrival, file name and line
    number. A line starts a version unless it repeats all values of the line
    before it; the version lasts until the next one starts (``valid_to`` is
    NULL for the last). Order numbers are keys, so one order's lines are few;
    the window sorts and spills if they are not.
    """
    in_order = Window.partitionBy("order_number").orderBy("landed_at", "file_name", "line_no")
    values = F.struct(*[c for c in SALES_COLUMNS if c != "order_number"])
    valid = checked_lines(landing, sales).where(F.col("reason").isNull()).withColumn("_values", values)
    starts = valid.withColumn("_before", F.lag("_values").over(in_order)).where(~F.col("_before").eqNullSafe(F.col("_values")))
    return starts.select(
        "order_number",
        F.row_number().over(in_order).cast("bigint").alias("version_no"),
        *[c for c in SALES_COLUMNS if c != "order_number"],
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_order).alias("valid_to"),
    )


def write_load(landing: DataFrame, sales: DataFrame, folder: str, merged: bool = False) -> None:
    """Write a load's ``orders`` and ``quarantine`` as Parquet under a new ``folder``.

    With ``merged``, ``orders`` also holds the order table's own rows.
    """
    load = LandingLoad(landing, sales)
    orders = sales.select(*SALES_COLUMNS).unionByName(load.accepted) if merged else load.accepted
    orders.write.parquet(f"{folder}/orders")
    load.quarantine.write.parquet(f"{folder}/quarantine")


def sales_constraint_violations(landing: DataFrame, sales: DataFrame) -> DataFrame:
    """Breaches of the declared order-table constraints among delivered lines.

    Lines are parsed once and saved. All per-line rules are counted in one
    aggregation; duplicates come from per-key line counts (a partial aggregation) joined to the table's keys.
    """
    parsed = parse_lines(landing)
    parsed = checkpointed(parsed.drop("file_name", "line_no", "line", "landed_at", "_text", "reason"))
    shaped = F.col("_shape_ok")
    checks: list[tuple[str, str, Column]] = [("*", "field_count", ~shaped)]
    key = F.col("_f_order_number")
    checks.append(("order_number", "null", shaped & (key.isNull() | (key == ""))))
    for c in _TEXT_COLUMNS:
        checks.append(
            (c, "too_long", shaped & F.coalesce(F.length(F.col(f"_f_{c}")) > SALES_TEXT_WIDTHS[c], F.lit(False)))
        )
    for c in ["date", "quantity", *SALES_MONEY_COLUMNS]:
        raw = F.col(f"_f_{c}")
        non_empty = raw.isNotNull() & (raw != "")
        checks.append((c, "unparsable", shaped & non_empty & F.col(f"_t_{c}").isNull()))
    for m in SALES_MONEY_COLUMNS:
        over = F.coalesce(F.abs(F.col(f"_t_{m}")) > F.lit(MONEY_LIMIT).cast("decimal(6,2)"), F.lit(False))
        checks.append((m, "overflow", shaped & over))
    wide = parsed.agg(*[F.count_if(cond).alias(f"_c{i}") for i, (_, _, cond) in enumerate(checks)])
    stacked = ", ".join(f"'{c}', '{r}', _c{i}" for i, (c, r, _) in enumerate(checks))
    per_rule = wide.selectExpr(f"stack({len(checks)}, {stacked}) AS (column_name, rule, n_rows)")

    keyed = parsed.where(shaped & key.isNotNull() & (key != "")).groupBy(
        key.alias("order_number")
    ).agg(F.count(F.lit(1)).alias("_n"))
    keyed = keyed.join(existing_keys(keyed, sales), "order_number", "left")
    involved = F.when((F.col("_n") >= 2) | F.col("_in_table").isNotNull(), F.col("_n")).otherwise(0)
    dupes = keyed.agg(F.coalesce(F.sum(involved), F.lit(0)).alias("n_rows")).select(
        F.lit("order_number").alias("column_name"), F.lit("duplicate").alias("rule"), "n_rows"
    )
    return per_rule.unionByName(dupes).where(F.col("n_rows") > 0).withColumn(
        "n_rows", F.col("n_rows").cast("bigint")
    )


def first_field_lines(landing: DataFrame) -> DataFrame:
    """Data lines with their first field (the order number) unquoted."""
    text = strip_one_cr(F.col("line"))
    lines = landing.select("file_name", "line_no", "landed_at", text.alias("_text")).where(
        (F.col("_text") != "") & (F.col("_text") != LANDING_HEADER)
    )
    return evaluated_once(lines.withColumn("order_number", unquote(first_field(F.col("_text")))))


def duplicate_landing_keys(landing: DataFrame, sales: DataFrame) -> DataFrame:
    """Order numbers delivered more than once or clashing with the table.

    Versions are distinct CR-stripped line texts; they are counted in two
    aggregation steps (per key and text, then per key), both partial.
    """
    lines = first_field_lines(landing).where(
        F.col("order_number").isNotNull() & (F.col("order_number") != "")
    )
    per_text = lines.groupBy("order_number", "_text").agg(F.count(F.lit(1)).alias("_c"))
    per_key = per_text.groupBy("order_number").agg(
        F.sum("_c").cast("bigint").alias("n_lines"), F.count(F.lit(1)).cast("bigint").alias("n_versions")
    )
    flagged = per_key.join(existing_keys(per_key, sales), "order_number", "left").withColumn(
        "in_table", F.col("_in_table").isNotNull()
    )
    return flagged.where((F.col("n_lines") >= 2) | F.col("in_table")).select(
        "order_number", "n_lines", "n_versions", "in_table"
    )


def approx_distinct_landing_orders(landing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct order numbers per landing day (HyperLogLog++, 1% error)."""
    lines = first_field_lines(landing)
    key = F.when(F.col("order_number") != "", F.col("order_number"))
    return lines.groupBy(landing_date("landed_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("n_data_lines"),
        F.approx_count_distinct(key, rsd).cast("bigint").alias("approx_distinct_orders"),
    )


# Delay bands of the late-delivery profile, in days from order date to the
# landing date: (label, lowest, highest); None means unbounded.
DELAY_BANDS = [
    ("0-30 days", 0, 30),
    ("31-90 days", 31, 90),
    ("91-365 days", 91, 365),
    ("over 365 days", 366, None),
]


def late_delivery_profile(landing: DataFrame, sales: DataFrame) -> DataFrame:
    """Accepted orders per landing file and warehouse, by delivery delay band.

    The delay is the number of days from the order's date to the calendar
    date (UTC) its file landed.  Orders without a date, or dated after their
    landing day, fall in 'undated' and 'future' respectively.
    """
    winners = LandingLoad(landing, sales).winners
    delay = F.datediff(landing_date("landed_at"), F.col("date"))
    band = F.when(F.col("date").isNull(), "undated").when(delay < 0, "future")
    for label, lo, hi in DELAY_BANDS:
        cond = delay >= lo if hi is None else delay.between(lo, hi)
        band = band.when(cond, label)
    return winners.groupBy("file_name", "warehouse", band.alias("delay_band")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )
