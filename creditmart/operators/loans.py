"""Loan panel: silver typing and delinquency, gold default labels, bad-rate reports.

All steps are narrow projections and filters (no shuffle) except the
reports, which are partial-then-final aggregations over small keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions import delinquency as dq
from creditmart.sources import schemas
from creditmart.sources.schemas import check_loan_columns

DEFAULT_DPD = 30
DEFAULT_MOB = 6


def _zero_if_missing(c: str):
    col = F.col(c)
    return F.when(col.isNull() | F.isnan(col), F.lit(0)).otherwise(col)


def silver_loans(bronze: DataFrame) -> DataFrame:
    """Typed loan rows with mob, installments_missed, first_missed_date and dpd.

    Amounts become 32-bit floats; NULL counts and amounts become 0 after
    installments_missed is derived, as the monthly job always did.  Every
    step uses try_ functions so the result does not depend on ANSI mode.
    """
    check_loan_columns(bronze)
    typed = bronze.select(
        F.col("loan_id").cast("string"),
        F.col("Customer_ID").cast("string"),
        F.col("loan_start_date").try_cast("date").alias("loan_start_date"),
        F.col("tenure").try_cast("int").alias("tenure"),
        F.col("installment_num").try_cast("int").alias("installment_num"),
        *[F.col(c).try_cast("float").alias(c) for c in schemas.LOAN_AMOUNTS],
        F.col("snapshot_date").try_cast("date").alias("snapshot_date"),
        (F.col("loaded_at") if "loaded_at" in bronze.columns else F.lit(None))
        .cast("timestamp").alias("loaded_at"),
    )
    derived = typed.withColumns(
        {
            "mob": F.col("installment_num"),
            "installments_missed": dq.installments_missed(F.col("overdue_amt"), F.col("due_amt")),
        }
    )
    filled = derived.withColumns(
        {
            "tenure": F.coalesce("tenure", F.lit(0)),
            "installment_num": F.coalesce("installment_num", F.lit(0)),
            "mob": F.coalesce("mob", F.lit(0)),
            "installments_missed": F.coalesce("installments_missed", F.lit(0)),
            **{c: _zero_if_missing(c).cast("float") for c in schemas.LOAN_AMOUNTS},
        }
    )
    first = dq.first_missed_date(F.col("snapshot_date"), F.col("installments_missed"))
    out = filled.withColumn("first_missed_date", first).withColumn(
        "dpd", dq.days_past_due(F.col("overdue_amt"), F.col("snapshot_date"), F.col("first_missed_date"))
    )
    return out.select(*schemas.SILVER_LOANS.fieldNames())


def gold_labels(silver: DataFrame, dpd: int = DEFAULT_DPD, mob: int = DEFAULT_MOB,
                normalize_keys: bool = False) -> DataFrame:
    """One label row per silver row at month on book ``mob``: 1 when dpd >= ``dpd``.

    Customer_ID is kept exactly as the source writes it unless
    ``normalize_keys`` asks for the feature store's trimmed lower-case form.
    """
    from creditmart.functions.cleaning import normalize_key

    key = normalize_key("Customer_ID") if normalize_keys else F.col("Customer_ID")
    return silver.where(F.col("mob") == mob).select(
        "loan_id",
        key.alias("Customer_ID"),
        dq.default_label(F.col("dpd"), dpd).alias("label"),
        dq.label_definition(dpd, mob).alias("label_def"),
        "snapshot_date",
    )


def bad_rate_curve(silver: DataFrame, booked_before: str = "2024-01-01", dpd: int = DEFAULT_DPD) -> DataFrame:
    """Point-in-time share of rows dpd >= ``dpd`` per month on book, loans booked before a date."""
    flag = dq.default_label(F.col("dpd"), dpd)
    return (
        silver.where(F.col("loan_start_date") < F.lit(dt.date.fromisoformat(booked_before)))
        .groupBy("mob")
        .agg(F.avg(flag).alias("bad_rate"), F.count(F.lit(1)).alias("n_rows"))
        .orderBy("mob")
    )


def vintage_bad_rate(silver: DataFrame, dpd: int = DEFAULT_DPD) -> DataFrame:
    """Share of rows dpd >= ``dpd`` per booking-month cohort and month on book."""
    bad = F.col("dpd") >= dpd
    return (
        silver.groupBy("loan_start_date", "mob")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(bad).alias("n_bad"))
        .withColumn("bad_rate", F.col("n_bad") / F.col("n_rows"))
        .select("loan_start_date", "mob", "n_rows", "n_bad", "bad_rate")
    )


def labels_by_definition(silver: DataFrame, definitions: list[tuple[int, int]]) -> DataFrame:
    """Label rows under several (days past due, month on book) definitions, from one pass over the loans."""
    each = F.array(*[F.struct(F.lit(dpd).alias("limit"), F.lit(mob).alias("at"), dq.label_definition(dpd, mob).alias("name"))
                     for dpd, mob in definitions])
    rows = silver.where(F.col("mob").isin(sorted({mob for _, mob in definitions})))
    rows = rows.withColumn("_d", F.explode(F.filter(each, lambda d: d["at"] == F.col("mob"))))
    return rows.select("loan_id", "Customer_ID", dq.default_label(F.col("dpd"), F.col("_d.limit")).alias("label"),
                       F.col("_d.name").alias("label_def"), "snapshot_date")


def seen_at_installment(silver: DataFrame, installment: int = 10, booked_before: str = "2024-01-01") -> DataFrame:
    """All rows of the loans booked before a date that have a row at the installment."""
    booked = silver.where(F.col("loan_start_date") < F.lit(dt.date.fromisoformat(booked_before)))
    seen = booked.where(F.col("installment_num") == installment).select("loan_id")
    return booked.join(seen, "loan_id", "left_semi")


def early_default_signal(silver: DataFrame, final_mob: int = 10, booked_before: str = "2024-01-01",
                         dpd: int = DEFAULT_DPD) -> DataFrame:
    """How well being ``dpd`` days past due at each earlier month on book foretells being so at ``final_mob``.

    The row loaded last counts for a loan and month on book. caught is the share of the final defaults that
    were bad early, confirmed the share of the early ones that stay bad; NULL without any.
    """
    booked = silver.where((F.col("loan_start_date") < F.lit(dt.date.fromisoformat(booked_before)))
                          & F.col("mob").between(0, final_mob))
    latest = F.max(F.struct("loaded_at", "snapshot_date", dq.default_label(F.col("dpd"), dpd).alias("bad")))
    at_mob = booked.groupBy("loan_id", "mob").agg(latest.alias("_last")).select("loan_id", "mob", "_last.bad")
    # One row per loan, with at most final_mob earlier months in its list.
    loans = at_mob.groupBy("loan_id").agg(
        F.max(F.when(F.col("mob") == final_mob, F.col("bad"))).alias("final"),
        F.collect_list(F.when(F.col("mob") < final_mob, F.struct("mob", "bad"))).alias("early"),
    )
    pairs = loans.where(F.col("final").isNotNull()).select("final", F.inline("early"))
    sums = pairs.groupBy("mob").agg(
        F.count(F.lit(1)).alias("n_loans"), F.count_if(F.col("bad") == 1).alias("n_early"),
        F.count_if(F.col("final") == 1).alias("n_final"),
        F.count_if((F.col("bad") == 1) & (F.col("final") == 1)).alias("n_both"),
    )
    return sums.withColumns({"caught": F.try_divide("n_both", "n_final"), "confirmed": F.try_divide("n_both", "n_early")})


def arrears_roll_rates(silver: DataFrame) -> DataFrame:
    """Moves of loans between numbers of missed installments from one calendar month to the next.

    The row loaded last counts for a loan and month. roll_rate is a move's share of all moves from the same number.
    """
    latest = F.max(F.struct("loaded_at", "installments_missed")).alias("_last")
    months = silver.groupBy("loan_id", "snapshot_date").agg(latest).select(
        "loan_id", "snapshot_date", F.col("_last.installments_missed").alias("from_missed"))
    loan = Window.partitionBy("loan_id").orderBy("snapshot_date")
    moves = months.withColumns({"to_missed": F.lead("from_missed").over(loan), "_next": F.lead("snapshot_date").over(loan)})
    moves = moves.where(F.col("_next") == F.add_months("snapshot_date", 1))
    counts = moves.groupBy("from_missed", "to_missed").agg(F.count(F.lit(1)).alias("n_moves"))
    return counts.withColumn("roll_rate", F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy("from_missed")))


def default_rate_by_category(labels: DataFrame, features: DataFrame, columns: list[str]) -> DataFrame:
    """Share of defaults per category of the labelled customers.

    A label takes the categories of its customer's latest feature month up to its own; it counts once under each
    distinct value there, and under NULL without such a month. Both sides are first reduced to one row per
    customer and month, so a key with very many labels or feature rows stays small.
    """
    from creditmart.functions.cleaning import normalize_key

    known = features.groupBy("Customer_ID", "snapshot_date").agg(F.struct(*[F.collect_set(c).alias(c) for c in columns]).alias("known"))
    counts = labels.groupBy(normalize_key("Customer_ID").alias("Customer_ID"), "snapshot_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("bad"))
    # Within a customer, months are ordered and equal dates share a frame: the last known categories reach each label.
    so_far = Window.partitionBy("Customer_ID").orderBy("snapshot_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    dated = known.unionByName(counts, allowMissingColumns=True).withColumn("known", F.last("known", ignorenulls=True).over(so_far))
    each = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"known.{c}").alias("values")) for c in columns])
    long = dated.where(F.col("n").isNotNull()).select("n", "bad", F.inline(each))
    long = long.select("feature", F.explode_outer("values").alias("value"), "n", "bad")
    sums = long.groupBy("feature", "value").agg(F.sum("n").alias("n_labels"), F.sum("bad").alias("n_defaults"))
    return sums.withColumn("default_rate", F.col("n_defaults") / F.col("n_labels"))


def label_rate_by_month(labels: DataFrame) -> DataFrame:
    """Labelled loans and default share per snapshot month."""
    return (
        labels.groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("n_labels"), F.count_if(F.col("label") == 1).alias("n_positive"))
        .withColumn("positive_rate", F.col("n_positive") / F.col("n_labels"))
    )


def months_to_refresh(loans: DataFrame, cutoff: dt.datetime | str, months: list[dt.date]) -> DataFrame:
    """Months with loan rows loaded at or after ``cutoff`` (the last full backfill)."""
    if isinstance(cutoff, str):
        cutoff = dt.datetime.fromisoformat(cutoff)
    if cutoff.tzinfo is None:
        # Load times are UTC; a naive cutoff is read as UTC, not the session zone.
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    late = loans.where((F.col("loaded_at") >= F.lit(cutoff)) & F.col("snapshot_date").isin(months))
    return late.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n_late_rows"), F.max("loaded_at").alias("last_loaded_at")
    )
