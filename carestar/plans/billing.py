"""How billed amounts change as corrected and late bills land."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from carestar.functions.dates import utc_month, utc_year
from carestar.functions.numbers import MONEY, cents, decimal_numeral
from carestar.plans.silver import typed_encounters, valid_stay


def billing_reconciliation(encounters: DataFrame) -> DataFrame:
    """Six lines that lead from the cost in the encounter fact to the cost billed now.

    The fact counts every kept row. What is billed now is the latest-landed
    row of each encounter, with amounts read even if they carry a currency
    sign or separators. The lines before the last one add up to it:

    reported: cost of all kept rows; repeated_rows: less that of exact copies;
    replaced_bills: less that of kept rows that a later one replaced;
    unread_amounts: amounts that silver cleaning could not read;
    dropped_stays: current bills that silver cleaning dropped; billed: the sum.

    amount is 0 where nothing counts, and row_count tells how many amounts do.
    """
    full_cost = cents(decimal_numeral(F.regexp_replace("total_cost", "[$,]", "")))
    raw = encounters.withColumn("full_cost", full_cost)
    bills = (typed_encounters(raw, "full_cost")
             .groupBy("encounter_id", "received_at")
             .agg(F.count(F.lit(1)).alias("rows"), F.max(F.struct(
                 valid_stay().alias("kept"), cents("total_cost").alias("cost"), "full_cost")).alias("bill"))
             .select("encounter_id", "received_at", "rows", "bill.*")
             .withColumn("kept_cost", F.when(F.col("kept"), F.col("cost"))))
    counted = F.col("kept_cost").isNotNull()
    # Sums over all bills of an encounter, and its current one: no encounter's bills are sorted.
    ids = bills.groupBy("encounter_id").agg(
        F.sum(F.col("kept_cost") * F.col("rows")).alias("reported"), F.sum(F.when(counted, F.col("rows"))).alias("reported_rows"),
        F.sum("kept_cost").alias("once"), F.count("kept_cost").alias("once_rows"),
        F.max(F.struct("received_at", "kept", "kept_cost", "full_cost")).alias("now"))
    current, full = F.col("now.kept_cost"), F.col("now.full_cost")
    unread, dropped = F.col("now.kept") & current.isNull(), ~F.col("now.kept")
    sums = ids.agg(*[F.struct(F.sum(rows).alias("rows"), F.sum(amount).alias("amount")).alias(line) for line, rows, amount in [
        ("reported", F.col("reported_rows"), F.col("reported")),
        ("once", F.col("once_rows"), F.col("once")),
        ("current", current.isNotNull().cast("int"), current),
        ("unread_amounts", (unread & full.isNotNull()).cast("int"), F.when(unread, full)),
        ("dropped_stays", (dropped & full.isNotNull()).cast("int"), F.when(dropped, full)),
        ("billed", full.isNotNull().cast("int"), full)]])

    def line(name: str, more: str, less: str | None = None):
        rows, amount = (F.coalesce(F.col(f"{more}.{part}"), F.lit(0)) for part in ("rows", "amount"))
        if less:
            rows, amount = rows - F.coalesce(F.col(f"{less}.rows"), F.lit(0)), F.coalesce(F.col(f"{less}.amount"), F.lit(0)) - amount
        return F.struct(F.lit(name).alias("line"), rows.cast("long").alias("row_count"), amount.cast(MONEY).alias("amount"))

    return sums.select(F.inline(F.array(
        line("reported", "reported"), line("repeated_rows", "reported", "once"), line("replaced_bills", "once", "current"),
        line("unread_amounts", "unread_amounts"), line("dropped_stays", "dropped_stays"), line("billed", "billed"))))


def _month(year, month):
    return year * 12 + month - 1


def cost_development(encounters: DataFrame) -> DataFrame:
    """Encounters and cost of each admission month as known at the end of that month and of every later one.

    At any time the bill of an encounter is the row that landed last before;
    if silver cleaning drops it, the encounter has none. Months run up to that
    of the last landing. total_cost is NULL while no bill has an amount.

    An encounter changes the sums only when a bill lands or is replaced. These
    changes are summed by month first, so the running totals are taken over
    months and not over bills.
    """
    bills = typed_encounters(encounters).select(
        "encounter_id", "received_at", _month(utc_year("received_at"), utc_month("received_at")).alias("landed"),
        F.when(valid_stay(), _month(F.year("admit_date"), F.month("admit_date"))).alias("admitted"),
        cents("total_cost").alias("cost"))
    last_of_month = (bills.groupBy("encounter_id", "landed")
                     .agg(F.max(F.struct("received_at", "admitted", "cost")).alias("bill")))
    # One row for each month in which an encounter's bill changed, however often it landed.
    until = F.lead("landed").over(Window.partitionBy("encounter_id").orderBy("landed"))
    spans = (last_of_month.select("landed", until.alias("until"), "bill.admitted", "bill.cost")
             .where("admitted IS NOT NULL"))
    changes = (spans.select("admitted", "cost", F.explode(F.array(
        F.struct(F.col("landed").alias("month"), F.lit(1).alias("sign")),
        F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))).alias("change"))
        .where("change.month IS NOT NULL")
        .groupBy("admitted", F.greatest(F.col("change.month") - F.col("admitted"), F.lit(0)).alias("months_later"))
        .agg(F.sum("change.sign").alias("encounters"),
             F.sum(F.col("change.sign") * F.col("cost")).alias("total_cost"),
             F.sum(F.when(F.col("cost").isNotNull(), F.col("change.sign"))).alias("amounts")))
    months = (bills.agg(F.collect_set("admitted").alias("all"), F.max("landed").alias("last"))
              .select(F.explode("all").alias("admitted"), "last")
              .select("admitted", F.explode(F.when(F.col("last") >= F.col("admitted"),
                                                   F.sequence(F.lit(0), F.col("last") - F.col("admitted")))).alias("months_later")))
    so_far = Window.partitionBy("admitted").orderBy("months_later")
    return (months.join(changes, ["admitted", "months_later"], "left")
            .select(F.make_date((F.col("admitted") / 12).cast("int"), F.col("admitted") % 12 + 1, F.lit(1)).alias("admit_month"),
                    "months_later", F.coalesce(F.sum("encounters").over(so_far), F.lit(0)).cast("long").alias("encounters"),
                    F.when(F.sum("amounts").over(so_far) > 0, F.sum("total_cost").over(so_far)).cast(MONEY).alias("total_cost")))
