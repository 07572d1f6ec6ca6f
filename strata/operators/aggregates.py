"""Sales aggregates: daily figures, totals, calendars, rollups, cubes, pivots.

Every aggregate here is a hash aggregate with a partial (map-side) phase, so
the shuffle carries one row per group and input partition, never raw sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AMOUNT = "montant_total"
SALE_TIME = "date_vente"

DAILY_COLUMNS = ["date", "nb_ventes", "ca_total", "panier_moyen"]


def daily_figures(sales: DataFrame, time_col: str = SALE_TIME,
                  amount_col: str = AMOUNT) -> DataFrame:
    """Per calendar day of ``time_col``: sales, revenue, mean basket, amounts.

    ``nb_ventes`` counts every sale, including those without amount;
    ``ca_total`` sums the non-NULL amounts (DECIMAL(28,2)) and
    ``panier_moyen`` averages them (DECIMAL(22,6), rounded half-up).  Sales
    without a time form one more group with a NULL date.  ``nb_montants``,
    the number of non-NULL amounts, is kept for weighted means.
    """
    amount = F.col(amount_col)
    return (sales.groupBy(F.to_date(time_col).alias("date"))
                 .agg(F.count(F.lit(1)).alias("nb_ventes"),
                      F.sum(amount).alias("ca_total"),
                      F.avg(amount).alias("panier_moyen"),
                      F.count(amount).alias("nb_montants")))


def side_by_side(*one_row_frames: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row aggregates.

    The rows are stacked (each with the others' columns NULL) and folded by
    one more aggregate, so no join of the frames is needed.
    """
    stacked = one_row_frames[0]
    for frame in one_row_frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def mean_from_sum(total, count):
    """Mean basket from an amount sum (DECIMAL(28,2)) and a count of amounts.

    The same decimal division, and the same rounding to DECIMAL(22,6), as
    ``avg`` over DECIMAL(18,2) amounts; NULL when there is no amount.
    """
    exact = total.cast("decimal(28,2)") / count.cast("decimal(20,0)")
    return F.when(count > 0, exact).cast("decimal(22,6)")


def gold_daily(sales: DataFrame, time_col: str = SALE_TIME,
               amount_col: str = AMOUNT) -> DataFrame:
    """The Gold daily table: one row per day that has sales, by date."""
    return daily_figures(sales, time_col, amount_col).select(*DAILY_COLUMNS)


def daily_with_exact_mean(sales: DataFrame, time_col: str = SALE_TIME,
                          amount_col: str = AMOUNT) -> DataFrame:
    """Daily figures with the mean basket as a DOUBLE from the exact quotient."""
    figures = daily_figures(sales, time_col, amount_col)
    mean = (F.col("ca_total") / F.col("nb_montants").cast("decimal(18,0)")).cast("double")
    return figures.select("date", "nb_ventes", "ca_total", mean.alias("panier_moyen"))


def totals(figures: DataFrame, extra: list | None = None) -> DataFrame:
    """Overall totals over daily figures (one row, NULLs when there are none).

    ``panier_moyen_global`` is the unweighted mean of the daily means;
    ``panier_moyen_pondere`` is revenue over the number of sales with an
    amount.  Both are exact decimals here; callers round or cast.
    """
    counted = F.sum("nb_montants")
    revenue = F.sum("ca_total")
    weighted = F.when(counted > 0, revenue.cast("decimal(28,2)")
                      / counted.cast("decimal(18,0)"))
    return figures.agg(F.sum("nb_ventes").alias("total_ventes"),
                       revenue.cast("decimal(38,2)").alias("ca_global"),
                       F.avg("panier_moyen").alias("panier_moyen_global"),
                       weighted.alias("panier_moyen_pondere"), *(extra or []))


def top_days(daily: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` days with the highest revenue, best first, earlier date on ties.

    A bounded top-k: each partition keeps its best ``k`` rows before they
    are merged, so no shuffle of the whole table happens.
    """
    ranked_order = [F.col("ca_total").desc(), F.col("date").asc()]
    best = (daily.where(F.col("date").isNotNull() & F.col("ca_total").isNotNull())
                 .orderBy(*ranked_order).limit(k))
    return best.withColumn("rang", F.row_number().over(Window.orderBy(*ranked_order))
                           .cast("int"))


def fill_calendar(daily: DataFrame, value_columns: dict[str, str]) -> DataFrame:
    """Every calendar day from the first to the last dated row, gaps as zero.

    ``value_columns`` maps each column to its SQL type; missing days and NULL
    values become 0.  The calendar is generated from the date range, so its
    size is the number of days in the period, not the number of sales.
    """
    dated = daily.where(F.col("date").isNotNull())
    span = dated.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    filled = days.join(dated, "date", "left")
    return filled.select(
        "date",
        *[F.coalesce(F.col(c), F.lit(0).cast(t)).cast(t).alias(c)
          for c, t in value_columns.items()])


def trailing_sums(daily: DataFrame, days: int,
                  columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Sums over each date and the ``days - 1`` calendar days before it.

    Each daily row is sent to the ``days`` dates whose windows contain it and
    summed there: a grouped aggregate instead of an ordered window, so the
    work spreads over the cluster.  Only dates of the input are returned.
    ``columns`` maps each input column to its output name and SQL type.
    """
    fanned = daily.select(
        F.explode(F.sequence(F.col("date"), F.date_add("date", days - 1))).alias("target"),
        *columns.keys())
    sums = fanned.groupBy(F.col("target").alias("date")).agg(
        *[F.sum(c).cast(t).alias(out) for c, (out, t) in columns.items()])
    return daily.select("date").join(sums, "date", "inner")


def trailing_distinct(rows: DataFrame, key: str, time_col: str, days: int, name: str) -> DataFrame:
    """Per calendar day, how many keys have a row on it or on the ``days - 1`` days before (exact).

    A key counts from one of its days until ``days`` later, and longer if it comes back by then.  Only the
    days on which a key starts or stops counting are summed, so no row is copied into the windows that hold
    it, and a key with very many rows is reduced to its days before the shuffle.  Rows without a key count
    for nobody but extend the calendar; rows without a time are left out.
    """
    visits = rows.where(F.col(time_col).isNotNull()).select(key, F.to_date(time_col).alias("date")).distinct()
    by_key = Window.partitionBy(key).orderBy("date")
    before, after = F.lag("date").over(by_key), F.lead("date").over(by_key)
    known, ends = F.col(key).isNotNull(), F.date_add("date", days)
    starts = known & (before.isNull() | (F.date_add(before, days) < F.col("date")))
    stops = known & (after.isNull() | (after > ends))
    changes = visits.select("date", ends.alias("ends"), starts.cast("int").alias("starts"),
                            stops.cast("int").alias("stops")).select(F.inline(F.array(
        F.struct(F.col("date"), F.col("starts").alias("change"), F.lit(1).alias("visits")),
        F.struct(F.col("ends").alias("date"), (-F.col("stops")).alias("change"), F.lit(0).alias("visits")))))
    daily = changes.groupBy("date").agg(F.sum("change").alias("change"), F.sum("visits").alias("visits"))
    # One row per calendar day from here on.
    in_order = Window.orderBy("date")
    counted = fill_calendar(daily, {"change": "bigint", "visits": "bigint"}).select(
        "date", F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(name),
        F.sum("visits").over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("__left"))
    return counted.where(F.col("__left") > 0).drop("__left")
