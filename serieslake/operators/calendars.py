"""Align series to regular calendars and detect gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.dates import is_weekday, month_start, weekdays_between
from serieslake.operators.conform import series_window
from serieslake.operators.frames import repartition_by_keys
from serieslake.operators.periods import count_and_mean, group_by_series_and_year
from serieslake.operators.skew import lookup_join


def _with_days_to_next(observations: DataFrame) -> DataFrame:
    """Add ``days_to_next``, which is 1 for the last observation of a series."""
    days = F.datediff(F.lead("obs_date").over(series_window()), "obs_date")
    return observations.withColumn("days_to_next", F.coalesce(days, F.lit(1)))


def _explode_business_days(
    spans: DataFrame, start_offset: int, holidays: DataFrame
) -> DataFrame:
    """Emit a row per business day from ``obs_date + start_offset`` until the next observation."""
    offsets = F.sequence(F.lit(start_offset), F.col("days_to_next") - 1)
    weekdays = (
        spans.filter(F.col("days_to_next") > start_offset)
        .withColumn("offset", F.explode(offsets))
        .withColumn("business_day", F.date_add("obs_date", "offset"))
        .filter(is_weekday("business_day"))
    )
    holiday_dates = holidays.select(F.col("holiday_date").alias("business_day"))
    return lookup_join(weekdays, holiday_dates, ["business_day"], "left_anti")


def find_missing_business_days(
    observations: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return the ranges of business days missing between consecutive observations of a series."""
    return (
        _explode_business_days(_with_days_to_next(observations), 1, holidays)
        .groupBy("series_id", "obs_date")
        .agg(
            F.min("business_day").alias("gap_start"),
            F.max("business_day").alias("gap_end"),
            F.count("*").alias("n_missing"),
        )
        .drop("obs_date")
    )


def fill_business_days(observations: DataFrame, holidays: DataFrame) -> DataFrame:
    """Forward-fill each series to every business day in its date range."""
    return _explode_business_days(_with_days_to_next(observations), 0, holidays).select(
        "series_id",
        "business_day",
        "value",
        F.col("obs_date").alias("source_date"),
        (F.col("offset") > 0).alias("is_filled"),
    )


def _with_is_business_day(df: DataFrame, holidays: DataFrame) -> DataFrame:
    holiday_flags = holidays.selectExpr(
        "holiday_date AS obs_date", "false AS is_business_day"
    ).distinct()
    is_business_day = F.coalesce("is_business_day", is_weekday("obs_date"))
    return lookup_join(df, holiday_flags, ["obs_date"]).withColumn(
        "is_business_day", is_business_day
    )


def build_calendar(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build a daily calendar spanning the dates in ``df``, numbering business days per month."""
    first_day, last_day = df.agg(
        *(F.unix_date(agg_func("obs_date")) for agg_func in (F.min, F.max))
    ).first()
    # Days before first_day are needed only to number the business days of the first month.
    epoch_days = df.sparkSession.range(
        *((0, 0) if first_day is None else (first_day - 30, last_day + 1))
    )
    days = epoch_days.selectExpr("id", "date_from_unix_date(int(id)) AS obs_date")
    month_window = Window.partitionBy(F.trunc("obs_date", "month")).orderBy("obs_date")
    business_day_no = F.count_if("is_business_day").over(month_window).cast("int")
    calendar = _with_is_business_day(days, holidays).withColumn(
        "business_day_no", business_day_no
    )
    return calendar.filter(F.col("id") >= first_day).drop("id")


def compute_year_coverage(
    observations: DataFrame, catalog: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compute the mean and the fraction of expected periods observed, per series and year.

    Periods are business days, weeks, months, quarters or years. The expected week count (52 or 53)
    is the number of times the weekday of the series' first observation of the year occurs in it.
    """
    holiday_counts = (
        holidays.filter(is_weekday("holiday_date"))
        .groupBy(F.year("holiday_date").alias("obs_year"))
        .agg(F.count_distinct("holiday_date").alias("n_closed"))
    )
    dates = F.col("dates")
    first_date = F.array_min("dates")
    year_start, next_year_start = (
        month_start((F.col("obs_year") + offset) * 12) for offset in (0, 1)
    )
    expected_business_days = weekdays_between(year_start, next_year_start) - F.coalesce(
        "n_closed", F.lit(0)
    )
    weeks_before = F.floor(F.datediff(first_date, year_start) / 7)
    weeks_remaining = F.ceil(F.datediff(next_year_start, first_date) / 7)
    weeks = F.transform(
        dates,
        lambda day: F.floor((F.datediff(day, first_date) + F.weekday(first_date)) / 7),
    )

    def count_distinct_elements(values: Column) -> Column:
        return F.size(F.array_distinct(values))

    counts_by_periodicity = {
        "D": (F.col("n_business_days"), expected_business_days),
        "W": (
            count_distinct_elements(
                F.filter(weeks, lambda week: week < weeks_remaining)
            ),
            weeks_before + weeks_remaining,
        ),
        "M": (count_distinct_elements(F.transform(dates, F.month)), F.lit(12)),
        "Q": (count_distinct_elements(F.transform(dates, F.quarter)), F.lit(4)),
        "A": (F.lit(1), F.lit(1)),
    }
    n_covered, n_expected = (
        F.coalesce(
            *(
                F.when(F.col("periodicity") == periodicity, count)
                for periodicity, count in zip(counts_by_periodicity, counts)
            )
        )
        for counts in zip(*counts_by_periodicity.values())
    )
    flagged_obs = _with_is_business_day(
        repartition_by_keys(observations, "series_id"), holidays
    )
    annual_stats = group_by_series_and_year(flagged_obs).agg(
        *count_and_mean(),
        F.count_if("is_business_day").alias("n_business_days"),
        F.collect_list("obs_date").alias("dates"),
    )
    with_periodicity = annual_stats.join(
        catalog.select("series_id", "periodicity"), "series_id", "left"
    )
    return lookup_join(with_periodicity, holiday_counts, ["obs_year"]).select(
        *annual_stats.drop("n_business_days", "dates").columns,
        n_expected.alias("n_expected"),
        F.try_divide(n_covered, n_expected).alias("coverage"),
    )


def interpolate_months(monthly_values: DataFrame) -> DataFrame:
    """Fill missing months within each series by linear interpolation."""

    def diff_to_next(col_name: str) -> Column:
        return F.lead(col_name).over(series_window("month_no")) - F.col(col_name)

    offset, value = F.col("offset"), F.col("value")
    interpolated = value + F.col("rise") * offset / F.col("run")
    return (
        monthly_values.withColumns(
            {"rise": diff_to_next("value"), "run": diff_to_next("month_no")}
        )
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.coalesce("run", F.lit(1)) - 1))
        )
        .select(
            "series_id",
            month_start(F.col("month_no") + offset).alias("month_start"),
            F.when(offset > 0, interpolated).otherwise(value).alias("value"),
            (offset > 0).alias("is_interpolated"),
        )
    )
