"""Service health metrics from the API call log. Input calls must be deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.operators.conform import series_window
from serieslake.operators.responses import FIRST_ERROR_STATUS

EPISODE_GAP_MINUTES = 30


def aggregate_health_windows(
    calls: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Aggregate call counts, failures and latency per sliding window, in batch or streaming."""
    return (
        calls.groupBy(F.window("requested_at", window_duration, slide_duration))
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if(F.col("status").isNull()).alias("n_no_answer"),
            F.count_if(F.col("status") >= FIRST_ERROR_STATUS).alias("n_http_errors"),
            F.avg("elapsed_ms").alias("mean_elapsed_ms"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
        .select(F.col("window.start").alias("window_start"), "*")
        .drop("window")
    )


def filter_failed_calls(calls: DataFrame) -> DataFrame:
    """Return calls with no response or an HTTP error status."""
    return calls.filter(
        F.col("status").isNull() | (F.col("status") >= FIRST_ERROR_STATUS)
    )


def episode_gap() -> Column:
    """Return the maximum interval between consecutive failures in the same episode."""
    return F.make_dt_interval(mins=F.lit(EPISODE_GAP_MINUTES))


def aggregate_failure_bursts(failures: DataFrame) -> DataFrame:
    """Aggregate failed calls per series into tumbling windows of ``EPISODE_GAP_MINUTES``.

    Calls in the same window always belong to one episode, and the number of windows per series is
    bounded by the time range, regardless of how many calls failed.
    """
    window = F.window("requested_at", f"{EPISODE_GAP_MINUTES} minutes")
    return (
        failures.groupBy("series_id", window)
        .agg(
            F.min("requested_at").alias("started_at"),
            F.max("requested_at").alias("ended_at"),
            F.count("*").alias("n_failures"),
            F.count_if(F.col("status").isNull()).alias("n_no_answer"),
        )
        .drop("window")
    )


def merge_episodes(intervals: DataFrame) -> DataFrame:
    """Merge a series' bursts or episodes that overlap or are at most ``episode_gap()`` apart."""
    window = series_window("started_at")
    max_prior_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "is_new", F.col("started_at") > max_prior_end + episode_gap()
        )
        .withColumn("episode_no", F.count_if("is_new").over(window))
        .groupBy("series_id", "episode_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_failures").alias("n_failures"),
            F.sum("n_no_answer").alias("n_no_answer"),
        )
        .drop("episode_no")
    )
