"""Estimate the probability that a newly ingested observation will be revised.

The model multiplies a base rate by a series factor. The base rate depends on features known at
ingestion: the series' periodicity, the age of the observation, and whether its value is within
bounds. The series factor is the ratio of observed revisions to those expected from the base rates.
Estimates with little data are shrunk towards the parent group (series to release to lake), so new
series and those missing from the catalog also get a reasonable score.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from serieslake.functions.dates import timestamp_ntz_literal
from serieslake.functions.values import varies
from serieslake.operators.conform import filter_valid_rows
from serieslake.operators.revisions import OBSERVATION_KEY, first_value
from serieslake.operators.skew import lookup_join, salted_join
from serieslake.session import materialize
from serieslake.sources.lake import Lake
from serieslake.sources.tables import Table

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ["periodicity", "age_class", "is_implausible"]

# Strength of the parent group's prior, as a pseudo-count of revisions.
_PRIOR_REVISIONS = 1.0
_BUCKETS_PER_OCTAVE = 1024


@dataclass(frozen=True)
class RiskModel:
    """The tables that store a trained revision risk model."""

    base_rates: Table
    series_factors: Table

    @classmethod
    def of(cls, lake: Lake) -> "RiskModel":
        """Return the lake's model, whether or not it has been trained."""
        return cls(
            lake.table("revision_base_rates"), lake.table("revision_series_factors")
        )


def build_labeled_examples(
    bronze: DataFrame, catalog: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build each observation's features at ingestion and labels: revised ever and by ``cutoff``."""
    value = F.col("value")
    initial_value = F.col("first_value")
    min_initial_value = F.min(F.struct("ingested_at", "value"))["value"]
    value_before_cutoff = F.when(
        F.col("ingested_at") < timestamp_ntz_literal(cutoff), value
    )
    observations = (
        filter_valid_rows(bronze)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.min("ingested_at").alias("first_seen"),
            first_value().alias("first_value"),
            (min_initial_value < first_value()).alias("is_disputed"),
            varies(value).alias("revised"),
            varies(value_before_cutoff).alias("revised_by_cut"),
        )
    )
    age_days = F.greatest(F.datediff(F.to_date("first_seen"), "obs_date"), F.lit(1))
    is_implausible = (initial_value < F.col("lower_bound")) | (
        initial_value > F.col("upper_bound")
    )
    return observations.join(catalog, "series_id", "left").select(
        *observations.drop("first_value").columns,
        F.coalesce("periodicity", F.lit("")).alias("periodicity"),
        F.ceil(F.log2(age_days)).alias("age_class"),
        F.coalesce(is_implausible, F.lit(False)).alias("is_implausible"),
    )


def _smoothed_revision_ratio(prior: Column) -> Column:
    """Return the ratio of observed to expected revisions, shrunk towards ``prior``."""
    return (F.col("observed") + _PRIOR_REVISIONS) / (
        F.col("expected") + _PRIOR_REVISIONS / prior
    )


def train(examples: DataFrame, catalog: DataFrame, model: RiskModel) -> None:
    """Fit the model to the ``revised_by_cut`` labels of ``examples`` and save it."""
    counts = materialize(
        examples.filter("NOT is_disputed")
        .groupBy("series_id", *FEATURE_COLUMNS)
        .agg(
            F.count("*").alias("n_cases"),
            F.count_if("revised_by_cut").alias("observed"),
        )
    )
    n_revised, n_examples = counts.agg(F.sum("observed"), F.sum("n_cases")).first()
    overall_rate = ((n_revised or 0) + 1) / ((n_examples or 0) + 2)

    observed = F.sum("observed").alias("observed")
    rates = counts.groupBy(*FEATURE_COLUMNS).agg(
        observed, F.sum("n_cases").alias("expected")
    )
    rates = rates.select(
        *FEATURE_COLUMNS,
        _smoothed_revision_ratio(F.lit(overall_rate)).alias("base_rate"),
    )
    model.base_rates.replace(rates, {"overall_rate": overall_rate})

    per_series = materialize(
        lookup_join(counts, model.base_rates.read(), FEATURE_COLUMNS)
        .groupBy("series_id")
        .agg(observed, F.sum(F.col("n_cases") * F.col("base_rate")).alias("expected"))
        .join(catalog.select("series_id", "release_id"), "series_id", "full")
        .fillna(0, ["observed", "expected"])
        # Give each series without a release a surrogate key so that it forms its own group.
        .withColumn("release_id", F.coalesce("release_id", F.xxhash64("series_id")))
    )
    releases = per_series.groupBy("release_id").agg(
        observed, F.sum("expected").alias("expected")
    )
    releases = releases.select(
        "release_id", _smoothed_revision_ratio(F.lit(1.0)).alias("release_factor")
    )
    factors = salted_join(per_series, releases, ["release_id"], ["series_id"]).select(
        "series_id", _smoothed_revision_ratio(F.col("release_factor")).alias("factor")
    )
    model.series_factors.replace(factors)


def score(examples: DataFrame, model: RiskModel) -> DataFrame:
    """Add ``risk`` from the saved model. Observations with conflicting initial values score 1."""
    base_rate = F.coalesce("base_rate", F.lit(model.base_rates.notes()["overall_rate"]))
    probability = -F.expm1(-base_rate * F.coalesce("factor", F.lit(1.0)))
    risk = F.when(F.col("is_disputed"), 1.0).otherwise(probability)
    return (
        lookup_join(examples, model.base_rates.read(), FEATURE_COLUMNS)
        .join(model.series_factors.read(), "series_id", "left")
        .withColumn("risk", risk)
    )


def compute_auc(scored: DataFrame) -> DataFrame:
    """Return one row with the exact ROC ``auc`` of ``risk`` against the ``revised`` label.

    The result is null if either class is empty. Examples are ranked within narrow risk buckets
    first, so the unpartitioned window only has to rank a bounded number of buckets.
    """
    positives = F.col("hits")
    negatives = F.col("others")
    counts_by_risk = scored.groupBy("risk").agg(
        F.count_if("revised").cast("double").alias("hits"),
        F.count_if(~F.col("revised")).cast("double").alias("others"),
    )

    def count_preceding_negatives(window: WindowSpec) -> Column:
        return F.sum(negatives).over(window) - negatives

    rank_in_bucket = (
        count_preceding_negatives(Window.partitionBy("bucket").orderBy("risk"))
        + negatives / 2
    )
    return (
        counts_by_risk.withColumn(
            "bucket", F.floor(F.log2("risk") * _BUCKETS_PER_OCTAVE)
        )
        .withColumn("wins", positives * rank_in_bucket)
        .groupBy("bucket")
        .agg(*(F.sum(name).alias(name) for name in ("hits", "others", "wins")))
        .withColumn(
            "wins",
            F.col("wins")
            + positives * count_preceding_negatives(Window.orderBy("bucket")),
        )
        .agg(
            F.try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives)).alias(
                "auc"
            )
        )
    )


def backtest(
    lake: Lake, bronze: DataFrame, catalog: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on data ingested before ``cutoff``, then score later examples and report the AUC."""
    examples = materialize(build_labeled_examples(bronze, catalog, cutoff))
    model = RiskModel.of(lake)
    is_training = F.col("first_seen") < timestamp_ntz_literal(cutoff)
    train(examples.filter(is_training), catalog, model)
    scored = score(examples.filter(~is_training), model)
    scored = materialize(
        scored.select(*OBSERVATION_KEY, "first_seen", "revised", "risk")
    )

    report = lake.table("revision_risk_report")
    report.replace(compute_auc(scored))
    log.info(
        "area under the ROC curve from %s on: %s", cutoff, report.read().first()["auc"]
    )
    return scored
