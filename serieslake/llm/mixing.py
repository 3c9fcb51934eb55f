"""Mix sources to target weights, capping each source at a maximum number of epochs.

Only DataFrame operations are used, and the documents are never shuffled. Each source is assigned a
number of full epochs and a cutoff, and a document is sampled one extra time if its seeded hash
(``draw``) is at or below that cutoff.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.llm.numbering import with_exclusive_prefix_sum
from serieslake.llm.storage import stored
from serieslake.operators.skew import fits_broadcast, lookup_join
from serieslake.session import materialize

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

# The cutoff search resolves 12 bits per pass, then scans the few hashes sharing its 24-bit prefix.
_BIT_SHIFTS = (63, 51, 39, 0)


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""
    weight = F.lit(float(default_weight))
    for source, value in weights.items():
        weight = F.when(
            F.col("source").eqNullSafe(F.lit(source)), float(value)
        ).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def cycled_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        indexed = with_exclusive_prefix_sum(
            sources, "place", F.lit(1), [F.asc_nulls_last("source")]
        )
        weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
        return indexed.withColumn(
            "weight", weight_array[F.col("place") % len(weights)]
        ).drop("place")

    return assign_weights


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` size, computed from its ``source_size`` and ``weight``.

    The budget, ``share`` times the total size, is allocated by weight. Sources that would exceed
    ``max_epochs`` times their size are clamped, and the remainder is redistributed among the others
    until none exceeds its cap. If all are clamped, the remaining budget is left unallocated. A
    weight that is not a positive, finite number is treated as 0.
    """
    size = F.col("source_size")
    is_valid_weight = (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    weight = F.when(is_valid_weight, F.col("weight")).otherwise(0.0)
    cap = size * float(max_epochs)
    size_per_weight, n_clamped = 0.0, -1
    while True:
        exceeds_cap = weight * size_per_weight > cap
        totals = sources.agg(
            F.count_if(exceeds_cap).alias("n_clamped"),
            (
                share * F.sum(size) - max_epochs * F.sum(size * exceeds_cap.cast("int"))
            ).alias("left"),
            F.sum(F.when(~exceeds_cap, weight)).alias("open_weight"),
        ).first()
        if totals.n_clamped <= n_clamped or not totals.open_weight:
            return sources.withColumn("target", F.least(weight * size_per_weight, cap))
        size_per_weight = totals.left / totals.open_weight
        n_clamped = totals.n_clamped


class Mixture:
    """A sampling plan that sets each document's repeat count to approximate its source's target.

    Each source is repeated for as many full epochs as fit in its target. The remainder is filled
    with its documents in a seeded random order, stopping as close to the target as possible. A
    target is therefore missed by at most half a document, and results are deterministic regardless
    of partitioning.

    ``size`` measures a document and defaults to its word count; null is treated as 0. A null source
    forms its own group, and a source of size 0 is not sampled. Rows with the same id and text,
    including nulls, share a hash and count as one larger document when filling the remainder. Other
    columns are ignored. Empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight_fn: WeightFunction,
        share: float = 1.0,
        max_epochs: float = 4.0,
        seed: int = 0,
        size: Column | None = None,
    ):
        if share < 0 or max_epochs < 0:
            raise ValueError("share and max_epochs must not be negative")
        self._docs = docs
        # Join keys must be non-null: a null source maps to "", and the prefix prevents collisions.
        join_key = F.coalesce(
            F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
        )
        sample_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
        self._key_and_draw = join_key.alias("key"), sample_hash.alias("draw")
        size = F.greatest(
            (word_count() if size is None else size).cast("bigint"), F.lit(0)
        )
        self._sizes = stored(
            docs.select("doc_id", "source", size.alias("size"), *self._key_and_draw)
        )

        source_sizes = self._sizes.groupBy("key", "source").agg(
            F.sum("size").alias("source_size")
        )
        targets = water_fill(materialize(weight_fn(source_sizes)), share, max_epochs)
        self._few_sources = fits_broadcast(targets)
        self._plan = materialize(self._with_cutoffs(targets))

    def sources(self) -> DataFrame:
        """Return ``source, source_size, weight, target`` for each source."""
        return self._plan.select("source", "source_size", "weight", "target")

    def counts(self) -> DataFrame:
        """Return each row's size, source size and target, ``repeats`` and sampled size ``taken``."""
        sampled_size = (F.col("repeats") * F.col("size")).alias("taken")
        return self._with_repeats(self._sizes).select(
            "doc_id", "size", "source_size", "target", sampled_size, "repeats", "source"
        )

    def rows(self) -> DataFrame:
        """Return the mixed corpus with all input columns, repeating each row as planned."""
        with_repeats = self._with_repeats(
            self._docs.select(F.struct("*").alias("row"), *self._key_and_draw)
        )
        copies = F.explode(F.array_repeat(F.lit(True), F.col("repeats").cast("int")))
        return with_repeats.select("row", copies).select("row.*")

    def _with_repeats(self, df: DataFrame) -> DataFrame:
        with_plan = lookup_join(
            df, self._plan.drop("source"), ["key"], "inner", self._few_sources
        )
        extra_repeat = F.when(F.col("draw") <= F.col("cutoff"), 1).otherwise(0)
        return with_plan.withColumn("repeats", F.col("whole") + extra_repeat)

    def _with_cutoffs(self, targets: DataFrame) -> DataFrame:
        """Add each source's full epoch count ``whole`` and its partial epoch's ``cutoff``, if any.

        Each pass sums sizes map-side by the next bits of the hash, then narrows the search to the
        bucket where the running total exceeds the remaining size. This avoids a window over all of
        a source's documents.
        """
        target_size = F.round("target").cast("bigint")
        full_epochs = F.coalesce(
            F.floor(F.try_divide(target_size, F.col("source_size"))), F.lit(0)
        )
        remainder = target_size - full_epochs * F.col("source_size")
        search_state = targets.filter(remainder > 0).select(
            "key", F.lit(0).cast("bigint").alias("prefix"), remainder.alias("missing")
        )
        preceding_size = F.sum("filled").over(
            Window.partitionBy("key").orderBy("prefix")
        ) - F.col("filled")
        for shift, next_shift in pairwise(_BIT_SHIFTS):
            hashes = self._sizes.select(
                "key", "size", "draw", F.shiftright("draw", shift).alias("prefix")
            )
            search_state = materialize(
                lookup_join(
                    hashes, search_state, ["key", "prefix"], "inner", self._few_sources
                )
                .groupBy(
                    "key", "missing", F.shiftright("draw", next_shift).alias("prefix")
                )
                .agg(F.sum("size").alias("filled"))
                .withColumn("missing", F.col("missing") - preceding_size)
                .filter("missing >= 0 AND missing < filled")
            )
        overshoots = (2 * F.col("missing") < F.col("filled")).cast("int")
        cutoffs = search_state.select(
            "key", (F.col("prefix") - overshoots).alias("cutoff")
        )
        return targets.withColumn("whole", full_epochs).join(cutoffs, "key", "left")
