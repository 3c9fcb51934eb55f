"""Graph operators for transitively related series: recoded ids and weighted composites.

Both traversals shrink path lengths geometrically, and checkpoint after every iteration.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.dates import month_start
from serieslake.functions.parsing import is_finite
from serieslake.operators.conform import series_window
from serieslake.operators.skew import fits_broadcast, lookup_join
from serieslake.session import materialize


def _build_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return the distinct undirected edges between two columns, normalized to ``high > low``."""
    edges = pairs.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    return edges.filter("high != low").distinct()


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node, root`` for each non-root node, where the root is its component's minimum.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), "Connected Components
    in MapReduce and Beyond", until every component is a star around its root.
    """
    edges = materialize(_build_edges(pairs, src_col, dst_col))
    # Neither step adds edges, so one broadcast size check covers every iteration.
    can_broadcast = fits_broadcast(edges)
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges, can_broadcast))
        edges = materialize(_small_star(edges, can_broadcast))
    return edges.selectExpr("high AS node", "low AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"], "left", can_broadcast)
    return _build_edges(
        joined.withColumn("low", F.coalesce("smallest", "low")), "high", "low"
    )


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges, _min_neighbours(edges), ["high"], "inner", can_broadcast
    )
    return _build_edges(
        joined.withColumn("node", F.explode(F.array("high", "low"))), "node", "smallest"
    )


def _compute_window_digests(
    observations: DataFrame, window_size: int, min_distinct: int
) -> DataFrame:
    """Compute a 128-bit ``digest`` of each full trailing window with enough distinct values.

    The other rows are dropped, except for the first of each series, whose digest is null.
    """
    window = series_window().rowsBetween(1 - window_size, 0)
    windowed = observations.select(
        "series_id",
        F.collect_list("obs_date").over(window).alias("dates"),
        F.collect_list(F.col("value") + 0.0).over(window).alias("values"),
    )
    is_eligible = (F.size("dates") == window_size) & (
        F.size(F.array_distinct("values")) >= min_distinct
    )
    digest = F.struct(
        F.xxhash64("dates", "values").alias("upper"),
        F.xxhash64(F.lit(window_size), "values", "dates").alias("lower"),
    )
    filtered = windowed.filter(is_eligible | (F.size("dates") == 1))
    return filtered.select(
        "series_id", F.when(F.size("dates") == window_size, digest).alias("digest")
    )


def find_recoded_groups(
    observations: DataFrame, window_size: int = 12, min_distinct: int = 6
) -> DataFrame:
    """Group the series that are connected by identical windows of observations.

    A window is ``window_size`` consecutive observations with at least ``min_distinct`` distinct
    values. Each series is linked only to the smallest series id sharing the window, so the number
    of edges grows linearly with the number of copies.
    """
    window_digests = materialize(
        _compute_window_digests(observations, window_size, min_distinct)
    )
    digests = window_digests.filter(F.col("digest").isNotNull())
    shared_digests = materialize(
        digests.groupBy("digest")
        .agg(F.min("series_id").alias("first_holder"), F.count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )
    edges = lookup_join(digests, shared_digests, ["digest"], "inner")
    members = connected_components(edges, "series_id", "first_holder").toDF(
        "series_id", "group_id"
    )

    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    roots = group_sizes.withColumn("series_id", F.col("group_id"))
    grouped = lookup_join(members, group_sizes, ["group_id"]).unionByName(roots)
    series_ids = window_digests.filter(F.col("digest").isNull()).select("series_id")
    return series_ids.join(grouped, "series_id", "left").select(
        "series_id",
        F.coalesce("group_id", "series_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def splice_series(observations: DataFrame, groups: DataFrame) -> DataFrame:
    """Merge each ``find_recoded_groups`` group into one history, with each value's source series.

    Where members overlap, use the one with the latest end date, breaking ties by greatest id.
    """
    last_date = F.max("obs_date").over(Window.partitionBy("series_id"))
    return (
        observations.join(groups.select("series_id", "group_id"), "series_id")
        .withColumn("last_date", last_date)
        .groupBy("group_id", "obs_date")
        .agg(F.max(F.struct("last_date", "series_id", "value")).alias("source"))
        .select("group_id", "obs_date", "source.value", "source.series_id")
    )


def compute_leaf_shares(catalog: DataFrame) -> DataFrame:
    """Return ``leaf_id, series_id, share``: each leaf's weight in every ancestor composite.

    The share is the product of the weights along the path. Traversal stops at a parent missing
    from the catalog, at a weight that is not positive and finite, or before repeating a cycle.
    Hop length doubles each iteration (pointer jumping), so a depth of 1,000 takes ten iterations.
    """
    weighted = catalog.filter((F.col("weight") > 0) & is_finite(F.col("weight")))
    edges = weighted.selectExpr(
        "series_id AS start", "parent_id AS end", "1L AS length", "weight AS share"
    ).dropna()
    catalog_ids = catalog.selectExpr("series_id AS end")
    hops = materialize(lookup_join(edges, catalog_ids, ["end"], "left_semi"))
    # A series has at most one hop per length, so one broadcast size check covers every iteration.
    can_broadcast = fits_broadcast(hops)
    parents = catalog.selectExpr("parent_id AS start").distinct()
    paths = materialize(hops.join(parents, "start", "left_anti"))

    hop_length = 1
    while not paths.filter(F.col("length") == hop_length).isEmpty():
        if hop_length > 1:
            hops = materialize(_extend_paths(hops, hops, can_broadcast))
        shortest_path_aggs = F.min("length").alias("length"), F.min_by(
            "share", "length"
        ).alias("share")
        candidate_paths = paths.unionByName(_extend_paths(paths, hops, can_broadcast))
        paths = materialize(
            candidate_paths.groupBy("start", "end").agg(*shortest_path_aggs)
        )
        hop_length *= 2
    return paths.selectExpr("start AS leaf_id", "end AS series_id", "share")


def _extend_paths(paths: DataFrame, hops: DataFrame, can_broadcast: bool) -> DataFrame:
    """Extend each path with the hop that starts at its end node."""
    next_hops = hops.selectExpr("start AS end", "struct(end, length, share) AS hop")
    return lookup_join(paths, next_hops, ["end"], "inner", can_broadcast).selectExpr(
        "start",
        "hop.end AS end",
        "length + hop.length AS length",
        "share * hop.share AS share",
    )


def roll_up(monthly_values: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each composite's monthly value as the share-weighted mean of its leaves with data."""
    share = F.col("share")
    return (
        monthly_values.withColumnRenamed("series_id", "leaf_id")
        .join(compute_leaf_shares(catalog), "leaf_id")
        .groupBy("series_id", month_start().alias("month_start"))
        .agg(
            F.count("*").alias("n_leaves"),
            F.sum(share).alias("covered_weight"),
            F.try_divide(F.sum(share * F.col("value")), F.sum(share)).alias("value"),
        )
    )
