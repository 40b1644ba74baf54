"""Graph algorithms for artist collaborations and repost cascades.

These jobs are iterative. Each iteration is checkpointed to the shared work directory, which truncates
the query plan and lets a job survive executor loss.
"""

import itertools
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    array_sort,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
)

from tunetally.operators.joins import skew_join
from tunetally.sources.workspace import IterationCheckpointer, materialize

# Number of PageRank steps run as a single Spark query between convergence checks.
_STEPS_PER_ITERATION = 7

_EDGES_PER_FILE = 200_000


def build_collaboration_edges(catalog: DataFrame) -> DataFrame:
    """Return distinct (``artist_id``, ``neighbour``) edges, in both directions, for artists that share a track."""
    track_artists = catalog.select(
        array_sort(array_distinct(array_compact("artists.id"))).alias("ids")
    )
    return (
        track_artists.filter(size("ids") > 1)
        .distinct()
        .select(explode("ids").alias("artist_id"), "ids")
        .select(
            "artist_id",
            explode(array_remove("ids", col("artist_id"))).alias("neighbour"),
        )
        .distinct()
    )


def find_collaboration_components(catalog: DataFrame) -> DataFrame:
    """Assign each credited artist to a connected component, identified by its smallest artist id."""
    edges = materialize(build_collaboration_edges(catalog))
    artist_ids = (
        catalog.select(explode("artists.id").alias("artist_id")).dropna().distinct()
    )
    members = materialize(
        artist_ids.join(
            find_connected_components(edges).toDF("artist_id", "smallest"),
            "artist_id",
            "left",
        )
        .join(_count_collaborators(edges), "artist_id", "left")
        .select(
            "artist_id",
            coalesce("smallest", "artist_id").alias("group_id"),
            "collaborators",
        )
        .fillna({"collaborators": 0})
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return skew_join(members, group_sizes, "group_id").select(
        "artist_id", "group_id", "group_size", "collaborators"
    )


def compute_collaboration_pagerank(
    catalog: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank for each artist with a collaborator, normalized to a mean of 1.

    The graph is undirected, which allows Chebyshev acceleration and takes about a third of the steps of
    standard power iteration. Iteration stops once every score's relative error is bounded by ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "Damping must be at least 0 and below 1, and the tolerance must be positive."
        )
    edges = materialize(build_collaboration_edges(catalog))
    degrees = _count_collaborators(edges)
    # Self-loops carry each artist's own values forward, so each step reads the scores only once.
    transitions = materialize(
        skew_join(edges, degrees, "artist_id")
        .select(
            "artist_id", "neighbour", (damping / col("collaborators")).alias("part")
        )
        .union(degrees.select("artist_id", "artist_id", lit(None)))
    )
    scores = degrees.select(
        "artist_id", lit(1.0).alias("score"), lit(1.0).alias("previous")
    )
    weights = _chebyshev_weights(damping)
    checkpointer = IterationCheckpointer()
    while True:
        for weight in itertools.islice(weights, _STEPS_PER_ITERATION):
            scores = _run_pagerank_step(
                skew_join(transitions, scores, "artist_id"), damping, weight
            )
        scores, metrics = checkpointer.save(
            scores, error=_relative_error_bound(damping)
        )
        if (metrics["error"] or 0) <= tolerance:
            return scores.select(
                "artist_id", "collaborators", col("plain").alias("score")
            )


def find_repost_roots(posts: DataFrame) -> DataFrame:
    """Return each post with the root of its repost chain, its depth, and the size of that root's cascade.

    A chain is ``complete`` if it ends at an original post rather than one whose parent is missing. Posts
    whose chain leads into a cycle have no root. Only reposted posts are resolved iteratively. Leaf posts,
    which make up nearly all of a viral cascade, inherit their parent's result in a single join.
    """
    parents = materialize(posts.select("post_id", "parent_id").distinct())
    child_counts = parents.groupBy(col("parent_id").alias("post_id")).agg(
        count("*").alias("children")
    )
    reposted = materialize(parents.join(child_counts, "post_id"))
    resolved = materialize(
        _trace_to_roots(reposted).join(
            reposted.select("post_id", "children"), "post_id"
        )
    )
    sizes = resolved.groupBy("root_id").agg(
        (F.sum("children") + 1).alias("cascade_size")
    )
    internal_nodes = skew_join(resolved, sizes, "root_id", "left").select(
        "post_id", "root_id", "depth", "cascade_size", "complete"
    )

    # Original posts use their own id as the join key. It matches nothing and avoids skew on a null key.
    leaves = parents.join(reposted, "post_id", "left_anti").withColumn(
        "wanted", coalesce("parent_id", "post_id")
    )
    parent_lookup = internal_nodes.select(
        col("post_id").alias("wanted"), struct(*internal_nodes.columns).alias("parent")
    )
    parent = col("parent")
    is_root = parent.isNull()
    return internal_nodes.union(
        leaves.join(parent_lookup, "wanted", "left").select(
            "post_id",
            when(is_root, col("post_id")).otherwise(parent["root_id"]),
            when(is_root, 0).otherwise(parent["depth"] + 1),
            when(is_root, 1).otherwise(parent["cascade_size"]),
            when(is_root, col("parent_id").isNull()).otherwise(parent["complete"]),
        )
    )


def _trace_to_roots(posts: DataFrame) -> DataFrame:
    """Resolve ``root_id``, ``depth`` and ``complete``. Posts must be distinct and include all stored ancestors."""
    originals = posts.filter(col("parent_id").isNull())
    ancestors = _find_terminal_ancestors(posts.filter(col("parent_id").isNotNull()))
    complete = col("complete")
    ended = col("ended")
    reposts = ancestors.join(
        originals.select("post_id", lit(True)).toDF("ancestor", "complete"),
        "ancestor",
        "left",
    )
    return reposts.select(
        "post_id",
        when(complete, col("ancestor"))
        .when(ended, col("below_ancestor"))
        .alias("root_id"),
        when(complete, col("depth"))
        .when(ended, col("depth") - 1)
        .cast("int")
        .alias("depth"),
        complete.isNotNull().alias("complete"),
    ).union(originals.select("post_id", "post_id", lit(0), lit(True)))


def _find_terminal_ancestors(reposts: DataFrame) -> DataFrame:
    """Find each repost's first non-repost ``ancestor``, that ancestor's child in the chain, and the ``depth``.

    Uses pointer jumping, so the number of iterations is logarithmic in the maximum chain depth. If an
    iteration marks no new chain as ``ended``, all remaining chains lead into cycles.
    """
    chains = reposts.select(
        "post_id", "parent_id", "post_id", lit(1).cast("long"), lit(False)
    )
    chains = chains.toDF("post_id", "ancestor", "below_ancestor", "depth", "ended")
    ended, next_hop = col("ended"), col("onward")
    checkpointer = IterationCheckpointer()
    prev_unresolved_count = None
    while True:
        ancestor_lookup = chains.select(
            col("post_id").alias("ancestor"), struct(*chains.columns).alias("onward")
        )
        extended_chains = (
            chains.filter(~ended)
            .join(ancestor_lookup, "ancestor", "left")
            .select(
                "post_id",
                coalesce(next_hop["ancestor"], "ancestor"),
                coalesce(next_hop["below_ancestor"], "below_ancestor"),
                col("depth") + coalesce(next_hop["depth"], lit(0)),
                coalesce(next_hop["ended"], lit(True)),
            )
        )
        chains, metrics = checkpointer.save(
            chains.filter(ended).union(extended_chains), open=count_if(~ended)
        )
        if metrics["open"] in (0, prev_unresolved_count):
            return chains
        prev_unresolved_count = metrics["open"]


def _count_collaborators(edges: DataFrame) -> DataFrame:
    return edges.groupBy("artist_id").agg(count("*").alias("collaborators"))


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``parent``, the smallest id in its component. The smallest ids get no row of their own.

    ``input_edges`` must have two columns and include each edge with its larger id first. Reverse edges are optional.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Long paths halve in each iteration, and adjacency lists are never collected.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("least")

    def get_min_parents(edges: DataFrame) -> DataFrame:
        return edges.groupBy("node").agg(F.min(parent).alias("least"))

    def large_star(edges: DataFrame) -> DataFrame:
        """Replace each of a node's parents with that parent's smallest parent, if it has one."""
        joined = skew_join(
            edges,
            get_min_parents(edges).withColumnRenamed("node", "parent"),
            "parent",
            "left",
        )
        return joined.groupBy(node, coalesce(min_parent, parent).alias("parent")).agg(
            count(min_parent).alias("moves")
        )

    def small_star(edges: DataFrame) -> DataFrame:
        """Connect each node and its other parents to the node's smallest parent."""
        needs_reparenting = parent != min_parent
        return (
            skew_join(edges, get_min_parents(edges), "node")
            .groupBy(
                when(needs_reparenting, parent).otherwise(node).alias("node"),
                min_parent.alias("parent"),
            )
            .agg(count_if(needs_reparenting).alias("moves"))
        )

    edges = input_edges.toDF("node", "parent").filter(parent < node)
    checkpointer = IterationCheckpointer()
    steps = itertools.cycle((large_star, small_star))
    edge_count = edges.count()
    unchanged_steps = 0
    while unchanged_steps < 2:
        # Coalesce by edge count: it never grows, and can be far below what the session's partitions are sized for.
        next_edges = next(steps)(edges).coalesce(1 + edge_count // _EDGES_PER_FILE)
        edges, metrics = checkpointer.save(
            next_edges, moves=F.sum("moves"), size=count("*")
        )
        edge_count = metrics["size"]
        unchanged_steps = 0 if metrics["moves"] else unchanged_steps + 1
    return edges.select(node, parent)


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _run_pagerank_step(messages: DataFrame, damping: float, weight: float) -> DataFrame:
    """Run one PageRank step. ``plain`` is the standard update and ``score`` its Chebyshev extrapolation."""
    is_self_loop = col("part").isNull()
    aggregated = messages.groupBy(col("neighbour").alias("artist_id")).agg(
        (1 - damping + F.sum(col("score") * col("part"))).alias("plain"),
        F.max(when(is_self_loop, col("score"))).alias("previous"),
        F.max(when(is_self_loop, col("previous"))).alias("older"),
        count("part").alias("collaborators"),
    )
    score = col("older") + weight * (col("plain") - col("older"))
    return aggregated.select(
        "artist_id", score.alias("score"), "previous", "plain", "collaborators"
    )


def _relative_error_bound(damping: float) -> Column:
    """Return the tighter of two relative error bounds derived from the last standard update's residuals.

    If no residual exceeds ``m``, the relative error is at most ``m / (1 - damping)``. If no residual
    exceeds ``m`` per collaborator, the absolute error is at most ``m / (1 - damping)`` per collaborator,
    which is much easier to satisfy for high-degree nodes.
    """
    residual = F.abs(col("plain") - col("previous"))
    degree = col("collaborators")
    degree_scaled_residual = F.max(residual / degree) * F.max(
        degree / greatest("plain", lit(1 - damping))
    )
    return least(F.max(residual), degree_scaled_residual) / (1 - damping)
