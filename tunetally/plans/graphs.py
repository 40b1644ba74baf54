"""Jobs that analyze the artist collaboration graph and repost cascades."""

from pyspark.sql import DataFrame, SparkSession

from tunetally.operators import graphs
from tunetally.sources.tables import Tables


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the artist collaboration graph, so shares can be rolled up by component."""
    return graphs.find_collaboration_components(Tables(spark, data_dir).track_catalog)


COLLABORATION_GROUPS_SQL = """
WITH RECURSIVE
credits AS (SELECT track_id, unnest([entry.id FOR entry IN artists IF entry.id IS NOT NULL]) AS id FROM track_catalog),
together AS (SELECT DISTINCT a.id AS artist_id, b.id AS other FROM credits a JOIN credits b USING (track_id)),
reached AS (
    SELECT artist_id, artist_id AS origin FROM together
    UNION
    SELECT other, origin FROM reached JOIN together USING (artist_id) WHERE origin < other),
members AS (SELECT artist_id, min(origin) AS group_id FROM reached GROUP BY artist_id)
SELECT artist_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, collaborators
FROM members JOIN (SELECT artist_id, count(*) - 1 AS collaborators FROM together GROUP BY artist_id) USING (artist_id)
"""


def collaboration_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the collaboration graph to measure centrality that primary-artist counts miss."""
    return graphs.compute_collaboration_pagerank(Tables(spark, data_dir).track_catalog)


def repost_cascade_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each repost to its root post, to distinguish independent shares from repost cascades."""
    return graphs.find_repost_roots(Tables(spark, data_dir).posts)


REPOST_CASCADE_ROOTS_SQL = """
WITH RECURSIVE
parents AS (SELECT DISTINCT post_id, parent_id FROM posts),
traced AS (
    SELECT post_id, post_id AS root_id, 0 AS depth, parent_id IS NULL AS complete
    FROM parents WHERE parent_id IS NULL OR parent_id NOT IN (SELECT post_id FROM parents)
    UNION ALL
    SELECT parents.post_id, root_id, depth + 1, complete FROM traced JOIN parents ON parent_id = traced.post_id),
sized AS (SELECT *, count(*) OVER (PARTITION BY root_id) AS cascade_size FROM traced)
SELECT post_id, root_id, depth, cascade_size, coalesce(complete, false) AS complete
FROM parents LEFT JOIN sized USING (post_id)
"""
