"""Named queries over a folder of follower-network tables.

Each function takes a session and the folder holding the Parquet tables
(``users``, ``follows``, ``follow_changes``, ``edge_lines``, ``rank_state``,
``posts``) and returns a DataFrame.  Parameters default to the conventional values
for these jobs (sample modulus 100, id cap 40000, 10
PageRank iterations, damping 0.85).  Jobs that write files put them in a
fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import changes, edges as edge_ops, followers, history, spread, text, trends, triangles
from skein.operators import pagerank as pr
from skein.operators.components import connected_components
from skein.operators.separation import degrees_of_separation as separation
from skein.operators.timelines import home_timelines
from skein.plans import jobs
from skein.session import fresh_folder
from skein.sinks import text as sinks
from skein.sources import generate, graph_text
from skein.sources.rank_state import rank_state_quarantine
from skein.sources.rank_state import read_rank_state as parse_rank_state
from skein.sources.tables import edges_from_root, follow_edges, read_table

log = logging.getLogger("skein.queries")

MODULUS = 100
MAX_ID = 40000
AS_OF = dt.datetime(2026, 10, 1)
PREDICTED_FROM = dt.datetime(2026, 1, 1)


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return edges_from_root(spark, root)


def _users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "users")


def _nodes(spark: SparkSession, root: str) -> DataFrame:
    return _users(spark, root).select(F.col("user_id").alias("id"))


# --- follower counts -------------------------------------------------------

def follower_counts(spark: SparkSession, root: str) -> DataFrame:
    return followers.follower_counts(_edges(spark, root), MODULUS)


def follower_counts_sorted(spark: SparkSession, root: str) -> DataFrame:
    return followers.follower_counts_sorted(followers.follower_counts(_edges(spark, root), MODULUS))


def follower_counts_grouped(spark: SparkSession, root: str) -> DataFrame:
    return followers.follower_counts_grouped(_edges(spark, root), MODULUS)


def follower_counts_with_zeros(spark: SparkSession, root: str) -> DataFrame:
    return followers.follower_counts_with_zeros(_nodes(spark, root), _edges(spark, root), MODULUS)


def follower_events(spark: SparkSession, root: str) -> DataFrame:
    return followers.follower_events(_nodes(spark, root), _edges(spark, root))


def in_degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    return followers.in_degree_distribution(_edges(spark, root))


def top_followed_users(spark: SparkSession, root: str) -> DataFrame:
    return followers.top_followed_users(_edges(spark, root), _users(spark, root), 100)


def approx_distinct_followers(spark: SparkSession, root: str) -> DataFrame:
    return followers.approx_distinct_followers(_edges(spark, root))


def approx_follower_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return followers.approx_follower_quantiles(_edges(spark, root))


# --- edge list ---------------------------------------------------------------

def sample_by_modulus(spark: SparkSession, root: str) -> DataFrame:
    return edge_ops.sample_by_modulus(read_table(spark, root, "follows"), "followee_id", MODULUS)


def induced_subgraph(spark: SparkSession, root: str) -> DataFrame:
    return edge_ops.induced_subgraph(_edges(spark, root), MAX_ID, inclusive=True)


def induced_subgraph_exclusive(spark: SparkSession, root: str) -> DataFrame:
    return edge_ops.induced_subgraph(_edges(spark, root), MAX_ID, inclusive=False)


def reverse_edges(spark: SparkSession, root: str) -> DataFrame:
    return edge_ops.reverse_edges(_edges(spark, root))


def distinct_edges(spark: SparkSession, root: str) -> DataFrame:
    return edge_ops.distinct_edges(_edges(spark, root))


def follows_dedup(spark: SparkSession, root: str) -> DataFrame:
    return edge_ops.follows_dedup(read_table(spark, root, "follows"))


def mutual_follows(spark: SparkSession, root: str) -> DataFrame:
    return edge_ops.mutual_follows(_edges(spark, root))


def degrees(spark: SparkSession, root: str) -> DataFrame:
    return edge_ops.degrees(_edges(spark, root))


def adjacency_sets(spark: SparkSession, root: str) -> DataFrame:
    return edge_ops.adjacency(_edges(spark, root), distinct=True)


def adjacency_lists(spark: SparkSession, root: str) -> DataFrame:
    return edge_ops.adjacency(_edges(spark, root), distinct=False)


def user_follow_summary(spark: SparkSession, root: str) -> DataFrame:
    return edge_ops.user_follow_summary(_users(spark, root), _edges(spark, root))


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    return edge_ops.dangling_references(read_table(spark, root, "follows"), _users(spark, root))


def late_follows(spark: SparkSession, root: str) -> DataFrame:
    return edge_ops.late_follows(read_table(spark, root, "follows"))


# --- paths and triangles -----------------------------------------------------

def _capped(spark: SparkSession, root: str, inclusive: bool) -> DataFrame:
    return edge_ops.induced_subgraph(_edges(spark, root), MAX_ID, inclusive)


def triangles_shuffle(spark: SparkSession, root: str) -> DataFrame:
    return triangles.triangles_listed(_capped(spark, root, True), open_paths=False)


def triangles_open(spark: SparkSession, root: str) -> DataFrame:
    return triangles.triangles_listed(_capped(spark, root, False), open_paths=True)


def triangles_broadcast(spark: SparkSession, root: str) -> DataFrame:
    return triangles.triangles_listed(_capped(spark, root, False), open_paths=True, replicate=True)


def triangle_count(spark: SparkSession, root: str) -> DataFrame:
    return triangles.triangle_count(_capped(spark, root, True), open_paths=False)


def triangle_count_adjacency(spark: SparkSession, root: str) -> DataFrame:
    return triangles.triangle_count_adjacency(_edges(spark, root))


def path_triangle_stats(spark: SparkSession, root: str) -> DataFrame:
    return triangles.path_triangle_stats(_capped(spark, root, True))


def triangle_cycles(spark: SparkSession, root: str) -> DataFrame:
    return triangles.triangle_cycles(_edges(spark, root))


def triangles_per_user(spark: SparkSession, root: str) -> DataFrame:
    return triangles.triangles_per_user(_edges(spark, root))


def approx_triangle_count(spark: SparkSession, root: str) -> DataFrame:
    return triangles.approx_triangle_count(_edges(spark, root))


# --- PageRank ----------------------------------------------------------------

def rank_contributions(spark: SparkSession, root: str) -> DataFrame:
    return pr.rank_contributions(_edges(spark, root))


def dangling_mass(spark: SparkSession, root: str) -> DataFrame:
    return pr.dangling_mass(_edges(spark, root))


def pagerank_step(spark: SparkSession, root: str) -> DataFrame:
    return pr.pagerank_step(_edges(spark, root))


def pagerank(spark: SparkSession, root: str) -> DataFrame:
    return pr.pagerank(_edges(spark, root), 10)


def ranks_by_page(spark: SparkSession, root: str) -> DataFrame:
    return pr.ranks_by_page(pr.pagerank(_edges(spark, root), 10))


def pagerank_until_converged(spark: SparkSession, root: str) -> DataFrame:
    return pr.pagerank_until_converged(_edges(spark, root))


def top_ranked_users(spark: SparkSession, root: str) -> DataFrame:
    return pr.top_ranked(pr.pagerank(_edges(spark, root), 10), _users(spark, root), 100)


def personalized_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return pr.personalized_pagerank(_edges(spark, root))


def _state_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rank_state")


def read_rank_state(spark: SparkSession, root: str) -> DataFrame:
    lines = _state_lines(spark, root)
    _set_aside(rank_state_quarantine(lines), "read_rank_state")
    return parse_rank_state(lines)


def pagerank_from_state(spark: SparkSession, root: str) -> DataFrame:
    return pr.pagerank_from_state(parse_rank_state(_state_lines(spark, root)), 10)


def chain_graph(spark: SparkSession, root: str) -> DataFrame:
    return generate.chain_graph(_users(spark, root), 100)


def chain_rank_state(spark: SparkSession, root: str) -> DataFrame:
    return generate.chain_rank_state(_users(spark, root), 3)


# --- text ----------------------------------------------------------------------

def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    return text.read_lines(_posts(spark, root), "text")


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    return text.tokenize(_posts(spark, root), "text", ("post_id",))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return text.word_count(_posts(spark, root), "text")


def top_words(spark: SparkSession, root: str) -> DataFrame:
    return text.top_words(_posts(spark, root), "text", 100)


# --- raw graph text --------------------------------------------------------------

def _edge_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "edge_lines")


def _graph_lines(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return _edge_lines(spark, root).where(F.col("file_name").startswith(kind))


def _set_aside(malformed: DataFrame, name: str) -> None:
    """Writes malformed lines to a fresh folder, for whoever mends the export."""
    out = fresh_folder(malformed.sparkSession, f"{name}_quarantine")
    malformed.write.parquet(out)
    log.info("%s: malformed lines are in %s", name, out)


def read_edges(spark: SparkSession, root: str) -> DataFrame:
    lines = _graph_lines(spark, root, graph_text.EDGE_FILES)
    _set_aside(graph_text.quarantine(lines), "read_edges")
    return graph_text.parse_edges(lines)


def read_nodes(spark: SparkSession, root: str) -> DataFrame:
    lines = _graph_lines(spark, root, graph_text.NODE_FILES)
    _set_aside(graph_text.quarantine(lines), "read_nodes")
    return graph_text.parse_nodes(lines)


def read_mixed_graph(spark: SparkSession, root: str) -> DataFrame:
    lines = _graph_lines(spark, root, graph_text.GRAPH_FILES)
    _set_aside(graph_text.mixed_graph_quarantine(lines), "read_mixed_graph")
    return graph_text.parse_mixed_graph(lines)


def read_paths_and_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph_text.read_paths_and_edges(_edge_lines(spark, root))


def edge_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return graph_text.quarantine(_edge_lines(spark, root))


# --- change feed -------------------------------------------------------------------

def follow_changes_dedup(spark: SparkSession, root: str) -> DataFrame:
    feed = read_table(spark, root, "follow_changes")
    log.info("follow_changes_dedup: %d replayed rows removed", changes.replayed_rows(feed))
    return changes.follow_changes_dedup(feed)


def follows_upsert(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_folder(spark, "follows_upsert")
    follows = read_table(spark, root, "follows")
    feed = read_table(spark, root, "follow_changes")
    return jobs.upsert_follows_job(follows, feed, out).frame


def follows_as_of(spark: SparkSession, root: str) -> DataFrame:
    return changes.follows_as_of(read_table(spark, root, "follows"), read_table(spark, root, "follow_changes"), AS_OF)


# --- writers -------------------------------------------------------------------------

def write_delimited(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_folder(spark, "write_delimited")
    sinks.write_delimited(_edges(spark, root), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def write_tuples(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_folder(spark, "write_tuples")
    sinks.write_tuples(followers.follower_counts(_edges(spark, root), MODULUS), out, "user_id", "followers")
    return spark.read.text(out).select(F.col("value").alias("line"))


def partition_sorted(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_folder(spark, "partition_sorted")
    counts = followers.follower_counts_with_zeros(_nodes(spark, root), _edges(spark, root), MODULUS)
    sinks.write_partition_sorted(counts, out, "user_id", 9)
    parts = F.split(F.col("value"), ",")
    return spark.read.text(out).select(parts[0].cast("bigint").alias("user_id"), parts[1].cast("bigint").alias("followers"))


def write_rank_snapshot(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_folder(spark, "write_rank_snapshot")
    folder = sinks.write_rank_snapshot(parse_rank_state(_state_lines(spark, root)), out, 1)
    return spark.read.text(folder).select(F.col("value").alias("line"))


# --- jobs ------------------------------------------------------------------------------

def follower_count_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.follower_count_job(_graph_lines(spark, root, graph_text.GRAPH_FILES), fresh_folder(spark, "follower_count_job"), MODULUS).frame


def follower_count_sorted_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.follower_count_sorted_job(_graph_lines(spark, root, graph_text.EDGE_FILES), fresh_folder(spark, "follower_count_sorted_job"), MODULUS).frame


def follower_count_tuple_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.follower_count_tuple_job(_edges(spark, root), fresh_folder(spark, "follower_count_tuple_job"), MODULUS).frame


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.word_count_job(_posts(spark, root), fresh_folder(spark, "word_count_job")).frame


def path2_exact_count_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.path2_exact_count_job(_edges(spark, root), fresh_folder(spark, "path2_exact_count_job")).frame


def two_hop_paths_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.two_hop_paths_job(_edges(spark, root), fresh_folder(spark, "two_hop_paths_job"), MAX_ID).frame


def triangle_shuffle_job(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_folder(spark, "triangle_shuffle_job")
    return jobs.triangle_shuffle_job(_edges(spark, root), f"{base}/paths", f"{base}/triangles", MAX_ID).frame


def saved_paths_triangle_job(spark: SparkSession, root: str) -> DataFrame:
    lines = graph_text.path_and_edge_lines(_edge_lines(spark, root))
    return jobs.saved_paths_triangle_job(lines, fresh_folder(spark, "saved_paths_triangle_job")).frame


def _all_edges(spark: SparkSession, root: str) -> DataFrame:
    """Public and closed-group follows together."""
    return _edges(spark, root).unionByName(follow_edges(read_table(spark, root, "closed_follows")))


def weakly_connected_components(spark: SparkSession, root: str) -> DataFrame:
    """The smallest user id that each user is linked to, over public and closed-group follows."""
    follows = _all_edges(spark, root)
    users = _nodes(spark, root).unionByName(follows.select(F.explode(F.array("src", "dst")).alias("id"))).distinct()
    return users.join(connected_components(follows), "id", "left").select(
        F.col("id").alias("user_id"), F.coalesce("component", "id").alias("component_id")
    )


def follow_history(spark: SparkSession, root: str) -> DataFrame:
    return history.follow_history(read_table(spark, root, "follows"), read_table(spark, root, "follow_changes"))


def post_audience_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_folder(spark, "post_audience_job")
    return jobs.post_audience_job(*(read_table(spark, root, t) for t in ("follows", "follow_changes", "posts")), out).frame


def post_spread_times(spark: SparkSession, root: str) -> DataFrame:
    return spread.post_spread_times(read_table(spark, root, "follows"), _posts(spark, root))


def trending_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return trends.trending_hashtags(_posts(spark, root))


def degrees_of_separation(spark: SparkSession, root: str) -> DataFrame:
    return separation(_edges(spark, root))


def home_timelines_job(spark: SparkSession, root: str) -> DataFrame:
    return home_timelines(_edges(spark, root), _posts(spark, root))


def graph_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    follows, feed = read_table(spark, root, "follows"), read_table(spark, root, "follow_changes")
    return jobs.graph_refresh_job(follows, feed, fresh_folder(spark, "graph_refresh_job")).frame


def follow_prediction_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.follow_prediction_job(read_table(spark, root, "follows"), PREDICTED_FROM, fresh_folder(spark, "follow_prediction_job")).frame


def replicated_join_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.replicated_join_counts_job(_edges(spark, root), MAX_ID).frame


def triangle_count_rdd_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.triangle_count_job(_edges(spark, root), MAX_ID, open_paths=False).frame


def triangle_count_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.triangle_count_job(_edges(spark, root), MAX_ID, open_paths=True).frame


def triangle_count_broadcast_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.triangle_count_job(_edges(spark, root), MAX_ID, open_paths=True).frame


def triangle_count_replicated_rdd_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.triangle_count_job(_edges(spark, root), MAX_ID, adjacency=True).frame


def pagerank_chain_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.pagerank_chain_job(_users(spark, root), fresh_folder(spark, "pagerank_chain_job"), 100).frame


def pagerank_state_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.pagerank_state_job(_state_lines(spark, root), fresh_folder(spark, "pagerank_state_job"), 10).frame


def chain_state_file_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.chain_state_file_job(_users(spark, root), fresh_folder(spark, "chain_state_file_job"), 3).frame


def follow_reciprocity(spark: SparkSession, root: str) -> DataFrame:
    return edge_ops.follow_reciprocity(_edges(spark, root))


def follower_growth_by_month(spark: SparkSession, root: str) -> DataFrame:
    return followers.follower_growth_by_month(read_table(spark, root, "follows"))


def catalog() -> dict[str, object]:
    """Every named query of this module, by name."""
    import inspect
    import sys

    module = sys.modules[__name__]
    return {
        name: fn
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == __name__ and not name.startswith("_") and name != "catalog"
    }
