"""Runs one job from the command line: ``spark-submit run.py JOB INPUT OUTPUT``.

INPUT is a folder of text files and OUTPUT a new folder, on any store that Spark
reaches.  What a job counts is printed as ``name=value`` lines.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from skein.plans import jobs
from skein.session import build_session
from skein.sources.graph_text import read_edge_files, read_text_lines

JOBS: dict[str, tuple[str, Callable[[SparkSession, str, str], jobs.JobResult]]] = {
    "follower-count": ("followers of sampled users, zeros included, from user and edge files", lambda s, i, o: jobs.follower_count_job(read_text_lines(s, i), o)),
    "follower-count-sorted": ("followers of sampled users in ascending order of count", lambda s, i, o: jobs.follower_count_sorted_job(read_text_lines(s, i), o)),
    "follower-count-tuples": ("followers of sampled users as (id,count) lines", lambda s, i, o: jobs.follower_count_tuple_job(read_edge_files(s, i), o)),
    "word-count": ("how often each word occurs", lambda s, i, o: jobs.word_count_job(s.read.text(i).select(F.col("value").alias("text")), o)),
    "two-hop-count": ("number of two-hop paths", lambda s, i, o: jobs.path2_exact_count_job(read_edge_files(s, i), o)),
    "two-hop-paths": ("two-hop paths between users below an id cap", lambda s, i, o: jobs.two_hop_paths_job(read_edge_files(s, i), o)),
    "triangles": ("paths and triangles below an id cap", lambda s, i, o: jobs.triangle_shuffle_job(read_edge_files(s, i), f"{o}/paths", f"{o}/triangles")),
    "saved-path-triangles": ("triangles from saved paths and edge files", lambda s, i, o: jobs.saved_paths_triangle_job(read_text_lines(s, i), o)),
    "pagerank": ("ten more PageRank iterations from saved state", lambda s, i, o: jobs.pagerank_state_job(read_text_lines(s, i), o)),
}


def main(arguments: Sequence[str] | None = None) -> jobs.JobResult:
    parser = argparse.ArgumentParser(description="Runs one job on a folder of text files.", epilog="; ".join(f"{name}: {what}" for name, (what, _) in JOBS.items()))
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("input")
    parser.add_argument("output")
    chosen = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session(None, 200, f"skein {chosen.job}")
    result = JOBS[chosen.job][1](spark, chosen.input, chosen.output)
    for name, value in result.metrics.items():
        print(f"{name}={value}")
    return result


if __name__ == "__main__":
    main()
