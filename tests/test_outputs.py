"""Order of results, form of written files, and the command line."""

import os

import pytest
from pyspark.sql import functions as F

from skein.operators import followers, pagerank
from skein.plans import queries
from skein.run import JOBS, main
from skein.session import fresh_folder
from skein.sinks.text import write_partition_sorted
from skein.sources.tables import edges_from_root, read_table


def written(folder: str) -> list[list[str]]:
    """Lines of each part file that has any."""
    folder = folder.removeprefix("file:")
    texts = [open(f"{folder}/{name}").read() for name in sorted(os.listdir(folder)) if name.startswith("part-")]
    return [text.splitlines() for text in texts if text]


def test_counts_are_sorted_and_ties_go_by_id(spark):
    rows = [(i, n % 3) for i, n in enumerate(range(50))]
    counts = spark.createDataFrame(rows[::-1], "user_id long, followers long").repartition(7)
    assert [tuple(r) for r in followers.follower_counts_sorted(counts).collect()] == sorted(rows, key=lambda r: (r[1], r[0]))


def test_ranks_come_by_page(spark, data_dir):
    pages = [r[0] for r in queries.ranks_by_page(spark, f"{data_dir}/sf0.001").collect()]
    assert pages == sorted(pages) and len(set(pages)) == len(pages) > 100


def test_files_hold_each_key_once_in_order(spark):
    out = fresh_folder(spark, "sorted-files")
    write_partition_sorted(spark.range(500).select((F.col("id") * 7 % 500).alias("user_id"), F.lit(1).alias("n")).repartition(5), out, "user_id", 9)
    files = [[int(line.split(",")[0]) for line in lines] for lines in written(out)]
    assert len(files) == 9 and all(keys == sorted(keys) for keys in files)
    assert sorted(k for keys in files for k in keys) == list(range(500))


def test_top_ranked_users_and_quantiles(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    edges = edges_from_root(spark, root)
    ranks = {r.id: r.rank for r in pagerank.pagerank(edges, 10).collect()}
    handles = {r.user_id: r.handle for r in read_table(spark, root, "users").collect()}
    top = queries.top_ranked_users(spark, root).collect()
    want = sorted(ranks, key=lambda v: (-ranks[v], v))[:100]
    assert [r.user_id for r in top] == want and all(r.handle == handles.get(r.user_id) for r in top)
    counts = sorted(r["count"] for r in edges.groupBy("dst").count().collect())
    for row in queries.approx_follower_quantiles(spark, root).collect():
        share, value = row[0], row[1]
        below, upto = sum(c < value for c in counts), sum(c <= value for c in counts)
        assert below / len(counts) - 0.02 <= share <= upto / len(counts) + 0.02


def test_command_line(spark, capsys):
    folder = fresh_folder(spark, "command-line")
    # made-up follows
    spark.createDataFrame([("1,2",), ("2,3",), ("3,1",), ("3,100",)], "value string").coalesce(1).write.text(f"{folder}/in")
    assert main(["triangles", f"{folder}/in", f"{folder}/out"]).metrics
    assert "=" in capsys.readouterr().out
    assert sorted(x for lines in written(f"{folder}/out/triangles") for x in lines) == ["1,2,3", "2,3,1", "3,1,2"]
    assert [tuple(r) for r in main(["follower-count-tuples", f"{folder}/in", f"{folder}/counts"]).frame.collect()] == [(100, 1)]
    with pytest.raises(SystemExit):
        main(["unknown", "a", "b"])
    assert len(JOBS) == 9
