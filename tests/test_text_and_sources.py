"""Tokens and lines with the JVM split semantics, strict raw-line parsing,
rank state parsing and write/read round trips."""

from pyspark.sql import functions as F

from skein.operators import text as TX
from skein.sinks import text as SK
from skein.session import fresh_folder
from skein.sources import graph_text as G
from skein.sources.generate import chain_rank_state, chain_state_lines
from skein.sources.rank_state import rank_state_quarantine, read_rank_state


def tokens(spark, s):
    df = spark.createDataFrame([(1, s)], "post_id long, text string")
    return [r.word for r in TX.tokenize(df).collect()]


def test_single_space_split(spark):
    assert tokens(spark, "a  b ") == ["a", "", "b"]
    assert tokens(spark, " a") == ["", "a"]
    assert tokens(spark, "  ") == []
    assert tokens(spark, "A a,") == ["A", "a,"]
    assert tokens(spark, "x\n\ny") == ["x", "", "y"]
    assert tokens(spark, "") == []
    assert tokens(spark, "t\tu　v") == ["t\tu　v"]
    assert tokens(spark, "r\r\ns\rt\n") == ["r", "s", "t"]


def test_lines(spark):
    df = spark.createDataFrame([("a\n\nb\n",), ("",), ("  ",), (None,), ("\r\n",)], "text string")
    assert [r.value for r in TX.read_lines(df).collect()] == ["a", "", "b", "  ", ""]


def test_word_count_keeps_forms_apart(spark):
    composed, decomposed = "café", "café"
    df = spark.createDataFrame([(f"{composed} {decomposed} Cafe cafe ",)], "text string")
    got = {r.word: r.n for r in TX.word_count(df).collect()}
    assert got == {composed: 1, decomposed: 1, "Cafe": 1, "cafe": 1}


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_strict_fields(spark):
    # made-up raw lines with typical corruption for the parser test
    rows = [
        ("graph/edges-1.csv", 1, "1,2"), ("graph/edges-1.csv", 2, "007,+8\r"), ("graph/edges-1.csv", 3, "1, 2"),
        ("graph/edges-1.csv", 4, "﻿1,2"), ("graph/edges-1.csv", 5, "1,2,3"), ("graph/edges-1.csv", 6, ""),
        ("graph/edges-1.csv", 7, "99999999999999999999,1"), ("graph/edges-1.csv", 8, "-9223372036854775808,1"),
        ("graph/nodes-1.csv", 1, "42"), ("graph/nodes-1.csv", 2, "4.2"), ("paths/part-r-1", 1, "1,2,3"),
        ("paths/part-r-1", 2, "1,2"), ("graph/edges-1.csv", 9, "1,2\r\r"),
    ]
    df = lines_df(spark, rows)
    assert sorted(map(tuple, G.read_edges(df).collect())) == [(-9223372036854775808, 1), (1, 2), (7, 8)]
    assert [r.id for r in G.read_nodes(df).collect()] == [42]
    kinds = sorted(map(tuple, G.read_paths_and_edges(df).collect()))
    assert ("path", 1, 2, 3) in kinds and ("edge", 1, 2, None) in kinds
    bad = {(r.file_name, r.line_no) for r in G.quarantine(df).collect()}
    assert bad == {("graph/edges-1.csv", n) for n in (3, 4, 5, 6, 7, 9)} | {("graph/nodes-1.csv", 2), ("paths/part-r-1", 2)}


def test_strict_mode_fails(spark):
    import pytest

    df = lines_df(spark, [("graph/edges-1.csv", 1, "1,x")])
    with pytest.raises(G.MalformedLineError):
        G.read_edges(df, strict=True)


def test_rank_state_parsing(spark):
    rows = [("state/part-r-1", r) for r in ["0 0 0.0000000000", "1 2 0.5\r", "2 0 1e-3", "3  4 0.1", "4 5 NaN",
                                              "5 6 -0.1", "6,7,0.1", "7 8", "8 9 1e999", "9 1 .25"]]
    df = spark.createDataFrame(rows, "file_name string, line string")
    assert sorted(map(tuple, read_rank_state(df).collect())) == [(0, 0, 0.0), (1, 2, 0.5), (2, 0, 0.001), (9, 1, 0.25)]
    assert rank_state_quarantine(df).count() == 6


def test_snapshot_round_trip(spark):
    state = spark.createDataFrame([(1, 2, 0.123456789012), (0, 0, 0.0), (3, 0, 1.5e-5)], "id long, dst long, rank double")
    out = fresh_folder(spark, "snapshot-test")
    folder = SK.write_rank_snapshot(state, out, 3)
    lines = sorted(r.value for r in spark.read.text(folder).collect())
    assert lines == ["0 0 0.0000000000", "1 2 0.1234567890", "3 0 0.0000150000"]
    back = read_rank_state(spark.read.text(folder).withColumnRenamed("value", "line"))
    assert sorted((r.id, r.dst, round(r.rank, 10)) for r in back.collect()) == [(0, 0, 0.0), (1, 2, 0.123456789), (3, 0, 1.5e-05)]


def test_delimited_and_tuples_round_trip(spark):
    import pytest

    e = spark.createDataFrame([(1, 2), (1, 2), (3, 4)], "src long, dst long")
    out = fresh_folder(spark, "delimited-test")
    SK.write_delimited(e, out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["1,2", "1,2", "3,4"]
    with pytest.raises(Exception):
        SK.write_delimited(e, out)
    SK.write_delimited(e, out, sep="\t", overwrite=True)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["1\t2", "1\t2", "3\t4"]
    t = fresh_folder(spark, "tuples-test")
    SK.write_tuples(spark.createDataFrame([(900, 3)], "k long, v long"), t, "k", "v", brackets="[]")
    assert [r.value for r in spark.read.text(t).collect()] == ["[900,3]"]


def test_chain_state_file(spark):
    users = spark.createDataFrame([(i,) for i in [5, 3, 9, 1, 7, 2, 8, 4, 6, 0, -1, 11]], "user_id long")
    lines = [r.line for r in chain_state_lines(users, 3).collect()]
    assert lines[0] == "0 0 0" and lines[1] == "1 2 0.1111111111111111" and lines[3] == "3 0 0.1111111111111111"
    assert len(lines) == 10
    state = sorted(map(tuple, chain_rank_state(users, 3).collect()))
    assert state[0] == (0, 0, 0.0) and len(state) == 10


def test_text_files_get_line_numbers(spark):
    import os

    folder = fresh_folder(spark, "lines-test").removeprefix("file:")
    os.makedirs(folder)
    with open(os.path.join(folder, "edges-1.csv"), "w") as fh:
        fh.write("1,2\n3,4\n\n5,6\n")
    got = sorted((r.line_no, r.line) for r in G.read_text_lines(spark, folder).collect())
    assert got == [(1, "1,2"), (2, "3,4"), (3, ""), (4, "5,6")]


def test_path_readers(spark):
    import os

    base = fresh_folder(spark, "readers-test").removeprefix("file:")
    os.makedirs(f"{base}/edges")
    os.makedirs(f"{base}/mixed")
    os.makedirs(f"{base}/state")
    # made-up export files, CRLF and one bad line each
    with open(f"{base}/edges/e.csv", "w", newline="") as fh:
        fh.write("1,2\r\n3,4\r\nx,5\r\n")
    with open(f"{base}/mixed/m.csv", "w") as fh:
        fh.write("7\n1,7\n1,7\n8\n;\n")
    with open(f"{base}/state/s", "w", newline="") as fh:
        fh.write("0 0 0.0000000000\r\n1 0 0.5000000000\r\n2 1 0.25\n")
    assert sorted(map(tuple, G.read_edge_files(spark, f"{base}/edges").collect())) == [(1, 2), (3, 4)]
    nodes, edges = G.read_mixed_graph_files(spark, f"{base}/mixed")
    assert sorted(r.id for r in nodes.collect()) == [7, 8]
    assert sorted(map(tuple, edges.collect())) == [(1, 7), (1, 7)]
    from skein.sources.rank_state import read_rank_state_files

    assert sorted(map(tuple, read_rank_state_files(spark, f"{base}/state").collect())) == [(0, 0, 0.0), (1, 0, 0.5), (2, 1, 0.25)]


def test_jobs_on_text_folders(spark):
    import os

    from skein.plans import jobs

    base = fresh_folder(spark, "folder-jobs").removeprefix("file:")
    os.makedirs(f"{base}/in")
    # made-up export with one bad line
    with open(f"{base}/in/part-0", "w") as fh:
        fh.write("100\n200\n1,100\n2,100\nx,1\n")
    with open(f"{base}/in/part-1", "w") as fh:
        fh.write("7,8,9\n9,7\n9,7\n")
    lines = G.read_text_lines(spark, f"{base}/in/part-0")
    job = jobs.follower_count_job(lines, f"{base}/counts")
    assert sorted(map(tuple, job.frame.collect())) == [(100, 2), (200, 0)] and job.metrics["malformed_lines"] == 1
    job = jobs.follower_count_sorted_job(lines, f"{base}/sorted")
    assert [tuple(r) for r in job.frame.collect()] == [(100, 2)] and job.metrics["malformed_lines"] == 3
    job = jobs.saved_paths_triangle_job(G.read_text_lines(spark, f"{base}/in/part-1"), f"{base}/triangles")
    assert sorted(map(tuple, job.frame.collect())) == [(7, 8, 9)] * 2 and job.metrics["Triangle"] == 2


def test_state_of_another_time_zone_and_sketches(spark, data_dir):
    from skein.plans import queries

    root = f"{data_dir}/sf0.01"
    counts = []
    for zone in ("America/New_York", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        counts.append(queries.follows_as_of(spark, root).count())
    assert counts[0] == counts[1]
    exact = queries._edges(spark, root).groupBy(F.col("dst").alias("user_id")).agg(F.count_distinct("src").alias("n"))
    off = queries.approx_distinct_followers(spark, root).join(exact, "user_id").where(F.abs(F.col("followers_estimate") - F.col("n")) > 0.05 * F.col("n"))
    assert off.count() == 0
