"""Readers for the raw graph text exports: edge files, node files and saved
two-hop path files, all headerless and comma separated.

Each reader works on a DataFrame of lines ``(file_name, line_no, line)`` --
what ``spark.read.text`` plus the file's name and line number give -- so the
same parsing serves text folders and tables of captured lines.  A trailing
``\\r`` from CRLF files is dropped, then every field must be a strict signed
64-bit integer.  Malformed lines are set aside with a reason instead of
failing the job, unless strict mode is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.fields import all_signed_longs, comma_fields, strip_trailing_cr

EDGE_FILES = "graph/edges-"
NODE_FILES = "graph/nodes-"
GRAPH_FILES = "graph/"
PATH_FILES = "paths/"


class MalformedLineError(ValueError):
    """Raised by strict readers on the first malformed line."""


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of text files under ``path``.

    Line numbers are 1-based within each file and are computed without
    sending a file to one task: every split counts its own lines, a small
    per-file running sum over split start offsets gives each split's first
    line number, and each line adds its place inside the split.
    """
    from pyspark.sql import Window

    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_name", "block_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos")
    )
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(
        "file_name",
        "block_start",
        "first_pos",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("lines_before"),
    )
    return raw.join(blocks, ["file_name", "block_start"]).select(
        "file_name",
        (F.col("lines_before") + F.col("pos") - F.col("first_pos") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def _prefix(col: str, prefix: str) -> Column:
    """Does the path name such a file, from its start or below any folder?"""
    return F.col(col).startswith(prefix) | F.col(col).contains(f"/{prefix}")


def _parsed(lines: DataFrame) -> DataFrame:
    """Adds ``fields`` (array<string>) and ``values`` (array<bigint> or null)."""
    fields = comma_fields(strip_trailing_cr(F.col("line")))
    return lines.withColumn("fields", fields).withColumn("values", all_signed_longs(F.col("fields")))


def _raise_if_malformed(bad: DataFrame) -> None:
    first = bad.select("file_name", "line_no", "line").limit(1).collect()
    if first:
        row = first[0]
        raise MalformedLineError(f"malformed line {row.file_name}:{row.line_no}: {row.line!r}")


def parse_edges(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``(src, dst)`` for every valid ``follower,followed`` line, whatever the file.

    A valid line is exactly two strict integer fields.  With ``strict`` the
    job fails on the first malformed line instead of setting it aside.
    """
    parsed = _parsed(lines)
    ok = (F.size("fields") == 2) & F.col("values").isNotNull()
    if strict:
        _raise_if_malformed(parsed.where(~ok))
    return parsed.where(ok).select(
        F.col("values")[0].alias("src"), F.col("values")[1].alias("dst")
    )


def read_edges(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``parse_edges`` of the lines of the edge files ``graph/edges-*``."""
    return parse_edges(lines.where(_prefix("file_name", EDGE_FILES)), strict)


def parse_nodes(lines: DataFrame) -> DataFrame:
    """``(id)`` for every valid one-field line, whatever the file."""
    parsed = _parsed(lines)
    ok = (F.size("fields") == 1) & F.col("values").isNotNull()
    return parsed.where(ok).select(F.col("values")[0].alias("id"))


def read_nodes(lines: DataFrame) -> DataFrame:
    """``parse_nodes`` of the lines of the node files ``graph/nodes-*``."""
    return parse_nodes(lines.where(_prefix("file_name", NODE_FILES)))


def read_edge_files(spark: SparkSession, path: str | list[str], strict: bool = False) -> DataFrame:
    """``(src, dst)`` from headerless ``follower,followed`` text files under ``path``."""
    return parse_edges(read_text_lines(spark, path), strict)


def read_node_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``(id)`` from headerless one-id-per-line text files under ``path``."""
    return parse_nodes(read_text_lines(spark, path))


def split_mixed_graph(mixed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes[id], edges[src, dst])`` from ``read_mixed_graph`` rows."""
    nodes = mixed.where(F.col("kind") == "node").select(F.col("src").alias("id"))
    edges = mixed.where(F.col("kind") == "edge").select("src", "dst")
    return nodes, edges


def parse_mixed_graph(lines: DataFrame) -> DataFrame:
    """``(kind, src, dst)`` of valid lines, told apart by field count, whatever the file.

    One field is a node (``kind='node'``, ``dst`` null); two fields are an
    edge.  Other field counts and invalid fields are malformed and dropped.
    """
    parsed = _parsed(lines)
    n = F.size("fields")
    return parsed.where(F.col("values").isNotNull() & n.isin(1, 2)).select(
        F.when(n == 1, F.lit("node")).otherwise(F.lit("edge")).alias("kind"),
        F.col("values")[0].alias("src"),
        F.when(n == 2, F.col("values")[1]).cast("bigint").alias("dst"),
    )


def mixed_graph_quarantine(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` of lines that are neither a node nor an edge."""
    ok = F.size("fields").isin(1, 2) & F.col("values").isNotNull()
    return _parsed(lines).where(~ok).select("file_name", "line_no", "line")


def read_mixed_graph_files(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """Nodes and edges from one folder of text files told apart by field count."""
    return split_mixed_graph(parse_mixed_graph(read_text_lines(spark, path)))


def read_mixed_graph(lines: DataFrame) -> DataFrame:
    """``parse_mixed_graph`` of the lines of all files ``graph/*``."""
    return parse_mixed_graph(lines.where(_prefix("file_name", GRAPH_FILES)))


def parse_paths_and_edges(lines: DataFrame) -> DataFrame:
    """``(kind, a, b, c)`` of valid lines, whatever the file.

    Three fields make a path, two an edge (``c`` null); anything else, or
    any invalid field, is dropped.
    """
    parsed = _parsed(lines)
    n = F.size("fields")
    return parsed.where(F.col("values").isNotNull() & n.isin(2, 3)).select(
        F.when(n == 3, F.lit("path")).otherwise(F.lit("edge")).alias("kind"),
        F.col("values")[0].alias("a"),
        F.col("values")[1].alias("b"),
        F.when(n == 3, F.col("values")[2]).cast("bigint").alias("c"),
    )


def read_paths_and_edges_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``parse_paths_and_edges`` of the text files under ``path``."""
    return parse_paths_and_edges(read_text_lines(spark, path))


def path_and_edge_lines(lines: DataFrame) -> DataFrame:
    """The lines of saved path files ``paths/*`` and of edge files."""
    return lines.where(_prefix("file_name", PATH_FILES) | _prefix("file_name", EDGE_FILES))


def read_paths_and_edges(lines: DataFrame) -> DataFrame:
    """``parse_paths_and_edges`` of ``path_and_edge_lines``."""
    return parse_paths_and_edges(path_and_edge_lines(lines))


def expected_field_count() -> Column:
    """Fields a line must have for its file kind, null for other files."""
    return (
        F.when(_prefix("file_name", EDGE_FILES), F.lit(2))
        .when(_prefix("file_name", NODE_FILES), F.lit(1))
        .when(_prefix("file_name", PATH_FILES), F.lit(3))
    )


def quarantine(lines: DataFrame, fields: int | None = None) -> DataFrame:
    """Every line that breaks its file kind's rule, with a short reason.

    Edge files need two fields, node files one and path files three; with
    ``fields`` all lines need that many.  Each field must be a strict signed
    64-bit integer.  Lines of other files are not judged.  The original line,
    ``\\r`` included, is kept for reporting.
    """
    parsed = _parsed(lines).withColumn("want", F.lit(fields) if fields else expected_field_count())
    stripped = strip_trailing_cr(F.col("line"))
    reason = (
        F.when(stripped == "", F.lit("empty line"))
        .when(
            F.size("fields") != F.col("want"),
            F.format_string("expected %d fields, found %d", F.col("want"), F.size("fields")),
        )
        .when(F.col("values").isNull(), F.lit("field is not a 64-bit decimal integer"))
    )
    return (
        parsed.where(F.col("want").isNotNull())
        .select("file_name", "line_no", "line", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
