"""Near-duplicate documents: SimHash fingerprints linked at a small bit distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.hamming import near_groups
from skein.llm.simhash import document_fingerprint
from skein.session import checkpoint_root


def near_duplicate_components(docs: DataFrame, words: int, most_bits: int) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``fingerprint`` is the 64-bit SimHash, as a signed number, over runs of
    ``words`` words of the lower-cased text; documents without words have 0.
    ``component_id`` is the smallest ``doc_id`` that can be reached over steps
    of at most ``most_bits`` differing bits.  Copies share a fingerprint, so
    only different fingerprints are compared.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select("doc_id", document_fingerprint(words)("text").alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    # The first document of each fingerprint stands for it, so a group's smallest member is its name.
    groups = near_groups(distinct.select(F.col("first_doc").alias("id"), F.col("fingerprint").alias("print")), most_bits)
    named = distinct.join(groups.withColumnRenamed("id", "first_doc"), "first_doc", "left").select("fingerprint", F.coalesce("component", "first_doc").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_group(docs: DataFrame, words: int, most_bits: int) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near duplicates."""
    groups = near_duplicate_components(docs, words, most_bits)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
