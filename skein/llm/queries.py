"""Named jobs over a folder of tables: ``documents``, ``labels``, ``pages``, ``benchmark`` and ``conversations``.

Each takes a session and the folder and returns one row per document, page,
finding or view.  Tokenizer files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import (
    byte_pairs,
    chat,
    contamination,
    credentials,
    host_reputation,
    language,
    line_frequency,
    near_duplicates,
    personal_data,
    quality,
    ranked_search,
)
from skein.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
#: Words in a run and differing bits at which documents count as near duplicates.
SHINGLE_WORDS, MOST_BITS = 4, 4
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _fold(doc_id: str, folds: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, root, "documents")
    coded = docs.select("doc_id", byte_pairs.encode_and_decode(F.col("text"), tokenizer_file()).alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document, and of words that reveal it."""
    found = personal_data.personal_data(read_table(spark, root, "documents"))
    listed = lambda kind, spans: F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))
    base = F.concat(*(listed(k, k) for k in personal_data.KINDS))
    return found.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in personal_data.KINDS),
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(base, listed("term", "terms")), ",").alias("spans"),
    )


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return contamination.overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def dialogue_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every dialogue as each of its participants sees it."""
    return chat.rotate_perspectives(read_table(spark, root, "conversations"))


def line_frequency_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, and a digest of its text without frequent lines."""
    judged = line_frequency.judge(read_table(spark, root, "documents"))
    return judged.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).drop("text")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for every page's url, by rule or by the reputation of its host, which depends on the text of its pages."""
    pages = read_table(spark, root, "pages")
    return host_reputation.judge_urls(pages, URL_RULES, host_reputation.content_outcomes(pages))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by rules learnt from four fifths of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = quality.train(docs, labels.where(_fold("doc_id", 5) != 0))
    return quality.score(docs, model).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    groups = near_duplicates.near_duplicate_components(read_table(spark, root, "documents"), SHINGLE_WORDS, MOST_BITS)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    model = language.train(docs.where(_fold("doc_id", 3) != 1))
    guess = language.predict(F.col("text"), model)
    return docs.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), guess.alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score")
    )


def credential_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of secrets in every document, and of the parts that make a credential together."""
    found = read_table(spark, root, "documents").select("doc_id", credentials.find_credentials(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    named = F.filter("found", lambda s: s["kind"].isin(*credentials.NAMED))
    return found.select(
        "doc_id",
        *(F.size(F.filter("found.kind", _equals(k))).cast("long").alias(f"n_{k}") for k in credentials.NAMED),
        F.sha2(listed(named).cast("binary"), 256).alias("base_sha256"),
        listed("found").alias("spans"),
    )


def _equals(kind: str):
    return lambda k: k == kind


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
