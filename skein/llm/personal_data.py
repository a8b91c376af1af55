"""Finding personal data, and the words around it that give it away.

Emails, IP addresses, card and phone numbers are found by pattern.  A word that
stands near such an entity, and hardly anywhere else in the corpus, reveals the
entity even after it has been masked.  So does a word that gives away its group:
the domain of an email, the network of an address, the issuer of a card or
the area of a phone number.  How much a word reveals is measured as pointwise
mutual information, as a share of the information that the entity itself carries:
1 means that the word occurs only together with it.  Few common documents
prove little, so the share is smoothed towards 0.  Words above one threshold are
generalised, above a second one removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.sizes import broadcast_if_small
from skein.session import checkpoint_root

#: A match starts where a run of its first characters starts, or where the match
#: before it ended; possessive repeats keep the search linear on long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
TERM = r"\p{L}{4,}+"
#: Characters on each side of an entity in which words count as near it.
NEAR = 60
#: What values of one group have in common.
GROUPS = {"email": r"@.*", "ip": r"^[0-9]+\.[0-9]+\.", "card": r"^([0-9][\x20-]?){6}", "phone": r"^\+([^0-9]*[0-9]){4}"}
SPANS = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str | Column) -> Column:
    """``array<struct<start, end, value>>`` of all matches, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    start = lambda acc, x: acc["at"] + x["gap"]
    placed = F.aggregate(
        F.slice(F.arrays_zip(gaps.alias("gap"), found.alias("value")), F.lit(1), F.size(found)),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda acc, x: F.struct(
            (start(acc, x) + F.char_length(x["value"])).alias("at"),
            F.array_append(
                acc["spans"],
                F.struct(start(acc, x).alias("start"), (start(acc, x) + F.char_length(x["value"])).alias("end"), x["value"].alias("value")),
            ).alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    return F.when(F.regexp_like(text, F.lit(pattern)), placed).otherwise(F.array().cast(SPANS))


def passes_luhn(digits: Column) -> Column:
    """Does a string of digits end in the right check digit?"""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.char_length(digits) - i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.char_length(digits) - 1), F.lit(0), add) % 10 == 0


def _small_part(part: Column) -> Column:
    number = F.ltrim(part, F.lit("0"))
    return (F.char_length(number) < 3) | ((F.char_length(number) == 3) & (number <= "255"))


def entities(text: Column, kind: str) -> Column:
    """The matches of a kind that hold as such: IP parts up to 255, card numbers with check digit, lengths."""
    digits = lambda x: F.regexp_replace(x["value"], "[^0-9]", "")
    keeps = {
        "email": None,
        "ip": lambda x: F.forall(F.split(x["value"], r"\."), _small_part),
        "card": lambda x: F.char_length(digits(x)).between(13, 19) & passes_luhn(digits(x)),
        "phone": lambda x: F.char_length(digits(x)).between(9, 15),
    }[kind]
    found = matches(text, PATTERNS[kind])
    return F.filter(found, keeps) if keeps else found


def find_entities(docs: DataFrame) -> DataFrame:
    """``doc_id`` and one array of spans for each kind, for every document; null texts have none."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", *(entities(text, kind).alias(kind) for kind in KINDS))


def _entities_of(kind: str):
    """A function of one span: its value and its group; a second parameter would be given the span's index."""
    group = lambda m: F.regexp_extract(m["value"], GROUPS[kind], 0)
    return lambda m: F.array(F.xxhash64(F.lit(kind), m["value"]), F.xxhash64(F.lit(f"{kind} group"), F.lower(group(m))))


def _terms_beside(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``(doc_id, entity, term, start, end)`` of each word near an entity; words cut by the window's edge are left out."""
    mentions = reduce(
        DataFrame.unionByName,
        (found.where(F.size(k) > 0).select("doc_id", F.explode(k).alias("m")).withColumn("entities", _entities_of(k)(F.col("m"))) for k in KINDS),
    ).groupBy("doc_id").agg(F.collect_list(F.struct("entities", "m.start", "m.end")).alias("mentions"))
    texts = docs.select("doc_id", "text").join(broadcast_if_small(mentions.checkpoint(), 24 + 40 * F.size("mentions")), "doc_id")
    sides = texts.select("doc_id", "text", F.explode("mentions").alias("m")).select(
        "doc_id",
        "m.entities",
        F.explode(
            F.array(
                F.struct(F.greatest(F.col("m.start") - NEAR, F.lit(0)).alias("at"), F.col("m.start").alias("to")),
                F.struct(F.col("m.end").alias("at"), F.least(F.col("m.end") + NEAR, F.char_length("text")).alias("to")),
            )
        ).alias("side"),
        F.char_length("text").alias("length"),
        F.substring("text", F.col("side.at") + 1, F.col("side.to") - F.col("side.at")).alias("window"),
    )
    whole = ((F.col("t.start") > 0) | (F.col("side.at") == 0)) & ((F.col("t.end") < F.col("side.to") - F.col("side.at")) | (F.col("side.to") == F.col("length")))
    return (
        sides.select("*", F.explode(matches(F.col("window"), TERM)).alias("t"))
        .where(whole)
        .select(
            "doc_id", F.explode("entities").alias("entity"), F.lower("t.value").alias("term"), (F.col("side.at") + F.col("t.start")).alias("start"), (F.col("side.at") + F.col("t.end")).alias("end")
        )
    )


def revealing_terms(docs: DataFrame, found: DataFrame, least_docs: int = 2, generalise_at: float = 0.6, remove_at: float = 0.9) -> DataFrame:
    """``(doc_id, terms)``: spans of words that reveal an entity, with ``action`` generalise or remove.

    A word must stand near the entity in ``least_docs`` documents; in ``n`` of them,
    its share of the entity's information is multiplied by ``n / (n + 1/3)``.  It is then
    marked wherever it stands in any document that holds the entity.
    Frequencies are numbers of documents, counted over the whole corpus.
    """
    beside = _terms_beside(found, docs).checkpoint()
    together = beside.groupBy("entity", "term").agg(F.count_distinct("doc_id").alias("both")).where(F.col("both") >= least_docs).checkpoint()
    candidates = broadcast_if_small(together.select("term").distinct().checkpoint())
    words = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term"))
    term_docs = words.groupBy("term").agg(F.count("*").alias("with_term")).join(candidates, "term")
    mentioned = reduce(
        DataFrame.unionByName,
        (found.select("doc_id", F.explode(F.array_distinct(F.flatten(F.transform(k, _entities_of(k))))).alias("entity")) for k in KINDS),
    )
    entity_docs = mentioned.groupBy("entity").agg(F.count("*").alias("with_entity"))
    n = F.lit(float(docs.count()))
    shared = F.log2(n * F.col("both") / (F.col("with_term") * F.col("with_entity"))) * F.col("both") / (F.col("both") + 1 / 3)
    disclosed = F.when(F.col("with_entity") < n, shared / F.log2(n / F.col("with_entity"))).otherwise(0.0)
    flagged = (
        together.join(term_docs, "term")
        .join(entity_docs, "entity")
        .where(disclosed >= generalise_at)
        .select("entity", "term", F.when(disclosed >= remove_at, "remove").otherwise("generalise").alias("action"))
    )
    marked = (
        mentioned.join(flagged, "entity")
        .groupBy("doc_id", "term")
        .agg(F.max("action").alias("action"))
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("term", "action"))).alias("actions"))
        .checkpoint()
    )
    texts = docs.select("doc_id", "text").join(broadcast_if_small(marked, 16 + 40 * F.size("actions")), "doc_id")
    spelt = F.filter(F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))), lambda w: F.map_contains_key("actions", F.lower(w)))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("spelt", "|"), F.lit(r")(?!\p{L})"))
    return (
        texts.withColumn("spelt", spelt)
        .where(F.size("spelt") > 0)
        .select(
            "doc_id",
            F.transform(
                matches(F.col("text"), pattern),
                lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.try_element_at("actions", F.lower(m["value"])).alias("action")),
            ).alias("terms"),
        )
    )


def personal_data(docs: DataFrame, **thresholds) -> DataFrame:
    """Spans of every document: ``doc_id``, one array for each kind, and ``terms`` that reveal them."""
    checkpoint_root(docs.sparkSession)
    found = find_entities(docs).checkpoint()
    joined = found.join(revealing_terms(docs, found, **thresholds), "doc_id", "left")
    # A word inside an entity is masked with it.
    apart = lambda t: ~F.exists(F.concat(*KINDS), lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"]))
    return joined.withColumn("terms", F.coalesce(F.filter("terms", apart), F.array().cast("array<struct<start:int,end:int,action:string>>")))


def _mask_of(kind: str):
    return lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{kind.upper()}]").alias("by"))


def sanitised(text: Column) -> Column:
    """``text`` with entities replaced by their kind, revealing words generalised to ``[WORD]`` or cut.

    Expects the columns of ``personal_data`` beside it.  Where spans overlap, the first one counts.
    """
    marks = F.array_sort(
        F.concat(
            *(F.transform(k, _mask_of(k)) for k in KINDS),
            F.transform("terms", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.when(s["action"] == "remove", "").otherwise("[WORD]").alias("by"))),
        )
    )
    merged = F.aggregate(
        marks,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda acc, s: F.when(s["start"] < acc["at"], acc).otherwise(
            F.struct(
                s["end"].alias("at"),
                F.concat(acc["parts"], F.array(F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), s["by"])).alias("parts"),
            )
        ),
        lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.char_length(text))),
    )
    return F.when(F.size(marks) > 0, merged).otherwise(text)
