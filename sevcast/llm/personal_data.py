"""Sanitise personal data, and the terms that would still give it away.

Addresses, card and phone numbers are found by pattern. Removing them is not enough if a word in the same documents
occurs hardly anywhere else: whoever knows the word can look the person up. How much a term t
reveals about an entity e is their pointwise mutual information relative to the information content of e,
PMI(e, t) / IC(e) = 1 + log p(e | t) / IC(e), with probabilities estimated from the whole corpus. It nears 1 if the term
only occurs together with the entity. Terms above one threshold are generalised, above a higher one removed.

Every term of every document with an entity is judged. Half the words of a corpus occur only once, so sharing one text
with an entity says nothing: p(e | t) is how likely the *other* texts with the term hold the entity, smoothed
towards p(e). A name that two texts share with one address reveals it; a word in one text alone does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sevcast.llm.spans import count_kind, digits, in_order, listed, matches, no_spans, redact
from sevcast.llm.text import let, whole_text

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM = r"\p{L}[\p{L}\p{M}]*+"

# Weight, in texts, of the chance p(e) in the smoothed estimate of p(e | t).
PRIOR = 0.25
GENERALISE_FROM, REMOVE_FROM = 0.9, 0.97


def passes_luhn(value: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits(value)), ""), lambda d, i: d.cast("int") * (i % 2 + 1))
    return F.aggregate(doubled, F.lit(0), lambda acc, d: acc + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def personal_spans(text: Column) -> Column:
    """Spans of the kinds email, ip, card and phone, in order."""
    size = lambda s: F.length(digits(s["value"]))
    found = lambda text: in_order(
        F.when(text.contains("@"), matches(text, EMAIL, "email", 0)).otherwise(no_spans()),
        F.when(text.rlike("[0-9]"), F.concat(
            F.filter(matches(text, IP, "ip", 1), lambda s: s["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
            F.filter(matches(text, CARD, "card", 2),
                     lambda s: F.when(size(s).between(14, 19), passes_luhn(s["value"])).otherwise(False)),
            F.filter(matches(text, PHONE, "phone", 3), lambda s: size(s).between(10, 15)))).otherwise(no_spans()))
    return let(whole_text(text), found)


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` with blanks in place of every span, so that all other words keep their places."""
    return redact(text, spans, lambda s: F.repeat(F.lit(" "), s["end"] - s["start"]))


def revealing_terms(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """tie, term and its highest disclosure, for all terms at or above the lower threshold.

    ``texts`` has one row per different text with entities: tie, n_copies, entities and rest (the text without them).
    """
    entity = texts.select("tie", "n_copies", F.explode("entities").alias("entity"))
    n_docs = docs.select(F.count("*")).scalar()
    held = entity.groupBy("entity").agg(F.sum("n_copies").alias("n_entity"))
    # Even a term that only occurs with the entity is too frequent to reach the threshold beyond this number.
    held = held.withColumn("n_docs", n_docs).withColumn(
        "most", F.pow("n_entity", F.lit(GENERALISE_FROM)) * F.pow(F.col("n_docs") + 1, F.lit(1 - GENERALISE_FROM)) + 1e-6)
    own_words = lambda text: F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))
    terms = (docs.select(F.explode(own_words(whole_text(F.col("text")))).alias("term")).groupBy("term")
             .agg(F.count("*").alias("n_term")).where(F.col("n_term") > 1))
    rare = texts.select("tie", F.explode(own_words(F.col("rest"))).alias("term")).join(terms, "term")
    pairs = entity.join(held, "entity").join(rare, "tie").where(F.col("n_term") <= F.col("most")).checkpoint()
    together = pairs.groupBy("entity", "term").agg(F.sum("n_copies").alias("n_both"), F.count("*").alias("n_texts"),
                                                   *[F.first(c).alias(c) for c in ("n_term", "n_entity", "n_docs")])
    chance = F.least(F.lit(1.0), F.col("n_entity") / (F.col("n_docs") + 1))
    known = (F.least(F.lit(1.0), F.col("n_both") / F.col("n_term"))
             * (F.col("n_texts") - 1 + PRIOR * chance) / (F.col("n_texts") - 1 + PRIOR))
    revealing = together.select("entity", "term", (1 - F.log(known) / F.log(chance)).alias("disclosure")).where(
        F.col("disclosure") >= GENERALISE_FROM)
    return pairs.join(revealing, ["entity", "term"]).groupBy("tie", "term").agg(F.max("disclosure").alias("disclosure"))


def find_disclosures(docs: DataFrame) -> DataFrame:
    """doc_id, tie, ``base`` and ``revealing`` spans of every row of ``docs`` (doc_id, text).

    Revealing spans have the kind ``generalise`` or ``remove`` and mark every occurrence of a revealing term in the texts
    that hold its entity. ``tie`` is a hash of the text; rows with the same text get the same spans, and copies of one text are
    no further evidence. Null and empty texts have no spans.
    """
    found = docs.select("doc_id", F.xxhash64("text").alias("tie"), "text", personal_spans(F.col("text")).alias("base"))
    rest = F.when(F.size("base") > 0, without_spans(F.col("text"), F.col("base")))
    found = found.select("doc_id", "tie", "base", rest.alias("rest")).checkpoint()
    entities = F.array_distinct(F.transform("base", lambda s: s["value"]))
    held = found.where("rest is not null")
    texts = held.dropDuplicates(["tie"]).select("tie", entities.alias("entities"), "rest").join(
        held.groupBy("tie").agg(F.count("*").alias("n_copies")), "tie").checkpoint()
    marked = revealing_terms(docs, texts).checkpoint()
    places = texts.join(marked, "tie", "left_semi").select("tie", F.explode(matches(F.col("rest"), TERM, "term", 4)).alias("at"))
    places = places.select("tie", "at", F.lower("at.value").alias("term")).join(marked, ["tie", "term"])
    removed = F.col("disclosure") >= REMOVE_FROM
    span = F.struct("at.start", F.when(removed, 5).otherwise(4).alias("kind_no"), "at.end",
                    F.when(removed, "remove").otherwise("generalise").alias("kind"), F.col("term").alias("value"))
    extra = places.groupBy("tie").agg(F.sort_array(F.collect_list(span)).alias("revealing"))
    return found.join(extra, "tie", "left").select("doc_id", "tie", "base", F.coalesce("revealing", no_spans()).alias("revealing"))


def sanitise(docs: DataFrame) -> DataFrame:
    """doc_id and text of every distinct row, with personal data and generalised terms replaced by their kind."""
    spans = find_disclosures(docs).dropDuplicates(["doc_id", "tie"]).withColumnRenamed("doc_id", "id")
    shown = lambda s: F.when(s["kind"] == "remove", "").when(s["kind"] == "generalise", "[term]").otherwise(
        F.concat(F.lit("["), s["kind"], F.lit("]")))
    same = docs["doc_id"].eqNullSafe(spans["id"]) & (F.xxhash64(docs["text"]) == spans["tie"])
    return docs.join(spans, same).select("doc_id", redact(F.col("text"), in_order(F.col("base"), F.col("revealing")), shown).alias("text"))


def span_digest(found: DataFrame) -> DataFrame:
    """Counts per kind, the digest of the pattern spans and the list of all spans."""
    return found.select("doc_id", *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(in_order(F.col("base"), F.col("revealing"))).alias("spans"))
