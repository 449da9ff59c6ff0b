"""Quality rules: text statistics with fixed limits, then a likelihood test against trusted text.

A document's hashed words and word pairs are drawn from one of two multinomials: that of documents
people have labelled as good, or that of the whole raw corpus. The mean log-likelihood ratio per
n-gram says which of them explains the document better. The less trusted text there is, the more n-grams of a
good document are missing from it and the lower its ratio. So every document, labelled or not, is judged by
trusted text from other folds than its own, and the ratios that good documents reach this way set the threshold.
All labelled documents count. Folds follow hashes of the ids, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sevcast.llm.text import let, unused_name, whole_text, words

# Hash buckets of words and word pairs; both multinomials are one row of this many numbers.
BUCKETS = 1 << 14
# Parts of the trusted documents, each left out when documents of the same fold are judged.
FOLDS = 8
# Share of the trusted documents that may be labelled wrongly and don't lower the threshold.
WRONG_LABELS = 0.001
# Room below the trusted documents' ratios that one of them alone would leave; n of them leave an n-th of it.
ROOM = 1.0
# Ranks of ratios are exact up to half as many documents, and beyond that off by one in so many at most.
RANK_ACCURACY = 1_000_000
MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"
# Bits that hold the place of a window in its text.
LOWER_BITS = (1 << 28) - 1


def repeated_starts(hashes: Column) -> Column:
    """Places, in order, of the numbers that occur at least twice in the array."""
    place = lambda x: x.bitwiseAND(LOWER_BITS)
    # The upper bits with the place below them: sorting plain numbers brings equal ones near each other.
    marked = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(~LOWER_BITS).bitwiseOR(i.cast("bigint"))))
    alike = lambda x, y: F.coalesce(x.bitwiseXOR(y).between(0, LOWER_BITS), F.lit(False))
    same = lambda x, y: F.coalesce(x["hash"] == y["hash"], F.lit(False))

    def exact(maybe: Column) -> Column:
        # Different numbers can share the upper bits, so these few are sorted again by their whole value.
        whole = F.sort_array(F.transform(maybe, lambda x: F.struct(F.get(hashes, place(x).cast("int")).alias("hash"), place(x).alias("at"))))
        return let(whole, lambda rows: F.sort_array(F.transform(
            F.filter(rows, lambda x, i: same(x, F.get(rows, i + 1)) | same(x, F.get(rows, i - 1))), lambda x: x["at"])))

    return let(marked, lambda ordered: exact(F.filter(
        ordered, lambda x, i: alike(x, F.get(ordered, i + 1)) | alike(x, F.get(ordered, i - 1)))))


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """Number of words inside ``width``-word windows that occur at least twice in the array."""
    def covered(starts: Column) -> Column:
        zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-width).cast("bigint").alias("last"))
        return F.aggregate(starts, zero, lambda acc, at: F.struct(
            (acc["n"] + F.least(F.lit(width).cast("bigint"), at - acc["last"])).alias("n"), at.alias("last")), lambda acc: acc["n"])

    starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - width, F.lit(0)))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(width)]))
    return F.when(F.size(tokens) <= width, F.lit(0).cast("bigint")).otherwise(let(hashes, lambda hashes: covered(repeated_starts(hashes))))


def symbol_count(text: Column) -> Column:
    return F.length(F.regexp_replace(whole_text(text), f"[^{SYMBOLS}]+", "")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(whole_text(text), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def ngram_buckets(tokens: Column) -> Column:
    """Hash bucket of every word, then of every pair of neighbouring words."""
    return F.concat(
        F.transform(tokens, lambda w: F.pmod(F.hash(w), F.lit(BUCKETS))),
        F.transform(F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))),
                    lambda w, i: F.pmod(F.hash(F.get(tokens, i), w), F.lit(BUCKETS))))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled good and not toxic."""
    return labels.where((F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)).select("doc_id").distinct()


def labelled_ids(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled good or junk, with the column ``good``."""
    junk = labels.where(F.col("quality") == 0).select("doc_id").distinct()
    return trusted_ids(labels).withColumn("good", F.lit(True)).union(junk.withColumn("good", F.lit(False)))


def fold_of(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit("fold")), F.lit(FOLDS)).cast("int")


def bucket_weights(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row with an array per fold: per bucket, log of its share in the other folds' trusted text over its share in all text.

    The trusted counts are smoothed towards the raw corpus with one count per bucket on average, so
    a bucket without evidence weighs nothing.
    """
    # Labels may be too many to send to every task, so documents move to them, as bucket numbers of two bytes instead of texts.
    # The hint keeps one plan for few and many labels; its disk use grows with the documents only.
    grams = docs.select("doc_id", let(words(F.col("text")), ngram_buckets).cast("array<smallint>").alias("buckets"))
    trusted = trusted_ids(labels).withColumn("trusted", F.lit(True)).hint("merge")
    # Rows without a fold are text that nobody trusts.
    fold = F.when(F.col("trusted"), fold_of(F.col("doc_id")))
    found = grams.join(trusted, "doc_id", "left").select(fold.alias("fold"), F.explode("buckets").alias("bucket"))
    every = docs.sparkSession.range(BUCKETS).select(F.lit(None).cast("int").alias("fold"), F.col("id").cast("int").alias("bucket"))
    others = [F.coalesce(F.sum(F.when(F.col("fold") != f, F.col("count"))), F.lit(0)).alias(f"good_{f}") for f in range(FOLDS)]
    counts = found.union(every).groupBy("bucket", "fold").count().groupBy("bucket").agg(F.sum("count").alias("n"), *others)
    rows = counts.agg(F.sort_array(F.collect_list(F.struct(*counts.columns))).alias("rows"), F.sum("n").alias("total"),
                      *[F.sum(f"good_{f}").alias(f"total_{f}") for f in range(FOLDS)])

    def weights(f: int) -> Column:
        raw = lambda x: x["n"] / F.col("total")
        return F.transform("rows", lambda x: F.log(
            (x[f"good_{f}"] + BUCKETS * raw(x)) / (F.col(f"total_{f}") + F.lit(BUCKETS)) / raw(x)))

    return rows.select(F.array(*[weights(f) for f in range(FOLDS)]).alias("weights"))


def text_figures(doc_id: Column, text: Column, weights: Column) -> Column:
    """Struct of n_words, word_chars, n_repeat_words, ratio and base_failed, given the result of ``bucket_weights``."""
    def ratio(tokens: Column) -> Column:
        total = let(F.get(weights, fold_of(doc_id)), lambda own: F.aggregate(
            ngram_buckets(tokens), F.lit(0.0), lambda acc, b: acc + F.get(own, b)))
        return F.coalesce(F.try_divide(total, F.size(tokens) * 2 - 1), F.lit(0.0))

    def limits(found: Column) -> Column:
        failed = (found["n_words"] < MIN_WORDS) | (found["n_repeat_words"] * 100 > found["n_words"] * 50)
        return F.struct(*[found[c].alias(c) for c in ("n_words", "word_chars", "n_repeat_words", "ratio")], failed.alias("base_failed"))

    return let(words(text), lambda tokens: let(F.struct(
        F.size(tokens).cast("long").alias("n_words"), F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
        repeated_window_words(tokens).alias("n_repeat_words"), ratio(tokens).alias("ratio")), limits))


def lowest_ratio(docs: DataFrame, labels: DataFrame, weights: DataFrame) -> DataFrame:
    """One row with the ratio from which a document counts as good; null without trusted documents.

    It lies below the trusted documents' lowest ratio: half-way to the next labelled junk, but no further than
    the lowest ratio is from their median, and a little more the fewer there are.
    """
    weighted = docs.select("doc_id", "text").withColumn("weights", weights.scalar())
    # One expression: a filter on the fixed limits would compute the figures again.
    ratio = let(text_figures(F.col("doc_id"), F.col("text"), F.col("weights")), lambda x: F.when(~x["base_failed"], x["ratio"]))
    # All documents get their ratio before the join, which then moves numbers instead of texts.
    known = weighted.select("doc_id", ratio.alias("ratio")).join(labelled_ids(labels), "doc_id")
    ratios = known.groupBy("doc_id", "good").agg(F.min("ratio").alias("ratio")).checkpoint()
    # The ratio above a share of the others: ranks count from the top, as the function returns the value that ends a share.
    above = lambda share: -F.percentile_approx(-F.col("ratio"), 1 - share, RANK_ACCURACY)
    ends = ratios.where(F.col("good")).agg(above(WRONG_LABELS).alias("low"), above(0.5).alias("middle"), F.count("ratio").alias("n"))
    next_junk = F.max(F.when(~F.col("good") & (F.col("ratio") < F.col("low")), F.col("ratio")))
    found = ratios.crossJoin(F.broadcast(ends)).agg(
        next_junk.alias("junk"), *[F.first(c).alias(c) for c in ("low", "middle", "n")])
    return found.select(F.when(F.col("n") > 0, F.greatest(
        2 * F.col("low") - F.col("middle") - ROOM / F.col("n"), (F.col("low") + F.col("junk")) / 2)).alias("lowest"))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with one more column, the struct named by ``verdict_column``.

    Its fields are n_words, word_chars, n_repeat_words, ratio (mean log-likelihood ratio per n-gram, 0 for a
    text without words), base_failed and kept. Null and empty texts have no words and fail. Repeated
    rows are judged alike, and both count in the corpus. Without any trusted document there is nothing to compare with, and
    the fixed limits alone decide.
    """
    weights, lowest = unused_name(docs, "bucket_weights"), unused_name(docs, "lowest_ratio")
    learned = bucket_weights(docs, labels).checkpoint()

    def verdict(found: Column) -> Column:
        good = F.coalesce(found["ratio"] >= F.col(lowest), F.lit(True))
        return F.struct(*[found[c].alias(c) for c in ("n_words", "word_chars", "n_repeat_words", "ratio", "base_failed")],
                        (~found["base_failed"] & good).alias("kept"))

    # One expression, so that a filter on the verdict computes it once.
    weighted = docs.withColumn(weights, learned.scalar()).withColumn(lowest, lowest_ratio(docs, labels, learned).scalar())
    figures = text_figures(F.col("doc_id"), F.col("text"), F.col(weights))
    return weighted.withColumn(verdict_column(docs), let(figures, verdict)).drop(weights, lowest)


def verdict_column(docs: DataFrame) -> str:
    return unused_name(docs, "quality_verdict")
