"""Mine collocations: phrases whose words stand together far more often than apart.

Each task indexes its texts by the Burrows-Wheeler transform of their word sequence. All occurrences of a phrase
form one interval of the sorted rows. One backward step for all intervals at once finds every left extension of
every phrase with its count; the right extensions of a phrase are the intervals of the next depth inside its own.
Counts are exact: tasks send their phrases to buckets, which add them up by the words themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sevcast.llm.text import text_slices
from sevcast.llm.tokens import block_count, by_bucket, byte_table, mixed, packed, split_words, unpacked, word_hashes

# Pieces end at punctuation and line ends; words within them at blanks.
PIECES = byte_table(b" \t", b".,;:!?\n\x0b\x0c\r")
UNKNOWN_LANGUAGE = "und"
COUNTS = "lang string, phrase string, n bigint"
# Text indexed at once. Its phrases take about twenty times as much memory.
SHARD_BYTES = 1 << 22


def phrase_counts(words: np.ndarray, most_words: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """For each length up to ``most_words``: the phrases (an array per word) and their counts.

    ``words`` are numbers from 1, with a 0 after each piece. Phrases that hold a 0 are left out.
    """
    # Rows are sorted by as many words as a phrase has before its last backward step.
    rank = words
    for shift in range(1, most_words - 1):
        rank = np.unique(rank * (words.max(initial=0) + 1) + np.roll(words, -shift), return_inverse=True)[1]
    order = np.argsort(rank, kind="stable")
    before = words[order - 1]
    # Row p continues to the left of row source[p]: the rank queries of a backward step, answered for all rows.
    source = np.argsort(before, kind="stable")
    first = before[source]
    new = np.diff(first, prepend=-1) != 0
    phrase = [first[new]]
    while True:
        starts = np.flatnonzero(new)
        real = np.logical_and.reduce([w > 0 for w in phrase])
        yield [w[real] for w in phrase], np.diff(starts, append=len(words))[real]
        if len(phrase) == most_words:
            return
        extended = (np.cumsum(new) - 1)[source]
        new = (np.diff(first, prepend=-1) != 0) | (np.diff(extended, prepend=-1) != 0)
        phrase = [first[new], *(w[extended[new]] for w in phrase)]


def count_texts(texts: pa.Array, most_words: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Phrases of one language's texts by bucket: the bytes of each phrase, all their bytes, and counts. The empty phrase counts all words."""
    found = split_words(texts, PIECES)
    if not len(found.codes):
        return
    yield 0, np.zeros(1, np.int32), np.zeros(0, np.uint8), np.array([len(found.codes)])
    ends = np.flatnonzero(np.diff(found.pieces, append=-1)) + 1
    hashes = word_hashes(found.known)
    for phrase, counts in phrase_counts(np.insert(found.codes + 1, ends, 0), most_words):
        spread = np.zeros(len(counts), np.uint64)
        for w in phrase:
            spread = mixed(spread + hashes[w - 1])
        for bucket, own in by_bucket((spread % np.uint64(buckets)).astype(np.int64)):
            words = [found.known.take(pa.array(w[own] - 1)) for w in phrase]
            joined = words[0] if len(phrase) == 1 else pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string()))
            yield bucket, pc.binary_length(joined).to_numpy().astype(np.int32), np.frombuffer(joined.buffers()[2], np.uint8), counts[own]


def count_shards(most_words: int, buckets: int, shard_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut a task's texts into shards of bounded size and count the phrases of each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_bytes):
            for lang in shard["lang"].unique().to_pylist():
                texts = shard.filter(pc.equal(shard["lang"], lang))["text"].combine_chunks()
                rows = [(bucket, lang, packed(*columns)) for bucket, *columns in count_texts(texts, most_words, buckets)]
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.string(), pa.binary()))], ["bucket", "lang", "counts"])

    return count


def shards(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[pa.Table]:
    """Runs of rows with about ``shard_bytes`` of text, across and within batches."""
    held, size = [], 0
    for batch in batches:
        start = 0
        for texts in text_slices(batch["text"], shard_bytes):
            part = batch.slice(start, len(texts))
            start, size = start + len(texts), size + (pc.sum(pc.binary_length(texts)).as_py() or 0)
            held.append(part)
            if size >= shard_bytes:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def add_up(least: int) -> Callable[[pa.Table], pa.Table]:
    """Sum the counts of one language and bucket over all shards. Of the phrases, only those with ``least`` occurrences stay."""
    def add(rows: pa.Table) -> pa.Table:
        lengths, text, counts = (np.concatenate(c) for c in zip(*(unpacked(d.as_py(), np.int32, np.uint8, np.int64) for d in rows["counts"])))
        offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        phrases = pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(offsets), pa.py_buffer(text))
        sums = pa.table({"phrase": phrases, "n": counts}).group_by("phrase").aggregate([("n", "sum")])
        sums = sums.filter(pc.or_(pc.greater_equal(sums["n_sum"], least), pc.equal(sums["phrase"], "")))
        return pa.table([pa.array([rows["lang"][0].as_py()] * len(sums), pa.string()), sums["phrase"].cast(pa.string()), sums["n_sum"]], ["lang", "phrase", "n"])

    return add


def mine_phrases(docs: DataFrame, most_words: int = 3, least: int = 10, absorbed_percent: int = 50, top: int = 2000,
                 shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (text, lang), by how much more often their parts stand together than apart.

    Columns: lang, rank (from 1), phrase, a (its occurrences), l and r (those of its two parts), n (words of the language)
    and score = floor(1000000 a^2 / (l r)) at the cut where that is lowest, ties to the earliest cut.
    Phrases have 2 to ``most_words`` lower-cased words of one piece and at least ``least`` occurrences. A phrase goes if
    a longer one holds it in at least ``absorbed_percent`` of its occurrences. Equal scores rank by occurrences, then by text.

    A null ``lang`` counts as "und"; null and empty texts have no words; repeated rows count each; other columns
    don't matter. A language without such phrases has no rows.
    """
    buckets = block_count(docs, shard_bytes)
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    shards_counted = texts.mapInArrow(count_shards(most_words, buckets, shard_bytes), "bucket int, lang string, counts binary")
    counts = (shards_counted.groupBy("bucket", "lang").applyInArrow(add_up(least), COUNTS)
              .withColumn("words", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))).checkpoint())
    phrases = counts.where("words > 1")

    # Every cut of a phrase, with the counts of both parts. Parts of a frequent phrase are frequent, so none is missing.
    cuts = (phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.expr("substring(phrase, length(first) + 2)")))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    exact = lambda c: F.col(c).cast("decimal(15,0)")
    score = F.expr("(1000000 * (x * x)) div (y * z)")
    scored = (cuts.withColumns({"x": exact("a"), "y": exact("l"), "z": exact("r")}).withColumn("score", score)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best")))

    # The most frequent longer phrase around each phrase.
    inner = F.expr("""flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1),
                      i -> array_join(slice(split(phrase, ' '), i, m), ' '))))""")
    longer = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a"))))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase"))
    totals = counts.where("words = 0").select("lang", "n")
    return (kept.withColumn("rank", place).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"))
