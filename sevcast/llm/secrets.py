"""Find credentials in text: by pattern, and by randomness where no pattern gives them away.

A token may be a key or just a word. Its encoding (hexadecimal, letters of one case or Base64) is inferred from its
characters, and a chi-squared statistic measures how evenly it uses that alphabet. For an ordinary word the
expected statistic and its spread follow from the letter frequencies of the corpus and the length of
the token, which gives the probability of a word looking that random. A second probability comes from the order of its
characters: in words each one depends on the one before, in keys it does not. Fisher's method combines the two.
Tokens that are even but ordered fail a runs test or a serial-correlation test. The Benjamini-Hochberg rule, applied per length
class, then bounds the share of ordinary tokens among those reported: short tokens need stronger evidence.
"""

from __future__ import annotations

import json
from math import log, pi, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sevcast.llm.spans import count_kind, in_order, listed, matches, no_spans, touches
from sevcast.llm.text import let, whole_text

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{12,}+={0,2}+"
# Shorter ones teach what ordinary tokens look like, in every language of the corpus.
TOKEN = CANDIDATE.replace("12", "4")
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Words, numbers and their combinations with hyphens and the like: the form of ordinary tokens.
PART = "(?:[A-Za-z][a-z]*+|[A-Z]++|[0-9]++)"
ORDINARY = f"^{PART}(?:[+/_-]++{PART})*+[0-9]*+$"
# Characters as the order test sees them: all digits alike, and all signs.
SYMBOLS = LETTERS + LETTERS.upper() + "0-"
# Occurrences that every character is given in advance, alone and after another one.
PRIOR = 10

# Share of ordinary tokens tolerated among those reported, per length class.
FALSE_SHARE = 0.01
# Runs and serial correlation of a random token stay within this many standard deviations.
MOST_ORDER = 3.0
# Upper ends of the length classes, and steps of -log10 p in which the evidence is counted.
LENGTH_CLASSES = (15, 19, 24, 32, 48, 96)
STEP = 0.05


def pattern_spans(text: Column) -> Column:
    """Spans of the kinds assign, access and hex, in order."""
    value = lambda s: F.regexp_extract(s["value"], ASSIGN, 1)
    return in_order(F.filter(matches(text, ASSIGN, "assign", 0), lambda s: F.length(value(s)) >= 6),
                    matches(text, ACCESS, "access", 1), matches(text, HEX, "hex", 2))


def candidate_spans(text: Column, base: Column) -> Column:
    """Tokens with a letter outside all pattern spans."""
    return F.filter(matches(text, CANDIDATE, "random", 3), lambda s: s["value"].rlike("[A-Za-z]") & ~touches(base, s["start"], s["end"]))


def symbol_pairs(token: Column) -> Column:
    """Number of every pair of neighbouring characters of ``token``, as ``SYMBOLS`` tells them apart."""
    one_case = F.when(token == F.upper(token), F.lower(token)).otherwise(token)
    plain = F.translate(F.rtrim(one_case, F.lit("=")), "123456789+/_", "000000000---")
    codes = F.transform(F.split(plain, ""), lambda c: F.instr(F.lit(SYMBOLS), c) - 1)
    return let(codes, lambda codes: F.transform(
        F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0))), lambda c, i: F.get(codes, i) * len(SYMBOLS) + c))


class OrdinaryTokens:
    """Statistics of the characters of ordinary tokens: a few thousand numbers, whatever the size of the corpus."""

    def __init__(self, every: DataFrame, tested: DataFrame):
        """``every`` token of the corpus and the long ones to be ``tested``, each once. Few tokens make for weak evidence."""
        ordinary = tested.where(F.col("token").rlike(ORDINARY))
        pairs = every.where(F.col("token").rlike(ORDINARY)).select(F.explode(symbol_pairs(F.col("token"))).alias("pair"))
        found = {r["pair"]: r["count"] for r in pairs.groupBy("pair").count().collect()}
        k = len(SYMBOLS)
        counts = [[found.get(a * k + b, 0) + PRIOR / k for b in range(k)] for a in range(k)]
        # How surprising each character is after the one before it.
        self.surprise = [-log(n / sum(row)) for row in counts for n in row]
        flat, total = [n for row in counts for n in row], sum(map(sum, counts))
        self.mean = sum(n * s for n, s in zip(flat, self.surprise)) / total
        self.variance = sum(n * (s - self.mean) ** 2 for n, s in zip(flat, self.surprise)) / total
        # Words of one language are more surprising throughout than those of another.
        self.between = ordinary.select(let(symbol_pairs(F.col("token")), lambda pairs: F.pow(self.excess(pairs), 2)
                                           - self.variance / F.size(pairs)).alias("x")).agg(F.greatest(F.avg("x"), F.lit(0.0))).first()[0] or 0.0
        # Sums of squares and cubes of letter shares, over a-z and over a-f.
        letters = [sum(row[b] + row[b + 26] for row in counts) + PRIOR for b in range(26)]
        self.moments = [sum((n / sum(own)) ** power for n in own) for own in (letters, letters[:6]) for power in (2, 3)]

    def excess(self, pairs: Column) -> Column:
        """How far the mean surprise of a token's pairs lies above that of ordinary tokens."""
        surprise = F.from_json(F.lit(json.dumps(self.surprise)), "array<double>")
        return F.aggregate(pairs, F.lit(0.0), lambda acc, pair: acc + F.get(surprise, pair)) / F.size(pairs) - self.mean


def upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal variable, within 0.3% (Borjesson and Sundberg's approximation)."""
    a = F.abs(z)
    tail = F.exp(-a * a / 2) / sqrt(2 * pi) / (0.661 * a + 0.339 * F.sqrt(a * a + 5.51))
    return F.when(z >= 0, tail).otherwise(1 - tail)


def disorder(token: Column, ordinary: OrdinaryTokens) -> Column:
    """-log10 of the probability that the characters of an ordinary token follow each other as surprisingly."""
    return let(symbol_pairs(token), lambda pairs: evidence_of(upper_tail(
        ordinary.excess(pairs) / F.sqrt(ordinary.variance / F.size(pairs) + ordinary.between))))


def evidence_of(probability: Column) -> Column:
    return -F.log10(F.greatest(probability, F.lit(1e-99)))


def randomness(token: Column, ordinary: OrdinaryTokens) -> Column:
    """-log10 of the probability that an ordinary token looks as random by both tests; 0 for ordered tokens."""
    def combined(even: Column, both: Column) -> Column:
        # Fisher's method for two probabilities with the product q: q (1 - ln q).
        return F.when(even == 0, 0.0).otherwise(F.greatest(F.lit(0.0), both - F.log10(1 + both * log(10))))

    return let(evenness(token, ordinary.moments), lambda even: let(even + disorder(token, ordinary), lambda both: combined(even, both)))


def evenness(token: Column, moments: list[float]) -> Column:
    """-log10 of the probability that an ordinary word uses its alphabet as evenly; 0 for ordered tokens."""
    is_hex, one_case = token.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), token.rlike("^(?:[a-z]+|[A-Z]+)$")
    symbols = F.when(is_hex | one_case, F.lower(token)).otherwise(F.translate(F.rtrim(token, F.lit("=")), "-_", "+/"))
    alphabet = F.when(is_hex, "0123456789abcdef").when(one_case, LETTERS).otherwise(BASE64)
    k = F.when(is_hex, 16.0).when(one_case, 26.0).otherwise(64.0)
    squares, cubes = (F.when(is_hex, moments[2 + i]).otherwise(moments[i]) for i in (0, 1))

    def tested(text: Column) -> Column:
        return let(F.split(text, ""), lambda chars: let(
            F.transform(chars, lambda c: F.instr(alphabet, c).cast("double")),
            lambda values: evidence(text, chars, values)))

    def evidence(text: Column, chars: Column, values: Column) -> Column:
        n = F.size(chars).cast("double")
        total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda acc, x: acc + x)
        counts = F.transform(F.array_distinct(chars), lambda c: F.length(text) - F.length(F.replace(text, c, F.lit(""))))
        uneven = k / n * total(F.transform(counts, lambda o: (o * o).cast("double"))) - n
        expected = k * (1 + (n - 1) * squares) - n
        spread = k / n * F.sqrt(2 * n * (n - 1) * (squares + 2 * (n - 2) * cubes - (2 * n - 3) * squares * squares))
        # Runs of symbols from the same half of the alphabet.
        high = total(F.transform(values, lambda v: F.when(v > k / 2, 1.0).otherwise(0.0)))
        runs = 1 + total(F.transform(values, lambda v, i: F.when((F.get(values, i - 1) > k / 2) != (v > k / 2), 1.0).otherwise(0.0)))
        mean_runs = 2 * high * (n - high) / n + 1
        runs_z = F.try_divide(runs - mean_runs, F.sqrt((mean_runs - 1) * (mean_runs - 2) / (n - 1)))
        mean = total(values) / n
        covariance = total(F.transform(values, lambda v, i: F.coalesce((v - mean) * (F.get(values, i - 1) - mean), F.lit(0.0))))
        serial_z = F.try_divide(covariance, total(F.transform(values, lambda v: (v - mean) * (v - mean)))) * F.sqrt(n)
        in_order = lambda z: F.coalesce(F.abs(z) > MOST_ORDER, F.lit(True))
        return F.when(in_order(runs_z) | in_order(serial_z), 0.0).otherwise(
            evidence_of(upper_tail((expected - uneven) / spread)))

    return let(symbols, tested)


def length_class(token: Column) -> Column:
    return sum(((F.length(token) > n).cast("int") for n in LENGTH_CLASSES), F.lit(0))


def evidence_needed(tested: DataFrame, false_share: float) -> dict[int, float]:
    """Benjamini-Hochberg threshold of -log10 p per length class of ``tested`` (class, evidence).

    Evidence is counted in steps, rounded down, so a class has at most 2,000 counts, whatever the
    number of tokens.
    """
    steps = tested.groupBy("class", F.floor(F.col("evidence") / STEP).alias("step")).count().collect()
    needed = {}
    for own in {r["class"] for r in steps}:
        counts = sorted(((r["step"], r["count"]) for r in steps if r["class"] == own), reverse=True)
        tokens, above = sum(n for _, n in counts), 0
        for step, n in counts:
            above += n
            if 10 ** (-step * STEP) * tokens <= false_share * above:
                needed[own] = step * STEP
    return needed


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """doc_id, ``base`` (pattern) and ``random`` spans of every row of ``docs`` (doc_id, text).

    Null and empty texts have no spans. Repeated ids are told apart by their text; repeated rows get the
    same spans.
    """
    text = whole_text(F.col("text"))
    found = docs.select("doc_id", F.xxhash64("text").alias("tie"), text.alias("text"), pattern_spans(text).alias("base"))
    found = found.select("doc_id", "tie", "base", candidate_spans(F.col("text"), F.col("base")).alias("long")).checkpoint()
    places = found.select("doc_id", "tie", F.explode("long").alias("span"))
    # Each different token is tested once, however often it occurs.
    tokens = places.select(F.col("span.value").alias("token")).distinct().checkpoint()
    every = docs.select(F.explode(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))).alias("token")).distinct()
    tested = tokens.select("token", length_class(F.col("token")).alias("class"),
                           randomness(F.col("token"), OrdinaryTokens(every, tokens)).alias("evidence")).checkpoint()
    needed = evidence_needed(tested, false_share)
    enough = F.lit(False)
    for own, least in needed.items():
        enough = enough | ((F.col("class") == own) & (F.floor(F.col("evidence") / STEP) * STEP >= least))
    secret = tested.where(enough).select("token")
    extra = (places.distinct().join(secret, F.col("span.value") == F.col("token"), "left_semi")
             .groupBy("doc_id", "tie").agg(F.sort_array(F.collect_list("span")).alias("random")))
    right = extra.select(F.col("doc_id").alias("id"), F.col("tie").alias("id_tie"), "random")
    return found.join(right, found["doc_id"].eqNullSafe(right["id"]) & (found["tie"] == right["id_tie"]), "left").select(
        "doc_id", "tie", "base", F.coalesce("random", no_spans()).alias("random"))


def span_digest(found: DataFrame) -> DataFrame:
    """Counts per kind, the digest of the pattern spans and the list of all spans."""
    return found.select("doc_id", *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(in_order(F.col("base"), F.col("random"))).alias("spans"))
