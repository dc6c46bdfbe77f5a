"""Finds secrets in texts: known forms, and strings that look random.

Known forms are assignments to password-like names, access key ids and long
hexadecimal strings.  Beyond them, every long unbroken string of an encoding's
characters is tested for randomness:

* Its encoding (hexadecimal, base 32, letters with digits or base 64) is inferred
  from its letters.
* It must pass as random: a chi-squared test of uniform use of the alphabet, a
  test of the number of runs above and below the alphabet's middle, and one of
  serial correlation.
* It must not pass as ordinary text, which repeats letters and rarely changes
  between letters, capitals and digits.  The bounds on these chances shrink
  with the string's length, so short strings need stronger signs.  Strings are
  reported at a false discovery rate over all strings of the corpus.

Null texts count as empty.  Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

# kind: pattern, group whose length counts, least length.
KNOWN_FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
KINDS = [*KNOWN_FORMS, "random"]
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"

# Encodings in order of preference: pattern, alphabet.  Letters with digits must
# have a digit, as ordinary words have none.
CAPITALS, LETTERS, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ENCODINGS = {
    "^[0-9a-f]+$": DIGITS + "abcdef",
    "^[0-9A-F]+$": DIGITS + "ABCDEF",
    "^[A-Z2-7]+$": CAPITALS + "234567",
    "^[a-z]*[0-9][0-9a-z]*$": DIGITS + LETTERS,
    "^[A-Z]*[0-9][0-9A-Z]*$": DIGITS + CAPITALS,
    "^[A-Za-z]*[0-9][0-9A-Za-z]*$": CAPITALS + LETTERS + DIGITS,
}
BASE64 = CAPITALS + LETTERS + DIGITS + "+/"

# Ordinary text: chance that two letters are equal, its spread between words
# (sum of cubed letter shares less the squared chance), and the chance that
# neighbours differ in kind (small letter, capital, digit).
EQUAL_LETTERS, LETTER_SPREAD, KIND_CHANGES = 0.065, 0.0015, 0.08
# A string fails as random beyond this many standard deviations in any test.
RANDOM_LIMIT = 3.3
STRENGTH_STEP = 0.1


def matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of a pattern's matches, leftmost and non-overlapping, as an array
    of structs (start, rank, stop, kind, value).

    Starts are the lengths of the text between matches and of the matches
    before, added up.
    """
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    spans = F.array().cast("array<struct<start:int,rank:int,stop:int,kind:string,value:string>>")

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["gap"])
        stop = start + F.coalesce(F.length(m["all"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                        stop.alias("stop"), F.lit(kind).alias("kind"), m["value"].alias("value"))
        keep = F.coalesce(F.length(m["value"]) >= least, F.lit(False))
        return F.struct(stop.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    walked = F.aggregate(found, F.struct(F.lit(0).alias("at"), spans.alias("spans")), add)
    return F.when(text.rlike(pattern), walked["spans"]).otherwise(spans)


def randomness(value: Column) -> Column:
    """Strength of evidence that a string is random and not ordinary text: the
    negative logarithm of a bound on the chance of text like it; 0 if it fails
    as random."""
    alphabet = F.coalesce(*[F.when(value.rlike(p), F.lit(a)) for p, a in ENCODINGS.items()], F.lit(BASE64))
    sizes = F.length(alphabet).cast("double")
    facts = F.struct(
        F.length(value).cast("double").alias("n"), sizes.alias("k"),
        F.transform(F.split(F.translate(value, "-_", "+/"), ""),
                    lambda c: (F.instr(alphabet, c) - 1).cast("double")).alias("v"),
        F.length(F.regexp_replace(F.regexp_replace(F.regexp_replace(
            value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")).alias("kinds"),
        F.aggregate(F.array_distinct(F.split(value, "")), F.lit(0.0), lambda a, c: a + F.pow(
            F.length(value) - F.length(F.replace(value, c, F.lit(""))), F.lit(2))).alias("squares"))

    def strength(x: Column) -> Column:
        n, k, v = x["n"], x["k"], x["v"]
        uniform = (k / n * x["squares"] - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        pairs = F.arrays_zip(F.slice(v, 1, F.size(v) - 1).alias("a"), F.slice(v, 2, F.size(v) - 1).alias("b"))
        middle = (k - 1) / 2
        changes = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (
            (p["a"] > middle) != (p["b"] > middle)).cast("double"))
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle)
                             ) / ((k * k - 1) / 12 * F.sqrt(n - 1))
        couples = n * (n - 1) / 2
        fewer = (EQUAL_LETTERS * couples - (x["squares"] - n) / 2) / F.sqrt(
            EQUAL_LETTERS * couples + LETTER_SPREAD * n * (n - 1) * (n - 2))
        share = F.least((x["kinds"] - 1) / (n - 1), F.lit(0.999))
        more = F.when(share > KIND_CHANGES, (n - 1) * (
            share * F.log(share / KIND_CHANGES)
            + (1 - share) * F.log((1 - share) / (1 - KIND_CHANGES)))).otherwise(0.0)
        text_like = F.greatest(F.when(fewer > 0, fewer * fewer / 2).otherwise(0.0), more) - F.log(F.lit(2.0))
        passes = ((F.abs(uniform) < RANDOM_LIMIT) & (F.abs(runs) < RANDOM_LIMIT)
                  & (F.abs(serial) < RANDOM_LIMIT))
        return F.when(passes, F.greatest(text_like, F.lit(0.0))).otherwise(0.0)

    return F.element_at(F.transform(F.array(facts), strength), 1)


def discovery_threshold(strengths: DataFrame, rate: float) -> float:
    """The least strength reported so that at most ``rate`` of reports are text.

    Benjamini and Hochberg's step-up rule over all strings, on strengths
    rounded down to small steps: only counts per step are ordered.
    """
    steps = strengths.groupBy(F.floor(F.col("strength") / STRENGTH_STEP).alias("step")).agg(
        F.count("*").alias("n"))
    above, every = W.orderBy(F.desc("step")), W.partitionBy()
    least = (steps.withColumns({"rank": F.sum("n").over(above), "all": F.sum("n").over(every)})
             .where(F.exp(-F.col("step") * STRENGTH_STEP) <= rate * F.col("rank") / F.col("all"))
             .agg(F.min("step")).first()[0])
    return float("inf") if least is None else least * STRENGTH_STEP


def find_secrets(docs: DataFrame, rate: float = 0.01, text_col: str = "text") -> DataFrame:
    """Adds ``secrets`` to each row: spans (start, rank, stop, kind, value),
    ordered by start, then kind.  Random strings inside known forms are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    candidates = docs.select(F.explode(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))).alias("value"))
    threshold = discovery_threshold(candidates.select(randomness(F.col("value")).alias("strength")), rate)
    known = F.concat(*[matches(text, kind, *form) for kind, form in KNOWN_FORMS.items()])
    strong = F.filter(matches(text, "random", CANDIDATE, 0, 20), lambda s: (
        F.floor(randomness(s["value"]) / STRENGTH_STEP) * STRENGTH_STEP >= F.lit(threshold)))
    found = docs.withColumn("_known", known).withColumn("_strong", strong)
    added = F.filter("_strong", lambda s: ~F.exists("_known", lambda b: (
        (b["start"] < s["stop"]) & (s["start"] < b["stop"]))))
    return found.withColumn("secrets", F.array_sort(F.concat("_known", added))).drop("_known", "_strong")


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
