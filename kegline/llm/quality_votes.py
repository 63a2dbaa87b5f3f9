"""Document quality by weak supervision: rules vote, and their reliability is learnt.

Each rule votes to keep or to drop a document, or abstains. No rule decides
alone: expectation-maximisation over the counts of all vote patterns estimates
how often each rule is right about good and about bad documents, and the
posterior probability of being good is the verdict. Texts are measured once,
row by row; only counts of vote patterns are gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegline.llm.text import BLANKS, bound
from kegline.operators.joins import join_small
from kegline.sources.lake import stored

WINDOW = 8  # words in a row that count as repeated where they occur again
ROUNDS = 40
PRIOR = (0.85, 0.999, 0.3)  # good documents; rules right about good ones, about bad ones
PRIOR_DOCUMENTS = 10.0  # how many documents the prior counts for
RULES = ("symbols", "punctuation", "shouting", "repetition", "stutter", "lines", "word_length")


def _repeats(words: Column) -> Column:
    """(n_repeat_words, n_stutters): words inside windows of 8 words that the array
    holds more than once, and words equal to the one before."""

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        twice = bound(placed, lambda p: F.filter(p, lambda x, i: (
            F.coalesce(F.get(p, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False))
        )))
        starts = F.array_sort(F.transform(twice, lambda x: x["at"]))
        none = F.struct(F.lit(-WINDOW).alias("at"), F.lit(0).alias("n"))
        step = lambda s, at: F.struct(at.alias("at"), (s["n"] + F.least(F.lit(WINDOW), at - s["at"])).alias("n"))
        return F.aggregate(starts, none, step, lambda s: s["n"])

    def count(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        windows = F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))
        return bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.struct(
        F.when(F.size(hashes) > WINDOW, count(hashes)).otherwise(0).cast("long").alias("n_repeat_words"),
        F.size(F.filter(hashes, lambda h, i: F.get(hashes, i - 1) == h)).cast("long").alias("n_stutters"),
    ))


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_stutters,
    n_lines, n_shouts, n_marks) of every whole text; a NULL text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    size = lambda x: F.size(x).cast("long")
    of_words = lambda w: F.struct(
        size(w).alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeats(w).alias("r"),
    )
    of_lines = lambda x: F.struct(size(x).alias("n_lines"), (size(x) - size(F.array_distinct(x))).alias("n_dup_lines"))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    return docs.select(
        F.col("doc_id"), bound(words, of_words).alias("w"), bound(lines, of_lines).alias("l"),
        count(r"[#*$%&|<>]").alias("n_symbols"), count("!").alias("n_shouts"),
        count(r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]").alias("n_marks"),
    ).select(
        "doc_id", "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.r.n_repeat_words", "w.r.n_stutters", "l.n_lines", "n_shouts", "n_marks"
    )


def votes() -> list[Column]:
    """One vote per rule: 1 to keep, -1 to drop, 0 to abstain. The rules overlap, as
    what only one of them can see looks like a mistake of that rule."""
    words = F.greatest(F.col("n_words"), F.lit(1))

    def share(part: str, whole: Column, most_good: int, least_bad: int) -> Column:
        percent = 100 * F.col(part)
        return F.when(F.col("n_words") == 0, 0).when(percent > least_bad * whole, -1).when(percent <= most_good * whole, 1).otherwise(0)

    mean = F.col("word_chars") / words
    return [
        share("n_symbols", words, 2, 15),
        share("n_marks", F.greatest(F.col("word_chars"), F.lit(1)), 6, 10),
        share("n_shouts", words, 2, 15),
        share("n_repeat_words", words, 10, 30),
        share("n_stutters", words, 5, 20),
        share("n_dup_lines", F.greatest(F.col("n_lines"), F.lit(1)), 10, 50),
        F.when(F.col("n_words") == 0, -1).when((mean < 2) | (mean > 20), -1).when((mean >= 3) & (mean <= 12), 1).otherwise(0),
    ]


def _estimate(patterns: Column) -> Column:
    """Posterior of each pattern (votes, n) after expectation-maximisation."""
    rules = F.sequence(F.lit(0), F.lit(len(RULES) - 1))
    share, right_good, right_bad = PRIOR

    def posterior(state: Column, pattern: Column) -> Column:
        """Log odds of good against bad, squashed."""
        def weigh(total: Column, j: Column) -> Column:
            vote, good, bad = F.get(pattern["votes"], j), F.get(state["good"], j), F.get(state["bad"], j)
            return total + F.when(vote == 1, F.log(good / (1 - bad))).when(vote == -1, F.log((1 - good) / bad)).otherwise(0.0)

        odds = F.aggregate(rules, F.log(state["share"] / (1 - state["share"])), weigh)
        return 1 / (1 + F.exp(-odds))

    def total(judged: Column, of) -> Column:
        return F.aggregate(judged, F.lit(0.0), lambda s, p: s + of(p))

    def step(state: Column, _: Column) -> Column:
        judged = F.transform(patterns, lambda p: F.struct(p["votes"].alias("votes"), p["n"].alias("n"), posterior(state, p).alias("good")))

        def learn(judged: Column) -> Column:
            def right(weight, vote: int, prior: float) -> Column:
                def one(j: Column) -> Column:
                    hits = total(judged, lambda p: F.when(F.get(p["votes"], j) == vote, weight(p)).otherwise(0.0))
                    cast = total(judged, lambda p: F.when(F.get(p["votes"], j) != 0, weight(p)).otherwise(0.0))
                    return (hits + prior * PRIOR_DOCUMENTS) / (cast + PRIOR_DOCUMENTS)
                return F.transform(rules, one)

            good, bad = (lambda p: p["n"] * p["good"]), (lambda p: p["n"] * (1 - p["good"]))
            seen = total(judged, lambda p: p["n"])
            return F.struct(
                ((total(judged, good) + share * PRIOR_DOCUMENTS) / (seen + PRIOR_DOCUMENTS)).alias("share"),
                right(good, 1, right_good).alias("good"), right(bad, -1, right_bad).alias("bad"),
            )

        return bound(judged, learn)

    each = lambda value: F.transform(rules, lambda _: F.lit(value))
    start = F.struct(F.lit(share).alias("share"), each(right_good).alias("good"), each(right_bad).alias("bad"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, step,
        lambda end: F.transform(patterns, lambda p: F.struct(p["votes"].alias("votes"), posterior(end, p).alias("quality"))),
    )


def judge(docs: DataFrame) -> DataFrame:
    """The measures of each document with its probability of being good.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per row of ``docs``: the columns of ``measure`` and ``quality``
    (0 to 1). A document without words is judged like any other."""
    measured = stored(measure(docs).withColumn("votes", F.array(*votes())), "quality")
    patterns = measured.groupBy("votes").agg(F.count("*").cast("double").alias("n"))  # at most 3 to the power of the rules
    learnt = patterns.agg(F.collect_list(F.struct("votes", "n")).alias("patterns")).select(
        F.explode(_estimate(F.col("patterns"))).alias("p")
    ).select("p.*")
    return join_small(measured, stored(learnt, "quality"), "votes").drop("votes")
