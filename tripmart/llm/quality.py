"""Document quality by weak supervision.

Each rule looks at one feature of a text and votes good, bad, or abstains. No
labels are needed: expectation-maximisation over the counts of vote patterns
estimates how often each rule votes each way on good and on bad documents.
Those rates turn a document's votes into the probability that it is good.
Everything is SQL functions; only the sums of each round, one per rule and vote, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import stage

SPACE = r"[ \t-\r]+"


def word_array(text: Column | str) -> Column:
    """Words of a text: runs of anything but space, \\t, \\n, \\v, \\f and \\r."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def window_hashes(words: Column) -> Column:
    """A 64-bit hash for every 8 consecutive words."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        hashes = let(hashes, _with_next(step))
    return hashes


def _with_next(step: int) -> Callable[[Column], Column]:
    """Hash each value together with the one `step` places on; the last `step` values go."""
    firsts = lambda a: F.slice(a, F.lit(1), F.greatest(F.size(a) - step, F.lit(0)))
    return lambda a: F.transform(firsts(a), lambda h, i: F.xxhash64(h, F.get(a, i + step)))


def covered_by_repeats(hashes: Column) -> Column:
    """Words inside any 8-word window whose hash occurs twice or more."""

    def repeated(pairs: Column) -> Column:
        near = lambda i: F.get(pairs, i)["h"]
        starts = F.transform(pairs, lambda p, i: F.when((p["h"] == F.when(i > 0, near(i - 1))) | (p["h"] == near(i + 1)), p["i"]))
        return F.array_sort(F.array_compact(starts))

    pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    widths = let(let(pairs, repeated), lambda s: F.transform(s, lambda x, i: F.least(F.lit(8), F.coalesce(F.get(s, i + 1) - x, F.lit(8)))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(F.aggregate(widths, F.lit(0), lambda a, x: a + x)).cast("long")


def text_features(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Counts that the rules use, one row per document."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    split = docs.select(F.col(id_col), text.alias("t"), word_array(text).alias("w"), lines.alias("l"))
    hashed = split.select("*", window_hashes(F.col("w")).alias("h"))
    return hashed.select(
        id_col,
        F.size("w").cast("long").alias("n_words"),
        F.char_length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("l") - F.size(F.array_distinct("l"))).cast("long").alias("n_dup_lines"),
        covered_by_repeats(F.col("h")).alias("n_repeat_words"),
        F.size("l").alias("n_lines"),
        F.size(F.array_distinct("w")).alias("n_distinct_words"),
        F.regexp_count("t", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count("t", F.lit(r"\p{L}")).alias("n_letters"),
        F.regexp_count("t", F.lit(r"[!?]")).alias("n_shouts"),
    )


#: How often a rule doubts good and bad documents, as guessed before any is seen,
#: and the number of documents that guess counts for.
DOUBTS_GOOD, DOUBTS_BAD, GUESS_WEIGHT = 0.02, 0.1, 100


def votes() -> dict[str, Column]:
    """Rule votes: 1 good, 0 abstains, -1 doubtful, -2 bad.

    Code, tables or headlines may be doubtful to a rule. What it calls bad lies far
    outside anything people write to be read.
    """
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    vote = lambda bad, doubtful, good: F.when(bad, -2).when(doubtful, -1).when(good, 1).otherwise(0)
    never = F.lit(False)
    symbols, lines, capitals = share("n_symbols", "n_words"), share("n_dup_lines", "n_lines"), share("n_capitals", "n_letters")
    letters, shouts, words = share("n_letters", "word_chars"), share("n_shouts", "n_words"), share("n_distinct_words", "n_words")
    length = share("word_chars", "n_words")
    return {
        "symbols": vote(symbols > 0.3, symbols > 0.1, symbols == 0),
        "repeats": vote(never, never, F.col("n_repeat_words") == 0),
        "lines": vote(lines > 0.8, lines > 0.5, never),
        "capitals": vote(capitals > 0.6, capitals > 0.4, capitals < 0.15),
        "letters": vote(letters < 0.3, letters < 0.6, letters > 0.85),
        "shouting": vote(shouts > 0.8, shouts > 0.3, never),
        "vocabulary": vote(words < 0.1, words < 0.15, words > 0.4),
        "word_length": vote((length < 1.5) | (length > 30), (length < 2.5) | (length > 15), length.between(3.5, 7)),
    }


def estimate_rates(patterns: DataFrame, rules: list[str], false_alarms: float = 0.0001, rounds: int = 25) -> Column:
    """Expectation-maximisation over (votes..., n); returns the probability of good as a column.

    A round starts from each pattern's probability and ends with new rates: how
    often each rule casts each vote on good and on bad documents. Rounds end early
    once the number of good documents settles. It starts from the guess that a
    document some rule calls bad is bad, and that rate is held to at most
    `false_alarms` for good ones; left free, the two groups found may be any two
    kinds of text. How much a doubt weighs is learned, from a guess that it says
    little, so one doubt among good votes does not condemn a document.
    """
    good = F.when(F.least(*rules, F.lit(0)) < -1, 0.1).otherwise(0.9)
    before = math.inf
    for _ in range(rounds):
        cast = F.explode(F.array(F.struct(F.lit("").alias("rule"), F.lit(1).alias("vote")), *(F.struct(F.lit(r).alias("rule"), F.col(r).alias("vote")) for r in rules)))
        seen = patterns.select("n", good.alias("g"), cast.alias("v")).groupBy("v.rule", "v.vote")
        sums = seen.agg(F.sum(F.col("n") * F.col("g")), F.sum(F.col("n") * (1 - F.col("g")))).collect()
        got = {(rule, vote): (on_good, on_bad) for rule, vote, on_good, on_bad in sums}
        now, bad = (x + 0.5 for x in got.get(("", 1), (0.0, 0.0)))
        odds = F.lit(math.log(now / bad))
        for r in rules:
            weight = F.lit(0.0)
            for v in (1, -1, -2):
                on_good, on_bad = got.get((r, v), (0.0, 0.0))
                if v == -1:
                    rates = (on_good + GUESS_WEIGHT * DOUBTS_GOOD) / (now + GUESS_WEIGHT), (on_bad + GUESS_WEIGHT * DOUBTS_BAD) / (bad + GUESS_WEIGHT)
                else:
                    rates = (on_good + 0.5) / (now + 1), (on_bad + 0.5) / (bad + 1)
                likely = min(rates[0], false_alarms) if v == -2 else rates[0]
                weight = F.when(F.col(r) == v, math.log(likely / rates[1])).otherwise(weight)
            odds = odds + weight
        good = 1 / (1 + F.exp(-odds))
        if abs(now - before) <= 1e-3 * now:
            break
        before = now
    return good


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """One row per document: its features, votes, good_probability, base_failed and kept.

    base_failed marks texts under 20 words, or with over 30 % of their words in
    repeated 8-word windows; they are never kept. Others are kept when the
    probability of good is at least `least`. A null text counts as empty. Rows
    with equal ids are judged each on its own; an empty table gives an empty one.
    """
    rules = votes()
    features = text_features(docs, id_col, text_col)
    voted = stage(features.select("*", *(v.alias(f"vote_{r}") for r, v in rules.items())), "quality")
    names = [f"vote_{r}" for r in rules]
    patterns = stage(voted.where("n_words >= 20").groupBy(*names).agg(F.count("*").alias("n")).coalesce(1), "votes")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return voted.withColumn("good_probability", estimate_rates(patterns, names)).withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("good_probability") >= least))
