"""Mixing documents to target shares of tokens by source, language and topic.

Iterative proportional fitting finds a factor for every source, language and
topic such that the reweighted tokens meet all three sets of targets at once.
The weights, scaled to at most 1, are the probabilities with which documents are
kept. Everything is SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import stage
from tripmart.llm.quality import word_array

OTHER = "(other)"

#: Topics by what a text mentions; the first match counts.
TOPICS = {
    "licences": r"(?i)\b(licen[cs]e|copyright|all rights reserved)\b",
    "contacts": r"(?i)[\w.+-]+@[\w-]+\.\w|\+\d[\d ()-]{7,}",
    "web": r"(?i)\bhttps?://",
}


def topic(text: Column) -> Column:
    """Name of the first topic whose pattern occurs in the text, else general."""
    found = F.lit("general")
    for name, pattern in reversed(TOPICS.items()):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return F.coalesce(found, F.lit("general"))


def tempered_targets(cells: DataFrame, column: str, power: float) -> DataFrame:
    """(value, goal): each value's share of tokens, raised to `power` and scaled to sum to 1."""
    values = cells.groupBy(F.col(column).alias("value")).agg(F.sum("tokens").cast("double").alias("tokens"))
    powers = values.select("value", F.pow("tokens", F.lit(power)).alias("goal"))
    whole = powers.agg(F.sum("goal")).first()[0] or 1.0
    return powers.select("value", (F.col("goal") / whole).alias("goal"))


def weighted(cells: DataFrame, factors: dict[str, DataFrame]) -> DataFrame:
    """`cells` with weight, the product of their values' factors; 0 where a value has none."""
    weight = F.lit(1.0)
    for c, f in factors.items():
        cells = cells.join(f.select(F.col("value").alias(c), F.col("factor").alias(f"{c}_factor")), c, "left")
        weight = weight * F.coalesce(f"{c}_factor", F.lit(0.0))
    return cells.withColumn("weight", weight).drop(*(f"{c}_factor" for c in factors))


def rake(cells: DataFrame, targets: dict[str, DataFrame], strict: bool = True, rounds: int = 50, close: float = 1e-3) -> dict[str, DataFrame]:
    """Tables (value, goal, factor) per column, under which the cells' tokens meet every target.

    `targets` has a table (value, goal) per column. Ends when, for every column,
    at most the share `close` of all tokens is with the wrong values. Targets that
    contradict each other are an error if `strict`; otherwise rounds end once
    they bring the shares no closer.
    """
    factors = {c: stage(t.select("value", "goal", F.lit(1.0).alias("factor")), "factors") for c, t in targets.items()}
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    before = math.inf
    for _ in range(rounds if total else 0):
        worst = 0.0
        for c in targets:
            now = weighted(cells, factors).groupBy(F.col(c).alias("value")).agg(F.sum(F.col("tokens") * F.col("weight")).alias("now"))
            factor = F.when(F.col("now") > 0, F.col("factor") * F.col("goal") * total / F.col("now")).otherwise(F.col("factor"))
            fitted = stage(factors[c].select("value", "goal", "factor").join(now, "value", "left").select("value", "goal", factor.alias("factor"), "now"), "factors")
            whole = fitted.agg(F.sum("now")).first()[0]
            if whole:
                wrong = F.when(F.col("now") > 0, F.abs(F.col("now") / whole - F.col("goal")))
                worst = max(worst, fitted.agg(F.sum(wrong) / 2).first()[0])
            factors[c] = fitted
        if worst <= close or (not strict and worst > 0.95 * before):
            return factors
        before = worst
    if total and strict:
        raise ValueError(f"a share of {worst:.4f} is still misplaced after {rounds} rounds: the targets contradict each other")
    return factors


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    targets: dict[str, dict[str, float]] | None = None,
    power: float = 0.9,
    seed: int = 11,
) -> DataFrame:
    """One row per document: source, lang, topic, tokens, keep_probability, kept.

    `targets` gives shares of tokens per source, lang and topic; one for OTHER
    holds for all values without their own, which are dropped if there is none.
    Without `targets`, each observed share is raised to `power`, which lifts small
    groups; where that asks for different shares of the same documents, as for a
    source that is a language's only one, the shares are met as far as they agree.

    A token is a word. Weights are scaled so that the most wanted cell is kept
    whole. A document is kept when a hash of its id and text falls below its
    probability, so a rerun keeps the same ones. Null sources and languages are
    the value ''. A text without words has no tokens and counts only by its cell.
    """
    plain = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    text = F.col(text_col).cast("string")
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), text), F.lit(1 << 30)) / (1 << 30)
    counted = docs.select(id_col, plain("source").alias("source"), plain("lang").alias("lang"), topic(text).alias("topic"), F.size(word_array(text)).cast("long").alias("tokens"), draw.alias("draw"))
    counted = stage(counted, "mix")
    dims = ["source", "lang", "topic"]
    named = {c: F.when(F.col(c).isin(list(targets[c])), F.col(c)).otherwise(OTHER) if targets and c in targets else F.col(c) for c in dims}
    groups = [f"{c}_group" for c in dims]
    counted = counted.withColumns({f"{c}_group": name for c, name in named.items()})
    cells = stage(counted.groupBy(*groups).agg(F.sum("tokens").alias("tokens")), "cells")
    if targets:
        goals = {f"{c}_group": docs.sparkSession.createDataFrame([(v, float(s)) for v, s in t.items()], "value string, goal double") for c, t in targets.items()}
    else:
        goals = {g: tempered_targets(cells, g, power) for g in groups}
    chances = weighted(cells, rake(cells, goals, strict=bool(targets)))
    highest = chances.where("tokens > 0").agg(F.max("weight")).first()[0] or 1.0
    chances = chances.select(*groups, F.least(F.col("weight") / highest, F.lit(1.0)).alias("keep_probability"))
    return counted.join(chances, groups).select(id_col, *dims, "tokens", "keep_probability", (F.col("draw") < F.col("keep_probability")).alias("kept"))
