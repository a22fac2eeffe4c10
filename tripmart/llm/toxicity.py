"""Toxicity scores from gradient-boosted trees over a few dense features.

The lexicon is partly given and partly learned: word beginnings that labelled
toxic documents use and others do not. That covers inflected forms and languages
that no fixed list has.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import stage

#: Common insults.
INSULTS = ["clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"]

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "you're", "u", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "te", "toi", "ton", "vous", "votre", "tú", "ti", "usted", "vosotros"]

BEGINNINGS = (4, 5, 6)
FEATURES = ["insult_share", "learned_share", "n_learned", "near_reader", "capital_share", "punctuation_share", "obfuscated_share", "log_words"]


def word_list(text: Column) -> Column:
    """Lower-case words of letters and apostrophes."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}']+"), "")


def learn_lexicon(labelled: DataFrame, most: int = 500, least_texts: int = 5, precision: float = 0.9) -> list[str]:
    """Word beginnings that are dense in toxic texts and rare in others.

    `labelled` has columns id, text and toxic. A beginning's density is its mean
    share of a text's words, taken within each class, so that a rare class counts
    as much as a common one and a chance hit in a long text hardly counts. At
    least `least_texts` toxic texts must have it.
    """
    starts = F.flatten(F.transform("words", lambda w: F.array_distinct(F.array(*(F.substring(w, 1, n) for n in BEGINNINGS)))))
    words = labelled.select("id", "toxic", word_list(F.col("text")).alias("words")).select("id", "toxic", (1 / F.greatest(F.size("words"), F.lit(1))).alias("part"), F.explode(starts).alias("start"))
    shares = words.where(F.char_length("start") >= min(BEGINNINGS)).groupBy("id", "toxic", "start").agg(F.sum("part").alias("share"))
    sizes = labelled.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    mean = lambda which, size: F.coalesce(F.sum(F.when(which, F.col("share"))), F.lit(0.0)) / max(size, 1)
    found = shares.groupBy("start").agg(F.count_if("toxic").alias("texts"), mean(F.col("toxic"), sizes[0]).alias("bad"), mean(~F.col("toxic"), sizes[1]).alias("good"))
    chosen = found.where((F.col("texts") >= least_texts) & (F.col("bad") >= precision * (F.col("bad") + F.col("good"))))
    return sorted(r[0] for r in chosen.orderBy(F.desc("bad"), "start").limit(most).select("start").collect())


def dense_features(docs: DataFrame, text: str, lexicon: list[str]) -> DataFrame:
    """`docs` with the columns of FEATURES."""
    learned = lambda w: F.substring(w, 1, BEGINNINGS[0]).isin(lexicon) | F.substring(w, 1, BEGINNINGS[1]).isin(lexicon) | F.substring(w, 1, BEGINNINGS[2]).isin(lexicon)
    hits = F.filter(F.transform(F.col("__w"), lambda w, i: F.when(w.isin(INSULTS) | learned(w), i)), lambda i: i.isNotNull())
    near = lambda i: F.arrays_overlap(F.slice(F.col("__w"), F.greatest(i - 4, F.lit(1)), F.lit(11)), F.array(*map(F.lit, SECOND_PERSON)))
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumn("__w", word_list(F.col(text)))
    found = split.withColumn("__hits", hits)
    count = lambda pattern: F.regexp_count(body, F.lit(pattern)).cast("double")
    words = F.greatest(F.size("__w"), F.lit(1)).cast("double")
    named = F.transform(F.col("__hits"), lambda i: F.get("__w", i))
    return found.withColumns(
        {
            "insult_share": F.size(F.filter(named, lambda w: w.isin(INSULTS))) / words,
            "learned_share": F.size("__hits") / words,
            "n_learned": F.size("__hits").cast("double"),
            "near_reader": F.size(F.filter("__hits", near)) / words,
            "capital_share": count(r"\p{Lu}") / F.greatest(F.char_length(body), F.lit(1)),
            "punctuation_share": count("[!?]") / words,
            "obfuscated_share": count(r"\p{L}[0-9@$*]+\p{L}") / words,
            "log_words": F.log(words),
        }
    ).drop("__w", "__hits")


def training_rows(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, most: int) -> DataFrame:
    """(id, text, toxic) of up to `most` labelled documents outside the held-out fifth."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).groupBy(F.col("doc_id").alias("id")).agg((F.max("toxic") == 1).alias("toxic"))
    chosen = known.orderBy(F.xxhash64("id")).limit(most)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(chosen, "id")


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_training: int = 20_000) -> DataFrame:
    """`docs` with toxicity (0 to 1) and held_out.

    `labels` has doc_id and toxic (1 or 0). The model learns from at most
    `most_training` labelled documents, picked by hash, and never from the fifth
    marked held_out. A third of them are kept back to calibrate the trees' output
    by isotonic regression. Only the text is an input.

    A null or empty text is scored like any other. If the labels lack one of the
    two classes, every score is the share of toxic labels, 0 without labels.
    Columns named toxicity or held_out are replaced; any others stay as they are.
    """
    docs = docs.drop("toxicity", "held_out")
    known = stage(training_rows(docs, labels, id_col, text_col, most_training), "labelled")
    lexicon = learn_lexicon(known)
    rows = stage(dense_features(known, "text", lexicon).select((F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(3)) == 0).alias("back"), F.col("toxic").cast("double").alias("label"), *FEATURES), "features")
    to_vector = VectorAssembler(inputCols=FEATURES, outputCol="__features")
    ready = to_vector.transform(rows).withColumnRenamed("__features", "features")
    shares = ready.groupBy("back").agg(F.avg("label")).collect()
    names = [F.col(f"row.`{c}`") for c in docs.columns]
    # The row itself stays in one column, so that none of its names can meet those of the model.
    out = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(text_col).cast("string").alias("text"), held_out(F.col(id_col)).alias("held_out"))
    if len(shares) < 2 or any(s in (0.0, 1.0) for _, s in shares):
        return out.select(*names, "held_out", F.lit(float(rows.agg(F.avg("label")).first()[0] or 0.0)).alias("toxicity"))
    trees = GBTClassifier(maxIter=10, maxDepth=3, seed=1).fit(ready.where("not back").coalesce(4))
    raw = lambda df: df.withColumn("__raw", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction", "features")
    steps = IsotonicRegression(featuresCol="__raw").fit(raw(trees.transform(ready.where("back"))))
    scored = raw(trees.transform(to_vector.transform(dense_features(out, "text", lexicon)).withColumnRenamed("__features", "features")))
    return steps.transform(scored).select(*names, "held_out", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("toxicity"))
