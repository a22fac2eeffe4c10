"""Operators on document texts against brute-force versions, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from tripmart.llm import bpe, minhash, mixing, quality, scoring, substrings, toxicity
from tripmart.llm.jobs import ranks_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    """Words without meaning, made up for these tests."""
    letters = str.maketrans("0123456789", "ghijklmnop")
    return " ".join(hashlib.md5(f"{seed}-{i}".encode()).hexdigest()[: 3 + i % 5].translate(letters) for i in range(n))


PASSAGE = prose(99, 60)
ROWS = [
    (1, prose(1, 200)),
    (2, prose(1, 200)),
    (3, prose(1, 190) + " and other words at the end"),
    (4, prose(4, 30) + "\n" + PASSAGE + "\n" + prose(5, 40)),
    (5, prose(6, 50) + " " + PASSAGE),
    (6, "the the " * 60),
    (7, None),
    (8, ""),
    (9, " \t\n\v"),
    (10, "Été à la plage, 漢字 and 👍🏽 don't"),
    (11, "x" * 300_000),
    (12, prose(12, 20_000)),
    (None, prose(1, 200)),
]
SCHEMA = "doc_id long, text string, n_words string, chunk int, id int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "old", 1, 2) for i, t in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_windows_are_removed(docs, none):
    got = {r.doc_id: r for r in substrings.remove_repeats(docs, chunk_bytes=50_000).collect()}
    seen = set()
    for i, text in sorted(ROWS, key=lambda r: (r[0] is None, r[0])):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(words), sum(gone), kept)
    assert {r.text for r in substrings.remove_repeats(docs, respace=False).where("doc_id = 4").collect()} == {ROWS[3][1]}
    assert substrings.remove_repeats(none).count() == 0


def test_near_duplicates_match_all_pairs(docs, none):
    sets = {}
    for i, text in ROWS:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    got = {r.doc_id: r for r in minhash.near_duplicates(docs).collect()}
    ids = [i for i in sets if i is not None]
    root = {i: min([j for j in ids if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])], default=i) for i in ids}
    assert {i: (got[i].n_shingles, got[i].component_id, got[i].kept) for i in ids} == {i: (len(sets[i]), root[i], root[i] == i) for i in ids}
    assert got[None].component_id is None and got[None].kept
    assert minhash.near_duplicates(none).count() == 0


def test_near_copies_beyond_a_block_stay_one_group(spark):
    rows = [(i, prose(1, 150) + f" ending {i} of many") for i in range(70)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), block=20).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_pair_with_unlike_signatures_is_still_compared(spark):
    # These made-up texts share 12 of 16 shingles, but only 76 of 128 minima.
    words = [f"w1786x{k}" for k in range(18)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:-2], "other", "end"]))]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {1}


def test_tokens_are_those_of_the_reference_library(docs, none):
    ranks = bpe.Vocabulary(open(ranks_path()).read()).ranks
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    short = docs.where("doc_id is null or doc_id <> 11")
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(short, ranks_path()), ranks_path()).collect()}
    for i, text in ROWS:
        if i != 11:
            assert got[i].token_ids == library.encode_ordinary(text or "")
            assert bytes(got[i].decoded) == (text or "").encode()
    assert bpe.encode(none, ranks_path()).count() == 0


def test_language_model_scores(docs, none):
    words = {i: WORD.findall((t or "").lower()) for i, t in ROWS}
    counts = collections.Counter(tuple(w[k : k + n]) for w in words.values() for n in (1, 2, 3) for k in range(len(w) - n + 1))
    total = sum(map(len, words.values()))
    for row in scoring.score_documents(docs, chunk_bytes=50_000).collect():
        w, score, backoffs = words[row.doc_id], 0.0, 0
        for k in range(len(w)):
            longest = min(k + 1, 3)
            n = next((n for n in range(longest, 1, -1) if counts[tuple(w[k - n + 1 : k + 1])] >= 2), 1)
            score += math.log(counts[tuple(w[k - n + 1 : k + 1])] / (counts[tuple(w[k - n + 1 : k])] if n > 1 else total)) + (longest - n) * math.log(0.4)
            backoffs += n < longest
        assert (row.n_words, row.n_backoffs) == (len(w), backoffs) and row.log_score == pytest.approx(score)
    assert scoring.score_documents(none).count() == 0


def test_spliced_word_pairs_score_below_whole_phrases(spark):
    # Phrases are made up for this test; the splice has only pairs that occur in them.
    rows = [(i, "a b c" if i % 2 else "d b e") for i in range(20)] + [(20, "a b e")]
    got = {r.doc_id: r.log_score for r in scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[20] < got[0] - 0.5 and got[20] < got[1] - 0.5


def test_quality_features_and_verdicts(spark, docs, none):
    junk = [(100 + i, " ".join(w + "###" for w in prose(i, 60).split())) for i in range(9)]
    fine = [(200 + i, prose(300 + i, 60)) for i in range(60)]
    got = {r.doc_id: r for r in quality.judge_quality(docs.select("doc_id", "text").union(spark.createDataFrame(junk + fine, "doc_id long, text string"))).collect()}
    assert not any(got[i].kept for i, _ in junk) and all(got[i].kept for i, _ in fine)
    assert (got[6].n_repeat_words, got[6].base_failed) == (120, True)
    assert (got[7].n_words, got[9].word_chars, got[7].kept) == (0, 0, False)
    assert quality.judge_quality(none).count() == 0


def base_counts(text: str) -> tuple:
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_match_brute_force(spark, docs):
    lines = ["a b c d e f g h", "a b", "", " ", "x | y & 漢字 👍🏽", "a b c d e f g h i"]
    mixed = [(400 + i, "\n".join(lines[(i * k) % 6] for k in range(i))) for i in range(40)]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(mixed, "doc_id long, text string"))
    got = quality.judge_quality(rows).collect()
    texts = dict(ROWS) | dict(mixed)
    for r in got:
        n, *_, repeats = want = base_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (n < 20 or 100 * repeats > 30 * n)
    assert len(got) == len(texts)


def test_one_doubt_does_not_condemn_a_text(spark):
    # Made-up prose, junk and program code; the code has more signs than prose, the headline more capitals.
    fine = [(i, prose(i, 60)) for i in range(300)]
    junk = [(1000 + i, " ".join(w + "###" for w in prose(i, 60).split())) for i in range(30)]
    code = (2000, " ".join(w + (" $x" if i % 6 == 0 else "") for i, w in enumerate(prose(7, 60).split())))
    headline = (2001, " ".join(w.upper() if i % 2 else w for i, w in enumerate(prose(8, 60).split())))
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame([*fine, *junk, code, headline], "doc_id long, text string")).collect()}
    assert (got[2000].vote_symbols, got[2001].vote_capitals) == (-1, -1)
    assert {i for i, r in got.items() if not r.kept} == {i for i, _ in junk}


def test_toxicity_learns_from_labels(spark, docs, none):
    # Insults and prose are made up for this test.
    rows = [(i, prose(i, 80) + (" you grumblewort" * 3 if i % 3 == 0 else "")) for i in range(400)]
    some = spark.createDataFrame(rows, "doc_id long, text string")
    labels = some.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    names = ["prediction", "features", "probability", "log_words", "row", "a.b"]
    scored = toxicity.score_toxicity(some.select("*", *(F.lit(n).alias(n) for n in names)), labels).where("held_out")
    assert scored.columns == ["doc_id", "text", *names, "held_out", "toxicity"]
    got = scored.collect()
    assert all(list(r[2:8]) == names for r in got)
    assert len(got) > 40 and all((r.toxicity >= 0.5) == (r.doc_id % 3 == 0) for r in got)
    assert {r.toxicity for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity.score_toxicity(none, labels).count() == 0


def test_mix_meets_its_targets(spark, none):
    rows = [(i, prose(i, 20), "big" if i % 10 else None, "en" if i % 4 else "de") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    want = {"source": {"big": 0.8, "": 0.2}, "lang": {"en": 0.6, "de": 0.4}, "topic": {"general": 1.0}}
    got = mixing.mix_sources(docs, targets=want).toPandas()
    weight = got.tokens * got.keep_probability
    for c in ("source", "lang"):
        shares = weight.groupby(got[c]).sum() / weight.sum()
        assert all(shares[v] == pytest.approx(s, abs=0.002) for v, s in want[c].items())
    assert got.kept.mean() == pytest.approx(got.keep_probability.mean(), abs=0.05)
    assert mixing.mix_sources(none.withColumns({"source": F.lit("a"), "lang": F.lit("b")})).count() == 0


def test_mix_lifts_every_small_source(spark):
    # Two large sources and 2000 of 0.02 % each; then the small ones also share a language.
    rows = [(i, "a b c d e", f"large{i % 2}" if i < 3000 else f"small{i}", "en") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = mixing.mix_sources(docs).toPandas()
    weight = got.keep_probability.groupby(got.source.str[:5]).sum()
    assert weight["small"] / weight.sum() == pytest.approx(2000 / (2000 + 2 * 1500**0.9), abs=0.002)
    own = mixing.mix_sources(docs.withColumn("lang", F.substring("source", 1, 5))).toPandas()
    weight = own.keep_probability.groupby(own.source.str[:5]).sum()
    assert weight["small"] / weight.sum() > 0.4 and own.keep_probability.min() > 0


def test_rank_file_is_where_the_environment_says():
    assert ranks_path().startswith(os.environ["TOKENIZER_DIR"])
