"""Quality of documents by weak supervision.

Each rule votes for good, for bad, or abstains. Expectation-maximisation learns
from the votes alone how each rule behaves on good and on bad documents, and a
document stays if it is more probably good than bad.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tracerlake.llm.common import WORD, documents, stored

FIND_WORDS = re.compile(WORD)
BARE = re.compile(r"(?<![^ \t-\r])[!-/:-@\[-`{-~]+(?![^ \t-\r])")
SYMBOLS = re.compile(r"[#*$%&|<>]")
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_distinct long, n_upper long, n_bare long, n_shouts long")
# What each rule measures, the most that ordinary prose has of it, and the share above which the
# rule votes bad. Below, it abstains: a text without symbols can be bad in other ways. One more
# rule votes good if every measure is ordinary.
RULES = {
    "symbols": ("n_symbols / word_chars", 0.01, 0.05),
    "capitals": ("n_upper / word_chars", 0.15, 0.35),
    "repeats": ("n_repeat_words / n_words", 0.05, 0.2),
    "bare_symbols": ("n_bare / n_words", 0.05, 0.2),
    "shouting": ("n_shouts / n_words", 0.05, 0.2),
    "few_words": ("1 - n_distinct / n_words", 0.7, 0.9),
}


def repeated_words(words: list[str], width: int = 5) -> int:
    """Words inside windows whose words occur at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered, until = 0, 0
    for at, window in enumerate(windows):
        if seen[window] > 1:
            covered += at + width - max(at, until)
            until = at + width
    return covered


def measure_text(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = FIND_WORDS.findall(text)
    lines = [line for line in text.split("\n") if FIND_WORDS.search(line)]
    return (len(words), sum(map(len, words)), len(SYMBOLS.findall(text)), len(lines) - len(set(lines)),
            repeated_words(words), len(set(words)), sum(map(str.isupper, text)),
            len(BARE.findall(text)), text.count("!!"))


def measure(text: str) -> Column:
    """The measures of a text column, as a struct."""
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure_text(t) for t in texts], columns=[m.split()[0] for m in MEASURES.split(", ")])
    return pandas_udf(run, MEASURES)(text)


# How the rules are believed to vote (bad, abstain, good) before any votes are seen.
BELIEF_GOOD = np.array([0.002, 0.5, 0.498])
BELIEF_BAD = np.array([0.3, 0.65, 0.05])


def fit_votes(votes: np.ndarray, n: np.ndarray, rounds: int = 50, trust: float = 0.1) -> np.ndarray:
    """Probability of good for each distinct row of votes (-1, 0, 1), seen ``n`` times.

    Alternates between how often each class gives each vote and which class each
    row belongs to. The beliefs count as ``trust`` times the documents, which
    keeps the classes from taking on another meaning, such as long and short.
    """
    good = np.where((votes == -1).any(axis=1), 0.02, 0.98)
    for _ in range(rounds):
        logs = []
        for share, belief in ((good, BELIEF_GOOD), (1 - good, BELIEF_BAD)):
            weight = share * n
            by_vote = np.stack([((votes == v) * weight[:, None]).sum(axis=0) for v in (-1, 0, 1)])
            by_vote = by_vote + belief[:, None] * (trust * n.sum() + 1)
            logs.append(np.log(weight.sum() + 1) + np.log(
                np.take_along_axis(by_vote / by_vote.sum(axis=0), votes + 1, axis=0)).sum(axis=1))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return good


def judge(docs: DataFrame, label: str = "measured") -> DataFrame:
    """Add the measures, ``base_failed``, ``p_good`` and ``kept`` to measured documents.

    ``docs`` has the columns of MEASURES. Documents of under ten words, or with
    over a fifth of their words in repeated windows, fail outright. Every row
    gets a verdict, repeated rows the same one.
    """
    def value(share: str) -> Column:
        return F.expr(f"CASE WHEN n_words > 0 THEN {share} END")

    votes = [F.when(value(share) > bad, -1).otherwise(0) for share, _, bad in RULES.values()]
    ordinary = reduce(and_, [value(share) <= most for share, most, _ in RULES.values()])
    votes.append(F.when(ordinary, 1).otherwise(0))
    rows = stored(docs.withColumn("_votes", F.array(*votes)), label)
    # At most 2 ** len(votes) rows.
    patterns = rows.groupBy("_votes").agg(F.count("*").alias("n")).collect()
    table = np.array([p["_votes"] for p in patterns], dtype=int).reshape(-1, len(votes))
    good = fit_votes(table, np.array([p["n"] for p in patterns], dtype=float))
    chances = docs.sparkSession.createDataFrame(
        [(p["_votes"], float(g)) for p, g in zip(patterns, good)], "_votes array<int>, p_good double")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (rows.join(F.broadcast(chances), "_votes", "left").drop("_votes")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("p_good") >= 0.5)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    measured = documents(spark, folder).select("doc_id", measure("text").alias("m")).select("doc_id", "m.*")
    return judge(measured).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                  "n_repeat_words", "base_failed", "kept", "p_good")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    whole = docs.select(F.struct(*docs.columns).alias("_doc"), measure("text").alias("m"))
    return judge(whole.select("_doc", "m.*")).where("kept").select("_doc.*")
