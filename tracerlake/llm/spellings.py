"""Groups spelling variants: words that differ by one letter, led by their most usual form.

Candidates come from PartEnum signatures. A word is a binary vector over
(letter, occurrence), and one edit changes at most two of its bits: an
inserted or deleted letter changes one, a replaced letter two. With the letters
dealt to three parts, two words one edit apart therefore agree in at least one
part exactly. One edit also leaves either the first or the last half of a word
untouched, so a signature is one part together with one half. Words that share
a signature meet in an equi-join, and only pairs one edit apart leave it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracerlake.llm.common import ascii_lower, stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
PARTS = 3
TILE = 1000


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters of a text, A to Z in lower case; none for a null text."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(LETTERS), F.lit(0))


def usual_words(occurrences: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Every ``word`` of at least ``min_length`` characters, with its number of rows ``n``.

    ``occurrences`` has one row per occurrence; null words and other columns are ignored.
    """
    return (occurrences.where(F.length("word") >= min_length).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def _signatures(words: DataFrame, shorter: Column) -> DataFrame:
    """One row per signature of each word, for partners that make ``shorter`` the shorter length."""
    letters = F.split("word", "")
    half = F.floor(shorter / 2).cast("int")
    halves = F.array(F.struct(F.lit("first").alias("side"), F.left("word", half).alias("half")),
                     F.struct(F.lit("last").alias("side"), F.right("word", (shorter - half).cast("int")).alias("half")))
    parts = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.struct(i.alias("part"), F.array_join(
        F.array_sort(F.filter(letters, lambda c: F.pmod(F.crc32(c), F.lit(PARTS)) == i)), "").alias("letters")))
    return (words.select("word", "n", shorter.alias("shorter"), F.explode(halves).alias("h"), parts.alias("parts"))
            .select("word", "n", "shorter", "h", F.explode("parts").alias("p"))
            .select("word", "n", F.xxhash64("shorter", "h", "p").alias("signature")))


def near_pairs(words: DataFrame) -> DataFrame:
    """Every pair of words exactly one edit apart, once in each direction: word, n, other, other_n.

    ``words`` has distinct words of at least two characters and is read more
    than once. Signatures that very many words share are cut into tiles, so no
    task compares such a group alone.
    """
    length = F.length("word")
    left = _signatures(words, length)
    right = left.unionByName(_signatures(words.where(length > 2), length - 1))
    crowded = (left.groupBy("signature").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
               .where("tiles > 1"))
    tiles = F.coalesce("tiles", F.lit(1))
    left = left.join(crowded, "signature", "left").withColumn("tile", F.pmod(F.xxhash64("word"), tiles).cast("int"))
    right = (right.join(crowded, "signature", "left")
             .withColumn("tile", F.explode(F.sequence(F.lit(0), tiles - 1))))
    a, b = left.alias("a"), right.alias("b")
    longer = F.length("b.word") > F.length("a.word")
    same = (F.length("b.word") == F.length("a.word")) & (F.col("b.word") > F.col("a.word"))
    pairs = (a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.tile") == F.col("b.tile"))
                    & (longer | same) & (F.levenshtein("a.word", "b.word", 1) == 1))
             .select(F.col("a.word").alias("word"), F.col("a.n").alias("n"),
                     F.col("b.word").alias("other"), F.col("b.n").alias("other_n")).distinct())
    both = F.array(F.struct("word", "n", "other", "other_n"),
                   F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"),
                            F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to their last: each round doubles the steps taken, until none changes.

    Every form is several times as frequent as its word, so paths are short
    and have no circles.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(further, "root", "left"), "spelling-roots")
        if step.where("next IS NOT NULL").isEmpty():
            return roots
        roots = step.select("word", F.coalesce("next", "root").alias("root"))


def spelling_groups(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Each word with its more usual form and the root of its group.

    ``words`` has distinct ``word`` and their counts ``n``. A word's form is
    its most frequent neighbour (of equals the first in code-point order), if
    that is at least ``ratio`` times as frequent; else null. ``root`` follows
    forms to the last, and is the word itself without a form. ``n_near``
    counts all neighbours. An empty table gives no rows.
    """
    words = stored(words.select("word", "n"), "spelling-words")
    best = F.min(F.struct((-F.col("other_n")).alias("minus"), F.col("other").alias("word")))
    near = (near_pairs(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
            .withColumn("usual", -F.col("best.minus") >= ratio * F.col("n"))
            .select("word", "n_near", F.when(F.col("usual"), F.col("best.word")).alias("form"),
                    F.when(F.col("usual"), -F.col("best.minus")).alias("form_n")))
    near = stored(near, "spelling-forms")
    roots = _roots(near.where("form IS NOT NULL"))
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", F.coalesce("root", "word").alias("root"), "form", "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))


def document_spellings(docs: DataFrame) -> DataFrame:
    """The spelling groups of all words in the documents' texts."""
    return spelling_groups(usual_words(docs.select(F.explode(letter_runs(F.col("text"))).alias("word"))))
