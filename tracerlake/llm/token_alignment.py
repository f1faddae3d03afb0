"""Aligns the tokens of a byte-level BPE with those of a piece model with byte fallback.

Neither vocabulary joins letters across the single space before a word, so a
text is cut there and each distinct stretch is encoded once. Within a stretch
the character offsets of the tokenizers library and the spans of the
sentencepiece library show where tokens end. Where a token holds only part of
a character, its decoded bytes say where it ends instead.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tracerlake.llm.bpe import byte_letters
from tracerlake.llm.common import documents, stored, text_slices

STRETCH_END = re.compile(r"(?<=\S) (?=\S)")
REMEMBERED_CHARACTERS = 8_000_000
LEARNED_TOGETHER = 1000
COMMON_PAIRS = 500_000
PAIRS_PER_TOKEN = 32
ONCE = np.ones(1, np.int64).tobytes()


def long_groups(a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs and their number for groups with very many tokens, counted per distinct id first."""
    found: Counter[int] = Counter()
    for group in range(a_group[-1] + 1):
        right = Counter(b[b_group == group].tolist())
        for x, n in Counter(a[a_group == group].tolist()).items():
            for y, m in right.items():
                found[(x << 32) + y] += n * m
    return np.fromiter(found.keys(), np.int64, len(found)), np.fromiter(found.values(), np.int64, len(found))


class Aligner:
    """Aligns texts for one pair of vocabularies, remembering stretches it has met."""

    def __init__(self, byte_bpe: str, pieces: str):
        self.a = Tokenizer.from_file(byte_bpe)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        letters = {c: b for b, c in byte_letters().items()}
        self.a_bytes = {i: bytes(letters[c] for c in t) for t, i in self.a.get_vocab(with_added_tokens=False).items()
                        if all(c in letters for c in t)}
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError("the piece model joins letters across spaces")
        self.whole = [not self.b.is_byte(i) for i in range(len(names))]
        self.b_bytes = [name.replace("▁", " ").encode() if whole else bytes([int(name[3:5], 16)])
                        for name, whole in zip(names, self.whole)]
        self.known: dict[str, tuple | None] = {}
        self.size = 0
        self.shown: list[str] = []

    def _learn(self, stretches: list[str]) -> None:
        """Align new stretches, encoded as one text; None marks one whose tokens don't spell it exactly."""
        text = " ".join(stretches)
        a, pieces = self.a.encode(" " + text, add_special_tokens=False), self.b.encode(text, return_type="proto").pieces
        a_ids, b_ids = a.ids, [p.id for p in pieces]
        a_bytes, b_bytes = [self.a_bytes[i] for i in a_ids], [self.b_bytes[i] for i in b_ids]
        if not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            half = len(stretches) // 2
            if half:
                self._learn(stretches[:half])
                self._learn(stretches[half:])
            else:
                self.known[text] = None
            return
        # Offsets count characters and spans count bytes, the added space excepted.
        a_ends = np.array([end for _, end in a.offsets] if text.isascii() else list(accumulate(map(len, a_bytes))))
        b_ends = np.array([p.end + 1 for p in pieces] if all(map(self.whole.__getitem__, b_ids))
                          else list(accumulate(map(len, b_bytes))))
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_tokens, b_tokens = np.array(a_ids), np.array(b_ids)
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        # How many tokens of each kind come before each group.
        a_before, b_before = (np.searchsorted(g, np.arange(len(common) + 1)) for g in (a_group, b_group))
        partners = np.diff(b_before)[a_group]
        pairs_before = np.concatenate([[0], np.cumsum(partners)])
        if pairs_before[-1] <= PAIRS_PER_TOKEN * (len(a_ids) + len(b_ids)):
            partner = np.arange(pairs_before[-1]) - np.repeat(pairs_before[:-1] - b_before[a_group], partners)
            pairs = (np.repeat(a_tokens, partners) << 32) + b_tokens[partner]
            links = np.zeros(0, np.int64)  # each pair once
        elif len(stretches) > 1:
            for stretch in stretches:
                self._learn([stretch])
            return
        else:
            pairs, links = long_groups(a_tokens, a_group, b_tokens, b_group)
            pairs_before = np.full(len(a_ids) + 1, len(pairs))
            pairs_before[0] = 0
        # Each token's text carries what separates it from the next one.
        shown = np.empty(len(a_ids) + len(b_ids), np.int64)
        shown[np.arange(len(a_ids)) + b_before[a_group]] = 3 * a_tokens + np.isin(a_ends, common, assume_unique=True)
        shown[np.arange(len(b_ids)) + a_before[b_group + 1]] = 3 * b_tokens + 2 * np.isin(b_ends, common, assume_unique=True)
        if not self.shown:
            self.shown = [f"{i}{separator}" for i in range(max(len(self.a_bytes), len(self.b_bytes)) + 1) for separator in ",|;"]
        names = list(map(self.shown.__getitem__, shown.tolist()))
        groups = np.searchsorted(common, np.cumsum([1 + len(s.encode()) for s in stretches])) + 1
        i, j, g, n = 0, 0, 0, 0
        for stretch, to_g, to_i, to_j, to_n in zip(stretches, groups.tolist(), a_before[groups].tolist(),
                                                   b_before[groups].tolist(), pairs_before[a_before[groups]].tolist()):
            self.known[stretch] = (to_i - i, to_j - j, to_g - g, "".join(names[i + j:to_i + to_j])[:-1],
                                   pairs[n:to_n].tobytes(), links[n:to_n].tobytes())
            i, j, g, n = to_i, to_j, to_g, to_n

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """Per text: n_a, n_b, n_groups, groups, pairs and links; zeros and no pairs without tokens."""
        if self.size > REMEMBERED_CHARACTERS:
            self.known.clear()
            self.size = 0
        none = np.zeros(0, np.int64)
        cut = [STRETCH_END.split(text) if text else [] for text in texts]
        new = {s for parts in cut for s in parts if s not in self.known}
        # White space at the end of a text would run on into the next stretch.
        open_ends = [s for s in new if s[-1].isspace()]
        closed = list(new.difference(open_ends))
        for group in [[s] for s in open_ends] + [closed[i:i + LEARNED_TOGETHER]
                                                 for i in range(0, len(closed), LEARNED_TOGETHER)]:
            self._learn(group)
        self.size += sum(map(len, new))
        for parts in cut:
            found = [self.known[s] for s in parts]
            if not found or None in found:
                yield 0, 0, 0, "", none, none
                continue
            n_a, n_b, n_groups, groups, pairs, links = zip(*found)
            codes = np.frombuffer(b"".join(pairs), np.int64)
            if any(links):
                often = b"".join([n or ONCE * (len(p) // 8) for n, p in zip(links, pairs)])
                codes, place = np.unique(codes, return_inverse=True)
                counts = np.bincount(place, np.frombuffer(often, np.int64), len(codes)).astype(np.int64)
            else:
                codes, counts = np.unique(codes, return_counts=True)
            yield sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), codes, counts


@lru_cache(maxsize=1)
def aligner(byte_bpe: str, pieces: str) -> Aligner:
    """One aligner per Python worker and pair of files."""
    return Aligner(byte_bpe, pieces)


ALIGNED = [StructField("n_a", LongType()), StructField("n_b", LongType()), StructField("n_groups", LongType()),
           StructField("groups", StringType()), StructField("pairs", ArrayType(LongType())),
           StructField("links", ArrayType(LongType()))]


def align_documents(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """The smallest groups of tokens of both vocabularies that cover the same bytes, per document.

    The first vocabulary encodes each text with a space before it, the second
    adds that space itself. ``groups`` reads ``a1,a2|b1;a3|b2,b3`` with the ids
    of both in order. ``pairs`` has each pair of ids that share a group, as
    first id times 2^32 plus second, and ``links`` how many occurrences pair
    up. A null or empty text, or one that either vocabulary can't spell
    exactly, has zeros and no groups. Columns other than doc_id and text are
    left out; every row is aligned on its own.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in text_slices(batches):
            found = list(aligner(byte_bpe, pieces).align(rows["text"].tolist()))
            columns = {f.name: list(values) for f, values in zip(ALIGNED, zip(*found))}
            yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), **columns})

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(run, StructType([docs.schema["doc_id"], *ALIGNED])))


def link_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each pair of ids is linked, and whether that is its first id's highest count."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    counts = stored(counts.withColumn("a", F.shiftright("pair", 32).cast("int")), "link-counts")
    # One row per id of the first vocabulary.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("documents").alias("highest")))
    return counts.join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def link_strengths(aligned: DataFrame) -> DataFrame:
    """Per document how many links are their first id's best, and the counts summed over links.

    ``aligned`` should be a stored table with a unique ``row``. The most common
    pairs, a fixed number, are looked up where the documents lie; only links of
    rarer pairs are shuffled, and none of those is frequent.
    """
    counts = stored(link_counts(aligned), "link-counts")
    common = F.broadcast(stored(counts.orderBy(F.desc("documents"), "pair").limit(COMMON_PAIRS), "common-links"))
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "links"))).withColumnRenamed("pairs", "pair")
    rare = links.join(common, "pair", "left_anti").join(counts.join(common, "pair", "left_anti"), "pair")

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                                        F.sum(F.col("links") * F.col("documents")).alias("count_sum"))

    return (summed(links.join(common, "pair")).unionByName(summed(rare)).groupBy("row")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token groups of all documents under two vocabularies, and how strong their links are."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    aligned = align_documents(documents(spark, folder), os.path.join(vocabularies, "byte_bpe_50k.json"),
                              os.path.join(vocabularies, "piece_bpe_32k.model"))
    aligned = stored(aligned.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
        F.aggregate("links", F.lit(0).cast("long"), lambda s, n: s + n).alias("n_links"), "pairs", "links"), "aligned")
    return (aligned.drop("pairs", "links").join(link_strengths(aligned), "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
