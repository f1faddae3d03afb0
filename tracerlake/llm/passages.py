"""Removal of passages that occur more than once.

Every window of consecutive words is represented by its smallest short-run
hash, its anchor; equal windows have equal anchors. Anchors are few, so they are
counted first, and only windows whose anchor occurs twice are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracerlake.llm.common import documents, stored, text_slices
from tracerlake.llm.word_runs import FIND_WORDS, run_hashes, sliding, split_words

RUN = 8


def _windows(texts: list[str], width: int) -> tuple[np.ndarray, ...]:
    """Word hashes, short-run hashes, the anchor of each window, whether it lies in one text, and text ends."""
    words, ends = split_words(texts)
    runs = run_hashes(words, RUN)
    anchors = sliding(runs, width - RUN + 1, np.minimum)
    starts = np.arange(len(anchors))
    return words, runs, anchors, starts + width <= ends[np.searchsorted(ends, starts, side="right")], ends


def repeated_windows(rows: DataFrame, width: int) -> DataFrame:
    """Per ``key`` the first words of its windows that also start elsewhere. ``rows`` has key and text."""
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_slices(batches):
            _, runs, smallest, inside, ends = _windows(batch["text"].tolist(), width)
            if not inside.any():
                continue
            reach = width - RUN + 1
            edge = np.zeros(reach - 1, np.uint64)
            chosen = np.flatnonzero(
                sliding(np.concatenate([edge, np.where(inside, smallest, 0).astype(np.uint64), edge]), reach, np.maximum) == runs)
            yield pd.DataFrame({"anchor": runs[chosen].view(np.int64),
                                "key": batch["key"].to_numpy()[np.searchsorted(ends, chosen, side="right")]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_slices(batches):
            words, _, smallest, inside, ends = _windows(batch["text"].tolist(), width)
            whole = run_hashes(words, width).view(np.int64)
            firsts = np.concatenate([[0], ends[:-1]])
            for key, first, end, wanted in zip(batch["key"], firsts, ends, batch["anchors"]):
                last = max(first, end - width + 1)
                at = np.flatnonzero(np.isin(smallest[first:last].view(np.int64), np.asarray(wanted)))
                yield pd.DataFrame({"window": whole[first + at], "key": key, "at": at.astype(np.int32)})

    found = stored(rows.mapInPandas(anchors, "anchor long, key long"), "anchors")
    twice = stored(found.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    wanted = found.join(twice, "anchor").groupBy("key").agg(F.collect_set("anchor").alias("anchors"))
    windows = stored(rows.join(wanted, "key").select("key", "text", "anchors")
                     .mapInPandas(compare, "window long, key long, at int"), "windows")
    again = stored(windows.groupBy("window").count().where("count > 1").select("window"), "repeated-windows")
    return stored(windows.join(again, "window").groupBy("key").agg(F.collect_set("at").alias("starts")), "starts")


def drop_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Documents without the words of any ``width``-word window that also starts elsewhere.

    Returns doc_id, n_words, n_removed and the kept words joined by spaces. Null
    and empty texts have no words; of repeated rows no long passage stays.
    Windows are compared by 64-bit hashes.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "key", F.xxhash64("doc_id", "text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_slices(batches):
            out = []
            for text, starts in zip(batch["text"], batch["starts"]):
                words = FIND_WORDS.findall(text)
                if starts is None or not len(starts):
                    out.append((len(words), 0, " ".join(words)))
                    continue
                starts = np.asarray(starts)
                change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(
                    starts + width, minlength=len(words) + 1)
                stay = np.cumsum(change)[:-1] == 0
                out.append((len(words), int((~stay).sum()), " ".join([words[i] for i in np.flatnonzero(stay)])))
            yield pd.DataFrame(out, columns=["n_words", "n_removed", "text"]).assign(doc_id=batch["doc_id"].to_numpy())

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, text string"
    return (rows.join(repeated_windows(rows.select("key", "text"), width), "key", "left")
            .select("doc_id", "text", "starts").mapInPandas(cut, schema))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its words, those in passages of 35 words found elsewhere, and a hash of the rest."""
    return drop_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
