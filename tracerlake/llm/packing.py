"""Best-fit packing of tokenised documents into sequences of fixed length.

Documents are sorted by length, largest first, and gaps by size. In each round
all documents of the next length go to the smallest gaps that hold them;
documents that want the same gap are served by rank, gaps shrink, and the next
round starts. Documents of one length are interchangeable, as are gaps of one
size, so a round handles them as runs: the sweep works on one count per length,
and Spark ranks the documents and gives each its place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tracerlake.llm.bpe import default_tokenizer
from tracerlake.llm.common import documents, numbered, stored, text_slices
from tracerlake.llm.token_ids import id_encoder

SEPARATOR = np.array([0], "<u4").tobytes()


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Token pieces of at most ``capacity``: each document's ids and a separator, cut only if longer."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_slices(batches):
            rows = []
            for doc, ids in zip(batch["doc_id"], id_encoder(tokenizer).encode(batch["text"].tolist())):
                ids += SEPARATOR
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    schema = StructType([docs.schema["doc_id"], StructField("piece", IntegerType()), *(
        StructField(n, LongType()) for n in ("start", "length", "ids_crc32")), StructField("ids", BinaryType())])
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, schema)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Runs of equal documents in neighbouring sequences: (length, first rank, first sequence, offset)."""
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    runs, opened = [], 0

    def add(gap: int, first: int, n: int) -> None:
        if gap not in gaps:
            gaps[gap] = []
            insort(sizes, gap)
        gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                new = -(-left // (capacity // length))
                add(capacity, opened, new)
                opened += new
                continue
            gap = sizes[at]
            first, n = gaps[gap].pop()
            taken = min(n, left)
            if taken < n:
                gaps[gap].append((first + taken, n - taken))
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            runs.append((length, rank, first, capacity - gap))
            if gap > length:
                add(gap - length, first, taken)
            rank, left = rank + taken, left - taken
    return runs


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Place every piece of every document in a sequence.

    A sequence is the ``ids`` of its pieces (little-endian, 32 bits each) in the
    order of ``offset``, which counts tokens.
    A null text counts as empty and takes one token, the separator. Repeated
    rows are packed as often as they occur. An empty table gives no rows.
    """
    pieces = stored(cut_documents(docs, tokenizer, capacity), "pieces")
    # At most `capacity` rows, one per length.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = np.array(sorted(best_fit(counts, capacity)), dtype=np.int64).reshape(-1, 4)
    keys = (runs[:, 0] << 48) + runs[:, 1]

    @pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = runs[np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + rank.to_numpy() - run[:, 1], "offset": run[:, 3]})

    ranked = numbered(pieces, "length", ["doc_id", "piece", "ids_crc32"], "rank")
    return ranked.withColumn("_place", place("length", "rank")).select(*pieces.columns, "_place.*")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the pieces of all documents lie in sequences of 2048 tokens, with checksums for their ids."""
    return pack_documents(documents(spark, folder), default_tokenizer()).drop("ids")
