"""Byte-pair encoding by speculation and verification.

Greedy longest match proposes the tokens of each new word. A proposal is the
true encoding if every pair of neighbours, merged on its own, comes out as the
same two tokens. All pairs of a batch are tested together; only words with a
failing pair go through exact merging. Encoded words are remembered.
"""

from __future__ import annotations

import heapq
import json
import os
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

from tracerlake.llm.common import documents, text_slices

END = "</w>"
SPACE = r"\t-\r \x85\xa0  -     　"
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
# Python and the tokenizers library fold case alike for these characters.
UNUSUAL = regex.compile(r"[^\x00-\x1b\x20-ɏ -⁯€、-ヿ一-鿿]")
REMEMBERED_CHARACTERS = 3_000_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_letters() -> dict[int, str]:
    """Printable bytes stand for themselves, the others for letters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts with a vocabulary whose words end in ``</w>``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.library = Tokenizer.from_file(path)
        self.vocab: dict[str, int] = model["vocab"]
        self.token = {i: t for t, i in self.vocab.items()}
        self.rank = {tuple(m): i for i, m in enumerate(model["merges"])}
        # Each token's last merge, and the ranks of all pairs, by ids.
        self.made = {self.vocab[a + b]: (i, self.vocab[a], self.vocab[b]) for (a, b), i in self.rank.items()}
        self.id_rank = {(self.vocab[a] << 20) + self.vocab[b]: i for (a, b), i in self.rank.items()}
        # How long tokens are at most that start with the same three letters.
        self.longest: dict[str, int] = {}
        for t in (t.removesuffix(END) for t in self.vocab):
            self.longest[t[:3]] = max(len(t), self.longest.get(t[:3], 2))
        self.letters = byte_letters()
        self.bytes = {c: b for b, c in self.letters.items()}
        self.special = {t.content: (np.array([i], "<u4").tobytes(), t.content) for i, t in self.library.get_added_tokens_decoder().items()}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.compatible: dict[int, bool] = {}
        self.known: dict[str, tuple[bytes, str]] = {}
        self.chunks: dict[str, tuple[bytes, str]] = {}
        self.size = 0

    def merge(self, symbols: list[str]) -> list[str]:
        """Exact merging: the lowest-ranked, then leftmost, pair first."""
        parts: list[str | None] = list(symbols)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
                if (r := self.rank.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue
            parts[i], parts[j] = a + b, None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(parts):
                    pair = (parts[left], parts[right])
                    if (r := self.rank.get(pair)) is not None:
                        heapq.heappush(heap, (r, left, *pair))
        return [p for p in parts if p is not None]

    def symbols(self, tokens: list[str]) -> list[str]:
        """The single letters that tokens are made of, the word's end on its last letter."""
        word = "".join(tokens)
        return [*word[:-len(END) - 1], word[-len(END) - 1:]] if word.endswith(END) and len(word) > len(END) else [*word]

    def propose(self, word: str) -> list[int]:
        ids, at, vocab = [], 0, self.vocab
        while at < len(word):
            for to in range(min(len(word), at + self.longest.get(word[at:at + 3], 2)), at, -1):
                found = vocab.get(word[at:to] + END if to == len(word) else word[at:to])
                if found is not None:
                    break
            ids.append(found)
            at = to
        return ids

    def whole(self, token: int) -> bool:
        """Whether exact merging makes this token of its letters."""
        if token << 20 not in self.compatible:
            self.compatible[token << 20] = self.merge(self.symbols([self.token[token]])) == [self.token[token]]
        return self.compatible[token << 20]

    def stands(self, left: int, right: int) -> bool:
        """Whether two neighbours (or one token, if right is -1) survive exact merging.

        The merges next to their border are undone, the latest first. No pair
        across the border may come before the merge that was undone last.
        """
        if right < 0 or not (self.whole(left) and self.whole(right)):
            return right < 0 and self.whole(left)
        limit, none = len(self.rank), (-1, -1, -1)
        while self.id_rank.get((left << 20) + right, limit) >= limit:
            (i, _, end), (j, start, _) = self.made.get(left, none), self.made.get(right, none)
            if i == j == -1:
                return True
            # Of equal pairs the leftmost is merged first.
            left, right, limit = (end, right, i) if i > j else (left, start, j + 1)
        return False

    def learn(self, words: list[str]) -> None:
        """Encode new words and remember them."""
        spelled = ["".join(map(self.letters.__getitem__, w.encode())) for w in words]
        proposals = [self.propose(w) for w in spelled]
        firsts = np.cumsum([0, *(max(1, len(p) - 1) for p in proposals)])[:-1]
        pairs = np.array([code for p in proposals for code in (
            [(a << 20) + b + 1 for a, b in zip(p, p[1:])] or [p[0] << 20])], dtype=np.int64)
        codes, place = np.unique(pairs, return_inverse=True)
        for code in codes.tolist():
            if code not in self.compatible:
                self.compatible[code] = self.stands(code >> 20, (code & 0xFFFFF) - 1)
        good = np.array([self.compatible[c] for c in codes.tolist()])[place]
        for word, letters, ids, right in zip(words, spelled, proposals, np.logical_and.reduceat(good, firsts)):
            if not right:
                ids = [self.vocab[t] for t in self.merge(self.symbols([letters + END]))]
            self.known[word] = (struct.pack(f"<{len(ids)}I", *ids), " ".join(map(self.token.__getitem__, ids)))

    def pieces(self, text: str) -> list[str]:
        """The library's own split of a text, for characters that need it."""
        found = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(map(self.bytes.__getitem__, w)).decode() for w, _ in found]

    def remember(self, chunks: set[str], pieces: set[str]) -> None:
        """Encode new chunks between white space, and new pieces."""
        cut = {c: PIECE.findall(unicodedata.normalize("NFC", c).lower()) for c in chunks}
        new = [p for p in pieces.union(*cut.values()) if p not in self.known]
        if new:
            self.learn(new)
        self.size += sum(map(len, new)) + sum(map(len, chunks))
        for chunk, parts in cut.items():
            found = [self.known[p] for p in parts]
            self.chunks[chunk] = found[0] if len(found) == 1 else (
                b"".join([f[0] for f in found]), " ".join([f[1] for f in found]))

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Ids (little-endian, 32 bits each) and decoded text of each text."""
        if self.size > REMEMBERED_CHARACTERS:
            self.known.clear()
            self.chunks.clear()
            self.size = 0
        cut: list[list[tuple[list[str], dict[str, tuple[bytes, str]]]]] = []
        chunks: set[str] = set()
        pieces: set[str] = set()
        for text in texts:
            cut.append([])
            for i, part in enumerate(self.split.split(text) if self.split else [text]):
                if i % 2:
                    cut[-1].append(([part], self.special))
                elif UNUSUAL.search(part):
                    cut[-1].append((self.pieces(part), self.known))
                    pieces.update(cut[-1][-1][0])
                else:
                    cut[-1].append((part.split(), self.chunks))
                    chunks.update(cut[-1][-1][0])
        self.remember({c for c in chunks if c not in self.chunks}, pieces)
        for parts in cut:
            found = [known[w] for words, known in parts for w in words]
            yield b"".join([f[0] for f in found]), " ".join([f[1] for f in found])


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and file."""
    return WordEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document its token ids as little-endian 32-bit integers and the text they decode to.

    A null or empty text has no ids and decodes to an empty text. Every row is
    encoded on its own; columns other than doc_id and text are left out.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_slices(batches):
            rows = list(encoder(tokenizer).encode(batch["text"].tolist()))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [r[0] for r in rows],
                                "decoded": [r[1] for r in rows]})

    schema = StructType([docs.schema["doc_id"], StructField("ids", BinaryType()), StructField("decoded", StringType())])
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, schema)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and hashes of the ids and the decoded text of all documents."""
    return encode_documents(documents(spark, folder), default_tokenizer()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
