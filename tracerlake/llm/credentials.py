"""Credentials in texts: known patterns, and learned formats.

Known patterns find labelled credentials. A prefix tree of their shapes is
merged, state by state, where the states' continuations are statistically
compatible; the result is one probabilistic automaton per kind. Every other
long run of key characters is then scored by how much likelier its shape is
under an automaton than among ordinary strings.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tracerlake.llm.common import documents, stored

KINDS = ["assign", "access", "hex"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
DIGIT = re.compile("[0-9]")
# Shorter candidates count only if labelled credentials are as short.
LONG = 20
FOUND = "array<struct<kind:string,start:int,end:int,value:string>>"
SHAPES = str.maketrans({**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "a"),
                        **dict.fromkeys("ghijklmnopqrstuvwxyz", "z"),
                        **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A"), **dict.fromkeys("+/_=-.", "-")})
END = "$"


def find(text: str | None) -> list[tuple[str, int, int, str]]:
    """Known credentials, and as kind "other" all further candidates, with code point offsets."""
    text = text or ""
    spans = [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    others, at, until = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(spans) and spans[at][1] < m.end():
            until = max(until, spans[at][2])
            at += 1
        # Short runs without a digit are words.
        if until <= m.start() and (m.end() - m.start() >= LONG or DIGIT.search(m[0])):
            others.append(("other", m.start(), m.end(), m[0]))
    return spans + others


def find_spans(text: str) -> Column:
    """The credentials and candidates of a text column."""
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "value"), s)) for s in find(t)] for t in texts])
    return pandas_udf(run, FOUND)(text)


class Automaton:
    """A probabilistic automaton inferred from example strings."""

    def __init__(self, examples: Iterable[str], alpha: float = 0.05):
        self.next: dict[int, dict[str, int]] = {0: {}}
        self.count: dict[int, Counter] = defaultdict(Counter)
        for example in examples:
            state = 0
            for letter in example.translate(SHAPES):
                self.count[state][letter] += 1
                state = self.next[state].setdefault(letter, len(self.next))
                self.next.setdefault(state, {})
            self.count[state][END] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states and all their common continuations have compatible frequencies."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.count[a].total(), self.count[b].total()
            if not n or not m:
                continue
            limit = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self.count[a][x] / n - self.count[b][x] / m) > limit
                   for x in self.count[a].keys() | self.count[b].keys()):
                return False
            pairs += [(self.next[a][x], self.next[b][x]) for x in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to a state and its continuations."""
        pairs = [(into, tree)]
        while pairs:
            into, tree = pairs.pop()
            self.count[into].update(self.count[tree])
            for letter, child in self.next[tree].items():
                if letter in self.next[into]:
                    pairs.append((self.next[into][letter], child))
                else:
                    self.next[into][letter] = child

    def _merge_states(self) -> None:
        settled, done = [0], {0}
        at = 0
        while at < len(settled):
            state = settled[at]
            for letter in sorted(self.next[state]):
                child = self.next[state][letter]
                if child in done:
                    continue
                match = next((s for s in settled if self._alike(s, child)), None)
                if match is None:
                    settled.append(child)
                    done.add(child)
                else:
                    self.next[state][letter] = match
                    self._fold(match, child)
            # Folding may have given earlier states new continuations.
            at = next((i for i, s in enumerate(settled) if any(c not in done for c in self.next[s].values())),
                      len(settled))

    def likelihood(self, text: str) -> float:
        """Mean log-probability per character of the shape, its end included."""
        state: int | None = 0
        total = 0.0
        for letter in text.translate(SHAPES) + END:
            seen = self.count[state] if state is not None else Counter()
            total += math.log((seen[letter] + 0.01) / (seen.total() + 0.06))
            state = self.next[state].get(letter) if state is not None else None
        return total / (len(text) + 1)


def learn_formats(found: DataFrame, examples: int = 300) -> dict[str, Automaton]:
    """One automaton per kind, and "other" for ordinary strings, from at most ``examples`` values each."""
    values = found.select(F.explode("found").alias("s")).select("s.kind", "s.value").where(F.length("value") <= 200)
    formats = {}
    for kind in [*KINDS, "other"]:
        # A candidate with a digit may be a credential itself, so it can't stand for ordinary strings.
        fitting = (F.col("kind") == kind) & ((F.col("kind") != "other") | ~F.col("value").rlike("[0-9]"))
        rows = (values.where(fitting).select("value").distinct()
                .orderBy(F.xxhash64("value"), "value").limit(examples).collect())
        if rows:
            formats[kind] = Automaton(sorted(r["value"] for r in rows))
    return formats


def span_chooser(found: DataFrame, margin: float = 0.5) -> Callable[[Iterable], list[tuple[str, int, int, bool]]]:
    """Learn formats and return a function that settles the spans of a text: kind, start, end, learned.

    Candidates get the kind whose format they fit by ``margin`` better than
    ordinary strings; the rest are dropped. A learned span needs a digit and,
    per character, ``margin`` more log-likelihood. It may be as short as the
    shortest labelled credential. ``found`` is a stored table.
    """
    labelled = found.select(F.explode("found").alias("s")).where("s.kind != 'other'")
    shortest = min(LONG, labelled.agg(F.min(F.length("s.value"))).first()[0] or LONG)
    formats = learn_formats(found)
    ordinary = formats.pop("other", None)

    def kind_of(value: str) -> str | None:
        if not formats or len(value) < shortest or not any(map(str.isdigit, value)):
            return None
        best = max(formats, key=lambda k: formats[k].likelihood(value))
        usual = ordinary.likelihood(value) if ordinary else math.log(1 / 6)
        return best if formats[best].likelihood(value) - usual > margin else None

    def choose(row: Iterable) -> list[tuple[str, int, int, bool]]:
        kept = [(s["kind"] if s["kind"] != "other" else kind_of(s["value"]), s["start"], s["end"],
                 s["kind"] == "other") for s in row]
        return sorted((k for k in kept if k[0]), key=lambda k: (k[1], KINDS.index(k[0])))

    return choose


def add_learned(found: DataFrame, margin: float = 0.5) -> DataFrame:
    """Settle the spans of every row by ``span_chooser``; other columns stay."""
    choose = span_chooser(found, margin)

    @pandas_udf("array<struct<kind:string,start:int,end:int,learned:boolean>>")
    def settle(spans: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "learned"), k)) for k in choose(row)] for row in spans])

    return found.withColumn("spans", settle("found")).drop("found")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials in every document; a null text has none."""
    found = stored(documents(spark, folder).select("doc_id", find_spans("text").alias("found")), "secrets")
    known = F.filter("spans", lambda s: ~s["learned"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return add_learned(found).select("doc_id", *map(number, KINDS), F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"),
                                     joined(F.col("spans")).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Documents with every credential replaced by a mask; rows, columns and null texts stay.

    ``n_chars``, where there is one, is counted anew.
    """
    found = stored(docs.select(F.struct(*docs.columns).alias("_doc"), find_spans("text").alias("found")), "secrets")

    choose = span_chooser(found)

    @pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, row in zip(texts, spans):
            parts, at = [], 0
            for _, start, end, _ in choose(row):
                if start >= at:
                    parts += [text[at:start], mask]
                at = max(at, end)
            out.append(text if text is None else "".join(parts) + text[at:])
        return pd.Series(out, dtype=object)

    rows = found.select("_doc.*", masked("_doc.text", "found").alias("_masked"))
    rows = rows.withColumn("text", F.col("_masked")).drop("_masked")
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(docs.columns)
