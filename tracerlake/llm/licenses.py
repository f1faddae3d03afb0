"""Licenses in documents: whole license texts, and the notices by which works state them.

Texts are cut into overlapping windows of word runs (shingles). Each window has
one MinHash per band; a join on equal values retrieves the templates that may
be in a document, which then must hold enough of a template's shingles.
"""

from __future__ import annotations

import math
from itertools import product
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracerlake.llm.common import documents, row_key

SHINGLE = 3
# Every template has at least so many shingles; windows overlap so that one of them holds such a run.
LEAST, WINDOW = 3, 4
SPDX = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() -]+)"


def license_templates() -> list[tuple[str, str]]:
    """License names with their whole texts and their usual notices."""
    found = [(p.stem, p.read_text(encoding="utf-8")) for p in sorted(Path(__file__).with_name("license_texts").iterdir())]
    for verb, (name, said) in product(("Licensed", "Released", "Distributed", "Available"), {
            "MIT": "MIT License", "ISC": "ISC License", "Zlib": "zlib License", "BSL-1.0": "Boost Software License",
            "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License"}.items()):
        found += [(name, f"{verb} under the {said}"), (name, f"{verb} under the terms of the {said}")]
    found += [("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "under the Apache License 2.0"),
              ("MPL-1.1", "Mozilla Public License, version 1.1"), ("MPL-2.0", "Mozilla Public License, version 2.0"),
              ("MPL-2.0", "Mozilla Public License, v. 2.0"), ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
              ("CC0-1.0", "Creative Commons CC0 1.0"), ("CC0-1.0", "under the CC0 1.0")]
    for name, said, versions in (("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
                                 ("LGPL", "GNU Library General Public License", ("2.0",)),
                                 ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
                                 ("AGPL", "GNU Affero General Public License", ("3.0",)),
                                 ("GFDL", "GNU Free Documentation License", ("1.2", "1.3"))):
        for version in versions:
            short = version.removesuffix(".0")
            found += [(f"{name}-{version}", text) for text in (
                f"{said}, version {short}", f"{said} v{short}", f"version {short} of the {said}",
                f"{said} as published by the Free Software Foundation; either version {short} of the License",
                f"{said} as published by the Free Software Foundation; version {short} of the License")]
    terms = {"by": "Attribution", "nc": "NonCommercial", "nd": "NoDerivatives", "sa": "ShareAlike"}
    for kind, version in product(("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"),
                                 ("1.0", "2.0", "2.5", "3.0", "4.0")):
        words = "-".join(terms[k] for k in kind.split("-"))
        found += [(f"CC-{kind.upper()}-{version}", text) for text in (
            f"under CC {kind} {version}", f"under a CC {kind} {version}", f"under the CC {kind} {version}",
            f"Creative Commons {words} {version}", f"creativecommons.org/licenses/{kind}/{version}",
            f"Creative Commons {words.replace('NonCommercial', 'Non-Commercial')} {version}")]
    return list(dict.fromkeys(found))


TEMPLATES = license_templates()


def shingles(text: Column) -> Column:
    """Hashes of all runs of three words, in lower case and without punctuation."""
    plain = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")

    def runs(ws: Column) -> Column:
        return F.when(F.size(ws) >= SHINGLE, F.transform(
            F.sequence(F.lit(0), F.size(ws) - SHINGLE),
            lambda i: F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2)))).otherwise(
            F.array().cast("array<bigint>"))
    return F.transform(F.array(plain), runs)[0]


def bands_for(probability: float) -> int:
    """Bands with which a shortest notice, in a window with one foreign shingle, is retrieved so probably."""
    return math.ceil(math.log(1 - probability) / math.log(1 - LEAST / WINDOW))


def band_values(found: Column, window: int, step: int, bands: int) -> Column:
    """The distinct MinHashes, one per band, of windows that start ``step`` shingles apart."""
    def smallest(part: Column) -> Column:
        return F.array(*(F.array_min(F.transform(part, lambda h, b=band: F.xxhash64(h, F.lit(b))))
                         for band in range(bands)))

    def values(runs: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(runs), F.lit(1)), F.lit(step))
        return F.flatten(F.transform(starts, lambda s: F.transform(F.array(F.slice(runs, s, window)), smallest)[0]))

    # A one-element transform binds the shingles once.
    return F.array_compact(F.array_distinct(F.transform(F.array(found), values)[0]))


def _tests(names: list[str], sets: list[set[int]], share: float) -> list[tuple]:
    """Per template its name, what a document must hold of which shingles, and the templates that explain it.

    Templates of different licenses may be near copies, such as notices that
    differ in a version. Then a document must also hold most of the shingles
    that only this template has; if it has none, the other template wins.
    """
    rows = []
    for a, own in enumerate(sets):
        parts, inside = [(sorted(own), math.ceil(share * len(own)))], []
        for b, other in enumerate(sets):
            if names[a] != names[b] and len(own & other) >= share * len(own):
                if own - other:
                    parts.append((sorted(own - other), len(own - other) // 2 + 1))
                else:
                    inside.append(b)
        rows.append((a, names[a], parts, inside))
    return rows


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]], share: float = 0.8,
                  probability: float = 0.999) -> DataFrame:
    """Per document the names of licenses of which it holds a template, or which it names by an SPDX identifier.

    A document holds a template with at least ``share`` of its shingles.
    ``probability`` is the least with which an unaltered notice is retrieved;
    longer ones fill whole windows and always are. Null and empty texts have no
    licenses.
    """
    spark, bands = docs.sparkSession, bands_for(probability)
    texts = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(templates)], "id int, text string").select(
        "id", shingles(F.col("text")).alias("s"))
    sets = [set(r["s"]) for r in texts.orderBy("id").collect()]
    if min(map(len, sets)) < LEAST:
        raise ValueError(f"a template needs {LEAST} different shingles")
    tests = spark.createDataFrame(_tests([n for n, _ in templates], sets, share), "id int, name string, "
                                  "parts array<struct<hashes:array<bigint>,least:int>>, inside array<int>")
    # Short runs also stand for notices that fill no window of a document.
    known = texts.select("id", F.greatest(F.lit(1), F.floor(F.size("s") / 20)).alias("hits"), F.explode(F.array_union(
        band_values(F.col("s"), WINDOW, 1, bands), band_values(F.col("s"), LEAST, 1, bands))).alias("value"))

    keyed = docs.select("doc_id", row_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    # A whole license text shares many values, so a few chance ones don't retrieve it.
    retrieved = (keyed.select("key", F.explode(band_values(shingles(F.col("text")), WINDOW, WINDOW - LEAST + 1, bands))
                              .alias("value"))
                 .join(F.broadcast(known), "value").groupBy("key", "id")
                 .agg(F.count("*").alias("n"), F.first("hits").alias("hits")).where("n >= hits")
                 .groupBy("key").agg(F.collect_set("id").alias("ids")))
    held = (keyed.join(retrieved, "key").select("key", "ids", shingles(F.col("text")).alias("found"))
            .select("key", "found", F.explode("ids").alias("id")).join(F.broadcast(tests), "id")
            .where(F.forall("parts", lambda p: F.size(F.array_intersect(F.col("found"), p["hashes"])) >= p["least"]))
            .groupBy("key").agg(F.collect_set(F.struct("id", "name", "inside")).alias("held")))
    named = F.transform(F.filter("held", lambda t: ~F.arrays_overlap(t["inside"], F.col("held.id"))), lambda t: t["name"])
    spdx = F.flatten(F.transform(F.regexp_extract_all("text", F.lit(SPDX)), lambda s: F.transform(
        F.split(F.regexp_replace(s, r"[()]|\bWITH +\S+", " "), r" +(?:OR|AND) +"),
        lambda n: F.regexp_replace(F.regexp_extract(n, r"^ *(\S+)", 1), r"(-only|-or-later|\+|\.)$", ""))))
    none = F.array().cast("array<string>")
    stated = F.when(F.contains(F.col("text"), F.lit("SPDX-License-Identifier:")), F.array_remove(spdx, "")).otherwise(none)
    return (keyed.select("doc_id", "key", stated.alias("stated"))
            .join(held, "key", "left")
            .select("doc_id", F.array_sort(F.array_union("stated", F.coalesce(named, none))).alias("licenses")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses of every document."""
    return scan_licenses(documents(spark, folder), TEMPLATES).withColumn("n_licenses", F.size("licenses"))
