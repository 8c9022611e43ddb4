"""Collocations against a plain count of all phrases. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from txnscore.llm.phrases import collocations, phrase_counts, unbranched_paths

FIXED = "the old stone bridge of northern kaveld"


def pieces(text: str) -> list[list[str]]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered)]


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(2)
    vocabulary = ["the", "of", "a", "Éa", "éa", " x", "kaveld", "stone", "old", "in", "x-y", "[b]"]
    out = [("".join(f"{w}{pick.choice([' ', ' ', ' ', '  ', chr(9), '. ', ',', chr(10), ' . '])}" for w in pick.choices(
        vocabulary, weights=range(12, 0, -1), k=80)), pick.choice(["en", "de", None, "a b"])) for _ in range(60)]
    out += [(f"{pick.choice(vocabulary)} {FIXED} {pick.choice(vocabulary)}", "en") for _ in range(30)]
    return [*out, out[0], (None, "en"), ("", None), ("a " * 20_000, "en"), (". \t ,", "xx"), ("one", "one")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*r, 1, "extra") for r in rows], "text string, lang string, n long, phrase string").repartition(5)


@pytest.fixture(scope="module")
def counted(rows):
    counts, totals = {}, Counter()
    for text, lang in rows:
        for words in pieces(text or ""):
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                for at in range(len(words) - k + 1):
                    counts.setdefault(lang or "und", Counter())[tuple(words[at:at + k])] += 1
    return counts, totals


def test_all_counts_come_from_the_longest_grams(documents, counted):
    counts, totals = counted
    got = {(r.lang, r.phrase): r.n for r in phrase_counts(documents, 3, 4).where("words > 0").collect()}
    assert got == {(lang, " ".join(p)): n for lang, found in counts.items() for p, n in found.items() if n >= 4}
    assert {r.lang: r.n for r in phrase_counts(documents).where("words = 0").collect()} == {k: n for k, n in totals.items() if n}


def test_collocations_match_plain_counting(documents, counted):
    counts, totals = counted
    expected = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        kept = [p for p, a in found.items() if not any(len(q) > len(p) and p in (q[:2], q[1:]) and 2 * b >= a for q, b in found.items())]
        scored = []
        for p in kept:
            score, k = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        expected |= {(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                     for i, (score, a, p, left, right) in enumerate(sorted(scored)[:25], 1)}
    got = collocations(documents, top=25).drop("path").collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 50
    assert collocations(documents.where("false")).count() == 0


def test_paths_follow_fixed_phrases(spark):
    made = [(f"w{i} {FIXED} w{i + 1}, northern lights w{i}", "en") for i in range(12)] + [("stone bridge", "en")]
    counts = phrase_counts(spark.createDataFrame(made, "text string, lang string"))
    got = {r.phrase: r.path for r in unbranched_paths(counts).collect()}
    assert got == {**dict.fromkeys(["the old stone", "old stone bridge"], "the old stone bridge"),
                   **dict.fromkeys(["stone bridge of", "bridge of northern", "of northern kaveld"], "stone bridge of northern kaveld")}


def test_each_task_merges_one_shard(spark, documents, monkeypatch):
    seen = []
    frame = type(documents)
    merge = frame.mapInArrow

    def watched(self, run, schema, *more):
        if "grams" in self.columns:
            seen.extend(r.n for r in self.groupBy(F.spark_partition_id()).agg(F.count_distinct("shard").alias("n")).collect())
        return merge(self, run, schema, *more)

    monkeypatch.setattr(frame, "mapInArrow", watched)
    phrase_counts(documents)
    assert len(seen) > 8 and set(seen) == {1}
