"""Source divergence, hash trees and nearest vectors against plain versions."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import term_divergence
from blotter.llm.merkle_manifest import manifest
from blotter.llm.near_vectors import nearest_vectors
from blotter.llm.term_divergence import divergence

WORD = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda found: found.group().lower(), text)


def _divergence(docs, least, top):
    """The whole definition over rows ``(lang, source, text)``, word by word."""
    uses, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        words = WORD.findall(_lower(text or ""))
        uses[lang or "", source or ""].update(words)
        holders[lang or ""].update(set(words))
    out = []
    for lang in holders:
        kept = [word for word, documents in holders[lang].items() if documents >= least]
        counts = {source: [found[word] for word in kept] for (its, source), found in uses.items() if its == lang}

        def shares(count):
            return [1 + 10**9 * (uses + 5) // (sum(count) + 5 * len(kept)) for uses in count]

        of_lang = shares([sum(column) for column in zip(*counts.values())])
        part = {source: shares(count) for source, count in counts.items()}
        for source, own in part.items():
            pairs = [(sum(abs(p - q) for p, q in zip(own, other)), item) for item, other in part.items() if item != source]
            terms = [(p - q, word) for p, q, word, used in zip(own, of_lang, kept, counts[source]) if used and p > q]
            for name, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(found, key=lambda entry: (-entry[0], entry[1].encode()))[:most]
                out += [(lang, source, name, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("least,block", [(3, 1 << 22), (1, 200), (1000, 1 << 22)])
def test_divergence_equals_a_count_word_by_word(spark, monkeypatch, least, block):
    monkeypatch.setattr(term_divergence, "BLOCK_BYTES", block)
    monkeypatch.setattr(term_divergence, "WORDS_AT_ONCE", 40)
    rng = np.random.default_rng(3)
    # made up for the test: short and very long words, digits inside words, letters beyond ASCII
    words = ["THE", "the", "élan", "Élan", "straße", "x1y", "longerthaneight", "longerthanether", "longerthan", "日本語の文章", "a" * 70, "a" * 71, "b" * 64]
    words += [f"w{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(150)]
    docs = [(("en", "fr", None)[rng.integers(3)], ("s1", "S1", "s2", "", None)[rng.integers(5)],
             rng.choice(["", " ", "\n", "-"]).join(rng.choice(words, rng.integers(0, 30)).tolist())) for _ in range(300)]
    docs += [("de", "only", None), ("de", "too", ""), ("en", "s1", docs[0][2]), ("en", "s1", docs[0][2])]
    table = spark.createDataFrame(docs, "lang string, source string, text string").withColumn("term", F.lit(1)).repartition(3)
    got = divergence(table, least, 5)
    assert sorted(map(tuple, got.collect())) == _divergence(docs, least, 5)
    assert divergence(table.limit(0)).count() == 0


def _digest(text):
    return sha256(text.encode()).hexdigest()


def _tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest("".join(levels[-1][n:n + 16])) for n in range(0, len(levels[-1]), 16)])
    return levels


def _siblings(levels, n):
    for nodes in levels[:-1]:
        first = n // 16 * 16
        yield nodes[first:n], nodes[n + 1:first + 16]
        n //= 16


def _proofs(rows, changed):
    """Proof of each row ``(id, group, text)`` from whole trees; ``changed`` are the texts received."""
    def leaf(row, text):
        return _digest("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in (row[0], row[1], text)))

    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: _tree([leaf(row, row[2]) for row in sorted(groups[name], key=lambda row: row[0])]) for name in names}
    top = _tree([trees[name][-1][0] for name in names])
    for place, name in enumerate(names):
        for n, row in enumerate(sorted(groups[name], key=lambda row: row[0])):
            steps = [*_siblings(trees[name], n), *_siblings(top, place)]
            node = leaf(row, changed.get(row[0], row[2]))
            for before, after in steps:
                node = _digest("".join([*before, node, *after]))
            yield (row[0], trees[name][0][n], trees[name][-1][0], top[-1][0],
                   _digest("".join("".join(before + after) for before, after in steps)), node, node == top[-1][0])


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_manifest_equals_whole_trees(spark, levels):
    sizes = {"big": 4900, "one": 1, None: 17, "": 16, "é": 257, **{f"s{n}": 2 for n in range(15)}}
    rows, number = [], 0
    for name, size in sizes.items():
        for _ in range(size):
            number += 1
            rows.append((number * 7919 % 100_003, name, None if number % 11 == 0 else f"Text {number}"))
    changed = {row[0]: row[2].lower() for row in rows if row[2] and row[0] % 5 == 0}
    table = spark.createDataFrame(rows, "doc_id bigint, source string, text string").withColumn("tree", F.lit("x")).repartition(5)
    received = {"text": F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))}
    got = manifest(table, ["doc_id", "source", "text"], received=received, height=levels).collect()
    assert sorted(map(tuple, got)) == sorted(_proofs(rows, changed))
    assert 0 < sum(not row.verified for row in got) == len(changed)


def test_manifest_of_odd_tables(spark):
    schema = "doc_id bigint, source string, text string"
    assert manifest(spark.createDataFrame([], schema), ["doc_id", "text"]).count() == 0
    # made up for the test: repeated rows and ids, a NULL id
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", None), (None, "a", "y"), (None, None, "y")]
    got = manifest(spark.createDataFrame(rows, schema), ["doc_id", "text"]).collect()
    assert len(got) == 5 and all(row.verified for row in got) and len({row.root for row in got}) == 1


def _neighbours(rows, k):
    """Nearest neighbours of rows with an id divisible by 10, by all distances."""
    usable = {name: vector for name, vector in rows if vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector)}
    for query, asked in usable.items():
        if query % 10 == 0:
            near = sorted((math.dist(asked, vector), name) for name, vector in usable.items() if name != query and len(vector) == len(asked))
            yield from ((query, rank, name, round(distance, 9)) for rank, (distance, name) in enumerate(near[:k], 1))


@pytest.mark.parametrize("tile", [20, 100_000])
def test_neighbours_equal_all_distances(spark, tile):
    rng = np.random.default_rng(8)
    vectors = np.round(rng.normal(size=(400, 12)) * 10.0 ** rng.integers(-3, 4, (400, 1)), 4)
    vectors[100:160] = vectors[5]  # a large group of copies
    vectors[200:220] = vectors[7] * 1.0001
    rows = [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    # made up for the test: vectors that take no part, and some of another length
    rows += [(400, None), (410, []), (420, [0.0] * 12), (430, [1.0] * 11 + [None]), (440, [1.0] * 11 + [math.nan]), (450, [1.0] * 11 + [math.inf])]
    rows += [(460, [1.0, 2.0]), (461, [1.0, 3.0]), (470, [5.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("vector", F.lit(1)).repartition(3)
    found = nearest_vectors(table, table.where("vec_id % 10 = 0"), 5, tile=(tile, 3 * tile, tile))
    assert sorted((*row[:3], round(row[3], 9)) for row in map(tuple, found.collect())) == sorted(_neighbours(rows, 5))
    assert nearest_vectors(table.limit(0), table).count() == 0
