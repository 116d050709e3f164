"""Phrase mining, conversation tries and neighbour graphs against plain versions, on rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from ridewatch.llm import collocations, neighbour_graphs, prefix_trie


def plain_collocations(rows, least, top, inside):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3, 4):
                counts[lang].update(zip(*(words[i:] for i in range(size))))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + s] for p, a in found.items() for s in range(2, len(p)) for i in range(len(p) - s + 1)
                   if 100 * a >= inside * f[p[i:i + s]]}
        scored = []
        for p in found.keys() - covered:
            score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_collocations_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "PHRASES_HELD", 300)  # so that subtrees are written out and containers burst
    monkeypatch.setattr(collocations, "CONTAINER", 64)
    monkeypatch.setattr(collocations, "HASHES_HELD", 500)
    monkeypatch.setattr(collocations, "PHRASES_SPELT", 50)
    monkeypatch.setattr(collocations, "ROWS_ADDED", 3)
    pick = random.Random(5)
    words = ["a", "B", "c", "dd", "é", "über", "x-y", " ", "'s"] + [f"w{i}" for i in range(60)]
    def text():
        out = "".join(pick.choice(words[:9] if pick.random() < .7 else words) + pick.choice([" ", " ", " ", "\t ", ", ", "\n"])
                      for _ in range(pick.randrange(120)))
        return out + "new york city hall " * pick.randrange(2)
    rows = [(pick.choice(["en", "de", None, "und", ""]), text()) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("en", " .\n"), ("xx", "rare words only"), ("en", "long " * 20000), ("en", "a b"), ("en", "a b")]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit(1)).withColumn("f", F.lit("x"))
    found = collocations.collocations(docs.repartition(3), least=4, top=50, inside=80).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 4, 50, 80)
    assert len(found) > 50
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_rare_phrases_are_only_counted_by_hash():
    # Every word is frequent, but only one phrase is.
    words = [f"w{i}" for i in range(40)]
    text = pa.array([f"{a} {b} x. " * (1 + 9 * (a == b == "w7")) for a in words for b in words], pa.string())
    first = collocations._Counter([1], None)
    runs = sorted([*first.add("en", text), *first.rest()], key=lambda r: r.column("lang").null_count)
    sums = pa.Table.from_batches(collocations._add_up({"phrase": 1, "hashed": 10})(runs[-1:]))
    assert sums.num_rows == 42  # "w7 w7", "w7 w7 x" and forty times "w_ x"
    assert sum(pc.sum(r.column("f").flatten()).as_py() for r in runs[:-1]) == 3 * 1609

    table = np.zeros(1 << (collocations.TABLE_BITS - 6), np.uint64)
    at = sums["hashed"].to_numpy() >> (collocations.HASH_BITS - collocations.TABLE_BITS)
    np.bitwise_or.at(table, at >> 6, np.uint64(1) << (at & 63).astype(np.uint64))
    second = collocations._Counter([2, 3, 4], table)
    runs = [*second.add("en", text), *second.rest()]
    found = {p: n for run in runs for phrases, f in zip(run.column("phrase").to_pylist(), run.column("f").to_pylist())
             for p, n in zip(phrases, f)}
    assert found == {"w7 w7": 10, "w7 w7 x": 10} | {f"{w} x": 40 + 9 * (w == "w7") for w in words}


def plain_trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
        ends[turns].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, own in members.items():
        repeats = (len(own) - 1) * len(re.findall(r"[^ \t-\r]+", p[-1][1])) if p else 0
        for depth in range(len(p) + 1):
            leaves[p[:depth]] += not children[p]
            saved[p[:depth]] += repeats
    return {(own[0], len(p), members[p[:-1]][0] if p else None, len(own), children[p], leaves[p], saved[p],
             hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, own in members.items()}


@pytest.mark.parametrize("block", [2, 7, 100_000])
def test_prefix_trie_equals_plain_trie(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block)  # small blocks cut conversations in two
    pick = random.Random(block)
    rows, conversations = [], {}
    for conv in [*range(40), 10**12]:
        turns = [(pick.choice(["user", None]), pick.choice(["hi there", "", None, "so it is "])) for _ in range(pick.randrange(1, 6))]
        turns += [("user", "again")] * (60 if conv == 7 else 0)
        numbers = [None, *range(1, len(turns))]
        rows += [(conv, n, role, text, "x") for n, (role, text) in zip(numbers, turns)]
        conversations[conv] = [(role or "", text or "") for role, text in turns]
    conversations |= {50: [], 51: []}
    rows.append((None, 1, "user", "no conversation", "x"))
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, digest string").repartition(3)
    more = spark.createDataFrame([(50,), (51,), (7,), (None,)], "conv_id long")
    found = prefix_trie.prefix_trie(turns, more).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_trie(conversations)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_perfect_hash_has_no_gaps_and_knows_its_keys():
    keys = np.random.default_rng(3).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    table = prefix_trie.PerfectHash(keys[:4000])
    assert sorted(table.find(keys[:4000])) == list(range(4000))
    assert (table.find(keys[4000:]) == -1).all()


def test_near_neighbours_find_most_of_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graphs, "LEAST_ROWS", 700)  # several shards
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 24)) * rng.uniform(0.5, 2, (2000, 1))
    vectors[500:540] = 4 * vectors[500]  # copies: ties go to the smaller key
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    odd = [(2000, None, 1), (2020, [0.0] * 24, 1), (2040, [None] * 24, 1), (2060, [float("nan")] * 24, 1), (2080, [], 1), (None, rows[0][1], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, shard int").repartition(4)
    found = defaultdict(list)
    for r in neighbour_graphs.near_neighbours(df, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score, r["rank"]))
    assert sorted(found) == list(range(0, 2000, 20))
    hits = 0
    for query, own in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(2000), -scores))[:10]
        hits += len(set(best) & {r[0] for r in own})
        assert [r[2] for r in own] == list(range(1, 11)) and query not in [r[0] for r in own]
        assert np.allclose([r[1] for r in own], scores[[r[0] for r in own]], rtol=1e-12)
    assert hits >= 0.95 * 1000
    assert [r[0] for r in found[520]] == list(range(500, 510))


def test_few_vectors_find_each_other(spark):
    for n in (1, 2, 3, 40):
        rows = [(i, [float(i + 1), 1.0]) for i in range(n)]
        df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        found = neighbour_graphs.near_neighbours(df, F.lit(True), 50).collect()
        assert len(found) == n * (n - 1)
    assert neighbour_graphs.near_neighbours(df.limit(0), F.lit(True), 50).count() == 0
