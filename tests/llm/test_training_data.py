"""Operators for training data against plain versions, on small rows made up for the tests."""

import base64
import os
import random
import re
import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridewatch.llm import (cap_filters, corpus_bpe, mixture, pieces, private_data, shards, shingle_join,
                           token_counts, top_products, toxicity, warc)

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", "  \n", "it's  we'll 'tis\t12³ über漢字 <|endoftext|>", "ab" * 3000, "same text", "same text"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, long and repeated texts, a repeated key, and columns named like outputs."""
    rows = [(i if i != 6 else 5, t, "x", 7) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, n_tokens int").repartition(2).persist()


def test_corpus_bpe_is_the_librarys_and_decodes(odd_docs):
    import tiktoken
    path = tokenizer("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = corpus_bpe.decode_corpus(corpus_bpe.encode_corpus(odd_docs, path), path).collect()
    assert sorted(r.doc_id for r in rows) == [0, 1, 2, 3, 4, 5, 5]
    for r in rows:
        assert r.token_ids == library.encode_ordinary(ODD[r.doc_id] or "")
        assert bytes(r.decoded) == (ODD[r.doc_id] or "").encode()
    assert corpus_bpe.encode_corpus(odd_docs.limit(0), path).count() == 0


def test_encoding_a_block_takes_a_few_bytes_for_each_byte_of_text():
    merges, table = pieces.rank_merges(Path(tokenizer("byte_bpe_50k.tiktoken")).read_bytes())
    shared = SimpleNamespace(value=(merges.__dict__, pieces.char_classes()))
    rng = np.random.default_rng(5)
    texts = [" ".join(f"{n:x}" for n in rng.integers(0, 200_000, 500) ** 2 // 200_000) for _ in range(3000)] + [None, ""]
    block = pa.RecordBatch.from_pydict({"text": texts, "doc_id": range(len(texts))})
    assert corpus_bpe.BLOCK_BYTES * 0.9 < sum(len(t or "") for t in texts) < corpus_bpe.BLOCK_BYTES

    def peak(made):
        tracemalloc.start()
        made = made()
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert most < 8 * corpus_bpe.BLOCK_BYTES
        return made

    words, places = (peak(lambda: list(corpus_bpe._cut(shared, "text", ["doc_id"], 12, words=w)([block]))) for w in (True, False))
    ids = list(corpus_bpe._encode(shared)(words))
    encoded = peak(lambda: corpus_bpe._join("ids")(pa.Table.from_batches(ids + places)))
    assert encoded["doc_id"].to_pylist() == list(range(len(texts)))
    assert [b"".join(table[i] for i in own).decode() for own in encoded["ids"].to_pylist()] == [t or "" for t in texts]


def test_token_counts_are_the_librarys(odd_docs):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows = token_counts.count_tokens(odd_docs, tokenizer("byte_bpe_50k.json")).collect()
    assert len(rows) == len(ODD)
    assert all(r.n_tokens == len(library.encode(ODD[r.doc_id] or "").ids) for r in rows)


def test_a_new_shard_only_takes_rows_and_slots_have_no_gaps(spark):
    df = spark.range(3000).withColumn("key", F.when(F.col("id") < 900, 1).when(F.col("id") > 2990, None).otherwise(F.col("id")))
    both = df.select("id", shards.shard_of("key", [1, 2, 1]).alias("shard"), shards.shard_of("key", [1, 2, 1, 1]).alias("new"))
    rows = shards.with_slots(both).toPandas()
    assert ((rows.new == rows.shard) | (rows.new == 3)).all() and len(rows) == 3000
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))


def test_shortages_go_to_siblings_before_others(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000), ("b", None, 0)],
                                   "domain string, lang string, tokens long")
    got = {(r.domain, r.lang): r.budget for r in mixture.budgets(leaves, ["domain", "lang"], {("a",): 1.0}, 0.2, 1).collect()}
    assert got[("a", "x")] == 10 and abs(got[("a", "y")] - 191) < 1e-6 and abs(got[("b", "z")] - 201) < 1e-6


def test_mixture_stays_within_budget_and_repeats_epochs(spark):
    docs = spark.range(2000).select("id", F.when(F.col("id") < 100, "s").otherwise("t").alias("source"), F.lit(5).alias("n"))
    got = mixture.mix_sources(docs, "id", F.col("n"), ["source"], {}, share=0.15, max_epochs=4).toPandas()
    small = got[got.source == "s"]
    assert 740 <= 5 * len(small) <= 750 and set(small.epoch) == {0, 1} and (small.groupby("id").size() <= 2).all()
    assert 740 <= 5 * (len(got) - len(small)) <= 750
    assert mixture.mix_sources(docs.limit(0), "id", F.col("n"), ["source"]).count() == 0


@pytest.mark.parametrize("words, least", [(3, 90), (5, 80)])
def test_similar_texts_against_all_pairs(spark, words, least):
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t", "One", "one", "one two"]
    for size in (4, 12, 40, 150):
        base = [rng.choice(vocabulary) for _ in range(size)]
        for _ in range(30):
            edited = list(base)
            for _ in range(rng.randint(0, 1 + size // 30)):
                edited[rng.randrange(size)] = rng.choice(vocabulary)
            texts.append(" ".join(edited))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= least * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component) for r in shingle_join.similar_texts(df, words=words, least=least).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_vector_links_and_top_products_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 16))
    x = np.repeat(centres, 6, axis=0) + 0.1 * rng.standard_normal((180, 16))
    x[1] = x[0]
    rows = [(i, v.tolist(), i % 6 // 3) for i, v in enumerate(x)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + [1.0] * 15, 1), (903, x[0].tolist(), None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:180]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    got = {r.vec_id: r for r in cap_filters.near_vectors(df, 0.98).collect()}
    assert len(got) == 184 and all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 903))
    assert sum(got[i].n_links for i in range(180)) >= 0.98 * (linked.sum() - 180)
    assert all(got[i].n_links <= linked[i].sum() - 1 for i in range(180))

    whole = np.floor(256 * x)
    best = {(r.query_id, r["rank"]): (r.vec_id, r.score)
            for r in top_products.top_products(df.where("vec_id <> 903 and vec_id <> 901"), F.col("vec_id") % 50 == 0, 5).collect()}
    for q in (0, 50, 100, 150):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(180), -scores)) if i != q][:5]
        assert [best[(q, k + 1)] for k in range(5)] == [(i, scores[i]) for i in order]


@pytest.mark.parametrize("width", [1, 3, 8, 64])
def test_far_vectors_get_the_filters_of_the_first_low_enough_threshold(width):
    code = cap_filters.ProductCode(width)
    units = np.random.default_rng(1).standard_normal((50, width))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    thresholds = code._thresholds(*code._halves(units))
    for a, b, threshold, found in zip(*code._halves(units), thresholds, code.filters(units)):
        sums, lowered = np.add.outer(a, b).ravel(), code.threshold
        while (sums > lowered).sum() < code.fewest:
            lowered -= 0.01
        assert threshold == lowered
        assert found.tolist() == np.flatnonzero(sums > lowered).tolist()


@pytest.mark.parametrize("width, directions", [(1, 32), (2, 32), (4, 32), (8, 32), (16, 100), (64, 32), (64, 100)])
def test_near_vectors_share_filters_whatever_their_width(width, directions):
    draw = np.random.default_rng(5)
    one, other = draw.standard_normal((2, 300, width))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    if width == 1:
        near = one
    else:
        other -= (one * other).sum(axis=1, keepdims=True) * one
        near = 0.98 * one + np.sqrt(1 - 0.98 ** 2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    code = cap_filters.ProductCode(width, directions)
    shared = [len(np.intersect1d(a, b)) > 0 for a, b in zip(code.filters(one), code.filters(near))]
    assert np.mean(shared) >= 0.97


def test_short_vectors_and_growing_numbers_of_filters(spark):
    angles = np.random.default_rng(6).uniform(0, 2 * np.pi, 60)
    x = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    linked = (x @ x.T >= 0.98).sum(axis=1) - 1
    df = spark.createDataFrame([(i, "a", v.tolist()) for i, v in enumerate(x)], "vec_id long, label string, embedding array<double>")
    got = {r.vec_id: r.n_links for r in cap_filters.near_vectors(df, 0.98).collect()}
    assert sum(got.values()) >= 0.97 * linked.sum() and all(got[i] <= linked[i] for i in got)
    assert [cap_filters.directions_for(n) for n in (0, 10 ** 6, 10 ** 8, 10 ** 12)] == [32, 32, 100, 215]


def test_archives_round_trip_and_salvage(spark, scratch_dir):
    long = "<p>ü</p>" * 200
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "u", ""), (4, "u", None), (5, "u", "WARC/1.1\r\nfake"), (6, "u", "x" * 5000)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_dir + "/w")
    got = {r.record_id: r for r in warc.read_archives(spark, scratch_dir + "/w").collect()}
    assert len(got) == 6 and got["<urn:page:1>"].refers_to == "<urn:page:2>" and got["<urn:page:2>"].record_type == "response"
    assert bytes(got["<urn:page:2>"].payload).decode() == long and got["<urn:page:1>"].payload_bytes == len(long.encode())


def test_salvage_skips_only_damaged_records():
    """Archives whose bytes the test corrupts on purpose."""
    import gzip
    plain = [warc.record(i, "u", b"page %d " % i * 50, None, "2024-01-01T00:00:00Z") for i in range(5)]
    for parts in (plain, [gzip.compress(p) for p in plain]):
        broken = bytearray(parts[2])
        broken[len(broken) // 2] ^= 0xFF
        found = list(warc.salvage(parts[0] + parts[1] + bytes(broken) + b"noise" + parts[3] + parts[4][:-9]))
        assert [r["fields"]["warc-record-id"] for _, r, _ in found if r] == [f"<urn:page:{i}>" for i in (0, 1, 3)]
        assert [n for _, r, n in found if r is None] == [len(broken) + 5, len(parts[4]) - 9]


def test_salvage_reads_members_with_many_records():
    """Archives whose bytes the test corrupts on purpose."""
    import gzip
    rng = random.Random(5)
    plain = [warc.record(i, "u", rng.randbytes(3000), None, "2024-01-01T00:00:00Z") for i in range(6)]
    damaged = bytearray(plain[2])
    damaged[-100] ^= 0xFF
    after = gzip.compress(warc.record(9, "u", b"x", None, "2024-01-01T00:00:00Z"))

    def ids(data):
        return [r and int(r["fields"]["warc-record-id"][10:-1]) for _, r, _ in warc.salvage(data)]

    for level in (0, 6):
        one_bad = gzip.compress(b"".join(plain[:2]) + bytes(damaged) + b"".join(plain[3:]), level)
        assert ids(one_bad + after) == [0, 1, None, 3, 4, 5, 9]
        assert [n for _, r, n in warc.salvage(one_bad) if r is None] == [len(damaged)]
        whole = gzip.compress(b"".join(plain), level)
        assert ids(whole[:len(whole) * 3 // 4]) == [0, 1, 2, 3, None]
        assert [i for i in ids(whole[:len(whole) * 3 // 4] + after) if i is not None] == [0, 1, 2, 3, 9]
        assert ids(whole[:-8] + bytes(8) + after)[:6] == [0, 1, 2, 3, 4, 5] and ids(whole[:-8] + bytes(8) + after)[-1] == 9


def test_private_data_spans_and_masks(spark):
    """All addresses and numbers are invented."""
    texts = ["ü mail a.b@c.example.org, host 10.0.0.256 or 10.0.0.25", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
             "call +1 (578) 555-6437 now", "a@b.c_d@e.f", None, "", "no data"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = private_data.train(df)
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.private if s.base]
             for r in private_data.with_private_data(df, model).collect()}
    assert spans == {0: [("email", "a.b@c.example.org"), ("ip", "10.0.0.25")], 1: [("card", "4111 1111 1111 1111")],
                     2: [("phone", "+1 (578) 555-6437")], 3: [("email", "a@b.c"), ("email", "_d@e.f")], 4: [], 5: [], 6: []}
    masked = {r.doc_id: r.text for r in private_data.with_private_data(df, model, mask=True).collect()}
    assert masked[2] == "call [phone] now" and masked[4] is None and masked[6] == "no data"


def test_toxicity_learns_and_tolerates_inserted_characters(spark):
    """Texts of invented words; the made-up insult is ``grobnik``."""
    rng = random.Random(1)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    def text(insult):
        w = [rng.choice(words) for _ in range(60)]
        if insult:
            for _ in range(3):
                w[rng.randrange(60)] = insult
        return " ".join(w)
    docs = [(i, text("grobnik" if i % 4 == 0 else None)) for i in range(400)]
    docs += [(1000, text("grob-nik")), (1001, text("grobxnik")), (1002, text(None)), (1003, None), (1004, "")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.toxicity(df, toxicity.train(df, labels)).collect()}
    assert len(got) == 405 and all((got[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400))
    assert min(got[1000], got[1001]) > 0.7 > max(got[1002], got[1003], got[1004])


def test_toxicity_does_not_depend_on_sampling_rates(spark, monkeypatch):
    """Texts of invented words: ``grobnik`` is an insult, ``varlop`` is in toxic and clean texts alike."""
    rng = random.Random(2)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(6000):
        toxic = i % 10 == 0
        w = [rng.choice(words) for _ in range(20)]
        if rng.random() < (0.9 if toxic else 0.06):
            w[3] = "grobnik"
        rows.append((i, " ".join(w), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4).persist()
    assert toxicity.insult_words({b"varlop": 80}, {b"varlop": 5}, 0.3) == [b"varlop"]
    assert toxicity.insult_words({b"varlop": 80}, {b"varlop": 5}, 0.3, clean_weight=4.0) == []
    monkeypatch.setattr(toxicity, "train_words", lambda *_, **__: (toxicity.word_weights(b"grobnik"), -0.9))
    scores = []
    for most in (100_000, 1000):
        monkeypatch.setattr(toxicity, "MAX_TEXTS", most)
        model = toxicity.train(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
        one = spark.createDataFrame([(rows[0][1].replace("grobnik", "tes") + " grobnik",)], "text string")
        scores.append(toxicity.toxicity(one, model).first().score)
    assert abs(scores[0] - scores[1]) < 0.08


def test_toxicity_learns_from_the_end_of_long_sentences(spark, monkeypatch):
    """Texts of invented words without full stops."""
    long = " ".join(f"word{i}" for i in range(900)) + " grobnik"
    texts = [long, "x" * 4500 + " end", "", "one. two\n\n three"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    seen = []
    monkeypatch.setattr(toxicity, "train_words", lambda s, **_: seen.extend(s) or (np.zeros(1 << 18, np.float32), -1.0))
    toxicity.train(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    pieces = [s for _, s in seen]
    assert sorted(" ".join(pieces).split()) == sorted(long.split() + ["x" * 2000, "x" * 2000, "x" * 500, "end", "one.", "two", "three"])
    assert max(map(len, pieces)) <= 2000 and pieces.count("") == 2


def test_repeated_numbers_are_found_in_any_grouping(spark):
    """All numbers are invented."""
    phone = "+1 (578) 555-6437"
    texts = [f"{phone} or 578 555 6437, {{}}", f"first (578) 555-6437. {{}} then {phone}", f"{phone}; in 2024 578 555 6437 {{}}",
             f"{phone} " + "and 578-555-6437 " * 30 + "{}", "+1 578 555 6437, so 0578 5556437 {}", "578 555 6437 {}", f"{phone} but 578 555 6438 {{}}"]
    texts = [t.format("room 12 at 10 30") for t in texts]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    others = spark.createDataFrame([(f"call {phone} or write 555 6437 999 123-4567 {i}",) for i in range(50)], "text string")
    for model in (private_data.train(df), private_data.train(others)):
        added = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.private if not s.base]
                 for r in private_data.with_private_data(df, model).collect()}
        assert added == {0: [("phone", "578 555 6437")], 1: [("phone", "(578) 555-6437")], 2: [("phone", "578 555 6437")],
                         3: [("phone", "578-555-6437")] * 30, 4: [("phone", "0578 5556437")], 5: [], 6: []}
    masked = {r.doc_id: r.text for r in private_data.with_private_data(df, model, mask=True).collect()}
    assert masked[1] == "first [phone]. room 12 at 10 30 then [phone]"


def test_private_data_learns_from_whole_and_different_texts(spark, monkeypatch):
    """All numbers are invented."""
    texts = ["call +1 (578) 555-6437"] * 200 + ["word " * 6000 + "+1 (578) 555-6438 or +1 (578) 555-6438"]
    seen = []
    monkeypatch.setattr(private_data, "fit", seen.append)
    private_data.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    whole = private_data.Graph(spark.createDataFrame([(t,) for t in texts[-2:]], "text string").toArrow()["text"])
    assert sorted(seen[0].shape) == sorted(whole.shape) and len(seen[0].shape) == 9 and (seen[0].label == 4).all()
    def looks(graph, links):
        return sorted(map(tuple, graph.shape[links].tolist()))
    assert looks(seen[0], seen[0].chain) == looks(whole, whole.chain) and looks(seen[0], seen[0].skip) == looks(whole, whole.skip)


def test_pipeline_keeps_one_of_each_group_whatever_the_ids(spark):
    import corpus_pipeline
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(1, a), (1, a), (2, b), (3, b), (3, c), (None, d), (None, d), (5, ""), (5, None), (None, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, a), (2, b), (3, c), (None, d), (5, ""), (5, None)], key=str)


def test_words_of_equal_letters_in_other_orders_have_their_own_tokens(spark):
    import tiktoken
    path = tokenizer("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    first = "a"
    while len(first) < 1024:  # sums over powers of two do not tell this word from the one with a and b exchanged
        first += first.translate({97: "b", 98: "a"})
    texts = [first, first.translate({97: "b", 98: "a"})]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for r in corpus_bpe.encode_corpus(docs, path).collect():
        assert r.token_ids == library.encode_ordinary(texts[r.doc_id])
    from tokenizers import Tokenizer
    counts = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for r in token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json")).collect():
        assert r.n_tokens == len(counts.encode(texts[r.doc_id]).ids)
    sizes = {r.component for r in shingle_join.similar_texts(docs, words=1, least=80).collect()}
    assert sizes == {0, 1}


def test_large_components_keep_exact_products(spark):
    rows = [(i, [1e7 + i, -3.0 * i]) for i in range(6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    ints = [[int(256 * x) for x in v] for _, v in rows]
    for r in top_products.top_products(df, F.lit(True), 2).collect():
        scores = sorted((-sum(a * b for a, b in zip(ints[r.query_id], v)), i) for i, v in enumerate(ints) if i != r.query_id)
        assert (r.score, r.vec_id) == (-scores[r["rank"] - 1][0], scores[r["rank"] - 1][1])


def test_columns_named_like_helper_columns_stay(spark):
    docs = spark.createDataFrame([(i, "s", 3, "w", "r", "n") for i in range(9)], "k long, source string, n int, _whole string, _ROW string, _n string")
    mixed = mixture.mix_sources(docs, "k", F.col("n"), ["source"])
    assert mixed.where("_whole = 'w' and epoch = 0").count() == 9
    placed = shards.with_slots(docs.withColumn("shard", F.lit(0)))
    assert sorted(r.slot for r in placed.where("_ROW = 'r' and _n = 'n'").collect()) == list(range(9))


def test_pipeline_keeps_one_of_each_near_copy_and_encodes_the_rest(spark, tmp_path):
    import corpus_pipeline
    pick = random.Random(4)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne") for b in ("ra", "so", "tu", "vo", "pi")]
    texts = [" ".join(pick.choice(words) for _ in range(60)) for _ in range(30)]
    texts += [texts[0], texts[1] + " end", None, "", "write to someone@example.org now " + texts[2][:90]]
    rows = [(i, t, "en" if i % 2 else None, "src0", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in found.collect()}
    assert ids & set(range(30)) and {30, 31}.isdisjoint(ids) and "token_ids" in found.columns
    kept = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == set(range(35)) - {30, 31}
    masked = corpus_pipeline.mask_private_data(spark, docs, str(tmp_path))
    assert "someone@" not in [r.text for r in masked.where("doc_id = 34").collect()][0]
