"""Toxicity of texts with a subsequence string kernel and a linear SVM.

Words are compared by the three-character subsequences they share, each weighted
less the further it is spread, so ``id-iot`` and ``idxiot`` stay close to
``idiot``. The kernel is divided by a norm that depends on a word's length only.

Training takes a bounded sample of labelled sentences. A sentence has the label
of its text, and long ones are learnt from in pieces; words that toxic sentences
hold far more often than chance allows are taken as insults. An SVM separates
them from other words in the space that a set of landmark words spans (Nyström). Its decision is linear in the
subsequences, so the landmarks fold into one table of weights, and scoring a
word means adding up table entries. A logistic model over each text's highest
and typical word scores gives the probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewatch.functions.shipping import ship_by_value
from ridewatch.llm.pieces import gather, slices, span_hashes, text_buffer

DECAY, REACH = 0.6, 6
#: Clean words to learn from: the most frequent ones, and the size of a random draw.
COMMON_WORDS, OTHER_WORDS = 5000, 25_000
LANDMARKS = 128
#: Up to 2000 characters of a sentence that end with a word; only longer words are cut. Blank sentences are one piece.
_PIECE = r"(?s)\S.{0,1999}(?!\S)|\S{2000}|^\s*$"
MAX_TOXIC_SENTENCES, MAX_CLEAN_SENTENCES, MAX_TEXTS = 30_000, 120_000, 4_000
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, 9, 10, 11, 12, 13]] = True
_GAPS = [(a, b) for b in range(2, REACH + 1) for a in range(1, b)]


def _letters() -> np.ndarray:
    """Class of each byte: letters by themselves, digits, other ASCII, and bytes of other letters."""
    table = np.full(256, 28, np.int32)
    for i in range(26):
        table[65 + i] = table[97 + i] = 1 + i
    table[48:58] = 27
    table[128:] = 29 + np.arange(128) % 35
    return table


_CLASS = _letters()


def _norms(longest: int) -> np.ndarray:
    """Norm of a word by its length, as if no subsequence occurred twice."""
    size = np.arange(longest + 1)
    total = sum(np.maximum(size - b, 0) * DECAY ** (2 * b) for _, b in _GAPS)
    return np.sqrt(np.maximum(total, DECAY ** 4))


def _padded(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter classes of all words with zeros after each, and where each word starts."""
    at = np.cumsum(sizes + REACH) - (sizes + REACH)
    out = np.zeros(int((sizes + REACH).sum()), np.int32)
    inner = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(at, sizes) + inner] = _CLASS[gather(data, starts, sizes)]
    return out, at


def word_scores(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted sum of each word's subsequences over its norm. Words must not be empty."""
    if not len(starts):
        return np.zeros(0)
    classes, at = _padded(data, starts, sizes)
    n = len(classes) - REACH
    total = np.zeros(len(classes), np.float32)
    for a, b in _GAPS:
        total[:n] += np.float32(DECAY ** b) * weights[(classes[:n] << 12) | (classes[a:n + a] << 6) | classes[b:n + b]]
    return np.add.reduceat(total, at) / _norms(int(sizes.max()))[sizes]


def word_weights(word: bytes) -> np.ndarray:
    """The table that gives the kernel of every word with this one."""
    data = np.frombuffer(word, np.uint8)
    classes, _ = _padded(data, np.array([0]), np.array([len(data)]))
    weights = np.zeros(1 << 18, np.float32)
    n = len(data)
    for a, b in _GAPS:
        keys = (classes[:n] << 12) | (classes[a:n + a] << 6) | classes[b:n + b]
        np.add.at(weights, keys[classes[b:n + b] > 0], np.float32(DECAY ** b))
    return weights / _norms(n)[n]


def _joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(w) for w in words])
    return np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes, sizes


def _svm(x: np.ndarray, y: np.ndarray, importance: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Linear SVM with squared hinge loss, by Newton steps. The last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        xa, c = x[active], importance[active]
        new = np.linalg.solve(xa.T @ (xa * c[:, None]) + penalty * np.eye(len(w)), xa.T @ (c * y[active]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def insult_words(toxic: dict[bytes, int], clean: dict[bytes, int], rate: float, clean_weight: float = 1.0) -> list[bytes]:
    """Words whose sentences are toxic more often than chance explains, given the share of toxic sentences.

    Each clean sentence stands for ``clean_weight`` times as many as a toxic one. This
    counts for how toxic a word is, but not as evidence, which only sentences seen give.
    """
    often = []
    least = max(0.9, rate / (rate + (1 - rate) * clean_weight))
    for word, a in toxic.items():
        b = clean.get(word, 0)
        n = a + b
        share = a / n
        if a / (a + b * clean_weight) > least:
            evidence = n * (share * np.log(share / rate) + ((1 - share) * np.log((1 - share) / (1 - rate)) if share < 1 else 0))
            if evidence > np.log(20 * len(toxic)):
                often.append((evidence, word))
    return [w for _, w in sorted(often, reverse=True)]


def train_words(sentences: list[tuple[bool, str]], seed: int = 0, clean_weight: float = 1.0) -> tuple[np.ndarray, float]:
    """Subsequence weights and bias learnt from labelled sentences; without insults, nothing is toxic.

    ``clean_weight`` is how many times more sentences a clean one stands for than a toxic one.
    Of the clean words, the ``COMMON_WORDS`` most frequent are learnt from and up to
    ``OTHER_WORDS`` that are drawn from all of them.
    """
    counts: tuple[dict, dict] = ({}, {})
    totals = [0, 0]
    for label, sentence in sentences:
        totals[label] += 1
        own = counts[label]
        for word in set(sentence.lower().encode().split()):
            word = word.strip(b".,;:!?\"'()")
            if word:
                own[word] = own.get(word, 0) + 1
    insults = insult_words(counts[1], counts[0], totals[1] / sum(totals), clean_weight) if min(totals) else []
    if not insults:
        return np.zeros(1 << 18, np.float32), -1.0
    random = np.random.default_rng(seed)
    common = sorted(counts[0], key=lambda w: (-counts[0][w], w))
    others = common[:COMMON_WORDS] + [common[i] for i in sorted(random.permutation(len(common))[:OTHER_WORDS]) if i >= COMMON_WORDS]
    half = LANDMARKS // 2
    landmarks = insults[:half] + [others[i] for i in random.permutation(len(others))[:half]]
    words = insults + others
    data = _joined(words)
    to_landmarks = np.stack([word_scores(*data, word_weights(w)) for w in landmarks], axis=1)
    among = np.stack([word_scores(*_joined(landmarks), word_weights(w)) for w in landmarks], axis=1).astype(float)
    value, vector = np.linalg.eigh((among + among.T) / 2)
    good = value > 1e-4 * value.max()
    project = vector[:, good] / np.sqrt(value[good])
    y = np.where(np.arange(len(words)) < len(insults), 1.0, -1.0)
    importance = np.where(y > 0, 1 / len(insults), 4 / len(others))
    w = _svm(to_landmarks @ project, y, importance)
    beta = project @ w[:-1]
    weights = np.zeros(1 << 18, np.float32)
    for b, landmark in zip(beta, landmarks):
        weights += np.float32(b) * word_weights(landmark)
    return weights, float(w[-1])


def _text_features(column: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """For each text: highest word score, share of the hits among its words, and number of hits (logarithms)."""
    data, offsets = text_buffer(column)
    out = np.zeros((len(column), 3))
    out[:, 0] = -2.0
    if not len(data):
        return out
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = ~_WHITE[data]
    first = np.flatnonzero(inside & (edge[:-1] | np.append(True, ~inside[:-1])))
    if not len(first):
        return out
    last = np.flatnonzero(inside & (edge[1:] | np.append(~inside[1:], True))) + 1
    _, one, inverse = np.unique(span_hashes(data, first, last), return_index=True, return_inverse=True)
    score = (word_scores(data, first[one], (last - first)[one], weights) + bias)[inverse]
    row = np.searchsorted(offsets, first, side="right") - 1
    words = np.bincount(row, minlength=len(column))
    filled = np.flatnonzero(words)
    out[filled, 0] = np.clip(np.maximum.reduceat(score, (np.cumsum(words) - words)[filled]), -2, 2)
    hits = np.bincount(row, score > 0, len(column))
    out[:, 1], out[:, 2] = np.log1p(1000 * hits / np.maximum(words, 1)), np.log1p(hits)
    return out


def _logistic(x: np.ndarray, y: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Logistic regression; the last weight is the bias. Only the ratios of ``importance`` matter."""
    c = importance / importance.mean()
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (c * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), x.T @ (c * (y - p)) - 1e-2 * w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _rate(most: int, n: int) -> float:
    """The sampling rate that leaves about ``most`` of ``n``."""
    return min(1.0, most / max(n, 1))


def _sampled(rates: dict[bool, float], *key: Column | str) -> Column:
    """Keep each row with the probability of its class, by a hash of its key."""
    limit = F.when(F.col("toxic"), int((1 << 30) * rates[True])).otherwise(int((1 << 30) * rates[False]))
    return F.pmod(F.xxhash64(*key), F.lit(1 << 30)) < limit


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> dict:
    """Fit the model on labelled texts; rows without a label or text are left out.

    At most about MAX_TOXIC_SENTENCES and MAX_CLEAN_SENTENCES sentences and
    MAX_TEXTS texts reach the driver's memory, whatever the size of the tables.
    Where a class is sampled, each of its texts and sentences counts for those left
    out, so that probabilities are those of the whole table.
    """
    known = labels.where(F.col(toxic).isNotNull() & F.col(key).isNotNull()).select(key, (F.col(toxic) == 1).alias("toxic"))
    n = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    text_rates = {True: _rate(MAX_TEXTS // 2, n.get(True, 0)), False: _rate(MAX_TEXTS, n.get(False, 0))}
    chosen = F.broadcast(known.where(_sampled(text_rates, key, F.lit(-1))))  # few rows, so that texts need not be shuffled
    some = docs.where(F.col(text).isNotNull()).select(key, F.col(text).alias("text")).join(chosen, key).persist()
    parts = F.transform(F.split("text", r"(?<=[.!?])\s+|\n"), lambda s: F.regexp_extract_all(s, F.lit(_PIECE), F.lit(0)))
    pieces = some.select(key, "toxic", F.posexplode(F.flatten(parts)))
    sizes = {r.toxic: r.n for r in pieces.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    rates = {True: _rate(MAX_TOXIC_SENTENCES, sizes.get(True, 0)), False: _rate(MAX_CLEAN_SENTENCES, sizes.get(False, 0))}
    sentences = pieces.where(_sampled(rates, key, "pos")).select("toxic", "col").toArrow()
    weights, bias = train_words(list(zip(sentences[0].to_pylist(), sentences[1].to_pylist())),
                                clean_weight=text_rates[True] * rates[True] / (text_rates[False] * rates[False]))
    rows = _features(some.select("toxic", "text"), "text", weights, bias, [some.schema["toxic"]]).toPandas()
    some.unpersist()
    x, y = rows[["highest", "share", "hits"]].to_numpy(float), rows["toxic"].to_numpy(float)
    final = _logistic(x, y, np.where(y > 0, 1 / text_rates[True], 1 / text_rates[False])) if len(set(y)) == 2 else np.array([0.0, 0.0, 0.0, -5.0])
    return {"weights": weights, "bias": bias, "final": final}


def _features(docs: DataFrame, text: str, weights: np.ndarray, bias: float, keep: list[T.StructField]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((weights, bias))
    names = ["highest", "share", "hits"]

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                found = _text_features(part.column(text), *shared.value)
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in keep] + [pa.array(found[:, i].copy()) for i in range(3)],
                                                 [f.name for f in keep] + names)

    return docs.mapInArrow(run, T.StructType([*keep, *[T.StructField(n, T.DoubleType()) for n in names]]))


def toxicity(docs: DataFrame, model: dict, text: str = "text", output: str = "score") -> DataFrame:
    """Add each whole text's probability of being toxic.

    Null, empty and white-space texts get the score of a text without insults.
    A column named like ``output`` is replaced; all rows and other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = [f for f in docs.schema.fields if f.name != output]

    def run(batches):
        m = shared.value
        for batch in batches:
            for part in slices(batch, text):
                x = _text_features(part.column(text), m["weights"], m["bias"])
                score = 1 / (1 + np.exp(-np.clip(x @ m["final"][:-1] + m["final"][-1], -30, 30)))
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in keep] + [pa.array(score)],
                                                 [f.name for f in keep] + [output])

    return docs.mapInArrow(run, T.StructType([*keep, T.StructField(output, T.DoubleType())]))


ship_by_value(__name__)
