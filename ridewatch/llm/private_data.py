"""Find personal data: patterns first, then a skip-chain conditional random field.

Patterns give the base spans: e-mail addresses, IPv4 addresses, card and phone
numbers. The field runs over the words that hold a digit or an at sign. Words
next to each other are linked, and so are words of a text that repeat the same
number or address, however far apart. Digit groups that repeat the number of a
base span are one word, whatever stands between them. Base spans are fixed;
messages passed along the links label other mentions alike, such as a phone
number that is repeated without its country code. Potentials are learnt by
pseudo-likelihood from the base spans of a bounded sample of texts, which leaves
out mentions that only their links can label.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewatch.functions.shipping import ship_by_value
from ridewatch.llm.pieces import slices, text_buffer

KINDS = ("email", "ip", "card", "phone")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("base", T.BooleanType())]))
TRAINING_TEXTS = 3000
SHAPES = 4096
CERTAIN = 0.9
ROUNDS = 8
#: Potential of equal labels along a link before anything is learnt; more than the look of a word can weigh.
AGREEMENT = 20.0
#: What potentials are learnt from: arrays of a graph.
_LEARNT = ["shape", "label", "sure", "chain", "skip"]
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_GROUPS = re.compile(r"[0-9]+(?:[\s()./-]{1,3}[0-9]+)*")
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, 9, 10, 11, 12, 13]] = True
_MARK = np.zeros(256, bool)
_MARK[[64, *range(48, 58)]] = True


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Matches of the e-mail pattern, found from each at sign so that long words cost no more than others."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        match = _EMAIL.match(text, start) if start < at else None
        if match:
            found.append(match.span())
        done = match.end() if match else at + 1
        at = text.find("@", done)
    return found


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all pattern matches, by kind and start, in characters."""
    found = [(0, *span) for span in _emails(text)]
    for m in _IP.finditer(text) if text.count(".") > 2 else ():
        if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() > 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdecimal() for c in m[0]) <= 15:
            found.append((3, *m.span()))
    return found


def _shape(word: str) -> int:
    """A number for the look of a word: letters alike, digits alike, runs of letters shortened."""
    look = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", word))
    return zlib.crc32(look.encode()) % SHAPES


def _same_as(word: str) -> str | None:
    """What repeated mentions have in common: an address' name, or the last seven digits."""
    if "@" in word:
        return word.lower().strip(".,;:()<>").partition("@")[0] or None
    digits = re.sub(r"[^0-9]", "", word)
    return digits[-7:] if len(digits) >= 7 else None


def _repeats(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Start and end of other mentions of the card and phone numbers in base spans, however their digits are grouped.

    A mention ends with the same seven digits, and reaches back as far as its groups
    agree with the number (but for leading zeros) or no white space parts them.
    """
    known: dict[str, set[str]] = {}
    for kind, start, end in base:
        if kind >= 2:
            digits = "".join(_DIGITS.findall(text[start:end]))
            known.setdefault(digits[-7:], set()).add(digits)
    found, at = [], 0
    for start, end in sorted((s, e) for _, s, e in base) + [(len(text), len(text))] if known else ():
        for run in _GROUPS.finditer(text, at, start) if start > at else ():
            groups, free = [g.span() for g in _DIGITS.finditer(text, *run.span())], 0

            def joined(i: int) -> bool:
                return not any(c.isspace() for c in text[groups[i][1]:groups[i + 1][0]])

            for j, (_, last) in enumerate(groups):
                if j + 1 < len(groups) and joined(j):
                    continue
                i, digits = j, text[slice(*groups[j])]
                while i > free and len(digits) < 7:
                    i -= 1
                    digits = text[slice(*groups[i])] + digits
                if not (numbers := known.get(digits[-7:])):
                    continue
                while i > free:
                    longer = text[slice(*groups[i - 1])] + digits
                    if not joined(i - 1) and not any(len(longer) < len(n) + 3 and n.endswith(longer.lstrip("0")) for n in numbers):
                        break
                    i, digits = i - 1, longer
                first = groups[i][0]
                if first > at and (text[first - 1] == "+" or text[first - 1] == "(" and ")" in text[first:last].partition("(")[0]):
                    first -= 1
                found.append((first, last))
                free = j + 1
        at = max(at, end)
    return found


def _with_repeats(text: str, words: list[tuple[int, int]], base: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """The words, with those that are part of a repeated number replaced by all of it."""
    repeats = _repeats(text, base)
    if not repeats:
        return words
    taken, k = [], 0
    kept = sorted((s, e) for _, s, e in base)
    ends = np.maximum.accumulate([e for _, e in kept])
    for a, b in words:
        while k < len(repeats) and repeats[k][1] <= a:
            k += 1
        before = np.searchsorted([s for s, _ in kept], b) if k < len(repeats) and repeats[k][0] < b else 0
        if k == len(repeats) or repeats[k][0] >= b or "@" in text[a:b] or before and ends[before - 1] > a:
            taken.append((a, b))
    return sorted(taken + repeats)


def _words(column: pa.Array) -> tuple[list[list[tuple[int, int]]], list[str]]:
    """Start and end (in characters) of the words with a digit or at sign, for each text."""
    data, offsets = text_buffer(column)
    out: list[list[tuple[int, int]]] = [[] for _ in range(len(column))]
    texts = [t or "" for t in column.to_pylist()]
    marks = np.flatnonzero(_MARK[data])
    if not len(marks):
        return out, texts
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = ~_WHITE[data]
    first = np.flatnonzero(inside & (edge[:-1] | np.append(True, ~inside[:-1])))
    last = np.flatnonzero(inside & (edge[1:] | np.append(~inside[1:], True))) + 1
    word = np.unique(np.searchsorted(first, marks, side="right") - 1)
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    row = np.searchsorted(offsets, first[word], side="right") - 1
    begin = chars[offsets[row]]
    for r, a, b in zip(row.tolist(), (chars[first[word]] - begin).tolist(), (chars[last[word]] - begin).tolist()):
        out[r].append((a, b))
    return out, texts


class Graph:
    """Marked words of many texts, their links and the labels that base spans fix."""

    def __init__(self, column: pa.Array):
        words, texts = _words(column)
        self.base = [base_spans(t) if w else [] for t, w in zip(texts, words)]
        self.row, self.span, shape, label, chain, skip, unsure = [], [], [], [], [], [], []
        for r, (text, own, base) in enumerate(zip(texts, words, self.base)):
            named: list[tuple[str, int]] = []
            spans, k = sorted((s, e, kind + 1) for kind, s, e in base), 0
            before = -2
            for a, b in _with_repeats(text, own, base):
                i = len(shape)
                while k < len(spans) and spans[k][1] <= a:
                    k += 1
                inside = k < len(spans) and spans[k][0] < b
                label.append(spans[k][2] if inside else 0)
                self.row.append(r)
                self.span.append((a, b))
                shape.append(_shape(text[a:b]))
                if a == before + 1:
                    chain.append((i - 1, i))
                before = b
                names = {_same_as(text[a:b]), _same_as(text[spans[k][0]:spans[k][1]]) if inside and spans[k][1] <= b else None}
                named += [(name, i) for name in sorted(names - {None})]
            # All mentions are linked to one, if possible in a base span, so that labels need not pass through others.
            hubs: dict[str, int] = {}
            for name, i in named:
                if name not in hubs or label[i] and not label[hubs[name]]:
                    hubs[name] = i
            for name, i in named:
                if hubs[name] != i:
                    skip.append((hubs[name], i))
                    if label[hubs[name]] and not label[i]:
                        unsure.append(i)
        self.shape, self.label = np.array(shape, np.int64), np.array(label, np.int64)
        self.chain = np.array(chain, np.int64).reshape(-1, 2)
        self.skip = np.array(skip, np.int64).reshape(-1, 2)
        self.sure = np.ones(len(shape), bool)
        self.sure[unsure] = False

    @classmethod
    def joined(cls, parts: list[list[np.ndarray]]) -> Graph:
        """One graph to learn from, without spans, out of the arrays named in _LEARNT of several."""
        graph = cls(pa.array([], pa.string()))
        first = np.cumsum([0, *[len(part[0]) for part in parts]])
        for k, name in enumerate(_LEARNT):
            links = name in ("chain", "skip")
            whole = np.concatenate([np.zeros(0, np.int64), *[part[k] + links * start for part, start in zip(parts, first)]])
            setattr(graph, name, whole.reshape(-1, 2) if links else whole.astype(getattr(graph, name).dtype))
        return graph


def fit(graph: Graph, rounds: int = 150) -> dict:
    """Node, chain and skip potentials that make each label likely given its neighbours' labels."""
    states = len(KINDS) + 1
    model = {"node": np.zeros((SHAPES, states)), "chain": np.zeros((states, states)), "skip": AGREEMENT * np.eye(states)}
    prior = {k: v.copy() for k, v in model.items()}
    speed = {k: np.full_like(v, 1e-6) for k, v in model.items()}
    y, n = graph.label, len(graph.label)
    if not n:
        return model
    (ca, cb), (sa, sb) = (links[graph.sure[links].all(axis=1)].T for links in (graph.chain, graph.skip))
    for _ in range(rounds):
        score = model["node"][graph.shape]
        np.add.at(score, cb, model["chain"][y[ca]])
        np.add.at(score, ca, model["chain"].T[y[cb]])
        np.add.at(score, sb, model["skip"][y[sa]])
        np.add.at(score, sa, model["skip"][y[sb]])
        p = np.exp(score - score.max(axis=1, keepdims=True))
        error = -p / p.sum(axis=1, keepdims=True)
        error[np.arange(n), y] += 1
        error[~graph.sure] = 0
        slope = {k: -1e-2 * (v - prior[k]) for k, v in model.items()}
        np.add.at(slope["node"], graph.shape, error)
        np.add.at(slope["chain"], y[ca], error[cb])
        np.add.at(slope["chain"].T, y[cb], error[ca])
        for a, b in ((sa, sb), (sb, sa)):
            np.add.at(slope["skip"], y[a], error[b])
        slope["skip"] = (slope["skip"] + slope["skip"].T) / 2
        for k in model:
            speed[k] += slope[k] ** 2
            model[k] = model[k] + 0.3 * slope[k] / np.sqrt(speed[k])
    return model


def beliefs(graph: Graph, model: dict) -> np.ndarray:
    """Label probabilities by loopy message passing, with the labels of base spans fixed."""
    node = model["node"][graph.shape].copy()
    fixed = graph.label > 0
    node[fixed] = -1e9  # more than any number of links can outweigh
    node[fixed, graph.label[fixed]] = 0.0
    a = np.concatenate([graph.chain[:, 0], graph.chain[:, 1], graph.skip[:, 0], graph.skip[:, 1]])
    b = np.concatenate([graph.chain[:, 1], graph.chain[:, 0], graph.skip[:, 1], graph.skip[:, 0]])
    n, m = len(graph.chain), len(graph.skip)
    pair = np.concatenate([np.broadcast_to(t, (k, *t.shape)) for t, k in
                           ((model["chain"], n), (model["chain"].T, n), (model["skip"], m), (model["skip"].T, m))])
    back = np.concatenate([np.arange(n, 2 * n), np.arange(n), np.arange(2 * n + m, 2 * (n + m)), np.arange(2 * n, 2 * n + m)])
    message = np.zeros((len(a), node.shape[1]))
    total = node.copy()
    for _ in range(ROUNDS if len(a) else 0):
        new = np.logaddexp.reduce((total[a] - message[back])[:, :, None] + pair, axis=1)
        message = 0.5 * message + 0.5 * (new - new.max(axis=1, keepdims=True))
        total = node.copy()
        np.add.at(total, b, message)
    p = np.exp(total - total.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def spans_of(column: pa.Array, model: dict) -> list[list[tuple[int, int, int, bool]]]:
    """(kind, start, end, base) of all personal data in each text, by kind and start."""
    graph = Graph(column)
    out = [[(*s, True) for s in base] for base in graph.base]
    if len(graph.label):
        p = beliefs(graph, model)
        linked = np.zeros(len(p), bool)
        linked[graph.skip.ravel()] = True
        for i in np.flatnonzero((graph.label == 0) & linked & (p[:, 1:].max(axis=1) >= CERTAIN)):
            out[graph.row[i]].append((int(p[i, 1:].argmax()), *graph.span[i], False))
    return [sorted(x) for x in out]


def train(docs: DataFrame, text: str = "text") -> dict:
    """Learn the potentials from about TRAINING_TEXTS different texts that hold digits or at signs.

    Texts are read whole where they are; the driver gets only numbers for their words and links.
    """
    marked = docs.where(F.col(text).rlike("[0-9@]")).select(F.col(text).alias("text"))
    n = marked.agg(F.approx_count_distinct("text")).first()[0]
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, TRAINING_TEXTS / max(1, n)))

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                graph = Graph(part.column("text"))
                yield pa.RecordBatch.from_arrays([pa.array([getattr(graph, name).ravel().astype(np.int64)], pa.list_(pa.int64()))
                                                  for name in _LEARNT], _LEARNT)

    parts = marked.where(share).distinct().mapInArrow(run, ", ".join(f"{name} array<bigint>" for name in _LEARNT)).toArrow()
    return fit(Graph.joined([[np.array(column[i].values, np.int64) for column in parts.columns] for i in range(parts.num_rows)]))


def with_private_data(docs: DataFrame, model: dict, text: str = "text", output: str = "private", mask: bool = False) -> DataFrame:
    """Add the spans of personal data of each text, or mask them.

    Without ``mask``, the text gives way to ``output``, an array of (kind, start,
    end, base) in characters, ends exclusive, sorted by kind and start. With it,
    each span in the text becomes ``[kind]`` and no column is added; spans that
    overlap are masked as one. Null and empty texts have no spans and stay as
    they are. Other columns and all rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = [f for f in docs.schema.fields if mask or f.name not in (text, output)]
    schema = T.StructType(keep if mask else [*keep, T.StructField(output, SPANS)])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                found = spans_of(part.column(text), shared.value)
                if mask:
                    texts = [t if not s else masked(t, s) for t, s in zip(part.column(text).to_pylist(), found)]
                    yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if f.name == text else part.column(f.name)
                                                      for f in keep], schema.names)
                else:
                    spans = pa.array([[{"kind": KINDS[k], "start": a, "end": b, "base": own} for k, a, b, own in s] for s in found], arrow)
                    yield pa.RecordBatch.from_arrays([part.column(f.name) for f in keep] + [spans], schema.names)

    return docs.mapInArrow(run, schema)


def masked(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with each span replaced by its kind in brackets."""
    out, at = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b, _ in spans):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


ship_by_value(__name__)
