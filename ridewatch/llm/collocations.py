"""Mine the phrases of a corpus whose words occur together more often than apart.

1. Every task counts the phrases of its texts in hash containers under a
   shallow trie of word numbers. A container that grows too large bursts into a
   trie node with a container for each group of next words. When the trie holds
   too many phrases, its largest subtrees are written out whole, as runs in the
   order of the trie.
2. A shuffle by the first words of a phrase brings equal phrases of all runs
   together, where their counts are added.
3. The first reading of the texts counts words, and phrases of two and three
   words by a short hash only. The second counts phrases of two to four words. A
   phrase is only counted where all its shorter ones are frequent, as it is rarer
   than each of them. Tasks look that up in a bit table of fixed size, which may
   let rare phrases through but never drops a frequent one.
4. Every phrase is cut in two in all ways and scored by its worst cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.functions.shipping import ship_by_value
from ridewatch.llm.pieces import mix, slices, span_hashes, text_buffer
from ridewatch.session import stored

SLICE_BYTES = 1 << 20
#: Phrases and distinct words that a task holds before it writes subtrees out.
PHRASES_HELD = 1_000_000
WORDS_HELD = 500_000
#: Phrases whose words are written out at a time.
PHRASES_SPELT = 1 << 18
#: Rows of runs that are added up at a time.
ROWS_ADDED = 1000
#: Hashes of phrases that a task holds before it writes their counts out.
HASHES_HELD = 2_000_000
#: Slots of a container before it bursts, and the children that a trie node has.
CONTAINER, FAN, DEPTH = 1 << 16, 16, 3
#: Size of the table of frequent phrases, in bits.
TABLE_BITS = 26
#: A run has one row for each language and prefix: a number for some first words, each with one of so many groups of second words.
PREFIXES, SECOND_GROUPS = 1 << 12, 4
RUNS = "prefix int, lang string, phrase array<string>, f array<long>"
#: Lengths of the phrases that the first reading counts by hash, bits of a hash, and those of them that all hashes of one row share.
HASHED, HASH_BITS, HASH_PREFIX_BITS = (2, 3), 31, 14
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 9]] = True
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Trie:
    """Phrases of up to four word numbers, as two 64-bit halves, and how often each came."""

    def __init__(self, depth: int = 0, slots: int = 1 << 10):
        self.depth, self.children = depth, None
        self._clear(slots)

    def _clear(self, slots: int) -> None:
        self.high, self.low = np.zeros(slots, np.uint64), np.zeros(slots, np.uint64)
        self.times, self.held = np.zeros(slots, np.int64), 0

    def _burst(self) -> None:
        full = self.entries()
        self.children = [Trie(self.depth + 1) for _ in range(FAN)]
        self._clear(0)
        self.add(*full)

    def add(self, high: np.ndarray, low: np.ndarray, times: np.ndarray) -> None:
        """Add to the counts of distinct phrases."""
        if self.children is None and 2 * (self.held + len(high)) > len(self.high):
            if self.depth < DEPTH and self.held + len(high) > CONTAINER:
                self._burst()
            else:
                full = self.entries()
                self._clear(1 << int(4 * (self.held + len(high))).bit_length())
                self._insert(*full)
        if self.children is None:
            return self._insert(high, low, times)
        word = (high >> np.uint64(32), high & np.uint64(0xFFFFFFFF), low >> np.uint64(32))[self.depth]
        child = (mix(word + np.uint64(1)) % np.uint64(FAN)).astype(np.int64)
        order = np.argsort(child, kind="stable")
        ends = np.cumsum(np.bincount(child, minlength=FAN))
        for i, (a, b) in enumerate(zip(ends - np.diff(ends, prepend=0), ends)):
            if a < b:
                own = order[a:b]
                self.children[i].add(high[own], low[own], times[own])

    def _insert(self, high, low, times) -> None:
        mask = len(self.high) - 1
        slot = (mix(high * _STEP + low) & np.uint64(max(mask, 0))).astype(np.int64)
        left = np.arange(len(high))
        while len(left):
            at = slot[left]
            free = self.times[at] == 0
            self.high[at[free]], self.low[at[free]] = high[left[free]], low[left[free]]
            mine = (self.high[at] == high[left]) & (self.low[at] == low[left])  # of rivals for a slot, the last has it
            self.held += int((free & mine).sum())
            self.times[at[mine]] += times[left[mine]]
            left = left[~mine]
            slot[left] = (slot[left] + 1) & mask

    def size(self) -> int:
        return self.held if self.children is None else sum(c.size() for c in self.children)

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if self.children is not None:
            return tuple(np.concatenate(x) for x in zip(*(c.entries() for c in self.children)))
        full = np.flatnonzero(self.times)
        return self.high[full], self.low[full], self.times[full]

    def take_largest(self, keep: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Remove whole subtrees, the largest first, until no more than ``keep`` phrases are left."""
        if self.children is None:
            taken = [self.entries()]
            self._clear(1 << 10)
            return taken
        taken, left = [], self.size()
        for child in sorted(self.children, key=Trie.size, reverse=True):
            if left > keep or not keep:
                left -= child.size()
                taken.append(child.entries())
                child.__init__(child.depth)
        return taken


def cut_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, where words start and end, and whether the next word follows in the same piece."""
    data, offsets = text_buffer(column)
    none = np.zeros(0, np.int64)
    if not len(data):
        return data, none, none, none.astype(bool)
    data = _LOWER[data]
    stop = _BREAK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = ~(stop | _BLANK[data])
    starts = np.flatnonzero(inside & (edge[:-1] | np.append(True, ~inside[:-1])))
    ends = np.flatnonzero(inside & (edge[1:] | np.append(~inside[1:], True))) + 1
    piece = np.cumsum(stop, dtype=np.int32)[starts] + np.cumsum(edge[:-1], dtype=np.int32)[starts]
    return data, starts, ends, np.append(piece[1:] == piece[:-1], False)[:len(starts)]


def _phrase_hash(words: list[np.ndarray]) -> np.ndarray:
    total = words[0]
    for w in words[1:]:
        total = mix(total * _STEP + w)
    return total


def _frequent(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - TABLE_BITS)
    return (table[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


class _Counter:
    """Counts phrases of some lengths in one task's texts: single words with hashes of longer phrases, or phrases whose hashes are frequent."""

    def __init__(self, lengths: list[int], table: np.ndarray | None):
        self.lengths, self.table = lengths, table
        self._clear()

    def _clear(self) -> None:
        self.trie, self.numbers, self.words, self.langs, self.hashed = Trie(), {}, [], [], []
        self.hashes = np.zeros(1 << 10, np.uint64)

    def _number(self, lang: str, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A number from 1 for each word; the same word of two languages has two."""
        edges = np.stack([starts, ends], axis=1).ravel()  # words and the gaps between them take turns
        edges = np.append(edges, edges[-1])
        spans = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
        spans = spans.dictionary_encode()
        known = self.numbers.setdefault(lang, {})
        distinct = spans.dictionary.to_pylist()
        new = [w for w in distinct if w not in known]
        if new:
            first = len(self.words) + 1
            known.update(zip(new, range(first, first + len(new))))
            self.words += new
            self.langs += [lang] * len(new)
            size = np.array([len(w) for w in new])
            last = np.cumsum(size)
            found = span_hashes(np.frombuffer(b"".join(new), np.uint8), last - size, last)
            seed = np.frombuffer(lang.encode(), np.uint8)
            found ^= span_hashes(seed, np.array([0]), np.array([len(seed)])) if len(seed) else np.uint64(0)
            if first + len(new) > len(self.hashes):
                self.hashes = np.concatenate([self.hashes, np.zeros(first + 2 * len(new), np.uint64)])
            self.hashes[first:first + len(new)] = found
        return np.array([known[w] for w in distinct], np.uint64)[spans.indices.to_numpy()[::2]]

    def add(self, lang: str, column: pa.Array):
        data, starts, ends, joined = cut_words(column)
        if not len(starts):
            return
        word = self._number(lang, data, starts, ends)
        hashes = self.hashes[word.astype(np.int64)]
        padded, zeros = np.append(hashes, np.zeros(2, np.uint64)), np.zeros(4, np.uint64)
        follows, hashed = np.ones(len(word), bool), hashes  # whether a phrase of this length starts here, and its hash
        for length in range(1, 5):
            if length > 1:
                follows = follows & (joined if length == 2 else np.append(follows[1:], False))
            if length in HASHED:
                hashed = _phrase_hash([hashed, padded[length - 1:][:len(word)]])
                if self.table is None:
                    self.hashed.append((hashed[follows] >> np.uint64(64 - HASH_BITS)).astype(np.int32))
                else:
                    follows &= _frequent(self.table, hashed)
            if length not in self.lengths:
                continue
            at = np.flatnonzero(follows)
            part = [word[at + i] if i < length else np.zeros(len(at), np.uint64) for i in range(4)]
            high, low = part[0] << np.uint64(32) | part[1], part[2] << np.uint64(32) | part[3]
            if length < 3:
                high, times = np.unique(high, return_counts=True)
                low = np.zeros(len(high), np.uint64)
            elif len(at):
                order = np.lexsort((low, high))
                high, low = high[order], low[order]
                first = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])))
                high, low, times = high[first], low[first], np.diff(first, append=len(at))
            if len(high):
                self.trie.add(high, low, times)
        if self.trie.size() > PHRASES_HELD:
            yield from self._runs(PHRASES_HELD // 2)
        if sum(map(len, self.hashed)) > HASHES_HELD:
            yield from self._hash_runs()
        if len(self.words) > WORDS_HELD:
            yield from self.rest()

    def rest(self):
        """Everything that is still held."""
        yield from self._runs(0)
        yield from self._hash_runs()
        self._clear()

    def _hash_runs(self):
        if self.hashed:
            hashed, times = np.unique(np.concatenate(self.hashed), return_counts=True)
            self.hashed = []
            prefix = hashed >> (HASH_BITS - HASH_PREFIX_BITS)
            rows = np.flatnonzero(np.diff(prefix, prepend=-1))
            ends = pa.array(np.append(rows, len(hashed)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefix[rows]), pa.nulls(len(rows), pa.string()), pa.array([[]] * len(rows), pa.list_(pa.string())),
                 pa.ListArray.from_arrays(ends, pa.array(times)), pa.ListArray.from_arrays(ends, pa.array(hashed))],
                ["prefix", "lang", "phrase", "f", "hashed"])

    def _runs(self, keep: int):
        words, langs = pa.array([b"", *self.words], pa.binary()), pa.array(["", *self.langs]).dictionary_encode()
        high, low, times = (np.concatenate(x) for x in zip(*self.trie.take_largest(keep)))
        first, second = (high >> np.uint64(32)).astype(np.int64), (high & np.uint64(0xFFFFFFFF)).astype(np.int64)
        prefix = _phrase_hash([self.hashes[first], self.hashes[second] % np.uint64(SECOND_GROUPS)]) % np.uint64(PREFIXES)
        lang = langs.indices.to_numpy()[first]
        order = np.lexsort((low, high, lang, prefix))
        for a in range(0, len(order), PHRASES_SPELT):
            own = order[a:a + PHRASES_SPELT]
            ids = [first[own], second[own], (low[own] >> np.uint64(32)).astype(np.int64), (low[own] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
            parts = [words.take(pa.array(i, mask=i == 0)) for i in ids]
            phrases = pc.binary_join_element_wise(*parts, b" ", null_handling="skip").cast(pa.string())
            rows = np.flatnonzero((np.diff(prefix[own], prepend=np.uint64(PREFIXES)) != 0) | (np.diff(lang[own], prepend=-1) != 0))
            ends = pa.array(np.append(rows, len(own)), pa.int32())
            run = [pa.array(prefix[own[rows]].astype(np.int32)), langs.take(pa.array(first[own[rows]])).cast(pa.string()),
                   pa.ListArray.from_arrays(ends, phrases), pa.ListArray.from_arrays(ends, pa.array(times[own]))]
            if self.table is None:
                run.append(pa.array([[]] * len(rows), pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(run, ["prefix", "lang", "phrase", "f", "hashed"][:len(run)])


def _sums(runs: pa.RecordBatch, kind: str, held: pa.Table | None) -> pa.Table:
    """The counts of equal phrases or hashes of some runs, added to those held before."""
    runs = runs.filter(pc.greater(pc.list_value_length(runs.column(kind)), 0))
    each, row = {kind: runs.column(kind).flatten(), "f": runs.column("f").flatten()}, pc.list_parent_indices(runs.column(kind))
    table = pa.table({c: runs.column(c).take(row) for c in ("prefix", "lang")} | each)
    table = table if held is None else pa.concat_tables([held, table])
    return table.group_by(["prefix", "lang", kind], use_threads=False).aggregate([("f", "sum")]).rename_columns(table.column_names)


def _add_up(least: dict[str, int]):
    """Adds up runs that are sorted by prefix. ``least`` names the columns to count, and from which count on they are kept."""
    def complete(kind: str, sums: pa.Table):
        sums = sums.filter(pc.greater_equal(sums["f"], least[kind]))
        none = {"phrase": pa.nulls(len(sums), pa.string()), "hashed": pa.nulls(len(sums), pa.int32())}
        yield from pa.table([sums["lang"], *(sums[k] if k == kind else none[k] for k in least), sums["f"]], ["lang", *least, "f"]).to_batches()

    def run(batches):
        held = {}
        for batch in (b.slice(i, ROWS_ADDED) for b in batches for i in range(0, b.num_rows, ROWS_ADDED)):
            for kind in least:
                sums = _sums(batch, kind, held.get(kind))
                last = pc.equal(sums["prefix"], batch.column("prefix")[-1])
                yield from complete(kind, sums.filter(pc.invert(last)))
                held[kind] = sums.filter(last)
        for kind, sums in held.items():
            yield from complete(kind, sums)
    return run


def _count(docs: DataFrame, lengths: list[int], table: np.ndarray | None, least: int) -> DataFrame:
    """Phrases of these lengths in all texts, with how often each occurs; rare ones are dropped, words are not.

    Words come with the hashes of frequent phrases, as rows that have ``hashed`` and no phrase.
    """
    shared = None if table is None else docs.sparkSession.sparkContext.broadcast(table)

    def run(batches):
        counter = _Counter(lengths, None if shared is None else shared.value)
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                own = batch if len(langs.dictionary) == 1 else batch.filter(pc.equal(langs.indices, i))
                for part in slices(own, "text", SLICE_BYTES):
                    yield from counter.add(lang, part.column("text"))
        yield from counter.rest()

    if lengths == [1]:
        runs, counted = f"{RUNS}, hashed array<int>", "lang string, phrase string, hashed int, f long"
        add_up = _add_up({"phrase": 1, "hashed": least})
    else:
        runs, counted, add_up = RUNS, "lang string, phrase string, f long", _add_up({"phrase": least})
    return docs.mapInArrow(run, runs).repartition("prefix").sortWithinPartitions("prefix").mapInArrow(add_up, counted)


def _table(hashes: DataFrame) -> np.ndarray:
    """The bit table of frequent phrases, by the first bits of their hashes; its size is fixed."""
    at = F.shiftright("hashed", HASH_BITS - TABLE_BITS)
    found = (hashes.select(F.shiftright(at, 6).alias("at"), at.bitwiseAND(63).alias("bit"))
             .groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    rows = found.toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")


def _span(words: Column, first, size) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000,
                 inside: int = 80) -> DataFrame:
    """The best phrases of two to four words of each language.

    A-Z count as lower case. Sentence marks and line ends part a text into
    pieces; phrases lie within one. A phrase that occurs a times (``least`` or
    more) and is cut into parts that occur l and r times scores
    floor(2000000 * a / (l + r)); its lowest cut counts, the earliest of equal
    ones. Phrases that lie in a longer frequent phrase which has at least
    ``inside`` percent of their occurrences are left out.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and
    score: the first ``top`` by score, a and phrase. Null texts are empty and
    null languages are ``und``; a language without frequent phrases has no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    first = stored(_count(texts, [1], None, least), "phrases")
    words = first.where(F.col("hashed").isNull()).drop("hashed")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    phrases = stored(_count(texts, [2, 3, 4], _table(first.where(F.col("hashed").isNotNull())), least), "phrases")
    known = words.where(F.col("f") >= least).unionByName(phrases)
    found = phrases.withColumn("w", F.split("phrase", " ", -1))

    # Frequencies of both parts of every cut.
    cut = found.select("lang", "phrase", "w", F.col("f").alias("a"),
                       F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
    part = cut.select("lang", F.col("phrase").alias("whole"), "a", "k", F.posexplode(F.array(
        _span(F.col("w"), 1, F.col("k")), _span(F.col("w"), F.col("k") + 1, F.size("w") - F.col("k")))).alias("side", "phrase"))
    both = (part.join(known, ["lang", "phrase"]).groupBy("lang", "whole", "a", "k")
            .agg(F.max(F.when(F.col("side") == 0, F.col("f"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("f"))).alias("r"))
            .withColumn("both", _exact("l") + _exact("r")).withColumn("over", _exact("a") * 2000000))
    scored = (both.withColumn("score", F.expr("over div both")).groupBy("lang", F.col("whole").alias("phrase"), "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("worst")))

    # The most frequent longer phrase around each shorter one.
    within = (found.where(F.size("w") > 2).withColumn("size", F.explode(F.sequence(F.lit(2), F.size("w") - 1)))
              .withColumn("first", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1)))
              .groupBy("lang", _span(F.col("w"), F.col("first"), F.col("size")).alias("phrase")).agg(F.max("f").alias("around")))
    kept = (scored.join(within, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (_exact("around") * 100 < _exact("a") * inside)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(F.broadcast(totals) if totals.limit(10_001).count() <= 10_000 else totals, "lang").select(
        "lang", "rank", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")


ship_by_value(__name__)
