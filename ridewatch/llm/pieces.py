"""Split texts into pre-tokens and merge byte pairs, whole batches at a time.

Texts stay in their UTF-8 buffers. Pre-tokens are found from character
classes with array operations, and distinct ones are merged together: in every
round each sequence applies its lowest-ranked pair.
"""

from __future__ import annotations

import base64
import heapq
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ridewatch.functions.shipping import ship_by_value

LETTER, NUMBER, OTHER, SPACE = 0, 1, 2, 3
NO_RANK = np.iinfo(np.int32).max
SLICE_BYTES = 1 << 20
HASH_BYTES = 1 << 18
LONG_SEQUENCE = 2048
GATHER_ITEMS = 1 << 18
#: Two primes below 2**31 and a base for each.
_FIELDS = ((2147483647, 1103515245), (2147483629, 747796405))


class _Powers:
    """Powers of a base and of its inverse, modulo each prime; made anew where it is unpickled."""

    def __init__(self):
        self.tables = [[np.ones(1, np.uint64), np.ones(1, np.uint64)] for _ in _FIELDS]

    def __reduce__(self):
        return _Powers, ()

    def reach(self, n: int) -> None:
        for (prime, base), tables in zip(_FIELDS, self.tables):
            for i, b in enumerate((base, pow(base, -1, prime))):
                while len(tables[i]) < n:
                    step = np.uint64(pow(b, len(tables[i]), prime))
                    tables[i] = np.concatenate([tables[i], tables[i] * step % np.uint64(prime)])


_powers = _Powers()


def char_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    classes = np.full(0x110000, OTHER, np.uint8)
    points = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    everything = "".join(points)
    for pattern, value in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        classes[[ord(c) for c in regex.findall(pattern, everything)]] = value
    return classes


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the n + 1 offsets between them; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES):
    """The batch in slices of about ``most`` text bytes; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    first, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield batch.slice(first, i - first)
            first, total = i, 0
        total += int(size)
    if first < batch.num_rows:
        yield batch.slice(first)


def split(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Byte position at which each pre-token starts, for the byte-level BPE split pattern.

    The pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+|
    ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``, applied to every text by itself.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    lead = np.flatnonzero((data & 0xC0) != 0x80) if data.max() >= 0x80 else None
    chars = data if lead is None else data[lead]
    kind = classes[:256][chars]
    if lead is not None:
        for low, high, extra, mask in ((0xC0, 0xE0, 1, 0x1F), (0xE0, 0xF0, 2, 0x0F), (0xF0, 0xF8, 3, 0x07)):
            at = np.flatnonzero((chars >= low) & (chars < high))
            point = (chars[at] & mask).astype(np.int32)
            for k in range(1, extra + 1):
                point = (point << 6) | (data[lead[at] + k] & 0x3F)
            kind[at] = classes[point]
    n = len(chars)
    text_start = np.zeros(n + 1, bool)
    begins = offsets[:-1][np.diff(offsets) > 0]
    text_start[begins if lead is None else np.searchsorted(lead, begins)] = True
    text_start[n] = True
    start = text_start[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    white = kind == SPACE
    before_word = np.zeros(n, bool)  # the last white-space character before a word
    before_word[:-1] = white[:-1] & ~white[1:] & ~text_start[1:n]
    start |= before_word
    joined = np.flatnonzero(before_word & (chars == 0x20)) + 1
    start[joined] = False
    # Contractions: an apostrophe that starts a pre-token, with letters right after it.
    quote = np.flatnonzero((chars == 0x27) & start)
    if len(quote):
        padded = np.concatenate([chars, np.zeros(2, np.uint8)])
        one, two = padded[quote + 1], padded[quote + 2]
        one_in = ~text_start[quote + 1]
        two_in = one_in & ~text_start[np.minimum(quote + 2, n)]
        short = one_in & np.isin(one, np.frombuffer(b"stmd", np.uint8))
        long = two_in & (((one == 0x72) | (one == 0x76)) & (two == 0x65) | (one == 0x6C) & (two == 0x6C))
        start[quote[short | long] + 1] = False
        after = np.concatenate([quote[short] + 2, quote[long] + 3])
        start[after[after < n]] = True
    found = np.flatnonzero(start)
    return found if lead is None else lead[found]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span: polynomials modulo two primes, from running sums over a stretch of the data at a time."""
    h = np.zeros(len(starts), np.uint64)
    cuts = np.append(np.flatnonzero(np.diff(starts // HASH_BYTES, prepend=-1)), len(starts))
    for a, b in zip(cuts[:-1], cuts[1:]):
        low, high = int(starts[a:b].min()), int(ends[a:b].max())
        _powers.reach(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        values = data[low:high].astype(np.uint64) + np.uint64(1)
        first, last = starts[a:b] - low, ends[a:b] - low
        for (prime, _), (up, down) in zip(_FIELDS, _powers.tables):
            np.cumsum(values * up[:high - low], out=sums[1:])  # below 2**64 for spans of up to 2**24 bytes
            if high - low > 1 << 24:
                np.cumsum(values * up[:high - low] % np.uint64(prime), out=sums[1:])
            found = (sums[last] - sums[first]) % np.uint64(prime) * down[first] % np.uint64(prime)
            h[a:b] = (h[a:b] << np.uint64(32)) ^ found
    return mix(h)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes (or items) of many spans, one after the other.

    Positions take eight bytes an item, so they are made for a stretch of the result at a time.
    """
    ends = np.cumsum(sizes)
    first = ends - sizes
    out = np.empty(int(ends[-1]) if len(ends) else 0, data.dtype)
    for a, b in stretches(ends, GATHER_ITEMS):
        low, high = int(first[a]), int(ends[b - 1])
        out[low:high] = data[np.repeat(starts[a:b] - first[a:b], sizes[a:b]) + np.arange(low, high)]
    return out


def stretches(ends: np.ndarray, most: int):
    """Bounds of runs of spans with about ``most`` items each, by where the spans end; a longer span ends its run."""
    cuts = np.append(np.flatnonzero(np.diff(ends // most, prepend=-1)), len(ends))
    return zip(cuts[:-1].tolist(), cuts[1:].tolist())


def distinct_spans(data: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct byte strings among spans that follow each other to the end of the data, and which of them each span is."""
    edges = np.append(starts, len(data)).astype(np.int64)
    spans = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data)])
    spans = spans.dictionary_encode()
    return spans.dictionary, spans.indices.to_numpy()


class Merges:
    """Ranked byte pairs: which neighbours join, in which order, into which id."""

    def __init__(self, byte_ids, left, right, rank, id_of_rank):
        order = np.argsort((left.astype(np.int64) << 20) | right)
        self.byte_ids = np.asarray(byte_ids, np.int32)
        self.keys = ((left.astype(np.int64) << 20) | right)[order]
        self.ranks = rank.astype(np.int32)[order]
        self.id_of_rank = np.asarray(id_of_rank, np.int32)
        lowest = np.full(1 << 20, NO_RANK, np.int32)
        np.minimum.at(lowest, left, rank.astype(np.int32))
        np.minimum.at(lowest, right, rank.astype(np.int32))
        # A merge may be applied everywhere at once if what it makes only joins later.
        self.at_once = lowest[self.id_of_rank] > np.arange(len(self.id_of_rank))
        self.whole: dict[int, tuple[bytes, int]] = {}  # by hash: sequences that are one id though no merges lead there

    @classmethod
    def load(cls, state: dict) -> Merges:
        """Merges from the ``__dict__`` of others, as broadcast to tasks."""
        merges = cls.__new__(cls)
        merges.__dict__.update(state)
        return merges

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left.astype(np.int64) << 20) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def apply(self, data: np.ndarray, sizes: np.ndarray, ids: bool = True):
        """Merge sequences of ``sizes`` bytes each (none empty).

        Returns the number of ids each ends with and, if wanted, all ids. Long
        sequences are merged one pair at a time from a heap, in the same order.
        """
        counts, out = self._apply_all(data, sizes, ids)
        if self.whole:
            ends = np.cumsum(sizes)
            hashes = span_hashes(data, ends - sizes, ends)
            single = np.array([i for i in np.flatnonzero(np.isin(hashes, np.array(list(self.whole), np.uint64)))
                               if data[ends[i] - sizes[i]:ends[i]].tobytes() == self.whole[int(hashes[i])][0]], np.int64)
            if len(single):
                keep = np.ones(int(counts.sum()), bool)
                first = np.cumsum(counts) - counts
                for i in single:
                    keep[first[i] + 1:first[i] + counts[i]] = False
                    if ids:
                        out[first[i]] = self.whole[int(hashes[i])][1]
                counts[single] = 1
                out = out[keep] if ids else None
        return counts, out

    def _apply_one(self, data: np.ndarray) -> np.ndarray:
        symbols = self.byte_ids[data].tolist()
        table = self.__dict__.setdefault("pair_ranks", None) or dict(zip(self.keys.tolist(), self.ranks.tolist()))
        self.pair_ranks = table
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i) for i in range(n - 1) if (r := table.get(symbols[i] << 20 | symbols[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if symbols[i] < 0 or j >= n or table.get(symbols[i] << 20 | symbols[j]) != rank:
                continue
            symbols[i], symbols[j] = int(self.id_of_rank[rank]), -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < n and (r := table.get(symbols[a] << 20 | symbols[b])) is not None:
                    heapq.heappush(heap, (r, a))
        return np.array([s for s in symbols if s >= 0], np.int32)

    def _apply_all(self, data: np.ndarray, sizes: np.ndarray, ids: bool):
        total = len(sizes)
        counts = np.zeros(total, np.int64)
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        symbols = self.byte_ids[data]
        names = np.arange(total)
        sizes = sizes.astype(np.int64)
        if total and sizes.max() > LONG_SEQUENCE:
            long, ends = sizes > LONG_SEQUENCE, np.cumsum(sizes)
            for i in np.flatnonzero(long):
                found = self._apply_one(data[ends[i] - sizes[i]:ends[i]])
                counts[i] = len(found)
                done.append((names[i:i + 1], counts[i:i + 1].copy(), found))
            symbols = symbols[~np.repeat(long, sizes)]
            names, sizes = names[~long], sizes[~long]
        rank = np.full(len(symbols), NO_RANK, np.int32)
        if len(symbols) > 1:
            rank[:-1] = self.lookup(symbols[:-1], symbols[1:])
            rank[np.cumsum(sizes) - 1] = NO_RANK
        while len(names):
            starts = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat(rank, starts)
            over = best == NO_RANK
            if over.any():
                counts[names[over]] = sizes[over]
                held = np.repeat(over, sizes)
                if ids:
                    done.append((names[over], sizes[over], symbols[held]))
                symbols, rank = symbols[~held], rank[~held]
                names, sizes, best = names[~over], sizes[~over], best[~over]
                if not len(names):
                    break
            owner = np.repeat(np.arange(len(names)), sizes)
            hit = np.flatnonzero(rank == best[owner])
            run = np.flatnonzero(np.diff(hit, prepend=-2) > 1)  # pairs that overlap: every second one
            nth = np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))
            hit = hit[nth % 2 == 0]
            alone = ~self.at_once[rank[hit]]
            if alone.any():
                first = np.diff(owner[hit], prepend=-1) != 0
                hit = hit[first | ~alone]
            symbols[hit] = self.id_of_rank[rank[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            sizes = sizes - np.bincount(owner[hit], minlength=len(names))
            at = hit - np.arange(len(hit))  # positions once the right halves are gone
            symbols, rank = symbols[keep], rank[keep]
            last = np.zeros(len(symbols) + 1, bool)
            last[np.cumsum(sizes) - 1] = True
            last[-1] = True  # stands before the first symbol
            for p in (at, at[~last[at - 1]] - 1):
                inner = p[~last[p]]
                rank[p] = NO_RANK
                rank[inner] = self.lookup(symbols[inner], symbols[inner + 1])
        if not ids:
            return counts, None
        out = np.zeros(int(counts.sum()), np.int32)
        first = np.cumsum(counts) - counts
        for who, size, found in done:
            inner = np.arange(len(found)) - np.repeat(np.cumsum(size) - size, size)
            out[np.repeat(first[who], size) + inner] = found
        return counts, out


class Known:
    """What words were merged into; forgotten as a whole when there are too many."""

    def __init__(self, merges: Merges, ids: bool, most: int = 300_000):
        self.merges, self.ids, self.most = merges, ids, most
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.counts = self.starts = np.zeros(0, np.int64)
        self.flat, self.used = np.zeros(0, np.int32), 0

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each of some distinct words, and where they start in ``flat``."""
        spelt = words.to_pylist()
        row = np.array([self.rows.get(w, -1) for w in spelt], np.int64)
        new = np.flatnonzero(row < 0)
        if len(new):
            if self.rows and len(self.rows) + len(new) > self.most:
                self._clear()
                return self.merge(words)
            _, edges, data = words.take(pa.array(new)).buffers()
            sizes = np.diff(np.frombuffer(edges, np.int64)[:len(new) + 1])
            counts, found = self.merges.apply(np.frombuffer(data, np.uint8)[:int(sizes.sum())], sizes, self.ids)
            begin = self.used + np.cumsum(counts) - counts
            if self.ids:
                if self.used + len(found) > len(self.flat):
                    self.flat = np.concatenate([self.flat[:self.used], np.zeros(self.used + 2 * len(found), np.int32)])
                self.flat[self.used:self.used + len(found)] = found
                self.used += len(found)
            row[new] = np.arange(len(self.rows), len(self.rows) + len(new))
            self.rows.update(zip((spelt[i] for i in new), row[new].tolist()))
            self.counts, self.starts = np.append(self.counts, counts), np.append(self.starts, begin)
        return self.counts[row], self.starts[row]


def rank_merges(content: bytes) -> tuple[Merges, list[bytes]]:
    """Merges and token bytes from a file of base64 tokens and their ranks.

    Any two neighbours join whose bytes together are a token; the lowest rank
    goes first. A pre-token that is a token itself is never split.
    """
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in content.splitlines() if line)}
    size = max(ranks.values()) + 1
    table: list[bytes] = [b""] * size
    left, right, rank = [], [], []
    for token, r in ranks.items():
        table[r] = token
        for k in range(1, len(token)):
            a, b = ranks.get(token[:k]), ranks.get(token[k:])
            if a is not None and b is not None:
                left.append(a), right.append(b), rank.append(r)
    merges = Merges([ranks[bytes([i])] for i in range(256)], np.array(left), np.array(right),
                    np.array(rank), np.arange(size))
    tokens = list(ranks)
    sizes = np.array([len(t) for t in tokens])
    counts, _ = merges.apply(np.frombuffer(b"".join(tokens), np.uint8), sizes, ids=False)
    ends = np.cumsum(sizes)
    hashes = span_hashes(np.frombuffer(b"".join(tokens), np.uint8), ends - sizes, ends)
    merges.whole = {int(hashes[i]): (tokens[i], ranks[tokens[i]]) for i in np.flatnonzero(counts > 1)}
    return merges, table


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level BPE files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def listed_merges(content: bytes) -> tuple[Merges, list[str]]:
    """Merges and special tokens from a tokenizer JSON file with a list of merges."""
    spec = json.loads(content)
    vocab = spec["model"]["vocab"]
    pairs = [p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]]
    letters = {b: c for c, b in byte_letters().items()}
    merges = Merges([vocab[letters[b]] for b in range(256)],
                    np.array([vocab[a] for a, _ in pairs]), np.array([vocab[b] for _, b in pairs]),
                    np.arange(len(pairs)), [vocab[a + b] for a, b in pairs])
    return merges, [t["content"] for t in spec.get("added_tokens", [])]


ship_by_value(__name__)
