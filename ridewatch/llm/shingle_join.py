"""Link texts whose sets of word shingles are similar, with PartEnum signatures.

Two sets with a Jaccard similarity of at least J differ in a bounded number k
of elements. If the domain of shingles is cut into more than k parts, such sets agree
in at least one whole part, so a hash of each part's content is a signature
that they share. k depends on the sizes; sets are put into bands of nearly
equal size and sign for their own band and the one below.

1. One pass over the texts gives each set's size, a fingerprint, a parity sketch
   and its signatures. Texts with equal sets are one class; only the smallest
   key of each class goes on.
2. Equal signatures meet in a shuffle. Within a bucket a text first pairs with
   the smallest member and with its neighbour, never with all members.
3. The parity sketches bound the difference of two sets from below and drop
   pairs that cannot be similar, first by a short sketch and then by one that
   grows with the set; the others are compared by their whole sets.
4. Pairs within one component need no comparison. Every other pair of a bucket
   is then compared too, so no link between components is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewatch.functions.shipping import ship_by_value
from ridewatch.llm.pieces import mix, slices, span_hashes, text_buffer
from ridewatch.operators.graph import connected_components
from ridewatch.session import stored, stored_for_now

SKETCH_WORDS = 8
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PARITY = [f"parity{i}" for i in range(SKETCH_WORDS)]


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as hashes, and the row of each hash.

    Words are runs of characters other than white space, with A-Z in lower
    case. A text with fewer words than a shingle has one shingle of them all.
    """
    data, offsets = text_buffer(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    data = _LOWER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = ~_WHITE[data]
    first = np.flatnonzero(inside & (edge[:-1] | np.append(True, ~inside[:-1])))
    last = np.flatnonzero(inside & (edge[1:] | np.append(~inside[1:], True)))
    hashes = span_hashes(data, first, last + 1)
    row = np.searchsorted(offsets, first, side="right") - 1
    n_words = np.bincount(row, minlength=len(column))
    begin = np.cumsum(n_words) - n_words
    found, owner = [], []
    for size in range(1, words + 1):
        if size < words:
            at = begin[n_words == size]
        else:
            at = np.arange(max(0, len(row) - words + 1))
            at = at[row[at] == row[at + words - 1]]
        value = np.full(len(at), size, np.uint64)
        for k in range(size):
            value = mix(value + hashes[at + k])
        found.append(value)
        owner.append(row[at])
    value, owner = np.concatenate(found), np.concatenate(owner)
    _, distinct = np.unique(value ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)
    return value[distinct], owner[distinct]


class Bands:
    """Bands of set sizes for a similarity of ``least`` percent, and how sets of each band are cut.

    Sets of one band, or of neighbouring bands, differ in at most k elements.
    Two sets that are both empty in a part agree there without being alike, so
    there are some more parts than k + 1: as long as a set has elements in
    ``needed`` = k + 1 parts, every set like it agrees with it in one of those.
    """

    def __init__(self, least: int, most: int):
        self.tops = [0]
        while len(self.tops) < 3 or self.tops[-3] < most:
            self.tops.append((self.tops[-1] + 1) * 100 // least)
        tops = np.array(self.tops)
        differ = np.append((tops[:-1] + tops[1:]) * (100 - least) // (100 + least), 0)
        self.needed = np.where(differ > 0, differ + 1, 0)  # no difference: equal sets, which are one class
        self.parts = np.array([self._cut(k, t) for k, t in zip(self.needed, tops)])

    @staticmethod
    def _cut(needed: int, size: int) -> int:
        parts = int(needed)
        while 0 < parts < 4 * needed:
            full = np.exp(-size / parts)
            spread = np.sqrt(parts * full * (1 - (1 + size / parts) * full))
            if parts * (1 - full) - 3 * spread >= needed:
                break
            parts += 1 + parts // 64
        return parts

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.tops, sizes)


def _sum_by(index: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(n, np.uint64)
    np.add.at(out, index, values)
    return out


def _signatures(shingle, owner, parts, needed, tag, depth=0):
    """Signature of every part that has elements, and its set.

    The few sets that fill fewer parts than needed are cut anew as well, among
    themselves; at the last depth they share one signature.
    """
    base = np.cumsum(parts) - parts
    total = int(parts.sum())
    signed = parts[owner] > 0
    shingle, owner = shingle[signed], owner[signed]
    salt = np.uint64((depth + 1) * 0x5851F42D4C957F2D % (1 << 64))
    part = (mix(shingle + salt) >> np.uint64(8)) % parts[owner].astype(np.uint64)
    at = base[owner] + part.astype(np.int64)
    who = np.repeat(np.arange(len(parts)), parts)
    number = (np.arange(total) - base[who]).astype(np.uint64)
    content = _sum_by(at, mix(shingle ^ np.uint64(0x2545F4914F6CDD1D)), total)
    filled = np.bincount(at, minlength=total) > 0
    signature, who = mix(content ^ mix(tag[who] + number + np.uint64(1)))[filled], who[filled]
    again = np.flatnonzero(np.bincount(who, minlength=len(parts)) < needed)
    if not len(again):
        return signature, who
    tag = mix(tag + np.uint64(7))
    if depth == 3:
        return np.concatenate([signature, tag[again]]), np.concatenate([who, again])
    name = np.full(len(parts), -1)
    name[again] = np.arange(len(again))
    own = name[owner] >= 0
    more, their = _signatures(shingle[own], name[owner[own]], parts[again], needed[again], tag[again], depth + 1)
    return np.concatenate([signature, more]), np.concatenate([who, again[their]])


def _sign(text: str, keep: list[str], words: int, least: int):
    def run(batches):
        for batch in batches:
            for rows in slices(batch, text):
                n = rows.num_rows
                shingle, owner = shingle_sets(rows.column(text), words)
                sizes = np.bincount(owner, minlength=n)
                bands = Bands(least, int(sizes.max(initial=1)))
                parity = np.bincount(owner * (64 * SKETCH_WORDS) + (mix(shingle ^ np.uint64(77)) % np.uint64(64 * SKETCH_WORDS))
                                     .astype(np.int64), minlength=n * 64 * SKETCH_WORDS) & 1
                parity = np.packbits(parity.astype(bool).reshape(n, -1), axis=1).view(np.int64)
                prints = [_sum_by(owner, mix(shingle + np.uint64(s)), n).view(np.int64) for s in (101, 202)]
                full = np.flatnonzero(sizes)
                name = np.zeros(n, np.int64)
                name[full] = np.arange(len(full))
                signature, who = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for down in (0, 1):
                    band = bands.of(sizes[full]) - down
                    s, w = _signatures(shingle, name[owner], bands.parts[band], bands.needed[band],
                                       mix(band.astype(np.uint64)))
                    signature.append(s)
                    who.append(full[w])
                signature, who = np.concatenate(signature), np.concatenate(who)
                order = np.argsort(who, kind="stable")
                ends = np.append(0, np.cumsum(np.bincount(who, minlength=n)))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(signature[order].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(c) for c in keep] + [pa.array(sizes, pa.int64()), *map(pa.array, prints),
                                                     *[pa.array(parity[:, i].copy()) for i in range(SKETCH_WORDS)], lists],
                    [*keep, "n_shingles", "print1", "print2", *_PARITY, "signatures"])
    return run


def _long_sketches(shingle: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Parity sketches of at least four bits for each element, a power of two of 64-bit words long."""
    length = 2 ** np.ceil(np.log2(np.maximum(sizes, 16) / 16)).astype(np.int64)
    ends = np.append(0, np.cumsum(length))
    bit = (mix(shingle ^ np.uint64(99)) % (64 * length[owner]).astype(np.uint64)).astype(np.int64)
    parity = np.bincount(64 * ends[owner] + bit, minlength=64 * ends[-1]) & 1
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.packbits(parity.astype(bool)).view(np.int64)))


def _whole_sets(text: str, words: int):
    def run(batches):
        for batch in batches:
            for rows in slices(batch, text):
                shingle, owner = shingle_sets(rows.column(text), words)
                sizes = np.bincount(owner, minlength=rows.num_rows)
                order = np.argsort(owner, kind="stable")
                sets = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                                pa.array(shingle[order].view(np.int64)))
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(sizes, pa.int64()),
                                                  _long_sketches(shingle, owner, sizes), sets],
                                                 ["id", "n", "sketch", "shingles"])
    return run


def _may_link(least: int) -> Column:
    """Whether sizes and parity sketches of ``x`` and ``y`` allow the similarity."""
    low, high = F.least("x.n", "y.n"), F.greatest("x.n", "y.n")
    differ = sum(F.bit_count(F.col(f"x.{p}").bitwiseXOR(F.col(f"y.{p}"))) for p in _PARITY)
    return (low * 100 >= high * least) & (differ * (100 + least) <= (low + high) * (100 - least))


def _distance() -> Column:
    return sum(F.bit_count(F.col(f"x.{p}").bitwiseXOR(F.col(f"y.{p}"))) for p in _PARITY)


def _differ(x: Column, y: Column) -> Column:
    """Bits in which two long sketches differ, the longer one folded to the length of the other.

    0 where one is over twice as long, which sets that are half alike never are.
    """
    def folded(sketch: Column, length: Column) -> Column:
        halves = F.zip_with(F.slice(sketch, 1, length), F.slice(sketch, length + 1, length), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(sketch) == length, sketch).otherwise(halves)

    length = F.least(F.size(x), F.size(y))
    bits = F.zip_with(folded(x, length), folded(y, length), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return F.when(F.greatest(F.size(x), F.size(y)) > 2 * length, 0).otherwise(F.aggregate(bits, F.lit(0), lambda p, q: p + q))


def _linked(pairs: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    x, y = sets.select("id", "n", "sketch").alias("x"), sets.select("id", "n", "sketch").alias("y")
    pairs = (pairs.join(x, F.col("a") == F.col("x.id")).join(y, F.col("b") == F.col("y.id"))
             .where(_differ(F.col("x.sketch"), F.col("y.sketch")) * (100 + least) <= (F.col("x.n") + F.col("y.n")) * (100 - least))
             .select("a", "b").distinct())
    shared = F.size(F.array_intersect("s", "t"))
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("s")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("t")), "b"))
    return both.where(shared * 100 >= (F.size("s") + F.size("t") - shared) * least).select("a", "b")


def _with_component(df: DataFrame, components: DataFrame, node: str, name: str) -> DataFrame:
    known = components.select(F.col("node").alias(node), F.col("component").alias(name))
    return df.join(known, node, "left").withColumn(name, F.coalesce(name, node))


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, least: int = 80) -> DataFrame:
    """Group texts that are linked, directly or through others, by similar shingle sets.

    Two texts are linked when the Jaccard similarity of their sets of distinct
    shingles of ``words`` words is at least ``least`` percent. Returns a row
    for each input row: the key, ``n_shingles`` and ``component``, the smallest
    key that links reach. Texts that are null, empty or only white space have no
    shingles and no links; neither have rows without a key. Rows with the same
    key are one node that has the links of all its texts.
    """
    keyed = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type = keyed.schema["id"]
    schema = T.StructType([id_type, *[T.StructField(c, T.LongType()) for c in ("n_shingles", "print1", "print2", *_PARITY)],
                           T.StructField("signatures", T.ArrayType(T.LongType()))])
    with stored_for_now(keyed.mapInArrow(_sign("text", ["id"], words, least), schema), "shingles") as signed:
        sizes = stored(signed.select("id", "n_shingles"), "shingles")
        full = signed.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())

        # Equal sets: only the smallest key of a class goes on.
        same = ["n_shingles", "print1", "print2"]
        classes = stored(full.groupBy(*same).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
                         .drop("n"), "shingles")
        copies = stored(full.select("id", *same).join(classes, same).where(F.col("id") != F.col("first"))
                        .select("id", "first", F.xxhash64("id", *same).alias("name")), "shingles")
        # One number for each copy: signatures only move once these no longer fit a broadcast.
        names = stored(copies.select("name"), "shingles")
        single = full.withColumn("name", F.xxhash64("id", *same)).join(names, "name", "left_anti")

        # Buckets of equal signatures with more than one member.
        bucket = Window.partitionBy("signature").orderBy("id")
        members = single.select(F.explode("signatures").alias("signature"), "id")
        members = stored(members.withColumn("before", F.lag("id").over(bucket)).withColumn("after", F.lead("id").over(bucket))
                         .withColumn("first", F.first("id").over(bucket.rowsBetween(Window.unboundedPreceding, 0)))
                         .where(F.col("before").isNotNull() | F.col("after").isNotNull()).drop("after"), "shingles")
        ids = stored(members.select("id").distinct(), "shingles")
        sketches = stored(single.select("id", F.col("n_shingles").alias("n"), *_PARITY).join(ids, "id", "left_semi"), "shingles")
    sets = stored(keyed.join(ids, "id", "left_semi").mapInArrow(
        _whole_sets("text", words), T.StructType([id_type, T.StructField("n", T.LongType()), *[
            T.StructField(c, T.ArrayType(T.LongType())) for c in ("sketch", "shingles")]])), "shingles")

    pool = (members.select(F.col("id").alias("a"), F.explode(F.array("before", "first")).alias("b"))
            .where(F.col("b") < F.col("a")).distinct())
    x, y = sketches.alias("x"), sketches.alias("y")
    pool = stored(pool.join(x, F.col("a") == F.col("x.id")).join(y, F.col("b") == F.col("y.id")).where(_may_link(least))
                  .select("a", "b", _distance().alias("distance")), "shingles")
    # Each text is first compared with up to three of the nearest texts it has met.
    nearest = (pool.select("a", F.struct("distance", "a", "b").alias("pair"), F.pmod(F.xxhash64("b"), F.lit(3)).alias("third"))
               .unionByName(pool.select(F.col("b").alias("a"), F.struct("distance", "a", "b").alias("pair"),
                                        F.pmod(F.xxhash64("a"), F.lit(3)).alias("third")))
               .groupBy("a", "third").agg(F.min("pair").alias("pair")).select("pair.a", "pair.b").distinct())
    links = copies.select(F.col("id").alias("a"), F.col("first").alias("b"))
    links = stored(links.unionByName(_linked(nearest, sets, least)), "shingles")
    components = stored(connected_components(links), "shingles")

    # What is left: buckets that hold several components. The largest needs no pairs within itself.
    held = stored(_with_component(members.select("signature", "id"), components, "id", "component"), "shingles")
    mixed = (held.groupBy("signature", "component").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("signature").agg(F.max(F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("signature", F.col("main.component").alias("main")))
    mixed = stored(mixed, "shingles")
    held = stored(held.join(mixed, "signature").join(sketches, "id"), "shingles")
    x, y = held.where("component != main").alias("x"), held.alias("y")
    rest = (x.join(y, (F.col("x.signature") == F.col("y.signature")) & (F.col("x.component") != F.col("y.component"))
                   & _may_link(least))
            .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct())
    found = stored(_linked(rest, sets, least), "shingles")
    if not found.isEmpty():
        components = stored(connected_components(links.unionByName(found)), "shingles")
    return (_with_component(sizes, components, "id", "component")
            .select(F.col("id").alias(key), "n_shingles", "component"))


ship_by_value(__name__)
