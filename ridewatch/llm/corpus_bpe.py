"""Byte-level BPE for a whole corpus: every distinct word is encoded once.

1. Texts are cut into pre-tokens. A block of texts gives one row of distinct
   words for each bucket of the word hash.
2. A shuffle by bucket brings equal words of all blocks together; each is
   encoded once and its ids go back to the blocks that hold it.
3. A second pass over the texts gives every pre-token's position in its block's
   word list. A shuffle by block joins ids and positions to the ids of each text.

A block is named by its contents, so both passes must see the same rows in the
same order, as those of a stored table; otherwise the job fails. Blocks that are
equal in all columns share their ids.

Rows are packed arrays, so what moves is a fraction of the text. A block is
bounded by its bytes (a longer text is a block of its own), so no task gathers
a hot word's occurrences. Decoding joins the table of token bytes, which the
tokenizer file bounds.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewatch.functions.shipping import ship_by_value
from ridewatch.llm.pieces import (Known, Merges, char_classes, distinct_spans, gather, rank_merges, slices, span_hashes, split,
                                  stretches, text_buffer)

BLOCK_BYTES = 8 << 20
WORDS_AT_ONCE = 2 << 20
TOKENS_AT_ONCE = 1 << 18
PACKED = "place long, block long, bucket int, words binary, sizes binary, places binary, texts binary, rest binary"
_NAMES = [x.split()[0] for x in PACKED.split(", ")]
_TYPES = [{"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[x.split()[1]] for x in PACKED.split(", ")]


def pack(values: np.ndarray) -> bytes:
    """Unsigned integers as compressed byte planes."""
    width = 1 if not len(values) else (int(values.max()).bit_length() + 7) // 8 or 1
    planes = np.ascontiguousarray(np.ascontiguousarray(values, "<u4").view(np.uint8).reshape(-1, 4)[:, :width].T)
    return bytes([width]) + len(values).to_bytes(7, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    width, n = packed[0], int.from_bytes(packed[1:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], width * n, "zstd", asbytes=True), np.uint8).reshape(width, n)
    out = np.zeros(n, "<i8")
    out.view(np.uint8).reshape(n, 8)[:, :width] = planes.T
    return out


def _stream(batch: pa.RecordBatch, compression: str | None = None) -> pa.Buffer:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression=compression)) as stream:
        stream.write_batch(batch)
    return out.getvalue()


def _rows(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], t) for n, t in zip(_NAMES, _TYPES)], _NAMES)


def _read_block(part: pa.RecordBatch, text: str, classes: np.ndarray):
    """A name for the block, its distinct words, which of them each pre-token is, and the pre-tokens of each text.

    Only a slice of the block is cut at a time. Its own distinct words are numbered first, so that those of all
    slices can be compared without an object for each.
    """
    name, words, tokens, counts = hashlib.blake2b(digest_size=8), [], [], []
    for rows in slices(part, text):
        name.update(_stream(rows))
        data, offsets = text_buffer(rows.column(text))
        starts = split(data, offsets, classes)
        own, which = distinct_spans(data, starts)
        words.append(own)
        tokens.append(which)
        counts.append(np.diff(np.searchsorted(starts, offsets)))
    distinct = pa.concat_arrays(words).dictionary_encode()
    number, first = distinct.indices.to_numpy(), np.cumsum([0, *map(len, words)])
    tokens = [number[at:][which] for at, which in zip(first, tokens)]
    return int.from_bytes(name.digest(), "little", signed=True), distinct.dictionary, tokens, np.concatenate(counts)


def _cut(shared, text: str, keep: list[str], buckets: int, words: bool):
    """Blocks of texts as a row of distinct words for each bucket, or as one row of positions."""
    def run(batches):
        classes = shared.value[1]
        for batch in batches:
            for part in slices(batch, text, BLOCK_BYTES):
                block, distinct, tokens, counts = _read_block(part, text, classes)
                _, edges, data = distinct.buffers()
                data, edges = np.frombuffer(data or b"", np.uint8), np.frombuffer(edges, np.int64)[:len(distinct) + 1]
                starts, sizes = edges[:-1], np.diff(edges)
                hashes = span_hashes(data, starts, edges[1:])
                times = sum(np.bincount(t, minlength=len(distinct)) for t in tokens)
                common = np.argsort(-times, kind="stable")
                bucket = (hashes[common] % np.uint64(buckets)).astype(np.int64)
                if words:
                    order = np.argsort(bucket, kind="stable")
                    word = common[order]
                    length = sizes[word]
                    spelt = gather(data, starts[word], length)
                    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=buckets))
                    at = np.append(0, np.cumsum(length))
                    yield _rows([{"place": int(bucket[order[a]]), "block": block, "bucket": int(bucket[order[a]]),
                                  "words": pack(spelt[at[a]:at[b]]), "sizes": pack(length[a:b])}
                                 for a, b in zip(edges[:-1], edges[1:])])
                    continue
                place = np.empty(len(common), np.uint32)
                place[common] = np.arange(len(common))
                places = np.concatenate([place[t] for t in tokens])
                yield _rows([{"place": block, "block": block, "bucket": -1, "words": pack(bucket), "places": pack(places),
                              "rest": _stream(part.select(keep), "zstd").to_pybytes(), "texts": pack(counts)}])
    return run


def _encode(shared):
    """Words to ids, each distinct word once."""
    def send(known: Known, rows: list[dict]) -> pa.RecordBatch:
        words = [unpack(r["words"]).astype(np.uint8) for r in rows]
        sizes = [unpack(r["sizes"]) for r in rows]
        data, size = np.concatenate(words), np.concatenate(sizes)
        ends = np.cumsum(size)
        distinct, which = distinct_spans(data, ends - size)
        counts, starts = known.merge(distinct)
        counts, starts = counts[which], starts[which]
        out, at = [], 0
        for r, own in zip(rows, sizes):
            c, s = counts[at:at + len(own)], starts[at:at + len(own)]
            out.append({"place": r["block"], "block": r["block"], "bucket": r["bucket"], "sizes": pack(c),
                        "words": pack(gather(known.flat, s, c))})
            at += len(own)
        return _rows(out)

    def run(batches):
        known = Known(Merges.load(shared.value[0]), ids=True)
        waiting, held = [], 0
        for words in batches:
            for i in range(words.num_rows):
                waiting.append({n: words.column(n)[i].as_py() for n in ("block", "bucket", "words", "sizes")})
                held += 3 * len(waiting[-1]["words"])
                if held > WORDS_AT_ONCE:
                    yield send(known, waiting)
                    waiting, held = [], 0
        if waiting:
            yield send(known, waiting)
    return run


def _join(output: str):
    """Ids and positions of one block to the ids of its texts."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        owns = [r for r in rows if r["bucket"] < 0]
        found = {r["bucket"]: r for r in rows if r["bucket"] >= 0}
        if not owns:
            raise RuntimeError("the texts changed between two reads; store them first")
        bucket, places = unpack(owns[0]["words"]), unpack(owns[0]["places"])
        counts, starts = np.zeros(len(bucket), np.int64), np.zeros(len(bucket), np.int64)
        flat, at = [np.zeros(0, np.int32)], 0
        for r in found.values():
            c = unpack(r["sizes"])
            mine = bucket == r["bucket"]
            counts[mine], starts[mine] = c, at + np.cumsum(c) - c
            flat.append(unpack(r["words"]).astype(np.int32))
            at += len(flat[-1])
        if len(counts) and not counts.min():
            raise RuntimeError("the texts changed between two reads; store them first")
        flat, ends, lists = np.concatenate(flat), np.append(0, np.cumsum(unpack(owns[0]["texts"]))), []
        for a, b in stretches(ends[1:], TOKENS_AT_ONCE):
            word = places[ends[a]:ends[b]]
            size = counts[word]
            edges = np.append(0, np.cumsum(size))[ends[a:b + 1] - ends[a]]
            lists.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(gather(flat, starts[word], size))))
        lists = pa.chunked_array(lists, pa.list_(pa.int32()))
        return pa.concat_tables(pa.ipc.open_stream(own["rest"]).read_all().append_column(output, lists) for own in owns)
    return run


def encode_corpus(docs: DataFrame, ranks: str | Path, text: str = "text", output: str = "token_ids") -> DataFrame:
    """Replace the text column by the ids of its tokens.

    ``ranks`` is the path of a file of base64 tokens and ranks. Special tokens
    inside a text are ordinary text. Null and empty texts have no ids. Every
    row comes back with its other columns, repeated rows and keys included; a
    column named like ``output`` is replaced.
    """
    spark = docs.sparkSession
    merges, _ = rank_merges(Path(ranks).read_bytes())
    shared = spark.sparkContext.broadcast((merges.__dict__, char_classes()))
    keep = [f for f in docs.schema.fields if f.name not in (text, output)]
    names = [f.name for f in keep]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(text, *names)
    words = texts.mapInArrow(_cut(shared, text, names, buckets, words=True), PACKED)
    ids = words.repartitionById(buckets, F.col("place").cast("int")).mapInArrow(_encode(shared), PACKED)
    places = texts.mapInArrow(_cut(shared, text, names, buckets, words=False), PACKED)
    schema = T.StructType([*keep, T.StructField(output, T.ArrayType(T.IntegerType()))])
    return ids.unionByName(places).groupBy("block").applyInArrow(_join(output), schema)


def decode_corpus(encoded: DataFrame, ranks: str | Path, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the bytes that each row's ids stand for (null ids: no bytes).

    The token-byte table goes to every task; the tokenizer file bounds it. An
    id that the table lacks is an error.
    """
    _, table = rank_merges(Path(ranks).read_bytes())
    shared = encoded.sparkSession.sparkContext.broadcast(table)
    keep = [f for f in encoded.schema.fields if f.name != output]

    def run(batches):
        tokens = shared.value
        size = np.array([len(t) for t in tokens])
        start, flat = np.cumsum(size) - size, np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                lists = pa.compute.fill_null(part.column(ids), [])
                found = lists.flatten().to_numpy(zero_copy_only=False)
                ends = np.append(0, np.cumsum(size[found]))[np.append(0, np.cumsum(pa.compute.list_value_length(lists)))]
                data = gather(flat, start[found], size[found]).tobytes()
                decoded = pa.array([data[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in keep] + [decoded],
                                                 [f.name for f in keep] + [output])

    return encoded.mapInArrow(run, T.StructType([*keep, T.StructField(output, T.BinaryType())]))


ship_by_value(__name__)
