"""Count the tokens of every text by merging all pre-tokens of a batch together.

The distinct pre-tokens of each slice of texts are held as ragged arrays; in
every round each of them applies its lowest-ranked pair, and the symbols that
survive are its tokens. No text leaves its row and nothing is shuffled, so the
work is split as the input is.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ridewatch.functions.shipping import ship_by_value
from ridewatch.llm.pieces import Known, Merges, char_classes, distinct_spans, listed_merges, slices, split, text_buffer


def _cut_special(column: pa.Array, special: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts cut at special tokens, the row of each part, and the special tokens of each row."""
    rows = np.arange(len(column))
    none = np.zeros(len(column), np.int64)
    found = np.zeros(len(column), bool)
    for token in special:
        found |= pc.fill_null(pc.match_substring(column, token), False).to_numpy(zero_copy_only=False)
    if not found.any():
        return column, rows, none
    pattern = regex.compile("|".join(regex.escape(t) for t in sorted(special, key=len, reverse=True)))
    parts = [pattern.split(t) if hit else [t] for t, hit in zip(column.to_pylist(), found)]
    sizes = np.array([len(p) for p in parts])
    return pa.array([x for p in parts for x in p], pa.large_string()), np.repeat(rows, sizes), sizes - 1


def count_tokens(docs: DataFrame, tokenizer: str | Path, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Replace the text column by the number of tokens a byte-level BPE tokenizer makes of it.

    ``tokenizer`` is the path of a tokenizer JSON file. Special tokens inside a
    text count as one token each; none are added. Null and empty texts have no
    tokens. Other columns, repeated rows included, stay as they are; one named
    like ``output`` is replaced.
    """
    merges, special = listed_merges(Path(tokenizer).read_bytes())
    shared = docs.sparkSession.sparkContext.broadcast((merges.__dict__, char_classes()))
    keep = [f for f in docs.schema.fields if f.name not in (text, output)]

    def run(batches):
        state, classes = shared.value
        known = Known(Merges.load(state), ids=False)
        for batch in batches:
            for part in slices(batch, text):
                column, row, n_special = _cut_special(part.column(text), special)
                data, offsets = text_buffer(column)
                starts = split(data, offsets, classes)
                words, which = distinct_spans(data, starts)
                counts, _ = known.merge(words)
                before = np.append(0, np.cumsum(counts[which]))[np.searchsorted(starts, offsets)]
                total = np.bincount(row, np.diff(before), len(n_special)).astype(np.int64) + n_special
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in keep] + [pa.array(total)],
                                                 [f.name for f in keep] + [output])

    return docs.mapInArrow(run, T.StructType([*keep, T.StructField(output, T.LongType())]))


ship_by_value(__name__)
