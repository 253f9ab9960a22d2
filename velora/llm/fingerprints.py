"""Document fingerprints: content-defined chunks and the share of a text that another contains.

A rolling gear hash over the bytes sets chunk boundaries, so an edit moves only
the boundaries next to it. Normalised chunking asks for more zero bits before
the usual chunk length and for fewer after it. A fingerprint is the set of chunk
digests with their lengths.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velora.llm.text import blocks, hash_spans, mix, text_bytes

#: Chunk lengths in bytes. The hash sees 32 bytes, no more than the shortest chunk.
SHORTEST, USUAL, LONGEST = 32, 64, 256
STRICT_BITS, LOOSE_BITS = 8, 4
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: the sum of 32 table values, each shifted by its age."""
    rolled = _GEAR[data]
    for span in (1, 2, 4, 8, 16):
        older = rolled[:-span] << np.uint32(span)
        rolled = rolled.copy()
        rolled[span:] += older
    return rolled


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[list[int], list[int]]:
    """Ends of all chunks of all texts, and how many chunks each text has."""
    rolled = gear_hashes(data)
    loose = np.flatnonzero(rolled >> np.uint32(32 - LOOSE_BITS) == 0) + 1
    strict = loose[rolled[loose - 1] >> np.uint32(32 - STRICT_BITS) == 0].tolist()
    loose = loose.tolist()
    strict.append(len(data) + LONGEST)
    loose.append(len(data) + LONGEST)
    ends, counts = [], []
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        before = len(ends)
        while start < stop:
            end = strict[bisect_left(strict, start + SHORTEST)]
            if end >= start + USUAL:
                end = min(loose[bisect_left(loose, start + USUAL)], start + LONGEST)
            start = min(end, stop)
            ends.append(start)
        counts.append(len(ends) - before)
    return ends, counts


def fingerprints(texts: pa.Array) -> list[str]:
    """``digest:length`` of each text's distinct chunks, sorted and joined by commas; empty for no text."""
    data, offsets = text_bytes(texts)
    found, counts = chunk_ends(data, offsets)
    if not found:
        return [""] * len(texts)
    ends = np.array(found)
    starts = np.r_[0, ends[:-1]]
    chunks = [f"{d:016x}:{n}" for d, n in zip(hash_spans(data, starts, ends).tolist(), (ends - starts).tolist())]
    stops = np.cumsum(counts).tolist()
    return [",".join(sorted(set(chunks[stop - n : stop]))) for stop, n in zip(stops, counts)]


def fingerprint_texts(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint of each text column; ``columns`` maps text columns to new ones.

    A NULL text counts as empty. Existing columns of the new names are replaced;
    all others pass through. Equal texts have equal fingerprints.
    """
    docs = docs.drop(*columns.values())

    def run(batches):
        for block in blocks(batches, next(iter(columns))):
            new = [pa.array(fingerprints(block.column(c)), pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*block.columns, *new], [*block.schema.names, *columns.values()])

    schema = T.StructType([*docs.schema.fields, *[T.StructField(c, T.StringType()) for c in columns.values()]])
    return docs.mapInArrow(run, schema)


def containment(inner: str, outer: str) -> Column:
    """The share (0 to 1, by length) of one fingerprint's chunks that another holds; 1 for two empty texts."""

    def weight(chunks: Column) -> Column:
        lengths = F.transform(chunks, lambda c: F.substring_index(c, ":", -1).cast("long"))
        return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)

    shared = F.array_intersect(F.split(inner, ","), F.split(outer, ","))
    return (
        F.when(F.col(inner) == F.col(outer), 1.0)
        .when((F.col(inner) == "") | (F.col(outer) == ""), 0.0)
        .otherwise(weight(shared) / weight(F.split(inner, ",")))
    )
