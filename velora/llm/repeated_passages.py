"""Passages that repeat across documents, by a sparse suffix array.

Only suffixes that start at minimisers are kept: of any 26 neighbouring 25-word
grams, the one with the lowest hash. So every passage of 50 words holds a kept
suffix with 25 of its words ahead, whatever surrounds it. The suffixes are
sorted, each is compared with its neighbours from other documents, and a match
is extended word by word to the right and left.

Suffixes are first sorted and compared inside each task. Where several documents
agree there in all words in view, two suffixes travel on for all of them, so a
passage that many documents share doesn't gather in one place. Where very many documents share a gram amid
different words, their stretches of 50 words around it are dealt out by hash and
matched there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velora.llm.text import blocks, hash_ngrams, hash_words, mix, text_bytes
from velora.sources.tables import read_table

LEAST_WORDS = 50
GRAM = 25
#: Words beside a gram, on either side, that a suffix carries as one-byte hashes.
VIEW = LEAST_WORDS - GRAM
#: Suffixes that a task compares before it passes them on.
RUN_SUFFIXES = 400_000
#: Suffixes of one gram that a task holds from batch to batch; beyond it they are compared by a further shuffle.
MOST_HELD = 50_000

SUFFIX = "gram long, right binary, left binary, doc_id long, word int, words int, start int, end int"
_NAMES = [f.split()[0] for f in SUFFIX.split(", ")]


def minimisers(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions of the lowest gram in each window of VIEW + 1 grams that lies inside one text."""
    width = VIEW + 1
    if len(grams) < width:
        return np.zeros(0, np.int64)
    low = np.uint64((1 << 20) - 1)
    ranked = (grams & ~low) | (np.arange(len(grams), dtype=np.uint64) & low)
    span = 1
    while 2 * span <= width:
        ranked = np.minimum(ranked[:-span], ranked[span:])
        span *= 2
    if span < width:
        ranked = np.minimum(ranked[: len(ranked) - (width - span)], ranked[width - span :])
    starts = np.arange(len(ranked))
    text = np.searchsorted(bounds, starts, "right")
    inside = starts + LEAST_WORDS <= bounds[np.minimum(text, len(bounds) - 1)]
    starts = starts[inside]
    picked = (ranked[inside] & low).astype(np.int64)
    return np.unique(starts + ((picked - starts) & int(low)))


def _binary(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * VIEW
    return pa.Array.from_buffers(
        pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))]
    )


def _matrix(column: pa.Array) -> np.ndarray:
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, np.uint8).reshape(len(column), VIEW)


class Suffixes:
    """Columns of suffixes: gram, words in view to the right and left, document, place, document length."""

    def __init__(self, gram, right, left, doc, word, words) -> None:
        self.columns = [gram, right, left, doc, word, words]
        self.gram, self.right, self.left, self.doc, self.word, self.words = self.columns

    def __getitem__(self, rows) -> Suffixes:
        return Suffixes(*[c[rows] for c in self.columns])

    def sorted(self) -> Suffixes:
        view = np.concatenate([self.right, self.left], axis=1)
        keys = np.ascontiguousarray(np.pad(view, ((0, 0), (0, 6)))).view(">u8")
        return self[np.lexsort((self.word, self.doc, *keys.T[::-1], self.gram))]

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, start, end) in words of every match of LEAST_WORDS with a neighbour of another document.

        The suffixes are sorted. A neighbour is the nearest one above or below
        with the same gram that stands in another document.
        """
        n = len(self.gram)
        if n < 2:
            return (np.zeros(0, np.int64),) * 3
        own = np.r_[True, (self.doc[1:] != self.doc[:-1]) | (self.gram[1:] != self.gram[:-1])]
        run = np.cumsum(own) - 1
        first = np.flatnonzero(own)
        above = first[run] - 1
        below = np.r_[first[1:], n][run]
        found = []
        for other in (above, below):
            rows = np.flatnonzero((other >= 0) & (other < n))
            other = other[rows]
            same = (self.gram[rows] == self.gram[other]) & (self.doc[rows] != self.doc[other])
            rows, other = rows[same], other[same]
            after = self._common(self.right, rows, other)
            after = np.minimum(after, np.minimum(*[self.words[x] - self.word[x] - GRAM for x in (rows, other)]))
            before = self._common(self.left, rows, other)
            before = np.minimum(before, np.minimum(self.word[rows], self.word[other]))
            long = before + GRAM + after >= LEAST_WORDS
            start = self.word[rows] - before
            found.append((rows[long], start[long], (start + before + GRAM + after)[long]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def crowded_matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``matches``, for grams of three suffixes or more, whose best match need not be a neighbour.

        Every stretch of LEAST_WORDS around the gram is looked up among those of
        the other suffixes.
        """
        _, group, size = np.unique(self.gram, return_inverse=True, return_counts=True)
        rows = np.flatnonzero(size[group] > 2)
        part = self[rows]
        found = [(np.zeros(0, np.int64),) * 3]
        for fits, key, start in part.stretches():
            order = np.argsort(key, kind="stable")
            first = np.flatnonzero(np.r_[True, key[order][1:] != key[order][:-1]])
            docs = part.doc[fits[order]]
            shared = np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first)
            hit = order[np.repeat(shared, np.diff(np.r_[first, len(order)]))]
            found.append((rows[fits[hit]], start[hit], start[hit] + LEAST_WORDS))
        return tuple(np.concatenate(x) for x in zip(*found))

    def stretches(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(row, hash, start) of the stretches of LEAST_WORDS around the grams, by the number of words before the gram."""
        ahead, behind = (_prefix_hashes(view) for view in (self.right, self.left))
        for before in range(VIEW + 1):
            rows = np.flatnonzero((self.word >= before) & (self.words - self.word - GRAM >= VIEW - before))
            if len(rows):
                key = mix(self.gram[rows].view(np.uint64) ^ mix(behind[before][rows])) ^ ahead[VIEW - before][rows]
                yield rows, key, self.word[rows] - before

    def stretch_batches(self) -> Iterator[pa.RecordBatch]:
        """The stretches, to be matched with those of other batches.

        Of a stretch that several documents here share, all places are matches
        already; its first and last document stand for it.
        """
        for rows, key, start in self.stretches():
            order = np.lexsort((self.doc[rows], key))
            rows, key, start = rows[order], key[order], start[order]
            new = key[1:] != key[:-1]
            first, last = np.flatnonzero(np.r_[True, new]), np.flatnonzero(np.r_[new, True])
            shared = np.repeat(self.doc[rows[first]] != self.doc[rows[last]], last - first + 1)
            stands = np.r_[True, new] | np.r_[new, True] | ~shared
            yield _places(self.doc[rows[stands]], start[stands], start[stands] + LEAST_WORDS, key[stands].view(np.int64))

    @staticmethod
    def _common(view: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        differ = view[a] != view[b]
        return np.where(differ.any(axis=1), differ.argmax(axis=1), VIEW)

    def unsettled(self) -> Suffixes:
        """The suffixes to compare with those of other tasks.

        Where several documents here agree in all words in view, all places are
        matches already; the first and last suffix stand for them. Places that
        only one document holds may all match elsewhere.
        """
        new = (self.gram[1:] != self.gram[:-1]) | (self.right[1:] != self.right[:-1]).any(axis=1)
        new |= (self.left[1:] != self.left[:-1]).any(axis=1)
        first, last = np.flatnonzero(np.r_[True, new]), np.flatnonzero(np.r_[new, True])
        shared = np.repeat(self.doc[first] != self.doc[last], last - first + 1)
        return self[np.r_[True, new] | np.r_[new, True] | ~shared]

    def batch(self) -> pa.RecordBatch:
        none = pa.nulls(len(self.gram), pa.int32())
        columns = [self.gram, _binary(self.right), _binary(self.left), self.doc, self.word, self.words, none, none]
        return pa.RecordBatch.from_arrays(columns, _NAMES)

    def match_batch(self) -> pa.RecordBatch:
        rows, start, end = (np.concatenate(x) for x in zip(self.matches(), self.crowded_matches()))
        doc = self.doc[rows]
        order = np.lexsort((end, start, doc))
        doc, start, end = doc[order], start[order], end[order]
        new = np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(doc)]
        return _places(doc[new], start[new], end[new])


def _places(doc: np.ndarray, start: np.ndarray, end: np.ndarray, stretch: np.ndarray | None = None) -> pa.RecordBatch:
    """Places in documents as rows of SUFFIX; ``gram`` holds the hash of a stretch that is yet to be matched."""
    gram = pa.nulls(len(doc), pa.int64()) if stretch is None else pa.array(stretch)
    view, word = pa.nulls(len(doc), pa.binary()), pa.nulls(len(doc), pa.int32())
    columns = [gram, view, view, pa.array(doc), word, word, start.astype(np.int32), end.astype(np.int32)]
    return pa.RecordBatch.from_arrays(columns, _NAMES)


def _prefix_hashes(view: np.ndarray) -> list[np.ndarray]:
    """Hashes of the first 0, 1, ... VIEW words in view."""
    hashes = [np.zeros(len(view), np.uint64)]
    for column in view.T:
        hashes.append(mix(hashes[-1] + column + np.uint64(1)))
    return hashes


def _joined(parts: list[Suffixes]) -> Suffixes:
    return Suffixes(*[np.concatenate(c) for c in zip(*[p.columns for p in parts])])


def _suffixes_of(block: pa.RecordBatch) -> Suffixes:
    data, offsets = text_bytes(block.column("text"))
    words, _, _, bounds = hash_words(data, offsets)
    grams = hash_ngrams(words, GRAM)
    at = minimisers(grams, bounds)
    row = np.searchsorted(bounds, at, "right") - 1
    short = np.pad((words >> np.uint64(56)).astype(np.uint8), VIEW)
    ahead = short[at[:, None] + VIEW + GRAM + np.arange(VIEW)] if len(at) else np.zeros((0, VIEW), np.uint8)
    behind = short[at[:, None] + VIEW - 1 - np.arange(VIEW)] if len(at) else ahead
    low, high = bounds[row], bounds[row + 1]
    # words beyond the document's ends are blanked so that equal passages at its ends look alike
    ahead = np.where(at[:, None] + GRAM + np.arange(VIEW) < high[:, None], ahead, 0)
    behind = np.where(at[:, None] - 1 - np.arange(VIEW) >= low[:, None], behind, 0)
    doc = block.column("doc_id").to_numpy(zero_copy_only=False)[row].astype(np.int64)
    return Suffixes(
        grams[at].view(np.int64), ahead, behind, doc, (at - low).astype(np.int32), (high - low).astype(np.int32)
    )


def _select(batches) -> Iterator[pa.RecordBatch]:
    """Suffixes to compare further, and the matches found inside the task."""

    def flush(held: list[Suffixes]) -> Iterator[pa.RecordBatch]:
        run = _joined(held).sorted()
        if len(run.gram):
            yield run.match_batch()
            yield run.unsettled().batch()

    held, size = [], 0
    for block in blocks(batches):
        held.append(_suffixes_of(block))
        size += len(held[-1].gram)
        if size >= RUN_SUFFIXES:
            yield from flush(held)
            held, size = [], 0
    if held:
        yield from flush(held)


def _compare(most_held: int):
    """Matches among sorted suffixes; matches found before pass through."""

    def run_task(batches) -> Iterator[pa.RecordBatch]:
        tail: Suffixes | None = None
        crowded = None
        for batch in batches:
            yield batch.filter(batch.column("end").is_valid())
            batch = batch.filter(batch.column("end").is_null())
            if not batch.num_rows:
                continue
            gram, doc, word, words = (batch.column(c).to_numpy() for c in ("gram", "doc_id", "word", "words"))
            run = Suffixes(gram, _matrix(batch.column("right")), _matrix(batch.column("left")), doc, word, words)
            if tail is not None:
                run = _joined([tail, run])
            yield run.match_batch()
            if crowded is not None:
                yield from run[run.gram == crowded].stretch_batches()
            # suffixes of the last gram may match what follows
            last = run.gram[-1]
            tail = run[run.gram == last]
            if last != crowded and len(tail.gram) > most_held:
                yield from tail.stretch_batches()
                crowded = last
            if last == crowded:
                tail = None

    return run_task


def find_repeats(docs: DataFrame, most_held: int = MOST_HELD) -> DataFrame:
    """(doc_id, start, end): stretches of words that other documents hold too, 50 words or more.

    ``docs`` has doc_id and text; other columns are ignored, as are rows without
    a doc_id. Words are runs of characters between white space, counted from 0;
    ``end`` is exclusive. Overlapping matches are joined. A NULL text or one of
    fewer than 50 words has no repeats, nor do repeats inside one document count.
    ``most_held`` bounds the memory of a task and does not change the result.
    """
    docs = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    places = (
        docs.mapInArrow(_select, SUFFIX)
        .repartition(F.coalesce("gram", F.xxhash64("doc_id", "start")))
        .sortWithinPartitions("gram", "right", "left", "doc_id", "word")
        .mapInArrow(_compare(most_held), SUFFIX)
        .select("gram", "doc_id", "start", "end")
    )
    alike = Window.partitionBy(F.coalesce("gram", F.xxhash64("doc_id", "start", "end")))
    shared = F.min("doc_id").over(alike) < F.max("doc_id").over(alike)
    matches = places.withColumn("shared", F.col("gram").isNull() | shared).where("shared").select("doc_id", "start", "end")
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(F.col("start") <= reached, 0).otherwise(1)
    return (
        matches.withColumn("fresh", fresh)
        .withColumn("passage", F.sum("fresh").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").cast("long").alias("start"), F.max("end").cast("long").alias("end"))
        .drop("passage")
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Repeated passages of the ``documents`` table."""
    return find_repeats(read_table(spark, root, "documents"))
