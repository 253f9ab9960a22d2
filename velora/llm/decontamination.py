"""Benchmark decontamination: rare n-gram seeds, then Smith-Waterman alignment.

Word n-grams of the test items are looked up in every training text. Seeds that
are rare in the corpus join a passage to an item; a local alignment of their
words then scores the pair, so paraphrased and edited copies are found as well
as verbatim ones. The corpus is scanned twice (seed frequencies, alignment) and
never shuffled; what is broadcast follows the size of one slice of the benchmark.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velora.llm.text import NOT_ALNUM, blocks, free_names, hash_ngrams, hash_words, lower_ascii, text_bytes
from velora.sources.tables import read_table

SEED_WORDS = 3
#: A seed is rare if at most this share of the documents has it, or if it is the rarest of its stretch.
RARE_SHARE = 1e-4
#: Neighbouring seeds of an item of which one is always kept, so that a copy of any part of the item has seeds.
SEED_STRETCH = 2
#: Items that may hold a seed which is no more than a common phrase, such as the opening of many questions.
PHRASE_ITEMS = 20
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
#: Alignment score per word of the item from which a passage counts as a copy.
LEAK_SCORE = 0.5
#: Benchmark text that is broadcast at once; a larger benchmark is searched slice by slice.
SLICE_CHARS = 16_000_000
_TABLE_BITS = 20

LEAKS = T.ArrayType(T.StructType().add("item_id", "long").add("score", "double").add("first_word", "long"))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    hashes, _, _, bounds = hash_words(lower_ascii(data), offsets, NOT_ALNUM)
    return hashes, bounds


class Seeds:
    """The n-grams of a slice of the benchmark and where they stand in its items."""

    def __init__(self, item_ids: np.ndarray, texts: pa.Array, n: int) -> None:
        words, bounds = _words(texts)
        self.n, self.item_ids = n, item_ids
        self.items = [words[low:high] for low, high in zip(bounds[:-1], bounds[1:])]
        grams = [hash_ngrams(w, min(n, max(1, len(w)))) for w in self.items]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        self.position = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, int)])
        self._sort(np.concatenate(grams or [np.zeros(0, np.uint64)]))

    def _sort(self, hashes: np.ndarray) -> None:
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.position = hashes[order], self.item[order], self.position[order]
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.hashes >> np.uint64(64 - _TABLE_BITS)] = True
        self.lengths = sorted({min(self.n, len(w)) for w in self.items if len(w)}, reverse=True)

    def rare(self, documents: np.ndarray, limit: float) -> Seeds:
        """Keep the seeds found in ``limit`` documents at most and the rarest of each stretch of an item."""
        stretch = self.position // SEED_STRETCH
        order = np.lexsort((self.hashes, documents, stretch, self.item))
        item, stretch = self.item[order], stretch[order]
        rarest = np.zeros(len(order), bool)
        rarest[order[:1]] = True
        rarest[order[1:]] = (item[1:] != item[:-1]) | (stretch[1:] != stretch[:-1])
        keep = (rarest | (documents <= limit)) & ~self.phrases()
        self.item, self.position = self.item[keep], self.position[keep]
        self._sort(self.hashes[keep])
        return self

    def phrases(self) -> np.ndarray:
        """Seeds of many items, in items of which they make up less than half.

        A passage that copies enough of such an item to count holds others of its seeds.
        """
        _, place, held_by = np.unique(self.hashes, return_inverse=True, return_counts=True)
        common = held_by[place] > PHRASE_ITEMS
        all_seeds = np.bincount(self.item, minlength=len(self.items))
        common_seeds = np.bincount(self.item[common], minlength=len(self.items))
        return common & (2 * common_seeds < all_seeds)[self.item]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of words at which a seed starts, and the first row of that seed."""
        at, rows = [], []
        for n in self.lengths:
            grams = hash_ngrams(words, n)
            spots = np.flatnonzero(self.table[grams >> np.uint64(64 - _TABLE_BITS)])
            row = np.minimum(np.searchsorted(self.hashes, grams[spots]), max(0, len(self.hashes) - 1))
            hit = self.hashes[row] == grams[spots]
            at.append(spots[hit])
            rows.append(row[hit])
        return (np.concatenate(at), np.concatenate(rows)) if at else (np.zeros(0, int), np.zeros(0, int))


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman scores of each item against its passage, all pairs at once."""
    tall, wide = max(map(len, items)), max(map(len, passages))
    item = np.zeros((len(items), tall), np.uint64)
    passage = np.ones((len(items), wide), np.uint64)
    for k, (a, b) in enumerate(zip(items, passages)):
        item[k, : len(a)], passage[k, : len(b)] = a, b
    steps = GAP * np.arange(wide + 1)
    row = np.zeros((len(items), wide + 1))
    best = np.zeros(len(items))
    for j in range(tall):
        step = np.where(passage == item[:, j : j + 1], MATCH, MISMATCH)
        fresh = np.zeros_like(row)
        np.maximum(row[:, :-1] + step, row[:, 1:] + GAP, out=fresh[:, 1:])
        np.maximum(fresh, 0, out=fresh)
        row = np.maximum.accumulate(fresh - steps, axis=1) + steps
        np.maximum(best, row.max(axis=1), out=best)
    return best


def _count_seeds(held):
    def run(batches):
        seeds = held.value
        counts = np.zeros(len(seeds.hashes), np.int64)
        for block in blocks(batches):
            words, bounds = _words(block.column("text"))
            at, rows = seeds.find(words)
            doc = np.searchsorted(bounds, at, "right")
            once = np.unique(np.stack([doc, rows]), axis=1)[1]
            counts += np.bincount(once, minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([found, counts[found]], ["seed", "n"])

    return run


def _leaks_of_block(seeds: Seeds, texts: pa.Array, least: float) -> list[list[dict]]:
    """The items that each text copies, with score and place."""
    words, bounds = _words(texts)
    leaks: list[list[dict]] = [[] for _ in range(len(texts))]
    at, rows = seeds.find(words)
    copies = np.searchsorted(seeds.hashes, seeds.hashes[rows], "right") - rows
    at, rows = np.repeat(at, copies), np.repeat(rows, copies) + np.arange(copies.sum()) - np.repeat(
        np.cumsum(copies) - copies, copies
    )
    doc = np.searchsorted(bounds, at, "right") - 1
    item = seeds.item[rows]
    length = np.array([len(w) for w in seeds.items], np.int64)[item]
    slack = length // 4 + 4
    start = at - seeds.position[rows]
    keys = np.stack([doc, item, start // slack])
    _, chosen = np.unique(keys, axis=1, return_index=True)
    chosen = chosen[np.argsort(length[chosen], kind="stable")]
    for low in range(0, len(chosen), 512):
        part = chosen[low : low + 512]
        begin = np.maximum(start[part] - 2 * slack[part], bounds[doc[part]])
        end = np.minimum(start[part] + length[part] + 2 * slack[part], bounds[doc[part] + 1])
        score = align(
            [seeds.items[i] for i in item[part]], [words[a:b] for a, b in zip(begin, end)]
        ) / length[part]
        for k in np.flatnonzero(score >= least):
            row = part[k]
            leaks[doc[row]].append(
                {
                    "item_id": int(seeds.item_ids[item[row]]),
                    "score": float(score[k]),
                    "first_word": int(max(start[row], bounds[doc[row]]) - bounds[doc[row]]),
                }
            )
    best = []
    for found in leaks:
        by_item = {}
        for leak in sorted(found, key=lambda x: (x["score"], -x["first_word"])):
            by_item[leak["item_id"]] = leak
        best.append([by_item[i] for i in sorted(by_item)])
    return best


def _rare_seeds(docs: DataFrame, items: DataFrame, documents: int) -> Broadcast[Seeds]:
    """The seeds of some items that a search of ``docs`` goes by."""
    table = items.toArrow().combine_chunks()
    texts = table.column("text").chunk(0) if table.num_rows else pa.array([], pa.string())
    seeds = Seeds(table.column("item_id").to_numpy(), texts, SEED_WORDS)
    context = docs.sparkSession.sparkContext
    counted = docs.select("text").mapInArrow(_count_seeds(context.broadcast(seeds)), "seed long, n long")
    total = counted.groupBy("seed").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(len(seeds.hashes), np.int64)
    found[total.column("seed").to_numpy()] = total.column("n").to_numpy()
    # equal seeds of several items were counted at their first row
    found = found[np.searchsorted(seeds.hashes, seeds.hashes)]
    return context.broadcast(seeds.rare(found, RARE_SHARE * documents))


def _search(docs: DataFrame, held: Broadcast[Seeds], column: str, least: float) -> DataFrame:
    def run(batches):
        for block in blocks(batches):
            leaks = pa.array(_leaks_of_block(held.value, block.column("text"), least), pa_leaks)
            yield pa.RecordBatch.from_arrays([*block.columns, leaks], [*block.schema.names, column])

    pa_leaks = pa.list_(
        pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int64())])
    )
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields]).add(column, LEAKS))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAK_SCORE) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items that each text copies in whole or large part.

    ``benchmark`` has ``item_id`` and ``text``; items without words or ids are
    ignored. An entry holds item_id, score (alignment score per word of the item,
    1 for a verbatim copy) and first_word (the passage's place in the text). Case
    and punctuation do not count. A NULL or empty text has no leaks; a column
    named ``leaks`` is replaced and all others pass through.
    """
    docs = docs.drop("leaks")
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("long").alias("item_id"), "text"
    )
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = 1 + int(chars) // SLICE_CHARS
    names, documents = free_names(docs, *[f"leaks_{k}" for k in range(slices)]), docs.count()
    seeds = [
        _rare_seeds(docs, items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == k), documents) for k in range(slices)
    ]
    for name, held in zip(names, seeds):
        docs = _search(docs, held, name, least)
    return docs.withColumn("leaks", reduce(F.concat, map(F.col, names))).drop(*names)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, item_id, score, first_word) of every passage of ``documents`` copied from ``benchmark``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, root, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))
