"""Ranked lexical search of a document table for a set of items, by dual-tree search.

Each item asks for the documents that score highest on its terms. Items stand in
a tree whose nodes hold the union of their terms; the documents of a block stand
in a tree whose nodes hold the largest value of each term below them. A pair of
nodes bounds the score of every pair below it, and is dropped where the bound
stays under the weakest kept score of all its items. Nothing else is dropped, so
the ranking is exact.

Documents are read twice (term statistics, search) and never shuffled. What is
broadcast follows the size of one slice of the items.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velora.llm.text import NOT_ALNUM, blocks, hash_words, lower_ascii, text_bytes
from velora.sources.tables import read_table

#: Children of a tree node.
FAN_OUT = 8
#: Item text that is searched at once; a longer list of items is searched slice by slice.
SLICE_CHARS = 2_000_000
#: Term values of documents held at once in a task.
BLOCK_VALUES = 1 << 20
_TABLE_BITS = 20


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms (runs of letters, digits and non-ASCII characters) and the offsets that part the texts."""
    data, offsets = text_bytes(texts)
    hashes, _, _, bounds = hash_words(lower_ascii(data), offsets, NOT_ALNUM)
    return hashes, bounds


class ItemTree:
    """Items as sets of term numbers under nodes that hold the union of their terms."""

    def __init__(self, item_ids: np.ndarray, texts: pa.Array) -> None:
        words, bounds = _terms(texts)
        self.terms = np.unique(words)
        numbers = np.searchsorted(self.terms, words)
        items = [np.unique(numbers[low:high]) for low, high in zip(bounds[:-1], bounds[1:])]
        order = self._similar_first(items)
        self.item_ids = item_ids[order]
        self.levels = [[items[k] for k in order]]
        while len(self.levels[-1]) > FAN_OUT:
            below = self.levels[-1]
            self.levels.append(
                [np.unique(np.concatenate(below[k : k + FAN_OUT])) for k in range(0, len(below), FAN_OUT)]
            )
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.terms >> np.uint64(64 - _TABLE_BITS)] = True
        self.weights = np.zeros(len(self.terms), np.int64)
        self.documents = self.total_terms = 0

    def _similar_first(self, items: list[np.ndarray]) -> np.ndarray:
        """An order that puts items with the same dividing terms side by side."""
        held_by = np.bincount(np.concatenate(items or [np.zeros(0, int)]), minlength=len(self.terms))
        dividing = np.argsort(np.abs(2 * held_by - len(items)), kind="stable")[:16]
        signs = np.array([np.isin(dividing, item) for item in items], bool).reshape(len(items), len(dividing))
        return np.lexsort(signs.T[::-1]) if signs.size else np.arange(len(items))

    def count(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, term number, occurrences) of every item term in a block of documents."""
        spots = np.flatnonzero(self.table[words >> np.uint64(64 - _TABLE_BITS)])
        term = np.minimum(np.searchsorted(self.terms, words[spots]), max(0, len(self.terms) - 1))
        hit = self.terms[term] == words[spots]
        doc = np.searchsorted(bounds, spots[hit], "right") - 1
        pairs, times = np.unique(doc * len(self.terms) + term[hit], return_counts=True)
        return pairs // max(1, len(self.terms)), pairs % max(1, len(self.terms)), times


def _term_statistics(broadcast):
    """Documents that hold each term; row -1 counts documents with a term and row -2 all terms."""

    def run(batches):
        tree: ItemTree = broadcast.value
        held = np.zeros(len(tree.terms) + 2, np.int64)
        for block in blocks(batches):
            words, bounds = _terms(block.column("text"))
            _, term, _ = tree.count(words, bounds)
            held[:-2] += np.bincount(term, minlength=len(tree.terms))
            held[-1] += np.count_nonzero(np.diff(bounds))
            held[-2] += len(words)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([np.where(at < len(tree.terms), at, at - len(held)), held[at]], ["term", "n"])

    return run


class Search:
    """The best documents of each item among those seen so far."""

    def __init__(self, tree: ItemTree, most: int) -> None:
        self.tree, self.most = tree, most
        self.scores = [np.zeros(0, np.int64) for _ in tree.item_ids]
        self.ids = [np.zeros(0, np.int64) for _ in tree.item_ids]
        self.floors = [np.ones(len(level), np.int64) for level in tree.levels]

    def add(self, doc_ids: np.ndarray, values: np.ndarray) -> None:
        """Search documents given by the value that each term adds to their score."""
        levels = [values]
        while len(levels) < len(self.tree.levels):
            levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN_OUT), axis=0))
        top = len(levels) - 1
        waiting = [(top, node, np.arange(len(levels[top]))) for node in range(len(self.tree.levels[top]))]
        while waiting:
            level, node, rows = waiting.pop()
            bounds = levels[level][rows[:, None], self.tree.levels[level][node]].sum(axis=1)
            open_ = bounds >= self.floors[level][node]
            if not open_.any():
                continue
            if level == 0:
                self._keep(node, bounds[open_], doc_ids[rows[open_]])
                continue
            below = (rows[open_][:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            below = below[below < len(levels[level - 1])]
            children = range(node * FAN_OUT, min((node + 1) * FAN_OUT, len(self.tree.levels[level - 1])))
            waiting += [(level - 1, child, below) for child in children]
        for above, below in zip(self.floors[1:], self.floors):
            above[:] = np.minimum.reduceat(below, np.arange(0, len(below), FAN_OUT))

    def _keep(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.r_[self.scores[item], scores], np.r_[self.ids[item], ids]
        best = np.lexsort((ids, -scores))[: self.most]
        self.scores[item], self.ids[item] = scores[best], ids[best]
        if len(best) == self.most:
            self.floors[0][item] = scores[best[-1]]


def _best_documents(broadcast, most: int):
    def run(batches):
        tree: ItemTree = broadcast.value
        search = Search(tree, most)
        rows = max(1, BLOCK_VALUES // max(1, len(tree.terms)))
        for block in blocks(batches):
            words, bounds = _terms(block.column("text"))
            doc, term, times = tree.count(words, bounds)
            length = 10 + 90 * np.diff(bounds) * tree.documents // max(1, tree.total_terms)
            value = tree.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
            # documents of like length share nodes; those without any item term are left out
            present = np.unique(doc)
            present = present[np.argsort(length[present], kind="stable")]
            place = np.zeros(block.num_rows, np.int64)
            place[present] = np.arange(len(present))
            ids = block.column("doc_id").to_numpy()
            for low in range(0, len(present), rows):
                part = present[low : low + rows]
                here = (place[doc] >= low) & (place[doc] < low + rows)
                values = np.zeros((len(part), len(tree.terms)), np.int64)
                values[place[doc[here]] - low, term[here]] = value[here]
                search.add(ids[part], values)
        sizes = [len(s) for s in search.ids]
        none = [np.zeros(0, np.int64)]
        yield pa.RecordBatch.from_arrays(
            [np.repeat(tree.item_ids, sizes), np.concatenate(search.ids or none), np.concatenate(search.scores or none)],
            ["item_id", "doc_id", "score"],
        )

    return run


def _search_slice(docs: DataFrame, items: DataFrame, most: int) -> DataFrame:
    table = items.toArrow().combine_chunks()
    texts = table.column("text").chunk(0) if table.num_rows else pa.array([], pa.string())
    tree = ItemTree(table.column("item_id").to_numpy(), texts)
    context = docs.sparkSession.sparkContext
    counted = docs.select("text").mapInArrow(_term_statistics(context.broadcast(tree)), "term long, n long")
    totals = dict(counted.groupBy("term").agg(F.sum("n")).collect())
    tree.documents, tree.total_terms = totals.pop(-1, 0), totals.pop(-2, 0)
    for term, held_by in totals.items():
        tree.weights[term] = math.floor(1000 * math.log((2 * tree.documents + 2) / (2 * held_by + 1)))
    return docs.where("doc_id IS NOT NULL").mapInArrow(
        _best_documents(context.broadcast(tree), most), "item_id long, doc_id long, score long"
    )


def search_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` highest-scoring documents of each item, as (item_id, rank, doc_id, score).

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. Terms are runs of letters, digits and non-ASCII
    characters, with A-Z lower-cased. A document's score sums, over the item's
    distinct terms, the term's rarity times a share that grows with its
    occurrences and falls with the document's length (BM25 in whole numbers).

    Equal scores rank by doc_id, and documents without a common term don't rank.
    Texts that are NULL or empty have no terms; rows with a NULL id are left out
    of the result, but such documents count in the statistics. Items that share
    an id are one item with all their terms.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = (
        items.where("item_id IS NOT NULL AND text IS NOT NULL")
        .groupBy(F.col("item_id").cast("long").alias("item_id"))
        .agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    )
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = 1 + int(chars) // SLICE_CHARS
    found = reduce(
        DataFrame.union,
        [_search_slice(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == k), most) for k in range(slices)],
    )
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= most)
        .select("item_id", "rank", "doc_id", "score")
    )


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents of ``documents`` that match each item of ``benchmark`` best."""
    return search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
