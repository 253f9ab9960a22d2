"""Hard negatives for contrastive training, by a secondary-sort shuffle.

Pairs of an anchor and another vector are keyed by (anchor, descending score,
id) and sorted within partitions. A streaming pass over each anchor's pairs
opens a window at every positive and hands the negatives that follow to the
windows that they fit, so that only the open windows are held.

Before the shuffle, every task drops the pairs that can't be among an anchor's
first positives or fill one of its windows. What it sends follows the number of
anchors, not of pairs, and equal vectors don't pile up. Anchors are broadcast in
slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vector components of the anchors that are broadcast at once (8 bytes each).
ANCHOR_COMPONENTS = 4_000_000
#: Scores held at once in a task.
BLOCK_SCORES = 1 << 21
#: Components count as whole steps of 1 / SCALE.
SCALE = 256


def scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """One row per vector of floor(SCALE * x); shorter vectors end in zeros."""
    lengths = np.array([len(v) for v in vectors] if vectors.null_count else np.diff(vectors.offsets.to_numpy()))
    steps = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(vectors), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = steps
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond 64 bits are cut to the range."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, width) < 2**53:
        return a @ b.T
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, 1 - 2**63, 2**63 - 1).astype(np.int64)


def _numbered(runs: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """For each row the number of ``counted`` rows up to it within its run of equal values."""
    total = np.cumsum(counted)
    first = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]]) if len(runs) else np.zeros(0, int)
    return total - np.repeat((total - counted)[first], np.diff(np.r_[first, len(runs)]))


@dataclass
class Anchors:
    """A slice of the anchors; ``high`` and ``low`` bound the windows of each one's positives."""

    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray
    high: np.ndarray | None = None
    low: np.ndarray | None = None

    def scored(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of other vectors: their scores (a row per anchor), labels and ids."""
        rows = max(1, BLOCK_SCORES // max(1, len(self.ids)))
        for batch in batches:
            for low in range(0, batch.num_rows, rows):
                block = batch.slice(low, rows)
                ids, labels = (block.column(c).to_numpy() for c in ("vec_id", "label"))
                yield inner_products(self.matrix, scaled_matrix(block.column("embedding"))), labels, ids


def _pairs(anchors: Anchors, held: list[np.ndarray]) -> pa.RecordBatch:
    anchor, score, other = held
    return pa.RecordBatch.from_arrays([anchors.ids[anchor], score, other], ["anchor_id", "score", "other_id"])


def _merged(held: list[np.ndarray], scores: np.ndarray, ids: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    """The pairs held so far and the wanted ones of a block, by anchor, descending score and id."""
    anchor, row = np.nonzero(wanted)
    fresh = anchor, scores[anchor, row].astype(np.int64), ids[row]
    anchor, score, other = (np.concatenate(x) for x in zip(held, fresh))
    order = np.lexsort((other, -score, anchor))
    return [anchor[order], score[order], other[order]]


def _first_positives(broadcast, most: int):
    def run(batches):
        anchors: Anchors = broadcast.value
        held = [np.zeros(0, np.int64)] * 3
        least = np.full(len(anchors.ids), -(2**63))
        for scores, labels, ids in anchors.scored(batches):
            wanted = (labels == anchors.labels[:, None]) & (ids != anchors.ids[:, None]) & (scores >= least[:, None])
            held = _merged(held, scores, ids, wanted)
            place = _numbered(held[0], np.ones(len(held[0]), int))
            held = [x[place <= most] for x in held]
            full = place[place <= most] == most
            least[held[0][full]] = held[1][full]
        yield _pairs(anchors, held)

    return run


def _window_negatives(broadcast, most: int):
    def run(batches):
        anchors: Anchors = broadcast.value
        held = [np.zeros(0, np.int64)] * 3
        high, low = anchors.high.max(axis=1)[:, None], anchors.low.min(axis=1)[:, None]
        for scores, labels, ids in anchors.scored(batches):
            held = _merged(held, scores, ids, (labels != anchors.labels[:, None]) & (scores <= high) & (scores >= low))
            anchor, score, _ = held
            keep = np.zeros(len(anchor), bool)
            for top, bottom in zip(anchors.high.T, anchors.low.T):
                fits = (score <= top[anchor]) & (score >= bottom[anchor])
                keep |= fits & (_numbered(anchor, fits.astype(int)) <= most)
            held = [x[keep] for x in held]
        yield _pairs(anchors, held)

    return run


def _fill_windows(most: int, percent: int):
    """Negatives of each positive from pairs sorted by anchor, descending score, positives first, and id."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]

    def run(batches):
        current, windows = None, []
        for batch in batches:
            found = []
            for pair in batch.column("pair").to_pylist():
                anchor, score, other = pair["anchor_id"], -pair["descending"], pair["other_id"]
                if anchor != current:
                    current, windows = anchor, []
                if not pair["negative"]:
                    windows.append([other, score, 0])
                    continue
                for window in windows:
                    positive, positive_score, filled = window
                    if filled < most and percent * positive_score <= 100 * score:
                        window[2] += 1
                        found.append((anchor, positive, filled + 1, other, positive_score, score))
            columns = zip(*found) if found else [[]] * len(names)
            types = [pa.int32() if n == "rank" else pa.int64() for n in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


def _mine_slice(vectors: DataFrame, slice_: DataFrame, positives: int, negatives: int, percent: int) -> DataFrame:
    spark = vectors.sparkSession
    pairs = "anchor_id long, score long, other_id long"
    table = slice_.toArrow().combine_chunks()
    embedding = table.column("embedding").chunk(0) if table.num_rows else pa.array([], pa.list_(pa.float64()))
    anchors = Anchors(table.column("vec_id").to_numpy(), table.column("label").to_numpy(), scaled_matrix(embedding))
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    first = (
        vectors.mapInArrow(_first_positives(spark.sparkContext.broadcast(anchors), positives), pairs)
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= positives)
        .toArrow()
    )
    # a window that no score fits stands for a missing positive
    anchors.high = np.full((len(anchors.ids), positives), 1 - 2**63)
    anchors.low = np.full((len(anchors.ids), positives), 2**63 - 1)
    at = {a: k for k, a in enumerate(anchors.ids.tolist())}
    for anchor, score, place in zip(*(first.column(c).to_pylist() for c in ("anchor_id", "score", "place"))):
        anchors.high[at[anchor], place - 1] = score
        anchors.low[at[anchor], place - 1] = min(-(-percent * score // 100), 2**63 - 1)
    near = vectors.mapInArrow(_window_negatives(spark.sparkContext.broadcast(anchors), negatives), pairs)
    opened = spark.createDataFrame(first.select(["anchor_id", "score", "other_id"]), pairs)
    return opened.withColumn("negative", F.lit(False)).union(near.withColumn("negative", F.lit(True)))


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80
) -> DataFrame:
    """The hardest negatives of each anchor's first positives.

    ``vectors`` has ``vec_id``, ``embedding`` (an array of numbers) and ``label``;
    other columns are ignored. ``anchors`` is a condition on these three. Scores
    are inner products of floor(256 * x). An anchor's positives are its
    ``positives`` best other rows of the same label. Each gets the ``negatives``
    best rows of other labels that score between ``percent`` percent of it and
    all of it; equal scores go by vec_id.

    Rows with a NULL id, label or vector, or a component that is NULL or not
    finite, take no part. A shorter vector counts as ending in zeros. Of several
    anchors with one vec_id the lowest counts. Returns (anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score).
    """
    usable = (
        vectors.select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("embedding").cast("array<double>").alias("embedding"),
            F.when(F.col("label").isNotNull(), F.xxhash64(F.col("label").cast("string"))).alias("label"),
            F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
        )
        .where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
        .where(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    )
    chosen = (
        usable.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    ).select("vec_id", "row.*")
    size = chosen.agg(F.sum(F.size("embedding"))).first()[0] or 0
    slices = 1 + size // ANCHOR_COMPONENTS
    rows = usable.drop("is_anchor")
    pairs = reduce(
        DataFrame.union,
        [
            _mine_slice(rows, chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(slices)) == k), positives, negatives, percent)
            for k in range(slices)
        ],
    )
    key = F.struct("anchor_id", (-F.col("score")).alias("descending"), "negative", "other_id")
    return (
        pairs.select(key.alias("pair"))
        .repartition("pair.anchor_id")
        .sortWithinPartitions("pair")
        .mapInArrow(
            _fill_windows(negatives, percent),
            "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
        )
    )
