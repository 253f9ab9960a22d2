"""Exact Jaccard join of documents on word shingles, by pivots in metric space.

Shingle sets under the Jaccard distance form a metric space. The join divides
it twice, each time without losing a linked pair:

1. *Shingle pivots.* Every shingle is a pivot, ranked from rare to frequent. A
   document belongs to the region of its lowest-ranked shingle and, because a
   partner within the distance may lack a few of them, is copied to the regions
   of as many further shingles as the distance allows. Inside a region, counts
   of shingles by hash bucket bound the distance from below and part unlike
   documents. What remains connected is a candidate component.
2. *Document pivots.* Inside a component, documents go to the region of their
   nearest pivot document; the triangle inequality gives the window in which a
   boundary document is copied to a neighbouring region. Regions are divided
   again until they are small, then compared exactly.

Equal sets are compared once. A component too large for one task is divided by
set size first, since linked sets are of like size. Regions and parts that are
still too large are cut into blocks, and every pair of blocks is joined. Frequencies only order the
pivots: they change the speed, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.llm.text import blocks, hash_ngrams, hash_words, lower_ascii, mix, sorted_groups, text_bytes
from velora.operators.graph import connected_components
from velora.sources.tables import read_table
from velora.sources.workspace import ensure_checkpoint_dir

#: Shingles whose frequency is known when pivots are ranked; bounds what is broadcast (16 bytes each).
FREQUENT_SHINGLES = 1 << 18
#: Hash buckets of a set's sketch, by the shingles from which on a set has so many. Two sets differ by the
#: difference of their counts at least; counts of many shingles in few buckets would hardly part any sets.
SKETCH_BUCKETS = {0: 256, 1_500: 1_024, 6_000: 4_096}
#: Sets in one block of a shingle region; larger regions are compared block by block.
REGION_SETS = 20_000
#: Shingles in one block of a component; larger components are joined block by block.
COMPONENT_SHINGLES = 2_000_000
#: Sets that are compared with all others at once.
TILE = 32
#: Bits of the filter that keeps texts without candidates out of the shuffle; bounds what is broadcast (8 MiB).
FILTER_BITS = 1 << 26
#: Parts of a group of equal sets when its documents get their component.
SALTS = 16
#: Documents of a region that are compared directly.
SMALL_REGION = 256
PIVOT_DOCUMENTS = 8


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct hashed word shingles of each text, sorted; a shorter text is one shingle."""
    data, offsets = text_bytes(texts)
    hashes, _, _, bounds = hash_words(lower_ascii(data), offsets)
    grams = hash_ngrams(hashes, words)
    for low, high in zip(bounds[:-1], bounds[1:]):
        if high - low >= words:
            yield np.unique(grams[low : high - words + 1])
        else:
            yield hash_ngrams(hashes[low:high], high - low) if high > low else grams[:0]


def _set_key(shingles: np.ndarray) -> int:
    """An identity of the whole set: 64 bits, independent of order."""
    return int((mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)).view(np.int64))


def _sketch(shingles: np.ndarray) -> bytes:
    buckets = max(b for least, b in SKETCH_BUCKETS.items() if least <= len(shingles))
    place = shingles >> np.uint64(65 - buckets.bit_length())
    return np.minimum(np.bincount(place.astype(np.int64), minlength=buckets), 255).astype(np.uint8).tobytes()


def _describe_sets(words: int):
    def run(batches):
        for block in blocks(batches):
            sets = list(shingle_sets(block.column("text"), words))
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id").cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([_sketch(s) if len(s) else None for s in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_key", "sketch"],
            )

    return run


def _count_shingles(words: int, batch_size: int = 4_000_000, least: int = 4):
    """Counts of the shingles that occur in several documents of one stretch of a partition."""

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles, n = np.unique(np.concatenate(sets), return_counts=True)
        often = n >= least
        return pa.RecordBatch.from_arrays([shingles[often].view(np.int64), n[often]], ["shingle", "n"])

    def run(batches):
        held, size = [], 0
        for block in blocks(batches):
            for s in shingle_sets(block.column("text"), words):
                held.append(s)
                size += len(s)
            if size >= batch_size:
                yield counted(held)
                held, size = [], 0
        if held:
            yield counted(held)

    return run


class Frequencies:
    """Counts of the most frequent shingles; the others occur at most as often as the last of these."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(shingles)
        self.shingles, self.counts = shingles[order], counts[order]
        self.others = int(counts.min()) if len(counts) >= FREQUENT_SHINGLES else 0

    def of(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.shingles):
            return np.zeros(len(shingles), np.int64)
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        return np.where(self.shingles[at] == shingles, self.counts[at], self.others)


def _pivot_rows(words: int, percent: int, frequencies: Frequencies, region_sets: int):
    """Rows (shingle, set_key, pieces) of the regions that each distinct set belongs to or borders on.

    ``pieces`` is the number of blocks of about ``region_sets`` sets that the region is cut into.
    """

    def run(batches):
        seen: set[int] = set()
        for block in blocks(batches):
            shingles, keys, counts = [], [], []
            for s in shingle_sets(block.column("text"), words):
                if not len(s) or (key := _set_key(s)) in seen:
                    continue
                seen.add(key)
                regions = len(s) - (percent * len(s) + 99) // 100 + 1
                shingles.append(s[np.argsort(frequencies.of(s), kind="stable")[:regions]])
                keys.append(key)
                counts.append(regions)
            if keys:
                pivots = np.concatenate(shingles)
                yield pa.RecordBatch.from_arrays(
                    [
                        pivots.view(np.int64),
                        np.repeat(np.array(keys, np.int64), counts),
                        1 + frequencies.of(pivots) // region_sets,
                    ],
                    ["shingle", "set_key", "pieces"],
                )

    return run


def block_pairs(region: str) -> Column:
    """One row for each pair of blocks that a set of a region in ``pieces`` blocks takes part in."""
    part = F.expr("pmod(xxhash64(set_key), pieces)")
    return F.explode(
        F.when(F.col("pieces") == 1, F.array(F.xxhash64(region))).otherwise(
            F.transform(
                F.expr("sequence(0L, pieces - 1)"),
                lambda other: F.xxhash64(region, F.least(part, other), F.greatest(part, other)),
            )
        )
    )


def _shared_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members (region, set_key) of regions with several sets; regions with equal members count once."""
    held = [np.zeros(0, np.int64)] * 2
    seen: set[int] = set()
    for batch in chain(batches, [None]):
        if batch is None:
            (place, key), held = held, held
        else:
            rows = [np.concatenate([h, batch.column(c).to_numpy()]) for h, c in zip(held, ("place", "set_key"))]
            last = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
            (place, key), held = [r[:last] for r in rows], [r[last:] for r in rows]
        if not len(place):
            continue
        starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        sizes = np.diff(np.r_[starts, len(place)])
        region = mix(np.add.reduceat(mix(key.view(np.uint64)), starts) + sizes.astype(np.uint64)).view(np.int64)
        fresh = np.zeros(len(starts), bool)
        for k in np.flatnonzero(sizes > 1).tolist():
            if (name := int(region[k])) not in seen:
                seen.add(name)
                fresh[k] = True
        inside = np.repeat(fresh, sizes)
        yield pa.RecordBatch.from_arrays([np.repeat(region, sizes)[inside], key[inside]], ["region", "set_key"])


def shingle_regions(pivots: DataFrame) -> DataFrame:
    """(region, set_key) of the sets that share a shingle among ``pivots`` (shingle, set_key, pieces).

    Frequent shingles are cut into pairs of blocks before their sets come together.
    """
    return (
        pivots.select(block_pairs("shingle").alias("place"), "set_key")
        .repartition("place")
        .sortWithinPartitions("place")
        .mapInArrow(_shared_regions, "region long, set_key long")
        .distinct()
    )


def connect(sizes: np.ndarray, percent: int, common: Callable[[slice, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect exactly the sets that all pairs with enough in common connect.

    ``sizes`` ascend. ``common`` counts what a run of sets and some others share.
    """
    label = np.arange(len(sizes))
    links = []
    for low in range(0, len(sizes), TILE):
        rows = slice(low, min(low + TILE, len(sizes)))
        others = np.arange(low, int(np.searchsorted(sizes, 100 * sizes[rows][-1] // percent, "right")))
        if (label[rows] == label[low]).all():
            others = others[label[others] != label[low]]
        if not len(others):
            continue
        near = (100 + percent) * common(rows, others) >= percent * (sizes[rows][:, None] + sizes[others])
        for k in np.flatnonzero(near.any(axis=1)).tolist():
            partners = others[near[k]]
            found, first = np.unique(label[partners], return_index=True)
            fresh = found != label[low + k]
            if fresh.any():
                links += [(low + k, int(p)) for p in partners[first[fresh]]]
                label[np.isin(label, found[fresh])] = label[low + k]
    return links


class Sketches:
    """The sketches of a region's sets, which ascend by size."""

    def __init__(self, sketches: list[bytes], sizes: np.ndarray, percent: int) -> None:
        self.sizes, self.percent = sizes, percent
        self.buckets = np.array([len(s) for s in sketches], np.int64)
        self.place = np.zeros(len(sketches), np.int64)
        self.tables = {}
        for buckets in np.unique(self.buckets).tolist():
            here = np.flatnonzero(self.buckets == buckets)
            self.place[here] = np.arange(len(here))
            self.tables[buckets] = np.frombuffer(b"".join(sketches[k] for k in here), np.uint8).reshape(-1, buckets)

    def counts(self, sets: np.ndarray, buckets: int) -> np.ndarray:
        """The counts of some sets in ``buckets`` buckets; finer sketches are added up."""
        out = np.empty((len(sets), buckets), np.uint8)
        for own, table in self.tables.items():
            here = self.buckets[sets] == own
            if here.any():
                part = table[self.place[sets[here]]]
                if own > buckets:
                    part = np.minimum(part.reshape(len(part), buckets, -1).sum(axis=2, dtype=np.uint16), 255)
                out[here] = part
        return out

    def most_common(self, rows: slice, others: np.ndarray) -> np.ndarray:
        """Upper bounds of what some sets share with others that are no smaller.

        Two sets share no more in a bucket than the lower of their counts. Counts
        up to a few steps are compared by a matrix product over the steps; of what
        lies above, the sets share the lower total at most. Pairs that this leaves
        near each other are compared bucket by bucket.
        """
        buckets, sizes = int(self.buckets[rows.start]), self.sizes[rows][:, None]
        steps = int(np.clip(2 * sizes.mean() / buckets + 2, 2, 16))

        def unary(counts: np.ndarray) -> np.ndarray:
            return np.concatenate([counts >= step for step in range(1, steps + 1)], axis=1).astype(np.float32)

        mine, out = self.counts(np.arange(rows.start, rows.stop), buckets), np.empty((len(sizes), len(others)))
        my_steps, above = unary(mine), sizes - np.minimum(mine, steps).sum(axis=1, keepdims=True)
        width = max(64, (1 << 22) // (buckets * steps))
        for low in range(0, len(others), width):
            part = others[low : low + width]
            counts = self.counts(part, buckets)
            over = np.minimum(above, self.sizes[part] - np.minimum(counts, steps).sum(axis=1))
            common, both = my_steps @ unary(counts).T + over, sizes + self.sizes[part]
            row, column = np.nonzero(((100 + self.percent) * common >= self.percent * both) & (over > 0))
            for first in range(0, len(row), width):
                r, c = row[first : first + width], column[first : first + width]
                apart = np.abs(mine[r].astype(np.int16) - counts[c]).sum(axis=1)
                common[r, c] = np.minimum(common[r, c], (both[r, c] - apart) / 2)
            out[:, low : low + width] = common
        return out


def _compare_sketches(percent: int):
    """Links that connect the sets of each region which their sketches don't part."""

    def run(batches):
        for group in sorted_groups(batches, "region"):
            key, n = (group.column(c).to_numpy() for c in ("set_key", "n"))
            order = np.argsort(n, kind="stable")
            key, n = key[order], n[order]
            held = group.column("sketch").to_pylist()
            sketches = Sketches([held[k] for k in order], n, percent)
            links = np.array(connect(n, percent, sketches.most_common), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([key[links[:, 0]], key[links[:, 1]]], ["a", "b"])

    return run


class Region:
    """Exact links among the shingle sets of one component, found by pivots.

    What sets share is counted in two ways: shingles that many sets hold by a
    matrix product, the others through the list of sets that hold them.
    """

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.starts = np.r_[0, np.cumsum(self.sizes)]
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, shingle, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        often = held_by > max(1, len(sets) // 16)
        self.frequent = np.zeros((len(sets), np.count_nonzero(often)), np.float32)
        inside = often[shingle]
        self.frequent[owner[inside], (np.cumsum(often) - 1)[shingle[inside]]] = 1
        self.holders = owner[np.argsort(shingle, kind="stable")]
        self.first = np.cumsum(held_by) - held_by
        self.shingle, self.held_by = shingle, np.where(often | (held_by == 1), 0, held_by)

    def common(self, members: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How many shingles each of the members shares with each of the others."""
        mine = np.concatenate([self.shingle[self.starts[m] : self.starts[m + 1]] for m in members])
        lists = self.held_by[mine]
        row = np.repeat(np.repeat(np.arange(len(members)), self.sizes[members]), lists)
        step = np.arange(len(row)) - np.repeat(np.cumsum(lists) - lists, lists)
        holder = self.holders[np.repeat(self.first[mine], lists) + step]
        rare = np.bincount(row * len(self.sizes) + holder, minlength=len(members) * len(self.sizes))
        return rare.reshape(len(members), -1)[:, others] + self.frequent[members] @ self.frequent[others].T

    def divide(self, members: np.ndarray) -> list[np.ndarray]:
        """Regions of the nearest pivots, each with its window of boundary members."""
        pivots = members[np.linspace(0, len(members) - 1, PIVOT_DOCUMENTS).astype(int)]
        common = self.common(pivots, members)
        distance = 1 - common / (self.sizes[pivots][:, None] + self.sizes[members] - common)
        window = distance.min(axis=0) + 2 * (1 - self.percent / 100) + 1e-6
        return [members[row <= window] for row in distance]

    def join(self) -> list[tuple[int, int]]:
        """Links that connect exactly the sets connected by all links."""
        waiting, links = [np.arange(len(self.sizes))], []
        while waiting:
            members = waiting.pop()
            if len(members) > SMALL_REGION:
                parts = self.divide(members)
                if sum(len(p) ** 2 for p in parts) < len(members) ** 2 / 2:
                    waiting += [p for p in parts if len(p) > 1]
                    continue
            members = members[np.argsort(self.sizes[members], kind="stable")]
            found = connect(
                self.sizes[members], self.percent, lambda rows, others: self.common(members[rows], members[others])
            )
            links += [(int(members[a]), int(members[b])) for a, b in found]
        return links


def among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is among ``ids``, and a few others whose hashed ids agree with one.

    Only a bitmap of the hashed ids is sent to the documents, which stay where they are.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    piece, bit = F.shiftright(place, 15).alias("piece"), place.bitwiseAND(F.lit((1 << 15) - 1))
    bitmaps = ids.groupBy(piece).agg(F.bitmap_construct_agg(bit).alias("bits"))
    held = F.expr("getbit(int(conv(hex(substring(bits, int(bit div 8) + 1, 1)), 16, 10)), int(bit % 8)) = 1")
    placed = docs.select("*", piece, bit.alias("bit"))
    return placed.join(F.broadcast(bitmaps), (placed["piece"] == bitmaps["piece"]) & held, "left_semi").select(docs.columns)


def size_classes(percent: int) -> Column:
    """The classes of set sizes in which a set of ``n`` shingles meets every set that it can link with.

    Linked sets differ in size by a bounded factor. A class spans that factor to
    the fourth, so that most sets belong to one class only.
    """
    factor = 100 / percent

    def number(size: Column) -> Column:
        return F.floor(F.log(size) / (4 * math.log(factor) + 1e-6)).cast("int")

    return F.array_distinct(F.array(number(F.col("n")), number(F.col("n") * factor * (1 + 1e-9))))


def _join_components(words: int, percent: int):
    def run(batches):
        for group in sorted_groups(batches, "region"):
            keys = group.column("set_key").to_numpy()
            sets = [s for b in blocks(group.to_batches()) for s in shingle_sets(b.column("text"), words)]
            links = np.array(Region(sets, percent).join(), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([keys[links[:, 0]], keys[links[:, 1]]], ["a", "b"])

    return run


def jaccard_components(
    docs: DataFrame, words: int = 5, percent: int = 80, region_sets: int = REGION_SETS
) -> DataFrame:
    """Components of documents whose shingle sets overlap by ``percent`` or more.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    Returns (doc_id, n_shingles, component_id): the size of the shingle set and
    the smallest doc_id reachable through links, the document itself included.
    A document without words (or a NULL text) links with nothing; a row with a
    NULL doc_id keeps a NULL component_id unless it links with others.
    ``region_sets`` bounds the memory of a task and does not change the result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = docs.mapInArrow(
        _describe_sets(words), "doc_id long, n_shingles long, set_key long, sketch binary"
    ).checkpoint()

    counts = docs.select("text").mapInArrow(_count_shingles(words), "shingle long, n long")
    common = (
        counts.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES)
    ).toArrow()
    frequencies = Frequencies(common.column("shingle").to_numpy().view(np.uint64), common.column("n").to_numpy())

    sets = (
        described.where("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max("n_shingles").alias("n"),
            F.min("sketch").alias("sketch"),
            F.count(F.lit(1)).alias("copies"),
        )
    )
    pivots = docs.select("text").mapInArrow(
        _pivot_rows(words, percent, frequencies, region_sets), "shingle long, set_key long, pieces long"
    )
    links = (
        shingle_regions(pivots)
        .join(sets.select("set_key", "n", "sketch"), "set_key")
        .repartition("region")
        .sortWithinPartitions("region")
        .mapInArrow(_compare_sketches(percent), "a long, b long")
    )
    candidates = connected_components(links).withColumnsRenamed({"node": "set_key", "component": "candidate"})

    members = sets.select("set_key", "doc_id", "n").join(candidates, "set_key")
    totals = members.groupBy("candidate").agg(F.sum("n").alias("total"))
    groups = members.join(totals, "candidate").withColumn(
        "part", F.explode(F.when(F.col("total") <= COMPONENT_SHINGLES, F.array(F.lit(-1))).otherwise(size_classes(percent)))
    ).withColumn("part", F.xxhash64("candidate", "part"))
    pieces = groups.groupBy("part").agg(F.ceil(F.sum("n") / COMPONENT_SHINGLES).alias("pieces"))
    placed = groups.join(pieces, "part").select("doc_id", "set_key", block_pairs("part").alias("region"))
    verified = (
        among(docs, members).join(placed, "doc_id")
        .select("region", "set_key", "text")
        .repartition("region")
        .sortWithinPartitions("region")
        .mapInArrow(_join_components(words, percent), "a long, b long")
    )
    components = connected_components(verified).withColumnRenamed("node", "set_key")

    # only sets with copies or links have another component than the document's own id
    linked = sets.select("set_key", "doc_id", "copies").join(components, "set_key", "left")
    lowest = linked.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("lowest"))
    shared = (
        linked.where("copies > 1 OR component IS NOT NULL")
        .join(lowest, "component", "left")
        .select("set_key", F.coalesce("lowest", "doc_id").alias("component_id"))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    return (
        described.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
        .join(shared, ["set_key", "salt"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table (five words, 80 percent)."""
    return jaccard_components(read_table(spark, root, "documents"))
