"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counting n-grams is a Spark aggregation; the fitted matrix of log probabilities
(languages x buckets) is broadcast, and each task scores whole batches of texts
with array operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velora.llm.text import blocks
from velora.sources.tables import read_table

UNDETERMINED = "und"
NGRAMS = (2, 3)
BUCKET_BITS = 16
#: Training texts per language; a larger labelled set is sampled by a hash of the id.
TRAINING_ROWS = 5_000
#: N-grams counted at once in a task.
COUNTED_NGRAMS = 4_000_000


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams around each letter of each text, and the n + 1 offsets that part them.

    Case is folded, and everything but letters counts as one separator.
    """
    joined = " " + " ".join(t.lower() for t in texts) + "  "
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[chars]
    chars = np.where(letter, chars, np.uint32(0))
    at = np.flatnonzero(letter)
    starts = np.r_[0, np.cumsum([len(t.lower()) + 1 for t in texts])]
    offsets = np.searchsorted(at, starts + 1)
    found = np.empty((len(at), len(NGRAMS)), np.uint32)
    for k, n in enumerate(NGRAMS):
        mixed = np.full(len(at), n, np.uint32)
        for step in range(n):
            mixed = (mixed ^ chars[at - 1 + step]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        found[:, k] = mixed >> np.uint32(32 - BUCKET_BITS)
    return found.reshape(-1), offsets * len(NGRAMS)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray

    def score(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        buckets, offsets = ngram_buckets(texts)
        filled = offsets[1:] > offsets[:-1]
        total = np.zeros((len(self.languages), len(texts)))
        if self.languages and filled.any():
            for row, weights in zip(total, self.log_probabilities):
                row[filled] = np.add.reduceat(weights[buckets], offsets[:-1][filled], dtype=np.float64)
        else:
            filled[:] = False
            total = np.zeros((1, len(texts)))
        best = total.argmax(axis=0)
        sure = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
        names = [self.languages[b] if f else UNDETERMINED for b, f in zip(best, filled)]
        return names, np.where(filled, sure, 0.0)


def _count_ngrams(languages: list[str]):
    number = {name: k for k, name in enumerate(languages)}

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        places, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [places >> BUCKET_BITS, places & ((1 << BUCKET_BITS) - 1), n], ["row", "bucket", "n"]
        )

    def run(batches):
        held, size = [], 0
        for block in blocks(batches):
            rows = np.array([number[name] for name in block.column("lang").to_pylist()], np.int64)
            buckets, offsets = ngram_buckets([t or "" for t in block.column("text").to_pylist()])
            held.append((np.repeat(rows, np.diff(offsets)) << BUCKET_BITS) + buckets)
            size += len(buckets)
            if size >= COUNTED_NGRAMS:
                yield counted(held)
                held, size = [], 0
        if held:
            yield counted(held)

    return run


def fit_languages(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn the languages of ``lang`` from ``text``; rows without either are ignored.

    At most about ``training_rows`` texts of each language are read, chosen by a
    hash of ``doc_id``. Without labelled rows, every text is undetermined. Every
    value of ``lang`` is learned; each adds 256 KB to the matrix that is broadcast.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    found = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(found)
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << BUCKET_BITS), np.float32))
    parts = {k: min(1.0, training_rows / n) for k, n in found.items()}
    thinned = F.create_map(*[F.lit(x) for k, part in parts.items() if part < 1 for x in (k, part)]) if min(parts.values()) < 1 else None
    share = F.lit(1.0) if thinned is None else F.coalesce(thinned[F.col("lang")], F.lit(1.0))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    counted = (
        sample.mapInArrow(_count_ngrams(languages), "row long, bucket long, n long")
        .groupBy("row", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.ones((len(languages), 1 << BUCKET_BITS))
    counts[counted.column("row").to_numpy(), counted.column("bucket").to_numpy()] += counted.column("n").to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from ``text`` alone.

    A NULL text or one without letters is ``und`` with score 0. Existing columns
    of these two names are replaced; all others pass through.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")

    def run(batches):
        for block in blocks(batches):
            names, scores = held.value.score([t or "" for t in block.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*block.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*block.schema.names, "lang_pred", "score"],
            )

    schema = T.StructType([*docs.schema.fields]).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, with a quarter of the documents held out of training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
