"""Packing documents into training sequences by power-of-two decomposition.

A document's token ids are cut into pieces whose lengths are powers of two:
whole sequences first, then the binary digits of the rest. Every piece is a
sequence of its own, so nothing is padded and no sequence crosses documents.
Batches are drawn from one length bucket at a time.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velora.llm.text import blocks
from velora.sources.tables import read_table

MAX_LENGTH = 2048
END_ID = 1
#: Distinct words are encoded once for each block of this many bytes.
BLOCK_BYTES = 6 << 20
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


@cache
def _tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


@cache
def _letters(tokenizer: Tokenizer) -> dict[int, str]:
    """How the tokenizer spells each Latin letter; NUL for those that it takes apart."""
    spelled = {}
    for letter in filter(str.isalpha, map(chr, range(0x250))):
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(letter))
        spelled[ord(letter)] = pieces[0][0] if len(pieces) == 1 else "\0"
    return spelled


def encode_words(tokenizer: Tokenizer, words: list[str]) -> list[list[int]]:
    """The ids of each word.

    Words of Latin letters, with full stops or commas behind them, go straight
    to the vocabulary; all others take the tokenizer's full path.
    """
    model, letters = tokenizer.model, _letters(tokenizer)
    ids: list[list[int]] = []
    rest = []
    for k, word in enumerate(words):
        stem = word.rstrip(".,")
        spelled = stem.translate(letters) if stem.isalpha() and max(stem) < "\u0250" else "\0"
        if "\0" in spelled:
            rest.append(k)
            ids.append([])
        else:
            ids.append([t.id for t in model.tokenize(spelled)])
            if len(stem) < len(word):
                ids[-1] += [t.id for t in model.tokenize(word[len(stem) :])]
    for k, encoding in zip(rest, tokenizer.encode_batch_fast([words[k] for k in rest], add_special_tokens=False)):
        ids[k] = encoding.ids
    return ids


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each closed by END_ID, and the n + 1 offsets that part them.

    The tokenizer drops white space and never joins across it, so a text's ids
    are those of its words in a row.
    """
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    words = split.flatten().dictionary_encode()
    encoded = encode_words(tokenizer, words.dictionary.to_pylist())
    encoded.append([END_ID])
    size = np.fromiter(map(len, encoded), np.int64, len(encoded))
    flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(size.sum()))
    first = np.cumsum(size) - size

    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    order = np.insert(words.indices.to_numpy().astype(np.int64), np.cumsum(counts), len(encoded) - 1)
    ends = np.cumsum(size[order])
    source = np.repeat(first[order] - (ends - size[order]), size[order]) + np.arange(ends[-1])
    return flat[source], np.r_[0, ends[np.cumsum(counts + 1) - 1]]


def binary_pieces(tokens: int, most: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: full sequences, then falling powers of two."""
    pieces = [(start, most) for start in range(0, tokens - most + 1, most)]
    start = len(pieces) * most
    while start < tokens:
        length = 1 << (tokens - start).bit_length() - 1
        pieces.append((start, length))
        start += length
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, max_length: int = MAX_LENGTH) -> DataFrame:
    """Training sequences of ``docs`` (doc_id, text); ``max_length`` is a power of two.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, doc_tokens (with the closing id), ids (little-endian unsigned 32-bit),
    sequence_id, offset (always 0) and bucket (the sequence length). A NULL or
    empty text yields the closing id alone. Other columns are ignored.
    """

    def run(batches):
        tokenizer = _tokenizer(tokenizer_path)
        for block in blocks(batches, size=BLOCK_BYTES):
            ids, offsets = encode_texts(tokenizer, block.column("text"))
            doc, start, length, payload = [], [], [], []
            for row, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                for begin, size in binary_pieces(high - low, max_length):
                    doc.append(row)
                    start.append(begin)
                    length.append(size)
                    payload.append(ids[low + begin : low + begin + size].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id").take(pa.array(doc, pa.int64())),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(np.diff(offsets)[doc], pa.int64()),
                    pa.array(payload, pa.binary()),
                ],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, PIECES).select(
        "*",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        F.col("length").alias("bucket"),
    )


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of the ``documents`` table, each with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, root, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )
