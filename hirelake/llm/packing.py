"""Best-fit packing of tokenised documents into training sequences of fixed length.

Each task packs the documents of its own partition, in one pass and without a
shuffle. It keeps a fixed number of bins open. A bitset over the free space of
the open bins finds the tightest one that takes a piece; when a new bin is needed
and all are in use, the fullest closes first.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.tables import documents
from hirelake.plans.jobs import job

SEQUENCE_TOKENS = 2048
OPEN_BINS = 1024
DOCUMENTS_AT_ONCE = 256       # how many a task tokenises before it hands on their pieces
PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "sequence_id long, offset long")
# How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary file in the tokenizers format.

    Special tokens written out in a text become their ids, as that library does, or
    are plain text without ``special``.
    """

    def __init__(self, path: str, special: bool = True):
        import tiktoken

        self.path, self.special = path, special
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = byte_characters()
        ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in added}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                                          mergeable_ranks=ranks, special_tokens=added)

    @cached_property
    def patient(self):
        """A slower tokenizer of the same vocabulary that takes any text."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = not self.special
        return tokenizer

    def ids(self, text: str) -> np.ndarray:
        try:
            found = self.encoding.encode(text, allowed_special="all" if self.special else set(), disallowed_special=())
        except ValueError:      # the split pattern backtracks too far in very long white space
            found = self.patient.encode(text, add_special_tokens=False).ids
        return np.asarray(found, dtype="<u4")


class OpenBins:
    """At most ``limit`` open bins of ``size`` units; each piece goes to the tightest that takes it."""

    def __init__(self, size: int, limit: int, first_id: int = 0):
        self.size, self.limit, self.next_id = size, limit, first_id
        self.free = 0                                   # bit f is set when a bin with f free units is open
        self.bins: dict[int, list[int]] = {}            # free units -> ids of such bins
        self.n_open = 0

    def take(self, free: int) -> int:
        """Remove one bin with ``free`` units from the open ones."""
        ids = self.bins[free]
        bin_id = ids.pop()
        if not ids:
            del self.bins[free]
            self.free &= ~(1 << free)
        self.n_open -= 1
        return bin_id

    def place(self, length: int) -> tuple[int, int]:
        """The bin and the offset in it for a piece of 1 to ``size`` units."""
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            bin_id = self.take(free)
        else:
            if self.n_open == self.limit:
                self.take((self.free & -self.free).bit_length() - 1)
            free, bin_id = self.size, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            self.bins.setdefault(left, []).append(bin_id)
            self.free |= 1 << left
            self.n_open += 1
        return bin_id, self.size - free


def pieces_of(n_tokens: int, size: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: all of full size but the first."""
    first = n_tokens % size or min(n_tokens, size)
    yield 0, first
    for start in range(first, n_tokens, size):
        yield start, size


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS,
                   end_id: int = 0, open_bins: int = OPEN_BINS, with_ids: bool = False) -> DataFrame:
    """Where every piece of every document goes: one row per piece.

    A document is its token ids and ``end_id``; a null or empty text is ``end_id``
    alone. Documents longer than ``size`` are cut, the first piece may be shorter.
    Pieces follow one another in a sequence without gaps. Rows that repeat are
    packed as often as they occur; a null doc_id is kept. ``with_ids`` adds the
    token ids of the piece. Other columns of ``docs`` are not read.

    Sequence ids are unique across partitions, not consecutive. At its end a
    partition leaves its last few sequences partly filled, so give this operator
    partitions of megabytes, as file scans do.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = ByteTokenizer(tokenizer_path)
        bins = OpenBins(size, open_bins, TaskContext.get().partitionId() << 40)
        names = [*(c.split()[0] for c in PIECES.split(", ")), *["ids"] * with_ids]
        slices = (batch.iloc[i:i + DOCUMENTS_AT_ONCE] for batch in batches
                  for i in range(0, len(batch), DOCUMENTS_AT_ONCE))
        for part_of_batch in slices:
            rows = []
            for doc_id, text in zip(part_of_batch["doc_id"], part_of_batch["text"]):
                ids = np.append(tokenizer.ids(text or ""), np.uint32(end_id)).astype("<u4")
                for piece, (start, length) in enumerate(pieces_of(len(ids), size)):
                    part = ids[start:start + length]
                    row = (doc_id, piece, start, length, zlib.crc32(part.tobytes()), *bins.place(length))
                    rows.append((*row, part.astype("int32")) if with_ids else row)
            out = pd.DataFrame(rows, columns=names)
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    schema = PIECES + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pack, schema)


@job
def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens. ``tokenizer_dir`` defaults
    to the folder named by the environment variable TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(documents(spark, data_dir), path)
