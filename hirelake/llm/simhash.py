"""Near-duplicate texts by SimHash fingerprints, compared bit-sliced.

Fingerprints that differ in few bits agree on at least two of ``radius + 2``
blocks of bits, so only fingerprints that share two blocks are compared. There,
64 fingerprints are compared at once: bit planes are stored vertically, carry-save
counters count the differing planes, and a word of 64 is given up as soon as all
its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.components import connected_components, link
from hirelake.llm.tables import documents, kept, split_hot_keys
from hirelake.plans.jobs import job

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
ONES = np.uint64(2 ** 64 - 1)
SHINGLES_AT_ONCE = 1 << 16
TILE_ROWS = 1 << 14
STRIP_ROWS = 1 << 16


def fingerprint(text: str | None, n_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of the whole text: a bit is 1 if it is set in over half
    of the shingles' XXH64 hashes, repeats included. A text of fewer words is one
    shingle; without any word the fingerprint is 0. Only A-Z is lower-cased."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - n_words + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        part = words[start:min(start + SHINGLES_AT_ONCE, n) + n_words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(n_words)))) if n > 1 else [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def block_keys(radius: int) -> Column:
    """One key for every pair of the ``radius + 2`` blocks of a fingerprint."""
    edges = np.linspace(0, 64, radius + 3).round().astype(int)
    blocks = [F.shiftrightunsigned(F.shiftleft("fingerprint", int(64 - end)), int(64 - end + start))
              for start, end in zip(edges, edges[1:])]
    return F.array(*(F.xxhash64(F.lit(i), *pair) for i, pair in enumerate(combinations(blocks, 2))))


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row b holds bit b of all fingerprints, 64 fingerprints to a word."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def within_radius(planes: np.ndarray, prints: np.ndarray, words: np.ndarray, asked: np.ndarray,
                  radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare each fingerprint with the 64 of one word. ``asked`` has the bits of
    those to compare with; returned are the still open rows and their close ones."""
    width = radius.bit_length()
    # Counters start so that one difference more than the radius carries out of them.
    start = 2 ** width - 1 - radius
    counters = [np.full(len(prints), ONES if start >> k & 1 else 0, np.uint64) for k in range(width)]
    rows = np.arange(len(prints))
    for bit in range(64):
        own = np.where(prints >> np.uint64(bit) & np.uint64(1), ONES, np.uint64(0))
        carry = planes[bit, words] ^ own
        for counter in counters:
            counter ^= carry
            carry &= ~counter
        asked = asked & ~carry
        if bit % 8 == 7:
            live = asked != 0
            if live.sum() < 0.8 * len(live):
                rows, words, prints, asked = rows[live], words[live], prints[live], asked[live]
                counters = [c[live] for c in counters]
    return rows, asked


def close_groups(prints: np.ndarray, ends: np.ndarray, radius: int) -> np.ndarray:
    """For each position the smallest one it is connected with, when row i may link
    with the rows from i + 1 to ``ends[i]`` that differ in at most ``radius`` bits."""
    label, planes = np.arange(len(prints)), bit_planes(prints)
    first, last = (np.arange(len(prints)) + 1) >> 6, (ends - 1) >> 6
    for step in range(int((last - first).max(initial=-1)) + 1):
        open_rows = np.flatnonzero((first + step <= last) & (ends > np.arange(len(prints)) + 1))
        for at in range(0, len(open_rows), STRIP_ROWS):
            rows = open_rows[at:at + STRIP_ROWS]
            words = first[rows] + step
            low = np.maximum(rows + 1 - 64 * words, 0).astype(np.uint64)
            high = np.minimum(ends[rows] - 64 * words, 64).astype(np.uint64)
            asked = (ONES << low) & (ONES >> (np.uint64(64) - high))
            found, close = within_radius(planes, prints[rows], words, asked, radius)
            hits = np.unpackbits(close.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            a, b = np.nonzero(hits)
            link(label, rows[found[a]], 64 * words[found[a]] + b)
    return label


def fingerprint_links(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links between the nodes of each tile, enough to connect all that are close.
    Rows come sorted by tile; one that spans batches is carried over."""
    tile = ["key", "tile_lo", "tile_hi"]

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        new = (rows[tile] != rows[tile].shift()).any(axis=1).to_numpy()
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(rows))[np.cumsum(new) - 1]
        label = close_groups(rows["fingerprint"].to_numpy().view(np.uint64), ends, radius)
        node = rows["node"].to_numpy()
        linked = label != np.arange(len(label))
        return pd.DataFrame({"a": node[linked], "b": node[label[linked]]})

    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(rows):
            continue
        same = (rows[tile] == rows[tile].iloc[-1]).all(axis=1).to_numpy()
        cut = len(rows) - int(np.argmin(same[::-1])) if not same.all() else 0
        rest = rows.iloc[cut:].reset_index(drop=True)
        if cut:
            yield links(rows.iloc[:cut].reset_index(drop=True))
    if rest is not None and len(rest):
        yield links(rest)


def near_duplicate_groups(docs: DataFrame, n_words: int = SHINGLE_WORDS,
                          radius: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint`` (signed) and ``component_id`` of every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits;
    a component is named by its smallest doc_id. Texts without words, null ones
    included, have fingerprint 0 and are linked like any other. Repeated rows are
    returned as often as they occur. A row with a null doc_id gets the component of
    its fingerprint, null if no document has an id there. Other columns aren't read.
    """
    of_text = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, n_words)).astype("int64"), "long")
    prints = kept(docs.select("doc_id", of_text(F.coalesce("text", F.lit(""))).alias("fingerprint")), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    keyed = nodes.where("node is not null").select("fingerprint", "node", F.explode(block_keys(radius)).alias("key"))
    tiles = split_hot_keys(keyed, "key", "node", TILE_ROWS)
    links = (tiles.select("key", "tile_lo", "tile_hi", "fingerprint", "node")
             .repartition("key", "tile_lo", "tile_hi").sortWithinPartitions("key", "tile_lo", "tile_hi")
             .mapInPandas(lambda batches: fingerprint_links(batches, radius), "a long, b long"))
    groups = nodes.join(connected_components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


@job
def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and the group of near-duplicates of every document, by
    4-word shingles and at most 4 differing bits."""
    groups = near_duplicate_groups(documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
