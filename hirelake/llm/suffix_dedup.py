"""Removal of passages that repeat across documents, with a family of suffix arrays.

Documents are dealt into batches by their id. Each batch sorts a sparse suffix
array: of every 50-byte string the suffix at its smallest 24-byte anchor, so that
equal strings always meet at equal anchors. Suffixes are ordered by fingerprints of
their bytes and dealt by the first bits; each part keeps a logarithmic family of
sorted levels. A new batch is merge-scanned against the levels of all earlier ones,
becomes a level itself, and levels of like size are merged.

Where an anchor occurs in one surrounding only, the whole stretch of strings around
it is decided at once. Where surroundings differ, at the edges of a repeated
passage, a second round compares every single 50-byte string the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.tables import documents
from hirelake.plans.jobs import job

MATCH_BYTES = 50
ANCHOR_BYTES = 24
BATCH_BYTES = 4 * 2 ** 20
SLICE_BYTES = 1 << 18
RUN_VALUES = 1 << 16        # values of small batches that are looked up together
LAST = 2 ** 63 - 1
BASE = 0x9E3779B97F4A7C15
PART = "batch int, part int, data binary"


@lru_cache(1)
def powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the hash base, their inverses, and a random odd factor for each byte."""
    n = SLICE_BYTES * 2 + 2 * MATCH_BYTES
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 2 ** 64), np.uint64)
    up[0] = down[0] = 1
    letters = np.random.default_rng(7).integers(0, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return np.cumprod(up), np.cumprod(down), letters


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def hashes_between(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of substrings, from the running sums of a slice."""
    return mixed((sums[end] - sums[start]) * powers()[1][start])


class Slice:
    """Some whole texts, or a part of a long one, with hashes of any of their substrings."""

    def __init__(self, parts: list[tuple[int, int, bytes]]):
        up, _, letters = powers()
        data = np.frombuffer(b"".join(p[2] for p in parts), np.uint8)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters[data] * up[:len(data)], out=self.sums[1:])
        lengths = np.array([len(p[2]) for p in parts])
        ends = np.cumsum(lengths)
        strings = np.maximum(lengths - MATCH_BYTES + 1, 0)
        # Where each string of MATCH_BYTES starts, and the document and place it is from.
        self.starts = np.flatnonzero(np.repeat([True, False] * len(parts),
                                               np.column_stack([strings, lengths - strings]).ravel()))
        self.doc = np.repeat([p[0] for p in parts], strings)
        self.place = self.starts + np.repeat([p[1] for p in parts] - (ends - lengths), strings)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return hashes_between(self.sums, start, end)

    def stretches(self) -> pd.DataFrame:
        """Runs of neighbouring strings that share an anchor: the anchor's hash, the
        hash of all the run covers, and where it lies."""
        if not len(self.starts):
            return pd.DataFrame({c: np.empty(0, t) for c, t in STRETCH.items()})
        n = len(self.sums) - ANCHOR_BYTES
        at = np.arange(n)
        hashes = self.hash(at, at + ANCHOR_BYTES)
        # The low bits hold the position, so a minimum also tells where it is; ties go left.
        low = np.uint64(2 ** 20 - 1)
        best, width, span = hashes & ~low | at.astype(np.uint64), 1, MATCH_BYTES - ANCHOR_BYTES + 1
        while 2 * width <= span:
            best, width = np.minimum(best[:-width], best[width:]), 2 * width
        if width < span:
            best = np.minimum(best[:width - span], best[span - width:])
        anchor = (best[self.starts] & low).astype(np.int64)
        first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (self.doc[1:] != self.doc[:-1])])
        last = np.r_[first[1:], len(anchor)] - 1
        return pd.DataFrame({
            "anchor": hashes[anchor[first]], "around": self.hash(self.starts[first], self.starts[last] + MATCH_BYTES),
            "doc": self.doc[first], "place": self.place[first], "strings": last - first + 1, "start": self.starts[first]})


STRETCH = {"anchor": np.uint64, "around": np.uint64, "doc": np.int64, "place": np.int64,
           "strings": np.int64, "start": np.int64}


def slices(texts: list[bytes]) -> Iterator[Slice]:
    parts, size = [], 0
    for doc, text in enumerate(texts):
        for at in range(0, max(1, len(text) - MATCH_BYTES + 1), SLICE_BYTES):
            part = text[at:at + SLICE_BYTES + MATCH_BYTES - 1]
            if size + len(part) > 2 * SLICE_BYTES:
                yield Slice(parts)
                parts, size = [], 0
            parts.append((doc, at, part))
            size += len(part)
    if parts:
        yield Slice(parts)


def as_planes(values: np.ndarray, n_bytes: int) -> bytes:
    """The highest ``n_bytes`` bytes of 64-bit values, byte by byte: sorted values compress well so."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :n_bytes].T.tobytes()


def from_planes(data: bytes, n_bytes: int) -> np.ndarray:
    out = np.zeros((len(data) // n_bytes, 8), np.uint8)
    out[:, :n_bytes] = np.frombuffer(data, np.uint8).reshape(n_bytes, -1).T
    return out.view(">u8").ravel().astype(np.uint64)


class LevelFamily:
    """Sorted arrays of growing size over everything added so far."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, values: np.ndarray, batch: np.ndarray) -> np.ndarray:
        """Which values an earlier batch has; then add them. ``batch`` rises, also from call to call."""
        order = np.argsort(values, kind="stable")
        run, batch = values[order], batch[order]
        new = np.r_[True, run[1:] != run[:-1]][:len(run)]
        which, run, first = np.cumsum(new) - 1, run[new], batch[new]
        known = np.zeros(len(run), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, run), len(level) - 1)
            known |= level[at] == run
        seen = np.empty(len(values), bool)
        seen[order] = known[which] | (first[which] < batch)
        if not known.all():
            self.levels.append(run[~known])
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            last = self.levels.pop()
            self.levels[-1] = np.sort(np.concatenate([self.levels[-1], last]), kind="stable")
        return seen


def seen_before(values: list[np.ndarray]) -> np.ndarray:
    """For the values of successive batches, end to end: whether an earlier batch has them.

    Small batches are sorted and looked up together, so the work grows with the
    values and not with the number of batches."""
    family, found, at = LevelFamily(), [np.zeros(0, bool)], 0
    while at < len(values):
        stop, size = at, 0
        while stop < len(values) and size < RUN_VALUES:
            size, stop = size + len(values[stop]), stop + 1
        own = values[at:stop]
        found.append(family.add(np.concatenate(own), np.repeat(np.arange(at, stop), [len(v) for v in own])))
        at = stop
    return np.concatenate(found)


def flag_rows(rows: pd.DataFrame, flags: np.ndarray, sizes: list[int]) -> pd.DataFrame:
    """The answers to the rows' values, which lie end to end in ``flags``."""
    data, ends = flags.astype(np.uint8).tobytes(), np.cumsum(sizes)
    return rows[["batch", "part"]].assign(data=[data[end - n:end] for end, n in zip(ends.tolist(), sizes)])


@dataclass(frozen=True)
class PassageIndex:
    """How suffixes are dealt: into ``2 ** part_bits`` parts by their first bits."""

    part_bits: int

    def parts(self, batch: int, keys: np.ndarray, *columns: tuple[np.ndarray, int]) -> pa.Table:
        """One row for each part with values of this batch. ``keys`` are sorted."""
        edges = np.searchsorted(keys, np.arange(1, 2 ** self.part_bits, dtype=np.uint64)
                                << np.uint64(64 - self.part_bits)) if self.part_bits else []
        edges = [0, *edges, len(keys)]
        rows = [(p, b"".join(as_planes(c[a:b], n) for c, n in columns))
                for p, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        return pa.table({"batch": pa.array([batch] * len(rows), pa.int32()),
                         "part": pa.array([r[0] for r in rows], pa.int32()),
                         "data": pa.array([r[1] for r in rows], pa.binary())})

    def suffixes(self, table: pa.Table, sums: list[np.ndarray] | None = None
                 ) -> tuple[list[bytes], np.ndarray, pd.DataFrame, np.ndarray, np.ndarray]:
        """A batch's texts and ids in id order, its stretches sorted as a suffix array,
        the first row of each different stretch, and the different one each row is.
        ``sums`` gets the running sums of each slice, for hashes of more substrings."""
        table = table.sort_by("place")
        texts = [(t or "").encode() for t in table["text"].to_pylist()]
        found = []
        for i, piece in enumerate(slices(texts)):
            found.append(piece.stretches().assign(slice=i))
            if sums is not None:
                sums.append(piece.sums)
        rows = pd.concat(found, ignore_index=True)
        rows = rows.iloc[np.lexsort((rows["doc"], rows["around"], rows["anchor"]))].reset_index(drop=True)
        anchor, around = rows["anchor"].to_numpy(), rows["around"].to_numpy()
        new = np.r_[True, (anchor[1:] != anchor[:-1]) | (around[1:] != around[:-1])][:len(rows)]
        return texts, table["place"].to_numpy(), rows, np.flatnonzero(new), np.cumsum(new) - 1

    def send_suffixes(self, table: pa.Table) -> pa.Table:
        _, _, rows, firsts, _ = self.suffixes(table)
        anchor, around = (rows[c].to_numpy()[firsts] for c in ("anchor", "around"))
        return self.parts(table["batch"][0].as_py(), anchor,
                          (anchor << np.uint64(self.part_bits), 5), (around, 6))

    @staticmethod
    def scan_suffixes(rows: pd.DataFrame) -> pd.DataFrame:
        """For each stretch of each batch: 1 if an earlier batch has it, plus 2 if its
        anchor also occurs in other surroundings."""
        rows = rows.sort_values("batch")
        sizes = [len(data) // 11 for data in rows["data"]]
        anchors = [from_planes(data[:5 * n], 5) for data, n in zip(rows["data"], sizes)]
        pairs = [mixed(anchor * np.uint64(BASE) + from_planes(data[5 * n:], 6))
                 for data, n, anchor in zip(rows["data"], sizes, anchors)]
        seen, anchor = seen_before(pairs), np.concatenate(anchors)
        new = np.sort(anchor[~seen])
        several = np.unique(new[1:][new[1:] == new[:-1]])
        at = np.minimum(np.searchsorted(several, anchor), max(len(several) - 1, 0))
        return flag_rows(rows, seen + 2 * (several[at] == anchor if len(several) else np.zeros(len(anchor), bool)), sizes)

    def edge_strings(self, table: pa.Table, flags: np.ndarray) -> tuple:
        """The single strings of stretches that the first round could not decide:
        hash, document and row of the suffix array, sorted by hash and document."""
        sums: list[np.ndarray] = []
        texts, place, rows, firsts, which = self.suffixes(table, sums)
        # Later documents of the batch with the same stretch are decided by the first one;
        # the first document needs the answers wherever the stretch occurs in it.
        doc = rows["doc"].to_numpy()
        in_first = place[doc] == place[doc[firsts[which]]]
        found = []
        for i, own in rows[(flags[which] == 2) & in_first].groupby("slice"):
            n = own["strings"].to_numpy()
            offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            start = np.repeat(own["start"].to_numpy(), n) + offset
            found.append(pd.DataFrame({"hash": hashes_between(sums[i], start, start + MATCH_BYTES),
                                       "doc": np.repeat(own["doc"].to_numpy(), n),
                                       "at": np.repeat(own["place"].to_numpy(), n) + offset}))
        strings = pd.concat(found, ignore_index=True) if found else pd.DataFrame(
            {"hash": np.empty(0, np.uint64), "doc": np.empty(0, int), "at": np.empty(0, int)})
        strings = strings.iloc[np.lexsort((strings["doc"], strings["hash"]))].reset_index(drop=True)
        return texts, place, rows, firsts, which, strings

    def send_strings(self, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return self.parts(0, np.empty(0, np.uint64))
        strings = self.edge_strings(table, flags_of(answers, 1))[-1]
        hashes = np.unique(strings["hash"].to_numpy())
        return self.parts(table["batch"][0].as_py(), hashes, (hashes, 8))

    @staticmethod
    def scan_strings(rows: pd.DataFrame) -> pd.DataFrame:
        """For each string of each batch: 1 if an earlier batch has it."""
        rows = rows.sort_values("batch")
        values = [from_planes(data, 8) for data in rows["data"]]
        return flag_rows(rows, seen_before(values), [len(v) for v in values])

    def remove(self, table: pa.Table, answers: pa.Table) -> pa.Table:
        """The batch's rows with what is left of their texts."""
        if not table.num_rows:
            return pa.table({"row": table["row"], **{c: pa.array([], t) for c, t in RESULT.items()}})
        flags = flags_of(answers, 1)
        texts, place, rows, firsts, which, strings = self.edge_strings(table, flags)
        base = np.cumsum([0, *(len(t) for t in texts)])
        edges = np.zeros(base[-1] + 1, np.int32)

        def cover(doc: np.ndarray, at: np.ndarray, n_strings: np.ndarray | int) -> None:
            np.add.at(edges, base[doc] + at, 1)
            np.add.at(edges, base[doc] + at + n_strings - 1 + MATCH_BYTES, -1)

        if len(rows):
            doc = rows["doc"].to_numpy()
            again = (flags[which] & 1 > 0) | (place[doc[firsts[which]]] < place[doc])
            cover(*(rows[c].to_numpy()[again] for c in ("doc", "place", "strings")))
        if len(strings):
            hashes, doc = strings["hash"].to_numpy(), strings["doc"].to_numpy()
            new = np.r_[True, hashes[1:] != hashes[:-1]]
            which = np.cumsum(new) - 1
            again = (flags_of(answers, 2)[which] > 0) | (place[doc[np.flatnonzero(new)[which]]] < place[doc])
            cover(doc[again], strings["at"].to_numpy()[again], 1)
        gone = np.cumsum(edges[:-1], dtype=np.int32) > 0
        out = {c: [] for c in RESULT}
        for text, a, b in zip(texts, base, base[1:]):
            lost = gone[a:b]
            left = np.frombuffer(text, np.uint8)[~lost].tobytes()
            out["n_bytes"].append(b - a)
            out["n_removed"].append(int(lost.sum()))
            out["n_spans"].append(int(np.count_nonzero(np.diff(lost.astype(np.int8), prepend=0) == 1)))
            out["kept_sha256"].append(hashlib.sha256(left).hexdigest())
            out["kept_text"].append(left.decode(errors="ignore"))
        return pa.table({"row": table.sort_by("place")["row"], **{c: pa.array(out[c], t) for c, t in RESULT.items()}})


RESULT = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string(),
          "kept_text": pa.string()}


def flags_of(answers: pa.Table, round_no: int) -> np.ndarray:
    """The answers of one round in the order in which the batch sent its values."""
    own = answers.filter(pa.compute.equal(answers["round"], round_no)).sort_by("part")
    return np.frombuffer(b"".join(own["data"].to_pylist()), np.uint8)


def remove_repeated_passages(docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``docs`` without their text, with ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` of the bytes left, and ``kept_text``, those bytes as text.

    Each byte is removed that lies in a 50-byte string which also starts in a
    document with a smaller doc_id; texts are UTF-8, a null text is empty. Rows that
    share a doc_id never remove each other's text, and a null doc_id counts as the
    largest. Where a cut falls inside a character, ``kept_text`` leaves its rest out.
    Input columns with the added names are replaced. An empty table stays empty.

    The texts are shuffled once, by batch; beyond that about a twelfth of their size
    in fingerprints. A batch takes about forty times its size in memory.
    """
    columns = [c for c in docs.columns if c not in RESULT and c != "text"]
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_batches = int(total // batch_bytes) + 1
    limits = docs.agg(F.percentile_approx(place, [i / n_batches for i in range(1, n_batches)] or [0.5],
                                          100 * n_batches)).first()[0] or []
    limits = np.unique(np.array(limits[:n_batches - 1], dtype=np.int64))
    number = F.pandas_udf(lambda ids: pd.Series(np.searchsorted(limits, ids, side="left").astype("int32")), "int")
    rows = docs.select(F.struct(*columns).alias("row"), "text", place.alias("place"))
    batches = rows.withColumn("batch", number("place"))
    index = PassageIndex(max(0, (n_batches // 4).bit_length()))

    first = (batches.groupBy("batch").applyInArrow(lambda t: index.send_suffixes(t), PART)
             .groupBy("part").applyInPandas(index.scan_suffixes, PART).withColumn("round", F.lit(1)))
    second = (batches.groupBy("batch").cogroup(first.groupBy("batch")).applyInArrow(lambda t, a: index.send_strings(t, a), PART)
              .groupBy("part").applyInPandas(index.scan_strings, PART).withColumn("round", F.lit(2)))
    schema = rows.select("row").schema.add("n_bytes", "long").add("n_removed", "long").add(
        "n_spans", "long").add("kept_sha256", "string").add("kept_text", "string")
    return (batches.groupBy("batch").cogroup(first.union(second).groupBy("batch"))
            .applyInArrow(lambda t, a: index.remove(t, a), schema).select("row.*", *RESULT))


@job
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document how much of it repeats documents before it, and the digest of the rest."""
    return remove_repeated_passages(documents(spark, data_dir).select("doc_id", "text")).drop("kept_text")
