"""Alignment of the tokens that two tokenizers make of the same texts.

Both cut a text at some common places; the tokens between two of them form a group.
Long texts are cut into byte ranges that tasks tokenise on their own. A range yields a
fragment: the tokens up to its first common place (open prefix), whole groups, and the
tokens after its last one (open suffix). Fragments compose in any bracketing: a suffix and
the next prefix make one more group. So a tree of tasks joins the ranges of a long text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.packing import ByteTokenizer
from hirelake.llm.tables import documents, kept
from hirelake.plans.jobs import job

RANGE_CHARS = 1 << 15         # longer texts are cut into ranges of this size
CONTEXT_CHARS = 1 << 11       # how far from a range's edge a word may begin or end
FAN_IN = 16                   # fragments that one step of the tree composes
TOKENS_AT_ONCE = 1 << 18      # what a task holds in arrays at a time
PAIRS_IN_MEMORY = 1 << 20     # most frequent id pairs that every task gets; the rest are joined
B_BITS = 32                   # an id pair is one number: A's id, then B's in so many bits

# Neither tokenizer joins a space to what is before it.
WORD_START = re.compile(r"(?<=\S)(?= )")

RANGE = "row long, doc_id string, range int, text string, first long, size long"
# Open fragments have their place in `range`; runs of whole groups have none there, and `at` orders them.
FRAGMENT = ("row long, doc_id string, range int, at long, sound boolean, broken boolean, head_a array<int>, head_b array<int>, "
            "tail_a array<int>, tail_b array<int>, a array<int>, b array<int>")
FRAGMENT_COLUMNS = [c.split()[0] for c in FRAGMENT.split(", ")]
ARRAYS = FRAGMENT_COLUMNS[6:]
FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def text_ranges(text: str, size: int = RANGE_CHARS, reach: int = CONTEXT_CHARS) -> Iterator[tuple[str, int, int]]:
    """Cut a text into ranges of about ``size`` characters: a part of the text, and the
    first byte and the number of bytes of the range in it.

    The part reaches from the last word's start before the range to the first one after it,
    so that it has the tokens of the whole text. Where no word starts within ``reach``,
    the range ends with its part instead.
    """
    def last_space(at: int) -> int:
        ends = [m.start() for m in WORD_START.finditer(text, max(0, at - reach), at + 1)]
        return ends[-1] if ends else -1

    start = begin = 0
    while start < len(text):
        found = WORD_START.search(text, start + size)
        stop = end = found.start() if found else len(text)
        next_begin = end
        if found and end <= start + size + reach and (space := last_space(start + size)) > begin:
            stop, next_begin = start + size, space
        yield text[begin:end], len(text[begin:start].encode()), len(text[start:stop].encode())
        start, begin = stop, next_begin


class TokenPair:
    """The two tokenizers and the bytes of their tokens."""

    def __init__(self, byte_bpe_path: str, piece_model_path: str):
        import sentencepiece

        self.a = ByteTokenizer(byte_bpe_path, special=False)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model_path)
        encoding, pieces = self.a.encoding, range(self.b.get_piece_size())
        special = {encoding.encode_single_token(t) for t in encoding.special_tokens_set}
        self.bytes_a = [b"" if i in special else encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        if any(b" " in t.lstrip(b" ") for t in self.bytes_b):
            raise ValueError(f"{piece_model_path} has pieces of several words, so texts can't be cut between words")
        self.length_a, self.length_b = (np.array([len(t) for t in own]) for own in (self.bytes_a, self.bytes_b))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, bool]:
        """Both token sequences of a text that begins with a space, which B adds itself,
        and whether each of them gives back the text's bytes."""
        want, a, b = text.encode(), self.a.ids(text), self.b.encode(text[1:])
        # A's tokens are pieces of the text's own bytes, so their length tells.
        sound = self.length_a[a].sum() == len(want) and b"".join(map(self.bytes_b.__getitem__, b)) == want
        return a.astype(np.int32), np.array(b, np.int32), bool(sound)


@dataclass
class Fragment:
    """The open ends of a byte range, each as A's and B's tokens. An unbroken range has no
    common place in it and is all head."""
    broken: bool
    head: tuple[np.ndarray, np.ndarray]
    tail: tuple[np.ndarray, np.ndarray]

    def then(self, right: Fragment) -> tuple[Fragment, tuple[np.ndarray, np.ndarray] | None]:
        """This range and the next as one, and the group that closes between them, if any."""
        joined = tuple(np.concatenate(x) for x in zip(self.tail if self.broken else self.head, right.head))
        if not self.broken:
            return Fragment(right.broken, joined, right.tail), None
        if not right.broken:
            return Fragment(True, self.head, joined), None
        return Fragment(True, self.head, right.tail), joined


NONE = np.zeros(0, np.int32)


def fragment_of(a: np.ndarray, ends_a: np.ndarray, b: np.ndarray, ends_b: np.ndarray
                ) -> tuple[Fragment, tuple[np.ndarray, np.ndarray]]:
    """The open ends and the whole groups of tokens that end at the given bytes."""
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    if not len(common):
        return Fragment(False, (a, b), (NONE, NONE)), (NONE, NONE)
    cuts = [np.searchsorted(ends, common[[0, -1]], "right") for ends in (ends_a, ends_b)]
    head, whole, tail = zip(*(np.split(ids, cut) for ids, cut in zip((a, b), cuts)))
    return Fragment(True, head, tail), whole


def fragments_of_texts(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """A run of groups for each whole text, a fragment with its groups for each range of a long one."""
    pair = TokenPair(*paths)
    nothing = [NONE] * len(ARRAYS)

    def row(r) -> tuple:
        text = r.text or ""
        if r.range < 0:
            a, b, sound = pair.encode(" " + text) if text else (NONE, NONE, False)
            return (r.row, r.doc_id, None, 0, sound, None, *nothing[:4], *((a, b) if sound else nothing[:2]))
        a, b, sound = pair.encode(text)
        if not sound:
            return (r.row, r.doc_id, r.range, 0, False, False, *nothing)
        inside = []
        for ids, lengths in ((a, pair.length_a), (b, pair.length_b)):
            ends = np.cumsum(lengths[ids])
            own = (ends > r.first) & (ends <= r.first + r.size)
            inside += [ids[own], ends[own]]
        ends, whole = fragment_of(*inside)
        return (r.row, r.doc_id, r.range, 2 * r.range + 1, True, ends.broken, *ends.head, *ends.tail, *whole)

    for batch in batches:
        texts = batch.to_pandas()
        for at in range(0, len(texts), 128):
            *plain, = zip(*(row(r) for r in texts.iloc[at:at + 128].itertuples()))
            lists = (pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, own)]), pa.int32()), pa.array(np.concatenate(own)))
                     for own in plain[-len(ARRAYS):])
            kinds = pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.bool_(), pa.bool_()
            yield pa.RecordBatch.from_arrays([*map(pa.array, plain, kinds), *lists], FRAGMENT_COLUMNS)


def composed(ranges: pd.DataFrame) -> pd.DataFrame:
    """Neighbouring fragments of one text as one, and a run for each group that closes."""
    ranges = ranges.sort_values("range")
    first, total, rows = ranges.iloc[0], None, []
    for r in ranges.itertuples():
        own = Fragment(r.broken, (r.head_a, r.head_b), (r.tail_a, r.tail_b))
        total, closed = total.then(own) if total else (own, None)
        if closed:
            rows.append((r.row, r.doc_id, None, r.at - 1, True, None, *[NONE] * 4, *closed))
    rows.append((first["row"], first["doc_id"], first["range"] // FAN_IN, first["at"], bool(ranges["sound"].all()), total.broken,
                 *total.head, *total.tail, NONE, NONE))
    return pd.DataFrame(rows, columns=FRAGMENT_COLUMNS).astype({"range": "Int32", "broken": "boolean"})


def join_ranges(fragments: DataFrame) -> DataFrame:
    """Runs of whole groups of the long texts, from the fragments of their ranges."""
    places = fragments.agg(F.max("range")).first()[0]
    runs = [fragments.where("sound").withColumn("range", F.lit(None).cast("int"))]
    while places is not None:
        step = kept(fragments.groupBy("row", F.floor(F.col("range") / FAN_IN)).applyInPandas(composed, FRAGMENT), "alignment-tree")
        runs.append(step.where("range is null"))
        fragments = step.where("range is not null")
        places = places // FAN_IN or None
    # What is left open at a text's beginning is its first group: texts begin and end at a common place.
    runs.append(fragments.withColumns({"a": F.col("head_a"), "b": F.col("head_b"), "at": F.lit(0).cast("long")}))
    sound = fragments.where("sound").select("row")
    found = reduce(DataFrame.unionByName, runs).join(sound, "row", "left_semi").select("row", "doc_id", "at", "a", "b")
    lost = fragments.where("not sound").select("row", "doc_id", F.lit(0).cast("long").alias("at"),
                                               *(F.array().cast("array<int>").alias(c) for c in "ab"))
    return found.union(lost)


class Groups:
    """Runs of whole groups, laid end to end, as arrays."""

    def __init__(self, runs: pd.DataFrame, length_a: np.ndarray, length_b: np.ndarray):
        self.n_a, self.n_b = (runs[c].map(len).to_numpy(np.int64) for c in "ab")
        self.a, self.b = (np.concatenate([NONE, *runs[c]]).astype(np.int64) for c in "ab")
        ends_a, ends_b = np.cumsum(length_a[self.a]), np.cumsum(length_b[self.b])
        marks = np.zeros((2, ends_a[-1] + 1 if len(ends_a) else 0), bool)
        marks[0, ends_a] = marks[1, ends_b] = True
        in_a, in_b = marks[:, marks.any(axis=0)]
        # Between two neighbouring ends of either kind one token of A and one of B overlap.
        of_a, of_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        self.links = self.a[of_a] << B_BITS | self.b[of_b]
        self.run_of_link = np.repeat(np.arange(len(runs)), self.n_a)[of_a]
        self.closes = in_a & in_b
        group = np.cumsum(self.closes) - self.closes
        self.group_a, self.group_b = group[in_a], group[in_b]

    def per_run(self, run: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        out = np.zeros(len(self.n_a), np.int64)
        np.add.at(out, run, 1 if values is None else values)
        return out

    def n_groups(self) -> np.ndarray:
        return self.per_run(self.run_of_link[self.closes])

    def texts(self, signs: np.ndarray) -> list[str]:
        """Each run's groups as ``a1,a2|b1;a3|b2,b3``. ``signs`` holds the numbers of all
        ids followed by a comma, a bar and a semicolon, one row for each."""
        in_a, in_b = (np.bincount(g, minlength=self.closes.sum()) for g in (self.group_a, self.group_b))
        out = np.empty(len(self.a) + len(self.b), object)
        last_a, last_b = (np.diff(g, append=-1) != 0 for g in (self.group_a, self.group_b))
        # A's tokens of a group come after B's of earlier groups, B's after A's of the same one.
        out[np.arange(len(self.a)) + (np.cumsum(in_b) - in_b)[self.group_a]] = signs[last_a.astype(int), self.a]
        out[np.arange(len(self.b)) + np.cumsum(in_a)[self.group_b]] = signs[last_b * 2, self.b]
        stops = np.cumsum(self.n_a + self.n_b)
        return ["".join(out[start:stop].tolist())[:-1] for start, stop in zip(stops - self.n_a - self.n_b, stops)]


def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches' rows, a bounded number of tokens at a time (a longer run comes alone)."""
    for batch in batches:
        part = np.cumsum(batch["a"].map(len) + batch["b"].map(len)).to_numpy() // TOKENS_AT_ONCE
        for _, rows in batch.groupby(part, sort=False):
            yield rows


def frequent_pairs(pairs: DataFrame, limit: int) -> DataFrame:
    """The pairs above some frequency, at most ``limit``. Pairs are counted by classes of
    frequency, so that no task sorts or holds many of them."""
    frequency = F.floor(F.log2("n") * 16)
    classes = sorted(pairs.groupBy(frequency.alias("class")).count().collect(), reverse=True)
    fitting = [c["class"] for c, total in zip(classes, np.cumsum([c["count"] for c in classes])) if total <= limit]
    return pairs.where(frequency >= fitting[-1] if fitting else F.lit(False))


class Alignment:
    """The aligned tokens of all texts.

    ``runs``: row (a number for each text), doc_id, at, and the ids ``a`` and ``b`` of whole
    groups; a long text has several runs, in the order of ``at``.
    ``pairs``: every pair of ids that overlap somewhere, how often in all texts, and whether
    no other pair of B's id is more frequent.
    """

    def __init__(self, docs: DataFrame, byte_bpe_path: str, piece_model_path: str, range_chars: int = RANGE_CHARS):
        paths = (byte_bpe_path, piece_model_path)
        pair = TokenPair(*paths)
        self.lengths = pair.length_a, pair.length_b
        texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string"), "text")
        is_long = F.coalesce(F.length("text") > range_chars, F.lit(False))

        def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for r in batch.itertuples():
                    for i, (text, first, size) in enumerate(text_ranges(" " + r.text, range_chars)):
                        yield pd.DataFrame({"row": [r.row], "doc_id": [r.doc_id], "range": [i],
                                            "text": [text], "first": [first], "size": [size]})

        # Only long texts are dealt out anew.
        short = texts.where(~is_long).select("row", "doc_id", F.lit(-1).alias("range"), "text",
                                             *(F.lit(0).cast("long").alias(c) for c in ("first", "size")))
        ranges = texts.where(is_long).mapInPandas(cut, RANGE).repartition("row", "range")
        tokens = kept(short.union(ranges).mapInArrow(lambda batches: fragments_of_texts(batches, paths), FRAGMENT), "aligned-tokens")
        whole = tokens.where("range is null").select("row", "doc_id", "at", "a", "b")
        joined = kept(join_ranges(tokens.where("range is not null")), "aligned-ranges")
        self.runs = whole.withColumn("whole", F.lit(True)).union(joined.withColumn("whole", F.lit(False)))
        self.pairs = kept(self.count_pairs(), "linked-ids")

    def count_pairs(self) -> DataFrame:
        lengths = self.lengths

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in slices(batches):
                pair, n = np.unique(Groups(rows, *lengths).links, return_counts=True)
                yield pd.DataFrame({"pair": pair, "n": n})

        counts = kept(self.runs.select("a", "b").mapInPandas(count, "pair long, n long")
                      .groupBy("pair").agg(F.sum("n").alias("n")), "linked-id-counts")
        b = F.col("pair").bitwiseAND((1 << B_BITS) - 1)
        # One row for each id of B's vocabulary.
        most = F.broadcast(counts.groupBy(b.alias("b")).agg(F.max("n").alias("most")))
        return counts.join(most, b == most["b"]).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))

    def figures(self, pairs_in_memory: int = PAIRS_IN_MEMORY) -> DataFrame:
        """One row per text: doc_id, its numbers of tokens, groups, links and links that are
        the best of their B id, the sum of its links' counts, and ``groups_sha256``, the
        digest of its groups as text (empty without tokens)."""
        spark, lengths = self.runs.sparkSession, self.lengths
        top = frequent_pairs(self.pairs, pairs_in_memory).toArrow().to_pandas().sort_values("pair")
        frequent = spark.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("pair", "n", "best")))

        def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            pairs, counts, best = frequent.value
            ids = range(max(map(len, lengths)))
            signs = np.array([[f"{i}{sign}" for i in ids] for sign in ",|;"], object)
            for rows in slices(batches):
                groups = Groups(rows, *lengths)
                place = np.minimum(np.searchsorted(pairs, groups.links), max(len(pairs) - 1, 0))
                known = pairs[place] == groups.links if len(pairs) else np.zeros(len(groups.links), bool)
                run, place = groups.run_of_link[known], place[known]
                rare = dict(list(pd.Series(groups.links[~known]).groupby(groups.run_of_link[~known])))
                yield pd.DataFrame({
                    "row": rows["row"].to_numpy(), "doc_id": rows["doc_id"].to_numpy(),
                    "at": rows["at"].to_numpy(), "whole": rows["whole"].to_numpy(), "n_a": groups.n_a, "n_b": groups.n_b,
                    "n_groups": groups.n_groups(), "n_links": groups.per_run(groups.run_of_link),
                    "n_best": groups.per_run(run, best[place]), "count_sum": groups.per_run(run, counts[place]),
                    "groups": groups.texts(signs), "rare": [rare.get(i) for i in range(len(rows))]})

        schema = f"row long, doc_id string, at long, whole boolean, {', '.join(f'{c} long' for c in FIGURES)}, groups string, rare array<long>"
        digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
        runs = kept(self.runs.mapInPandas(describe, schema).withColumn("digest", F.when(F.col("whole"), digest))
                    .withColumn("groups", F.when(~F.col("whole"), F.col("groups"))), "alignment-runs")
        ordered = F.array_sort(F.collect_list(F.when(F.col("groups") != "", F.struct("at", "groups"))))
        long_texts = (runs.where("not whole").groupBy("row").agg(
            F.first("doc_id").alias("doc_id"), *(F.sum(c).alias(c) for c in FIGURES),
            F.array_join(F.transform(ordered, lambda x: x["groups"]), ";").alias("groups")).withColumn("digest", digest))
        texts = runs.where("whole").select("row", "doc_id", *FIGURES, "digest").union(
            long_texts.select("row", "doc_id", *FIGURES, "digest"))
        rare = (runs.select("row", F.explode("rare").alias("pair")).join(self.pairs, "pair").groupBy("row")
                .agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more_count")))
        return texts.join(rare, "row", "left").select(
            F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
            (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), F.col("digest").alias("groups_sha256"))


@job
def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary align in every document.
    ``tokenizer_dir`` defaults to the folder named by the environment variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Alignment(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"),
                     os.path.join(folder, "piece_bpe_32k.model")).figures()
