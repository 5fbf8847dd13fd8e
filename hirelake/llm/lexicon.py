"""BPE encoding and decoding with a lexicon of frequent words.

Frequent words are compiled with their token ids into a minimal acyclic transducer:
words share prefixes and suffixes, and the numbers on a word's arcs add up to its
place in the table of ids. Executors memory-map one copy of it. Words outside the
lexicon go through the vocabulary's exact merges.
"""

from __future__ import annotations

import json
import mmap
import os
import re
import struct
import uuid
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.packing import byte_characters
from hirelake.llm.tables import documents
from hirelake.plans.jobs import job
from hirelake.session import checkpoint_root

LEXICON_WORDS = 32_768
WORDS_AT_ONCE = 200_000       # distinct words that a task holds in a cache or a count
HEADER = struct.Struct("<4I")
# Letters, numbers and white space up to U+024F, for a pattern's character sets.
LATIN = {r"\p{L}": "a-zA-ZªµºÀ-ÖØ-öø-ɏ", r"\p{N}": "0-9²³¹¼½¾", r"\s": "\t-\r \u0085\u00a0"}


class WordTokenizer:
    """The word-level vocabulary: how it cleans and splits a text, and its exact merges."""

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        pattern = split["pattern"]["Regex"]
        for name, characters in LATIN.items():
            pattern = pattern.replace(name, characters)
        self.words_of = re.compile(pattern).findall
        self.beyond_latin = re.compile(r"[^\x00-\u024F]").search
        self.bytes = byte_characters()
        self.characters = {b: c for c, b in self.bytes.items()}

    def words(self, text: str) -> Iterator[list[str]]:
        """The text's words in lower case, in runs between special tokens, which
        stand alone in lists of one."""
        for part in self.split_special(text):
            if part in self.special:
                yield [part]
                continue
            # Up to U+024F nothing composes, so lower case is all that cleaning changes.
            lower = part.lower()
            if lower.isascii() or not self.beyond_latin(lower):
                yield self.words_of(lower)
            else:
                # Which characters are letters there depends on the library's Unicode version.
                part = self.tokenizer.normalizer.normalize_str(part)
                found = self.tokenizer.pre_tokenizer.pre_tokenize_str(part)
                yield [bytes(self.bytes[c] for c in word).decode() for word, _ in found]

    def merge(self, word: str) -> tuple[int, ...]:
        if word in self.special:
            return (self.special[word],)
        if not (word.isascii() and word.isprintable()):           # such words stand for themselves
            word = "".join(self.characters[b] for b in word.encode())
        return tuple(t.id for t in self.tokenizer.model.tokenize(word))

    def tokens(self) -> dict[int, str]:
        return {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}


def compile_lexicon(entries: dict[str, tuple[int, ...]]) -> bytes:
    """The minimal acyclic transducer over the words' bytes, flat: for each state its
    arcs' labels, targets and the number of words each arc passes over."""
    words = sorted((w.encode(), ids) for w, ids in entries.items())
    register: dict[tuple, int] = {}
    finished: list[tuple[bool, tuple]] = []       # state -> final, arcs of (label, target)
    counts: list[int] = []                        # state -> words that end at or below it

    def close(state: list) -> int:
        key = (state[0], tuple(state[1]))
        if key not in register:
            register[key] = len(finished)
            finished.append(key)
            counts.append(state[0] + sum(counts[target] for _, target in key[1]))
        return register[key]

    path, last = [[False, []]], b""               # open states along the latest word
    for word, _ in words:
        shared = len(os.path.commonprefix([word, last]))
        while len(path) > shared + 1:
            target = close(path.pop())
            path[-1][1].append((last[len(path) - 1], target))
        path.extend([False, []] for _ in word[shared:])
        path[-1][0], last = True, word
    while len(path) > 1:
        target = close(path.pop())
        path[-1][1].append((last[len(path) - 1], target))
    start = close(path.pop())

    first, labels, targets, skips = array("I", [0]), bytearray(), array("I"), array("I")
    for final, arcs in finished:
        passed = int(final)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            skips.append(passed)
            passed += counts[target]
        first.append(len(labels))
    offsets, ids = array("I", [0]), array("I")
    for _, own in words:
        ids.extend(own)
        offsets.append(len(ids))
    labels.extend(b"\0" * (-len(labels) % 4))
    finals = bytes(final for final, _ in finished)
    return b"".join((HEADER.pack(start, len(finished), len(targets), len(words)), first.tobytes(), targets.tobytes(),
                     skips.tobytes(), offsets.tobytes(), array("I", [len(ids)]).tobytes(), ids.tobytes(), labels, finals))


class Lexicon:
    """A compiled lexicon read in place, from a buffer or a memory-mapped file."""

    def __init__(self, data):
        self.data = data
        self.start, n_states, n_arcs, n_words = HEADER.unpack_from(data)
        at = HEADER.size

        def numbers(n: int) -> memoryview:
            nonlocal at
            at += 4 * n
            return memoryview(data)[at - 4 * n:at].cast("I")

        self.first, self.targets, self.skips = numbers(n_states + 1), numbers(n_arcs), numbers(n_arcs)
        self.offsets = numbers(n_words + 1)
        self.ids = numbers(numbers(1)[0])
        self.labels, self.finals = at, at + n_arcs + -n_arcs % 4

    @classmethod
    def mapped(cls, path: str) -> Lexicon:
        with open(path, "rb") as f:
            return cls(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ))

    def find(self, word: str) -> tuple[int, ...] | None:
        """The word's token ids, or None if it isn't in the lexicon."""
        state, place, base = self.start, 0, self.labels
        for byte in word.encode():
            arc = self.data.find(byte.to_bytes(), base + self.first[state], base + self.first[state + 1]) - base
            if arc < 0:
                return None
            place += self.skips[arc]
            state = self.targets[arc]
        if not self.data[self.finals + state]:
            return None
        return tuple(self.ids[self.offsets[place]:self.offsets[place + 1]])


def frequent_words(docs: DataFrame, tokenizer_path: str, n: int) -> list[str]:
    """The ``n`` most frequent words of all texts, ties in the order of the words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, seen = WordTokenizer(tokenizer_path), Counter()

        def counts() -> pd.DataFrame:
            return pd.DataFrame({"word": list(seen), "n": list(seen.values())})

        for batch in batches:
            for text in batch["text"]:
                for words in tokenizer.words(text or ""):
                    seen.update(words)
                if len(seen) > WORDS_AT_ONCE:
                    yield counts()
                    seen.clear()
        if seen:                                  # a frame without rows has no column of text
            yield counts()

    counted = docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r["word"] for r in counted.orderBy(F.desc("n"), "word").limit(n).collect()]


def share_file(spark: SparkSession, data: bytes) -> str:
    """Give every executor its own copy of a small file; returns its name there."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(data)
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


class KnownWords(dict):
    """Token ids by word, looked up in the lexicon or merged when first asked for."""

    def __init__(self, tokenizer: WordTokenizer, words: Lexicon):
        super().__init__()
        self.tokenizer, self.lexicon = tokenizer, words

    def __missing__(self, word: str) -> tuple[int, ...]:
        self[word] = ids = self.lexicon.find(word) or self.tokenizer.merge(word)
        return ids


class WordCodec:
    """Encodes and decodes text columns with a vocabulary and a lexicon made for ``docs``."""

    def __init__(self, docs: DataFrame, tokenizer_path: str, lexicon_words: int = LEXICON_WORDS):
        tokenizer = WordTokenizer(tokenizer_path)
        words = frequent_words(docs, tokenizer_path, lexicon_words)
        name = share_file(docs.sparkSession, compile_lexicon({w: tokenizer.merge(w) for w in words}))

        @F.pandas_udf("array<int>")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            tokenizer = WordTokenizer(tokenizer_path)
            known = KnownWords(tokenizer, Lexicon.mapped(SparkFiles.get(name)))

            def ids_of(text: str) -> list[int]:
                out = []
                for words in tokenizer.words(text):
                    out.extend(chain.from_iterable(map(known.__getitem__, words)))
                if len(known) > WORDS_AT_ONCE:
                    known.clear()
                return out

            for texts in batches:
                yield texts.map(lambda t: ids_of(t or ""))

        @F.pandas_udf("string")
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            token = WordTokenizer(tokenizer_path).tokens().__getitem__
            for rows in batches:
                yield rows.map(lambda ids: " ".join(map(token, ids.tolist())))

        #: Column functions: a text to its token ids, and back to text, as the
        #: vocabulary's own decoder writes it. Null and empty texts have no ids.
        self.encode = lambda text: encode(F.coalesce(text, F.lit("")))
        self.decode = lambda ids: decode(F.coalesce(ids, F.array().cast("array<int>")))


@job
def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For every document the number and digest of its token ids, and the digest of
    the text they decode to. ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    codec = WordCodec(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return (docs.select("doc_id", codec.encode(F.col("text")).alias("ids"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                    F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256")))
