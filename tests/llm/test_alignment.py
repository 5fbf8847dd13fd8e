"""Token alignment against a plain search over every document. All texts are made up for the test."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hirelake.llm import alignment
from hirelake.session import configure

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
WORDS = ["tokens", "naïve", "日本語", "running", "x1", "<|endoftext|>", "don't", "Straße", "\n", "  ", "A.B,C", "😀", "12345"]
random.seed(5)
LONG = " ".join(random.choices(WORDS, k=900))
TEXTS = [LONG, "Hello world", None, "", " ", "  two  spaces ", "a▁b", "日本語" * 60, f"{LONG} ▁ x", "x\n\ny\tz", "Hello world",
         " " * 700, "ab" * 400 + " end", "tail\n", "\x00\x1c é"]


@pytest.fixture(scope="module")
def pair():
    return alignment.TokenPair(*PATHS)


def expected(pair, texts):
    """Groups, links and figures of whole texts, token by token."""
    found, counts = [], Counter()
    for text in texts:
        a, b, sound = pair.encode(f" {text}") if text else ([], [], False)
        ends = [list(np.cumsum([len(own[i]) for i in ids], dtype=int)) for own, ids in ((pair.bytes_a, a), (pair.bytes_b, b))]
        if not sound:
            found.append(([], [], [], []))
            continue
        spans = [[(e - len(own[i]), e, int(i)) for i, e in zip(ids, end)]
                 for own, ids, end in ((pair.bytes_a, a, ends[0]), (pair.bytes_b, b, ends[1]))]
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
        common, groups, start = sorted(set(ends[0]) & set(ends[1])), [], 0
        for stop in common:
            groups.append("|".join(",".join(str(i) for _, e, i in own if start < e <= stop) for own in spans))
            start = stop
        counts.update(links)
        found.append((a, b, groups, links))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for a, b, groups, links in found]


def test_figures_equal_a_plain_search(spark, pair):
    rows = [(i, t, "own") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], "own")]
    table = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)
    want = sorted(zip([*range(len(TEXTS)), -1], expected(pair, [*TEXTS, TEXTS[0]])))
    aligned = alignment.Alignment(table, *PATHS, range_chars=150)
    assert aligned.runs.where("not whole").select("row").distinct().count() >= 5
    for in_memory in (1 << 20, 3, 0):      # all pairs in memory, some, none
        got = sorted((-1 if r["doc_id"] is None else r["doc_id"], tuple(r)[1:]) for r in aligned.figures(in_memory).collect())
        assert got == want


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.Alignment(empty, *PATHS).figures().count() == 0


def test_ranges_compose_in_any_bracketing(pair):
    a, b, _ = pair.encode(f" {LONG}")
    ends_a, ends_b = np.cumsum(pair.length_a[a]), np.cumsum(pair.length_b[b])
    whole, _ = alignment.fragment_of(a, ends_a, b, ends_b)
    edges = np.unique([0, *np.random.default_rng(2).integers(0, ends_a[-1], 900), ends_a[-1]])
    parts, inside = [], 0
    for low, high in zip(edges, edges[1:]):
        of_a, of_b = ((ends > low) & (ends <= high) for ends in (ends_a, ends_b))
        part, closed = alignment.fragment_of(a[of_a], ends_a[of_a], b[of_b], ends_b[of_b])
        parts.append(part)
        inside += len(closed[0]) + len(closed[1])
    assert any(not p.broken for p in parts) and any(len(p.tail[0]) for p in parts)
    for seed in range(5):
        left, rng, seams = list(parts), random.Random(seed), 0
        while len(left) > 1:
            i = rng.randrange(len(left) - 1)
            left[i:i + 2], seam = [left[i].then(left[i + 1])[0]], left[i].then(left[i + 1])[1]
            seams += sum(map(len, seam or ()))
        assert [x.tolist() for x in left[0].head] == [x.tolist() for x in whole.head]
        assert not len(left[0].tail[0]) and seams + inside + sum(map(len, whole.head)) == len(a) + len(b)


def test_ranges_cover_a_text_once():
    for text in (f" {LONG}", " " + "x" * 999, " " * 999, " " + "ab " * 400):
        total = 0
        for part, first, size in alignment.text_ranges(text, 100, 30):
            assert part[0] == " " and first + size <= len(part.encode())
            total += size
        assert total == len(text.encode())


def test_frequent_pairs_are_chosen_without_a_sort(spark):
    pairs = spark.range(1, 5_001).selectExpr("id as pair", "cast(5000 / id as long) as n", "true as best")
    chosen = alignment.frequent_pairs(pairs, 100)
    assert "TakeOrdered" not in chosen._jdf.queryExecution().toString()
    ids = sorted(r["pair"] for r in chosen.collect())
    assert 80 <= len(ids) <= 100 and ids == list(range(1, len(ids) + 1))
    assert alignment.frequent_pairs(pairs, 0).count() == 0


def test_python_gets_long_rows_a_few_at_a_time(spark):
    rows = configure(spark).range(0, 600, 1, 1).selectExpr("repeat('x', 100000) as text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    assert max(r["n"] for r in rows.mapInArrow(sizes, "n long").collect()) < 200
