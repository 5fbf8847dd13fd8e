"""The training-data operators against brute force, on small rows with odd cases.
All texts, pages and vectors are made up for the test."""

import hashlib
import os
import random
import string
import textwrap
import time
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hirelake.llm import (exact_dedup, lexicon, licenses, packing, pivot_index, sharding, simhash, suffix_dedup,
                          toxicity, wrappers)
from hirelake.llm.components import connected_components

random.seed(3)
WORDS = ["".join(random.choices(string.ascii_lowercase, k=random.randint(2, 8))) for _ in range(400)]


def prose(n):
    return " ".join(random.choices(WORDS, k=n))


SHARED = prose(20)
TEXTS = [prose(60), "Hello World", "hello world", "HELLO wORLD", None, "", "ÄB", "äb", f"{prose(30)} {SHARED} {prose(5)}",
         f"{SHARED}\n{prose(40)}", "a" * 300, "a" * 120, prose(4000), SHARED, "x", f"é{SHARED}ß"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept", len(t or "")) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_chars int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_exact_duplicates(docs, empty):
    fold = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    texts = [(t or "").translate(fold) for t in TEXTS]
    got = {r["doc_id"]: r for r in exact_dedup.mark_exact_duplicates(docs).collect()}
    for i, t in enumerate(texts):
        same = [j for j, u in enumerate(texts) if u == t]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(same), len(same), i == max(same))
        assert got[i]["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()
    assert exact_dedup.mark_exact_duplicates(empty).count() == 0
    # Repeated rows stay together, and no text is lost.
    twice = exact_dedup.mark_exact_duplicates(docs.union(docs)).where("kept")
    assert (twice.count(), twice.select("text_sha256").distinct().count()) == (2 * len(set(texts)), len(set(texts)))


def test_shards_fit_their_limit(spark, empty):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("k"), (F.col("id") % 50).alias("n"))
    got = sharding.assign_shards(rows, "k", F.col("n"), 700).groupBy("shard", "shard_bytes", "shard_rows").agg(
        F.sum("n").alias("bytes"), F.count("*").alias("rows")).collect()
    assert sum(r["rows"] for r in got) == 3000
    assert all(r["bytes"] == r["shard_bytes"] <= 700 and r["rows"] == r["shard_rows"] for r in got)
    names = sorted(r["shard"] for r in got)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.assign_shards(empty, "doc_id", F.lit(1)).count() == 0


def check_passages(table, texts, batch_bytes):
    seen, got = {}, {r["doc_id"]: r for r in suffix_dedup.remove_repeated_passages(table, batch_bytes).collect()}
    for i, text in enumerate((t or "").encode() for t in texts):
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - 49):
            if seen.setdefault(text[p:p + 50], i) < i:
                gone[p:p + 50] = True
        left = np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(text), gone.sum())
        assert got[i]["kept_sha256"] == hashlib.sha256(left).hexdigest()


def test_repeated_passages(docs, empty):
    check_passages(docs, TEXTS, 4000)
    assert suffix_dedup.remove_repeated_passages(empty).count() == 0


def test_passages_that_occur_twice_in_a_document(spark):
    texts = []
    for n in range(50, 90):
        passage = prose(30)[:n]
        texts += [f"{prose(9)}{passage}{prose(9)}", f"{(twice := f'{prose(9)}<{passage}>{prose(9)}')} {prose(20)} {twice}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    check_passages(rows, texts, 4000)


def test_packing_round_trip(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(docs.coalesce(1), path, size=128, with_ids=True).collect()
    tokenizer, sequences = packing.ByteTokenizer(path), {}
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [x for r in own for x in r["ids"]] == [*tokenizer.ids(text or "").tolist(), 0]
        assert all(r["length"] == 128 for r in own[1:])
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 128
    assert len(sequences) <= sum(r["length"] for r in rows) / 128 + 2
    assert packing.pack_documents(empty, path).count() == 0


def test_word_codec_equals_the_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, codec = Tokenizer.from_file(path), lexicon.WordCodec(docs, path, 50)
    odd = docs.union(docs.limit(1).withColumn("doc_id", F.lit(-1).cast("long")).withColumn(
        "text", F.lit("Don't ΣΑΣ ½ 日本 😀 <|endoftext|>A ǅ--12")))
    rows = odd.select("text", codec.encode(F.col("text")).alias("ids")).withColumn("back", codec.decode(F.col("ids")))
    for r in rows.collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert (r["ids"], r["back"]) == (ids, library.decode(ids, skip_special_tokens=False))


def test_simhash_groups(spark, docs, empty):
    base = prose(300).split()
    copies = [(100 + i, " ".join([*base[:i], "new", *base[i + 1:]])) for i in range(40)]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(copies, "doc_id long, text string"))
    got = sorted(simhash.near_duplicate_groups(rows).collect())
    prints = np.array([r["fingerprint"] for r in got], np.int64).view(np.uint64)
    component = list(range(len(got)))
    for _ in got:
        component = [min(component[j] for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= 4)) for p in prints]
    assert [r["component_id"] for r in got] == [got[c]["doc_id"] for c in component]
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = connected_components(edges).collect()
    assert len(rows) == 201 and {r["component"] for r in rows} == {0}


def test_near_vectors_have_high_recall(spark):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(300, 32))
    vectors = np.concatenate([centers, centers + rng.normal(size=centers.shape) * 0.2])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(700, None), (701, [0.0] * 32), (702, [float("nan")] * 32), (703, rows[5][1]), (704, [None] * 32)]
    got = {r["vec_id"]: r for r in pivot_index.link_near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.stack([v for i, v in rows if i < 700 or i == 703])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in [*range(600), 703]])
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (700, 701, 702, 704))
    assert got[703]["component_id"] == 5


def test_links_inside_a_large_group_of_close_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 32))
    vectors[:500] = vectors[0] + rng.normal(size=(500, 32)) * 0.15 * np.linalg.norm(vectors[0]) / 32 ** 0.5
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for n in (500, 1500):  # the group alone, and as a third of the rows
        got = {r["vec_id"]: r["n_links"] for r in pivot_index.link_near_vectors(table.where(F.col("vec_id") < n)).collect()}
        unit = vectors[:n] / np.linalg.norm(vectors[:n], axis=1, keepdims=True)
        true = (unit @ unit.T >= 0.95).sum(axis=1) - 1
        found = np.array([got[i] for i in range(n)])
        assert true.sum() > 200_000 and (found <= true).all() and found.sum() >= 0.9 * true.sum()


def test_toxic_texts_are_told_from_clean_ones(spark):
    insults = ["grumblefink", "snotwort", "dunderclod"]
    rows = [(i, prose(60) + (f" {random.choice(insults)} {random.choice(insults)}s" if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.where("doc_id < 400"), table.select("doc_id", "toxic"))
    got = toxicity.grade_texts(table.where("doc_id >= 400").withColumnRenamed("toxic", "label"), model).collect()
    assert sum(r["toxic"] == bool(r["label"]) for r in got) >= 0.97 * len(got)
    odd = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert [r["toxic"] for r in toxicity.grade_texts(odd, model).collect()] == [False, False]


def test_license_families(spark):
    model = licenses.fit_licenses([prose(12) for _ in range(200)])
    text = f"{prose(9)}\nReleased under the MIT License.\n\nlicensed under the apache license, version 2.0"
    rows = spark.createDataFrame([(1, text), (2, prose(50)), (3, None)], "doc_id long, text string")
    got = {(r["doc_id"], r["paragraph"], r["license"], r["confirmed"]) for r in licenses.find_licenses(rows, model).collect()}
    assert got == {(1, 1, "MIT", True), (1, 3, "Apache-2.0", True)}


def test_licenses_are_found_when_ordinary_text_has_their_words(spark):
    ordinary = ["The driver is licensed.", "A license to fish.", "MIT is in Boston.", "She has rights.", "All seats are reserved.",
                "He was under the bridge."]
    model = licenses.fit_licenses([f"{prose(6)} {random.choice(ordinary)}" for _ in range(200)])
    text = "\n".join(["Licensed under the MIT license.", "All rights reserved.", *ordinary])
    got = licenses.find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).collect()
    assert {(r["paragraph"], r["license"]) for r in got} == {(0, "MIT"), (1, "unknown")}


def test_wrapped_notices_are_one_paragraph_and_other_licences_unknown(spark):
    model = licenses.fit_licenses([prose(12) for _ in range(200)])
    gpl = ("# This program is free software: you can redistribute it and/or modify\n"
           "# it under the terms of the GNU General Public License as published by\n"
           "# the Free Software Foundation, either version 3 of the License, or\n# any later version.")
    mit = textwrap.fill(max(licenses.TEMPLATES["MIT"], key=len), 70)
    rows = [(1, f"{prose(9)}\n{gpl}\n{prose(9)}"), (2, mit), (3, "Licensed under the Zope Public License, version 2.1."), (4, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    got = {(r["doc_id"], r["paragraph"], r["n_lines"], r["license"], r["confirmed"]) for r in found}
    assert got == {(1, 1, 4, "GPL", True), (2, 0, mit.count("\n") + 1, "MIT", True), (3, 0, 1, "unknown", False)}


def test_licence_scan_of_an_empty_table(empty):
    assert licenses.find_licenses(empty, licenses.train_on(empty)).count() == 0


def test_main_texts_of_pages(spark):
    def page(title, *paragraphs):
        return (f"<html><head><title>t</title></head><body><div id='menu'>Home</div><div class='content'><h1>{title}</h1>"
                + "".join(f"<p>{p}</p>" for p in paragraphs) + "</div><div class='sidebar'>More</div><footer>f</footer>")
    article = ("<body><header>Site</header><main><article><h1>A &amp; B</h1><p>one  <b>two</b><br>three<script>x('<p>')</script>"
               "<div class='comments'>bad</div></article></main>")
    rows = [(1, "http://a.example/1", page("T1", "x y", "z")), (2, "http://a.example/2", page("T2", "w")),
            (3, "http://b.example/", article), (4, None, None), (5, "http://a.example/3", "")]
    got = {r["page_id"]: r["text"] for r in wrappers.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "T1\nx y\nz", 2: "T2\nw", 3: "A & B\none two three", 4: "", 5: ""}


def test_articles_with_lists_tables_and_nested_containers():
    def page(n):
        items = "".join(f"<li>item {n}{i}</li>" for i in range(6))
        cells = "".join(f"<tr><td>cell {n}{i}</td></tr>" for i in range(30))
        return (f"<body><div class='page'><div class='top'>Our site</div><div class='story'><div class='intro'>intro {n}</div>"
                f"<div class='content'><p>one {n}</p><p>two {n}</p><ul>{items}</ul><table>{cells}</table><p>end {n}</p></div></div></div>")
    pages = [page(n) for n in "abc"]
    container = wrappers.article_container(pages)
    for n, text in zip("abc", (wrappers.main_text(p, container) for p in pages)):
        assert text.split("\n") == [f"intro {n}", f"one {n}", f"two {n}", *(f"item {n}{i}" for i in range(6)),
                                    *(f"cell {n}{i}" for i in range(30)), f"end {n}"]


@pytest.mark.parametrize("page, text", [
    ("<body class='has-sidebar'><nav>Home</nav><article><h1>A</h1><p>x</p></article></body>", "A\nx"),
    ("<body class='single search-results'><div class='page share-enabled'><h1>T</h1><p>x</p></div><div class='sidebar'>no</div></body>", "T\nx"),
    ("<article class='post share-enabled'><p>x y</p><section class='comments'><article class='comment'>no</article></section></article>", "x y"),
    ("<form id='search'><main><p>x</p><div class='ad'>no</div></main></form><footer>no</footer>", "x"),
    ("x &lt; y<p>z", "x < y\nz"), ("", ""), (None, "")])
def test_names_of_containers_around_an_article_do_not_hide_it(page, text):
    assert wrappers.main_text(page, None) == text


def test_what_all_pages_of_a_host_say_is_no_content(spark):
    rows = [(i, "http://a.example/x", f"<body><div class='c'><h1>{prose(3)} {i}</h1><p>Sign up for our letter</p><p>{prose(9)}</p></div>")
            for i in range(30)]
    rows += [(30, "http://a.example/y", "<body><div class='c'><p>short</p></div><div class='other'><h1>Another template</h1><p>with its text</p></div>"),
             (31, "http://b.example/", rows[0][2]), (32, "http://b.example/", rows[0][2])]
    got = {r["page_id"]: r["text"] for r in wrappers.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i, _, page in rows[:30]:
        assert got[i].split("\n") == [part.split("</")[0] for part in (page.split("<h1>")[1], page.split("<p>")[2])]
    assert "Another template\nwith its text" in got[30]
    assert got[31] == got[32] and "Sign up" in got[31]            # two copies tell nothing of the host
    assert wrappers.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pages_of_unclosed_tags_take_little_time():
    for page in ("<script " * 2_000, "<script " * 2_000 + ">", "<div>x" * 2_000, "<a href='" * 2_000 + ">"):
        start = time.process_time()
        wrappers.main_text(page, None)
        assert time.process_time() - start < 5


def test_every_kind_of_character_is_encoded_as_the_tokenizers_library_does():
    tokenizer = lexicon.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [f"A{chr(c)}b {chr(c)}" for c in range(0x250)]
    texts += ["", "K Å ẞ", "é İ ΟΔΟΣ", "中文 　ب x", "IT'S 12 \x1c\x85\xa0 no", "a<|endoftext|>B"]
    for text in texts:
        ids = [i for words in tokenizer.words(text) for word in words for i in tokenizer.merge(word)]
        assert ids == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_very_long_white_space_is_packed(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b"]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, with_ids=True)
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows.where(F.col("doc_id") == i).collect()), key=lambda r: r["piece"])
        ids = [x for r in own for x in r["ids"]]
        assert ids == [*library.encode(text, add_special_tokens=False).ids, 0]
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in own)


def test_codec_for_empty_tables_and_partitions(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for table, n in ((empty, 0), (docs.where("doc_id = 1").repartition(4), 1)):
        codec = lexicon.WordCodec(table, path, 50)
        assert [len(r["ids"]) for r in table.select(codec.encode(F.col("text")).alias("ids")).collect()] == [2] * n


def test_small_batches_are_looked_up_together(monkeypatch):
    calls = []
    add = suffix_dedup.LevelFamily.add
    monkeypatch.setattr(suffix_dedup.LevelFamily, "add", lambda *a: calls.append(1) or add(*a))
    rng = np.random.default_rng(3)
    batches = [np.unique(rng.integers(0, 200_000, 100, dtype=np.uint64)) for _ in range(2_000)]
    known, want = set(), []
    for values in batches:
        want += [v in known for v in values.tolist()]
        known.update(values.tolist())
    rows = pd.DataFrame({"batch": range(2_000), "part": 0, "data": [suffix_dedup.as_planes(v, 8) for v in batches]})
    found = suffix_dedup.PassageIndex(0).scan_strings(rows)
    assert [bool(x) for data in found["data"] for x in data] == want
    assert len(calls) < 10
