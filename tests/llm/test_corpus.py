"""Packing, token files, mixing, classifiers, url filters and neighbours on rows made up for the tests."""

from __future__ import annotations

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gyre.llm import nearest as neighbours
from gyre.llm import token_files
from gyre.llm.language import identify_languages
from gyre.llm.mixing import mix_by_words
from gyre.llm.nearest import nearest
from gyre.llm.packing import pack_documents, plan
from gyre.llm.reputation import judge_pages
from gyre.llm.token_files import read_tokens, token_table
from gyre.llm.token_ids import Encoder, tokenizer_text
from gyre.llm.toxicity import score_toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, length int, `table` int"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(["alpha", "beta,", "Gamma", "12", "é"]) for _ in range(rng.choice([0, 1, 9, 300, 2000]))), "en", f"s{i % 4}", 1, 2) for i in range(60)]
    rows += [(60, None, None, None, 1, 2), (61, "long " * 9000, "en", "s0", 1, 2), (62, "a  b\n\n c <|endoftext|> d ", "en", None, 1, 2)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library_on_whole_texts(name):
    content, rng = tokenizer_text(name), random.Random(1)
    plain, encode = Tokenizer.from_str(content), Encoder(content)
    parts = ["a", "B", " ", " ", " ", "\n", "\t", "1", "'s", "é", "\u0301", "!", "漢", "\u00a0", "<|endoftext|>", "\x1d", "\x85"]
    texts = ["", " ", "tail ", *("".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(3000))]
    for text, ids in zip(texts, encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_breaks_texts_only_where_the_library_does(name):
    content, rng = tokenizer_text(name), random.Random(3)
    plain, encode = Tokenizer.from_str(content), Encoder(content)
    parts = ["ab", " the", " The", " ", " ", "\n", "\n", ",", ".", "'", "'ll", "s", "%$", "|", "_", "7", "É", " été", "×", "İ", " İzmir", "Σ", " я", "\u0301", " क़", "“", "\u2003", "\u3000", "\x7f", "🙂", "<|endoftext|>"]
    texts = [None, "", *("".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(5000)), None, ""]
    got = encode(pa.array(["x, y", *texts])[1:])
    assert len(got) == len(texts)
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_encoder_keeps_little_memory():
    encode = Encoder(tokenizer_text("word_bpe_49k.json"))
    encode(["So, it begins"])
    text = "some words come again, and again " * 30_000
    tracemalloc.start()
    encode([text])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 12 * len(text)


def test_a_word_before_different_marks_is_encoded_once(monkeypatch):
    encode, given = Encoder(tokenizer_text("byte_bpe_50k.json")), []
    library = encode.encode
    monkeypatch.setattr(encode, "encode", lambda texts: given.extend(texts) or library(texts))
    encode([f"so {word}{mark} and" for word in ("one", "two", "tree") for mark in ("", ",", ".", ":", "!", "?\nSo", ".\nSo")])
    assert sum(map(len, given)) < 50


def test_new_words_go_to_the_library_together(monkeypatch):
    encode, given = Encoder(tokenizer_text("word_bpe_49k.json")), []
    library = encode.encode
    monkeypatch.setattr(encode, "encode", lambda texts: given.extend(texts) or library(texts))
    letters = "abcdefghijklmnopqrst"
    encode([" ".join(a + b + c for a in letters for b in letters for c in letters[:5])])
    assert len(given) < 150


def test_packed_pieces_fill_sequences_without_gaps(docs):
    rows = pack_documents(docs).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (rows["offset"] == ends - rows["length"]).all() and ends.max() <= 4096
    assert rows.sequence_id.nunique() <= -(-rows["length"].sum() // 4096) + 1
    rows = rows.sort_values(["doc_id", "piece"])
    assert set(rows.doc_id) == set(range(63))
    assert (rows.groupby("doc_id")["length"].cumsum() - rows["length"] == rows["start"]).all()


@pytest.mark.parametrize("pieces, most", [({2700: 3000, 1365: 3000}, 3000), ({2049: 5000, 1000: 9000, 600: 20000}, 7900)])
def test_few_lengths_are_packed_in_the_best_proportion(pieces, most):
    counts = np.zeros(4097, np.int64)
    counts[list(pieces)] = list(pieces.values())
    fillings, held = plan(counts), np.zeros(4097, np.int64)
    for filling, times in fillings:
        assert sum(size * n for size, n in filling) <= 4096
        for size, n in filling:
            held[size] += n * times
    assert (held == counts).all() and sum(times for _, times in fillings) <= most


def test_token_files_round_trip(spark, docs, scratch):
    plain, start = Tokenizer.from_str(tokenizer_text("byte_bpe_50k.json")), 0
    got = {r.doc_id: r for r in token_table(docs, f"{scratch}/tokens").collect()}
    texts = dict(docs.select("doc_id", "text").collect())
    for key in sorted(texts):
        ids = np.array([*plain.encode(texts[key] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[key].start, got[key].n_tokens, got[key].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r.doc_id for r in read_tokens(spark, f"{scratch}/tokens", only=[3, 61]).collect()} == {3, 61}


def test_dictionary_sample_covers_a_sorted_table(spark, scratch, monkeypatch):
    seen, train = [], token_files.train_dictionary
    monkeypatch.setattr(token_files, "train_dictionary", lambda samples: seen.extend(samples) or train(samples))
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "a").otherwise("b b b b").alias("text"))
    token_table(docs, f"{scratch}/tokens")
    assert len(seen) == 400 and 150 < sum(len(x) == max(map(len, seen)) for x in seen) < 250


def test_mix_reaches_targets_and_reruns_agree(docs):
    rows = mix_by_words(docs).toPandas()
    assert rows["target"].groupby(rows.source.fillna("")).first().sum() == pytest.approx(rows["size"].sum())
    assert (rows.taken <= 3 * rows["size"]).all() and (rows.target <= 3 * rows.source_size + 1e-6).all()
    again = mix_by_words(docs.repartition(5)).toPandas()
    assert dict(zip(rows.doc_id, rows.taken)) == dict(zip(again.doc_id, again.taken))


def test_languages_and_toxicity_of_held_out_texts(spark):
    rng = random.Random(2)
    own = {"aa": ["kala", "mika", "loru"], "bb": ["scht", "ung", "pferd"]}
    rows = []
    for i in range(400):
        lang = rng.choice(sorted(own))
        bad = i % 3 == 0
        rows.append((i, " ".join(rng.choice(own[lang]) for _ in range(40)) + " nasty" * (4 * bad), lang, "s", int(bad), 1))
    rows += [(1000, None, "aa", "s", 0, 1), (1001, "123 !", "aa", "s", 0, 1), (1002, "", None, None, 0, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, F.col("doc_id") % 2 == 0).collect()}
    assert found == {r[0]: r[2] if r[0] < 1000 else "und" for r in rows}
    labels = docs.select("doc_id", F.col("length").alias("toxic"))
    scores = {r.doc_id: r.predicted for r in score_toxicity(docs, labels, F.col("doc_id") % 2 == 0).collect()}
    assert np.mean([scores[r[0]] == r[4] for r in rows if r[0] % 2]) > 0.95
    nothing = score_toxicity(docs, labels.limit(0), F.lit(True))
    assert nothing.agg(F.max("score")).first()[0] == 0


def test_url_rules_and_reputation(spark):
    urls = {"http://A.example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"), "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
            "x://notexample.com/fr/": ("notexample.com", "/fr/", "com/fr/", "allow"), "http://h.org": ("h.org", "", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    bad = {f"http://bad.com/de/{i}": ("bad.com", f"/de/{i}", "com/de/", "block") for i in range(60)} | {"http://bad.com/other#/fr": ("bad.com", "/other", None, "block")}
    good = {f"http://good.com/fr/{i}": ("good.com", f"/fr/{i}", "com/fr/", "allow") for i in range(90)}
    want = dict(enumerate((urls | bad | good).items()))
    pages = spark.createDataFrame([(i, u, "h") for i, (u, _) in want.items()], "page_id bigint, url string, host string")
    got = {r.page_id: (r.host, r.path, r["rule"], r.verdict) for r in judge_pages(pages).collect()}
    assert got == {i: x for i, (_, x) in want.items()}


def test_neighbours_against_all_distances(spark):
    points = np.random.default_rng(4).normal(size=(600, 20))
    points[500:560] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(600, None), (601, [0.0] * 20), (602, [float("nan")] * 20), (603, [None] * 20)]
    found = nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 50 == 0).toPandas()
    hits = 0
    for key, own in found.sort_values("rank").groupby("query_id"):
        distance = np.sqrt(((points - points[key]) ** 2).sum(1))
        distance[key] = np.inf
        best = np.argsort(distance, kind="stable")[:10]
        assert len(own) == 10 and np.allclose(distance[own.vec_id], own.score)
        hits += len(set(best) & set(own.vec_id))
    assert found.query_id.nunique() == 12 and hits >= 0.9 * 120
    assert nearest(spark.createDataFrame([], "vec_id bigint, embedding array<double>"), F.lit(True)).count() == 0


def test_nearest_vectors_are_found_across_fine_buckets(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET", 0.5)  # 1200 vectors in as many buckets as a million would have
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1200, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    for i in range(20):  # each query has ten neighbours at about 60 degrees
        points[100 + 10 * i:110 + 10 * i] = 0.5 * points[i] + 0.75 ** 0.5 * points[100 + 10 * i:110 + 10 * i]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    found = nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") < 20).toPandas()
    hits = 0
    for key, own in found.groupby("query_id"):
        distance = ((points - points[key]) ** 2).sum(1)
        distance[key] = np.inf
        hits += len(set(np.argsort(distance)[:10]) & set(own.vec_id))
    assert len(found) == 200 and hits >= 0.9 * 200


@pytest.mark.parametrize("dimension", [64, 128, 256])
def test_vectors_without_near_neighbours_are_found_too(spark, monkeypatch, dimension):
    monkeypatch.setattr(neighbours, "BUCKET", 0.5)
    points = np.random.default_rng(5).normal(size=(1500, dimension))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(7, points[7].tolist())] * 3
    found = nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for key, own in found.groupby("query_id"):
        distance = ((points - points[key]) ** 2).sum(1)
        distance[key] = np.inf
        hits += len(set(np.argsort(distance)[:10]) & set(own.vec_id))
    assert len(found) == 750 and not found.duplicated(["query_id", "vec_id"]).any() and hits >= 0.9 * 750


def test_repeated_rows_count_once_in_learning(spark):
    texts = {0: "good morning to all of you", 1: "guten morgen euch allen"}
    rows = [(i, texts[i % 2], ("en", "de")[i % 2]) for i in range(20)]
    docs = spark.createDataFrame(rows + rows[:1] * 500, "doc_id bigint, text string, lang string")
    found = identify_languages(docs, F.lit(True))
    assert found.count() == 520 and {(r.doc_id % 2, r.lang_pred) for r in found.collect()} == {(0, "en"), (1, "de")}
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] + [(0, 0)] * 50, "doc_id bigint, toxic int")
    judged = score_toxicity(docs, labels, F.lit(True))
    assert judged.count() == 520 and {(r.doc_id % 2, r.predicted) for r in judged.collect()} == {(0, 0), (1, 1)}
    assert identify_languages(docs.limit(0), F.lit(True)).count() == score_toxicity(docs.limit(0), labels, F.lit(True)).count() == 0


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, 1, 2)] * 2 + [(1, "a b", "en", "s", 1, 2)] * 2])
def test_stages_take_odd_and_no_rows(spark, scratch, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
        stage(spark, docs, scratch).collect()
    corpus_pipeline.STAGES[-1][1](spark, docs, scratch).collect()
