"""Exact round trips against the tokenizers' own libraries, and accuracy on held-out documents."""

from __future__ import annotations

import math
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from harmonia.llm import jobs
from harmonia.llm.language import identify_language, learn_languages
from harmonia.llm.licenses import NOTICES, NoticeSearch, scan_licenses
from harmonia.llm.likelihood import score_likelihood
from harmonia.llm.packed import bits_for, default_tokenizer, pack, read_packed, unpack, write_packed
from harmonia.llm.pieces import default_model, encode_pieces, piece_encoder
from harmonia.llm.recurrent import END, document_log_probabilities, new_model, train
from harmonia.llm.quality import judge_quality
from harmonia.llm.reputation import host_reputation, judge_urls
from harmonia.llm.toxicity import Restorer, learn_toxicity, score_toxicity, suspicious_spans
from harmonia.llm.words import LOWER
from tests.conftest import data_dir
from tests.llm.conftest import odd_rows, passage

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")


@needs_tokenizers
def test_pieces_equal_the_library(odd, nothing):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    encoder = piece_encoder(default_model())
    texts = ["", " ", "  a  b ", "a\n\nb", "\t", "日本語 𝒳 \u2028x", "▁a ▁", "<s> </s> <0x0A>", "e\u0301\x00", "aaaaaaaaaaaaaaaaab", "Hello, world! " * 9]
    for text in [*texts, *(row[1] or "" for row in odd_rows() if len(row[1] or "") < 50_000)]:
        ids = library.encode(text)
        assert encoder.encode(text) == ids
        assert encoder.decode(ids) == library.decode(ids)
    assert encode_pieces(odd).filter(F.size("ids") != F.col("n_tokens")).count() == 0
    assert encode_pieces(nothing).count() == 0


def test_packing_round_trip():
    rng = np.random.default_rng(3)
    for vocabulary in (1, 2, 3, 1000, 49_408, 2**31):
        bits = bits_for(vocabulary)
        ids = rng.integers(0, vocabulary, 1000).astype(np.uint32)
        packed = pack(ids, bits)
        assert len(packed) == 16 * bits * 8
        assert (unpack(packed, bits, 0, 1000) == ids).all() and (unpack(packed, bits, 130, 777) == ids[130:777]).all()


@needs_tokenizers
def test_packed_files_equal_the_library(spark, odd, nothing, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    short = odd.filter("doc_id is not null and doc_id not in (5, 6, 9)")
    write_packed(short, str(tmp_path / "ids"))
    start = 0
    texts = {r.doc_id: r.text for r in short.collect()}
    for row in sorted(read_packed(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.doc_id):
        ids = [*tokenizer.encode(texts.pop(row.doc_id) or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert not texts
    write_packed(nothing, str(tmp_path / "none"))
    assert read_packed(spark, str(tmp_path / "none")).count() == 0


def test_language_of_held_out_documents(spark, odd, nothing):
    found = jobs.language_job(spark, data_dir("sf0.01")).filter("held_out")
    true = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    assert found.join(true, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = learn_languages(odd)
    unknown = {r.doc_id for r in identify_language(odd, model).filter("lang_pred = 'und'").collect()}
    assert unknown == {None, 1, 2, 3, 10}
    assert {r.lang_pred for r in identify_language(odd, learn_languages(nothing)).collect()} == {"und"}


def test_language_of_few_texts_in_many_copies(spark):
    # Made-up languages: one has five texts only, each copied a thousand times.
    many = [(f"{passage(i, 30)}", "aa") for i in range(600)]
    few = [(" ".join(f"{w}qu zox{w[::-1]}" for w in passage(i, 30).split()), "bb") for i in range(5)]
    labelled = spark.createDataFrame([*many, *few * 1000], "text string, lang string")
    model = learn_languages(labelled, per_language=100)
    assert set(model.languages) == {"aa", "bb"}
    assert {r.lang_pred for r in identify_language(spark.createDataFrame(few, "text string, lang string"), model).collect()} == {"bb"}


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_notices_against_edit_distances():
    # Made-up misspellings.
    rng, search = random.Random(4), NoticeSearch()
    for _ in range(200):
        text, planted = "", []
        for notice in rng.sample(NOTICES, 3):
            written = notice.text
            for _ in range(rng.randint(0, notice.edits)):
                at = rng.randrange(len(written))
                written = written[:at] + rng.choice(["", "z", "z" + written[at]]) + written[at + 1 :]
            text += rng.choice(["", "x, ", " 12. "])
            planted.append((len(text), len(text) + len(written), notice))
            text += written
        found = search.find(text)
        for label, start, end, edits in found:
            assert edits == min(edits_between(n.text, text[start:end]) for n in NOTICES if n.label == label)
        for start, end, notice in planted:
            worst = edits_between(notice.text, text[start:end])
            assert any(s[1] < end and s[2] > start and s[3] <= worst for s in found), (text, notice, found)
    both = search.find("al rights reservd. all rights reserved")
    assert [(s[1], s[3]) for s in both] == [(0, 2), (19, 0)]


def test_long_texts_full_of_notices_take_linear_time():
    began = time.perf_counter()
    assert len(NoticeSearch().find("".join(f"al rights reservd {i} " for i in range(40_000)))) == 40_000
    assert time.perf_counter() - began < 60


def test_results_replace_columns_named_alike_in_other_case(spark):
    rows = spark.createDataFrame([(1, "some words here", 7, 8, 9)], "doc_id long, text string, Kept int, SCORE int, N_Words int")
    for found in (judge_quality(rows), scan_licenses(rows), score_toxicity(rows, learn_toxicity(rows, rows.selectExpr("doc_id", "0 as toxic"))), identify_language(rows, learn_languages(rows.withColumn("lang", F.lit("aa"))))):
        names = [c.lower() for c in found.columns]
        assert len(names) == len(set(names)) and found.count() == 1


def test_license_notices(spark, odd, nothing):
    search = NoticeSearch()
    text = "x. this is lisensed under teh apache licence, version 2.0. al rights reservd"
    assert [s[0] for s in search.find(text)] == ["apache-2.0", "reserved"]
    assert search.find("nothing of the kind is said here") == []
    rows = spark.createDataFrame([(1, "a CC-BY cc by"), (2, "General\nPublic, License"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in scan_licenses(rows).collect()}
    assert found == {1: (5, 2, 1, 3, ["cc-by"]), 2: (3, 1, 0, 0, ["gpl"]), 3: (0, 0, None, None, [])}
    assert scan_licenses(odd).count() == len(odd_rows()) and scan_licenses(nothing).count() == 0


def test_urls(spark):
    urls = [None, "no scheme", "http://A.example.com/en/x?q", "https://www.example.com/en/1#f", "x://b.net/fr/", "x://b.net/de/", "x://c.org", "x://net/es/?"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    found = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).orderBy("page_id").collect()]
    assert found == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.example.com", "/en/x", "example.com/en/", "block"),
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("b.net", "/fr/", "net/fr/", "block"), ("b.net", "/de/", None, "allow"),
        ("c.org", "", None, "allow"), ("net", "/es/", "net/es/", "block"),
    ]
    bad = [(i, f"x://bad.net/{'fr' if i else 'de'}/{i}") for i in range(200)]
    assert {r.verdict for r in judge_urls(spark.createDataFrame(bad, "page_id long, url string")).collect()} == {"block"}
    assert judge_urls(pages.limit(0)).count() == 0
    mixed = [(i, f"x://bad.net/{'fr' if i < 50 else 'de'}/{i}") for i in range(110)] + [(200 + i, f"x://www.good.com/{i}") for i in range(110)]
    judged = judge_urls(spark.createDataFrame(mixed * 2, "page_id long, url string"))
    assert {(r.host, r.verdict) for r in judged.collect()} == {("bad.net", "block"), ("www.good.com", "allow")}


def test_reputation_is_inherited_from_the_registered_domain(spark):
    rows = [(f"www.{'bad' if i % 2 else 'good'}.co.uk", bool(i % 2)) for i in range(400)]
    rows += [("m.bad.co.uk", None), ("m.good.co.uk", None), ("co.uk", None), ("taco.uk", None), ("", None)]
    found = {r.host: r.rate for r in host_reputation(spark.createDataFrame(rows, "host string, is_bad boolean")).collect()}
    assert len(found) == 7 and found["m.bad.co.uk"] > 0.9 and found["m.good.co.uk"] < 0.1
    assert all(0.3 < found[host] < 0.7 for host in ("co.uk", "taco.uk", ""))


def test_disguised_words_are_restored():
    # Made-up corpus and disguises.
    counts = np.zeros((27, 27, 27))
    for word in ["stupid", "idiot", "the", "this"] * 50:
        codes = [0, 0, *(ord(c) - 96 for c in word), 0]
        for a, b, c in zip(codes, codes[1:], codes[2:], strict=False):
            counts[a, b, c] += 1
    restorer = Restorer(counts.ravel())
    for disguised, plain in (("1d10t", "idiot"), ("$tup1d", "stupid"), ("s t u p i d", "stupid"), ("stuuuupid", "stupid"), ("i.d.i.o.t", "idiot")):
        assert restorer.restore(disguised) == plain
        data = LOWER[np.frombuffer(f"so {disguised} he".encode(), np.uint8)]
        assert [data[a:b].tobytes().decode() for _, a, b in suspicious_spans(data, np.array([0, len(data)]))] == [disguised]


def test_every_form_of_disguise_is_scored(spark):
    # Made-up insults and disguises.
    insults, plain = ["moron", "idiot", "stupid"], "the cat sat on a mat with this man and that dog"
    rows = [(i, f"{plain} you {insults[i % 3]} number {'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}" if i % 2 else f"{plain} {passage(i, 5)}", i % 2) for i in range(400)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    forms = ["m 0 r 0 n", "1 d 1 0 t", "idio7", "stuupid", "s t u p i d!", "m 0 r 0 n!", "the cat"]
    found = score_toxicity(spark.createDataFrame(list(enumerate(forms)), "doc_id long, text string"), model)
    scores = [r.score for r in found.orderBy("doc_id").collect()]
    assert min(scores[:-1]) > scores[-1] + 0.01


def test_toxicity_of_held_out_documents(spark, odd, nothing):
    found = jobs.toxicity_job(spark, data_dir("sf0.1")).filter("held_out")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet").select("doc_id", "toxic")
    table = Counter((r.toxic, r.predicted) for r in found.join(labels, "doc_id").collect())
    assert table[1, 1] > 0.75 * (table[1, 1] + table[1, 0]) and table[0, 1] <= 0.01 * table[0, 0]
    model = learn_toxicity(nothing, labels.limit(0))
    assert {r.predicted for r in score_toxicity(odd, model).collect()} == {0}
    assert score_toxicity(nothing, model).count() == 0


def test_recurrent_model_is_a_distribution_and_its_gradient_is_right():
    rng = np.random.default_rng(1)
    model = new_model(np.array([5, 9, 4, 3, 2, 2, 1]), size=3)
    model.weights = {k: (v + rng.normal(0, 0.3, v.shape)).astype(np.float64) for k, v in model.weights.items()}
    one = [document_log_probabilities(model, np.array([2, w]), np.array([0, 2]))[0] - document_log_probabilities(model, np.array([2]), np.array([0, 1]))[0] for w in range(7)]
    assert abs(sum(map(math.exp, one)) - 1) < 1e-6
    words = np.array([1, 2, 3, 4, 1])

    def loss():
        state = np.zeros((1, 3))
        total, parts, slopes = 0.0, [], {k: np.zeros_like(v) for k, v in model.weights.items()}
        outer = []
        for a, b in zip(words[:-1], words[1:], strict=True):
            state, part = model.step(np.array([a]), state)
            total -= model.log_probability(state, np.array([b]), slopes)[0]
            outer.append(slopes.pop("states"))
            parts.append(part)
        slope = np.zeros((1, 3))
        for k in reversed(range(len(parts))):
            slope = model._back(words[k : k + 1], parts[k], slope + outer[k], slopes)
        return total, slopes

    _, slopes = loss()
    for name, at in (("input", (2, 1)), ("input", (3, 7)), ("state", (0, 4)), ("state", (2, 8)), ("class", (1, 0)), ("word", (4, 2))):
        model.weights[name][at] += 1e-5
        above = loss()[0]
        model.weights[name][at] -= 2e-5
        assert abs((above - loss()[0]) / 2e-5 - slopes[name][at]) < 1e-5
        model.weights[name][at] += 1e-5


def test_recurrent_model_learns_order():
    words = np.tile([2, 3, 4, 5, END], 600)
    model = new_model(np.bincount(words))
    before = document_log_probabilities(model, words[:5], np.array([0, 5]))[0]
    train(model, words, streams=4, passes=6)
    assert document_log_probabilities(model, words[:5], np.array([0, 5]))[0] > 0.5 * before


def test_likelihood(spark, odd, nothing):
    rows = [(i, passage(i % 40, 50), i % 4 == 1) for i in range(120)] + [(500, None, True), (501, "", False), (None, "A a", True)]
    found = {r.doc_id: r for r in score_likelihood(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    tokens = {i: [*(text or "").lower().split(), None] for i, text, _ in rows}
    counts = Counter(w for i, _, held in rows if not held for w in tokens[i])
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for i, own in tokens.items():
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(w in counts for w in own), sum(counts.values()))
        assert abs(found[i].base_score - sum(math.log10((counts[w] + 0.5) / total) for w in own)) < 1e-6
        assert found[i].score < 0
    assert score_likelihood(odd.withColumn("held_out", F.lit(True))).filter("score > 0 or score is null").count() == 0
    assert score_likelihood(nothing.withColumn("held_out", F.lit(False))).count() == 0


def test_likelihood_learns_from_text_outside_the_sample(spark):
    rows = [(i, "one two three four five six seven eight " * 5, i % 5 == 0) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    found = score_likelihood(documents, sample_bytes=0).filter("held_out").agg(F.avg("score"), F.avg("base_score")).first()
    assert found[0] > found[1] + 0.2
