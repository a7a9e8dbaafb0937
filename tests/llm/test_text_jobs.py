"""Secrets, piece encoding, shards, benchmark search and the learned classifiers."""

from __future__ import annotations

import os
import random
import re
import string
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from churnlens.llm import decontamination, language_id, quality, secrets, sentencepiece_bpe, sharding, toxicity
from churnlens.llm.queries import piece_model
from churnlens.llm.rows import text_slices
from tests.llm.corpus import frame, odd_rows, prose

# All credentials below are made up for the tests.
HEX_VALUE = "0123456789abcdef01234567"


def kinds_and_texts(text):
    return [(secrets.KINDS[kind], text[start:end]) for start, kind, end in secrets.find_spans(text)]


def test_fixed_patterns():
    assert kinds_and_texts("API_KEY = 'short' and Token: abc.def-1") == [("assign", "Token: abc.def-1"), ("literal", "abc.def-1")]
    assert ("access", "AKIA" + "A1" * 8) in kinds_and_texts("id AKIA" + "A1" * 8)
    assert kinds_and_texts("AKIA" + "A" * 15) == []
    assert kinds_and_texts("x" + HEX_VALUE + "G") == [("hex", HEX_VALUE)]
    assert kinds_and_texts("") == []


def test_constants_are_followed_to_telling_names():
    text = 'base = "Zx81-qq9"\nother = base\ndb_passwd = other\ncolour = "Zx81-qq7"\n'
    assert ("literal", "Zx81-qq9") in kinds_and_texts(text)
    assert "Zx81-qq7" not in str(kinds_and_texts(text))
    joined = 'a = "Zx81" + "-part2X"\nclient_credentials = a'
    assert ("literal", "-part2X") in kinds_and_texts(joined)
    loop = "a = b\nb = a\npassword = a"
    assert all(kind != "literal" for kind, _ in kinds_and_texts(loop))
    chain = "\n".join(["password_0 = 'Zx81-qq9'", *(f"password_{i} = password_{i - 1}" for i in range(1, 20_000))])
    assert kinds_and_texts(chain).count(("literal", "Zx81-qq9")) == 1
    assert kinds_and_texts('password = "changeme"') == [("assign", 'password = "changeme')]


@pytest.mark.parametrize("text", [
    'config["password"] = "Zx81-qq9"', "os.environ['API_KEY'] = 'Zx81-qq9'", 'c["db"]["password"] = "Zx81-qq9"',
    'SECRET_KEY = b"Zx81-qq9"', 'SECRET_KEY = f"Zx81-qq9"', "SECRET_KEY = rb'Zx81-qq9'", 'password = """Zx81-qq9"""',
    'password = ("Zx81-qq9")', 'password = (\n    "Zx81-qq9"\n)', 'password = ["first", "Zx81-qq9"]', 'password = ("first"\n "Zx81-qq9")',
    'password =\n    "Zx81-qq9";', 'password: >-\n  Zx81-qq9\n', "password:\n  Zx81-qq9", "PASSWORD=\\\nZx81-qq9",
    'password: str = "Zx81-qq9"', 'password: Optional[str] = "Zx81-qq9"', 'password: str | None="Zx81-qq9"', 'let password: &str = "Zx81-qq9";',
])
def test_forms_of_assignment(text):
    assert ("literal", "Zx81-qq9") in kinds_and_texts(text)
    harmless = text.replace("Zx81-qq9", "Zx81-qq7")
    for word in ("password", "PASSWORD", "SECRET_KEY", "API_KEY"):
        harmless = harmless.replace(word, "colour")
    assert kinds_and_texts(harmless) == []
    assert "Zx81-qq7" not in str([k for k in kinds_and_texts(f"{text}\n{harmless}") if k[0] == "literal"])


@pytest.mark.parametrize("code", [
    "auth = AuthClient2(config)", "auth: os.getenv('db-Name1')", "pwd = settings.DB_Pass2", "credentials = load[Zx81qq9x]",
])
def test_names_and_calls_are_no_literals(code):
    assert kinds_and_texts(code) == []
    assert [k for k in kinds_and_texts("token = response.json()") if k[0] == "literal"] == []


def test_fixed_patterns_stay_whatever_the_lexer_adds():
    draw = random.Random(3)
    parts = ["password", "Token", "api_key", "'", '"', " ", "=", ":", "abc.D-9", "AKIA" + "Z9" * 8, HEX_VALUE, "\n", "é", "(", "x" * 30]
    for _ in range(500):
        text = "".join(draw.choices(parts, k=12))
        base = [("assign", m[0]) for m in secrets.ASSIGN.finditer(text) if len(m[2]) > 5]
        base += [("access", m[0]) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        base += [("hex", m[0]) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(base) == sorted(k for k in kinds_and_texts(text) if k[0] != "literal")


@pytest.mark.parametrize("unit", ["a:", "a1:b2:", "token{0}=v{0}x&", "token:", "a:b|", "password=a+", "x['", "a:b<"])
def test_time_grows_with_the_text_alone(unit):
    start = time.process_time()
    secrets.find_spans("".join(unit.replace("{0}", str(i)) for i in range(400_000 // len(unit))))
    assert time.process_time() - start < 10


def test_keys_below_a_telling_name_are_no_values():
    assert kinds_and_texts('credentials = {"User-name1": 5}\ncredentials:\n  User-name1: 5\n') == []
    assert ("literal", "QWxhZGRpbjpv1=") in kinds_and_texts("token: QWxhZGRpbjpv1=\n")


def test_secrets_of_odd_documents(spark):
    docs = frame(spark, [*odd_rows(), (30, "é token=" + HEX_VALUE)])
    found = secrets.find_secrets(docs).collect()
    assert len(found) == docs.count()
    assert [tuple(f) for r in found if r["doc_id"] == 30 for f in r["findings"]] == [("assign", 2, 32), ("hex", 8, 32), ("literal", 8, 32)]


def test_pieces_equal_the_library_and_round_trip(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    draw = random.Random(4)
    rows = [(i, t) for i, (_, t) in enumerate(odd_rows())]
    rows += [(100 + i, "".join(draw.choices("ab the▁ er  \n①é日ß0.=", k=draw.randint(0, 80)))) for i in range(300)]
    rows += [(500, " " * 77), (501, "a" * 3000), (502, "<s> </s>"), (503, "\x00﻿")]
    found = {r["doc_id"]: r for r in sentencepiece_bpe.encode_documents(frame(spark, rows), piece_model()).collect()}
    for doc_id, text in rows:
        ids = library.encode(text or "")
        assert found[doc_id]["token_ids"] == ids and found[doc_id]["n_tokens"] == len(ids)
        assert found[doc_id]["decoded"] == library.decode(ids)


def test_encoding_many_different_words_takes_bounded_memory():
    # Made-up words, all different, so that none is encoded once for several places.
    draw = random.Random(3)
    texts = [" ".join("".join(draw.choices("etaoinshrdlu", k=8)) for _ in range(700)) for _ in range(1000)]
    model, batch = piece_model(), pa.record_batch([pa.array(texts)], names=["text"])
    tracemalloc.start()
    try:
        for _, part in text_slices([batch], "text", sentencepiece_bpe._SLICE_BYTES):
            model.decode(*model.encode(part))
        assert tracemalloc.get_traced_memory()[1] < 300 << 20
    finally:
        tracemalloc.stop()


def test_long_words_merge_as_the_library_does(monkeypatch):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model, draw = piece_model(), random.Random(6)
    pieces = [library.id_to_piece(i).replace("▁", "") for i in range(300, 32_000)]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 90))) for _ in range(200)]
    texts += ["".join(draw.choices("etaoins", k=400)) for _ in range(50)] + ["th" * 900, "a" * 901, "".join(draw.choices(string.ascii_letters + "+/01", k=200_000))]
    for long_word in (2, 200):
        monkeypatch.setattr(sentencepiece_bpe, "_LONG_WORD", long_word)
        ids, offsets = model.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == library.encode(texts)


@pytest.mark.parametrize("rows_per_range", [10, 100_000])
def test_shards_are_even_gapless_and_keep_copies_together(spark, rows_per_range):
    rows = [(i, prose(i // 2, 30 + i % 50)) if i % 4 < 2 else (i, "same text of a large group") for i in range(3000)]
    records = frame(spark, rows).selectExpr("doc_id", "text", "length(text) + 1 as bytes", "shard")
    from pyspark.sql import functions as F

    placed = sharding.assign_shards(
        records, 8, size=F.col("bytes"), group=F.xxhash64("text"), tie=F.xxhash64("doc_id"), rows_per_range=rows_per_range
    ).toPandas()
    assert sorted(placed.doc_id) == list(range(3000))
    sums = placed.groupby("shard").bytes.sum()
    assert len(sums) == 8 and sums.max() - sums.min() < 0.02 * sums.mean()
    for _, slots in placed.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_shards_of_odd_and_empty_tables(spark):
    placed = sharding.shard_documents(frame(spark, odd_rows()), 4).collect()
    assert len(placed) == len(odd_rows()) and {r["shard"] for r in placed} <= set(range(4))
    assert sharding.shard_documents(frame(spark, []), 4).count() == 0


def test_written_shards_hold_every_document(spark, out_dir):
    docs = frame(spark, [(i, prose(i, 20)) for i in range(50)])
    sharding.write_shards(docs, f"{out_dir}/shards", 4)
    back = spark.read.parquet(f"{out_dir}/shards")
    assert sorted(r["doc_id"] for r in back.collect()) == list(range(50))


def contained(item, text):
    words = ["".join(c for c in w.lower() if c.isalnum()) for w in (text or "").split()]
    plain = ["".join(c for c in w.lower() if c.isalnum()) for w in (item or "").split()]
    words, plain = [w for w in words if w], [w for w in plain if w]
    width = min(5, len(plain))
    cut = lambda w: {tuple(w[i : i + width]) for i in range(len(w) - width + 1)}
    return width and len(cut(plain) & cut(words)) >= 0.8 * len(cut(plain)) - 1e-9


def test_benchmark_items_match_brute_force(spark):
    items = [(1, prose(2, 40)), (2, prose(50, 30)), (3, "word"), (4, None), (5, ""), (None, "two, words!"), (6, prose(51, 12)), (6, prose(51, 12))]
    second, sixth = items[1][1].split(), items[6][1].split()
    rows = [*odd_rows(), (50, prose(8, 9000) + " " + items[1][1].upper())]
    rows += [(60 + i, " ".join([*second[: 30 - i], prose(90, 50)])) for i in range(12)]
    rows += [(80 + i, " ".join([*sixth[:i], "changed", *sixth[i + 1 :]])) for i in range(12)]
    table = spark.createDataFrame(items, "item_id long, text string")
    docs = frame(spark, rows)
    found = sorted(str((r["doc_id"], r["item_id"])) for r in decontamination.find_items(docs, table).collect())
    assert found == sorted(str((d, i)) for d, t in rows for i, item in items if contained(item, t))
    clean = decontamination.drop_contaminated(docs, table)
    assert clean.columns == docs.columns
    assert clean.count() == sum(not any(contained(item, t) for _, item in items) for _, t in rows)
    assert decontamination.drop_contaminated(docs, table.limit(0)).count() == len(rows)


def test_a_stem_common_to_all_items_brings_no_pairs(spark):
    stem = prose(1, 12)
    items = [(i, f"{stem} {prose(100 + i, 12)}") for i in range(600)]
    block = decontamination._Items(items, decontamination.THRESHOLD)
    common = set(decontamination.shingle_hashes(decontamination.hash_words(stem.split()), 5).tolist())
    assert not any(set(part.hashes.tolist()) & common for part in block.partitions[5])
    docs = [(i, f"{stem} {prose(5000 + i, 40)}") for i in range(600)] + [(900, f"x {items[7][1]}")]
    found = decontamination.find_items(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(900, 7)]


@pytest.mark.parametrize("kind, name", [("int", None), ("string", "a-1"), ("int", 7)])
def test_items_keep_their_kind_of_id(spark, kind, name):
    table = spark.createDataFrame([(name, "two words")], f"item_id {kind}, text string")
    found = decontamination.find_items(frame(spark, odd_rows()), table)
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(10, name)]
    assert dict(found.dtypes)["item_id"] == kind


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(2)
    scores, moves = rng.normal(size=(6, 2)), rng.normal(size=(2, 2))
    starts = np.array([True, False, False, False, True, False])
    weights = {}
    for path in np.ndindex(*[2] * 6):
        total = sum(scores[t, s] for t, s in enumerate(path))
        total += sum(moves[path[t - 1], path[t]] for t in range(1, 6) if not starts[t])
        weights[path] = np.exp(total)
    want = np.array([[sum(w for p, w in weights.items() if p[t] == s) for s in (0, 1)] for t in range(6)]) / sum(weights.values())
    for block in (2, 512):
        language_id._BLOCK, before = block, language_id._BLOCK
        try:
            assert np.allclose(language_id.marginals(scores, starts, moves)[0], want, atol=1e-6)
        finally:
            language_id._BLOCK = before


def test_languages_of_words_and_documents(spark):
    rows = [(i, prose(i, 60, "abcde"), "aa") if i % 2 else (i, prose(i, 60, "efghi"), "bb") for i in range(80)]
    model = language_id.train(frame(spark, rows))
    held_out = [(100, prose(200, 80, "abcde")), (101, prose(201, 80, "efghi")), (102, "12 3.4 !"), (103, None), (104, "")]
    found = {r["doc_id"]: r for r in language_id.identify(frame(spark, held_out), model).collect()}
    assert [found[i]["lang_pred"] for i in range(100, 105)] == ["aa", "bb", "und", "und", "und"]
    assert found[100]["score"] > 0.9 and found[103]["score"] == 0
    labelled, _ = model.label_words(pa.array([prose(300, 20, "abcde") + " " + prose(301, 20, "efghi")]))
    assert labelled[:20, 0].mean() > 0.9 and labelled[20:, 1].mean() > 0.9
    assert {r["doc_id"] for r in language_id.keep_identified(frame(spark, held_out), model).collect()} == {100, 101}
    unlabelled = language_id.train(frame(spark, [(1, "text")]))
    assert language_id.identify(frame(spark, held_out), unlabelled).first()["lang_pred"] == "und"


def test_toxicity_learns_words_and_stems(spark):
    # The "insults" are made-up words.
    rows = [(i, prose(i, 40) + (f" zoggu{prose(i, 1)} vlimp" if i % 5 == 0 else "")) for i in range(400)]
    examples = frame(spark, rows[:300]).selectExpr("doc_id", "text", "int(doc_id % 5 = 0) as toxic")
    tests = [*rows[300:], (900, None), (901, ""), (900, None)]
    found = toxicity.score_documents(frame(spark, tests), examples).collect()
    assert len(found) == len(tests)
    assert all(r["predicted"] == (r["doc_id"] % 5 == 0 and r["doc_id"] < 900) and 0 <= r["score"] <= 1 for r in found)
    assert all(r["evidence"] for r in found if r["predicted"])
    assert toxicity.score_documents(frame(spark, tests), examples.limit(0)).count() == len(tests)
    named = [f.withColumn("doc_id", f.doc_id.cast("string")) for f in (frame(spark, tests), examples)]
    assert {r["doc_id"]: r["score"] for r in toxicity.score_documents(*named).collect()} == {str(r["doc_id"]): r["score"] for r in found}


def test_toxic_terms_are_learned_from_texts_that_share_long_words():
    # The "insults" are made-up words.
    texts = [f"{prose(i, 40)} government international" + (" vlimp" if i % 5 == 0 else "") for i in range(100)]
    copied = prose(500, 60) + " zoggu"
    texts += [copied, copied, *(f"{copied} {prose(i, 3)}" for i in range(600, 610))]
    toxic = np.array([i % 5 == 0 or i >= 100 for i in range(len(texts))])
    assert toxicity.find_copies(texts).tolist() == [False] * 101 + [True] * 11
    terms = toxicity.choose_terms(texts, toxic)
    assert "vlimp" in terms and "zoggu" not in terms
    assert toxicity.find_copies(["", "!", "!", "one two", "One, two", "one"]).tolist() == [False, False, True, False, True, False]


def test_toxicity_uses_every_word_of_a_large_vocabulary(spark):
    # The "insults" are made-up words, 200 of them, each in three toxic examples.
    insults = [f"{a}{b}{c}{d}zz" for a in "kl" for b in "mn" for c in "stvwx" for d in "klmnpqrstv"]
    rows = [(i, prose(i, 20) + (f" {insults[i // 10 % 200]}" if i % 10 == 0 else "")) for i in range(6000)]
    examples = frame(spark, rows).selectExpr("doc_id", "text", "int(doc_id % 10 = 0) as toxic")
    found = toxicity.score_documents(frame(spark, [(i, f"{prose(20_000 + i, 20)} {w}") for i, w in enumerate(insults)]), examples)
    assert found.where("predicted = 1").count() == len(insults)


def test_neighbours_are_found_by_words_that_are_not_telling(spark):
    rows = [(i, prose(i, 30)) for i in range(40)]
    examples = frame(spark, rows).selectExpr("doc_id", "text", "int(doc_id = 7) as toxic")
    found = toxicity.score_documents(frame(spark, rows), examples).collect()
    assert all(r["evidence"][0] == r["doc_id"] for r in found)


@pytest.mark.parametrize("frequent", [0, 0.095, 1])
def test_nearest_examples_equal_exhaustive_search(monkeypatch, frequent):
    monkeypatch.setattr(toxicity, "_FREQUENT", frequent)
    rng = np.random.default_rng(6)
    dense = rng.poisson(0.1, size=(500, 30))
    text, term = np.nonzero(dense)
    counts = np.stack([text, term, dense[text, term]], axis=1)
    index = toxicity.build_index(list(range(500)), rng.random(500) < 0.3, counts, [str(i) for i in range(30)], (dense > 0).sum(0), 500)
    vectors = index.vectors(counts, 500)
    similar, nearest = index.nearest(vectors, 10)
    queries = np.zeros((500, 30), dtype=np.float32)
    queries[vectors.text, vectors.term] = vectors.weight
    whole = queries @ queries[index.ids].T
    assert np.allclose(similar, -np.sort(-whole, axis=1)[:, :10], atol=1e-4)
    assert np.allclose(np.take_along_axis(whole, nearest, axis=1), similar, atol=1e-4)


def test_resampling_prefers_text_like_the_target(spark):
    rows = [(i, prose(i, 50, "abcde")) if i % 4 else (i, prose(i, 50, "vwxyz") + " $$$") for i in range(400)] + [(900, None)]
    docs = frame(spark, rows)
    found = quality.resample(docs, docs.where("doc_id % 4 != 0 and doc_id < 200"), keep_share=0.75).collect()
    kept = {r["doc_id"] for r in found if r["kept"]}
    assert len(found) == 401 and len(kept) == 301
    assert sum(i % 4 == 0 for i in kept) < 10
    assert quality.resample(frame(spark, []), docs).count() == 0


def test_kth_largest_with_ties(spark):
    values = spark.range(30_000).selectExpr("double(id % 7) as v")
    assert [quality.kth_largest(values, "v", k) for k in (1, 4285, 4286, 30_000)] == [6.0, 6.0, 5.0, 0.0]
