"""Fingerprints of texts: equality of paragraphs in any order, insertion, deletion and likeness."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from churnlens.llm import fingerprints
from tests.llm.corpus import frame, odd_rows, prose


def test_equal_only_for_the_same_paragraphs(spark):
    texts = [t for _, t in odd_rows()] + ["a\nb\nb", "b\na\nb", "a\nb", "a\nb\n", "\na\nb", "ab", "a\nb\nb\n" * 3, "b\nb\na\n" * 3]
    docs = frame(spark, list(enumerate(texts))).withColumn("print", fingerprints.fingerprint("text"))
    found = {r["doc_id"]: bytes(r["print"]) for r in docs.select("doc_id", "print").collect()}
    assert len(found) == len(texts)
    for i, j in itertools.combinations(range(len(texts)), 2):
        same = sorted((texts[i] or "").split("\n")) == sorted((texts[j] or "").split("\n"))
        assert (found[i] == found[j]) == same


def test_paragraphs_are_inserted_and_deleted_without_the_rest(spark):
    old, gone, new = (prose(i, 50) for i in range(3))
    rows = spark.createDataFrame([(f"{old}\n{gone}", gone, f"{new}\n{new}", f"{new}\n{old}\n{new}"), (None, None, "x", "x")], "a string, b string, c string, d string")
    a, b, c, d = (fingerprints.fingerprint(name) for name in "abcd")
    changed = rows.select(fingerprints.insert(fingerprints.delete(a, b), c).alias("changed"), d.alias("whole"))
    assert all(r["changed"] == r["whole"] for r in changed.collect())
    assert rows.select(fingerprints.insert(a, F.lit(None).cast("binary"))).first()[0] is None


def test_likeness_follows_the_shared_part(spark):
    base = prose(1, 2000)
    cut = [base[: len(base) * k // 4] + prose(9, 2000)[: len(base) * (4 - k) // 4] for k in range(5)]
    rows = spark.createDataFrame([(base, t) for t in [*cut, None]], "a string, b string")
    found = [r[0] for r in rows.select(fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b"))).collect()]
    assert found[4] == 1 and found[5] == 0
    assert all(abs(value - k / 4) < 0.2 for k, value in enumerate(found[:5]))


def test_long_lines_do_not_depend_on_how_they_are_cut(spark, monkeypatch):
    import pyarrow as pa

    texts = pa.array([prose(i, 40 * i).replace("a", "\n") for i in range(6)])
    whole = fingerprints.of_texts(texts)
    monkeypatch.setattr(fingerprints, "_CHUNK", 11)
    assert fingerprints.of_texts(texts) == whole
    assert len(fingerprints.of_texts(texts.slice(0, 0))) == 0
