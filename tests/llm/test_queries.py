"""The corpus jobs over a folder of tables, with counts and digests worked out in plain Python."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece

from churnlens.llm import queries
from tests.llm.test_divergence import plain as plain_divergence
from tests.llm.test_duplicates import fingerprint, lower_ascii
from tests.llm.test_text_jobs import contained


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def docs(spark, source):
    return {r["doc_id"]: r for r in queries.read(spark, source, "documents").collect()}


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def by_id(found, docs):
    rows = {r["doc_id"]: r for r in found.collect()}
    assert rows.keys() == docs.keys() and found.count() == len(docs)
    return rows


def test_scan_secrets(spark, source, docs):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for doc_id, row in by_id(queries.scan_secrets(spark, source), docs).items():
        text = docs[doc_id]["text"] or ""
        kinds = [[m.span() for m in assign.finditer(text) if len(m[2]) >= 6]]
        kinds += [[m.span() for m in re.finditer(p, text) if m.end() - m.start() >= n] for p, n in (("AKIA[A-Z0-9]+", 20), ("[0-9a-f]+", 24))]
        spans = sorted((a, k, b) for k, found in enumerate(kinds) for a, b in found)
        listed = [f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in spans]
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [len(k) for k in kinds]
        assert row["base_sha256"] == sha(",".join(listed))
        assert [s for s in row["spans"].split(",") if s and not s.startswith("literal")] == listed


def test_score_toxicity(spark, source, docs):
    labels = {r["doc_id"]: r["toxic"] for r in queries.read(spark, source, "labels").collect()}
    rows = by_id(queries.score_toxicity(spark, source), docs)
    assert all(r["held_out"] == (fold(i, 3) == 1) and r["predicted"] == (r["score"] >= 0.7) and 0 <= r["score"] <= 1 for i, r in rows.items())
    held = [i for i, toxic in labels.items() if rows[i]["held_out"] and toxic == 0]
    assert sum(rows[i]["predicted"] for i in held) <= 0.1 * len(held)


def test_shard_documents(spark, source, docs):
    rows = by_id(queries.shard_documents(spark, source), docs)
    sizes, slots = Counter(), defaultdict(list)
    for doc_id, row in rows.items():
        octets = (docs[doc_id]["text"] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(octets) + 1, zlib.crc32(octets), "bytes", None)
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    assert set(sizes) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows.values())


def test_encode_documents(spark, source, docs):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))
    for doc_id, row in by_id(queries.encode_documents(spark, source), docs).items():
        ids = library.encode(docs[doc_id]["text"] or "")
        assert tuple(row)[1:] == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))


def test_near_duplicates(spark, source, docs):
    prints = {i: fingerprint(r["text"]) for i, r in docs.items()}
    component = {i: i for i in docs}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(docs, 2):
            if component[a] != component[b] and (prints[a] ^ prints[b]).bit_count() <= 3:
                component[a] = component[b] = min(component[a], component[b])
                changed = True
    rows = by_id(queries.near_duplicates(spark, source), docs)
    assert {i: tuple(r)[1:] for i, r in rows.items()} == {i: (f"{prints[i]:016x}", component[i]) for i in docs}


def test_remove_repeated_passages(spark, source, docs):
    rows, seen = by_id(queries.remove_repeated_passages(spark, source), docs), set()
    for doc_id in sorted(docs):
        octets, gone = (docs[doc_id]["text"] or "").encode(), set()
        for i in range(len(octets) - 99):
            if octets[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(octets[i : i + 100])
        kept = bytes(b for i, b in enumerate(octets) if i not in gone)
        assert tuple(rows[doc_id])[1:] == (len(octets), len(gone), sum(i - 1 not in gone for i in gone), sha(kept))


def test_identify_languages(spark, source, docs):
    known = {r["lang"] for r in docs.values()}
    rows = by_id(queries.identify_languages(spark, source), docs)
    for doc_id, row in rows.items():
        letters = any(c.isalpha() for c in docs[doc_id]["text"] or "")
        assert row["held_out"] == (fold(doc_id, 4) == 2) and 0 <= row["score"] <= 1
        assert row["lang_pred"] in known if letters else row["lang_pred"] == "und"
    held = [i for i, r in rows.items() if r["held_out"] and docs[i]["lang"]]
    assert sum(rows[i]["lang_pred"] == docs[i]["lang"] for i in held) >= 0.9 * len(held)


def test_select_quality(spark, source, docs):
    rows = by_id(queries.select_quality(spark, source), docs)
    assert 0 < sum(r["kept"] for r in rows.values()) < len(rows)


def test_find_benchmark_items(spark, source, docs):
    items = [(r["item_id"], r["text"]) for r in queries.read(spark, source, "benchmark").collect()]
    found = sorted((r["doc_id"], r["item_id"]) for r in queries.find_benchmark_items(spark, source).collect())
    assert found == sorted((i, item) for i, r in docs.items() for item, text in items if contained(text, r["text"]))


def test_label_exact_duplicates(spark, source, docs):
    groups = defaultdict(list)
    for doc_id, row in docs.items():
        groups[lower_ascii(row["text"])].append(doc_id)
    rows = by_id(queries.label_exact_duplicates(spark, source), docs)
    for text, ids in groups.items():
        assert all(tuple(rows[i])[1:] == (max(ids), len(ids), i == max(ids), sha(text)) for i in ids)


def test_compare_sources(spark, source, docs):
    found = {tuple(r) for r in queries.compare_sources(spark, source).collect()}
    assert found == plain_divergence([(r["text"], r["lang"], r["source"]) for r in docs.values()], 10, 10)
