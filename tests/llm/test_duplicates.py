"""Exact duplicates, near duplicates, components and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pytest
import xxhash

from churnlens.llm import components, exact_dedup, simhash, suffix_dedup
from churnlens.llm.components import connected_components, joining_links
from churnlens.session import materialize
from tests.llm.corpus import frame, odd_rows, prose


def lower_ascii(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_duplicates_match_brute_force(spark):
    rows = odd_rows()
    found = exact_dedup.label_duplicates(frame(spark, rows)).collect()
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(lower_ascii(text), []).append(doc_id)
    want = []
    for doc_id, text in rows:
        ids = groups[lower_ascii(text)]
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(lower_ascii(text).encode()).hexdigest()
        want.append((doc_id, keep, len(ids), doc_id == keep, digest))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_exact_duplicates_keep_one_row_of_each_text(spark):
    docs = frame(spark, odd_rows())
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [lower_ascii(r["text"]) for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({lower_ascii(t) for _, t in odd_rows()})


def fingerprint(text):
    words = [w for w in lower_ascii(text).replace("\n", " ").replace("\t", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    rows = [(i, t) for i, t in odd_rows() if i is not None]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(frame(spark, rows)).collect()}
    prints = {i: fingerprint(t) for i, t in rows}
    component = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.permutations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                component[a] = min(component[a], component[b])
    assert {i: r["fingerprint"] % (1 << 64) for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == component


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_are_all_pairs_within_the_distance(spark, max_bits):
    bases = [xxhash.xxh64_intdigest(str(i)) for i in range(6)]
    values = {b ^ sum(1 << x for x in flips) for b in bases for k in range(5) for flips in [range(k * 7, k * 7 + k), range(60, 60 + min(k, 4)), (0, 63)[:k]]}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "value long"), max_bits).collect()
    want = {(min(a, b), max(a, b)) for a, b in itertools.combinations(signed, 2) if ((a ^ b) % (1 << 64)).bit_count() <= max_bits}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_links_are_found_without_a_broadcast(spark, capsys):
    simhash.linked_fingerprints(spark.range(1000).toDF("fingerprint")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_keep_one_document_of_each_group(spark):
    docs = frame(spark, odd_rows())
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    prints = [fingerprint(r["text"]) for r in kept.collect()]
    assert all((a ^ b).bit_count() > 3 for a, b in itertools.combinations(prints, 2))


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (7, 7)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 51: 50}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_send_no_table_through_the_driver(spark, monkeypatch, capsys):
    def explained(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(simhash, "materialize", explained)
    monkeypatch.setattr(components, "materialize", explained)
    rows = [(i, prose(i // 3, 60) + " end" * (i % 3)) for i in range(30)]
    simhash.near_duplicates(frame(spark, rows)).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") >= 6 and "Broadcast" not in plans


def test_links_inside_a_dense_group_are_dropped(spark):
    links = [(a, b) for group in (0, 100) for a, b in itertools.combinations(range(group, group + 60), 2)] + [(7, 7), (3, 200)]
    table = spark.createDataFrame(links, "a long, b long").repartition(3)
    left = joining_links(table)
    assert left.count() <= 3 * 121
    assert sorted(connected_components(left).collect()) == sorted(connected_components(table).collect())


def test_windows_that_recur_after_a_few_bytes():
    texts = [b"", b"x" * 300, b"x" * 99, b"x" * 100, b"", b"abc" * 50 + b"cab" * 50, b"0123456789abcdef" * 9, b"0123456789abcdefg" * 9, b"q", b""]
    octets, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
    want = [
        any(t[i : i + 100] == t[i - p : i - p + 100] for p in range(1, min(i, 16) + 1)) and i + 100 <= len(t)
        for t in texts for i in range(len(t))
    ]
    assert suffix_dedup.recurring_windows(octets, ends).tolist() == want
    blank = np.full(1 << 20, 32, np.uint8)
    assert len(suffix_dedup.cut_segments(blank, np.array([len(blank)]))[0]) == 1


@pytest.mark.parametrize("crowd", [1, 1000])
def test_repeated_passages_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(suffix_dedup, "_CROWD", crowd)
    rows = [r for i, r in enumerate(odd_rows()) if r[0] not in (None, 13) and r not in odd_rows()[:i]]
    rows += [(20 + i, prose(30 + i, 10) + prose(2, 40)[i : 200 - i] + prose(60 + i, 10)) for i in range(12)] + [(40, "é" * 150)]
    rows += [(41, prose(90, 20) + "-" * 400 + prose(91, 20)), (42, prose(92, 20) + "-" * 250 + prose(91, 20)), (43, "ab " * 90 + prose(93, 9))]
    found = {r["doc_id"]: r for r in suffix_dedup.remove_repeats(frame(spark, rows)).collect()}
    seen = set()
    for doc_id, text in sorted(rows):
        octets = (text or "").encode()
        gone = set()
        for i in range(len(octets) - 99):
            window = octets[i : i + 100]
            if window in seen:
                gone.update(range(i, i + 100))
            seen.add(window)
        result = found.pop(doc_id)
        assert bytes(result["kept"]) == bytes(b for i, b in enumerate(octets) if i not in gone)
        assert (result["n_bytes"], result["n_removed"]) == (len(octets), len(gone))
        assert result["n_spans"] == sum(i - 1 not in gone for i in gone)
    assert not found


def test_a_line_common_to_many_texts_is_not_compared_in_one_task(spark, monkeypatch):
    compare = suffix_dedup._repeats

    def bounded(group):
        assert len(group) <= 1000
        return compare(group)

    monkeypatch.setattr(suffix_dedup, "_repeats", bounded)
    line = prose(2, 40)
    rows = [(i, f"{i:06d}{line}{i:06d}" + prose(i + 100, 30)) for i in range(1500)]
    found = suffix_dedup.remove_repeats(frame(spark, rows)).collect()
    assert len(found) == 1500 and all(len(line) <= r["n_removed"] <= len(line) + 10 for r in found if r["doc_id"])
    assert [r["n_removed"] for r in found if r["doc_id"] == 0] == [0]


def test_repeated_passages_of_rows_without_an_id_come_last(spark):
    passage, own = prose(2, 40), prose(8, 30)
    rows = [(None, passage + own), (5, passage), (5, passage), (None, None)]
    found = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in suffix_dedup.remove_repeats(frame(spark, rows)).collect())
    size = len(passage)
    assert found == [(0, 0, 0), (0, size + len(own), size), (5, size, 0), (5, size, 0)]


def test_merging_runs_keeps_order_and_shared_prefixes():
    runs = [sorted(prose(i * 9 + j, 3, "ab").encode() for j in range(9)) for i in range(5)] + [[]]
    coded = [dict(zip(("shared", "rest", "tails"), suffix_dedup.front_code(r))) for r in runs]
    merged = list(suffix_dedup.merge_runs(coded))
    assert [m[0] for m in merged] == sorted(s for r in runs for s in r)
    for (a, *_), (b, shared, *_) in zip(merged, merged[1:]):
        assert a[:shared] == b[:shared] and a[shared : shared + 1] != b[shared : shared + 1] or a == b


def test_empty_tables_give_empty_results(spark):
    empty = frame(spark, [])
    for job in (exact_dedup.label_duplicates, exact_dedup.drop_duplicates, simhash.near_duplicates, simhash.drop_near_duplicates, suffix_dedup.remove_repeats):
        assert job(empty).count() == 0
