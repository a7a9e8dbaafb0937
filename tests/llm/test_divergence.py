"""Differences between sources against a plain count over all words."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from churnlens.llm import divergence
from tests.llm.corpus import prose

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, min_docs, top):
    """Rows (text, lang, source) compared word by word."""
    lower = {c: c + 32 for c in range(65, 91)}
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [w.translate(lower) for w in WORD.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    found = set()
    for (lang, source), own in counts.items():
        kept = [w for w, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 2) // (total + 2 * len(kept)) for w in kept}

        p, whole = shares(own), shares(sum(groups.values(), Counter()))
        differ = lambda q, w: (p[w] - q[w]) ** 2 // (p[w] + q[w])
        pairs = [(sum(differ(q, w) for w in kept), s) for s, q in ((s, shares(c)) for s, c in groups.items() if s != source)]
        terms = [(differ(whole, w), w) for w in kept if own[w] and p[w] > whole[w]]
        for part, values, limit in (("pair", pairs, None), ("term", terms, top)):
            values.sort(key=lambda v: (-v[0], v[1].encode()))
            found |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(values[:limit])}
    return found


@pytest.mark.parametrize("block, band", [(1024, 32), (3, 2)])
def test_matches_a_plain_comparison(spark, monkeypatch, block, band):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    monkeypatch.setattr(divergence, "BAND_SOURCES", band)
    rows = [(prose(i, 3 + i % 40, "abC"[: 2 + i % 2]), "xy"[i % 2], f"s{i % 7}") for i in range(150)]
    rows += [(None, "x", "silent"), ("", None, None), ("a, É É é日 b2b", None, "s1"), ("a a A", "only", None), ("12", "x", None)] * 2
    rows += [(prose(1, 20_000, "ab"), "x", "s1"), ("a" * 100_000, "y", "s2")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    docs = docs.selectExpr("*", "1 as n", "2 as term", "3 as docs", "'k' as origin")
    found = [tuple(r) for r in divergence.compare_sources(docs, min_docs=2, top_terms=4).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows, 2, 4)


def test_empty_tables_and_single_sources(spark):
    docs = spark.createDataFrame([("a b", "x", "s")], "text string, lang string, source string")
    assert divergence.compare_sources(docs.limit(0)).count() == 0
    assert divergence.compare_sources(docs).count() == 0


def test_quadrants_price_the_same_as_cells():
    draw = np.random.default_rng(3)
    for rows, columns in ((1, 1), (2, 0), (5, 9), (9, 5), (33, 70)):
        held = draw.random((rows, columns)) < 0.1
        zero = draw.integers(1, 50, rows)
        prices = np.where(held, draw.integers(50, 10**9, (rows, columns)), zero[:, None])
        p, q = prices[:, None], prices[None]
        assert (divergence.pair_sums(prices, held, zero) == ((p - q) ** 2 // (p + q)).sum(axis=2)).all()
