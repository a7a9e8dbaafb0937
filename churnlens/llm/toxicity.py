"""Toxicity of documents from their nearest labelled examples.

Documents and examples are TF-IDF vectors over all their words. Words, and
word beginnings, that set toxic examples apart weigh more, the more telling
the heavier. The examples, a bounded sample, are held in an inverted index:
rare words have posting lists, which are added up for every document; for
words that many examples hold, the examples are cut into blocks with the
largest weight of each word, and a block is read only for documents it could
still give a nearer neighbour. So the neighbours are those of an exhaustive
search. They vote with a weight that grows as their distance shrinks, and
votes are turned into probabilities by what the same vote, leaving itself out,
said of the examples.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.llm.decontamination import SHINGLE_WORDS, hash_words, plain_words, shingle_hashes
from churnlens.llm.rows import doc_of_word, text_slices

# Labelled examples that are learned from at most, about.
MAX_EXAMPLES = 6000
NEIGHBOURS = 10
THRESHOLD = 0.7
_STEMS = (4, 5, 6)
_BLOCK = 64
_MIN_EXAMPLES = 3
_MIN_Z = 4.0
# Share of joint shingles from which two examples are copies.
_COPY_SHARE = 0.8
# Words in more than this share of the examples are held in blocks, not in posting lists.
_FREQUENT = 1 / 16
# Queries whose similarities are held at a time, and postings added up at a time.
_QUERIES = 512
_POSTINGS = 2_000_000


def word_terms(word: str) -> list[str]:
    """The word, and its beginnings marked by a star, for inflected and compound forms."""
    return [word, *(word[:n] + "*" for n in _STEMS if len(word) > n)]


def find_copies(texts: list[str]) -> np.ndarray:
    """Which texts equal an earlier one or agree with it in at least 0.8 of their joint five-word shingles.

    Texts that agree so far share one of their rarest shingles, as many as one
    of them may miss and one more, so only texts that do are compared.
    """
    words, codes, offsets = plain_words(pa.array(texts, pa.string()))
    hashed = hash_words(words)[codes]
    shingles = [np.unique(shingle_hashes(hashed[a:b], max(1, min(SHINGLE_WORDS, b - a)))) for a, b in zip(offsets, offsets[1:])]
    copied = np.zeros(len(texts), dtype=bool)
    _, place, count = np.unique(np.concatenate([np.zeros(0, np.uint64), *shingles]), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), dtype=np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    single = int((count == 1).sum())
    ends = np.cumsum([len(s) for s in shingles])
    seen: set[str] = set()
    holders: dict[int, list[np.ndarray]] = {}
    for i, (text, end) in enumerate(zip(texts, ends)):
        own = np.sort(rank[place[end - len(shingles[i]) : end]])
        rarest = own[: len(own) - math.ceil(_COPY_SHARE * len(own) - 1e-9) + 1]
        rarest = rarest[rarest >= single].tolist()
        near = {id(other): other for r in rarest for other in holders.get(r, ())}
        copied[i] = text in seen or any(_agree(own, other) for other in near.values())
        if not copied[i]:
            seen.add(text)
            for r in rarest:
                holders.setdefault(r, []).append(own)
    return copied


def _agree(a: np.ndarray, b: np.ndarray) -> bool:
    if min(len(a), len(b)) < _COPY_SHARE * max(len(a), len(b)) - 1e-9:
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common >= _COPY_SHARE * (len(a) + len(b) - common) - 1e-9


def choose_terms(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Terms whose share of toxic examples exceeds chance by several standard deviations, with that number squared.

    Copies and near copies among the examples count once, or every rare word
    of a much copied toxic text would look telling.
    """
    share = float(np.mean(toxic)) if len(toxic) else 0.0
    if not 0 < share < 1:
        return {}
    column = pa.array(texts, pa.string())
    terms = list({t for w in plain_words(column)[0] if w for t in word_terms(w)})
    number = {t: i for i, t in enumerate(terms)}
    held, among_toxic, once = np.zeros(len(terms)), np.zeros(len(terms)), ~find_copies(texts)
    for start in range(0, len(texts), _QUERIES):
        text, term, _ = term_counts(column.slice(start, _QUERIES), number).T
        for count, counted in ((held, once), (among_toxic, once & toxic)):
            count += np.bincount(term[counted[start + text]], minlength=len(terms))
    z = (among_toxic - held * share) / np.sqrt(np.maximum(held, 1) * share * (1 - share))
    return {terms[i]: float(z[i]) ** 2 for i in np.flatnonzero((held >= _MIN_EXAMPLES) & (z >= _MIN_Z))}


def term_counts(texts: pa.Array, terms: dict[str, int]) -> np.ndarray:
    """Rows of (text, term, count), sorted; words that are no term get numbers of their own behind the terms."""
    words, codes, offsets = plain_words(texts)
    if not len(codes):
        return np.zeros((0, 3), dtype=np.int64)
    beginnings = {t[: _STEMS[0]] for t in terms if t[-1] == "*"}
    own: dict[str, int] = {}
    places, found = [], []
    for i, word in enumerate(words):
        known = terms.get(word)
        places.append(i)
        found.append(own.setdefault(word, len(terms) + len(own)) if known is None else known)
        if word[: _STEMS[0]] in beginnings:
            stems = [terms[t] for t in word_terms(word)[1:] if t in terms]
            places += [i] * len(stems)
            found += stems
    word, term = np.array(places), np.array(found)
    first = np.searchsorted(word, np.arange(len(words) + 1))
    runs, start = np.diff(first)[codes], first[codes]
    found = term[_spread(start, runs)]
    text = np.repeat(doc_of_word(offsets), runs)
    width = len(terms) + len(own)
    key, count = np.unique(text * width + found, return_counts=True)
    return np.stack([key // width, key % width, count], axis=1)


def _spread(starts: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The places of all runs: ``runs[i]`` places from ``starts[i]`` on."""
    return np.repeat(starts - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())


@dataclass
class Vectors:
    """Sparse vectors of ``size`` texts: text, term and weight of every entry, sorted by text."""

    size: int
    text: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def part(self, start: int, stop: int) -> Vectors:
        a, b = np.searchsorted(self.text, [start, stop])
        return Vectors(min(stop, self.size) - start, self.text[a:b] - start, self.term[a:b], self.weight[a:b])


@dataclass
class ExampleIndex:
    """Labelled examples by term: posting lists of rare terms, blocks with their largest weights for frequent ones.

    ``weights`` holds a weight for each term and, last, that of a word no example has.
    """

    weights: np.ndarray
    ids: list
    toxic: np.ndarray
    first: np.ndarray
    holders: np.ndarray
    held: np.ndarray
    column: np.ndarray
    frequent: np.ndarray
    block_max: np.ndarray
    votes: np.ndarray
    rates: np.ndarray

    def vectors(self, counts: np.ndarray, texts: int) -> Vectors:
        """TF-IDF vectors of unit length; words no example has count for the length only."""
        return _vectors(self.weights, counts, texts)

    def _rare(self, queries: Vectors) -> np.ndarray:
        """What the terms with posting lists add to the similarity of each query and example."""
        total = np.zeros((queries.size, len(self.ids)), dtype=np.float32)
        runs = np.diff(self.first)[queries.term]
        some = np.flatnonzero(runs)
        runs, text, weight = runs[some], queries.text[some], queries.weight[some]
        start = self.first[queries.term[some]]
        part = np.cumsum(runs) // _POSTINGS
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(runs)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            at, low, high = _spread(start[a:b], runs[a:b]), text[a], text[b - 1] + 1
            pair = np.repeat((text[a:b] - low) * len(self.ids), runs[a:b]) + self.holders[at]
            added = np.bincount(pair, np.repeat(weight[a:b], runs[a:b]) * self.held[at], (high - low) * len(self.ids))
            total[low:high] += added.reshape(high - low, -1)
        return total

    def nearest(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Similarity and number of the k nearest examples of each query; of equal ones the first."""
        similar = np.full((queries.size, k), -1.0, dtype=np.float32)
        nearest = np.full((queries.size, k), -1, dtype=np.int64)
        if not len(self.ids) or not queries.size:
            return similar, nearest
        rare = self._rare(queries)
        dense = np.zeros((queries.size, len(self.frequent)), dtype=np.float32)
        column = self.column[queries.term]
        dense[queries.text[column >= 0], column[column >= 0]] = queries.weight[column >= 0]
        starts = np.arange(0, len(self.ids), _BLOCK)
        bounds = dense @ self.block_max + np.maximum.reduceat(rare, starts, axis=1)
        best = bounds.argmax(axis=1)
        for later in (False, True):
            for b, start in enumerate(starts):
                at = np.flatnonzero((best != b) & (bounds[:, b] >= similar[:, -1] - 1e-5) if later else best == b)
                if not len(at):
                    continue
                scores = np.round(dense[at] @ self.frequent[:, start : start + _BLOCK] + rare[at, start : start + _BLOCK], 5)
                nearer = scores.max(axis=1) >= similar[at, -1]
                at, scores = at[nearer], scores[nearer]
                numbers = np.broadcast_to(start + np.arange(scores.shape[1]), scores.shape)
                scores = np.concatenate([similar[at], scores], axis=1)
                numbers = np.concatenate([nearest[at], numbers], axis=1)
                order = np.lexsort((numbers, -scores))[:, :k]
                similar[at] = np.take_along_axis(scores, order, axis=1)
                nearest[at] = np.take_along_axis(numbers, order, axis=1)
        return similar, nearest

    def vote(self, similar: np.ndarray, nearest: np.ndarray) -> np.ndarray:
        """Share of toxic neighbours, nearer ones counting more; those without a common term don't vote."""
        weight = np.where((nearest >= 0) & (similar > 0), 1 / (1.05 - np.clip(similar, 0, 1)), 0)
        return (weight * self.toxic[nearest]).sum(axis=1) / np.maximum(weight.sum(axis=1), 1e-9)

    def probability(self, votes: np.ndarray) -> np.ndarray:
        return np.interp(votes, self.votes, self.rates)


def _vectors(weights: np.ndarray, counts: np.ndarray, texts: int) -> Vectors:
    text, term, count = counts.T
    terms = len(weights) - 1
    weight = (1 + np.log(count)) * weights[np.minimum(term, terms)]
    length = np.sqrt(np.bincount(text, weight**2, texts))
    known = term < terms
    return Vectors(texts, text[known], term[known], (weight / np.maximum(length[text], 1e-9))[known].astype(np.float32))


def _rising_rates(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The toxic share for each vote as a rising curve (pooling adjacent violators), a little smoothed."""
    pools: list[list[float]] = []
    for value in np.unique(np.round(votes, 2)):
        mine = toxic[np.round(votes, 2) == value]
        pools.append([value * len(mine), float(mine.sum()), float(len(mine))])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    share = float(toxic.mean())
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], (sums[:, 1] + share) / (sums[:, 2] + 1)


def build_index(
    ids: list, toxic: np.ndarray, counts: np.ndarray, terms: list[str], held: np.ndarray, total: int,
    telling: dict[str, float] | None = None,
) -> ExampleIndex:
    """Index the examples' term counts; ``held`` of ``total`` texts have each term, ``telling`` ones weigh as much more."""
    weights = np.log((total + 1) / (np.append(held, 0) + 1)) + 0.1
    weights[:-1] *= [(telling or {}).get(t, 1.0) for t in terms]
    found = _vectors(weights, counts, len(ids))
    # Examples with the same strongest term share blocks, which keeps the blocks' bounds tight.
    strongest = np.full(len(ids), -1)
    by_weight = np.argsort(found.weight, kind="stable")
    strongest[found.text[by_weight]] = found.term[by_weight]
    order = np.argsort(strongest, kind="stable")
    place = np.argsort(order)[found.text]
    by_text, by_term = np.lexsort((found.term, place)), np.lexsort((place, found.term))
    vectors = Vectors(len(ids), place[by_text], found.term[by_text], found.weight[by_text])

    holders = np.bincount(found.term, minlength=len(terms))
    often = holders > _FREQUENT * len(ids)
    column = np.where(often, np.cumsum(often) - 1, -1)
    frequent = np.zeros((int(often.sum()), len(ids)), dtype=np.float32)
    mine = often[found.term]
    frequent[column[found.term[mine]], place[mine]] = found.weight[mine]
    listed = by_term[~mine[by_term]]
    starts = np.arange(0, len(ids), _BLOCK)
    index = ExampleIndex(
        weights, [ids[i] for i in order], toxic[order].astype(np.float64),
        np.append(0, np.cumsum(np.where(often, 0, holders))), place[listed], found.weight[listed], column, frequent,
        np.maximum.reduceat(frequent, starts, axis=1) if len(ids) else frequent, np.array([0.0, 1.0]), np.array([0.0, 1.0]),
    )
    if len(ids) > 1 and len(terms):
        votes = []
        for start in range(0, len(ids), _QUERIES):
            similar, nearest = index.nearest(vectors.part(start, start + _QUERIES), NEIGHBOURS + 1)
            own = nearest == np.arange(start, start + len(nearest))[:, None]
            votes.append(index.vote(np.where(own, 0, similar), nearest))
        curve = _rising_rates(np.concatenate(votes), index.toxic)
        index = replace(index, votes=curve[0], rates=curve[1])
    return index


def score_documents(
    docs: DataFrame, examples: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic"
) -> DataFrame:
    """Id, score, predicted and evidence of every document, repeated rows included.

    ``examples`` holds the texts to learn from (an id of the documents' type,
    text and a 0/1 label; rows without a text or label are left out) and must be a bounded sample, see
    :func:`sample_examples`. ``score`` is the probability that the document is
    toxic, ``predicted`` is 1 from 0.7 on, and ``evidence`` lists the ids of
    the nearest examples that share a term with it. A text without any term,
    null and empty ones among them, gets the rate of examples like it.
    """
    rows = [
        tuple(r)
        for r in examples.where(F.col(label_column).isNotNull() & F.col(text_column).isNotNull())
        .select(id_column, text_column, label_column)
        .collect()
    ]
    rows.sort(key=lambda r: (r[1], str(r[0])))
    texts, toxic = [r[1] for r in rows], np.array([r[2] == 1 for r in rows], dtype=bool)
    telling = choose_terms(texts, toxic)
    column = pa.array(texts, pa.string())
    terms = sorted({w for w in plain_words(column)[0] if w} | set(telling))
    number = {t: i for i, t in enumerate(terms)}
    counts = term_counts(column, number)
    held = np.bincount(counts[:, 1], minlength=len(terms))
    index = build_index([r[0] for r in rows], toxic, counts, terms, held, len(rows), telling)

    id_type = docs.schema[id_column].dataType
    scored = T.StructType(
        [
            T.StructField("doc", id_type), T.StructField("score", T.DoubleType()),
            T.StructField("evidence", T.ArrayType(id_type)),
        ]
    )

    def score(batches):
        for batch, column in text_slices(batches, "text"):
            vectors = index.vectors(term_counts(column, number), len(column))
            for start in range(0, len(column), _QUERIES):
                similar, nearest = index.nearest(vectors.part(start, start + _QUERIES), NEIGHBOURS)
                chance = index.probability(index.vote(similar, nearest)) if index.ids else np.zeros(len(similar))
                evidence = [
                    [index.ids[n] for n, s in zip(numbers, near) if n >= 0 and s > 0]
                    for numbers, near in zip(nearest.tolist(), similar.tolist())
                ]
                ids = batch.column(0).slice(start, _QUERIES)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(chance, pa.float64()), pa.array(evidence, pa.list_(ids.type))], names=scored.names
                )

    narrow = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    return (
        narrow.mapInArrow(score, scored)
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
        .select(F.col("doc").alias(id_column), "score", "predicted", "evidence")
    )


def sample_examples(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "toxic", max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """About ``max_examples`` labelled documents, chosen by a hash of their id, with their label.

    The bounded list of chosen labels is sent to the documents; texts are not shuffled.
    """
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    share = min(1.0, max_examples / max(1, known.count()))
    rank = F.pmod(F.xxhash64(F.lit("toxicity examples"), F.col(id_column)), F.lit(10**9))
    chosen = known.where(rank < share * 10**9).select(id_column, label_column)
    own = [c for c in docs.columns if c.lower() != label_column.lower()]
    return docs.select(*[F.col(f"`{c}`") for c in own]).join(F.broadcast(chosen), id_column)
