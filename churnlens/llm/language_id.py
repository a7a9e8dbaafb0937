"""Language of every word, and so of every document, by a linear-chain conditional random field.

A word's score for each language is the sum of learned weights of its
character n-grams (with word ends marked, so they include prefixes and
suffixes) and of its entry in a lexicon of frequent training words. Learned
transitions between languages tie neighbouring words together, and the
forward-backward algorithm gives each word its language probabilities in
context, also where a text switches languages. A document's language is the
one with the largest share of its words.

The model is trained on whole labelled texts of a bounded, hash-chosen sample;
chains of texts in different languages teach it the switches. It is small
(about 2 MB a language) and travels to the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.llm.rows import doc_of_word, row_key, split_words, text_slices, without_rows

UNKNOWN = "und"
# Labelled texts of each language that the model learns from, about.
SAMPLE_PER_LANGUAGE = 120
_NGRAMS = (1, 2, 3, 4)
_TABLE = 1 << 16
_LEXICON = 5000
_ROUNDS = 25
_BLOCK = 512
_SLICE_BYTES = 4 << 20


def _letters_only(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words reduced to lower-case letters, the code of each word, text offsets; others are left out."""
    flat, offsets = split_words(texts)
    encoded = flat.dictionary_encode()
    words = pc.replace_substring_regex(pc.utf8_lower(encoded.dictionary), r"[^\p{L}]+", "")
    codes = np.asarray(encoded.indices, dtype=np.int64)
    full = (np.asarray(pc.binary_length(words)) > 0)[codes] if len(codes) else np.zeros(0, bool)
    return words, codes[full], np.concatenate([[0], np.cumsum(full)])[offsets]


def _features(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashed n-grams of each word, flat: one array for each length, the start of each word, its hash."""
    marked = pc.binary_join_element_wise("^", words, "$", "")
    points = np.frombuffer("".join(marked.to_pylist()).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    sizes = np.asarray(pc.utf8_length(marked), dtype=np.int64)
    ends = np.cumsum(sizes)
    starts, left = ends - sizes, np.repeat(ends, sizes) - np.arange(len(points))
    grams, rolled = [], np.zeros(len(points), dtype=np.uint64)
    for n in _NGRAMS:
        nxt = np.zeros(len(points), dtype=np.uint64)
        nxt[: len(points) - n + 1] = points[n - 1 :] if len(points) >= n else 0
        rolled = (rolled + nxt + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        rolled ^= rolled >> np.uint64(31)
        grams.append(np.where(left >= n, (rolled >> np.uint64(20)) % np.uint64(_TABLE), _TABLE).astype(np.int64))
    place = (points + np.uint64(7)) * (np.uint64(2) * (np.arange(len(points)) - np.repeat(starts, sizes)).astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    place ^= place >> np.uint64(32)
    return grams, starts, np.add.reduceat(place, starts) if len(starts) else place


@dataclass
class LanguageModel:
    """Learned weights; ``grams`` has a last row of zeros for positions without an n-gram."""

    languages: list[str]
    grams: np.ndarray
    lexicon: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Score of each word for each language."""
        scores = np.zeros((len(words), len(self.languages)), dtype=np.float32)
        if not len(words):
            return scores
        grams, starts, hashes = _features(words)
        for positions in grams:
            scores += np.add.reduceat(self.grams[positions], starts, axis=0)
        if len(self.lexicon):
            at = np.minimum(np.searchsorted(self.lexicon, hashes), len(self.lexicon) - 1)
            scores += np.where((self.lexicon[at] == hashes)[:, None], self.lexicon_weights[at], 0)
        return scores

    def label_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of every word with a letter, and each text's offsets into them."""
        words, codes, offsets = _letters_only(texts)
        starts = np.zeros(len(codes), dtype=bool)
        starts[offsets[:-1][np.diff(offsets) > 0]] = True
        return marginals(self.word_scores(words)[codes], starts, self.transitions)[0], offsets

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's language (-1 without a letter) and the share of its words in it."""
        labelled, offsets = self.label_words(texts)
        shares = np.zeros((len(texts), len(self.languages)))
        owner = doc_of_word(offsets)
        for i in range(len(self.languages)):
            shares[:, i] = np.bincount(owner, labelled[:, i], len(texts))
        counts = np.diff(offsets)
        best = shares.argmax(axis=1)
        score = np.clip(shares[np.arange(len(texts)), best] / np.maximum(counts, 1), 0, 1)
        return np.where(counts > 0, best, -1), np.where(counts > 0, score, 0.0)


def marginals(scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over a stream of chains.

    ``scores`` has a row for each word, ``starts`` marks the first word of each
    chain, ``transitions`` are log weights. Returns each word's language
    probabilities and the summed probabilities of each transition. The stream
    is cut into blocks worked on side by side: the product of a block's
    matrices carries the state over it, so the result is exact for chains of
    any length.
    """
    count, states = scores.shape
    if not count:
        return np.zeros((0, states)), np.zeros((states, states))
    length = min(_BLOCK, count)
    blocks = -(-count // length)
    local = np.ones((blocks * length, states))
    local[:count] = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
    fresh = np.ones(blocks * length, dtype=bool)
    fresh[:count] = starts
    fresh[0] = True
    local = local.reshape(blocks, length, states).transpose(1, 0, 2).copy()
    fresh = fresh.reshape(blocks, length).T.copy()
    step = np.exp(transitions)

    def forward(state: np.ndarray, t: int) -> np.ndarray:
        moved = np.where(fresh[t].reshape(-1, *[1] * (state.ndim - 1)), state.sum(-1, keepdims=True), state @ step)
        moved = moved * (local[t] if state.ndim == 2 else local[t][:, None])
        return moved / moved.sum(axis=tuple(range(1, state.ndim)), keepdims=True)

    carried = np.broadcast_to(np.eye(states), (blocks, states, states))
    for t in range(length):
        carried = forward(carried, t)
    enter = np.empty((blocks, states))
    leave = np.empty((blocks, states))
    enter[0], leave[-1] = 1 / states, 1
    for b in range(1, blocks):
        enter[b] = enter[b - 1] @ carried[b - 1]
        enter[b] /= enter[b].sum()
        back = blocks - 1 - b
        leave[back] = carried[back + 1] @ leave[back + 1]
        leave[back] /= leave[back].sum()

    ahead, state = np.empty_like(local), enter
    for t in range(length):
        state = ahead[t] = forward(state, t)
    pairs, state = np.zeros((states, states)), leave
    gamma = np.empty_like(local)
    for t in range(length - 1, -1, -1):
        both = ahead[t] * state
        gamma[t] = both / both.sum(axis=1, keepdims=True)
        seen = local[t] * state
        before = ahead[t - 1] if t else enter
        joint = before[:, :, None] * step * seen[:, None, :]
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        pairs += joint[~fresh[t]].sum(axis=0)
        state = np.where(fresh[t][:, None], 1.0, seen @ step.T)
        state /= state.sum(axis=1, keepdims=True)
    return gamma.transpose(1, 0, 2).reshape(-1, states)[:count], pairs


def fit(texts: list[str], labels: list[str], seed: int = 3) -> LanguageModel:
    """Train on whole labelled texts by gradient steps on the conditional likelihood."""
    languages = sorted(set(labels))
    order = np.random.default_rng(seed).permutation(len(texts))
    words, codes, offsets = _letters_only(pa.array([texts[i] for i in order], pa.string()))
    truth = np.repeat([languages.index(labels[i]) for i in order], np.diff(offsets)).astype(np.int64)
    model = LanguageModel(
        languages,
        np.zeros((_TABLE + 1, len(languages)), np.float32),
        np.zeros(0, np.uint64),
        np.zeros((0, len(languages)), np.float32),
        np.zeros((len(languages), len(languages))),
    )
    if len(languages) < 2 or not len(codes):
        return model
    # Eight texts in a row form a chain, so that switches between languages are seen.
    starts = np.zeros(len(codes), dtype=bool)
    starts[offsets[:-1:8][offsets[:-1:8] < len(codes)]] = True
    starts[0] = True
    grams, begins, hashes = _features(words)
    sizes = np.diff([*begins, len(grams[0])])
    frequent = np.argsort(-np.bincount(codes, minlength=len(words)), kind="stable")[:_LEXICON]
    model.lexicon = np.unique(hashes[frequent])
    model.lexicon_weights = np.zeros((len(model.lexicon), len(languages)), np.float32)
    at = np.minimum(np.searchsorted(model.lexicon, hashes), len(model.lexicon) - 1)
    listed = model.lexicon[at] == hashes
    follows = ~starts[1:]
    seen_pairs = np.zeros_like(model.transitions)
    np.add.at(seen_pairs, (truth[:-1][follows], truth[1:][follows]), 1)

    params = [model.grams, model.lexicon_weights, model.transitions]
    squares = [np.full(p.shape, 1e-8) for p in params]
    for _ in range(_ROUNDS):
        expected, pairs = marginals(model.word_scores(words)[codes], starts, model.transitions)
        expected[np.arange(len(codes)), truth] -= 1
        by_word = np.stack([np.bincount(codes, expected[:, i], len(words)) for i in range(len(languages))], 1)
        gram_step = np.zeros(model.grams.shape)
        spread = np.repeat(by_word, sizes, axis=0)
        for positions in grams:
            for i in range(len(languages)):
                gram_step[:, i] += np.bincount(positions, spread[:, i], _TABLE + 1)
        gram_step[_TABLE] = 0
        lexicon_step = np.stack(
            [np.bincount(at[listed], by_word[listed, i], len(model.lexicon)) for i in range(len(languages))], 1
        )
        for value, step, square in zip(params, [gram_step, lexicon_step, pairs - seen_pairs], squares):
            step = step + 0.1 * value
            square += step**2
            value -= (0.2 * step / np.sqrt(square)).astype(value.dtype)
    return model


def train(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Fit the model on about ``sample_per_language`` whole texts of each label, chosen by a hash of the id.

    Rows without a label or a text are left out.
    """
    known = labelled.where(F.col(label_column).isNotNull() & F.col(text_column).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(label_column).count().collect()}
    if not counts:
        return fit([], [])
    wanted = F.create_map(
        *[F.lit(x) for label, n in sorted(counts.items()) for x in (label, min(1e9, 1e9 * sample_per_language / n))]
    )
    rank = F.pmod(F.xxhash64(F.lit("language sample"), F.col(id_column)), F.lit(10**9))
    rows = known.where(rank < wanted[F.col(label_column)]).select(rank, text_column, label_column).collect()
    rows.sort(key=lambda r: (r[0], r[1]))
    return fit([r[1] for r in rows], [r[2] for r in rows])


def identify(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Id, lang_pred and score of every document, repeated rows included.

    ``score`` is the share of the document's words that belong to the
    language. A text that is null or has no letter is ``und`` with score 0.
    """
    schema = T.StructType(
        [
            T.StructField("doc", docs.schema[id_column].dataType),
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
    names = pa.array([*model.languages, UNKNOWN], pa.string())

    def scan(batches):
        for rows, texts in text_slices(batches, "text", _SLICE_BYTES):
            if model.languages:
                best, score = model.classify(texts)
            else:
                best, score = np.full(len(texts), -1), np.zeros(len(texts))
            picked = names.take(pa.array(np.where(best < 0, len(model.languages), best)))
            yield pa.RecordBatch.from_arrays([rows.column(0), picked, pa.array(score)], names=schema.names)

    narrow = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(scan, schema).withColumnRenamed("doc", id_column)


def keep_identified(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text", min_score: float = 0.3
) -> DataFrame:
    """The documents with a letter and a leading language (at least 30% of words); columns and repeated rows unchanged."""
    key = row_key(id_column, text_column)
    labelled = identify(docs.select(key.alias("key"), F.col(text_column).alias("text")), model, "key")
    rejected = labelled.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < min_score)).select("key").distinct()
    return without_rows(docs, rejected, key, once=False)
