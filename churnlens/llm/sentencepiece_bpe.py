"""SentencePiece byte-pair encoding and decoding in vectorised merge rounds.

The distinct words of a slice of texts lie in one flat array of symbols. In
each round every word finds its lowest-ranked neighbouring pair and merges it,
all words at once, leftmost first; merged symbols are compacted away, and
finished words drop out, until no pair is left. Long words would need thousands of
such rounds over all their symbols; theirs take up one rank at a time and touch
only the places where its pairs lie. The ids of all texts are then gathered
from those of their words. Ids equal those of the sentencepiece
library for BPE models without text normalisation.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.llm.rows import text_slices

SPACE = "▁"
# Text encoded at a time; a worker needs several tens of times as much memory.
_SLICE_BYTES = 2 << 20
# Symbols from which on a word's pairs are merged rank by rank.
_LONG_WORD = 200
_NO_PAIR = np.iinfo(np.int64).max
_SLOT_BITS = 20


class _PairIndex:
    """Position of a key in a sorted array, by two hash tables; keys that clash in the first are in the second."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.tables: list[tuple[np.uint64, np.ndarray]] = []
        left = np.arange(len(keys))
        multipliers = np.random.default_rng(5)
        while len(left) or not self.tables:
            factor = np.uint64(multipliers.integers(1 << 62) * 2 + 1)
            slots = self._slots(keys[left], factor)
            table = np.zeros(1 << _SLOT_BITS, dtype=np.int32)
            table[slots] = left
            self.tables.append((factor, table))
            left = left[table[slots] != left]

    @staticmethod
    def _slots(keys: np.ndarray, factor: np.uint64) -> np.ndarray:
        return (keys.astype(np.uint64) * factor) >> np.uint64(64 - _SLOT_BITS)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, or any position whose key differs."""
        factor, table = self.tables[0]
        at = table[self._slots(keys, factor)]
        for factor, table in self.tables[1:]:
            missed = np.flatnonzero(self.keys[at] != keys)
            at[missed] = table[self._slots(keys[missed], factor)]
        return at


@dataclass
class PieceModel:
    """Pieces of a model, and the pairs of symbols that merge.

    Symbols are piece ids, then characters that occur only inside pieces, then
    one symbol for all other characters.
    """

    surfaces: list[bytes]
    byte_ids: np.ndarray
    characters: np.ndarray
    character_symbols: np.ndarray
    pairs: _PairIndex
    pair_ranks: np.ndarray
    pair_results: np.ndarray
    one_by_one: np.ndarray
    space_id: int
    longest_space: int
    unknown_id: int

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file with byte fallback from a path the driver can open."""
        source = sentencepiece.SentencePieceProcessor(model_file=path)
        size = source.get_piece_size()
        pieces = [source.id_to_piece(i) for i in range(size)]
        in_bytes = [i for i in range(size) if source.is_byte(i)]
        if len(in_bytes) != 256:
            raise ValueError("the model has no byte fallback")
        hidden = [source.is_control(i) or source.is_unknown(i) for i in range(size)]
        plain = [i for i in range(size) if not hidden[i] and not source.is_byte(i)]
        symbols = {pieces[i]: i for i in plain}
        rank_of = {pieces[i]: -source.get_score(i) for i in plain}
        for c in sorted({c for i in plain for c in pieces[i]} - symbols.keys()):
            symbols[c] = size + len(symbols) - len(plain)
        base = size + len(symbols) - len(plain) + 1
        order = {r: n for n, r in enumerate(sorted(set(rank_of.values())))}
        pairs, one_by_one = [], np.zeros(base, dtype=bool)
        for i in plain:
            rank = rank_of[pieces[i]]
            for cut in range(1, len(pieces[i])):
                left, right = pieces[i][:cut], pieces[i][cut:]
                if left in symbols and right in symbols:
                    pairs.append((symbols[left] * base + symbols[right], order[rank], i))
                for part in (left, right):
                    # Merging this part can open a pair that comes first, so its copies must wait.
                    if len(part) > 1 and part in rank_of and rank_of[part] >= rank:
                        one_by_one[symbols[part]] = True
        pairs.sort()
        keys, ranks, results = (np.array(c, dtype=np.int64) for c in zip(*pairs))
        letters = sorted(c for c in symbols if len(c) == 1)
        surfaces = [b"" if hidden[i] else pieces[i].replace(SPACE, " ").encode() for i in range(size)]
        for value, i in enumerate(in_bytes):
            surfaces[i] = bytes([value])
        surfaces[source.unk_id()] = " ⁇ ".encode()
        return cls(
            surfaces, np.array(in_bytes), np.array([ord(c) for c in letters], dtype=np.uint32),
            np.array([symbols[c] for c in letters]), _PairIndex(keys), ranks, results, one_by_one,
            symbols[SPACE], max(len(p) for p in rank_of if not p.strip(SPACE)), source.unk_id(),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; _NO_PAIR where it doesn't merge."""
        key = left * len(self.one_by_one) + right
        at = self.pairs.find(key)
        return np.where(self.pairs.keys[at] == key, self.pair_ranks[at], _NO_PAIR), self.pair_results[at]

    def _merged_by_rank(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``_merged``, for long words: each round merges the pairs of one rank, found by their places."""
        size = len(symbols)
        after, before = np.arange(1, size + 1), np.arange(-1, size)
        # A last symbol that pairs with nothing.
        symbols, word = np.append(symbols, len(self.one_by_one) - 1), np.append(word, -1)
        rank = np.full(size + 1, _NO_PAIR)
        places: dict[int, list[np.ndarray]] = {}
        open_ranks: list[int] = []

        def note(at: np.ndarray) -> None:
            """Find the pairs that begin at some places, and list the places by rank."""
            found, _ = self._ranks(symbols[at], symbols[after[at]])
            rank[at] = found = np.where(word[at] == word[after[at]], found, _NO_PAIR)
            order = np.argsort(found, kind="stable")
            order = order[: np.searchsorted(found[order], _NO_PAIR)]
            at, found = at[order], found[order]
            cuts = np.flatnonzero(np.append(True, found[1:] != found[:-1])).tolist() if len(at) else []
            for start, stop in zip(cuts, [*cuts[1:], len(at)]):
                value = int(found[start])
                if value not in places:
                    places[value] = []
                    heappush(open_ranks, value)
                places[value].append(at[start:stop])

        note(np.arange(size))
        while open_ranks:
            least = heappop(open_ranks)
            at = np.unique(np.concatenate(places.pop(least)))
            at = at[rank[at] == least]
            if not len(at):
                continue
            # Of overlapping pairs, every second one of a run merges.
            run, place = np.append(True, after[at[:-1]] != at[1:]), np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            right = after[at]
            _, result = self._ranks(symbols[at], symbols[right])
            beyond, ahead = after[right], before[at]
            if self.one_by_one[result].any():
                # A merge that opens a pair of no higher rank goes before the word's other merges.
                joined = np.append(False, beyond[:-1] == at[1:])
                left = np.where(joined, np.roll(result, 1), symbols[ahead])
                opens = (self._ranks(left, result)[0] <= least) & (word[ahead] == word[at])
                opens |= (self._ranks(result, symbols[beyond])[0] <= least) & (word[beyond] == word[at])
                earlier = np.cumsum(opens) - opens
                first = np.append(True, word[at[1:]] != word[at[:-1]])
                waits = earlier > np.maximum.accumulate(np.where(first, earlier, 0))
                if waits.any():
                    places[least] = [at[waits]]
                    heappush(open_ranks, least)
                    at, right, result, beyond = at[~waits], right[~waits], result[~waits], beyond[~waits]
            symbols[at], symbols[right], rank[right] = result, -1, _NO_PAIR
            after[at], before[beyond] = beyond, at
            changed = np.concatenate([at, before[at]])
            note(np.unique(changed[changed >= 0]))
        stays = np.flatnonzero(symbols[:size] >= 0)
        return symbols[stays], word[stays]

    def _merged(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's symbols until no pair is left; ``word`` holds the word of each symbol, ascending."""
        base = len(self.one_by_one)
        done_symbols, done_word = [], []
        if len(word):
            long = np.bincount(word - word[0])[word - word[0]] >= _LONG_WORD
            if long.any():
                ids, owner = self._merged_by_rank(symbols[long], word[long])
                done_symbols.append(ids)
                done_word.append(owner)
                symbols, word = symbols[~long], word[~long]
        while len(symbols):
            key = symbols[:-1] * base + symbols[1:]
            at = self.pairs.find(key)
            hit = (self.pairs.keys[at] == key) & (word[:-1] == word[1:])
            rank = np.append(np.where(hit, self.pair_ranks[at], _NO_PAIR), _NO_PAIR)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(first, len(word)))
            least = np.repeat(np.minimum.reduceat(rank, first), sizes)
            chosen = np.flatnonzero((rank == least) & (rank != _NO_PAIR))
            # Of overlapping pairs, every second one of a run merges; some pieces merge only once a round.
            run = np.append(True, np.diff(chosen) > 1)
            place = np.arange(len(chosen))
            chosen = chosen[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            result = self.pair_results[at[chosen]]
            lead = np.append(True, word[chosen[1:]] != word[chosen[:-1]]) if len(chosen) else np.zeros(0, bool)
            waits = np.maximum.reduceat(self.one_by_one[result], np.flatnonzero(lead)) if len(chosen) else lead
            merges = lead | ~np.repeat(waits, np.diff(np.append(np.flatnonzero(lead), len(chosen))))
            chosen, result = chosen[merges], result[merges]

            symbols = symbols.copy()
            symbols[chosen] = result
            stays = np.ones(len(symbols), dtype=bool)
            stays[chosen + 1] = False
            finished = least == _NO_PAIR
            done_symbols.append(symbols[finished])
            done_word.append(word[finished])
            stays &= ~finished
            symbols, word = symbols[stays], word[stays]
        if not done_symbols:
            return symbols, word
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_word)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, flat, and each word's offsets into them."""
        text = "".join(words)
        points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        at = np.minimum(np.searchsorted(self.characters, points), len(self.characters) - 1)
        other = len(self.one_by_one) - 1
        symbols = np.where(self.characters[at] == points, self.character_symbols[at], other)
        # Characters that no piece holds are kept apart by position, to be spelled in bytes afterwards.
        unknown = iter(points[symbols == other].tolist())
        ids, word = self._merged(symbols, word)
        loose = np.flatnonzero(ids >= len(self.surfaces))
        if len(loose):
            inner = {s: chr(c) for s, c in zip(self.character_symbols.tolist(), self.characters.tolist())}
            spelled = [
                (chr(next(unknown)) if s == other else inner[s]).encode() for s in ids[loose].tolist()
            ]
            copies = np.ones(len(ids), dtype=np.int64)
            copies[loose] = [len(b) for b in spelled]
            wide, word = np.repeat(ids, copies), np.repeat(word, copies)
            wide[wide >= len(self.surfaces)] = self.byte_ids[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
            ids = wide
        return ids, np.searchsorted(word, np.arange(len(words) + 1))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, flat, and each text's offsets into them; an empty text has none."""
        listed = pc.split_pattern(pc.replace_substring(texts, SPACE, " "), " ")
        bounds = np.asarray(listed.offsets, dtype=np.int64)
        encoded = listed.flatten().dictionary_encode()
        codes = np.asarray(encoded.indices, dtype=np.int64)
        # Every word follows a space: one in the text, or the one put before it.
        ids, offsets = self._encode_words([SPACE + w for w in encoded.dictionary.to_pylist()])
        sizes = np.diff(offsets)[codes]
        empty = np.asarray(pc.binary_length(texts)) == 0
        sizes[bounds[:-1][empty & (np.diff(bounds) > 0)]] = 0
        ends = np.cumsum(sizes)
        flat = ids[np.repeat(offsets[codes] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        return self._join_spaces(flat, np.append(0, ends)[bounds])

    def _join_spaces(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge spaces in a row, which merge after everything else and from the left."""
        lone = ids == self.space_id
        inside = lone[1:] & lone[:-1]
        inside[offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(ids))] - 1] = False
        if not inside.any():
            return ids, offsets
        after = np.append(False, inside)
        first = np.flatnonzero(lone & ~after & np.append(inside, False))
        lengths = np.diff(np.append(np.flatnonzero(~after), len(ids)))[np.searchsorted(np.flatnonzero(~after), first)]
        # A longest piece of spaces takes part in no merge, so a run falls into such pieces and a rest.
        whole, rest = lengths // self.longest_space, lengths % self.longest_space
        runs = np.arange(self.longest_space + 1)
        pieces, word = self._merged(np.full(runs.sum(), self.space_id), np.repeat(runs, runs))
        table = [pieces[word == n] for n in runs]
        stays = ~after
        parts = {int(f): np.concatenate([*[table[-1]] * int(w), table[int(r)]]) for f, w, r in zip(first, whole, rest)}
        copies = stays.astype(np.int64)
        copies[first] = [len(p) for p in parts.values()]
        wide = np.repeat(ids, copies)
        ends = np.cumsum(copies)
        wide[np.concatenate([np.arange(ends[f] - copies[f], ends[f]) for f in first])] = np.concatenate(list(parts.values()))
        return wide, np.append(0, ends)[offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts of flat ids; bytes that form no character become U+FFFD each."""
        lead = offsets[:-1][np.diff(offsets) > 0]
        lead = lead[[self.surfaces[i][:1] == b" " and i != self.unknown_id and i not in self.byte_ids for i in ids[lead].tolist()]]
        pieces = pa.array(self.surfaces, pa.binary()).take(pa.array(ids))
        listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces)
        cut = np.zeros(len(offsets) - 1, dtype=bool)
        cut[np.searchsorted(offsets, lead, "right") - 1] = True
        joined = pc.binary_join(listed, b"").to_pylist()
        return pa.array([_characters(b[1:] if c else b) for b, c in zip(joined, cut.tolist())], pa.string())


def _characters(octets: bytes) -> str:
    try:
        return octets.decode()
    except UnicodeDecodeError:
        return octets.decode(errors="surrogateescape").encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def join_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each text's ids in decimal, joined by commas."""
    listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pc.cast(pa.array(ids), pa.string()))
    return pc.binary_join(listed, ",")


def encode_documents(
    docs: DataFrame, model: PieceModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Id, ids (array), n_tokens and decoded text of every document, repeated rows included.

    Null and empty texts have no ids and decode to the empty text.
    """
    schema = T.StructType(
        [
            T.StructField("doc", docs.schema[id_column].dataType),
            T.StructField("token_ids", T.ArrayType(T.IntegerType())),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("decoded", T.StringType()),
        ]
    )

    def scan(batches):
        for rows, texts in text_slices(batches, "text", _SLICE_BYTES):
            ids, offsets = model.encode(texts)
            listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), listed, pa.array(np.diff(offsets)), model.decode(ids, offsets)], names=schema.names
            )

    narrow = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(scan, schema).withColumnRenamed("doc", id_column)
