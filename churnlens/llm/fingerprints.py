"""Document fingerprints that can be added and subtracted.

A fingerprint is the sum of one wide vector for each paragraph (line) of a
text, modulo powers of two. So it doesn't depend on the paragraphs' order, and
a paragraph is inserted or deleted by adding or subtracting its vector,
without the rest of the text. A paragraph's vector has two parts: 8 numbers of
64 bits from its hash, which tell apart texts with different paragraphs, and
256 numbers of 32 bits that count its byte sequences with random signs. The
angle between the second parts of two fingerprints estimates how much the texts
have in common, within about 0.06.

Null and empty texts are one empty paragraph. Repeated paragraphs count each
time. A null fingerprint makes the result of any operation null.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.llm.rows import text_slices

# Numbers of each part of a fingerprint.
EXACT, SHAPE = 8, 256
WIDTH = 8 * EXACT + 4 * SHAPE
# Length of the byte sequences whose counts give a paragraph's shape.
SPAN = 8
_NEWLINE = 10
_CHUNK = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _sequences(octets: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each place on, at most SPAN and at most ``left``."""
    words = octets.astype(np.uint64)
    for step in (1, 2, 4):
        words = words[:-step] | words[step:] << np.uint64(8 * step)
    unused = np.uint64(8) * (SPAN - np.minimum(left, SPAN)).astype(np.uint64)
    hashes = (words[: len(left)] << unused) * _MIX[0] + unused
    return (hashes ^ hashes >> np.uint64(32)) * _MIX[1]


def _shapes(flat: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Signed counts of the byte sequences inside each text's lines; the texts end with a newline at ``ends``."""
    total = np.zeros((len(ends), SHAPE), dtype=np.int64)
    padded = np.concatenate([flat, np.full(SPAN, _NEWLINE, dtype=np.uint8)])
    for at in range(0, len(flat), _CHUNK):
        size = min(_CHUNK, len(flat) - at)
        octets = padded[at : at + size + SPAN]
        breaks = np.append(np.flatnonzero(octets == _NEWLINE), len(octets))
        left = (np.repeat(breaks, np.diff(breaks, prepend=-1)) - np.arange(len(octets) + 1))[:size]
        inside = np.flatnonzero(left)
        hashes = _sequences(octets, left)[inside]
        first, last = np.searchsorted(ends, [at, at + size - 1])
        text = np.repeat(np.arange(last - first + 1), np.diff(np.minimum(ends[first : last + 1] + 1, at + size), prepend=at))
        number = text[inside] * SHAPE + (hashes >> np.uint64(56)).astype(np.int64)
        signs = 1.0 - 2.0 * (hashes >> np.uint64(55) & np.uint64(1)).astype(np.float64)
        counts = np.bincount(number, signs, (last - first + 1) * SHAPE)
        total[first : last + 1] += counts.astype(np.int64).reshape(-1, SHAPE)
    return total


def _exact(lines: list[bytes], firsts: np.ndarray) -> np.ndarray:
    digests = b"".join(hashlib.blake2b(line, digest_size=8 * EXACT).digest() for line in lines)
    return np.add.reduceat(np.frombuffer(digests, dtype="<u8").reshape(-1, EXACT), firsts, axis=0)


def _packed(exact: np.ndarray, shape: np.ndarray) -> pa.Array:
    whole = np.hstack([exact.astype("<u8").view(np.uint8), shape.astype("<u4").view(np.uint8)])
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(WIDTH), len(whole), [None, pa.py_buffer(whole.tobytes())])


def _unpacked(prints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Both parts of each fingerprint; zeros where it is null."""
    whole = np.frombuffer(b"".join(p or bytes(WIDTH) for p in prints.to_pylist()), dtype=np.uint8).reshape(-1, WIDTH)
    return np.ascontiguousarray(whole[:, : 8 * EXACT]).view("<u8"), np.ascontiguousarray(whole[:, 8 * EXACT :]).view("<u4")


def of_texts(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text."""
    found = []
    for _, part in text_slices([pa.RecordBatch.from_arrays([texts], names=["text"])], "text"):
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part), "\n")[0].as_py().encode()
        ends = np.cumsum(np.asarray(pc.binary_length(part), dtype=np.int64) + 1) - 1
        flat = np.frombuffer(joined + b"\n", dtype=np.uint8)
        breaks = np.flatnonzero(flat == _NEWLINE)
        firsts = np.concatenate([[0], np.searchsorted(breaks, ends[:-1]) + 1])
        found.append(_packed(_exact(joined.split(b"\n"), firsts), _shapes(flat, ends)).cast(pa.binary()))
    return pa.chunked_array(found, pa.binary()).combine_chunks()


def _sums(left: pa.Array, right: pa.Array, sign: int) -> pa.Array:
    (exact, shape), (exact2, shape2) = _unpacked(left), _unpacked(right)
    joined = _packed(exact + exact2, shape + shape2) if sign > 0 else _packed(exact - exact2, shape - shape2)
    return pc.if_else(pc.and_(left.is_valid(), right.is_valid()), joined.cast(pa.binary()), pa.scalar(None, pa.binary()))


def _likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    (exact, shape), (exact2, shape2) = _unpacked(left), _unpacked(right)
    a, b = (s.view("<i4").astype(np.float64) for s in (shape, shape2))
    size = (a * a + b * b).sum(axis=1)
    alike = np.clip(2 * (a * b).sum(axis=1) / np.maximum(size, 1), 0, 1)
    alike[(exact == exact2).all(axis=1)] = 1.0
    return pc.if_else(pc.and_(left.is_valid(), right.is_valid()), pa.array(alike), pa.scalar(None, pa.float64()))


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text, as binary; two are equal when the texts have the same lines in any order."""

    @F.arrow_udf("binary")
    def prints(texts: pa.Array) -> pa.Array:
        return of_texts(texts)

    return prints(text)


def insert(whole: Column | str, part: Column | str) -> Column:
    """The fingerprint after the paragraphs of ``part`` (a fingerprint) are added."""

    @F.arrow_udf("binary")
    def added(left: pa.Array, right: pa.Array) -> pa.Array:
        return _sums(left, right, 1)

    return added(whole, part)


def delete(whole: Column | str, part: Column | str) -> Column:
    """The fingerprint after the paragraphs of ``part`` (a fingerprint) are taken out."""

    @F.arrow_udf("binary")
    def removed(left: pa.Array, right: pa.Array) -> pa.Array:
        return _sums(left, right, -1)

    return removed(whole, part)


def likeness(left: Column | str, right: Column | str) -> Column:
    """How much two fingerprinted texts have in common: near 0 for unrelated texts, 1 for the same lines."""

    @F.arrow_udf("double")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        return _likeness(a, b)

    return alike(left, right)
