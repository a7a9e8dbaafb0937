"""How the sources of a language differ in their words.

For every language the words of each source are counted, rare words aside, and
smoothed into shares in units of a billionth. Two sources differ by the sum of
``(p - q)^2 / (p + q)`` over all kept words, rounded down for each word, and a
source stands out from its language by the words with the largest such value.

The counts form a matrix of sources by words that is mostly zero. It is cut
into blocks of words, and each task lays a quadtree over its block: a quadrant
in which two sets of sources have no word at all is priced at once, as its
number of words times a value that only depends on the two sources; quadrants
that hold words are followed down to single cells, for all pairs of sources
together. Sources beyond a fixed number go to separate tasks in bands.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.rows import doc_of_word, split_words, text_slices
from churnlens.session import materialize

MIN_DOCS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
# Words and sources of one task's part of the matrix, about.
BLOCK_TERMS, BAND_SOURCES = 1024, 32

# What each byte becomes: letters stay, with A to Z lower-cased, and all other ASCII parts words.
_LETTERS = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower()], dtype=np.uint8)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-cased runs of letters in each text: one flat array and each text's offsets into it."""
    _, offsets, octets = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    letters = _LETTERS[np.frombuffer(octets or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]]
    parts = [None, pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(letters.tobytes())]
    return split_words(pa.Array.from_buffers(pa.string(), len(texts), parts))


def count_terms(docs: DataFrame, text_column: str, lang_column: str, source_column: str) -> DataFrame:
    """Columns lang, source, term, n (occurrences) and docs (documents with the term).

    Nulls count as empty. Each source also has a row with an empty term and no counts.
    """

    def scan(batches):
        for rows, texts in text_slices(batches, "text"):
            words, offsets = _words(texts)
            coded = words.dictionary_encode()
            terms = len(coded.dictionary)
            group = rows.column(1).dictionary_encode()
            doc_terms, times = np.unique(doc_of_word(offsets) * terms + np.asarray(coded.indices), return_counts=True)
            doc, term = doc_terms // max(terms, 1), doc_terms % max(terms, 1)
            cells, at = np.unique(np.asarray(group.indices)[doc] * terms + term, return_inverse=True)
            empty = np.zeros(len(group.dictionary), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([group.dictionary.take(pa.array(cells // max(terms, 1))), group.dictionary]),
                pa.concat_arrays([coded.dictionary.take(pa.array(cells % max(terms, 1))), pa.array([""] * len(empty), pa.string())]),
                pa.array(np.concatenate([np.bincount(at, times, len(cells)).astype(np.int64), empty])),
                pa.array(np.concatenate([np.bincount(at, minlength=len(cells)), empty])),
            ], names=["origin", "term", "n", "docs"])

    # One text for language and source: its length tells where the language ends.
    lang, source = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (lang_column, source_column))
    origin = F.concat(F.char_length(lang), F.lit(":"), lang, source)
    counts = docs.select(F.col(text_column).alias("text"), origin.alias("origin")).mapInArrow(scan, "origin string, term string, n long, docs long")
    summed = counts.groupBy("origin", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    size = F.substring_index("origin", ":", 1)
    start = F.char_length(size) + 2
    return summed.select(
        F.substring("origin", start, size.cast("int")).alias("lang"),
        F.substring("origin", start + size.cast("int"), F.char_length("origin")).alias("source"),
        "term", "n", "docs",
    )


def share(count: str, total: str) -> Column:
    """Smoothed share of a word in units of a billionth, exact for counts of any size."""
    return F.expr(f"1 + cast({SCALE} as decimal(38, 0)) * ({count} + 2) div greatest(1, {total} + 2 * vocabulary)")


def _halves(ends: np.ndarray) -> np.ndarray:
    return np.stack([2 * ends, 2 * ends + 1], axis=1)


def pair_sums(prices: np.ndarray, held: np.ndarray, zero: np.ndarray) -> np.ndarray:
    """For all pairs of rows, the sum over the columns of their difference.

    ``prices`` has each cell's share, ``held`` tells which cells hold a count,
    and ``zero`` is the share of a cell without one in each row.
    """
    rows, columns = held.shape
    levels = max(rows - 1, columns - 1, 1).bit_length()
    side = 1 << levels
    tree = [np.zeros((side, side), dtype=bool)]
    tree[0][:rows, :columns] = held
    while len(tree[-1]) > 1:
        half = len(tree[-1]) // 2
        tree.append(tree[-1].reshape(half, 2, half, 2).any(axis=(1, 3)))

    empty = np.zeros((rows, rows), dtype=np.int64)
    a = b = c = np.zeros(1, dtype=np.int64)
    for height in range(levels, -1, -1):
        occupied = tree[height][a, c] | tree[height][b, c]
        width = np.minimum(columns, (c + 1) << height) - (c << height)
        sets = ((rows - 1) >> height) + 1
        found = np.bincount((a * sets + b)[~occupied], width[~occupied], sets * sets).astype(np.int64).reshape(sets, sets)
        at = np.arange(rows) >> height
        empty += found[np.ix_(at, at)]
        a, b, c = a[occupied], b[occupied], c[occupied]
        if height:
            shape = (len(a), 2, 2, 2)
            a, b, c = (
                np.broadcast_to(_halves(ends).reshape(-1, *axes), shape).ravel()
                for ends, axes in ((a, (2, 1, 1)), (b, (1, 2, 1)), (c, (1, 1, 2)))
            )
            inside = (a <= b) & (b << (height - 1) < rows) & (c << (height - 1) < columns)
            a, b, c = a[inside], b[inside], c[inside]

    def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) * (p - q) // (p + q)

    sums = np.bincount(a * rows + b, difference(prices[a, c], prices[b, c]), rows * rows).astype(np.int64)
    upper = np.triu(sums.reshape(rows, rows) + empty * difference(zero[:, None], zero[None, :]), 1)
    return upper + upper.T


def _compare(block: pa.Table) -> pa.Table:
    """Sums over one block of words for all pairs of its sources, with the number of words and the value of a word neither has."""
    terms, sources = block.column("term").combine_chunks(), block.column("source").combine_chunks().dictionary_encode()
    row, price = np.asarray(sources.indices), np.asarray(block.column("p"))
    marker = np.asarray(terms.is_null())
    zero = np.zeros(len(sources.dictionary), dtype=np.int64)
    zero[row[marker]] = price[marker]
    words = terms.filter(pa.array(~marker)).dictionary_encode()
    # Words of many sources first, so that empty quadrants are large.
    use = np.argsort(-np.bincount(np.asarray(words.indices), minlength=len(words.dictionary)), kind="stable")
    column = np.argsort(use)[np.asarray(words.indices)]
    held = np.zeros((len(zero), len(use)), dtype=bool)
    held[row[~marker], column] = True
    prices = np.repeat(zero[:, None], len(use), axis=1)
    prices[row[~marker], column] = price[~marker]
    sums = pair_sums(prices, held, zero)
    band = np.zeros(len(zero), dtype=np.int64)
    band[row] = np.asarray(block.column("band"))
    first, second = np.triu_indices(len(zero), 1)
    if block.column("low")[0] != block.column("high")[0]:
        first, second = (ends[band[first] != band[second]] for ends in (first, second))
    p, q = zero[first], zero[second]
    return pa.table({
        "lang": block.column("lang").combine_chunks().take(pa.array(np.zeros(len(first), dtype=np.int64))),
        "a": sources.dictionary.take(pa.array(first)), "b": sources.dictionary.take(pa.array(second)),
        "value": sums[first, second], "words": np.full(len(first), len(use)), "absent": (p - q) * (p - q) // (p + q),
    })


def _compare_sources(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Columns lang, a, b and value for each pair of sources of a language."""
    blocks = F.greatest(F.lit(1), F.ceil(F.col("vocabulary") / BLOCK_TERMS))
    bands = F.ceil(F.col("sources") / BAND_SOURCES)
    own = F.pmod(F.xxhash64("source"), bands)
    marked = groups.select(
        "lang", "source", F.lit(None).cast("string").alias("term"), share("0", "total").alias("p"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), own.alias("band"), bands.alias("bands"),
    )
    held = cells.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), blocks).alias("block"), own.alias("band"), bands.alias("bands"))
    spread = marked.unionByName(held).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("bands") - 1)))
    tiles = spread.withColumns({"low": F.least("band", "other"), "high": F.greatest("band", "other")})
    found = tiles.groupBy("lang", "block", "low", "high").applyInArrow(
        _compare, "lang string, a string, b string, value long, words long, absent long"
    )
    vocabulary = groups.groupBy("lang").agg(F.first("vocabulary").alias("vocabulary"))
    # Words that no source of a task has are priced here, all at once.
    return (
        found.groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.sum("value").alias("value"), F.sum("words").alias("words"), F.first("absent").alias("absent"))
        .join(vocabulary, "lang")
        .select("lang", "a", "b", (F.col("value") + (F.col("vocabulary") - F.col("words")) * F.col("absent")).alias("value"))
    )


def compare_sources(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
    min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Columns lang, source, part, item, value and rank.

    Part ``pair`` has a row for each other source of the language, part
    ``term`` the ``top_terms`` words that the source uses more than its
    language does. Ranks start at 1 with the largest value; ties go by item.
    Words are runs of letters (and of anything beyond ASCII) found in at least
    ``min_docs`` documents of the language. Null texts, languages and sources
    count as empty ones; repeated rows count each time. A source without words
    is compared like any other; an empty table gives no rows.
    """
    counts = materialize(count_terms(docs, text_column, lang_column, source_column))
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
    kept = kept.where((F.col("docs") >= min_docs) & (F.col("term") != "")).drop("docs")
    cells = materialize(counts.drop("docs").join(kept, ["lang", "term"]))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = cells.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("vocabulary"), F.sum("n").alias("lang_total")
    )
    named = counts.where("term = ''").select("lang", "source")
    groups = materialize(
        named.join(named.groupBy("lang").agg(F.count(F.lit(1)).alias("sources")), "lang")
        .join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .na.fill(0, ["total", "vocabulary", "lang_total"])
    )
    priced = cells.join(groups, ["lang", "source"]).withColumns({"p": share("n", "total"), "q": share("lang_n", "lang_total")})

    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = _compare_sources(priced, groups).select("lang", both.alias("ends"), "value").select("lang", "ends.*", "value")
    terms = priced.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = pairs.withColumn("rank", place).withColumn("part", F.lit("pair")).unionByName(
        terms.withColumn("rank", place).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    )
    return ranked.select("lang", "source", "part", "item", "value", "rank")
