"""The prefixes that conversations share, as a trie with totals of every subtree.

A node stands for the first turns of one or more conversations, the root for
none. Its key is a sum of hashes of those turns and their places, so the keys
of a long conversation are running sums that many tasks can work out together.

Totals of subtrees are rolled up in bands of a fixed number of depths. In a
band each node adds its own values to its ancestors in the same band only;
the finished totals of a band's topmost nodes then go to their parents in the
band above. So a node is copied at most as often as a band is high, and there
are as many rounds as bands.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import materialize

# Least number of depths in a band; long conversations get bands as high as there are bands.
BAND_HEIGHT = 8
_KEY = "decimal(38, 0)"
# Values of _KEY hold sums over 70 million turns of hashes of 52 and 48 bits.
_HIGH, _LOW = 52, 48


def _running(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over a conversation's rows so far; no conversation needs a single task.

    ``rows`` have ``part`` and ``at``: their range in the order of all rows,
    and their place in it.
    """
    valued = rows.withColumn(name, value)
    parts = valued.groupBy("conv", "part").agg(F.sum(name).alias("whole"))
    before = F.sum("whole").over(Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    earlier = parts.select(F.struct("conv", "part").alias("piece"), before.alias("before")).where("before is not null")
    upto = Window.partitionBy("piece").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = valued.withColumn("piece", F.struct("conv", "part")).withColumn(name, F.sum(name).over(upto))
    return summed.join(earlier, "piece", "left").withColumn(name, F.col(name) + F.coalesce("before", F.lit(0))).drop("piece", "before")


def _paths(turns: DataFrame, conversation: str, order: str, role: str, text: str) -> DataFrame:
    """Columns conv, depth, key, parent and size for every turn: its node, the node before it and its text's bytes."""
    words = [F.coalesce(F.col(name), F.lit("")) for name in (role, text)]
    hashes = [F.xxhash64(F.lit(seed), *words).alias(name) for seed, name in enumerate("ab")]
    narrow = turns.select(F.col(conversation).alias("conv"), F.col(order).alias("turn"), *hashes, F.octet_length(words[1]).cast("long").alias("size"))
    keys = ["conv", "turn", "a", "b"]
    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = narrow.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    placed = _running(materialize(ordered).withColumn("part", F.shiftright("at", 33)), F.lit(1).cast("long"), "depth")
    high = F.shiftrightunsigned(F.xxhash64("depth", "a"), 64 - _HIGH).cast(_KEY)
    low = F.shiftrightunsigned(F.xxhash64("depth", "b"), 64 - _LOW).cast(_KEY)
    step = (high * F.lit(1 << _LOW).cast("decimal(16, 0)") + low).cast(_KEY)
    return _running(placed.withColumn("step", step), F.col("step"), "key").select(
        "conv", "depth", F.col("key").cast(_KEY).alias("key"), (F.col("key") - F.col("step")).cast(_KEY).alias("parent"), "size"
    )


def _digests(ends: DataFrame) -> DataFrame:
    """Columns key and digest: SHA-256 of the ascending ids of each key, joined by commas.

    The ids are joined in parallel; a key's digest then reads only the joined pieces, one after the other.
    """

    def join(batches):
        for batch in batches:
            key, ids = np.asarray(batch.column(0)), batch.column(1).cast(pa.string()).to_pylist()
            cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            starts = cuts[:-1] if len(key) else []
            pieces = [",".join(ids[a:b]) for a, b in zip(cuts, cuts[1:])] if len(key) else []
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(starts, pa.int64())), batch.column(1).take(pa.array(starts, pa.int64())), pa.array(pieces, pa.string())],
                names=["key", "first", "ids"],
            )

    def digest(batches):
        last, state = None, None
        for batch in batches:
            found = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if key != last:
                    if state:
                        found.append((last, state.hexdigest()))
                    last, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist([{"key": k, "digest": d} for k, d in found], schema)
        if state:
            yield pa.RecordBatch.from_pylist([{"key": last, "digest": state.hexdigest()}], schema)

    schema = pa.schema([("key", pa.string()), ("digest", pa.string())])
    ranges = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = ends.schema["conv"].dataType.simpleString()
    listed = ends.select(F.col("key").cast("string"), "conv").repartitionByRange(ranges, "key", "conv").sortWithinPartitions("key", "conv")
    pieces = listed.mapInArrow(join, f"key string, first {kind}, ids string")
    found = pieces.repartition(ranges, "key").sortWithinPartitions("key", "first").mapInArrow(digest, "key string, digest string")
    return found.select(F.col("key").cast(_KEY), "digest")


def _roll_up(nodes: DataFrame, height: int, bands: int) -> DataFrame:
    """Columns key, n_leaves and saved: totals of every node's subtree."""
    values = ["n_leaves", "saved"]
    done, arrived = [], None
    for band in range(bands - 1, -1, -1):
        own = nodes.where(F.col("band") == band)
        if arrived is not None:
            own = own.join(arrived, "key", "left").withColumns({v: F.col(v) + F.coalesce(f"below_{v}", F.lit(0)) for v in values})
        spread = own.select(F.explode("path").alias("key"), *values)
        totals = materialize(spread.groupBy("key").agg(*[F.sum(v).alias(v) for v in values]))
        done.append(totals)
        tops = nodes.where((F.col("depth") == band * height) & (F.col("depth") > 0)).select("key", "parent")
        arrived = tops.join(totals, "key").groupBy(F.col("parent").alias("key")).agg(*[F.sum(v).alias(f"below_{v}") for v in values])
    whole = done[0]
    for totals in done[1:]:
        whole = whole.unionAll(totals)
    return whole


def build_trie(
    turns: DataFrame, conversation_column: str = "conv_id", order_column: str = "turn",
    role_column: str = "role", text_column: str = "text", conversations: DataFrame | None = None,
) -> DataFrame:
    """One row per distinct beginning of conversations.

    Columns: conv_id (smallest conversation that starts so), depth (number of
    turns), parent_conv_id (conv_id of the beginning one turn shorter; null for
    the root), n_convs, n_children, n_leaves (beginnings in the subtree that
    nobody continues), saved_tokens (bytes of text that a prefix cache saves in
    the subtree: all repeats of each node's last turn) and ends_sha256 (digest
    of the ascending ids of the conversations that end here).

    Turns are ordered by ``order_column``, nulls first; equal places are
    ordered by content, and repeated rows are repeated turns. Null roles and
    texts count as empty. Turns without a conversation id form one
    conversation, which is counted but not named. ``conversations`` may list
    further ids, of conversations without turns. No conversations: no rows.
    """
    steps = _paths(turns, conversation_column, order_column, role_column, text_column)
    known = turns.select(F.col(conversation_column).alias("conv"))
    if conversations is not None:
        known = known.unionAll(conversations.select(F.col(conversation_column).alias("conv")))
    zero = F.lit(0).cast(_KEY)
    roots = known.distinct().select("conv", F.lit(0).cast("long").alias("depth"), zero.alias("key"), F.lit(None).cast(_KEY).alias("parent"), F.lit(0).cast("long").alias("size"))
    steps = materialize(steps.unionAll(roots))
    deepest = steps.agg(F.max("depth")).first()[0] or 0
    height = max(BAND_HEIGHT, math.isqrt(deepest) + 1)

    band = F.floor(F.col("depth") / height).cast("int")
    runs = steps.groupBy("conv", band.alias("band")).agg(F.array_sort(F.collect_list(F.struct("depth", "key", "parent", "size"))).alias("run"))
    rows = runs.select("conv", "band", "run", F.posexplode("run").alias("at", "node"))
    path = F.transform(F.slice("run", F.lit(1), F.col("at") + 1), lambda n: n["key"])
    nodes = (
        rows.select("conv", "band", "node.*", path.alias("path")).groupBy("key")
        .agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), *[F.first(c).alias(c) for c in ("depth", "band", "parent", "size", "path")])
    )
    nodes = materialize(nodes)
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(
        nodes.join(children, "key", "left").na.fill(0, ["n_children"])
        .withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("size")})
    )
    totals = _roll_up(nodes, height, deepest // height + 1)

    last = steps.groupBy("conv").agg(F.max(F.struct("depth", "key")).alias("last")).where("conv is not null")
    ends = _digests(last.select("last.key", "conv"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv").alias("parent_conv_id"))
    return (
        nodes.drop("n_leaves", "saved").join(totals, "key").join(ends, "key", "left").join(parents, "parent", "left")
        .select(
            F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            F.col("saved").alias("saved_tokens"), F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
