"""Connected components of a graph too large for one machine.

Alternating large-star and small-star steps: every node points its larger
neighbours, then its smaller ones, to the smallest node it knows. Edges never
multiply, and the number of steps grows with the logarithm of the longest
chain. Each step is written to the shared folder, so a lost executor rereads
files. The joins sort both sides: a broadcast in every step would pile up in
the driver's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import materialize

# Nodes that a task remembers while it looks for links that join nothing new.
_HELD_NODES = 500_000


def joining_links(links: DataFrame) -> DataFrame:
    """``links`` without those whose ends earlier links of the same task join already.

    The components stay the same. In a dense group, where most nodes are
    linked to each other, about one link per node and task is left.
    """

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def root(node: int) -> int:
            while (up := above.get(node, node)) != node:
                above[node] = node = above.get(up, up)
            return node

        for batch in batches:
            kept = []
            for i, (a, b) in enumerate(zip(*(c.to_pylist() for c in batch.columns))):
                a, b = root(a), root(b)
                if a != b:
                    above[a] = b
                    kept.append(i)
            yield batch.take(pa.array(kept, pa.int64()))
            if len(above) > _HELD_NODES:
                above.clear()

    return links.mapInArrow(thin, links.schema)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionAll(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.least(F.min("to"), "node").alias("least"))
    return both.where("to > node").join(least.hint("merge"), "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("to").alias("least"))
    moved = edges.join(least.hint("merge"), "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return moved.unionAll(least.toDF("node", "to")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and root for every node of ``links`` (two columns of one integer type).

    The root is the smallest node reachable; the root itself has no row, nor
    have nodes without a link. Links may repeat and point either way.
    """
    a, b = links.columns
    edges = materialize(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    )
    mark = [F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))]
    before = edges.agg(*mark).first()
    while before[0]:
        edges = materialize(_small_star(_large_star(edges)))
        after = edges.agg(*mark).first()
        if after == before:
            break
        before = after
    return edges.toDF("node", "root")
