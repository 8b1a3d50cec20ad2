"""Nearest vectors by inner product, through neighbour graphs over shards of the table.

Equal vectors share one node, so a very common vector costs no more than any
other. Shards have a bounded size; every query searches each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.llm.neighbour_graph import NeighbourGraph, build_graph, for_largest_product
from signalyard.sources.workspace import ensure_checkpoint_dir

INDEX_SCHEMA = "dims int, shard long, start int, vectors binary, edges binary, ids array<array<long>>"
FOUND_ARROW = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` in double precision, without vectors that are null or zero or hold null or non-finite parts."""
    typed = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return typed.where(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()).distinct()


def build_index(vectors: DataFrame, k: int, shard_rows: int = 16_384, degree: int = 32, beam: int = 64) -> DataFrame:
    """A graph for each shard of usable ``vec_id, embedding``; one row each.

    A node holds the ``k + 1`` smallest ids of its vector: with ties to the
    smaller id no further one can be among the ``k`` nearest of another row.
    Vectors share a shard only if their lengths are within a factor of two, as
    much longer ones would hide the differences between the others.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = (
        vectors.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .withColumn("dims", F.size("embedding"))
    )
    largest = F.array_max(F.transform("embedding", F.abs))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(x / F.col("largest"), 2))
    nodes = nodes.withColumn("largest", largest).withColumn("size", F.round(F.log2("largest") + F.log2(squares) / 2).cast("long"))
    nodes = nodes.drop("largest").checkpoint()
    shards = nodes.groupBy("dims", "size").agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    # As many rows as there are dimensions and sizes of vectors, so Spark may broadcast them.
    number = F.col("size") * F.lit(1 << 40) + F.pmod(F.xxhash64("embedding"), "shards")
    dealt = nodes.join(shards, ["dims", "size"]).withColumn("shard", number)
    tasks = shards.agg(F.sum("shards")).first()[0] or 1  # named, or Spark would merge small shards into one task

    def graph(table: pa.Table) -> pa.Table:
        order = np.argsort([ids[0] for ids in table.column("ids").to_pylist()])  # rows arrive in any order
        table = table.take(pa.array(order))
        raw = table.column("embedding").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        built = build_graph(for_largest_product(raw), degree, beam)
        row = [
            raw.shape[1], table.column("shard")[0].as_py(), built.start,
            raw.tobytes(), built.edges.astype("<i4").tobytes(), table.column("ids").to_pylist(),
        ]
        types = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.list_(pa.int64()))]
        return pa.table([pa.array([v], t) for v, t in zip(row, types)], names=["dims", "shard", "start", "vectors", "edges", "ids"])

    placed = dealt.select("dims", "shard", "embedding", "ids").repartition(int(tasks), "dims", "shard")
    return placed.groupBy("dims", "shard").applyInArrow(graph, INDEX_SCHEMA)


def search_index(index: DataFrame, queries: DataFrame, k: int, beam: int = 128, block_rows: int = 4_096) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each usable ``vec_id, embedding`` of ``queries``.

    Blocks of queries meet every shard of vectors of their length; a task
    holds one of each.
    """
    blocks = queries.agg(F.greatest(F.ceil(F.count("*") / block_rows), F.lit(1)).cast("int")).first()[0]
    # New names keep the two sides of the cogroup apart.
    shards = index.groupBy(F.col("dims").alias("asked_dims"), F.col("shard").alias("asked_shard")).count().drop("count")
    asked = (
        queries.join(shards, F.size("embedding") == F.col("asked_dims"))
        .withColumn("asked_block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    )
    offered = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def nearest(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return FOUND_ARROW.empty_table()
        row = shard.slice(0, 1).to_pylist()[0]
        raw = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["dims"])
        edges = np.frombuffer(row["edges"], "<i4").reshape(len(raw), -1).astype(np.int64)
        graph = NeighbourGraph(for_largest_product(raw), edges, row["start"])
        asked = block.column("embedding").combine_chunks().flatten().to_numpy().reshape(block.num_rows, -1)
        names = block.column("vec_id").to_pylist()
        found: list[tuple[int, int, float]] = []
        for at in range(0, len(asked), 512):
            some = asked[at : at + 512]
            # A common length keeps the order of products and single precision safe.
            unit = some / np.abs(some).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            near, _ = graph.search(np.column_stack([unit, np.zeros(len(some))]).astype(np.float32), max(beam, 2 * k))
            scores = np.where(near < 0, -np.inf, np.einsum("ijk,ik->ij", raw[near], some))
            best = np.argsort(-scores, axis=1, kind="stable")
            for query, order in enumerate(best):
                name, kept, limit = names[at + query], [], -np.inf
                for node in order.tolist():
                    score = float(scores[query, node])
                    if near[query, node] < 0 or (len(kept) >= k and score < limit):
                        break
                    kept += [(name, v, score) for v in row["ids"][near[query, node]] if v != name]
                    limit = score
                found += kept
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found), FOUND_ARROW.types)] if found else FOUND_ARROW.empty_table().columns, schema=FOUND_ARROW)

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        offered.groupBy("dims", "shard", "block")
        .cogroup(asked.groupBy("asked_dims", "asked_shard", "asked_block"))
        .applyInArrow(nearest, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(vectors: DataFrame, every: int, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of each row of ``vec_id, embedding`` whose id is divisible by ``every``.

    Nearness is the inner product, ties go to the smaller id. Vectors that are
    null or zero or hold null or non-finite parts, and rows without an id,
    take no part; equal rows count once.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = usable_vectors(vectors)
    index = build_index(usable, k).checkpoint()
    return search_index(index, usable.where(F.col("vec_id") % every == 0), k)
