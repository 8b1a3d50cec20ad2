"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints that differ in at most ``radius`` bits agree in two of
``radius + 2`` blocks of bits. Each pair of blocks therefore deals all distinct
fingerprints into shards that lose no link, and BK-trees search each shard.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.bk_trees import link_within
from signalyard.llm.components import connected_components
from signalyard.llm.grouped import whole_groups
from signalyard.sources.workspace import ensure_checkpoint_dir

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SEED = 42
SHINGLES_AT_ONCE = 1 << 18


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit fingerprint: each bit as in most XXH64 hashes of the word shingles, repeats included.

    Words are what ASCII white space separates, A-Z lower-cased. A text with
    fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    first, last = starts[:n], ends[min(shingle_words, len(words)) - 1 :]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, SHINGLES_AT_ONCE):
        some = slice(at, at + SHINGLES_AT_ONCE)
        hashes = [digest(joined[a:b], SEED) for a, b in zip(first[some].tolist(), last[some].tolist())]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) of every row of ``doc_id, text``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def _shard_keys(fingerprint: Column, radius: int) -> Column:
    """One key per pair of blocks: the pair's number and the bits of both blocks."""
    blocks = radius + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    bits = [
        F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << high - low) - 1))
        for low, high in zip(cuts, cuts[1:])
    ]
    return F.array(*[
        F.xxhash64(F.lit(i), a, b) for i, (a, b) in enumerate(itertools.combinations(bits, 2))
    ])


def link_fingerprints(distinct: DataFrame, radius: int = 4, tree_size: int = 1 << 15) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``radius`` bits.

    A shard of more than ``tree_size`` values gets several trees, and its
    values go to each of them, so no task holds a large shard alone.
    """
    dealt = distinct.select("fingerprint", F.explode(_shard_keys(F.col("fingerprint"), radius)).alias("shard"))
    large = dealt.groupBy("shard").count().where(F.col("count") > tree_size)
    trees = F.coalesce(F.ceil(F.col("count") / tree_size), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("trees")).cast("int")
    placed = (
        dealt.join(large, "shard", "left")
        .select("shard", "fingerprint", trees.alias("trees"))
        .select("shard", "fingerprint", own.alias("own"), F.explode(F.sequence(own, F.col("trees") - 1)).alias("tree"))
        .select(F.xxhash64("shard", "tree").alias("shard"), "fingerprint", (F.col("own") == F.col("tree")).alias("member"))
        .repartition("shard")
        .sortWithinPartitions("shard")
    )

    def links(shards: np.ndarray, values: np.ndarray, members: np.ndarray) -> pa.RecordBatch:
        first = link_within(shards, values.view(np.uint64), members, radius)
        linked = np.flatnonzero(first != np.arange(len(first)))
        return pa.RecordBatch.from_arrays(
            [pa.array(values[linked]), pa.array(values[first[linked]])], names=["a", "b"]
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shards in whole_groups(batches):
            yield links(*[c.to_numpy() for c in shards.columns])

    return placed.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``doc_id, text``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    and ``component_id`` is the smallest ``doc_id`` that links reach. Texts
    without words share fingerprint 0 and are linked too. Rows with a null
    ``doc_id`` take part; a component of such rows alone has a null id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = fingerprints(docs, shingle_words).checkpoint()
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")).checkpoint()
    roots = connected_components(link_fingerprints(distinct, radius))
    root = F.coalesce("root", "fingerprint").alias("root")
    members = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "smallest", root
    )
    smallest = members.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = members.join(smallest, "root").select("fingerprint", "component_id")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return hashed.join(named, "fingerprint").select("doc_id", digits, "component_id")
