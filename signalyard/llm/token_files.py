"""Token files: a corpus as Simple-8b coded ids in document order.

A file is Parquet with one row per block of whole documents: their keys and
token counts, the ids before the block, and the block's words. Files follow
each other in ascending document key, so a trainer can read any stretch of the
corpus by its position and decode one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.llm import simple8b
from signalyard.llm.tokens import ID_TYPE, encoder

BLOCK_SCHEMA = (
    "part int, block int, offset long, n_ids long, doc_ids array<long>, lengths array<long>, words binary"
)
DOCUMENT_SCHEMA = "doc_id long, start long, ids binary"


def _arrow_schema(**types: pa.DataType) -> pa.Schema:
    return pa.schema(list(types.items()))


BLOCK_ARROW = _arrow_schema(
    part=pa.int32(), block=pa.int32(), offset=pa.int64(), n_ids=pa.int64(),
    doc_ids=pa.list_(pa.int64()), lengths=pa.list_(pa.int64()), words=pa.binary(),
)
DOCUMENT_ARROW = _arrow_schema(doc_id=pa.int64(), start=pa.int64(), ids=pa.binary())


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, block_ids: int = 1 << 18) -> None:
    """Encode ``doc_id, text`` and write token files to ``path``, which must not exist.

    Every document, empty and null texts included, ends with ``end_id``. Rows
    come in ascending ``doc_id``, nulls first; repeated ids keep all their rows.
    Blocks close at ``block_ids`` ids, so only a longer document makes a longer one.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encoder(tokenizer), np.array([end_id], ID_TYPE).tobytes()
        part, block, offset = TaskContext.get().partitionId(), 0, 0
        keys: list[int | None] = []
        texts: list[bytes] = []
        held = 0

        def close() -> pa.RecordBatch:
            nonlocal block, offset, held
            lengths = [len(t) // 4 for t in texts]
            ids = np.frombuffer(b"".join(texts), ID_TYPE)
            row = [part, block, offset, len(ids), list(keys), lengths, simple8b.encode(ids).tobytes()]
            block, offset, held = block + 1, offset + len(ids), 0
            keys.clear()
            texts.clear()
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, BLOCK_ARROW.types)], schema=BLOCK_ARROW)

        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), ids_of.encode(batch.column(1))):
                texts.append(ids + end)
                keys.append(key)
                held += len(texts[-1]) // 4
                if held >= block_ids:
                    yield close()
        if keys:
            yield close()

    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(blocks, BLOCK_SCHEMA)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ids before it in the corpus, its ids as 32-bit bytes."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per written part, so this window and broadcast stay small.
    before = F.coalesce(
        F.sum("part_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("part_ids")).select("part", before.alias("before"))
    placed = blocks.join(F.broadcast(parts), "part").select(
        (F.col("before") + F.col("offset")).alias("start"), "doc_ids", "lengths", "words"
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, keys, lengths, words in zip(*batch.columns):
                keys, lengths = keys.as_py(), np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(lengths)
                ids = simple8b.decode(np.frombuffer(words.as_py(), np.uint64), int(ends[-1])).astype(ID_TYPE)
                raw = ids.tobytes()
                firsts = ends - lengths
                yield pa.record_batch(
                    [
                        pa.array(keys, pa.int64()),
                        pa.array(firsts + start.as_py(), pa.int64()),
                        pa.array([raw[a * 4 : b * 4] for a, b in zip(firsts.tolist(), ends.tolist())], pa.binary()),
                    ],
                    schema=DOCUMENT_ARROW,
                )

    return placed.mapInArrow(documents, DOCUMENT_SCHEMA)
