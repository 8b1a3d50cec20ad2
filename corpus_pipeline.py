"""From raw documents to packed training sequences.

Each stage works on what the one before it kept, and its result is written
before the next begins, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.contamination import find_contamination
from signalyard.llm.lines import remove_repeated_lines
from signalyard.llm.packing import pack_documents
from signalyard.llm.quality import score_documents
from signalyard.llm.queries import tokenizer_file
from signalyard.llm.simhash import near_duplicates
from signalyard.sources.tables import read_input
from signalyard.sources.workspace import new_run_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without those whose ``doc_id`` is listed; rows without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are neither toxic nor of low quality."""
    scores = score_documents(docs, read_input(spark, data_dir, "labels"), host="source", path="lang")
    return _without(docs, scores.where("not keep"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one has; ``n_chars`` follows the text."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return _without(docs, near_duplicates(docs, shingle_words=4, radius=4).where("doc_id > component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not hold a benchmark item."""
    return _without(docs, find_contamination(docs, read_input(spark, data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents, packed into sequences of 2,048."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1, window=2048)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder and return the packed pieces."""
    docs = read_input(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
