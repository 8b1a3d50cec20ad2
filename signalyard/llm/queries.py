"""Corpus reports: each applies one operator of this package to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.collocations import mine_collocations
from signalyard.llm.contamination import find_contamination
from signalyard.llm.language import learn_trigrams, predict_languages
from signalyard.llm.lines import remove_repeated_lines
from signalyard.llm.neighbours import nearest_vectors
from signalyard.llm.packing import pack_documents
from signalyard.llm.quality import score_documents
from signalyard.llm.repeats import find_repeats
from signalyard.llm.simhash import near_duplicates
from signalyard.llm.token_files import read_token_files, write_token_files
from signalyard.llm.url_rules import UrlRule, judge_urls
from signalyard.sources.tables import read_input
from signalyard.sources.workspace import new_run_dir

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, read them back and give each document's place and checksum."""
    path = new_run_dir(spark, "token-files")
    docs = read_input(spark, data_dir, "documents")
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 ids; one row per piece with its checksum."""
    docs = read_input(spark, data_dir, "documents")
    pieces = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1, window=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return judge_urls(read_input(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return near_duplicates(read_input(spark, data_dir, "documents"), shingle_words=4, radius=4)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out from learning."""
    docs = read_input(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
    predicted = predict_languages(docs, learn_trigrams(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a document is of low quality or toxic, and whether to keep it."""
    docs, labels = (read_input(spark, data_dir, t) for t in ("documents", "labels"))
    return score_documents(docs, labels, host="source", path="lang")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, in whatever order."""
    return find_contamination(*[read_input(spark, data_dir, t) for t in ("documents", "benchmark")])


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with lines that repeat an earlier line, or nearly do, taken out."""
    return remove_repeated_lines(read_input(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(read_input(spark, data_dir, "embeddings"), every=20, k=20)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of earlier ones, and a digest of the rest."""
    found = find_repeats(read_input(spark, data_dir, "documents"), length=50)
    return found.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words are most bound to each other."""
    return mine_collocations(read_input(spark, data_dir, "documents"), top=2000)
