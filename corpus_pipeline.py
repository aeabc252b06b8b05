"""Clean a document table for training and encode what stays.

``STAGES`` are applied in order.  Each takes the documents that the one before it
kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.llm.decontamination import drop_leaks
from playlens.llm.exact_dedup import drop_exact_duplicates
from playlens.llm.ngram_join import drop_similar
from playlens.llm.quality import fit_quality, keep_good
from playlens.llm.queries import tokenizer_model
from playlens.llm.sentencepiece_codec import encode_documents
from playlens.llm.textblocks import read_table, text_session
from playlens.session import new_run_dir


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier, learnt from all labels, rejects."""
    text_session(spark)
    return keep_good(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    text_session(spark)
    return drop_exact_duplicates(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    text_session(spark)
    return drop_similar(docs, size=5, percent=80)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    text_session(spark)
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every remaining document."""
    text_session(spark)
    return encode_documents(docs, tokenizer_model())


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("n-gram Jaccard join", distinct_content),
    ("benchmark decontamination", unseen_benchmarks),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
