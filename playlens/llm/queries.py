"""The corpus operators as jobs over a folder of tables: ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.decontamination import find_leaks
from playlens.llm.exact_dedup import exact_duplicates
from playlens.llm.language_id import identify_languages, language_profiles
from playlens.llm.ngram_join import similar_groups
from playlens.llm.quality import fit_quality, score_quality
from playlens.llm.secret_scan import find_secrets
from playlens.llm.sentencepiece_codec import encode_documents, read_model
from playlens.llm.sharding import assign_shards
from playlens.llm.suffix_dedup import remove_repeats
from playlens.llm.textblocks import read_table
from playlens.llm.token_alignment import align_tokens
from playlens.llm.url_filter import judge_urls

#: The site list: kind, rule, action.
SITE_RULES = [
    ("site", "net/", "block"),
    ("site", "example.net/en/", "allow"),
    ("site", "example.com/de/", "block"),
    ("site", "org/fr/", "allow"),
]
#: Phrases that mark unwanted sites where the site list is silent.
WORD_RULES = [("word", phrase, "block") for phrase in
              ("casino", "cheap-pills", "free-money", "payday-loans", "porn", "spam-farm", "xxx")]


def tokenizer_model() -> bytes:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def byte_level_tokenizer() -> bytes:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the third that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count and the digests of its ids and of the decoded text."""
    return encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_model(), keep_ids=False)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, with their places."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"),
                        "spans", "n_unread")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, whole or slightly edited."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    rules = spark.createDataFrame(SITE_RULES + WORD_RULES, "kind string, rule string, action string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)


def shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents"), size=3, percent=90)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learnt from the labels outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def unrepeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without passages of 100 bytes that stand earlier."""
    return remove_repeats(read_table(spark, tables_dir, "documents"), keep_text=False)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the texts outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs, language_profiles(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def identical_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of identical texts stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level tokens of every document line up with its SentencePiece tokens."""
    return align_tokens(read_table(spark, tables_dir, "documents"), byte_level_tokenizer(), tokenizer_model())


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of all documents that hold nearly the same number of bytes."""
    found = assign_shards(read_table(spark, tables_dir, "documents"), shards=40)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
