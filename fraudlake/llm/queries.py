"""Ready-to-run corpus jobs: functions of (SparkSession, data folder) over the whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.llm import (alignment, class_model, main_text, packing, quality_rules, simhash, spot_signatures, substring_dedup, token_files,
                           toxicity, trie_bpe, url_rules)
from fraudlake.llm.common import table
from fraudlake.session import scratch_dir

#: (host, path, verdict): the URL rules in force.
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"))
TOXIC_FROM = toxicity.REJECT_FROM


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of the learned decision list for every document."""
    return quality_rules.judge_quality(table(spark, folder, "documents", "doc_id", "text"),
                                       table(spark, folder, "labels", "doc_id", "quality"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack_documents(table(spark, folder, "documents", "doc_id", "text"),
                                  tokenizer_file("word_bpe_49k.json"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and list what the files hold for each document."""
    path = f"{scratch_dir(spark, 'token-files')}/blocks"
    token_files.write_token_files(table(spark, folder, "documents", "doc_id", "text"), path,
                                  tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_digests(spark, path)


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, that of an edited version, and how like they are."""
    return spot_signatures.edit_likeness(table(spark, folder, "documents", "doc_id", "text"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_rules.judge_urls(table(spark, folder, "pages", "page_id", "url"),
                                spark.createDataFrame(URL_RULES, "host string, path string, verdict string")) \
        .select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document by a model that never saw the held-out third's labels."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    labels = table(spark, folder, "labels", "doc_id", "toxic").where(~toxicity.held_out(F.col("doc_id")))
    score = toxicity.toxicity_score(toxicity.fit_toxicity(docs, labels))
    return docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents", "doc_id", "text"), shingle_words=4, max_bits=4)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(table(spark, folder, "pages", "page_id", "url", "html"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    return trie_bpe.encode_decode(table(spark, folder, "documents", "doc_id", "text"),
                                  tokenizer_file("word_bpe_49k.json")) \
        .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                F.sha2("decoded", 256).alias("decoded_sha256"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document an earlier document has in a passage of 50, and a digest of the rest."""
    rows = substring_dedup.repeated_passages(table(spark, folder, "documents", "doc_id", "text"), window=50)
    return rows.select("doc_id", "n_words", "n_removed",
                       F.when(F.col("kept").isNull(), F.col("sha256")).otherwise(F.sha2("kept", 256)).alias("kept_sha256"))


def tokenizer_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary meet in every document."""
    aligned = alignment.align_texts(table(spark, folder, "documents", "doc_id", "text"),
                                    tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups")) \
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a class model that never saw the held-out seventh."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = class_model.train(docs.where(~held_out))
    return class_model.score(model, docs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
