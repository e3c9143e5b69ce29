"""From raw documents to packed training sequences.

Each stage takes (spark, documents, data folder) and works on all that the stage
before it kept.  ``run`` writes every stage's result as Parquet.  Given a work folder,
it finds the stages there that an earlier, stopped run has finished, and goes on after
them.  ``write_training_data`` runs the stages and writes the sequences' token ids.
Repeated documents fall to the near-duplicate stage, null texts count as empty ones,
and an empty table passes all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.llm import packing, quality_rules, simhash, substring_dedup, toxicity
from fraudlake.llm.common import prepare, table
from fraudlake.llm.queries import TOXIC_FROM, tokenizer_file
from fraudlake.llm.sequences import sequence_payloads
from fraudlake.session import scratch_dir
from fraudlake.sources.lake import VersionedTable


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    labels = table(spark, folder, "labels", "doc_id", "toxic")
    return docs.where(toxicity.toxicity_score(toxicity.fit_toxicity(docs, labels)) < TOXIC_FROM)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base checks and the learned quality rules."""
    verdicts = quality_rules.judge_quality(docs, table(spark, folder, "labels", "doc_id", "quality"))
    return docs.join(verdicts.where(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti") \
        .select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier one has."""
    return substring_dedup.remove_repeated_passages(docs, window=50)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every remaining document in training sequences of 4,096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """All stages over ``documents`` of the folder.

    ``work`` is a folder on shared storage that belongs to this run alone; without it,
    a fresh one is taken and the run starts from the beginning.
    """
    docs = prepare(spark).read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    work = work or scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        result = stage_result(spark, work, name)
        if not result.exists():
            result.publish(stage(spark, docs, folder))
        docs = result.read()
    return docs


def stage_result(spark: SparkSession, work: str, name: str) -> VersionedTable:
    """What the stage of that name left in a work folder; it exists once it is complete."""
    return VersionedTable(spark, f"{work}/{name.replace(' ', '-')}")


def write_training_data(spark: SparkSession, folder: str, work: str, path: str) -> None:
    """Run the stages in ``work`` and write every training sequence's token ids to ``path``."""
    packed = run(spark, folder, work)
    kept = stage_result(spark, work, STAGES[-2][0]).read()
    sequence_payloads(kept, packed, tokenizer_file("word_bpe_49k.json")).write.parquet(path)
