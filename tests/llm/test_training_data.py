"""Training data: the pipeline goes on after a stop, and its sequences hold the documents' ids."""

import os
import random
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fraudlake.llm import packing, token_files
from fraudlake.llm.sequences import sequence_payloads

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(rows):
    return {r.sequence_id: token_files.unpack(r.payload, r.width, 0, r.n_tokens).tolist() for r in rows}


def test_sequences_hold_every_document(spark):
    rng = random.Random(4)  # invented texts: repeated rows, two texts under one id, a long, an empty and a missing one
    texts = [(i, " ".join(rng.choices(["river", "stone", "bird", "x9"], k=rng.randint(1, 60)))) for i in range(30)]
    texts += [texts[0], texts[0], (1, "another text"), (40, "long words " * 900), (41, ""), (42, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    packed = packing.pack_documents(docs, WORD_FILE, capacity=256).cache()
    found = ids_of(sequence_payloads(docs, packed, WORD_FILE).collect())
    tokenizer = Tokenizer.from_file(WORD_FILE)
    rows = packed.collect()
    assert sum(map(len, found.values())) == sum(r.length for r in rows)
    for r in rows:
        part = found[r.sequence_id][r.offset:r.offset + r.length]
        encoded = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts if i == r.doc_id]
        assert part in [ids[r.start:r.start + r.length] for ids in encoded]
        assert zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part)) == r.ids_crc32
    assert sequence_payloads(docs.limit(0), packed.limit(0), WORD_FILE).count() == 0


def test_width_covers_vocabulary_and_end():
    assert token_files.id_width(WORD_FILE, 1) == 16
    assert token_files.id_width(WORD_FILE, 70_000) == 17


def test_pipeline_goes_on_after_a_stop(spark, tmp_dir, monkeypatch):
    folder, work, calls = f"{tmp_dir}/data", f"{tmp_dir}/work", []
    spark.createDataFrame([(i, f"text {i}") for i in range(6)], "doc_id long, text string") \
        .write.parquet(f"{folder}/documents.parquet")

    def stage(name, change, stops=()):
        def run(spark, docs, folder):
            calls.append(name)
            if calls.count(name) in stops:
                raise RuntimeError("stopped")
            return change(docs)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [
        stage("first one", lambda d: d.where("doc_id > 0")), stage("second", lambda d: d.where("doc_id > 1"), [1]),
        stage("packing", lambda d: packing.pack_documents(d, WORD_FILE))])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, folder, work)
    corpus_pipeline.write_training_data(spark, folder, work, f"{tmp_dir}/sequences")
    assert calls == ["first one", "second", "second", "packing"]
    (ids,) = ids_of(spark.read.parquet(f"{tmp_dir}/sequences").collect()).values()
    assert ids.count(1) == 4
    assert corpus_pipeline.run(spark, folder, work).agg(F.sum("length")).first()[0] == len(ids)
    assert len(calls) == 4
