"""Prepares a text corpus for training: each stage reads what the one before it kept.

``run`` reads ``documents`` (and ``labels`` and ``benchmark``) from a folder, writes
every stage's result under the checkpoint folder and returns the last one.

Stages decide by ``doc_id``.  Rows that share an id, or have none, can't be told apart, so
each decision holds for all of them; exact repeats of a row count as copies, of which one
stays.  An empty table passes through all stages.  Further columns are kept, whatever
their names, until the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.decontamination import build_index, find_leaks
from dealscope.llm.importance import resample
from dealscope.llm.mixing import mix_sources
from dealscope.llm.ngram_join import duplicate_components
from dealscope.llm.token_codes import read_tokens, write_tokens
from dealscope.session import work_path


def _matching(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join ``ids`` to the documents by ``doc_id``; missing ids match each other."""
    named = ids.withColumnRenamed("doc_id", "_id")
    return docs.join(named, docs["doc_id"].eqNullSafe(named["_id"]), how)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that importance resampling draws; the rest is rejected."""
    kept = resample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _matching(docs, kept.select("doc_id").distinct(), "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies, and one of exact repeats."""
    copies = duplicate_components(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    kept = _matching(docs, copies, "left_anti")
    # Only rows whose id occurs again need to be compared as a whole.
    repeated = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    once = _matching(kept, repeated, "left_anti")
    return once.unionByName(_matching(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    leaks = find_leaks(docs.select("doc_id", "text"), build_index(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))
    return _matching(docs, leaks.select("doc_id").distinct(), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the weighted mix takes it, from not at all to three times."""
    taken = mix_sources(docs).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_times"))
    return _matching(docs, taken, "inner").select(*docs.columns, F.explode(F.sequence(F.lit(1), "_times")).alias("_copy")).drop("_copy")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens stand in the token file, with their checksum."""
    output = work_path(spark, "tokens")
    write_tokens(docs, output, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, output)


STAGES = [
    ("quality", keep_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    output = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{number}")
        docs = spark.read.parquet(f"{output}/{number}")
    return docs
