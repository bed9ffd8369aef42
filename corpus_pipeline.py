"""From raw documents to a sharded training corpus, in five stages.

Each stage takes what the one before has written and applies its decisions to it:

1. quality rules: documents that the rules or the isolation forest reject go;
2. near duplicates: one document of each group stays;
3. decontamination: documents with a benchmark passage go;
4. mixing: sources are taken in damped proportions, small ones more than once;
5. sharding: every document gets a shard and its place there.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roundlens.llm.decontamination import drop_contaminated
from roundlens.llm.mixing import mixed_documents
from roundlens.llm.near_duplicates import one_of_each
from roundlens.llm.rules import keep_good
from roundlens.llm.sharding import shard_documents
from roundlens.llm.tables import read, stored


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good(docs, read(spark, sf_dir, "labels"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def sharding_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return shard_documents(docs)


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("decontamination", decontamination_stage),
    ("mixing", mixing_stage),
    ("sharding", sharding_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, storing what each returns for the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
