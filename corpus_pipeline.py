"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order; each takes all documents the one before
kept, as a table on disk, and its decisions take effect:

1. toxic documents go;
2. of near duplicates the first document stays;
3. passages that occur earlier in the corpus are cut out;
4. sources are mixed to their target weights;
5. the mix is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklake.llm import jaccard, mixing, packing, suffixes, toxicity
from sparklake.llm.common import folder, saved
from sparklake.sources.tables import read_table

MIX_BLOCK = 2048  # words; long enough that most documents stay whole


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return jaccard.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return suffixes.remove_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mix_documents(docs, MIX_BLOCK)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    path, docs = folder(spark, "pipeline"), read_table(spark, tables_dir, "documents")
    for step, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, tables_dir), f"{path}/{step}")
    return docs
