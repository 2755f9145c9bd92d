"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each group of near duplicates stays,
personal data is taken out, sources are mixed to their weights, and the rest is
packed into training sequences.  Every stage is written as Parquet before the
next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderstar.llm import mixing, packing, personal_data, queries, similar_sets, toxicity
from orderstar.session import stage
from orderstar.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that are not toxic, as learned from the ``labels`` table."""
    return toxicity.without_toxic(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similar_sets.one_of_each(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without personal data and the terms that disclose it."""
    return personal_data.sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as their source's weight asks for, three times at most."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, or piece of one, and their place in training sequences."""
    return packing.pack_tokens(docs, queries.tokenizer_file(), queries.END_ID, queries.SEQUENCE_LENGTHS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", remove_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
