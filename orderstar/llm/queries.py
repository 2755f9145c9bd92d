"""The operators applied to the tables of a folder, with production parameters.

Each function takes (spark, tables_dir) and returns its result for all rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import fingerprints, lexical_search, mixing, neighbours, packing, personal_data, pieces
from orderstar.llm import secrets, sharding, similar_sets, token_files, toxicity, whitening
from orderstar.sources.tables import table_path

END_ID = 2
SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)
SHARD_BYTES = 128 << 20


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file() -> str:
    """The tokenizer of the training corpus, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_model_file() -> str:
    """The SentencePiece model, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def corpus_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into a token file and list what the file holds for each."""
    return token_files.encode_corpus(_read(spark, tables_dir, "documents"), tokenizer_file(), END_ID)


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: passwords, keys, hexadecimal runs and random strings."""
    return secrets.find_secrets(_read(spark, tables_dir, "documents"))


def personal_data_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with the terms that would disclose it."""
    return personal_data.find_personal_data(_read(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth embedding, among all of them."""
    vectors = _read(spark, tables_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that are not held out."""
    docs = _read(spark, tables_dir, "documents")
    return toxicity.score_texts(docs, toxicity.fit(docs, _read(spark, tables_dir, "labels")))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.edit_likeness(_read(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.mixed_sizes(_read(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return similar_sets.similar_documents(_read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document, or piece of one, in training sequences; lengths in tokens with an end id."""
    lengths = packing.token_lengths(_read(spark, tables_dir, "documents"), tokenizer_file())
    return packing.pack_documents(lengths, SEQUENCE_LENGTHS)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document into shards of limited size and list what each shard holds."""
    path = sharding.write_shards(_read(spark, tables_dir, "documents"), SHARD_BYTES)
    return spark.read.parquet(path).select("doc_id", "shard", "n_bytes", "shard_bytes")


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that rank highest for every benchmark item, to see what the benchmark was made from."""
    return lexical_search.best_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    return pieces.round_trip(_read(spark, tables_dir, "documents"), piece_model_file())


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's place along the four strongest directions of all, at unit variance."""
    return whitening.whiten(_read(spark, tables_dir, "embeddings"))
