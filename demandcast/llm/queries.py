"""Jobs over the corpus tables of a folder: ``documents``, ``benchmark`` and ``embeddings``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import lattice_model, near_duplicates
from demandcast.llm.decontamination import find_items
from demandcast.llm.divergence import source_divergence
from demandcast.llm.languages import identify_languages, learn_languages
from demandcast.llm.manifest import fold_proof, merkle_manifest, proof_text, row_hash
from demandcast.llm.mixing import mix_documents
from demandcast.llm.nearest_vectors import nearest_vectors, quantized
from demandcast.llm.packed_ids import read_packed_ids, write_packed_ids
from demandcast.llm.repeated_passages import repeated_passages
from demandcast.llm.shards import assign_shards, document_sizes
from demandcast.llm.token_counts import count_tokens
from demandcast.llm.toxicity import learn_toxicity, score_toxicity
from demandcast.llm.vocabulary import Vocabulary
from demandcast.sources.tables import table_path
from demandcast.storage import shared_path

SHARDS = 40
PIECES, WORD_TOKENIZER, END_ID = "piece_bpe_32k.model", "word_bpe_49k.json", 2


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def _fold(folds: int) -> Column:
    """A number from 0 to ``folds`` - 1 that depends on the document's id alone."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document under the scores of a public piece vocabulary."""
    return count_tokens(_documents(spark, tables_dir), Vocabulary.from_file(tokenizer_file(PIECES)))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in 40 contiguous shards of nearly equal bytes."""
    placed = assign_shards(document_sizes(_documents(spark, tables_dir)), SHARDS)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; one fold in seven is held out of training."""
    docs, held_out = _documents(spark, tables_dir), _fold(7) == 2
    scored = lattice_model.score_documents(docs, Vocabulary.from_file(tokenizer_file(PIECES)), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def passages_across_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that an earlier document holds too."""
    return repeated_passages(_documents(spark, tables_dir))


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as packed token ids below the shared folder and read it back."""
    with open(tokenizer_file(WORD_TOKENIZER), encoding="utf-8") as file:
        tokenizer = file.read()
    path = shared_path(spark, "packed_ids", uuid.uuid4().hex)
    write_packed_ids(_documents(spark, tables_dir), tokenizer, END_ID, path)
    return read_packed_ids(spark, path)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(_documents(spark, tables_dir), size=4)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix_documents(_documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", taken)


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth one."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest_vectors(quantized(vectors), F.col("vec_id") % 50 == 0)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return find_items(_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; one fold in five is held out of training."""
    docs, held_out = _documents(spark, tables_dir), _fold(5) == 0
    labelled = identify_languages(docs, learn_languages(docs.filter(~held_out)))
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def divergence_of_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences in word use between the sources of every language, and the terms that set each apart."""
    return source_divergence(_documents(spark, tables_dir))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proof of every document, and whether it catches a text whose capitals were lost.

    In about one document of three, the proof is checked against the text in small letters.
    """
    docs = _documents(spark, tables_dir)
    folded = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    received = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, folded).otherwise(F.col("text"))
    record = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "lang", row_hash(*record, F.col("text")).alias("leaf"), row_hash(*record, received).alias("received"))
    proof = merkle_manifest(leaves, "lang", ["doc_id"])
    digest = F.sha2(proof_text(F.col("proof")), 256).alias("proof_sha256")
    proven = proof.select("doc_id", "leaf", "subroot", "root", digest, fold_proof(F.col("received"), F.col("proof")).alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one fold in three is held out of training."""
    docs, held_out = _documents(spark, tables_dir), _fold(3) == 1
    model = learn_toxicity(docs, spark.read.parquet(table_path(tables_dir, "labels")).filter(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "terms")
