"""The corpus operators with their production settings, over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import decontaminate, language_model, lines, mixing, pieces, quality, recompression, simhash, suffixes, token_files, toxicity


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def line_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition figures of each document, and whether line-first cleaning keeps it."""
    return quality.clean_lines(_table(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_dropped_lines")]
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the least id among its near duplicates."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mixture by source weights takes."""
    mixed = mixing.mix_sources(_table(spark, base_dir, "documents"))
    every = mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return every.select("doc_id", "size", "source_size", "target", "taken", "source", "first_slot")


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from the files written."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.read_token_files(spark, token_files.write_token_files(_table(spark, base_dir, "documents"), tokenizer))


def sentence_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checksums of each document's SentencePiece ids and of the text decoded from them, and the bytes its pieces cover."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_texts(_table(spark, base_dir, "documents").select("doc_id", "text"), model)
    return encoded.select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces.ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(pieces.decode("pieces.ids", model).cast("binary"), 256).alias("decoded_sha256"),
        F.element_at("pieces.ends", -1).cast("long").alias("n_bytes"),
    )


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The benchmark items found in each document, reworded ones included."""
    return decontaminate.find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    score = toxicity.toxicity(docs, _table(spark, base_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))


def without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of each document without the passages of 35 words or more that occur elsewhere."""
    cut = recompression.remove_repeats(_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", F.col("cut.sha256").alias("kept_sha256"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The passages of 50 words or more that documents share."""
    return suffixes.shared_passages(_table(spark, base_dir, "documents"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of each document under the recurrent model and under word frequencies alone."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    return language_model.score_documents(_table(spark, base_dir, "documents"), held_out)


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines of each document that repeat an earlier line of the corpus, small changes included."""
    return lines.drop_repeated_lines(_table(spark, base_dir, "documents")).select("doc_id", "n_lines", "dropped")
