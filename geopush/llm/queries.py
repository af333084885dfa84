"""The training-data operators applied to whole tables; each query takes ``(spark, table folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopush.llm import alignment, byte_bpe, divergence, language_model, licenses, neighbours, packing, quality, quality_model, similarity_join, substrings, toxicity
from geopush.plans.workspace import scratch_dir
from geopush.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def vocabulary(name: str, folder: str | None = None) -> byte_bpe.Vocabulary:
    """A rank file of ``folder``, by default the one that TOKENIZER_DIR names."""
    return byte_bpe.Vocabulary.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings to each whose id is divisible by 50."""
    vectors = neighbours.usable(table(spark, root, "embeddings"))
    return neighbours.search(neighbours.build_index(vectors, copies=6), vectors.where("vec_id % 50 = 0"), k=5)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; labels of one fold in five are held out."""
    docs = table(spark, root, "documents")
    labels = table(spark, root, "labels").where(toxicity.fold(F.col("doc_id")) != 0)
    model = toxicity.fit_toxicity(toxicity.labelled_sample(docs, labels))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (toxicity.fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; one fold in five is held out, one of the others tunes the mixture."""
    fold = toxicity.fold(F.col("doc_id"))
    scored = language_model.score_texts(table(spark, root, "documents"), train=fold != 1, tune=fold == 2)
    return scored.select("doc_id", (fold == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by sharing nine tenths of their three-word shingles."""
    return similarity_join.similar_texts(table(spark, root, "documents"), width=3, percent=90)


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(table(spark, root, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 35 words that occur elsewhere, as counts and a digest."""
    cut = substrings.remove_repeated_passages(table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", substrings.word_digest(F.col("text")).alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    words = vocabulary("byte_bpe_multi_50k")
    encoded = byte_bpe.encode_texts(table(spark, root, "documents").select("doc_id", "text"), words).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), byte_bpe.ids_digest(F.col("ids")).alias("ids_sha256"), "ids")
    return byte_bpe.decode_ids(encoded, words).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document, and whether it passes the fixed and the calibrated rules."""
    folder = scratch_dir(spark, "measures")
    quality.measure_texts(table(spark, root, "documents").select("doc_id", "lang", "text")).write.parquet(folder)
    measured = spark.read.parquet(folder)
    judged = quality.judge(measured, quality.fit_cutoffs(measured, table(spark, root, "labels")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("passes")).alias("kept"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 1024."""
    return packing.pack_texts(table(spark, root, "documents").select("doc_id", "text"), vocabulary("byte_bpe_50k"))


def aligned_tokens(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of every document correspond; ``folder`` holds their files, by default TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = alignment.Tokenizers.read(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    aligned = alignment.align_texts(table(spark, root, "documents"), files, digest=True)
    return aligned.withColumn("doc_id", F.col("doc_id").cast("long")).withColumnRenamed("groups", "groups_sha256")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document being good; labels of one fold in five are held out."""
    docs, held_out = table(spark, root, "documents"), toxicity.fold(F.col("doc_id")) == 0
    model = quality_model.fit_quality(quality_model.labelled_sample(docs, table(spark, root, "labels").where(~held_out)))
    scored = quality_model.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """What sets the sources of each language apart, against one another and word by word."""
    return divergence.source_divergence(table(spark, root, "documents"))
