"""The text operators applied to the tables of a folder.

Every function takes the Spark session and the folder that holds
``documents.parquet`` and the other tables, and returns one row per document,
page or match, as its docstring says.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillflow.llm import (
    brown_model,
    exact_dedup,
    fill_in_middle,
    jaccard_join,
    language_kernel,
    main_text,
    piece_sampling,
    quality_model,
    repeated_passages,
    shard_packing,
    template_leaks,
    vector_codes,
)

VOCABULARY_FILE = "piece_bpe_32k.model"
SHARDS = 40
GOOD_QUALITY = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(path: str | None = None) -> piece_sampling.Vocabulary:
    """The pieces of the model file at ``path``, by default ``VOCABULARY_FILE`` in the folder TOKENIZER_DIR."""
    return piece_sampling.Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def fold(folds: int) -> Column:
    """A fixed fold of each document, from its id written as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a class-based model of nine tenths of them, and under unigrams."""
    docs = table(spark, folder, "documents")
    held_out = fold(10) == 0
    model = brown_model.train(docs.where(~held_out))
    scored = brown_model.score(docs, model, {"doc_id": F.col("doc_id"), "held_out": held_out})
    return scored.withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding it gives the text back."""
    docs, pieces = table(spark, folder, "documents"), vocabulary()
    encoded = piece_sampling.encode(docs.select("doc_id", "text"), pieces, F.col("doc_id"))
    return piece_sampling.decode(encoded, pieces).select(
        "doc_id",
        F.when(F.col("pieces").isNotNull(), F.size("pieces")).alias("n_pieces"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"),
        "pieces",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = fold(3) == 1
    model = language_kernel.train(docs.where(~held_out))
    return language_kernel.identify(docs, model, {"doc_id": F.col("doc_id"), "held_out": held_out})


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in documents, also with other numbers, names and units."""
    return template_leaks.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, folder, "pages")
    return main_text.extract(pages, {"page_id": F.col("page_id"), "url": F.col("url")})


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles are 85 % the same."""
    return jaccard_join.near_duplicates(table(spark, folder, "documents"), words=4, percent=85)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in ``SHARDS`` shards of near equal bytes, equal texts together."""
    return shard_packing.pack(table(spark, folder, "documents"), SHARDS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = fold(5) == 0
    labels = table(spark, folder, "labels").select("doc_id", "quality")
    model = quality_model.train(docs.where(~held_out).join(labels, "doc_id"))
    scored = quality_model.rate(docs, model, {"doc_id": F.col("doc_id"), "held_out": held_out})
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose texts are equal but for white space, and which of them stays."""
    return exact_dedup.deduplicate(table(spark, folder, "documents"))


def _hex_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with digests of the output and of the text rebuilt from it."""
    moved = fill_in_middle.rearrange(table(spark, folder, "documents"))
    return moved.withColumn("output_sha256", _hex_digest(F.col("output"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
        _hex_digest(fill_in_middle.restored()).alias("restored_sha256"),
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every complete vector, with its error and that of all vectors with its label."""
    coded, codebooks = vector_codes.compress(table(spark, folder, "embeddings"))
    found = vector_codes.with_label_errors(coded).select("vec_id", "code", "error", "label_error")
    return found.withColumn("codebooks_sha256", F.lit(vector_codes.codebooks_digest(codebooks)))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that occur elsewhere, as a digest."""
    left = repeated_passages.remove_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
