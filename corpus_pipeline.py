"""Turn raw documents into packed training sequences.

Each stage takes what the one before kept and hands on the columns of
`documents` and a row's number, by which rows are told apart even if they repeat or
have no doc_id; the last returns the pieces of the packed sequences.  Results are
written as Parquet between stages, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import languages, packing, passages, repetition, simhash
from clicklens.llm.queries import END_ID, SEQUENCE_TOKENS, tokenizer_file
from clicklens.session import checkpoint_root, new_work_dir


ROW = "__row"  # number of a row, kept between stages


def numbered(docs: DataFrame) -> DataFrame:
    """Add ROW, which no two rows share, in the order of doc_id; rows without doc_id come last."""
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    return docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(ROW, F.monotonically_increasing_id())


def by_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Some columns, with the row's number in the place of doc_id, which may be missing or repeated."""
    return docs.select(F.col(ROW).alias("doc_id"), *columns)


def with_verdict(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that `verdicts` (kept, and a row's number as doc_id) keeps."""
    kept = verdicts.where("kept").select(F.col("doc_id").alias(ROW))
    return docs.join(kept, ROW, "left_semi").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and don't repeat themselves; those without text go."""
    return repetition.good_documents(numbered(docs))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that their text shows; those without letters go."""
    checkpoint_root(spark)
    evidence = languages.document_evidence(by_row(docs, "text", "lang", "source"))
    return with_verdict(docs, languages.languages_of(evidence, "doc_id"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest doc_id, or any of these if several have it.

    Documents without words are duplicates of each other.
    """
    checkpoint_root(spark)
    groups = simhash.near_duplicates(by_row(docs, "text"), shingle_words=4, most_bits=4)
    return with_verdict(docs, groups.select("doc_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def without_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those without words stay as they are."""
    checkpoint_root(spark)
    whole = F.struct(*(c for c in docs.columns if c not in ("text", "n_chars"))).alias("whole")
    cut = passages.without_repeats(by_row(docs, "text", whole))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.select("text", n_chars.alias("n_chars"), "whole.*").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of whole documents, as pieces with their ids and places; null texts count as empty."""
    folder = new_work_dir(spark, "pieces")
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)
    pieces.write.option("compression", "zstd").parquet(folder)
    return packing.pack(spark.read.parquet(folder), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("shared passages", without_shared_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
