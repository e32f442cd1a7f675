"""The text operators applied to whole tables: each function takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import divergence, languages, neighbours, packing, passages, repetition, simhash, small_worlds, token_files, toxicity, vectors, whitening
from clicklens.llm.word_bpe import word_bpe
from clicklens.llm.words import slices
from clicklens.session import checkpoint_root, new_work_dir

END_ID = 2
BYTE_IDS = 50_257
SEQUENCE_TOKENS = 1024
LEAST_TOXIC = 0.7
VECTOR_STEPS = 256
WHITENING_STEPS = 64
WHITENING_ORIGIN = 1_000_000
WHITENED_COMPONENTS = 16


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, over integer components."""
    checkpoint_root(spark)
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * VECTOR_STEPS).cast("double"))
    rows = vectors.usable_vectors(table(spark, tables_dir, "embeddings"), "embedding").select("vec_id", steps.alias("vector"))
    return neighbours.nearest_by_product(rows.where("vec_id % 50 = 0"), rows, 5).withColumn("score", F.col("score").cast("long"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of fifty words or more that stand at several places, by word positions."""
    checkpoint_root(spark)
    return passages.shared_passages(table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, symbols, repeats and verdict of every document."""
    return repetition.quality_report(table(spark, tables_dir, "documents"))


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, read the files back, and describe each document's ids."""
    folder = new_work_dir(spark, "token-files")
    documents = table(spark, tables_dir, "documents")
    token_files.write_token_files(documents, folder, tokenizer_file("byte_bpe_50k.json"), END_ID, BYTE_IDS)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in four bits or fewer."""
    checkpoint_root(spark)
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4, most_bits=4)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, with its source in the place of a host."""
    checkpoint_root(spark)
    return languages.languages_of(languages.document_evidence(table(spark, tables_dir, "documents")), "doc_id")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, address suffix and host."""
    checkpoint_root(spark)
    return languages.languages_of(languages.page_evidence(table(spark, tables_dir, "pages")), "page_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of at most SEQUENCE_TOKENS."""
    checkpoint_root(spark)
    documents = table(spark, tables_dir, "documents")
    pieces = packing.token_pieces(documents, tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)
    described = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).checkpoint()
    return packing.pack(described, SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones that aren't held out."""
    checkpoint_root(spark)
    documents = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").select(F.col("doc_id").alias("labelled_id"), "toxic")
    labels = labels.where(~toxicity.held_out(F.col("labelled_id")))
    labelled = documents.join(labels, F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "toxic")
    scored = toxicity.score_texts(documents, toxicity.train(labelled))
    return scored.select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= LEAST_TOXIC).cast("int").alias("predicted"),
        "passages",
    )


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the word tokenizer, decode it again, and describe both by checksums."""
    path = tokenizer_file("word_bpe_49k.json")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(path)
        numbers = [str(k).encode() for k in range(len(bpe.names))]
        for batch in slices(batches):
            ids, begins = bpe.encode(batch.column("text"))
            encoded, decoded = [], []
            for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
                encoded.append(hashlib.sha256(b" ".join([numbers[k] for k in ids[a:b].tolist()])).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids[a:b])).hexdigest())
            columns = [batch.column("doc_id"), pa.array(begins[1:] - begins[:-1]), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return table(spark, tables_dir, "documents").select("doc_id", "text").mapInArrow(describe, schema)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the terms that mark each source."""
    checkpoint_root(spark)
    return divergence.source_divergence(spark, table(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading whitened components of every vector, over components counted in steps of 1 / WHITENING_STEPS."""
    checkpoint_root(spark)
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * WHITENING_STEPS) + WHITENING_ORIGIN)
    usable = vectors.usable_vectors(table(spark, tables_dir, "embeddings"), "embedding")
    return whitening.whiten(usable.select("vec_id", steps.alias("vector")), WHITENED_COMPONENTS)


def close_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the ten nearest vectors of every hundredth vector."""
    checkpoint_root(spark)
    rows = table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return small_worlds.nearest_by_distance(spark, rows.where("vec_id % 100 = 0"), rows, 10)
