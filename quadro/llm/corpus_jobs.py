"""Jobs of ``(spark, data folder)`` that run the operators on the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.llm.exact_dedup import exact_duplicates
from quadro.llm.jaccard_join import similar_documents
from quadro.llm.kd_sharding import shard_documents
from quadro.llm.language_id import fit_language_model, identify_languages
from quadro.llm.line_dedup import repeated_lines
from quadro.llm.minhash_dedup import near_duplicates
from quadro.llm.packing import pack_documents
from quadro.llm.sentencepiece_codec import decode_texts, encode_texts
from quadro.llm.token_alignment import align_tokens, score_links
from quadro.llm.toxicity import fit_toxicity, score_toxicity
from quadro.llm.vector_search import nearest_vectors
from quadro.sources.stored import read_table


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, dealt by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that was not learned from.  A document with
    null text or without letters gets ``und`` and score 0.
    """
    documents = read_table(spark, sf_dir, "documents")
    model = fit_language_model(documents.where(~in_fold(4, 2)))
    predicted = identify_languages(documents, model)
    return predicted.select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third that was not learned from.
    """
    documents = read_table(spark, sf_dir, "documents")
    learned = documents.where(~in_fold(3, 1))
    languages = fit_language_model(learned)
    net = fit_toxicity(learned, read_table(spark, sf_dir, "labels"), languages)
    scored = score_toxicity(documents, net, languages)
    return scored.select("doc_id", in_fold(3, 1).alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens packed into training windows with hardly any padding."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the group of equal texts it is in and whether it is the one that stays."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding among all others."""
    return nearest_vectors(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, copies of a text side by side."""
    sharded = shard_documents(read_table(spark, sf_dir, "documents"), shards=16)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def sentencepiece_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and the text decoded from them again."""
    model = tokenizer_file("piece_bpe_32k.model")
    return decode_texts(encode_texts(read_table(spark, sf_dir, "documents"), model), model)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document its class of near duplicates and whether it is the one that stays."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def repeated_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every line of every document the group of near-equal lines it is in and whether it stays."""
    found = repeated_lines(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "line_no", "group_lines", "first_doc_id", "kept")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document how its tokens by two vocabularies align, and how common the linked pairs are."""
    documents = read_table(spark, sf_dir, "documents")
    return score_links(align_tokens(documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")))


def shingle_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the size of its shingle set and the documents it is linked with by near-equal sets."""
    return similar_documents(read_table(spark, sf_dir, "documents"))
