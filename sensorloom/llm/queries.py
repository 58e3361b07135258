"""Reports that apply each text operator to a whole corpus, one row per document.

Each takes a Spark session and the directory containing ``documents``, ``labels`` and ``benchmark``.
Vocabulary files are loaded from the directory set by the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    sort_array,
    transform,
)

from sensorloom.llm import bpe
from sensorloom.llm.boilerplate import remove_boilerplate
from sensorloom.llm.corpus import read_corpus_table, read_documents
from sensorloom.llm.decontamination import measure_contamination
from sensorloom.llm.language_id import identify_language, train_identifier
from sensorloom.llm.language_model import score_texts, train_language_model
from sensorloom.llm.near_duplicates import near_duplicate_groups
from sensorloom.llm.personal_data import KINDS, find_personal_data
from sensorloom.llm.token_store import get_storage_keys, read_tokens, write_token_store
from sensorloom.llm.tokenizer import DocumentTokenizer
from sensorloom.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from sensorloom.runtime.scratch import new_scratch_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def vocabulary_path(filename: str) -> str:
    """Return the path of a vocabulary file in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def in_fold(fold: int, *, of: int) -> Column:
    """Return whether ``doc_id`` hashes (CRC-32) to the given fold; null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def encode_with_digest(docs: DataFrame, ranks: bpe.Ranks) -> DataFrame:
    """Encode each document as byte-level BPE ``ids``, with their count and SHA-256 digest."""
    return bpe.encode(docs, ranks).select(
        "doc_id",
        array_size("ids").cast("bigint").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        "ids",
    )


def with_decoded_digest(encoded: DataFrame, ranks: bpe.Ranks) -> DataFrame:
    """Add the SHA-256 digest of the decoded text to the output of :func:`encode_with_digest`."""
    digest = sha2("decoded", 256).alias("decoded_sha256")
    return bpe.decode(encoded, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", digest, "ids"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's byte-level BPE token count and digests of its ids and decoded text."""
    docs = read_documents(spark, data_dir)
    ranks = bpe.load_ranks(vocabulary_path(BYTE_RANKS_FILE))
    return with_decoded_digest(encode_with_digest(docs, ranks), ranks).drop("ids")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, and count the lines removed per document."""
    cleaned = remove_boilerplate(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "source", "n_lines", "n_removed", "text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the seed spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_seeds(kind: str) -> Column:
        return array_size(F.filter(seeds, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    seeds = F.filter("personal_data", lambda span: span["is_seed"])
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_seeds(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(seeds), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's words covered by benchmark 10-grams, and summarize the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_list = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return measure_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_list, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 75% five-word shingle similarity and flag the documents to keep."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's toxicity, holding out a third of the documents' labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, of=3)
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, of=4)
    return identify_language(docs, train_identifier(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's log10 probability, holding out a seventh of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, of=7)
    model = train_language_model(docs, held_out=held_out)
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store in shared scratch space and read each document by key."""
    docs = read_corpus_table(spark, data_dir, "documents")
    store_uri = new_scratch_path(spark, "tokens")
    vocab_path = vocabulary_path(WORD_VOCABULARY_FILE)
    write_token_store(
        docs, DocumentTokenizer(vocab_path, END_OF_DOCUMENT, by_word=True), store_uri
    )
    tokens = read_tokens(get_storage_keys(docs), store_uri)
    return tokens.select(
        "doc_id", "start", "n_tokens", crc32("id_bytes").alias("ids_crc32")
    )
