"""Corpus pipeline: filter, clean, deduplicate, decontaminate and tokenise raw documents.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Its
result is materialized as Parquet in shared storage and read back, so losing an executor only
requires recomputing part of one stage. Every stage except the last preserves its input columns.
Stages handle edge cases the same way as their operators (see :mod:`sensorloom.llm`), and empty
input produces empty output.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from sensorloom.llm import stages
from sensorloom.llm.corpus import read_documents
from sensorloom.runtime.scratch import staged, materialize_to_parquet

STAGES = [
    ("toxicity", stages.without_toxic_documents),
    ("line_dedup", stages.without_boilerplate_lines),
    ("near_dedup", stages.without_near_duplicates),
    ("decontamination", stages.without_benchmark_quotes),
    ("byte_bpe", stages.as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, keeping only the final output."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, encode) = STAGES
    with ExitStack() as stack:
        for _, stage in filter_stages:
            docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return materialize_to_parquet(encode(spark, docs, sf_dir))
