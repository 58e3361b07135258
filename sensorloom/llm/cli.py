"""Apply one text operator to a Parquet table of documents, and write its result as Parquet."""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sensorloom.cli.options import CommandGroup, option, combine_options
from sensorloom.llm import bpe
from sensorloom.llm.boilerplate import MIN_SITES, remove_boilerplate
from sensorloom.llm.decontamination import measure_contamination
from sensorloom.llm.fingerprints import with_fingerprints
from sensorloom.llm.language_id import identify_language, train_identifier
from sensorloom.llm.language_model import score_texts, train_language_model
from sensorloom.llm.near_duplicates import near_duplicate_groups
from sensorloom.llm.personal_data import find_personal_data
from sensorloom.llm.phrase_index import WINDOW_WORDS
from sensorloom.llm.token_store import write_token_store
from sensorloom.llm.tokenizer import DocumentTokenizer
from sensorloom.llm.toxicity import score_toxicity, train_toxicity
from sensorloom.runtime.session import build_session

commands = CommandGroup()

_TABLE_OPTIONS = combine_options(
    option("--documents", required=True, help="table with doc_id and text"),
    option("--target", required=True, help="new folder for the result"),
)
_TRAIN_ON_OPTION = option(
    "--train-on", help="documents to learn from (default: the same)"
)


@commands.add(
    _TABLE_OPTIONS, option("--ranks", required=True, help="byte-level BPE rank file")
)
def encode(spark: SparkSession, args: Namespace) -> None:
    """Encode texts as byte-level BPE ids."""
    encoded = bpe.encode(spark.read.parquet(args.documents), bpe.load_ranks(args.ranks))
    encoded.select("doc_id", "ids").write.parquet(args.target)


@commands.add(_TABLE_OPTIONS)
def near_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Group exact and near duplicates, and flag one representative per group."""
    near_duplicate_groups(spark.read.parquet(args.documents)).write.parquet(args.target)


@commands.add(
    _TABLE_OPTIONS,
    _TRAIN_ON_OPTION,
    option("--labels", required=True, help="doc_id and toxic"),
)
def toxicity(spark: SparkSession, args: Namespace) -> None:
    """Score texts for toxicity."""
    paths = args.documents, args.train_on or args.documents, args.labels
    docs, training_docs, labels = map(spark.read.parquet, paths)
    score_toxicity(docs, train_toxicity(training_docs, labels)).write.parquet(
        args.target
    )


@commands.add(
    _TABLE_OPTIONS,
    option("--vocabulary", required=True, help="file of the tokenizers library"),
    option("--end-id", type=int, required=True, help="id that ends each document"),
    option(
        "--by-word",
        action="store_true",
        help="faster, for vocabularies that drop white space",
    ),
)
def token_store(spark: SparkSession, args: Namespace) -> None:
    """Write raw token shards with an index for lookup by id."""
    tokenizer = DocumentTokenizer(args.vocabulary, args.end_id, args.by_word)
    write_token_store(spark.read.parquet(args.documents), tokenizer, args.target)


@commands.add(_TABLE_OPTIONS)
def fingerprints(spark: SparkSession, args: Namespace) -> None:
    """Add a fuzzy-hash fingerprint to each document."""
    with_fingerprints(spark.read.parquet(args.documents)).write.parquet(args.target)


@commands.add(_TABLE_OPTIONS, _TRAIN_ON_OPTION)
def language_model(spark: SparkSession, args: Namespace) -> None:
    """Score texts by their probability under a language model."""
    model = train_language_model(spark.read.parquet(args.train_on or args.documents))
    score_texts(spark.read.parquet(args.documents), model).write.parquet(args.target)


@commands.add(_TABLE_OPTIONS, option("--min-sites", type=int, default=MIN_SITES))
def boilerplate(spark: SparkSession, args: Namespace) -> None:
    """Remove boilerplate lines shared by many sources."""
    cleaned = remove_boilerplate(spark.read.parquet(args.documents), args.min_sites)
    cleaned.write.parquet(args.target)


@commands.add(_TABLE_OPTIONS, _TRAIN_ON_OPTION)
def language_id(spark: SparkSession, args: Namespace) -> None:
    """Predict each text's language, training on rows with a non-null lang."""
    identifier = train_identifier(spark.read.parquet(args.train_on or args.documents))
    identify_language(spark.read.parquet(args.documents), identifier).write.parquet(
        args.target
    )


@commands.add(_TABLE_OPTIONS)
def personal_data(spark: SparkSession, args: Namespace) -> None:
    """List the spans of personal data in each text."""
    find_personal_data(spark.read.parquet(args.documents)).write.parquet(args.target)


@commands.add(
    _TABLE_OPTIONS,
    option("--benchmark", required=True, help="table with item_id and text"),
    option(
        "--window",
        type=int,
        default=WINDOW_WORDS,
        help="consecutive words that make a hit",
    ),
    option("--slop", type=int, default=0, help="other words that may stand among them"),
)
def benchmark_overlap(spark: SparkSession, args: Namespace) -> None:
    """Find document spans that overlap with a benchmark."""
    docs, benchmark = map(spark.read.parquet, (args.documents, args.benchmark))
    measure_contamination(docs, benchmark, args.window, args.slop).write.parquet(
        args.target
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="sensorloom.llm", description=__doc__)
    commands.add_to(parser.add_subparsers(metavar="COMMAND", required=True).add_parser)
    args = parser.parse_args(argv)
    args.run(spark or build_session(), args)
