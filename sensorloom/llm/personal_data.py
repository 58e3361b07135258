"""PII detection by pattern bootstrapping from validated seed matches.

Email addresses, IP addresses, card numbers and phone numbers in standard formats are the seeds.
Their surrounding words are context patterns, which form a bipartite graph with the candidate
identifiers they occur with. Confidence is propagated iteratively over that graph, and
high-confidence patterns detect identifiers in formats that no rule covers. No Python runs on the
executors.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    try_element_at,
    when,
)

from sensorloom.llm.corpus import (
    ROW_KEY,
    pack_row_struct,
    select_with_row_key,
    unpack_row_struct,
)
from sensorloom.operators.joins import broadcast_if_small, join_null_safe
from sensorloom.runtime.scratch import staged, materialize_to_parquet

# Seed regexes, in tie-break order for spans with the same start. Lookbehinds and possessive
# quantifiers do not affect the matches; they ensure linear time and bounded stack on long inputs.
SEED_FORMATS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(SEED_FORMATS)

# A candidate identifier contains a digit or an @ and consists of alphanumeric groups separated by
# single punctuation marks or, between digits, by a space or a closing parenthesis.
_ALPHANUMERIC = r"[\p{L}\p{N}]"
_MARK = r"[._%+@:/-]"
_IDENTIFIER = (
    rf"(?<!{_ALPHANUMERIC})(?<!{_ALPHANUMERIC}{_MARK})(?:\+|\((?=[0-9]++\)))?"
    rf"(?=(?:\p{{L}}++[._%+:/-]?)*+[0-9@]){_ALPHANUMERIC}++"
    rf"(?:(?:{_MARK}|(?<=[0-9])(?:\)\x20?|\x20)(?=[0-9])){_ALPHANUMERIC}++)*+"
)
_IDENTIFIER_LENGTHS = (6, 128)
_CONTEXT_CHARACTERS = 64


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and limits for pattern bootstrapping.

    A pattern's confidence for a kind is the total confidence of its distinct instances of that
    kind, divided by the sum of its overall distinct instance count and the smoothing term
    ``doubt``. A pattern is accepted once it reaches ``min_confidence`` and has ``min_support``
    instances of that kind. An instance inherits the confidence of its best pattern, so confidence
    decays with distance from the seeds. ``passes`` is the maximum number of iterations.
    """

    min_confidence: float = 0.7
    min_support: int = 5
    doubt: float = 2.0
    passes: int = 3


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``personal_data``, an array of (kind, start, end, is_seed, confidence) spans.

    Spans are sorted by start, then kind. Offsets are in code points and ends are exclusive. Seeds
    are the leftmost non-overlapping matches per kind, excluding those that fail validation; seeds
    of different kinds may overlap. Discovered spans never overlap a seed. Null and empty texts get
    an empty array. Patterns count distinct values, so duplicate rows and texts add no evidence.
    """
    with ExitStack() as stack:
        mentions = stack.enter_context(staged(find_mentions(docs)))
        instances = _bootstrap(mentions, config, stack)
        seeds = mentions.where(col("kind").isNotNull()).withColumn(
            "confidence", lit(1.0)
        )
        candidates = mentions.where(col("kind").isNull()).drop("kind")
        discovered = candidates.join(broadcast_if_small(instances), "value")
        spans = seeds.withColumn("is_seed", lit(True)).unionByName(
            discovered.withColumn("is_seed", lit(False))
        )
        doc_spans = materialize_to_parquet(
            spans.groupBy(*ROW_KEY).agg(_ordered_spans().alias("spans"))
        )
    joined = join_null_safe(pack_row_struct(docs), doc_spans, ROW_KEY, "left")
    return unpack_row_struct(joined, personal_data=coalesce("spans", array()))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Extract seeds and candidates (null ``kind``) with their span, value and context patterns."""
    value, form = col("value"), col("form")
    match_window = Window.partitionBy(*ROW_KEY, "form").orderBy("number")
    end = F.sum(col("gap") + length(value)).over(match_window)
    matches = (
        _find_matches(docs).distinct().repartition(*ROW_KEY).withColumn("end", end)
    )
    valid = matches.where(_is_valid_format(form, value)).withColumns(
        {"start": col("end") - length(value), "kind": when(form.isin(*KINDS), form)}
    )

    is_seed = col("kind").isNotNull()
    doc_window = Window.partitionBy(*ROW_KEY)
    max_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = (max_seed_end > col("start")) | (next_seed_start < col("end"))
    mentions = valid.withColumn(
        "stays", is_seed | ~coalesce(overlaps, lit(False))
    ).where("stays")
    patterns = _context_patterns(col("before"), col("after")).alias("patterns")
    return mentions.select(*ROW_KEY, "kind", "start", "end", "value", patterns)


def _find_matches(docs: DataFrame) -> DataFrame:
    """Return one row per regex match of each ``form``, with its surrounding context.

    ``number`` is the match index and ``gap`` is the distance from the end of the previous match.
    """
    forms = [
        struct(
            lit(name).alias("form"),
            regexp_extract_all("text", lit(pattern), 0).alias("value"),
            split("text", pattern).alias("before"),
        )
        for name, pattern in {**SEED_FORMATS, "identifier": _IDENTIFIER}.items()
    ]
    # Prefilter the texts: every format requires a digit or an @.
    texts = select_with_row_key(docs.where(col("text").rlike("[0-9@]")), "text")
    per_form = texts.select(*ROW_KEY, inline(array(*forms)))
    with_after = per_form.withColumn("after", F.slice("before", 2, array_size("value")))
    zipped = posexplode(arrays_zip("value", "before", "after")).alias("number", "match")
    matches = with_after.select(*ROW_KEY, "form", zipped).select(
        *ROW_KEY, "form", "number", "match.*"
    )
    return matches.where(col("value").isNotNull()).withColumns(
        {
            "gap": length("before"),
            "before": right("before", lit(_CONTEXT_CHARACTERS)),
            "after": left("after", lit(_CONTEXT_CHARACTERS)),
        }
    )


def _is_valid_format(form: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    return (
        when(form == "email", True)
        .when(form == "ip", value.rlike(rf"^{octet}\.{octet}\.{octet}\.{octet}$"))
        .when(
            form == "card", when(length(digits).between(12, 19), _passes_luhn(digits))
        )
        .when(form == "phone", length(digits).between(9, 15))
        .otherwise(length(value).between(*_IDENTIFIER_LENGTHS) & value.rlike("[0-9@]"))
    )


def _passes_luhn(digits: Column) -> Column:
    def add_digit(acc: Column, position: Column) -> Column:
        digit = substring(digits, -position, 1).cast("int")
        weighted = when(position % 2 == 0, digit * 2).otherwise(digit)
        return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

    return aggregate(sequence(lit(1), length(digits)), lit(0), add_digit) % 10 == 0


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the previous word, previous two, both neighbours and next two.

    Patterns with a missing word are omitted.
    """

    def word_at(context: Column, index: int) -> Column:
        normalized = regexp_replace(lower(context), "[0-9]+", "0")
        return try_element_at(
            regexp_extract_all(normalized, lit(r"\S+"), 0), lit(index)
        )

    space, placeholder = lit(" "), lit("\t")
    return array_compact(
        array(
            concat(word_at(before, -1), placeholder),
            concat(word_at(before, -2), space, word_at(before, -1), placeholder),
            concat(word_at(before, -1), placeholder, word_at(after, 1)),
            concat(placeholder, word_at(after, 1), space, word_at(after, 2)),
        )
    )


def _bootstrap(
    mentions: DataFrame, config: BootstrapConfig, stack: ExitStack
) -> DataFrame:
    """Return kind and confidence per ``value`` that is a seed or matches an accepted pattern."""

    def stage(df: DataFrame) -> DataFrame:
        return stack.enter_context(staged(df))

    edges = stage(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )
    seeds = mentions.where(col("kind").isNotNull())
    seed_instances = seeds.select("value", "kind", lit(1.0).alias("confidence"))
    instances = stage(_best_kind(seed_instances, "value"))
    pattern_counts = edges.groupBy("pattern").agg(count("*").alias("size"))
    frequent = stage(pattern_counts.where(col("size") >= config.min_support))

    instance_count = instances.count()
    for _ in range(config.passes):
        grouped = edges.join(instances, "value").groupBy("pattern", "kind")
        stats = grouped.agg(
            count("*").alias("support"), F.sum("confidence").alias("evidence")
        )
        scored = stats.where(col("support") >= config.min_support).join(
            frequent, "pattern"
        )
        confidence = col("evidence") / (col("size") + config.doubt)
        accepted = scored.where(confidence >= config.min_confidence)
        patterns = stage(
            _best_kind(accepted.withColumn("confidence", confidence), "pattern")
        )
        candidates = edges.join(broadcast_if_small(patterns), "pattern").drop("pattern")
        instances = stage(_best_kind(instances.unionByName(candidates), "value"))
        previous_count = instance_count
        instance_count = instances.count()
        if instance_count == previous_count:
            break
    return instances


def _best_kind(candidates: DataFrame, key: str) -> DataFrame:
    best = F.max(struct("confidence", "kind")).alias("best")
    return candidates.groupBy(key).agg(best).select(key, "best.kind", "best.confidence")


def _ordered_spans() -> Column:
    rank = array_position(lit(list(KINDS)), col("kind"))
    span = struct("kind", "start", "end", "is_seed", "confidence").alias("span")
    return sort_array(collect_list(struct("start", rank.alias("rank"), span)))["span"]
