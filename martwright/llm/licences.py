"""Sentence-based licence detection using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)

from martwright.functions.columns import any_of
from martwright.llm.corpus import plain_texts
from martwright.llm.licence_rules import (
    CATEGORY_PATTERNS,
    CUES,
    LEGAL_WORDING,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN,
    LicenceRule,
)

# Notices are often wrapped, so a line break ends a sentence only before a blank line or next to a one-line tag.
SENTENCE_END = (
    r"(?<=[.!?])(?<!\bv\.)\s+|(?<=met:|conditions:|restrictions:)\s+"
    r"|\n(?=[^\p{L}\p{N}\n]{0,20}(?:\n|spdx-|copyright [(©\d]|licen[cs]e:))"
    r"|\n(?<=-identifier:[^\n]{0,80}\n)"
)
MAX_UNKNOWN_SENTENCE_GAP = 1

# Regex replacements that normalise a lowercased sentence, applied in order.
NORMALISATIONS = (
    (r"licenc", "licens"),
    (r"(?<=\d)\+", " or later"),
    (r"(?:\bversion\s*|\bv\.?\s*|(?<=gpl)v)(?=\d)", " "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
)


def scan_licences(
    documents: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    cues: Sequence[str] = CUES,
) -> DataFrame:
    """Detect the licences declared anywhere in each document, without shuffling any text.

    Sentences containing one of the `cues` are normalised and labelled with the id of their first match in
    `sentence_patterns`. The `rules` are then matched in order against the sequence of ids; one unknown
    sentence with legal wording is allowed between consecutive sentences of a rule.

    Returns one row per document with `doc_id`, the recognised `sentence_ids` and `licences` in text order,
    `has_licence`, and the most restrictive `category`. Texts without a notice, including null or empty ones,
    get empty arrays and the category `none`. Rows with a null id are dropped, and ids are deduplicated.
    Other columns are ignored, and empty input gives an empty result.
    """

    def has_cue(text: Column) -> Column:
        return any_of(text.contains(cue) for cue in cues)

    def extract_candidates(text: Column) -> Column:
        return when(
            has_cue(text), F.filter(split(text, SENTENCE_END), has_cue)
        ).otherwise(array())

    def label_sentence(sentence: Column) -> Column:
        matches = (
            when(sentence.rlike(pattern), name)
            for name, pattern in sentence_patterns.items()
        )
        return coalesce(
            *matches,
            when(
                any_of(sentence.contains(keyword) for keyword in LEGAL_WORDING), UNKNOWN
            ),
        )

    labelled = (
        plain_texts(documents)
        .select("doc_id", lower("text").alias("text"))
        .select(
            "doc_id",
            transform(
                transform(extract_candidates(col("text")), _normalise_sentence),
                label_sentence,
            ).alias("ids"),
        )
        .withColumn("ids", array_compact("ids"))
    )
    known_ids = array_remove("ids", UNKNOWN)
    licences = when(
        size(known_ids) > 0, _match_licence_rules(col("ids"), rules)
    ).otherwise(array())
    return labelled.select(
        "doc_id", known_ids.alias("sentence_ids"), licences.alias("licences")
    ).withColumns(
        {
            "has_licence": size("licences") > 0,
            "category": _categorise_licences(col("licences")),
        }
    )


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in NORMALISATIONS:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _match_licence_rules(sentence_ids: Column, rules: Sequence[LicenceRule]) -> Column:
    """Find licences by serialising the ids as `<a><b>` and replacing each rule's matches, in order, with `[licence]`."""
    gap_pattern = f"(?:<{UNKNOWN}>){{0,{MAX_UNKNOWN_SENTENCE_GAP}}}"
    patterns = [
        gap_pattern.join(rf"\Q<{name}>\E" for name in rule.sentences) for rule in rules
    ]
    rewrites = lit(
        [[pattern, f"[{rule.licence}]"] for pattern, rule in zip(patterns, rules)]
    )
    serialised_ids = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    rewritten = aggregate(
        rewrites,
        serialised_ids,
        lambda acc, rewrite: regexp_replace(acc, rewrite[0], rewrite[1]),
    )
    return array_distinct(regexp_extract_all(rewritten, lit(r"\[(.+?)\]")))


def _categorise_licences(licences: Column) -> Column:
    def has_match(pattern: str) -> Column:
        return exists(licences, lambda licence: licence.rlike(pattern))

    return coalesce(
        *(
            when(has_match(pattern), name)
            for name, pattern in CATEGORY_PATTERNS.items()
        ),
        lit("none"),
    )
