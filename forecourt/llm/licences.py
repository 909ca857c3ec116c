"""Rule-based licence detection by sentence matching (based on German, Manabe and Inoue, ASE 2010).

Each text is split into sentences, which are normalised and mapped to the IDs of the known licence
sentences they contain. Ordered rules are then matched against the document's ID sequence. Each term of
an SPDX expression is treated as a separate sentence, so OR and AND expressions are reported the same way.
The scan is a single pass of Spark SQL functions, with no shuffle.

Edge cases: null, empty and unlicensed texts get no licences and the category `none`. Texts are never
truncated. If licences are equally restrictive, the one whose name sorts first is the primary licence.
Every input row produces an output row, including duplicates and rows with a null ID.
Empty input produces empty output. Other columns are ignored.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.frames import repartition_if_small
from forecourt.llm.licence_rules import (
    ANY_GRANT,
    CATEGORIES,
    NEGATION_PATTERN,
    FALLBACK_RULE,
    LATER_VERSION,
    RULES,
    SENTENCES,
    UNKNOWN_GRANT,
    Rule,
    Sentence,
)

NO_LICENCE = "none"
_NOTICE_OPENING = r"licen[cs]e:|spdx-|cc[ -]by|cc0|creative commons|(?:the )?(?:mit|isc|apache) licen[cs]e"
_UNFINISHED_LINE = r"\b(?:the|an?|under|of|by|to|or|and)[ \r]{0,4}\n"
# Split on terminal punctuation before whitespace, or on a line with no words. Notices are often hard-wrapped,
# so a single newline is a boundary only if the next line starts a notice and the current one is not mid-phrase.
SENTENCE_END = (
    r"(?<!\bv)[.!?](?=\s)|\n[^\p{L}\p{N}\n]*+\n"
    rf"|\n(?=[^\p{{L}}\p{{N}}\n]*+(?:{_NOTICE_OPENING}))(?<!{_UNFINISHED_LINE})"
)
# Matches one term of an SPDX expression. WITH exceptions only add permissions, so they are ignored.
SPDX_TERM = r"(?:spdx-licen[cs]e-identifier:|\G(?!\A)[ \t)]++(?:and|or)\b)[ \t(]*+([\w.+:-]*[\w+])(?:[ \t]+with[ \t]+[\w.-]+)?"


def scan_licences(
    documents: DataFrame,
    sentences: Mapping[str, Sentence] = SENTENCES,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return each document's `doc_id`, most restrictive `licence` and its `category`, all detected
    `licences` (most restrictive first), and the matched `sentence_ids` as evidence."""
    lowered = F.col("lowered")
    spdx_expanded = F.regexp_replace(
        lowered, SPDX_TERM, ". spdx-license-identifier: $1 . "
    )
    raw_sentences = F.split(
        F.when(lowered.contains("spdx-"), spdx_expanded).otherwise(lowered),
        SENTENCE_END,
    )
    candidates = F.filter(
        raw_sentences,
        lambda sentence: _may_match(sentence, [*sentences.values(), ANY_GRANT]),
    )
    matched_ids = F.transform(
        F.transform(candidates, _normalise_sentence),
        lambda sentence: _match_sentence_ids(sentence, sentences),
    )
    primary_match = F.get("found", 0)
    return (
        repartition_if_small(documents.select("doc_id", "text"))
        .withColumn("lowered", F.lower(F.coalesce("text", F.lit(""))))
        .withColumn("sentence_ids", F.flatten(matched_ids))
        .withColumn("found", _apply_rules(F.col("sentence_ids"), rules))
        .select(
            "doc_id",
            F.coalesce(primary_match.licence, F.lit(NO_LICENCE)).alias("licence"),
            F.coalesce(primary_match.category, F.lit(NO_LICENCE)).alias("category"),
            F.coalesce(F.array_distinct("found.licence"), F.array()).alias("licences"),
            "sentence_ids",
        )
    )


def _normalise_sentence(sentence: Column) -> Column:
    standardised = F.regexp_replace(
        F.replace(sentence, F.lit("licenc"), F.lit("licens")),
        r"(?<=\d)\+",
        " or later ",
    )
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(standardised, r"[^\p{L}\p{N}]+", " "), NEGATION_PATTERN, ""
        )
    )


def _may_match(text: Column, known_sentences: Iterable[Sentence]) -> Column:
    stems = {stem for spec in known_sentences for stem in spec.stems.split()}
    minimal_stems = sorted(
        stem for stem in stems if not any(other in stem for other in stems - {stem})
    )
    return reduce(or_, map(text.contains, minimal_stems))


def _match_sentence_ids(
    sentence: Column, known_sentences: Mapping[str, Sentence]
) -> Column:
    """Return the IDs of the known sentences found in a normalised sentence, ordered by match end position."""

    def build_match(sentence_id: str, spec: Sentence) -> Column:
        pattern = F.lit(spec.pattern)
        end = F.length(F.regexp_substr(sentence, pattern)) + F.regexp_instr(
            sentence, pattern
        )
        return F.struct(
            F.when(_may_match(sentence, [spec]), end).alias("end"),
            F.lit(sentence_id).alias("id"),
        )

    matches = F.array(
        *(
            build_match(sentence_id, spec)
            for sentence_id, spec in known_sentences.items()
        )
    )
    matched_ids = F.sort_array(F.filter(matches, lambda match: match.end.isNotNull()))[
        "id"
    ]

    def flag_unknown_grant(ids: Column) -> Column:
        is_unknown = (F.size(F.array_remove(ids, LATER_VERSION)) == 0) & sentence.rlike(
            ANY_GRANT.pattern
        )
        return F.when(is_unknown, F.array(F.lit(UNKNOWN_GRANT))).otherwise(ids)

    return F.transform(F.array(matched_ids), flag_unknown_grant)[0]


def _apply_rules(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """Return the matching rules, most restrictive first, or null if there are no sentence IDs."""

    def rule_to_struct(rule: Rule) -> Column:
        return F.struct(
            F.lit(CATEGORIES.index(rule.category)).alias("freedom"),
            F.lit(rule.licence).alias("licence"),
            F.lit(rule.category).alias("category"),
            F.lit(f"<{rule.sentences.split()[0]}>").alias("opening"),
            F.lit(rule.pattern).alias("pattern"),
            F.lit(rule is FALLBACK_RULE).alias("is_last_resort"),
        )

    def build_state(remaining_ids: Column, matched_rules: Column) -> Column:
        return F.struct(remaining_ids.alias("unread"), matched_rules.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        may_apply = F.contains(acc.unread, rule.opening) & ~(
            rule.is_last_resort & (F.size(acc.found) > 0)
        )
        updated = build_state(
            F.regexp_replace(acc.unread, rule.pattern, "|"),
            F.array_append(acc.found, rule),
        )
        return F.when(
            may_apply & F.regexp_like(acc.unread, rule.pattern), updated
        ).otherwise(acc)

    rule_array = F.array(*map(rule_to_struct, [*rules, FALLBACK_RULE]))
    initial = build_state(
        F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">")),
        F.slice(rule_array, 1, 0),
    )
    return F.when(
        F.size(sentence_ids) > 0,
        F.sort_array(F.aggregate(rule_array, initial, apply_rule).found),
    )
