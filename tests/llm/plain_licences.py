"""Pure-Python reference licence scanner: tries every pattern on every sentence, then matches rules by linear scan."""

import regex

from forecourt.llm import licence_rules as known
from forecourt.llm.licences import SENTENCE_END, SPDX_TERM


def sentence_ids(text: str) -> list[str]:
    ids = []
    for sentence in regex.split(
        SENTENCE_END,
        regex.sub(SPDX_TERM, r". spdx-license-identifier: \1 . ", text.lower()),
    ):
        standardized = regex.sub(
            r"(?<=\d)\+", " or later ", sentence.replace("licenc", "licens")
        )
        cleaned = regex.sub(
            known.NEGATION_PATTERN, "", regex.sub(r"[^\p{L}\p{N}]+", " ", standardized)
        ).strip()
        matches = {
            name: regex.search(entry.pattern, cleaned)
            for name, entry in known.SENTENCES.items()
        }
        matched_ids = [
            name
            for _, name in sorted(
                (match.end(), name) for name, match in matches.items() if match
            )
        ]
        is_unknown = {*matched_ids} <= {known.LATER_VERSION} and regex.search(
            known.ANY_GRANT.pattern, cleaned
        )
        ids += [known.UNKNOWN_GRANT] if is_unknown else matched_ids
    return ids


def _find_match_end(pattern: str, ids: list[str | None], position: int) -> int | None:
    for token in pattern.split():
        name = token.removeprefix("...")
        if name not in (
            ids[position : position + 1] if name == token else ids[position:]
        ):
            return None
        position = ids.index(name, position) + 1
    return position


def licences(ids: list[str | None]) -> list[str]:
    ids, matches = list(ids), set()
    for rule in known.RULES:
        for start in range(len(ids)):
            if end := _find_match_end(rule.sentences, ids, start):
                ids[start : _find_match_end(rule.appendix, ids, end) or end] = [None]
                matches.add((known.CATEGORIES.index(rule.category), rule.licence))
    fallback = (
        [known.FALLBACK_RULE.licence] if known.FALLBACK_RULE.sentences in ids else []
    )
    return [name for _, name in sorted(matches)] or fallback
