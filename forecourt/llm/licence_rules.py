"""Sentence patterns that identify licences, and the rules that map sentence sequences to licences.

Patterns match normalised sentences: lowercased, with the American spelling of "license", and with
non-alphanumeric characters collapsed to single spaces. Licences use SPDX identifiers where available.
"""

import re
from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "unknown",
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "permissive",
    "public-domain",
)

# A negated clause is not a grant, even if it names a licence. The rest of the sentence is still matched.
NEGATION_PATTERN = (
    r"(?:\b(?:not|never|no longer)|n t) (?:(?:be )?(?:released|distributed|available|published) under"
    r"|(?:\w+ ){0,3}?licensed)\b.*?(?=\bbut\b|$)"
)


class Sentence(NamedTuple):
    """A sentence regex with a cheap substring prefilter: every match of `pattern` contains one of `stems`."""

    stems: str
    pattern: str


class Rule(NamedTuple):
    """Detects a licence when the space-separated IDs in `sentences` are consecutive among the matched IDs.

    An ID prefixed with "..." may follow after any gap, which is treated as part of the licence text.
    The `appendix` IDs are an optional suffix that is consumed by the same match.
    """

    licence: str
    category: str
    sentences: str
    appendix: str = ""

    @property
    def pattern(self) -> str:
        """The rule as a regular expression over sentence IDs in angle brackets."""
        return f"{_build_sequence_pattern(self.sentences)}(?:{_build_sequence_pattern(self.appendix)})?"


def _build_sequence_pattern(sentence_ids: str) -> str:
    tokens = (name.rpartition("...") for name in sentence_ids.split())
    return "".join(
        f"(?>{'.*?' if gap else ''}<{re.escape(name)}>)" for _, gap, name in tokens
    )


def _sentence_from_phrase(pattern: str) -> Sentence:
    """Build a `Sentence` from a phrase, using its longest word outside parentheses as the stem."""
    literal_words = re.findall("[a-z]+", re.sub(r"\(.*?\)|licens", " ", pattern))
    return Sentence(max(literal_words, key=len), rf"\b{pattern}\b")


_VERSION_PATTERN = (
    r" ?(?:(?:as published by the free software foundation )?(?:either )?version |v ?)?"
)


def _gnu_licence_spec(
    acronym: str, qualifier: str, version: str
) -> tuple[str, str, str]:
    name = rf"(?:gnu {qualifier}general public license|(?:gnu )?{acronym})"
    return (
        "copyleft",
        "gnu gpl",
        (
            rf"{name}{_VERSION_PATTERN}{version}"
            if version
            else rf"{name}(?!{_VERSION_PATTERN}\d)"
        ),
    )


def _creative_commons_spec(
    category: str, short_suffix: str, long_suffix: str
) -> tuple[str, str, str]:
    no_extra_terms = r"(?! (?:nc|nd|sa|non ?commercial|no ?deriv|share ?alike))"
    return (
        category,
        "cc commons",
        rf"(?:cc by{short_suffix}|creative commons attribution{long_suffix}){no_extra_terms}",
    )


# Licences that can be granted by name, mapped to (category, prefilter stems, name pattern).
_NAMED_LICENCES = {
    "MIT": (
        "permissive",
        "mit expat",
        r"(?:mit|expat) license\b|(?<= )mit(?! 0| no attribution)|mit(?= licensed)",
    ),
    "MIT-0": ("permissive", "mit", r"mit 0|mit no attribution"),
    "Apache-2.0": (
        "permissive",
        "apache",
        rf"apache(?: software)?(?: license)?{_VERSION_PATTERN}2",
    ),
    "BSD-2-Clause": ("permissive", "bsd", r"bsd 2 clause|2 clause bsd|simplified bsd"),
    "BSD-3-Clause": (
        "permissive",
        "bsd",
        r"bsd 3 clause|3 clause bsd|(?:new|modified) bsd",
    ),
    "BSD-4-Clause": ("permissive", "bsd", r"bsd 4 clause|4 clause bsd|original bsd"),
    "0BSD": ("permissive", "bsd", r"0bsd|zero clause bsd"),
    "ISC": ("permissive", "isc", r"isc license\b|(?<= )isc"),
    "Zlib": ("permissive", "zlib", r"zlib license\b|(?<= )zlib"),
    "BSL-1.0": ("permissive", "boost bsl", r"boost software license|bsl 1 0"),
    "Artistic-1.0": (
        "copyleft",
        "artistic",
        rf"artistic 1 0(?: perl)?|artistic license(?!{_VERSION_PATTERN}2)",
    ),
    "MPL-1.1": (
        "copyleft",
        "mozilla mpl",
        rf"(?:mozilla public license|mpl){_VERSION_PATTERN}1 1",
    ),
    "MPL-2.0": (
        "copyleft",
        "mozilla mpl",
        rf"(?:mozilla public license|mpl){_VERSION_PATTERN}2",
    ),
    "EPL-2.0": (
        "copyleft",
        "eclipse epl",
        rf"(?:eclipse public license|epl){_VERSION_PATTERN}2",
    ),
    "GPL-1.0": _gnu_licence_spec("gpl", "", "1"),
    "GPL-2.0": _gnu_licence_spec("gpl", "", "2"),
    "GPL-3.0": _gnu_licence_spec("gpl", "", "3"),
    "GPL": _gnu_licence_spec("gpl", "", ""),
    "LGPL-2.0": _gnu_licence_spec("lgpl", "(?:lesser|library) ", r"2(?! 1\b)"),
    "LGPL-2.1": _gnu_licence_spec("lgpl", "lesser ", "2 1"),
    "LGPL-3.0": _gnu_licence_spec("lgpl", "lesser ", "3"),
    "LGPL": _gnu_licence_spec("lgpl", "(?:lesser|library) ", ""),
    "AGPL-3.0": _gnu_licence_spec("agpl", "affero ", "3"),
    "GFDL": ("copyleft", "gnu gfdl", r"gnu free documentation license|gfdl"),
    "CC-BY": _creative_commons_spec("permissive", "", ""),
    "CC-BY-SA": _creative_commons_spec("copyleft", " sa", " share ?alike"),
    "CC-BY-ND": _creative_commons_spec("no-derivatives", " nd", r" no ?deriv\w*"),
    "CC-BY-NC": _creative_commons_spec("non-commercial", " nc", " non ?commercial"),
    "CC-BY-NC-SA": _creative_commons_spec(
        "non-commercial", " nc sa", " non ?commercial share ?alike"
    ),
    "CC-BY-NC-ND": _creative_commons_spec(
        "non-commercial", " nc nd", r" non ?commercial no ?deriv\w*"
    ),
    "CC0-1.0": ("public-domain", "cc commons", r"cc0|creative commons zero"),
    "Unlicense": ("public-domain", "licen", r"unlicense"),
}

# Only these connecting words and other licence names may appear between a grant phrase and a licence name.
_LINKING_WORDS = (
    "a|an|and|any|at|both|conditions|either|later|licenses?|of|only|option|or|terms|the|version|your"
    r"|[al]?gpl\w*|apache|bsd|by|cc0?|clause|general|gnu|isc|lesser|mit|mozilla|mpl|nc|nd|public|sa|zlib|v?\d+"
)
_GRANT_PATTERN = (
    r"(?:\b(?:(?:licensed|released|distributed|available|published|provided|(?:modify|distribute|use) it|but) under"
    r"|under the terms of|governed by|subject to the(?= terms of| mozilla))|^license)"
    rf" (?:(?:{_LINKING_WORDS}) ){{0,14}}?"
)
_HEADING_END_PATTERN = (
    r"(?: (?:v|version|license|only|or later|international|universal|unported|public|\d+)\b){0,8}"
    r"(?:$| copyright\b| https?\b| [a-z]{3,9} (?:19|20)\d\d\b)"
)


def _build_grant_sentence(stems: str, name_pattern: str) -> Sentence:
    """Build a `Sentence` that matches a licence name in a grant, heading or SPDX term, but not a passing mention."""
    name = rf"(?>{name_pattern})\b"
    alternatives = [
        rf"{_GRANT_PATTERN}{name}",
        rf"^(?:the )?{name}(?={_HEADING_END_PATTERN})",
        rf"^spdx license identifier {name}(?=(?: \d+){{0,3}}(?: only| or later)?$)",
        rf"(?:^|\b(?:is|are) ){name}(?=(?: 0)? licensed\b)",
        rf"\b(?=cc[ 0]){name}(?= \d \d(?: international| unported)?$)",
    ]
    return Sentence(stems, "|".join(alternatives))


LATER_VERSION = "later-version"
# Distinctive phrases from the full licence texts.
_PASSAGES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"this permission notice (?:\w+ ){0,4}shall be included in all copies",
    "bsd-grant": "redistribution and use in source and binary forms",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features",
    "bsd-endorsement": "to endorse or promote products derived from this software",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "isc-notice": "this permission notice appear in all copies",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "unencumbered": "free and unencumbered software",
    "public-domain": "(?:released|dedicated|placed|work is) (?:in|to|into) the public domain",
    "as-is": r"is provided (?:\w+ ){0,6}as is",
    "rights-reserved": "all rights reserved",
    "end-of-terms": "end of terms and conditions",
    "apache-terms": "terms and conditions for use reproduction and distribution",
    "apache-grant": "each contributor hereby grants to you a perpetual worldwide",
    "apache-appendix": "how to apply the apache license to your work",
    "apache-closing": "specific language governing permissions and limitations",
    "gnu-verbatim": "everyone is permitted to copy and distribute verbatim copies",
    "gnu-warranty": "there is no warranty for the (?:program|library)",
    "gnu-appendix": "how to apply these terms to your new (?:programs|libraries)",
    "lgpl-basis": "incorporates the terms and conditions of version 3",
    "lgpl-closing": "permanent authorization for you to choose that version for the library",
    "gfdl-purpose": "to make a manual textbook or other",
    "gfdl-versions": "you may choose any version ever published not as a draft",
    "gfdl-closing": "if your document contains nontrivial examples of program code",
    "mpl-grant": "hereby grants you a world wide royalty free non exclusive license",
    "mpl-1-closing": "you should use the text of this exhibit a",
    "mpl-2-closing": "this source code form is incompatible with secondary licenses",
    "artistic-intent": "to state the conditions under which a package may be copied",
    "artistic-warranty": "this package is provided as is and without any",
}
SENTENCES = {
    **{
        name: _build_grant_sentence(stems, pattern)
        for name, (_, stems, pattern) in _NAMED_LICENCES.items()
    },
    **{name: _sentence_from_phrase(passage) for name, passage in _PASSAGES.items()},
    "gnu-closing": Sentence(
        "there licen gnu",
        "all there is to it|instead of this license|and follow the gnu agpl",
    ),
    LATER_VERSION: Sentence("later +", r"\b(?:any later version|or later)\b"),
}

# A sentence that matches `ANY_GRANT` but names no known licence is treated as granting an unknown licence.
UNKNOWN_GRANT = "unknown-grant"
ANY_GRANT = Sentence(
    "licen",
    r"\b(?:licensed under|spdx license identifier|under the (?:\w+ ){1,6}license)\b",
)

_GNU_TEXTS = ("GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "AGPL-3.0")
# Rules run in order and consume the sentences they match, so longer sequences must precede their subsequences.
RULES = (
    *(
        Rule(
            name,
            "copyleft",
            f"{name} gnu-verbatim ...gnu-warranty ...end-of-terms",
            "gnu-appendix ...gnu-closing",
        )
        for name in _GNU_TEXTS
    ),
    Rule("LGPL-3.0", "copyleft", "LGPL-3.0 gnu-verbatim ...lgpl-basis ...lgpl-closing"),
    Rule(
        "GFDL",
        "copyleft",
        "GFDL gnu-verbatim ...gfdl-purpose ...gfdl-versions",
        "...gfdl-closing",
    ),
    Rule("MPL-1.1", "copyleft", "MPL-1.1 ...mpl-grant ...as-is ...mpl-1-closing"),
    Rule("MPL-2.0", "copyleft", "MPL-2.0 ...mpl-grant ...as-is ...mpl-2-closing"),
    Rule(
        "Apache-2.0",
        "permissive",
        "apache-terms apache-grant ...end-of-terms",
        "apache-appendix ...apache-closing",
    ),
    Rule(
        "Artistic-1.0",
        "copyleft",
        "artistic-intent ...bsd-endorsement ...artistic-warranty",
    ),
    Rule(
        "BSD-4-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement",
    ),
    Rule(
        "BSD-3-Clause", "permissive", "bsd-grant bsd-source bsd-binary bsd-endorsement"
    ),
    Rule("BSD-2-Clause", "permissive", "bsd-grant bsd-source bsd-binary"),
    Rule("MIT", "permissive", "mit-grant mit-notice"),
    Rule("MIT-0", "permissive", "mit-grant as-is"),
    Rule("ISC", "permissive", "isc-grant isc-notice"),
    Rule("0BSD", "permissive", "isc-grant"),
    Rule("Zlib", "permissive", "zlib-grant zlib-origin"),
    Rule("Unlicense", "public-domain", "unencumbered public-domain"),
    *(
        Rule(f"{name}-or-later", "copyleft", f"{name} {LATER_VERSION}")
        for name in _NAMED_LICENCES
        if "GPL-" in name
    ),
    *(Rule(name, category, name) for name, (category, *_) in _NAMED_LICENCES.items()),
    Rule("public-domain", "public-domain", "public-domain"),
    *(
        Rule("unknown", "unknown", grant)
        for grant in (UNKNOWN_GRANT, "mit-grant", "bsd-grant", "zlib-grant")
    ),
)

# Many licences start with "all rights reserved", so this rule applies only when no other rule matches.
FALLBACK_RULE = Rule("all-rights-reserved", "proprietary", "rights-reserved")
