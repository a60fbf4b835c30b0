"""Finding licences in texts by the sentences they consist of.

Every sentence of a text is normalised and matched with known licence sentences,
in which names of works and holders may vary. This gives a short sequence of sentence identifiers. Rules name a
licence by the identifiers that must follow one another.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import each_value

#: What a notice may be about: a few words, none of which turns the statement around or makes it one about something else.
_SUBJECT = r"(?:(?!(?:not?|never|nothing|none|neither|nor|t|cannot|unless|if|whether|was|were|previously|formerly|be|which|that|uses?) )[a-z0-9]+ ){0,8}?"
_NOTICE = _SUBJECT + r"(?:(?:licen[cs]ed|released|distributed|available|published|provided|shared|offered) under (?:an? |the )?(?:(?:terms|conditions) of (?:an? |the )?)?|(?:spdx )?licen[cs]e (?:identifier )?)"
_AFTER = r"(?: mit| the license)?(?: (?:see|copyright) .*)?"
_GPL = r"(?:gnu general public licen[cs]e|(?:gnu )?gpl)(?: gpl)?(?: licen[cs]e)?(?: version)? ?v? ?"
_LATER = r"(?: 0)? or (?:at your option )?(?:any )?(?:later|newer)(?: versions?)?(?: licen[cs]e)?"
_CC_END = r" 4 0(?: international)?(?: public)?(?: licen[cs]e)?"

_VERSION_3, _VERSION_21 = r"(?: version)? ?v? ?3", r"(?: version)? ?v? ?2 1"
_LGPL = r"(?:gnu lesser general public licen[cs]e|(?:gnu )?lgpl)(?: lgpl)?(?: licen[cs]e)?"
_AGPL = r"(?:gnu affero general public licen[cs]e|(?:gnu )?agpl)(?: agpl)?(?: licen[cs]e)?"

#: Names that notices use for a licence.
_NAMES = {
    "mit": r"mit(?: licen[cs]e)?",
    "apache": r"apache(?: software)?(?: licen[cs]e)?(?: version)? v?2(?: 0)?(?: licen[cs]e)?",
    "bsd-3": r"(?:(?:3 clause|new|modified|revised) bsd|bsd 3 clause)(?: (?:new|revised))?(?: licen[cs]e)?",
    "bsd-2": r"(?:(?:2 clause|simplified) bsd|bsd 2 clause)(?: simplified)?(?: licen[cs]e)?",
    "gpl-3-later": _GPL + "3" + _LATER,
    "gpl-2-later": _GPL + "2" + _LATER,
    "gpl-3": _GPL + r"3(?: 0)?(?: only)?(?: licen[cs]e)?",
    "gpl-2": _GPL + r"2(?: 0)?(?: only)?(?: licen[cs]e)?",
    "cc-by-nc-4": r"(?:cc by nc|creative commons attribution non ?commercial)(?: cc by nc)?" + _CC_END,
    "cc-by-sa-4": r"(?:cc by sa|creative commons attribution share ?alike)(?: cc by sa)?" + _CC_END,
    "cc-by-4": r"(?:cc by|creative commons attribution)(?: cc by)?" + _CC_END,
    "isc": r"isc(?: licen[cs]e)?",
    "lgpl-3-later": _LGPL + _VERSION_3 + _LATER,
    "lgpl-3": _LGPL + _VERSION_3 + r"(?: 0)?(?: only)?(?: licen[cs]e)?",
    "lgpl-2.1-later": _LGPL + _VERSION_21 + _LATER,
    "lgpl-2.1": _LGPL + _VERSION_21 + r"(?: only)?(?: licen[cs]e)?",
    "agpl-3-later": _AGPL + _VERSION_3 + _LATER,
    "agpl-3": _AGPL + _VERSION_3 + r"(?: 0)?(?: only)?(?: licen[cs]e)?",
    "mpl-2": r"(?:mozilla public licen[cs]e|mpl)(?: mpl)?(?: version)? ?v? ?2(?: 0)?(?: licen[cs]e)?",
}

#: Known licence sentences by identifier, as expressions for the whole sentence in lower case with single blanks for
#: everything but letters and digits. Sentences end at semicolons and colons too.
SENTENCES = {
    **{f"{name}-notice": f"{_NOTICE}(?:{wording}){_AFTER}" for name, wording in _NAMES.items()},
    "mit-title": r"(?:the )?mit license(?: mit)?",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software",
    "mit-warranty": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at(?: https? www apache org licenses license 2 0)?",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "(?:[1a] )?redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "(?:[2b] )?redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    # A holder such as "Example Inc." ends a sentence in the middle of this one.
    "bsd-endorsement": "(?:(?:[3c] )?neither the names? of .+ |.{0,100}?)nor the names of (?:its |their |the |any )?contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl-free": _SUBJECT + "is free software",
    **{f"gpl-terms-{v}": f"(?:{_SUBJECT}is free software )?you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version {v} of the license or at your option any later version" for v in (2, 3)},
    "gpl-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    **{f"gpl-later-{v}": f"either version {v} of the license or at your option any later version" for v in (2, 3)},
    "gpl-warranty": _SUBJECT + "is distributed in the hope that it will be useful but without any warranty(?: without even the implied warranty of merchantability or fitness for a particular purpose)?",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
}


def _gpl(version: int) -> list[list[str]]:
    """The parts of the standard notice, which punctuation cuts differently in each version."""
    terms = ([f"gpl-terms-{version}"], ["gpl-terms", f"gpl-later-{version}"])
    return [[*free, *middle, *warranty] for free in (["gpl-free"], []) for middle in terms for warranty in (["gpl-warranty"], [])]


#: Licences by SPDX identifier, each with the sentence sequences that grant it. Longer sequences are tried first.
RULES = {
    "MIT": [["mit-grant", "mit-condition", "mit-warranty"], ["mit-grant", "mit-condition"], ["mit-notice"], ["mit-title"]],
    "Apache-2.0": [["apache-notice", "apache-compliance", "apache-copy"], ["apache-notice", "apache-compliance"], ["apache-notice"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"], ["bsd-3-notice"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary"], ["bsd-2-notice"]],
    "GPL-3.0-or-later": [*_gpl(3), ["gpl-3-later-notice"]],
    "GPL-2.0-or-later": [*_gpl(2), ["gpl-2-later-notice"]],
    "GPL-3.0-only": [["gpl-3-notice"]],
    "GPL-2.0-only": [["gpl-2-notice"]],
    "CC-BY-NC-4.0": [["cc-by-nc-4-notice"]],
    "CC-BY-4.0": [["cc-by-4-notice"]],
    "CC-BY-SA-4.0": [["cc-by-sa-4-notice"]],
    "ISC": [["isc-grant"], ["isc-notice"]],
    "LGPL-3.0-or-later": [["lgpl-3-later-notice"]],
    "LGPL-3.0-only": [["lgpl-3-notice"]],
    "LGPL-2.1-or-later": [["lgpl-2.1-later-notice"]],
    "LGPL-2.1-only": [["lgpl-2.1-notice"]],
    "AGPL-3.0-or-later": [["agpl-3-later-notice"]],
    "AGPL-3.0-only": [["agpl-3-notice"]],
    "MPL-2.0": [["mpl-2-notice"]],
}

#: Every sentence above has one of these: a notice says "under" or "licence", the others speak of the software,
#: a permission, a redistribution or a warranty. Sentences without them need no further look.
CUES = ("under", "licen", "software", "permission", "redistribut", "warranty")

_ANY_NAME = "|".join(f"(?:{wording})" for wording in _NAMES.values())
#: A notice that offers a choice of two licences.
_CHOICE = re.compile(f"{_NOTICE}(?:either )?(?:the )?({_ANY_NAME}) (?:or|and) (?:the )?({_ANY_NAME}){_AFTER}")
_KNOWN = [(name, re.compile(sentence)) for name, sentence in SENTENCES.items()]
_ORDERED = sorted(((tuple(sequence), licence) for licence, sequences in RULES.items() for sequence in sequences), key=lambda rule: -len(rule[0]))
#: The colon of "License: MIT" and the full stop of "v. 2.0" end no sentence.
_SENTENCE_END = re.compile(r"(?<=[.;:!?])(?<! v\.)(?<!licen[cs]e:)(?<!identifier:)\s+|\n\s*\n")
_OR_LATER = re.compile(r"(?<=\d)\+")
_NOT_WORD = re.compile(r"[^a-z0-9]+")

FOUND = "array<struct<licence: string, sentences: int, first_sentence: int>>"


def _identifiers(sentence: str) -> list[str]:
    """The identifier of a sentence; two for a notice that offers two licences, none if it isn't known."""
    words = _NOT_WORD.sub(" ", _OR_LATER.sub(" or later", sentence)).strip()
    if name := next((name for name, known in _KNOWN if known.fullmatch(words)), None):
        return [name]
    choice = _CHOICE.fullmatch(words)
    return [next(f"{name}-notice" for name, wording in _NAMES.items() if re.fullmatch(wording, part)) for part in choice.groups()] if choice else []


def sentence_identifiers(text: str) -> list[tuple[int, str]]:
    """The known licence sentences of a text in order, each with its number among the text's sentences.

    A sentence may run over several lines. Where it is not known as a whole,
    each of its lines is looked up by itself, for notices without a full stop.
    """
    lower = text.lower()
    if not any(cue in lower for cue in CUES):
        return []
    found = []
    for number, sentence in enumerate(_SENTENCE_END.split(lower)):
        if any(cue in sentence for cue in CUES):
            names = _identifiers(sentence) or [name for line in sentence.split("\n") for name in _identifiers(line)]
            found += [(number, name) for name in names]
    return found


def find_licences(text: str | None) -> list[dict]:
    """Licences of a text in order of appearance; none for a null or empty text.

    Identifiers must follow one another in the sequence; other sentences, such
    as a copyright line, may stand between them. Each sentence counts for one
    licence only, that of the longest rule.
    """
    sentences = sentence_identifiers(text) if text else []
    names, found, at = [name for _, name in sentences], [], 0
    while at < len(names):
        rule = next(((sequence, licence) for sequence, licence in _ORDERED if tuple(names[at : at + len(sequence)]) == sequence), None)
        if rule:
            found.append({"licence": rule[1], "sentences": len(rule[0]), "first_sentence": sentences[at][0]})
        at += len(rule[0]) if rule else 1
    return found


def scan_licences(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per licence found in a document: ``key``, ``licence`` (SPDX identifier),
    ``sentences`` (how many sentences prove it) and ``first_sentence`` (the number of the first, from 0).

    Documents without a known licence have no row; repeated rows give repeated results.
    """
    found = documents.select(F.col(key).alias("key"), each_value(find_licences, FOUND)(F.col(text)).alias("found"))
    return found.select("key", F.explode("found").alias("found")).select(F.col("key").alias(key), "found.*")
