"""Recognising licence notices by their sentences.

A text is cut into sentences, and each is normalised: lower case, no
punctuation, version numbers set apart.  Normalised sentences that are known
from licences map to identifiers, and the sequence of identifiers in a text
is matched against rules, each an ordered run of identifiers that stands for
one licence.  Longer rules go first and use up the sentences they match.
Short grants ("this project is licensed under ...") are known by the name of
their licence, whatever their opening.  Comment marks at line starts are ignored.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Known sentences, normalised; <v> stands for a version number.
SENTENCES = {
    "apache-grant": "licensed under the apache license version <v>",
    "apache-header": "licensed under the apache license version <v> the license",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-as-is": "unless required by applicable law or agreed to in writing software distributed under the license "
                    "is distributed on an as is basis without warranties or conditions of any kind either express or "
                    "implied",
    "mit-grant": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy of this software "
                      "and associated documentation files the software to deal in the software without restriction "
                      "including without limitation the rights to use copy modify merge publish distribute sublicense "
                      "and or sell copies of the software and to permit persons to whom the software is furnished to "
                      "do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the software",
    "bsd-redistribution": "redistribution and use in source and binary forms with or without modification are "
                          "permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and "
                  "the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions "
                  "and the following disclaimer in the documentation and or other materials provided with the "
                  "distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                   "or promote products derived from this software without specific prior written permission",
    "gpl-grant": "this work is licensed under the gnu general public license version <v>",
    "gpl-redistribute": "you can redistribute it and or modify it under the terms of the gnu general public license "
                        "as published by the free software foundation either version <v> of the license or at your "
                        "option any later version",
    "cc-by": "licensed under cc by <v>",
    "cc-by-sa": "licensed under cc by sa <v>",
    "cc-by-nc": "licensed under cc by nc <v>",
    "cc-by-nd": "licensed under cc by nd <v>",
    "public-domain": "this work is dedicated to the public domain",
    "all-rights": "all rights reserved",
    "isc-permission": "permission to use copy modify and or distribute this software for any purpose with or without fee "
                      "is hereby granted provided that the above copyright notice and this permission notice appear in "
                      "all copies",
    "isc-permission-and": "permission to use copy modify and distribute this software for any purpose with or without "
                          "fee is hereby granted provided that the above copyright notice and this permission notice "
                          "appear in all copies",
    "0bsd-permission": "permission to use copy modify and or distribute this software for any purpose with or without "
                       "fee is hereby granted",
    "boost-permission": "permission is hereby granted free of charge to any person or organization obtaining a copy of "
                        "the software and accompanying documentation covered by this license the software to use "
                        "reproduce display distribute execute and transmit the software and to prepare derivative works "
                        "of the software and to permit third parties to whom the software is furnished to do so all "
                        "subject to the following",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "cc0-dedication": "to the extent possible under law the author s have dedicated all copyright and related and "
                      "neighboring rights to this software to the public domain worldwide",
} | {f"{short}-redistribute": "you can redistribute it and or modify it under the terms of the gnu "
     f"{kind} general public license as published by the free software foundation either version <v> of the license or "
     "at your option any later version" for short, kind in (("lgpl", "lesser"), ("lgpl-library", "library"), ("agpl", "affero"))}

# Names of licences as grants give them, without "version", "license" and the like at their end.
NAMES = {
    "mit": "MIT", "expat": "MIT", "isc": "ISC", "unlicense": "Unlicense", "zlib": "Zlib",
    "apache <v>": "Apache-{v}", "apache license <v>": "Apache-{v}", "apache software license <v>": "Apache-{v}",
    "bsd <v> clause": "BSD-{v}-Clause", "<v> clause bsd": "BSD-{v}-Clause",
    "mozilla public license <v>": "MPL-{v}", "mpl <v>": "MPL-{v}",
    "eclipse public license <v>": "EPL-{v}", "epl <v>": "EPL-{v}", "boost software license <v>": "BSL-{v}",
    "cc0 <v>": "CC0-{v}", "cc0 <v> universal": "CC0-{v}", "creative commons zero <v> universal": "CC0-{v}",
}
for _short, _long in (("GPL", "general"), ("LGPL", "lesser general"), ("AGPL", "affero general")):
    for _name in (f"gnu {_long} public license <v>", f"{_short.lower()} <v>", f"gnu {_short.lower()} <v>"):
        NAMES |= {_name: f"{_short}-{{v}}", f"{_name} or later": f"{_short}-{{v}}-or-later",
                  f"{_name} or any later version": f"{_short}-{{v}}-or-later", f"{_name} only": f"{_short}-{{v}}"}
for _short, _long in (("", ""), ("-SA", " sharealike"), ("-NC", " noncommercial"), ("-ND", " noderivatives"),
                      ("-NC-SA", " noncommercial sharealike"), ("-NC-ND", " noncommercial noderivatives")):
    for _name in (f"creative commons attribution{_long} <v>", f"cc by{_short.lower().replace('-', ' ')} <v>"):
        NAMES[_name] = f"CC-BY{_short}-{{v}}"

# Licences by the ordered sentences that state them; {v} takes the version found.
RULES = [
    ("Apache-{v}", ("apache-grant", "apache-compliance", "apache-copy", "apache-as-is")),
    ("Apache-{v}", ("apache-header", "apache-compliance", "apache-copy", "apache-as-is")),
    ("Apache-{v}", ("apache-grant",)),
    ("Apache-{v}", ("apache-header",)),
    ("MIT", ("mit-permission", "mit-notice")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-licensed",)),
    ("BSD-3-Clause", ("bsd-redistribution", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-redistribution", "bsd-source", "bsd-binary")),
    ("GPL-{v}", ("gpl-grant",)),
    ("GPL-{v}-or-later", ("gpl-redistribute",)),
    ("CC-BY-{v}", ("cc-by",)),
    ("CC-BY-SA-{v}", ("cc-by-sa",)),
    ("CC-BY-NC-{v}", ("cc-by-nc",)),
    ("CC-BY-ND-{v}", ("cc-by-nd",)),
    ("public-domain", ("public-domain",)),
    ("all-rights-reserved", ("all-rights",)),
    ("ISC", ("isc-permission",)),
    ("ISC", ("isc-permission-and",)),
    ("0BSD", ("0bsd-permission",)),
    ("BSL-1.0", ("boost-permission",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0-dedication",)),
    ("LGPL-{v}-or-later", ("lgpl-redistribute",)),
    ("LGPL-{v}-or-later", ("lgpl-library-redistribute",)),
    ("AGPL-{v}-or-later", ("agpl-redistribute",)),
    *((licence, (f"grant {name}",)) for name, licence in NAMES.items()),
    *((licence, (f"grant {name}", "apache-compliance", "apache-copy", "apache-as-is"))
      for name, licence in NAMES.items() if name.startswith("apache")),
]

# A sentence ends at a full stop, colon or semicolon before a blank, at an empty line, or before a list mark.
_END = re.compile(r"(?<!\bv)[.:;!?]+(?=\s|$)|\n\s*\n|\n\s*(?=[*\-]\s|\(?\d+[.)]\s)")
_VERSION = re.compile(r"\bv?(\d+(?:\.\d+)*)\b")
_GRANT = re.compile(
    r"(?:(?:this|the|all) (?:[^\W\d]+ ){1,6}?(?:is|are) )?(?:(?:made )?available|licensed|released|distributed|published|"
    r"provided|subject) (?:under|to) (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?(.+)")
_TAIL = re.compile(r" (?:see|which|the license|you may|https?|as published by|copy at|accompanying file)\b.*")
_SUFFIX = re.compile(r"(?: (?:international|unported|public domain dedication|licen[sc]e))+$")
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_STAR = re.compile(r"^[ \t]*(?:/\*+|\*+/?)(?=\s|$)", re.M)
_MARK = re.compile(r"^[ \t]*(?://+|#+|;+|%+|<!--)(?=\s|$)", re.M)
# No known sentence is longer than this, even with comment marks.
_LONGEST = 1_500
_PLAIN = re.compile(r"[^\w<>]+")
_LIST_MARK = re.compile(r"^(?:\d+|<v>|[a-z]) (?=redistrib|neither)")
# Words of which every known sentence has one; texts without any are not cut up.
_CUE = r"(?i)licen[sc]e|permission|redistribut|public[\s*#/;%]+domain|rights[\s*#/;%]+reserved|endorse"


def normalised(sentence: str) -> tuple[str, str | None]:
    """The sentence in its known form, and the first version number in it."""
    version = _VERSION.search(sentence)
    plain = _PLAIN.sub(" ", _VERSION.sub(" <v> ", sentence.lower())).strip()
    return _LIST_MARK.sub("", plain), version and version[1]


_KNOWN = {plain: name for name, plain in SENTENCES.items()}


def _known(sentence: str) -> tuple[str, str | None] | None:
    """The identifier and version of a known sentence or grant."""
    plain, version = normalised(sentence)
    if plain in _KNOWN:
        return _KNOWN[plain], version
    grant = _GRANT.fullmatch(plain)
    if not grant:
        return None
    name = _TAIL.sub("", re.sub(r"\b(?:version|v) <v>", "<v>", grant[1]))
    for name in (name, _SUFFIX.sub("", name)):
        if name in NAMES:
            return f"grant {name}", version
    return None


def _without_marks(text: str) -> str:
    """The text with blanks for the comment marks at line starts."""
    def blank(mark: re.Match) -> str:
        return " " * len(mark[0])

    return _MARK.sub(blank, _COMMENT.sub(lambda comment: _STAR.sub(blank, comment[0]), text))


def sentence_marks(text: str) -> list[tuple[str, str | None, int, int]]:
    """(identifier, version, start, end) of each known sentence in the text.

    A sentence also counts if a line break stands where its end should be, or
    if known words open a line after other text."""
    found, at = [], 0
    text = _without_marks(text)
    for end in [*(m for m in _END.finditer(text)), None]:
        stop = end.start() if end else len(text)
        if stop - at <= _LONGEST and (whole := _known(text[at:stop])):
            found.append((*whole, at, stop))
        elif "\n" in text[at:stop]:
            place = at
            for line in text[at:stop].split("\n"):
                if part := _known(line):
                    found.append((*part, place, place + len(line)))
                elif at < place and stop - place <= _LONGEST and (rest := _known(text[place:stop])):
                    found.append((*rest, place, stop))
                    break
                place += len(line) + 1
        at = end.end() if end else stop
    return found


def licences(text: str, rules: list | None = None) -> list[dict]:
    """The licences that a text states, in order, with the code points they span."""
    marks = sentence_marks(text)
    ordered = sorted(rules or RULES, key=lambda rule: -len(rule[1]))
    found, at = [], 0
    while at < len(marks):
        for name, sequence in ordered:
            run = marks[at:at + len(sequence)]
            if tuple(m[0] for m in run) == tuple(sequence):
                version = next((m[1] for m in run if m[1]), "unknown")
                found.append({"licence": name.format(v=version), "start": run[0][2], "end": run[-1][3]})
                at += len(sequence)
                break
        else:
            at += 1
    return found


_RESULT = "doc_id long, licences array<struct<licence string, start int, end int>>, known_sentences int"


def scan_licences(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``licences`` and the number of ``known_sentences`` of every row.

    A text that is null, empty or without notices has an empty list.  Repeated
    rows are each returned; other columns are not read.  Long texts are scanned
    whole.  An empty table gives an empty result.
    """

    def scan(batches):
        for batch in batches:
            texts = batch.column("text")
            cue = pc.fill_null(pc.match_substring_regex(texts, _CUE), False).to_pylist()
            found = [licences(t.as_py()) if c else [] for t, c in zip(texts, cue)]
            count = [len(sentence_marks(t.as_py())) if c else 0 for t, c in zip(texts, cue)]
            kind = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, kind), pa.array(count, pa.int32())],
                ["doc_id", "licences", "known_sentences"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, _RESULT)
