"""Recognising licences by the sentences they consist of.

A text becomes a row of words with a mark wherever a sentence or line may
end.  A known sentence is found from one mark to another, whatever marks lie
between its words, so neither wrapped lines nor comment marks nor a colon
within it hide it.  Short notices ("this project is released under the ...
license") and identifier lines name their licence in many wordings, so they
are described by a pattern with the licence's name in it.  The rules then look for licences in the sequence of the
sentences' identifiers: in their order, each rule replaces its sequence by
the licence's name, so a full licence text is recognised before a notice
that is part of it.

All steps are column expressions within one pass over the documents;
nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of common licences and licence notices by identifier, in lower case and
#: without punctuation.  ``*`` stands for a name of up to 30 words.
SENTENCES = {
    "apache-notice-the": "licensed under the apache license version 2 0 the license",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "as-is-unless": "unless required by applicable law or agreed to in writing software distributed under "
                    "the license is distributed on an as is basis without warranties or conditions of any "
                    "kind either express or implied",
    "apache-see": "see the license for the specific language governing permissions and limitations under "
                  "the license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this "
                 "software and associated documentation files the software to deal in the software without "
                 "restriction including without limitation the rights to use copy modify merge publish "
                 "distribute sublicense and or sell copies of the software and to permit persons to whom "
                 "the software is furnished to do so subject to the following conditions",
    "mit-retain": "the above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the software",
    "bsd-use": "redistribution and use in source and binary forms with or without modification are "
               "permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of "
                  "conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of "
                  "conditions and the following disclaimer in the documentation and or other materials "
                  "provided with the distribution",
    "bsd-names": "neither the name of * may be used to endorse or promote products derived from this "
                 "software without specific prior written permission",
    "mpl-subject": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl-copy": "if a copy of the mpl was not distributed with this file you can obtain one at "
                "https mozilla org mpl 2 0",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or "
                 "without fee is hereby granted provided that the above copyright notice and this permission "
                 "notice appear in all copies",
    "isc-grant-and": "permission to use copy modify and distribute this software for any purpose with or "
                     "without fee is hereby granted provided that the above copyright notice and this "
                     "permission notice appear in all copies",
    "unlicense-free": "this is free and unencumbered software released into the public domain",
    "cc0-waived": "to the extent possible under law * has waived all copyright and related or neighboring "
                  "rights to *",
}

#: The GNU licences by the name in their notices: short name, and versions.
GNU = {"": ("GPL", ("2", "3")), "lesser ": ("LGPL", ("2 1", "3")), "affero ": ("AGPL", ("3",))}

#: How notices and identifier lines call each licence, without "the" before and "license" after it.
NAMES = {
    "MIT": ("mit", "mit expat", "expat"),
    "Apache-2.0": ("apache license version 2 0", "apache license 2 0", "apache 2 0", "apache version 2 0"),
    "BSD-2-Clause": ("bsd 2 clause", "2 clause bsd", "simplified bsd"),
    "BSD-3-Clause": ("bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd"),
    "MPL-2.0": ("mpl 2 0", "mozilla public license version 2 0", "mozilla public license v 2 0",
                "mozilla public license 2 0"),
    "ISC": ("isc",),
    "Unlicense": ("unlicense",),
    "CC0-1.0": ("cc0 1 0", "cc0 1 0 universal", "creative commons zero v1 0 universal", "cc0"),
    "CC-BY-4.0": ("cc by 4 0", "creative commons attribution 4 0 international"),
    "CC-BY-SA-4.0": ("cc by sa 4 0", "creative commons attribution sharealike 4 0 international"),
    "CC-BY-NC-4.0": ("cc by nc 4 0", "creative commons attribution noncommercial 4 0 international"),
}


def _add_gnu_licences() -> list[tuple[str, tuple[str, ...]]]:
    """Sentences and names of the GNU licences, whose texts differ in name and version alone."""
    rules = []
    for adjective, (short, versions) in GNU.items():
        full = f"gnu {adjective}general public license"
        key = short.lower()
        SENTENCES[f"{key}-see"] = f"see the {full} for more details"
        for version in versions:
            dotted = version.replace(" ", ".") if " " in version else f"{version}.0"
            only, later = f"{short}-{dotted}-only", f"{short}-{dotted}-or-later"
            number = dotted.replace(".", " ")
            names = [f"{name} {v}" for name in (full, f"gnu {key}", key) for v in
                     dict.fromkeys((f"version {version}", f"version {number}", f"v{version}", f"v{number}",
                                    version, number))]
            names.append(f"{key}v{version}")
            NAMES[only] = (*names, f"{key} {number} only")
            NAMES[later] = tuple(f"{name} {tail}" for name in names for tail in ("or later", "or any later version"))
            for thing in ("program", "library", "software"):
                free = f"{key}-{dotted}-free-{thing}"
                SENTENCES[free] = (
                    f"this {thing} is free software you can redistribute it and or modify it under the terms of "
                    f"the {full} as published by the free software foundation either version {version} of the "
                    "license or at your option any later version")
                rules += [(later, (free, f"hope-{thing}", f"{key}-see")), (later, (free,))]
    for thing in ("program", "library", "software"):
        SENTENCES[f"hope-{thing}"] = (
            f"this {thing} is distributed in the hope that it will be useful but without any warranty without "
            "even the implied warranty of merchantability or fitness for a particular purpose")
    return rules


#: Licences as sequences of sentence identifiers; earlier rules are applied first.
RULES = (
    *_add_gnu_licences(),
    ("Apache-2.0", ("apache-notice-the", "apache-compliance", "apache-copy", "as-is-unless", "apache-see")),
    ("BSD-3-Clause", ("bsd-use", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-use", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-retain")),
    ("Apache-2.0", ("apache-notice-the",)),
    ("MIT", ("mit-grant",)),
    ("MPL-2.0", ("mpl-subject", "mpl-copy")),
    ("MPL-2.0", ("mpl-subject",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("Unlicense", ("unlicense-free",)),
    ("CC0-1.0", ("cc0-waived",)),
    *((licence, (f"notice-{licence}",)) for licence in NAMES),
)

#: A notice: who or what, unless denied or on a condition, and how it is licensed.
NOTICE = (r"(?:(?!(?:not|never|no|nor|neither|without|unless|if|t|cannot|unlike|formerly|previously|longer) )"
          r"\S+ ){0,8}?(?:licensed|released|distributed|available|published|provided|offered) under "
          r"(?:the terms of )?(?:the |a |an )?")
IDENTIFIER = "spdx license identifier "

#: Comment marks that are words; all others are punctuation.
COMMENT_WORD = r"(?m)^[ \t]*(?:dnl|REM|rem)[ \t]"
#: Where a sentence may end: a mark before white space, a dash, the border of a table cell, or a
#: line end, unless the next line goes on in lower case.
SENTENCE_END = r"[.;:!?)][\"')]*(?=\s)|\||\s[-–—]+(?=\s)|\n[^\p{L}\p{N}\n]*+(?!\p{Ll})"

#: What the licence scan finds, for texts whose licence notices are single lines.
LICENCE_NOTICES_SQL = r"""
WITH notices(notice, licence) AS (VALUES
    ('Licensed under the Apache License, Version 2.0.', 'Apache-2.0'),
    ('Released under the MIT License.', 'MIT'),
    ('This work is licensed under the GNU General Public License, version 3.', 'GPL-3.0-only'),
    ('Licensed under CC BY-NC 4.0.', 'CC-BY-NC-4.0')
)
SELECT d.doc_id,
       coalesce(list_sort(list(DISTINCT n.licence) FILTER (n.licence IS NOT NULL)), []) AS licences
FROM documents d
LEFT JOIN notices n ON contains(d.text, n.notice)
GROUP BY d.doc_id
"""


def _sentence_pattern(words: str) -> str:
    """Finds a known sentence in marked words."""
    gap = r" (?:\| )*+"
    name = rf"\S+(?:{gap}\S+){{0,29}}?"
    return gap.join(name if word == "*" else word for word in words.split())


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in their order."""
    marked = F.regexp_replace(F.concat(F.lit("\n"), F.regexp_replace(text, COMMENT_WORD, ""), F.lit("\n")),
                              SENTENCE_END, " | ")
    words = F.regexp_replace(F.lower(marked), r"[^\p{L}\p{N}|]+", " ")
    gap = r" (?:\| )*+"
    longest_first = lambda phrases: "|".join(map(_sentence_pattern, sorted(phrases, key=lambda p: (-len(p), p))))
    licence = f"(?:{longest_first(n for names in NAMES.values() for n in names)})"
    called = f"{licence}(?:{gap}licen[cs]e)?"
    notice = NOTICE.replace(" ", gap) + called
    identifier = _sentence_pattern(IDENTIFIER.strip()) + f"{gap}{called}(?:{gap}(?:or|and){gap}{called})*"
    # An identifier ends with its line, whatever the next one begins with.
    pattern = rf"\| ((?:{longest_first(SENTENCES.values())}|{notice})(?= \|)|{identifier}(?= ))"
    exact = F.create_map(*[F.lit(x) for name, words in SENTENCES.items() for x in (words, name)])
    named = [(name, words.split("*")) for name, words in SENTENCES.items() if "*" in words]
    meant = F.create_map(*[F.lit(x) for name, words in NAMES.items() for w in words
                           for x in (w, f"notice-{name}")])

    def names_of(sentence: Column) -> Column:
        plain = F.replace(sentence, F.lit("| "), F.lit(""))
        known = F.coalesce(F.try_element_at(exact, plain), *[
            F.when(plain.startswith(parts[0]) & plain.endswith(parts[-1]), name) for name, parts in named])
        # What stands after the notice's or identifier's own words, without "license" at its end.
        after = F.regexp_replace(plain, rf"^(?:{NOTICE}|{IDENTIFIER})", "")
        licences = F.transform(F.split(after, " (?:or|and) (?!later|any later)"), lambda name: F.try_element_at(
            meant, F.when(F.map_contains_key(meant, name), name).otherwise(
                F.regexp_replace(name, " licen[cs]e$", ""))))
        return F.when(known.isNotNull(), F.array(known)).otherwise(F.array_compact(licences))

    return F.flatten(F.transform(F.regexp_extract_all(words, F.lit(pattern), F.lit(1)), names_of))


def licences_of(ids: Column) -> Column:
    """The licences that the rules find in a sequence of sentence identifiers, each once."""
    row = F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))
    for licence, sequence in RULES:
        found = "".join(f" {name} " for name in sequence)
        row = F.replace(row, F.lit(found), F.lit(f" ={licence} "))
    names = F.regexp_extract_all(row, F.lit(r"=(\S+)"), F.lit(1))
    return F.array_sort(F.array_distinct(names))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``licences`` and ``sentences`` of every document.

    ``licences`` are the names of the licences found, in order and each once;
    ``sentences`` the identifiers of all known sentences in the order of the text.

    NULL and empty texts have none of either.  Repeated rows are scanned alike,
    other columns are ignored, and an empty table gives an empty result.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    found = docs.select(docs[id_col].alias("doc_id"), sentence_ids(text).alias("sentences"))
    return found.select("doc_id", F.when(F.size("sentences") > 0, licences_of(F.col("sentences")))
                        .otherwise(F.array().cast("array<string>")).alias("licences"), "sentences")
