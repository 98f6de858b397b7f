"""Finds licences in texts by their sentences.

Texts are cut at sentence ends, and reduced to lower-case letters and digits. So neither the width of lines nor comment
signs matter. Known sentences of licences and notices have identifiers, and are found as a whole sentence or as part of
one ("This code is licensed under the MIT License"). A rule is a licence with the identifiers that its text or
notice consists of, in order. It matches where a text's known sentences, unknown ones left out, have that sequence.
Where several rules match, the longest counts, so a text of three BSD clauses isn't taken for one of two.

All steps are built-in functions on each row. If every known sentence holds one of a few marker words, only
texts that hold one are searched.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.storage import read_documents

# Sentences of licence texts, or the parts of them that never vary.
SENTENCES = {
    "mit-title": "The MIT License (MIT)",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-names": "may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-title": "Apache License Version 2.0, January 2004",
    "gpl-2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl-3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl-2.1-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl-3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl-3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "gpl-published": "GNU General Public License as published by the Free Software Foundation",
    "lgpl-published": "GNU Lesser General Public License as published by the Free Software Foundation",
    "agpl-published": "GNU Affero General Public License as published by the Free Software Foundation",
    "version-2": "version 2 of the License",
    "version-2.1": "version 2.1 of the License",
    "version-3": "version 3 of the License",
    "mpl-terms": "subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "zlib-origin": "The origin of this software must not be misrepresented",
    "zlib-altered": "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
}

# Licences with the sentences that show them, in order.
RULES = [
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-title", "mit-condition"]),
    ("MIT", ["mit-title", "mit-grant", "mit-condition"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("BSD-2-Clause", ["bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-4-Clause", ["bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("Apache-2.0", ["apache-title"]),
    ("GPL-2.0", ["gpl-2-title"]),
    ("GPL-2.0", ["gpl-published", "version-2"]),
    ("GPL-3.0", ["gpl-3-title"]),
    ("GPL-3.0", ["gpl-published", "version-3"]),
    ("LGPL-2.1", ["lgpl-2.1-title"]),
    ("LGPL-2.1", ["lgpl-published", "version-2.1"]),
    ("LGPL-3.0", ["lgpl-3-title"]),
    ("LGPL-3.0", ["lgpl-published", "version-3"]),
    ("AGPL-3.0", ["agpl-3-title"]),
    ("AGPL-3.0", ["agpl-published", "version-3"]),
    ("MPL-2.0", ["mpl-terms"]),
    ("Unlicense", ["unlicense"]),
    ("Zlib", ["zlib-origin", "zlib-altered"]),
    ("BSL-1.0", ["boost-title"]),
]

# What notices call the licences. A notice says "under" one of these names, or gives the licence's identifier.
NAMES = {
    "MIT": ["MIT License", "Expat License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0"],
    "BSL-1.0": ["Boost Software License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0", "Creative Commons Zero"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
}
for _short, _long, _versions in [("GPL", "General Public License", ["2", "3"]), ("LGPL", "Lesser General Public License", ["2.1", "3"]), ("AGPL", "Affero General Public License", ["3"])]:
    for _v in _versions:
        NAMES[f"{_short}-{_v if '.' in _v else _v + '.0'}"] = [f"{name} {sign}{_v}" for name in (f"GNU {_long}", f"GNU {_short}", _short) for sign in ("version ", "v")] + [f"{_short}v{_v}"]

for _license, _names in NAMES.items():
    for _notice in [f"SPDX-License-Identifier: {_license}", *[f"under {lead}{name}" for name in _names for lead in ("", "the ", "a ", "the terms of the ")]]:
        SENTENCES[_notice] = _notice
        RULES.append((_license, [_notice]))

# Every sentence above holds one of these.
MARKERS = ["licen", "permission", "redistributions", "advertising", "gpl", "bsd", "cc by", "cc0", "creative commons", "public domain", "misrepresented"]

SENTENCE_END = r"""[.!?]["')\]]*\s++(?=\p{Lu})"""
CUT = "\u0001"


def _normal(text: F.Column) -> F.Column:
    return F.replace(F.trim(F.regexp_replace(F.lower(text), rf"[^\p{{L}}\p{{N}}{CUT}]+", " ")), F.lit("licence"), F.lit("license"))


def license_matches(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """``(doc_id, license, sentences)`` for each rule that a row of ``docs (doc_id, text)`` matches.

    ``sentences`` are the identifiers of the rule, which is listed once however often it matches. Null and empty texts
    match nothing, and no rows give no matches. Texts of any length are searched whole. Repeated rows give repeated
    matches. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    if all(any(m in x.lower() for m in MARKERS) for x in sentences.values()):
        docs = docs.where(F.col("text").rlike("(?i)" + "|".join(m.replace(" ", r"[^\p{L}\p{N}]+") for m in MARKERS)))
    known = F.create_map(*[x for name, text in sentences.items() for x in (_normal(F.lit(text)), F.lit(name))])
    # The longest come first, as one sentence can begin with another.
    longest = sorted(sentences.values(), key=lambda x: sum(map(str.isalnum, x)), reverse=True)
    pattern = F.concat(F.lit("(?<= )(?:"), F.concat_ws("|", *[_normal(F.lit(x)) for x in longest]), F.lit(")(?= )"))
    cut = F.concat(F.lit(" "), _normal(F.regexp_replace("text", SENTENCE_END, f" {CUT} ")), F.lit(" "))
    found = docs.select("doc_id", known.alias("known"), F.regexp_extract_all(cut, pattern, F.lit(0)).alias("found")).where(F.size("found") > 0)
    sequence = F.concat(F.lit("|"), F.array_join(F.transform("found", lambda s: F.col("known")[s]), "|"), F.lit("|"))

    by_length = sorted({"|".join(ids) for _, ids in rules}, key=lambda x: x.count("|"), reverse=True)
    any_rule = r"(?<=\|)(?:" + "|".join(map(re.escape, by_length)) + r")(?=\|)"
    matches = found.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all(sequence, F.lit(any_rule), F.lit(0)))).alias("rule"))
    licenses = F.create_map(*[F.lit(x) for rule in by_length for x in (rule, "|".join(sorted({name for name, ids in rules if "|".join(ids) == rule})))])
    return matches.select("doc_id", F.explode(F.split(licenses[F.col("rule")], r"\|")).alias("license"), F.split("rule", r"\|").alias("sentences"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents state or contain."""
    return license_matches(read_documents(spark, data_dir))
