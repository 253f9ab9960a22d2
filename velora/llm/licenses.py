"""Licence scans by sentence rules.

Texts are cut into sentences, each is normalised and mapped to the identifier of
a known licence sentence, and the sequence of identifiers is matched against
ordered licence rules. Built-in functions do it row by row, without a shuffle.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.sources.tables import read_table


#: What notices name: the licence's identifier, and its names in running text.
NAMES = {
    "MIT": ["MIT License", "MIT license (MIT)"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "ISC": ["ISC License"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
#: A notice that puts something under a licence by its name: only the name tells them apart.
NOTICE = (
    "^(?:this (?:project|work|software|program|library|code|file) is )?(?:licensed|released|distributed) under (?:the |an? )?"
    "(.*?)(?: see the license file for details)?$"
)


def _gnu(name: str, version: str) -> list[str]:
    """The grant of a GNU licence; a colon may part it from its first words."""
    grant = f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
    return [grant, f"This program is free software; {grant}", f"This library is free software; {grant}"]


#: Known licence sentences by identifier, as licences and notices word them, in the parts that SENTENCE_END leaves.
SENTENCES = {
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ],
    "mit-notice": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    ],
    "as-is": [
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."
    ],
    "apache-grant": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."
    ],
    "apache-copy": [
        "You may obtain a copy of the License at",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "gpl-free": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ],
    "gpl-hope": [
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    ],
    "gpl2-free": _gnu("GNU General Public License", "2"),
    "lgpl21-free": _gnu("GNU Lesser General Public License", "2.1"),
    "lgpl3-free": _gnu("GNU Lesser General Public License", "3"),
    "agpl3-free": _gnu("GNU Affero General Public License", "3"),
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-names": ["nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "bsd-as-is": ["AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."],
    "mpl-terms": ["This Source Code Form is subject to the terms of the Mozilla Public License, v."],
    "mpl2-copy": [f"If a copy of the MPL was not distributed with this file, You can obtain one at {p}://mozilla.org/MPL/2.0/." for p in ("http", "https")],
    "cc0-title": ["CC0 1.0 Universal"],
    "apache-title": ["Apache License"],
    "apache-version": ["Version 2.0, January 2004"],
    "apache-terms": ["TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "rights-reserved": ["All rights reserved."],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
} | {
    f"{identifier}-named": [f"SPDX-License-Identifier: {identifier}", *(f"Under {name}" for name in names)]
    for identifier, names in NAMES.items()
}

#: Licence rules: (licence, identifiers that follow each other among the known sentences of a text).
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("Apache-2.0", ["apache-grant", "apache-copy"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-hope"]),
    ("GPL-2.0-or-later", ["gpl2-free"]),
    ("LGPL-2.1-or-later", ["lgpl21-free"]),
    ("LGPL-3.0-or-later", ["lgpl3-free"]),
    ("AGPL-3.0-or-later", ["agpl3-free"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-as-is"]),
    ("MPL-2.0", ["mpl-terms", "mpl2-copy"]),
    ("CC0-1.0", ["cc0-title"]),
    ("Apache-2.0", ["apache-title", "apache-version"]),
    ("Unlicense", ["unlicense"]),
    ("ISC", ["isc-grant"]),
]
RULES += [(identifier, [f"{identifier}-named"]) for identifier in NAMES]
#: A notice that counts only in texts without a licence, since many licences follow it.
RESERVED = ("All rights reserved", ["rights-reserved"])

#: A colon ends a sentence too, and a line that holds only comment marks counts as blank.
#: Some known parts follow names without a full stop.
SENTENCE_END = r"(?<=[.!?:])\s+|\n[^a-zA-Z0-9\n]*\n\s*|\s+(?=Permission is hereby granted,|(?i:all\W+rights\W+reserved|nor\W+the\W+names\W+of|and\W+any\W+express\W+or\W+implied))"
LINE_OR_SENTENCE_END = r"(?<=[.!?])\s+|\n"


def _normal(sentence: str) -> str:
    return re.sub(NOTICE, r"under \1", re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip())


def _identifiers(text: Column, boundary: str) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    known = {_normal(s): name for name, sentences in SENTENCES.items() for s in sentences}
    table = F.create_map(*map(F.lit, chain(*known.items())))
    sentences = F.filter(F.split(text, boundary), lambda s: F.length(s) >= min(map(len, known)))
    plain = F.transform(sentences, lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^a-z0-9]+", " ")))
    plain = F.transform(plain, lambda s: F.regexp_replace(s, NOTICE, "under $1"))
    return F.array_compact(F.transform(plain, lambda s: F.try_element_at(table, s)))


def _holds(rule: list[str]) -> Column:
    return F.exists("_lines", lambda line: line.contains(f" {' '.join(rule)} "))


def find_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``license_sentences`` (identifiers) and ``licenses`` (names, without repeats).

    Sentences may run over line ends or end with them, so both readings are
    tried. Known sentences that complete no rule give no licence. Reserved
    rights are named only where no licence is. A NULL or empty text has neither. Existing columns of the two names are replaced.
    """
    found = docs.withColumn(
        "_readings",
        F.array(*[F.coalesce(_identifiers(F.col("text"), b), F.array().cast("array<string>")) for b in (SENTENCE_END, LINE_OR_SENTENCE_END)]),
    )
    lines = F.transform("_readings", lambda r: F.concat(F.lit(" "), F.array_join(r, " "), F.lit(" ")))
    matched = [F.when(_holds(rule), F.lit(name)) for name, rule in RULES]
    return (
        found.withColumn("license_sentences", F.array_distinct(F.flatten("_readings")))
        .withColumn("_lines", lines)
        .withColumn("licenses", F.array_distinct(F.array_compact(F.array(*matched))))
        .withColumn(
            "licenses",
            F.when((F.size("licenses") == 0) & _holds(RESERVED[1]), F.array(F.lit(RESERVED[0]))).otherwise(F.col("licenses")),
        )
        .drop("_readings", "_lines")
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a licence sentence, with the licences they name."""
    found = find_licenses(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.where(F.size("license_sentences") > 0).select("doc_id", "licenses", "license_sentences")
