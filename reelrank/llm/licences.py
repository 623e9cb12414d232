"""Licence notices and texts in documents, found by their likeness to templates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The names of common licences as notices write them after "under the".
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "BSD": ["BSD License", "BSD 3-Clause License", "BSD 2-Clause License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "ISC": ["ISC License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
}

#: Other notices, and the licences' own texts.
TEXTS = {
    "CC-BY-4.0": ["Licensed under CC BY 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "All-rights-reserved": ["All rights reserved"],
    "GPL-2.0": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "BSD": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "Apache-2.0": [
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
}

#: Every licence's templates: what follows "under the", the identifier line of source files, and its texts.
TEMPLATES = {
    name: [f"under the {n}" for n in NAMES.get(name, [])] + ([f"SPDX-License-Identifier: {name}"] if name != "All-rights-reserved" else []) + TEXTS.get(name, [])
    for name in sorted({*NAMES, *TEXTS})
}

#: What any notice speaks of; other texts aren't compared.
NOTICE = r"(?i)licen[cs]|permission|copyright|redistribut|rights reserved|\bCC BY"


def word_pairs(text: Column) -> Column:
    """Hashes of neighbouring words, in lower case and without punctuation."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    rest = lambda w: F.greatest(F.size(w) - 1, F.lit(0))
    pairs = lambda w: F.zip_with(F.slice(w, F.lit(1), rest(w)), F.slice(w, F.lit(2), rest(w)), lambda a, b: F.xxhash64(a, b))
    return F.transform(F.array(words), pairs)[0]


def scan_licences(
    docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8
) -> DataFrame:
    """(id, licence, similarity, licences) for every row: the closest licence and all that are declared.

    A licence is declared if a passage as long as one of its templates has a Dice coefficient of `least`
    or more with it, over their distinct word pairs; passages begin with a pair of the template and run
    across lines and signs. Templates of which a text holds too few pairs for that are not compared.
    `licences` lists the licences by name with the best similarity of each; of equally close ones the
    first by name is `licence`. Null and empty texts declare none. Other columns are ignored.
    """
    known = docs.sparkSession.createDataFrame([(name, t) for name in sorted(templates) for t in templates[name]], "licence string, text string")
    known = known.select("licence", word_pairs(F.col("text")).alias("pairs")).collect()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.when(text.rlike(NOTICE), word_pairs(text)).alias("pairs"))

    def closest(pairs: Column) -> Column:
        best = []
        for name in sorted(templates):
            own = [_best(pairs, r.pairs, least) for r in known if r.licence == name]
            best.append(F.struct(F.array_max(F.array(*own)).alias("similarity"), F.lit(name).alias("licence")))
        return F.filter(F.array(*best), lambda x: x.similarity >= least)

    none = F.array().cast("array<struct<similarity:double,licence:string>>")
    found = rows.select("id", F.when(F.size("pairs") > 0, F.transform(F.array("pairs"), closest)[0]).otherwise(none).alias("licences"))
    top = F.array_max(F.transform("licences", lambda x: x.similarity))
    return found.select("id", F.get(F.filter("licences", lambda x: x.similarity == top), F.lit(0))["licence"].alias("licence"), top.alias("similarity"), "licences")


def _best(pairs: Column, template: Sequence[int], least: float) -> Column:
    """The best Dice coefficient of a template with the passages of its length that begin with one of its pairs."""
    known, n = F.array(*map(F.lit, dict.fromkeys(template))), len(set(template))
    starts = F.filter(F.sequence(F.lit(1), F.size(pairs)), lambda i: F.array_contains(known, F.get(pairs, i - 1)))
    alike = lambda passage: 2 * F.size(F.array_intersect(passage, known)) / (F.size(passage) + n)
    passages = lambda found: F.array_max(F.transform(found, lambda i: alike(F.array_distinct(F.slice(pairs, i, F.lit(len(template)))))))
    return F.transform(F.array(starts), lambda s: F.when(F.size(s) >= n * least / (2 - least), passages(s)))[0]
