"""Search for licence texts and notices inside documents.

The whole text, its paragraphs, lines and sentences are each compared with licence
templates and their clauses by the Dice coefficient over their sets of word pairs; the
closest template names the licence.  Passages without any of the templates' telling words
can't reach the threshold, nor can sizes that are too far apart, so few are compared.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution."
)

#: Licence texts and the short notices that point to one, as (licence, wording).
TEMPLATES: list[tuple[str, str]] = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("BSD-2-Clause", _BSD_START),
    (
        "Apache-2.0",
        "Grant of Copyright License. Subject to the terms and conditions of this License, each Contributor hereby grants "
        "to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to "
        "reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work "
        "and such Derivative Works in Source or Object form.",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    (
        "GPL-3.0",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    ),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "LGPL-3.0",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
]


#: Licences whose whole wording is part of another one, as {longer: shorter}.
EXTENDS = {"BSD-3-Clause": "BSD-2-Clause"}

#: A sentence of a template counts as a clause of its own from this many word pairs on.
CLAUSE_PAIRS = 12
SENTENCE_END = r"(?<=[.!?;:])\s+"


def word_pairs(text: str) -> list[str]:
    """The distinct word pairs of a template, as the columns below make them."""
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def clauses() -> list[tuple[str, list[str]]]:
    """Word pairs of all templates and of their longer sentences."""
    found = [(name, word_pairs(text)) for name, text in TEMPLATES]
    for name, text in TEMPLATES:
        parts = [word_pairs(part) for part in re.split(SENTENCE_END, text)]
        found += [(name, pairs) for pairs in parts if len(pairs) >= CLAUSE_PAIRS and (name, pairs) not in found]
    return found


def telling_words(least: float) -> list[str]:
    """Words of which any passage has one that shares this part of a template's word pairs."""
    chosen: set[str] = set()
    for _, pairs in clauses():
        for word in sorted({w for pair in pairs for w in pair.split()}, key=lambda w: (-len(w), w)):
            if sum(chosen.isdisjoint(pair.split()) for pair in pairs) < least * len(pairs):
                break
            chosen.add(word)
    return sorted(chosen)


def _templates() -> Column:
    return F.array(
        *[F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, pairs)).alias("pairs")) for name, pairs in clauses()]
    )


def license_matches(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Licences that the documents hold or point to.

    Returns one row per ``doc_id`` and ``license`` with the best ``score``
    (Dice, ``threshold`` or more) and the number of ``passages`` that reach the threshold.
    Case, punctuation and spacing don't count.  Null and empty texts have no licence;
    rows with one id count as one document.
    """
    normal = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\n]+", " ")
    sentences = F.split(F.regexp_replace(F.lower("text"), SENTENCE_END + r"|\n\s*\n", "\x00"), "\x00")
    sentences = F.transform(sentences, lambda part: F.regexp_replace(part, r"[^\p{L}\p{N}]+", " "))
    parts = F.concat(F.array(normal), F.split(normal, r"\n ?\n\s*"), F.split(normal, r"\n"), sentences)
    smallest = min(len(pairs) for _, pairs in clauses())
    least = threshold / (2 - threshold)  # the smallest ratio of two set sizes that can reach the threshold
    # n word pairs take 2 n + 1 characters at least
    long_enough = F.filter(F.array_distinct(F.transform(parts, lambda part: F.btrim(part, F.lit(" \n")))), lambda part: F.length(part) > 2 * least * smallest)
    passages = docs.select("doc_id", F.explode(long_enough).alias("passage"))
    words = passages.select("doc_id", F.split("passage", r"[ \n]+").alias("words"))
    telling = F.array(*map(F.lit, telling_words(least)))
    words = words.where((F.size("words") > 1) & F.arrays_overlap("words", telling))
    pairs = words.select(
        "doc_id",
        F.array_distinct(
            F.zip_with(
                F.slice("words", 1, F.size("words") - 1),
                F.slice("words", 2, F.size("words") - 1),
                lambda a, b: F.concat(a, F.lit(" "), b),
            )
        ).alias("pairs"),
    )
    size = F.size("pairs")
    near = F.filter(
        _templates(),
        lambda t: (F.size(t["pairs"]) >= least * size) & (size >= least * F.size(t["pairs"])),
    )
    scored = F.transform(
        near,
        lambda t: F.struct(
            t["license"].alias("license"),
            (2 * F.size(F.array_intersect(t["pairs"], F.col("pairs"))) / (F.size(t["pairs"]) + size)).alias("score"),
        ),
    )
    # within one expression, so that each passage is scored once
    closest = F.transform(
        F.array(F.filter(scored, lambda t: t["score"] >= threshold)),
        lambda near: F.array_distinct(
            F.filter(near, lambda t: t["score"] == F.array_max(F.transform(near, lambda other: other["score"])))
        ),
    )
    found = pairs.select("doc_id", F.inline(F.flatten(closest))).groupBy("doc_id", "license")
    found = found.agg(F.max("score").alias("score"), F.count("*").alias("passages"))
    licences = found.groupBy("doc_id").agg(F.collect_list(F.struct("license", "score", "passages")).alias("all"))
    names = F.transform("all", lambda t: t["license"])
    for longer, shorter in EXTENDS.items():
        rest = F.filter("all", lambda t: t["license"] != shorter)
        licences = licences.withColumn("all", F.when(F.array_contains(names, longer), rest).otherwise(F.col("all")))
    return licences.select("doc_id", F.inline("all"))
