"""Licences of files: TF-IDF similarity of notices to templates, and inheritance from licence files above.

Everything runs as built-in Spark functions and joins.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Wordings by which works declare their licence, by SPDX identifier: a one-line notice, then longer texts.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to "
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    "LGPL-3.0": ("Licensed under the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("Licensed under the GNU Affero General Public License, version 3",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC0-1.0": ("Released under CC0 1.0", "To the extent possible under law, the author has waived all copyright"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
}
# Names that short notices give a licence.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "MIT": ("MIT License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "ISC": ("ISC License",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GPLv3"),
    "LGPL-2.1": (
        "GNU Lesser General Public License, version 2.1",
        "GNU Lesser General Public License v2.1",
        "LGPLv2.1",
    ),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPLv3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "AGPLv3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "EPL-1.0": ("Eclipse Public License, version 1.0", "Eclipse Public License v1.0"),
    "EPL-2.0": ("Eclipse Public License, version 2.0", "Eclipse Public License v2.0"),
    "CC-BY-4.0": ("CC BY 4.0",),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0",),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0",),
    "CC0-1.0": ("CC0 1.0",),
    "Unlicense": ("Unlicense",),
}
for _id, _names in NAMES.items():
    _tags = [_id, f"{_id}-only", f"{_id}-or-later", f"{_id}+"] if "GPL" in _id else [_id]
    TEMPLATES[_id] = (
        *TEMPLATES.get(_id, ()),
        *(f"{verb} under the {name}" for name in _names for verb in ("Licensed", "Released")),
        *(f"SPDX-License-Identifier: {tag}" for tag in _tags),
    )
HINT = (
    r"(?i)licen[cs]e|copyright|permission|redistribut|creative commons|released under|waived|public domain"
    r"|\b[AL]?GPL|\bCC(?: BY|0)\b"
)
# A notice within a line ends with its sentence, at a bracket or dash, or where the reader is sent elsewhere,
# and starts at the latest where it says what the work is under.
CLAUSE = (
    r"(?i)(?<=[.!?;:])\s+(?=[^\s0-9])|[()]|\s+[-\x{2013}\x{2014}|*]+\s+|,?\s+(?=(?:see|copyright)\b)"
    r"|\s+(?=(?:licen[cs]ed|released)\s+under\b)|(?<!licen[cs]ed|released)\s+(?=under\b)"
    r"|(?<=under)\s+the\s+terms\s+(?:and\s+conditions\s+)?of(?=\s)"
)
SPDX_TAG = r"(?i)SPDX-License-Identifier:\s*\(?[a-z0-9.+-]+"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense|notice)([._-].*)?$"
TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
LEAST = 0.7


def _template_terms() -> tuple[list[tuple[str, float, list[tuple[str, float]]]], float]:
    """Terms with their inverse document frequency and weight in each template's unit vector; new terms' frequency."""
    texts = [(name, Counter(re.findall(TERM, text.lower()))) for name, ways in TEMPLATES.items() for text in ways]
    documents = Counter(term for _, counts in texts for term in counts)
    idf = {term: math.log((1 + len(texts)) / (1 + n)) + 1 for term, n in documents.items()}
    weights: dict[str, list[tuple[str, float]]] = {term: [] for term in idf}
    for number, (name, counts) in enumerate(texts):
        norm = math.sqrt(sum((n * idf[term]) ** 2 for term, n in counts.items()))
        for term, n in counts.items():
            weights[term].append((f"{name}#{number}", n * idf[term] / norm))
    return [(term, idf[term], found) for term, found in weights.items()], math.log(1 + len(texts)) + 1


def match_notices(files: DataFrame) -> DataFrame:
    """The best template for each path of ``files(path, text)`` that has a notice: ``path, license, similarity``.

    Notices are the paragraphs, lines and clauses of the whole text that speak
    of licensing, and SPDX tags; a licence file also counts as a whole. Each is a sparse TF-IDF
    vector, compared with the templates' by cosine.
    """
    spark = files.sparkSession
    rows, new_term = _template_terms()
    weights = "array<struct<template:string,weight:double>>"
    terms = F.broadcast(spark.createDataFrame(rows, f"term string, idf double, weights {weights}"))
    speaks = lambda passage: passage.rlike(HINT)
    whole = F.when(is_licence_file(F.col("path")), F.array("text")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split("text", r"\R"), speaks)
    clauses = F.flatten(F.transform(lines, lambda line: F.filter(F.split(line, CLAUSE), speaks)))
    tags = F.flatten(F.transform(lines, lambda line: F.regexp_extract_all(line, F.lit(SPDX_TAG), F.lit(0))))
    passages = F.concat(lines, clauses, tags, F.filter(F.split("text", r"\R\s*\R"), speaks), whole)
    counted = (
        files.where(F.col("text").rlike(HINT) | is_licence_file(F.col("path")))
        .select("path", F.explode(F.array_distinct(passages)).alias("words"))
        .withColumn("passage", F.xxhash64("words"))
        # Everything up to the best template of a passage stays where this puts it.
        .repartition("path", "passage")
        .withColumn("term", F.explode(F.regexp_extract_all(F.lower("words"), F.lit(TERM), F.lit(0))))
        .groupBy("path", "passage", "term")
        .count()
        .join(terms, "term", "left")
        .withColumn("value", F.col("count") * F.coalesce("idf", F.lit(new_term)))
    )
    own = F.struct(F.lit("").alias("template"), F.col("value").alias("weight"))
    entries = F.concat(F.array(own), F.coalesce("weights", F.array().cast(weights)))
    products = (
        counted.select("path", "passage", "value", F.explode(entries).alias("entry"))
        .groupBy("path", "passage", F.col("entry.template").alias("template"))
        .agg(F.sum(F.col("value") * F.col("entry.weight")).alias("product"))
    )
    is_own = F.col("template") == ""
    similarity = (F.col("best.product") / F.col("norm")).alias("similarity")
    license_ = F.split_part("best.template", F.lit("#"), F.lit(1)).alias("license")
    return (
        products.groupBy("path", "passage")
        .agg(
            F.sqrt(F.sum(F.when(is_own, F.col("product")))).alias("norm"),
            F.max(F.when(~is_own, F.struct("product", "template"))).alias("best"),
        )
        .select("path", F.struct(similarity, license_).alias("found"))
        .where(F.col("found.similarity") >= LEAST)
        .groupBy("path")
        .agg(F.max("found").alias("found"))
        .select("path", "found.license", "found.similarity")
    )


def is_licence_file(path: Column) -> Column:
    """Whether a path's last part names a licence file, as in ``LICENSE.txt``."""
    return F.coalesce(F.substring_index(path, "/", -1).rlike(LICENCE_FILE), F.lit(False))


def folder_of(path: Column) -> Column:
    """The folder that holds a path, without a slash at its end; empty for the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licenses(files: DataFrame) -> DataFrame:
    """Licence of every row of ``files(path, text)``: ``path, license, similarity, origin``.

    ``origin`` is ``own`` if the file has a notice, ``inherited`` if it takes
    the licence of the nearest folder above it (its own first) with a licence
    file, and ``none`` otherwise. Of several licence files in a folder the most
    similar to its template counts, then the last by name of licence. Rows with
    the same path are one file, whose best notice counts. A null or empty text
    has no notice, a null path no folder; other columns are ignored.
    """
    matches = match_notices(files)
    folders = (
        matches.where(is_licence_file(F.col("path")))
        .groupBy(folder_of(F.col("path")).alias("above"))
        .agg(F.max(F.struct("similarity", "license")).alias("found"))
    )
    paths = files.select("path")
    parts = F.split("folder", "/")
    steps = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    inherited = (
        paths.select(folder_of(F.col("path")).alias("folder"))
        .where("folder is not null")
        .distinct()
        .select("folder", F.explode(F.array_distinct(steps)).alias("above"))
        .join(folders, "above")
        .groupBy("folder")
        .agg(F.max_by("found", F.length("above")).alias("inherited"))
    )
    own = matches.select(F.col("path").alias("file"), F.struct("similarity", "license").alias("own"))
    found = F.coalesce("own", "inherited")
    origin = F.when(F.col("own").isNotNull(), "own").when(F.col("inherited").isNotNull(), "inherited").otherwise("none")
    return (
        paths.join(own, F.col("path").eqNullSafe(F.col("file")), "left")
        .withColumn("folder", folder_of(F.col("path")))
        .join(inherited, "folder", "left")
        .withColumn("found", found)
        .select("path", "found.license", "found.similarity", origin.alias("origin"))
    )
