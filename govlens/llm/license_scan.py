"""Licence notices in documents, also where their wording was changed a little.

Templates are retrieved by MinHash: windows as long as a template, each an
eighth of it further on, are cut into bands of ``ROWS`` minimum hashes.  With 16
bands of two, a window that shares 60 % of its shingles with a template meets
it in some band with a probability of 99.9 %.  A candidate counts if the window
holds at least 80 % of the template's own shingles.

Notices of related licences differ in a word or two, so several templates can
match one place.  Each shared shingle there goes to the template with the
highest containment, and a match that wins fewer than half of its own is dropped.

Only windows that share a shingle with some template are hashed, as no other
can hold 80 % of one.  Templates of fewer than five words are one shingle of
that length, and are looked for among the texts' shingles of the same length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from govlens.llm.shingles import SHINGLE_WORDS, SIMILARITY, plain_words, sharing, shingle_hashes, slice_from
from govlens.llm.tables import written

BANDS = 16
ROWS = 2
OVERLAP = 8

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "{}Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "{}Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
)
_BSD_2_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO"
_BSD_3_END = (
    "{}Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission."
)
_GNU = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)

# Notices by which texts and programs state their licence, by SPDX name.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
     "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", _BSD.format("1. ", "2. ") + _BSD_3_END.format("3. ")),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", _GNU.format("program", "General Public License", "3")),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
     "(the \"Software\"), to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\")"),
    ("BSD-3-Clause", _BSD.format("", "") + _BSD_3_END.format("")),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", _BSD.format("1. ", "2. ") + _BSD_2_END),
    ("BSD-2-Clause", _BSD.format("", "") + _BSD_2_END),
    ("GPL-2.0", _GNU.format("program", "General Public License", "2")),
    ("GPL-2.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("LGPL-2.0", _GNU.format("library", "Library General Public License", "2")),
    ("LGPL-2.1", _GNU.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("program", "Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("program", "Affero General Public License", "3")),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\""),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
)

# Names that follow "licensed under the" and the like.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache Software License 2.0"),
    "MIT": ("MIT License", "terms of the MIT License"),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "BSD 2-Clause \"Simplified\" License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "BSD 3-Clause \"New\" or \"Revised\" License", "New BSD License"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License v2.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v2.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "CC0-1.0": ("CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"),
    "GPL-1.0-or-later": ("GNU General Public License",),  # without a version, any applies
}
_GNU_NAMES = (
    ("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", ("3",)),
)
_CC_TERMS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}


def _named_notices() -> list[tuple[str, str]]:
    """(license, text) for the short sentences that only name a licence."""
    names = [(spdx, name) for spdx, several in NAMES.items() for name in several]
    for short, long, versions in _GNU_NAMES:
        for v in versions:
            spdx = f"{short}-{v}" if "." in v else f"{short}-{v}.0"
            full = f"GNU {long} Public License"
            forms = {v, f"{v}.0"} if "." not in v else {v}
            names += [(spdx, name) for n in sorted(forms) for name in (f"{full} version {n}", f"{full} v{n}", f"{full} ({short}) version {n}", f"GNU {short} version {n}", f"GNU {short} v{n}", f"{short} v{n} license", f"{short}v{n} license", f"{short} {n} license")]
    found = [(spdx, f"{verb} the {name}") for spdx, name in names for verb in ("licensed under", "released under", "distributed under", "terms of")]
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        full = "-".join(_CC_TERMS[k] for k in kind.split("-"))
        for version, scope in (("4.0", "International"), ("3.0", "Unported")):
            found += [(f"CC-{kind}-{version}", text) for text in (
                f"licensed under a Creative Commons {full} {version} {scope} License", f"licensed under the Creative Commons {full} {version} {scope} License",
                f"licensed under CC {kind} {version}", f"licensed under a CC {kind} {version} license",
            )]
    tags = [spdx for spdx, _ in NOTICES] + [spdx for spdx, _ in found] + list(NAMES)
    return found + [(spdx, f"SPDX-License-Identifier: {form}") for spdx in sorted(set(tags)) for form in (spdx, f"{spdx}-only", f"{spdx}-or-later")[: 3 if "GPL" in spdx and "later" not in spdx else 1]]


def notice_templates(spark: SparkSession) -> DataFrame:
    """The notices above as a table (license, text)."""
    return spark.createDataFrame([*NOTICES, *_named_notices()], "license string, text string")


def _bands(shingles: Column) -> Column:
    """Array of (band, value), where each value hashes the band's minimum hashes."""

    def lowest_hash(k: int) -> Column:
        return F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, F.lit(k))))

    lowest = [lowest_hash(k) for k in range(BANDS * ROWS)]
    return F.array(*[F.struct(F.lit(b).alias("band"), F.xxhash64(*lowest[b * ROWS : (b + 1) * ROWS]).alias("value")) for b in range(BANDS)])


def find_licenses(documents: DataFrame, templates: DataFrame, containment: float = SIMILARITY) -> DataFrame:
    """(doc_id, license, start_word, containment): the best match of each licence in each document that states it.

    ``templates`` has license and text; a licence may have several.  Words are
    compared without case and punctuation, in shingles of five.  Where templates of
    several licences match one place, the one with the highest containment counts,
    of equal ones the longest.  Null and empty
    texts match nothing; ties go to the first place.  Rows without a doc_id and other columns are ignored.
    """
    words = written(templates.where("license is not null").select("license", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0), "license-words")
    lengths = [r[0] for r in words.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS))).distinct().collect()]  # 1 to 5
    matches = reduce(DataFrame.unionByName, [
        _matches(documents, words.where(F.least(F.size("words"), F.lit(SHINGLE_WORDS)) == n), n, containment) for n in sorted(lengths)
    ]) if lengths else _matches(documents, words, SHINGLE_WORDS, containment)
    match = ["doc_id", "license", "start", "size"]
    claims = matches.select(*match, "m.containment", F.explode_outer("m.places").alias("at"))
    winner = F.max(F.struct("containment", "size", "license")).over(Window.partitionBy("doc_id", "at"))["license"]
    clear = claims.withColumn("won", (winner == F.col("license")).cast("int")).groupBy(*match, "containment").agg(F.avg("won").alias("won")).where("won >= 0.5")
    best = clear.groupBy("doc_id", "license").agg(F.max(F.struct("containment", (-F.col("start")).alias("back"))).alias("best"))
    return best.select("doc_id", "license", (-F.col("best.back")).alias("start_word"), "best.containment")


def _matches(documents: DataFrame, words: DataFrame, shingle_words: int, containment: float) -> DataFrame:
    """(doc_id, license, start, size, m) for each window that holds a template, with ``m`` its containment and the places of the shared shingles."""
    known = words.select("license", F.array_distinct(shingle_hashes(F.col("words"), shingle_words)).alias("template"))
    known = written(known.select("*", F.size("template").alias("size"), F.greatest(F.floor(F.size("template") / OVERLAP), F.lit(1)).cast("int").alias("step")), "license-templates")
    shingled = sharing(documents, known.select(F.explode("template")), shingle_words)

    # Starts, at multiples of the step, of all windows that cover a shared shingle.
    shared = known.select("size", "step", F.explode("template").alias("shingle")).distinct()
    first = F.greatest(F.ceil((F.col("at") - F.col("size") + 1) / F.col("step")), F.lit(0)).cast("int")
    windows = (
        shingled.select("doc_id", F.posexplode_outer("shingles").alias("at", "shingle")).join(shared, "shingle")
        .select("doc_id", "size", "step", F.explode(F.sequence(first, F.floor(F.col("at") / F.col("step")).cast("int"))).alias("turn"))
        .groupBy("doc_id").agg(F.collect_set(F.struct((F.col("turn") * F.col("step")).alias("start"), "size", "step")).alias("windows"))
    )
    cut = F.transform("windows", lambda w: F.struct(
        w["start"].alias("start"), w["size"].alias("size"), w["step"].alias("step"), slice_from(F.col("shingles"), w["start"], w["size"]).alias("window"),
        slice_from(F.col("shingles"), w["start"] - w["step"], w["size"] + 2 * w["step"]).alias("around"),
    ))
    hashed = shingled.join(written(windows, "license-windows"), "doc_id").select("doc_id", F.explode_outer(cut).alias("w")).select("doc_id", "w.*")
    found = (
        hashed.select("doc_id", "start", "size", "step", "around", F.explode_outer(_bands(F.col("window"))).alias("key"))
        .join(known.select("license", "template", "size", F.explode_outer(_bands(F.col("template"))).alias("key")), ["size", "key"])
    )
    held = F.size(F.array_intersect("template", "around")) / F.size("template")
    verified = found.withColumn("containment", held).where(F.col("containment") >= containment)
    first_around = F.greatest(F.col("start") - F.col("step"), F.lit(0))
    places = F.filter(F.transform("around", lambda x, i: F.when(F.array_contains("template", x), first_around + i)), lambda at: at.isNotNull())
    return verified.groupBy("doc_id", "license", "start", "size").agg(F.max(F.struct("containment", places.alias("places"))).alias("m"))
