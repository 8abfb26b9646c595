"""License notices in documents, found by MinHash over text windows and checked word for word.

Texts are read in lower case, without punctuation, as five-word shingles.  They are
cut into overlapping windows of several lengths, so that a notice always lies in a
window not much longer than itself.  MinHash values of the windows are looked up
among those of the templates, one value to a band.  The number of bands follows from
the least similarity that such a window has with its template.  What is looked up
is then verified: the share of the template's shingles that the window holds.  All of this
happens inside the document's row; only the notices found are shuffled.

Texts without any marker word are left out at the start.  That loses nothing: every
template has a marker in so many shingles that no match can do without.

Everything here is DataFrame expressions.  Null and empty texts hold no notices;
repeated rows give one result.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestpanel.llm.storage import settled

_CC = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU = {"GPL": ("General", ["2", "3"]), "LGPL": ("Lesser General", ["2.1", "3"]), "AGPL": ("Affero General", ["3"])}

#: Notices and opening words of well-known licenses, in their usual variants.  Those of one family differ in more than a match may miss.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "the Apache License, Version 2.0", "under the Apache License 2.0", "under the Apache 2.0 license"],
    "MIT": [*(f"{x} under the MIT License" for x in ("Released", "Licensed", "Distributed", "Available", "Published")), "terms of the MIT License"],
    "MIT text": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "GPL text": ["under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL text": [f"under the terms of the GNU {x} General Public License as published by" for x in ("Lesser", "Library")],
    "AGPL text": ["under the terms of the GNU Affero General Public License as published by"],
    "BSD text": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "BSD": ["governed by a BSD-style license", *(f"{x} under the BSD License" for x in ("Released", "Licensed", "Distributed"))],
    "BSD-2-Clause": ["under the BSD 2-Clause License", "under the 2-clause BSD license"],
    "BSD-3-Clause": ["under the BSD 3-Clause License", "under the 3-clause BSD license"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
        *(f"{x} under the ISC License" for x in ("Released", "Licensed", "Distributed")),
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v. 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
} | {
    f"{name}-{version}" + ".0" * ("." not in version): [f"GNU {kind} Public License{x}{version}" for x in (", version ", " v", " ")] for name, (kind, versions) in _GNU.items() for version in versions
} | {
    f"CC-{code}-{version}": [f"under a Creative Commons {words} {version} {scope} License", f"Licensed under CC {code} {version}", f"the CC {code} {version} license"]
    for code, words in _CC.items() for version, scope in (("4.0", "International"), ("3.0", "Unported"))
}
MARKERS = r"licen[cs]e|commons|permission|charge|software|redistribut|binary|modification|permitted|conditions"
SHINGLE_WORDS = 5
MAX_MISSED = 1e-3


def _shingled(texts: DataFrame) -> DataFrame:
    """The rows with shingles instead of text."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda x: x != "")

    def grams(own: Column) -> Column:
        last = F.size(own) - SHINGLE_WORDS
        found = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(*(F.get(own, i + k) for k in range(SHINGLE_WORDS))))
        return F.when(last >= 0, found)

    # As the element of an array, the words are split once and not again for every shingle.
    return texts.withColumn("shingles", F.get(F.transform(F.array(words), grams), F.lit(0))).drop("text")


def _bands(containment: float) -> int:
    """Bands needed to miss no more than MAX_MISSED of matches.

    A template of more than n / 2 and at most n shingles is sought in windows of 3 n / 2,
    or 3 for n = 1.  The least similarity is that of the shortest template with the least containment.
    """
    least = containment * 0.5 / (1.5 + (1 - containment) * 0.5)
    return math.ceil(math.log(MAX_MISSED) / math.log(1 - least))


def check_markers(templates: dict[str, list[str]], markers: str, containment: float) -> None:
    """Raise an error if a match of some template could do without a marker."""
    for name, text in ((name, text) for name, texts in templates.items() for text in texts):
        words = [x for x in re.split(r"[\W_]+", text.lower()) if x]
        grams = {" ".join(words[i : i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)}
        if not grams or sum(re.search(markers, x) is None for x in grams) >= containment * len(grams):
            raise ValueError(f"template {name} needs more marker words, or is shorter than {SHINGLE_WORDS} words")


def license_notices(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, markers: str = MARKERS, containment: float = 0.8) -> DataFrame:
    """doc_id, license and containment (the best share of its shingles found together) of every notice in a document."""
    check_markers(templates, markers, containment)
    variants = [(name, text) for name, texts in templates.items() for text in texts]
    known = _shingled(docs.sparkSession.createDataFrame(variants, "license string, text string")).select("license", F.array_distinct("shingles").alias("wanted"))
    known = settled(known.withColumn("size", F.size("wanted")).withColumn("step", F.greatest(F.lit(1), F.pow(2.0, F.ceil(F.log2("size")) - 1).cast("int"))))
    steps = sorted(row.step for row in known.select("step").distinct().collect())
    sought = [row.shingle for row in known.select(F.explode("wanted").alias("shingle")).distinct().collect()]

    def least(shingles: str, band: int) -> Column:
        return F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, F.lit(band))))

    def minima(shingles: str) -> Column:
        return F.posexplode(F.array(*(least(shingles, band) for band in range(_bands(containment)))))

    marked = _shingled(docs.where(F.col("text").rlike(f"(?i){markers}")).select("doc_id", F.xxhash64("text").alias("text_key"), "text"))
    # A window shares a MinHash value with a template only if it holds a shingle of one, so only such windows are cut out.
    places = F.filter(F.sequence(F.lit(0), F.size("shingles") - 1), lambda i: F.get("shingles", i).isin(sought))
    near = F.flatten(F.transform("places", lambda p: F.array(*(F.struct(F.lit(s).alias("step"), (F.floor(p / s) - back).cast("int").alias("window")) for s in steps for back in range(3)))))
    held = settled(marked.where(F.arrays_overlap("shingles", F.array(*map(F.lit, sought)))))
    windows = held.withColumn("places", places).select("doc_id", "text_key", "shingles", F.explode(F.array_distinct(near)).alias("at")).select("*", "at.step", (F.col("at.window") * F.col("at.step")).alias("first"))
    start = F.greatest(F.col("first"), F.lit(0))
    windows = windows.select("doc_id", "text_key", "step", F.slice("shingles", start + 1, F.col("first") + 3 * F.col("step") - start).alias("own"))
    signed = windows.select("*", minima("own").alias("band", "value"))
    signatures = known.select("*", minima("wanted").alias("band", "value"))
    met = signed.join(F.broadcast(signatures), ["step", "band", "value"])
    found = met.select("doc_id", "text_key", "license", (F.size(F.array_intersect("own", "wanted")) / F.col("size")).alias("containment"))
    best = found.where(F.col("containment") >= containment).groupBy("doc_id", "text_key", "license").agg(F.max("containment").alias("containment"))
    return best.select("doc_id", "license", "containment")
