"""Search for licence notices: MinHash bands over text windows find candidates, shingle containment confirms them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 3
# A window holds at least a quarter of what it shares with a notice, so 40 minima all miss once in 100,000 times.
BANDS = 40
LEAST = 0.75

BLOCK = 128

# Usual notices and headers of public licences.
NOTICES = {
    "all-rights-reserved": "All rights reserved.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0-header": "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by-4.0": "Licensed under CC BY 4.0.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "0bsd-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "agpl-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "bsd-3-clause": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-4-clause": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "cc0-1.0": "has waived all copyright and related or neighboring rights to this work",
    "isc-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "lgpl-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "zlib-text": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software",
    "mit": "Released under the MIT License.",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
}

# What licences are called after "under" or "terms of"; {v} stands for each version.
NAMES = {
    "0bsd": (["the Zero-Clause BSD License", "the BSD Zero Clause License"], []),
    "afl": (["the Academic Free License version {v}"], ["2.1", "3.0"]),
    "apache": (["the Apache License", "the Apache License, Version {v}", "the Apache License {v}", "the Apache {v} License"], ["1.0", "1.1", "2.0"]),
    "artistic": (["the Artistic License", "the Artistic License {v}", "the Artistic License version {v}"], ["1.0", "2.0"]),
    "bsd": (["the BSD License", "a BSD-style license"], []),
    "bsd-2-clause": (["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"], []),
    "bsd-3-clause": (["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License"], []),
    "bsl": (["the Boost Software License", "the Boost Software License, Version {v}"], ["1.0"]),
    "cc0": (["CC0 {v}", "the CC0 {v}", "the Creative Commons Zero {v}"], ["1.0"]),
    "cddl": (["the Common Development and Distribution License", "the Common Development and Distribution License version {v}"], ["1.0", "1.1"]),
    "epl": (["the Eclipse Public License", "the Eclipse Public License {v}", "the Eclipse Public License v. {v}", "the Eclipse Public License version {v}"], ["1.0", "2.0"]),
    "eupl": (["the European Union Public Licence", "the European Union Public Licence version {v}", "the EUPL version {v}"], ["1.1", "1.2"]),
    "gfdl": (["the GNU Free Documentation License", "the GNU Free Documentation License, Version {v}"], ["1.1", "1.2", "1.3"]),
    "isc": (["the ISC License"], []),
    "mit": (["the MIT License", "an MIT-style license"], []),
    "mpl": (["the Mozilla Public License", "the Mozilla Public License, v. {v}", "the Mozilla Public License, version {v}", "the Mozilla Public License {v}"], ["1.0", "1.1", "2.0"]),
    "ms-pl": (["the Microsoft Public License"], []),
    "ofl": (["the SIL Open Font License", "the SIL Open Font License, Version {v}"], ["1.0", "1.1"]),
    "postgresql": (["the PostgreSQL License"], []),
    "unlicense": (["the Unlicense license", "The Unlicense"], []),
    "zlib": (["the zlib License", "the zlib/libpng License"], []),
}
GNU = {"gpl": ("General", ["1", "2", "3"]), "lgpl": ("Lesser General", ["2.1", "3"]), "agpl": ("Affero General", ["3"])}
GNU_FORMS = ["{gnu}", "{gnu}, version {v}", "{gnu} v{v}"]
CC = {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nc": "Attribution-NonCommercial", "by-nd": "Attribution-NoDerivatives", "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}
CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


def usual_notices() -> list[tuple[str, str]]:
    """The name and text of every known notice; a licence may have several."""
    names = {name: (list(forms), versions) for name, (forms, versions) in NAMES.items()}
    for name, (kind, versions) in GNU.items():
        names[name] = ([form.replace("{gnu}", f"the GNU {kind} Public License") for form in GNU_FORMS], versions)
    found = set(NOTICES.items())
    for name, (forms, versions) in names.items():
        for form in forms:
            for v in versions if "{v}" in form else [""]:
                licence = f"{name}-{v if '.' in v else v + '.0'}" if v else name
                leads = ["under", "terms of", *["This work is licensed under"] * (name in GNU)]
                found |= {(licence, f"{lead} {form.format(v=v)}") for lead in leads}
                found.add((licence, f"SPDX-License-Identifier: {licence}"))
                if v and name in GNU:
                    found.add((licence, f"under version {v} of the GNU {GNU[name][0]} Public License"))
    for kind, title in CC.items():
        for v in CC_VERSIONS:
            forms = [f"under CC {kind} {v}", f"Creative Commons {title} {v}", f"SPDX-License-Identifier: CC-{kind}-{v}"]
            found |= {(f"cc-{kind}-{v}", form) for form in forms}
    return sorted(found)


def _shingles(text: Column) -> Column:
    """The hash of each run of three words, in order; a shorter text is one run."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    runs = lambda ws: F.when(F.size(ws) == 0, F.array().cast("array<long>")).otherwise(
        F.transform(F.slice(ws, 1, F.greatest(F.lit(1), F.size(ws) - WIDTH + 1)), lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)))
    )
    return F.transform(F.array(words), runs)[0]


def _minima(shingles: Column) -> Column:
    """One band per hash function: its number and the smallest value over the set."""

    def least(band: int) -> Column:
        return F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, F.lit(band))))

    return F.array(*(F.struct(F.lit(band).alias("band"), least(band).alias("least")) for band in range(BANDS)))


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] | None = None) -> DataFrame:
    """Find the notices that hold at least 75 % of their three-word shingles in some window of a text.

    Notices are grouped by length; a group's windows are twice as long as its
    longest notice may be and overlap by half, so each occurrence lies within one.
    Shingles that no notice of the group has play no part. Returns one row per
    document and notice: ``doc_id``, ``license``, ``containment`` (the best window's)
    and ``first_word`` (where the first such window's match begins, from 0).

    Where matches overlap, the notice with the highest containment stays, and of equal
    ones the longest: a notice goes if a better one explains all that was found of it,
    or half of it if it is incomplete.

    Null texts and texts without words match nothing. Rows that repeat a doc_id
    count as one document, and rows without one are searched together. ``notices``
    maps names to texts and is held in memory, so it must stay small.
    """
    spark = docs.sparkSession
    rows = spark.createDataFrame(sorted(notices.items()) if notices else usual_notices(), "license string, notice string")
    known = rows.select("license", F.array_distinct(_shingles(F.col("notice"))).alias("own")).where("size(own) > 0")
    known = known.withColumn("span", F.pow(F.lit(2), F.ceil(F.log2(F.size("own")))).cast("int")).collect()
    notices_table = spark.createDataFrame(known, "license string, own array<long>, span int")
    spans: dict[int, set[int]] = {}
    for row in known:
        for shingle in row["own"]:
            spans.setdefault(shingle, set()).add(row["span"])
    groups = F.broadcast(spark.createDataFrame([(x, s) for x, own in spans.items() for s in own], "shingle long, span int"))
    hits = lambda runs: F.filter(F.transform(runs, lambda x, i: F.when(x.isin(list(spans)), F.struct(i.alias("at"), x.alias("shingle")))), lambda x: x.isNotNull())
    found = docs.select("doc_id", F.explode(F.transform(F.array(_shingles(F.col("text"))), hits)[0]).alias("hit")).select("doc_id", "hit.*").join(groups, "shingle")
    placed = found.withColumn("window", F.explode(F.array(F.expr("at div span"), F.expr("at div span - 1"))))
    windows = placed.groupBy("doc_id", "span", "window").agg(F.collect_set("shingle").alias("held"), F.collect_set(F.struct("at", "shingle")).alias("places"))
    banded = windows.withColumn("key", F.explode(_minima(F.col("held"))))
    templates = F.broadcast(notices_table.withColumn("key", F.explode(_minima(F.col("own")))))
    candidates = banded.join(templates, ["span", "key"])
    contained = F.size(F.array_intersect("held", "own")) / F.size("own")
    at = F.transform(F.filter("places", lambda p: F.array_contains("own", p["shingle"])), lambda p: p["at"])
    matches = candidates.select("doc_id", "license", contained.alias("containment"), F.array_min(at).alias("first_word"), F.array_max(at).alias("last"), F.array_intersect("held", "own").alias("found"), "own")
    best = _without_relatives(matches.where(F.col("containment") >= LEAST))
    return best.groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))


def _without_relatives(matches: DataFrame) -> DataFrame:
    """Drop matches that a better match of another licence in the same place explains."""

    def explains(other: Column, own: Column) -> Column:
        meets = (other["license"] != own["license"]) & (other["first_word"] <= own["last"]) & (own["first_word"] <= other["last"])
        longer = (other["containment"] == own["containment"]) & (F.size(other["own"]) > F.size(own["own"]))
        rest = F.size(F.array_except(own["found"], other["own"]))
        return meets & ((other["containment"] > own["containment"]) | longer) & ((rest == 0) | (own["containment"] < 1) & (2 * rest <= F.size(own["found"])))

    # Matches meet in blocks of words, so a long text's matches are not all compared.
    columns = [c for c in matches.columns if c != "doc_id"]
    placed = matches.withColumn("block", F.explode(F.sequence(F.expr(f"first_word div {BLOCK}"), F.expr(f"last div {BLOCK}"))))
    blocks = placed.groupBy("doc_id", "block").agg(F.collect_set(F.struct(*columns)).alias("near"))
    judged = F.transform("near", lambda own: F.struct(own.alias("own"), F.exists("near", lambda other: explains(other, own)).alias("explained")))
    rows = blocks.select("doc_id", F.explode(judged).alias("match")).select("doc_id", "match.own.*", "match.explained")
    return rows.groupBy("doc_id", *columns).agg(F.max("explained").alias("explained")).where("NOT explained")
