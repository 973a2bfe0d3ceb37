"""Licence notices in documents, found by comparing runs of their words with templates.

Text is lower-cased and reduced to words, so line breaks and comment signs do not matter. Two
passages are compared by the Dice coefficient of their sets of word pairs: twice the common
pairs over the sum of both. All of it is column expressions over a fixed list of templates;
there is no join.

A passage like a template has more than half of its word pairs. So a few words that together
touch nearly half of them must occur in the document; others are not cut up at all. Of those
that are, only the ones with enough of a template's pairs are searched for the passage.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omniscore.llm.tables import read_table

LEAST_DICE = 0.7

# Usual wordings of licence notices.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation; either version 2 of the License, or "
        "(at your option) any later version.",
    ),
    (
        "LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.",
    ),
    (
        "LGPL-3.0",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation; either version 3 of the License, or "
        "(at your option) any later version.",
    ),
    (
        "AGPL-3.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation; either version 3 of the License, or "
        "(at your option) any later version.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("All rights reserved", "All rights reserved."),
]


def template_pairs(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words[:-1], words[1:], strict=True)})


# Words too frequent to tell a notice from other text.
FREQUENT = set("a an and any are as at by can for in is it may not of on or that the this to use with you".split())


def telling_words(pairs: list[str], least: float) -> set[str]:
    """Words of which a passage must have one to reach ``least`` against these word pairs."""
    spare = len(pairs) - math.ceil(len(pairs) * least / (2 - least))  # pairs it can lack
    left, chosen = [p.split() for p in pairs], set()
    while len(pairs) - len(left) <= spare:
        touched = Counter(w for p in left for w in set(p))
        word = min(touched, key=lambda w: (w in FREQUENT or len(w) < 3, -touched[w], w))
        chosen.add(word)
        left = [p for p in left if word not in p]
    return chosen


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _word_pairs(words: Column) -> Column:
    """Pairs of neighbours in their order. The last word, which has none, gives null."""
    return F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _passages(pairs: Column, template: Column, least: float) -> Column:
    """Runs of word pairs like ``template``: from each place where one can begin, the most like.

    Taking in a further pair of the template never makes a run less like it. So the best runs
    begin and end where an unbroken stretch of the template's pairs does.
    """
    own = template["pairs"]
    at = F.array_compact(F.transform(pairs, lambda p, i: F.when(F.array_contains(own, p), i)))

    def stretches(at: Column) -> Column:
        first = F.filter(at, lambda x, i: F.coalesce(F.get(at, i - 1) != x - 1, F.lit(True)))
        last = F.filter(at, lambda x, i: F.coalesce(F.get(at, i + 1) != x + 1, F.lit(True)))
        return F.zip_with(first, last, lambda a, b: F.struct(a.alias("first"), b.alias("last")))

    def run(first: Column, last: Column) -> Column:
        found = F.array_distinct(F.slice(pairs, first + 1, last - first + 1))
        dice = _with(found, lambda x: 2.0 * F.size(F.array_intersect(x, own)) / (F.size(x) + F.size(own)))
        return F.struct(
            dice.alias("dice"), template["place"].alias("place"), template["license"].alias("license"),
            first.alias("first"), last.alias("last"),
        )

    def best_from(found: Column) -> Column:
        def longest(start: Column, i: Column) -> Column:
            ends = F.filter(
                F.slice(found, i + 1, template["most"]),
                lambda e: (e["last"] == start["last"]) | (e["last"] - start["first"] < template["most"]),
            )
            return F.array_max(F.transform(ends, lambda e: run(start["first"], e["last"])))

        return F.transform(found, longest)

    return F.filter(_with(_with(at, stretches), best_from), lambda x: x["dice"] >= least)


def _apart(found: Column) -> Column:
    """The runs that overlap no better run of another licence."""

    def add(kept: Column, run: Column) -> Column:
        taken = F.exists(
            kept,
            lambda x: (x["license"] != run["license"]) & (x["first"] <= run["last"]) & (x["last"] >= run["first"]),
        )
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(run)))

    return _with(F.sort_array(found, asc=False), lambda x: F.aggregate(x, F.slice(x, 1, 0), add))


def license_notices(docs: DataFrame, least: float = LEAST_DICE) -> DataFrame:
    """Each licence named in a document: ``doc_id``, ``license``, ``dice`` and the ``passage``.

    A notice may stand anywhere: within a line, over several lines or in a comment. Where
    passages overlap, the text goes to the template most like it, the earlier of equal ones. Of a
    document's passages for one licence the most like is returned. Null and empty texts have no
    notices.
    """
    templates = [(name, template_pairs(text)) for name, text in TEMPLATES]
    telling = set().union(*(telling_words(pairs, least) for _, pairs in templates))
    any_telling = rf"(?<![a-z0-9])(?:{'|'.join(sorted(telling))})(?![a-z0-9])"
    likely = docs.where(F.lower("text").rlike(any_telling))
    listed = F.array(
        *(
            F.struct(
                F.lit(-k).alias("place"),
                F.lit(name).alias("license"),
                F.array(*map(F.lit, pairs)).alias("pairs"),
                F.lit(math.ceil(len(pairs) * least / (2 - least))).alias("fewest"),
                F.lit(math.floor(len(pairs) * (2 - least) / least)).alias("most"),
            )
            for k, (name, pairs) in enumerate(templates)
        )
    )
    known = F.array(*map(F.lit, sorted({p for _, pairs in templates for p in pairs})))
    # Templates of which the whole document has enough word pairs; few documents have any.
    possible = _with(
        F.array_intersect(_word_pairs(_words(F.col("text"))), known),
        lambda own: F.filter(listed, lambda t: F.size(F.array_intersect(own, t["pairs"])) >= t["fewest"]),
    )
    # Exploded, so that they are found once and not for each use.
    named = likely.select("doc_id", "text", F.explode(F.array(possible)).alias("templates")).where(F.size("templates") > 0)
    words = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))  # with what follows them
    named = named.select("doc_id", "templates", F.explode(F.array(words)).alias("words"))
    plain = F.transform("words", lambda x: F.lower(F.regexp_replace(x, r"[^\p{L}\p{N}]+", "")))
    runs = _with(
        _with(plain, _word_pairs),
        lambda pairs: _apart(F.flatten(F.transform("templates", lambda t: _passages(pairs, t, least)))),
    )
    found = named.select("doc_id", "words", F.explode(runs).alias("run"))
    passage = F.array_join(F.slice("words", F.col("run.first") + 1, F.col("run.last") - F.col("run.first") + 2), "")
    passage = F.regexp_replace(passage, r"\s[^\p{L}\p{N}]*$", "")
    found = found.select("doc_id", "run.license", "run.dice", passage.alias("passage"))
    first = F.max(F.struct("dice", "passage")).alias("best")
    return found.groupBy("doc_id", "license").agg(first).select("doc_id", "license", "best.*")


def license_notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all ``documents``."""
    return license_notices(read_table(spark, tables_dir, "documents"))
