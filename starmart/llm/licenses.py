"""Find licence notices by their likeness to templates.

A text is normalised to words once and compared with the templates by the Dice
coefficient over word pairs.  Passages are placed where a text holds one of a
template's telling pairs: every passage alike enough has at least one, so most
texts are ruled out without a comparison.  A passage has the template's
length, wherever its lines break, and is only compared if enough of the text is
left there for it to reach the threshold.
"""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_DICE = 0.8
# More than the words of any text.
TEMPLATE_STEP = 2**33

# Public licence notices, as (SPDX identifier or family, text).  Version numbers vary in use and are kept as typical.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
            "option) any later version."),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
]

# Full licence texts: the file in ``license_texts`` and the identifier or family.
FULL_TEXTS = {"MIT": "MIT", "BSD": "BSD", "Apache-2.0": "Apache-2.0", "GPL-2": "GPL", "GPL-3": "GPL", "LGPL-2.1": "LGPL",
              "LGPL-3": "LGPL", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}


def full_texts() -> list[tuple[str, str]]:
    """The full licence texts as templates."""
    folder = Path(__file__).parent / "license_texts"
    return [(name, (folder / f"{file}.txt").read_text(encoding="utf-8")) for file, name in FULL_TEXTS.items()]


def normalised_words(text: Column) -> Column:
    """The lower-case words of ``text``: runs of letters and digits; accents and other scripts stay."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def word_pairs(words: Column, first: Column, end: Column) -> Column:
    """The distinct pairs of neighbouring words between two places (two words at least), joined by a blank."""
    return F.array_distinct(F.transform(F.sequence(first, end - 2), lambda at: F.concat_ws(" ", F.get(words, at), F.get(words, at + 1))))


def telling_pairs(words: list[str], min_dice: float) -> tuple[dict[str, int], int]:
    """Telling word pairs of a template with their places, and how many every passage alike enough has at least.

    Such a passage lacks at most a known number of the pairs, so it has all
    others of any larger choice.  Pairs that occur once and long ones come first.
    """
    pairs = [" ".join(pair) for pair in zip(words, words[1:])]
    often = Counter(pairs)
    lacking = int(len(often) - min_dice / (2 - min_dice) * len(often) + 1e-9)
    held = max(1, len(often) // 10)
    chosen = sorted(often, key=lambda pair: (often[pair], -len(pair), pair))[:lacking + held]
    return {pair: pairs.index(pair) for pair in chosen}, held


def template_of(start: Column) -> Column:
    """The template's number in a start, which holds template and first word."""
    return F.floor(start / TEMPLATE_STEP).cast("int")


def better_of_overlapping(kept: Column, match: Column) -> Column:
    """``kept`` with ``match`` added, or of it and the last one kept the better if they overlap."""
    last = F.get(kept, F.size(kept) - 1)
    return (F.when((F.size(kept) == 0) | (match["first"] >= last["end"]), F.concat(kept, F.array(match)))
            .when(match["rank"] > last["rank"], F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(match)))
            .otherwise(kept))


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """One row per notice in a text: ``doc_id``, ``line`` where it begins (from 1), ``license`` and ``dice``.

    Notices may share a line with other words or run over several lines, and
    texts of any length are searched whole.  Full licence texts are looked for
    unless ``templates`` are given.  Of overlapping matches the one with
    most pairs in common counts, then the most alike, then the last by name.
    Null, empty and one-word texts hold no notice; rows with the same ``doc_id``
    and text count once.
    """
    spark = docs.sparkSession
    given = spark.createDataFrame(templates or TEMPLATES + full_texts(), "license string, notice string")
    known = [r for r in given.select("license", normalised_words(F.col("notice")).alias("words")).collect() if len(r["words"]) > 1]
    # Dice of at least d needs d / (2 - d) times as many pairs as the template has.
    least = [min_dice / (2 - min_dice) * len(set(zip(t["words"], t["words"][1:]))) for t in known]
    lengths = [len(t["words"]) for t in known]
    # A start is one number, template and first word: Spark finds repeats among numbers quickly.
    places: dict[str, list[int]] = {}
    held = [telling_pairs(t["words"], min_dice)[1] for t in known]
    for number in sorted(range(len(known)), key=lengths.__getitem__):
        for pair, place in telling_pairs(known[number]["words"], min_dice)[0].items():
            places.setdefault(pair, []).append(number * TEMPLATE_STEP + TEMPLATE_STEP // 2 - place)
    # Words and pairs hold only letters, digits and blanks.
    openers = ", ".join(sorted({f"'{pair.split(' ')[0]}'" for pair in places}))
    telling = ", ".join(f"'{pair}'" for pair in places)
    placed = F.from_json(F.lit(json.dumps(places)), "map<string, array<long>>")

    hits = F.expr(f"""filter(transform(words, (word, at) ->
        CASE WHEN word IN ({openers}) THEN struct(at, concat(word, ' ', get(words, at + 1)) AS pair) END), hit -> hit.pair IN ({telling}))""")
    starts = F.array_distinct(F.flatten(F.transform("hits", lambda hit: F.transform(F.element_at(placed, hit["pair"]), lambda p: p + hit["at"]))))

    # The templates of which the text has enough telling pairs.
    owners = F.flatten(F.transform(F.array_distinct("hits.pair"), lambda pair: F.transform(F.element_at(placed, pair), template_of)))
    likely = F.transform(F.array(owners), lambda found: F.filter(
        F.sequence(F.lit(0), F.lit(len(known) - 1)), lambda t: F.size(F.filter(found, lambda other: other == t)) >= F.get(F.lit(held), t)))

    def passage(start: Column) -> Column:
        template = template_of(start)
        first = (start % TEMPLATE_STEP - TEMPLATE_STEP // 2).cast("int")
        return F.struct(template.alias("template"), F.greatest(first, F.lit(0)).alias("first"),
                        F.least(first + F.get(F.lit(lengths), template), F.size("words")).alias("end"), F.get(F.lit(least), template).alias("least"))

    # The line of every word.
    lines = F.flatten(F.transform(F.split("text", "\n"), lambda line, at: F.array_repeat(at + 1, F.regexp_count(line, F.lit(r"[\p{L}\p{N}]+")))))
    passages = F.flatten(F.transform(F.array(lines), lambda line: F.transform("starts", lambda s: F.struct(
        s["template"].alias("template"), s["first"].alias("first"), s["end"].alias("end"), F.get(line, s["first"]).alias("line"),
        word_pairs(F.col("words"), s["first"], s["end"]).alias("pairs")))))
    compared = (docs.select("doc_id", "text", normalised_words(F.col("text")).alias("words"))
                .select("*", hits.alias("hits"))
                .select("*", F.flatten(F.transform(likely, lambda templates: F.filter(
                    F.transform(F.filter(starts, lambda start: F.array_contains(templates, template_of(start))), passage),
                    lambda s: s["end"] - s["first"] - 1 >= s["least"] - 1e-9))).alias("starts"))
                .select("doc_id", F.xxhash64("text").alias("copy"), F.explode(F.when(F.size("starts") > 0, passages)).alias("p"))
                .select("doc_id", "copy", "p.*"))

    notices = spark.createDataFrame([(number, t["license"], t["words"]) for number, t in enumerate(known)],
                                    "template int, license string, notice array<string>")
    notices = notices.select("template", "license", word_pairs(F.col("notice"), F.lit(0), F.size("notice")).alias("wanted"))
    shared = F.size(F.array_intersect("pairs", "wanted"))
    matches = (compared.join(F.broadcast(notices), "template")
               .select("doc_id", "copy", "line", "first", "end", "license", shared.alias("shared"),
                       (2 * shared / (F.size("pairs") + F.size("wanted"))).alias("dice"))
               .where(F.col("dice") >= min_dice).distinct())

    # Only matches that touch each other, directly or through others, are weighed against each other.
    before = Window.partitionBy("doc_id", "copy").orderBy("first", "end", "license", "shared")
    apart = F.col("first") >= F.coalesce(F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    match = F.struct("first", "end", F.struct("shared", "dice", "license").alias("rank"), "line")
    return (matches.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(before))
            .groupBy("doc_id", "copy", "run").agg(F.array_sort(F.collect_list(match)).alias("found"))
            .select("doc_id", F.explode(F.aggregate("found", F.slice("found", 1, 0), better_of_overlapping)).alias("m"))
            .select("doc_id", "m.line", "m.rank.license", "m.rank.dice"))
