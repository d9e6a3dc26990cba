"""Find license texts in documents, word for word or nearly.

A template is looked up by MinHash: each of several hash functions picks the
template's smallest word shingle, and a window of a document matches if its
smallest shingle under the same function is that one.  Windows overlap, so one
of them covers every copy with little around it.  Matches are then checked by
the share of the template's shingles that the window holds.  Of templates that
differ in a few words, such as two versions of a license, the best match counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GNU_HEADER = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
              "by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
CC_NOTICE = "This work is licensed under a Creative Commons {} License."

# License notices as projects print them.
TEMPLATES = {
    "MIT notice": "Released under the MIT License.",
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 terms": "Unless required by applicable law or agreed to in writing, software distributed under the License "
                        "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0 notice": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0 header": GNU_HEADER.format("program", "General Public License", "3"),
    "GPL-2.0 header": GNU_HEADER.format("program", "General Public License", "2"),
    "GPL-2.0-only header": "you can redistribute it and/or modify it under the terms of the GNU General Public License "
                           "version 2 as published by the Free Software Foundation",
    "LGPL-3.0 header": GNU_HEADER.format("library", "Lesser General Public License", "3"),
    "LGPL-2.1 header": GNU_HEADER.format("library", "Lesser General Public License", "2.1"),
    "AGPL-3.0 header": GNU_HEADER.format("program", "Affero General Public License", "3"),
    "GPL-3.0 title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "GPL-2.0 title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "LGPL-3.0 title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1 title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "AGPL-3.0 title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                      "MPL was not distributed with this file, You can obtain one at",
    "ISC grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Apache-2.0 grant": "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, "
                        "worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare "
                        "Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work",
    "GPL-2.0 preamble": "The licenses for most software are designed to take away your freedom to share and change it. By contrast, "
                        "the GNU General Public License is intended to guarantee your freedom to share and change free software",
    "GPL-3.0 preamble": "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "BSD terms": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 notice": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0 notice": "Licensed under CC BY-SA 4.0.",
    "CC-BY-4.0 license": CC_NOTICE.format("Attribution 4.0 International"),
    "CC-BY-3.0 license": CC_NOTICE.format("Attribution 3.0 Unported"),
    "CC-BY-SA-4.0 license": CC_NOTICE.format("Attribution-ShareAlike 4.0 International"),
    "CC-BY-SA-3.0 license": CC_NOTICE.format("Attribution-ShareAlike 3.0 Unported"),
    "CC-BY-NC-4.0 license": CC_NOTICE.format("Attribution-NonCommercial 4.0 International"),
}
SHINGLE = 5
# A window is at most a quarter longer than the template, so a copy with 80 % of
# its shingles agrees on a function with a chance of 0.55 or more, on one of 12 with 0.9999.
BANDS = 12


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that later filters and expressions read instead of computing it again."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``shingles``: hashes of all runs of five words of letters and digits, case ignored.

    Shorter texts have none.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    texts = _once(texts, "words", words).drop("text")
    runs = F.transform("words", lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in range(1, SHINGLE))))
    return _once(texts, "shingles", F.slice(runs, 1, F.greatest(F.size("words") - SHINGLE + 1, F.lit(0)))).drop("words")


def _smallest(values: Column, band: Column) -> Column:
    return F.array_min(F.transform(values, lambda x: F.xxhash64(x, band)))


def template_table(spark: SparkSession, templates: dict[str, str] | None = None) -> DataFrame:
    """``license, template`` (distinct shingles) of each template."""
    rows = spark.createDataFrame(list((templates or TEMPLATES).items()), "license string, text string")
    return with_shingles(rows).select("license", F.array_distinct("shingles").alias("template")).where("size(template) > 0")


def _rivals(templates: DataFrame) -> DataFrame:
    """``license, rivals``: the templates that hold at least half of a template's shingles, found by the shingles they share."""
    each = templates.select("license", F.explode("template").alias("shingle"))
    other = each.select(F.col("license").alias("rival"), "shingle")
    shared = each.join(other, "shingle").where("license != rival").groupBy("license", "rival").agg(F.count(F.lit(1)).alias("shared"))
    return (shared.join(templates.select("license", F.size("template").alias("held")), "license").where("2 * shared >= held")
            .join(templates.select(F.col("license").alias("rival"), "template"), "rival")
            .groupBy("license").agg(F.collect_list("template").alias("rivals")))


def find_licenses(docs: DataFrame, templates: DataFrame, min_share: float = 0.8) -> DataFrame:
    """``doc_id, license, share, first_word`` for each license text found in a document.

    ``share`` is the part of the template's shingles found in the best place,
    ``first_word`` where the first window with enough of them starts.  A place
    that holds a larger share of a similar template counts for that one only.  Null
    and empty texts hold no license; repeated rows count as one document.
    Templates may be whole licenses; tasks hold a few numbers for each until a window matches.
    """
    band = F.explode(F.sequence(F.lit(1), F.lit(BANDS))).alias("band")
    marks = templates.select("license", "template", band).withColumn("least", _smallest(F.col("template"), F.col("band")))
    anchor = F.expr("filter(template, x -> xxhash64(x, band) = least)[0]").alias("anchor")
    marks = marks.select("license", F.size("template").alias("size"), "band", "least", anchor).collect()
    # one small row for each template and function, held by every task
    anchors = F.array(*[F.lit(a) for a in sorted({m["anchor"] for m in marks})]).cast("array<bigint>")
    reach = 2 * max((m["size"] for m in marks), default=0) + 4
    marks = F.broadcast(docs.sparkSession.createDataFrame(marks, "license string, size int, band int, least long, anchor long"))

    texts = with_shingles(docs.select("doc_id", "text").where("text is not null")).withColumnRenamed("shingles", "all")
    # a window can only match where it holds a template's smallest shingle
    texts = texts.where(F.arrays_overlap("all", anchors))
    # every hit takes along its part of the text, which holds all windows around it, never the whole text
    parts = F.transform(F.sequence(F.lit(0), F.floor((F.size("all") - 1) / reach).cast("int")), lambda n: F.struct(
        (n * reach).alias("core"), F.greatest(n * reach - reach, F.lit(0)).alias("offset"),
        F.slice("all", F.greatest(n * reach - reach, F.lit(0)) + 1, F.lit(3 * reach)).alias("part")))
    texts = texts.select("doc_id", F.explode(parts).alias("p")).select("doc_id", "p.*")
    spots = F.filter(F.transform("part", lambda x, i: F.struct(x.alias("anchor"), (i + F.col("offset")).alias("at"))),
                     lambda s: (s["at"] >= F.col("core")) & (s["at"] < F.col("core") + reach) & F.array_contains(anchors, s["anchor"]))
    hits = (texts.select("doc_id", "offset", "part", F.explode(spots).alias("spot"))
            .select("doc_id", "offset", "part", "spot.*").join(marks, "anchor"))
    step = F.greatest(F.floor(F.col("size") / 4), F.lit(1)).cast("int")
    length = F.col("size") + F.when(F.col("size") >= 4, step).otherwise(0)
    starts = F.expr("sequence(greatest(cast(floor((at - length) / step) as int) + 1, 0), cast(floor(at / step) as int))")

    def words(start: Column, length: Column) -> Column:
        return F.slice("part", start - F.col("offset") + 1, length)

    windows = (hits.withColumn("step", step).withColumn("length", length).withColumn("nth", F.explode(starts))
               .withColumn("start", F.col("nth") * F.col("step"))
               .withColumn("window", words(F.col("start"), F.col("length")))
               # what a window cuts off may be the very word in which two templates differ
               .withColumn("around", words(F.greatest(F.col("start") - F.col("step"), F.lit(0)), F.col("length") + 2 * F.col("step")))
               .drop("part"))

    def held(template: Column, words: str) -> Column:
        return F.size(F.array_intersect(template, F.col(words))) / F.size(template)

    matched = windows.where(_smallest(F.col("window"), F.col("band")) == F.col("least")).join(templates, "license")
    matched = matched.withColumn("share", held(F.col("template"), "window")).where(F.col("share") >= min_share)
    beaten = F.exists("rivals", lambda r: held(r, "around") > held(F.col("template"), "around"))
    return (matched.join(_rivals(templates), "license", "left").where(~F.coalesce(beaten, F.lit(False)))
            .groupBy("doc_id", "license").agg(F.max("share").alias("share"), F.min("start").alias("first_word")))
