"""Licence notices in texts: a trained classifier of paragraphs, confirmed by templates.

A logistic regression on hashed words and word pairs tells licence families and
ordinary text apart. It learns from templates of notices, also shortened and set
among other words, and from paragraphs of the corpus. A family counts only if a
template of it is close; a notice that resembles none is of an unknown licence.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RESERVED = "All rights reserved."
# Ordinary text in any corpus, however few documents it has.
ORDINARY = [
    "The train leaves at nine and reaches the coast before noon.",
    "She asked whether the report had been sent to the office in time.",
    "Prices rose by three percent last year, mostly because of higher rents.",
    "You can use the side door if the main entrance is closed.",
    "The team won both games and has the right to play in the final.",
    "Add the flour slowly and stir until the dough is smooth.",
]
# Customary wordings of notices, by family. "Other" teaches what notices of any licence have in common.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("BSD", "Use of this source code is governed by a BSD-style license."),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("Other", "This material is licensed under the terms of the license agreement."),
    ("Other", RESERVED),
    ("Other", "All rights reserved. Use is subject to license terms."),
]
TEXT, UNKNOWN = "Text", "Unknown"
_FIELDS = 1 << 14
# Every template has one of these; wrapped to 40 columns, the longest one takes eight lines at most.
_SIGNS = "(?i)licen[sc]|permission|permitted|redistribut|reserved"
_MOST_LINES, _MOST_WORDS = 8, 80


def paragraph_words(text: Column) -> Column:
    """Lower-case words and numbers of a paragraph; marks such as hyphens and points part them."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _terms(words: str) -> Column:
    pairs = F.zip_with(F.col(words), F.slice(F.col(words), 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(F.col(words), F.filter(pairs, lambda p: F.contains(p, F.lit(" "))))


def paragraphs(documents: DataFrame) -> DataFrame:
    """doc_id, paragraph (line number from 0) and words of every line with words."""
    return (documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
            .select("doc_id", "paragraph", paragraph_words(F.col("line")).alias("words")).where("size(words) > 0"))


def wrapped_paragraphs(documents: DataFrame) -> DataFrame:
    """doc_id, paragraph (first line), last (line) and words of neighbouring lines taken together.

    These are all runs of 2 to ``_MOST_LINES`` lines without a blank one, of at
    most ``_MOST_WORDS`` words, in which a line has a word that notices use.
    """
    def around(i: Column) -> Column:
        return F.sequence(F.greatest(i - (_MOST_LINES - 1), F.lit(0)), i)

    lines = documents.where(F.col("text").rlike(_SIGNS)).select("doc_id", F.split("text", "\n").alias("lines"))
    signs = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.get("lines", i).rlike(_SIGNS))
    starts = F.array_distinct(F.flatten(F.transform(signs, around)))
    runs = (lines.select("doc_id", F.explode(F.transform(starts, lambda i: F.struct(
                i.alias("paragraph"), F.slice("lines", i + 1, F.lit(_MOST_LINES)).alias("run")))).alias("r"))
            .select("doc_id", "r.*").where("size(run) > 1")
            .withColumn("more", F.explode(F.sequence(F.lit(1), F.size("run") - 1)))
            .withColumn("run", F.slice("run", F.lit(1), F.col("more") + 1)))
    return (runs.where(F.forall("run", lambda line: line.rlike(r"[\p{L}\p{N}]")) & F.exists("run", lambda line: line.rlike(_SIGNS)))
            .select("doc_id", "paragraph", (F.col("paragraph") + F.col("more")).alias("last"),
                    paragraph_words(F.array_join("run", " ")).alias("words"))
            .where(F.size("words") <= _MOST_WORDS))


def train(spark: SparkSession, documents: DataFrame, sample: int = 4000) -> tuple[PipelineModel, float]:
    """Fit on the templates, some fixed ordinary sentences and at most ``sample`` paragraphs of different documents.

    Also returns the least probability that a family must reach: half of the
    sampled paragraphs are held back, and 999 in 1000 of them stay below it.
    """
    notices = (spark.createDataFrame(TEMPLATES, "family string, line string")
               .select("family", paragraph_words(F.col("line")).alias("all"))
               .withColumn("cut", F.explode(F.sequence(F.lit(0), F.lit(4))))
               .select("family", F.expr("slice(all, 1, greatest(4, size(all) - cut))").alias("words")))
    some = (documents.where("text is not null").select("doc_id", F.substring_index("text", "\n", -1).alias("line"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
            .select("doc_id", paragraph_words(F.col("line")).alias("words"))
            .where(~F.exists("words", lambda w: w.isin("license", "licensed", "copyright"))
                   & ~F.array_join("words", " ").contains("rights reserved"))).cache()
    taught = F.pmod(F.xxhash64("doc_id", F.lit("taught")), F.lit(2)) == 0
    ordinary = spark.createDataFrame([(line,) for line in ORDINARY], "line string").select(paragraph_words(F.col("line")).alias("words"))
    labels = sorted({f for f, _ in TEMPLATES}) + [TEXT]
    number = F.array_position(F.array(*map(F.lit, labels)), F.col("family")).cast("double") - 1
    rows = (notices.withColumn("weight", F.lit(20.0))
            .union(some.where(taught).select("words").union(ordinary).select(F.lit(TEXT), "words", F.lit(1.0)))
            .select(number.alias("label"), "weight", _terms("words").alias("terms")))
    model = Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="features", numFeatures=_FIELDS, binary=True),
        LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=60, family="multinomial"),
    ]).fit(rows)
    held_back = model.transform(some.where(~taught).select(_terms("words").alias("terms")))
    notice = 1 - F.element_at(vector_to_array("probability"), -1)
    least = held_back.agg(F.percentile(notice, F.lit(0.999))).first()[0]
    some.unpersist()
    return model, max(0.5, least or 0.0)


def find_licenses(documents: DataFrame, template_share: float = 0.8, notice_share: float = 0.4) -> DataFrame:
    """Paragraphs that are licence notices, with the family of the licence.

    A paragraph is a line, or several lines over which a notice is wrapped. Of
    paragraphs that share a line one is reported: a known family goes before an
    unknown one, then a single line before several, then the larger overlap.
    doc_id must be unique.

    Returns doc_id, paragraph (number of its first line, from 0), family, probability that
    the paragraph is a notice, and ``overlap``, the largest share of a template
    of that family's words found in it. Below ``template_share`` the family is
    "Unknown", if the paragraph has ``notice_share`` of the words of any
    template or says "all rights reserved", and else it is no notice. Null and
    empty texts and ordinary paragraphs have no row.
    """
    model, least = train(documents.sparkSession, documents)
    labels = sorted({f for f, _ in TEMPLATES}) + [TEXT]
    chance = vector_to_array("probability")
    guess = F.element_at(F.array(*map(F.lit, labels[:-1])), F.expr("cast(array_position(chances, array_max(chances)) as int)"))

    def overlap(line: str) -> Column:
        words = F.array_distinct(paragraph_words(F.lit(line)))
        return F.size(F.array_intersect(words, F.col("words"))) / F.size(words)

    by_family = [F.when(F.col("guess") == family, overlap(line)) for family, line in TEMPLATES if family != "Other"]
    # The words of a very short notice are common in any text, so they must follow one another.
    like_a_notice = ((F.greatest(*[overlap(line) for _, line in TEMPLATES if line != RESERVED]) >= notice_share)
                     | F.array_join("words", " ").contains("all rights reserved"))
    candidates = (paragraphs(documents).select("doc_id", "paragraph", F.col("paragraph").alias("last"), "words")
                  .union(wrapped_paragraphs(documents)).where(like_a_notice))
    found = (model.transform(candidates.withColumn("terms", _terms("words")))
             .select("doc_id", "paragraph", "last", "words", (1 - F.element_at(chance, -1)).alias("probability"),
                     F.slice(chance, 1, len(labels) - 1).alias("chances"))
             .where(F.col("probability") >= least).withColumn("guess", guess)
             .withColumn("overlap", F.coalesce(F.greatest(*by_family), F.lit(0.0)))
             .withColumn("family", F.when(F.col("overlap") >= template_share, F.col("guess")).otherwise(UNKNOWN)))
    ranked = F.struct((F.col("family") == UNKNOWN).alias("unknown"), (F.col("last") > F.col("paragraph")).alias("wrapped"),
                      (-F.col("overlap")).alias("less"), (F.col("last") - F.col("paragraph")).alias("more"),
                      "paragraph", "last", "family", "probability", "overlap")

    def add(taken: Column, new: Column) -> Column:
        shared = F.exists(taken, lambda t: (t["paragraph"] <= new["last"]) & (new["paragraph"] <= t["last"]))
        return F.when(shared, taken).otherwise(F.concat(taken, F.array(new)))

    return (found.groupBy("doc_id").agg(F.sort_array(F.collect_list(ranked)).alias("all"))
            .select("doc_id", F.explode(F.aggregate("all", F.slice("all", 1, 0), add)).alias("n"))
            .select("doc_id", "n.paragraph", "n.family", "n.probability", "n.overlap"))
