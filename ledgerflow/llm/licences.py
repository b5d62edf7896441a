"""Licence notices in documents, found by a trained classifier over paragraphs.

A paragraph is a line with a word, or up to four such lines in a row that only together hold a
notice; it has the number of its first line. Logistic regression over hashed words and word
pairs names the licence family; it learns from pieces of known notices and from ordinary paragraphs of the
corpus, also such that speak of licences. A family only counts above a probability that other
ordinary paragraphs hardly ever reach, and only if the paragraph also has most of the words of one
of the family's notices, in their order. Only paragraphs with a word that every such notice needs
are classified. Everything runs as DataFrame operations.

Null and empty texts have no paragraph. A paragraph that repeats in a document is reported each
time. Columns other than the two named ones are ignored.
"""

from __future__ import annotations

import math
import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Customary notices of each licence family, as they stand in published works.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
               "this file except in compliance with the License."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met.",
            "Use of this source code is governed by a BSD-style license."],
    "creative_commons": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.",
                         "This work is licensed under a Creative Commons Attribution License."],
    "agpl": ["This work is licensed under the GNU Affero General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the "
             "terms of the GNU Affero General Public License."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License."],
    "lgpl": ["This work is licensed under the GNU Lesser General Public License, version 3.",
             "This library is free software; you can redistribute it and/or modify it under the "
             "terms of the GNU Lesser General Public License."],
    "mit": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License."],
    "reserved": ["All rights reserved.",
                 "No part of this publication may be reproduced without written permission."],
}
UNKNOWN = "unknown"
FAMILIES = [UNKNOWN, *NOTICES]

#: Ordinary paragraphs that a model is fitted on, at most about.
FIT_PARAGRAPHS = 10_000
HASHED_FEATURES = 1 << 12
#: Words of the shortest piece of a notice that serves as an example.
LEAST_PIECE = 3
#: Share of a notice's words that a paragraph must contain.
CONFIRMED = 0.8
#: Share of a notice's word pairs that a paragraph must contain; one changed word breaks two.
CONFIRMED_PAIRS = 0.5
#: Paragraphs with a smaller share of every notice are ordinary, whatever they speak of.
ORDINARY = 0.5
#: Frequent words, which would let too many paragraphs through.
FREQUENT = {"a", "all", "and", "any", "are", "be", "by", "can", "following", "free", "in", "is", "it",
            "may", "no", "not", "of", "or", "part", "person", "terms", "that", "the", "this", "to",
            "under", "use", "with", "without", "work", "you"}
#: Lines over which a notice may be wrapped.
WRAPPED_LINES = 4
#: Share of ordinary paragraphs that may reach the probability from which a family counts.
FALSE_ALARMS = 0.001
LEAST_PROBABILITY = 0.5


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), "")


def _pairs(words: Column) -> Column:
    """Neighbouring words, joined."""
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), count), F.slice(words, F.lit(2), count),
                      lambda a, b: F.concat_ws(" ", a, b))


def _needed_words() -> str:
    """A pattern of words; every paragraph that has enough of a notice has one of them."""
    needed = set()
    for notice in (n for notices in NOTICES.values() for n in notices):
        words = sorted(set(re.findall("[a-z0-9]+", notice.lower())),
                       key=lambda w: (w in FREQUENT, -len(w), w))
        needed.update(words[:len(words) - math.ceil(CONFIRMED * len(words)) + 1])
    return r"(?<![\p{L}\p{N}])(?:" + "|".join(sorted(needed)) + r")(?![\p{L}\p{N}])"


def paragraphs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               needed: bool = False) -> DataFrame:
    """``id, paragraph, text, words``: every line with a word, numbered from 0 in its text.

    With ``needed``, only lines that may hold a notice.
    """
    def may(text: str) -> Column:
        return F.lower(text).rlike(_needed_words()) if needed else F.lit(True)

    return (documents.where(may(text_column))
            .select(F.col(id_column).alias("id"), F.posexplode(
                F.split(F.col(text_column), "\n")).alias("paragraph", "text")).where(may("text"))
            .withColumn("words", _words(F.col("text"))).where(F.size("words") > 0))


def wrapped_paragraphs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
                       ) -> DataFrame:
    """Like ``paragraphs``, for lines in a row that may hold a notice.

    ``shorter``: the words without the last line, and those without the first.
    """
    needed = _needed_words()
    lines = F.split(F.col(text_column), "\n")
    following = [F.slice(lines, k + 1, F.size(lines)).alias(f"l{k}") for k in range(WRAPPED_LINES)]
    names = [f"l{k}" for k in range(WRAPPED_LINES)]
    near = (documents.where(F.lower(text_column).rlike(needed))
            .select(F.col(id_column).alias("id"), *following)
            .select("id", F.posexplode(F.arrays_zip(*names)).alias("paragraph", "near"))
            .where(F.lower(F.concat_ws("\n", *(f"near.{n}" for n in names))).rlike(needed)))
    rows = near.select("id", "paragraph", F.explode(F.array(*(
        F.array(*(f"near.{n}" for n in names[:k])) for k in range(2, WRAPPED_LINES + 1)))
    ).alias("lines")).where(F.forall("lines", lambda line: F.coalesce(
        line.rlike("[\\p{L}\\p{N}]"), F.lit(False))))
    count = F.size("lines") - 1
    return rows.select("id", "paragraph", F.array_join("lines", "\n").alias("text"), F.array(
        *(_words(F.array_join(F.slice("lines", start, count), "\n")) for start in (1, 2))
    ).alias("shorter")).withColumn("words", _words(F.col("text")))


def _share(found: Column, told: Column) -> Column:
    return F.size(F.array_intersect(found, told)) / F.size(F.array_distinct(told))


def _similarity(words: Column, notices: list[str]) -> Column:
    """The largest share of a notice that the words contain; 0 if its order is lost."""
    shares = []
    for told in (_words(F.lit(n)) for n in notices):
        ordered = _share(_pairs(words), _pairs(told)) >= CONFIRMED_PAIRS
        shares.append(F.when(ordered, _share(words, told)).otherwise(F.lit(0.0)))
    return F.greatest(*shares) if len(shares) > 1 else shares[0]


def _own_similarity(words: Column) -> Column:
    """The similarity to the notices of the row's family."""
    similarity = F.lit(0.0)
    for family, notices in NOTICES.items():
        similarity = F.when(F.col("family") == family, _similarity(words, notices)).otherwise(
            similarity)
    return similarity


def _examples(spark: SparkSession) -> DataFrame:
    """Every piece of every notice of at least ``LEAST_PIECE`` words."""
    rows = [(float(FAMILIES.index(family)), notice)
            for family, notices in NOTICES.items() for notice in notices]
    notices = spark.createDataFrame(rows, "label DOUBLE, text STRING").select(
        "label", _words(F.col("text")).alias("all"))
    starts = notices.select("label", "all", F.explode(
        F.expr(f"sequence(1, size(all) - {LEAST_PIECE - 1})")).alias("start"))
    pieces = starts.select("label", F.explode(F.expr(
        f"transform(sequence({LEAST_PIECE}, size(all) - start + 1), n -> slice(all, start, n))"
    )).alias("words"))
    # what several families say tells none of them
    return (pieces.groupBy("words").agg(F.collect_set("label").alias("labels"))
            .where(F.size("labels") == 1).select(F.col("labels")[0].alias("label"), "words"))


class LicenceModel:
    """A fitted classifier and the probability from which its families count."""

    def __init__(self, fitted: PipelineModel, threshold: float) -> None:
        self.fitted, self.threshold = fitted, threshold

    def predictions(self, rows: DataFrame) -> DataFrame:
        """The rows with the likeliest ``family`` and its ``probability``."""
        names = F.array(*(F.lit(f) for f in FAMILIES))
        return (self.fitted.transform(rows)
                .withColumn("family", F.get(names, F.col("prediction").cast("int")))
                .withColumn("probability", F.array_max(vector_to_array("probability")))
                .drop("pairs", "single", "paired", "features", "rawPrediction", "prediction"))


def licence_model(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  fit_paragraphs: int = FIT_PARAGRAPHS) -> LicenceModel:
    """Fits on notices and on ordinary paragraphs chosen by hash from about enough documents.

    Two thirds of the paragraphs are fitted on; the rest sets the probability that counts.
    """
    spark = documents.sparkSession
    found = documents.count()
    share = min(1_000_000, 1 + int(1_000_000 * fit_paragraphs / 10 / max(found, 1)))
    chosen = documents.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < share)
    every = [n for notices in NOTICES.values() for n in notices]
    ordinary = (paragraphs(chosen, id_column, text_column)
                .where(_similarity(F.col("words"), every) < ORDINARY)
                .select(F.lit(0.0).alias("label"), "words",
                        (F.pmod(F.xxhash64("words"), F.lit(3)) > 0).alias("fits"))
                .limit(fit_paragraphs).persist())
    steps = [NGram(n=2, inputCol="words", outputCol="pairs"),
             HashingTF(numFeatures=HASHED_FEATURES, binary=True, inputCol="words", outputCol="single"),
             HashingTF(numFeatures=HASHED_FEATURES, binary=True, inputCol="pairs", outputCol="paired"),
             VectorAssembler(inputCols=["single", "paired"], outputCol="features"),
             LogisticRegression(family="multinomial", regParam=1e-4, maxIter=40)]
    try:
        model = LicenceModel(Pipeline(stages=steps).fit(
            ordinary.where("fits").drop("fits").union(_examples(spark)).coalesce(4)),
            LEAST_PROBABILITY)
        # judged on paragraphs that the model has not seen
        unseen = ordinary.where("not fits")
        highest = (model.predictions(unseen).where(F.col("family") != UNKNOWN)
                   .select("probability"))
        total, wrong = unseen.count(), highest.count()
        if wrong > FALSE_ALARMS * total:
            model.threshold = max(LEAST_PROBABILITY, highest.approxQuantile(
                "probability", [1 - FALSE_ALARMS * total / wrong], 0.001)[0])
        return model
    finally:
        ordinary.unpersist()


def find_licences(documents: DataFrame, model: LicenceModel, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``id_column, paragraph, family, probability, similarity, notice`` per licence notice."""
    def confirmed(rows: DataFrame) -> DataFrame:
        return (model.predictions(rows)
                .where((F.col("family") != UNKNOWN) & (F.col("probability") >= model.threshold))
                .withColumn("similarity", _own_similarity(F.col("words")))
                .where(F.col("similarity") >= CONFIRMED))

    # of overlapping lines in a row, those count that can't do without their first or last
    wrapped = confirmed(wrapped_paragraphs(documents, id_column, text_column)).where(
        F.greatest(*(_own_similarity(F.col("shorter")[k]) for k in (0, 1))) < CONFIRMED)
    return (confirmed(paragraphs(documents, id_column, text_column, needed=True))
            .unionByName(wrapped.drop("shorter"))
            .select(F.col("id").alias(id_column), "paragraph", "family", "probability",
                    "similarity", F.col("text").alias("notice")))
