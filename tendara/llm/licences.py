"""Licence notices in documents: a trained paragraph classifier, confirmed by templates.

Logistic regressions on hashed words and word pairs learn from variants of the notices below,
with words left out, and from a bounded sample of the corpus's own paragraphs as prose. The
first tells licences from prose and judges every paragraph, by expressions over its weights. Its
confidence limit is set on paragraphs it didn't learn from. The second names the family of what
the first lets through, and the words of that family's notices must be there to confirm it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendara.llm.text import bind, split_words

# Usual notices by licence family.
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License."),
    ("cc", "Licensed under CC BY-NC 4.0."),
    ("cc", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)
FAMILIES = ("prose", *dict.fromkeys(family for family, _ in NOTICES))
PROSE_ROWS = 4000
VARIANTS = 60
BUCKETS = 1 << 13
# Of prose held out from training, the share that may be taken for a licence before templates are asked.
FALSE_ALARMS = 0.001
MIN_TEMPLATE_SHARE = 0.8
SEPARATORS = r"[^\p{L}\p{N}]+"


def notice_words(text: Column) -> Column:
    return split_words(F.lower(text), SEPARATORS)


def paragraphs(docs: DataFrame, *keep: str) -> DataFrame:
    """The words of each line of all documents, with the line's number from 0."""
    lines = docs.select(*keep, F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    return lines.select(*keep, "paragraph", notice_words(F.col("line")).alias("words"))


def _buckets(words: Column) -> Column:
    """Buckets of all words and of all pairs of neighbours."""
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("string")
    pairs = F.filter(F.transform(words, lambda w, i: F.when(i > 0, bucket(F.get(words, i - 1), w))), lambda x: x.isNotNull())
    return F.concat(F.transform(words, lambda w: bucket(w)), pairs)


def _log_odds(words: Column, weights: list[float], intercept: float) -> Column:
    """Intercept and mean weight of the ``_buckets`` of ``words``, in one pass over the words."""
    table = F.lit(weights)

    def total(words: Column) -> Column:
        weight = lambda *parts: F.get(table, F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int"))
        pair = lambda before, w: F.when(before.isNull(), 0.0).otherwise(weight(before, w))
        return F.aggregate(words, F.struct(F.lit(None).cast("string").alias("before"), F.lit(0.0).alias("sum")),
                           lambda so_far, w: F.struct(w.alias("before"), (so_far["sum"] + weight(w) + pair(so_far["before"], w)).alias("sum")),
                           lambda so_far: intercept + so_far["sum"] / F.greatest(2 * F.size(words) - 1, F.lit(1)))
    return bind(words, total)


def _training_rows(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    prose = paragraphs(docs.select("text").filter("text is not null").limit(PROSE_ROWS)).select("words").limit(PROSE_ROWS)
    known = spark.createDataFrame(list(NOTICES), "family string, text string").select("family", notice_words(F.col("text")).alias("words"))
    # Notices that the sample holds aren't prose.
    own = F.array_distinct(F.flatten(F.array(*(F.array(*map(F.lit, words)) for words in (row.words for row in known.collect())))))
    prose = prose.filter("size(words) > 0").filter(F.size(F.array_intersect("words", own)) <= 0.5 * F.size(F.array_distinct("words")))
    left_out = lambda w, i: F.pmod(F.xxhash64(w, i, F.col("variant")), F.lit(8)) != 0
    variants = known.select("family", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))).alias("variant"), "words").select(
        "family", F.when(F.col("variant") == 0, F.col("words")).otherwise(F.filter("words", left_out)).alias("words"))
    return prose.select(F.lit("prose").alias("family"), "words").unionByName(variants).select(
        _buckets(F.col("words")).alias("buckets"), (F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")) - 1).cast("double").alias("label"),
        (F.pmod(F.xxhash64("words"), F.lit(5)) == 0).alias("held_out"))


class Classifier(NamedTuple):
    weights: list[float]
    intercept: float
    limit: float
    terms: CountVectorizerModel
    families: LogisticRegressionModel


def _shares(terms: CountVectorizerModel, rows: DataFrame) -> DataFrame:
    """``rows`` with features: the share of a paragraph's buckets that each bucket has."""
    return Normalizer(p=1.0, inputCol="counts", outputCol="features").transform(terms.transform(rows))


def train(docs: DataFrame) -> Classifier:
    """Fit both models; ``limit`` is the log-odds above which a paragraph is taken for a licence."""
    rows = _training_rows(docs).persist()
    try:
        terms = CountVectorizer(inputCol="buckets", outputCol="counts", vocabSize=BUCKETS).fit(rows)
        known = _shares(terms, rows.filter("not held_out")).withColumn("licence", (F.col("label") > 0).cast("double"))
        binary = LogisticRegression(labelCol="licence", maxIter=20, regParam=1e-5).fit(known)
        families = LogisticRegression(maxIter=20, regParam=1e-5, family="multinomial").fit(known.filter("label > 0"))
        weights = [0.0] * BUCKETS
        for term, weight in zip(terms.vocabulary, binary.coefficients.toArray()):
            weights[int(term)] = float(weight)
        prose = _shares(terms, rows.filter("held_out and label = 0"))
        odds = binary.transform(prose).select(vector_to_array("rawPrediction")[1].alias("odds"))
        limit = odds.select(F.percentile("odds", 1 - FALSE_ALARMS)).first()[0]
    finally:
        rows.unpersist()
    return Classifier(weights, float(binary.intercept), max(0.0, limit or 0.0), terms, families)


def licence_notices(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph, family, log_odds and template_share of every licence notice.

    ``template_share`` is the share of a known notice's words that the paragraph has; where the
    model is sure but no notice of its family confirms it, the family is ``unknown``. Null and
    empty texts have no notices; repeated rows are reported each.
    """
    model = train(docs)
    judged = paragraphs(docs, "doc_id").withColumn("log_odds", _log_odds(F.col("words"), model.weights, model.intercept))
    found = judged.filter(F.col("log_odds") > model.limit).withColumn("buckets", _buckets(F.col("words")))
    named = model.families.transform(_shares(model.terms, found)).withColumn(
        "family", F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("prediction").cast("int") + 1))
    share = F.greatest(F.lit(0.0), *(
        F.when(F.col("family") == family, F.size(F.array_intersect("words", words)) / F.size(words))
        for family, words in ((family, F.array_distinct(notice_words(F.lit(text)))) for family, text in NOTICES)))
    return named.select("doc_id", "paragraph", "family", "log_odds", share.alias("template_share")).withColumn(
        "family", F.when(F.col("template_share") >= MIN_TEMPLATE_SHARE, F.col("family")).otherwise("unknown"))
