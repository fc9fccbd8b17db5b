"""Find licence notices: a classifier names the family of a passage, a template confirms it.

Paragraphs are read as a whole, so a notice may be wrapped over several lines. Every word that
speaks of a licence has a passage around it. The one- to three-word n-grams of a passage are
hashed to sparse indicators for a multinomial logistic regression over licence families and an
`unknown` class. The model learns from the notice templates below, set in ordinary lines of the
corpus and with words missing at their ends, and takes `unknown` from lines without a notice,
with and without a licence word in them.

Families count if the passage passes a threshold for holding any notice at all, calibrated on
examples that were held back. Only the templates of these families are then compared with the
passage, and one of them must be there for the most part, around the word in question. So each
notice of a paragraph is judged on its own, whatever other licence stands beside it. All steps
are DataFrame functions and Spark's own logistic regression.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.staging import staged

#: Notices by which texts name their licence, in lower case without punctuation. The comments
#: of source files state SPDX identifiers, of which each family lists its own.
TEMPLATES = {
    "apache-2.0": [
        "licensed under the apache license version 2.0", "released under the apache license", "under the apache 2.0 license",
        "you may not use this file except in compliance with the license", "spdx-license-identifier apache-2.0",
    ],
    "mit": [
        "released under the mit license", "licensed under the mit license", "mit license copyright", "unter der mit-lizenz", "steht unter der mit lizenz", "sous licence mit", "bajo la licencia mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software", "spdx-license-identifier mit",
    ],
    "isc": ["licensed under the isc license", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "spdx-license-identifier isc"],
    "gpl": [
        "licensed under the gnu general public license", "under the terms of the gnu general public license as published by the free software foundation",
        "licensed under the gpl", "licensed under gplv2", "licensed under gplv3", "under the gplv2", "under the gplv3", "under gpl v3",
        "spdx-license-identifier gpl-2.0-only", "spdx-license-identifier gpl-2.0-or-later", "spdx-license-identifier gpl-3.0-only", "spdx-license-identifier gpl-3.0-or-later",
    ],
    "lgpl": [
        "licensed under the gnu lesser general public license", "under the terms of the gnu lesser general public license", "licensed under the lgpl",
        "spdx-license-identifier lgpl-2.1-or-later", "spdx-license-identifier lgpl-3.0-or-later",
    ],
    "agpl": ["licensed under the gnu affero general public license", "under the terms of the gnu affero general public license", "licensed under the agpl", "licensed under agplv3", "under the agplv3", "spdx-license-identifier agpl-3.0-only", "spdx-license-identifier agpl-3.0-or-later"],
    "bsd": [
        "licensed under the bsd license", "released under the bsd license", "use of this source code is governed by a bsd-style license",
        "redistribution and use in source and binary forms with or without modification are permitted", "spdx-license-identifier bsd-2-clause", "spdx-license-identifier bsd-3-clause",
    ],
    "mpl-2.0": ["licensed under the mozilla public license version 2.0", "subject to the terms of the mozilla public license", "spdx-license-identifier mpl-2.0"],
    "epl": ["licensed under the eclipse public license", "made available under the terms of the eclipse public license", "spdx-license-identifier epl-2.0"],
    "boost": ["distributed under the boost software license version 1.0", "spdx-license-identifier bsl-1.0"],
    "unlicense": ["this is free and unencumbered software released into the public domain", "released under the unlicense", "spdx-license-identifier unlicense"],
    "cc0": ["released under cc0 1.0", "creative commons zero 1.0 universal public domain dedication", "spdx-license-identifier cc0-1.0"],
    "cc-by": ["licensed under cc by 4.0", "licensed under a creative commons attribution 4.0 international license", "spdx-license-identifier cc-by-4.0"],
    "cc-by-sa": ["licensed under cc by-sa 4.0", "licensed under a creative commons attribution-sharealike license", "spdx-license-identifier cc-by-sa-4.0"],
    "cc-by-nc": ["licensed under cc by-nc 4.0", "licensed under a creative commons attribution-noncommercial license", "spdx-license-identifier cc-by-nc-4.0"],
    "proprietary": ["copyright all rights reserved", "proprietary and confidential unauthorized copying is prohibited"],
}
UNKNOWN = "unknown"

#: Words that speak of a licence. A paragraph without any of them holds no notice.
LICENCE_WORDS = r"(?i)li[cz]en[szc]|permission|redistribution|reserved|proprietary|commons|\bcc0|\bcc by|gpl|public domain"
_LICENCE_WORD = r"li[cz]en[szc]|permission|redistribution|reserved|proprietary|commons|^cc0|^cc$|gpl|^domain$"
#: Most words of a line that an example takes, and words of a passage before and behind its licence word.
PASSAGE = 40
BEFORE, BEHIND = 15, 18
FEATURES = 1 << 15
#: Documents whose lines teach the unknown class; the ones with the smallest hashed ids.
SAMPLE = 300
#: Examples made of each template.
VARIANTS = 16
#: Share of a template's word pairs that confirms a prediction.
MIN_TEMPLATE = 0.6
#: Share of held-back passages taken for notices that must be notices.
PRECISION = 0.95
#: Probability from which a family is compared with the passage.
POSSIBLE = 0.05


class LicenceModel(NamedTuple):
    """The fitted regression, its families by class number, and the calibrated threshold."""

    regression: LogisticRegressionModel
    families: list[str]
    threshold: float


def _words(text: Column) -> Column:
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.-]+|\.(?!\p{N})", " ")
    return F.filter(F.split(plain, " "), lambda w: w != "")


def _runs(words: Column, size: int) -> Column:
    """Every `size` words in a row, joined by a space."""
    last = F.size(words) - size + 1
    none = F.array().cast("array<string>")
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice(words, i, size), " "))).otherwise(none)


def _features(passages: DataFrame) -> DataFrame:
    grams = F.concat("words", _runs(F.col("words"), 2), _runs(F.col("words"), 3))
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True).transform(passages.withColumn("grams", grams))


def template_rows(spark: SparkSession) -> DataFrame:
    """family, template: the word list of each notice."""
    rows = [F.struct(F.lit(f).alias("family"), F.split(F.lit(t), " ").alias("template")) for f, texts in TEMPLATES.items() for t in texts]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _examples(docs: DataFrame) -> DataFrame:
    """family, words, part: labelled passages of a bounded size; one part in four is held back."""
    chosen = docs.select("doc_id", "text").where("text is not null and doc_id is not null")
    ids = chosen.select("doc_id").orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id").limit(SAMPLE)
    # At most SAMPLE ids: small enough to broadcast at any size of the corpus.
    lines = chosen.join(F.broadcast(ids), "doc_id", "left_semi").select(F.explode(F.split("text", "\n")).alias("line"))
    plain = lines.where(~F.col("line").rlike(LICENCE_WORDS)).select(F.slice(_words(F.col("line")), 1, PASSAGE).alias("line")).where(F.size("line") > 0)
    few = plain.distinct().orderBy(F.xxhash64("line")).limit(SAMPLE)
    numbered = staged(few.select("line", (F.row_number().over(Window.orderBy(F.xxhash64("line"), "line")) - 1).alias("n")))
    count = max(1, numbered.count())
    # Passages without a notice hold a licence word all the same.
    spoken = [F.concat(F.slice("line", 1, at), F.array(F.lit(w)), F.slice("line", at + 1, at)) for at, w in ((8, "license"), (12, "permission"), (15, "licensed"), (3, "proprietary"), (15, "reserved"))]
    unknown = numbered.select(F.lit(UNKNOWN).alias("family"), F.explode(F.array(*spoken)).alias("words"), "n")
    varied = template_rows(docs.sparkSession).select("family", "template", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))).alias("v"))
    cut = F.slice("template", F.when(F.col("v") % 4 == 1, 2).otherwise(1), F.size("template") - F.when(F.col("v") % 4 == 0, 0).otherwise(1))
    # Examples held back stand in lines held back, so that no line speaks for a class.
    line = F.pmod(F.xxhash64("template", "v"), F.lit(count))
    keyed = varied.select("family", cut.alias("cut"), "v", (line - line % 4 + F.col("v") % 4).alias("n"))
    around = (F.col("v") % 6 * 3).cast("int")
    none = F.array().cast("array<string>")
    line = F.coalesce("line", none)
    noisy = keyed.join(numbered, "n", "left").select(
        "family", F.concat(F.when(around > 0, F.slice(line, 1, around)).otherwise(none), "cut", F.when(around > 0, F.slice(line, around + 1, around)).otherwise(none)).alias("words"), "v"
    )
    return unknown.withColumnRenamed("n", "part").unionByName(noisy.withColumnRenamed("v", "part"))


def _classified(rows: DataFrame, model: LogisticRegressionModel, families: list[str]) -> DataFrame:
    """The rows with `scores`: the probability of each family, in the order of `families`."""
    return model.transform(_features(rows)).withColumn("scores", vector_to_array("probability"))


def fit_licence_model(docs: DataFrame) -> LicenceModel:
    """Train on the templates and a bounded sample of the documents' lines."""
    families = [UNKNOWN, *TEMPLATES]
    labels = F.array(*[F.lit(f) for f in families])
    examples = staged(_examples(docs).withColumn("label", (F.array_position(labels, F.col("family")) - 1).cast("double")).coalesce(1))
    held = F.col("part") % 4 == 3
    regression = LogisticRegression(maxIter=40, regParam=1e-2, family="multinomial")
    model = regression.fit(_features(examples.where(~held)).select("label", "features"))
    tried = _classified(examples.where(held), model, families).select((1 - F.get("scores", F.lit(0))).alias("score"), (F.col("family") != UNKNOWN).alias("ok"))
    # A few hundred held-back examples.
    threshold, right = 1.0, 0
    for n, row in enumerate(tried.orderBy(F.desc("score")).collect(), 1):
        right += row.ok
        if right >= PRECISION * n:
            threshold = row.score
    return LicenceModel(model, families, threshold)


def _paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, words: the words (w, line) of each paragraph that has a licence word.

    A line without letters or digits ends a paragraph, be it blank or an empty comment line.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text")).where(F.col("text").rlike(LICENCE_WORDS))
    lines = texts.select("doc_id", F.explode(F.array(F.split("text", "\n"))).alias("lines"))
    gaps = F.filter(F.transform("lines", lambda x, i: F.when(~x.rlike(r"[\p{L}\p{N}]"), i)), lambda i: i.isNotNull())
    parted = lines.select("doc_id", "lines", F.explode(F.array(gaps)).alias("gaps"))
    first = F.concat(F.array(F.lit(0)), F.transform("gaps", lambda i: i + 1))
    ends = F.concat("gaps", F.array(F.size("lines")))
    found = parted.select("doc_id", F.inline(F.zip_with(first, ends, lambda a, b: F.struct(a.alias("first"), F.slice("lines", a + 1, b - a).alias("lines")))))
    words = F.flatten(F.transform("lines", lambda x, i: F.transform(_words(x), lambda w: F.struct(w.alias("w"), (F.col("first") + i).alias("line")))))
    return found.where(F.array_join("lines", "\n").rlike(LICENCE_WORDS)).select("doc_id", F.explode(F.array(words)).alias("words"))


def _passages(paragraphs: DataFrame) -> DataFrame:
    """doc_id, place, at, passage, words: the words around each licence word, which is word `at`."""
    places = F.filter(F.transform("words.w", lambda w, i: F.when(w.rlike(_LICENCE_WORD), i)), lambda i: i.isNotNull())
    found = paragraphs.select("doc_id", "words", F.explode(places).alias("i"))
    first = F.greatest(F.col("i") - BEFORE, F.lit(0))
    passage = F.slice("words", first + 1, F.col("i") - first + 1 + BEHIND)
    rows = found.select("doc_id", F.struct(F.get("words.line", F.lit(0)), "i").alias("place"), (F.col("i") - first).alias("at"), passage.alias("passage"))
    return rows.withColumn("words", F.col("passage.w"))


def _confirmed(named: DataFrame) -> DataFrame:
    """doc_id, line, family, score, share: the template that fits best around each licence word.

    `named` has the passages with a possible `family` each, and its `score`.
    """
    # The templates are a fixed list.
    known = F.broadcast(template_rows(named.sparkSession).select("family", _runs(F.col("template"), 2).alias("template")))
    size, pairs = F.size("template"), _runs(F.col("words"), 2)
    paired = named.withColumn("pairs", pairs).join(known, "family")
    starts = F.filter(F.transform("pairs", lambda p, i: F.when(F.array_contains("template", p), i)), lambda i: i.isNotNull())
    # A notice may have two words more than its template, and must hold the licence word.
    around = F.filter(starts, lambda i: (i <= F.col("at")) & (i + size + 2 >= F.col("at")))

    def share(i: Column, more: int) -> Column:
        return F.size(F.array_intersect("template", F.slice("pairs", i + 1, size + more))) / size

    # Of equal shares, the notice without words in between counts, then the first.
    shares = F.transform(around, lambda i: F.struct(share(i, 2).alias("share"), share(i, 0).alias("close"), (-i).alias("before")))
    best = paired.select("doc_id", "place", "family", "score", "passage", size.alias("size"), F.array_max(shares).alias("best")).where(F.col("best.share") >= MIN_TEMPLATE)
    fits = F.struct(F.col("best.share").alias("share"), "size", "score", "family", F.get("passage.line", -F.col("best.before")).alias("line"))
    return best.groupBy("doc_id", "place").agg(F.max(fits).alias("fits")).select("doc_id", "fits.*")


def licence_notices(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """doc_id, line, family, score, template_share: the licence notices of every document.

    One row per family and line on which a notice begins, with the best score; `line` counts
    from 0. Null and empty texts have no notices, texts of any length are read whole, repeated
    rows give one result, rows without an id are skipped, and an empty table gives an empty
    result. Other columns are ignored.
    """
    judged = _classified(_passages(_paragraphs(docs)), model.regression, model.families)
    notices = judged.where(1 - F.get("scores", F.lit(0)) >= model.threshold)
    families = F.array(*[F.lit(f) for f in model.families])
    possible = F.filter(F.arrays_zip(families.alias("family"), F.col("scores").alias("score")), lambda x: (x["score"] >= POSSIBLE) & (x["family"] != UNKNOWN))
    named = notices.select("doc_id", "place", "at", "passage", "words", F.inline(possible))
    return _confirmed(named).groupBy("doc_id", "line", "family").agg(F.max("score").alias("score"), F.max("share").alias("template_share"))
