"""Finding licence notices: a trained paragraph classifier, confirmed by comparison with templates.

Paragraphs end at blank lines and where a line ends a sentence; other line ends only wrap them. Notices are wrapped
over several lines, but also follow each other line by line, so a wrapped paragraph is read as a whole and by line. A multinomial logistic regression on hashed word n-grams names the licence family
of a paragraph or calls it unknown. Its probability for a family has to reach a limit that is calibrated
on the unknown training paragraphs, and the paragraph has to contain most words of one of the family's
notices. Only then does it count.

A paragraph without any of the words that such a share of a notice cannot do without is unknown without
being scored. Everything runs as built-in column functions and Spark's own feature transformers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sources import ParquetTables

UNKNOWN = "unknown"
GPL_HEADER = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
# Short notices of each family, as they stand in headers and footers.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0", "You may not use this file except in compliance with the Apache License 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "bsd-3-clause": ["Released under the BSD 3-Clause License", "Use of this source code is governed by a BSD-style license", "SPDX-License-Identifier: BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License", "SPDX-License-Identifier: CC-BY-4.0"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "cc0": ["Released into the public domain under CC0 1.0", "To the extent possible under law, the author has waived all copyright, CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0"],
    "gpl-2.0": ["This program is licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-2.0-only", GPL_HEADER.format("General", "2")],
    "gpl-3.0": ["This work is licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0-or-later", GPL_HEADER.format("General", "3")],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License", "SPDX-License-Identifier: LGPL-2.1-only", GPL_HEADER.format("Lesser General", "2.1")],
    "mit": ["Released under the MIT License", "Licensed under the MIT license", "SPDX-License-Identifier: MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "proprietary": ["Copyright, all rights reserved", "All rights reserved. No part of this publication may be reproduced without written permission"],
}
# The same in German, French and Spanish: ways to name a licence, and reserved rights.
LICENSED_UNDER = ["Lizenziert unter der Lizenz {}", "Veröffentlicht unter der {}-Lizenz", "Distribué sous licence {}", "Publié sous la licence {}", "Publicado bajo la licencia {}", "Distribuido bajo licencia {}"]
LICENCE_NAMES = {
    "apache-2.0": "Apache 2.0", "bsd-3-clause": "BSD 3-Clause", "cc-by": "CC BY 4.0", "cc-by-nc": "CC BY-NC 4.0", "cc-by-sa": "CC BY-SA 4.0", "cc0": "CC0 1.0",
    "gpl-2.0": "GNU GPL 2", "gpl-3.0": "GNU GPL 3", "lgpl": "GNU LGPL", "mit": "MIT", "mpl-2.0": "Mozilla MPL 2.0",
}
for _family, _name in LICENCE_NAMES.items():
    NOTICES[_family] += [text.format(_name) for text in LICENSED_UNDER]
NOTICES["proprietary"] += ["Alle Rechte vorbehalten", "Tous droits réservés", "Todos los derechos reservados"]
# Paragraphs that use the same words without granting anything.
OTHER_PARAGRAPHS = [
    "She got her driving license last summer", "The restaurant lost its license to sell beer", "A license is needed for fishing in the river", "The museum asked for permission to open on Sundays",
    "He was permitted to leave the building", "Terms of the agreement were discussed in public", "The general public was invited to the opening", "Copyright law was changed by the parliament in that year",
    "The source of the river lies in the mountains", "Version 2 of the plan was released in spring", "The warranty covers repairs for two years", "The pilot renewed her license and flew home",
    "Our license plate was stolen", "The city granted a permission for the parade", "They were free of charge for children", "He reserved all rooms in the hotel", "The apache helicopter landed near the village",
    "Students at MIT released a film", "Attribution of the painting is uncertain", "The work is under way and the roads are closed",
    "Er fuhr mit der Bahn unter der Brücke hindurch", "Der Pilot verlor seine Lizenz", "Alle Kinder haben Rechte", "Tous les enfants ont des droits", "Elle a obtenu une licence de lettres sous la pluie",
    "Todos los niños tienen derechos", "El piloto perdió la licencia bajo la lluvia", "Les places sont réservées", "Die Rechte der Bürger wurden gestärkt", "El hotel tiene cuartos reservados",
]
# Put around the notices in training, since paragraphs often say more than the notice.
FRAMES = ["{}", "{}.", "Copyright 2021 the authors. {}.", "{}. See the file for details.", "Note: {} unless stated otherwise"]
OTHER_FRAMES = ["{}", "{}.", "{}, as the paper reported.", "In the morning {}", "{}. Nobody had expected it."]

# A line end that only wraps a sentence: the line does not end one, and the next line has words.
WRAP = r"(?<=[^\s.!?*#/])[ \t\r]*\n(?=[^\p{L}\p{N}\n]*[\p{L}\p{N}])"
# Words that say little about a paragraph. They only decide how many paragraphs are scored in vain.
PLAIN_WORDS = set("a all and any at be by except file for free in is may no not of on or part source terms the this to under use version with without work you".split())
FEATURES = 1 << 14
# Stands for a line end that only wraps; like all signs it separates words.
WRAPPED = "\u0001"
MIN_TEMPLATE_SHARE = 0.7


@dataclass
class LicenceModel:
    """The classifier, its class names in order and the least probability that counts."""

    classes: list[str]
    regression: LogisticRegressionModel
    least: float


def words_of(text: Column) -> Column:
    """Lower-cased words; hyphens and dots inside names and versions separate too."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _with_grams(df: DataFrame) -> DataFrame:
    """Adds ``features``: hashed one-, two- and three-word sequences of ``words``."""
    padded = df.withColumn("next", F.concat(F.slice("words", 2, 1 << 30), F.array(F.lit("")))).withColumn("after", F.concat(F.slice("words", 3, 1 << 30), F.array(F.lit(""), F.lit(""))))
    pairs = F.zip_with("words", "next", lambda a, b: F.concat_ws(" ", a, b))
    grams = padded.withColumn("pairs", pairs).withColumn("grams", F.concat("words", "pairs", F.zip_with("pairs", "after", lambda a, b: F.concat_ws(" ", a, b))))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(grams).drop("next", "after", "pairs", "grams")


def train_model(spark: SparkSession, notices: dict[str, list[str]] = NOTICES, others: list[str] = OTHER_PARAGRAPHS) -> LicenceModel:
    """Fit on every notice in every frame (a few hundred rows), and calibrate the unknown class: a family
    counts only above the highest probability that any family gets on an unknown paragraph."""
    classes = [UNKNOWN, *notices]
    rows = [(frame.format(text), float(i + 1)) for i, texts in enumerate(notices.values()) for text in texts for frame in FRAMES]
    rows += [(frame.format(text), 0.0) for text in others for frame in OTHER_FRAMES]
    table = _with_grams(spark.createDataFrame(rows, "text string, label double").withColumn("words", words_of(F.col("text")))).coalesce(1)
    regression = LogisticRegression(regParam=0.005, maxIter=40, family="multinomial").fit(table)
    known = F.array_max(F.slice(vector_to_array("probability"), 2, len(classes)))
    highest = regression.transform(table.where("label = 0")).agg(F.max(known)).first()[0]
    return LicenceModel(classes, regression, min(0.9, max(0.3, highest)))


def _own_words(notice: str) -> list[str]:
    return sorted(set("".join(c if c.isalnum() else " " for c in notice.lower()).split()))


def telling_words(notices: dict[str, list[str]] = NOTICES) -> list[str]:
    """Words of which every paragraph that contains enough of some notice has at least one."""
    found = set()
    for own in (_own_words(text) for texts in notices.values() for text in texts):
        missing = max(k for k in range(len(own)) if (len(own) - k) / len(own) >= MIN_TEMPLATE_SHARE)
        found |= set(sorted(own, key=lambda w: (w in PLAIN_WORDS or w.isdigit(), -len(w), w))[: missing + 1])
    return sorted(found)


def may_have_notice(text: Column) -> Column:
    return F.lower(text).rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(telling_words())})(?![\p{{L}}\p{{N}}])")


def template_share(words: Column, family: Column, notices: dict[str, list[str]] = NOTICES) -> Column:
    """The largest share of a notice's words, over the family's notices, that ``words`` contains."""
    shares = F.lit(0.0)
    for name, texts in notices.items():
        found = []
        for text in texts:
            own = _own_words(text)
            found.append(F.size(F.array_intersect(words, F.array(*map(F.lit, own)))) / len(own))
        shares = F.when(family == name, F.greatest(*found, F.lit(0.0))).otherwise(shares)
    return shares


def find_notices(docs: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """``(doc_id, paragraph, licence, probability, template_share, text)`` of every confirmed notice in
    ``docs`` (``doc_id``, ``text``). ``paragraph`` counts from 0, blank ones too. Other columns are ignored, and
    null or empty texts have no notices. A paragraph has at most one notice of each family, and equal rows count once."""
    model = model or train_model(docs.sparkSession)
    candidates = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(may_have_notice(F.col("text")))
    marked = F.regexp_replace("text", WRAP, WRAPPED)
    paragraphs = candidates.select("doc_id", F.posexplode(F.split(marked, "\n")).alias("paragraph", "whole")).where(may_have_notice(F.col("whole")))
    lines = F.when(F.contains("whole", F.lit(WRAPPED)), F.split("whole", WRAPPED)).otherwise(F.array())
    paragraphs = paragraphs.select("doc_id", "paragraph", F.translate("whole", WRAPPED, " ").alias("whole"), F.explode(F.concat(F.array("whole"), lines)).alias("text")).where(may_have_notice(F.col("text")))
    scored = model.regression.transform(_with_grams(paragraphs.withColumn("words", words_of(F.col("text"))))).withColumn("p", vector_to_array("probability"))
    best = F.array_max(F.slice("p", 2, len(model.classes)))
    licence = F.element_at(F.array(*map(F.lit, model.classes)), (F.array_position(F.slice("p", 2, len(model.classes)), best) + 1).cast("int"))
    named = scored.withColumn("probability", best).withColumn("licence", licence).where((best >= model.least) & (best > F.col("p")[0]))
    named = named.withColumn("template_share", template_share(F.col("words"), F.col("licence")))
    confirmed = named.where(F.col("template_share") >= MIN_TEMPLATE_SHARE)
    surest = F.max(F.struct("template_share", "probability")).alias("surest")
    return confirmed.groupBy("doc_id", "paragraph", "licence", "whole").agg(surest).select("doc_id", "paragraph", "licence", "surest.probability", "surest.template_share", F.col("whole").alias("text"))


def scan_licences(docs: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """``(doc_id, licences, n_notices)`` for every distinct ``doc_id``: the sorted families of its notices,
    ``['unknown']`` without any. Rows that share a ``doc_id``, or have none, are taken together."""
    found = find_notices(docs, model).select("doc_id", "licence").withColumn("notice", F.lit(1))
    every = docs.select("doc_id", F.lit(None).cast("string").alias("licence"), F.lit(0).alias("notice"))
    grouped = found.union(every).groupBy("doc_id").agg(F.sort_array(F.collect_set("licence")).alias("licences"), F.sum("notice").alias("n_notices"))
    return grouped.withColumn("licences", F.when(F.size("licences") > 0, F.col("licences")).otherwise(F.array(F.lit(UNKNOWN))))


def run_scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence families that every document's notices name."""
    return scan_licences(ParquetTables(spark, tables_dir)("documents"))
