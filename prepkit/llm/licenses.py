"""Licences of files: by their own notices, else by the nearest licence file above them.

What a file says about its licence is compared with standard texts and notices by the
cosine of sparse TF-IDF vectors: licence files as a whole, other files by their
opening comment, and both by every paragraph and line that speaks of a licence.  Terms
are joined, so only passages that share words with a standard one cost anything.  A
file without a notice inherits from the closest directory on its path that holds a
licence file; this is worked out once per directory.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folder of full licence texts, each file named for its SPDX identifier.
TEXTS = Path(__file__).with_name("licence_texts")

_GPL = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} "
        "as published by the Free Software Foundation, {1}.")
#: Usual wording of the notices that stand in files, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
        an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License."""),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("GPL-2.0-or-later", _GPL.format("General Public License", "either version 2 of the License, or (at your option) any later version")),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", _GPL.format("General Public License", "version 3")),
    ("GPL-3.0-or-later", _GPL.format("General Public License", "either version 3 of the License, or (at your option) any later version")),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0-or-later", _GPL.format("Lesser General Public License", "either version 3 of the License, or (at your option) any later version")),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
#: Cosine from which a passage is taken for a notice.
LEAST_COSINE = 0.8
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)(\.[a-z]+)?$"
_CUE = r"(?i)licen[cs]e|copying|\bspdx\b|redistribut|permission"
_COMMENT = r"^\s*(#|//|/?\*|--|;|%|<!--|$)"


def notice_table(spark: SparkSession) -> DataFrame:
    """(licence, notice): full texts, usual notices and SPDX lines of common licences."""
    full = [(file.stem, file.read_text(encoding="utf-8")) for file in sorted(TEXTS.glob("*.txt"))]
    names = sorted({name for name, _ in full + NOTICES})
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in names]
    return spark.createDataFrame(full + NOTICES + tags, "licence string, notice string")


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _vectors(passages: DataFrame, idf: DataFrame, rarest: Column) -> DataFrame:
    """(key, term, weight) of each ``passages`` row (key, passage), scaled to unit length.

    Terms of no standard notice count for the length, at the weight of the rarest, and are left out.  So are
    passages that such terms fill so far that no notice can be within LEAST_COSINE.
    """
    weighted = passages.select("key", F.explode(_terms(F.col("passage"))).alias("term")) \
        .groupBy("key", "term").agg(F.count("*").alias("tf")).join(idf, "term", "left") \
        .withColumn("weight", F.col("tf") * F.coalesce("idf", rarest))
    shared = F.when(F.col("idf").isNotNull(), F.struct("term", "weight"))
    return weighted.groupBy("key").agg(F.sum(F.col("weight") ** 2).alias("all"), F.collect_list(shared).alias("shared")) \
        .where(F.aggregate("shared", F.lit(0.0), lambda total, t: total + t["weight"] ** 2)
               >= (LEAST_COSINE ** 2 - 1e-9) * F.col("all")) \
        .select("key", "all", F.inline("shared")) \
        .select("key", "term", (F.col("weight") / F.sqrt("all")).alias("weight"))


def _passages(path: Column, text: Column) -> Column:
    """All that may be a notice: the opening comment or whole licence file, paragraphs, and lines."""
    lines = F.split(text, r"\r\n|\r|\n")
    code = F.array_position(F.transform(lines, lambda line: ~line.rlike(_COMMENT)), True).cast("int")
    opening = F.when(path.rlike(LICENCE_FILE) | (code == 0), text).otherwise(F.array_join(F.slice(lines, 1, code - 1), "\n"))
    paragraphs = F.split(text, r"\n[^\p{L}\p{N}\n]*\n")
    return F.array_distinct(F.filter(F.concat(F.array(opening), paragraphs, lines), lambda p: p.rlike(_CUE)))


def notices_in(files: DataFrame, notices: DataFrame) -> DataFrame:
    """(path, licence, cosine): the standard notice that fits a passage of each ``files`` row (path, text) best.

    ``notices`` (licence, notice) may hold several notices of one licence.  Ties go to the first licence by name.
    Files without a close enough passage are missing.
    """
    notices = notices.select("licence", F.col("notice").alias("passage"), F.md5(F.concat_ws("\n", "licence", "notice")).alias("key"))
    terms = notices.select("licence", F.explode(F.array_distinct(_terms(F.col("passage")))).alias("term"))
    total = notices.agg(F.countDistinct("licence")).first()[0]
    idf = terms.groupBy("term").agg((F.log((1.0 + total) / (1 + F.countDistinct("licence"))) + 1).alias("idf"))
    rarest = F.lit(1.0) + F.log(F.lit((1.0 + total) / 2))
    known = _vectors(notices, idf, rarest).join(notices.select("key", "licence"), "key") \
        .select("term", "licence", F.col("key").alias("notice"), F.col("weight").alias("known"))

    # Equal passages are compared once, however many files have them.
    written = files.where(F.col("text").rlike(_CUE)) \
        .select("path", F.explode(_passages(F.col("path"), F.col("text"))).alias("passage")) \
        .select("path", "passage", F.md5("passage").alias("key"))
    fits = _vectors(written.groupBy("key").agg(F.first("passage").alias("passage")), idf, rarest).join(known, "term") \
        .groupBy("key", "licence", "notice").agg(F.sum(F.col("weight") * F.col("known")).alias("cosine")) \
        .where(F.col("cosine") >= LEAST_COSINE)
    best = F.min(F.struct((-F.round("cosine", 9)).alias("below"), "licence")).alias("best")
    return written.select("path", "key").join(fits.groupBy("key").agg(best), "key").groupBy("path").agg(F.min("best").alias("best")) \
        .select("path", "best.licence", (-F.col("best.below")).alias("cosine"))


def _parent(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def file_licences(files: DataFrame, notices: DataFrame) -> DataFrame:
    """Licence of every file, one row per row of ``files`` (path, text).

    Returns ``path``, ``licence``, ``cosine`` and ``found_in``: the path itself for a file with its own notice, the licence
    file for one that inherits, NULL (as are the others) where no directory up to the top has one.  Of several
    licence files in a directory the first by name counts.  Rows with a NULL path have no licence; NULL texts have no
    notice.
    """
    own = notices_in(files.where("path is not null").select("path", "text"), notices)
    holders = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(_parent(F.col("path")).alias("above")) \
        .agg(F.min(F.struct("path", "licence", "cosine")).alias("holder"))
    folders = files.select(_parent(F.col("path")).alias("folder")).where("folder is not null").distinct()
    parts = F.split("folder", "/")
    steps = F.when(F.col("folder") == "", F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.size(parts)))
    nearest = folders.select("folder", parts.alias("parts"), F.explode(steps).alias("depth")) \
        .select("folder", "depth", F.array_join(F.slice("parts", 1, F.col("depth")), "/").alias("above")) \
        .join(holders, "above").groupBy("folder").agg(F.max_by("holder", "depth").alias("holder"))
    return files.select("path", _parent(F.col("path")).alias("folder")) \
        .join(own, "path", "left").join(nearest, "folder", "left").select(
            "path", F.coalesce("licence", "holder.licence").alias("licence"), F.coalesce("cosine", "holder.cosine").alias("cosine"),
            F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("holder.path")).alias("found_in"))
