"""Licences of files, by their own notices or the nearest directory's licence file.

A file's lines, paragraphs and leading comment, and a licence file as a whole, are
compared with several templates of each licence by the cosine of their TF-IDF
vectors, kept sparse: only terms of the templates are ever joined.  A file
without a notice takes the licence of the nearest directory above it that has a
licence file.  DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.llm.common import written

_REDISTRIBUTION = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. "
)
_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions: "
)
_MIT_REST = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
    "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT "
    "OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_APACHE_GRANT = (
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
    "the License. You may obtain a copy of the License at "
)
_APACHE_REST = (
    "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
    "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either "
    "express or implied. See the License for the specific language governing permissions and limitations under the License."
)


def _gnu(name: str, version: str, date: str) -> list[str]:
    """Notice, title and standard header of a GNU licence."""
    return [
        f"This work is licensed under the {name}, version {version}",
        f"Licensed under the {name}, version {version}",
        f"{name} Version {version}, {date}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published "
        f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
    ]


#: Notices, titles, standard headers and texts of the common licences.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        _APACHE_GRANT, _APACHE_GRANT + _APACHE_REST,
    ],
    "MIT": ["Released under the MIT License", "MIT License", "The MIT License (MIT)", _MIT_GRANT, _MIT_GRANT + _MIT_REST],
    "GPL-3.0": _gnu("GNU General Public License", "3", "29 June 2007"),
    "GPL-2.0": _gnu("GNU General Public License", "2", "June 1991"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3", "19 November 2007"),
    "BSD-2-Clause": ["Released under the BSD 2-Clause License", "BSD 2-Clause License", _REDISTRIBUTION + _BSD_DISCLAIMER],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License", "BSD 3-Clause License", _ENDORSEMENT, _REDISTRIBUTION + _ENDORSEMENT + _BSD_DISCLAIMER,
    ],
    "MPL-2.0": [
        "Subject to the terms of the Mozilla Public License, version 2.0", "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0", "Creative Commons CC0 1.0 Universal"],
    "Proprietary": ["All rights reserved"],
}
#: Least cosine at which a notice counts as a template's.
SIMILAR = 0.75
#: A text that may be a notice: every template has one of these phrases.
NOTICE = (
    r"(?i)\b(licen[sc]e[ds]?|cc0|all\W+rights\W+reserved|permission\W+is\W+hereby\W+granted"
    r"|redistribution\W+and\W+use|neither\W+the\W+name)\b"
)
#: Names of licence files, which speak for their directory.
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"


#: Marks that begin a comment line, and the comment lines that a file begins with.
_MARK = r"(?:#+|//+|/?\*+/?|;+|--+|%+|<!--)"
#: All that follows a file's leading comment and blank lines.
_BODY = rf"(?ms)^(?![ \t]*+(?:{_MARK}|$)).*+"
_SPDX = r"spdx-license-identifier:[\s(]*([a-z0-9.-]*[a-z0-9])"
#: Who holds the rights says nothing about the licence.
_HOLDER = r"\bcopyright\b[^\n]*?(?=all\s+rights\s+reserved)"


def terms(text: Column) -> Column:
    """The words of a notice; one with an SPDX identifier has only that, as one term."""
    lower = F.lower(text)
    named = F.regexp_replace(F.regexp_extract(lower, _SPDX, 1), "-(only|or-later)$", "")
    words = F.filter(F.split(F.regexp_replace(lower, _HOLDER, ""), "[^a-z0-9]+"), lambda w: w != "")
    return F.when(named != "", F.array(F.concat(F.lit("spdx:"), named))).otherwise(words)


def notices_of(path: Column, text: Column) -> Column:
    """The parts of a file that may be a notice: lines, paragraphs, the leading comment, all of a licence file."""
    bare = lambda part: F.regexp_replace(part, rf"(?m)^[ \t]*{_MARK}?[ \t]*|(?<![ \t\r])[ \t\r]++$", "")
    whole = F.when(path.rlike(LICENCE_FILE), F.array(bare(text))).otherwise(F.array().cast("array<string>"))
    parts = F.concat(F.split(bare(text), "\n"), F.split(bare(text), r"\n\s*\n"), F.array(bare(F.regexp_replace(text, _BODY, ""))), whole)
    return F.array_distinct(F.transform(F.filter(parts, lambda p: p.rlike(NOTICE)), lambda p: F.trim(F.regexp_replace(p, r"\s+", " "))))


def best_templates(notices: DataFrame) -> DataFrame:
    """Per ``notice`` with a similar template: notice, licence and similarity.

    ``notices`` has (notice, files, text): how many files hold the text, which weighs
    the terms' document frequencies.  Ties go to the first licence by name.
    """
    spark = notices.sparkSession
    rows = [(licence, text) for licence, texts in TEMPLATES.items() for text in (*texts, f"SPDX-License-Identifier: {licence}")]
    templates = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "template int, licence string, text string")
    known = templates.select("template", "licence", F.explode(terms(F.col("text"))).alias("term"))
    known = known.groupBy("template", "licence", "term").agg(F.count("*").alias("t_n"))
    counted = notices.select("notice", "files", F.explode(terms(F.col("text"))).alias("term")).groupBy("notice", "files", "term").agg(F.count("*").alias("n"))
    # document frequencies over all files with notices, and over the templates so that none is 0
    frequency = counted.select("term", "files").unionByName(known.select("term", F.lit(1).cast("long").alias("files")))
    frequency = frequency.groupBy("term").agg(F.sum("files").alias("df"))
    total = notices.agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0] + len(rows)
    weight = F.log(F.lit(total + 1.0) / F.col("df")) + 1
    left = counted.join(frequency, "term").select("notice", "term", (F.col("n") * weight).alias("x"))
    right = known.join(frequency, "term").select("template", "licence", "term", (F.col("t_n") * weight).alias("y"))
    length = lambda rows, key, value: rows.groupBy(key).agg(F.sqrt(F.sum(F.col(value) * F.col(value))).alias(f"{value}_length"))
    dot = left.join(right, "term").groupBy("notice", "template", "licence").agg(F.sum(F.col("x") * F.col("y")).alias("dot"))
    scored = dot.join(length(left, "notice", "x"), "notice").join(length(right, "template", "y"), "template")
    scored = scored.withColumn("similarity", F.round(F.col("dot") / (F.col("x_length") * F.col("y_length")), 9)).where(f"similarity >= {SIMILAR}")
    best = F.min(F.struct((-F.col("similarity")).alias("order"), "licence")).alias("best")
    return scored.groupBy("notice").agg(best).select("notice", F.col("best.licence").alias("licence"), (-F.col("best.order")).alias("similarity"))


def scan_licences(files: DataFrame) -> DataFrame:
    """Per row of ``files`` (file_id, path, text): file_id, licence, similarity, inherited_from.

    The most similar notice anywhere in the text decides; ties go to the first
    licence by name.  Reserved rights count only if no licence is named, as many
    licence texts begin with them.  Without one, the licence comes from the nearest directory
    above the file that has a licence file with a notice, and ``inherited_from``
    names it ('' is the root).  Files without either, and rows with a null path
    and no notice, have a null licence.
    """
    lines = files.where(F.col("text").rlike(NOTICE)).select("file_id", "path", F.explode(notices_of(F.coalesce("path", F.lit("")), F.col("text"))).alias("notice"))
    # long notices are told apart by a hash, as each of their terms becomes a row
    lines = written(lines.select("file_id", "path", F.xxhash64("notice").alias("notice"), F.col("notice").alias("text")), "notices")
    templates = best_templates(lines.groupBy("notice").agg(F.count("*").alias("files"), F.min("text").alias("text")))
    order = F.struct((F.col("licence") == "Proprietary").alias("reserved"), (-F.col("similarity")).alias("order"), "licence")
    owned = lines.drop("text").join(templates, "notice").groupBy("file_id", "path").agg(F.min(order).alias("own"))
    owned = written(owned.select("file_id", "path", F.col("own.licence").alias("licence"), (-F.col("own.order")).alias("similarity")), "own-licences")

    above = F.regexp_replace("path", "/?[^/]*$", "")
    speaking = owned.where(F.col("path").rlike(LICENCE_FILE)).groupBy(above.alias("ancestor"))
    speaking = speaking.agg(F.min(order).alias("s")).select("ancestor", F.col("s.licence").alias("d_licence"), (-F.col("s.order")).alias("d_similarity"))
    # each directory looks for its nearest ancestor once, however many files it has
    directories = files.where("path IS NOT NULL").select(above.alias("directory")).distinct()
    parts = F.split("directory", "/")
    depth = F.sequence(F.lit(0), F.size(parts))
    ancestors = directories.select("directory", F.explode(depth).alias("depth"), parts.alias("parts"))
    ancestors = ancestors.select("directory", "depth", F.array_join(F.slice("parts", 1, F.col("depth")), "/").alias("ancestor"))
    nearest = ancestors.join(speaking, "ancestor").groupBy("directory").agg(
        F.max_by(F.struct("ancestor", "d_licence", "d_similarity"), "depth").alias("up")
    )
    nearest = written(nearest, "nearest-licences")
    own = owned.groupBy("file_id").agg(F.min(order).alias("own"))
    joined = files.select("file_id", above.alias("directory")).join(own, "file_id", "left").join(nearest, "directory", "left")
    return joined.select(
        "file_id",
        F.coalesce("own.licence", "up.d_licence").alias("licence"),
        F.coalesce(-F.col("own.order"), F.col("up.d_similarity")).alias("similarity"),
        F.when(F.col("own").isNull(), F.col("up.ancestor")).alias("inherited_from"),
    )
