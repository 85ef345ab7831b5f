"""Finds licence notices inside documents.

Texts are cut into overlapping windows of words. MinHash bands of one value each
retrieve the notices that a window may hold, and the exact share of the notice's
three-word shingles found in the window decides. Notices are sought by size, each
size up to twice the smallest in windows of its own. A window is twice as long as
the longest notice sought in it and starts anew after half its length, so every notice lies
whole in some window and makes up a fifth of its shingles or more; one of 64 bands then
meets with a probability above 0.9999.

Notices may differ in a word only, such as the version. One is reported only where
the window also holds something of it that each other notice lacks.

Texts without any shingle of any notice cannot match and are left out first.
Only DataFrame functions are used. Defined results: null, empty and shorter
texts than three words match nothing; repeated documents are reported each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakestrata.llm.tables import materialize
from lakestrata.sources.tables import read_table

#: Licence and notice as it stands in texts.
NOTICES = [
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("All-Rights-Reserved", "All rights reserved."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or"),
    ("GPL-3.0", "the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or"),
    ("LGPL-2.1", "the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or"),
    ("LGPL-3.0", "the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or"),
    ("AGPL-3.0", "the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
     "the License. You may obtain a copy of the License at"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights '
     "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to "
     "whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this "
     "permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "
     '"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
     "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS "
     "BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
     "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    # What all BSD licences begin with, and the clause that only the longer ones have.
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met:"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software "
     "without specific prior written permission."),
]
BANDS = 64


def _shingles(text: Column) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


_TRIPLES = "zip_with(zip_with({0}, slice({0}, 2, size({0})), (a, b) -> xxhash64(a, b)), slice({0}, 3, size({0})), (a, b) -> xxhash64(a, b))"


def _triples(words: str) -> Column:
    """Hashes of three words in a row."""
    return F.expr(f"slice({_TRIPLES.format(words)}, 1, greatest(size({words}) - 2, 0))")


def _bands(shingles: str) -> Column:
    return F.expr(f"transform(sequence(1, {BANDS}), b -> struct(b AS band, array_min(transform({shingles}, s -> xxhash64(s, b))) AS low))")


def find_notices(docs: DataFrame, notices: list[tuple[str, str]], least_share: float = 0.8) -> DataFrame:
    """One row per document and notice: first word of the first window that
    holds it and the share of the notice found there."""
    spark = docs.sparkSession
    rows = (spark.createDataFrame(notices, "license string, notice string").withColumn("words", _shingles(F.col("notice")))
            .select("license", F.array_distinct(_triples("words")).alias("wanted"), F.size("words").alias("n_words"))
            .collect())  # as many as the caller's notices
    # What tells a notice from each other one; a notice that stands whole in another has nothing there.
    apart = [[sorted(d) for o in rows if o.license != r.license and (d := set(r.wanted) - set(o.wanted))
              and len(d) < len(r.wanted)] for r in rows]
    known = materialize(spark.createDataFrame(
        [(r.license, r.wanted, r.n_words, len(r.wanted).bit_length(), a) for r, a in zip(rows, apart)],
        "license string, wanted array<long>, n_words int, class int, apart array<array<long>>"), "notices")
    every = F.lit(sorted({s for r in rows for s in r.wanted}))
    hits = materialize(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", _shingles(F.col("text"))).withColumn("triples", _triples("words"))
        .where(F.arrays_overlap("triples", every))
        .select("doc_id", "triples", F.monotonically_increasing_id().alias("id")), "notice-hits")
    found = []
    for size in sorted({len(r.wanted).bit_length() for r in rows}):
        sought = [r for r in rows if len(r.wanted).bit_length() == size]
        half, least = max(r.n_words for r in sought), least_share * min(len(r.wanted) for r in sought)
        parts = F.lit(sorted({s for r in sought for s in r.wanted}))
        windows = (
            hits.where(F.arrays_overlap("triples", parts))
            .withColumn("at", F.explode(F.expr(f"sequence(0, size(triples) - 1, {half})")))
            .select("id", "doc_id", "at", F.array_distinct(F.expr(f"slice(triples, at + 1, {2 * half - 2})")).alias("held"))
            .where(F.size(F.array_intersect("held", parts)) >= least))
        index = known.where(F.col("class") == size).withColumn("b", F.explode(_bands("wanted"))).select("license", "wanted", "apart", "b")
        share = F.size(F.array_intersect("held", "wanted")) / F.size("wanted")
        found.append(windows.withColumn("b", F.explode(_bands("held"))).join(index, "b").withColumn("share", share)
                     .where((F.col("share") >= least_share) & F.forall("apart", lambda own: F.arrays_overlap("held", own))))
    return (reduce(DataFrame.unionByName, found).groupBy("id", "doc_id", "license")
            .agg(F.min("at").alias("word"), F.max("share").alias("share")).drop("id"))


def licensed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    return find_notices(read_table(spark, source_dir, "documents"), NOTICES)
