"""License notices in documents, by MinHash bands over overlapping text windows.

Documents are read in windows of words that overlap by half. Their length
follows from each notice's, so that a line as well as a whole license text lies
whole in at least one, with room for added words. Only shingles of five words
that some notice of this length has can count towards a match, so windows keep
only these. Each band is the smallest
of one hash over these shingles: n bands miss a notice that makes up a share s of
a window with a chance of (1 - s)^n. There are as many bands as the least share
asks for, that of a notice whose window is full of others. Each found pair is then verified by the exact share
of the notice's shingles that the window contains.

All of it runs as built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Notices by license, as people put them into files: short lines, the usual file headers, and what license texts grant or begin with.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "This project is licensed under the terms of the MIT license"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("GPL-2.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the 'Software'), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("BSD-3-Clause", "its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the 'Software') to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software"),
    ("Apache-2.0", "'License' shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document."),
    ("GPL-2.0", "The licenses for most software are designed to take away your freedom to share and change it. By contrast, the GNU General Public License is intended to guarantee your freedom to share and change free software"),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works. The licenses for most software and other practical works are designed to take away your freedom to share and change the works."),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below."),
)

SHINGLE = 5
#: Chance that no band finds a notice whose window is full of shingles of other notices.
MISSED = 1e-6


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; signs outside of ASCII count as letters."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-/:-@\[-`{-\x7f]+")


def shingles(text: Column) -> Column:
    """Hashes of every five words in a row, in order; none for fewer words."""

    def of(found: Column) -> Column:
        last = F.size(found) - SHINGLE
        places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(SHINGLE))))

    return once(words(text), of)


def bands(kept: Column, count: int) -> Column:
    """The smallest of each of ``count`` hashes over a set of shingles."""

    def smallest(band: int) -> Column:
        return F.array_min(F.transform(kept, lambda x: F.xxhash64(x, F.lit(band))))

    return F.array(*map(smallest, range(count)))


def band_count(notices: DataFrame, percent: int) -> int:
    """Bands that find ``percent`` of any notice in a full window, but for a chance of ``MISSED``."""
    common = F.ceil(F.size("wanted") * percent / 100)
    least = notices.where(F.size("wanted") > 0).agg(F.min(common / (2 * F.col("stride") + F.size("wanted") - common))).first()[0]
    return math.ceil(math.log(MISSED) / math.log1p(-least)) if least else 1


def notice_table(spark: SparkSession, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """Notices with their distinct shingles and the stride of their windows; those of fewer than five words have none and match nothing."""
    rows = spark.createDataFrame(list(notices), "license string, notice string")
    rows = rows.withColumn("wanted", shingles(F.trim("notice")))
    return rows.select("license", "notice", F.array_distinct("wanted").alias("wanted"), F.expr("size(wanted) + size(wanted) div 4").alias("stride"))


def scan_licenses(documents: DataFrame, notices: DataFrame, percent: int = 75) -> DataFrame:
    """Notices found in ``documents(doc_id, text)``: ``doc_id, license, notice, word, percent``.

    ``word`` is the first word of the window that contains most of the notice,
    and ``percent`` the share of the notice's shingles there. Null, empty and short
    texts hold none. A document that is given twice is found once.
    """
    known = [x.shingle for x in notices.select(F.explode("wanted").alias("shingle")).distinct().collect()]  # of the notices only

    def hits_of(found: Column) -> Column:
        numbered = F.transform(found, lambda x, i: F.struct(i.alias("at"), x.alias("shingle")))
        some = F.arrays_overlap(found, F.array(*map(F.lit, known)))
        return F.when(some, F.filter(numbered, lambda x: x.shingle.isin(known)))

    count = band_count(notices, percent)
    hits = documents.select("doc_id", F.explode(once(shingles(F.col("text")), hits_of)).alias("hit"))
    # Window w covers the shingles from w * stride on, two strides long.
    strides = notices.select(F.explode("wanted").alias("shingle"), "stride").distinct()
    place = F.expr("at div stride")
    windows = hits.select("doc_id", "hit.*").join(F.broadcast(strides), "shingle")
    windows = windows.select("doc_id", "stride", F.explode(F.array(place - 1, place)).alias("window"), "shingle")
    windows = windows.groupBy("doc_id", "stride", "window").agg(F.collect_set("shingle").alias("kept"))  # at most two strides of shingles
    keyed = windows.select("*", F.posexplode(bands(F.col("kept"), count)).alias("band", "key"))
    templates = notices.where(F.size("wanted") > 0).select("license", "notice", "wanted", "stride", F.posexplode(bands(F.col("wanted"), count)).alias("band", "key"))
    common = F.array_intersect("kept", "wanted")
    share = F.size(common) * 100 / F.size("wanted")
    found = keyed.join(F.broadcast(templates), ["stride", "band", "key"]).select("doc_id", "license", "notice", (F.col("window") * F.col("stride")).alias("word"), common.alias("common"), share.alias("percent"))
    best = F.max(F.struct("percent", (-F.col("word")).alias("before"), "common"))
    found = found.where(F.col("percent") >= percent).groupBy("doc_id", "license", "notice").agg(best.alias("best"))

    # Versions of a license differ in a word or two: what another notice has whole counts for that one alone.
    def closer(x: Column) -> Callable[[Column], Column]:
        return lambda y: (y.best.percent > x.best.percent) & (F.size(F.array_except(x.best.common, y.best.common)) == 0)

    found = found.groupBy("doc_id").agg(F.collect_list(F.struct("license", "notice", "best")).alias("all"))  # one of each notice at most
    found = found.select("doc_id", F.explode(F.filter("all", lambda x: ~F.exists("all", closer(x)))).alias("x"))
    word = F.greatest(F.lit(0), -F.col("x.best.before"))
    return found.select("doc_id", "x.license", "x.notice", word.alias("word"), F.col("x.best.percent").alias("percent"))
