"""Find license notices in texts by MinHash over overlapping windows.

A notice is known by its pairs of neighbouring words, with A-Z taken as a-z and
without the punctuation around words; signs that stand alone, as at the start of
comment lines, are passed over. Pairs that a template has twice are left out, so
each pair has one place in it.

In a document only the pairs of a template count, and only templates of which it
has at least four fifths of the pairs. Where their places fall back by half the
template, another notice begins. Each pair opens a window that ends there, or
after twice the template's length. The least value of the window's pairs under
each of 16 hash functions is a band of its own; the window is compared with the
template when they share one, which windows with four fifths of the pairs miss
with a probability of 0.2^16 = 7e-12. Of the windows of one notice the best is
reported if it has at least four fifths of the template's pairs.

A license's full text is known by its title or opening sentence.

All steps are built-in functions within one row, so nothing is shuffled.

Edge cases: a null or blank text has no notices. Repeated rows are reported as
often as they occur, and an empty table gives an empty result. Only doc_id and
text are read.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Windows are twice as long as their template, and so many words at least.
MIN_WINDOW_WORDS = 24
HASHES = 16
MIN_PERCENT = 80
#: Signs that are no part of a word at its start or end.
PUNCTUATION = string.punctuation + "\u201c\u201d\u201e\u2018\u2019\u00ab\u00bb\u2013\u2014\u2026\u2022\u00b7"

#: Usual notices by SPDX identifier or, without one, by a name of their own.
TEMPLATES = [
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0."),
    ("all-rights-reserved", "All rights reserved."),
    ("MIT", "under the MIT License"),
    ("MIT", "under the terms of the MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "MIT License Copyright (c)"),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("Apache-2.0", "under the Apache 2.0 License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("ISC", "under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "under the Mozilla Public License 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-SA-4.0", "under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]

#: Licenses of the GNU family: identifier, name, version, and the date in the title of the full text.
GNU = [
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
]
TEMPLATES += [(license_id, text) for license_id, name, version, date in GNU for text in (
    f"you can redistribute it and/or modify it under the terms of the {name} as published by "
    f"the Free Software Foundation, either version {version} of the License",
    f"under the {name} v{version}",
    f"{name} Version {version}, {date}",
)]
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({t[0] for t in TEMPLATES} - {"all-rights-reserved"})]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """The body with the value computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _pairs(text: str) -> Column:
    """Each pair of neighbouring words in order: the first one's number and the pair's hash."""
    words = F.transform(F.split(F.ltrim(F.lower(text), F.lit(" \t\n\v\f\r")), r"[\x20\x09-\x0D]+"), lambda w, i: F.struct(
        i.alias("at"), F.btrim(w, F.lit(PUNCTUATION)).alias("word")))
    hashes = F.transform(F.filter(words, lambda w: w["word"] != ""), lambda w: F.struct(w["at"], F.xxhash64(w["word"]).alias("hash")))
    return _let(hashes, lambda h: F.zip_with(h, F.slice(h, 2, F.greatest(F.size(h), F.lit(1))), lambda a, b: F.struct(
        a["at"], F.when(b.isNotNull(), F.xxhash64(a["hash"], b["hash"])).alias("pair"))))


def _bands(pairs: Column) -> Column:
    """The least value of the pairs under each hash function, with the function's number."""
    return F.transform(F.sequence(F.lit(1), F.lit(HASHES)), lambda k: F.xxhash64(k, F.array_min(
        F.transform(pairs, lambda p: F.xxhash64(p, k)))))


def _enough(common: Column, template: Column) -> Column:
    return 100 * common >= MIN_PERCENT * F.size(template["pairs"])


def _numbered(hits: Column, template: Column) -> Column:
    """The template's pairs in a document, with the number of the notice to which each may belong."""
    places = F.filter(F.transform(hits, lambda h: F.struct(
        h["at"], h["pair"], F.array_position(template["pairs"], h["pair"]).cast("int").alias("place"))), lambda h: h["place"] > 0)

    def add(state: Column, hit: Column) -> Column:
        again = 2 * (state["top"] - hit["place"]) >= F.size(template["pairs"]) - 1
        notice = state["notice"] + again.cast("int")
        return F.struct(
            notice.alias("notice"), F.when(again, hit["place"]).otherwise(F.greatest(state["top"], hit["place"])).alias("top"),
            F.concat(state["hits"], F.array(F.struct(hit["at"], hit["pair"], notice.alias("notice")))).alias("hits"))

    start = F.struct(F.lit(0).alias("notice"), F.lit(-1_000_000).alias("top"),
                     F.array().cast("array<struct<at:int,pair:bigint,notice:int>>").alias("hits"))
    return F.aggregate(places, start, add, lambda state: state["hits"])


def _notices(hits: Column, template: Column) -> Column:
    """The best window of each notice of one template."""
    reach = template["reach"]

    def window(own: Column, first: Column, i: Column) -> Column:
        near = F.filter(F.slice(own, i + 1, reach), lambda h: (h["notice"] == first["notice"]) & (h["at"] < first["at"] + reach))
        return F.struct(first["at"], first["notice"], F.array_distinct(F.transform(near, lambda h: h["pair"])).alias("pairs"))

    windows = _let(_numbered(hits, template), lambda own: F.transform(own, lambda first, i: window(own, first, i)))
    alike = F.filter(windows, lambda w: _enough(F.size(w["pairs"]), template) & F.arrays_overlap(_bands(w["pairs"]), template["bands"]))
    found = F.transform(alike, lambda w: F.struct(
        w["notice"], F.floor(100 * F.size(w["pairs"]) / F.size(template["pairs"])).cast("int").alias("percent"),
        F.size(template["pairs"]).alias("pairs"), w["at"].alias("first_word"),
        (w["at"] + template["words"]).alias("end"), template["license"].alias("license")))
    rank = lambda c: F.struct(c["percent"], c["first_word"])
    return _let(found, lambda all_found: F.filter(all_found, lambda c, i: ~F.exists(
        F.slice(all_found, F.greatest(i + 1 - reach, F.lit(1)), 2 * reach + 1),
        lambda o: (o["notice"] == c["notice"]) & (rank(o) > rank(c)))))


def _without_overlaps(found: Column) -> Column:
    """From the best match down, those that share no words with one already taken."""
    ranked = F.reverse(F.array_sort(F.transform(found, lambda c: F.struct(
        c["percent"], c["pairs"], c["first_word"], c["end"], c["license"]))))
    none = F.array().cast("array<struct<percent:int,pairs:int,first_word:int,end:int,license:string>>")
    return F.aggregate(ranked, none, lambda taken, c: F.when(
        F.exists(taken, lambda o: (o["first_word"] < c["end"]) & (c["first_word"] < o["end"])), taken).otherwise(F.concat(taken, F.array(c))))


def find_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, license, first_word and percent of each notice.

    first_word counts from 0; percent is the share of the template's pairs found.
    Of templates that match the same words, the one that matches best is reported.
    """
    templates = docs.sparkSession.createDataFrame(TEMPLATES, "license string, text string")
    pairs = F.transform(_pairs("text"), lambda p: p["pair"])
    single = _let(F.filter(pairs, lambda p: p.isNotNull()), lambda all_pairs: F.filter(
        all_pairs, lambda p: F.size(F.filter(all_pairs, lambda o: o == p)) == 1))
    known = templates.select("license", F.size(pairs).alias("words"), single.alias("pairs")).withColumn("bands", _bands(F.col("pairs"))).collect()
    array = lambda values: F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
    literal = F.array(*[F.struct(
        F.lit(t.license).alias("license"), F.lit(t.words).alias("words"), F.lit(max(MIN_WINDOW_WORDS, 2 * t.words)).alias("reach"),
        array(t.pairs).alias("pairs"), array(t.bands).alias("bands")) for t in known])
    relevant = sorted({p for t in known for p in t.pairs})

    def found(hits: Column) -> Column:
        likely = _let(F.array_distinct(F.transform(hits, lambda h: h["pair"])), lambda present: F.filter(
            literal, lambda t: _enough(F.size(F.array_intersect(t["pairs"], present)), t)))
        return _without_overlaps(F.flatten(F.transform(likely, lambda t: _notices(hits, t))))

    # Hits are bound inside one expression, as the optimizer would otherwise compute them anew for every template.
    hits = F.filter(_pairs("text"), lambda p: p["pair"].isin(relevant))
    notices = _let(hits, lambda h: F.when(F.size(h) > 0, found(h)))
    return docs.select("doc_id", F.inline(notices)).select("doc_id", "license", "first_word", "percent")
