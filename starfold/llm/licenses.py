"""Find licences in documents with a positional index of rare words.

Each entry of the index is a licence wording with a mandatory key phrase. Of the phrase's
words the one in the fewest documents is its look-up word. Where a document has that word, the
entry's position is known from the word's place, the phrase is verified word by word there, and
the rest of the wording is compared by relative position, weighted by rarity.

Everything is built-in column functions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Plain phrases that name a licence: label, phrase.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))

#: Licence wordings: label, words, key phrase within them, and words that make it another licence when they follow the phrase.
WORDINGS = (
    ("agpl", "it under the terms of the gnu affero general public license as published by the free software foundation", "gnu affero general public license", ""),
    ("apache", "licensed under the apache license version 2 0", "the apache license version", ""),
    ("apache", "you may not use this file except in compliance with the license", "use this file except in compliance with the license", ""),
    ("apache", "distributed under the license is distributed on an as is basis without warranties or conditions of any kind", "on an as is basis without warranties or conditions", ""),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
     "redistribution and use in source and binary forms", ""),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
     "redistributions of source code must retain the above copyright notice", ""),
    ("cc by", "this work is licensed under cc by", "licensed under cc by", "nc nd sa"),
    ("cc by", "this work is licensed under a creative commons attribution", "creative commons attribution", "noncommercial noderivatives noderivs sharealike"),
    ("cc by-nc", "this work is licensed under cc by nc", "licensed under cc by nc", "nd sa"),
    ("cc by-nc", "this work is licensed under a creative commons attribution noncommercial", "creative commons attribution noncommercial", "noderivatives noderivs sharealike"),
    ("cc by-nc-nd", "this work is licensed under cc by nc nd", "licensed under cc by nc nd", ""),
    ("cc by-nc-nd", "this work is licensed under a creative commons attribution noncommercial noderivatives", "creative commons attribution noncommercial noderivatives", ""),
    ("cc by-nc-sa", "this work is licensed under cc by nc sa", "licensed under cc by nc sa", ""),
    ("cc by-nc-sa", "this work is licensed under a creative commons attribution noncommercial sharealike", "creative commons attribution noncommercial sharealike", ""),
    ("cc by-nd", "this work is licensed under cc by nd", "licensed under cc by nd", ""),
    ("cc by-nd", "this work is licensed under a creative commons attribution noderivatives", "creative commons attribution noderivatives", ""),
    ("cc by-sa", "this work is licensed under cc by sa", "licensed under cc by sa", ""),
    ("cc by-sa", "this work is licensed under a creative commons attribution sharealike", "creative commons attribution sharealike", ""),
    ("gpl", "it under the terms of the gnu general public license as published by the free software foundation", "gnu general public license", ""),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     "permission to use copy modify and or distribute this software", ""),
    ("lgpl", "it under the terms of the gnu lesser general public license as published by the free software foundation", "gnu lesser general public license", ""),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
     "permission is hereby granted free of charge to any person obtaining a copy", ""),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
     "this permission notice shall be included in all copies", ""),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license", ""),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software released into the public domain", ""),
)

_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of characters beyond ASCII, in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _BREAK), lambda w: w != "")


def document_frequency(docs: DataFrame, text_col: str = "text") -> dict[str, int]:
    """In how many documents each word of the key phrases stands."""
    words = sorted({w for phrase in [*[p for _, p in PHRASES], *[p for *_, p, _ in WORDINGS]] for w in phrase.split()})
    found = docs.select(F.explode(F.array_intersect(_words(F.col(text_col)), F.array(*map(F.lit, words)))).alias("word"))
    return dict.fromkeys(words, 0) | {r.word: r["count"] for r in found.groupBy("word").count().collect()}


def _index(frequency: dict[str, int]) -> list[tuple]:
    """Per entry: look-up word, its place, label, words, weights, start and words of the key phrase, whether it is a plain phrase, and what must not follow."""
    total = max(frequency.values(), default=0) + 1
    weight = lambda w: log((total + 1) / (frequency.get(w, 0) + 1)) + 1
    out = []
    for label, wording, phrase, other in [*[(a, b, b, "") for a, b in PHRASES], *WORDINGS]:
        words, key = wording.split(), phrase.split()
        start = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        rare = min(range(len(key)), key=lambda i: (frequency.get(key[i], 0), i))
        out.append((key[rare], start + rare, label, words, [weight(w) for w in words], start, key, wording == phrase, other.split()))
    return out


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_words``, places of plain phrases (``n_base``, ``first_word``, ``last_word``, ``base_labels``),
    all ``labels`` and ``score``, the best share of a wording found (0 without a licence).

    A null text has no words. Repeated rows are scanned each; other columns are ignored.
    """
    index = _index(document_frequency(docs, text_col))
    entry = lambda e: F.struct(F.lit(e[1]).alias("at"), F.lit(e[2]).alias("label"), F.array(*map(F.lit, e[3])).alias("words"),
                               F.array(*map(F.lit, e[4])).alias("weights"), F.lit(e[5]).alias("start"), F.array(*map(F.lit, e[6])).alias("phrase"),
                               F.lit(e[7]).alias("plain"), F.array(*map(F.lit, e[8])).cast("array<string>").alias("other"))
    rare = sorted({e[0] for e in index})
    postings = F.create_map(*[x for w in rare for x in (F.lit(w), F.array(*[entry(e) for e in index if e[0] == w]))])

    rows = docs.select(F.col(id_col).alias("doc"), _words(F.col(text_col)).alias("words"))
    hits = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda h: h["word"].isin(rare))
    rows = rows.withColumn("hits", F.when(F.arrays_overlap("words", F.array(*map(F.lit, rare))), hits))

    def place(hit: Column, e: Column) -> Column:
        """Where the entry would begin, if its key phrase stands there; the share of its words that agree."""
        begin = hit["at"] - e["at"]
        at = begin + e["start"]
        there = (at >= 0) & (F.slice(F.col("words"), F.greatest(at, F.lit(0)) + 1, F.size(e["phrase"])) == e["phrase"]) \
            & ~F.coalesce(F.array_contains(e["other"], F.get(F.col("words"), at + F.size(e["phrase"]))), F.lit(False))
        same = F.zip_with(e["weights"], F.transform(e["words"], lambda w, i: F.coalesce(F.when(
            begin + i >= 0, F.get(F.col("words"), begin + i) == w), F.lit(False))), lambda x, ok: F.when(ok, x).otherwise(0.0))
        share = F.aggregate(same, F.lit(0.0), lambda a, x: a + x) / F.aggregate(e["weights"], F.lit(0.0), lambda a, x: a + x)
        return F.when(there, F.struct(at.cast("long").alias("at"), e["label"].alias("label"), e["plain"].alias("plain"), share.alias("share")))

    places = F.filter(F.flatten(F.transform("hits", lambda h: F.transform(F.element_at(postings, h["word"]), lambda e: place(h, e)))),
                      lambda p: p.isNotNull())
    rows = rows.select("doc", F.size("words").cast("long").alias("n_words"), F.coalesce(
        places, F.array().cast("array<struct<at: bigint, label: string, plain: boolean, share: double>>")).alias("places"))
    plain = F.filter("places", lambda p: p["plain"])
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(F.transform(c, lambda p: p["label"]))), ",")
    return rows.select(F.col("doc").alias(id_col), "n_words", F.size(plain).cast("long").alias("n_base"),
                       F.array_min(F.transform(plain, lambda p: p["at"])).alias("first_word"),
                       F.array_max(F.transform(plain, lambda p: p["at"])).alias("last_word"),
                       labels(plain).alias("base_labels"), labels("places").alias("labels"),
                       F.least(F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)), F.lit(1.0)).alias("score"))
