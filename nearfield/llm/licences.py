"""Recognising licence texts and notices by their sentences.

A text is split into sentences, each is normalised to lower-case words, and
known ones are replaced by identifiers.  Ordered rules then name a licence
where their identifiers follow one another.  Everything is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known licence sentences by identifier, as lower-case words.
SENTENCES = {
    "mit-notice": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction including "
                 "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                 "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                 "the following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee "
                 "is hereby granted provided that the above copyright notice and this permission notice appear in "
                 "all copies",
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-header": "licensed under the apache license version 2 0 the license",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and "
                  "the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions "
                  "and the following disclaimer in the documentation and or other materials provided with the "
                  "distribution",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display the "
                       "following acknowledgement",
    # The words before these name the holder, so they differ from text to text.
    "bsd-names": "used to endorse or promote products derived from this software without specific prior written "
                 "permission",
    "gpl3-notice": "licensed under the gnu general public license version 3",
    "gpl3-grant": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                  "general public license as published by the free software foundation either version 3 of the "
                  "license or at your option any later version",
    "cc-by-nc-notice": "licensed under cc by nc 4 0",
    "cc-by-sa-notice": "licensed under cc by sa 4 0",
    "cc-by-notice": "licensed under cc by 4 0",
}

#: Licences by the identifiers that follow one another in them; longer rules come first and use up what they match.
RULES = (
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-condition")),
    ("Apache-2.0", ("apache-header", "apache-compliance")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-licensed",)),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-header",)),
    ("Apache-2.0", ("apache-notice",)),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("GPL-3.0-or-later", ("gpl3-grant",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
)


def sentence_ids(text: Column, sentences: dict[str, str] = SENTENCES) -> Column:
    """Identifiers of the known sentences in a text, in their order.

    A sentence ends with a stop mark before white space, with the text, or
    where the first words of a known sentence follow (unless these also occur
    within one).  Marks, case, and line breaks within it don't matter.
    """
    phrases = sorted({" ".join(s.split()[:3]) for s in sentences.values()})
    pattern = lambda some: "|".join(p.replace(" ", r"\W+") for p in some)
    openers = pattern(phrases)
    cuts = pattern(p for p in phrases if not any(f" {p}" in s for s in sentences.values()))
    # A list number or mark may stand before the sentence.
    # Possessive: a group that may be tried again takes stack for every character, and long texts overflow it.
    marks = r"(?:\W++|\d++[.)])"
    starts = rf"(?i)^{marks}*+(?:{openers})\b"
    pieces = F.split(text, rf"(?<=[.!?:])\s+|(?<!\s)\s++(?=(?i:{cuts})\b)")
    candidates = F.filter(pieces, lambda s: s.rlike(starts))
    words = lambda s: F.trim(F.regexp_replace(F.lower(F.regexp_replace(s, f"^{marks}++", "")), "[^a-z0-9]+", " "))
    known = F.create_map(*[F.lit(x) for i, s in sentences.items() for x in (s, i)])
    return F.filter(F.transform(candidates, lambda s: F.try_element_at(known, words(s))), lambda i: i.isNotNull())


def licences_of(ids: Column, rules=RULES) -> Column:
    """Names of the licences whose identifiers follow one another in ``ids``, each once."""
    table = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(f" {'  '.join(seq)} ").alias("seq"))
                      for name, seq in rules])
    start = F.struct(F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" ")).alias("rest"),
                     F.array().cast("array<string>").alias("names"))
    matched = F.aggregate(
        table, start,
        lambda done, rule: F.when(
            F.contains(done["rest"], rule["seq"]),
            F.struct(F.replace(done["rest"], rule["seq"], F.lit(" | ")).alias("rest"),
                     F.array_union(done["names"], F.array(rule["name"])).alias("names"))).otherwise(done),
        lambda done: done["names"])
    return F.when(F.size(ids) > 0, matched).otherwise(F.array().cast("array<string>"))


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``sentence_ids`` and ``licences`` (arrays of text, replaced if they exist).

    Both are empty for null texts and texts without a known licence sentence.
    Rows are judged one by one, so repeated rows get equal results.
    """
    ids = F.coalesce(sentence_ids(F.col(text)), F.array().cast("array<string>"))
    return docs.withColumn("sentence_ids", ids).withColumn("licences", licences_of(F.col("sentence_ids")))
