"""Licence statements in documents, recognised sentence by sentence.

Each sentence is normalised (lower case, words only) and looked up among
known licence sentences. What remains of a document is a short sequence
of sentence identifiers, which is matched against ordered rules: a rule is
a run of identifiers that stands for a licence. Where rules overlap, the
earlier one wins, so a full licence text is not also reported as a notice.

Both tables are fixed and small. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Identifier and wording of known licence sentences, each cut wherever SENTENCE_END cuts a document.
SENTENCES = [
    ("mit-grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("mit-notice", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("mit-name", "Released under the MIT License."),
    ("mit-name", "This project is licensed under the MIT License."),
    ("mit-name", "Licensed under the MIT License."),
    ("isc-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("bsd-grant", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("bsd-endorse", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("bsd-name", "Released under the BSD License."),
    ("bsd-name", "Licensed under the BSD License."),
    ("apache-2-name", "Licensed under the Apache License, Version 2.0."),
    ("apache-2-name", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("apache-2-name", "This project is licensed under the Apache License, Version 2.0."),
    ("apache-2-terms", "you may not use this file except in compliance with the License."),
    ("apache-2-copy", "You may obtain a copy of the License at"),
    ("gpl-3-grant", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("gpl-grant", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation;"),
    ("gpl-2-later", "either version 2 of the License, or (at your option) any later version."),
    ("gpl-3-name", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-3-name", "Licensed under the GNU General Public License, version 3."),
    ("gpl-2-name", "This work is licensed under the GNU General Public License, version 2."),
    ("lgpl-3-name", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("mpl-2-name", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-name", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-name", "Licensed under CC BY 4.0."),
    ("cc-by-sa-name", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc-name", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nd-name", "Licensed under CC BY-ND 4.0."),
    ("cc0-name", "Released into the public domain under CC0 1.0."),
    ("reserved", "All rights reserved."),
]

# Licence and the run of sentence identifiers that stands for it, most specific first.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-endorse"]),
    ("Apache-2.0", ["apache-2-name", "apache-2-terms", "apache-2-copy"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-name"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant"]),
    ("BSD", ["bsd-name"]),
    ("Apache-2.0", ["apache-2-name"]),
    ("GPL-3.0-or-later", ["gpl-3-grant"]),
    ("GPL-2.0-or-later", ["gpl-grant", "gpl-2-later"]),
    ("GPL-3.0", ["gpl-3-name"]),
    ("GPL-2.0", ["gpl-2-name"]),
    ("LGPL-3.0", ["lgpl-3-name"]),
    ("MPL-2.0", ["mpl-2-name"]),
    ("CC-BY-4.0", ["cc-by-name"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-name"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-name"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-name"]),
    ("CC0-1.0", ["cc0-name"]),
    ("all-rights-reserved", ["reserved"]),
]

# White space after a mark that ends a sentence or clause, but not within "v. 2.0".
SENTENCE_END = r"(?<=[.;:!?])(?!(?<=\b[vV]\.)\s+\d)\s+"


def normalised(sentence: Column) -> Column:
    """Lower-case words of letters and digits, one space apart."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def known_sentences(spark: SparkSession) -> DataFrame:
    """(sentence, known): normalised licence sentences and their identifiers."""
    rows = spark.createDataFrame(SENTENCES, "known string, sentence string")
    return rows.select(normalised(F.col("sentence")).alias("sentence"), "known").distinct()


def recognised(docs: DataFrame) -> DataFrame:
    """(doc_id, reading, position, known): the known licence sentences of each document.

    A text is read twice: with line breaks as ends of sentences, and with
    line breaks as spaces, for sentences that are wrapped over lines.
    """
    readings = docs.select("doc_id", F.explode(F.array(
        F.struct(F.lit("lines").alias("reading"), F.split("text", SENTENCE_END + r"|\n").alias("sentences")),
        F.struct(F.lit("wrapped").alias("reading"), F.split("text", SENTENCE_END).alias("sentences")),
    )).alias("r"))
    sentences = readings.select(
        "doc_id", "r.reading", F.posexplode("r.sentences").alias("position", "_sentence")
    )
    return sentences.withColumn("sentence", normalised(F.col("_sentence"))).join(
        F.broadcast(known_sentences(docs.sparkSession)), "sentence"
    ).select("doc_id", "reading", "position", "known")


def document_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, licence, statements): the licences each document states, and how often.

    Documents that state none, null and empty texts among them, have no
    row. Reads ``doc_id`` and ``text``; rows that share
    a doc_id are read as one document.
    """
    ordered = F.array_sort(F.collect_list(F.struct("position", "known")))
    sequences = recognised(docs).groupBy("doc_id", "reading").agg(ordered.alias("_found")).select(
        "doc_id", "reading", F.expr("concat(' ', array_join(_found.known, '  '), ' ')").alias("_left")
    )
    # Rules take their runs out of the sequence in order, so later rules see only the rest.
    taken = []
    for i, (licence, run) in enumerate(RULES):
        text = F.lit("".join(f" {known} " for known in run))
        rest = F.replace("_left", text, F.lit(" | "))
        count = ((F.length("_left") - F.length(F.replace("_left", text, F.lit("")))) / F.length(text)).cast("long")
        sequences = sequences.withColumn(f"_rule{i}", count).withColumn("_left", rest)
        taken.append(F.struct(F.lit(licence).alias("licence"), F.col(f"_rule{i}").alias("statements")))
    found = sequences.select("doc_id", "reading", F.inline(F.array(*taken))).filter("statements > 0")
    per_reading = found.groupBy("doc_id", "reading", "licence").agg(F.sum("statements").alias("statements"))
    # A sentence on a line of its own shows in both readings and counts once.
    return per_reading.groupBy("doc_id", "licence").agg(F.max("statements").alias("statements"))
