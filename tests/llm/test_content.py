"""Languages, neighbours, licences and page text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import identify_language
from tests.conftest import tables
from tests.llm.rows import documents
from wavelake.llm import jobs
from wavelake.llm.html_text import Layout, visible_text
from wavelake.llm.language import fit_languages, keep_identified, language
from wavelake.llm.licences import RULES, SENTENCES, document_licences
from wavelake.llm.neighbours import index_vectors, nearest


def test_held_out_documents_get_their_language(spark):
    folder = tables("sf0.01")
    labelled = jobs.documents(spark, folder).select("doc_id", "lang")
    found = jobs.document_languages(spark, folder).filter("held_out").join(labelled, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_spans_of_a_mixed_text(spark):
    rows = [("the cat and the dog with that", "en")] * 3 + [("der hund und die katze mit dem", "de")] * 3
    rows += [("кошка и собака", "ru")]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    text = "the cat and the dog with that " * 4 + "der hund und die katze mit dem " * 4
    assert [name for *_, name in model.value.spans(text)] == ["en", "de"]
    assert model.value.spans("собака")[0][2] == "ru"


def test_texts_without_letters_have_no_language(spark):
    docs = documents(spark)
    model = fit_languages(docs)
    found = {r["doc_id"]: r["f"]["lang"] for r in docs.select("doc_id", language("text", model).alias("f")).collect()}
    assert {i for i, name in found.items() if name == "und"} == {0, 1, 2, 3}
    assert keep_identified(docs, model).count() == docs.count() - 4
    assert keep_identified(docs, fit_languages(docs.limit(0))).count() == 0


def test_documents_without_any_label_stay_if_they_have_letters(spark):
    docs = documents(spark)
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    wanted = sorted(r["doc_id"] for r in identify_language(spark, docs, "").collect())
    assert sorted(r["doc_id"] for r in identify_language(spark, unlabelled, "").collect()) == wanted
    assert len(wanted) == docs.count() - 4


def test_neighbours_reach_nine_tenths_of_the_nearest(spark):
    pick = np.random.default_rng(3)
    vectors = pick.normal(size=(3000, 16)) * pick.uniform(0.5, 2, size=(3000, 1))
    vectors[100:400] = vectors[100]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in sorted(nearest(frame, F.col("vec_id") % 20 == 0, 10).collect(), key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for query in range(0, 3000, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len({i for i, _ in found[query]} & set(np.lexsort((np.arange(3000), -scores))[:10].tolist()))
        assert np.allclose([s for _, s in found[query]], [scores[i] for i, _ in found[query]])
    assert hits >= 0.9 * 10 * 150
    assert nearest(frame.limit(0), F.lit(True), 10).count() == 0


def test_twice_the_vectors_do_not_mean_twice_the_shards_to_search(spark, tmp_path):
    vectors = spark.range(10000).select("id", F.array(F.sin("id"), F.cos("id"), F.sin(F.col("id") * 7)).alias("vector"))
    half = index_vectors(vectors.filter("id < 5000"), f"{tmp_path}/half")
    assert index_vectors(vectors, f"{tmp_path}/whole") == half
    assert spark.read.parquet(f"{tmp_path}/whole").count() == half


def test_licences_by_sentence_runs(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated\n"
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation\n"
           "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and\n"
           "to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\n"
           "The above copyright notice and this permission notice shall be included in all copies or substantial portions of\n"
           "the Software.")
    rows = [(1, mit), (2, "No end\nLicensed under the Apache License, Version 2.0.\nAll rights reserved."), (3, None), (4, "licence")]
    found = document_licences(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(1, "MIT", 1), (2, "Apache-2.0", 1), (2, "all-rights-reserved", 1)}


def test_every_rule_finds_its_own_notice(spark):
    wording = dict(SENTENCES)
    notices = [(licence, " ".join(wording[known] for known in run)) for licence, run in RULES]
    notices += [
        ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify\n"
         "it under the terms of the GNU General Public License as published by\n"
         "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.\n"),
        ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or\n"
         "modify it under the terms of the GNU General Public License\nas published by the Free Software Foundation; "
         "either version 2\nof the License, or (at your option) any later version.\n"),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\n"
         "License, v. 2.0. If a copy of the MPL was not distributed with this\n"
         "file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ]
    rows = [(i, text) for i, (_, text) in enumerate(notices)]
    found = document_licences(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(i, licence, 1) for i, (licence, _) in enumerate(notices)]


def test_page_layout(spark):
    show = lambda html: Layout().page(html)
    assert show("<p>One<p>Two <b>bold</b>  x<ul><li>a<li>b</ul>tail") == "One\n\nTwo bold x\n\n- a\n- b\n\ntail"
    assert show("<ol><li>x<li>y<br>z</ol>") == "1. x\n2. y\n   z"
    assert show("<table><tr><th>Name<th>Qty<tr><td>Apple<td>3</table>") == "Name   Qty\nApple  3"
    assert show("<div hidden>a</div><p style='display: none'>b</p><script>'<p>'</script>c &amp; d") == "c & d"
    assert show("<div>" * 3000 + "deep") == "deep"
    rows = spark.createDataFrame([(None,), ("",), ("</p>x < y",)], "html string")
    assert [r[0] for r in rows.select(visible_text("html")).collect()] == [None, "", "x < y"]


def test_head_ends_where_its_end_tag_is_left_out():
    show = lambda html: Layout().page(html)
    assert show("<html><head><title>T</title><p>Hello") == "Hello"
    assert show("<head><meta charset=utf-8>\n<style>p {}</style>\n Hello <b>you</b>") == "Hello you"
    assert show("<head><title>T</title><img src=a>Hello") == "Hello"
    assert show("<head><title>T</title>\n</head><body>Hello") == "Hello"


def test_choices_and_drawings_show_their_text():
    show = lambda html: Layout().page(html)
    assert show("<p>Size <select><option>Small<option>Large</select> only") == "Size\nSmall\nLarge\nonly"
    assert show("<select><optgroup label=x><option>A</option><optgroup><option>B</select>") == "A\nB"
    drawing = "<svg><title>t</title><defs><text>d</text></defs><desc/><path d='M0'/><text>One</text><text>Two</text></svg>"
    assert show(f"<p>See {drawing} here") == "See\nOne\nTwo\nhere"
    assert show("<div><svg/>after</div>") == "after"
