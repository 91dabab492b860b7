"""Licence notices: every planted notice is found, with its place, and nothing else."""

import random
import re

from claimsight.llm import jobs, licenses


def test_planted_and_reworded_notices(spark):
    rng = random.Random(2)
    filler = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    rows = []
    for i in range(300):
        name, notice = licenses.NOTICES[i % len(licenses.NOTICES)]
        before = rng.randint(0, 80)
        words = notice.split()
        if len(words) > 25:
            words[rng.choice([0, 1, -1, -2])] = "changed"
        rows.append((f"{filler(before)} {' '.join(words).upper() if i % 3 else ' '.join(words)} {filler(rng.randint(0, 60))}", name, before))
    docs = spark.createDataFrame(rows, "text string, licenses string, before int")
    found = licenses.find(docs).collect()
    for r, (_, name, before) in zip(found, rows):
        assert [x.license for x in r.licenses] == [name], r.text
        assert before <= r.licenses[0].start <= before + 2


def test_related_licences_are_told_apart(spark):
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
              "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    rows = [(header.format("General Public License", "2"), ["GPL-2.0"]),
            (header.format("General Public License", "3"), ["GPL-3.0"]),
            (header.format("General Public License", "1"), []),
            (header.format("Library General Public License", "2"), ["LGPL-2.0"]),
            (header.format("Lesser General Public License", "2.1"), ["LGPL-2.1"]),
            (header.format("Lesser General Public License", "3"), ["LGPL-3.0"]),
            (header.format("Affero General Public License", "3"), ["AGPL-3.0"]),
            ("It is licensed under the GNU Lesser General Public License, version 2.1.", ["LGPL-2.1"]),
            ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.", [])]
    docs = spark.createDataFrame(rows, "text string, expected array<string>")
    for r in licenses.find(docs).collect():
        assert [x.license for x in r.licenses] == r.expected, r.text


def test_added_clause_makes_another_licence(spark):
    two = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
           "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice.")
    third = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission.")
    docs = spark.createDataFrame([(two, ["BSD-2-Clause"]), (f"{two} {third}", ["BSD-3-Clause"]),
                                  (f"{two} And: {two} {third}", ["BSD-2-Clause", "BSD-3-Clause"])], "text string, expected array<string>")
    for r in licenses.find(docs).collect():
        assert [x.license for x in r.licenses] == r.expected
        assert r.licenses[0].start == 0


def test_notices_with_added_words_are_found_wherever_they_stand(spark):
    rows = []
    for name, notice in licenses.NOTICES:
        words = re.findall("[A-Za-z0-9]+", notice)
        if len(words) >= 24:
            # In the middle, but not between the words that name the licence.
            middle = next(i for i in range(len(words) // 2, 0, -1) if not {"GNU", "General", "Public"} & {*words[i - 1:i + 1]})
            for added in 0, 5, 8, len(words) // 2 - 2:
                whole = [*words[:middle], *(f"added{i}" for i in range(added)), *words[middle:]]
                rows += [(" ".join([*(f"w{i}" for i in range(before)), *whole, "end", *whole]), name, before, len(whole)) for before in range(12)]
    text, name, before, n = rows[-1]
    rows.append((" ".join(f"w{i}" for i in range(licenses.PIECE - 9 - before)) + " " + text, name, licenses.PIECE - 9, n))
    docs = spark.createDataFrame(rows, "text string, name string, before int, n int")
    for r in licenses.find(docs).collect():
        assert [(x.license, x.start, x.end) for x in r.licenses] == [
            (r.name, a, a + r.n) for a in (r.before, r.before + r.n + 1)], r.text[-600:]


def test_odd_rows(spark):
    texts = [None, "", "MIT", "the license of the software is not stated here", "Licensed under the MIT License. " * 200]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [len(r.licenses) for r in licenses.find(docs).collect()] == [0, 0, 0, 0, 200]
    assert licenses.find(docs.limit(0)).count() == 0


def test_tables(spark, medium_dir):
    texts = dict(spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text").collect())
    short = {n: " ".join(re.findall("[a-z0-9]+", t.lower())) for n, t in licenses.NOTICES if len(t) < 60}
    rows = {r.doc_id: set(r.license_ids) for r in jobs.license_notices(spark, medium_dir).collect()}
    plain = {d: " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())) for d, t in texts.items()}
    assert any(rows.values()) and len(rows) == len(texts)
    for d, text in plain.items():
        assert {n for n, notice in short.items() if f" {notice} " in f" {text} "} <= rows[d]
        assert bool(rows[d]) <= ("licens" in text or "permi" in text)
