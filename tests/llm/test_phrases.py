"""License statements and shared passages in small made-up texts."""

import os
import random
import re

from palletwise.llm import licenses, passages, storage

CASES = {
    None: "", "": "", "...": "", "Licensed under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0. ok": "apache-2", "under CC BY-NC 4.0.": "cc-by-nc", "CC-BY-NC-SA 4.0 cc by nc": "cc-by-nc,cc-by-nc-sa",
    "released under the GNU General Public License, version 3.": "gpl-3", "GNU Lesser General Public License v2.1": "lgpl-2.1",
    "the BSD 3-clause license": "bsd-3", "no statement here": "", "under the MIT license UNDER the mit license x": "mit",
    "SPDX-License-Identifier: MPL-2.0": "mpl-2", "Ünder the mıt license": "",
}


def plain(text):
    found = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(found))
            if found[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in hits]
    return len(found), len(hits), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in hits}))


def test_licenses(spark):
    assert len(licenses.rules()) > 200
    docs = storage.read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).select("doc_id", "text")
    odd = spark.createDataFrame([(5000 + i if i else None, t) for i, t in enumerate(CASES)], docs.schema)
    every = docs.unionByName(odd).selectExpr("*", "'x' as labels")
    got = {r.doc_id: r for r in licenses.found(every).collect()}
    for r in every.collect():
        g = got[r.doc_id]
        assert (g.n_words, g.n_base, g.first_word, g.last_word, g.base_labels) == plain(r.text), r.text[:200]
        assert set(g.base_labels.split(",")) <= {*g.labels.split(","), ""} and 0 <= g.score <= 1
    for i, labels in enumerate(CASES.values()):
        told = got[5000 + i if i else None].labels
        assert set(labels.split(",")) <= set(told.split(",")) and bool(labels) == bool(told), (list(CASES)[i], told)
    assert licenses.found(docs.limit(0)).collect() == []


def test_shared_passages_leave_one_copy(spark):
    rng = random.Random(9)
    line = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(8))
    shared = [line() for _ in range(30)]
    texts = [[line() for _ in range(rng.randint(0, 9))] + (shared if i % 3 == 0 else []) + [line() for _ in range(5)] for i in range(30)]
    rows = [(i, "\n".join(t)) for i, t in enumerate(texts)] + [(None, None), (90, ""), (91, "\n\n"), (92, "x\ny"), (93, "x\ny"), (93, "x\ny")]
    got = passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert by_id[None].text is None and by_id[90].text == "" and by_id[91].text == "\n\n"
    for i, own in enumerate(texts):
        left = by_id[i].text.split("\n")
        assert by_id[i].n_lines == len(own) and by_id[i].n_removed == len(own) - len(left)
        assert [x for x in own if x not in shared] == [x for x in left if x not in shared]
        assert i % 3 or i == 0 or sum(x in shared for x in left) < 12
    assert by_id[0].n_removed == 0
    assert passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_licenses_are_found_anywhere_in_a_text(spark):
    many = "This file is licensed under the MIT license and the documentation that comes with it is under the GNU Free Documentation license."
    cases = {"Released under the GPL version 3.": "gpl-3", many: "gfdl,mit", "The Expat License": "mit",
             "Zlib license, ISC license, " * 40 + "Boost Software License 1.0": "bsl-1,isc,zlib",
             "Code: GPLv3.": "gpl-3", "under the GPL-3.0 license": "gpl-3", "the MIT license and GPL version 2": "gpl-2,mit",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
             "Redistribution and use in source and binary forms, with or without modification, are permitted. Neither the name of the owner nor the names "
             "of its contributors may be used to endorse or promote products derived from this software": "bsd,bsd-3",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
             "the Free Software Foundation, either version 3 of the License": "gpl-3",
             # the matches share "license": both stay
             "released under the MIT license apache 2.0": "apache-2,mit",
             "a general rule, free and open to common use": "", "MIT license, " * 20_000: "mit"}
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    assert [r.labels for r in licenses.found(docs).orderBy("doc_id").collect()] == list(cases.values())


def left_of(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    return [r.text for r in passages.without_repeats(rows).orderBy("doc_id").collect()]


def test_short_passages_and_long_lines_are_found_between_any_neighbours(spark):
    long, pair = " ".join("ab" for _ in range(50)), "one line\nand its neighbour"
    texts = [f"before {i}\n{part}\nafter {i}" for part in (long, pair) for i in range(40)]
    left = left_of(spark, texts)
    assert left == [t if i % 40 == 0 else f"before {i % 40}\nafter {i % 40}" for i, t in enumerate(texts)]
    assert left_of(spark, ["la\nla\nla", "la", "x\nla\ny"]) == ["la\nla\nla", "la", "x\nla\ny"]


def test_equal_texts_are_treated_alike_whatever_text_is_read_before_them(spark):
    shared = "\n".join(f"line {k} of a text that is repeated" for k in range(6))
    texts = [t for i in range(30) for t in (f"another text, number {i}", shared)]
    assert left_of(spark, texts)[1::2] == [shared] + [""] * 29


def test_variants_in_case_and_blank_lines_have_first_occurrences_of_their_own(spark):
    lines = [f"Line {k} of a text with variants" for k in range(6)]
    variants = ["\n".join(lines), "\n".join(lines).lower(), "\n\n".join(lines)]
    assert left_of(spark, variants * 3) == variants + [""] * 6
