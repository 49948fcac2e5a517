"""License statements in text, by ordered signature rules.

Rules are signatures of notices and short names, and the usual ways to name a license in a statement. Each rule whose
keyword stands in a text is tried on the whole text, and tells where it matches. A match that lies inside another one says
less about the same words and is dropped, as the short name inside a full notice; of equal ones the stronger rule's stays. Matches
that overlap in part all stay. All of it is native column code over normalised words.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palletwise.llm import storage

#: Exact phrases and their labels. Every place where one stands is counted.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Keyword, name as a pattern over lower-case words, and label. %v stands for a version, "" for none.
LICENSES = [
    ("mit", "mit", "mit", []),
    ("expat", "expat", "mit", []),
    ("apache", "apache(?: software)?", "apache", ["1 0", "1 1", "2 0", "2"]),
    ("affero", "(?:gnu )?affero general public", "agpl", ["1", "3"]),
    ("lesser", "(?:gnu )?lesser general public", "lgpl", ["2", "2 1", "3"]),
    ("general", "(?:gnu )?general public", "gpl", ["1", "2", "3"]),
    ("agpl", "(?:gnu )?agpl", "agpl", ["1", "3"]),
    ("lgpl", "(?:gnu )?lgpl", "lgpl", ["2", "2 1", "3"]),
    ("gpl", "(?:gnu )?gpl", "gpl", ["1", "2", "3"]),
    ("documentation", "gnu free documentation", "gfdl", ["1 1", "1 2", "1 3"]),
    ("bsd", "(?:new |modified |simplified )?bsd", "bsd", ["2 clause", "3 clause", "4 clause"]),
    ("mozilla", "mozilla public", "mpl", ["1 0", "1 1", "2 0"]),
    ("mpl", "mpl", "mpl", ["1 0", "1 1", "2 0"]),
    ("eclipse", "eclipse public", "epl", ["1 0", "2 0"]),
    ("isc", "isc", "isc", []),
    ("boost", "boost software", "bsl", ["1 0"]),
    ("artistic", "(?:perl )?artistic", "artistic", ["1 0", "2 0"]),
    ("zlib", "zlib(?: libpng)?", "zlib", []),
    ("python", "python software foundation", "psf", ["2"]),
    ("unlicense", "unlicense", "unlicense", []),
    ("common", "common development and distribution", "cddl", ["1 0", "1 1"]),
    ("european", "european union public", "eupl", ["1 1", "1 2"]),
    ("database", "open database", "odbl", ["1 0"]),
    ("commons", "open data commons attribution", "odc-by", ["1 0"]),
    ("sil", "sil open font", "ofl", ["1 0", "1 1"]),
    ("microsoft", "microsoft (?:public|reciprocal)", "ms", []),
]
#: Label, keyword, and the signature over lower-case words without punctuation.
SIGNATURES = """
mit        hereby        permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation
bsl-1      hereby        permission is hereby granted free of charge to any person or organization obtaining a copy of the software
isc        permission    permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted
bsd        redistribution redistribution and use in source and binary forms with or without modification are permitted
bsd-3      endorse       neither the names? of .{1,120} (?:may|can) be used to endorse or promote products derived from this software
bsd-4      advertising   all advertising materials mentioning features or use of this software must display the following acknowledge?ment
apache-2   apache        licensed under the apache license version 2 0 the license you may not use this file except in compliance
apache-1.1 apache        this product includes software developed by the apache software foundation
gpl-1      general       (?:gnu )?general public license as published by the free software foundation (?:either )?version 1
gpl-2      general       (?:gnu )?general public license as published by the free software foundation (?:either )?version 2
gpl-3      general       (?:gnu )?general public license as published by the free software foundation (?:either )?version 3
gpl-3      general       gnu general public license version 3 29 june 2007
gpl-2      general       gnu general public license version 2 june 1991
lgpl-2     library       (?:gnu )?library general public license as published by the free software foundation (?:either )?version 2
lgpl-2.1   lesser        (?:gnu )?lesser general public license as published by the free software foundation (?:either )?version 2 1
lgpl-3     lesser        (?:gnu )?lesser general public license as published by the free software foundation (?:either )?version 3
lgpl-2.1   lesser        gnu lesser general public license version 2 1 february 1999
agpl-3     affero        (?:gnu )?affero general public license as published by the free software foundation (?:either )?version 3
gfdl       documentation permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2      source        this source code form is subject to the terms of the mozilla public license v(?:ersion)? ?2 0
mpl-1.1    mozilla       the contents of this file are subject to the mozilla public license version 1 1
epl-1      eclipse       accompanying materials are made available under the terms of the eclipse public license v(?:ersion)? ?1 0
epl-2      eclipse       accompanying materials are made available under the terms of the eclipse public license v(?:ersion)? ?2 0
cddl-1     common        subject to the terms of the common development and distribution license
zlib       liable        without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software
unlicense  unencumbered  this is free and unencumbered software released into the public domain
cc0        waived        waived all copyright and related or neighbou?ring rights
ofl-1.1    font          this font software is licensed under the sil open font license version 1 1
wtfpl      wtfpl         wtfpl
json       evil          the software shall be used for good not evil
beerware   retain        as long as you retain this notice you can do whatever you want with this stuff
artistic-2 artistic      everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed preamble this license
postgresql postgresql    postgresql licen[sc]e
openssl    openssl       openssl licen[sc]e
php-3      php           php licen[sc]e(?: version)? ?v?3
ruby       ruby          ruby licen[sc]e
ncsa       illinois      university of illinois ncsa open source licen[sc]e
vim        vim           vim licen[sc]e
ms-pl      ms            ms pl
ms-rl      ms            ms rl
sspl-1     server        server side public licen[sc]e
busl-1.1   business      business source licen[sc]e
elastic-2  elastic       elastic licen[sc]e(?: version)? ?v?2
openrail   openrail      (?:creativeml )?openrail m?
llama      llama         llama ?[0-9]? community licen[sc]e
gpl-1      gpl           gpl(?: version)? ?v?1(?: 0)?
gpl-2      gpl           gpl(?: version)? ?v?2(?: 0)?
gpl-3      gpl           gpl(?: version)? ?v?3(?: 0)?
lgpl-2     lgpl          lgpl(?: version)? ?v?2(?: 0)?
lgpl-2.1   lgpl          lgpl(?: version)? ?v?2 1
lgpl-3     lgpl          lgpl(?: version)? ?v?3(?: 0)?
agpl-3     agpl          agpl(?: version)? ?v?3(?: 0)?
mpl-1.1    mpl           mpl(?: version)? ?v?1 1
mpl-2      mpl           mpl(?: version)? ?v?2(?: 0)?
epl-1      epl           epl(?: version)? ?v?1(?: 0)?
epl-2      epl           epl(?: version)? ?v?2(?: 0)?
apache-2   apache        apache(?: version)? ?v?2(?: 0)?
bsd-2      bsd           bsd 2 clause
bsd-3      bsd           bsd 3 clause
bsd-4      bsd           bsd 4 clause
"""
#: Parts of Creative Commons licenses.
COMMONS = {"by": "attribution", "by sa": "attribution share ?alike", "by nd": "attribution no ?deriv(?:ative)?s",
           "by nc": "attribution non ?commercial", "by nc sa": "attribution non ?commercial share ?alike",
           "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s"}


def rules() -> list[dict]:
    """All rules, strongest first: keyword, pattern, label and confidence."""
    out = [(pattern, keyword, label, 0.98) for label, keyword, pattern in (line.split(None, 2) for line in SIGNATURES.split("\n") if line)]
    named = [(key, name, label, v) for key, name, label, versions in LICENSES for v in [*sorted(versions, key=len, reverse=True), ""]]
    for key, name, label, version in named:
        full = f"{label}-{version.replace(' clause', '').replace(' ', '.').removesuffix('.0')}" if version else label
        after = f"(?: version)? v?{version}" if version else ""
        before = f"{version} " if "clause" in version else ""
        out += [
            (f"licensed under (?:the )?{before}(?:{name})(?: licen[sc]e)?{'' if before else after}", key, full, 0.99),
            (f"(?:released|distributed|available|provided|published) under (?:the )?(?:terms of the )?{before}(?:{name})(?: licen[sc]e)?"
             f"{'' if before else after}", key, full, 0.97),
            (f"{before}(?:{name}) licen[sc]e{'' if before else after}", key, full, 0.9),
            (f"(?:{name}){after} licen[sc]e", key, full, 0.92 if version else 0.9),
            (f"spdx license identifier {label}{f' {version}' if version else ''}", "spdx", full, 1.0),
        ]
    for part, spoken in COMMONS.items():
        for version in ("1 0", "2 0", "2 5", "3 0", "4 0", ""):
            label, end = f"cc-{part.replace(' ', '-')}", f" {version}" if version else ""
            out += [(f"cc {part}(?! (?:sa|nc|nd) ){end}", "cc", label, 0.95),
                    (f"creative commons {spoken}(?: [a-z]+)?{end}", "creative", label, 0.95)]
    out += [("cc0(?: 1 0)?", "cc0", "cc0", 0.95), ("(?:in|into|to) the public domain", "domain", "public-domain", 0.8),
            ("all rights reserved", "rights", "proprietary", 0.6)]
    versioned = lambda r: -len(r[0])
    ordered = sorted(out, key=lambda r: (-r[3], versioned(r), r))
    return [{"pattern": f" {p}(?= )", "keyword": f" {k}", "label": name, "score": c} for p, k, name, c in ordered]


def normal(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, each after one blank; one more blank at the end."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(text, r"[\x00-/:-@\[-`{-\x7F]+", " ")), F.lit(" "))


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, " ", ""))


def _bound(value: Column, body) -> Column:
    """Use ``value`` several times in ``body`` but compute it once."""
    return F.transform(F.array(value), body)[0]


def _matches(words: Column, rule: Column, rank: Column) -> Column:
    """Where a rule matches: start, end (negative, so that longer matches sort first), rank, label and confidence."""
    def placed(parts: Column) -> Column:
        # The text is the parts between the matches and the matches in turn. Places are gathered as text,
        # since appending to an array copies every element before.
        def step(state: Column, k: Column) -> Column:
            start = state["end"] + F.length(F.get(parts["between"], k))
            return _bound(start, lambda s: _bound(s + F.length(F.get(parts["matches"], k)), lambda e: F.struct(
                e.alias("end"), F.concat(state["places"], s.cast("string"), F.lit(":"), e.cast("string"), F.lit(",")).alias("places"))))

        begin = F.struct(F.lit(0).alias("end"), F.lit("").alias("places"))
        return F.aggregate(F.sequence(F.lit(0), F.size(parts["matches"]) - 1), begin, step, lambda state: F.split(F.rtrim(state["places"], F.lit(",")), ","))

    both = F.struct(F.split(words, rule["pattern"]).alias("between"), F.regexp_extract_all(words, rule["pattern"], F.lit(0)).alias("matches"))
    edge = lambda place, k: F.substring_index(place, ":", k).cast("int")
    told = lambda place: F.struct(edge(place, 1).alias("start"), (-edge(place, -1)).alias("before"), rank.alias("rank"), rule["label"].alias("label"),
                                  rule["score"].alias("score"))
    return F.when(F.rlike(words, rule["pattern"]), F.transform(_bound(both, placed), told)).otherwise(F.array().cast(_MATCH))


_MATCH = "array<struct<start:int,before:int,rank:int,label:string,score:double>>"


def _detections(words: Column, table: Column) -> Column:
    """Labels of the statements that the rules of ``table`` find in a text, and the highest confidence."""
    every = F.flatten(F.transform(table, lambda rule, rank: _matches(words, rule, rank)))
    start = F.struct(F.lit(0).alias("reached"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))
    # in order of their starts, a match lies inside an earlier one if it ends no later than all before it reached
    seen = lambda state, m: F.when(-m["before"] <= state["reached"], state).otherwise(F.struct(
        (-m["before"]).alias("reached"), F.array_union(state["labels"], F.array(m["label"])).alias("labels"),
        F.greatest(state["score"], m["score"]).alias("score")))
    return F.aggregate(F.array_sort(every), start, seen, lambda state: F.struct(state["labels"], state["score"]))


def found(docs: DataFrame, identifier: str = "doc_id", text: str = "text") -> DataFrame:
    """Find license statements in every whole text.

    Returns a row per input row: ``doc_id``, ``n_words``, ``n_base`` (places of ``PHRASES``), ``first_word`` and
    ``last_word`` (the smallest and largest word where one starts, else null), ``base_labels``, ``labels`` (with those of the
    rules; both sorted and comma-joined) and ``score`` (confidence of the strongest detection, 0 without any). Null
    and empty texts have no words and no labels.
    """
    plain = docs.select(F.col(identifier).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    normed = plain.select("doc_id", normal(F.col("text")).alias("words"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    count = F.greatest(_blanks(F.col("words")) - 1, F.lit(0)).cast("long")
    count = F.when(F.length("words") > 2, count).otherwise(0)
    every = rules()
    keywords = sorted({rule["keyword"] for rule in every})
    named = F.col("words").rlike(f"(?i) (?:{'|'.join(k.strip() for k in keywords)})")
    table = F.from_json(F.lit(json.dumps(every)), "array<struct<pattern:string,keyword:string,label:string,score:double>>")

    def places(words: Column, phrase: str, label: str) -> Column:
        size = phrase.count(" ") + 1
        told = lambda parts: F.struct(
            F.lit(label).alias("label"), (F.size(parts) - 1).cast("long").alias("n"), _blanks(parts[0]).cast("long").alias("first"),
            (_blanks(words) - _blanks(F.element_at(parts, -1)) - size).cast("long").alias("last"))
        return F.when(F.instr(words, f" {phrase} ") > 0, _bound(F.split(words, f" {phrase}(?= )"), told))

    def read(words: Column) -> Column:
        base = F.array(*[places(words, phrase, label) for phrase, label in PHRASES.items()])
        here = F.filter(F.array(*map(F.lit, keywords)), lambda k: F.instr(words, k) > 0)
        usable = _bound(here, lambda own: F.filter(table, lambda rule: F.array_contains(own, rule["keyword"])))
        return F.struct(F.filter(base, lambda x: x.isNotNull()).alias("base"), _detections(words, usable).alias("hits"))

    told = F.when(named, _bound(F.translate("words", upper, upper.lower()), read))
    rows = normed.select("doc_id", count.alias("n_words"), told.alias("told"))
    joined = lambda labels: F.coalesce(F.array_join(F.array_sort(F.array_distinct(labels)), ","), F.lit(""))
    base, hits = F.col("told.base"), F.col("told.hits")
    total = F.aggregate(base, F.lit(0).cast("long"), lambda n, x: n + x["n"])
    return rows.select(
        "doc_id", "n_words", F.coalesce(total, F.lit(0)).alias("n_base"), F.array_min(base["first"]).alias("first_word"),
        F.array_max(base["last"]).alias("last_word"), joined(base["label"]).alias("base_labels"),
        joined(F.concat(base["label"], hits["labels"])).alias("labels"),
        F.when(total > 0, 1.0).otherwise(F.coalesce(hits["score"], F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License statements in all documents."""
    return found(storage.read(spark, folder))
