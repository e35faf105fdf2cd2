from tests.conftest import tables
from waterline.llm import licenses

MIT = next(text for name, text in licenses.TEMPLATES if name == "MIT" and len(text) > 100)


def found(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted((r.doc_id, r.license, r.start_word, r.end_word, round(r.coverage, 2)) for r in licenses.find_licenses(docs).collect())


def test_notices_with_changes_and_none(spark):
    words = MIT.split()
    changed = [*words[:20], "really", "quite", *words[20:40], "any", *words[42:]]
    rows = [
        (1, "Some text before.\nReleased under the MIT licence"), (2, "a b c RELEASED UNDER THE MIT LICENSE! d"), (3, " ".join(["x"] * 50 + changed)),
        (4, "released from the licensed under rule"), (5, None), (6, ""), (7, "Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0."),
        (8, "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ]
    got = found(spark, rows)
    assert [g[:4] for g in got] == [
        (1, "MIT", 3, 7), (2, "MIT", 3, 8), (3, "MIT", 50, 50 + len(changed)), (7, "CC-BY-4.0", 5, 10), (7, "CC-BY-NC-4.0", 0, 5),
    ]
    assert got[0][4] == 0.8 and got[1][4] == 1 and 0.95 < got[2][4] < 1


def test_tells_similar_licences_apart(spark):
    later = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
        "Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    bsd = {name: text for name, text in licenses.TEMPLATES if name.startswith("BSD")}
    notices = [
        ("GPL-2.0", later.format("General Public License", 2)), ("GPL-3.0", later.format("General Public License", 3)),
        ("LGPL-2.1", later.format("Lesser General Public License", 2.1)), ("LGPL-3.0", later.format("Lesser General Public License", 3)),
        ("AGPL-3.0", later.format("Affero General Public License", 3)),
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."), ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
        ("CC-BY-3.0", "Licensed under CC BY 3.0."),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("BSD-2-Clause", bsd["BSD-2-Clause"]), ("BSD-3-Clause", bsd["BSD-3-Clause"]),
        ("Unlicense", "This is free and unencumbered software released into the public domain."), ("CC0-1.0", "Licensed under CC0 1.0."),
        ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
        ("GPL-3.0", "This work is licensed under the GNU General Public License v3."),
        (None, "Released under the Example License."), (None, "This work is licensed under the GNU General Public License, version 9."),
    ]
    got = found(spark, [(i, f"Some words. {text} More words.") for i, (_, text) in enumerate(notices)])
    assert [(g[0], g[1]) for g in got] == [(i, name) for i, (name, _) in enumerate(notices) if name]


def test_short_phrasings_titles_and_dual_licences(spark):
    texts = [
        (["MIT"], "Licensed under the MIT license."), (["MIT"], "This project is licensed under the terms of the MIT license."),
        (["Apache-2.0", "MIT"], "Licensed under the Apache License, Version 2.0 or the MIT License."),
        (["Apache-2.0", "MIT"], "Licensed under either of Apache License, Version 2.0 or MIT license at your option."),
        (["GPL-3.0"], "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc."),
        (["LGPL-3.0"], "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007"), (["Apache-2.0"], "Apache License\n Version 2.0, January 2004"),
        (["BSD"], licenses._BSD), ([], "Students of the MIT or the licence of the university"), ([], "under the terms of the agreement"),
    ]
    got = found(spark, [(i, f"Some words. {text} More words.") for i, (_, text) in enumerate(texts)])
    assert [(g[0], g[1]) for g in got] == [(i, name) for i, (names, _) in enumerate(texts) for name in names]


def test_empty_table_and_repeated_rows(spark):
    assert found(spark, [(1, "Released under the MIT License.")] * 2) == [(1, "MIT", 0, 5, 1.0)] * 2
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_finds_every_notice_line_of_the_stored_documents(spark):
    docs = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet")
    lines = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0", "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    expected = {(r.doc_id, name) for r in docs.collect() for line, name in lines.items() if line in (r.text or "")}
    assert {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()} == expected
