from pyspark.sql import functions as F

from eventforge.llm import licenses


def test_every_template_is_told_from_the_others():
    templates = licenses.Templates()
    for name, text in licenses.TEMPLATES:
        body = f"Some words before. More of them\n{text.upper()}. Then the text goes on, and on."
        (found,) = templates.find(body)
        assert found["license"] == name and body[found["start"]:found["end"]].lower() == text.lower().strip(".")


def test_differences_in_wording():
    templates = licenses.Templates()
    (found,) = templates.find("This software is licensed under the new Apache License, Version 2.0 (the License)")
    assert found["license"] == "Apache-2.0" and found["added"] == ["new"]
    for other in ("Licensed under the Apache License, Version 1.1", "a driving licence is needed", "Licensed under my own terms", ""):
        assert templates.find(other) == []


def test_notice_anywhere_in_its_sentence():
    templates = licenses.Templates()
    for before in ("Except where otherwise noted, all the photographs, drawings, tables and other content on this web site are ", "and so on " * 60, "The license of this work: it is "):
        for name, text in licenses.TEMPLATES:
            (found,) = templates.find(before + text + " and so on" * 60)
            assert found["license"] == name and found["end"] == len(before + text)


def test_neighbouring_notices():
    text = "The code is licensed under the Apache License, Version 2.0, the texts are licensed under CC BY 4.0 and the fonts released under the MIT License"
    assert [f["license"] for f in licenses.Templates().find(text)] == ["Apache-2.0", "CC-BY-4.0", "MIT"]


BSD = """Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
# 1. Redistributions of source code must retain the above copyright notice."""
GNU = """it under the terms of the GNU {} as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version."""


def test_usual_wordings():
    templates = licenses.Templates()
    for name, text in (
        ("GPL-3.0", GNU.format("General Public License", 3)), ("GPL-2.0", GNU.format("General Public License", 2).replace(",", ";", 1)),
        ("LGPL-2.1", GNU.format("Lesser General Public License", 2.1)), ("AGPL-3.0", GNU.format("Affero General Public License", 3)),
        ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007"), ("GPL-3.0", "under the GNU General Public License v3.0"),
        ("MIT", "// SPDX-License-Identifier: MIT\n"), ("GPL-2.0", "# SPDX-License-Identifier: GPL-2.0-or-later"), ("MIT", "The MIT License (MIT)\n\nCopyright"),
        ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright"), ("Apache-2.0", "Apache License\n  Version 2.0, January 2004"),
        ("BSD-2-Clause", BSD), ("BSD-3-Clause", BSD + " 3. Neither the name of the holder nor the names of its contributors may be used to endorse or\n# promote products"),
        ("CC-BY-SA-4.0", "under a Creative Commons Attribution-ShareAlike 4.0 International License"), ("CC0-1.0", "Legal Code\n\nCC0 1.0 Universal"),
        ("MIT", "Permission is hereby\n * granted, free of charge, to any person obtaining a copy of this software and associated\n * documentation files"),
    ):
        assert [f["license"] for f in templates.find(text)] == [name], text
    for other in ("ein Programm mit License-Server", "GNU Library General Public License version 2", "SPDX-License-Identifier: Zlib", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"):
        assert templates.find(other) == [], other


def test_equals_search_for_the_notices(spark, data):
    notices = {t: n for n, t in licenses.TEMPLATES}
    docs = spark.read.parquet(data("odd/documents.parquet")).select("doc_id", "text", licenses.license_notices(F.col("text")).alias("found"))
    for r in docs.collect():
        want = {n for t, n in notices.items() if t in (r["text"] or "")}
        assert want <= {f["license"] for f in r["found"]}


def test_odd_rows(odd_docs):
    assert odd_docs.where(F.size(licenses.license_notices(F.col("text"))) > 0).count() == 0
