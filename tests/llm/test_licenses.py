from prepkit.llm import licenses


def test_notices_and_inheritance(spark):
    rows = [
        ("LICENSE", "Some words\nReleased under the MIT License.\nmore"),
        ("a/b/COPYING.txt", "Licensed under the Apache License, Version 2.0."),
        ("a/b/c/one.py", "x = 1\n# Licensed under CC BY-NC 4.0.\n" + "y\n" * 3000),
        ("a/b/c/two.py", "no notice; a licence to joke"), ("a/three.py", None), ("four.py", ""),
        ("a/b/c/two.py", "no notice; a licence to joke"), (None, "Released under the MIT License."),
        ("d/five.py", "This work is licensed under the GNU General Public License, version 3."),
    ]
    files = spark.createDataFrame([(*r, "x") for r in rows], "path string, text string, licence string")
    got = licenses.file_licences(files, licenses.notice_table(spark)).collect()
    assert sorted(((r["path"], r["licence"], r["found_in"]) for r in got), key=repr) == sorted([
        ("LICENSE", "MIT", "LICENSE"), ("a/b/COPYING.txt", "Apache-2.0", "a/b/COPYING.txt"),
        ("a/b/c/one.py", "CC-BY-NC-4.0", "a/b/c/one.py"), ("a/b/c/two.py", "Apache-2.0", "a/b/COPYING.txt"),
        ("a/b/c/two.py", "Apache-2.0", "a/b/COPYING.txt"), ("a/three.py", "MIT", "LICENSE"), ("four.py", "MIT", "LICENSE"),
        ("d/five.py", "GPL-3.0-only", "d/five.py"), (None, None, None)], key=repr)


def test_every_standard_notice_fits_itself_best(spark):
    notices = licenses.notice_table(spark).collect()
    files = spark.createDataFrame([(f"{i}/{r['licence']}/LICENSE", r["notice"]) for i, r in enumerate(notices)], "path string, text string")
    got = {r["path"].split("/")[0]: (r["path"].split("/")[1], r["licence"]) for r in licenses.notices_in(files, licenses.notice_table(spark)).collect()}
    assert len(got) == len(notices) and all(said == found for said, found in got.values())


def test_real_headers_and_files(spark):
    """Whole texts with their own names and years, wrapped and commented in other ways."""
    mit, bsd3, apache = ((licenses.TEXTS / f"{name}.txt").read_text() for name in ("MIT", "BSD-3-Clause", "Apache-2.0"))
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
    header = [text for name, text in licenses.NOTICES if name == "Apache-2.0"][2]

    def comment(text, mark):
        return "".join(f"{mark} {line}\n" for line in text.split("\n"))

    rows = [
        ("mit/LICENSE", mit.replace("<year> <copyright holders>", "2019 Ada Example")), ("apache/LICENSE.txt", apache),
        ("a.py", "#!/usr/bin/env python\n" + comment("Copyright 2020 Ada Example\n\n" + header, "#") + "\nimport os\n" * 900),
        ("b.c", "/*\n" + comment("tool - does things\n\n" + gpl, " *") + " */\nint x;\n"),
        ("c.js", "// SPDX-License-Identifier: MIT\nlet x = 1;\n"), ("d.go", comment(bsd3, "//") + "package d\n"),
        ("e.py", "# asks for permission to copy; see the licence desk\nx = 1\n"), ("f.md", "words\r\n\r\n" + gpl.replace("\n", "\r\n")),
    ]
    got = licenses.notices_in(spark.createDataFrame(rows, "path string, text string"), licenses.notice_table(spark)).collect()
    assert {r["path"]: r["licence"] for r in got} == {
        "mit/LICENSE": "MIT", "apache/LICENSE.txt": "Apache-2.0", "a.py": "Apache-2.0", "b.c": "GPL-3.0-or-later",
        "c.js": "MIT", "d.go": "BSD-3-Clause", "f.md": "GPL-3.0-or-later"}


def test_no_files_and_no_licence(spark):
    files = spark.createDataFrame([("a/b.txt", "text")], "path string, text string")
    notices = licenses.notice_table(spark)
    assert [tuple(r) for r in licenses.file_licences(files, notices).collect()] == [("a/b.txt", None, None, None)]
    assert licenses.file_licences(files.limit(0), notices).count() == 0
    assert licenses.file_licences(files, notices.limit(0)).count() == 1
