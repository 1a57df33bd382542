import re
import textwrap
from importlib.resources import files

from saltmarsh.llm.license_texts import LICENSE_TEXTS
from saltmarsh.llm.licenses import find_licenses

SCHEMA = "doc_id long, text string, license_id string, whole int"


def found(spark, rows, **options):
    got = find_licenses(spark.createDataFrame(rows, SCHEMA), **options)
    return sorted(((r.doc_id, r.license_id, r.whole_text, r.places) for r in got.collect()), key=str)


def test_equal_forms_of_a_licence(spark):
    mit = LICENSE_TEXTS[0][1]
    wrapped = "The MIT Licence (MIT)\n\nCopyright (c) 2020 Somebody Invented\nAll rights reserved.\n\n" + "\r\n".join(mit.upper().split(". "))
    rows = [(1, wrapped, "", 0), (2, mit.replace(",", " ,").replace("sublicense", "sub-license"), "", 0), (3, mit + " And more.", "", 0), (4, mit[:-10], "", 0)]
    assert found(spark, rows) == [(1, "MIT", True, 0), (2, "MIT", True, 0)]


def rewrapped(text, width):
    """Paragraphs set anew; those with copyright lines stay as they are."""
    parts = re.split(r"\n\s*\n", text)
    keep = lambda p: re.search(r"(?i)\(c\) |copyright \[|©", p) and "(c) You" not in p
    return "\n\n".join(p if keep(p) else textwrap.fill(" ".join(p.split()), width, break_long_words=False, break_on_hyphens=False) for p in parts)


def test_whole_licences_however_wrapped(spark):
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (files("saltmarsh.llm") / "license_files").iterdir()}
    assert {"Apache-2.0", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"} <= set(texts)
    cases = [(name, way) for name, text in sorted(texts.items()) for way in (text, *(rewrapped(text, w) for w in (30, 47, 61, 72, 100, 10_000)))]
    cases += [(name, texts[name].split("END OF TERMS")[0]) for name in ("Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only")]
    got = found(spark, [(i, text, "", 0) for i, (_, text) in enumerate(cases)])
    assert sorted((i, name) for i, name, whole, _ in got if whole) == [(i, name) for i, (name, _) in enumerate(cases)]


def test_usual_titles_and_holders(spark):
    """Licences as projects ship them; the holders are made up."""
    bsd = (files("saltmarsh.llm") / "license_files" / "BSD-3-Clause.txt").read_text("utf-8")
    body = bsd[bsd.index("Redistribution"):].replace("REGENTS AND", "COPYRIGHT HOLDERS AND").replace("REGENTS OR", "COPYRIGHT OWNER OR")
    two = re.sub(r"(?s)3\. Neither.*?permission\.\n", "", body)
    isc = next(text for name, text in LICENSE_TEXTS if name == "ISC")
    holder = "\n\nCopyright (c) 2019, Invented Works Ltd.\nAll rights reserved.\n\n"
    rows = [
        (1, "ISC License" + holder + isc, "", 0),
        (2, "BSD 3-Clause License" + holder + body.replace("the University", "Invented Works Ltd."), "", 0),
        (3, "BSD 2-Clause License" + holder + two, "", 0),
        (4, holder + re.sub(r"(?m)^\d\.", "*", body).replace("the University", "the copyright holder"), "", 0),
    ]
    assert found(spark, rows) == [(1, "ISC", True, 0), (2, "BSD-3-Clause", True, 0), (3, "BSD-2-Clause", True, 0), (4, "BSD-3-Clause", True, 0)]


def test_notices_in_lines(spark):
    rows = [(1, "some text\n * released under the MIT licence\nmore\nReleased under the MIT License.", "", 0), (2, "Licensed under CC BY 4.0", "", 0), (3, "We say: Released under the MIT License.", "", 0)]
    assert found(spark, rows) == [(1, "MIT", False, 2), (2, "CC-BY-4.0", True, 1)]


def test_odd_rows(spark):
    notice = "Licensed under CC BY 4.0."
    rows = [(1, None, "", 0), (2, "", "", 0), (3, " \n\n", "", 0), (4, "Copyright 2020", "", 0), (None, notice, None, None), (5, notice, "", 0), (5, notice, "", 0), (6, "x " * 50_000 + "\n" + notice, "", 0)]
    assert found(spark, rows) == [(5, "CC-BY-4.0", True, 2), (6, "CC-BY-4.0", False, 1), (None, "CC-BY-4.0", True, 1)]
    assert found(spark, rows[:0]) == [] and found(spark, rows, known=[("x", "y")]) == []


def test_planted_notices(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    lines = {(r.doc_id, line) for r in docs.collect() for line in (r.text or "").split("\n")}
    notices = {text: name for name, text in LICENSE_TEXTS if "\n" not in text}
    expected = {(i, notices[line]) for i, line in lines if line in notices}
    assert expected and expected == {(r.doc_id, r.license_id) for r in find_licenses(docs).collect()}
