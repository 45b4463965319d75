"""Licence scan over a small made-up source tree."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tillroll.llm.licenses import scan_licences

NOTICES = [("MIT", "Released under the MIT License."), ("Apache-2.0", "Licensed under the Apache License, Version 2.0.")]
FILES = [
    (1, "a/LICENSE", "Some words\nReleased under the MIT license"),
    (2, "a/b/c/x.py", "nothing here"),
    (3, "a/b/c/y.py", "# licensed under the apache license version 2.0\ncode"),
    (4, "a/b/COPYING.txt", "Licensed under the Apache License, Version 2.0."),
    (5, "a/z.py", None),
    (6, "other/z.py", "the the under the"),
    (7, None, "Released under the MIT License."),
    (8, None, ""),
    (5, "a/z.py", None),
    (None, "a/b/n.py", "plain"),
]


def scan(spark, files, notices):
    found = scan_licences(
        spark.createDataFrame(files, "file_id long, path string, text string"),
        spark.createDataFrame(notices, "license string, text string"),
    )
    return sorted((str(r.file_id), r.license, r.origin) for r in found.collect())


def test_own_and_inherited_licences(spark):
    assert scan(spark, FILES, NOTICES) == sorted([
        ("1", "MIT", "own"), ("2", "Apache-2.0", "inherited"), ("3", "Apache-2.0", "own"), ("4", "Apache-2.0", "own"),
        ("5", "MIT", "inherited"), ("5", "MIT", "inherited"), ("6", None, None), ("7", "MIT", "own"), ("8", None, None),
        ("None", "Apache-2.0", "inherited"),
    ], key=str)


def test_notices_of_several_lines(spark):
    short = ["Redistribution and use in source and binary forms", "are permitted provided that conditions are met:",
             "", "redistributions must retain the above copyright", "notice, this list and the disclaimer."]
    other = "Permission is hereby granted, free of charge,\nto any person obtaining a copy of this software."
    code = "\n".join(f"value{i} = call{i}(name{i})" for i in range(200))
    files = [
        (1, "a/x.c", "/*\n * Copyright 2020\n * " + "\n * ".join(short) + "\n */\n" + code),
        (2, "a/x.py", "#!/bin/python\n" + "\n".join(f"# {x}" for x in short) + "\n\n" + code),
        (3, "a/LICENSE", "Copyright 2021\n\n" + other),
        (4, "a/y.py", code),
        (5, "z.py", code),
    ]
    assert scan(spark, files, [("BSD", "\n".join(short)), ("MIT", other)]) == [
        ("1", "BSD", "own"), ("2", "BSD", "own"), ("3", "MIT", "own"), ("4", "MIT", "inherited"), ("5", None, None),
    ]


def test_no_notices_and_no_files(spark):
    assert {x[1] for x in scan(spark, FILES, [])} == {None}
    assert scan(spark, [], NOTICES) == []


def by_loops(texts: list[str], notices: list[tuple[str, str]], least: float) -> list[tuple | None]:
    """Best (score, license) of each text among its lines and tops, compared one by one."""
    split = lambda text: [w for w in re.split("[^a-z0-9]+", text.lower()) if w]
    seen = Counter(w for t in texts for w in set(split(t)))
    known = {w for _, t in notices for w in split(t)}
    rare = math.log(len(texts) + 1) + 1
    idf = lambda w: rare - math.log(seen[w] + 1) if w in known else rare

    def cosine(a: str, b: str) -> float:
        x, y = ({w: n * idf(w) for w, n in Counter(split(t)).items()} for t in (a, b))
        size = math.sqrt(sum(v * v for v in x.values()) * sum(v * v for v in y.values()))
        return sum(v * y.get(w, 0) for w, v in x.items()) / size if size else 0.0

    lengths = {len(t) for _, t in notices if "\n" in t}
    out = []
    for text in texts:
        scores = [(cosine(u, t), name) for name, t in notices if "\n" not in t for u in text.split("\n")]
        scores += [(cosine(text[:n], t), name) for name, t in notices if "\n" in t for n in lengths]
        best = max(((round(s, 9), name) for s, name in scores), default=(0, ""))
        out.append(best if best[0] >= least else None)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_same_as_comparing_everything(spark, seed):
    """Made-up notices and texts from few words, so that many are nearly alike."""
    rnd = random.Random(seed)
    line = lambda n: " ".join(rnd.choice("use copy sell grant work free code terms names other".split()) for _ in range(n))
    notices = [("A", line(6)), ("B", line(5)), ("C", line(9) + "\n" + line(30)), ("D", line(20) + "\n" + line(50))]
    notices.append(("E", notices[0][1]))
    texts = [line(rnd.randint(1, 12)) + "\n" + line(rnd.randint(0, 60)) for _ in range(40)]
    texts += [f"{t}\n{line(20)}" for _, t in notices] + ["", "\n\n", texts[0]]
    files = spark.createDataFrame(list(enumerate(texts)), "file_id long, text string").selectExpr("*", "'x' path")
    found = scan_licences(files, spark.createDataFrame(notices, "license string, text string"), 0.8).collect()
    got = {r.file_id: (round(r.score, 9), r.license) if r.license else None for r in found}
    want = by_loops(texts, notices, 0.8)
    assert [got[i] for i in range(len(texts))] == want
    assert None in want and len({w[1] for w in want if w}) > 2


def test_long_notice_above_code(spark):
    """Two versions of a long licence that share lines, without comment marks, code below."""
    rnd = random.Random(3)
    text = lambda n: [" ".join(f"term{rnd.randint(0, 400)}" for _ in range(9)) for _ in range(n)]
    older, newer = text(60), text(130)
    newer[:60:2] = older[::2]
    notices = [("L-2", "\n".join(older)), ("L-1", "\n".join(newer))]
    code = "\n".join(f"value{i} = call{i}(name{i})" for i in range(3000))
    files = [(i, f"{i}.txt", f"{t}\n{code}") for i, (_, t) in enumerate(notices)]
    assert scan(spark, files, notices) == [("0", "L-2", "own"), ("1", "L-1", "own")]


def test_clashing_columns_and_a_line_that_all_files_share(spark):
    files = spark.range(300).selectExpr(
        "id file_id", "concat('d/', id, '.py') path", "'Released under the MIT License.' text",
        "1 line", "2 part", "3 name", "4 license", "5 telling",
    )
    found = scan_licences(files, spark.createDataFrame(NOTICES, "license string, text string"))
    assert found.groupBy("license", "origin").count().collect() == [("MIT", "own", 300)]
