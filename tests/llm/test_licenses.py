"""License notices against a word-by-word scan."""

from __future__ import annotations

import random
import re
import string

import pytest

from rosewater.llm import licenses
from rosewater.llm.licenses import Notice

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _places(text: str | None) -> tuple[int, list[int], str]:
    words = WORD.findall((text or "").translate(LOWER))
    found = [(i, n.label) for n in licenses.PHRASES for i in range(len(words)) if words[i : i + len(n.words)] == n.words]
    return len(words), sorted(i for i, _ in found), ",".join(sorted({label for _, label in found}))


def test_phrases_equal_a_scan(spark):
    # Made-up texts of words that phrases are built from.
    rng = random.Random(8)
    pool = ["CC", "by", "general", "Public", "license", "all", "rights", "reserved", "é", "x9"]
    texts = [None, "", " .-", "cc", "CC\tBY", "cc bÿy", "cc by " * 400, "K all rights reserved"]
    texts += ["".join(rng.choice(pool) + rng.choice(" -\n_.") for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = [(i // 2, t, "extra") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, place string").repartition(3)
    got = licenses.find_notices(df, licenses.PHRASES).collect()
    want = [(i, n, len(at), min(at, default=None), max(at, default=None), labels) for i, t, _ in rows for n, at, labels in [_places(t)]]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)) for r in got)
    assert licenses.find_notices(df.limit(0)).count() == 0


def test_changed_notices_are_still_found(spark):
    # Made-up texts around the opening words of a well-known license.
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = [
        notice,
        notice.replace("free of", "entirely free of"),
        notice.replace("hereby ", ""),
        "Permission is hereby granted to enter.",
        "a copy of this software. " * 5,
        "Licensed under CC BY-NC 4.0.",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score) for r in licenses.find_notices(df).collect()}
    assert got[0] == ("mit", 1.0) and got[1] == ("mit", 1.0)
    assert got[2][0] == "mit" and 0.75 <= got[2][1] < 1
    assert got[3] == got[4] == ("", 0.0)
    assert got[5] == ("cc-by,cc-by-nc", 1.0)


def test_notices_have_a_bounded_length(spark):
    with pytest.raises(ValueError):
        licenses.find_notices(spark.createDataFrame([(1, "a")], "doc_id long, text string"), (Notice("x", "word"),))
