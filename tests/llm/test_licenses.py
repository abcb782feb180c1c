"""License mentions against a plain phrase search, and rule by rule on notices written for the test."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dwkeeper.llm.licenses import PHRASES, RULES, Mention, find_licenses, scan_licenses, settle


def labels(text: str) -> set[str]:
    return {m.label for m in find_licenses(text.encode())[1]}


@pytest.mark.parametrize("text, expected", [
    ("Licensed under the Apache License,\n# Version 2.0 (the \"License\")", {"apache", "apache-2.0"}),
    ("// SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
    ("under the terms of the GNU Lesser General Public License v2.1", {"lgpl-2.1"}),
    ("GNU General Public License, version 3.", {"gpl", "gpl-3.0"}),
    ("Licensed under CC BY-NC 4.0.", {"cc-by", "cc-by-nc"}),
    ("https://creativecommons.org/licenses/by-sa/4.0/", {"cc-by-sa"}),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", {"mit"}),
    ("Released under the MIT Licence. All rights reserved.", {"mit", "all-rights-reserved"}),
    ("Mozilla Public License 2.0", {"mpl-2.0"}),
    ("We must submit license plates to the apache tribe; the mit hat lies cc: by Ann", {"cc-by"}),
    ("The committee licensed nobody, in general, and the public left.", set()),
    ("", set()),
])
def test_notices_get_their_labels(text, expected):
    assert labels(text) == expected


@settings(max_examples=400, deadline=None)
@given(st.sampled_from(RULES).flatmap(lambda r: st.tuples(
    st.just(r), st.from_regex(r.pattern.pattern.removesuffix(b"(?= )"), fullmatch=True))))
def test_no_rule_matches_without_its_keywords(drawn):
    rule, match = drawn
    assert not rule.keywords.isdisjoint(match.split())


def test_a_mention_inside_one_of_an_earlier_rule_is_dropped():
    draw = random.Random(8)
    for _ in range(300):
        spans = [(s := draw.randint(0, 20), s + draw.randint(1, 8)) for _ in range(draw.randint(0, 25))]
        found = [Mention(str(i), *span, 0.5, draw.random() < 0.2) for i, span in enumerate(spans)]
        expected = [m for i, m in enumerate(found)
                    if m.fixed or not any(e.start <= m.start and m.end <= e.end for e in found[:i])]
        assert settle(found) == expected


def brute(text: str | None) -> tuple[int, list[tuple[str, int]]]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), sorted((label, i) for phrase, label in PHRASES.items() for i in range(len(words))
                              if words[i:i + len(phrase.split())] == phrase.split())


def test_fixed_phrases_equal_a_search_word_by_word(spark):
    draw = random.Random(9)
    parts = [*" ".join(PHRASES).split(), "MIT", "License", "é", "cc-by", "GNU\nGeneral", "Public", "x", "\x00", "　", "License.", "İ"]
    texts = [None, "", " ", "mit license " * 20_000, "cc by" * 3, "K mit license",
             *(draw.choice([" ", ", ", "\n"]).join(draw.choices(parts, k=draw.randint(1, 200))) for _ in range(200))]
    rows = [(i if i % 5 else None, t, "old", 7) for i, t in enumerate(texts)] + [(1, texts[-1], "old", 7)] * 2
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, licenses string, n_words int")).collect()
    assert len(found) == len(rows)
    got = sorted((str(r["doc_id"]), r["n_words"], sorted((m["label"], m["start"]) for m in r["licenses"] if m["fixed"])) for r in found)
    assert got == sorted((str(i), *brute(t)) for i, t, *_ in rows)


def test_an_empty_table_gives_an_empty_result(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id string, text string")).collect() == []
