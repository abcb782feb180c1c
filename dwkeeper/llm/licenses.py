"""License mentions found by ordered signature rules.

Rules look at a text's words, in lower case and joined by single spaces, so line breaks and
punctuation don't matter. A rule runs only on texts that hold one of its keywords. Rules are
ordered from the surest form, a machine-readable tag, to a bare name; what a rule finds inside
an interval that an earlier rule has found is dropped, so a notice counts once, by its best rule.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dwkeeper.llm.words import by_size

#: Phrases that are always reported, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Label: tag in machine-readable notices; words of which the name needs one; pattern of the name. Patterns match whole words.
NAMES = {
    "agpl-3.0": ("agpl 3 0", "agpl affero", "(gnu )?affero general public licen[cs]e|agpl( v?3)?"),
    "apache-1.1": ("apache 1 1", "apache", "apache (software )?licen[cs]e (version |v)?1 1"),
    "apache-2.0": ("apache 2 0", "apache", "apache( software)?( licen[cs]e)? (version |v)?2( 0)?"),
    "artistic-2.0": ("artistic 2 0", "artistic", "artistic licen[cs]e( 2 0)?"),
    "bsd-2-clause": ("bsd 2 clause", "bsd", "(simplified|freebsd|2 clause|two clause) bsd licen[cs]e|bsd 2 clause( licen[cs]e)?"),
    "bsd-3-clause": ("bsd 3 clause", "bsd", "(new|modified|revised|3 clause|three clause) bsd licen[cs]e|bsd 3 clause( licen[cs]e)?"),
    "bsd": ("bsd", "bsd", "bsd( style)? licen[cs]e"),
    "bsl-1.0": ("bsl 1 0", "boost", "boost software licen[cs]e"),
    "cc0-1.0": ("cc0 1 0", "cc0 creative", "cc0( 1 0)?|creative commons zero"),
    "cc-by-nc-nd": ("cc by nc nd [0-9] [0-9]", "cc creative", "(cc|creative commons) (by nc nd|attribution non ?commercial no ?deriv[a-z]*)"),
    "cc-by-nc-sa": ("cc by nc sa [0-9] [0-9]", "cc creative", "(cc|creative commons) (by nc sa|attribution non ?commercial share ?alike)"),
    "cc-by-nc": ("cc by nc [0-9] [0-9]", "cc creative", "(cc|creative commons) (by nc|attribution non ?commercial)"),
    "cc-by-nd": ("cc by nd [0-9] [0-9]", "cc creative", "(cc|creative commons) (by nd|attribution no ?deriv[a-z]*)"),
    "cc-by-sa": ("cc by sa [0-9] [0-9]", "cc creative", "(cc|creative commons) (by sa|attribution share ?alike)"),
    "cc-by": ("cc by [0-9] [0-9]", "cc creative", "creative commons attribution|cc by"),
    "cddl-1.0": ("cddl 1 0", "cddl distribution", "common development and distribution licen[cs]e|cddl"),
    "ecl-2.0": ("ecl 2 0", "educational", "educational community licen[cs]e"),
    "epl-2.0": ("epl 2 0", "eclipse", "eclipse public licen[cs]e( v?| version )2( 0)?"),
    "epl-1.0": ("epl 1 0", "eclipse", "eclipse public licen[cs]e"),
    "eupl-1.2": ("eupl 1 2", "eupl european", "european union public licen[cs]e|eupl"),
    "gfdl": ("gfdl 1 [0-9]", "gfdl documentation", "gnu free documentation licen[cs]e|gfdl"),
    "lgpl-2.1": ("lgpl 2 1", "lgpl lesser", "(gnu )?lesser general public licen[cs]e (version |v)?2 1|lgpl v?2 1"),
    "lgpl-3.0": ("lgpl 3 0", "lgpl lesser", "(gnu )?lesser general public licen[cs]e (version |v)?3( 0)?|lgpl v?3( 0)?"),
    "lgpl": ("lgpl", "lgpl lesser library", "(gnu )?(lesser|library) general public licen[cs]e|lgpl"),
    "gpl-2.0": ("gpl 2 0", "gpl gplv2 general", "(gnu )?general public licen[cs]e (version |v)?2( 0)?|gpl v?2( 0)?|gplv2"),
    "gpl-3.0": ("gpl 3 0", "gpl gplv3 general", "(gnu )?general public licen[cs]e (version |v)?3( 0)?|gpl v?3( 0)?|gplv3"),
    "gpl": ("gpl", "gpl gnu", "gnu (general public licen[cs]e|gpl)|gpl"),
    "isc": ("isc", "isc", "isc licen[cs]e"),
    "mit-0": ("mit 0", "mit", "mit no attribution( licen[cs]e)?"),
    "mit": ("mit", "mit expat x11", "(mit|expat|mit x11|x11) licen[cs]e"),
    "mpl-1.1": ("mpl 1 1", "mpl mozilla", "mozilla public licen[cs]e (version |v)?1 [01]|mpl v?1 [01]"),
    "mpl-2.0": ("mpl 2 0", "mpl mozilla", "mozilla public licen[cs]e( (version |v)?2( 0)?)?|mpl v?2 0"),
    "ms-pl": ("ms pl", "microsoft", "microsoft public licen[cs]e"),
    "ncsa": ("ncsa", "ncsa", "(university of illinois )?ncsa open source licen[cs]e"),
    "odbl-1.0": ("odbl 1 0", "odbl database", "open database licen[cs]e|odbl"),
    "ofl-1.1": ("ofl 1 1", "font", "sil open font licen[cs]e|open font licen[cs]e"),
    "openssl": ("openssl", "openssl", "openssl licen[cs]e"),
    "osl-3.0": ("osl 3 0", "open", "open software licen[cs]e"),
    "php-3.01": ("php 3 01", "php", "php licen[cs]e"),
    "postgresql": ("postgresql", "postgresql", "postgresql licen[cs]e"),
    "psf-2.0": ("python 2 0", "python psf", "python software foundation licen[cs]e|psf licen[cs]e"),
    "unlicense": ("unlicense", "unlicense", "unlicense"),
    "upl-1.0": ("upl 1 0", "permissive", "universal permissive licen[cs]e"),
    "vim": ("vim", "vim", "vim licen[cs]e"),
    "w3c": ("w3c", "w3c", "w3c software( notice and)? licen[cs]e"),
    "wtfpl": ("wtfpl", "wtfpl want", "wtfpl|do what the f[a-z]* you want to public licen[cs]e"),
    "zlib": ("zlib", "zlib", "zlib( libpng)? licen[cs]e"),
    "zpl-2.1": ("zpl 2 1", "zope", "zope public licen[cs]e"),
}

#: Sentences and addresses that stand in a license's own text or notice, with a word that each needs.
SENTENCES = [
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification"),
    ("bsl-1.0", "permission", "permission is hereby granted free of charge to any person or organization obtaining"),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty"),
    ("unlicense", "unencumbered", "free and unencumbered software released into the public domain"),
    ("public-domain", "domain", "(released|dedicated|placed|is) (in|into|to) the public domain"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("gpl", "gnu", "gnu org (licenses|copyleft) gpl( [23] 0)?"),
    ("lgpl", "gnu", "gnu org (licenses|copyleft) (lgpl|lesser)( [23] [01])?"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl( 3 0)?"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("bsd", "opensource", "opensource org licenses? bsd( [a-z0-9]+ clause)?"),
    ("mpl-2.0", "mozilla", "mozilla org mpl( 2 0)?"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
]

#: How a name is introduced, surest first, and how likely such a passage states the text's own license.
FORMS = [
    ("spdx license identifier {tag}", 0.99),
    ("(licen[cs]ed|released|distributed|published|available|redistribute it|provided) (and or modify it )?under "
     "(the )?((terms|conditions) (and conditions )?of )?(the |an? )?({name})", 0.95),
    ("(subject to|governed by|covered by|under) (the )?((terms|conditions) of )?(the |an? )?({name})", 0.8),
    ("licen[cs]e (is )?(the |an? )?({name})", 0.8),
    ("({name})", 0.5),
]
_SENTENCE_SCORE = 0.9

_SPACED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


class Rule(NamedTuple):
    label: str
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]
    score: float
    fixed: bool


def _rule(label: str, keywords: str, pattern: str, score: float, fixed: bool = False) -> Rule:
    return Rule(label, frozenset(keywords.encode().split()), re.compile(f" (?:{pattern})(?= )".encode()), score, fixed)


def build_rules() -> list[Rule]:
    """All rules in order: fixed phrases, then each form of all names, with the license sentences after the second."""
    rules = [_rule(label, phrase.split()[0], phrase, 0.5, True) for phrase, label in PHRASES.items()]
    for i, (form, score) in enumerate(FORMS):
        if i == 2:
            rules += [_rule(label, word, text, _SENTENCE_SCORE) for label, word, text in SENTENCES]
        rules += [_rule(label, "spdx" if "{tag}" in form else words, form.format(tag=tag, name=name), score)
                  for label, (tag, words, name) in NAMES.items()]
    return rules


RULES = build_rules()
_KEYWORDS = frozenset().union(*(r.keywords for r in RULES))


class Mention(NamedTuple):
    """Words ``start`` to ``end`` (exclusive, from 0) name a license; ``fixed`` if one of the fixed phrases does."""

    label: str
    start: int
    end: int
    score: float
    fixed: bool


def settle(mentions: list[Mention]) -> list[Mention]:
    """Mentions, given in the order of their rules, less those inside one before; fixed phrases always stay."""
    kept, starts, ends = [], [], []  # intervals that lie in no other, so both lists ascend
    for m in mentions:
        i = bisect_right(starts, m.start)
        inside = i > 0 and ends[i - 1] >= m.end
        if m.fixed or not inside:
            kept.append(m)
        if not inside:
            first, last = bisect_left(starts, m.start), bisect_right(ends, m.end)
            starts[first:max(first, last)], ends[first:max(first, last)] = [m.start], [m.end]
    return kept


def find_licenses(text: bytes) -> tuple[int, list[Mention]]:
    """The number of words of a UTF-8 text and the license mentions in it."""
    words = text.translate(_SPACED).split()
    present = _KEYWORDS.intersection(words)
    if not present:
        return len(words), []
    line = b" ".join([b"", *words, b""])
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    found = []
    for rule in (r for r in RULES if not present.isdisjoint(r.keywords)):
        spans = [m.span() for m in rule.pattern.finditer(line)]
        if spans:
            at = np.searchsorted(spaces, np.array(spans)).tolist()
            found += [Mention(rule.label, start, end, rule.score, rule.fixed) for start, end in at]
    return len(words), settle(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct({"label": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64(),
                               "fixed": pa.bool_()}))
    for batch in by_size(batches):
        counts, found = zip(*(find_licenses(t or b"") for t in batch["text"].cast(pa.binary()).to_pylist())) if len(batch) else ((), ())
        yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(counts, pa.int64()),
                               "licenses": pa.array([[m._asdict() for m in ms] for ms in found], kind)})


def scan_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and the ``licenses`` that each of ``documents (doc_id, text)`` mentions.

    A mention has a ``label``, the words ``start`` to ``end`` it covers, a ``score`` from 0 to 1 for how
    surely such a passage states a license, and ``fixed`` where it is one of the fixed phrases. Words are
    runs of digits, letters and characters beyond ASCII. Null and empty texts have no words; every row
    is scanned on its own, so rows without an id and repeated rows stay. Other columns are dropped.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {id_type}, n_words long, "
               "licenses array<struct<label: string, start: long, end: long, score: double, fixed: boolean>>")
