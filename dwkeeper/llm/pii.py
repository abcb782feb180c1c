"""Personal data in texts: patterns propose spans, checksums and context decide on them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Kinds whose spans depend on the span alone, then those that this module adds.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]++)(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
#: Letters and digits of an account number by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
#: Words that make a nearby span of the kind likelier, and those that speak against it.
CONTEXT = {"iban": (("iban", "account", "bank", "konto", "compte", "cuenta"), ()),
           "ssn": (("ssn", "social", "security", "taxpayer"), ("order", "invoice", "part", "version", "isbn"))}
#: Scores before context: a mod-97 checksum is strong evidence, a shape alone is weak.
PRIOR = {"iban": 0.9, "ssn": 0.4}
CONTEXT_CHARS, CONTEXT_STEP, THRESHOLD = 60, 0.3, 0.6


def luhn(digits: str) -> bool:
    """The check that card numbers pass."""
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(iban: str) -> bool:
    """The check that international bank account numbers pass."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and dotted domain, found from each @ so that long runs cost no more."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            end = match.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that pass their check, without the upper-case words that may follow them.

    A number ends where its country's length is reached; without such an end the whole match is
    tried, and for other countries every end at a space, the longest first.
    """
    at = 0
    while match := _IBAN.search(text, at):
        start, at = match.start(), match.start() + 1
        ends = [match.end(), *(start + k for k in range(len(match[0]) - 1, 0, -1) if match[0][k] == " ")]
        length = IBAN_LENGTHS.get(match[0][:2])
        fitting = [end for end in ends if end - start - text.count(" ", start, end) == length]
        for end in fitting or (ends[:1] if length else ends):
            iban = text[start:end].replace(" ", "")
            if 15 <= len(iban) <= 34 and mod97(iban):
                yield start, end
                at = end
                break


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _score(kind: str, text: str, start: int, end: int) -> float:
    near = set(re.findall(r"\w+", (text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]).lower()))
    support, against = CONTEXT[kind]
    return PRIOR[kind] + CONTEXT_STEP * (not near.isdisjoint(support)) - CONTEXT_STEP * (not near.isdisjoint(against))


def find_spans(text: str | None) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of personal data, by start and then in the order of ``KINDS``.

    Positions count code points, ends are exclusive. Spans of different kinds may overlap.
    """
    if not text:
        return []
    found = [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if m[2] and all(len(x := part.lstrip("0")) <= 3 and int(x or 0) <= 255 for part in m.groups()):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() < 40 and 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((*m.span(), "phone"))
    for span in _ibans(text):
        if _score("iban", text, *span) >= THRESHOLD:
            found.append((*span, "iban"))
    for m in _SSN.finditer(text):
        if _score("ssn", text, *m.span()) >= THRESHOLD:
            found.append((*m.span(), "ssn"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def mask(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
    """The text with each span, or run of overlapping ones, replaced by its first kind in brackets."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if spans else text


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, masked = [], []
        for text in batch["text"]:
            text = text.as_py()
            spans.append(find_spans(text))
            masked.append(mask(text, spans[-1]))
        kept = [batch[n] if n != "text" else pa.array(masked, pa.string()) for n in batch.schema.names]
        rows = pa.array([[{"start": a, "end": b, "kind": k} for a, b, k in s] for s in spans], _SPANS)
        yield pa.RecordBatch.from_arrays([*kept, rows], [*batch.schema.names, "pii_spans"])


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``text`` masked and ``pii_spans array<struct<start, end, kind>>`` added.

    Spans refer to the given text. Null and empty texts stay as they are, with no spans. Other
    columns pass through; one named ``pii_spans`` is replaced.
    """
    documents = documents.drop("pii_spans")
    spans = T.StructType.fromDDL("pii_spans array<struct<start: long, end: long, kind: string>>")
    return documents.mapInArrow(_run, T.StructType([*documents.schema.fields, *spans.fields]))
