"""Find e-mail and IP addresses, card and phone numbers, disguised ones included.

Plain identifiers are found in the text as it stands.  A second look goes through
a normalised text, in which look-alike letters, spelled digits and "at"/"dot" in
place of the signs are undone.  The normaliser remembers where each character came
from, so what it reveals is reported as a span of the original text.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
_DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++)+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")


def emails(text: str) -> list[Span]:
    """Addresses, found from their @ so that long words cost no repeated scans."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and not _LOCAL_END.match(text, start - 1):
            start -= 1
        if start < m.start():
            found.append((start, m.end()))
            free = m.end()
    return found


def ips(text: str) -> list[Span]:
    """Groups of four numbers up to 255 within runs of dotted numbers."""
    found = []
    for m in _DOTTED.finditer(text):
        parts, at = m.group().split("."), m.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k : k + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                found.append((at, end))
            at = end + 1
    return found


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def cards(text: str) -> list[Span]:
    """Runs of 13 to 19 digits with a valid check digit."""
    found = []
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _NOT_DIGIT.sub("", m.group())
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(m.span())
    return found


def phones(text: str) -> list[Span]:
    """International numbers of 9 to 15 digits."""
    return [m.span() for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m.group())) <= 15] if "+" in text else []


def plain_spans(text: str) -> dict[str, list[Span]]:
    """Undisguised identifiers by kind, in order."""
    return {"email": emails(text) if "@" in text else [], "ip": ips(text), "card": cards(text), "phone": phones(text)}


# Letters of other scripts that look like the Latin letter below them.
_LOOK_ALIKES = str.maketrans(
    "авеѕіјкмнорстухԁɡһΑΒΕΖΗΙΚΜΝΟΡΤΥΧοανρυАВЕКМНОРСТУХ",
    "abesijkmhopctyxdghABEZHIKMNOPTYXoavpuABEKMHOPCTYX",
)
_FOREIGN = re.compile("[ɐ-ʯͰ-ԯ٠-٩۰-۹०-९⁰-₟①-⓿！-～\U0001d400-\U0001d7ff]")

_DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?:" + "|".join(_DIGITS) + ")"
_DISGUISE = re.compile(
    rf"""(?P<hidden>[­​-‍⁠﻿]+)
    |(?P<at>(?<!\s)\s*+[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*|(?<=[a-z0-9])\s+at\s+(?=[a-z0-9-]+(?:\s*[\[({{<]\s*dot\s*[\])}}>]\s*|\s+dot\s+)[a-z0-9]))
    |(?P<dot>(?<!\s)\s*+[\[({{<]\s*(?:dot|\.)\s*[\])}}>]\s*|(?<=[a-z0-9])\s+dot\s+(?=[a-z0-9]))
    |(?P<digits>\b(?:plus[\s-]+)?{_DIGIT}(?:[\s,-]+{_DIGIT})+\b)""",
    re.IGNORECASE | re.VERBOSE,
)
_HINT = re.compile(rf"[­​-‍⁠﻿]|[\[({{<]\s*(?:at|@|dot|\.)\s*[\])}}>]|\sdot\s|\b{_DIGIT}[\s,-]+{_DIGIT}\b", re.IGNORECASE)


def _latin(match: re.Match) -> str:
    """The ASCII character that one character stands for, or itself."""
    plain = unicodedata.normalize("NFKC", match.group()).translate(_LOOK_ALIKES)
    if len(plain) == 1 and not plain.isascii() and plain.isdigit():
        plain = str(unicodedata.digit(plain))
    return plain if len(plain) == 1 and plain.isascii() else match.group()


def normalise(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """Undo disguises.

    Returns the plain text and its rewritten parts, in order: start and end in the
    plain text, start and end in the original.
    """
    plain = _FOREIGN.sub(_latin, text)
    changed = [(k, k + 1, k, k + 1) for k in (m.start() for m in _FOREIGN.finditer(text)) if plain[k] != text[k]]
    out, parts, last, size = [], [], 0, 0
    for m in _DISGUISE.finditer(plain):
        kind = m.lastgroup
        new = {"hidden": "", "at": "@", "dot": "."}.get(kind)
        if new is None:
            words = re.split(r"[\s,-]+", m.group().lower())
            new = "".join("+" if w == "plus" else _DIGITS[w] for w in words)
        out += [plain[last : m.start()], new]
        size += m.start() - last
        parts.append((size, size + len(new), m.start(), m.end()))
        size, last = size + len(new), m.end()
    out.append(plain[last:])
    if changed:  # one character for one: shift them by what was rewritten before
        starts = [p[2] for p in parts]
        for _, _, a, b in changed:
            k = bisect_right(starts, a) - 1
            if k < 0 or a >= parts[k][3]:
                shift = parts[k][1] - parts[k][3] if k >= 0 else 0
                parts.append((a + shift, b + shift, a, b))
        parts.sort()
    return "".join(out), parts


def disguised_spans(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Identifiers that only the normalised text shows, as spans of the original.

    A span within a plain one of its kind is left out.
    """
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    if not _HINT.search(text) and (text.isascii() or not _FOREIGN.search(text)):
        return found
    clear, parts = normalise(text)
    if not parts:
        return found
    starts = [p[0] for p in parts]

    def source(place: int, end: bool) -> int:
        """Where a place between two characters was before."""
        k = bisect_right(starts, place - end) - 1
        if k < 0:
            return place
        a, b, c, d = parts[k]
        if place - end < b:
            return d if end else c
        return place - b + d

    for kind, spans in plain_spans(clear).items():
        for a, b in spans:
            if any(p[0] < b and p[1] > a for p in parts[max(0, bisect_right(starts, a) - 1) : bisect_right(starts, b)]):
                start, end = source(a, False), source(b, True)
                if not any(s <= start and end <= e for s, e in plain[kind]):
                    found[kind].append((start, end))
    return found


def _listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in sorted(spans[kind]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text.

    docs needs doc_id and text.  Returns one row per input row: doc_id, the number of
    undisguised identifiers by kind (n_email, n_ip, n_card, n_phone), n_disguised,
    base_sha256 (of the undisguised spans, written like spans) and spans: every
    kind:start:end, by kind and start, joined by commas.  Places count characters,
    the end is exclusive.  A null text is empty and has no span.
    """
    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, n_disguised long, base_sha256 string, spans string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = plain_spans(text)
                more = disguised_spans(text, base)
                both = {kind: base[kind] + more[kind] for kind in KINDS}
                rows.append((*(len(base[k]) for k in KINDS), sum(map(len, more.values())), hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(both)))
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            kinds = [pa.int64()] * 5 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                names=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "n_disguised", "base_sha256", "spans"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, schema)
