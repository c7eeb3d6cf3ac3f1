"""Find personal data in texts, also where it is disguised, with places in the original text.

Plain identifiers are found first. Then a transducer rewrites disguises: look-alike letters and digits, digits spelled
as words, and "at" and "dot" in place of their signs. It notes which source characters every written character stands
for, so identifiers found in the rewritten text map back to the source.

A bare "at" counts only before a domain with a spelled "dot". "jane at example.com" isn't found, as "look at example.com"
and "contact us at example.com" have the same form and name no address.
"""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"

# A name before @ is taken from the sign backwards, so text without the sign costs nothing.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_IN_NAME = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕһԁвкмнтАВЕКМНОРСТУХІЈЅαοινρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijshdbkmhtABEKMHOPCTYXIJSaoivpuABEZHIKMNOPTYX"))
SPELLED = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
_DIGIT = "|".join(SPELLED)
_LIKE = f"[！-～　٠-٩۰-۹०-९{''.join(LOOK_ALIKES)}]"
_HIDDEN = "[\u00ad\u200b-\u200f\u2060\ufeff]"
_DISGUISE = re.compile(
    rf"(?P<hidden>{_HIDDEN}+)"
    r"|(?P<at>\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*| +at +(?=[\w-]+(?: +dot +[\w-]+)+))"
    r"|(?P<dot>\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*| +dot +(?=\w))"
    rf"|(?P<digits>\b(?:{_DIGIT})(?:[\s-]+(?:{_DIGIT}|[0-9]))*\b)"
    rf"|(?P<like>{_LIKE})",
    re.IGNORECASE,
)
#: Each starts with a plain string or a few characters, which is much faster to look for than any disguise at once.
_SIGNS = [re.compile(r"[\[({<]\s*(?:at|@|dot|\.)\s*[\])}>]", re.IGNORECASE)]
# A spelled digit matters only beside another digit, or after the plus sign of a phone number.
_SIGNS += [re.compile(rf"{word}(?:[\s-]+|\.)(?:{_DIGIT}|[0-9])") for word in SPELLED]
_SIGNS += [re.compile(rf"[0-9][ .-](?:{_DIGIT})"), re.compile(rf"\+[ ().0-9-]*+(?:{_DIGIT})")]
_FOREIGN_SIGN = re.compile(f"{_HIDDEN}|{_LIKE}")
_SPELLED_DIGIT = re.compile(rf"{_DIGIT}|[0-9]", re.IGNORECASE)


def _emails(text: str) -> list[tuple[int, int]]:
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and not _NOT_IN_NAME.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at)
        if domain and start < at:
            out.append((start, free := domain.end()))
        at = text.find("@", max(at + 1, free))
    return out


def _luhn(digits: str) -> bool:
    twice = (int(d) * 2 for d in digits[-2::-2])
    return (sum(d - 9 * (d > 9) for d in twice) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """Undisguised identifiers as kind, start and end, by kind and then by place."""
    out = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            out.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


def rewrite(text: str) -> tuple[str, list[int], list[int]]:
    """The text without its disguises, and for each character where its source starts and ends."""
    out: list[str] = []
    starts: list[int] = []
    ends: list[int] = []

    def put(chars: str, start: int, end: int) -> None:
        out.append(chars)
        starts.extend([start] * len(chars))
        ends.extend([end] * len(chars))

    done = 0
    for m in _DISGUISE.finditer(text):
        out.append(text[done : m.start()])
        starts.extend(range(done, m.start()))
        ends.extend(range(done + 1, m.start() + 1))
        done = m.end()
        if m["at"] or m["dot"]:
            put("@" if m["at"] else ".", *m.span())
        elif m["digits"]:
            for digit in _SPELLED_DIGIT.finditer(m[0]):
                put(SPELLED.get(digit[0].lower(), digit[0]), m.start() + digit.start(), m.start() + digit.end())
        elif m["like"]:
            char = m[0]
            number = unicodedata.digit(char, None)
            put(str(number) if number is not None else LOOK_ALIKES.get(char) or unicodedata.normalize("NFKC", char), *m.span())
    out.append(text[done:])
    starts.extend(range(done, len(text)))
    ends.extend(range(done + 1, len(text) + 1))
    return "".join(out), starts, ends


def _maybe_disguised(text: str) -> bool:
    """Whether rewriting the text can bring up another identifier; a quick test that never misses one."""
    lower = text.lower()
    return (
        " dot " in lower
        or any(sign.search(lower) for sign in _SIGNS)
        or (not text.isascii() and _FOREIGN_SIGN.search(text) is not None)
    )


def find(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All identifiers by kind and place.

    A disguised one is added where no plain one of its kind stands, or only a part of it for addresses, as the end of
    an address whose first letters are disguised. An address such as one@example.com is plain as it stands.
    """
    if not text:
        return []
    found = [(*span, False) for span in find_plain(text)]
    if _maybe_disguised(text):
        plain, starts, ends = rewrite(text)
        for kind, first, last in find_plain(plain):
            start, end = starts[first], ends[last - 1]
            part = kind in ("email", "ip")
            taken = any(
                k == kind and s < end and start < e and not (part and start <= s and e <= end and e - s < end - start)
                for k, s, e, _ in found
            )
            if not taken and text[start:end] != plain[first:last]:
                found.append((kind, start, end, True))
    return sorted(found, key=lambda x: (KINDS.index(x[0]), x[1]))


def personal_data(text: Column) -> Column:
    """The identifiers of each text, with start and end in characters, end exclusive; none for a missing text."""

    def spans(column: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "disguised")
        rows = [[dict(zip(names, x)) for x in find(t)] for t in column.to_pylist()]
        item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])
        return pa.array(rows, pa.list_(item))

    return F.arrow_udf(spans, SPANS)(text)
