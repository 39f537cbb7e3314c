"""Personal data in texts: patterns propose spans, checksums confirm them, context weighs them.

Every kind has a pattern, a check of what it proposed (Luhn for card numbers,
length and remainder by 97 for bank accounts, the range of address parts) and a
starting score, which rises when a word that goes with the kind stands shortly
before.  Spans of the base kinds always stay; of the other kinds only those
whose score reaches a minimum.

The patterns run in time proportional to the text, also on words of millions
of characters, and only on texts that hold a digit or an at sign.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.sources import tables

BASE_KINDS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.6
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.35

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_ACCOUNT_START = re.compile(r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
_ACCOUNT_CHARS = {c: int(c, 36) for c in "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
MIN_ACCOUNT_LENGTH, MAX_ACCOUNT_LENGTH = 15, 34
# Characters of an international bank account number, by country.
ACCOUNT_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document, counted by kind and as digests.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_sha256`` (digest of these kinds' spans) and ``spans``, each span
    written ``kind:start:end`` with offsets in characters, end exclusive.
    """
    found = personal_spans(tables.read_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(F.size(F.filter("spans", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_written(base), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _luhn(match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (doubled + sum(digits[::-2])) % 10 == 0


def _address_parts(match: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.split("."))


def _phone_length(match: str) -> bool:
    return 9 <= sum(c.isdigit() for c in match) <= 15


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts, read from their first four characters up to where their country's numbers end.

    What follows may look like more of the number, so the text alone does not
    tell its end.  For countries without a listed length it is the last place
    at which a word ends and the remainder is right.
    """
    free = 0
    for start in _ACCOUNT_START.finditer(text):
        if start.start() < free:
            continue
        length = ACCOUNT_LENGTHS.get(start[0][:2])
        head = int("".join(str(int(c, 36)) for c in start[0]))
        rest, at, end = 0, start.end(), 0
        for n in range(5, (length or MAX_ACCOUNT_LENGTH) + 1):
            at += text[at : at + 1] == " "
            if text[at : at + 1] not in _ACCOUNT_CHARS:
                break
            value = _ACCOUNT_CHARS[text[at]]
            rest = (rest * (10 if value < 10 else 100) + value) % 97
            at += 1
            if n >= (length or MIN_ACCOUNT_LENGTH) and text[at : at + 1] not in _ACCOUNT_CHARS:
                if (rest * 10**6 + head) % 97 == 1:
                    end = at
        if end:
            yield start.start(), end
            free = end


def _mixed(match: str) -> bool:
    return any(c.isdigit() for c in match) and any(c.isalpha() for c in match)


def _matches(pattern: str, check: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text) if check(match[0]))


# kind: (what finds it, starting score, words that go with it)
RULES = {
    "ip": (_matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _address_parts), 0.6, r"\b(ip|address|host|server)\b"),
    "card": (_matches(r"[0-9](?:[ -]?[0-9])++", _luhn), 0.6, r"\b(card|visa|mastercard|credit|karte|carte|tarjeta)\b"),
    "phone": (_matches(r"\+[0-9][ ().0-9-]+[0-9]", _phone_length), 0.6, r"\b(phone|tel|call|mobile|fax|telefon)\b"),
    "iban": (_accounts, 0.9, r"\b(iban|account|konto|cuenta)\b"),
    "secret": (
        _matches(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}+", _mixed), 0.3, r"\b(token|key|secret|password|passwd)\b",
    ),
}
_RULES = {kind: (find, score, re.compile(near, re.I)) for kind, (find, score, near) in RULES.items()}


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their at signs so that long words are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def spans_in(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of every span, by kind and then start."""
    found = [("email", a, b, 0.95) for a, b in _emails(text)]
    for kind, (find, score, near) in _RULES.items():
        for a, b in find(text):
            close = near.search(text, max(0, a - CONTEXT_CHARS), a) is not None
            total = round(min(1.0, score + CONTEXT_SCORE * close), 2)
            if kind in BASE_KINDS or total >= MIN_SCORE:
                found.append((kind, a, b, total))
    return found


def _rows_to_search(texts: pa.Array) -> np.ndarray:
    return np.flatnonzero(
        pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False).to_numpy(zero_copy_only=False)
    )


def personal_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``spans`` (kind, start, end, score) of every whole text.

    Offsets count characters; the end is exclusive.  A null or empty text has
    no spans.  Every input row gives one output row; other columns are left out.
    """
    texts = documents.select(F.col(id_column), F.col(text_column).alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            spans: list[list] = [[] for _ in range(batch.num_rows)]
            rows = _rows_to_search(batch.column(1))
            for row, text in zip(rows.tolist(), batch.column(1).take(pa.array(rows)).to_pylist()):
                spans[row] = [dict(zip(("kind", "start", "end", "score"), s)) for s in spans_in(text)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=[id_column, "spans"])

    empty = documents.sparkSession.createDataFrame([], f"spans {_SPAN}").schema[0]
    return texts.mapInArrow(search, T.StructType([texts.schema[0], empty]))


def redacted(text: str) -> str:
    """The text with each span replaced by its kind in brackets; overlapping ones by the first's."""
    out, end = [], 0
    for kind, a, b, _ in sorted(spans_in(text), key=lambda s: (s[1], -s[2])):
        if a >= end:
            out += [text[end:a], f"[{kind.upper()}]"]
        end = max(end, b)
    return "".join(out) + text[end:]


def redact(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """All rows and columns, with the personal data in the text column masked.

    Null and empty texts stay as they are.
    """

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_column)
            texts = batch.column(at)
            rows = _rows_to_search(texts)
            new = [redacted(t) for t in texts.take(pa.array(rows)).to_pylist()]
            hit = np.zeros(len(texts), bool)
            hit[rows] = True
            columns = batch.columns
            columns[at] = pc.replace_with_mask(texts, pa.array(hit), pa.array(new, texts.type))
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return documents.mapInArrow(mask, documents.schema)
