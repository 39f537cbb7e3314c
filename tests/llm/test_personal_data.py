"""Spans against the plain patterns, and known answers.  All personal data here is made up."""

import random
import re
import time

import pytest

from martflow.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _plain(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 13 <= len(digits) <= 19 and _luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15
            ):
                found.append((kind, *m.span()))
    return found


def test_base_kinds_match_the_plain_patterns():
    rng = random.Random(3)
    parts = ["a", "b.c", "@", ".", "-", "_", " ", "1", "255", "256", "007", "+", "4111 1111 1111 1111", "(", "é", "x@y.zz",
             "10.0.0.1", "+49 30 1234567", "%", "4111111111111111"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14)))
        assert [s[:3] for s in pd.spans_in(text) if s[0] in pd.BASE_KINDS] == _plain(text), text


def test_checksums_and_context():
    text = 'IBAN GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32; token = "a1b2c3d4e5f6a7b8c9" or a1b2c3d4e5f6a7b8c9'
    spans = [(kind, text[a:b]) for kind, a, b, _ in pd.spans_in(text) if kind not in pd.BASE_KINDS]
    assert spans == [("iban", "GB82 WEST 1234 5698 7654 32"), ("secret", "a1b2c3d4e5f6a7b8c9"), ("secret", "a1b2c3d4e5f6a7b8c9")]
    far = "a1b2c3d4e5f6a7b8c9" + " word" * 20
    assert pd.spans_in(far) == []


@pytest.mark.parametrize("after", ["", ".", " Please pay", " Bank", " 2024", " AND 12 MORE", " DE89370400440532013000", "\nBIC COBADEFF"])
@pytest.mark.parametrize("account", ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "NO9386011117947", "MT84MALT011000012345MTLCAST001S"])
def test_accounts_end_where_their_country_says(account, after):
    text = f"IBAN {account}{after}"
    found = [text[a:b] for kind, a, b, _ in pd.spans_in(text) if kind == "iban"]
    assert found == [account] + ["DE89370400440532013000"] * (after.startswith(" DE"))
    assert pd.redacted(text).startswith("IBAN [IBAN]")


def test_accounts_of_other_countries_end_with_a_word():
    account = "DZ580002100001113000000570"
    for after in ("", " Bank", " now"):
        assert [s[1:3] for s in pd.spans_in(account + after) if s[0] == "iban"] == [(0, len(account))]
    assert [s for s in pd.spans_in("DE88370400440532013000 Bank, DE8937040044053201300 and DE893704004405320130001") if s[0] == "iban"] == []


def test_secrets_of_any_length():
    for length in (16, 256, 257, 5000):
        secret = ("a1B2_" * length)[:length]
        assert pd.redacted(f"the key {secret}, kept") == "the key [SECRET], kept"


def test_long_texts_take_linear_time():
    started = time.time()
    for text in ("a" * 10**6 + "@", "a@" * 300_000, "9" * 10**6, "1." * 300_000, "+1 " * 300_000, "A1" * 10**6, "AB12 " * 200_000, "+1" + " " * 10**6):
        pd.spans_in(text)
    assert time.time() - started < 30


def test_query_columns_and_redaction(spark, documents_of, tmp_path):
    rows = [(1, "mail é me@example.com or +1 (212) 555-0100"), (2, None), (3, ""), (3, "4111 1111 1111 1111"), (None, "10.0.0.256")]
    documents_of(rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {(r.doc_id, r.spans): tuple(r)[1:5] for r in pd.find_personal_data(spark, str(tmp_path)).collect()}
    assert got == {
        (1, "email:7:21,phone:25:42"): (1, 0, 0, 1), (2, ""): (0, 0, 0, 0), (3, ""): (0, 0, 0, 0),
        (3, "card:0:19"): (0, 0, 1, 0), (None, ""): (0, 0, 0, 0),
    }
    table = documents_of([(i, t, "x") for i, t in rows], "spans long, text string, kind string")
    assert sorted((r.text for r in pd.redact(table).collect()), key=str) == sorted(
        ["mail é [EMAIL] or [PHONE]", None, "", "[CARD]", "10.0.0.256"], key=str
    )
    assert pd.personal_spans(documents_of([])).count() == 0
