"""Secrets and personal data against Python's re. All credentials, addresses
and numbers here are made up for the tests."""

import hashlib
import random
import re

import pytest

from logtide.llm.personal_data import personal_spans
from logtide.llm.secrets import secret_spans
from tests.llm.frames import ODD_TEXTS, documents


def luhn(value):
    ds = [int(c) for c in reversed(re.sub("[ -]", "", value))]
    return 12 <= len(ds) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(ds)) % 10 == 0


SECRETS = {
    "assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: luhn(m[0])),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m[0])) <= 15),
}
PIECES = {
    "secrets": ["token", "PassWord", "api_key", "apikey", "secret", " ", "=", ": ", "'", '"', "abcdef0123456789", "AKIA", "ABCDEFGHIJ1234567890",
                "deadbeef", "00", ".", "é", "😀", "\n", "x/y+z==", "zz", "ſecret"],
    "personal": ["a.b", "@", "x-y.org", ".", "mail", "+1 ", "(555) ", "0100", "-", " ", "4111 1111 1111 1111", "4111111111111111", "255", "256", "1.2.3.4",
                 "é", "😀", "\n", "%", "7", "12", "phone", "+"],
}


def by_hand(kinds, text):
    text = text or ""
    found = [(m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, (p, ok)) in enumerate(kinds.items()) for m in re.finditer(p, text) if ok(m)]
    counts = [sum(f[1] == i for f in found) for i in range(len(kinds))]
    return (*counts, hashlib.sha256(",".join(f[2] for f in sorted(found)).encode()).hexdigest())


@pytest.mark.parametrize("name, kinds, find", [("secrets", SECRETS, secret_spans), ("personal", PERSONAL, personal_spans)])
def test_base_findings_same_as_python(spark, name, kinds, find):
    rng = random.Random(11)
    texts = ["".join(rng.choices(PIECES[name], k=rng.randint(1, 14))) for _ in range(1500)] + ODD_TEXTS
    texts += ["1" * 30_000, "a." * 20_000 + "@b" + ".c" * 20_000, "+" + "1 " * 9_000, "1." * 9_000, "token=" * 3_000]
    rows = {r.doc_id: r for r in find(documents(spark, texts)).collect()}
    expected = {i: by_hand(kinds, t) for i, t in enumerate(texts)}
    assert {i: tuple(r)[1 : 2 + len(kinds)] for i, r in rows.items()} == expected
    for i, text in enumerate(texts):
        base = [s for s in rows[i].spans.split(",") if s.split(":")[0] in kinds]
        assert hashlib.sha256(",".join(base).encode()).hexdigest() == expected[i][-1]


def test_opaque_tokens_are_secrets_of_one_owner_only(spark):
    live, example, shared = "Live7" * 6, "Copied9" * 5, "0123456789abcdef0123"
    docs = documents(spark, [(i, f"use {example} and {shared}") for i in range(4)] + [(9, f"my {live}")])
    docs = docs.selectExpr("doc_id", "text", "if(doc_id = 9, 'me/code', concat('team', doc_id, '/docs')) source")
    rows = {r.doc_id: r for r in secret_spans(docs).collect()}
    assert rows[9].spans == "opaque:3:33" and (rows[9].n_live, rows[9].n_copied) == (1, 0)
    assert rows[0].spans == "hex:44:64" and (rows[0].n_live, rows[0].n_copied) == (0, 1)


def test_found_identifiers_lead_to_further_patterns(spark):
    numbers = [f"KD-{20431 + i}" for i in range(12)]
    docs = [f"customer +1 (555) 555-{i:04}" for i in range(300)] + [f"customer {n}" for n in numbers] + [f"folder {n}" for n in numbers] + ["folder QX-77310", "box QX-99310"]
    rows = {r.doc_id: r.spans for r in personal_spans(documents(spark, docs)).collect()}
    assert rows[len(docs) - 2] == "identifier:7:15" and rows[len(docs) - 1] == ""


def test_many_matches_in_one_text(spark):
    """A log of addresses, as long as a server writes in a day."""
    text = "".join(f"from 10.{i % 256}.0.7\n" for i in range(200_000))
    row = personal_spans(documents(spark, [text])).first()
    assert row.n_ip == 200_000 and row.base_sha256 == by_hand(PERSONAL, text)[-1]
    row = secret_spans(documents(spark, ["0123456789abcdef " * 50_000])).first()
    assert row.n_hex == 50_000


def test_whole_word_before_an_identifier_counts(spark):
    word = "Kunden" * 12
    docs = [f"{word} +1 (555) 555-{i:04}" for i in range(100)] + [f"{word} KD-20431", f"{word[6:]} KD-20431"]
    rows = {r.doc_id: r.spans for r in personal_spans(documents(spark, docs)).collect()}
    assert rows[100] == f"identifier:{len(word) + 1}:{len(word) + 9}" and rows[101] == ""


def test_identifiers_after_trusted_words_are_found(spark):
    known = [f"we have customer +1 (555) 555-01{i:02} on file" for i in range(40)]
    docs = documents(spark, [*known, "then customer KD-20431 called", "part KD-99431 is out"])
    rows = {r.doc_id: r for r in personal_spans(docs).collect()}
    assert rows[40].spans == "identifier:14:22" and rows[41].spans == ""
    assert rows[0].spans == "phone:17:34"


@pytest.mark.parametrize("find", [secret_spans, personal_spans])
def test_empty_table_null_keys_and_repeated_rows(spark, find):
    assert find(documents(spark, [])).count() == 0
    rows = find(documents(spark, [(None, "token=0123456789abcdef")] * 2 + [(1, None)], source=None)).collect()
    assert len(rows) == 3 and rows[0].base_sha256
