"""Secrets and personal data against the plain patterns.

All credentials, addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import random
import re

from ridelake.llm.personal_data import find_personal_data, personal_data, sanitize
from ridelake.llm.secret_scan import find_secrets, known_secrets, train

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_entities_equal_the_plain_patterns():
    rng = random.Random(3)
    for _ in range(6000):
        text = "".join(rng.choice(["a", "b@", "@", ".", "c.d", "1", "25", "300", "+", "-", " ", "é", "%"]) for _ in range(14))
        emails = [m.span() for m in EMAIL.finditer(text)]
        ips = [m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        found = personal_data(text)
        assert [(a, b) for a, k, b in found if k == 0] == emails, text
        assert [(a, b) for a, k, b in found if k == 1] == ips, text


def test_cards_phones_and_long_texts():
    text = "card 4111 1111-1111 1111, not 4111 1111 1111 1112; call +49 (30) 123-4567 or +1 2"
    assert [(k, text[a:b]) for a, k, b in personal_data(text)] == [(2, "4111 1111-1111 1111"), (3, "+49 (30) 123-4567")]
    assert sanitize(text, personal_data(text)).startswith("card [card], not 4111")
    assert personal_data("1" * 300_000 + "a" * 300_000) == []


def test_terms_that_reveal_an_address(spark):
    rng = random.Random(1)
    filler = lambda n: " ".join(rng.choice(["some", "word", "here", "then", "also"]) for _ in range(n))
    rows = [(i, f"{filler(9)} ask Zanzibarro at who@mail.example about {filler(5)}") for i in range(5)]
    rows += [(i, filler(40)) for i in range(10, 60)] + [(70, None), (71, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [(k, a, b) for a, k, b in r["found"]] for r in find_personal_data(docs).collect()}
    assert len(found) == len(rows) and found[70] == found[71] == found[10] == []
    texts = dict(rows)
    assert {texts[i][a:b] for i in range(5) for k, a, b in found[i] if k == 4} >= {"Zanzibarro"}
    assert all("some" != texts[i][a:b] for i in range(5) for _, a, b in found[i])


def test_known_and_random_secrets(spark):
    text = "API_KEY = 'abc123' token: x AKIA" + "A1" * 9 + " " + "0af" * 8
    assert [(k, text[a:b]) for a, k, b in known_secrets(text)] == [
        (0, "API_KEY = 'abc123"), (1, "AKIA" + "A1" * 9), (2, "0af" * 8)
    ]
    rng = random.Random(7)
    secret = "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789") for _ in range(32))
    words = ["internationalisation_settings", "configuration", "some-longer-identifier-name", "ordinary", "documentation"]
    rows = [(i, " ".join(rng.choices(words, k=30))) for i in range(80)] + [(90, f"see {secret} now"), (91, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [tuple(x) for x in r["found"]] for r in find_secrets(docs, train(docs)).collect()}
    assert found.pop(90) == [("random", 4, 36)] and not any(found.values())
