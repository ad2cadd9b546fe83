"""Personal data against the plain patterns applied one after the other."""

from __future__ import annotations

import hashlib
import random
import re

from tillroll.llm.personal import find_personal_data, label_probabilities

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        odd = digits[::-1]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(odd))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _spans(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text or "") if _valid(kind, m[0])]


def test_spans_match_plain_patterns(spark):
    # Invented data: no address, number or card here belongs to anyone.
    texts = ["write to a.b@c.de_f@g.hi, é x@y, x@y.z. or @a.b", "4111 1111 1111 1111 and 4111-1111-1111-1112 4",
             "1.2.3.4.5.6.7.8 300.1.1.1 001.2.3.255 1.2.3", "+1 (743) 555-3824 +12 +1-2-3-4-5-6-7-8-9+49 30 1234567.",
             None, "", "7" * 5000, "a" * 300_000 + "@b.c", "1 " * 20_000, "+1 " + "(" * 1000, "a@b" + ".c" * 3000]
    pick = random.Random(4)
    texts += ["".join(pick.choice("ab@.+-1230 4(é") for _ in range(80)) for _ in range(400)]
    texts += ["".join(pick.choice("012345678901234567- ") for _ in range(60)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_email int")
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        expected = _spans(text)
        assert [s for s in found[i].spans.split(",") if s and not s.startswith("secret")] == expected, text[:90]
        assert found[i].base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [found[i][f"n_{k}"] for k in PLAIN] == [sum(s.startswith(k) for s in expected) for k in PLAIN]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_credentials_are_added_and_ordinary_strings_are_not(spark):
    # Made-up credentials.
    pick = random.Random(9)
    key = lambda: "".join(pick.choice("0123456789abcdef") for _ in range(40))
    texts = [f'é set token = "{key()}" here' for _ in range(60)]
    texts += [f"chapter-{i}-of-the-long-story went on" for i in range(100, 200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert all(found[i] == "secret:15:55" for i in range(60))
    assert not any(found[i] for i in range(60, 160))


def test_credentials_after_a_name_and_at_the_end_of_a_sentence(spark):
    # Made-up credentials.
    pick = random.Random(5)
    key = lambda: "".join(pick.choice("0123456789abcdef") for _ in range(40))
    forms = ["set token={} here", "API_KEY={}", "my token is {}.", "the password is {}. Then", "MY_2ND_SERVICE_TOKEN={}==\n"]
    texts = [form.format(key()) for form in forms for _ in range(40)]
    texts += [f"chapter-{i}-of-the-long-story.html and part-{i}-of-the-long-story went on" for i in range(100, 300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    for i in range(200):
        start = forms[i // 40].index("{")
        # Digits inside a key can pass for a card number too.
        assert [s for s in found[i].split(",") if s.startswith("secret")] == \
            [f"secret:{start}:{start + 40 + 2 * (i >= 160)}"], texts[i]
    assert not any(found[i] for i in range(200, 400))


def test_reliable_labelers_outvote_a_noisy_one():
    counts = {"110": 400, "111": 420, "000": 900, "001": 880, "100": 20, "010": 20}
    chance = label_probabilities(counts)
    assert chance["110"] > 0.9 and chance["001"] < 0.1


def test_long_lists_of_matches_keep_their_places(spark):
    # Made-up addresses, more than are placed in one go, with a character outside ASCII before each.
    for count in (63, 64, 65, 200):
        text = " ".join(f"é user{i}@example.org" for i in range(count))
        found = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
        assert found.spans.split(",") == [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"user\d+@example\.org", text)]
