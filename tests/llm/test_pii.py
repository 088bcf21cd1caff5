"""Personal-data spans against the patterns applied one by one. All data are made up."""

from __future__ import annotations

import re
import time
from hashlib import sha256

import numpy as np

from cratedig.llm.pii import classifier, inputs, likely, luhn, masked, personal_data, spans_of
from tests.llm.texts import documents, made_up_texts

TEXTS = [
    "mail a.b+c@mail.example.com, call +1 (555) 010-4477 now",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112 from 10.0.0.300 and 192.0.2.17.",
    "1.2.3.4.5 a@b c@d.e- 12 345 +49 30 123456 (555) 010-4477 é x@y.org",
    "reach me: jane (at) example (dot) com or 555-234-9911",
    "9" * 4000 + " 0000.1.1.1",
    "0" * 5000 + ".1.1.1 and 1." + "0" * 5000 + "256.1.1 but 1.2.3.4.5.6.7.8",
    "a@b.co_x@y.com a@b a@b@c.de @x.y %@-.-.- 1.2.3 4.5.6.7",
]


def by_hand(text):
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, "email", m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if max(float(x) for x in m[0].split(".")) <= 255:
            found.append((m.start(), 1, "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"\D", "", m[0])
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1]))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub(r"\D", "", m[0])) <= 15:
            found.append((m.start(), 3, "phone", m.end()))
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_base_spans_match_the_patterns(spark):
    texts = made_up_texts(60) + TEXTS * 5
    got = {r.doc_id: r for r in personal_data(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        base = by_hand(text or "")
        assert got[i].base_sha256 == sha256(",".join(base).encode()).hexdigest(), text
        assert {*base} <= {*got[i].spans.split(",")} | {""}
        assert got[i].n_email == sum(s.startswith("email") for s in base) and got[i].n_phone == sum(s.startswith("phone") for s in base)
    assert "email:10:37" in got[len(texts) - 4].spans  # written out, so no base pattern finds it


def test_masked_documents(spark):
    docs = documents(spark, TEXTS[:5] + [None, ""])
    clean = masked(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[0] == "mail <email>, call <phone> now" and texts[5] is None and texts[6] == ""
    assert masked(docs.limit(0)).count() == 0
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_overlapping_spans_are_masked_whole(spark):
    # Made-up addresses that hold an IP or a card number, and a card number that runs into an address.
    texts = ["at 10.0.0.1@host.com now", "to a.4111111111111111.jane@host.com.", "4111 1111 1111 1111.jane@host.com and x@y.org"]
    clean = {r.doc_id: r.text for r in masked(documents(spark, texts)).collect()}
    assert clean == {0: "at <email> now", 1: "to <email>.", 2: "<card> and <email>"}


def test_long_texts_take_linear_time():
    # Made up: runs of a million characters and 100,000 phone numbers, each a matter of seconds.
    for text, count in [("x" * 1_000_000 + "@", 0), ("9" * 1_000_000 + ".1", 0), ("+1 555 010 4477, (555) 234-9911; " * 100_000, 200_000)]:
        start = time.process_time()
        assert len(spans_of(text)) == count
        assert time.process_time() - start < 30


def test_likelihoods_follow_the_reliable_labelers():
    # Made up: three labelers agree with a hidden truth nearly always, the last one votes at random.
    draw = np.random.default_rng(4)
    truth = draw.random(20_000) < 0.3
    votes = np.zeros(len(truth), int)
    for i, right in enumerate((0.95, 0.9, 0.9, 0.5)):
        votes += np.where(draw.random(len(truth)) < right, truth, ~truth).astype(int) * 3**i + 3**i
    patterns, which, counts = np.unique(votes, return_inverse=True, return_counts=True)
    hit = likely(patterns, counts.astype(float))
    by_count = np.bincount(which, truth) / counts  # share of true ones for each pattern
    assert np.abs(hit - by_count)[counts > 200].max() < 0.1
    features = np.zeros(len(patterns), int)
    accepted = inputs(patterns, features) @ classifier(patterns, features, counts.astype(float)) > 0
    assert (accepted[which] == truth).mean() > 0.93
