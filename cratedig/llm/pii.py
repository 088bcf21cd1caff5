"""Personal data in texts: patterns, and a span classifier trained without labels.

Four patterns give the base spans: e-mail addresses, IPv4 addresses, payment cards that pass Luhn's
check, and international phone numbers. They always stay. Wider patterns propose further spans of
the same kinds: phone numbers without a country code, addresses written out ("name at host dot
com"), other numbers of a card's length.

Whether a proposed span is personal data is learned by weak supervision. Labelers vote yes, no or
not at all: a regex labeler on the span's form, gazetteers of mail domains, card prefixes and private
networks, and context labelers on the words around it. Nobody tells which votes are right;
expectation-maximisation estimates from all spans how reliable each labeler is and how likely each
pattern of votes is a hit. On these likelihoods a logistic classifier is trained with the votes and
further features of the span. Proposed spans that it accepts are added.

One task reads a text once and keeps only its spans. The corpus counts in full for both fits, as
sums over the few distinct patterns of votes and features. A null text counts as an empty one, and
repeated rows are each searched. Time and memory grow with a text's length and no faster.
"""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.session import written

KINDS = ("email", "ip", "card", "phone")
#: The first two also take a run of characters that no address follows, so that it is not tried again from
#: each of its characters; a match without the group is none.
BASE = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]++(\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
PROPOSED = {
    "email": re.compile(r"\b[A-Za-z0-9._-]{2,40} ?[(\[]? ?at ?[)\]]? ?[A-Za-z0-9-]{2,40} ?[(\[]? ?dot ?[)\]]? ?[a-z]{2,6}\b"),
    "card": re.compile(r"\b[0-9]{4}(?:[\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{1,7}\b"),
    "phone": re.compile(r"\(?\b[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}\b"),
}
#: What must be in a text for a pattern to be worth trying.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
MAIL_ENDS = {"com", "org", "net", "edu", "gov", "de", "fr", "es", "uk", "io"}
CARD_STARTS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65")
PRIVATE = ("10.", "127.", "192.168.", "0.")
CUES = re.compile(r"(?i)\b(?:call|tel|phone|fax|mobile|mail|contact|reach|card|visa|paid|ip|host|address|telefon|anruf|correo|courriel)\b")
ANTI_CUES = re.compile(r"(?i)\b(?:version|isbn|order|serial|sha|token|chapter|figure|invoice|release|page)\b")
DIGITS = re.compile("[^0-9]+")
CONTEXT = 40
SPANS = "array<struct<kind:int,start:int,end:int,base:boolean,votes:int,features:int>>"


def luhn(digits: str) -> bool:
    """Whether the digits pass the check of payment cards."""
    twice = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (sum(map(int, digits[-1::-2])) + sum(twice[int(d)] for d in digits[-2::-2])) % 10 == 0


def sound(kind: str, found: str) -> bool:
    """The condition on a match of a base pattern."""
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (x.lstrip("0") for x in found.split(".")))
    digits = DIGITS.sub("", found)
    return 9 <= len(digits) <= 15 if kind == "phone" else 12 <= len(digits) <= 19 and luhn(digits)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the base patterns' sound matches, in order."""
    found = [
        (m.start(), k, m.end())
        for k, kind in enumerate(KINDS)
        if NEEDED.get(kind, "") in text
        for m in BASE[kind].finditer(text)
        if (not m.re.groups or m[1]) and sound(kind, m[0])
    ]
    return sorted(found)


def vote(kind: str, text: str, start: int, end: int) -> tuple[int, int]:
    """The labelers' votes (base 3: 0 none, 1 no, 2 yes) and the classifier's features (bits) for a span."""
    span, digits = text[start:end], DIGITS.sub("", text[start:end])
    before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    form = {"email": "@" in span or "(" in span or "[" in span, "ip": True, "card": luhn(digits), "phone": span[0] in "+(" or span.count("-") == 2}[kind]
    listed = {
        "email": re.split(r"[^A-Za-z]+", span.lower())[-1] in MAIL_ENDS,
        "ip": not span.startswith(PRIVATE),
        "card": digits.startswith(CARD_STARTS),
        "phone": digits[-10:-9] not in ("0", "1") and digits[-7:-6] not in ("0", "1"),
    }[kind]
    votes = [1 + form, 1 + listed, 2 if CUES.search(before) else 0, 1 if ANTI_CUES.search(before) else 0]
    lone = (not before or before[-1].isspace()) and (not after or not (after[0].isalnum() or after[0] in "-.@" and after[1:2].isalnum()))
    features = [lone, len({*digits}) > 3, len(digits) in (0, 10, 11, 12, 16), " " not in span]
    return sum(v * 3**i for i, v in enumerate(votes)), sum(bool(f) << i for i, f in enumerate(features))


def spans_of(text: str) -> list[dict]:
    """Base spans and proposed ones that overlap none of them, with votes and features."""
    base = base_spans(text)
    found = [(start, k, end, True) for start, k, end in base]
    taken = bytearray(len(text))  # characters in a span
    for start, _, end in base:
        taken[start:end] = b"x" * (end - start)
    for kind, pattern in PROPOSED.items():
        if kind == "email" and "dot" not in text:
            continue
        for m in pattern.finditer(text):
            if taken.find(b"x", *m.span()) < 0:
                found.append((m.start(), KINDS.index(kind), m.end(), False))
                taken[m.start() : m.end()] = b"x" * len(m[0])
    rows = []
    for start, k, end, is_base in sorted(found):
        votes, features = vote(KINDS[k], text, start, end)
        rows.append({"kind": k, "start": start, "end": end, "base": is_base, "votes": votes, "features": features})
    return rows


def likely(votes: np.ndarray, weight: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely each pattern of votes is a hit, by expectation-maximisation.

    Labelers are independent given the truth, each with its own chances of voting no, yes or not at
    all on hits and on others. It starts from the majority of the votes.
    """
    seen = votes[:, None] // 3 ** np.arange(4) % 3
    hit = 1 / (1 + np.exp(-2.0 * ((seen == 2).sum(1) - (seen == 1).sum(1) - 0.5)))
    for _ in range(rounds):
        log = np.zeros((2, len(votes)))
        for truth, share in enumerate((1 - hit, hit)):
            mass = share * weight
            log[truth] = np.log((mass.sum() + 1) / (weight.sum() + 2))
            for i in range(4):
                chances = np.array([(mass[seen[:, i] == v].sum() + 1) / (mass.sum() + 3) for v in range(3)])
                log[truth] += np.log(chances[seen[:, i]])
        hit = 1 / (1 + np.exp(np.clip(log[0] - log[1], -30, 30)))
    return hit


def inputs(votes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Inputs of the classifier: a constant, what each labeler said, and the span's features."""
    seen = votes[:, None] // 3 ** np.arange(4) % 3
    return np.c_[np.ones(len(votes)), seen == 1, seen == 2, features[:, None] >> np.arange(4) & 1].astype(float)


def classifier(votes: np.ndarray, features: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a logistic classifier fitted to the likelihoods by Newton's method."""
    x, y, w = inputs(votes, features), likely(votes, weight), np.zeros(13)
    share = weight / weight.sum()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(13)
        w -= np.linalg.solve(curve, x.T @ (share * (p - y)) + 1e-3 * w)
    return w


def found_spans(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the spans of each document, those that the classifier turns down left out."""

    @F.pandas_udf(SPANS)
    def spans(texts):
        import pandas as pd

        return pd.Series([spans_of(text) for text in texts], dtype=object)

    rows = written(docs.select(*keep, spans(F.coalesce("text", F.lit(""))).alias("spans")), "spans")
    patterns = rows.select(F.inline("spans")).groupBy("kind", "votes", "features").count().collect()  # at most 4 * 81 * 16 rows
    accepted = []
    for k in range(len(KINDS)):
        if own := sorted((r.votes, r.features, r["count"]) for r in patterns if r.kind == k):
            votes, features, weight = np.array(own).T
            hits = inputs(votes, features) @ classifier(votes, features, weight.astype(float)) > 0
            accepted += [(k * 81 + int(v)) * 16 + int(f) for v, f, hit in zip(votes, features, hits, strict=True) if hit]
    accepted = F.array(*map(F.lit, accepted)) if accepted else F.array().cast("array<int>")
    hit = lambda s: s["base"] | F.array_contains(accepted, (s["kind"] * 81 + s["votes"]) * 16 + s["features"])
    return rows.withColumn("spans", F.filter("spans", hit))


def joined(spans):
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Numbers of base spans by kind, a digest of them, and all spans of each document."""
    rows = found_spans(docs.select(F.col("doc_id").cast("bigint"), "text"), ["doc_id"])
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return rows.select("doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def masked(docs: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind in angle brackets.

    Spans that overlap, such as a card number within an address, are replaced as one, by the kind of the first.
    n_chars, where there is such a column, becomes the length of the new text.
    """
    names = [f"_{i}" for i in range(len(docs.columns))]
    at = docs.columns.index("text")
    rows = docs.toDF(*names).withColumn("text", F.col(names[at]))
    rows = found_spans(rows, names)
    kinds = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])
    text = F.col(names[at])
    more = lambda done, s: F.concat(done["text"], text.substr(done["at"] + 1, s["start"] - done["at"]), kinds[s["kind"]])
    step = lambda done, s: F.struct(F.when(s["start"] < done["at"], done["text"]).otherwise(more(done, s)).alias("text"), F.greatest(done["at"], s["end"]).alias("at"))
    whole = F.aggregate("spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), step, lambda done: F.concat(done["text"], text.substr(done["at"] + 1, F.length(text))))
    clean = rows.withColumn(names[at], F.when(F.size("spans") > 0, whole).otherwise(text)).drop("spans").toDF(*docs.columns)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean
