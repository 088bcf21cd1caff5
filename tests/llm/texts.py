"""Texts made up for tests: odd characters, white space, long words and special strings."""

from __future__ import annotations

import random

ODD = [
    None, "", " ", "  \n\t ", "a", "it's they'll DON'T 'S", "a  b   c    ", "▁a▁▁ b", "x" * 3000, "é́ İ Σας ΟΔΟΣ",
    "東京 都　に 行く 123½²", "👩‍👩‍👧 ok", "<|endoftext|> <s> </s> <0x0A> <unk>", "tab\tnew\r\nline\x1c\x1d\x85\xa0end", "a\x00b", "１２３ ⅣⅤ ٣",
]


def made_up_texts(count: int, seed: int = 1) -> list[str | None]:
    """The odd texts and random ones over letters, digits, signs and spaces of several scripts."""
    draw = random.Random(seed)
    signs = "aabcdeeeinorst AEIOU  \n.,'!?-0123 ▁éèüß ñçжи東x\t"
    return ODD + ["".join(draw.choices(signs, k=draw.choice([3, 40, 400]))) for _ in range(count)]


def documents(spark, texts: list[str | None]):
    """A documents table of these texts, with one more column whose name clashes with results."""
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "clashes") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_tokens string")
