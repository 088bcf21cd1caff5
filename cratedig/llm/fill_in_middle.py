"""Fill-in-middle examples: documents cut in two places, with the middle moved to the end.

A model that is to fill gaps learns from texts whose middle part comes last, after markers. The
cuts fall between tokens: words with the white space before them, and white space at the end of a
text. The ends of a text's tokens are kept as a compressed set of offsets, in containers of 65,536
bytes each: a sorted array, a bitmap or runs, whichever is smallest. Containers know how many ends
come before them, so the end of the k-th token is found by a search for its container and a
selection within it.

What becomes of a document depends on its id and the seed alone, so a repeated run or a lost task
gives the same texts, and rows with equal ids are cut alike. Null ids share one draw. A null text
counts as an empty one. Empty texts, and texts that already hold a marker, stay plain. A task's
memory grows with its longest text only; other columns of the documents are not looked at.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN = 1 << 16  # bytes of a container
#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")


class Container:
    """Offsets below ``SPAN`` in the smallest of three forms."""

    def __init__(self, members: np.ndarray):
        at = np.flatnonzero(members)
        breaks = np.flatnonzero(np.diff(at) != 1) + 1
        sizes = {"array": 2 * len(at), "bitmap": len(members) // 8, "runs": 4 * (len(breaks) + 1)}
        self.form, self.size = min(sizes, key=sizes.get), len(at)
        if self.form == "array":
            self.data = at.astype(np.uint16)
        elif self.form == "bitmap":
            self.data = np.packbits(members)
        else:
            firsts = np.r_[0, breaks] if len(at) else breaks  # numbers of the offsets that start a run
            self.data = firsts, at[firsts].astype(np.uint16)

    def select(self, k: int) -> int:
        """The k-th offset, counted from 0."""
        if self.form == "array":
            return int(self.data[k])
        if self.form == "bitmap":
            return int(np.flatnonzero(np.unpackbits(self.data))[k])
        firsts, starts = self.data
        run = int(np.searchsorted(firsts, k, side="right")) - 1
        return int(starts[run]) + k - int(firsts[run])


class TokenEnds:
    """The offsets at which the tokens of a UTF-8 text end."""

    def __init__(self, raw: bytes):
        text = np.frombuffer(raw, np.uint8)
        self.containers, self.through = [], []  # ``through``: ends in the containers up to each one
        total = 0
        for start in range(0, len(text), SPAN):
            here = text[start : start + SPAN + 1]
            space = (here == 32) | (here - 9 < 5)  # 9 to 13, as lesser bytes wrap around
            last = ~space[:-1] & space[1:]
            if start + SPAN >= len(text):
                last = np.append(last, True)  # the text's last byte ends a token, white space or not
            self.containers.append(Container(last))
            total += self.containers[-1].size
            self.through.append(total)

    def __len__(self) -> int:
        return self.through[-1] if self.through else 0

    def after(self, tokens: int) -> int:
        """The offset behind the first ``tokens`` tokens."""
        if not tokens:
            return 0
        i = bisect_left(self.through, tokens)
        before = self.through[i - 1] if i else 0
        return i * SPAN + self.containers[i].select(tokens - before - 1) + 1


def rearranged(doc_id: int | None, text: str, seed: int, rate: int, spm: int, markers: tuple[str, str, str]) -> tuple:
    """New text, form, number of tokens, and characters of prefix and middle (null when plain)."""
    raw = text.encode()
    ends = TokenEnds(raw)
    n = len(ends)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, share, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not n or share % 100 >= rate or any(marker in text for marker in markers):
        return text, "plain", n, None, None
    first, second = (ends.after(k) for k in sorted((a % (n + 1), b % (n + 1))))
    prefix, middle, suffix = raw[:first].decode(), raw[first:second].decode(), raw[second:].decode()
    p, s, m = markers
    if order % 100 < spm:
        return f"{s}{suffix}{p}{prefix}{m}{middle}", "spm", n, len(prefix), len(middle)
    return f"{p}{prefix}{s}{suffix}{m}{middle}", "psm", n, len(prefix), len(middle)


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, spm: int = 80, markers: tuple[str, str, str] = MARKERS, at_once: int = 256) -> DataFrame:
    """doc_id, text, form, n, prefix_chars and middle_chars of each document.

    About ``rate`` percent of the documents are rearranged, ``spm`` percent of these with the suffix
    first (form spm), the others with the prefix first (psm). n is the number of tokens.
    """
    schema = "doc_id long, text string, form string, n long, prefix_chars long, middle_chars long"
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
    names = [column.split()[0] for column in schema.split(", ")]

    def examples(batches):
        for batch in batches:
            for start in range(0, len(batch), at_once):
                part = batch.slice(start, at_once)
                doc_ids = part.column(0).to_pylist()
                rows = [rearranged(i, text, seed, rate, spm, markers) for i, text in zip(doc_ids, part.column(1).to_pylist(), strict=True)]
                columns = [doc_ids, *zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(examples, schema)


def original_text(markers: tuple[str, str, str] = MARKERS):
    """The text that a row of ``fill_in_middle`` was made from, as a column."""
    parts = F.split("text", "|".join(rf"\Q{marker}\E" for marker in markers))  # nothing, first and second part, middle
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(F.col("form") == "psm", psm).when(F.col("form") == "spm", spm).otherwise(F.col("text"))


def example_digests(docs: DataFrame) -> DataFrame:
    """Forms and cuts of all documents, with digests of the new texts and of the originals rebuilt from them."""
    rows = fill_in_middle(docs)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("text")).alias("output_sha256"), digest(original_text()).alias("restored_sha256")
    )
