"""License scans by patience alignment of documents with license templates.

Words that occur once in the text and once in the template are anchors. The longest series of
anchors that rises in both is kept, and the gaps between them are aligned the same way: words that
repeat in the whole may be unique within a gap. Equal words next to an anchor are taken along. The
coverage is the share of the template's words that are aligned.

The templates are the files in ``licenses``: full texts, named by their SPDX ids, and the notices by
which texts state a license. They go to every task, and each text is aligned where it lies. A template
has seed words, so many that no text without any of them reaches the coverage; only around these, and
where enough of the template's words are near, is a text aligned. Words of the SPDX id that a template
has, as in "MIT License", must be aligned. Of licenses found in one place the best match counts: most words aligned, fewest missing or between.

Texts that are null or empty have no license.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from math import ceil
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
FOLDER = Path(__file__).parent / "licenses"
FOUND = "array<struct<license:string,coverage:double,start:int,end:int>>"


def read_templates(folder: Path = FOLDER) -> dict[str, list[str]]:
    """The templates of each license: its notices, a line each in notices.txt, then its full text."""
    found = {}
    for line in (folder / "notices.txt").read_text(encoding="utf-8").splitlines():
        name, _, notice = line.partition(": ")
        found.setdefault(name, []).append(notice)
    for path in sorted(folder.glob("*.txt")):
        if path.stem != "notices":
            found.setdefault(path.stem, []).append(path.read_text(encoding="utf-8"))
    return found


TEMPLATES = read_templates()


class Template(NamedTuple):
    """A template's license, words, number of each word, words to be aligned, seeds, and how many words may be missing."""

    license: str
    words: list[str]
    counts: Counter
    named: set[str]
    seeds: set[str]
    spare: int


def prepared(templates: dict[str, list[str]], least: float) -> list[Template]:
    """Templates with their seeds: a word of the license's name, or the rarest words that can't all be missing."""
    found = []
    for name, texts in templates.items():
        for text in texts:
            words = WORD.findall(text.lower())
            counts, spare = Counter(words), len(words) - ceil(least * len(words) - 1e-9)
            named = {w for w in WORD.findall(name.lower()) if w in counts}
            seeds, total = {w for w in named if w.isalpha()}, 0
            if seeds:
                seeds = {max(sorted(seeds), key=len)}
            else:
                for word in sorted(counts, key=lambda w: (counts[w], -len(w), w)):
                    if total > spare:
                        break
                    seeds.add(word)
                    total += counts[word]
            found.append(Template(name, words, counts, named, seeds, spare))
    return found


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest series of pairs, sorted by their first number, in which the second rises too."""
    tops, ends, back = [], [], []
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        tops[pile : pile + 1], ends[pile : pile + 1] = [b], [i]
        back.append(ends[pile - 1] if pile else None)
    series, at = [], ends[-1] if ends else None
    while at is not None:
        series.append(pairs[at])
        at = back[at]
    return series[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places of aligned words in ``a`` and ``b``, by patience alignment."""
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            found.append((i_end, j_end))
        once_a, once_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {w: k for k, w in enumerate(b[j:j_end], j) if once_b[w] == 1}
        anchors = rising([(k, place[w]) for k, w in enumerate(a[i:i_end], i) if once_a[w] == 1 and w in place])
        if anchors:
            for (x, y), (x_end, y_end) in zip([(i - 1, j - 1), *anchors], [*anchors, (i_end, j_end)], strict=True):
                todo.append((x + 1, x_end, y + 1, y_end))
            found += anchors
    return sorted(found)


def places_of(words: list[str], template: Template) -> list[tuple[int, int, int]]:
    """(first word, end, aligned words) of each place where a text has the template.

    Windows of twice the template's length to both sides of a seed are aligned. Where a window has
    the words but not in one series, as when a notice stands there twice, it is cut to where the
    template would lie around the seed, and between the seed's neighbours of the same word.
    """
    n, found, done, last, near = len(template.words), [], 0, None, False
    hits = [i for i, w in enumerate(words) if w in template.seeds]
    before, after, seen = {}, {}, {}
    for i in hits:
        before[i] = seen.get(words[i], -1)
        after[before[i]] = i
        seen[words[i]] = i

    def aligned(start: int, end: int) -> bool:
        nonlocal done
        pairs = align(words[start:end], template.words)
        if len(pairs) < n - template.spare or not template.named <= {template.words[j] for _, j in pairs}:
            return False
        done = start + pairs[-1][0] + 1
        found.append((start + pairs[0][0], done, len(pairs)))
        return True

    for hit in hits:
        if hit < done:
            continue
        if last is None or last < done or hit - last >= max(1, n // 4):
            last, start, end = hit, max(done, hit - 2 * n), hit + 2 * n
            near = (template.counts - Counter(words[start:end])).total() <= template.spare
            if near and aligned(start, end):
                continue
        if near:
            once = template.counts[words[hit]] == 1
            for at in [j for j, w in enumerate(template.words) if w == words[hit]]:
                start, end = max(done, hit - at - n // 4 - 1), hit - at + n + n // 4 + 1
                if once:
                    start, end = max(start, before[hit] + 1), min(end, after.get(hit, end))
                if aligned(start, end):
                    break
    return found


def licenses_of(text: str, templates: list[Template]) -> list[tuple[str, float, int, int]]:
    """(license, coverage, start, end) of each license found in a text, best for each license."""
    present = {*WORD.findall(text.lower())}
    may = [t for t in templates if not t.seeds.isdisjoint(present) and t.named <= present]
    may = [t for t in may if sum(n for w, n in t.counts.items() if w not in present) <= t.spare]
    if not may:
        return []
    places = [*WORD.finditer(text)]
    words = [m[0].lower() for m in places]
    found = [(3 * n - len(t.words) - (end - start), n / len(t.words), t.license, start, end) for t in may for start, end, n in places_of(words, t)]
    kept, best = [], {}
    for _, coverage, name, start, end in sorted(found, key=lambda x: (-x[0], *x[1:])):
        if all(name == other or 2 * (min(end, b) - max(start, a)) <= min(end - start, b - a) for other, a, b in kept):
            kept.append((name, start, end))
            if coverage > best.get(name, (0.0,))[0]:
                best[name] = coverage, places[start].start(), places[end - 1].end()
    return [(name, *best[name]) for name in sorted(best)]


def scan_licenses(docs: DataFrame, least: float = 0.8, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """doc_id and ``licenses`` of each document: name, coverage and place (code points) in the text.

    ``templates`` has the texts to look for by license, by default those of this package.
    """
    ready = docs.sparkSession.sparkContext.broadcast(prepared(TEMPLATES if templates is None else templates, least))

    def scanned(batches):
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[dict(zip(("license", "coverage", "start", "end"), x, strict=True)) for x in licenses_of(t.as_py() or "", ready.value)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["doc_id", "licenses"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scanned, f"doc_id long, licenses {FOUND}")
