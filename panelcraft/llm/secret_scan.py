"""Finds secrets in texts by their form and by how many guesses a password would cost.

Three patterns find assigned credentials, access keys and long hexadecimal strings.  Values
that stand where a credential is named, but that no pattern takes whole, are judged by their guess cost:
the cheapest way to build the value from common words, dates, repeats, keyboard walks
and single characters.  The common words are the most frequent ones of the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.tables import read, stored

#: Kinds of spans, in the order in which those that start together are listed.
KINDS = ["assign", "access", "hex", "guess"]
#: Fewest characters of a value, an access key and a hexadecimal string.
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX = 6, 20, 24
#: Log10 of the guesses from which a value counts as a secret.
LEAST_COST = 10.0
#: Size of the dictionary of common words, and the letters of its shortest and longest words.
COMMON_WORDS, SHORTEST, LONGEST = 20_000, 3, 20
#: Distinct words that a task counts before it passes the counts on.
HELD_WORDS = 200_000

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{%d,}" % LEAST_HEX)
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credential|(?:api|access|private|client|auth)[ _-]?key)["']?\x20*[:=]\x20*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']+))""", re.I | re.A
)
_NOT_LETTERS = bytes(ord(chr(b).lower()) if b < 0x80 and chr(b).isalpha() else 0x20 for b in range(256))

_DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0?[1-9]|[12]\d|3[01])([-/.]?)(?:0?[1-9]|1[0-2])\2(?:(?:19|20)\d\d|\d\d)", re.A)
#: Guesses for a year alone and for a full date.
_YEAR_COST, _DATE_COST = log10(120), log10(120 * 366)
#: Rows of a keyboard; each is shifted half a key to the right of the one above.
_ROWS = "1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"
_KEYS = {c: (x, y) for y, row in enumerate(_ROWS) for x, c in enumerate(row)}
#: Letters as digits and signs that often stand for them.
_READ_AS = str.maketrans("@4831!0$57", "aabeliosst")


def _character_cost(c: str) -> float:
    return log10(10 if c.isdigit() else 26 if "a" <= c.lower() <= "z" else 33 if c < "\x80" else 1000)


def _step(a: str, b: str) -> tuple[int, int] | None:
    """Direction from one key to a neighbouring one."""
    if a not in _KEYS or b not in _KEYS:
        return None
    (x, y), (u, v) = _KEYS[a], _KEYS[b]
    step = u - x, v - y
    return step if step in {(1, 0), (-1, 0), (0, 1), (-1, 1), (0, -1), (1, -1)} else None


def _walks(value: str) -> Iterator[tuple[int, int, float]]:
    """(start, end, cost) of the longest runs of three or more neighbouring keys."""
    value, start = value.lower(), 0
    turns, last = 0, None
    for i in range(1, len(value) + 1):
        step = _step(value[i - 1], value[i]) if i < len(value) else None
        if step:
            turns, last = turns + (step != last), step
            continue
        if i - start >= 3:
            yield start, i, log10(len(_KEYS) * (i - start)) + turns * log10(6)
        start, turns, last = i, 0, None


def _repeats(value: str, longest_unit: int = 8) -> Iterator[tuple[int, int, float]]:
    """(start, end, cost) of the longest runs in which a unit of up to eight characters recurs."""
    for unit in range(1, longest_unit + 1):
        start = 0
        for i in range(unit, len(value) + 1):
            if i < len(value) and value[i] == value[i - unit]:
                continue
            if i - start >= max(3, 2 * unit):
                yield start, i, sum(map(_character_cost, value[start : start + unit])) + log10(i - start)
            start = i - unit + 1


def guess_cost(value: str, common: dict[str, int]) -> float:
    """Log10 of the guesses that the cheapest segmentation of ``value`` takes.

    ``common`` gives the rank of each common word, which is the number of guesses it takes;
    upper case and substituted letters double it.  The work grows with the length of the value.
    """
    spans: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in (*_walks(value), *_repeats(value)):
        spans.setdefault(end, []).append((start, cost))
    for start in range(len(value)):
        if value[start].isdigit() and (date := _DATE.match(value, start)):
            spans.setdefault(date.end(), []).append((start, _YEAR_COST if date.end() - start == 4 else _DATE_COST))
    # Lower-casing may lengthen other letters, so only those of ASCII are changed.
    lower = "".join(c.lower() if c < "\x80" else c for c in value)
    plain = lower.translate(_READ_AS)
    cost = [0.0]
    for end in range(1, len(value) + 1):
        best = cost[end - 1] + _character_cost(value[end - 1])
        for start in range(max(0, end - LONGEST), end - SHORTEST + 1):
            if rank := common.get(lower[start:end]) or 2 * common.get(plain[start:end], 0):
                best = min(best, cost[start] + log10(rank + 1) + (log10(2) if lower[start:end] != value[start:end] else 0))
        for start, more in spans.get(end, ()):
            best = min(best, cost[start] + more)
        cost.append(best)
    return cost[-1]


def find_secrets(text: str, common: dict[str, int]) -> list[tuple[str, int, int, float | None]]:
    """(kind, start, end, cost) of all secrets by start, then kind.

    Each pattern takes its leftmost matches without overlap and then drops those that are too
    short.  Ends are exclusive.  ``cost`` is None where there is no value to guess.
    """
    found = [("assign", *m.span(), guess_cost(m[2], common)) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [("access", *m.span(), None) for m in _ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [("hex", *m.span(), None) for m in _HEX.finditer(text)]
    taken = {start: end for kind, start, end, _ in found if kind == "assign"}
    for m in _CONTEXT.finditer(text):
        value = m[m.lastindex]
        if taken.get(m.start(), 0) < m.end(m.lastindex) and (cost := guess_cost(value, common)) >= LEAST_COST:
            found.append(("guess", *m.span(), cost))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def passed_on() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return batch

    for batch in batches:
        for text in batch.column("text").cast(pa.large_binary()):
            counts.update(w for w in (text.as_py() or b"").translate(_NOT_LETTERS).split() if SHORTEST <= len(w) <= LONGEST)
            if len(counts) > HELD_WORDS:
                yield passed_on()
    yield passed_on()


def common_words(texts: DataFrame, most: int = COMMON_WORDS) -> dict[str, int]:
    """Rank of the most frequent words of ASCII letters in all ``texts``, at most ``most``.

    Equally frequent words are all in or all out, and rank by alphabet.  The driver gets no
    other words than these.
    """
    counts = texts.select("text").mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "word_counts")
    least, words = None, 0
    for r in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(most).collect():
        words += r["words"]
        if words > most:
            break
        least = r["n"]
    found = counts.where(F.col("n") >= least).collect() if least else []
    return {r["word"]: k for k, r in enumerate(sorted(found, key=lambda r: (-r["n"], r["word"])), 1)}


def secrets(text: Column | str, common: dict[str, int]) -> Column:
    """Column of all secrets in a text: an array of kind, start, end (code points) and cost; empty for null."""

    def run(texts: pa.Array) -> pa.Array:
        names = "kind", "start", "end", "cost"
        rows = [[dict(zip(names, s)) for s in find_secrets(t.as_py() or "", common)] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("cost", pa.float64())])))

    return F.arrow_udf(run, "array<struct<kind:string,start:int,end:int,cost:double>>")(text)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of all documents: counts by kind, a digest of those that patterns find, and the list of all spans."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secrets("text", common_words(docs)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "guess")).cast("binary"), 256).alias("base_sha256"),
        listed("found").alias("spans"),
        count("guess"),
    )
