"""Secrets in texts: known shapes, and other strings that look random.

Known shapes are assignments to a password, token or key, access key ids and long hex
strings.  Any other unbroken string of letters and digits is held against the alphabet of
its encoding with three randomness tests: are its characters uniform (chi-squared), do
they alternate around the middle of the alphabet as often as chance has it (runs), and are
neighbours independent (serial correlation)?  Ordinary strings fail.  A string is
reported unless the tests, under false-discovery control over its text, reject that it is
random; as short strings offer little evidence, they are rejected more readily.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payframe.llm.shingles import text_slices
from payframe.sources.tables import table_path

#: Kind, pattern, group that holds the secret, and its least length; in order of precedence.
SHAPES = [
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]
_LONG_HEX = re.compile(r"[0-9a-f]{24,}")
_STRING = re.compile(r"[A-Za-z0-9+/_]{20,}={0,2}")
_URL_SAFE = re.compile(r"[A-Za-z0-9_-]{20,}={0,2}")
_DIGITS = "0123456789"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets from the narrowest; the first that holds a string is its encoding.
ALPHABETS = [
    _DIGITS + "abcdef",
    _DIGITS + "ABCDEF",
    _UPPER + "234567",
    _DIGITS + _UPPER,
    _DIGITS + _UPPER.lower(),
    _UPPER + _UPPER.lower() + _DIGITS,
    _UPPER + _UPPER.lower() + _DIGITS + "+/",
    _UPPER + _UPPER.lower() + _DIGITS + "-_",
    _UPPER + _UPPER.lower() + _DIGITS + "_/",
]
FALSE_DISCOVERIES = 0.05


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(text: str) -> float | None:
    """p-value of ``text`` as a random string of its encoding; None if it can't be one.

    A string without digits, or of digits alone, is a word or a number.
    """
    text = text.rstrip("=")
    letters = set(text)
    alphabet = next((a for a in ALPHABETS if letters <= set(a)), None)
    if alphabet is None or letters <= set(_DIGITS) or not letters & set(_DIGITS):
        return None
    n, k = len(text), len(alphabet)
    codes = [alphabet.index(c) for c in text]

    counts = [codes.count(c) for c in set(codes)]
    chi = sum(c * c for c in counts) * k / n - n
    spread = 2 / (9 * (k - 1))
    uniform = 0.5 * math.erfc((((chi / (k - 1)) ** (1 / 3)) - 1 + spread) / math.sqrt(2 * spread))

    high = [c >= k / 2 for c in codes]
    ones = sum(high)
    ups = 2 * ones * (n - ones)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    variance = ups * (ups - n) / (n * n * (n - 1))
    alternating = _two_sided((runs - ups / n - 1) / math.sqrt(variance)) if variance > 0 else 0.0

    mean = sum(codes) / n
    total = sum((c - mean) ** 2 for c in codes)
    serial = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:]))
    independent = _two_sided(serial / total * math.sqrt(n)) if total else 0.0
    return min(1.0, 3 * min(uniform, alternating, independent))


def _passing(matches: Iterable[re.Match[str]], level: float) -> list[tuple[int, int]]:
    """Spans of the matches that pass as random."""
    tested = []
    for match in matches:
        p = randomness(match[0])
        if p is not None:
            tested.append((p * min(1.0, len(match[0]) / 64), match.span()))
    tested.sort()
    rejected = max((i for i, (p, _) in enumerate(tested, 1) if p <= level * i / len(tested)), default=0)
    return [span for _, span in tested[rejected:]]


def random_strings(text: str, level: float = FALSE_DISCOVERIES) -> list[tuple[int, int]]:
    """Spans of strings in ``text`` that pass as random.

    A dash can belong to a URL-safe key or stand between a name and a key, so strings with
    dashes are tested whole and in pieces; spans that overlap become one.
    """
    dashed = (match for match in _URL_SAFE.finditer(text) if "-" in match[0])
    spans: list[tuple[int, int]] = []
    for start, end in sorted(_passing(_STRING.finditer(text), level) + _passing(dashed, level)):
        if spans and start < spans[-1][1]:
            start, end = spans[-1][0], max(end, spans.pop()[1])
        spans.append((start, end))
    return spans


def find_secrets(text: str) -> list[tuple[int, str, int, int]]:
    """(start, kind, end, precedence) of all secrets; kind 'random' never overlaps another."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(SHAPES):
        pattern = _LONG_HEX if kind == "hex" else pattern
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                found.append((match.start(), order, match.end(), kind))
    known = list(found)
    for start, end in random_strings(text):
        if not any(a < end and start < b for a, _, b, _ in known):
            found.append((start, len(SHAPES), end, "random"))
    return sorted(found)


def scan_secrets(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Secrets of every row of ``docs`` (``doc_id``, ``text``): doc_id, text and secrets.

    ``secrets`` is an array of kind, start and end in code points, end exclusive, ordered
    by start; it is empty for null and empty texts.  Other columns are not read, but for
    those to ``carry`` along.
    """
    schema = StructType.fromDDL(
        "doc_id bigint, text string, secrets array<struct<kind: string, start: int, end: int>>"
    )
    schema = StructType([*schema.fields, *(docs.schema[c] for c in carry)])
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in text_slices(batch.column("text")):
                found = [
                    [{"kind": kind, "start": a, "end": b} for a, _, b, kind in find_secrets(text or "")]
                    for text in texts.to_pylist()
                ]
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), texts, pa.array(found, spans), *(part.column(c) for c in carry)],
                    ["doc_id", "text", "secrets", *carry],
                )
                start += len(texts)

    return docs.select("doc_id", "text", *carry).mapInArrow(run, schema)


def redacted(text: str = "text", secrets: str = "secrets", mask: str = "[secret]") -> Column:
    """SQL expression of the text with ``mask`` in place of each secret."""
    return F.expr(
        f"""
        aggregate(
          {secrets},
          struct('' as done, 0 as at),
          (acc, s) -> if(
            s.end <= acc.at,
            acc,
            struct(
              concat(
                acc.done,
                substring({text}, acc.at + 1, greatest(s.start - acc.at, 0)),
                if(s.start >= acc.at, '{mask}', '')
              ) as done,
              s.end as at
            )
          ),
          acc -> concat(acc.done, substring({text}, acc.at + 1))
        )
        """
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents; one row of counts and spans per document.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the known shapes' spans,
    written kind:start:end and joined by commas) and spans (all spans, written alike).
    """

    def written(secrets: Column) -> Column:
        parts = F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.concat_ws(",", parts)

    secrets = F.col("secrets")
    known = F.filter(secrets, lambda s: s["kind"] != "random")
    counts = [
        F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")
        for kind, *_ in SHAPES
    ]
    return scan_secrets(spark.read.parquet(table_path(data_dir, "documents"))).select(
        "doc_id", *counts, F.sha2(written(known), 256).alias("base_sha256"), written(secrets).alias("spans")
    )
