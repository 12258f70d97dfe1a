"""Find passwords, keys and tokens in texts: by patterns, and by a network that learns from what the patterns find.

Patterns find values assigned to telling names, access key ids and long hexadecimal strings.
These findings are never dropped. Other long strings are candidates: a character network trained
on the corpus's own findings scores each with the text around it and adds the likely secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.executors import ship_by_value
from quotelake.llm.secret_network import BEFORE, BEHIND, fit_network, secret_probability

ship_by_value(__name__)

# Names that announce a secret, in either case (ASCII letters only), and the value behind them.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
LEAST_VALUE = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
KINDS = ("assign", "access", "hex", "network")  # the order of findings that start together
MOST_FINDINGS = 3000  # distinct values of each label that the network learns from
FINDINGS = "array<struct<start: int, kind_no: int, end: int, score: double>>"
AT_ONCE = 4096  # candidates scored together


def find_by_pattern(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of each finding, in order of code points, ends exclusive."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def other_candidates(text: str, found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Spans of long strings that no finding touches."""
    i, reached = 0, 0
    for m in CANDIDATE.finditer(text):
        while i < len(found) and found[i][0] < m.end():
            reached, i = max(reached, found[i][2]), i + 1
        if reached <= m.start():
            yield m.span()


def _around(text: str, start: int, end: int) -> tuple[str, str, str]:
    return text[max(0, start - BEFORE):start], text[start:end], text[end:end + BEHIND]


def _label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates with the text around them, labelled by whether a telling name or prefix marks them as secrets."""
    names = ["before", "value", "behind", "secret"]
    for batch in batches:
        rows = []
        for text in batch.column(0).to_pylist():
            found = find_by_pattern(text)
            rows += [(*_around(text, *m.span(2)), True) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_VALUE]
            rows += [(*_around(text, start, end), True) for start, kind, end in found if kind == 1]
            for span in other_candidates(text, found):
                rows.append((*_around(text, *span), False))
                if len(rows) >= AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def learn_secrets(docs: DataFrame, text_column: str = "text", most: int = MOST_FINDINGS) -> dict | None:
    """Train the network on at most ``most`` distinct secrets and as many distinct other strings of the corpus.

    They are picked by hash among all documents, each value once, so copies don't count. Returns
    None where there is nothing to learn from; texts are then searched by patterns alone.
    """
    labelled = docs.select(F.coalesce(text_column, F.lit("")).alias("text")).mapInArrow(
        _label, "before string, value string, behind string, secret boolean")
    once = labelled.groupBy("secret", "value").agg(F.min(F.struct("before", "behind")).alias("a"))
    findings = []
    for secret in (True, False):
        picked = once.where(F.col("secret") == secret).orderBy(F.xxhash64("value"), "value").limit(most)
        findings += [(r.a.before, r.value, r.a.behind, secret) for r in picked.collect()]
    return fit_network(findings)


def find_secrets(docs: DataFrame, model: dict | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ``findings``: ``kind``, ``start``, ``end`` (exclusive, in code points) and ``score``.

    Returns one row per input row, with the id as ``doc_id``; other columns are ignored. A text
    that is null or empty has no findings. Whole texts are searched and whole candidates scored,
    however long. Findings by pattern have the score 1; the network's are at or above the
    threshold it was calibrated to, and touch no finding by pattern.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, waiting = [], []

            def settle():
                scores = secret_probability(model, [_around(text, *span) for _, text, span in waiting])
                for (own, _, (start, end)), score in zip(waiting, scores):
                    if score >= model["threshold"]:
                        own.append((start, 3, end, float(score)))
                waiting.clear()

            for text in batch.column(1).to_pylist():
                found = find_by_pattern(text)
                own = [(*f, 1.0) for f in found]
                results.append(own)
                if model:
                    for span in other_candidates(text, found):
                        waiting.append((own, text, span))
                        if len(waiting) >= AT_ONCE:
                            settle()
            if waiting:
                settle()
            rows = [[dict(zip(("start", "kind_no", "end", "score"), f)) for f in sorted(own)] for own in results]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("kind_no", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "f"])

    id_type = docs.schema[id_column].dataType.simpleString()
    found = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text")).mapInArrow(
        scan, f"doc_id {id_type}, f {FINDINGS}")
    kinds = F.array(*[F.lit(k) for k in KINDS])
    named = F.transform("f", lambda x: F.struct(F.get(kinds, x["kind_no"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
                                                x["score"].alias("score")))
    return found.select("doc_id", named.alias("findings"))


def count_kind(kind: str) -> Column:
    return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")


def listed_spans(by_pattern_only: bool) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    chosen = F.filter("findings", lambda f: f["kind"] != KINDS[3]) if by_pattern_only else F.col("findings")
    return F.array_join(F.transform(chosen, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")
