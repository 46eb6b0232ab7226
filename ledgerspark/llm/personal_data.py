"""Personal data (PII) detection using regex patterns for structured formats and a trained tagger for the rest."""

import re
from collections import defaultdict
from collections.abc import Iterator

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tagger import Span, Tagger, trim_span_punctuation
from ledgerspark.llm.words import map_texts

# If a match fails at the start of a character run, it also fails at every later position in that run. (*SKIP) avoids
# those retries, keeping the search linear on texts with very long runs.
_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9]++)++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
PATTERN_KINDS = tuple(_PATTERNS)
_NOT_DIGITS = bytes(code for code in range(256) if not 48 <= code <= 57)


def train_tagger(labelled: DataFrame, max_examples: int = 5_000) -> Tagger:
    """Train a tagger on short ``text`` with ``spans`` (``kind``, ``start``, ``end``; in code points, end exclusive).

    Larger tables are deterministically downsampled to ``max_examples`` distinct rows. Null texts and incomplete spans
    are ignored, null ``spans`` is treated as empty, and an empty table produces a tagger that finds nothing.
    """
    deduplicated = (
        labelled.filter("text IS NOT NULL").select("text", "spans").distinct()
    )
    examples = []
    for text, spans in (
        deduplicated.orderBy(F.xxhash64("text", "spans"), "text")
        .limit(max_examples)
        .collect()
    ):
        annotations = [
            (span["start"], span["end"], span["kind"]) for span in spans or () if span
        ]
        examples.append((text, [span for span in annotations if None not in span]))
    return Tagger.trained(examples)


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``by_pattern``), sorted by start.

    Regex patterns match email addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone
    numbers. The tagger runs on every word, and its spans are added unless they overlap a regex match of the same kind.
    Spans with the same start are sorted by kind: pattern kinds in the order above, then the rest alphabetically.

    Null and empty texts have no spans, and texts are never truncated. Duplicate rows and rows with a null id are
    processed normally. Other columns are ignored, and empty input produces empty output.
    """

    def detect_spans(texts: list[bytes]) -> list[list]:
        spans_by_row = defaultdict(list)
        for row_index, span in tagger.spans(texts):
            spans_by_row[row_index].append(span)
        return [
            [
                _combine_spans(text, spans_by_row[row_index])
                for row_index, text in enumerate(texts)
            ]
        ]

    schema = (
        "spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    )
    return map_texts(documents.select("doc_id", "text"), detect_spans, schema)


def _combine_spans(
    encoded: bytes, tagger_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    text = encoded.decode(errors="replace")
    has_digits = bool(encoded.translate(None, _NOT_DIGITS))
    candidate_kinds = [
        kind
        for kind in PATTERN_KINDS
        if ("@" in text if kind == "email" else has_digits)
    ]
    spans = [
        (kind, start, end, True)
        for kind in candidate_kinds
        for start, end in _find_valid_matches(kind, text)
    ]
    matched_positions = (
        {(kind, i) for kind, start, end, _ in spans for i in range(start, end)}
        if tagger_spans
        else set()
    )
    for start, end, kind in (
        trim_span_punctuation(text, span) for span in tagger_spans
    ):
        if start < end and matched_positions.isdisjoint(
            (kind, i) for i in range(start, end)
        ):
            spans.append((kind, start, end, False))
    ranks = {kind: rank for rank, kind in enumerate(PATTERN_KINDS)}
    return sorted(
        spans, key=lambda span: (span[1], ranks.get(span[0], len(ranks)), span)
    )


def _find_valid_matches(kind: str, text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _PATTERNS[kind].finditer(text)
        if _is_valid(kind, match[0])
    )


def _is_valid(kind: str, candidate: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in candidate.split(".")]
        return all((len(octet), octet) <= (3, "255") for octet in octets)
    digits = re.sub("[^0-9]", "", candidate)
    if kind == "phone":
        return 10 <= len(digits) <= 15
    return 14 <= len(digits) <= 19 and _luhn_sum(digits) % 10 == 0


def _luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
