"""Merge text spans and remove them from documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.corpus import pack_documents
from ledgerspark.llm.words import map_texts

# Spans use 0-based code point offsets, and the end is exclusive.
SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping and adjacent spans, and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def remove_spans(documents: DataFrame, spans_by_key: DataFrame) -> DataFrame:
    """Apply ``remove_marked_spans`` using ``spans_by_key``, which must have at most one row of ``spans`` per ``key``."""
    return remove_marked_spans(
        pack_documents(documents).join(
            spans_by_key.select("key", "spans"), "key", "left"
        )
    )


def remove_marked_spans(marked: DataFrame) -> DataFrame:
    """Remove each row's ``spans`` from the text in its ``doc`` struct.

    Returns ``doc`` and the ``removed`` spans, as offsets into the original text. Whitespace is also removed on one side
    of each span: the side with fewer line breaks, so that neighbouring words and lines stay separated. The ``n_chars``
    field is updated if present. Documents without spans are unchanged.
    """
    doc_schema = marked.schema["doc"].dataType
    has_spans = F.col("spans").isNotNull() & (F.size("spans") > 0)
    prepared = marked.select(
        F.col("doc")
        .withField("text", F.when(~has_spans, F.col("doc.text")))
        .alias("doc"),
        F.when(has_spans, F.col("doc.text")).alias("text"),
        "spans",
    )
    result = map_texts(
        prepared,
        lambda *columns: zip(*map(_remove_text_spans, *columns)),
        f"text string, removed {SPANS_TYPE}",
        "spans",
    )
    updated_doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in doc_schema.names:
        updated_doc = updated_doc.withField(
            "n_chars", F.length("text").cast(doc_schema["n_chars"].dataType)
        )
    return result.select(
        F.when(F.size("removed") > 0, updated_doc).otherwise(F.col("doc")).alias("doc"),
        "removed",
    )


def _remove_text_spans(
    encoded: bytes, spans: list[dict] | None
) -> tuple[str, list[tuple[int, int]]]:
    text = encoded.decode(errors="replace")
    removed = []
    for start, end in merge_spans(
        [
            _extend_over_white_space(text, span["start"], span["end"])
            for span in spans or ()
        ]
    ):
        if start > 0 and end < len(text):
            segment = text[start:end]
            leading = segment[: len(segment) - len(segment.lstrip())]
            trailing = segment[len(segment.rstrip()) :]
            if (leading.count("\n"), len(leading)) >= (
                trailing.count("\n"),
                len(trailing),
            ):
                start += len(leading)
            else:
                end -= len(trailing)
        removed.append((start, end))
    offsets = [0, *(offset for span in removed for offset in span), len(text)]
    return (
        "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2])),
        removed,
    )


def _extend_over_white_space(text: str, start: int, end: int) -> tuple[int, int]:
    while start > 0 and text[start - 1].isspace():
        start -= 1
    while end < len(text) and text[end].isspace():
        end += 1
    return start, end
