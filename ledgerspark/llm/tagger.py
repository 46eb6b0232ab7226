"""PII tagging with a conditional random field (CRF) over the shapes of each word and its neighbours."""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerspark.llm import crf
from ledgerspark.llm.words import Words

# Word shapes map lowercase letters and non-ASCII bytes to "a", uppercase letters to "A" and digits to "9".
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"9" * 10 + b"a" * 128,
)
# Cue words precede PII or appear inside it. They are kept verbatim instead of being mapped to a shape.
_CUE_WORDS = (
    "(at) (dot) [at] [dot] call card dr. fax id ip isbn key mobile mr. mrs. ms. order password phone prof. secret ssn "
    "tel token version"
).split()
_CUE_SPELLINGS = [
    to_case(cue) + end
    for cue in _CUE_WORDS
    for to_case in (str.lower, str.title, str.upper)
    for end in ("", ":")
]
# Context window: the relative positions whose shapes contribute to a word's label.
_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
_LEADING_PUNCTUATION = string.punctuation.replace("+", "").replace("(", "")

Span = tuple[int, int, str]


@dataclass(frozen=True)
class Tagger:
    """A trained BIO tagger. Label 0 is outside any span; ``2k + 1`` begins and ``2k + 2`` continues a ``kinds[k]`` span.

    ``weights`` is indexed by window position, feature and label; ``traits`` maps features seen in training to ids.
    """

    kinds: list[str]
    traits: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def trained(cls, examples: Sequence[tuple[str, Sequence[Span]]]) -> "Tagger":
        """Train a tagger on texts and their labelled spans. A word that overlaps a span is treated as part of it."""
        kinds = sorted({kind for _, spans in examples for _, _, kind in spans})
        words = Words([text.encode() for text, _ in examples])
        allowed = np.ones((2 * len(kinds) + 2, 2 * len(kinds) + 1), bool)
        for inside_label in range(2, allowed.shape[1], 2):
            allowed[:, inside_label] = np.isin(
                np.arange(len(allowed)), (inside_label - 1, inside_label)
            )
        if not len(words.ids):
            return cls(
                [],
                {},
                np.zeros((len(_CONTEXT_OFFSETS), 0, 1), np.float32),
                np.zeros((2, 1), np.float32),
            )

        line_bounds = words.line_bounds()
        shapes, context = _context_shapes(words, line_bounds)
        vocab: dict[str, int] = {}
        feature_ids = np.array(
            [
                [vocab.setdefault(name, len(vocab)) for name in _shape_features(shape)]
                for shape in shapes
            ]
        )
        features = np.hstack(
            [
                feature_ids[shape_ids] + position * len(vocab)
                for position, shape_ids in enumerate(context)
            ]
        )
        fitted, transitions = crf.fit(
            features,
            _encode_labels(words, line_bounds, examples, kinds),
            line_bounds,
            allowed,
        )
        weights = np.zeros(
            (len(_CONTEXT_OFFSETS) * len(vocab), allowed.shape[1]), np.float32
        )
        weights[: len(fitted)] = fitted
        return cls(
            kinds,
            vocab,
            weights.reshape(len(_CONTEXT_OFFSETS), len(vocab), -1),
            transitions.astype(np.float32),
        )

    def spans(self, texts: Sequence[bytes]) -> Iterator[tuple[int, Span]]:
        """Yield ``(text_index, span)`` for every span found by Viterbi decoding of each line."""
        words = Words(texts)
        line_bounds = words.line_bounds()
        shapes, context = _context_shapes(words, line_bounds)
        # Features not seen in training get index -1, which selects the zero padding.
        feature_ids = np.array(
            [
                [self.traits.get(name, -1) for name in _shape_features(shape)]
                for shape in shapes
            ]
        )
        weights = np.pad(self.weights, [(0, 0), (0, 1), (0, 0)])
        scores = np.zeros((len(words.ids), weights.shape[2]), np.float32)
        for position_weights, shape_ids in zip(weights, context):
            scores += position_weights[feature_ids].sum(axis=1).take(shape_ids, axis=0)

        labels = crf.viterbi(scores, self.transitions, line_bounds)
        first = np.flatnonzero(labels % 2)
        next_labels = np.append(labels[1:], 0)
        stop = (
            np.flatnonzero((labels > 0) & ((next_labels == 0) | (next_labels % 2 == 1)))
            + 1
        )
        columns = (words.text_of(first), *words.spans(first, stop), labels[first] // 2)
        for text_index, start, end, kind_index in zip(
            *(column.tolist() for column in columns)
        ):
            yield text_index, (start, end, self.kinds[kind_index])


def trim_span_punctuation(text: str, span: Span) -> Span:
    """Trim leading and trailing quotes and sentence punctuation from a span."""
    start, end, kind = span
    trimmed = text[start:end].lstrip(_LEADING_PUNCTUATION)
    if trimmed.startswith("(") and ")" not in trimmed.rstrip(string.punctuation):
        trimmed = trimmed[1:]
    return (
        end - len(trimmed),
        end - len(trimmed) + len(trimmed.rstrip(string.punctuation)),
        kind,
    )


def _context_shapes(
    words: Words, line_bounds: np.ndarray
) -> tuple[list[str], list[np.ndarray]]:
    """Return the distinct shapes and the shape ids at each window position. Lines are padded with the empty shape."""
    _, offsets, data = words.vocabulary.buffers()
    buffers = [
        None,
        offsets,
        pa.py_buffer(data.to_pybytes().translate(_WORD_SHAPE_TABLE)),
    ]
    word_shapes = pa.Array.from_buffers(
        pa.large_binary(), len(words.vocabulary), buffers
    )
    is_cue = pc.is_in(words.vocabulary, pa.array(_CUE_SPELLINGS, pa.large_binary()))
    encoded = pc.if_else(is_cue, words.vocabulary, word_shapes).dictionary_encode()

    pad_width = max(map(abs, _CONTEXT_OFFSETS))
    positions = np.arange(len(words.ids)) + pad_width * np.repeat(
        np.arange(1, len(line_bounds)), np.diff(line_bounds)
    )
    padded = np.full(
        len(positions) + pad_width * len(line_bounds), len(encoded.dictionary), np.int32
    )
    padded[positions] = encoded.indices.to_numpy()[words.ids]
    shapes = [shape.decode() for shape in encoded.dictionary.to_pylist()]
    return [*shapes, ""], [padded[positions + offset] for offset in _CONTEXT_OFFSETS]


def _shape_features(shape: str) -> list[str]:
    """Extract features from a word shape. Plain words differ only by case, which keeps the model language-agnostic."""
    trimmed = shape.lstrip(_LEADING_PUNCTUATION).rstrip(string.punctuation)
    if shape.lower().removesuffix(":") in _CUE_WORDS:
        return [
            f"cue {shape.lower().removesuffix(':')}",
            *(f"cue trait {i}" for i in range(4)),
        ]
    is_plain = trimmed.isalpha() and len(trimmed) < 20
    return [
        f"runs {re.sub(r'(.)\1+', r'\1', trimmed or shape)[:10]}",
        f"classes {''.join(sorted(set(trimmed)))}",
        f"digits {min(trimmed.count('9'), 20)}",
        f"length {'plain' if is_plain else min(len(trimmed) // 4, 6)}",
        f"pattern {trimmed[:20] if 'a' not in trimmed.lower() else trimmed[0].isalpha()}",
    ]


def _encode_labels(
    words: Words, line_bounds: np.ndarray, examples: Sequence[tuple], kinds: list[str]
) -> np.ndarray:
    labels = np.zeros(len(words.ids), np.int64)
    starts, ends = words.spans(np.arange(len(labels)), np.arange(len(labels)) + 1)
    for low, high, (_, spans) in zip(words.bounds, words.bounds[1:], examples):
        for start, end, kind in sorted(spans):
            overlaps_span = (starts[low:high] < end) & (ends[low:high] > start)
            word_indices = low + np.flatnonzero(overlaps_span & (labels[low:high] == 0))
            labels[word_indices] = 2 * kinds.index(kind) + 2
            labels[word_indices[:1]] -= 1
    # A span that crosses a line break restarts with a begin label on the next line.
    line_starts = line_bounds[:-1]
    labels[line_starts] -= (labels[line_starts] > 0) & (labels[line_starts] % 2 == 0)
    return labels
