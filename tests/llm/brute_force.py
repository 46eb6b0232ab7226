"""Brute-force reference implementations of the operators, and synthetic text generators for testing them."""

import itertools
import random
import re
from collections import Counter
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with a fixed language and source, and sequential IDs starting at 0."""
    return spark.createDataFrame(
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    ).coalesce(2)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words such that texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abdefghiklmnoprstué", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    words, rng = text.split(" "), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def word_ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def shingles_in(text: str | None) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return set(word_ngrams(words, min(5, len(words)))) if words else set()


def find_component_roots(sets: list[set], threshold: str) -> list[int]:
    """Return the lowest index in each set's connected component, using all-pairs Jaccard similarity."""
    roots, min_similarity = list(range(len(sets))), Fraction(threshold)
    for (i, left), (j, right) in itertools.combinations(enumerate(sets), 2):
        if (overlap := len(left & right)) and overlap >= min_similarity * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return roots


def text_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = word_ngrams(words, 5)
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def benchmark_hits(
    text: str | None, items: dict, window: int = 10
) -> tuple[int, int, list[str]]:
    """Return the word count, the number of words covered by benchmark n-grams, and the matching item IDs."""

    def tokenise(value: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(value))

    words = tokenise(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items.items():
        n = min(window, len(tokenise(item)))
        item_ngrams = set(word_ngrams(tokenise(item), n)) - {()}
        for i, ngram in enumerate(word_ngrams(words, n)):
            if ngram in item_ngrams:
                hit_positions.update(range(i, i + n))
                item_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(item_ids)


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(digits[-1::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda s: max(map(int, s.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda s: 14 <= len(get_digits(s)) <= 19 and passes_luhn(get_digits(s)),
        ),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 10 <= len(get_digits(s)) <= 15),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def jump_consistent_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard
