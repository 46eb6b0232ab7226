"""Language identification by Bayesian fusion of text and source metadata.

    P(language | all)  ~  P(text | language) * P(declared | language) * P(language | suffix, domain, host)

The first factor is a naive Bayes model over byte trigrams. The other two are estimated from text-only predictions on
the corpus itself: the reliability of each declared language, and the language distribution of each suffix, domain and
host. Each level of the hostname is smoothed towards its parent, so an unseen host backs off to its domain and an
unseen domain to its suffix. The text likelihood dominates for long texts, while short texts rely more on metadata.
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.addresses import (
    extract_registered_domain,
    extract_host,
    extract_tld,
)
from ledgerspark.llm.html_blocks import FURNITURE, parse_blocks
from ledgerspark.llm.words import (
    counts_to_offsets,
    make_translation_table,
    to_list_array,
    map_texts,
)
from ledgerspark.operators.columns import with_columns_no_pushdown
from ledgerspark.operators.joins import join_lookup
from ledgerspark.workspace import measured

UNDETERMINED = "und"
# The model holds one weight per language and trigram bucket and is sent to every task, so cap both dimensions.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16
_LETTER_TRANSLATION_TABLE = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalpha()), lower=True
)
# Read the declared language from the root element, falling back to a meta element.
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html(?:\s[^<>]*?)?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]+)""",
    r"""(?i)<meta\s(?=[^<>]*?(?:content-language|og:locale)["'\s])[^<>]*?content\s*=\s*["']?\s*([a-z]+)""",
)


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model holding the log probability of each trigram bucket for each of ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray

    def likelihoods(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language likelihoods, normalised to sum to 1, and whether it contains letters."""
        buckets, offsets = _hash_trigrams(texts)
        has_text = np.diff(offsets) > 0
        scores = np.zeros((len(texts), len(self.languages)))
        for column, weights in zip(scores.T, self.log_probabilities):
            # Each byte appears in three trigrams, so divide by 3 to count it once.
            column[has_text] = (
                np.add.reduceat(weights.take(buckets), offsets[:-1][has_text]) / 3
            )
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True), has_text


@dataclass(frozen=True)
class LanguagePriors:
    """Prior probabilities and their strength (``weight``), expressed as a pseudo-count of rows.

    ``declared`` is the prior probability that a declared language is correct. ``suffix`` is the equivalent for a
    domain suffix that matches a language code.
    """

    declared: float = 0.8
    suffix: float = 0.6
    weight: float = 10.0


def train_text_model(labelled: DataFrame, texts_per_language: int = 5_000) -> TextModel:
    """Train a trigram model of ``text`` on a deterministic sample of about ``texts_per_language`` rows per ``lang``.

    Rows with no language or no letters are ignored. If no rows remain, the model's only language is ``und``.
    """
    texts = labelled.select(
        _extract_language_code(F.col("lang")).alias("lang"), "text"
    ).filter("lang <> ''")
    sizes = texts.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    size_by_lang = F.map_from_arrays(
        F.lit(["", *(row[0] for row in sizes)]), F.lit([0, *(row[1] for row in sizes)])
    )
    sample = texts.filter(
        F.pmod(F.xxhash64("text"), size_by_lang[F.col("lang")]) < texts_per_language
    )

    partial = sample.selectExpr("lang", "binary(coalesce(text, '')) AS text")
    partial = partial.mapInArrow(_count_trigrams, "lang string, bucket long, seen long")
    totals = (
        partial.groupBy("lang", "bucket").agg(F.sum("seen").alias("seen")).toArrow()
    )
    languages, lang_indices = np.unique(totals["lang"].to_numpy(), return_inverse=True)
    counts = np.zeros((max(len(languages), 1), 1 << _BUCKET_BITS))
    counts[lang_indices, totals["bucket"].to_numpy()] = totals["seen"].to_numpy()
    # Smooth with a uniform distribution so that a trigram unseen in training does not favour any language.
    frequencies = (
        0.99 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + 0.01 / counts.shape[1]
    )
    return TextModel(
        languages.tolist() or [UNDETERMINED], np.log(frequencies).astype(np.float32)
    )


def extract_language_signals(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``declared`` language and ``text`` with boilerplate removed."""

    def strip_boilerplate(htmls: list[bytes]) -> list[list[str]]:
        blocks = (parse_blocks(html.decode(errors="replace")) for html in htmls)
        return [
            [
                "\n".join(block.text for block in page if block.role != FURNITURE)
                for page in blocks
            ]
        ]

    declared = F.coalesce(
        *(
            F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
            for pattern in _LANG_DECLARATION_PATTERNS
        )
    )
    host = extract_host(F.col("url"))
    raw = pages.select(
        "page_id",
        host.alias("host"),
        declared.alias("declared"),
        F.col("html").alias("text"),
    )
    return map_texts(raw, strip_boilerplate, "text string")


def identify_languages(
    signals: DataFrame,
    model: TextModel,
    ids: Sequence[str] = ("page_id",),
    priors: LanguagePriors = LanguagePriors(),
) -> DataFrame:
    """Return each row's ``ids``, predicted ``language``, ``confidence``, ``declared`` language and ``text_language``.

    ``signals`` has the columns ``text``, ``host`` and ``declared``. All are nullable, and nulls contribute no evidence.
    ``text_language`` is the text-only prediction, or ``und`` if the text has no letters. A row with no evidence gets
    language ``und`` and confidence 0. Ties are broken alphabetically by language code. Texts are never truncated.
    Each row is scored with leave-one-out counts, which still include its duplicates. Other columns are ignored, and
    empty input produces empty output.
    """
    n_languages = len(model.languages)

    def score_texts(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        likelihoods, has_text = model.likelihoods(texts)
        return (
            to_list_array(likelihoods.ravel(), np.arange(len(texts) + 1) * n_languages),
            has_text,
        )

    host = F.coalesce("host", F.lit("")).alias("host")
    declared = _extract_language_code(F.col("declared")).alias("declared")
    rows = signals.select(F.struct(*ids).alias("ids"), host, declared, "text")
    scored = measured(
        map_texts(rows, score_texts, "likelihood array<double>, has_text boolean")
    )
    scored = scored.withColumn(
        "vote",
        F.transform("likelihood", lambda prob: prob * F.col("has_text").cast("int")),
    )

    def sum_votes(df: DataFrame, votes_col: str, *keys: str) -> DataFrame:
        sums = F.array(*(F.sum(F.col(votes_col)[i]) for i in range(n_languages)))
        return df.groupBy(*keys).agg(sums.alias("_".join([*keys, "votes"])))

    levels = {
        "domain": extract_registered_domain(F.col("host")),
        "suffix": extract_tld(F.col("host")),
    }
    hosts = measured(sum_votes(scored, "vote", "host").withColumns(levels))
    global_votes = (
        np.array([votes or 0 for votes in sum_votes(hosts, "host_votes").first()[0]])
        + 1
    )
    for level, totals in [
        (level, sum_votes(hosts, "host_votes", level)) for level in levels
    ]:
        hosts = join_lookup(hosts, totals, level)
    with_votes = join_lookup(
        join_lookup(scored, measured(hosts), "host"),
        measured(sum_votes(scored, "vote", "declared")),
        "declared",
    )

    codes = F.lit(model.languages)
    global_probs = F.lit((global_votes / global_votes.sum()).tolist())
    with_posterior = with_columns_no_pushdown(
        with_votes, posterior=_posterior(codes, global_probs, priors)
    )
    has_evidence = F.expr("has_text OR host <> '' OR declared <> ''") & F.lit(
        model.languages != [UNDETERMINED]
    )

    def predict_language(probs_col: str, is_known: Column) -> Column:
        return F.when(
            is_known, codes[F.array_position(probs_col, F.array_max(probs_col)) - 1]
        ).otherwise(UNDETERMINED)

    return with_posterior.select(
        "ids.*",
        predict_language("posterior", has_evidence).alias("language"),
        F.when(has_evidence, F.array_max("posterior"))
        .otherwise(0.0)
        .alias("confidence"),
        F.nullif("declared", F.lit("")).alias("declared"),
        predict_language("likelihood", F.col("has_text")).alias("text_language"),
    )


def _posterior(codes: Column, global_probs: Column, priors: LanguagePriors) -> Column:
    def build_prior(level: str, reliability: float) -> Column:
        boosts = F.transform(
            codes, lambda code: F.when(code == F.col(level), reliability).otherwise(0.0)
        )
        return _normalise_weights(
            F.zip_with(
                boosts,
                global_probs,
                lambda boost, prob: boost + (1 - reliability) * prob,
            )
        )

    def smooth(level: str, parent: Column) -> Column:
        """Return the leave-one-out language distribution for this row's ``level``, smoothed towards ``parent``."""
        is_known = (F.col(level) != "").cast("int")
        other_votes = F.zip_with(
            f"{level}_votes",
            "vote",
            lambda votes, own_vote: F.greatest(votes - own_vote, F.lit(0)) * is_known,
        )
        return _normalise_weights(
            F.zip_with(
                other_votes, parent, lambda votes, prob: votes + priors.weight * prob
            )
        )

    host_prior = smooth(
        "host", smooth("domain", smooth("suffix", build_prior("suffix", priors.suffix)))
    )
    given_declared = smooth("declared", build_prior("declared", priors.declared))
    declared_likelihood = F.zip_with(given_declared, global_probs, operator.truediv)
    return _normalise_weights(
        F.zip_with(
            F.zip_with(host_prior, declared_likelihood, operator.mul),
            "likelihood",
            operator.mul,
        )
    )


def _normalise_weights(weights: Column) -> Column:
    """Normalise an array to sum to 1. The array and its sum are bound to lambda variables to avoid recomputation."""

    def normalise(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            operator.add,
            lambda total: F.transform(values, lambda x: x / total),
        )

    return F.transform(F.array(weights), normalise)[0]


def _extract_language_code(tag: Column) -> Column:
    """Return the lowercase language code of a tag such as ``en-GB``, or an empty string if there is none."""
    return F.coalesce(
        F.regexp_extract(F.lower(tag.cast("string")), r"^\s*([a-z]*)", 1), F.lit("")
    )


def _hash_trigrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and each text's offset into that array."""
    letters = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(_LETTER_TRANSLATION_TABLE), np.uint8
    ).astype(np.uint32)
    is_letter = letters[1:-1] != ord(" ")
    trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[is_letter]
    counts = [
        len(text) - text.translate(_LETTER_TRANSLATION_TABLE).count(b" ")
        for text in texts
    ]
    return (trigrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS).astype(
        np.intp
    ), counts_to_offsets(counts)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            if lang not in counts_by_lang:
                counts_by_lang[lang] = np.zeros(1 << _BUCKET_BITS, np.int64)
            np.add.at(counts_by_lang[lang], _hash_trigrams([text])[0], 1)
    for lang, counts in counts_by_lang.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            [pa.repeat(lang, len(buckets)), buckets, counts[buckets]],
            names=["lang", "bucket", "seen"],
        )
