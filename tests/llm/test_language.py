"""Tests for language identification from text, falling back to the declared language and URL. Pages are synthetic."""

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm.addresses import (
    extract_registered_domain,
    extract_host,
    extract_tld,
)
from ledgerspark.llm.corpus import read_corpus
from ledgerspark.llm.language import (
    identify_languages,
    extract_language_signals,
    train_text_model,
)
from tests.support import rows

SENTENCES = {
    "de": "Das Wetter ist schön und wir gehen durch die Stadt nach Hause zurück. " * 3,
    "en": "The weather is fine and we are walking through the town on our way home. "
    * 3,
}
EVIDENCE_SCHEMA = "page_id long, host string, declared string, text string"


@pytest.fixture(scope="module")
def model(spark):
    return train_text_model(
        spark.createDataFrame(
            [*SENTENCES.items(), (None, "x"), ("fr", None)], "lang string, text string"
        )
    )


def run_language_detection(spark, model, test_rows, background_rows):
    all_rows = [
        *((i, *row) for i, row in enumerate(test_rows)),
        *((-1, *row) for row in background_rows),
    ]
    predictions = identify_languages(
        spark.createDataFrame(all_rows, EVIDENCE_SCHEMA).coalesce(2), model
    )
    return [
        language
        for _, language in rows(
            predictions.filter("page_id >= 0"), "page_id", "language"
        )
    ]


def test_parses_urls_into_host_domain_and_tld(spark):
    urls = [
        "HTTPS://user@Blog.Example.co.id.:8080/a@b?c",
        "example.de/x",
        "http://192.0.2.7",
        "//a.b.example.com#c",
        None,
    ]
    hosts = spark.createDataFrame([(url,) for url in urls], "url string").select(
        extract_host(F.col("url")).alias("host")
    )
    assert rows(
        hosts.select(
            "host", extract_registered_domain(F.col("host")), extract_tld(F.col("host"))
        )
    ) == [
        ("", "", ""),
        ("192.0.2.7", "192.0.2.7", ""),
        ("a.b.example.com", "example.com", "com"),
        ("blog.example.co.id", "example.co.id", "id"),
        ("example.de", "example.de", "de"),
    ]


def test_identifies_language_of_held_out_documents(spark, corpus):
    documents = read_corpus(spark, corpus, "documents").selectExpr(
        "*", "source AS host", "NULL AS declared"
    )
    model = train_text_model(documents.filter("doc_id % 2 = 0"), texts_per_language=40)
    predictions = identify_languages(
        documents.filter("doc_id % 2 = 1"), model, ids=["lang"]
    )
    assert predictions.agg(F.expr("avg(int(language = lang))")).first()[0] > 0.97


def test_falls_back_to_metadata_only_when_text_is_inconclusive(spark, model):
    background_rows = [("www.haus.com", "de", SENTENCES["de"])] * 20 + [
        ("home.com", "en", SENTENCES["en"])
    ] * 40
    background_rows += [("en.haus.com", None, SENTENCES["en"])] * 12
    cases = {
        ("www.haus.com", None, "404"): "de",
        ("en.haus.com", None, "404"): "en",
        ("new.haus.com", None, "404"): "de",
        ("new.com", None, "404"): "en",
        ("new.de", None, "404"): "de",
        (None, "DE-at", None): "de",
        ("www.haus.com", "de", SENTENCES["en"]): "en",
        (None, None, None): "und",
    }
    assert run_language_detection(spark, model, cases, background_rows) == list(
        cases.values()
    )


def test_overrides_unreliable_declared_language(spark, model):
    background_rows = [(None, "en", SENTENCES["de"])] * 50 + [
        (None, None, SENTENCES["en"])
    ] * 50
    assert run_language_detection(
        spark, model, [(None, "en", "")], background_rows
    ) == ["de"]


def test_extracts_declared_language_and_text_without_boilerplate(spark):
    htmls = [
        "<HTML class=a LANG='de-AT'><nav>Home</nav>Haus",
        '<meta content="fr" http-equiv="Content-Language">',
        None,
    ]
    pages = spark.createDataFrame(
        [(i, None, html) for i, html in enumerate(htmls)],
        "page_id long, url string, html string",
    )
    assert rows(extract_language_signals(pages)) == [
        (0, "", "de", "Haus"),
        (1, "", "fr", ""),
        (2, "", None, ""),
    ]


def test_handles_edge_case_rows_ties_and_empty_tables(
    spark, model, odd_documents, no_documents
):
    signals = odd_documents.selectExpr(
        "*", "source AS host", "lang AS declared", "1 AS likelihood", "2 AS language"
    )
    assert rows(identify_languages(signals, model, ["doc_id"]), "doc_id") == rows(
        odd_documents, "doc_id"
    )
    assert run_language_detection(spark, model, [("a.com", None, "1")], []) == ["de"]
    untrained_predictions = identify_languages(
        signals, train_text_model(no_documents), ["doc_id"]
    )
    assert set(rows(untrained_predictions, "language", "confidence")) == {("und", 0)}
    assert identify_languages(signals.filter("doc_id < 0"), model, ["doc_id"]).isEmpty()
