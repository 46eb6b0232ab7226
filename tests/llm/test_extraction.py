"""Tests for main text extraction, which detects boilerplate by markup and per-host repetition. Pages are synthetic."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.llm import extraction
from ledgerspark.llm.extraction import extract_main_text
from ledgerspark.llm.html_blocks import FURNITURE, parse_blocks
from ledgerspark.llm.suffix_array import count_pages_per_ngram, suffix_array
from tests.llm.brute_force import generate_text
from tests.support import rows

PAGE_SCHEMA = "page_id long, url string, html string"


def run_extraction(spark, sites, **options):
    pages = [
        (f"https://{host}/{i}", html)
        for host, htmls in sites.items()
        for i, html in enumerate(htmls)
    ]
    pages_df = spark.createDataFrame(
        [(i, *page) for i, page in enumerate(pages)], PAGE_SCHEMA
    ).coalesce(2)
    return [
        text
        for _, text in rows(extract_main_text(pages_df, **options), "page_id", "text")
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 5))
def test_suffix_array_and_ngram_page_counts_match_brute_force(tokens, length):
    positions = range(len(tokens))
    page_ids = np.arange(len(tokens)) // 9
    assert suffix_array(np.array(tokens, int)).tolist() == sorted(
        positions, key=lambda i: tokens[i:]
    )
    assert count_pages_per_ngram(np.array(tokens, int), page_ids, length).tolist() == [
        len(
            {
                page_ids[j]
                for j in positions
                if tokens[j : j + length] == tokens[i : i + length]
            }
        )
        for i in positions
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<title>T</title><script>'</p>'</script><p>a<b>b</b>&amp;\n c&nbsp;&#x1F336;<br>d<p>e",
            "ab& c 🌶\nd\ne",
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form><p>f</form><footer>f</footer>",
            "a",
        ),
        (
            "<div>x</div><article><header><h1>T</h1></header>a<article>reply</article></article>",
            "T\na",
        ),
        (
            "<main><h1>T</h1><article>a</article><section id=comments><article>long reply</article></main>",
            "T\na",
        ),
        (
            "<div class='cookieNotice'>c</div><div class='post has-sidebar'>a</div><p class=ad>x<p id=c7ad2>b",
            "a\nb",
        ),
        (
            "<div class=x><h1>T</h1><p>the story</div><div class=y><p>reply</div>",
            "T\nthe story",
        ),
        (
            "<section><h1>T</h1><p>first part</section><section><p>end</section>",
            "T\nfirst part\nend",
        ),
        (
            "<div class=post><header><h1><a href=/>T</a></h1></header><b><div class=ad>x</b>y</div>z</div>",
            "T\nz",
        ),
        ("<main><p><a href=/>Back</a><p>a<span hidden>x</p><p>b</main>", "a\nb"),
        (
            "<div class=y>offer</div><div class=x><h2>T</h2><p>the story</div>",
            "T\nthe story",
        ),
        ("<div class=x><h1>T</h1>a long lead</div><p>end", "T\na long lead\nend"),
        ("<form><div class=sidebar-layout><h1>T</h1><p>a</p></div></form>", "T\na"),
        (
            "<ul><li><a href=/>Home</a><li hidden>x<li>see <a href=/>this</a> too</ul>",
            "see this too",
        ),
        (
            "<p>a<span style='display: none'>x</span><svg><text>y</text></svg>b<!-- c --><![odd]>c",
            "abc",
        ),
        (
            "<table><tr><td class=menu>m<td>a<tr><td>b</table>1 < 2<a href='cut",
            "a\nb\n1 < 2",
        ),
        (
            f"&#{'9' * 5_000};&#{'0' * 5_000}65;{'<div>' * 5_000}deep",
            "\N{REPLACEMENT CHARACTER}A\ndeep",
        ),
    ],
    ids=range(16),
)
def test_extracts_main_text_using_markup_only(html, text):
    assert (
        "\n".join(block.text for block in parse_blocks(html) if block.role != FURNITURE)
        == text
    )


@pytest.mark.parametrize("cohort_pages", [128, 30])
def test_detects_boilerplate_by_repetition_without_markup_hints(spark, cohort_pages):
    def make_article(i):
        return [
            generate_text(i, 5),
            generate_text(100 + i, 40),
            *([generate_text(0, 20), "Yes."] if i % 5 == 0 else []),
        ]

    def make_page(i):
        body = "".join(f"<p>{block}</p>" for block in make_article(i))
        return (
            f"<div class=a>Welcome</div><div class=b>{generate_text(-1 - i % 2, 15)}</div><div class=c>{body}"
            f"<p>{generate_text(900, 12)}</p></div><div class=d>{generate_text(901, 10)} page {i} {generate_text(902, 10)}</div>"
        )

    sites = {
        "a.example": list(map(make_page, range(10, 100))),
        "b.example": [f"<p>{generate_text(900, 12)}</p>"],
    }
    expected = ["\n".join(make_article(i)) for i in range(10, 100)]
    assert run_extraction(spark, sites, cohort_pages=cohort_pages) == [
        *expected,
        generate_text(900, 12),
    ]


@pytest.mark.parametrize("cohort_pages", [1_000, 128, 7])
def test_counts_rotating_notices_across_entire_host(spark, cohort_pages):
    def make_page(i):
        return f"<div class=b>{generate_text(1_000 + i % 100, 15)}</div><div class=c>{generate_text(i, 40)}</div>"

    sites = {
        "thrice.example": list(map(make_page, range(300))),
        "twice.example": list(map(make_page, range(200))),
    }
    assert run_extraction(spark, sites, cohort_pages=cohort_pages) == [
        *(generate_text(i, 40) for i in range(300)),
        *(
            f"{generate_text(1_000 + i % 100, 15)}\n{generate_text(i, 40)}"
            for i in range(200)
        ),
    ]


def test_aggregates_ngrams_in_batches_and_deletes_intermediate_files(
    spark, monkeypatch
):
    def make_page(i):
        return f"<div class=b>{generate_text(1_000 + i % 20, 15)}</div><div class=c>{generate_text(i, 100)}</div>"

    def spy_host_runs(ngram_counts, min_pages):
        batch_sizes.append(ngram_counts.selectExpr("sum(size(runs))").first()[0])
        return original_host_runs(ngram_counts, min_pages)

    def spy_stored(df):
        stored_df = original_stored(df)
        ngram_files.extend(
            stored_df.inputFiles() if "runs" in stored_df.columns else []
        )
        return stored_df

    batch_sizes = []
    ngram_files = []
    original_host_runs = extraction._host_runs
    original_stored = extraction.stored
    monkeypatch.setattr(extraction, "_host_runs", spy_host_runs)
    monkeypatch.setattr(extraction, "stored", spy_stored)
    sites = {
        "large.example": list(map(make_page, range(120))),
        "small.example": list(map(make_page, range(60))),
    }
    assert run_extraction(spark, sites, cohort_bytes=10_000) == [
        generate_text(i, 100) for i in (*range(120), *range(60))
    ]
    assert max(batch_sizes) < sum(batch_sizes) / 4
    assert ngram_files and not any(Path.from_uri(file).exists() for file in ngram_files)


def test_duplicate_pages_across_tasks_are_counted_once(spark):
    duplicates = [
        f"<nav>{i}</nav><div class=b>{generate_text(9, 15)}</div><div>{generate_text(i % 2, 30)}</div>"
        for i in range(20)
    ]
    third_page = (
        f"<div class=b>{generate_text(9, 15)}</div><div>{generate_text(2, 30)}</div>"
    )
    sites = {
        "two.example": [*duplicates, None, ""],
        "three.example": [*duplicates, third_page],
    }
    assert run_extraction(spark, sites, cohort_pages=1) == [
        *(f"{generate_text(9, 15)}\n{generate_text(i % 2, 30)}" for i in range(20)),
        *["", ""],
        *(generate_text(i % 2, 30) for i in range(20)),
        generate_text(2, 30),
    ]


def test_removes_repeated_notice_but_keeps_duplicate_articles(spark):
    sites = {
        "notices.example": [
            f"<article><p>{generate_text(i, 30)}<p>{generate_text(99, 9)}</article>"
            for i in range(10)
        ],
        "copies.example": [f"<div>{generate_text(0, 30)}</div>"] * 10,
        "near-copies.example": [
            f"<article><p>{generate_text(0, 30)}<p>{i}</article>" for i in range(10)
        ],
    }
    assert run_extraction(spark, sites) == [
        *(generate_text(i, 30) for i in range(10)),
        *[generate_text(0, 30)] * 10,
        *(f"{generate_text(0, 30)}\n{i}" for i in range(10)),
    ]


def test_handles_edge_case_pages_and_empty_input(spark):
    long_text = generate_text(0, 100_000)
    page_rows = [
        (None, None, "a"),
        (1, "::", None),
        (2, "http://x", ""),
        (3, None, "<nav>n"),
        *[(4, "y/", long_text)] * 2,
    ]
    pages = spark.createDataFrame(page_rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS host", "3 AS cohort"
    )
    assert rows(extract_main_text(pages), "page_id", "url", "text") == [
        (None, None, "a"),
        (1, "::", ""),
        (2, "http://x", ""),
        (3, None, ""),
        *[(4, "y/", long_text)] * 2,
    ]
    assert extract_main_text(pages.filter("page_id < 0")).isEmpty()
