"""Test the generic operators against brute-force results on skewed data where one key holds a third of the rows."""

import itertools
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators.columns import (
    with_columns_no_pushdown,
    conform_to_schema,
    deduplicate_column_names,
    distinct_values,
)
from ledgerspark.operators.components import connected_components
from ledgerspark.operators.joins import cross_join_axis, join_lookup
from ledgerspark.operators.matching import (
    match_longest_prefix,
    match_substrings,
    match_suffixes,
)
from ledgerspark.operators.ranking import (
    keep_first_per_key,
    add_global_row_number,
    add_group_row_number,
    paginate_groups,
)
from ledgerspark.operators.series import (
    explode_days,
    allocate_evenly_by_day,
    sum_over_calendar,
)
from ledgerspark.operators.upsert import ALWAYS_UPDATE, upsert
from tests.support import MONDAY, SUNDAY, plan, rows


@pytest.fixture
def many_tasks(configure):
    """Disable partition coalescing and automatic broadcast joins so small inputs shuffle as on a cluster."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(1)
    keys = (
        ["hot"] * 1000 + [None] * 400 + [f"k{rng.randrange(300)}" for _ in range(1600)]
    )
    return [
        (key, rng.randrange(50), row_id)
        for row_id, key in enumerate(rng.sample(keys, len(keys)))
    ]


@pytest.fixture(scope="module")
def skewed(spark, skewed_rows):
    return spark.createDataFrame(
        skewed_rows, "key string, score int, id int"
    ).checkpoint()


def rank_rows_by_score(source_rows):
    """Return each row with its row number within its key (by descending score) and the key's row count."""
    result = []
    for key in {row[0] for row in source_rows}:
        group = sorted(
            (row for row in source_rows if row[0] == key),
            key=lambda row: (-row[1], row[2]),
        )
        result += [
            (*row, position, len(group)) for position, row in enumerate(group, 1)
        ]
    return set(result)


def test_keep_first_per_key_limits_rows_before_shuffle(skewed, skewed_rows):
    first_df = keep_first_per_key(skewed, ["key"], [F.desc("score"), "id"])
    assert set(rows(first_df)) == {
        row[:3] for row in rank_rows_by_score(skewed_rows) if row[3] == 1
    }
    assert "Partial" in plan(first_df)


def test_global_row_number_is_ordered_across_partitions(
    many_tasks, skewed, skewed_rows
):
    numbered_df = add_global_row_number(skewed, [F.desc("score"), "id"])
    expected = sorted(skewed_rows, key=lambda row: (-row[1], row[2]))
    assert list(map(tuple, numbered_df.collect())) == [
        (*row, position) for position, row in enumerate(expected, 1)
    ]
    assert numbered_df.rdd.getNumPartitions() > 1


@pytest.mark.parametrize("large_group", [0, 100, 5000])
def test_group_row_number_is_independent_of_large_group_threshold(
    many_tasks, monkeypatch, skewed, skewed_rows, large_group
):
    monkeypatch.setattr("ledgerspark.operators.ranking.LARGE_GROUP", large_group)
    numbered_rows = rows(add_group_row_number(skewed, ["key"], [F.desc("score"), "id"]))
    assert len(numbered_rows) == len(skewed_rows) and set(
        numbered_rows
    ) == rank_rows_by_score(skewed_rows)


@pytest.mark.parametrize(("page", "page_size"), [(1, 3), (2, 3), (2, 600)])
def test_paginate_groups_returns_requested_page(skewed, skewed_rows, page, page_size):
    page_df = paginate_groups(
        skewed.dropna(), ["key"], [F.desc("score"), "id"], page, page_size
    )
    assert set(rows(page_df)) == {
        row
        for row in rank_rows_by_score(skewed_rows)
        if row[0] and (row[3] - 1) // page_size == page - 1
    }


def test_join_lookup_allows_aqe_skew_join_against_aggregate(
    many_tasks, configure, skewed
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        }
    )
    assert "skew=true" in plan(
        join_lookup(skewed, skewed.groupBy("key").count(), "key", "left")
    )


@pytest.mark.parametrize("block_rows", [2, 100])
def test_cross_join_axis_returns_cartesian_product(spark, block_rows):
    grid_df = cross_join_axis(
        spark.range(3).toDF("a"), spark.range(7).toDF("b"), block_rows
    )
    assert rows(grid_df) == list(itertools.product(range(3), range(7)))


def test_with_columns_no_pushdown_avoids_duplicating_expression_in_filter(skewed):
    filtered_df = with_columns_no_pushdown(skewed, key=F.md5("key")).filter(
        "key > '1' AND key < 'e'"
    )
    assert plan(filtered_df).count("md5(") == 1


def test_matches_longest_prefix(spark):
    names = [
        "Kedai_Dua_x.xlsx",
        "Kedai_Duaan_x.xlsx",
        "Kedai__x",
        "Kedai",
        "kedai_x",
        "",
    ]
    prefixes_df = spark.createDataFrame(
        [("Kedai_", 1), ("Kedai_Dua_", 2), ("Kedai__", 3)], "prefix string, owner int"
    )
    matched_df = match_longest_prefix(
        spark.createDataFrame(enumerate(names), "id int, name string"),
        "id",
        "name",
        prefixes_df,
    )
    assert [owner for _, owner in rows(matched_df, "id", "owner")] == [
        2,
        1,
        3,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("match", "fits"),
    [
        (match_substrings, lambda term, text: term in text),
        (match_suffixes, lambda term, text: text.endswith(term) or term.endswith(text)),
    ],
)
def test_matching_equals_brute_force_without_cross_join(spark, many_tasks, match, fits):
    rng = random.Random(2)

    def generate_word(min_length, max_length):
        return "".join(rng.choices("ab%é🌶", k=rng.randint(min_length, max_length)))

    terms = {generate_word(1, 7) for _ in range(300)}
    texts = [(generate_word(3, 9), rank) for rank in range(200)]
    expected = set()
    for term in terms:
        if matches := [
            (term != text, rank) for text, rank in texts if fits(term, text)
        ]:
            expected.add((term, not min(matches)[0], min(matches)[1]))

    candidates_df = spark.createDataFrame(
        [*texts, (None, -1), ("", -2)], "text string, rank int"
    )
    matched_df = match(
        spark.createDataFrame([(term,) for term in terms], "term string"), candidates_df
    )
    assert set(rows(matched_df)) == expected
    assert "NestedLoop" not in plan(matched_df) and "Cartesian" not in plan(matched_df)


def test_connected_components_handles_long_chains_and_high_degree_links(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(900), 900)
    chain_nodes = nodes[:300]
    clique_nodes = nodes[300:600]
    other_nodes = nodes[600:]
    links = [
        *itertools.pairwise(chain_nodes),
        clique_nodes,
        *(rng.sample(other_nodes, 2) for _ in range(150)),
    ]
    groups = []
    for link in map(set, links):
        overlapping = [group for group in groups if group & link]
        groups = [group for group in groups if not group & link] + [
            link.union(*overlapping)
        ]

    memberships = [
        (node, link_id) for link_id, link in enumerate(links) for node in link
    ]
    roots_df = connected_components(
        spark.createDataFrame(memberships, "node bigint, link int")
    )
    assert rows(roots_df) == sorted(
        (node, min(group)) for group in groups for node in group if node != min(group)
    )


def test_daily_allocation_preserves_total(spark):
    ranges = [(MONDAY, SUNDAY, 10), (SUNDAY, MONDAY, 5)]
    totals_df = spark.createDataFrame(
        ranges, "range_start date, range_end date, total long"
    )
    assert [
        share
        for _, share in rows(
            totals_df.select(F.inline(allocate_evenly_by_day("total")))
        )
    ] == [2, 2, 2, 1, 1, 1, 1]


def test_sum_over_calendar_fills_gaps_with_zero(spark):
    calendar_df = explode_days(
        spark.createDataFrame(
            [(MONDAY, date(2026, 2, 4))], "range_start date, range_end date"
        )
    )
    facts_df = spark.createDataFrame(
        [(date(2026, 2, 3), 2), (date(2026, 2, 3), 3), (MONDAY, None)],
        "day date, n int",
    )
    assert [
        total
        for _, total in rows(
            sum_over_calendar(facts_df, calendar_df.select("day"), ["n"])
        )
    ] == [0, 5, 0]


def test_upsert_updates_only_specified_columns_including_nulls(spark):
    schema = "id string, status string, amount int, total int"
    target_df = spark.createDataFrame(
        [("a", "Completed", 100, 80), ("b", "Completed", 5, 4)], schema
    )
    batch_df = spark.createDataFrame(
        [("a", "Cancelled", 0, None), ("c", None, 7, 6)], schema
    )
    other_rows = [("b", "Completed", 5, 4), ("c", None, 7, 6)]
    assert rows(
        upsert(
            target_df,
            batch_df,
            ["id"],
            {"status": ALWAYS_UPDATE, "total": ALWAYS_UPDATE},
        )
    ) == [
        ("a", "Cancelled", 100, None),
        *other_rows,
    ]
    assert rows(upsert(target_df, batch_df, ["id"])) == [
        ("a", "Cancelled", 0, None),
        *other_rows,
    ]


def test_conforms_schema_and_deduplicates_column_names(spark):
    df = spark.createDataFrame([("1", 2)], ["No. Pesanan", "extra"])
    column_mapping = {"id": "no. pesanan", "note": "Notes"}
    assert conform_to_schema(df, column_mapping).first().asDict() == {
        "id": "1",
        "note": None,
    }
    assert conform_to_schema(df, column_mapping, keep_extra=True).columns == [
        "id",
        "note",
        "extra",
    ]
    assert deduplicate_column_names(["A", "a", "", "id"], taken=["ID"]) == [
        "A",
        "a (2)",
        "(empty)",
        "id (2)",
    ]


def test_distinct_values_raises_above_pivot_limit(spark, configure):
    configure({"spark.sql.pivotMaxValues": "3"})
    assert distinct_values(spark.range(3), "id") == [0, 1, 2]
    with pytest.raises(ValueError, match="more than 3 values"):
        distinct_values(spark.range(4), "id")
