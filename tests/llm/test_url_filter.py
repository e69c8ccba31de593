"""Tests for URL filtering as of each capture's fetch date. All hosts and credentials are fake."""

import random
from collections import Counter
from datetime import date, datetime

from pyspark.sql.functions import lit

from profitloom.llm.url_filter import (
    drop_blocked,
    classify_urls,
    build_validity_intervals,
)
from tests.llm.support import row_multiset

FILTER_LIST_SCHEMA = "list_name string, pattern string, action string, dated string"
FILTER_LIST_ROWS = [
    ("ads", "Ads.example", "block", "2024-02-01"),
    ("ads", "ads.example", "block", "2024-02-01"),
    ("ads", "ads.example.", "block", "2024-02-20"),
    ("ads", "ads.example", "remove", "2024-03-01"),
    ("ads", "ads.example", "block", "2024-05-01"),
    ("ads", "ads.example", "remove", "2024-05-01"),
    (None, "https://ads.example/Policy/", " Allow", "2024-01-01"),
    ("ads", "never.example", "remove", "2024-01-01"),
    *[("ads", None, "block", "2024-01-01"), ("ads", "example", "maybe", "2024-01-01")],
    *[("ads", "example", "block", "soon"), ("ads", "example", None, None)],
]


def test_builds_validity_intervals_from_entries(spark):
    assert row_multiset(
        build_validity_intervals(
            spark.createDataFrame(FILTER_LIST_ROWS, FILTER_LIST_SCHEMA)
        )
    ) == Counter(
        [
            ("ads", "ads.example", "block", date(2024, 2, 1), date(2024, 3, 1)),
            ("ads", "ads.example", "block", date(2024, 5, 1), None),
            (None, "ads.example/Policy", "allow", date(2024, 1, 1), None),
        ]
    )


def test_interval_boundaries_and_edge_case_captures(spark):
    cases = [
        ("http://ads.example/", "2024-01-31 23:59:59", "unlisted"),
        ("http://ads.example/", "2024-02-01 00:00:00", "block"),
        ("http://ads.example/", "2024-02-01 00:00:00", "block"),
        ("http://ads.example/", "2024-03-01 00:00:00", "unlisted"),
        ("HTTPS://user:secret@m.ADS.example.:8080/a?b#c", "2030-01-01", "block"),
        ("ads.example:80/policy", "2030-01-01", "block"),
        ("//ads.example//Policy/more?x", "2030-01-01", "allow"),
        ("http://ads.example/Policy2", "2030-01-01", "block"),
        ("http://bads.example/ads.example", "2030-01-01", "unlisted"),
        ("http://ads.example@[::1]/", "2030-01-01", "unlisted"),
        (
            "http://" + "x." * 50_000 + "ads.example" + "/y" * 50_000,
            "2030-01-01",
            "block",
        ),
        *[(None, "2030-01-01", "invalid"), ("", "2030-01-01", "invalid")],
        *[
            ("http://ads.example", None, "invalid"),
            ("http://ads.example", "junk", "invalid"),
        ],
    ]
    captures_df = spark.createDataFrame(
        cases, "url string, fetched_at string, visit string"
    )
    captures_df = captures_df.withColumns({"verdict": lit("old"), "row": lit(1)})
    entries_df = spark.createDataFrame(FILTER_LIST_ROWS, FILTER_LIST_SCHEMA)
    classified_df = classify_urls(captures_df, entries_df)
    assert row_multiset(
        classified_df, "url", "fetched_at", "verdict", "visit"
    ) == Counter((*c, c[2]) for c in cases)
    expected_unblocked = Counter(
        (*case, "old", 1) for case in cases if case[2] != "block"
    )
    assert row_multiset(drop_blocked(captures_df, entries_df)) == expected_unblocked
    assert drop_blocked(captures_df, entries_df.limit(0)).count() == len(cases)
    assert classify_urls(captures_df.limit(0), entries_df).isEmpty()


def test_random_list_histories_match_sequential_replay(spark, as_if_large):
    rng = random.Random(7)
    action_precedence = ["remove", "allow", "block"].index

    def generate_url_parts() -> tuple[list[str], list[str]]:
        labels, segments = (
            rng.choices(alphabet, k=rng.randint(0, 2)) for alphabet in ("ab", "xy")
        )
        return [*labels, "test"], segments

    def format_url(labels: list[str], segments: list[str]) -> str:
        return "/".join([".".join(labels), *segments])

    entries = [
        (
            rng.choice("PQ"),
            generate_url_parts(),
            rng.choice(["block", "allow", "remove", "remove"]),
            rng.randint(3, 28),
        )
        for _ in range(80)
    ]
    sorted_entries = sorted(
        entries, key=lambda entry: (entry[3], action_precedence(entry[2]))
    )
    captures = [
        (capture_id, generate_url_parts(), rng.randint(1, 28))
        for capture_id in range(2000)
    ]

    def replay_history(labels: list[str], segments: list[str], day: int) -> str:
        latest_actions = {}
        for list_name, (host, path), action, effective_day in sorted_entries:
            if (
                effective_day <= day
                and labels[-len(host) :] == host
                and segments[: len(path)] == path
            ):
                latest_actions[len(host), len(path), list_name] = action
        active_rules = [
            (*key[:2], action)
            for key, action in latest_actions.items()
            if action != "remove"
        ]
        return max(active_rules)[2] if active_rules else "unlisted"

    classified_df = classify_urls(
        spark.createDataFrame(
            [
                (n, f"https://{format_url(*parts)}?q", datetime(2024, 1, day, 23))
                for n, parts, day in captures
            ],
            "id long, url string, fetched_at timestamp_ntz",
        ),
        spark.createDataFrame(
            [
                (n, format_url(*parts), a, f"2024-01-{d:02}")
                for n, parts, a, d in entries
            ],
            FILTER_LIST_SCHEMA,
        ),
    )
    assert row_multiset(classified_df, "id", "verdict") == Counter(
        (n, replay_history(*parts, day)) for n, parts, day in captures
    )
