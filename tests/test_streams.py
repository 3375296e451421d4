"""Streaming tests that split the input across runs and replay the last micro-batch on each restart."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    START,
    StreamInputDir,
    at,
    envelope,
    uncommit_last_batch,
    minute_label,
    make_line_rows,
    get_executed_plan,
    post,
    make_referencing_post,
    collect_sorted_rows,
    wire_line,
)
from tidings import schemas
from tidings.operators import rules, wire
from tidings.operators.scoring import LexiconScorer
from tidings.operators.word_lists import WordLists
from tidings.scaling.scratch import create_scratch_dir
from tidings.sinks.tables import Table
from tidings.streaming import (
    authors,
    deduplication,
    hashtags,
    reactions,
    relay,
    routing,
    sentiment,
    topics,
)

pytestmark = pytest.mark.usefixtures("few_partitions")

MINUTES_PER_MONTH = 30 * 24 * 60


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def run(spark, target, tmp_path):
    """Return a function that runs a stream once per batch, simulating a crash before each checkpoint commit."""

    def run_batches(start_stream, schema, batches, **kwargs):
        input_dir = StreamInputDir(tmp_path / "in", schema)
        checkpoint_dir = str(tmp_path / "progress")
        for batch in batches:
            if schema == schemas.LINES and not isinstance(batch[0], tuple):
                input_dir.add_lines(*batch)
            else:
                input_dir.add(batch)
            query = start_stream(
                spark, input_dir.source, target, checkpoint_dir, once=True, **kwargs
            )
            query.awaitTermination()
            uncommit_last_batch(checkpoint_dir)
        return query

    return run_batches


def test_relay_forwards_or_rejects_each_line_exactly_once(spark, run, target):
    passthrough_payload = json.dumps(
        {"data": {"text": {"k": 1}, "created_at": " soon "}}
    )
    null_fields_payload = json.dumps(
        {"data": {"text": None, "created_at": None, "lang": "en"}}
    )
    batches = [
        [envelope("two\nlines"), None, passthrough_payload],
        [envelope("two\nlines"), "{", null_fields_payload],
    ]
    run(relay.start_relay, schemas.LINES, batches)
    assert collect_sorted_rows(relay.read_forwarded(spark, target)) == [
        (None, None),
        *[("two\nlines", START.isoformat())] * 2,
        ('{"k":1}', " soon "),
    ]
    rejected_df = relay.read_rejected(spark, target)
    assert collect_sorted_rows(rejected_df) == [
        (2, "blank", None),
        (5, "malformed", "{"),
    ]


def test_routing_partitions_output_by_tag(spark, run, target):
    tags = [
        "..",
        "007",
        "A/b %2F é",
        "__HIVE_DEFAULT_PARTITION__",
        "a/b %2F é",
        "x" * 300,
    ]
    batches = [
        [envelope("many", tags=tags * 2), "{"],
        [envelope("none", tags=["", None])],
    ]
    run(routing.start_routing, schemas.LINES, batches)

    routed_rows = collect_sorted_rows(
        routing.read_feeds(spark, target), "line_id", "tag"
    )
    assert routed_rows == [*[(1, tag) for tag in tags], (3, "untagged")]
    assert collect_sorted_rows(routing.read_feeds(spark, target, tags[2])) == [
        (tags[2], 1, "many", START)
    ]
    assert collect_sorted_rows(routing.read_rejected(spark, target)) == [
        (2, "malformed", "{")
    ]


def test_deduplication_keeps_first_delivery_of_each_message(spark, run, target):
    invalid_payload = json.dumps({"data": {"id": "b"}})
    out_of_order_rows = [
        (1, at(1), envelope("later", id="a")),
        (2, at(0), envelope("first", id="a")),
    ]
    batches = [
        out_of_order_rows
        + make_line_rows([invalid_payload, envelope("no id"), envelope("no id")], 3),
        make_line_rows([envelope("again", id="a"), envelope("first", id="b")], 6),
        make_line_rows([envelope("once more", id="a"), envelope("again", id="b")], 8),
    ]
    query = run(deduplication.start_unique_messages, schemas.LINES, batches)
    assert query.lastProgress.numInputRows == len(batches[-1])
    deduplicated_df = Table(spark, target, deduplication.UNIQUE_MESSAGES_SCHEMA).read()
    assert collect_sorted_rows(deduplicated_df, "line_id", "message_id") == [
        (2, "a"),
        (4, None),
        (5, None),
        (7, "b"),
    ]


def test_deduplication_keeps_identical_lines_without_ids(spark, run, target):
    line = (None, START, envelope("no id"))
    run(deduplication.start_unique_messages, schemas.LINES, [[line, line], [line]])
    assert (
        Table(spark, target, deduplication.UNIQUE_MESSAGES_SCHEMA).read().count() == 3
    )


def test_scoring_stores_or_quarantines_each_line_exactly_once(
    spark, run, target, scorer, tmp_path
):
    quarantine = Table(spark, str(tmp_path / "quarantine"), schemas.QUARANTINE)
    batches = [
        [wire_line("Good!"), wire_line(None)],
        [wire_line("Good!"), wire_line("", None)],
    ]
    run(
        sentiment.start_scoring,
        schemas.LINES,
        batches,
        scorer=scorer,
        quarantine=quarantine,
    )
    scored_df = Table(spark, target, schemas.SCORED_MESSAGES).read()
    assert collect_sorted_rows(
        scored_df, "line_id", "text", "cleaned_text", "created_at", "sentiment"
    ) == [
        (1, "Good!", "good ", START, "positive"),
        (3, "Good!", "good ", START, "positive"),
        (4, "", "", None, "neutral"),
    ]
    assert collect_sorted_rows(quarantine.read(), "line_id", "reason") == [
        (2, "no_text")
    ]


def test_scoring_with_joined_word_lists_leaves_no_scratch_data(
    spark, run, target, word_tables
):
    scorer = LexiconScorer(WordLists(*word_tables, max_embedded=0))
    scratch_root = Path(
        create_scratch_dir(spark, "unused").path.removeprefix("file:")
    ).parent
    paths_before = set(scratch_root.iterdir())
    batches = [[wire_line("not good"), wire_line("not good"), wire_line("")]]
    run(
        sentiment.start_scoring,
        schemas.LINES,
        batches,
        scorer=scorer,
        quarantine=f"{target}-bad",
    )
    scored_df = Table(spark, target, schemas.SCORED_MESSAGES).read()
    assert collect_sorted_rows(scored_df, "sentiment") == [
        ("negative",),
        ("negative",),
        ("neutral",),
    ]
    assert set(scratch_root.iterdir()) == paths_before


def test_timeline_aggregates_each_batch_exactly_once(spark, run, target, scorer):
    batches = [
        [wire_line("good"), wire_line("bad", None), wire_line("day", 5), "{"],
        [wire_line("love", 0.5), wire_line("bad", None)],
    ]
    run(sentiment.start_timeline, schemas.LINES, batches, scorer=scorer)
    assert collect_sorted_rows(sentiment.read_timeline(spark, target)) == [
        ("negative", None, 2, -0.5423),
        ("neutral", at(5), 1, 0),
        ("positive", START, 2, (4404 + 6369) / 20000),
    ]


LATE_HASHTAGS = [
    [wire_line("#a #a #b"), wire_line("#a", 60), wire_line("#undated", None), "{"],
    [
        wire_line("#a", 0.5),
        wire_line("#a", -MINUTES_PER_MONTH),
        wire_line("#a", 50),
        wire_line("#a", 60),
    ],
]
ON_TIME_COUNTS = [
    ("#a", minute_label(50), 1),
    ("#a", minute_label(60), 2),
    ("#b", minute_label(0), 1),
]
ALL_COUNTS = [
    ("#a", minute_label(-MINUTES_PER_MONTH), 1),
    ("#a", minute_label(0), 3),
    *ON_TIME_COUNTS,
]


def test_unbounded_hashtag_counts_include_all_late_data(spark, run, target):
    run(hashtags.start_counting, schemas.LINES, LATE_HASHTAGS)
    assert (
        collect_sorted_rows(Table(spark, target, schemas.HASHTAG_COUNTS).read())
        == ALL_COUNTS
    )


@pytest.mark.parametrize(
    ("lateness", "expected"),
    [
        (timedelta(minutes=10), [("#a", minute_label(0), 2), *ON_TIME_COUNTS]),
        (None, ALL_COUNTS),
    ],
)
def test_upserted_counts_drop_only_data_behind_watermark(
    spark, run, target, lateness, expected
):
    query = run(
        hashtags.start_bounded_counting, schemas.LINES, LATE_HASHTAGS, lateness=lateness
    )
    assert (
        collect_sorted_rows(hashtags.open_counts_table(spark, target).read())
        == expected
    )
    assert ("watermark" in query.lastProgress.eventTime) == (lateness is not None)


def test_late_line_reranks_affected_windows(spark, run, target):
    batches = [
        [wire_line("#b"), wire_line("#c #c", 2)],
        [wire_line("#a", 1), wire_line("#a", None)],
    ]
    run(hashtags.start_sliding_leaders, schemas.LINES, batches, minutes=2, limit=1)
    assert collect_sorted_rows(
        hashtags.open_top_hashtags_table(spark, target).read()
    ) == [
        (at(-1), 1, "#b", 1),
        (at(0), 1, "#a", 1),
        (at(1), 1, "#c", 2),
        (at(2), 1, "#c", 2),
    ]


def test_heavy_hitter_counts_stay_within_error_bounds_at_high_cardinality(
    spark, run, target
):
    def make_rare_hashtags_line(start):
        return wire_line(" ".join(f"#r{i}" for i in range(start, start + 32_000)))

    recurring_line = wire_line("#thin " * 100, None)
    batches = [
        [recurring_line, wire_line("#light " * 99), make_rare_hashtags_line(0)],
        [recurring_line, make_rare_hashtags_line(32_000), wire_line(None)],
        [recurring_line, make_rare_hashtags_line(64_000), wire_line("#hot " * 3601)],
    ]
    run(hashtags.start_heavy_hashtags, schemas.LINES, batches)
    assert collect_sorted_rows(
        Table(spark, target, hashtags.HEAVY_HITTERS_SCHEMA).read()
    ) == [
        ("#hot", pytest.approx(3601, abs=100), 100_000),
        ("#thin", pytest.approx(300, abs=100), 100_000),
    ]


def test_late_record_does_not_overwrite_newer_profile(spark, run, target):
    batches = [
        [(5, 1, at(9), "ann", None, ""), (1, 2, at(0), "bo", "old", "old")],
        [
            (4, 1, at(9), "tie", "x", "x"),
            (6, 1, at(1), "late", "x", "x"),
            (2, 2, at(1), "bo"),
        ],
    ]
    run(authors.start_profiles, schemas.AUTHOR_SIGHTINGS, batches)
    assert collect_sorted_rows(authors.open_profiles_table(spark, target).read()) == [
        (1, "ann", None, "", at(1), at(9), 3),
        (2, "bo", None, None, at(0), at(1), 2),
    ]


def test_late_posts_extend_and_merge_sessions(spark, run, target, scorer):
    def make_post_at(minute, text="", **columns):
        return post(round(minute * 10), text, created_at=at(minute), **columns)

    batches = [
        [
            make_post_at(0, "good #a #a"),
            make_post_at(60, "bad"),
            make_post_at(90.1),
            make_post_at(1, author_id=None),
        ],
        [make_post_at(30, None), make_post_at(60, "bad"), make_post_at(2, author_id=2)],
        [
            make_post_at(-30),
            make_post_at(-30),
            make_post_at(120.1),
            post(-1, created_at=None),
        ],
    ]
    run(authors.start_sessions, schemas.POSTS, batches, scorer=scorer)
    assert collect_sorted_rows(authors.open_sessions_table(spark, target).read()) == [
        (1, at(-30), at(60), 4, 2, 1, 1),
        (1, at(90.1), at(120.1), 2, 0, 0, 0),
        (2, at(2), at(2), 1, 0, 0, 0),
    ]


def test_reactions_are_joined_once_regardless_of_arrival_order(spark, run, target):
    early_reaction = make_referencing_post(10, 1, "quoted", created_at=at(30))
    batches = [
        [
            early_reaction,
            early_reaction,
            make_referencing_post(11, 1, created_at=at(30, 0.001)),
            make_referencing_post(12, 12),
            post(2),
        ],
        [
            post(1, author_id=None),
            make_referencing_post(13, 1, "retweeted"),
            make_referencing_post(14, 1, None),
        ],
        [
            post(1, author_id=None),
            early_reaction,
            make_referencing_post(15, 2, created_at=at(0, 1.5)),
        ],
        [
            make_referencing_post(16, 2, created_at=at(-1)),
            make_referencing_post(17, 2, created_at=None),
            make_referencing_post(18, 99),
        ],
    ]
    run(reactions.start_early_reactions, schemas.POSTS, batches)
    assert collect_sorted_rows(
        Table(spark, target, reactions.EARLY_REACTIONS).read()
    ) == [
        (10, "quoted", 1, None, 1800),
        (13, "retweeted", 1, None, 0),
        (15, "replied_to", 2, 1, 1.5),
    ]
    pending_table = reactions.open_pending_reactions_table(
        spark, str(Path(target).with_name("progress"))
    )
    assert collect_sorted_rows(pending_table.read(), "post_id") == [(18,)]


@pytest.mark.parametrize(
    ("start", "schema", "row_at"),
    [
        (
            authors.start_sessions,
            schemas.POSTS,
            lambda minute: post(minute, created_at=at(minute)),
        ),
        (
            reactions.start_early_reactions,
            schemas.POSTS,
            lambda minute: make_referencing_post(minute, 10**9, created_at=at(minute)),
        ),
        (
            hashtags.start_sliding_leaders,
            schemas.LINES,
            lambda minute: wire_line("#a", minute),
        ),
    ],
    ids=["sessions", "reactions", "sliding leaders"],
)
def test_late_row_scans_only_affected_partitions(
    run, monkeypatch, start, schema, row_at
):
    scanned_partitions = set()
    original_scan = Table._scan

    def scan_spy(table, folders, columns):
        scanned_partitions.update(name.partition("=")[2] for name in folders)
        return original_scan(table, folders, columns)

    def generate_batches():
        yield [row_at(minute) for minute in range(-MINUTES_PER_MONTH, 1, 24 * 60)]
        yield [row_at(1)]
        monkeypatch.setattr(Table, "_scan", scan_spy)
        yield [row_at(2), row_at(2 - MINUTES_PER_MONTH)]

    run(start, schema, generate_batches())
    assert len(scanned_partitions) == 2


def test_late_post_merges_into_multi_day_session(spark, run, target):
    session_posts = [
        post(minute, created_at=at(minute)) for minute in range(0, 6001, 30)
    ]
    run(
        authors.start_sessions,
        schemas.POSTS,
        [session_posts, [post(1, created_at=at(4001))]],
    )
    sessions_df = authors.open_sessions_table(spark, target).read()
    assert collect_sorted_rows(sessions_df, "first_at", "last_at", "posts") == [
        (at(0), at(6000), 202)
    ]


def test_topic_feed_writes_matching_posts_as_wire_lines(spark, run, target):
    batches = [
        [post(1, "a Tree"), post(2, "trees")],
        [make_referencing_post(3, 1, text="tree"), post(4, "#tree")],
    ]
    run(
        topics.start_topic_feed,
        schemas.POSTS,
        batches,
        topic=rules.Topic("t", ["tree"]),
    )
    assert collect_sorted_rows(wire.read_lines(spark, target)) == [
        ("#tree", START),
        ("a Tree", START),
    ]


def test_delivery_applies_rule_changes_between_batches(spark, run, target, tmp_path):
    rules_table = Table(spark, str(tmp_path / "rules"), schemas.RULES)

    def generate_batches():
        rules.add_rules(
            rules_table, {word: rules.Topic(word, [word]) for word in ("fir", "ice")}
        )
        yield [post(1, "fir"), post(2, "ice"), post(3, "fog")]
        rules.add_rules(rules_table, {"fog": rules.Topic("fog", ["fog"])})
        rules.delete_rules(rules_table, ["ice"])
        rules.add_rules(rules_table, {"fir": rules.Topic("tree", ["fir"])})
        yield [post(1, "fir"), post(3, "fog"), post(4, "ice"), post(5, "fog fir")]

    run(topics.start_delivery, schemas.POSTS, generate_batches(), rules=rules_table)
    delivered_df = (
        topics.open_delivered_table(spark, target).read().select("post_id", "tags")
    )
    assert collect_sorted_rows(delivered_df) == [
        (1, ["fir"]),
        (2, ["ice"]),
        (5, ["fog", "tree"]),
    ]
    assert "Exchange" not in get_executed_plan(delivered_df)
