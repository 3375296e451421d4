import pytest

from tests.support import (
    at,
    create_df,
    post,
    create_posts_df,
    make_referencing_post,
    collect_sorted_rows,
)
from tidings import schemas
from tidings.operators import authors, conversations, loud_accounts
from tidings.operators.scoring import score


def test_enrich_posts_uses_author_details_as_of_arrival_time(spark):
    author_history = [
        (1, 1, at(1), "ann", "first", "https://first.example"),
        (3, 1, at(3), "ann", None, ""),
        (2, 1, at(3), "ann", "loses the tie", "https://tie.example"),
        (4, 2, at(0), "bo", "someone else", None),
    ]
    rows = [post(minute, received_at=at(minute)) for minute in (0, 1, 2, 2, 3)]
    rows += [
        post(8, author_id=None, place_id="p"),
        post(9, author_id=3, place_id="unlisted"),
    ]
    enriched_df = authors.enrich_posts(
        create_posts_df(spark, rows),
        create_df(spark, schemas.AUTHOR_SIGHTINGS, author_history),
        create_df(spark, schemas.PLACES, [("p", "Fir Town", "Norland", "NL")]),
    )
    assert collect_sorted_rows(enriched_df) == [
        (0, 1, None, None, None, None),
        (1, 1, "first", "https://first.example", None, None),
        (2, 1, "first", "https://first.example", None, None),
        (3, 1, None, "", None, None),
        (8, None, None, None, "Norland", "NL"),
        (9, 3, None, None, None, None),
    ]


def test_reaction_sentiment_counts_only_replies_and_quotes(spark, scorer):
    rows = [
        post(1, "good"),
        *[make_referencing_post(2, 1, "retweeted", "good")] * 2,
        make_referencing_post(3, 1, "replied_to", "bad"),
        make_referencing_post(4, 1, "replied_to", None),
        make_referencing_post(5, 1, "quoted", "great"),
        make_referencing_post(6, 1, None, "no reaction"),
        make_referencing_post(7, 4, "quoted"),
        make_referencing_post(8, 99, "retweeted"),
    ]
    assert collect_sorted_rows(
        conversations.summarise_reactions(create_posts_df(spark, rows), scorer)
    ) == [
        (1, "positive", 1, 2, 1, 1, 1),
        (4, None, 0, 0, 1, 0, 0),
        (99, None, 1, 0, 0, 0, 0),
    ]


def test_posts_with_null_or_missing_parent_are_thread_roots(spark):
    parent_ids = {1: None, 2: 1, 3: 2, 4: 99, 5: 5, 6: 7, 7: 6, 8: 7}
    rows = [
        make_referencing_post(post_id, parent_id)
        for post_id, parent_id in parent_ids.items()
    ] * 2
    assert collect_sorted_rows(
        conversations.resolve_threads(create_posts_df(spark, rows))
    ) == [
        (1, 1, 0, 3),
        (2, 1, 1, 3),
        (3, 1, 2, 3),
        (4, 4, 0, 1),
        *[(post_id, None, None, None) for post_id in (5, 6, 7, 8)],
    ]


def test_influence_ignores_self_references_and_unknown_authors(spark):
    rows = [
        post(1, author_id=1),
        make_referencing_post(2, 1, author_id=1),
        *[make_referencing_post(3, 1, author_id=2)] * 2,
        make_referencing_post(4, 1, author_id=None),
        make_referencing_post(5, 4, author_id=2),
        make_referencing_post(6, 99, author_id=2),
    ]
    assert collect_sorted_rows(
        conversations.compute_author_influence(
            create_posts_df(spark, rows), iterations=1
        )
    ) == [
        (1, pytest.approx(0.075 + 0.85 * 0.75), 1),
        (2, pytest.approx(0.075 + 0.85 * 0.25), 0),
    ]


def test_flags_automated_accounts_by_active_hours_or_posting_rate(spark):
    midnight = -12 * 60
    minutes_by_author = {
        1: [midnight + 60 * hour for hour in range(22)],
        2: [midnight + 60 * hour for hour in range(3, 40)],
        3: list(range(60)),
        4: list(range(1, 61)),
        None: list(range(60)),
    }
    events = [
        (author_id, minute)
        for author_id, minutes in minutes_by_author.items()
        for minute in minutes
    ]
    rows = [
        post(post_id, author_id=author_id, created_at=at(minute))
        for post_id, (author_id, minute) in enumerate(events)
    ]
    flagged_df = loud_accounts.detect_automated_accounts(
        create_posts_df(spark, rows * 2)
    )
    assert collect_sorted_rows(flagged_df) == [(1, 22, 22, 1), (3, 60, 1, 60)]


def test_author_weighted_shares_weight_authors_equally(spark, scorer):
    rows = [post(post_id, "bad") for post_id in range(8)] + [
        post(8, "bad", author_id=None)
    ]
    rows += [post(9, "good", author_id=2), post(10, "bad", author_id=2)] * 2
    assert collect_sorted_rows(
        loud_accounts.compute_author_weighted_shares(
            score(create_posts_df(spark, rows), scorer)
        )
    ) == [
        ("negative", 9, 90, 75),
        ("neutral", 0, 0, 0),
        ("positive", 1, 10, 25),
    ]
