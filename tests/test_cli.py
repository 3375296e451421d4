import json
import shlex

import pytest

from tests.support import (
    LEXICON,
    MODIFIERS,
    envelope,
    execute,
    minute_label,
    post,
    collect_sorted_rows,
    wire_line,
    write_dataset,
)
from tidings.cli import main
from tidings.plans.catalog import JOBS
from tidings.schemas import SCORES
from tidings.streaming.topics import open_delivered_table

pytestmark = pytest.mark.usefixtures("few_partitions")


@pytest.fixture
def tidings(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to the test data directory and returns stdout."""
    write_dataset(
        tmp_path,
        lexicon=LEXICON.items(),
        word_modifiers=MODIFIERS,
        posts=[post(1, "a fir"), post(2, "snow")],
        tag_archive=[(1, "#stored", minute_label(), 4)],
    )
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed/1.json").write_text(f"{envelope('not good #fir')}\nnot JSON\n")

    def run_cli(command):
        main([arg.replace("~", str(tmp_path)) for arg in shlex.split(command)])
        return capsys.readouterr().out

    return run_cli


def test_start_command_runs_application_end_to_end(tidings):
    lexicon_args = "--lexicon ~/lexicon.parquet --modifiers ~/word_modifiers.parquet"
    tidings(f"start --source ~/feed --folder ~/app {lexicon_args} --once")
    sentiment_output = tidings("dashboard sentiment --target ~/app/messages --once")
    assert "negative|  1|     100.0" in sentiment_output
    assert f"#fir|{minute_label()}" in tidings(
        "dashboard hashtags --target ~/app/hashtags --once"
    )


def test_stages_run_independently_and_write_to_database(spark, tidings, url, tmp_path):
    text_ddl = ", ".join(
        f'"{name}" CLOB' for name in ("text", "cleaned_text", "sentiment")
    )
    score_ddl = ", ".join(f'"{name}" REAL' for name in SCORES)
    id_ddl = "id INT GENERATED ALWAYS AS IDENTITY"
    execute(
        spark,
        url,
        f'CREATE TABLE older ({id_ddl}, {text_ddl}, "created_at" TIMESTAMP, {score_ddl})',
    )
    # Derby cannot compare CLOB columns, so disable predicate pushdown and filter in Spark.
    (tmp_path / "database.json").write_text(
        json.dumps({"url": url, "pushDownPredicate": "false"})
    )
    counts_args = "--database ~/database.json --target counts"
    messages_args = "--database ~/database.json --target older --serial id"

    feed_args = "--source ~/feed --option latestFirst=true --once"
    tidings(f"relay {feed_args} --target ~/relayed --progress ~/r")
    source_args = "--source ~/relayed --format relay --once"
    tidings(f"hashtags {source_args} {counts_args} --progress ~/h")
    scoring_args = "--lexicon ~/lexicon.parquet --full-rules --quarantine ~/bad"
    tidings(f"sentiment {source_args} {scoring_args} {messages_args} --progress ~/s")

    assert "#fir|    1" in tidings(f"dashboard hashtags {counts_args} --once")
    assert "positive|  1" in tidings(f"dashboard sentiment {messages_args} --once")


def test_dashboard_reads_upserted_counts(tidings, tmp_path):
    (tmp_path / "lines").mkdir()
    for name in ("1.json", "2.json"):
        (tmp_path / "lines" / name).write_text(wire_line("#fir"))
        tidings(
            "hashtags --source ~/lines --target ~/counts --progress ~/h --lateness 10 --once"
        )
    assert "#fir|    2" in tidings("dashboard hashtags --target ~/counts --once")


def test_rules_are_managed_and_applied(spark, tidings, tmp_path):
    tidings(
        "add-rule 1 --rules ~/rules --tag trees --keywords fir --lang en --exclude quoted"
    )
    tidings("add-rule 2 --rules ~/rules --tag weather --keywords snow")
    tidings("delete-rules 2 --rules ~/rules")
    assert json.loads(tidings("list-rules --rules ~/rules")) == {
        "rule_id": "1",
        "tag": "trees",
        "keywords": ["fir"],
        "lang": "en",
        "excluded_ref_types": ["quoted"],
    }
    tidings(
        "deliver --source ~/posts.* --rules ~/rules --target ~/out --progress ~/d --once"
    )
    delivered_df = open_delivered_table(spark, str(tmp_path / "out")).read()
    assert collect_sorted_rows(delivered_df, "post_id", "tags") == [(1, ["trees"])]


def test_lists_jobs_and_prints_or_writes_results(spark, tidings, tmp_path):
    assert [line.split()[0] for line in tidings("jobs").splitlines()] == list(JOBS)
    assert "#stored" in tidings("run top_hashtags --data ~")
    tidings("run top_hashtags --data ~ --output ~/top")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "top"))) == [
        ("#stored", 4)
    ]


@pytest.mark.parametrize(
    "line", ["", "run unknown --data ~", "relay --option no-value"]
)
def test_invalid_arguments_exit_with_usage_error(tidings, line):
    with pytest.raises(SystemExit, match="2"):
        tidings(line)
