"""Panel queries for the hashtag and sentiment dashboards, served from a stored table."""

import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.scaling.ordering import number_rows
from tidings.scaling.scratch import temporary_results
from tidings.schemas import SENTIMENTS
from tidings.sinks.database import DatabaseTable
from tidings.sinks.target import Target

REFRESH_INTERVAL = timedelta(seconds=10)

_MINUTE_COUNTS_SUBQUERY = "(SELECT {hashtag} AS hashtag, {window} AS start_label, {count} AS uses FROM {table}) minutes"
_MESSAGES_SUBQUERY = """(
    SELECT {sentiment} AS sentiment, {created_at} AS created_at,
        SUBSTR(CAST({created_at} AS VARCHAR(40)), 1, 16) AS minute_label
    FROM {table}
) labelled"""


@dataclass(frozen=True)
class Panel:
    """A SQL query over ``{table}`` and its output column names, assigned by position.

    Charts also define ``in_database``, a pushdown query that pre-aggregates the table to one row per
    chart row. Pre-aggregated rows hold their message count in ``messages``. The ``{count}``
    placeholder in ``sql`` counts messages for both raw and pre-aggregated input.
    """

    sql: str
    columns: Sequence[str]
    arguments: Mapping[str, object] | None = None
    in_database: str | None = None

    def serve(self, table: DataFrame, pre_aggregated: bool = False) -> DataFrame:
        sql = self.sql.replace(
            "{count}", "sum(messages)" if pre_aggregated else "count(*)"
        )
        arguments = dict(self.arguments or {})
        return table.sparkSession.sql(sql, arguments, table=table).toDF(*self.columns)


@dataclass(frozen=True)
class Dashboard:
    """Named panels over one stored table, which is re-read on every refresh."""

    table: Target
    panels: Mapping[str, Panel]

    def refresh(self, *names: str) -> dict[str, DataFrame]:
        """Return the named panels (all by default) from a consistent snapshot of the table."""
        panels = {name: self.panels[name] for name in names or self.panels}
        if isinstance(self.table, DatabaseTable):
            queries = {name: panel.in_database for name, panel in panels.items()}
            results = self.table.read_together(queries)
            return {
                name: panel.serve(results[name], bool(queries[name]))
                for name, panel in panels.items()
            }
        df = self.table.read()
        return {name: panel.serve(df) for name, panel in panels.items()}

    def panel(self, name: str) -> DataFrame:
        """Return one panel from the current state of the table."""
        return self.refresh(name)[name]

    def follow(
        self, interval: timedelta = REFRESH_INTERVAL
    ) -> Iterator[dict[str, DataFrame]]:
        """Poll indefinitely, sleeping between refreshes. Results are valid until the next refresh."""
        while True:
            with temporary_results():
                yield self.refresh()
            time.sleep(interval.total_seconds())


# The hashtag panels read a table of hashtag, window and count. All except the snapshot sum the counts
# when a hashtag has multiple rows for the same minute.
def top_hashtags(limit: int = 20) -> Panel:
    """Build the panel of top hashtags by total count, breaking ties by byte order."""
    sql = """
        SELECT hashtag, sum(`count`) AS total FROM {table}
        GROUP BY hashtag
        ORDER BY total DESC, hashtag
        LIMIT :limit
    """
    pushdown_sql = f"""
        SELECT hashtag, CAST(SUM(uses) AS BIGINT) AS {{count}} FROM {_MINUTE_COUNTS_SUBQUERY}
        GROUP BY hashtag
        ORDER BY 2 DESC, 1
        FETCH FIRST {limit:d} ROWS ONLY
    """
    return Panel(sql, ["hashtag", "count"], {"limit": limit}, pushdown_sql)


def top_hashtags_timeline(limit: int = 5) -> Panel:
    """Build the panel of counts for every stored minute of the top hashtags."""
    top_panel = top_hashtags(limit)
    sql = f"""
        SELECT /*+ BROADCAST(leaders) */ hashtag, `window`, sum(`count`)
        FROM {{table}} LEFT SEMI JOIN ({top_panel.sql}) AS leaders USING (hashtag)
        GROUP BY hashtag, `window`
        ORDER BY hashtag, `window`
    """
    pushdown_sql = f"""
        SELECT minutes.hashtag, start_label AS "window", CAST(SUM(uses) AS BIGINT) AS {{count}}
        FROM {_MINUTE_COUNTS_SUBQUERY} JOIN ({top_panel.in_database}) leaders ON leaders.hashtag = minutes.hashtag
        GROUP BY minutes.hashtag, start_label
    """
    return Panel(sql, ["hashtag", "window", "count"], top_panel.arguments, pushdown_sql)


HASHTAG_SNAPSHOT = Panel(
    "SELECT hashtag, `window`, `count` FROM {table} ORDER BY hashtag, `window`",
    ["hashtag", "window", "count"],
)

# The sentiment panels read a table of scored messages.
# Percentages are rounded half up with integer arithmetic, because doubles misround some exact halves.
SENTIMENT_SHARES = Panel(
    """
    SELECT sentiment, n, CAST((20000 * n + total) DIV (2 * total) / 100 AS FLOAT)
    FROM (
        SELECT sentiment, {count} AS n, sum({count}) OVER () AS total
        FROM {table} GROUP BY sentiment
    )
    """,
    ["sentiment", "n", "percentage"],
    in_database=f"SELECT sentiment, COUNT(*) AS messages FROM {_MESSAGES_SUBQUERY} GROUP BY sentiment",
)

SENTIMENT_TIMELINE = Panel(
    """
    SELECT sentiment, {count}, date_trunc('MINUTE', created_at) AS minute FROM {table}
    GROUP BY ALL
    ORDER BY minute NULLS LAST, sentiment
    """,
    ["sentiment", "n", "truncated_created_at"],
    in_database=f"""
        SELECT sentiment, MIN(created_at) AS created_at, COUNT(*) AS messages FROM {_MESSAGES_SUBQUERY}
        GROUP BY sentiment, minute_label
    """,
)

_MESSAGE_LIST_COLUMNS = ("text", "created_at", "sentiment", "compound")


def recent_messages(sentiment: str, serial: str) -> Panel:
    """Build the panel listing all messages of one sentiment, newest first.

    Null timestamps sort first, and ties are broken by ``serial``. Plain-text lines have no serial ID,
    so ``text`` is the final sort key: a sort cannot split tied rows across partitions.
    """
    sql = f"""
        SELECT {", ".join(_MESSAGE_LIST_COLUMNS)} FROM {{table}}
        WHERE sentiment = :sentiment
        ORDER BY created_at DESC NULLS FIRST, IDENTIFIER(:serial) DESC, text
    """
    return Panel(sql, _MESSAGE_LIST_COLUMNS, {"sentiment": sentiment, "serial": serial})


def paginate_messages(
    messages: DataFrame, sentiments: Sequence[str] = SENTIMENTS, serial: str = "row_id"
) -> DataFrame:
    """Return the ``recent_messages`` list for each given sentiment, with a 1-based ``position``."""
    filtered = messages.where(F.col("sentiment").isin(*sentiments)).select(
        *_MESSAGE_LIST_COLUMNS, serial
    )
    newest_first = [F.desc_nulls_first("created_at"), F.desc(serial)]
    return number_rows(filtered, "position", newest_first, ["sentiment"]).drop(serial)


def sentiment_panels(serial: str = "line_id") -> dict[str, Panel]:
    """Return the sentiment dashboard panels. ``serial`` names the table's serial ID column."""
    message_panels = {
        sentiment: recent_messages(sentiment, serial) for sentiment in SENTIMENTS
    }
    return {
        "shares": SENTIMENT_SHARES,
        "timeline": SENTIMENT_TIMELINE,
        **message_panels,
    }


def hashtag_panels() -> dict[str, Panel]:
    """Return the hashtag dashboard panels."""
    return {
        "top": top_hashtags(),
        "timeline": top_hashtags_timeline(),
        "snapshot": HASHTAG_SNAPSHOT,
    }


def union_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Union panel results, adding each panel's name in ``panel``. Missing columns are null."""
    combined, *remaining = (
        df.select(F.lit(name).alias("panel"), "*") for name, df in panels.items()
    )
    for df in remaining:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined
