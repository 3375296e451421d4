"""A folder of input tables, each a Parquet file or folder named ``NAME.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidings import schemas
from tidings.scaling.sizes import ensure_parallelism
from tidings.sources.streams import Source

TABLE_SCHEMAS = {
    "author_profiles": schemas.AUTHOR_SIGHTINGS,
    "feed_envelopes": schemas.LINES,
    "lexicon": schemas.LEXICON,
    "places": schemas.PLACES,
    "post_labels": schemas.POST_LABELS,
    "posts": schemas.POSTS,
    "rule_changes": schemas.RULE_CHANGES,
    "scored_archive": schemas.SCORED_ARCHIVE,
    "stream_rules": schemas.RULES,
    "tag_archive": schemas.TAG_ARCHIVE,
    "wire_lines": schemas.LINES,
    "word_modifiers": schemas.WORD_MODIFIERS,
}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in a folder using their declared schemas."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the table's current contents, refreshing the file listing on every call."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def texts(self, name: str) -> DataFrame:
        """Read the table for per-row parsing or scoring, using all cores even if it is small."""
        return ensure_parallelism(self.table(name))

    def source(self, name: str) -> Source:
        """Return a streaming source that reads the table in place, with no ordering guarantee."""
        # Spark streams a single file only if the path is a glob, so wrap the name in braces.
        return Source(f"{self.folder}/{{{name}.parquet}}", "parquet")
