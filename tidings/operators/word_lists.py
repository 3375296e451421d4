"""Token lookup against user-supplied lexicon and modifier tables."""

import json
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, MapType

from tidings.functions import english
from tidings.schemas import (
    BOOLEAN,
    DOUBLE,
    LEXICON,
    LONG,
    STRING,
    WORD_MODIFIERS,
    struct,
)
from tidings.sinks.target import create_empty_df

ENTRY_SCHEMA = struct(valence=DOUBLE, step=DOUBLE, negates=BOOLEAN)
MAX_EMBEDDED_WORDS = 50_000

_WORDS_PER_BUCKET = 3
_BLOOM_FILTER_LONGS = 1 << 17
_CHUNKS_PER_TASK = 16


class WordLists:
    """A ``lexicon`` of word polarities and optional ``modifiers`` (boosters and negators).

    Lookups are stateless, require no key and return the same entries for batch and streaming input at
    any list size. Lists of up to ``max_embedded`` rows are collected once and embedded in the query
    plan as a literal, avoiding a shuffle. Larger lists stay distributed and are joined to the tokens
    that pass a Bloom filter.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        modifiers: DataFrame | None = None,
        max_embedded: int = MAX_EMBEDDED_WORDS,
    ):
        if modifiers is None:
            modifiers = create_empty_df(lexicon.sparkSession, WORD_MODIFIERS)
        modifier_entries = modifiers.select(
            "tok",
            F.when(F.col("kind") == "booster", F.col("b")).alias("step"),
            F.when(F.col("kind") == "negator", True).alias("negates"),
        )
        self._listed = lexicon.select("tok", "valence").unionByName(
            modifier_entries, allowMissingColumns=True
        )
        head = self._listed.withColumn("hash", F.hash("tok")).take(max_embedded + 1)
        self._embedded = (
            _build_bucketed_maps(head) if len(head) <= max_embedded else None
        )

    @classmethod
    def english(
        cls, spark: SparkSession, modifiers: DataFrame | None = None
    ) -> "WordLists":
        """Load the bundled general English word lists, optionally overriding the ``modifiers``."""
        if modifiers is None:
            modifiers = spark.createDataFrame(english.modifiers(), WORD_MODIFIERS)
        return cls(spark.createDataFrame(english.lexicon(), LEXICON), modifiers)

    def look_up(self, messages: DataFrame) -> DataFrame:
        """Add ``entries``: one ``ENTRY_SCHEMA`` struct per element of ``tokens``, null if not found."""
        if self._embedded is None:
            return self._joined(messages)
        return messages.withColumn(
            "entries", F.transform("tokens", self._embedded_entry)
        )

    def _embedded_entry(self, token: Column) -> Column:
        # Spark map lookups are linear scans, so hash the token to a small bucket first.
        buckets, num_buckets = self._embedded
        return F.try_element_at(
            F.get(buckets, F.pmod(F.hash(token), F.lit(num_buckets))), token
        )

    def _joined(self, messages: DataFrame) -> DataFrame:
        """Split each partition into chunks, join their tokens to the word lists and regroup by chunk.

        The chunk ID also salts the join, spreading frequent tokens across tasks to reduce skew. Chunks
        are reassembled in Arrow because a streaming aggregation would require state.
        """

        def attach_entries(chunk: pa.Table) -> pa.Table:
            rows = chunk["message"].drop_null()
            words = chunk.filter(chunk["tok"].is_valid())
            tokens = pc.struct_field(rows, "tokens").combine_chunks()
            flat_entries = (
                words["entry"]
                .take(pc.index_in(tokens.values, words["tok"]))
                .combine_chunks()
            )
            entries = pa.ListArray.from_arrays(
                tokens.offsets, flat_entries, mask=tokens.is_null()
            )
            # Timestamps arrive in the session time zone but must be returned in UTC.
            return pa.table({"message": rows, "entries": entries}).cast(
                to_arrow_schema(output_schema)
            )

        entry = F.struct(*[F.max(name).alias(name) for name in ENTRY_SCHEMA.names])
        salts = F.explode(F.sequence(F.lit(0), F.lit(_CHUNKS_PER_TASK - 1)))
        lookup_table = self._listed.groupBy("tok").agg(entry.alias("entry"))
        # Prepend a null sentinel to each message's tokens; only that row holds the message itself.
        candidate_tokens = F.filter(
            F.array_distinct(F.coalesce("tokens", F.array())), self._may_be_listed
        )
        is_message = F.col("tok").isNull()
        exploded = messages.select(
            F.struct("*").alias("message"),
            F.spark_partition_id().alias("task"),
            F.pmod(F.hash("tokens"), _CHUNKS_PER_TASK).alias("parcel"),
            F.explode(
                F.array_prepend(candidate_tokens, F.lit(None).cast(STRING))
            ).alias("tok"),
        ).withColumns(
            {
                "message": F.when(is_message, F.col("message")),
                "salt": F.when(is_message, F.hash("task", "parcel")).otherwise(
                    F.col("parcel")
                ),
            }
        )
        output_schema = struct(
            message=exploded.schema["message"].dataType, entries=ArrayType(ENTRY_SCHEMA)
        )
        return (
            exploded.join(
                lookup_table.withColumn("salt", salts), ["tok", "salt"], "left"
            )
            .where(is_message | F.col("entry").isNotNull())
            .groupBy("task", "parcel")
            .applyInArrow(attach_entries, output_schema)
            .select("message.*", F.col("entries").alias("_entries"))
            .drop("entries")
            .withColumnRenamed("_entries", "entries")
        )

    def _may_be_listed(self, token: Column) -> Column:
        index, bit_mask = _bloom_filter_position(token)
        return F.get(self._filter, index).bitwiseAND(bit_mask) != 0

    @cached_property
    def _filter(self) -> Column:
        """A 1 MiB Bloom filter that drops nearly all out-of-vocabulary tokens before the shuffle."""
        index, bit_mask = _bloom_filter_position(F.col("tok"))
        masks_by_index = dict(
            self._listed.groupBy(index)
            .agg(F.bit_or(bit_mask))
            .take(_BLOOM_FILTER_LONGS)
        )
        bitset = [masks_by_index.get(i, 0) for i in range(_BLOOM_FILTER_LONGS)]
        return F.from_json(F.lit(json.dumps(bitset)), ArrayType(LONG))


def _bloom_filter_position(token: Column) -> tuple[Column, Column]:
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast(LONG), F.pmod(F.hash(token), 64)
    )
    return F.pmod(F.xxhash64(token), _BLOOM_FILTER_LONGS).cast("int"), bit_mask


def _build_bucketed_maps(words: list[Row]) -> tuple[Column, int]:
    """Return the entries as a literal array of small hash-bucketed maps, and the bucket count."""
    buckets = [{} for _ in range(len(words) // _WORDS_PER_BUCKET + 1)]
    for token, *field_values, token_hash in words:
        entry = {
            name: value
            for name, value in zip(ENTRY_SCHEMA.names, field_values)
            if value is not None
        }
        buckets[token_hash % len(buckets)].setdefault(token, {}).update(entry)
    return F.from_json(
        F.lit(json.dumps(buckets)), ArrayType(MapType(STRING, ENTRY_SCHEMA))
    ), len(buckets)
