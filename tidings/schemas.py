"""Explicit schemas for all data the library reads and writes. Schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

SENTIMENTS = ("negative", "neutral", "positive")
REPOST, REPLY, QUOTE = REACTION_TYPES = ("retweeted", "replied_to", "quoted")
SCORES = ("neg", "neu", "pos", "compound")


def struct(**columns: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LABEL_AND_SCORE_FIELDS = {"sentiment": STRING, **dict.fromkeys(SCORES, FLOAT)}
_RULE_CLAUSE_FIELDS = {
    "tag": STRING,
    "keywords": ArrayType(STRING),
    "lang": STRING,
    "excluded_ref_types": ArrayType(STRING),
}

# JSON records. Timestamps are read as strings and parsed later, so a malformed one affects no other field.
WIRE_RECORD = struct(text=STRING, created_at=STRING)
ENVELOPE = struct(
    data=struct(
        id=STRING,
        text=STRING,
        created_at=STRING,
        lang=STRING,
        author_id=STRING,
        referenced_tweets=ArrayType(struct(type=STRING, id=STRING)),
        geo=struct(place_id=STRING),
    ),
    includes=struct(
        users=ArrayType(struct(id=STRING, location=STRING, url=STRING)),
        places=ArrayType(struct(id=STRING, country=STRING, country_code=STRING)),
    ),
    matching_rules=ArrayType(struct(tag=STRING)),
)

# Input tables.
LINES = struct(line_id=LONG, received_at=TIMESTAMP, payload=STRING)
POSTS = struct(
    post_id=LONG,
    author_id=LONG,
    created_at=TIMESTAMP,
    received_at=TIMESTAMP,
    lang=STRING,
    text=STRING,
    ref_type=STRING,
    ref_post_id=LONG,
    place_id=STRING,
)
AUTHOR_SIGHTINGS = struct(
    profile_id=LONG,
    author_id=LONG,
    seen_at=TIMESTAMP,
    username=STRING,
    location=STRING,
    url=STRING,
)
POST_LABELS = struct(post_id=LONG, label=STRING, holdout=BOOLEAN)
SCORED_ARCHIVE = struct(
    row_id=LONG, text=STRING, created_at=TIMESTAMP, **_LABEL_AND_SCORE_FIELDS
)
TAG_ARCHIVE = struct(run_id=LONG, hashtag=STRING, window_start=STRING, tag_count=LONG)
RULES = struct(rule_id=STRING, **_RULE_CLAUSE_FIELDS)
RULE_CHANGES = struct(
    change_id=LONG,
    changed_at=TIMESTAMP,
    change_kind=STRING,
    rule_id=STRING,
    **_RULE_CLAUSE_FIELDS
)
PLACES = struct(place_id=STRING, full_name=STRING, country=STRING, country_code=STRING)
LEXICON = struct(tok=STRING, valence=DOUBLE)
WORD_MODIFIERS = struct(tok=STRING, kind=STRING, b=DOUBLE)

# Tables that several jobs write or serve.
SCORED_TEXTS = struct(
    text=STRING, cleaned_text=STRING, created_at=TIMESTAMP, **_LABEL_AND_SCORE_FIELDS
)
SCORED_MESSAGES = StructType([LINES["line_id"], *SCORED_TEXTS])
NUMBERED_MESSAGES = StructType([*struct(id=LONG), *SCORED_TEXTS])
SCORED_POSTS = StructType([POSTS["post_id"], POSTS["author_id"], *SCORED_TEXTS])
HASHTAG_COUNTS = struct(hashtag=STRING, window=STRING, count=LONG)
QUARANTINE = struct(line_id=LONG, reason=STRING, payload=STRING)
