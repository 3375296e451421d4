"""Synthetic documents and pure-Python reference implementations of logic shared by several operators."""

import random
import re

from tests.support import create_df

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th he in er an ed ing wh sh ly",
    "de": "sch ung keit ei ü ß tz ver pf ach",
    "fr": "eau oi é è ç aux elle ier que ê",
    "ru": "ст но ов ра ый ть же ко ли ще",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉTÉ été İ ß 日本語 😀😀 a b \x00 \x1c \x85 ﻿ end",
    "12 345 ... !!!",
]


def generate_text(seed, num_words=120, lang="en"):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_near_duplicate(text, seed, num_changes):
    """Return a near-duplicate of ``text`` with ``num_changes`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(spark, texts):
    """Create a documents DataFrame from texts (assigned ids from 0) or ``(id, text)`` pairs."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in pairs]
    return create_df(spark, DOCUMENTS, rows)


def with_conflicting_columns(docs, *names):
    """Add columns that collide with output and internal column names, plus a dotted name and a map column."""
    conflicting_names = (
        "row",
        "blob",
        "rank",
        "offset",
        "size",
        "lot",
        "id",
        "node",
        *names,
    )
    extra_exprs = [f"'extra' AS `{name}`" for name in (*conflicting_names, "a.b")]
    return docs.selectExpr("*", *extra_exprs, "map(1, 2) AS mapped")


def shingles(text, width):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return [" ".join(words[start : start + width]) for start in starts]


def brute_force_components(items, has_edge):
    """Label each item with the smallest index in its connected component by comparing all pairs."""
    labels = list(range(len(items)))
    for i, item in enumerate(items):
        neighbour_labels = {labels[j] for j in range(i) if has_edge(items[j], item)}
        if neighbour_labels:
            labels = [
                (
                    min(neighbour_labels)
                    if label in neighbour_labels or label == i
                    else label
                )
                for label in labels
            ]
    return labels
