"""Pure-Python, per-message reference implementation of text cleaning and sentiment scoring."""

import math
import re
from decimal import ROUND_HALF_UP, Decimal

from tests.support import LEXICON, MODIFIERS
from tidings.functions.text import CLEANING_PATTERNS

BOOSTERS = {word: increment for word, kind, increment in MODIFIERS if kind == "booster"}
NEGATORS = {word for word, kind, _ in MODIFIERS if kind == "negator"}
DAMPING = {1: 1.0, 2: 0.95, 3: 0.9}
# Idioms and two-word modifiers from the published method, defined independently of the library.
IDIOMS = {
    **dict.fromkeys(["the bomb", "the shit", "to die for"], 3.0),
    "bad ass": 1.5,
    "beating heart": 3.1,
    "broken heart": -2.9,
    "bus stop": 0.0,
    "kiss of death": -1.5,
    "yeah right": -2.0,
}
TWO_WORD_MODIFIERS = dict.fromkeys(["just enough", "kind of", "sort of"], -0.293)


def cleaning_steps(text):
    """Return the text after lowercasing and after each of the seven regex replacements."""
    steps = [text.lower()]
    for pattern in CLEANING_PATTERNS:
        steps.append(re.sub(pattern, " ", steps[-1], flags=re.ASCII))
    return steps


def extract_hashtags(text):
    return re.findall("#[A-Za-z0-9_]+", text or "")


def basic_value(near):
    """Return the adjusted valence of lexicon word ``near(0)``; ``near(-1)`` is the previous word or None."""
    valence = LEXICON[near(0)]
    modifiers = [
        (near(-distance), DAMPING[distance])
        for distance in DAMPING
        if near(-distance) not in LEXICON
    ]
    sign = (valence > 0) - (valence < 0)
    boosted = valence + sign * sum(
        BOOSTERS.get(word, 0) * weight for word, weight in modifiers
    )
    return boosted * (-0.74) ** sum(word in NEGATORS for word, _ in modifiers)


def full_value(near):
    """Like ``basic_value``, but apply the full rule set."""

    def get_phrase(first, last):
        return " ".join(near(offset) or "" for offset in range(first, last + 1))

    def can_modify(distance):
        return near(-distance) is not None and near(-distance) not in LEXICON

    if near(0) in BOOSTERS or get_phrase(0, 1) == "kind of":
        return 0.0
    valence = LEXICON[near(0)]
    if "no" in (near(-1), near(-2)) or (near(-3) == "no" and near(-1) in ("or", "nor")):
        valence *= -0.74
    elif near(0) == "no" and near(1) in LEXICON:
        valence = 0.0

    for distance in filter(can_modify, DAMPING):
        valence += (
            BOOSTERS.get(near(-distance), 0)
            * DAMPING[distance]
            * (-1 if valence < 0 else 1)
        )
        words_between = [near(offset) for offset in range(1 - distance, 0)]
        is_never_so = near(-distance) == "never" and words_between[:1] in (
            ["so"],
            ["this"],
        )
        if is_never_so or (distance == 3 and near(-1) in ("so", "this")):
            valence *= 1.25
        elif near(-distance) in NEGATORS and not (
            near(-distance) == "without" and "doubt" in words_between
        ):
            valence *= -0.74

    if can_modify(3):
        spans = [(0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2)]
        valence = next(
            (
                IDIOMS[get_phrase(*span)]
                for span in spans
                if get_phrase(*span) in IDIOMS
            ),
            valence,
        )
        valence += sum(
            TWO_WORD_MODIFIERS.get(get_phrase(*span), 0)
            for span in [(-3, -2), (-2, -1)]
        )
    if near(-1) == "least" and can_modify(1) and near(-2) not in ("at", "very"):
        valence *= -0.74
    return valence


def score_text(text, valence_fn=basic_value):
    """Return ``(sentiment, neg, neu, pos, compound)`` for raw text."""
    words = cleaning_steps(text)[-1].split()
    word_at = dict(enumerate(words)).get

    def score_word(index):
        if words[index] not in LEXICON:
            return 0.0
        but_index = words.index("but") if "but" in words else index
        emphasis = 0.5 if index < but_index else 1.5 if index > but_index else 1.0
        return round(valence_fn(lambda offset: word_at(index + offset)), 12) * emphasis

    valences = list(map(score_word, range(len(words))))
    negative = sum(1 - valence for valence in valences if valence < 0)
    positive = sum(1 + valence for valence in valences if valence > 0)
    weights = negative, valences.count(0), positive
    proportions = [
        _round_half_up(weight / (sum(weights) or 1), "0.001") for weight in weights
    ]
    compound = _round_half_up(
        sum(valences) / math.sqrt(sum(valences) ** 2 + 15), "0.0001"
    )
    sentiment = (
        "negative"
        if compound <= -0.05
        else "positive" if compound >= 0.05 else "neutral"
    )
    return (sentiment, *proportions, compound)


def _round_half_up(score, precision):
    pre_rounded = Decimal(score).quantize(Decimal("1e-9"), ROUND_HALF_UP)
    return float(pre_rounded.quantize(Decimal(precision), ROUND_HALF_UP))
