"""Lexicon- and rule-based sentiment scoring, as column expressions over a message's token array.

Based on VADER: Hutto and Gilbert, "A Parsimonious Rule-based Model for Sentiment Analysis of
Social Media Text" (ICWSM 2014). Its capitalisation, punctuation and emoticon rules are omitted
because text cleaning removes those features.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidings.functions.evaluation import bind

# Published VADER constants.
BOOSTER_DAMPING = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
CONTRAST_WORD = "but"
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
NORMALISATION_ALPHA = 15
NEUTRAL_THRESHOLD = 0.05

COMPOUND_DECIMALS, SHARE_DECIMALS = 4, 3
COMPOUND_SCALE = 10**COMPOUND_DECIMALS
VALUE_DECIMALS = 12


@dataclass(frozen=True)
class Word:
    """A token position in a message. ``text`` and ``entry`` are null if it is out of bounds."""

    tokens: Column
    entries: Column
    position: Column

    def at(self, offset: int) -> "Word":
        """Return the word at a relative ``offset``; negative offsets look backwards."""
        return Word(self.tokens, self.entries, self.position + offset)

    def is_one_of(self, *words: str) -> Column:
        return self.text.isin(*words).eqNullSafe(True)

    @cached_property
    def text(self) -> Column:
        return F.get(self.tokens, self.position)

    @cached_property
    def entry(self) -> Column:
        """The word's lexicon and modifier entry; null if it is in neither list."""
        return F.get(self.entries, self.position)

    @property
    def valence(self) -> Column:
        """The word's polarity in the lexicon; null if it is not listed."""
        return self.entry["valence"]

    @property
    def step(self) -> Column:
        """The booster increment applied to following words; null unless the word is a booster."""
        return self.entry["step"]

    @property
    def negates(self) -> Column:
        """True for a negator, else null."""
        return self.entry["negates"]


WordRules = Callable[[Word], Column]
"""A function that computes a lexicon word's valence in context."""


def basic_rules(word: Word) -> Column:
    """Return the valence after applying boosters, then negators, from the three preceding tokens.

    A word that has a valence of its own never acts as a modifier.
    """
    preceding = {distance: word.at(-distance) for distance in BOOSTER_DAMPING}
    boosts, negations = [], []
    for distance, prev in preceding.items():
        is_booster = prev.step.isNotNull() & prev.valence.isNull()
        boosts.append(
            F.when(is_booster, prev.step * BOOSTER_DAMPING[distance]).otherwise(0.0)
        )
        negations.append(
            F.when(prev.negates & prev.valence.isNull(), NEGATION_FACTOR).otherwise(1.0)
        )
    boosted = round_float_noise(
        word.valence + F.signum(word.valence) * reduce(operator.add, boosts)
    )
    no_prev_entry = F.coalesce(*[prev.entry for prev in preceding.values()]).isNull()
    return F.when(no_prev_entry, word.valence).otherwise(
        boosted * reduce(operator.mul, negations)
    )


def round_float_noise(value: Column) -> Column:
    """Round to ``VALUE_DECIMALS`` so that a valence cancelled out by boosters is exactly 0."""
    return F.rint(value * 10.0**VALUE_DECIMALS) / 10.0**VALUE_DECIMALS


def contrast_position(tokens: Column) -> Column:
    """Return the zero-based index of the first 'but', or null if there is none."""
    return F.nullif(F.array_position(tokens, CONTRAST_WORD).cast("int") - 1, F.lit(-1))


def word_valences(
    tokens: Column, entries: Column, contrast_pos: Column, rules: WordRules
) -> Column:
    """Return each token's valence after ``rules`` and contrast weighting; null if it has none."""

    def score_token(valence: Column, position: Column) -> Column:
        weight = (
            F.when(contrast_pos > position, BEFORE_CONTRAST)
            .when(contrast_pos < position, AFTER_CONTRAST)
            .otherwise(1.0)
        )
        return F.when(
            valence.isNotNull(), rules(Word(tokens, entries, position)) * weight
        )

    return F.transform(entries["valence"], score_token)


def polarity_weights(valences: Column) -> Column:
    """Aggregate token valences into a struct of their ``net`` sum and total weight per polarity.

    Each token adds 1 plus its absolute valence to ``neg``, ``neu`` or ``pos``, based on its sign.
    """

    def aggregate_weights(nonzero: Column) -> Column:
        def sum_by(func: Callable[[Column], Column]) -> Column:
            return F.aggregate(nonzero, F.lit(0.0), lambda acc, x: acc + func(x))

        return F.struct(
            sum_by(lambda x: x).alias("net"),
            sum_by(lambda x: F.when(x < 0, 1 - x).otherwise(0.0)).alias("neg"),
            (F.size(valences) - F.size(nonzero)).alias("neu"),
            sum_by(lambda x: F.when(x > 0, 1 + x).otherwise(0.0)).alias("pos"),
        )

    return bind(F.filter(valences, lambda x: x != 0), aggregate_weights)


def polarity_scores(weights: Column) -> Column:
    """Convert ``polarity_weights`` to a struct of ``neg``, ``neu``, ``pos`` and ``compound``."""
    # Every token weighs at least 1, so the lower bound only affects messages with no tokens.
    total = F.greatest(weights["neg"] + weights["neu"] + weights["pos"], F.lit(1.0))
    shares = [
        round_half_away(weights[name] / total, SHARE_DECIMALS).alias(name)
        for name in ("neg", "neu", "pos")
    ]
    compound = weights["net"] / F.sqrt(
        weights["net"] * weights["net"] + NORMALISATION_ALPHA
    )
    return F.struct(
        *shares, round_half_away(compound, COMPOUND_DECIMALS).alias("compound")
    )


def round_half_away(score: Column, decimals: int) -> Column:
    """Round half away from zero, first to 9 decimals so floating-point error cannot affect ties."""
    billionths = F.floor(F.abs(score) * 1e9 + 0.5)
    divisor = 10 ** (9 - decimals)
    rounded = F.floor((billionths + divisor // 2) / divisor)
    return F.signum(score).cast("long") * rounded / 10**decimals


def sentiment_label(
    compound: Column, neutral_band: Column | float = NEUTRAL_THRESHOLD
) -> Column:
    """Label scores at or beyond +/-``neutral_band`` 'positive'/'negative'; null is 'neutral'."""
    return (
        F.when(compound <= -neutral_band, "negative")
        .when(compound >= neutral_band, "positive")
        .otherwise("neutral")
    )


def compound_to_fixed_point(compound: Column) -> Column:
    """Convert a compound score to integer ten-thousandths for exact sums and comparisons."""
    return F.rint(compound.cast("double") * COMPOUND_SCALE).cast("long")
