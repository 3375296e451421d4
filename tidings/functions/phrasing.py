"""The full set of VADER word rules, including idioms, two-word modifiers and special negations.

``full_rules`` can be used in place of ``polarity.basic_rules``. Besides the extra rules, it differs
in two ways: modifiers are applied sequentially, nearest first, and a booster has no valence of its
own even if it is in the lexicon ('pretty bad').
"""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidings.functions.evaluation import bind
from tidings.functions.polarity import (
    BOOSTER_DAMPING,
    NEGATION_FACTOR,
    Word,
    round_float_noise,
)

# VADER idioms, mapped to the valence that overrides the lexicon word's own.
IDIOMS = {
    "bad ass": 1.5,
    "beating heart": 3.1,
    "broken heart": -2.9,
    "bus stop": 0.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "to die for": 3.0,
    "yeah right": -2.0,
}
# VADER two-word modifiers, mapped to the increment they add to a following lexicon word.
TWO_WORD_MODIFIERS = {"just enough": -0.293, "kind of": -0.293, "sort of": -0.293}
NEVER_SO_FACTOR = 1.25

# Candidate idiom spans as inclusive (start, end) offsets from the word, in order of precedence.
_IDIOM_SPANS = ((0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2))
_MODIFIER_SPANS = ((-3, -2), (-2, -1))
_PHRASE_WORDS = sorted(set(" ".join([*IDIOMS, *TWO_WORD_MODIFIERS]).split()))
_MAX_LOOKBACK = max(BOOSTER_DAMPING)


def full_rules(word: Word) -> Column:
    """Return a lexicon word's valence after applying all rules that cleaned text can trigger."""
    valence = word.valence * _apply_no_rule(word)
    for distance in BOOSTER_DAMPING:
        valence = _apply_modifier(word, distance, valence)
    valence = _apply_phrase_rules(word, valence) * _apply_least_rule(word)
    is_modifier = word.step.isNotNull() | (
        word.is_one_of("kind") & word.at(1).is_one_of("of")
    )
    return F.when(is_modifier, 0.0).otherwise(round_float_noise(valence))


def _can_modify(word: Word) -> Column:
    return word.text.isNotNull() & word.valence.isNull()


def _apply_no_rule(word: Word) -> Column:
    """Return the factor that negates words after 'no' ('no joy or fun') and zeroes that 'no'."""
    follows_no = (
        word.at(-1).is_one_of("no")
        | word.at(-2).is_one_of("no")
        | (word.at(-3).is_one_of("no") & word.at(-1).is_one_of("or", "nor"))
    )
    negates_next = word.is_one_of("no") & word.at(1).valence.isNotNull()
    return F.when(follows_no, NEGATION_FACTOR).when(negates_next, 0.0).otherwise(1.0)


def _apply_modifier(word: Word, distance: int, valence: Column) -> Column:
    """Adjust ``valence`` for a booster or negator ``distance`` tokens before the word."""
    modifier = word.at(-distance)
    increment = F.coalesce(modifier.step, F.lit(0.0)) * BOOSTER_DAMPING[distance]

    def adjust(base: Column) -> Column:
        boosted = base + increment * F.when(base < 0, -1.0).otherwise(1.0)
        return F.when(
            _can_modify(modifier), boosted * _negation_factor(word, distance)
        ).otherwise(base)

    return bind(valence, adjust)


def _negation_factor(word: Word, distance: int) -> Column:
    """The factor from a negator: 'never so good' stresses, 'without doubt good' changes nothing.

    At the full reach of three words, the method also lets 'so' or 'this' directly before the word
    stress it without any 'never'.
    """
    modifier = word.at(-distance)
    following = word.at(1 - distance)
    default = F.when(modifier.negates, NEGATION_FACTOR).otherwise(1.0)
    if distance == 1:
        return default
    intensifies = modifier.is_one_of("never") & following.is_one_of("so", "this")
    if distance == _MAX_LOOKBACK:
        intensifies |= word.at(-1).is_one_of("so", "this")
    doubt_between = following.is_one_of("doubt") | word.at(-1).is_one_of("doubt")
    affirms = modifier.is_one_of("without") & doubt_between
    return F.when(intensifies, NEVER_SO_FACTOR).when(affirms, 1.0).otherwise(default)


def _apply_phrase_rules(word: Word, valence: Column) -> Column:
    """Adjust ``valence`` for idioms and two-word modifiers.

    VADER only checks for these when the third preceding token exists and is not in the lexicon.
    """

    def lookup_phrase(phrases: Mapping[str, float], start: int, end: int) -> Column:
        words = [word.at(offset).text for offset in range(start, end + 1)]
        phrase_map = F.create_map(*map(F.lit, chain.from_iterable(phrases.items())))
        return F.try_element_at(phrase_map, F.concat_ws(" ", *words))

    idioms = [lookup_phrase(IDIOMS, *span) for span in _IDIOM_SPANS]
    increment = F.coalesce(
        *[lookup_phrase(TWO_WORD_MODIFIERS, *span) for span in _MODIFIER_SPANS],
        F.lit(0.0)
    )
    # Cheap prefilter that skips most words: every span includes offset 0 or offset -2.
    has_phrase_word = word.is_one_of(*_PHRASE_WORDS) | word.at(-2).is_one_of(
        *_PHRASE_WORDS
    )
    is_candidate = has_phrase_word & _can_modify(word.at(-_MAX_LOOKBACK))
    return bind(
        valence,
        lambda base: F.when(
            is_candidate, F.coalesce(*idioms, base) + increment
        ).otherwise(base),
    )


def _apply_least_rule(word: Word) -> Column:
    """Return the factor that negates 'least good', but not 'at least good' or 'very least good'."""
    follows_least = word.at(-1).is_one_of("least") & _can_modify(word.at(-1))
    negates = follows_least & ~word.at(-2).is_one_of("at", "very")
    return F.when(negates, NEGATION_FACTOR).otherwise(1.0)
