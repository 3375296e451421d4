"""Built-in English sentiment lexicon and modifiers, used when the caller provides none.

Words are hand-rated on four positive and four negative levels. Regular inflections are generated by
suffix rules, which also produce some non-words; these never match and are harmless.
"""

import pyarrow as pa

_WORDS_BY_VALENCE = {
    3.2: """adore amazing awesome best brilliant delight delightful ecstatic excellent fabulous
        fantastic glorious gorgeous love magnificent marvellous masterpiece outstanding perfect
        spectacular splendid stunning superb terrific thrill triumph wonderful""",
    2.4: """admire adorable beautiful bless bliss celebrate charming cheerful cherish congrats
        congratulations delicious enjoy excite favorite favourite generous grateful great happy
        impressive inspire joy joyful lovely magical merry proud success successful win yay""",
    1.7: """appreciate better brave bright cheer comfort comfortable cosy cozy cute festive friendly
        fun funny glad good helpful honest hope hopeful hug kind laugh lucky nice peace peaceful
        pleasant pleased pleasure praise recommend relax smile sweet tasty thank thankful wow""",
    0.9: """agree alright calm care clean clever cool decent easy fair fine fresh gentle healthy
        improve interesting like lol neat ok okay relief safe smooth solid strong support useful warm
        welcome worth""",
    -0.9: """awkward bland complain confuse costly delay difficult doubt dull expensive late meh
        messy miss noisy odd overpriced pity slow sorry strange stuck tired unsure weak weird""",
    -1.7: """afraid annoy anxious blame bore broken crash cry damage dirty dislike error fake fault
        gloomy lame lonely lose loss lost mess mistake poor problem regret rude sick stress stressful
        trouble unfair unpleasant upset useless waste worry wrong""",
    -2.4: """anger angry bad cheat crap depress disappoint disappointment fail failure fear frustrate
        harm hurt idiot liar nasty pain painful pathetic ruin sad scam scare scary shame stupid suck
        suffer ugly unhappy worse""",
    -3.2: """abuse appalling atrocious awful catastrophe cruel despise devastate disaster disgrace
        disgust dreadful evil furious hate hateful hopeless horrible horrific kill miserable
        nightmare terrible tragedy tragic vile worst worthless""",
}
# Generated inflections that have a different meaning or carry no sentiment.
_EXCLUDED_INFLECTIONS = (
    "fined fines fining goods kinds lately likely odds solids".split()
)

_BOOSTERS_BY_INCREMENT = {
    0.3: """absolutely completely deeply especially extremely highly hugely incredibly really
        seriously so super thoroughly totally truly utterly very""",
    -0.3: "almost barely fairly kinda mildly partly slightly somewhat sorta",
}
# Spelled as they appear after text cleaning, e.g. "isn't" becomes "isn".
_NEGATORS = """aint aren arent cannot cant couldn couldnt didn didnt doesn doesnt don dont hardly isn
    isnt neither never no nobody none nor not nothing shouldn wasn wasnt weren without wont wouldn"""


def lexicon() -> pa.Table:
    """Return a table of ``tok`` and ``valence``. Hand-rated words override inflected forms."""
    rated = {
        word: valence
        for valence, words in _WORDS_BY_VALENCE.items()
        for word in words.split()
    }
    excluded = {*_EXCLUDED_INFLECTIONS, *modifiers()["tok"].to_pylist()}
    forms = {form: rated[word] for word in rated for form in _inflections(word)}
    valences = {
        form: valence for form, valence in forms.items() if form not in excluded
    } | rated
    return pa.table({"tok": list(valences), "valence": list(valences.values())})


def modifiers() -> pa.Table:
    """Return a table of ``tok``, ``kind`` and the booster increment ``b``."""
    rows = [
        (word, "booster", b)
        for b, words in _BOOSTERS_BY_INCREMENT.items()
        for word in words.split()
    ]
    rows += [(word, "negator", 0.0) for word in _NEGATORS.split()]
    return pa.table(list(map(list, zip(*rows))), ["tok", "kind", "b"])


def _inflections(word: str) -> list[str]:
    if word.endswith("y") and word[-2] not in "aeiou":
        return [
            f"{word}ing",
            *(word[:-1] + suffix for suffix in ("ies", "ied", "ily", "iness")),
        ]
    stem = word.removesuffix("e")
    plural = f"{word}es" if word.endswith(("s", "sh")) else f"{word}s"
    return [plural, f"{stem}ed", f"{stem}ing", f"{word}ly", f"{word}ness"]
