"""A small synthetic dataset with nulls, duplicates, ties, cycles, hot keys and malformed lines."""

import json
import random

from tests.support import LEXICON, MODIFIERS, at, minute_label, write_dataset
from tidings.schemas import REACTION_TYPES, SENTIMENTS

_HASHTAGS = [
    "#christmas",
    "#Christmas",
    "#a",
    "#A",
    "#b",
    "#c",
    "#_",
    "#1",
    "#café",
    "##d#e",
]
_WORDS = [
    *LEXICON,
    *[word for word, *_ in MODIFIERS],
    *_HASHTAGS,
    *(
        "but",
        "Christmas's",
        "fir",
        "SNOW",
        "RT @Ann:",
        "@ann",
        "a",
        "I",
        "\n",
        "İ",
        "😀",
        '"\\',
    ),
    "https://s.example/x?y=1#part",
]
_MALFORMED_LINES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    '{"text": "cut',
    '{"data": 1}',
    '{"data": {}}',
]


class _DataGenerator(random.Random):
    """Generates random values and rows for the dataset."""

    def or_null(self, value):
        return None if self.random() < 0.12 else value

    def minute(self):
        return self.choice(
            [-40_000, -2_900, -1_440, -725, 0, 0, 0, 55, 718]
        ) + self.randrange(8)

    def time(self):
        return at(self.minute(), self.choice([0, 0, 30, 59.999999]))

    def text(self):
        if self.random() < 0.02:
            return " ".join(f"#w{number}" for number in self.sample(range(150), 70))
        return self.or_null(" ".join(self.choices(_WORDS, k=self.randrange(12))))

    def key(self, num_keys):
        """Return one of ``num_keys`` keys or the first out-of-range key; force a third of draws to 0."""
        return 0 if self.random() < 1 / 3 else self.randint(0, num_keys)

    def some(self, values):
        return self.or_null(self.choices([*values, None], k=self.randrange(4)))

    def message(self):
        created_at = self.choice(
            [self.time().isoformat()] * 6 + ["2022-12-24", "soon", None]
        )
        return {"text": self.text(), "created_at": created_at}

    def envelope(self):
        author_id = self.or_null(str(self.key(3)))
        place_id = self.or_null(str(self.key(3)))
        data = {
            **self.message(),
            "id": self.or_null(str(self.key(99))),
            "author_id": author_id,
        }
        users = [
            {"id": user_id, "location": self.text()}
            for user_id in self.some("012") or []
        ]
        return {
            "data": {**data, "geo": {"place_id": place_id}},
            "includes": {"users": users, "places": [{"id": "0", "country": ""}]},
            "matching_rules": [
                {"tag": tag} for tag in self.some(["a/b", "", "%", "a"]) or []
            ],
        }

    def lines(self, record_factory):
        payloads = [json.dumps(record_factory()) for _ in range(150)] + _MALFORMED_LINES
        return [
            (line_id, self.time(), payload)
            for line_id, payload in enumerate(payloads * 2)
        ]

    def post(self, post_id):
        timestamps = self.or_null(self.time()), self.time()
        lang = self.choice(["en", "en", "EN", None])
        place_id = self.or_null(str(self.key(3)))
        reference = self.choice([*REACTION_TYPES, None, None, "other"]), self.or_null(
            self.key(250)
        )
        return (
            post_id,
            self.or_null(self.key(12)),
            *timestamps,
            lang,
            self.text(),
            *reference,
            place_id,
        )

    def sighting(self, profile_id):
        return (
            profile_id,
            self.key(10),
            self.time(),
            self.text(),
            self.text(),
            self.text(),
        )

    def scored(self):
        scores = [self.or_null(self.randrange(5) / 4) for _ in range(4)]
        return (
            self.text(),
            self.or_null(self.time()),
            self.choice(SENTIMENTS),
            *scores,
        )

    def clauses(self):
        keywords = self.some(["christmas", "Fir", "snow", "not good", "", "ann"])
        lang = self.choice(["en", None])
        return (
            self.or_null(self.choice("stu")),
            keywords,
            lang,
            self.some(REACTION_TYPES),
        )

    def change(self, change_id):
        change_type = self.choice(["add", "delete"])
        return (change_id, self.time(), change_type, str(self.key(12)), *self.clauses())


def write_edge_case_dataset(folder, seed=0):
    generator = _DataGenerator(seed)
    posts = [generator.post(post_id) for post_id in range(250)]
    scored_rows = [generator.scored() for _ in range(150)]
    tag_keys = {
        (
            generator.key(2),
            generator.choice(_HASHTAGS[:8]),
            minute_label(generator.minute()),
        )
        for _ in range(300)
    }
    return write_dataset(
        folder,
        feed_envelopes=generator.lines(generator.envelope),
        wire_lines=generator.lines(generator.message),
        posts=posts + posts[:30] + posts[1:2] * 120,
        author_profiles=[generator.sighting(profile_id) for profile_id in range(80)],
        post_labels=[
            (n, generator.choice(SENTIMENTS), n % 8 == 0) for n in range(0, 260, 2)
        ],
        scored_archive=[
            (3 * n, *row)
            for n, row in enumerate(scored_rows * 2 + scored_rows[:1] * 99)
        ],
        tag_archive=[
            (*key, generator.choice([1, 1, 2, 30])) for key in sorted(tag_keys)
        ],
        stream_rules=[(str(rule_id), *generator.clauses()) for rule_id in range(12)],
        rule_changes=[generator.change(change_id) for change_id in range(30)],
        places=[
            ("0", "Fir Town", "Norland", "NL"),
            ("1", None, None, None),
            ("2", "", "", ""),
        ],
        lexicon=LEXICON.items(),
        word_modifiers=MODIFIERS,
    )
