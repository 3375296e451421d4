"""Column expressions that generate surrogate values for each kind of PII.

A mention is split into its format and its *identity*, the normalized value shared by all spellings
of an entity. Surrogates are generated per identity, then formatted to match each mention.
"""

import hashlib
import hmac
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidings.functions.evaluation import bind
from tidings.llm.person_names import FAMILY_ENDINGS, GIVEN_NAME_POOLS, SCRIPTS

# After this many collisions, treat the format's value space as saturated and widen it by one step.
ATTEMPTS_PER_WIDTH = 4

_SURNAME_SUFFIX_PATTERN = f"(?<=...)(?:{'|'.join(FAMILY_ENDINGS)})$"
_VOWELS = "aeiouyàáâäèéêëìíîïòóôöùúûüаеёиоуыэюяαεηιουωάέήίόύώ"
_HMAC_BLOCK_SIZE = 64


def normalize_mention(kind: Column, value: Column) -> Column:
    """Return a mention's identity, ignoring case, separators or grammatical suffix depending on kind."""
    digits = F.regexp_replace(value, r"\D", "")
    return _select_by_kind(
        kind,
        email=F.lower(value),
        phone=F.regexp_replace(digits, r"^1(?=\d{10}$)", ""),
        card=digits,
        ssn=digits,
        family_name=F.regexp_replace(value, _SURNAME_SUFFIX_PATTERN, ""),
    ).otherwise(value)


def generate_surrogate(
    key: bytes, kind: Column, original: Column, attempt: Column
) -> Column:
    """Generate a candidate surrogate for the identity ``original``. ``attempt`` is zero-based."""
    extra_width = F.floor(attempt / ATTEMPTS_PER_WIDTH).cast("int")

    def generate_from_seed(seed: Column) -> Column:
        digits = F.concat(original, F.repeat(F.lit("0"), extra_width))
        return _select_by_kind(
            kind,
            email=_generate_email(key, seed, original, extra_width),
            phone=_randomize_digits(
                seed, digits, F.when(F.length(original) == 10, 1).otherwise(2)
            ),
            card=_generate_card_number(seed, original, digits),
            ssn=_randomize_digits(seed, digits),
            ip=_generate_ip_address(seed, original, extra_width),
            given_name=_literal_map(_build_given_name_mapping(key))[original],
            family_name=_generate_surname_stem(seed, original, extra_width),
        )

    return bind(
        _hmac_sha256(key, F.concat_ws("\0", kind, original, attempt.cast("string"))),
        generate_from_seed,
    )


def format_surrogate(kind: Column, value: Column, surrogate: Column) -> Column:
    """Format the identity ``surrogate`` to match the original mention ``value``."""
    formatted_number = _replace_digits(value, surrogate)
    cased_chars = F.zip_with(
        F.split(surrogate, ""),
        F.split(value, ""),
        lambda new, old: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return _select_by_kind(
        kind,
        email=F.array_join(cased_chars, ""),
        phone=formatted_number,
        card=formatted_number,
        ssn=formatted_number,
        family_name=F.concat(
            surrogate, F.regexp_extract(value, _SURNAME_SUFFIX_PATTERN, 0)
        ),
    ).otherwise(surrogate)


def _select_by_kind(kind: Column, **values: Column) -> Column:
    case_expr = F
    for name, value in values.items():
        case_expr = case_expr.when(kind == name, value)
    return case_expr


def _hmac_sha256(key: bytes, message: Column) -> Column:
    """Compute the HMAC-SHA-256 of ``message``, keyed with the SHA-256 digest of ``key``."""
    padded_key = hashlib.sha256(key).digest().ljust(_HMAC_BLOCK_SIZE, b"\0")
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = F.unhex(
            F.sha2(
                F.concat(F.lit(bytes(byte ^ pad for byte in padded_key)), digest), 256
            )
        )
    return digest


def _random_index(seed: Column, pos: Column, num_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, pos), num_choices).cast("int")


def _random_letter(
    seed: Column, pos: Column, reference: Column, is_vowel: Column
) -> Column:
    """Pick a vowel or consonant in the script of ``reference``, falling back to the first script."""
    alphabets = [
        F.when(is_vowel, script.vowels).otherwise(script.consonants)
        for script in SCRIPTS
    ]
    matching_alphabets = [
        F.when(reference.rlike(rf"^\p{{Is{script.name}}}"), letters)
        for script, letters in zip(SCRIPTS, alphabets)
    ]
    return bind(
        F.coalesce(*matching_alphabets, alphabets[0]),
        lambda letters: F.substring(
            letters, 1 + _random_index(seed, pos, F.length(letters)), 1
        ),
    )


def _transform_chars(value: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(F.transform(F.split(value, ""), func), "")


def _randomize_digits(
    seed: Column, digits: Column, prefix_len: Column | int = 0
) -> Column:
    """Randomize all but the first ``prefix_len`` digits, which identify the country or card issuer."""
    return _transform_chars(
        digits,
        lambda digit, pos: F.when(pos < prefix_len, digit).otherwise(
            _random_index(seed, pos, 10).cast("string")
        ),
    )


def _randomize_chars(seed: Column, word: Column) -> Column:
    """Randomize each character within its class (digit, vowel or consonant), preserving punctuation."""

    def randomize_char(char: Column, pos: Column) -> Column:
        letter = _random_letter(seed, pos, char, F.lit(_VOWELS).contains(char))
        digit = _random_index(seed, pos, 10).cast("string")
        return (
            F.when(char.rlike(r"\d"), digit)
            .when(char.rlike(r"\p{L}"), letter)
            .otherwise(char)
        )

    return _transform_chars(word, randomize_char)


def _generate_email(
    key: bytes, seed: Column, address: Column, extra_width: Column
) -> Column:
    """Generate an email with the same TLD. The host is seeded by domain, so shared domains stay shared."""
    local_part = F.concat(
        F.substring_index(address, "@", 1), F.repeat(F.lit("0"), extra_width)
    )
    domain = F.substring_index(address, "@", -1)
    host = F.regexp_replace(domain, r"[^.]+$", "")
    new_host = bind(
        _hmac_sha256(key, domain), lambda host_seed: _randomize_chars(host_seed, host)
    )
    tld = F.substring_index(domain, ".", -1)
    return F.concat(_randomize_chars(seed, local_part), F.lit("@"), new_host, tld)


def _generate_card_number(seed: Column, original: Column, digits: Column) -> Column:
    """Generate a card number that passes the Luhn check if and only if the original does."""

    def append_check_digit(payload: Column) -> Column:
        check_digit = F.pmod(
            _luhn_sum(original) - _luhn_sum(F.concat(payload, F.lit("0"))), 10
        )
        return F.concat(payload, check_digit.cast("string"))

    return bind(
        _randomize_digits(seed, F.left(digits, F.length(digits) - 1), 2),
        append_check_digit,
    )


def _luhn_sum(digits: Column) -> Column:
    weighted = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, pos: digit.cast("int") * (1 + pos % 2),
    )
    return F.aggregate(
        weighted,
        F.lit(0),
        lambda total, term: total + F.when(term > 9, term - 9).otherwise(term),
    )


def _generate_ip_address(seed: Column, address: Column, extra_width: Column) -> Column:
    """Generate an IP address with the same octet lengths, or with any octets once ``extra_width`` > 0."""

    def randomize_octet(octet: Column, pos: Column) -> Column:
        return (
            F.when(extra_width > 0, _random_index(seed, pos, 256))
            .when(F.length(octet) == 1, 1 + _random_index(seed, pos, 9))
            .when(F.length(octet) == 2, 10 + _random_index(seed, pos, 90))
            .otherwise(100 + _random_index(seed, pos, 155))
            .cast("string")
        )

    return F.array_join(F.transform(F.split(address, r"\."), randomize_octet), ".")


def _generate_surname_stem(seed: Column, stem: Column, extra_width: Column) -> Column:
    """Generate a similar-length stem of alternating consonants and vowels, with consonants at both ends."""
    last_pos = 2 * (
        F.greatest(F.floor(F.length(stem) / 2), F.lit(2)) + extra_width
    ).cast("int")
    letters = F.transform(
        F.sequence(F.lit(0), last_pos),
        lambda pos: _random_letter(seed, pos, stem, pos % 2 == 1),
    )
    return F.initcap(F.array_join(letters, ""))


def _build_given_name_mapping(key: bytes) -> dict[str, str]:
    """Map each name to the next in its HMAC-sorted pool: one-to-one, with no name mapped to itself."""
    mapping = {}
    for pool in GIVEN_NAME_POOLS:
        names = sorted(pool, key=lambda name: hmac.digest(key, name.encode(), "sha256"))
        mapping.update(zip(names, names[1:] + names[:1]))
    return mapping


def _literal_map(entries: Mapping[str, str]) -> Column:
    return F.str_to_map(F.lit(",".join(map(":".join, entries.items()))))


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace digits in ``value`` from the right, keeping extra old digits and prepending extra new ones."""
    segments = F.split(F.reverse(value), r"(?<=\d)")
    merged = F.zip_with(
        segments,
        F.split(F.reverse(digits), ""),
        lambda segment, digit: F.when(digit.isNull(), segment).otherwise(
            F.concat_ws("", F.regexp_replace(segment, r"\d", ""), digit)
        ),
    )
    return F.reverse(F.array_join(merged, ""))
