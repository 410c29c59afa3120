"""PII entity kinds, with rules for detecting mentions, normalising them and generating surrogates.

All logic is built from Spark SQL expressions. Patterns use Java regex syntax.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    conv,
    element_at,
    get,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from chainsift.functions.reuse import bind_once
from chainsift.llm.names import (
    GIVEN_NAMES,
    LETTER_CLASSES,
    STREET_PARTICLES,
    STREET_TYPES,
    SURNAME_ENDINGS,
    TITLES,
)

# Word characters for space-delimited scripts: ASCII, Latin, Greek and Cyrillic.
_LETTER = r"A-Za-z_\x{C0}-\x{24F}\x{370}-\x{52F}\x{1E00}-\x{1EFF}"
_WORD = f"0-9{_LETTER}"
WORD_START = f"(?<![{_WORD}])"
WORD_END = f"(?![{_WORD}])"

_GIVEN_NAME = "|".join(chain.from_iterable(GIVEN_NAMES.values()))
_NAME = rf"(?!(?:{'|'.join(TITLES)}){WORD_END})(?:O')?\p{{Lu}}\p{{Ll}}{{1,30}}(?:-?\p{{Lu}}\p{{Ll}}{{1,30}})?{WORD_END}"
# Up to three capitalised words that follow a title or start with a known given name. The title is not captured.
FULL_NAME = (
    rf"(?=\p{{Lu}}){WORD_START}(?=\p{{L}}{{2,20}}+\.? \p{{Lu}})"
    rf"(?:(?:{'|'.join(TITLES)})\.? |(?=(?:{_GIVEN_NAME}) {_NAME}))({_NAME}(?: {_NAME}){{0,2}})"
)

_STREET = {
    language: f"(?:{'|'.join(words)})" for language, words in STREET_TYPES.items()
}
_PARTICLE = f"(?:{'|'.join(STREET_PARTICLES)})"
_STREET_NAME = rf"(?:{_PARTICLE} ){{0,2}}{_NAME}(?: {_NAME}){{0,2}}"
# Exclude years, as in "in 2008 Wall Street fell", and the leading digits of phone or card numbers.
_HOUSE_NUMBER = (
    r"(?!(?:1[89]|20)\d\d(?!\d))[1-9]\d{0,4}+(?![.:-]\d| \d{4}(?!\d))[A-Za-z]?"
)
# Non-identifying address words, such as street types and particles.
_ADDRESS_STOPWORDS = (
    rf"{WORD_START}(?:{_STREET['english']}$|(?:{_STREET['french']}|{_STREET['spanish']}|{_PARTICLE})(?= ))"
    rf"|{_STREET['german']}(?= \d)"
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_KEY_PREFIX = r"AKIA|ASIA|AIza|gh[pousr]_|xox[abp]-|sk[-_]"
_KEY_CHARACTER = r"[\w+/-]"
_SECRET_KEYWORD_LOOKBEHIND = (
    r"""(?<=(?i:key|token|secret|password|passwd|bearer)["' :=]{1,6})"""
)
_COUNTRY_CODE = r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)"

_DIGIT_CLASSES = (string.digits,)
_ALPHANUMERIC_CLASSES = (*LETTER_CLASSES, string.digits)
# Hex digits have their own character classes so that scrambled hex values remain valid hex.
_CODE_CLASSES = (
    string.digits,
    "abcdef",
    "ABCDEF",
    string.ascii_lowercase[6:],
    string.ascii_uppercase[6:],
)


@dataclass(frozen=True)
class EntityKind:
    """Detection and pseudonymisation rules for one kind of entity.

    A mention matches the `shape` regex where the `context` lookaround holds. `value` normalises a mention to the
    part that identifies the entity, `invent` generates a surrogate from that value and a random seed, and `render`
    formats the surrogate to match the mention.
    """

    shape: str
    invent: Callable[[Column, Column], Column]
    value: Callable[[Column], Column] = lambda mention: mention
    render: Callable[[Column, Column], Column] = lambda mention, surrogate: surrogate
    context: str = ""


def seeded_randint(
    seed: Column, position: Column | int, upper_bound: Column | int
) -> Column:
    """Return a pseudorandom integer in [0, `upper_bound`), determined by `seed` and `position`."""
    return pmod(xxhash64(seed, lit(position)), lit(upper_bound)).cast("int")


def scramble(
    value: Column, seed: Column, char_classes: Sequence[str] = _ALPHANUMERIC_CLASSES
) -> Column:
    """Replace each character with a random one from the same character class.

    Letters outside all classes become lowercase ASCII letters. Any other character is left unchanged.
    """

    def replace_character(character: Column, position: Column) -> Column:
        matched_class = get(
            F.filter(
                lit(list(char_classes)),
                lambda char_class: contains(char_class, character),
            ),
            0,
        )
        alphabet = coalesce(
            matched_class,
            when(character.rlike(r"\p{L}"), string.ascii_lowercase),
            character,
        )
        return bind_once(
            alphabet,
            lambda chars: chars.substr(
                seeded_randint(seed, position, length(chars)) + 1, lit(1)
            ),
        )

    return array_join(transform(_split_characters(value), replace_character), "")


def interleave(first: Column, second: Column) -> Column:
    """Interleave the elements of two string arrays into a single string."""
    return array_join(
        zip_with(first, second, lambda left, right: concat_ws("", left, right)), ""
    )


def _split_characters(value: Column) -> Column:
    return array_remove(split(value, ""), "")


def _scramble_between(
    value: Column,
    seed: Column,
    prefix_pattern: str,
    suffix_pattern: str,
    char_classes: Sequence[str],
) -> Column:
    parts = (
        regexp_extract(value, f"^({prefix_pattern})(.*?)({suffix_pattern})$", group)
        for group in (1, 2, 3)
    )
    return concat(next(parts), scramble(next(parts), seed, char_classes), next(parts))


def _extract_digits(mention: Column) -> Column:
    return regexp_replace(mention, r"\D", "")


def _fill_template(template: Column, surrogate: Column) -> Column:
    """Replace the template's letters and digits with the surrogate's characters, preserving separators."""
    return interleave(split(template, "[0-9A-Za-z]"), _split_characters(surrogate))


def _match_case(mention: Column, surrogate: Column) -> Column:
    def apply_case(surrogate_char: Column, mention_char: Column) -> Column:
        return when(
            mention_char != lower(mention_char), upper(surrogate_char)
        ).otherwise(surrogate_char)

    return array_join(
        zip_with(_split_characters(surrogate), _split_characters(mention), apply_case),
        "",
    )


def _generate_email(value: Column, seed: Column) -> Column:
    return _scramble_between(value, seed, "", r"\.[^.]*", _ALPHANUMERIC_CLASSES)


def _generate_surname(value: Column, seed: Column) -> Column:
    return _scramble_between(
        value,
        seed,
        "",
        f"(?<=..)(?:{'|'.join(SURNAME_ENDINGS)})|",
        _ALPHANUMERIC_CLASSES,
    )


def _generate_secret(value: Column, seed: Column) -> Column:
    return _scramble_between(value, seed, f"{_KEY_PREFIX}|", "", _CODE_CLASSES)


def _generate_number(value: Column, seed: Column) -> Column:
    return _scramble_between(value, seed, "0?", "", _DIGIT_CLASSES)


def _generate_ipv4(value: Column, seed: Column) -> Column:
    def generate_octet(octet: Column, position: Column) -> Column:
        range_start, range_size = (
            element_at(lit(by_width), length(octet))
            for by_width in ([0, 10, 100], [10, 90, 156])
        )
        return (range_start + seeded_randint(seed, position, range_size)).cast("string")

    return array_join(transform(split(value, r"\."), generate_octet), ".")


def _generate_card_number(value: Column, seed: Column) -> Column:
    """Generate a card number with the same network digit and length, and a valid Luhn check digit."""

    def append_check_digit(body: Column) -> Column:
        weighted_digits = transform(
            reverse(_split_characters(body)),
            lambda digit, position: digit.cast("int") * (2 - position % 2),
        )
        total = aggregate(
            weighted_digits,
            lit(0),
            lambda acc, term: acc + when(term > 9, term - 9).otherwise(term),
        )
        return concat(body, pmod(-total, lit(10)).cast("string"))

    return bind_once(
        _scramble_between(
            F.left(value, length(value) - 1), seed, ".", "", _DIGIT_CLASSES
        ),
        append_check_digit,
    )


def _generate_iban(value: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and length, and valid check digits."""
    country = F.left(value, lit(2))

    def update_mod97(acc: Column, character: Column) -> Column:
        return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

    def build_iban(account: Column) -> Column:
        remainder = aggregate(
            _split_characters(concat(account, country, lit("00"))), lit(0), update_mod97
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

    return bind_once(
        scramble(substr(value, lit(5)), seed, (string.digits, string.ascii_uppercase)),
        build_iban,
    )


def _format_phone(mention: Column, surrogate: Column) -> Column:
    national_number = regexp_replace(mention, _COUNTRY_CODE, "")
    return concat(
        regexp_extract(mention, _COUNTRY_CODE, 0),
        _fill_template(national_number, surrogate),
    )


def _generate_street(value: Column, seed: Column) -> Column:
    return regexp_replace(scramble(value, seed), r"(?<!\d)0", "1")


def _normalise_street(mention: Column) -> Column:
    """Lowercase an address and replace each stopword with `|`, so that "St" and "Street" compare equal."""
    return lower(regexp_replace(mention, _ADDRESS_STOPWORDS, "|"))


def _format_street(mention: Column, surrogate: Column) -> Column:
    stopwords = regexp_extract_all(mention, lit(_ADDRESS_STOPWORDS), 0)
    return _match_case(mention, interleave(split(surrogate, r"\|"), stopwords))


# Order matters: the first matching pattern takes precedence.
STRUCTURED_KINDS = {
    "email": EntityKind(
        rf"[{_WORD}][{_WORD}.%+-]{{0,255}}+@(?:[{_WORD}-]{{1,63}}+\.){{1,8}}[A-Za-z]{{2,24}}",
        _generate_email,
        lower,
        _match_case,
    ),
    "iban": EntityKind(
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?)",
        _generate_iban,
        lambda mention: replace(mention, lit(" ")),
        _fill_template,
    ),
    "card": EntityKind(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _generate_card_number,
        _extract_digits,
        _fill_template,
        r"(?<!\d\.)",
    ),
    "social_security": EntityKind(
        r"\d{3}-\d\d-\d{4}", _generate_number, _extract_digits, _fill_template
    ),
    "ipv4": EntityKind(
        rf"(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)", _generate_ipv4, context=r"(?<!\d\.)"
    ),
    "ipv6": EntityKind(
        r"(?:\p{XDigit}{1,4}:){7}\p{XDigit}{1,4}|\p{XDigit}{4}:(?:\p{XDigit}{1,4}:){0,5}(?::\p{XDigit}{1,4}){1,6}",
        lambda value, seed: scramble(value, seed, _CODE_CLASSES),
        lower,
        _match_case,
    ),
    "phone": EntityKind(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}",
        _generate_number,
        lambda mention: _extract_digits(regexp_replace(mention, _COUNTRY_CODE, "")),
        _format_phone,
    ),
    "street_address": EntityKind(
        rf"{_HOUSE_NUMBER}(?: {_NAME}){{1,3}} {_STREET['english']}"
        rf"|{_HOUSE_NUMBER},? {_STREET['french']} {_STREET_NAME}"
        rf"|{_STREET['spanish']} {_STREET_NAME},? {_HOUSE_NUMBER}"
        rf"|\p{{Lu}}\p{{Ll}}{{2,30}}{_STREET['german']} {_HOUSE_NUMBER}",
        _generate_street,
        _normalise_street,
        _format_street,
    ),
    "secret": EntityKind(
        rf"(?=[A-Za-z_+/-]{{0,511}}\d|{_KEY_PREFIX}){_KEY_CHARACTER}{{16,512}}+",
        _generate_secret,
        context=rf"(?={_KEY_CHARACTER}{{16}})(?:(?={_KEY_PREFIX})|{_SECRET_KEYWORD_LOOKBEHIND})",
    ),
}
# Given names are replaced with another name from the same list rather than a generated surrogate.
ENTITY_KINDS = STRUCTURED_KINDS | {
    "given_name": EntityKind(_GIVEN_NAME, lambda value, seed: value),
    "surname": EntityKind(".*", _generate_surname, lower, _match_case),
}

# Every match has a known prefix, or a digit, @ or colon near its start. Checking this first rejects most words early.
_STRUCTURED_PREFILTER = (
    rf"(?=[{_LETTER}.%+/(-]{{0,256}}+(?:[@:]| ?\d)|{_KEY_PREFIX}|{_STREET['spanish']})"
)
STRUCTURED_PATTERN = (
    f"{_STRUCTURED_PREFILTER}(?:"
    + "|".join(f"{kind.context}(?:{kind.shape})" for kind in STRUCTURED_KINDS.values())
    + ")"
)


def classify_mention(mention: Column) -> Column:
    """Return the name of the first entity kind whose pattern fully matches the mention."""
    return coalesce(
        *(
            when(mention.rlike(f"^(?:{kind.shape})$"), name)
            for name, kind in ENTITY_KINDS.items()
        )
    )


def dispatch_by_kind(build_expression: Callable[[EntityKind], Column]) -> Column:
    """Return a column that evaluates the expression for the entity kind in each row's `kind` column."""
    return coalesce(
        *(
            when(col("kind") == name, build_expression(kind))
            for name, kind in ENTITY_KINDS.items()
        )
    )
