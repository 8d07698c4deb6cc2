"""Generate keyed, format-preserving PII surrogates with built-in column expressions.

An entity is identified by its kind and canonical identity: its letters and digits in lowercase.
A surrogate is generated in the same canonical form and then given each mention's case and
punctuation, so differently formatted mentions of one entity stay consistent.
"""

import hashlib
import hmac
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetmotion.llm.columns import index_range, let
from fleetmotion.llm.pii_detection import (
    GIVEN_NAMES,
    SIGNIFICANT_CHAR_PATTERN,
    NameLists,
)

# Each character is replaced from the alphabet of the first pattern it matches. Vowels map to
# vowels to keep surrogate names pronounceable.
_ALPHABETS = (
    ("[0-9]", string.digits),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстф"),
    ("[αεηιουωάέήίόύώ]", "αεηιουω"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    ("[աեէըիոօ]", "աեիո"),
    (r"\p{IsArmenian}", "բգդզլկհմնպսվտր"),
    ("[აეიოუ]", "აეიოუ"),
    (r"\p{IsGeorgian}", "ბგდვზკლმნპრსტ"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (".", "bcdfghjklmnprstvwz"),
)
# After this many collisions, assume the format has few free values and allow longer surrogates.
_FORMAT_PRESERVING_ATTEMPTS = 4


def canonical_identity(kind: Column, body: Column) -> Column:
    """Normalise a mention to lowercase letters and digits. IPv4 addresses keep their dots."""
    significant_chars = F.regexp_extract_all(body, F.lit(SIGNIFICANT_CHAR_PATTERN), 0)
    normalised = F.concat_ws(
        "", F.transform(significant_chars, lambda c: F.substring(F.lower(c), 1, 1))
    )
    return F.when(kind == "ipv4", body).otherwise(normalised)


def candidate(kind: Column, identity: Column, key: bytes, attempt: int) -> Column:
    """Generate an entity's candidate surrogate for the given zero-based attempt.

    Cards keep their network digit and IBANs their country code. Both get valid check digits.
    """
    message = F.concat_ws(":", kind, identity, F.lit(attempt))
    suffix_repeats = max(0, attempt - _FORMAT_PRESERVING_ATTEMPTS + 1)

    def generate_from_seed(seed: Column) -> Column:
        template = F.concat(
            identity, F.repeat(F.right(identity, F.lit(2)), suffix_repeats)
        )
        scrambled = _scramble_characters(template, seed, kind.isin("secret", "ipv6"))
        middle_digits = F.substring(scrambled, 2, F.length(template) - 2)
        return (
            F.when(
                kind == "ipv4",
                _generate_ipv4(identity, seed, same_widths=not suffix_repeats),
            )
            .when(
                kind == "card",
                _with_luhn_digit(F.concat(F.left(identity, F.lit(1)), middle_digits)),
            )
            .when(
                kind == "iban",
                _build_iban(F.left(identity, F.lit(2)), F.substr(scrambled, F.lit(5))),
            )
            .otherwise(scrambled)
        )

    return let(_hmac_sha256(key, message), generate_from_seed)


def given_name_surrogate(
    name: Column, key: bytes, given_names: NameLists = GIVEN_NAMES
) -> Column:
    """Map ``name`` to another known given name of the same script and gender, preserving case.

    Each list is sorted by keyed hash and every name maps to the next, wrapping around. This
    ensures that surrogates are unique and no name maps to itself.
    """
    pairs = []
    for names in given_names.values():
        shuffled_names = sorted(
            names.split(),
            key=lambda given_name: hmac.digest(key, given_name.encode(), "sha256"),
        )
        pairs += [
            f"{shuffled_names[i - 1]}:{given_name}"
            for i, given_name in enumerate(shuffled_names)
        ]
    mapping_str = ",".join([*pairs, *map(str.upper, pairs)])
    return F.try_element_at(F.str_to_map(F.lit(mapping_str)), name)


def apply_original_format(body: Column, surrogate: Column) -> Column:
    """Apply the case and punctuation of ``body`` to ``surrogate``. Extra characters go last."""

    def apply_format(characters: Column) -> Column:
        positions = F.filter(
            index_range(F.size(characters)),
            lambda i: characters[i].rlike(SIGNIFICANT_CHAR_PATTERN),
        )
        punctuation = F.transform(
            characters,
            lambda c, i: _with_position(
                i, F.when(~c.rlike(SIGNIFICANT_CHAR_PATTERN), c)
            ),
        )

        def match_case(position: Column, replacement: Column) -> Column:
            is_upper = F.get(characters, position).rlike(r"\p{Lu}")
            cased_text = F.when(is_upper, F.upper(replacement)).otherwise(replacement)
            return _with_position(position, cased_text)

        def fill_positions(positions: Column) -> Column:
            surrogate_chars = _split_characters(surrogate)
            suffix = F.substr(surrogate, F.size(positions))
            replacements = F.array_append(
                F.slice(surrogate_chars, 1, F.size(positions) - 1), suffix
            )
            return F.zip_with(positions, replacements, match_case)

        return F.concat_ws(
            "",
            F.sort_array(F.concat(punctuation, let(positions, fill_positions)))["text"],
        )

    return let(_split_characters(body), apply_format)


def _with_position(position: Column, text: Column) -> Column:
    return F.struct(position.alias("place"), text.alias("text"))


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _hmac_sha256(key: bytes, message: Column) -> Column:
    padded_key = hashlib.sha256(key).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_hash), 256)


def _seeded_random_int(seed: Column, position: Column, limit: Column) -> Column:
    return F.pmod(F.xxhash64(seed, position), limit).cast("int")


def _scramble_characters(template: Column, seed: Column, may_be_hex: Column) -> Column:
    """Replace each character with a pseudorandom one of its class, keeping hex values valid."""

    def scramble(is_hex: Column) -> Column:
        def replace_character(character: Column, position: Column) -> Column:
            alphabet = F.when(is_hex & (character > "9"), "abcdef")
            for pattern, letters in _ALPHABETS:
                alphabet = alphabet.when(character.rlike(pattern), letters)
            return let(
                alphabet,
                lambda a: F.substring(
                    a, _seeded_random_int(seed, position, F.length(a)) + 1, 1
                ),
            )

        return F.concat_ws(
            "", F.transform(_split_characters(template), replace_character)
        )

    return let(may_be_hex & template.rlike(r"\A[0-9a-f]++\z"), scramble)


def _generate_ipv4(original: Column, seed: Column, same_widths: bool) -> Column:
    def generate_octet(original_octet: Column, position: Column) -> Column:
        if not same_widths:
            return _seeded_random_int(seed, position, F.lit(256))
        min_value, n_values = (
            F.lit(n)[F.length(original_octet) - 1] for n in ([1, 10, 100], [9, 90, 155])
        )
        return min_value + _seeded_random_int(seed, position, n_values)

    return F.array_join(
        F.transform(F.split(original, r"\."), generate_octet).cast("array<string>"), "."
    )


def _with_luhn_digit(digits: Column) -> Column:
    def compute_luhn_term(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (2 - position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(_split_characters(F.reverse(digits)), compute_luhn_term)
    total = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    remainder = F.aggregate(
        _split_characters(F.concat(account, country, F.lit("00"))),
        F.lit(0),
        update_remainder,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
