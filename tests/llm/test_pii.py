"""PII replacement tests. All names, addresses, numbers and credentials are synthetic."""

import ipaddress
import random
import re

import pytest

from fleetmotion.llm import plans
from fleetmotion.llm.pii import assign_surrogates, replace_pii
from fleetmotion.llm.pii_detection import GIVEN_NAMES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    random_text,
    records,
    stored,
    with_extra_columns,
)

KEY = b"a key for tests"

# Maps each mention to its PII kind and the pattern that its surrogate must match.
MENTIONS = {
    "Jo.Doe+7@mail7.example.com": (
        "email",
        r"[A-Z][a-z]\.[A-Z]\w\w\+\d@[a-z]{4}\d\.\w{7}\.com",
    ),
    "ñé.12@b.fr": ("email", r"\w\w\.\d\d@\w\.fr"),
    "+1 (017) 555-7713": ("phone", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    "017.555.7713": ("phone", r"\d{3}\.\d{3}\.\d{4}"),
    "+49 30 1234567": ("phone", r"\+49 \d\d \d{7}"),
    "97.5.170.173": ("ipv4", r"\d\d\.\d\.\d{3}\.\d{3}"),
    "2001:db8::ff00:42": ("ipv6", r"\d{4}:[a-f]{2}\d::[a-f]{2}\d\d:\d\d"),
    "4111 1111 1111 1112": ("card", r"4\d{3}( \d{4}){3}"),
    "4111111111111112": ("card", r"4\d{15}"),
    "000-12-3456": ("ssn", r"\d{3}-\d\d-\d{4}"),
    "DE00 1234 5678 9012 3456 78": ("iban", r"DE\d\d( \d{4}){4} \d\d"),
    'token = "00dbebab91ab85687d33': ("secret", r'token = "[0-9a-f]{20}'),
    'TOKEN = "00DBEBAB91AB85687D33': ("secret", r'TOKEN = "[0-9A-F]{20}'),
    "sk-notARealKey0000000000": (
        "secret",
        r"sk-[a-z]{3}[A-Z]{2}[a-z]{3}[A-Z][a-z]{2}\d{10}",
    ),
    "eyJnotARealHeader00.eyJnotARealClaim0": ("secret", r"eyJ\w{16}\.(?!eyJnot)\w{17}"),
    "-----BEGIN RSA PRIVATE KEY-----\nnotARealKey+\n00000==\n-----END": (
        "secret",
        r"-----BEGIN RSA PRIVATE KEY-----\n\w{11}\+\n\d{5}==\n-----END",
    ),
}
TEXTS_WITH_NAMES = [
    "Maria Lopez met John McAdam-Smith. Later Ms. Lopez thanked John.",
    "Ольга Иванова и Иван Иванов.",
    "Η Ελένη Παπαδάκη.",
    "Dr. Lopez",
    "+1 (017) 555-7713 97.5.170.173 4111111111111112.",
]
TEXTS_WITHOUT_PII = [
    *EDGE_CASE_TEXTS,
    "Apache License, Version 2.0. In 2019-02-14 Maria paid 1.2.3.4.5 or 300.1.1.1",
]


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str | None, dict]:
    texts = [
        *(f"({mention})!" for mention in MENTIONS),
        *TEXTS_WITH_NAMES,
        *TEXTS_WITHOUT_PII,
    ]
    result = records(replace_pii(documents(spark, texts), KEY), "doc_id")
    return dict(
        zip([*MENTIONS, *TEXTS_WITH_NAMES, *TEXTS_WITHOUT_PII], result, strict=True)
    )


def extract_digits(row: dict) -> str:
    return re.sub(r"\D", "", row["text"])


@pytest.mark.parametrize("mention", MENTIONS)
def test_surrogate_changes_value_and_preserves_format(replaced, mention):
    kind, pattern = MENTIONS[mention]
    assert re.fullmatch(rf"\({pattern}\)!", replaced[mention]["text"])
    assert mention not in replaced[mention]["text"]
    assert (replaced[mention]["n_mentions"], replaced[mention]["pii_kinds"]) == (
        1,
        [kind],
    )


def test_card_iban_and_ip_surrogates_are_valid(replaced):
    card = [
        int(digit) for digit in reversed(extract_digits(replaced["4111111111111112"]))
    ]
    assert (
        sum(card[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in card[1::2])
    ) % 10 == 0
    iban = extract_digits(replaced["DE00 1234 5678 9012 3456 78"])
    assert int(f"{iban[2:]}1314{iban[:2]}") % 97 == 1
    for address in ("97.5.170.173", "2001:db8::ff00:42"):
        ipaddress.ip_address(replaced[address]["text"][1:-2])


def test_same_entity_gets_same_surrogate_across_formats(replaced):
    assert extract_digits(replaced["+1 (017) 555-7713"])[1:] == extract_digits(
        replaced["017.555.7713"]
    )
    assert extract_digits(replaced["4111 1111 1111 1112"]) == extract_digits(
        replaced["4111111111111112"]
    )
    surrogates = [
        replaced[m]["text"][1:-2] for m in ("+1 (017) 555-7713", "97.5.170.173")
    ]
    assert replaced[TEXTS_WITH_NAMES[4]]["text"].startswith(" ".join(surrogates))


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    latin, cyrillic, greek, titled = (
        replaced[text]["text"] for text in TEXTS_WITH_NAMES[:4]
    )
    latin_female, surname, latin_male = re.fullmatch(
        r"(\w+) (\w{5}) met (\w+) \w{6}-\w{5}\. Later Ms\. \2 thanked \3\.", latin
    ).groups()
    cyrillic_female, _, cyrillic_male = re.fullmatch(
        r"(\w+) ([А-Я][а-я]{3})ова и (\w+) \2ов\.", cyrillic
    ).groups()
    (greek_female,) = re.fullmatch(r"Η (\w+) [Α-Ω][α-ω]{7}\.", greek).groups()
    name_groups = {
        latin_female: "latin female",
        latin_male: "latin male",
        greek_female: "greek female",
    }
    for name, group in (
        name_groups
        | {cyrillic_female: "cyrillic female", cyrillic_male: "cyrillic male"}
    ).items():
        assert name in GIVEN_NAMES[tuple(group.split())].split()
    assert titled == f"Dr. {surname}"
    assert not re.search(
        "Maria|Lopez|John|Adam|Smith|Ольга|Иванов|Ελένη", latin + cyrillic + greek
    )


def test_texts_without_pii_are_unchanged(replaced):
    for text in TEXTS_WITHOUT_PII:
        row = replaced[text]
        assert (row["text"], row["n_mentions"], row["pii_kinds"]) == (text, 0, [])


def test_surrogates_are_unique_in_small_value_space(spark):
    identities = [f"{number:02}" for number in range(60)]
    entities = spark.createDataFrame(
        [("phone", value) for value in identities * 2], ["kind", "identity"]
    )
    assignments = records(assign_surrogates(entities, KEY), "identity")
    assert [row["identity"] for row in assignments] == identities
    assert len({row["surrogate"] for row in assignments} - set(identities)) == 60


def test_edge_case_rows_with_different_key(spark, replaced):
    long_text = f"{random_text(1, 100_000)} {'(97.5.170.173)!' * 2_000}{'a' * 100_000}"
    rows = [(1, "(97.5.170.173)!"), (1, "(97.5.170.173)!"), (None, long_text)]
    docs = with_extra_columns(
        make_dataframe(spark, "documents", rows), ["names", "row_id", "n_mentions"]
    )
    first, second, long_row = records(replace_pii(docs, b"another key"), "doc_id")
    assert first == second
    assert first["text"] not in (replaced["97.5.170.173"]["text"], rows[0][1])
    assert long_row["text"] == long_text.replace(rows[0][1], first["text"])
    assert (long_row["names"], long_row["n_mentions"]) == ("names", 2_000)
    assert replace_pii(documents(spark, []), KEY).collect() == []


def test_plan_replaces_all_pii_and_preserves_other_text(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d+\) \d+-\d+|\d+(?:\.\d+){3}|\w{40}(?=\")|\d{16}"
    )
    result = records(plans.pii_surrogates(spark, sample_dir), "doc_id")
    for (_, text, *_), row in zip(stored(sample_dir, "documents"), result, strict=True):
        assert not set(pii_pattern.findall(text)) & set(
            pii_pattern.findall(row["text"])
        )
        assert pii_pattern.sub("#", text) == pii_pattern.sub("#", row["text"])
    assert sum(row["n_mentions"] for row in result) > 20


def rewrite_texts(spark, texts: list[str], **options) -> list[str]:
    result = replace_pii(documents(spark, texts), KEY, **options)
    return [row["text"] for row in records(result, "doc_id")]


def test_multi_word_names_are_fully_replaced(spark):
    expected = {
        "Mrs. Gertrude Stone": r"Mrs\. \w{8} \w{5}",
        "Herr Prof. Dr. Schmidt": r"Herr Prof\. Dr\. \w{7}",
        "Maria Garcia Lopez": r"\w+ \w{6} \w{5}",
        "Carmen de la Cruz": r"\w+ de la \w{4}",
        "Marie-Claire Dupont": r"\w+-\w+ \w{6}",
        "Mr. Smith Mrs. Jones John Miller": r"Mr\. \w{5} Mrs\. \w{5} \w+ \w{6}",
        "Maria Lopez, or MARIA LOPEZ": r"(\w+ \w{5}), or (?=[^a-z]+$)(?i:\1)",
        "Иван Иванов, ИВАНОВ": r"\w+ (\w{4})ов, (?i:\1)ОВ",
        "Dr. Պետրոսյան": r"Dr\. [Ա-Ֆ][ա-ֆ]{8}",
    }
    for (old, pattern), new in zip(
        expected.items(), rewrite_texts(spark, [*expected]), strict=True
    ):
        assert re.fullmatch(pattern, new)
        word_pairs = zip(re.findall(r"\w+", old), re.findall(r"\w+", new), strict=True)
        unchanged_words = {before for before, after in word_pairs if before == after}
        assert unchanged_words <= {"Mr", "Mrs", "Herr", "Prof", "Dr", "de", "la", "or"}


def test_placeholders_and_phrases_with_api_key_prefix_are_unchanged(spark):
    texts = ["sk_" + "_" * 30, "sk-" + "-" * 30, "sk-learn-is-one-of-many-tools"]
    assert rewrite_texts(spark, texts) == texts


def test_supports_custom_given_names(spark):
    given_names = {("latin", "female"): "Aino Helmi", ("latin", "male"): "Eero Väinö"}
    (text,) = rewrite_texts(
        spark, ["Aino Virtanen, Eero Virtanen, Maria Lopez"], given_names=given_names
    )
    assert re.fullmatch(r"Helmi (?!Virtanen)(\w{8}), Väinö \1, Maria Lopez", text)


@pytest.mark.parametrize("names", ["Aino", "Aino Aino", "Aino helmi", "Aino He.mi"])
def test_rejects_invalid_given_name_lists(spark, names):
    with pytest.raises(ValueError, match="given names"):
        replace_pii(documents(spark, []), KEY, given_names={("latin", "female"): names})


def test_preserves_punctuation_in_fuzzed_text(spark):
    rng = random.Random(0)
    fragments = [
        *MENTIONS,
        *TEXTS_WITH_NAMES,
        *"-_.:@+/=( \n",
        "sk-",
        "token=",
        "_" * 20,
        "1" * 9,
        "İ𝒳",
    ]

    def sample_fragment() -> str:
        fragment = rng.choice(fragments)
        split_index = rng.randrange(len(fragment))
        return rng.choice([fragment, fragment[:split_index], fragment[split_index:]])

    texts = ["".join(sample_fragment() for _ in range(6)) for _ in range(1_500)]
    for old, new in zip(texts, rewrite_texts(spark, texts), strict=True):
        assert re.sub(r"[^\W_]+", "#", old) == re.sub(r"[^\W_]+", "#", new)


def test_default_pii_key_emits_warning(spark):
    with pytest.warns(UserWarning, match=plans.PII_KEY_CONF):
        plans.get_pii_key(spark)
