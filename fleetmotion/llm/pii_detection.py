"""Finding personal data and secrets in text, with built-in regular expressions only."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Given names separated by spaces, by script and by the gender that they usually suggest.
type NameLists = Mapping[tuple[str, str], str]

# Common given names.
GIVEN_NAMES: NameLists = {
    (
        "latin",
        "female",
    ): "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma "
    "Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria "
    "Marie Mary Monika Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula",
    (
        "latin",
        "male",
    ): "Ahmed Andrew Antonio Carlos Charles Daniel David François George Hans "
    "Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel "
    "Mohammed Paul Peter Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang",
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана "
    "Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел "
    "Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
# Forms of address in English, German, French and Spanish.
_TITLES = "Mr|Mrs|Ms|Miss|Mx|Dr|Prof|Herr|Frau|Madame|Mme|Monsieur|Señor|Señora|Sr|Sra"
# Words in lower case that may stand before a surname.
_PARTICLES = "bin|da|de|del|den|der|di|dos|du|ibn|la|le|van|von"
# Surname endings that show gender in Russian and Greek.
_GENDERED_ENDINGS = "ов|ова|ев|ева|ин|ина|ский|ская|ος|ου|ης|ας"

# Letters with case, and digits. Scripts without case or spaces may touch a mention.
SIGNIFICANT_CHAR_PATTERN = r"[\p{LC}0-9]"
_START = f"(?<!{SIGNIFICANT_CHAR_PATTERN})"
_END = f"(?!{SIGNIFICANT_CHAR_PATTERN})"

_NAME_WORD = r"(?:\p{Lu}\p{Ll}{1,30}+){1,2}"
_NAME_PART = (
    rf"(?:\p{{Lu}}\. )?(?:(?:{_PARTICLES}) ){{0,2}}(?:\p{{Lu}}['’])?"
    rf"{_NAME_WORD}(?:-{_NAME_WORD})?{_END}"
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_KEY_CHAR = "[A-Za-z0-9_+/-]"


class EntityPattern(NamedTuple):
    """One way to write an entity. Its ``body`` is replaced; ``lead`` and ``tail`` stay."""

    kind: str
    lead: str
    body: str
    tail: str = ""


# Where two shapes start at the same place, the earlier one wins.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        "",
        rf"{SIGNIFICANT_CHAR_PATTERN}[\p{{LC}}0-9._%+-]{{0,63}}+@[\p{{LC}}0-9-]{{1,63}}+"
        r"(?:\.[\p{LC}0-9-]{1,63}+){0,8}",
        r"\.\p{LC}{2,24}+",
    ),
    EntityPattern(
        "secret",
        r"""(?i:api[_-]?key|access[_-]?key|secret|token|passw(?:or)?d)["']? {0,3}[=:] {0,3}["']?""",
        rf"(?={_KEY_CHAR}{{0,64}}\d){_KEY_CHAR}{{8,}}+(?:\.{_KEY_CHAR}{{8,}}+){{0,4}}",
    ),
    EntityPattern(
        "secret",
        "AKIA|gh[opsu]_|sk[-_]|xox[bp]-|eyJ",
        rf"(?={_KEY_CHAR}{{0,64}}?\p{{Alnum}}{{12}})"
        rf"{_KEY_CHAR}{{16,}}+(?:\.{_KEY_CHAR}{{16,}}+){{0,4}}",
    ),
    EntityPattern(
        "secret",
        r"BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s++",
        r"\p{Alnum}[\p{Alnum}+/=\s]{15,}+",
    ),
    EntityPattern(
        "iban", "", r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"
    ),
    EntityPattern(
        "card", "", r"\d{15,19}+|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
    ),
    EntityPattern("ipv4", "", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityPattern(
        "ipv6",
        "",
        f"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    ),
    EntityPattern("ssn", "", r"\d{3}-\d\d-\d{4}"),
    EntityPattern(
        "phone", r"(?:\+?1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    EntityPattern("phone", r"\+(?:[17]|\d\d)", r"(?:[ ()-]{0,2}\d){7,12}"),
)


def extract_name_words(text: Column, given_names: NameLists = GIVEN_NAMES) -> Column:
    """The distinct words of the person names in a text, as they stand there and in capitals.

    A name starts with titles or a known given name, and has up to two parts besides such names.
    Other capitalised words are left alone.
    """
    given = _given_name_pattern(given_names)
    opening = rf"(?:(?:(?:{_TITLES})\.? ){{1,4}}+|(?=(?:{given})[ -]{_NAME_PART}))"
    name = rf"(?:(?:{given})[ -]){{0,3}}{_NAME_PART}(?: (?!{opening}){_NAME_PART})?"
    persons = F.regexp_extract_all(
        text, F.lit(rf"(?=\p{{Lu}}){_START}{opening}({name})"), 1
    )
    words = F.regexp_extract_all(F.concat_ws(" ", persons), F.lit(_NAME_WORD), 0)
    spellings = F.transform(words, lambda word: F.array(word, F.upper(word)))
    return F.array_distinct(F.flatten(spellings))


def _given_name_pattern(given_names: NameLists) -> str:
    lists = [names.split() for names in given_names.values()]
    names = [name for listed in lists for name in listed]
    if min(map(len, lists), default=0) < 2 or len(set(names)) < len(names):
        raise ValueError(
            "given names must be distinct, and each list must have two or more"
        )
    if not all(name.isalpha() and name.istitle() and len(name) > 1 for name in names):
        raise ValueError("given names must be single capitalised words")
    return "|".join(names)


def mention_pattern(names: Column) -> Column:
    """The pattern of all mentions in a text with these ``name_words``, which may stand alone."""
    shapes = "|".join(f"(?:{s.lead})(?:{s.body})(?:{s.tail})" for s in ENTITY_PATTERNS)
    any_name = F.concat(F.lit(r"(?=\p{Lu})(?:"), F.concat_ws("|", names), F.lit(")"))
    alternatives = F.concat_ws("|", F.lit(shapes), F.when(F.size(names) > 0, any_name))
    return F.concat(F.lit(f"{_START}(?:"), alternatives, F.lit(f"){_END}"))


def parse_mention(mention: Column, given_names: NameLists = GIVEN_NAMES) -> Column:
    """A struct of the ``kind``, ``lead``, ``body`` and ``tail`` of a match of the pattern."""
    given = _given_name_pattern(given_names)
    name_shapes = (
        EntityPattern("given_name", "", f"{given}|{given.upper()}"),
        EntityPattern(
            "surname", "", r"[\p{L}\p{M}]{2,}?", f"(?iu:{_GENDERED_ENDINGS})?"
        ),
    )
    parsed = []
    for shape in (*ENTITY_PATTERNS, *name_shapes):
        whole = rf"\A({shape.lead})({shape.body})({shape.tail})\z"
        parts = [
            F.regexp_extract(mention, whole, n).alias(EntityPattern._fields[n])
            for n in (1, 2, 3)
        ]
        kind = F.lit(shape.kind).alias("kind")
        parsed.append(F.when(mention.rlike(whole), F.struct(kind, *parts)))
    return F.coalesce(*parsed)
