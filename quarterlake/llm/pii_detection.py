"""Finding personal data and secrets in texts, with column expressions only.

One pattern finds all mentions in a single pass. A mention is then taken apart into the values to replace, each with
the cue before it that stays, such as a title, a country code or the name of a setting. The words of a person's name
are separate values, so that "Anna Weber" and "Ms. Weber" share one.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amanda Ana Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma Fatima "
        "Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria Marie Mary Monika Nathalie "
        "Olivia Patricia Petra Priya Sabine Sarah Sofia Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Alexander Andreas Andrew Antonio Carlos Charles Daniel David Diego François George Hans Jacques James "
        "Javier John José Joseph Juan Jürgen Klaus Louis Lukas Manuel Matthew Michael Miguel Mohammed Nicolas Pablo "
        "Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
# Forms of address, and the names of settings whose values are secret.
TITLES = "Dr Dra Frau Herr Herrn Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra Srta".split()
SECRET_SETTINGS = (
    "access[_-]?key api[_-]?key passwd password pwd secret secret[_-]?key token".split()
)

ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
NAME_KINDS = ("given_name", "name")

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
_GIVEN_NAME = f"(?:{'|'.join(ALL_GIVEN_NAMES)})"
_NAME_WORD = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"


class EntityPattern(NamedTuple):
    """A way in which a ``kind`` of entity is written: a ``cue`` that stays and then the ``value``."""

    kind: str
    cue: str
    value: str


_EMAIL = EntityPattern(
    "email",
    "",
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
)
_SECRET_ASSIGNMENT = EntityPattern(
    "secret",
    rf"""(?=[A-Za-z_-]{{3,10}}+["']? ?[=:])(?i:{'|'.join(SECRET_SETTINGS)})"""
    r"""["']?(?: ?= ?["']?|: ?["']|: ?(?=[A-Za-z]{0,64}+\d))""",
    r"[\w+/=!@#$%^&*~-]{6,}+(?:\.[\w+/=-]++){0,4}",
)
# A name runs on over whole capitalised words, up to one that begins another mention, which it would otherwise hide.
_NEXT_MENTION_PATTERN = f"(?:{_EMAIL.value}|{_SECRET_ASSIGNMENT.cue}{_SECRET_ASSIGNMENT.value}|{_TITLE}{_NAME_WORD}){_WORD_END}"
_TRAILING_NAMES_PATTERN = f"(?: (?!{_NEXT_MENTION_PATTERN}){_NAME_WORD}{_WORD_END})*+"

# The first form that fits decides. Repetitions are bounded or possessive, so the time is linear in the text.
PII_PATTERNS = (
    _EMAIL,
    _SECRET_ASSIGNMENT,
    EntityPattern("secret", "(?:AKIA|ASIA)", "[A-Z0-9]{16}"),
    EntityPattern("secret", "(?:gh[oprsu]_|sk-|sk_live_|xox[abprs]-)", r"[\w-]{20,}+"),
    EntityPattern(
        "iban",
        "",
        r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4})(?: ?\d[A-Z0-9]{3}){2,6}(?: ?\d{1,3})?",
    ),
    EntityPattern(
        "card", r"(?<!\d\.)", r"(?:\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5})"
    ),
    EntityPattern("ipv4", r"(?<!\d\.)", rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityPattern(
        "ipv6",
        "",
        rf"(?={_HEX}+:)(?:{_HEX}(?::{_HEX}){{7}}|(?:{_HEX}:){{2,6}}(?::{_HEX}){{1,5}})",
    ),
    EntityPattern("national_id", "", r"\d{3}-\d{2}-\d{4}"),
    EntityPattern(
        "phone",
        r"\+\d{1,3}[ .-]",
        r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}?(?:[.-]\d{2,4}| \d{2,4}(?![.@]\w)){0,2}",
    ),
    EntityPattern("phone", r"\+(?:[17]|\d{2})", r"\d{7,12}"),
    EntityPattern("phone", "", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"),
    EntityPattern(
        "name",
        rf"(?=\p{{Lu}}\p{{Ll}}{{1,8}}+\.? \p{{Lu}})(?:{_TITLE}){{1,3}}",
        _NAME_WORD + _TRAILING_NAMES_PATTERN,
    ),
    EntityPattern(
        "name",
        r"(?=\p{Lu}\p{Ll}{2,12}+ \p{Lu})",
        f"{_GIVEN_NAME} {_NAME_WORD}{_TRAILING_NAMES_PATTERN}",
    ),
)
MENTION_PATTERN = f"{_WORD_START}(?:{'|'.join(form.cue + form.value for form in PII_PATTERNS)}){_WORD_END}"


def extract_mentions(text: Column) -> Column:
    """The mentions in a text, in order."""
    return F.regexp_extract_all(text, F.lit(MENTION_PATTERN), 0)


def gaps(text: Column) -> Column:
    """The stretches of a text before each mention and after the last."""
    return F.split(text, MENTION_PATTERN)


def split_at_name_words(gap: Column) -> Column:
    """A gap in stretches that spell it out again, such that each word which could be a name is one of them."""
    return F.regexp_extract_all(
        gap, F.lit(rf"{_WORD_START}{_NAME_WORD}{_WORD_END}|(?s:.)\P{{Lu}}*+"), 0
    )


def parts(mention: Column) -> Column:
    """A mention as an array of ``kind, cue, value``, whose cues and values spell it out again."""

    def read_as(otherwise: Column, form: EntityPattern) -> Column:
        whole = rf"\A({form.cue})({form.value})\z"
        cue, value = (F.regexp_extract(mention, whole, group) for group in (1, 2))
        found = (
            _name_parts(cue, value)
            if form.kind == "name"
            else F.array(_part_struct(F.lit(form.kind), cue, value))
        )
        return F.when(mention.rlike(whole), found).otherwise(otherwise)

    return reduce(
        read_as,
        reversed(PII_PATTERNS),
        F.array(_part_struct(F.lit("secret"), F.lit(""), mention)),
    )


def _part_struct(kind: Column, cue: Column, value: Column) -> Column:
    return F.struct(kind.alias("kind"), cue.alias("cue"), value.alias("value"))


def _name_parts(cue: Column, name: Column) -> Column:
    def part(word: Column, position: Column) -> Column:
        kind = F.when(word.rlike(rf"\A{_GIVEN_NAME}\z"), "given_name").otherwise("name")
        return _part_struct(kind, F.when(position == 0, cue).otherwise(" "), word)

    return F.transform(F.split(name, " "), part)
