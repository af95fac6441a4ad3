"""Keyed surrogates for entities, with column expressions only.

An entity is a ``kind`` and a ``canonical`` spelling, from which differences of case and punctuation are gone. Its
candidates follow from an HMAC of both and of an attempt number, so they cannot be traced back without the key:

- a letter or digit becomes another of its script and case, vowel for vowel, and punctuation stays;
- a given name becomes another of its gender and script, and a family name keeps an ending that shows gender;
- an address keeps its top-level domain, a card its network and a bank account its country;
- check digits are right, and the numbers in an IP address keep their lengths.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.llm.pii_detection import GIVEN_NAMES
from quarterlake.session import materialize

# For each class of lower-case characters, those that may stand in for them. The first class that fits decides.
ALPHABETS = {
    r"\d": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αάεέηήιίοόυύωώ]": "αεηιοω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "ابتجحدرسشعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחילמנסעקרשת",
    r"\p{IsDevanagari}": "कगचजतदनपबमयरलवसह",
    r"\p{IsHangul}": "강김민박서수영윤이정준지최현",
    r"\p{IsHiragana}": "あいうかきさしたなはまやらわ",
    r"\p{IsKatakana}": "アイウカキサシタナハマヤラワ",
    r"\p{IsHan}": "伟刘华周安张文明李杨林王田陈黄",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}
HEX_ALPHABET = {r"[\da-f]": "0123456789abcdef"}
# Endings of family names that show gender.
GENDERED_SUFFIX_PATTERN = r"(?<=\p{L}{2})(?:ova?|ová|eva?|sk[aiy]|skaya|ова?|ева?|ина?|ский|ская|[αάηήοό]ς|ο[υύ]|a)\z"
NUMERIC_KINDS = ("card", "national_id", "phone")
ATTEMPTS_PER_PASS = 3
# From this pass on a format is taken to be used up, and each further pass lengthens the candidates by a character.
FIRST_WIDENED_PASS = 5
MAX_PASSES = 24
HMAC_BLOCK_BYTES = 64


def canonical(kind: Column, value: Column) -> Column:
    """The spelling that all mentions of an entity share."""
    return (
        F.when(
            kind.isin(*NUMERIC_KINDS, "iban"), F.regexp_replace(value, "[^0-9A-Z]", "")
        )
        .when(kind.isin("email", "ipv6"), F.lower(value))
        .otherwise(value)
    )


def match_mention_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """A canonical ``surrogate`` with the punctuation or the capitals of the mention ``value``."""

    def punctuated(character: Column, position: Column) -> Column:
        so_far = F.regexp_count(F.left(value, position + 1), F.lit("[0-9A-Z]"))
        return F.when(
            character.rlike("[0-9A-Z]"), F.substring(surrogate, so_far, 1)
        ).otherwise(character)

    def cased(character: Column, position: Column) -> Column:
        return F.when(
            F.substring(value, position + 1, 1).rlike(r"\p{Lu}"), F.upper(character)
        ).otherwise(character)

    added = F.substr(surrogate, F.regexp_count(value, F.lit("[0-9A-Z]")) + 1)
    return (
        F.when(
            kind.isin(*NUMERIC_KINDS, "iban"),
            F.concat(_map_characters(value, punctuated), added),
        )
        .when(kind.isin("email", "ipv6"), _map_characters(surrogate, cased))
        .otherwise(surrogate)
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add a ``surrogate`` to distinct rows of ``kind, canonical``: no two the same, and none that is itself an entity.

    In each pass an entity proposes its first candidate that is still free, and of those with the same proposal the
    least wins. Given names are the exception to the second promise: they are permuted among themselves.
    """
    entities = materialize(entities)
    is_given_name = F.col("kind") == "given_name"
    assigned = entities.where(is_given_name).withColumn(
        "surrogate", _lookup(_build_given_name_mapping(key), F.col("canonical"))
    )
    waiting = entities.where(~is_given_name)
    in_use = waiting.select("kind", F.col("canonical").alias("surrogate"))
    for number in range(MAX_PASSES):
        free = _generate_candidates(waiting, key, number).join(
            in_use, ["kind", "surrogate"], "left_anti"
        )
        proposals = free.groupBy("kind", "canonical").agg(
            F.min_by("surrogate", "attempt").alias("surrogate")
        )
        winners = materialize(
            proposals.groupBy("kind", "surrogate").agg(
                F.min("canonical").alias("canonical")
            )
        )
        assigned = assigned.unionByName(winners)
        in_use = in_use.unionByName(winners.drop("canonical"))
        if winners.count() == waiting.count():
            return assigned
        waiting = materialize(waiting.join(winners, ["kind", "canonical"], "left_anti"))
    raise RuntimeError(
        f"Some entities have no free surrogate after {MAX_PASSES} passes."
    )


def hmac_sha256(key: str, message: Column) -> Column:
    """HMAC-SHA256 in hexadecimal."""
    secret = key.encode()
    if len(secret) > HMAC_BLOCK_BYTES:
        secret = hashlib.sha256(secret).digest()
    block = secret.ljust(HMAC_BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    return F.sha2(
        F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))),
        256,
    )


def _build_given_name_mapping(key: str) -> dict[str, str]:
    """Each given name's successor in a keyed cycle through the names of its script and gender."""

    def place(name: str) -> bytes:
        return hmac.digest(key.encode(), name.encode(), "sha256")

    cycles = [sorted(names, key=place) for names in GIVEN_NAMES.values()]
    return {
        name: successor
        for cycle in cycles
        for name, successor in zip(cycle, cycle[1:] + cycle[:1])
    }


def _lookup(words: Mapping[str, str], word: Column) -> Column:
    return F.str_to_map(F.lit(",".join(map(":".join, words.items()))))[word]


def _generate_candidates(entities: DataFrame, key: str, number: int) -> DataFrame:
    """The candidates of pass ``number``: rows of ``kind, canonical, attempt, surrogate``."""
    kind = F.col("kind")
    value = F.col("canonical")
    extra = max(0, number - FIRST_WIDENED_PASS + 1)
    attempts = F.sequence(
        F.lit(number * ATTEMPTS_PER_PASS + 1), F.lit((number + 1) * ATTEMPTS_PER_PASS)
    )
    kept_start = (
        F.when(kind == "card", r"\A\d")
        .when(kind == "iban", r"\A.{4}")
        .when(kind == "phone", r"\A0?")
    )
    kept_end = (
        F.when(kind == "email", r"\.[^.]+\z")
        .when(kind == "name", GENDERED_SUFFIX_PATTERN)
        .when(kind == "card", r".\z")
    )
    rows = entities.withColumn("attempt", F.explode(attempts)).withColumns(
        {
            "seed": hmac_sha256(key, F.concat_ws(" ", kind, "attempt", value)),
            "start": F.coalesce(F.regexp_substr(value, kept_start), F.lit("")),
            "end": F.coalesce(F.regexp_substr(value, kept_end), F.lit("")),
        }
    )
    middle = F.substring(
        value,
        F.length("start") + 1,
        F.length(value) - F.length("start") - F.length("end"),
    )
    filler = F.when(kind.isin("email", "name"), "an").otherwise("00")
    rows = rows.withColumn(
        "middle", F.concat(middle, F.left(F.repeat(filler, extra), F.lit(extra)))
    )

    start = F.col("start")
    middle = F.col("middle")
    drawn = F.col("drawn")
    is_hex = kind.isin("secret", "ipv6") & middle.rlike(
        r"\A(?i)[\d:]*+[a-f][\da-f:]*+\z"
    )
    rows = rows.withColumn(
        "drawn",
        F.when(is_hex, _randomise_characters(middle, HEX_ALPHABET)).otherwise(
            _randomise_characters(middle, ALPHABETS)
        ),
    )
    surrogate = (
        F.when(kind == "card", _append_luhn_digit(F.concat(start, drawn)))
        .when(kind == "iban", _with_iban_check_digits(F.substring(start, 1, 2), drawn))
        .when(kind == "ipv4", _randomise_ip_address(value, any_length=extra > 0))
        .otherwise(F.concat(start, drawn, "end"))
    )
    return rows.select(kind, value, "attempt", surrogate.alias("surrogate"))


def _seeded_random_index(position: Column, choices: Column | int) -> Column:
    return F.pmod(F.xxhash64("seed", position), choices).cast("int")


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _map_characters(text: Column, change: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(F.transform(_split_characters(text), change), "")


def _randomise_characters(text: Column, alphabets: Mapping[str, str]) -> Column:
    def redraw(character: Column, position: Column) -> Column:
        lower = F.lower(character)
        alphabet = F.coalesce(
            *(
                F.when(lower.rlike(members), letters)
                for members, letters in alphabets.items()
            ),
            lower,
        )
        drawn = F.substring(
            alphabet, _seeded_random_index(position, F.length(alphabet)) + 1, 1
        )
        return F.when(lower == character, drawn).otherwise(F.upper(drawn))

    return _map_characters(text, redraw)


def _append_luhn_digit(digits: Column) -> Column:
    def weighted(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(_split_characters(F.reverse(digits)), weighted)
    total = F.aggregate(terms, F.lit(0), lambda so_far, term: so_far + term)
    return F.concat(digits, F.pmod(-total, 10).cast("string"))


def _with_iban_check_digits(country: Column, account: Column) -> Column:
    """The check digits of ISO 13616, in which letters count as 10 to 35."""

    def append(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    remainder = F.aggregate(
        _split_characters(F.concat(account, country, F.lit("00"))), F.lit(0), append
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _randomise_ip_address(address: Column, any_length: bool) -> Column:
    def redraw(octet: Column, position: Column) -> Column:
        low, high = (
            F.lit(limits)[F.length(octet) - 1]
            for limits in ([1, 10, 100], [10, 100, 255])
        )
        return (
            _seeded_random_index(position, 256)
            if any_length
            else low + _seeded_random_index(position, high - low)
        ).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), redraw), ".")
