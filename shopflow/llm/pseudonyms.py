"""Format-preserving pseudonyms for personal data in texts.

Card numbers, addresses of machines and people, phone numbers, dates and credentials are
found by pattern, validated where their format allows it, and replaced by another value of
the same format: a keyed permutation (a Feistel network) of all values of that format.  A
value has the same pseudonym wherever it occurs, so documents stay linked through it, and
two values never share one.  Separators and capitals stay where they are and change nothing
else, so all notations of a number or mail address have one pseudonym.  Everything here is a
column expression.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The domain is one class of characters: a repeated group would need stack for each part of a long one.
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
KEY_ID = r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b"
#: A credential follows its name; only the credential is replaced.
NAMED = r"""\b(?i:password|passwd|secret|token|api_?key)\s{0,2}[=:]\s{0,2}["']?"""
SECRET = NAMED + r"[A-Za-z0-9+/_.-]{8,}"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
DATE = r"(?<![\w/-])(?:(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]\d/[01]\d/(?:19|20)\d\d)(?![\w/-])"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
CARD = r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w-])"
PERSONAL = "|".join(f"(?:{p})" for p in (EMAIL, KEY_ID, SECRET, ADDRESS, DATE, PHONE, SOCIAL, CARD))

#: Characters that may stand for each other.
TEXT_CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
#: In phone numbers no group gains or loses a leading 0 or 1.
PHONE_CLASSES = ("01", "23456789")
ROUNDS = 4


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def permuted(value: Column, key: str, classes: tuple[str, ...] = TEXT_CLASSES) -> Column:
    """Another string of the same length, each character replaced by one of its class.

    In each round the characters at even or odd places are shifted by amounts that follow
    from the key and the other characters, which can be undone, so no two values meet.
    """
    def shifted(char: Column, noise: Column) -> Column:
        result = char
        for letters in classes:
            at = F.instr(F.lit(letters), char)
            moved = F.substring(F.lit(letters), (F.pmod(at - 1 + F.pmod(noise, F.lit(len(letters))), F.lit(len(letters)))
                                                + 1).cast("int"), F.lit(1))
            result = F.when(at > 0, moved).otherwise(result)
        return result

    def one_round(chars: Column, turn: Column) -> Column:
        still = F.array_join(F.filter(chars, lambda c, i: i % 2 != turn % 2), "")
        return _let(F.sha2(F.concat(F.lit(key), turn.cast("string"), F.lit("/"), still), 256), lambda secret: F.transform(
            chars, lambda c, i: F.when(i % 2 == turn % 2, shifted(c, F.xxhash64(secret, i))).otherwise(c)))

    return F.array_join(F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.split(value, ""), one_round), "")


def permuted_pair(left: Column, right: Column, key: str, sizes: tuple[int, int]) -> Column:
    """A keyed permutation of the pairs (0 to sizes[0] - 1, 0 to sizes[1] - 1), as an array of longs."""
    def noise(half: Column, turn: Column) -> Column:
        return F.xxhash64(F.sha2(F.concat_ws("/", F.lit(key), turn.cast("string"), half.cast("string")), 256))

    def one_round(pair: Column, turn: Column) -> Column:
        first, second = pair[0], pair[1]
        return F.when(turn % 2 == 0, F.array(F.pmod(first + F.pmod(noise(second, turn), F.lit(sizes[0])), F.lit(sizes[0])), second)
                      ).otherwise(F.array(first, F.pmod(second + F.pmod(noise(first, turn), F.lit(sizes[1])), F.lit(sizes[1]))))

    return F.aggregate(F.sequence(F.lit(0), F.lit(5)), F.array(left.cast("long"), right.cast("long")), one_round)


def _luhn_sum(number: Column) -> Column:
    """Sum of digits by the check rule of card numbers: every second one from the right counts double."""
    digits = F.reverse(F.split(F.regexp_replace(number, "[^0-9]", ""), ""))
    worth = F.transform(digits, lambda d, i: d.cast("int") * (1 + i % 2) - F.when(
        (i % 2 == 1) & (d.cast("int") > 4), F.lit(9)).otherwise(F.lit(0)))
    return F.aggregate(worth, F.lit(0), lambda a, b: a + b)


def _in_notation(digits: Column, value: Column) -> Column:
    """``digits`` in place of those of ``value``, which has as many."""
    between = F.split(value, "[0-9]", -1)
    return F.array_join(F.zip_with(between, F.concat(F.split(digits, ""), F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def mail_pseudonym(name: Column, key: str) -> Column:
    """Another name of the same form; capitals stay in their places, whatever the letter."""
    small = F.split(permuted(F.lower(name), key), "")
    return F.array_join(F.zip_with(small, F.split(name, ""), lambda new, old: F.when(old.rlike("[A-Z]"), F.upper(new)).otherwise(new)), "")


def card_pseudonym(number: Column, key: str) -> Column:
    """Another valid number with the same first digit; a number that fails its check digit stays."""
    changed = F.concat(F.substring(number, 1, 1), permuted(
        F.substring(number, F.lit(2), F.length(number) - 2), key, TEXT_CLASSES[:1]))
    check = F.pmod(10 - _luhn_sum(F.concat(changed, F.lit("0"))) % 10, F.lit(10))
    return F.when(_luhn_sum(number) % 10 == 0, F.concat(changed, check.cast("string"))).otherwise(number)


def address_pseudonym(address: Column, key: str) -> Column:
    """Another IPv4 address."""
    part = F.split(address, r"\.")
    number = [part[i].cast("int") for i in range(4)]
    return _let(permuted_pair(number[0] * 256 + number[1], number[2] * 256 + number[3], key, (65536, 65536)),
                lambda p: F.concat_ws(".", *(x.cast("string") for half in (p[0], p[1]) for x in (
                    F.shiftright(half, 8), half.bitwiseAND(F.lit(255))))))


def date_pseudonym(date: Column, key: str) -> Column:
    """Another day of the years 1900 to 2099 (17 times 4297 days); an impossible date stays."""
    def written(form: str) -> Column:
        day = F.datediff(F.try_to_timestamp(date, F.lit(form)).cast("date"), F.lit("1900-01-01").cast("date"))
        other = _let(permuted_pair(F.floor(day / 4297), day % 4297, key, (17, 4297)),
                     lambda p: F.date_add(F.lit("1900-01-01").cast("date"), (p[0] * 4297 + p[1]).cast("int")))
        return F.coalesce(F.when(day.isNotNull(), F.date_format(other, form)), date)
    return F.when(F.substring(date, 3, 1) == "/", written("dd/MM/yyyy")).otherwise(written("yyyy-MM-dd"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, by its format."""
    domain = r"@?(?:[A-Za-z0-9-]+\.)?[A-Za-z]{2,}$"
    return (F.when(F.contains(value, F.lit("@")) & ~value.rlike(f"^{NAMED}"), _let(F.regexp_extract(value, domain, 0), lambda end: F.concat(
                mail_pseudonym(F.substring(value, F.lit(1), F.length(value) - F.length(end)), key), end)))
            .when(value.rlike(f"^(?:{ADDRESS})$"), address_pseudonym(value, key))
            .when(value.rlike(f"^(?:{DATE})$"), date_pseudonym(value, key))
            .when(value.rlike(f"^(?:{CARD})$") & ~value.rlike(f"^(?:{PHONE}|{SOCIAL})$"),
                  _in_notation(card_pseudonym(_digits(value), key), value))
            .when(value.rlike(f"^(?:{PHONE}|{SOCIAL})$"), _let(F.regexp_extract(value, r"^\+\d{1,3}[ .-]?", 0), lambda code: F.concat(
                code, _let(F.substring(value, F.length(code) + 1, F.length(value)),
                           lambda own: _in_notation(permuted(_digits(own), key, PHONE_CLASSES), own)))))
            .when(value.rlike("^(?:AKIA|ASIA)[A-Z0-9]{16}$"), F.concat(F.substring(value, 1, 4), permuted(F.substring(value, 5, 16), key)))
            .otherwise(_let(F.regexp_extract(value, f"^{NAMED}", 0), lambda name: F.concat(
                name, permuted(F.substring(value, F.length(name) + 1, F.length(value)), key)))))


def own_key() -> str:
    """The key in ``PSEUDONYM_KEY``, or else a new one, which nobody can use to undo the pseudonyms later."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def with_pseudonyms(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every personal value in ``text`` replaced by its pseudonym.

    Row count, all other columns and everything around the values stay as they are; null and
    empty texts stay too, as do repeated rows.  Whoever holds ``key`` can tell which pseudonym
    a value gets, so keep it secret.
    """
    column = F.col(f"`{text}`")
    found = F.regexp_extract_all(column, F.lit(PERSONAL), F.lit(0))
    values = F.concat(F.transform(found, lambda v: pseudonym(v, key)), F.array(F.lit("")))
    rebuilt = F.array_join(F.zip_with(F.split(column, PERSONAL), values, lambda around, value: F.concat(around, value)), "")
    return docs.withColumn(text, F.when(column.rlike(PERSONAL), rebuilt).otherwise(column))


def private_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms, under :func:`own_key`."""
    return with_pseudonyms(spark.read.parquet(f"{root}/documents.parquet"), own_key())
