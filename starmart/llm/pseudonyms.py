"""Format-preserving pseudonyms for personal data, in DataFrame functions only.

Card numbers (with a valid check digit), phone numbers, other long digit runs, IP
addresses and ISO dates are replaced by values of the same form. A keyed Feistel
network permutes the values of each form, so equal values get equal pseudonyms in
every document, two values never share one, and the key turns them back. Mail
addresses and secrets (`token = "..."`, `password: ...`) have their letters and
digits replaced by a keyed hash of the same length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# What is looked for; where several could begin at one place, the first counts.
MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
SECRET = r"(?i:\b(?:token|secret|password|passwd|api[_-]?key))\s*[=:]\s*[\"']?[A-Za-z0-9_+/-]{8,}"
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d]|\.\d)"
DATE = r"(?<!\d)\d{4}-\d{2}-\d{2}(?!\d)"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)"
CARD = r"(?<![\p{L}\d])(?:\d{4}[ -]?){3}\d{1,7}(?![\p{L}\d])"
NUMBER = r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)|(?<![\p{L}\d])\d{9,12}(?![\p{L}\d])"
PERSONAL = "|".join((MAIL, SECRET, ADDRESS, DATE, PHONE, CARD, NUMBER))

# Dates from the first day on are permuted among so many (270 squared) days.
_FIRST_DAY = "1900-01-01"
_DAY_BASE = 270
_MOST_DIGITS = 18


def _round(half: Column, key: str, step: Column, size: Column) -> Column:
    """A keyed number from 0 to `size` - 1 for one half of a value."""
    return F.pmod(F.xxhash64(F.lit(key), step, size, half), size)


def _div(value: Column, by: Column) -> Column:
    """Whole-number division of values that are not negative."""
    return F.call_function("div", value, by)


def permute(value: Column, high: Column, low: Column, key: str, back: bool = False) -> Column:
    """Permute the numbers from 0 to `high` * `low` - 1 by a keyed Feistel network.

    A number is held as two digits, one in base `high` and one in base `low`; each
    round adds a keyed function of one digit to the other. `back` undoes it.
    """
    sizes = F.array(high, low)
    halves = F.array(_div(value, low), F.pmod(value, low))
    steps = F.array(*[F.lit(i) for i in (range(ROUNDS) if not back else reversed(range(ROUNDS)))])
    sign = -1 if back else 1

    def one(done: Column, step: Column) -> Column:
        left, right = done[0], done[1]
        moved_left = F.pmod(left + sign * _round(right, key, step, sizes[0]), sizes[0])
        moved_right = F.pmod(right + sign * _round(left, key, step, sizes[1]), sizes[1])
        return F.when(step % 2 == 0, F.array(moved_left, right)).otherwise(F.array(left, moved_right))

    return F.aggregate(steps, halves, one, lambda done: done[0] * low + done[1])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _with_digits(form: Column, digits: Column) -> Column:
    """Put `digits` in place of the digits of `form`, one for one."""
    letters = F.split(form, "")
    place = lambda i: F.length(_digits(F.substring(form, F.lit(1), i + 1)))
    return F.array_join(
        F.transform(letters, lambda x, i: F.when(x.rlike("[0-9]"), F.substring(digits, place(i), F.lit(1))).otherwise(x)),
        "",
    )


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of digits that a check digit will follow."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda x, i: F.when(i % 2 == 0, x.cast("int") * 2 - F.when(x.cast("int") > 4, 9).otherwise(0)).otherwise(
            x.cast("int")
        ),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x)


def _permuted_digits(digits: Column, key: str) -> Column:
    """Permute digit strings of each length among themselves; beyond 18 digits, the last 18."""
    powers = F.array(*[F.lit(10**n) for n in range(_MOST_DIGITS // 2 + 1)]).cast("array<long>")
    moved = F.least(F.length(digits), F.lit(_MOST_DIGITS))
    kept = F.length(digits) - moved
    low = _div(moved, F.lit(2)).cast("int")
    value = F.substring(digits, kept + 1, moved).cast("long")
    new = permute(value, F.get(powers, moved - low), F.get(powers, low), key)
    return F.concat(F.substring(digits, F.lit(1), kept), F.lpad(new.cast("string"), moved, "0"))


def _keyed_letters(value: Column, length: Column, key: str) -> Column:
    """Letters that stand for a value: a keyed hash, repeated to the length wanted."""
    hashed = F.translate(F.sha2(F.concat(F.lit(key), value), 256), "0123456789", "ghijkmnpqr")
    return F.substring(F.repeat(hashed, _div(length, F.lit(64)).cast("int") + 1), F.lit(1), length)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one value matched by `PERSONAL`."""
    digits = _digits(found)
    name = F.regexp_extract(found, "^([^@]+)@", 1)
    mail = F.concat(_keyed_letters(found, F.length(name), key), F.regexp_extract(found, "@.*$", 0))
    lead = F.regexp_extract(found, "^[^=:]*[=:]\\s*[\"']?", 0)
    worth = F.substring(found, F.length(lead) + 1, F.length(found))
    secret = F.concat(lead, _keyed_letters(worth, F.length(worth), key))
    octets = F.split(found, "[.]").cast("array<long>")
    packed = F.aggregate(octets, F.lit(0).cast("long"), lambda a, x: a * 256 + x)
    moved = permute(packed, F.lit(65536).cast("long"), F.lit(65536).cast("long"), key)
    address = F.array_join(
        F.transform(F.array(*map(F.lit, (24, 16, 8, 0))), lambda n: F.call_function("shiftright", moved, n) % 256), "."
    )
    is_address = ~F.exists(octets, lambda x: x > 255)
    day = F.datediff(F.try_to_date(found, "yyyy-MM-dd"), F.lit(_FIRST_DAY).cast("date")).cast("long")
    base = F.lit(_DAY_BASE).cast("long")
    date = F.date_add(F.lit(_FIRST_DAY).cast("date"), permute(day, base, base, key).cast("int")).cast("string")
    in_range = day.between(0, _DAY_BASE**2 - 1)
    country = F.length(F.regexp_extract(found, r"^\+(\d{1,3})", 1))
    rest = F.substring(digits, country + 1, F.length(digits))
    phone = F.concat(F.substring(digits, F.lit(1), country), _permuted_digits(rest, key))
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    check = lambda x: F.pmod(-_luhn_sum(x), F.lit(10)).cast("string")
    new_body = F.transform(F.array(_permuted_digits(body, key)), lambda x: F.concat(x, check(x)))[0]
    is_card = (F.length(digits) >= 13) & (check(body) == F.substring(digits, F.length(digits), F.lit(1)))
    return (
        F.when(found.contains("@"), mail)
        .when(found.rlike("[=:]"), secret)
        .when(found.rlike(r"^\d+\.\d+\.\d+\.\d+$"), F.when(is_address, address).otherwise(found))
        .when(found.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.when(in_range, date).otherwise(found))
        .when(found.startswith("+"), _with_digits(found, phone))
        .when(is_card, _with_digits(found, new_body))
        .otherwise(_with_digits(found, _permuted_digits(digits, key)))
    )


def pseudonymise(documents: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """Replace personal data in a text column, keeping all else and every other column.

    Impossible addresses and dates, and dates outside 1900 to mid 2099, are left as
    they are. Null texts stay null. `count` names a new column for the number of
    values found.
    """
    column = F.col(text)
    parts = F.array(F.struct(F.split(column, PERSONAL, -1).alias("between"), F.regexp_extract_all(column, F.lit(PERSONAL), F.lit(0)).alias("found")))

    def rebuilt(part: Column) -> Column:
        new = lambda gap, i: F.concat(gap, F.coalesce(pseudonym(F.get(part["found"], i), key), F.lit("")))
        return F.struct(F.array_join(F.transform(part["between"], new), "").alias("text"), F.size(part["found"]).alias("n"))

    # Every form holds a digit, an @, or the sign between a secret and its name.
    result = F.when(column.rlike("[0-9@=:]"), F.transform(parts, rebuilt)[0])
    out = documents.withColumn("_rebuilt", result)
    if count:
        out = out.withColumn(count, F.coalesce(F.col("_rebuilt.n"), F.lit(0)))
    return out.withColumn(text, F.coalesce(F.col("_rebuilt.text"), column)).drop("_rebuilt")
