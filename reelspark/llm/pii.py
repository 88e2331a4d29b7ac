"""Replace personal data and secrets in texts by pseudonyms of the same format.

Numbers (phone, card, social security, IPv4) and dates that pass their checks
are permuted within the valid values of their format by a keyed Feistel
network, so equal values stay equal in all documents, different ones stay
different, and who has the key can undo it.  Mail addresses, keys and
passwords have no such format and become keyed hashes.  Everything is built-in
SQL, so no text leaves the JVM.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# Country codes outside North America and the zone of +7, whose numbers have ten digits.
COUNTRY = r"(?:2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
# What may be private, in the order in which a match is tried.
KINDS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?<!\w)(?:AKIA[A-Z0-9]{16}(?!\w)|(?i:password|passwd|secret|token|api_key)\s?[=:]\s?\"?[\w+/.-]{8,}+\"?)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "date": r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])",
    "international": r"(?<![\w+])(?:\+|00(?=\d{1,3}[ (/-]))(?:[17](?:[ ()./-]{0,3}\d){10}|" + COUNTRY + r"(?:[ ()./-]{0,3}\d){6,12})(?!\w)",
    "national": r"(?<![\w.,+/-])0[1-9](?:(?:[ .]\d\d){4}|\d{1,3}[ /-]\d{5,8})(?![\w-]|[.,]\d)",
    "card": r"(?<![\w.-])(?:\d{16}|\d{4}-\d{4}-\d{4}-\d{4}|\d{4} \d{4} \d{4} \d{4})(?![\w-])",
    "ip": r"(?<![\w.-])(?:\d{1,3}\.){3}\d{1,3}(?![\w-]|\.\d)",
}


def _feistel(a: Column, b: Column, size_a: int | Column, size_b: int | Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs ``a`` < ``size_a``, ``b`` < ``size_b`` (a struct ``a, b``)."""

    state = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))

    def step(s: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat(F.lit(f"{key}|{kind}|"), turn.cast("string"), F.lit("|"),
                                 F.when(turn % 2 == 0, s["b"]).otherwise(s["a"]).cast("string")), 256)
        h = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        return F.struct(F.when(turn % 2 == 0, (s["a"] + h) % size_a).otherwise(s["a"]).alias("a"),
                        F.when(turn % 2 == 1, (s["b"] + h) % size_b).otherwise(s["b"]).alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), state, step)


def _digits(match: Column, start: int, n: int) -> Column:
    return F.substring(F.regexp_replace(match, r"\D", ""), start, n).cast("long")


def _padded(value: Column, n: int) -> Column:
    return F.lpad(value.cast("string"), n, "0")


def _luhn(digits: Column, doubled: int) -> Column:
    """The Luhn sum; digits at places of the parity ``doubled`` count twice."""
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + F.when(
        i % 2 == doubled, F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]),
                                       digits.substr(i, F.lit(1)).cast("int") + 1)).otherwise(digits.substr(i, F.lit(1)).cast("int")))


def _card(m: Column, key: str) -> Column:
    digits = F.regexp_replace(m, r"\D", "")

    def check(body: Column) -> Column:
        return (10 - _luhn(body, 1) % 10) % 10

    # How far the last digit is from a valid number's stays in the permutation: valid numbers stay valid and
    # the others, nobody's card but still a link to a person, stay invalid and apart.
    off = F.pmod(_digits(m, 16, 1) - check(F.substring(digits, 1, 15)), F.lit(10))
    valid = off == 0
    p = _feistel(_digits(m, 1, 7) + F.when(valid, 0).otherwise((off - 1) * 10 ** 7), _digits(m, 8, 8),
                 F.when(valid, 10 ** 7).otherwise(9 * 10 ** 7), 10 ** 8, key, "card")
    body = F.concat(_padded(p["a"] % 10 ** 7, 7), _padded(p["b"], 8))
    new_off = F.when(valid, 0).otherwise(F.floor(p["a"] / 10 ** 7) + 1)
    new = F.concat(body, ((check(body) + new_off) % 10).cast("string"))
    gap = F.regexp_extract(m, r"\d([ -]?)\d{4}[ -]?\d{4}$", 1)
    return F.concat_ws("", *[x for i in (1, 5, 9, 13) for x in ([gap] if i > 1 else []) + [F.substring(new, i, 4)]])


def _phone(m: Column, key: str) -> Column:
    local = F.regexp_extract(m, r"(\(?\d{3}\)?[ .-]*\d{3}[ .-]\d{4})$", 1)
    p = _feistel(_digits(local, 1, 3) * 1000 + _digits(local, 4, 3), _digits(local, 7, 4), 10 ** 6, 10 ** 4, key, "phone")
    new = F.concat(_padded(p["a"], 6), _padded(p["b"], 4))
    marks = [F.regexp_extract(local, r"^(\(?)\d{3}(\)?[ .-]*)\d{3}([ .-])", i) for i in (1, 2, 3)]
    return F.concat(F.regexp_extract(m, r"^(\+1[ .-]?)?", 0), marks[0], F.substring(new, 1, 3), marks[1], F.substring(new, 4, 3), marks[2], F.substring(new, 7, 4))


def _international(m: Column, key: str) -> Column:
    """Another number of as many digits in the same country, written the same way; a national one keeps its 0."""
    code = F.regexp_extract(m, r"^(?:(?:\+|00)(?:[17]|" + COUNTRY + ")|0)", 0)
    rest = F.substring(m, F.length(code) + 1, F.length(m))
    digits = F.regexp_replace(rest, r"\D", "")
    n = F.length(digits)
    first = F.floor(n / 2).cast("int")
    size_a, size_b = (F.rpad(F.lit("1"), x + 1, F.lit("0")).cast("long") for x in (first, n - first))
    p = _feistel(F.substring(digits, F.lit(1), first).cast("long"), F.substring(digits, first + 1, n).cast("long"), size_a, size_b, key, "international")
    new = F.concat(F.lpad(p["a"].cast("string"), first, F.lit("0")), F.lpad(p["b"].cast("string"), n - first, F.lit("0")))
    place = F.sequence(F.lit(1), F.length(rest))
    return F.concat(code, F.array_join(F.transform(place, lambda i: F.when(
        rest.substr(i, F.lit(1)).rlike(r"\d"), new.substr(F.length(F.regexp_replace(rest.substr(F.lit(1), i), r"\D", "")), F.lit(1)))
        .otherwise(rest.substr(i, F.lit(1)))), ""))


def _ssn(m: Column, key: str) -> Column:
    area, group, serial = _digits(m, 1, 3), _digits(m, 4, 2), _digits(m, 6, 4)
    p = _feistel((area - 1 - (area > 666).cast("int")) * 99 + group - 1, serial - 1, 898 * 99, 9999, key, "ssn")
    new = F.floor(p["a"] / 99) + 1
    return F.when((area.between(1, 899)) & (area != 666) & (group > 0) & (serial > 0), F.concat_ws(
        "-", _padded(new + (new > 665).cast("int"), 3), _padded(p["a"] % 99 + 1, 2), _padded(p["b"] + 1, 4))).otherwise(m)


def _ip(m: Column, key: str) -> Column:
    part = [F.element_at(F.split(m, r"\."), i).cast("long") for i in (1, 2, 3, 4)]
    p = _feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], 1 << 16, 1 << 16, key, "ip")
    new = F.concat_ws(".", *[x.cast("string") for v in ("a", "b") for x in (F.floor(p[v] / 256), p[v] % 256)])
    return F.when(F.greatest(*part) <= 255, new).otherwise(m)


# 400 years, after which the calendar repeats: 146,097 = 189 x 773 days.
FIRST_DAY = "1700-01-01"


def _date(m: Column, key: str) -> Column:
    day = F.datediff(F.try_to_timestamp(m, F.lit("yyyy-MM-dd")), F.lit(FIRST_DAY).cast("date"))
    p = _feistel(F.floor(day / 773), day % 773, 189, 773, key, "date")
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), (p["a"] * 773 + p["b"]).cast("int")).cast("string")
    return F.when(day.between(0, 189 * 773 - 1), new).otherwise(m)


def _hashed(m: Column, key: str, kind: str) -> Column:
    return F.substring(F.sha2(F.concat(F.lit(f"{key}|{kind}|"), m), 256), 1, 12)


def _pseudonym(m: Column, key: str) -> Column:
    """The pseudonym of one match; matches that fail their kind's check stay as they are."""
    is_a = {kind: m.rlike(f"^(?:{pattern})$") for kind, pattern in KINDS.items()}
    return (F.when(is_a["email"], F.concat(F.lit("user-"), _hashed(F.lower(m), key, "email"), F.lit("@example.invalid")))
            .when(is_a["secret"], F.concat(F.lit("[secret-"), _hashed(m, key, "secret"), F.lit("]")))
            .when(is_a["ssn"], _ssn(m, key)).when(is_a["date"], _date(m, key)).when(is_a["phone"], _phone(m, key))
            .when(is_a["international"] | is_a["national"], _international(m, key))
            .when(is_a["card"], _card(m, key)).when(is_a["ip"], _ip(m, key)).otherwise(m))


def pseudonymise(docs: DataFrame, key: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with private values in ``text`` replaced, and their number in ``n_private``.

    ``key`` is the secret that the pseudonyms depend on; give the same one to
    link several runs.  By default each run draws its own.  A null text stays
    null with 0 values; texts without private values stay as they are.
    """
    key = key or secrets.token_hex(32)
    # One pattern for all kinds; its own groups only matter within a kind.
    anything = "|".join(KINDS.values())
    found = F.regexp_extract_all(text, F.lit(f"({anything})"), F.lit(1))
    docs = docs.withColumn("_found", F.coalesce(found, F.array().cast("array<string>")))
    new = F.transform("_found", lambda m: _pseudonym(m, key))
    replaced = F.array_join(F.zip_with(F.split(text, anything, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip(F.col("_found").alias("old"), F.col("_new").alias("new")), lambda x: x["old"] != x["new"]))
    return (docs.withColumn("_new", new).withColumn("n_private", changed)
            .withColumn(text, F.when(F.size("_found") > 0, replaced).otherwise(F.col(text))).drop("_found", "_new"))
