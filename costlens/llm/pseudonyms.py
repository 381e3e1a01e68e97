"""Format-preserving pseudonyms for personal numbers, dates, addresses and secrets.

What is found is checked (card and account numbers by their check digits, network addresses
by their range, dates by the calendar) and then replaced through a keyed
Feistel network over its own format: a card number becomes another valid card
number, a date another date. The mapping is one to one, so equal values get
equal pseudonyms in every document, and it cannot be undone without the key.
All of it is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROUNDS = 8
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

_HEX = "[0-9A-Fa-f]{1,4}"
# What access keys of common services start with.
_TOKEN_START = "AKIA|ASIA|gh[pousr]_|xox[abprs]-|sk-"
# Calling codes: one digit for zones 1 and 7, two for these, three for all others.
_CALLING_CODE = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

# What is looked for, by kind; earlier kinds win where two start at the same place.
PATTERNS = {
    "email": r"(?<![\w.+%-])[\w.+%-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": r"(?<![\w])[0-9A-Fa-f]{32,}+(?![\w])",
    "token": rf"(?<!\w)(?:(?:AKIA|ASIA)[0-9A-Z]{{16}}|gh[pousr]_[0-9A-Za-z]{{36,}}+|xox[abprs]-[0-9A-Za-z-]{{20,}}+|sk-[0-9A-Za-z]{{20,}}+)(?!\w)",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?!\w)",
    "ipv6": rf"(?<![\w:.])(?=[A-Fa-f:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|{_HEX}(?::{_HEX}){{0,6}}::(?:{_HEX}(?::{_HEX}){{0,5}})?)(?![\w:])",
    "phone": r"(?:(?<![\w+])\+\d{1,3}[ .-]?)?(?<!\d)\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
    r"|(?<![\w+.-])(?:\+\d{1,3}[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])|(?<![\w+])\+\d{9,15}(?!\w)"
    r"|(?<![\w+])\+(?=(?:[ .()-]{0,3}\d){8,15}(?![ .-]?\d))\d{1,3}(?:[ .-]\(?\d{1,8}\)?){1,6}(?!\w)|(?<![\w+.-])[2-9]\d{9}(?![\w-]|\.\d)",
    "ssn": r"(?<![\w-])\d{3}(?:-\d\d-| \d\d )\d{4}(?![\w-])",
    "ip": rf"(?<![\w.-]){_OCTET}(?:\.{_OCTET}){{3}}(?![\w-]|\.\d)",
    "date": r"(?<![\w/.-])(?:(?:19|20)\d\d-\d\d?-\d\d?(?=[Tt]\d)|(?:(?:19|20)\d\d(?:-\d\d?-|/\d\d?/)\d\d?"
    r"|\d\d?(?:\.\d\d?\.|/\d\d?/|-\d\d?-)(?:19|20)\d\d)(?![\w/-]))",
    "card": r"(?<![\w-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?![\w-])",
}
# Dates from this one on are permuted among as many days as the square of the side.
_FIRST_DAY, _SIDE = "1900-01-01", 270
# Tries to reach a date of the same half of a month; each succeeds for two dates in five or more.
_DATE_TRIES = 100


def _keyed(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *[p.cast("string") for p in parts]), 512)


def permute_numbers(left: Column, right: Column, side: int, key: str) -> Column:
    """A permutation of the pairs of numbers below ``side``, as a struct (``l``, ``r``)."""

    def turn(s: Column, r: Column) -> Column:
        drawn = F.conv(F.substring(_keyed(key, r, s["r"]), 1, 15), 16, 10).cast("long")
        return F.struct(s["r"].alias("l"), F.pmod(s["l"] + drawn, F.lit(side)).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, turn)


def permute_characters(text: Column, key: str, letters: int = 26) -> Column:
    """A permutation of the strings of one format: digits stay digits, letters letters, the rest stays.

    The halves of the string take turns: each character of one is moved within
    its class by a keyed hash of the other. ``letters`` is how many letters the
    alphabet has, 6 for hexadecimal.
    """

    def moved(half: Column, drawn: Column) -> Column:
        def move(d: Column, c: Column, i: Column) -> Column:
            by = F.conv(F.substr(d, (i % 32) * 4 + 1, F.lit(4)), 16, 10).cast("int")
            shift = lambda first, n: F.char((F.ascii(c) - first + by) % n + first)
            return (
                F.when(c.between("0", "9"), shift(48, 10))
                .when(c.between("a", chr(96 + letters)), shift(97, letters))
                .when(c.between("A", chr(64 + letters)), shift(65, letters))
                .otherwise(c)
            )

        return _let(drawn, lambda d: F.array_join(F.transform(F.split(half, ""), lambda c, i: move(d, c, i)), ""))

    def turn(s: Column, r: Column) -> Column:
        from_right = moved(s["l"], _keyed(key, r, s["r"]))
        from_left = moved(s["r"], _keyed(key, r, s["l"]))
        odd = r % 2 == 1
        return F.struct(
            F.when(odd, from_right).otherwise(s["l"]).alias("l"), F.when(odd, s["r"]).otherwise(from_left).alias("r")
        )

    middle = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), middle).alias("l"), F.substr(text, middle + 1, F.length(text)).alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, turn, lambda s: F.concat(s["l"], s["r"]))


def check_digit(head: Column) -> Column:
    """The digit that completes a card number (Luhn)."""
    def weigh(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    total = F.aggregate(F.transform(F.split(F.reverse(head), ""), weigh), F.lit(0), lambda a, d: a + d)
    return F.pmod(-total, F.lit(10)).cast("string")


def _into_format(original: Column, characters: Column, other: str = r"\D") -> Column:
    """``characters`` in place of those of ``original``, which keeps those that match ``other``."""
    nth = lambda i: F.length(F.regexp_replace(F.substr(original, F.lit(1), i + 1), other, ""))
    put = lambda c, i: F.when(c.rlike(other), c).otherwise(F.substr(characters, nth(i), F.lit(1)))
    return F.array_join(F.transform(F.split(original, ""), put), "")


def account_check(country: Column, account: Column) -> Column:
    """The two check digits of an international account number."""
    value = lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)
    add = lambda a, c: _let(value(c), lambda v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97)
    rest = F.aggregate(F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), add)
    return F.lpad((98 - rest).cast("string"), 2, "0")


def _let(value: Column, use) -> Column:
    return F.transform(F.array(value), use)[0]


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of a piece of text that one of the patterns found; NULL if it is not a valid value."""

    def cased(value: Column, new) -> Column:
        """Values equal but for case are linked; capitals stay capitals."""
        out = new(F.lower(value))
        return F.when(value == F.upper(value), F.upper(out)).otherwise(out)

    def email(v: Column) -> Column:
        local = F.substring_index(v, "@", 1)
        return F.concat(permute_characters(local, key + "email"), F.substr(v, F.length(local) + 1, F.length(v)))

    def phone(v: Column) -> Column:
        country = F.regexp_extract(v, f"^{_CALLING_CODE}", 0)
        rest = F.substr(v, F.length(country) + 1, F.length(v))
        return F.concat(country, _into_format(rest, permute_characters(F.regexp_replace(rest, r"\D", ""), key + "phone")))

    def token(v: Column) -> Column:
        start = F.regexp_extract(v, f"^(?:{_TOKEN_START})", 0)
        return F.concat(start, permute_characters(F.substr(v, F.length(start) + 1, F.length(v)), key + "token"))

    def iban(v: Column) -> Column:
        plain = F.replace(v, F.lit(" "), F.lit(""))
        country, account = F.left(plain, F.lit(2)), F.substr(plain, F.lit(5), F.length(plain))
        new = _let(permute_characters(account, key + "iban"), lambda a: F.concat(country, account_check(country, a), a))
        return F.when(F.substr(plain, F.lit(3), F.lit(2)) == account_check(country, account), _into_format(v, new, " "))

    def ip(v: Column) -> Column:
        o = F.transform(F.split(v, r"\."), lambda x: x.cast("long"))
        return _let(
            permute_numbers(o[0] * 256 + o[1], o[2] * 256 + o[3], 65536, key + "ip"),
            lambda p: F.concat_ws(".", *[x.cast("string") for h in (p["l"], p["r"]) for x in (F.shiftright(h, 8), h.bitwiseAND(255))]),
        )

    def date(v: Column) -> Column:
        """Day first, or month first where that alone is a date.

        Days up to the 12th stay so and later ones too: a date written month first is still read as one.
        """
        part = F.split(v, "[-/.]")
        mark = F.regexp_extract(v, "[-/.]", 0)
        year_first = F.length(part[0]) == 4
        short = F.exists(part, lambda x: F.length(x) == 1)
        day_first = F.concat_ws("-", part[2], part[1], part[0]).try_cast("date")
        month_first = ~year_first & day_first.isNull()
        read = (
            F.when(year_first, F.concat_ws("-", part[0], part[1], part[2]).try_cast("date"))
            .when(month_first, F.concat_ws("-", part[2], part[0], part[1]).try_cast("date"))
            .otherwise(day_first)
        )
        at = lambda n: F.date_add(F.lit(_FIRST_DAY).cast("date"), n.cast("int"))
        late = lambda n: F.dayofmonth(at(n)) > 12

        def permuted(n: Column) -> Column:
            step = lambda m: _let(permute_numbers(F.floor(m / _SIDE), m % _SIDE, _SIDE, key + "date"), lambda p: p["l"] * _SIDE + p["r"])
            again = lambda m, _: F.when(late(m) == late(n), m).otherwise(step(m))
            return F.aggregate(F.sequence(F.lit(1), F.lit(_DATE_TRIES)), step(n), again)

        def shown(d: Column) -> Column:
            two = lambda n: F.when(short, n.cast("string")).otherwise(F.lpad(n.cast("string"), 2, "0"))
            year, month, day = F.year(d).cast("string"), two(F.month(d)), two(F.dayofmonth(d))
            return (
                F.when(year_first, F.concat(year, mark, month, mark, day))
                .when(month_first, F.concat(month, mark, day, mark, year))
                .otherwise(F.concat(day, mark, month, mark, year))
            )

        number = F.datediff(read, F.lit(_FIRST_DAY).cast("date")).cast("long")
        return _let(number, lambda n: F.when((n >= 0) & (n < _SIDE * _SIDE), _let(permuted(n), lambda m: shown(at(m)))))

    def card(v: Column) -> Column:
        digits = F.regexp_replace(v, r"\D", "")
        head = F.substr(digits, F.lit(1), F.length(digits) - 1)
        new = _let(permute_characters(head, key + "card"), lambda h: F.concat(h, check_digit(h)))
        return F.when(F.right(digits, F.lit(1)) == check_digit(head), _into_format(v, new))

    whole = lambda kind: f"^(?:{PATTERNS[kind]})$"
    return (
        F.when(found.contains("@"), cased(found, email))
        .when(found.rlike(whole("secret")), cased(found, lambda v: permute_characters(v, key + "secret", 6)))
        .when(found.rlike(whole("token")), token(found))
        .when(found.rlike(whole("iban")), iban(found))
        .when(found.rlike(whole("ipv6")), cased(found, lambda v: permute_characters(v, key + "ipv6", 6)))
        .when(found.rlike(whole("ip")), ip(found))
        .when(found.rlike(whole("date")), date(found))
        .when(found.rlike(whole("ssn")), _into_format(found, permute_characters(F.regexp_replace(found, r"\D", ""), key + "ssn")))
        .when(found.rlike(whole("card")), card(found))
        .otherwise(phone(found))
    )


def pseudonymised(text: Column, key: str) -> Column:
    """A struct of the new ``text`` and ``n_replaced``, the number of values replaced in it."""
    pattern = "|".join(f"(?:{p})" for p in PATTERNS.values())

    def put(new: Column) -> Column:
        between = F.split(text, pattern, -1)
        return F.struct(
            F.array_join(F.transform(between, lambda s, i: F.concat(s, F.coalesce(F.get(new, i)["put"], F.lit("")))), "").alias("text"),
            F.size(F.filter(new, lambda x: x["valid"])).cast("long").alias("n_replaced"),
        )

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    new = F.transform(
        found,
        lambda m: _let(pseudonym(m, key), lambda p: F.struct(F.coalesce(p, m).alias("put"), p.isNotNull().alias("valid"))),
    )
    plain = F.struct(text.alias("text"), F.lit(0).cast("long").alias("n_replaced"))
    return F.when(text.rlike("[0-9@]") & text.rlike(pattern), _let(new, put)).otherwise(plain)


def hide_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all columns and rows stay as they are otherwise.

    NULL and empty texts stay, and an empty table gives an empty one. Numbers that fail their check (a card number
    with a wrong check digit, the 31st of June) are not personal data and stay.
    """
    return docs.withColumn("text", pseudonymised(F.col("text"), key)["text"])
