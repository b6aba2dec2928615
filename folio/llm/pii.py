"""Pseudonyms for personal numbers, dates and addresses, each a permutation within its format."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
# Countries by the length of their account numbers, so that a word or number behind one isn't taken in.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account(length: int, countries: str) -> str:
    fours, rest = divmod(length - 4, 4)
    spaced = f"(?: [A-Z0-9]{{4}}){{{fours}}}" + (f" [A-Z0-9]{{{rest}}}" if rest else "")
    return rf"(?:{countries.replace(' ', '|')})\d\d(?:[A-Z0-9]{{{length - 4}}}|{spaced})(?!\w)"


IBAN = (
    rf"(?<!\w)(?=[A-Z]{{2}}\d\d)(?:{'|'.join(_account(*c) for c in _IBAN_LENGTHS.items())}"
    r"|[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w))"
)
CARD = r"(?<!\w)(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)"
# United States social security number.
SSN = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
IPV4 = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)"
# A time can follow an ISO date behind a T.
DATE = r"(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}(?=[Tt]\d\d)|(?:\d{4}-\d{2}-\d{2}|\d{1,2}[/.]\d{1,2}[/.]\d{4})(?!\w))"
# 8 to 15 digits after a plus sign, or a number of the form 555-555-5555 with or without one. An address
# or a date right behind a number isn't part of it, nor is a number behind one that has all digits of its
# country.
_NEXT_VALUE = r" (?:(?:\d{1,3}\.){3}\d|\d{4}-\d\d-\d\d|\d{1,2}[/.]\d{1,2}[/.]\d{4})"
_PHONE_DIGIT = rf"(?:(?!{_NEXT_VALUE})[ .()-]{{0,2}}\d)"
# Calling codes by the digits that follow them, at least and at most.
_PHONE_LENGTHS = {
    "8": "45 47 53 65 216 370 371 373 374 386 502 503 504 505 506 507 852 853 965 968 973 974",
    "9": "27 31 33 34 40 41 48 56 61 93 94 212 213 233 251 254 255 256 351 355 375 376 380 420 421 593 595 962 966 977 992 994 995",
    "10": "1 7 30 44 52 57 58 63 90 91 92 98", "7,8": "372 591 598", "7,9": "46 353 354 359 381", "8,9": "32 36 51 66 385 886 961 971 972",
    "8,10": "20 60 64 82", "9,10": "81 84", "10,11": "54 55 86", "7,11": "39 49", "8,12": "62",
}
# Calling codes of one and two digits; all others have three.
CALLING_CODE = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
_WHOLE_PHONE = "|".join(
    rf"(?:{codes.replace(' ', '|')})(?: ?\(0\))?{_PHONE_DIGIT}{{{digits}}}(?!\w|[.-]\d)" for digits, codes in _PHONE_LENGTHS.items()
)
PHONE = (
    r"(?<!\w)(?:\+\d{1,3}[ .-]?)?\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\w)|(?<![\w-])\d{3}[-.]\d{3}[-.]\d{4}(?![\w-])"
    rf"|(?<!\w)\+(?:{_WHOLE_PHONE}|\d{_PHONE_DIGIT}{{7,14}}(?!\w))"
)
PATTERN = "|".join((EMAIL, IBAN, CARD, SSN, IPV4, PHONE, DATE))


def _with(value: Column, made: Callable[[Column], Column]) -> Column:
    """`made(value)`, with `value` evaluated once however often it is used."""
    return F.get(F.transform(F.array(value), made), F.lit(0))


def _digest(key: str, kind: str, turn: Column, value: Column) -> Column:
    """64 hex digits that depend on the key, the kind of value, the round and the other half."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), value.cast("string")), 256)


def _number(hex_digits: Column) -> Column:
    return F.conv(hex_digits, 16, 10).cast("long")


def _feistel(left: Column, right: Column, mix) -> Column:
    """ROUNDS rounds in which one half is changed by a function of the other, in turn."""
    halves = F.struct(left.alias("left"), right.alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, lambda h, turn: F.when(
        turn % 2 == 1, F.struct(mix(h["left"], h["right"], turn, 0).alias("left"), h["right"].alias("right"))
    ).otherwise(F.struct(h["left"].alias("left"), mix(h["right"], h["left"], turn, 1).alias("right"))))


def permute_text(text: Column, key: str, kind: str) -> Column:
    """A keyed permutation of texts that keeps every character's class: digit, a-z, A-Z or other."""

    def mix(half: Column, other: Column, turn: Column, _: int) -> Column:
        def shifted(c: Column, i: Column, stream: Column) -> Column:
            step = _number(F.substring(stream, (i % 16) * 4 + 1, F.lit(4)))

            def within(first: int, size: int) -> Column:
                return F.char(first + (F.ascii(c) - first + step) % size)

            return (
                F.when(c.between("0", "9"), within(48, 10)).when(c.between("a", "z"), within(97, 26))
                .when(c.between("A", "Z"), within(65, 26)).otherwise(c)
            )

        return _with(_digest(key, kind, turn, other), lambda stream: F.array_join(
            F.transform(F.split(half, ""), lambda c, i: shifted(c, i, stream)), ""
        ))

    cut = F.floor(F.length(text) / 2).cast("int")
    halves = _feistel(F.substring(text, F.lit(1), cut), F.substring(text, cut + 1, F.length(text)), mix)
    return _with(halves, lambda h: F.concat(h["left"], h["right"]))


def permute_number(number: Column, rows: int, columns: int, key: str, kind: str) -> Column:
    """A keyed permutation of the whole numbers from 0 to rows * columns - 1."""
    sizes = (rows, columns)

    def mix(half: Column, other: Column, turn: Column, side: int) -> Column:
        step = _number(F.substring(_digest(key, kind, turn, other), 1, 14))
        return (half + step) % sizes[side]

    number = number.cast("long")
    return _with(_feistel(F.floor(number / columns), number % columns, mix), lambda h: h["left"] * columns + h["right"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refill(shape: Column, filling: Column) -> Column:
    """`shape` with its letters and digits replaced, in order, by the characters of `filling`."""
    def fill(c: Column, i: Column, made: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(shape, F.lit(1), i), "[^0-9A-Za-z]", ""))
        return F.when(c.rlike("[^0-9A-Za-z]"), c).otherwise(F.substring(made, before + 1, F.lit(1)))

    return _with(filling, lambda made: F.array_join(F.transform(F.split(shape, ""), lambda c, i: fill(c, i, made)), ""))


def luhn_sum(digits: Column) -> Column:
    """The sum of a number's digits in which every second one from the right counts double."""
    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
        )), F.lit(0), lambda total, d: total + d,
    )


def iban_remainder(text: Column) -> Column:
    """An account number's remainder by 97, with letters read as 10 to 35; 1 if it is valid."""
    moved = F.concat(F.substring(text, F.lit(5), F.length(text)), F.substring(text, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda r, c: F.when(
        c.between("0", "9"), (r * 10 + F.ascii(c) - 48) % 97
    ).otherwise((r * 100 + F.ascii(c) - 55) % 97))


def _card(value: Column, key: str) -> Column:
    """The first digit stays, the check digit is made right again."""
    digits = _digits(value)
    body = F.concat(
        F.substring(digits, 1, 1), permute_text(F.substring(digits, F.lit(2), F.length(digits) - 2), key, "card")
    )
    made = _with(body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
    return F.when(luhn_sum(digits) % 10 == 0, _refill(value, made)).otherwise(value)


def _iban(value: Column, key: str) -> Column:
    compact = F.replace(value, F.lit(" "), F.lit(""))
    country = F.substring(compact, 1, 2)
    made = _with(permute_text(F.substring(compact, F.lit(5), F.length(compact)), key, "iban"), lambda account: F.concat(
        country, F.lpad((98 - iban_remainder(F.concat(country, F.lit("00"), account))).cast("string"), 2, "0"), account
    ))
    return F.when(iban_remainder(compact) == 1, _refill(value, made)).otherwise(value)


def _ssn(value: Column, key: str) -> Column:
    """Areas are 001 to 899 without 666; groups and serials don't consist of zeros."""
    area, group, serial = (F.substring(value, *at).cast("int") for at in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    index = (area - 1 - (area > 666).cast("int")) * F.lit(99 * 9999).cast("long") + (group - 1) * 9999 + serial - 1
    made = _with(permute_number(index, 898, 99 * 9999, key, "ssn"), lambda n: F.format_string(
        "%03d-%02d-%04d", _with(F.floor(n / (99 * 9999)) + 1, lambda a: a + (a > 665).cast("int")),
        F.floor(n / 9999) % 99 + 1, n % 9999 + 1,
    ))
    return F.when(valid, made).otherwise(value)


def _ipv4(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    made = permute_number(F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p), 65536, 65536, key, "ipv4")
    octets = _with(made, lambda n: F.concat_ws(".", *[(F.shiftright(n, s) % 256).cast("string") for s in (24, 16, 8, 0)]))
    return F.when(F.forall(parts, lambda p: p < 256), octets).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The calling code stays, with a (0) behind it; the other digits change alike in every spelling."""
    code = F.regexp_extract(value, rf"^\+(?:{CALLING_CODE})(?:[ .-]?\(0\))?", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    made = F.concat(code, _refill(rest, permute_text(_digits(rest), key, "phone")))
    return F.when(F.length(_digits(value)).between(8, 15), made).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """A day of the same span of 36,525 days, counted from 1900-01-01."""
    first = F.lit("1900-01-01").cast("date")
    iso, dots, day_first, month_first = (
        F.try_to_timestamp(value, F.lit(form)).cast("date") for form in ("yyyy-M-d", "d.M.yyyy", "d/M/yyyy", "M/d/yyyy")
    )
    since = F.datediff(F.coalesce(iso, dots, day_first, month_first), first)
    moved = _with(since, lambda n: n - F.pmod(n, F.lit(36525)) + permute_number(F.pmod(n, F.lit(36525)), 75, 487, key, "date"))
    made = _with(F.date_add(first, moved.cast("int")), lambda day: (
        F.when(value.contains("-"), F.date_format(day, "yyyy-MM-dd")).when(value.contains("."), F.date_format(day, "dd.MM.yyyy"))
        .when(day_first.isNotNull(), F.date_format(day, "dd/MM/yyyy")).otherwise(F.date_format(day, "MM/dd/yyyy"))
    ))
    return F.coalesce(made, value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of PATTERN; a value that isn't valid for its kind stays."""
    address = F.regexp_extract(value, r"^(.*)\.", 1)
    return (
        F.when(value.contains("@"), F.concat(permute_text(address, key, "email"), F.substring(value, F.length(address) + 1, F.length(value))))
        .when(value.rlike("^[A-Z]"), _iban(value, key))
        .when(value.rlike(f"^(?:{CARD})$"), _card(value, key))
        .when(value.rlike(f"^(?:{SSN})$"), _ssn(value, key))
        .when(value.rlike(f"^(?:{IPV4})$"), _ipv4(value, key))
        .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
        .otherwise(_phone(value, key))
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """`docs` with personal data in `text_col` replaced, and n_replaced: how many values were.

    Covered are card numbers (with a right check digit), account numbers (IBAN, with right check
    digits), social security numbers, telephone numbers, IPv4 addresses, dates and email
    addresses. Each is moved by a Feistel permutation under `key` within its own format: digits
    stay digits, check digits are right again, dates are dates, separators stay. Equal values get
    equal pseudonyms in all documents, different values of a format different ones (but for dates
    with slashes, which are written day or month first). Cards, accounts and telephone numbers count as
    equal however they are spaced, telephone numbers also with or without their calling code. A number that isn't valid stays as it is.
    Where telephone numbers of one country differ in length, a short number right behind one can't be
    told from its last digits and is taken as part of it.

    A null text stays null with n_replaced 0. All rows and other columns are kept; n_replaced
    replaces a column of that name. Whoever knows the key can undo the pseudonyms, and it is part
    of the query plan, so keep both it and the plans private.
    """
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))
    marked = docs.withColumn("__found", F.when(text.rlike("[0-9@]"), found))
    made = marked.withColumn("__made", F.transform("__found", lambda v: pseudonym(v, key)))
    between = F.split(text, PATTERN, -1)
    joined = F.array_join(F.zip_with(between, F.col("__made"), lambda b, v: F.concat(b, F.coalesce(v, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("__found", "__made", lambda a, b: a != b), lambda x: x))
    return made.withColumns({
        text_col: F.when(F.size("__found") > 0, joined).otherwise(text),
        "n_replaced": F.coalesce(F.when(F.size("__found") > 0, changed), F.lit(0)),
    }).drop("__found", "__made")
