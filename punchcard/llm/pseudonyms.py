"""Format-preserving pseudonyms for personal data in texts.

Validated numbers and dates are replaced by other values of the same format: a
keyed Feistel network permutes the values of each format, so equal values get
equal pseudonyms in every document and records stay linked, while nobody
without the key can go back.  E-mail addresses, which have no fixed set of
values, get a keyed digest as their name.  Everything is built from Spark SQL
functions, one document per row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
IPV4 = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = (r"(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)"
         r"|(?<![\d+])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)")
CARD = r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d]|[.-]\d)"
#: Card numbers as they are usually written: solid, in groups of four, or in groups of 4, 6 and 4 or 5.
USUAL_CARD = r"^(?:\d{13,19}|(?:\d{4}[ -]){3}\d{1,4}|(?:\d{4}[ -]){4}\d{3}|\d{4}[ -]\d{6}[ -]\d{4,5})[ -]?$"
OTHERS = "|".join((EMAIL, IPV4, DATE, SOCIAL, PHONE))
#: Numbers in a row, up to a value of another kind: a card may stand between a count and an expiry date.
NUMBERS = (r"(?<![\d.-])(?=\d(?:[ -]?\d){12})\d++(?!\.\d)"
           rf"(?:[ -](?!{OTHERS})\d++(?!\.\d))*+")
ANY = f"{OTHERS}|{NUMBERS}"

FIRST_DAY = "1800-01-01"
#: The days of 400 years, after which the calendar repeats, as a product of two numbers.
DAYS = (189, 773)
ROUNDS = 8
NO_SOCIAL = "^(?:000|666|9)|-00-|-0000$"


def _digest(key: str | Column, *parts: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), *[p.cast("string") for p in parts]), 256)


def permute_pair(left: Column, right: Column, left_size: Column, right_size: Column, key: str | Column, kind: str) -> Column:
    """Keyed permutation of the pairs ``0 <= left < left_size``, ``0 <= right < right_size``.

    A Feistel network that changes the two halves in turn, each by a keyed
    digest of the other; sizes may differ and need not be powers of two.
    """
    def mix(value: Column, other: Column, size: Column, i: Column) -> Column:
        added = F.conv(F.substring(_digest(key, F.lit(kind), i, other), 1, 15), 16, 10).cast("long")
        return (value + added % size) % size

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda a, i: F.struct(
        F.when(i % 2 == 1, mix(a["left"], a["right"], left_size, i)).otherwise(a["left"]).alias("left"),
        F.when(i % 2 == 0, mix(a["right"], a["left"], right_size, i)).otherwise(a["right"]).alias("right")))


def permute_digits(digits: Column, key: str | Column, kind: str) -> Column:
    """Keyed permutation of the digit strings of each length from 2 to 36."""
    n = F.length(digits)
    left_n = F.floor(n / 2).cast("int")
    power = lambda exponent: F.rpad(F.lit("1"), exponent + 1, "0").cast("long")
    both = permute_pair(F.substring(digits, F.lit(1), left_n).cast("long"),
                        F.substring(digits, left_n + 1, n).cast("long"),
                        power(left_n), power(n - left_n), key, kind)
    return F.aggregate(F.array(both), F.lit(""), lambda _, b: F.concat(
        F.lpad(b["left"].cast("string"), left_n, "0"), F.lpad(b["right"].cast("string"), n - left_n, "0")))


def luhn_sum(digits: Column) -> Column:
    """Sum of a card number's digits, every second from the right doubled and reduced."""
    reversed_digits = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    weighed = F.transform(reversed_digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(weighed, F.lit(0), lambda a, d: a + d)


def _is_card(text: Column) -> Column:
    digits = F.regexp_replace(text, r"\D", "")
    return F.length(digits).between(13, 19) & (luhn_sum(digits) % 10 == 0)


def _part_cards(numbers: Column) -> Column:
    """Numbers in a row, cut so that every card number is a part of its own; joining the parts gives the row.

    From each number on, the shortest valid card in a usual grouping counts; what
    is left over is searched for cards in other groupings.
    """
    def mark(groups: Column) -> Column:
        def step(a: Column, i: Column) -> Column:
            windows = F.transform(F.sequence(F.lit(1), F.lit(5)), lambda n: F.struct(
                n.alias("n"), F.array_join(F.slice(groups, i, n), "").alias("text")))
            card = F.get(F.filter(windows, lambda w: w["text"].rlike(USUAL_CARD) & _is_card(w["text"])), F.lit(0))
            return F.when(i < a["next"], a).otherwise(F.aggregate(
                F.array(card), a, lambda b, c: F.struct(
                    F.concat(b["out"], F.coalesce(F.concat(F.lit("|"), c["text"], F.lit("|")), F.get(groups, i - 1))).alias("out"),
                    (i + F.coalesce(c["n"], F.lit(1))).alias("next"))))

        return F.aggregate(F.sequence(F.lit(1), F.size(groups)), F.struct(F.lit("").alias("out"), F.lit(1).alias("next")),
                           step, lambda a: a["out"])

    marked = F.get(F.transform(F.array(F.split(numbers, r"(?<=[ -])")), mark), F.lit(0))
    return F.split(F.regexp_replace(marked, CARD, "|$0|"), r"\|")


def _fill(template: Column, digits: Column) -> Column:
    """The template with its digits replaced in order."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    return F.aggregate(
        F.split(template, ""), start,
        lambda a, c: F.struct(
            F.concat(a["out"], F.when(c.rlike(r"^\d$"), F.substring(digits, a["at"], F.lit(1))).otherwise(c)).alias("out"),
            (a["at"] + F.when(c.rlike(r"^\d$"), 1).otherwise(0)).alias("at")),
        lambda a: a["out"])


def _permute_social(found: Column, key: Column) -> Column:
    """A valid social security number for a valid one.

    A number that comes out invalid is permuted on until it is valid, which keeps
    different numbers apart.  A ninth of all numbers is invalid, so 40 steps are plenty.
    """
    def step(number: Column) -> Column:
        return _fill(number, permute_digits(F.regexp_replace(number, r"\D", ""), key, "social"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(40)), step(found), lambda a, _: F.when(a.rlike(NO_SOCIAL), step(a)).otherwise(a))


def _pseudonym(found: Column, key: Column) -> Column:
    """The pseudonym of one match, or the match itself if it is no valid value."""
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    digits = F.regexp_replace(found, r"\D", "")

    email = F.concat(F.lit("u"), F.substring(_digest(key, F.lit("email"), F.lower(found)), 1, 16), F.lit("@example.org"))

    octets = F.transform(F.split(found, r"\."), lambda x: x.try_cast("int"))
    pair = permute_pair(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], F.lit(65536), F.lit(65536), key, "ip")
    address = F.aggregate(F.array(pair), F.lit(""), lambda _, p: F.concat_ws(
        ".", F.floor(p["left"] / 256), p["left"] % 256, F.floor(p["right"] / 256), p["right"] % 256))

    day = F.date_diff(F.try_to_timestamp(found, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date"))
    place = permute_pair(F.floor(day / DAYS[1]), day % DAYS[1], F.lit(DAYS[0]), F.lit(DAYS[1]), key, "date")
    date = F.aggregate(F.array(place), F.lit(""), lambda _, p: F.date_format(
        F.date_add(F.lit(FIRST_DAY).cast("date"), (p["left"] * DAYS[1] + p["right"]).cast("int")), "yyyy-MM-dd"))

    body = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    card = F.aggregate(F.array(body), F.lit(""), lambda _, b: _fill(
        found, F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string"))))

    # A country code stays, so the number still belongs to a real numbering plan.
    national = F.greatest(F.length(digits) - 10, F.lit(0))
    phone = _fill(found, F.concat(F.substring(digits, F.lit(1), national), permute_digits(
        F.substring(digits, national + 1, F.lit(10)), key, "phone")))

    return (F.when(whole(EMAIL), email)
            .when(whole(IPV4), F.when(F.forall(octets, lambda x: x < 256), address).otherwise(found))
            .when(whole(DATE), F.when(day.between(0, DAYS[0] * DAYS[1] - 1), date).otherwise(found))
            .when(whole(SOCIAL), F.when(~found.rlike(NO_SOCIAL), _permute_social(found, key)).otherwise(found))
            .when(whole(PHONE), phone)
            .when(_is_card(found), card)
            .otherwise(found))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in the ``text`` of every document.

    Replaced are e-mail addresses, IPv4 addresses, ISO dates from 1800 to 2199,
    social security numbers, phone numbers and card numbers; numbers that fail
    their format's own check (an octet over 255, a wrong check digit, the 30th
    of February) are no personal data and stay.  Returns the columns of
    ``docs``, with ``n_chars`` counting the new text if there is such a column,
    and ``n_pseudonyms`` (which replaces an input column of that name).  A null
    text stays null and has none.  Equal rows are treated alike and all returned.
    The key must not be empty.  It reaches the tasks as a value of a one-row table, so
    query plans and event logs don't show it.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    secret = docs.sparkSession.sql("SELECT secret FROM VALUES (:key) AS given(secret)", {"key": key}).scalar()
    own = [c for c in docs.columns if c != "n_pseudonyms"]
    found = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in own]).alias("doc"),
        # The first test is cheap and spares most texts the search itself.
        F.when(F.col("text").rlike("[0-9@]") & F.col("text").rlike(ANY),
               F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("found"), secret.alias("secret"))
    parted = found.select("doc", "secret", F.transform("found", lambda x: F.when(
        x.rlike(f"^{NUMBERS}$"), _part_cards(x)).otherwise(F.array(x))).alias("found"))
    replaced = parted.select("doc", "found", F.when(F.col("found").isNotNull(), F.transform(
        "found", lambda parts: F.transform(parts, lambda x: _pseudonym(x, F.col("secret"))))).alias("put"))
    text = F.when(F.col("put").isNull(), F.col("doc.text")).otherwise(F.array_join(F.zip_with(
        F.split("doc.text", ANY, -1), "put", lambda between, put: F.concat(
            between, F.coalesce(F.array_join(put, ""), F.lit("")))), ""))
    changed = F.coalesce(F.size(F.filter(F.arrays_zip(
        F.flatten("found").alias("found"), F.flatten("put").alias("put")), lambda x: x["found"] != x["put"])), F.lit(0))
    out = replaced.select("doc", text.alias("text"), F.greatest(changed, F.lit(0)).cast("long").alias("n_pseudonyms"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return out.select(*[(new[c] if c in new else F.col("doc")[c]).alias(c) for c in own], "n_pseudonyms")
