"""Replace personal data in texts by pseudonyms of the same format.

Numbers and dates are permuted within their format by a keyed Feistel network, so that equal
values have equal pseudonyms in all documents, different values different ones, and nobody
without the key can go back. Only values that pass their check are replaced: card numbers
their check digit (which the pseudonym has too), dates the calendar, addresses their range.
Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.config import table_path
from zonecast.llm.columns import let, unused_name
from zonecast.llm.spans import matches_and_gaps

ROUNDS = 8
FIRST_DAY, DAYS = "1900-01-01", (250, 292)
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])",
    "abroad": r"(?<![\w+])(?:\+[1-9]\d{0,2}[ ./-]?(?:\(0\) ?|\()?\d(?:\)? ?[./-]?\d){6,11}"
              r"|0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})|0[1-9]\d{1,3}[ /]\d{6,8})(?![\w-])",
    "card": r"(?<![\w.-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|3\d{3}[ -]\d{6}[ -]\d{5})(?![\w-])",
    "ssn": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])",
    "date": r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?:(?![\w/-])|(?=T\d\d:))",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
}
# Groups that repeat without a bound are possessive: others take stack for every repeat. Each
# alternative is tried only where its first sign can stand.
ANY = r"(?=[\w.%+(-])(?:" + "|".join(
    PATTERNS[kind] for kind in ("card", "email", "phone", "abroad", "ssn", "date", "address")) + ")"


def _drawn(key: str, kind: str, value: Column, turn: Column, size: int) -> Column:
    """A whole number below ``size`` that depends on the key and the value."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn, value), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size


def permuted(key: str, kind: str, left: Column, right: Column, sizes: tuple[int, int]) -> Column:
    """Struct (l, r): a keyed permutation of all pairs below ``sizes``."""
    def turned(halves: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        return F.struct(
            F.when(even, (halves["l"] + _drawn(key, kind, halves["r"], turn, sizes[0])) % sizes[0])
            .otherwise(halves["l"]).alias("l"),
            F.when(even, halves["r"])
            .otherwise((halves["r"] + _drawn(key, kind, halves["l"], turn, sizes[1])) % sizes[1]).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turned)


def permuted_digits(key: str, kind: str, digits: Column, lengths: range) -> Column:
    """Digits of one of the given lengths, permuted among all strings of that length."""
    out = F.lit(None).cast("string")
    for n in lengths:
        a, b = n // 2, n - n // 2
        halves = permuted(key, f"{kind}{n}", F.substring(digits, 1, a), F.substring(digits, a + 1, b), (10**a, 10**b))
        joined = let(halves, lambda h: F.concat(
            F.lpad(h["l"].cast("string"), a, "0"), F.lpad(h["r"].cast("string"), b, "0")))
        out = F.when(F.length(digits) == n, joined).otherwise(out)
    return out


def _check_sum(digits: Column, last_counts_once: bool) -> Column:
    """Luhn sum of digits, from the right; every second digit counts double."""
    signs = F.split(F.reverse(digits), "")
    values = F.transform(signs, lambda c, k: F.when(
        k % 2 == (1 if last_counts_once else 0), (c.cast("int") * 2).cast("int") - 9 * (c.cast("int") > 4).cast("int"))
        .otherwise(c.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v)


def in_layout(layout: Column, digits: Column) -> Column:
    """The signs of ``layout`` with its digits replaced, in order, by others."""
    parts = F.split(layout, r"(?<=\d)|(?=\d)")
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(parts, start, lambda done, part: F.when(
        part.rlike(r"^\d$"), F.struct(F.concat(done["text"], F.substring(digits, done["next"], F.lit(1))).alias("text"),
                                      (done["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(done["text"], part).alias("text"), done["next"].alias("next"))))["text"]


def _card(key: str, match: Column, digits: Column) -> Column:
    payload = permuted_digits(key, "card", F.substring(digits, F.lit(1), F.length(digits) - 1), range(12, 19))
    whole = let(payload, lambda p: F.concat(p, ((10 - _check_sum(p, False) % 10) % 10).cast("string")))
    return F.when(_check_sum(digits, True) % 10 == 0, in_layout(match, whole))


def _ssn(key: str, match: Column, digits: Column) -> Column:
    """Numbers whose area, group and serial are all in use, permuted among themselves."""
    area, group, serial = (F.substring(digits, at, n).cast("long") for at, n in ((1, 3), (4, 2), (6, 4)))
    rank = area - 1 - (area > 666).cast("int")
    moved = permuted(key, "ssn", rank * 99 + group - 1, serial - 1, (898 * 99, 9999))
    return in_layout(match, let(moved, lambda h: let(F.floor(h["l"] / 99) + 1, lambda a: F.concat(
        F.lpad((a + (a >= 666).cast("int")).cast("string"), 3, "0"),
        F.lpad((h["l"] % 99 + 1).cast("string"), 2, "0"), F.lpad((h["r"] + 1).cast("string"), 4, "0")))))


def _date(key: str, match: Column) -> Column:
    """A date in the format of ``match``; equal dates have equal pseudonyms in all formats.

    Days up to the 12th and later ones are permuted apart, by repeating the permutation of all
    days until it meets the same part again. So 25/12/1990 stays a date that only
    day/month/year can mean.
    """
    first = F.lit(FIRST_DAY).cast("date")
    early = lambda day: F.dayofmonth(F.date_add(first, day.cast("int"))) <= 12
    moved = lambda day: let(permuted(key, "date", F.floor(day / DAYS[1]), day % DAYS[1], DAYS), lambda h: h["l"] * DAYS[1] + h["r"])
    walked = lambda day: F.aggregate(F.sequence(F.lit(1), F.lit(100)), moved(day), lambda at, _: F.when(
        early(at) == early(day), at).otherwise(moved(at)))
    form = (F.when(match.rlike(r"^\d{4}-"), "yyyy-MM-dd").when(match.rlike(r"^\d\d\."), "dd.MM.yyyy")
            .when(match.rlike(r"^(?:1[3-9]|[23]\d)/"), "dd/MM/yyyy").otherwise("MM/dd/yyyy"))
    day = F.datediff(F.try_to_timestamp(match, form).cast("date"), first).cast("long")
    return let(day, lambda d: F.when(d.between(0, DAYS[0] * DAYS[1] - 1), F.call_function(
        "date_format", F.date_add(first, walked(d).cast("int")), form)))


def _address(key: str, match: Column) -> Column:
    parts = F.transform(F.split(match, r"\."), lambda p: p.cast("int"))
    moved = let(parts, lambda p: let(
        permuted(key, "address", p[0] * 256 + p[1], p[2] * 256 + p[3], (65536, 65536)),
        lambda h: F.concat_ws(".", F.floor(h["l"] / 256), h["l"] % 256, F.floor(h["r"] / 256), h["r"] % 256)))
    return F.when(F.forall(parts, lambda p: p < 256), moved)


def pseudonym(key: str, match: Column) -> Column:
    """The pseudonym of one match; null if it fails its check."""
    digits = F.regexp_replace(match, r"\D", "")
    whole = lambda kind: match.rlike("^" + PATTERNS[kind] + "$")
    name = F.concat(F.lit("user-"), F.substring(F.sha2(F.concat(F.lit(key + "|email|"), F.lower(match)), 256), 1, 16),
                    F.lit("@example.invalid"))
    last_ten = F.substring(digits, F.length(digits) - 9, F.lit(10))
    phone = F.concat(F.substring(digits, F.lit(1), F.length(digits) - 10), permuted_digits(key, "phone", last_ten, range(10, 11)))
    kept = F.when(match.startswith("+"), 2).otherwise(1)
    abroad = F.concat(F.substring(digits, F.lit(1), kept), let(
        F.substring(digits, kept + 1, F.length(digits)), lambda rest: permuted_digits(key, "abroad", rest, range(6, 15))))
    return (F.when(F.contains(match, F.lit("@")), name)
            .when(whole("card"), _card(key, match, digits))
            .when(whole("phone"), in_layout(match, phone))
            .when(whole("abroad"), in_layout(match, abroad))
            .when(whole("ssn"), _ssn(key, match, digits))
            .when(whole("date"), _date(key, match))
            .when(whole("address"), _address(key, match)))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = "n_replaced") -> DataFrame:
    """``docs`` with pseudonyms for e-mail addresses, phone, card and social security numbers,
    dates and internet addresses in the texts.

    E-mail addresses, which have no fixed format, become keyed digests. Texts without such data
    stay as they are; null stays null. Repeated rows are kept, and an empty table gives an empty
    one. ``count_col`` counts the replaced values, in place of a column of that name.
    """
    found, gaps = matches_and_gaps(F.col(text_col), ANY)
    changed = F.transform(found, lambda match: F.struct(match.alias("old"), pseudonym(key, match).alias("new")))
    private = unused_name(docs, "private")
    rows = docs.withColumn(private, F.when(F.size(found) > 0, changed))
    text = F.array_join(F.zip_with(gaps, private, lambda gap, m: F.concat(
        gap, F.coalesce(m["new"], m["old"], F.lit("")))), "")
    count = F.coalesce(F.size(F.filter(private, lambda m: m["new"].isNotNull())), F.lit(0)).cast("long")
    replaced = F.when(F.col(private).isNotNull(), text).otherwise(F.col(text_col))
    return rows.select(*[replaced.alias(c) if c == text_col else F.col(c) for c in docs.columns if c != count_col],
                       *([count.alias(count_col)] if count_col else []))


def pseudonymous_documents(spark: SparkSession, data_dir: str, key: str = "change this key") -> DataFrame:
    """All documents without personal data."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pseudonymise(docs.select("doc_id", "text"), key)
