"""Text helpers shared by the readers, the registry jobs and the map."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Review counts sit in trailing parentheses of the rating text: "4.92 (118)".
REVIEW_COUNT_PATTERN = r"\((\d+)\)\z"

# Prefix of the text whose base64 form is the key of a listing detail lookup.
LOOKUP_KEY_PREFIX = "StayListing:"


def blank_to_null(c: Column) -> Column:
    """Null for null or the empty string, the value otherwise."""
    return F.when(c != F.lit(""), c)


def is_blank(c: Column) -> Column:
    """True for null or the empty string."""
    return c.isNull() | (c == F.lit(""))


def review_count(rating_text: Column) -> Column:
    """Digits in the trailing parentheses of a rating text, as a long.

    '4.92 (118)' gives 118; 'New', '4.9 (1,204)', '(12) stays' and null give null.
    """
    return F.regexp_extract(rating_text, REVIEW_COUNT_PATTERN, 1).try_cast("bigint")


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Unlike ``initcap`` a run ends at any non-letter, so "O'NEIL-ROE 1ST" becomes
    "O'Neil-Roe 1St". Non-letters are kept as they are.
    """
    pieces = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), F.lit(1))
    cased = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^\p{L}"),
            F.concat(F.upper(p.substr(F.lit(1), F.lit(1))), F.lower(p.substr(F.lit(2), F.length(p)))),
        ).otherwise(p),
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def double_text(c: Column) -> Column:
    """A double as the shortest decimal text that reads back to the same value.

    Spark prints values from 1e7 upward and below 1e-3 in scientific form
    ("1.0E7", "5.0E-4"); those are rewritten in plain positional form so a
    coordinate or amount never shows an exponent.
    """
    raw = c.cast("string")
    # "-1.25E-5": the digits without their point follow as many zeros as E says, less one.
    part = lambda i: F.regexp_extract(raw, r"^(-?)([0-9])\.([0-9]+)E-([0-9]+)$", i)
    digits = F.concat(part(2), F.regexp_replace(part(3), "^0$", ""))
    small = F.concat(part(1), F.lit("0."), F.repeat(F.lit("0"), part(4).try_cast("int") - 1), digits)
    plain = F.regexp_replace(
        F.regexp_replace(raw.try_cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    a = F.abs(c)
    return (
        F.when(c.isNull(), None)
        .when(raw.contains("E-"), small)
        .when(raw.contains("E") & (a < F.lit(1e16)), plain)
        .otherwise(raw)
    )


def percent_encode(c: Column) -> Column:
    """RFC 3986 percent-encoding of the UTF-8 bytes, keeping A-Z a-z 0-9 - . _ ~.

    ``url_encode`` follows HTML form encoding (space as '+', '*' kept, '~'
    escaped); the three replacements turn that into the unreserved-set form.
    """
    form = F.url_encode(c)
    return F.replace(
        F.replace(F.replace(form, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")),
        F.lit("%7E"),
        F.lit("~"),
    )


def lookup_key(listing_id: Column) -> Column:
    """Base64 of the ASCII bytes of 'StayListing:' followed by the id, on one line."""
    encoded = F.base64(F.encode(F.concat(F.lit(LOOKUP_KEY_PREFIX), listing_id), "US-ASCII"))
    return F.regexp_replace(encoded, r"[\r\n]", "")


def norm_address_part(c: Column) -> Column:
    """Outer spaces removed and upper-cased: the forgiving form of an address part."""
    return F.upper(F.trim(c))
