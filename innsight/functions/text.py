"""Text, number and image-list expressions as native Spark ``Column``s.

All helpers here run inside whole-stage code generation; none calls Python
per row. Java regular expressions with ``(?U)`` give Unicode whitespace
classes, so a no-break space counts as whitespace the way it does for
Python's ``str.strip``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Property types recognised in a hotel title, in precedence order: when a
# title contains several, the one listed last wins ("Palm Villas" contains
# both "Villa" and "Villas" and is a "Villas").
PROPERTY_TYPES = ["Villa", "Villas", "Guesthouse", "Homestay", "Bungalows", "Resort"]

# The image host path every gallery image must contain to be kept.
DEFAULT_IMAGE_PREFIX = "https://img.stay.test/xdata/images/hotel/"

_EDGE_SPACE = r"(?U)\A\s+|\s+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace (newlines, NBSP, CR)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def try_cast(c: Column, type_: str) -> Column:
    """``try_cast``: NULL instead of an error for text that is not a number."""
    return c.try_cast(type_)


def to_count(c: Column | str) -> Column:
    """A room count from option text: missing, empty or non-numeric gives 0."""
    return F.coalesce(try_cast(clean_text(c), "int"), F.lit(0))


def strip_query(url: Column | str) -> Column:
    """Text before the first '?'; a '#' fragment survives only without a query."""
    return F.substring_index(_col(url), "?", 1)


def localize_link(url: Column | str, locale: str = "en-gb") -> Column:
    """Replace every '.html' with '.<locale>.html' (applying twice doubles it)."""
    return F.replace(_col(url), F.lit(".html"), F.lit(f".{locale}.html"))


def url_param(url: Column | str, key: str) -> Column:
    """First value of a query parameter, NULL when absent or the URL is invalid."""
    return F.try_parse_url(_col(url), F.lit("QUERY"), F.lit(key))


def price_digits(text: Column | str, type_: str = "int") -> Column:
    """All digits joined: 'US$1,234.50' gives 123450."""
    digits = F.regexp_replace(_col(text), "[^0-9]", "")
    return try_cast(F.nullif(digits, F.lit("")), type_)


def price_first_run(text: Column | str, type_: str = "bigint") -> Column:
    """The first run of digits: 'US$1,234.50' gives 1."""
    run = F.regexp_extract(_col(text), "([0-9]+)", 1)
    return try_cast(F.nullif(run, F.lit("")), type_)


def price_decimal(text: Column | str) -> Column:
    """Digits and dots kept, read as DECIMAL(12,2): 'US$1,234.50' gives 1234.50."""
    kept = F.regexp_replace(_col(text), "[^0-9.]", "")
    return try_cast(F.nullif(kept, F.lit("")), "decimal(12,2)")


def parse_price(text: Column | str, mode: str = "digits") -> Column:
    """Price text read the way one of the collectors read it."""
    if mode == "digits":
        return price_digits(text)
    if mode == "first_run":
        return price_first_run(text, "int")
    if mode == "decimal":
        return price_decimal(text)
    raise ValueError(f"unknown price mode: {mode}")


def max_guests(text: Column | str) -> Column:
    """Largest integer after the last ':' ('Only for 9: 2 - 4' gives 4)."""
    tail = F.substring_index(_col(text), ":", -1)
    numbers = F.regexp_extract_all(tail, F.lit(r"([0-9]+)"), 1)
    return F.array_max(F.transform(numbers, lambda n: try_cast(n, "int")))


def header_nights(text: Column | str) -> Column:
    """First integer of a table header such as 'Price for 3 nights'."""
    return price_first_run(text, "int")


MIN_STAY_PHRASE = "is a minimum length of stay of"


def alert_nights(text: Column | str) -> Column:
    """Nights demanded by an alert: its second-last space-separated token."""
    c = _col(text)
    token = F.try_element_at(F.split(c, " "), F.lit(-2))
    return F.when(c.contains(MIN_STAY_PHRASE), try_cast(token, "int"))


def review_count(text: Column | str) -> Column:
    """Second-last whitespace token without commas ('Superb 1,204 reviews')."""
    tokens = F.split(clean_text(text), r"(?U)\s+")
    token = F.when(F.size(tokens) >= 2, F.try_element_at(tokens, F.lit(-2)))
    return try_cast(F.replace(token, F.lit(","), F.lit("")), "int")


def split_address(address: Column | str) -> Column:
    """Struct (street, city, country) from a ', '-separated address.

    With three or more parts the last is the country and the one before it
    the city less its first word when it has several (a postcode is
    assumed). Fewer parts give three empty strings; NULL gives NULLs.
    """
    a = _col(address)
    parts = F.split(a, ", ")
    n = F.size(parts)
    city_part = F.try_element_at(parts, F.lit(-2))
    city = F.regexp_replace(city_part, "^[^ ]* ", "")
    street = F.array_join(F.slice(parts, F.lit(1), n - 2), ", ")
    ok = n >= 3
    empty = F.lit("")
    return F.when(a.isNull(), F.struct(F.lit(None).cast("string").alias("street"),
                                       F.lit(None).cast("string").alias("city"),
                                       F.lit(None).cast("string").alias("country"))) \
        .otherwise(F.struct(
            F.when(ok, street).otherwise(empty).alias("street"),
            F.when(ok, city).otherwise(empty).alias("city"),
            F.when(ok, F.try_element_at(parts, F.lit(-1))).otherwise(empty).alias("country"),
        ))


def capitalize(c: Column) -> Column:
    """First letter upper case, every other letter lower case."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def property_type(title: Column | str, breadcrumb: Column | str) -> Column:
    """Type named in the title, else 'All <type>' from the breadcrumb, else 'Hotel'."""
    t = _col(title)
    rest = F.regexp_extract(_col(breadcrumb), r"All\s+(.+)", 1)
    from_crumb = F.when(F.coalesce(rest, F.lit("")) != "", capitalize(rest)).otherwise(F.lit("Hotel"))
    result = from_crumb
    for word in PROPERTY_TYPES:  # later words take precedence, so they wrap outermost
        result = F.when(t.contains(word), F.lit(word)).otherwise(result)
    return result


def title_names_type(title: Column | str) -> Column:
    """True when the title contains one of the recognised property types."""
    t = _col(title)
    cond = F.lit(False)
    for word in PROPERTY_TYPES:
        cond = cond | F.coalesce(t.contains(word), F.lit(False))
    return cond


def normalize_images(urls: Column | str, variant: str,
                     image_prefix: str = DEFAULT_IMAGE_PREFIX) -> Column:
    """Image URL list of one extraction variant, size marker normalized.

    ``gallery`` keeps URLs containing the image host prefix and turns
    'max300' and 'max1024x768' into 'max500'; ``thumbs_grid`` turns 'max300'
    into 'max500'; ``thumbs`` leaves URLs as they are.
    """
    u = _col(urls)
    if variant == "gallery":
        kept = F.filter(u, lambda x: x.contains(image_prefix))
        return F.transform(kept, lambda x: F.replace(F.replace(x, F.lit("max300"), F.lit("max500")),
                                                     F.lit("max1024x768"), F.lit("max500")))
    if variant == "thumbs_grid":
        return F.transform(u, lambda x: F.replace(x, F.lit("max300"), F.lit("max500")))
    if variant == "thumbs":
        return u
    raise ValueError(f"unknown image variant: {variant}")
