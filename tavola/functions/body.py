"""Reading fields of a JSON request body with JavaScript's notion of truth.

Request bodies arrive as raw JSON text.  They are parsed once into a
VARIANT, which keeps each value's JSON type, so a field can be told apart
as absent, JSON null, empty string, ``0``, ``false`` or a real value --
distinctions that ``from_json`` with a fixed schema would lose.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tavola.functions.text import WHITESPACE

_NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"
# ``$`` would also match before a final line break.
DIGITS = r"^[0-9]+\z"
SIGNED_DIGITS = r"^-?[0-9]+\z"


def parse_body(body: Column) -> Column:
    """The body as a VARIANT, or null when it is not one JSON object.

    The parser ignores what follows a value.  So the body is parsed as a list's element and as an
    object's field; no text can follow it that goes on both.  An object that repeats a key is refused.
    """
    looks_like_object = body.rlike(r"^[ \t\n\r]*\{")
    listed = F.when(looks_like_object, F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))))
    in_field = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    # The element of no list is null, so each form is parsed just once.
    element = F.variant_get(listed, "$[0]", "variant")
    return F.when(in_field.isNotNull(), element)


def body_is_ok(body: Column, parsed: Column | None = None) -> Column:
    """True when the body is null, empty or a well-formed JSON object.

    ``parsed`` is its ``parse_body``, if that is at hand.
    """
    blank = body.isNull() | (F.trim(body) == "")
    return blank | (parse_body(body) if parsed is None else parsed).isNotNull()


def body_keys(body: Column) -> Column:
    """Sorted top-level keys of an object body; empty when there is none."""
    keys = F.json_object_keys(F.to_json(parse_body(body)))
    return F.coalesce(F.array_sort(keys), F.array().cast("array<string>"))


def field(v: Column, key: str) -> Column:
    """The value under ``key`` as a VARIANT; SQL null when the key is absent."""
    return F.variant_get(v, f"$.{key}", "variant")


def vtype(x: Column) -> Column:
    """JSON type name of a VARIANT value (``BIGINT``, ``STRING``, ``VOID`` ...)."""
    return F.schema_of_variant(x)


def is_present(x: Column) -> Column:
    return x.isNotNull()


def is_string(x: Column) -> Column:
    return F.coalesce(vtype(x) == "STRING", F.lit(False))


def is_number(x: Column) -> Column:
    return F.coalesce(vtype(x).rlike(_NUMERIC_TYPES), F.lit(False))


def is_bool(x: Column) -> Column:
    return F.coalesce(vtype(x) == "BOOLEAN", F.lit(False))


def is_array(x: Column) -> Column:
    return F.coalesce(vtype(x).startswith("ARRAY"), F.lit(False))


def raw_text(x: Column) -> Column:
    """The value's text: a string as is, a number or boolean in JSON form."""
    return F.try_variant_get(x, "$", "string")


def text(x: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(is_string(x), raw_text(x))


def is_missing(x: Column) -> Column:
    """JavaScript falsiness: absent, null, ``""``, ``0`` or ``false``.

    The string ``"0"`` is a non-empty string, so it counts as given.
    """
    empty_string = is_string(x) & (raw_text(x) == "")
    false = is_bool(x) & (raw_text(x) == "false")
    zero = is_number(x) & (F.try_variant_get(x, "$", "double") == 0)
    return (x.isNull() | F.is_variant_null(x) | empty_string | false | zero)


def is_true(x: Column) -> Column:
    """True only for the JSON boolean ``true``."""
    return F.coalesce(is_bool(x) & (raw_text(x) == "true"), F.lit(False))


def whole_number(x: Column, string_pattern: str = DIGITS, type_: str = "bigint") -> Column:
    """The value as a whole number, else null.

    A JSON number counts when it has no fractional part; a string counts
    when it matches ``string_pattern`` (digits only by default).  Values
    outside the target integer type give null.
    """
    d = F.try_variant_get(x, "$", "double")
    from_number = F.when(is_number(x) & (d == F.floor(d)),
                         F.coalesce(F.try_variant_get(x, "$", type_),
                                    F.lit(None).cast(type_)))
    s = raw_text(x)
    from_string = F.when(is_string(x) & s.rlike(string_pattern), s.try_cast(type_))
    return F.coalesce(from_number, from_string)


def whole_number_text(s: Column, string_pattern: str = DIGITS, type_: str = "bigint") -> Column:
    """A text value (for example a path segment) as a whole number, else null."""
    return F.when(s.rlike(string_pattern), s.try_cast(type_))


# The longest leading decimal number of a text, as JavaScript's parseFloat
# reads it: optional leading white space, sign, digits with an optional
# point, optional exponent.
_LEADING_NUMBER = "^" + WHITESPACE + r"*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"


def lenient_price(x: Column):
    """Parse a price leniently; returns ``(price, state)``.

    ``state`` is ``'ok'``, ``'invalid'`` (null, not text or number, or no
    numeric prefix) or ``'overflow'`` (beyond DECIMAL(10,2)).  The price is
    the leading number rounded half away from zero to cents:
    ``'12.5abc'`` gives 12.50, ``'3,50'`` 3.00, ``'1e3'`` 1000.00.
    """
    s = F.when(is_string(x) | is_number(x), raw_text(x))
    prefix = F.regexp_extract(s, _LEADING_NUMBER, 1)
    has_prefix = F.coalesce(prefix != "", F.lit(False))
    wide = F.when(has_prefix, prefix.try_cast("decimal(38,20)"))
    rounded = F.round(wide, 2)
    fits = wide.isNotNull() & (F.abs(rounded) < F.lit(100000000))
    price = F.when(fits, rounded.cast("decimal(10,2)"))
    state = (F.when(~has_prefix, F.lit("invalid"))
             .when(fits, F.lit("ok"))
             .otherwise(F.lit("overflow")))
    return price, state


_TIME = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?\z"


def strict_time(s: Column) -> Column:
    """``H:mm`` or ``H:mm:ss`` within a day, returned as ``HH:mm:ss``; else null."""
    ok = s.rlike(_TIME)
    hh = F.lpad(F.regexp_extract(s, _TIME, 1), 2, "0")
    mm = F.regexp_extract(s, _TIME, 2)
    ss = F.regexp_extract(s, _TIME, 4)
    return F.when(ok, F.concat_ws(":", hh, mm, F.when(ss == "", F.lit("00")).otherwise(ss)))


def strict_date(s: Column) -> Column:
    """A real calendar date written ``yyyy-MM-dd``; else null."""
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(s, "yyyy-MM-dd"))
