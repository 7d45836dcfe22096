"""Column expressions for cleaning staging text.

Every function here returns a ``Column`` built from Spark's built-in
functions, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The literal text that landed files use for a missing value.
NULL_TOKEN = "?"
# Volumes are 64-bit integers; a larger total is given as this one.
LARGEST_VOLUME = 2**63 - 1

# An optional sign, digits, then optionally a point and more digits.
# ``\z`` anchors at the very end, so a trailing newline does not match.
_INTEGER_TEXT = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"
# A plain decimal number with optional surrounding white space.
_DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token(c: Column | str, token: str = NULL_TOKEN) -> Column:
    """NULL when the field is exactly ``token``, else the field unchanged."""
    return F.nullif(_col(c), F.lit(token))


def strip_quotes(c: Column | str) -> Column:
    """Remove every double-quote character, interior ones included."""
    return F.regexp_replace(_col(c), '"', "")


def lenient_bigint(c: Column | str) -> Column:
    """Read integer text leniently: ``12.50`` gives 12, anything else NULL.

    Accepts an optional sign, digits and an optional fraction, which is
    truncated. Spaces, exponents, hex and empty text give NULL, as does a
    value too large for a 64-bit integer.
    """
    # No match extracts '', which the cast turns into NULL.
    return F.regexp_extract(_col(c), _INTEGER_TEXT, 1).try_cast("bigint")


def dot_volume(c: Column | str) -> Column:
    """5G-side volume: drop one trailing ``.00`` and read as an integer."""
    return lenient_bigint(F.regexp_replace(_col(c), r"\.00\z", ""))


def comma_volume(c: Column | str) -> Column:
    """Legacy slot volume: drop every ``,00``, read as an integer, NULL as 0.

    The pattern is unanchored, so ``1,000`` reads as 10 and ``12,50`` as 0.
    """
    return F.coalesce(lenient_bigint(F.replace(_col(c), F.lit(",00"), F.lit(""))), F.lit(0).cast("bigint"))


def lenient_float(c: Column | str) -> Column:
    """Decimal text to a 32-bit float; NULL for ``5,41``, ``N/A`` and the like."""
    return F.regexp_extract(_col(c), _DECIMAL_TEXT, 1).try_cast("float")


def volume_sum(c: Column | str) -> Column:
    """Total of a group's volumes; NULL where none is set.

    A total that leaves the 64-bit range is given as ``LARGEST_VOLUME``, so
    one absurd reading can't stop a job.
    """
    c = _col(c)
    return F.coalesce(F.try_sum(c), F.when(F.count(c) > 0, F.lit(LARGEST_VOLUME)))


def volume_add(a: Column, b: Column) -> Column:
    """``a + b`` by the rule of :func:`volume_sum`; NULL if either is."""
    return F.when(a.isNotNull() & b.isNotNull(), F.coalesce(F.try_add(a, b), F.lit(LARGEST_VOLUME)))


def sum_slots(prefix: str, slots: int = 50) -> Column:
    """Row-wise sum of :func:`comma_volume` over ``prefix0`` .. ``prefix{slots-1}``,
    held in the 64-bit range like :func:`volume_sum`.

    One higher-order ``aggregate`` over the slot array keeps the expression
    small; fifty separate terms per direction compile into methods too
    large for the JIT and run several times slower.
    """
    values = ", ".join(f"`{prefix}{i}`" for i in range(slots))
    # The same rule as comma_volume, written as SQL so the plan is built in one call.
    slot = f"coalesce(try_cast(regexp_extract(replace(v, ',00', ''), r'{_INTEGER_TEXT}', 1) AS BIGINT), 0L)"
    added = f"coalesce(try_add(total, {slot}), {LARGEST_VOLUME}L)"
    return F.expr(f"aggregate(array({values}), 0L, (total, v) -> {added})")


def record_key(date: Column | str, imsi: Column | str) -> Column:
    """``date_imsi``; NULL parts are skipped, so a NULL IMSI gives the date."""
    return F.concat_ws("_", _col(date), _col(imsi))


def decode_payload(c: Column | str) -> Column:
    """Message bytes to text, replacing invalid UTF-8 sequences."""
    return F.make_valid_utf8(_col(c).cast("string"))


def wilaya_from_postal(c: Column | str) -> Column:
    """First two characters of a postal code; shorter codes are kept whole."""
    return F.substring(_col(c), 1, 2)


def parse_compact_timestamp(c: Column | str) -> Column:
    """``yyyyMMddHHmmss`` text to a timestamp without time zone; any other text gives NULL."""
    parts = F.regexp_extract(_col(c), r"^[0-9]{14}\z", 0)
    spaced = F.regexp_replace(parts, r"^(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6")
    return spaced.try_cast("timestamp_ntz")


def parse_usage_time(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp without time zone; any other text gives NULL."""
    text = F.regexp_extract(_col(c), r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z", 0)
    return text.try_cast("timestamp_ntz")


def usage_day(c: Column | str) -> Column:
    """The day, ``yyyy-MM-dd``, of a 5G-side usage time in either of its two forms; else NULL.

    The forms are ``yyyy-MM-dd HH:mm:ss`` and ``dd/MM/yyyy HH:mm``.
    """
    slashed = F.regexp_extract(_col(c), r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z", 0)
    turned = F.regexp_replace(slashed, r"^(..)/(..)/(....) (.*)$", "$3-$2-$1 $4:00")
    return F.coalesce(parse_usage_time(c), parse_usage_time(turned)).cast("date").cast("string")


def first_slot_day(prefix: str, slots: int = 50) -> Column:
    """The day, ``yyyy-MM-dd``, of the earliest readable ``yyyyMMddHHmmss`` time in the slots; else NULL."""
    values = ", ".join(f"`{prefix}{i}`" for i in range(slots))
    spaced = "regexp_replace(t, '^(....)(..)(..)(..)(..)(..)$', '$1-$2-$3 $4:$5:$6')"
    readable = rf"length(t) = 14 AND t RLIKE r'^[0-9]{{14}}\z' AND try_cast({spaced} AS timestamp_ntz) IS NOT NULL"
    first = F.expr(f"array_min(filter(array({values}), t -> {readable}))")
    return F.regexp_replace(first, r"^(....)(..)(..).*$", "$1-$2-$3")


def parse_usage_hour(c: Column | str) -> Column:
    """The hour of a usage time, by the rule of :func:`parse_usage_time`."""
    hour = F.concat(F.substring(_col(c), 1, 13), F.lit(":00:00"))
    return F.when(parse_usage_time(c).isNotNull(), hour.try_cast("timestamp_ntz"))


def nulls_last_key(*cols: Column | str) -> Column:
    """A struct that orders like ``cols`` ascending with NULLs after values.

    Spark orders NULL first inside structs, so each field is preceded by
    its own is-NULL flag. ``min`` of this struct picks the wanted row.
    """
    fields = []
    for i, c in enumerate(cols):
        c = _col(c)
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append(c.alias(f"v{i}"))
    return F.struct(*fields)


def key_field(key: Column | str, i: int) -> Column:
    """The ``i``-th value carried by a :func:`nulls_last_key` struct."""
    return _col(key).getField(f"v{i}")
