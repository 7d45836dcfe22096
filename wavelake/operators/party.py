"""Customer (party) rows from the extract and from subscription events.

Events are JSON documents on the ``customer-subscription`` topic. Each is
turned into one party-shaped row; messages without a usable customer id
are set apart as rejects. For every other id the message with the
greatest (offset, partition) is the current one, and it replaces all rows
of that id whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelake.functions import decode_payload, wilaya_from_postal
from wavelake.operators.keyed import precombine, upsert
from wavelake.operators.lookups import bounded_broadcast
from wavelake.operators.sequence import range_ordered, with_next, with_previous
from wavelake.schemas import PARTY_COLUMNS

# The event fields read, all as strings: a JSON number keeps its text, and a
# JSON null, a missing key or a non-object on the path gives NULL.
EVENT_JSON_SCHEMA = (
    "`event-type` string, "
    "customer struct<id: string, `first-name`: string, `last-name`: string, "
    "`legal-address`: struct<city: string, `postal-code`: string>, `segmentation-category`: string>, "
    "subscription struct<msisdn: string, `offer-id`: string, `activation-date`: string>"
)

PARTY_FIELDS = ["first_name", "last_name", "city", "wilaya", "msisdn", "segmentation_category"]
EVENT_ORDER = ["offset", "partition"]


def party_projection(extract: DataFrame) -> DataFrame:
    """The seven party columns of the customer extract, renamed.

    ``province`` becomes ``wilaya`` and ``contact_phone`` becomes
    ``msisdn``. Nothing is trimmed, recased or deduplicated.
    """
    return extract.select(
        "Id",
        "first_name",
        "last_name",
        "city",
        F.col("province").alias("wilaya"),
        F.col("contact_phone").alias("msisdn"),
        "segmentation_category",
    )


def event_document(value: Column) -> Column:
    """The message value parsed once as an event document."""
    return F.from_json(decode_payload(value), EVENT_JSON_SCHEMA, {"mode": "PERMISSIVE"})


def extract_party_fields(document: Column) -> list[Column]:
    """The seven party columns pulled from a parsed event document.

    ``wilaya`` is the first two characters of the postal code; missing or
    malformed fields give NULL.
    """
    customer = document.getField("customer")
    address = customer.getField("legal-address")
    return [
        customer.getField("id").alias("Id"),
        customer.getField("first-name").alias("first_name"),
        customer.getField("last-name").alias("last_name"),
        address.getField("city").alias("city"),
        wilaya_from_postal(address.getField("postal-code")).alias("wilaya"),
        document.getField("subscription").getField("msisdn").alias("msisdn"),
        customer.getField("segmentation-category").alias("segmentation_category"),
    ]


def parse_party_events(events: DataFrame, keep_text: bool = False) -> DataFrame:
    """One party-shaped row per message, with its partition, offset and time.

    Each value is decoded and parsed once; unreadable messages give
    all-NULL fields. With ``keep_text`` the decoded value is kept as
    ``text``, for setting rejects apart from the same parse.
    """
    text = decode_payload(F.col("value"))
    doc = events.select("partition", "offset", "timestamp", text.alias("text"))
    doc = doc.select("*", F.from_json(F.col("text"), EVENT_JSON_SCHEMA, {"mode": "PERMISSIVE"}).alias("_doc"))
    extra = ["text"] if keep_text else []
    return doc.select("partition", "offset", "timestamp", *extract_party_fields(F.col("_doc")), *extra)


def _usable_id() -> Column:
    return F.coalesce(F.col("Id") != "", F.lit(False))


def accepted_events(parsed: DataFrame) -> DataFrame:
    """Parsed messages that carry a customer id; a space-padded id counts."""
    return parsed.filter(_usable_id())


def rejected(parsed: DataFrame) -> DataFrame:
    """Parsed messages (with ``text``) whose customer id is NULL or empty."""
    return parsed.filter(~_usable_id()).select("partition", "offset", "timestamp", "text")


def party_event_rejects(events: DataFrame) -> DataFrame:
    """Messages with a NULL or empty customer id, with their decoded text."""
    return rejected(parse_party_events(events, keep_text=True))


def precombine_party_events(parsed: DataFrame) -> DataFrame:
    """The latest accepted message per customer id, by (offset, partition)."""
    latest = precombine(accepted_events(parsed), ["Id"], EVENT_ORDER)
    return latest.select("Id", "partition", "offset", *PARTY_FIELDS)


def terminated_customers(events: DataFrame) -> DataFrame:
    """Ids whose latest accepted message ends their subscription."""
    ended = event_document(F.col("value")).getField("event-type") == "TERMINATE"
    fields = events.select("partition", "offset", ended.alias("ended"),
                           event_document(F.col("value")).getField("customer").getField("id").alias("Id"))
    return precombine(accepted_events(fields), ["Id"], EVENT_ORDER).filter("ended").select("Id")


def digits_code(c: Column) -> Column:
    """A code of one or two digits, padded to two; else NULL."""
    return F.when(c.rlike(r"^[0-9]{1,2}\z"), F.lpad(c, 2, "0"))


def bare(c: Column | str) -> Column:
    """Text in lower case without white space around it."""
    return F.lower(F.trim(c, F.lit(" \t\n\x0b\f\r\u00a0")))


def wilaya_codes_by_name(cell_site: DataFrame) -> DataFrame:
    """The code of each wilaya name in the cell catalogue; a name with different codes has none."""
    named = cell_site.select(bare("wilaya").alias("name"), digits_code(bare("code_wilaya")).alias("code"))
    codes = named.filter("name <> '' AND code IS NOT NULL").groupBy("name").agg(
        F.min("code").alias("named_code"), F.max("code").alias("other"))
    return codes.filter("named_code = other").select("name", "named_code")


def party_wilaya_codes(extract: DataFrame, events: DataFrame, cell_site: DataFrame) -> DataFrame:
    """The two-digit wilaya code of every current party row, or NULL where none is certain.

    A row set by a message takes it from the postal code, which has five
    digits, or four if a leading zero was lost. A row of the extract has a
    code or a name, whose code the cell catalogue tells.
    """
    postal = event_document(F.col("value")).getField("customer").getField("legal-address").getField("postal-code")
    fields = events.select("partition", "offset", "value", bare(postal).alias("postal"))
    parsed = fields.select("partition", "offset", "postal", *extract_party_fields(event_document(F.col("value"))))
    full = F.when(F.col("postal").rlike(r"^[0-9]{4,5}\z"), F.lpad("postal", 5, "0"))
    changes = accepted_events(parsed).select(
        "Id", "wilaya", F.substring(full, 1, 2).alias("code"), F.lit(None).cast("string").alias("name"), *EVENT_ORDER)
    given = party_projection(extract).select("Id", "wilaya", bare("wilaya").alias("name"))
    base = given.select("Id", "wilaya", digits_code(F.col("name")).alias("code"), "name")
    names = bounded_broadcast(wilaya_codes_by_name(cell_site))
    return upsert(base, changes, ["Id"], EVENT_ORDER).join(names, "name", "left").select(
        "Id", "wilaya", F.coalesce("code", "named_code").alias("wilaya_code"))


def parse_subscriptions(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The subscription in each message that names a phone number, with the message's columns to ``keep``."""
    fields = events.select("partition", "offset", *keep, event_document(F.col("value")).alias("_doc"))
    subscription = F.col("_doc.subscription")
    return fields.select(
        subscription.getField("msisdn").alias("msisdn"),
        F.col("_doc.customer.id").alias("Id"),
        subscription.getField("offer-id").alias("offer_id"),
        subscription.getField("activation-date").alias("activation_date"),
        F.col("_doc").getField("event-type").alias("event_type"),
        *EVENT_ORDER, *keep,
    ).filter("msisdn <> ''")


def apply_party_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Party rows with the latest change per id applied.

    ``changes`` are accepted parsed messages, possibly already precombined
    per batch; the greatest (offset, partition) per id wins overall.
    """
    return upsert(base.select(*PARTY_COLUMNS), changes.select(*PARTY_COLUMNS, *EVENT_ORDER), ["Id"], EVENT_ORDER)


def party_current_state(extract: DataFrame, events: DataFrame) -> DataFrame:
    """Bootstrap rows overlaid with the latest accepted change per id."""
    return apply_party_changes(party_projection(extract), accepted_events(parse_party_events(events)))


def party_change_history(parsed: DataFrame, parts: int | None = None) -> DataFrame:
    """Versioned customer attributes, one row per effective change.

    Per id, in (offset, partition) order, a message whose six fields equal
    (NULL-safe) those of the one before it changes nothing and is dropped.
    ``valid_to`` is the next kept message's time, so it can precede
    ``valid_from`` when producer times run late. Messages are range-
    partitioned by id and offset, so one very active customer is spread
    over many tasks; the session must have a checkpoint directory.
    """
    order = ["offset", "partition"]
    ranged = range_ordered(accepted_events(parsed), "Id", order, parts)
    with_prev = with_previous(ranged, "Id", order, PARTY_FIELDS)
    same = F.col("prev_exists")
    for c in PARTY_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col("prev_" + c))
    kept = with_prev.filter(~same).select(*ranged.columns)
    versions = with_next(kept, "Id", order, ["timestamp"])
    return versions.select(
        "Id",
        "partition",
        "offset",
        *PARTY_FIELDS,
        F.col("timestamp").alias("valid_from"),
        F.col("next_timestamp").alias("valid_to"),
        (~F.col("next_exists")).alias("is_current"),
    )
