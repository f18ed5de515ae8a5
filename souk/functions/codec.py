"""The order event's JSON message value: encode for publishing, decode on receipt.

Decoding parses each value as a VARIANT, which keeps JSON numbers as exact
decimals (so 75.00000000100001 rounds to 75.00, not through a double) and
tells an absent field, a JSON null, a string and a number apart.

A message is rejected as ``malformed`` when its bytes are not valid UTF-8 or
do not hold one JSON object, and as ``bad_price`` when ``total_price`` is
present but null or not a number (a string holding a number is accepted; an
absent price counts as 0).  Rejected rows keep their position but no decoded
fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.schemas import MONEY

EVENT_FIELDS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                "item_count", "total_price", "total_freight"]
DECODED_FIELDS = EVENT_FIELDS
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Stands behind a message's text while it is parsed; no message holds it.
_END = "souk:end-of-message"
# Variant types that are JSON numbers.
_NUMBER_TYPE = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"


def encode_events(events: DataFrame) -> DataFrame:
    """(order_id, value): each event as one JSON object with its seven fields.

    Decimals are written as JSON numbers with their exact digits and the
    purchase time as ``yyyy-MM-dd HH:mm:ss`` text.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in EVENT_FIELDS]),
                      {"timestampNTZFormat": TIMESTAMP_TEXT, "ignoreNullFields": "false"})
    return events.select("order_id", value.alias("value"))


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _money(v: Column, name: str) -> tuple[Column, Column, Column]:
    """(present, usable, value) for a money field: number or numeric string, to the cent."""
    field = _field(v, name)
    kind = F.schema_of_variant(field)
    text = F.try_variant_get(v, f"$.{name}", "string")
    usable_kind = kind.rlike(_NUMBER_TYPE) | (kind == F.lit("STRING"))
    # Casting the exact text rounds half away from zero to 2 places.
    value = F.when(usable_kind, text.try_cast(MONEY))
    return field.isNotNull(), value.isNotNull(), value


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode message values into typed event fields plus ``rejected`` and ``reason``.

    ``keep`` names message columns carried through (default: partition and offset).
    """
    keep = keep if keep is not None else ["msg_partition", "msg_offset"]
    raw = F.col("value")
    valid_text = F.is_valid_utf8(raw)
    text = F.when(valid_text, raw.cast("string"))
    # The parser ignores what follows a complete value.  As the first of two
    # array elements, a value must end where the marker's comma stands.
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    parsed = F.try_variant_get(pair, "$[0]", "variant")
    is_object = (F.schema_of_variant(parsed).startswith("OBJECT")
                 & (F.try_variant_get(pair, "$[1]", "string") == _END))
    v = F.col("_v")
    price_present, price_ok, price = _money(v, "total_price")
    _, _, freight = _money(v, "total_freight")
    ts_text = F.try_variant_get(v, "$.order_purchase_timestamp", "string")
    ts = F.when(ts_text.rlike(_TIMESTAMP_PATTERN), ts_text.try_cast("timestamp_ntz"))
    staged = messages.select(*keep, "value", F.when(is_object, parsed).alias("_v"))
    reason = (F.when(v.isNull(), F.lit("malformed"))
              .when(price_present & ~price_ok, F.lit("bad_price")))
    decoded = staged.select(
        *keep, "value",
        F.try_variant_get(v, "$.order_id", "string").alias("order_id"),
        F.try_variant_get(v, "$.customer_id", "string").alias("customer_id"),
        F.try_variant_get(v, "$.order_status", "string").alias("order_status"),
        ts.alias("order_purchase_timestamp"),
        F.try_variant_get(v, "$.item_count", "bigint").alias("item_count"),
        F.when(price_present, price).otherwise(F.lit(0).cast(MONEY)).alias("total_price"),
        freight.alias("total_freight"),
        reason.alias("reason"))
    rejected = F.col("reason").isNotNull()
    return decoded.select(
        *keep, "value",
        *[F.when(~rejected, F.col(c)).alias(c) for c in DECODED_FIELDS],
        rejected.alias("rejected"), "reason")


def decoded_events(messages: DataFrame) -> DataFrame:
    """The event_json_decode table: one row per message with fields and ``rejected``."""
    d = decode_messages(messages)
    return d.select("msg_partition", "msg_offset", *DECODED_FIELDS, "rejected")


def accepted(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decoded fields of the messages that are not rejected."""
    d = decode_messages(messages, keep)
    return d.where(~F.col("rejected")).drop("rejected", "reason", "value")


def rejects(messages: DataFrame) -> DataFrame:
    """Rejected messages with their value as received and the reason."""
    d = decode_messages(messages)
    return d.where(F.col("rejected")).select("msg_partition", "msg_offset", "value", "reason")
