"""Bank transactions: JSON payloads into typed rows, and back to JSON.

A payload is a JSON object ``{"client": string, "amount": int, "time": ISO}``.
The account is the record key; ``client`` is informational.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.rows import fail_on_reason, parse_once
from tidemark.functions.time import iso_millis

# Reasons a transaction record is quarantined, in the order they are tested.
INVALID_JSON = "invalid_json"
MISSING_AMOUNT = "missing_amount"
MISSING_TIME = "missing_time"
BAD_TIME = "bad_time"

# Accepted time text: seconds precision, optional 1-9 fraction digits, then Z.
# (``\z`` ends the text; ``$`` would also accept a trailing line break.)
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"
# A numeric string: optional sign, digits with an optional fraction, optional exponent.
NUMERIC_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def parse_transactions(df: DataFrame, strict: bool = False) -> DataFrame:
    """Type the records of a transaction log.

    Adds ``status`` (``skipped`` for a null key or value, ``rejected`` or
    ``accepted``), ``reason`` (first failing test for a rejected record),
    ``account`` (the key), ``client`` (when a JSON string), ``amount`` (coerced)
    and ``time`` (cut to whole milliseconds, not floored).  Other columns are
    kept.

    The payload is parsed into a variant; fields are read with typed
    ``try_variant_get`` calls.  A field holds a JSON string exactly when its
    JSON text starts with a quote.  The parser ignores text after a document, so
    a payload counts only if it is also valid inside an object and inside an
    array.  An object that names a field twice is ambiguous and rejected.  With ``strict``, the first unreadable
    record fails the job instead of being quarantined.
    """
    inside = F.expr("""try_parse_json(concat('{"v":', value, '}'))""")
    parsed = df.withColumn("_doc", F.when(F.expr("try_parse_json(concat('[', value, ']'))").isNotNull(), inside))
    parsed = parsed.withColumns(
        {
            # A parsable document whose text opens with a brace is an object.
            "_is_object": F.coalesce(
                F.col("_doc").isNotNull() & F.col("value").rlike(r"^[ \t\n\r]*\{"), F.lit(False)
            ),
            "_amount_field": F.expr("try_variant_get(_doc, '$.v.amount')"),
            "_time_field": F.expr("try_variant_get(_doc, '$.v.time')"),
            "_client_field": F.expr("try_variant_get(_doc, '$.v.client')"),
        }
    )

    def is_text(field: str):
        return F.to_json(F.col(field)).startswith('"')

    time_text = F.when(is_text("_time_field"), F.expr("try_variant_get(_time_field, '$', 'string')"))
    parsed = parsed.withColumn("_time_text", time_text)
    good_time = F.col("_time_text").rlike(TIME_PATTERN)
    fraction = F.rpad(F.coalesce(F.regexp_extract("_time_text", r"\.(\d+)Z\z", 1), F.lit("")), 3, "0")
    millis_text = F.concat(F.substring("_time_text", 1, 19), F.lit("."), F.substring(fraction, 1, 3), F.lit("Z"))
    time = F.try_to_timestamp(millis_text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    parsed = parsed.withColumn("_time", F.when(good_time, time))
    skipped = F.col("key").isNull() | F.col("value").isNull()
    reason = (
        F.when(skipped, F.lit(None).cast("string"))
        .when(~F.col("_is_object"), F.lit(INVALID_JSON))
        .when(F.col("_amount_field").isNull(), F.lit(MISSING_AMOUNT))
        .when(F.col("_time_field").isNull(), F.lit(MISSING_TIME))
        .when(F.col("_time").isNull(), F.lit(BAD_TIME))
    )
    # Numbers, booleans and integer strings convert directly; of other numeric
    # strings, the digits before the point count; anything else is 0.
    # Surrounding spaces and control characters (U+0000 to U+0020) are trimmed.
    amount_text = F.regexp_replace(
        F.expr("try_variant_get(_amount_field, '$', 'string')"), r"^[\x00-\x20]+|[\x00-\x20]+\z", ""
    )
    parsed = parsed.withColumn("_amount_text", amount_text)
    amount = F.coalesce(
        F.expr("try_variant_get(_amount_field, '$', 'bigint')"),
        F.when(
            is_text("_amount_field") & F.col("_amount_text").rlike(NUMERIC_TEXT),
            F.when(F.col("_amount_text").rlike("[eE]"), F.expr("try_cast(try_cast(_amount_text as double) as bigint)"))
            .otherwise(F.expr("try_cast(regexp_extract(_amount_text, '^([+-]?[0-9]*)', 1) as bigint)")),
        ),
        F.lit(0),
    ).cast("bigint")
    client = F.when(is_text("_client_field"), F.expr("try_variant_get(_client_field, '$', 'string')"))
    status = F.when(skipped, F.lit("skipped")).when(reason.isNotNull(), F.lit("rejected")).otherwise(F.lit("accepted"))
    out = parsed.withColumns(
        {
            "status": status,
            "reason": reason,
            "account": F.col("key"),
            "client": client,
            "amount": F.when(status == "accepted", amount),
            "time": F.when(status == "accepted", F.col("_time")),
        }
    )
    out = out.drop("_doc", "_is_object", "_amount_field", "_time_field", "_client_field", "_time_text", "_time", "_amount_text")
    if strict:
        out = fail_on_reason(out)
    return parse_once(out)


def transaction_json(account: Column, amount: Column, time: Column) -> Column:
    """``{"client":"A","amount":N,"time":"T"}`` without spaces, in that order."""
    return F.to_json(F.struct(account.alias("client"), amount.alias("amount"), iso_millis(time).alias("time")))


def balance_json(count: Column, balance: Column, time: Column) -> Column:
    """``{"count":C,"balance":B,"time":"T"}`` without spaces, in that order."""
    return F.to_json(F.struct(count.alias("count"), balance.alias("balance"), iso_millis(time).alias("time")))
