"""Convert between stream records and typed events. Bad records never raise, and large inputs parse without a shuffle."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.functions import payloads
from cartsignal.functions.times import HOUR, timestamp_literal, period_start
from cartsignal.schemas import EVENT_TYPES
from cartsignal.sources.frames import repartition_if_small

ACCEPTED = "accepted"
BAD_ENCODING = "bad_encoding"

RAW_EVENT_FIELDS = (
    "event_id",
    "event_type",
    "product_id",
    "user_id",
    "session_id",
    "client_timestamp",
)
_REQUIRED_FIELDS = ("event_id", "event_type", "session_id", "client_timestamp")
_ID_FIELDS = ("event_id", "product_id", "user_id", "session_id")

_PROCESSED_FIELD_READERS = {
    "event_id": payloads.token_id,
    "event_type": payloads.token_id,
    "user_id": payloads.token_id,
    "session_id": payloads.token_id,
    "product_id": payloads.token_id,
    "price": payloads.token_number,
    "device_type": payloads.token_id,
    "processing_id": payloads.token_id,
    "client_timestamp": payloads.token_timestamp,
    "event_timestamp": payloads.token_timestamp,
    "server_timestamp": payloads.token_timestamp,
}
PROCESSED_EVENT_FIELDS = tuple(_PROCESSED_FIELD_READERS)


def decode_payloads(records: DataFrame) -> DataFrame:
    """Add the decoded payload of each raw record as ``body``; null if ``data`` is not base64-encoded UTF-8."""
    return records.withColumn(
        "body", payloads.prevent_inlining(payloads.decode_base64(F.col("data")))
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Add the event fields of each raw record and ``reject_reason``, which is null for a valid event."""
    body, tokens = F.col("body"), F.col("_tokens")
    tokenised = payloads.with_json_tokens(
        decode_payloads(repartition_if_small(records)),
        "_tokens",
        body,
        RAW_EVENT_FIELDS,
    )
    parsed_fields = F.struct(
        *[payloads.token_id(tokens[name]).alias(name) for name in _ID_FIELDS],
        payloads.parse_string_token(tokens["event_type"]).alias("event_type"),
        payloads.parse_client_timestamp_token(tokens["client_timestamp"]).alias(
            "client_timestamp"
        ),
    )
    event = F.col("_event")
    reject_reason = (
        F.when(body.isNull(), BAD_ENCODING)
        .when(
            tokens.isNull(),
            F.when(payloads.is_json_value(body), "not_object").otherwise("bad_json"),
        )
        .when(
            F.greatest(*[tokens[name].isNull() for name in _REQUIRED_FIELDS]),
            "missing_field",
        )
        .when(
            F.greatest(
                *[
                    tokens[name].isNotNull() & event[name].isNull()
                    for name in _ID_FIELDS
                ]
            ),
            "bad_type",
        )
        .when(
            event["event_type"].isNull() | ~event["event_type"].isin(*EVENT_TYPES),
            "bad_event_type",
        )
        .when(event["client_timestamp"].isNull(), "bad_timestamp")
    )
    return tokenised.withColumn(
        "_event", payloads.prevent_inlining(parsed_fields)
    ).select(
        *records.columns,
        reject_reason.alias("reject_reason"),
        *[event[name].alias(name) for name in RAW_EVENT_FIELDS],
    )


def get_valid_events(records: DataFrame) -> DataFrame:
    """Return the raw records that pass validation, with their parsed event fields. Events are not deduplicated."""
    return (
        validate_records(records)
        .filter(F.col("reject_reason").isNull())
        .drop("reject_reason")
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw records that :func:`get_valid_events` rejects, each with its first failed validation rule."""
    return (
        validate_records(records)
        .filter(F.col("reject_reason").isNotNull())
        .drop(*RAW_EVENT_FIELDS)
    )


def count_hourly_outcomes(records: DataFrame) -> DataFrame:
    """Count raw records by arrival hour and validation outcome (accepted, or the reject reason)."""
    counts = (
        validate_records(records)
        .groupBy(
            period_start("arrival_timestamp", HOUR).alias("hour_start"),
            F.coalesce("reject_reason", F.lit(ACCEPTED)).alias("outcome"),
        )
        .agg(F.count("*").alias("n_records"))
    )
    hourly_total = F.sum("n_records").over(Window.partitionBy("hour_start"))
    return counts.withColumn("share_of_hour", F.col("n_records") / hourly_total)


def enrich_events(
    events: DataFrame, now: datetime | None = None, processing_id: Column | None = None
) -> DataFrame:
    """Add a processing ID and server timestamp, and use the client timestamp as the event time."""
    return events.withColumns(
        {
            "processing_id": F.uuid() if processing_id is None else processing_id,
            "server_timestamp": (
                F.current_timestamp() if now is None else timestamp_literal(now)
            ),
            "event_timestamp": F.col("client_timestamp"),
        }
    )


def to_records(events: DataFrame) -> DataFrame:
    """Serialise events as stream records: all columns as UTF-8 JSON, keyed by session."""
    return events.select(
        F.col("session_id").alias("partition_key"),
        payloads.to_json_bytes(events.columns).alias("data"),
    )


def parse_events(
    records: DataFrame, fields: Sequence[str] = PROCESSED_EVENT_FIELDS
) -> DataFrame:
    """Parse the given event fields of processed records into typed columns and add an ``is_parsed`` flag.

    A missing or malformed field is set to null without affecting the other fields.
    """
    tokens = F.col("_tokens")
    tokenised = payloads.with_json_tokens(
        repartition_if_small(records),
        "_tokens",
        payloads.decode_utf8(F.col("data")),
        fields,
    )
    return tokenised.select(
        *records.columns,
        tokens.isNotNull().alias("is_parsed"),
        F.inline(
            F.array(
                F.struct(
                    *[
                        _PROCESSED_FIELD_READERS[name](tokens[name]).alias(name)
                        for name in fields
                    ]
                )
            )
        ),
    )


def parse_complete_events(
    records: DataFrame,
    required: Sequence[str],
    optional: Sequence[str] = (),
    envelope: Sequence[str] = (),
) -> DataFrame:
    """Return the parsed fields and ``envelope`` columns, dropping processed records that lack a required field."""
    fields = [*required, *optional]
    return (
        parse_events(records, fields)
        .select(*fields, *envelope)
        .filter(all_not_null(required))
    )


def all_not_null(columns: Sequence[str]) -> Column:
    return F.least(F.lit(True), *[F.col(name).isNotNull() for name in columns])


def filter_events(events: DataFrame, event_type: str) -> DataFrame:
    return events.filter(F.col("event_type") == event_type)
