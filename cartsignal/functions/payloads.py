"""Strict decoding of record payloads: base64, UTF-8, JSON and ISO-8601. Invalid input returns null.

``from_json`` alone is not enough for validation: it ignores trailing text after the first value, and it
parses ``"7"`` and ``7`` as the same string. Prefixing every JSON string with a space before parsing solves
both problems. Each field is then returned as a *token*: the space-prefixed content for a string, or the JSON
text for any other value. Since a payload can no longer produce an unprefixed string, it cannot forge the end
marker appended to it, so finding the marker as the second element proves there was exactly one value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EPOCH_SECONDS = 9_999_999_999

_BASE64 = r"\A[A-Za-z0-9+/]*+={0,2}\z"
_INTEGER = r"\A-?\d+\z"

# Date-time formats as (local date-time pattern, optional zone pattern) pairs.
_CLIENT_DATE_TIME = (
    r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?",
    r"Z|[+-]\d\d:\d\d",
)
_ISO_DATE_TIME = (
    r"(?:\+\d)?\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?",
    r"Z|[+-]\d\d(?::?\d\d)?",
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def prevent_inlining(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every downstream filter on its column."""
    return F.explode(F.array(expr))


def decode_utf8(data: Column) -> Column:
    return F.try_validate_utf8(data.cast("string"))


def decode_base64(data: Column) -> Column:
    """Decode padded standard base64 to UTF-8 text, or return null if either encoding is invalid."""
    return F.when(
        (F.octet_length(data) % 4 == 0) & data.rlike(_BASE64),
        decode_utf8(F.unbase64(data)),
    )


def to_json_bytes(columns: Sequence[Column | str]) -> Column:
    """Serialize the columns as a UTF-8 JSON object, preserving nulls and microsecond precision."""
    return F.to_json(F.struct(*columns), LOSSLESS_JSON).cast("binary")


def with_json_tokens(
    df: DataFrame, output_col: str, text: Column, fields: Sequence[str]
) -> DataFrame:
    """Add a struct of tokens for the given top-level fields, or null unless the text is a single JSON object.

    Missing and JSON null fields have a null token. Duplicate keys take their last value.
    """
    fields_ddl = ", ".join(f"` {field}` string" for field in fields)
    parsed = _parse_with_end_marker(
        '{"end":true}', text, f"struct<{fields_ddl}, end boolean>"
    )
    items = F.col(output_col)["items"]
    is_object = (
        F.col(output_col)["malformed"].isNull()
        & F.get(items, 0).isNotNull()
        & F.get(items, 1)["end"]
    )
    tokens = F.struct(*[F.get(items, 0)[f" {field}"].alias(field) for field in fields])
    return df.withColumn(output_col, prevent_inlining(parsed)).withColumn(
        output_col, prevent_inlining(F.when(is_object, tokens))
    )


def is_json_value(text: Column) -> Column:
    """Check whether the text is exactly one strictly valid JSON value of any type."""
    return F.exists(
        F.array(_parse_with_end_marker('"end"', text, "string")),
        lambda parsed: parsed["malformed"].isNull()
        & F.get(parsed["items"], 1).eqNullSafe("end"),
    )


def parse_string_token(token: Column) -> Column:
    """Return the content of a JSON string token, or null for other types."""
    return F.when(token.startswith(" "), F.substr(token, F.lit(2)))


def token_id(token: Column) -> Column:
    """Parse a JSON string or integer token as a string ID."""
    return parse_string_token(token).when(token.rlike(_INTEGER), token)


def token_number(token: Column) -> Column:
    return F.when(~token.startswith(" "), token.try_cast("double"))


def token_timestamp(token: Column) -> Column:
    """Parse an extended or basic ISO-8601 date-time, truncated to microseconds. The zone defaults to UTC."""
    extended = F.regexp_replace(
        F.translate(token, ",", "."),
        r"(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)",
        "$1-$2-$3T$4:$5:",
    )
    normalized = F.regexp_replace(extended, r"(T\d\d:\d\d)(?!:\d):?", "$1:00")
    return F.coalesce(
        _parse_timestamp(token, *_ISO_DATE_TIME),
        _parse_timestamp(normalized, *_ISO_DATE_TIME),
    )


def parse_client_timestamp_token(token: Column) -> Column:
    """Parse a client timestamp: either integer epoch seconds or a date-time string that includes seconds."""
    epoch_seconds = F.when(token.rlike(_INTEGER), token.try_cast("long"))
    return F.when(
        token.startswith(" "), _parse_timestamp(token, *_CLIENT_DATE_TIME)
    ).when(
        epoch_seconds.between(0, MAX_EPOCH_SECONDS), F.timestamp_seconds(epoch_seconds)
    )


def _parse_timestamp(token: Column, local_pattern: str, zone_pattern: str) -> Column:
    with_zone = F.when(
        token.rlike(rf"\A {local_pattern}(?:{zone_pattern})\z"), token
    ).when(token.rlike(rf"\A {local_pattern}\z"), F.concat(token, F.lit("Z")))
    return F.ltrim(with_zone).try_cast("timestamp")


def _parse_with_end_marker(end_marker: str, text: Column, item_type: str) -> Column:
    # Convert escaped backslashes and quotes to Unicode escapes first, so every remaining quote delimits a string.
    for old, new in ((r"\\", r"\u005c"), (r"\"", r"\u0022"), ('"', '" ')):
        text = F.replace(text, F.lit(old), F.lit(new))
    wrapped = F.concat(F.lit('{"items":['), text, F.lit(f",{end_marker}]}}"))
    return F.from_json(
        wrapped, f"items array<{item_type}>, malformed string", _STRICT_JSON
    )
