"""The wire format of a reading: ``{"monitorId":"0142","speed":"047"}``.

Nearly every payload has exactly that shape and is cut apart without a JSON parser. The others go
through ``from_json``, which by itself is too forgiving in two ways: it ignores whatever follows
the first value, and it renders ``true`` and ``"true"`` alike. ``tagged_document`` closes both
gaps. It puts a tag at the start of every string, so that strings can be told from bare values,
and appends an untagged end marker that the parser reaches only if the payload is one whole value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    create_map,
    element_at,
    from_json,
    get,
    length,
    lit,
    lpad,
    map_entries,
    map_from_entries,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)

# Payload field names, and the widths to which producers zero-pad their values.
ID_FIELD = "monitorId"
SPEED_FIELD = "speed"
ID_WIDTH = 4
SPEED_WIDTH = 3

_CANONICAL_PAYLOAD_PATTERN = (
    rf'\A\{{"{ID_FIELD}":"\w*+","{SPEED_FIELD}":"\d{{1,9}}"\}}\z'
)
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_TAG = "s"
# Match the tagged id field (allowing Unicode escapes) with an unquoted -0, which would parse as 0.
_ID_FIELD_PATTERN = "".join(
    rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in ID_FIELD
)
_NEGATIVE_ZERO_ID_PATTERN = (
    rf'("{_STRING_TAG}{_ID_FIELD_PATTERN}"\s*+:\s*+)-0(?=\s*+[,}}])'
)
_ITEM_SCHEMA = f"struct<{_STRING_TAG}{ID_FIELD}: string, {_STRING_TAG}{SPEED_FIELD}: string, done: boolean>"
_DOCUMENT_SCHEMA = f"items array<{_ITEM_SCHEMA}>, damaged string"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode_payload(monitor_id: Column, speed: Column) -> Column:
    """Encode a reading as a JSON payload. Both values are zero-padded and never truncated."""

    def zero_pad(text: Column, width: int) -> Column:
        return when(length(text) < width, lpad(text, width, "0")).otherwise(text)

    return to_json(
        struct(
            zero_pad(monitor_id, ID_WIDTH).alias(ID_FIELD),
            zero_pad(speed.cast("string"), SPEED_WIDTH).alias(SPEED_FIELD),
        )
    )


def is_canonical_payload(payload: Column) -> Column:
    """Return whether a payload exactly matches the canonical format, which implies it is valid."""
    return payload.rlike(_CANONICAL_PAYLOAD_PATTERN)


def parse_canonical_reading(payload: Column) -> Column:
    """Parse a payload passing ``is_canonical_payload`` to ``struct<monitor_id, speed, reason>``."""
    return _build_reading_struct(
        _extract_canonical_id(payload),
        _extract_canonical_speed(payload).cast("int"),
        lit(None),
    )


def parse_tagged_document(payload: Column) -> Column:
    """Parse any payload for ``validate_reading``. Duplicate fields resolve to the last value."""
    tagged = regexp_replace(payload, _STRING_LITERAL_PATTERN, f'"{_STRING_TAG}$1')
    tagged = regexp_replace(tagged, _NEGATIVE_ZERO_ID_PATTERN, f'$1"{_STRING_TAG}-0"')
    wrapped = concat(lit('{"items":['), tagged, lit(',{"done":true}]}'))
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damaged"}
    return when(
        payload.rlike(r"\A\s*+\{"), from_json(wrapped, _DOCUMENT_SCHEMA, options)
    )


def validate_reading(document: Column) -> Column:
    """Return ``struct<monitor_id, speed, reason>`` for a tagged document (null reason if valid)."""
    fields = get(document["items"], 0)
    id_token = fields[_STRING_TAG + ID_FIELD]
    speed_token = fields[_STRING_TAG + SPEED_FIELD]
    monitor_id = _parse_string_or_integer(id_token)
    speed_text = _parse_string_or_integer(speed_token)
    speed = when(speed_text.rlike(r"\A[+-]?\d++\z"), speed_text.try_cast("int"))
    reason = (
        when(~_is_single_json_object(document), "not_json_object")
        .when(monitor_id.isNull(), "bad_monitor_id")
        .when(speed_token.isNull(), "missing_speed")
        .when(speed.isNull(), "bad_speed")
        .when(speed < 0, "negative_speed")
    )
    return _build_reading_struct(monitor_id, speed, reason)


def parse_message(payload: Column) -> Column:
    """Parse top-level fields into ``map<string, string>``, or null if not a single JSON object."""
    canonical_fields = create_map(
        lit(ID_FIELD),
        _extract_canonical_id(payload),
        lit(SPEED_FIELD),
        _extract_canonical_speed(payload),
    )
    entries = map_entries(
        from_json(payload, "map<string, string>", _STRICT_JSON_OPTIONS)
    )
    # Bind the entries to a lambda variable via a one-element array so they are parsed only once.
    fields = transform(array(entries), _to_deduplicated_map)[0]
    return when(is_canonical_payload(payload), canonical_fields).when(
        _is_single_json_object(parse_tagged_document(payload)), fields
    )


def _build_reading_struct(monitor_id: Column, speed: Column, reason: Column) -> Column:
    return struct(
        monitor_id.alias("monitor_id"),
        speed.alias("speed"),
        reason.cast("string").alias("reason"),
    )


def _extract_canonical_id(payload: Column) -> Column:
    return substring_index(substring_index(payload, '"', 4), '"', -1)


def _extract_canonical_speed(payload: Column) -> Column:
    return substring_index(substring_index(payload, '"', -2), '"', 1)


def _is_single_json_object(document: Column) -> Column:
    return get(document["items"], 1)["done"].isNotNull() & document["damaged"].isNull()


def _parse_string_or_integer(token: Column) -> Column:
    untagged = substr(token, lit(len(_STRING_TAG) + 1))
    return when(token.startswith(_STRING_TAG), untagged).when(
        token.rlike(r"\A-?\d++\z"), token
    )


def _to_deduplicated_map(entries: Column) -> Column:
    reversed_entries = reverse(entries)

    def get_last_entry(key: Column) -> Column:
        return element_at(
            reversed_entries, array_position(reversed_entries["key"], key).cast("int")
        )

    distinct_keys = array_distinct(entries["key"])
    has_duplicates = size(distinct_keys) < size(entries)
    return map_from_entries(
        when(has_duplicates, transform(distinct_keys, get_last_entry)).otherwise(
            entries
        )
    )
