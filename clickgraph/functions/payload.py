"""Column expressions for click payloads: decode, validate and encode.

A payload is good when it is a strict JSON object (single-quoted text is not
JSON) whose ``timestamp`` is text of the form ``yyyy-MM-dd HH:mm:ss`` naming a
real time. Everything here is a built-in expression, so it runs inside
whole-stage code generation in batch and streaming jobs alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickgraph.schemas import PAYLOAD_SCHEMA

# Layout of the click time inside a payload.
CLICK_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CLICK_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Reasons a payload is quarantined.
NOT_OBJECT = "not_object"
BAD_TIMESTAMP = "bad_timestamp"

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payload(value: Column) -> Column:
    """Parse a payload into a struct of text fields; null unless it is one JSON object.

    The payload is read as the first of two array elements. The second carries the
    payload's own hash, which the payload can't hold, so whatever follows the object,
    even if it closes the array early, leaves no second element with that hash.
    """
    seal = F.xxhash64(value).cast("string")
    array = F.concat(F.lit("["), value, F.lit(',{"timestamp":"'), seal, F.lit('"}]'))
    pair = F.from_json(array, T.ArrayType(PAYLOAD_SCHEMA), _PARSE_OPTIONS)
    sealed = lambda x: (F.size(x) == 2) & (F.get(x, F.lit(1))["timestamp"] == seal)
    # The one-element array keeps the parsed pair, so it is not parsed again for each use.
    return F.transform(F.array(pair), lambda x: F.when(sealed(x), F.get(x, F.lit(0))))[0]


def is_object(parsed: Column) -> Column:
    """True when the parsed payload was a JSON object (never null)."""
    return parsed.isNotNull()


def strict_click_time(text: Column) -> Column:
    """Parse click-time text strictly; anything else, or an impossible time, is null."""
    return F.when(
        text.rlike(CLICK_TIME_SHAPE),
        F.try_to_timestamp(text, F.lit(CLICK_TIME_FORMAT)),
    )


def reject_reason(parsed: Column, click_time: Column) -> Column:
    """Why a payload is rejected, or null when it is a good click."""
    return (
        F.when(~is_object(parsed), F.lit(NOT_OBJECT))
        .when(click_time.isNull(), F.lit(BAD_TIMESTAMP))
    )


def encode_payload(prev_title: Column, curr_title: Column, type_: Column, stamp: Column) -> Column:
    """JSON object with exactly the four click keys; a null stays as JSON null."""
    return F.to_json(
        F.struct(
            prev_title.alias("prev_title"),
            curr_title.alias("curr_title"),
            type_.alias("type"),
            stamp.alias("timestamp"),
        ),
        {"ignoreNullFields": "false"},
    )
