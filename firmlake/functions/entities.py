"""HTML entity decoding."""

import json
from html import unescape
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    conv,
    decode,
    from_json,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)

from firmlake.functions.basics import built_once, let

# A token is an entity or the text up to the next one. A name followed by '=' instead of ';' is a URL parameter.
_UNCLOSED_NAME = "|".join(
    [*(name for name in html5 if name[-1].isdigit()), "[A-Za-z]++"]
)
_TOKEN = f"&(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z0-9]++;|(?:{_UNCLOSED_NAME})(?!=))?|[^&]+"

_NAMED = {f"&{name}": text for name, text in html5.items()}

# Spark map lookups are linear scans, so check the entities most common in listings first.
_FREQUENT = {
    entity: unescape(entity)
    for name in ("ndash", "pound", "amp", "nbsp")
    for entity in (f"&{name};", f"&#{name2codepoint[name]};")
}

# Browsers decode code points 128 to 159 as Windows-1252, where 150 is the en dash.
_CONTROLS = range(128, 160)
_WINDOWS_1252 = "".join(
    bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in _CONTROLS
)


def _parse_code_point(token: Column) -> Column:
    digits = regexp_extract(token, r"&#[xX]?0*([0-9a-fA-F]{1,7});?\z", 1)
    return (
        when(token.rlike("[xX]"), conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )


def _decode_code_point(point: Column) -> Column:
    is_control = point.between(_CONTROLS[0], _CONTROLS[-1])
    is_valid = point.between(1, 0x10FFFF) & ~point.between(0xD800, 0xDFFF)
    return (
        when(is_control, substring(lit(_WINDOWS_1252), point - _CONTROLS[0] + 1, 1))
        .when(is_valid, decode(unhex(lpad(F.hex(point), 8, "0")), "UTF-32"))
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )


@built_once
def _entity_maps() -> list[Column]:
    return [
        from_json(lit(json.dumps(entities)), "map<string,string>")
        for entities in (_FREQUENT, _NAMED)
    ]


def _decode_token(token: Column) -> Column:
    frequent, named = (
        try_element_at(entity_map, token) for entity_map in _entity_maps()
    )
    fallback = when(
        token.startswith("&#"), let(_parse_code_point(token), _decode_code_point)
    ).otherwise(named)
    return when(token.startswith("&"), coalesce(frequent, fallback, token)).otherwise(
        token
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric entities in a single pass, so '&amp;lt;' becomes '&lt;'."""
    tokens = regexp_extract_all(text, lit(_TOKEN), 0)
    return when(
        text.contains("&"), array_join(transform(tokens, _decode_token), "")
    ).otherwise(text)
