"""Lossless JSON array parsing, where one unparseable element does not affect the others.

Valid JSON that a variant cannot represent exactly is stored as a [marker, raw text] pair. This
applies to numbers with an exponent or many digits, which Spark would convert to doubles, and to
elements that its parser rejects: those with duplicate keys or exceeding a depth or length limit.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmart.functions.arrays import let, prefix_scan

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_RAW_TEXT_MARKER = "verbatim-7c1e0b5a94d2"

# JSON tokens. Possessive quantifiers keep matching linear and avoid stack overflows.
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_TOKEN_PATTERN = rf"\G{_WHITESPACE_PATTERN}({_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null|[\[\]{{}}:,]){_WHITESPACE_PATTERN}"

_UP_TO_INEXACT_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|[-\d.]{{1,38}}+(?![\d.eE]))*+)({_NUMBER_PATTERN})'

# A sequence of flattened containers: s is a string, v is any other value or nested container.
_FLAT_CONTAINERS_PATTERN = (
    r"\Av(?:\[(?:[sv](?:,[sv])*+)?\]|\{(?:s:[sv](?:,s:[sv])*+)?\})++\z"
)


def parse_json_array(document: Column) -> Column:
    """Parse a document into an array of variants; null unless it is exactly one JSON array."""
    return F.coalesce(
        _parse_array(document), F.transform(_split_array(document), _parse_element)
    )


def get_raw_text(value: Column) -> Column:
    """Return the text from a [marker, raw text] pair, or null for any other value."""
    marker, text = (
        F.try_variant_get(value, f"$[{index}]", "string") for index in (0, 1)
    )
    return F.when(marker == _RAW_TEXT_MARKER, text)


def to_json_text(value: Column) -> Column:
    """Serialize a variant to JSON, restoring any values stored as raw text."""
    restored = F.regexp_replace(
        F.to_json(value), rf'\["{_RAW_TEXT_MARKER}","({_NUMBER_PATTERN})"\]', "$1"
    )
    return F.coalesce(get_raw_text(value), restored)


def _parse_array(document: Column) -> Column:
    """Parse the whole array at once, returning null if Spark rejects any element.

    Spark ignores anything after the first JSON value. To detect trailing content, the document is
    wrapped in an outer array ending in a sentinel (its hash), which is reached only if there is none.
    """
    lossless_json = F.regexp_replace(
        document, _UP_TO_INEXACT_NUMBER_PATTERN, f'$1["{_RAW_TEXT_MARKER}","$2"]'
    )
    sentinel = F.concat(F.lit("["), F.xxhash64(document).cast("string"), F.lit("]"))
    wrapped = F.concat(F.lit("["), lossless_json, F.lit(","), sentinel, F.lit("]"))
    parsed = F.from_json(wrapped, "array<array<variant>>", _STRICT_JSON_OPTIONS)
    validated = F.filter(
        F.array(parsed), lambda parts: F.to_json(F.get(parts, 1)) == sentinel
    )
    return F.get(F.get(validated, 0), 0)


def _parse_element(text: Column) -> Column:
    parsed = _parse_array(F.concat(F.lit("["), text, F.lit("]")))
    return F.coalesce(
        parsed, F.array(F.to_variant_object(F.array(F.lit(_RAW_TEXT_MARKER), text)))
    )[0]


def _split_array(document: Column) -> Column:
    """Split a valid, non-empty JSON array into element strings without parsing them."""

    def split(tokens: Column, depths: Column) -> Column:
        inner_tokens = F.slice(tokens, 2, F.size(tokens) - 2)
        # Tokens never contain a newline, so it can safely replace top-level commas as the delimiter.
        delimited = F.transform(
            inner_tokens,
            lambda token, i: F.when(
                (token == ",") & (depths[i + 1] == 1), "\n"
            ).otherwise(token),
        )
        return F.when(
            _is_well_nested(tokens, depths), F.split(F.concat_ws("", delimited), "\n")
        )

    def split_by_depth(tokens: Column) -> Column:
        depth_deltas = F.transform(
            tokens, lambda token: _open_bracket_flag(token) - _close_bracket_flag(token)
        )
        return let(
            prefix_scan(depth_deltas, operator.add),
            lambda depths: split(tokens, depths),
        )

    has_only_valid_tokens = F.regexp_replace(document, _TOKEN_PATTERN, "") == ""
    tokens = F.regexp_extract_all(document, F.lit(_TOKEN_PATTERN))
    return F.when(
        document.rlike(rf"\A{_WHITESPACE_PATTERN}\[") & has_only_valid_tokens,
        let(tokens, split_by_depth),
    )


def _open_bracket_flag(token: Column) -> Column:
    return token.isin("[", "{").cast("int")


def _close_bracket_flag(token: Column) -> Column:
    return token.isin("]", "}").cast("int")


def _is_well_nested(tokens: Column, depths: Column) -> Column:
    """Validate nesting with a regex, after sorting by depth to make each container contiguous."""

    def encode_token(token: Column, index: Column) -> Column:
        def make_entry(level: Column, symbol: Column) -> Column:
            return F.struct(
                level.alias("level"), index.alias("at"), symbol.alias("symbol")
            )

        symbol = F.when(token.isin(*"[]{}:,"), token).when(token.startswith('"'), "s")
        token_entry = make_entry(
            depths[index] + _close_bracket_flag(token), symbol.otherwise("v")
        )
        return F.array(
            token_entry,
            make_entry(
                depths[index] - 1, F.repeat(F.lit("v"), _open_bracket_flag(token))
            ),
        )

    sorted_entries = F.sort_array(F.flatten(F.transform(tokens, encode_token)))
    return F.concat_ws("", sorted_entries["symbol"]).rlike(_FLAT_CONTAINERS_PATTERN)
