"""Direct identifiers in text: email and IP addresses, card and phone numbers, and listed names."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmart.functions.arrays import let
from tillmart.llm.spans import find_match_spans


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(value)).between(16, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


@dataclass(frozen=True)
class _Detector:
    """Finds matches of `pattern` that pass `valid`, skipping texts without the `cue` substring."""

    kind: str
    cue: str
    pattern: str
    valid: Callable[[Column], Column]
    normal_form: Callable[[Column], Column]

    def mentions(self, text: Column) -> Column:
        matches = find_match_spans(
            F.when(text.contains(self.cue), text).otherwise(""), self.pattern
        )
        return F.transform(
            F.filter(matches, lambda span: self.valid(span["value"])),
            lambda span: F.struct(
                F.lit(self.kind).alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
                F.concat(F.lit(f"{self.kind}:"), self.normal_form(span["value"])).alias(
                    "entity"
                ),
            ),
        )


# Possessive quantifiers avoid stack overflows. Lookbehinds and anchors keep matching linear: a
# match can only start at the beginning of a run of its characters, or where the last match ended.
_EMAIL_LOCAL_CHAR_PATTERN = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR_PATTERN})){_EMAIL_LOCAL_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9]){15,}+"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"

_DETECTORS = (
    _Detector("email", "@", _EMAIL_PATTERN, F.isnotnull, F.lower),
    _Detector("ip", ".", _IP_PATTERN, _is_ip_address, F.lower),
    _Detector("card", "", _CARD_PATTERN, _is_card_number, _extract_digits),
    _Detector("phone", "+", _PHONE_PATTERN, _is_phone_number, _extract_digits),
)
IDENTIFIER_KINDS = tuple(detector.kind for detector in _DETECTORS)


def _build_name_detector(names: Sequence[str]) -> _Detector:
    alternation = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
    return _Detector(
        "name", "", rf"(?iU)(?<!\w)(?:{alternation})(?!\w)", F.isnotnull, F.lower
    )


def find_mentions(text: Column, names: Sequence[str] = ()) -> Column:
    """Find all identifier spans, each with its `entity`, grouped by `kind` and ordered by start.

    Each kind is detected independently, so spans of different kinds may overlap. A match that fails
    validation is dropped, and its substrings are not retried. Any `names` are matched as whole
    words, ignoring case. Null text has no mentions.
    """
    search_text = F.when(text.rlike("[0-9@]"), text).otherwise("")
    spans = let(
        search_text,
        lambda x: F.concat(*(detector.mentions(x) for detector in _DETECTORS)),
    )
    return (
        F.concat(spans, _build_name_detector(names).mentions(text)) if names else spans
    )
