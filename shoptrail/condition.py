"""Parse an analysis task's condition: its action filters and target page flow."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

_AGE_FIELDS = ("startAge", "endAge")
_TEXT_FIELDS = (
    "startDate",
    "endDate",
    "professionals",
    "city",
    "gender",
    "keywords",
    "categoryIds",
    "targetPageFlow",
)
_BIGINT_MAX = 2**63 - 1


class InvalidCondition(ValueError):
    """Raised when a condition is not a JSON object or has a field of the wrong type."""


class Hop(NamedTuple):
    """A transition between adjacent pages in a flow, with the 1-based position of its first occurrence."""

    hop_no: int
    page_id: int
    next_page_id: int


@dataclass(frozen=True)
class Condition:
    """Inclusive bounds and lists of accepted values. ``None`` and an empty list mean "not set"."""

    start_date: str | None = None
    end_date: str | None = None
    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] = ()
    cities: tuple[str, ...] = ()
    genders: tuple[str, ...] = ()
    keywords: tuple[str, ...] = ()
    category_ids: tuple[str, ...] = ()
    hops: tuple[Hop, ...] = ()

    @classmethod
    def from_json(cls, text: str | None) -> Condition:
        """Parse a JSON condition. Missing, null, empty and 0 values are unset; unknown fields are ignored."""
        fields = _parse_and_validate_fields(text)
        return cls(
            start_date=fields["startDate"] or None,
            end_date=fields["endDate"] or None,
            start_age=_normalize_age(fields.get("startAge")),
            end_age=_normalize_age(fields.get("endAge")),
            professionals=_values(fields["professionals"]),
            cities=_values(fields["city"]),
            genders=_values(fields["gender"]),
            keywords=_values(fields["keywords"]),
            category_ids=_values(fields["categoryIds"]),
            hops=parse_flow_hops(fields["targetPageFlow"].split(",")),
        )

    @property
    def session_filters(self) -> dict[str, tuple[str, ...]]:
        """The non-empty list filters, keyed by JSON field. They filter sessions but never a report's cohort."""
        filters = {
            "professionals": self.professionals,
            "city": self.cities,
            "gender": self.genders,
            "keywords": self.keywords,
            "categoryIds": self.category_ids,
        }
        return {field: values for field, values in filters.items() if values}


def parse_flow_hops(pages: Sequence[int | str]) -> tuple[Hop, ...]:
    """Return the distinct pairs of adjacent pages in a flow, skipping pairs with an invalid page id."""
    hops: dict[tuple[int, int], Hop] = {}
    for hop_no, pair in enumerate(
        pairwise(_parse_page_id(str(page)) for page in pages), start=1
    ):
        if None not in pair:
            hops.setdefault(pair, Hop(hop_no, *pair))
    return tuple(hops.values())


def _parse_and_validate_fields(text: str | None) -> dict:
    try:
        fields = json.loads(text, parse_constant=_reject_constant)
    except (TypeError, ValueError, RecursionError) as error:
        raise InvalidCondition(f"the condition is not JSON: {error}") from error
    if not isinstance(fields, dict):
        raise InvalidCondition("the condition is not a JSON object")
    for names, expected_type, description in (
        (_AGE_FIELDS, int, "an integer"),
        (_TEXT_FIELDS, str, "a string"),
    ):
        for name in names:
            if fields.get(name) is not None and type(fields[name]) is not expected_type:
                raise InvalidCondition(f"{name} must be {description}")
    # Replace unpaired surrogates: JSON allows them, but they cannot be encoded as UTF-8 or passed to Spark.
    return fields | {
        name: re.sub("[\ud800-\udfff]", "\ufffd", fields.get(name) or "")
        for name in _TEXT_FIELDS
    }


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")


def _normalize_age(value: int | None) -> int | None:
    return max(-_BIGINT_MAX, min(value, _BIGINT_MAX)) if value else None


def _values(text: str) -> tuple[str, ...]:
    return tuple(value for value in text.split(",") if value)


def _parse_page_id(text: str) -> int | None:
    is_decimal = re.fullmatch(r"0|-?[1-9][0-9]{0,18}", text)
    return (
        int(text)
        if is_decimal and -_BIGINT_MAX - 1 <= int(text) <= _BIGINT_MAX
        else None
    )
