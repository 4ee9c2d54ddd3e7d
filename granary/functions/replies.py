"""Fields read from a stored registry reply.

A reply is a JSON array of candidates.  Only the first candidate is read; an
empty or NULL reply gives NULL fields, except ``house``, which is ''.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from granary.schemas import REPLY_SCHEMA

REPLY_FIELDS = [
    "company_name",
    "region",
    "city_or_settlement_type",
    "city_or_settlement",
    "street",
    "house",
]


def first_candidate(reply: Column | str) -> Column:
    """Struct of the first candidate of a JSON reply, NULL when there is none."""
    c = F.col(reply) if isinstance(reply, str) else reply
    return F.get(F.from_json(c, REPLY_SCHEMA), 0)


def extract_company_name(candidate: Column) -> Column:
    """Short legal name of the candidate, else its full name."""
    return F.coalesce(
        candidate["data"]["name"]["short_with_opf"],
        candidate["data"]["name"]["full_with_opf"],
    )


def extract_address(candidate: Column) -> dict[str, Column]:
    """Region, city or settlement and its type, street, and house of a candidate."""
    a = candidate["data"]["address"]["data"]
    return {
        "region": a["region_with_type"],
        "city_or_settlement_type": F.coalesce(
            a["city_type_full"], a["settlement_type_full"]
        ),
        "city_or_settlement": F.coalesce(
            a["city_with_type"], a["settlement_with_type"]
        ),
        "street": a["street_with_type"],
        "house": F.concat_ws(" ", a["house_type"], a["house"]),
    }


def reply_fields(reply: Column | str) -> dict[str, Column]:
    """All name and address columns of a reply, parsing it once."""
    first = first_candidate(reply)
    return {"company_name": extract_company_name(first), **extract_address(first)}
