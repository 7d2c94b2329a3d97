"""Field extraction from job-log lines.

A field pattern is a regex whose named groups become columns, such as
``"sourceType=(?<sourceType>.*?), eventTime=(?<eventTime>.*?), "``. It is matched
at its first occurrence, and a dot also stands for a line break, since values
may hold one. A line without a match keeps its place, with null fields.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field patterns of the log console's queries.
INPUT_FIELDS_PATTERN = "sourceType=(?<sourceType>.*?), eventTime=(?<eventTime>.*?), vin=(?<vin>.*?), source=(?<source>.*?), "
OUTPUT_FIELDS_PATTERN = (
    "sourceType=(?<sourceType>.*?), windowStart=(?<windowStart>.*?), eventTime=(?<eventTime>.*?), cnt=(?<cnt>.*?), "
    "vin=(?<vin>.*?), source=(?<source>.*?), "
)

# An escaped character, a character class, or the start of a capturing group with its name, if any.
_GROUP = re.compile(r"\\.|\[\^?\]?(?:\\.|[^\]])*\]|(?P<group>\((?:(?!\?)|\?<(?P<name>[A-Za-z]\w*)>))", re.DOTALL)


def named_groups(pattern: str) -> dict[str, int]:
    """The number of each named group of a regex; unnamed groups count, but are left out."""
    groups = [m["name"] for m in _GROUP.finditer(pattern) if m["group"]]
    return {name: i for i, name in enumerate(groups, 1) if name}


#: Stands between the groups found in a line; lines that hold it themselves are searched group by group.
_BETWEEN = "\x01"


def extract_fields(message: Column, pattern: str) -> dict[str, Column]:
    """One text column per named group of ``pattern``; all null when it does not match.

    The pattern is matched once a line, however many groups it has: a match is
    replaced by its groups, at which the line is then split.
    """
    groups, regex = named_groups(pattern), f"(?s){pattern}"
    marked = F.regexp_replace(message, regex, "".join(f"{_BETWEEN}${i}" for i in groups.values()) + _BETWEEN)
    one_by_one = F.when(message.rlike(regex), F.array(F.lit(""), *[F.regexp_extract(message, regex, i) for i in groups.values()]))
    texts = F.when(message.contains(_BETWEEN), one_by_one).otherwise(F.split(marked, _BETWEEN))
    return {name: F.get(texts, F.lit(k)) for k, name in enumerate(groups, 1)}


def integer_or_null(text: Column, type_name: str = "bigint") -> Column:
    """A plain integer in text form, else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(type_name))


def decimal_or_null(text: Column) -> Column:
    """A decimal number in text form, else null."""
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))
