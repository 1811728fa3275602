"""Extract candidate secrets and their surrounding context from text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 48

# Suffixes of variable and key names that typically hold credentials.
CREDENTIAL_NAMES = "password|passwd|pwd|passphrase|secret|token|key|credentials?|auth"

_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?s:.{1,16384}?)-----END [A-Z ]{11,40}-----|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)"
)
_ASSIGNED_VALUE = (
    r"(?:(?<=[:=\"'])|(?<=[:=] ))"
    rf"(?<=(?i:{CREDENTIAL_NAMES})[\"']? ?[:=] ?[\"']?)[^\s\"',;=][^\s\"',;]{{5,}}+"
)
_URL_PASSWORD = r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s:/@]{4,}+(?=@)"
_LONG_TOKEN = r"[\w+/-]{16,}+(?:\.[\w-]{10,}+){0,2}+(?:={1,2}+(?![\w\"']\w))?"

# Candidates never start mid-word, so the leading lookbehind rejects most positions immediately.
CANDIDATE_PATTERN = f"(?<![A-Za-z0-9])(?:{_PRIVATE_KEY}|{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})"


def split_at_candidates(text: Column) -> Column:
    """Split the text into an array of (gap, value, before, after) structs.

    ``value`` is a candidate and ``gap`` is the text since the previous one. The last element has a
    null value and holds the trailing text, so concatenating gaps and values reconstructs the input.
    """

    def build_parts(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, CANDIDATE_PATTERN)).otherwise(
            F.array(text)
        )
        return evaluate_once(gaps, lambda x: _attach_context(values, x))

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0), build_parts
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _attach_context(values: Column, gaps: Column) -> Column:
    zipped = F.arrays_zip(
        gaps.alias("gap"),
        values.alias("value"),
        F.concat(F.array(F.lit("")), values).alias("previous"),
        F.slice(gaps, 2, F.size(gaps)).alias("following"),
    )
    context_chars = F.lit(CONTEXT_CHARS)
    return F.transform(
        zipped,
        lambda part: F.struct(
            part["gap"].alias("gap"),
            part["value"].alias("value"),
            F.right(F.concat(part["previous"], part["gap"]), context_chars).alias(
                "before"
            ),
            F.left(part["following"], context_chars).alias("after"),
        ),
    )
