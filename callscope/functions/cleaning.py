"""Cleaning of free-text call dimensions into canonical values.

Each cleaner is a pure Column expression (a ``when`` chain over literal
maps), so it runs inside whole-stage code generation and can be applied to
raw rows, to pre-aggregated groups, or to stored rollup rows alike. All
cleaners are idempotent: cleaning a cleaned value returns it unchanged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from callscope.functions import vocab
from callscope.functions.text import NUMERIC_TEXT, WHITESPACE, lookup, utrim

UNKNOWN = "UNKNOWN"
UNKNOWN_LANGUAGE = "unknown"


@dataclass(frozen=True)
class Vocabulary:
    """Vocabularies used by the cleaners; defaults are the platform's."""

    success_codes: tuple = vocab.SUCCESS_CODES
    failure_codes: tuple = vocab.FAILURE_CODES
    canonical_languages: tuple = vocab.CANONICAL_LANGUAGES
    language_aliases: dict = field(default_factory=lambda: dict(vocab.LANGUAGE_ALIASES))
    language_separators: tuple = vocab.LANGUAGE_SEPARATORS
    language_state: dict = field(default_factory=lambda: dict(vocab.LANGUAGE_STATE))
    language_region: dict = field(default_factory=lambda: dict(vocab.LANGUAGE_REGION))
    regions: tuple = vocab.REGIONS
    region_junk: tuple = vocab.REGION_JUNK
    region_aliases: dict = field(default_factory=lambda: dict(vocab.REGION_ALIASES))
    state_junk: tuple = vocab.STATE_JUNK
    state_aliases: dict = field(default_factory=lambda: dict(vocab.STATE_ALIASES))
    use_case_junk: tuple = vocab.USE_CASE_JUNK
    use_case_aliases: dict = field(default_factory=lambda: dict(vocab.USE_CASE_ALIASES))


DEFAULT_VOCABULARY = Vocabulary()


def clean_language(raw: Column, v: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Free-text language -> canonical lower-case name or ``unknown``."""
    s = F.lower(utrim(raw))
    unusable = s.isNull() | s.rlike(rf"^(?:\?|{WHITESPACE})*$|{NUMERIC_TEXT}")
    separators = [re.escape(sep) for sep in v.language_separators]
    # The text before the separator of highest priority. Each step stands here only once:
    # the JVM does not compile a generated method of more than 8,000 bytes.
    token = utrim(F.regexp_extract(s, "(?s)^(?:" + "|".join(f".*?(?={sep})" for sep in separators) + ")", 0))
    first = {text: v.language_aliases.get(text, text) for text in [*v.language_aliases, *v.canonical_languages]}
    first = {text: language for text, language in first.items() if language in v.canonical_languages}
    compound = F.coalesce(lookup(first, token), F.lit(UNKNOWN_LANGUAGE))
    return F.when(unusable, F.lit(UNKNOWN_LANGUAGE)).otherwise(F.coalesce(
        lookup(v.language_aliases, s), F.when(s.rlike("|".join(separators)), compound).otherwise(s)))


def clean_region(raw: Column, v: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Free-text region -> NORTH, SOUTH, EAST, WEST, CENTRAL or UNKNOWN."""
    r = utrim(raw)
    mapped = F.coalesce(lookup(v.region_aliases, F.lower(r)), F.upper(r))
    return (
        F.when(r.isNull() | r.isin(*v.region_junk), F.lit(UNKNOWN))
        .when(mapped.isin(*v.regions), mapped)
        .otherwise(F.lit(UNKNOWN))
    )


def clean_state(raw: Column, v: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Free-text state -> canonical upper-case state; other text is upper-cased."""
    s = utrim(raw)
    return (
        F.when(s.isNull() | s.isin(*v.state_junk) | (F.lower(s) == "unknown"), F.lit(UNKNOWN))
        .otherwise(F.coalesce(lookup(v.state_aliases, F.lower(s)), F.upper(s)))
    )


def clean_use_case(raw_flag: Column, v: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Campaign flag -> canonical use case; other text is upper-cased."""
    f = utrim(raw_flag)
    return (
        F.when(f.isNull() | f.isin(*v.use_case_junk) | (F.lower(f) == "unknown"), F.lit(UNKNOWN))
        .otherwise(F.coalesce(lookup(v.use_case_aliases, F.lower(f)), F.upper(f)))
    )


def clean_campaign(raw_name: Column) -> Column:
    """Campaign name kept as written, or UNKNOWN when null or empty."""
    return F.when(raw_name.isNull() | (raw_name == ""), F.lit(UNKNOWN)).otherwise(raw_name)


def state_from_language(state: Column, language: Column,
                        v: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Replace an UNKNOWN state by the language's home state, if it has one."""
    return F.when(
        state == UNKNOWN, F.coalesce(lookup(v.language_state, language), F.lit(UNKNOWN))
    ).otherwise(state)


def region_from_language(region: Column, language: Column,
                         v: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Replace an UNKNOWN region by the language's home region, if it has one."""
    return F.when(
        region == UNKNOWN, F.coalesce(lookup(v.language_region, language), F.lit(UNKNOWN))
    ).otherwise(region)


def outcome(code: Column, lenient: bool = False, v: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Disposition code -> ``success``, ``failure``, ``other`` or ``none``."""
    c = F.upper(utrim(code) if lenient else code)
    return (
        F.when(c.isNull() | (c == ""), F.lit("none"))
        .when(c.isin(*v.success_codes), F.lit("success"))
        .when(c.isin(*v.failure_codes), F.lit("failure"))
        .otherwise(F.lit("other"))
    )


def connected(answer_time: Column, call_status: Column, lenient: bool = False) -> Column:
    """Answered (non-empty answer time) and completed; never null."""
    a = utrim(answer_time) if lenient else answer_time
    s = utrim(call_status) if lenient else call_status
    return F.coalesce(a.isNotNull() & (a != "") & (F.lower(s) == "completed"), F.lit(False))


def duration_seconds(raw: Column) -> Column:
    """Duration text -> whole seconds when it is a 32-bit integer literal, else 0."""
    return F.when(raw.rlike(r"^-?[0-9]+\z"), F.coalesce(raw.try_cast("int"), F.lit(0))).otherwise(
        F.lit(0)
    )
