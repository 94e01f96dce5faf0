"""Job-field classification of titles by ordered regular-expression rules.

A title gets the label of the first rule whose pattern matches anywhere in
it; no match (or a NULL title) gives ``Other``. The rules compile into one
native ``CASE WHEN ... RLIKE`` expression, so classification runs inside
whole-stage code generation. Classify distinct titles after aggregating
rather than every row, since regex evaluation is the costly part.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LABEL = "Other"

# The default job-field rules, in trial order: (pattern, label). Patterns are
# plain alternations matched case-insensitively (ASCII) anywhere in the title,
# with no word boundaries, so "Paid Search Manager" is AI and "Database
# Administrator" is Data.
SUBSTRING_RULES: tuple[tuple[str, str], ...] = (
    ("AI|Machine Learning", "AI"),
    ("data", "Data"),
    ("software|developer|full stack", "Software Development"),
    ("backend|cloud|devops", "Backend & Cloud"),
    ("database|sql|nosql", "Database & SQL"),
    ("network|system|admin", "Network & System"),
    ("android|ios|mobile", "Mobile Development"),
    ("product|business", "Business & Product"),
    ("intern|fresher|associate", "Internship & Entry-Level"),
)

# Java regex flags: (?i) folds ASCII case only, matching the default rules.
_ASCII_CASELESS = "(?i)"
# Unicode-aware case folding for rule sets read from a table.
_UNICODE_CASELESS = "(?iu)"

# A word character for rule tables: a Unicode letter, digit or underscore.
_WORD_CHAR = r"[\p{L}\p{N}_]"
_WORD_EDGE = f"(?:(?<={_WORD_CHAR})(?!{_WORD_CHAR})|(?<!{_WORD_CHAR})(?={_WORD_CHAR}))"
_BOUNDARY = re.compile(r"(?<!\\)((?:\\\\)*)\\b")


def unicode_word_boundaries(pattern: str) -> str:
    r"""Rewrite ``\b`` so a word edge is one between a Unicode letter, digit or
    underscore and anything else, independent of the JVM's own definition."""
    return _BOUNDARY.sub(lambda m: m.group(1) + _WORD_EDGE, pattern)


def classify_title(
    title: Column | str,
    rules: Sequence[tuple[str, str]] = SUBSTRING_RULES,
    default: str = DEFAULT_LABEL,
    flags: str = _ASCII_CASELESS,
) -> Column:
    """Label of the first rule whose pattern matches ``title``, else ``default``."""
    t = F.col(title) if isinstance(title, str) else title
    expr = None
    for pattern, label in rules:
        hit = t.rlike(flags + pattern)
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def rules_from_rows(rows: Iterable) -> list[tuple[str, str]]:
    """Order rule rows by priority and return ``(pattern, label)`` pairs."""
    ordered = sorted(rows, key=lambda r: (r["priority"], r["rule_id"]))
    return [(unicode_word_boundaries(r["pattern"]), r["label"]) for r in ordered]


def load_rule_set(rules: DataFrame, rule_set: str) -> list[tuple[str, str]]:
    """Read one rule set from a rule table.

    The rule table is a small configuration table of a few dozen rows (its
    size does not grow with the data); reading it to the driver to compile a
    single expression is the intended use.
    """
    chosen = rules.where(F.col("rule_set") == rule_set).select(
        "rule_id", "priority", "pattern", "label"
    )
    return rules_from_rows(chosen.collect())


def classify_with_rule_table(
    title: Column | str, rules: DataFrame, rule_set: str = "word", default: str = DEFAULT_LABEL
) -> Column:
    """Classify with a rule set read from a rule table, ignoring case (Unicode)."""
    return classify_title(title, load_rule_set(rules, rule_set), default, _UNICODE_CASELESS)
