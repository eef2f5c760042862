"""Rules for normalizing a header such as ``Wind (m/s)`` into a column name."""

from __future__ import annotations

import re
from dataclasses import dataclass

from climasift.functions.sql import literal

Replacements = tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class NamingRule:
    """Regex replacements applied in order, ``before`` and ``after`` lowercasing.

    Call the rule to normalize a DataFrame column name, or use :meth:`sql` to normalize header
    text stored in a column.
    """

    before: Replacements = ()
    after: Replacements = ()

    def __call__(self, name: str) -> str:
        return _apply_replacements(
            _apply_replacements(name.strip(), self.before).lower(), self.after
        )

    def sql(self, trimmed_name: str) -> str:
        """The rule as an expression over a name that is already trimmed."""
        return _apply_replacements_sql(
            f"lower({_apply_replacements_sql(trimmed_name, self.before)})", self.after
        )


def _apply_replacements(name: str, replacements: Replacements) -> str:
    for pattern, replacement in replacements:
        name = re.sub(pattern, replacement, name)
    return name


def _apply_replacements_sql(name: str, replacements: Replacements) -> str:
    for pattern, replacement in replacements:
        name = f"regexp_replace({name}, {literal(pattern)}, {literal(replacement)})"
    return name


# "Wind (m/s)" becomes "wind_(m/s)", "wind_m_s" and "wind_m_per_s", respectively.
SIMPLE = NamingRule(after=((" ", "_"),))
SNAKE = NamingRule(after=(("[^a-z0-9]+", "_"), ("^_|_$", "")))
SAFE = NamingRule(
    before=(("%", "pct"), ("/", "_per_"), ("[^A-Za-z0-9]+", "_"), ("^_|_$", ""))
)
