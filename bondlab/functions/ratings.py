"""Rating-label cleaning.

Agency labels arrive with watch marks (``*+``, ``*-``), provisional and
unsolicited markers (``(P)``, ``u``, ``e``, ``pi``), short-term suffixes and
withdrawal codes (``NR``, ``WR``, ``WD``).  Cleaning deletes them so that
the label can be looked up on a rating scale.

Java regular expressions take the first alternative that matches at a
position, so each pattern lists its multi-character alternatives before the
single characters they start with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks deleted from every agency's label by the general cleaner: a watch
# star with an optional sign, "-u", "-1", NR, WR, WD, "pi", and any single
# "(", ")", "u", "P", "e" or space.
GENERAL_PATTERN = r"\*[+-]?|-u|-1|NR|WR|WD|pi|[()uPe ]"

# Narrower per-agency cleaners used by the monthly rebalance screen.
AGENCY_PATTERNS = {
    "moody": r"\*-|NR|WR|[()uPe ]",
    "sp": r"\*-?|NR|[u ]",
    "fitch": r"\*-?|NR|WD|[u ]",
    "composite": r"\*-?|NR|WD|[u ]",
}

OFFSHORE_AGENCIES = ("sp", "moody", "fitch", "composite")
ONSHORE_AGENCIES = ("agency_1", "agency_2", "agency_3", "agency_4", "agency_5")


def clean_label(label: Column | str, pattern: str = GENERAL_PATTERN) -> Column:
    """Delete every mark matched by ``pattern``; null stays null."""
    label = F.col(label) if isinstance(label, str) else label
    return F.regexp_replace(label, pattern, "")


def clean_label_by_agency(label: Column | str, agency: Column | str) -> Column:
    """Clean with the pattern chosen by the agency column's value."""
    label = F.col(label) if isinstance(label, str) else label
    agency = F.col(agency) if isinstance(agency, str) else agency
    expr = None
    for name, pattern in AGENCY_PATTERNS.items():
        branch = F.regexp_replace(label, pattern, "")
        expr = F.when(agency == name, branch) if expr is None else expr.when(agency == name, branch)
    return expr
