"""Column builders used across the jobs."""

from bondlab.functions.dates import (as_date, days360, effective_maturity,
                                     trailing_window, year_fraction_30_360)
from bondlab.functions.numeric import (at_least, market_value, nan_to_null, round_half_even,
                                       safe_divide, strict_sum, sum_or_zero, usable)
from bondlab.functions.ratings import (AGENCY_PATTERNS, GENERAL_PATTERN, OFFSHORE_AGENCIES,
                                       ONSHORE_AGENCIES, clean_label, clean_label_by_agency)
from bondlab.functions.text import fixed_text, parse_date, percent_text, qualify_identifier

__all__ = ["as_date", "days360", "effective_maturity", "trailing_window",
           "year_fraction_30_360", "at_least", "market_value", "nan_to_null",
           "round_half_even", "safe_divide", "strict_sum", "sum_or_zero", "usable",
           "AGENCY_PATTERNS", "GENERAL_PATTERN", "OFFSHORE_AGENCIES", "ONSHORE_AGENCIES",
           "clean_label", "clean_label_by_agency", "fixed_text", "parse_date", "percent_text",
           "qualify_identifier"]
