"""DataFrame -> DataFrame building blocks of the jobs."""

from bondlab.operators.calendar import business_calendar
from bondlab.operators.capping import cap_weights

__all__ = ["business_calendar", "cap_weights"]
