"""Column expressions used by the operators: parsing, unit math and labels."""
from promolens.functions.parsing import (
    parse_dmy_date,
    parse_iso_date,
    parse_measure,
    parse_report_date,
    report_date_format,
)
from promolens.functions.units import (
    BOTTLE,
    CARTON,
    PACK_SIZE,
    floor_div,
    implied_liters,
    is_whole_at_least,
    liters_on_read,
    liters_on_submit,
    report_date,
)

__all__ = [
    "BOTTLE", "CARTON", "PACK_SIZE", "floor_div", "implied_liters", "is_whole_at_least",
    "liters_on_read", "liters_on_submit", "parse_dmy_date", "parse_iso_date", "parse_measure",
    "parse_report_date", "report_date", "report_date_format",
]
