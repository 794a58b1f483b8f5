"""The thresholds that define the reports' day classes and sunshine hours."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Report thresholds. The defaults follow standard climatological definitions."""

    # Day class thresholds in Celsius, applied to the daily maximum (desert, hot and summer days),
    # minimum (tropical nights) or median (vegetation days).
    desert_day: float = 35.0
    hot_day: float = 30.0
    summer_day: float = 25.0
    tropical_night: float = 20.0
    vegetation_day: float = 5.0
    # An ice day has a maximum below this threshold; a frost day has a minimum below it.
    freezing: float = 0.0
    # A day is rainy if its rain counter exceeds this threshold, in mm.
    rainy_day: float = 0.0
    # Conversion factor in W/m^2 per lux, followed by the hourly sunshine thresholds for the daily
    # report (lux sum) and the monthly report (W/m^2).
    watts_per_lux: float = 0.0079
    sunny_lux_sum: float = 15189.87
    sunny_irradiance: float = 120.0
    # Reproduce three defects found in older report tables; see ``skyledger.plans.legacy``.
    legacy: bool = False


DEFAULT_RULES = Rules()

# Range of outdoor temperatures, in Celsius, that a working sensor can report.
PLAUSIBLE_TEMPERATURE_RANGE = (-60.0, 60.0)
