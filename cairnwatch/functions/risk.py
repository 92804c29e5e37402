"""Rules that derive the risk class, target audience and advice for a reading."""

from pyspark.sql import Column

from cairnwatch.functions.measures import nan_to_null
from cairnwatch.functions.rules import first_match

SAFE, CAUTION, DANGER = 0, 1, 2
RISK_CLASSES = (SAFE, CAUTION, DANGER)

# Audience labels and advice messages, exactly as published in risk records.
FAMILIES = "Family and tourists"
HIKERS = "Prepared hikers"
EXPERTS = "Experts / Mountaineers Only"
CRITICAL_ADVICE = "CRITICAL: Worsening weather & darkness imminent!"
URGENT_ADVICE = "Urgent: Less than 1 hour of light left."
DANGER_ADVICE = "Danger: Extreme weather conditions."
STABLE_ADVICE = "Conditions stable for the selected target."


def risk_class(
    temperature: Column | str = "temperature",
    wind_speed: Column | str = "wind_speed",
    precipitation: Column | str = "precipitation",
    weather_code: Column | str = "weather_code",
) -> Column:
    """Compute the rule-based risk class, which is also the classifier's training label.

    Missing measures never match a condition. WMO codes of 80 and above are showers and storms.
    """
    wind = nan_to_null(wind_speed)
    rain = nan_to_null(precipitation)
    is_stormy = nan_to_null(weather_code) >= 80
    is_freezing = nan_to_null(temperature) < 0
    return first_match(
        {
            DANGER: (wind > 80) | (rain > 5) | is_stormy,
            CAUTION: (wind > 50) | is_freezing | (rain > 1),
        },
        default=SAFE,
    )


def target_user(risk: Column, wind_speed: Column, temperature: Column) -> Column:
    """Return the broadest audience for which the conditions are suitable."""
    return first_match(
        {
            FAMILIES: (risk == SAFE) & (wind_speed < 25) & (temperature > 8),
            HIKERS: (risk <= CAUTION) & (wind_speed < 50) & (temperature > -2),
        },
        default=EXPERTS,
    )


def advice(daylight_remaining: Column, risk: Column) -> Column:
    """Return the highest-priority advice. Low daylight takes precedence over bad weather alone."""
    return first_match(
        {
            CRITICAL_ADVICE: (daylight_remaining < 1.5) & (risk >= CAUTION),
            URGENT_ADVICE: daylight_remaining < 1,
            DANGER_ADVICE: risk == DANGER,
        },
        default=STABLE_ADVICE,
    )
