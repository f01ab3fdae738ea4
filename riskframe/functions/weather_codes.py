"""Binary flags extracted from the METAR codes in a weather report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# METAR abbreviations for present weather and for cloud cover.
WEATHER_CODES = {
    "rain": "RA",
    "snow": "SN",
    "thunder": "TS",
    "fog": "FG",
    "mist": "BR",
    "freezing": "FZ",
    "blowing": "BL",
    "smoke": "FU",
    "drizzle": "DZ",
}
SKY_CODES = {"overcast": "OVC", "broken": "BKN", "scattered": "SCT"}

FLAG_NAMES = (*WEATHER_CODES, *SKY_CODES, "cloudy")


def code_flags(text: Column, codes: dict[str, str]) -> dict[str, Column]:
    """Return a flag for each named code: 1 if the text contains it, 0 if it does not or is null.

    Reports concatenate codes (``FZDZ`` is freezing drizzle), so matching ignores word boundaries.
    """
    text_or_empty = F.coalesce(text, F.lit(""))
    return {
        name: text_or_empty.contains(code).cast("int") for name, code in codes.items()
    }


def weather_flags(weather_type: Column, sky_conditions: Column) -> dict[str, Column]:
    """Return all flags in :data:`FLAG_NAMES`. ``cloudy`` is set when any cloud layer is overcast or broken."""
    sky = code_flags(sky_conditions, SKY_CODES)
    return {
        **code_flags(weather_type, WEATHER_CODES),
        **sky,
        "cloudy": F.greatest(sky["overcast"], sky["broken"]),
    }
