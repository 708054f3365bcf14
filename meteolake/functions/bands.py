"""Band labels for temperature and pollutant concentrations.

A band list is ``[(bound, inclusive, label), ...]`` checked in order: a value
belongs to the first band with ``value < bound`` (or ``<=`` when inclusive);
values above every bound take ``top``. NULL and NaN give ``missing``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake.functions._col import as_col

MISSING_LABEL = "Desconocido"

# PM2.5 in µg/m³: below 12 good, up to 35 moderate, up to 55 harmful, above dangerous.
PM25_BANDS = [(12.0, False, "Buena"), (35.0, True, "Moderada"), (55.0, True, "Dañina")]
PM25_TOP = "Peligrosa"

# CO in µg/m³: below 4400 good, up to 9400 moderate, up to 12400 harmful, above dangerous.
CO_BANDS = [(4400.0, False, "Buena"), (9400.0, True, "Moderada"), (12400.0, True, "Dañina")]
CO_TOP = "Peligrosa"

# NO2 in µg/m³: below 40 good, up to 90 moderate, up to 120 harmful, above dangerous.
NO2_BANDS = [(40.0, False, "Buena"), (90.0, True, "Moderada"), (120.0, True, "Dañina")]
NO2_TOP = "Peligrosa"

# O3 in µg/m³: below 60 good, up to 120 moderate, up to 180 harmful, above dangerous.
O3_BANDS = [(60.0, False, "Buena"), (120.0, True, "Moderada"), (180.0, True, "Dañina")]
O3_TOP = "Peligrosa"

# Temperature in °C, all bounds strict: cold, cool, pleasant, hot.
TEMPERATURE_BANDS = [(10.0, False, "Frío"), (20.0, False, "Fresco"), (30.0, False, "Agradable")]
TEMPERATURE_TOP = "Caluroso"


def label_bands(c, bands, top: str, missing: str = MISSING_LABEL) -> Column:
    """Label a numeric column by ordered bands (see module docstring)."""
    c = as_col(c)
    expr = F.when(c.isNull() | F.isnan(c), F.lit(missing))
    for bound, inclusive, label in bands:
        test = c <= F.lit(bound) if inclusive else c < F.lit(bound)
        expr = expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(top))


def pm25_label(c="pm2_5_level") -> Column:
    return label_bands(c, PM25_BANDS, PM25_TOP)


def co_label(c="co_level") -> Column:
    return label_bands(c, CO_BANDS, CO_TOP)


def no2_label(c="no2_level") -> Column:
    return label_bands(c, NO2_BANDS, NO2_TOP)


def o3_label(c="o3_level") -> Column:
    return label_bands(c, O3_BANDS, O3_TOP)


def weather_label(c="temperature_c") -> Column:
    return label_bands(c, TEMPERATURE_BANDS, TEMPERATURE_TOP)
