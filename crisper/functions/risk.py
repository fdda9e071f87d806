"""Business rules for perishable goods, spoilage risk and alerts."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from crisper.schemas import PERISHABLE_CATEGORIES

RISK_COLUMN = "predicted_waste_risk"
RISK_LEVELS = ("Low", "Medium", "High")

# Mean temperature (Celsius) and humidity (%) thresholds a day must exceed for each risk level.
HIGH_RISK_WEATHER = (25, 80)
MEDIUM_RISK_WEATHER = (20, 70)

# Stock level below which a lot is high risk when no weather data is available.
CRITICAL_STOCK = 5
# Stock level below which a high-risk lot triggers an alert.
LOW_STOCK = 50


def is_perishable(categories: tuple[str, ...] = PERISHABLE_CATEGORIES) -> Column:
    """Check whether `category` exactly matches a perishable category."""
    return F.col("category").isin(*categories)


def weather_exceeds(thresholds: tuple[float, float]) -> Column:
    """Check whether temperature and humidity both strictly exceed their thresholds."""
    temperature, humidity = thresholds
    return (F.col("weather_temp") > temperature) & (
        F.col("weather_humidity") > humidity
    )


def weather_risk() -> Column:
    """Classify spoilage risk from `weather_temp` and `weather_humidity`; missing weather is Low."""
    return (
        F.when(weather_exceeds(HIGH_RISK_WEATHER), "High")
        .when(weather_exceeds(MEDIUM_RISK_WEATHER), "Medium")
        .otherwise("Low")
    )


def stock_risk() -> Column:
    """Classify risk from `stock_quantity` alone, for inputs without weather columns."""
    return F.when(F.col("stock_quantity") < CRITICAL_STOCK, "High").otherwise("Low")


def map_risk_level(mapping: Mapping[str, float]) -> Column:
    """Look up the row's risk level in `mapping`."""
    return F.coalesce(
        *[F.when(F.col(RISK_COLUMN) == level, mapping[level]) for level in RISK_LEVELS]
    )


def should_alert(stock_threshold: int = LOW_STOCK) -> Column:
    """Check whether a fact row is both low on stock and at high risk."""
    return (F.col("stock_quantity") < stock_threshold) & (F.col(RISK_COLUMN) == "High")
