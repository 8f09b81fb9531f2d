"""Gender statistics: literacy rates and representation in parliament and government."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, translate

from tabulary.functions.labels import classify
from tabulary.functions.numbers import to_int, to_long, to_number
from tabulary.operators.reshape import project
from tabulary.sinks import Warehouse
from tabulary.sources import Sources

# Map title patterns to standard position titles. The first matching rule applies.
POSITION_RULES = (
    ("Dewan Negara", "Dewan Negara"),
    ("Dewan Rakyat", "Dewan Rakyat"),
    ("Cabinet|Kabinet", "Cabinet Minister"),
    ("Timbalan|Deputy", "Deputy Minister"),
)
GENDER_LABELS = {"Female": "Women", "Male": "Men"}


def literacy_rates(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish literacy rates, normalizing minus signs to hyphens for consistent age groups."""
    rates = Sources(spark, data_dir).tab(
        "literacy",
        year="Year",
        age_group="Age group",
        gender="Gender",
        rate="Literacy rate",
    )
    df = project(
        rates,
        "office_id",
        year=to_int("year"),
        age_group=translate("age_group", "\N{MINUS SIGN}", "-"),
        gender="gender",
        literacy_rate=to_number("rate"),
    )
    return (warehouse or Warehouse.trial(spark)).publish("literacy_rates", df)


def decision_makers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish counts of women and men in parliament and government, with standardized titles."""
    counts = Sources(spark, data_dir).tab(
        "parliament", year="Year", position="Position", gender="Gender", number="Number"
    )
    df = project(
        counts.replace(GENDER_LABELS, subset=["gender"]),
        "office_id",
        year=to_int("year"),
        position=coalesce(classify("position", POSITION_RULES), "position"),
        gender="gender",
        number=to_long("number"),
    )
    return (warehouse or Warehouse.trial(spark)).publish("decision_makers", df)
