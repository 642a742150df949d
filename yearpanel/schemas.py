"""Schemas and constants of the entity-by-year indicator panel.

The panel has one dimension (an entity such as a country, keyed by
``country_code``) and one fact (one row per entity and year with eleven
yearly indicators).  Every schema is declared here so that reads never
infer types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven panel measures, in the column order of the wide panel.
MEASURES: tuple[str, ...] = (
    "population_total",
    "population_growth_pct",
    "fertility_rate",
    "life_expectancy",
    "birth_rate",
    "death_rate",
    "pct_age_0_14",
    "pct_age_15_64",
    "pct_age_65_plus",
    "urban_population_pct",
    "dependency_ratio",
)

# The headcount is stored as a whole number; every other measure is a rate
# or share stored with two decimal places.
HEADCOUNT = "population_total"
RATE_MEASURES: tuple[str, ...] = tuple(m for m in MEASURES if m != HEADCOUNT)

# The three age shares that should add up to about 100 percent.
AGE_SHARES: tuple[str, ...] = ("pct_age_0_14", "pct_age_15_64", "pct_age_65_plus")

DIM_COLUMNS: tuple[str, ...] = (
    "country_code",
    "country_name",
    "region",
    "income_group",
    "capital_city",
)

# The literal region value that marks a pre-totalled aggregate row.
AGGREGATE_REGION = "Aggregates"

# Default indicator catalog (public World Bank API codes of the eleven panel
# indicators), used when no catalog table is supplied.
DEFAULT_INDICATOR_CATALOG: dict[str, str] = {
    "SP.POP.TOTL": "population_total",
    "SP.POP.GROW": "population_growth_pct",
    "SP.DYN.TFRT.IN": "fertility_rate",
    "SP.DYN.LE00.IN": "life_expectancy",
    "SP.DYN.CBRT.IN": "birth_rate",
    "SP.DYN.CDRT.IN": "death_rate",
    "SP.POP.0014.TO.ZS": "pct_age_0_14",
    "SP.POP.1564.TO.ZS": "pct_age_15_64",
    "SP.POP.65UP.TO.ZS": "pct_age_65_plus",
    "SP.URB.TOTL.IN.ZS": "urban_population_pct",
    "SP.POP.DPND": "dependency_ratio",
}

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()

COUNTRIES_RAW = T.StructType(
    [
        T.StructField("country_code", _S),
        T.StructField("country_name", _S),
        T.StructField("region", _S),
        T.StructField("income_group", _S),
        T.StructField("capital_city", _S),
        T.StructField("is_aggregate", T.BooleanType()),
    ]
)

INDICATORS_RAW = T.StructType(
    [
        T.StructField("country_code", _S),
        T.StructField("country_name", _S),
        T.StructField("year", _D),
    ]
    + [T.StructField(m, _D) for m in MEASURES]
)

DIM_COUNTRY = T.StructType([T.StructField(c, _S) for c in DIM_COLUMNS])

FACT_DEMOGRAPHICS = T.StructType(
    [
        T.StructField("country_code", _S),
        T.StructField("year", _I),
        T.StructField(HEADCOUNT, _L),
    ]
    + [T.StructField(m, _D) for m in RATE_MEASURES]
)

OBSERVATION_FEED = T.StructType(
    [
        T.StructField("batch_id", _L),
        T.StructField("indicator_code", _S),
        T.StructField("country_code", _S),
        T.StructField("country_name", _S),
        T.StructField("date", _S),
        T.StructField("value", _D),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LANDED_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", _L),
        T.StructField("endpoint", _S),
        T.StructField("indicator_code", _S),
        T.StructField("page", _I),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", _S),
    ]
)

INDICATOR_CATALOG = T.StructType(
    [
        T.StructField("indicator_code", _S),
        T.StructField("column_name", _S),
        T.StructField("unit", _S),
        T.StructField("topic", _S),
    ]
)

SAVED_SLICES = T.StructType(
    [
        T.StructField("slice_id", _I),
        T.StructField("slice_name", _S),
        T.StructField("region", _S),
    ]
)

# Record layouts inside landed API pages (the second element of the
# ``[metadata, records]`` envelope).  Only the fields the panel uses.
INDICATOR_RECORD = (
    "array<struct<countryiso3code:string, country:struct<id:string, value:string>,"
    " date:string, value:string>>"  # numbers may be sent as text
)
COUNTRY_RECORD = (
    "array<struct<id:string, name:string, region:struct<value:string>,"
    " incomeLevel:struct<value:string>, capitalCity:string>>"
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "countries_raw": COUNTRIES_RAW,
    "indicators_raw": INDICATORS_RAW,
    "observation_feed": OBSERVATION_FEED,
    "landed_payloads": LANDED_PAYLOADS,
    "indicator_catalog": INDICATOR_CATALOG,
    "saved_slices": SAVED_SLICES,
}
