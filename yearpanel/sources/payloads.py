"""Landed API pages: validation and flattening into panel tables.

A page body is a JSON array ``[metadata, records]``. Every body is parsed in full
and strictly, once, before anything is read from it; ``get_json_object`` then cuts
out the record list and ``from_json`` turns only that list into typed structs.
Bodies are large (up to ~100 KB), so they never travel through a shuffle: repeats
are detected on a SHA-256 digest of the body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearpanel.schemas import (
    COUNTRY_RECORD,
    DEFAULT_INDICATOR_CATALOG,
    INDICATOR_CATALOG,
    INDICATOR_RECORD,
    MEASURES,
)

UNPARSABLE = "unparsable"
BAD_ENVELOPE = "bad_envelope"
EMPTY = "empty"
REPEAT = "repeat"
OK = "ok"


def default_catalog(spark: SparkSession, mapping: dict[str, str] | None = None) -> DataFrame:
    """An indicator catalog table built from a code-to-column mapping.

    Use it where no catalog table has landed; the default mapping names the
    eleven panel indicators by their public API codes.
    """
    rows = [(code, column, None, None) for code, column in (mapping or DEFAULT_INDICATOR_CATALOG).items()]
    return spark.createDataFrame(rows, INDICATOR_CATALOG)


def record_list(body: str | Column = "body") -> Column:
    """JSON text of the record array; null if the second element is no array or an empty one."""
    return F.get_json_object(body if isinstance(body, Column) else F.col(body), "$[1][*]")


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parsed_pages(payloads: DataFrame) -> DataFrame:
    """Pages with their envelope status, record count and body digest.

    ``status`` is unparsable, bad_envelope, empty or ok (repeats are found
    separately); ``records`` counts the records of an ok page. A second element
    that is neither null nor an array makes an ok page without records.
    """
    # In an array of our own that ends in the body's digest, nothing but one whole JSON value can stand before it.
    framed = F.concat(F.lit("["), F.col("body"), F.lit(',"'), F.col("digest"), F.lit('"]'))
    parts = F.from_json(framed, "array<string>", _STRICT)
    pages = payloads.withColumn("digest", F.sha2(F.col("body"), 256)).withColumn("parts", parts)
    whole = (F.size("parts") == 2) & (F.get("parts", F.lit(1)) == F.col("digest"))
    text = F.get("parts", F.lit(0))  # the body without white space between its parts
    status = (
        F.when(~F.coalesce(whole, F.lit(False)), F.lit(UNPARSABLE))
        .when(F.coalesce(F.json_array_length("body"), F.lit(0)) != 2, F.lit(BAD_ENVELOPE))
        .when(text.endswith(",null]") | text.endswith(",[]]"), F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )
    n_records = F.when(F.col("status") == OK, F.json_array_length(record_list()))
    return pages.withColumn("status", status).drop("parts").withColumn("records", F.coalesce(n_records, F.lit(0)).cast("int")).select(
        *payloads.columns, "status", "records", "digest"
    )


def usable(status: Column) -> Column:
    """Pages whose envelope is valid (an empty record list is still valid)."""
    return status.isin(OK, EMPTY, REPEAT)


def payload_validation(payloads: DataFrame) -> DataFrame:
    """Classify every landed page as ok, repeat, empty, bad_envelope or unparsable.

    A valid page with records is a repeat when an earlier page (earlier
    ``landed_at``, then smaller ``payload_id``) has the same endpoint,
    indicator code and body.  Only the digest is shuffled.
    """
    pages = parsed_pages(payloads).select(
        "payload_id", "endpoint", "indicator_code", "landed_at", "status", "records", "digest"
    )
    w = Window.partitionBy("endpoint", "indicator_code", "digest").orderBy("landed_at", "payload_id")
    first = F.row_number().over(w) == 1
    return pages.select(
        "payload_id",
        "endpoint",
        "indicator_code",
        F.when((F.col("status") == OK) & ~first, F.lit(REPEAT)).otherwise(F.col("status")).alias("status"),
        "records",
    )


def quarantine(pages: DataFrame) -> DataFrame:
    """Unusable pages with the reason they were set aside."""
    return pages.where(~usable(F.col("status"))).select(
        "payload_id", "endpoint", "indicator_code", "landed_at", F.col("status").alias("reason")
    )


def _typed_records(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records of the usable indicator pages of mapped codes, with the ``sent`` value as text."""
    mapping = catalog.where(F.col("column_name").isNotNull()).select("indicator_code", "column_name")
    valid = pages.where((F.col("endpoint") == "indicator") & (F.col("status") == OK))
    recs = valid.join(mapping, "indicator_code").select(
        "payload_id",
        "column_name",
        F.inline(F.from_json(record_list(), INDICATOR_RECORD)),
    )
    code = F.col("countryiso3code")
    return recs.select(
        "payload_id",
        "column_name",
        F.when(code != "", code).alias("country_code"),
        F.col("country.value").alias("country_name"),
        F.col("date").cast("int").alias("year"),
        F.col("value").try_cast("double").alias("value"),
        F.col("value").alias("sent"),
    )


def indicator_records(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per record of the usable indicator pages of mapped codes.

    Rows: payload_id, column_name, country_code (empty text as null),
    country_name, year, value.  The indicator comes from the page's
    ``indicator_code``, not from the records.  Numbers may be sent as text; a
    value that is no number is null here and listed by :func:`unread_values`.
    The catalog is a small fixed lookup and is broadcast by the planner.
    """
    return _typed_records(pages, catalog).drop("sent")


def unread_values(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records whose value was ``sent`` but is no number."""
    return _typed_records(pages, catalog).where("sent is not null and value is null").drop("value")


def widen_records(records: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Long records to the wide raw panel: one row per (code, name, year).

    Null codes group together.  Two different non-null values for one key
    and indicator fail the job.  One conditional aggregate: one exchange.
    """
    aggs = []
    checks = []
    for m in measures:
        mine = F.when(F.col("column_name") == m, F.col("value"))
        aggs += [F.min(mine).alias(f"lo__{m}"), F.max(mine).alias(f"hi__{m}")]
        checks.append(F.col(f"lo__{m}") != F.col(f"hi__{m}"))
    wide = records.groupBy("country_code", "country_name", "year").agg(*aggs)
    conflict = checks[0]
    for c in checks[1:]:
        conflict = conflict | c
    # The check guards the key column, so it runs whenever the table is read.
    year = F.when(
        F.coalesce(conflict, F.lit(False)),
        F.raise_error(
            F.concat(
                F.lit("conflicting values for one key and indicator: "),
                F.coalesce(F.col("country_code"), F.lit("<null>")),
                F.lit(" / "),
                F.col("country_name"),
                F.lit(" / "),
                F.col("year").cast("string"),
            )
        ),
    ).otherwise(F.col("year"))
    return wide.select(
        "country_code",
        "country_name",
        year.cast("int").alias("year"),
        *[F.col(f"hi__{m}").alias(m) for m in measures],
    )


def _country_columns(record: str = "") -> list[Column]:
    """The raw entity columns of a country record, whose fields lie below ``record``."""
    field = lambda name: F.col(f"{record}{name}")
    return [
        field("id").alias("country_code"),
        field("name").alias("country_name"),
        field("region.value").alias("region"),
        field("incomeLevel.value").alias("income_group"),
        F.when(field("capitalCity") != "", field("capitalCity")).alias("capital_city"),
        field("region.value").eqNullSafe(F.lit("Aggregates")).alias("is_aggregate"),
    ]


def country_records(pages: DataFrame) -> DataFrame:
    """One row per distinct record of the usable country pages, as sent."""
    valid = pages.where((F.col("endpoint") == "country") & (F.col("status") == OK))
    return valid.select(F.inline(F.from_json(record_list(), COUNTRY_RECORD))).select(*_country_columns()).distinct()


def dated_country_records(pages: DataFrame) -> DataFrame:
    """Every record of the usable country pages with ``landed`` and its ``place`` on the page.

    ``landed`` is the (landed_at, payload_id) of the first page with the same
    body.  Records are compared by the digest of their page, so no body is shuffled.
    """
    valid = pages.where((F.col("endpoint") == "country") & (F.col("status") == OK))
    records = valid.select("digest", "landed_at", "payload_id", F.posexplode(F.from_json(record_list(), COUNTRY_RECORD)).alias("place", "r"))
    rows = records.select("digest", "landed_at", "payload_id", "place", *_country_columns("r."))
    columns = [c for c in rows.columns if c not in ("landed_at", "payload_id")]
    return rows.groupBy(*columns).agg(F.min(F.struct("landed_at", "payload_id")).alias("landed")).drop("digest")
