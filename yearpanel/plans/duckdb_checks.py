"""Check SQL (DuckDB dialect) stating what the panel queries return.

Each constant is one statement over views named as the landed tables
(``countries_raw``, ``indicators_raw``, ``observation_feed``,
``landed_payloads``, ``indicator_catalog``).  The tests run them in DuckDB
and compare with the Spark results; they are written independently of the
Spark code, in plain SQL with integer arithmetic for exact rounding.
"""

from __future__ import annotations

MEASURES = (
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
RATES = MEASURES[1:]

_WS = r"[\s\pZ\x{1c}-\x{1f}\x{85}\x{0b}]"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _clean_rate(c: str) -> str:
    return f"CAST(round_even(CASE WHEN isnan({c}) THEN NULL ELSE {c} END * 100, 0) / 100 AS DOUBLE) + 0.0"


def _mean_away(c: str, digits: int, scale: int = 100) -> str:
    """Exact mean of 2-place values (or whole values, scale 1) rounded half away."""
    p = 10**digits
    units = f"CAST(round({c} * {scale}) AS HUGEINT)" if scale != 1 else f"CAST({c} AS HUGEINT)"
    s = f"SUM({units})"
    n = f"COUNT({c})"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(sign({s}) AS DOUBLE) * "
        f"CAST((2 * abs({s}) * {p} + {scale} * {n}) // (2 * {scale} * {n}) AS DOUBLE) / {p} END"
    )


def _mean_exact(c: str, scale: int = 100) -> str:
    units = f"CAST(round({c} * {scale}) AS HUGEINT)" if scale != 1 else f"CAST({c} AS HUGEINT)"
    return f"CAST(SUM({units}) AS DOUBLE) / (COUNT({c}) * {float(scale)})"


STAR_CTE = (
    "WITH dim AS (SELECT "
    + ", ".join(
        f"{_strip(c)} AS {c}"
        for c in ("country_code", "country_name", "region", "income_group", "capital_city")
    )
    + " FROM countries_raw WHERE NOT is_aggregate), "
    + "fact AS (SELECT r.country_code, CAST(trunc(r.year) AS INTEGER) AS year, "
    + "CAST(round_even(CASE WHEN isnan(r.population_total) THEN NULL ELSE r.population_total END, 0) AS BIGINT)"
    + " AS population_total, "
    + ", ".join(f"{_clean_rate('r.' + m)} AS {m}" for m in RATES)
    + " FROM indicators_raw r WHERE r.country_code IN (SELECT country_code FROM dim)), "
    + "fd AS (SELECT f.*, d.country_name, d.region, d.income_group FROM fact f "
    + "JOIN dim d ON f.country_code = d.country_code) "
)

BUILD_DIM_COUNTRY = STAR_CTE + "SELECT * FROM dim ORDER BY country_name, country_code"

FERTILITY_BY_DECADE = (
    STAR_CTE
    + "SELECT CAST(year - year % 10 AS INTEGER) AS decade, "
    + f"{_mean_away('fertility_rate', 2)} AS avg_children_per_woman, COUNT(*) AS rows_used "
    + "FROM fact WHERE fertility_rate IS NOT NULL GROUP BY 1 ORDER BY 1"
)

LIFE_EXPECTANCY_BY_REGION = (
    STAR_CTE
    + f"SELECT region, {_mean_away('life_expectancy', 1)} AS avg_life_expectancy, "
    + "COUNT(*) AS countries_counted FROM fd WHERE year = 2023 AND life_expectancy IS NOT NULL "
    + "GROUP BY region ORDER BY avg_life_expectancy DESC, region"
)

AGEING_BY_DECADE = (
    STAR_CTE
    + "SELECT CAST(year - year % 10 AS INTEGER) AS decade, "
    + f"{_mean_away('pct_age_0_14', 1)} AS pct_children_0_14, "
    + f"{_mean_away('pct_age_65_plus', 1)} AS pct_elderly_65_plus, "
    + "CAST(sign(SUM(CAST(round(pct_age_0_14 * 100) AS HUGEINT) - CAST(round(pct_age_65_plus * 100) AS HUGEINT))) AS DOUBLE)"
    + " * CAST((2 * abs(SUM(CAST(round(pct_age_0_14 * 100) AS HUGEINT) - CAST(round(pct_age_65_plus * 100) AS HUGEINT)))"
    + " * 10 + 100 * COUNT(*)) // (200 * COUNT(*)) AS DOUBLE) / 10 AS child_minus_elderly_gap "
    + "FROM fact WHERE pct_age_0_14 IS NOT NULL AND pct_age_65_plus IS NOT NULL GROUP BY 1 ORDER BY 1"
)

GROWTH_BY_INCOME_GROUP = (
    STAR_CTE
    + f"SELECT income_group, {_mean_away('population_growth_pct', 2)} AS avg_annual_growth_pct, "
    + "COUNT(*) AS rows_used FROM fd WHERE year >= 2015 AND population_growth_pct IS NOT NULL "
    + "GROUP BY income_group ORDER BY avg_annual_growth_pct DESC, income_group"
)

FASTEST_FERTILITY_TRANSITION = (
    STAR_CTE
    + "SELECT d.country_name AS country, d.region, a.fertility_rate AS fertility_1960, "
    + "b.fertility_rate AS fertility_2023, "
    + "CAST(round(CAST(a.fertility_rate AS DECIMAL(20,2)) - CAST(b.fertility_rate AS DECIMAL(20,2)), 2) AS DOUBLE)"
    + " AS fertility_drop FROM fact a JOIN fact b ON a.country_code = b.country_code "
    + "JOIN dim d ON a.country_code = d.country_code "
    + "WHERE a.year = 1960 AND b.year = 2023 AND a.fertility_rate IS NOT NULL AND b.fertility_rate IS NOT NULL "
    + "ORDER BY fertility_drop DESC, a.country_code LIMIT 10"
)

ENTITY_DECADE_PROFILE = (
    STAR_CTE
    + "SELECT CAST(year - year % 10 AS INTEGER) AS decade, "
    + f"{_mean_away('fertility_rate', 2)} AS fertility_rate, "
    + f"{_mean_away('life_expectancy', 1)} AS life_expectancy, "
    + f"{_mean_away('pct_age_15_64', 1)} AS pct_working_age, "
    + f"{_mean_away('pct_age_65_plus', 1)} AS pct_elderly, "
    + f"{_mean_away('population_total', 0, 1_000_000).replace('CAST(round(population_total * 1000000) AS HUGEINT)', 'CAST(population_total AS HUGEINT)')}"
    + " AS population_millions FROM fd WHERE country_name = 'Meridia, Grand Rep. of' GROUP BY 1 ORDER BY 1"
)

MOST_POPULOUS = (
    STAR_CTE
    + "SELECT country_name, year, population_total FROM fd WHERE year = 2023 "
    + "ORDER BY population_total DESC NULLS LAST, country_code LIMIT 5"
)

ORPHAN_FACTS = (
    STAR_CTE
    + "SELECT CAST(COUNT(*) AS BIGINT) AS orphan_rows FROM indicators_raw r "
    + "WHERE r.country_code IS NULL OR r.country_code NOT IN (SELECT country_code FROM dim)"
)

DUPLICATE_KEYS = (
    "SELECT CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS duplicate_rows FROM "
    "(SELECT COUNT(*) AS n FROM indicators_raw GROUP BY country_code, country_name, year)"
)

_AGE_SUM = " + ".join(f"COALESCE(CAST({c} AS DECIMAL(20,2)), 0)" for c in ("pct_age_0_14", "pct_age_15_64", "pct_age_65_plus"))

AGE_SHARE_CHECK = (
    STAR_CTE
    + f"SELECT CAST(COUNT(*) FILTER (WHERE abs({_AGE_SUM} - 100) > 1.0) AS BIGINT) AS bad_rows_as_coded, "
    + f"CAST(COUNT(*) FILTER (WHERE abs({_AGE_SUM} - 100) > 1.0 AND pct_age_0_14 IS NOT NULL "
    + "AND pct_age_15_64 IS NOT NULL AND pct_age_65_plus IS NOT NULL) AS BIGINT) AS bad_rows_complete_only FROM fact"
)

MISSING_PROFILE = (
    STAR_CTE
    + "SELECT indicator, CASE WHEN total = 0 THEN NULL ELSE CAST(q + CASE WHEN 2 * r > total "
    + "OR (2 * r = total AND q % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100 END AS missing_pct FROM ("
    + "SELECT indicator, total, (nulls * 10000) // total AS q, nulls * 10000 - ((nulls * 10000) // total) * total AS r"
    + " FROM ("
    + " UNION ALL ".join(
        f"SELECT '{m}' AS indicator, CAST(COUNT(*) FILTER (WHERE {m} IS NULL) AS HUGEINT) AS nulls, "
        f"CAST(COUNT(*) AS HUGEINT) AS total FROM fact"
        for m in MEASURES
    )
    + ")) ORDER BY missing_pct DESC NULLS LAST, indicator"
)

COVERAGE_SUMMARY = (
    STAR_CTE
    + "SELECT CAST(COUNT(DISTINCT country_code) AS BIGINT) AS countries_covered, "
    + "MIN(year) AS first_year, MAX(year) AS last_year FROM fact"
)

COUNT_REAL_VS_AGGREGATE = (
    "SELECT CAST(COUNT(*) FILTER (WHERE NOT is_aggregate) AS BIGINT) AS real_entities, "
    "CAST(COUNT(*) FILTER (WHERE is_aggregate) AS BIGINT) AS aggregates FROM countries_raw"
)

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}"
    for t in ("countries_raw", "indicators_raw", "observation_feed", "landed_payloads")
)

YEAR_GAP_DETECTION = (
    STAR_CTE
    + "SELECT s.country_code, CAST(g.y AS INTEGER) AS missing_year FROM "
    + "(SELECT country_code, MIN(year) AS lo, MAX(year) AS hi FROM fact GROUP BY 1) s, "
    + "LATERAL (SELECT unnest(range(s.lo, s.hi + 1)) AS y) g "
    + "WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.country_code = s.country_code AND f.year = g.y)"
)

ENTITY_COMPLETENESS = (
    STAR_CTE
    + "SELECT d.country_code, CAST(COUNT(f.year) AS BIGINT) AS fact_rows, "
    + "CASE WHEN COUNT(f.year) = 0 THEN NULL ELSE 100.0 * SUM("
    + " + ".join(f"CAST(f.{m} IS NOT NULL AS INTEGER)" for m in MEASURES)
    + f") / ({len(MEASURES)} * COUNT(f.year)) END AS filled_pct "
    + "FROM dim d LEFT JOIN fact f ON d.country_code = f.country_code GROUP BY d.country_code"
)

DECADE_TREND_ALL_MEASURES = (
    STAR_CTE
    + " UNION ALL ".join(
        f"SELECT CAST(year - year % 10 AS INTEGER) AS decade, '{m}' AS measure, "
        f"{_mean_exact(m, 1 if m == 'population_total' else 100)} AS mean_value, "
        f"CAST(COUNT({m}) AS BIGINT) AS rows_used FROM fact GROUP BY 1"
        for m in MEASURES
    )
)

REGION_SLICE = STAR_CTE + "SELECT * FROM fact"

WIDE_TO_LONG_PANEL = STAR_CTE + " UNION ALL ".join(
    f"SELECT country_code, year, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM fact WHERE {m} IS NOT NULL"
    for m in MEASURES
)

TOP_POPULOUS_PER_REGION = (
    STAR_CTE
    + "SELECT region, year, CAST(rank AS INTEGER) AS rank, country_code, population_total FROM ("
    + "SELECT region, year, country_code, population_total, row_number() OVER (PARTITION BY region, year "
    + "ORDER BY population_total DESC, country_code) AS rank FROM (SELECT DISTINCT region, year, country_code, "
    + "population_total FROM fd WHERE population_total IS NOT NULL)) WHERE rank <= 3"
)

REGION_RANK_BY_YEAR = (
    STAR_CTE
    + "SELECT year, region, avg_life_expectancy, CAST(rank() OVER (PARTITION BY year ORDER BY "
    + "avg_life_expectancy DESC) AS INTEGER) AS region_rank FROM ("
    + f"SELECT year, region, {_mean_exact('life_expectancy')} AS avg_life_expectancy FROM fd "
    + "WHERE life_expectancy IS NOT NULL GROUP BY year, region)"
)

_FEED_KEYED = "SELECT *, CAST(date AS INTEGER) AS year FROM observation_feed"

LATEST_VINTAGE_SNAPSHOT = (
    "SELECT indicator_code, country_code, country_name, year, "
    "arg_max_null(value, (published_at, received_at, value IS NOT NULL, COALESCE(value, 0))) AS value, "
    "MAX(published_at) AS published_at "
    f"FROM ({_FEED_KEYED}) GROUP BY 1, 2, 3, 4"
)

PANEL_AS_OF = (
    "SELECT indicator_code, country_code, country_name, year, "
    "arg_max_null(value, (published_at, received_at, value IS NOT NULL, COALESCE(value, 0))) AS value, "
    "MAX(published_at) AS published_at "
    f"FROM ({_FEED_KEYED}) WHERE received_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY 1, 2, 3, 4"
)

FEED_EXACT_REPEATS = (
    "SELECT batch_id, CAST(SUM(n) AS BIGINT) AS rows, CAST(SUM(n - 1) AS BIGINT) AS repeated_rows FROM ("
    "SELECT batch_id, COUNT(*) AS n FROM observation_feed GROUP BY batch_id, indicator_code, country_code,"
    " country_name, date, value, published_at, received_at) GROUP BY batch_id"
)

_DELAY_US = "(epoch_us(received_at) - epoch_us(published_at))"

LATE_ARRIVAL_REPORT = (
    "SELECT batch_id, CAST(COUNT(*) AS BIGINT) AS rows, "
    f"CAST(COUNT(*) FILTER (WHERE {_DELAY_US} > 86400000000) AS BIGINT) AS late_rows, "
    f"CAST(MAX({_DELAY_US}) // 1000000 AS BIGINT) AS max_delay_seconds FROM observation_feed GROUP BY batch_id"
)

LATE_ROW_QUARANTINE = (
    "SELECT batch_id, indicator_code, country_code, country_name, date, value, published_at, received_at, "
    f"CAST({_DELAY_US} // 1000000 AS BIGINT) AS delay_seconds FROM observation_feed "
    f"WHERE {_DELAY_US} > 604800000000"
)

UNMAPPED_INDICATOR_REPORT = (
    "WITH codes AS (SELECT indicator_code FROM observation_feed UNION "
    "SELECT indicator_code FROM landed_payloads WHERE indicator_code IS NOT NULL) "
    "SELECT c.indicator_code, k.indicator_code IS NOT NULL AS in_catalog, k.column_name, "
    "CAST((SELECT COUNT(*) FROM observation_feed f WHERE f.indicator_code = c.indicator_code) AS BIGINT) AS feed_rows, "
    "CAST((SELECT COUNT(*) FROM landed_payloads p WHERE p.indicator_code = c.indicator_code) AS BIGINT) AS payload_pages "
    "FROM codes c LEFT JOIN indicator_catalog k ON c.indicator_code = k.indicator_code"
)

def oracle_queries() -> dict[str, str]:
    """Query name to its check SQL."""
    return {
        "build_dim_country": BUILD_DIM_COUNTRY,
        "fertility_by_decade": FERTILITY_BY_DECADE,
        "life_expectancy_by_region": LIFE_EXPECTANCY_BY_REGION,
        "ageing_by_decade": AGEING_BY_DECADE,
        "growth_by_income_group": GROWTH_BY_INCOME_GROUP,
        "fastest_fertility_transition": FASTEST_FERTILITY_TRANSITION,
        "entity_decade_profile": ENTITY_DECADE_PROFILE,
        "most_populous": MOST_POPULOUS,
        "orphan_facts": ORPHAN_FACTS,
        "duplicate_keys": DUPLICATE_KEYS,
        "age_share_check": AGE_SHARE_CHECK,
        "missing_profile": MISSING_PROFILE,
        "coverage_summary": COVERAGE_SUMMARY,
        "count_real_vs_aggregate": COUNT_REAL_VS_AGGREGATE,
        "row_counts": ROW_COUNTS,
        "year_gap_detection": YEAR_GAP_DETECTION,
        "entity_completeness": ENTITY_COMPLETENESS,
        "decade_trend_all_measures": DECADE_TREND_ALL_MEASURES,
        "region_slice": REGION_SLICE,
        "wide_to_long_panel": WIDE_TO_LONG_PANEL,
        "top_populous_per_region": TOP_POPULOUS_PER_REGION,
        "region_rank_by_year": REGION_RANK_BY_YEAR,
        "latest_vintage_snapshot": LATEST_VINTAGE_SNAPSHOT,
        "panel_as_of": PANEL_AS_OF,
        "feed_exact_repeats": FEED_EXACT_REPEATS,
        "late_arrival_report": LATE_ARRIVAL_REPORT,
        "late_row_quarantine": LATE_ROW_QUARANTINE,
        "unmapped_indicator_report": UNMAPPED_INDICATOR_REPORT,
    }
