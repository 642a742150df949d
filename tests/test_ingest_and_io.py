"""Page validation and flattening, CSV round trip and catalog publishing.

Page bodies here are made up for the test: valid pages, a cut-off body, a
one-element error envelope, a null record list and a repeated page.
"""

from __future__ import annotations

import datetime as dt
import json

from pathlib import Path

import pytest

from tests.compare import same_multiset
from yearpanel.plans import ingest, jobs
from yearpanel.plans.star import Star
from yearpanel.schemas import COUNTRIES_RAW, INDICATOR_CATALOG, LANDED_PAYLOADS
from yearpanel.sources import payloads as P
from yearpanel.sources.catalog import run_sql
from yearpanel.sources.tables import PanelSource

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def page(records) -> str:
    return json.dumps([{"page": 1, "pages": 1}, records])


def rec(code, name, year, value):
    return {"countryiso3code": code, "country": {"id": "X", "value": name}, "date": str(year), "value": value}


PAGES = [
    (1, "indicator", "A.TFR", 1, T0, page([rec("AB000001", "Ab", 2000, 2.5), rec("", "Low income", 2000, 4.0)])),
    (2, "indicator", "A.LE", 1, T0 + dt.timedelta(hours=1), page([rec("AB000001", "Ab", 2000, 70.25)])),
    (3, "indicator", "A.TFR", 1, T0 + dt.timedelta(hours=2), page([rec("AB000001", "Ab", 2000, 2.5), rec("", "Low income", 2000, 4.0)])),
    (4, "indicator", "A.TFR", 2, T0 + dt.timedelta(hours=3), '[{"page":2},[{"countryiso3code":"AB'),
    (5, "indicator", "A.TFR", 3, T0 + dt.timedelta(hours=4), '[{"message":[{"id":"120"}]}]'),
    (6, "indicator", "A.LE", 2, T0 + dt.timedelta(hours=5), page(None)),
    (7, "indicator", "A.UNMAPPED", 1, T0 + dt.timedelta(hours=6), page([rec("AB000001", "Ab", 2000, 9.0)])),
]

CATALOG = [
    ("A.TFR", "fertility_rate", "births", "Population"),
    ("A.LE", "life_expectancy", "years", "Population"),
    ("A.UNMAPPED", None, "people", "Population"),
]


@pytest.fixture()
def landed(spark):
    return spark.createDataFrame(PAGES, LANDED_PAYLOADS), spark.createDataFrame(CATALOG, INDICATOR_CATALOG)


def test_validation_statuses(landed):
    payloads, _ = landed
    got = {r.payload_id: (r.status, r.records) for r in P.payload_validation(payloads).collect()}
    assert got == {
        1: ("ok", 2),
        2: ("ok", 1),
        3: ("repeat", 2),
        4: ("unparsable", 0),
        5: ("bad_envelope", 0),
        6: ("empty", 0),
        7: ("ok", 1),
    }


def test_indicator_pages_widen(spark, landed, scratch_dir):
    payloads, catalog = landed
    wide = ingest.ingest_indicator_pages(spark, payloads, catalog, scratch_dir)
    got = {(r.country_code, r.country_name, r.year): (r.fertility_rate, r.life_expectancy) for r in wide.collect()}
    assert got == {("AB000001", "Ab", 2000): (2.5, 70.25), (None, "Low income", 2000): (4.0, None)}
    reasons = {r.payload_id: r.reason for r in spark.read.parquet(f"{scratch_dir}/quarantine").collect()}
    assert reasons == {4: "unparsable", 5: "bad_envelope"}


def test_conflicting_values_fail(spark, landed, scratch_dir):
    payloads, catalog = landed
    clash = spark.createDataFrame(
        [(9, "indicator", "A.TFR", 9, T0, page([rec("AB000001", "Ab", 2000, 3.5)]))], LANDED_PAYLOADS
    )
    with pytest.raises(Exception, match="conflicting values"):
        ingest.ingest_indicator_pages(spark, payloads.unionByName(clash), catalog, scratch_dir)


def test_country_pages(spark, scratch_dir):
    body = json.dumps(
        [
            {"page": 1},
            [
                {"id": "AB000001", "name": "Ab ", "region": {"value": "North "}, "incomeLevel": {"value": "High income"}, "capitalCity": "Abville"},
                {"id": "AG000002", "name": "Group", "region": {"value": "Aggregates"}, "incomeLevel": {"value": "Aggregates"}, "capitalCity": ""},
                {"id": "AG000003", "name": "Padded", "region": {"value": "Aggregates "}, "incomeLevel": {"value": "x"}, "capitalCity": ""},
            ],
        ]
    )
    payloads = spark.createDataFrame([(1, "country", None, 1, T0, body), (2, "country", None, 1, T0, body)], LANDED_PAYLOADS)
    rows = {r.country_code: r for r in ingest.ingest_country_pages(spark, payloads, scratch_dir).collect()}
    assert len(rows) == 3
    assert rows["AB000001"].country_name == "Ab " and rows["AB000001"].region == "North "
    assert rows["AG000002"].is_aggregate is True and rows["AG000002"].capital_city is None
    assert rows["AG000003"].is_aggregate is False


def test_csv_round_trip_keeps_odd_text(spark, scratch_dir):
    # Made-up entity rows with padding, tabs, quotes, commas, accents and nulls.
    rows = [
        ("AB000001", " Ab, Rep. of ", "North ", "High income", None, False),
        ("AB000002", "O'Neill \"Isle\"", "\tSouth", " Low income", "", True),
        ("AB000003", "Ébène", "East\t", "Upper middle income", "Ville, Nord", False),
    ]
    df = spark.createDataFrame(rows, COUNTRIES_RAW)
    back = jobs.csv_round_trip(spark, df, f"{scratch_dir}/csv")
    assert same_multiset(back.collect(), df.collect())


def test_csv_quotes_what_needs_it(spark, scratch_dir):
    df = spark.createDataFrame([(" a", None, 1), ("", 'x"y,\r\nz', None), ("b\\", "c d", 3)], "p string, q string, n int")
    jobs.write_csv(df.coalesce(1), f"{scratch_dir}/csv")
    (part,) = Path(f"{scratch_dir}/csv").glob("*.txt")
    assert part.read_bytes() == b'p,q,n\n" a",,1\n"","x""y,\r\nz",\nb\\,c d,3\n'
    assert same_multiset(jobs.read_csv(spark, f"{scratch_dir}/csv", df.schema).collect(), df.collect())


def test_star_survives_csv(spark, odd, scratch_dir):
    star = Star(spark, odd)
    want = star.fact().join(star.dim, "country_code").collect()
    for _ in range(2):  # a rerun replaces the exports
        assert same_multiset(jobs.star_csv_exchange(spark, odd, scratch_dir).collect(), want)


def test_csv_round_trip_on_odd_folder(spark, odd, scratch_dir):
    back = jobs.csv_round_trip_raw(spark, odd, f"{scratch_dir}/countries")
    assert same_multiset(back.collect(), PanelSource(spark, odd).countries_raw.collect())


def test_malformed_csv_fails(spark, scratch_dir):
    path = f"{scratch_dir}/bad"
    spark.createDataFrame([("a,b,c,d,e,f",), ("A,B,C,D,E,notabool",)], "value string").coalesce(1).write.text(path)
    from yearpanel.sources.csv_io import read_csv

    with pytest.raises(Exception):
        read_csv(spark, path, COUNTRIES_RAW).collect()


def test_publish_twice_is_idempotent(spark, sf001):
    first = sorted(tuple(r) for r in jobs.publish_star_schema(spark, sf001).collect())
    second = sorted(tuple(r) for r in jobs.publish_star_schema(spark, sf001).collect())
    assert first == second
    assert spark.table("fact_demographics").schema["year"].dataType.simpleString() == "int"
    assert spark.table("fact_demographics").schema["population_total"].dataType.simpleString() == "bigint"


def test_sql_runs_over_the_tables_of_the_folder_given(spark, sf001, odd):
    count = "select count(*) as n from fact_demographics"
    for folder in (odd, sf001):
        (row,) = jobs.run_sql_file(spark, folder, count).collect()
        published = {r.table_name: r.row_count for r in jobs.publish_star_schema(spark, folder).collect()}
        assert published["fact_demographics"] == row.n
    assert run_sql(spark, f"{count} where country_code = :code;", {"code": "it's"}).first().n == 0


def test_bundled_sql_counts_youthful_entities(spark, sf001):
    star = Star(spark, sf001)
    region = {r.country_code: r.region for r in star.dim.collect()}
    expected = {}
    for r in star.fact().collect():
        if r.pct_age_0_14 is not None and r.pct_age_0_14 >= 40:
            codes, last = expected.setdefault(region[r.country_code], (set(), 0))
            expected[region[r.country_code]] = (codes | {r.country_code}, max(last, r.year))
    got = {r.region: (r.entities, r.last_year) for r in jobs.run_sql_file(spark, sf001).collect()}
    assert got == {k: (len(codes), last) for k, (codes, last) in expected.items()}


def test_text_after_a_page_is_unparsable(spark):
    bodies = ['[{"page":1},[{"a":1}]]', '[{"page":1},[{"a":1}]] stray', '[{"page":1},[{"a":1}]],[2]', "[1"]
    pages = P.parsed_pages(spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "payload_id long, body string"))
    assert [r.status for r in pages.orderBy("payload_id").collect()] == ["ok", "unparsable", "unparsable", "unparsable"]


@pytest.mark.parametrize(
    ("body", "status", "records"),
    [
        ('[{"page":1},[{"a":1}] ] ]', "unparsable", 0),
        ('[{"page":1},[{"a":1}]] ] and more', "unparsable", 0),
        ("[{'page':1},[{'a':1}]]", "unparsable", 0),
        ("[1,[NaN]]", "unparsable", 0),
        ("", "unparsable", 0),
        (None, "unparsable", 0),
        ("7", "bad_envelope", 0),
        ('"[1,[2]]"', "bad_envelope", 0),
        ("[1,[2],3]", "bad_envelope", 0),
        (' [1, [ ]]\n', "empty", 0),
        ("[1, null]", "empty", 0),
        ("[1,[null]]", "ok", 1),
        ("[1,[2,[]]]", "ok", 2),
        ('[1,{"a":null}]', "ok", 0),
        ('[1,"x,[]"]', "ok", 0),
        ("[1,5]", "ok", 0),
    ],
)
def test_pages_are_read_strictly(spark, body, status, records):
    (page,) = P.parsed_pages(spark.createDataFrame([(body,)], "body string")).collect()
    assert (page.status, page.records) == (status, records)


def test_numbers_sent_as_text(spark, scratch_dir):
    rows = [rec("AB000001", "Ab", 2000, "1.5"), rec("AB000001", "Ab", 2001, "unknown"), rec("AB000001", "Ab", 2002, 12345678.25), rec("AB000001", "Ab", 2003, None)]
    payloads = spark.createDataFrame([(1, "indicator", "A.TFR", 1, T0, page(rows)), (2, "indicator", "A.TFR", 1, T0, '[1,{"date":"1999"}]')], LANDED_PAYLOADS)
    wide = ingest.ingest_indicator_pages(spark, payloads, spark.createDataFrame(CATALOG, INDICATOR_CATALOG), scratch_dir)
    assert {r.year: r.fertility_rate for r in wide.collect()} == {2000: 1.5, 2001: None, 2002: 12345678.25, 2003: None}
    (unread,) = spark.read.parquet(f"{scratch_dir}/unread_values").collect()
    assert (unread.payload_id, unread.year, unread.sent) == (1, 2001, "unknown")


def test_metadata_changes(spark):
    old = spark.createDataFrame(
        [("AB000001", "Ab", "North ", "High income", None, False), ("AB000002", "Cd", "South", "Low income", None, False)],
        COUNTRIES_RAW,
    )
    new = spark.createDataFrame(
        [("AB000001", "Ab", "North", "High income", None, False), ("AB000002", "Cd", "South", "High income", None, False)],
        COUNTRIES_RAW,
    )
    got = [tuple(r) for r in ingest.metadata_changes(new, old).collect()]
    assert got == [("AB000002", "South", "South", "Low income", "High income")]
