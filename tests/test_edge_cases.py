"""Exact results on a ten-row catalogue that exercises the cleaning and back-fill rules."""

import datetime as dt
import io
import csv

import pytest

from reelhouse.plans import analyses
from reelhouse.plans.catalog import TITLE_COLUMNS, CatalogStar

# Made-up catalogue rows for the test: a case-only duplicate title (s9 and s10),
# padded and unreadable dates, a rating holding the duration, repeated names,
# blank list entries and titles without a country.
EDGE_CSV = '''show_id,type,title,director,cast,country,date_added,release_year,rating,duration,listed_in,description
s1,Movie,Alpha,Ann Lee,"P One, P Two","United States, India","September 25, 2021",2020,PG,90 min,"Comedies, Dramas",plain row
s2,TV Show,Alpha,Ann Lee,,," August 4, 2020",2019,TV-MA,2 Seasons,TV Comedies,same title but other type
s9,Movie,Beta,Zed Gone,,Peru,"May 1, 2019",2001,R,50 min,Dramas,loses to s10
s10,Movie,BETA,Ann Lee,,Canada,"May 1, 2021",1995,R,101 min,Horror Movies,smallest id as text
s3,Movie,Gamma,"Bo Kim, Bo Kim",,"France,","March 7, 2020",1991,74 min,,Comedies,"has ""quotes"""
s4,Movie,Delta,Bo Kim,,,"July 15, 2020",2021,G,80 min,"Comedies, Horror Movies",added before release
s5,TV Show,Epsilon,,,,,2018,,1 Season,Docuseries,
s6,Movie,Zeta,Cy Roe,,India,not a date,2010,PG,,Dramas,bad date and no duration
s7,Movie,Eta,"Ann Lee, Cy Roe",,,"January 1, 2020",2020,PG,95 min,"Comedies,,Dramas ",two donors
s8,Movie,Theta,Cy Roe,,Japan,"June 2, 2020",1995,PG,120 min,Dramas,makes a tie in 2020
'''


@pytest.fixture(scope="module")
def star(spark):
    rows = list(csv.DictReader(io.StringIO(EDGE_CSV)))
    data = [tuple((r[c] if r[c] != "" else None) for c in TITLE_COLUMNS) for r in rows]
    raw = spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in TITLE_COLUMNS))
    return CatalogStar(raw)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_staging(star):
    staged = {r.show_id: r for r in star.stg_titles.collect()}
    assert len(staged) == 9 and "s9" not in staged
    assert staged["s5"].date_added is None and staged["s6"].date_added is None
    assert staged["s2"].date_added == dt.date(2020, 8, 4)
    assert (staged["s3"].duration_minutes, staged["s3"].rating) == (74, "74 min")
    assert (staged["s6"].duration_minutes, staged["s6"].num_seasons) == (None, None)
    assert staged["s2"].num_seasons == 2 and staged["s5"].num_seasons == 1


def test_backfill(star):
    assert rows(star.director_country) == [("Ann Lee", "Canada"), ("Bo Kim", ""), ("Cy Roe", "India")]
    backfilled = rows(star.title_countries.where("show_id in ('s2', 's4', 's5', 's7')"))
    assert backfilled == [("s2", "Canada"), ("s7", "Canada"), ("s7", "India")]


def test_star_sizes_and_keys(star):
    key = star.dim_title.where("show_id = 's1'").collect()[0].title_key
    assert key == "8ddf878039b70767c4a5bcf4f0c4f65e"
    assert (star.dim_genre.count(), star.dim_director.count(), star.dim_country.count()) == (5, 3, 5)
    assert (star.bridge_title_genre.count(), star.bridge_title_director.count(),
            star.bridge_title_country.count()) == (12, 9, 9)


def test_analyses(star):
    assert rows(analyses.director_movie_tv_split(star)) == [("Ann Lee", 3, 1)]
    assert [tuple(r) for r in analyses.top_comedy_country(star).collect()] == [
        ("India", 2), ("Canada", 1), ("France", 1), ("United States", 1)]
    assert [tuple(r) for r in analyses.top_director_by_year(star).collect()] == [
        (2020, "Bo Kim", 2), (2021, "Ann Lee", 2)]
    assert [tuple(r) for r in analyses.avg_duration_by_genre(star).collect()] == [
        ("Dramas", 101.7, 3), ("Horror Movies", 90.5, 2), ("Comedies", 84.8, 4)]
    assert rows(analyses.horror_comedy_directors(star)) == [("Ann Lee", 2, 1), ("Bo Kim", 2, 1)]
    assert [tuple(r) for r in analyses.content_mix_by_year(star).collect()] == [
        (2020, 4, 1, 5, 20.0), (2021, 2, 0, 2, 0.0)]
    assert [tuple(r) for r in analyses.acquisition_lag(star).collect()] == [
        (1991.0, 1, 29.0, 29.0), (1995.0, 2, 25.5, 25.5), (2019.0, 1, 1.0, 1.0), (2020.0, 2, 0.5, 0.5)]
    assert [tuple(r) for r in analyses.acquisition_lag_by_decade(star).collect()] == [
        (1990.0, 3, 26.7, 26.0), (2010.0, 1, 1.0, 1.0), (2020.0, 2, 0.5, 0.5)]


def test_blank_donors_can_be_ignored(star):
    from reelhouse.plans.catalog import director_country
    donors = director_country(star.title_directors, star.known_countries, ignore_blank_donors=True)
    assert rows(donors) == [("Ann Lee", "Canada"), ("Bo Kim", "France"), ("Cy Roe", "India")]


def test_backfill_coverage(star):
    from reelhouse.plans.imputation import backfill_coverage
    # s2 and s7 are filled, s5 has no director, and the donor of s4 is blank.
    assert rows(backfill_coverage(star)) == [(4, 2, 1, 0, 1)]


def test_groups_of_titles_without_an_id_count_zero(spark):
    # Made up for the test: Peru is linked only to a movie without an id.
    data = [("s1", "Movie", "One", "India", "Comedies"), (None, "Movie", "Two", "Peru", "Comedies")]
    raw = spark.createDataFrame([tuple({"show_id": i, "type": k, "title": t, "country": c, "listed_in": g}.get(n) for n in TITLE_COLUMNS)
                                 for i, k, t, c, g in data], ", ".join(f"`{c}` string" for c in TITLE_COLUMNS))
    catalogue = CatalogStar(raw)
    assert [tuple(r) for r in analyses.top_comedy_country(catalogue).collect()] == [("India", 1), ("Peru", 0)]
    assert rows(analyses.genre_country_matrix(catalogue)) == [("Comedies", "India", 1, 1, 0), ("Comedies", "Peru", 0, 0, 0)]


def test_a_line_break_after_a_number_makes_it_unreadable(spark):
    from pyspark.sql import functions as F

    from reelhouse.functions.parsing import read_whole_number
    years = spark.createDataFrame([("2001",), (" 2001 ",), ("2001\n",)], "y string")
    assert [r[0] for r in years.select(read_whole_number(F.col("y"))).collect()] == [2001, 2001, None]
