"""Approximate analyses stay within their stated error; quarantine and warehouse builds are whole and repeatable."""

import math

from pyspark.sql import functions as F

from reelhouse.plans import analyses, runners, warehouse
from reelhouse.plans.catalog import TITLE_COLUMNS
from tests.compare import normalise
from tests.conftest import data_dir


def test_approx_top_comedy_country_within_two_percent(spark):
    star = runners.star_from_folder(spark, data_dir("sf0.1"))
    exact = {r.country: r.no_of_comedy_movies for r in analyses.top_comedy_country(star).collect()}
    approx = {r.country: r.approx_comedy_movies for r in analyses.approx_top_comedy_country(star).collect()}
    assert set(approx) == set(exact)
    for country, n in exact.items():
        assert abs(approx[country] - n) <= round(0.02 * n), (country, n, approx[country])


def test_approx_director_reach_within_five_percent_and_exact_when_small(spark):
    star = runners.star_from_folder(spark, data_dir("sf0.1"))
    dated = star.dim_title.where(F.col("date_added").isNotNull()).select(
        "title_key", F.year("date_added").cast("bigint").alias("year_added"))
    exact_df = (dated.join(star.bridge_title_country.join(star.dim_country, "country_key"), "title_key")
                .join(star.bridge_title_director, "title_key")
                .groupBy("country", "year_added").agg(F.countDistinct("director_key").alias("n")))
    exact = {(r.country, r.year_added): r.n for r in exact_df.collect()}
    approx = {(r.country, r.year_added): r.approx_directors for r in analyses.approx_director_reach(star).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        if n <= 100:
            assert approx[key] == n, (key, n, approx[key])
        else:
            assert abs(approx[key] - n) <= 0.05 * n, (key, n, approx[key])


def test_approx_acquisition_lag_rank_error(spark):
    star = runners.star_from_folder(spark, data_dir("sf0.1"))
    lags = (star.dim_title.where(F.col("date_added").isNotNull() & F.col("release_year").isNotNull())
            .select((F.floor(F.col("release_year") / 10) * 10).cast("double").alias("decade"),
                    (F.year("date_added") - F.col("release_year")).alias("lag"))
            .where("lag >= 0"))
    by_decade = {}
    for r in lags.collect():
        by_decade.setdefault(r.decade, []).append(r.lag)
    for r in analyses.approx_acquisition_lag(star).collect():
        values = sorted(by_decade[r.release_decade])
        n = len(values)
        assert r.titles == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r.p50_lag_years), (0.9, r.p90_lag_years)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r, q)


def test_quarantine_splits_every_row_once(spark):
    from reelhouse.operators.contract import label_failures
    from reelhouse.plans.catalog import TITLE_CONTRACT

    raw = runners.title_rows(spark, data_dir("odd"))
    labelled = label_failures(raw, TITLE_CONTRACT)
    assert labelled.count() == raw.count()
    rows = labelled.collect()
    assert all(r.valid == (len(r.failed_rules) == 0) for r in rows)
    assert all(list(r.failed_rules) == sorted(set(r.failed_rules)) for r in rows)
    assert normalise([tuple(r[c] for c in TITLE_COLUMNS) for r in rows]) == normalise([tuple(r) for r in raw.collect()])


def test_build_warehouse_counts_and_rebuild_is_identical(spark):
    raw = runners.title_rows(spark, data_dir("sf0.001"))
    first = {r.relation: (r.n_rows, r.n_failed_checks) for r in warehouse.build_warehouse(spark, raw, "wh_test").collect()}
    assert list(first) == warehouse.WAREHOUSE_RELATIONS
    tables = {n: normalise([tuple(r) for r in spark.table(f"wh_test.{n}").collect()]) for n in first}
    for name, (n_rows, _) in first.items():
        assert len(tables[name]) == n_rows
    second = {r.relation: (r.n_rows, r.n_failed_checks) for r in warehouse.build_warehouse(spark, raw, "wh_test").collect()}
    assert second == first
    for name in first:
        assert normalise([tuple(r) for r in spark.table(f"wh_test.{name}").collect()]) == tables[name]


def test_gated_build_skips_everything_above_a_failed_layer(spark):
    raw = runners.title_rows(spark, data_dir("sf0.001"))
    out = {r.relation: r for r in warehouse.build_warehouse_gated(spark, raw, "wh_gated_test").collect()}
    assert len(out) == 16
    passed = {n for n, r in out.items() if r.status == "built" and r.n_failed_checks == 0}
    for name, r in out.items():
        deps_ok = all(d in passed for d in warehouse.DEPENDENCIES[name])
        assert (r.status == "built") == deps_ok, name
        assert (r.n_rows is None) == (r.status == "skipped")
