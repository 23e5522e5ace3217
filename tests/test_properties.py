"""Results do not depend on row order or partitioning, and repeated loads change nothing."""

from pyspark.sql import functions as F

from reelhouse.plans import analyses, runners
from reelhouse.plans.catalog import CatalogStar
from reelhouse.sources.sinks import replace_load
from tests.compare import normalise
from tests.conftest import data_dir


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_star_and_analyses_ignore_row_order_and_partitioning(spark):
    raw = runners.title_rows(spark, data_dir("odd"))
    shuffled = raw.orderBy(F.rand(11)).repartition(7)
    a, b = CatalogStar(raw), CatalogStar(shuffled)
    for name in ["stg_titles", "title_countries", "dim_director", "bridge_title_genre"]:
        assert _rows(getattr(a, name)) == _rows(getattr(b, name)), name
    for fn in (analyses.top_comedy_country, analyses.top_director_by_year, analyses.acquisition_lag,
               analyses.horror_comedy_directors):
        assert _rows(fn(a)) == _rows(fn(b)), fn.__name__


def test_replace_load_twice_keeps_one_copy(spark):
    raw = runners.title_rows(spark, data_dir("sf0.001"))
    first = replace_load(raw, "raw_prop", "titles")
    second = replace_load(raw, "raw_prop", "titles")
    assert first == second == raw.count()
    assert _rows(spark.table("raw_prop.titles")) == _rows(raw)
