"""The incremental refresh equals a full rebuild from the upserted catalogue, and is idempotent."""

import pytest

from reelhouse.plans import changes, incremental, runners
from reelhouse.plans.catalog import CatalogStar
from tests.compare import normalise
from tests.conftest import data_dir


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("folder", ["odd"])
def test_incremental_refresh_equals_full_rebuild(spark, folder):
    path = data_dir(folder)
    raw, feed = runners.title_rows(spark, path), runners.title_changes(spark, path)
    db = "incremental_test"
    incremental.incremental_warehouse_refresh(spark, raw, feed, db)
    full = CatalogStar(changes.apply_changes(raw, feed))
    for name in incremental.STORED[1:]:
        assert _rows(spark.table(f"{db}.{name}")) == _rows(getattr(full, name)), name
    before = {n: _rows(spark.table(f"{db}.{n}")) for n in ["stg_titles", "dim_country", "bridge_title_country"]}
    incremental.refresh_with_changes(spark, feed, db)
    for name, rows in before.items():
        assert _rows(spark.table(f"{db}.{name}")) == rows, name


def test_a_refresh_that_stopped_can_be_repeated(spark, monkeypatch):
    path = data_dir("odd")
    raw, feed = runners.title_rows(spark, path), runners.title_changes(spark, path)
    db = "stopped_test"
    incremental.store_full(spark, raw, db)
    publish = incremental.publish_table

    def stop(df, name, database):
        if name == "dim_title":
            raise RuntimeError("made-up stop with some tables replaced")
        return publish(df, name, database)

    monkeypatch.setattr(incremental, "publish_table", stop)
    with pytest.raises(RuntimeError):
        incremental.refresh_with_changes(spark, feed, db)
    monkeypatch.setattr(incremental, "publish_table", publish)
    incremental.refresh_with_changes(spark, feed, db)
    full = CatalogStar(changes.apply_changes(raw, feed))
    for name in ["stg_titles", "title_genres", "title_countries", "dim_country", "bridge_title_director"]:
        assert _rows(spark.table(f"{db}.{name}")) == _rows(getattr(full, name)), name
