"""The KPI change log: same rows as the batch job, small writes, and folds that survive a failure."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.helpers import rows_of
from wavelake.operators.daily import ranked_lookups
from wavelake.operators.keyed import precombine
from wavelake.operators.lookups import cell_lookup, offer_lookup
from wavelake.plans.kpi_job import KPI_PRECOMBINE, Staging, kpi_rows
from wavelake.streaming import kpi_log
from wavelake.streaming.kpi_log import current_kpi, log_batch
from wavelake.streaming.usage_streams import narrow_usage

DAY = "2026-06-01"
BATCHES = 4


@pytest.fixture(scope="module")
def usage(spark):
    """Narrowed usage dealt into batches, the lookups, and the KPI of all of it."""
    st = Staging.from_parquet(spark, tables("odd"))
    offers, cells, small = ranked_lookups(offer_lookup(st.ofr), cell_lookup(st.cell_site))
    narrow = narrow_usage(st.egsn, st.egsn_5g)
    dealt = narrow.withColumn("_batch", F.pmod(F.xxhash64(*narrow.columns), F.lit(BATCHES))).cache()
    expected = rows_of(precombine(kpi_rows(st, DAY), ["record_key"], KPI_PRECOMBINE))
    return dealt, offers, cells, small, expected


def _log(spark, usage, scratch, batch_id, fold_every):
    dealt, offers, cells, small, _ = usage
    batch = dealt.filter(F.col("_batch") == batch_id).drop("_batch")
    log_batch(spark, batch, batch_id, f"{scratch}/log", offers, cells, small, f"{scratch}/kpi", DAY, fold_every)


def test_a_batch_that_fails_in_its_fold_is_replayed(spark, scratch, usage, monkeypatch):
    _log(spark, usage, scratch, 0, 2)
    write = kpi_log.write_batch

    def stop_before_the_end(df, folder, batch_id):
        if folder.endswith("/folds"):
            raise OSError("lost")
        write(df, folder, batch_id)

    monkeypatch.setattr(kpi_log, "write_batch", stop_before_the_end)
    with pytest.raises(OSError):
        _log(spark, usage, scratch, 1, 2)
    halfway = rows_of(current_kpi(spark, f"{scratch}/kpi", f"{scratch}/log"))
    monkeypatch.undo()
    for _ in range(2):  # the second time as if the checkpoint had missed the first
        _log(spark, usage, scratch, 1, 2)
        assert rows_of(current_kpi(spark, f"{scratch}/kpi", f"{scratch}/log")) == halfway
    for i in (2, 3):
        _log(spark, usage, scratch, i, 2)
    assert rows_of(current_kpi(spark, f"{scratch}/kpi", f"{scratch}/log")) == usage[-1]
