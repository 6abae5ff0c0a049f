"""Jobs that stop between two writes and run again give the result of one clean run."""

import datetime as dt

import pytest

from ridelake.plans import  typed
from ridelake.warehouse import LOAD_LOG, TYPED, Warehouse

from .fixtures import EDGE, stage_rows, write_dataset

NOON = dt.datetime(2024, 3, 10, 12)


class Stopped(RuntimeError):
    pass


def _warehouse(spark):
    bad = dict(booking_id="B7", booking_date="2024-02-30")
    rows = stage_rows([*EDGE, bad]) + stage_rows([*EDGE[:3], *EDGE[5:], bad], load_id=2)
    loads = [(i, f"load/{i}", NOON, "fetched", NOON, None) for i in (1, 2)]
    return Warehouse(spark, write_dataset(spark, rows, current_rows=[], loads=loads))


def _rows(df):
    return sorted(map(repr, (r.asDict() for r in df.collect())))


@pytest.mark.parametrize("table, after", [(LOAD_LOG, False), (LOAD_LOG, True), (TYPED, False), (TYPED, True)])
def test_merge_stopped_at_a_write(spark, monkeypatch, table, after):
    clean = _rows(typed.resume_pending_loads(_warehouse(spark)))
    wh = _warehouse(spark)
    write = wh.store._write

    def stop(name, *args, **kwargs):
        if name == table and not after:
            raise Stopped
        path = write(name, *args, **kwargs)
        if name == table:
            raise Stopped
        return path

    with monkeypatch.context() as patch:
        patch.setattr(wh.store, "_write", stop)
        with pytest.raises(Stopped):
            typed.resume_pending_loads(wh)
    typed.resume_pending_loads(wh)
    assert _rows(wh.typed()) == clean
    assert wh.load_log().where("applied_at is null").count() == 0
    clean_bad = _rows(wh.spark.read.parquet(*wh.store.current_paths("quarantine/pending_from_1")))
    assert len(clean_bad) == len(set(clean_bad)) == 2  # the repeated merge lists no bad value twice
