"""Refreshes from a whole new source: what they rebuild, and that the star is as if all were rebuilt."""

import datetime as dt

from starmart.jobs.common import changed_sources, feeds, run_start, sources
from starmart.operators import changes as C
from starmart.operators import facts as FX
from starmart.plans import digests, refresh
from starmart.plans.load import initial_load
from starmart.plans.refresh import incremental_refresh, last_run_log
from starmart.plans.warehouse import FACT, REJECTS, Warehouse
from starmart.schemas import DIMENSIONS

RUN = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


def _star(wh):
    natural = FX.to_natural(wh.read(FACT), {t: wh.read(t) for t in DIMENSIONS})
    return sorted(map(tuple, natural.collect())), sorted(r[:3] for r in wh.read(REJECTS).collect())


def test_only_orders_that_a_change_affects_are_rebuilt(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(digests, "ROWS_PER_BUCKET", 3)
    src, fd = sources(spark, small_dir), feeds(spark, small_dir)
    wh, plain = (Warehouse(spark, str(tmp_path / name)) for name in ("wh", "plain"))
    for w in (wh, plain):
        initial_load(w, src, run_start())

    rebuilt = []

    def counted(wh, new_src, *args, whole=refresh._refresh):
        rebuilt.append(new_src.order_lines.count())
        return whole(wh, new_src, *args)
    monkeypatch.setattr(refresh, "_refresh", counted)

    before = _star(wh)
    incremental_refresh(wh, src, RUN)
    assert rebuilt == [] and _star(wh) == before
    assert all((r.appended, r.updated, r.removed) == (0, 0, 0) for r in last_run_log(wh).collect())

    # a few changes, then all; each against a rebuild of everything
    few = C.apply_feeds(src, first_changes(fd))
    for new_src in (few, changed_sources(src, fd)):
        rebuilt.clear()
        incremental_refresh(wh, new_src, RUN)
        digests.forget(plain)
        incremental_refresh(plain, new_src, RUN)
        assert _star(wh) == _star(plain)
        if new_src is few:
            assert 0 < rebuilt[0] < rebuilt[1] / 2


def first_changes(fd):
    """The first changes of each feed."""
    return type(fd)(master_changes=fd.master_changes.where("entity = 'customer'").orderBy("change_seq").limit(2),
                    order_changes=fd.order_changes.orderBy("change_seq").limit(5),
                    line_changes=fd.line_changes.orderBy("change_seq").limit(5))


def test_a_derived_source_is_worked_out_once(spark, small_dir, tmp_path, monkeypatch):
    files = []

    def noted(src, *args, whole=digests.source_digests):
        files.extend(src.order_lines.inputFiles())
        return whole(src, *args)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    initial_load(wh, sources(spark, small_dir), run_start())
    monkeypatch.setattr(digests, "source_digests", noted)
    incremental_refresh(wh, changed_sources(sources(spark, small_dir), feeds(spark, small_dir)), RUN)
    assert files and all("stage-digests" in f for f in files)
