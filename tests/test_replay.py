"""The one-pass replay equals running one rollup cycle after every load, in order."""

import numpy as np
import pandas as pd
import pytest

from shopmetrics.plans import rollup
from tests.compare import data_dir

BUY = "itemBuyEvent"


def _cycle_rows(rows: pd.DataFrame) -> list[tuple]:
    """Hourly KPIs of one cycle's pending clean rows, computed the plain way."""
    rows = rows.assign(hour=(rows.ts // 3600) * 3600)
    buys = rows[rows.eventType == BUY]
    if buys.empty:
        return []
    out = []
    for h in range(int(buys.hour.min()), int(buys.hour.max()) + 1, 3600):
        hr, hb = rows[rows.hour == h], buys[buys.hour == h]
        revenue = float(hb.item_price.dropna().sum())
        buyers, purchases = hb.partyId.dropna().nunique(), hb.sessionId.dropna().nunique()
        visitors = hr.partyId.dropna().nunique()
        out.append((h, revenue, buyers, purchases, visitors,
                    buyers / visitors if visitors else 0.0, revenue / purchases if purchases else 0.0, h + 3600))
    return out


def epoch_s(s: pd.Series) -> np.ndarray:
    return np.asarray((s.dt.tz_convert("UTC") - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(seconds=1))


def sequential_replay(events: pd.DataFrame) -> list[tuple]:
    ev = events.assign(ts=epoch_s(events.timestamp), load=epoch_s(events.loaded_at))
    deleted = ev.isDeleted.to_numpy().copy()
    clean = ((ev.detectedDuplicate == 0) & (ev.detectedCorruption == 0)).to_numpy()
    out = []
    for load in sorted(ev.load.unique()):
        seen = (ev.load <= load).to_numpy()
        cutoff = (ev.ts[seen].max() // 3600) * 3600
        old = seen & (ev.ts.to_numpy() < cutoff)
        pending = old & (deleted == 0) & clean
        if not pending.any():
            continue
        out += [(int(load),) + r for r in _cycle_rows(ev[pending])]
        deleted[old] = 1
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_sequential_cycles(spark, folder):
    d = data_dir(folder)
    events = pd.read_parquet(f"{d}/shop_events.parquet")
    expected = sorted((int(r[0]), int(r[1]), round(r[2], 6), int(r[3]), int(r[4]), int(r[5]),
                       round(r[6], 9), round(r[7], 6), int(r[8])) for r in sequential_replay(events))
    got = rollup.replay_hourly_cycles(spark, d).collect()
    actual = sorted((int(r.run_at.timestamp()), r.ts_start, round(r.revenue, 6), r.buyers, r.purchases, r.visitors,
                     round(r.cr, 9), round(r.aov, 6), r.ts_end) for r in got)
    assert actual == expected


def test_totals_after_replay_conserve_revenue(spark):
    d = data_dir("sf0.001")
    events = pd.read_parquet(f"{d}/shop_events.parquet")
    clean_live_buys = events[(events.isDeleted == 0) & (events.detectedDuplicate == 0)
                             & (events.detectedCorruption == 0) & (events.eventType == BUY)]
    totals = rollup.totals_after_replay(spark, d).first()
    assert totals.revenue == pytest.approx(float(clean_live_buys.item_price.dropna().sum()))
    assert totals.purchases >= clean_live_buys.sessionId.dropna().nunique()
