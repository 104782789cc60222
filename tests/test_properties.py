"""Property tests: core operators against brute-force Python on generated small rows."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricecast.operators import indicators, ingest
from pricecast.sources import bars
from pricecast.streaming import ingest as stream

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
D0 = dt.date(2024, 1, 1)

series_ids = st.sampled_from(["A", "B", "C"])
days = st.integers(min_value=0, max_value=6).map(lambda k: D0 + dt.timedelta(days=k))
prices = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))


def _delivery_rows(draw_rows):
    """Rows equal in ingest_seq are identical: give each drawn row a distinct seq, then copy some."""
    out = []
    for seq, (sid, d, o, c, copies) in enumerate(draw_rows):
        for _ in range(copies):
            out.append((sid, d, o, c, f"src{seq % 3}", seq))
    return out


deliveries = st.lists(st.tuples(series_ids, days, prices, prices, st.integers(1, 3)), max_size=25)
DELIVERY_SCHEMA = "series_id STRING, date DATE, open DOUBLE, close DOUBLE, source STRING, ingest_seq BIGINT"


def _last_by_key(rows):
    best = {}
    for r in rows:
        k = (r[0], r[1])
        if k not in best or r[5] > best[k][5]:
            best[k] = r
    return best


@SETTINGS
@given(drawn=deliveries, with_text=st.booleans())
def test_dedupe_keeps_the_last_delivery(spark, drawn, with_text):
    rows = _delivery_rows(drawn)
    df = spark.createDataFrame(rows, DELIVERY_SCHEMA)
    if not with_text:
        df = df.drop("source")
    got = {(r["series_id"], r["date"]): tuple(r) for r in bars.dedupe_keep_last(df).collect()}
    want = {k: (r if with_text else r[:4] + r[5:]) for k, r in _last_by_key(rows).items()}
    assert got == want


stored_rows = st.lists(st.tuples(series_ids, days, prices, prices), max_size=12)
VALUES_SCHEMA = "series_id STRING, date DATE, open DOUBLE, close DOUBLE"


@SETTINGS
@given(stored=stored_rows, incoming=stored_rows)
def test_upsert_never_replaces_a_value_by_null(spark, stored, incoming):
    s = dict(((sid, d), (o, c)) for sid, d, o, c in stored)
    i = dict(((sid, d), (o, c)) for sid, d, o, c in incoming)
    sdf = spark.createDataFrame([(k[0], k[1], *v) for k, v in s.items()], VALUES_SCHEMA)
    idf = spark.createDataFrame([(k[0], k[1], *v) for k, v in i.items()], VALUES_SCHEMA)
    merged = ingest.upsert_keep_existing(sdf, idf, values=("open", "close"))
    got = {(r["series_id"], r["date"]): (r["open"], r["close"]) for r in merged.collect()}
    want = {}
    for k in set(s) | set(i):
        old, new = s.get(k, (None, None)), i.get(k, (None, None))
        want[k] = tuple(n if n is not None else o for o, n in zip(old, new))
    assert got == want
    again = ingest.upsert_keep_existing(merged, idf, values=("open", "close"))
    assert {(r["series_id"], r["date"]): (r["open"], r["close"]) for r in again.collect()} == got


closes = st.lists(st.one_of(st.none(), st.floats(min_value=-1e4, max_value=1e4, allow_nan=False)),
                  min_size=1, max_size=15)


@SETTINGS
@given(values=closes, n=st.integers(min_value=1, max_value=5))
def test_rolling_mean_needs_a_full_frame(spark, values, n):
    rows = [("A", D0 + dt.timedelta(days=k), v) for k, v in enumerate(values)]
    df = spark.createDataFrame(rows, "series_id STRING, date DATE, close DOUBLE")
    out = df.select("date", indicators.rolling_mean("close", n).alias("m")).collect()
    got = {r["date"]: r["m"] for r in out}
    for k in range(len(values)):
        frame = values[max(0, k - n + 1): k + 1]
        want = sum(frame) / n if len(frame) == n and all(v is not None for v in frame) else None
        if want is None:
            assert got[D0 + dt.timedelta(days=k)] is None
        else:
            assert got[D0 + dt.timedelta(days=k)] == pytest.approx(want, rel=1e-9, abs=1e-9)


arrivals = st.lists(st.tuples(series_ids, days, st.floats(min_value=1, max_value=100)), max_size=20)
VALID_SCHEMA = ("series_id STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, "
                "ingest_seq BIGINT")


def _stream_brute_force(rows, hwm):
    """A row is stored iff its date is after the stored mark and after every earlier row's date."""
    kept, seen = {}, {}
    for sid, d, c, seq in rows:
        floor = max([x for x in (hwm.get(sid), seen.get(sid)) if x is not None], default=None)
        if floor is None or d > floor:
            kept[(sid, d)] = c
        seen[sid] = d if seen.get(sid) is None else max(seen[sid], d)
    return kept


@SETTINGS
@given(drawn=arrivals, cut=st.integers(min_value=0, max_value=20), mark=st.sampled_from([None, 1, 3]))
def test_stream_rule_does_not_depend_on_batching(spark, drawn, cut, mark):
    rows = [(sid, d, c, seq) for seq, (sid, d, c) in enumerate(drawn)]
    hwm = {} if mark is None else {"A": D0 + dt.timedelta(days=mark)}
    state = spark.createDataFrame(list(hwm.items()), "series_id STRING, max_date DATE")

    def frame(part):
        return spark.createDataFrame([(s, d, c, c, c, c, 1, q) for s, d, c, q in part], VALID_SCHEMA)

    got = {}
    for part in (rows[:cut], rows[cut:]):
        valid = frame(part)
        for r in stream.stored_in_batch(valid, state).collect():
            got[(r["series_id"], r["date"])] = r["close"]
        state = stream.advance_state(state, valid)
    assert got == _stream_brute_force(rows, hwm)


MEMBER_SCHEMA = ("series_id STRING, model STRING, origin_date DATE, sample_id INT, step INT, value DOUBLE, "
                 "produced_at TIMESTAMP")
member_values = st.dictionaries(st.integers(min_value=1, max_value=8),
                                st.one_of(st.none(), st.floats(min_value=-100, max_value=100, allow_nan=False)),
                                max_size=8)


@SETTINGS
@given(last_stored=st.one_of(st.none(), st.integers(min_value=0, max_value=900)),
       k=st.integers(min_value=1, max_value=12), span=st.integers(min_value=0, max_value=900))
def test_backfill_range_bounds(spark, last_stored, k, span):
    from pricecast.operators import ingest as ops

    start_default = dt.date(2020, 1, 1)
    as_of = start_default + dt.timedelta(days=span)
    stored_rows = [] if last_stored is None else [("A", start_default + dt.timedelta(days=last_stored))]
    stored = spark.createDataFrame(stored_rows, "series_id STRING, date DATE")
    series = spark.createDataFrame([("A",)], "series_id STRING")
    got = [(r["chunk"], r["range_start"], r["range_end"]) for r in
           ops.backfill_ranges(series, stored, k, as_of, start_default).orderBy("chunk").collect()]
    start = start_default if last_stored is None else stored_rows[0][1] + dt.timedelta(days=1)
    want = []
    if start <= as_of:
        bounds = [start]
        m = start.year * 12 + start.month - 1 + k
        while dt.date(m // 12, m % 12 + 1, 1) <= as_of:
            bounds.append(dt.date(m // 12, m % 12 + 1, 1))
            m += k
        bounds.append(as_of + dt.timedelta(days=1))
        want = [(i + 1, a, b) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
    assert got == want


@SETTINGS
@given(observed=st.dictionaries(st.integers(min_value=0, max_value=20),
                                st.floats(min_value=1, max_value=100), min_size=1, max_size=10))
def test_fill_calendar_carries_the_latest_close(spark, observed):
    from pricecast.operators import calendar

    rows = [("A", D0 + dt.timedelta(days=d), c) for d, c in observed.items()]
    df = spark.createDataFrame(rows, "series_id STRING, date DATE, close DOUBLE")
    got = {r["date"]: (r["close"], r["is_observed"]) for r in calendar.fill_calendar(df).collect()}
    lo, hi = min(observed), max(observed)
    want = {}
    for d in range(lo, hi + 1):
        src = max(x for x in observed if x <= d)
        want[D0 + dt.timedelta(days=d)] = (observed[src], d in observed)
    assert got == want


FEED_SCHEMA = ("series_id STRING, price_date STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
               "adj_close DOUBLE, volume DOUBLE, source STRING, ingest_seq BIGINT, landed_at TIMESTAMP")
date_texts = st.sampled_from(["2024-01-02", "2024-01-02 00:00:00", " 2024-01-03", "2024-01-04T00:00:00+05:30",
                              "n/a", "", "2024-02-30"])
feed_rows = st.lists(st.tuples(series_ids, st.sampled_from(["s", "t"]), date_texts,
                               st.one_of(st.none(), st.just(float("nan")), st.sampled_from([1.0, 2.0])),
                               st.integers(min_value=0, max_value=20), st.integers(1, 3)), max_size=20)


@SETTINGS
@given(drawn=feed_rows)
def test_feed_quality_against_brute_force(spark, drawn):
    from pricecast.sources import bars as src

    rows = []
    for seq, (sid, source, text, close, late, copies) in enumerate(drawn):
        landed = dt.datetime(2024, 1, 2, 12) + dt.timedelta(days=late)
        rows += [(sid, text, 1.0, 1.0, 1.0, close, None, 1.0, source, seq, landed)] * copies
    got = {(r["series_id"], r["source"]): tuple(r)[2:] for r in
           src.feed_quality(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}

    def parse(text):
        head = text.strip()[:10]
        try:
            return dt.date.fromisoformat(head) if len(head) == 10 and head[4] == "-" and head[7] == "-" else None
        except ValueError:
            return None

    def finite(v):
        return v is not None and v == v  # NaN is the only value not equal to itself

    want = {}
    for key in {(r[0], r[8]) for r in rows}:
        mine = [r for r in rows if (r[0], r[8]) == key]
        deliveries = {r[9]: r for r in mine}
        dated = {s: parse(r[1]) for s, r in deliveries.items()}
        bars_ = {}
        for s, d in dated.items():
            if d is not None:
                bars_.setdefault(d, []).append(deliveries[s])
        want[key] = (
            len(mine), len(mine) - len(deliveries), len(deliveries),
            sum(1 for d in dated.values() if d is None), len(bars_),
            sum(len(v) - 1 for v in bars_.values()),
            sum(1 for v in bars_.values() if len({r[5] for r in v if finite(r[5])}) > 1),
            sum(1 for v in bars_.values() for r in v if not finite(r[5])),
            sum(1 for d, v in bars_.items() for r in v if (r[10].date() - d).days > 7),
            min(bars_) if bars_ else None, max(bars_) if bars_ else None,
        )
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base=st.lists(st.floats(min_value=50, max_value=150), min_size=1, max_size=30),
       days=st.lists(st.integers(min_value=1, max_value=120), min_size=1, max_size=4),
       history=st.sampled_from([0, 10, 60]))
def test_extended_forecast_keeps_the_stored_path_and_its_length(spark, base, days, history):
    from frames import PREDICTION_SCHEMA, prices
    from pricecast.operators import report

    origin = dt.date(2024, 6, 1)
    stored = spark.createDataFrame(
        [(k, "S", origin + dt.timedelta(days=k), "30d", origin, None, None, v, "v", None)
         for k, v in enumerate(base, start=1)], PREDICTION_SCHEMA)
    req = spark.createDataFrame([(i, "S", "custom", 0, 0, d) for i, d in enumerate(days)],
                                "request_id BIGINT, series_id STRING, preset STRING, years INT, months INT, days INT")
    hist = prices(spark, [100.0 + (k % 7) for k in range(history)], series="S", start=dt.date(2024, 1, 1))
    out = report.extend_forecast(req, stored, hist)
    rows = out.collect()
    again = report.extend_forecast(req.repartition(3), stored.repartition(2), hist.repartition(4)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    for i, d in enumerate(days):
        mine = sorted((r for r in rows if r["request_id"] == i), key=lambda r: r["step"])
        assert [r["step"] for r in mine] == list(range(1, d + 1))
        assert [r["date"] for r in mine] == [origin + dt.timedelta(days=k) for k in range(1, d + 1)]
        for r in mine:
            assert r["is_extended"] == (r["step"] > len(base))
            if r["step"] <= len(base):
                assert r["value"] == base[r["step"] - 1]
            else:
                assert r["value"] > 0
