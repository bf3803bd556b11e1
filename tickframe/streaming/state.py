"""Per-key state functions for the streaming jobs (``applyInPandasWithState``).

Each function receives the new rows of one key in a micro-batch and the
key's state, merges them, and emits the key's current result rows.  The
sinks keep the latest emission per key, so a correction or a late bar
replaces what the key emitted before instead of adding to it.

Rows are handled as whole columns, and a key's state is one Arrow record
batch of them, so the work per delivered bar stays small.  A key is a ticker:
each key of a micro-batch has a fixed cost that far exceeds that of its rows,
so finer keys (a ticker's years) would cost more than they save.  Deliveries of one
day are ordered like in the batch jobs: by load time and file name, then by
exchange and prices (NULL lowest) to break ties between different rows of one file.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tickframe.operators.indicators import BB_LENGTH, BB_WIDTH, RSI_LENGTH

STATE = "rows binary"
_PRICES = ["open", "high", "low", "close", "adj_close"]
_BARS = pa.schema([("day", pa.int32()), ("valid", pa.bool_()), ("loaded_at", pa.timestamp("us")), ("file_name", pa.string()),
                   ("exchange", pa.string()), *((c, pa.float64()) for c in [*_PRICES, "volume"])])


def _stored(state, schema: pa.Schema) -> dict[str, np.ndarray]:
    """The columns of a key's state; without state, no rows."""
    if not state.exists:
        return {f.name: np.empty(0, f.type.to_pandas_dtype()) for f in schema}
    batch = pa.ipc.read_record_batch(pa.py_buffer(state.get[0]), schema)
    return {name: batch.column(name).to_numpy(zero_copy_only=False) for name in schema.names}


def _store(state, rows: dict[str, np.ndarray], schema: pa.Schema) -> None:
    batch = pa.record_batch([pa.array(rows[f.name], f.type) for f in schema], schema=schema)
    state.update((batch.serialize().to_pybytes(),))


def _joined(chunk: pd.DataFrame, rows: dict[str, np.ndarray], **added) -> dict[str, np.ndarray]:
    """The new rows, then the known ones. ``added`` columns have one value in all new rows."""
    return {name: np.concatenate([np.full(len(chunk), added[name], old.dtype) if name in added
                                  else chunk[name].to_numpy(old.dtype), old]) for name, old in rows.items()}


def _current(pdfs: Iterator[pd.DataFrame], rows: dict[str, np.ndarray], **added) -> dict[str, np.ndarray]:
    """The latest delivery of each day, in order of the days. A repeated delivery
    leaves the known row in place."""
    for chunk in pdfs:
        if not len(chunk):
            continue
        rows = _joined(chunk, rows, **added)
        day = rows["day"]
        _, at, which, n = np.unique(day, return_index=True, return_inverse=True, return_counts=True)
        some = np.flatnonzero(n[which] > 1)
        if len(some):  # only days with several deliveries need an order
            shared = {name: values[some] for name, values in rows.items()}
            numbers = [np.where(np.isnan(shared[c]), -np.inf, shared[c]) for c in ["volume", *_PRICES[::-1]]]
            texts = [pd.factorize(pd.Series(shared[c]).fillna(""), sort=True)[0] for c in ("exchange", "file_name")]
            order = some[np.lexsort([*numbers, *texts, shared["loaded_at"], shared["day"]])]
            at[n > 1] = order[np.append(day[order][1:] != day[order][:-1], True)]
        rows = {name: values[at] for name, values in rows.items()}
    return rows


# ---------------------------------------------------------------------------
# Monthly dollar volume per ticker, reported per month
# ---------------------------------------------------------------------------

MONTHLY_OUTPUT = ("ticker string, month date, bars bigint, dollar_volume double, "
                  "null_volume bigint")


def monthly_dollar_volume_state(key, pdfs, state):
    """State: the current delivery of each date of one ticker.
    Emits the totals over current, valid bars of every month of the ticker
    (a month left without valid bars reports zero bars)."""
    rows = _current(pdfs, _stored(state, _BARS))
    _store(state, rows, _BARS)
    months, which = np.unique(rows["day"].astype("datetime64[D]").astype("datetime64[M]"), return_inverse=True)
    traded = rows["valid"] & ~np.isnan(rows["volume"])
    bars, with_volume = (np.bincount(which[some], minlength=len(months)) for some in (rows["valid"], traded))
    value = np.bincount(which[traded], (rows["adj_close"] * rows["volume"] / 1e6)[traded], len(months))
    yield pd.DataFrame({
        "ticker": [key[0]] * len(months), "month": ((months + 1).astype("datetime64[D]") - 1).tolist(),
        "bars": bars, "dollar_volume": np.where(with_volume > 0, value, np.nan), "null_volume": bars - with_volume})


# ---------------------------------------------------------------------------
# Delivery quality per ticker, reported per file
# ---------------------------------------------------------------------------

#: Volumes are compared as whole numbers, so NULL needs a value of its own.
NO_VOLUME = -2 ** 63
_DELIVERED = pa.schema([("day", pa.int32()), ("loaded_at", pa.timestamp("us")), ("volume", pa.int64()),
                        *((c, pa.float64()) for c in _PRICES), ("exchange", pa.string()), ("file_name", pa.string()),
                        ("late", pa.bool_()), ("invalid", pa.bool_()), ("copies", pa.int64())])
QUALITY_OUTPUT = ("ticker string, file_name string, rows bigint, repeated bigint, "
                  "late bigint, corrections bigint, invalid bigint, first_loaded timestamp_ntz")


def _shared_days(rows: dict[str, np.ndarray]) -> np.ndarray:
    """Where the rows are whose day has others too."""
    _, which, n = np.unique(rows["day"], return_inverse=True, return_counts=True)
    return np.flatnonzero(n[which] > 1)


def _bits(rows: dict[str, np.ndarray], at: np.ndarray) -> list[tuple]:
    """The prices of some rows in a form in which NULL equals NULL."""
    return list(zip(*((rows[c][at] + 0.0).view(np.int64).tolist() for c in _PRICES), strict=True))


def _counted(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Each distinct row of each file once, with its number of copies."""
    at = _shared_days(rows)
    if not len(at):
        return rows
    known: dict[tuple, int] = {}
    copies, keep = rows["copies"].copy(), np.ones(len(rows["day"]), bool)
    fields = [rows[c][at].tolist() for c in ("day", "loaded_at", "volume", "exchange", "file_name")]
    for i, *row in zip(at.tolist(), *fields, _bits(rows, at), strict=True):
        first = known.setdefault(tuple(row), i)
        if first != i:
            copies[first] += copies[i]
            keep[i] = False
    return {name: values[keep] for name, values in (rows | {"copies": copies}).items()}


def _repeats_and_corrections(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Copies of each row beyond the first, which is in the least file name, and
    whether an earlier load of its day had other prices."""
    repeated, corrected = rows["copies"] - 1, np.zeros(len(rows["day"]), bool)
    at = _shared_days(rows)
    at = at[np.lexsort([pd.factorize(rows["file_name"][at], sort=True)[0], rows["loaded_at"][at], rows["day"][at]])]
    seen, earlier, now, last = set(), set(), set(), (None, None)
    fields = [rows[c][at].tolist() for c in ("day", "loaded_at", "volume", "exchange")]
    for i, day, loaded, volume, exchange, prices in zip(at.tolist(), *fields, _bits(rows, at), strict=True):
        if day != last[0]:
            seen, earlier, now = set(), set(), set()
        elif loaded != last[1]:
            earlier, now = earlier | now, set()
        last = day, loaded
        corrected[i] = len(earlier) > 1 or (len(earlier) == 1 and prices not in earlier)
        now.add(prices)
        row = loaded, volume, exchange, prices
        repeated[i] += row in seen
        seen.add(row)
    return repeated, corrected


def bar_quality_state(key, pdfs, state):
    """State: every distinct delivered row of one ticker, by file, with
    its copy count.  Emits, per file that delivered rows of the ticker, the rows,
    repeats (copies beyond the first, which is in the least file name), late
    rows, corrections (an earlier load of the same day with other prices exists)
    and invalid rows it contributed."""
    rows = _stored(state, _DELIVERED)
    for chunk in pdfs:
        if len(chunk):
            rows = _counted(_joined(chunk, rows, copies=1))
    _store(state, rows, _DELIVERED)
    repeated, corrected = _repeats_and_corrections(rows)
    which, files = pd.factorize(rows["file_name"])
    copies, first = rows["copies"], np.full(len(files), np.iinfo(np.int64).max)
    np.minimum.at(first, which, rows["loaded_at"].astype("datetime64[us]").astype(np.int64))

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(which, values, len(files)).astype(np.int64)

    yield pd.DataFrame({
        "ticker": [key[0]] * len(files), "file_name": files,
        "rows": total(copies), "repeated": total(repeated), "late": total(copies * rows["late"]),
        "corrections": total(copies * corrected), "invalid": total(copies * rows["invalid"]),
        "first_loaded": first.astype("datetime64[us]")})


# ---------------------------------------------------------------------------
# Recursive daily indicators per ticker
# ---------------------------------------------------------------------------

_SMOOTHED = pa.schema([*_BARS, ("gain", pa.float64()), ("loss", pa.float64()), ("emitted", pa.bool_()), ("new", pa.bool_())])
INDICATOR_OUTPUT = ("day int, ticker string, rsi double, garman_klass_vol double, "
                    "bb_low double, bb_mid double, bb_high double, dollar_volume double, "
                    "deleted boolean")
_GK = 2 * np.log(2) - 1


def _log_ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """ln(a / b) of positive numbers, otherwise NaN."""
    positive = (a > 0) & (b > 0)
    return np.log(np.where(positive, a, np.nan) / np.where(positive, b, np.nan))


def _smoothed(values: np.ndarray, before: float) -> list[float]:
    """Exponentially weighted sums that go on from the sum ``before``."""
    keep = 1.0 - 1.0 / RSI_LENGTH
    return list(accumulate(values.tolist(), lambda total, value: value + keep * total, initial=before))[1:]


def daily_indicator_state(key, pdfs, state):
    """State: the ticker's current deliveries by date and, for every valid
    row, the exponential-mean sums after it.  New bars after the last valid
    row continue the recursion from the stored sums; a late or corrected bar
    restarts it at its own date, and every row from there on is emitted
    again.  A date whose current delivery is invalid is emitted as deleted.
    """
    known = _stored(state, _SMOOTHED)
    rows = _current(pdfs, known, gain=np.nan, loss=np.nan, emitted=False, new=True)
    if not rows["new"].any():
        return
    changed = rows["day"][rows["new"]].min()
    rows["emitted"] = np.isin(rows["day"], known["day"][known["emitted"]])
    valid = np.flatnonzero(rows["valid"])
    start = int(np.searchsorted(rows["day"][valid], changed))
    again, x = valid[start:], rows["adj_close"][valid]
    before = valid[start - 1] if start else None
    change = np.diff(x[start - 1:]) if start else np.diff(x, prepend=x[:1])
    for name, part in (("gain", change), ("loss", -change)):
        rows[name][again] = _smoothed(np.maximum(part, 0.0), float(rows[name][before]) if start else 0.0)
    total = rows["gain"][again] + rows["loss"][again]
    known_rsi = (np.arange(start, len(valid)) >= RSI_LENGTH) & (total > 0)
    bands = np.full((2, len(again)), np.nan)
    level = np.log1p(x[max(start + 1 - BB_LENGTH, 0):])
    if len(again) and len(level) >= BB_LENGTH:
        windows = sliding_window_view(level, BB_LENGTH)
        bands[:, len(again) - len(windows):] = windows.mean(axis=1), windows.std(axis=1)
    price = {c: rows[c][again] for c in [*_PRICES, "volume"]}
    gone = np.flatnonzero(~rows["valid"] & rows["emitted"] & (rows["day"] >= changed))
    rows["emitted"][again], rows["emitted"][gone], rows["new"][:] = True, False, False
    _store(state, rows, _SMOOTHED)
    yield pd.DataFrame({
        "day": rows["day"][again], "ticker": key[0],
        "rsi": 100.0 * rows["gain"][again] / np.where(known_rsi, total, np.nan),
        "garman_klass_vol": _log_ratio(price["high"], price["low"]) ** 2 / 2 - _GK * _log_ratio(price["adj_close"], price["open"]) ** 2,
        "bb_low": bands[0] - BB_WIDTH * bands[1], "bb_mid": bands[0], "bb_high": bands[0] + BB_WIDTH * bands[1],
        "dollar_volume": price["adj_close"] * price["volume"] / 1e6, "deleted": False})
    if len(gone):
        empty = dict.fromkeys(["rsi", "garman_klass_vol", "bb_low", "bb_mid", "bb_high", "dollar_volume"], np.nan)
        yield pd.DataFrame({"day": rows["day"][gone], "ticker": key[0], **empty, "deleted": True})
