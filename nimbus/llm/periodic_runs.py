"""Stretches of text that repeat themselves: the same words again and again.

A run is a longest stretch of words with one smallest period. Long periods are
found through minimizers on several scales: the scale of windows of ``k`` words
covers periods above ``k / 2`` and up to ``k``. Inside a run the window whose
hash is smallest comes back one period later, so two equal minimizers at that
distance start a run's extension, word by word. Shorter periods are scanned
for directly, one lag at a time.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.texthash import mix

# A run repeats its period at least so often, and has at least so many words.
LEAST_REPEATS, LEAST_WORDS = 4, 6
# Periods up to this many words are scanned for lag by lag.
SHORT_PERIOD = 8
# Results are handed back in batches of about this many bytes of text.
BATCH_BYTES = 4 << 20

RUN_TYPE = "struct<start: bigint, length: bigint, period: bigint>"


def _window_extreme(values: np.ndarray, width: int, extreme) -> np.ndarray:
    """The smallest or largest value of every window of ``width`` values."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out, done = extreme(out[:-step], out[step:]), done + step
    return out


def _minimizers(values: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest value of some window of ``width``."""
    lowest = _window_extreme(values, width, np.minimum)
    edge = np.zeros(width - 1, values.dtype)
    return np.flatnonzero(_window_extreme(np.concatenate([edge, lowest, edge]), width, np.maximum) == values)


def _agreement(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words on from ``at`` (back, if ``step`` is -1) equal the word ``lag`` later."""
    found, block = 0, 64
    while True:
        first = at + step * found
        here = words[first:min(first + block, len(words) - lag)] if step > 0 else words[max(first - block + 1, 0):first + 1]
        if first < 0 or not len(here):
            return found
        begin = first if step > 0 else first - len(here) + 1
        same = (here == words[begin + lag:begin + lag + len(here)])[::step]
        if not same.all():
            return found + int(np.argmin(same))
        found, block = found + len(here), 2 * block


def _short_periods(words: np.ndarray) -> list[tuple[int, int, int]]:
    runs = []
    for period in range(1, min(SHORT_PERIOD, len(words) // LEAST_REPEATS) + 1):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        edges = np.flatnonzero(np.diff(same))
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
        long = lengths >= max(LEAST_WORDS, LEAST_REPEATS * period)
        runs += [(int(s), int(n), period) for s, n in zip(starts[long], lengths[long])]
    return runs


def _long_periods(words: np.ndarray) -> list[tuple[int, int, int]]:
    runs, hashes, width = [], mix(words.astype(np.uint64) + np.uint64(1)), 1
    while width < len(words) // LEAST_REPEATS:
        # Hashes of windows twice as wide, from their halves.
        hashes, width = mix(hashes[:-width] * np.uint64(0xD6E8FEB86659FD93) + hashes[width:]), 2 * width
        if width <= SHORT_PERIOD:
            continue
        places = _minimizers(hashes, width // 2)
        order = np.argsort(hashes[places], kind="stable")
        places, values = places[order], hashes[places[order]]
        lags = np.diff(places)
        meet = (values[1:] == values[:-1]) & (lags > width // 2) & (lags <= width)
        seeds = sorted(zip(lags[meet].tolist(), places[:-1][meet].tolist()))
        covered = (0, -1)
        for lag, at in seeds:
            if (lag, at) < covered:  # inside the stretch that was just extended
                continue
            start = at - _agreement(words, at - 1, lag, -1)
            end = at + _agreement(words, at, lag, 1)
            covered = (lag, end)
            if end - start + lag >= LEAST_REPEATS * lag:
                runs.append((start, end - start + lag, lag))
    return runs


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in an array of word numbers, by
    start, then period. Equal words have equal numbers."""
    with np.errstate(over="ignore"):
        found = _short_periods(words) + _long_periods(words)
    # A stretch that also has a shorter period is listed with that one.
    smallest: dict[tuple[int, int], int] = {}
    for start, length, period in found:
        smallest[start, length] = min(period, smallest.get((start, length), period))
    return sorted((start, length, period) for (start, length), period in smallest.items())


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run that repeats its period most often; the first, then the shortest period, of equals."""
    return min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text without each run's repeats of its first period."""
    if not runs:
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


def _scan(batches):
    for batch in batches:
        rows, held = [], 0
        for key, text in zip(batch.column(0), batch.column(1).cast(pa.large_binary())):
            words = (text.as_py() or b"").split()
            numbers: dict[bytes, int] = {}
            runs = find_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
            collapsed = _collapsed(words, runs)
            rows.append((key, len(words), runs, strongest(runs), collapsed))
            held += len(collapsed) + 64 * len(runs)
            if held > BATCH_BYTES:
                yield _batch(rows, batch.schema.field(0).type)
                rows, held = [], 0
        if rows:
            yield _batch(rows, batch.schema.field(0).type)


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _batch(rows: list, key_type: pa.DataType) -> pa.RecordBatch:
    keys, counts, runs, best, texts = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array([k.as_py() for k in keys], key_type), pa.array(counts, pa.int64()),
         pa.array([[dict(zip(_RUN.names, r)) for r in found] for found in runs], pa.list_(_RUN)),
         pa.array([r and dict(zip(_RUN.names, r)) for r in best], _RUN),
         pa.array(texts, pa.binary()).cast(pa.string())],
        ["id", "n_words", "runs", "strongest", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's runs, and its text with each run cut down to one period.

    A run is a stretch of at least six words that repeats its smallest period
    at least four times and that no neighbouring word prolongs. Returns, for
    every row, ``id_col``, ``n_words``, ``runs`` (start, length and period in
    words, by start, then period), ``strongest`` (the run with most repeats, or
    null) and ``collapsed`` (the words that stay, joined by one space).

    Words are parted by ASCII white space and compare exactly. Whole texts are
    searched, one at a time. A null, empty or blank text has no words, no runs
    and an empty ``collapsed``. Rows are judged alone, so null or repeated ids
    and repeated rows change nothing; an empty table gives no rows. Other
    columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_scan, f"id {kind}, n_words bigint, runs array<{RUN_TYPE}>, strongest {RUN_TYPE}, collapsed string")
            .withColumnRenamed("id", id_col))
