"""Stretches of words that repeat with a period, and texts without the repeats.

A run is a stretch of at least ``MIN_REPEATS`` periods that cannot be extended. Runs
are found with string synchronising sets. At each scale (1, 2, 4, ... words) a window is
chosen where its hash is the lowest nearby, so equal surroundings always choose the same
places. A run whose period lies between a scale and its double thus has a chosen place
that comes again exactly one period later: the next place with the same surroundings
proposes the period, and the words themselves settle how far the run reaches.

Windows inside runs of much smaller period would all tie, so no place is chosen there.
Those runs were already found at a smaller scale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanfleet.llm.textblocks import column, mix, text_steps

MIN_REPEATS = 4
MIN_WORDS = 6
RUN = T.StructType().add("start", "long").add("length", "long").add("period", "long")

_LAST = np.uint64(2**64 - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _reach(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading entries of two arrays are equal."""
    size, at, end = 32, 0, min(len(left), len(right))
    while at < end:
        upto = min(at + size, end)
        differ = np.flatnonzero(left[at:upto] != right[at:upto])
        if len(differ):
            return at + int(differ[0])
        at, size = upto, 2 * size
    return end


def _window_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """The lowest of each entry and the ``length`` entries after it; ``length`` is a power of two."""
    low, width = values.copy(), 1
    while width < length:
        low[:-width] = np.minimum(low[:-width], low[width:])
        width *= 2
    return np.minimum(low[:-length], values[length:])


def _chosen(windows: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """The synchronising set: places whose window, or the one ``scale`` on, has the lowest hash between."""
    order = mix(windows ^ _STEP) >> np.uint64(1)
    order[periodic] = _LAST
    low = _window_minimum(order, scale)
    return np.flatnonzero((low < _LAST) & ((order[:-scale] == low) | (order[scale:] == low)))


def runs_of(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Runs (start, length, period) of texts laid end to end, each followed by a word of its own.

    ``words`` are numbers that are equal where words are; ``lengths`` are those of the
    texts without that last word. Runs are sorted by start, then period.
    """
    found: list[tuple[int, int, int]] = []
    places, windows, scale = np.arange(len(words)), mix(words.astype(np.uint64)), 1
    while True:
        # a run of this scale fills four times as many words at least
        long_enough = np.repeat(lengths >= MIN_REPEATS * scale, lengths + 1)[places]
        places, windows = places[long_enough], windows[long_enough]
        if len(places) <= 2 * scale:
            break
        inside = np.zeros(len(places) + 1, dtype=np.int64)
        for start, length, period in found:
            if MIN_REPEATS * period <= scale <= length:
                first, last = np.searchsorted(places, (start, start + length - scale + 1))
                inside[first] += 1
                inside[last] -= 1
        chosen = _chosen(windows, scale, np.cumsum(inside[:-1]) > 0)
        doubled = windows.copy()
        doubled[:-scale] = mix(windows[:-scale] * _STEP + windows[scale:])
        around = doubled[chosen]
        order = np.argsort(around, kind="stable")
        apart = np.diff(chosen[order])
        proposed = np.flatnonzero((np.diff(around[order]) == 0) & (apart >= scale) & (apart < 2 * scale))
        starts, periods = places[chosen[order[proposed]]], apart[proposed]
        end = known = 0
        for i in np.lexsort((starts, periods)):
            start, period = int(starts[i]), int(periods[i])
            if period == known and start < end:
                continue  # in the run just found
            end, known = start + _reach(words[start:], words[start + period :]), period
            start -= _reach(words[:start][::-1], words[: start + period][::-1])
            if end + period - start >= MIN_REPEATS * period:
                found.append((start, end + period - start, period))
        windows, scale = doubled, 2 * scale
    runs = np.array(sorted(r for r in found if r[1] >= MIN_WORDS), dtype=np.int64)
    return runs.reshape(-1, 3)


def find_periodic_runs(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed_text`` of every row.

    Words are what ASCII white space separates, and a run's ``start`` is the number of its
    first word. A word that stands in a run after its first period is left out of
    ``collapsed_text``; the others are joined by one space. A null text has no words.
    """
    schema = T.StructType().add(doc_id, df.schema[doc_id].dataType)
    schema = schema.add("runs", T.ArrayType(RUN)).add("collapsed_text", "string")
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_steps(batches, "text"):
            words = [t.split() for t in texts]
            numbers: dict[bytes, int] = {}
            flat = []
            for i, own in enumerate(words):
                flat += [numbers.setdefault(w, len(numbers)) for w in own]
                flat.append(-1 - i)
            lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
            first = np.cumsum(lengths + 1) - lengths - 1
            found = runs_of(np.array(flat, dtype=np.int64), lengths)
            runs: list[list[dict]] = [[] for _ in words]
            gone = {}
            for owner, (start, length, period) in zip(np.searchsorted(first, found[:, 0], side="right") - 1, found):
                start -= first[owner]
                runs[owner].append({"start": start, "length": length, "period": period})
                gone.setdefault(owner, np.zeros(lengths[owner], dtype=bool))[start + period : start + length] = True
            for owner, dropped in gone.items():
                words[owner] = [words[owner][i] for i in np.flatnonzero(~dropped)]
            collapsed = pa.array([b" ".join(own).decode() for own in words], type=pa.string())
            columns = [batch.column("id"), pa.array(runs, type=run_type), collapsed]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return df.select(column(doc_id).alias("id"), column(text).cast("string").alias("text")).mapInArrow(run, schema)


def _more_repeats(x: Column, y: Column) -> Column:
    """Order runs by exact length over period, the greatest first, then by start and period."""
    longer = x["length"] * y["period"] - y["length"] * x["period"]
    tie = F.when(x["start"] != y["start"], x["start"] - y["start"]).otherwise(x["period"] - y["period"])
    return F.signum(F.when(longer != 0, -longer).otherwise(tie)).cast("int")


def summarize_runs(found: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Each text's number of runs, its most repetitive run, and digests of all runs and of what is left."""
    best = F.get(F.array_sort("runs", _more_repeats), 0)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        column(doc_id),
        F.size("runs").cast("long").alias("n_runs"),
        best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    ).select(
        column(doc_id),
        "n_runs",
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
