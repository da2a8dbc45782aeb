"""Stretches of words that repeat with a fixed period, found with a dictionary of basic factors.

The dictionary names every factor (run of neighbouring words) whose length is a power of
two, so that equal factors of a text have equal names. Where a factor of length L occurs
again at most L words later, the distance is a period, and a stretch of neighbouring places
with the same distance is one arithmetic progression of occurrences: a run of that period,
with nothing left to extend on either side.

A period p is read from the factors whose length is the power of two in [p, 2p), which a
run of four periods always holds. Each period has one such length, so no run is found twice.
Places whose factor occurs once in its text drop out, since longer factors there do too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hazardlake.llm.arrays import sums
from hazardlake.llm.token_files import text_slices

# A run holds at least this many periods and at least this many words.
LEAST_PERIODS = 4
LEAST_WORDS = 6
# Text worked on at a time, which bounds memory; a longer text is worked on whole.
_STEP_TEXT = 8 << 20
_WHITE_SPACE = r"[ \t\n\x0b\f\r]+"


@dataclass
class Runs:
    """Runs by start and period; ``start`` counts words over all texts, laid end to end."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _successors(names: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places whose name occurs more than once, their new names, and the distance to the next
    place of the same name (0: none)."""
    order = np.argsort(names, kind="stable")
    names, places = names[order], places[order]
    again = names[1:] == names[:-1]
    repeated = np.append(again, False) | np.append(False, again)
    distance = np.zeros(len(places), np.int64)
    distance[:-1][again] = (places[1:] - places[:-1])[again]
    number = np.cumsum(np.append(True, ~again))
    back = np.argsort(places[repeated], kind="stable")
    return places[repeated][back], number[repeated][back], distance[repeated][back]


def find_runs(words: np.ndarray, first: np.ndarray, least_periods: int = LEAST_PERIODS, least_words: int = LEAST_WORDS) -> Runs:
    """Every maximal run of texts given as word numbers (at least 0).

    Text i owns the words ``first[i]`` to ``first[i + 1]``. ``least_periods`` must be 4 or
    more, so that each run holds a factor of the length that its period is read from.
    """
    n = len(words)
    found = []
    if n:
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        places, names, distance = _successors(text * (int(words.max()) + 1) + words, np.arange(n))
        size = 1
        while len(places):
            near = (distance > size // 2) & (distance <= size)
            at, period = places[near], distance[near]
            if len(at):
                begins = np.append(True, (np.diff(at) != 1) | (np.diff(period) != 0))
                ends = np.append(begins[1:], True)
                start, period = at[begins], period[begins]
                found.append((start, at[ends] + size + period - start, period))
            # A factor of twice the length is two neighbouring ones, both of which repeat.
            name = np.zeros(n + 1, np.int64)
            name[places] = names
            beyond = np.minimum(places + size, n)
            longer = name[beyond] > 0
            places, names, beyond = places[longer], names[longer], beyond[longer]
            size *= 2
            if len(places):
                places, names, distance = _successors(names * (n + 1) + name[beyond], places)
    if not found:
        return Runs(*[np.zeros(0, np.int64)] * 3)
    start, length, period = (np.concatenate(x) for x in zip(*found, strict=True))
    full = length >= np.maximum(least_words, least_periods * period)
    start, length, period = start[full], length[full], period[full]
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def repeated_words(runs: Runs, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a run after its first period."""
    depth = np.bincount(runs.start + runs.period, minlength=n + 1) - np.bincount(runs.start + runs.length, minlength=n + 1)
    return np.cumsum(depth[:n]) > 0


def _collapse(least_periods: int, least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, texts in text_slices(whole, "text", _STEP_TEXT):
                lists = pc.split_pattern_regex(texts, _WHITE_SPACE)
                pieces = lists.flatten()
                full = pc.not_equal(pieces, "")
                before = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False))))
                first = before[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
                coded = pieces.filter(full).dictionary_encode()
                runs = find_runs(coded.indices.to_numpy().astype(np.int64), first, least_periods, least_words)
                cuts = np.searchsorted(runs.start, first)
                origin = np.repeat(first[:-1], np.diff(cuts))
                spans = pa.StructArray.from_arrays(
                    [pa.array(runs.start - origin), pa.array(runs.length), pa.array(runs.period)], ["start", "length", "period"]
                )
                kept = ~repeated_words(runs, len(coded))
                left = np.concatenate(([0], sums(kept, first).cumsum()))
                kept_words = coded.filter(pa.array(kept)).dictionary_decode()
                arrays = [
                    batch.column("doc_id"),
                    pa.array(np.diff(first)),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans),
                    pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), kept_words), " "),
                ]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "runs", "collapsed_text"])

    return run


def collapse_runs(docs: DataFrame, least_periods: int = LEAST_PERIODS, least_words: int = LEAST_WORDS) -> DataFrame:
    """Find each text's periodic runs of words and keep one period of each.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Words are
    separated by ASCII white space. A run is a stretch of words in which each equals the one
    a period earlier, where the period is the smallest possible, which holds at least
    ``least_periods`` periods and ``least_words`` words and which no neighbouring word
    extends. Returns a row per row: doc_id, n_words, runs (an array of start, length and
    period, all in words, by start and then period) and collapsed_text: the words that no run
    holds after its first period, joined by one space. Null, empty and blank texts have no
    words, no runs and an empty collapsed text. Rows that repeat an id are each judged alone.
    """
    if least_periods < LEAST_PERIODS:
        raise ValueError(f"a run must hold at least {LEAST_PERIODS} periods to be found")
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
    return docs.select("doc_id", "text").mapInArrow(_collapse(least_periods, least_words), schema)
