"""Finds every periodic run of words in a text: phrases that repeat back to back.

A run is a longest stretch of words in which each word equals the one ``period`` words
before it, at least ``LEAST_WORDS`` words and two periods long. Crawled text is full of
them: menus printed twice, tables of one row, generators caught in a loop.

Comparing a text with itself at every distance costs the square of its length. Instead,
sampled positions propose the distances, at one scale after another:

- At scale k every string of k words has a hash, and a position is sampled if its hash is
  the least of some window of k neighbours. A window that recurs one period later samples
  the same place again, so a run with a period of 2k to 4k words holds two equal samples
  one period apart.
- Equal samples that follow each other closely belong to a shorter run inside. Of such a
  chain only the last sample needs all partners: wherever a longer period holds, the end of
  a chain recurs with it. So no sample has more than a few partners.
- Each pair is extended to both sides by comparing hashes of strings of 2^j words, longest
  first. What stays at least one period long is a run.
- Periods too short for the first scale are found by comparing the text with itself at
  these few distances.

Whole batches of texts are worked on as one array in numpy, with a separator between texts
that equals nothing. A batch holds about 2 MB of text or one longer text; working memory is
about 8 x log2(words of the longest text) bytes for each of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.llm.text import as_bytes, id_and_text, small_batches

LEAST_WORDS = 12
FIRST_SCALE = 4      # strings of 4 words find periods from 7 words on
BATCH_BYTES = 2 << 20

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def string_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the strings of 1, 2, 4, ... words from each position, up to ``longest``.

    Strings that would pass the end of the array have no entry.
    """
    levels = [mix(words.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))]
    while (size := 1 << len(levels)) <= min(longest, len(words)):
        half = levels[-1]
        levels.append(mix(half[:len(words) - size + 1] * np.uint64(0xD6E8FEB86659FD93)
                          + half[size // 2:]))
    return levels


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """Least or greatest value of every window of ``width`` (a power of two) values."""
    step = 1
    while step < width:
        values = best(values[:-step], values[step:])
        step *= 2
    return values


def samples(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions whose hash is the least in some window of ``width`` neighbours."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    least = sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)


def equal_pairs(at: np.ndarray, hashes: np.ndarray, near: int, far: int,
                chain: int) -> tuple[np.ndarray, np.ndarray]:
    """Equal samples ``near`` to ``far`` words apart, at least one of them the last of its
    chain; a chain's neighbours are at most ``chain`` words apart."""
    order = np.lexsort((at, hashes))
    at, hashes = at[order], hashes[order]
    follows = np.append((hashes[1:] == hashes[:-1]) & (at[1:] - at[:-1] <= chain), False)
    last = np.flatnonzero(~follows)
    after = np.cumsum(~follows) - ~follows      # for each sample, its place among ``last``
    first, second = [], []
    for step in (1, -1):
        rows = np.arange(len(at))
        place = after if step == 1 else after - 1
        while len(rows):
            inside = (place >= 0) & (place < len(last))
            rows, place = rows[inside], place[inside]
            other = last[place]
            gap = (at[other] - at[rows]) * step
            same = (hashes[other] == hashes[rows]) & (gap <= far)
            rows, place, other, gap = rows[same], place[same], other[same], gap[same]
            fits = gap >= near
            a, b = at[rows[fits]], at[other[fits]]
            first.append(np.minimum(a, b))
            second.append(np.maximum(a, b))
            place = place + step
    return np.concatenate(first), np.concatenate(second)


def extend(levels: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of positions, how many words to the left and from there to the right
    are equal on both sides."""
    left, right = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
    for level in reversed(range(len(levels))):
        size, hashes = 1 << level, levels[level]
        going = np.arange(len(first))
        while len(going):     # repeats only on the top level
            at = second[going] + right[going]
            going, at = going[at < len(hashes)], at[at < len(hashes)]
            same = hashes[first[going] + right[going]] == hashes[at]
            going = going[same]
            right[going] += size
        going = np.arange(len(first))
        while len(going):
            at = first[going] - left[going] - size
            going, at = going[at >= 0], at[at >= 0]
            same = hashes[at] == hashes[at + second[going] - first[going]]
            going = going[same]
            left[going] += size
    return left, right


def stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs as rows (start, length, period) in order of start, then period.

    ``words`` are numbers that tell words apart; no text in it has over ``longest`` words.
    """
    found = [np.zeros((0, 3), np.int64)]

    def keep(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        length = end - start + period     # start and end bound the words that recur
        fits = (end - start >= period) & (length >= LEAST_WORDS)
        found.append(np.stack([start, length, period], axis=1)[fits])

    for period in range(1, min(2 * FIRST_SCALE - 1, len(words))):
        start, end = stretches(words[period:] == words[:-period])
        keep(start, end, np.full(len(start), period))
    levels = string_hashes(words, longest)
    scale = FIRST_SCALE
    while 2 * (2 * scale - 1) <= longest:
        hashes = levels[scale.bit_length() - 1]
        at = samples(hashes, scale)
        first, second = equal_pairs(at, hashes[at], 2 * scale - 1, 4 * scale - 2, scale // 2)
        if len(first):
            left, right = extend(levels, first, second)
            keep(first - left, first + right, second - first)
        scale *= 2
    runs = np.unique(np.concatenate(found), axis=0)
    # A multiple of a run's period finds the same words again: keep the smallest period.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeats_of(runs: np.ndarray, words: int) -> np.ndarray:
    """Marks the words that lie in a run behind its first period."""
    change = np.zeros(words + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as lists of words."""
    # Words get their numbers from a dictionary, so different words never count as equal.
    sizes = np.array([len(t) for t in texts], np.int64)
    flat = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
    numbers = np.asarray(flat.indices, np.int64)
    ends = np.cumsum(sizes)
    # One separator behind each text, unlike all words and all other separators.
    words = np.insert(numbers, ends, len(flat.dictionary) + np.arange(len(texts)))
    starts = ends - sizes + np.arange(len(texts))
    runs = find_runs(words, int(sizes.max(initial=0)))
    cuts = np.searchsorted(runs[:, 0], np.append(starts, len(words)))
    return [runs[a:b] - [start, 0, 0] for a, b, start in zip(cuts[:-1], cuts[1:], starts)]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, the ``runs`` of every whole text and ``collapsed``, the text
    with only the first period of each run, its words joined by one space.

    NULL and empty texts have no runs; repeated rows give repeated results; a NULL ``doc_id``
    stays NULL; other columns are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            texts = [t.split() for t in as_bytes(batch.column("text"))]
            runs = runs_of_texts(texts)
            collapsed = []
            for text, found in zip(texts, runs):
                if len(found):
                    text = [text[i] for i in np.flatnonzero(~repeats_of(found, len(text)))]
                collapsed.append(b" ".join(text))
            flat = np.concatenate([np.zeros((0, 3), np.int64), *runs])
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()),
                pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)],
                                           fields=list(ARROW_RUNS.value_type)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array([len(t) for t in texts], pa.int64()), "runs": lists,
                "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())})

    return id_and_text(documents).mapInArrow(
        search, f"doc_id bigint, n_words bigint, runs {RUNS}, collapsed string")


def digest_runs(found: DataFrame) -> DataFrame:
    """The longest run of each document and digests of all runs and of the collapsed text."""
    return found.selectExpr(
        "doc_id", "cast(size(runs) as bigint) as n_runs",
        # Greatest length first, then smallest start, then smallest period.
        "array_max(transform(runs, r -> struct(r.length as length, -r.start as start, "
        "-r.period as period))) as top", "runs", "collapsed").selectExpr(
        "doc_id", "n_runs", "-top.start as start", "top.length as length", "-top.period as period",
        "top.length * 1000 div -top.period as exponent_milli",
        "sha2(array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), ''), 256)"
        " as runs_sha256", "sha2(collapsed, 256) as collapsed_sha256")
