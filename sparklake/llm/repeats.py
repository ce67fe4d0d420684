"""Passages that occur earlier in the corpus, found without comparing texts
pairwise.  :mod:`suffixes` and :mod:`factors` build on it.

A *window* is ``span`` consecutive symbols (bytes or words).  It is a repeat if
the same symbols also start earlier: in a document with a smaller id, or
earlier in the same one.  Every window picks the smallest of its ``gram``-symbol
grams, so equal windows pick equal grams and meet under that key.
Neighbouring windows with the same pick form a run, which is all that is
shuffled: about two rows per ``span - gram`` symbols.

* A run that equals an earlier run is repeated as a whole.
* A run whose gram occurs in different surroundings lies at the edge of a
  shared passage.  Only these runs are cut out of their texts and compared
  window by window, by the ``judge`` of the calling operator.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklake.llm import textscan as ts
from sparklake.llm.common import keyed, saved, whole_groups

POSITION = ts.U64((1 << 30) - 1)
RUN_BITS, START_BITS = 7, 32
KNOWN = np.int64(-(1 << 63))  # marks the place of a run already known to be a repeat
SLICES_A_TASK = 50_000


@dataclass(frozen=True)
class Windows:
    """What a window is.  ``symbols`` gives the codes of all symbols of a batch
    of texts and the bounds between texts."""

    span: int
    gram: int
    symbols: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def place(twin, start, count):
    """Twin, first window and number of windows of a run in one long; places
    sort by twin, then by start."""
    return (twin << (START_BITS + RUN_BITS)) | (start << RUN_BITS) | (count - 1)


def start_of(places):
    return (places >> RUN_BITS) & ((1 << START_BITS) - 1)


def count_of(places):
    return (places & ((1 << RUN_BITS) - 1)) + 1


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def find_runs(texts: DataFrame, kind: Windows) -> DataFrame:
    """The runs of all documents: ``gram``, ``run`` (a hash of the run's
    symbols), ``doc`` and ``place``.  Runs that repeat one of the same batch are
    marked at once, so a passage of a third of all documents sends about one
    row per batch to its gram's task."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in ts.pieces(batch.column("text")):
                part = batch.slice(a, b - a)
                codes, bounds = kind.symbols(*ts.buffers(part.column("text")))
                if len(codes) < kind.span:
                    continue
                prefix = ts.prefix_hash(codes)
                grams = ts.rolling_hash(prefix, kind.gram)
                least = ts.window_minima((grams & ~POSITION) | np.arange(len(grams), dtype=ts.U64), kind.span - kind.gram + 1)
                text = np.repeat(np.arange(len(part)), np.diff(bounds))
                inside = text[: len(least)] == text[kind.span - 1: kind.span - 1 + len(least)]
                cut = ~inside
                cut[0] = True
                cut[1:] |= (least[1:] != least[:-1]) | ~inside[:-1]
                start = np.flatnonzero(cut & inside)
                stops = np.append(np.flatnonzero(cut), len(least))
                end = stops[np.searchsorted(stops, start, side="right")]
                pick = (least[start] & POSITION).astype(np.int64)
                run = ts.span_hash(prefix, start, end - 1 + kind.span) ^ ts.mix((pick - start + 1).astype(ts.U64))
                twin, doc = (part.column(c).to_numpy()[text[start]] for c in ("twin", "doc"))
                gram, at = grams[pick].view(np.int64), place(twin, start - bounds[text[start]], end - start)
                # what repeats an earlier run of this very batch is settled; it is dealt out evenly
                order = np.lexsort((at, doc, run, gram))
                new = np.append(True, (gram[order[1:]] != gram[order[:-1]]) | (run[order[1:]] != run[order[:-1]]))
                first = order[new][np.cumsum(new) - 1]
                known = order[(doc[order] != doc[first]) | (at[order] != at[first])]
                gram[known] = ts.mix((doc[known] ^ at[known]).view(ts.U64)).view(np.int64)
                at[known] |= KNOWN
                yield pa.RecordBatch.from_pydict({"gram": gram, "run": run.view(np.int64), "doc": doc, "place": at})

    return texts.mapInArrow(scan, "gram long, run long, doc long, place long")


def sift_runs(runs: DataFrame) -> DataFrame:
    """Runs that repeat an earlier one (``edge`` false) and first runs whose
    gram also occurs in other surroundings (``edge`` true).  The runs of a gram
    stream by in order, so a very common gram needs no memory."""

    def sift(batches):
        held = None  # the latest first run, until the next one shows whether they share a gram
        names = ["gram", "run", "doc", "place"]
        for batch in batches:
            if not len(batch):
                continue
            gram, run, doc, at = (batch.column(c).to_numpy() for c in names)
            known = at < 0
            if known.any():
                yield pa.RecordBatch.from_pydict({"gram": gram[known], "doc": doc[known], "place": at[known] & ~KNOWN, "edge": np.zeros(known.sum(), bool)})
                gram, run, doc, at = (x[~known] for x in (gram, run, doc, at))
                if not len(gram):
                    continue
            if held:
                gram, run, doc, at = (np.insert(x, 0, y) for x, y in zip((gram, run, doc, at), held[:4]))
            new = np.ones(len(gram), bool)
            new[1:] = (gram[1:] != gram[:-1]) | (run[1:] != run[:-1])
            first = np.flatnonzero(new)
            same = gram[first[1:]] == gram[first[:-1]]
            shared = np.zeros(len(first), bool)
            shared[1:] |= same
            shared[:-1] |= same
            shared[0] |= bool(held and held[4])
            of = first[np.cumsum(new) - 1]
            later = ~new & ((doc != doc[of]) | (at != at[of]))
            edge = np.zeros(len(gram), bool)
            edge[first[:-1]] = shared[:-1]
            held = (*(x[first[-1]] for x in (gram, run, doc, at)), shared[-1])
            out = later | edge
            yield pa.RecordBatch.from_pydict({"gram": gram[out], "doc": doc[out], "place": at[out], "edge": edge[out]})
        if held and held[4]:
            yield pa.RecordBatch.from_pydict({"gram": [held[0]], "doc": [held[2]], "place": [held[3]], "edge": [True]})

    dealt = runs.repartition("gram").sortWithinPartitions("gram", "run", "doc", "place")
    return dealt.mapInArrow(sift, "gram long, doc long, place long, edge boolean")


def _listed(rows: DataFrame, *columns: str) -> DataFrame:
    """All runs of a document in one row."""
    twin = F.shiftrightunsigned("place", START_BITS + RUN_BITS).alias("twin")
    return rows.groupBy("doc", twin).agg(*[F.collect_list(c).alias(f"{c}s") for c in columns])


def cut_runs(texts: DataFrame, edges: DataFrame, kind: Windows, whole: bool = True) -> DataFrame:
    """The symbols of edge runs (``codes``), or else a hash of every single
    window of them (``window``)."""

    def cut(batches):
        for batch in batches:
            for a, b in ts.pieces(batch.column("text")):
                part = batch.slice(a, b - a)
                data, bounds = ts.buffers(part.column("text"))
                codes, of = kind.symbols(data, bounds)
                places = part.column("places")
                text = np.repeat(np.arange(len(part)), np.diff(places.offsets.to_numpy()))
                at, gram = places.flatten().to_numpy(), part.column("grams").flatten()
                start = of[text] + start_of(at)
                doc = part.column("doc").take(pa.array(text))
                if whole:
                    raw = codes if kind.symbols is not byte_symbols else data
                    blobs = pa.array([raw[s:e].tobytes() for s, e in zip(start, start + count_of(at) + kind.span - 1)], pa.binary())
                    yield pa.RecordBatch.from_arrays([gram, doc, pa.array(at), blobs], names=["gram", "doc", "place", "codes"])
                else:
                    n = count_of(at)
                    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    row = np.repeat(np.arange(len(at)), n)
                    first = start[row] + step
                    window = ts.span_hash(ts.prefix_hash(codes), first, first + kind.span)
                    one = place(at[row] >> (START_BITS + RUN_BITS), start_of(at[row]) + step, 1)
                    yield pa.RecordBatch.from_arrays([_signed(window), doc.take(pa.array(row)), pa.array(one)], names=["window", "doc", "place"])

    told = texts.join(_listed(edges, "place", "gram"), ["doc", "twin"])
    return told.mapInArrow(cut, "gram long, doc long, place long, codes binary" if whole else "window long, doc long, place long")


def repeated_runs(docs: DataFrame, kind: Windows, judge: Callable, path: str, most: int = SLICES_A_TASK) -> DataFrame:
    """``doc`` and ``place`` of all windows that are repeats, as runs.

    ``judge`` gets tables of edge runs, those of one gram together, and tells
    which of their windows are repeats.  Grams with more than ``most`` edge
    runs would fill a task; their windows are hashed one by one instead, and
    the earliest of equal ones is found with a partial minimum per task.
    """
    texts = keyed(docs)
    found = saved(sift_runs(find_runs(texts, kind)), f"{path}/found")
    edges = found.where("edge")
    common = saved(edges.groupBy("gram").count().where(F.col("count") > most).select("gram"), f"{path}/common")

    def judged(batches):
        for table in whole_groups(batches, "gram"):
            yield from judge(table).to_batches()

    usual = cut_runs(texts, edges.join(common, "gram", "left_anti"), kind)
    repeats = usual.repartition("gram").sortWithinPartitions("gram").mapInArrow(judged, "doc long, place long")
    if not common.isEmpty():
        windows = saved(cut_runs(texts, edges.join(common, "gram", "left_semi"), kind, whole=False), f"{path}/windows")
        first = windows.groupBy("window").agg(F.min(F.struct("doc", "place")).alias("first"))
        repeats = repeats.union(windows.join(first, "window").where(F.struct("doc", "place") != F.col("first")).select("doc", "place"))
    return found.where("not edge").select("doc", "place").union(repeats)


def with_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Documents with the places of their repeats (null if none)."""
    return docs.join(_listed(repeats, "place"), ["doc", "twin"], "left")


def covered(places: pa.Array, bounds: np.ndarray, span: int) -> np.ndarray:
    """Which symbols of a batch of texts lie in repeated windows."""
    change = np.zeros(bounds[-1] + 1, np.int64)
    offsets = places.offsets.to_numpy()
    text = np.repeat(np.arange(len(places)), np.diff(offsets))
    at = places.flatten().to_numpy()
    start = bounds[text] + start_of(at)
    np.add.at(change, start, 1)
    np.add.at(change, start + count_of(at) + span - 1, -1)
    return np.cumsum(change[:-1]) > 0


def byte_symbols(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ts.BYTE_CODES[data], bounds


def word_symbols(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end, of = ts.words(data, bounds)
    return ts.word_hashes(data, start, end), of


def slices(table: pa.Table, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all edge runs of a table in one array, and their bounds."""
    blobs = table.column("codes").combine_chunks()
    blobs = blobs.chunk(0) if isinstance(blobs, pa.ChunkedArray) else blobs
    blobs = blobs.cast(pa.large_binary())
    _, bounds, data = blobs.buffers()
    size = np.dtype(dtype).itemsize
    bounds = np.frombuffer(bounds, np.int64)[blobs.offset: blobs.offset + len(blobs) + 1]
    return np.frombuffer(data, dtype)[bounds[0] // size: bounds[-1] // size], (bounds - bounds[0]) // size


def runs_of(marked: np.ndarray, row: np.ndarray, step: np.ndarray, table: pa.Table) -> pa.Table:
    """Runs of neighbouring marked windows (``step`` within ``row``)."""
    docs, places = table.column("doc").to_numpy(), table.column("place").to_numpy()
    joined = np.zeros(len(marked), bool)
    joined[1:] = marked[1:] & marked[:-1] & (row[1:] == row[:-1])
    first = np.flatnonzero(marked & ~joined)
    last = np.append(marked & ~np.append(joined[1:], False), False)
    count = np.flatnonzero(last) - first + 1
    at = places[row[first]]
    return pa.table({"doc": docs[row[first]], "place": place(at >> (START_BITS + RUN_BITS), start_of(at) + step[first], count)})


def windows_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row and step of every window of the edge runs."""
    n = count_of(table.column("place").to_numpy())
    return np.repeat(np.arange(len(n)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
