"""Removal of word passages that occur earlier in the corpus, by parsing
documents into references (relative Lempel-Ziv).

Candidate passages come from :mod:`repeats`: the places where one word gram
occurs form a reference block.  Each passage is parsed greedily against its
block: at a word, the earliest reference that matches a whole window is
followed as far as it goes, and the next factor starts at the first window that
the last one does not hold, so windows across factor boundaries are looked up
too.  Every factor is long enough to be a repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklake.llm import repeats as rp
from sparklake.llm import textscan as ts
from sparklake.llm.common import folder, keyed
from sparklake.sources.tables import read_table

SPAN = 20
GRAM = 5
WORDS = rp.Windows(SPAN, GRAM, rp.word_symbols)


def parse_factors(table: pa.Table) -> pa.Table:
    """Which windows of edge runs lie in factors."""
    codes, bounds = rp.slices(table, np.uint64)
    prefix = ts.prefix_hash(codes)
    row, step = rp.windows_of(table)
    start = bounds[row] + step
    window = ts.span_hash(prefix, start, start + SPAN)
    doc, place = (table.column(c).to_numpy() for c in ("doc", "place"))
    at = (place >> rp.RUN_BITS)[row] + step
    # the block's index: the earliest place of every window
    ranked = np.lexsort((at, doc[row], window))
    new = np.append(True, np.diff(window[ranked]) != 0)
    first = np.empty(len(row), np.int64)
    first[ranked] = ranked[new][np.cumsum(new) - 1]
    own = (doc[row] == doc[row[first]]) & (at == at[first])

    count = rp.count_of(place)
    begin = np.cumsum(count) - count
    marked = np.zeros(len(row) + 1, np.int64)
    here, live = np.zeros(len(count), np.int64), np.arange(len(count))
    while len(live):
        w = begin[live] + here[live]
        source, literal = first[w], own[w]
        # follow the reference while its windows are the document's
        reach = np.ones(len(live), np.int64)
        room = np.minimum(count[live] - here[live], count[row[source]] - step[source])
        going = np.flatnonzero(~literal & (reach < room))
        while len(going):
            same = window[w[going] + reach[going]] == window[source[going] + reach[going]]
            going = going[same]
            reach[going] += 1
            going = going[reach[going] < room[going]]
        np.add.at(marked, w[~literal], 1)
        np.add.at(marked, (w + reach)[~literal], -1)
        here[live] += reach
        live = live[here[live] < count[live]]
    return rp.runs_of(np.cumsum(marked[:-1]) > 0, row, step, table)


def repeated_words(docs: DataFrame, most: int = rp.SLICES_A_TASK) -> DataFrame:
    """Runs of 20-word windows that also start earlier in the corpus."""
    return rp.repeated_runs(docs, WORDS, parse_factors, folder(docs.sparkSession, "factors"), most)


def remaining_words(docs: DataFrame, most: int = rp.SLICES_A_TASK) -> DataFrame:
    """``doc_id``, number of words, number of words removed and the remaining
    ``text`` (words joined by one space).  A null text has no words; copies of
    one row each get that row's result."""

    def strip(batches):
        for batch in batches:
            for a, b in ts.pieces(batch.column("text")):
                part = batch.slice(a, b - a)
                data, bounds = ts.buffers(part.column("text"))
                start, end, of = ts.words(data, bounds)
                keep = ~rp.covered(part.column("places"), of, SPAN)
                gone = np.concatenate([[0], np.cumsum(~keep)])
                raw, texts = data.tobytes(), []
                for x, y in zip(of[:-1], of[1:]):
                    kept = np.flatnonzero(keep[x:y]) + x
                    texts.append(b" ".join([raw[s:e] for s, e in zip(start[kept].tolist(), end[kept].tolist())]))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n_words": np.diff(of), "n_removed": np.diff(gone[of]), "text": pa.array(texts, pa.binary()).cast(pa.string())})

    told = rp.with_repeats(keyed(docs, "doc_id"), repeated_words(docs, most)).select("doc_id", "text", "places")
    return told.mapInArrow(strip, "doc_id long, n_words long, n_removed long, text string")


def word_passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed and a SHA-256 of the rest."""
    left = remaining_words(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
