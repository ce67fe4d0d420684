"""Toxic passages by maximum-scoring segments.

Every word has a log-odds score: how much more often toxic documents use it
than clean ones, under a Dirichlet prior that follows the words' overall
frequency, so rare words need evidence; word stems are scored the same way and
stand in for forms never seen.  A linear scan finds all maximal
scoring segments of a text.  How high a segment scores by chance in clean text
of that length follows an extreme-value law, which turns scores of short and
long texts into comparable evidence; a logistic curve fitted on documents that
the word scores have not seen maps it to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklake.llm import textscan as ts
from sparklake.llm.common import folder, saved
from sparklake.sources.tables import read_table

WORD_BITS = 18
SAMPLE = 60_000  # labelled documents used at most, chosen by a hash of their ids
STEM = 4  # bytes of a word that count as its stem
PRIOR = 500.0  # weight of the prior, in words
DRIFT = 0.3  # taken from every word, so that neutral text scores below zero
REJECT = 0.3
SIGNIFICANCE = 0.01  # share of clean texts in which chance alone gives a passage


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores by hash, the extreme-value law of clean text (decay and
    log of the rate per word) and the logistic curve.  ``level`` takes the
    rate's place for single passages: fitted so that only ``SIGNIFICANCE`` of
    clean texts have one."""

    scores: np.ndarray
    decay: float
    rate: float
    slope: float
    offset: float
    level: float = -4.0


def word_slots(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash slots of every word of all texts (one row for whole words, one
    for their stems), the bounds between texts, and the words' byte ranges
    within the batch."""
    data, bounds = ts.buffers(column)
    start, end, of = ts.words(data, bounds, ts.NO_LETTERS)
    whole = ts.word_hashes(data, start, end, lower=True)
    stem = ts.mix(ts.word_hashes(data, start, np.minimum(end, start + STEM), lower=True) + ts.U64(1))
    return (np.stack([whole, stem]) >> ts.U64(64 - WORD_BITS)).astype(np.int64), of, start, end


def text_scores(scores: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The score of every word: its own or its stem's, whichever is higher."""
    return scores[slots].max(axis=0)


def first_uses(score: np.ndarray, slots: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Word scores for judging whole texts: only a word's first use in a text
    can score above zero, so a text that repeats one word over and over
    gathers no evidence.  Their segments lie within those of the full scores."""
    out = score.copy()
    high = np.flatnonzero(out > 0)
    text = np.searchsorted(of, high, side="right") - 1
    _, first = np.unique(text << WORD_BITS | slots[0, high], return_index=True)
    again = np.ones(len(high), bool)
    again[first] = False
    out[high[again]] = -DRIFT
    return out


def word_scores(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log-odds of word counts, pulled towards zero by one standard error."""
    both = toxic + clean
    prior = PRIOR * (both + 0.01) / (both + 0.01).sum()
    a, b = toxic + prior, clean + prior
    odds = np.log(a / (a.sum() - a)) - np.log(b / (b.sum() - b))
    error = np.sqrt(1 / a + 1 / b)
    return np.sign(odds) * np.maximum(np.abs(odds) - error, 0) - DRIFT


def chance_decay(scores: np.ndarray, clean: np.ndarray) -> float:
    """The positive root of E[exp(decay * score)] = 1 over clean words."""
    share = clean / max(clean.sum(), 1)
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        grows = (share * np.exp(np.minimum(middle * scores, 600))).sum() > 1
        low, high = (low, middle) if grows else (middle, high)
    return max(high, 1e-3)


def maximal_segments(score: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)`` of a sequence, in
    linear time.  Only words that score above zero can open or extend one, so
    the scan steps over the rest by their running total."""
    total = np.concatenate([[0.0], np.cumsum(score)])
    found: list[list] = []  # start, end, total before, total at its end, index of the nearest one that began lower
    for i in np.flatnonzero(score > 0).tolist():
        start, left, right = i, total[i], total[i + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= right:
                found.append([start, i + 1, left, right, j])
                break
            start, left = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, float(y - x)) for a, b, x, y, _ in found]


def evidence(model: ToxicityModel, slots: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Per text, how far its segments exceed what chance gives: the sum over
    segments of decay * score less the log of the expected count."""
    score = first_uses(text_scores(model.scores, slots), slots, of)
    out = np.zeros(len(of) - 1)
    texts = np.unique(np.searchsorted(of, np.flatnonzero(score > 0), side="right") - 1)
    for t in texts.tolist():
        n = of[t + 1] - of[t]
        chance = model.rate + np.log(n)
        out[t] = sum(max(0.0, model.decay * s - chance) for _, _, s in maximal_segments(score[of[t]: of[t + 1]]))
    return out


def peaks(model: ToxicityModel, slots: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Per text, its best passage's decay * score less the log of the text's
    length, which is what :func:`toxic_passages` compares with the level."""
    score, out = text_scores(model.scores, slots), np.full(len(of) - 1, -np.inf)
    for t in np.unique(np.searchsorted(of, np.flatnonzero(score > 0), side="right") - 1).tolist():
        best = max(s for _, _, s in maximal_segments(score[of[t]: of[t + 1]]))
        out[t] = model.decay * best - np.log(of[t + 1] - of[t])
    return out


def probability(model: ToxicityModel, strength: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.offset + model.slope * np.log1p(strength), -30, 30)))


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a weak pull
    towards zero."""
    w, rows = np.zeros(2), np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        step = np.linalg.solve(rows.T @ (rows * (p * (1 - p))[:, None]) + 0.01 * np.eye(2), rows.T @ (y - p) - 0.01 * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return float(max(w[0], 0.0)), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Train on at most ``sample`` labelled documents (``labels``: ``doc_id``,
    ``toxic``); three quarters give the word scores, the rest the curve.
    Documents labelled both ways count as toxic; without any label of one
    kind, all scores are near that of the other."""
    path = folder(docs.sparkSession, "toxicity")
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(sample)
    chosen = chosen.select("doc_id", F.col("toxic").cast("int").alias("toxic"), (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("curve"))
    texts = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "curve"), f"{path}/sample")
    size = 1 << WORD_BITS

    def count(batches):
        total = np.zeros((2, size), np.int64)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for a, b in ts.pieces(batch.column("text")):
                slots, of, _, _ = word_slots(batch.column("text").slice(a, b - a))
                # each text counts a word once
                text = np.repeat(np.arange(b - a), np.diff(of))
                for row in slots:
                    used = np.unique(text << WORD_BITS | row)
                    kind = toxic[a:b][used >> WORD_BITS] > 0
                    for k in (0, 1):
                        total[k] += np.bincount(used[kind == k] & (size - 1), minlength=size)
        kind, slot = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"kind": kind, "slot": slot, "n": total[kind, slot]})

    counts = np.zeros((2, size))
    words = texts.where("not curve").select("text", "toxic").mapInArrow(count, "kind long, slot long, n long").groupBy("kind", "slot").agg(F.sum("n").alias("n")).toArrow()
    counts[words["kind"].to_numpy(), words["slot"].to_numpy()] = words["n"].to_numpy()
    scores = word_scores(counts[1], counts[0])
    model = ToxicityModel(scores, chance_decay(scores, counts[0]), -4.0, 1.0, 0.0)

    def measure(batches):
        for batch in batches:
            for a, b in ts.pieces(batch.column("text")):
                slots, of, _, _ = word_slots(batch.column("text").slice(a, b - a))
                yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic").slice(a, b - a), "strength": evidence(model, slots, of), "peak": peaks(model, slots, of)})

    seen = texts.where("curve").select("text", "toxic").mapInArrow(measure, "toxic int, strength double, peak double").toArrow()
    toxic = seen["toxic"].to_numpy() > 0
    slope, offset = fit_curve(np.log1p(seen["strength"].to_numpy()), toxic.astype(float))
    chance = np.sort(seen["peak"].to_numpy()[~toxic])
    level = chance[min(len(chance) - 1, int(np.ceil((1 - SIGNIFICANCE) * len(chance))))] if len(chance) else -np.inf
    return ToxicityModel(scores, model.decay, model.rate, slope, offset, float(max(level, model.rate)))


def score_texts(docs: DataFrame, model: ToxicityModel, *keep: str) -> DataFrame:
    """Columns ``keep`` and the probability ``score`` of every document.  A
    null or empty text has no evidence and gets the lowest score."""
    told = docs.select(*keep, "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in told.columns if c != "text"]

    def scan(batches):
        for batch in batches:
            for a, b in ts.pieces(batch.column("text")):
                slots, of, _, _ = word_slots(batch.column("text").slice(a, b - a))
                score = probability(shared.value, evidence(shared.value, slots, of))
                yield pa.RecordBatch.from_arrays([*[batch.column(c).slice(a, b - a) for c in names], pa.array(score)], names=[*names, "score"])

    return told.mapInArrow(scan, told.drop("text").withColumn("score", F.lit(0.0)).schema)


def held_out(column: str = "doc_id"):
    """A fixed quarter of all ids, never trained on."""
    return F.coalesce(F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return score_texts(docs, model, "doc_id").select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT).cast("int").alias("predicted"))


def toxic_passages(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every significant toxic passage: ``doc_id``, ``passage`` and the log of
    how far its score exceeds the level fitted on clean texts.  Words count each time they are used, so
    a passage is found also if an earlier one has the same words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches):
        for batch in batches:
            for a, b in ts.pieces(batch.column("text")):
                part, m, rows = batch.slice(a, b - a), shared.value, []
                data = ts.buffers(part.column("text"))[0]
                slots, of, start, end = word_slots(part.column("text"))
                score = text_scores(m.scores, slots)
                for t, doc in enumerate(part.column("doc_id").to_pylist()):
                    low, high = of[t], of[t + 1]
                    for x, y, s in maximal_segments(score[low:high]):
                        over = m.decay * s - m.level - np.log(high - low)
                        if over > 0:
                            rows.append((doc, data[start[low + x]: end[low + y - 1]].tobytes().decode("utf-8", "replace"), float(over)))
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array([r[0] for r in rows], pa.int64()), "passage": pa.array([r[1] for r in rows], pa.string()), "strength": pa.array([r[2] for r in rows], pa.float64())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, passage string, strength double")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score stays below the limit, all columns kept."""
    model = fit(docs, labels)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    kept = score_texts(docs.select(row.alias("row"), "text"), model, "row").where(F.col("score") < REJECT)
    return kept.select("row.*")
