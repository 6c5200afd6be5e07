"""Quality classification that combines a document's text with the record of its site.

Two small models read the text, one for poor quality and one for toxic
wording.  Their features are shares of character and word patterns and the
presence of telling words, chosen from labelled texts.

The text's evidence is then weighed with how its host and its path fare.  Each
host has a posterior rate of rejects: its documents' mean evidence, shrunk
toward the rate of all documents.  Each path's rate is shrunk toward its host's
in the same way.  How strongly is estimated from how much hosts, and paths within
their hosts, differ beyond chance, so a site with few documents hardly moves a verdict.  A document's own
evidence is left out of the rates that it is judged with.

Null and empty texts are judged by their site's record alone.  A null host or
path is a group of its own.  Labels that are null say nothing; without any
labels nothing is rejected.  Repeated rows are judged each.  An empty table gives
no rows, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.word_hashes import NO_LETTERS, slices, words
from voltaic.operators.materialize import stage

#: Labelled documents that the text models are fitted on, about.
SAMPLE_TEXTS = 6_000
SAMPLE_LETTERS = 100_000_000
#: Texts whose features are made at a time.
PART_TEXTS = 200
TELLING_WORDS = 128
LEAST_SHRINK = 20.0
MOST_SHRINK = 10_000.0
_UPPER, _DIGIT = (np.array([chr(b) in chars for b in range(256)]) for chars in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"))
_MARKS = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,'\"-" for b in range(256)])


def shape(data: np.ndarray, ends: np.ndarray, h: np.ndarray, starts: np.ndarray, stops: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """Shares of patterns for each text: capitals, marks, digits, word repeats, long words, and the log of its words."""
    size, count = np.maximum(np.diff(ends), 1), np.maximum(np.diff(upto), 1)
    total = lambda flags, edges: np.diff(np.append(0, np.cumsum(flags))[edges])
    same = np.append(False, h[1:] == h[:-1]) if len(h) else np.zeros(0, bool)
    columns = [total(kind[data], ends) / size for kind in (_UPPER, _MARKS, _DIGIT)]
    columns += [total(same, upto) / count, total(stops - starts, upto) / count / 10, np.log1p(np.diff(upto)) / 10]
    return np.stack(columns, 1)


@dataclass(frozen=True)
class TextModel:
    """A logistic model: telling words (sorted hashes), weights, and each feature's mean and spread."""

    telling: np.ndarray
    weights: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def features(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h, starts, stops, upto = words(data, ends, NO_LETTERS)
        present = np.zeros((len(ends) - 1, len(self.telling)))
        if len(self.telling) and len(h):
            k = np.minimum(np.searchsorted(self.telling, h), len(self.telling) - 1)
            hit = np.flatnonzero(self.telling[k] == h)
            present[np.searchsorted(upto, hit, "right") - 1, k[hit]] = 1
        return np.hstack([shape(data, ends, h, starts, stops, upto), present])

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return np.clip(((features - self.mean) / self.spread) @ self.weights[1:] + self.weights[0], -12, 12)


def telling_words(presence: list[np.ndarray], bad: np.ndarray, most: int = TELLING_WORDS) -> np.ndarray:
    """Words whose presence tells most about a label, by the z-score of their log odds."""
    if not bad.any() or bad.all():
        return np.zeros(0, np.uint64)
    known, where = np.unique(np.concatenate(presence), return_inverse=True)
    label = np.repeat(bad, [len(p) for p in presence])
    inside, outside = (np.bincount(where, flag, len(known)) for flag in (label, ~label))
    odds = np.log((inside + 0.5) / (bad.sum() - inside + 0.5)) - np.log((outside + 0.5) / ((~bad).sum() - outside + 0.5))
    z = np.abs(odds) / np.sqrt(1 / (inside + 0.5) + 1 / (outside + 0.5))
    best = np.argsort(-z, kind="stable")[:most]
    return np.sort(known[best[z[best] > 4]])


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts end to end, and where each ends."""
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.append(0, np.cumsum([len(r) for r in raw])).astype(np.int64)


def fit_text_model(texts: list[str], bad: np.ndarray, steps: int = 400) -> TextModel:
    """Fit by gradient steps with momentum and a small penalty on the weights."""
    parts = [_joined(texts[k : k + PART_TEXTS]) for k in range(0, len(texts), PART_TEXTS)]
    presence = []
    for data, ends in parts:
        h, _, _, upto = words(data, ends, NO_LETTERS)
        presence += [np.unique(h[a:b]) for a, b in zip(upto[:-1], upto[1:])]
    telling = telling_words(presence, bad)
    plain = TextModel(telling, np.zeros(0), np.zeros(0), np.ones(0))
    x = np.vstack([plain.features(data, ends) for data, ends in parts])
    mean, spread = x.mean(0), np.maximum(x.std(0), 1e-3)
    x = np.hstack([np.ones((len(x), 1)), (x - mean) / spread])
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        speed = 0.9 * speed - 0.3 * (x.T @ (p - bad) / len(x) + 1e-4 * weights)
        weights = weights + speed
    return TextModel(telling, weights, mean, spread)


def train(labelled: DataFrame, *, sample_texts: int = SAMPLE_TEXTS, sample_letters: int = SAMPLE_LETTERS) -> list[TextModel]:
    """Models for poor quality and for toxic wording from ``doc_id``, ``text``, ``quality`` and ``toxic``.

    A hash of the id draws about ``sample_texts`` of the labelled rows, fewer if
    they have more than ``sample_letters`` letters in all.
    """
    known = labelled.where("text is not null and (quality is not null or toxic is not null)")
    share = min(1.0, sample_texts / max(1, labelled.select("doc_id").count()))
    drawn = lambda df, share: df.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    sample = stage(drawn(known, share).select("doc_id", "text", "quality", "toxic"), "labelled-texts")
    letters = sample.agg(F.sum(F.length("text"))).first()[0] or 0
    rows = drawn(sample, share * min(1.0, sample_letters / max(1, letters))).drop("doc_id").toArrow()
    models = []
    for name, value in (("quality", 0), ("toxic", 1)):
        pairs = [(t, v == value) for t, v in zip(rows["text"].to_pylist(), rows[name].to_pylist()) if v is not None]
        if 0 < sum(bad for _, bad in pairs) < len(pairs):
            models.append(fit_text_model([t for t, _ in pairs], np.array([bad for _, bad in pairs])))
    return models


def text_evidence(docs: DataFrame, models: Broadcast[list[TextModel]], id_col: str, text_col: str, host_col: str, path_col: str) -> DataFrame:
    """``id``, ``host``, ``path`` and ``evidence``, the chance by its text alone that a document is a reject; null without text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in slices(batch, 3):
                clean = np.ones(len(rows))
                for model in models.value:
                    clean *= 1 / (1 + np.exp(model.log_odds(model.features(data, ends))))
                evidence = pa.array(1 - clean, mask=np.diff(ends) == 0)
                yield pa.RecordBatch.from_arrays([*rows.columns[:3], evidence], names=["id", "host", "path", "evidence"])

    columns = [F.col(id_col).cast("long").alias("id"), F.col(host_col).cast("string").alias("host"), F.col(path_col).cast("string").alias("path")]
    rows = docs.select(*columns, F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInArrow(score, "id long, host string, path string, evidence double")


def classify(
    docs: DataFrame, models: list[TextModel], *, id_col: str = "doc_id", text_col: str = "text", host_col: str = "host", path_col: str = "path"
) -> DataFrame:
    """``id_col``, ``evidence``, ``host_rate``, ``path_rate``, ``reject_chance`` and ``rejected`` for each row."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    seen = stage(text_evidence(docs, shared, id_col, text_col, host_col, path_col), "evidence")
    shared.destroy()
    sums = lambda *keys: seen.groupBy(*keys).agg(F.sum("evidence").alias("bad"), F.count("evidence").alias("n"))
    hosts = sums("host")
    rate, host_strength = prior(hosts)
    hosts = hosts.select(F.col("host").alias("h"), F.col("bad").alias("host_bad"), F.col("n").alias("host_n"))
    paths = sums("host", "path").select(F.col("host").alias("ph"), F.col("path").alias("pp"), F.col("bad").alias("path_bad"), F.col("n").alias("path_n"))
    sites = paths.join(hosts, F.col("ph").eqNullSafe(F.col("h"))).drop("h")
    path_strength = strength(sites.selectExpr("path_bad bad", "path_n n", "host_bad parent_bad", "host_n parent_n"))

    own, one = F.coalesce("evidence", F.lit(0.0)), F.col("evidence").isNotNull().cast("int")
    others = lambda name: (F.coalesce(f"{name}_bad", F.lit(0.0)) - own, F.col(f"{name}_n") - one)
    shrunk = lambda bad, n, weight, toward: F.least(F.greatest((bad + weight * toward) / (n + weight), F.lit(1e-6)), F.lit(1 - 1e-6))
    odds = lambda p: F.log(p / (1 - p))
    held = F.least(F.greatest(F.coalesce("evidence", F.lit(rate)), F.lit(1e-9)), F.lit(1 - 1e-9))
    chance = 1 / (1 + F.exp(-(odds(held) + odds(F.col("path_rate")) - odds(F.lit(rate)))))
    return (
        seen.join(sites, F.col("host").eqNullSafe(F.col("ph")) & F.col("path").eqNullSafe(F.col("pp")))
        .withColumn("host_rate", shrunk(*others("host"), host_strength, F.lit(rate)))
        .withColumn("path_rate", shrunk(*others("path"), path_strength, F.col("host_rate")))
        .select(F.col("id").alias(id_col), "evidence", "host_rate", "path_rate", chance.alias("reject_chance"), (chance > 0.5).alias("rejected"))
    )


def prior(hosts: DataFrame) -> tuple[float, float]:
    """The rate of rejects over all hosts, and how many documents' weight it has against a host's own record."""
    total = hosts.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).first()
    bad, n = total["bad"] or 0.0, max(total["n"] or 0, 1)
    return min(max(bad / n, 1e-6), 1 - 1e-6), strength(hosts.select("bad", "n", F.lit(bad).alias("parent_bad"), F.lit(n).alias("parent_n")))


def strength(groups: DataFrame) -> float:
    """How many documents' weight a parent's rate has against the record of a group within it.

    ``groups`` has ``bad`` and ``n`` of each group and of its parent.  The weight
    follows from the spread of the rates within parents beyond what chance
    explains, as for a beta prior fitted by its moments.
    """
    rate = F.col("parent_bad") / F.col("parent_n")
    gap, noise, free = F.col("bad") / F.col("n") - rate, rate * (1 - rate), 1 - F.col("n") / F.col("parent_n")
    sums = {"spread": F.col("n") * gap * gap, "noise": noise * free, "free": F.col("n") * free, "mean": F.col("n") * noise, "n": F.col("n")}
    found = groups.where("n > 0").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(name) for name, c in sums.items()]).first()
    between = (found["spread"] - found["noise"]) / found["free"] if found["free"] > 1e-9 else 0
    return min(max(found["mean"] / found["n"] / between - 1, LEAST_SHRINK), MOST_SHRINK) if between > 0 else MOST_SHRINK
