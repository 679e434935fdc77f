"""Toxicity by class-conditional Kneser-Ney models over characters.

One model learns how toxic texts continue a context of four characters, another how
ordinary texts do. Both back off to the same continuation counts, so an expression that is
rare in either class says little, and one known from toxic texts alone says much. A text's
score follows from the difference of the two log-likelihoods, normalised by length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm.batches import bounded_batches, texts_of
from shopstar.llm.char_grams import FACTOR, gram_hashes, text_points
from shopstar.llm.staging import staged
from shopstar.sources.tables import read_table

ORDER = 5
DISCOUNT = 0.75
#: Standard deviations by which class counts must differ from the shared ones.
CERTAIN = 4.0
#: At most so many labelled texts set the weights that turn likelihoods into a probability.
MOST_WEIGHING_ROWS = 20_000
KEYS = ("gram", "context", "ending", "middle")


def fold(id_column: str, folds: int) -> Column:
    """Remainder of the id's checksum, by which rows are held out; a null id is always held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds, F.lit(0))


def gram_counts(labelled: DataFrame) -> DataFrame:
    """Toxic and ordinary texts that hold each n-gram, over all ``(text, toxic)`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, limit=3_000_000):
            texts = [text.lower() for text in texts_of(batch)]
            points, first = text_points(texts, ORDER)
            grams = gram_hashes(points, ORDER)
            toxic = np.repeat(batch.column("toxic").to_numpy(zero_copy_only=False), np.diff(np.append(first, len(points) + ORDER - 1)))[: len(grams)]
            inside = points[ORDER - 1 :] > 0
            owner = np.cumsum(~inside).astype(np.uint64) * np.uint64(FACTOR)  # the same within a text
            once = np.unique((grams ^ owner)[inside], return_index=True)[1]
            places, toxic = np.flatnonzero(inside)[once], toxic[inside][once]
            found, at, which = np.unique(grams[places], return_index=True, return_inverse=True)
            every = np.bincount(which, minlength=len(found))
            ours = np.bincount(which, weights=toxic, minlength=len(found)).astype(np.int64)
            at = places[at]
            context, middle = gram_hashes(points, ORDER - 1), gram_hashes(points, ORDER - 2)
            keys = [found, context[at], context[at + 1], middle[at + 1]]
            yield pa.record_batch([*(pa.array(key.view(np.int64)) for key in keys), pa.array(ours), pa.array(every - ours)], names=[*KEYS, "toxic", "ordinary"])

    parts = labelled.mapInArrow(run, ", ".join(f"{key} long" for key in KEYS) + ", toxic long, ordinary long")
    return parts.groupBy("gram").agg(*(F.first(key).alias(key) for key in KEYS[1:]), F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def evidence(counts: DataFrame, toxic_part: float) -> DataFrame:
    """``(gram, value)``: log-likelihood of each n-gram's last character, toxic less ordinary.

    Where the classes differ by no more than chance allows, both use their shared counts, and
    the n-gram is no evidence and left out; neither is one that no labelled text holds. Chance is the
    part of toxic texts among those with the same context, or among all labelled texts,
    ``toxic_part``, if the context is known from one class alone.
    """
    # The middle is part of the context and of the ending: rows moved by it once serve every window.
    context = Window.partitionBy("middle", "context")
    rows = counts.withColumn("middles", F.count("*").over(Window.partitionBy("middle")))
    rows = rows.withColumn("shared", F.count("*").over(Window.partitionBy("middle", "ending")) / F.col("middles"))
    for kind in ("toxic", "ordinary"):
        total = F.sum(kind).over(context)
        kinds = F.count(F.when(F.col(kind) > 0, 1)).over(context)
        rows = rows.withColumn(f"{kind}_left", F.when(total > 0, DISCOUNT * kinds / total).otherwise(1.0)).withColumn(f"{kind}_own", F.when(total > 0, F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) / total).otherwise(0.0))
    chance = {kind: F.col(f"{kind}_own") + F.col(f"{kind}_left") * F.col("shared") for kind in ("toxic", "ordinary")}
    weight = F.col("toxic") + F.col("ordinary")
    ours, every = F.sum("toxic").over(context), F.sum(weight).over(context)
    part = F.when((ours == 0) | (ours == every), float(toxic_part)).otherwise(ours / every)
    by_chance = F.abs(F.col("toxic") - part * weight) <= CERTAIN * F.sqrt(part * (1 - part) * weight + 1)
    value = F.when(~by_chance, F.log(chance["toxic"] / chance["ordinary"]))
    return rows.select("gram", value.alias("value")).where("value IS NOT NULL")


class EvidenceTable:
    """Value of every n-gram that is evidence, found by its whole hash; the others are worth 0."""

    def __init__(self, grams: np.ndarray, values: np.ndarray):
        order = np.argsort(grams)
        self.grams, self.values = grams[order], values[order].astype(np.float32)
        self.mask = np.uint64((1 << max(16, (8 * len(grams)).bit_length())) - 1)
        self.maybe = np.zeros(int(self.mask) + 1, bool)  # spares most n-grams the search
        self.maybe[grams & self.mask] = True

    def of(self, grams: np.ndarray) -> np.ndarray:
        found = np.zeros(len(grams), np.float32)
        places = np.flatnonzero(self.maybe[grams & self.mask])
        at = np.searchsorted(self.grams, grams[places], side="right") - 1
        known = (at >= 0) & (self.grams[at] == grams[places])
        found[places[known]] = self.values[at[known]]
        return found


def features(total: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What the probability depends on: the difference per character, per root of the length, and its bounded sum."""
    length = np.maximum(length, 1)
    return np.stack([np.ones(len(total)), 10 * total / length, total / np.sqrt(length), np.clip(total, -10, 10)], 1)


def fitted_weights(total: np.ndarray, length: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small pull towards zero."""
    given, weights = features(total, length), np.zeros(4)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(given @ weights, -30, 30)))
        slope = given.T @ (toxic - chance) - 0.01 * weights
        bend = (given * (chance * (1 - chance))[:, None]).T @ given + 0.01 * np.eye(4)
        step = np.linalg.solve(bend, slope)
        weights += step * min(1, 5 / max(np.abs(step).max(), 1e-9))
    return weights


def likelihoods(docs: DataFrame, table, id_column: str) -> DataFrame:
    """``(id, total, length)``: summed evidence of each whole text's characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence_table = table.value
        for batch in bounded_batches(batches):
            texts = [text.lower() for text in texts_of(batch)]
            points, first = text_points(texts, ORDER)
            found = evidence_table.of(gram_hashes(points, ORDER))
            found[points[ORDER - 1 :] == 0] = 0
            sums = np.concatenate([[0], np.cumsum(found, dtype=np.float64)])
            length = np.array(list(map(len, texts)), np.int64)
            first = first - ORDER + 1
            yield pa.record_batch([batch.column("id"), pa.array(sums[first + length] - sums[first]), pa.array(length)], names=[id_column, "total", "length"])

    rows = docs.select(F.col(id_column).alias("id"), F.col("text"))
    return rows.mapInArrow(run, f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, total double, length long")


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``(id, held_out, score, predicted)`` of every text in ``docs`` (columns id and ``text``).

    ``labels`` holds the id and ``toxic`` (0, 1 or null: unlabelled). A fifth of the ids is
    held out and never learned from; of the others, three parts give the n-gram counts and
    one the weights that turn likelihoods into a probability. A null text counts as empty;
    an empty text gets the score of no evidence. Repeated rows are scored each. Without
    labels of both classes every text scores 0. Other columns are ignored.
    """
    spark = docs.sparkSession
    part = fold(id_column, 5)
    texts = docs.select(id_column, "text")
    # Written, the labels have a known size: while they are few, Spark need not move the texts to them.
    known = staged(labels.where(F.col("toxic").isin(0, 1)).groupBy(id_column).agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    learned = texts.where(part.between(1, 3)).join(known.where(part.between(1, 3)), id_column)
    toxic_part = known.where(part.between(1, 3)).agg(F.avg("toxic")).first()[0] or 0.0
    rows = evidence(gram_counts(learned.select("text", "toxic")), toxic_part).toArrow()
    table = EvidenceTable(rows["gram"].to_numpy().view(np.uint64), rows["value"].to_numpy())
    shared = spark.sparkContext.broadcast(table)
    measured = staged(likelihoods(texts, shared, id_column))
    weighing = measured.where(part == 4).join(known.where(part == 4), id_column)
    sample = weighing.orderBy(F.xxhash64(id_column)).limit(MOST_WEIGHING_ROWS).toPandas()
    weights = fitted_weights(*(sample[c].to_numpy(float) for c in ("total", "length", "toxic"))) if sample["toxic"].nunique() == 2 else np.array([-99.0, 0, 0, 0])
    length = F.greatest(F.col("length"), F.lit(1))
    terms = (F.lit(1.0), 10 * F.col("total") / length, F.col("total") / F.sqrt(length), F.greatest(F.lit(-10.0), F.least(F.lit(10.0), F.col("total"))))
    power = sum(float(weight) * term for weight, term in zip(weights, terms, strict=True))
    score = 1 / (1 + F.exp(-power))
    return measured.select(id_column, (part == 0).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity_scores(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
