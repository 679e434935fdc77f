"""Near-duplicate embeddings by randomly rotated binary codes.

Equal vectors are one item. Items meet in buckets that random planes cut out of the sphere,
in enough tables to find nearly every pair. Within a bucket each item's code is the signs of
its rotated vector, with the correction factor that makes the inner product with a code an
unbiased estimate of the cosine. Only pairs that the estimate and its confidence bound leave
in reach of the limit are computed exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.components import components, in_block_pairs, local_components
from shopstar.llm.staging import staged
from shopstar.sources.tables import read_table

BUCKET = 128
BLOCK = 1000
MISSED = 0.002
BOUND = 4.0
FIELDS = "item {kind}, copies long, vector binary, code binary, factor double, keys array<long>"


def table_shape(rows: int, limit: float) -> tuple[int, int]:
    """Planes for each table, so that buckets keep their size as rows grow, and tables enough for the recall."""
    planes = max(1, round(np.log2(max(rows, 2) / BUCKET)))
    together = (1 - np.arccos(limit) / np.pi) ** planes
    return planes, int(np.ceil(np.log(MISSED) / np.log(1 - together)))


@lru_cache(maxsize=8)
def directions(size: int, planes: int) -> tuple[np.ndarray, np.ndarray]:
    """A random rotation of ``size`` dimensions and random planes, the same on every worker."""
    random = np.random.default_rng(size)
    return np.linalg.qr(random.standard_normal((size, size)))[0], random.standard_normal((size, planes))


def coded(items: DataFrame, planes: int, tables: int) -> DataFrame:
    """Each item's unit vector, its code and factor, and its bucket in every table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(planes, dtype=np.int64)
        for batch in batches:
            for row in range(0, batch.num_rows, 2000):
                part = batch.slice(row, 2000)
                sizes = np.array(part.column("embedding").value_lengths())
                for size in np.unique(sizes).tolist():
                    rows = part.filter(pa.array(sizes == size))
                    vectors = rows.column("embedding").flatten().to_numpy().astype(float).reshape(-1, size)
                    vectors /= np.abs(vectors).max(1, keepdims=True)
                    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                    rotation, cuts = directions(size, planes * tables)
                    turned = vectors @ rotation
                    sides = (vectors @ cuts > 0).reshape(-1, tables, planes) @ weights
                    keys = pa.ListArray.from_arrays(pa.array(np.arange(0, len(vectors) * tables + 1, tables), pa.int32()), pa.array(sides.reshape(-1)))
                    yield pa.record_batch([
                        rows.column("item"), rows.column("copies"), pa.array([x.tobytes() for x in vectors]), pa.array([x.tobytes() for x in np.packbits(turned > 0, axis=1)]),
                        pa.array(np.abs(turned).sum(1) / np.sqrt(size)), keys,
                    ], names=["item", "copies", "vector", "code", "factor", "keys"])

    return items.mapInArrow(run, FIELDS.format(kind=items.schema["item"].dataType.simpleString()))


def close_pairs(vectors: np.ndarray, codes: np.ndarray, factors: np.ndarray, limit: float, split: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs with a cosine of at least the limit: all, or those across ``split`` if it isn't 0."""
    size = vectors.shape[1]
    turned = vectors @ directions(size, 0)[0]
    signs = (np.unpackbits(codes, axis=1, count=size) * 2.0 - 1) / np.sqrt(size)
    doubt = BOUND * np.sqrt(np.maximum(1 - factors**2, 0) / max(size - 1, 1)) / factors
    first, second = (slice(0, split), slice(split, None)) if split else (slice(None), slice(None))
    estimate = signs[first] @ turned[second].T / factors[first, None]
    a, b = np.nonzero(estimate + doubt[first, None] >= limit)
    b = b + split
    a, b = a[a < b], b[a < b]
    exact = np.concatenate([np.einsum("ij,ij->i", vectors[a[i : i + 50_000]], vectors[b[i : i + 50_000]]) for i in range(0, len(a), 50_000)] or [np.zeros(0)])
    return a[exact >= limit], b[exact >= limit]


def similar_vectors(vectors: DataFrame, limit: float = 0.9, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``(id, n_links, component_id, kept)`` of every vector.

    Two vectors are linked if their cosine is at least ``limit``; every link found is exact,
    and a pair just at the limit is missed once in 500. ``n_links`` counts the other vectors
    linked directly, equal ones included; ``component_id`` is the smallest id reachable by
    links; that vector is ``kept``. Vectors that are null, empty, zero, or hold a null or a
    value that isn't finite, are linked with nothing, and so are vectors of different sizes.
    Ids are taken to be unique; a row with a null id is linked with nothing and not kept.
    """
    own = F.col(column)
    sound = F.col(id_column).isNotNull() & F.forall(own, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(own, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).alias("id"), F.when(sound, own).alias("embedding"))
    items = staged(rows.where("embedding IS NOT NULL").groupBy("embedding").agg(F.min("id").alias("item"), F.count("*").alias("copies")))
    planes, tables = table_shape(items.count(), limit)
    codes = staged(coded(items, planes, tables))
    met = codes.select("*", F.posexplode("keys").alias("table", "side")).withColumn("bucket", F.xxhash64("table", "side", F.length("vector")))
    sizes = staged(met.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"))
    dealt = in_block_pairs(met.drop("side").join(sizes, "bucket"), "item", BLOCK)
    kind = rows.schema["id"].dataType.simpleString()

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("own")
        own, table = group["own"].to_numpy(), group["table"][0].as_py()
        apart = group["left"][0].as_py() != group["right"][0].as_py()
        split = int((own == own[0]).sum()) if apart else 0
        found = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not apart or split < len(own):
            unpacked = lambda name, kind: np.frombuffer(b"".join(group[name].to_pylist()), kind).reshape(len(own), -1)
            found = close_pairs(unpacked("vector", float), unpacked("code", np.uint8), group["factor"].to_numpy(), limit, split)
        a, b = found
        keys = np.array(group["keys"].to_pylist())[:, :table]
        new = np.ones(len(a), bool)
        for earlier in keys.T:  # a pair counts in the first table where it meets
            new &= earlier[a] != earlier[b]
        a, b = a[new], b[new]
        copies = group["copies"].to_numpy()
        links = np.bincount(a, copies[b], len(own)) + np.bincount(b, copies[a], len(own))
        top = local_components(len(own), a, b)
        linked = np.flatnonzero(links)
        return pa.table({"a": group["item"].take(linked), "b": group["item"].take(top[linked]), "links": pa.array(links[linked].astype(np.int64))})

    links = staged(dealt.groupBy("bucket", "left", "right").applyInArrow(compare, f"a {kind}, b {kind}, links long"))
    groups = components(links.select("a", "b")).select(F.col("id").alias("item"), "component")
    counts = links.groupBy(F.col("a").alias("item")).agg(F.sum("links").alias("links"))
    found = staged(items.join(counts, "item", "left").join(groups, "item", "left"))
    result = rows.join(found, "embedding", "left")
    component = F.coalesce("component", "item", "id")
    return result.select(
        F.col("id").alias(id_column),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, and the one of each group to keep."""
    return similar_vectors(read_table(spark, sf_dir, "embeddings"))
