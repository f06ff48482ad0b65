"""Near-duplicate documents by b-bit MinHash.

Each document's shingle set is sketched by 128 minima. Bands of up to four minima
bring likely pairs together; the minima's low four bits, packed into 64 bytes,
then estimate each pair's similarity by counting equal bits, less what chance
makes equal. Pairs that may be similar enough form clusters, and inside each
cluster the full shingle sets decide.

Documents with one and the same shingle set are linked from the start and take
part as one. Buckets and clusters of any size are cut into blocks, and every
two blocks meet in a task of their own, so no task holds a whole large group and
no link is lost. Tasks return links to the first member of each
group that they find, never all pairs.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicnet.llm.common import numbered, stored, whole_row
from topicnet.llm.shingles import mixed, shingle_sets
from topicnet.operators.components import connected_components
from topicnet.operators.rounds import RoundStore
from topicnet.storage import work_root

HASHES, ROWS, BITS = 128, 4, 4
BUCKET_BLOCK = 2_000  # sketches of a bucket in one block
CLUSTER_BLOCK = 1_000_000  # shingles of a cluster in one block
SKETCH = "struct<n_shingles: bigint, digest: binary, bands: array<bigint>, bits: binary>"


def band_shape(similarity: int) -> tuple[int, int]:
    """How many bands of how many minima miss a pair at the threshold less than once in a million."""
    for rows in range(ROWS, 0, -1):
        bands = math.ceil(math.log(1e-6) / math.log(1 - (similarity / 100) ** rows))
        if bands * rows <= HASHES:
            # Shorter bands are for low thresholds, where the minima's slight dependence shows; all of them make up for it.
            return (bands if rows == ROWS else HASHES // rows), rows
    raise ValueError(f"{HASHES} minima are too few to find pairs of {similarity} % similarity")


def least_estimate(similarity: int) -> float:
    """Five standard deviations under the threshold: estimates below it are safe to drop."""
    equal = (1 - 2**-BITS) * similarity / 100 + 2**-BITS
    return similarity / 100 - 5 * math.sqrt(equal * (1 - equal) / HASHES) / (1 - 2**-BITS)


def _minima(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The least value of each hash function over each (non-empty) set."""
    rng = np.random.default_rng(29)
    factors = rng.integers(1 << 31, size=HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(1 << 32, size=HASHES, dtype=np.uint32)
    starts = np.cumsum(counts) - counts
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(low * a + b, starts) for a, b in zip(factors, shifts)], axis=1)


def sketch(texts: list[str | None], size: int, bands: int, in_band: int) -> list[dict]:
    """Of each text: how many shingles it has, a digest of their set, its band keys and packed low bits."""
    out = []
    for hashes, counts in shingle_sets(texts, size):
        full = np.flatnonzero(counts)
        if len(full):
            minima = _minima(hashes, counts[full])
            keys = np.zeros((len(full), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
            for k in range(in_band):
                keys = mixed(keys ^ minima[:, k : bands * in_band : in_band])
            low = (minima & np.uint32(15)).astype(np.uint8)
            packed = low[:, ::2] | (low[:, 1::2] << 4)
        ends, place = np.cumsum(counts), 0
        for n, end in zip(counts, ends):
            if not n:
                out.append({"n_shingles": 0, "digest": None, "bands": [], "bits": None})
                continue
            digest = hashlib.blake2b(hashes[end - n : end].tobytes(), digest_size=16).digest()
            found = {"n_shingles": n, "digest": digest, "bands": keys[place].view(np.int64), "bits": packed[place].tobytes()}
            out.append(found)
            place += 1
    return out


def estimates(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of a packed sketch (8 words) to others, corrected for low bits that are equal by chance."""
    unlike = one ^ others
    unlike |= unlike >> np.uint64(2)
    unlike |= unlike >> np.uint64(1)
    equal = 1 - np.bitwise_count(unlike & np.uint64(0x1111111111111111)).sum(axis=1) / HASHES
    return (equal - 2**-BITS) / (1 - 2**-BITS)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows that agree in ``key``, ``a`` and ``b``; a run may span batches."""
    held, last = [], None
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy(zero_copy_only=False) for name in ("key", "a", "b")], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if start == end:
                continue
            if held and (keys[start] != last).any():
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def _links(found: pa.Table, similarity: int, size: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the table and the first row of the group that each belongs to.

    Pairs count by their estimates; with ``size``, they must also pass on their full shingle sets.
    """
    rows, n = found["row"].to_numpy(), found["n_shingles"].to_numpy()
    bits = np.frombuffer(b"".join(found["bits"].to_pylist()), np.uint64).reshape(-1, HASHES * BITS // 64)
    sets = []
    if size:
        for hashes, counts in shingle_sets(found["text"].to_pylist(), size):
            sets += np.split(hashes, np.cumsum(counts)[:-1])
    least, group = least_estimate(similarity), np.arange(len(rows))
    for i in range(1, len(rows)):
        near = 100 * np.minimum(n[i], n[:i]) >= similarity * np.maximum(n[i], n[:i])
        near[near] = (guess := estimates(bits[i], bits[:i][near])) >= least
        others = np.flatnonzero(near)
        if size:
            others = others[np.argsort(-guess[guess >= least], kind="stable")]
        while len(others := others[group[others] != group[i]]):
            j, others = others[0], others[1:]
            if size:
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared < similarity * (n[i] + n[j] - shared):
                    continue
            low, high = sorted((group[i], group[j]))
            group[group == high] = low
    moved = group != np.arange(len(rows))
    return rows[moved], rows[group[moved]]


def _linked(blocks: DataFrame, similarity: int, size: int | None = None) -> DataFrame:
    """(src, dst) from rows dealt to blocks ``a`` and ``b`` of the groups ``key``."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for found in _runs(batches):
            held.append(_links(found, similarity, size))
            count += len(held[-1][0])
            if count >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*held)], ["src", "dst"])
                held, count = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*held)], ["src", "dst"])

    dealt = blocks.repartition("key", "a", "b").sortWithinPartitions("key", "a", "b")
    return dealt.mapInArrow(link, "src long, dst long").distinct()


def _in_blocks(members: DataFrame, groups: DataFrame, blocks: Column) -> DataFrame:
    """Deal each group's members to ``blocks`` blocks; each row comes once for every pair its block is in."""
    dealt = members.join(groups.select("key", blocks.cast("int").alias("blocks")), "key")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")).withColumn("other", other)
    dealt = dealt.withColumns({"a": F.least("own", "other"), "b": F.greatest("own", "other")})
    return dealt.drop("blocks", "own", "other")


def _grouped(edges: DataFrame) -> DataFrame:
    """(row, root) for every row with a link."""
    spark = edges.sparkSession
    edges = stored(edges)
    rows = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    rounds = RoundStore(spark, f"{work_root(spark)}/corpus/{uuid.uuid4().hex}")
    return stored(connected_components(rows, edges, rounds).toDF("row", "root"))


def group_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    order: str = "doc_id",
    keep: list[str] | None = None,
    size: int = 5,
    similarity: int = 80,
) -> DataFrame:
    """Every input row as ``doc`` with ``n_shingles``, ``component_id`` and ``kept``.

    Rows are linked if their sets of ``size``-word shingles share at least
    ``similarity`` percent of their union. ``component_id`` is the smallest
    ``order`` value among all rows reachable over links, and ``kept`` marks one
    row of each component that has it. Texts without words, null ones included, stand alone; repeated
    rows are copies; an empty table gives an empty result.
    """
    bands, in_band = band_shape(similarity)

    @F.arrow_udf(SKETCH)
    def sketched(texts: pa.Array) -> pa.Array:
        found = sketch(texts.to_pylist(), size, bands, in_band)
        kind = pa.struct({"n_shingles": pa.int64(), "digest": pa.binary(), "bands": pa.list_(pa.int64()), "bits": pa.binary()})
        return pa.array(found, kind)

    texts = F.struct(docs[text].alias("text")) if text not in (keep or docs.columns) else F.struct()
    rows = numbered(
        docs.select(
            whole_row(docs, keep), docs[order].alias("id"), texts.alias("texts"), sketched(docs[text]).alias("found")
        ).select("doc", "id", "texts.*", "found.*")
    )
    content = F.col("text") if "text" in rows.columns else F.col("doc")[text].alias("text")
    copies = stored(
        rows.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(F.struct("row", "n_shingles", "bits", "bands")).alias("one"))
        .select("digest", "one.*")
    )
    banded = copies.select("row", "n_shingles", "bits", F.explode("bands").alias("key"))
    buckets = banded.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    likely = _linked(_in_blocks(banded, buckets, F.ceil(F.col("members") / BUCKET_BLOCK)), similarity)
    clusters = _grouped(likely).withColumnRenamed("root", "key")
    members = clusters.join(copies.select("row", "n_shingles", "bits"), "row")
    weights = members.groupBy("key").agg(F.sum("n_shingles").alias("shingles"))
    members = stored(_in_blocks(members, weights, F.ceil(F.col("shingles") / CLUSTER_BLOCK)))
    groups = _grouped(_linked(members.join(rows.select("row", content), "row"), similarity, size))
    roots = copies.select("digest", "row").join(groups, "row", "left")
    roots = roots.select("digest", F.coalesce("root", "row").alias("root"))
    # Only short rows go through these joins; the documents themselves come last.
    rooted = rows.select("row", "id", "n_shingles", "digest").join(roots, "digest", "left").drop("digest")
    rooted = rooted.withColumn("root", F.coalesce("root", "row"))
    # Stored apart, so that Spark can split a large group's rows in the join.
    firsts = stored(rooted.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")))
    found = rooted.join(firsts, "root").select(
        "row", "n_shingles", F.col("first.id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept")
    )
    return rows.select("row", "doc").join(found, "row").drop("row")
