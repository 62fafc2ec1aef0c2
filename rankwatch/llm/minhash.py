"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Under each random permutation both the
smallest and the largest shingle are kept, which halves the hash evaluations of plain
MinHash for the same signature. Bands of the signature put similar documents into common
buckets, and every link is confirmed on the full sets.

Buckets do not emit all their pairs. Their members are compared with one of them, the
pivot, which connects a group of copies at once. Members that are then still in different
groups visit the groups that they resemble by signature. A visitor's set is compared with
those of the whole group inside one task, and only a link that joins them comes out.
Documents with equal sets count as one from the start.

Neither texts nor full sets are stored. Sets are computed again from the texts that need
comparing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from rankwatch.llm.common import map_arrow, match_keys, pick, read, stored
from rankwatch.operators.components import component_edges

SHINGLE_WORDS = 5
SIMILARITY = 80
BANDS = 36
BAND_VALUES = 6
# Of the 216 values of a signature, two sets of similarity 0.8 share 173 on average. Pairs that share
# fewer than these are not compared; a link falls below with a chance of one in many millions.
SHARED_VALUES = 140
# Bytes of sets or signatures that one task holds of either side.
HELD_BYTES = 16 << 20

LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
# Factor and summand of each permutation of the 32-bit integers; odd factors make them one-to-one.
PERMUTATIONS = np.random.default_rng(20).integers(0, 2**31, (2, BANDS * BAND_VALUES // 2, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a text with fewer words is one shingle."""
    parts = (text or "").encode().translate(LOWER).split()
    if not parts:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, parts), dtype=np.uint64, count=len(parts))
    width = min(words, len(parts))
    rolled = np.full(len(parts) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        rolled = mixed(rolled + hashes[i:i + len(rolled)])
    rolled.sort()
    return rolled[np.r_[True, rolled[1:] != rolled[:-1]]]


def signature(found: np.ndarray) -> bytes:
    """One byte for each smallest, then each largest value under the permutations."""
    factor, summand = PERMUTATIONS
    low = np.full(len(factor), np.iinfo(np.uint32).max, dtype=np.uint32)
    high = np.zeros(len(factor), dtype=np.uint32)
    upper = (found >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(upper), 2048):
        hashed = upper[None, start:start + 2048] * factor
        hashed += summand
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    return ((np.concatenate([low, high]) * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def signatures(documents: DataFrame, words: int) -> DataFrame:
    """Set size, digest of the set and signature of every document (``id``, ``print``, ``text``)."""
    def sign(batches):
        for batch in batches:
            sets = [shingles(t, words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("print"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([signature(s) if len(s) else None for s in sets], pa.binary()),
            ], ["id", "print", "n_shingles", "digest", "signature"])

    return map_arrow(documents, sign, f"id {documents.schema['id'].dataType.simpleString()}, print long, n_shingles long, digest binary, signature binary")


def bytes_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Signatures as a matrix, one per row."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(len(column), -1)


def resembling(pairs: DataFrame) -> DataFrame:
    """The pairs (``node``, ``target``) whose signatures, ``signature`` and ``other``, share enough values."""
    def compare(batches):
        for batch in batches:
            shared = (bytes_of(batch.column("signature")) == bytes_of(batch.column("other"))).sum(axis=1)
            yield batch.select(["node", "target"]).filter(pa.array(shared >= SHARED_VALUES))

    return map_arrow(pairs.select("node", "target", "signature", "other"), compare, "node long, target long")


def facing(rows: DataFrame, key: str, weight: Column) -> DataFrame:
    """Deal rows so that every row ``visiting`` a key meets every other row of that key in one task.

    Many small keys share a ``slot``. Where the rows of a key are more than a task may hold, its
    residents are divided into parts and its visitors into blocks, and each part meets each block.
    """
    sides = {"parts": ~F.col("visiting"), "blocks": F.col("visiting")}
    loads = stored(rows.groupBy(key).agg(*(
        F.greatest(F.ceil(F.sum(F.when(side, weight).otherwise(0)) / HELD_BYTES), F.lit(1)).cast("int").alias(name) for name, side in sides.items()
    ), F.sum(weight).alias("load")), "loads")
    slots = max(2 * rows.sparkSession.sparkContext.defaultParallelism, 2 * (loads.agg(F.sum("load")).first()[0] or 0) // HELD_BYTES)
    own = F.pmod(F.xxhash64("node"), F.when(F.col("visiting"), F.col("blocks")).otherwise(F.col("parts"))).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("visiting"), F.col("parts")).otherwise(F.col("blocks")) - 1)
    dealt = rows.join(loads.drop("load"), key).withColumn("own", own).withColumn("other", F.explode(others))
    return dealt.withColumns({
        "part": F.when(F.col("visiting"), F.col("other")).otherwise(F.col("own")),
        "block": F.when(F.col("visiting"), F.col("own")).otherwise(F.col("other")),
        "slot": F.pmod(F.xxhash64(key), F.lit(slots)),
    }).drop("own", "other", "parts", "blocks")


def per_key(table: pa.Table, key: str) -> Iterator[tuple[int, pa.Table, pa.Table]]:
    """Each key of a task's rows with its visitors and its residents."""
    table = table.sort_by(key)
    keys = table.column(key).to_numpy()
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else []
    for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
        rows = table.slice(start, end - start)
        visiting = rows.column("visiting")
        yield keys[start], rows.filter(visiting), rows.filter(pc.invert(visiting))


def visits(members: DataFrame) -> DataFrame:
    """Members of buckets that still hold several groups, with each group of their bucket that they resemble.

    Of two groups the member of the smaller one is the visitor (``node``, ``target``).
    """
    sizes = members.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("here"))
    several = stored(sizes.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("groups"), F.max_by("group", F.struct("here", "group")).alias("largest")
    ).where("groups > 1").select("bucket", "largest"), "mixed-buckets")
    mixed = members.join(several, "bucket")
    sides = [mixed.withColumn("visiting", F.lit(False)), mixed.where("group != largest").withColumn("visiting", F.lit(True))]
    rows = facing(sides[0].unionByName(sides[1]).drop("largest"), "bucket", F.lit(4 * BANDS * BAND_VALUES))

    def match(table: pa.Table) -> pa.Table:
        found = [np.zeros((0, 2), dtype=np.int64)]
        for _, visitors, residents in per_key(table, "bucket"):
            numbers = lambda side: [side.column(c).to_numpy() for c in ("node", "group", "size")]
            (node, group, size), (other, target, extent) = numbers(visitors), numbers(residents)
            here = bytes_of(residents.column("signature")) if len(other) else None
            for i, one in enumerate(bytes_of(visitors.column("signature")) if len(node) and len(other) else []):
                near = ((here == one).sum(axis=1) >= SHARED_VALUES) & (target != group[i])
                smaller = (size[i] < extent) | ((size[i] == extent) & (group[i] < target))
                found.append(np.stack([np.full((near & smaller).sum(), node[i]), target[near & smaller]], axis=1))
                found.append(np.stack([other[near & ~smaller], np.full((near & ~smaller).sum(), group[i])], axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"node": pairs[:, 0], "target": pairs[:, 1]})

    return rows.groupBy("slot", "part", "block").applyInArrow(match, "node long, target long").distinct()


def full_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Shingle sets of the texts whose ``print`` is wanted; each task returns one of equal texts."""
    def sets(batches):
        seen = set()
        for batch in batches:
            prints = batch.column("print").to_pylist()
            new = [i for i, p in enumerate(prints) if p not in seen and not seen.add(p)]
            texts = batch.column("text").take(pa.array(new, pa.int64())).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([prints[i] for i in new], pa.int64()), pa.array([shingles(t, words).view(np.int64) for t in texts], pa.list_(pa.int64()))],
                ["print", "shingles"],
            )

    return map_arrow(match_keys(documents.select("print", "text"), wanted, "print", "left_semi"), sets, "print long, shingles array<long>")


def linked(pairs: DataFrame, residents: DataFrame, classes: DataFrame, documents: DataFrame, words: int, similarity: int) -> DataFrame:
    """Compare visitors (``node``, ``target``) with all ``residents`` of their target; one link (``src``, ``dst``) for each that has any."""
    sides = pairs.withColumn("visiting", F.lit(True)).unionByName(
        residents.join(pairs.select("target").distinct(), "target", "left_semi").select("node", "target").withColumn("visiting", F.lit(False))
    )
    rows = stored(sides.join(classes.select("node", "n", "print"), "node"), "compared")
    dealt = facing(rows, "target", 8 * F.col("n"))
    sets = full_sets(documents, stored(rows.select("print").distinct(), "prints"), words)

    def compare(table: pa.Table) -> pa.Table:
        links = []
        for _, visitors, residents in per_key(table, "target"):
            if not visitors.num_rows or not residents.num_rows:
                continue
            held = residents.column("shingles").combine_chunks()
            nodes, sizes = residents.column("node").to_numpy(), pc.list_value_length(held).to_numpy()
            values, owners = held.flatten().to_numpy(), np.repeat(np.arange(len(nodes)), sizes)
            order = np.argsort(values, kind="stable")
            values, owners = values[order], owners[order]
            for node, one in zip(visitors.column("node").to_pylist(), visitors.column("shingles").combine_chunks(), strict=True):
                own = one.values.to_numpy()
                first, last = np.searchsorted(values, own), np.searchsorted(values, own, side="right")
                counts = last - first
                at = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
                shared = np.bincount(owners[at], minlength=len(nodes))
                similar = np.flatnonzero((100 * shared >= similarity * (len(own) + sizes - shared)) & (nodes != node))
                if len(similar):
                    links.append((node, int(nodes[similar[0]])))
        src, dst = zip(*links) if links else ((), ())
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return dealt.join(sets, "print").groupBy("slot", "part", "block").applyInArrow(compare, "src long, dst long")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                    similarity: int = SIMILARITY) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` percent or more.

    Columns: the id, ``n_shingles``, ``component_id`` (smallest id of the group, reached over
    any number of links) and ``kept``, true for one row with that id. Null and empty texts
    have no shingles and stand alone. Rows that repeat an id or have none are documents of
    their own; a row without an id is not kept while its group has a row with one.
    """
    texts = pick(documents, id=id_col, text=text_col).withColumn("print", F.xxhash64("text"))
    signed = stored(signatures(texts, words).withColumn("row", F.monotonically_increasing_id()), "signatures")
    classes = stored(signed.where(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.min(F.struct("row", "n_shingles", "print", "signature")).alias("one")
    ).select("digest", F.col("one.row").alias("node"), F.col("one.n_shingles").alias("n"), "one.print", "one.signature"), "distinct-sets")
    band = lambda i: F.xxhash64(i, F.substring("signature", i * BAND_VALUES + 1, F.lit(BAND_VALUES)))
    members = classes.select("node", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("bucket"))
    pivots = stored(members.groupBy("bucket").agg(F.min("node").alias("target"), F.count(F.lit(1)).alias("size")).where("size > 1").drop("size"), "pivots")
    members = stored(members.join(pivots, "bucket"), "buckets")

    # First every member meets the smallest of its bucket, which is mostly the same in all its buckets.
    signs = classes.select("node", "n", "signature")
    pairs = members.where("node != target").select("node", "target").distinct().join(signs, "node").join(
        signs.toDF("target", "m", "other"), "target"
    ).where(100 * F.least("n", "m") >= similarity * F.greatest("n", "m"))
    pairs = stored(resembling(pairs), "pairs")
    alone = pairs.select(F.col("target").alias("node"), "target").distinct()
    groups = component_edges(linked(pairs, alone, classes, texts, words, similarity), lambda df: stored(df, "groups"))

    # Then members visit the other groups of their buckets.
    grouped = stored(signs.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component", "n"), "grouped")
    sizes = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    pairs = stored(visits(members.select("bucket", "node").join(grouped.join(sizes, "group"), "node")), "visits")
    residents = grouped.select("node", F.col("group").alias("target"))
    links = stored(linked(pairs, residents, classes, texts, words, similarity), "links")
    if not links.isEmpty():
        # A group so far enters as one edge per member, so its links are not walked again.
        groups = component_edges(groups.toDF("src", "dst").unionByName(links), lambda df: stored(df, "groups"))

    by_set = classes.select("digest", "node").join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("group"))
    found = stored(signed.select("row", "id", "n_shingles", "digest").join(by_set, "digest", "left").select(
        "row", "id", "n_shingles", F.coalesce("group", "row").alias("group"),
    ), "found")
    first = stored(found.groupBy("group").agg(
        F.count(F.lit(1)).alias("size"), F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first"),
    ).where("size > 1").select("group", "first"), "first-of-groups")
    return match_keys(found, first, "group", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        (F.coalesce("first.row", "row") == F.col("row")).alias("kept"),
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents, by shingles of two words."""
    return near_duplicates(read(spark, tables_dir, "documents"), words=2)
