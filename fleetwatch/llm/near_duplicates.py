"""Near-duplicate documents by one-permutation MinHash with optimal densification.

1. Each document becomes the set of its distinct word shingles. One hash
   function deals the shingles into bins, the least hash of a bin stands for
   it, and an empty bin borrows from the first filled one in an order of its
   own (Shrivastava, "Optimal Densification for Fast and Accurate Minwise
   Hashing", 2017).
2. Documents with equal sets form a class, which goes on as one document.
3. Rows of bins form bands; classes that agree in a band share a bucket. Each
   bucket is a star: its members are compared with its centre only, the class
   that meets most others over all its buckets, so a bucket of ``m`` members
   makes ``m - 1`` pairs.
4. Two members can be alike although one of them is unlike the centre. Members
   that the stars left in different components are therefore joined once more on
   their rarest shingles, which finds every similar pair among them.
5. Pairs are confirmed on the full shingle sets, and links are followed to the
   smallest document that can be reached.

A pair at the threshold of 0.8 shares no bucket with probability
``(1 - 0.8**4)**32``, about 5e-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.tables import documents, scratch_folder, stored
from fleetwatch.llm.word_hashes import mix, word_hashes

BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
PLANES = 3
# Of 128 bins, two sets at similarity 0.8 disagree in 22 on average when three bits of each are
# compared, with a deviation of 4.3; pairs that disagree in more than this many are not looked at.
MOST_DISAGREEING = 45


@lru_cache(maxsize=1)
def _borrowing_order() -> np.ndarray:
    """For every bin, the order in which it tries the bins when it is empty."""
    rng = np.random.default_rng(1)
    order = np.array([rng.permutation(BINS) for _ in range(BINS)])
    first = order[:, 0].copy()
    own = np.argmax(order == np.arange(BINS)[:, None], axis=1)
    order[np.arange(BINS), own] = first
    order[:, 0] = np.arange(BINS)
    return order


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a text of fewer words is one shingle."""
    hashes, first = word_hashes(texts)
    spread = mix(hashes + np.uint64(words))
    shingles = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for k in range(words):
        shingles = shingles * np.uint64(0x100000001B3) + spread[k : k + len(shingles)]
    shingles = mix(shingles)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= words:
            yield np.unique(shingles[begin : end - words + 1])
        elif end > begin:
            short = np.uint64(end - begin)
            for h in hashes[begin:end]:
                short = mix(np.array([short * np.uint64(3) + h], dtype=np.uint64))[0]
            yield np.array([short], dtype=np.uint64)
        else:
            yield np.zeros(0, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One hash for each bin of a non-empty sorted set."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    least = np.flatnonzero(np.diff(bins, prepend=np.uint64(BINS)))
    filled = np.zeros(BINS, dtype=bool)
    values = np.zeros(BINS, dtype=np.uint64)
    at = bins[least].astype(np.int64)
    filled[at], values[at] = True, shingles[least]
    if len(least) == BINS:
        return values
    order = _borrowing_order()
    return values[order[np.arange(BINS), np.argmax(filled[order], axis=1)]]


def _sketch(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The band keys, and ``PLANES`` bits of each bin as two longs a plane."""
    values = mix(signature(shingles))
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in values.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(31) + row)
    bits = (values[None, :] >> np.arange(PLANES, dtype=np.uint64)[:, None]) & np.uint64(1)
    return keys.view(np.int64), np.packbits(bits.astype(np.uint8), axis=1).view(np.int64).ravel()


_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest string, bands array<long>, planes array<long>"


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per row: set size, a digest that equal sets share, band keys and signature bits (both null for an empty set)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sizes, digests, bands, planes = [], [], [], []
                for s in shingle_sets(part.column(1), words):
                    sizes.append(len(s))
                    if len(s):
                        sums = int(s.sum()), int(mix(s).sum())
                        digests.append(f"{len(s)}:{sums[0]:x}:{sums[1]:x}")
                        b, p = _sketch(s)
                        bands.append(b)
                        planes.append(p)
                    else:
                        digests.append(None)
                        bands.append(None)
                        planes.append(None)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(sizes, pa.int64()),
                        pa.array(digests, pa.string()),
                        pa.array(bands, pa.list_(pa.int64())),
                        pa.array(planes, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "digest", "bands", "planes"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, _SKETCH_SCHEMA)


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                part = batch.slice(at, 250)
                sets = [s.view(np.int64) for s in shingle_sets(part.column(1), words)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"]
                )

    return docs.mapInArrow(rows, "id long, shingles array<long>")


def _alike(a: Column, b: Column, similarity: int) -> Column:
    """Whether set sizes and signature bits of two classes allow the similarity (in percent)."""
    sizes = F.least(a["n"], b["n"]) * 100 >= F.greatest(a["n"], b["n"]) * similarity
    apart = F.lit(0)
    for half in range(2):
        differs = F.lit(0).cast("long")
        for plane in range(PLANES):
            at = 2 * plane + half
            differs = differs.bitwiseOR(a["planes"][at].bitwiseXOR(b["planes"][at]))
        apart = apart + F.bit_count(differs)
    return sizes & (apart <= MOST_DISAGREEING)


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int, *more: str) -> DataFrame:
    """The pairs (a, b), with ``more`` of their columns, whose full sets reach the similarity (in percent)."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    both = F.size("of_a") + F.size("of_b") - shared
    return pairs.join(left, "a").join(right, "b").filter(shared * 100 >= both * similarity).select("a", "b", *more)


def _pairs_by_rare_shingles(sets: DataFrame, similarity: int, path: str) -> DataFrame:
    """Every pair of sets in different components that can reach the similarity, and few others.

    Each set is ordered by how many sets hold its shingles, rare ones first.
    Two similar sets must share a shingle among the first ``100 - similarity``
    per cent of each, and behind the first one they share there must be room for
    all that they need to share.
    """
    size = F.size("shingles")
    held = sets.select("id", "component", size.alias("n"), F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    ranked = held.join(common, "shingle").groupBy("id", "component", "n")
    ranked = ranked.agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("common"))
    # Shingles that no other set holds come first; they only take up places.
    unshared = F.col("n") - F.size("common")
    first = F.greatest(F.col("n") - F.ceil(F.col("n") * similarity / 100) + 1 - unshared, F.lit(0)).cast("int")
    front = ranked.withColumn("unshared", unshared).select(
        "id", "component", "n", "unshared", F.posexplode(F.slice("common", 1, first)).alias("at", "rare")
    )
    front = front.select("id", "component", "n", (F.col("n") - F.col("unshared") - F.col("at")).alias("room"), "rare.shingle")
    front = stored(front, path)
    a = front.select("shingle", F.col("id").alias("a"), F.col("component").alias("of_a_component"), F.col("n").alias("n_a"), F.col("room").alias("room_a"))
    b = front.select("shingle", F.col("id").alias("b"), F.col("component").alias("of_b_component"), F.col("n").alias("n_b"), F.col("room").alias("room_b"))
    enough = F.least("room_a", "room_b") * (100 + similarity) >= (F.col("n_a") + F.col("n_b")) * similarity
    pairs = a.join(b, "shingle").filter((F.col("a") < F.col("b")) & (F.col("of_a_component") != F.col("of_b_component")) & enough)
    return pairs.select("a", "b", "of_a_component", "of_b_component").distinct()


def smallest_reachable(links: DataFrame, folder: str) -> DataFrame:
    """Per linked id, the smallest id that links lead to (``id``, ``component``).

    Every round passes the smallest id known on to the neighbours and then
    takes over what that id itself has found, so chains shorten by half or
    more each time. Rounds are written to ``folder``.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.distinct(), f"{folder}/links")
    found = both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component"))
    found, turn = stored(found, f"{folder}/found-0"), 0
    while True:
        turn += 1
        heard = both.join(found.select(F.col("id").alias("b"), "component"), "b").select("a", "component")
        heard = heard.union(found.select(F.col("id").alias("a"), "component"))
        nearest = heard.groupBy(F.col("a").alias("id")).agg(F.min("component").alias("via"))
        onward = found.select(F.col("id").alias("via"), F.col("component").alias("onward"))
        jumped = nearest.join(onward, "via").select("id", F.least("via", "onward").alias("component"))
        jumped = stored(jumped, f"{folder}/found-{turn}")
        before = found.select("id", F.col("component").alias("before"))
        if not jumped.join(before, "id").filter("component <> before").head(1):
            return spark.read.schema(jumped.schema).parquet(f"{folder}/found-{turn}")
        found = jumped


def near_duplicates(docs: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the Jaccard similarity of their shingle sets is
    at least ``similarity`` percent; ``component_id`` is the smallest
    ``doc_id`` that links lead to, and the document with that id is ``kept``.
    A null or blank text has no shingles and is linked with nothing. Rows that
    share a ``doc_id`` are one document, linked with whatever any of them is
    linked with; each is returned. Rows with a null ``doc_id`` are returned
    with a null component and are kept. Other columns are ignored.
    """
    folder = scratch_folder(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(sketches(docs, words), f"{folder}/sketches")
    named = rows.filter("doc_id is not null and digest is not null")
    classes = named.groupBy("digest").agg(F.min("doc_id").alias("id"))

    known = named.select("digest", F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "bands", "planes")
    known = known.join(classes, ["digest", "id"], "left_semi").dropDuplicates(["digest"])
    known = stored(known, f"{folder}/classes")
    keyed = known.select("id", F.explode("bands").alias("bucket"))
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    shared = keyed.join(sizes, "bucket")
    met = shared.groupBy("id").agg(F.sum("members").alias("met"))
    about = F.struct("met", (-F.col("id")).alias("first"), "id", "n", "planes").alias("member")
    shared = shared.select("bucket", "id").join(known.join(met, "id").select("id", about), "id").select("bucket", "member")
    shared = stored(shared, f"{folder}/buckets")
    centres = shared.groupBy("bucket").agg(F.max("member").alias("centre"))
    stars = shared.join(centres, "bucket").filter("member.id <> centre.id")

    sets = docs.join(shared.select(F.col("member.id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = stored(_full_sets(sets, words), f"{folder}/sets")
    spokes = stars.filter(_alike(F.col("centre"), F.col("member"), similarity))
    spokes = spokes.select(F.col("centre.id").alias("a"), F.col("member.id").alias("b")).distinct()
    links = _confirmed(spokes, sets, similarity).union(_shared_id_links(named, classes))
    found = smallest_reachable(links, f"{folder}/stars")

    # Only links between components that the stars left apart can still add anything.
    members = shared.select("bucket", F.col("member.id").alias("id")).join(found, "id", "left")
    members = members.select("bucket", "id", F.coalesce("component", "id").alias("component"))
    members = stored(members, f"{folder}/members")
    mixed = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = members.join(mixed.filter("low <> high"), "bucket").select("id", "component").distinct()
    rest = _pairs_by_rare_shingles(apart.join(sets, "id"), similarity, f"{folder}/rare")
    bridges = _confirmed(rest, sets, similarity, "of_a_component", "of_b_component")
    bridges = bridges.select(F.col("of_a_component").alias("a"), F.col("of_b_component").alias("b"))
    joined = smallest_reachable(bridges.distinct(), f"{folder}/bridges")
    joined = joined.select(F.col("id").alias("component"), F.col("component").alias("whole"))

    of_class = classes.join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    of_class = of_class.join(joined, "component", "left").select("digest", F.coalesce("whole", "component").alias("component"))
    out = rows.select("doc_id", "n_shingles", "digest").join(of_class, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _shared_id_links(named: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between the classes that rows of one repeated ``doc_id`` belong to."""
    repeated = named.groupBy("doc_id").agg(
        F.min("digest").alias("low"), F.max("digest").alias("high")
    ).filter("low <> high")
    texts = named.select("doc_id", "digest").join(repeated.select("doc_id"), "doc_id").distinct()
    ids = texts.join(classes, "digest")
    return ids.select(F.col("doc_id").alias("a"), F.col("id").alias("b")).filter("a <> b")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents grouped by 80 per cent of equal four-word shingles."""
    return near_duplicates(documents(spark, data_dir), words=4)
