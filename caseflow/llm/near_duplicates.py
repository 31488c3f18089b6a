"""Near-duplicate documents by weighted minimum hashing with darts.

A document is the set of its five-word shingles, each weighted by how often it occurs.  A word is
what stands between white space, with its case and punctuation: texts that differ in these on many
words are different texts.  Hashed
darts fall on the plane of weight and rank above every shingle, one per unit of area on
average, at places that depend on the shingle alone.  A document sees those below its
weights; each lands on one coordinate of the signature, and the earliest by rank stays.  Two
documents share a coordinate as often as their weighted Jaccard similarity.  So few darts are
needed that the work per document hardly depends on the signature's length.

Documents that agree in a band of coordinates share a bucket.  A bucket's members are not paired
with one another: blocks of them meet a few centres at a time, and only as long as they are not
yet known to be of one class.  Short parity sketches bound how far two sets differ, so only pairs
that can reach the similarity become rows, to be compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.texts import map_arrow, spread_join, stored

WORDS = 5
SIMILARITY = 0.8
#: 25 bands of 5 coordinates: a pair of similarity 0.8 shares none of them once in 20,000 times.
BANDS, ROWS = 25, 5
_COORDINATES = BANDS * ROWS
_DARTS = _COORDINATES * (np.log(_COORDINATES) + 2)
_POISSON = np.cumsum([np.exp(-1) / np.prod(np.arange(1, n + 1), dtype=float) for n in range(16)])
_AT_ONCE = 100_000  # shingles
_REACH = 5  # links that are followed between rounds
_PARITIES = 1024  # bits of a sketch
_BLOCK = 1024  # members of a bucket that meet its centres in one place, on average
#: Centres a bucket has in its first round, its second and each later one.  Spark finds the first rows
#: of a group before it shuffles them up to the last of these numbers.
_CENTRES = (4, 64, 1000)
_AT_ONCE_COMPARED = 1 << 15  # sketches
_ODD = np.random.default_rng(5).integers(1 << 62, size=max(WORDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """A pseudo-random 64-bit integer for each 64-bit integer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and weights of a text's shingles; a shorter text is one shingle, a blank one none."""
    words = (text or "").split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = max(1, len(words) - WORDS + 1) if words else 0
    sums = np.zeros(size, np.uint64)
    for place in range(min(WORDS, len(words))):
        sums += hashes[place:place + size] * _ODD[place]
    return np.unique(mixed(sums), return_counts=True)


def packed_members(hashes: np.ndarray, weights: np.ndarray) -> bytes:
    """The weighted set as sorted 32-bit hashes: a shingle that occurs n times has n members."""
    if len(hashes) and weights.max() > 1:
        first = np.repeat(np.cumsum(weights) - weights, weights)
        hashes = mixed(np.repeat(hashes, weights) + (np.arange(len(first)) - first).astype(np.uint64))
    else:
        hashes = mixed(hashes)
    return np.unique((hashes >> np.uint64(32)).astype("<u4")).tobytes()


def parities(members: bytes) -> bytes:
    """For each of ``_PARITIES`` classes of hashes, whether the set has an odd number of them."""
    counts = np.bincount(np.frombuffer(members, "<u4") % _PARITIES, minlength=_PARITIES)
    return np.packbits(counts & 1).tobytes()


def signatures(sets: list[tuple[np.ndarray, np.ndarray]], darts: float = _DARTS) -> np.ndarray:
    """A row of ``_COORDINATES`` values for each non-empty weighted set of hashes."""
    sizes = np.array([len(hashes) for hashes, _ in sets])
    totals = np.array([weights.sum() for _, weights in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    hashes, weights = (np.concatenate(parts) for parts in zip(*sets))
    highest = (darts / totals)[owner]
    # weights are cut at 1, 3, 7 ... and ranks so that every cell has an area of one
    levels = np.ceil(np.log2(weights + 1)).astype(int)
    element = np.repeat(np.arange(len(hashes)), levels)
    level = np.arange(len(element)) - np.repeat(np.cumsum(levels) - levels, levels)
    width = 2.0 ** level
    cells = np.ceil(highest[element] * width).astype(int)
    region = np.repeat(np.arange(len(element)), cells)
    cell = np.arange(len(region)) - np.repeat(np.cumsum(cells) - cells, cells)
    seeds = mixed(hashes[element[region]] + (cell.astype(np.uint64) << np.uint64(8) | level[region].astype(np.uint64)))
    counts = np.searchsorted(_POISSON, (seeds >> np.uint64(11)) * 2.0 ** -53)
    dart = np.repeat(np.arange(len(region)), counts)
    number = np.arange(len(dart)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = mixed(seeds[dart] + (number + 1).astype(np.uint64))
    region, cell = region[dart], cell[dart]
    element, width = element[region], width[region]
    weight = width - 1 + width * ((places & np.uint64(0xFFFFFF)) * 2.0 ** -24)
    rank = (cell + (places >> np.uint64(24)) * 2.0 ** -40) / width
    seen = (weight < weights[element]) & (rank < highest[element])
    places, rank, owners = places[seen], rank[seen], owner[element[seen]]
    identity = mixed(places + np.uint64(1))
    earliest = np.full(len(sets) * _COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    # the bits of positive floats sort like the floats
    values = rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | identity >> np.uint64(32)
    np.minimum.at(earliest, owners * _COORDINATES + (identity % np.uint64(_COORDINATES)).astype(int), values)
    earliest = earliest.reshape(len(sets), -1)
    for row in np.flatnonzero((earliest == np.iinfo(np.uint64).max).any(1)):
        earliest[row] = signatures([sets[row]], 2 * darts)[0]
    return earliest


def bands(signature: np.ndarray) -> np.ndarray:
    """A hash of every band of every signature."""
    rows = signature.reshape(len(signature), BANDS, ROWS)
    return mixed((mixed(rows) * _ODD[:ROWS]).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _copy(text: str) -> bytes:
    """A hash that only equal texts share; blank texts count as equal."""
    return xxhash.xxh3_128_digest(text.encode("utf-8", "replace") if text.strip() else b"")


def sketches(documents: DataFrame) -> DataFrame:
    """Per document a hash of its text, its set's size and sketch and its bands, stored; a blank text has no bands.

    The sets themselves are as large as the texts: see :func:`sets_of`.
    """
    def described(ids: list, copies: list[bytes], sets: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        filled = [s for s in sets if len(s[0])]
        found = iter(bands(signatures(filled)) if filled else ())
        members = [packed_members(*s) for s in sets]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(copies, pa.binary()),
             pa.array([len(m) // 4 for m in members], pa.int64()), pa.array([parities(m) for m in members], pa.binary()),
             pa.array([next(found) if len(s[0]) else [] for s in sets], pa.list_(pa.int64()))],
            ["doc_id", "copy", "length", "parities", "bands"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, copies, sets, held = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                ids.append(doc_id)
                copies.append(_copy(text))
                sets.append(shingles(text))
                held += len(sets[-1][0])
                if held >= _AT_ONCE:
                    yield described(ids, copies, sets)
                    ids, copies, sets, held = [], [], [], 0
        yield described(ids, copies, sets)

    return stored(map_arrow(documents.select(F.col("doc_id").cast("long"), "text"), run,
                            "doc_id long, copy binary, length long, parities binary, bands array<long>"), "sketches")


def sets_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, members``: the sets of the texts ``doc_id, copy``, worked out from the documents and stored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(_copy, texts), pa.binary()),
                 pa.array((packed_members(*shingles(text)) for text in texts), pa.binary())], ["doc_id", "copy", "members"])

    texts = documents.select(F.col("doc_id").cast("long"), "text").join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
    found = map_arrow(texts, run, "doc_id long, copy binary, members binary").join(wanted, ["doc_id", "copy"], "left_semi")
    return stored(found.distinct().drop("copy"), "sets")


def similarities(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the exact ``similarity`` to pairs ``centre, doc`` and their classes; ``sets`` has ``doc_id`` and ``members``.

    Sets are far larger than pairs: only those that occur in one are shuffled.
    """
    kept, pairs = pairs.columns, stored(pairs, "pairs")
    needed = pairs.select(F.explode(F.array("doc", "centre")).alias("doc_id")).distinct()
    sets = sets.select("doc_id", "members").join(needed, "doc_id", "left_semi")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = []
            for one, other in zip(batch.column("one"), batch.column("other")):
                a, b = np.frombuffer(one.as_py(), "<u4"), np.frombuffer(other.as_py(), "<u4")
                common = len(np.intersect1d(a, b, assume_unique=True))
                values.append(common / (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(values, pa.float64())],
                                             [*kept, "similarity"])

    with_one = pairs.join(sets.select(F.col("doc_id").alias("doc"), F.col("members").alias("one")), "doc")
    with_both = with_one.join(sets.select(F.col("doc_id").alias("centre"), F.col("members").alias("other")), "centre")
    return map_arrow(with_both.select(*kept, "one", "other"), compare,
                     ", ".join(f"{name} long" for name in kept) + ", similarity double")


def undecided(members: DataFrame) -> DataFrame:
    """Members ``bucket, doc, class`` of buckets with several classes, the bucket's size and how common the class is."""
    several = (members.groupBy("bucket").agg(F.min("class").alias("a"), F.max("class").alias("b"), F.count(F.lit(1)).alias("size"))
               .where(F.col("a") != F.col("b")).select("bucket", "size"))
    common = members.groupBy("class").agg(F.count(F.lit(1)).alias("peers"))
    return stored(members.join(several, "bucket").join(common, "class").select("bucket", "doc", "class", "size", "peers"), "buckets")


def _near(batches: Iterator[pa.RecordBatch], likeliest: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of members and centres that can be similar, from rows sorted by block with its centres first.

    Sets differ in at least as many elements as their sketches in bits, and as their sizes.
    With ``likeliest`` a member gets only the centre from which it seems to differ least.
    """
    block, centres = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket, part, asked, doc, own, size = (
            batch.column(name).to_numpy(zero_copy_only=False) for name in ("bucket", "block", "asked", "doc", "class", "length"))
        bits = np.frombuffer(b"".join(batch.column("parities").to_pylist()), np.uint64).reshape(batch.num_rows, -1)
        cuts = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(part) != 0) | np.diff(asked)) + 1
        found = []
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if block != (bucket[start], part[start]):
                block, centres = (bucket[start], part[start]), []
            rows = doc[start:end], own[start:end], size[start:end], bits[start:end]
            if not asked[start]:
                centres = [np.concatenate(both) for both in zip(centres, rows)] if centres else rows
                continue
            centre, centre_own, centre_size, centre_bits = centres
            step = max(1, _AT_ONCE_COMPARED // len(centre))
            for at in range(0, end - start, step):
                docs, owns, sizes, sketches_ = (column[at:at + step] for column in rows)
                apart = np.bitwise_count(sketches_[:, None] ^ centre_bits).sum(2, dtype=np.int64)
                apart = np.maximum(apart, np.abs(sizes[:, None] - centre_size)) / (sizes[:, None] + centre_size)
                possible = (apart <= (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9) & (owns[:, None] != centre_own)
                if likeliest:
                    least = np.where(possible, apart, 2).argmin(1)
                    i = np.flatnonzero(possible[np.arange(len(docs)), least])
                    j = least[i]
                else:
                    i, j = np.nonzero(possible)
                found.append((docs[i], owns[i], centre[j], centre_own[j], apart[i, j]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)],
                                             ["doc", "doc_class", "centre", "centre_class", "apart"])


def candidates(waiting: DataFrame, chosen: DataFrame, originals: DataFrame, likeliest: bool) -> DataFrame:
    """Pairs ``doc, doc_class, centre, centre_class`` of different classes that share a bucket and can be similar."""
    sketch = originals.select(F.col("doc_id").alias("doc"), "length", "parities")
    blocks = F.ceil(F.col("size") / _BLOCK)
    asked = waiting.select("bucket", "doc", "class", F.pmod(F.xxhash64("doc"), blocks).alias("block"), F.lit(True).alias("asked"))
    repeated = chosen.select("bucket", "doc", "class", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"),
                             F.lit(False).alias("asked"))
    rows = (asked.unionByName(repeated).join(sketch, "doc").repartition("bucket", "block")
            .sortWithinPartitions("bucket", "block", "asked"))
    return map_arrow(rows, lambda batches: _near(batches, likeliest),
                     "doc long, doc_class long, centre long, centre_class long, apart double")


def merged_classes(links: DataFrame) -> DataFrame:
    """``class, merged``: the smallest class within ``_REACH`` links ``u, v`` of each linked class."""
    ways = stored(links.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")),
                                                 F.struct("u", F.col("u").alias("v")))).alias("way")).select("way.*").distinct(), "ways")
    least = ways.groupBy("u").agg(F.min("v").alias("least"))
    for _ in range(_REACH - 1):
        least = ways.join(least.withColumnRenamed("u", "v"), "v").groupBy("u").agg(F.min("least").alias("least"))
    return least.select(F.col("u").alias("class"), F.col("least").alias("merged"))


def linked_documents(originals: DataFrame, documents: DataFrame) -> DataFrame:
    """``doc_id, class_id`` of the documents that are linked to another one.

    Only documents that share a bucket can be; their sets are worked out from ``documents``.

    First every document is compared with one centre only, the likeliest among those that share
    most buckets with others; this joins most of a large group of near copies.  In each later
    round every bucket compares its next centres with all its members of other classes,
    after which the centres have no more links to find there and leave.  They come from the
    rarest classes.  A bucket whose members are all of one class is done.  Between rounds classes
    are only merged as far as a few steps reach; all links together give the final ones.
    """
    members = originals.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("doc"), F.col("doc_id").alias("class"))
    waiting, turn = undecided(members), 0
    sharing = waiting.select(F.col("doc").alias("doc_id")).distinct()
    sets = sets_of(documents, originals.select("doc_id", "copy").join(sharing, "doc_id", "left_semi"))
    links = originals.sparkSession.createDataFrame([], "u long, v long")
    while waiting.head(1):
        first, most = turn == 0, _CENTRES[min(turn, len(_CENTRES) - 1)]
        ranked = waiting
        if first:
            ranked = waiting.drop("peers").join(waiting.groupBy("doc").agg((-F.sum("size")).alias("peers")), "doc")
        order = Window.partitionBy("bucket").orderBy("peers", F.xxhash64("doc"), "doc")
        chosen = stored(ranked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
                        .select("bucket", "doc", "class", "size"), "centres")
        near = candidates(waiting, chosen, originals, first)
        if first:
            near = (near.groupBy("doc").agg(F.min(F.struct("apart", "centre", "centre_class", "doc_class")).alias("best"))
                    .select("doc", "best.*"))
        ends = F.array_sort(F.array(F.struct("doc", F.col("doc_class").alias("class")),
                                    F.struct(F.col("centre").alias("doc"), F.col("centre_class").alias("class"))))
        pairs = (near.select(ends.alias("ends")).distinct()
                 .select(F.col("ends")[0]["doc"].alias("centre"), F.col("ends")[0]["class"].alias("centre_class"),
                         F.col("ends")[1]["doc"].alias("doc"), F.col("ends")[1]["class"].alias("doc_class")))
        found = stored(similarities(pairs, sets).where(F.col("similarity") >= SIMILARITY), "found")
        links = links.unionByName(found.select(F.col("doc").alias("u"), F.col("centre").alias("v")))
        merged = merged_classes(found.select(F.col("doc_class").alias("u"), F.col("centre_class").alias("v")))
        left = waiting if first else waiting.join(chosen.select("bucket", "doc"), ["bucket", "doc"], "left_anti")
        left = left.join(merged, "class", "left").select("bucket", "doc", F.coalesce("merged", "class").alias("class"))
        waiting, turn = undecided(stored(left, "members")), turn + 1
    return components(links)


def components(links: DataFrame) -> DataFrame:
    """``doc_id, class_id`` of all linked documents ``u, v``, the class being its smallest member.

    Each pass hangs the larger neighbours of every document, then the smaller ones, on its
    smallest neighbour, until only stars are left.
    """
    edges, before = stored(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links"), None
    while True:
        ways = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = ways.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = ways.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        edges = stored(small, "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if state == before:
            return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("class_id"))
        before = state


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """The class of every document: those linked to it, directly or through others.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Equal texts are
    linked, and others whose sets of five-word shingles, weighted by their counts, have a Jaccard
    similarity of at least ``SIMILARITY``.  Blank and null texts are equal.  The class is its
    smallest ``doc_id``.  Rows with a null ``doc_id`` get the class of their equals but link no
    others; rows that repeat a ``doc_id`` stay, and their texts count as linked if they differ.
    Returns ``doc_id, class_id``.
    """
    rows = sketches(documents)
    known = rows.where(F.col("doc_id").isNotNull())
    original = F.struct("length", "parities", "bands")
    originals = stored(known.groupBy("copy").agg(F.min_by(F.struct("doc_id", original.alias("own")), "doc_id").alias("row"))
                       .select("copy", "row.doc_id", "row.own.*"), "originals")
    linked = linked_documents(originals, documents).withColumnRenamed("doc_id", "first")
    texts = rows.groupBy("copy").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    texts = texts.join(linked, "first", "left").withColumn("class_id", F.coalesce("class_id", "first"))
    repeated = texts.where(F.col("copies") > 1).select("copy", "class_id")
    return (texts.where(F.col("copies") == 1).select(F.col("first").alias("doc_id"), "class_id")
            .unionByName(spread_join(rows.select("doc_id", "copy"), repeated, "copy", "doc_id", "inner").select("doc_id", "class_id")))
