"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The join is exact and works in four steps.

1. Sets whose sizes can reach the threshold share a size band. Within a band
   every set is cut into the same segments of the hashed universe, more than the
   number of elements by which two similar sets can differ, so some segments of
   such a pair are equal (pigeonhole). Segments are indexed by one hash each; a
   few are also indexed under all their one-deletion neighbourhoods and then
   stand for two differences. The cheapest such allocation is used.
2. A band has a few segments to spare, so a set may leave out entries that many
   sets share, such as those of a common passage, as long as the others suffice.
   Sets that meet at the remaining entries are candidate pairs, and a bit sketch
   that can only underestimate a difference rules out most false ones. Sets made
   of common entries are each linked to the first set at those entries.
3. Linked sets form clusters. Inside a cluster blocks of sets are compared
   exactly. A few pilot sets take part in every block, so a large group of copies
   grows together at once.
4. In clusters of several blocks, sets outside the largest group are compared
   with those of all other blocks.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.llm.storage import discard, parallelism, stored
from basketlens.llm.words import Words, mix, text_slices, window_hashes
from basketlens.plans.io import table_path

#: Sets of one cluster that a task compares with each other or another block,
#: and how many of a cluster take part in every block.
BLOCK_SETS, PILOT_SETS = 1000, 50
#: Sets that may meet at an index entry before it counts as common.
FEW = 5
#: Size of the bitmap that tells which texts are read for exact comparison.
FILTER_BITS = 2**26
_SALT = np.uint64(0x5851F42D4C957F2D)


def ngram_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of ``texts``: first row, set sizes and the rows' sorted
    n-gram hashes, one after the other. A text with fewer words than ``width``
    has one n-gram of all its words; one without words has none."""
    for first, end in text_slices(texts):
        words = Words(texts.slice(first, end - first))
        hashed = words.hashes(lower_ascii=True)
        grams = window_hashes(hashed, width)
        sets = []
        for i, j in zip(words.first[:-1], words.first[1:]):
            if j - i >= width:
                found = np.sort(grams[i : j - width + 1])
                keep = np.ones(len(found), bool)
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                sets.append(found[keep])
            elif j > i:
                sets.append(mix(window_hashes(hashed[i:j], j - i) + np.uint64(j - i)))
            else:
                sets.append(np.zeros(0, np.uint64))
        yield first, np.array([len(x) for x in sets]), np.concatenate(sets)


def _set_ids(sizes: np.ndarray, elements: np.ndarray) -> np.ndarray:
    """One 63-bit number for each set, equal for equal sets."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    return (mix(_sums(row, mix(elements ^ _SALT), len(sizes)) + sizes.astype(np.uint64)) >> np.uint64(1)).astype(np.int64)


def _sums(group: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Mixed sums of 64-bit values by group, exact in double precision halves."""
    low = np.bincount(group, (values & np.uint64(0xFFFFFFFF)).astype(float), n).astype(np.uint64)
    high = np.bincount(group, (values >> np.uint64(32)).astype(float), n).astype(np.uint64)
    return mix(low + _SALT) ^ high * np.uint64(0x9E3779B97F4A7C15)


class Bands:
    """Size bands for the threshold ``percent``; a set in one band can only
    match sets in the same or a neighbouring one."""

    def __init__(self, percent: int, largest: int):
        low, self.low, self.high = 1, [], []
        while low <= largest or len(self.low) < 2:
            self.low.append(low)
            self.high.append(max(low, low * 100 // percent))
            low = self.high[-1] + 1
        self.low.append(low)
        self.high.append(max(low, low * 100 // percent))
        self.low, self.high = np.array(self.low), np.array(self.high)
        #: elements by which two similar sets of the band can differ
        self.differ = 2 * self.high * (100 - percent) // (100 + percent)
        cuts = [_segments(int(n), int(d)) for n, d in zip(self.low, self.differ)]
        self.segments, self.near = np.array(cuts).T

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.low, sizes, side="right") - 1


@functools.cache
def _segments(size: int, differ: int) -> tuple[int, int]:
    """Segments of a band, and how many of them have neighbourhoods.

    A segment stands for one difference and one with neighbourhoods for two.
    Together they must stand for a twentieth more than ``differ``, without those
    that are empty in a set of ``size``. Of the ways to do that, the one with
    the fewest index entries is taken.
    """
    if not differ:
        return 0, 0
    count = np.unique(np.geomspace(max(1, differ // 2), 2 * differ + 2, 60).astype(int))[:, None]
    near = np.unique(np.minimum(np.r_[0, np.geomspace(1, differ + 1, 60).astype(int)], differ + 1))[None, :]
    none = (1 - 1 / count) ** size
    one = none + size / count * (1 - 1 / count) ** (size - 1)
    lost = (count - near) * none + 2 * near * one
    spread = np.sqrt((count - near) * none * (1 - none) + 4 * near * one * (1 - one))
    enough = (near <= count) & (count + near - lost - 2 * spread > 1.05 * differ)
    if not enough.any():
        return differ + 1, 0
    i, j = np.unravel_index(np.where(enough, count + near * size / count, np.inf).argmin(), enough.shape)
    return int(count[i, 0]), int(near[0, j])


def signatures(sizes: np.ndarray, elements: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, entry) under which each set is indexed.

    The upper 52 bits of an entry are a hash. Then follow whether it belongs to
    the next band, whether to a segment with neighbourhoods, and in ten bits how
    many segments the set can spare in that band. Empty segments are left out
    where the others suffice; as both sets of a pair see an equal segment alike,
    it is enough that one of them has enough others.
    """
    bands = Bands(percent, int(sizes.max(initial=1)))
    own, rows, found = bands.of(np.maximum(sizes, 1)), [], []
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = mix(elements + _SALT)
    value = mix(elements)
    half = np.uint64(0xFFFFFFFF)
    sign = lambda lo, hi, label: mix(mix(lo + label) ^ hi * np.uint64(0x9E3779B97F4A7C15)) & ~np.uint64(0xFFF)
    for shift in (0, 1):  # pairs are looked for in the larger set's band
        band = own + shift
        segments = np.where(sizes > 0, bands.segments[band], 0)  # without a difference only equal sets match
        base = np.concatenate([[0], np.cumsum(segments)])
        total = int(base[-1])
        if not total:
            continue
        live = segments[row] > 0
        r, v = row[live], value[live]
        at = base[r] + (place[live] % segments[r].astype(np.uint64)).astype(np.int64)
        count = np.bincount(at, minlength=total)
        low = np.bincount(at, (v & half).astype(float), total).astype(np.uint64)
        high = np.bincount(at, (v >> np.uint64(32)).astype(float), total).astype(np.uint64)
        owner = np.repeat(np.arange(len(sizes)), segments)
        number = np.arange(total) - base[owner]
        label = mix((band[owner].astype(np.uint64) << np.uint64(32)) + number.astype(np.uint64))
        near = number < bands.near[band[owner]]
        filled = np.bincount(owner, np.where(near, 2 * (count > 1), count > 0), len(sizes)).astype(np.int64)
        enough = filled > bands.differ[band]
        spare = np.where(enough, filled, segments + bands.near[band]) - bands.differ[band] - 1
        note = (np.clip(spare, 0, 1023).astype(np.uint64) + np.uint64(2048 * shift))[owner] + near * np.uint64(1024)
        keep = count >= enough[owner]
        rows.append(owner[keep])
        found.append(sign(low[keep], high[keep], label[keep]) | note[keep])
        less = near[at] & (count[at] > enough[r])
        a, w = at[less], v[less]
        rows.append(owner[a])
        found.append(sign(low[a] - (w & half), high[a] - (w >> np.uint64(32)), label[a]) | note[a])
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(rows), np.concatenate(found)


def sketches(sizes: np.ndarray, elements: np.ndarray) -> pa.Array:
    """For each set a bitmap of at least as many places as it has elements.

    A bit says whether an odd number of elements falls on it, so two bitmaps
    never differ in more places than their sets in elements. The length is a
    power of two; joining the halves of a bitmap gives the next shorter one.
    """
    places = np.where(sizes > 0, 64 << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64), 0)
    base = np.concatenate([[0], np.cumsum(places)])
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = base[row] + (mix(elements ^ _SALT) & (places[row] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.packbits((np.bincount(at, minlength=int(base[-1])) & 1).astype(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((base // 8).astype(np.int32)), pa.py_buffer(odd)])


def _profiles(width: int):
    def run(batches):
        for batch in batches:
            for first, sizes, elements in ngram_sets(batch["text"], width):
                yield pa.record_batch({
                    **{name: batch[name].slice(first, len(sizes)) for name in ("doc_id", "row_key")},
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_id": pa.array(np.where(sizes > 0, _set_ids(sizes, elements), -1), mask=sizes == 0),
                    "sketch": sketches(sizes, elements),
                })
    return run


def _packed(key: np.ndarray, buckets: int, *columns: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Buckets of ``key``, and the rows of ``columns`` that fall in each."""
    bucket = (key % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    names, cuts = np.unique(bucket[order], return_index=True)
    rows = np.stack([x.view(np.int64)[order] for x in columns], 1)
    return names, [x.tobytes() for x in np.split(rows, cuts[1:])] if len(names) else []


def _unpacked(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Columns of all packed rows, each row once, sorted from the first column on."""
    rows = np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, width)
    rows = rows[np.lexsort(rows.T[::-1])]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]).any(1)
    return rows[new].T


def _indexed(width: int, percent: int, buckets: int):
    """Index entries, packed by bucket: many to a row, each once per slice."""
    def run(batches):
        for batch in batches:
            for _, sizes, elements in ngram_sets(batch["text"], width):
                ids, first = np.unique(_set_ids(sizes, elements), return_index=True)
                chosen = np.zeros(len(sizes), bool)
                chosen[first] = True
                ids = _set_ids(sizes, elements)[chosen]
                row, entry = signatures(sizes[chosen], elements[np.repeat(chosen, sizes)], percent)
                names, packs = _packed(entry >> np.uint64(20), buckets, entry, ids[row])
                yield pa.record_batch({"bucket": names, "packed": pa.array(packs, pa.binary())})
    return run


def _meetings(buckets: int, few: int):
    """Pairs that meet at entries of few sets. For common entries: which set
    has them, the first set there, and the entry's note, packed by set."""
    def run(table: pa.Table) -> pa.Table:
        entry, ids = _unpacked(table["packed"], 2)
        sign = entry >> 12
        start = np.flatnonzero(np.r_[True, sign[1:] != sign[:-1]])
        size = np.diff(np.r_[start, len(sign)])
        group, size = np.repeat(np.arange(len(start)), size), np.repeat(size, size)
        pairs = [np.zeros((0, 2), np.int64)]
        for step in range(1, few):
            i = np.flatnonzero((group[step:] == group[:-step]) & (size[step:] <= few))
            pairs.append(np.stack([np.minimum(ids[i], ids[i + step]), np.maximum(ids[i], ids[i + step])], 1))
        a, b = _unpacked(pa.array([np.concatenate(pairs).tobytes()]), 2)
        apart = a != b
        first = np.minimum.reduceat(ids, start)[group]
        common = size > few
        order = np.lexsort((entry[common] & 0xFFF, first[common], ids[common]))
        owner, hub, note = ids[common][order], first[common][order], (entry[common] & 0xFFF)[order]
        new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (hub[1:] != hub[:-1]) | (note[1:] != note[:-1])]) if len(owner) else np.zeros(0, np.int64)
        times = np.diff(np.r_[new, len(owner)])
        names, packs = _packed(owner[new].view(np.uint64), buckets, owner[new], hub[new], note[new] + (times << 12))
        none = lambda n, kind: pa.nulls(n, kind)
        return pa.table({
            "a": pa.chunked_array([pa.array(a[apart]), none(len(names), pa.int64())]), "b": pa.chunked_array([pa.array(b[apart]), none(len(names), pa.int64())]),
            "bucket": pa.chunked_array([none(int(apart.sum()), pa.int64()), pa.array(names, pa.int64())]),
            "packed": pa.chunked_array([none(int(apart.sum()), pa.binary()), pa.array(packs, pa.binary())]),
        })
    return run


def _common_sets(table: pa.Table) -> pa.Table:
    """Links to the first set, for sets that can't spare their common entries."""
    rows = np.frombuffer(b"".join(table["packed"].to_pylist()), np.int64).reshape(-1, 3)
    rows = rows[np.lexsort((rows[:, 2] >> 11 & 1, rows[:, 0]))]
    owner, hub, note = rows.T
    loss, next_band = (note >> 12) * (1 + (note >> 10 & 1)), note >> 11 & 1
    start = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (next_band[1:] != next_band[:-1])])
    short = np.add.reduceat(loss, start) > (note & 1023)[start]
    linked = np.repeat(short, np.diff(np.r_[start, len(owner)])) & (owner != hub)
    a, b = _unpacked(pa.array([rows[linked][:, :2].tobytes()]), 2)
    return pa.table({"a": a, "b": b})


def _near_sketches(percent: int):
    """Pairs whose sketches don't rule out that they are similar."""
    def bitmaps(column: pa.Array, length: int) -> np.ndarray:
        flat = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
        return flat if flat.shape[1] == length else flat[:, :length] ^ flat[:, length:]

    def run(batches):
        for batch in batches:
            one, two = (pa.compute.binary_length(batch[f"sketch_{x}"]).to_numpy() for x in "ab")
            off = np.zeros(len(batch), np.int64)
            for m, n in np.unique(np.stack([one, two], 1), axis=0):
                at = np.flatnonzero((one == m) & (two == n))
                a, b = (bitmaps(batch[f"sketch_{x}"].take(pa.array(at)), min(m, n)) for x in "ab")
                off[at] = np.bitwise_count(a ^ b).sum(1, dtype=np.int64)
            near = off <= batch["size"].to_numpy() * (100 - percent) // (100 + percent)
            yield pa.record_batch({"a": batch["a"], "b": batch["b"]}).filter(pa.array(near))
    return run


def _key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap that has the place of every ``row_key`` set. It takes 8 MB however
    many keys there are; with more keys, more others pass it too."""
    place = F.pmod("row_key", F.lit(FILTER_BITS))
    parts = keys.select((place / 32768).cast("int").alias("part"), (place % 32768).alias("bit")).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bitmap = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in parts.collect():
        bitmap[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def _sets(width: int, wanted: Broadcast):
    """Texts whose key passes the bitmap ``wanted``, with the ids of their sets;
    equal rows of a batch once. A text compresses to a fraction of its n-grams."""
    def run(batches):
        for batch in batches:
            keys, first = np.unique(batch["row_key"].to_numpy(), return_index=True)
            place = keys % FILTER_BITS
            batch = batch.take(pa.array(np.sort(first[wanted.value[place >> 3] >> (place & 7) & 1 == 1])))
            for first, sizes, elements in ngram_sets(batch["text"], width):
                yield pa.record_batch({
                    "row_key": batch["row_key"].slice(first, len(sizes)),
                    "set_id": pa.array(_set_ids(sizes, elements)),
                    "text": batch["text"].slice(first, len(sizes)),
                })
    return run


def _odd_sketch(elements: np.ndarray, bits: int) -> np.ndarray:
    """Bit i says whether an odd number of elements falls on i. Two sketches
    never differ in more bits than their sets differ in elements."""
    odd = np.bincount((mix(elements ^ _SALT) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _links_between(width: int, percent: int):
    """Links that connect what is similar in one block or between two."""
    def run(table: pa.Table) -> pa.Table:
        ids, side, known = (table[x].to_numpy() for x in ("set_id", "side", "component"))
        sets = [x for _, sizes, elements in ngram_sets(table["text"].combine_chunks(), width) for x in np.split(elements, np.cumsum(sizes)[:-1])]
        order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), ids[i]))
        ids, side, known, sets = ids[order], side[order], known[order], [sets[i] for i in order]
        sizes = np.array([len(x) for x in sets])
        root, links = np.unique(known, return_inverse=True)[1], []  # sets joined before aren't compared again
        two = side.min() != side.max()
        start = 0
        while start < len(sets):
            # sets of similar size share the length of their sketches
            most = int(sizes[start] * 2)
            stop = int(np.searchsorted(sizes, most, side="right"))
            reach = int(np.searchsorted(sizes, most * 100 // percent, side="right"))
            bits = 64 * (1 + most * (100 - percent) * 16 // (100 + percent) // 64)
            sketch = np.array([_odd_sketch(x, bits) for x in sets[start:reach]])
            for i in range(start, stop):
                end = int(np.searchsorted(sizes, sizes[i] * 100 // percent, side="right"))
                later = np.arange(i + 1, end)
                later = later[(root[later] != root[i]) & ((side[later] != side[i]) | (not two))]
                if not len(later):
                    continue
                most_off = (sizes[later] + sizes[i]) * (100 - percent) // (100 + percent)
                off = np.bitwise_count(sketch[later - start] ^ sketch[i - start]).sum(1)
                for j in later[off <= most_off]:
                    if root[j] != root[i]:
                        common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                        if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                            links.append((ids[i], ids[j]))
                            root[root == root[j]] = root[i]
            start = stop
        links = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})
    return run


def ngram_jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by n-gram similarity.

    Two documents link when the Jaccard similarity of their sets of ``width``
    consecutive words is at least ``percent`` hundredths. Words are split at
    ASCII white space and A-Z count as a-z. A text with fewer words has one
    n-gram of all of them. Returns one row per input row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by
    links. Null, empty and blank texts have no n-grams and link with nothing;
    their component is their own id. Further columns of ``docs`` are ignored,
    and an empty table gives an empty result. Sets are told apart by 63-bit
    fingerprints of 64-bit n-gram hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    profile = stored(docs.mapInArrow(_profiles(width), "doc_id long, row_key long, n_shingles long, set_id long, sketch binary"), "ngram-profiles")
    classes = profile.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"))
    met = _meetings_of(docs, width, percent)
    clusters = connected_components(_candidates(met, profile, percent))
    discard(met)
    blocks = clusters.groupBy("component").agg(F.count("*").alias("n"), F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    member = stored(classes.join(clusters.withColumnRenamed("node", "set_id"), "set_id").join(blocks, "component").withColumnRenamed("component", "cluster"), "ngram-clusters")

    block, every = F.pmod(F.xxhash64("set_id"), "blocks"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    pilot = F.pmod(F.xxhash64("set_id", F.lit("pilot")), "n") < PILOT_SETS
    places = F.transform(F.when(pilot, every).otherwise(F.array(block)), lambda x: F.struct(x.alias("i"), x.alias("j"), F.lit(0).cast("long").alias("side")))
    sets = stored(_clustered_sets(docs, member.withColumns({"component": F.col("set_id"), "places": places}), width), "ngram-sets")
    joined = connected_components(_links(sets, width, percent))
    large = member.where("blocks > 1")
    if not large.isEmpty():
        across = _across_blocks(large, joined).select("set_id", "cluster", "component", "places")
        more = stored(_links(sets.select("set_id", "text").join(across, "set_id"), width, percent), "ngram-links")
        if not more.isEmpty():
            joined = connected_components(more.union(joined.select("node", "component")))

    labelled = classes.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    lowest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    final = labelled.join(lowest, "component").select("set_id", "component_id")
    return profile.join(final, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _meetings_of(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Which sets meet at index entries; see :func:`_meetings`."""
    buckets = 2 * parallelism(docs.sparkSession)
    index = docs.select("text").mapInArrow(_indexed(width, percent, buckets), "bucket long, packed binary")
    return stored(index.groupBy("bucket").applyInArrow(_meetings(buckets, FEW), "a long, b long, bucket long, packed binary"), "ngram-meetings")


def _candidates(met: DataFrame, profile: DataFrame, percent: int) -> DataFrame:
    """(a, b): sets that may be similar, or that meet at common entries."""
    common = met.where("bucket is not null").groupBy("bucket").applyInArrow(_common_sets, "a long, b long")
    sets = profile.where("set_id is not null").dropDuplicates(["set_id"])
    one, two = (sets.select(F.col("set_id").alias(x), F.col("sketch").alias(f"sketch_{x}"), F.col("n_shingles").alias(f"n_{x}")) for x in "ab")
    pairs = met.where("a is not null").select("a", "b").distinct().join(one, "a").join(two, "b")
    pairs = pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")).select("a", "b", "sketch_a", "sketch_b", (F.col("n_a") + F.col("n_b")).alias("size"))
    return pairs.mapInArrow(_near_sketches(percent), "a long, b long").union(common)


def _clustered_sets(docs: DataFrame, placed: DataFrame, width: int) -> DataFrame:
    """The texts of the sets in ``placed``, with their places.

    Only texts that a set was chosen from go on, by a bitmap of their keys; the
    others never leave their task.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(_key_filter(placed))
    sets = docs.select("row_key", "text").mapInArrow(_sets(width, wanted), "row_key long, set_id long, text string")
    placed = placed.select("row_key", "set_id", "cluster", "component", "places")
    return sets.join(placed.hint("merge"), ["row_key", "set_id"]).drop("row_key")


def _links(sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between sets that have a place in common."""
    dealt = sets.select("set_id", "cluster", "component", "text", F.inline("places"))
    return dealt.groupBy("cluster", "i", "j").applyInArrow(_links_between(width, percent), "a long, b long")


def _across_blocks(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Places that bring sets outside their cluster's largest group together
    with all others of the cluster."""
    known = members.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    largest = known.groupBy("cluster", "component").count().groupBy("cluster").agg(F.max(F.struct("count", "component")).alias("largest"))
    known = known.join(largest, "cluster").withColumn("rest", F.col("n") - F.col("largest.count")).where("rest > 0")
    outside = F.col("component") != F.col("largest.component")
    rest, settled = F.ceil(F.col("rest") / BLOCK_SETS), F.ceil(F.col("largest.count") / BLOCK_SETS)
    known = known.withColumn("block", F.when(outside, F.pmod(F.xxhash64("set_id"), rest)).otherwise(rest + F.pmod(F.xxhash64("set_id"), settled)))
    others = F.sequence(F.lit(0).cast("long"), F.when(outside, rest + settled - 1).otherwise(rest - 1))
    return known.withColumn("places", F.transform(others, lambda x: F.struct(F.least("block", x).alias("i"), F.greatest("block", x).alias("j"), F.col("block").alias("side"))))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return ngram_jaccard_components(spark.read.parquet(table_path(tables_dir, "documents")), width=3, percent=90)
