"""Similarity join on word n-grams, with token-combination prefixes.

Two texts link when the Jaccard similarity of their sets of word shingles
reaches a threshold. The join has five steps:

1. Every text becomes a set of hashed shingles. Equal sets are one class.
2. Shingles are dealt out by hash, which shows in how many classes each occurs.
   Only shared shingles matter from there on.
3. With shingles ordered from rare to frequent, classes that link must share
   part of their prefixes. Rare shingles index a prefix one by one; frequent
   ones are indexed in pairs, for which the prefix is a little longer.
4. The classes under one index entry are each verified against one of them, and
   linked classes are merged into components.
5. Only where classes compared with the same one still lie in several components
   are they compared with each other, block by block, unless their counts of
   shared shingles already rule a link out.

Steps 4 and 5 find every component exactly and never list the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.components import connected_components
from podium.llm.texts import byte_slices, tidy
from podium.session import materialize

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Shingles in this many classes or more count as equally frequent; fits 16 bits.
_HOT = 50_000


def _mix(h: np.ndarray, other: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _ODD + other
    return h ^ (h >> np.uint64(29))


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of a UTF-8 text's runs of ``words`` words.

    Letters A-Z are lower-cased and words end at ASCII white space. A shorter
    text is one shingle, a text without words none.
    """
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, text.lower().split()), np.uint64)
    size = min(words, len(hashes))
    if not size:
        return hashes
    runs = len(hashes) - size + 1
    out = hashes[:runs] + np.uint64(size)
    for k in range(1, size):
        out = _mix(out, hashes[k : k + runs])
    return np.unique(out)


def _dealt_shingles(rows: DataFrame, words: int, parts: int) -> DataFrame:
    """Each text's set key and size, and all shingles packed by target partition.

    A row either describes one text (``id, key, n``) or holds, for one
    partition, the shingles of many texts: their keys, sizes and counts end to
    end, then the shingles.
    """
    schema = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("id", rows.schema["id"].dataType),
            T.StructField("key", T.BinaryType()),
            T.StructField("n", T.LongType()),
            T.StructField("sizes", T.BinaryType()),
            T.StructField("shingles", T.BinaryType()),
        ]
    )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in byte_slices(batch, "text", 8_000_000):
                yield from _deal_slice(piece)

    def _deal_slice(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"")
        sets = [shingle_set(t, words) for t in texts.to_pylist()]
        keys = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        none = pa.nulls(len(sets), pa.binary())
        home = pa.array(np.arange(len(sets)) % parts, pa.int32())
        yield pa.RecordBatch.from_arrays([home, batch.column("id"), pa.array(keys, pa.binary()), pa.array(sizes), none, none], schema.names)
        shingles = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), sizes)
        part = (shingles >> np.uint64(33)) % np.uint64(parts)
        order = np.argsort(part.astype(np.uint32), kind="stable")
        shingles, owner = shingles[order], owner[order]
        ends = np.cumsum(np.bincount(part.astype(np.int64), minlength=parts))
        packed = []
        key_array = np.frombuffer(b"".join(keys), "V16")
        for p, (a, b) in enumerate(zip([0, *ends[:-1]], ends)):
            if a < b:
                owners, counts = np.unique(owner[a:b], return_counts=True)
                pair = np.stack([sizes[owners], counts]).astype("<u4").tobytes()
                packed.append((p, key_array[owners].tobytes(), pair, shingles[a:b].tobytes()))
        if packed:
            p, key, pair, values = zip(*packed)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(p, pa.int32()),
                    pa.nulls(len(p), batch.column("id").type),
                    pa.array(key, pa.binary()),
                    pa.nulls(len(p), pa.int64()),
                    pa.array(pair, pa.binary()),
                    pa.array(values, pa.binary()),
                ],
                schema.names,
            )

    return rows.mapInArrow(tidy(deal), schema)


class _Postings:
    """The shingles one task receives, each class once, with what it has learnt to be hot."""

    def __init__(self, parts: int):
        self.parts = parts
        self.seen: set[bytes] = set()
        self.keys: list[bytes] = []
        self.sizes: list[int] = []
        self.owners: list[np.ndarray] = []
        self.shingles: list[np.ndarray] = []
        self.held = self.kept = 0
        self.hot = np.zeros(0, np.uint64)

    def add(self, keys: bytes, pair: bytes, values: bytes) -> None:
        sizes, counts = np.frombuffer(pair, "<u4").reshape(2, -1).astype(np.int64)
        shingles = np.frombuffer(values, np.uint64)
        own = [keys[i : i + 16] for i in range(0, len(keys), 16)]
        first = np.zeros(len(own), bool)
        for i, key in enumerate(own):
            if key not in self.seen:
                self.seen.add(key)
                first[i] = True
        number = len(self.keys) + np.cumsum(first) - 1
        self.keys += [k for k, f in zip(own, first) if f]
        self.sizes += sizes[first].tolist()
        new = np.repeat(first, counts)
        self.owners.append(np.repeat(number, counts)[new].astype(np.int32))
        self.shingles.append(shingles[new])
        self.held += int(new.sum())

    def shared(self, final: bool) -> Iterator[pa.RecordBatch]:
        """What occurs in several classes; before the end, only what is hot."""
        if not self.held:
            return
        shingles, owners = np.concatenate(self.shingles), np.concatenate(self.owners)
        order = np.argsort(shingles, kind="stable")
        shingles, owners = shingles[order], owners[order]
        starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        runs = np.diff(np.append(starts, len(shingles)))
        known = np.isin(shingles[starts], self.hot)
        runs = np.where(known, _HOT, np.minimum(runs, _HOT))
        out = np.repeat(runs > 1 if final else runs >= _HOT, np.diff(np.append(starts, len(shingles))))
        self.hot = np.union1d(self.hot, shingles[starts][runs >= _HOT])
        frequency = np.repeat(runs, np.diff(np.append(starts, len(shingles))))
        yield from self._packed(shingles[out], owners[out], frequency[out])
        self.shingles, self.owners, self.held = [shingles[~out]], [owners[~out]], int((~out).sum())

    def _packed(self, shingles: np.ndarray, owners: np.ndarray, frequency: np.ndarray) -> Iterator[pa.RecordBatch]:
        """One row for each partition of classes: keys, sizes and counts end to end, then frequencies and shingles."""
        if not len(owners):
            return
        mine, owner = np.unique(owners, return_inverse=True)
        keys = np.frombuffer(b"".join([self.keys[i] for i in mine.tolist()]), "V16")
        sizes = np.array([self.sizes[i] for i in mine.tolist()], np.int64)
        home = _class_partition(keys, self.parts)
        rank = np.argsort(home, kind="stable")
        place = np.empty_like(rank)
        place[rank] = np.arange(len(rank))
        order = np.argsort(place[owner], kind="stable")
        shingles, frequency = shingles[order], frequency[order].astype("<u2")
        counts = np.bincount(owner, minlength=len(mine))[rank]
        keys, sizes, home = keys[rank], sizes[rank], home[rank]
        edges = np.flatnonzero(np.concatenate([[True], home[1:] != home[:-1], [True]]))
        upto = np.concatenate([[0], np.cumsum(counts)])
        for a, b in zip(edges[:-1], edges[1:]):
            s, e = upto[a], upto[b]
            pair = np.stack([sizes[a:b], counts[a:b]]).astype("<u4").tobytes()
            values = keys[a:b].tobytes(), pair, frequency[s:e].tobytes(), shingles[s:e].tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([home[a]], pa.int32()), *(pa.array([v], pa.binary()) for v in values)],
                ["part", "key", "sizes", "frequencies", "shingles"],
            )


def _class_partition(keys: np.ndarray, parts: int) -> np.ndarray:
    """The partition that gathers each class, from the first half of its key."""
    return (np.frombuffer(keys.tobytes(), "<u8")[::2] % np.uint64(parts)).astype(np.int32)


def _shared_shingles(dealt: DataFrame, parts: int, held_at_once: int = 12_000_000) -> DataFrame:
    """The rows that describe a text, and the shared shingles packed by partition of their classes.

    A task holds its partition's shingles, but not the very frequent ones among
    them: those are passed on as soon as they are known to be so.
    """
    kind = dealt.schema["id"].dataType
    schema = T.StructType(
        [T.StructField("part", T.IntegerType()), T.StructField("id", kind), T.StructField("key", T.BinaryType())]
        + [T.StructField("n", T.LongType()), T.StructField("sizes", T.BinaryType())]
        + [T.StructField("frequencies", T.BinaryType()), T.StructField("shingles", T.BinaryType())]
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings: dict[int, _Postings] = {}
        for batch in batches:
            single = batch.filter(pc.is_null(batch.column("shingles")))
            id_type = batch.column("id").type
            if single.num_rows:
                none = pa.nulls(single.num_rows, pa.binary())
                yield pa.RecordBatch.from_arrays([*(single.column(c) for c in ("part", "id", "key", "n")), none, none, none], schema.names)
            packed = batch.filter(pc.is_valid(batch.column("shingles")))
            for part, keys, pair, values in zip(*(packed.column(c).to_pylist() for c in ("part", "key", "sizes", "shingles"))):
                own = postings.setdefault(part, _Postings(parts))
                own.add(keys, pair, values)
                if own.held > max(held_at_once, 2 * own.kept):
                    for out in own.shared(final=False):
                        yield _with_id(out, id_type)
                    own.kept = own.held
        for own in postings.values():
            for out in own.shared(final=True):
                yield _with_id(out, id_type)

    def _with_id(out: pa.RecordBatch, id_type: pa.DataType) -> pa.RecordBatch:
        part, key, *rest = out.columns
        return pa.RecordBatch.from_arrays([part, pa.nulls(1, id_type), key, pa.nulls(1, pa.int64()), *rest], schema.names)

    return dealt.repartitionById(parts, "part").mapInArrow(tidy(find), schema)


def _class_sets(shared: DataFrame, parts: int, percent: int) -> DataFrame:
    """``id, key, n`` of every text, and ``key, n, shared`` of the classes that could link.

    ``shared`` lists a class's shared shingles from rare to frequent. A class
    that shares less than the threshold of its own shingles links with nothing.
    """
    kind = shared.schema["id"].dataType
    pair = T.StructType([T.StructField("frequency", T.IntegerType()), T.StructField("shingle", T.LongType())])
    schema = T.StructType(
        [T.StructField("id", kind), T.StructField("key", T.BinaryType()), T.StructField("n", T.LongType()), T.StructField("shared", T.ArrayType(pair))]
    )
    arrow_pair = pa.struct([("frequency", pa.int32()), ("shingle", pa.int64())])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, id_type = [], None
        for batch in batches:
            single = batch.filter(pc.is_null(batch.column("shingles")))
            id_type = batch.column("id").type
            if single.num_rows:
                yield pa.RecordBatch.from_arrays([*(single.column(c) for c in ("id", "key", "n")), pa.nulls(single.num_rows, pa.list_(arrow_pair))], schema.names)
            rows = batch.filter(pc.is_valid(batch.column("shingles")))
            packed += zip(*(rows.column(c).to_pylist() for c in ("key", "sizes", "frequencies", "shingles")))
        if not packed:
            return
        keys, pairs, frequencies, shingles = zip(*packed)
        del packed
        sizes, counts = np.concatenate([np.frombuffer(p, "<u4").reshape(2, -1) for p in pairs], axis=1).astype(np.int64)
        keys, first, owner = np.unique(np.frombuffer(b"".join(keys), "S16"), return_index=True, return_inverse=True)
        sizes, owner = sizes[first], np.repeat(owner.astype(np.int32), counts)
        frequency, values = np.frombuffer(b"".join(frequencies), "<u2"), np.frombuffer(b"".join(shingles), np.int64)
        del frequencies, shingles
        held = np.bincount(owner, minlength=len(keys))
        could = 100 * held >= percent * sizes
        chosen = could[owner]
        owner, frequency, values = owner[chosen], frequency[chosen], values[chosen]
        order = np.lexsort((values, frequency, owner))
        frequency, values = frequency[order], values[order]
        keys, sizes, ends = keys[could], sizes[could], np.concatenate([[0], np.cumsum(held[could])])
        for a in range(0, len(keys), 2_000):
            b = min(a + 2_000, len(keys))
            s, e = ends[a], ends[b]
            items = pa.StructArray.from_arrays([pa.array(frequency[s:e].astype(np.int32)), pa.array(values[s:e])], fields=list(arrow_pair))
            lists = pa.ListArray.from_arrays(pa.array(ends[a : b + 1] - s, pa.int32()), items)
            raw = keys[a:b].tobytes()
            own = pa.array([raw[i : i + 16] for i in range(0, len(raw), 16)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.nulls(b - a, id_type), own, pa.array(sizes[a:b]), lists], schema.names)

    return shared.repartitionById(parts, "part").mapInArrow(tidy(gather), schema)


def _band_edges(percent: int, most: int = 1 << 40) -> list[int]:
    """Set sizes at which a new band starts; linked sets lie in the same band or in neighbours."""
    edges = [1]
    while edges[-1] < most:
        edges.append(edges[-1] * 100 // percent + 1)
    return edges


def prefix_signatures(n: int, shingles: np.ndarray, frequency: np.ndarray, percent: int, frequent: int, edges: list[int]) -> np.ndarray:
    """Index entries of a class of ``n`` shingles of which the given ones are shared.

    ``shingles`` are ordered from rare to frequent. A linked class lacks at most
    ``spare`` of the ``n``, and unshared shingles are lacking for sure. So a
    prefix in which more than ``spare`` would have to be lacking, if no entry
    were shared, finds every link: each rare shingle counts as one entry;
    frequent ones are split into classes by hash, and a class of c shingles,
    indexed in pairs, counts c - 1. The number of classes follows the band of
    set sizes, and linked sets always have one band's entries in common.
    """
    spare = n + (-percent * n // 100)
    wanted = spare + 1 - (n - len(shingles))
    if wanted <= 0:
        return np.zeros(0, np.uint64)
    band = int(np.searchsorted(edges, n, side="right")) - 1
    out = []
    for scheme in (band, band + 1):
        classes = edges[max(scheme - 1, 0)] * (100 - percent) // 300
        single = frequency < frequent if classes else np.ones(len(shingles), bool)
        group = np.where(single, -1, (shingles % np.uint64(max(classes, 1))).astype(np.int64))
        counts = np.ones(len(shingles), np.int64)
        seen, first = np.unique(group, return_index=True)
        counts[first[seen >= 0]] = 0
        end = int(np.searchsorted(np.cumsum(counts), wanted)) + 1
        out.append(shingles[:end][single[:end]])
        order = np.argsort(group[:end], kind="stable")
        order = order[group[order] >= 0]
        values, own = shingles[order], group[order]
        for step in range(1, len(values)):
            same = own[step:] == own[:-step]
            if not same.any():
                break
            out.append(_mix(_mix(values[:-step][same], values[step:][same]), np.uint64(scheme)))
    return np.unique(np.concatenate(out))


def _index_entries(sets: DataFrame, percent: int, frequent: int) -> DataFrame:
    """``node, n, common, entry``: a class's size, its shared shingles and one index entry."""
    edges = _band_edges(percent)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = batch.column("shared")
            offsets = shared.offsets.to_numpy()
            frequency = shared.values.field("frequency").to_numpy()
            shingles = shared.values.field("shingle").to_numpy().view(np.uint64)
            sizes = batch.column("n").to_numpy()
            found = [
                prefix_signatures(int(n), shingles[a:b], frequency[a:b], percent, frequent, edges)
                for n, a, b in zip(sizes, offsets[:-1], offsets[1:])
            ]
            each = np.fromiter(map(len, found), np.int64, len(found))
            columns = [batch.column("node").to_numpy(), sizes, np.diff(offsets).astype(np.int64)]
            entries = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
            repeated = [pa.array(np.repeat(c, each)) for c in columns]
            yield pa.RecordBatch.from_arrays([*repeated, pa.array(entries)], ["node", "n", "common", "entry"])

    return sets.select("node", "n", "shared").mapInArrow(tidy(index), "node long, n long, common long, entry long")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets reach the threshold."""
    values = sets.select("node", "n", F.col("shared.shingle").alias("shingles"))
    both = pairs.join(values.toDF("b", "n_b", "s_b"), "b").join(values.toDF("a", "n_a", "s_a"), "a")
    common = F.size(F.array_intersect("s_a", "s_b"))
    return both.withColumn("common", common).filter(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _star_pairs(entries: DataFrame) -> DataFrame:
    """Each class with the one under the same entry that has the fewest unshared shingles."""
    centres = entries.groupBy("entry").agg(F.min(F.struct(F.col("n") - F.col("common"), F.col("node").alias("node"))).alias("centre"), F.count("*").alias("size"))
    centres = centres.filter("size > 1").select("entry", F.col("centre.node").alias("b"))
    return entries.join(centres, "entry").select(F.col("node").alias("a"), "b").filter("a != b").distinct()


def _open_groups(pairs: DataFrame, entries: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Members of several components that were compared with the same class, and could still link.

    A link needs ``common`` >= percent / (100 + percent) of both sizes together,
    which rules out members whose shared shingles are too few even for the
    smallest of the others.
    """
    sizes = entries.select(F.col("node").alias("a"), "n", "common").distinct()
    members = pairs.join(sizes, "a").join(labels.withColumnRenamed("node", "a"), "a", "left")
    members = members.select("b", F.col("a").alias("node"), "n", "common", F.coalesce("component", "a").alias("component"))
    reach = (100 + percent) * F.col("common") - percent * F.col("n")  # at most percent * the partner's size
    for _ in range(2):  # the second time without those that the first has ruled out
        state = members.groupBy("b").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least"), F.sum("common").alias("held")
        )
        members = members.select("b", "node", "n", "common", "component").join(state.filter("low < high"), "b").filter(reach >= percent * F.col("least"))
    return members


def _links_across(members: DataFrame, sets: DataFrame, percent: int, held_at_once: int = 1_000_000) -> DataFrame:
    """Links ``a, b`` that join the components within each open group.

    A group is cut into blocks of about ``held_at_once`` shingles, and each task
    compares two blocks. It returns links only where they join components, so
    fewer than it has members.
    """
    blocks = F.ceil(F.col("held") / held_at_once).cast("int")
    mine = F.pmod(F.hash("node"), blocks)
    members = members.select("b", "node", "n", "component", mine.alias("mine"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    members = members.join(sets.select("node", F.col("shared.shingle").alias("shingles")), "node")
    members = members.withColumn("low", F.least("mine", "other")).withColumn("high", F.greatest("mine", "other"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        node, n, label = (group.column(c).to_numpy().copy() for c in ("node", "n", "component"))
        lists = group.column("shingles").chunk(0)
        starts = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
        _, code = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        ends = np.append(starts[1:], len(code))
        names, sizes = np.unique(label, return_counts=True)
        links = []
        for x in np.flatnonzero(label != names[sizes.argmax()]):  # every pair across components has a member outside the largest
            if (label == label[0]).all():
                break
            own = np.zeros(code.max() + 1, np.int32)
            own[code[starts[x] : ends[x]]] = 1
            common = np.add.reduceat(own[code], starts)
            linked = 100 * common >= percent * (n + n[x] - common)
            for y in np.flatnonzero(linked & (label != label[x])):
                if label[y] != label[x]:
                    links.append((node[x], node[y]))
                    label[label == label[y]] = label[x]
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return members.select("b", "low", "high", "node", "n", "component", "shingles").groupBy("b", "low", "high").applyInArrow(compare, "a long, b long")


def similar_texts(
    docs: DataFrame, words: int = 5, percent: int = 80, frequent: int = 10, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group texts that chains of links connect: ``id, n_shingles, component_id``.

    Texts link when ``100 * |A & B| >= percent * |A | B|`` for their sets of
    ``words``-word shingles. ``component_id`` is the smallest id of the group,
    the text's own where it has no link. A null text, or one without words, has
    no shingles and no links. Every input row gives one row; rows that repeat
    an id are linked if their texts are. Null ids are never a group's smallest.
    ``frequent`` is the number of distinct sets from which a shingle is indexed
    in pairs; it changes the speed, never the result.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    shared = _shared_shingles(_dealt_shingles(rows, words, parts), parts)
    found = materialize(_class_sets(shared, parts, percent).withColumn("node", F.monotonically_increasing_id()), "ngram_join")
    members = found.filter("shared IS NULL").select("id", "key", "n")
    sets = found.filter("shared IS NOT NULL").select("node", "key", "n", "shared")
    entries = materialize(_index_entries(sets, percent, frequent), "ngram_join")
    pairs = materialize(_star_pairs(entries), "ngram_join")
    links = materialize(_verified(pairs, sets, percent), "ngram_join")
    labels = connected_components(links)
    more = materialize(_links_across(_open_groups(pairs, entries, labels, percent), sets, percent), "ngram_join")
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more))
    classes = labels.join(sets.select("node", "key"), "node").select("key", "component")
    smallest = members.groupBy("key").agg(F.min("id").alias("first")).join(classes, "key", "left")
    grouped = smallest.filter("component IS NOT NULL").groupBy("component").agg(F.min("first").alias("group_first"))
    smallest = smallest.join(grouped, "component", "left").select("key", F.coalesce("group_first", "first").alias("first"))
    joined = members.join(smallest, "key")
    return joined.select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("id")).alias("component_id")
    )
