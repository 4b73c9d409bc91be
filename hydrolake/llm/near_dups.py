"""Near-duplicate groups from bottom-k sketches.

One hash function orders all word shingles. A document's sketch holds its k
smallest hashes. Documents that are similar enough share many of them, so an
inverted list per retained value leads to all candidates; only the rarest
values of a sketch need a list, which keeps passages shared by many different
documents out. Candidates whose similarity, as estimated on the sketch of their
union, may suffice form candidate groups. There, links are confirmed on full
shingle sets, and confirmed links join into groups.

Exact copies are folded into one class first. No comparison is made between
documents that links already connect, so a group of copies takes about one
comparison per document. Large groups are compared in blocks that share some
documents; only what these leave apart from the group's main part is compared
across blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.operators.graphs import connected_components
from hydrolake.sources.staging import staged

#: Hashes in a sketch.
SKETCH = 48

#: Standard deviations below the expected number of shared values that a pair
#: of similar documents never falls short of, but for once in a billion pairs.
SLACK = 6.5

#: Candidate groups are compared in blocks of about this many documents and shingles.
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 2_000_000

#: About how many documents of a large group stand in all of its blocks.
PILOTS = 32

#: Entries of inverted lists that one task compares.
LIST_ENTRIES = 50_000

#: Bits for each wanted id, and at most in all, of the map by which other documents' texts stay where they are.
BITS_PER_ID, MAP_BITS = 16, 1 << 26

#: Up to this many sketches are compared without an index of their values.
FEW = 16

_NONE = np.uint64(2**64 - 1)  # fills up short sketches

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, dtype=np.uint64)
_ORDER = np.random.Generator(np.random.PCG64(12)).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


class _Powers:
    """Powers of a number modulo 2**64, kept and extended as needed."""

    def __init__(self, base: int):
        self.base, self.known = base, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            size = max(n, 2 * len(self.known))
            self.known = np.cumprod(np.concatenate(
                [np.ones(1, np.uint64), np.full(size - 1, self.base, np.uint64)]))
        return self.known[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers so that their order looks random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text with fewer words than ``width`` has one shingle, one without words none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_LOWER), dtype=np.uint8)
    inside = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    # Hash of a word: the weighted sum of its bytes, moved to the text's start.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * _UP.upto(len(data)), dtype=np.uint64)])
    words = _mix((sums[ends] - sums[starts]) * _DOWN.upto(len(data) + 1)[starts])
    width = min(width, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        total += words[i:i + count] * _ORDER[i]
    return np.unique(_mix(total))


def _fewest_shared(size: int, similarity: float) -> int:
    """Values that a sketch surely shares with that of any document similar enough."""
    sampled = SKETCH * similarity - SLACK * (SKETCH * similarity * (1 - similarity)) ** 0.5
    return max(1, min(int(np.ceil(similarity * size - 1e-9)), int(sampled)))


def sketches(docs: DataFrame, id_col: str, text_col: str, width: int, similarity: float) -> DataFrame:
    """For each document: ``id``, ``n_shingles``, ``digest`` of the set, ``sketch``, ``listed``.

    ``listed`` is how many of the sketch's rarest values need an inverted list.
    """
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, kept, listed = [], [], [], []
            for text in batch.column(1):
                hashes = shingle_hashes(text.as_py(), width)
                sizes.append(len(hashes))
                digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
                kept.append(hashes[:SKETCH].view(np.int64))
                listed.append(len(kept[-1]) - _fewest_shared(len(hashes), similarity) + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(kept, pa.list_(pa.int64())), pa.array(listed, pa.int32())],
                names=["id", "n_shingles", "digest", "sketch", "listed"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        build, f"id {id_type}, n_shingles long, digest binary, sketch array<long>, listed int")


def estimates(own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of a sketch with each of ``others`` as seen in the sketch of their union."""
    values = np.sort(np.concatenate([np.broadcast_to(own, others.shape), others], axis=1), axis=1)
    again = np.zeros(values.shape, dtype=bool)
    again[:, 1:] = values[:, 1:] == values[:, :-1]
    place = np.arange(values.shape[1]) - np.cumsum(again, axis=1)
    inside = (place < SKETCH) & (values != _NONE)
    shared = (again & inside).sum(1)
    return shared / (inside.sum(1) - shared)


def spanning_links(n: int, alike: Callable[[int, np.ndarray], np.ndarray],
                   sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all items that alike pairs connect, one per item at most.

    ``alike`` tells which of some items resemble one item. Items already
    reached are not compared again. ``sides`` (booleans) restricts the pairs to
    those between both sides.
    """
    found, new = [], np.ones(n, dtype=bool)
    for start in range(n):
        stack = [start] if new[start] else []
        new[start] = False
        while stack:
            at = stack.pop()
            others = np.flatnonzero(new if sides is None else new & (sides != sides[at]))
            if len(others):
                reached = others[alike(at, others)]
                new[reached] = False
                found += [(at, int(x)) for x in reached]
                stack += reached.tolist()
    return found


def maybe_alike(sketched: np.ndarray, sizes: np.ndarray, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Tells which sets may resemble one set by ``percent`` %, from their sketches and sizes."""
    wanted = percent / 100
    least = wanted - SLACK * (wanted * (1 - wanted) / SKETCH) ** 0.5
    kept = np.minimum(sizes, SKETCH)
    indexed = len(sizes) > FEW
    order = np.argsort(sketched, axis=None) if indexed else np.empty(0, dtype=np.int64)
    values, holders = sketched.ravel()[order], order // SKETCH

    def shared_values(at: int) -> np.ndarray:
        """How many values of one sketch each sketch holds."""
        own = sketched[at, :kept[at]]
        first, last = (np.searchsorted(values, own, side) for side in ("left", "right"))
        n = last - first
        return np.bincount(holders[np.repeat(last - np.cumsum(n), n) + np.arange(n.sum())], minlength=len(sizes))

    def alike(at: int, others: np.ndarray) -> np.ndarray:
        close = 100 * np.minimum(sizes[at], sizes[others]) >= percent * np.maximum(sizes[at], sizes[others])
        if indexed and len(others) > FEW:
            # The union's sketch holds no more shared values, and no fewer values than either sketch.
            close &= shared_values(at)[others] >= least * np.maximum(kept[at], kept[others]) - 1e-6
        if close.any():
            close[close] = estimates(sketched[at], sketched[others[close]]) >= least
        return close

    return alike


def links(sets: list[np.ndarray], sides: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """Enough similar pairs to connect all sets that similar pairs connect."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    sketched = np.full((len(sets), SKETCH), _NONE)
    for row, values in zip(sketched, sets):
        row[:len(values[:SKETCH])] = values[:SKETCH]
    maybe = maybe_alike(sketched, sizes, percent)

    def alike(at: int, others: np.ndarray) -> np.ndarray:
        close = maybe(at, others)
        if close.any():
            own, rest = sets[at], others[close]
            values = np.concatenate([sets[i] for i in rest])
            held = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
            both = np.add.reduceat(held.astype(np.int64), np.cumsum(sizes[rest]) - sizes[rest])
            close[close] = 100 * both >= percent * (sizes[at] + sizes[rest] - both)
        return close

    return spanning_links(len(sets), alike, sides)


def _pairs(ids: pa.ChunkedArray, found: list[tuple[int, int]]) -> pa.Table:
    """The ids at both ends of ``found`` as columns ``a`` and ``b``."""
    ends = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": ids.take(pa.array(ends[:, 0])), "b": ids.take(pa.array(ends[:, 1]))})


def candidate_groups(classes: DataFrame, percent: int) -> DataFrame:
    """Groups of documents that may be similar (node, component).

    Documents are compared on their sketches within each inverted list. The
    documents of a list longer than a block all become candidates.
    """
    values = classes.select("id", "listed", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = staged(values.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1"), "values")
    own = Window.partitionBy("id")
    # Values that no other document holds are the rarest; they come first without a list.
    lists = staged(
        values.join(shared, "value")
        .withColumn("rank", F.row_number().over(own.orderBy("holders", "value")))
        .withColumn("alone", F.col("size") - F.count("*").over(own))
        .where("alone + rank <= listed").select("id", "value"), "lists")
    # Lists of the same documents lead to the same pairs, so one of them is enough.
    heads = staged(lists.groupBy("value").agg(
        F.min("id").alias("head"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("mark"))
        .where("n > 1").groupBy("head", "n", "mark").agg(F.min("value").alias("value")), "heads")
    is_long = F.col("n") > BLOCK_ROWS
    entries = heads.where(~is_long).agg(F.sum("n")).first()[0] or 0
    batch = F.pmod(F.xxhash64("value"), F.lit(1 + entries // LIST_ENTRIES))
    short = lists.join(heads.where(~is_long).select("value"), "value").join(
        classes.select("id", "n_shingles", "sketch"), "id").withColumn("batch", batch)

    def compare(table: pa.Table) -> pa.Table:
        sketch = table["sketch"].combine_chunks()
        lengths = np.diff(sketch.offsets.to_numpy())
        sketched = np.full((len(lengths), SKETCH), _NONE)
        sketched[np.arange(SKETCH) < lengths[:, None]] = sketch.flatten().to_numpy().view(np.uint64)
        sizes, value = table["n_shingles"].to_numpy(), table["value"].to_numpy()
        order, found = np.argsort(value, kind="stable"), []
        for members in np.split(order, np.flatnonzero(np.diff(value[order])) + 1):
            maybe = maybe_alike(sketched[members], sizes[members], percent)
            found += [(members[i], members[j]) for i, j in spanning_links(len(members), maybe)]
        return _pairs(table["id"], found)

    id_type = classes.schema["id"].dataType.simpleString()
    return connected_components(
        short.groupBy("batch").applyInArrow(compare, f"a {id_type}, b {id_type}").unionByName(
            lists.join(heads.where(is_long), "value").select(F.col("id").alias("a"), F.col("head").alias("b"))))


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``id`` is not in ``ids``, so that these need no shuffle.

    All tasks get a bit map of the hashed ids. Its size is bounded; beyond that, more
    of the other rows stay.
    """
    bits = min(MAP_BITS, 64 + BITS_PER_ID * ids.count())
    place = F.pmod(F.xxhash64("id"), F.lit(bits))
    word = F.call_function("shiftright", place, F.lit(6))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    wanted = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return (rows.withColumn("word", word).join(F.broadcast(wanted), "word")
            .where(F.col("bits").bitwiseAND(bit) != 0).select(*rows.columns))


def confirmed_links(docs: DataFrame, classes: DataFrame, groups: DataFrame, id_col: str, text_col: str,
                    width: int, percent: int) -> DataFrame:
    """Links (a, b) between similar documents of the same candidate group."""
    heads = groups.select(F.col("component").alias("id"), "component").distinct()
    members = staged(groups.withColumnRenamed("node", "id").unionByName(heads)
                     .join(classes.select("id", "n_shingles"), "id"), "members")
    rows, shingles = F.count("*"), F.sum("n_shingles")
    blocks = F.greatest(F.ceil(rows / BLOCK_ROWS), F.ceil(shingles / BLOCK_SHINGLES)).cast("int")
    sizes = staged(members.groupBy("component").agg(
        blocks.alias("blocks"), F.greatest(F.lit(1), F.floor(rows / PILOTS)).alias("spread")), "sizes")
    placed = staged(members.join(sizes, "component").select(
        "id", "component", "n_shingles", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"),
        (F.pmod(F.xxhash64("id", F.lit(1)), F.col("spread")) == 0).alias("pilot")), "placed")
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    id_type = members.schema["id"].dataType.simpleString()

    @F.pandas_udf("binary")
    def full_set(column: pd.Series) -> pd.Series:
        return pd.Series([shingle_hashes(t, width).tobytes() for t in column], dtype=object)

    def compare(table: pa.Table) -> pa.Table:
        found = []
        frame = table.select(["component", "side"]).to_pandas()
        for at in frame.groupby("component", sort=False).indices.values():
            sets = [np.frombuffer(table["shingles"][int(i)].as_py(), dtype=np.uint64) for i in at]
            sides = frame["side"].to_numpy()[at]
            found += [(at[i], at[j]) for i, j in links(sets, None if sides[0] < 0 else sides > 0, percent)]
        return _pairs(table["id"], found)

    def linked(dealt: DataFrame, label: str) -> DataFrame:
        """Links within the places (batch, block, other, side) that each row of ``dealt`` takes."""
        spread = dealt.join(likely_among(texts, dealt), "id").select(
            "id", "component", full_set("text").alias("shingles"), "places").select(
            "id", "component", "shingles", F.inline("places"))
        return staged(spread.groupBy("batch", "block", "other").applyInArrow(
            compare, f"a {id_type}, b {id_type}").where("a <> b"), label)

    def place(batch, block, other, side) -> Column:
        return F.struct(batch.alias("batch"), block.alias("block"), other.alias("other"), side.alias("side"))

    # Small groups share a batch; each block of a large one is a batch of its own.
    total = members.agg(shingles).first()[0] or 0
    batches = max(1, 4 * total // BLOCK_SHINGLES)
    alone, whole = F.lit(-1), F.xxhash64("component")
    first = linked(placed.select("id", "component", F.when(
        F.col("blocks") == 1, F.array(place(F.pmod(whole, F.lit(batches)), alone, alone, alone))).when(
        F.col("pilot"), F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: place(whole, b, alone, alone)))
        .otherwise(F.array(place(whole, F.col("block"), alone, alone))).alias("places")), "links")
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return first
    # What the blocks left apart from the main part of its group meets all of the group.
    parts = connected_components(first).select(F.col("node").alias("id"), F.col("component").alias("part"))
    parted = staged(large.join(parts, "id", "left").withColumn("part", F.coalesce("part", "id")), "parts")
    main = parted.groupBy("component", "part").agg(F.count("*").alias("n")).groupBy("component").agg(
        F.max(F.struct("n", "part"))["part"].alias("main"))
    parted = staged(parted.join(main, "component").withColumn("apart", F.col("part") != F.col("main")), "parts")
    apart = parted.where("apart").groupBy("component").agg(blocks.alias("others"))
    if apart.isEmpty():
        return first
    other = F.pmod(F.xxhash64("id", F.lit(2)), F.col("others")).cast("int")
    second = linked(parted.join(apart, "component").select("id", "component", F.concat(
        F.transform(F.sequence(F.lit(0), F.col("others") - 1), lambda o: place(whole, F.col("block"), o, F.lit(0))),
        F.when(F.col("apart"), F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                                           lambda b: place(whole, b, other, F.lit(1))))
        .otherwise(F.array())).alias("places")), "links")
    return first.unionByName(second)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` % alike.

    Similarity is the size of the intersection over that of the union. Returns
    the id column, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links, the document's own included) and ``kept`` (whether that is its
    own). Null, empty and blank texts have no shingles and stay alone. Repeated
    rows are returned as often as they occur, all in the same group; rows that
    share an id but not their text are linked through any of these texts. An
    empty table gives an empty result. Other columns are ignored.
    """
    known = staged(sketches(docs, id_col, text_col, width, percent / 100), "sketches")
    classes = staged(known.where("n_shingles > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch"), F.first("listed").alias("listed")), "classes")
    groups = candidate_groups(classes, percent)
    found = connected_components(
        confirmed_links(docs, classes, groups, id_col, text_col, width, percent))
    component = staged(classes.select("digest", "id").join(found.withColumnRenamed("node", "id"), "id", "left")
                       .select("digest", F.coalesce("component", "id").alias("component_id")), "class-components")
    result = known.select("id", "n_shingles", "digest").join(component, "digest", "left")
    component_id = F.coalesce("component_id", "id")
    return result.select(F.col("id").alias(id_col), "n_shingles", component_id.alias("component_id"),
                         (component_id == F.col("id")).alias("kept"))
