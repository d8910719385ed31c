"""Set-similarity join of documents on word n-grams.

Two documents link when their sets of five-word shingles have a Jaccard similarity
of at least 0.8. Shingles are put in one order for all documents, rarest first. Two
similar documents then share several shingles near the front of their lists, so only
those prefixes are shuffled, each set's once. Sets that share prefix shingles with others of
near size form families; those that share too few drop out. Within a family, sets are joined
on their prefix shingles. Pairs whose sizes, positions of shared shingles or rest of the
lists rule out enough common shingles are dropped, and the others are verified once. Sets already
known to be in one group aren't compared again, so a group of copies costs no square of its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossbar.config import checkpoint_root
from crossbar.llm.components import connected_components
from crossbar.llm.hashed_text import mix, ngrams, words

_HASH_BITS = 48
_LOW = np.uint64((1 << _HASH_BITS) - 1)
_BLOCK = 1 << 16
_KEY_SLOTS, _BITMAP_BITS = 1 << 24, 1 << 15
_FULL_BLOCK = 1_000_000  # parts into which a block is divided when levels are laid out
_LEVEL_BITS = 8
_MANY_COPIES = 10_000  # a set with more than this part of all rows sends its prefix only once
_PROBES = 7  # places at which the rests of two lists are cut to bound what they share


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct shingles of each row, in runs of rows.

    Yields the first row, the row after the last, the hashes in order of row and value, and
    where each row's hashes begin. A text with fewer than ``size`` words has one shingle, its
    whole word sequence; one without words has none.
    """
    for found in words(texts, lower=True):
        for low in range(found.first, found.last, 1 << 16):
            high = min(low + (1 << 16), found.last)
            values, owner = ngrams(found, size, whole_if_short=True)
            inside = (owner >= low - found.first) & (owner < high - found.first)
            tagged = (owner[inside] - (low - found.first)).astype(np.uint64) << np.uint64(_HASH_BITS)
            tagged = np.sort(tagged | (values[inside] & _LOW))
            if len(tagged):
                tagged = tagged[np.concatenate([[True], tagged[1:] != tagged[:-1]])]
            rows = np.arange(high - low + 1, dtype=np.uint64) << np.uint64(_HASH_BITS)
            begins = np.searchsorted(tagged, rows[:-1])
            yield low, high, tagged & _LOW, np.append(begins, len(tagged))


def _set_keys(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One 63-bit key per set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64)])
    keys = mix((sums[begins[1:]] - sums[begins[:-1]]) ^ np.diff(begins).astype(np.uint64))
    return (keys >> np.uint64(1)).astype(np.int64)


def _needed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """The fewest shingles a set of this size shares with any set similar to it."""
    return -(-sizes * percent // 100)


def _shared_prefix(sizes: np.ndarray) -> np.ndarray:
    """How many shared shingles a prefix is made long enough for: 5% of the set, and one."""
    return sizes // 20 + 1


def _level_base(percent: int) -> float:
    """Sizes are grouped into levels so wide that similar sets lie at most one level apart."""
    return math.log(100 / percent * 1.0001)


def _times_seen(hashes: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """How many documents hold each shingle, or one that shares its slot."""
    return seen[(hashes % np.uint64(len(seen))).astype(np.int64)]


def _describe(size: int, slots: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(slots, dtype=np.int64)
        for batch in batches:
            keys, sizes = [], []
            for _, _, hashes, begins in shingle_sets(batch.column("text"), size):
                keys.append(_set_keys(hashes, begins))
                sizes.append(np.diff(begins))
                counts += np.bincount((hashes % np.uint64(slots)).astype(np.int64), minlength=slots)
            if batch.num_rows:
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id"),
                        "text_key": batch.column("text_key"),
                        "n_shingles": pa.array(np.concatenate(sizes).astype(np.int64)),
                        "node": pa.array(np.concatenate(keys)),
                        "block": pa.nulls(batch.num_rows, pa.int32()),
                        "counts": pa.nulls(batch.num_rows, pa.binary()),
                    }
                )
        blocks = [i for i in range(0, slots, _BLOCK) if counts[i : i + _BLOCK].any()]
        empty = pa.nulls(len(blocks), pa.int64())
        if blocks:
            yield pa.record_batch(
                {
                    "doc_id": empty,
                    "text_key": empty,
                    "n_shingles": empty,
                    "node": empty,
                    "block": pa.array([i // _BLOCK for i in blocks], pa.int32()),
                    "counts": pa.array([counts[i : i + _BLOCK].astype(np.uint32).tobytes() for i in blocks], pa.binary()),
                }
            )

    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
            part = np.frombuffer(counts.as_buffer(), dtype=np.uint32)
            sums[block] = sums.get(block, 0) + part.astype(np.int64)
    if sums:
        clipped = [np.minimum(x, (1 << 32) - 1).astype(np.uint32).tobytes() for x in sums.values()]
        yield pa.record_batch({"block": pa.array(list(sums), pa.int32()), "counts": pa.array(clipped, pa.binary())})


def _prefixes(size: int, percent: int, frequency, copied):
    """Prefix shingles of each set. The low bits of ``token`` hold the level of the set's size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, speakers = frequency.value, dict(copied.value)
        heavy = np.array(sorted(speakers), dtype=np.int64)
        for batch in batches:
            ids = batch.column("doc_id")
            for first, _, hashes, begins in shingle_sets(batch.column("text"), size):
                sizes, keys = np.diff(begins), _set_keys(hashes, begins)
                speaks = sizes > 0
                for row in np.flatnonzero(speaks & np.isin(keys, heavy)):
                    key = int(keys[row])
                    speaks[row] = key in speakers and speakers[key] == ids[first + int(row)].as_py()
                    if speaks[row]:
                        del speakers[key]
                owner = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((hashes, _times_seen(hashes, seen), owner))
                length = np.minimum(sizes, sizes - _needed(sizes, percent) + _shared_prefix(sizes))
                place = np.arange(len(hashes)) - begins[:-1][owner]
                front = (place < length[owner]) & speaks[owner]
                level = (np.log(np.maximum(sizes, 1)) / _level_base(percent)).astype(np.int64)
                yield pa.record_batch(
                    {
                        "token": pa.array(hashes[order][front].astype(np.int64) << _LEVEL_BITS | level[owner[front]]),
                        "node": pa.array(keys[owner[front]]),
                    }
                )

    return run


def _shared_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by token and node, keep shingles that several sets of near size hold, with the first of these sets.

    A run of one shingle ends where a level is missing: no set before the gap is similar to one after it.
    """
    latest_token, latest, hub, hub_token, told = None, None, None, None, False
    for batch in batches:
        tokens = batch.column("token").to_numpy()
        nodes = batch.column("node").to_numpy()
        if not len(tokens):
            continue
        before = np.concatenate([[tokens[0] if latest_token is None else latest_token], tokens[:-1]])
        same = (tokens >> _LEVEL_BITS == before >> _LEVEL_BITS) & (tokens - before <= 1)
        same[0] &= latest_token is not None
        again = same & (np.concatenate([[nodes[0] if latest is None else latest], nodes[:-1]]) == nodes)
        begins = np.maximum.accumulate(np.where(same, -1, np.arange(len(tokens))))
        hubs = np.where(begins < 0, hub if hub is not None else 0, nodes[np.maximum(begins, 0)])
        more = same & ~again
        first = np.unique(begins[more])
        first = first[first >= 0]
        out = [(tokens[more], nodes[more], hubs[more]), (tokens[first], nodes[first], nodes[first])]
        carried = bool((more & (begins < 0)).any())
        if carried and not told:
            out.append((np.array([hub_token]), np.array([hub]), np.array([hub])))
        told = (told or carried) if begins[-1] < 0 else bool((more & (begins == begins[-1])).any())
        if begins[-1] >= 0:
            hub, hub_token = nodes[begins[-1]], tokens[begins[-1]]
        latest_token, latest = tokens[-1], nodes[-1]
        columns = [np.concatenate(parts).astype(np.int64) for parts in zip(*out, strict=True)]
        yield pa.record_batch(dict(zip(("token", "node", "hub"), columns, strict=True)))


def _by_token(rows: DataFrame) -> DataFrame:
    return (
        rows.select("token", "node")
        .repartition(F.shiftright("token", _LEVEL_BITS))
        .sortWithinPartitions("token", "node")
        .mapInArrow(_shared_tokens, "token long, node long, hub long")
    )


def _slots_of(keys: DataFrame, column: str) -> np.ndarray:
    """One bit for each of a fixed number of slots, set where some key of ``column`` falls."""
    slot = F.pmod(column, F.lit(_KEY_SLOTS)) + 1
    buckets = keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    slots = np.zeros((_KEY_SLOTS // _BITMAP_BITS, _BITMAP_BITS // 8), dtype=np.uint8)
    for bucket, bits in buckets.collect():
        slots[bucket - 1, : len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return slots.ravel()


def _only_slots(slots):
    """Pass on rows whose text key falls into a set slot: all that are wanted, and few others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("text_key").to_numpy() % _KEY_SLOTS
            wanted = slots.value[place // 8] >> (place % 8).astype(np.uint8) & 1
            if wanted.any():
                yield batch.filter(pa.array(wanted.astype(bool)))

    return run


def _placed(members: DataFrame, percent: int, block_documents: int, block_shingles: int) -> DataFrame:
    """Cut families into blocks by set size, and say which blocks each set has to meet.

    The levels of a family, smallest first, fill its blocks one after the other, so a set
    meets only the blocks from ``first`` to ``last``. A family that fits one task is one block.
    """
    level = F.floor(F.log("n_shingles") / _level_base(percent))
    fill = F.greatest(F.count("*") / block_documents, F.sum("n_shingles") / block_shingles)
    levels = members.groupBy("family", level.alias("level")).agg(
        F.ceil(fill * _FULL_BLOCK).alias("fill"), F.count("*").alias("n"), F.sum("n_shingles").alias("total")
    )
    family = Window.partitionBy("family")

    def filled(up_to: int) -> Column:
        below = family.orderBy("level").rangeBetween(Window.unboundedPreceding, up_to)
        return F.coalesce(F.sum("fill").over(below), F.lit(0))

    whole = (F.sum("n").over(family) <= block_documents) & (F.sum("total").over(family) <= block_shingles)
    spread = levels.select("family", "level", "fill", whole.alias("whole"), filled(-2).alias("low"), filled(-1).alias("begin"), filled(1).alias("high"))

    def block(place: Column) -> Column:
        return F.when(F.col("whole"), F.lit(0)).otherwise(F.floor(place / _FULL_BLOCK)).cast("long")

    return members.withColumn("level", level).join(spread, ["family", "level"]).select(
        "family",
        "node",
        block(F.col("begin") + F.pmod(F.xxhash64("node"), "fill")).alias("own"),
        block(F.col("low")).alias("first"),
        block(F.col("high") - 1).alias("last"),
        F.col("chosen.doc_id").alias("doc_id"),
        F.col("chosen.text_key").alias("text_key"),
    )


@dataclass
class _Lists:
    """Shingle lists of several sets, rarest first. ``keys`` holds set number * ``width`` + shingle number, ascending."""

    keys: np.ndarray
    width: int
    sizes: np.ndarray
    bounds: np.ndarray
    percent: int

    def of(self, one: int) -> np.ndarray:
        return self.keys[self.bounds[one] : self.bounds[one + 1]] - one * self.width

    def needed(self, one: int, others: np.ndarray) -> np.ndarray:
        """The fewest common shingles that make set ``one`` similar to each of ``others``."""
        return -(-self.percent * (self.sizes[one] + self.sizes[others]) // (100 + self.percent))

    def may_link(self, one: int, others: np.ndarray, mine: np.ndarray, theirs: np.ndarray) -> np.ndarray:
        """Candidates left by the length, positional and suffix filters.

        Each row is a shingle that the prefixes of ``one`` and of a set in ``others`` share, with its
        position in both lists.
        """
        size = self.sizes[one]
        near = 100 * np.minimum(size, self.sizes[others]) >= self.percent * np.maximum(size, self.sizes[others])
        order = np.lexsort((mine[near], others[near]))
        others, mine, theirs = others[near][order], mine[near][order], theirs[near][order]
        last = np.flatnonzero(np.diff(others, append=-1))
        shared = np.diff(last, prepend=-1)
        others, mine, theirs = others[last], mine[last] + 1, theirs[last] + 1
        needed = self.needed(one, others) - shared
        left = np.minimum(size - mine, self.sizes[others] - theirs) >= needed
        others, mine, theirs, needed = others[left], mine[left], theirs[left], needed[left]
        # Behind the last common prefix shingle, cut both lists at the same shingles: only like parts can share any.
        listed = np.append(self.of(one), self.width)
        start, rest, most = mine, size - mine, np.zeros(len(others), dtype=np.int64)
        for probe in range(1, _PROBES + 2):
            cut = start + rest * probe // (_PROBES + 1)
            other_cut = np.searchsorted(self.keys, others * self.width + listed[cut]) - self.bounds[others]
            most += np.minimum(cut - mine, other_cut - theirs)
            mine, theirs = cut, other_cut
        return others[most >= needed]

    def similar(self, one: int, others: np.ndarray, marked: np.ndarray) -> np.ndarray:
        """Those of ``others`` that are similar to ``one``, by their full lists."""
        marked[self.of(one)] = True
        common = np.array([marked[self.of(other)].sum() for other in others.tolist()], dtype=np.int64)
        marked[self.of(one)] = False
        return others[common >= self.needed(one, others)]


def _links(size: int, percent: int, frequency):
    """Join the sets of one block of a family with those of another, or with each other, on prefix shingles."""

    def run(table: pa.Table) -> pa.Table:
        nodes, sides = table.column("node").to_numpy(), table.column("side").to_numpy()
        if sides.min() == sides.max() and table.column("low")[0] != table.column("high")[0]:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        _, keep = np.unique(np.stack([nodes, sides]), axis=1, return_index=True)
        nodes, sides = nodes[keep], sides[keep]
        sets, sizes = [], []
        for _, _, hashes, begins in shingle_sets(table.column("text").combine_chunks().take(pa.array(keep)), size):
            sets.append(hashes)
            sizes.append(np.diff(begins))
        sizes = np.concatenate(sizes)
        distinct, tokens = np.unique(np.concatenate(sets), return_inverse=True)
        number = np.empty(len(distinct), dtype=np.int64)
        number[np.lexsort((distinct, _times_seen(distinct, frequency.value)))] = np.arange(len(distinct))
        owner = np.repeat(np.arange(len(nodes)), sizes)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        lists = _Lists(np.sort(owner * len(distinct) + number[tokens]), len(distinct), sizes, bounds, percent)

        across = sides.max() > sides.min()
        place = np.arange(len(owner)) - bounds[owner]
        prefix = sizes - _needed(sizes, percent) + 1
        offered = np.flatnonzero((place < prefix[owner]) & (sides[owner] == sides.max()))
        token = lists.keys[offered] - owner[offered] * len(distinct)
        order = np.argsort(token, kind="stable")
        holders, places = owner[offered][order], place[offered][order]
        begin_of = np.searchsorted(token[order], np.arange(len(distinct) + 1))
        group, marked, found = np.arange(len(nodes)), np.zeros(len(distinct), dtype=bool), []
        for one in np.flatnonzero(sides == sides.min()):
            mine = lists.of(one)[: prefix[one]]
            begin, length = begin_of[mine], begin_of[mine + 1] - begin_of[mine]
            at = np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())
            new = (group[holders[at]] != group[one]) & (across | (holders[at] > one))
            at, position = at[new], np.repeat(np.arange(len(mine)), length)[new]
            if len(at):
                for other in lists.similar(one, lists.may_link(one, holders[at], position, places[at]), marked):
                    if group[other] != group[one]:
                        group[group == group[other]] = group[one]
                        found.append((nodes[one], nodes[other]))
            if (group == group[0]).all():
                break
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    frequency_slots: int = 1 << 20,
    block_documents: int = 2048,
    block_shingles: int = 2_000_000,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. Returns
    one row per input row: ``doc_id``, ``text_key`` (a hash of the text), ``n_shingles``, ``node``
    (equal for equal sets) and ``component_id``, the smallest id reachable by links.

    Null, empty and blank texts have no shingles and link with nothing. Rows that repeat an id
    stay apart unless their texts link; null ids count as larger than all others. Other columns
    are not read. ``frequency_slots`` bounds the table of shingle counts that is sent to all
    tasks: shingles that fall into one slot share a count, which can cost time but no links.
    The input should be a stored table, as it is read four times.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key")
    )
    described = texts.mapInArrow(
        _describe(shingle_words, frequency_slots),
        "doc_id long, text_key long, n_shingles long, node long, block int, counts binary",
    ).checkpoint()
    rows = described.where("block is null").drop("block", "counts")
    counts = described.where("block is not null").select("block", "counts").repartition("block")
    seen = np.zeros(frequency_slots, dtype=np.uint32)
    for block, part in counts.mapInArrow(_add_counts, "block int, counts binary").collect():
        values = np.frombuffer(part, dtype=np.uint32)
        seen[block * _BLOCK : block * _BLOCK + len(values)] = values
    frequency = spark.sparkContext.broadcast(seen)

    sets = rows.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("chosen"),
        F.first("n_shingles").alias("n_shingles"),
        F.count("*").alias("n_copies"),
    )
    # At most _MANY_COPIES sets can have so many copies, so this list is small at any size of the input.
    many = sets.where(F.col("n_copies") * _MANY_COPIES > rows.count()).where("n_copies > 1")
    copied = spark.sparkContext.broadcast([(r["node"], r["doc_id"]) for r in many.select("node", "chosen.doc_id").collect()])
    fronts = texts.select("doc_id", "text").mapInArrow(_prefixes(shingle_words, percent, frequency, copied), "token long, node long")
    shared = _by_token(fronts).checkpoint()
    smallest_partner = F.ceil(F.col("n_shingles") * percent / 100)
    enough = (
        shared.groupBy("node")
        .agg(F.count("*").alias("n_shared"))
        .join(sets, "node")
        .where(F.col("n_shared") >= F.floor(smallest_partner / 20) + 1)
        .select("node", "chosen", "n_shingles")
        .checkpoint()
    )
    family = connected_components(_by_token(shared.join(enough, "node", "left_semi")), "node", "hub")
    members = family.join(enough, "node").withColumnRenamed("component", "family")
    placed = _placed(members, percent, block_documents, block_shingles).checkpoint()
    # Most texts have no partner; they stop here instead of being shuffled.
    slots = spark.sparkContext.broadcast(_slots_of(placed, "text_key"))
    partnered = texts.mapInArrow(_only_slots(slots), texts.schema)
    compared = (
        partnered.join(
            placed.hint("shuffle_hash"),
            partnered["doc_id"].eqNullSafe(placed["doc_id"]) & (partnered["text_key"] == placed["text_key"]),
        )
        .select("family", "node", "own", "text", F.explode(F.sequence("first", "last")).alias("other"))
        .select(
            "family",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            F.col("own").alias("side"),
            "node",
            "text",
        )
    )
    links = compared.groupBy("family", "low", "high").applyInArrow(_links(shingle_words, percent, frequency), "a long, b long")
    grouped = connected_components(links, "a", "b")
    named = sets.join(grouped, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), F.col("chosen.doc_id").alias("doc_id")
    )
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = named.join(smallest, "component").select("node", "component", "component_id")
    return (
        rows.join(by_set.withColumnRenamed("node", "set"), (F.col("node") == F.col("set")) & (F.col("n_shingles") > 0), "left")
        .select(
            "doc_id",
            "text_key",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component")).alias("component"),
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
    )
