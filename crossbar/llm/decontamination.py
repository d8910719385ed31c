"""Find documents that hold benchmark items, with a BM25 index of the items.

The items are the indexed side and every passage of every document is a query. All
items that score above a threshold are wanted, not the best few, so the threshold of the
block-max WAND search is fixed: upper bounds per term and per block of items rule out
nearly all (passage, block) combinations before any item is scored. Items found
are then held against the document's words: enough of the question's and of the
answer's word sequences must occur there. A question or answer too short for such a
sequence must stand as a whole in or beside a passage that was found, since one or two
words occur somewhere in most long documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossbar.llm.hashed_text import Words, ngrams, words

STRIDE = 32
_COMMON = 128
_BLOCKS_AT_ONCE = 1024
_BLOCK = 8
_K1, _B = 1.2, 0.75
_SLOT = np.uint64((1 << 20) - 1)
_SEVERAL = -2


def _hashed(texts: list[str]) -> list[np.ndarray]:
    """The word hashes of each text."""
    out: list[np.ndarray] = []
    for found in words(pa.array(texts, pa.string()), lower=True, marks_split=True):
        out += np.split(found.hashes, found.offsets[1:-1])
    return out


def _sequence_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """The sequences of ``size`` words in each text; texts with fewer words have none."""
    out: list[np.ndarray] = []
    for found in words(pa.array(texts, pa.string()), lower=True, marks_split=True):
        values, owner = ngrams(found, size)
        cuts = np.searchsorted(owner, np.arange(1, found.last - found.first))
        out += [np.unique(x) for x in np.split(values, cuts)]
    return out


def _short_texts(texts: list[str], size: int) -> dict[int, np.ndarray]:
    """The word hashes, in order, of the texts with one to ``size - 1`` words."""
    return {i: found.copy() for i, found in enumerate(_hashed(texts)) if 0 < len(found) < size}


@dataclass
class ItemIndex:
    """Inverted index of benchmark items.

    Long items are cut into units of ``STRIDE`` words. A unit's scores are shares of what it
    scores against itself, so one threshold suits all. The block arrays hold each term's highest
    score in each block of units that has it, and for the most common terms in every block.
    Questions and answers are sets of word sequences; those too short for one are kept as words.
    """

    item_ids: list[int | None]
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    short_questions: dict[int, np.ndarray]
    short_answers: dict[int, np.ndarray]
    sequence_words: int
    terms: np.ndarray
    common: np.ndarray
    common_ceilings: np.ndarray
    block_starts: np.ndarray
    blocks: np.ndarray
    block_ceilings: np.ndarray
    unit_items: np.ndarray
    unit_starts: np.ndarray
    unit_terms: np.ndarray
    unit_scores: np.ndarray


def build_index(items: list[tuple], frequencies: dict[int, int], total: int, mean_words: float, sequence_words: int) -> ItemIndex:
    """Index ``items`` (id, question, answer), given how many of all ``total`` items hold each term."""
    questions, answers = [x[1] or "" for x in items], [x[2] or "" for x in items]
    unit_items, hashes, weights = [], [], []
    for number, found in enumerate(_hashed([f"{q} {a}" for q, a in zip(questions, answers, strict=True)])):
        for begin in range(0, len(found), STRIDE):
            piece = found[begin : begin + STRIDE]
            if begin and len(piece) < STRIDE // 2:
                piece = found[-STRIDE:]
            terms, count = np.unique(piece, return_counts=True)
            holders = np.array([frequencies.get(int(t), 1) for t in terms.view(np.int64)])
            rarity = np.log1p((total - holders + 0.5).clip(0.5) / (holders + 0.5))
            score = rarity * count * (_K1 + 1) / (count + _K1 * (1 - _B + _B * len(piece) / mean_words))
            unit_items.append(number)
            hashes.append(terms)
            weights.append(score / score.sum())
    sizes = np.array([len(x) for x in hashes], dtype=np.int64)
    flat = np.concatenate([*hashes, np.zeros(0, np.uint64)])
    terms, ids = np.unique(flat, return_inverse=True)
    scores = np.concatenate([*weights, np.zeros(0)])
    block_of = np.repeat(np.arange(len(sizes)) // _BLOCK, sizes)
    n_blocks = len(sizes) // _BLOCK + 1
    keys, where = np.unique(ids * n_blocks + block_of, return_inverse=True)
    block_ceilings = np.zeros(len(keys))
    np.maximum.at(block_ceilings, where, scores)
    common = np.argsort(-np.bincount(ids, minlength=len(terms)), kind="stable")[:_COMMON]
    common_ceilings = np.zeros((n_blocks, _COMMON), dtype=np.float32)
    column = np.full(len(terms), -1)
    column[common] = np.arange(len(common))
    chosen = column[keys // n_blocks] >= 0
    common_ceilings[keys[chosen] % n_blocks, column[keys[chosen] // n_blocks]] = block_ceilings[chosen]
    return ItemIndex(
        item_ids=[x[0] for x in items],
        questions=_sequence_sets(questions, sequence_words),
        answers=_sequence_sets(answers, sequence_words),
        short_questions=_short_texts(questions, sequence_words),
        short_answers=_short_texts(answers, sequence_words),
        sequence_words=sequence_words,
        terms=terms,
        common=common,
        common_ceilings=common_ceilings,
        block_starts=np.searchsorted(keys, np.arange(len(terms) + 1) * n_blocks),
        blocks=keys % n_blocks,
        block_ceilings=block_ceilings,
        unit_items=np.array(unit_items, dtype=np.int64),
        unit_starts=np.concatenate([[0], np.cumsum(sizes)]),
        unit_terms=ids,
        unit_scores=scores,
    )


def _spans(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several spans, one after the other."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths - begins, lengths)


class _Searcher:
    """Runs the passages of documents against an index."""

    def __init__(self, index: ItemIndex, threshold: float) -> None:
        self.index, self.threshold = index, threshold
        slots = (index.terms & _SLOT).astype(np.int64)
        self.slot_term = np.full(int(_SLOT) + 1, -1, dtype=np.int32)
        self.slot_term[slots] = np.arange(len(slots))
        counts = np.bincount(slots)
        self.slot_term[np.flatnonzero(counts > 1)] = _SEVERAL
        self.bit = np.full(len(index.terms), -1)
        self.bit[index.common] = np.arange(len(index.common))
        self.n_blocks = len(index.unit_items) // _BLOCK + 1

    def candidates(self, found: Words) -> Iterator[tuple[int, int, int, int, float]]:
        """Units above the threshold: document, first and last word of the passage, unit, score."""
        index = self.index
        term = self.slot_term[(found.hashes & _SLOT).astype(np.int64)]
        at = np.flatnonzero(term != -1)
        term = term[at]
        mixed = np.flatnonzero(term == _SEVERAL)
        term[mixed] = np.searchsorted(index.terms, found.hashes[at[mixed]]).clip(max=len(index.terms) - 1)
        real = index.terms[term] == found.hashes[at]
        at, term = at[real], term[real]
        # Documents are cut into strides; a passage is a stride and the next one.
        strides = -(-found.counts // STRIDE)
        first_stride = np.concatenate([[0], np.cumsum(strides)])
        document = found.documents()[at]
        stride = first_stride[document] + (at - found.offsets[document]) // STRIDE
        total = int(first_stride[-1])
        has_next = np.ones(total + 1, dtype=bool)
        has_next[first_stride[1:] - 1] = False

        bit = self.bit[term]
        is_common = bit >= 0
        present = np.zeros((total + 1, _COMMON), dtype=bool)
        present[stride[is_common], bit[is_common]] = True
        present[:-1] |= present[1:] & has_next[:-1, None]
        present = present.astype(np.float32)
        rare_stride, rare_term = stride[~is_common], term[~is_common]
        begin = index.block_starts[rare_term]
        length = index.block_starts[rare_term + 1] - begin
        posting = _spans(begin, length)
        passage, block, ceiling = np.repeat(rare_stride, length), index.blocks[posting], index.block_ceilings[posting]
        found_passages, found_blocks = [], []
        for low in range(0, self.n_blocks, _BLOCKS_AT_ONCE):
            width = min(_BLOCKS_AT_ONCE, self.n_blocks - low)
            here = slice(None) if width == self.n_blocks else (block >= low) & (block < low + width)
            cells = passage[here] * width + block[here] - low
            bounds = np.bincount(cells, ceiling[here], (total + 1) * width).astype(np.float64).reshape(total + 1, width)
            bounds[:-1] += bounds[1:] * has_next[:-1, None]
            bounds += present @ index.common_ceilings[low : low + width].T
            alive = np.nonzero(bounds[:-1] >= self.threshold - 1e-6)
            found_passages.append(alive[0])
            found_blocks.append(alive[1] + low)
        passages, blocks = np.concatenate(found_passages), np.concatenate(found_blocks)
        order = np.argsort(passages, kind="stable")
        passages, blocks = passages[order], blocks[order]

        marked = np.zeros(len(index.terms), dtype=bool)
        latest, here = -1, None
        for passage, block in zip(passages.tolist(), blocks.tolist(), strict=True):
            if passage != latest:
                if here is not None:
                    marked[here] = False
                last = passage + 1 + bool(has_next[passage])
                here = term[np.searchsorted(stride, passage) : np.searchsorted(stride, last)]
                marked[here] = True
                latest = passage
            units = range(block * _BLOCK, min((block + 1) * _BLOCK, len(index.unit_items)))
            if not units:
                continue
            starts = index.unit_starts[units.start : units.stop + 1]
            inside = slice(starts[0], starts[-1])
            scores = np.add.reduceat(index.unit_scores[inside] * marked[index.unit_terms[inside]], starts[:-1] - starts[0])
            for unit in np.flatnonzero(scores >= self.threshold):
                doc = int(np.searchsorted(first_stride, passage, side="right")) - 1
                begin_word = int(found.offsets[doc]) + (passage - int(first_stride[doc])) * STRIDE
                yield doc, begin_word, begin_word + 2 * STRIDE, units[unit], float(scores[unit])


def _share(wanted: np.ndarray, there: np.ndarray) -> float:
    """The part of ``wanted``, which is sorted, that occurs in ``there``; all of it if empty."""
    if not len(wanted):
        return 1.0
    at = np.searchsorted(wanted, there).clip(max=len(wanted) - 1)
    return len(np.unique(at[wanted[at] == there])) / len(wanted)


def _holds(passages: list[np.ndarray], wanted: np.ndarray) -> float:
    """1 if the words ``wanted`` stand one after the other in any passage, else 0."""
    for there in passages:
        begins = np.flatnonzero(there[: max(0, len(there) - len(wanted) + 1)] == wanted[0])
        for step in range(1, len(wanted)):
            begins = begins[there[begins + step] == wanted[step]]
        if len(begins):
            return 1.0
    return 0.0


def _search(broadcast, threshold: float, overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = broadcast.value
        searcher = _Searcher(index, threshold)
        for batch in batches:
            rows: dict[tuple[int, int], tuple[float, float, float]] = {}
            for found in words(batch.column("text"), lower=True, marks_split=True):
                best: dict[tuple[int, int], float] = {}
                near: dict[tuple[int, int], list[np.ndarray]] = {}
                for doc, begin, end, unit, score in searcher.candidates(found):
                    key = (doc, int(index.unit_items[unit]))
                    best[key] = max(best.get(key, 0.0), score)
                    if key[1] in index.short_questions or key[1] in index.short_answers:
                        low, high = found.offsets[doc : doc + 2]
                        near.setdefault(key, []).append(found.hashes[max(low, begin - STRIDE) : min(high, end + STRIDE)])
                if not best:
                    continue
                sequences, owner = ngrams(found, index.sequence_words)
                cuts = np.searchsorted(owner, np.arange(found.last - found.first + 1))
                for (doc, item), score in best.items():
                    there = sequences[cuts[doc] : cuts[doc + 1]]
                    question, answer = (
                        _holds(near[doc, item], short[item]) if item in short else _share(whole[item], there)
                        for whole, short in ((index.questions, index.short_questions), (index.answers, index.short_answers))
                    )
                    if min(question, answer) >= overlap:
                        rows[found.first + doc, item] = (score, question, answer)
            picked = pa.array([r for r, _ in rows], pa.int64())
            values = list(rows.values())
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").take(picked),
                    "text_key": batch.column("text_key").take(picked),
                    "item_id": pa.array([index.item_ids[i] for _, i in rows], pa.int64()),
                    "score": pa.array([v[0] for v in values], pa.float64()),
                    "question_overlap": pa.array([v[1] for v in values], pa.float64()),
                    "answer_overlap": pa.array([v[2] for v in values], pa.float64()),
                }
            )

    return run


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for found in words(batch.column("text"), lower=True, marks_split=True):
            pairs = np.unique(np.stack([found.documents().astype(np.uint64), found.hashes]), axis=1)
            yield pa.record_batch({"term": pa.array(pairs[1].view(np.int64))})


def split_items(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Questions and answers of a benchmark with one text per item: the last quarter of its words is the answer."""
    found = F.split(F.trim(F.regexp_replace(text_col, r"\s+", " ")), " ")
    asked = F.ceil(F.size("found") * 0.75).cast("int")
    return benchmark.select(F.col(id_col).alias("item_id"), found.alias("found")).select(
        "item_id",
        F.array_join(F.slice("found", F.lit(1), asked), " ").alias("question"),
        F.array_join(F.slice("found", asked + 1, F.greatest(F.size("found") - asked, F.lit(0))), " ").alias("answer"),
    )


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.5,
    overlap: float = 0.5,
    sequence_words: int = 3,
    index_bytes: int = 32 << 20,
) -> DataFrame:
    """Pairs of documents and the benchmark items they hold.

    ``items`` has ``item_id``, ``question`` and ``answer``. A pair is found if a passage of the
    document reaches ``threshold`` of the item's own BM25 score and the document has at least
    ``overlap`` of the word sequences of both question and answer. One with fewer than
    ``sequence_words`` words must stand whole within or next to such a passage. Returns ``doc_id``,
    ``text_key`` (a hash of the text, which tells apart rows that share an id), ``item_id``,
    ``score`` and both overlaps, once per document row and item row.

    The index is sent to every task. A benchmark with more than ``index_bytes`` of text is searched in
    several turns, each with a part of the items. Null and blank documents or items match nothing;
    repeated rows each give their own pairs. The case of A-Z, white space and ASCII punctuation don't count.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key")
    )
    whole = F.concat_ws(" ", "question", "answer")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "question", "answer").where(
        whole.rlike(r"[A-Za-z0-9]|[^\x00-\x7F]")
    )
    size = items.agg(
        F.count("*").alias("n"),
        F.coalesce(F.sum(F.octet_length(whole)), F.lit(0)).alias("bytes"),
        F.coalesce(F.avg(F.size(F.split(whole, r"\W+"))), F.lit(1.0)).alias("mean"),
    ).first()
    turns = size["bytes"] // index_bytes + 1
    frequencies = items.select(whole.alias("text")).mapInArrow(_item_terms, "term long").groupBy("term").count()
    schema = "doc_id long, text_key long, item_id long, score double, question_overlap double, answer_overlap double"
    found = spark.createDataFrame([], schema)
    for turn in range(turns if size["n"] else 0):
        part = items.where(F.pmod(F.xxhash64("question", "answer"), F.lit(turns)) == turn)
        own = part.select(whole.alias("text")).mapInArrow(_item_terms, "term long").distinct()
        holders = {r["term"]: r["count"] for r in frequencies.join(own, "term").collect()}
        rows = sorted((tuple(r) for r in part.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1], r[2]))
        if rows:
            index = build_index(rows, holders, size["n"], size["mean"], sequence_words)
            found = found.unionByName(
                texts.mapInArrow(_search(spark.sparkContext.broadcast(index), threshold, overlap), schema)
            )
    return found
