"""Benchmark decontamination by latent semantic retrieval.

Documents are read as passages of TF-IDF vectors over the benchmark's words.  A distributed
randomised SVD of all passages gives a latent space of few dimensions, in which a passage that
retells a benchmark item lies near it even if words were changed.  That space blurs short items
and those whose rare words were changed, so stretches that hold enough of an item's rarest words
are candidates too; no passage of up to one and a half times the item's length escapes both.
Candidates count as leaks if the item's words occur there in the same order (longest common
subsequence) and if its answer does too.  Where no answer is given, the last sentence stands for
it, and nearly all of the words before it are enough as well.

Texts are read once and stored as the numbers of the benchmark's words in them.  These are read
three times: for word frequencies, for the SVD and for the search.  Only matrices of the size of
the benchmark's vocabulary leave a task.  A large benchmark is searched in blocks of items.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.sql import DataFrame, functions as F

from ..session import fresh_dir

BLOCK = 16             # words; windows of 2 and of 4 blocks are compared, each half over the one before
CHUNK_WORDS = 400_000
MARKS = ".,;:!?\"'()[]{}<>*#$%&|_…“”„‘’«»¿¡"


def normal_words(text: str) -> list[str]:
    """The words in lower case and without marks."""
    text = text.lower()
    for mark in MARKS:
        text = text.replace(mark, "")
    return text.split()


@dataclass
class Chunk:
    """Documents laid end to end in blocks; ``block`` and ``column`` of each vocabulary word in them."""
    rows: np.ndarray
    first_block: np.ndarray
    n_blocks: int
    block: np.ndarray
    column: np.ndarray


def number_words(texts: DataFrame, numbers: dict[str, int]) -> DataFrame:
    """``doc_id`` and ``words``: a 32-bit number for each word of the text, -1 for those not in ``numbers``."""
    shared = SparkContext.getOrCreate().broadcast(numbers)

    @F.pandas_udf("binary")
    def look_up(text: pd.Series) -> pd.Series:
        find = shared.value.get
        return pd.Series([np.fromiter(map(find, words, repeat(-1)), np.int32, len(words)).tobytes()
                          for words in map(normal_words, text)], dtype=object)

    place = fresh_dir(texts.sparkSession, "words")
    texts.select("doc_id", look_up("text").alias("words")).write.parquet(place)
    return texts.sparkSession.read.parquet(place).where(F.octet_length("words") > 0)


def chunks(documents: pd.Series, column_of: np.ndarray) -> Iterator[Chunk]:
    """``column_of`` has a column or -1 for each word number, and -1 at its end."""
    n_words = np.fromiter(map(len, documents), np.int64, len(documents)) // 4
    cuts = np.flatnonzero(np.diff(np.cumsum(n_words) // CHUNK_WORDS)) + 1
    for rows in np.split(np.arange(len(documents)), cuts):
        if not len(rows):
            continue
        column = column_of[np.frombuffer(b"".join(documents.iloc[rows]), np.int32)]
        n = n_words[rows]
        n_blocks = -(-n // BLOCK)
        first = np.cumsum(n_blocks) - n_blocks
        known = np.flatnonzero(column >= 0)
        filled = np.repeat(first * BLOCK - np.cumsum(n) + n, n)   # up to each document's first block
        yield Chunk(rows, first, int(n_blocks.sum()), (known + filled[known]) // BLOCK, column[known])


def _sum_by(group: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Rows of ``values`` added up by group, as an array of ``n`` rows."""
    out = np.zeros((n, values.shape[1]), np.float32)
    if len(group):
        if (group[1:] < group[:-1]).any():
            order = np.argsort(group, kind="stable")
            group, values = group[order], values[order]
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        out[group[starts]] = np.add.reduceat(values, starts, axis=0)
    return out


def _total(partials: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Adds up the arrays that tasks return, in a few streams and then here."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for batch in batches:
            for part in batch["part"]:
                total += np.frombuffer(part, np.float64).reshape(shape)
        yield pd.DataFrame({"part": [total.tobytes()]})

    summed = partials.repartition(8).mapInPandas(add, "part binary").toPandas()
    return sum((np.frombuffer(p, np.float64).reshape(shape) for p in summed["part"]), np.zeros(shape))


def word_weights(documents: DataFrame, column_of: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """IDF of each of ``size`` vocabulary words over all passages of two blocks, and its share of them."""
    shared = SparkContext.getOrCreate().broadcast(column_of)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size + 1)
        for batch in batches:
            for c in chunks(batch["words"], shared.value):
                found = np.sort(c.block // 2 * len(total) + c.column)
                once = found[np.diff(found, prepend=-1) > 0]
                total += np.bincount(once % len(total), minlength=len(total))
                total[-1] += c.n_blocks / 2
        yield pd.DataFrame({"part": [total.tobytes()]})

    counts = _total(documents.mapInPandas(count, "part binary"), (size + 1,))
    passages = max(counts[-1], 1.0)
    return np.log((passages + 1) / (counts[:-1] + 1)).clip(0.0) + 0.01, counts[:-1] / passages


def latent_basis(documents: DataFrame, column_of: np.ndarray, idf: np.ndarray, rank: int,
                 spare: int = 16, seed: int = 5) -> np.ndarray:
    """Leading right singular vectors of the matrix A of all passages, scaled to length one.

    One pass multiplies A'A with a random matrix; the vectors follow from that product.
    """
    size, width = len(idf), min(rank + spare, len(idf))
    probe = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, width)))[0]
    shared = SparkContext.getOrCreate().broadcast((column_of, idf, probe.astype(np.float32)))

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, weight, test = shared.value
        total = np.zeros((size, width))
        for batch in batches:
            for c in chunks(batch["words"], columns):
                passage, value = c.block // 2, weight[c.column]
                n = c.n_blocks // 2 + 1
                length = np.sqrt(np.bincount(passage, weights=value * value, minlength=n))
                value = (value / np.maximum(length[passage], 1e-9)).astype(np.float32)[:, None]
                image = _sum_by(passage, value * test[c.column], n)
                total += _sum_by(c.column, value * image[passage], size)
        yield pd.DataFrame({"part": [total.tobytes()]})

    image = _total(documents.mapInPandas(multiply, "part binary"), (size, width))
    shift = 1e-9 * max(np.linalg.norm(image), 1e-9)
    image = image + shift * probe
    core = probe.T @ image
    values, turn = np.linalg.eigh((core + core.T) / 2)
    held = values > shift / 2
    root = image @ (turn[:, held] / np.sqrt(values[held]))
    return np.linalg.svd(root, full_matrices=False)[0][:, :rank]


@dataclass(frozen=True)
class Item:
    """Words are strings, or their numbers once ``numbered``."""
    item_id: object
    places: dict             # bits of the word's places in the item
    n_words: int
    answer: dict
    n_answer: int
    rest: dict               # the words without the sentence that stands for the answer
    n_rest: int              # 0 if the answer is given

    def numbered(self, numbers: dict[str, int]) -> Item:
        return replace(self, **{part: {numbers[w]: bits for w, bits in getattr(self, part).items()}
                                for part in ("places", "answer", "rest")})


def _places(words: list[str]) -> dict[str, int]:
    places: dict[str, int] = {}
    for i, w in enumerate(words):
        places[w] = places.get(w, 0) | 1 << i
    return places


def common_words(places: dict, n: int, words: list) -> int:
    """Length of the longest common subsequence of an item of ``n`` words and ``words``."""
    full = (1 << n) - 1
    free = full
    for bits in filter(None, map(places.get, words)):
        if match := free & bits:
            free = ((free + match) | (free - match)) & full
    return n - free.bit_count()


def make_item(item_id: object, text: str, answer: str | None) -> Item | None:
    """Without a given answer, the item's last sentence of two words or more stands for it."""
    words = normal_words(text)
    if not words:
        return None
    rest: list[str] = []
    if not (answer or "").strip():
        sentences = [s for s in re.split(r"(?<=[.!?])\s+|\n", text) if len(s.split()) > 1]
        answer = sentences[-1] if sentences else text
        rest = normal_words(" ".join(text.rsplit(answer, 1)))
    last = normal_words(answer) or words
    return Item(item_id, _places(words), len(words), _places(last), len(last), _places(rest), len(rest))


def item_words(benchmark: DataFrame) -> dict[str, int]:
    """Numbers of all words of the items and their answers, in the order of the words."""
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            items = filter(None, map(make_item, repeat(None), batch["text"], batch["answer"]))
            words = {w for it in items for w in (*it.places, *it.answer, *it.rest)}
            yield pd.DataFrame({"word": list(words)}, dtype=object)

    found = benchmark.select("text", "answer").mapInPandas(collect, "word string").distinct().collect()
    return {w: i for i, w in enumerate(sorted(r["word"] for r in found))}


@dataclass
class RareWords:
    """Which items each vocabulary word is looked up for, and how many such words an item needs."""
    first: np.ndarray    # of each word's entries in ``items``
    number: np.ndarray
    items: np.ndarray
    needed: np.ndarray   # words of each item
    span: np.ndarray     # blocks of each item's stretch


def rare_words(items: list[Item], vocabulary: dict[int, int], share: np.ndarray, least_common: float,
               looked_up: float = 0.6) -> RareWords:
    """Each item's rarest words, ``looked_up`` of its length.

    Of an item's n words, a leak lacks n - least_common * n at most.  So it holds all but that many
    of any choice of them, and the rarest ones tell most.  The stretch searched holds any passage
    of one and a half times the item's length.
    """
    pairs, needed, span = [], [], []
    for i, it in enumerate(items):
        lacking, held = it.n_words - math.ceil(least_common * it.n_words - 1e-9), 0
        for w in sorted(it.places, key=lambda w: (share[vocabulary[w]], w)):
            if held > lacking and held >= looked_up * it.n_words:
                break
            held += it.places[w].bit_count()
            pairs.append((vocabulary[w], i))
        needed.append(max(held - lacking, 1))
        span.append(-(-3 * it.n_words // (2 * BLOCK)) + 1)
    word, item = np.array(sorted(pairs)).T
    number = np.bincount(word, minlength=len(vocabulary))
    return RareWords(np.cumsum(number) - number, number, item, np.array(needed), np.array(span))


def stretches(c: Chunk, rare: RareWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item, first block and end of every stretch of a document with enough of the item's rare words."""
    number = rare.number[c.column]
    entry = np.repeat(rare.first[c.column] - np.cumsum(number) + number, number) + np.arange(number.sum())
    key = np.sort(rare.items[entry] * c.n_blocks + np.repeat(c.block, number))
    at = np.flatnonzero(np.diff(key, prepend=-1))
    item, block = np.divmod(key[at], c.n_blocks)
    ends = np.r_[c.first_block[1:], c.n_blocks]
    end = np.minimum(block + rare.span[item], ends[np.searchsorted(c.first_block, block, side="right") - 1])
    last = at + rare.needed[item] - 1
    enough = (last < len(key)) & (key[np.minimum(last, len(key) - 1)] < item * c.n_blocks + end)
    return item[enough], block[enough], end[enough]


def _search(documents: DataFrame, n_numbers: int, items: list[Item], rank: int, least_cosine: float,
            least_common: float, least_answer: float, least_rest: float, most_common_share: float,
            id_type: str) -> DataFrame:
    vocabulary = {w: i for i, w in enumerate(sorted({w for it in items for w in it.places}))}
    column_of = np.full(n_numbers + 1, -1)
    column_of[list(vocabulary)] = np.arange(len(vocabulary))
    idf, share = word_weights(documents, column_of, len(vocabulary))
    lookup = rare_words(items, vocabulary, share, least_common)
    # Words found everywhere say nothing of a passage; an item with few others keeps all of its own.
    rare = share <= most_common_share
    for it in items:
        own = [vocabulary[w] for w in it.places]
        if rare[own].sum() < 3:
            rare[own] = True
    kept = np.flatnonzero(rare)
    latent_row = np.full(len(vocabulary) + 1, -1)
    latent_row[kept] = np.arange(len(kept))
    telling_of = latent_row[column_of]
    basis = latent_basis(documents, telling_of, idf[kept], rank)
    to_latent = (idf[kept][:, None] * basis).astype(np.float32)
    targets = np.stack([sum((to_latent[telling_of[w]] * bits.bit_count() for w, bits in it.places.items()
                             if telling_of[w] >= 0), np.zeros(basis.shape[1], np.float32)) for it in items])
    targets /= np.maximum(np.linalg.norm(targets, axis=1, keepdims=True), 1e-9)
    shared = SparkContext.getOrCreate().broadcast((column_of, latent_row, to_latent, targets, lookup, items))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, row_of, latent, wanted, rare_of, own_items = shared.value
        for batch in batches:
            found: dict[tuple[int, int], tuple[float, float]] = {}
            for c in chunks(batch["words"], columns):
                row = row_of[c.column]
                z = _sum_by(c.block[row >= 0], latent[row[row >= 0]], c.n_blocks + 4)
                owner = np.repeat(np.arange(len(c.rows)), np.diff(np.r_[c.first_block, c.n_blocks]))
                owner = np.r_[owner, [-1] * 4]
                sums, at = z[:c.n_blocks].copy(), np.arange(c.n_blocks)
                near: set[tuple[int, int, int, int]] = set()   # document, item, first word and end
                for step in range(1, 4):
                    sums += np.where((owner[at + step] == owner[at])[:, None], z[at + step], 0)
                    if step == 2:
                        continue
                    length = np.linalg.norm(sums, axis=1)
                    some = np.flatnonzero((length > 1e-6) & (at % ((step + 1) // 2) == 0))
                    for part in np.array_split(some, len(some) // 20_000 + 1):
                        hits = np.argwhere(sums[part] @ wanted.T >= least_cosine * length[part][:, None])
                        for b, i in zip(part[hits[:, 0]].tolist(), hits[:, 1].tolist()):
                            start, n = (b - int(c.first_block[owner[b]])) * BLOCK, own_items[i].n_words
                            near.add((int(owner[b]), i, max(0, start - n), start + 4 * BLOCK + n))
                for i, b, end in zip(*(x.tolist() for x in stretches(c, rare_of))):
                    # Common words of the item may stand before its first rare one.
                    first, n = int(c.first_block[owner[b]]), own_items[i].n_words
                    near.add((int(owner[b]), i, max(0, (b - first) * BLOCK - 3 * n // 2), (end - first) * BLOCK))
                last, words = -1, np.zeros(0, np.int32)
                for doc, i, start, end in sorted(near):
                    if doc != last:
                        last, words = doc, np.frombuffer(batch["words"].iat[c.rows[doc]], np.int32)
                    it = own_items[i]
                    common = common_words(it.places, it.n_words, words[start:end].tolist()) / it.n_words
                    key = (int(c.rows[doc]), i)
                    if common >= least_common and common > found.get(key, (0,))[0]:
                        around = words[max(0, start - it.n_answer):end + it.n_answer].tolist()
                        answer = common_words(it.answer, it.n_answer, around) / it.n_answer
                        if answer >= least_answer or it.n_rest and common_words(
                                it.rest, it.n_rest, words[start:end].tolist()) >= least_rest * it.n_rest:
                            found[key] = (common, answer)
            rows = [(batch["doc_id"].iat[r], own_items[i].item_id, *shares) for (r, i), shares in found.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "common_share", "answer_share"])

    return documents.mapInPandas(search, f"doc_id long, item_id {id_type}, common_share double, answer_share double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, rank: int = 128, least_cosine: float = 0.6,
               least_common: float = 0.6, least_answer: float = 0.5, least_rest: float = 0.9,
               most_common_share: float = 0.003, block_items: int = 5_000) -> DataFrame:
    """Documents that hold a benchmark item, word for word or retold.

    ``benchmark`` has ``item_id, text`` and may have ``answer``.  Returns a row for each document
    and item: ``doc_id, item_id, common_share`` (of the item's words, found in order) and
    ``answer_share``.  Words are compared in lower case and without marks.  Null and empty
    texts hold nothing and leak nowhere; without items the result is empty.  Repeated documents
    each get their rows.  Other columns are ignored.
    """
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    benchmark = benchmark.where(F.col("text").isNotNull())
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select("item_id", "text", answer.alias("answer")).distinct()
    blocks = -(-rows.count() // block_items)
    numbers = item_words(rows)
    documents = number_words(texts, numbers) if numbers else None
    found = None
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).sort("text", "item_id").collect()
        items = [it.numbered(numbers) for r in part if (it := make_item(r["item_id"], r["text"], r["answer"]))]
        if items:
            leaks = _search(documents, len(numbers), items, rank, least_cosine, least_common, least_answer, least_rest,
                            most_common_share, id_type)
            found = leaks if found is None else found.unionByName(leaks)
    if found is None:
        empty = f"doc_id long, item_id {id_type}, common_share double, answer_share double"
        return docs.sparkSession.createDataFrame([], empty)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents, with all their columns, in which ``find_leaks`` finds nothing."""
    leaks = find_leaks(docs, benchmark, **options).select("doc_id").where("doc_id is not null").distinct()
    return docs.join(leaks, "doc_id", "left_anti")
