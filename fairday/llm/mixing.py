"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of equal slots.  Slot i stands at the van der Corput point of i (its bits in
reverse) and belongs to the source whose stretch of the cumulative targets holds that point, so
every source comes up evenly all along the mix, at its own rate.  A source's text is shuffled,
laid end to end and cut into blocks of one slot's length.  The source's r-th slot takes its r-th
block, starting over after the last one.

Running totals are taken in two steps, over chunks of bounded size and then over the chunks'
sums, so a source that holds a third of all text is not gathered in one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import shared_root

WORD = r"[^\x20\x09-\x0D]+"
CHUNK = 4096
#: Bits are reversed by swapping neighbours, then pairs, and so on.
_SWAPS = ((1, 0x5555555555555555), (2, 0x3333333333333333), (4, 0x0F0F0F0F0F0F0F0F),
          (8, 0x00FF00FF00FF00FF), (16, 0x0000FFFF0000FFFF), (32, 0x00000000FFFFFFFF))


def reversed_bits(i: Column, bits: int) -> Column:
    for by, mask in _SWAPS:
        i = F.shiftrightunsigned(i, by).bitwiseAND(F.lit(mask)).bitwiseOR(
            F.shiftleft(i.bitwiseAND(F.lit(mask)), by))
    return F.shiftrightunsigned(i, 64 - bits)


def total_before(rows: DataFrame, group: str, chunk: str, order: list[str], value: Column, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows before this one in its group.

    Rows are ordered by ``chunk``, then by ``order``.
    """
    rows = rows.withColumn("_v", value.cast("long"))
    sums = rows.groupBy(group, chunk).agg(F.sum("_v").alias("_sum"))
    before = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(group, chunk, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = rows.withColumn("_inside", F.coalesce(F.sum("_v").over(inside), F.lit(0)))
    return (inner.join(sums, [group, chunk]).withColumn(out, F.col("_before") + F.col("_inside"))
            .drop("_v", "_inside", "_before"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source, place, n, source_size, target`` of every source.

    Sources in code point order (null last) take the weights in turn.  They share ``share`` times
    all words by weight; a target stops at ``most`` times its source's size, and what is over
    is shared again by weight.  So each target is the smaller of its cap and weight times one
    level, which is found at the last source, by cap over weight, that reaches its cap.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("place", turn).withColumns({
        "_w": F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights)),
        "_cap": F.col("source_size") * F.lit(float(most))})
    everything = Window.partitionBy()
    by_level = Window.orderBy(F.col("_cap") / F.col("_w"), "place").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = ((total - F.coalesce(F.sum("_cap").over(by_level), F.lit(0.0)))
             / (F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(by_level), F.lit(0.0))))
    sources = sources.withColumn("_level", level)
    free = F.max(F.when(F.col("_level") * F.col("_w") <= F.col("_cap"), F.col("_level"))).over(everything)
    target = F.least(F.col("_cap"), F.coalesce(free * F.col("_w"), F.col("_cap")))
    return sources.select("source", "place", "n", "source_size", target.alias("target"))


class Mix(NamedTuple):
    documents: DataFrame
    schedule: DataFrame
    pieces: DataFrame


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        slot_words: int = 128, seed: int = 7) -> Mix:
    """The mix as documents, as a schedule and as the pieces of documents that make up its blocks.

    The first table has a row for each document: ``doc_id, size`` (its words), ``source_size,
    target`` (its source's) and ``taken``, the words that the mix takes from it, repeats counted.
    The second is the schedule: ``slot, place`` (the source's), ``block`` and ``n_words``.
    The third has the blocks' pieces: ``doc_id, source, size, start`` (words of the source before the
    document), ``place, block, at`` (words of the block before the piece), ``offset`` (words of the
    document before it) and ``words``.

    A source's taken words are within about one slot of its target.  ``slot_words`` is the
    slot's greatest length.  A null text has no words.  Rows without a source form one.  Rows
    that repeat an id are separate documents and share ``taken`` only in that it is the same for
    rows equal in id, source and size.  Other columns are ignored.
    """
    shared_root(docs.sparkSession)
    sizes = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                        .cast("long").alias("size")).checkpoint()
    sources = source_targets(sizes, weights, share, most).checkpoint()
    total = sources.agg(F.sum("target")).first()[0] or 0.0
    bits = max(1, int(-(-total // slot_words)).bit_length())
    slots, length = 1 << bits, max(total / (1 << bits), 1e-9)

    # Documents: shuffled by hash within their source, laid end to end.
    named = sources.withColumnRenamed("source", "_source")
    doc = sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "place", "size", "source_size", "target", "n", F.xxhash64(F.lit(seed), "doc_id").alias("_h"))
    doc = doc.withColumn("_chunk", F.pmod("_h", F.ceil(F.col("n") / CHUNK).cast("long")))
    laid = total_before(doc.where("size > 0"), "place", "_chunk", ["_h", "doc_id", "size"], F.col("size"), "start")
    edge = lambda b: F.ceil(b * F.lit(length))
    pieces = laid.select("doc_id", "source", "place", "size", "start", F.explode(F.sequence(
        F.floor(F.col("start") / length), F.floor((F.col("start") + F.col("size")) / length))).alias("block"))
    begin = F.greatest(F.col("start"), edge(F.col("block")))
    pieces = pieces.withColumns({
        "at": begin - edge(F.col("block")), "offset": begin - F.col("start"),
        "words": F.least(F.col("start") + F.col("size"), edge(F.col("block") + 1)) - begin}).where("words > 0")

    # Slots: each point is looked up among the sources of its cell.
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    stretch = sources.select("place", F.ceil(F.col("source_size") / length).alias("blocks"),
                             F.coalesce(F.sum("target").over(before), F.lit(0.0)).alias("_a"), "target")
    cells = min(slots, 4096)
    per_cell = slots // cells
    stretch = stretch.select("place", "blocks", F.round(F.col("_a") / length).cast("long").alias("low"),
                             F.round((F.col("_a") + F.col("target")) / length).cast("long").alias("high")).where("high > low")
    stretch = stretch.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") / per_cell), F.floor((F.col("high") - 1) / per_cell))))
    points = docs.sparkSession.range(slots).select(F.col("id").alias("slot"), reversed_bits(F.col("id"), bits).alias("_p"))
    points = points.withColumn("cell", F.floor(F.col("_p") / per_cell))
    dealt = points.join(stretch, "cell").where("_p >= low and _p < high").select(
        "slot", "place", "blocks", F.floor(F.col("slot") / CHUNK).alias("_chunk"))
    ranked = total_before(dealt, "place", "_chunk", ["slot"], F.lit(1), "rank")
    schedule = ranked.where(F.col("rank") < F.lit(most) * F.col("blocks")).select(
        "slot", "place", (F.col("rank") % F.col("blocks")).alias("block"))

    uses = schedule.groupBy("place", "block").agg(F.count("*").alias("uses"))
    taken = (pieces.join(uses, ["place", "block"]).groupBy("doc_id", "place", "size", "start")
             .agg(F.sum(F.col("words") * F.col("uses")).alias("taken"))
             .groupBy(F.col("doc_id").alias("_id"), F.col("place").alias("_place"), F.col("size").alias("_size"))
             .agg(F.max("taken").alias("taken")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("place") == F.col("_place")) & (F.col("size") == F.col("_size"))
    mixed = doc.join(taken, same, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    lengths = pieces.groupBy("place", "block").agg(F.sum("words").alias("n_words"))
    return Mix(mixed, schedule.join(lengths, ["place", "block"]).select("slot", "place", "block", "n_words"), pieces)


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` of every document; see ``mix``."""
    return mix(docs, **options).documents


def take_mix(docs: DataFrame, slot_words: int = 512, **options) -> DataFrame:
    """The texts of the mix: a row for each piece of a document in each slot that takes it.

    Pieces have all columns of ``docs``, their own part of ``text`` (white space before its words
    included), ``slot``, ``at`` (words of the slot before it) and ``n_words``.  Sorting by slot and
    ``at`` gives the mix.  A column of ``docs`` with one of these names is replaced.  Rows without an
    id are left out, as their pieces cannot be told apart.  Rows equal in id, source and size each
    give the pieces of one of them.
    """
    made = mix(docs, slot_words=slot_words, **options)
    parts = made.schedule.drop("n_words").join(made.pieces, ["place", "block"]).groupBy(
        "doc_id", "source", "size", "start").agg(
        F.collect_list(F.struct("slot", "at", "offset", F.col("words").alias("n_words"))).alias("_parts"))
    parts = parts.groupBy("doc_id", F.col("source").alias("_source"), F.col("size").alias("_size")).agg(
        F.min_by("_parts", "start").alias("_parts"))
    added = ("slot", "at", "n_words")
    named = docs.drop(*added).join(parts, "doc_id").where(F.col("source").eqNullSafe(F.col("_source")))
    # Exploding a list of one keeps Spark from splitting the text again for every piece.
    words = F.regexp_extract_all("text", F.lit(rf"([\x20\x09-\x0D]*{WORD})"))
    split = named.withColumn("_words", F.explode(F.array(words))).where(F.size("_words") == F.col("_size"))
    cut = F.transform("_parts", lambda p: F.struct(
        *[p[c].alias(c) for c in added],
        F.array_join(F.slice("_words", p["offset"].cast("int") + 1, p["n_words"].cast("int")), "").alias("_text")))
    others = [c for c in docs.columns if c not in added]
    pieces = split.select(*[c for c in others if c != "text"], F.inline(cut)).withColumnRenamed("_text", "text")
    return pieces.select(*others, *added)
