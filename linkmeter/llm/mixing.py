"""Mix sources to target weights using fixed-length blocks distributed across output shards.

Each source's documents are concatenated and split into blocks. Every shard samples how many blocks
it takes from each source, and a source's blocks are consumed in a pseudorandom order that is reshuffled
each epoch. Planning uses only DataFrame operations on document sizes; text is joined in on demand.
The block number is part of the join key, so a large source does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkmeter.functions.columns import ColumnOrName, or_zero
from linkmeter.llm.frames import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    row_key,
    lookup_rows,
    sanitize_text,
    temp_column_name,
    word_count,
)
from linkmeter.operators.skew import join_lookup, with_preceding_aggregate
from linkmeter.scratch import materialize, materialize_with_count

_SHUFFLE_STEPS = 32
_TICKETS_PER_ROW = 2**14

Weights = Mapping[str | None, float] | Sequence[float]


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Map an index through a pseudorandom permutation of 0 to ``size`` - 1 without materializing it.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, CRYPTO 2012), which works for any size:
    each step pairs up the indexes, and one pseudorandom bit per pair decides whether they swap.
    """

    def swap_or_not(current: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, step), size) - current, size)
        return F.when(
            F.xxhash64(seed, step, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_STEPS)), index.cast("long"), swap_or_not
    )


def _source_weight(weights: Weights) -> Column:
    name = F.col("source.name")
    if isinstance(weights, Mapping):
        return F.coalesce(
            *(
                F.when(name.eqNullSafe(key), float(value))
                for key, value in weights.items()
            ),
            F.lit(0.0),
        )
    source_index = F.row_number().over(Window.orderBy(name.asc_nulls_last())) - 1
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def _allocate_targets(
    sources: DataFrame, weights: Weights, total_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap. One row per source.

    Targets are ``min(level * weight, cap)`` (water-filling). Assuming that only the k sources with the lowest
    cap-to-weight ratio are saturated gives a lower bound on the level, which is exact for the correct k.
    """
    weight = F.col("weight")
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * float(max_epochs)
    ).otherwise(0.0)
    saturation_window = Window.orderBy(F.try_divide(cap, weight), "source")
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = F.sum("source_size").over(full_window) * total_share - or_zero(
        F.sum(cap).over(preceding_window)
    )
    remaining_weight = F.sum(weight).over(full_window) - or_zero(
        F.sum(weight).over(preceding_window)
    )
    levels = sources.withColumn("weight", _source_weight(weights)).withColumn(
        "level", F.try_divide(remaining_words, remaining_weight)
    )
    target = F.least(or_zero(F.max("level").over(full_window)) * weight, cap)
    return levels.select("source", "source_size", target.alias("target"))


def _compute_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota``, number of ``blocks``, required ``draws`` and draw offset ``first_ticket``."""
    size = F.greatest("source_size", F.lit(1))
    quota = F.round("target").cast("long")
    blocks = _integer_divide(size + block_words - 1, block_words)
    draws = _integer_divide(quota, size) * blocks + _integer_divide(
        quota % size + block_words - 1, block_words
    )
    preceding_window = Window.orderBy("source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    quotas = targets.withColumns({"quota": quota, "blocks": blocks, "draws": draws})
    return quotas.withColumn(
        "first_ticket", or_zero(F.sum("draws").over(preceding_window))
    )


def _sample_shard_slots(
    sources: DataFrame, n_slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample the ``slots`` assigned to each source in each ``shard``.

    Slots sample without replacement from all required block draws. The counts per shard are therefore
    multinomial conditional on their totals, and small sources meet their targets as exactly as large ones.
    """
    first = F.col("first_ticket")
    last = F.col("first_ticket") + F.col("draws") - 1
    draw_ranges = sources.filter("draws > 0").select(
        "source",
        last.alias("last"),
        F.explode(F.sequence(first, last, F.lit(_TICKETS_PER_ROW))).alias("first"),
    )
    draw_ids = F.sequence(
        "first", F.least("last", F.col("first") + _TICKETS_PER_ROW - 1)
    )
    permuted_draws = (
        draw_ranges.repartition(
            sources.sparkSession.sparkContext.defaultParallelism, "first"
        )
        .select("source", F.explode(draw_ids).alias("ticket"))
        .select(
            "source",
            permute_index(F.col("ticket"), F.lit(max(n_slots, 1)), F.lit(seed)).alias(
                "place"
            ),
        )
    )
    slots = F.sort_array(F.collect_list(F.col("place") % shard_blocks)).alias("slots")
    return permuted_draws.groupBy(
        "source", _integer_divide(F.col("place"), shard_blocks).alias("shard")
    ).agg(slots)


def _assign_blocks_to_slots(
    shards: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign each slot a ``block``, an ``epoch`` and the number of ``words`` to take from the block.

    A source's partial final block stays last in every epoch, and only its very last draw is truncated.
    """
    shard_offsets = with_preceding_aggregate(
        shards, ["source"], ["shard"], F.sum, F.size("slots"), "drawn_before"
    )
    slots = shard_offsets.select(
        "source", "shard", "drawn_before", F.posexplode("slots").alias("nth", "slot")
    )
    size = F.col("source_size")
    draw_index = F.col("drawn_before") + F.col("nth")
    slots = join_lookup(slots, sources, ["source"], "shard").withColumns(
        {
            "epoch": _integer_divide(draw_index, F.col("blocks")),
            "turn": draw_index % F.col("blocks"),
            "full": _integer_divide(size, block_words),
        }
    )
    epoch_step = F.col("turn")
    epoch = F.col("epoch")
    n_full_blocks = F.col("full")
    block = F.when(
        epoch_step < n_full_blocks,
        permute_index(epoch_step, n_full_blocks, F.col("seed")),
    ).otherwise(epoch_step)
    words = F.least(
        F.lit(block_words),
        F.least(size, F.col("quota") - epoch * size) - epoch_step * block_words,
    )
    seeded = slots.withColumn("seed", F.xxhash64("source", "epoch", F.lit(seed)))
    return seeded.select(
        "shard", "slot", "source", "epoch", block.alias("block"), words.alias("words")
    )


def _join_blocks(slots: DataFrame, packed: DataFrame, block_words: int) -> DataFrame:
    offset = F.col("offset")
    end = F.col("offset") + F.col("size")
    blocks = F.explode(
        F.sequence(
            _integer_divide(offset, block_words), _integer_divide(end - 1, block_words)
        )
    )
    block_start = F.col("block") * block_words
    overlap_start = F.greatest(offset, block_start)
    overlap_end = F.least(end, block_start + F.col("words"))
    joined = slots.join(
        packed.filter("size > 0").withColumn("block", blocks), ["source", "block"]
    ).filter(overlap_start < overlap_end)
    return joined.select(
        "shard",
        "slot",
        (overlap_start - block_start).alias("position"),
        F.col("source.name").alias("source"),
        "epoch",
        "row",
        "key",
        "size",
        (overlap_start - offset).alias("first_word"),
        (overlap_end - overlap_start).alias("words"),
    )


def _passage_texts(text: Column, passages: ColumnOrName) -> Column:
    """Extract each passage's text. Words keep trailing whitespace, so concatenating passages restores the text."""
    words = F.regexp_extract_all(
        text, F.lit(rf"\G{WHITESPACE_PATTERN}*{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )

    def slice_passages(words: Column) -> Column:
        return F.transform(
            passages,
            lambda passage: F.array_join(
                F.slice(
                    words,
                    (passage["first_word"] + 1).cast("int"),
                    passage["words"].cast("int"),
                ),
                "",
            ),
        )

    return F.transform(F.array(words), slice_passages)[0]


@dataclass(frozen=True)
class MixPlan:
    """The word counts and offsets that define a mix, with methods to fetch its text.

    ``usage`` has one row per input row: ``id``, ``source``, ``size``, ``source_size``, ``target`` and the number
    of words ``taken``, including repeats. ``passages`` maps word ranges of input rows to shards and slots.
    """

    usage: DataFrame
    passages: DataFrame
    _docs: DataFrame
    _key: Column
    _text_col: str

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, with its text limited to the sampled words."""
        passages_col = temp_column_name()
        is_complete_col = temp_column_name()
        doc_passages = self.passages.groupBy("row", "key", "epoch").agg(
            F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias(
                passages_col
            ),
            (F.sum("words") == F.max("size")).alias(is_complete_col),
        )
        sampled_text = F.array_join(
            _passage_texts(sanitize_text(self._text_col), passages_col), ""
        )
        rows = lookup_rows(
            self._docs,
            self._key,
            doc_passages.select("key", passages_col, is_complete_col),
        )
        return rows.withColumn(
            self._text_col,
            F.when(F.col(is_complete_col), F.col(self._text_col)).otherwise(
                sampled_text
            ),
        ).drop(passages_col, is_complete_col)

    def blocks(self) -> DataFrame:
        """Return one row per ``shard`` and ``slot`` with ``source``, ``words`` and ``passages`` (``id``, ``text``)."""
        placement = F.struct(
            "shard", "slot", "source", "position", "first_word", "words"
        )
        doc_passages = self.passages.groupBy("row", "key").agg(
            F.collect_list(placement).alias("place")
        )
        texts = self._docs.select(
            self._key.alias("key"), sanitize_text(self._text_col).alias("text")
        ).dropDuplicates(["key"])
        passage_rows = texts.join(doc_passages, "key").withColumn(
            "text", _passage_texts(F.col("text"), "place")
        )
        passage_rows = passage_rows.select(
            "key.id", F.inline(F.arrays_zip("place", "text"))
        ).select("id", "text", "place.*")
        sorted_passages = F.sort_array(
            F.collect_list(F.struct("position", "id", "text"))
        )
        passages = F.transform(
            sorted_passages, lambda passage: passage.dropFields("position")
        )
        return passage_rows.groupBy("shard", "slot", "source").agg(
            F.sum("words").alias("words"), passages.alias("passages")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    total_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the corpus word count, using each word at most ``max_epochs`` times.

    ``weights`` is either a mapping from source to weight, which excludes unlisted sources, or a list assigned
    round-robin to sources sorted by code point, nulls last. Each source meets its target to the nearest word.
    The mix is deterministic for the given rows and seed, regardless of row order or partitioning.

    Null is treated as a regular source. Null or empty text has size 0 and is never sampled. Duplicate rows
    are packed as separate documents.
    """
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("give at least one weight, and none below zero")
    text = sanitize_text(text_col)
    key = row_key(id_col, source_col, text)
    doc_sizes = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            key.alias("key"),
            F.struct(F.col(source_col).cast("string").alias("name")).alias("source"),
            word_count(text).alias("size"),
        )
    )
    targets = _allocate_targets(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        total_share,
        max_epochs,
    )
    sources, n_slots = materialize_with_count(
        _compute_quotas(targets, block_words), F.col("draws")
    )

    packing_order = [F.xxhash64("key", F.lit(seed)), "key", "row"]
    packed = with_preceding_aggregate(
        doc_sizes, ["source"], packing_order, F.sum, "size", "offset"
    )
    slots = _assign_blocks_to_slots(
        _sample_shard_slots(sources, n_slots, shard_blocks, seed),
        sources,
        block_words,
        seed,
    )
    passages = _join_blocks(slots, packed, block_words)

    sampled_counts = passages.groupBy("row").agg(F.sum("words").alias("taken"))
    usage = join_lookup(
        doc_sizes.join(sampled_counts, "row", "left"), sources, ["source"], "row"
    ).select(
        "key.id",
        F.col("source.name").alias("source"),
        "size",
        "source_size",
        "target",
        or_zero("taken").alias("taken"),
    )
    return MixPlan(usage, passages, docs, key, text_col)
