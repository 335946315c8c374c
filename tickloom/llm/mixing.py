"""Mix sources by target weight into shards of fixed-length word blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. Every output
shard samples its block count per source from a multinomial distribution. The draws are indexed
across shards and mapped to the source's block ids by a keyed permutation. Blocks are then joined to
slots on source and block id.

All randomness comes from hashing the seed and the data, so reruns and task retries give the same
result on any cluster. Running totals use a two-level scan, so no source is processed by one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.arrays import integer_divide
from tickloom.llm.corpus import WORD_PATTERN, select_keyed_texts, lookup, or_empty
from tickloom.operators.running import running_count, running_sum, scan_in_blocks
from tickloom.operators.slicing import task_count
from tickloom.workspace import materialize

SWAP_PASSES = 32
_WORD_AND_SPACE_PATTERN = WORD_PATTERN + r"[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class MixSettings:
    """Mix settings. `volume` is the mix-to-corpus size ratio; `max_epochs` caps uses per word."""

    volume: float = 1.5
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. The `origin` column wraps the source in a struct as a null-safe join key.

    `sources` holds each source's `source_size` and `target`. `slots` maps each (`shard`, `slot`)
    to a source, `block` and `epoch`, with `n_words` giving the number of leading words to use.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    slots: DataFrame
    settings: MixSettings

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `source` per input row."""
        block_size = self.settings.block_words
        segments = self._laid_out(self.sizes).withColumn(
            "block", explode_outer(self._blocks())
        )
        start = col("block") * block_size
        stop = start + coalesce("n_words", lit(0))
        overlap = least("end", stop) - greatest("offset", start)
        slots = self.slots.select("origin", "block", "n_words")
        doc_usage = (
            segments.join(slots, ["origin", "block"], "left")
            .groupBy("origin", "place", "doc_id", "size")
            .agg(F.sum(greatest(overlap, lit(0))).alias("taken"))
        )
        return doc_usage.join(lookup(self.sources), "origin").select(
            "doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def blocks(self) -> DataFrame:
        """Return the mix as `shard`, `slot`, `source`, `epoch`, `doc_ids`, `n_words` and `text`.

        Whitespace within a document is preserved, and documents are separated by a blank line.
        Only a source's last block and the block that completes its target can be partial.
        """
        block_size = self.settings.block_words

        def build_segment(block: Column) -> Column:
            start = greatest(block * block_size - col("offset"), lit(0))
            count = least((block + 1) * block_size - col("offset"), col("size")) - start
            words = F.slice("words", (start + 1).cast("int"), count.cast("int"))
            offset_in_block = col("offset") + start - block * block_size
            part = struct(
                offset_in_block.alias("at"),
                "doc_id",
                array_join(words, "").alias("text"),
            )
            return struct(block.alias("block"), part.alias("part"))

        packed_blocks = (
            self._laid_out(_with_word_counts(self.docs))
            .withColumn(
                "words", regexp_extract_all("text", lit(_WORD_AND_SPACE_PATTERN), 0)
            )
            .select("origin", inline(transform(self._blocks(), build_segment)))
            .repartition("origin", "block")
            .groupBy("origin", "block")
            .agg(sort_array(collect_list("part")).alias("parts"))
        )
        filled_slots = packed_blocks.join(
            self.slots.hint("shuffle_hash"), ["origin", "block"]
        ).withColumn(
            "parts", F.filter("parts", lambda part: part["at"] < col("n_words"))
        )
        text = array_join("parts.text", "\n\n")
        words = regexp_extract_all(text, lit(_WORD_AND_SPACE_PATTERN), 0)
        truncated_text = array_join(F.slice(words, 1, col("n_words").cast("int")), "")
        return filled_slots.select(
            "shard",
            "slot",
            "origin.source",
            "epoch",
            col("parts.doc_id").alias("doc_ids"),
            "n_words",
            when(col("n_words") < block_size, truncated_text)
            .otherwise(text)
            .alias("text"),
        )

    def _laid_out(self, docs: DataFrame) -> DataFrame:
        """Add each document's rank within its source (`place`) and its starting word `offset`."""
        sort_key = xxhash64(lit(self.settings.seed), "doc_id", "text_hash")
        ordered = scan_in_blocks(
            docs.withColumn("draw", sort_key),
            ["origin"],
            ["draw", "doc_id", "text_hash"],
            _leading_bits("draw", self.sizes.count()),
            place=running_count(),
            end=running_sum("size"),
        )
        return ordered.withColumn("offset", col("end") - col("size"))

    def _blocks(self) -> Column:
        """Return the ids of the blocks a document spans, based on its `offset` and `end`."""
        block_size = self.settings.block_words
        block_ids = sequence(
            integer_divide(col("offset"), block_size),
            integer_divide(col("end") - 1, block_size),
        )
        return when(col("size") > 0, block_ids)


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of `docs` (`doc_id`, `source`, `text`) using `weights` (`source`, `weight`).

    Each source contributes its target, rounded to a whole word. Null is treated as its own source.
    Duplicate weights are summed, and sources without a positive weight contribute nothing. Null
    and empty texts have size zero. Duplicate rows, including those with null ids, count as
    separate documents.
    """
    sizes = materialize(_with_word_counts(docs).drop("text"), "mix-sizes")
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    totals = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    totals = totals.join(source_weights.filter("weight > 0"), "origin", "left").fillna(
        0, "weight"
    )
    sources = _with_target_sizes(materialize(totals, "mix-sources"), settings)
    return MixPlan(
        docs,
        sizes,
        sources,
        _assign_blocks_to_slots(_compute_quotas(sources, settings), settings),
        settings,
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct().orderBy(col("source").asc_nulls_last())
    indexed = materialize(
        sources.withColumn("place", monotonically_increasing_id()), "mix-order"
    )
    ranked = scan_in_blocks(
        indexed, [], ["place"], shiftright("place", 20), rank=running_count()
    )
    weight_idx = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select("source", lit(list(weights))[weight_idx].alias("weight"))


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of [0, `size`) determined by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table or
    sort: each pass pairs up the indices, and a hash of each pair decides whether to swap it.
    """

    def swap_or_not(current: Column, pass_number: Column) -> Column:
        partner = pmod(shiftright(xxhash64(key, pass_number), 1) - current, size)
        should_swap = xxhash64(key, pass_number, greatest(current, partner)) < 0
        return when(should_swap, partner).otherwise(current)

    return aggregate(
        sequence(lit(1), lit(SWAP_PASSES)), index.cast("long"), swap_or_not
    )


def _source_key() -> Column:
    return struct("source").alias("origin")


def _with_word_counts(docs: DataFrame) -> DataFrame:
    word_count = regexp_count(or_empty(), lit(WORD_PATTERN)).cast("long")
    return select_keyed_texts(docs, _source_key(), word_count.alias("size"))


def _leading_bits(hash_col: str, n_rows: int) -> Column:
    """Return an order-preserving bucket id for a hash, with about sqrt(`n_rows`) rows in each."""
    return shiftright(hash_col, 63 - n_rows.bit_length() // 2)


def _with_target_sizes(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap."""
    cap = col("source_size") * float(settings.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > cap
        budget, uncapped_weight = sources.agg(
            F.sum("source_size") * settings.volume
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(28, 12)"))).cast(
                "double"
            ),
        ).first()
        if not uncapped_weight or budget / uncapped_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            )
        words_per_weight = budget / uncapped_weight


def _compute_quotas(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute the target word count, blocks per epoch and slot quota per contributing source."""
    block_size = settings.block_words
    source_size = col("source_size")
    target_words = F.round("target").cast("long")
    n_blocks = integer_divide(source_size + block_size - 1, block_size)
    quota = integer_divide(target_words, source_size) * n_blocks + integer_divide(
        target_words % source_size + block_size - 1, block_size
    )
    quota_cols = {"words": target_words, "n_blocks": n_blocks, "quota": quota}
    return (
        sources.filter(target_words > 0)
        .withColumns(quota_cols)
        .select("origin", "source_size", *quota_cols)
    )


def _assign_blocks_to_slots(quotas: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign a block to each slot. An epoch uses every block once, with the partial block last."""
    block_size = settings.block_words
    source_size = col("source_size")
    index = col("index")
    epoch = integer_divide(index, col("n_blocks"))
    rank = index % col("n_blocks")
    # Add `n_full` and `key` as columns so they are computed per slot, not per permutation pass.
    seed = lit(settings.seed)
    precomputed_cols = {
        "n_full": integer_divide(source_size, block_size),
        "key": xxhash64(seed, "origin", epoch),
    }
    n_full, key = map(col, precomputed_cols)
    block = when(rank < n_full, permute(rank, n_full, key)).otherwise(rank)
    remaining_words = (
        least(source_size, col("words") - epoch * source_size) - rank * block_size
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(key, index), "origin", index
    )
    return (
        _assign_sources_to_slots(quotas, settings)
        # A few count rows explode into many slots, so Spark's size estimate gives too few tasks.
        .repartition(task_count(quotas.sparkSession), "shard")
        .join(lookup(quotas), "origin")
        .withColumns(precomputed_cols)
        .select(
            "shard",
            (row_number().over(shard_window) - 1).alias("slot"),
            "origin",
            epoch.alias("epoch"),
            block.alias("block"),
            least(remaining_words, lit(block_size)).alias("n_words"),
        )
    )


def _assign_sources_to_slots(quotas: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per slot with its `shard`, source and `index` among that source's slots.

    Sampling can leave a source over or under its quota. Excess draws are dropped and any shortfall
    is filled in extra trailing shards, so targets are met exactly and the cap is never exceeded.
    """
    n_sources, n_slots = quotas.agg(
        F.count("*"), coalesce(F.sum("quota"), lit(0))
    ).first()
    n_shards = -(-n_slots // settings.shard_blocks)
    counts = materialize(
        _sample_multinomial_counts(quotas, n_sources, n_slots, settings), "mix-counts"
    )
    shard_bucket = shiftright("shard", n_shards.bit_length() // 2)
    running_totals = scan_in_blocks(
        counts, ["origin"], ["shard"], shard_bucket, end=running_sum("count")
    )
    indexes = sequence(col("end") - col("count"), col("end") - 1)
    sampled_slots = running_totals.withColumn("index", explode(indexes)).filter(
        col("index") < col("quota")
    )

    totals = counts.groupBy("origin").agg(F.sum("count").alias("drawn"))
    under_quota = (
        quotas.join(totals, "origin", "left").fillna(0, "drawn").filter("drawn < quota")
    )
    n_missing = under_quota.agg(F.sum(col("quota") - col("drawn"))).first()[0] or 0
    n_extra_shards = lit(n_missing // settings.shard_blocks + 1)
    extra_slots = under_quota.withColumn(
        "index", explode(sequence("drawn", col("quota") - 1))
    )
    shard = n_shards + pmod(xxhash64("origin", "index"), n_extra_shards)
    return sampled_slots.select("shard", "origin", "index").union(
        extra_slots.select(shard, "origin", "index")
    )


def _sample_multinomial_counts(
    quotas: DataFrame, n_sources: int, n_slots: int, settings: MixSettings
) -> DataFrame:
    """Sample a source independently for each slot and count the draws per shard and source.

    Each source covers an integer range as long as its quota. Ranges and sampled values are grouped
    into equal-width bins, which makes the range lookup an equi-join for any number of sources.
    """
    ranges = scan_in_blocks(
        quotas.withColumn("draw", xxhash64("origin")),
        [],
        ["draw", "origin"],
        _leading_bits("draw", n_sources),
        stop=running_sum("quota"),
    ).withColumn("start", col("stop") - col("quota"))
    bin_size = n_slots // max(n_sources, 1) + 1
    bins = sequence(
        integer_divide(col("start"), bin_size),
        integer_divide(col("stop") - 1, bin_size),
    )
    binned_ranges = ranges.select(
        "origin", "quota", "start", "stop", explode(bins).alias("cell")
    )

    sampled_value = pmod(xxhash64(lit(settings.seed), "id"), lit(max(n_slots, 1)))
    draws = quotas.sparkSession.range(n_slots).select(
        integer_divide(col("id"), settings.shard_blocks).alias("shard"),
        sampled_value.alias("ticket"),
        integer_divide(sampled_value, bin_size).alias("cell"),
    )
    candidates = draws.join(lookup(materialize(binned_ranges, "mix-grid")), "cell")
    matched = candidates.filter("start <= ticket AND ticket < stop")
    return matched.groupBy("shard", "origin", "quota").count()
