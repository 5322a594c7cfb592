"""Mix sources according to target weights, using only DataFrame functions.

1. The words of each source are concatenated and split into fixed-length blocks.
2. Each output shard samples how many of its slots go to each source. The draw is multinomial,
   conditioned on the source totals, so shards vary randomly but the overall mix meets its targets.
3. Each source's slots are numbered across shards and mapped to block indices by a pseudorandom
   permutation that changes every epoch. Within an epoch, blocks are sampled without replacement.
4. Slots are joined to blocks on the block index.

Only ids and counts are shuffled until ``apply_mix``. No step collects a whole source in one task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.operators.ordering import with_preceding_sum
from corkboard.workspace import materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SHUFFLE_ROUNDS = 32
_SLICES = 1024


@dataclass(frozen=True)
class MixPlan:
    """The document spans sampled for a mix and their positions in the output.

    ``documents`` has one (doc_id, source, size, source_size, target) row per document. ``pieces``
    has one (shard, slot, offset, epoch, doc_id, first_word, n_words) row per document span assigned
    to a shard slot, where ``offset`` is the span's word offset within its block.
    """

    documents: DataFrame
    pieces: DataFrame

    def taken_per_document(self) -> DataFrame:
        """Return ``documents`` with a ``taken`` count of sampled words, including repeats."""
        word_counts = self.pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(word_counts, "doc_id", "left").fillna({"taken": 0})


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the total word count, split across sources by weight.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    assigned cyclically to the sources in code point order. Each target is capped at ``max_epochs``
    times the source's size, and the excess is redistributed. Each source meets its target to within
    one word, so its final block may be partial, as may the last block of each epoch. The result is
    deterministic for a given seed, regardless of partitioning.

    A null source is treated as its own source and sorts last. A null or empty text has size 0 and
    is never sampled; a long text spans multiple blocks. Rows are deduplicated by ``doc_id``, rows
    with a null ``doc_id`` are dropped, other columns are ignored, and empty input returns an empty
    mix.
    """
    if min(block_words, shard_blocks) < 1 or min(total_share, max_epochs) < 0:
        raise ValueError(
            "blocks and shards cannot be empty, nor shares and epochs negative"
        )
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(f"[^{_WHITESPACE_CHARS}]+")), F.lit(0)
    ).cast("long")
    doc_sizes = materialize(
        docs.select(
            "doc_id", F.struct(word_count.alias("size"), "source").alias("facts")
        )
        .dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.max("facts").alias("facts"))
        .select("doc_id", "facts.*")
    )
    targets = _compute_source_targets(doc_sizes, weights, total_share, max_epochs)
    sources = materialize(_with_draws(targets, block_words))
    renamed_sources = sources.withColumnRenamed("source", "name")
    documents = doc_sizes.join(
        renamed_sources, F.col("source").eqNullSafe(F.col("name"))
    )

    blocks = _pack_blocks(documents, block_words, seed)
    shard_counts = _sample_shard_counts(sources, shard_blocks, seed)
    slots = _assign_blocks_to_slots(shard_counts, sources, block_words, seed)
    # Force a sort-merge join: Spark badly underestimates the exploded slots and may broadcast them.
    pieces = materialize(
        slots.join(blocks.hint("merge"), ["source_no", "block"])
        .withColumn("n_words", F.least("n_words", F.col("wanted") - F.col("offset")))
        .filter(F.col("n_words") > 0)
    )
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        pieces.select(
            "shard", "slot", "offset", "epoch", "doc_id", "first_word", "n_words"
        ),
    )


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Apply a mix plan to ``docs``, returning a row for each epoch in which a document is sampled.

    A fully sampled document keeps its text. A partially sampled one keeps only the sampled words
    and their trailing whitespace. All other columns are preserved, and rows with the same
    ``doc_id`` are each processed the same way.
    """
    spans = F.array_sort(F.collect_list(F.struct("first_word", "n_words")))
    doc_epochs = (
        mix.pieces.join(mix.documents.select("doc_id", "size"), "doc_id")
        .groupBy("doc_id", "epoch")
        .agg(F.when(F.sum("n_words") < F.max("size"), spans).alias("stretches"))
    )
    words = F.regexp_extract_all(
        "doc.text", F.lit(f"[^{_WHITESPACE_CHARS}]+[{_WHITESPACE_CHARS}]*"), 0
    )

    def extract_sampled_text(all_words: Column) -> Column:
        def slice_span(span: Column) -> Column:
            return F.slice(all_words, span["first_word"] + 1, span["n_words"])

        return F.array_join(F.flatten(F.transform("copy.stretches", slice_span)), "")

    # Wrap the words in a single-element array so each text is split once, not once per span.
    excerpt = F.transform(F.array(words), extract_sampled_text)[0]
    text = F.when(F.col("copy.stretches").isNull(), F.col("doc.text")).otherwise(
        excerpt
    )
    docs = docs.alias("doc")
    joined = docs.join(
        doc_epochs.alias("copy"), F.col("doc.doc_id") == F.col("copy.doc_id")
    )
    return joined.select(F.struct("doc.*").withField("text", text).alias("row")).select(
        "row.*"
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``range(size)`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any size.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - position, size)
        should_swap = F.xxhash64(key, round_no, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: Mapping | Sequence,
    total_share: float,
    max_epochs: float,
) -> DataFrame:
    """Return (source, source_no, source_size, target) for each source.

    The unpartitioned windows only process one row per source.
    """
    if isinstance(weights, Mapping):
        values = list(weights.values())
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    else:
        values = [float(value) for value in weights]
        weight = F.lit(values)[F.col("source_no") % len(values)]
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    name_window = Window.orderBy(F.asc_nulls_last("source"))
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(name_window) - 1)
        .withColumns(
            {"weight": weight, "cap": F.col("source_size") * float(max_epochs)}
        )
    )
    # Water-filling: sources reach their caps in this order. Each row computes the words per unit of
    # weight assuming only the preceding sources are capped. The true level is the maximum of these.
    cap_window = Window.orderBy(
        F.asc_nulls_last(F.try_divide("cap", "weight")), "source_no"
    )
    preceding_window = cap_window.rowsBetween(Window.unboundedPreceding, -1)
    global_window = Window.partitionBy()
    remaining_words = F.sum("source_size").over(global_window) * float(
        total_share
    ) - F.coalesce(F.sum("cap").over(preceding_window), F.lit(0.0))
    remaining_weight = F.sum("weight").over(global_window) - F.coalesce(
        F.sum("weight").over(preceding_window), F.lit(0.0)
    )
    level = F.when(
        F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight)
    ).otherwise(0.0)
    target = F.least("cap", F.max("level").over(global_window) * F.col("weight"))
    return sources.withColumn("level", level).select(
        "source", "source_no", "source_size", target.alias("target")
    )


def _with_draws(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word quota, block count, draw count and draw offset, plus total draws."""
    size = F.greatest("source_size", F.lit(1))
    quota = F.floor("target")
    n_blocks = _div(size + block_words - 1, block_words)
    n_draws = _div(quota, size) * n_blocks + _div(
        quota % size + block_words - 1, block_words
    )
    return targets.withColumns(
        {"quota": quota, "blocks": n_blocks, "draws": n_draws}
    ).withColumns(
        {
            "first_ticket": F.sum("draws").over(Window.orderBy("source_no"))
            - F.col("draws"),
            "tickets": F.sum("draws").over(Window.partitionBy()),
        }
    )


def _pack_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return (source_no, block, offset, doc_id, first_word, n_words) per block and document."""
    doc_offsets = with_preceding_sum(
        documents.filter(F.col("size") > 0).select("source_no", "doc_id", "size"),
        "start",
        F.col("size"),
        keys=["source_no"],
        slices=[
            F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(n)), _SLICES) for n in (0, 1)
        ],
        order="doc_id",
    )
    start = F.col("start")
    end = F.col("start") + F.col("size")
    block = F.explode(F.sequence(_div(start, block_words), _div(end - 1, block_words)))
    block_start = F.col("block") * block_words
    span_start = F.greatest(start, block_start)
    return doc_offsets.withColumn("block", block).select(
        "source_no",
        "block",
        (span_start - block_start).alias("offset"),
        "doc_id",
        (span_start - start).alias("first_word"),
        (F.least(end, block_start + block_words) - span_start).alias("n_words"),
    )


def _sample_shard_counts(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Permute all draws, split them into shards, and return (shard, source_no, count) rows."""
    last_draw = F.col("draws") - 1
    chunk_starts = F.sequence(F.lit(0), last_draw, F.lit(_SLICES))
    chunk_draws = F.sequence(
        "portion", F.least(F.col("portion") + _SLICES - 1, last_draw)
    )
    position = permute_index(
        F.col("first_ticket") + F.col("ticket"), F.col("tickets"), F.lit(seed)
    )
    return (
        sources.filter(F.col("draws") > 0)
        .withColumn("portion", F.explode(chunk_starts))
        .transform(_repartition_for_explode, "source_no", "portion")
        .withColumn("ticket", F.explode(chunk_draws))
        .groupBy(_div(position, shard_blocks).alias("shard"), "source_no")
        .count()
    )


def _assign_blocks_to_slots(
    shard_counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return (shard, slot, source_no, epoch, block, wanted) for each slot.

    ``wanted`` is the source's remaining word quota before the slot is filled.
    """
    draw_offsets = with_preceding_sum(
        shard_counts,
        "first",
        F.col("count"),
        keys=["source_no"],
        slices=[_div(F.col("shard"), _SLICES)],
        order="shard",
    )
    draws = F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
    epoch = _div(F.col("draw"), F.col("blocks"))
    epoch_step = F.col("draw") % F.col("blocks")
    n_full_blocks = _div(F.col("source_size"), block_words)
    permuted_block = permute_index(
        epoch_step, n_full_blocks, F.xxhash64("source_no", epoch, F.lit(seed))
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("source_no", "draw", F.lit(seed))
    )
    return (
        draw_offsets.join(sources, "source_no")
        .transform(_repartition_for_explode, "shard")
        .withColumn("draw", draws)
        .select(
            "shard",
            (F.row_number().over(shard_window) - 1).alias("slot"),
            "source_no",
            epoch.alias("epoch"),
            F.when(epoch_step < n_full_blocks, permuted_block)
            .otherwise(epoch_step)
            .alias("block"),
            (
                F.col("quota") - epoch * F.col("source_size") - epoch_step * block_words
            ).alias("wanted"),
        )
    )


def _repartition_for_explode(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before an explode, using a fixed count so AQE won't coalesce small partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend.cast("long"), F.lit(divisor).cast("long"))
