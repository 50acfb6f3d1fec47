"""Mix sources of documents to target weights.

The documents of a source are laid end to end and cut into blocks of a fixed number of words.
The mix is a sequence of output shards, each with a fixed number of block slots.  For every shard
the number of slots per source is a multinomial draw; a closing shard evens out what the draws
left over, so every source ends up with exactly the words it is due.  The slots of a source walk
through pseudorandom permutations of its block indexes, one permutation per pass, and are joined
with the blocks by index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.workspace import Workspace

WORD = r"[^\x20\x09-\x0D]+"
CELL_ROWS = 5000
ROUNDS = 12


@dataclass(frozen=True)
class MixSettings:
    """How to mix: weights dealt to the sources in turn, most repeats of a source, sizes in words."""
    weights: tuple[float, ...] = (5, 2, 1)
    max_repeats: int = 3
    block_words: int = 512
    shard_slots: int = 4096
    seed: int = 17


@dataclass(frozen=True)
class Mix:
    """sources: one row per source with its target; lines: one row per document with its place in
    its source; slots: the blocks of every output shard in order; pieces: the stretch of words
    that each slot takes from each document."""
    sources: DataFrame
    lines: DataFrame
    slots: DataFrame
    pieces: DataFrame


def source_targets(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Words due to each source: all words shared by weight, no source above its repeat limit.

    ``sizes`` has source and size.  Sources take the weights in turn in code-point order, null
    last.  A source is held at its limit when the level that fills it is within the total; the
    others share the rest by weight.  Works on one row per source.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")
    sources = sizes.groupBy(key, "source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").isNull(), "source")
    weights = F.array(*[F.lit(float(w)) for w in settings.weights])
    everything = Window.partitionBy()
    fill = Window.orderBy("fill_level", "source_key").rowsBetween(Window.unboundedPreceding, 0)
    s = (sources.withColumn("weight", F.element_at(
            weights, F.pmod(F.row_number().over(order) - 1, F.lit(len(settings.weights))) + 1))
         .withColumn("limit", F.col("source_size") * float(settings.max_repeats))
         .withColumn("fill_level", F.col("limit") / F.col("weight"))
         .withColumn("total", F.sum("source_size").over(everything).cast("double"))
         .withColumn("open_weight", F.sum("weight").over(everything) - F.sum("weight").over(fill))
         .withColumn("held", F.sum("limit").over(fill) + F.col("fill_level") * F.col("open_weight")
                     <= F.col("total")))
    rest = F.col("total") - F.sum(F.when(F.col("held"), F.col("limit")).otherwise(0.0)).over(everything)
    shared = F.sum(F.when(F.col("held"), 0.0).otherwise(F.col("weight"))).over(everything)
    share = F.when(shared > 0, rest / shared * F.col("weight")).otherwise(0.0)
    return s.withColumn("target", F.when(F.col("held"), F.col("limit")).otherwise(F.least(share, "limit"))).select(
        "source_key", "source", "source_size", "target")


def _slot_counts(sources: DataFrame, block: int) -> DataFrame:
    """Per source: whole blocks, words of the short last block, and the slots that fill its target."""
    size, due = F.col("source_size"), F.col("due")
    blocks = F.expr(f"source_size div {block}") + F.when(size % block > 0, 1).otherwise(0)
    return (sources.filter("source_size > 0").withColumn("due", F.round("target").cast("long"))
            .withColumn("whole_blocks", F.expr(f"source_size div {block}"))
            .withColumn("blocks", blocks.cast("long"))
            .withColumn("passes", F.expr("due div source_size"))
            .withColumn("last_words", due % size)
            .withColumn("slots", F.col("passes") * F.col("blocks") + F.expr(f"(last_words + {block - 1}) div {block}"))
            .filter("slots > 0"))


def _permuted(index: Column, size: Column, *keys: Column) -> Column:
    """Pseudorandom permutation of 0..size-1 (swap-or-not shuffle), chosen by ``keys``."""
    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *keys), size) - x, size)
        coin = F.xxhash64(turn, F.greatest(x, partner), *keys).bitwiseAND(F.lit(1)) == 1
        return F.when(coin, partner).otherwise(x)

    turns = F.array(*[F.lit(i).cast("long") for i in range(ROUNDS)])
    return F.aggregate(turns, index, swap)


def _draw_slots(counts: DataFrame, work: Workspace, settings: MixSettings) -> DataFrame:
    """Shard, source and running number of every slot.

    Each slot of a shard draws its source by the sources' shares, which makes the counts of a shard
    multinomial.  Draws beyond what a source is due are void; the closing shard holds the rest.
    """
    spark, seed = work.spark, F.lit(settings.seed)
    total = counts.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    bounds = counts.withColumn("upto", F.sum("slots").over(Window.orderBy("source_key")))
    table = bounds.agg(F.sort_array(F.collect_list(F.struct("upto", "source_key"))).alias("table")).scalar()
    number = F.col("id")
    drawn = (spark.range(total).withColumn("shard", F.expr(f"id div {settings.shard_slots}"))
             .withColumn("draw", F.pmod(F.xxhash64(seed, number), F.lit(max(total, 1))))
             .withColumn("table", table)
             .select("shard", F.expr("element_at(filter(table, s -> s.upto > draw), 1).source_key")
                     .alias("source_key")))
    per_shard = drawn.groupBy("source_key", "shard").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source_key").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = work.save(per_shard.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))), "draws")
    closing = (counts.join(starts.groupBy("source_key").agg(F.sum("n").alias("n")), "source_key", "left")
               .withColumn("first", F.coalesce("n", F.lit(0)))
               .select("source_key", F.lit(total // settings.shard_slots + 1).alias("shard"), "first",
                       (F.col("slots") - F.col("first")).alias("n")).filter("n > 0"))
    shares = starts.join(counts.select("source_key", "slots"), "source_key").select(
        "source_key", "shard", "first", F.least("n", F.col("slots") - F.col("first")).alias("n")).filter("n > 0")
    return (shares.unionByName(closing)
            .select("shard", "source_key", F.explode(F.expr("sequence(first, first + n - 1)")).alias("number")))


def mix_sources(docs: DataFrame, settings: MixSettings = MixSettings()) -> Mix:
    """Plan the mix of ``docs`` (doc_id, text, source).

    The size of a document is its number of words; a null or empty text has none and is never taken.
    A null source is a source of its own.  Repeated rows are measured and placed each on its own.
    No words at all give an empty mix.  Other columns are not read.  The same rows and settings give
    the same mix.
    """
    work, block = Workspace(docs.sparkSession, "mixing"), settings.block_words
    sized = work.save(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = work.save(source_targets(sized, settings), "sources")

    # Place documents in two steps, so that no task has to order a whole source.
    cells = sized.count() // CELL_ROWS + 1
    placed = (sized.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
              .withColumn("cell", F.pmod(F.xxhash64(F.lit(settings.seed), "doc_id"), F.lit(cells))))
    in_order = Window.partitionBy("source_key").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cell_starts = (placed.groupBy("source_key", "cell").agg(F.sum("size").alias("n"))
                   .withColumn("cell_start", F.coalesce(F.sum("n").over(in_order), F.lit(0))).drop("n"))
    in_cell = Window.partitionBy("source_key", "cell").orderBy("doc_id", "size")
    lines = work.save(
        placed.withColumn("start", F.sum("size").over(in_cell.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("place", F.row_number().over(in_cell))
        .join(cell_starts, ["source_key", "cell"])
        .withColumn("start", F.col("start") + F.col("cell_start")).drop("cell_start"), "lines")

    counts = _slot_counts(sources, block)
    number, whole = F.col("number"), F.col("whole_blocks")
    slots = (_draw_slots(counts, work, settings).join(F.broadcast(counts), "source_key")
             .withColumn("pass", F.expr("number div blocks"))
             .withColumn("turn", number % F.col("blocks"))
             .withColumn("block", F.when(F.col("turn") < whole, _permuted(
                 F.col("turn"), whole, F.lit(settings.seed), F.col("source_key"), F.col("pass")))
                 .otherwise(F.col("turn")))
             .withColumn("words", F.when(number == F.col("slots") - 1,
                                         F.coalesce(F.nullif(F.col("last_words") - F.col("turn") * block, F.lit(0)),
                                                    F.lit(block))).otherwise(F.lit(block)))
             .withColumn("words", F.when(F.col("last_words") == 0, F.lit(block)).otherwise(F.col("words")))
             .select("shard", "source_key", "number", "pass", "block", "words"))
    slots = work.save(slots, "slots")

    stretches = (lines.filter("size > 0")
                 .withColumn("block", F.explode(F.expr(f"sequence(start div {block}, (start + size - 1) div {block})"))))
    base = F.col("block") * block
    pieces = (stretches.join(slots, ["source_key", "block"])
              .withColumn("from_word", F.greatest(base - F.col("start"), F.lit(0)))
              .withColumn("to_word", F.least(base + F.col("words") - F.col("start"), F.col("size")))
              .filter("to_word > from_word")
              .select("source_key", "cell", "place", "doc_id", "size", "shard", "number", "pass", "from_word", "to_word"))
    return Mix(sources, lines, slots, pieces)


def words_taken(mix: Mix) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words the mix takes."""
    row = ["source_key", "cell", "place"]
    taken = mix.pieces.groupBy(*row).agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return (mix.lines.join(taken, row, "left").join(F.broadcast(mix.sources.drop("source")), "source_key")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"))


def mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """The texts of the mix: a row with all columns of ``docs`` for each document and pass.

    A pass that takes a whole document keeps its text as it is; one that takes some blocks keeps
    their words and the white space behind them.  Rows that repeat a doc_id share what any of them
    takes.  Columns keep their values whatever their names.
    """
    stretch = F.struct("from_word", "to_word")
    taken = (mix.pieces.groupBy("doc_id", "pass").agg(
                 F.sort_array(F.collect_set(stretch)).alias("stretches"), F.max("size").alias("size"),
                 F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
             .withColumnRenamed("doc_id", "mixed_id"))
    words = F.expr(r"regexp_extract_all(doc.text, '[^\\x20\\x09-\\x0D]+[\\x20\\x09-\\x0D]*', 0)")
    cut = F.expr("concat_ws('', flatten(transform(stretches, s -> slice(words, int(s.from_word) + 1, "
                 "int(s.to_word - s.from_word)))))")
    text = F.when(F.col("taken") >= F.col("size"), F.col("doc.text")).otherwise(cut)
    columns = [text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]
    return (docs.select(F.struct("*").alias("doc")).join(taken, F.col("doc.doc_id").eqNullSafe(F.col("mixed_id")))
            .withColumn("words", F.when(F.col("taken") < F.col("size"), words)).select(*columns))
