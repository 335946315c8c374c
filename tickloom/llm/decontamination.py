"""Find benchmark items inside documents, by size-partitioned MinHash containment search.

A short item inside a long document has a Jaccard similarity near zero, so signatures of one fixed
length can't find it. Items are instead partitioned by their number of shingles, in powers of two,
and each partition gets its own signature length:

* An item's signature is its `k` least shingle hashes. `k` exceeds the number of shingles that the
  partition's largest item may lack at the threshold, so a contained item is never missed.
* A document probes only the partitions whose items fit into it. Its signature is its least hashes
  too, up to the greatest value in those partitions, and so grows with its size.

Pairs whose signatures agree often enough are verified on the shingles' text. Built-in functions do
all the work, and no text is shuffled while the index and the candidates fit a broadcast. A Bloom
filter of fixed size stands before the index, so a larger one is sent little more than its hits.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    log2,
    row_number,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.corpus import (
    select_keyed_texts,
    lookup,
    semi_join_docs,
    tokenize_terms,
)
from tickloom.llm.sieve import apply_bloom_filter
from tickloom.workspace import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Signature values beyond those an item may lack. A stock phrase alone then makes no candidate.
CONFIRMING_VALUES = 3


@dataclass(frozen=True)
class SizePartition:
    """Items of like size: their shingles' width, the least words to hold one, their top value."""

    width: int
    min_words: int
    ceiling: int


@dataclass(frozen=True)
class BenchmarkIndex:
    """Every item's different shingles, those that form its signature, and the partitions."""

    shingles: DataFrame
    signatures: DataFrame
    partitions: list[SizePartition]

    def widths(self) -> list[int]:
        return sorted({partition.width for partition in self.partitions}) or [1]

    def ceiling_for(self, n_words: Column) -> Column:
        """The greatest hash in the signature of a document this long; null if no item fits."""
        fitting = (when(n_words >= p.min_words, p.ceiling) for p in self.partitions)
        return array_max(array(*fitting).cast("array<long>"))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Pair `docs` (`doc_id`, `text`) with the `items` (`item_id`, `text`) that they contain.

    Containment is the share of an item's different shingles that a document holds anywhere, case
    and punctuation aside; exactly `min_containment` is enough. Returns `doc_id`, `item_id`,
    `containment`, `shared_shingles`, `item_shingles` and `text_hash`, for every such pair.

    An item shorter than a shingle must appear whole. Null and wordless texts match nothing, on
    either side. Repeated rows give one pair, and a null id is an id like any other.
    """
    index = build_benchmark_index(items, shingle_words, min_containment)
    candidates = materialize(search_candidates(docs, index), "leak-candidates")
    suspects = _tokenize_documents(semi_join_docs(docs, candidates.select("doc.*")))
    held = (
        apply_bloom_filter(
            _explode_shingles(suspects, index.widths()), index.shingles, "value"
        )
        .join(
            lookup(index.shingles.select("shingle").distinct()), "shingle", "left_semi"
        )
        .select("doc", "shingle")
    )
    wanted = candidates.join(
        lookup(index.shingles.drop("value", "width", "rank")), "item"
    )
    return (
        wanted.join(held.distinct(), ["doc", "shingle"])
        .groupBy("doc", "item", "size", "needed")
        .count()
        .filter(col("count") >= col("needed"))
        .select(
            "doc.doc_id",
            "item.item_id",
            (col("count") / col("size")).alias("containment"),
            col("count").alias("shared_shingles"),
            col("size").alias("item_shingles"),
            "doc.text_hash",
        )
    )


def build_benchmark_index(
    items: DataFrame, shingle_words: int, min_containment: float
) -> BenchmarkIndex:
    """Partition the items by size and sign them. There is one partition per power of two."""
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    worded = items.select(
        struct("item_id", xxhash64("text").alias("text_hash")).alias("item"),
        tokenize_terms("text").alias("words"),
    ).withColumn("width", F.least(size("words"), lit(shingle_words)))
    is_whole = size(split("shingle", " ")) == col("width")
    whole = _explode_shingles(worded, [shingle_words]).filter(is_whole)
    item = Window.partitionBy("item")
    ranked = whole.distinct().withColumns(
        {
            "size": count("*").over(item),
            "rank": row_number().over(item.orderBy("value", "shingle")),
        }
    )
    needed = ceil(col("size") * lit(min_containment).cast("decimal(10, 9)")).cast(
        "long"
    )
    shingles = materialize(ranked.withColumn("needed", needed), "leak-index")

    largest = F.pow(2, ceil(log2("size")))
    length = F.least("size", ceil(largest * (1 - min_containment)) + CONFIRMING_VALUES)
    signed = shingles.filter(col("rank") <= length)
    sizes = (
        signed.groupBy("width", largest).agg(F.min("needed"), F.max("value")).collect()
    )
    min_agreeing = length - (col("size") - col("needed"))
    return BenchmarkIndex(
        shingles,
        signed.select("value", "item", "rank", min_agreeing.alias("min_agreeing")),
        [
            SizePartition(width, least + width - 1, ceiling)
            for width, _, least, ceiling in sizes
        ],
    )


def search_candidates(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """The pairs of `doc` and `item` whose signatures leave containment possible."""
    sized = _tokenize_documents(docs).withColumn(
        "ceiling", index.ceiling_for(size("words"))
    )
    signed = _explode_shingles(sized, index.widths()).filter(
        # Unlike a bare comparison, this implies no null check, which would split each text twice.
        coalesce(col("value") <= col("ceiling"), lit(False))
    )
    return (
        apply_bloom_filter(signed.select("doc", "value"), index.signatures, "value")
        .join(lookup(index.signatures), "value")
        .groupBy("doc", "item", "min_agreeing")
        .agg(count_distinct("rank").alias("agreeing"))
        .filter(col("agreeing") >= col("min_agreeing"))
        .select("doc", "item")
    )


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    doc = struct("doc_id", "text_hash").alias("doc")
    return select_keyed_texts(docs).select(doc, tokenize_terms("text").alias("words"))


def _explode_shingles(rows: DataFrame, widths: list[int]) -> DataFrame:
    """Replace `words` by a `shingle` and its hash `value` per position and width.

    Near a text's end the shingles fall short, and can equal only an item that is as short.
    """
    others = rows.drop("words").columns
    places = [f"word_{at}" for at in range(max(widths))]
    shifted = (F.slice("words", at + 1, size("words")) for at in range(len(places)))
    windows = rows.select(*others, inline(arrays_zip(*shifted)).alias(*places))
    if len(widths) > 1:
        windows = windows.withColumn("cut", explode(lit(widths))).withColumns(
            {
                place: when(col("cut") > at, col(place))
                for at, place in enumerate(places)
            }
        )
    return windows.select(
        *others,
        concat_ws(" ", *places).alias("shingle"),
        xxhash64(*places).alias("value"),
    )
