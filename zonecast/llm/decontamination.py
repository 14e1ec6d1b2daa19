"""Find benchmark passages in documents, with words changed here and there.

Fixed masks select some of the next few words and ignore the others. The hash of the selected
words is a seed; documents and benchmark items that share a seed are aligned there. The words
of the item are then compared with those of the document around the hit, position by
position (as rows, since one document may have very many hits), and the positions that agree are counted over all alignments of the two, so that
neither substituted nor left-out words hide a passage. Short items, in which a substitution leaves
few words side by side, have shorter masks besides. Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.config import table_path
from zonecast.llm.components import stored

MASKS = ("11111", "1101011")
SHORT_MASKS = ("1111", "11011")  # one of them fits around any one substitution in a short item
SHORT_ITEM = 9
LEAST_WORDS = 5
OVERLAP = 0.8
LONG_RUN = 13
SEEDS_PER_PASS = 2_000_000  # of 24 bytes each: what a pass over the documents broadcasts at most


def words_of(text: Column) -> Column:
    """Runs of letters and digits, in lower case; an empty word may stand at either end."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def seeds(rows: DataFrame, words_col: str, at_col: str, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """The other columns of ``rows`` with the seeds of all ``masks`` at each position of the words.

    The words from each position on stand side by side in one row, so that the hashes are
    plain column expressions. Near the end of a text, masks select fewer words.
    """
    span = max(map(len, masks))
    side_by_side = F.arrays_zip(*[F.slice(words_col, k + 1, 2**31 - 1).alias(f"w{k}") for k in range(span)])
    others = [c for c in rows.columns if c != words_col]
    at_each = rows.select(*others, F.posexplode(side_by_side).alias(at_col, "word"))
    masked = [F.xxhash64(F.lit(int(mask, 2)), *[F.col(f"word.w{k}") for k, sign in enumerate(mask) if sign == "1"])
              for mask in masks]
    return at_each.select(*others, at_col, F.explode(F.array(*masked)).alias("seed"))


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", overlap: float = OVERLAP,
                  long_run: int = LONG_RUN) -> DataFrame:
    """(id, item, n_words, n_found, overlap) for each benchmark item that a document holds.

    An item is held if at least the share ``overlap`` of its words stands in the document in
    its place, next to another such word, or if ``long_run`` of its words (two or more) stand
    there one after the other, whatever share of the item that is. Items of fewer than five words are no evidence and
    never found. Null and empty texts hold nothing. Ids must be unique; repeated benchmark
    texts are items of their own; other columns are ignored.
    """
    items = stored(benchmark.where(F.col(item_text_col).isNotNull()).select(
        F.col(item_col).alias("item"), F.filter(words_of(F.col(item_text_col)), lambda word: word != "").alias("item_words"))
        .where(F.size("item_words") >= LEAST_WORDS), "benchmark")
    short = items.where(F.size("item_words") <= SHORT_ITEM)
    masks = MASKS if short.isEmpty() else MASKS + SHORT_MASKS

    def seeds_of(some: DataFrame, masks: tuple[str, ...], least: int) -> DataFrame:
        """Seeds with at least so many words of the item from their position on."""
        return seeds(some, "item_words", "item_at", masks).join(some, "item").where(
            F.col("item_at") <= F.size("item_words") - least).select("item", "item_at", "seed")

    item_seeds = seeds_of(items, MASKS, LEAST_WORDS)
    for mask in masks[len(MASKS):]:
        item_seeds = item_seeds.union(seeds_of(short, (mask,), len(mask)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    positions = seeds(rows.select("id", words_of(F.col("text")).alias("words")), "words", "at", masks)
    passes = max(1, -(-item_seeds.count() // SEEDS_PER_PASS))
    hits = None
    for number in range(passes):
        part = item_seeds.where(F.pmod(F.xxhash64("seed"), F.lit(passes)) == number)
        found = positions.join(F.broadcast(part), "seed").select("id", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        hits = found if hits is None else hits.union(found)
    hits = stored(hits.distinct(), "seed-hits")

    hashed = items.select("item", F.size("item_words").alias("n_words"),
                          F.transform("item_words", lambda word: F.xxhash64(word)).alias("item_words"))
    wanted = (hits.join(hashed, "item").select("id", "item", "n_words", "shift", F.posexplode("item_words").alias("place", "word"))
              .withColumn("at", F.col("shift") + F.col("place")))
    standing = rows.join(hits.select("id").distinct(), "id", "left_semi").select(
        "id", F.posexplode(F.transform(words_of(F.col("text")), lambda word: F.xxhash64(word))).alias("at", "word"))
    aligned = (wanted.join(standing, ["id", "at", "word"]).groupBy("id", "item", "n_words", "shift")
               .agg(F.array_sort(F.collect_list("place")).alias("places")))
    follows = lambda k, place, step: F.coalesce(F.get("places", k + step) == place + step, F.lit(False))
    beside = F.filter("places", lambda place, k: follows(k, place, 1) | follows(k, place, -1))
    in_a_row = F.exists(F.transform("places", lambda place, k: follows(k, place, long_run - 1)), lambda found: found)
    held = (aligned.select("id", "item", "n_words", in_a_row.alias("in_a_row"), F.explode(beside).alias("place"))
            .groupBy("id", "item", "n_words").agg(F.count_distinct("place").alias("n_found"), F.max("in_a_row").alias("in_a_row")))
    return (held.withColumn("overlap", F.col("n_found") / F.col("n_words"))
            .where((F.col("overlap") >= overlap) | F.col("in_a_row")).drop("in_a_row"))


def without_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    found = find_passages(docs, benchmark, id_col).select(F.col("id").alias(id_col)).distinct()
    return docs.join(found, id_col, "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    found = find_passages(spark.read.parquet(table_path(data_dir, "documents")),
                          spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "n_words", "n_found", "overlap")
