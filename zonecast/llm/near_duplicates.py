"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

Documents with the same set of word shingles form a class; one of each class goes on.
Its set gets 128 minima. Four minima make a band; documents that agree in a band are
candidates, compared by the packed low bits of all minima, with the share of chance
agreements taken out: first with one leader of their band and, where the leader is unlike
some of them, all with each other. What is left forms clusters of possible links, and only
there are whole sets compared.

Two sets at the least similarity of 0.8 share none of the 32 bands in one of 20 million
cases, and their estimate falls below 0.5 in one of a hundred billion; no other step can
lose a link. Large clusters are cut into blocks. All members of
a block are compared, together with a few pilots that visit every block of their cluster;
then the members outside the cluster's largest component visit every block, in parties no
larger than a block, so that no task holds more than a block and a party. A link between two
blocks is thus either found or lies inside one component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.components import connected_components, stored
from zonecast.llm.text_arrays import mix, shingle_sets

BANDS = 32
ROWS = 4
LOW_BITS = 4
SIMILARITY = 0.8
CANDIDATE_SIMILARITY = 0.5
BLOCK = 256
PILOTS = 8
BAND_BLOCK = 20_000  # of 72 bytes each: what a task compares of a band, once or twice
BROADCAST_ROWS = 1_000_000  # of 28 bytes: up to here the members' texts need no shuffle

_rng = np.random.default_rng(7)
_FACTORS = (_rng.integers(0, 1 << 31, (BANDS * ROWS, 1), np.uint32) << np.uint32(1)) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, (BANDS * ROWS, 1), np.uint32)
_SIGNATURE = "n_shingles long, set_key binary, bands array<long>, low_bits array<long>"


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of a shingle set under each of the permutations."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for k in range(0, len(x), 2048):
        least = np.minimum(least, (x[k:k + 2048] * _FACTORS + _SHIFTS).min(axis=1))
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of minima."""
    rows = least.reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        key = mix(key ^ rows[:, k]) + np.uint64(k + 1)
    return key.view(np.int64)


def packed_low_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of all minima, bit by bit: agreement is counted by and-ing the planes."""
    low = (least * np.uint32(0x9E3779B1)) >> np.uint32(32 - LOW_BITS)
    planes = (low[None, :] >> np.arange(LOW_BITS, dtype=np.uint32)[:, None]) & np.uint32(1)
    return np.packbits(planes.astype(np.uint8), axis=1).view(np.int64).ravel()


def similarity_of_low_bits(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two packed signatures, from 0 to 1."""
    words = BANDS * ROWS // 64
    differ = sum(
        (F.bit_count(_any_plane(a, b, word, words)) for word in range(words)), F.lit(0))
    by_chance = 1 / (1 << LOW_BITS)
    share = 1 - differ / F.lit(BANDS * ROWS)
    return F.greatest(F.lit(0.0), (share - by_chance) / (1 - by_chance))


def _any_plane(a: Column, b: Column, word: int, words: int) -> Column:
    differ = a[word].bitwiseXOR(b[word])
    for plane in range(1, LOW_BITS):
        differ = differ.bitwiseOR(a[plane * words + word].bitwiseXOR(b[plane * words + word]))
    return differ


def _signatures(shingle_words: int):
    @F.arrow_udf(_SIGNATURE)
    def signatures(texts: pa.Array) -> pa.Array:
        n, keys, bands, low = [], [], [], []
        for shingles in shingle_sets(texts, shingle_words):
            n.append(len(shingles))
            if len(shingles):
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                least = minima(shingles)
                bands.append(band_keys(least))
                low.append(packed_low_bits(least))
            else:
                keys.append(None)
                bands.append(None)
                low.append(None)
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
             pa.array(low, pa.list_(pa.int64()))], ["n_shingles", "set_key", "bands", "low_bits"])
    return signatures


def spanning_forest(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is connected among ``n`` positions.

    ``linked(k, rest)`` says which of ``rest`` have a link to ``k``. Grows one component at a
    time, comparing each member only with positions not yet reached.
    """
    rest = np.arange(n)
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            k = front.pop()
            near = linked(k, rest)
            for j in rest[near]:
                yield int(k), int(j)
            front.extend(rest[near].tolist())
            rest = rest[~near]


def links_among(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links among sets: pairs of positions."""
    if len(sets) < 2:
        return
    sizes = np.array([len(s) for s in sets])
    distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    held = np.zeros(len(distinct), bool)

    def linked(k: int, rest: np.ndarray) -> np.ndarray:
        own = flat[starts[k]:starts[k + 1]]
        held[own] = True
        near = 100 * np.minimum(sizes[rest], sizes[k]) >= percent * np.maximum(sizes[rest], sizes[k])
        alike = rest[near]
        common = np.array([np.count_nonzero(held[flat[starts[j]:starts[j + 1]]]) for j in alike], np.int64)
        held[own] = False
        near[near] = 100 * common >= percent * (sizes[alike] + sizes[k] - common)
        return near

    yield from spanning_forest(len(sets), linked)


def likely_links(low_bits: np.ndarray) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links that packed signatures, one in each row, make likely."""
    planes = low_bits.reshape(len(low_bits), LOW_BITS, -1)
    most = BANDS * ROWS * (1 - CANDIDATE_SIMILARITY) * (1 - 1 / (1 << LOW_BITS))

    def linked(k: int, rest: np.ndarray) -> np.ndarray:
        differ = np.bitwise_or.reduce(planes[rest] ^ planes[k], axis=1)
        return np.bitwise_count(differ).sum(axis=1) <= most

    yield from spanning_forest(len(low_bits), linked)


def _likely_links_in_bands(held: DataFrame) -> DataFrame:
    """Likely links (id, leader) among all members (band, n, id, low_bits) of each band.

    Bands of more than a block are compared by pairs of blocks.
    """
    def likely(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        low_bits = group["low_bits"].combine_chunks().flatten().to_numpy().view(np.uint64)
        pairs = np.array(list(likely_links(low_bits.reshape(len(ids), -1))), np.int64).reshape(-1, 2)
        return pa.table({"id": ids[pairs[:, 0]], "leader": ids[pairs[:, 1]]})

    blocks = F.ceil(F.col("n") / BAND_BLOCK)
    home = F.pmod(F.xxhash64("id", F.lit("band")), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                        lambda k: F.least(home, k) * blocks + F.greatest(home, k))
    return (held.select("band", "id", "low_bits", F.explode(pairs).alias("block"))
            .groupBy("band", "block").applyInArrow(likely, "id long, leader long"))


def _links_in_groups(members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) inside each (cluster, block) of members (id, text)."""
    def confirmed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id")
        ids = group["id"].to_numpy()
        sets = list(shingle_sets(pa.array(group["text"], pa.string()), shingle_words))
        pairs = list(links_among(sets, percent))
        return pd.DataFrame({"a": ids[[a for a, _ in pairs]], "b": ids[[b for _, b in pairs]]}, dtype="int64")

    return members.groupBy("cluster", "block").applyInPandas(confirmed, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, similarity: float = SIMILARITY) -> DataFrame:
    """(id, n_shingles, component_id) for every document.

    ``id`` must be a unique whole number. Two documents are linked if the Jaccard similarity
    of their sets of word shingles reaches ``similarity`` (whole percents, 0.8 or more);
    ``component_id`` is the smallest id that links lead to, its own included. Documents with
    fewer words than a shingle count as one shingle. Null, empty and blank texts have no
    shingles and no links. Repeated texts are linked. An empty table gives an empty result;
    other columns are ignored.
    """
    spark = docs.sparkSession
    percent = round(100 * similarity)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(docs.select("id", _signatures(shingle_words)("text").alias("s")).select("id", "s.*"), "signatures")
    classes = (signed.where("n_shingles > 0").groupBy("set_key")
               .agg(F.min("id").alias("class_id"), F.min_by(F.struct("bands", "low_bits"), "id").alias("s")))
    classes = stored(classes.select("set_key", "class_id", "s.*"), "classes")

    banded = classes.select(F.col("class_id").alias("id"), F.explode("bands").alias("band"))
    order = F.struct(F.xxhash64("id", "band").alias("by"), "id")
    leaders = (banded.groupBy("band").agg(F.min(order)["id"].alias("leader"), F.count("*").alias("n"))
               .where("n > 1"))
    low = classes.select(F.col("class_id").alias("id"), "low_bits")
    pairs = stored(banded.join(leaders, "band").where("id <> leader").select("id", "leader", "band", "n"), "pairs")
    compared = stored(
        pairs.select("id", "leader").distinct().join(low, "id")
        .join(low.select(F.col("id").alias("leader"), F.col("low_bits").alias("of_leader")), "leader")
        .select("id", "leader", (similarity_of_low_bits(F.col("low_bits"), F.col("of_leader"))
                                 >= CANDIDATE_SIMILARITY).alias("likely")), "compared")
    mixed = (pairs.where("n > 2").join(compared.where("not likely"), ["id", "leader"])
             .select("band", "n").distinct())
    candidates = compared.where("likely").select("id", "leader").union(
        _likely_links_in_bands(banded.join(mixed, "band").join(low, "id")))
    clusters = connected_components(
        spark, candidates.select(F.col("id").alias("a"), F.col("leader").alias("b")), "candidates")
    sizes = clusters.groupBy("component").count()
    placed = clusters.join(sizes, "component").select(
        "id", F.col("component").alias("cluster"),
        F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"),
        (F.xxhash64("id") % F.col("count")).alias("draw"))
    placed = stored(placed, "placed")
    small = placed.count() <= BROADCAST_ROWS
    members = stored(docs.join(F.broadcast(placed) if small else placed, "id"), "members")

    home = F.pmod(F.xxhash64("id", F.lit("block")), F.col("blocks"))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)
    pilot = (F.col("blocks") > 1) & (F.abs("draw") < PILOTS)
    first = _links_in_groups(
        members.withColumn("block", F.explode(F.when(pilot, everywhere).otherwise(F.array(home)))),
        shingle_words, percent)
    first = stored(first, "links")
    found = connected_components(spark, first, "found")

    large = members.where("blocks > 1").select("id", "cluster").join(found, "id", "left").select(
        "id", "cluster", F.coalesce("component", "id").alias("component"))
    main = (large.groupBy("cluster", "component").count()
            .groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("main")))
    large = large.join(main, "cluster").select("id", "cluster", (F.col("component") != F.col("main")).alias("outside"))
    parties = (large.where("outside").groupBy("cluster")
               .agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parties")))
    visits = large.join(parties, "cluster").select("id", "outside", "parties")
    party = F.pmod(F.xxhash64("id", F.lit("party")), F.col("parties"))
    received = F.transform(F.sequence(F.lit(0), F.col("parties") - 1), lambda k: home * F.col("parties") + k)
    visited = F.transform(everywhere, lambda k: k * F.col("parties") + party)
    again = members.where("blocks > 1").join(F.broadcast(visits) if small else visits, "id").withColumn(
        "block", F.explode(F.when(F.col("outside"), F.array_union(received, visited)).otherwise(received)))
    second = _links_in_groups(again, shingle_words, percent)
    groups = connected_components(spark, first.union(second), "groups")

    class_of = classes.join(groups, classes["class_id"] == groups["id"], "left").select(
        "set_key", F.coalesce("component", "class_id").alias("component_id"))
    return signed.join(class_of, "set_key", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = 5, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that keep one document, that of the smallest id, of each group."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, similarity)
    dropped = groups.where("component_id <> id").select(F.col("id").alias(id_col))
    return docs.join(dropped, id_col, "left_anti")
