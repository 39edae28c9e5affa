"""Groups of near-copies among texts: ProbMinHash signatures, banding, and exact verification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.llm.arrow_rows import small_slices
from msgledger.llm.components import roots
from msgledger.llm.storage import discard, write_once
from msgledger.llm.text_hashes import WORD_BYTES, find_words, lower_ascii, mix, text_bytes, window_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At a similarity of 0.8, 24 bands of 5 by distinct shingles miss one pair in ten thousand.
BANDS, BAND_ROWS = 24, 5
PLACES = BANDS * BAND_ROWS
#: A sketch keeps this many bits of each place.
SKETCH_BITS = 4
SKETCH = [f"sketch_{i}" for i in range(2 * SKETCH_BITS)]
#: Counters that tell common shingles from rare ones.
COUNTERS = 1 << 20


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles by text: (text number, hash, count). A shorter text is one shingle."""
    data, offsets = text_bytes(texts)
    words = find_words(lower_ascii(data), offsets, WORD_BYTES)
    hashes, whole = window_hashes(words, SHINGLE_WORDS)
    at = np.flatnonzero(whole)
    text = np.searchsorted(words.first, at, side="right") - 1
    sizes = np.diff(words.first)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    alone = [mix(np.array([hash(tuple(words.hashes[words.first[i]:words.first[i + 1]].tolist()))
                           & (1 << 63) - 1], np.uint64))[0] for i in short]
    text = np.concatenate([text, short])
    hashes = np.concatenate([hashes[at], np.array(alone, np.uint64)])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[:len(text)])
    return text[new], hashes[new], np.diff(np.append(new, len(text)))


def signatures(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_texts: int,
               size: int) -> np.ndarray:
    """ProbMinHash: two texts agree in a place with the chance of their probability Jaccard similarity.

    Each element arrives in random places as a Poisson process whose rate is its weight; a place keeps
    its earliest arrival. An element is done once its next arrival is later than all places' earliest.
    """
    earliest = np.full(n_texts * size, np.inf)
    winner = np.zeros(n_texts * size, np.uint64)
    time, arrival = np.zeros(len(text)), 0
    while len(text):
        arrival += 1
        seed = mix(hashes + np.uint64(arrival * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        draw = mix(seed * np.uint64(0xD1342543DE82EF95))
        time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / weights
        place = text * size + (mix(draw * np.uint64(0x2545F4914F6CDD1D)) >> np.uint64(32)).astype(np.int64) % size
        np.minimum.at(earliest, place, time)
        won = earliest[place] == time
        winner[place[won]] = hashes[won]
        latest = earliest.reshape(n_texts, size).max(axis=1)
        on = time < latest[text]
        text, hashes, weights, time = text[on], hashes[on], weights[on], time[on]
    return winner.reshape(n_texts, size)


def _band_keys(places: np.ndarray) -> np.ndarray:
    """Keys of each text's bands."""
    bands = places.reshape(len(places), BANDS, BAND_ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for row in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, row])
    return key


def _sketches(places: np.ndarray) -> np.ndarray:
    """Four bits of each place, as longs: those of one bit position and half of the places lie together."""
    halves = mix(places.copy()).reshape(len(places), 2, PLACES // 2)
    weights = np.uint64(1) << np.arange(PLACES // 2, dtype=np.uint64)
    bits = [((halves >> np.uint64(bit)) & np.uint64(1)) * weights for bit in range(SKETCH_BITS)]
    return np.concatenate([b.sum(axis=2, dtype=np.uint64) for b in bits], axis=1).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bands by distinct shingles and by counted ones, and a sketch of the distinct ones."""
    for part in small_slices(batches):
        text, hashes, counts = _shingles(part["text"])
        present, number = np.unique(text, return_inverse=True)
        places = signatures(number, hashes, np.ones(len(hashes)), len(present), PLACES)
        distinct = _band_keys(places)
        # Without a repeated shingle, counts give the same bands.
        repeats = np.bincount(number, counts > 1, len(present)) > 0
        of_repeats = repeats[number]
        counted = _band_keys(signatures((np.cumsum(repeats) - 1)[number[of_repeats]], hashes[of_repeats],
                                        counts[of_repeats].astype(float), np.count_nonzero(repeats), PLACES))
        differ = counted != distinct[repeats]
        text_of = np.concatenate([np.repeat(np.arange(len(present)), BANDS),
                                  np.repeat(np.flatnonzero(repeats), differ.sum(axis=1))])
        keys = np.concatenate([distinct.reshape(-1), counted[differ]])[np.argsort(text_of, kind="stable")]
        cuts = np.append(0, np.cumsum(np.bincount(text_of, minlength=len(present)))).astype(np.int32)
        sketches = _sketches(places)
        yield pa.RecordBatch.from_arrays(
            [part["_row"].take(pa.array(present)), pa.array(np.bincount(number, minlength=len(present))),
             pa.ListArray.from_arrays(pa.array(cuts), pa.array(keys.view(np.int64))),
             *(pa.array(np.ascontiguousarray(column)) for column in sketches.T)],
            names=["_row", "n_shingles", "bands", *SKETCH])


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles fall on each of a fixed number of counters."""
    counters = np.zeros(COUNTERS, np.int64)
    for part in small_slices(batches):
        counters += np.bincount((_shingles(part["text"])[1] % np.uint64(COUNTERS)).astype(np.int64),
                                minlength=COUNTERS)
    used = np.flatnonzero(counters)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counters[used])], names=["counter", "n"])


def _rare_shingles(counters: Broadcast, similarity: float):
    """Each text's rarest shingles, as many as two sets this alike can't both lack in common.

    Of two sets ordered alike, of which each holds ``similarity`` of the other, the first
    ``n - ceil(similarity * n) + 1`` members of each have one in common.
    """
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        commonness = counters.value
        for part in small_slices(batches):
            text, hashes, _ = _shingles(part["text"])
            order = np.lexsort((hashes, commonness[(hashes % np.uint64(COUNTERS)).astype(np.int64)], text))
            text, hashes = text[order], hashes[order]
            sizes = np.bincount(text, minlength=part.num_rows)
            place = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[text]
            rare = place <= sizes[text] - np.ceil(similarity * sizes[text] - 1e-9)
            rows = pa.array(text[rare])
            yield pa.RecordBatch.from_arrays(
                [part["_row"].take(rows), part["root"].take(rows), pa.array(hashes[rare].view(np.int64)),
                 pa.array(place[rare]), pa.array(sizes[text[rare]])],
                names=["_row", "root", "shingle", "place", "n"])
    return pick


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in small_slices(batches):
        text, hashes, _ = _shingles(part["text"])
        cuts = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
        values = pa.array(hashes.view(np.int64))
        yield pa.RecordBatch.from_arrays([part["_row"], pa.ListArray.from_arrays(pa.array(cuts), values)],
                                         names=["_row", "shingles"])


def _most_differences(similarity: float) -> int:
    """Places in which sketches of texts this alike differ at most, but for one pair in ten million."""
    chance = (1 - similarity) * (1 - 0.5 ** SKETCH_BITS)
    return int(PLACES * chance + 5.5 * (PLACES * chance * (1 - chance)) ** 0.5) + 1


def _verified(pairs: DataFrame, signed: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets of shingles have at least this Jaccard similarity.

    Sketches of 64 bytes rule out most pairs, so that few sets have to meet.
    """
    for side in "ab":
        pairs = pairs.join(signed.select(F.col("_row").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                         *(F.col(c).alias(f"{c}_{side}") for c in SKETCH)), side)
    differing = [reduce(Column.bitwiseOR, (F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b")) for c in SKETCH[half::2]))
                 for half in range(2)]
    pairs = write_once(pairs.where(
        (F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b"))
        & (F.bit_count(differing[0]) + F.bit_count(differing[1]) <= _most_differences(similarity))
    ).select("a", "b"), "candidate_pairs")
    # Written, so that its true size decides whether the texts have to be shuffled.
    involved = write_once(pairs.select(F.explode(F.array("a", "b")).alias("_row")).distinct(), "involved_texts")
    sets = write_once(texts.join(involved, "_row", "left_semi").select("_row", "text").mapInArrow(
        _sets, "_row long, shingles array<long>"), "shingle_sets")
    left = sets.select(F.col("_row").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("_row").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    links = write_once(pairs.join(left, "a").join(right, "b").where(
        both >= similarity * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"), "links")
    discard(pairs, involved, sets)
    return links


def _with_roots(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with the first text of each one's group so far."""
    return rows.join(found.select(F.col("a").alias("_row"), F.col("b").alias("root")), "_row", "left"
                     ).withColumn("root", F.coalesce("root", "_row"))


def _shared_rare_shingles(bands: DataFrame, found: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Rare shingles that several texts share, among the texts of bands that hold several groups.

    ``place`` counts a text's rarer shingles. ``hub`` is the text with the fewest of them: of many
    copies that were each changed elsewhere, the one nearest to their common origin.
    """
    grouped = _with_roots(bands.select("band", "_row"), found)
    several = grouped.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    open_rows = write_once(grouped.join(several, "band", "left_semi").select("_row", "root").distinct(), "open_texts")
    open_texts = texts.join(open_rows, "_row").select("_row", "root", "text")
    commonness = np.zeros(COUNTERS, np.int64)
    counted = (open_texts.select("text").mapInArrow(_count_shingles, "counter long, n long")
               .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())  # one row a counter at most
    commonness[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    counters = texts.sparkSession.sparkContext.broadcast(commonness)
    rare = write_once(open_texts.mapInArrow(_rare_shingles(counters, similarity),
                                            "_row long, root long, shingle long, place long, n long"), "rare_shingles")
    hubs = (rare.groupBy("shingle").agg(F.min(F.struct("place", "_row", "root")).alias("hub"),
                                        F.count(F.lit(1)).alias("n_texts")).where("n_texts > 1").drop("n_texts"))
    shared = write_once(rare.join(hubs, "shingle"), "shared_shingles")
    discard(open_rows, rare)
    return shared


def _left_pairs(shared: DataFrame, found: DataFrame, similarity: float) -> DataFrame:
    """Pairs of texts from different groups that share a rare shingle and may still be alike.

    At the rarest shingle that two texts share, all they have in common is still to come. So the more rare
    shingles a text has before it, the smaller its partner must be; texts only meet partners of such sizes.
    """
    rows = _with_roots(shared.select("_row", "shingle", "place", "n"), found)
    split = (rows.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("n_texts"))
             .groupBy("shingle").agg(F.max_by("root", F.struct("n_texts", "root")).alias("largest"),
                                     F.count(F.lit(1)).alias("n_roots")).where("n_roots > 1").drop("n_roots"))
    rows = write_once(rows.join(split, "shingle").withColumn("outside", F.expr("root != largest")), "open_shingles")
    needed = similarity / (1 + similarity)

    def size_class(n: Column) -> Column:
        return F.floor(F.log(F.greatest(n, F.lit(1.0))) * 20)

    most = F.least(F.col("n"), (F.col("n") - F.col("place")) / needed - F.col("n") + 1e-6)
    larger = (rows.where(most >= similarity * F.col("n") - 1e-6)
              .select("shingle", "outside", F.col("_row").alias("a"), F.col("root").alias("root_a"),
                      F.col("n").alias("n_a"), F.col("place").alias("place_a"),
                      F.explode(F.sequence(size_class(similarity * F.col("n") - 1e-6), size_class(most))).alias("size")))
    smaller = (rows.where(F.col("n") - F.col("place") >= 2 * needed * F.col("n") - 1e-6)
               .select("shingle", F.col("outside").alias("outside_b"), F.col("_row").alias("b"),
                       F.col("root").alias("root_b"), F.col("n").alias("n_b"), F.col("place").alias("place_b"),
                       size_class(F.col("n")).alias("size")))
    # Members of a shingle's largest group never meet each other.
    met = (larger.where("outside").join(smaller, ["shingle", "size"])
           .unionByName(larger.where("not outside").join(smaller.where("outside_b"), ["shingle", "size"])))
    pairs = write_once(
        met.where((F.col("root_a") != F.col("root_b")) & (F.col("n_b") <= F.col("n_a"))
                  & (F.least(F.expr("n_a - place_a"), F.expr("n_b - place_b"))
                     >= needed * (F.col("n_a") + F.col("n_b")) - 1e-6))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "left_pairs")
    discard(rows)
    return pairs


def group_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with ``group_id``, the smallest ``doc_id`` of its near-copies, and ``is_first``.

    Documents are linked if their sets of five-word shingles (lower-cased words) are alike; groups are
    what links connect. One row of each group is first. Texts without a word, null ones included, are
    alone in their group. Columns named ``group_id`` or ``is_first`` are replaced, others stay.

    Each text is compared with the first text of its bands. Texts of bands that still hold several groups
    then meet where they share a rare shingle: first each with the text nearest to the others, then with
    those of other groups. Every pair that is alike enough has a rare shingle in common, so no link that
    banding finds is lost, and neither a large group nor a common passage becomes all its pairs.
    """
    rows = write_once(docs.drop("group_id", "is_first").withColumns({
        "doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string"),
        "_row": F.monotonically_increasing_id()}), "numbered_texts")
    worded = rows.where(F.col("text").rlike(r"[A-Za-z0-9]|[^\x00-\x7F]"))
    hashed = worded.select("_row", F.sha2(F.col("text").cast("binary"), 256).alias("text_hash"))
    copies = write_once(hashed.join(hashed.groupBy("text_hash").agg(F.min("_row").alias("node")), "text_hash")
                        .where("_row != node").select("_row", "node"), "exact_copies")
    texts = worded.select("_row", "text").join(copies, "_row", "left_anti")
    signed = write_once(texts.mapInArrow(_sign, "_row long, n_shingles long, bands array<long>, " + ", ".join(
        f"{c} long" for c in SKETCH)), "signatures")
    bands = signed.select("_row", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("_row").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    bands = write_once(bands.join(shared.drop("n"), "band"), "shared_bands")
    links = _verified(bands.where("_row != b").select(F.col("_row").alias("a"), "b").distinct(), signed, texts,
                      similarity)
    found = roots(links)
    rare = _shared_rare_shingles(bands, found, texts, similarity)
    to_hubs = (rare.where("_row != hub._row and root != hub.root")
               .select(F.greatest("_row", "hub._row").alias("a"), F.least("_row", "hub._row").alias("b")).distinct())
    hub_links = _verified(to_hubs, signed, texts, similarity)
    found = roots(found.unionByName(hub_links))
    left = _left_pairs(rare, found, similarity)
    last_links = _verified(left, signed, texts, similarity)
    found = roots(found.unionByName(last_links))
    discard(signed, bands, links, rare, hub_links, left, last_links)
    members = worded.select("_row").join(copies, "_row", "left").withColumn("node", F.coalesce("node", "_row"))
    classes = (members.join(found.select(F.col("a").alias("node"), "b"), "node", "left")
               .select("_row", F.coalesce("b", "node").alias("root")))
    firsts = (rows.select("_row", "doc_id").join(classes, "_row").groupBy("root")
              .agg(F.min(F.struct("doc_id", "_row")).alias("first")))
    placed = classes.join(firsts, "root").select("_row", "first")
    return rows.join(placed, "_row", "left").withColumns({
        "group_id": F.coalesce("first.doc_id", "doc_id"),
        "is_first": F.coalesce(F.col("first._row") == F.col("_row"), F.lit(True))}).drop("_row", "first")


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-copies, and whether it is the one to keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return group_near_copies(docs).select("doc_id", F.col("group_id").alias("component_id"),
                                          F.col("is_first").alias("kept"))
