"""Tokenised documents packed into training sequences by a grouping genetic algorithm on islands."""

from __future__ import annotations

import os
import zlib
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.llm.text import chunks
from txnscore.session import checkpointed, ship_package

TOKENIZER = "word_bpe_49k.json"
CAPACITY = 2048
SLICE_PIECES = 4000
ISLANDS, EPOCHS = 3, 2
POPULATION, GENERATIONS = 4, 12
WELL_FILLED = 0.995
KNOWN_WORDS = 700_000
MARKS = b"!\"#$%&'()*+,-./:;<=?@[\\]^_`{|}~"  # without the > that ends the name of a special token
_tokenizers: dict = {}


class WordTokenizer:
    """Encodes texts word by word and remembers words.

    Valid for tokenizers that never join text across ASCII white space and lower-case it themselves.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.encoder = Tokenizer.from_str(definition)
        self.encode_word = self.encoder.model.tokenize
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.encoder.get_vocab()
        self.final = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # ids that end a word
        self.final[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _learn_each(self, words: list[bytes]) -> None:
        found = self.encoder.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
        for word, encoding in zip(words, found, strict=True):
            self.known[word] = np.array(encoding.ids, dtype="<u4").tobytes()

    def _learn_letters(self, words: list[bytes]) -> None:
        """Encode words of letters as one text, which is faster; each is one word to the tokenizer too,
        and if the count says otherwise, none is learnt here."""
        [found] = self.encoder.encode_batch_fast([b" ".join(words).decode("utf-8", "replace")], add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4")
        cuts = [0, *(4 * np.flatnonzero(self.final[ids]) + 4).tolist()]
        if len(cuts) == len(words) + 1:
            ids = ids.tobytes()
            self.known.update(zip(words, (ids[x:y] for x, y in zip(cuts, cuts[1:], strict=False)), strict=True))

    def _learn(self, words: set[bytes]) -> None:
        # marks at the end of a word, after a letter or digit, are a token run of their own
        cut = {w: len(head) for w in words if len(head := w.rstrip(MARKS)) < len(w)
               and (head[-1:].isalnum() or head[-4:].decode("utf-8", "replace").lower()[-1:].isalnum())}
        parts = {w[:n] for w, n in cut.items()} | {w[n:] for w, n in cut.items()}
        other = set()
        for word in (words.difference(cut) | parts).difference(self.known):
            if word.isalpha() and word.islower():  # only ASCII letters: the tokenizer's model alone is enough
                ids = [token.id for token in self.encode_word(word.decode())]
                self.known[word] = pack_ids(f"<{len(ids)}I", *ids)
            else:
                other.add(word)
        single = [w for w in other if w.decode("utf-8", "replace").isalpha()]
        for i in range(0, len(single), 5000):
            self._learn_letters(single[i:i + 5000])
        if rest := other.difference(self.known):
            self._learn_each([*rest])
        for word, n in cut.items():
            self.known[word] = self.known[word[:n]] + self.known[word[n:]]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        # lower-casing first finds more known words; a special token's name must keep its case
        split = [(x if b"<|" in x else x.lower()).split() for x in texts]
        words = set().union(*split)
        missing = words.difference(self.known)  # looks each word up; with known.keys() it would walk through all known ones
        if len(self.known) + len(missing) > KNOWN_WORDS:
            self.known.clear()
            missing = words
        if missing:
            self._learn(missing)
        known = self.known
        return [b"".join([known[w] for w in x]) for x in split]


def tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker process."""
    key = zlib.crc32(definition.encode())
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


def token_pieces(documents: DataFrame, tokenizer_file: str, with_ids: bool = False) -> DataFrame:
    """Cut each document's token ids, ended by id 0, into pieces of at most CAPACITY ids.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, if asked, ``ids`` (little-endian unsigned
    32-bit numbers). A null text counts as empty, so it is the single id 0.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encode(batches):
        encoder = tokenizer(definition.value)
        for rows, texts in chunks(batches):
            out = []
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                ids += b"\0\0\0\0"
                for piece, at in enumerate(range(0, len(ids), 4 * CAPACITY)):
                    part = ids[at:at + 4 * CAPACITY]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
            columns = [*zip(*out, strict=True)]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    pieces = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
              .mapInArrow(encode, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"))
    return pieces if with_ids else pieces.drop("ids")


def best_fit(lengths: np.ndarray, items: np.ndarray, bins: np.ndarray, room: list[int]) -> None:
    """Put ``items``, in the given order, each into the fullest bin that holds it; opens bins as needed.

    ``bins`` (bin of each item) and ``room`` (space left in each bin) are changed in place.
    """
    by_room: dict[int, list[int]] = {}
    mask = 0
    for b, left in enumerate(room):
        by_room.setdefault(left, []).append(b)
        mask |= 1 << left
    for item, length in zip(items.tolist(), lengths[items].tolist(), strict=True):
        fitting = mask >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            same = by_room[left]
            b = same.pop()
            if not same:
                mask ^= 1 << left
                del by_room[left]
        else:
            b, left = len(room), CAPACITY
            room.append(left)
        left -= length
        room[b] = left
        bins[item] = b
        by_room.setdefault(left, []).append(b)
        mask |= 1 << left


def fitness(lengths: np.ndarray, bins: np.ndarray) -> tuple[int, float]:
    """Number of bins, then minus the mean squared fill: less is better."""
    fill = np.bincount(bins, lengths)
    return len(fill), -float(np.mean((fill / CAPACITY) ** 2))


def cross(lengths: np.ndarray, mine: np.ndarray, other: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Inject well-filled bins of ``other`` whole into ``mine``; bins that held their items are dissolved
    and the displaced items placed again by best fit, longest first."""
    fill = np.bincount(other, lengths)
    good = np.flatnonzero(fill >= WELL_FILLED * CAPACITY)
    chosen = np.zeros(len(fill), dtype=bool)
    chosen[good[random.random(len(good)) < random.uniform(0.1, 0.5)]] = True
    moved = chosen[other]
    broken = np.zeros(mine.max() + 1, dtype=bool)
    broken[mine[moved]] = True
    weak = np.bincount(mine, lengths) < WELL_FILLED * CAPACITY
    broken |= weak & (random.random(len(weak)) < 0.5)
    stay = ~moved & ~broken[mine]
    child = np.full(len(mine), -1)
    _, kept = np.unique(mine[stay], return_inverse=True)
    _, new = np.unique(other[moved], return_inverse=True)
    child[stay] = kept
    child[moved] = new + (kept.max() + 1 if len(kept) else 0)
    placed = child >= 0
    room = (CAPACITY - np.bincount(child[placed], lengths[placed])).astype(int).tolist()
    loose = np.flatnonzero(~placed)
    best_fit(lengths, loose[np.argsort(-lengths[loose], kind="stable")], child, room)
    return child


def evolve(lengths: np.ndarray, seeds: list[np.ndarray], random: np.random.Generator) -> np.ndarray:
    """The best assignment of items to bins after GENERATIONS of crossovers, ``seeds`` included."""
    population = list(seeds)
    while len(population) < POPULATION:
        noise = random.uniform(0.9, 1.1, len(lengths)) if population else 1
        bins = np.full(len(lengths), -1)
        best_fit(lengths, np.argsort(-lengths * noise, kind="stable"), bins, [])
        population.append(bins)
    population.sort(key=lambda b: fitness(lengths, b))
    least = -(-int(lengths.sum()) // CAPACITY)
    for _ in range(GENERATIONS):
        if population[0].max() + 1 == least:
            break
        a, b = random.permutation(len(population))[:2]
        child = cross(lengths, population[a], population[b], random)
        population = sorted([*population, child], key=lambda x: fitness(lengths, x))[:POPULATION]
    return population[0]


def _pack_slices(pieces: DataFrame, slices: int, tag: int) -> DataFrame:
    """``doc_id, piece, length, sequence_id`` after packing each of ``slices`` random parts on its own."""
    item = F.struct("length", "doc_id", "piece")
    parts = checkpointed(
        pieces.groupBy(F.pmod(F.xxhash64("doc_id", "piece", F.lit(tag)), F.lit(slices)).alias("slice"))
        .agg(F.sort_array(F.collect_list(item)).alias("items"))  # about SLICE_PIECES of them
        .select("slice", "items", F.col("items.length").alias("lengths")))

    def epoch(number):
        def run(batches):
            for rows in batches:
                out = []
                for part, island, lengths, elites in zip(*(rows.column(i).to_pylist() for i in range(4)), strict=True):
                    random = np.random.default_rng([part, island, number])
                    best = evolve(np.array(lengths), [np.array(e) for e in elites], random)
                    out.append((part, island, best.tolist(), *fitness(np.array(lengths), best)))
                columns = [*zip(*out, strict=True)] or [[]] * 5
                kinds = (pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                 names=["slice", "island", "bins", "n", "loss"])
        return run

    islands = parts.select("slice", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "lengths")
    none = F.array().cast("array<array<int>>")
    best = None
    for number in range(EPOCHS):
        if best is None:
            start = islands.withColumn("elites", none)
        else:  # each island keeps its own elite and receives its neighbour's
            sent = best.select("slice", F.explode(F.array("island", (F.col("island") + 1) % ISLANDS)).alias("island"), "bins")
            start = islands.join(sent.groupBy("slice", "island").agg(F.collect_list("bins").alias("elites")),
                                 ["slice", "island"])
        best = checkpointed(start.repartition("slice", "island").select("slice", "island", "lengths", "elites")
                            .mapInArrow(epoch(number), "slice long, island int, bins array<int>, n long, loss double"))
    winner = best.groupBy("slice").agg(F.min(F.struct("n", "loss", "island", "bins")).alias("w"))
    return (parts.join(winner, "slice").select("slice", F.explode(F.arrays_zip("items", F.col("w.bins").alias("bin"))).alias("x"))
            .select("x.items.doc_id", "x.items.piece", "x.items.length",
                    (F.lit(tag) * F.lit(1 << 60) + F.col("slice") * F.lit(1 << 20) + F.col("x.bin")).alias("sequence_id")))


def pack(pieces: DataFrame) -> DataFrame:
    """Place every piece in a sequence of at most CAPACITY tokens; adds ``sequence_id`` and ``offset``.

    Pieces are dealt at random into slices of about SLICE_PIECES. Several islands evolve packings of each
    slice and send their elites on between epochs. Well-filled sequences of the best packing stay; the
    pieces of the others migrate to new slices, where they are packed once more. ``(doc_id, piece)``
    identifies a piece; rows that repeat one share its place.
    """
    pieces = checkpointed(pieces)
    items = checkpointed(pieces.groupBy("doc_id", "piece").agg(F.max("length").alias("length")))
    parts = lambda n: max(1, -(-n // SLICE_PIECES))
    slices = parts(items.count())
    placed = checkpointed(_pack_slices(items, slices, 0))
    if slices > 1:
        fills = placed.groupBy("sequence_id").agg(F.sum("length").alias("fill"))
        placed = placed.join(fills, "sequence_id")
        full = F.col("fill") >= int(WELL_FILLED * CAPACITY)
        rest = checkpointed(placed.where(~full).select("doc_id", "piece", "length"))
        placed = placed.where(full).select("doc_id", "piece", "length", "sequence_id").union(
            _pack_slices(rest, parts(rest.count()), 1))
    before = Window.partitionBy("sequence_id").orderBy("doc_id", "piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select(F.col("doc_id").alias("d"), F.col("piece").alias("p"), "sequence_id",
                           F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    return pieces.join(placed, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("piece") == F.col("p"))).drop("d", "p")


def pack_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every piece of every document of ``documents(doc_id, text)`` with its sequence and offset there."""
    return pack(token_pieces(documents, tokenizer_file))


def sequences(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """The packed training sequences themselves: ``sequence_id`` and ``ids`` (unsigned 32-bit numbers)."""
    placed = pack(token_pieces(documents, tokenizer_file, with_ids=True))
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.aggregate(ordered["ids"], F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"))
