"""Near-duplicate lines by an exact set-similarity join.

A line is the set of its words. Words are ordered by rarity over the whole
corpus; two lines with Jaccard similarity ``t`` must then share one of their
first ``n - ceil(t n) + 1`` words, so only these are joined. The lengths of the
lines, the places of the shared word and a 128-bit parity sketch of each line rule
out nearly all other pairs, and the true similarity of what remains is computed
from the text. A line goes when an earlier line of the corpus (in stored order)
is that similar; the first of its kind stays.

Words are 64-bit hashes whose top 16 bits are replaced by the rarity rank of
that value, so ordering them by number orders them by rarity. Before the join,
lines are compared with the earliest line that has the same min-hash. That
settles nearly all variants of a line that occurs very often without pairing them up.

Spark brings the lines that share a word together, sorted by length, so each is
compared only with lines of a length that fits. A word's lines lie in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.tokens import text_slices
from rentscope.llm.words import numbered, stored
from rentscope.session import written

SIMILARITY = 0.8
BUCKETS = 1 << 16
WORD_PARTS = 3
# Lines read, and pairs compared, at a time.
ENTRIES = 1 << 16
PAIRS = 1 << 18
# Most rows of the table that marks texts to read again; each marks 64 texts.
MARKS = 1 << 20
SKETCH = ["sketch0", "sketch1"]
WIDE = [f"wide{i}" for i in range(16)]
# Masks that keep the first 0 to 8 bytes of a little-endian integer.
FIRST_BYTES = np.array([(1 << 8 * size) - 1 for size in range(9)], "u8")
LONG_WORD = 64
MIN_HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
LINES = ("row long, place int, line long, size int, k1 long, k2 long, sketch0 long, sketch1 long, "
         "alike array<long>, prefix array<int>")


def word_rarity(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Rank of each 16-bit hash value by the number of words that have it, rarest first.

    Also returns how many bits count the lines of any one text.
    """
    def counted(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        total, longest = np.zeros(BUCKETS, "i8"), 0
        for _, texts in text_slices(batches):
            longest = max(longest, pc.max(pc.count_substring(texts, "\n")).as_py() + 1)
            hashes = word_hashes(pc.ascii_split_whitespace(texts).flatten())
            total += np.bincount((hashes >> np.uint64(48)).astype("i8"), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([*used, BUCKETS], pa.int64()), pa.array([*total[used], longest])],
                                         ["bucket", "n"])

    counts, longest = np.zeros(BUCKETS, "i8"), 0
    for row in (docs.select("text").mapInArrow(counted, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n"), F.max("n").alias("most")).collect()):
        if row.bucket == BUCKETS:
            longest = row.most
        else:
            counts[row.bucket] = row.n
    rank = np.empty(BUCKETS, "u8")
    rank[np.argsort(counts, kind="stable")] = np.arange(BUCKETS)
    return rank, int(longest).bit_length()


def needed(size: np.ndarray | int, similarity: float):
    """Fewest common words that a line of so many words has with any similar one."""
    return np.ceil(similarity * size - 1e-9)


def word_hashes(words) -> np.ndarray:
    """A 64-bit hash of each word of an Arrow array, eight bytes of all words at a time.

    Words over ``LONG_WORD`` bytes are hashed one by one.
    """
    import xxhash

    ends = np.frombuffer(words.buffers()[1], "i4")[words.offset:words.offset + len(words) + 1].astype("i8")
    text = np.append(np.frombuffer(words.buffers()[2] or b"", "u1"), np.zeros(8, "u1"))
    eights = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    size = np.diff(ends)
    hashes = mixed(size.astype("u8"), 0)
    left = np.flatnonzero(size)
    for done in range(0, LONG_WORD, 8):
        if not len(left):
            break
        part = eights[ends[left] + done] & FIRST_BYTES[np.minimum(size[left] - done, 8)]
        hashes[left] = mixed(hashes[left] ^ part, 0)
        left = left[size[left] > done + 8]
    for at in left:
        hashes[at] = xxhash.xxh64_intdigest(text[ends[at]:ends[at + 1]])
    return hashes


def word_sets(lines, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of an Arrow array of lines: line index and number, both ascending.

    Lower numbers are rarer words.
    """
    import pyarrow.compute as pc

    split = pc.ascii_split_whitespace(lines)
    words = split.flatten()
    # White space at either end of a line leaves an empty string there.
    filled = pc.binary_length(words).to_numpy() > 0
    hashes = word_hashes(words)[filled]
    codes = rank[hashes >> np.uint64(48)] << np.uint64(48) | hashes & np.uint64(0xFFFFFFFFFFFF)
    # The smallest type that holds the line numbers is the fastest to sort.
    line = np.arange(len(lines)).astype(np.min_scalar_type(len(lines)))
    line = np.repeat(line, pc.list_value_length(split).to_numpy())[filled]
    order = np.argsort(codes)
    order = order[np.argsort(line[order], kind="stable")]
    line, codes = line[order].astype("i8"), codes[order]
    new = (np.diff(line, prepend=-1) != 0) | (codes != np.roll(codes, 1))
    return line[new], codes[new]


def sketches(words: np.ndarray, starts: np.ndarray, longs: int) -> list[np.ndarray]:
    """Parity sketch, as so many longs, of each run of ``words`` that begins at ``starts``.

    Each word flips one bit, so two sketches never differ in more bits than the lines differ in words.
    """
    bit = words % np.uint64(64 * longs)
    flips, part = np.uint64(1) << (bit & np.uint64(63)), bit >> np.uint64(6)
    return [np.bitwise_xor.reduceat(np.where(part == np.uint64(i), flips, np.uint64(0)), starts).view("i8")
            for i in range(longs)]


def mixed(words: np.ndarray, seed: int) -> np.ndarray:
    """The words' numbers scattered over 64 bits, so that sums of them tell sets apart."""
    words = (words ^ np.uint64(seed)) * np.uint64(MIN_HASHES[0])
    words = (words ^ words >> np.uint64(32)) * np.uint64(MIN_HASHES[1])
    return words ^ words >> np.uint64(29)


def line_figures(docs: DataFrame, rank: Broadcast, place_bits: int, similarity: float) -> DataFrame:
    """One row per line with a word: place, exact key, sketch, min-hashes and the words to join on.

    Lines are numbered by row and place, whichever task reads them. The words to join on are cut to
    32 bits: two that become equal only bring more lines together.
    """
    def split(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        for rows, texts in text_slices(batches):
            lines = pc.split_pattern(texts, "\n")
            counts = pc.list_value_length(lines).to_numpy()
            row = np.repeat(rows.column("row").to_numpy(), counts)
            place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            line, words = word_sets(lines.flatten(), rank.value)
            if not len(line):
                continue
            starts = np.flatnonzero(np.diff(line, prepend=-1))
            size = np.diff(starts, append=len(line))
            row, place = row[line[starts]], place[line[starts]]
            first = size - needed(size, similarity).astype("i8") + 1
            prefix = words[np.arange(len(words)) - np.repeat(starts, size) < np.repeat(first, size)]
            alike = np.stack([np.minimum.reduceat(words * np.uint64(m), starts) for m in MIN_HASHES], 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row), pa.array(place.astype("i4")), pa.array(row << place_bits | place),
                 pa.array(size.astype("i4")),
                 *(pa.array(np.add.reduceat(mixed(words, seed), starts).view("i8")) for seed in (1, 2)),
                 *map(pa.array, sketches(words, starts, len(SKETCH))),
                 pa.ListArray.from_arrays(np.arange(0, alike.size + 1, len(MIN_HASHES), "i4"),
                                          alike.ravel().view("i8")),
                 pa.ListArray.from_arrays(np.cumsum([0, *first]).astype("i4"), prefix.astype("u4").view("i4"))],
                [c.split()[0] for c in LINES.split(", ")])

    return written(docs.select("row", "text").mapInArrow(split, LINES), "line-figures")


def differing(names: list[str]) -> Column:
    """Bits in which the sketches of lines ``a`` and ``b`` differ."""
    return sum((F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in names), F.lit(0))


def may_match(similarity: float) -> Column:
    """Length and sketch filters for lines ``a`` and ``b``."""
    sizes = F.col("a.size") + F.col("b.size")
    return ((F.col("a.size") >= F.lit(similarity) * F.col("b.size") - 1e-9)
            & (F.col("b.size") >= F.lit(similarity) * F.col("a.size") - 1e-9)
            & (differing(SKETCH) <= sizes - 2 * common_words(sizes, similarity)))


def common_words(sizes: Column, similarity: float) -> Column:
    """Fewest words that two similar lines with so many words together have in common."""
    return F.ceil(F.lit(similarity / (1 + similarity)) * sizes - 1e-9)


def whole_words(batches: Iterator) -> Iterator[dict[str, np.ndarray]]:
    """Columns of rows sorted by ``key``, many rows at a time, never parting those of one word.

    The word is the upper half of the key.
    """
    import pyarrow as pa

    held, count, enough = [], 0, ENTRIES
    for rows in batches:
        held.append(rows)
        count += len(rows)
        if count < enough:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        word = table["key"].to_numpy() >> 32
        whole = int(np.searchsorted(word, word[-1]))
        if whole:
            yield {name: table[name].to_numpy()[:whole] for name in table.column_names}
        held, count = table.slice(whole).to_batches(), count - whole
        enough = max(ENTRIES, 2 * count)
    if count:
        table = pa.Table.from_batches(held)
        yield {name: table[name].to_numpy() for name in table.column_names}


def fitting_pairs(word: np.ndarray, size: np.ndarray, settled: np.ndarray,
                  similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows, sorted by word and size, that share a word and whose sizes fit.

    Pairs of two settled rows are left out.
    """
    group = np.cumsum(np.diff(word, prepend=word[:1]) != 0) << 32
    end = np.searchsorted(group | size, group | (size / similarity + 1e-6).astype("i8"), "right")
    every, unsettled = np.arange(len(word)), np.flatnonzero(~settled)
    for one, others in ((unsettled, every), (np.flatnonzero(settled), unsettled)):
        start = np.searchsorted(others, one + 1)
        count = np.searchsorted(others, end[one]) - start
        one, start, count = one[count > 0], start[count > 0], count[count > 0]
        done = np.cumsum(count)
        cuts = np.flatnonzero(np.diff(done // PAIRS, prepend=0))
        for a, b in zip([0, *cuts], [*cuts, len(one)]):
            if a < b:
                n = count[a:b]
                at = np.arange(n.sum()) + np.repeat(start[a:b] - np.cumsum(n) + n, n)
                yield np.repeat(one[a:b], n), others[at]


def sharing_lines(entries: DataFrame, similarity: float) -> DataFrame:
    """Pairs (line, earlier) of ``entries`` that share a word and may be similar; ``line`` is not settled."""
    def paired(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for rows in whole_words(batches):
            line, size, settled = rows["line"], rows["key"] & 0xFFFFFFFF, rows["settled"].astype(bool)
            left, marks = size - rows["at"], [rows[name].view("u8") for name in SKETCH]
            for a, b in fitting_pairs(rows["key"] >> 32, size, settled, similarity):
                sizes = size[a] + size[b]
                common = np.ceil(similarity / (1 + similarity) * sizes - 1e-9)
                near = sum(np.bitwise_count(mark[a] ^ mark[b]).astype("i8") for mark in marks) <= sizes - 2 * common
                a, b, common = a[near], b[near], common[near]
                later, earlier = np.where(line[a] > line[b], (a, b), (b, a))
                fits = ((np.minimum(left[a], left[b]) >= common) & ~settled[later] & (line[earlier] < line[later]))
                if fits.any():
                    yield pa.RecordBatch.from_arrays([pa.array(line[later[fits]]), pa.array(line[earlier[fits]])],
                                                     ["line", "earlier"])

    # One number for word and size sorts several times faster than two columns.
    key = F.shiftleft(F.col("word").cast("long"), 32).bitwiseOR(F.col("size")).alias("key")
    return (entries.select(key, "line", "at", "settled", *SKETCH)
            .repartition(F.shiftright("key", 32)).sortWithinPartitions("key")
            .mapInArrow(paired, "line long, earlier long").distinct())


def marked_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``wanted`` (row) names, so that other texts are not shuffled.

    One bit stands for a row, and from 64 * ``MARKS`` texts on for several: then some others pass too.
    """
    slot, bit = F.expr(f"(row >> 6) % {MARKS}"), F.expr("shiftleft(1L, cast(row & 63 AS int))")
    marks = wanted.groupBy(slot.alias("_slot")).agg(F.bit_or(bit).alias("_bits"))
    return (docs.join(F.broadcast(marks), slot == F.col("_slot")).where(F.col("_bits").bitwiseAND(bit) != 0)
            .select(*docs.columns))


def similar_lines(pairs: DataFrame, lines: DataFrame, docs: DataFrame, rank: Broadcast,
                  similarity: float) -> DataFrame:
    """The later line of each of ``pairs`` (line, earlier) whose word sets are similar enough.

    Only the lines in ``pairs`` are read from the texts again.
    """
    pairs = written(pairs, "line-pairs")
    named = pairs.select("line").union(pairs.select("earlier")).distinct()
    wanted = written(lines.select("row", "place", "line").join(named, "line").groupBy("row").agg(
        F.collect_list(F.struct("place", "line")).alias("wanted")), "lines-to-compare")

    def worded(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        for rows, texts in text_slices(batches):
            lines, wanted = pc.split_pattern(texts, "\n"), rows.column("wanted")
            first = np.repeat(lines.offsets.to_numpy()[:-1], pc.list_value_length(wanted).to_numpy())
            wanted = wanted.flatten()
            line, words = word_sets(lines.flatten().take(pa.array(first + wanted.field("place").to_numpy())), rank.value)
            starts = np.flatnonzero(np.diff(line, prepend=-1))
            ends = np.append(starts, len(line))
            yield pa.RecordBatch.from_arrays(
                [wanted.field("line"), pa.array(np.diff(ends).astype("i4")),
                 pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((ends * 8).astype("i4")),
                                                                  pa.py_buffer(words)]),
                 *map(pa.array, sketches(words, starts, len(WIDE)))],
                ["line", "size", "words", *WIDE])

    schema = "line long, size int, words binary, " + ", ".join(f"{c} long" for c in WIDE)
    known = written(marked_texts(docs, wanted).join(wanted, "row").select("text", "wanted")
                    .mapInArrow(worded, schema), "line-words")
    # A wider sketch rules out long lines, for which the first is too small, before any words are shuffled.
    wide, words = known.drop("words"), known.select("line", "words")
    sizes = F.col("a.size") + F.col("b.size")
    pairs = written(pairs.alias("p").join(wide.alias("a"), F.col("p.line") == F.col("a.line"))
                    .join(wide.alias("b"), F.col("p.earlier") == F.col("b.line"))
                    .where(differing(WIDE) <= sizes - 2 * common_words(sizes, similarity)).select("p.*"), "close-pairs")
    later = pairs.join(words, "line").select(
        F.col("earlier").alias("line"), F.col("line").alias("later"), F.col("words").alias("other"))

    def verified(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for rows in batches:
            found = []
            for line, a, b in zip(*(rows.column(c) for c in ("later", "words", "other"))):
                a, b = np.frombuffer(a.as_buffer(), "u8"), np.frombuffer(b.as_buffer(), "u8")
                common = len(np.intersect1d(a, b, assume_unique=True))
                if common >= similarity * (len(a) + len(b) - common) - 1e-9:
                    found.append(line.as_py())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["line"])

    both = later.join(words, "line").select("later", "words", "other")
    return written(both.mapInArrow(verified, "line long").distinct(), "repeated-lines")


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(row, place) of the lines of ``docs`` (row, text) that repeat an earlier line.

    A line without words never repeats another. ``place`` counts a text's lines from 0.
    """
    rank, place_bits = word_rarity(docs)
    rank = docs.sparkSession.sparkContext.broadcast(rank)
    lines = line_figures(docs, rank, place_bits, similarity)
    firsts = lines.groupBy("k1", "k2").agg(F.min("line").alias("line")).select("line")
    copies = written(lines.select("row", "place", "line").join(firsts, "line", "left_anti"), "copied-lines")
    # Shorter lines are similar only to lines with the same words, which are gone already.
    distinct = written(lines.join(copies.select("line"), "line", "left_anti").where(
        F.col("size") >= int(np.ceil(similarity / (1 - similarity) - 1e-9)))
        .select("line", "size", *SKETCH, "alike", "prefix"), "distinct-lines")

    alike = distinct.select("line", "size", *SKETCH, F.posexplode("alike").alias("hash", "value"))
    earliest = alike.groupBy("hash", "value").agg(
        *(F.min_by(c, "line").alias(c) for c in ("size", *SKETCH)), F.min("line").alias("line"))
    led = (alike.alias("a").join(earliest.alias("b"), ["hash", "value"])
           .where((F.col("b.line") < F.col("a.line")) & may_match(similarity))
           .select(F.col("a.line").alias("line"), F.col("b.line").alias("earlier")).distinct())
    settled = similar_lines(led, lines, docs, rank, similarity)

    marked = distinct.join(settled.withColumn("settled", F.lit(True)), "line", "left").select(
        "line", "size", *SKETCH, F.col("settled").isNotNull().alias("settled"), F.posexplode("prefix").alias("at", "word"))

    # One part after the other, as the shuffled words take more room than the texts.
    pairs = reduce(DataFrame.union, [
        written(sharing_lines(marked.where(F.pmod("word", F.lit(WORD_PARTS)) == part), similarity), "sharing-lines")
        for part in range(WORD_PARTS)])
    similar = settled.union(similar_lines(pairs.distinct(), lines, docs, rank, similarity))
    return (copies.select("row", "place").union(
        lines.select("row", "place", "line").join(similar, "line", "left_semi").select("row", "place")))


def line_report(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, n_lines, n_removed, removed (line numbers from 0, ascending)."""
    source = numbered(docs.select("doc_id", "text"), "row")
    gone = written(repeated_lines(source.select("row", "text"), similarity), "removed-lines").groupBy("row").agg(
        F.array_sort(F.collect_list("place")).alias("removed"))
    sizes = source.select("row", "doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return sizes.join(gone, "row", "left").select(
        "doc_id", F.when(F.col("n_lines") < 0, 0).otherwise(F.col("n_lines")).alias("n_lines"),
        F.size(removed).alias("n_removed"), removed.alias("removed"))


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs``, all columns, with repeated lines taken out of ``text``; a NULL text stays NULL."""
    docs = stored(docs)
    source = numbered(docs.select(F.struct(*docs.columns).alias("doc"), "text"), "row")
    gone = written(repeated_lines(source.select("row", "text"), similarity), "removed-lines")
    places = written(gone.groupBy("row").agg(F.collect_set("place").alias("gone")), "removed")
    split = source.join(places, "row", "left").withColumn("lines", F.split("text", "\n"))
    # Places are taken away as a set: looking each line up in a list would take the square of a long text.
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.array_join(F.transform(left, lambda place: F.get("lines", place)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept)
    return split.select(*[(text if name == "text" else F.col("doc")[name]).alias(name) for name in docs.columns])
