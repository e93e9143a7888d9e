"""Phrases whose words belong together, counted with an FM-index over the words of each shard."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlog.llm.shingles import word_hashes
from flatlog.session import stored

#: Bytes of text that a task indexes at once.
SHARD_BYTES = 6_000_000
#: Bits of the numbers that stand for phrases in the table of frequent ones, and in each part of it.
TABLE_BITS, PART_BITS = 27, 20
#: Groups in which a language's phrases are ranked before the best of them are ranked together.
RANK_GROUPS = 256
#: Stands for the end of a piece; all other separators are turned into it.
END = b","
_SEPARATORS = b".,;:!?\x0a\x0b\x0c\x0d"
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else END[0] if c in _SEPARATORS else c for c in range(256))


class _Side:
    """One direction of the index: places in the order of the words read from them in that direction.

    ``beside`` is the word on the other side of each place (the Burrows-Wheeler transform), and
    ``jump`` leads from a place to that word's own place.  Places are only ordered by ``depth``
    words, which is enough for phrases of that length.
    """

    def __init__(self, words: np.ndarray, depth: int, step: int) -> None:
        order = np.lexsort([np.roll(words, -step * i) for i in reversed(range(depth))])
        self.beside = np.roll(words, step)[order]
        self.jump = np.empty(len(words), np.int64)
        self.jump[np.argsort(self.beside, kind="stable")] = np.arange(len(words))


def _extended(side: _Side, near: np.ndarray, far: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """All extensions, by one word, of phrases that fill the intervals from ``near`` in ``side``.

    ``far`` is where their intervals start in the other direction.  Returns the number of the phrase
    extended, the new word, and the new phrase's ``near``, ``far`` and ``sizes``.
    """
    before = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    places = np.arange(len(owner)) + (near - before)[owner]
    pair = owner * (int(side.beside.max()) + 1) + side.beside[places]
    order = np.argsort(pair, kind="stable")
    starts = np.flatnonzero(np.diff(pair[order], prepend=-1))
    counts = np.diff(starts, append=len(order))
    first = order[starts]
    owner, word = owner[first], side.beside[places[first]]
    # In the other direction, a phrase's places are in the order of the word that follows it there.
    found = owner, word, side.jump[places[first]], far[owner] + starts - before[owner], counts
    inside = word != 0
    return tuple(values[inside] for values in found)


def count_phrases(
    words: np.ndarray, length: int, may_occur: Callable[[list[np.ndarray]], np.ndarray] | None = None
) -> tuple[list[np.ndarray], np.ndarray]:
    """All phrases of ``length`` words (one array per word), and how often each occurs.

    ``words`` are numbers from 0, where 0 ends a piece; it comes first and last.  Phrases grow to
    the right and to the left by turns, so each one's interval is kept in both directions.  Shorter
    phrases that fail ``may_occur`` aren't extended, nor are phrases returned that end in one.
    """
    sizes = np.bincount(words)
    starts = np.cumsum(sizes) - sizes
    phrase, sizes = [np.arange(1, len(sizes))], sizes[1:]
    right = left = starts[1:]
    if length > 1:
        to_right, to_left = _Side(words, length, 1), _Side(words, length, -1)
    for grown in range(2, length + 1):
        if grown % 2 == 0:
            owner, word, left, right, sizes = _extended(to_left, left, right, sizes)
            phrase = [*(part[owner] for part in phrase), word]
        else:
            owner, word, right, left, sizes = _extended(to_right, right, left, sizes)
            phrase = [word, *(part[owner] for part in phrase)]
        if may_occur is not None and grown > 2:
            kept = may_occur(phrase[1:]) & may_occur(phrase[:-1])
            phrase, right, left, sizes = [part[kept] for part in phrase], right[kept], left[kept], sizes[kept]
        if may_occur is not None and grown < length:
            kept = may_occur(phrase)
            phrase, right, left, sizes = [part[kept] for part in phrase], right[kept], left[kept], sizes[kept]
    return phrase, sizes


def _slots(lang_hashes: np.ndarray | int, word_hashes: list[np.ndarray]) -> np.ndarray:
    """Where phrases stand in the table of frequent ones, from the hashes of their words."""
    value = np.asarray(lang_hashes, np.uint64)
    for hashes in word_hashes:
        value = (value ^ (value >> np.uint64(29)) ^ hashes) * np.uint64(0x9E3779B97F4A7C15)
    return (value >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _lang_hash(lang: str) -> int:
    return zlib.crc32(lang.encode())


def _frequent_table(phrases: DataFrame, length: int) -> np.ndarray:
    """One bit for each hash of a phrase, set for the frequent ones: as large for any number of them.

    Some others share their bits.  They are counted in vain and dropped by their count.
    """

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array([_lang_hash(lang) for lang in batch.column(0).to_pylist()], np.uint64)
            hashes = word_hashes(" ".join(batch.column(1).to_pylist()).encode()).reshape(-1, length)
            found = np.unique(_slots(langs, list(hashes.T)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found >> PART_BITS), pa.array(found & (2**PART_BITS - 1))], ["part", "bit"]
            )

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(2**PART_BITS, bool)
        bits[rows["bit"]] = True
        return pd.DataFrame({"part": rows["part"][:1], "bits": [np.packbits(bits).tobytes()]})

    parts = phrases.select("lang", "phrase").mapInArrow(slots, "part bigint, bit bigint").distinct()
    table = np.zeros((2 ** (TABLE_BITS - PART_BITS), 2**PART_BITS // 8), np.uint8)
    for part, bits in parts.groupBy("part").applyInPandas(packed, "part bigint, bits binary").collect():
        table[part] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1)


def _parts(text: bytes | None) -> Iterator[bytes]:
    """A text in lower case with one sign for all ends of pieces; long ones in several parts, cut between pieces."""
    text, start = (text or b"").translate(_FOLDED), 0
    while start < len(text):
        end = text.find(END, start + SHARD_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].replace(END, b" , ")
        start = end


def _shard_counts(lang: str, parts: list[bytes], length: int, tables: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counts of a shard's phrases of ``length`` words, as far as all that they hold may be frequent."""
    shard = pa.array([b" , ".join([b"", *parts, b""])], pa.binary()).cast(pa.string())
    encoded = pc.ascii_split_whitespace(shard).flatten().dictionary_encode()
    texts, numbers = encoded.dictionary, encoded.indices.to_numpy()
    is_word = ~pc.is_in(texts, pa.array(["", ","])).to_numpy(zero_copy_only=False)
    if length == 1:
        yield _batch(lang, pa.array([""]), np.array([np.count_nonzero(is_word[numbers])]))
    hashes = np.zeros(len(texts), np.uint64)
    hashes[is_word] = word_hashes(" ".join(texts.filter(pa.array(is_word)).to_pylist()).encode())

    def may_occur(phrase: list[np.ndarray]) -> np.ndarray:
        slots = _slots(_lang_hash(lang), [hashes[part] for part in phrase])
        return (tables[len(phrase) - 1][slots >> 3] >> (7 - (slots & 7)) & 1).astype(bool)

    # Words that are too rare end a piece, like separators.
    kept = is_word & may_occur([np.arange(len(texts))]) if length > 1 else is_word
    texts, hashes = texts.filter(pa.array(kept)), np.concatenate([[np.uint64(0)], hashes[kept]])
    words = np.where(kept, np.cumsum(kept), 0)[numbers]
    if length > 2:
        pairs = np.append((words[:-1] != 0) & (words[1:] != 0) & may_occur([words[:-1], words[1:]]), False)
        words = np.where(pairs | np.roll(pairs, 1), words, 0)
    words = np.append(words[(words != 0) | (np.roll(words, 1) != 0)], 0)
    phrase, counts = count_phrases(np.append(0, words), length, may_occur)
    for start in range(0, len(counts), 100_000):
        chosen = [texts.take(pa.array(part[start : start + 100_000] - 1)) for part in phrase]
        yield _batch(lang, pc.binary_join_element_wise(*chosen, " "), counts[start : start + 100_000])


def _batch(lang: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(phrases), pa.string()), phrases, pa.array(counts, pa.int64())], ["lang", "phrase", "count"]
    )


def _counts(texts: DataFrame, length: int, tables: Broadcast) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of phrases of ``length`` words over all shards."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[str, list[bytes]] = defaultdict(list)
        held = 0
        for batch in batches:
            for lang, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for part in _parts(body):
                    shards[lang].append(part)
                    held += len(part)
                    if held >= SHARD_BYTES:
                        for name in list(shards):
                            yield from _shard_counts(name, shards.pop(name), length, tables.value)
                        held = 0
        for name in list(shards):
            yield from _shard_counts(name, shards.pop(name), length, tables.value)

    counted = texts.mapInArrow(run, "lang string, phrase string, count bigint")
    return counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def phrase_counts(
    documents: DataFrame, *, most_words: int = 3, least_count: int = 10, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of all phrases that occur ``least_count`` times in a language.

    A-Z are lower-cased.  Texts are cut at ``. , ; : ! ?`` and line ends into pieces, and these at
    spaces and tabs into words; phrases lie within a piece.  The empty phrase counts all words,
    however few.  A null language is ``und``; null and empty texts have no words.

    Each length takes a pass over the texts, which only counts phrases whose shorter ones may be frequent.
    """
    texts = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")), F.col(text).cast("binary"))
    context, tables, found = documents.sparkSession.sparkContext, [], []
    for length in range(1, most_words + 1):
        shared = context.broadcast(tables)
        counts = _counts(texts, length, shared)
        frequent = (F.col("count") >= least_count) | ((F.col("phrase") == "") & (F.col("count") > 0))
        found.append(stored(counts.where(frequent), "phrases"))
        shared.destroy()
        if length < most_words:
            tables.append(_frequent_table(found[-1].where("phrase <> ''"), length))
    return reduce(DataFrame.unionAll, found)


def _joined(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(
    documents: DataFrame,
    *,
    most_words: int = 3,
    least_count: int = 10,
    covered_percent: int = 50,
    per_language: int = 2000,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Each language's ``per_language`` phrases of several words that are most tightly bound.

    A phrase that occurs ``a`` times can be cut in two parts that occur ``l`` and ``r`` times; its
    ``score`` is the least ``1000000 * a * a / (l * r)`` of all cuts, rounded down, and 1000000 if
    no part ever occurs without the other.  A phrase is left out if a longer one that holds it
    occurs at least ``covered_percent`` as often.  ``n`` counts the language's words.  For texts,
    pieces and nulls see :func:`phrase_counts`; repeated rows count each time.  Ties go to the more
    frequent phrase, then by bytes; a language without such phrases has no rows.
    """
    counts = phrase_counts(documents, most_words=most_words, least_count=least_count, text=text, lang=lang)
    words = F.split("phrase", " ")
    phrases = counts.withColumn("words", words).where(F.size("words") > 1)

    # The parts of a frequent phrase are frequent, so their counts are at hand.
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang",
        "phrase",
        F.col("count").alias("a"),
        "k",
        _joined("words", F.lit(1), F.col("k")).alias("first"),
        _joined("words", F.col("k") + 1, F.size("words")).alias("rest"),
    )
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
    # The products pass 64 bits; the quotient is at most 1000000.
    a, l, r = (F.col(name).cast("decimal(19,0)") for name in "alr")
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # Every shorter phrase inside each phrase, with the larger one's count.
    length = F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("length")
    inner = phrases.where(F.size("words") > 2).select("lang", "count", "words", length)
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
    inner = inner.groupBy("lang", _joined("words", F.col("start"), F.col("length")).alias("phrase"))
    scored = weakest.join(inner.agg(F.max("count").alias("longer")), ["lang", "phrase"], "left")
    scored = scored.where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    in_group = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(in_group)).where(F.col("rank") <= per_language)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return (
        ranked.where(F.col("rank") <= per_language)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
