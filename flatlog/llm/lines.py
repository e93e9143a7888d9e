"""Remove lines that repeat an earlier one or nearly do, found by a deletion-neighbourhood join.

DataFrame functions only.  Two lines are near copies if they are equal once at most one word is
removed from each, with some word left, and few letters differ: the shorter the line, the fewer.
Where a script has no spaces between words, each letter counts as a word.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlog.session import stored

#: Near copies may differ by as many letters as the shorter one has beyond SHORT_LINE, but by MOST_EDITS at most.
SHORT_LINE, MOST_EDITS = 20, 32
#: Lines of fewer words are compared without a look at their thirds, which many others share.
LEAST_WORDS_FOR_THIRDS = 12
#: Lines that a task compares with all others of their variant; more are shared out among several.
LINES_PER_TASK = 1000
#: White space inside a line.
SPACES = " \t\r\x0b\x0c"
#: Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
#: Code point ranges, as a look at each letter's script takes several times longer.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"


def _text_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(doc_id, text)


def _words(line: Column) -> Column:
    # Most lines have only plain spaces and no letter of such a script: regular expressions are left to the others.
    beyond = (F.octet_length(line) > F.length(line)) & line.rlike(r"[\u0E00-\x{3FFFF}]")
    spaced = F.when(beyond, F.regexp_replace(line, UNSPACED, " $1 ")).otherwise(line)
    plain = ~reduce(or_, (F.contains(line, F.lit(space)) for space in SPACES[1:]))
    words = F.when(plain, F.split(spaced, " ")).otherwise(F.split(spaced, f"[{SPACES}]"))
    return F.array_remove(words, "")


def _with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _combined(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("bigint"), lambda all_, one: all_.bitwiseXOR(one))


def _thirds(words: Column) -> Column:
    """Three hashes, of which lines share one if they are equal without a word of each, in any order.

    Words are dealt into three sets by their hash, and each line's own word changes one set at most.
    """

    def third(hashes: Column, number: int) -> Column:
        return _combined(F.filter(hashes, lambda one: F.pmod(one, F.lit(3)) == number))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return _with_value(hashes, lambda all_: F.array(*(third(all_, number) for number in range(3))))


def _variants(words: Column) -> Column:
    """Hashes of a line as it is and without each of its words, if others are left.

    A line's hash combines those of all neighbouring words, so that taking out a word changes three of them only.
    """

    def of_links(padded: Column, links: Column, whole: Column) -> Column:
        def without(at: Column) -> Column:
            joined = F.xxhash64(F.get(padded, at), F.get(padded, at + 2))
            return whole.bitwiseXOR(F.get(links, at)).bitwiseXOR(F.get(links, at + 1)).bitwiseXOR(joined)

        shorter = F.transform(F.sequence(F.lit(0), F.size(padded) - 3), without)
        return F.when(F.size(padded) > 3, F.concat(F.array(whole), shorter)).otherwise(F.array(whole))

    def of_hashes(padded: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(padded) - 2)
        links = F.transform(places, lambda at: F.xxhash64(F.get(padded, at), F.get(padded, at + 1)))
        return _with_value(links, lambda links: _with_value(_combined(links), lambda whole: of_links(padded, links, whole)))

    edge = F.array(F.lit(0).cast("bigint"))
    return _with_value(F.concat(edge, F.transform(words, lambda word: F.xxhash64(word)), edge), of_hashes)


def _alike(line: Column, other: Column) -> Column:
    """Whether few letters differ."""
    allowed = F.least(F.length(line), F.length(other)) - SHORT_LINE
    return _with_value(F.levenshtein(line, other, MOST_EDITS), lambda edits: (edits >= 0) & (edits <= allowed))


def _like_any_earlier(unlike: DataFrame, variants: DataFrame, content: DataFrame) -> DataFrame:
    """``number`` of the ``unlike`` lines that are near copies of any earlier line with a common variant.

    Every such pair is compared inside the join, so that pairs take no room.
    """
    later = variants.join(unlike, "number", "left_semi")
    parts = F.ceil(F.count("*") / LINES_PER_TASK).cast("int").alias("parts")
    groups = stored(later.groupBy("variant").agg(parts), "open-variants")
    content = content.select("number", "content")
    later = later.join(groups, "variant").withColumn("part", F.pmod(F.xxhash64("number"), "parts").cast("int"))
    later = later.drop("parts").join(content, "number")
    earlier = variants.join(groups, "variant").join(content, "number")
    part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    earlier = earlier.select("variant", part, F.col("number").alias("first"), F.col("content").alias("first_content"))
    pairs = later.join(earlier, ["variant", "part"]).where("first < number")
    return pairs.where(_alike(F.col("content"), F.col("first_content"))).select("number")


def _comparable_lines(texts: DataFrame, lines: DataFrame, earliest: DataFrame) -> DataFrame:
    """The distinct lines that can have a near copy: ``place``, ``content`` and ``number``, which has the order of places."""
    # Only lines that share a third of their words with another can have a near copy.
    # Near copies of the shortest lines looked at may have a word less.
    thirds = lines.where(F.col("n_words") >= LEAST_WORDS_FOR_THIRDS - 1).select("line_key", F.explode("thirds").alias("third"))
    thirds = thirds.repartition("third")
    shared = thirds.groupBy("third").agg(F.min("line_key").alias("low"), F.max("line_key").alias("high"))
    near = thirds.join(shared.where("low <> high").select("third"), "third").select("line_key")
    short = lines.where((F.col("n_words") < LEAST_WORDS_FOR_THIRDS) & F.col("thirds").isNotNull()).select("line_key")
    places = earliest.join(near.unionAll(short).distinct(), "line_key", "left_semi").select("first.text_key", "first.line")
    by_text = stored(places.groupBy("text_key").agg(F.collect_set("line").alias("lines")), "comparable-places")

    content = texts.join(by_text, "text_key").withColumn("all", F.split("text", "\n"))
    content = content.select("doc_id", "text_key", "all", F.explode("lines").alias("line"))
    place = F.struct("doc_id", "text_key", "line").alias("place")
    # Repeated rows have the same lines, of which one is enough.
    content = content.select(place, F.get("all", "line").alias("content")).distinct()
    in_order = content.repartitionByRange("place").sortWithinPartitions("place")
    return stored(in_order.withColumn("number", F.monotonically_increasing_id()), "comparable-lines")


def find_repeated_lines(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The lines that repeat an earlier one: ``text_key`` of their document, and ``line`` from 0.

    Lines are in order of document id, then place.  A line goes if one with equal words came before, or if
    it is a near copy of any earlier line; of lines with equal words, the first one's letters count.  Lines
    of up to ``SHORT_LINE`` letters go only if equal.  Blank lines stay.  Null texts have no lines; a null id comes first; rows with equal id and text do not remove each
    other's lines.
    """
    texts = documents.select(
        F.col(doc_id).alias("doc_id"), _text_key(doc_id, text).alias("text_key"), F.col(text).alias("text")
    )
    lines = texts.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    lines = lines.where(F.btrim("content", F.lit(SPACES)) != "").withColumn("words", _words(F.col("content")))
    n_words = F.size("words")
    compared = F.length("content") > SHORT_LINE
    few = F.array().cast("array<bigint>")
    thirds = F.when(n_words < LEAST_WORDS_FOR_THIRDS - 1, few).otherwise(_thirds(F.col("words")))
    lines = lines.select(
        F.struct("doc_id", "text_key", "line").alias("place"),
        n_words.alias("n_words"),
        F.xxhash64("words").alias("line_key"),
        F.when(compared, thirds).alias("thirds"),
    )
    lines = stored(lines, "lines")

    earliest = lines.groupBy("line_key", "n_words").agg(F.min("place").alias("first"), F.count("*").alias("copies"))
    earliest = stored(earliest, "distinct-lines")
    repeated = earliest.where("copies > 1").select("line_key", "n_words", "first")
    equal = lines.join(repeated, ["line_key", "n_words"]).where("place <> first").select("place")

    content = _comparable_lines(texts, lines, earliest)
    # A line of repeated words has the same variant several times.
    hashes = F.array_distinct(_variants(_words(F.col("content"))))
    # Spread once, for the groups and for the join with them.
    variants = content.select("number", F.explode(hashes).alias("variant")).repartition("variant")
    groups = variants.groupBy("variant").agg(F.min("number").alias("first"), F.max("number").alias("last"))
    variants = stored(variants.join(groups.where("first < last").drop("last"), "variant"), "shared-variants")

    # Most near copies are like the earliest line with a common variant.  Only the others are compared with all.
    pairs = variants.where("first < number").groupBy("number").agg(F.min("first").alias("first"))
    text = content.select("number", "content")
    both = pairs.join(text, "number").join(text.toDF("first", "first_content"), "first")
    compared = both.select("number", _alike(F.col("content"), F.col("first_content")).alias("alike"))
    compared = stored(compared, "compared-lines")
    unlike = stored(compared.where("not alike").select("number"), "unlike-lines")
    again = _like_any_earlier(unlike, variants.select("variant", "number"), content)
    alike = compared.where("alike").select("number").unionAll(again)
    alike = content.select("number", "place").join(alike, "number", "left_semi").select("place")
    return equal.unionAll(alike).distinct().select("place.text_key", "place.line")


def remove_repeated_lines(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without the lines that ``find_repeated_lines`` finds; all documents stay.

    Adds ``removed_lines``, the sorted numbers (from 0) of the lines taken out of the text.
    """
    found = find_repeated_lines(documents, doc_id=doc_id, text=text)
    removed = found.groupBy("text_key").agg(F.sort_array(F.collect_set("line")).alias("removed_lines"))
    # Once written, its size is known: if it is small, the texts need no shuffle.
    removed = stored(removed, "removed-lines")
    joined = documents.drop("removed_lines", "text_key").withColumn("text_key", _text_key(doc_id, text))
    kept = F.filter(F.split(text, "\n"), lambda _, line: ~F.array_contains("removed_lines", line))
    return (
        joined.join(removed, "text_key", "left")
        .withColumn(text, F.when(F.col("removed_lines").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
        .drop("text_key")
    )
