"""Find benchmark passages in documents with Wu-Manber multi-pattern search."""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlog.llm.batches import add_columns

#: Words of a benchmark window.
WINDOW_WORDS = 10
#: Distinct windows searched for at once; more are searched block by block.
WINDOWS_PER_BLOCK = 200_000
#: Bytes of the text block that the shift table is keyed by.
SHIFT_BLOCK = 8
#: Windows are searched in classes by least length, so that short ones don't shorten all shifts.
LENGTH_CLASSES = (32, 16, 0)

_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of digits, letters A-Z in lower case, and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split() if text else []


class WindowSearch:
    """Wu-Manber search for many windows, each a run of words with one space on either side.

    Per length class, ``shifts`` tells for the last bytes before a position how far the next
    possible end of a window's first bytes lies.  At shift 0, the bucket of that block holds the
    windows to compare, by their first bytes.
    """

    def __init__(self, windows: dict[bytes, tuple[str, ...]]):
        self.windows = windows
        classes: dict[int, list[bytes]] = defaultdict(list)
        for window in windows:
            classes[next(low for low in LENGTH_CLASSES if len(window) >= low)].append(window)
        self.classes = [self._tables(members) for members in classes.values()]

    @staticmethod
    def _tables(windows: list[bytes]) -> tuple:
        head = min(map(len, windows))
        block = min(SHIFT_BLOCK, head)
        shifts: dict[bytes, int] = {}
        buckets: dict[bytes, dict[bytes, list[bytes]]] = defaultdict(lambda: defaultdict(list))
        for window in windows:
            for end in range(block, head + 1):
                part = window[end - block : end]
                shifts[part] = min(shifts.get(part, head), head - end)
            buckets[window[head - block : head]][window[:head]].append(window)
        return head, block, head - block + 1, shifts, buckets

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Start and window of every occurrence in ``text``, which has one space around each word."""
        for head, block, longest, shifts, buckets in self.classes:
            end, shift_of = head, shifts.get
            while end <= len(text):
                part = text[end - block : end]
                shift = shift_of(part, longest)
                if shift:
                    end += shift
                    continue
                start = end - head
                for window in buckets[part].get(text[start:end], ()):
                    if text.startswith(window, start):
                        yield start, window
                end += 1


def benchmark_windows(benchmark: DataFrame, item: str, text: str, window_words: int) -> DataFrame:
    """One row per item and window: every run of ``window_words`` words, or all words if fewer."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = words_of(body)
                starts = range(max(1, len(words) - window_words + 1)) if words else ()
                windows = {b" " + b" ".join(words[i : i + window_words]) + b" " for i in starts}
                yield pa.RecordBatch.from_pydict(
                    {"item": pa.array([name] * len(windows), pa.string()), "window": pa.array(windows, pa.binary())}
                )

    columns = benchmark.select(F.col(item).cast("string"), F.col(text).cast("binary"))
    return columns.mapInArrow(cut, "item string, window binary")


def _windows_in_blocks(windows: DataFrame, per_block: int) -> list[Broadcast]:
    """The windows with their items, broadcast in blocks of about ``per_block``."""
    spark = windows.sparkSession
    blocks = -(-windows.select("window").distinct().count() // per_block)
    sent = []
    for block in range(blocks):
        items: dict[bytes, set] = defaultdict(set)
        in_block = F.pmod(F.xxhash64("window"), F.lit(blocks)) == block
        for row in windows.where(in_block).toLocalIterator():
            items[bytes(row.window)].add(row.item)
        sent.append(spark.sparkContext.broadcast({w: tuple(i - {None}) for w, i in items.items()}))
    return sent


@functools.lru_cache(maxsize=1)
def _search_of(block: Broadcast) -> WindowSearch:
    return WindowSearch(block.value)


def _find_in(text: bytes | None, found: dict, search: WindowSearch, spans: list, least_words: int) -> None:
    """Add the hit word spans and the items whose windows occur in ``text``.

    A window of fewer than ``least_words`` words counts only if it is the whole text.
    """
    at, word = 0, 0
    last = 0
    for start, window in search.find(text):
        if window.count(b" ") <= least_words and len(window) < len(text):
            continue
        if start < last:  # the next length class starts over
            at, word = 0, 0
        last = start
        word += text.count(b" ", at, start)
        at = start
        spans.append((word, word + window.count(b" ") - 1))
        found[window] = search.windows[window]


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    windows_per_block: int = WINDOWS_PER_BLOCK,
    short_items_anywhere: bool = True,
) -> DataFrame:
    """``documents`` with the benchmark passages that each whole text contains.

    Adds ``n_words``; ``hit_spans``, the merged word ranges ``[first, after)`` covered by
    benchmark windows; and ``items``, the ids of the items found, sorted as strings.  Documents
    are never shuffled.  A null or wordless text has no words and no hits.  A benchmark item
    without words is never found; one with a null id marks words but isn't listed.  Equal ids
    count once; repeated documents each get their row.

    An item of fewer than ``window_words`` words, such as "Yes", is found wherever its words occur;
    without ``short_items_anywhere``, only in a text that has no other words.
    """
    windows = benchmark_windows(benchmark, item, item_text, window_words)
    blocks = _windows_in_blocks(windows, windows_per_block)
    least_words = 1 if short_items_anywhere else window_words

    def search(column: pa.Array) -> list[list]:
        words = [words_of(body) for body in column.cast(pa.binary()).to_pylist()]
        spans: list[list] = [[] for _ in words]
        found: list[dict] = [{} for _ in words]
        for block in blocks:
            finder = _search_of(block)
            for i, own in enumerate(words):
                if own:
                    _find_in(b" " + b" ".join(own) + b" ", found[i], finder, spans[i], least_words)
        items = [sorted(set().union(*own.values())) for own in found]
        return [[len(own) for own in words], [_merged(own) for own in spans], items]

    return add_columns(
        documents,
        "n_words bigint, hit_spans array<struct<first: bigint, after: bigint>>, items array<string>",
        text,
        search,
    )


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    merged: list[dict] = []
    for first, after in sorted(spans):
        if merged and first <= merged[-1]["after"]:
            merged[-1]["after"] = max(after, merged[-1]["after"])
        else:
            merged.append({"first": first, "after": after})
    return merged
