"""Detect benchmark contamination in training documents using winnowing.

A word window's fingerprint is its minimum k-gram hash. Adjacent windows usually share a fingerprint, so each text
has few of them, yet two texts that share a full window always share a fingerprint. Document fingerprints are
checked against a Bloom filter built from the benchmark. Each hit is expanded to the windows that selected it, and
only those are shuffled and joined with the distinct benchmark windows. The benchmark can be of any size.

Each window identifies the set of items containing it by a single hash, ``owners``. This avoids join fan-out: an
instruction repeated in thousands of items matches once per occurrence, and its items are listed once per text.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from wearwatch.errors import UsageError
from wearwatch.llm.arrays import Ragged, change_mask, concat_ranges, sequence_hashes
from wearwatch.llm.blocks import TextBlock, annotate, byte_class, text_digest
from wearwatch.llm.bloom import build_bloom_filter, might_contain
from wearwatch.sources.scratch import compact_checkpoint, staging

_WORD = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
_WINDOW = np.dtype(
    [
        ("start", np.int32),
        ("length", np.int32),
        ("fingerprint", np.uint64),
        ("content", np.uint64),
    ]
)
_WINDOWS = (
    "windows array<struct<start: int, length: int, fingerprint: long, content: long>>"
)
_JOIN_KEY = ["fingerprint", "content", "length"]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Report the overlap between each row of ``docs`` and the benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word is a hit if it is
    part of a match with ``window`` consecutive words of an item, or with an entire shorter item. ``gram`` affects
    only performance. Returns ``doc_id``, ``digest`` (of the text), ``n_words``, ``n_hit``, ``passages`` (matched
    spans as word offsets, end exclusive), the sorted ``item_ids`` and ``contaminated``.

    In both inputs, null and empty texts have no words and long texts are not truncated. Rows with duplicate or null
    ids are each evaluated on their own text. Item ids are deduplicated, and an item with a null id produces hits
    but is not listed. Other columns are ignored, and an empty benchmark matches nothing.
    """
    with staging(docs.sparkSession, "decontamination") as stage:
        item_windows = stage(_item_windows(benchmark, window, gram).distinct())
        window_index = stage(
            item_windows.groupBy(_JOIN_KEY).agg(
                bit_xor(xxhash64("item_id")).alias("owners")
            )
        )
        scanned = stage(_candidate_windows(docs, window_index, gram))

        candidates = scanned.where(size("windows") > 0)
        matches = candidates.select("digest", inline("windows")).join(
            window_index, _JOIN_KEY
        )
        matches_by_digest = matches.groupBy("digest").agg(
            collect_set(struct("start", "length")).alias("windows"),
            collect_set("owners").alias("owners"),
        )
        item_lookup = (
            item_windows.join(window_index, _JOIN_KEY)
            .select("owners", "item_id")
            .distinct()
        )
        hits = _with_item_ids(stage(_with_passages(matches_by_digest)), item_lookup)
        checked = candidates.drop("windows").join(stage(hits), "digest", "left")
        all_docs = checked.unionByName(
            scanned.where(size("windows") == 0).drop("windows"),
            allowMissingColumns=True,
        )

        report = all_docs.select(
            "doc_id",
            "digest",
            "n_words",
            zeroifnull("n_hit").alias("n_hit"),
            coalesce("passages", array()).alias("passages"),
            coalesce("item_ids", array()).alias("item_ids"),
            col("passages").isNotNull().alias("contaminated"),
        )
        return compact_checkpoint(report)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns.

    One confirmed window is enough, so passages and item ids are not collected. Few clean rows are shuffled.
    """
    with staging(docs.sparkSession, "decontamination") as stage:
        window_index = stage(
            _item_windows(benchmark, window, gram).select(_JOIN_KEY).distinct()
        )
        candidates = _candidate_windows(docs, window_index, gram).where(
            size("windows") > 0
        )
        matches = candidates.select("doc_id", "digest", inline("windows")).join(
            window_index, _JOIN_KEY, "left_semi"
        )
        hits = compact_checkpoint(matches.select("doc_id", "digest").distinct())
    is_candidate = might_contain(hits, "doc_id")
    keys = hits.select(struct("doc_id", "digest").alias("key"))
    is_contaminated = struct("doc_id", text_digest().alias("digest")) == keys["key"]
    return docs.where(~is_candidate).union(
        docs.where(is_candidate).join(keys, is_contaminated, "left_anti")
    )


def winnow(words: Ragged, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's starting word position and fingerprint (its minimum k-gram hash)."""
    starts = words.windows(window).values
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    gram = min(gram, window)
    gram_hashes = sequence_hashes(
        words.values, np.arange(len(words.values) - gram + 1), gram
    )
    n_windows = len(words.values) - window + 1
    return (
        starts,
        reduce(
            np.minimum,
            (gram_hashes[i : i + n_windows] for i in range(window - gram + 1)),
        )[starts],
    )


def _item_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    if not 1 <= gram <= window:
        raise UsageError("gram must be between 1 and window")

    def extract_windows(block: TextBlock) -> dict[str, object]:
        words = block.words(_WORD)
        lengths = np.minimum(words.lengths, window)
        window_arrays = []
        for length in sorted({window, *lengths[lengths > 0].tolist()}):
            starts, fingerprints = winnow(words, length, gram)
            length_mask = lengths[words.rows[starts]] == length
            window_arrays.append(
                _expand_to_windows(
                    words, starts[length_mask], length, fingerprints[length_mask]
                )
            )
        return {"windows": _group_by_text(words, np.concatenate(window_arrays))}

    windows = annotate(benchmark.select("item_id", "text"), _WINDOWS, extract_windows)
    return windows.select("item_id", inline("windows")).drop("start")


def _candidate_windows(
    docs: DataFrame, window_index: DataFrame, gram: int
) -> DataFrame:
    """Return every row with its candidate ``windows``, those that pass a Bloom filter built from ``window_index``."""
    lengths = sorted(
        row.length for row in window_index.select("length").distinct().collect()
    )
    bloom_filter = build_bloom_filter(
        window_index.select(explode(array("fingerprint", "content")))
    )

    def find_candidates(block: TextBlock) -> dict[str, object]:
        words = block.words(_WORD)
        window_arrays = [np.zeros(0, _WINDOW)]
        for length in lengths:
            starts, fingerprints = winnow(words, length, gram)
            run_starts = np.flatnonzero(change_mask(fingerprints))
            is_hit = bloom_filter.may_hold(fingerprints[run_starts])
            candidate_idx = concat_ranges(
                run_starts[is_hit], np.diff(run_starts, append=len(starts))[is_hit]
            )
            windows = _expand_to_windows(
                words, starts[candidate_idx], length, fingerprints[candidate_idx]
            )
            window_arrays.append(windows[bloom_filter.may_hold(windows["content"])])
        return {
            "n_words": words.lengths,
            "windows": _group_by_text(words, np.concatenate(window_arrays)),
        }

    scanned = annotate(
        docs.select("doc_id", "text"), f"n_words long, {_WINDOWS}", find_candidates
    )
    return scanned.select("doc_id", text_digest().alias("digest"), "n_words", "windows")


def _expand_to_windows(
    words: Ragged, starts: np.ndarray, length: int, fingerprints: np.ndarray
) -> np.ndarray:
    """Build the full window record for each fingerprint, including a hash of all the window's words."""
    columns = [
        starts,
        np.full(len(starts), length),
        fingerprints,
        sequence_hashes(words.values, starts, length),
    ]
    return np.rec.fromarrays(columns, dtype=_WINDOW)


def _group_by_text(words: Ragged, windows: np.ndarray) -> object:
    """Group windows into one list per text, with start offsets relative to the text's first word."""
    rows = np.searchsorted(words.offsets, windows["start"], side="right") - 1
    windows["start"] -= words.offsets[rows]
    return Ragged.from_rows(windows, rows, len(words.lengths)).to_arrow()


def _with_item_ids(hits: DataFrame, item_lookup: DataFrame) -> DataFrame:
    """Replace the ``owners`` hashes with the sorted ids of the items they represent."""
    matched_items = hits.select("digest", explode("owners").alias("owners")).join(
        item_lookup, "owners"
    )
    item_ids = matched_items.groupBy("digest").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return hits.drop("owners").join(item_ids, "digest")


def _with_passages(hits: DataFrame) -> DataFrame:
    """Replace ``windows`` with ``n_hit`` (the number of words covered) and ``passages`` (their contiguous spans)."""
    positions = transform(
        "windows",
        lambda span: sequence(span["start"], span["start"] + span["length"] - 1),
    )

    def find_boundaries(step: int) -> Column:
        return F.filter(
            "covered",
            lambda position, i: ~get("covered", i + step).eqNullSafe(position + step),
        )

    def make_passage(first: Column, last: Column) -> Column:
        return struct(first.alias("start"), (last + 1).alias("end"))

    spans = zip_with(find_boundaries(-1), find_boundaries(1), make_passage)
    covered = hits.withColumn("covered", sort_array(array_distinct(flatten(positions))))
    return covered.withColumns(
        {"n_hit": size("covered").cast("long"), "passages": spans}
    ).drop("windows", "covered")
