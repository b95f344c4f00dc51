"""Exact substring deduplication using fixed-block anchors.

Each text is split into non-overlapping blocks of half a window, so every window contains a full
block. These *anchors* are indexed, and every block-length n-gram probes the index. A repeated
window must contain a hit, so each hit is extended to the windows that contain it, and windows
confirmed to occur at least twice are merged into maximal repeated spans.

Documents are partitioned into *shards* by id and fingerprints into *buckets* by value, both of
bounded size. Each shard sends one packed message per bucket, with at most two copies of any
fingerprint. Even a passage shared by a third of the corpus therefore costs only two entries per
shard, and its occurrences are never compared pairwise. Rows with too many duplicates to fit in one
shard skip the shuffle, and a single representative (``stand_in``) is searched instead.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from isotherm.llm.frames import lookup_join, row_digest, clean_text
from isotherm.llm.words import (
    GOLDEN_GAMMA,
    Words,
    hash_isin,
    limit_duplicates,
    chunk_texts,
    split_words,
    hash_windows,
)
from isotherm.operators.grouping import aggregate
from isotherm.sources.storage import materialize

MESSAGE_SCHEMA = "shard long, bucket long, keys binary, anchors binary"
REPLY_SCHEMA = "shard long, keys binary"
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 35,
    shard_bytes: int = 4 << 20,
    bucket_bytes: int = 24 << 20,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, within and across documents. Repeats are detected on the original
    input only. Returns ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (maximal repeats as
    end-exclusive word offsets) and the remaining ``text`` with its whitespace preserved.

    Each input row is a separate document, even if its id is null or duplicated, so duplicate rows
    count as repeats of each other. Null text is treated as empty, text shorter than a window is
    unchanged, and other columns are ignored. Empty input returns an empty DataFrame. Windows are
    compared by two independent 64-bit fingerprints, one of which determines the bucket.

    ``shard_bytes`` and ``bucket_bytes`` set how much text a task holds words and fingerprints for,
    respectively. They bound memory use and do not affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    rows = docs.select("doc_id", clean_text().alias("text"), row_digest().alias("row"))
    sizes = aggregate(
        rows, ["row"], "count(*) AS copies", "sum(octet_length(text) + 16) AS size"
    )
    sizes = materialize(
        sizes.selectExpr("*", f"copies > 1 AND size > {shard_bytes} AS crowded")
    )
    total_bytes, has_skew = sizes.selectExpr(
        "coalesce(sum(size), 0)", "any(crowded)"
    ).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    search = _Search(window, buckets=max(total_bytes // bucket_bytes, parallelism))
    shard = pmod("row", lit(max(total_bytes // shard_bytes, parallelism)))
    columns = (shard.alias("shard"), "doc_id", "text", lit(False).alias("stand_in"))
    if not has_skew:
        return _deduplicate_shards(rows.select(*columns), search)

    rows, hot_key = lookup_join(
        rows, sizes.filter("crowded").select("row"), row=col("row")
    )
    skewed_rows, regular_rows = (
        rows.filter(hot_key.isNull() == is_regular).select(*columns)
        for is_regular in (False, True)
    )
    representatives = skewed_rows.distinct().withColumn("stand_in", lit(True))
    skewed_results = skewed_rows.mapInArrow(
        lambda batches: search.cut_copies(batches), _result_schema(rows)
    )
    return _deduplicate_shards(regular_rows.union(representatives), search).union(
        skewed_results
    )


def _deduplicate_shards(shards: DataFrame, search: "_Search") -> DataFrame:
    def cogroup_replies(replies: DataFrame):
        return shards.groupBy("shard").cogroup(replies.groupBy("shard"))

    probes = shards.groupBy("shard").applyInArrow(
        lambda rows: search.probe(rows), MESSAGE_SCHEMA
    )
    hits = probes.groupBy("bucket").applyInArrow(_find_repeated_anchors, REPLY_SCHEMA)
    windows = cogroup_replies(hits).applyInArrow(
        lambda rows, replies: search.extend(rows, replies), MESSAGE_SCHEMA
    )
    repeats = windows.groupBy("bucket").applyInArrow(
        _find_repeated_windows, REPLY_SCHEMA
    )
    return cogroup_replies(repeats).applyInArrow(
        lambda rows, replies: search.cut(rows, replies), _result_schema(shards)
    )


def _result_schema(df: DataFrame) -> str:
    return (
        f"doc_id {dict(df.dtypes)['doc_id']}, n_words long, n_removed long, "
        "spans array<struct<start: long, end: long>>, text string"
    )


class _Search:
    """Implements the three per-shard passes: probe anchors, extend hits and remove repeats."""

    def __init__(self, window: int, buckets: int):
        self.window = window
        self.block = (window + 1) // 2
        self.buckets = buckets

    def probe(self, shard: pa.Table) -> pa.Table:
        """Emit the shard's anchor and rolling probe fingerprints, one message per bucket."""
        words = split_words(shard["text"])
        starts, keys = self._block_keys(words, words.hashes())
        is_aligned = words.positions()[starts] % self.block == 0
        probes = limit_duplicates(keys, 2)
        anchors = limit_duplicates(keys[is_aligned])
        return self._messages(
            shard,
            self._pack(probes >> 32, probes.astype(np.uint32)),
            self._pack(anchors >> 32, anchors.astype(np.uint32)),
        )

    def extend(self, shard: pa.Table, hits: pa.Table) -> pa.Table:
        """Extend each hit left and right, and emit fingerprints of the candidate windows."""
        words = split_words(shard["text"])
        hashes = words.hashes()
        starts, keys = self._block_keys(words, hashes)
        hit_starts = starts[hash_isin(keys, _unpack(hits["keys"], np.uint64))]
        min_starts = np.maximum(hit_starts - (self.window - self.block), 0)
        starts = words.window_starts(self.window)
        starts = starts[_range_mask(min_starts, hit_starts + 1, len(hashes))[starts]]

        keys = hash_windows(hashes, self.window)[starts]
        buckets = (
            hash_windows(hashes ^ GOLDEN_GAMMA, self.window)[starts] % self.buckets
        )
        order = np.argsort(buckets)
        return self._messages(shard, self._pack(buckets[order], keys[order]), {})

    def cut(self, shard: pa.Table, repeats: pa.Table) -> pa.Table:
        words = split_words(shard["text"])
        starts = words.window_starts(self.window)
        keys = hash_windows(words.hashes(), self.window)[starts]
        starts = starts[hash_isin(keys, _unpack(repeats["keys"], np.uint64))]
        return self._without(shard, words, starts).filter(pc.invert(shard["stand_in"]))

    def cut_copies(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Remove all windows from known duplicate rows, skipping the search."""
        for batch in filter(len, batches):
            for texts in chunk_texts(batch["text"]):
                rows = batch[: len(texts)]
                batch = batch[len(texts) :]
                words = split_words(texts)
                yield from self._without(
                    rows, words, words.window_starts(self.window)
                ).to_batches()

    def _without(
        self, rows: pa.Table | pa.RecordBatch, words: Words, starts: np.ndarray
    ) -> pa.Table:
        """Build the result table for ``rows``, removing the windows that begin at ``starts``."""
        is_removed = _range_mask(starts, starts + self.window, len(words.starts))
        spans, texts = zip(*_remove_words(rows["text"], words, is_removed))
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_words": words.counts(),
                "n_removed": np.diff(np.append(0, np.cumsum(is_removed))[words.bounds]),
                "spans": pa.array(spans, SPANS_TYPE),
                "text": pa.array(texts, pa.string()),
            }
        )

    def _block_keys(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each rolling block's start offset and key (bucket id plus 32 hash bits).

        A hash collision only costs an unnecessary extension.
        """
        starts = words.window_starts(self.block)
        block_hashes = hash_windows(hashes, self.block)[starts]
        return (
            starts,
            ((block_hashes >> 32) % self.buckets) << 32 | block_hashes & 0xFFFFFFFF,
        )

    @staticmethod
    def _pack(sorted_buckets: np.ndarray, keys: np.ndarray) -> dict[int, bytes]:
        buckets = limit_duplicates(sorted_buckets)
        parts = np.split(keys, np.searchsorted(sorted_buckets, buckets[1:]))
        return {
            bucket: limit_duplicates(part, 2).tobytes()
            for bucket, part in zip(buckets.tolist(), parts)
        }

    @staticmethod
    def _messages(
        shard: pa.Table, keys: dict[int, bytes], anchors: dict[int, bytes]
    ) -> pa.Table:
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(keys)),
                "bucket": pa.array(list(keys), pa.int64()),
                "keys": pa.array(keys.values(), pa.binary()),
                "anchors": pa.array(
                    [anchors.get(bucket, b"") for bucket in keys], pa.binary()
                ),
            }
        )


def _find_repeated_anchors(messages: pa.Table) -> pa.Table:
    """Find anchors matched by at least two probes, since every anchor matches itself."""
    probes = _unpack(messages["keys"], np.uint32)
    match_indices = np.flatnonzero(
        hash_isin(probes, _unpack(messages["anchors"], np.uint32))
    )
    hit_indices = match_indices[_duplicate_mask(probes[match_indices])]
    bucket = np.uint64(messages["bucket"][0].as_py())
    return _build_replies(
        messages, hit_indices * probes.itemsize, bucket << 32 | probes[hit_indices]
    )


def _find_repeated_windows(messages: pa.Table) -> pa.Table:
    windows = _unpack(messages["keys"], np.uint64)
    repeat_indices = np.flatnonzero(_duplicate_mask(windows))
    return _build_replies(
        messages, repeat_indices * windows.itemsize, windows[repeat_indices]
    )


def _build_replies(
    messages: pa.Table, offsets: np.ndarray, keys: np.ndarray
) -> pa.Table:
    """Group ``keys`` by source shard, using their byte ``offsets`` in the concatenated messages."""
    ends = np.cumsum([len(message.as_buffer()) for message in messages["keys"]])
    parts = np.split(keys, np.searchsorted(offsets, ends[:-1]))
    return pa.table(
        {
            "shard": messages["shard"],
            "keys": [limit_duplicates(p).tobytes() for p in parts],
        }
    )


def _unpack(messages: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(messages.to_pylist()), dtype)


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return hash_isin(keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])


def _range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions in any [start, end) range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _remove_words(
    texts: pa.Array, words: Words, is_removed: np.ndarray
) -> Iterator[tuple[list, bytes]]:
    """Yield each text's removed word spans, and the text without them or their trailing space."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    for text, byte_offset, (doc_start, doc_end) in zip(
        encoded, words.origins, pairwise(words.bounds)
    ):
        if not is_removed[doc_start:doc_end].any():
            yield [], text
            continue
        span_bounds = np.flatnonzero(
            np.diff(is_removed[doc_start:doc_end], prepend=False, append=False)
        )
        byte_bounds = [
            0,
            *np.append(words.starts[doc_start:doc_end] - byte_offset, len(text))[
                span_bounds
            ],
            len(text),
        ]
        remaining_text = b"".join(
            text[start:end] for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
        )
        yield list(
            zip(span_bounds[::2].tolist(), span_bounds[1::2].tolist())
        ), remaining_text
