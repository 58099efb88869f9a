"""Exact substring deduplication: find and remove long substrings that occur more than once in a corpus.

The corpus is too large to index on one machine, so windows of `min_length` bytes are partitioned into small shards
that co-locate identical windows. Each shard is then searched using its Burrows-Wheeler transform (see `bwt`).

1. A window's key is its minimizer, the smallest hash among its n-grams. Identical windows share a key, and
   adjacent windows usually do, so each text splits into a few segments with one key each.
2. If a key occurs only once, its windows are unique. This prunes most of the corpus using hashes alone.
3. Each remaining key is assigned a shard based on the position of one of its occurrences. Adjacent segments thus
   tend to share a shard and are extracted as one chunk. Identical chunks are counted and deduplicated. A frequent
   key produces many chunks, so it shares a shard only with its nearest neighbours.
4. The chunks of a hot key, such as a passage found in a third of all documents, are repartitioned recursively
   using longer n-grams. At the last level the n-gram is the whole window, so all chunks of a key are identical.

Hashes are used only for partitioning. Byte equality is checked within each shard.

Steps 1 to 3 can handle several lengths in one pass, since a long window can use the key of its shorter prefix window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.kernels.arrow import to_lists
from trackloom.llm.arrays import (
    GOLDEN_RATIO_64,
    SPLIT_AT_SPACES,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    iter_text_blocks,
)
from trackloom.llm.bwt import find_repeated_spans
from trackloom.llm.frames import shuffle_hash_join, row_key, flatten_row_struct
from trackloom.operators.evaluation import with_columns_evaluated_once
from trackloom.session import CheckpointFn, estimated_bytes, measured, scratch

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_POSITION_BUCKET_BYTES = 2048
_INDEX_BYTES = 1 << 19
_NARROWING = 17
_FREQUENT_KEY_FRACTION = 1 / 8


def mark_repeats(
    docs: DataFrame, min_length: int = 400, crowd: int = 256, words: int | None = None
) -> DataFrame:
    """Add a `repeats` column with the maximal byte spans `(start, end)` of `text` covered by long repeated substrings.

    A byte is covered if it lies in a substring of `min_length` UTF-8 bytes that also occurs at another position, in
    any document. All occurrences are marked, including overlapping ones. Keys with more than `crowd` occurrences
    are repartitioned, which limits a shard to roughly `crowd` times 2 kB without affecting the result.

    If `words` is set, the same search also adds `passages`, the spans that `cut_repeated_passages` would remove.
    These cover every repeat of more than `words` words, even if it is shorter than `min_length` bytes.

    Null, empty and short texts have no spans. Each row counts as an occurrence, so duplicate rows match each other.
    Ids may be null or duplicated, and empty input gives empty output. Other columns are preserved, except that
    existing columns with the same name as an added one are overwritten.
    """
    marked = _with_spans(docs, min_length, crowd, words)
    return flatten_row_struct(
        marked, **{name: F.col(name) for name in marked.drop("row").columns}
    )


def cut_repeated_passages(
    docs: DataFrame, words: int = 50, crowd: int = 256
) -> DataFrame:
    """Remove repeated passages of more than `words` words from each document. Shorter repeats are kept.

    All text is searched for repeats of `4 * words` bytes. Regions whose words are short enough to fit a passage into
    fewer bytes are also searched at `2 * words + 1` bytes, the minimum passage length. Adjacent or overlapping repeats
    are merged into one span, and a span of at least `8 * words` bytes is a passage regardless of its word count.

    `n_chars` is updated if present, and documents that become empty are dropped. Rows without passages and all
    other columns are unchanged. See `mark_repeats`.
    """
    cleaned_text = F.when(
        F.size("passages") > 0, remaining_text(F.col("row.text"), F.col("passages"))
    )
    marked = with_columns_evaluated_once(
        _with_spans(docs, None, crowd, words), rest=cleaned_text
    )
    updated_row = F.col("row").withField("text", F.col("rest"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("rest").cast(docs.schema["n_chars"].dataType)
        )
    retained = marked.filter("rest IS DISTINCT FROM ''")
    return flatten_row_struct(
        retained.select(F.nvl2("rest", updated_row, "row").alias("row"))
    )


def remaining_bytes(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of `text` with the sorted `spans` removed, or null if `text` is null."""
    return _apply_to_bytes(text, lambda data: _remove_spans(data, spans))


def remaining_text(text: Column, spans: Column) -> Column:
    """Return `text` with the sorted `spans` removed. Partially covered characters are removed entirely."""

    def expand_to_char_boundaries(data: Column, span: Column) -> Column:
        start = _find_character_boundary(data, span["start"], -1)
        end = _find_character_boundary(data, span["end"], 1)
        return F.struct(start.alias("start"), end.alias("end"))

    remaining = _apply_to_bytes(
        text,
        lambda data: _remove_spans(
            data, F.transform(spans, lambda span: expand_to_char_boundaries(data, span))
        ),
    )
    return remaining.cast("string")


def _apply_to_bytes(text: Column, function: Callable[[Column], Column]) -> Column:
    """Apply `function` to the bytes of `text`. Binding them to a lambda variable avoids a copy per span."""
    return F.transform(F.array(text.cast("binary")), function)[0]


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.when(data.isNotNull(), F.array_join(gaps, "").cast("binary"))


def _find_character_boundary(data: Column, position: Column, step: int) -> Column:
    """Return the nearest position in the direction of `step` that is not a UTF-8 continuation byte."""
    boundary = position + 3 * step
    for distance in (2, 1, 0):
        byte = F.substring(data, position + distance * step + 1, 1)
        boundary = F.when(
            byte.between(F.lit(b"\x80"), F.lit(b"\xbf")), boundary
        ).otherwise(position + distance * step)
    return boundary


def _with_spans(
    docs: DataFrame, length: int | None, crowd: int, words: int | None
) -> DataFrame:
    """Wrap each document in a `row` struct, adding `repeats` if `length` is set and `passages` if `words` is set."""
    kinds = {} if length is None else {"repeats": length}
    if words is not None:
        kinds["passages"] = 4 * words
    if min(kinds.values()) < 1:
        raise ValueError("the length of a repeat must be positive")
    texts = docs.select(
        row_key().alias("id"),
        F.expr("binary(text) AS bytes"),
        F.lit(False).alias("copied"),
    )
    with scratch(docs.sparkSession) as checkpoint:
        matches = _repeated_ranges(texts, kinds, crowd, checkpoint)
        if words is not None:
            matches = matches.union(
                _find_short_word_repeats(
                    texts, kinds["passages"], words, crowd, checkpoint
                )
            )
        spans = measured(_merge_spans(matches, *kinds))
    marked = shuffle_hash_join(
        docs.select(F.struct("*").alias("row"), row_key().alias("id")),
        spans,
        "id",
        "left",
    )
    marked = marked.select(
        "row",
        *(
            F.coalesce(kind, F.array().cast(_SPANS_SCHEMA)).alias(kind)
            for kind in kinds
        ),
    )
    if words is not None:
        marked = marked.withColumn(
            "passages", _filter_long_spans(F.col("row.text"), F.col("passages"), words)
        )
    return marked


def _filter_long_spans(text: Column, spans: Column, words: int) -> Column:
    """Keep the spans that contain more than `words` words or at least `8 * words` bytes."""

    def is_passage(data: Column, span: Column) -> Column:
        span_length = span["end"] - span["start"]
        span_text = F.substring(data, span["start"] + 1, span_length).cast("string")
        return (span_length >= 8 * words) | (
            F.regexp_count(span_text, F.lit(r"\S+")) > words
        )

    return _apply_to_bytes(
        text, lambda data: F.filter(spans, lambda span: is_passage(data, span))
    )


def _find_short_word_repeats(
    texts: DataFrame, length: int, words: int, crowd: int, keep: CheckpointFn
) -> DataFrame:
    """Return `(id, kind, start, end)` for repeats in regions with more than `words` words in under `length` bytes."""
    schema = f"id {texts.schema['id'].dataType.simpleString()}, first int, bytes binary"
    dense_spans = texts.mapInArrow(partial(_dense_span_batches, length, words), schema)
    dense_spans = keep(
        dense_spans.selectExpr(
            "struct(id AS text, first) AS id", "bytes", "false AS copied"
        )
    )
    matches = _repeated_ranges(dense_spans, {"passages": 2 * words + 1}, crowd, keep)
    return matches.selectExpr(
        "id.text AS id", "kind", "id.first + start AS start", "id.first + end AS end"
    )


def _repeated_ranges(
    texts: DataFrame,
    kinds: dict[str, int],
    crowd: int,
    keep: CheckpointFn,
    depth: int = 0,
) -> DataFrame:
    """Return `(id, kind, start, end)` for repeats in `texts (id, bytes, copied)`. `kinds` maps kind to window length."""
    length = min(kinds.values())
    grams = max((length - length // 3) // _NARROWING**depth, 1)
    texts = texts.filter(f"length(bytes) >= {length}")
    schema = f"id {texts.schema['id'].dataType.simpleString()}, key bigint, first int, last int, recurs boolean"
    segments = keep(texts.mapInArrow(partial(_segment_batches, length, grams), schema))

    is_last_level = grams == 1 and len(kinds) == 1
    shard = F.when(
        F.count("*") <= crowd, _choose_shard_for_key(grams, crowd)
    ).otherwise(F.col("key") if is_last_level else None)
    key_shards = segments.groupBy("key").agg(
        shard.alias("shard"), F.expr("count(*) > 1 OR any(recurs) AS shared")
    )
    key_shards = keep(key_shards.filter("shared").drop("shared"))
    chunks = keep(
        _cut_pieces(
            texts, shuffle_hash_join(segments, key_shards, "key"), max(kinds.values())
        )
    )

    distinct_chunks = _deduplicate_chunks(chunks, "shard", "digest", "bytes", "starts")
    shards = _repartition_by_shard(
        distinct_chunks.filter("shard IS NOT NULL"), estimated_bytes(chunks)
    )
    matches = shards.mapInArrow(
        partial(_search_shards, kinds),
        f"digest binary, kind string, spans {_SPANS_SCHEMA}",
    )
    doc_spans = _map_spans_to_documents(chunks.filter("shard IS NOT NULL"), matches)
    if key_shards.filter("shard IS NULL").isEmpty():
        return doc_spans
    hot_key_chunks = keep(distinct_chunks.filter("shard IS NULL").drop("shard"))
    # Any number of distinct long windows can share a short prefix window, so each length is partitioned separately.
    hot_key_matches = [
        _search_oversized_shards(hot_key_chunks, kind, kinds, crowd, keep, depth + 1)
        for kind in kinds
    ]
    return doc_spans.union(
        _map_spans_to_documents(
            chunks.filter("shard IS NULL"), reduce(DataFrame.union, hot_key_matches)
        )
    )


def _choose_shard_for_key(grams: int, crowd: int) -> Column:
    """Build an aggregate expression that derives a key's shard from the position of one of its segments.

    Position buckets from all texts are ordered by hash, and a key is assigned to the range holding its first
    occurrence. That range is a whole bucket for a rare key and only a few segments wide for a frequent key.
    """
    position = f"pmod(xxhash64(id, first div {_POSITION_BUCKET_BYTES}), {2**50}) * {_POSITION_BUCKET_BYTES} + first % {_POSITION_BUCKET_BYTES}"
    range_width = f"if(count(*) > {crowd * _FREQUENT_KEY_FRACTION}, {min(2 * grams, _POSITION_BUCKET_BYTES)}, {_POSITION_BUCKET_BYTES})"
    return F.expr(f"min({position}) div {range_width}")


def _deduplicate_chunks(chunks: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate chunks on `columns`, setting `copied` on rows that represent multiple occurrences."""
    return chunks.groupBy(*columns).agg(F.expr("count(*) > 1 OR any(copied) AS copied"))


def _repartition_by_shard(chunks: DataFrame, size: int) -> DataFrame:
    """Repartition and sort by shard, with one partition per `_INDEX_BYTES` of `size`, up to the shuffle partition count.

    Without an explicit count, Spark coalesces partitions by read size, which greatly underestimates the search cost.
    """
    num_partitions = min(
        size // _INDEX_BYTES + 1,
        int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return chunks.repartition(num_partitions, "shard").sortWithinPartitions("shard")


def _search_oversized_shards(
    chunks: DataFrame,
    kind: str,
    kinds: dict[str, int],
    crowd: int,
    keep: CheckpointFn,
    depth: int,
) -> DataFrame:
    """Return `(digest, kind, spans)` for repeats of one `kind` in distinct chunks extracted for all `kinds`."""
    length = kinds[kind]
    columns = F.lit(kind).alias("kind"), F.col(kind).alias("spans")

    def find_spans(texts: DataFrame) -> DataFrame:
        return _merge_spans(
            _repeated_ranges(texts, {kind: length}, crowd, keep, depth), kind
        ).select("id", *columns)

    if length == max(kinds.values()):
        return find_spans(
            chunks.selectExpr("digest AS id", "bytes", "copied")
        ).withColumnRenamed("id", "digest")
    # Trimming the bytes needed only by longer windows turns many chunks of a common passage into duplicates.
    trimmed = chunks.selectExpr(
        "digest", f"substring(bytes, 1, starts + {length - 1}) AS bytes", "copied"
    )
    trimmed = trimmed.withColumn("id", F.unhex(F.sha2("bytes", 256)))
    return shuffle_hash_join(
        trimmed.select("id", "digest"),
        find_spans(keep(_deduplicate_chunks(trimmed, "id", "bytes"))),
        "id",
    ).drop("id")


def _map_spans_to_documents(chunks: DataFrame, matches: DataFrame) -> DataFrame:
    """Map the chunk-relative spans in `matches` to `(id, kind, start, end)` for every occurrence of each chunk."""
    joined = shuffle_hash_join(
        chunks.select("id", "first", "digest"), matches, "digest"
    )
    joined = joined.selectExpr("id", "kind", "first", "inline(spans)")
    return joined.selectExpr(
        "id", "kind", "first + start AS start", "first + end AS end"
    )


def _cut_pieces(texts: DataFrame, routed: DataFrame, length: int) -> DataFrame:
    """Extract one chunk per run of adjacent segments in the same shard. Segments with a null shard are not merged."""
    is_run_boundary = "({0}.shard = {1}.shard AND {0}.last + 1 = {1}.first) IS NOT TRUE"
    runs = routed.groupBy("id").agg(
        F.expr("sort_array(collect_set(struct(first, last, shard))) AS parts")
    )
    runs = runs.selectExpr(
        "id",
        f"""zip_with(filter(parts, (part, i) -> {is_run_boundary.format("get(parts, i - 1)", "part")}),
                     filter(parts, (part, i) -> {is_run_boundary.format("part", "get(parts, i + 1)")}),
                     (head, tail) -> struct(head.shard AS shard, head.first AS first, tail.last AS last)) AS runs""",
    )
    chunk_bytes_expr = f"substring(bytes, first + 1, last - first + {length}) AS bytes"
    chunks = shuffle_hash_join(texts, runs, "id").selectExpr(
        "id", "copied", "bytes", "inline(runs)"
    )
    chunks = chunks.selectExpr(
        "id", "copied", "shard", "first", "last - first + 1 AS starts", chunk_bytes_expr
    )
    # Include `starts` in the digest: a chunk at the end of a text can have the same bytes as another but more windows.
    return chunks.withColumn(
        "digest", F.concat(F.unhex(F.sha2("bytes", 256)), F.unhex(F.hex("starts")))
    )


def _merge_spans(spans: DataFrame, *kinds: str) -> DataFrame:
    """Merge each text's overlapping or adjacent spans, returning one column per kind.

    Starts and ends are sorted independently, so there is a gap wherever an end is less than the next start.
    """
    collect_template = (
        "collect_set(struct(start, end)) FILTER (WHERE kind = '{0}') AS {0}"
    )
    sort_templates = (
        "sort_array({0}.start) AS {0}_starts",
        "sort_array({0}.end) AS {0}_ends",
    )
    merge_template = """zip_with(filter({0}_starts, (start, i) -> (start <= get({0}_ends, i - 1)) IS NOT TRUE),
                         filter({0}_ends, (stop, i) -> (get({0}_starts, i + 1) <= stop) IS NOT TRUE),
                         (start, stop) -> named_struct('start', start, 'end', stop)) AS {0}"""
    grouped = spans.groupBy("id").agg(
        *(F.expr(collect_template.format(kind)) for kind in kinds)
    )
    grouped = grouped.selectExpr(
        "id", *(template.format(kind) for kind in kinds for template in sort_templates)
    )
    return grouped.selectExpr("id", *(merge_template.format(kind) for kind in kinds))


def _dense_span_batches(
    length: int, words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in iter_text_blocks(batch["bytes"]):
            text_idx, starts, ends = find_word_dense_spans(texts, length, words)
            if substrings := [
                texts[i][start:end]
                for i, start, end in zip(text_idx, starts, ends, strict=True)
            ]:
                ids = batch["id"].take(text_idx + row_offset)
                yield pa.record_batch(
                    {"id": ids, "first": starts.astype(np.int32), "bytes": substrings}
                )
            row_offset += len(texts)


def find_word_dense_spans(
    texts: list[bytes], length: int, words: int
) -> tuple[np.ndarray, ...]:
    """Find the maximal spans covered by substrings of under `length` bytes that contain more than `words` words.

    Returns each span's text index, start and end. A substring may start or end mid-word, so its minimal extent runs
    from the last byte of its first word to the first byte of its last word.
    """
    offsets = counts_to_offsets([len(text) + 1 for text in texts])
    is_word_byte = (
        np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(SPLIT_AT_SPACES), np.uint8
        )
        != 32
    )
    word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    window_starts = word_boundaries[1::2][:-words] - 1
    window_ends = word_boundaries[::2][words:] + 1
    dense_idx = np.flatnonzero(window_ends - window_starts < length)
    text_idx = np.searchsorted(offsets, window_starts[dense_idx], "right") - 1
    in_one_text = window_ends[dense_idx] < offsets[text_idx + 1]
    dense_idx = dense_idx[in_one_text]
    text_idx = text_idx[in_one_text]

    starts = np.maximum(window_ends[dense_idx] - length + 1, offsets[text_idx])
    ends = np.minimum(window_starts[dense_idx] + length, offsets[text_idx + 1]) - 1
    is_span_start = starts > np.insert(ends, 0, -1)[:-1]
    text_idx = text_idx[is_span_start]
    return (
        text_idx,
        starts[is_span_start] - offsets[text_idx],
        ends[np.roll(is_span_start, -1)] - offsets[text_idx],
    )


def _segment_batches(
    length: int, grams: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in iter_text_blocks(batch["bytes"], block_bytes=1 << 16):
            text_idx, keys, first, last, recurs = key_segments(texts, length, grams)
            rows = batch.select(["id", "copied"]).take(text_idx + row_offset)
            recurs |= rows["copied"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "id": rows["id"],
                    "key": keys,
                    "first": first,
                    "last": last,
                    "recurs": recurs,
                }
            )
            row_offset += len(texts)


def key_segments(texts: list[bytes], length: int, grams: int) -> tuple[np.ndarray, ...]:
    """Split texts of at least `length` bytes into segments of up to `grams` consecutive windows that share a key.

    Returns each segment's text index, key, first and last window offsets, and whether the key's n-gram recurs
    nearby. That happens in periodic text, where a single segment can contain identical windows.
    """
    text_lengths = np.array([len(text) for text in texts])
    offsets = counts_to_offsets(text_lengths)
    hashes = mix64(
        _sliding_reduce(
            _combine_hashes,
            np.frombuffer(b"".join(texts), np.uint8) + GOLDEN_RATIO_64,
            length - grams + 1,
        )
    )
    keys = _sliding_reduce(np.minimum, hashes, grams)
    minimizers = hashes[
        _sliding_reduce(np.maximum, np.pad(keys, grams - 1), grams) == hashes
    ]

    stops = offsets[1:] - length + 1
    boundaries = np.sort(
        np.concatenate([np.flatnonzero(keys[1:] != keys[:-1]) + 1, offsets[:-1], stops])
    )
    run_text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    segments_per_run = np.where(
        boundaries[:-1] < stops[run_text_idx], -(-np.diff(boundaries) // grams), 0
    )
    run_idx = counts_to_segment_ids(segments_per_run)
    first = boundaries[run_idx] + grams * concat_ranges(0, segments_per_run)
    last = np.minimum(first + grams, boundaries[run_idx + 1]) - 1
    text_idx = run_text_idx[run_idx]
    segment_keys = keys[first]
    first, last = (np.stack([first, last]) - offsets[text_idx]).astype(np.int32)
    return (
        text_idx,
        segment_keys.view(np.int64),
        first,
        last,
        np.isin(segment_keys, minimizers[1:][minimizers[1:] == minimizers[:-1]]),
    )


def _sliding_reduce(combine, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining two overlapping windows of at least half that width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left >> 29
    combined ^= left
    combined *= GOLDEN_RATIO_64
    combined += right
    return combined


def _search_shards(
    kinds: dict[str, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunks in _coalesce_shards(batches):
        texts = [chunk["bytes"] for chunk in chunks]
        is_duplicated, window_counts = (
            np.array([chunk[name] for chunk in chunks]) for name in ("copied", "starts")
        )
        row_idx, starts, ends = find_repeated_spans(
            texts, is_duplicated, *kinds.values(), starts=window_counts
        )
        spans = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        columns = {
            "digest": [chunk["digest"] for chunk in chunks] * len(kinds),
            "kind": [kind for kind in kinds for _ in chunks],
            "spans": to_lists(row_idx, spans, len(kinds) * len(chunks)),
        }
        yield pa.record_batch(columns).take(np.unique(row_idx))


def _coalesce_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Coalesce consecutive small shards until they reach `_INDEX_BYTES`. Input must be grouped by shard."""
    chunks, buffered_bytes = [], 0
    for batch in batches:
        for chunk in batch.to_pylist():
            if buffered_bytes >= _INDEX_BYTES and chunk["shard"] != chunks[-1]["shard"]:
                yield chunks
                chunks, buffered_bytes = [], 0
            chunks.append(chunk)
            buffered_bytes += len(chunk["bytes"])
    if chunks:
        yield chunks
