"""Executor-side logic for ``suffix_dedup``: window anchoring, shard scans, cross-part matching."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash

from shelfscope.llm.suffix_array import build_enhanced_suffix_array, build_interval_tree
from shelfscope.llm.texts import TextBatch, slices, is_run_start

SEGMENT_SCHEMA = (
    "doc_id bigint,"
    " segments array<struct<start: int, end: int, anchor: bigint, context: bigint, weight: int>>"
)
SCAN_RESULT_SCHEMA = (
    "shard bigint,"
    " occurrences array<struct<doc_id: bigint, start: bigint>>,"
    " repeats array<struct<repeat_id: bigint, length: bigint, first: bigint, size: bigint,"
    " maximal: boolean>>,"
    " spans array<struct<doc_id: bigint, start: bigint, end: bigint>>,"
    " census array<struct<slot: bigint, windows: binary>>"
)
WINDOW_MATCH_SCHEMA = (
    "doc_id bigint, start bigint, end bigint, twin_id bigint, twin_start bigint"
)

# Sentinel for a segment whose left context is unknown.
OPEN_CONTEXT = -1

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**24 - 1)
_ANCHOR_SLICE_BYTES = 2**17
_SCAN_RESULT_BYTES = 2**22

_SEPARATOR = 1
_WINDOW_DTYPE = np.dtype(
    [
        ("high", "<i8"),
        ("low", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("alone", "?"),
    ]
)


def anchor_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group the consecutive windows of each text piece into segments that share an anchor.

    A window is ``length`` bytes long. Its anchor is its minimizer: the substring of one fifth that
    length with the smallest hash. A segment's ``context`` is the hash of the range from the byte
    before the segment to the end of the anchor. Its ``weight`` is 1, or greater if the anchor
    occurs more than once in the segment.
    """
    powers = inverse_powers = np.zeros(0, np.uint64)
    for batch in batches:
        for row_slice in slices(batch["piece"], _ANCHOR_SLICE_BYTES):
            pieces = TextBatch.from_arrow(batch["piece"][row_slice])
            if len(powers) < len(pieces.data):
                size = max(len(pieces.data), _ANCHOR_SLICE_BYTES)
                powers = np.full(size, _HASH_BASE, np.uint64).cumprod() * np.uint64(
                    _HASH_BASE
                )
                inverse_powers = np.full(
                    size, pow(_HASH_BASE, -1, 2**64), np.uint64
                ).cumprod()
            origins = batch["origin"][row_slice].to_numpy()
            segments = _extract_segments(
                pieces, origins, length, powers, inverse_powers
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "segments": segments}
            )


def _extract_segments(
    pieces: TextBatch,
    origins: np.ndarray,
    length: int,
    powers: np.ndarray,
    inverse_powers: np.ndarray,
) -> pa.ListArray:
    size = len(pieces.data)
    anchor_len = max(length // 5, 1)
    num_candidates = length - anchor_len + 1
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum((pieces.data + np.uint64(1)) * powers[:size], out=prefix_sums[1:])
    hashes = (prefix_sums[anchor_len:] - prefix_sums[:-anchor_len]) * inverse_powers[
        : size - anchor_len + 1
    ]

    # Pack the position into the low bits so that ties resolve to the leftmost anchor.
    min_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    is_start = is_run_start(min_keys)
    is_start[pieces.offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    piece_ids = pieces.offsets.searchsorted(starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], size), pieces.offsets[piece_ids + 1] - length + 1
    )
    starts, piece_ids, ends = (
        values[starts < ends] for values in (starts, piece_ids, ends)
    )
    anchor_pos = (min_keys[starts] & _POSITION_MASK).astype(np.int64)

    # Periodic text repeats the same anchor consecutively. Merge each such run into one segment.
    run_starts = np.flatnonzero(
        is_run_start(hashes[anchor_pos]) | is_run_start(piece_ids)
    )
    is_periodic = np.diff(run_starts, append=len(starts)) > 1
    ends = np.maximum.reduceat(ends, run_starts)
    starts, piece_ids, anchor_pos = (
        starts[run_starts],
        piece_ids[run_starts],
        anchor_pos[run_starts],
    )

    context = (
        prefix_sums[anchor_pos + anchor_len] - prefix_sums[starts - 1]
    ) * inverse_powers[starts - 1]
    context = (context >> np.uint64(1)).astype(np.int64)
    shift = origins[piece_ids] - pieces.offsets[piece_ids]
    columns = {
        "start": (starts + shift).astype(np.int32),
        "end": (ends + shift).astype(np.int32),
        "anchor": hashes[anchor_pos].view(np.int64),
        "context": np.where(
            is_run_start(piece_ids) | is_periodic, OPEN_CONTEXT, context
        ),
        "weight": np.where(
            is_periodic, 2 + (ends - starts) // num_candidates, 1
        ).astype(np.int32),
    }
    return _to_struct_list_array(
        piece_ids.searchsorted(np.arange(len(pieces) + 1)), columns
    )


def scan_shards(
    length: int, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one result row per (shard, part). Input excerpts must be sorted by shard and part."""
    excerpts = (
        excerpt
        for batch in batches
        for row_slice in slices(batch["excerpt"])
        for excerpt in batch[row_slice].to_pylist()
    )
    buffer, buffered_bytes = [], 0
    for _, part_excerpts in groupby(
        excerpts, lambda excerpt: (excerpt["shard"], excerpt["part"])
    ):
        buffer.append(_SortedWindows(list(part_excerpts), length, depth).findings())
        buffered_bytes += buffer[-1].get_total_buffer_size()
        if buffered_bytes >= _SCAN_RESULT_BYTES or len(buffer) >= 1_000:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


class _SortedWindows:
    """The suffixes starting at the windows assigned to one part, in suffix array order."""

    def __init__(self, excerpts: list[dict], length: int, depth: int) -> None:
        self.shard = excerpts[0]["shard"]
        self.parts = excerpts[0]["parts"]
        self.length, self.depth = length, depth
        self.text = memoryview(
            b" ".join([b"", *(row["excerpt"] for row in excerpts), b""])
        )
        self.separators = np.cumsum([0, *(len(row["excerpt"]) + 1 for row in excerpts)])
        self.doc_ids = np.array([row["doc_id"] for row in excerpts])
        self.shifts = self.separators[:-1] + 1 - [row["origin"] for row in excerpts]
        self.symbols = np.frombuffer(self.text, np.uint8) + np.int16(_SEPARATOR + 1)
        self.symbols[self.separators] = _SEPARATOR

        is_assigned, self.is_resumed = np.zeros((2, len(self.symbols)), dtype=bool)
        for excerpt, shift in zip(excerpts, self.shifts.tolist()):
            for segment in excerpt["segments"]:
                is_assigned[segment["start"] + shift : segment["end"] + shift] = True
                self.is_resumed[segment["start"] + shift] = segment["resumed"]

        suffix_array, lcp = build_enhanced_suffix_array(self.symbols)
        ranks = np.flatnonzero(is_assigned[suffix_array])
        self.suffixes = suffix_array[ranks]
        lcp = np.minimum.reduceat(np.append(lcp, 0), ranks + 1)[:-1]
        max_lcp = (
            self.separators[self.separators.searchsorted(self.suffixes[1:])]
            - self.suffixes[1:]
        )
        lcp = np.minimum(lcp, np.minimum(max_lcp, depth))
        # Longest common prefix (LCP) with the previous suffix, or 0 if shorter than a window.
        self.common = np.append(0, np.where(lcp >= length, lcp, 0))

    def findings(self) -> pa.RecordBatch:
        """Return the repeats, each a range of ``occurrences``, and the ``spans`` they cover."""
        left_symbols = self.symbols[self.suffixes - 1]
        left_differs = (self.common > 0) & (
            is_run_start(left_symbols) | (left_symbols == _SEPARATOR)
        )
        is_resumed = self.is_resumed[self.suffixes]
        # If all suffixes sharing a window have the same preceding byte, none of their intervals is
        # left-diverse, so they can be skipped unless one is resumed.
        window_ids = np.cumsum(self.common == 0)
        is_candidate = (
            np.bincount(window_ids, left_differs | is_resumed)[window_ids] > 0
        )
        suffixes = self.suffixes[is_candidate]

        tree = build_interval_tree(self.common[is_candidate][1:])
        change_counts = np.append(np.cumsum(left_differs[is_candidate]), 0)
        resumed_counts = np.append(
            0, np.cumsum(np.append(is_resumed[is_candidate], False))
        )
        is_left_diverse = change_counts[tree.end - 1] > change_counts[tree.first]
        is_reported = is_left_diverse | (
            resumed_counts[tree.end] > resumed_counts[tree.first]
        )
        is_reported[0] = False

        lengths = tree.length[is_reported]
        interval_starts = tree.first[is_reported]
        repeats = {
            "repeat_id": self._digests(suffixes[interval_starts], lengths)[:, 0].copy(),
            "length": lengths,
            "first": interval_starts,
            "size": tree.end[is_reported] - interval_starts,
            "maximal": is_left_diverse[is_reported] & (lengths < self.depth),
        }
        # A suffix's smallest interval is its longest repeat, which covers all its shorter ones.
        parents = tree.parent[: len(suffixes)]
        is_parent_reported = is_reported[parents]
        tables = {
            "occurrences": self._places(suffixes),
            "repeats": repeats,
            "spans": self._spans(
                suffixes[is_parent_reported], tree.length[parents[is_parent_reported]]
            ),
            "census": self._census(),
        }
        list_arrays = {
            name: _to_struct_list_array(None, columns)
            for name, columns in tables.items()
        }
        return pa.record_batch({"shard": [self.shard], **list_arrays})

    def _places(self, suffixes: np.ndarray) -> dict[str, np.ndarray]:
        excerpt_ids = self.separators.searchsorted(suffixes) - 1
        return {
            "doc_id": self.doc_ids[excerpt_ids],
            "start": suffixes - self.shifts[excerpt_ids],
        }

    def _spans(
        self, suffixes: np.ndarray, lengths: np.ndarray
    ) -> dict[str, np.ndarray]:
        sort_order = suffixes.argsort()
        starts = suffixes[sort_order]
        ends = np.maximum.accumulate((suffixes + lengths)[sort_order])
        run_starts = np.flatnonzero(starts > np.append(0, ends)[:-1])
        locations = self._places(starts[run_starts])
        sizes = np.maximum.reduceat(ends, run_starts) - starts[run_starts]
        return locations | {"end": locations["start"] + sizes}

    def _digests(self, suffixes: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the 128-bit hash of each substring as two int64 columns."""
        bounds = zip(suffixes.tolist(), (suffixes + lengths).tolist())
        digests = (
            xxhash.xxh3_128_digest(self.text[start:end]) for start, end in bounds
        )
        return np.fromiter(digests, "V16", len(suffixes)).view("<i8").reshape(-1, 2)

    def _census(self) -> dict[str, pa.Array]:
        """Hash-partition this part's distinct windows into slots. Empty for a single-part shard."""
        if self.parts == 1:
            return {
                "slot": pa.array([], pa.int64()),
                "windows": pa.array([], pa.binary()),
            }
        run_starts = np.flatnonzero(self.common == 0)
        windows = np.zeros(len(run_starts), _WINDOW_DTYPE)
        windows["high"], windows["low"] = self._digests(
            self.suffixes[run_starts], self.length
        ).T
        windows["doc_id"], windows["start"] = self._places(
            self.suffixes[run_starts]
        ).values()
        windows["alone"] = np.diff(run_starts, append=len(self.common)) == 1
        windows = windows[np.argsort(windows["low"] % self.parts)]
        slots, starts = np.unique(windows["low"] % self.parts, return_index=True)
        packed = [slot.tobytes() for slot in np.split(windows, starts[1:])]
        return {"slot": pa.array(slots), "windows": pa.array(packed, pa.binary())}


def match_across_parts(length: int, census: pa.Table) -> pa.Table:
    """Pair each window that is unique within its part with a duplicate in another part, if any."""
    windows = np.frombuffer(b"".join(census["windows"].to_pylist()), _WINDOW_DTYPE)
    windows = windows[
        np.lexsort([windows[name] for name in ("start", "doc_id", "low", "high")])
    ]
    is_first = is_run_start(windows["high"]) | is_run_start(windows["low"])
    has_duplicate = ~(is_first & np.append(is_first[1:], True))
    indices = np.flatnonzero(has_duplicate & windows["alone"])
    matched = windows[indices]
    duplicates = windows[indices + np.where(is_first[indices], 1, -1)]
    start = matched["start"].astype(np.int64)
    return pa.table(
        {
            "doc_id": matched["doc_id"].copy(),
            "start": start,
            "end": start + length,
            "twin_id": duplicates["doc_id"].copy(),
            "twin_start": duplicates["start"].astype(np.int64),
        }
    )


def _to_struct_list_array(offsets: np.ndarray | None, columns: dict) -> pa.ListArray:
    """Pack columns into lists of structs split at ``offsets``, or into one list if it is None."""
    structs = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return pa.ListArray.from_arrays(
        [0, len(structs)] if offsets is None else offsets, structs
    )
