"""Pack documents into training sequences using best-two-fit bin packing.

Pieces of equal length are interchangeable, so the packing is planned from a length histogram with
at most ``capacity`` entries. The result matches a single sequential best-two-fit run (Friesen and
Langston, 1991) over the whole corpus, regardless of partitioning.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.llm.documents import text_or_empty
from tillstock.llm.ragged import (
    offsets_from_sizes,
    segment_ids,
    positions_in_segment,
    to_binary,
)
from tillstock.llm.storage import stored
from tillstock.llm.tokenizer import (
    TEXT_BATCH_BYTES,
    StretchTokenizer,
    broadcast_tokenizer,
)
from tillstock.llm.workers import Batches, map_batches, split_batches
from tillstock.operators.running import running_sum, with_running_aggregates
from tillstock.runtime.literals import create_literal_df

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_SCHEMA = (
    "slot_length long, first_rank long, end_rank long, "
    "per_sequence long, first_sequence long, first_offset long"
)


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, with ``ids`` encoded as little-endian uint32.
    Only documents longer than ``capacity`` are split, and only the last piece can be shorter than
    that. Null or empty text yields just ``end_id``. Rows are processed independently, so duplicate
    rows produce duplicate pieces and a null ``doc_id`` stays null.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_batches(
        texts, _tokenize_and_split, _PIECE_SCHEMA, tokenizer_bc, capacity, end_id
    )


def _tokenize_and_split(
    batches: Batches, definition: Broadcast, capacity: int, end_id: int
) -> Iterator[dict]:
    tokenizer = StretchTokenizer.of(definition.value)
    for batch in split_batches(batches, limit=TEXT_BATCH_BYTES):
        token_ids, offsets = tokenizer.ids(batch["text"])
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // capacity)
        row = segment_ids(offsets_from_sizes(n_pieces))
        piece = positions_in_segment(n_pieces)
        length = np.minimum(n_tokens[row] - piece * capacity, capacity)
        yield {
            "doc_id": batch["doc_id"].take(row),
            "piece": piece,
            "start": piece * capacity,
            "length": length,
            "ids": to_binary(
                np.insert(token_ids, offsets[1:], end_id), offsets_from_sizes(length)
            ),
        }


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequence IDs start at 0, and the pieces in a sequence are contiguous from offset 0. Pieces of
    equal length are assigned in ``doc_id, piece`` order, and duplicate rows each get their own
    position. Any existing ``sequence_id`` or ``offset`` is replaced and other columns are
    preserved. An empty input produces no sequences.
    """
    spark = pieces.sparkSession
    # Materialize stable row IDs so that ranking can sort the IDs without the token payload.
    nested_rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row")
    )
    indexed = stored(nested_rows.withColumn("number", F.monotonically_increasing_id()))
    sizes = indexed.selectExpr(
        "number", "row.length", "row.doc_id", "row.piece", "1 as one"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(sizes.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces are not between 1 and {capacity} tokens long"
        )
    ranked = with_running_aggregates(
        sizes, ["length"], ["doc_id", "piece", "number"], nth=running_sum("one")
    )

    # Safe to broadcast: there are only a few slots per possible length, regardless of piece count.
    slots = F.broadcast(
        create_literal_df(spark, _plan_slots(counts, capacity), _SLOT_SCHEMA)
    )
    join_condition = F.expr(
        "length = slot_length and nth > first_rank and nth <= end_rank"
    )
    assignments = ranked.join(slots, join_condition).selectExpr(
        "number",
        "first_sequence + (nth - 1 - first_rank) div per_sequence as sequence_id",
        "first_offset + (nth - 1 - first_rank) % per_sequence * slot_length as offset",
    )
    return indexed.join(assignments.hint("shuffle_hash"), "number").select(
        "row.*", "sequence_id", "offset"
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Pack documents into training sequences, returning ``sequence_id, n_tokens, ids, pieces``."""
    packed = pack_pieces(
        split_into_pieces(docs, tokenizer_path, capacity, end_id), capacity
    )
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("listagg(ids) within group (order by offset) as ids"),
        F.expr(
            "sort_array(collect_list(struct(offset, length, doc_id, piece))) as pieces"
        ),
    )


def _plan_slots(counts: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield one slot per packing pattern and length, with the range of piece ranks it takes."""
    assigned = Counter()
    sequence_id = 0
    for pattern, n_bins in best_two_fit(counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, assigned[length], assigned[
                length
            ] + count * n_bins, count, sequence_id, offset
            assigned[length] += count * n_bins
            offset += count * length
        sequence_id += n_bins


def best_two_fit(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and the number of bins that use it.

    Each bin is filled greedily with the longest pieces that fit. If it holds more than one piece,
    the smallest is replaced by the best-fitting pair of unpacked pieces when that wastes less
    space.
    """
    remaining = Counter(counts)
    lengths = sorted(remaining)
    while lengths:
        pattern, free_space = _fill_greedily(lengths, remaining, capacity)
        smallest, swapped_out = min(pattern), Counter()
        if free_space and pattern.total() > 1:
            shorter_lengths = lengths[: bisect_right(lengths, smallest - 1)]
            pair = _tightest_pair(shorter_lengths, remaining, smallest + free_space)
            if sum(pair) > smallest:
                swapped_out[smallest] = 1
                pattern = pattern - swapped_out + Counter(pair)
        # The pattern repeats while all its pieces, and any swapped-out piece, are still available.
        n_bins = min(
            (remaining[size] - swapped_out[size]) // count
            for size, count in pattern.items()
        )
        yield pattern, n_bins
        for length, count in pattern.items():
            remaining[length] -= count * n_bins
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]


def _fill_greedily(
    lengths: list[int], remaining: Counter, free_space: int
) -> tuple[Counter, int]:
    pattern = Counter()
    end = len(lengths)
    while end := bisect_right(lengths, free_space, hi=end):
        end -= 1
        length = lengths[end]
        pattern[length] = min(remaining[length], free_space // length)
        free_space -= pattern[length] * length
    return pattern, free_space


def _tightest_pair(
    lengths: list[int], remaining: Counter, free_space: int
) -> tuple[int, ...]:
    """Return the two piece lengths with the largest sum that fits in ``free_space``.

    Ties go to the most balanced pair. Returns an empty tuple if no pair fits.
    """
    sizes = np.array(lengths, np.int64)
    first = np.arange(bisect_right(lengths, free_space // 2))
    second = sizes.searchsorted(free_space - sizes[first], "right") - 1
    sums = sizes[first] + sizes[second]
    for i in np.flatnonzero(first == second):
        sums[i] *= remaining[lengths[i]] > 1
    if not sums.any():
        return ()
    best = np.flatnonzero(sums == sums.max())[-1]
    return lengths[best], lengths[second[best]]
