"""Compare term distributions between a language's sources, using run-length encoded columns.

A group's counts over its language's vocabulary form one column. Most counts are small and repeat,
so with the vocabulary suitably sorted a column compresses to a short list of runs. Two columns are
compared once per interval between run boundaries, rather than once per term.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstock.llm.ragged import offsets_from_sizes, segment_ids, to_lists
from tillstock.llm.storage import stored, workspace
from tillstock.llm.words import Words
from tillstock.llm.workers import Batches, coalesce_batches, map_batches, map_groups
from tillstock.operators.joins import null_safe_join

SCALE = 1_000_000_000
GROUP_KEYS = ["lang", "source"]

_BLOCK_KEYS = ["lang", "band", "block"]
_TERM_COUNTS_SCHEMA = (
    "lang string, source string, term string, occurrences long, documents long"
)
_TEXT_BATCH_BYTES = 1 << 24


def compute_source_divergence(
    docs: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    cells_per_block: int = 1 << 17,
    sources_per_panel: int = 64,
) -> DataFrame:
    """Compute pairwise distances and overrepresented terms for each ``lang, source`` group.

    Takes rows of ``lang, source, text`` and returns ``lang, source, part, item, value, rank``.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lower-cased. A language's
    vocabulary contains the terms found in at least ``min_documents`` of its rows. Each vocabulary
    term gets a smoothed :func:`share` in every group and in the language as a whole.

    - Part ``pair`` lists each other source of the language, with the L1 distance between the two
      groups' shares. The distance is 0 if the language's vocabulary is empty.
    - Part ``term`` lists the ``top_terms`` of the group whose share most exceeds the language's.

    Rows are ranked by descending value, with ties broken by item. A null text, language or source
    is treated as an empty string, and a group without terms is compared like any other. Texts are
    not truncated, rows are not deduplicated, other columns are ignored, and empty input gives empty
    output. The last two parameters only control task size: ``cells_per_block`` is terms times
    sources per block, and ``sources_per_panel`` sets how many sources are compared together.
    """
    normalised_docs = docs.selectExpr(
        *[f"nvl(string({name}), '') as {name}" for name in (*GROUP_KEYS, "text")]
    )
    with workspace(docs.sparkSession, "source-divergence") as store:
        counts = store(
            map_batches(normalised_docs, _count_terms, _TERM_COUNTS_SCHEMA)
            .groupBy(*GROUP_KEYS, "term")
            .agg(
                F.sum("occurrences").alias("occurrences"),
                F.sum("documents").alias("documents"),
            )
        )
        vocabulary = store(
            counts.groupBy("lang", "term")
            .agg(
                F.sum("occurrences").alias("in_lang"),
                F.sum("documents").alias("documents"),
            )
            .where(F.col("documents") >= min_documents)
            .selectExpr("lang", "term", "in_lang", "int(log2(in_lang)) as band")
        )
        vocab_counts = store(
            counts.drop("documents").join(vocabulary, ["lang", "term"])
        )
        groups = store(_group_totals(normalised_docs, vocab_counts, vocabulary))
        bands = store(_frequency_bands(vocabulary, groups, cells_per_block))

        smoothed_share = partial(share, n_terms=F.col("n_terms"), smoothing=smoothing)
        blocked = _assign_blocks(vocab_counts, bands), _assign_blocks(vocabulary, bands)
        columns = _run_length_columns(*blocked, groups).withColumn(
            "shares",
            F.transform("counts", lambda count: smoothed_share(count, F.col("total"))),
        )
        excess_share = smoothed_share(
            F.col("occurrences"), F.col("total")
        ) - smoothed_share(F.col("in_lang"), F.col("lang_total"))
        terms = null_safe_join(vocab_counts, groups, GROUP_KEYS, "inner").select(
            *GROUP_KEYS, F.col("term").alias("item"), excess_share.alias("value")
        )
        return stored(
            _rank_items(_pairwise_distances(columns, sources_per_panel), "pair").union(
                _rank_items(terms.where("value > 0"), "term").where(
                    F.col("rank") <= top_terms
                )
            )
        )


def share(count: Column, total: Column, n_terms: Column, smoothing: int) -> Column:
    """Return a term's smoothed relative frequency in whole parts per billion, plus one.

    Decimal arithmetic keeps the result exact at any size.
    """
    scaled = (count + smoothing).cast("decimal(20, 0)") * SCALE
    return (
        F.call_function(
            "div", scaled, F.greatest(total + smoothing * n_terms, F.lit(1))
        )
        + 1
    )


def _count_terms(batches: Batches) -> Iterator[dict]:
    for batch in coalesce_batches(batches, "text", _TEXT_BATCH_BYTES):
        batch = batch.sort_by([(name, "ascending") for name in GROUP_KEYS])
        words = Words.of(batch["text"], digits=False)
        terms = words.spellings().dictionary_encode()
        n_rows = batch.num_rows
        term_row_keys = np.sort(
            terms.indices.to_numpy().astype(np.int64) * n_rows
            + segment_ids(words.bounds)
        )
        key_starts = np.flatnonzero(np.diff(term_row_keys, prepend=-1))
        term, row = np.divmod(term_row_keys[key_starts], n_rows)

        lang, source = (
            batch[name].dictionary_encode().indices.to_numpy() for name in GROUP_KEYS
        )
        changes = [
            np.diff(codes, prepend=-1) != 0 for codes in (term, lang[row], source[row])
        ]
        group_starts = np.flatnonzero(np.any(changes, axis=0))
        yield {
            **{name: batch[name].take(row[group_starts]) for name in GROUP_KEYS},
            "term": terms.dictionary.take(term[group_starts]),
            "occurrences": np.diff(key_starts[group_starts], append=len(term_row_keys)),
            "documents": np.diff(group_starts, append=len(key_starts)),
        }


def _group_totals(
    docs: DataFrame, vocab_counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return every group in ``docs`` with its ``total`` occurrences and language-level counts."""
    zero_counts = docs.select(*GROUP_KEYS, F.lit(0).alias("occurrences"))
    groups = (
        vocab_counts.select(*zero_counts.columns)
        .union(zero_counts)
        .groupBy(*GROUP_KEYS)
        .agg(F.sum("occurrences").alias("total"))
    )
    lang_totals = (
        groups.selectExpr("lang", "total", "1 as sources", "0 as terms")
        .union(vocabulary.selectExpr("lang", "0", "0", "1"))
        .groupBy("lang")
        .agg(
            F.sum("total").alias("lang_total"),
            F.sum("sources").alias("n_sources"),
            F.sum("terms").alias("n_terms"),
        )
    )
    return null_safe_join(groups, lang_totals, ["lang"], "inner")


def _frequency_bands(
    vocabulary: DataFrame, groups: DataFrame, cells_per_block: int
) -> DataFrame:
    """Compute the number of blocks for each band of terms with similar frequency."""
    band_sizes = vocabulary.groupBy("lang", "band").count()
    return band_sizes.join(
        groups.select("lang", "n_sources").distinct(), "lang"
    ).selectExpr(
        "lang",
        "band",
        f"least(ceil(count * n_sources / {cells_per_block}), count) as n_blocks",
    )


def _assign_blocks(terms: DataFrame, bands: DataFrame) -> DataFrame:
    banded = null_safe_join(terms, bands, ["lang", "band"], "inner")
    return banded.withColumn("block", F.expr("pmod(xxhash64(term), n_blocks)"))


def _run_length_columns(
    vocab_counts: DataFrame, vocabulary: DataFrame, groups: DataFrame
) -> DataFrame:
    """Run-length encode each group's column as ``ends`` and ``counts``, per block of its language.

    A group with no terms in a block gets a single run of zeros. A language without terms has one
    empty block.
    """
    cells = vocab_counts.select(*_BLOCK_KEYS, "source", "term", "occurrences")
    schema = "source string, ends array<int>, counts array<long>"
    runs = map_groups(cells, _BLOCK_KEYS, _encode_block, schema)
    group_blocks = null_safe_join(
        groups, vocabulary.groupBy(*_BLOCK_KEYS).count(), ["lang"], "left"
    )
    return null_safe_join(
        group_blocks, runs, [*_BLOCK_KEYS, "source"], "left"
    ).withColumns(
        {
            "ends": F.expr("nvl(ends, array(int(zeroifnull(count))))"),
            "counts": F.expr("nvl(counts, array(0L))"),
        }
    )


def _encode_block(cells: pa.Table) -> dict:
    sources, terms = (
        cells[name].combine_chunks().dictionary_encode() for name in ("source", "term")
    )
    counts = np.zeros((len(sources.dictionary), len(terms.dictionary)), np.int64)
    counts[sources.indices, terms.indices] = cells["occurrences"]
    ends, values, offsets = run_length_encode(counts[:, clustering_order(counts)])
    return {
        "source": sources.dictionary,
        "ends": to_lists(ends, offsets),
        "counts": to_lists(values, offsets),
    }


def clustering_order(counts: np.ndarray) -> np.ndarray:
    """Return an ordering of the terms (columns) that clusters equal counts in each source (row).

    The sort is lexicographic, starting with the smallest source, which has the fewest distinct counts.
    """
    return np.lexsort(counts[np.argsort(-counts.sum(axis=1))])


def run_length_encode(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run-length encode each row, returning the run ends, run values and per-row offsets."""
    row, last_col = np.nonzero(np.diff(counts, append=-1))
    return last_col + 1, counts[row, last_col], offsets_from_sizes(np.bincount(row))


def _pairwise_distances(columns: DataFrame, sources_per_panel: int) -> DataFrame:
    """Compute the L1 distance between each pair of sources in a language.

    Sources are hash-partitioned into panels, and each task compares two panels on one block.
    """
    n_panels = f"ceil(n_sources / {sources_per_panel})"
    tiles = columns.selectExpr(
        "*",
        f"pmod(xxhash64(source), {n_panels}) as panel",
        f"explode(sequence(0L, {n_panels} - 1)) as facing",
    ).selectExpr(
        *"lang band block source panel ends shares".split(),
        "least(panel, facing) as low",
        "greatest(panel, facing) as high",
    )
    tile_keys = [*_BLOCK_KEYS, "low", "high"]
    block_distances = map_groups(
        tiles, tile_keys, _compare_tile, "source string, item string, value long"
    )
    return block_distances.groupBy(*GROUP_KEYS, "item").agg(
        F.sum("value").alias("value")
    )


def _compare_tile(columns: pa.Table) -> dict:
    ends, shares = (
        [row.values.to_numpy() for row in columns[name]] for name in ("ends", "shares")
    )
    panel = columns["panel"].to_numpy()
    is_diagonal = columns["low"][0] == columns["high"][0]
    pairs = [
        (
            left,
            right,
            _run_length_distance(ends[left], shares[left], ends[right], shares[right]),
        )
        for left, right in combinations(range(len(panel)), 2)
        if is_diagonal or panel[left] != panel[right]
    ]
    left, right, distance = np.array(pairs, np.int64).reshape(-1, 3).T
    return {
        "source": columns["source"].take(np.r_[left, right]),
        "item": columns["source"].take(np.r_[right, left]),
        "value": np.r_[distance, distance],
    }


def _run_length_distance(
    left_ends: np.ndarray,
    left_shares: np.ndarray,
    right_ends: np.ndarray,
    right_shares: np.ndarray,
) -> int:
    """Return the L1 distance between two run-length encoded columns.

    Both shares are constant between consecutive run boundaries of the two columns combined.
    """
    boundaries = np.sort(np.concatenate([left_ends, right_ends]))
    diffs = (
        left_shares[left_ends.searchsorted(boundaries)]
        - right_shares[right_ends.searchsorted(boundaries)]
    )
    return np.abs(diffs) @ np.diff(boundaries, prepend=0)


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*GROUP_KEYS).orderBy(F.desc("value"), "item")
    )
    return items.select(
        *GROUP_KEYS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
