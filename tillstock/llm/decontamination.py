"""Detect benchmark contamination with a prefix-filtered set join, using only built-in functions.

Each window of a benchmark item is a set of word shingles. A document that contains the window
contains all of its shingles, so the prefix filter needs only one, and uses the least frequent in
the corpus. That shingle's offset in the window determines the candidate start position in a
document. Candidates that exceed the document bounds are dropped, and the rest are verified by
exact word comparison.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstock.llm.documents import (
    drop_documents,
    keyed_texts,
    text_or_empty,
    with_texts,
)
from tillstock.llm.storage import Store, stored, workspace
from tillstock.llm.words import extract_words
from tillstock.operators.joins import null_safe_join

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
MAX_BROADCAST_SHINGLES = 4_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_shingles: int = MAX_BROADCAST_SHINGLES,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, spans, item_ids, contaminated, document`` per document.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an
    item, or the whole item if it is shorter; an item without words has no windows. A document word
    is a hit if it falls within any occurrence of a window. ``spans`` lists the runs of hits as
    zero-based, half-open ``start, end`` ranges. ``item_ids`` holds the sorted, distinct ids of the
    matching items; an item with a null id produces hits but is not listed.

    A benchmark with up to ``max_broadcast_shingles`` distinct shingles is broadcast as 64-bit
    hashes; a larger one uses a shuffle join. A null text has no words. Duplicate rows produce one
    output row; see :mod:`tillstock.llm.documents`.
    """
    with workspace(docs.sparkSession, "decontamination") as store:
        windows = store(_benchmark_windows(benchmark, window_words))
        shingles = store(_window_shingles(windows))
        matches = store(_find_shingle_matches(docs, shingles, max_broadcast_shingles))
        occurrences = store(
            _verify_candidates(_candidates(matches, shingles), docs, windows, store)
        )

        item_matches = null_safe_join(
            occurrences.select("document", "window").distinct(),
            windows,
            ["window"],
            "inner",
        )
        items = item_matches.groupBy("document").agg(
            F.expr("sort_array(collect_set(item_id)) as item_ids")
        )
        word_counts = (
            matches.where("position = 0").select("document", "n_words").distinct()
        )
        report = word_counts.join(_merge_hit_spans(occurrences), "document", "left")
        return stored(
            report.join(items, "document", "left").selectExpr(
                "document.doc_id",
                "bigint(n_words) as n_words",
                "nvl(n_hit, 0) as n_hit",
                "nvl(spans, array()) as spans",
                "nvl(item_ids, array()) as item_ids",
                "n_hit is not null as contaminated",
                "document",
            )
        )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark window, preserving all columns."""
    return drop_documents(
        docs, find_contamination(docs, benchmark).where("contaminated")
    )


def _shingle_at(position_col: str, width: int) -> Column:
    return F.xxhash64(*[F.get("words", F.col(position_col) + i) for i in range(width)])


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct ``item_id, window`` rows, with each window's words joined by spaces."""
    items = benchmark.select("item_id", extract_words(text_or_empty()).alias("words"))
    starts = F.expr(
        f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) as start"
    )
    return (
        items.where("size(words) > 0")
        .select("item_id", "words", starts)
        .selectExpr(
            "item_id", f"array_join(slice(words, start, {window_words}), ' ') as window"
        )
        .distinct()
    )


def _window_shingles(windows: DataFrame) -> DataFrame:
    """Return ``window, width, offset, shingle``; a window shorter than a shingle yields one row."""
    tokenised = (
        windows.select("window").distinct().withColumn("words", F.split("window", " "))
    )
    offsets = F.expr(
        f"explode(sequence(0, greatest(size(words) - {SHINGLE_WORDS}, 0))) as offset"
    )
    return tokenised.select("*", offsets).select(
        "window",
        F.size("words").alias("width"),
        "offset",
        _shingle_at("offset", SHINGLE_WORDS).alias("shingle"),
    )


def _find_shingle_matches(
    docs: DataFrame, shingles: DataFrame, max_broadcast_shingles: int
) -> DataFrame:
    """Return ``document, n_words, position, shingle`` for each benchmark shingle match.

    Position 0 of every document is also included, with a null shingle if it has no match, so that
    the same scan provides each document's word count.
    """
    distinct_shingles = shingles.selectExpr("shingle as listed").distinct()
    n_shingles, widths = shingles.agg(
        F.count_distinct("shingle"),
        F.expr(f"collect_set(least(width, {SHINGLE_WORDS}))"),
    ).first()
    if n_shingles <= max_broadcast_shingles:
        distinct_shingles = F.broadcast(distinct_shingles)

    shingle_hashes = [
        _shingle_at("position", width) for width in widths or [SHINGLE_WORDS]
    ]
    return (
        keyed_texts(docs)
        .select("document", extract_words(F.col("text")).alias("words"))
        .select("*", F.posexplode_outer("words").alias("position", "word"))
        .select(
            "document",
            F.size("words").alias("n_words"),
            F.zeroifnull("position").alias("position"),
            F.explode(F.array(*shingle_hashes)).alias("seen"),
        )
        .join(distinct_shingles, F.expr("seen = listed"), "left")
        .where("listed is not null or position = 0")
        .selectExpr("document", "n_words", "position", "listed as shingle")
    )


def _candidates(matches: DataFrame, shingles: DataFrame) -> DataFrame:
    """Collect the start and width of each ``document``'s candidate windows into ``places``."""
    hits = matches.where("shingle is not null")
    shingle_counts = hits.groupBy("shingle").agg(F.count("*").alias("occurrences"))
    # Deduplicate windows with the same prefix shingle, offset and width to avoid join fan-out.
    prefixes = (
        null_safe_join(shingles, shingle_counts, ["shingle"], "left")
        .groupBy("window")
        .agg(
            F.expr("min(struct(nvl(occurrences, 0), shingle, offset, width)) as rarest")
        )
        .select("rarest.shingle", "rarest.offset", "rarest.width")
        .distinct()
    )
    return (
        null_safe_join(hits, prefixes, ["shingle"], "inner")
        .where("width <= n_words and position - offset between 0 and n_words - width")
        .groupBy("document")
        .agg(F.expr("collect_set(struct(position - offset as start, width)) as places"))
    )


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, windows: DataFrame, store: Store
) -> DataFrame:
    """Return ``document, start, end, window`` for candidates that exactly match a window."""
    excerpts = (
        with_texts(store(candidates), docs)
        .select("document", "places", extract_words(F.col("text")).alias("words"))
        .select("document", "words", F.inline("places"))
        .selectExpr(
            "document",
            "start",
            "start + width as end",
            "array_join(slice(words, start + 1, width), ' ') as window",
        )
    )
    return null_safe_join(
        excerpts, windows.select("window").distinct(), ["window"], "left_semi"
    ).distinct()


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent occurrences and return ``document, n_hit, spans``."""
    window_spec = Window.partitionBy("document").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = F.when(
        F.col("start") > F.coalesce(previous_max_end, F.lit(-1)), F.col("start")
    )
    return (
        occurrences.withColumn("opens", span_start)
        .select("document", F.max("opens").over(window_spec).alias("start"), "end")
        .groupBy("document", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("document")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )
