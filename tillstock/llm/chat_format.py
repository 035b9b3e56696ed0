"""Format chat transcripts with typed content parts for training, using only built-in functions.

A turn is serialised as ``<turn ROLE>``, a newline, its parts, and ``</turn>`` with a newline.
Attachments are replaced by the placeholders ``<image/>``, ``<audio/>`` or ``<document/>``. In roles
and texts, ``&``, ``<`` and ``>`` are escaped as entities, so content cannot be mistaken for a
marker and :func:`read_turns` recovers every turn exactly.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstock.llm.storage import stored
from tillstock.operators.joins import null_safe_join
from tillstock.operators.running import running_rank, with_running_aggregates

PART = (
    "struct<type: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>"
)

TURN_START = "<turn "
ROLE_END = ">\n"
TURN_END = "</turn>\n"
ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def escape(text: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` as entities, treating null as an empty string."""
    text = F.coalesce(text, F.lit(""))
    for character, entity in ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def unescape(text: Column) -> Column:
    """Decode the entities produced by :func:`escape`."""
    for character, entity in reversed(ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def text_parts(text: Column) -> Column:
    """Wrap a plain-text message in a single-element array of :data:`PART`."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART))


def words_and_marks(text: Column) -> Column:
    """Estimate the token count without a vocabulary by counting words and symbols."""
    return F.regexp_count(text, F.lit(r"(?U)\w+|\S"))


@dataclass(frozen=True)
class PartVisitor:
    """Converts each content part to its transcript text and expanded token count.

    Subclass it to customise a part type. An attachment with a missing or non-positive size counts
    as ``unsized_tokens``. Null parts and parts of an unknown type are treated as text.
    """

    patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 1024
    unsized_tokens: int = 256
    text_tokens: Callable[[Column], Column] = words_and_marks

    def visit(self, part: Column) -> Column:
        """Convert a part to a fragment struct of ``kind, text, uri, n_tokens``."""
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Return a fragment containing the escaped text."""
        return _make_fragment(
            "text", escape(part["text"]), F.zeroifnull(self.text_tokens(part["text"]))
        )

    def visit_image(self, part: Column) -> Column:
        """Return an image placeholder, counting one token per full or partial patch."""
        patch_cols, patch_rows = (
            F.ceil(_valid_size_or_null(part[dim]) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self._placeholder("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        """Return an audio placeholder with a fixed number of tokens per second, rounded up."""
        n_tokens = F.ceil(
            _valid_size_or_null(part["seconds"]) * self.audio_tokens_per_second
        )
        return self._placeholder("audio", part, n_tokens)

    def visit_document(self, part: Column) -> Column:
        """Return a document placeholder with a fixed number of tokens per page."""
        n_tokens = (
            _valid_size_or_null(part["pages"]).cast("long") * self.tokens_per_page
        )
        return self._placeholder("document", part, n_tokens)

    def _placeholder(self, kind: str, part: Column, n_tokens: Column) -> Column:
        token_count = F.coalesce(n_tokens, F.lit(self.unsized_tokens))
        return _make_fragment(kind, F.lit(f"<{kind}/>"), token_count, part["uri"])


def _valid_size_or_null(size: Column) -> Column:
    return F.when((size > 0) & (size < 2**31), size)


def _make_fragment(
    kind: str, text: Column, n_tokens: Column, uri: Column | None = None
) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        text.alias("text"),
        F.lit(uri).cast("string").alias("uri"),
        n_tokens.cast("long").alias("n_tokens"),
    )


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int = 256,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, parts``, where parts is an array of :data:`PART`.

    Returns one row per conversation, ``segment`` and ``piece``, so that a very long conversation is
    distributed across tasks. A segment is a range of ``turns_per_segment`` turn numbers. If
    duplicate or null turn numbers push a segment over that size, its turns are ranked and split
    into pieces of that size. Concatenating ``text`` over those rows in order gives the transcript.
    Each row also has these columns, with offsets in UTF-8 bytes from the start of the row's text:

    - ``loss_spans``: ``offset, length`` of each text part of ``trained_role``;
    - ``attachments``: ``offset, kind, uri, n_tokens``, in placeholder order;
    - ``n_turns``, and ``n_tokens`` with attachments expanded and one token per marker.

    A null role, text or parts array is treated as empty. Null turn numbers sort last, and ties are
    broken by role and content. Duplicate rows produce duplicate turns. Rows with a null ``conv_id``
    form one conversation. Texts and parts arrays are never split or truncated, so cost grows with
    their length. Other columns are ignored, and empty input produces empty output.
    """
    turn = F.col("turn").cast("long")
    segment = F.coalesce(F.floor(turn / turns_per_segment), F.lit(2**63 - 1))
    role = escape(F.col("role"))
    fragments = F.concat(
        F.array(
            _make_fragment(
                "marker", F.concat(F.lit(TURN_START), role, F.lit(ROLE_END)), F.lit(1)
            )
        ),
        F.coalesce(F.transform("parts", lambda part: visitor.visit(part)), F.array()),
        F.array(_make_fragment("marker", F.lit(TURN_END), F.lit(1))),
    )
    is_trained = F.col("role").eqNullSafe(trained_role)
    masked = F.transform(
        fragments, lambda x: x.withField("loss", is_trained & (x.kind == "text"))
    )
    entry = F.struct(turn.isNull(), turn, role, masked.alias("fragments"))
    entries = messages.select("conv_id", segment.alias("segment"), entry.alias("entry"))

    # A single struct key lets Spark reuse the partitioning, so all three steps share one shuffle.
    key = F.struct("conv_id", "segment", "piece").alias("key")
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.zeroifnull(F.sum(F.octet_length("fragment.text")).over(preceding_rows))
    with_offsets = (
        _assign_pieces(entries, turns_per_segment)
        .groupBy(key)
        .agg(
            F.count("*").alias("n_turns"),
            F.expr("flatten(sort_array(collect_list(entry)).fragments) as fragments"),
        )
        .select("key", "n_turns", F.posexplode("fragments").alias("place", "fragment"))
        .withColumn("fragment", F.col("fragment").withField("offset", offset))
        .groupBy("key", "n_turns")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, fragment))).fragment as placed"
            )
        )
    )
    return with_offsets.selectExpr(
        "key.*",
        "concat_ws('', placed.text) as text",
        """transform(
            filter(placed, it -> it.loss),
            it -> named_struct('offset', it.offset, 'length', bigint(octet_length(it.text)))
        ) as loss_spans""",
        """transform(
            filter(placed, it -> it.kind not in ('text', 'marker')),
            it -> named_struct(
                'offset', it.offset, 'kind', it.kind, 'uri', it.uri, 'n_tokens', it.n_tokens
            )
        ) as attachments""",
        "n_turns",
        "aggregate(placed, 0L, (total, it) -> total + it.n_tokens) as n_tokens",
    )


def _assign_pieces(entries: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``piece`` index to each entry. Only entries in oversized segments are ranked."""
    segment_keys = ["conv_id", "segment"]
    counts = entries.groupBy(*segment_keys).count()
    oversized = stored(counts.where(F.col("count") > max_turns).drop("count"))
    unsplit = entries.withColumn("piece", F.lit(0).cast("long"))
    if oversized.isEmpty():
        return unsplit
    # The row id breaks ties, so even identical turns can be ranked across multiple tasks.
    to_split = null_safe_join(entries, oversized, segment_keys, "left_semi")
    to_split = stored(to_split.withColumn("row", F.monotonically_increasing_id()))
    ranked = with_running_aggregates(
        to_split, segment_keys, ["entry", "row"], nth=running_rank()
    )
    split = ranked.selectExpr(*entries.columns, f"(nth - 1) div {max_turns} as piece")
    return null_safe_join(unsplit, oversized, segment_keys, "left_anti").union(split)


def read_turns(transcript: Column) -> Column:
    """Parse a transcript into ``role, text`` structs, leaving placeholders in the text."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), ROLE_END, 2)
        return F.struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(transcript, TURN_END), ""), parse_turn)


def read_loss_text(transcript: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_spans(encoded: Column) -> Column:
        slices = F.transform(
            loss_spans, lambda x: F.substring(encoded, x.offset + 1, x.length)
        )
        return unescape(F.concat_ws("", slices.cast("array<string>")))

    # Passing the bytes through a one-element array encodes the text once, not once per span.
    return F.transform(F.array(transcript.cast("binary")), extract_spans)[0]


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Compute audit checksums for formatted conversations from their text and loss mask alone.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``. The first
    digest covers each turn's role and text, each followed by a newline. Segments are parsed in
    parallel, but SHA-256 digests cannot be combined, so each conversation is hashed as a whole.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    loss_text = read_loss_text(F.col("text"), F.col("loss_spans"))
    segments = formatted.withColumn("turns", read_turns(F.col("text"))).select(
        "conv_id",
        F.size("turns").alias("n_turns"),
        F.length("text").alias("n_chars"),
        F.struct(
            "segment",
            "piece",
            F.concat_ws("", lines).alias("turns"),
            loss_text.alias("loss"),
        ).alias("it"),
    )
    return (
        segments.groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.sum("n_chars").alias("formatted_chars"),
            F.sort_array(F.collect_list("it")).alias("segments"),
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "sha2(concat_ws('', segments.turns), 256) as turns_sha256",
            "bigint(length(concat_ws('', segments.loss))) as loss_chars",
            "sha2(concat_ws('', segments.loss), 256) as loss_sha256",
            "formatted_chars",
        )
    )
