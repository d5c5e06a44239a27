"""Rendering logged conversations as training transcripts, with built-in functions only.

Services often log a conversation again after every turn, so that its opening would be trained on
many times. A rolling hash gives every turn the digest of the conversation up to it. A conversation
whose final digest occurs before the end of another one is a mere snapshot, and an anti-join drops
it. Only digests are shuffled for that; the texts are shuffled once, to be rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.array_sql import prefix_scan
from tickerloom.llm.rows import row_key
from tickerloom.operators.joins import splittable_join
from tickerloom.operators.running import OrderedGroups
from tickerloom.workspace import materialize

_TURN_KEY = ("conv_id", "turn", "digest")

# A 96-bit hash of a turn at its position. The rolling hash is the sum of these.
_TURN_HASH = """CAST(xxhash64(position, digest.high) AS DECIMAL(20)) * 4294967296
    + shiftrightunsigned(xxhash64(position, digest.low), 32)"""


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``<opening><role>\\n<text><closing>\\n``. The defaults are those of ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defused(self, text: Column) -> Column:
        """Break up the markers inside a text with a space, so that it cannot forge a turn."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text

    def render(self, turn: Column) -> Column:
        """A turn's rendering, and the length of its trained part: the text and closing marker."""
        body = F.concat(self.defused(turn.text), F.lit(self.closing))
        header = F.concat(F.lit(self.opening), self.defused(turn.role))
        return F.struct(
            F.concat(header, F.lit("\n"), body, F.lit("\n")).alias("text"),
            F.when(turn.role == self.trained_role, F.length(body)).alias("trained"),
        )


def _with_turn_digest(conversations: DataFrame) -> DataFrame:
    turns = conversations.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    return turns.withColumn("digest", row_key(turns.select("role", "text")))


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Each distinct turn's ``position``, and the rolling hash with it and ``earlier``, without."""
    digests = turns.select(*_TURN_KEY).distinct()
    return materialize(
        OrderedGroups.of(digests, ["conv_id"], ["turn", "digest"])
        .running_sum("position", F.lit(1))
        .running_sum("prefix", F.expr(_TURN_HASH))
        .rows.withColumn("earlier", F.expr(f"prefix - ({_TURN_HASH})")),
        "prefixes",
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    continued = prefixes.selectExpr(
        "position - 1 AS n_turns", "earlier AS prefix"
    ).distinct()
    return (
        prefixes.groupBy("conv_id")
        .agg(
            F.max("position").alias("n_turns"),
            F.max_by("prefix", "position").alias("prefix"),
        )
        .groupBy("n_turns", "prefix")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(continued, ["n_turns", "prefix"], "left_anti")
        .select("conv_id", "n_turns", "n_copies")
    )


def deduplicate_conversations(conversations: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` of those that begin no longer conversation.

    Turns are compared by role and text, in order, whatever their numbers. Of equal conversations
    the smallest id stays. Odd rows are read as :func:`render_conversations` describes.
    """
    return _find_maximal_conversations(
        _compute_prefix_hashes(_with_turn_digest(conversations))
    )


def render_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Render the maximal conversations of a table of turns (conv_id, turn, role, text).

    Returns ``conv_id``, ``part``, ``n_turns`` and ``n_copies`` of the whole conversation, ``text``,
    and ``trained_spans`` for a loss mask, in code points with the end exclusive. Every
    ``part_turns`` turns begin a new ``part``, so that no conversation has to fit in one row; the
    parts in order are the whole transcript.

    A null role is ``unknown`` and a null text is empty. Rows without a ``conv_id`` belong to no
    conversation and are left out. A repeated row counts once. Turns without a number come first,
    and turns with equal numbers take the order of their digests. Other columns are ignored, and an
    empty table stays empty.
    """
    turns = _with_turn_digest(conversations)
    prefixes = _compute_prefix_hashes(turns).withColumn(
        "part", F.expr(f"(position - 1) div {part_turns}")
    )
    parts = prefixes.select("conv_id", "part").distinct()
    wanted = splittable_join(parts, _find_maximal_conversations(prefixes), ["conv_id"])
    # Few turns lie beyond a first part, so their table is usually small enough to spare a shuffle.
    later = materialize(
        prefixes.filter("part > 0").select(*_TURN_KEY, "part"), "later-turns"
    )
    ends = prefix_scan("transform(rendered, turn -> length(turn.text))")
    spans = "(turn, stop) -> struct(stop - 1 - turn.trained AS start, stop - 1 AS end)"
    return (
        splittable_join(turns, later, _TURN_KEY, "left", match_nulls=True)
        .fillna({"part": 0})
        .groupBy("conv_id", "part")
        .agg(
            F.expr("sort_array(collect_set(struct(turn, digest, role, text))) AS turns")
        )
        .join(wanted, ["conv_id", "part"])
        .withColumn("rendered", F.transform("turns", template.render))
        .selectExpr(
            *("conv_id", "part", "n_turns", "n_copies"),
            "array_join(rendered.text, '') AS text",
            f"filter(zip_with(rendered, {ends}, {spans}), s -> s.start >= 0) AS trained_spans",
        )
    )
