r"""Format conversations as training text with a loss mask, using only Spark expressions.

The chat template merges consecutive turns with the same role into one block::

    <s><|start|>user<|text|>Hello<|more|>Anyone there?<|end|><|start|>assistant<|text|>Yes<|end|></s>

In roles and texts, anything that could start a special token (``<|``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) is
escaped with a backslash after its first character. Sequences that already look escaped are escaped again. All other
text is unchanged, so ``parse_turns`` recovers the original turns exactly.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from docketry.operators.ordering import Ordering, next_row, previous_row, row_number

OPEN, CLOSE = "<s>", "</s>"
START = "<|start|>"
TEXT = "<|text|>"
MORE = "<|more|>"
END = "<|end|>"

_OPENER = r"([<\[])"
_CONTROL_AHEAD = r"(?=\\*+(?:\||/?s>|/?INST\]))"
_SPANS_TYPE = "array<struct<start int, length int>>"


def escape(text: Column) -> Column:
    """Escape all special tokens in the text."""
    return regexp_replace(text, _OPENER + _CONTROL_AHEAD, r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return regexp_replace(text, _OPENER + r"\\" + _CONTROL_AHEAD, "$1")


def _turn_with_markers(loss_roles: Sequence[str]) -> Column:
    """Build a struct of a turn's text and its ``head`` and ``tail`` markers, which depend on the adjacent turns."""
    role = escape(col("role"))
    is_continuation = col("before.role") == col("role")
    header = concat(
        when(isnull("before"), OPEN + START).otherwise(START), role, lit(TEXT)
    )
    tail = (
        when(isnull("after"), END + CLOSE)
        .when(col("after.role") != col("role"), END)
        .otherwise("")
    )
    return struct(
        "number",
        when(is_continuation, col("role")).alias("continued_role"),
        when(is_continuation, MORE).otherwise(header).alias("head"),
        escape(col("text")).alias("text"),
        tail.alias("tail"),
        col("role").isin(*loss_roles).alias("loss"),
    )


def _render_turns(turns: Column) -> Column:
    return array_join(
        transform(turns, lambda turn: concat(turn["head"], turn["text"], turn["tail"])),
        "",
    )


def _loss_mask(turns: Column) -> Column:
    """Return the text spans, within the rendered output, of the turns flagged with ``loss``."""

    def make_accumulator(end: Column, spans: Column) -> Column:
        return struct(end.alias("end"), spans.alias("spans"))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(turn["head"])
        length = F.length(turn["text"])
        span = array(struct(start.alias("start"), length.alias("length")))
        spans = when(turn["loss"], concat(acc["spans"], span)).otherwise(acc["spans"])
        return make_accumulator(start + length + F.length(turn["tail"]), spans)

    return aggregate(
        turns, make_accumulator(lit(0), array().cast(_SPANS_TYPE)), accumulate_spans
    )["spans"]


def format_conversations(
    turns_df: DataFrame,
    *,
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 512,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id, turn, role, text``.

    The result has ``conv_id``, ``segment``, the ``formatted`` text, its ``loss_mask`` and ``continued_role``.

    Conversations longer than ``segment_turns`` turns are split into segments to keep row and task sizes bounded.
    Concatenating the segments in order gives the full conversation. If a segment starts mid-block,
    ``continued_role`` holds that block's role. The mask lists the ``start`` (zero-based code point offset within
    the segment) and ``length`` of each text whose role is in ``loss_roles``.

    Null texts and roles are treated as empty. Null turn numbers sort first, and ties are broken by role and text.
    Duplicate rows are preserved, and rows with a null ``conv_id`` form a single conversation.
    """
    if segment_turns < 1:
        raise ValueError("a segment needs a turn")
    df = turns_df.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    # Range boundaries are embedded in the query plan and work just as well without the text, so blank it out.
    ordering = Ordering.fit(
        df.withColumn("text", lit("")), ["conv_id"], ["turn", "role", "text"]
    )
    numbered_df = ordering.annotate(
        df, number=row_number(), before=previous_row("role"), after=next_row("role")
    )
    segments = numbered_df.groupBy(
        "conv_id", expr(f"(number - 1) div {segment_turns}").alias("segment")
    )
    return segments.agg(
        sort_array(collect_list(_turn_with_markers(loss_roles))).alias("turns")
    ).select(
        "conv_id",
        "segment",
        _render_turns(col("turns")).alias("formatted"),
        _loss_mask(col("turns")).alias("loss_mask"),
        col("turns")[0]["continued_role"].alias("continued_role"),
    )


def parse_turns(formatted: Column, continued_role: Column | None = None) -> Column:
    """Parse formatted text into individual turns, each with an unescaped ``role`` and ``text``.

    To parse a segment independently of the preceding ones, pass its ``continued_role``.
    """

    def parse_block(block: Column) -> Column:
        role = unescape(substring_index(block, TEXT, 1))
        texts = split(
            substring_index(substring_index(block, TEXT, -1), END, 1), re.escape(MORE)
        )
        return transform(
            texts, lambda text: struct(role.alias("role"), unescape(text).alias("text"))
        )

    if continued_role is not None:
        with_header = concat(
            lit(START),
            escape(continued_role),
            lit(TEXT),
            substr(formatted, lit(len(MORE) + 1)),
        )
        formatted = when(continued_role.isNull(), formatted).otherwise(with_header)
    blocks = F.filter(split(formatted, re.escape(START)), lambda _, index: index > 0)
    return flatten(transform(blocks, parse_block))


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Extract and unescape the text of each span in the loss mask."""
    return transform(
        loss_mask,
        lambda span: unescape(substring(formatted, span["start"] + 1, span["length"])),
    )
