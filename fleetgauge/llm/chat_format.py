"""Format conversations as training text with loss masks, and validate turn order.

The template is a finite-state machine whose state is the previous turn's role, so all transitions
can be checked in parallel from each turn and its predecessor. Turns are sorted within pages and only
per-page aggregates are combined across pages, so even a very long conversation is spread over many tasks.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.chat_template import INSTRUCT, ChatTemplate
from fleetgauge.operators.joins import null_safe_join
from fleetgauge.operators.rows import with_columns, summarize

_MAX_TURN = 2**63 - 1
_ROWS_PER_BATCH = 1_000


def format_turns(
    conversations: DataFrame,
    template: ChatTemplate = INSTRUCT,
    page_turns: int = 10_000,
) -> DataFrame:
    """Apply the chat template to each row of ``conv_id``, ``turn``, ``role`` and ``text``.

    The result has ``conv_id``, ``position`` (zero-based), ``role``, ``in_order`` (the role transition is
    valid), ``may_end`` (the conversation may end on this turn) and ``segments``, a list of (text, loss).
    Out-of-order turns are flagged, not dropped. A null text or role is treated as empty, and an unknown
    role is formatted with its name. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Null ids form one conversation. Other columns are ignored.
    """
    turns_df = conversations.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"coalesce(bigint(turn), {_MAX_TURN}) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    indexed_df = _with_previous_role(
        with_columns(turns_df, page=f"turn DIV {page_turns}")
    )
    role, state = F.col("role"), F.col("state")
    in_order = F.when(
        state.isNull(),
        role.isin([name for name, spec in template.roles.items() if spec.may_start]),
    )
    for name, spec in template.roles.items():
        in_order = in_order.when(state == name, role.isin(list(spec.followed_by)))
    return indexed_df.select(
        "conv_id",
        "position",
        "role",
        in_order.otherwise(False).alias("in_order"),
        role.isin(
            [name for name, spec in template.roles.items() if spec.may_end]
        ).alias("may_end"),
        _build_segments(template).alias("segments"),
    )


def join_turns(formatted_df: DataFrame, max_turns: int = 1_000) -> DataFrame:
    """Concatenate formatted turns into training examples.

    The result has ``conv_id``, ``part``, ``segments``, their full ``text``, and ``in_order`` (all
    transitions are valid). Conversations longer than ``max_turns`` are split into multiple parts.
    """
    parts_df = summarize(
        with_columns(formatted_df, part=f"position DIV {max_turns}"),
        ["conv_id", "part"],
        segments="flatten(sort_array(collect_list(struct(position, segments))).segments)",
        in_order="bool_and(in_order)",
    )
    return with_columns(parts_df, text="array_join(segments.text, '')")


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Parse formatted turns and return per-conversation counts and digests to reconcile with the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text included in the loss. ``valid`` is true if the state machine
    accepts the conversation. Digests depend on turn order, so each conversation is streamed through a
    single task without buffering its turns.
    """

    def audit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (turn for batch in batches for turn in batch.to_pylist())
        reports = (
            _audit_conversation(template, *conversation)
            for conversation in groupby(turns, itemgetter("conv_id"))
        )
        while rows := list(islice(reports, _ROWS_PER_BATCH)):
            batch = pa.RecordBatch.from_pylist(rows)
            yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))

    schema = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
        formatted_chars long, valid boolean"""
    return (
        formatted_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(audit_batches, schema)
    )


def _with_previous_role(turns_df: DataFrame) -> DataFrame:
    """Add each turn's ``position`` and the previous turn's role as ``state``."""
    conversation_window = Window.partitionBy("conv_id").orderBy("page")
    pages_df = summarize(
        turns_df,
        ["conv_id", "page"],
        turns="count(*)",
        last="max(struct(turn, role)).role",
    ).select(
        "conv_id",
        "page",
        (F.sum("turns").over(conversation_window) - F.col("turns")).alias(
            "turns_before"
        ),
        F.lag("last").over(conversation_window).alias("role_before"),
    )
    page_window = Window.partitionBy("conv_id", "page").orderBy("turn", "role", "text")
    numbered_df = with_columns(
        turns_df,
        number=F.row_number().over(page_window),
        previous=F.lag("role").over(page_window),
    )
    return with_columns(
        null_safe_join(numbered_df, pages_df.hint("merge"), ["conv_id", "page"]),
        position="turns_before + number - 1",
        state="coalesce(previous, role_before)",
    )


def _build_segments(template: ChatTemplate) -> Column:
    def make_segment(text: str | Column, loss: bool = False) -> Column:
        return F.struct(F.lit(text).alias("text"), F.lit(loss).alias("loss"))

    role = F.col("role")
    text = template.escape(F.col("text"))
    role_prefix, text_prefix, text_suffix = template.other_role
    role_cases = [
        F.when(
            role == name,
            F.array(
                make_segment(spec.opening),
                make_segment(text, spec.loss),
                make_segment(spec.closing),
            ),
        )
        for name, spec in template.roles.items()
    ]
    fallback = F.array(
        *map(
            make_segment,
            [role_prefix, template.escape(role), text_prefix, text, text_suffix],
        )
    )
    return F.coalesce(*role_cases, fallback)


def _audit_conversation(
    template: ChatTemplate, conv_id: int | None, turns: Iterable[dict]
) -> dict:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    in_order, may_end = True, False
    for turn in turns:
        formatted_text = "".join(segment["text"] for segment in turn["segments"])
        for role, text in template.parse(formatted_text):
            turns_digest.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = template.unescape(
            "".join(segment["text"] for segment in turn["segments"] if segment["loss"])
        )
        loss_digest.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(formatted_text)
        in_order = in_order and turn["in_order"]
        may_end = turn["may_end"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_digest.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_digest.hexdigest(),
        "formatted_chars": formatted_chars,
        "valid": in_order and may_end,
    }
