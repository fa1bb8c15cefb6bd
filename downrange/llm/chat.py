"""Format conversation turns as training text with a loss mask, and parse that text back.

The input has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

- Rows with a null ``conv_id`` are dropped. All others are kept, including duplicates. An invalid
  role order is reported, but the conversation is still formatted.
- A null role or text is treated as empty. Rows with a null ``turn`` sort last. Ties on ``turn`` are
  broken by role, then by the MD5 of the text.
- Empty input produces an empty DataFrame with the usual schema.

A conversation larger than ``part_bytes`` is split at turn boundaries into parts that are formatted
by separate tasks. Each part is first summarized as a map from entry state to exit state of the
state machine; composing these small maps in order gives the entry state of each part.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from downrange.arrays import rows_to_batch
from downrange.llm.chat_template import (
    INSTRUCT,
    REJECTED,
    START,
    ChatStateMachine,
    ChatTemplate,
    Segment,
)
from downrange.llm.tables import finish_step, text_or_empty
from downrange.operators.joins import skew_aware_join
from downrange.operators.ordering import add_running_totals_and_lags
from downrange.operators.sequences import scan_in_order, scan_presorted

PART_BYTES = 1 << 20

# Per-turn overhead added to the role and text size, which bounds the empty turns in a part.
_TURN_BYTES = 64

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text_md5"]
_FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, segments array<struct<text: string, loss: boolean>>,"
    " state string, fault string"
)
_DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, is_complete boolean, fault string"
)


def format_chats(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Format each conversation with the template's state machine, returning one row per part.

    Returns:
        conv_id; part, ascending from 0; segments, each with its text and loss flag; state, the
        state after the part; fault, which describes the conversation's first out-of-order turn if
        it is in this part; is_split, false if the conversation is known to have no other part; and
        text, the concatenated segments.
    """
    machine = ChatStateMachine(template)
    normalized = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn").cast("bigint"),
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    turn_size = (
        F.octet_length("text").cast("bigint") + F.octet_length("role") + _TURN_BYTES
    )
    conv_sizes = normalized.groupBy("conv_id").agg(F.sum(turn_size).alias("n_bytes"))
    long_conv_ids = finish_step(
        conv_sizes.where(F.col("n_bytes") > part_bytes).select("conv_id")
    )

    short_convs = skew_aware_join(normalized, long_conv_ids, "conv_id", "left_anti")
    unsplit = _collect_turns(short_convs, "conv_id").withColumns(
        {"part": F.lit(0), "state": F.lit(START)}
    )
    formatted = _render_parts(unsplit, machine).withColumn("is_split", F.lit(False))
    if not long_conv_ids.isEmpty():
        long_convs = _with_tiebreaker(
            skew_aware_join(normalized, long_conv_ids, "conv_id", "left_semi")
        )
        with_offsets = add_running_totals_and_lags(
            long_convs, ["conv_id"], _TURN_SORT_COLUMNS, totals={"n_before": turn_size}
        )
        with_part_ids = with_offsets.withColumn(
            "part", F.floor(F.col("n_before") / part_bytes)
        )
        parts = finish_step(_collect_turns(with_part_ids, "conv_id", "part"))
        with_entry_states = parts.join(
            _compute_entry_states(parts, machine), ["conv_id", "part"]
        )
        formatted = formatted.union(
            _render_parts(with_entry_states, machine).withColumn(
                "is_split", F.lit(True)
            )
        )
    return formatted.withColumn("text", F.array_join("segments.text", ""))


def filter_complete_chats(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Filter the output of ``format_chats`` to conversations that end in a final state.

    Conversations with an out-of-order turn or an unanswered last turn are dropped, with all of
    their parts. Unsplit conversations are filtered without a shuffle.
    """
    is_split = F.col("is_split")
    is_final = F.col("state").isin(*template.final_states)
    split_parts = finish_step(formatted.where(is_split))
    end_states = split_parts.groupBy("conv_id").agg(
        F.max_by("state", "part").alias("state")
    )
    complete_ids = finish_step(end_states.where(is_final).select("conv_id"))
    complete_parts = skew_aware_join(split_parts, complete_ids, "conv_id", "left_semi")
    return formatted.where(~is_split & is_final).unionByName(complete_parts)


def read_turns(formatted: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Parse the text from ``format_chats`` into conv_id, part, position in part, role and text."""
    machine = ChatStateMachine(template)

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def parse_turns(texts: pa.Array) -> pa.Array:
        turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
        return pa.array(
            [list(machine.read(text)) for text in texts.to_pylist()],
            pa.list_(turn_type),
        )

    exploded_turns = F.posexplode(parse_turns("text")).alias("position", "turn")
    parsed = formatted.select("conv_id", "part", exploded_turns)
    return parsed.select("conv_id", "part", "position", "turn.*")


def audit_chats(formatted: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Parse the output of ``format_chats`` and compute counts and checksums per conversation.

    SHA-256 must be computed sequentially, so the parts of a split conversation stream through one
    task, a batch at a time. Unsplit conversations are processed without a shuffle.

    Returns:
        conv_id; n_turns and turns_sha256, over each turn's role and text, each followed by a
        newline; loss_chars and loss_sha256, over the unescaped text under the loss mask;
        formatted_chars; is_complete; and fault.
    """
    machine = ChatStateMachine(template)

    def audit_conversation(parts: Iterator[dict]) -> Iterator[tuple]:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        fault = None
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            segments = [Segment(**segment) for segment in part["segments"]]
            text = "".join(s.text for s in segments)
            loss_text = machine.trained_text(segments)
            for role, content in machine.read(text):
                turns_hash.update(f"{role}\n{content}\n".encode())
                n_turns += 1
            loss_hash.update(loss_text.encode())
            loss_chars = loss_chars + len(loss_text)
            formatted_chars = formatted_chars + len(text)
            fault = fault or part["fault"]
        digests = (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        yield part["conv_id"], *digests, part["state"] in template.final_states, fault

    parts = formatted.drop("text")
    is_split = F.col("is_split")
    unsplit_digests = scan_presorted(
        parts.where(~is_split), "conv_id", audit_conversation, _DIGESTS_SCHEMA
    )
    return unsplit_digests.union(
        scan_in_order(
            parts.where(is_split),
            "conv_id",
            ["part"],
            audit_conversation,
            _DIGESTS_SCHEMA,
        )
    )


def _with_tiebreaker(df: DataFrame) -> DataFrame:
    return df.withColumn("text_md5", F.md5("text"))


def _collect_turns(df: DataFrame, *keys: str) -> DataFrame:
    """Collect each group into a sorted ``turns`` array, whose size is bounded by the part size."""
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS, "text")))
    turns = F.transform(
        sorted_turns, lambda turn: turn.dropFields("unnumbered", "text_md5")
    )
    return (
        _with_tiebreaker(df.repartition(*keys)).groupBy(*keys).agg(turns.alias("turns"))
    )


def _compute_entry_states(parts: DataFrame, machine: ChatStateMachine) -> DataFrame:
    """Return conv_id, part and the machine's state at the start of that part."""

    def compute_exit_states(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            exit_states = [
                reduce(machine.step, row["role"], state) for state in machine.states
            ]
            yield row["conv_id"], row["part"], exit_states

    def propagate_states(rows: Iterator[dict]) -> Iterator[tuple]:
        state = START
        for row in rows:
            yield row["conv_id"], row["part"], state
            state = row["exits"][machine.states.index(state)]

    roles = parts.select("conv_id", "part", "turns.role")
    key_schema = "conv_id bigint, part bigint"
    summaries = scan_presorted(
        roles, "conv_id", compute_exit_states, f"{key_schema}, exits array<string>"
    )
    return scan_in_order(
        summaries, "conv_id", ["part"], propagate_states, f"{key_schema}, state string"
    )


def _render_parts(parts: DataFrame, machine: ChatStateMachine) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_FORMATTED_SCHEMA))

    def format_part(conv_id: int, part: int, state: str, turns: list[dict]) -> tuple:
        segments, fault = [], None
        for turn in turns:
            segments += machine.emit(state, turn["role"], turn["text"])
            prev_state = state
            state = machine.step(state, turn["role"])
            if state == REJECTED and prev_state != REJECTED:
                fault = f"turn {turn['turn']}: {turn['role']!r} may not speak in state {prev_state!r}"
        return conv_id, part, segments, state, fault

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield rows_to_batch(
                [format_part(**row) for row in batch.to_pylist()], schema
            )

    return parts.mapInArrow(format_batches, _FORMATTED_SCHEMA)
