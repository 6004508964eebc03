"""Convert chat event logs to training text using only native DataFrame functions.

``resolve_latest_messages`` replays the event log to get the final messages.
``render_conversations`` applies a chat template to them and marks the spans used for training loss.

Data is partitioned by conversation and *part*, a range of ``TURNS_PER_PART`` turn numbers. Most
conversations fit in one part, while very long ones are spread across the cluster to avoid skew.
Replay and rendering share this single shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    first,
    floor,
    get,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

TURNS_PER_PART = 256

# Event kinds. A delta appends to the message text, a delete removes the message, and all other
# kinds overwrite the text.
MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

_LAST_PART = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that delimit each role's turns, with a fallback that includes the role name.

    Escaping doubles each backslash and inserts one after the first character of each control
    string. This stops a message from ending its turn or injecting another, and is lossless.
    """

    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYSTEM]", "[/SYSTEM]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "<s>", "</s>"),
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self.controls()
        reserved = {control[:1] for control in controls} | {"\\"}
        for control in controls:
            is_prefix = any(
                other != control and other.startswith(control) for other in controls
            )
            if (
                len(control) < 2
                or control[0] == "\\"
                or reserved & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"The control string {control!r} cannot be told apart safely."
                )
        openings = [self.other_role[0], *(opening for _, opening, _ in self.roles)]
        if len({*openings, self.other_role[1]} - set(self._closings())) <= len(
            openings
        ):
            raise ValueError("Every role needs an opening string of its own.")

    def controls(self) -> list[str]:
        """Return the distinct control strings in sorted order."""
        return sorted(
            {*self.other_role, *(tag for _, *tags in self.roles for tag in tags)}
        )

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        patterns = (
            f"{re.escape(tag[0])}(?={re.escape(tag[1:])})" for tag in self.controls()
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def frame(self, role: Column) -> tuple[Column, Column]:
        """Return the prefix and suffix that wrap a turn with the given role."""
        role_tag, text_tag, end_tag = map(lit, self.other_role)
        prefix = concat(role_tag, self.escape(role), text_tag)
        suffix = end_tag
        for name, opening, closing in self.roles:
            prefix = when(role == name, opening).otherwise(prefix)
            suffix = when(role == name, closing).otherwise(suffix)
        return prefix, suffix

    def parse(self, rendered: Column | str) -> Column:
        """Parse rendered text into an array of turns, each a struct of ``role`` and ``text``."""
        role_tag, text_tag, _ = self.other_role

        def build_turn(role: Column, text: Column) -> Column:
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        def parse_turn(segment: Column) -> Column:
            fields = split(
                substr(segment, lit(len(role_tag) + 1)), re.escape(text_tag), 2
            )
            parsed = build_turn(self.unescape(get(fields, 0)), get(fields, 1))
            for name, opening, _ in self.roles:
                role_turn = build_turn(
                    lit(name), substr(segment, lit(len(opening) + 1))
                )
                parsed = when(segment.startswith(opening), role_turn).otherwise(parsed)
            return parsed

        segments = split(rendered, "|".join(map(re.escape, self._closings())))
        return transform(array_remove(segments, ""), parse_turn)

    def loss_text(self, rendered: Column, loss_spans: Column | str) -> Column:
        """Concatenate the unescaped text of all loss spans, with no separator."""
        texts = transform(
            loss_spans,
            lambda span: self.unescape(substr(rendered, span.start + 1, span.length)),
        )
        return array_join(texts, "")

    def _closings(self) -> list[str]:
        return [self.other_role[2], *(closing for _, _, closing in self.roles)]


DEFAULT_TEMPLATE = ChatTemplate()


def resolve_latest_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the final ``role`` and ``text`` per ``conv_id``, ``part``, ``turn`` and ``message_id``.

    Each event identifies its message by ``conv_id``, ``turn`` and ``message_id``, and has a ``seq``,
    ``kind``, ``role`` and ``text``. Events are applied in ``seq`` order, nulls first. On ties, deltas
    sort last, then events sort by kind and text. Redelivered events are deduplicated, and events
    with an unknown or null kind are ignored. The latest non-null role is used.

    Null texts and missing roles become empty strings. Null keys are grouped like any other value,
    and null turns go in the last part. Other columns are ignored, and an empty log yields no rows.
    """
    keys = ["conv_id", "part", "turn", "message_id"]
    part = _part_index(turns_per_part)
    event = struct(
        "seq",
        (col("kind") == DELTA).alias("appends"),
        "kind",
        coalesce("text", lit("")).alias("text"),
    )
    newest_first = Window.partitionBy(*keys).orderBy(desc("event"), desc("role"))
    later_events = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    all_events = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        events.filter(col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE))
        .select("conv_id", part, "turn", "message_id", "role", event.alias("event"))
        .repartition("conv_id", "part")
        .select(
            *keys,
            "event",
            coalesce(first("role", ignorenulls=True).over(all_events), lit("")).alias(
                "role"
            ),
            count_if(~col("event.appends")).over(later_events).alias("n_later_resets"),
        )
        # Drop superseded events before aggregating, so group size is bounded by the final text.
        .filter(col("n_later_resets") == 0)
        .groupBy(*keys, "role")
        .agg(sort_array(collect_set("event")).alias("events"))
        .filter(col("events")[0]["kind"] != DELETE)
        .select(*keys, "role", array_join("events.text", "").alias("text"))
    )


def render_conversations(
    messages: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Render resolved messages into one row per ``conv_id`` and ``part``.

    Each row has ``n_turns``, ``text`` and ``loss_spans``. Concatenating the parts in ascending order
    gives the full conversation. Messages are ordered by turn, with ties broken by role and text.
    Each span has a zero-based ``start`` and a ``length`` in code points, and covers the escaped text
    of one turn whose role is in the template's ``loss_roles``.
    """
    prefix, suffix = template.frame(col("role"))
    formatted = messages.withColumns(
        {"before": prefix, "body": template.escape(col("text")), "after": suffix}
    ).withColumn("piece", concat("before", "body", "after"))
    preceding_turns = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct(
        (col("position") + length("before")).alias("start"),
        length("body").cast("long").alias("length"),
    )
    loss_span = when(col("role").isin(*template.loss_roles), span).alias("loss_span")
    return (
        formatted.withColumn(
            "position", coalesce(F.sum(length("piece")).over(preceding_turns), lit(0))
        )
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_list(struct("position", "piece", loss_span))).alias(
                "turns"
            )
        )
        .select(
            "conv_id",
            "part",
            size("turns").cast("long").alias("n_turns"),
            array_join("turns.piece", "").alias("text"),
            array_compact("turns.loss_span").alias("loss_spans"),
        )
    )


def flag_complete_conversations(
    rendered: DataFrame, events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Add or replace ``is_whole``, which is true if a part is known to be a complete conversation.

    Complete parts can be used as is, so only the rest need a second shuffle for reassembly. Only
    ``conv_id`` and ``turn`` are read from ``events``, and the rendered text is not reshuffled. The
    flag is false if ``conv_id`` is null or the log has other parts, even if they were all deleted.
    """
    parts = events.select("conv_id", _part_index(turns_per_part)).distinct()
    multipart = parts.groupBy("conv_id").count().filter(col("count") > 1)
    flags = parts.join(multipart, "conv_id", "left_semi").withColumn(
        "is_whole", lit(False)
    )
    return (
        rendered.drop("is_whole")
        .join(flags.hint("shuffle_hash"), ["conv_id", "part"], "left")
        .withColumn("is_whole", coalesce("is_whole", col("conv_id").isNotNull()))
    )


def _part_index(turns_per_part: int) -> Column:
    return coalesce(floor(col("turn") / turns_per_part), lit(_LAST_PART)).alias("part")
