"""Convert chat event logs to training text with a loss mask, using only built-in expressions.

A log has the composite message key `conv_id`, `turn` and `message_id`, plus the columns `seq`,
`kind`, `role` and `text`. The event kinds are:

- ``message``, ``edit`` and ``regenerate``: reset the message to this text;
- ``delta``: append this text, as in a streamed reply;
- ``delete``: remove the message until a later event resets its text.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    floor,
    lit,
    monotonically_increasing_id,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from wayfold.operators.joins import skew_join
from wayfold.workspace import materialize, materialize_and_count

TURNS_PER_PART = 256

_RESET_EVENT_KINDS = ("message", "edit", "regenerate", "delete")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `before_role`, role, `after_role`, text, `end_of_turn`.

    Within roles and texts, the first character of each control string is escaped as a numeric
    character reference, so content cannot open or close a turn. Control strings must not overlap
    each other or contain ``&``, ``#``, ``;`` or digits.
    """

    begin: str = "<s>"
    before_role: str = "[INST]"
    after_role: str = "[/INST]"
    end_of_turn: str = "</s>"
    trained_role: str = "assistant"

    def escape(self, text: Column) -> Column:
        return _replace_all(text, self._escapes())

    def unescape(self, text: Column) -> Column:
        return _replace_all(
            text, [(new, old) for old, new in reversed(self._escapes())]
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into the original `role` and `text` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role, rest = (
                substring_index(turn, self.after_role, side) for side in (1, -1)
            )
            text = substring_index(rest, self.end_of_turn, 1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        segments = split(formatted, rf"\Q{self.before_role}\E")
        return transform(F.filter(segments, lambda _, index: index > 0), parse_turn)

    def read_loss(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the unescaped text of each loss span."""
        return transform(
            loss_spans,
            lambda span: self.unescape(
                substr(formatted, span["start"] + 1, span["length"])
            ),
        )

    def _escapes(self) -> list[tuple[str, str]]:
        controls = (
            "&#",
            self.begin,
            self.before_role,
            self.after_role,
            self.end_of_turn,
        )
        return [
            (control, f"&#{ord(control[0])};{control[1:]}")
            for control in controls
            if control
        ]


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed conversations (`conv_id`, `turn`, `role`, `text`) to an event log.

    Every row becomes a message, including duplicates.
    """
    return turns.select(
        "conv_id",
        "turn",
        monotonically_increasing_id().alias("message_id"),
        lit(0).alias("seq"),
        lit("message").alias("kind"),
        "role",
        "text",
    )


def replay_events(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART, long_history: int = 1000
) -> DataFrame:
    """Replay a log into final messages: `conv_id`, `part`, `turn`, `first_seq`, `role`, `text`.

    The log is partitioned by conversation, and each message's events are applied in `seq` order.
    Conversations are split into parts of `turns_per_part` turn numbers to distribute very long
    ones across tasks. For messages with more than `long_history` events, superseded events are
    dropped before the shuffle, which does not affect the result.

    Events are deduplicated, and unknown or null kinds are ignored. A null `seq` sorts first. For
    equal `seq`, resets sort before deltas, and remaining ties are broken by kind and text. The
    earliest non-null role is used. Null texts and roles become empty strings, while the three key
    columns use null-safe equality. Other columns are ignored.
    """
    log = events.filter(col("kind").isin("delta", *_RESET_EVENT_KINDS)).select(
        struct("conv_id", "turn", "message_id").alias("message"),
        coalesce(col("seq").cast("bigint"), lit(-(2**63))).alias("seq"),
        (col("kind") == "delta").alias("appends"),
        "kind",
        "role",
        coalesce("text", lit("")).alias("text"),
    )
    first_role = F.min(when(col("role").isNotNull(), struct("seq", "role")))["role"]
    histories = (
        _compact_long_histories(log, long_history)
        .select("*", "message.*")
        .withColumn("part", _part_index(turns_per_part))
        .repartition("conv_id", "part")
        .groupBy("conv_id", "part", "turn", "message_id")
        .agg(
            F.min("seq").alias("first_seq"),
            coalesce(first_role, lit("")).alias("role"),
            sort_array(collect_set(struct("seq", "appends", "kind", "text"))).alias(
                "log"
            ),
        )
    )
    # A reset replaces the text and a delta appends to it, so the replay only needs the last
    # reset and the deltas that follow it.
    last_reset = try_element_at(
        F.filter("log", lambda event: ~event["appends"]), lit(-1)
    )
    start_seq = coalesce("start.seq", "first_seq")
    deltas = F.filter(
        "log", lambda event: event["appends"] & (event["seq"] >= start_seq)
    )
    return (
        histories.withColumn("start", last_reset)
        .filter(~col("start.kind").eqNullSafe("delete"))
        .withColumn("text", concat_ws("", "start.text", deltas["text"]))
        .select("conv_id", "part", "turn", "first_seq", "role", "text")
    )


def _part_index(turns_per_part: int) -> Column:
    return coalesce(floor(col("turn") / turns_per_part), lit(2**63 - 1))


def _compact_long_histories(log: DataFrame, long_history: int) -> DataFrame:
    """Compact long histories to the events that determine the final text, ordering and role."""
    seq = col("seq")
    stats = log.groupBy("message").agg(
        F.count("*").alias("events"),
        F.max(when(~col("appends"), seq)).alias("restart"),
        array(F.min(seq), F.min(when(col("role").isNotNull(), seq))).alias("openings"),
    )
    hot_keys, count = materialize_and_count(
        stats.filter(col("events") > long_history).dropna()
    )
    if not count:
        return log
    is_required = (seq >= coalesce("restart", seq)) | array_contains("openings", seq)
    return (
        skew_join(log, hot_keys, "message", "left")
        .filter(is_required)
        .select(*log.columns)
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the output of `replay_events` as `conv_id`, `part`, `formatted`, `loss_spans`.

    Messages are ordered by `turn` (nulls last), then by first event, role and text. Each row holds
    one part of a conversation, which bounds its size; `part` gives the row order. `loss_spans`
    holds the `start` and `length`, in code points, of each text from the trained role.
    """
    role = template.escape(col("role"))
    text = template.escape(col("text"))
    turns = replay_events(events, turns_per_part).select(
        "*",
        (col("role") == template.trained_role).alias("trained"),
        concat(lit(template.before_role), role, lit(template.after_role)).alias(
            "header"
        ),
        text.alias("body"),
    )
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", "first_seq", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered = concat("header", "body", lit(template.end_of_turn))
    length = F.length("body").alias("length")
    start = (col("end") - len(template.end_of_turn) - length).cast("int").alias("start")
    sorted_turns = sort_array(collect_list(struct("end", rendered.alias("rendered"))))
    spans = sort_array(collect_list(when(col("trained"), struct(start, length))))
    return (
        turns.withColumn(
            "end", len(template.begin) + F.sum(F.length(rendered)).over(running_window)
        )
        .groupBy("conv_id", "part")
        .agg(
            concat_ws("", lit(template.begin), sorted_turns["rendered"]).alias(
                "formatted"
            ),
            spans.alias("loss_spans"),
        )
    )


def assemble_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per `conv_id`, with its `format_conversations` rows collected into `parts`.

    Only conversations with turns outside part 0 are shuffled a second time. Each conversation must
    fit in one row, so use `format_conversations` when conversation length is unbounded.
    """
    overflow_ids = events.filter(_part_index(turns_per_part) != 0).select(
        col("conv_id").alias("id")
    )
    multi_part_ids = materialize(overflow_ids.distinct())
    condition = events["conv_id"].eqNullSafe(multi_part_ids["id"])
    single_part, multi_part = (
        format_conversations(
            events.join(multi_part_ids, condition, how), template, turns_per_part
        )
        for how in ("left_anti", "left_semi")
    )
    part = struct("part", "formatted", "loss_spans")
    grouped = multi_part.groupBy("conv_id").agg(
        sort_array(collect_list(part)).alias("parts")
    )
    return single_part.select("conv_id", array(part).alias("parts")).union(grouped)


def _replace_all(text: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text)
