"""Render conversations with a chat template and validate the result with a round-trip parse.

Each turn is first rendered unescaped and parsed back. If the parsed turn differs from the source,
because the text contains a control string or looks like an escape sequence, stricter escaping is
applied until it round-trips. Only built-in Spark expressions are used.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landweave.llm.frames import text_column
from landweave.operators.skew import broadcast_if_small, join_lookup
from landweave.sources.scratch import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(opening, escaped text, closing, newline)*`` and a marker pair per role.

    Turns with an unknown role use the ``other`` markers and start with a line containing the role name.
    ``reserved`` lists additional control strings that must not appear inside a text. A control string is
    escaped by writing its first character as a numeric reference, such as ``&#60;`` for ``<``.
    """

    markers: Mapping[str, tuple[str, str]]
    other: tuple[str, str]
    reserved: tuple[str, ...] = ()

    def __post_init__(self):
        if any(
            not control or control[0] in "&#;0123456789\n"
            for control in self.controls()
        ):
            raise ValueError(
                "A control string must not be empty or begin with a character that escapes are made of"
            )
        if len({*self.markers.values(), self.other}) <= len(self.markers):
            raise ValueError("Each role needs markers of its own")

    def controls(self) -> list[str]:
        """Return all control strings, longest first."""
        control_strings = {*chain(*self.markers.values()), *self.other, *self.reserved}
        return sorted(control_strings, key=lambda control: (-len(control), control))

    def opening(self, role: Column) -> Column:
        """Return the turn prefix for a role."""
        fallback = F.concat(
            F.lit(self.other[0]),
            _escape(role, ["&", "\n", *self._leads()]),
            F.lit("\n"),
        )
        return F.coalesce(
            *(F.when(role == name, pair[0]) for name, pair in self.markers.items()),
            fallback,
        )

    def closing(self, role: Column) -> Column:
        """Return the turn suffix for a role."""
        role_cases = (
            F.when(role == name, pair[1] + "\n") for name, pair in self.markers.items()
        )
        return F.coalesce(*role_cases, F.lit(self.other[1] + "\n"))

    def escapes(self, text: Column) -> list[Column]:
        """Return candidate encodings, from no escaping to escaping every character that can start a control string."""
        return [
            text,
            _escape(text, self.controls()),
            _escape(text, ["&", *self._leads()]),
        ]

    def unescape(self, text: Column) -> Column:
        """Decode escape sequences to recover the original text."""
        for character in [*self._leads(), "\n", "&"]:
            text = F.replace(text, F.lit(_char_reference(character)), F.lit(character))
        return text

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into an array of (role, text) turns, or return null if it is malformed."""
        pattern = "|".join(map(re.escape, self.controls()))
        delimiters = F.regexp_extract_all(rendered, F.lit(pattern), 0)
        segments = F.split(rendered, pattern)

        def parse_tokens(tokens: Column) -> Column:
            pairs = F.slice(
                tokens["marks"], 1, F.shiftright(F.size(tokens["marks"]), 1)
            )
            turns = F.transform(
                pairs,
                lambda _, index: self._read_turn(
                    tokens["marks"], tokens["gaps"], 2 * index
                ),
            )
            is_balanced = (F.size(tokens["marks"]) % 2 == 0) & (tokens["gaps"][0] == "")
            return _evaluate_once(
                turns,
                lambda parsed: F.when(
                    is_balanced & F.forall(parsed, F.isnotnull), parsed
                ),
            )

        return _evaluate_once(
            F.struct(delimiters.alias("marks"), segments.alias("gaps")), parse_tokens
        )

    def _read_turn(self, delimiters: Column, segments: Column, idx: Column) -> Column:
        def match_turn(pair: tuple[str, str], role: Column, text: Column) -> Column:
            is_enclosed = (
                (delimiters[idx] == pair[0])
                & (delimiters[idx + 1] == pair[1])
                & (segments[idx + 2] == "\n")
            )
            return F.when(
                is_enclosed & text.isNotNull(), _turn_struct(role, self.unescape(text))
            )

        body = segments[idx + 1]
        role_name, content = (F.get(F.split(body, "\n", 2), part) for part in (0, 1))
        role_cases = (
            match_turn(pair, F.lit(role), body) for role, pair in self.markers.items()
        )
        return F.coalesce(
            *role_cases, match_turn(self.other, self.unescape(role_name), content)
        )

    def _leads(self) -> list[str]:
        return sorted({control[0] for control in self.controls()})


INSTRUCTION_TEMPLATE = ChatTemplate(
    {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    other=("[TURN]", "[/TURN]"),
)
CHATML_TEMPLATE = ChatTemplate(
    {
        role: (f"<|im_start|>{role}\n", "<|im_end|>")
        for role in ("system", "user", "assistant")
    },
    other=("<|im_start|>", "<|im_end|>"),
    reserved=("<|endoftext|>",),
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    loss_role: str = "assistant",
    part_turns: int = 256,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) as conv_id, part, n_parts, text, loss_spans and n_escaped.

    Conversations are split into parts, numbered from 0, so none has to fit in a single task. Each output row is
    one part, with at most ``part_turns`` turns and, unless it is a single turn, at most ``part_bytes`` of source
    text. Concatenating the parts gives the full conversation. ``loss_spans`` holds the start and end offsets, in
    code points, of each ``loss_role`` text. ``n_escaped`` counts the texts that needed escaping. The job fails if
    a row does not parse back into its turns.

    Turns are ordered by number (nulls last), then by role and text, and duplicate rows are kept. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """
    if part_turns < 1 or part_bytes < 1:
        raise ValueError("A part needs room for at least one turn and one byte")
    df = turns.select(
        "conv_id",
        "turn",
        text_column("role").alias("role"),
        text_column().alias("text"),
    )
    df = _split_into_parts(df, part_turns, part_bytes)

    role = F.col("role")
    source = _turn_struct(F.col("role"), F.col("text"))
    df = df.withColumns(
        {"opening": template.opening(role), "closing": template.closing(role)}
    )
    *bodies, fully_escaped = template.escapes(F.col("text"))
    cases = (
        F.when(
            template.parse(F.concat("opening", body, "closing")) == F.array(source),
            body,
        )
        for body in bodies
    )
    df = df.withColumn("body", F.coalesce(*cases, fully_escaped))

    part_window = Window.partitionBy("conv_id", "part").orderBy(*_turn_order())
    cumulative_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rendered = F.concat("opening", "body", "closing")
    df = df.withColumn(
        "end", F.sum(F.length(rendered)).over(cumulative_window) - F.length("closing")
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    entry = F.struct(
        span.alias("span"), rendered.alias("rendered"), source.alias("source")
    )
    parts = df.groupBy("conv_id", "part").agg(
        F.max("n_parts").alias("n_parts"),
        F.sort_array(F.collect_list(entry)).alias("turns"),
        F.count_if(F.col("body") != F.col("text")).alias("n_escaped"),
    )

    parse_error = F.raise_error(
        F.format_string("Conversation %s does not parse back into its turns", "conv_id")
    )
    text = _evaluate_once(
        F.array_join("turns.rendered", ""),
        lambda part_text: F.when(
            template.parse(part_text) == F.col("turns.source"), part_text
        ).otherwise(parse_error),
    )
    loss_spans = F.filter("turns", lambda turn: turn["source"]["role"] == loss_role)[
        "span"
    ]
    return parts.select(
        "conv_id",
        "part",
        "n_parts",
        text.alias("text"),
        loss_spans.alias("loss_spans"),
        "n_escaped",
    )


def extract_loss_text(template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Unescape and concatenate the text of all loss spans in a ``format_chats`` row, with no separator."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            F.col("text").substr(span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform("loss_spans", extract_span), "")


def _split_into_parts(df: DataFrame, part_turns: int, part_bytes: int) -> DataFrame:
    """Add ``part`` and ``n_parts`` and co-locate each part's turns. Only multi-part conversations are sorted."""
    capped_turns = f"least({part_turns}, greatest(1, {part_bytes} div greatest(1, max(octet_length(text)))))"
    per_part = F.expr(
        f"if(sum(octet_length(text)) > {part_bytes}, {capped_turns}, {part_turns})"
    )
    sizes = df.groupBy("conv_id").agg(
        per_part.alias("per_part"), F.ceil(F.count("*") / per_part).alias("n_parts")
    )
    long_convs = materialize(sizes.where("n_parts > 1"))
    n_long_convs = long_convs.count()
    single_part_cols = {"part": F.expr("0L"), "n_parts": F.expr("1L")}
    if not n_long_convs:
        # Spark drops constants from later grouping keys, so also partitioning by part would add a second shuffle.
        return df.repartition("conv_id").withColumns(single_part_cols)
    long_convs = broadcast_if_small(long_convs, n_long_convs)
    unsplit_df = join_lookup(
        df, long_convs, ["conv_id"], "left_anti", nulls_match=True
    ).withColumns(single_part_cols)
    ranked_df = _add_turn_ranks(
        join_lookup(df, long_convs, ["conv_id"], "inner", nulls_match=True)
    )
    split_df = ranked_df.withColumn("part", F.expr("rank div per_part")).select(
        unsplit_df.columns
    )
    return unsplit_df.union(split_df).repartition("conv_id", "part")


def _add_turn_ranks(df: DataFrame) -> DataFrame:
    """Add each turn's 0-based ``rank`` in its conversation. A sort tiebreaker spreads duplicate rows across tasks."""
    with_tiebreaker = materialize(
        df.withColumn("copy", F.monotonically_increasing_id())
    )
    ordered = with_tiebreaker.orderBy("conv_id", *_turn_order(), "copy")
    indexed = materialize(
        ordered.withColumns(
            {"range": F.spark_partition_id(), "at": F.monotonically_increasing_id()}
        )
    )
    ranges = indexed.groupBy("conv_id", "range").agg(
        F.min("at").alias("first"), F.count("*").alias("size")
    )
    n_preceding = F.sum("size").over(
        Window.partitionBy("conv_id").orderBy("range")
    ) - F.col("size")
    offsets = materialize(
        ranges.select("conv_id", "range", (n_preceding - F.col("first")).alias("shift"))
    )
    offsets = broadcast_if_small(offsets, offsets.count())
    with_offsets = join_lookup(
        indexed, offsets, ["conv_id", "range"], "inner", nulls_match=True
    )
    return with_offsets.select(*df.columns, F.expr("at + shift AS rank"))


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("text")]


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _escape(text: Column, strings: Iterable[str]) -> Column:
    return reduce(
        lambda acc, old: F.replace(
            acc, F.lit(old), F.lit(_char_reference(old[0]) + old[1:])
        ),
        strings,
        text,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is referenced repeatedly or in a loop."""
    return F.transform(F.array(value), func)[0]
