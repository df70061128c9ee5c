"""Format conversations as training text that is verified to parse back into the same turns.

A message containing the template's markers could close its own turn and inject one for another
role. To prevent this, each turn is rendered, parsed and compared with its input. If the round trip
fails, the turn is rendered again with stricter escaping. Text that needs no escaping is unchanged.

The grammar, with the default markers::

    conversation = turn*
    turn         = "<<SYS>>" text "<</SYS>>" | "[INST]" text "[/INST]" | "<s>" text "</s>"
                 | "[ROLE]" text "[SAYS]" text "[/ROLE]"
    text         = any characters without a marker; "&#60;", "&#91;" and "&#38;" mean < [ &

Everything is implemented with Spark SQL expressions; no Python runs on the executors.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.operators.frames import broadcast_if_small, add_pushdown_barrier
from ebbtide.session import checkpoint

TURNS_PER_PART = 1024

_ESCAPE_CHAR = "&"


@dataclass(frozen=True)
class ChatTemplate:
    """The opening and closing markers for each role, and the role included in the training loss.

    ``other`` holds the markers for unlisted roles: before the role name, between the name and the
    text, and after the text.
    """

    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "<<SYS>>", "<</SYS>>"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "<s>", "</s>"),
    )
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    learned_role: str = "assistant"

    def __post_init__(self):
        if any(not marker or marker[0] in "&#;0123456789" for marker in self._markers):
            raise ValueError(
                "a marker must not be empty or begin with a part of an escape"
            )
        openings = sorted([self.other[0], *(opening for _, opening, _ in self.roles)])
        if any(
            current.startswith(previous)
            for previous, current in zip(openings, openings[1:])
        ):
            raise ValueError("no opening marker may be the beginning of another")

    def render(self, role: Column, text: Column) -> Column:
        """Render a turn as a struct of ``opening``, ``body`` and ``closing``, escaping as needed.

        Fails the job if the turn does not round-trip at any escaping level.
        """
        expected = F.array(F.struct(role.alias("role"), text.alias("text")))

        def try_render(escape_fn) -> Column:
            opening = F.concat(
                F.lit(self.other[0]), escape_fn(role), F.lit(self.other[1])
            )
            closing = F.lit(self.other[2])
            for name, role_opening, role_closing in self.roles:
                opening = F.when(role == name, role_opening).otherwise(opening)
                closing = F.when(role == name, role_closing).otherwise(closing)
            body = escape_fn(text).alias("body")
            turn = F.struct(opening.alias("opening"), body, closing.alias("closing"))
            valid_turns = F.filter(
                F.array(turn), lambda x: self.parse(_render_turn(x)) == expected
            )
            return F.get(valid_turns, 0)

        escape_fns = (lambda x: x, self._escape_conflicts, self._escape_all)
        error = F.raise_error("the template cannot represent a turn")
        return F.coalesce(*map(try_render, escape_fns), error)

    def parse(self, formatted: Column) -> Column:
        """Parse text into an array of (``role``, ``text``) structs, or null if it is malformed."""
        first_chars = re.escape("".join(self._initials))
        text_pattern = f"(?:[^{first_chars}]++|(?!{self._any_marker})[{first_chars}])*+"
        role_markers = [markers for _, *markers in self.roles] + [self.other]
        pattern = "|".join(
            text_pattern.join(map(re.escape, markers)) for markers in role_markers
        )
        full_matches = F.filter(
            F.array(F.regexp_extract_all(formatted, F.lit(pattern), F.lit(0))),
            lambda turns: F.array_join(turns, "") == formatted,
        )
        return F.transform(F.get(full_matches, 0), lambda turn: self._read_turn(turn))

    def unescape(self, text: Column) -> Column:
        """Replace escape sequences with their original characters."""
        for character in (*self._initials, _ESCAPE_CHAR):
            text = F.replace(text, F.lit(_to_char_entity(character)), F.lit(character))
        return text

    @property
    def _markers(self) -> list[str]:
        return [
            *self.other,
            *(marker for _, *markers in self.roles for marker in markers),
        ]

    @property
    def _initials(self) -> list[str]:
        return sorted({marker[0] for marker in self._markers})

    @property
    def _any_marker(self) -> str:
        return "|".join(map(re.escape, self._markers))

    def _escape_conflicts(self, text: Column) -> Column:
        """Escape the first character of each marker or literal escape sequence in the text."""
        entities = "|".join(
            _to_char_entity(character) for character in (_ESCAPE_CHAR, *self._initials)
        )
        text = F.regexp_replace(
            text, f"(?={entities}){_ESCAPE_CHAR}", _to_char_entity(_ESCAPE_CHAR)
        )
        for first_char in self._initials:
            pattern = f"(?={self._any_marker}){re.escape(first_char)}"
            text = F.regexp_replace(text, pattern, _to_char_entity(first_char))
        return text

    def _escape_all(self, text: Column) -> Column:
        """Escape every character that can start a marker or an escape sequence."""
        for character in (_ESCAPE_CHAR, *self._initials):
            text = F.replace(text, F.lit(character), F.lit(_to_char_entity(character)))
        return text

    def _read_turn(self, turn: Column) -> Column:
        def strip_markers(opening: str, closing: str) -> Column:
            return F.substring(
                turn, len(opening) + 1, F.length(turn) - len(opening + closing)
            )

        def build_turn(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        prefix, separator, suffix = self.other
        role_and_text = F.split(strip_markers(prefix, suffix), re.escape(separator), 2)
        result = build_turn(
            self.unescape(F.get(role_and_text, 0)), F.get(role_and_text, 1)
        )
        for name, opening, closing in self.roles:
            role_turn = build_turn(F.lit(name), strip_markers(opening, closing))
            result = F.when(turn.startswith(opening), role_turn).otherwise(result)
        return result


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Aggregate one row per turn into ``conv_id``, ``part``, ``text`` and ``loss_mask``.

    Each part covers ``turns_per_part`` turn numbers, which spreads very long conversations across
    rows and tasks; nearly all conversations fit in part 0. The mask lists the zero-based ``start``
    and the ``length``, in characters, of each message from ``template.learned_role``.

    Turns are ordered by ``turn`` (nulls first), then by role and text. Duplicate rows are kept. A
    null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces an empty result.
    """
    role, text = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))) for name in ("role", "text")
    )
    part = F.call_function("div", F.greatest("turn", F.lit(0)), F.lit(turns_per_part))
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    rendered_df = add_pushdown_barrier(
        turns_df.select(
            "conv_id",
            part.alias("part"),
            "turn",
            role.alias("role"),
            text.alias("text"),
        )
        .repartition("conv_id", "part")
        .withColumn("rendered", template.render(F.col("role"), F.col("text"))),
        ["rendered"],
    )
    turn_text = _render_turn(F.col("rendered"))
    length = F.length("rendered.body").cast("long")
    start = (
        F.sum(F.length(turn_text)).over(running_window)
        - F.length("rendered.closing")
        - length
    )
    span = F.when(
        F.col("role") == template.learned_role,
        F.struct("start", length.alias("length")),
    )
    return (
        rendered_df.withColumn("start", start)
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(_collect_sorted("start", turn_text), "").alias("text"),
            F.sort_array(F.collect_list(span)).alias("loss_mask"),
        )
    )


def extract_loss_spans(
    text: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of each span in the loss mask."""
    return F.transform(
        loss_mask,
        lambda span: template.unescape(text.substr(span["start"] + 1, span["length"])),
    )


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted parts into ``conv_id``, ``turns``, ``learned`` (loss spans) and ``n_chars``.

    Returns one row per conversation. Only multi-part conversations are shuffled.
    """
    parts_df = formatted_df.select(
        "conv_id",
        "part",
        template.parse(F.col("text")).alias("turns"),
        extract_loss_spans(F.col("text"), F.col("loss_mask"), template).alias(
            "learned"
        ),
        F.length("text").cast("long").alias("n_chars"),
    )
    multipart_ids_df = broadcast_if_small(
        checkpoint(
            formatted_df.filter("part > 0").selectExpr("conv_id AS long_id").distinct()
        )
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    merged_df = (
        parts_df.join(multipart_ids_df, join_condition, "left_semi")
        .groupBy("conv_id")
        .agg(
            F.flatten(_collect_sorted("part", F.col("turns"))).alias("turns"),
            F.flatten(_collect_sorted("part", F.col("learned"))).alias("learned"),
            F.sum("n_chars").alias("n_chars"),
        )
    )
    return (
        parts_df.join(multipart_ids_df, join_condition, "left_anti")
        .drop("part")
        .unionByName(merged_df)
    )


def _to_char_entity(character: str) -> str:
    return f"&#{ord(character)};"


def _render_turn(turn: Column) -> Column:
    return F.concat(turn["opening"], turn["body"], turn["closing"])


def _collect_sorted(sort_key: str, value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct(sort_key, value.alias("value"))))[
        "value"
    ]
