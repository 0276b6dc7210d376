"""Convert canonical turns to and from training text with a loss mask, in pure DataFrame code."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    concat,
    ifnull,
    lit,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from postgrove.llm.chat_layouts import make_turn


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, ``separator``, text and ``end``.

    Control strings (those markers and the ``reserved`` strings) inside a role or text are escaped
    with a backslash after their first character. Strings that already look escaped get another
    backslash, so escaping is lossless. All other text, including backslashes, is unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self._controls
        suffix_chars = set().union(*(control[1:] for control in controls))
        if any(len(c) < 2 or c[0] in suffix_chars or "\\" in c for c in controls):
            raise ValueError(
                "control strings need two characters, no backslash,"
                " and first characters that occur nowhere else in them"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.separator, self.end, *self.reserved)

    def _openings(self) -> str:
        """Build a regex matching the first character of any control string, escaped or not."""
        return (
            "("
            + "|".join(rf"\Q{c[0]}\E(?=\\*+\Q{c[1:]}\E)" for c in self._controls)
            + ")"
        )

    def _replaced(
        self, text: Column, suffix: str, pattern: str, replacement: str
    ) -> Column:
        """Apply the regex only to text containing a control string's first character + ``suffix``.

        This byte-level prefilter is much cheaper than the regex and rules out most rows.
        """
        prefixes = sorted({control[0] + suffix for control in self._controls})
        may_match = reduce(or_, map(text.contains, prefixes))
        return when(may_match, regexp_replace(text, pattern, replacement)).otherwise(
            text
        )

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        return self._replaced(text, "", self._openings(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``, restoring the original text."""
        return self._replaced(text, "\\", self._openings() + r"\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into canonical turns."""

        def parse_turn(formatted_turn: Column) -> Column:
            content = substring_index(formatted_turn, self.start, -1)
            role, text = (
                substring_index(content, self.separator, side) for side in (1, -1)
            )
            return make_turn(self.unescape(role), self.unescape(text))

        return transform(
            array_remove(split(formatted, rf"\Q{self.end}\E"), ""), parse_turn
        )

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""
        texts = transform(
            loss_spans, lambda s: formatted.substr(s["start"] + 1, s["length"])
        )
        return array_join(transform(texts, self.unescape), "")


def format_chats(
    chats: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_column: str = "turns",
) -> DataFrame:
    """Add each row's ``formatted`` turns and the ``loss_spans`` covering text of trained roles.

    Each span has a zero-based ``start`` and a ``length`` in code points, and excludes markers. A
    null role or text is treated as an empty string. An empty turns array produces empty text, and a
    null array produces nulls. No truncation or shuffle occurs. Duplicate rows are preserved, and
    output columns overwrite input columns of the same name. Empty input produces empty output.
    """

    def render_turn(turn: Column) -> Column:
        role, text = (ifnull(turn[name], lit("")) for name in ("role", "text"))
        header = concat(
            lit(template.start), template.escape(role), lit(template.separator)
        )
        is_trained = role.isin(*template.trained_roles).alias("is_trained")
        return struct(
            header.alias("head"), template.escape(text).alias("body"), is_trained
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["position"] + F.length(turn["head"])
        length = F.length(turn["body"])
        span = struct(start.alias("start"), length.alias("length"))
        spans = when(turn["is_trained"], array_append(acc["spans"], span))
        position = start + length + len(template.end)
        return struct(
            position.alias("position"), spans.otherwise(acc["spans"]).alias("spans")
        )

    initial_state = struct(lit(0), array()).cast(
        "struct<position:int,spans:array<struct<start:int,length:int>>>"
    )
    formatted_turns = transform(
        "rendered", lambda t: concat(t["head"], t["body"], lit(template.end))
    )
    base_df = chats.drop("formatted", "loss_spans")
    rendered = base_df.select(struct("*"), transform(turns_column, render_turn)).toDF(
        "row", "rendered"
    )
    return rendered.select(
        "row.*",
        array_join(formatted_turns, "").alias("formatted"),
        aggregate("rendered", initial_state, accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
    )
