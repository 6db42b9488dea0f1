"""Format conversations for training: one marked text, cut into segments that count for the loss or not.

A template names the strings that mark a turn, the roles that are trained on, and
the order in which roles may follow each other. Marks inside a role or a text are
escaped with a backslash after their first character; reading a formatted text
back gives the original rows again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _default_order() -> dict[str, dict[str, str]]:
    return {"start": {"system": "briefed", "user": "asked"}, "briefed": {"user": "asked"},
            "asked": {"assistant": "answered"}, "answered": {"user": "asked"}}


@dataclass(frozen=True)
class ChatTemplate:
    """``opening`` role ``middle`` text ``closing`` for every turn.

    ``order`` is a finite-state machine, state -> {role: next state}, that starts in
    ``start`` and may end in the states ``final``. The first character of a mark may
    occur in no mark again, so that no text can complete one.
    """

    opening: str = "<|turn|>"
    middle: str = "<|text|>"
    closing: str = "<|end|>"
    trained: tuple[str, ...] = ("assistant",)
    order: dict[str, dict[str, str]] = field(default_factory=_default_order)
    start: str = "start"
    final: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        marks = self.marks()
        if len(set(marks)) < 3 or any(len(m) < 2 or a[0] in m[1:] for m in marks for a in marks) or "\\" in "".join(marks):
            raise ValueError("marks must differ, have two characters or more, no backslash, and repeat no first character")

    def marks(self) -> list[str]:
        return [self.opening, self.middle, self.closing]

    def _places(self, before: str) -> str:
        return "|".join(f"(?<={_quote(m[0])}){before}(?=\\\\*+{_quote(m[1:])})" for m in self.marks())

    def escape(self, text: Column) -> Column:
        """Put a backslash after the first character of every mark, and of every mark escaped before."""
        return F.regexp_replace(text, self._places(""), "\\\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return F.regexp_replace(text, self._places("\\\\"), "")


def _quote(text: str) -> str:
    """A pattern that matches just this text."""
    return f"\\Q{text}\\E"


def format_chats(df: DataFrame, template: ChatTemplate = ChatTemplate(), key: str = "conv_id") -> DataFrame:
    """One row per conversation: key, ``segments`` (text, loss) and ``in_order``.

    ``df`` has ``key``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Rows are taken by turn, null turns first; rows of one turn by role, then text.
    Null roles and texts count as empty. The segments joined give the whole
    formatted text; those with ``loss`` hold just the texts of trained roles.
    ``in_order`` tells whether the template's machine accepts the roles; the others
    are formatted as well, for the caller to keep or repair. Rows with a null key
    form one conversation; an empty table gives no rows. A conversation becomes one
    row, as training on it needs.
    """
    text_of = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")}
    rows = df.select(key, "turn", text_of["role"].alias("role"), text_of["text"].alias("text"),
                     template.escape(text_of["role"]).alias("marked_role"), template.escape(text_of["text"]).alias("marked"))
    turns = rows.groupBy(F.col(key)).agg(F.sort_array(F.collect_list(
        F.struct("turn", "role", "text", "marked_role", "marked"))).alias("turns"))
    next_state = F.create_map(*[F.lit(x) for state, follow in template.order.items() for role, target in follow.items()
                                for x in (f"{state} {role}", target)])
    last_state = F.aggregate("turns", F.lit(template.start), lambda state, t: F.coalesce(
        F.try_element_at(next_state, F.concat(state, F.lit(" "), t["role"])), F.lit("")))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.opening), t["marked_role"], F.lit(template.middle)), F.lit(False)),
        segment(t["marked"], t["role"].isin(*template.trained)),
        segment(F.lit(template.closing), F.lit(False)))))
    return turns.select(key, segments.alias("segments"), last_state.isin(*template.final).alias("in_order"))


def joined(segments: Column) -> Column:
    """The formatted text of a list of segments."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text that counts for the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")


def read_chat(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) of a formatted text, in order."""
    pieces = F.split(formatted, _quote(template.closing), -1)
    turns = F.slice(pieces, 1, F.size(pieces) - 1)  # nothing follows the last closing mark
    halves = F.transform(turns, lambda t: F.split(F.substr(t, F.lit(len(template.opening) + 1)), _quote(template.middle), 2))
    return F.transform(halves, lambda h: F.struct(template.unescape(h[0]).alias("role"), template.unescape(h[1]).alias("text")))
