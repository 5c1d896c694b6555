"""Formatting conversations into training windows that keep to a token budget.

A turn is written as ``<turn>role<text>what was said</turn>``. Where a role or text contains one of
these three marks, a backslash is put after its ``<``, so nobody can fake a turn and every text can
be restored. Everything runs on built-in functions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.chat_spans import plan_spans
from tallyhouse.llm.expressions import indices, let, prefix_sums, named_struct
from tallyhouse.llm.storage import store
from tallyhouse.llm.tables import coalesce_text
from tallyhouse.operators.ranking import add_global_index
from tallyhouse.workspace import generate_scratch_path

TURN_MARK = "<turn>"
TEXT_MARK = "<text>"
END_MARK = "</turn>"
SYSTEM_ROLE, TARGET_ROLE = "system", "assistant"

# A conversation of up to this many turns is gathered whole and cut inside one row. A longer one is
# planned on its token counts first and gathered window by window. Both give the same windows.
GATHERED_TURNS = 256

_AFTER_BRACKET = r"(?=\\*+(?:/?turn|text)>)"
_WORD_PIECE = r"(?s) ?[A-Za-z][a-z]?| ?[0-9]{1,2}|."


def estimated_tokens(text: Column) -> Column:
    """A cautious token count that needs no vocabulary.

    Two ASCII letters or digits count as one token, with a space before them, and so does every
    other byte. Byte-level vocabularies need fewer, except for random letters.
    """
    return (
        F.regexp_count(text, F.lit(_WORD_PIECE)) + F.octet_length(text) - F.length(text)
    )


@dataclass(frozen=True)
class TokenBudget:
    """How much a window may hold.

    Attributes:
        tokens: the limit for a whole window, marks and repeated turns included.
        history_turns: the most earlier turns that a window repeats, besides the system turn.
        history_tokens: the most tokens that those may have together.
        count_tokens: counts the tokens of a ``formatted_turn``.
        counted_in: a column of the turns that holds that count, as a real tokenizer gave it.
            ``count_tokens`` then serves only where it is null. A turn has at least one token.
    """

    tokens: int = 2048
    history_turns: int = 4
    history_tokens: int = 768
    count_tokens: Callable[[Column], Column] = estimated_tokens
    counted_in: str | None = None

    def __post_init__(self):
        if min(self.tokens, self.history_turns, self.history_tokens) < 0:
            raise ValueError("a budget must not be negative")


def chat_windows(turns: DataFrame, budget: TokenBudget = TokenBudget()) -> DataFrame:
    """Cut conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows of whole turns.

    Each turn is new in exactly one window, and a window takes new turns for as long as they fit. It
    starts by repeating the system turn, if the conversation opens with one, and then as much recent
    history as the budget allows. Only new assistant texts are under the loss mask. A turn is never
    cut: one that does not fit gets a window of its own, whose ``n_tokens`` exceeds the budget.
    A conversation may have any length; a long one is spread over tasks.

    Returns per window: ``conv_id``, the conversation's ``n_turns``, ``text``, ``n_tokens``,
    ``n_repeated`` (leading turns that are not new), ``loss_spans`` (``start`` and ``end`` in code
    points of ``text``) and ``first_turn`` (how many turns precede its new ones).

    A null role or text is empty. Turns without a number come last, ties go by role and then text,
    and repeated rows are turns of their own. Rows without ``conv_id`` form one conversation.
    """
    sections = _assign_sections(turns, budget).groupBy("conversation", "section")
    listed = sections.agg(
        F.sort_array(F.collect_list(F.struct("is_new", "turn"))).alias("turns"),
        F.coalesce(F.max("size"), F.count("*")).alias("n_turns"),
        F.bool_or("may_open").alias("has_opening"),
    )
    formatted = F.transform("turns", lambda row: _build_turn_struct(row, budget))
    cut = F.inline(let(formatted, lambda section: _build_windows(section, budget)))
    windows = listed.select("conversation.conv_id", "n_turns", "section", cut)
    return windows.withColumn(
        "first_turn", F.col("section") + F.col("first_turn")
    ).drop("section")


def format_turn(role: Column | str, text: Column | str) -> Column:
    """A turn as windows show it."""
    return F.concat(
        _format_header(coalesce_text(role)),
        escape_markers(coalesce_text(text)),
        F.lit(END_MARK),
    )


def parse_turns(window: Column | str) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted window, as they were given."""

    def parsed(parts: Column) -> Column:
        return named_struct(
            role=unescape_markers(parts[1]), text=unescape_markers(parts[2])
        )

    turns = F.array_remove(F.split(window, END_MARK), "")
    return F.transform(
        turns, lambda turn: let(F.split(turn, f"{TURN_MARK}|{TEXT_MARK}"), parsed)
    )


def escape_markers(text: Column) -> Column:
    """The text without any mark in it. What already looks escaped gets one more backslash."""
    return F.regexp_replace(text, f"<{_AFTER_BRACKET}", r"<\\")


def unescape_markers(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, rf"<\\{_AFTER_BRACKET}", "<")


def _assign_sections(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Each ``turn`` in the ``section`` where it ``is_new``, and in those that may repeat it.

    A section is a short conversation or one window of a long one, and is named by the number of
    turns before its new ones. Turns of a long conversation also carry its ``size``, and only the
    first of them ``may_open`` it.
    """
    counted = {"tokens": F.col(budget.counted_in)} if budget.counted_in else {}
    turn = named_struct(
        unnumbered=F.isnull("turn"),
        number=F.col("turn"),
        role=coalesce_text("role"),
        text=coalesce_text("text"),
        **counted,
    )
    # Inside a struct, a null id joins and groups like any other.
    rows = turns.select(F.struct("conv_id").alias("conversation"), turn.alias("turn"))
    sizes = rows.groupBy("conversation").agg(F.count("*").alias("size"))
    long_ones = store(
        sizes.filter(F.col("size") > GATHERED_TURNS), "long_conversations"
    )
    if long_ones.isEmpty():
        return _select_section_rows(rows, F.lit(0), is_new=True)
    short_ones = _select_section_rows(
        rows.join(long_ones, "conversation", "left_anti"), F.lit(0), is_new=True
    )
    return short_ones.unionByName(
        _plan_sections(rows.join(long_ones, "conversation"), budget)
    )


def _plan_sections(rows: DataFrame, budget: TokenBudget) -> DataFrame:
    turn = F.col("turn")
    position = F.col("position")
    start = F.col("start")
    ranked = add_global_index(
        rows,
        ["conversation", "turn"],
        generate_scratch_path(rows.sparkSession, "long_turns"),
    )
    written = format_turn(turn.role, turn.text)
    counted = ranked.withColumn("tokens", _count_turn_tokens(turn, written, budget))
    starts = store(
        ranked.groupBy("conversation").agg(F.min(position).alias("position")), "starts"
    )
    system_tokens = F.when(turn.role == SYSTEM_ROLE, F.col("tokens")).otherwise(0)
    openings = counted.join(starts.select(position), "position").select(
        "conversation",
        "turn",
        position.alias("start"),
        system_tokens.alias("system_tokens"),
    )
    openings = store(openings, "openings")
    limits = budget.tokens, budget.history_turns, budget.history_tokens
    spans = plan_spans(counted.join(openings.drop("turn"), "conversation"), *limits)
    spans = spans.withColumn("section", position - start)

    section = F.col("section")
    has_system = F.col("system_tokens") > 0
    repeats_system = has_system & (section > 0)
    earliest = F.greatest(
        position - budget.history_turns, start + repeats_system.cast("int")
    )
    members = spans.withColumn(
        "position", F.explode(F.sequence(earliest, F.col("end") - 1))
    )
    members = members.select("position", "start", "section").join(ranked, "position")
    pinned = spans.filter(repeats_system).join(openings.drop("system_tokens"), "start")
    placed = _select_section_rows(
        members, section, position - start >= section, may_open=position == start
    )
    return placed.unionByName(_select_section_rows(pinned, section, is_new=False))


def _select_section_rows(
    rows: DataFrame,
    section: Column,
    is_new: Column | bool,
    may_open: Column | bool = True,
) -> DataFrame:
    flags = F.lit(is_new).alias("is_new"), F.lit(may_open).alias("may_open")
    size = (
        F.col("size")
        if "size" in rows.columns
        else F.lit(None).cast("long").alias("size")
    )
    return rows.select(
        "conversation", "turn", size, section.cast("long").alias("section"), *flags
    )


def _build_turn_struct(row: Column, budget: TokenBudget) -> Column:
    """A turn as it is ``written``, with its ``tokens`` and the length of its ``header``."""

    def described(parts: Column) -> Column:
        written = F.concat(parts.header, parts.body, F.lit(END_MARK))
        return named_struct(
            is_new=row.is_new,
            role=row.turn.role,
            written=written,
            header=F.length(parts.header),
            tokens=_count_turn_tokens(row.turn, written, budget),
        )

    return let(
        named_struct(
            header=_format_header(row.turn.role), body=escape_markers(row.turn.text)
        ),
        described,
    )


def _format_header(role: Column) -> Column:
    return F.concat(F.lit(TURN_MARK), escape_markers(role), F.lit(TEXT_MARK))


def _count_turn_tokens(turn: Column, written: Column, budget: TokenBudget) -> Column:
    given = [turn.tokens] if budget.counted_in else []
    return F.greatest(F.coalesce(*given, budget.count_tokens(written)), F.lit(1))


def _build_windows(turns: Column, budget: TokenBudget) -> Column:
    """The windows of one section."""
    pinned = (F.col("has_opening") & (turns[0].role == SYSTEM_ROLE)).cast("int")
    carried = F.array_position(turns.is_new, True).cast("int") - 1

    def window(span: Column, end: Column) -> Column:
        recent = F.slice(turns, span.start + 1, end - span.start)
        shown = F.concat(F.slice(turns, 1, pinned), recent)
        rendered = let(
            shown, lambda own: _render_window(own, F.size(own) - (end - span.first_new))
        )
        return rendered.withField("first_turn", span.first_new - carried)

    def closed(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span, i: window(
                span, F.nvl(F.get(spans, i + 1).first_new, F.size(turns))
            ),
        )

    spans = let(
        prefix_sums(turns.tokens),
        lambda sums: _compute_window_spans(sums, pinned, carried, budget),
    )
    return let(spans, closed)


def _compute_window_spans(
    before: Column, pinned: Column, carried: Column, budget: TokenBudget
) -> Column:
    """For each window, the turn where its history does ``start`` and its ``first_new`` turn.

    Args:
        before: the tokens before each turn of the section, and those of all.
        pinned: 1 if the first turn is the system turn, which every window shows, else 0.
        carried: how many turns at the start were new in an earlier section.
    """

    def tokens(start: Column, end: Column) -> Column:
        return F.get(before, end) - F.get(before, start)

    def fits(start: Column, last: Column) -> Column:
        return F.get(before, pinned) + tokens(start, last + 1) <= budget.tokens

    def opened_at(turn: Column) -> Column:
        latest = F.greatest(turn, pinned)
        starts = F.sequence(F.greatest(turn - budget.history_turns, pinned), latest)
        allowed = F.filter(
            starts,
            lambda start: fits(start, turn)
            & (tokens(start, turn) <= budget.history_tokens),
        )
        return named_struct(start=F.nvl(F.get(allowed, 0), latest), first_new=turn)

    def place(spans: Column, turn: Column) -> Column:
        stays = (turn == pinned) | fits(F.element_at(spans, -1).start, turn)
        return F.when(stays, spans).otherwise(F.array_append(spans, opened_at(turn)))

    later = F.slice(indices(before), carried + 2, F.size(before) - carried - 2)
    return F.aggregate(later, F.array(opened_at(carried)), place)


def _render_window(shown: Column, n_repeated: Column) -> Column:
    def loss_spans(before: Column) -> Column:
        def span(turn: Column, i: Column) -> Column:
            body = named_struct(
                start=F.get(before, i) + turn.header, end=before[i + 1] - len(END_MARK)
            )
            return F.when((i >= n_repeated) & (turn.role == TARGET_ROLE), body)

        return F.array_compact(F.transform(shown, span))

    lengths = F.transform(shown, lambda turn: F.length(turn.written))
    return named_struct(
        text=F.array_join(shown.written, ""),
        n_tokens=F.element_at(prefix_sums(shown.tokens), -1),
        n_repeated=n_repeated,
        loss_spans=let(prefix_sums(lengths), loss_spans),
    )
