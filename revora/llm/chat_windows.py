"""Formatting conversations as training windows with a loss mask.

Sums of the turns' tokens cut a conversation, at turn borders, into windows
filled up to a bounded size. Every window starts with the system turn and repeats
the last turns before it as context. Only assistant turns that a window holds
for the first time count for the loss.

A turn is written as ``<turn>role``, a line break, the text and ``</turn>``
with a line break. Where a text holds these marks itself they are escaped, so
the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revora.llm.expressions import let

WINDOW_TOKENS = 2048
HISTORY_TURNS = 2

OPEN, CLOSE = "<turn>", "</turn>"
# Backslashes are doubled first, so one after "<" can only come from here.
ESCAPES = [("\\", "\\\\"), (OPEN, "<\\turn>"), (CLOSE, "<\\/turn>")]
LINE_BREAK = ("\n", "<\\n>")  # within a role


def escape(text: Column, escapes: list[tuple[str, str]] = ESCAPES) -> Column:
    for plain, escaped in escapes:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column, escapes: list[tuple[str, str]] = ESCAPES) -> Column:
    for plain, escaped in reversed(escapes):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def estimated_tokens(text: Column) -> Column:
    """A token for every four bytes, and four for the marks around a turn."""
    return F.ceil(F.octet_length(text) / 4) + 4


def window_openings(turns: Column, room: Column) -> Column:
    """The numbers of the turns that open a window, from a conversation's turns
    (n, tokens, history) in order: each that no longer fits into the one before."""

    def place(state: Column, turn: Column) -> Column:
        full = (F.size(state["opened"]) == 0) | (state["used"] + turn["tokens"] > room)
        return F.struct(
            F.when(full, F.concat(state["opened"], F.array(turn["n"]))).otherwise(state["opened"]).alias("opened"),
            (F.when(full, turn["history"]).otherwise(state["used"]) + turn["tokens"]).alias("used"),
        )

    start = F.struct(F.array().cast("array<int>").alias("opened"), F.lit(0).cast("bigint").alias("used"))
    return F.aggregate(turns, start, place, lambda state: state["opened"])


def chat_windows(conversations: DataFrame, window_tokens: int = WINDOW_TOKENS,
                 history_turns: int = HISTORY_TURNS, tokens: Column | None = None) -> DataFrame:
    """Training windows of all conversations (conv_id, turn, role, text).

    Returns conv_id, window (from 0), text, loss (start and length, in
    characters, of each stretch to learn) and n_repeated (how many turns at the
    start were in earlier windows). Turns are taken by turn, role and text;
    repeated rows are turns of their own; null roles and texts are empty. The
    history takes up to ``history_turns`` turns and a quarter of the window.
    A window stays within ``window_tokens`` unless a single new turn is too long
    for it beside the system turn: turns are never cut. ``tokens`` is the length
    of a turn with its marks, of the columns of ``conversations``; without it,
    lengths are estimated from bytes.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    length = F.coalesce(estimated_tokens(text) if tokens is None else tokens, F.lit(0)).cast("bigint")
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), length.alias("tokens"))
    turns = turns.select(
        "*",
        F.row_number().over(in_order).alias("n"),
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"),
        F.first("role").over(in_order).alias("first_role"),
        F.first("tokens").over(in_order).alias("first_tokens"),
    )
    system = F.col("first_role") == "system"
    is_system = (F.col("n") == 1) & system
    turns = turns.withColumn("room", F.lit(window_tokens) - F.when(system, F.col("first_tokens")).otherwise(0))

    def repeats(start: Column, opening_start: Column, opening_tokens: Column) -> Column:
        """Whether a window repeats the turns from ``start`` to its first new turn."""
        return opening_start - start <= F.least(F.lit(window_tokens // 4), F.col("room") - opening_tokens)

    earlier = [F.when(~F.lag(is_system, k).over(in_order), F.lag("start", k).over(in_order)) for k in range(1, history_turns + 1)]
    history = F.greatest(F.lit(0), F.lit(0), *[
        F.when(repeats(e, F.col("start"), F.col("tokens")), F.col("start") - e) for e in earlier
    ])
    opening = turns.withColumn("history", history).where(~is_system).groupBy("conv_id", "room").agg(
        F.array_sort(F.collect_list(F.struct("n", "tokens", "history"))).alias("turns")
    ).select("conv_id", F.explode(window_openings(F.col("turns"), F.col("room"))).alias("n"))
    opening = opening.select(F.col("conv_id").alias("opening_conv"), F.col("n").alias("opening_n"))
    turns = turns.join(
        opening, F.col("conv_id").eqNullSafe(F.col("opening_conv")) & (F.col("n") == F.col("opening_n")), "left"
    ).withColumn("opens", F.col("opening_n").isNotNull())
    in_order = Window.partitionBy("conv_id").orderBy("n")
    turns = turns.withColumn(
        "window", F.greatest(F.sum(F.col("opens").cast("int")).over(in_order) - 1, F.lit(0))
    )

    def piece(window: Column, at: Column, repeated: Column, role: Column, text: Column) -> Column:
        return F.struct(window.alias("window"), at.alias("at"), repeated.alias("repeated"),
                        role.alias("role"), text.alias("text"))

    own = piece(F.col("window"), F.col("n"), F.lit(False), F.col("role"), F.col("text"))
    # A later window repeats this turn if it opens close enough after it.
    later = [
        F.when(
            ~is_system
            & F.lead("opens", k).over(in_order)
            & repeats(F.col("start"), F.lead("start", k).over(in_order), F.lead("tokens", k).over(in_order)),
            piece(F.lead("window", k).over(in_order), F.col("n"), F.lit(True), F.col("role"), F.col("text")),
        )
        for k in range(1, history_turns + 1)
    ]
    head = F.when(
        F.col("opens") & system & (F.col("window") > 0),
        piece(F.col("window"), F.lit(1), F.lit(True), F.col("first_role"), F.first("text").over(in_order)),
    )
    pieces = turns.select("conv_id", F.array(own, *later, head).alias("pieces")).select(
        "conv_id", F.inline(F.array_compact("pieces"))
    )

    heading = F.concat(F.lit(OPEN), escape(F.col("role"), [*ESCAPES, LINE_BREAK]), F.lit("\n"))
    laid = pieces.select(
        "conv_id", "window", "at", "repeated", "role", heading.alias("opening"), escape(F.col("text")).alias("body")
    ).withColumn("marked", F.concat("opening", "body", F.lit(f"{CLOSE}\n")))
    by_window = Window.partitionBy("conv_id", "window").orderBy("at")
    end = F.sum(F.length("marked")).over(by_window)
    loss = F.when(
        ~F.col("repeated") & (F.col("role") == "assistant"),
        F.struct(
            (end - F.length("marked") + F.length("opening")).alias("start"),
            F.length("body").cast("bigint").alias("length"),
        ),
    )
    return (
        laid.withColumn("loss", loss)
        .groupBy("conv_id", "window")
        .agg(
            F.array_sort(F.collect_list(F.struct("at", "marked"))).alias("turns"),
            F.array_sort(F.collect_list("loss")).alias("loss"),
            F.count_if("repeated").alias("n_repeated"),
        )
        .select("conv_id", "window", F.array_join("turns.marked", "").alias("text"), "loss", "n_repeated")
    )


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say, as counts and digests.

    conv_id, n_turns, turns_sha256 (of role, line break, text, line break for
    each turn once, in order), loss_chars and loss_sha256 (of all text under the
    loss mask, unescaped), formatted_chars. One row holds a conversation's text.
    """
    marked = F.split("text", f"{CLOSE}\n")
    new = F.slice(marked, F.col("n_repeated").cast("int") + 1, F.size(marked) - 1 - F.col("n_repeated").cast("int"))

    def turn(marked: Column) -> Column:
        role = F.substring_index(marked, "\n", 1)
        body = F.substring(marked, F.length(role) + 2, F.length(marked))
        role = F.substring(role, F.lit(len(OPEN) + 1), F.length(role))
        return F.concat(unescape(role, [*ESCAPES, LINE_BREAK]), F.lit("\n"), unescape(body), F.lit("\n"))

    learned = let(F.col("text"), lambda t: F.transform(
        "loss", lambda r: unescape(F.substring(t, (r["start"] + 1).cast("int"), r["length"].cast("int")))
    ))
    parts = windows.select(
        "conv_id", "window", F.transform(new, turn).alias("turns"), F.array_join(learned, "").alias("learned"),
        F.length("text").alias("chars"),
    )
    whole = parts.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("window", "turns", "learned"))).alias("w"),
        F.sum("chars").alias("formatted_chars"),
    )
    told = whole.select(
        "conv_id", "formatted_chars", F.flatten("w.turns").alias("turns"), F.array_join("w.learned", "").alias("learned")
    )
    return told.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
