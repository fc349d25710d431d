"""Formatting conversations as training windows with a loss mask, in DataFrame functions only.

A turn is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>``, and a line break.  Inside texts a backslash is put into every
``<|``, which can be undone exactly, so no text can imitate a marker.

A conversation that is longer than the token budget becomes several windows.
Windows begin and end between turns, each starts with the conversation's
system turn and repeats a few earlier turns, and every assistant text counts for the loss
in one window only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>"
BUDGET = 2048
HISTORY_TURNS = 4
HISTORY_TOKENS = 512
BLOCK_TURNS = 512  # a longer conversation is cut into windows by several tasks


def escape(text: str | Column) -> Column:
    """Put a backslash into every ``<|``, ``<\\|`` and so on."""
    return F.regexp_replace(text, F.lit(r"<(\\*)\|"), F.lit(r"<\\$1|"))


def unescape(text: str | Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, F.lit(r"<\\(\\*)\|"), F.lit(r"<$1|"))


def _escape_role(role: Column) -> Column:
    # a role ends at the first line break
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\")))


def count_tokens(text: Column) -> Column:
    """Estimated tokens of a turn: words in pieces of up to six letters, other characters, and four for the markers."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,6}|[^\p{L}\p{N}\s]")) + 4


def format_conversations(turns: DataFrame, budget: int = BUDGET, history_turns: int = HISTORY_TURNS,
                         history_tokens: int = HISTORY_TOKENS, target_role: str = "assistant") -> DataFrame:
    """Return windows (conv_id, window, text, repeated_turns, loss_spans) of ``turns`` (conv_id, turn, role, text).

    ``window`` orders a conversation's windows: it holds the block of turns and
    the place in it, as turns without a number can fill any number of windows.
    The first ``repeated_turns``
    turns of a window stand in an earlier one too.  ``loss_spans`` are the
    places (start from 0, length, in code points) of new texts by
    ``target_role``.  A window keeps to the budget unless a single turn exceeds
    what the system turn and the history leave of it; that turn then has a
    window of its own.  Null roles and texts count as empty.  Turns with equal
    numbers are ordered by role and text, and repeated rows are separate turns.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("tokens", count_tokens(F.col("text")).cast("long"))
    first = rows.groupBy(F.col("conv_id").alias("first_conv")).agg(
        F.min(F.struct("turn", "role", "text", "tokens", F.lit(False).alias("old"))).alias("first")
    )
    own_block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1))
    # the last turns of a block are also history for the next one
    to_next = F.coalesce(F.pmod("turn", F.lit(BLOCK_TURNS)) >= BLOCK_TURNS - history_turns, F.lit(False))
    blocks = F.when(to_next, F.array(own_block, own_block + 1)).otherwise(F.array(own_block))
    turn = F.struct("turn", "role", "text", "tokens", (F.col("block") > own_block).alias("old"))
    grouped = (
        rows.withColumn("block", F.explode(blocks))
        .groupBy("conv_id", "block")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .join(first, F.col("conv_id").eqNullSafe(F.col("first_conv")))
    )
    opens = F.col("block") == F.coalesce(F.floor(F.col("first.turn") / BLOCK_TURNS), F.lit(-1))
    has_system = F.col("first.role") == "system"
    new = F.filter("turns", lambda t: ~t["old"])
    parts = grouped.select(
        "conv_id",
        "block",
        opens.alias("opens"),
        F.filter(F.array("first"), lambda t: t["role"] == "system").alias("system"),
        # the system turn stands at the front of every window, so it is not history
        F.filter("turns", lambda t: t["old"] & ~(t["role"].eqNullSafe("system") & t["turn"].eqNullSafe(F.col("first.turn")))).alias("earlier"),
        F.when(opens & has_system, F.slice(new, F.lit(2), F.greatest(F.size(new) - 1, F.lit(0)))).otherwise(new).alias("new"),
        F.size(new).alias("n_new"),
    ).where("n_new > 0")

    room = F.lit(budget - history_tokens) - F.coalesce(F.get("system", F.lit(0))["tokens"], F.lit(0))
    windows = parts.withColumn("starts", _span_starts(F.col("new"), room)).select(
        "*", F.posexplode("starts").alias("number", "start")
    )
    end = F.coalesce(F.get("starts", F.col("number") + 1), F.size("new") + 1)
    # only as many earlier turns as the history can take: a block may have thousands
    near = F.least(F.col("start") - 1, F.lit(history_turns))
    before = F.concat("earlier", F.slice("new", F.col("start") - near, near))
    windows = windows.select(
        "conv_id",
        F.struct("block", "number").alias("window"),
        "system",
        _history(before, history_turns, history_tokens).alias("history"),
        F.slice("new", F.col("start"), end - F.col("start")).alias("fresh"),
        (F.col("opens") & (F.col("number") == 0)).alias("first_window"),
    )
    repeated = F.size("history") + F.when(F.col("first_window"), F.lit(0)).otherwise(F.size("system"))
    written = F.transform(F.concat("system", "history", "fresh"), _written)
    return windows.withColumn("repeated_turns", repeated).withColumn("written", written).select(
        "conv_id",
        "window",
        F.array_join(F.transform("written", lambda t: F.concat(t["head"], t["body"], F.lit(f"{END}\n"))), "").alias("text"),
        "repeated_turns",
        _loss_spans(F.col("written"), F.col("repeated_turns"), target_role).alias("loss_spans"),
    )


def _written(turn: Column) -> Column:
    return F.struct(
        turn["role"].alias("role"),
        F.concat(F.lit(START), _escape_role(turn["role"]), F.lit("\n")).alias("head"),
        escape(turn["text"]).alias("body"),
    )


def _span_starts(turns: Column, room: Column) -> Column:
    """Places (from 1) of the turns that begin a window: where the running sum of tokens would exceed the room."""

    def add(state: Column, turn: Column) -> Column:
        full = (state["used"] > 0) & (state["used"] + turn["tokens"] > room)
        return F.struct(
            F.when(full, F.array_append(state["starts"], state["at"])).otherwise(state["starts"]).alias("starts"),
            F.when(full, turn["tokens"]).otherwise(state["used"] + turn["tokens"]).alias("used"),
            (state["at"] + 1).alias("at"),
        )

    empty = F.struct(F.array(F.lit(1)).alias("starts"), F.lit(0).cast("long").alias("used"), F.lit(1).alias("at"))
    return F.aggregate(turns, empty, add, lambda state: state["starts"])


def _history(before: Column, most_turns: int, most_tokens: int) -> Column:
    """The longest end of ``before`` within both limits."""
    near = F.slice(before, F.greatest(F.size(before) - most_turns + 1, F.lit(1)), F.lit(most_turns))
    sums = F.transform(near, lambda _, i: F.aggregate(
        F.slice(near, i + 1, F.lit(most_turns)), F.lit(0).cast("long"), lambda total, t: total + t["tokens"]))
    return F.filter(near, lambda _, i: F.get(sums, i) <= most_tokens)


def _loss_spans(written: Column, repeated: Column, target_role: str) -> Column:
    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["head"])
        counts = (state["turn"] >= repeated) & (turn["role"] == target_role)
        span = F.struct(start.alias("start"), F.length(turn["body"]).alias("length"))
        return F.struct(
            F.when(counts, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
            (start + F.length(turn["body"]) + len(END) + 1).alias("at"),
            (state["turn"] + 1).alias("turn"),
        )

    empty = F.struct(
        F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans"),
        F.lit(0).alias("at"), F.lit(0).alias("turn"),
    )
    return F.aggregate(written, empty, add, lambda state: state["spans"])


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: add ``turns`` (role, text; repeated ones left out) and ``loss_text``."""
    pieces = F.split("text", r"<\|im_start\|>")
    fresh = F.slice(pieces, F.col("repeated_turns") + 2, F.greatest(F.size(pieces) - F.col("repeated_turns") - 1, F.lit(0)))

    def read(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        size = F.length(piece) - F.length(role) - len(END) - 2
        return F.struct(
            _unescape_role(role).alias("role"), unescape(F.substring(piece, F.length(role) + 2, size)).alias("text")
        )

    under_mask = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    return windows.withColumn("turns", F.transform(fresh, read)).withColumn("loss_text", F.array_join(under_mask, ""))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, read the windows back and summarise each conversation with checksums."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    window = F.struct("window", lines.alias("lines"), "loss_text")
    whole = read_windows(format_conversations(turns)).groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(window)).alias("windows"),
    )
    loss = F.array_join("windows.loss_text", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("windows.lines", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
