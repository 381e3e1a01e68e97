r"""Conversations as training windows: turn-aligned, within a token budget, each assistant text learned once.

A window opens with the conversation's system turn, repeats the last turns
before it as context, and then brings new turns. Prefix sums of turn tokens
place every turn on a line, so a window is a span of that line: it starts where
the one before it ended, and its context is what lies at most the history
length before its start. Only new assistant texts are in the loss mask.

A turn is written as ``<turn role>``, a new line, its text, ``</turn>`` and a
new line. Texts may hold these marks themselves: ``<turn``, ``</turn`` and
copies with backslashes after the ``<`` get one more backslash, which reading
takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SYSTEM, ASSISTANT = "system", "assistant"
WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512
# Turns that are laid out together. A longer conversation starts a new line, without context, after that many.
PART_TURNS = 1024
# Windows' worth of tokens whose spans are chosen together.
_STRETCH_WINDOWS = 16
# What a vocabulary of common size makes a token of, roughly, and the tokens of a turn's marks.
_TOKEN = r"\p{L}{1,4}|\p{N}{1,3}|[^\s\p{L}\p{N}]|\s{2,8}"
_MARK_TOKENS = 8
_END = "</turn>\n"


def estimated_tokens(text: Column) -> Column:
    """About how many tokens a text has."""
    return F.regexp_count(text, F.lit(_TOKEN))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def _laid_out(turns: DataFrame, tokens: Column) -> DataFrame:
    """Turns with their part of the conversation, as written, and their size; the first turn opens every part."""
    turn = F.col("turn").cast("long")
    head = F.concat(F.lit("<turn"), F.coalesce(F.concat(F.lit(" "), F.url_encode("role")), F.lit("")), F.lit(">\n"))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        turn.alias("turn"),
        F.col("role").cast("string").alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.floor(F.coalesce(F.greatest(turn, F.lit(0)), F.lit(0)) / PART_TURNS).alias("part"),
    )
    # Only conversations of several parts need their first turn again.
    later = rows.where("part > 0").select(F.col("conv_id").alias("c"), F.col("part").alias("p")).distinct()
    first = (
        rows.where("part = 0")
        .join(later.select("c").distinct(), F.col("conv_id").eqNullSafe(F.col("c")), "left_semi")
        .groupBy("conv_id")
        .agg(F.min(F.struct("turn", "role", "text")).alias("t"))
        .where(F.col("t.role") == SYSTEM)
        .join(later, F.col("conv_id").eqNullSafe(F.col("c")))
        .select("conv_id", "t.*", F.col("p").alias("part"), F.lit(True).alias("copy"))
    )
    every = rows.withColumn("copy", F.lit(False)).unionByName(first)
    body = escaped(F.col("text"))
    return every.select(
        "*",
        F.concat(head, body, F.lit(_END)).alias("shown"),
        F.length(head).alias("head"),
        (tokens + _MARK_TOKENS).cast("long").alias("n"),
    )


# Starts of windows: a turn that ends too far from the start of the current one begins the next.
_STARTS = """
aggregate(
  filter(turns, t -> t.own),
  struct(cast(array() AS array<bigint>) AS starts, cast(-1 AS bigint) AS start),
  (acc, t) -> if(acc.start < 0 OR t.at + t.n - acc.start > room,
                 struct(concat(acc.starts, array(t.at)) AS starts, t.at AS start), acc),
  acc -> acc.starts)
"""
# Where new assistant texts lie in the window, counted in characters.
_LOSS = """
aggregate(
  inside,
  struct(cast(length(opening.shown) AS int) AS at, cast(array() AS array<struct<start:int,length:int>>) AS spans),
  (acc, t) -> struct(
    acc.at + length(t.shown) AS at,
    if(t.at >= start AND t.learned,
       concat(acc.spans, array(struct(acc.at + t.head AS start, length(t.shown) - t.head - {end} AS length))),
       acc.spans) AS spans),
  acc -> acc.spans)
"""


def training_windows(
    turns: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    history_tokens: int = HISTORY_TOKENS,
    tokens: Column | None = None,
) -> DataFrame:
    """Conversations (``conv_id``, ``turn``, ``role``, ``text``) as windows of at most ``window_tokens``.

    Returns ``conv_id``; ``part`` and ``start``, which order a conversation's
    windows; ``text``; ``loss``, the spans (``start``, ``length`` in
    characters) to learn; ``n_repeated``, how many turns at the beginning were
    in earlier windows; and ``n_tokens``. ``tokens`` counts the tokens of
    ``text``, by default roughly. Turns are never cut: one that alone exceeds
    the budget has a window of its own. Turns are ordered by ``turn``, NULL
    first, then role and text; repeated rows are turns of their own. A NULL
    text is empty, a NULL role is written as none, and a NULL ``conv_id`` is one conversation.
    Other columns are ignored, and no rows give no windows.
    """
    rows = _laid_out(turns, estimated_tokens(F.col("text")) if tokens is None else tokens)
    stretch = _STRETCH_WINDOWS * window_tokens
    order = Window.partitionBy("conv_id", "part").orderBy(F.desc("copy"), F.asc_nulls_first("turn"), "role", "text")
    opens = (F.row_number().over(order) == 1) & (F.col("role") == SYSTEM)
    placed = rows.withColumn("opens", F.coalesce(opens, F.lit(False)))
    at = F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    placed = placed.withColumn("at", at).withColumn("k", F.floor(F.col("at") / stretch))
    # The end of a stretch is also context of the next one.
    reach = F.when(F.col("at") >= (F.col("k") + 1) * stretch - history_tokens, F.col("k") + 1).otherwise(F.col("k"))
    copies = placed.withColumn("stretch", F.explode(F.sequence("k", reach)))
    learned = F.coalesce(F.col("role") == ASSISTANT, F.lit(False)).alias("learned")
    own = (F.col("stretch") == F.col("k")).alias("own")
    turn = F.struct("at", "n", "shown", "head", learned, own)
    grouped = copies.groupBy("conv_id", "part", "stretch").agg(
        F.array_sort(F.collect_list(F.when(~F.col("opens"), turn))).alias("turns"),
        F.max(F.when(F.col("opens") & own, F.struct("n", "shown", "copy"))).alias("first"),
    )
    by_part = Window.partitionBy("conv_id", "part").orderBy("stretch")
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit("").alias("shown"), F.lit(False).alias("copy"))
    opened = grouped.select("*", F.coalesce(F.first("first").over(by_part), nothing).alias("opening"))
    room = F.greatest(F.lit(1), window_tokens - history_tokens - F.col("opening.n"))
    starts = opened.withColumn("room", room).withColumn("starts", F.expr(_STARTS))
    # A conversation of a system turn only still has a window.
    alone = (F.size("turns") == 0) & F.col("first").isNotNull() & ~F.col("opening.copy")
    starts = starts.withColumn("starts", F.when(alone, F.array(F.lit(0).cast("long"))).otherwise(F.col("starts")))
    windows = starts.select("*", F.posexplode("starts").alias("i", "start"))
    until = f"coalesce(get(starts, i + 1), {2**62})"
    spans = windows.withColumn(
        "inside", F.expr(f"filter(turns, t -> t.at >= start - {history_tokens} AND t.at < {until})")
    )
    # The system turn is new in the first window of the conversation only.
    first_window = F.col("first").isNotNull() & (F.col("i") == 0) & ~F.col("opening.copy")
    repeated_opening = F.when((F.col("opening.n") == 0) | first_window, 0).otherwise(1)
    return spans.select(
        "conv_id",
        "part",
        "start",
        F.concat("opening.shown", F.array_join(F.col("inside.shown"), "")).alias("text"),
        F.expr(_LOSS.format(end=len(_END))).alias("loss"),
        (repeated_opening + F.size(F.expr("filter(inside, t -> t.at < start)"))).alias("n_repeated"),
        F.expr("opening.n + aggregate(inside, 0L, (a, t) -> a + t.n)").alias("n_tokens"),
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """Add ``turns`` (``role``, ``text``), the new turns of every window, and ``learned``, its texts under the mask."""
    written = F.split("text", _END)  # ends with an empty piece
    new = F.slice(written, F.col("n_repeated") + 1, F.size(written) - 1 - F.col("n_repeated"))
    name = r"\A<turn ?([^>]*)>\n"
    turns = F.transform(
        new,
        lambda t: F.struct(
            F.when(~t.startswith("<turn>"), F.url_decode(F.regexp_extract(t, name, 1))).alias("role"),
            unescaped(F.regexp_replace(t, name, "")).alias("text"),
        ),
    )
    learned = F.transform("loss", lambda s: unescaped(F.substr(F.col("text"), s["start"] + 1, s["length"])))
    return windows.select("*", turns.alias("turns"), learned.alias("learned"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back: its turns, and the text that is learned.

    A digest needs the whole conversation in order, so one row is as long as its conversation.
    """
    lines = F.transform("turns", lambda t: F.concat(F.coalesce(t["role"], F.lit("")), F.lit("\n"), t["text"], F.lit("\n")))
    parts = read_turns(windows).select(
        "conv_id",
        F.struct("part", "start", F.array_join(lines, "").alias("turns"), F.array_join("learned", "").alias("learned")).alias("w"),
        F.size("turns").alias("n"),
        F.length("text").alias("chars"),
    )
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.array_sort(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars")
    )
    learned = F.array_join("w.learned", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("w.turns", ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
