"""Conversations as training texts: windows of whole turns within a token budget.

A running sum of turn tokens cuts each conversation into spans: a turn belongs to the span in
which it begins. Each span becomes one window. It opens with the conversation's system turn
and as many earlier turns as fit into the history budget; both are context only. The loss mask
covers the assistant turns of the span itself, so every one of them is learned exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.token_counts import token_count

SPAN_TOKENS = 1536
HISTORY_TOKENS = 512
CONTROL = r"(<|\[)(\\*)(?=\||/?s>|/?INST\])"
ESCAPED = r"(<|\[)\\(\\*)(?=\||/?s>|/?INST\])"
END = "</s>\n"
TURN = r"(?s)<\|([^\n]*?)\|>\n(.*?)</s>\n"


def escaped(text: Column) -> Column:
    """Text in which no control string stands: each gets one backslash after its first sign."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, ESCAPED, "$1$2")


def format_conversations(turns: DataFrame, span_tokens: int = SPAN_TOKENS,
                         history_tokens: int = HISTORY_TOKENS, model_path: str | None = None) -> DataFrame:
    """(conv_id, window, n_turns, n_context, text, loss_spans), one row for each window.

    ``turns`` has conv_id, turn, role and text. Turns stand in the order of turn, then role,
    then text, nulls first; repeated rows are turns of their own. A null text or role is empty.
    ``n_context`` of the ``n_turns`` turns of a window are repeated context. ``loss_spans`` are
    the starts and ends, in code points of the formatted text, of what is to be learned. Turns
    are never cut: a window is longer than its budget by at most the turn that ends it. Without
    rows there are no windows; other columns are ignored.
    """
    spark = turns.sparkSession
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", token_count(spark, F.col("text"), model_path))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (rows.withColumn("place", F.row_number().over(order))
            .withColumn("end", F.sum("tokens").over(so_far))
            .withColumn("begin", F.col("end") - F.col("tokens"))
            .withColumn("window", F.floor(F.col("begin") / span_tokens))
            .withColumn("system", (F.col("place") == 1) & (F.col("role") == "system")))
    # the later windows that a turn reaches into as history, or, as system turn, all of them
    last = F.max("window").over(Window.partitionBy("conv_id"))
    reach = F.floor((F.col("begin") + history_tokens) / span_tokens)
    rows = rows.withColumn("until", F.when(F.col("system"), last).otherwise(F.least(last, F.greatest("window", reach))))
    text = F.concat(F.lit("<|"), escaped(F.col("role")), F.lit("|>\n"), escaped(F.col("text")), F.lit(END))
    copies = rows.select(
        "conv_id", "place", "role", text.alias("text"), F.col("window").alias("own"),
        F.explode(F.sequence("window", "until")).alias("window"))
    # the beginning of each turn in its window; windows without turns of their own are no windows
    inside = Window.partitionBy("conv_id", "window").orderBy("place")
    sized = (copies.withColumn("start", F.sum(F.length("text")).over(inside) - F.length("text"))
             .withColumn("target", F.col("own") == F.col("window")))
    head = F.length(escaped(F.col("role"))) + F.lit(len("<||>\n"))
    span = F.struct((F.col("start") + head).alias("start"),
                    (F.col("start") + F.length("text") - len(END)).alias("end"))
    return (sized.groupBy("conv_id", "window").agg(
        F.count("*").alias("n_turns"), F.count_if(~F.col("target")).alias("n_context"),
        F.array_sort(F.collect_list(F.struct("place", "text"))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("target") & (F.col("role") == "assistant"), span))).alias("loss_spans"))
        .where("n_turns > n_context")
        .select("conv_id", "window", "n_turns", "n_context",
                F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("text"), "loss_spans"))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted text."""
    return F.arrays_zip(
        F.transform(F.regexp_extract_all(text, F.lit(TURN), F.lit(1)), unescaped).alias("role"),
        F.transform(F.regexp_extract_all(text, F.lit(TURN), F.lit(2)), unescaped).alias("text"))


def learned_texts(text: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask of a formatted text."""
    return F.transform(loss_spans, lambda s: unescaped(
        F.substring(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their formatted texts.

    Context is left out, so that each turn counts once.
    """
    new = F.slice(read_turns(F.col("text")), (F.col("n_context") + 1).cast("int"), F.col("n_turns").cast("int"))
    read = windows.select(
        "conv_id", "window", F.length("text").alias("chars"), (F.col("n_turns") - F.col("n_context")).alias("turns"),
        F.array_join(F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
        F.array_join(learned_texts(F.col("text"), F.col("loss_spans")), "").alias("learned"))
    joined = lambda name: F.array_join(F.transform(F.col("parts"), lambda p: p[name]), "")
    return (read.groupBy("conv_id").agg(
        F.sum("turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", "said", "learned"))).alias("parts"))
        .select("conv_id", "n_turns", F.sha2(joined("said"), 256).alias("turns_sha256"),
                F.length(joined("learned")).cast("long").alias("loss_chars"),
                F.sha2(joined("learned"), 256).alias("loss_sha256"), "formatted_chars"))
