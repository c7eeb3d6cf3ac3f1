"""Format conversations as training texts of bounded length, whose loss covers each assistant turn exactly once.

A conversation becomes windows of whole turns. Running sums of the turns' tokens say in which window a turn stands, so no
window depends on how the one before was filled. Every window repeats the system turn that opens the conversation and a few
turns of history before its new ones. Repeated turns give context only: the loss mask leaves them out.

The template sets each turn between control strings. Where a text holds such a string itself, a backslash in it keeps the
two apart, and reading takes the backslash out again.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.staging import Staging

START, END, NEW_LINE = "<|im_start|>", "<|im_end|>", "<|newline|>"


def escape(text: Column) -> Column:
    """The text without <| in it: each < before a | gets a backslash more between the two."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def token_estimate(text: Column) -> Column:
    """About four bytes a token, and four tokens for the template."""
    return F.ceil(F.octet_length(text) / 4) + 4


def _formatted(role: Column, text: Column) -> Column:
    """A turn in the template, of an escaped role and text. The role ends at the first line break."""
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(f"{END}\n"))


def _openings(rows: DataFrame) -> DataFrame:
    """For conversations of several parts: the first part, and the system turn that opens it, if any."""
    ends = rows.groupBy("conv_id").agg(F.min("part").alias("first_part"), F.max("part").alias("last")).where("first_part < last")
    first = rows.join(ends, "conv_id").where("part = first_part").groupBy("conv_id", "first_part")
    opening = first.agg(F.min(F.struct("turn", "role", "text")).alias("o"))
    return opening.select("conv_id", "first_part", F.when(F.col("o.role") == "system", F.col("o.text")).alias("opening"))


def windows(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 256,
    trained: tuple[str, ...] = ("assistant",),
    part_turns: int = 1024,
) -> DataFrame:
    """Training texts of conversations, given as rows of conv_id, turn, role and text; other columns don't matter.

    Missing turns come first, then turns in order, of the same number by role and text; missing roles and texts are empty.
    Repeated rows are turns of their own. Tokens are estimated by token_estimate. A window keeps to the budget unless a turn
    is longer than half of what the repeated turns leave of it; such a turn stays whole. Next to a very long system turn
    windows grow with it, so that repeating it at most doubles the output. History never goes back beyond a multiple of
    part_turns: turn numbers from there on are formatted by another task, which splits conversations of any length.

    Returns conv_id, part and start (the order of windows), whole (if the conversation has one part), text, repeated (how
    many turns at its start are repeated) and targets (starts and ends, in characters, of what the loss covers).
    """
    empty = F.lit("")
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", empty).alias("role"),
        F.coalesce("text", empty).alias("text"),
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-(1 << 62))).alias("part"),
    )
    openings = Staging(turns.sparkSession, "openings").write(_openings(rows))
    order = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.join(openings, "conv_id", "left").withColumns(
        {
            "place": F.row_number().over(order),
            "tokens": token_estimate(F.col("text")),
            "whole": F.col("first_part").isNull(),
            "first": F.first(F.struct("role", "text")).over(order),
        }
    )
    own = F.when(F.col("first.role") == "system", F.col("first.text"))
    rows = rows.withColumns(
        {
            "opening": F.when(F.col("part") > F.col("first_part"), F.col("opening")).otherwise(own),
            "opens": (F.col("place") == 1) & (F.col("role") == "system") & (F.col("whole") | (F.col("part") == F.col("first_part"))),
            "before": F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        }
    ).drop("first")
    kept = F.coalesce(token_estimate(F.col("opening")), F.lit(0)) + history
    span = F.greatest(F.floor((budget - kept) / 2), kept, F.lit(1))
    in_span = Window.partitionBy("conv_id", "part", "span")
    rows = rows.withColumn("span", F.floor(F.col("before") / span)).withColumns(
        {"start": F.min("before").over(in_span), "next": F.max(F.col("before") + F.col("tokens")).over(in_span)}
    )
    # A window is named by the tokens before its first new turn, which are also those up to the end of its history.
    recalled = F.when((F.col("next") - F.col("before") <= history) & ~F.col("opens"), F.col("next"))
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(NEW_LINE))
    placed = rows.select(
        "conv_id", "part", "whole", "place", "start", role.alias("role"), escape(F.col("text")).alias("text"),
        F.col("role").isin(*trained).alias("trained"),
        F.when((F.col("before") == F.col("start")) & ~F.col("opens"), F.col("opening")).alias("opening"),
        F.explode(F.array_compact(F.array("start", recalled))).alias("window"),
    )
    new = F.col("window") == F.col("start")
    turn = F.struct("place", new.alias("new"), "role", "text", (new & F.col("trained")).alias("target"))
    grouped = placed.groupBy("conv_id", "part", "whole", F.col("window").alias("start")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.max(F.when(new, F.struct("opening"))).alias("head")
    )
    head = F.coalesce(_formatted(F.lit("system"), escape(F.col("head.opening"))), empty)
    texts = grouped.where(F.exists("turns", lambda t: t["new"])).withColumns(
        {"head": head, "formatted": F.transform("turns", lambda t: _formatted(t["role"], t["text"]))}
    )
    ends = F.aggregate(
        "formatted", F.array(F.length("head")), lambda done, t: F.concat(done, F.array(F.element_at(done, -1) + F.length(t)))
    )

    def target(t: Column, i: Column) -> Column:
        start = F.get("ends", i) + F.length(t["role"]) + len(START) + 1
        return F.when(t["target"], F.struct(start.alias("start"), (start + F.length(t["text"])).alias("end")))

    return texts.withColumn("ends", ends).select(
        "conv_id",
        "part",
        "start",
        "whole",
        F.concat("head", F.array_join("formatted", "")).alias("text"),
        ((F.col("head") != "").cast("int") + F.size(F.filter("turns", lambda t: ~t["new"]))).alias("repeated"),
        F.array_compact(F.transform("turns", target)).alias("targets"),
    )


def read_turns(text: Column, repeated: Column) -> Column:
    """Roles and texts of the turns in a window, without the repeated ones at its start."""
    found = F.split(text, r"<\|im_end\|>\n", -1)

    def turn(t: Column) -> Column:
        role = F.substring_index(t, "\n", 1)
        plain = unescape(F.replace(role.substr(F.lit(len(START) + 1), F.length(role)), F.lit(NEW_LINE), F.lit("\n")))
        return F.struct(plain.alias("role"), unescape(t.substr(F.length(role) + 2, F.length(t))).alias("text"))

    return F.transform(F.slice(found, repeated + 1, F.size(found) - 1 - repeated), turn)


def read_targets(text: Column, targets: Column) -> Column:
    """The texts that the loss covers."""
    return F.transform(targets, lambda t: unescape(text.substr(t["start"] + 1, t["end"] - t["start"])))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from them: turns, text under the loss and their digests.

    A digest needs the whole conversation in order. For one of several parts, the parts' texts come together in one row.
    """
    turns = read_turns(F.col("text"), F.col("repeated"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = formatted.withColumn("turns", turns).select(
        "conv_id", "part", "whole", "start",
        F.size("turns").alias("n"), F.length("text").alias("chars"),
        written.alias("turns"), F.array_join(read_targets(F.col("text"), F.col("targets")), "").alias("loss"),
    )

    def joined(order: str, name: str) -> Column:
        rows = F.sort_array(F.collect_list(F.struct(order, name)))
        return F.array_join(F.transform(rows, lambda r: r[name]), "")

    parts = read.groupBy("conv_id", "part", "whole").agg(
        F.sum("n").alias("n"), F.sum("chars").alias("chars"), joined("start", "turns").alias("turns"), joined("start", "loss").alias("loss")
    )
    names = ("turns", "loss")
    parts = parts.withColumn("loss_chars", F.length("loss").cast("bigint"))
    parts = parts.withColumns({f"{c}_sha256": F.when(F.col("whole"), F.sha2(c, 256)) for c in names}).withColumns(
        {c: F.when(~F.col("whole"), F.col(c)) for c in names}
    )
    return parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"),
        F.coalesce(F.max("turns_sha256"), F.sha2(joined("part", "turns"), 256)).alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        F.coalesce(F.max("loss_sha256"), F.sha2(joined("part", "loss"), 256)).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )
