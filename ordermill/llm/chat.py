"""Chat formatting in windows of a token budget.

Running sums of turn tokens deal each conversation into long parts, in which spans
of whole turns are filled one after another, so no conversation has to fit in a
task. Every span becomes a training text of its own: the system turn first, then as
much of the preceding turns as the history allows, then the span. The loss mask
covers the assistant texts of the span only, so each is a target exactly once.

Turns are marked by control strings. Where a text holds such a string itself, a
backslash after its first character makes it ordinary text; :func:`unescaped`
takes it away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.spread import broadcast_if_small, running_totals
from ordermill.sources.shared import saved

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: First characters of control strings, and what follows them: the marks above and
#: those of other common templates, which tokenizers may treat as special too.
OPENING = r"([<\[])"
REST = r"(?=\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|</?SYS>>|/?INST\])"
PART = 16  # budgets of tokens whose windows are filled in one go


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, OPENING + r"(\\*)" + REST, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, OPENING + r"\\(\\*)" + REST, "$1$2")


def estimated_tokens(role: Column, text: Column) -> Column:
    """About four bytes a token, and four tokens for the marks."""
    return F.ceil((F.octet_length(role) + F.octet_length(text)) / 4) + 4


def window_starts(turns: Column, rules: Column, budget: int, history: int) -> Column:
    """Where windows begin among ``turns``, and how many tokens before that they repeat.

    A window takes turns until the next one doesn't fit. If it begins with an
    answer, the turn before that is repeated even beyond ``history``, if both fit.
    """
    room = F.lit(budget) - rules
    state = lambda *values: F.struct(*(v.alias(n) for v, n in zip(values, ("starts", "used", "room", "last"), strict=True)))
    number = lambda value: F.lit(value).cast("long")

    def filled(s: Column, t: Column) -> Column:
        free = F.greatest(number(0), room - t["weight"])
        asked = F.when(t["answer"] & (s["last"] <= free), s["last"]).otherwise(number(0))
        reach = F.when(t["before"] == 0, number(0)).otherwise(F.least(F.greatest(number(history), asked), free))
        start = F.struct(t["before"].alias("begin"), reach.alias("reach"))
        return (F.when(t["earlier"], state(s["starts"], s["used"], s["room"], t["weight"]))
                .when(s["used"] + t["weight"] <= s["room"],
                      state(s["starts"], s["used"] + t["weight"], s["room"], t["weight"]))
                .otherwise(state(F.concat(s["starts"], F.array(start)), t["weight"],
                                 F.greatest(room - reach, t["weight"]), t["weight"])))

    none = F.array().cast("array<struct<begin:bigint,reach:bigint>>")
    return F.aggregate(turns, state(none, number(0), number(-1), number(0)), filled, lambda s: s["starts"])


def chat_windows(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", tokens: str | None = None, budget: int = 2048,
                 history: int = 512) -> DataFrame:
    """One row per window: ``conversation``, ``window`` (rising numbers), ``text``, ``repeated``
    (turns at its beginning that an earlier window holds too) and ``loss``, an
    array of (start, end) in characters of ``text``, end exclusive.

    ``tokens`` names a column with the tokens of each turn; without it they are
    estimated. A window stays within ``budget`` unless a turn is longer by
    itself; turns are never cut. The first system turn is repeated in every
    later window, other turns as far as ``history`` tokens reach, and the turn
    before an answer that begins a window whenever both fit. Turns are ordered
    by number, then by role and text. A null role or text is empty, and turns with
    a null conversation form one conversation.
    """
    # A structure, so that the null conversation equals itself in joins.
    rows = turns.select(
        F.struct(F.col(conversation).alias("id")).alias("_conv"), F.col(turn).alias("_turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("body"),
        (F.col(tokens) if tokens else F.lit(None)).cast("long").alias("tokens"))
    rows = rows.withColumn("tokens", F.greatest(F.lit(1), F.coalesce(
        "tokens", estimated_tokens(F.col("role"), F.col("body")))))
    # Every turn has tokens, so the tokens before a turn are also its place.
    rows = running_totals(rows, "tokens", ["_turn"], ["_conv"], "at", ties=("role", "body", "tokens"))
    first = saved(rows.where("role = 'system'").groupBy("_conv").agg(
        F.min("at").alias("rules_at"), F.min_by("tokens", "at").alias("rules")))
    after_rules = F.when(F.col("at") > F.col("rules_at"), F.col("rules")).otherwise(0)
    rows = (rows.join(broadcast_if_small(first, "100"), "_conv", "left")
            .withColumn("system", F.coalesce(F.col("at") == F.col("rules_at"), F.lit(False)))
            .withColumn("weight", F.when(F.col("system"), 0).otherwise(F.col("tokens")))
            .withColumn("before", F.col("at") - after_rules))
    part = lambda place: F.floor(place / (PART * budget))
    rows = rows.withColumn("part", part(F.col("before")))
    # The last turn of a part is known to the next one too, whose first answer may need it.
    known = F.array_distinct(F.array("part", part(F.col("before") + F.col("weight"))))
    sizes = rows.where("weight > 0").select("*", F.explode(known).alias("in_part")).groupBy("_conv", "in_part").agg(
        F.max(F.coalesce("rules", F.lit(0))).alias("rules"), F.sort_array(F.collect_list(F.struct(
            "before", "weight", (F.col("role") == "assistant").alias("answer"),
            (F.col("in_part") > F.col("part")).alias("earlier")))).alias("turns"))
    starts = saved(sizes.select(F.col("_conv").alias("conv"), "in_part", window_starts(
        F.col("turns"), F.col("rules"), budget, history).alias("starts")))
    columns = ["_conv", "window", "at", "role", "body", "system"]
    begun = F.filter("starts", lambda s: s["begin"] <= F.col("before"))
    rows = saved(rows.join(broadcast_if_small(starts, "50 + 20 * size(starts)"), (F.col("_conv") == F.col("conv")) & (
        F.col("part") == F.col("in_part")), "left").withColumn(
        "window", F.coalesce(F.array_max(begun)["begin"], "before")).select(*columns, "before"))

    # Small rows against whole turns: where they fit in memory, no text is moved for them.
    spans = starts.select("conv", F.inline("starts")).withColumn("later", F.col("begin"))
    cell = lambda place: F.floor(place / max(1, history, budget // 4))
    begin = F.col("begin") - F.col("reach")
    reach = spans.select("*", F.explode(F.sequence(cell(begin), cell(F.col("begin")))).alias("cell"))
    same = (F.col("_conv") == F.col("conv")) & (F.col("later") > F.col("window"))
    near = same & (cell(F.col("before")) == F.col("cell")) & (F.col("before") >= begin)
    recent = rows.where(~F.col("system")).join(broadcast_if_small(reach, "100"), near)
    rules = rows.where("system").join(spans, same)
    again = recent.select(*columns, "later").union(rules.select(*columns, "later")).withColumn(
        "window", F.col("later")).drop("later")
    placed = rows.select(*columns, F.lit(False).alias("old")).union(again.select("*", F.lit(True)))

    head = F.concat(F.lit(START), escaped(F.col("role")), F.lit(MIDDLE))
    placed = placed.select("_conv", "window", "at", "old", F.when(F.col("system") & F.col("old"), 0).otherwise(1).alias("first"),
                           (~F.col("old") & (F.col("role") == "assistant")).alias("target"),
                           F.length(head).alias("head"), F.concat(head, escaped(F.col("body")), F.lit(END)).alias("piece"))
    inside = Window.partitionBy("_conv", "window").orderBy("first", "at").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(inside), F.lit(0))
    placed = placed.withColumn("start", start)
    target = F.struct((F.col("start") + F.col("head")).alias("start"),
                      (F.col("start") + F.length("piece") - len(END)).alias("end"))
    return placed.groupBy("_conv", "window").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "piece"))), lambda p: p["piece"]), "").alias("text"),
        F.sum(F.col("old").cast("int")).alias("repeated"),
        F.sort_array(F.collect_list(F.when(F.col("target"), target))).alias("loss"),
    ).select(F.col("_conv.id").alias(conversation), "window", "text", "repeated", "loss")


def read_back(windows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation, read from the formatted texts alone: ``n_turns``,
    ``turns`` (role, newline, text, newline for each turn), ``loss_text`` (all text
    under the loss mask) and ``formatted_chars``."""
    parts = F.slice(F.split("text", START.replace("|", r"\|")), F.col("repeated") + 2, F.length("text"))
    plain = F.transform(parts, lambda p: F.concat(
        unescaped(F.substring_index(p, MIDDLE, 1)), F.lit("\n"),
        unescaped(F.substring_index(F.substring_index(p, MIDDLE, -1), END, 1)), F.lit("\n")))
    masked = F.transform("loss", lambda s: unescaped(F.substr("text", s["start"] + 1, s["end"] - s["start"])))
    joined = lambda name: F.array_join(F.transform(F.sort_array(F.collect_list(
        F.struct("window", name))), lambda w: w[name]), "")
    return (windows.select(conversation, "window", F.size(parts).alias("n"), F.array_join(plain, "").alias("turns"),
                           F.array_join(masked, "").alias("loss_text"), F.length("text").alias("chars"))
            .groupBy(conversation).agg(F.sum("n").alias("n_turns"), joined("turns").alias("turns"),
                                       joined("loss_text").alias("loss_text"), F.sum("chars").alias("formatted_chars")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all ``turns`` and digest what can be read back from the formatted texts."""
    back = read_back(chat_windows(turns))
    return back.select("conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"),
                       F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")
