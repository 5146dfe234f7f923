"""Convert conversation pairs into preference examples: one prompt and two completions with loss masks.

Uses only built-in Spark functions. Turns are shuffled once, by conversation, and the largest
group that a task collects is a single example.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Defines how turns are rendered and which roles count towards the loss. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.after_text))

    def render(self, turn: Column) -> Column:
        return F.concat(self.header(turn), self.body(turn))


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build one example per ``conv_id`` from two tables of turns (``conv_id``, ``turn``, ``role``, ``text``).

    ``prompt`` renders the ``n_prompt_turns`` leading turns whose role and text match on both
    sides; ``chosen`` and ``rejected`` render the rest, so prompt plus completion is the full
    conversation. ``chosen_mask`` and ``rejected_mask`` list the spans (``start``, ``end``, in code
    points from the start of the completion) that count towards the loss: the text and end-of-turn marker
    of the trained roles. Spans are computed from the turns, so template markers inside a text cannot
    shift them. ``status`` is ``identical`` if the sides match, ``one_sided`` if either completion has
    an empty loss mask (for example, when a side is missing), and ``ok`` otherwise.

    Turns are sorted by turn number with nulls last, then by role and text; the numbers are used only
    for ordering. Rows are deduplicated, and a null role or text is treated as empty. Turns with a null
    ``conv_id`` are dropped, and empty inputs produce no examples. Other columns are ignored. Each example
    is a single row containing both conversations, regardless of their length.
    """
    chosen, rejected = (
        df.select("conv_id", "turn", "role", "text", F.lit(side).alias("side"))
        for df, side in zip((chosen, rejected), SIDES)
    )
    return format_branches(chosen.unionByName(rejected), template)


def format_branches(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Like :func:`format_preferences`, but for one table whose ``side`` column assigns each turn to a conversation.

    ``side`` is ``chosen``, ``rejected``, or null for both; turns with any other value are dropped. Shared
    turns are shuffled only once, and input already partitioned by ``conv_id`` needs no shuffle.
    The prompt is still determined by comparing the two conversations.
    """
    running_window = (
        Window.partitionBy("conv_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    aligned = _align_turns(turns).withColumn(
        "shared", F.expr("bool_and(chosen <=> rejected)").over(running_window)
    )
    parts = [F.when(F.col("shared"), template.render(F.col("chosen"))).alias("prompt")]
    for side in SIDES:
        turn = F.when(~F.col("shared"), F.col(side))
        end = F.sum(F.length(template.render(turn))).over(running_window)
        span = F.struct(
            (end - F.length(template.body(turn))).alias("start"), end.alias("end")
        )
        parts.append(template.render(turn).alias(side))
        parts.append(
            F.when(turn["role"].isin(*template.trained_roles), span).alias(
                f"{side}_mask"
            )
        )

    examples = (
        aligned.select("conv_id", "shared", F.struct("place", *parts).alias("part"))
        .groupBy("conv_id")
        .agg(
            F.count_if("shared").alias("n_prompt_turns"),
            F.sort_array(F.collect_list("part")).alias("parts"),
        )
    )
    masks = [F.array_compact(f"parts.{side}_mask") for side in SIDES]
    return examples.select(
        "conv_id",
        "n_prompt_turns",
        *(F.array_join(f"parts.{part}", "").alias(part) for part in ("prompt", *SIDES)),
        *(mask.alias(f"{side}_mask") for side, mask in zip(SIDES, masks)),
        F.when(F.col("n_prompt_turns") == F.size("parts"), "identical")
        .when(F.least(*map(F.size, masks)) == 0, "one_sided")
        .otherwise("ok")
        .alias("status"),
    )


def _align_turns(turns: DataFrame) -> DataFrame:
    """Return one row per conversation and position (``place``), with each side's turn or null if it has none."""
    message_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    is_shared = F.col("side").isNull()
    turn_window = Window.partitionBy("conv_id", "side").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    return (
        turns.select("conv_id", "turn", *message_cols, F.col("side").cast("string"))
        .filter(F.col("conv_id").isNotNull() & (is_shared | F.col("side").isin(*SIDES)))
        .repartition("conv_id")
        .withColumn(
            "side",
            F.explode(F.when(is_shared, F.lit(list(SIDES))).otherwise(F.array("side"))),
        )
        .withColumn("place", F.dense_rank().over(turn_window))
        .groupBy("conv_id", "place")
        .agg(
            *(
                F.max(F.when(F.col("side") == side, F.struct("role", "text"))).alias(
                    side
                )
                for side in SIDES
            )
        )
    )
