"""Render dialogues of several people as training examples, one per speaker.

In the example of a speaker, that person's turns are the assistant's, the
others are users with names, and only the assistant's words, with the marker that
ends them, are marked for training. What people write can't pass for a marker: in
texts, a backslash goes between ``<`` and ``|``, and in names after each of them.

Every dialogue is rendered whole, as each speaker must see all that was said. A
caller may ask for parts of so many messages instead. Each later part then starts
with the narrators' first messages and the last messages before it, as context
that isn't trained on, and speakers get an example of each part in which they speak.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.frames import stored

#: How many earlier messages a later part repeats: the first of the narrators,
#: and the last before the part.
NARRATED, CONTEXT = 64, 64

ASSISTANT, END = "<|assistant|>\n", "<|end|>\n"


def _numbered(turns: DataFrame, speaker: str, narrators: tuple[str, ...]) -> DataFrame:
    """Messages with their ``number`` in the dialogue, that among the narrators' (``narrated``), and its ``last``.

    The messages are sorted over all tasks and numbered range by range, so one
    long dialogue is shared among tasks.
    """
    own = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", speaker, "text"))
    messages = turns.select(
        "conv_id",
        own.alias("own"),
        "turn",
        F.coalesce(speaker, F.lit("unknown")).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()
    order = [F.col("turn").isNull(), "turn", "speaker"]
    ranges = messages.repartitionByRange("conv_id", "own", *order, F.left("text", F.lit(256)))
    ranges = stored(ranges.withColumn("range", F.spark_partition_id()), "messages")

    narrator = F.col("speaker").isin(*narrators)
    dialogue = ["conv_id", "own"]
    sizes = ranges.groupBy(*dialogue, "range").agg(F.count("*").alias("size"), F.count_if(narrator).alias("narrators"))
    whole = Window.partitionBy(*dialogue)
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *[F.col(key).alias(f"start_{key}") for key in [*dialogue, "range"]],
        F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"),
        F.coalesce(F.sum("narrators").over(before), F.lit(0)).alias("start_narrated"),
        (F.sum("size").over(whole) - 1).alias("last"),
    )
    within = Window.partitionBy(*dialogue, "range").orderBy(*order, "text").rowsBetween(Window.unboundedPreceding, 0)
    counted = ranges.select(
        "*", F.count("*").over(within).alias("place"), F.when(narrator, F.count_if(narrator).over(within)).alias("narrated")
    )
    same = [F.col(key).eqNullSafe(F.col(f"start_{key}")) for key in [*dialogue, "range"]]
    return counted.join(starts, same).select(
        *dialogue,
        "speaker",
        "text",
        (F.col("start") + F.col("place") - 1).alias("number"),
        (F.col("start_narrated") + F.col("narrated") - 1).alias("narrated"),
        "last",
    )


def _parts(turns: DataFrame, speaker: str, narrators: tuple[str, ...], most: int) -> DataFrame:
    """Rendered messages of each part in order, after those repeated as context: ``conv_id, part, messages``.

    ``head`` is for readers other than the speaker. ``start`` and ``end`` (exclusive)
    are where the text and its end marker stand in the speaker's own example, in
    code points. Sums over the rows find them, in time that grows with the dialogue.
    """
    home, end = F.floor(F.col("number") / most), F.floor(F.col("last") / most)
    none = F.expr("cast(array() AS array<bigint>)")
    later = F.when((F.col("narrated") < NARRATED) & (home < end), F.sequence(home + 1, end))
    following = F.when((F.col("number") % most >= most - CONTEXT) & (home < end), F.array(home + 1))
    shown = F.array_union(F.array(home), F.array_union(F.coalesce(later, none), F.coalesce(following, none)))
    messages = _numbered(turns, speaker, narrators).select("*", home.alias("home"), F.explode(shown).alias("part"))

    name = F.regexp_replace("speaker", r"[<|]", r"$0\\")
    named = F.concat(F.lit("<|user name="), name, F.lit("|>\n"))
    narrated = F.concat(F.lit("<|"), "speaker", F.lit("|>\n"))
    messages = messages.withColumn("head", F.when(F.col("speaker").isin(*narrators), narrated).otherwise(named))
    messages = messages.withColumn("text", F.regexp_replace("text", r"<(\\*)\|", r"<\\$1|"))
    part = ["conv_id", "own", "part"]
    before = Window.partitionBy(*part).orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    own = Window.partitionBy(*part, "speaker").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum(F.length("head") + F.length("text") + len(END)).over(before), F.lit(0))
    # The speaker's own example has the assistant's head in place of each of theirs.
    start = at - F.count("*").over(own) * (F.length("head") - len(ASSISTANT)) + len(ASSISTANT)
    messages = messages.withColumn("start", start.cast("int"))
    message = F.struct(
        "number", (F.col("home") < F.col("part")).alias("context"), "speaker", "head", "text", "start",
        (F.col("start") + F.length("text") + len(END.rstrip())).alias("end"),
    )
    return messages.groupBy(*part).agg(F.array_sort(F.collect_list(message)).alias("messages"))


def rotate_perspectives(
    turns: DataFrame, speaker: str = "role", narrators: tuple[str, ...] = ("system",), messages: int | None = None
) -> DataFrame:
    """One example per dialogue and speaker in it.

    With ``messages``, dialogues are split into parts of up to so many messages,
    and there is an example per part and speaker. Without it every dialogue is
    whole, as one text, so it must fit into a task's memory.

    ``turns`` has ``conv_id, turn, text`` and the speaker's name. Columns:
    ``conv_id, part, perspective, text, trained``; ``trained`` lists the spans
    of ``text`` to train on. ``narrators`` keep their own role and get no
    example. A message without a conversation is a dialogue of its own, one
    without a number comes last, one without a speaker is by ``unknown``, and a
    NULL text is empty. Equal rows count once; messages with the same number
    are ordered by speaker and text.
    """
    parts = _parts(turns, speaker, narrators, messages or (1 << 62))
    new = F.filter("messages", lambda m: ~m["context"])
    speakers = F.array_except(F.transform(new, lambda m: m["speaker"]), F.array(*map(F.lit, narrators)))
    examples = parts.select("conv_id", "part", "messages", F.explode(speakers).alias("perspective"))

    def render(message: Column) -> Column:
        head = F.when(message["speaker"] == F.col("perspective"), ASSISTANT).otherwise(message["head"])
        return F.concat(head, message["text"], F.lit(END))

    own = F.filter("messages", lambda m: (m["speaker"] == F.col("perspective")) & ~m["context"])
    return examples.select(
        "conv_id", "part", "perspective",
        F.array_join(F.transform("messages", render), "").alias("text"),
        F.transform(own, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))).alias("trained"),
    )
