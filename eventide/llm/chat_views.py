"""Training samples from multi-party dialogues, seen from every participant in turn.

For each speaker of a dialogue the same messages are rendered with that speaker as the
assistant and all others as named users. Only the assistant's words are to be learned; the
mask gives their places in the rendered text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Longer dialogues become several samples, cut by turn number.
TURNS_PER_SAMPLE = 512


def _plain(text: Column) -> Column:
    """Text whose own turn marks get a backslash, one more than they have, so it forges no turn."""
    return F.regexp_replace(text, r"<(\\*)\|im_(start|end)\|>", r"<$1\\|im_$2|>")


def _name(role: Column, roles: Column) -> Column:
    """A role without spaces; where several roles of the dialogue give the same, later ones are numbered."""
    joined = lambda r: F.regexp_replace(r, r"\s+", "_")
    number = F.array_position(F.filter(roles, lambda r: joined(r) == joined(role)), role)
    return F.concat(_plain(joined(role)), F.when(number > 1, F.concat(F.lit(" ("), number, F.lit(")"))).otherwise(""))


def _header(role: Column, speaker: Column, roles: Column) -> Column:
    return (F.when(role == speaker, F.lit("assistant"))
            .when(role == "system", F.lit("system"))
            .otherwise(F.concat(F.lit("user name="), _name(role, roles))))


def render_views(turns: DataFrame, turns_per_sample: int = TURNS_PER_SAMPLE) -> DataFrame:
    """One row per dialogue, speaker and part of at most ``turns_per_sample`` turn numbers.

    ``turns`` has conv_id, turn, role and text; other columns are left out. Result: conv_id,
    speaker, part, n_messages, ``text`` and ``mask``, the (start, end) places in characters
    that the assistant said, its closing mark included, the end exclusive.

    Turns are ordered by number, equal ones by role and text; repeated rows stay repeated. A
    null text is an empty message, a null turn comes first. Each part begins with the system
    messages of the parts before it, which count as its messages too. Rows without conv_id or role
    belong to no dialogue or speaker and are left out. The system is not a speaker; a
    dialogue of system messages alone has no views. Turn marks inside a message or a name get a
    backslash (``<\\|im_end|>``), and roles that differ only in their spaces are told apart.
    """
    said = (turns.where(F.col("conv_id").isNotNull() & F.col("role").isNotNull())
            .select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"),
                    F.coalesce(F.floor(F.col("turn") / turns_per_sample), F.lit(0)).alias("part")))
    parts = said.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("messages"))
    system = said.where(F.col("role") == "system").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("part", "turn", "role", "text"))).alias("system"))
    earlier = F.transform(F.filter("system", lambda m: m["part"] < F.col("part")), lambda m: F.struct(
        m["turn"].alias("turn"), m["role"].alias("role"), m["text"].alias("text")))
    parts = parts.join(system, "conv_id", "left").select("conv_id", "part", F.when(
        F.col("system").isNull(), F.col("messages")).otherwise(F.concat(earlier, "messages")).alias("messages"))
    # A dialogue has few participants, however many turns.
    speakers = (said.where(F.col("role") != "system").groupBy("conv_id")
                .agg(F.sort_array(F.collect_set("role")).alias("roles"))
                .select("conv_id", "roles", F.explode("roles").alias("speaker")))
    pieces = F.transform("messages", lambda m: F.struct(
        F.concat(F.lit(OPEN), _header(m["role"], F.col("speaker"), F.col("roles")), F.lit("\n")).alias("head"),
        F.concat(_plain(m["text"]), F.lit(CLOSE)).alias("body"),
        (m["role"] == F.col("speaker")).alias("own")))
    span = "struct<start:bigint,end:bigint>"
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{span}>").alias("mask"))

    def step(done: Column, piece: Column) -> Column:
        body = done["at"] + F.char_length(piece["head"])
        end = body + F.char_length(piece["body"])
        own = F.array(F.struct(body.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["own"], F.concat(done["mask"], own))
                        .otherwise(done["mask"]).alias("mask"))

    return (parts.join(speakers, "conv_id")
            .withColumn("pieces", pieces)
            .select("conv_id", "speaker", "part", F.size("pieces").alias("n_messages"),
                    F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "")
                    .alias("text"),
                    F.aggregate("pieces", start, step)["mask"].alias("mask")))


def conversation_views(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation as seen by each of its speakers."""
    return render_views(spark.read.parquet(f"{base}/conversations.parquet"))
