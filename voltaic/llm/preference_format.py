"""Format preference pairs: one shared prompt and two masked completions.

A pair holds two conversations, a chosen and a rejected one.  The longest run
of turns that both begin with is rendered once as the prompt.  What follows in
each is its completion: pieces of text, each marked as trained (what the
assistant says) or not (turn headers and other roles).

Turns are compared where they stand, one row for each pair and turn, so a
conversation may be of any length.  Rendered text is collected in parts of a
fixed number of turns; an ordinary pair has one part, a longer one goes on in
the next.

Turns with a null number stand last.  Several turns with one number are taken
in the order of role and text, exact repeats once.  A null text is an empty
one, a null role is ``unknown``.  If one side is missing or ends early, the
other's further turns are its completion; if both are equal, both completions
are empty.  Only built-in SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TURNS = 256
LAST_TURN = 2**62


def _piece(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def rendered(turns: Column, trained_role: str) -> Column:
    """Turns as pieces: an untrained header, then the text, trained if the role says so."""
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                _piece(F.concat(F.lit("<|im_start|>"), t["role"], F.lit("\n")), F.lit(False)),
                _piece(F.concat(t["text"], F.lit("<|im_end|>\n")), t["role"] == trained_role),
            ),
        )
    )


def format_preferences(turns: DataFrame, *, trained_role: str = "assistant", part_turns: int = PART_TURNS) -> DataFrame:
    """``pair_id``, ``part``, ``prompt``, ``chosen`` and ``rejected`` from rows (``pair_id``, ``side``, ``turn``, ``role``, ``text``).

    ``side`` is ``chosen`` or ``rejected``; the completions are arrays of (``text``, ``trained``).
    """
    said = F.struct(F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    of = lambda side: F.sort_array(F.collect_set(F.when(F.col("side") == side, said))).alias(side)
    slots = (
        turns.where(F.col("side").isin("chosen", "rejected"))
        .groupBy("pair_id", F.coalesce(F.col("turn").cast("long"), F.lit(LAST_TURN)).alias("turn"))
        .agg(of("chosen"), of("rejected"))
    )
    forks = slots.groupBy(F.col("pair_id").alias("pair")).agg(F.min(F.when(F.col("chosen") != F.col("rejected"), F.col("turn"))).alias("fork"))
    shared = F.col("fork").isNull() | (F.col("turn") < F.col("fork"))
    parts = (
        slots.join(forks, F.col("pair_id").eqNullSafe(F.col("pair")))
        .select(
            "pair_id",
            F.floor(F.col("turn") / part_turns).alias("part"),
            F.struct(
                "turn",
                F.when(shared, F.col("chosen")).alias("prompt"),
                F.when(~shared, F.col("chosen")).alias("chosen"),
                F.when(~shared, F.col("rejected")).alias("rejected"),
            ).alias("slot"),
        )
        .groupBy("pair_id", "part")
        .agg(F.sort_array(F.collect_list("slot")).alias("slots"))
    )
    side = lambda name: rendered(F.flatten(F.filter(F.col("slots")[name], lambda t: t.isNotNull())), trained_role)
    prompt = F.array_join(F.transform(side("prompt"), lambda p: p["text"]), "")
    return parts.select("pair_id", "part", prompt.alias("prompt"), side("chosen").alias("chosen"), side("rejected").alias("rejected"))
