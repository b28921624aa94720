"""Chat formatting: logged conversations, without the snapshots that longer ones continue.

A logger that saves a conversation after every turn leaves many conversations that are the start of
a longer one. Rolling hashes of each conversation's first turns find them: a conversation whose last
hash is an earlier hash of another is dropped, and only the longest are rendered.

Turns are put in order and hashed as short rows without their texts, in parts of a bounded number of
turns, so a conversation of any length is spread over many tasks. Its text is put together from the
texts of its parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.tables import saved
from tripledger.operators.numbering import number_rows

TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"
PART_TURNS = 256
# Characters from which a conversation goes on in another row: a row of text has to fit in memory.
ROW_CHARS = 16_000_000


def format_chats(turns: DataFrame, template: str = TURN, part_turns: int = PART_TURNS, row_chars: int = ROW_CHARS) -> DataFrame:
    """conv_id, part, n_turns, n_copies and text of every conversation that no longer one starts with.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``, nulls first, and those
    that share a number by a hash; exactly repeated rows count once. A null role is ``user``, a null
    text is empty, and turns without a conversation id are left out. Of equal conversations the one
    with the smallest id stays; ``n_copies`` counts them. A conversation is one row, with part 0. Only
    one of more than ``row_chars`` characters goes on in further rows, with parts 1, 2, ... in order,
    cut between turns; n_turns is that of the whole. ``part_turns`` says how many turns a task takes
    together, and changes no text.
    """
    role, text = F.coalesce("role", F.lit("user")), F.coalesce("text", F.lit(""))
    content = [F.xxhash64(F.lit(seed), role, text).alias(f"c{seed}") for seed in (1, 2)]
    line = F.format_string(template.replace("{role}", "%1$s").replace("{text}", "%2$s"), role, text)
    turns = turns.where("conv_id is not null").select(
        "conv_id", F.struct("turn", *content, F.length(line).alias("chars")).alias("place"), line.alias("text")
    )
    rolled = _rolling_hashes(turns.select("conv_id", "place").distinct(), part_turns)
    same = ["position", "h1", "h2"]
    whole = rolled.where("position = n_turns").groupBy(*same).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    starts = rolled.where("position < n_turns").select(*same).distinct()
    longest = whole.join(starts, same, "left_anti").select("conv_id", "n_copies")
    row = F.floor(F.col("chars_before") / row_chars).cast("int").alias("row")
    kept = rolled.select("conv_id", "place", "position", "part", row, "n_turns").join(longest, "conv_id")

    texts = turns.groupBy("conv_id", "place").agg(F.first("text").alias("text")).join(kept, ["conv_id", "place"])
    parts = texts.groupBy("conv_id", "part", "row", "n_turns", "n_copies").agg(_in_order("position"))
    rows = parts.where(F.col("n_turns") > part_turns).groupBy("conv_id", "row", "n_turns", "n_copies").agg(_in_order("part"))
    whole = parts.where(F.col("n_turns") <= part_turns).drop("part").unionByName(rows)
    return whole.withColumnRenamed("row", "part")


def _in_order(place: str) -> Column:
    """The texts of a group, one after another."""
    pieces = F.array_sort(F.collect_list(F.struct(place, "text")))
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("text")


def _rolling_hashes(places: DataFrame, part_turns: int) -> DataFrame:
    """Every turn's position (from 1) and part in its conversation, the number of turns there, the
    characters before its part, and a 128-bit hash, h1 and h2, of the conversation up to this turn."""
    numbered = number_rows(places, ["conv_id", "place"], "number")
    extent = numbered.groupBy("conv_id").agg(F.min("number").alias("first"), F.count("*").alias("n_turns"))
    position = (F.col("number") - F.col("first") + 1).alias("position")
    placed = numbered.join(extent, "conv_id").select("conv_id", "place", position, "n_turns")
    placed = placed.withColumn("part", F.floor((F.col("position") - 1) / part_turns).cast("int"))

    # First within each part; then every part takes over what the earlier ones add up to.
    inside = Window.partitionBy("conv_id", "part").orderBy("position")
    hashes = [F.bit_xor(F.xxhash64("position", f"place.c{i}")).over(inside).alias(f"h{i}") for i in (1, 2)]
    hashed = saved(placed.select("*", *hashes, F.sum("place.chars").over(inside).alias("chars")), "chat-turns")
    upto = Window.partitionBy("conv_id").orderBy("part")
    earlier = hashed.where((F.col("position") % part_turns == 0) & (F.col("position") < F.col("n_turns"))).select(
        "conv_id",
        (F.col("part") + 1).alias("part"),
        *(F.bit_xor(f"h{i}").over(upto).alias(f"before{i}") for i in (1, 2)),
        F.sum("chars").over(upto).alias("chars_before"),
    )
    whole = {f"h{i}": F.col(f"h{i}").bitwiseXOR(F.coalesce(f"before{i}", F.lit(0))) for i in (1, 2)}
    whole["chars_before"] = F.coalesce("chars_before", F.lit(0))
    return hashed.join(earlier, ["conv_id", "part"], "left").withColumns(whole).drop("before1", "before2", "chars")
