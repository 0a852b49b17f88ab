"""Preference pairs for training: a shared prompt and two masked completions.

The chosen and the rejected conversation of a pair are compared turn by turn.
The turns before their first difference are the prompt, rendered once; the
rest of each conversation is its completion, in which only what the assistant
says counts for the loss.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_TURN = 50256  # <|endoftext|>; no text can give this id, as special tokens are encoded as ordinary text
RENDERED = "pair_id long, part string, turn long, role string, text string, input_ids array<int>, loss_mask array<int>"


def turns_of(conversations: DataFrame) -> DataFrame:
    """Clean turns: repeated rows once, null turns before all others, null roles as user, null texts as empty."""
    return conversations.where("pair_id is not null").select(
        F.col("pair_id").cast("long"), F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("user")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()


def up_to_last_answer(turns: DataFrame) -> DataFrame:
    """``turns`` without what follows the last assistant's turn; conversations without one are left out."""
    last = turns.where("role = 'assistant'").groupBy("pair_id").agg(F.max("turn").alias("last"))
    return turns.join(last, "pair_id").where("turn <= last").drop("last")


def format_preferences(chosen: DataFrame, rejected: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Rendered turns of all pairs of ``chosen`` and ``rejected`` conversations (pair_id, turn, role, text).

    One row per turn: pair_id, part (prompt, chosen or rejected), turn, role,
    text, input_ids and loss_mask. A training sequence is the ids of a pair's
    prompt and then of one completion, in the order of turn, role and text.
    The longest common prefix of both conversations is the prompt, with a mask
    of zeros; the mask is 1 for the text and end of an assistant's turn in a
    completion. Conversations end with their last assistant's turn, and where one
    is the beginning of the other, the prompt stops before that turn, so that every
    completion has something to learn. Equal conversations have no completions.
    Only pairs with an assistant's turn in both tables are returned. Several different rows for one turn all belong
    to it. Turns are handled one by one, so a conversation can have any length.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    sides = {"chosen": up_to_last_answer(turns_of(chosen)), "rejected": up_to_last_answer(turns_of(rejected))}
    content = [side.groupBy("pair_id", "turn").agg(
        F.sum(F.xxhash64("role", "text").cast("decimal(20,0)")).alias(name), F.count("*").alias(f"{name}_rows"))
        for name, side in sides.items()]
    different = ~(F.col("chosen").eqNullSafe(F.col("rejected")) & F.col("chosen_rows").eqNullSafe(F.col("rejected_rows")))
    prefixes = (content[0].join(content[1], ["pair_id", "turn"], "full").groupBy("pair_id")
                .agg(F.min(F.when(different, F.col("turn"))).alias("difference"), *[
                    F.max(F.when(F.col(name).isNotNull(), F.col("turn"))).alias(f"{name}_end") for name in sides])
                .where("chosen_end is not null and rejected_end is not null")
                .select("pair_id", F.when(F.col("difference").isNotNull(), F.least("difference", "chosen_end", "rejected_end")).alias("first_difference")))
    in_prompt = F.col("first_difference").isNull() | (F.col("turn") < F.col("first_difference"))
    rows = [side.join(prefixes, "pair_id").withColumn("part", F.when(in_prompt, "prompt").otherwise(name)) for name, side in sides.items()]
    parts = rows[0].unionByName(rows[1].where("part != 'prompt'")).select("pair_id", "part", "turn", "role", "text")

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.encode_special_tokens = True
        for batch in batches:
            ids, masks = [], []
            for part, role, text in zip(*(batch.column(i).to_pylist() for i in (1, 3, 4))):
                head = tokenizer.encode(f"{role}\n", add_special_tokens=False).ids
                body = [*tokenizer.encode(text, add_special_tokens=False).ids, END_OF_TURN]
                ids.append(head + body)
                masks.append([0] * len(head) + [int(part != "prompt" and role == "assistant")] * len(body))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "input_ids", "loss_mask"])

    return parts.mapInArrow(render, RENDERED)
