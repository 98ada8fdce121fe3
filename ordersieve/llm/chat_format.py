"""Chat transcripts in a legal turn order, rendered for training.

A transcript may start with a system message; then user and assistant take
turns, and the assistant speaks last. Real ones break this. Dynamic
programming over the automaton of legal orders finds the cheapest repair:
merging a turn into the one before it, giving it another role, or inserting
an empty turn. Long transcripts are repaired in blocks: a block is summed up
by the cheapest cost between each pair of states, the summaries fix the
states at the block borders, and the blocks are then rendered independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.plans.workspace import run_dir

ROLES = ("system", "user", "assistant")
BLOCK_TURNS = 1024
MERGE, RELABEL, INSERT, NAME_UNKNOWN = 1, 3, 2, 1
# States: 0 before the first turn, then 1-3 after a turn of ROLES[state - 1].
FOLLOWS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
END = 3


def insertions(state: int, role: int) -> tuple[int, ...] | None:
    """The fewest empty turns that make ``role`` legal after ``state``; None if nothing does."""
    reached: dict[int, tuple[int, ...]] = {state: ()}
    waiting = [state]
    while waiting:
        now = waiting.pop(0)
        if role in FOLLOWS[now]:
            return reached[now]
        for following in FOLLOWS[now]:
            if following not in reached and following != 1:
                reached[following] = (*reached[now], following)
                waiting.append(following)
    return None


def step_options(role: int) -> dict[tuple[int, int], tuple[int, str, tuple[int, ...]]]:
    """(state, new role) -> (cost, action, inserted turns) for a turn of ``role``; role 0 is unknown."""
    options = {}
    for state in range(4):
        for new in (1, 2, 3):
            naming = 0 if new == role else RELABEL if role else NAME_UNKNOWN
            choices = [(naming + MERGE, "merge", ())] if new == state else []
            empty = insertions(state, new)
            if empty is not None:
                choices.append((naming + INSERT * len(empty), "turn", empty))
            if choices:
                options[state, new] = min(choices, key=lambda c: c[0])
    return options


STEPS = [step_options(role) for role in range(4)]
COSTS = np.full((4, 4, 4), np.inf)
for _role, _options in enumerate(STEPS):
    for (_state, _new), _choice in _options.items():
        COSTS[_role, _state, _new] = _choice[0]
CLOSING = {0: (), 1: (2, 3), 2: (3,), 3: ()}
FINAL = np.array([INSERT * len(CLOSING[s]) for s in range(4)], float)


def role_number(role: str | None) -> int:
    name = (role or "").strip().lower()
    return ROLES.index(name) + 1 if name in ROLES else 0


def block_costs(roles: list[int]) -> np.ndarray:
    """Cheapest cost from each state before the turns to each state after them."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + COSTS[role][None]).min(axis=1)
    return total


def repair(roles: list[int], entry: int, exit_state: int | None) -> tuple[list[int], float]:
    """The role of every turn on the cheapest path from ``entry`` to ``exit_state`` (None: to a legal end), and its cost."""
    costs = np.full(4, np.inf)
    costs[entry] = 0
    back = []
    for role in roles:
        through = costs[:, None] + COSTS[role]
        back.append(through.argmin(axis=0))
        costs = through.min(axis=0)
    state = int((costs + FINAL).argmin()) if exit_state is None else exit_state
    total = float(costs[state] + (FINAL[state] if exit_state is None else 0))
    states = []
    for choice in reversed(back):
        states.append(state)
        state = int(choice[state])
    return states[::-1], total


def border_states(blocks: pd.DataFrame) -> pd.DataFrame:
    """The state at both borders of each block of one transcript, from the blocks' costs."""
    blocks = blocks.sort_values("block")
    matrices = [np.array(c, float).reshape(4, 4) for c in blocks["costs"]]
    costs, back = np.array([0, np.inf, np.inf, np.inf]), []
    for matrix in matrices:
        through = costs[:, None] + matrix
        back.append(through.argmin(axis=0))
        costs = through.min(axis=0)
    states = [int((costs + FINAL).argmin())]
    for choice in reversed(back):
        states.append(int(choice[states[-1]]))
    states.reverse()
    return pd.DataFrame({"conv_id": blocks["conv_id"], "block": blocks["block"], "entry": states[:-1], "exit": states[1:], "is_last": [False] * (len(matrices) - 1) + [True]})


def render(roles: list[int], texts: list[str | None], states: list[int], entry: int, closes: bool) -> tuple[str, int]:
    """Marked-up text of a block and its number of edits; a turn is closed when the next one opens."""
    out, edits, state = [], 0, entry

    def open_turn(role: int) -> None:
        out.append(("<|im_end|>\n" if state else "") + f"<|im_start|>{ROLES[role - 1]}\n")

    for role, text, new in zip(roles, texts, states, strict=True):
        _, action, empty = STEPS[role][state, new]
        edits += (role != new) + (action == "merge") + len(empty)
        for inserted in empty:
            open_turn(inserted)
            state = inserted
        if action == "merge":
            out.append("\n")
        else:
            open_turn(new)
        state = new
        out.append((text or "").replace("<|", "< |"))
    if closes:
        for inserted in CLOSING[state]:
            open_turn(inserted)
            state, edits = inserted, edits + 1
        out.append("<|im_end|>\n" if state else "")
    return "".join(out), edits


def format_chats(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """(conv_id, part, n_turns, n_edits, cost, roles, text): transcripts in legal order, rendered.

    Turns are ordered by turn number, then role and text; rows repeated in
    full count once. Null turn numbers come first, unknown and null roles take
    the cheapest legal role, null texts are empty. A transcript is one row,
    or one per ``block_turns`` turn numbers, whose texts follow each other.
    Marks of the format inside a text are broken up. Rows without conv_id form
    one transcript.
    """
    spark = turns.sparkSession
    folder = run_dir(spark, "chat_format")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").distinct()
    rows = rows.withColumn("block", F.floor(F.coalesce("turn", F.lit(0)) / block_turns))
    blocks = rows.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-(2**62))).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    blocks.select("conv_id", "block", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts")).write.parquet(folder)
    blocks = spark.read.parquet(folder)
    id_type = dict(turns.dtypes)["conv_id"]
    several = blocks.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("conv_id").alias("long_id"))

    def summarise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(costs=[block_costs([role_number(r) for r in roles]).ravel() for roles in frame["roles"]])[["conv_id", "block", "costs"]]

    sums = blocks.join(several, F.col("conv_id").eqNullSafe(F.col("long_id")), "left_semi").select("conv_id", "block", "roles")
    sums = sums.mapInPandas(summarise, f"conv_id {id_type}, block long, costs array<double>")
    borders = sums.groupBy("conv_id").applyInPandas(border_states, f"conv_id {id_type}, block long, entry int, exit int, is_last boolean")
    borders = borders.select(F.col("conv_id").alias("b_id"), F.col("block").alias("b_block"), "entry", "exit", "is_last")
    placed = blocks.join(borders, F.col("conv_id").eqNullSafe(F.col("b_id")) & (F.col("block") == F.col("b_block")), "left")

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for conv, block, names, texts, entry, exit_state, is_last in frame.itertuples(index=False, name=None):
                roles = [role_number(r) for r in names]
                inner = entry == entry and entry is not None
                closes = not inner or bool(is_last)
                states, cost = repair(roles, int(entry) if inner else 0, int(exit_state) if inner and not closes else None)
                text, edits = render(roles, list(texts), states, int(entry) if inner else 0, closes)
                out.append((conv, block, len(roles), edits, int(cost), [ROLES[s - 1] for s in states], text))
            yield pd.DataFrame(out, columns=["conv_id", "part", "n_turns", "n_edits", "cost", "roles", "text"])

    return placed.select("conv_id", "block", "roles", "texts", "entry", "exit", "is_last").mapInPandas(
        finish, f"conv_id {id_type}, part long, n_turns int, n_edits int, cost int, roles array<string>, text string"
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations in legal turn order, rendered for training."""
    return format_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))
